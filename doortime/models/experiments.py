"""Experiment definitions: the models that a run compares and their hyperparameters.

The two built-in experiments use the same models. In both, training ends only at the configured limits or through early
stopping, regardless of table size. 'thorough' uses low learning rates; 'brief' uses higher ones and needs about a fifth
of the passes.
"""

import pkgutil
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from doortime.models.boosting import BoostedTrees
from doortime.models.composites import Blend, LogTarget, FeatureAblation
from doortime.models.fitting import Model
from doortime.models.median import Median
from doortime.models.network import Network
from doortime.models.ridge import Ridge
from doortime.operators.cleaning import DEFAULT_LIMITS, CleaningLimits
from doortime.operators.features import ABLATIONS
from doortime.operators.splits import Division

# Blend weights for the boosted trees and the neural network, respectively.
BLEND_WEIGHTS = (0.7, 0.3)


@dataclass(frozen=True)
class Experiment:
    """The models and evaluation settings for a run.

    The best model is selected from ``baselines`` and ``candidates``, with ties going to the one listed first. The
    ``ladder`` models are evaluated in a separate job. ``variants`` are reported but never selected; they default to
    the first candidate with a log target and with folds grouped by courier. ``divide`` is a custom splitter that
    replaces shuffled folds. ``metrics`` are additional SQL aggregates over ``y_true`` and ``y_pred``, reported overall,
    per fold and on the holdout.
    """

    name: str
    baselines: Mapping[str, Model]
    candidates: Mapping[str, Model]
    ladder: Mapping[str, Model] = field(default_factory=dict)
    limits: CleaningLimits = DEFAULT_LIMITS
    variants: Mapping[str, Model] | None = None
    divide: Callable[[DataFrame], Division] | None = None
    metrics: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if duplicate_names := sorted(self.models.keys() & (self.variants or {})):
            raise ValueError(
                f"variants must not be named like models: {duplicate_names}"
            )

    @property
    def models(self) -> dict[str, Model]:
        return {**self.baselines, **self.candidates}

    def only(self, names: Iterable[str]) -> "Experiment":
        """Return a copy with only the named models. Raise ``ValueError`` if ``names`` is empty or any is unknown."""
        names = set(names)
        if not names or not names <= self.models.keys():
            raise ValueError(
                f"choose one or more of the models {list(self.models)}, not {sorted(names)}"
            )
        return replace(
            self,
            baselines={
                name: model for name, model in self.baselines.items() if name in names
            },
            candidates={
                name: model for name, model in self.candidates.items() if name in names
            },
        )


def load_experiment(name: str) -> Experiment:
    """Load a built-in experiment by name or a custom one by 'module:attribute'. Raise ``ValueError`` if not found."""
    try:
        experiment = (
            pkgutil.resolve_name(name) if ":" in name else EXPERIMENTS.get(name)
        )
    except (ImportError, AttributeError) as error:
        raise ValueError(f"no experiment {name!r}: {error}") from error
    if not isinstance(experiment, Experiment):
        raise ValueError(
            f"no experiment {name!r}; give one of {list(EXPERIMENTS)} or 'module:attribute'"
        )
    return experiment


def _build_trees_vs_network_experiment(
    name: str, trees: BoostedTrees, network: Network
) -> Experiment:
    untuned = replace(
        trees, loss="squared", step=0.1, max_trees=100, max_leaves=31, min_leaf_rows=20
    )
    comparison_models = {
        "hgb_default": untuned,
        "hgb_l1": replace(untuned, loss="absolute"),
        "hgb_tuned": trees,
        "hgb_log": LogTarget(trees),
        **{
            f"hgb_{ablation}": FeatureAblation(trees, features)
            for ablation, features in ABLATIONS.items()
        },
        "mlp_default": network,
        "mlp_mse": replace(network, loss="squared"),
        "mlp_l1": replace(network, loss="absolute"),
        "mlp_wide": replace(
            network,
            hidden=(512, 256, 128),
            dropout=0.2,
            epochs=network.epochs * 3 // 2,
            patience=15,
        ),
        "mlp_small": replace(network, hidden=(64,), dropout=0.0),
        "blend": Blend((trees, network), BLEND_WEIGHTS),
    }
    return Experiment(
        name,
        {"median": Median(), "ridge": Ridge()},
        {"hgb": trees, "mlp": network},
        comparison_models,
    )


THOROUGH = _build_trees_vs_network_experiment("thorough", BoostedTrees(), Network())
BRIEF = _build_trees_vs_network_experiment(
    "brief", BoostedTrees(step=0.3), Network(epochs=12, batch_size=256, rate=0.008)
)
EXPERIMENTS = {experiment.name: experiment for experiment in (THOROUGH, BRIEF)}
