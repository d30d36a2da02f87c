"""Composite models: target transformation, feature ablation and weighted blending."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from doortime.models.encoders import Inputs
from doortime.models.fitting import (
    FEATURE_STAT_KEYS,
    TARGET_STAT_KEYS,
    FittedModel,
    Model,
    TrainingSet,
)
from doortime.operators.features import mask_features, validate_feature_names
from doortime.schema import NUMERIC_FEATURES, TRAFFIC, UNKNOWN
from doortime.session import run_concurrently


@dataclass(frozen=True, eq=False)
class FittedLogTarget:
    inner: FittedModel

    def prediction(self, member: str, inputs: Inputs) -> Column:
        return F.expm1(self.inner.prediction(member, inputs))


@dataclass(frozen=True)
class LogTarget:
    """Fits ``model`` on ln(1 + y) and converts predictions back to minutes. Training excludes rows with y <= -1."""

    model: Model

    def fit(self, data: TrainingSet) -> FittedLogTarget:
        shared_keys = FEATURE_STAT_KEYS if data.rows.filter("y <= -1").isEmpty() else ()
        log_data = data.altered(
            lambda df: df.filter("y > -1").withColumn("y", F.log1p("y")), shared_keys
        )
        return FittedLogTarget(log_data.fit(self.model))


@dataclass(frozen=True, eq=False)
class FittedAblation:
    inner: FittedModel
    features: Sequence[str]

    def prediction(self, member: str, inputs: Inputs) -> Column:
        def mask_literal(name: str) -> str:
            return (
                "0D"
                if name in NUMERIC_FEATURES
                else "NULL" if name == TRAFFIC else f"'{UNKNOWN}'"
            )

        return self.inner.prediction(
            member, {**inputs, **{name: mask_literal(name) for name in self.features}}
        )


@dataclass(frozen=True)
class FeatureAblation:
    """Masks ``features`` during both training and prediction to measure their contribution to ``model``."""

    model: Model
    features: tuple[str, ...]

    def __post_init__(self):
        validate_feature_names(self.features)

    def fit(self, data: TrainingSet) -> FittedAblation:
        masked_data = data.altered(
            lambda df: mask_features(df, self.features), TARGET_STAT_KEYS
        )
        return FittedAblation(masked_data.fit(self.model), self.features)


@dataclass(frozen=True, eq=False)
class FittedBlend:
    parts: Sequence[FittedModel]
    weights: Sequence[float]

    def prediction(self, member: str, inputs: Inputs) -> Column:
        return reduce(
            add,
            (
                weight * part.prediction(member, inputs)
                for part, weight in zip(self.parts, self.weights)
            ),
        )


@dataclass(frozen=True)
class Blend:
    """The weighted sum of the predictions of ``models``. Models that are already fitted are reused."""

    models: tuple[Model, ...]
    weights: tuple[float, ...]

    def __post_init__(self):
        if not self.models or len(self.models) != len(self.weights):
            raise ValueError(
                "a blend needs at least one model, and one weight for each"
            )

    def fit(self, data: TrainingSet) -> FittedBlend:
        return FittedBlend(
            run_concurrently(
                data.spark, (lambda m=m: data.fit(m) for m in self.models)
            ),
            self.weights,
        )


def with_held_out_share(model: Model, share: float) -> Model:
    """Return ``model`` with ``held_out_share`` set on every component that has one; 0 disables early stopping."""
    if isinstance(model, Blend):
        return replace(
            model,
            models=tuple(with_held_out_share(part, share) for part in model.models),
        )
    if isinstance(model, LogTarget | FeatureAblation):
        return replace(model, model=with_held_out_share(model.model, share))
    return (
        replace(model, held_out_share=share)
        if hasattr(model, "held_out_share")
        else model
    )
