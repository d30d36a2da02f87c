"""Model interfaces and the training set shared by all models in a run."""

import threading
import time
import weakref
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any, Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doortime.models.encoders import (
    INPUTS,
    DenseEncoder,
    Inputs,
    LevelCounts,
    input_struct,
)
from doortime.operators.distributions import value_counts
from doortime.operators.profile import Profile
from doortime.operators.splits import (
    HOLDOUT_FRACTION,
    Division,
    Splits,
    build_holdout_condition,
    split_train_only,
)
from doortime.schema import NOMINAL_FEATURES, ORDERED_FEATURES
from doortime.session import run_concurrently, ship_library

T = TypeVar("T")

# Cache keys of the statistics that depend only on the features, and only on the target, respectively.
FEATURE_STAT_KEYS = ("profile", "levels", "dense", "held out")
TARGET_STAT_KEYS = ("target", "held out")


class FittedModel(Protocol):
    """A fitted model with one member (sub-model) per split of its training set."""

    def prediction(self, member: str, inputs: Inputs) -> Column:
        """Return the predicted minutes. The SQL expression ``member`` gives the index of the sub-model for each row."""


class Model(Protocol):
    """A model's hyperparameters, as a frozen dataclass."""

    def fit(self, data: "TrainingSet") -> FittedModel: ...


class BatchPredictor(Protocol):
    def predict(self, batch: pa.RecordBatch) -> np.ndarray: ...


@dataclass(frozen=True, eq=False)
class BatchScoredModel:
    """A fitted model whose ``members`` score Arrow batches in a Python UDF, for logic that is impractical in SQL."""

    members: Sequence[BatchPredictor]

    def prediction(self, member: str, inputs: Inputs) -> Column:
        @F.arrow_udf("double")
        def predict(member_ids: pa.Array, orders: pa.Array) -> pa.Array:
            batch = pa.RecordBatch.from_struct_array(orders)
            ids = member_ids.to_numpy()
            minutes = np.empty(len(orders))
            for member_id in np.unique(ids):
                minutes[ids == member_id] = self.members[member_id].predict(
                    batch.filter(ids == member_id)
                )
            return pa.array(minutes)

        return predict(F.expr(member), input_struct(inputs))


class TrainingSet:
    """Labelled features divided into splits, with a cache of the statistics and models computed from them.

    The rows contain ``row_no``, ``y``, ``fold`` and the 26 features, and should be cheap to rescan. Encoders are
    fitted per split, on its training folds only. Each statistic and model is computed once, even if several threads
    request it concurrently.
    """

    _in_use: "weakref.WeakValueDictionary[tuple[Division, int], TrainingSet]" = (
        weakref.WeakValueDictionary()
    )

    def __init__(self, division: Division, seed: int = 0):
        self.division, self.seed = division, seed
        self.splits: Splits = division.splits
        self.folds = sorted(set().union(*self.splits))
        self.rows = division.rows.filter(F.col("fold").isin(self.folds))
        self.spark = self.rows.sparkSession
        self.fit_seconds: dict[Model, float] = {}
        self._known: dict[Hashable, Any] = {}
        self._locks: dict[Hashable, threading.Lock] = {}
        self._cache_users: Counter[str] = Counter()
        self._shared_with: dict[str, TrainingSet] = {}

    @classmethod
    def shared(cls, division: Division, seed: int = 0) -> "TrainingSet":
        """Return the live training set for ``division`` and ``seed``, creating one if none exists."""
        return cls._in_use.setdefault((division, seed), cls(division, seed))

    @classmethod
    def of_all(
        cls, features_df: DataFrame, seed: int = 0, min_rows: int = 1
    ) -> "TrainingSet":
        """Create a training set for fitting each model once, on all of ``features_df``."""
        return cls(split_train_only(features_df, min_rows), seed)

    def altered(
        self,
        transform: Callable[[DataFrame], DataFrame],
        shared_keys: Collection[str] = (),
    ) -> "TrainingSet":
        """Return a training set with the same splits over transformed rows, sharing the ``shared_keys`` statistics."""
        derived = TrainingSet(
            Division(transform(self.division.rows), self.splits), self.seed
        )
        derived._shared_with = {
            stat_key: self._shared_with.get(stat_key, self) for stat_key in shared_keys
        }
        return derived

    def fit(self, model: Model) -> FittedModel:
        def fit_with_timing() -> FittedModel:
            start_time = time.perf_counter()
            fitted = model.fit(self)
            self.fit_seconds[model] = time.perf_counter() - start_time
            return fitted

        if not self.splits:
            raise ValueError("too few labelled orders to fit a model")
        return self._once(model, fit_with_timing)

    def fit_all(self, models: Mapping[str, Model]) -> dict[str, FittedModel | None]:
        """Fit ``models`` concurrently. Every result is ``None`` if there are too few rows to form a split."""
        fit_tasks = (
            lambda model=model: self.fit(model) if self.splits else None
            for model in models.values()
        )
        return dict(zip(models, run_concurrently(self.spark, fit_tasks)))

    def profile(self) -> Profile:
        """Return the distributions of the 20 ordered features."""
        return self._learn(
            "profile",
            lambda: Profile(
                self.rows, [INPUTS[f] for f in ORDERED_FEATURES], self.splits
            ),
        )

    def level_counts(self) -> list[LevelCounts]:
        """Return the row count of each level, including null, by split and nominal feature."""
        return self._learn("levels", self._count_levels)

    def dense_encoders(self) -> list[DenseEncoder]:
        def fit_encoders() -> list[DenseEncoder]:
            medians, levels = run_concurrently(
                self.spark, [lambda: self.profile().medians(), self.level_counts]
            )
            return list(
                map(DenseEncoder.learn, self.profile().distributions, medians, levels)
            )

        return self._learn("dense", fit_encoders)

    def with_held_out(self, share: float = HOLDOUT_FRACTION) -> DataFrame:
        """Add a ``held_out`` column that flags a random ``share`` of the rows, used only for early stopping.

        An existing ``held_out`` column is reused when ``share`` is the default.
        """
        if "held_out" in self.rows.columns and share == HOLDOUT_FRACTION:
            return self.rows
        condition = (
            self._learn(
                "held out",
                lambda: build_holdout_condition(self.rows, share, self.seed),
                share,
            )
            if share
            else "false"
        )
        return self.rows.withColumn("held_out", F.expr(condition))

    def fitted_target(self, share: float = HOLDOUT_FRACTION) -> Profile:
        """Return the distribution of ``y`` over the rows that are not held out."""
        train_df = self.with_held_out(share).filter("NOT held_out")
        return self._learn(
            "target", lambda: Profile(train_df, ["y"], self.splits), share
        )

    @contextmanager
    def cached(self, name: str, build: Callable[[], DataFrame]) -> Iterator[DataFrame]:
        """Yield a persisted DataFrame shared by concurrent fits, and unpersist it when the last one finishes."""
        with self._lock(name):
            self._cache_users[name] += 1
        try:
            yield self._once(name, lambda: build().persist())
        finally:
            with self._lock(name):
                self._cache_users[name] -= 1
                if not self._cache_users[name] and name in self._known:
                    self._known.pop(name).unpersist()

    def _count_levels(self) -> list[LevelCounts]:
        fold_counts = defaultdict(Counter)
        for row in (
            value_counts(self.rows, NOMINAL_FEATURES, ["fold"]).toArrow().to_pylist()
        ):
            fold_counts[row["feature"], row["fold"]][row["value"]] = row["n"]
        return [
            [
                sum((fold_counts[name, fold] for fold in folds), Counter())
                for name in NOMINAL_FEATURES
            ]
            for folds in self.splits
        ]

    def _learn(
        self, stat_key: str, compute: Callable[[], T], *key_parts: Hashable
    ) -> T:
        return self._shared_with.get(stat_key, self)._once(
            (stat_key, *key_parts), compute
        )

    def _once(self, key: Hashable, compute: Callable[[], T]) -> T:
        with self._lock(key):
            if key not in self._known:
                self._known[key] = compute()
            return self._known[key]

    def _lock(self, key: Hashable) -> threading.Lock:
        return self._locks.setdefault(key, threading.Lock())


def check_held_out_share(share: float) -> None:
    if not 0 <= share < 1:
        raise ValueError(
            f"the held-out share must be at least 0 and below 1, not {share}"
        )


def with_predictions(
    features_df: DataFrame, models: Mapping[str, FittedModel | None], member: str = "0"
) -> DataFrame:
    """Add one column of predicted minutes per model. The result is empty if any model could not be fitted."""
    if any(model is None for model in models.values()):
        return features_df.filter("false").withColumns(
            dict.fromkeys(models, F.lit(None).cast("double"))
        )
    ship_library(features_df.sparkSession)
    return features_df.withColumns(
        {name: model.prediction(member, INPUTS) for name, model in models.items()}
    )


def select_training_rows(
    batch: pa.RecordBatch, splits: Splits, split: int
) -> pa.RecordBatch:
    """Return the rows of ``batch`` that belong to the training folds of ``split``."""
    is_training = np.isin(batch["fold"].to_numpy(), list(splits[split]))
    return batch if is_training.all() else batch.filter(is_training)
