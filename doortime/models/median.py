"""The median baseline, which every other model should outperform."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from doortime.functions import numbers
from doortime.models.encoders import Inputs
from doortime.models.fitting import TrainingSet
from doortime.operators.profile import Profile


@dataclass(frozen=True, eq=False)
class FittedMedian:
    values: Sequence[float]

    def prediction(self, member: str, inputs: Inputs) -> Column:
        return F.expr(f"get({numbers.double_array_literal(self.values)}, {member})")


@dataclass(frozen=True)
class Median:
    """Predicts the exact median of the training targets."""

    def fit(self, data: TrainingSet) -> FittedMedian:
        return FittedMedian(
            [
                median or 0.0
                for (median,) in Profile(data.rows, ["y"], data.splits).medians()
            ]
        )
