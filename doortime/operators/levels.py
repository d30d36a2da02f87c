"""Categorical encoding of nominal features: ordinal codes, one-hot indices and unseen level detection.

Everything is implemented with joins and aggregations, so it scales to any cardinality.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.functions import text
from doortime.operators.distributions import value_counts
from doortime.operators.joins import join_key_aggregates, row_bytes
from doortime.operators.ranking import with_row_number
from doortime.schema import NOMINAL_FEATURES, TRAFFIC, TRAFFIC_LEVELS
from doortime.sources.scratch import stage, stage_and_measure

# Ordinal encoding from 0 (lightest traffic) to 3 (heaviest); null for any other value.
_TRAFFIC_CASES = " ".join(
    f"WHEN {text.literal(level)} THEN {code}"
    for code, level in enumerate(TRAFFIC_LEVELS)
)
TRAFFIC_CODE = f"CASE {TRAFFIC} {_TRAFFIC_CASES} END"


class Vocabulary:
    """The distinct levels of each nominal feature in a DataFrame.

    A level's code is its zero-based index within its feature, sorted by code point. One-hot slots are assigned
    feature by feature: the levels in code order, followed by a null slot if the feature contains nulls.
    """

    def __init__(self, features: DataFrame):
        counts = value_counts(features, NOMINAL_FEATURES).withColumnRenamed(
            "value", "level"
        )
        counts, self._measured = stage_and_measure(
            counts,
            "level-counts",
            size=f"coalesce(sum({row_bytes(counts)}), 0)",
            n_slots="count(*)",
            **{
                f"{name}_slots": f"count_if(feature = '{name}')"
                for name in NOMINAL_FEATURES
            },
            **{
                f"{name}_nulls": f"count_if(feature = '{name}' AND level IS NULL)"
                for name in NOMINAL_FEATURES
            },
        )
        self.n_slots: int = self._measured["n_slots"]
        ranked = with_row_number(
            counts.filter("level IS NOT NULL"), ["level"], ["feature"], self.n_slots
        )
        self.codes = stage(
            ranked.selectExpr(
                "feature", "level", "CAST(place - 1 AS INT) AS code", "n"
            ),
            "level-codes",
        )

    def encode_for_trees(self, features: DataFrame) -> DataFrame:
        """Replace traffic and the nominal features with their codes; null or unseen nominal levels become -1."""
        codes = {
            name: F.expr(f"coalesce({name}_code, -1)") for name in NOMINAL_FEATURES
        }
        return (
            self._with_codes(features)
            .withColumns(codes | {TRAFFIC: F.expr(TRAFFIC_CODE)})
            .select(features.columns)
        )

    def indicator_slots(self, features: DataFrame, key: str) -> DataFrame:
        """Return ``(<key>, feature, level, slot, n_slots)`` per row and nominal feature; ``slot`` is null if unseen."""
        structs, first_slot = [], 0
        for name in NOMINAL_FEATURES:
            next_slot = first_slot + self._measured[f"{name}_slots"]
            null_slot = next_slot - 1 if self._measured[f"{name}_nulls"] else "NULL"
            slot = f"IF({name} IS NULL, {null_slot}, {first_slot} + {name}_code)"
            structs.append(
                f"struct('{name}' AS feature, {name} AS level, {slot} AS slot)"
            )
            first_slot = next_slot
        slots_expr = f"inline(array({', '.join(structs)}))"
        return self._with_codes(features).selectExpr(
            key, slots_expr, f"{self.n_slots} AS n_slots"
        )

    def _with_codes(self, features: DataFrame) -> DataFrame:
        for name in NOMINAL_FEATURES:
            codes = self.codes.filter(f"feature = '{name}'").selectExpr(
                f"level AS {name}", "n", f"code AS {name}_code"
            )
            features = join_key_aggregates(
                features, codes, name, self._measured["size"]
            )
        return features


def find_unseen_levels(features: DataFrame, fitted_on: DataFrame) -> DataFrame:
    """Return the levels in ``features`` unknown to a model trained on ``fitted_on``, with their count and share."""
    counts = value_counts(features, (TRAFFIC, *NOMINAL_FEATURES))
    counts, stats = stage_and_measure(
        counts, "level-counts", n_rows=f"sum(IF(feature = '{TRAFFIC}', n, 0))"
    )
    is_known_traffic = (
        f"feature = '{TRAFFIC}' AND value IN ({text.string_literals(TRAFFIC_LEVELS)})"
    )
    return (
        counts.filter(f"value IS NOT NULL AND NOT ({is_known_traffic})")
        .join(
            value_counts(fitted_on, NOMINAL_FEATURES), ["feature", "value"], "left_anti"
        )
        .select(
            "feature",
            F.col("value").alias("level"),
            "n",
            (F.col("n") / F.lit(stats["n_rows"])).alias("share"),
        )
    )
