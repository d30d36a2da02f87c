"""Derive the 26 model features of an order. Like cleaning, this is a stateless, row-level transformation."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doortime.functions import numbers, text
from doortime.operators.cleaning import (
    COORDINATES,
    DEFAULT_LIMITS,
    CleaningLimits,
    clean,
)
from doortime.schema import (
    FEATURES,
    NOMINAL_FEATURES,
    NUMERIC_FEATURES,
    TRAFFIC,
    UNKNOWN,
)

MINUTES_PER_DAY = 1440

# A courier id starts with the town code, followed by 'RES'.
TOWN_PATTERN = "^([A-Za-z]+?)RES"

# Feature groups that are masked together in ablation experiments.
ABLATIONS = {
    "no_dist": ("distance_km", "coords_missing"),
    "no_time": (
        "order_hour",
        "order_minute_of_day",
        "picked_minute_of_day",
        "prep_time_min",
        "order_time_missing",
    ),
}

# SQL expressions for derived features. All other features pass through from the column of the same name.
_DERIVED_FEATURES = {
    "order_hour": "CAST(floor(time_orderd / 60) AS DOUBLE)",
    "order_minute_of_day": "time_orderd",
    "picked_minute_of_day": "time_order_picked",
    "prep_time_min": f"time_order_picked - time_orderd + IF(time_order_picked < time_orderd, {MINUTES_PER_DAY}, 0)",
    "weekday": "CAST(weekday(order_date) AS DOUBLE)",
    "is_weekend": "IF(weekday(order_date) >= 5, 1D, 0D)",
    "day_of_month": "CAST(dayofmonth(order_date) AS DOUBLE)",
    "month": "CAST(month(order_date) AS DOUBLE)",
    "age_missing": "IF(delivery_person_age IS NULL, 1D, 0D)",
    "ratings_missing": "IF(delivery_person_ratings IS NULL, 1D, 0D)",
    "order_time_missing": "IF(time_orderd IS NULL, 1D, 0D)",
    "coords_missing": "IF(distance_km IS NULL, 1D, 0D)",
    "driver_city": "nullif(driver_city, '')",
}


def derive_features(cleaned_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the ``keep`` columns of the cleaned orders, followed by the 26 features."""
    enriched_df = cleaned_df.withColumns(
        {
            "distance_km": F.expr(numbers.great_circle_km(*COORDINATES)),
            "driver_city": F.regexp_extract("delivery_person_id", TOWN_PATTERN, 1),
        }
    )
    return enriched_df.selectExpr(
        *map(text.identifier, keep),
        *(f"{_DERIVED_FEATURES.get(f, f)} AS {f}" for f in FEATURES),
    )


def featurize(
    orders: DataFrame, keep: Sequence[str] = (), limits: CleaningLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Clean raw orders and derive their features."""
    return derive_features(clean(orders, limits), keep)


def mask_features(features_df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Replace the named features with a constant (0, or 'unknown' for strings) so that models cannot use them."""
    return features_df.withColumns(
        {name: _mask_value(name) for name in validate_feature_names(names)}
    )


def with_ablations(
    features_df: DataFrame, variants: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replicate each row per ``variant`` and mask that variant's features, evaluating ``features_df`` only once."""
    masked_cols = {}
    for name in validate_feature_names(
        name for names in variants.values() for name in names
    ):
        is_masked = F.col("variant").isin(
            [variant for variant, names in variants.items() if name in names]
        )
        masked_cols[name] = F.when(is_masked, _mask_value(name)).otherwise(F.col(name))
    return features_df.select(
        F.explode(F.lit(list(variants))).alias("variant"), "*"
    ).withColumns(masked_cols)


def validate_feature_names(names: Iterable[str]) -> tuple[str, ...]:
    """Return ``names`` as a tuple, raising ``ValueError`` if any is not a model feature."""
    names = tuple(names)
    if unknown_names := [name for name in names if name not in FEATURES]:
        raise ValueError(f"not among the model features: {unknown_names}")
    return names


def count_feature_kinds(columns: Iterable[str] = FEATURES) -> dict[str, int]:
    """Count the numeric, ordinal and nominal features in ``columns``."""
    column_set = set(columns)
    features_by_kind = {
        "numeric": NUMERIC_FEATURES,
        "ordinal": (TRAFFIC,),
        "nominal": NOMINAL_FEATURES,
    }
    return {
        kind: len(column_set.intersection(names))
        for kind, names in features_by_kind.items()
    }


def _mask_value(name: str) -> Column:
    return F.lit(0.0 if name in NUMERIC_FEATURES else UNKNOWN)
