"""Deterministic splits of the labelled orders for cross-validation and diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from doortime.operators.splits import (
    COURIER_ID_EXPR,
    split_group_k_fold,
    holdout,
    split_k_fold,
)
from doortime.queries import inputs
from doortime.sources.scratch import stage


def assign_folds(
    spark: SparkSession, data_dir: str, n_folds: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each labelled order to one of ``n_folds`` shuffled, equal-sized folds."""
    return split_k_fold(
        stage(inputs.read_targets(spark, data_dir), "targets"), n_folds, seed
    ).rows


def assign_courier_folds(
    spark: SparkSession, data_dir: str, n_folds: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each labelled order to a fold, keeping all of a courier's orders in the same fold (group k-fold)."""
    couriers_df = inputs.read_labelled_orders(spark, data_dir).selectExpr(
        "row_no", f"{COURIER_ID_EXPR} AS courier"
    )
    return split_group_k_fold(
        stage(couriers_df, "couriers"), "courier", n_folds, seed
    ).rows


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Assign each labelled order a role in the 80/20 diagnostic split: 'fit', 'validation' or 'holdout'."""
    return holdout(
        stage(inputs.read_targets(spark, data_dir), "targets"), seed
    ).rows.select("row_no", "y", "role")
