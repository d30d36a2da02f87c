"""Reduce a prediction log containing duplicates and corrections to one prediction per model and order."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.functions import numbers, text

ENTRY_SCHEMA = "entry_no bigint, model_name string, row_no bigint, fold int, y_pred double, logged_at timestamp_ntz"


def filter_valid_entries(log_df: DataFrame) -> DataFrame:
    """Return the log entries with a finite prediction, projected to ``ENTRY_SCHEMA``. Duplicates are retained."""
    valid_df = log_df.filter(numbers.is_finite("y_pred"))
    return valid_df.selectExpr(
        "entry_no",
        "model_name",
        "train_row_no AS row_no",
        "fold",
        "y_pred",
        "logged_at",
    )


def get_latest_predictions(entries_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Return the latest entry per model and order, inner-joined with the target ``y`` from ``targets_df``.

    ``entries_df`` must already be deduplicated. Entries are aggregated before the join, so an order with many
    predictions contributes only one row per model and does not skew it.
    """
    latest_df = entries_df.groupBy("model_name", "row_no").agg(
        F.expr("max(struct(logged_at, entry_no, fold, y_pred)) AS latest"),
        F.expr("count(*) AS n_entries"),
    )
    return latest_df.join(targets_df.select("row_no", "y"), "row_no").select(
        "model_name",
        "row_no",
        "latest.entry_no",
        "latest.fold",
        "y",
        "latest.y_pred",
        "n_entries",
    )


def blend_predictions(
    predictions_df: DataFrame, weights: Mapping[str, float]
) -> DataFrame:
    """The weighted sum of the named models' ``latest_predictions``, for the orders that all of them predicted.

    Gives ``row_no``, ``y``, a column per model, ``prediction`` and ``residual``.
    """
    selected_df = predictions_df.filter(F.col("model_name").isin(*weights))
    model_cols = (
        F.max(F.when(F.col("model_name") == name, F.col("y_pred"))).alias(name)
        for name in weights
    )
    blend_expr = " + ".join(
        f"{numbers.double(weight)} * {text.identifier(name)}"
        for name, weight in weights.items()
    )
    pivoted_df = (
        selected_df.groupBy("row_no", "y")
        .agg(*model_cols)
        .selectExpr("*", f"{blend_expr} AS prediction")
    )
    return pivoted_df.filter("prediction IS NOT NULL").selectExpr(
        "*", "prediction - y AS residual"
    )
