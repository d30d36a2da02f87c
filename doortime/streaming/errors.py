"""Streaming jobs for the prediction log. No watermark is used because late entries must always be counted."""

from pyspark.sql import DataFrame

from doortime.functions import metrics
from doortime.operators import slices
from doortime.operators.evaluation import (
    LEADERBOARD_METRICS,
    error_sums,
    filter_scorable,
)
from doortime.sources.keyed_table import KeyedTable, key_range_expr
from doortime.sources.scratch import new_scratch_path
from doortime.sources.tables import dataframe_from_rows
from doortime.streaming.repeats import deduplicate_stream
from doortime.streaming.sinks import Destination, StreamJob


def track_daily_metrics(log_df: DataFrame, destination: Destination) -> StreamJob:
    """Maintain error metrics per model and log date, deduplicating entries by ``entry_no``."""
    entries_df = filter_scorable(log_df).selectExpr(
        "entry_no", "model_name", "to_date(logged_at) AS day", "y_true", "y_pred"
    )
    sums_df = error_sums(
        deduplicate_stream(entries_df, "entry_no"), ["model_name", "day"]
    )
    daily_df = sums_df.selectExpr(
        "model_name", "day", "n", *metrics.metrics_from_sums(LEADERBOARD_METRICS)
    )
    table = KeyedTable(
        log_df.sparkSession,
        destination.table,
        daily_df.schema.toNullable().toDDL(),
        keys=("model_name", "day"),
    )
    return destination.upsert(daily_df, table, lambda batch_df: batch_df)


def track_slice_errors(
    log_df: DataFrame, labels_df: DataFrame, destination: Destination
) -> StreamJob:
    """Maintain error metrics per model, slice and label. Every ``labels_df`` column except ``row_no`` is a slice.

    The table stores running error sums alongside the metrics, and each micro-batch adds to them. The labels are
    partitioned by ``row_no`` range, so a micro-batch reads only the ranges that it has predictions for.
    """
    spark = log_df.sparkSession
    keys = ("model_name", "slice", "label")
    labels_path = new_scratch_path(spark, "labels")
    labels_schema = labels_df.schema.toNullable().toDDL()
    labels_table = KeyedTable(
        spark,
        labels_path,
        labels_schema,
        ("row_no",),
        key_range=key_range_expr("row_no"),
    )
    labels_table.upsert(labels_df, is_unique=True)

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        pruned_labels_df = labels_table.read(
            labels_table.ranges_of(batch_df.selectExpr("train_row_no AS row_no"))
        )
        return slices.aggregate_slice_sums(
            slices.build_labelled_errors(filter_scorable(batch_df), pruned_labels_df),
            labels_df.drop("row_no").columns,
        )

    def with_metrics(sums_df: DataFrame) -> DataFrame:
        return sums_df.selectExpr("*", *metrics.metrics_from_sums(slices.SLICE_METRICS))

    def merge_with_stored_sums(batch_df: DataFrame) -> DataFrame:
        sums_df = aggregate_batch(batch_df)
        return with_metrics(
            slices.pooled(
                sums_df.unionByName(table.read().select(sums_df.columns)), keys
            )
        )

    schema = with_metrics(
        aggregate_batch(dataframe_from_rows(spark, [], log_df.schema))
    ).schema
    table = KeyedTable(spark, destination.table, schema.toNullable().toDDL(), keys)
    return destination.upsert(log_df, table, merge_with_stored_sums)
