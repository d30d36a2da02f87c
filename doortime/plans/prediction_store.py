"""Persistent table of the latest logged prediction per model and labelled order."""

from pyspark.sql import DataFrame, SparkSession

from doortime.operators.stitching import (
    ENTRY_SCHEMA,
    get_latest_predictions,
    filter_valid_entries,
)
from doortime.sources.keyed_table import KeyedTable, key_range_expr

_KEY_COLUMNS = ("model_name", "row_no")
_PREDICTION_SCHEMA = "model_name string, row_no bigint, entry_no bigint, fold int, y double, y_pred double, n_entries bigint"


class PredictionStore:
    """Stores the latest predictions, along with the log entries seen so far for deduplication.

    Both tables are range-partitioned by ``row_no``, with ``range_width`` orders per partition. A merge reads only
    the partitions affected by the incoming entries.
    """

    def __init__(self, spark: SparkSession, base_dir: str, range_width: int = 2**20):
        partition_expr = key_range_expr("row_no", range_width)
        self._entries = KeyedTable(
            spark,
            f"{base_dir}/entries",
            ENTRY_SCHEMA,
            ("entry_no",),
            key_range=partition_expr,
        )
        self._predictions = KeyedTable(
            spark,
            f"{base_dir}/predictions",
            _PREDICTION_SCHEMA,
            _KEY_COLUMNS,
            key_range=partition_expr,
        )

    def merge(self, log_df: DataFrame, targets_df: DataFrame) -> None:
        """Upsert any subset of a prediction log. Idempotent, so it is safe to retry after a partial failure."""
        entries_df = filter_valid_entries(log_df)
        is_initial_load = self._entries.last_version() < 0
        stored_df = self._entries.read(ranges=self._entries.upsert(entries_df))
        if not is_initial_load:
            min_row_no, max_row_no = entries_df.selectExpr(
                "min(row_no)", "max(row_no)"
            ).first()
            targets_df = targets_df.filter(
                targets_df["row_no"].between(min_row_no, max_row_no)
            )
            stored_df = stored_df.join(
                entries_df.select(*_KEY_COLUMNS).distinct(),
                list(_KEY_COLUMNS),
                "left_semi",
            )
        self._predictions.upsert(
            get_latest_predictions(stored_df, targets_df), is_unique=True
        )

    def read(self) -> DataFrame:
        return self._predictions.read()
