"""Batch and streaming readers for the input Parquet tables, and a writer for result tables."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doortime.schema import ORDER_FIELDS, RAW_TARGET

_RAW_ORDER_SCHEMA = ", ".join(f"{name} string" for name in ORDER_FIELDS)

SCHEMAS = {
    "train_orders": f"row_no bigint, {_RAW_ORDER_SCHEMA}, {RAW_TARGET} string",
    "test_orders": f"row_no bigint, {_RAW_ORDER_SCHEMA}",
    "submitted_predictions": "batch_name string, row_no bigint, id string, prediction double",
    "order_file_lines": "file_name string, line_no bigint, line_text string",
    "order_feed": f"message_no bigint, sent_at timestamp_ntz, {_RAW_ORDER_SCHEMA}, {RAW_TARGET} string, courier_note string",
    "ladder_results": (
        "result_no bigint, run_no bigint, n_folds int, seed int, n_rows bigint, variant string, mae double, "
        "rmse double, within_5min double, bias double, mae_fold_std double, fit_time_s double"
    ),
    "prediction_log": (
        "entry_no bigint, model_name string, train_row_no bigint, fold int, "
        "y_true double, y_pred double, logged_at timestamp_ntz"
    ),
}


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_orders(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw orders table, repartitioning it if needed so that cleaning runs in parallel."""
    return repartition_small_scan(read_table(spark, data_dir, name))


def repartition_small_scan(df: DataFrame, key: str | None = None) -> DataFrame:
    """Repartition by ``key`` (default: the first column) if the scan would leave at least half of the cores idle.

    Order text compresses very well and cleaning it is the expensive step, so input size underestimates the work.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    if not 0 < 2 * n_partitions <= n_cores:
        return df
    return df.repartition(min(n_cores, 8 * n_partitions), key or df.columns[0])


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes_per_batch: int = 2**36
) -> DataFrame:
    """Read a table as a file stream, processing any backlog in micro-batches of about ``max_bytes_per_batch``."""
    # The file source requires a directory or a glob; this glob matches both single-file and directory tables.
    pattern = f"{data_dir}/{name}[.]parquet"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    return reader.parquet(pattern)


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as table ``name`` in ``folder``, overwriting any existing table, and read it back."""
    path = table_path(folder, name)
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dataframe_from_rows(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from rows on the driver, such as a model's weights or its training curve."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def dataframe_from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Like ``dataframe_from_rows``, but for records keyed by column name. Keys not in ``schema`` are ignored."""
    struct = StructType.fromDDL(schema)
    return dataframe_from_rows(
        spark, ([record[name] for name in struct.names] for record in records), struct
    )
