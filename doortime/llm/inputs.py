"""Readers for corpus tables and tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from doortime.sources import filesystem
from doortime.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# A Parquet file up to this size usually has one row group, which only one task can read.
_MAX_SINGLE_ROW_GROUP_BYTES = 2**26
_MIN_TASK_BYTES = 2**19


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``, repartitioning it for parallelism if it is a single small file."""
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if (
        n_bytes := filesystem.file_size(spark, path)
    ) is None or n_bytes > _MAX_SINGLE_ROW_GROUP_BYTES:
        return df
    n_partitions = min(
        spark.sparkContext.defaultParallelism, n_bytes // _MIN_TASK_BYTES
    )
    return df.repartition(n_partitions, df.columns[0]) if n_partitions > 1 else df


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{file_name}"


def read_tokenizer(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file from a local path or URI. The file does not need to exist on the executors."""
    return (
        filesystem.read_bytes(spark, path) if "://" in path else Path(path).read_bytes()
    )
