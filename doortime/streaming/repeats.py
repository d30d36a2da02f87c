"""Streaming deduplication."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per ``key``, however late a duplicate arrives. The state holds every key and nothing else.

    Unlike in a batch job, Spark does no map-side deduplication, so a hot key would skew the shuffle onto one task.
    Each Arrow batch is therefore deduplicated first. Keys may be numbers or strings; all nulls count as one key.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(pc.index_in(batch[key].unique(), batch[key]))
            for batch in batches
        )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
