"""Streaming sinks. Each job's directory contains its output ``table`` and the ``checkpoint`` it resumes from.

A job processes the available data and stops, unless given a trigger ``interval`` such as '1 minute' to keep running.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from doortime.session import state_on_disk
from doortime.sources import filesystem
from doortime.sources.keyed_table import KeyedTable


@dataclass(frozen=True)
class StreamJob:
    """A started streaming ``query``. ``read`` returns the output committed so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


@dataclass(frozen=True)
class Destination:
    folder: str
    interval: str | None = None

    @property
    def table(self) -> str:
        return f"{self.folder}/table"

    def append(self, stream_df: DataFrame) -> StreamJob:
        """Append ``stream_df`` to a Parquet table. The file sink logs committed files, so replays are idempotent."""
        query = self._start(
            stream_df.sparkSession,
            stream_df.writeStream.format("parquet").option("path", self.table),
        )
        return StreamJob(
            query,
            lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(
                self.table
            ),
        )

    def upsert(
        self,
        stream_df: DataFrame,
        table: KeyedTable,
        transform: Callable[[DataFrame], DataFrame],
    ) -> StreamJob:
        """Upsert each micro-batch after ``transform``, which must return one row per key. Batch IDs detect replays."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > table.last_version():
                table.upsert(transform(batch_df), batch_id, is_unique=True)
            else:
                # This batch is already committed, but it must still be evaluated for the state store to advance.
                batch_df.write.format("noop").mode("overwrite").save()

        writer = stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
        return StreamJob(self._start(stream_df.sparkSession, writer), table.read)

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, unless the table comes from another checkpoint, whose batch numbers mean other rows."""
        checkpoint_dir = f"{self.folder}/checkpoint"
        query_id_path = f"{self.table}/_stream.json"
        stored_query_id = _read_query_id(spark, query_id_path)
        if stored_query_id and stored_query_id != _read_query_id(
            spark, f"{checkpoint_dir}/metadata"
        ):
            raise ValueError(
                f"{self.table} was written from another checkpoint; restore that one or use a new folder"
            )
        triggered_writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        with state_on_disk(spark):
            query = triggered_writer.option(
                "checkpointLocation", checkpoint_dir
            ).start()
        if not stored_query_id:
            filesystem.write_json(spark, query_id_path, {"id": str(query.id)})
        return query


def _read_query_id(spark: SparkSession, path: str) -> str | None:
    return (
        filesystem.read_json(spark, path)["id"]
        if filesystem.exists(spark, path)
        else None
    )
