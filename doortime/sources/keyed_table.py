"""A merge-on-read Parquet table with one current row per key, for jobs that upsert incrementally."""

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doortime.operators.joins import latest_per_key
from doortime.sources import filesystem
from doortime.sources.tables import dataframe_from_rows

INDEX_FILE = "_index.json"
SINGLE_KEY_RANGE = "0"


def key_range_expr(column: str, width: int = 2**20) -> str:
    """Return SQL that buckets an integer key into ranges of ``width``, wrapping around to cap the count at 4,096."""
    return f"pmod({column} DIV {width}, 4096)"


@dataclass(frozen=True)
class KeyedTable:
    """A table where each upsert writes only its own rows, partitioned by the SQL expression ``key_range``.

    An index lists the active segments (partition directories) and is replaced last, so a crash leaves the table
    unchanged. For each key, the row with the greatest ``newest_by`` is current; ties go to the latest upsert.
    Compaction is tiered: once a range has ``merge_after`` segments in the same tier, only those are merged, which keeps
    write amplification low as the table ages. Superseded segments are never read again; deleting them is left to the
    owner's retention policy.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    newest_by: tuple[str, ...] = ()
    key_range: str = SINGLE_KEY_RANGE
    merge_after: int = 8

    def read(self, ranges: Iterable[str] | None = None) -> DataFrame:
        """Return the current row for each key. If ``ranges`` is given, scan only the files of those key ranges."""
        active_segments = self._index()["ranges"]
        segment_lists = [
            active_segments[name]
            for name in (active_segments if ranges is None else ranges)
            if name in active_segments
        ]
        if not segment_lists:
            return dataframe_from_rows(self.spark, [], self.schema)
        stored_df = self._scan(
            folder for segments in segment_lists for folder, _ in segments
        )
        return (
            stored_df if max(map(len, segment_lists)) == 1 else self._current(stored_df)
        ).drop("version")

    def ranges_of(self, df: DataFrame) -> list[str]:
        """Return the distinct key ranges in ``df``."""
        return [
            name
            for (name,) in df.selectExpr(f"string({self.key_range})")
            .distinct()
            .collect()
        ]

    def last_version(self) -> int:
        """Return the version of the last committed upsert, or -1 if there is none."""
        return self._index()["version"]

    def upsert(
        self, df: DataFrame, version: int | None = None, is_unique: bool = False
    ) -> list[str]:
        """Upsert ``df`` and return the affected key ranges. Set ``is_unique`` if ``df`` already has one row per key.

        Streams pass their batch ID as ``version``; an already committed version is skipped, so replays are idempotent.
        """
        index = self._index()
        version = index["version"] + 1 if version is None else version
        active_segments = index["ranges"]
        if version <= index["version"]:
            return []
        df = df.select(
            *StructType.fromDDL(self.schema).names,
            F.lit(version).cast("bigint").alias("version"),
        )
        tier = 0
        affected_ranges = to_compact = self._write(
            df if is_unique else self._current(df), version, tier, active_segments
        )
        while to_compact := [
            name
            for name in to_compact
            if sum(segment_tier == tier for _, segment_tier in active_segments[name])
            >= self.merge_after
        ]:
            merged_df = self._scan(
                [
                    active_segments[name].pop()[0]
                    for name in to_compact
                    for _ in range(self.merge_after)
                ]
            )
            tier += 1
            self._write(self._current(merged_df), version, tier, active_segments)
        content = json.dumps({"version": version, "ranges": active_segments}).encode()
        filesystem.replace_bytes(self.spark, f"{self.path}/{INDEX_FILE}", content)
        return affected_ranges

    def _write(
        self, df: DataFrame, version: int, tier: int, active_segments: dict[str, list]
    ) -> list[str]:
        """Write ``df`` by key range, overwriting any failed attempt, and add the segments to ``active_segments``."""
        folder = f"version={version}/tier={tier}"
        ranged_df = df.withColumn("key_range", F.expr(self.key_range))
        rebalanced_df = (
            ranged_df
            if self.key_range == SINGLE_KEY_RANGE
            else ranged_df.hint("rebalance", "key_range")
        )
        writer = rebalanced_df.write.partitionBy("key_range")
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            f"{self.path}/{folder}"
        )
        partition_paths = filesystem.children(
            self.spark, f"{self.path}/{folder}", "key_range="
        )
        range_names = [path.rpartition("=")[2] for path in partition_paths]
        for name in range_names:
            active_segments.setdefault(name, []).append(
                [f"{folder}/key_range={name}", tier]
            )
        return range_names

    def _current(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.keys, (*self.newest_by, "version"))

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        paths = (f"{self.path}/{folder}" for folder in folders)
        return self.spark.read.schema(f"{self.schema}, version bigint").parquet(*paths)

    def _index(self) -> dict:
        path = f"{self.path}/{INDEX_FILE}"
        if filesystem.exists(self.spark, path):
            return filesystem.read_json(self.spark, path)
        return {"version": -1, "ranges": {}}
