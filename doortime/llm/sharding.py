"""Split a corpus into shards of nearly equal byte size using histogram sort (Kalé and Krishnan, 1993).

The sort key is a hash of the text followed by a hash of the id, which randomises row order while keeping identical
texts adjacent. Each round counts the exact bytes below a set of probe keys and refines only the ranges that contain an
unresolved boundary. The text is then shuffled once. Each shard is sorted in several partitions, so it can be much
larger than a single task, and the same counts provide each partition's starting slot.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.functions.lookup import binary_search_floor
from doortime.functions.text import string_literals
from doortime.llm.expressions import hex64
from doortime.llm.rows import pack_passthrough, unpack_passthrough
from doortime.session import get_shuffle_partitions
from doortime.sources.scratch import stage, stage_and_measure

_TEXT_HASH_DIGITS = 16
_SORT_KEY = f"concat({hex64('xxhash64(text)')}, {hex64('xxhash64(doc_id)')})"
_ROW_BYTES = "coalesce(octet_length(text), 0) + 1L"
# This sorts after every hexadecimal digit.
_MAX_KEY_SENTINEL = "g"
_PROBES_PER_ROUND = 4096


@dataclass(frozen=True, order=True)
class _Splitter:
    """A boundary between keys, with the cumulative byte and row counts below it."""

    bytes_below: int
    rows_below: int
    key: str


@dataclass(frozen=True)
class _KeyRange:
    """The rows between two adjacent probes. ``prefix`` is the common prefix of their keys."""

    start: _Splitter
    end: _Splitter
    prefix: str

    @property
    def has_one_key(self) -> bool:
        return self.prefix == self.start.key

    @property
    def n_rows(self) -> int:
        return self.end.rows_below - self.start.rows_below


@dataclass(frozen=True)
class _SplitTarget:
    """A splitter's target byte offset and allowed error. ``group_tolerance`` applies to groups of identical texts."""

    bytes_below: float
    tolerance: float
    group_tolerance: float

    def nearer_end(self, keys: _KeyRange) -> _Splitter:
        return min(
            keys.start,
            keys.end,
            key=lambda splitter: abs(splitter.bytes_below - self.bytes_below),
        )

    def is_met_beside(self, keys: _KeyRange) -> bool:
        max_error = (
            self.tolerance
            if len(keys.prefix) < _TEXT_HASH_DIGITS
            else self.group_tolerance
        )
        return abs(self.nearer_end(keys).bytes_below - self.bytes_below) <= max_error


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.001,
    group_tolerance: float = 0.02,
) -> DataFrame:
    """Return ``docs`` in shard order with ``size`` (``text`` bytes plus a newline), ``shard`` and a gapless ``slot``.

    Each boundary deviates from its ideal offset by at most ``tolerance`` times the mean shard size, or by half the row
    that straddles it. Identical texts share a shard unless the deviation would exceed both ``group_tolerance`` times
    the mean shard size and the size of the largest row.

    Null and empty texts have size 1, and long texts are never split. Null ids are ordered like any other id. Rows with
    the same id and text are adjacent; a large group of such duplicates is split like any other group, at a point that
    may depend on the input's physical layout. Small inputs may leave some shards empty, and empty input yields an empty
    result. Other columns are preserved unless they share a name with an output column.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = pack_passthrough(docs, None, key=_SORT_KEY, size=_ROW_BYTES)
    sizes_df, stats = stage_and_measure(
        keyed_df.drop("carried"), "sizes", total="sum(size)", largest="max(size)"
    )
    parts_per_shard = math.ceil(get_shuffle_partitions(docs.sparkSession) / n_shards)
    n_parts = n_shards * parts_per_shard
    shard_bytes = (stats["total"] or 0) / n_shards
    part_bytes = shard_bytes / parts_per_shard
    shard_tolerances = tolerance * shard_bytes, max(
        group_tolerance * shard_bytes, stats["largest"] or 0
    )
    part_tolerances = part_bytes / 4, part_bytes / 4
    targets = [
        _SplitTarget(
            part * part_bytes,
            *(part_tolerances if part % parts_per_shard else shard_tolerances),
        )
        for part in range(1, n_parts if shard_bytes else 1)
    ]
    splitters, hot_keys = _find_splitters(sizes_df, targets)
    if hot_keys:
        keyed_df, sizes_df = _salt_hot_keys(keyed_df, sizes_df, hot_keys)
        splitters, _ = _find_splitters(sizes_df, targets)
    starts = [_Splitter(0, 0, ""), *splitters]
    slot_offsets = [
        start.rows_below - starts[part - part % parts_per_shard].rows_below
        for part, start in enumerate(starts)
    ]

    parts_df = keyed_df.withColumn(
        "part", F.expr(binary_search_floor([start.key for start in starts], "key"))
    )
    slot_offset_sql = f"array({', '.join(f'{slot}L' for slot in slot_offsets)})[part]"
    sharded_df = parts_df.repartitionById(n_parts, "part").selectExpr(
        "*",
        f"CAST(part DIV {parts_per_shard} AS INT) AS shard",
        f"{slot_offset_sql} + row_number() OVER (PARTITION BY part ORDER BY key) - 1 AS slot",
    )
    return unpack_passthrough(sharded_df, "size", "shard", "slot")


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write ``docs`` as Parquet to the new directory ``path``, partitioned by shard. File name order is slot order."""
    assign_shards(docs, n_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _find_splitters(
    sizes_df: DataFrame, targets: Sequence[_SplitTarget]
) -> tuple[list[_Splitter], list[str]]:
    """Return a splitter for each target, plus any hot keys with too many rows to meet a target within tolerance."""
    splitters = []
    hot_keys = set()
    starts_by_prefix = {"": _Splitter(0, 0, "")}
    while targets:
        ranges = _refine_ranges(sizes_df, starts_by_prefix)
        lower_bounds = [key_range.start.bytes_below for key_range in ranges]
        unresolved = {}
        for target in targets:
            key_range = ranges[bisect_right(lower_bounds, target.bytes_below) - 1]
            if target.is_met_beside(key_range) or key_range.n_rows == 1:
                splitters.append(target.nearer_end(key_range))
            elif key_range.has_one_key:
                splitters.append(target.nearer_end(key_range))
                hot_keys.add(key_range.prefix)
            else:
                unresolved[target] = key_range
        depth = min(
            (len(key_range.prefix) for key_range in unresolved.values()), default=0
        )
        targets = list(unresolved)
        starts_by_prefix = {
            key_range.prefix[:depth]: key_range.start
            for key_range in unresolved.values()
        }
    return sorted(splitters), sorted(hot_keys)


def _salt_hot_keys(
    keyed_df: DataFrame, sizes_df: DataFrame, hot_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return both DataFrames with a per-row salt appended to every key in ``hot_keys``.

    Duplicate rows differ only by their position in the input, so the salt is nondeterministic. The salted rows are
    staged to keep the counts and the shuffle consistent across task retries.
    """
    is_hot_key = F.col("key").isin(hot_keys)
    salted_key = F.expr(
        f"concat(key, {hex64('xxhash64(monotonically_increasing_id())')})"
    )
    salted_df = stage(
        keyed_df.filter(is_hot_key).withColumn("key", salted_key), "copies"
    )
    return keyed_df.filter(~is_hot_key).unionByName(salted_df), sizes_df.filter(
        ~is_hot_key
    ).unionByName(salted_df.drop("carried"))


def _refine_ranges(
    sizes_df: DataFrame, starts_by_prefix: dict[str, _Splitter]
) -> list[_KeyRange]:
    """Subdivide ranges with equal-length prefixes by their next digits, and count bytes and rows below each boundary."""
    depth = len(next(iter(starts_by_prefix)))
    n_digits = max(1, round(math.log(_PROBES_PER_ROUND / len(starts_by_prefix), 16)))
    in_range_df = sizes_df.filter(
        f"left(key, {depth}) IN ({string_literals(starts_by_prefix)})"
    )
    histogram_df = in_range_df.groupBy(F.expr(f"left(key, {depth + n_digits})")).agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    )
    running_totals = dict(starts_by_prefix)
    ranges = []
    for probe, min_key, max_key, n_bytes, n_rows in sorted(histogram_df.collect()):
        previous = running_totals[probe[:depth]]
        start = _Splitter(previous.bytes_below, previous.rows_below, min_key)
        end = _Splitter(
            previous.bytes_below + n_bytes,
            previous.rows_below + n_rows,
            max_key + _MAX_KEY_SENTINEL,
        )
        ranges.append(_KeyRange(start, end, commonprefix([min_key, max_key])))
        running_totals[probe[:depth]] = end
    return ranges
