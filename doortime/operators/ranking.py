"""Row numbers, running totals and ranks over groups of any size.

A window function sorts each group in a single task. These operators range-partition the group instead: tasks
compute local results within each range, and a small table of range totals provides the offsets.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.functions.windows import over_clause
from doortime.operators.joins import join_key_aggregates, join_null_safe, row_bytes
from doortime.session import estimate_num_partitions
from doortime.sources.scratch import stage, stage_and_measure

# Use a plain window function when the row count is known to be at most this.
MAX_WINDOW_ROWS = 250_000


def with_row_number(
    rows: DataFrame,
    order: Sequence[str],
    keys: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group sorted by ``order``. Pass ``n_rows`` if it is known."""
    if _fits_single_window(n_rows):
        return rows.selectExpr(
            "*", f"CAST(row_number() {over_clause(keys, order)} AS BIGINT) AS place"
        )
    ordered = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    return with_row_number_from_sorted_runs(
        ordered.withColumn("_range", F.spark_partition_id()), ["_range"], keys
    ).drop("_range")


def with_row_number_from_sorted_runs(
    rows: DataFrame, run_cols: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add the row number ``place`` to presorted runs, which are identified and ordered by ``run_cols``.

    Each run must be contiguous and sorted within a single partition.
    """
    with_ids = stage(
        rows.withColumn("_serial", F.monotonically_increasing_id()), "runs"
    )
    runs = with_ids.groupBy(*keys, *run_cols).agg(
        F.expr("count(*) AS size"), F.expr("max(_serial) AS last")
    )
    offsets = stage(
        runs.selectExpr(
            *keys,
            *run_cols,
            f"sum(size) {over_clause(keys, run_cols)} - last AS _shift",
        ),
        "run-offsets",
    )
    with_offsets = join_null_safe(with_ids, offsets, [*keys, *run_cols])
    return with_offsets.selectExpr(
        "* EXCEPT (_serial, _shift)", "_serial + _shift AS place"
    )


def with_row_number_by_unique_key(
    rows: DataFrame, number: str, per: str | None = None
) -> DataFrame:
    """Add the row number ``place``, ordered by an integer column ``number`` that is unique globally or ``per`` group.

    Consecutive keys, typical of rows read from a file, only need an offset, which avoids a shuffle.
    """
    keys = [per] if per else []
    key_ranges = rows.groupBy(*keys).agg(
        F.expr("count(*) AS n"),
        F.expr(f"min({number}) AS _first"),
        F.expr(f"min({number}) + (count(*) - 1) < max({number}) AS _has_gaps"),
    )
    if per:
        size_expr = f"coalesce(sum({row_bytes(key_ranges)}), 0)"
        key_ranges, stats = stage_and_measure(
            key_ranges,
            "extents",
            n="sum(n)",
            _has_gaps="max(_has_gaps)",
            size=size_expr,
        )
        with_min_key = join_key_aggregates(rows, key_ranges, per, stats["size"])
    else:
        stats = key_ranges.first()
        with_min_key = rows.withColumn("_first", F.lit(stats["_first"]))
    if stats["_has_gaps"]:
        return with_row_number(rows, [number], keys, stats["n"])
    return with_min_key.select(*rows.columns, F.expr(f"{number} - _first + 1 AS place"))


def running_totals(
    counts: DataFrame,
    keys: Sequence[str],
    weights: Mapping[str, str],
    n_rows: int | None = None,
) -> DataFrame:
    """Sum each weight per group and ``value``, over smaller values (``_before``) and over the group (``_total``).

    ``counts`` must be pre-aggregated to a few rows per value, so that ties cannot skew the range partitions.
    """
    sums = [F.expr(f"sum({sql}) AS {name}") for name, sql in weights.items()]
    if _fits_single_window(n_rows):
        per_value = counts.repartition(*keys).groupBy(*keys, "value").agg(*sums)
        return per_value.selectExpr(
            "*",
            *_preceding_sum_exprs(weights, keys, "value", "before"),
            *_total_sum_exprs(weights, keys),
        )
    # Spark resamples range boundaries in every job, so materialize the rows together with their partition ID.
    n_ranges = estimate_num_partitions(counts.sparkSession, n_rows)
    range_keys = [*keys, "_range"]
    partitioned = counts.repartitionByRange(n_ranges, *keys, "value").withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = stage(partitioned, "ranges")
    per_range = partitioned.groupBy(*range_keys).agg(*sums)
    offset_exprs = *_preceding_sum_exprs(
        weights, keys, "_range", "offset"
    ), *_total_sum_exprs(weights, keys)
    offsets = per_range.selectExpr(
        *range_keys, *offset_exprs, f"count(*) {over_clause(keys)} > 1 AS _is_cut"
    )
    # Only the first and last group of a range can span multiple ranges, which bounds the size of this broadcast.
    offsets = F.broadcast(stage(offsets.filter("_is_cut"), "range-offsets"))
    per_value = (
        partitioned.repartitionById(n_ranges, "_range")
        .groupBy(*range_keys, "value")
        .agg(*sums)
    )
    local_exprs = *_preceding_sum_exprs(
        weights, range_keys, "value", "within"
    ), *_total_sum_exprs(weights, range_keys, "in_range")
    return join_null_safe(
        per_value.selectExpr("*", *local_exprs), offsets, range_keys, "left"
    ).selectExpr(
        *(*keys, "value", *weights),
        *(
            f"coalesce({name}_offset, 0) + {name}_within AS {name}_before"
            for name in weights
        ),
        *(
            f"coalesce({name}_total, {name}_in_range) AS {name}_total"
            for name in weights
        ),
    )


def with_average_ranks(rows: DataFrame, rank_cols: Mapping[str, str]) -> DataFrame:
    """Add 1-based global ranks. Ties get their average rank and nulls get a null rank.

    ``rank_cols`` maps each output column to the double column it ranks. ``rows`` is scanned twice.
    """
    exploded = rows.selectExpr(
        f"posexplode(array({', '.join(rank_cols.values())})) AS (feature, value)"
    )
    counts = (
        exploded.filter("value IS NOT NULL")
        .groupBy("feature", "value")
        .agg(F.count("*").alias("n"))
    )
    counts, stats = stage_and_measure(counts, "value-counts", n_rows="count(*)")
    cum_counts = running_totals(counts, ["feature"], {"n": "n"}, stats["n_rows"])
    ranked = cum_counts.selectExpr(
        "feature", "value", "n", "n_before + (n + 1) / 2 AS rank"
    )
    size_exprs = {
        name: f"sum(IF(feature = {column_idx}, {row_bytes(ranked)}, 0))"
        for column_idx, name in enumerate(rank_cols)
    }
    ranked, sizes = stage_and_measure(ranked, "ranks", **size_exprs)
    for column_idx, (name, source) in enumerate(rank_cols.items()):
        per_value = ranked.filter(f"feature = {column_idx}").selectExpr(
            f"value AS {source}", "n", f"rank AS {name}"
        )
        rows = join_key_aggregates(rows, per_value, source, sizes[name] or 0)
    return rows


def _fits_single_window(n_rows: int | None) -> bool:
    return n_rows is not None and n_rows <= MAX_WINDOW_ROWS


def _preceding_sum_exprs(
    weights: Iterable[str], keys: Sequence[str], order: str, suffix: str
) -> list[str]:
    window = over_clause(keys, [order], until="1 PRECEDING")
    return [
        f"coalesce(sum({weight}) {window}, 0) AS {weight}_{suffix}"
        for weight in weights
    ]


def _total_sum_exprs(
    weights: Iterable[str], keys: Sequence[str], suffix: str = "total"
) -> list[str]:
    return [
        f"sum({weight}) {over_clause(keys)} AS {weight}_{suffix}" for weight in weights
    ]
