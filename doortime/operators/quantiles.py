"""Exact and approximate quantiles for groups of any size.

Spark's exact ``percentile`` collects all distinct values of a group in one task. ``exact_quantiles`` uses
histogram-based selection instead: it bins the values on a fixed grid, finds the bins containing the target ranks,
and refines only those. Each step sorts or shuffles only the counts of a bounded number of bins per group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.functions import numbers
from doortime.functions.windows import over_clause
from doortime.operators.joins import join_null_safe
from doortime.sources.scratch import stage_and_measure

MEDIAN = {"median": 0.5}
QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

# Bins with at most this many rows are resolved by distinct value; larger ones are first split into _NUM_SUBCELLS.
MAX_SORTED_ROWS = 1_000_000
_NUM_SUBCELLS = 4096
_CELLS_PER_DOUBLING = 128


def grid_cell_expr(value: str) -> str:
    """Return SQL for the log-scale grid cell containing ``value``. Cells have a relative width of about 0.5%."""
    return numbers.log_bucket(value, _CELLS_PER_DOUBLING)


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    wanted: Mapping[str, float],
    weight: str = "1L",
) -> DataFrame:
    """Compute exact quantiles of the ``value`` column per group, using linear interpolation.

    ``wanted`` maps output columns to probabilities, and ``weight`` is each row's frequency weight. Nulls are
    ignored and all-null groups are omitted. ``values`` is scanned once if every target bin has one distinct value,
    twice for up to about 10^8 distinct values per group, and once more for each further factor of 4,096.
    """
    values = values.filter("value IS NOT NULL")
    values = values.selectExpr(
        *keys, "value", f"{weight} AS weight", f"{grid_cell_expr('value')} AS cell"
    )
    bins = _aggregate_bins(values, [*keys, "cell"]).selectExpr(
        "*",
        f"sum(n) {over_clause(keys)} AS total",
        f"sum(n) {over_clause(keys, ['cell'])} - n AS before",
    )
    return refine_quantile_bins(
        values, *_stage_bins(_filter_quantile_bins(bins, wanted)), keys, wanted
    )


def refine_quantile_bins(
    values: DataFrame,
    spans: DataFrame,
    open_rows: int,
    keys: Sequence[str],
    wanted: Mapping[str, float],
) -> DataFrame:
    """Compute exact quantiles by refining the bins from an initial histogram pass.

    ``values`` has columns ``value``, ``weight`` and ``cell``. ``spans`` holds the bins containing the target ranks,
    with their bounds (``low``, ``high``), row count (``n``), preceding row count (``before``) and group size
    (``total``). ``open_rows`` is the largest ``n`` among bins with multiple distinct values, or 0 if there are none.
    """
    while open_rows:
        spans = _filter_quantile_bins(
            _split_bins(values, spans, keys), wanted
        ).unionByName(spans.filter("low = high"))
        spans, open_rows = (
            _stage_bins(spans) if open_rows > MAX_SORTED_ROWS else (spans, 0)
        )
    return _interpolate_quantiles(spans, keys, wanted)


def approx_quantile_exprs(value: str, wanted: Mapping[str, float]) -> list[str]:
    """Return SQL aggregates that estimate the ``wanted`` quantiles of ``value`` in one pass with a shared sketch."""
    sketch = f"percentile_approx({value}, {numbers.double_array_literal(wanted.values())}, {SKETCH_ACCURACY})"
    return [f"{sketch}[{i}] AS {name}" for i, name in enumerate(wanted)]


def _stage_bins(spans: DataFrame) -> tuple[DataFrame, int]:
    staged, stats = stage_and_measure(
        spans, "quantile-spans", open_rows="max(IF(low < high, n, 0))"
    )
    return staged, stats["open_rows"] or 0


def _aggregate_bins(values: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return values.groupBy(*group_cols).agg(
        *map(F.expr, ("sum(weight) AS n", "min(value) AS low", "max(value) AS high"))
    )


def _split_bins(values: DataFrame, spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each bin with multiple distinct values into sub-bins. ``before`` counts the group's smaller values."""
    candidates = join_null_safe(
        values, spans.filter("low < high"), [*keys, "cell"]
    ).filter("value BETWEEN low AND high")
    # The min and max always fall into different sub-bins, so every split makes progress.
    fraction = "(value - low) / (high - low)"
    sub_bin_expr = f"IF(n <= {MAX_SORTED_ROWS}, value, nanvl(rint({fraction} * {_NUM_SUBCELLS}), value))"
    sub_bins = _aggregate_bins(
        candidates.withColumn("part", F.expr(sub_bin_expr)),
        [*keys, "cell", "total", "before", "part"],
    ).drop("part")
    return sub_bins.withColumn(
        "before",
        F.expr(f"before + sum(n) {over_clause([*keys, 'before'], ['low'])} - n"),
    )


def _position(probability: float) -> str:
    return f"({numbers.double(probability)} * (total - 1))"


def _filter_quantile_bins(spans: DataFrame, wanted: Mapping[str, float]) -> DataFrame:
    """Keep the bins that contain the floor or ceiling of a target rank."""
    rank_exprs = [
        f"{round_fn}({_position(p)})"
        for p in wanted.values()
        for round_fn in ("floor", "ceil")
    ]
    return spans.filter(
        " OR ".join(f"{rank} BETWEEN before AND before + n - 1" for rank in rank_exprs)
    )


def _interpolate_quantiles(
    resolved_bins: DataFrame, keys: Sequence[str], wanted: Mapping[str, float]
) -> DataFrame:
    def quantile_expr(rank: str) -> str:
        lower, upper = (
            f"max(IF(before <= {round_fn}({rank}), low, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"IF({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * max({rank} - floor({rank})))"

    return resolved_bins.groupBy(*keys).agg(
        *(
            F.expr(f"{quantile_expr(_position(p))} AS {name}")
            for name, p in wanted.items()
        )
    )
