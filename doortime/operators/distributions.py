"""Distribution statistics: summaries, histograms and box plots, computed globally or per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.functions import text
from doortime.operators.joins import (
    join_key_aggregates,
    combine_summaries,
    stage_with_size,
)
from doortime.operators.profile import Profile
from doortime.operators.quantiles import (
    QUARTILES,
    exact_quantiles,
    approx_quantile_exprs,
)
from doortime.sources.scratch import stage
from doortime.sources.tables import dataframe_from_rows

_CELL_SCHEMA = "position int, value double"


def value_counts(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count each value, including null, in columns of the same type, as ``(feature, value, <group_cols>, n)``.

    Most order fields have low cardinality, so partial aggregation does nearly all the work before the shuffle.
    """
    long_df = df.selectExpr(
        *group_cols, f"posexplode(array({', '.join(columns)})) AS (position, value)"
    )
    counts_df = long_df.groupBy("position", "value", *group_cols).count()
    return counts_df.selectExpr(
        f"array({text.string_literals(columns)})[position] AS feature",
        "value",
        *group_cols,
        "count AS n",
    )


def feature_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's count, mean, std, median, range and null rate, without imputation. Scans ``df`` twice."""
    profile = Profile(df.withColumn("fold", F.lit(0)), columns, splits=[{0}])
    summary_rows = [
        (
            name,
            stats.n,
            stats.mean,
            stats.sample_std,
            stats.min,
            median,
            stats.max,
            stats.n_null / stats.n_rows,
        )
        for name, stats, median in zip(
            columns, profile.distributions[0], profile.medians()[0]
        )
        if stats.n_rows
    ]
    stats_schema = ", ".join(
        f"{name} double"
        for name in ("mean", "std", "min", "median", "max", "missing_share")
    )
    return dataframe_from_rows(
        df.sparkSession, summary_rows, f"feature string, n bigint, {stats_schema}"
    )


def approx_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact count and range and approximate quartiles, in one pass that shuffles only sketches."""
    long_df = df.selectExpr(
        f"posexplode(array({', '.join(columns)})) AS (position, value)"
    )
    # Add one null per column so that every column appears in the output even when the input is empty.
    nulls_df = dataframe_from_rows(
        df.sparkSession,
        ((position, None) for position in range(len(columns))),
        _CELL_SCHEMA,
    )
    agg_exprs = [
        "count(value) AS n",
        "min(value) AS min",
        *approx_quantile_exprs("value", QUARTILES),
        "max(value) AS max",
    ]
    summary_df = (
        long_df.unionByName(nulls_df).groupBy("position").agg(*map(F.expr, agg_exprs))
    )
    return summary_df.selectExpr(
        f"array({text.string_literals(columns)})[position] AS feature",
        "* EXCEPT (position)",
    )


def column_stats(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the count, mean, sample standard deviation, range, exact quartiles and bias-corrected skew."""
    values_df = df.selectExpr(f"{column} AS value")
    bias_correction = "sqrt(count(value) * (count(value) - 1D)) / (count(value) - 2)"
    moments_df = values_df.selectExpr(
        "count(value) AS n",
        "avg(value) AS mean",
        "stddev_samp(value) AS std",
        "min(value) AS min",
        "max(value) AS max",
        "CASE WHEN count(value) < 3 THEN NULL WHEN min(value) = max(value) THEN 0D "
        f"ELSE skewness(value) * {bias_correction} END AS skew",
    )
    stats_df = combine_summaries(
        [moments_df, exact_quantiles(values_df, (), QUARTILES)]
    )
    return stats_df.select("n", "mean", "std", "min", *QUARTILES, "max", "skew")


def histogram(
    df: DataFrame, value_expr: str, n_bins: int, per: str | None = None
) -> DataFrame:
    """Count ``value_expr`` in equal-width bins between its minimum and maximum, globally or grouped by ``per``.

    Empty bins are included. Each bin includes its lower edge, and the last bin also includes its upper edge.
    """
    keys = [per] if per else []
    values_df = df.selectExpr(*keys, f"{value_expr} AS value").filter(
        "value IS NOT NULL"
    )
    padding = "IF(min(value) = max(value), 0.5D, 0D)"
    ranges_df = values_df.groupBy(*keys).agg(
        F.expr("count(*) AS n"),
        F.expr(f"min(value) - {padding} AS low"),
        F.expr(f"max(value) + {padding} AS high"),
    )
    ranges_df, size_bytes = stage_with_size(
        ranges_df.filter("n > 0"), "histogram-ranges"
    )
    if per:
        with_range_df = join_key_aggregates(values_df, ranges_df, per, size_bytes)
    else:
        with_range_df = values_df.withColumns(
            {edge: ranges_df.select(edge).scalar() for edge in ("low", "high")}
        )
    bin_index = f"least(CAST(floor(try_divide({n_bins} * (value - low), high - low)) AS INT), {n_bins - 1})"
    binned_df = with_range_df.selectExpr(
        *keys, "low", "high", f"{bin_index} AS bin", "1L AS n"
    )
    all_bins_df = ranges_df.selectExpr(
        *keys, "low", "high", f"explode(sequence(0, {n_bins - 1})) AS bin", "0L AS n"
    )
    counts_df = (
        binned_df.unionByName(all_bins_df)
        .groupBy(*keys, "low", "high", "bin")
        .agg(F.expr("sum(n) AS n"))
    )
    return counts_df.selectExpr(
        *keys,
        "bin",
        f"low + bin * (high - low) / {n_bins} AS bin_low",
        f"low + (bin + 1) * (high - low) / {n_bins} AS bin_high",
        "n",
    )


def box_plot_stats(df: DataFrame, value_expr: str, per: str) -> DataFrame:
    """Return each group's count, quartiles and whiskers (the most extreme values within 1.5 * IQR of the box)."""
    counts_df = stage(
        df.groupBy(per, F.expr(f"{value_expr} AS value")).count(), "value-counts"
    )
    group_sizes_df = counts_df.groupBy(per).agg(F.expr("sum(count) AS n"))
    quartiles_df = exact_quantiles(counts_df, [per], QUARTILES, weight="count")
    group_stats_df, size_bytes = stage_with_size(
        combine_summaries([group_sizes_df, quartiles_df], [per]), "boxes"
    )
    return (
        join_key_aggregates(counts_df, group_stats_df, per, size_bytes)
        .groupBy(per, *QUARTILES)
        .agg(
            F.expr("sum(count) AS n"),
            F.expr(
                "least(q25, min(IF(value >= q25 - 1.5D * (q75 - q25), value, NULL))) AS whisker_low"
            ),
            F.expr(
                "greatest(q75, max(IF(value <= q75 + 1.5D * (q75 - q25), value, NULL))) AS whisker_high"
            ),
        )
        .select(per, "n", *QUARTILES, "whisker_low", "whisker_high")
    )
