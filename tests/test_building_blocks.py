"""Test quantiles, ranks, joins and array sums against reference implementations, including large-table code paths."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from doortime import session
from doortime.operators import joins, quantiles, ranking, reduction
from doortime.operators.distributions import approx_summary
from doortime.operators.evaluation import error_metrics, approx_fold_errors
from doortime.operators.profile import Profile
from doortime.queries import (
    encoding,
    encoding_sql,
    files,
    files_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
)
from doortime.session import run_concurrently
from doortime.sources.tables import dataframe_from_rows
from tests.support import assert_same_rows, collect_column, run_sql


@pytest.fixture(params=["usual", "large"])
def thresholds(request, monkeypatch):
    if request.param == "large":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
        monkeypatch.setattr(quantiles, "MAX_SORTED_ROWS", 5)
        monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", -1)


@pytest.fixture(scope="module")
def values() -> pd.DataFrame:
    """Return groups that stress histogram binning: skewed into one bin, spanning many magnitudes, tied, tiny, null."""
    rng = np.random.default_rng(0)
    groups = {
        0: 1000 + rng.random(1500) ** 8 * 1e-3,
        1: rng.normal(size=700) * 10.0 ** rng.integers(-90, 90, 700),
        2: np.where(rng.random(900) < 0.4, 7.0, rng.integers(-3, 12, 900)),
        3: [5.0],
        4: [-1.0, 2.0, np.nan],
    }
    rows = [(fold, value) for fold, group in groups.items() for value in group]
    return (
        pd.DataFrame(rows, columns=["fold", "value"])
        .rename_axis("row_no")
        .reset_index()
    )


def to_spark_df(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pdf).replace(np.nan, None).repartition(3, "row_no")


def test_exact_quantiles(spark, values, thresholds):
    probabilities = {"least": 0.0, **quantiles.QUARTILES, "most": 1.0}
    actual = (
        quantiles.exact_quantiles(to_spark_df(spark, values), ["fold"], probabilities)
        .toPandas()
        .set_index("fold")
    )
    expected = (
        values.groupby("fold").value.quantile(list(probabilities.values())).unstack()
    )
    np.testing.assert_allclose(actual.sort_index(), expected, rtol=1e-15)


def test_profile_of_overlapping_splits(spark, values, thresholds):
    splits = [{0}, {0, 2}, {1, 3}, {3}, {4}, {9}]
    profile = Profile(to_spark_df(spark, values), ["value"], splits)
    for folds, (stats,), (median,) in zip(
        splits[:-1], profile.distributions, profile.medians()
    ):
        subset = values.value[values.fold.isin(folds)]
        assert (stats.n, stats.min, stats.max) == (
            subset.count(),
            subset.min(),
            subset.max(),
        )
        assert median == pytest.approx(subset.median(), rel=1e-15, abs=0)
        assert stats.mean_and_std(fill=3.0) == pytest.approx(
            (subset.fillna(3).mean(), subset.fillna(3).std(ddof=0))
        )
    assert profile.distributions[-1][0].n_rows == 0


def test_quantile_sketches_stay_within_rank_error(spark):
    samples = np.sort(np.random.default_rng(1).pareto(1, 60_000))
    df = to_spark_df(
        spark, pd.DataFrame({"row_no": range(len(samples)), "y_pred": samples})
    )
    summary = approx_summary(df, ["y_pred"]).first()
    errors = approx_fold_errors(
        df.selectExpr("*", "'m' AS model_name", "NULL AS fold", "0D AS y_true")
    ).first()
    assert (summary.n, summary["min"], summary["max"], errors.n) == (
        len(samples),
        samples[0],
        samples[-1],
        len(samples),
    )
    estimates = [summary.q25, summary["median"], summary.q75, errors.medae]
    np.testing.assert_allclose(
        np.searchsorted(samples, estimates) / len(samples),
        [0.25, 0.5, 0.75, 0.5],
        atol=0.001,
    )


def test_average_ranks(spark, values, thresholds):
    ranked_df = ranking.with_average_ranks(
        to_spark_df(spark, values), {"rank": "value"}
    )
    np.testing.assert_array_equal(
        np.array(collect_column(ranked_df, "rank"), float), values.value.rank()
    )


@pytest.mark.parametrize("stride", [1, 2**50])
def test_row_numbers_for_contiguous_and_sparse_keys(spark, values, thresholds, stride):
    df = to_spark_df(spark, values.assign(row_no=(values.row_no - 2000) * stride))
    assert collect_column(
        ranking.with_row_number_by_unique_key(df, "row_no"), "place"
    ) == list(range(1, len(values) + 1))
    per_fold_df = ranking.with_row_number_by_unique_key(df, "row_no", per="fold")
    assert collect_column(per_fold_df, "place") == list(
        values.groupby("fold").cumcount() + 1
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(6000).selectExpr(
        "id", "CASE WHEN id < 3000 THEN 0 WHEN id < 5000 THEN id END AS key"
    )
    agg_df = (
        df.where("key IS NOT NULL")
        .groupBy("key")
        .agg(F.expr("count(*) AS n"), F.expr("min(id) AS first"))
    )
    joined_df = joins.join_key_aggregates(df, agg_df, "key", size_bytes=2**40)
    assert_same_rows(joined_df, df.join(agg_df.drop("n"), "key", "left"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max(partition_sizes) < 3000


@pytest.mark.parametrize("thresholds", ["large"], indirect=True)
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (encoding.encode_one_hot, encoding_sql.ENCODE_ONE_HOT),
        (files.read_order_files, files_sql.READ_ORDER_FILES),
        (scoring.slice_errors, scoring_sql.SLICE_ERRORS),
        (scoring.winner_error_analysis, scoring_sql.WINNER_ERROR_ANALYSIS),
        (profiling.target_box_by_traffic, profiling_sql.TARGET_BOX_BY_TRAFFIC),
    ],
    ids=["levels", "files", "slices", "worst slices", "boxes"],
)
def test_queries_match_sql_without_broadcast_or_global_window(
    spark, odd_dir, thresholds, query, sql
):
    assert_same_rows(query(spark, odd_dir), run_sql(odd_dir, sql))


@pytest.mark.parametrize("n_partitions", [11, None])
def test_summaries_are_tree_reduced_without_overflow(spark, monkeypatch, n_partitions):
    monkeypatch.setattr(reduction, "FAN_IN", 3)

    def summarise(batches):
        for batch in batches:
            yield {
                "digits": np.bincount(batch["id"].to_numpy() % 3),
                "first": {batch["id"][0].as_py(): 1},
            }

    total = reduction.sum_summaries(
        spark.range(3300, numPartitions=11), summarise, n_partitions
    )
    assert total["digits"].tolist() == [1100] * 3
    assert [first_id // 300 for first_id in total["first"]] == [
        0,
        4,
        8,
        2,
        6,
        10,
        1,
        5,
        9,
        3,
        7,
    ]


def test_builtin_and_custom_metrics_match_known_values(spark):
    df = dataframe_from_rows(
        spark,
        [(10, 12), (20, 20), (30, 24), (5, np.inf)],
        "y_true double, y_pred double",
    )
    custom_metrics = {"worst": F.max(F.abs(F.col("y_pred") - F.col("y_true")))}
    actual = (
        error_metrics(df, [], ["mae", "medae", "r2", "bias"], custom_metrics)
        .first()
        .asDict()
    )
    assert actual == pytest.approx(
        dict(n=3, n_skipped=1, mae=8 / 3, medae=2, r2=0.8, bias=-4 / 3, worst=6)
    )
    with pytest.raises(ValueError, match="msle"):
        error_metrics(df, names=["msle"])


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def max_partition_size(df) -> int:
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def test_running_totals_scale_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", -1)
    monkeypatch.setattr(session, "TASK_ROWS", 250)
    df = spark.range(4000).selectExpr(
        "IF(id < 2000, NULL, id % 90) AS owner", "id AS value", "id % 5 AS size"
    )
    totals_df = ranking.running_totals(df, ["owner"], {"n": "size"}, n_rows=4000)
    actual = totals_df.toPandas().sort_values("value")
    sizes = actual.groupby("owner", dropna=False).n
    assert list(actual.n_before) == list(sizes.cumsum() - actual.n)
    assert list(actual.n_total) == list(sizes.transform("sum"))
    assert len(actual) == 4000 and max_partition_size(totals_df) < 500


def test_salted_join_scales_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(session, "TASK_ROWS", 250)
    df = spark.range(4000).selectExpr("id", "id DIV 2 AS key")
    joined_df = joins.salted_join(
        df, df.groupBy("key").agg(F.expr("count(*) AS n"), F.min("id")), "key", 4000
    )
    assert (
        max_partition_size(joined_df) < 500
        and joined_df.where("`min(id)` = 2 * key").count() == 4000
    )
