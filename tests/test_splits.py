"""Tests for folds, holdout splits and samples: exact sizes, randomization and independence from partitioning."""

from collections import Counter

import numpy as np
import pytest

from doortime.operators import splits
from doortime.queries import preparation, scoring, splitting
from tests.support import collect_column


def make_numbered_rows(spark, n: int, n_partitions: int = 3):
    return spark.range(n, numPartitions=n_partitions).toDF("row_no")


@pytest.mark.parametrize("n", [0, 3, 5, 7, 40_003])
def test_fold_sizes_differ_by_at_most_one_with_larger_folds_first(spark, n):
    k_fold = splits.split_k_fold(make_numbered_rows(spark, n))
    sizes = Counter(collect_column(k_fold.rows, "fold"))
    assert [sizes[fold] for fold in range(5)] == [
        len(part) for part in np.array_split(range(n), 5)
    ]
    assert len(k_fold.splits) == (5 if n >= 5 else 0)


def test_multi_pass_boundary_search_matches_full_sort(spark, monkeypatch):
    monkeypatch.setattr(splits, "_BUCKET_BITS", 5)
    df = make_numbered_rows(spark, 5000)
    sizes = [0, 1, 1700, 0, 3]
    partition_expr, n_rows = splits.partition_by_hash(
        df, "xxhash64(row_no)", lambda n: sizes
    )
    partition_ids = collect_column(
        df.selectExpr("xxhash64(row_no) AS draw", f"{partition_expr} AS lot"),
        "lot",
        "draw",
    )
    assert n_rows == 5000 and partition_ids == list(
        np.repeat(range(6), [*sizes, 5000 - sum(sizes)])
    )


def test_folds_depend_on_seed_but_not_on_partitioning(spark):
    folds = np.array(
        collect_column(
            splits.split_k_fold(make_numbered_rows(spark, 3000)).rows, "fold"
        )
    )
    assert 0.16 < np.mean(folds[1:] == folds[:-1]) < 0.24
    assert collect_column(
        splits.split_k_fold(make_numbered_rows(spark, 3000).repartition(7)).rows, "fold"
    ) == list(folds)
    assert (
        np.mean(
            collect_column(
                splits.split_k_fold(make_numbered_rows(spark, 3000), seed=1).rows,
                "fold",
            )
            == folds
        )
        < 0.3
    )


@pytest.mark.parametrize(
    ("n", "expected"),
    [(1, (1, 0, 0)), (12, (3, 0, 9)), (13, (3, 1, 9)), (1001, (201, 80, 720))],
)
def test_holdout_sizes(spark, n, expected):
    role_counts = Counter(
        collect_column(splits.holdout(make_numbered_rows(spark, n)).rows, "role")
    )
    assert (
        role_counts["holdout"],
        role_counts["validation"],
        role_counts["fit"],
    ) == expected


def test_each_courier_is_assigned_to_exactly_one_fold(spark, odd_dir):
    assignments = splitting.assign_courier_folds(spark, odd_dir, n_folds=4).toPandas()
    couriers = assignments.drop_duplicates(["courier", "fold"])
    assert couriers.courier.is_unique and {"", "nan"} <= set(couriers.courier)
    assert couriers.fold.nunique() == 4 and np.ptp(couriers.fold.value_counts()) <= 1
    for query in (splitting.assign_folds, splitting.holdout_split):
        assert collect_column(query(spark, odd_dir), "row_no") == sorted(
            assignments.row_no
        )


def test_k_fold_rejects_single_fold(spark):
    with pytest.raises(ValueError, match="folds"):
        splits.split_k_fold(make_numbered_rows(spark, 9), n_folds=1)


def test_sampling_small_edge_case_tables_returns_each_eligible_row_once(spark, odd_dir):
    labelled_row_nos = collect_column(splitting.assign_folds(spark, odd_dir), "row_no")
    assert (
        collect_column(preparation.subsample_orders(spark, odd_dir), "row_no")
        == labelled_row_nos
    )
    log_pdf = (
        spark.read.parquet(f"{odd_dir}/prediction_log.parquet")
        .toPandas()
        .drop_duplicates("entry_no")
    )
    residuals = (
        (log_pdf.y_pred - log_pdf.y_true).set_axis(log_pdf.entry_no).sort_index()
    )
    sampled = collect_column(
        scoring.residual_sample(spark, odd_dir), "residual", "entry_no"
    )
    assert sampled == list(residuals[np.isfinite(residuals)])
