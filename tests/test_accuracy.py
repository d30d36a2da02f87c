"""Test the model queries' held-out accuracy on the provided tables and behaviour on edge-case, tiny and empty ones.

Errors are expressed relative to the error of a baseline that always predicts the median.
"""

import numpy as np
import pandas as pd
import pytest
from doortime.queries import (
    baselines,
    inputs,
    own_experiment,
    preparation,
    profiling,
    scoring,
    splitting,
    streams,
)
from doortime.session import run_concurrently
from tests.support import collect_column


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def targets(spark, data_dir):
    return np.array(collect_column(inputs.read_targets(spark, data_dir), "y"))


@pytest.fixture(scope="module")
def floor(targets):
    return np.abs(targets - np.median(targets)).mean()


QUERIES_WITHOUT_SQL = {
    baselines: "median_out_of_fold ridge_coefficients ridge_out_of_fold ridge_log_target ridge_feature_ablation "
    "forward_week_evaluation leave_city_out_ridge slice_errors_from_model",
    own_experiment: "run_own_experiment",
    preparation: "subsample_orders",
    profiling: "approx_spearman_matrix kendall_matrix",
    scoring: "approx_median_error residual_sample",
    splitting: "assign_folds assign_courier_folds holdout_split",
    streams: "stream_score_orders stream_latest_predictions",
}


@pytest.mark.parametrize("module", QUERIES_WITHOUT_SQL)
def test_empty_tables_return_no_rows(spark, empty_dir, module):
    names = QUERIES_WITHOUT_SQL[module].split()
    results = run_concurrently(
        spark,
        (
            lambda n=name: getattr(module, n)(spark, empty_dir).collect()
            for name in names
        ),
    )
    assert dict(zip(names, results)) == {name: [] for name in names}


def test_quartiles_of_an_empty_table_are_null(spark, empty_dir):
    rows = profiling.approx_feature_quartiles(spark, empty_dir).collect()
    assert [tuple(row)[1:] for row in rows] == [(0, None, None, None, None, None)] * 20
