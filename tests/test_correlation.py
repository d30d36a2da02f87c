"""Tests for correlations against pandas and brute-force pairwise reference implementations."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from doortime.queries import profiling, profiling_sql
from doortime.schema import NUMERIC_FEATURES
from doortime.sources.scratch import stage
from tests import plain_ridge
from tests.support import run_sql


def make_edge_case_columns(n: int) -> pd.DataFrame:
    """Build columns that cover correlation edge cases.

    Includes ties, missing values, a large offset, a missing-value flag that is constant wherever its source column
    is non-null, a constant column and an all-null column.
    """
    rng = np.random.default_rng(0)
    base = rng.normal(size=n)
    pdf = pd.DataFrame(
        {
            "smooth": 1e9 + base,
            "tied": np.round(base + rng.normal(size=n)),
            "bent": np.exp(-base),
        }
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.15)
    sparse_values = np.where(np.arange(n) < 4, rng.normal(size=n), np.nan)
    return pdf.assign(
        flag=pdf.tied.isna() * 1.0, rare=sparse_values, constant=0.1, empty=np.nan
    )


def to_staged_df(spark, pdf: pd.DataFrame):
    return stage(spark.createDataFrame(pdf).replace(np.nan, None), "columns")


def to_correlation_matrix(pairs_df) -> pd.DataFrame:
    return (
        pairs_df.toPandas()
        .pivot(index="feature_a", columns="feature_b", values="r")
        .astype(float)
    )


def tau_b(x: np.ndarray, y: np.ndarray) -> float:
    sign_x = np.sign(x[:, None] - x)
    sign_y = np.sign(y[:, None] - y)
    return (
        (sign_x * sign_y).sum() / np.sqrt((sign_x**2).sum() * (sign_y**2).sum())
        if sign_x.any() and sign_y.any()
        else np.nan
    )


def test_kendall_matrix_matches_brute_force_on_edge_case_orders(spark, odd_dir):
    actual = to_correlation_matrix(
        profiling.kendall_matrix(spark, odd_dir).withColumnRenamed("tau", "r")
    )
    features_pdf = plain_ridge.read_features(odd_dir)[0][sorted(NUMERIC_FEATURES)]
    np.testing.assert_allclose(
        actual, features_pdf.loc[:, features_pdf.nunique() > 1].corr(tau_b), atol=1e-9
    )


def test_approx_spearman_matches_exact_values_and_nulls_on_edge_case_orders(
    spark, odd_dir
):
    exact = {
        (r["feature_a"], r["feature_b"]): r
        for r in run_sql(odd_dir, profiling_sql.SPEARMAN_MATRIX).to_pylist()
    }
    pairs = profiling.approx_spearman_matrix(spark, odd_dir).collect()
    assert 2 * len(pairs) == sum(a != b for a, b in exact)
    for pair in pairs:
        assert pair.asDict() == pytest.approx(
            exact[pair.feature_a, pair.feature_b], abs=0.01
        )


def make_tied_columns(n: int) -> pd.DataFrame:
    """Extend ``make_edge_case_columns`` with duplicate rows and two heavily tied columns.

    One column has many small tie groups; about half of the other is 0.0 or -0.0.
    """
    pdf = make_edge_case_columns(n)
    pdf = pdf.assign(
        coarse=pdf.bent.round(1), crowded=(pdf.smooth - 1e9) * (pdf.tied > 0)
    )
    return pd.concat([pdf, pdf[: n // 4]], ignore_index=True)
