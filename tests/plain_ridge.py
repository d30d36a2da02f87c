"""Reference pandas implementation of ridge regression and its feature encoding, for the tests."""

import numpy as np
import pandas as pd

from doortime.queries import inputs_sql
from doortime.schema import NOMINAL_FEATURES, NUMERIC_FEATURES, TRAFFIC
from tests.support import run_sql


def read_features(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame, pd.DataFrame]:
    """Compute features in DuckDB for the labelled orders, test orders and deduplicated feed messages."""
    messages_sql = f"(SELECT DISTINCT *, {inputs_sql.TARGET_EXPR} AS y FROM order_feed)"
    statements = (
        f"{inputs_sql.BASE_CTES} FROM labelled_features ORDER BY row_no",
        f"{inputs_sql.BASE_CTES} FROM test_features ORDER BY row_no",
        f"{inputs_sql.features_sql(messages_sql)} ORDER BY message_no",
    )
    return tuple(run_sql(data_dir, statement).to_pandas() for statement in statements)


def vectors(train: pd.DataFrame, df: pd.DataFrame) -> np.ndarray:
    """Return the design matrix for ``df``: an intercept column, then the dense features encoded using ``train``."""

    def impute(pdf: pd.DataFrame) -> pd.DataFrame:
        traffic = (
            pdf[TRAFFIC].map({"Low": 0, "Medium": 1, "High": 2, "Jam": 3}).fillna(-1)
        )
        return (
            pdf[list(NUMERIC_FEATURES)]
            .fillna(train[list(NUMERIC_FEATURES)].median().fillna(0))
            .assign(t=traffic)
        )

    imputed_train = impute(train)
    scaled = (impute(df) - imputed_train.mean()) / imputed_train.std(ddof=0).where(
        imputed_train.nunique() > 1, 1
    )
    indicators = []
    for name in NOMINAL_FEATURES:
        indicators += [
            df[name] == level for level in sorted(train[name].dropna().unique())
        ]
        indicators += [df[name].isna()] if train[name].hasnans else []
    return np.column_stack([np.ones(len(df)), scaled, *indicators])


def fit_ridge_coefficients(train: pd.DataFrame) -> np.ndarray:
    x = vectors(train, train)
    return np.linalg.solve(
        x.T @ x + np.diag([0] + [1] * (x.shape[1] - 1)), x.T @ train.y
    )


def predict(train: pd.DataFrame, df: pd.DataFrame) -> np.ndarray:
    return vectors(train, df) @ fit_ridge_coefficients(train)
