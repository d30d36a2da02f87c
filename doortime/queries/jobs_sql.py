"""DuckDB SQL for the reports of jobs that do not train a model."""

from doortime.queries import files_sql, profiling_sql, scoring_sql
from doortime.queries.inputs_sql import BASE_CTES
from doortime.queries.scoring_sql import SCORE_CTES


def _row_counts_sql(section: str, **table_queries: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, '{section}' AS section, count(*) AS n_rows FROM ({query})"
        for name, query in table_queries.items()
    )


PREANALYSIS_REPORT = " UNION ALL ".join(
    [
        _row_counts_sql(
            "missing",
            missing_share=profiling_sql.MISSING_SHARE,
            missing_rows=profiling_sql.MISSING_ROWS,
            co_missing=profiling_sql.CO_MISSING,
        ),
        _row_counts_sql(
            "target",
            target_stats=profiling_sql.TARGET_STATS,
            target_histogram=profiling_sql.TARGET_HISTOGRAM,
            target_box_by_traffic=profiling_sql.TARGET_BOX_BY_TRAFFIC,
        ),
        _row_counts_sql("features", feature_summary=profiling_sql.FEATURE_SUMMARY),
        _row_counts_sql(
            "correlations",
            spearman_with_target=profiling_sql.SPEARMAN_WITH_TARGET,
            spearman_matrix=profiling_sql.SPEARMAN_MATRIX,
            redundant_pairs=profiling_sql.REDUNDANT_PAIRS,
        ),
        _row_counts_sql("levels", level_effects=profiling_sql.LEVEL_EFFECTS),
    ]
)

_POSTANALYSIS_ROW_COUNTS = " UNION ALL ".join(
    [
        _row_counts_sql(
            "leaderboard",
            model_leaderboard="FROM board",
            fold_scores="FROM folds JOIN winner USING (model_name)",
        ),
        _row_counts_sql(
            "errors",
            winner_error_analysis=scoring_sql.WINNER_ERROR_ANALYSIS,
            residual_histogram=f"FROM ({scoring_sql.RESIDUAL_HISTOGRAM}) JOIN winner USING (model_name)",
            residual_sample="SELECT DISTINCT entry_no FROM scored JOIN winner USING (model_name) LIMIT 2000",
        ),
        _row_counts_sql("submission", submission_summary=files_sql.SUBMISSION_SUMMARY),
    ]
)

POSTANALYSIS_REPORT = f"{SCORE_CTES} SELECT *, (SELECT model_name FROM winner) AS winner FROM ({_POSTANALYSIS_ROW_COUNTS})"

SAVE_METRICS_REPORT = f"""{SCORE_CTES}
SELECT model_name, 'mae' AS primary_metric, (SELECT model_name FROM winner) AS best, place, mae,
    (SELECT count(*) FROM folds f WHERE f.model_name = board.model_name)::INT AS n_folds,
    (SELECT count(DISTINCT slice) FROM slice_errors s WHERE s.model_name = board.model_name)::INT AS n_slices,
    (SELECT count(*) FROM slice_errors s WHERE s.model_name = board.model_name) AS n_slice_rows
FROM board"""

WRITE_RUN_RECORD = f"""{BASE_CTES}
SELECT 0 AS seed, 5 AS n_folds, 'median,ridge,hgb,mlp' AS candidates, count(y) AS n_train,
    count(*) - count(y) AS n_set_aside, (SELECT count(*) FROM test_orders) AS n_test,
    avg(y) AS target_mean, stddev_samp(y) AS target_std, min(y) AS target_min, max(y) AS target_max
FROM train"""
