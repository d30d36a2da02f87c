"""DuckDB SQL for the streaming jobs' output tables after all input has been processed."""

from doortime.queries.inputs_sql import (
    ERROR_METRICS,
    FEATURES,
    FIELDS,
    TARGET_EXPR,
    BASE_CTES,
    features_sql,
    is_missing_expr,
    unpivot_sql,
)
from doortime.queries.scoring_sql import SCORE_CTES

STREAM_ORDER_FEATURES = f"SELECT message_no, id, {TARGET_EXPR} AS y, {FEATURES} FROM ({features_sql('order_feed')})"

STREAM_DAILY_MISSING_SHARE = f"""
WITH messages AS (SELECT DISTINCT * FROM order_feed)
SELECT sent_at::DATE AS day, field, count(*) AS n_messages, count(*) FILTER ({is_missing_expr("v")}) AS n_missing,
    n_missing / n_messages AS share
FROM {unpivot_sql("messages", FIELDS, "field", "v", "sent_at")} GROUP BY day, field"""

STREAM_DAILY_METRICS = f"""{BASE_CTES}
SELECT model_name, logged_at::DATE AS day, count(*) AS n, {ERROR_METRICS} FROM (SELECT DISTINCT * FROM scored) GROUP BY ALL"""

STREAM_SLICE_ERRORS = f"""{SCORE_CTES}
SELECT * EXCLUDE (share, position) FROM slice_errors WHERE slice IN ('traffic', 'distance')"""
