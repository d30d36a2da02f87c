"""DuckDB SQL for the metrics and error tables computed from the prediction log."""

from doortime.queries.inputs_sql import (
    ERROR_METRICS,
    BASE_CTES,
    histogram_sql,
    unpivot_sql,
    word,
)

_METRIC_EXPRS = f"""{ERROR_METRICS}, median(abs(e)) AS medae, avg(abs(e) / greatest(abs(y_true), pow(2, -52))) AS mape,
    CASE WHEN count(*) < 2 THEN NULL WHEN min(y_true) = max(y_true) THEN (max(abs(e)) = 0)::DOUBLE
        ELSE 1 - sum(e * e) / (count(*) * var_pop(y_true)) END AS r2"""
_SLICES = "traffic, distance, city, weather, time_of_day, multiple_deliveries, festival, vehicle"

SCORE_CTES = f"""{BASE_CTES},
folds AS (SELECT model_name, fold, count(*) AS n, {_METRIC_EXPRS} FROM scored WHERE fold IS NOT NULL GROUP BY ALL),
board AS (
    SELECT *, row_number() OVER (ORDER BY mae, model_name)::INT AS place
    FROM (SELECT model_name, count(*) AS n, {ERROR_METRICS} FROM scored GROUP BY ALL)
    LEFT JOIN (SELECT model_name, stddev_pop(mae) AS mae_fold_std FROM folds GROUP BY ALL) USING (model_name)
),
winner AS (SELECT model_name FROM board WHERE place = 1),
matched AS (SELECT * FROM scored JOIN labels ON row_no = train_row_no),
by_label AS (
    SELECT model_name, slice, label, count(*) AS n, {ERROR_METRICS}, avg(y_true) AS mean_true, min(row_no) AS first_row,
        CASE slice
            WHEN 'traffic' THEN ['Low', 'Medium', 'High', 'Jam', 'unknown']
            WHEN 'distance' THEN ['0-2 km', '2-5 km', '5-10 km', '10-15 km', '15+ km', 'unknown']
            WHEN 'multiple_deliveries' THEN ['0 extra', '1 extra', '2 extra', '3 extra', 'unknown']
            WHEN 'time_of_day' THEN ['night (0-5)', 'morning (6-10)', 'lunch (11-14)', 'afternoon (15-17)',
                'evening (18-21)', 'late (22-23)', 'unknown']
        END AS listed
    FROM {unpivot_sql("matched", _SLICES, "slice", "label", "model_name, row_no, y_true, e")}
    GROUP BY model_name, slice, label
),
slice_errors AS (
    SELECT * EXCLUDE (first_row, listed), n / sum(n) OVER (PARTITION BY model_name, slice) AS share,
        row_number() OVER (
            PARTITION BY model_name, slice
            ORDER BY list_position(listed, label) NULLS LAST, IF(listed IS NULL, -n, first_row), label
        )::INT AS position
    FROM by_label
)"""

MODEL_METRICS = f"""{BASE_CTES}
SELECT * EXCLUDE (n_all, n), coalesce(n, 0) AS n, n_all - coalesce(n, 0) AS n_skipped
FROM (SELECT model_name, count(*) AS n_all FROM prediction_log GROUP BY ALL)
LEFT JOIN (SELECT model_name, count(*) AS n, {_METRIC_EXPRS} FROM scored GROUP BY ALL) USING (model_name)"""

FOLD_SCORES = f"{SCORE_CTES} SELECT * EXCLUDE (bias) FROM folds"

MODEL_LEADERBOARD = f"{SCORE_CTES} SELECT * FROM board"

WINNER_FOLD_GAPS = f"""{SCORE_CTES}
SELECT rival.model_name, fold, best.model_name AS winner, best.mae AS winner_mae, rival.mae AS model_mae,
    rival.mae - best.mae AS gap
FROM folds rival JOIN (SELECT * FROM folds JOIN winner USING (model_name)) best USING (fold)
WHERE rival.model_name <> best.model_name"""

TOLERANCE_SHARES = f"""{BASE_CTES}
SELECT model_name, tolerance_min, count(*) FILTER (abs(e) <= tolerance_min) AS n_within, n_within / count(*) AS share
FROM (SELECT *, unnest(range(1, 16))::INT AS tolerance_min FROM scored) GROUP BY model_name, tolerance_min"""

SLICE_ERRORS = f"{SCORE_CTES} SELECT * FROM slice_errors"

WINNER_ERROR_ANALYSIS = f"""{SCORE_CTES}
SELECT *, mae - overall_mae AS mae_gap, rank() OVER (ORDER BY round(mae, 6) DESC)::INT AS worst_rank
FROM (
    SELECT slice, label, model_name, n, mae, bias, within_5min,
        (SELECT avg(abs(e)) FROM matched JOIN winner USING (model_name)) AS overall_mae
    FROM slice_errors JOIN winner USING (model_name) WHERE slice NOT IN ('festival', 'vehicle')
)"""

CELL_ERRORS = f"""{SCORE_CTES}
SELECT model_name, traffic, distance, time_of_day, count(*) AS n, avg(y_true) AS mean_true,
    stddev_samp(y_true) AS std_true, avg(abs(e)) AS mae, avg(e) AS bias
FROM matched GROUP BY ALL"""

COURIER_ERRORS = f"""{BASE_CTES}
SELECT *, n / sum(n) OVER (PARTITION BY model_name) AS share FROM (
    SELECT model_name, coalesce({word("delivery_person_id")}, 'unknown') AS courier, count(*) AS n, {ERROR_METRICS},
        avg(y_true) AS mean_true
    FROM scored JOIN train_orders ON row_no = train_row_no GROUP BY ALL
)"""

RESIDUAL_HISTOGRAM = f"""{BASE_CTES}
SELECT g AS model_name, * EXCLUDE (g) FROM {histogram_sql("SELECT model_name AS g, e AS v FROM scored", 40)}"""

STITCH_PREDICTIONS = f"""{BASE_CTES}
SELECT model_name, row_no, entry_no, fold, y, y_pred, count(*) OVER (PARTITION BY model_name, row_no) AS n_entries
FROM (SELECT DISTINCT * FROM prediction_log WHERE isfinite(y_pred)) JOIN labelled ON row_no = train_row_no
QUALIFY row_number() OVER (PARTITION BY model_name, row_no ORDER BY logged_at DESC, entry_no DESC) = 1"""

BLEND_LOGGED_PREDICTIONS = f"""
WITH stitched AS ({STITCH_PREDICTIONS})
SELECT row_no, y, tree.y_pred AS tree_prediction, net.y_pred AS net_prediction,
    0.7 * tree.y_pred + 0.3 * net.y_pred AS prediction, prediction - y AS residual
FROM stitched tree JOIN stitched net USING (row_no, y)
WHERE tree.model_name = 'tree_v1' AND net.model_name = 'net_v1'"""
