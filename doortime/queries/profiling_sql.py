"""DuckDB SQL for the queries that profile the labelled orders."""

from doortime.queries.inputs_sql import (
    FIELDS,
    NOMINAL,
    NUMERIC,
    BASE_CTES,
    normalize_id_expr,
    histogram_sql,
    is_missing_expr,
    unpivot_sql,
)


def _average_rank_expr(value: str, partition_by: str) -> str:
    tie_count = f"count(*) OVER (PARTITION BY {partition_by}, {value})"
    return f"IF({value} IS NULL, NULL, rank() OVER (PARTITION BY {partition_by} ORDER BY {value}) + ({tie_count} - 1) / 2)"


_CORRELATION_EXPR = "CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END"

_PROFILE_CTES = f"""{BASE_CTES},
cells AS (SELECT *, {is_missing_expr("v")} AS absent FROM {unpivot_sql("labelled", FIELDS, "field", "v", "row_no, y")}),
numbers AS {unpivot_sql("labelled_features", f"{NUMERIC}, y", "feature", "v", "row_no, y")},
varying_numbers AS (
    SELECT * FROM numbers
    QUALIFY feature = 'y' OR min(v) OVER (PARTITION BY feature) < max(v) OVER (PARTITION BY feature)
),
pairs AS (
    SELECT l.feature AS feature_a, r.feature AS feature_b, l.position AS i, r.position AS j,
        IF(r.v IS NULL, NULL, l.v) AS a, IF(l.v IS NULL, NULL, r.v) AS b
    FROM varying_numbers l JOIN varying_numbers r USING (row_no)
),
spearman AS (
    SELECT feature_a, feature_b, i, j, count(a) AS n, {_CORRELATION_EXPR} AS rho
    FROM (SELECT * REPLACE ({_average_rank_expr("a", "i, j")} AS a, {_average_rank_expr("b", "i, j")} AS b) FROM pairs)
    GROUP BY ALL
)"""

MISSING_SHARE = f"""{_PROFILE_CTES}
SELECT *, row_number() OVER (ORDER BY n DESC, field)::INT AS place FROM (
    SELECT field, count(*) FILTER (absent) AS n, avg(absent::INT) AS share,
        avg(y) FILTER (absent) AS mean_y_missing, avg(y) FILTER (NOT absent) AS mean_y_present
    FROM cells GROUP BY field HAVING n > 0
)"""

MISSING_ROWS = f"""{_PROFILE_CTES}
SELECT count(*) AS n, avg((k > 0)::INT) AS share_any, avg((k > 1)::INT) AS share_two_or_more,
    max(k)::INT AS max_missing, avg(y) FILTER (k > 0) AS mean_y_any, avg(y) FILTER (k = 0) AS mean_y_none
FROM (SELECT row_no, y, count(*) FILTER (absent) AS k FROM cells GROUP BY ALL)"""

CO_MISSING = f"""{_PROFILE_CTES},
listed AS (SELECT * FROM cells QUALIFY bool_or(absent) OVER (PARTITION BY field))
SELECT g.field AS given_field, o.field AS other_field, count(*) AS n_given, count(*) FILTER (o.absent) AS n_both,
    n_both / n_given AS probability
FROM listed g JOIN listed o USING (row_no) WHERE g.absent GROUP BY g.field, o.field"""

TARGET_STATS = f"""{BASE_CTES}
SELECT count(*) AS n, avg(y) AS mean, stddev_samp(y) AS std, min(y) AS min, quantile_cont(y, 0.25) AS q25,
    median(y) AS median, quantile_cont(y, 0.75) AS q75, max(y) AS max,
    CASE WHEN count(*) < 3 THEN NULL WHEN min(y) = max(y) THEN 0 ELSE skewness(y) END AS skew
FROM labelled"""

TARGET_HISTOGRAM = f"""{BASE_CTES} SELECT * EXCLUDE (g) FROM {histogram_sql("SELECT 0 AS g, y AS v FROM labelled", 45)}"""

TARGET_BOX_BY_TRAFFIC = f"""{BASE_CTES},
points AS (SELECT {normalize_id_expr("road_traffic_density")} AS level, y FROM labelled),
boxes AS (
    SELECT level, count(*) AS n, quantile_cont(y, 0.25) AS q25, median(y) AS median, quantile_cont(y, 0.75) AS q75
    FROM points GROUP BY level
)
SELECT level, n, q25, median, q75,
    least(q25, min(y) FILTER (y >= q25 - 1.5 * (q75 - q25))) AS whisker_low,
    greatest(q75, max(y) FILTER (y <= q75 + 1.5 * (q75 - q25))) AS whisker_high,
    row_number() OVER (ORDER BY level = 'NaN', n DESC, level)::INT AS position
FROM points JOIN boxes USING (level) GROUP BY level, n, q25, median, q75"""

FEATURE_SUMMARY = f"""{_PROFILE_CTES}
SELECT feature, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, median(v) AS median,
    max(v) AS max, 1 - count(v) / count(*) AS missing_share
FROM numbers WHERE feature <> 'y' GROUP BY feature"""

LEVEL_EFFECTS = f"""{BASE_CTES},
as_text AS (SELECT * REPLACE (printf('%g', multiple_deliveries) AS multiple_deliveries) FROM labelled_features)
SELECT *, row_number() OVER (PARTITION BY feature ORDER BY mean_y DESC, level)::INT AS place FROM (
    SELECT feature, coalesce(v, 'unknown') AS level, count(*) AS n, count(*) / (SELECT count(*) FROM labelled) AS share,
        avg(y) AS mean_y, stddev_samp(y) AS std_y, avg(y) - (SELECT avg(y) FROM labelled) AS lift
    FROM {unpivot_sql("as_text", f"road_traffic_density, multiple_deliveries, {NOMINAL}", "feature", "v", "y")}
    GROUP BY feature, level
)
QUALIFY place <= 12"""

SPEARMAN_WITH_TARGET = f"""{_PROFILE_CTES}
SELECT feature_a AS feature, n, rho,
    row_number() OVER (ORDER BY round(abs(rho), 9) DESC NULLS LAST, feature_a)::INT AS place
FROM spearman WHERE feature_b = 'y' AND feature_a <> 'y'"""

SPEARMAN_MATRIX = f"""{_PROFILE_CTES}
SELECT feature_a, feature_b, n, rho FROM spearman WHERE feature_a <> 'y' AND feature_b <> 'y'"""

REDUNDANT_PAIRS = f"""{_PROFILE_CTES}
SELECT feature_a, feature_b, rho, row_number() OVER (ORDER BY round(abs(rho), 9) DESC, i, j)::INT AS place
FROM spearman WHERE i < j AND feature_b <> 'y' AND abs(rho) >= 0.9"""

PEARSON_MATRIX = f"{_PROFILE_CTES} SELECT feature_a, feature_b, count(a) AS n, {_CORRELATION_EXPR} AS r FROM pairs GROUP BY ALL"

PEARSON_WITH_TARGET = f"""
SELECT feature_a AS feature, n, r,
    row_number() OVER (ORDER BY round(abs(r), 9) DESC NULLS LAST, feature_a)::INT AS place
FROM ({PEARSON_MATRIX}) WHERE feature_b = 'y' AND feature_a <> 'y'"""

# Count concordant and discordant pairs with two running sums over the full (feature value, target) grid.
KENDALL_WITH_TARGET = f"""{_PROFILE_CTES},
points AS (
    SELECT feature, v, y, count(*) AS k FROM varying_numbers WHERE feature <> 'y' AND v IS NOT NULL GROUP BY ALL
),
xs AS (SELECT feature, v, sum(k) AS size FROM points GROUP BY ALL),
ys AS (SELECT feature, y, sum(k) AS size FROM points GROUP BY ALL),
grid AS (
    SELECT feature, v, y, k, sum(coalesce(k, 0)) OVER (PARTITION BY feature, y ORDER BY v) - coalesce(k, 0) AS west
    FROM xs JOIN ys USING (feature) LEFT JOIN points USING (feature, v, y)
),
leads AS (
    SELECT feature, k * (
        sum(west) OVER (PARTITION BY feature, v ORDER BY y) - sum(west) OVER (PARTITION BY feature, v ORDER BY y DESC)
    ) AS ahead
    FROM grid
)
SELECT feature, n, ahead / nullif(sqrt(apart_x::DOUBLE * apart_y), 0) AS tau
FROM (SELECT feature, sum(ahead) AS ahead FROM leads GROUP BY ALL)
JOIN (SELECT feature, sum(size)::BIGINT AS n, (n * n - sum(size * size)) / 2 AS apart_x FROM xs GROUP BY feature)
    USING (feature)
JOIN (SELECT feature, (sum(size) * sum(size) - sum(size * size)) / 2 AS apart_y FROM ys GROUP BY ALL) USING (feature)"""

AVERAGE_RANKS = f"""{BASE_CTES}
SELECT row_no, {_average_rank_expr("y", "0")} AS y_rank, {_average_rank_expr("delivery_person_ratings", "0")} AS ratings_rank,
    {_average_rank_expr("round(distance_km, 3)", "0")} AS distance_rank
FROM labelled_features"""
