"""DuckDB SQL reference queries for category codes, one-hot encoding and scaling."""

from doortime.queries.inputs_sql import NOMINAL, NUMERIC, BASE_CTES, unpivot_sql, names

_TRAFFIC_CODE_EXPR = (
    "list_position(['Low', 'Medium', 'High', 'Jam'], road_traffic_density) - 1"
)
_ORDERED_FEATURES = f"{NUMERIC}, road_traffic_density"

_ENCODING_CTES = f"""{BASE_CTES},
levels AS (
    SELECT feature, level, count(*) AS n,
        (row_number() OVER (PARTITION BY feature ORDER BY level NULLS LAST) - 1)::INT AS code,
        (row_number() OVER (ORDER BY position, level NULLS LAST) - 1)::INT AS slot
    FROM {unpivot_sql("labelled_features", NOMINAL, "feature", "level", "row_no")}
    GROUP BY position, feature, level
),
test_levels AS {unpivot_sql("test_features", NOMINAL, "feature", "level", "row_no")},
test_slots AS (
    SELECT row_no, t.feature, t.level, slot, IF(t.level IS NULL, -1, coalesce(code, -1)) AS code
    FROM test_levels t LEFT JOIN levels l ON t.feature = l.feature AND t.level IS NOT DISTINCT FROM l.level
),
coded AS (SELECT * REPLACE ({_TRAFFIC_CODE_EXPR} AS road_traffic_density) FROM labelled_features),
coded_test AS (SELECT * REPLACE ({_TRAFFIC_CODE_EXPR} AS road_traffic_density) FROM test_features),
numbers AS {unpivot_sql("coded", _ORDERED_FEATURES, "feature", "v", "row_no")},
fills AS (
    SELECT feature, count(*) - count(v) AS n_filled,
        IF(feature = 'road_traffic_density', -1, coalesce(median(v), 0)) AS fill_value
    FROM numbers GROUP BY feature
),
scales AS (
    SELECT feature, n_filled, fill_value, avg(filled) AS mean,
        IF(min(filled) = max(filled), 1, stddev_pop(filled)) AS scale
    FROM (SELECT *, coalesce(v, fill_value) AS filled FROM numbers JOIN fills USING (feature))
    GROUP BY feature, n_filled, fill_value
)"""

CATEGORY_CODES = f"{_ENCODING_CTES} SELECT feature, level, code, n FROM levels WHERE level IS NOT NULL"

ENCODE_FOR_TREES = f"""{_ENCODING_CTES}
SELECT * FROM (SELECT row_no, {_ORDERED_FEATURES} FROM coded_test) JOIN (
    SELECT row_no, {", ".join(f"max(code) FILTER (feature = '{name}') AS {name}" for name in names(NOMINAL))}
    FROM test_slots GROUP BY row_no
) USING (row_no)"""

ENCODE_ONE_HOT = f"""{_ENCODING_CTES}
SELECT row_no, feature, level, slot, (SELECT count(*) FROM levels)::INT AS n_slots FROM test_slots"""

UNSEEN_LEVELS = f"""{_ENCODING_CTES}
SELECT feature, level, count(*) AS n, count(*) / (SELECT count(*) FROM test_orders) AS share
FROM (
    SELECT feature, level FROM test_slots WHERE slot IS NULL
    UNION ALL
    SELECT 'road_traffic_density', road_traffic_density FROM test_features WHERE {_TRAFFIC_CODE_EXPR} IS NULL
)
WHERE level IS NOT NULL GROUP BY feature, level"""

IMPUTE_SCALE_STATS = f"{_ENCODING_CTES} SELECT * FROM scales"

ENCODE_DENSE = f"""{_ENCODING_CTES},
scaled AS (
    SELECT row_no, list((coalesce(v, fill_value) - mean) / scale ORDER BY position) AS head
    FROM {unpivot_sql("coded_test", _ORDERED_FEATURES, "feature", "v", "row_no")} JOIN scales USING (feature) GROUP BY row_no
),
lit AS (SELECT row_no, list(slot) AS slots, (SELECT count(*) FROM levels) AS n_slots FROM test_slots GROUP BY row_no)
SELECT row_no, head || list_transform(range(n_slots), lambda slot: list_contains(slots, slot)::DOUBLE) AS vector
FROM scaled JOIN lit USING (row_no)"""
