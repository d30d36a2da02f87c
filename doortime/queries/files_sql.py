"""DuckDB SQL reference queries for parsing order files and validating inputs and predictions."""

from doortime.queries.inputs_sql import (
    FIELDS,
    TARGET_EXPR,
    BASE_CTES,
    normalize_id_expr,
    cleaning_sql,
    features_sql,
    trim_expr,
)
from doortime.schema import SOURCE_COLUMNS

_EXPECTED_HEADER = str(list(SOURCE_COLUMNS))
_FIELD_EXPRS = ", ".join(
    f"IF(rejected, NULL, nullif(fields[list_position(header, '{source}')], '')) AS {column}"
    for source, column in [
        *((name, name.lower()) for name in SOURCE_COLUMNS),
        ("Time_taken(min)", "time_taken_min"),
    ]
)

_FILE_CTES = rf"""
WITH filled AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
    FROM order_file_lines WHERE {trim_expr("line_text")} <> ''
),
split AS (
    SELECT *, list_transform(
        regexp_extract_all(IF(is_header, ltrim(line_text, chr(65279)), line_text) || ',', '((?:"[^"]*"|[^,"])*),', 1),
        lambda field: IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
    ) AS fields
    FROM filled
),
headers AS (
    SELECT file_name, coalesce(list_transform(fields, lambda name: {trim_expr("name")}), []) AS header,
        list_filter(header, lambda name: name <> 'Time_taken(min)') AS inputs,
        inputs = {_EXPECTED_HEADER} AND len(header) <= 20 AS same_columns
    FROM (SELECT DISTINCT file_name FROM order_file_lines) LEFT JOIN (FROM split WHERE is_header) USING (file_name)
),
judged AS (
    SELECT *, len(regexp_extract_all(line_text, '"')) % 2 = 1 OR len(fields) > len(header) AS rejected
    FROM split JOIN headers USING (file_name) WHERE NOT is_header
),
parsed AS (SELECT *, {TARGET_EXPR} AS y FROM (SELECT file_name, line_no, rejected, same_columns, {_FIELD_EXPRS} FROM judged))"""

READ_ORDER_FILES = (
    f"{_FILE_CTES} SELECT file_name, line_no, rejected, {FIELDS}, y FROM parsed"
)

CHECK_FILE_HEADERS = f"""{_FILE_CTES}
SELECT file_name, len(header)::INT AS n_columns, len(inputs) < len(header) AS has_target,
    coalesce(array_to_string(list_filter({_EXPECTED_HEADER}, lambda name: name NOT IN header), ','), '') AS missing_columns,
    coalesce(array_to_string(list_filter(inputs, lambda name: name NOT IN {_EXPECTED_HEADER}), ','), '') AS extra_columns,
    same_columns, (SELECT count(*) FROM judged WHERE judged.file_name = headers.file_name) AS n_data_lines
FROM headers"""

FILES_TO_FEATURE_TABLE = f"""{_FILE_CTES},
lines AS (SELECT file_name, y, distance_km, same_columns AND NOT rejected AS kept FROM ({features_sql("parsed")}))
SELECT file_name, same_columns AS accepted, count(*) FILTER (kept) AS n_stored,
    count(*) FILTER (NOT kept) AS n_quarantined, count(y) FILTER (kept) AS n_labelled,
    count(*) FILTER (kept AND distance_km IS NULL) AS n_coords_missing,
    avg(distance_km) FILTER (kept) AS mean_distance_km, avg(y) FILTER (kept) AS mean_y
FROM headers LEFT JOIN lines USING (file_name) GROUP BY ALL"""


def _numbered_ids_sql(table: str) -> str:
    return f"(SELECT row_number() OVER (ORDER BY row_no) AS place, {normalize_id_expr('id')} AS id FROM {table})"


def _numbered_columns_sql(table: str) -> str:
    columns_sql = (
        f"(DESCRIBE {table}) WHERE column_name NOT IN ('row_no', 'time_taken_min')"
    )
    return (
        f"(SELECT row_number() OVER () AS place, column_name AS id FROM {columns_sql})"
    )


VALIDATE_RUN_INPUTS = f"""{BASE_CTES}
SELECT *, n_failed = 0 AS passed FROM (
    SELECT 'template_ids' AS check_name, count(*) AS n_checked, count(*) FILTER (a.id IS DISTINCT FROM b.id) AS n_failed
    FROM {_numbered_ids_sql("test_orders")} a FULL JOIN {_numbered_ids_sql("submission_template")} b USING (place)
    UNION ALL
    SELECT 'same_columns', count(*), count(*) FILTER (a.id IS DISTINCT FROM b.id)
    FROM {_numbered_columns_sql("train_orders")} a FULL JOIN {_numbered_columns_sql("test_orders")} b USING (place)
    UNION ALL
    SELECT 'target_complete', count(*), count(*) - count(y) FROM train
    UNION ALL
    SELECT 'row_count_kept', count(*), abs(count(*) - (SELECT count(*) FROM ({cleaning_sql("train")}))) FROM train
)"""

TRAIN_TEST_OVERLAP = f"""{BASE_CTES},
tested AS (
    SELECT order_date, delivery_person_id AS courier,
        (SELECT min(order_date) FROM features) AS first_day, (SELECT max(order_date) FROM features) AS last_day,
        NOT EXISTS (FROM features WHERE features.delivery_person_id = test_features.delivery_person_id) AS is_new
    FROM test_features
)
SELECT (SELECT min(order_date) FROM features) AS train_first_date,
    (SELECT max(order_date) FROM features) AS train_last_date,
    min(order_date) AS test_first_date, max(order_date) AS test_last_date, count(*) AS n_test,
    count(order_date) FILTER ((order_date BETWEEN first_day AND last_day) IS NOT TRUE) AS n_outside_dates,
    count(DISTINCT courier) AS n_test_couriers, count(DISTINCT courier) FILTER (is_new) AS n_new_couriers,
    count(courier) FILTER (is_new) AS n_new_courier_rows
FROM tested"""

_SUBMISSION_CHECK_CTES = f"""
WITH handed AS (
    SELECT batch_name, row_number() OVER (PARTITION BY batch_name ORDER BY row_no) AS place,
        {normalize_id_expr("id")} AS id, prediction
    FROM submitted_predictions
),
expected AS (
    SELECT unnest((SELECT list(DISTINCT batch_name) FROM handed)) AS batch_name, place, id AS expected_id
    FROM {_numbered_ids_sql("submission_template")}
),
verdicts AS (
    SELECT batch_name, count(id) AS n_rows, count(expected_id) AS n_template,
        count(id) FILTER (isfinite(prediction) IS NOT TRUE) AS n_not_finite,
        count(*) FILTER (id IS DISTINCT FROM expected_id) AS n_misplaced,
        min(place) FILTER (id IS DISTINCT FROM expected_id) AS first_misplaced,
        n_not_finite + n_misplaced = 0 AS accepted
    FROM handed FULL JOIN expected USING (batch_name, place) GROUP BY batch_name
)"""

CHECK_SUBMISSIONS = f"{_SUBMISSION_CHECK_CTES} SELECT * FROM verdicts"

WRITE_SUBMISSION_FILE = f"{_SUBMISSION_CHECK_CTES} SELECT handed.* FROM handed JOIN verdicts USING (batch_name) WHERE accepted"

SUBMISSION_SUMMARY = f"""{BASE_CTES}
SELECT *, mean_prediction - train_mean AS mean_gap FROM (
    SELECT batch_name, count(*) AS n_rows, count(p) AS n_finite, avg(p) AS mean_prediction, min(p) AS min_prediction,
        max(p) AS max_prediction, (SELECT avg(y) FROM train) AS train_mean,
        array_to_string(list({normalize_id_expr("id")} ORDER BY row_no)[1:5], ',') AS head_ids
    FROM (SELECT *, IF(isfinite(prediction), prediction, NULL) AS p FROM submitted_predictions) GROUP BY batch_name
)"""
