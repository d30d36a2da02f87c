"""DuckDB SQL for the cleaning, feature and slice label queries."""

from doortime.queries import inputs_sql as sql
from doortime.queries.inputs_sql import FEATURES, FIELDS, BASE_CTES

CLEAN_ORDERS = f"{BASE_CTES} {sql.cleaning_sql('train')}"

RECLEAN_TYPED_ORDERS = f"""
SELECT * REPLACE ({sql.weather("weatherconditions")} AS weatherconditions) FROM ({sql.cleaning_sql("test_orders")})"""

CLEAN_PARTIAL_COLUMNS = f"""
SELECT message_no, {sql.word("id")} AS id,
    {sql.rating("delivery_person_ratings", 6)} AS delivery_person_ratings,
    {sql.coordinate("delivery_location_latitude", 0.05)} AS delivery_location_latitude,
    {sql.clock("time_orderd")} AS time_orderd,
    {sql.weather("weatherconditions")} AS weatherconditions,
    time_taken_min, courier_note
FROM order_feed"""


def _cleaning_losses_sql(field: str) -> str:
    parser = sql.FIELD_PARSERS[field]
    parsed_expr = (
        sql.number(field) if parser in (sql.rating, sql.coordinate) else parser(field)
    )
    return f"""
    SELECT '{field}' AS field, count(*) - count(present) AS n_missing, count(present) - count(readable) AS n_unreadable,
        count(readable) - count(kept) AS n_out_of_range, count(kept) AS n_kept,
        count(*) FILTER (kept <> readable) AS n_sign_flipped
    FROM (SELECT {sql.word(field)} AS present, {parsed_expr} AS readable, {parser(field)} AS kept FROM train_orders)"""


CLEANING_LOSSES = " UNION ALL ".join(map(_cleaning_losses_sql, sql.names(FIELDS)))

ORDER_FEATURES = (
    f"{BASE_CTES} SELECT row_no, id, delivery_person_id, {FEATURES} FROM features"
)

ABLATE_FEATURES = f"""{BASE_CTES}, chosen AS (SELECT row_no, {FEATURES} FROM features)
SELECT 'no_dist' AS variant, * REPLACE (0::DOUBLE AS distance_km, 0::DOUBLE AS coords_missing) FROM chosen
UNION ALL
SELECT 'no_time', * REPLACE (
    0 AS order_hour, 0 AS order_minute_of_day, 0 AS picked_minute_of_day, 0 AS prep_time_min, 0 AS order_time_missing
) FROM chosen"""

ORDER_SLICE_LABELS = f"{BASE_CTES} SELECT * FROM labels"

_SAME_RESTAURANT = "o.restaurant_latitude = p.restaurant_latitude AND o.restaurant_longitude = p.restaurant_longitude"

ORDER_HISTORY_FEATURES = f"""{BASE_CTES},
placed AS (
    SELECT *, (order_date - DATE '1970-01-01') * 1440 + time_orderd AS start
    FROM (SELECT 'train' AS source, * FROM features UNION ALL BY NAME SELECT 'test' AS source, * FROM test_features)
),
couriers AS (
    SELECT o.source, o.row_no, count(p.y) AS courier_n, avg(p.y) AS courier_mean_y
    FROM placed o LEFT JOIN placed p
        ON o.delivery_person_id = p.delivery_person_id AND p.start < o.start AND p.y <= o.start - p.start
    WHERE o.start IS NOT NULL AND o.delivery_person_id IS NOT NULL GROUP BY ALL
),
restaurants AS (
    SELECT o.source, o.row_no, count(*) FILTER (p.y <= o.start - p.start) AS restaurant_n,
        avg(p.y) FILTER (p.y <= o.start - p.start) AS restaurant_mean_y,
        count(*) FILTER (p.y > o.start - p.start) AS queue_length
    FROM placed o LEFT JOIN placed p ON {_SAME_RESTAURANT} AND p.start < o.start
    WHERE o.start + o.restaurant_latitude + o.restaurant_longitude IS NOT NULL GROUP BY ALL
)
FROM (SELECT source, row_no FROM placed) NATURAL LEFT JOIN couriers NATURAL LEFT JOIN restaurants"""
