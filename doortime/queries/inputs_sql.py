"""Base CTEs and SQL helpers for the DuckDB queries, implemented independently of the library's expressions."""

FIELDS = """id, delivery_person_id, delivery_person_age, delivery_person_ratings, restaurant_latitude,
    restaurant_longitude, delivery_location_latitude, delivery_location_longitude, order_date, time_orderd,
    time_order_picked, weatherconditions, road_traffic_density, vehicle_condition, type_of_order, type_of_vehicle,
    multiple_deliveries, festival, city"""
NUMERIC = """delivery_person_age, delivery_person_ratings, vehicle_condition, multiple_deliveries, restaurant_latitude,
    restaurant_longitude, distance_km, order_hour, order_minute_of_day, picked_minute_of_day, prep_time_min, weekday,
    is_weekend, day_of_month, month, age_missing, ratings_missing, order_time_missing, coords_missing"""
NOMINAL = (
    "weatherconditions, type_of_order, type_of_vehicle, festival, city, driver_city"
)
FEATURES = f"{NUMERIC}, road_traffic_density, {NOMINAL}"

ERROR_METRICS = """avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, avg((abs(e) <= 5)::INT) AS within_5min, avg(e) AS bias"""


def names(columns: str) -> list[str]:
    return [name.strip() for name in columns.split(",")]


def unpivot_sql(
    source: str, columns: str, name_col: str, value_col: str, id_cols: str
) -> str:
    """Build SQL that unpivots ``columns`` of ``source``, keeping nulls and adding each column's ``position``."""
    selects = (
        f"SELECT {id_cols}, {position} AS position, '{column}' AS {name_col}, \"{column}\" AS {value_col} FROM {source}"
        for position, column in enumerate(names(columns))
    )
    return f"({' UNION ALL '.join(selects)})"


def trim_expr(column: str) -> str:
    return rf"regexp_replace({column}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


def normalize_id_expr(column: str) -> str:
    return f"coalesce({trim_expr(column)}, '')"


def is_missing_expr(column: str) -> str:
    return f"{normalize_id_expr(column)} IN ('', 'NaN', 'conditions NaN')"


def word(column: str) -> str:
    return f"CASE WHEN {trim_expr(column)} NOT IN ('', 'NaN', 'nan', 'None', 'conditions NaN') THEN {trim_expr(column)} END"


def number(column: str) -> str:
    is_decimal = rf"regexp_full_match({trim_expr(column)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    value = f"try_cast({trim_expr(column)} AS DOUBLE)"
    return f"CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END"


def rating(column: str, highest: float = 5) -> str:
    return (
        f"CASE WHEN {number(column)} BETWEEN 0 AND {highest} THEN {number(column)} END"
    )


def coordinate(column: str, least: float = 1) -> str:
    return f"CASE WHEN abs({number(column)}) >= {least} THEN abs({number(column)}) END"


def date(column: str) -> str:
    matches_format = rf"regexp_full_match({trim_expr(column)}, '\d\d?-\d\d?-\d\d\d\d')"
    return f"CASE WHEN {matches_format} THEN try_strptime({trim_expr(column)}, '%d-%m-%Y')::DATE END"


def clock(column: str) -> str:
    pattern = r"'^(\d\d?):(\d\d)(:\d\d)?$'"
    hour, minute = (
        f"try_cast(regexp_extract({trim_expr(column)}, {pattern}, {group}) AS DOUBLE)"
        for group in (1, 2)
    )
    return f"CASE WHEN {hour} < 24 AND {minute} < 60 THEN {hour} * 60 + {minute} END"


def weather(column: str) -> str:
    return rf"regexp_replace({word(column)}, '^conditions[\t-\r\x85\pZ]+', '')"


TARGET_EXPR = number("replace(time_taken_min, '(min)', '')")
FIELD_PARSERS = {
    **dict.fromkeys(names(FIELDS), word),
    **dict.fromkeys(
        ("delivery_person_age", "vehicle_condition", "multiple_deliveries"), number
    ),
    **{name: coordinate for name in names(FIELDS) if name.endswith("itude")},
    **dict.fromkeys(("time_orderd", "time_order_picked"), clock),
    "delivery_person_ratings": rating,
    "order_date": date,
    "weatherconditions": weather,
}


def cleaning_sql(source: str) -> str:
    return f"SELECT * REPLACE ({', '.join(f'{parser(name)} AS {name}' for name, parser in FIELD_PARSERS.items())}) FROM {source}"


def features_sql(source: str) -> str:
    return f"""
    SELECT *,
        2 * 6371.0088 * asin(sqrt(
            sin(radians(delivery_location_latitude - restaurant_latitude) / 2) ^ 2
            + cos(radians(restaurant_latitude)) * cos(radians(delivery_location_latitude))
            * sin(radians(delivery_location_longitude - restaurant_longitude) / 2) ^ 2
        )) AS distance_km,
        floor(time_orderd / 60) AS order_hour,
        time_orderd AS order_minute_of_day,
        time_order_picked AS picked_minute_of_day,
        (time_order_picked - time_orderd + 1440) % 1440 AS prep_time_min,
        (isodow(order_date) - 1)::DOUBLE AS weekday,
        coalesce(isodow(order_date) > 5, false)::DOUBLE AS is_weekend,
        day(order_date)::DOUBLE AS day_of_month,
        month(order_date)::DOUBLE AS month,
        (delivery_person_age IS NULL)::DOUBLE AS age_missing,
        (delivery_person_ratings IS NULL)::DOUBLE AS ratings_missing,
        (time_orderd IS NULL)::DOUBLE AS order_time_missing,
        (distance_km IS NULL)::DOUBLE AS coords_missing,
        nullif(regexp_extract(delivery_person_id, '^([A-Za-z]+?)RES', 1), '') AS driver_city
    FROM ({cleaning_sql(source)})"""


# Shared query prefix; DuckDB evaluates only the CTEs that a query references.
BASE_CTES = f"""
WITH train AS (SELECT * EXCLUDE (time_taken_min), {TARGET_EXPR} AS y FROM train_orders),
labelled AS (SELECT * FROM train WHERE y IS NOT NULL),
features AS ({features_sql("train")}),
labelled_features AS (SELECT * FROM features WHERE y IS NOT NULL),
test_features AS ({features_sql("test_orders")}),
labels AS (
    SELECT row_no, coalesce(COLUMNS(* EXCLUDE (row_no)), 'unknown') FROM (
        SELECT row_no, road_traffic_density AS traffic,
            CASE WHEN distance_km < 2 THEN '0-2 km' WHEN distance_km < 5 THEN '2-5 km'
                WHEN distance_km < 10 THEN '5-10 km' WHEN distance_km < 15 THEN '10-15 km'
                WHEN distance_km >= 15 THEN '15+ km' END AS distance,
            city, weatherconditions AS weather,
            CASE WHEN order_hour <= 5 THEN 'night (0-5)' WHEN order_hour <= 10 THEN 'morning (6-10)'
                WHEN order_hour <= 14 THEN 'lunch (11-14)' WHEN order_hour <= 17 THEN 'afternoon (15-17)'
                WHEN order_hour <= 21 THEN 'evening (18-21)' WHEN order_hour <= 23 THEN 'late (22-23)'
            END AS time_of_day,
            trunc(multiple_deliveries)::HUGEINT || ' extra' AS multiple_deliveries,
            festival, type_of_vehicle AS vehicle, driver_city, type_of_order AS order_type
        FROM features
    )
),
scored AS (SELECT *, y_pred - y_true AS e FROM prediction_log WHERE isfinite(y_true) AND isfinite(y_pred))"""


def histogram_sql(values_sql: str, n_bins: int) -> str:
    """Build SQL for an equal-width histogram of column ``v`` in ``values_sql``, grouped by column ``g``."""
    return f"""(
    WITH points AS ({values_sql}),
    ranges AS (
        SELECT g, min(v) - (min(v) = max(v))::INT / 2 AS lo, max(v) + (min(v) = max(v))::INT / 2 AS hi
        FROM points GROUP BY g
    ),
    counts AS (
        SELECT g, least(floor(({n_bins} * (v - lo)) / (hi - lo)), {n_bins - 1})::INT AS bin, count(*) AS n
        FROM points JOIN ranges USING (g) GROUP BY ALL
    )
    SELECT g, bin, lo + bin * (hi - lo) / {n_bins} AS bin_low, lo + (bin + 1) * (hi - lo) / {n_bins} AS bin_high,
        coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range({n_bins}))::INT AS bin FROM ranges) LEFT JOIN counts USING (g, bin))"""
