"""Test data builders and table comparison helpers."""

import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from doortime.schema import ORDER_FIELDS, RAW_TARGET

_RAW_ORDER_TYPES = dict.fromkeys(ORDER_FIELDS, "string")
_LABELLED_ORDER_TYPES = _RAW_ORDER_TYPES | {RAW_TARGET: "string"}
TABLE_SCHEMAS = {
    "train_orders": {"row_no": "int64"} | _LABELLED_ORDER_TYPES,
    "test_orders": {"row_no": "int64"} | _RAW_ORDER_TYPES,
    "submission_template": {"row_no": "int64", "id": "string", RAW_TARGET: "string"},
    "submitted_predictions": {
        "batch_name": "string",
        "row_no": "int64",
        "id": "string",
        "prediction": "double",
    },
    "prediction_log": {
        "entry_no": "int64",
        "model_name": "string",
        "train_row_no": "int64",
        "fold": "int32",
        "y_true": "double",
        "y_pred": "double",
        "logged_at": "timestamp[us]",
    },
    "order_feed": {"message_no": "int64", "sent_at": "timestamp[us]"}
    | _LABELLED_ORDER_TYPES
    | {"courier_note": "string"},
    "order_file_lines": {
        "file_name": "string",
        "line_no": "int64",
        "line_text": "string",
    },
}

# This order and all orders derived from it are synthetic test data.
BASE_ORDER = {
    "id": "0x1 ",
    "delivery_person_id": "ORQRES14DEL02 ",
    "delivery_person_age": "29",
    "delivery_person_ratings": "4.6",
    "restaurant_latitude": "14.0",
    "restaurant_longitude": "77.0",
    "delivery_location_latitude": "14.1",
    "delivery_location_longitude": "77.0",
    "order_date": "09-03-2024",
    "time_orderd": "19:43:00",
    "time_order_picked": "19:55:00",
    "weatherconditions": "conditions Haze",
    "road_traffic_density": "Jam ",
    "vehicle_condition": "2",
    "type_of_order": "Bakery ",
    "type_of_vehicle": "moped ",
    "multiple_deliveries": "1",
    "festival": "No ",
    "city": "Metro ",
    RAW_TARGET: "(min) 24",
}

# Synthetic category levels that expose quoting and escaping bugs in SQL, CSV or JSON.
SPECIAL_CHAR_LEVELS = [
    "it's",
    'a "b", c',
    "back\\slash",
    "${env:HOME}",
    "caf\u00e9",
    "cafe\u0301",
    "\U0001f6f5",
    "\uff5e",
]


def make_random_orders(n: int, seed: int = 0) -> list[dict[str, Any]]:
    """Generate raw orders with missing values, rare levels and a noisy target based on distance, traffic and vehicle."""
    rng = np.random.default_rng(seed)
    nullable_fields = (
        "delivery_person_age",
        "time_orderd",
        "road_traffic_density",
        "city",
        "restaurant_latitude",
        "order_date",
    )
    orders = []
    for row_no in range(n):
        lat_offset = rng.uniform(0, 0.2)
        traffic = int(rng.integers(4))
        vehicle = int(rng.integers(3))
        minutes = (
            12 + 60 * lat_offset * (1 + traffic / 2) + 5 * (vehicle == 1) + rng.normal()
        )
        order = BASE_ORDER | {
            "row_no": 3 * row_no + 1,
            "id": f"0x{row_no:x} ",
            "delivery_person_id": f"{rng.choice(['ORQ', 'VELM', 'KRUL'])}RES{rng.integers(9)}DEL01 ",
            "delivery_person_age": str(rng.integers(18, 45)),
            "delivery_location_latitude": f"{14 + lat_offset:.6f}",
            "order_date": f"{rng.integers(1, 29)}-02-2024",
            "time_orderd": f"{rng.integers(24)}:{rng.integers(60):02}",
            "road_traffic_density": ["Low ", "Medium ", "High ", "Jam "][traffic],
            "type_of_vehicle": ["bicycle ", "moped ", "van "][vehicle],
            "type_of_order": (
                str(rng.choice(SPECIAL_CHAR_LEVELS)) if rng.random() < 0.03 else "Bowl "
            ),
            RAW_TARGET: f"(min) {minutes:.1f}",
        }
        orders.append(
            order | {name: "NaN " for name in nullable_fields if rng.random() < 0.03}
        )
    return orders


def make_arrow_table(table_name: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), pa.schema(TABLE_SCHEMAS[table_name].items())
    )


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of ``table_name``."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_order_variants(
    spark: SparkSession, field: str, values: Iterable[str | None]
) -> DataFrame:
    """Create a DataFrame with one copy of ``BASE_ORDER`` for each value of ``field``."""
    return make_dataframe(
        spark,
        "train_orders",
        (BASE_ORDER | {"row_no": i, field: v} for i, v in enumerate(values)),
    )


def write_data_folder(folder: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_column(df: DataFrame, column: str, order_by: str = "row_no") -> list[Any]:
    return df.toArrow().sort_by(order_by)[column].to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both tables have the same columns and rows, in any order. Doubles may differ by ``tolerance``."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(
        expected.column_names
    ), actual.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    sortable = [field for field in actual.schema if not pa.types.is_list(field.type)]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(sortable, key=lambda f: pa.types.is_floating(f.type))
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        mismatches = {
            name: expected_row[name]
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        }
        assert not mismatches, f"expected {mismatches} in {actual_row}"


def _is_close(actual: Any, expected: Any, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and np.allclose(
            actual, expected, tolerance, tolerance
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


@contextmanager
def session_settings(spark, settings: dict):
    """Temporarily apply ``settings`` to the Spark session, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
