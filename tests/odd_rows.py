"""Small edge-case tables for the tests. All data, including the malformed text, is synthetic."""

import csv
import io
from datetime import datetime, timedelta
from math import inf, nan
from typing import Any

import numpy as np

from doortime.schema import (
    ORDER_FIELDS,
    RAW_TARGET,
    SOURCE_COLUMNS,
    TARGET_SOURCE_COLUMN,
)
from tests.support import SPECIAL_CHAR_LEVELS, BASE_ORDER, make_random_orders

Rows = list[dict[str, Any]]

HEADER = ",".join([*SOURCE_COLUMNS, TARGET_SOURCE_COLUMN])
NOON = datetime(2024, 2, 5, 12)

_EDGE_CASE_VALUES = {
    "id": [None, "", "NaN ", "0x1 ", "\t0x1\u3000", 'a,"b"', "#\u00e9"],
    "delivery_person_id": [
        None,
        "nan",
        "RES01DEL01",
        "RESRES1",
        "ARESBRES2",
        "orqres1",
        "\u00c4RES1",
        "orqRES1",
    ],
    "delivery_person_age": [
        "3e1",
        "+33",
        "29d",
        "Infinity",
        "-0",
        "0x1p3",
        "\u00a031\u00a0",
        "1e999",
        "400",
    ],
    "delivery_person_ratings": ["6", "-1", "4,5", ".9", "5.", "0", None],
    "restaurant_latitude": ["0.0", "-14.0", "N/A", "1", "0.999"],
    "order_date": ["31-02-2024", "2024-03-09", "09-03-24", "29-2-2024", " 1-1-2024\t"],
    "time_orderd": ["24:05:00", "10:60:00", "0.458333", "23:59", "7:5", "0:00:99"],
    "weatherconditions": [
        "conditions NaN",
        "conditions None",
        "conditions",
        "Haze",
        "conditions\u00a0 Fog",
    ],
    "road_traffic_density": ["jam ", "unknown ", "", None, "nan"],
    "multiple_deliveries": ["1.5", "-0.5", "4", "1e7", "two", "0.0001234567"],
    "type_of_vehicle": ["x" * 3000, "None", *SPECIAL_CHAR_LEVELS],
    RAW_TARGET: [
        None,
        "",
        "(min) NaN",
        "25 min",
        "(min)(min) 31.5",
        "17 (min)",
        "(min) -3",
        "(min) 0",
    ],
}


def to_csv_line(values: list[str | None]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def make_edge_case_tables() -> dict[str, Rows]:
    train = _make_orders(150, seed=1)
    test = _make_orders(10, seed=2)
    test[0] |= {
        "city": "Island ",
        "delivery_person_id": "NEWRES1DEL01",
        "order_date": "01-06-2024",
    }
    template = [
        {"row_no": 10 * i, "id": f" {order['id'] or ''}"}
        for i, order in enumerate(test)
    ]
    return {
        "train_orders": train[::-1],
        "test_orders": test,
        "submission_template": template,
        "submitted_predictions": _make_submission_batches(
            [order["id"] for order in test]
        ),
        "prediction_log": _make_prediction_log(),
        "order_feed": _make_order_feed(),
        "order_file_lines": _make_order_lines(),
    }


def _make_orders(n_random: int, seed: int) -> Rows:
    edge_cases = [
        BASE_ORDER | {field: value}
        for field, values in _EDGE_CASE_VALUES.items()
        for value in values
    ]
    orders = [
        *make_random_orders(n_random, seed),
        *edge_cases,
        BASE_ORDER | dict.fromkeys(ORDER_FIELDS),
        BASE_ORDER,
        BASE_ORDER,
    ]
    return [order | {"row_no": 2 * i - 4} for i, order in enumerate(orders)]


def _make_submission_batches(ids: list[str | None]) -> Rows:
    valid_rows = [(order_id, 20 + i / 3) for i, order_id in enumerate(ids)]
    batches = {
        "good": valid_rows,
        "../also good=1": [
            (order_id, 1e-7 * minutes) for order_id, minutes in valid_rows
        ],
        "007": valid_rows,
        "": valid_rows,
        "swapped": [valid_rows[1], valid_rows[0], *valid_rows[2:]],
        "short": valid_rows[:3],
        "long": [*valid_rows, (None, 1.0)],
        "not finite": [*valid_rows[:-3], *zip(ids[-3:], (None, nan, -inf))],
        "hopeless": [("x", nan)],
    }
    return [
        {"batch_name": name, "row_no": 5 + i * i, "id": order_id, "prediction": minutes}
        for name, rows in batches.items()
        for i, (order_id, minutes) in enumerate(rows)
    ]


def _make_prediction_log() -> Rows:
    rng, entries = np.random.default_rng(3), []
    for model_name, noise_std in {"tree_v1": 2, "net_v1": 4, "it's \u00e9": 6}.items():
        for _ in range(150):
            row_no = 0 if rng.random() < 0.33 else int(rng.integers(-4, 480))
            minutes = float(rng.integers(10, 50))
            entries.append(
                (
                    model_name,
                    row_no,
                    int(rng.integers(3)),
                    minutes,
                    minutes + rng.normal(0, noise_std),
                )
            )
    entries += [
        ("tree_v1", 2, None, 20.0, 25.0),
        ("tree_v1", 2, 4, nan, 21.0),
        ("net_v1", 2, 0, 20.0, inf),
    ]
    entries += [
        ("lone", 4, 0, 0.0, 9.0),
        ("unmatched", -99, None, 5.0, 50.0),
        ("unscored", 4, 1, None, None),
    ]
    entries += [("constant", row_no, 1, 30.0, 37.0) for row_no in (4, 6, 8)]
    columns = ("model_name", "train_row_no", "fold", "y_true", "y_pred")
    rows = [
        dict(
            zip(columns, entry),
            entry_no=i,
            logged_at=NOON + timedelta(hours=12 * int(rng.integers(6))),
        )
        for i, entry in enumerate(entries)
    ]
    return rows + rows[::7]


def _make_order_feed() -> Rows:
    orders = _make_orders(20, seed=4)
    orders += [
        order | {RAW_TARGET: None, "road_traffic_density": "Low "}
        for order in orders[:12]
    ]
    messages = [
        order
        | {
            "message_no": i,
            "sent_at": NOON + timedelta(hours=9 * (i % 4)),
            "courier_note": " NaN ",
        }
        for i, order in enumerate(orders)
    ]
    return messages + messages[::5]


def _make_order_lines() -> Rows:
    lines = [
        to_csv_line([order[name] for name in (*ORDER_FIELDS, RAW_TARGET)])
        for order in _make_orders(5, seed=5)
    ]
    bad_lines = [
        None,
        " \u3000",
        lines[0],
        lines[0][:30],
        '0x9,"cut inside',
        f"{lines[0]},",
        '"",,"a""",',
        ",",
    ]
    files = {
        "plain.csv": ["", None, HEADER, *lines, *bad_lines],
        "marked.csv": [
            '\ufeff"ID"' + HEADER[2:].replace(",City", ", City\t"),
            lines[0],
        ],
        "unlabelled.csv": [
            ",".join(SOURCE_COLUMNS),
            lines[1],
            lines[1].rpartition(",")[0],
        ],
        "reordered.csv": ["City,ID,Promo,ID,,Promo,city", "Metro ,first,x,second"],
        "two targets.csv": [f"{HEADER},{TARGET_SOURCE_COLUMN}", f"{lines[2]},99"],
        "header only.csv": [HEADER],
        "blank.csv": [None, "\t"],
    }
    return [
        {"file_name": name, "line_no": 3 * i, "line_text": line}
        for name, content in files.items()
        for i, line in enumerate(content)
    ][::-1]
