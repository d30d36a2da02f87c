"""Test queries against hand-calculated results on a small synthetic dataset."""

from datetime import date, datetime
from math import inf, nan, sqrt

import pytest

from doortime.operators import ranking, slices
from doortime.queries import encoding, files, preparation, profiling, scoring, streams
from doortime.schema import RAW_TARGET, SOURCE_COLUMNS, TRAFFIC
from doortime.sources.tables import dataframe_from_rows
from tests.support import BASE_ORDER, write_data_folder

AGE = "delivery_person_age"
COURIER = "delivery_person_id"
DAY = date(2024, 3, 9)
NEXT_DAY = date(2024, 3, 10)
LATE = datetime(2024, 3, 9, 23, 59, 59)
MIDNIGHT = datetime(2024, 3, 10)


def make_records(
    column_names: str, *rows: tuple, base: dict | None = None
) -> list[dict]:
    return [
        (base or {}) | dict(zip(column_names.split(), row, strict=True)) for row in rows
    ]


TABLES = {
    "train_orders": make_records(
        f"row_no {RAW_TARGET} time_orderd {TRAFFIC} city {AGE} {COURIER} restaurant_latitude",
        (1, "(min) 10", "10:00", "Low ", "Town", "20", "A", "14"),
        (2, "20", "10:00", "Low", "town", "NaN ", "A", "-14"),
        (3, "20", "10:10", "Jam", None, "", "A", "14"),
        (4, "70", "10:20", "NaN", "Town", "nan", None, "0.5"),
        (5, "pending", "10:30", "Jam", "Village", "old", "B", "14"),
        base=BASE_ORDER,
    ),
    "test_orders": make_records(
        f"row_no id order_date time_orderd {TRAFFIC} city {COURIER}",
        (1, "a ", "09-03-2024", "10:20", "High", "town", "A"),
        (2, None, "10-03-2024", "NaN", "jam", "Village", "a"),
        (3, "a", "31-02-2024", "10:20", None, None, None),
        base=BASE_ORDER,
    ),
    "submission_template": make_records("row_no id", (7, "a"), (8, ""), (20, " a")),
    "submitted_predictions": make_records(
        "batch_name row_no id prediction",
        *[("good", 3, "a", 60), ("good", 1, "a\t", 10), ("good", 2, None, 20)],
        *[("short", 1, "a", nan), ("short", 2, "A", inf)],
    ),
    "prediction_log": make_records(
        "entry_no model_name train_row_no fold y_true y_pred logged_at",
        (1, "tree_v1", 1, 0, 10, 12, MIDNIGHT),
        (1, "tree_v1", 1, 0, 10, 12, MIDNIGHT),
        (2, "tree_v1", 1, 0, 10, 5, LATE),
        (3, "tree_v1", 4, 1, 70, 67, LATE),
        (4, "tree_v1", 2, 1, 20, nan, LATE),
        (5, "net_v1", 1, 0, 10, 18, LATE),
        (6, "net_v1", 1, 0, 10, 22, LATE),
        (7, "net_v1", 99, None, 10, 40, LATE),
    ),
    "order_feed": make_records(
        "message_no sent_at city",
        *[(1, LATE, "NaN "), (2, LATE, "nan"), (3, MIDNIGHT, None), (1, LATE, "NaN ")],
        base=BASE_ORDER,
    ),
    "order_file_lines": make_records(
        "file_name line_no line_text",
        *[
            ("plain", 1, ",".join(SOURCE_COLUMNS) + ", Time_taken(min)"),
            ("plain", 2, " "),
            ("plain", 3, "x"),
        ],
        *[("other", 1, ",".join([*SOURCE_COLUMNS[:-1], "city"])), ("blank", 1, "")],
    ),
}

# Maps each query to (filter condition, columns to select, expected rows).
EXPECTED = {
    files.check_submissions: (
        "true",
        "*",
        [("good", 3, 3, 0, 0, None, True), ("short", 2, 3, 2, 2, 2, False)],
    ),
    files.check_file_headers: (
        "true",
        "file_name, n_columns, has_target, right(missing_columns, 13), extra_columns, same_columns, n_data_lines",
        [
            ("blank", 0, False, "Festival,City", "", False, 0),
            ("other", 19, False, "City", "city", False, 0),
            ("plain", 20, True, "", "", True, 1),
        ],
    ),
    files.submission_summary: (
        "true",
        "*",
        [
            ("good", 3, 3, 30, 10, 60, 30, 0, "a,,a"),
            ("short", 2, 0, None, None, None, 30, None, "a,A"),
        ],
    ),
    files.train_test_overlap: ("true", "*", [(DAY, DAY, DAY, NEXT_DAY, 3, 1, 2, 1, 1)]),
    preparation.cleaning_losses: (
        f"field IN ('{AGE}', 'restaurant_latitude')",
        "*",
        [(AGE, 3, 1, 0, 1, 0), ("restaurant_latitude", 0, 0, 1, 4, 1)],
    ),
    preparation.order_history_features: (
        "true",
        "*",
        [
            ("test", 1, 2, 15, 2, 15, 1),
            ("test", 2, None, None, None, None, None),
            ("test", 3, None, None, None, None, None),
            ("train", 1, 0, None, 0, None, 0),
            ("train", 2, 0, None, 0, None, 0),
            ("train", 3, 1, 10, 1, 10, 1),
            ("train", 4, None, None, None, None, None),
            ("train", 5, 0, None, 3, 50 / 3, 0),
        ],
    ),
    encoding.category_codes: (
        "feature = 'city'",
        "level, code, n",
        [("Town", 0, 2), ("town", 1, 1)],
    ),
    encoding.encode_for_trees: (
        "true",
        f"row_no, {TRAFFIC}, city",
        [(1, 2, 1), (2, None, -1), (3, None, -1)],
    ),
    encoding.encode_one_hot: (
        "feature = 'city'",
        "row_no, slot, n_slots",
        [(1, 5, 8), (2, None, 8), (3, 6, 8)],
    ),
    encoding.unseen_levels: (
        "true",
        "*",
        [("city", "Village", 1, 1 / 3), (TRAFFIC, "jam", 1, 1 / 3)],
    ),
    scoring.stitch_predictions: (
        "true",
        "*",
        [
            ("net_v1", 1, 6, 0, 10, 22, 2),
            ("tree_v1", 1, 1, 0, 10, 12, 2),
            ("tree_v1", 4, 3, 1, 70, 67, 1),
        ],
    ),
    scoring.blend_logged_predictions: ("true", "*", [(1, 10, 12, 22, 15, 5)]),
    scoring.winner_fold_gaps: ("true", "*", [("net_v1", 0, "tree_v1", 3, 10, 7)]),
    scoring.tolerance_shares: (
        "model_name = 'tree_v1' AND tolerance_min <= 5",
        "tolerance_min, n_within, share",
        [(1, 0, 0), (2, 2, 0.5), (3, 3, 0.75), (4, 3, 0.75), (5, 4, 1)],
    ),
    scoring.slice_errors: (
        "slice = 'traffic'",
        "model_name, position, label, n, share, mae, rmse, bias, within_5min, mean_true",
        [
            ("net_v1", 1, "Low", 2, 1, 10, sqrt(104), 10, 0, 10),
            ("tree_v1", 1, "Low", 3, 0.75, 3, sqrt(11), -1 / 3, 1, 10),
            ("tree_v1", 2, "unknown", 1, 0.25, 3, 3, -3, 1, 70),
        ],
    ),
    scoring.winner_error_analysis: (
        "slice = 'traffic'",
        "label, model_name, n, overall_mae, mae_gap, worst_rank",
        [("Low", "tree_v1", 3, 3, 0, 1), ("unknown", "tree_v1", 1, 3, 0, 1)],
    ),
    scoring.courier_errors: (
        "true",
        "model_name, courier, n, share, mae",
        [
            ("net_v1", "A", 2, 1, 10),
            ("tree_v1", "A", 3, 0.75, 3),
            ("tree_v1", "unknown", 1, 0.25, 3),
        ],
    ),
    scoring.residual_histogram: (
        "model_name = 'tree_v1' AND n > 0",
        "bin, bin_low, n",
        [(0, -5, 1), (11, -5 + 11 * 7 / 40, 1), (39, 2 - 7 / 40, 2)],
    ),
    profiling.missing_share: (
        "true",
        "place, field, n, share, mean_y_missing, mean_y_present",
        [
            (1, AGE, 2, 0.5, 20, 40),
            (2, "city", 1, 0.25, 20, 100 / 3),
            (3, COURIER, 1, 0.25, 70, 50 / 3),
            (4, TRAFFIC, 1, 0.25, 70, 50 / 3),
        ],
    ),
    profiling.missing_rows: ("true", "*", [(4, 0.75, 0.5, 2, 110 / 3, 10)]),
    profiling.co_missing: (
        f"given_field = '{AGE}'",
        "other_field, n_given, n_both, probability",
        [("city", 2, 1, 0.5), (AGE, 2, 2, 1), (COURIER, 2, 0, 0), (TRAFFIC, 2, 0, 0)],
    ),
    profiling.target_stats: (
        "true",
        "*",
        [(4, 30, sqrt(2200 / 3), 10, 17.5, 20, 32.5, 70, 13500 / 550**1.5 * sqrt(3))],
    ),
    profiling.target_histogram: (
        "n > 0",
        "bin, bin_high, n",
        [(0, 10 + 4 / 3, 1), (7, 10 + 32 / 3, 2), (44, 70, 1)],
    ),
    profiling.target_box_by_traffic: (
        "true",
        "*",
        [
            ("Jam", 1, 20, 20, 20, 20, 20, 2),
            ("Low", 2, 12.5, 15, 17.5, 10, 20, 1),
            ("NaN", 1, 70, 70, 70, 70, 70, 3),
        ],
    ),
    profiling.level_effects: (
        "feature = 'city'",
        "place, level, n, mean_y, std_y, lift",
        [
            (1, "Town", 2, 40, sqrt(1800), 10),
            (2, "town", 1, 20, None, -10),
            (3, "unknown", 1, 20, None, -10),
        ],
    ),
    profiling.redundant_pairs: (
        "true",
        "*",
        [("order_minute_of_day", "prep_time_min", -1, 1)],
    ),
    streams.stream_daily_metrics: (
        "model_name = 'tree_v1'",
        "day, n, mae, rmse, within_5min, bias",
        [(DAY, 2, 4, sqrt(17), 1, -4), (NEXT_DAY, 1, 2, 2, 1, 2)],
    ),
    streams.stream_daily_missing_share: (
        "field = 'city'",
        "day, n_messages, n_missing, share",
        [(DAY, 2, 1, 0.5), (NEXT_DAY, 1, 1, 1)],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("by-hand"), **TABLES)


@pytest.mark.parametrize("query", EXPECTED)
def test_the_result_worked_out_by_hand(spark, data_dir, query):
    condition, columns, expected = EXPECTED[query]
    actual = spark.sql(
        f"SELECT {columns} FROM {{rows}} WHERE {condition} ORDER BY ALL",
        rows=query(spark, data_dir),
    )
    assert list(map(tuple, actual.collect())) == [
        pytest.approx(row, abs=1e-9) for row in expected
    ]


def test_history_features_with_range_partitioning(spark, data_dir, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", -1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        test_the_result_worked_out_by_hand(
            spark, data_dir, preparation.order_history_features
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize(
    ("minutes", "spread"),
    [
        ([30, 30.000001, 30.000002], 1e-6),
        ([1e8 + 0.1, 1e8 + 0.2, 1e8 + 0.3], 0.1),
        ([0.1] * 3, 0),
    ],
)
def test_stddev_avoids_catastrophic_cancellation(spark, minutes, spread):
    schema = "model_name string, train_row_no bigint, y_true double, y_pred double"
    scored = dataframe_from_rows(
        spark, [("m", row_no, y, 0) for row_no, y in zip((1, 2, 2), minutes)], schema
    )
    labels = dataframe_from_rows(
        spark, [(1, "Jam"), (2, "Jam")], "row_no bigint, traffic string"
    )
    (cell,) = slices.compute_cell_errors(
        slices.build_labelled_errors(scored, labels), ["traffic"]
    ).collect()
    assert cell.std_true == pytest.approx(spread, rel=1e-6, abs=1e-15)
