"""Tests for cleaning and feature derivation on hand-written values. All malformed strings are synthetic."""

import math
import random
import re
from datetime import date

import pytest

from doortime.functions import text
from doortime.operators.cleaning import (
    CleaningLimits,
    clean,
    filter_labelled,
    filter_unlabelled,
    with_target,
)
from doortime.operators.features import mask_features, count_feature_kinds, featurize
from doortime.operators.slices import build_slice_labels
from doortime.schema import RAW_TARGET
from doortime.sources.tables import read_table, dataframe_from_rows
from tests.support import (
    SPECIAL_CHAR_LEVELS,
    assert_same_rows,
    collect_column,
    make_order_variants,
)

CLEANING_CASES = {
    "id": {
        "\t0x1\u3000": "0x1",
        "NaN ": None,
        "nan": None,
        "None": None,
        "": None,
        None: None,
        "NULL": "NULL",
    },
    "delivery_person_age": {
        "3e1": 30,
        "+33": 33,
        "29d": None,
        "Infinity": None,
        "0x1p3": None,
        "1e999": None,
    },
    "delivery_person_ratings": {
        "5": 5,
        "0": 0,
        ".9": 0.9,
        "6": None,
        "-1": None,
        "4,5": None,
        "\u0664": None,
    },
    "restaurant_latitude": {"-26.9": 26.9, "1": 1, "0.01": None, "0.0": None},
    "order_date": {
        "9-3-2024": date(2024, 3, 9),
        "29-02-2024 ": date(2024, 2, 29),
        "29-02-2023": None,
        "9-3-24": None,
    },
    "time_orderd": {
        "00:00:00": 0,
        "23:59:00": 1439,
        "9:43": 583,
        "24:05:00": None,
        "10:60": None,
        "7:5": None,
    },
    "weatherconditions": {
        "conditions Haze": "Haze",
        "conditions\t Fog": "Fog",
        "conditionsX": "conditionsX",
    },
}

DERIVED_FEATURE_CASES = [
    (
        "time_order_picked",
        "prep_time_min",
        {"19:55": 12, "19:43": 0, "0:05": 262, "NaN": None},
    ),
    ("time_orderd", "order_hour", {"19:59": 19, "0:00": 0, "NaN": None}),
    ("order_date", "weekday", {"04-03-2024": 0, "10-03-2024": 6, "NaN": None}),
    ("order_date", "is_weekend", {"08-03-2024": 0, "09-03-2024": 1, "NaN": 0}),
    (
        "delivery_location_latitude",
        "distance_km",
        {"14.0": 0, "15.0": pytest.approx(111.19508), "0.01": None},
    ),
    ("delivery_location_latitude", "coords_missing", {"14.0": 0, "0.01": 1}),
    (
        "delivery_person_id",
        "driver_city",
        {"ARESBRES1": "A", "RESRES1": "RES", "RES1": None, "ares1": None},
    ),
]

SLICE_LABEL_CASES = [
    (
        "time_orderd",
        "time_of_day",
        {"5:59": "night (0-5)", "6:00": "morning (6-10)", "NaN": "unknown"},
    ),
    (
        "delivery_location_latitude",
        "distance",
        {"14.0": "0-2 km", "14.018": "2-5 km", "20": "15+ km"},
    ),
    (
        "multiple_deliveries",
        "multiple_deliveries",
        {"1.9": "1 extra", "-0.5": "0 extra", "two": "unknown"},
    ),
]


@pytest.mark.parametrize("field", CLEANING_CASES)
def test_clean_casts_and_normalizes_fields(spark, field):
    assert collect_column(
        clean(make_order_variants(spark, field, CLEANING_CASES[field])), field
    ) == list(CLEANING_CASES[field].values())


@pytest.mark.parametrize(("field", "feature", "expected"), DERIVED_FEATURE_CASES)
def test_derived_features(spark, field, feature, expected):
    assert collect_column(
        featurize(make_order_variants(spark, field, expected), ["row_no"]), feature
    ) == list(expected.values())


@pytest.mark.parametrize(("field", "name", "expected"), SLICE_LABEL_CASES)
def test_slice_labels(spark, field, name, expected):
    features_df = featurize(make_order_variants(spark, field, expected), ["row_no"])
    assert collect_column(
        build_slice_labels(features_df, [name], ["row_no"]), name
    ) == list(expected.values())


def test_orders_split_into_labelled_and_unlabelled(spark):
    orders_df = make_order_variants(
        spark,
        RAW_TARGET,
        ["(min) 24", " 33.5 (min)\u00a0", "25 min", "(min) NaN", "1e999", None],
    )
    assert collect_column(with_target(orders_df), "y") == [
        24,
        33.5,
        None,
        None,
        None,
        None,
    ]
    assert collect_column(filter_labelled(orders_df), "y") == [24, 33.5]
    assert collect_column(filter_unlabelled(orders_df), "row_no") == [2, 3, 4, 5]


def test_trim_and_parse_fast_paths_match_reference_on_random_strings(spark):
    rng = random.Random(0)
    alphabet = "0011259+-..eExXpdf,/  \t\x00\x1f\u00a0\u3000\u200b\u00e9~"
    raw_values = [
        "".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(20_000)
    ]
    raw_df = dataframe_from_rows(spark, enumerate(raw_values), "row_no int, raw string")
    parsed_df = raw_df.selectExpr(
        "row_no",
        f"{text.trim_whitespace('raw')} AS trimmed",
        f"{text.to_number('raw')} AS number",
    )
    trimmed = [raw.strip(text.WHITE_SPACE) for raw in raw_values]
    is_decimal = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?").fullmatch
    assert collect_column(parsed_df, "trimmed") == trimmed
    assert collect_column(parsed_df, "number") == [
        float(value) if is_decimal(value) else None for value in trimmed
    ]


def test_string_literals_preserve_special_characters(spark):
    values = [
        *SPECIAL_CHAR_LEVELS,
        "line\nbreak",
        "\x00",
        "$1",
        "%_",
        "\\u0041",
        "''",
        "",
    ]
    assert (
        spark.range(1).selectExpr(f"array({text.string_literals(values)})").first()[0]
        == values
    )


def test_clean_is_idempotent_except_for_repeated_weather_prefix(spark, odd_dir):
    cleaned_df = clean(read_table(spark, odd_dir, "test_orders")).drop(
        "weatherconditions"
    )
    assert_same_rows(clean(cleaned_df), cleaned_df)


def test_clean_passes_through_extra_columns_and_validates_typed_fields(spark):
    schema = "`a.b c` string, delivery_person_ratings double, time_orderd double"
    df = dataframe_from_rows(spark, [(" NaN ", 6.0, math.nan)], schema)
    assert tuple(clean(df).first()) == (" NaN ", None, None)
    assert clean(df, CleaningLimits(max_rating=6)).first().delivery_person_ratings == 6


def test_masked_features_become_constants(features):
    masked_df = mask_features(features, ["distance_km", "city"])
    assert masked_df.columns == features.columns
    assert masked_df.select("distance_km", "city").distinct().collect() == [
        (0.0, "unknown")
    ]


def test_count_feature_kinds():
    assert count_feature_kinds() == {"numeric": 19, "ordinal": 1, "nominal": 6}


def test_rejects_unknown_feature_and_slice_names(features):
    with pytest.raises(ValueError, match="colour"):
        mask_features(features, ["colour"])
    with pytest.raises(ValueError, match="colour"):
        build_slice_labels(features, ["colour"])
