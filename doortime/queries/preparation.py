"""Queries that transform raw order strings into typed columns, features and slice labels."""

from pyspark.sql import DataFrame, SparkSession

from doortime.operators import cleaning
from doortime.operators.cleaning import (
    CleaningLimits,
    clean,
    filter_labelled,
    with_target,
)
from doortime.operators.features import ABLATIONS, featurize, with_ablations
from doortime.operators.history import HISTORY_FIELDS, history_features
from doortime.operators.joins import union_all
from doortime.operators.sampling import sample_exactly
from doortime.operators.slices import SLICES
from doortime.queries import inputs
from doortime.sources.tables import read_orders, read_table, write_table

TRIAL_ROWS = 3000


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all training orders with typed, cleaned fields and the target in minutes."""
    return clean(with_target(read_orders(spark, data_dir, "train_orders")))


def reclean_typed_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the test orders, write the typed result and clean it again; typed and raw input share one code path."""
    cleaned_df = clean(read_orders(spark, data_dir, "test_orders"))
    return clean(
        write_table(
            cleaned_df,
            inputs.resolve_output_folder(spark, output_dir),
            "clean_test_orders",
        )
    )


def clean_partial_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a subset of the order feed's fields with relaxed limits; non-order columns pass through unchanged."""
    fields = (
        "id",
        "delivery_person_ratings",
        "delivery_location_latitude",
        "time_orderd",
        "weatherconditions",
    )
    feed_df = read_table(spark, data_dir, "order_feed").select(
        "message_no", *fields, "time_taken_min", "courier_note"
    )
    return clean(feed_df, CleaningLimits(max_rating=6.0, min_coordinate=0.05))


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning keeps, corrects or sets to null in each training order field, by reason."""
    return cleaning.count_cleaning_outcomes(
        read_orders(spark, data_dir, "train_orders")
    )


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order ID, courier ID and 26 model features for each training order."""
    return featurize(
        read_orders(spark, data_dir, "train_orders"),
        keep=["row_no", "id", "delivery_person_id"],
    )


def order_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute courier and restaurant history features for each training and test order from prior labelled orders."""
    train_df, test_df = (
        read_orders(spark, data_dir, f"{source}_orders") for source in ("train", "test")
    )
    order_dfs = [
        with_target(train_df).selectExpr(
            "'train' AS source", "row_no", *HISTORY_FIELDS, "y"
        ),
        test_df.selectExpr("'test' AS source", "row_no", *HISTORY_FIELDS),
    ]
    return history_features(clean(union_all(order_dfs)), key=["source", "row_no"])


def ablate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two ablation variants per training order: one with distance features zeroed, one with time features."""
    return with_ablations(
        inputs.load_features(spark, data_dir, "train_orders"), ABLATIONS
    )


def order_slice_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training order's labels for all ten error analysis slices."""
    return inputs.load_order_labels(spark, data_dir, list(SLICES))


def subsample_orders(
    spark: SparkSession, data_dir: str, size: int = TRIAL_ROWS, seed: int = 0
) -> DataFrame:
    """Return a seeded sample of exactly ``size`` raw labelled orders for trial runs."""
    return sample_exactly(
        filter_labelled(read_table(spark, data_dir, "train_orders")),
        size,
        "row_no",
        seed,
    )
