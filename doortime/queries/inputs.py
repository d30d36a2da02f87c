"""Shared helpers for loading query inputs from a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from doortime.models.ridge import Ridge
from doortime.models.storage import TrainedModel
from doortime.models.validation import materialise_features
from doortime.operators.cleaning import filter_labelled
from doortime.operators.features import featurize
from doortime.operators.slices import DEFAULT_SLICES, build_slice_labels
from doortime.schema import RAW_TARGET
from doortime.sources import scratch
from doortime.sources.tables import read_orders, read_table


def read_labelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw training orders that have a valid target, parsed into column ``y``."""
    return filter_labelled(read_orders(spark, data_dir, "train_orders"))


def read_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``row_no`` and ``y`` for the labelled orders."""
    return filter_labelled(
        read_table(spark, data_dir, "train_orders").select("row_no", RAW_TARGET)
    )


def load_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``row_no``, ``y`` and the features of the labelled orders, unmaterialised for single-pass use."""
    return featurize(read_labelled_orders(spark, data_dir), keep=["row_no", "y"])


def stage_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise ``row_no``, ``y`` and the features of the labelled orders for reuse across training passes."""
    return materialise_features(read_labelled_orders(spark, data_dir))


def load_features(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Return ``row_no`` and the features of every order in ``table``."""
    return featurize(read_orders(spark, data_dir, table), keep=["row_no"])


def load_order_labels(
    spark: SparkSession, data_dir: str, slices: Sequence[str] = DEFAULT_SLICES
) -> DataFrame:
    """Return ``row_no`` and the slice labels of every training order."""
    return build_slice_labels(
        load_features(spark, data_dir, "train_orders"), slices, keep=["row_no"]
    )


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def fit_ridge_baseline(spark: SparkSession, data_dir: str) -> TrainedModel:
    """Fit the ridge baseline on all labelled orders."""
    return TrainedModel.fit("ridge", Ridge(), stage_training_features(spark, data_dir))


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or scratch.new_scratch_path(spark, "output")
