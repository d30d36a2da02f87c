"""Queries that fit feature encoders on the labelled orders and apply them to the test orders."""

from pyspark.sql import DataFrame, SparkSession

from doortime.models.encoders import DenseEncoder
from doortime.models.fitting import TrainingSet
from doortime.operators import levels
from doortime.operators.levels import Vocabulary
from doortime.queries import inputs
from doortime.schema import ORDERED_FEATURES
from doortime.sources.scratch import stage
from doortime.sources.tables import dataframe_from_rows


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integer code and row count for each level of the six nominal features."""
    return _fit_vocabulary(spark, data_dir).codes


def encode_for_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the test orders as numeric values and category codes, without imputing missing numeric values."""
    return _fit_vocabulary(spark, data_dir).encode_for_trees(
        inputs.load_features(spark, data_dir, "test_orders")
    )


def encode_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-hot index, if any, for each nominal value of each test order."""
    return _fit_vocabulary(spark, data_dir).indicator_slots(
        inputs.load_features(spark, data_dir, "test_orders"), "row_no"
    )


def unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorical levels in the test orders that are unknown to models fitted on the labelled orders."""
    test_df = inputs.load_features(spark, data_dir, "test_orders")
    return levels.find_unseen_levels(
        test_df, fitted_on=inputs.load_labelled_features(spark, data_dir)
    )


def impute_scale_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fill value, mean and scale that linear and neural models use for traffic and each numeric feature."""
    training_set = TrainingSet.of_all(
        stage(
            inputs.load_labelled_features(spark, data_dir).select(*ORDERED_FEATURES),
            "features",
        )
    )
    rows = []
    if training_set.splits:
        (distributions,), (medians,) = (
            training_set.profile().distributions,
            training_set.profile().medians(),
        )
        encoder = DenseEncoder.learn(distributions, medians, level_counts=[])
        rows = zip(
            ORDERED_FEATURES,
            (dist.n_null for dist in distributions),
            encoder.fill,
            encoder.mean,
            encoder.scale,
        )
    return dataframe_from_rows(
        spark,
        rows,
        "feature string, n_filled bigint, fill_value double, mean double, scale double",
    )


def encode_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each test order as an imputed, standardised dense vector."""
    training_set = TrainingSet.of_all(inputs.stage_training_features(spark, data_dir))
    if not training_set.splits:
        return dataframe_from_rows(spark, [], "row_no bigint, vector array<double>")
    (encoder,) = training_set.dense_encoders()
    return encoder.with_vector(
        inputs.load_features(spark, data_dir, "test_orders")
    ).select("row_no", "vector")


def _fit_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    return Vocabulary(inputs.load_labelled_features(spark, data_dir))
