"""Queries that profile the labelled orders before model training."""

import logging

from pyspark.sql import DataFrame, SparkSession

from doortime.operators import correlation, distributions, missingness, target_effects
from doortime.operators.features import count_feature_kinds
from doortime.operators.ranking import with_average_ranks
from doortime.plans.analysis import TARGET_BINS, rename_to_rho
from doortime.queries import inputs
from doortime.schema import NUMERIC_FEATURES
from doortime.sources.scratch import stage

log = logging.getLogger(__name__)


def missing_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing rate of each raw field and the mean target when it is missing and when it is present."""
    return missingness.missing_share(_compute_missing_patterns(spark, data_dir))


def missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of orders with missing fields and the mean target of incomplete and complete orders."""
    return missingness.missing_rows(_compute_missing_patterns(spark, data_dir))


def co_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conditional probability that one field is missing given that another is, for each field pair."""
    return missingness.co_missing(_compute_missing_patterns(spark, data_dir))


def target_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, range, quartiles and skewness of the delivery time."""
    return distributions.column_stats(
        stage(inputs.read_targets(spark, data_dir).select("y"), "targets"), "y"
    )


def target_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of delivery times with 45 equal-width bins."""
    return distributions.histogram(
        inputs.read_targets(spark, data_dir), "y", TARGET_BINS
    )


def target_box_by_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of the delivery time for each raw traffic level."""
    return target_effects.target_boxes(inputs.read_labelled_orders(spark, data_dir))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics and the missing rate of each numeric feature, and log the feature count per kind."""
    log.info("features by kind: %s", count_feature_kinds())
    return distributions.feature_summary(
        _stage_numeric_features(spark, data_dir), NUMERIC_FEATURES
    )


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each numeric feature and the target in a single pass."""
    return distributions.approx_summary(
        inputs.load_labelled_features(spark, data_dir), [*NUMERIC_FEATURES, "y"]
    )


def level_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 levels of each categorical feature by mean target, with their lift over the overall mean."""
    return target_effects.level_effects(inputs.load_labelled_features(spark, data_dir))


def spearman_with_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric features by absolute Spearman correlation with the target."""
    return rename_to_rho(
        correlation.correlation_with(
            _stage_numeric_features(spark, data_dir), NUMERIC_FEATURES, "y", "spearman"
        )
    )


def pearson_with_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric features by absolute Pearson correlation with the target."""
    return correlation.correlation_with(
        inputs.load_labelled_features(spark, data_dir), NUMERIC_FEATURES, "y", "pearson"
    )


def kendall_with_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Kendall's tau-b between each numeric feature and the target, over all pairs of orders."""
    tau_df = correlation.correlation_with(
        _stage_numeric_features(spark, data_dir), NUMERIC_FEATURES, "y", "kendall"
    )
    return tau_df.selectExpr("feature", "n", "r AS tau")


def kendall_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Kendall's tau-b for each pair of numeric features, using all orders where both are non-null."""
    tau_df = correlation.correlation_matrix(
        _stage_numeric_features(spark, data_dir), NUMERIC_FEATURES, "kendall"
    )
    return tau_df.withColumnRenamed("r", "tau")


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation for each pair of numeric features."""
    return rename_to_rho(
        correlation.correlation_matrix(
            _stage_numeric_features(spark, data_dir), NUMERIC_FEATURES
        )
    )


def approx_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Spearman correlations between distinct numeric features to within 0.01, without shuffling orders."""
    matrix_df = correlation.approximate_spearman_matrix(
        _stage_numeric_features(spark, data_dir), NUMERIC_FEATURES
    )
    return rename_to_rho(correlation.unordered_pairs(matrix_df, NUMERIC_FEATURES))


def redundant_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Return feature pairs with absolute Spearman correlation >= ``threshold``; a linear model needs only one of each."""
    matrix_df = correlation.correlation_matrix(
        _stage_numeric_features(spark, data_dir), NUMERIC_FEATURES
    )
    return rename_to_rho(
        correlation.strong_pairs(matrix_df, NUMERIC_FEATURES, threshold)
    )


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations among the numeric features and the target."""
    features_df = inputs.load_labelled_features(spark, data_dir)
    return correlation.correlation_matrix(
        features_df, NUMERIC_FEATURES, "pearson", target="y"
    )


def average_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the labelled orders by target, courier rating and distance (rounded to the metre), averaging ties."""
    values_df = inputs.load_labelled_features(spark, data_dir).selectExpr(
        "row_no",
        "y",
        "delivery_person_ratings AS ratings",
        "round(distance_km, 3) AS distance",
    )
    rank_cols = {f"{name}_rank": name for name in ("y", "ratings", "distance")}
    return with_average_ranks(stage(values_df, "values"), rank_cols).select(
        "row_no", *rank_cols
    )


def _compute_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return missingness.absence_patterns(inputs.read_labelled_orders(spark, data_dir))


def _stage_numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(
        inputs.load_labelled_features(spark, data_dir).select(
            "row_no", *NUMERIC_FEATURES, "y"
        ),
        "numbers",
    )
