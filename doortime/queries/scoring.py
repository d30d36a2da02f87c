"""Queries that evaluate the models in the prediction log: overall, per fold, per order slice and per courier."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doortime.models.experiments import BLEND_WEIGHTS
from doortime.operators import evaluation, slices, stitching
from doortime.operators.cleaning import clean
from doortime.plans.prediction_store import PredictionStore
from doortime.queries import inputs
from doortime.schema import UNKNOWN
from doortime.sources.tables import read_table

# Maps each logged model in the blend to the output column for its predictions.
BLENDED_MODELS = {"tree_v1": "tree_prediction", "net_v1": "net_prediction"}


def stitch_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the log into the prediction store and return the latest prediction per model and labelled order."""
    store = PredictionStore(spark, inputs.resolve_output_folder(spark, output_dir))
    store.merge(
        inputs.prediction_log(spark, data_dir), inputs.read_targets(spark, data_dir)
    )
    return store.read()


def blend_logged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend the logged tree and neural network predictions 70/30, without refitting, for orders that have both."""
    log_df = inputs.prediction_log(spark, data_dir).filter(
        F.col("model_name").isin(*BLENDED_MODELS)
    )
    latest_df = stitching.get_latest_predictions(
        stitching.filter_valid_entries(log_df), inputs.read_targets(spark, data_dir)
    )
    return stitching.blend_predictions(
        latest_df, dict(zip(BLENDED_MODELS, BLEND_WEIGHTS))
    ).withColumnsRenamed(BLENDED_MODELS)


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven error metrics for each model and the number of its log entries that could not be scored."""
    return evaluation.error_metrics(inputs.prediction_log(spark, data_dir))


def fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics per model and fold, to assess stability across folds."""
    return evaluation.fold_scores(inputs.prediction_log(spark, data_dir))


def approx_median_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median absolute error per model and fold in a single pass."""
    return evaluation.approx_fold_errors(inputs.prediction_log(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by mean absolute error; the best model has ``place`` 1."""
    return evaluation.leaderboard(inputs.prediction_log(spark, data_dir))


def winner_fold_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-fold MAE difference between the best model and each other model."""
    log_df = inputs.prediction_log(spark, data_dir)
    return evaluation.fold_mae_gaps(log_df, evaluation.get_best_model_name(log_df))


def tolerance_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each model's predictions within each tolerance from 1 to 15 minutes."""
    return evaluation.tolerance_shares(inputs.prediction_log(spark, data_dir))


def slice_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's error metrics for the eight default slices, with each label's display position."""
    return slices.compute_slice_errors(
        _load_labelled_errors(inputs.prediction_log(spark, data_dir), data_dir)
    ).drop("overall_mae")


def winner_error_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the best model's error per slice label with its overall error, ranked worst first."""
    log_df = inputs.prediction_log(spark, data_dir)
    return slices.rank_worst_slices(
        _load_labelled_errors(
            evaluation.filter_by_model(log_df, evaluation.get_best_model_name(log_df)),
            data_dir,
        )
    )


def cell_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model error and target standard deviation for each combination of traffic, distance and time of day."""
    group_cols = ("traffic", "distance", "time_of_day")
    return slices.compute_cell_errors(
        _load_labelled_errors(
            inputs.prediction_log(spark, data_dir), data_dir, group_cols
        ),
        group_cols,
    )


def courier_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error metrics per model and courier."""
    couriers_df = clean(
        read_table(spark, data_dir, "train_orders").select(
            "row_no", "delivery_person_id"
        )
    )
    labels_df = couriers_df.select(
        "row_no", F.coalesce("delivery_person_id", F.lit(UNKNOWN)).alias("courier")
    )
    errors_df = slices.build_labelled_errors(
        evaluation.filter_scorable(inputs.prediction_log(spark, data_dir)), labels_df
    )
    return slices.compute_label_errors(errors_df, "courier")


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of each model's residuals with 40 equal-width bins."""
    return evaluation.residual_histogram(inputs.prediction_log(spark, data_dir))


def residual_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded sample of 2,000 predictions per model for predicted-vs-actual and residual plots."""
    return evaluation.residual_sample(inputs.prediction_log(spark, data_dir))


def _load_labelled_errors(
    log_df: DataFrame, data_dir: str, names: Sequence[str] = slices.DEFAULT_SLICES
) -> DataFrame:
    return slices.build_labelled_errors(
        evaluation.filter_scorable(log_df),
        inputs.load_order_labels(log_df.sparkSession, data_dir, names),
    )
