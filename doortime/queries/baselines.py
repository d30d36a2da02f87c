"""Median and ridge baselines, evaluated out of fold, over time, across cities and on unseen orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doortime.models.composites import LogTarget, FeatureAblation
from doortime.models.fitting import TrainingSet, with_predictions
from doortime.models.median import Median
from doortime.models.ridge import Ridge
from doortime.models.validation import predict_out_of_fold, materialise_features
from doortime.operators import slices
from doortime.operators.cleaning import filter_labelled
from doortime.operators.evaluation import LEADERBOARD_METRICS, error_metrics
from doortime.operators.features import ABLATIONS, featurize
from doortime.operators.splits import (
    split_expanding_window,
    split_leave_one_group_out,
    split_k_fold,
)
from doortime.queries import inputs
from doortime.schema import UNKNOWN
from doortime.sources.scratch import stage
from doortime.sources.tables import read_orders, dataframe_from_rows


def median_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each labelled order as the median delivery time of the other four folds."""
    return predict_out_of_fold(
        split_k_fold(stage(inputs.read_targets(spark, data_dir), "targets")),
        {"prediction": Median()},
    )


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intercept (position -1) and weights of the ridge baseline fitted on all labelled orders."""
    fitted = inputs.fit_ridge_baseline(spark, data_dir).fitted
    rows = []
    for model in fitted.members if fitted else ():
        terms = [
            (("intercept", None), model.intercept),
            *zip(model.encoder.elements, model.weights),
        ]
        rows += [
            (position, *element, weight)
            for position, (element, weight) in enumerate(terms, -1)
        ]
    return dataframe_from_rows(
        spark, rows, "position int, feature string, level string, weight double"
    )


def ridge_out_of_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each labelled order with a ridge model and encoder fitted only on the other folds."""
    folds = split_k_fold(inputs.stage_training_features(spark, data_dir))
    return predict_out_of_fold(folds, {"prediction": Ridge()}).select(
        "row_no", "y", "fold", "prediction"
    )


def ridge_log_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test orders with ridge models fitted on the raw and log-transformed target of the same rows."""
    models = {"plain_prediction": Ridge(), "log_prediction": LogTarget(Ridge())}
    fitted_models = TrainingSet.of_all(
        inputs.stage_training_features(spark, data_dir).filter("y > -1")
    ).fit_all(models)
    return with_predictions(
        inputs.load_features(spark, data_dir, "test_orders"), fitted_models
    ).select("row_no", *models)


def ridge_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit ridge without the distance or time features and score each variant on the feed's completed orders."""
    models = {"full": Ridge()} | {
        name: FeatureAblation(Ridge(), features) for name, features in ABLATIONS.items()
    }
    fitted_models = TrainingSet.of_all(
        inputs.stage_training_features(spark, data_dir)
    ).fit_all(models)
    completed_df = featurize(
        _read_labelled_messages(spark, data_dir), keep=["message_no", "y_true"]
    )
    deduplicated_df = (
        with_predictions(completed_df, fitted_models)
        .select("message_no", "y_true", *models)
        .distinct()
    )
    predictions_df = deduplicated_df.unpivot(
        "y_true", list(models), "variant", "y_pred"
    )
    metrics_df = error_metrics(predictions_df, ["variant"], LEADERBOARD_METRICS).drop(
        "n_skipped"
    )
    return metrics_df.selectExpr(
        "*", "mae - max(IF(variant = 'full', mae, NULL)) OVER () AS mae_change"
    )


def forward_week_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each week's orders with both baselines fitted only on earlier weeks. Undated orders are excluded."""
    features_df = materialise_features(
        inputs.read_labelled_orders(spark, data_dir), keep=["order_date"]
    )
    weekly_df = features_df.selectExpr(
        "*", "date_sub(order_date, weekday(order_date)) AS week_start"
    )
    models = {"median_prediction": Median(), "ridge_prediction": Ridge()}
    predictions_df = predict_out_of_fold(
        split_expanding_window(weekly_df, "week_start"), models
    )
    return predictions_df.select("row_no", "week_start", "y", "n_train", *models)


def leave_city_out_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics per courier city for a ridge model fitted on all other cities."""
    features_df = inputs.stage_training_features(spark, data_dir).withColumn(
        "town", F.coalesce("driver_city", F.lit(UNKNOWN))
    )
    predictions_df = predict_out_of_fold(
        split_leave_one_group_out(features_df, "town"), {"y_pred": Ridge()}
    ).withColumnRenamed("y", "y_true")
    metric_names = ("mae", "rmse", "bias")
    metrics_df = error_metrics(predictions_df, ["town", "n_train"], metric_names)
    return metrics_df.selectExpr("town AS driver_city", "n", "n_train", *metric_names)


def slice_errors_from_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ridge baseline's errors on the feed's completed orders, sliced by traffic and by distance."""
    predictions_df = inputs.fit_ridge_baseline(spark, data_dir).predict(
        _read_labelled_messages(spark, data_dir)
    )
    passthrough_exprs = [
        "'ridge' AS model_name",
        "message_no AS train_row_no",
        "y_true",
        "prediction AS y_pred",
    ]
    errors_df = slices.build_labelled_errors(
        slices.build_slice_labels(
            predictions_df, slices.MAIN_SLICES, keep=passthrough_exprs
        ).distinct()
    )
    return slices.compute_slice_errors(errors_df, slices.MAIN_SLICES).drop(
        "model_name", "position"
    )


def _read_labelled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed messages that have a target. Duplicates are cheaper to drop after scoring, when rows are narrow."""
    return filter_labelled(
        read_orders(spark, data_dir, "order_feed")
    ).withColumnRenamed("y", "y_true")
