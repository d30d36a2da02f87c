"""Streaming jobs that process all available input, then stop and return their output table.

Rerunning a job with the same ``output_dir`` resumes it from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from doortime.models.storage import MODEL_FILE, TrainedModel
from doortime.operators.slices import MAIN_SLICES, SLICE_METRICS
from doortime.queries import inputs
from doortime.sources import filesystem
from doortime.sources.tables import stream_table
from doortime.streaming import errors, orders
from doortime.streaming.sinks import Destination


def stream_order_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the same features as the batch job for each incoming message."""
    return orders.store_features(
        stream_table(spark, data_dir, "order_feed"),
        _resolve_destination(spark, output_dir),
    ).result()


def stream_score_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each incoming message with the saved ridge baseline."""
    feed_df = stream_table(spark, data_dir, "order_feed")
    destination = _resolve_destination(spark, output_dir)
    return orders.score_messages(
        feed_df, _load_or_fit_model(spark, data_dir, destination.folder), destination
    ).result()


def stream_latest_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the prediction for each order's latest message, plus the residual once the order is delivered."""
    feed_df = stream_table(spark, data_dir, "order_feed")
    destination = _resolve_destination(spark, output_dir)
    return (
        orders.track_latest_predictions(
            feed_df,
            _load_or_fit_model(spark, data_dir, destination.folder),
            destination,
        )
        .result()
        .drop("sent_at")
    )


def stream_daily_missing_share(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the daily missing rate of each raw field in incoming messages."""
    feed_df = stream_table(spark, data_dir, "order_feed")
    return orders.track_missing_shares(
        feed_df, _resolve_destination(spark, output_dir)
    ).result()


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each model's daily error metrics, handling late and duplicate predictions."""
    log_df = stream_table(spark, data_dir, "prediction_log")
    return errors.track_daily_metrics(
        log_df, _resolve_destination(spark, output_dir)
    ).result()


def stream_slice_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each model's error metrics by traffic and by distance as predictions arrive."""
    log_df = stream_table(spark, data_dir, "prediction_log")
    labels_df = inputs.load_order_labels(spark, data_dir, MAIN_SLICES)
    slice_errors_df = errors.track_slice_errors(
        log_df, labels_df, _resolve_destination(spark, output_dir)
    ).result()
    return slice_errors_df.select("model_name", "slice", "label", "n", *SLICE_METRICS)


def _resolve_destination(spark: SparkSession, output_dir: str | None) -> Destination:
    return Destination(inputs.resolve_output_folder(spark, output_dir))


def _load_or_fit_model(spark: SparkSession, data_dir: str, folder: str) -> TrainedModel:
    """Load the model from ``folder``, fitting it on the first run only so that a resumed stream scores consistently."""
    if not filesystem.exists(spark, f"{folder}/{MODEL_FILE}"):
        inputs.fit_ridge_baseline(spark, data_dir).save(spark, folder)
    return TrainedModel.load(spark, folder)
