"""Streaming jobs for order messages. Messages can be duplicated or arbitrarily late, so no watermark is used."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.models.storage import TrainedModel
from doortime.operators.cleaning import with_target
from doortime.operators.features import featurize
from doortime.operators.joins import latest_per_key
from doortime.operators.missingness import ABSENCE_PATTERN
from doortime.schema import ORDER_FIELDS
from doortime.sources.keyed_table import KeyedTable
from doortime.streaming.repeats import deduplicate_stream
from doortime.streaming.sinks import Destination, StreamJob


def store_features(feed_df: DataFrame, destination: Destination) -> StreamJob:
    """Append the cleaned ID, target and features of every message, using the same logic as the batch job."""
    return destination.append(
        featurize(with_target(feed_df), keep=["message_no", "id", "y"])
    )


def score_messages(
    feed_df: DataFrame, model: TrainedModel, destination: Destination
) -> StreamJob:
    """Append one prediction per message, deduplicated by ``message_no``."""
    return destination.append(
        deduplicate_stream(
            model.predict(feed_df).select("message_no", "id", "prediction"),
            "message_no",
        )
    )


def track_latest_predictions(
    feed_df: DataFrame, model: TrainedModel, destination: Destination
) -> StreamJob:
    """Upsert the prediction for each order ID's latest message. Out-of-order messages never overwrite newer ones."""
    schema = "id string, message_no bigint, sent_at timestamp_ntz, prediction double, y double, residual double"
    table = KeyedTable(
        feed_df.sparkSession,
        destination.table,
        schema,
        keys=("id",),
        newest_by=("sent_at", "message_no"),
    )

    def get_latest_predictions(batch_df: DataFrame) -> DataFrame:
        scored_df = model.predict(with_target(batch_df)).filter("id IS NOT NULL")
        scored_df = scored_df.selectExpr(
            "id",
            "message_no",
            "sent_at",
            "prediction",
            "y",
            "prediction - y AS residual",
        )
        return latest_per_key(scored_df, table.keys, table.newest_by)

    return destination.upsert(feed_df, table, get_latest_predictions)


def track_missing_shares(feed_df: DataFrame, destination: Destination) -> StreamJob:
    """Maintain the missing-value rate of each raw field per send date."""
    schema = "day date, field string, n_messages bigint, n_missing bigint, share double"
    messages_df = feed_df.selectExpr(
        "message_no", "to_date(sent_at) AS day", f"{ABSENCE_PATTERN} AS pattern"
    )
    missing_counts = (
        F.expr(f"sum(getbit(pattern, {bit})) AS {field}")
        for bit, field in enumerate(ORDER_FIELDS)
    )
    daily_df = (
        deduplicate_stream(messages_df, "message_no")
        .groupBy("day")
        .agg(F.expr("count(*) AS n_messages"), *missing_counts)
    )

    def compute_missing_shares(batch_df: DataFrame) -> DataFrame:
        unpivoted_df = batch_df.unpivot(
            ["day", "n_messages"], list(ORDER_FIELDS), "field", "n_missing"
        )
        return unpivoted_df.selectExpr("*", "n_missing / n_messages AS share")

    return destination.upsert(
        daily_df,
        KeyedTable(
            feed_df.sparkSession, destination.table, schema, keys=("day", "field")
        ),
        compute_missing_shares,
    )
