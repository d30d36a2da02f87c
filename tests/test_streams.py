"""Tests that streaming output is independent of micro-batch boundaries, restarts and replays."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from doortime.queries import streams
from doortime.streaming.repeats import deduplicate_stream
from doortime.streaming.sinks import Destination
from tests import plain_ridge
from tests.support import assert_same_rows, collect_column

STREAM_SOURCES = {
    streams.stream_order_features: "order_feed",
    streams.stream_score_orders: "order_feed",
    streams.stream_latest_predictions: "order_feed",
    streams.stream_daily_missing_share: "order_feed",
    streams.stream_daily_metrics: "prediction_log",
    streams.stream_slice_errors: "prediction_log",
}


@pytest.mark.parametrize("query", STREAM_SOURCES)
def test_output_is_unaffected_by_out_of_order_batches_and_crash_recovery(
    spark, odd_dir, tmp_path, query
):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    source_dir = data_dir / f"{STREAM_SOURCES[query]}.parquet"
    source_dir.mkdir(parents=True)
    shutil.copy(Path(odd_dir, "train_orders.parquet"), data_dir)
    source_table = pq.read_table(Path(odd_dir, source_dir.name))
    for batch_id, row_indices in enumerate(
        np.array_split(np.random.default_rng(0).permutation(len(source_table)), 2)
    ):
        # Delete the first batch's commit file to simulate a crash just after that batch was written.
        for commit_file in output_dir.glob("checkpoint/commits/*0*"):
            commit_file.unlink()
        pq.write_table(
            source_table.take(row_indices), source_dir / f"{batch_id}.parquet"
        )
        resumed_df = query(spark, str(data_dir), str(output_dir))
    assert_same_rows(resumed_df, query(spark, odd_dir))


@pytest.mark.parametrize(
    "query", [streams.stream_order_features, streams.stream_daily_metrics]
)
def test_sink_rejects_mismatched_checkpoint(spark, odd_dir, tmp_path, query):
    query(spark, odd_dir, str(tmp_path / "first"))
    assert "RocksDB" in (tmp_path / "first/checkpoint/offsets/0").read_text()
    shutil.copytree(tmp_path / "first/table", tmp_path / "second/table")
    with pytest.raises(ValueError, match="another checkpoint"):
        query(spark, odd_dir, str(tmp_path / "second"))


def test_streaming_predictions_match_reference_ridge(spark, odd_dir):
    train, _, messages = plain_ridge.read_features(odd_dir)
    messages["prediction"] = plain_ridge.predict(train, messages)
    scores_df = streams.stream_score_orders(spark, odd_dir)
    np.testing.assert_allclose(
        collect_column(scores_df, "prediction", "message_no"), messages.prediction
    )

    latest = (
        messages.dropna(subset="id")
        .sort_values(["sent_at", "message_no"])
        .groupby("id")
        .tail(1)
        .sort_index()
    )
    actual = (
        streams.stream_latest_predictions(spark, odd_dir)
        .toPandas()
        .sort_values("message_no")
    )
    assert list(actual.message_no) == list(latest.message_no)
    np.testing.assert_allclose(actual.residual, latest.prediction - latest.y)


@pytest.mark.parametrize("flooding, other", [(7, 3), ("b", "a")])
def test_hot_key_is_deduplicated_before_reaching_state_store(
    spark, tmp_path, flooding, other
):
    keys = [flooding] * 1000 + [None, other, None, flooding, other]
    source_dir = tmp_path / "arrivals"
    source_dir.mkdir()
    pq.write_table(
        pa.table({"key": keys, "place": range(len(keys))}), source_dir / "0.parquet"
    )
    stream_df = spark.readStream.schema(
        spark.read.parquet(str(source_dir)).schema
    ).parquet(str(source_dir))
    job = Destination(str(tmp_path / "output")).append(
        deduplicate_stream(stream_df, "key")
    )
    assert job.result().orderBy("place").collect() == [
        (flooding, 0),
        (None, 1000),
        (other, 1001),
    ]
    assert (
        job.query.recentProgress[0]
        .stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        == 0
    )
