"""Tests for sharding: size balance, contiguous slots, co-location of identical texts and output files."""

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from doortime.llm import queries, sharding
from doortime.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)


def assert_contiguous_slots(rows) -> None:
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


@pytest.mark.parametrize("n_shards", [1, 3, 7])
def test_probe_refinement_meets_tolerance_and_colocates_identical_texts(
    spark, monkeypatch, n_shards
):
    monkeypatch.setattr(sharding, "_PROBES_PER_ROUND", 16)
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat(string(id DIV 3), 1 + int(id DIV 3 % 7)) AS text"
    )
    rows = assign_shards(docs, n_shards, tolerance=0.002).toPandas()
    cumulative_shares = (
        rows.groupby("shard")["size"].sum().cumsum() / rows["size"].sum() * n_shards
    )
    assert list(cumulative_shares) == pytest.approx(
        list(range(1, n_shards + 1)), abs=0.002
    )
    assert (
        rows.doc_id.nunique() == 20_000
        and rows.groupby("text").shard.nunique().max() == 1
    )
    assert_contiguous_slots(rows)


def test_splits_skewed_text_across_shards(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'same', lpad(id, 4, '0')) AS text"
    )
    rows = assign_shards(docs, 8).toPandas()
    assert list(rows.shard.value_counts()) == pytest.approx([1125] * 8, rel=0.04)
    assert_contiguous_slots(rows)


@pytest.mark.parametrize(("doc_id", "every"), [("7", 3), ("NULL", 3), ("7", 1)])
def test_splits_heavily_duplicated_row_across_shards(spark, doc_id, every):
    is_duplicate = f"id % {every} = 0"
    docs = spark.range(9000).selectExpr(
        f"IF({is_duplicate}, {doc_id}, id) AS doc_id",
        f"IF({is_duplicate}, 'same', lpad(id, 4, '0')) AS text",
        "id",
    )
    rows = (
        assign_shards(docs, 8)
        .selectExpr("*", "spark_partition_id() AS task")
        .toPandas()
    )
    assert sorted(rows.id) == list(range(9000))
    assert list(rows.shard.value_counts()) == pytest.approx([1125] * 8, rel=0.04)
    assert rows.task.value_counts().max() < 1200
    assert_contiguous_slots(rows)


def test_preserves_edge_case_rows_regardless_of_partitioning(spark):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prose(0, 30_000)),
        (3, "one"),
        (3, "one"),
        (None, "one"),
        (None, None),
    ]
    docs = with_conflicting_columns(documents(spark, input_rows))
    sharded_df = assign_shards(docs, 4).select(
        "doc_id", "text", "size", "shard", "slot", "key"
    )
    rows = sharded_df.collect()
    assert Counter(row[:3] for row in rows) == Counter(
        (i, text, len((text or "").encode()) + 1) for i, text in input_rows
    )
    assert Counter(
        assign_shards(docs.repartition(5), 4).select(sharded_df.columns).collect()
    ) == Counter(rows)
    assert {row.key for row in rows} == {"mine"}
    assert_contiguous_slots(sharded_df.toPandas())


def test_shuffles_texts_only_once(spark, capsys):
    assign_shards(
        spark.range(100).selectExpr("id AS doc_id", "string(id) AS text"), 2
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        spark.range(1000).selectExpr("id AS doc_id", "string(id) AS text"),
        f"{tmp_path}/shards",
        2,
    )
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()]
    assert len(files) > 1 and slots == list(range(len(slots)))


def test_query_checksums_every_text(spark, data_root):
    texts = (
        pq.read_table(f"{data_root}/sf0.001/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    rows = (
        queries.balanced_shards(spark, f"{data_root}/sf0.001")
        .toPandas()
        .sort_values("doc_id")
    )
    assert list(rows.text_crc32) == [zlib.crc32(text.encode()) for text in texts]
    assert (
        rows.groupby("shard")["size"].sum() - rows["size"].sum() / 8
    ).abs().max() <= rows["size"].max()


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []
