"""Tests for source mixing: per-source targets, sampled word counts and even interleaving."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from doortime.llm.mixing import MixPlan, mix_sources
from doortime.llm.queries import build_standard_mix
from doortime.llm.rows import fetch_by_row_key_salted, row_key
from doortime.sources.scratch import stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    split_words,
)

SOURCES = ["", "B", "a", "src10", "src2", "～", "\U0001f6f5", None]


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    capped: dict = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = budget - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source, share in shares.items()
                if share > 2 * sizes[source]
            }
        ):
            return capped | shares
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 5000),
        *(prose(seed, 10 + 7 * (seed % 30)) for seed in range(300)),
    ]
    null_text_row = (-1, None, None, "z")
    return [
        null_text_row,
        *(
            (i, text, None, "a" if i % 3 == 0 else SOURCES[i % 8])
            for i, text in enumerate(texts)
        ),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows) -> MixPlan:
    plan = mix_sources(documents(spark, rows), (5, 2, 1), volume=1.5, block_words=32)
    return replace(plan, spans=stage(plan.spans, "spans"))


def test_each_source_meets_its_capped_target_to_the_nearest_word(mix, rows):
    usage = mix.usage().collect()
    sizes = Counter()
    sampled_words = Counter()
    assert sorted((row.doc_id, row.size) for row in usage) == sorted(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for row in usage:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes,
        {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted_sources)},
        1.5 * sizes.total(),
    )
    assert (
        2
        < sum(targets[source] == 2 * size for source, size in sizes.items())
        < len(sizes)
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            abs(sampled_words[row.source] - row.target) <= 0.5
            and row.taken <= 2 * row.size
        )
        assert row.taken >= row.size * int(row.target // max(row.source_size, 1))


def test_blocks_have_equal_size_and_sources_are_evenly_interleaved(mix):
    blocks = mix.blocks().toPandas().fillna({"source": "none"}).sort_values("slot")
    assert list(blocks.slot) == list(range(mix.n_slots)) and mix.n_slots > 1500
    assert list(blocks.n_words) == [len(split_words(text)) for text in blocks.text]
    for source, source_blocks in blocks.groupby("source"):
        assert set(source_blocks.n_words[:-1]) == {32}
        deviation = (
            np.cumsum(blocks.source == source)
            - np.arange(1, mix.n_slots + 1) * len(source_blocks) / mix.n_slots
        )
        assert np.ptp(deviation) < 6


def test_returns_complete_documents_in_block_order(mix, rows):
    ordered_ids = (
        mix.spans.where("first_word = 0")
        .orderBy("slot", "position")
        .select("row_key.doc_id")
        .collect()
    )
    text_by_id = {row[0]: row[1] for row in rows}
    assert [row[:2] for row in mix.documents().collect()] == [
        (doc_id, text_by_id[doc_id]) for (doc_id,) in ordered_ids
    ]


def test_mix_is_deterministic_across_partitionings(spark, mix, rows, native_only):
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    try:
        rerun = mix_sources(
            documents(spark, rows[::-1]).repartition(5),
            (5, 2, 1),
            volume=1.5,
            block_words=32,
        )
        assert set(stage(rerun.usage(), "usage").collect()) == set(
            mix.usage().collect()
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 4)


def test_named_weights_with_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        *[(1, "a b", None, "x")] * 2,
        (None, "c d", None, "x"),
        (1, "e f g"),
        (5, "h", None, "unnamed"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    mixed_df = mix_sources(docs, {"x": 4, None: 1}, volume=1.5).documents()
    assert mixed_df.columns == docs.columns
    assert Counter(row.text for row in mixed_df.collect()) == {
        "a b": 4,
        "c d": 2,
        "e f g": 1,
    }


def make_skewed_documents(spark, num_partitions: int = 3):
    """Return 3,000 one-word documents in which every third row is identical."""
    return spark.range(3000, numPartitions=num_partitions).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id",
        "IF(id % 3 = 0, 'same', string(id)) AS text",
        "'x' AS source",
    )


def test_heavily_duplicated_row_is_spread_evenly_regardless_of_partitioning(
    spark, native_only
):
    mixes = [
        mix_sources(
            make_skewed_documents(spark, num_partitions),
            [1],
            volume=0.5,
            block_words=100,
        )
        for num_partitions in (3, 5)
    ]
    texts = [row.text for row in mixes[0].documents().collect()]
    assert len(texts) == 1500 and all(
        70 < texts[start : start + 300].count("same") < 130 for start in (0, 600, 1200)
    )
    assert texts == [
        word
        for row in mixes[1].blocks().orderBy("slot").collect()
        for word in row.text.split()
    ]


def test_salted_join_spreads_skewed_key_across_tasks(spark):
    docs = make_skewed_documents(spark)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        keys_df = docs.selectExpr(
            f"{row_key(docs)} AS row_key", "monotonically_increasing_id() AS pick"
        )
        rows = (
            fetch_by_row_key_salted(docs, keys_df)
            .selectExpr("carried.text", "pick", "spark_partition_id() AS task")
            .toPandas()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(rows) == rows.pick.nunique() == 3000 and rows.text.nunique() == 2001
    assert rows[rows.text == "same"].task.value_counts().max() < 700


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ", None, "x")]])
def test_samples_nothing_from_a_corpus_without_words(spark, rows):
    usage = build_standard_mix(documents(spark, rows)).usage()
    assert usage.select("target", "taken").collect() == [(0, 0)] * len(rows)


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError):
        mix_sources(documents(spark, []), {"x": -1})
