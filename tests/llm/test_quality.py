"""Tests for quality rules: text statistics, the label model and filtering decisions."""

from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from doortime.llm import queries
from doortime.llm.quality import (
    BAD,
    GOOD,
    LabelModel,
    QualityRule,
    score_quality,
    filter_high_quality,
)
from doortime.llm.queries_sql import TEXT_COUNTS
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_column


def test_counts_match_reference_sql_on_dataset_edge_case_and_long_texts(
    spark, data_root, native_only
):
    dataset_texts = pq.read_table(f"{data_root}/sf0.001/documents.parquet")[
        "text"
    ].to_pylist()
    docs = documents(
        spark,
        enumerate(
            [*dataset_texts, *EDGE_CASE_TEXTS, prose(0, 60_000), "again " * 20_000]
        ),
    )
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        expected = pa.table(connection.sql(TEXT_COUNTS))
    assert_same_rows(score_quality(docs).select(expected.column_names), expected)


def test_counts_match_hand_computed_values(spark):
    texts = [
        "a b c d a b c e",
        "x x x x",
        "x x x",
        "é\U0001f6f5 <a>\n\n\né\U0001f6f5 <a>\né\U0001f6f5 <a> ",
        None,
    ]
    scored_df = score_quality(documents(spark, enumerate(texts))).orderBy("doc_id")
    assert scored_df.select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    ).collect() == [
        (8, 8, 0, 0, 6),
        (4, 4, 0, 0, 4),
        (3, 3, 0, 0, 0),
        (6, 15, 6, 1, 6),
        (0, 0, 0, 0, 0),
    ]


def test_base_check_is_exact_at_thresholds(spark):
    def make_repetitive_text(n_unique: int) -> str:
        repeated = [f"r{i}" for i in range(15)]
        return " ".join([*repeated, *(f"f{i}" for i in range(n_unique)), *repeated])

    texts = [
        prose(1, 49),
        prose(1, 50),
        make_repetitive_text(29),
        make_repetitive_text(30),
    ]
    scored_df = score_quality(documents(spark, enumerate(texts)))
    assert collect_column(scored_df, "base_failed", "doc_id") == [
        True,
        False,
        True,
        False,
    ]
    assert scored_df.where("base_failed AND kept").isEmpty()


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracy_on_good = [0.99, 0.95, 0.8, 0.9, 0.97]
    accuracy_on_bad = [0.9, 0.6, 0.7, 0.85, 0.5]
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_good == is_correct, GOOD, BAD) * (
        rng.random((100_000, 5)) < 0.8
    )
    model = LabelModel.fit(Counter(map(tuple, votes.tolist())), 5)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    np.testing.assert_allclose(
        [model.right_on_good, model.right_on_bad],
        [accuracy_on_good, accuracy_on_bad],
        atol=0.03,
    )


def test_predictions_agree_with_held_out_labels(spark, data_root):
    labels_df = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").selectExpr(
        "doc_id", "quality = 1 AS is_good"
    )
    scored_df = (
        queries.quality_scores(spark, f"{data_root}/sf0.01")
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    rows = scored_df.toPandas()
    assert (
        rows.kept[rows.is_good].mean() > 0.99 and rows.kept[~rows.is_good].mean() < 0.05
    )


def test_dropping_a_document_requires_multiple_bad_votes(spark):
    unpunctuated = prose(100).replace(".", "")
    spam = [prose(seed).replace(" ", "$$$ ") for seed in range(200, 210)]
    docs = documents(spark, enumerate([unpunctuated, *spam, *map(prose, range(40))]))
    first, *others = score_quality(docs).orderBy("doc_id").collect()
    assert first.votes.count(BAD) == 1 and first.kept
    assert [row.kept for row in others] == [False] * 10 + [True] * 40


def test_preserves_clean_documents_including_duplicates_and_columns(spark):
    rows = [
        (1, prose(1)),
        (1, prose(1)),
        (None, prose(2, language="de")),
        (3, prose(3, language="fr")),
        (4, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert (
        filter_high_quality(docs).orderBy("doc_id").collect()
        == docs.where("text IS NOT NULL").orderBy("doc_id").collect()
    )
    scored_df = score_quality(docs)
    assert len({name.lower() for name in scored_df.columns}) == len(scored_df.columns)
    assert scored_df.where("kept AND carried = 'mine'").count() == 4


def test_custom_rules_replace_defaults(spark):
    rules = [
        QualityRule(f"long_{n}", good=f"n_words >= {n}", bad=f"n_words < {n}")
        for n in (90, 100)
    ]
    docs = documents(
        spark, enumerate(prose(seed, 60 if seed < 3 else 120) for seed in range(20))
    )
    assert collect_column(filter_high_quality(docs, rules), "doc_id", "doc_id") == list(
        range(3, 20)
    )


def test_empty_input_returns_no_rows(spark):
    assert score_quality(documents(spark, [])).collect() == []
