"""Tests that each corpus pipeline stage is applied to the full output of the previous stage."""

from collections import Counter

import pytest

import corpus_pipeline
from doortime.llm.inputs import tokenizer_path
from doortime.llm.pieces import with_decoded_text
from doortime.llm.queries import PIECE_MODEL
from doortime.sources.scratch import stage
from tests.llm.support import LANGUAGES, documents, prose, with_conflicting_columns

CLEAN_DOCS = [
    (i, prose(i, 100, code), code, "ab"[i % 2])
    for i, code in enumerate([*LANGUAGES] * 10)
]
VALID_EDGE_CASE_DOCS = [
    (None, prose(40, 100), None, None),
    (41, prose(41, 3000), "en", None),
]
NO_LANGUAGE_DOCS = [
    (50, None, "en", "a"),
    (51, "", None, None),
    (52, "0123 " * 80, "en", "a"),
]
LOW_QUALITY_DOCS = [
    (60, prose(60, 20), "en"),
    (61, prose(61).replace(" ", " | "), "en"),
    (62, "The thing. " * 60, "en"),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (70, CLEAN_DOCS[0][1].lower(), "en", "b"),
    (71, VALID_EDGE_CASE_DOCS[1][1].replace(".", "!", 1), "en", "a"),
]


def test_each_stage_drops_expected_rows_and_preserves_schema(spark):
    input_df = with_conflicting_columns(
        documents(
            spark,
            CLEAN_DOCS
            + VALID_EDGE_CASE_DOCS
            + NO_LANGUAGE_DOCS
            + LOW_QUALITY_DOCS
            + DUPLICATE_DOCS,
        )
    )
    docs, id_counts = input_df, []
    for name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = stage(transform(spark, docs, ""), name)
        id_counts.append(Counter(row.doc_id for row in docs.collect()))

    expected_by_stage = [
        CLEAN_DOCS + VALID_EDGE_CASE_DOCS + remaining
        for remaining in (LOW_QUALITY_DOCS + DUPLICATE_DOCS, DUPLICATE_DOCS, [])
    ]
    assert id_counts[:3] == [
        Counter(row[0] for row in rows) for rows in expected_by_stage
    ]
    assert (
        id_counts[3] == id_counts[4]
        and {id_counts[3][row[0]] for row in CLEAN_DOCS} == {2}
        and id_counts[3][None] + id_counts[3][41] == 3
    )
    decoded_df = with_decoded_text(docs, tokenizer_path(PIECE_MODEL)).select(
        "doc_id", "decoded"
    )
    assert set(decoded_df.collect()) == {row[:2] for row in expected_by_stage[-1]}


def test_language_filter_keeps_unlabelled_corpus(spark):
    assert (
        corpus_pipeline.filter_by_language(
            spark, documents(spark, [(1, prose(1))]), ""
        ).count()
        == 1
    )


@pytest.mark.parametrize("rows", [[], CLEAN_DOCS[:1] + NO_LANGUAGE_DOCS])
def test_runs_end_to_end_on_small_and_empty_input(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded_df.columns == ["doc_id", "lang", "source", "piece_ids", "n_pieces"]
    assert [row.doc_id for row in encoded_df.collect()] == ([0, 0] if rows else [])
