"""Tests for subword segmentation sampling: distribution, determinism and round-trip decoding."""

import struct
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from doortime.llm import piece_lattice, queries
from doortime.llm.inputs import tokenizer_path
from doortime.llm.piece_lattice import SPACE_MARK, Vocabulary
from doortime.llm.pieces import with_decoded_text, with_sampled_pieces
from doortime.sources.tables import dataframe_from_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_column


@pytest.fixture(scope="module")
def model_file() -> str:
    return tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def vocabulary(model_file) -> Vocabulary:
    return Vocabulary(Path(model_file).read_bytes())


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


def enumerate_segmentations(
    processor: SentencePieceProcessor, text: str
) -> Iterator[tuple[int, ...]]:
    if not text:
        yield ()
    for length in range(1, len(text) + 1):
        if (piece_id := processor.piece_to_id(text[:length])) != processor.unk_id():
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(processor, text[length:])
            )


@pytest.mark.parametrize(
    ("text", "alpha"),
    [("other", 0.0), ("rather", 0.1), ("an  été", 0.2), ("in in", 0.05)],
)
def test_samples_follow_exact_segmentation_distribution(
    vocabulary, library, text, alpha
):
    paths = list(enumerate_segmentations(library, f" {text}".replace(" ", SPACE_MARK)))
    weights = np.exp(
        [alpha * vocabulary.log_probabilities[list(path)].sum() for path in paths]
    )
    seeds = np.random.default_rng(0).integers(-(2**63), 2**63, 40_000)
    sample_counts = Counter(
        map(
            tuple,
            vocabulary.sample(pa.array([text] * len(seeds)), seeds, alpha).to_pylist(),
        )
    )
    assert set(sample_counts) <= set(paths) and len(sample_counts) > 5
    np.testing.assert_allclose(
        [sample_counts[path] / len(seeds) for path in paths],
        weights / weights.sum(),
        atol=0.008,
    )


def test_large_alpha_returns_most_likely_segmentation(vocabulary, library):
    paths = enumerate_segmentations(library, f"{SPACE_MARK}thatndou")
    best_path = max(
        paths, key=lambda path: vocabulary.log_probabilities[list(path)].sum()
    )
    assert (
        vocabulary.sample(pa.array(["thatndou"] * 20), np.arange(20), 500.0).to_pylist()
        == [list(best_path)] * 20
    )


def test_unigram_model_is_sampled_using_its_piece_scores():
    def serialize_piece(piece: str, score: float, piece_type: int) -> bytes:
        fields = (
            bytes([10, len(piece.encode())])
            + piece.encode()
            + struct.pack("<BfBB", 21, score, 24, piece_type)
        )
        return bytes([10, len(fields)]) + fields

    # Synthetic model file: unknown, byte and normal pieces, then settings for the unigram model type and byte fallback.
    scores = {SPACE_MARK: -1.5, "a": -1.25, "b": -0.75, "ab": -2.5}
    entries = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    entries += [serialize_piece(piece, score, 1) for piece, score in scores.items()]
    unigram = Vocabulary(b"".join(entries) + bytes([18, 5, 24, 1, 152, 2, 1]))
    seeds = np.random.default_rng(0).integers(-(2**63), 2**63, 40_000)
    length_counts = Counter(
        map(len, unigram.sample(pa.array(["ab"] * len(seeds)), seeds, 1.0).to_pylist())
    )
    assert set(length_counts) == {2, 3} and length_counts[2] / length_counts[
        3
    ] == pytest.approx(np.exp(-2.5 + 1.25 + 0.75), rel=0.04)


@pytest.mark.parametrize(
    ("setting", "value"),
    [("_LONG_STRETCH", 0), ("_LONG_STRETCH", 6), ("_LATTICE_BYTES", 50)],
)
def test_sampling_is_independent_of_lattice_traversal_settings(
    vocabulary, monkeypatch, setting, value
):
    texts = pa.array([" " * 500, *EDGE_CASE_TEXTS, prose(0, 300, "fr")])
    expected = vocabulary.sample(texts, np.arange(len(texts)), 0.2)
    monkeypatch.setattr(piece_lattice, setting, value)
    assert vocabulary.sample(texts, np.arange(len(texts)), 0.2) == expected


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text() | st.text(f" ae\n{SPACE_MARK}é"), min_size=1, max_size=4
    )
)
def test_arbitrary_text_round_trips_and_is_independent_of_batching(vocabulary, texts):
    array = pa.array(texts, pa.string())
    seeds = np.arange(len(texts))
    batch_ids = vocabulary.sample(array, seeds, 0.1)
    assert vocabulary.decode(batch_ids).cast(pa.string()).to_pylist() == texts
    assert (
        vocabulary.sample(array[-1:], seeds[-1:], 0.1).to_pylist()
        == batch_ids[-1:].to_pylist()
    )


def test_decoding_matches_sentencepiece_on_edge_case_and_long_texts(
    spark, model_file, library
):
    texts = [*EDGE_CASE_TEXTS, prose(0, 200_000), "a" * 20_000]
    encoded_df = with_sampled_pieces(
        with_conflicting_columns(documents(spark, enumerate(texts))), model_file
    )
    rows = with_decoded_text(encoded_df, model_file).toArrow().sort_by("doc_id")
    assert rows["decoded"].to_pylist() == texts and rows["piece_ids"][
        :2
    ].to_pylist() == [None, []]
    assert [library.decode(ids) for ids in rows["piece_ids"][2:].to_pylist()] == texts[
        2:
    ]


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark, model_file):
    docs = documents(spark, [(key, prose(0)) for key in (1, 1, 2, None)])
    first, same_key, other_key, null_key = samples = collect_column(
        with_sampled_pieces(docs, model_file), "piece_ids", "doc_id"
    )
    assert first == same_key != other_key != null_key
    assert (
        collect_column(
            with_sampled_pieces(docs.repartition(3), model_file), "piece_ids", "doc_id"
        )
        == samples
    )
    assert (
        collect_column(
            with_sampled_pieces(docs, model_file, seed=1), "piece_ids", "doc_id"
        )[0]
        != first
    )


def test_decodes_ids_encoded_by_sentencepiece(spark, model_file, library):
    ids = [
        library.bos_id(),
        *library.encode("Plain ids,\n\U0001f6f5"),
        None,
        library.eos_id(),
    ]
    decoded_df = with_decoded_text(
        dataframe_from_rows(spark, [(ids,)], "piece_ids array<int>"), model_file
    )
    assert decoded_df.first().decoded == "Plain ids,\n\U0001f6f5"


def test_query_samples_once_and_is_lossless(spark, data_root, capsys):
    result_df = queries.sampled_pieces(spark, f"{data_root}/sf0.001")
    result_df.explain()
    assert capsys.readouterr().out.count("sample_pieces(") == 1
    assert set(collect_column(result_df, "lossless", "doc_id")) == {True}


def test_empty_input_returns_no_rows(spark, model_file):
    assert (
        with_decoded_text(
            with_sampled_pieces(documents(spark, []), model_file), model_file
        ).collect()
        == []
    )
