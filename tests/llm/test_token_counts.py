"""Tests for token counting, checked against the tokenizers library."""

import base64
import json
import random
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from doortime.llm import queries, token_counts
from doortime.llm.inputs import tokenizer_path
from doortime.llm.token_counts import MergeTable, TokenCounter, with_token_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

FRAGMENTS = [
    "a",
    "aa",
    "ab",
    "The",
    "'s",
    "'LL",
    " ",
    "\n",
    " ",
    "́",
    "̸",
    "7",
    "!",
    "<|endoftext|>",
    "<|",
]


def reference_token_counts(tokenizer: Tokenizer, texts: list[str | None]) -> list[int]:
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def counters(request) -> tuple[TokenCounter, Tokenizer]:
    content = Path(tokenizer_path(request.param)).read_bytes()
    return TokenCounter(content), Tokenizer.from_buffer(content)


def test_counts_edge_case_and_long_texts_with_small_batch_and_cache_sizes(
    counters, monkeypatch
):
    monkeypatch.setattr(token_counts, "_BYTES_AT_ONCE", 256)
    monkeypatch.setattr(token_counts, "_REMEMBERED_WORDS", 10)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 30_000),
        "".join(filter(str.isalpha, prose(1, 3000))),
        *EDGE_CASE_TEXTS,
    ]
    assert counters[0].count(pa.array(texts)).tolist() == reference_token_counts(
        counters[1], texts
    )


def test_counts_very_long_words_and_base64_blobs(counters):
    # Synthetic noise: words built from large alphabets, small alphabets and character runs, plus base64 around a special token.
    rng = random.Random(0)
    runs = [letter * length for letter in "aeho" for length in (1, 2, 3, 7, 40, 131)]
    texts = [
        "".join(rng.choices(alphabet, k=3000))
        for alphabet in (string.ascii_letters, "acgt", "=-*_.!", runs)
    ]
    texts.append(
        "<|endoftext|>".join(
            base64.b64encode(rng.randbytes(60_000)).decode() for _ in range(2)
        )
    )
    assert counters[0].count(pa.array(texts)).tolist() == reference_token_counts(
        counters[1], texts
    )


def test_detects_non_monotonic_merge_ranks():
    vocabulary = {
        token: token_id for token_id, token in enumerate(["a", "b", "c", "ab", "abc"])
    }
    assert MergeTable({"vocab": vocabulary, "merges": ["a b", "ab c"]})._ranks_only_rise
    assert not MergeTable(
        {"vocab": vocabulary, "merges": ["ab c", "a b"]}
    )._ranks_only_rise


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=5)).map("".join),
        max_size=4,
    )
)
def test_counts_match_reference_on_arbitrary_text(counters, texts):
    assert counters[0].count(
        pa.array(texts, pa.string())
    ).tolist() == reference_token_counts(counters[1], texts)


def test_query_matches_reference_on_dataset_documents(spark, data_root):
    texts = (
        pq.read_table(f"{data_root}/sf0.001/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected_counts = reference_token_counts(
        Tokenizer.from_file(tokenizer_path(queries.WORD_TOKENIZER)), texts
    )
    actual = (
        queries.token_counts(spark, f"{data_root}/sf0.001")
        .orderBy("doc_id")
        .drop("doc_id")
        .collect()
    )
    assert actual == [
        (len(text.encode()), n, n > 2048)
        for text, n in zip(texts, expected_counts, strict=True)
    ]


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    path = tokenizer_path(queries.WORD_TOKENIZER)
    docs = documents(spark, [(1, "two words"), (1, "two words"), (None, None)])
    counts_df = with_token_counts(with_conflicting_columns(docs), path)
    assert sorted(counts_df.select("n_tokens", "carried").collect()) == [
        (0, "mine"),
        (2, "mine"),
        (2, "mine"),
    ]
    assert with_token_counts(documents(spark, []), path).collect() == []


def test_rejects_tokenizer_with_bpe_dropout(spark, tmp_path):
    config = json.loads(Path(tokenizer_path(queries.WORD_TOKENIZER)).read_bytes())
    config["model"]["dropout"] = 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        with_token_counts(documents(spark, []), (tmp_path / "tokenizer.json").as_uri())
