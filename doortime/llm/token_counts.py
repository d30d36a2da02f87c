"""Count byte-pair encoding (BPE) tokens without materializing them.

A batch of pre-tokens is stored as one ragged array of symbols. Each vectorized iteration merges all occurrences of each
pre-token's lowest-ranked pair; once a pre-token has no mergeable pair, its symbol count is final and it is removed.
Text is split with the tokenizer file's own normalizer and pre-tokenizer, so Unicode handling matches it exactly.
"""

import json
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from doortime.llm import ragged
from doortime.llm.inputs import read_tokenizer

_BYTES_AT_ONCE = 2**22
_REMEMBERED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 40
# Longer pre-tokens would need thousands of iterations if each iteration merged only one rank.
_LONG_PRE_TOKEN_THRESHOLD = 512
# The pre-tokenizer uses hundreds of bytes per pre-token, so large blobs are chunked at pre-token boundaries.
_CHUNK_LENGTH = 2**16
_CHUNK_PATTERN = re.compile(rf"(?s).{{{_CHUNK_LENGTH},}}?[0-9](?=[A-Za-z])|.+")
# With these tokenizer options, token counts cannot be derived from the merges alone.
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def with_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``: how many tokens the byte-level BPE in a ``tokenizer.json`` file makes of ``text``.

    No token is added at either end, and the string of a special token inside a text counts as that one token.
    A null or empty text has none. Texts of any length count whole. Each row is counted on its own, without a shuffle,
    so repeated rows and empty tables stay as they are. Other columns are kept; one named ``n_tokens`` is replaced.
    """
    spark = docs.sparkSession
    content = read_tokenizer(spark, tokenizer_file)
    _check_supported(json.loads(content))
    ragged.prepare_workers(spark)
    broadcast_tokenizer = spark.sparkContext.broadcast(content)

    @F.arrow_udf("bigint")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(_get_cached_counter(broadcast_tokenizer.value).count(texts))

    return docs.withColumn("n_tokens", count_tokens("text"))


class MergeTable:
    """Lookup table of a BPE model's merges, keyed by pairs of symbol ids."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._no_merge = len(merges)
        self._n_ids = max(vocab.values()) + 1
        self._merged = np.array([vocab[left + right] for left, right in merges])
        # The last key is a sentinel greater than any pair, so a binary search always returns a valid index.
        keys = np.array(
            [vocab[left] * self._n_ids + vocab[right] for left, right in merges]
            + [self._n_ids**2]
        )
        self._ranks = np.argsort(keys, kind="stable")
        self._keys = keys[self._ranks]

        self._longest_token = max(map(len, vocab))
        creation_ranks = np.full(self._n_ids, -1)
        np.maximum.at(creation_ranks, self._merged, np.arange(len(merges)))
        self._ranks_only_rise = bool(
            (
                creation_ranks[np.stack(divmod(keys[:-1], self._n_ids))]
                < np.arange(len(merges))
            ).all()
        )

        alphabet = [token for token in vocab if len(token) == 1]
        word_suffix = model.get("end_of_word_suffix") or ""
        self._inner, self._final = np.zeros((2, ord(max(alphabet)) + 1), np.int64)
        for char in alphabet:
            self._inner[ord(char)], self._final[ord(char)] = (
                vocab[char],
                vocab[char + word_suffix],
            )

    def surviving_symbols(self, pre_tokens: Sequence[str]) -> np.ndarray:
        """Return the number of symbols in each pre-token after all merges. Pre-tokens must be non-empty."""
        sizes = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        last_indices = np.cumsum(sizes) - 1
        symbols = self._inner[code_points]
        symbols[last_indices] = self._final[code_points[last_indices]]
        is_last = np.zeros(len(symbols), bool)
        is_last[last_indices] = True
        ranks = self._pair_ranks(symbols, is_last, np.arange(len(symbols)))

        counts = sizes.copy()
        active = np.arange(len(sizes))
        while len(active):
            starts = np.cumsum(sizes) - sizes
            min_ranks = np.minimum.reduceat(ranks, starts)
            has_merge = min_ranks < self._no_merge
            keep_mask = np.repeat(has_merge, sizes)
            should_merge = keep_mask & (ranks == np.repeat(min_ranks, sizes))
            if self._ranks_only_rise and sizes.max() > _LONG_PRE_TOKEN_THRESHOLD:
                should_merge |= self._is_lowest_nearby(ranks)
            merge_indices = _drop_overlapping_pairs(np.flatnonzero(should_merge))
            symbols[merge_indices], is_last[merge_indices] = (
                self._merged[ranks[merge_indices]],
                is_last[merge_indices + 1],
            )
            keep_mask[merge_indices + 1] = False
            is_merged = np.zeros(len(symbols), bool)
            is_merged[merge_indices] = True

            sizes = sizes - np.diff(
                np.searchsorted(merge_indices, starts), append=len(merge_indices)
            )
            counts[active] = sizes
            active = active[has_merge]
            sizes = sizes[has_merge]
            symbols = symbols[keep_mask]
            is_last = is_last[keep_mask]
            ranks = ranks[keep_mask]
            is_merged = is_merged[keep_mask]
            changed_indices = np.flatnonzero(is_merged | np.roll(is_merged, -1))
            ranks[changed_indices] = self._pair_ranks(symbols, is_last, changed_indices)
        return counts

    def _is_lowest_nearby(self, ranks: np.ndarray) -> np.ndarray:
        """Return a mask of pairs whose rank is a local minimum within the maximum token length.

        No earlier merge can affect such a pair, so it can be merged early provided no merge creates a lower-ranked pair.
        """
        block_mins = np.minimum.reduceat(
            ranks, np.arange(0, len(ranks), self._longest_token)
        )
        padded_mins = np.pad(block_mins, 1, constant_values=self._no_merge)
        is_local_min = (block_mins < padded_mins[:-2]) & (block_mins <= padded_mins[2:])
        return (
            ranks
            == np.repeat(np.where(is_local_min, block_mins, -1), self._longest_token)[
                : len(ranks)
            ]
        )

    def _pair_ranks(
        self, symbols: np.ndarray, is_last: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the symbol at each of ``indices`` and the next symbol in the same pre-token."""
        keys = symbols[indices] * self._n_ids + symbols.take(indices + 1, mode="clip")
        key_indices = np.searchsorted(self._keys, keys)
        return np.where(
            (self._keys[key_indices] == keys) & ~is_last[indices],
            self._ranks[key_indices],
            self._no_merge,
        )


class TokenCounter:
    """Counts tokens in batches of texts. If the tokenizer drops whitespace, each distinct word is merged only once."""

    def __init__(self, content: bytes):
        config = json.loads(content)
        tokenizer = Tokenizer.from_buffer(content)
        self._merges = MergeTable(config["model"])
        self._normalise = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._pre_tokenise = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        drops_whitespace = self._pre_tokens(" a\tb\n\v\f\rc ") == ["a", "b", "c"]
        self._by_words = drops_whitespace and all(
            token.split() == [token] for token in special_tokens
        )
        splits_on_digits = self._pre_tokens("a7b7C") in (list("a7b7C"), list("a7b7c"))
        self._by_parts = splits_on_digits and not re.search(
            "[0-9][A-Za-z]", " ".join(special_tokens)
        )
        self._known: dict[str, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        for chunk_slice in ragged.chunk_slices(
            texts, _BYTES_AT_ONCE if self._by_words else _BYTES_AT_ONCE // 16
        ):
            chunk = texts[chunk_slice].fill_null("")
            counts[chunk_slice] = (
                self._count_by_words(chunk)
                if self._by_words
                else self._count_each(chunk.to_pylist())
            )
        return counts

    def _count_by_words(self, texts: pa.Array) -> np.ndarray:
        words = pc.ascii_split_whitespace(texts)
        encoded = words.flatten().dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self._known.get, distinct_words, repeat(-1)),
            np.int64,
            len(distinct_words),
        )
        cache_misses = np.flatnonzero(counts < 0)
        counts[cache_misses] = self._count_each(distinct_words[cache_misses])
        if len(self._known) > _REMEMBERED_WORDS:
            self._known.clear()
        new_entries = zip(
            distinct_words[cache_misses], counts[cache_misses].tolist(), strict=True
        )
        self._known.update(
            (word, count)
            for word, count in new_entries
            if len(word) <= _MAX_CACHED_WORD_LENGTH
        )
        return ragged.segment_sums(
            counts[encoded.indices.to_numpy()], ragged.value_lengths(words)
        )

    def _count_each(self, texts: Sequence[str]) -> np.ndarray:
        pre_tokens: list[str] = []
        base_counts, end_offsets = np.zeros((2, len(texts)), np.int64)
        for row, text in enumerate(texts):
            if (
                self._by_parts
                and len(text) > _CHUNK_LENGTH
                and len(chunks := _CHUNK_PATTERN.findall(text)) > 1
            ):
                base_counts[row] = sum(self._count_each([chunk])[0] for chunk in chunks)
            else:
                segments = self._special.split(text)
                pre_tokens += chain.from_iterable(map(self._pre_tokens, segments))
                base_counts[row] = len(segments) - 1
            end_offsets[row] = len(pre_tokens)
        return base_counts + ragged.segment_sums(
            self._merges.surviving_symbols(pre_tokens), np.diff(end_offsets, prepend=0)
        )

    def _pre_tokens(self, text: str) -> list[str]:
        return [pre_token for pre_token, _ in self._pre_tokenise(self._normalise(text))]


@lru_cache(maxsize=1)
def _get_cached_counter(content: bytes) -> TokenCounter:
    """Return a ``TokenCounter`` that is cached per Python worker and reused across tasks."""
    return TokenCounter(content)


def _drop_overlapping_pairs(indices: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in 'aaaa'), starting with the first."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(indices, prepend=-2) > 1, indices, 0)
    )
    return indices[(indices - run_starts) % 2 == 0]


def _check_supported(config: dict) -> None:
    if config["model"].get("type") != "BPE" or "ByteLevel" not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError("only byte-level BPE tokenizers can be counted")
    unsupported = [
        name for name in _UNSUPPORTED_MODEL_OPTIONS if config["model"].get(name)
    ]
    unsupported += [
        name
        for name in _UNSUPPORTED_ADDED_TOKEN_OPTIONS
        if any(token[name] for token in config["added_tokens"])
    ]
    if unsupported:
        raise ValueError(
            f"the tokenizer uses {', '.join(unsupported)}, which cannot be counted"
        )
