"""Naive Bayes language identification model based on byte trigrams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from doortime.llm import ragged

UNDETERMINED = "und"

_BUCKET_BITS = 16
_N_BUCKETS = 2**_BUCKET_BITS
# Byte positions outside a word map to an extra bucket with zero weight.
_NO_TRIGRAM_BUCKET = _N_BUCKETS
# Smoothing weight: the expected fraction of trigrams in a language's text that do not belong to that language.
_NOISE_SHARE = 0.02
_BYTES_AT_ONCE = 2**18
_LETTER_OR_ZERO = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else 0 for byte in range(256)],
    np.uint32,
)


@dataclass(frozen=True)
class TrigramModel:
    """Log-likelihood ratios against random text, per language and hashed trigram."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @classmethod
    def fit(cls, labeled_docs: DataFrame) -> "TrigramModel":
        """Fit on the trigram counts of every ``text`` with a known ``language``. The model uses 256 KiB per language."""
        ragged.prepare_workers(labeled_docs.sparkSession)
        training_docs = labeled_docs.filter(f"language != '{UNDETERMINED}'").select(
            "language", "text"
        )
        partial_counts = training_docs.mapInArrow(
            _count_trigrams, "language string, bucket bigint, n bigint"
        )
        table = (
            partial_counts.groupBy("language", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        languages = sorted(table["language"].unique().to_pylist())
        counts = np.zeros((len(languages), _N_BUCKETS + 1))
        language_indices = pc.index_in(
            table["language"], pa.array(languages, pa.string())
        ).to_numpy()
        counts[language_indices, table["bucket"].to_numpy()] = table["n"].to_numpy()
        log_ratios = np.log(
            (1 - _NOISE_SHARE) * _N_BUCKETS * counts / counts.sum(axis=1, keepdims=True)
            + _NOISE_SHARE
        )
        log_ratios[:, _NO_TRIGRAM_BUCKET] = 0
        return cls(tuple(languages), log_ratios.astype(np.float32))

    def with_scores(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with ``scores``, its log-likelihoods under the random-text baseline and each language.

        ``scores`` is null for text that contains no letters.
        """
        ragged.prepare_workers(docs.sparkSession)
        broadcast_ratios = docs.sparkSession.sparkContext.broadcast(self.log_ratios)

        def score_languages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                slices = ragged.chunk_slices(batch["text"], _BYTES_AT_ONCE)
                scores = pa.concat_arrays(
                    [
                        _score_texts(broadcast_ratios.value, batch["text"][chunk_slice])
                        for chunk_slice in slices
                    ]
                )
                yield batch.drop_columns(["text"]).append_column("scores", scores)

        # With a scalar UDF, Spark buffers each input row until it reads the result, and reads no results while Python
        # keeps up with the input. Slow-to-produce text (e.g. from markup) would buffer whole partitions on the heap.
        schema = StructType(
            [*docs.drop("text").schema, StructField("scores", ArrayType(DoubleType()))]
        )
        return docs.mapInArrow(score_languages, schema)


def _score_texts(log_ratios: np.ndarray, texts: pa.Array) -> pa.Array:
    buckets, starts = _trigram_buckets(texts)
    scores = np.zeros((len(texts), len(log_ratios) + 1))
    for language_index, weights in enumerate(log_ratios, 1):
        # Each byte appears in three trigrams, so divide by 3 to avoid triple-counting its evidence.
        scores[:, language_index] = (
            np.add.reduceat(weights.take(buckets), starts, dtype=float) / 3
        )
    has_no_letter = np.minimum.reduceat(buckets, starts) == _NO_TRIGRAM_BUCKET
    offsets = np.arange(0, scores.size + 1, scores.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, scores.ravel(), mask=pa.array(has_no_letter)
    )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_N_BUCKETS + 1, np.int64))
    for batch in batches:
        for language in batch["language"].unique():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            for chunk_slice in ragged.chunk_slices(texts, _BYTES_AT_ONCE):
                counts[language.as_py()] += np.bincount(
                    _trigram_buckets(texts[chunk_slice])[0], minlength=_N_BUCKETS + 1
                )
    for language, bucket_counts in counts.items():
        nonzero = np.flatnonzero(bucket_counts[:_NO_TRIGRAM_BUCKET])
        yield pa.record_batch(
            {
                "language": pa.repeat(language, len(nonzero)),
                "bucket": nonzero,
                "n": bucket_counts[nonzero],
            }
        )


def _trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centered on each byte of the lowercased texts, and each text's start offset."""
    data, offsets = ragged.flatten_to_bytes(pc.utf8_lower(texts))
    letters = _LETTER_OR_ZERO.take(np.insert(data, np.append(offsets, len(data)), 0))
    trigrams = (letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:]
    buckets = (trigrams * np.uint32(2654435761)) >> (32 - _BUCKET_BITS)
    return np.where(letters[1:-1] > 0, buckets, _NO_TRIGRAM_BUCKET).astype(
        np.intp
    ), offsets[:-1] + np.arange(len(texts))
