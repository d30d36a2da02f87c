"""Sampled SentencePiece encoding for subword regularisation, with lossless decoding."""

from collections.abc import Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doortime.llm import ragged
from doortime.llm.inputs import read_tokenizer
from doortime.llm.piece_lattice import Vocabulary

_BYTES_AT_ONCE = 2**19


def with_sampled_pieces(
    docs: DataFrame,
    model_file: str,
    alpha: float = 0.5,
    seed: int = 0,
    key_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add a ``piece_ids`` column with a randomly sampled segmentation of ``text``.

    With ``alpha=0`` all segmentations are equally likely; higher values favour the most probable one. Sampling depends
    only on the text, ``seed`` and ``key_columns``, so results are stable across task retries and repartitioning.
    Encoding is lossless: text is not normalised, and out-of-vocabulary characters use byte fallback.

    Null text yields null and empty text yields an empty array. Texts are never truncated. Null keys are allowed, and
    duplicate rows get the same ids. Empty input yields an empty result. Other columns are preserved; an existing
    ``piece_ids`` column is overwritten.
    """
    model = _broadcast_model(docs.sparkSession, model_file)

    @F.arrow_udf("array<int>")
    def sample_pieces(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        vocabulary = _get_cached_vocabulary(model.value)
        chunks = ragged.chunk_slices(texts, _BYTES_AT_ONCE)
        return pa.concat_arrays(
            [
                vocabulary.sample(texts[chunk], seeds[chunk].to_numpy(), alpha)
                for chunk in chunks
            ]
        )

    # The UDF is marked nondeterministic only to stop the optimiser from re-evaluating it for every use of its result.
    return docs.withColumn(
        "piece_ids",
        sample_pieces.asNondeterministic()(
            "text", F.xxhash64(F.lit(seed), *key_columns)
        ),
    )


def with_decoded_text(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``piece_ids``.

    A null array yields null and an empty array yields ''. Null and control ids are skipped; an out-of-vocabulary id
    raises an error. Rows are decoded independently. Other columns are preserved; an existing ``decoded`` column is
    overwritten.
    """
    model = _broadcast_model(encoded_df.sparkSession, model_file)

    @F.arrow_udf("binary")
    def decode_pieces(piece_ids: pa.Array) -> pa.Array:
        vocabulary = _get_cached_vocabulary(model.value)
        chunks = ragged.chunk_slices(piece_ids, _BYTES_AT_ONCE)
        return pa.concat_arrays(
            [vocabulary.decode(piece_ids[chunk]) for chunk in chunks]
        )

    return encoded_df.withColumn("decoded", decode_pieces("piece_ids").cast("string"))


def _broadcast_model(spark: SparkSession, model_file: str) -> Broadcast:
    ragged.prepare_workers(spark)
    return spark.sparkContext.broadcast(read_tokenizer(spark, model_file))


@lru_cache(maxsize=1)
def _get_cached_vocabulary(model: bytes) -> Vocabulary:
    """Return the vocabulary, cached per Python worker for reuse across tasks."""
    return Vocabulary(model)
