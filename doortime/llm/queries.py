"""Predefined corpus jobs. Each takes a SparkSession and a data directory and returns a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from doortime.llm.inputs import read_corpus, tokenizer_path
from doortime.llm.language import (
    identify_languages,
    extract_language_signals,
    train_language_model,
)
from doortime.llm.licenses import scan_licenses
from doortime.llm.mixing import MixPlan, mix_sources
from doortime.llm.neighbours import OneBitIndex
from doortime.llm.pieces import with_decoded_text, with_sampled_pieces
from doortime.llm.quality import score_quality
from doortime.llm.sharding import assign_shards
from doortime.llm.simhash import find_near_duplicates
from doortime.llm.token_counts import with_token_counts
from doortime.operators.joins import union_all

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample a SentencePiece segmentation for each document and check that it round-trips to the original text."""
    model_file = tokenizer_path(PIECE_MODEL, tokenizer_dir)
    encoded_df = with_sampled_pieces(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text"), model_file
    )
    return with_decoded_text(encoded_df, model_file).selectExpr(
        "doc_id",
        "piece_ids",
        "coalesce(array_size(piece_ids), 0L) AS n_pieces",
        "decoded <=> text AS lossless",
    )


def build_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus word count, cycling source weights 5, 2, 1 and capping each at two epochs."""
    return mix_sources(docs, weights=(5, 2, 1), volume=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words ``build_standard_mix`` uses from each document, with its source's size and target."""
    return build_standard_mix(
        read_corpus(spark, data_dir, "documents").select("doc_id", "source", "text")
    ).usage()


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses named or quoted in each document, their positions and the most restrictive category."""
    return scan_licenses(read_corpus(spark, data_dir, "documents"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its near-duplicate cluster (Hamming distance <= 4)."""
    return find_near_duplicates(
        read_corpus(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, filter decision, quality probability and rule votes."""
    return score_quality(
        read_corpus(spark, data_dir, "documents"), keep=["doc_id"]
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality", "votes"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return OneBitIndex.build(vectors).search(vectors.filter("vec_id % 100 = 0"), k=10)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of nearly equal byte size, with a checksum of each text after the shuffle."""
    return assign_shards(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text"), n_shards=8
    ).selectExpr(
        *(
            "doc_id",
            "size",
            "crc32(CAST(coalesce(text, '') AS BINARY)) AS text_crc32",
            "'bytes' AS law",
        ),
        *("shard", "slot", "CAST(NULL AS INT) AS grown_shard"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each document (``doc_id``) and web page (``page_id``), training on the documents."""
    docs = read_corpus(spark, data_dir, "documents")
    pages = extract_language_signals(
        read_corpus(spark, data_dir, "pages"), keep=["page_id"]
    )
    signals_df = union_all(
        [docs.selectExpr("doc_id", "text", "lang AS declared", "source AS host"), pages]
    )
    return identify_languages(
        signals_df,
        train_language_model(docs),
        keep=["doc_id", "page_id", "host", "declared"],
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a context window of ``limit`` tokens."""
    docs = read_corpus(spark, data_dir, "documents")
    return with_token_counts(
        docs, tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0L) AS n_bytes",
        "n_tokens",
        f"n_tokens > {limit} AS over_limit",
    )
