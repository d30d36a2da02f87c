"""Corpus pipeline that turns raw documents into a source-mixed stream of token IDs.

Each stage takes a session, the previous stage's output and the data directory. Every stage except the last preserves
its input columns, whatever their names, and all stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from doortime.llm.inputs import read_corpus, tokenizer_path
from doortime.llm.language import filter_identified_languages, train_language_model
from doortime.llm.pieces import with_sampled_pieces
from doortime.llm.quality import filter_high_quality
from doortime.llm.queries import PIECE_MODEL, build_standard_mix
from doortime.llm.simhash import drop_near_duplicates
from doortime.sources.scratch import StagedTable


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the corpus languages, and set ``lang`` to that language.

    Texts that are null, contain no letters or match no language are dropped. A null ``lang`` or ``source`` only reduces
    the available evidence, and duplicate rows are preserved. If no document has a language label, all rows are kept.
    """
    model = train_language_model(docs)
    return filter_identified_languages(docs, model) if model.languages else docs


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents more likely high quality than not. Drops null, empty and short texts; preserves duplicate rows."""
    return filter_high_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the lowest ID. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return whole documents in mix order, each at most twice. Null counts as a source; texts with no words are dropped."""
    return build_standard_mix(docs).documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and the sampled piece IDs of each full text; null text gives null IDs."""
    encoded = with_sampled_pieces(
        docs.select("doc_id", "lang", "source", "text"), tokenizer_path(PIECE_MODEL)
    )
    return encoded.selectExpr(
        "* EXCEPT (text)", "coalesce(array_size(piece_ids), 0L) AS n_pieces"
    )


STAGES = [
    ("language_id", filter_by_language),
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_by_source),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage to read."""
    docs = read_corpus(spark, sf_dir, "documents")
    previous_table = None
    for name, stage_fn in STAGES:
        staged_table = StagedTable(stage_fn(spark, docs, sf_dir), name)
        if previous_table:
            previous_table.discard()
        docs = staged_table.rows
        previous_table = staged_table
    return docs
