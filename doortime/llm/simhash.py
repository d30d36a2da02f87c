"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from doortime.llm import ragged
from doortime.llm.components import connected_components
from doortime.llm.expressions import hex64
from doortime.llm.hamming_join import find_hamming_edges
from doortime.llm.rows import fetch_by_row_key, unpack_passthrough, row_key
from doortime.operators.joins import salted_join
from doortime.sources.scratch import stage, stage_and_measure

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for each row of ``docs``.

    Two fingerprints share an edge if their Hamming distance is at most ``max_distance``, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Fingerprints are deduplicated before the search, which is exact.

    Null or empty text has fingerprint zero and is matched like any other. Text is never truncated, and duplicate rows
    are preserved. Rows with a null id are also matched; a component containing only such rows has a null id.
    Empty input produces an empty result, and extra columns are ignored.
    """
    doc_fingerprints, clusters, n_docs = _cluster_fingerprints(
        docs.select("doc_id", "text"), shingle_words, max_distance
    )
    component_ids = clusters.groupBy("root").agg(
        F.min("first.row_key.doc_id").alias("component_id"), F.count("*").alias("n")
    )
    clusters = salted_join(
        clusters.selectExpr("fingerprint", "root", "n AS n_docs"),
        stage(component_ids, "ids"),
        "root",
        n_docs,
    )
    per_fingerprint = stage(
        clusters.selectExpr("fingerprint", "component_id", "n_docs AS n"),
        "component-ids",
    )
    joined = salted_join(
        doc_fingerprints.select("row_key.doc_id", "fingerprint"),
        per_fingerprint,
        "fingerprint",
        n_docs,
    )
    return joined.selectExpr(
        "doc_id", f"{hex64('fingerprint')} AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component, with its columns unchanged.

    The row with the smallest id is kept. Null ids sort last, a hash breaks ties, and identical rows are deduplicated.
    """
    _, clusters, _ = _cluster_fingerprints(docs, shingle_words, max_distance)
    return unpack_passthrough(
        fetch_by_row_key(
            docs,
            clusters.groupBy("root").agg(F.min("first")["row_key"].alias("row_key")),
        )
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of ``text`` as a signed integer: the bits set in more than half of its shingle hashes.

    ASCII letters are lowercased. Text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_size + 1 if words else 0
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        hash_batch = np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame, int]:
    """Fingerprint the documents and group the fingerprints into connected components.

    Returns the fingerprint of each row, the distinct fingerprints (with their row count ``n``, ``first`` row and
    component ``root``), and the total row count.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    ragged.prepare_workers(docs.sparkSession)

    @F.arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    doc_fingerprints = docs.select(
        F.expr(row_key(docs)).alias("row_key"),
        compute_fingerprints(F.col("text").cast("binary")).alias("fingerprint"),
    )
    doc_fingerprints, metrics = stage_and_measure(
        doc_fingerprints, "fingerprints", n="count(*)"
    )
    first_row = F.expr(
        "min(struct(row_key.doc_id IS NULL AS lacks_id, row_key)) AS first"
    )
    distinct = stage(
        doc_fingerprints.groupBy("fingerprint").agg(F.count("*").alias("n"), first_row),
        "distinct-fingerprints",
    )
    roots = connected_components(
        find_hamming_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    clusters = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    return doc_fingerprints, clusters, metrics["n"]
