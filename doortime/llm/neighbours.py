"""Approximate Euclidean nearest-neighbour search with one-bit quantisation (RaBitQ; Gao and Long, 2024).

Each vector is centred, randomly rotated and quantised to its sign bits. Together with two scalars, the vector's norm
and its cosine similarity to the sign vector, these bits give an unbiased inner product estimate with an error bound.
Exact distances are computed only for candidates that the bound cannot prune.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.llm import ragged
from doortime.session import ship_library
from doortime.sources.scratch import stage_and_measure

# Each side of the join is replicated once per block of the other, so blocks are as large as a task can safely hold.
_BLOCK_BYTES = 2**26
_CODES_AT_ONCE = 2**12
_MAX_BATCH_CELLS = 2**18


@dataclass(frozen=True)
class Quantiser:
    """One-bit quantiser defined by a centroid and a random rotation into a multiple of 64 dimensions."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, min_bits: int, seed: int) -> "Quantiser":
        n_bits = 64 * math.ceil(max(len(centre), min_bits) / 64)
        orthonormal, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((n_bits, len(centre)))
        )
        return cls(centre, orthonormal.T.astype(np.float32))

    def directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised, rotated residuals from the centroid and their original norms."""
        residuals = vectors - self.centre
        norms = np.linalg.norm(residuals, axis=1)
        return (residuals / np.where(norms > 0, norms, 1)[:, None]).astype(
            np.float32
        ) @ self.rotation, norms

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_bits = self.rotation.shape[1]
        for batch in batches:
            directions, norms = self.directions(_matrix(batch["embedding"]))
            codes = ragged.to_binary_array(
                np.packbits(directions > 0), np.arange(len(batch) + 1) * (n_bits // 8)
            )
            alignments = np.where(
                norms > 0,
                np.abs(directions).sum(axis=1, dtype=float) / math.sqrt(n_bits),
                1,
            )
            columns = {
                "code": codes.cast(pa.binary()),
                "radius": norms,
                "alignment": alignments,
            }
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "embedding": batch["embedding"]} | columns
            )


@dataclass(frozen=True)
class OneBitIndex:
    """Materialised index of valid vectors, each with its bit-packed ``code``, ``radius`` and ``alignment``."""

    rows: DataFrame
    n_rows: int
    quantiser: Quantiser

    @classmethod
    def build(
        cls, vectors: DataFrame, min_bits: int = 256, seed: int = 0
    ) -> "OneBitIndex":
        """Build an index from ``vec_id`` and ``embedding``, using one bit per dimension and at least ``min_bits``.

        Drops rows with a null id and vectors that are null, empty or all zero, contain a null or non-finite component,
        or differ from the most common dimension. Rows are deduplicated by id, keeping the lexicographically smallest
        vector. Empty input gives an empty index, and extra columns are ignored.
        """
        ship_library(vectors.sparkSession)
        valid_vectors = _filter_valid_vectors(vectors)
        length_counts = valid_vectors.groupBy(
            F.size("embedding").alias("length")
        ).count()
        most_common = length_counts.orderBy(F.desc("count"), "length").first()
        n_dimensions = most_common.length if most_common else 0
        components = valid_vectors.filter(F.size("embedding") == n_dimensions).select(
            F.posexplode("embedding")
        )
        means = sorted(components.groupBy("pos").agg(F.avg("col")).collect())
        quantiser = Quantiser.around(
            np.array([mean for _, mean in means]), min_bits, seed
        )
        schema = f"vec_id bigint, embedding {valid_vectors.dtypes[1][1]}, code binary, radius double, alignment double"
        encoded = _deduplicate_vectors(valid_vectors, n_dimensions).mapInArrow(
            quantiser.encode, schema
        )
        rows, metrics = stage_and_measure(encoded, "codes", n_rows="count(*)")
        return cls(rows, metrics["n_rows"], quantiser)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        confidence: float = 3,
        block_rows: int | None = None,
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query.

        Returns ``query_id``, ``rank``, ``vec_id`` and the exact distance as ``score``. ``queries`` are validated and
        deduplicated like the indexed vectors, and a query never matches its own id. Ties resolve to the smaller id. If
        there are fewer than ``k`` candidates, all are returned. The error bound is ``confidence`` standard deviations.
        Query blocks are cross joined with index blocks; a task holds up to ``block_rows`` rows of each.
        """
        quantiser = self.quantiser
        n_dimensions = len(self.quantiser.centre)
        valid_queries, metrics = stage_and_measure(
            _deduplicate_vectors(_filter_valid_vectors(queries), n_dimensions),
            "queries",
            n="count(*)",
        )
        block_rows = block_rows or _BLOCK_BYTES // (4 * n_dimensions + 64)
        n_blocks, n_query_blocks = (
            max(1, math.ceil(n / block_rows)) for n in (self.n_rows, metrics["n"])
        )
        parallelism = valid_queries.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(
            n_blocks, min(parallelism // n_query_blocks, self.n_rows // _CODES_AT_ONCE)
        )

        def assign_tiles(
            rows: DataFrame,
            bucket_col: str,
            n_buckets: int,
            replica_col: str,
            n_replicas: int,
        ) -> DataFrame:
            bucketed = rows.withColumn(
                bucket_col, F.expr(f"CAST(pmod(xxhash64(vec_id), {n_buckets}) AS INT)")
            )
            return bucketed.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )

        def search_tile(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
            return _search_block(quantiser, query_block, index_block, k, confidence)

        # Tiles are small but compute-heavy, so repartition explicitly to stop Spark coalescing them into fewer tasks.
        tile_keys = ("block", "query_block")
        n_tiles = min(n_blocks * n_query_blocks, 2**20)
        query_tiles = assign_tiles(
            valid_queries, "query_block", n_query_blocks, "block", n_blocks
        ).repartition(n_tiles, *tile_keys)
        index_tiles = assign_tiles(
            self.rows, "block", n_blocks, "query_block", n_query_blocks
        ).repartition(n_tiles, *tile_keys)
        cogrouped = query_tiles.groupBy(*tile_keys).cogroup(
            index_tiles.groupBy(*tile_keys)
        )
        candidates = cogrouped.applyInArrow(
            search_tile, "query_id bigint, vec_id bigint, score double"
        )
        rank = (
            "row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id) AS rank"
        )
        return candidates.selectExpr("query_id", rank, "vec_id", "score").filter(
            f"rank <= {k}"
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, _x -> coalesce(abs(_x) < double('inf'), false))"
    is_valid = (
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, _x -> _x != 0)"
    )
    return vectors.selectExpr("CAST(vec_id AS BIGINT) AS vec_id", "embedding").filter(
        is_valid
    )


def _deduplicate_vectors(vectors: DataFrame, n_dimensions: int) -> DataFrame:
    valid_vectors = vectors.filter(F.size("embedding") == n_dimensions)
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)


class _UnpackedCodes:
    """A batch of index rows, unpacked for distance estimation."""

    def __init__(self, rows: pa.RecordBatch, quantiser: Quantiser, confidence: float):
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = _matrix(rows["embedding"])
        self._quantiser = quantiser
        self._radii = rows["radius"].to_numpy()
        alignments = rows["alignment"].to_numpy()
        bits = np.unpackbits(ragged.flatten_to_bytes(rows["code"])[0]).reshape(
            len(rows), -1
        )
        scale = (1 / (math.sqrt(bits.shape[1]) * alignments)).astype(np.float32)[
            :, None
        ]
        self._scaled_signs = np.where(bits, scale, -scale)
        self._cosine_error = confidence * np.sqrt(
            np.maximum(1 / alignments**2 - 1, 0) / (bits.shape[1] - 1)
        )

    def least_squared_distances(self, points: np.ndarray) -> np.ndarray:
        """Return a lower bound (estimate minus error bound) on the squared distance from each point to each row."""
        directions, norms = self._quantiser.directions(points)
        cosine_upper_bounds = directions @ self._scaled_signs.T + self._cosine_error
        return (
            norms[:, None] * (norms[:, None] - 2 * self._radii * cosine_upper_bounds)
            + self._radii**2
        )


def _search_block(
    quantiser: Quantiser,
    queries: pa.Table,
    index_block: pa.Table,
    k: int,
    confidence: float,
) -> pa.Table:
    """Find each query's top ``k`` in one index block, pruning rows whose lower bound exceeds the current k-th best."""
    query_ids = queries["vec_id"].to_numpy()
    embeddings = queries["embedding"].combine_chunks()
    best_scores = np.full((len(queries), k), np.inf)
    best_ids = np.zeros((len(queries), k), np.int64)
    batch_size = _MAX_BATCH_CELLS // _CODES_AT_ONCE
    for rows in filter(len, index_block.to_batches(_CODES_AT_ONCE)):
        codes = _UnpackedCodes(rows, quantiser, confidence)
        for query_slice in (
            slice(start, start + batch_size)
            for start in range(0, len(queries), batch_size)
        ):
            points = _matrix(embeddings[query_slice])
            is_not_self = query_ids[query_slice, None] != codes.ids
            lower_bounds = codes.least_squared_distances(points)
            thresholds = best_scores[query_slice, -1]
            if len(rows) > 3 * k and np.isinf(thresholds).any():
                # Initialise the pruning thresholds from exact distances to the rows with the smallest lower bounds.
                shortlist = np.argpartition(
                    np.where(is_not_self, lower_bounds, np.inf), 3 * k, axis=1
                )[:, : 3 * k]
                exact_distances = _distances(
                    points,
                    codes.vectors,
                    np.arange(len(points)).repeat(3 * k),
                    shortlist.ravel(),
                )
                thresholds = np.sort(exact_distances.reshape(shortlist.shape))[:, k - 1]
                np.put_along_axis(lower_bounds, shortlist, 0, axis=1)
            query_idx, row_idx = np.nonzero(
                is_not_self & (lower_bounds <= thresholds[:, None] ** 2)
            )
            scores = np.append(
                best_scores[query_slice],
                _distances(points, codes.vectors, query_idx, row_idx),
            )
            query_idx = np.append(np.arange(len(points)).repeat(k), query_idx)
            ids = np.append(best_ids[query_slice], codes.ids[row_idx])
            order = np.lexsort((ids, scores, query_idx))
            top_k = order[
                np.searchsorted(query_idx[order], np.arange(len(points)))[:, None]
                + np.arange(k)
            ]
            best_scores[query_slice], best_ids[query_slice] = scores[top_k], ids[top_k]
    valid_idx = np.nonzero(np.isfinite(best_scores))
    return pa.table(
        {
            "query_id": query_ids[valid_idx[0]],
            "vec_id": best_ids[valid_idx],
            "score": best_scores[valid_idx],
        }
    )


def _distances(
    points: np.ndarray, vectors: np.ndarray, query: np.ndarray, row: np.ndarray
) -> np.ndarray:
    batch_size = max(1, _MAX_BATCH_CELLS // vectors.shape[1])
    distances = np.empty(len(row))
    for start in range(0, len(row), batch_size):
        batch = slice(start, start + batch_size)
        distances[batch] = np.linalg.norm(
            points[query[batch]] - vectors[row[batch]], axis=1
        )
    return distances
