"""Hamming-distance self-join of 64-bit fingerprints using binary tries.

Spark handles the top levels of the trie. If the unmasked bits are split into ``max_distance`` + 1 blocks, two
fingerprints within that distance match on at least one block, so they share a subtree with that block as its next
prefix. Oversized subtrees are split recursively until each fits in a task. A task then traverses pairs of nodes
and prunes a pair as soon as the Hamming distance over its fixed bits exceeds ``max_distance``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.llm import ragged
from doortime.operators.joins import join_key_aggregates, stage_with_size, union_all
from doortime.session import ship_library
from doortime.sources.scratch import stage

_LEAF_BATCH_SIZE = 2**16
_PAIR_BATCH_SIZE = 2**17


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_leaves: int = 2048
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must have distinct ``fingerprint`` values and should be cheap to rescan. Each subtree emits a
    spanning forest instead of all its pairs, and no task holds a subtree of more than ``max_leaves`` fingerprints.
    """
    if not 0 <= max_distance < max_leaves.bit_length():
        raise ValueError(
            "max_distance must not be negative, and max_leaves must be at least 2 ** max_distance"
        )
    ship_library(fingerprints.sparkSession)
    # Precompute the root masks: Spark does not constant-fold lambdas, so it would recompute them for every row.
    (root_masks,) = fingerprints.sparkSession.sql(
        f"SELECT {_extend_masks('0L', max_distance)}"
    ).first()
    pending = fingerprints.selectExpr(
        "fingerprint", f"array({', '.join(f'{m}L' for m in root_masks)}) AS masks"
    )
    subtrees = []
    while True:
        exploded = pending.selectExpr("fingerprint", "explode(masks) AS mask")
        bucketed = exploded.selectExpr(
            "struct(mask, fingerprint & mask AS prefix) AS subtree", "fingerprint"
        )
        oversized = (
            bucketed.groupBy("subtree")
            .agg(F.count_distinct("fingerprint").alias("n"))
            .filter(f"n > {max_leaves}")
        )
        splits = oversized.withColumn(
            "masks", F.expr(_extend_masks("subtree.mask", max_distance))
        )
        splits, size_bytes = stage_with_size(splits, "crowded-subtrees")
        if not size_bytes:
            subtrees.append(bucketed)
            break
        joined = stage(
            join_key_aggregates(bucketed, splits, "subtree", size_bytes), "subtrees"
        )
        subtrees.append(joined.filter("masks IS NULL").drop("masks"))
        pending = joined.filter("masks IS NOT NULL")
    leaves = (
        union_all(subtrees)
        .groupBy("subtree")
        .agg(F.sort_array(F.collect_set("fingerprint")).alias("leaves"))
    )
    find_edges = partial(_find_subtree_edges, max_distance=max_distance)
    return (
        leaves.filter("size(leaves) > 1")
        .select("leaves")
        .mapInArrow(find_edges, "a bigint, b bigint")
    )


def _extend_masks(mask: str, max_distance: int) -> str:
    """Split the unset bits of ``mask`` into ``max_distance`` + 1 blocks and return ``mask`` extended by each block."""
    unset_bits = f"filter(sequence(0, 63), _bit -> bit_get({mask}, _bit) = 0)"
    block = f"filter({unset_bits}, (_bit, _i) -> _i % {max_distance + 1} = _block)"
    extended = (
        f"aggregate({block}, {mask}, (_mask, _bit) -> _mask | shiftleft(1L, _bit))"
    )
    return f"transform(sequence(0, {max_distance}), _block -> {extended})"


@dataclass(frozen=True)
class _Tries:
    """Path-compressed binary tries. Leaves are stored first, followed by internal nodes with two children each."""

    bits: np.ndarray
    undecided: np.ndarray
    children: np.ndarray
    n_leaves: int

    @classmethod
    def build(cls, leaves: np.ndarray, sizes: np.ndarray) -> "_Tries":
        """Build one trie per run of sorted ``leaves``, merging neighbours bottom-up at their highest differing bit."""
        n = len(leaves)
        diff_bits = leaves[:-1] ^ leaves[1:]
        for shift in (1, 2, 4, 8, 16, 32):
            diff_bits |= diff_bits >> shift
        heights = np.bitwise_count(diff_bits)
        heights[np.cumsum(sizes)[:-1] - 1] = 0

        n_nodes = 2 * n - len(sizes)
        bits = np.resize(leaves, n_nodes)
        undecided = np.zeros(n_nodes, np.uint64)
        children = np.zeros((2, n_nodes), np.intp)
        # For the first and last leaf of each partial trie, track its root and the leaf at the opposite end.
        root_at = np.arange(n)
        other_end = np.arange(n)
        next_node_id = n
        for height in np.unique(heights[heights > 0]):
            boundaries = np.flatnonzero(heights == height)
            nodes = next_node_id + np.arange(len(boundaries))
            left = root_at[boundaries]
            right = root_at[boundaries + 1]
            children[:, nodes], bits[nodes] = (left, right), bits[left]
            undecided[nodes] = (
                undecided[left] | undecided[right] | (bits[left] ^ bits[right])
            )
            first = other_end[boundaries]
            last = other_end[boundaries + 1]
            root_at[first], root_at[last], other_end[first], other_end[last] = (
                nodes,
                nodes,
                last,
                first,
            )
            next_node_id += len(boundaries)
        return cls(bits, undecided, children, n)

    def close_leaves(
        self, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all same-trie leaf pairs within ``max_distance``. Each descends from exactly one pair of siblings."""
        stack = [tuple(self.children[:, self.n_leaves :])]
        while stack:
            a, b = stack.pop()
            if len(a) > _PAIR_BATCH_SIZE:
                stack += zip(np.array_split(a, 2), np.array_split(b, 2), strict=True)
                continue
            undecided_a = self.undecided[a]
            undecided_b = self.undecided[b]
            undecided_bits = undecided_a | undecided_b
            is_candidate = (
                np.bitwise_count((self.bits[a] ^ self.bits[b]) & ~undecided_bits)
                <= max_distance
            )
            if (is_match := is_candidate & (undecided_bits == 0)).any():
                yield a[is_match], b[is_match]
            if len(to_expand := np.flatnonzero(is_candidate ^ is_match)):
                higher = np.where(undecided_a >= undecided_b, a, b)[to_expand]
                lower = a[to_expand] + b[to_expand] - higher
                stack.append((self.children[:, higher].ravel(), np.tile(lower, 2)))


def _find_subtree_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in ragged.chunk_slices(batch["leaves"], _LEAF_BATCH_SIZE):
            subtrees = batch["leaves"][chunk]
            leaves = subtrees.flatten().to_numpy()
            roots = np.arange(len(leaves))
            for a, b in _Tries.build(
                leaves.view(np.uint64), ragged.value_lengths(subtrees)
            ).close_leaves(max_distance):
                _union_sets(roots, a, b)
            non_roots = np.flatnonzero(roots != np.arange(len(leaves)))
            yield pa.record_batch(
                {"a": leaves[non_roots], "b": leaves[roots[non_roots]]}
            )


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each (``a``, ``b``) pair in place, pointing each ``roots`` entry at its set's smallest member."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
