"""Sample a segmentation from the lattice of all SentencePiece tokenizations of a text.

Uses forward filtering and backward sampling (Kudo, 2018). The forward pass sums the path weights at each byte position;
the backward pass samples each piece in proportion to its share of that weight. Texts are split into independent
segments wherever no piece can span two adjacent bytes, so the forward pass runs once per distinct segment in a batch,
while each occurrence is sampled independently. Very long segments do not benefit from vectorisation, so they use a
sequential fallback that does not store edges.
"""

import math
from array import array
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from doortime.llm import ragged

SPACE_MARK = "▁"
# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
# Probabilities are quantised to integers of this many bits so that their cumulative sums do not depend on the batch.
_RANDOM_BITS = 32
_LATTICE_BYTES = 2**20
_LONG_STRETCH = 2**13


class Vocabulary:
    """The vocabulary of a SentencePiece model with byte fallback: piece bytes, a trie and log-probabilities.

    Unigram scores are already log-probabilities. BPE models only provide merge ranks, so their probabilities are
    derived from the ranks using Zipf's law.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(processor.is_byte, self.byte_ids.tolist())):
            raise ValueError("lossless encoding needs a model with byte fallback")
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            piece for piece in ids if not any(check(piece) for check in reserved_checks)
        ]
        pieces = {
            piece: processor.id_to_piece(piece).replace(SPACE_MARK, " ").encode()
            for piece in normal_ids
        }
        bytes_by_id = pieces | {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_ids.tolist())
        }
        self.spellings = pa.array(
            [bytes_by_id.get(piece, b"") for piece in ids], pa.large_binary()
        )

        scores = np.array([processor.get_score(piece) for piece in normal_ids])
        if np.array_equal(scores, scores.round()):
            zipf = 1 / np.arange(1, len(normal_ids) + 1)
            scores = np.log(zipf / zipf.sum())
        self.log_probabilities = np.full(len(ids), scores.min())
        self.log_probabilities[normal_ids] = scores

        self._ids = {piece_bytes: piece for piece, piece_bytes in pieces.items()}
        self._longest_piece = max(map(len, self._ids))
        # In the trie, state 0 is the dead state and state 1 is the root.
        prefixes = sorted(
            {
                piece[:length]
                for piece in pieces.values()
                for length in range(len(piece) + 1)
            }
        )
        states = {prefix: state for state, prefix in enumerate(prefixes, 1)}
        self.next_state = np.zeros(
            (len(states) + 1, 256), np.min_scalar_type(len(states))
        )
        self.spans_pair = np.zeros((256, 256), bool)
        self.spans_pair[:, 0x80:0xC0] = True
        for prefix in prefixes[1:]:
            self.next_state[states[prefix[:-1]], prefix[-1]] = states[prefix]
            if len(prefix) > 1:
                self.spans_pair[prefix[-2], prefix[-1]] = True
        self.piece_at_state = np.full(len(states) + 1, -1, np.int32)
        self.piece_at_state[[states[piece] for piece in pieces.values()]] = normal_ids

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.Array:
        """Sample piece ids for each text, weighting a segmentation by ``prod(piece probabilities) ** alpha``."""
        data, offsets = ragged.flatten_to_bytes(texts)
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][has_text], ord(" "))
        offsets = offsets + ragged.sizes_to_offsets(has_text)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.spans_pair.take(
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = ragged.to_binary_array(data, boundaries)
        stops = boundaries[1:]

        # Each random draw depends only on the row's seed and the position within that row's text.
        row_bases = seeds.view(np.uint64) - offsets[:-1].view(np.uint64) * _GAMMA
        counters = (
            np.repeat(row_bases, np.diff(np.searchsorted(boundaries, offsets)))
            + stops.view(np.uint64) * _GAMMA
        )
        output_ids = np.full(len(data) + 1, -1, np.int32)
        if (is_long := np.diff(boundaries) > _LONG_STRETCH).any():
            for index in np.flatnonzero(is_long):
                reversed_ids = self._sample_backwards(
                    segments[index].as_py(), counters[index], alpha
                )
                output_ids[stops[index] : stops[index] - len(reversed_ids) : -1] = (
                    reversed_ids
                )
            segments = segments.filter(~is_long)
            stops = stops[~is_long]
            counters = counters[~is_long]
        for chunk in ragged.chunk_slices(segments, _LATTICE_BYTES):
            encoded = segments[chunk].dictionary_encode()
            lattice = _Lattice.filtered(self, encoded.dictionary, alpha)
            lattice.walk_back(
                lattice.last_nodes[encoded.indices.to_numpy()],
                stops[chunk],
                counters[chunk],
                output_ids,
            )
        positions = np.flatnonzero(output_ids >= 0)
        row_offsets = np.searchsorted(positions, offsets, "right").astype(np.int32)
        return pa.ListArray.from_arrays(
            row_offsets, output_ids[positions], mask=texts.is_null()
        )

    def decode(self, piece_ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space added during encoding."""
        data, piece_offsets = ragged.flatten_to_bytes(
            self.spellings.take(piece_ids.flatten())
        )
        decoded = ragged.to_binary_array(
            data,
            piece_offsets[ragged.sizes_to_offsets(ragged.value_lengths(piece_ids))],
        )
        texts = pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        )
        return pc.if_else(piece_ids.is_valid(), texts.cast(pa.binary()), None)

    def _sample_backwards(
        self, segment: bytes, counter: np.uint64, alpha: float
    ) -> array:
        """Sample one segment as ``_Lattice`` would, storing only the forward sums. Return the ids in reverse order."""

        @lru_cache(maxsize=2**12)
        def get_in_edges(suffix: bytes) -> list[tuple[int, int, float]]:
            matches = [
                (n, self._ids[suffix[-n:]])
                for n in range(len(suffix), 0, -1)
                if suffix[-n:] in self._ids
            ]
            edges = matches or [(1, self.byte_ids[suffix[-1]])]
            return [
                (length, piece, alpha * float(self.log_probabilities[piece]))
                for length, piece in edges
            ]

        forward = array("d", [0])
        max_len = self._longest_piece
        for end in range(1, len(segment) + 1):
            scores = [
                forward[end - n] + weight
                for n, _, weight in get_in_edges(segment[max(end - max_len, 0) : end])
            ]
            max_score = max(scores)
            forward.append(
                max_score
                + math.log(sum([math.exp(score - max_score) for score in scores]))
            )

        pieces, end = array("i"), len(segment)
        draws = _random_from_counters(
            counter - np.arange(len(segment), dtype=np.uint64) * _GAMMA
        )
        while end:
            remaining = int(draws[len(pieces)])
            for length, piece, weight in get_in_edges(
                segment[max(end - max_len, 0) : end]
            ):
                remaining -= int(
                    math.exp(forward[end - length] + weight - forward[end])
                    * 2**_RANDOM_BITS
                )
                if remaining < 0:
                    break
            pieces.append(piece)
            end -= length
        return pieces


@dataclass(frozen=True)
class _Lattice:
    """The lattices for a batch of segments, with nodes ordered by distance from the start of their segment.

    A node's incoming edges are stored contiguously, starting at ``first_edge``. Sampling selects the first edge whose
    ``threshold`` exceeds the random draw.
    """

    last_nodes: np.ndarray
    first_edge: np.ndarray
    source: np.ndarray
    piece: np.ndarray
    threshold: np.ndarray

    @classmethod
    def filtered(
        cls, vocabulary: Vocabulary, segments: pa.Array, alpha: float
    ) -> "_Lattice":
        data, offsets = ragged.flatten_to_bytes(segments)
        sizes = np.diff(offsets)
        depth = np.arange(len(data)) - np.repeat(offsets[:-1], sizes)
        # Node 0 is the shared start node of all segments; every byte is followed by its own node.
        node_after = np.empty(len(data), np.intp)
        depth_order = np.argsort(
            depth.astype(np.min_scalar_type(sizes.max(initial=0))), kind="stable"
        )
        node_after[depth_order] = np.arange(1, len(data) + 1)
        node_before = np.where(depth > 0, np.roll(node_after, 1), 0)

        matches = _find_piece_matches(vocabulary, data, np.repeat(sizes, sizes) - depth)
        n_edges = np.zeros(len(data) + 1, np.intp)
        n_edges[node_after] = np.bincount(
            np.concatenate([ends for _, ends, _ in matches]), minlength=len(data)
        )
        first_edge = ragged.sizes_to_offsets(n_edges)
        source = np.empty(first_edge[-1], np.intp)
        piece = np.empty(first_edge[-1], np.int32)
        next_edge = first_edge[node_after]
        for starts, ends, pieces in reversed(matches):
            edges = next_edge[ends]
            source[edges], piece[edges], next_edge[ends] = (
                node_before[starts],
                pieces,
                edges + 1,
            )

        weight = alpha * vocabulary.log_probabilities[piece]
        forward = np.zeros(len(data) + 1)
        level_offsets = (1 + ragged.sizes_to_offsets(np.bincount(depth))).tolist()
        for low, high in zip(level_offsets, level_offsets[1:]):
            level_edges = slice(first_edge[low], first_edge[high])
            weight[level_edges] += forward[source[level_edges]]
            forward[low:high] = np.logaddexp.reduceat(
                weight[level_edges], first_edge[low:high] - level_edges.start
            )

        scaled_probs = (
            np.exp(weight - np.repeat(forward, n_edges)) * 2**_RANDOM_BITS
        ).astype(np.int64)
        cumulative_probs = ragged.sizes_to_offsets(scaled_probs)
        threshold = cumulative_probs[1:] - np.repeat(
            cumulative_probs[first_edge[:-1]], n_edges
        )
        threshold[first_edge[2:] - 1] = 2**_RANDOM_BITS
        return cls(node_after[offsets[1:] - 1], first_edge, source, piece, threshold)

    def walk_back(
        self,
        nodes: np.ndarray,
        positions: np.ndarray,
        counters: np.ndarray,
        output_ids: np.ndarray,
    ) -> None:
        """Sample backwards from ``nodes`` at ``positions`` to the start node, writing piece ids to ``output_ids``."""
        while len(nodes):
            draws = _random_from_counters(counters)
            edges = self.first_edge[nodes]
            pending = np.flatnonzero(draws >= self.threshold[edges])
            while len(pending):
                edges[pending] += 1
                pending = pending[draws[pending] >= self.threshold[edges[pending]]]
            # A segment has at most one piece per byte, so decrementing the position keeps order and avoids collisions.
            output_ids[positions], nodes = self.piece[edges], self.source[edges]
            active = np.flatnonzero(nodes > 0)
            nodes = nodes[active]
            positions = positions[active] - 1
            counters = counters[active] - _GAMMA


def _find_piece_matches(
    vocabulary: Vocabulary, data: np.ndarray, bytes_left: np.ndarray
) -> list[tuple[np.ndarray, ...]]:
    """Return the start, inclusive end and id of every piece in ``data``, grouped by length.

    Positions where no piece ends use byte fallback.
    """
    matches = []
    is_match_end = np.zeros(len(data), bool)
    starts = np.arange(len(data))
    states = np.ones(len(data), np.intp)
    length = 0
    while len(starts):
        states = vocabulary.next_state.take(
            (states << 8) | data[length:][starts]
        ).astype(np.intp)
        pieces = vocabulary.piece_at_state[states]
        matched = np.flatnonzero(pieces >= 0)
        matches.append((starts[matched], starts[matched] + length, pieces[matched]))
        is_match_end[matches[-1][1]] = True
        length += 1
        active = np.flatnonzero((states > 0) & (bytes_left[starts] > length))
        starts, states = starts[active], states[active]
    unmatched = np.flatnonzero(~is_match_end)
    return [*matches, (unmatched, unmatched, vocabulary.byte_ids[data[unmatched]])]


def _random_from_counters(counters: np.ndarray) -> np.ndarray:
    mixed = (counters ^ (counters >> 30)) * _MIX_1
    mixed = (mixed ^ (mixed >> 27)) * _MIX_2
    return (mixed >> (64 - _RANDOM_BITS)).view(np.int64)
