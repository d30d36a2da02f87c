"""Tests that rows cached across network epochs encode identically to uncached rows, with less work."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from doortime.models import network
from doortime.models.encoders import indicator_slots
from doortime.models.fitting import select_training_rows
from doortime.operators.packing import unpack_batch
from doortime.operators.reduction import batch_to_matrix
from doortime.schema import NOMINAL_FEATURES, ORDERED_FEATURES

KNOWN_LEVELS = [["", "a", None], ["b"], [], ["a", "b"], [None], ["é"]]


def test_packed_chunk_encodes_all_rows_with_one_lookup_per_distinct_level(monkeypatch):
    rng = np.random.default_rng(0)
    vocabulary = ["", "a", "b", "é", "unseen", None]
    levels = [
        [
            vocabulary[i]
            for i in rng.integers(len(vocabulary), size=len(NOMINAL_FEATURES))
        ]
        for _ in range(300)
    ]
    numeric_values = rng.normal(size=(300, len(ORDERED_FEATURES)))
    key_columns = {
        "shard": [0] * 300,
        "turn": [0] * 300,
        "held_out": [False] * 300,
        "fold": np.arange(300) % 3,
    }
    table = pa.table(
        key_columns
        | {"row_no": np.arange(300), "numbers": list(numeric_values), "levels": levels}
    )
    train_batch = select_training_rows(
        unpack_batch(network._pack_chunk(table)["content"][0]), [{1}], 0
    )

    lookup_sizes, original_index_in = [], pc.index_in
    monkeypatch.setattr(
        pc,
        "index_in",
        lambda values, **kwargs: lookup_sizes.append(len(values))
        or original_index_in(values, **kwargs),
    )
    offsets = np.cumsum([0, *map(len, KNOWN_LEVELS)])
    expected = [
        [
            offset + known.index(level) if level in known else -1
            for level, known, offset in zip(row, KNOWN_LEVELS, offsets)
        ]
        for row in levels[1::3]
    ]
    assert indicator_slots(train_batch, KNOWN_LEVELS).tolist() == expected and max(
        lookup_sizes
    ) == len(vocabulary)
    assert np.array_equal(
        batch_to_matrix(train_batch, len(ORDERED_FEATURES)), numeric_values[1::3]
    )


def test_select_training_rows_avoids_copy_when_split_uses_all_rows():
    batch = pa.record_batch({"fold": [-1, 0, -1], "y": [1.0, 2.0, 3.0]})
    splits = [{-1, 0}, {-1}]
    assert select_training_rows(batch, splits, 0) is batch
    assert select_training_rows(batch, splits, 1)["y"].to_pylist() == [1.0, 3.0]
