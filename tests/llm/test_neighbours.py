"""Tests for the one-bit quantised index, checked against brute-force nearest-neighbour search."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from doortime.llm import neighbours, queries
from doortime.llm.inputs import SCHEMAS
from doortime.llm.neighbours import OneBitIndex
from doortime.sources.tables import dataframe_from_rows
from tests.llm.support import with_conflicting_columns


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids, k: int
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    results = []
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - matrix[ids == query_id], axis=1)
        nearest = [row for row in np.lexsort((ids, distances)) if ids[row] != query_id][
            :k
        ]
        results += [
            (query_id, rank, ids[row], pytest.approx(distances[row], rel=1e-14))
            for rank, row in enumerate(nearest, 1)
        ]
    return results


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_recall_on_dataset_embeddings(spark, data_root):
    table = pq.read_table(f"{data_root}/sf0.1/embeddings.parquet")
    vectors = dict(
        zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist(), strict=True)
    )
    expected = brute_force_neighbours(
        vectors, sorted(i for i in vectors if i % 100 == 0), 10
    )
    actual = queries.nearest_neighbours(spark, f"{data_root}/sf0.1").collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.99


def test_bounds_prune_most_exact_distances_and_blocking_preserves_recall(
    spark, monkeypatch
):
    vectors = dict(
        enumerate((50 + np.random.default_rng(0).standard_normal((4000, 40))).tolist())
    )
    embeddings_df = dataframe_from_rows(spark, vectors.items(), SCHEMAS["embeddings"])
    index = OneBitIndex.build(embeddings_df)
    query_df = embeddings_df.filter("vec_id < 700")
    expected = brute_force_neighbours(vectors, range(700), 5)
    assert recall(index.search(query_df, 5, block_rows=600).collect(), expected) >= 0.99

    distance_counts = []
    original_distances = neighbours._distances
    monkeypatch.setattr(
        neighbours,
        "_distances",
        lambda *args: distance_counts.append(len(args[-1]))
        or original_distances(*args),
    )
    monkeypatch.setattr(neighbours, "_CODES_AT_ONCE", 999)
    nearest = neighbours._search_block(
        index.quantiser, query_df.toArrow(), index.rows.toArrow(), 5, confidence=3
    )
    actual = [(row["query_id"], 0, row["vec_id"]) for row in nearest.to_pylist()]
    assert recall(actual, expected) >= 0.99 and sum(distance_counts) < 0.05 * 700 * 4000


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    vectors = {i: [1.0, 2.0] if i % 3 else [float(i), -1.0] for i in range(300)}
    embeddings_df = dataframe_from_rows(spark, vectors.items(), SCHEMAS["embeddings"])
    result_df = OneBitIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id IN (2, 150, 299)"), 4, block_rows=100
    )
    assert sorted(result_df.collect()) == brute_force_neighbours(
        vectors, [2, 150, 299], 4
    )


def test_handles_invalid_rows_duplicates_and_fewer_than_k_candidates(spark):
    valid_vectors = {0: [1.0, 0.0], 1: [0.0, 1.0], 2: [3e38, -3e38], 3: [1e-30, 0.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    input_rows = [
        *valid_vectors.items(),
        (1, [0.0, 1.0]),
        (1, [5.0, 5.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings_df = with_conflicting_columns(
        dataframe_from_rows(spark, input_rows, SCHEMAS["embeddings"])
    )
    assert sorted(
        OneBitIndex.build(embeddings_df).search(embeddings_df).collect()
    ) == brute_force_neighbours(valid_vectors, valid_vectors, 10)


@pytest.mark.parametrize("given", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, given):
    embeddings_df = dataframe_from_rows(spark, given, SCHEMAS["embeddings"])
    assert OneBitIndex.build(embeddings_df).search(embeddings_df).collect() == []
