"""Tree aggregation of array-valued state, such as histograms, Gram matrices and network weights."""

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cache, partial, reduce
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.session import ship_library, get_shuffle_partitions
from doortime.sources.scratch import StagedTable
from doortime.sources.tables import dataframe_from_rows

T = TypeVar("T")

# Maximum number of summaries merged per tree node. Large summaries use a lower fan-in.
FAN_IN = 32
SUMMARY_BYTES = 2**23
_MAX_RECEIVED_BYTES = 2**28

_SUMMARY_SCHEMA = "task bigint, summary binary"
_STATE_NAME = "_state"


@dataclass(frozen=True, eq=False)
class SparseSums:
    """Sparse accumulator with one scalar or row of ``values`` for each of the sorted integer ``keys``."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "SparseSums":
        """Sum ``values`` by key."""
        order = np.argsort(keys, kind="stable")
        unique_keys, starts = np.unique(keys[order], return_index=True)
        return cls(unique_keys, np.add.reduceat(values[order], starts))

    def __add__(self, other: "SparseSums") -> "SparseSums":
        return SparseSums.of(
            np.concatenate([self.keys, other.keys]),
            np.concatenate([self.values, other.values]),
        )


def add(left: Any, right: Any) -> Any:
    """Add numbers, arrays or dicts of them, keeping keys found in only one dict. Integer arrays are upcast to int64."""
    if isinstance(left, dict):
        return left | {
            key: add(left[key], value) if key in left else value
            for key, value in right.items()
        }
    if isinstance(left, np.ndarray) and left.dtype.kind in "iu":
        return np.add(left, right, dtype=np.int64)
    return left + right


def sum_summaries(
    rows: DataFrame,
    summarise: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    n_partitions: int | None = None,
    summary_bytes: int = SUMMARY_BYTES,
    finalize: Callable[[dict], dict] | None = None,
) -> dict:
    """Use ``add`` to sum the dicts that ``summarise`` yields for the Arrow batches of each partition of ``rows``.

    Each task emits one partial sum of about ``summary_bytes``. These are merged by a tree reduction, which needs one
    less shuffle if ``n_partitions`` is known. The merge order is fixed by partition ID, so floating-point results
    do not depend on task completion order. If ``finalize`` is given, the last merge also runs on an executor,
    and the driver receives only the result of applying ``finalize`` to the total.
    """
    summaries = _tree_reduce_summaries(rows, summarise, n_partitions, summary_bytes)
    return _total(
        (_finalize_summaries(summaries, finalize) if finalize else summaries).toArrow()
    )


def run_aggregation_steps(
    state: T,
    steps: Sequence[
        tuple[DataFrame, Callable[[T, Iterator[pa.RecordBatch]], Iterator[dict]]]
    ],
    update_state: Callable[[T, dict], T],
    n_partitions: int,
) -> T:
    """Update ``state`` over one or more ``steps``, staging it in shared storage and collecting only the final state.

    Each step sums the summaries of its rows under the current state, and ``update_state`` derives the next state from
    that sum. The state is cross-joined to every row, so each partition should contain only a few large rows.
    """

    def summarise_with_state(
        summarise: Callable, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[dict]:
        for batch in batches:
            yield from summarise(
                pickle.loads(batch[_STATE_NAME][0].as_buffer())[_STATE_NAME],
                iter([batch]),
            )

    def apply_update(total: dict) -> dict:
        return {_STATE_NAME: update_state(total.pop(_STATE_NAME), total)}

    state_df = dataframe_from_rows(
        steps[0][0].sparkSession,
        [(-1, pickle.dumps({_STATE_NAME: state}))],
        _SUMMARY_SCHEMA,
    )
    with ExitStack() as cleanup:
        for rows, summarise in steps:
            # A broadcast would go through the driver; this hint makes every task read the state directly.
            replicated = (
                state_df.select(F.col("summary").alias(_STATE_NAME))
                .coalesce(1)
                .hint("shuffle_replicate_nl")
            )
            sums = _tree_reduce_summaries(
                rows.crossJoin(replicated),
                partial(summarise_with_state, summarise),
                n_partitions,
                SUMMARY_BYTES,
            )
            staged = StagedTable(
                _finalize_summaries(sums.union(state_df), apply_update), "state"
            )
            cleanup.close()
            cleanup.callback(staged.discard)
            state_df = staged.rows
        return _total(state_df.toArrow())[_STATE_NAME]


def numeric_array_expr(columns: Iterable[str]) -> str:
    """Return SQL that combines ``columns`` into the array column ``numbers``, replacing nulls with NaN.

    One array column transfers to Python faster than many separate columns.
    """
    return f"""array({", ".join(f"coalesce({name}, double('NaN'))" for name in columns)}) AS numbers"""


def batch_to_matrix(batch: pa.RecordBatch, n_columns: int) -> np.ndarray:
    """Convert a batch's ``numbers`` column (see ``numeric_array_expr``) to a ``[row, column]`` matrix."""
    return batch["numbers"].flatten().to_numpy().reshape(-1, n_columns)


def _tree_reduce_summaries(
    rows: DataFrame,
    summarise: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    n_partitions: int | None,
    summary_bytes: int,
) -> DataFrame:
    """Summarise each partition, then merge the partial sums until few enough remain for a single reducer."""
    ship_library(rows.sparkSession)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        _tune_worker_memory()
        summary = pickle.dumps(_downcast_counts(reduce(add, summarise(batches), {})))
        yield pa.record_batch(
            {"task": [TaskContext.get().partitionId()], "summary": [summary]}
        )

    def merge_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        return pa.table(
            {"task": [key[0].as_py()], "summary": [pickle.dumps(_total(group))]}
        )

    def merge_into_groups(n_groups: int) -> DataFrame:
        return summaries.groupBy(F.expr(f"task % {n_groups}")).applyInArrow(
            merge_group, _SUMMARY_SCHEMA
        )

    summaries, n_summaries = (
        rows.mapInArrow(summarise_partition, _SUMMARY_SCHEMA),
        n_partitions,
    )
    if n_summaries is None:
        n_summaries = max(
            get_shuffle_partitions(rows.sparkSession),
            rows.sparkSession.sparkContext.defaultParallelism,
        )
        summaries = merge_into_groups(n_summaries)
    fan_in = max(2, min(FAN_IN, _MAX_RECEIVED_BYTES // summary_bytes))
    while n_summaries > fan_in:
        n_summaries = math.ceil(n_summaries / fan_in)
        summaries = merge_into_groups(n_summaries)
    return summaries


def _finalize_summaries(
    summaries: DataFrame, finalize: Callable[[dict], dict]
) -> DataFrame:
    def merge_and_finalize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            result = finalize(_total(pa.Table.from_batches(batch_list)))
            yield pa.record_batch({"task": [-1], "summary": [pickle.dumps(result)]})

    return summaries.repartition(1).mapInArrow(merge_and_finalize, _SUMMARY_SCHEMA)


@cache
def _tune_worker_memory() -> None:
    """Avoid two Python worker overheads that dominate short tasks.

    Freezing the GC stops it from scanning loaded modules after each task. Allocating and freeing one large array makes
    the C allocator reuse the memory of smaller ones instead of mapping new pages for every intermediate result.
    """
    gc.freeze()
    np.empty(2**24, np.uint8)


def _downcast_counts(summary: Any) -> Any:
    """Downcast signed integer arrays to the smallest dtype that fits, to reduce data transfer."""
    if isinstance(summary, dict):
        return {key: _downcast_counts(value) for key, value in summary.items()}
    if isinstance(summary, np.ndarray) and summary.dtype.kind == "i":
        return summary.astype(
            np.min_scalar_type(min(summary.min(initial=0), -1 - summary.max(initial=0)))
        )
    return summary


def _total(summaries: pa.Table) -> dict:
    sorted_summaries = (
        summaries["summary"][int(i)] for i in np.argsort(summaries["task"].to_numpy())
    )
    return reduce(
        add, (pickle.loads(summary.as_buffer()) for summary in sorted_summaries), {}
    )
