"""Gradient-boosted regression trees, grown from histograms that Spark aggregates across partitions.

A tree needs one pass over the rows per level and one or two for its leaf values. To save passes, successive trees are
pipelined: each pass starts a new tree, adds a level to every unfinished one, and computes the leaf values of the
oldest. A tree's upper splits therefore use slightly stale residuals, but its leaf values use the current ones, and the
amortised cost is one pass per tree.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from itertools import groupby
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.models import leaf_medians, trees
from doortime.models.encoders import Binner, input_columns
from doortime.models.fitting import (
    BatchScoredModel,
    TrainingSet,
    check_held_out_share,
    select_training_rows,
)
from doortime.models.leaf_medians import Brackets, Cells, coarse_histogram
from doortime.models.routing import TreeRouter
from doortime.models.trees import Histograms, Tree
from doortime.operators.packing import pack_codes, unpack_codes
from doortime.operators.reduction import SUMMARY_BYTES, add, sum_summaries
from doortime.operators.splits import HOLDOUT_FRACTION, Splits
from doortime.schema import FEATURES, ORDERED_FEATURES
from doortime.session import run_concurrently, ship_library, small_batches
from doortime.sources.scratch import StagedTable

LOSSES = ("absolute", "squared")
MIN_IMPROVEMENT = 1e-7

# Each pass reapplies the trees added since the last residual checkpoint. Checkpoint again after this many trees.
REWRITE_AFTER = 16

# Every task emits full histograms, so a pass uses one task per core: fewer for a small table, more for a huge one.
MIN_TASK_ROWS, MAX_TASK_ROWS = 250_000, 8_000_000

# A block holds rows from one split: their bit-packed feature bins and their residuals.
_BLOCK_SCHEMA = "split bigint, held_out boolean, bins binary, residuals binary"
# By default Parquet would put a hundred blocks in one row group, which a single task must read and hold in memory.
_BLOCK_WRITE_OPTIONS = {
    "parquet.block.size": str(2**22),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """A fitted ensemble that predicts ``base`` plus the sum of its ``trees``.

    ``curve`` holds the training and validation error before and after each tree. ``best_round`` is the last round
    that improved the validation error, or ``None`` if no rows were held out.
    """

    binner: Binner
    base: float
    trees: Sequence[Tree]
    curve: Sequence[tuple[float | None, float | None]]
    best_round: int | None

    @property
    def rounds_run(self) -> int:
        return len(self.trees)

    def predict(self, batch: pa.RecordBatch) -> np.ndarray:
        return (
            self.base
            - self._router.apply(self.binner.bins(batch), np.zeros(batch.num_rows))[0]
        )

    @cached_property
    def _router(self) -> TreeRouter:
        return TreeRouter(self.trees, self.binner.widths)


@dataclass(frozen=True)
class BoostedTrees:
    """Hyperparameters for gradient-boosted trees.

    A leaf's value is the learning rate ``step`` times its exact median residual (absolute loss) or its mean residual
    (squared loss). Trees grow level-wise up to ``max_leaves``. Training stops early after ``patience`` consecutive
    trees fail to improve the error on the ``held_out_share`` of the rows; a share of 0 disables early stopping.
    ``max_bins`` applies to numeric features, while every level of a nominal feature gets its own bin.
    """

    loss: str = "absolute"
    step: float = 0.05
    max_trees: int = 600
    max_leaves: int = 63
    min_leaf_rows: int = 40
    max_bins: int = 255
    patience: int = 10
    held_out_share: float = HOLDOUT_FRACTION

    def __post_init__(self):
        if self.loss not in LOSSES:
            raise ValueError(f"no loss {self.loss!r}; there are {list(LOSSES)}")
        if not (
            0 < self.step <= 1
            and min(self.max_leaves, self.max_bins) >= 2
            and self.min_leaf_rows >= 1
        ):
            raise ValueError(
                "boosting needs a step in (0, 1], two or more leaves and bins, and a row in each leaf"
            )
        check_held_out_share(self.held_out_share)

    def fit(self, data: TrainingSet) -> BatchScoredModel:
        share = self.held_out_share
        profile, levels, bases = run_concurrently(
            data.spark, [data.profile, data.level_counts, lambda: self._bases(data)]
        )
        binners = [
            Binner.learn(*stats, self.max_bins)
            for stats in zip(profile.distributions, levels)
        ]
        targets = [target for (target,) in data.fitted_target(share).distributions]
        states = [
            _BoostingState(self, binner.widths, y.n, y.mean_and_std()[1])
            for binner, y in zip(binners, targets)
        ]
        n_rows = max(target.n for target in targets)
        build_blocks = partial(
            _build_blocks,
            data.with_held_out(share),
            data.splits,
            binners,
            bases,
            n_rows,
        )
        with small_batches(data.spark):
            _run_boosting(
                data.cached(
                    f"blocks for {self.max_bins, self.loss, share}", build_blocks
                ),
                states,
            )
        return BatchScoredModel(
            [
                state.forest(binner, base)
                for state, binner, base in zip(states, binners, bases)
            ]
        )

    def _bases(self, data: TrainingSet) -> list[float]:
        targets = data.fitted_target(self.held_out_share)
        if self.loss == "absolute":
            return [median or 0.0 for (median,) in targets.medians()]
        return [target.mean or 0.0 for (target,) in targets.distributions]


class _Block(NamedTuple):
    split: int
    held_out: bool
    bins: np.ndarray
    residuals: np.ndarray

    def packed(self) -> pa.RecordBatch:
        columns = [
            [self.split],
            [self.held_out],
            [pack_codes(self.bins)],
            [self.residuals.tobytes()],
        ]
        return pa.record_batch(columns, names=self._fields)


@dataclass(frozen=True)
class _PassRequest:
    """The statistics that one pass must aggregate for one split.

    The pass computes leaf values for the ``ripe`` tree, as medians if ``brackets`` gives their search intervals. It
    approximates the leaf medians of the next tree, ``ripening``, within ``reach`` of zero, and builds histograms for
    the ``growing`` trees.
    """

    settings: BoostedTrees
    widths: np.ndarray
    n_fitted: int
    reach: float
    unstored: Sequence[Tree]
    ripe: Tree | None
    brackets: Brackets | None
    ripening: Tree | None
    growing: Sequence[Tree]

    def tally(self, blocks: Iterable[_Block], task_rows: int) -> dict:
        train_router = TreeRouter(
            [*self.unstored, *filter(None, (self.ripe, self.ripening)), *self.growing],
            self.widths,
        )
        validation_router = TreeRouter(self.unstored, self.widths)
        aggregates = {}
        cells = []
        use_signs = self.settings.loss == "absolute"
        n_rows = min(task_rows, self.n_fitted)
        histograms = self.growing and Histograms(
            self.growing, self.widths, use_signs, n_rows
        )
        for block in blocks:
            residuals, leaves = (
                validation_router if block.held_out else train_router
            ).apply(block.bins, block.residuals)
            errors = np.array([np.abs(residuals).sum(), len(residuals)])
            if block.held_out:
                aggregates = add(aggregates, {"validation": errors})
                continue
            leaf_stats, residuals = self._count_leaves(leaves, residuals)
            if "cells" in leaf_stats:
                cells.append(leaf_stats.pop("cells"))
            aggregates = add(aggregates, {"training": errors, **leaf_stats})
            if histograms:
                histograms.count(leaves, block.bins, residuals)
        if cells:
            aggregates["cells"] = Cells.pooled(cells)
        return (
            aggregates | {"histograms": histograms.totals()}
            if histograms and "training" in aggregates
            else aggregates
        )

    def _count_leaves(
        self, leaves: Mapping[Tree, np.ndarray], residuals: np.ndarray
    ) -> tuple[dict, np.ndarray]:
        """Return a block's leaf statistics for the oldest trees, and the residuals used to grow the other trees."""
        leaf_stats: dict[str, Any] = {}
        if self.ripe:
            leaf_ids = leaves[self.ripe]
            if self.brackets:
                leaf_stats["cells"] = self.brackets.count(leaf_ids, residuals)
                # Subtract this tree's estimated leaf values so that later trees grow on fresher residuals.
                residuals = residuals - (
                    self.settings.step * self.brackets.middle
                ).take(leaf_ids)
            else:
                leaf_stats["sums"] = np.stack(
                    [
                        np.bincount(leaf_ids, w, self.ripe.n_leaves)
                        for w in (residuals, None)
                    ]
                )
        if self.ripening:
            leaf_stats["coarse"] = coarse_histogram(
                leaves[self.ripening], self.ripening.n_leaves, residuals, self.reach
            )
        return leaf_stats, residuals

    def concluded(self, aggregates: Mapping[str, Any]) -> dict:
        """Finalise ``aggregates`` over all training rows, replacing the large counts with the trees and brackets."""
        result = dict(aggregates)
        if "histograms" in result:
            result["deepened"] = self._deepened(result.pop("histograms"))
        if "cells" in result:
            result["narrowed"] = self.brackets.narrowed(result.pop("cells"))
        if "coarse" in result:
            result["located"] = Brackets.from_coarse_counts(
                result.pop("coarse"), self.reach
            )
        return result

    def _deepened(self, histograms: np.ndarray) -> list[Tree]:
        """Return the ``growing`` trees extended by one level, using the ``histograms`` of all training rows."""
        limits = (
            len(ORDERED_FEATURES),
            self.settings.max_leaves,
            self.settings.min_leaf_rows,
        )
        per_tree = np.split(
            histograms, np.cumsum([tree.n_leaves for tree in self.growing]), axis=1
        )
        return [
            trees.grow_tree_level(tree, hist, self.widths, *limits)
            for tree, hist in zip(self.growing, per_tree)
        ]


@dataclass
class _BoostingState:
    """The boosting state of one split.

    Trees move, oldest first, from ``growing`` to ``ripe`` (fully grown, awaiting leaf values) to ``finished``.
    """

    settings: BoostedTrees
    widths: np.ndarray
    n_fitted: int
    typical_residual: float
    finished: list[Tree] = field(default_factory=list)
    ripe: list[tuple[Tree, Brackets | None]] = field(default_factory=list)
    growing: list[Tree] = field(default_factory=list)
    curve: list[tuple[float | None, float | None]] = field(default_factory=list)
    n_stored: int = 0
    best_round: int = 0
    is_over: bool = False

    def next_request(self) -> _PassRequest:
        pending_tree, brackets = self.ripe[0] if self.ripe else (None, None)
        radius = 4 * (self.typical_residual or 1)
        new_trees = self.finished[self.n_stored :]
        request = _PassRequest(
            self.settings,
            self.widths,
            self.n_fitted,
            radius,
            new_trees,
            pending_tree,
            brackets,
            None,
            [],
        )
        # Pause the later trees while a median needs an extra pass.
        if len(self.ripe) > 1:
            return request
        if (
            len(self.finished) + len(self.ripe) + len(self.growing)
            < self.settings.max_trees
        ):
            self.growing.append(Tree())
        next_tree = next(filter(self._is_full_grown, self.growing[:1]), None)
        return replace(
            request,
            ripening=next_tree,
            growing=[t for t in self.growing if not self._is_full_grown(t)],
        )

    def advance(self, request: _PassRequest, aggregates: Mapping[str, Any]) -> None:
        if len(self.curve) == len(self.finished):
            self._record_errors(aggregates)
        while not self.is_over and self._is_at_rest():
            self.finished.append(Tree(values=np.zeros(1)))
            self._record_errors(aggregates)
        if self.is_over:
            return
        if request.ripe:
            self._give_values(request, aggregates)
        if request.growing:
            updated_trees = dict(zip(request.growing, aggregates["deepened"]))
            self.growing = [updated_trees.get(tree, tree) for tree in self.growing]
        if request.ripening:
            self.ripe.append(
                (
                    self.growing.pop(0),
                    replace(aggregates["located"], n_cells=leaf_medians.FINE_CELLS),
                )
            )
        elif (
            self.settings.loss == "squared"
            and self.growing
            and self._is_full_grown(self.growing[0])
        ):
            self.ripe.append((self.growing.pop(0), None))

    def forest(self, binner: Binner, base: float) -> TreeEnsemble:
        return TreeEnsemble(
            binner,
            base,
            self.finished,
            self.curve,
            None if self.curve[0][1] is None else self.best_round,
        )

    def _give_values(
        self, request: _PassRequest, aggregates: Mapping[str, Any]
    ) -> None:
        if not request.brackets:
            leaf_values = aggregates["sums"][0] / aggregates["sums"][1]
        elif (brackets := aggregates["narrowed"]).is_settled:
            leaf_values = brackets.low
        else:
            self.ripe[0] = request.ripe, brackets
            return
        self.finished.append(
            replace(self.ripe.pop(0)[0], values=self.settings.step * leaf_values)
        )

    def _record_errors(self, aggregates: Mapping[str, Any]) -> None:
        error_sums = (aggregates.get("training"), aggregates.get("validation"))
        train_mae, validation_mae = (
            None if pair is None else float(pair[0] / pair[1]) for pair in error_sums
        )
        self.curve.append((train_mae, validation_mae))
        n_trees, self.typical_residual = len(self.finished), train_mae
        if (
            validation_mae is None
            or validation_mae < self.curve[self.best_round][1] - MIN_IMPROVEMENT
        ):
            self.best_round = n_trees
        patience_exhausted = n_trees - self.best_round >= self.settings.patience
        self.is_over = (
            train_mae is None
            or patience_exhausted
            or n_trees >= self.settings.max_trees
        )

    def _is_at_rest(self) -> bool:
        """Return whether the residuals stayed unchanged while the latest tree grew, so later rounds would repeat it."""
        pipeline_depth = self.settings.max_leaves.bit_length() + 2
        changes = (
            np.abs(tree.values).max() for tree in self.finished[-pipeline_depth:]
        )
        return (
            sum(change <= 1e-14 * self.typical_residual for change in changes)
            == pipeline_depth
        )

    def _is_full_grown(self, tree: Tree) -> bool:
        return (
            tree.n_leaves >= self.settings.max_leaves
            or tree.depth >= self.settings.max_leaves.bit_length()
        )


def _run_boosting(
    initial_blocks: AbstractContextManager[DataFrame], states: Sequence[_BoostingState]
) -> None:
    """Run passes until every split is done. Cached blocks can always be recomputed from a table in shared storage."""
    with ExitStack() as stack:
        blocks = stack.enter_context(initial_blocks)
        n_tasks = blocks.rdd.getNumPartitions()
        is_distributed = any(state.n_fitted >= 2 * MIN_TASK_ROWS for state in states)
        task_rows = sum(state.n_fitted for state in states) // max(n_tasks, 1)
        while requests := {
            split: state.next_request()
            for split, state in enumerate(states)
            if not state.is_over
        }:
            aggregate, finalise = partial(
                _aggregate_blocks, requests, task_rows
            ), partial(_finalise_aggregates, requests)
            results = finalise(
                sum_summaries(
                    blocks,
                    aggregate,
                    n_tasks,
                    SUMMARY_BYTES,
                    finalise if is_distributed else None,
                )
            )
            if any(
                len(request.unstored) >= REWRITE_AFTER for request in requests.values()
            ):
                updated_blocks = blocks.mapInArrow(
                    partial(_update_blocks, requests), _BLOCK_SCHEMA
                )
                checkpoint = StagedTable(
                    updated_blocks, "residuals", _BLOCK_WRITE_OPTIONS
                )
                stack.close()
                blocks = checkpoint.rows.coalesce(n_tasks).persist()
                stack.callback(checkpoint.discard)
                stack.callback(blocks.unpersist)
                for state in states:
                    state.n_stored = len(state.finished)
            for split, request in requests.items():
                states[split].advance(request, results.get(split, {}))


def _build_blocks(
    rows: DataFrame,
    splits: Splits,
    binners: Sequence[Binner],
    bases: Sequence[float],
    n_rows: int,
) -> DataFrame:
    """Bin the rows of all splits and partition them so that each task emits histograms for at most two splits."""
    spark = rows.sparkSession
    ship_library(spark)
    cores = spark.sparkContext.defaultParallelism
    n_splits = len(splits)
    n_tasks = cores * math.ceil(n_splits * n_rows / (cores * MAX_TASK_ROWS))
    n_tasks = max(n_splits, min(n_tasks, n_splits * (n_rows // MIN_TASK_ROWS)))
    input_df = rows.selectExpr("fold", "held_out", "y", *input_columns())
    binned_df = input_df.mapInArrow(
        partial(_bin_batches, splits, binners, bases), _BLOCK_SCHEMA
    )
    indexed_df = binned_df.withColumn("serial", F.monotonically_increasing_id())
    # A batch yields up to two blocks per split. Assign batches round-robin to n_tasks buckets per split.
    bucket = f"pmod(serial DIV {2 * n_splits} + spark_partition_id(), {n_tasks})"
    indexed_df = indexed_df.withColumn(
        "task", F.expr(f"CAST((split * {n_tasks} + {bucket}) DIV {n_splits} AS INT)")
    )
    partitioned_df = indexed_df.repartitionById(n_tasks, "task").sortWithinPartitions(
        "split", "held_out", "serial"
    )
    return partitioned_df.select(*_Block._fields).mapInArrow(
        _merge_blocks, _BLOCK_SCHEMA
    )


def _bin_batches(
    splits: Splits,
    binners: Sequence[Binner],
    bases: Sequence[float],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for split, (binner, base) in enumerate(zip(binners, bases)):
            rows = select_training_rows(batch, splits, split)
            bins = binner.bins(rows)
            residuals = rows["y"].to_numpy() - base
            is_held_out = rows["held_out"].to_numpy(zero_copy_only=False)
            for held_out in np.unique(is_held_out):
                indices = np.flatnonzero(is_held_out == held_out)
                for chunk in np.array_split(
                    indices, len(indices) // trees.MAX_BLOCK_ROWS + 1
                ):
                    yield _Block(
                        split,
                        bool(held_out),
                        bins.take(chunk, axis=1),
                        residuals[chunk],
                    ).packed()


def _merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def concat_blocks(blocks: Sequence[_Block]) -> pa.RecordBatch:
        bins = np.hstack([b.bins for b in blocks])
        residuals = np.hstack([b.residuals for b in blocks])
        return blocks[0]._replace(bins=bins, residuals=residuals).packed()

    for _, group in groupby(
        _read_blocks(batches), lambda block: (block.split, block.held_out)
    ):
        buffer: list[_Block] = []
        for block in group:
            if (
                sum(len(part.residuals) for part in (*buffer, block))
                > trees.MAX_BLOCK_ROWS
            ):
                yield concat_blocks(buffer)
                buffer = []
            buffer.append(block)
        yield concat_blocks(buffer)


def _aggregate_blocks(
    requests: Mapping[int, _PassRequest],
    task_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    """Aggregate a partition's blocks per split.

    A task that holds all of a split's training rows picks the tree splits locally and emits those, not the histograms.
    """
    blocks = (block for block in _read_blocks(batches) if block.split in requests)
    for split, split_blocks in groupby(blocks, lambda block: block.split):
        aggregates = requests[split].tally(split_blocks, task_rows)
        is_complete = (
            "training" in aggregates
            and aggregates["training"][1] == requests[split].n_fitted
        )
        yield {
            split: requests[split].concluded(aggregates) if is_complete else aggregates
        }


def _finalise_aggregates(
    requests: Mapping[int, _PassRequest], tallies: Mapping[int, dict]
) -> dict:
    return {
        split: requests[split].concluded(aggregates)
        for split, aggregates in tallies.items()
    }


def _update_blocks(
    requests: Mapping[int, _PassRequest], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    routers = {
        split: TreeRouter(request.unstored, request.widths)
        for split, request in requests.items()
    }
    for block in _read_blocks(batches):
        if block.split in routers:
            yield block._replace(
                residuals=routers[block.split].apply(block.bins, block.residuals)[0]
            ).packed()


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    for batch in batches:
        for split, held_out, packed_bins, packed_residuals in zip(*batch.columns):
            bins = unpack_codes(packed_bins.as_buffer(), len(FEATURES))
            yield _Block(
                split.as_py(),
                held_out.as_py(),
                bins,
                np.frombuffer(packed_residuals.as_buffer()),
            )
