"""A feed-forward network on dense vectors, trained data-parallel with local updates and parameter averaging.

The rows are shuffled into shards once. In each turn (synchronisation round), every task starts from the current weights
and moments and runs mini-batch AdamW over one chunk of its shard, and Spark averages the results. An epoch has as many
turns as it takes to visit every row; its first turn also validates the weights of the previous epoch. The sharding
depends only on the row count, so a rerun produces the same network on a cluster of any size.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.models import layers
from doortime.models.encoders import (
    DenseEncoder,
    indicator_slots,
    input_columns,
    with_encoded_inputs,
)
from doortime.models.fitting import (
    BatchScoredModel,
    TrainingSet,
    check_held_out_share,
    select_training_rows,
)
from doortime.operators.packing import packed, unpack_batch
from doortime.operators.reduction import (
    SUMMARY_BYTES,
    run_aggregation_steps,
    sum_summaries,
)
from doortime.operators.splits import HOLDOUT_FRACTION, Splits
from doortime.session import run_concurrently

MIN_IMPROVEMENT = 1e-6

# Averaging only helps if each task takes enough local steps, and costs little accuracy unless it takes too many.
MIN_SHARD_ROWS, MAX_SHARD_ROWS = 5_000, 500_000
MAX_TURN_ROWS = 25_000
_FEW_SHARDS, _USUAL_SHARDS = 3, 8

# A task emits one sum for all its shards, so above the usual task count each task processes several shards.
_USUAL_TASKS, _MAX_TASK_SHARDS = 12, 8

# If the model state summed over all turns exceeds this size, the driver collects only an epoch's first and last turn.
MAX_FOLLOWED_BYTES = 2**29

# A chunk holds the serialised rows of one shard for one turn.
_CHUNK_SCHEMA = "shard bigint, turn bigint, held_out boolean, content binary"

# Standardised inputs are clipped to this magnitude so that extreme outliers cannot overflow float32.
_MAX_INPUT = 1e6
_PREDICT_BATCH_SIZE = 512


@dataclass(frozen=True, eq=False)
class Perceptron:
    """A network with the weights of its ``best_epoch``. ``curve`` holds each epoch's loss and validation error."""

    encoder: DenseEncoder
    target_mean: float
    target_scale: float
    widths: Sequence[int]
    weights: np.ndarray
    curve: Sequence[tuple[float, float | None]] = ()
    best_epoch: int = 0

    @property
    def best_error(self) -> float | None:
        """The validation error at the best epoch; ``None`` before training or if no rows were held out."""
        return self.curve[self.best_epoch - 1][1] if self.curve else None

    @property
    def rounds_run(self) -> int:
        return len(self.curve)

    @property
    def best_round(self) -> int | None:
        return None if self.best_error is None else self.best_epoch

    def inputs(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's numeric features and one-hot indices. One-hot vectors are only built per mini-batch."""
        numeric = self.encoder.standardised(batch).clip(-_MAX_INPUT, _MAX_INPUT)
        return numeric, indicator_slots(batch, self.encoder.levels)

    def predict(self, batch: pa.RecordBatch) -> np.ndarray:
        # Compute in float64 and round to float32, so that a prediction does not depend on the other rows in the batch.
        (numeric, slots), weights = self.inputs(batch), self.weights.astype(np.float64)
        standardised = np.empty(len(slots))
        for start in range(0, len(slots), _PREDICT_BATCH_SIZE):
            rows = slice(start, start + _PREDICT_BATCH_SIZE)
            standardised[rows] = layers.output(
                weights, self.widths, self.encoder.vectors(numeric[rows], slots[rows])
            )
        return (standardised * self.target_scale + self.target_mean).astype(np.float32)


@dataclass(frozen=True)
class Network:
    """ReLU layers with dropout, fitted to the standardised target with cosine decay of the learning ``rate``.

    Training stops after ``epochs``, or once the validation error on the ``held_out_share`` of the rows has not
    improved for ``patience`` epochs. A share of 0 disables early stopping.
    """

    hidden: tuple[int, ...] = (256, 128)
    dropout: float = 0.1
    loss: str = "huber"
    epochs: int = 80
    patience: int = 10
    batch_size: int = 512
    rate: float = 0.002
    weight_decay: float = 0.0001
    held_out_share: float = HOLDOUT_FRACTION

    def __post_init__(self):
        if self.loss not in layers.LOSSES:
            raise ValueError(f"no loss {self.loss!r}; there are {list(layers.LOSSES)}")
        if self.epochs < 1:
            raise ValueError(f"a network needs at least one epoch, not {self.epochs}")
        if not 0 <= self.dropout < 1:
            raise ValueError(
                f"dropout must be at least 0 and below 1, not {self.dropout}"
            )
        check_held_out_share(self.held_out_share)

    def fit(self, data: TrainingSet) -> BatchScoredModel:
        share, (n_shards, n_turns) = self.held_out_share, _layout(data.rows.count())
        with data.cached(
            f"shards for {share}", lambda: _build_shards(data, share, n_shards, n_turns)
        ) as shards:
            jobs = [
                data.dense_encoders,
                lambda: data.fitted_target(share),
                shards.count,
            ]
            encoders, target, _ = run_concurrently(data.spark, jobs)
            targets = [distribution for (distribution,) in target.distributions]
            initial = [
                self._untrained(e, *t.mean_and_std(), data.seed)
                for e, t in zip(encoders, targets)
            ]
            return BatchScoredModel(
                _Trainer(self, data.splits, data.seed, n_shards, n_turns).run(
                    shards, initial
                )
            )

    def _untrained(
        self, encoder: DenseEncoder, target_mean: float, target_std: float, seed: int
    ) -> Perceptron:
        widths = (len(encoder.elements), *self.hidden, 1)
        weights = layers.initial_weights(widths, np.random.default_rng(seed % 2**64))
        return Perceptron(encoder, target_mean, target_std or 1.0, widths, weights)


@dataclass(frozen=True)
class _Learner:
    """Training state: the ``network``, its optimiser's ``moments`` and ``steps``, and the current epoch's loss."""

    network: Perceptron
    moments: np.ndarray
    steps: float = 0.0
    summed_loss: float = 0.0
    n_rows: int = 0

    def averaged(self, sums: Mapping) -> "_Learner":
        """Return the state after a turn: the average of the task states, weighted by row count."""
        if "n" not in sums:
            return self
        state = sums["state"] / sums["n"]
        steps = sums["steps"] / sums["n"]
        network = replace(self.network, weights=state[0])
        return _Learner(
            network,
            state[1:],
            steps,
            self.summed_loss + sums["loss"],
            self.n_rows + sums["n"],
        )


@dataclass(frozen=True)
class _Trainer:
    settings: Network
    splits: Splits
    seed: int
    n_shards: int
    n_turns: int

    def run(self, shards: DataFrame, initial: Sequence[Perceptron]) -> list[Perceptron]:
        best = list(initial)
        last_turn = self.settings.epochs * self.n_turns
        learners = {
            s: _Learner(net, np.zeros((2, len(net.weights)), np.float32))
            for s, net in enumerate(initial)
        }
        # Unless there are very few shards, sum the task states before they reach the driver.
        n_tasks = _n_tasks(self.n_shards)
        finalise = dict if self.n_shards > _FEW_SHARDS else None
        state_bytes = sum(
            learner.network.weights.nbytes + learner.moments.nbytes
            for learner in learners.values()
        )
        chain_turns = self.n_turns > 2 and state_bytes * last_turn > MAX_FOLLOWED_BYTES
        for turn in range(0, last_turn + 1, self.n_turns if chain_turns else 1):
            epochs_done, chunk = divmod(turn, self.n_turns)
            validate = turn > 0 and chunk == 0
            rows = shards.filter(
                f"held_out AND {validate} OR {_training_chunk_filter(chunk)} AND {turn < last_turn}"
            )
            sums = sum_summaries(
                rows,
                partial(self._take_turn, turn, learners),
                n_tasks,
                SUMMARY_BYTES,
                finalise,
            )
            if validate:
                for split, learner in learners.items():
                    error, n_val = sums.get(split, {}).get("errors", (0, 0))
                    loss = learner.summed_loss / max(learner.n_rows, 1)
                    error = error / n_val if n_val else None
                    best[split] = _record_epoch(
                        best[split],
                        learner.network.weights,
                        loss,
                        error and float(error),
                    )
                active_splits = (
                    s
                    for s in learners
                    if epochs_done - best[s].best_epoch < self.settings.patience
                )
                learners = {
                    split: replace(learners[split], summed_loss=0.0, n_rows=0)
                    for split in active_splits
                }
            if not (learners := _average_learners(learners, sums)):
                break
            if chain_turns and turn < last_turn:
                remaining = range(1, self.n_turns)
                steps = [
                    (
                        shards.filter(_training_chunk_filter(i)),
                        partial(self._take_turn, turn + i),
                    )
                    for i in remaining
                ]
                learners = run_aggregation_steps(
                    learners, steps, _average_learners, n_tasks
                )
        return best

    def _take_turn(
        self,
        turn: int,
        learners: Mapping[int, _Learner],
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict]:
        """Validate every split on the held-out chunks, and train it on each other chunk from the same initial state."""
        for batch in batches:
            for held_out, content in zip(
                batch["held_out"].to_pylist(), batch["content"]
            ):
                chunk = unpack_batch(content)
                for split, learner in learners.items():
                    if not (
                        rows := select_training_rows(chunk, self.splits, split)
                    ).num_rows:
                        continue
                    if held_out:
                        errors = np.abs(
                            learner.network.predict(rows) - rows["y"].to_numpy()
                        )
                        yield {split: {"errors": np.array([errors.sum(), len(errors)])}}
                    else:
                        yield {split: self._local_steps(learner, turn, rows)}

    def _local_steps(self, learner: _Learner, turn: int, rows: pa.RecordBatch) -> dict:
        settings = self.settings
        network = learner.network
        n = rows.num_rows
        learning_rate = (
            settings.rate
            * (1 + math.cos(math.pi * turn / (settings.epochs * self.n_turns)))
            / 2
        )
        rng = np.random.default_rng([self.seed % 2**64, turn, rows["shard"][0].as_py()])
        numeric, slots = network.inputs(rows)
        numeric = numeric.astype(np.float32)
        target = (
            (rows["y"].to_numpy() - network.target_mean) / network.target_scale
        ).astype(np.float32)
        optimiser = layers.AdamW(
            np.vstack([network.weights, learner.moments]),
            learner.steps,
            settings.weight_decay,
        )
        summed_loss = 0.0
        for indices in np.array_split(
            rng.permutation(n), math.ceil(n / settings.batch_size)
        ):
            mini_batch = (
                network.encoder.vectors(numeric[indices], slots[indices]),
                target[indices],
            )
            loss, gradient = layers.loss_and_gradient(
                optimiser.weights,
                network.widths,
                *mini_batch,
                settings.loss,
                settings.dropout,
                rng,
            )
            optimiser.step(gradient, learning_rate)
            summed_loss += loss
        return {
            "n": n,
            "loss": summed_loss,
            "steps": optimiser.steps * n,
            "state": optimiser.state * n,
        }


def _average_learners(
    learners: Mapping[int, _Learner], sums: Mapping[int, Mapping]
) -> dict[int, _Learner]:
    return {
        split: learner.averaged(sums.get(split, {}))
        for split, learner in learners.items()
    }


def _record_epoch(
    best: Perceptron, weights: np.ndarray, loss: float, error: float | None
) -> Perceptron:
    """Extend the learning curve, and keep ``weights`` if they are the best so far or there is no validation data."""
    curve = [*best.curve, (float(loss), error)]
    if best.best_error is None or error < best.best_error - MIN_IMPROVEMENT:
        return replace(best, curve=curve, weights=weights, best_epoch=len(curve))
    return replace(best, curve=curve)


def _layout(n_rows: int) -> tuple[int, int]:
    """Return the number of shards and the number of turns per epoch."""
    n_shards = _USUAL_SHARDS * math.ceil(n_rows / (_USUAL_SHARDS * MAX_SHARD_ROWS))
    n_shards = max(2, min(n_shards, math.ceil(n_rows / MIN_SHARD_ROWS)))
    return n_shards, max(1, math.ceil(n_rows / (n_shards * MAX_TURN_ROWS)))


def _n_tasks(n_shards: int) -> int:
    return math.ceil(
        n_shards / min(math.ceil(n_shards / _USUAL_TASKS), _MAX_TASK_SHARDS)
    )


def _training_chunk_filter(chunk: int) -> str:
    return f"(NOT held_out AND turn = {chunk})"


def _build_shards(
    data: TrainingSet, held_out_share: float, n_shards: int, n_turns: int
) -> DataFrame:
    """Build the chunks of all shards, one partition per task, sorted so that task retries are deterministic."""
    row_hash = f"shiftrightunsigned(xxhash64('shard', {int(data.seed)}L, row_no), 1)"
    keys = (
        f"CAST({row_hash} % {n_shards} AS INT) AS shard",
        f"{row_hash} DIV {n_shards} % {n_turns} AS turn",
    )
    rows = data.with_held_out(held_out_share).selectExpr(
        "row_no", "fold", "held_out", "y", *keys, *input_columns()
    )
    grouped = rows.repartitionById(n_shards, "shard").groupBy(
        "shard", "turn", "held_out"
    )
    n_tasks = _n_tasks(n_shards)
    chunks = grouped.applyInArrow(_pack_chunk, _CHUNK_SCHEMA)
    partitioned = chunks.repartitionById(
        n_tasks, F.expr(f"CAST(shard % {n_tasks} AS INT)")
    )
    return partitioned.sortWithinPartitions("held_out", "turn", "shard")


def _pack_chunk(rows: pa.Table) -> pa.Table:
    key = {name: [rows[name][0].as_py()] for name in ("shard", "turn", "held_out")}
    sorted_rows = rows.sort_by("row_no").drop_columns(["row_no", "turn", "held_out"])
    return pa.table(key | {"content": [packed(with_encoded_inputs(sorted_rows))]})
