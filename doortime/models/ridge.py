"""Ridge regression on dense vectors, solved exactly for all splits in a single pass over the rows.

Splits differ in their imputation values, scales and levels, but each split's feature vector is a linear function of one
common vector: 1, the ordered features with nulls as 0, their null flags, the target, and an indicator for every level.
Tasks accumulate the Gram matrix of that vector per fold, from which the normal equations of any split are derived.
The indicator entries are sparse: only the levels and level pairs that occur in a fold are stored.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from doortime.functions import numbers
from doortime.functions.hints import without_codegen
from doortime.functions.lookup import sorted_position
from doortime.models.encoders import (
    DenseEncoder,
    Inputs,
    Level,
    sort_levels,
    indicator_slots,
    input_columns,
)
from doortime.models.fitting import TrainingSet
from doortime.operators.reduction import SparseSums, add, batch_to_matrix, sum_summaries
from doortime.schema import NOMINAL_FEATURES, ORDERED_FEATURES
from doortime.session import run_concurrently

# The equations for the numeric features and the most frequent levels, up to this many in total, are solved directly.
MAX_DIRECT_UNKNOWNS = 512

_N_ORDERED = len(ORDERED_FEATURES)
_VALUE_INDICES = np.arange(1, 1 + _N_ORDERED)
_NULL_FLAG_INDICES = _VALUE_INDICES + _N_ORDERED
_N_NUMERIC_SLOTS = 2 + 2 * _N_ORDERED
_FEATURE_PAIRS = np.triu_indices(len(NOMINAL_FEATURES), 1)


@dataclass(frozen=True, eq=False)
class LinearModel:
    """Predicts ``intercept`` plus the dot product of ``weights`` and the feature vector from ``encoder``."""

    encoder: DenseEncoder
    intercept: float
    weights: np.ndarray


@dataclass(frozen=True, eq=False)
class FittedRidge:
    members: Sequence[LinearModel]

    def prediction(self, member: str, inputs: Inputs) -> Column:
        """Build the prediction as a plain SQL sum, with the feature encoding folded into the coefficients."""

        def select_for_member(values: Sequence[float]) -> str:
            return f"get({numbers.double_array_literal(values)}, {member})"

        models = self.members
        slopes = np.array(
            [model.weights[:_N_ORDERED] / model.encoder.scale for model in models]
        )
        null_terms = slopes * [model.encoder.fill for model in models]
        intercepts = [
            model.intercept - slope @ model.encoder.mean
            for model, slope in zip(models, slopes)
        ]
        terms = [without_codegen(select_for_member(intercepts))]
        for name, slope, null_term in zip(ORDERED_FEATURES, slopes.T, null_terms.T):
            terms.append(
                f"coalesce({inputs[name]} * {select_for_member(slope)}, {select_for_member(null_term)})"
            )
        coef_maps = [
            dict(zip(model.encoder.elements, model.weights)) for model in models
        ]
        for name, levels in zip(
            NOMINAL_FEATURES, _merge_levels(model.encoder.levels for model in models)
        ):
            # Each member has one effect for unseen levels, one per known level and one for null, in that order.
            known = [level for level in levels if level is not None]
            effects = [
                [0.0, *(coefs.get((name, level), 0.0) for level in (*known, None))]
                for coefs in coef_maps
            ]
            level_index = sorted_position(known, inputs[name])
            position = f"{member} * {len(known) + 2} + coalesce({level_index}, {len(known) + 1})"
            terms.append(
                f"get({numbers.double_array_literal(np.ravel(effects))}, {position})"
            )
        return F.expr(" + ".join(terms))


@dataclass(frozen=True)
class Ridge:
    """Minimises the sum of squared errors plus an L2 ``penalty`` on the weights. The intercept is not penalised."""

    penalty: float = 1.0

    def __post_init__(self):
        if self.penalty <= 0:
            raise ValueError(f"the penalty must be positive, not {self.penalty}")

    def fit(self, data: TrainingSet) -> FittedRidge:
        encoders, (origin, levels, per_fold) = run_concurrently(
            data.spark, [data.dense_encoders, lambda: _compute_gram_matrices(data)]
        )
        models = []
        for encoder, folds in zip(encoders, data.splits):
            if sums := reduce(
                add, (per_fold.get(fold, {}) for fold in sorted(folds)), {}
            ):
                models.append(
                    self._solve(
                        encoder,
                        _numeric_transform_matrix(encoder, origin),
                        sums,
                        sum(map(len, levels)),
                    )
                )
            else:
                models.append(LinearModel(encoder, 0.0, np.zeros(_N_ORDERED)))
        return FittedRidge(models)

    def _solve(
        self,
        encoder: DenseEncoder,
        transform: np.ndarray,
        sums: dict,
        n_common_slots: int,
    ) -> LinearModel:
        """Solve the centred normal equations. The levels in ``sums`` must match those of ``encoder``."""
        slots, pairs = sums["levels"].keys, sums["pairs"]
        # Cross-products of (1, numeric features, y, indicators) with (1, numeric features, y).
        products = (
            np.vstack([transform @ sums["numbers"], sums["levels"].values])
            @ transform.T
        )
        n_rows = products[0, 0]
        mean_y = products[0, -1] / products[0, 0]
        feature_products = np.delete(products, [0, 1 + _N_ORDERED], axis=0)
        totals = feature_products[:, 0]
        xtx_numeric = feature_products[:, 1:-1]
        xty = feature_products[:, -1]

        # The lower triangle of the feature Gram matrix, including the diagonal, in COO (row, column, value) format.
        row, column = np.tril_indices(len(totals), m=_N_ORDERED)
        indicators = np.arange(_N_ORDERED, len(totals))
        pair_col, pair_row = (
            _N_ORDERED + np.searchsorted(slots, s)
            for s in np.divmod(pairs.keys, n_common_slots)
        )
        entries = zip(
            (row, column, xtx_numeric[row, column]),
            (indicators, indicators, totals[indicators]),
            (pair_row, pair_col, pairs.values),
        )
        weights = _solve_centred(
            *map(np.concatenate, entries),
            totals,
            n_rows,
            self.penalty,
            xty - totals * mean_y,
        )
        return LinearModel(encoder, float(mean_y - totals @ weights / n_rows), weights)


def _solve_centred(
    row: np.ndarray,
    column: np.ndarray,
    value: np.ndarray,
    totals: np.ndarray,
    n_rows: float,
    penalty: float,
    rhs: np.ndarray,
) -> np.ndarray:
    """Solve ``(gram - outer(totals, totals) / n_rows + penalty * I) @ weights = rhs`` for a sparse Gram matrix."""
    size, is_diagonal = len(totals), row == column
    diagonal = (
        np.bincount(row[is_diagonal], value[is_diagonal], size)
        - totals**2 / n_rows
        + penalty
    )
    block_indices = np.sort(np.argsort(-diagonal, kind="stable")[:MAX_DIRECT_UNKNOWNS])
    in_block = np.isin(row, block_indices) & np.isin(column, block_indices)
    block_row = np.searchsorted(block_indices, row[in_block])
    block_col = np.searchsorted(block_indices, column[in_block])
    block = np.zeros((len(block_indices),) * 2)
    block[block_row, block_col] = block[block_col, block_row] = value[in_block]
    block += penalty * np.eye(len(block_indices)) - np.outer(
        totals[block_indices], totals[block_indices] / n_rows
    )
    if len(block_indices) == size:
        return np.linalg.solve(block, rhs)
    block_inverse = np.linalg.inv(block)
    off_diagonal = value * ~is_diagonal

    def matvec(vector: np.ndarray) -> np.ndarray:
        product = np.bincount(row, value * vector[column], size) + np.bincount(
            column, off_diagonal * vector[row], size
        )
        return product - totals * (totals @ vector / n_rows) + penalty * vector

    def precondition(vector: np.ndarray) -> np.ndarray:
        solution = vector / diagonal
        solution[block_indices] = block_inverse @ vector[block_indices]
        return solution

    return _conjugate_gradients(matvec, precondition, rhs)


def _conjugate_gradients(
    matvec: Callable, precondition: Callable, rhs: np.ndarray
) -> np.ndarray:
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = precondition(rhs)
    initial_error = error = residual @ direction
    while error > 1e-30 * initial_error:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = precondition(residual)
        previous_error = error
        error = residual @ preconditioned
        direction = preconditioned + error / previous_error * direction
    return solution


def _merge_levels(per_split: Iterable[Sequence[Iterable[Level]]]) -> list[list[Level]]:
    return [
        sort_levels(set().union(*feature_levels)) for feature_levels in zip(*per_split)
    ]


def _compute_gram_matrices(
    data: TrainingSet,
) -> tuple[np.ndarray, list[list[Level]], dict[int, dict]]:
    """Return the origin and levels of the common vector, and its Gram matrix per fold."""
    # Any origin gives the same models; one near the median avoids catastrophic cancellation in the products.
    distributions = data.profile().distributions[-1]
    origin = np.array(
        [dist.middle_spans()[0].low if dist.n else 0.0 for dist in distributions]
    )
    levels = _merge_levels(data.level_counts())
    rows = data.rows.selectExpr("fold", "y", *input_columns())
    n_bytes = (
        16
        * len(data.folds)
        * _N_NUMERIC_SLOTS
        * (_N_NUMERIC_SLOTS + sum(map(len, levels)))
    )
    return (
        origin,
        levels,
        sum_summaries(
            rows, partial(_outer_products, origin, levels), summary_bytes=n_bytes
        ),
    )


def _outer_products(
    origin: np.ndarray,
    levels: Sequence[Sequence[Level]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    n_slots = sum(map(len, levels))
    for batch in batches:
        values = batch_to_matrix(batch, _N_ORDERED) - origin
        is_null = np.isnan(values)
        folds = batch["fold"].to_numpy()
        slots = indicator_slots(batch, levels)
        common = np.column_stack(
            [
                np.ones(len(folds)),
                np.where(is_null, 0, values),
                is_null,
                batch["y"].to_numpy(),
            ]
        )
        for fold in np.unique(folds):
            fold_rows, fold_slots = common[folds == fold], slots[folds == fold]
            pairs = (
                fold_slots[:, _FEATURE_PAIRS[0]] * n_slots
                + fold_slots[:, _FEATURE_PAIRS[1]]
            )
            sums = {
                "numbers": fold_rows.T @ fold_rows,
                "levels": reduce(
                    add, (SparseSums.of(slot, fold_rows) for slot in fold_slots.T)
                ),
                "pairs": SparseSums(*np.unique(pairs, return_counts=True)),
            }
            yield {int(fold): sums}


def _numeric_transform_matrix(encoder: DenseEncoder, origin: np.ndarray) -> np.ndarray:
    """Build the matrix mapping the common vector's numeric part to (1, numeric features of ``encoder``, target)."""
    transform = np.zeros((_N_ORDERED + 2, _N_NUMERIC_SLOTS))
    transform[0, 0] = transform[-1, -1] = 1
    inverse_scale = (encoder.std > 0) / encoder.scale
    transform[_VALUE_INDICES, 0] = (origin - encoder.mean) * inverse_scale
    transform[_VALUE_INDICES, _VALUE_INDICES] = inverse_scale
    transform[_VALUE_INDICES, _NULL_FLAG_INDICES] = (
        encoder.fill - origin
    ) * inverse_scale
    return transform
