"""Train/test and cross-validation splits for labelled orders.

Random splits are based on a seeded hash of a key. They are independent of the physical data layout, deterministic
across task retries, and do not shuffle the input rows.
"""

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from doortime.functions import text

# Default fraction of a model's training rows reserved for early stopping.
HOLDOUT_FRACTION = 0.1

# Group key for courier-grouped folds: the raw id, only trimmed. 'NaN' and '' are treated as ordinary ids.
COURIER_ID_EXPR = text.trim_or_empty("delivery_person_id")

_BUCKET_BITS = 14

Splits = Sequence[Collection[int]]


@dataclass(frozen=True, eq=False)
class Division:
    """A DataFrame ``rows`` with an integer ``fold`` column, and the training folds of each split.

    The model that predicts fold ``k`` is trained on the folds ``splits[k]``. Rows with a negative fold are used only
    for training, and rows with a null fold are excluded. ``splits`` is empty if there are too few rows.
    """

    rows: DataFrame
    splits: Splits

    @property
    def predicted_rows(self) -> DataFrame:
        return self.rows.filter(f"fold >= 0 AND fold < {len(self.splits)}")

    def part(self, first: int, n_splits: int) -> "Division":
        """Return a ``Division`` of the ``n_splits`` splits starting at ``first``, with folds renumbered from 0.

        Other folds that belong to the same training sets are merged, which keeps the number of folds small
        regardless of how many the original has.
        """
        splits = self.splits[first : first + n_splits]
        fold_by_membership: dict[tuple[bool, ...], int] = {}
        fold_mapping = {
            fold: fold - first for fold in range(first, first + len(splits))
        }
        for fold in sorted(set().union(*splits) - fold_mapping.keys()):
            fold_mapping[fold] = fold_by_membership.setdefault(
                tuple(fold in split for split in splits), -1 - len(fold_by_membership)
            )
        min_fold = min(fold_mapping)
        lookup_sql = ", ".join(
            str(fold_mapping.get(fold, "NULL"))
            for fold in range(min_fold, max(fold_mapping) + 1)
        )
        rows = self.rows.withColumn(
            "fold", F.expr(f"get(array({lookup_sql}), fold - ({min_fold}))")
        )
        return Division(
            rows, [{fold_mapping[fold] for fold in split} for split in splits]
        )


@dataclass(frozen=True)
class _TrainingFolds(Collection[int]):
    """All folds in ``range(n_folds)`` except ``left_out``."""

    n_folds: int
    left_out: int

    def __contains__(self, fold: object) -> bool:
        return fold != self.left_out and fold in range(self.n_folds)

    def __iter__(self) -> Iterator[int]:
        return (fold for fold in range(self.n_folds) if fold != self.left_out)

    def __len__(self) -> int:
        return self.n_folds - 1


def split_k_fold(
    rows: DataFrame, n_folds: int = 5, seed: int = 0, key: str = "row_no"
) -> Division:
    """Create random k-fold splits. Fold sizes differ by at most one row."""
    return _assign_random_folds(rows, rows, key, n_folds, seed)


def split_group_k_fold(
    rows: DataFrame, group_col: str, n_folds: int = 5, seed: int = 0
) -> Division:
    """Create random k-fold splits that keep each group in one fold. Group counts per fold differ by at most one."""
    return _assign_random_folds(
        rows, rows.select(group_col).distinct(), group_col, n_folds, seed
    )


def split_predefined_folds(rows: DataFrame, fold: str, n_folds: int) -> Division:
    """Create k-fold splits from the zero-based SQL expression ``fold``. There are no splits if any fold is empty."""
    folds_df = rows.selectExpr("*", f"CAST({fold} AS INT) AS fold")
    n_non_empty = (
        folds_df.filter(f"fold >= 0 AND fold < {n_folds}")
        .select("fold")
        .distinct()
        .count()
    )
    return Division(
        folds_df, _build_k_fold_splits(n_folds) if n_non_empty == n_folds else []
    )


def holdout(rows: DataFrame, seed: int = 0, key: str = "row_no") -> Division:
    """Create a single split with a random 20% of the rows, rounded up, as the test set.

    10% of the remaining rows are flagged ``held_out`` for early stopping. The ``role`` column labels the three
    subsets 'holdout', 'validation' and 'fit'.
    """

    def get_sizes(n: int) -> list[int]:
        n_holdout = (n + 4) // 5
        return [n_holdout, _holdout_size(n - n_holdout, HOLDOUT_FRACTION)]

    partition_expr, n_rows = partition_by_hash(
        rows, f"xxhash64('holdout', {int(seed)}L, {key})", get_sizes
    )
    split_df = rows.selectExpr(
        "*", f"array('holdout', 'validation', 'fit')[{partition_expr}] AS role"
    )
    split_df = split_df.selectExpr(
        "*", "IF(role = 'holdout', 0, -1) AS fold", "role = 'validation' AS held_out"
    )
    return Division(split_df, [{-1}] if n_rows >= 5 else [])


def split_train_only(rows: DataFrame, min_rows: int = 1) -> Division:
    """Create a single split that trains on all rows and has no test set, if there are at least ``min_rows`` rows."""
    return Division(
        rows.withColumn("fold", F.lit(-1)),
        [{-1}] if len(rows.select().take(min_rows)) == min_rows else [],
    )


def split_leave_one_group_out(rows: DataFrame, group_col: str) -> Division:
    """Create one split per group, trained on all other groups. Adds ``n_train``, the split's training row count."""
    return _assign_folds_by_value(
        rows,
        group_col,
        lambda n_values: _build_k_fold_splits(n_values) if n_values > 1 else [],
    )


def split_expanding_window(rows: DataFrame, period_col: str) -> Division:
    """Create one split per period after the first, trained on all earlier periods.

    Adds ``n_train``, the split's training row count.
    """
    return _assign_folds_by_value(
        rows,
        period_col,
        lambda n_values: [range(-1, fold) for fold in range(n_values - 1)],
        first_fold=-1,
    )


def build_holdout_condition(
    rows: DataFrame,
    fraction: float = HOLDOUT_FRACTION,
    seed: int = 0,
    key: str = "row_no",
) -> str:
    """Return a SQL predicate matching a random ``fraction`` of the rows, or no rows if that is less than one row."""
    partition_expr, _ = partition_by_hash(
        rows,
        f"xxhash64('tenth', {int(seed)}L, {key})",
        lambda n: [_holdout_size(n, fraction)],
    )
    return f"{partition_expr} = 0"


def partition_by_hash(
    rows: DataFrame, hash_expr: str, get_sizes: Callable[[int], Sequence[int]]
) -> tuple[str, int]:
    """Assign rows to logical partitions of exact sizes, in the order of the 64-bit hash ``hash_expr``.

    ``get_sizes`` maps the row count to the size of every partition except the last. Returns a SQL expression for
    the partition index, and the row count.

    Uses radix selection to avoid sorting the rows. A histogram of the leading hash bits locates the bucket that
    contains each boundary, and those buckets are refined with more bits until the boundary hash is known. Five
    folds take two passes for up to 60 million rows, and four for a trillion.
    """
    hashes_df = rows.selectExpr(f"{hash_expr} AS draw")
    shift = 64 - _BUCKET_BITS
    buckets, counts = _count_hash_buckets(hashes_df, shift)
    n_rows = int(counts.sum())
    boundaries = np.array(
        [position for position in np.cumsum(get_sizes(n_rows)) if position < n_rows],
        np.int64,
    )
    if not len(boundaries):
        return "0", n_rows
    while True:
        cumulative_counts = np.cumsum(counts)
        bucket_indices = np.searchsorted(cumulative_counts, boundaries, side="right")
        if shift == 0:
            return (
                f"({' + '.join(f'CAST({hash_expr} >= {threshold}L AS INT)' for threshold in buckets[bucket_indices])})",
                n_rows,
            )
        unique_indices, inverse_indices = np.unique(bucket_indices, return_inverse=True)
        hashes_df = hashes_df.filter(
            F.shiftright("draw", shift).isin(buckets[unique_indices].tolist())
        )
        boundaries += (
            np.cumsum(counts[unique_indices])[inverse_indices]
            - cumulative_counts[bucket_indices]
        )
        extra_bits = (
            shift
            if counts[unique_indices].sum() <= 2**_BUCKET_BITS
            else max(_BUCKET_BITS - len(unique_indices).bit_length(), 1)
        )
        shift = max(shift - extra_bits, 0)
        buckets, counts = _count_hash_buckets(hashes_df, shift)


def _count_hash_buckets(
    hashes_df: DataFrame, shift: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bucket the hashes by dropping their lowest ``shift`` bits, and return the sorted buckets and their counts."""
    histogram = (
        hashes_df.groupBy(F.shiftright("draw", shift).alias("bucket"))
        .count()
        .toArrow()
        .sort_by("bucket")
    )
    return histogram["bucket"].to_numpy(), histogram["count"].to_numpy()


def _assign_random_folds(
    rows: DataFrame, keys_df: DataFrame, key: str, n_folds: int, seed: int
) -> Division:
    if n_folds < 2:
        raise ValueError(f"cross-validation needs two or more folds, not {n_folds}")

    def get_sizes(n: int) -> list[int]:
        return [n // n_folds + (fold < n % n_folds) for fold in range(n_folds - 1)]

    fold_expr, n_keys = partition_by_hash(
        keys_df, f"xxhash64('fold', {int(seed)}L, {key})", get_sizes
    )
    return Division(
        rows.selectExpr("*", f"{fold_expr} AS fold"),
        _build_k_fold_splits(n_folds) if n_keys >= n_folds else [],
    )


def _assign_folds_by_value(
    rows: DataFrame,
    column: str,
    build_splits: Callable[[int], Splits],
    first_fold: int = 0,
) -> Division:
    """Assign one fold to each distinct non-null value of ``column``, in ascending order."""
    counts_df = (
        rows.filter(f"{column} IS NOT NULL")
        .groupBy(column)
        .count()
        .selectExpr("*", f"string({column}) AS text")
    )
    value_counts = counts_df.toArrow().sort_by(column)
    fold_sizes = dict(enumerate(value_counts["count"].to_pylist(), first_fold))
    splits = build_splits(len(fold_sizes))
    values_array = F.expr(
        f"array({text.string_literals(value_counts['text'].to_pylist())})"
    ).cast(ArrayType(rows.schema[column].dataType))
    fold = F.array_position(values_array, F.col(column)).cast("int") + (first_fold - 1)
    n_train = F.lit(
        [sum(fold_sizes[train_fold] for train_fold in split) for split in splits]
    ).cast("array<bigint>")
    return Division(
        rows.withColumn("fold", fold).withColumn("n_train", F.get(n_train, "fold")),
        splits,
    )


def _build_k_fold_splits(n_folds: int) -> Splits:
    return [_TrainingFolds(n_folds, fold) for fold in range(n_folds)]


def _holdout_size(n: int, fraction: float) -> int:
    exact_size = round(n * fraction, 6)
    return min(math.floor(exact_size + 0.5), n - 1) if exact_size >= 1 else 0
