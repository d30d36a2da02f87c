"""Feature encoders, fitted before model training, that convert features to dense vectors or bin indices."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doortime.functions import numbers
from doortime.functions.lookup import sorted_position
from doortime.operators.levels import TRAFFIC_CODE
from doortime.operators.profile import Distribution
from doortime.operators.reduction import numeric_array_expr, batch_to_matrix
from doortime.schema import FEATURES, NOMINAL_FEATURES, ORDERED_FEATURES, TRAFFIC

# Maps each feature name to the SQL expression used as model input. Traffic is passed as its ordinal code.
Inputs = Mapping[str, str]
INPUTS: Inputs = {name: TRAFFIC_CODE if name == TRAFFIC else name for name in FEATURES}

Level = str | None
LevelCounts = Sequence[Mapping[Level, int]]

UNKNOWN_TRAFFIC_CODE = -1.0


def input_columns(inputs: Inputs = INPUTS) -> list[str]:
    """Return SQL for the two encoder input columns: ``numbers`` (20 ordered features) and ``levels`` (6 nominal)."""
    levels_expr = (
        f"array({', '.join(inputs[name] for name in NOMINAL_FEATURES)}) AS levels"
    )
    return [numeric_array_expr(inputs[name] for name in ORDERED_FEATURES), levels_expr]


def input_struct(inputs: Inputs = INPUTS) -> Column:
    return F.expr(f"struct({', '.join(input_columns(inputs))})")


def sort_levels(levels: Iterable[Level]) -> list[Level]:
    """Sort levels in code point order, nulls last."""
    return sorted(levels, key=lambda level: (level is None, level))


def with_encoded_inputs(table: pa.Table) -> pa.Table:
    """Convert the inputs to fixed-size lists with dictionary-encoded levels, for cheap repeated filtering and encoding."""
    values = pa.FixedSizeListArray.from_arrays(
        table["numbers"].combine_chunks().flatten(), len(ORDERED_FEATURES)
    )
    levels = pa.FixedSizeListArray.from_arrays(
        _dictionary_encode(table["levels"].combine_chunks()), len(NOMINAL_FEATURES)
    )
    return (
        table.drop_columns(["numbers", "levels"])
        .append_column("numbers", values)
        .append_column("levels", levels)
    )


def level_positions(
    batch: pa.RecordBatch, levels: Sequence[Sequence[Level]]
) -> Iterator[np.ndarray]:
    """For each nominal feature, yield the index of each row's value in its ``levels``, or -1 if unseen."""
    encoded = _dictionary_encode(batch["levels"])
    labels = encoded.dictionary
    codes = encoded.indices.to_numpy().reshape(-1, len(NOMINAL_FEATURES))
    for vocab, row_codes in zip(levels, codes.T):
        yield pc.index_in(labels, value_set=pa.array(vocab, labels.type)).fill_null(
            -1
        ).to_numpy().take(row_codes)


def _dictionary_encode(levels: pa.Array) -> pa.DictionaryArray:
    """Flatten ``levels`` and dictionary-encode the values, giving null its own dictionary entry."""
    values = levels.flatten()
    return (
        values
        if pa.types.is_dictionary(values.type)
        else values.dictionary_encode(null_encoding="encode")
    )


def indicator_slots(
    batch: pa.RecordBatch, levels: Sequence[Sequence[Level]]
) -> np.ndarray:
    """Return the ``[row, nominal feature]`` matrix of one-hot indices into the concatenated ``levels``; -1 if unseen."""
    positions = np.column_stack(list(level_positions(batch, levels))).astype(np.int64)
    return np.where(
        positions < 0, -1, positions + np.cumsum([0, *map(len, levels[:-1])])
    )


@dataclass(frozen=True, eq=False)
class DenseEncoder:
    """Builds dense vectors: the 20 ordered features, imputed and standardised, then the one-hot nominal features."""

    fill: np.ndarray
    mean: np.ndarray
    std: np.ndarray
    levels: Sequence[Sequence[Level]]

    @classmethod
    def learn(
        cls,
        distributions: Sequence[Distribution],
        medians: Sequence[float | None],
        level_counts: LevelCounts,
    ) -> "DenseEncoder":
        fill = [
            UNKNOWN_TRAFFIC_CODE if name == TRAFFIC else m or 0.0
            for name, m in zip(ORDERED_FEATURES, medians)
        ]
        mean, std = np.array(
            [dist.mean_and_std(value) for dist, value in zip(distributions, fill)]
        ).T
        return cls(
            np.array(fill), mean, std, [sort_levels(counts) for counts in level_counts]
        )

    @property
    def scale(self) -> np.ndarray:
        return np.where(self.std > 0, self.std, 1.0)

    @property
    def elements(self) -> list[tuple[str, Level]]:
        """The ``(feature, level)`` pair for each vector element."""
        indicators = [
            (name, level)
            for name, vocab in zip(NOMINAL_FEATURES, self.levels)
            for level in vocab
        ]
        return [(name, None) for name in ORDERED_FEATURES] + indicators

    def standardised(self, batch: pa.RecordBatch) -> np.ndarray:
        """Impute and standardise the ordered features of ``batch``, which form the first 20 vector elements."""
        values = batch_to_matrix(batch, len(self.fill))
        return (np.where(np.isnan(values), self.fill, values) - self.mean) / self.scale

    def vectors(self, standardised: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Assemble dense vectors from ``standardised`` values and ``indicator_slots``; intended for small batches."""
        vectors = np.zeros(
            (len(slots), len(self.fill) + sum(map(len, self.levels))),
            standardised.dtype,
        )
        # An unseen level (-1) writes to the last numeric column, which is overwritten afterwards.
        np.put_along_axis(vectors, len(self.fill) + slots, 1, axis=1)
        vectors[:, : len(self.fill)] = standardised
        return vectors

    def with_vector(self, features_df: DataFrame) -> DataFrame:
        """Add a ``vector`` column with each row's encoded features as an array of doubles."""
        stat_literals = (
            map(numbers.double, stat) for stat in (self.fill, self.mean, self.scale)
        )
        scaled_exprs = (
            f"(coalesce({INPUTS[name]}, {fill}) - {mean}) / {scale}"
            for name, fill, mean, scale in zip(ORDERED_FEATURES, *stat_literals)
        )
        parts = [f"array({', '.join(scaled_exprs)})"]
        positions = {}
        for name, vocab in zip(NOMINAL_FEATURES, self.levels):
            non_null = [level for level in vocab if level is not None]
            pos_col = f"_{name}_position"
            positions[pos_col] = F.expr(
                f"coalesce({sorted_position(non_null, name)}, {len(vocab) if None in vocab else 0})"
            )
            parts += [
                f"array_repeat(0D, {pos_col} - 1)",
                f"array_repeat(1D, least({pos_col}, 1))",
            ]
            parts.append(f"array_repeat(0D, {len(vocab)} - {pos_col})")
        indexed_df = features_df.withColumns(positions)
        return indexed_df.withColumn(
            "vector", F.expr(f"concat({', '.join(parts)})")
        ).drop(*positions)


@dataclass(frozen=True, eq=False)
class Binner:
    """Maps features to bin indices for trees. Each known level has a bin; bin 0 holds missing and unseen values."""

    edges: Sequence[np.ndarray]
    levels: Sequence[Sequence[str]]

    @classmethod
    def learn(
        cls,
        distributions: Sequence[Distribution],
        level_counts: LevelCounts,
        max_bins: int,
    ) -> "Binner":
        levels = [sorted(counts.keys() - {None}) for counts in level_counts]
        return cls([dist.bin_edges(max_bins) for dist in distributions], levels)

    @property
    def widths(self) -> np.ndarray:
        """The number of bins per feature."""
        return np.array(
            [len(edges) + 2 for edges in self.edges]
            + [len(levels) + 1 for levels in self.levels]
        )

    def bins(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the ``[feature, row]`` matrix of bin indices, using the smallest dtype that fits."""
        values = batch_to_matrix(batch, len(self.edges)).T
        ordered = [
            np.where(np.isnan(v), 0, np.searchsorted(edges, v) + 1)
            for v, edges in zip(values, self.edges)
        ]
        nominal = [positions + 1 for positions in level_positions(batch, self.levels)]
        return np.array(ordered + nominal, np.min_scalar_type(self.widths.max() - 1))
