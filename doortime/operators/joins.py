"""Join and merge helpers that handle data skew from hot keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from doortime.functions.text import identifier
from doortime.session import get_shuffle_partitions, estimate_num_partitions
from doortime.sources.scratch import stage_and_measure

MAX_BROADCAST_BYTES = 32 * 2**20


def row_bytes(df: DataFrame) -> str:
    """Return a SQL expression for a row's in-memory size. Supports numbers, strings, and numeric arrays and structs."""
    size_terms = [f"{8 + 8 * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            size_terms.append(f"coalesce(octet_length({field.name}) + 8, 0)")
        elif isinstance(field.dataType, ArrayType):
            size_terms.append(f"coalesce(8 * array_size({field.name}) + 16, 0)")
        elif isinstance(field.dataType, StructType):
            size_terms.append(str(8 + 8 * len(field.dataType)))
    return " + ".join(size_terms)


def hashable_columns(df: DataFrame) -> list[str]:
    """Return the quoted names of the columns whose type contains no map or variant."""
    return [
        identifier(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]


def stage_with_size(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialise ``df`` and return it with its in-memory size in bytes, as required by ``join_key_aggregates``."""
    staged_df, stats = stage_and_measure(df, label, size=f"sum({row_bytes(df)})")
    return staged_df, stats["size"] or 0


def join_key_aggregates(
    rows: DataFrame, agg_df: DataFrame, key: str, size_bytes: int
) -> DataFrame:
    """Left-join per-key aggregates back onto the rows they were computed from.

    ``agg_df`` has one row per ``key`` value, with that key's row count in ``n``, and should be cheap to rescan.
    It is broadcast if ``size_bytes`` is within ``MAX_BROADCAST_BYTES``. Otherwise the join is salted.
    """
    if size_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(agg_df.drop("n")), key, "left")
    return salted_join(rows, agg_df, key, agg_df.agg(F.sum("n")).first()[0])


def salted_join(
    rows: DataFrame,
    agg_df: DataFrame,
    key: str,
    n_rows: int | None,
    hint: str = "merge",
) -> DataFrame:
    """Salted shuffle variant of ``join_key_aggregates``; ``n_rows`` must be at least the sum of ``n``.

    Rows with a hot key are salted by a hash of all their hashable columns, with the number of salts proportional to
    the key's row count. ``hint`` is the join strategy hint.
    """
    n_partitions = estimate_num_partitions(rows.sparkSession, n_rows)
    rows_per_salt = max((n_rows or 0) / (4 * n_partitions), 1)
    salt_counts_df = agg_df.withColumn(
        "_ways", F.ceil(F.col("n") / rows_per_salt)
    ).drop("n")
    # Fewer than 4 * n_partitions keys can exceed rows_per_salt, which bounds the size of this broadcast.
    hot_keys_df = F.broadcast(salt_counts_df.filter("_ways > 1").select(key, "_ways"))
    n_salts = F.expr(f"coalesce(_ways, IF({key} IS NULL, {4 * n_partitions}, 1))")
    salted_df = rows.join(hot_keys_df, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*hashable_columns(rows)), n_salts)
    )
    replicated_df = salt_counts_df.withColumn(
        "_salt", F.expr("explode(sequence(0, greatest(_ways, 1) - 1))")
    )
    if n_partitions > get_shuffle_partitions(rows.sparkSession):
        salted_df, replicated_df = (
            df.repartition(n_partitions, key, "_salt")
            for df in (salted_df, replicated_df)
        )
    return (
        salted_df.drop("_ways")
        .join(replicated_df.drop("_ways").hint(hint), [key, "_salt"], "left")
        .drop("_salt")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match each other as they do in ``groupBy``."""
    renamed_df = right.withColumnsRenamed({key: f"_right_{key}" for key in keys})
    condition = F.expr(" AND ".join(f"{key} <=> _right_{key}" for key in keys))
    return left.join(renamed_df, condition, how).drop(
        *(f"_right_{key}" for key in keys)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(
    summaries: Sequence[DataFrame], keys: Sequence[str] = ()
) -> DataFrame:
    """Merge the columns of aggregates that each have one row per ``keys``. Supports null keys and empty ``keys``."""
    union_df = union_all(summaries)
    return union_df.groupBy(*keys).agg(
        *(F.expr(f"max({c}) AS {c}") for c in union_df.columns if c not in keys)
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], newest_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``newest_by``. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest_df = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*newest_by)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(rows.columns)
