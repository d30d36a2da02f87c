"""Passthrough column and row key helpers for the corpus operators.

Operators pack passthrough columns into a single struct so that the caller's column names cannot collide with their own.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.functions.text import identifier
from doortime.operators.joins import hashable_columns, salted_join
from doortime.session import get_shuffle_partitions
from doortime.sources.scratch import stage, stage_and_measure

# A single task can handle a key selected this many times, regardless of its share of the selection.
_SMALL_SELECTION_ROWS = 256


def pack_passthrough(
    df: DataFrame, keep: Sequence[str] | None, **exprs: str
) -> DataFrame:
    """Pack the ``keep`` columns (all if None) into the ``carried`` struct and add a column per named SQL expression."""
    passthrough = F.struct(
        *(F.col(identifier(name)) for name in (df.columns if keep is None else keep))
    )
    return df.select(
        passthrough.alias("carried"),
        *(F.expr(sql).alias(name) for name, sql in exprs.items()),
    )


def unpack_passthrough(df: DataFrame, *output_columns: str) -> DataFrame:
    """Unpack the ``carried`` struct and append ``output_columns``, which replace passthrough columns of the same name."""
    output_names = {name.lower() for name in output_columns}
    passthrough_columns = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in output_names
    ]
    return df.select(
        *(F.col("carried")[name].alias(name) for name in passthrough_columns),
        *output_columns,
    )


def row_key(docs: DataFrame) -> str:
    """Return SQL for a key that identifies rows even if ``doc_id`` is null or not unique. Only duplicates share a key."""
    # xxhash64 skips nulls, so hash a null indicator for each column too.
    hash_inputs = ", ".join(
        f"{name}, {name} IS NULL" for name in hashable_columns(docs)
    )
    return f"struct(doc_id, xxhash64({hash_inputs}) AS digest)"


def fetch_by_row_key(docs: DataFrame, selection_df: DataFrame) -> DataFrame:
    """Join each row of ``selection_df`` to the ``docs`` row with the same ``row_key``, packed as ``carried``.

    Rows are selected on narrow tables, so this is the only step that shuffles the text. Duplicate rows are dropped
    before the shuffle.
    """
    # Scalar keys let the join reuse the deduplication shuffle; a struct key would be cast and shuffled again.
    join_keys = {
        "_id": F.expr("coalesce(row_key.doc_id, 0)"),
        "_digest": F.col("row_key.digest"),
    }
    deduped_df = (
        pack_passthrough(docs, None, row_key=row_key(docs))
        .withColumns(join_keys)
        .drop("row_key")
        .dropDuplicates(list(join_keys))
    )
    return deduped_df.join(selection_df.withColumns(join_keys), list(join_keys)).drop(
        *join_keys
    )


def fetch_by_row_key_salted(docs: DataFrame, selection_df: DataFrame) -> DataFrame:
    """Like ``fetch_by_row_key``, but salt hot keys to spread a skewed ``selection_df`` across tasks."""
    selection_df, stats = stage_and_measure(selection_df, "picks", n="count(*)")
    skew_threshold = max(
        stats["n"] // (4 * get_shuffle_partitions(docs.sparkSession)),
        _SMALL_SELECTION_ROWS,
    )
    hot_keys_df = stage(
        selection_df.groupBy("row_key")
        .agg(F.count("*").alias("n"))
        .filter(f"n > {skew_threshold}"),
        "frequent-picks",
    )
    # Safe to collect: fewer than four keys per shuffle partition can exceed the threshold.
    hot_digests = [
        digest for (digest,) in hot_keys_df.select("row_key.digest").collect()
    ]
    if not hot_digests:
        return fetch_by_row_key(docs, selection_df)
    is_hot_key = F.col("row_key.digest").isin(hot_digests)
    hot_rows_df = stage(
        fetch_by_row_key(
            docs.filter(F.expr(row_key(docs))["digest"].isin(hot_digests)), hot_keys_df
        ),
        "frequent-rows",
    )
    salted_df = salted_join(
        selection_df.filter(is_hot_key), hot_rows_df, "row_key", stats["n"]
    )
    return fetch_by_row_key(docs, selection_df.filter(~is_hot_key)).unionByName(
        salted_df
    )
