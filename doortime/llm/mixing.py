"""Mix corpus sources according to target weights using only Spark SQL.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and split into blocks
with a fixed word count. The output is a sequence of slots, one per block. Slot t maps to t times the golden ratio,
wrapped around the cumulative targets, and takes the next block from the source whose range contains that point. This
low-discrepancy sequence keeps every contiguous range of the mix, not just the total, close to the target proportions.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.functions.text import literal
from doortime.functions.windows import over_clause
from doortime.llm.expressions import hash_range_bucket, indices, let, split_words
from doortime.llm.rows import (
    fetch_by_row_key,
    fetch_by_row_key_salted,
    unpack_passthrough,
    row_key,
)
from doortime.operators.joins import join_key_aggregates, stage_with_size
from doortime.operators.ranking import with_row_number
from doortime.session import get_shuffle_partitions
from doortime.sources.scratch import stage, stage_and_measure

Weights = Mapping[str | None, float] | Sequence[float]

_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
# Non-null join key for sources. Sorts by code point, with the null source last.
_SOURCE_KEY = "coalesce(concat('+', source), '~')"


@dataclass(frozen=True)
class MixPlan:
    """An assignment of document spans to the blocks of a mix.

    ``rows`` has one row per document, with its ``size`` and its source's ``source_size`` and ``target``. Each row of
    ``spans`` places ``n_words`` of a document, starting at ``first_word``, at word offset ``position`` of the block in
    ``slot``. ``has_copies`` is true if the input has duplicates on id, source and text.
    """

    docs: DataFrame
    rows: DataFrame
    spans: DataFrame
    n_slots: int
    has_copies: bool

    def usage(self) -> DataFrame:
        """Return one row per document, where ``taken`` counts its words in the mix, including repeats."""
        doc_usage = self.spans.groupBy("serial").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self.rows.join(doc_usage, "serial", "left").selectExpr(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0L) AS taken",
            "source",
            "first_slot",
        )

    def documents(self) -> DataFrame:
        """Return full rows of ``docs`` in mix order, once per epoch in which their first word is sampled."""
        n_partitions = get_shuffle_partitions(self.docs.sparkSession)
        sampled = self._fetch(
            self.spans.filter("first_word = 0").select("row_key", "slot", "position")
        )
        partition_id = F.expr(
            f"CAST(slot * {n_partitions} DIV {max(self.n_slots, 1)} AS INT)"
        )
        return unpack_passthrough(
            sampled.repartitionById(n_partitions, partition_id).sortWithinPartitions(
                "slot", "position"
            )
        )

    def blocks(self) -> DataFrame:
        """Return ``slot``, ``source``, ``n_words`` and ``text`` for each block.

        The text has one line per document, with words separated by single spaces.
        """
        span = F.struct("slot", "position", "first_word", "n_words")
        per_document = self._fetch(
            self.spans.groupBy("row_key", "serial").agg(
                F.collect_list(span).alias("spans")
            )
        )
        line = "concat_ws(' ', slice(_words, CAST(_span.first_word + 1 AS INT), CAST(_span.n_words AS INT))) AS line"
        span_lines = f"transform(spans, _span -> struct(_span.slot, _span.position, _span.n_words, {line}))"
        lines = per_document.selectExpr(
            "carried.source",
            f"inline({let('_words', split_words('carried.text'), span_lines)})",
        )
        text = r"concat_ws('\n', sort_array(collect_list(struct(position, line))).line) AS text"
        return lines.groupBy("slot", "source").agg(
            F.sum("n_words").alias("n_words"), F.expr(text)
        )

    def _fetch(self, keys_df: DataFrame) -> DataFrame:
        return (
            fetch_by_row_key_salted(self.docs, keys_df)
            if self.has_copies
            else fetch_by_row_key(self.docs, keys_df)
        )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1,
    max_epochs: float = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``volume`` times the word count of ``docs``, which must have ``doc_id``, ``source`` and ``text``.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence assigned round-robin
    to the sources in code point order. Each target is capped at ``max_epochs`` times the source's size, and the excess
    is redistributed to the other sources by weight. Each source contributes its target rounded to the nearest word;
    only its last block may be partial.

    Null is treated as a separate source and sorts last. Null or empty text is never sampled, and long text spans
    multiple blocks. Duplicate rows and rows with a null or non-unique id count as separate documents and are shuffled
    independently; rows with the same id, source and text are interchangeable. Empty input gives an empty mix. Extra
    columns may have any name and are only passed through by ``MixPlan.documents``.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not weight_values
        or min(*weight_values, volume, max_epochs) < 0
        or block_words < 1
    ):
        raise ValueError(
            "a mix needs weights, nothing negative, and blocks of at least one word"
        )
    doc_sizes = docs.selectExpr(
        f"{row_key(docs)} AS row_key",
        "source",
        f"{_SOURCE_KEY} AS source_key",
        f"CAST(size({split_words('text')}) AS BIGINT) AS size",
        f"xxhash64(doc_id, {_SOURCE_KEY}, text) AS content",
        "monotonically_increasing_id() AS serial",
    )
    doc_sizes = stage(doc_sizes, "sizes")
    n_buckets = 4 * get_shuffle_partitions(docs.sparkSession)
    has_duplicates = (
        not doc_sizes.groupBy("content").count().filter("count > 1").isEmpty()
    )
    doc_sizes = (
        _add_copy_index(doc_sizes, n_buckets)
        if has_duplicates
        else doc_sizes.selectExpr("*", "0L AS copy")
    )

    sources = _allocate_targets(
        _assign_source_weights(doc_sizes, weights), volume, max_epochs
    ).selectExpr(
        "source_key",
        "n",
        "source_size",
        "target",
        "CAST(round(target) AS BIGINT) AS quota",
    )
    sources = sources.withColumn(
        "n_blocks", F.expr(f"(quota + {block_words - 1}) DIV {block_words}")
    )
    sources = _with_prefix_sum(
        sources,
        "n_blocks",
        [],
        hash_range_bucket("xxhash64(source_key)", n_buckets),
        ["source_key"],
    )
    sources, size_bytes = stage_with_size(
        sources.withColumnRenamed("before", "first_block"), "sources"
    )
    n_slots = sources.agg(F.sum("n_blocks")).first()[0] or 0

    doc_stats = join_key_aggregates(doc_sizes, sources, "source_key", size_bytes)
    spans = _split_into_blocks(doc_stats, block_words, seed, n_buckets).join(
        _schedule_blocks(sources, n_slots, n_buckets), "block"
    )
    return MixPlan(docs, doc_stats, spans.drop("block"), n_slots, has_duplicates)


def _add_copy_index(doc_sizes: DataFrame, n_buckets: int) -> DataFrame:
    """Add ``copy``, a zero-based index within each ``content`` hash, so duplicates get distinct shuffle keys."""
    numbered = _with_prefix_sum(
        doc_sizes,
        "1",
        ["content"],
        hash_range_bucket("xxhash64(serial)", n_buckets),
        ["serial"],
    )
    return stage(numbered.withColumnRenamed("before", "copy"), "numbered-copies")


def _assign_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    sources = doc_sizes.groupBy("source_key", "source").agg(
        F.count("*").alias("n"), F.sum("size").alias("source_size")
    )
    sources, metrics = stage_and_measure(sources, "source-sizes", n_sources="count(*)")
    if isinstance(weights, Mapping):
        weight_by_literal = {
            "NULL" if name is None else literal(name): float(weight)
            for name, weight in weights.items()
        }
        cases = " ".join(
            f"WHEN source <=> {name} THEN {weight}D"
            for name, weight in weight_by_literal.items()
        )
        return sources.withColumn("weight", F.expr(f"CASE {cases} ELSE 0D END"))
    round_robin_weight = f"array({', '.join(f'{float(weight)}D' for weight in weights)})[int((place - 1) % {len(weights)})]"
    return with_row_number(
        sources, ["source_key"], n_rows=metrics["n_sources"]
    ).withColumn("weight", F.expr(round_robin_weight))


def _allocate_targets(
    sources: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until uncapped sources cover the remainder."""
    cap = f"{float(max_epochs)}D * source_size"
    words_per_weight = 0.0
    while True:
        is_capped = f"{cap} <= {words_per_weight}D * weight"
        remaining = f"{float(volume)}D * sum(source_size) - {float(max_epochs)}D * sum(IF({is_capped}, source_size, 0))"
        next_words_per_weight = sources.selectExpr(
            f"try_divide({remaining}, sum(IF({is_capped}, 0, weight)))"
        ).first()[0]
        if (
            next_words_per_weight is None
            or next_words_per_weight <= words_per_weight * (1 + 1e-12)
        ):
            return sources.withColumn(
                "target", F.expr(f"least({cap}, {words_per_weight}D * weight)")
            )
        words_per_weight = next_words_per_weight


def _split_into_blocks(
    doc_stats: DataFrame, block_words: int, seed: int, n_buckets: int
) -> DataFrame:
    """Split each source's documents into spans at block boundaries, reshuffling for every epoch."""
    epochs = doc_stats.filter("size > 0").withColumn(
        "epoch", F.expr(f"explode({indices('ceil(quota / source_size)')})")
    )
    shuffled = epochs.withColumn(
        "lot", F.expr(f"xxhash64({seed}, epoch, content, copy)")
    )
    order_by = ["lot", "content", "copy"]
    with_offsets = _with_prefix_sum(
        shuffled,
        "size",
        ["first_block", "epoch"],
        hash_range_bucket("lot", n_buckets),
        order_by,
    )
    sampled = with_offsets.withColumn(
        "start", F.expr("epoch * source_size + before")
    ).filter("start < quota")
    sampled = sampled.withColumn("stop", F.expr("least(start + size, quota)"))
    spans = sampled.withColumn(
        "rank",
        F.expr(
            f"explode(sequence(start DIV {block_words}, (stop - 1) DIV {block_words}))"
        ),
    )
    span_start = f"greatest(start, rank * {block_words})"
    span_end = f"least(stop, (rank + 1) * {block_words})"
    return spans.selectExpr(
        *(
            "row_key",
            "serial",
            "epoch",
            "first_block + rank AS block",
            f"{span_start} % {block_words} AS position",
        ),
        *(
            f"{span_start} - start AS first_word",
            f"{span_end} - {span_start} AS n_words",
        ),
    )


def _schedule_blocks(sources: DataFrame, n_slots: int, n_buckets: int) -> DataFrame:
    """Map each ``slot`` to a ``block``: its source's first block plus the slot's rank within that source."""
    bin_size = 256
    slots = sources.sparkSession.range(
        n_slots, numPartitions=get_shuffle_partitions(sources.sparkSession)
    ).selectExpr(
        "id AS slot",
        f"CAST(CAST(id AS DECIMAL(19)) * {_golden_ratio_stride(n_slots)}BD % {n_slots}BD AS BIGINT) AS point",
    )
    # Bin the range join so that each point is compared only with the sources that overlap its bin.
    source_bins = sources.filter("n_blocks > 0").selectExpr(
        "first_block",
        "first_block + n_blocks AS end_block",
        f"explode(sequence(first_block DIV {bin_size}, (first_block + n_blocks - 1) DIV {bin_size})) AS arc",
    )
    join_condition = F.expr(
        f"point DIV {bin_size} = arc AND point >= first_block AND point < end_block"
    )
    assigned = slots.join(source_bins.hint("merge"), join_condition)
    slot_bucket = f"slot DIV {n_slots // n_buckets + 1}"
    ranked = _with_prefix_sum(
        assigned.select("slot", "first_block"),
        "1",
        ["first_block"],
        slot_bucket,
        ["slot"],
    )
    return ranked.selectExpr("slot", "first_block + before AS block")


def _golden_ratio_stride(n_slots: int) -> int:
    """Choose a stride near ``n_slots`` divided by the golden ratio, coprime to it so that every point is visited once.

    Among the nearest candidates, pick the smallest sum of continued fraction terms, which bounds the discrepancy.
    """

    def continued_fraction_sum(stride: int) -> int:
        dividend, divisor, term_sum = n_slots, stride, 0
        while divisor:
            term_sum, dividend, divisor = (
                term_sum + dividend // divisor,
                divisor,
                dividend % divisor,
            )
        return term_sum

    ideal = round(n_slots * _INVERSE_GOLDEN_RATIO)
    candidates = sorted(
        range(max(1, ideal - 64), ideal + 65), key=lambda stride: abs(stride - ideal)
    )
    return min(
        [stride for stride in candidates if math.gcd(stride, n_slots) == 1][:8],
        key=continued_fraction_sum,
    )


def _with_prefix_sum(
    df: DataFrame, value: str, keys: Sequence[str], bucket: str, order_by: Sequence[str]
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value`` per ``keys`` group, ordered by ``bucket`` and ``order_by``.

    Each window partition holds only one bucket of a group or the group's bucket totals, so groups can be any size.
    """
    bucketed = df.withColumn("_part", F.expr(bucket))
    totals = bucketed.groupBy(*keys, "_part").agg(F.expr(f"sum({value}) AS _total"))
    offsets = totals.selectExpr(
        *keys,
        "_part",
        f"sum(_total) {over_clause(keys, ['_part'])} - _total AS _offset",
    )
    local_prefix_sum = (
        f"sum({value}) {over_clause([*keys, '_part'], order_by)} - {value}"
    )
    joined = bucketed.join(offsets.hint("merge"), [*keys, "_part"])
    return joined.selectExpr(*df.columns, f"_offset + {local_prefix_sum} AS before")
