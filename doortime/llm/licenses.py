"""Detect license notices anywhere in a document using only Spark SQL.

Documents and templates are split into word shingles, ignoring case and punctuation. MinHash LSH over sliding windows
retrieves candidate templates for each position, and candidates are verified by exact containment: the fraction of the
template's shingles found near that position. Windows start only at shingles that occur in some template. This does not
reduce recall, because shifting any other window forward to such a shingle leaves it at least as similar.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doortime.functions.text import string_literals
from doortime.llm.expressions import indices, let, shingle_hashes
from doortime.llm.license_templates import CATEGORIES, TEMPLATES, LicenseTemplate
from doortime.llm.rows import pack_passthrough, unpack_passthrough
from doortime.operators.joins import MAX_BROADCAST_BYTES
from doortime.sources.scratch import stage

SHINGLE_WORDS = 3
BAND_ROWS = 2
# Window sizes in shingles. Each template uses the largest size that does not exceed its length.
WINDOW_SIZES = (1, 2, 4, 8)


def required_band_count(min_containment: float, recall: float) -> int:
    """Return the number of LSH bands needed to reach ``recall`` on a notice with the most word substitutions allowed.

    Non-overlapping windows cover more than half of a template, so in at least one of them the fraction of missing
    shingles is less than twice that allowed for the whole template. An unmodified window always collides.
    """
    if not (0.5 < min_containment <= 1 and 0 < recall < 1):
        raise ValueError(
            "min_containment must be over 0.5 and at most 1, and recall between 0 and 1"
        )
    window_containment = 2 * min_containment - 1
    band_miss_prob = 1 - (window_containment / (2 - window_containment)) ** BAND_ROWS
    return (
        math.ceil(math.log(1 - recall) / math.log(band_miss_prob))
        if band_miss_prob
        else 1
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = 0.8,
    recall: float = 0.999,
    keep: Sequence[str] | None = ("doc_id",),
) -> DataFrame:
    """Scan ``text`` for license notices and return them with the ``keep`` columns of ``docs`` (None for all).

    ``matches`` holds the best match for each detected template: its ``license``, ``category``, shingle
    ``containment``, ``first_word`` and ``last_word``. A match that overlaps one with higher containment is dropped, so
    that one version of a notice is not mistaken for another. ``licenses`` lists the matched identifiers, and
    ``category`` is the most restrictive matched category, or null.

    Null or empty text has no matches, and long text is never truncated. Ties resolve to the earliest position. Rows
    are scanned independently, including duplicates and rows with a null id. Empty input gives an empty result. Input
    columns with the same name as an output column are overwritten.
    """
    n_bands = required_band_count(min_containment, recall)
    catalogue = _build_template_catalogue(docs.sparkSession, templates)
    template_rows = catalogue.select("shingles", "window_size").collect()
    if not all(row.shingles for row in template_rows):
        raise ValueError(f"a template needs at least {SHINGLE_WORDS} words")
    vocabulary = sorted({shingle for row in template_rows for shingle in row.shingles})
    index_bytes = 64 * n_bands * sum(len(row.shingles) for row in template_rows)
    maybe_broadcast = (
        F.broadcast if index_bytes <= MAX_BROADCAST_BYTES else lambda df: df
    )

    window_starts = f"filter({indices('size(_shingles)')}, _i -> _shingles[_i] IN ({', '.join(f'{s}L' for s in vocabulary)}))"
    window_slices = f"transform({window_starts}, _i -> struct(_i AS position, slice(_shingles, _i + 1, {max(WINDOW_SIZES)}) AS ahead))"
    windows_expr = let("_shingles", _text_shingles("text"), window_slices)
    scanned = stage(
        pack_passthrough(
            docs, keep, windows=windows_expr, serial="monotonically_increasing_id()"
        ),
        "windows",
    )
    windows = scanned.selectExpr("serial", "inline(windows)")

    sized_windows = windows.withColumn(
        "window_size",
        F.explode(F.lit(sorted({row.window_size for row in template_rows}))),
    )
    collisions = _explode_lsh_bands(sized_windows, n_bands).join(
        maybe_broadcast(_build_band_index(catalogue, n_bands)), "band"
    )
    candidates = collisions.selectExpr(
        "serial", "template", "length", "position - offset AS start"
    ).distinct()
    template_shingles = catalogue.selectExpr(
        "template", "length", "explode(array_distinct(shingles)) AS shingle"
    )
    shingle_hits = windows.selectExpr("serial", "position", "ahead[0] AS shingle").join(
        maybe_broadcast(template_shingles), "shingle"
    )
    template_metadata = catalogue.selectExpr(
        "template",
        "license",
        "category",
        "size(array_distinct(shingles)) AS n_shingles",
    )
    verified = _select_best_matches(candidates, shingle_hits).join(
        maybe_broadcast(template_metadata), "template"
    )
    verified = verified.selectExpr("*", "n_found / n_shingles AS containment")
    verified = verified.filter(F.col("containment") >= min_containment)
    match = F.struct("first_word", "last_word", "license", "category", "containment")
    matches_by_doc = verified.groupBy("serial").agg(
        F.sort_array(F.collect_list(match)).alias("found")
    )
    joined = scanned.drop("windows").join(matches_by_doc, "serial", "left")
    return unpack_passthrough(
        _summarise_matches(joined), "licenses", "category", "matches"
    )


def _build_template_catalogue(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    if not templates or any(
        template.category not in CATEGORIES for template in templates
    ):
        raise ValueError(
            f"a scan needs templates, each in one of the categories {', '.join(CATEGORIES)}"
        )
    values = ", ".join(
        f"({template_id}, {string_literals(template)})"
        for template_id, template in enumerate(templates)
    )
    templates_df = spark.sql(
        f"SELECT * FROM VALUES {values} AS templates(template, license, category, text)"
    )
    return templates_df.selectExpr(
        "* EXCEPT (text)", f"{_text_shingles('text')} AS shingles"
    ).selectExpr(
        "*",
        "size(shingles) AS length",
        f"array_max(filter(array{WINDOW_SIZES}, _size -> _size <= size(shingles))) AS window_size",
    )


def _text_shingles(text: str) -> str:
    tokens = (
        rf"regexp_extract_all(lower(coalesce({text}, '')), r'[\p{{L}}\p{{N}}]+', 0)"
    )
    return let("_tokens", tokens, shingle_hashes("_tokens", SHINGLE_WORDS))


def _explode_lsh_bands(windows: DataFrame, n_bands: int) -> DataFrame:
    """Emit one row per ``band`` of the MinHash signature of the first ``window_size`` shingles in ``ahead``."""
    minhashes = ", ".join(
        f"array_min(transform(_window, _s -> xxhash64(_s, _band, {row})))"
        for row in range(BAND_ROWS)
    )
    bands = f"transform(sequence(1, {n_bands}), _band -> xxhash64(window_size, {minhashes}))"
    return windows.withColumn(
        "band",
        F.expr(f"explode({let('_window', 'slice(ahead, 1, window_size)', bands)})"),
    )


def _build_band_index(catalogue: DataFrame, n_bands: int) -> DataFrame:
    offsets = catalogue.withColumn(
        "offset", F.expr("explode(sequence(0, length - window_size))")
    )
    windows = offsets.withColumn(
        "ahead", F.expr("slice(shingles, offset + 1, window_size)")
    )
    return _explode_lsh_bands(windows, n_bands).select(
        "band", "template", "length", "offset"
    )


def _select_best_matches(candidates: DataFrame, shingle_hits: DataFrame) -> DataFrame:
    """Select the candidate with the most distinct matching shingles for each document and template.

    Each candidate's range is padded on both sides by a quarter of the template length.
    """
    regions = candidates.selectExpr(
        "*",
        "greatest(start - length DIV 4, 0) AS low",
        "start + length + length DIV 4 - 1 AS high",
    ).withColumn("cell", F.expr("explode(sequence(low DIV length, high DIV length))"))
    # Bin the range join by template length to avoid a quadratic blow-up on documents with many notices.
    nearby_hits = regions.join(
        shingle_hits.withColumn("cell", F.expr("position DIV length")),
        ["serial", "template", "cell"],
    )
    candidate_stats = (
        nearby_hits.filter("position BETWEEN low AND high")
        .groupBy("serial", "template", "start")
        .agg(
            F.expr("size(collect_set(shingle)) AS n_found"),
            F.expr("min(position) AS first_word"),
            F.expr(f"max(position) + {SHINGLE_WORDS - 1} AS last_word"),
        )
    )
    best = F.expr(
        "min_by(struct(n_found, first_word, last_word), struct(-n_found, first_word, last_word)) AS best"
    )
    return (
        candidate_stats.groupBy("serial", "template")
        .agg(best)
        .select("serial", "template", "best.*")
    )


def _summarise_matches(df: DataFrame) -> DataFrame:
    is_better_overlap = "_b.containment > _a.containment AND _b.first_word <= _a.last_word AND _a.first_word <= _b.last_word"
    matches = f"coalesce(filter(found, _a -> NOT exists(found, _b -> {is_better_overlap})), array())"
    return df.selectExpr("carried", f"{matches} AS matches").selectExpr(
        "*",
        "sort_array(array_distinct(matches.license)) AS licenses",
        f"get(array_intersect(array({string_literals(reversed(CATEGORIES))}), matches.category), 0) AS category",
    )
