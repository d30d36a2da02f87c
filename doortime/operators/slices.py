"""Order slice definitions, such as traffic level or distance band, and per-slice model error metrics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.functions import metrics, numbers, text
from doortime.functions.windows import over_clause
from doortime.operators.joins import join_key_aggregates, stage_with_size
from doortime.operators.ranking import running_totals, with_row_number
from doortime.schema import TRAFFIC, TRAFFIC_LEVELS, UNKNOWN
from doortime.sources.scratch import stage, stage_and_measure

# Bands for trip distance (km) and order hour, mapping each label to its inclusive lower bound.
DISTANCE_BANDS = {"0-2 km": 0, "2-5 km": 2, "5-10 km": 5, "10-15 km": 10, "15+ km": 15}
HOUR_BANDS = {
    "night (0-5)": 0,
    "morning (6-10)": 6,
    "lunch (11-14)": 11,
    "afternoon (15-17)": 15,
    "evening (18-21)": 18,
    "late (22-23)": 22,
}


def _band_expr(value: str, bands: Mapping[str, int]) -> str:
    cases = " ".join(
        f"WHEN {value} >= {low} THEN '{label}'"
        for label, low in reversed(bands.items())
    )
    return f"CASE {cases} END"


# Maps each slice to the SQL expression that derives its label from the features.
SLICES = {
    "traffic": TRAFFIC,
    "distance": _band_expr("distance_km", DISTANCE_BANDS),
    "city": "city",
    "weather": "weatherconditions",
    "time_of_day": _band_expr("order_hour", HOUR_BANDS),
    "multiple_deliveries": f"concat({numbers.format_integer('multiple_deliveries')}, ' extra')",
    "festival": "festival",
    "vehicle": "type_of_vehicle",
    "driver_city": "driver_city",
    "order_type": "type_of_order",
}
DEFAULT_SLICES = tuple(
    name for name in SLICES if name not in ("driver_city", "order_type")
)
MAIN_SLICES = ("traffic", "distance")
ERROR_ANALYSIS_SLICES = tuple(
    name for name in DEFAULT_SLICES if name not in ("festival", "vehicle")
)

# Display order for slices with ordinal labels; other slices are sorted by descending row count.
SLICE_LABEL_ORDER = {
    "traffic": TRAFFIC_LEVELS,
    "distance": tuple(DISTANCE_BANDS),
    "time_of_day": tuple(HOUR_BANDS),
    "multiple_deliveries": tuple(f"{count} extra" for count in range(4)),
}

SLICE_METRICS = ("mae", "rmse", "bias", "within_5min", "mean_true")

# Maps each error term or helper column of the slice tables to (aggregate function, per-prediction expression).
_ERROR_AGGREGATES = {name: ("sum", sql) for name, sql in metrics.SUM_TERMS.items()} | {
    "first_row_no": ("min", "train_row_no")
}


def build_slice_labels(
    features: DataFrame,
    slices: Sequence[str] = DEFAULT_SLICES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns and one label column per slice. Nulls are labelled 'unknown'."""
    if invalid_slices := [name for name in slices if name not in SLICES]:
        raise ValueError(f"no such slices: {invalid_slices}; there are {list(SLICES)}")
    return features.selectExpr(
        *keep, *(f"coalesce({SLICES[name]}, '{UNKNOWN}') AS {name}" for name in slices)
    )


def build_labelled_errors(
    scored: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Return the error terms that this module aggregates, along with each order's slice labels.

    If ``labels`` is omitted, ``scored`` must already have the label columns. Otherwise they are joined on
    ``train_row_no`` and unmatched predictions are dropped. Errors are aggregated before the join, so an order
    contributes one row per model no matter how many times it was predicted.
    """
    errors = scored.selectExpr(
        "*", *(f"{sql} AS {name}" for name, (_, sql) in _ERROR_AGGREGATES.items())
    )
    if labels is None:
        return errors.selectExpr("*", "y_true AS centre", "0D AS variance")
    per_order = pooled(
        errors,
        ["model_name", "train_row_no"],
        "avg(y_true) AS centre",
        "var_pop(y_true) AS variance",
    )
    return per_order.join(
        labels.withColumnRenamed("row_no", "train_row_no"), "train_row_no"
    )


def pooled(errors: DataFrame, keys: Sequence[str], *extra_aggs: str) -> DataFrame:
    """Aggregate the error terms by ``keys``, along with any ``extra_aggs``."""
    agg_exprs = (
        f"{agg_fn}({name}) AS {name}" for name, (agg_fn, _) in _ERROR_AGGREGATES.items()
    )
    return errors.groupBy(*keys).agg(*map(F.expr, (*agg_exprs, *extra_aggs)))


def aggregate_slice_sums(errors: DataFrame, slices: Sequence[str]) -> DataFrame:
    """Sum the error terms per model, slice and label, using a single aggregation for all slices."""
    exploded = errors.selectExpr(
        "model_name",
        *_ERROR_AGGREGATES,
        f"posexplode(array({', '.join(slices)})) AS (slice, label)",
    )
    sums = pooled(exploded, ["model_name", "slice", "label"])
    return sums.withColumn(
        "slice", F.expr(f"array({text.string_literals(slices)})[slice]")
    )


def compute_slice_errors(
    errors: DataFrame, slices: Sequence[str] = DEFAULT_SLICES
) -> DataFrame:
    """Compute error metrics per model, slice and label, with ``overall_mae`` and each label's display ``position``.

    Ordinal slices list their known labels first, then 'unknown', then the rest by first appearance. Slices may have
    any cardinality.
    """
    label_order_cases = " ".join(
        f"WHEN '{name}' THEN array({text.string_literals((*labels, UNKNOWN))})"
        for name, labels in SLICE_LABEL_ORDER.items()
    )
    sums = aggregate_slice_sums(errors, slices).selectExpr(
        "*", f"array_position(CASE slice {label_order_cases} END, label) AS natural"
    )
    sort_keys = {
        "known_at": f"coalesce(nullif(natural, 0), {2**31})",
        "tie": "IF(natural IS NULL, -n, first_row_no)",
    }
    sums = sums.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in sort_keys.items())
    )
    sums, stats = stage_and_measure(sums, "slice-sums", n_labels="count(*)")
    totals = sums.groupBy("model_name").agg(
        F.expr(f"sum(n) DIV {len(slices)} AS n_model"),
        F.expr("sum(sum_absolute) / sum(n) AS overall_mae"),
    )
    ranked = with_row_number(
        sums, [*sort_keys, "label"], ["model_name", "slice"], stats["n_labels"]
    )
    return ranked.join(totals, "model_name").selectExpr(
        *("model_name", "slice", "label", "n", "n / n_model AS share"),
        *metrics.metrics_from_sums(SLICE_METRICS),
        *("CAST(place AS INT) AS position", "overall_mae"),
    )


def rank_worst_slices(
    errors: DataFrame, slices: Sequence[str] = ERROR_ANALYSIS_SLICES
) -> DataFrame:
    """Rank each model's labels across all ``slices`` by descending MAE, with the gap to the model's overall MAE."""
    slice_errors = compute_slice_errors(errors, slices).selectExpr(
        "*", "-round(mae, 6) AS value"
    )
    slice_errors, stats = stage_and_measure(
        slice_errors, "slice-errors", n_labels="count(*)"
    )
    cum_counts = running_totals(
        slice_errors, ["model_name"], {"labels": "1"}, stats["n_labels"]
    )
    return slice_errors.join(cum_counts, ["model_name", "value"]).selectExpr(
        *(
            "slice",
            "label",
            "model_name",
            "n",
            "mae",
            "bias",
            "within_5min",
            "overall_mae",
        ),
        "mae - overall_mae AS mae_gap",
        "CAST(labels_before + 1 AS INT) AS worst_rank",
    )


def compute_cell_errors(errors: DataFrame, slices: Sequence[str]) -> DataFrame:
    """Compute model error and the standard deviation of the actual minutes for each observed label combination."""
    cell_keys = ["model_name", *slices]
    # Orders with the same prediction count have equal weight, so Spark's unweighted variance can pool them. Each cell's
    # few subgroups are then merged via deviations from the cell mean; raw sums of squares risk catastrophic cancellation.
    moment_exprs = (
        "avg(centre) AS centre",
        "avg(variance) + var_pop(centre) AS variance",
    )
    subgroups = pooled(
        errors.withColumn("n_each", F.col("n")), [*cell_keys, "n_each"], *moment_exprs
    )
    deviation = f"centre - sum(n * centre) {over_clause(cell_keys)} / sum(n) {over_clause(cell_keys)}"
    with_deviations = subgroups.withColumn(
        "squares", F.expr(f"n * (variance + pow({deviation}, 2))")
    )
    return pooled(with_deviations, cell_keys, "sum(squares) AS squares").selectExpr(
        "model_name",
        *slices,
        "n",
        *metrics.metrics_from_sums(["mean_true"]),
        "sqrt(try_divide(squares, n - 1)) AS std_true",
        *metrics.metrics_from_sums(["mae", "bias"]),
    )


def compute_label_errors(errors: DataFrame, label: str) -> DataFrame:
    """Compute error metrics for a ``label`` of any cardinality, without collecting a model's labels in one task."""
    sums = stage(pooled(errors, ["model_name", label]), "label-errors")
    totals = sums.groupBy("model_name").agg(
        F.expr("count(*) AS n"), F.expr("sum(n) AS n_model")
    )
    totals, size_bytes = stage_with_size(totals, "model-totals")
    return join_key_aggregates(sums, totals, "model_name", size_bytes).selectExpr(
        "model_name",
        label,
        "n",
        "n / n_model AS share",
        *metrics.metrics_from_sums(SLICE_METRICS),
    )
