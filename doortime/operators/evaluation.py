"""Model evaluation metrics, computed from predictions with ``model_name``, ``fold``, ``y_true`` and ``y_pred``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doortime.functions import metrics, text
from doortime.functions.metrics import IS_SCORED, METRIC_NAMES, RESIDUAL
from doortime.operators.distributions import histogram
from doortime.operators.joins import combine_summaries
from doortime.operators.quantiles import exact_quantiles, approx_quantile_exprs
from doortime.operators.sampling import sample_exactly

FOLD_METRICS = tuple(name for name in METRIC_NAMES if name != "bias")
LEADERBOARD_METRICS = ("mae", "rmse", "within_5min", "bias")


def filter_scorable(predictions: DataFrame) -> DataFrame:
    """Return the rows where both ``y_true`` and ``y_pred`` are finite."""
    return predictions.filter(IS_SCORED)


def error_metrics(
    predictions: DataFrame,
    keys: Sequence[str] = ("model_name",),
    names: Sequence[str] = METRIC_NAMES,
    extra_aggs: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Compute the named metrics and ``extra_aggs`` per group, with counts of scored (``n``) and skipped rows.

    For skipped rows, both ``y_true`` and ``y_pred`` are set to null before aggregation.
    """
    if unknown_names := [name for name in names if name not in METRIC_NAMES]:
        raise ValueError(
            f"no such metrics: {unknown_names}; there are {list(METRIC_NAMES)}"
        )
    extra_aggs = extra_aggs or {}
    masked_df = predictions.withColumns(
        {c: F.expr(f"IF({IS_SCORED}, {c}, NULL)") for c in ("y_true", "y_pred")}
    )
    metrics_df = masked_df.groupBy(*keys).agg(
        F.expr("count(y_true) AS n"),
        F.expr("count_if(y_true IS NULL) AS n_skipped"),
        *(
            F.expr(f"{metrics.AGGREGATES[name]} AS {name}")
            for name in names
            if name != "medae"
        ),
        *(
            (F.expr(agg) if isinstance(agg, str) else agg).cast("double").alias(name)
            for name, agg in extra_aggs.items()
        ),
    )
    if "medae" in names:
        abs_errors_df = filter_scorable(predictions).selectExpr(
            *keys, f"abs{RESIDUAL} AS value"
        )
        metrics_df = combine_summaries(
            [metrics_df, exact_quantiles(abs_errors_df, keys, {"medae": 0.5})], keys
        )
    return metrics_df.select(*keys, "n", "n_skipped", *names, *extra_aggs)


def fold_scores(
    predictions: DataFrame,
    names: Sequence[str] = FOLD_METRICS,
    extra_aggs: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Compute metrics per model and fold, excluding rows with a null fold."""
    scorable_df = filter_scorable(predictions).filter("fold IS NOT NULL")
    return error_metrics(scorable_df, ["model_name", "fold"], names, extra_aggs).drop(
        "n_skipped"
    )


def approx_fold_errors(predictions: DataFrame) -> DataFrame:
    """Compute the exact mean and approximate median absolute error per model and fold in a single pass."""
    agg_exprs = ["count(*) AS n", f"{metrics.AGGREGATES['mae']} AS mae"]
    agg_exprs += approx_quantile_exprs(f"abs{RESIDUAL}", {"medae": 0.5})
    return (
        filter_scorable(predictions)
        .groupBy("model_name", "fold")
        .agg(*map(F.expr, agg_exprs))
    )


def error_sums(scorable_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the per-group sums from which ``metrics.metrics_from_sums`` derives metrics."""
    return scorable_df.groupBy(*keys).agg(
        *(F.expr(f"sum({sql}) AS {name}") for name, sql in metrics.SUM_TERMS.items())
    )


def leaderboard(predictions: DataFrame, tie_order: Sequence[str] = ()) -> DataFrame:
    """Rank models by overall mean absolute error (MAE) and report its standard deviation across folds.

    Ties are broken by position in ``tie_order`` if given, otherwise by model name.
    """
    fold_sums_df = error_sums(filter_scorable(predictions), ["model_name", "fold"])
    model_sums_df = fold_sums_df.groupBy("model_name").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in metrics.SUM_TERMS),
        F.expr(
            "stddev_pop(sum_absolute / n) FILTER (WHERE fold IS NOT NULL) AS mae_fold_std"
        ),
    )
    tiebreaker = (
        f"array_position(array({text.string_literals(tie_order)}), model_name)"
        if tie_order
        else "model_name"
    )
    metrics_df = model_sums_df.selectExpr(
        "model_name",
        "n",
        *metrics.metrics_from_sums(LEADERBOARD_METRICS),
        "mae_fold_std",
    )
    return metrics_df.selectExpr(
        "*", f"row_number() OVER (ORDER BY mae, {tiebreaker}) AS place"
    )


def get_best_model_name(predictions: DataFrame) -> str | None:
    """Return the name of the model with the lowest MAE, or ``None`` if no rows can be scored."""
    mae_df = error_sums(filter_scorable(predictions), ["model_name"]).selectExpr(
        "model_name", *metrics.metrics_from_sums(["mae"])
    )
    best_row = mae_df.orderBy("mae", "model_name").first()
    return best_row.model_name if best_row else None


def filter_by_model(predictions: DataFrame, model_name: str | None) -> DataFrame:
    """Return one model's predictions, or no rows for ``None``. The predicate is pushed down to the scan."""
    return predictions.filter(F.col("model_name") == F.lit(model_name))


def fold_mae_gaps(predictions: DataFrame, best_model: str | None) -> DataFrame:
    """Return each other model's MAE minus that of ``best_model``, for every fold they have in common."""
    fold_mae_df = fold_scores(predictions, ["mae"]).withColumn(
        "winner", F.lit(best_model).cast("string")
    )
    comparison_df = fold_mae_df.selectExpr(
        "*",
        "max(IF(model_name = winner, mae, NULL)) OVER (PARTITION BY fold) AS winner_mae",
    )
    return comparison_df.filter(
        "model_name <> winner AND winner_mae IS NOT NULL"
    ).selectExpr(
        "model_name",
        "fold",
        "winner",
        "winner_mae",
        "mae AS model_mae",
        "mae - winner_mae AS gap",
    )


def tolerance_shares(predictions: DataFrame, max_minutes: int = 15) -> DataFrame:
    """Return, per model, the fraction of predictions with an absolute error of at most 1, 2, ... ``max_minutes``."""
    error_bucket = F.expr(f"ceil(least(abs{RESIDUAL}, {max_minutes + 1})) AS miss")
    counts_df = filter_scorable(predictions).groupBy("model_name", error_bucket).count()
    n_within_expr = "sum(IF(miss <= tolerance_min, count, 0))"
    return (
        counts_df.selectExpr(
            "*", f"explode(sequence(1, {max_minutes})) AS tolerance_min"
        )
        .groupBy("model_name", "tolerance_min")
        .agg(
            F.expr(f"{n_within_expr} AS n_within"),
            F.expr(f"{n_within_expr} / sum(count) AS share"),
        )
    )


def residual_histogram(predictions: DataFrame, n_bins: int = 40) -> DataFrame:
    """Return a histogram of residuals (predicted minus actual minutes) per model."""
    return histogram(filter_scorable(predictions), RESIDUAL, n_bins, per="model_name")


def residual_sample(
    predictions: DataFrame, size: int = 2000, seed: int = 0, key: str = "entry_no"
) -> DataFrame:
    """Sample ``size`` points per model for scatter plots, after deduplicating identical points with the same ``key``."""
    points_df = (
        filter_scorable(predictions)
        .select(key, "model_name", "y_true", "y_pred")
        .distinct()
    )
    return sample_exactly(points_df, size, key, seed, per=["model_name"]).selectExpr(
        "*", f"{RESIDUAL} AS residual"
    )
