"""Error metrics as aggregate expressions over ``y_true`` and ``y_pred``, in minutes and never negated into scores."""

from collections.abc import Iterable

from doortime.functions import numbers

PRIMARY_METRIC = "mae"
METRIC_NAMES = ("mae", "rmse", "medae", "mape", "r2", "within_5min", "bias")

RESIDUAL = "(y_pred - y_true)"
IS_SCORED = f"{numbers.is_finite('y_true')} AND {numbers.is_finite('y_pred')}"


def share_within_tolerance(tolerance: float) -> str:
    """Return the fraction of predictions with an absolute error of at most ``tolerance``."""
    return f"avg(CAST(abs{RESIDUAL} <= {numbers.double(tolerance)} AS DOUBLE))"


# All metrics except 'medae', because an exact median requires more than one aggregation.
AGGREGATES = {
    "mae": f"avg(abs{RESIDUAL})",
    "rmse": f"sqrt(avg({RESIDUAL} * {RESIDUAL}))",
    "mape": f"avg(abs{RESIDUAL} / greatest(abs(y_true), {numbers.double(2.0**-52)}))",
    "r2": (
        f"CASE WHEN count(y_true) < 2 THEN NULL WHEN min(y_true) = max(y_true) THEN IF(max(abs{RESIDUAL}) = 0, 1D, 0D) "
        f"ELSE 1 - try_divide(avg({RESIDUAL} * {RESIDUAL}), var_pop(y_true)) END"
    ),
    "within_5min": share_within_tolerance(5),
    "bias": f"avg{RESIDUAL}",
}

# Per-row terms of the partial sums. These can be pre-aggregated before a join and merged across folds or batches.
SUM_TERMS = {
    "n": "1L",
    "sum_absolute": f"abs{RESIDUAL}",
    "sum_squared": f"{RESIDUAL} * {RESIDUAL}",
    "sum_signed": RESIDUAL,
    "n_within_5min": f"CAST(abs{RESIDUAL} <= 5 AS BIGINT)",
    "sum_true": "y_true",
}

_METRICS_FROM_SUMS = {
    "mae": "sum_absolute / n",
    "rmse": "sqrt(sum_squared / n)",
    "within_5min": "n_within_5min / n",
    "bias": "sum_signed / n",
    "mean_true": "sum_true / n",
}


def metrics_from_sums(names: Iterable[str]) -> list[str]:
    """Return column expressions that compute the named metrics from aggregated ``SUM_TERMS``."""
    return [f"{_METRICS_FROM_SUMS[name]} AS {name}" for name in names]
