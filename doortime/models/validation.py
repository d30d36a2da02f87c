"""Cross-validation: each row is scored by models that were not trained on it."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.functions import text
from doortime.models.fitting import FittedModel, Model, TrainingSet, with_predictions
from doortime.operators.cleaning import DEFAULT_LIMITS, CleaningLimits
from doortime.operators.features import featurize
from doortime.operators.joins import union_all
from doortime.operators.slices import build_slice_labels
from doortime.operators.splits import Division
from doortime.sources.scratch import stage

# Splits are fitted in batches of at most this size to bound the statistics and weights held in memory.
SPLITS_AT_ONCE = 64


def materialise_features(
    labelled_orders: DataFrame,
    keep: Sequence[str] = (),
    limits: CleaningLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Clean and featurise once for all folds and models. Both steps are stateless, so there is no data leakage."""
    return stage(featurize(labelled_orders, ["row_no", "y", *keep], limits), "features")


def predict_out_of_fold(
    division: Division, models: Mapping[str, Model], seed: int = 0
) -> DataFrame:
    """Return the held-out rows of ``division`` with one column of predicted minutes per entry in ``models``."""
    return _fit_and_predict(division, models, seed)[0]


@dataclass(frozen=True)
class ValidationResult:
    """``predictions`` has ``model_name``, ``train_row_no``, ``fold``, ``y_true``, ``y_pred`` and the slice labels.

    ``fit_seconds`` is each model's fit time over all splits; the times overlap because models are fitted concurrently.
    ``fitted`` holds the fitted models for the first ``SPLITS_AT_ONCE`` splits only.
    """

    predictions: DataFrame
    fitted: Mapping[str, FittedModel | None]
    fit_seconds: Mapping[str, float]


def cross_validate(
    division: Division,
    models: Mapping[str, Model],
    seed: int = 0,
    slices: Sequence[str] = (),
) -> ValidationResult:
    """Fit ``models`` on the splits of ``division`` and materialise their predictions for ``operators.evaluation``."""
    models_by_col = {
        f"prediction_{index}": model for index, model in enumerate(models.values())
    }
    predicted_df, fitted, seconds_by_model = _fit_and_predict(
        division, models_by_col, seed
    )
    base_exprs = ["row_no AS train_row_no", "fold", "y AS y_true"]
    staged_df = stage(
        build_slice_labels(predicted_df, slices, [*base_exprs, *models_by_col]),
        "predictions",
    )
    structs = (
        f"struct({text.literal(name)} AS model_name, {c} AS y_pred)"
        for name, c in zip(models, models_by_col)
    )
    predictions = staged_df.selectExpr(
        f"inline(array({', '.join(structs)}))", "*"
    ).drop(*models_by_col)
    fit_seconds = {
        name: seconds_by_model.get(model, 0.0) for name, model in models.items()
    }
    return ValidationResult(
        predictions, dict(zip(models, fitted.values())), fit_seconds
    )


def merge_validations(results: Sequence[ValidationResult]) -> ValidationResult:
    """Merge several validation results into one. Model names must be unique across them."""
    return ValidationResult(
        union_all(result.predictions for result in results),
        {name: model for result in results for name, model in result.fitted.items()},
        {
            name: seconds
            for result in results
            for name, seconds in result.fit_seconds.items()
        },
    )


def _fit_and_predict(
    division: Division, models: Mapping[str, Model], seed: int
) -> tuple[DataFrame, Mapping[str, FittedModel | None], Mapping[Model, float]]:
    if len(division.splits) <= SPLITS_AT_ONCE:
        training_set = TrainingSet.shared(division, seed)
        fitted = training_set.fit_all(models)
        return (
            with_predictions(division.predicted_rows, fitted, "fold"),
            fitted,
            training_set.fit_seconds,
        )
    batch_dfs, fit_seconds = [], Counter()
    for offset in reversed(range(0, len(division.splits), SPLITS_AT_ONCE)):
        predicted_df, fitted, batch_seconds = _fit_and_predict(
            division.part(offset, SPLITS_AT_ONCE), models, seed
        )
        batch_dfs.append(
            stage(
                predicted_df.withColumn("fold", F.col("fold") + offset), "predictions"
            )
        )
        fit_seconds.update(batch_seconds)
    return union_all(batch_dfs), fitted, fit_seconds
