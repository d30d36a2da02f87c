"""Example of a user-defined experiment, and a query that runs the training job on it.

Pass a custom experiment on the command line with ``--experiment my_module:EXPERIMENT``.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from doortime.functions import metrics
from doortime.models.experiments import THOROUGH, Experiment, load_experiment
from doortime.models.median import Median
from doortime.models.ridge import Ridge
from doortime.operators.cleaning import CleaningLimits
from doortime.operators.splits import split_predefined_folds
from doortime.plans.settings import RunSettings
from doortime.plans.training import RunInputs, run_training
from doortime.queries import inputs
from doortime.sources.data_folder import DataFolder
from doortime.sources.prediction_files import read_prediction_files
from doortime.sources.tables import dataframe_from_records

EXPERIMENT = Experiment(
    name="strong_ridge",
    baselines={"median": Median()},
    candidates={"ridge_own": Ridge(penalty=100)},
    variants={"hgb_own": replace(THOROUGH.ladder["hgb_default"], held_out_share=0.2)},
    limits=CleaningLimits(max_rating=6),
    divide=lambda features: split_predefined_folds(
        features, "pmod(row_no, 3)", n_folds=3
    ),
    metrics={"within_10min": metrics.share_within_tolerance(10)},
)


def run_own_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prediction_path: str | None = None,
    experiment: str = f"{__name__}:EXPERIMENT",
) -> DataFrame:
    """Return metrics per model and variant, plus the count and mean of the best model's written predictions."""
    settings = RunSettings(load_experiment(experiment))
    folder = inputs.resolve_output_folder(spark, output_dir)
    result = run_training(
        RunInputs.of(DataFolder(spark, data_dir)),
        folder,
        settings,
        prediction_path=prediction_path,
    )
    null_stats = output_stats = {"n_written": None, "mean_written": None}
    if path := result.paths.get("predictions"):
        predictions_df = read_prediction_files(spark, path)
        output_stats = (
            predictions_df.selectExpr(
                "count(*) AS n_written", "avg(prediction) AS mean_written"
            )
            .first()
            .asDict()
        )
    records = []
    for leaderboard_row, model in zip(
        result.report["leaderboard"], result.report["models"], strict=True
    ):
        name = leaderboard_row["model_name"]
        role = "candidate" if name in settings.experiment.models else "variant"
        status = {"role": role, "is_winner": name == result.best}
        records.append(
            model["metrics"]
            | leaderboard_row
            | status
            | (output_stats if status["is_winner"] else null_stats)
        )
    metric_fields = ", ".join(
        f"{name} double"
        for name in ("mae", "mae_fold_std", *settings.experiment.metrics)
    )
    result_fields = "is_winner boolean, n_written bigint, mean_written double"
    schema = (
        f"model_name string, role string, n bigint, {metric_fields}, {result_fields}"
    )
    return dataframe_from_records(spark, records, schema)
