"""Command-line interface: ``python -m doortime <job> --data <folder> --output <folder>``."""

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from doortime.models.experiments import EXPERIMENTS, THOROUGH, load_experiment
from doortime.models.storage import TrainedModel
from doortime.operators.cleaning import filter_labelled
from doortime.operators.correlation import METHODS
from doortime.operators.evaluation import filter_by_model
from doortime.operators.features import featurize
from doortime.operators.slices import MAIN_SLICES, build_slice_labels
from doortime.plans.analysis import (
    PREANALYSIS_SECTIONS,
    ReportOptions,
    write_preanalysis,
)
from doortime.plans.ingestion import ingest_files
from doortime.plans.ladder import LADDER_FILE, run_ladder, stored_ranking
from doortime.plans.run_report import DOCUMENT_FILE, markdown_table, write_run_report
from doortime.plans.scoring import quarantine_lines, run_prediction
from doortime.plans.settings import RunSettings
from doortime.plans.training import Phases, RunInputs, run_training
from doortime.session import build_session
from doortime.sources.data_folder import DataFolder
from doortime.sources.order_files import read_lines
from doortime.sources.tables import repartition_small_scan, stream_table
from doortime.streaming import errors, orders
from doortime.streaming.sinks import Destination

STREAMS = (
    "features",
    "scores",
    "latest-predictions",
    "missing-shares",
    "daily-metrics",
    "slice-errors",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Print an error and return exit code 2 if its inputs or options are invalid."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.job(
            DataFolder(
                SparkSession.getActiveSession() or build_session(options.master),
                options.data,
            ),
            options,
        )
    except (ValueError, FileNotFoundError) as exc:
        print(f"{__package__}: {exc}", file=sys.stderr)
        return 2
    return 0


def train(data: DataFolder, options: argparse.Namespace) -> None:
    """Cross-validate the models, refit the best and predict the test orders."""
    refit = not options.evaluate_only
    flags = ("diagnostics", "variants", "preanalysis", "postanalysis", "strict")
    phases = Phases(
        refit,
        refit and options.predict,
        **{name: getattr(options, name) for name in flags},
    )
    inputs = RunInputs.of(data, phases.predict)
    result = run_training(
        inputs,
        options.output,
        _build_run_settings(options),
        phases,
        options.prediction_file,
    )
    print(markdown_table(result.report["leaderboard"]))
    for name in MAIN_SLICES if result.best else ():
        slice_metrics = (
            filter_by_model(result.slices, result.best)
            .filter(f"slice = '{name}'")
            .drop("model_name", "slice")
        )
        print(f"\nThe winner, {result.best}, by {name}:\n")
        slice_metrics.orderBy("position").show(truncate=False)
    print(
        "",
        *(f"{name}: {path}" for name, path in sorted(result.paths.items())),
        sep="\n",
    )


def predict(data: DataFolder, options: argparse.Namespace) -> None:
    """Predict the test orders with the model that is saved in the output folder."""
    test, template = data.test(), data.template()
    quarantine_lines(data.flawed_lines(), options.output)
    print(
        run_prediction(
            test,
            template,
            options.output,
            strict=True,
            prediction_path=options.prediction_file,
        ).path
    )


def ladder(data: DataFolder, options: argparse.Namespace) -> None:
    """Rank twelve variants of the boosted trees and the network."""
    ranking = run_ladder(
        data.train(),
        f"{options.output}/{LADDER_FILE}",
        _build_run_settings(options),
        options.only,
    )
    print(markdown_table(ranking["results"]))


def profile(data: DataFolder, options: argparse.Namespace) -> None:
    """Write the tables on missing values, target, features, correlations and levels."""
    labelled_orders = filter_labelled(repartition_small_scan(data.train()))
    for table in write_preanalysis(
        labelled_orders,
        options.output,
        options.sections,
        options=_build_report_options(options),
    ):
        print(f"{table.name}: {table.n_rows:,} rows")


def report(data: DataFolder, options: argparse.Namespace) -> None:
    """Train with every analysis and write it all up as one document."""
    ranking = stored_ranking(data, options.output, options.ladder_file)
    write_run_report(
        RunInputs.of(data), options.output, _build_run_settings(options), ranking
    )
    print(f"{options.output}/{DOCUMENT_FILE}")


def ingest(data: DataFolder, options: argparse.Namespace) -> None:
    """Turn a folder of order CSV files into a feature table, quarantining what cannot be read."""
    file_summary = ingest_files(read_lines(data.spark, data.path), options.output)
    file_summary.orderBy("accepted", "file_name").show(truncate=False)


def stream(data: DataFolder, options: argparse.Namespace) -> None:
    """Process the files that have arrived in order_feed.parquet or prediction_log.parquet since the last run."""
    source = (
        "prediction_log"
        if options.name in ("daily-metrics", "slice-errors")
        else "order_feed"
    )
    stream_df = stream_table(data.spark, data.path, source)
    destination = Destination(options.output, options.interval)
    match options.name:
        case "features":
            job = orders.store_features(stream_df, destination)
        case "scores":
            job = orders.score_messages(
                stream_df, TrainedModel.load(data.spark, options.model), destination
            )
        case "latest-predictions":
            job = orders.track_latest_predictions(
                stream_df, TrainedModel.load(data.spark, options.model), destination
            )
        case "missing-shares":
            job = orders.track_missing_shares(stream_df, destination)
        case "daily-metrics":
            job = errors.track_daily_metrics(stream_df, destination)
        case _:
            labels = build_slice_labels(
                featurize(data.train(), ["row_no"]), MAIN_SLICES, ["row_no"]
            )
            job = errors.track_slice_errors(stream_df, labels, destination)
    job.result().show()


def _build_run_settings(options: argparse.Namespace) -> RunSettings:
    experiment = load_experiment(options.experiment)
    if getattr(options, "models", None) is not None:
        experiment = experiment.only(options.models)
    holdout_fraction = getattr(options, "refit_held_out", None)
    return RunSettings(
        experiment,
        options.folds,
        options.seed,
        options.rows,
        holdout_fraction,
        _build_report_options(options),
    )


def _build_report_options(options: argparse.Namespace) -> ReportOptions:
    overrides = {
        field.name: getattr(options, field.name, None)
        for field in fields(ReportOptions)
    }
    return ReportOptions(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _names(listed: str) -> list[str]:
    return [name.strip() for name in listed.split(",") if name.strip()]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        __package__, description="Predict delivery times from raw order text on Spark."
    )
    parsers = {}
    subparsers = parser.add_subparsers(required=True)
    for job in (train, predict, ladder, profile, report, ingest, stream):
        parsers[job] = subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables or CSV files"
        )
        subparser.add_argument("--output", required=True, help="folder to write into")
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit does not set it"
        )
    for job in (train, ladder, report):
        parsers[job].add_argument(
            "--experiment",
            default=THOROUGH.name,
            help=f"{', '.join(EXPERIMENTS)} or module:name",
        )
        parsers[job].add_argument("--folds", type=int, default=5)
        parsers[job].add_argument("--seed", type=int, default=0)
        parsers[job].add_argument(
            "--rows", type=int, help="make a trial run on a sample of this many orders"
        )
    for job in (train, report):
        parsers[job].add_argument(
            "--models", type=_names, help="compare only these, such as median,ridge"
        )
        parsers[job].add_argument(
            "--error-slices",
            type=_names,
            help="break the winner's errors down by these",
        )
    for job in (train, predict):
        parsers[job].add_argument(
            "--prediction-file", help="where to write it, if not into the output folder"
        )
    for job in (train, profile, report):
        parsers[job].add_argument("--correlation-method", choices=METHODS)
        parsers[job].add_argument(
            "--redundant-from",
            type=float,
            help="the correlation from which a pair is redundant",
        )
        parsers[job].add_argument(
            "--min-missing-share",
            type=float,
            help="list only fields that lack more than this",
        )
        parsers[job].add_argument(
            "--max-levels", type=int, help="list this many levels of each feature"
        )
    parsers[report].add_argument(
        "--ladder-file", help="the stored ladder results to quote"
    )
    parsers[train].add_argument(
        "--refit-held-out",
        type=float,
        help="share that stops the refit early; 0 for none",
    )
    parsers[train].add_argument(
        "--evaluate-only", action="store_true", help="neither refit nor predict"
    )
    for flag, help_text in {
        "predict": "write the prediction file",
        "diagnostics": "fit the candidates on an 80/20 split too",
        "variants": "try a log target and folds by courier",
        "preanalysis": "write the tables on the orders",
        "postanalysis": "write the tables on the errors",
        "strict": "stop at any failed input check",
    }.items():
        default = getattr(Phases, flag)
        parsers[train].add_argument(
            f"--{flag}",
            action=argparse.BooleanOptionalAction,
            default=default,
            help=help_text,
        )
    parsers[ladder].add_argument(
        "--only",
        type=_names,
        default=(),
        help="run the variants whose name has one of these",
    )
    parsers[profile].add_argument(
        "--sections",
        type=_names,
        default=PREANALYSIS_SECTIONS,
        help="default: %(default)s",
    )
    parsers[stream].add_argument("name", choices=STREAMS)
    parsers[stream].add_argument(
        "--model",
        default=".",
        help="folder of the saved model, for the jobs that predict",
    )
    parsers[stream].add_argument(
        "--interval",
        help="keep running and look for new files this often, such as '1 minute'",
    )
    return parser
