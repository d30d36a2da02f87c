"""Report tables for profiling orders before training and evaluating predictions after training."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from doortime.models.validation import materialise_features
from doortime.operators import (
    correlation,
    distributions,
    evaluation,
    missingness,
    slices,
    target_effects,
)
from doortime.operators.features import count_feature_kinds
from doortime.operators.submissions import submission_summary
from doortime.schema import NUMERIC_FEATURES, TRAFFIC
from doortime.session import run_concurrently
from doortime.sources import filesystem
from doortime.sources.scratch import stage
from doortime.sources.tables import write_table

PREANALYSIS_SECTIONS = ("missing", "target", "features", "correlations", "levels")
POSTANALYSIS_SECTIONS = ("leaderboard", "errors", "submission")

TARGET_BINS = 45

TableBuilders = Mapping[str, Callable[[], DataFrame]]


@dataclass(frozen=True)
class ReportOptions:
    """Configuration for the report tables.

    Attributes:
        correlation_method: Method used to compute and name the correlation tables.
        redundant_from: Correlation threshold at or above which a feature pair is reported as redundant.
        min_missing_share: Fields are listed only if their fraction of missing values exceeds this.
        max_levels: Number of levels listed per feature, longest delivery times first.
        error_slices: Slices used to break down the best model's errors.
    """

    correlation_method: str = "spearman"
    redundant_from: float = 0.9
    min_missing_share: float = 0.0
    max_levels: int = 12
    error_slices: Sequence[str] = slices.ERROR_ANALYSIS_SLICES


DEFAULT_REPORT_OPTIONS = ReportOptions()


@dataclass(frozen=True)
class WrittenTable:
    """A report table read back from storage after writing."""

    name: str
    section: str
    rows: DataFrame
    n_rows: int


def write_preanalysis(
    labelled_orders_df: DataFrame,
    output_dir: str,
    sections: Collection[str] = PREANALYSIS_SECTIONS,
    features_df: DataFrame | None = None,
    options: ReportOptions = DEFAULT_REPORT_OPTIONS,
) -> list[WrittenTable]:
    """Write profiling tables for raw orders with a target ``y``. Pass ``features_df`` to reuse materialised features."""
    spark = labelled_orders_df.sparkSession
    _validate_sections(sections, PREANALYSIS_SECTIONS)
    if features_df is None and set(sections) - {"missing", "target"}:
        features_df = materialise_features(labelled_orders_df)

    def prepare_missing() -> TableBuilders:
        patterns_df = stage(
            missingness.absence_patterns(labelled_orders_df), "absence-patterns"
        )
        return {
            "missing_share": lambda: missingness.missing_share(
                patterns_df, options.min_missing_share
            ),
            "missing_rows": lambda: missingness.missing_rows(patterns_df),
            "co_missing": lambda: missingness.co_missing(patterns_df),
        }

    def prepare_target() -> TableBuilders:
        targets_df = labelled_orders_df if features_df is None else features_df
        return {
            "target_stats": lambda: distributions.column_stats(targets_df, "y"),
            "target_histogram": lambda: distributions.histogram(
                targets_df, "y", TARGET_BINS
            ),
            "target_box_by_traffic": lambda: target_effects.target_boxes(
                labelled_orders_df, TRAFFIC
            ),
        }

    def prepare_features() -> TableBuilders:
        filesystem.write_json(
            spark,
            f"{output_dir}/feature_kinds.json",
            count_feature_kinds(features_df.columns),
        )
        return {
            "feature_summary": lambda: distributions.feature_summary(
                features_df, NUMERIC_FEATURES
            )
        }

    def prepare_correlations() -> TableBuilders:
        method = options.correlation_method
        matrix = correlation.correlation_matrix(
            features_df, NUMERIC_FEATURES, method, target="y"
        )
        tables = {
            f"{method}_with_target": correlation.against(matrix, "y"),
            f"{method}_matrix": correlation.among(matrix, NUMERIC_FEATURES),
            "redundant_pairs": correlation.strong_pairs(
                matrix, NUMERIC_FEATURES, options.redundant_from
            ),
        }
        coefficient_col = correlation.METHODS[method]
        return {
            name: partial(table.withColumnRenamed, "r", coefficient_col)
            for name, table in tables.items()
        }

    def prepare_levels() -> TableBuilders:
        return {
            "level_effects": lambda: target_effects.level_effects(
                features_df, top=options.max_levels
            )
        }

    section_builders = dict(
        zip(
            PREANALYSIS_SECTIONS,
            (
                prepare_missing,
                prepare_target,
                prepare_features,
                prepare_correlations,
                prepare_levels,
            ),
        )
    )
    return _write_sections(
        spark,
        {name: section_builders[name] for name in section_builders if name in sections},
        output_dir,
    )


def write_postanalysis(
    predictions_df: DataFrame,
    best_model_name: str | None,
    output_dir: str,
    labels_df: DataFrame | None = None,
    batches_df: DataFrame | None = None,
    targets_df: DataFrame | None = None,
    sections: Collection[str] = POSTANALYSIS_SECTIONS,
    options: ReportOptions = DEFAULT_REPORT_OPTIONS,
) -> list[WrittenTable]:
    """Write evaluation tables for stored predictions, including an error analysis of the best model.

    See ``build_labelled_errors`` for ``labels_df``. If ``batches_df`` is given, the submission section compares its
    test predictions with the training targets in ``targets_df``.
    """
    _validate_sections(sections, POSTANALYSIS_SECTIONS)
    best_model_df = evaluation.filter_by_model(predictions_df, best_model_name)

    def prepare_leaderboard() -> TableBuilders:
        return {
            "model_leaderboard": lambda: evaluation.leaderboard(predictions_df),
            "fold_scores": lambda: evaluation.fold_scores(best_model_df),
        }

    def prepare_errors() -> TableBuilders:
        errors_df = slices.build_labelled_errors(
            evaluation.filter_scorable(best_model_df), labels_df
        )
        return {
            "winner_error_analysis": lambda: slices.rank_worst_slices(
                errors_df, options.error_slices
            ),
            "residual_histogram": lambda: evaluation.residual_histogram(best_model_df),
            "residual_sample": lambda: evaluation.residual_sample(best_model_df),
        }

    def prepare_submission() -> TableBuilders:
        return (
            {}
            if batches_df is None
            else {
                "submission_summary": lambda: submission_summary(batches_df, targets_df)
            }
        )

    section_builders = dict(
        zip(
            POSTANALYSIS_SECTIONS,
            (prepare_leaderboard, prepare_errors, prepare_submission),
        )
    )
    selected_builders = {
        name: section_builders[name] for name in section_builders if name in sections
    }
    return _write_sections(predictions_df.sparkSession, selected_builders, output_dir)


def rename_to_rho(correlations_df: DataFrame) -> DataFrame:
    """Rename column ``r`` to ``rho``, the conventional name for Spearman's coefficient."""
    return correlations_df.withColumnRenamed("r", "rho")


def _validate_sections(requested: Collection[str], supported: Collection[str]) -> None:
    if unknown_sections := sorted(set(requested) - set(supported)):
        raise ValueError(
            f"no such sections: {unknown_sections}; there are {list(supported)}"
        )


def _write_sections(
    spark: SparkSession,
    sections: Mapping[str, Callable[[], TableBuilders]],
    output_dir: str,
) -> list[WrittenTable]:
    """Write the tables of all sections concurrently, overwriting existing tables with the same name."""

    def build_and_write(
        section: str, name: str, build_table: Callable[[], DataFrame]
    ) -> WrittenTable:
        written_df = write_table(build_table(), output_dir, name)
        return WrittenTable(name, section, written_df, written_df.count())

    def write_section(section: str) -> list[WrittenTable]:
        return run_concurrently(
            spark,
            (
                partial(build_and_write, section, *table)
                for table in sections[section]().items()
            ),
        )

    tables_by_section = run_concurrently(
        spark, (partial(write_section, section) for section in sections)
    )
    return [table for tables in tables_by_section for table in tables]
