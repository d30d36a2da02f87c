"""Queries that ingest order files, export prediction files and validate both."""

from pyspark.sql import DataFrame, SparkSession

from doortime.operators import gates, submissions
from doortime.operators.cleaning import clean, with_target
from doortime.operators.joins import join_key_aggregates, stage_with_size
from doortime.plans.ingestion import ingest_files
from doortime.queries import inputs
from doortime.schema import ORDER_FIELDS
from doortime.sources.data_folder import DataFolder
from doortime.sources.order_files import OrderFiles
from doortime.sources.prediction_files import (
    read_prediction_files,
    write_prediction_files,
)
from doortime.sources.tables import read_table, dataframe_from_rows

_BATCH_COLUMN = "batch_name"


def read_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the data lines of the order files into raw string fields with a common schema, plus the target in minutes."""
    lines_df = OrderFiles(read_table(spark, data_dir, "order_file_lines")).data_lines()
    return with_target(lines_df).selectExpr(
        "file_name", "line_no", "flaw IS NOT NULL AS rejected", *ORDER_FIELDS, "y"
    )


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order file's header with the 19 expected columns and report any differences."""
    return OrderFiles(read_table(spark, data_dir, "order_file_lines")).header_checks()


def files_to_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write features for the valid order lines, quarantine the rest, and return per-file ingestion statistics."""
    return ingest_files(
        read_table(spark, data_dir, "order_file_lines"),
        inputs.resolve_output_folder(spark, output_dir),
    )


def validate_run_inputs(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Run the four data quality checks that precede training. If ``strict``, raise ``CheckFailed`` on a failure."""
    data_folder = DataFolder(spark, data_dir)
    checks = gates.check_inputs(
        data_folder.train(), data_folder.test(), data_folder.template()
    )
    if strict:
        gates.enforce(checks)
    rows = (
        (check.check_name, check.n_checked, check.n_failed, check.passed)
        for check in checks
    )
    return dataframe_from_rows(
        spark,
        rows,
        "check_name string, n_checked bigint, n_failed bigint, passed boolean",
    )


def train_test_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap in dates and couriers between training and test orders, which random folds assume."""
    tables = (
        read_table(spark, data_dir, name) for name in ("train_orders", "test_orders")
    )
    return gates.train_test_overlap(
        *(clean(table.select("order_date", "delivery_person_id")) for table in tables)
    )


def check_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each submitted batch has the template's ids in the same order and only finite predictions."""
    return _validate_batches(_read_numbered_batches(spark, data_dir), data_dir)


def write_submission_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each accepted batch to a prediction file, and return the rows read back from those files."""
    batches_df = _read_numbered_batches(spark, data_dir)
    submission_dir = f"{inputs.resolve_output_folder(spark, output_dir)}/handed_in"
    validation_df = _validate_batches(batches_df, data_dir).selectExpr(
        _BATCH_COLUMN, "n_rows AS n", "accepted"
    )
    validation_df, size = stage_with_size(validation_df, "verdicts")
    write_prediction_files(
        join_key_aggregates(batches_df, validation_df, _BATCH_COLUMN, size).filter(
            "accepted"
        ),
        submission_dir,
        per=_BATCH_COLUMN,
    )
    return read_prediction_files(spark, submission_dir, per=_BATCH_COLUMN)


def submission_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submitted batch's prediction count, mean, range and first ids, along with the training mean."""
    batches_df = read_table(spark, data_dir, "submitted_predictions")
    return submissions.submission_summary(
        batches_df, inputs.read_targets(spark, data_dir)
    )


def _read_numbered_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return submissions.in_file_order(
        read_table(spark, data_dir, "submitted_predictions"), per=_BATCH_COLUMN
    )


def _validate_batches(batches_df: DataFrame, data_dir: str) -> DataFrame:
    template_df = DataFolder(batches_df.sparkSession, data_dir).template()
    return submissions.check_against_template(
        batches_df, template_df, per=_BATCH_COLUMN
    )
