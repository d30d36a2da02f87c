"""Ingest raw CSV files for training. Every data line is either stored with its features or quarantined."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doortime.operators.cleaning import with_target
from doortime.operators.features import featurize
from doortime.operators.joins import union_all
from doortime.sources.order_files import OrderFiles
from doortime.sources.tables import write_table

# All lines go to one partitioned table: 'outcome=stored' holds features, 'outcome=quarantined' holds raw text.
LINE_TABLE = "order_lines"


def ingest_files(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Parse each line once, write the result partitioned by outcome, and return per-file statistics of the output.

    Files with the expected columns are accepted, except for their malformed lines. The table is fully overwritten,
    so the job is idempotent: rerunning it, even after a partial failure, neither loses nor duplicates rows.
    """
    files = OrderFiles(lines_df)
    written_df = write_table(
        classify_lines(files), output_dir, LINE_TABLE, partition_by=["outcome"]
    )
    summary_inputs = [
        files.header_checks().select("file_name", "same_columns"),
        written_df.selectExpr(
            "file_name", "outcome = 'stored' AS is_stored", "y", "distance_km"
        ),
    ]
    return (
        union_all(summary_inputs)
        .groupBy("file_name")
        .agg(
            F.expr("max(same_columns) AS accepted"),
            F.expr("count_if(is_stored) AS n_stored"),
            F.expr("count_if(NOT is_stored) AS n_quarantined"),
            F.expr("count(y) AS n_labelled"),
            F.expr("count_if(is_stored) - count(distance_km) AS n_coords_missing"),
            F.expr("avg(distance_km) AS mean_distance_km"),
            F.expr("avg(y) AS mean_y"),
        )
    )


def classify_lines(files: OrderFiles) -> DataFrame:
    """Return every data line with its ``outcome``. Quarantined lines have a ``reason`` and raw text but no parsed fields."""
    lines_df = files.data_lines(only_agreed_files=True)
    validated_df = lines_df.selectExpr(
        "*", "IF(same_columns, flaw, 'unexpected columns') AS reason"
    )
    features_df = featurize(
        with_target(validated_df),
        keep=["file_name", "line_no", "reason", "line_text", "id", "y"],
    )
    return features_df.withColumns(
        {
            "line_text": F.expr("IF(reason IS NULL, NULL, line_text)"),
            "outcome": F.expr("IF(reason IS NULL, 'stored', 'quarantined')"),
        }
    )
