"""Tests for CSV ingestion, prediction file output and keyed table upserts."""

import csv
import io
import random
import re

import pytest
from doortime.plans.prediction_store import PredictionStore
from doortime.queries import files, files_sql, inputs, scoring_sql
from doortime.sources import filesystem
from doortime.sources.keyed_table import INDEX_FILE, KeyedTable
from doortime.sources.tables import dataframe_from_rows
from tests.support import assert_same_rows, collect_column, run_sql


def test_ingestion_is_idempotent_and_records_quarantine_reasons(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        summary_df = files.files_to_feature_table(spark, odd_dir, str(tmp_path))
    assert_same_rows(summary_df, run_sql(odd_dir, files_sql.FILES_TO_FEATURE_TABLE))
    reasons = collect_column(
        spark.read.parquet(f"{tmp_path}/order_lines.parquet/outcome=quarantined"),
        "reason",
        "line_no",
    )
    assert set(reasons) == {"unclosed quote", "surplus fields", "unexpected columns"}


def test_rerun_removes_stale_batch_files(spark, odd_dir, empty_dir, tmp_path):
    files.write_submission_file(spark, odd_dir, str(tmp_path))
    assert len(list(tmp_path.rglob("*.csv"))) == 4
    assert files.write_submission_file(spark, empty_dir, str(tmp_path)).isEmpty()
    assert not list(tmp_path.rglob("*.csv"))


def test_keyed_table_keeps_latest_row_across_replays_crashes_and_compaction(
    spark, tmp_path
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "key string, age int",
        ("key",),
        newest_by=("age",),
        merge_after=3,
    )
    assert table.read().isEmpty()
    for version, rows in [
        (0, [("a", 1), ("a", 2), (None, 1)]),
        (1, [("a", 0), ("b", 1)]),
        (1, [("b", 9)]),
    ]:
        table.upsert(dataframe_from_rows(spark, rows, table.schema), version)
    # Restore the previous index to simulate a crash just before the upsert commits.
    previous_index = (tmp_path / INDEX_FILE).read_bytes()
    table.upsert(dataframe_from_rows(spark, [("lost", 1)], table.schema))
    filesystem.write_bytes(spark, f"{tmp_path}/{INDEX_FILE}", previous_index)
    assert set(table.read().collect()) == {("a", 2), ("b", 1), (None, 1)}
    table.upsert(dataframe_from_rows(spark, [(None, 5)], table.schema))
    assert set(table.read().collect()) == {("a", 2), ("b", 1), (None, 5)}
    assert all("version=2" in path for path in table.read().inputFiles())


def test_merging_overlapping_batches_matches_single_merge(spark, odd_dir, tmp_path):
    log_df = inputs.prediction_log(spark, odd_dir)
    store = PredictionStore(spark, str(tmp_path), range_width=200)
    for predicate in (
        "entry_no % 2 = 1",
        "entry_no % 2 = 0 OR entry_no < 50",
        "entry_no % 2 = 1",
    ):
        store.merge(log_df.filter(predicate), inputs.read_targets(spark, odd_dir))
    assert_same_rows(store.read(), run_sql(odd_dir, scoring_sql.STITCH_PREDICTIONS))


def test_merge_reads_and_writes_only_affected_key_range(
    spark, odd_dir, tmp_path, monkeypatch
):
    log_df = inputs.prediction_log(spark, odd_dir)
    targets_df = inputs.read_targets(spark, odd_dir)
    store = PredictionStore(spark, str(tmp_path), range_width=20)
    scanned_files = []
    original_scan = KeyedTable._scan
    store.merge(log_df, targets_df)
    files_before = set(tmp_path.rglob("*.parquet"))

    def spy_scan(table: KeyedTable, folders):
        scanned_files.extend((df := original_scan(table, folders)).inputFiles())
        return df

    def get_key_ranges(paths) -> set[str]:
        return {re.search(r"key_range=(\d+)", str(path))[1] for path in paths}

    monkeypatch.setattr(KeyedTable, "_scan", spy_scan)
    store.merge(log_df.filter("train_row_no BETWEEN 20 AND 39"), targets_df)
    assert len(get_key_ranges(files_before)) > 2 and get_key_ranges(
        scanned_files
    ) == get_key_ranges(set(tmp_path.rglob("*.parquet")) - files_before) == {"1"}
