"""Tests for physical plans: column pruning, predicate pushdown, shuffles and Python UDF usage."""

import re

import pytest
from doortime.queries import (
    baselines,
    encoding,
    preparation,
    profiling,
    scoring,
    splitting,
)
from doortime.sources.scratch import StagedTable
from doortime.sources.tables import read_table


@pytest.fixture
def plan_of(spark, odd_dir, capsys, monkeypatch):
    original_init = StagedTable.__init__

    def explain_and_stage(table: StagedTable, df, label: str) -> None:
        df.explain("formatted")
        original_init(table, df, label)

    def capture_plan(query, with_stored_steps: bool = False) -> str:
        monkeypatch.setattr(
            StagedTable,
            "__init__",
            explain_and_stage if with_stored_steps else original_init,
        )
        query(spark, odd_dir).explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_scans_prune_unused_columns(plan_of):
    assert get_scanned_columns(plan_of(scoring.tolerance_shares)) == [
        {"model_name", "y_true", "y_pred"}
    ]
    log_columns, order_columns = get_scanned_columns(plan_of(scoring.cell_errors))
    assert len(log_columns) == 4 and len(order_columns) == 7


def test_best_model_filter_is_pushed_down_to_scan(plan_of):
    assert "EqualTo(model_name,tree_v1)" in plan_of(
        scoring.winner_error_analysis, with_stored_steps=True
    )


@pytest.mark.parametrize(
    "query",
    [
        splitting.assign_folds,
        splitting.assign_courier_folds,
        baselines.ridge_out_of_fold,
    ],
)
def test_fold_assignment_and_linear_predictions_avoid_shuffles_and_python_udfs(
    plan_of, query
):
    assert not re.search("Exchange|Python|Arrow", plan_of(query))


@pytest.mark.parametrize(
    "query", [preparation.ablate_features, profiling.co_missing, scoring.slice_errors]
)
def test_ablation_co_missing_and_slice_queries_scan_orders_once(plan_of, query):
    plan = plan_of(query, with_stored_steps=True)
    assert (
        sum("road_traffic_density" in columns for columns in get_scanned_columns(plan))
        == 1
    )
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan)


def test_dense_encoding_avoids_python_udfs(plan_of):
    assert not re.search("Python|Arrow", plan_of(encoding.encode_dense))
