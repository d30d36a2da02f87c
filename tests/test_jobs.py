"""Tests for jobs run through the CLI and the Python API: outputs, skipped steps and error handling."""

import csv
import json
from dataclasses import replace
from pathlib import Path

import pytest

from doortime.cli import main
from doortime.models.experiments import Experiment
from doortime.plans.analysis import ReportOptions, write_postanalysis
from doortime.queries import files, inputs, own_experiment
from doortime.schema import ORDER_FIELDS, RAW_TARGET, SOURCE_COLUMNS
from tests.odd_rows import HEADER, to_csv_line
from tests.support import collect_column, make_random_orders


@pytest.fixture
def csv_dir(tmp_path) -> Path:
    train = make_random_orders(200)
    test = make_random_orders(12, seed=9)
    lines_by_file = {
        "train.csv": [
            HEADER,
            *(
                to_csv_line([order[name] for name in (*ORDER_FIELDS, RAW_TARGET)])
                for order in train
            ),
        ],
        "test.csv": [
            ",".join(SOURCE_COLUMNS),
            *(to_csv_line([order[name] for name in ORDER_FIELDS]) for order in test),
        ],
        "Sample_Submission.csv": [
            "ID,Time_taken (min)",
            *(f"{order['id']},0" for order in test),
        ],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")
    return tmp_path


def read_json(directory: Path, name: str):
    return json.loads((directory / name).read_text())


def list_file_names(directory: Path) -> set[str]:
    return {path.name for path in directory.iterdir() if not path.name.startswith(".")}


def read_prediction_lines(directory: Path) -> list[list[str]]:
    return list(csv.reader((directory / "predictions.csv").read_text().splitlines()))


def test_train_from_csv_then_predict_without_training_data(spark, csv_dir, capsys):
    output_dir = csv_dir / "output"
    path_args = ["--data", str(csv_dir), "--output", str(output_dir)]
    assert (
        main(
            [
                "train",
                *path_args,
                "--models",
                "ridge,median",
                "--folds",
                "3",
                "--rows",
                "150",
                "--seed",
                "7",
            ]
        )
        == 0
    )
    assert "The winner, ridge, by traffic" in capsys.readouterr().out
    run_record = read_json(output_dir, "run_record.json")
    report = read_json(output_dir, "metrics.json")
    assert [
        run_record[name] for name in ("n_train", "n_test", "seed", "candidates")
    ] == [150, 12, 7, "median,ridge"]
    assert {model["model_name"] for model in report["models"]} == {
        "median",
        "ridge",
        "median_log",
        "median_by_courier",
    }
    for model in report["models"]:
        assert (
            len(model["folds"]) == 3
            and len(model["slices"]) == 8
            and model["fit_seconds"] > 0
        )
    assert read_json(output_dir, "model.json")["cv_mae"] == pytest.approx(
        report["leaderboard"][0]["mae"]
    )

    prediction_lines = read_prediction_lines(output_dir)
    assert [line[0] for line in prediction_lines] == [
        "ID",
        *(f"0x{i:x}" for i in range(12)),
    ]
    (csv_dir / "train.csv").unlink()
    assert main(["predict", *path_args]) == 0
    assert read_prediction_lines(output_dir) == prediction_lines


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["predict"], "no saved model"),
        (["train", "--models", "forest"], "forest"),
        (["train", "--models", ""], "one or more"),
        (["train", "--experiment", "unheard_of"], "no experiment"),
        (["train", "--experiment", "json:loads"], "no experiment"),
        (["train", "--experiment", "no_such_module:EXPERIMENT"], "no experiment"),
        (["ladder", "--only", "forest"], "no variant"),
        (["profile", "--sections", "colours"], "colours"),
        (["train", "--strict"], "target_complete"),
    ],
)
def test_cli_exits_with_error_message_and_writes_no_output(
    spark, odd_dir, tmp_path, capsys, arguments, message
):
    assert main([*arguments, "--data", odd_dir, "--output", str(tmp_path)]) == 2
    assert message in capsys.readouterr().err
    assert not list_file_names(tmp_path)


def test_ingest_profile_and_stream_commands(spark, odd_dir, csv_dir):
    assert (
        main(
            ["ingest", "--data", f"{csv_dir}/*.csv", "--output", f"{csv_dir}/ingested"]
        )
        == 0
    )
    assert (
        spark.read.parquet(
            f"{csv_dir}/ingested/order_lines.parquet/outcome=stored"
        ).count()
        == 212
    )
    assert (
        main(
            [
                "profile",
                "--data",
                odd_dir,
                "--output",
                f"{csv_dir}/profile",
                "--sections",
                "levels",
            ]
        )
        == 0
    )
    assert list_file_names(csv_dir / "profile") == {"level_effects.parquet"}
    assert (
        main(
            [
                "stream",
                "slice-errors",
                "--data",
                odd_dir,
                "--output",
                f"{csv_dir}/stream",
            ]
        )
        == 0
    )
    assert list_file_names(csv_dir / "stream") == {"checkpoint", "table"}


def test_user_defined_experiment_runs_and_quarantines_malformed_line(
    spark, csv_dir, monkeypatch
):
    (csv_dir / "users_module.py").write_text(
        "from doortime.models.experiments import Experiment\n"
        "from doortime.models.ridge import Ridge\n"
        "worst = {'worst': 'max(abs(y_pred - y_true))'}\n"
        "MINE = Experiment('mine', {}, {'stiff': Ridge(1e6)}, variants={'loose': Ridge()}, metrics=worst)\n"
    )
    # Append a deliberately malformed line with an unclosed quote.
    with (csv_dir / "train.csv").open("a") as train_file:
        train_file.write('\n0x99,"never closed')
    monkeypatch.syspath_prepend(csv_dir)
    output_dir = csv_dir / "output"
    prediction_dir = csv_dir / "elsewhere"
    options = [
        "--experiment",
        "users_module:MINE",
        "--prediction-file",
        f"{prediction_dir}/predictions.csv",
    ]
    assert (
        main(["train", "--data", str(csv_dir), "--output", str(output_dir), *options])
        == 0
    )

    report = read_json(output_dir, "metrics.json")
    assert (
        report["experiment"],
        report["best"],
        report["leaderboard"][0]["model_name"],
    ) == ("mine", "stiff", "loose")
    assert all(
        model["metrics"]["worst"] == max(f["worst"] for f in model["folds"])
        for model in report["models"]
    )
    assert read_json(output_dir, "diagnostics.json")[0]["worst"] > 0
    assert len(
        read_prediction_lines(prediction_dir)
    ) == 13 and "predictions.csv" not in list_file_names(output_dir)
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantined_lines.parquet").drop(
        "file_name"
    )
    assert quarantined_df.collect() == [(202, "unclosed quote", '0x99,"never closed')]


def test_example_experiment_uses_custom_split_limits_and_metric(
    spark, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.001"
    results = (
        own_experiment.run_own_experiment(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index("model_name")
    )
    assert results.role.to_dict() == {
        "hgb_own": "variant",
        "ridge_own": "candidate",
        "median": "candidate",
    }
    assert (
        list(results.index[results.is_winner])
        == list(results.n_written.dropna().index)
        == ["ridge_own"]
    )
    assert (
        results.n_written.ridge_own == len(read_prediction_lines(tmp_path)) - 1
        and results.mae.idxmin() == "hgb_own"
    )
    targets = inputs.read_targets(spark, data_dir).toPandas()
    fold = targets.row_no % 3
    errors = (
        targets.y - fold.map({k: targets.y[fold != k].median() for k in range(3)})
    ).abs()
    assert list(results.loc["median", ["mae", "within_10min"]]) == pytest.approx(
        [errors.mean(), (errors <= 10).mean()]
    )
    assert read_json(tmp_path, "model.json")["limits"]["max_rating"] == 6
    assert read_json(tmp_path, "run_record.json")["n_folds"] == 3


def test_report_options_are_applied_to_output_tables(spark, odd_dir, tmp_path):
    options = "--correlation-method pearson --redundant-from 0.2 --min-missing-share 0.02 --max-levels 2".split()
    path_args = ["--data", odd_dir, "--output", str(tmp_path)]
    assert (
        main(
            [
                "profile",
                *path_args,
                "--sections",
                "missing,correlations,levels",
                *options,
            ]
        )
        == 0
    )
    tables = {
        path.stem: spark.read.parquet(str(path)).toPandas()
        for path in tmp_path.glob("*.parquet")
    }
    assert {"pearson_matrix", "pearson_with_target"} < set(tables) and tables[
        "level_effects"
    ].place.max() == 2
    assert 0.2 <= tables["redundant_pairs"].r.abs().min() < 0.9
    assert tables["missing_share"].share.min() > 0.02
    assert len(tables["missing_share"]) < tables["co_missing"].given_field.nunique()

    log_df = inputs.prediction_log(spark, odd_dir)
    labels = inputs.load_order_labels(spark, odd_dir)
    festival_options = ReportOptions(error_slices=["festival"])
    error_table = write_postanalysis(
        log_df,
        "net_v1",
        str(tmp_path),
        labels,
        sections=["errors"],
        options=festival_options,
    )[0]
    assert set(collect_column(error_table.rows, "slice", "label")) == {"festival"}


def test_postanalysis_writes_only_selected_sections_and_overwrites_on_rerun(
    spark, odd_dir, tmp_path
):
    log_df = inputs.prediction_log(spark, odd_dir)
    for best_model, n_folds in (("net_v1", 3), ("lone", 1)):
        tables = write_postanalysis(
            log_df, best_model, str(tmp_path), sections=["leaderboard"]
        )
        assert tables[1].n_rows == n_folds
    assert list_file_names(tmp_path) == {
        "model_leaderboard.parquet",
        "fold_scores.parquet",
    }
