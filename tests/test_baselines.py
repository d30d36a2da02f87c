"""Test the median and ridge queries on edge-case data against a reference model fitted per split."""

import numpy as np
import pandas as pd
import pytest

from doortime.models import ridge, validation
from doortime.models.median import Median
from doortime.models.validation import predict_out_of_fold
from doortime.operators.features import ABLATIONS
from doortime.operators.splits import Division
from doortime.queries import baselines
from tests import plain_ridge
from tests.support import (
    assert_same_rows,
    collect_column,
    make_random_orders,
    write_data_folder,
)


@pytest.fixture(scope="module")
def tables(odd_dir):
    return plain_ridge.read_features(odd_dir)


def assert_close(actual, expected):
    np.testing.assert_allclose(actual, expected, rtol=1e-9, atol=1e-9)


def test_ridge_coefficients_match_reference(spark, odd_dir, tables):
    actual = (
        baselines.ridge_coefficients(spark, odd_dir).toPandas().sort_values("position")
    )
    assert_close(actual.weight, plain_ridge.fit_ridge_coefficients(tables[0]))
    assert list(actual.position) == list(range(-1, len(actual) - 1))
    assert actual.weight[actual.feature == "restaurant_longitude"].item() == 0


def test_out_of_fold_fits_only_on_other_folds(spark, odd_dir, tables):
    ridge_oof, median_oof = (
        query(spark, odd_dir).toPandas().sort_values("row_no", ignore_index=True)
        for query in (baselines.ridge_out_of_fold, baselines.median_out_of_fold)
    )
    assert list(ridge_oof.fold) == list(median_oof.fold)
    for fold in range(5):
        held_out = tables[0][ridge_oof.fold == fold]
        train = tables[0][ridge_oof.fold != fold]
        assert_close(
            ridge_oof.prediction[held_out.index], plain_ridge.predict(train, held_out)
        )
        assert set(median_oof.prediction[held_out.index]) == {train.y.median()}


def test_forward_week_evaluation_fits_only_on_earlier_weeks(spark, odd_dir, tables):
    dated_orders = tables[0].dropna(subset="order_date").set_index("row_no")
    week = (
        pd.to_datetime(dated_orders.order_date).dt.to_period("W").dt.start_time.dt.date
    )
    actual = (
        baselines.forward_week_evaluation(spark, odd_dir).toPandas().set_index("row_no")
    )
    assert sorted(actual.index) == list(dated_orders.index[week > week.min()])
    for week_start, group in actual.groupby("week_start"):
        train = dated_orders[week < week_start]
        assert set(week[group.index]) == {week_start}
        assert set(zip(group.n_train, group.median_prediction)) == {
            (len(train), train.y.median())
        }
        assert_close(
            group.ridge_prediction,
            plain_ridge.predict(train, dated_orders.loc[group.index]),
        )


def test_leave_city_out_fits_only_on_other_cities(spark, odd_dir, tables):
    cities = tables[0].driver_city.fillna("unknown")
    actual = baselines.leave_city_out_ridge(spark, odd_dir).collect()
    assert sorted(row.driver_city for row in actual) == sorted(cities.unique())
    for city, *metrics in actual:
        held_out = tables[0][cities == city]
        train = tables[0][cities != city]
        error = plain_ridge.predict(train, held_out) - held_out.y
        assert_close(
            metrics,
            [
                len(held_out),
                len(train),
                error.abs().mean(),
                (error**2).mean() ** 0.5,
                error.mean(),
            ],
        )


def test_log_target_excludes_rows_with_undefined_log(spark, odd_dir, tables):
    train, test = tables[0].query("y > -1"), tables[1]
    actual = baselines.ridge_log_target(spark, odd_dir).toPandas().sort_values("row_no")
    assert_close(actual.plain_prediction, plain_ridge.predict(train, test))
    assert_close(
        actual.log_prediction,
        np.expm1(plain_ridge.predict(train.assign(y=np.log1p(train.y)), test)),
    )


def test_ablation_masks_features_in_fit_and_prediction(spark, odd_dir, tables):
    actual = {
        row.variant: row
        for row in baselines.ridge_feature_ablation(spark, odd_dir).collect()
    }
    for variant, ablated in {"full": (), **ABLATIONS}.items():
        train, feed = (
            table.dropna(subset="y").assign(**dict.fromkeys(ablated, 0.0))
            for table in tables[::2]
        )
        mae = np.abs(plain_ridge.predict(train, feed) - feed.y).mean()
        row = actual[variant]
        assert_close(
            [row.n, row.mae, row.mae_change], [len(feed), mae, mae - actual["full"].mae]
        )


def test_slice_errors_from_model_match_reference(spark, odd_dir, tables):
    feed = tables[2].dropna(subset="y")
    error = np.abs(plain_ridge.predict(tables[0], feed) - feed.y)
    actual = (
        baselines.slice_errors_from_model(spark, odd_dir)
        .toPandas()
        .sort_values("label")
    )
    mae_by_traffic = error.groupby(feed.road_traffic_density.fillna("unknown")).mean()
    assert_close(actual.query("slice == 'traffic'").mae, mae_by_traffic)
    assert_close(actual.overall_mae, error.mean())
    assert_close(actual.groupby("slice").share.sum(), [1, 1])


def test_out_of_fold_supports_custom_split(features):
    df = features.selectExpr(
        "*", "CASE WHEN row_no < 100 THEN -1 WHEN row_no < 130 THEN 0 END AS fold"
    )
    predictions = predict_out_of_fold(Division(df, [{-1}]), {"p": Median()}).toPandas()
    assert sorted(predictions.row_no) == list(range(100, 130, 3))
    assert set(predictions.p) == {
        np.median(collect_column(features.where("row_no < 100"), "y"))
    }


def test_single_labelled_order_supports_fit_but_not_cross_validation(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path, train_orders=[make_random_orders(1)[0] | {"time_taken_min": "31"}]
    )
    assert_close(
        collect_column(
            baselines.ridge_coefficients(spark, data_dir), "weight", "position"
        ),
        [31] + [0] * 26,
    )
    for query in (
        baselines.ridge_out_of_fold,
        baselines.leave_city_out_ridge,
        baselines.forward_week_evaluation,
    ):
        assert query(spark, data_dir).isEmpty()


def test_iterative_solver_matches_reference(spark, odd_dir, tables, monkeypatch):
    monkeypatch.setattr(ridge, "MAX_DIRECT_UNKNOWNS", 5)
    actual = collect_column(
        baselines.ridge_coefficients(spark, odd_dir), "weight", "position"
    )
    assert_close(actual, plain_ridge.fit_ridge_coefficients(tables[0]))


@pytest.mark.parametrize(
    "query", [baselines.leave_city_out_ridge, baselines.forward_week_evaluation]
)
def test_fitting_splits_in_batches_preserves_results(
    spark, odd_dir, monkeypatch, query
):
    expected_df = query(spark, odd_dir)
    monkeypatch.setattr(validation, "SPLITS_AT_ONCE", 3)
    assert_same_rows(query(spark, odd_dir), expected_df)
