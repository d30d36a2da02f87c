"""Test boosted trees and the neural network: accuracy, early stopping and consistency across reruns and saved copies."""

import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from doortime.models import boosting, layers, leaf_medians, network
from doortime.models.boosting import BoostedTrees
from doortime.models.composites import (
    Blend,
    LogTarget,
    FeatureAblation,
    with_held_out_share,
)
from doortime.models.encoders import input_columns
from doortime.models.experiments import BRIEF, EXPERIMENTS
from doortime.models.fitting import TrainingSet, with_predictions
from doortime.models.median import Median
from doortime.models.network import Network
from doortime.models.ridge import Ridge
from doortime.models.validation import predict_out_of_fold
from doortime.operators import reduction
from doortime.operators.reduction import sum_summaries
from doortime.operators.splits import Division, split_k_fold
from doortime.sources.scratch import stage
from doortime.sources.tables import read_table
from tests.support import collect_column, session_settings

TREES = BoostedTrees(step=0.5, max_trees=8, max_leaves=7, min_leaf_rows=20)
NETWORK = Network(hidden=(32, 16), epochs=4, batch_size=32, rate=0.01)


def collect_training_rows(data: TrainingSet):
    return (
        data.with_held_out()
        .where("NOT held_out")
        .selectExpr("y", *input_columns())
        .toArrow()
        .combine_chunks()
    )


@pytest.mark.parametrize("model", [TREES, NETWORK], ids=["trees", "network"])
def test_out_of_fold_predictions_are_accurate_leak_free_and_partition_independent(
    features, model
):
    folds = split_k_fold(features, n_folds=2)
    oof = (
        predict_out_of_fold(folds, {"p": model})
        .toPandas()
        .set_index("row_no")
        .sort_index()
    )
    assert (oof.p - oof.y).abs().mean() < 0.35 * (oof.y - oof.y.median()).abs().mean()

    corrupted_df = stage(
        folds.rows.withColumn("y", F.expr("IF(fold = 0, 500 - y, y)")).repartition(5),
        "spoiled",
    )
    rerun_df = predict_out_of_fold(
        Division(corrupted_df, folds.splits), {"p": model}
    ).where("fold = 0")
    assert collect_column(rerun_df, "p") == list(oof.p[oof.fold == 0])


@pytest.mark.parametrize(
    ("loss", "centre", "fine_cells"),
    [
        ("absolute", np.median, 4096),
        ("absolute", np.median, 3),
        ("squared", np.mean, 3),
    ],
)
def test_leaf_values_equal_learning_rate_times_residual_median_or_mean(
    features, monkeypatch, loss, centre, fine_cells
):
    monkeypatch.setattr(leaf_medians, "FINE_CELLS", fine_cells)
    data = TrainingSet.of_all(features)
    (forest,), (batch,) = (
        data.fit(replace(TREES, loss=loss)).members,
        collect_training_rows(data).to_batches(),
    )
    bins, residuals = forest.binner.bins(batch), batch["y"].to_numpy() - forest.base
    assert len(forest.trees) == TREES.max_trees and centre(residuals) == pytest.approx(
        0, abs=1e-9
    )
    for tree, (training_error, _) in zip(forest.trees, forest.curve[1:], strict=True):
        leaf_ids = tree.leaves(bins, forest.binner.widths)
        assert (
            2 <= tree.n_leaves <= TREES.max_leaves
            and np.bincount(leaf_ids).min() >= TREES.min_leaf_rows
        )
        expected = [
            TREES.step * centre(residuals[leaf_ids == i]) for i in range(tree.n_leaves)
        ]
        np.testing.assert_allclose(tree.values, expected, rtol=1e-9, atol=1e-12)
        residuals = residuals - tree.values[leaf_ids]
        assert training_error == pytest.approx(np.abs(residuals).mean())


def test_leaf_medians_converge_from_any_initial_bracket():
    rng = np.random.default_rng(0)
    skewed = 1e9 + rng.random(4000) ** 9
    groups = [
        [5.0],
        [1.0, 9.0],
        [2.0] * 50,
        rng.normal(size=9001),
        skewed,
        [-1e300, 0, 1e-300, 7],
    ]
    leaf_ids = np.repeat(range(len(groups)), list(map(len, groups)))
    residuals = np.concatenate(groups)
    brackets = leaf_medians.Brackets(
        np.full(len(groups), 3.0), np.full(len(groups), 4.0), n_cells=16
    )
    while not brackets.is_settled:
        partial_counts = brackets.count(leaf_ids[::2], residuals[::2]), brackets.count(
            leaf_ids[1::2], residuals[1::2]
        )
        brackets = brackets.narrowed(partial_counts[0] + partial_counts[1])
    assert list(brackets.low) == list(map(np.median, groups))


@pytest.mark.parametrize(
    "model",
    [replace(TREES, max_trees=3), replace(NETWORK, epochs=3)],
    ids=["trees", "network"],
)
def test_held_out_share_is_configurable_and_zero_disables_early_stopping(
    features, model
):
    data = TrainingSet.of_all(features)
    assert [
        data.with_held_out(share).where("held_out").count() for share in (0, 0.1, 0.25)
    ] == [0, 200, 500]
    no_holdout_model = with_held_out_share(LogTarget(replace(model, patience=1)), 0)
    (member,) = data.fit(no_holdout_model).inner.members
    assert (member.rounds_run, member.best_round) == (3, None)


def test_network_runs_all_epochs_on_large_table(features):
    assert all(
        e.candidates["mlp"].epochs > e.candidates["mlp"].patience
        for e in EXPERIMENTS.values()
    )
    replicated_df = features.selectExpr("*", "explode(sequence(0, 169)) AS copy")
    data = TrainingSet.of_all(
        replicated_df.withColumn("row_no", F.expr("row_no * 170 + copy"))
    )
    (trained,) = data.fit(
        replace(BRIEF.candidates["mlp"], hidden=(4,), epochs=4)
    ).members
    assert (
        data.fitted_target().distributions[0][0].n > 300_000 and trained.rounds_run == 4
    )


def test_extreme_feature_value_gives_finite_prediction(features):
    fitted = TrainingSet.of_all(features).fit_all({"p": replace(NETWORK, epochs=1)})
    assert np.isfinite(
        collect_column(
            with_predictions(features.withColumn("distance_km", F.lit(1e300)), fitted),
            "p",
        )
    ).all()


def test_boosting_stops_early_when_validation_error_plateaus(features):
    noise_df = features.withColumn("y", F.expr("CAST(xxhash64(row_no) % 50 AS DOUBLE)"))
    (forest,) = (
        TrainingSet.of_all(noise_df)
        .fit(replace(TREES, step=1.0, max_trees=200, patience=2))
        .members
    )
    training_errors, validation_errors = np.array(forest.curve).T
    assert np.all(np.diff(training_errors) <= 1e-12)
    assert (
        len(forest.trees)
        == len(validation_errors) - 1
        == validation_errors.argmin() + 2
    )


def test_no_op_boosting_rounds_skip_data_passes(features, monkeypatch):
    passes = []
    monkeypatch.setattr(
        boosting,
        "sum_summaries",
        lambda *args: passes.append(1) or sum_summaries(*args),
    )
    (forest,) = (
        TrainingSet.of_all(features.where("row_no < 60"))
        .fit(BoostedTrees(held_out_share=0))
        .members
    )
    assert (
        forest.rounds_run == 600
        and len(passes) < 20
        and forest.curve[-1] == pytest.approx(forest.curve[0])
    )


def test_checkpointing_residuals_preserves_learning_curve(features, monkeypatch):
    (expected,) = TrainingSet.of_all(features).fit(TREES).members
    monkeypatch.setattr(boosting, "REWRITE_AFTER", 3)
    (checkpointed,) = TrainingSet.of_all(features).fit(TREES).members
    np.testing.assert_allclose(checkpointed.curve, expected.curve, rtol=1e-12)


@pytest.mark.parametrize(
    ("module", "model"),
    [(boosting, TREES), (network, NETWORK)],
    ids=["trees", "network"],
)
def test_cache_eviction_preserves_learning_curve(
    spark, features, monkeypatch, module, model
):
    def clear_cache_and_sum(*args):
        spark.catalog.clearCache()
        return sum_summaries(*args)

    (expected,) = TrainingSet.of_all(features).fit(model).members
    monkeypatch.setattr(module, "sum_summaries", clear_cache_and_sum)
    assert TrainingSet.of_all(features).fit(model).members[0].curve == expected.curve


@pytest.mark.parametrize("loss", layers.LOSSES)
def test_network_gradient_matches_finite_differences(loss):
    rng = np.random.default_rng(0)
    widths = (4, 5, 3, 1)
    weights = layers.initial_weights(widths, rng).astype(np.float64)
    batch = rng.normal(size=(9, 4)), 2 * rng.normal(size=9)

    def evaluate(params: np.ndarray):
        return layers.loss_and_gradient(
            params, widths, *batch, loss, 0.25, np.random.default_rng(1)
        )

    numerical_grad = [
        (evaluate(weights + h)[0] - evaluate(weights - h)[0]) / 2e-6 / 9
        for h in 1e-6 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(evaluate(weights)[1], numerical_grad, atol=1e-7)


def test_network_stops_early_and_keeps_its_best_weights(features, monkeypatch):
    monkeypatch.setattr(network, "MAX_TURN_ROWS", 600)
    data = TrainingSet.of_all(
        features.withColumn("y", F.expr("CAST(xxhash64(row_no) % 50 AS DOUBLE)"))
    )
    (trained,) = data.fit(replace(NETWORK, epochs=60, patience=2)).members
    errors = [error for _, error in trained.curve]
    assert (
        len(errors) == trained.best_epoch + 2
        and trained.best_epoch == np.argmin(errors) + 1
    )
    held_out_df = (
        data.with_held_out().where("held_out").selectExpr("y", *input_columns())
    )
    (batch,) = held_out_df.toArrow().combine_chunks().to_batches()
    assert np.abs(
        trained.predict(batch) - batch["y"].to_numpy()
    ).mean() == pytest.approx(min(errors))


@pytest.mark.parametrize(
    "build",
    [
        lambda: Network(loss="hinge"),
        lambda: Network(epochs=0),
        lambda: BoostedTrees(loss="huber"),
        lambda: BoostedTrees(step=2),
        lambda: BoostedTrees(held_out_share=1),
        lambda: Ridge(penalty=0),
        lambda: FeatureAblation(Median(), ("id",)),
        lambda: Blend((Median(),), (0.5, 0.5)),
    ],
)
def test_invalid_hyperparameters_raise_value_error(build):
    with pytest.raises(ValueError):
        build()


def record_distributed_passes(features, monkeypatch) -> tuple[list[int], list[dict]]:
    """Return each pass's task count and result when splits span several tasks, asserting that the fit is unchanged."""
    folds = split_k_fold(features, n_folds=3)
    task_counts = []
    results = []

    def sum_summaries_spy(blocks_df, *args):
        task_counts.append(blocks_df.rdd.getNumPartitions())
        results.append(sum_summaries(blocks_df, *args))
        return results[-1]

    expected = TrainingSet(folds).fit(replace(TREES, max_trees=4)).members
    monkeypatch.setattr(boosting, "MIN_TASK_ROWS", 100)
    monkeypatch.setattr(boosting, "sum_summaries", sum_summaries_spy)
    with session_settings(
        features.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}
    ):
        distributed = TrainingSet(folds).fit(replace(TREES, max_trees=4)).members
    np.testing.assert_allclose(
        [forest.curve for forest in distributed],
        [forest.curve for forest in expected],
        rtol=1e-12,
    )
    return task_counts, results


def test_boosting_pass_uses_one_task_per_core(spark, features, monkeypatch):
    assert set(record_distributed_passes(features, monkeypatch)[0]) == {
        spark.sparkContext.defaultParallelism
    }


def test_large_leaf_medians_converge_in_one_pass():
    rng = np.random.default_rng(0)
    leaf_ids = rng.integers(8, size=4_000_000)
    residuals = rng.normal(scale=4, size=4_000_000)
    brackets = leaf_medians.Brackets.from_coarse_counts(
        leaf_medians.coarse_histogram(leaf_ids, 8, residuals, 12), 12
    )
    brackets = brackets.narrowed(brackets.count(leaf_ids, residuals))
    assert brackets.is_settled and list(brackets.low) == [
        np.median(residuals[leaf_ids == i]) for i in range(8)
    ]


def test_driver_collects_split_points_and_medians_but_not_histograms(
    features, monkeypatch
):
    assert (
        max(
            len(pickle.dumps(result))
            for result in record_distributed_passes(features, monkeypatch)[1]
        )
        < 10_000
    )


def test_checkpointing_residuals_preserves_task_count(spark, features, monkeypatch):
    monkeypatch.setattr(boosting, "REWRITE_AFTER", 2)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        assert set(record_distributed_passes(features, monkeypatch)[0]) == {
            spark.sparkContext.defaultParallelism
        }


def record_network_passes(features, monkeypatch) -> list[tuple[int, int]]:
    """Return each pass's task count and cached row count for a network with 16 shards and two sync rounds per epoch."""
    passes = []

    def sum_summaries_spy(df, *args):
        passes.append((df.rdd.getNumPartitions(), df.count()))
        return sum_summaries(df, *args)

    monkeypatch.setattr(network, "_layout", lambda n_rows: (16, 2))
    monkeypatch.setattr(network, "sum_summaries", sum_summaries_spy)
    TrainingSet.of_all(features).fit(replace(NETWORK, epochs=1))
    return passes


def test_sync_round_reads_one_packed_block_per_shard_with_multiple_shards_per_task(
    features, monkeypatch
):
    assert record_network_passes(features, monkeypatch)[:2] == [(8, 16), (8, 16)]


def test_driver_collects_one_network_per_sync_round_regardless_of_shard_count(
    features, monkeypatch
):
    collected_row_counts, total = [], reduction._total
    original_to_arrow = type(features).toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        if "summary" in table.column_names and "state" in total(table)[0]:
            collected_row_counts.append(table.num_rows)
        return table

    monkeypatch.setattr(type(features), "toArrow", to_arrow_spy)
    record_network_passes(features, monkeypatch)
    assert collected_row_counts == [1, 1]


def test_sync_rounds_that_bypass_driver_train_identical_networks(features, monkeypatch):
    monkeypatch.setattr(network, "MAX_TURN_ROWS", 250)
    folds = split_k_fold(features, n_folds=2)
    model = replace(NETWORK, epochs=2)
    passes = []
    expected_members = TrainingSet(folds).fit(model).members
    monkeypatch.setattr(network, "MAX_FOLLOWED_BYTES", 0)
    monkeypatch.setattr(
        network, "sum_summaries", lambda *args: passes.append(1) or sum_summaries(*args)
    )
    for actual, expected in zip(
        TrainingSet(folds).fit(model).members, expected_members, strict=True
    ):
        assert actual.curve == expected.curve and np.array_equal(
            actual.weights, expected.weights
        )
    assert len(passes) == model.epochs + 1


@pytest.fixture
def batch_setting(spark):
    """Unset the Arrow batch size limit, yield its config key and restore the previous value on teardown."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous = spark.conf.get(conf_key, None)
    spark.conf.unset(conf_key)
    yield conf_key
    spark.conf.unset(conf_key)
    if previous is not None:
        spark.conf.set(conf_key, previous)


def test_boosting_limits_arrow_batch_size_for_large_blocks(
    spark, features, monkeypatch, batch_setting
):
    large_blocks_df = spark.range(24, numPartitions=1).selectExpr(
        "binary(repeat(string(id % 10), 1000000)) AS bins"
    )
    batch_sizes = set()

    def sum_summaries_spy(*args):
        batch_sizes.update(
            sum_summaries(
                large_blocks_df,
                lambda batches: ({batch.num_rows: 1} for batch in batches),
                1,
            )
        )
        return sum_summaries(*args)

    monkeypatch.setattr(boosting, "sum_summaries", sum_summaries_spy)
    TrainingSet.of_all(features).fit_all(
        {str(n): replace(TREES, max_trees=n, max_leaves=2) for n in (1, 3)}
    )
    assert max(batch_sizes) <= 5 and spark.conf.get(batch_setting, None) is None


def test_boosting_preserves_user_configured_batch_size(spark, features, batch_setting):
    spark.conf.set(batch_setting, "9m")
    TrainingSet.of_all(features).fit(replace(TREES, max_trees=1, max_leaves=2))
    assert spark.conf.get(batch_setting) == "9m"
