"""Tests that all models and encodings retain every level of a high-cardinality feature."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from doortime.models.boosting import BoostedTrees
from doortime.models.fitting import TrainingSet, with_predictions
from doortime.models.network import Network
from doortime.models.ridge import Ridge
from doortime.sources.scratch import stage
from tests import plain_ridge
from tests.support import collect_column

SLOW_LEVEL = "level 299"


@pytest.fixture(scope="module")
def data(features) -> TrainingSet:
    """Build a training set of 8,000 orders with 3,000 ``type_of_order`` levels.

    299 levels have 17 orders each, ``SLOW_LEVEL`` has 16 orders that take 100 minutes longer, and the rest are rare.
    """
    replicated_df = features.selectExpr(
        "* EXCEPT (row_no)",
        "explode(sequence(row_no DIV 3 * 4, row_no DIV 3 * 4 + 3)) AS row_no",
    )
    level_col = F.expr(
        "'level ' || IF(row_no < 5099, row_no DIV 17, 300 + row_no % 2700)"
    )
    target_col = F.expr(f"y + IF(type_of_order = '{SLOW_LEVEL}', 100, 0)")
    return TrainingSet.of_all(
        stage(
            replicated_df.withColumn("type_of_order", level_col).withColumn(
                "y", target_col
            ),
            "features",
        )
    )


@pytest.mark.parametrize(
    "model",
    [
        Ridge(),
        BoostedTrees(
            loss="squared", step=0.7, max_trees=4, max_leaves=7, min_leaf_rows=10
        ),
        Network(
            hidden=(8,),
            loss="squared",
            dropout=0,
            epochs=12,
            batch_size=64,
            rate=0.03,
            held_out_share=0,
        ),
    ],
    ids=["ridge", "trees", "network"],
)
def test_model_learns_effect_of_300th_most_frequent_level(data, model):
    counts = data.level_counts()[0][1]
    assert len(counts) == 3000 and counts.most_common()[299][0] == SLOW_LEVEL
    slow_df = data.rows.where(F.col("type_of_order") == SLOW_LEVEL)
    fitted_models = data.fit_all({"p": model})
    baseline_df = slow_df.withColumn("type_of_order", F.lit("level 7"))
    prediction_diffs = np.subtract(
        *(
            collect_column(with_predictions(df, fitted_models), "p")
            for df in (slow_df, baseline_df)
        )
    )
    assert prediction_diffs.mean() > 40


def test_dense_vectors_one_hot_encode_every_level(data):
    (encoder,) = data.dense_encoders()
    edge_case_col = F.expr(
        "CASE row_no WHEN 0 THEN 'a' WHEN 500 THEN 'level 50x' WHEN 1000 THEN NULL ELSE type_of_order END"
    )
    sample_df = data.rows.where("row_no % 500 = 0").withColumn(
        "type_of_order", edge_case_col
    )
    expected = plain_ridge.vectors(
        data.rows.toPandas(), sample_df.toPandas().sort_values("row_no")
    )[:, 1:]
    np.testing.assert_allclose(
        collect_column(encoder.with_vector(sample_df), "vector"), expected, atol=1e-9
    )
