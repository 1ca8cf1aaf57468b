from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor

from foldwise import limits
from foldwise.models.forest import splits
from foldwise.models.forest.model import ForestModel
from foldwise.operators.blocks import Block, Blocks
from foldwise.queries import models
from foldwise.runtime import materialize, get_shared_dir
from tests import brute_force
from tests.support import (
    to_sorted_pandas,
    make_rows,
    make_feature_names,
    make_binary_dataset,
)


@pytest.fixture(
    params=[limits.TASK_ROWS.default, 60], ids=["in tasks", "by histograms"]
)
def both_growths(request, configure):
    configure(limits.TASK_ROWS.setting, request.param)


@pytest.fixture(scope="module")
def spark_ml_scores(spark, medium_dir) -> np.ndarray:
    """Return reference scores from an MLlib regressor; the classifier merges same-class leaves, coarsening its scores."""
    screenings, values = brute_force.load_cleaned_table(
        medium_dir, "screenings", labeled=True
    )
    scale = brute_force.median_scaler(values)
    labels = screenings.outcome.to_numpy(int)
    assemble = VectorAssembler(
        inputCols=make_feature_names(values), outputCol="features"
    ).transform
    forest = RandomForestRegressor(
        numTrees=50,
        maxDepth=8,
        minInstancesPerNode=5,
        featureSubsetStrategy="2",
        weightCol="weight",
        seed=1,
    ).fit(
        assemble(
            make_rows(spark, scale(values), labels, weight=brute_force.balanced(labels))
        )
    )
    referrals_df = assemble(
        make_rows(
            spark, scale(brute_force.load_cleaned_table(medium_dir, "referrals")[1])
        )
    )
    return np.array(
        [
            row.prediction
            for row in forest.transform(referrals_df).orderBy("row_id").collect()
        ]
    )


def _make_tied_dataset(n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Generate low-cardinality features with many ties. A third of the rows have identical feature values."""
    values, labels = make_binary_dataset(n, 4, seed)
    values = (3 * values).round()
    values[::3] = 1
    return values, labels


def _gini_impurity(weights: np.ndarray, labels: np.ndarray) -> float:
    positive_weight = weights @ labels
    total_weight = weights.sum()
    return 2 * positive_weight * (total_weight - positive_weight) / total_weight


@pytest.mark.parametrize(
    "task_rows", [limits.TASK_ROWS.default, 1_000], ids=["in tasks", "by histograms"]
)
def test_random_forest_scores_match_spark_ml(
    spark, medium_dir, configure, spark_ml_scores, task_rows
):
    configure(limits.TASK_ROWS.setting, task_rows)
    scores = to_sorted_pandas(
        models.random_forest(spark, medium_dir), "referral_id"
    ).score
    assert np.abs(scores - spark_ml_scores).mean() < 0.025


def test_tree_nodes_form_full_trees_with_child_weights_summing_to_parent(
    spark, odd_dir
):
    nodes = to_sorted_pandas(models.tree_nodes(spark, odd_dir)).set_index(
        ["tree_no", "node_no"]
    )
    split_nodes = nodes[nodes.left_no != -1].reset_index()
    additive_cols = ["n_samples", "weight_0", "weight_1"]
    left, right = (
        nodes.loc[list(zip(split_nodes.tree_no, child_ids)), additive_cols]
        for child_ids in (split_nodes.left_no, split_nodes.right_no)
    )
    np.testing.assert_allclose(
        left.to_numpy() + right.to_numpy(), split_nodes[additive_cols]
    )
    assert (
        len(nodes) == 2 * len(split_nodes) + 100
        and split_nodes.n_samples.min() >= 20
        and nodes.n_samples.min() >= 5
    )


def test_predict_rejects_saved_forest_with_unknown_features(spark, odd_dir):
    forest = ForestModel(("f0",), models.load_forest(spark, odd_dir).nodes)
    with pytest.raises(ValueError, match="feature other than f0"):
        forest.predict(make_rows(spark, [[1.0]]))


def test_histograms_are_aggregated_over_concatenated_blocks(spark):
    values = make_binary_dataset(600, 2)[0]
    df = make_rows(spark, values, fit=np.arange(600, dtype=np.int32) % 2).repartition(
        10
    )
    blocks = Blocks(
        Blocks.pack(df, make_feature_names(values)).materialized().table.coalesce(1), 1
    )

    def count_blocks_and_rows(block: Block):
        yield block.fit, np.array([1, len(block.ids)])

    totals = blocks.decided(
        count_blocks_and_rows, 2, lambda fit, total: total.tobytes()
    )
    assert {fit: np.frombuffer(total).tolist() for fit, total in totals.items()} == {
        0: [1, 300],
        1: [1, 300],
    }
