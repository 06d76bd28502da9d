"""Forests and boosted trees grown from sums over partitions."""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.functions import array_to_vector

from aqframe.operators import tree_arrays as A
from aqframe.operators import trees
from aqframe.operators.trees import Boosted, Forest, TrainingBlocks, TreesModel


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up numbers whose target depends on two features together.
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 4))
    y = 3 * x[:, 0] + 2 * x[:, 1] * x[:, 2] + rng.normal(scale=0.2, size=3000)
    return spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "features array<double>, target double").repartition(3).cache()


def _predicted(model, rows):
    return np.array([r[0] for r in model.transform(rows).orderBy("target").select("prediction").collect()])


def test_boosted_trees_equal_those_of_the_machine_learning_package(rows):
    with TrainingBlocks(rows) as blocks:
        model = Boosted(6, 4).fit(blocks)
    vectors = rows.withColumn("features", array_to_vector("features"))
    expected = _predicted(GBTRegressor(labelCol="target", maxIter=6, maxDepth=4).fit(vectors), vectors)
    assert np.mean(np.isclose(_predicted(model, rows), expected, atol=1e-6)) > 0.99


def test_a_forest_repeats_and_can_be_stored(rows, tmp_path):
    with TrainingBlocks(rows) as blocks:
        model, again = (Forest(5, 6, 1).fit(blocks) for _ in range(2))
    found = _predicted(model, rows)
    model.save(str(tmp_path / "model"))
    assert (found == _predicted(again, rows)).all() and (found == _predicted(TreesModel.load(str(tmp_path / "model")), rows)).all()
    y = np.sort([r[0] for r in rows.select("target").collect()])
    assert np.abs(found - y).mean() < 0.6 * np.abs(y - y.mean()).mean()


def test_packed_rows_take_a_byte_per_feature_and_one_number(rows):
    with TrainingBlocks(rows) as blocks:
        sizes = blocks.blocks.map(lambda b: (b[1].nbytes + b[2].nbytes, len(b[2]))).collect()
    assert sum(size for size, _ in sizes) == 12 * sum(n for _, n in sizes) == 12 * rows.count()


def test_two_levels_from_one_pass_equal_two_passes():
    rng = np.random.default_rng(5)
    places, target = rng.integers(0, 32, (3, 500)).astype(np.uint8), rng.integers(0, 9, 500).astype(float)
    tree, node = A.Tree.empty(2), np.zeros(500, np.uint8)
    pairs = A.pair_sums(places, node, 1, target)
    single = A.from_pairs(pairs, 3)
    assert (single == A.node_sums(places, node, 1, None, target)).all()
    below = A.of_children(pairs, single, *A.add_level(tree, 0, single))
    assert (below == A.node_sums(places, tree.leaves(places, 1), 2, None, target)).all()


def test_sums_of_the_smaller_sides_give_those_of_all_nodes():
    rng = np.random.default_rng(7)
    places, target, weight = rng.integers(0, 32, (3, 900)).astype(np.uint8), rng.integers(0, 9, 900).astype(float), rng.poisson(1, 900).astype(float)
    tree, above, smaller = A.Tree.empty(4), None, np.ones(1, bool)
    for level in range(4):
        node = tree.leaves(places, level)
        sums = A.side_sums(places, node, smaller, weight, target)
        assert not level or sums[0, 0].sum() <= weight.sum() / 2
        above = A.both_sides(sums, above, smaller) if level else sums
        assert (above == A.node_sums(places, node, 1 << level, weight, weight * target)).all()
        smaller = A.smaller_sides(above, *A.add_level(tree, level, above))


def test_boosted_trees_of_large_tables_equal_those_of_small_ones(rows, monkeypatch):
    with TrainingBlocks(rows) as blocks:
        small = Boosted(4, 5).fit(blocks)
        monkeypatch.setattr(trees, "LARGE", 0)
        monkeypatch.setattr(trees, "pair_sums", None)
        assert Boosted(4, 5).fit(blocks).getOrDefault("trees") == small.getOrDefault("trees")
