"""Forests and boosted regression trees on large tables.

Training rows are kept as blocks of small integers: each value's place among at most 32 ranges of its feature.  All trees
of a forest, or the next boosted tree, grow by one level in one pass over the blocks.  A task adds up the targets per
node, feature and range; the summed tables give the best splits, so only such sums and the splits travel.

Targets are rounded to a step so fine that the sums are exact whatever their order, which makes a fit repeatable.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqframe.executors import ship_package
from aqframe.operators.tree_arrays import Tree, add_level, both_sides, drawn, from_pairs, matrix, node_sums, of_children, pair_sums, placed, range_limits, side_sums, smaller_sides

#: Rows in a block.
BLOCK = 1 << 16

#: Rows that the limits between ranges are chosen from; a smaller table is used whole.
SAMPLE = 10_000

#: Rows per task from which a pass over the rows takes longer than starting one.
LARGE = 2_000_000

#: Boosted trees after which residuals are computed from the first targets again.
RESTART = 25


def _grow_tree(blocks: RDD, width: int, depth: int, step: float) -> Tree:
    """Grow one tree on all rows, two levels in a pass: sums over pairs of features also tell those of the next level.

    This saves passes but takes several times the work of a pass per level, so it suits small tables.
    """
    tree = Tree.empty(depth)
    for level in range(0, depth, 2):
        last = level == depth - 1 or width == 1

        def summed(part: Iterable, level: int = level, last: bool = last) -> Iterator[np.ndarray]:
            found = None
            for _, places, target in part:
                target, node = np.rint(target / step) * step, tree.leaves(places, level)
                sums = node_sums(places, node, 1 << level, None, target) if last else pair_sums(places, node, 1 << level, target)
                found = sums if found is None else found + sums
            if found is not None:
                yield found

        sums = reduce(np.add, blocks.mapPartitions(summed).collect())
        single = sums if last else from_pairs(sums, width)
        splits = add_level(tree, level, single)
        if not last:
            add_level(tree, level + 1, of_children(sums, single, *splits))
    return tree


def _grow_trees(blocks: RDD, width: int, depth: int, step: float, trees: int = 1, tried: int | None = None, seed: int = 0) -> list[Tree]:
    """Grow trees together, one level in a pass.

    With ``tried``, each tree has its own bootstrap sample and each node that many random features to split on.  Only
    the smaller side of every split is added up; the other side is what remains of the node above.
    """
    grown = [Tree.empty(depth) for _ in range(trees)]
    smaller, above = [np.ones(1, bool)] * trees, [None] * trees
    for level in range(depth):

        def summed(part: Iterable, level: int = level, smaller: list[np.ndarray] = smaller) -> Iterator[tuple[int, np.ndarray]]:
            found: dict[int, np.ndarray] = {}
            for block, places, target in part:
                target = np.rint(target / step) * step
                for k, tree in enumerate(grown):
                    weight = drawn(seed, k, block) if tried else None
                    sums = side_sums(places, tree.leaves(places, level), smaller[k], weight, target)
                    found[k] = found[k] + sums if k in found else sums
            yield from found.items()

        tables = blocks.mapPartitions(summed)
        if trees > 1:
            found = tables.reduceByKey(np.add, min(trees, blocks.getNumPartitions())).collect()
        else:
            found = [(0, reduce(np.add, [sums for _, sums in tables.collect()]))]
        for k, sums in found:
            above[k] = both_sides(sums, above[k], smaller[k]) if level else sums
            allowed = np.random.default_rng([seed, k, level]).random((1 << level, width)).argsort(axis=1) < tried if tried else None
            smaller[k] = smaller_sides(above[k], *add_level(grown[k], level, above[k], allowed))
    return grown


class TreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """The weighted sum of fitted trees, a stage of pipelines that reads the array column ``features``."""

    limits = Param(Params._dummy(), "limits", "limits between the ranges of each feature")
    trees = Param(Params._dummy(), "trees", "weight, split features, split ranges and leaf values of each tree")
    predictionCol = Param(Params._dummy(), "predictionCol", "name of the column added")

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(predictionCol="prediction")

    @classmethod
    def of(cls, limits: Sequence[np.ndarray], trees: Sequence[tuple[float, Tree]]) -> TreesModel:
        listed = [[weight, tree.feature.tolist(), tree.cut.tolist(), tree.values.tolist()] for weight, tree in trees]
        return cls()._set(limits=[limit.tolist() for limit in limits], trees=listed)

    def named(self, prediction: str) -> TreesModel:
        """This model with another name for its column."""
        return self.copy()._set(predictionCol=prediction)

    def first(self, count: int) -> TreesModel:
        """The model of the first trees only; for boosted trees, the one that a fit with fewer trees gives."""
        return self.copy()._set(trees=self.getOrDefault("trees")[:count])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        limits = [np.array(limit) for limit in self.getOrDefault("limits")]
        trees = [(w, Tree(np.array(f, np.uint8), np.array(c, np.uint8), np.array(v))) for w, f, c, v in self.getOrDefault("trees")]

        def predict(features: pa.Array) -> pa.Array:
            places = placed(matrix(features, len(limits)), limits)
            return pa.array(sum((weight * tree.predict(places) for weight, tree in trees), np.zeros(len(features))))

        ship_package(dataset.sparkSession)
        return dataset.withColumn(self.getOrDefault("predictionCol"), F.arrow_udf(predict, "double")("features"))


class TrainingBlocks:
    """Rows with ``features`` and ``target`` packed for fitting, kept by the executors while in a ``with`` block."""

    def __init__(self, rows: DataFrame, seed: int = 42) -> None:
        ship_package(rows.sparkSession)
        # Rows are drawn by a hash of their content, so samples don't depend on how they are laid out.
        data = rows.select("features", F.col("target").cast("double").alias("target"), F.xxhash64(*rows.columns).alias("hash"))
        n, largest = data.agg(F.count("target"), F.max(F.when(F.abs("target") < math.inf, F.abs("target")))).first()
        if not n:
            raise ValueError("no rows to fit trees on")
        self.rows = n
        drawn = data if n <= SAMPLE else data.filter(F.pmod(F.xxhash64("hash", F.lit(seed)), F.lit(1 << 30)) < int(SAMPLE / n * (1 << 30)))
        sample = np.array([row.features for row in drawn.select("features").collect()])
        self.limits = limits = [range_limits(column) for column in sample.T]
        # Sums of n targets, or of their residuals, stay below 2^52 steps.
        self.step = 2.0 ** (math.ceil(math.log2(max(largest or 0.0, 1e-9) * n)) + 3 - 52)

        def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
                places = np.concatenate([placed(matrix(b.column(0), len(limits)), limits) for b in held], axis=1)
                target = np.concatenate([b.column(1).to_numpy(zero_copy_only=False) for b in held])
                hashes = np.concatenate([b.column(2).to_numpy() for b in held]).astype(np.uint32)
                return pa.RecordBatch.from_arrays([pa.array([places.tobytes()]), pa.array([target.tobytes()]), pa.array([hashes.tobytes()])], ["places", "target", "hashes"])

            held: list[pa.RecordBatch] = []
            for batch in batches:
                if held and sum(map(len, held)) + len(batch) > BLOCK:
                    yield block(held)
                    held = []
                if len(batch):
                    held.append(batch)
            if held:
                yield block(held)

        def unpacked(found: Iterable) -> Iterator[tuple]:
            for row in found:
                yield np.frombuffer(row.hashes, np.uint32), np.frombuffer(row.places, np.uint8).reshape(len(limits), -1), np.frombuffer(row.target)

        blocks = data.mapInArrow(packed, "places binary, target binary, hashes binary").rdd.mapPartitions(unpacked)
        # Hundreds of short passes follow, so one task per core: every further round of tasks adds its own delay.
        tasks = min(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(n / BLOCK))
        self.blocks = blocks.coalesce(min(tasks, blocks.getNumPartitions()), shuffle=True).persist(StorageLevel.MEMORY_AND_DISK)

    def __enter__(self) -> TrainingBlocks:
        return self

    def __exit__(self, *_: object) -> None:
        self.blocks.unpersist()


@dataclass(frozen=True)
class Forest:
    """A random forest: the mean of trees on bootstrap samples, each node split on one of a third of the features."""

    num_trees: int
    max_depth: int
    seed: int

    def fit(self, data: TrainingBlocks) -> TreesModel:
        width = len(data.limits)
        trees = _grow_trees(data.blocks, width, self.max_depth, data.step, self.num_trees, math.ceil(width / 3), self.seed)
        return TreesModel.of(data.limits, [(1.0 / self.num_trees, tree) for tree in trees])


@dataclass(frozen=True)
class Boosted:
    """Gradient-boosted trees for squared loss: each tree is fitted to what the ones before leave over."""

    num_trees: int
    max_depth: int
    rate: float = 0.1

    def fit(self, data: TrainingBlocks) -> TreesModel:
        left, before, trees = data.blocks, None, []
        large = data.rows > LARGE * data.blocks.getNumPartitions()
        for k in range(self.num_trees):
            shape = len(data.limits), self.max_depth, data.step
            tree = _grow_trees(left, *shape)[0] if large else _grow_tree(left, *shape)
            if before:
                before.unpersist()
            # The loss falls at twice the residual, so the rate counts double for all trees but the first.
            trees.append((2.0 * self.rate if k else 1.0, tree))
            before = left if k else None
            # Some steps start from the first blocks, so that a lost block never takes more than RESTART steps to rebuild.
            source, new = (left, trees[-1:]) if len(trees) % RESTART else (data.blocks, list(trees))
            left = source.map(_residuals(new)).persist(StorageLevel.MEMORY_AND_DISK)
        for used in filter(None, (before, left)):
            used.unpersist()
        return TreesModel.of(data.limits, trees)


def _residuals(trees: Sequence[tuple[float, Tree]]) -> Callable[[tuple], tuple]:
    """A function that takes the predictions of some trees off the targets of a block."""

    def without(found: tuple) -> tuple:
        block, places, target = found
        for weight, tree in trees:
            target = target - weight * tree.predict(places)
        return block, places, target

    return without
