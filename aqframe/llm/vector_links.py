"""Near copies among embeddings by a subspace pigeonhole join.

Unit vectors with a cosine of at least ``t`` have a squared distance of at most
``2 - 2t``.  After a seeded rotation the vectors are cut into blocks of few
dimensions; in at least one block a linked pair then differs by no more than the
block's proportional share of that budget.  Pairs within range in a block are
verified by their exact cosine, and counted in the first block that brings them together.

Equal vectors are joined as one.  Each vector lies in one chunk, with others of the same
nearest pivot, and every two chunks are compared by a task of their own, block by
block as far as their ranges meet.  Tasks read the chunks where they are stored, so disk space grows
with the vectors and not with their pairs.  Only counts and the links that span a group leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqframe.executors import ship_package
from aqframe.llm.components import connected_components, least_connected
from aqframe.llm.storage import Workspace

#: Vectors per pivot and pivots at most, and vectors and bytes per chunk, beyond which the vectors of a pivot are cut.
CELL_VECTORS = 8_000
MOST_PIVOTS = 32
CHUNK_VECTORS = 32_000
CHUNK_BYTES = 32_000_000

#: Vectors of either chunk compared at once.
_ROWS = 512
_COLUMNS = 4_096
#: Pairs verified at once, and the share of possible pairs from which whole blocks are compared first.
_PAIRS = 50_000
_DENSE = 0.01


def is_usable(vector: Column, allow_zero: bool = False) -> Column:
    """Whether a vector is there and holds only finite numbers (and one that is not 0)."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vector.isNotNull() & (F.size(vector) > 0) & ~broken
    return F.coalesce(usable if allow_zero else usable & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1, scaled first so that no square over- or underflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@cache
def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same on every worker."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def block_slices(size: int, blocks: int) -> list[slice]:
    edges = np.linspace(0, size, min(blocks, size) + 1).astype(int)
    return [slice(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def _block_budget(part: slice, size: int, threshold: float) -> float:
    return (2 - 2 * threshold) * (part.stop - part.start) / size + 1e-9


def _ranges_meet(a: np.ndarray, b: np.ndarray, budget: float) -> bool:
    """Whether two sets of points can hold a pair within a squared distance, going by their centres and radii."""
    centres = a.mean(0), b.mean(0)
    radii = [np.linalg.norm(points - centre, axis=1).max() for points, centre in zip((a, b), centres, strict=True)]
    return np.linalg.norm(centres[0] - centres[1]) <= sum(radii) + budget**0.5 + 1e-6


def _may_be_in_range(a: np.ndarray, b: np.ndarray, budget: float) -> np.ndarray:
    """Pairs within a squared distance, and perhaps some just beyond it: one product in single precision."""
    half_a, half_b = (a**2).sum(1)[:, None] / -2, (b**2).sum(1)[:, None] / -2
    left = np.hstack((a, half_a, np.ones_like(half_a))).astype(np.float32)
    right = np.hstack((b, np.ones_like(half_b), half_b)).astype(np.float32)
    return left @ right.T >= -budget / 2 - 1e-5


def linked_pairs(probes: np.ndarray, listed: np.ndarray, block: int, blocks: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the linked pairs of a probe and a listed vector that this block is the first to show."""
    size = probes.shape[1]
    parts = block_slices(size, blocks)
    budgets = [_block_budget(part, size, threshold) for part in parts]
    near = _may_be_in_range(probes[:, parts[block]], listed[:, parts[block]], budgets[block])
    found = [np.empty((2, 0), dtype=np.int64)]
    if np.count_nonzero(near) > near.size * _DENSE:  # one product then costs less than many single pairs
        near &= probes @ listed.T >= threshold - 1e-9
    left, right = np.divmod(np.flatnonzero(near), near.shape[1])
    for at in range(0, len(left), _PAIRS):
        pair = np.stack((left[at : at + _PAIRS], right[at : at + _PAIRS]))
        a, b = probes[pair[0]], listed[pair[1]]
        apart = (a - b) ** 2
        fits = np.einsum("ij,ij->i", a, b) >= threshold
        fits &= apart[:, parts[block]].sum(1) <= budgets[block]
        for part, budget in zip(parts[:block], budgets, strict=False):
            fits &= apart[:, part].sum(1) > budget
        found.append(pair[:, fits])
    left, right = np.concatenate(found, axis=1)
    return left, right


def _chunk_links(
    chunks: tuple[np.ndarray, np.ndarray], ids: tuple[np.ndarray, np.ndarray], copies: tuple[np.ndarray, np.ndarray], same: bool, blocks: int, threshold: float
) -> pa.RecordBatch:
    """Link counts of the vectors of two chunks, or of one with itself, and edges that span the linked groups."""
    one, two = chunks
    counts = [np.zeros(len(part), dtype=np.int64) for part in chunks]
    edges = [(ids[0][:0], ids[0][:0])]
    for block, part in enumerate(block_slices(one.shape[1], blocks)):
        if not same and not _ranges_meet(one[:, part], two[:, part], _block_budget(part, one.shape[1], threshold)):
            continue
        for at in range(0, len(one), _ROWS):
            for to in range(at // _COLUMNS * _COLUMNS if same else 0, len(two), _COLUMNS):
                left, right = linked_pairs(one[at : at + _ROWS], two[to : to + _COLUMNS], block, blocks, threshold)
                left, right = at + left, to + right
                if same:
                    left, right = left[left < right], right[left < right]
                if len(left):
                    np.add.at(counts[0], left, copies[1][right])
                    np.add.at(counts[1], right, copies[0][left])
                    edges.append(least_connected(ids[0][left], ids[1][right]))
    nodes, least = least_connected(*(np.concatenate(side) for side in zip(*edges, strict=True)))
    linked = [own[found > 0] for own, found in zip(ids, counts, strict=True)]
    columns = [
        np.concatenate((*linked, nodes)),
        np.concatenate((*linked, least)),
        np.concatenate((*(found[found > 0] for found in counts), np.zeros(len(nodes), np.int64))),
    ]
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["id", "other", "links"])


def similar_vectors(
    vectors: DataFrame, threshold: float = 0.9, blocks: int = 4, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Link vectors whose cosine, in double precision, is ``threshold`` or more.

    Ids are whole numbers.  Returns one row per vector: ``id``, ``n_links`` (other vectors linked
    with it) and ``component_id`` (the smallest id reachable by links, its own included).  Vectors that are
    null, empty, zero or hold null or non-finite components are linked with nothing, nor are
    vectors of different length with each other.  Other columns are not read.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    workspace = Workspace(spark, "similar-vectors")
    vector = F.col(vector_col)
    keys = [F.when(is_usable(vector), F.xxhash64(F.lit(seed), vector)).alias(f"d{seed}") for seed in (1, 2)]
    all_rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), vector.cast("array<double>").alias("vector"), *keys)
    usable = all_rows.where("d1 is not null")
    distinct = usable.groupBy("d1", "d2").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.min("vector").alias("vector")
    )
    distinct = workspace.store(distinct)
    count = distinct.count()
    wanted = min(MOST_PIVOTS, count // CELL_VECTORS + 1)
    sample = distinct.select("vector").orderBy(F.xxhash64("id")).limit(wanted).collect()
    pivots = {}
    for row in sample:
        pivots.setdefault(len(row["vector"]), []).append(row["vector"])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(2)
            sizes = column.value_lengths().to_numpy()
            for size in np.unique(sizes):
                picked = pa.array(np.flatnonzero(sizes == size))
                rows = unit_rows(column.take(picked).flatten().to_numpy().reshape(-1, size))
                centres = unit_rows(np.array(pivots.get(int(size), [np.eye(size)[0]])))
                cell = (rows @ centres.T).argmax(1).astype(np.int32)
                held = pa.array([v.tobytes() for v in rows @ rotation(int(size))], pa.binary())
                columns = [batch.column(0).take(picked), batch.column(1).take(picked), pa.array(np.full(len(rows), size, np.int32)), pa.array(cell), held]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "copies", "size", "cell", "held"])

    cells = distinct.select("id", "copies", "vector").mapInArrow(assign, "id bigint, copies bigint, size int, cell int, held binary")
    most = F.least(F.lit(CHUNK_VECTORS), F.ceil(F.lit(CHUNK_BYTES) / (8 * F.col("size"))))
    parts = cells.groupBy("size", "cell").agg((F.floor(F.count("*") / most) + 1).cast("int").alias("parts"))
    # One row per pivot and length of vectors.
    first = F.sum("parts").over(Window.orderBy("size", "cell")) - F.col("parts")
    parts = workspace.store(parts.withColumn("first", first))
    chunk = (F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts"))).cast("int")
    dealt = cells.join(parts, ["size", "cell"]).select(chunk.alias("chunk"), "size", "id", "copies", "held")

    def pack(table: pa.Table) -> pa.Table:
        packed = {name: [table[name].to_numpy().tobytes()] for name in ("id", "copies")}
        packed["held"] = [b"".join(v.as_py() for v in table["held"])]
        return pa.table({"chunk": table["chunk"][:1], "size": table["size"][:1], **packed})

    chunks = workspace.store(dealt.groupBy("chunk").applyInArrow(pack, "chunk int, size int, id binary, copies binary, held binary"))
    # One chunk per partition, so that a task of the product below holds two of them.
    alone = chunks.repartitionById(max(parts.agg(F.sum("parts")).first()[0] or 0, 1), F.col("chunk"))
    one, two = (alone.select(*[F.col(name).alias(f"{name}_{side}") for name in alone.columns]) for side in "ab")
    pairs = one.hint("shuffle_replicate_nl").join(two, F.expr("size_a = size_b and chunk_a <= chunk_b"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                held = {name: batch.column(name)[row] for name in batch.schema.names}
                sides = {name: tuple(np.frombuffer(held[f"{name}_{side}"].as_buffer(), np.int64) for side in "ab") for name in ("id", "copies")}
                matrices = tuple(np.frombuffer(held[f"held_{side}"].as_buffer()).reshape(-1, held["size_a"].as_py()) for side in "ab")
                yield _chunk_links(matrices, sides["id"], sides["copies"], held["chunk_a"].as_py() == held["chunk_b"].as_py(), blocks, threshold)

    found = pairs.mapInArrow(compare, "id bigint, other bigint, links bigint")
    found = workspace.store(found)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select("id", "other"), workspace).withColumnRenamed("node", "id")
    groups = distinct.drop("vector").join(links, "id", "left").join(components, "id", "left").select(
        "d1",
        "d2",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    joined = all_rows.drop("vector").join(groups, ["d1", "d2"], "left")
    return joined.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
