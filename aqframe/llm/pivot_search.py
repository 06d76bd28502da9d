"""Exact search for the greatest inner products by pivot-table elimination.

Vectors get one more coordinate that brings them all to the same length; then a
greater inner product with a query is a smaller distance to it.  Every task
holds a chunk of the candidates with a table of their distances to many
pivots.  By the triangle inequality the table bounds each candidate's
distance to a query from below, hence its inner product from above.
Candidates are evaluated in the order of their bounds, until no bound left reaches
the k-th best product so far; what is left cannot belong to the result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqframe.executors import ship_package

#: Candidates and queries per task, and pivots per chunk of candidates.  Each candidate is sent out once per
#: chunk of queries and the other way round, so chunks of equal size send the least.
CHUNK_CANDIDATES = 32_768
CHUNK_QUERIES = 32_768
PIVOTS = 48

_FIRST_BATCH = 1_024


class PivotTable:
    """A chunk of integer vectors with their distances to pivots."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: int = PIVOTS):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        exact = vectors.shape[1] * float(np.abs(vectors).max(initial=0)) ** 2 < 2**52
        self._numbers = self.vectors.astype(np.float64) if exact else self.vectors
        squares = (self.vectors.astype(np.float64) ** 2).sum(1)
        self._top = squares.max(initial=0.0)
        self._lift = np.sqrt(self._top - squares)
        chosen = np.random.default_rng(5).permutation(len(ids))[:pivots]
        self._pivots = self.vectors[chosen].astype(np.float64)
        self._pivot_squares, self._pivot_lift = squares[chosen], self._lift[chosen]
        product = self.vectors.astype(np.float64) @ self._pivots.T + np.outer(self._lift, self._pivot_lift)
        self._distances = np.sqrt(np.maximum(2 * self._top - 2 * product, 0))

    def bounds(self, query: np.ndarray) -> np.ndarray:
        """An upper bound of the query's inner product with every candidate."""
        query = query.astype(np.float64)
        square = float(query @ query)
        to_pivots = np.sqrt(np.maximum(square + self._top - 2 * (self._pivots @ query), 0))
        apart = np.abs(self._distances - to_pivots).max(axis=1, initial=0.0)
        return (square + self._top - apart**2) / 2 + 1e-9 * (square + self._top) + 1e-3

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and products of the ``k`` best candidates other than the query, ties to smaller ids."""
        bounds = self.bounds(query)
        query = query.astype(self._numbers.dtype)
        order = np.argsort(-bounds, kind="stable")
        at, size = 0, _FIRST_BATCH
        ids, scores = self.ids[:0], np.empty(0, dtype=np.int64)
        while at < len(order) and (len(ids) < k or bounds[order[at]] >= scores[-1]):
            batch = order[at : at + size]
            batch = batch[self.ids[batch] != query_id]
            ids = np.concatenate((ids, self.ids[batch]))
            scores = np.concatenate((scores, (self._numbers[batch] @ query).astype(np.int64)))
            if len(scores) > k:
                limit = np.partition(scores, len(scores) - k)[len(scores) - k]
                ids, scores = ids[scores >= limit], scores[scores >= limit]
            first = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[first], scores[first]
            at, size = at + size, size * 4
        return ids, scores


def greatest_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` greatest inner products of every query, exactly.

    Both tables have ``id`` and ``vector`` (whole numbers, without nulls; shorter vectors count as if
    filled up with zeros).  A candidate with a query's own id is left out for that query.
    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``, ties to the smaller id; fewer
    rows where there are fewer candidates.  Products must fit 64 bits.  A repeated query counts once, an id asked with
    different vectors ranks the products of all of them together, and repeated candidates each take a rank.

    Queries and candidates meet in blocks, so that a task holds a chunk of each,
    whatever their number, and returns ``k`` rows per query.
    """
    ship_package(queries.sparkSession)
    queries = queries.select("id", "vector").distinct()
    size = candidates.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("d")).first()
    asked = queries.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("d")).first()
    parts, blocks = size["n"] // CHUNK_CANDIDATES + 1, asked["n"] // CHUNK_QUERIES + 1
    width = max(size["d"] or 0, asked["d"] or 0)

    def dealt(table: DataFrame, own: str, own_count: int, other: str, other_count: int, asks: bool) -> DataFrame:
        number = F.pmod(F.xxhash64("id"), F.lit(own_count)).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other)
        return table.select("id", "vector", F.lit(asks).alias("asks"), number, every)

    def search(table: pa.Table) -> pa.Table:
        ids, asks = table["id"].to_numpy(), table["asks"].to_numpy()
        vectors = np.zeros((len(ids), width), dtype=np.int64)
        held = table["vector"].combine_chunks()
        lengths = held.value_lengths().to_numpy()
        vectors[np.arange(width) < lengths[:, None]] = held.flatten().to_numpy()
        held = PivotTable(ids[~asks], vectors[~asks])
        found = [(q, *held.best(q, vector, k)) for q, vector in zip(ids[asks].tolist(), vectors[asks], strict=True)]
        none = np.empty(0, dtype=np.int64)
        return pa.table(
            {
                "query_id": np.concatenate([none, *(np.full(len(i), q) for q, i, _ in found)]),
                "id": np.concatenate([none, *(i for _, i, _ in found)]),
                "score": np.concatenate([none, *(s for _, _, s in found)]),
            }
        )

    both = dealt(queries, "block", blocks, "part", parts, True).unionByName(
        dealt(candidates, "part", parts, "block", blocks, False)
    )
    found = both.groupBy("part", "block").applyInArrow(search, "query_id bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
