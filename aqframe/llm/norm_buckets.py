"""Ranked lexical search with impact vectors in buckets by length.

A document's impact vector holds, per term, how much the term counts there; an item's vector holds
the weights of its terms; a score is their inner product.  Each task orders its documents' vectors by length
and cuts them into buckets.  For an item, in turn:

- a bucket whose longest vector cannot reach the item's k-th best score so far (Cauchy-Schwarz) ends the search;
- inside a bucket, the products of the item's heaviest terms are summed first, and the lengths of what is left
  of both vectors bound the rest of each score;
- documents that can still reach the k-th score are scored exactly, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqframe.executors import ship_package
from aqframe.llm.storage import Workspace
from aqframe.llm.words import word_fingerprints

#: Different terms of items searched for in one go, documents ordered together in a task, and documents per bucket.
ITEM_TERMS = 1_000_000
CHUNK_DOCUMENTS = 16_384
BUCKET_DOCUMENTS = 4_096

_FOCUS = 0.8
_SAFE = 1 + 1e-9
_LAST_ID = np.iinfo(np.int64).max

_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def term_prints(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """Fingerprints of each text's terms: runs of ASCII letters, digits and characters beyond ASCII, A-Z read as a-z."""
    marked = ((t or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES) for t in texts)
    return word_fingerprints(t.decode("utf-8", "surrogatepass") for t in marked)


def counted_terms(table: DataFrame, vocabulary: np.ndarray | None = None) -> DataFrame:
    """``id``, ``size`` (terms with repeats), ``terms`` and ``times`` for the rows of ``id`` and ``text`` that have terms.

    With a sorted ``vocabulary``, terms are places in it, and others only add to the size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes, terms, times = [], [], [], []
            for row, prints in enumerate(term_prints(t.as_py() for t in batch.column(1))):
                if len(prints) == 0:
                    continue
                rows.append(row)
                sizes.append(len(prints))
                if vocabulary is not None:
                    at = np.minimum(np.searchsorted(vocabulary, prints), len(vocabulary) - 1)
                    prints = at[vocabulary[at] == prints]
                found, repeats = np.unique(prints, return_counts=True)
                terms.append(found.view(np.int64))
                times.append(repeats)
            ends = np.cumsum([0, *map(len, terms)], dtype=np.int32)
            none = [np.empty(0, dtype=np.int64)]
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(none + held))) for held in (terms, times)]
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(sizes, pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "size", "terms", "times"])

    kind = table.schema["id"].dataType.simpleString()
    return table.select("id", "text").mapInArrow(count, f"id {kind}, size bigint, terms array<bigint>, times array<bigint>")


class Bucket:
    """Impact vectors of similar length, listed by term."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, document: np.ndarray, term: np.ndarray, impact: np.ndarray):
        order = np.lexsort((document, term))
        self.ids, self.squares, self.longest = ids, lengths**2, lengths.max(initial=0.0)
        self.document, self.impact = document[order], impact[order]
        self._terms, self._starts = np.unique(term[order], return_index=True)
        self._ends = np.append(self._starts[1:], len(order))

    def listed(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that hold a term, ascending, and its impact in each."""
        at = np.searchsorted(self._terms, term)
        found = at < len(self._terms) and self._terms[at] == term
        part = slice(self._starts[at], self._ends[at]) if found else slice(0, 0)
        return self.document[part], self.impact[part]


class Item:
    """An item's weighted terms, heaviest first, and its best documents so far."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, k: int):
        order = np.argsort(-weights, kind="stable")
        self.terms, self.weights, self.k = terms[order].tolist(), weights[order].tolist(), k
        squares = np.cumsum(weights[order].astype(np.float64) ** 2)
        self.length = float(squares[-1]) ** 0.5 if len(squares) else 0.0
        self.focus = int(np.searchsorted(squares, _FOCUS * squares[-1])) + 1 if len(squares) else 0
        self.rest = max(squares[-1] - squares[self.focus - 1], 0.0) ** 0.5 if len(squares) else 0.0
        self.ids, self.scores = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

    @property
    def needed(self) -> int:
        """The score from which a document can still get in."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def search(self, bucket: Bucket) -> bool:
        """Take in the bucket's best documents; false if neither it nor a later one can hold any."""
        if self.length * bucket.longest * _SAFE < self.needed:
            return False
        scores = np.zeros(len(bucket.ids), dtype=np.int64)
        squares = bucket.squares.copy()
        for term, weight in zip(self.terms[: self.focus], self.weights[: self.focus], strict=True):
            document, impact = bucket.listed(term)
            scores[document] += weight * impact
            squares[document] -= impact.astype(np.float64) ** 2
        # What rounding may have taken from the squares is given back.
        most = scores + self.rest * np.sqrt(np.maximum(squares, 0) + 1e-9 * bucket.squares)
        left = np.flatnonzero(most * _SAFE >= self.needed)
        exact = scores[left]
        for term, weight in zip(self.terms[self.focus :], self.weights[self.focus :], strict=True):
            document, impact = bucket.listed(term)
            if len(document):
                at = np.minimum(np.searchsorted(document, left), len(document) - 1)
                exact += np.where(document[at] == left, weight * impact[at], 0)
        good = exact >= self.needed
        ids, scores = np.append(self.ids, bucket.ids[left[good]]), np.append(self.scores, exact[good])
        first = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[first], scores[first]
        return True


def _impact_buckets(table: pa.Table, documents: int, terms: int) -> Iterator[Bucket]:
    """Buckets of a chunk of documents, longest vectors first.  ``terms`` is the number of all terms in all documents."""
    ids = table["id"].combine_chunks().fill_null(_LAST_ID).to_numpy()
    held = table["terms"].combine_chunks()
    counts = held.value_lengths().to_numpy()
    term, times = held.flatten().to_numpy(), table["times"].combine_chunks().flatten().to_numpy()
    norm = np.array([25 + 75 * size * documents // terms for size in table["size"].to_pylist()], dtype=np.int64)
    row = np.repeat(np.arange(len(ids)), counts)
    impact = 1_000_000_000 * times // (1_000 * times + 8 * norm[row])
    lengths = np.sqrt(np.bincount(row, impact.astype(np.float64) ** 2, minlength=len(ids)))
    order = np.argsort(-lengths, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    at = place[row]
    for start in range(0, len(ids), BUCKET_DOCUMENTS):
        own = order[start : start + BUCKET_DOCUMENTS]
        inside = (at >= start) & (at < start + len(own))
        yield Bucket(ids[own], lengths[own], at[inside] - start, term[inside], impact[inside])


def _best_of_block(docs: DataFrame, asked: pa.Table, k: int, workspace: Workspace) -> DataFrame:
    """``item`` (its row), ``id`` and ``score`` of the ``k`` best documents of every task, for a bounded set of items."""
    terms = asked["terms"].combine_chunks().flatten().to_numpy().view(np.uint64)
    vocabulary, places = np.unique(terms, return_inverse=True)
    counted = workspace.store(counted_terms(docs, vocabulary))
    documents, all_terms = counted.agg(F.count("*"), F.sum("size")).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    frequency = np.zeros(len(vocabulary), dtype=np.int64)
    for term, count in holding:
        frequency[term] = count
    weight = np.array([floor(1000 * log((2 * documents + 2) / (2 * df + 1))) for df in frequency.tolist()], dtype=np.int64)
    weights = weight[places] * asked["times"].combine_chunks().flatten().to_numpy()
    cuts = np.cumsum(asked["terms"].combine_chunks().value_lengths().to_numpy())[:-1]
    vectors = list(zip(asked["id"].to_pylist(), np.split(places, cuts), np.split(weights, cuts), strict=True))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = [(row, Item(own, weights, k)) for row, own, weights in vectors]
        held: list[pa.RecordBatch] = []

        def look() -> None:
            waiting = [item for _, item in items]
            for bucket in _impact_buckets(pa.Table.from_batches(held), documents, all_terms):
                waiting = [item for item in waiting if item.search(bucket)]
            held.clear()

        for batch in (whole.slice(at, CHUNK_DOCUMENTS) for whole in batches for at in range(0, whole.num_rows, CHUNK_DOCUMENTS)):
            held.append(batch)
            if sum(b.num_rows for b in held) >= CHUNK_DOCUMENTS:
                look()
        if held:
            look()
        for row, item in items:
            ids = pa.array(item.ids, mask=item.ids == _LAST_ID)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), row)), ids, pa.array(item.scores)], names=["item", "id", "score"])

    return counted.mapInArrow(search, "item bigint, id bigint, score bigint")


def best_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents of each item that score highest for its terms, exactly.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z read as a-z.  With ``N`` documents that have
    terms, ``L`` terms in them, ``n`` in one document and ``df`` documents holding a term, the term's weight is
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``.  It counts ``10**9 * tf // (1000 * tf + 8 * (25 + 75 * n * N // L))`` times
    in a document that holds it ``tf`` times, for each time the item names it.

    Returns ``item_id``, ``rank`` from 1, ``id`` and ``score``, ties to the smaller id (whole numbers; null last); only scores
    above 0, so an item without terms or matches has no row.  Every row of either table counts as its own item or
    document, whatever its id.  Other columns are not read.

    Items are taken in blocks of a bounded number of terms, each of which reads the documents once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    workspace = Workspace(spark, "best-documents")
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    named = items.select(F.monotonically_increasing_id().alias("id"), F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    named = workspace.store(named)
    asked = workspace.store(counted_terms(named))
    blocks = (asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // ITEM_TERMS + 1
    found = spark.createDataFrame([], "item bigint, id bigint, score bigint")
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        if own.num_rows:
            found = found.union(_best_of_block(docs, own, k, workspace))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.col("id").asc_nulls_last()))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.join(named.select(F.col("id").alias("item"), "item_id"), "item").select("item_id", "rank", "id", "score")
