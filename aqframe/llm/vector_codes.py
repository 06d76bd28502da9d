"""Product quantization of vectors: short codes from codebooks learnt per part.

Vectors are turned into whole numbers and cut into equal parts; each part gets the index of
the nearest entry in its codebook.  The nearest entry is found with a geometric near-neighbour
access tree (GNAT): a node's split points store the range of distances from each of them to the entries
below every branch, and a part's distance to the split points rules out whole branches.
Distances are whole numbers, so ties are exact; ranges are only compared after rounding to the safe side.

A round of learning is one pass over the vectors.  Tasks return sums per entry, so what
reaches the driver has the size of the codebooks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqframe.executors import ship_package
from aqframe.llm.vector_links import is_usable

#: Whole numbers beyond this count as this, so that sums of squares fit 64 bits.
LARGEST = 1 << 26

_BRANCHES = 4
_ROWS = 8_192
_SAFE = 1e-6


def _squares(points: np.ndarray, entry: np.ndarray) -> np.ndarray:
    """Squared distances, as whole numbers."""
    apart = points - entry
    return np.einsum("ij,ij->i", apart, apart)


class EntryTree:
    """A GNAT over codebook entries, searched for many points at once."""

    def __init__(self, entries: np.ndarray, indexes: np.ndarray | None = None):
        self.entries = entries
        self.indexes = np.arange(len(entries)) if indexes is None else indexes
        self.splits = self._spread_out()
        rest = np.setdiff1d(self.indexes, self.splits)
        self.branches: list[tuple[np.ndarray, np.ndarray, EntryTree]] = []
        if len(rest) == 0:
            return
        to_splits = np.sqrt(np.stack([_squares(entries[rest], entries[s]) for s in self.splits]).astype(np.float64))
        nearest = to_splits.argmin(axis=0)
        for branch in np.unique(nearest):
            members = nearest == branch
            below = EntryTree(entries, rest[members])
            self.branches.append((to_splits[:, members].min(1), to_splits[:, members].max(1), below))

    def _spread_out(self) -> np.ndarray:
        """Split points: the first entry, then always the one farthest from those chosen."""
        chosen = [int(self.indexes[0])]
        apart = _squares(self.entries[self.indexes], self.entries[chosen[0]])
        while len(chosen) < min(_BRANCHES, len(self.indexes)):
            apart[np.isin(self.indexes, chosen)] = -1
            chosen.append(int(self.indexes[apart.argmax()]))
            apart = np.minimum(apart, _squares(self.entries[self.indexes], self.entries[chosen[-1]]))
        return np.array(chosen)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each point's nearest entry, ties to the lower one, and the squared distance."""
        best = np.full(len(points), np.iinfo(np.int64).max)
        index = np.full(len(points), len(self.entries))
        self._search(points, np.arange(len(points)), best, index)
        return index, best

    def _search(self, points: np.ndarray, asked: np.ndarray, best: np.ndarray, index: np.ndarray) -> None:
        held = points[asked]
        squares = np.stack([_squares(held, self.entries[s]) for s in self.splits])
        for split, square in zip(self.splits, squares, strict=True):
            closer = (square < best[asked]) | ((square == best[asked]) & (split < index[asked]))
            best[asked[closer]], index[asked[closer]] = square[closer], split
        apart = np.sqrt(squares.astype(np.float64))
        for least, most, below in self.branches:
            # No entry below is nearer than the gap between a point's distance to a split point and the range.
            gap = np.maximum(apart - most[:, None], least[:, None] - apart).max(axis=0)
            reach = np.sqrt(best[asked].astype(np.float64))
            open_ = gap <= reach + _SAFE * (1 + apart.max(axis=0))
            if open_.any():
                below._search(points, asked[open_], best, index)


def whole_vectors(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """Vectors as rows of ``floor(scale * x)``, filled up with zeros to ``width``."""
    lengths = column.value_lengths().to_numpy()
    rows = np.zeros((len(column), width), dtype=np.int64)
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    rows[np.arange(width) < lengths[:, None]] = np.clip(values, -LARGEST, LARGEST).astype(np.int64)
    return rows


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def learn_codebooks(vectors: DataFrame, parts: int, entries: int, rounds: int, scale: int) -> np.ndarray:
    """Codebooks of shape (part, entry, position) for a table of usable ``id`` and ``vector``.

    They start as the parts of the vectors with the smallest ids and move to the rounded-down mean of their parts in every
    round; entries without parts stay.  Fewer vectors than ``entries`` give as many entries.
    """
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-width // parts) * parts
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    start = whole_vectors(first["vector"].combine_chunks(), width, scale)
    codebooks = start.reshape(len(start), parts, width // parts).transpose(1, 0, 2)
    count = codebooks.shape[1]
    for _ in range(rounds if count and width else 0):

        def sums(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray = codebooks) -> Iterator[pa.RecordBatch]:
            total = np.zeros((parts * count, 1 + width // parts), dtype=np.int64)
            trees = [EntryTree(book) for book in codebooks]
            for batch in (whole.slice(at, _ROWS) for whole in batches for at in range(0, whole.num_rows, _ROWS)):
                held = whole_vectors(batch.column(0), width, scale).reshape(batch.num_rows, parts, -1)
                for part, tree in enumerate(trees):
                    at = part * count + tree.nearest(held[:, part])[0]
                    np.add.at(total, at, np.insert(held[:, part], 0, 1, axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total.tolist(), pa.list_(pa.int64()))], names=["entry", "sums"])

        each = [F.sum(F.element_at("sums", i + 1)).alias(f"s{i}") for i in range(1 + width // parts)]
        rows = vectors.select("vector").mapInArrow(sums, "entry bigint, sums array<bigint>").groupBy("entry").agg(*each).collect()
        moved = codebooks.reshape(parts * count, -1).copy()
        for entry, size, *total in rows:
            if size:
                moved[entry] = np.array(total) // size
        codebooks = moved.reshape(codebooks.shape)
    return codebooks


def vector_codes(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Compress vectors to one byte per part, with the error that this makes.

    Components count in whole ``scale``-ths, rounded down, and at most ``LARGEST`` of them either way.  Returns ``id``,
    ``code`` (two hexadecimal digits per part), ``error`` (squared distance between the vector and its
    code's entries), ``label_error`` (errors summed over equal labels, null being one of them) and
    ``codebooks_sha256``, see :func:`codebooks_digest`.  Vectors that are null or hold null or
    non-finite components are left out; shorter vectors, empty ones too, count as filled up with zeros.  Rows with
    equal or null ids each get a code.  Ids are passed on as they are, other columns are not read.
    At most 256 entries.
    """
    ship_package(vectors.sparkSession)
    vector = F.col(vector_col)
    usable = is_usable(vector, allow_zero=True) | F.coalesce(F.size(vector) == 0, F.lit(False))
    held = vectors.where(usable).select(F.col(id_col).alias("id"), vector.alias("vector"), F.col(label_col).alias("label"))
    codebooks = learn_codebooks(held.select("id", "vector"), parts, entries, rounds, scale)
    width = codebooks.shape[0] * codebooks.shape[2]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in codebooks] if codebooks.shape[1] else []
        for batch in (whole.slice(at, _ROWS) for whole in batches for at in range(0, whole.num_rows, _ROWS)):
            rows = whole_vectors(batch.column(1), width, scale).reshape(batch.num_rows, parts, -1)
            found = [tree.nearest(rows[:, part]) for part, tree in enumerate(trees)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            errors = np.sum([error for _, error in found], axis=0)
            columns = [pa.array([code.tobytes().hex() for code in codes]), pa.array(errors)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *columns], names=["id", "label", "code", "error"])

    kinds = {field.name: field.dataType.simpleString() for field in held.schema}
    coded = held.mapInArrow(encode, f"id {kinds['id']}, label {kinds['label']}, code string, error bigint")
    totals = coded.groupBy(F.col("label").alias("group")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(totals, F.col("label").eqNullSafe(F.col("group")))
    return joined.select("id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
