"""Best-fit-decreasing packing of token pieces into rows of an id matrix.

The open rows are counted by their free capacity in a segment tree; each
piece, longest first, goes to the row with the least capacity that holds it,
found by one walk down the tree.  Overlong documents are split without loss.
Pieces are packed within groups of some thousands of rows, so at most one
sparse row per group is lost against packing everything at once, and memory
stays bounded at any corpus size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aqframe.llm.pieces import GROUP_CHARS, group_count, grouped, token_pieces


class CapacityTree:
    """Counts of bins by free capacity, with search for the tightest fit."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)

    def add(self, free: int, count: int = 1) -> None:
        node = free + self._leaves
        while node:
            self._counts[node] += count
            node >>= 1

    def tightest(self, size: int) -> int | None:
        """The least free capacity of at least ``size`` that some bin has."""
        counts, node = self._counts, size + self._leaves
        while not counts[node]:
            while node & 1:  # a right child: everything larger lies beyond its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node *= 2
            if not counts[node]:
                node += 1
        return node - self._leaves


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin (numbered from 0) of each size; sizes lie in 1 to ``capacity``."""
    bins = np.empty(len(sizes), dtype=np.int64)
    order = np.argsort(-sizes, kind="stable")
    tree = CapacityTree(capacity)
    by_free: dict[int, list[int]] = {}
    opened = 0
    for at, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        free = tree.tightest(size)
        if free is None:
            free, chosen = capacity, opened
            opened += 1
        else:
            tree.add(free, -1)
            chosen = by_free[free].pop()
        bins[at] = chosen
        if free > size:
            tree.add(free - size)
            by_free.setdefault(free - size, []).append(chosen)
    return bins


def packed_matrix(
    docs: DataFrame,
    tokenizer: str,
    row_tokens: int = 2048,
    end_id: int = 0,
    pad_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_chars: int = GROUP_CHARS,
) -> DataFrame:
    """Pack tokenized documents into rows of ``row_tokens`` ids.

    Returns one row per matrix row:

    * ``sequence_id``: a number unique in the result,
    * ``ids``: ``row_tokens`` ids, little-endian, of ``id_bytes`` bytes each, padded with ``pad_id`` at the end,
    * ``positions``: ids of the same form that restart at 0 with each segment,
    * ``segment_ends``: cumulative segment lengths from 0, the last of them the number of ids before the padding,
    * ``doc_ids``, ``starts``: each segment's document and how many of its ids came before.

    Null and empty texts give a segment that holds ``end_id`` alone; repeated
    rows are packed as often as they come; an empty table gives no rows; other
    columns are not read.
    """
    from pyspark.sql import types as T

    id_type = docs.schema[id_col].dataType
    schema = T.StructType(
        [
            T.StructField("sequence_id", T.LongType()),
            T.StructField("id_bytes", T.IntegerType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("positions", T.BinaryType()),
            T.StructField("segment_ends", T.ArrayType(T.IntegerType())),
            T.StructField("doc_ids", T.ArrayType(id_type)),
            T.StructField("starts", T.ArrayType(T.LongType())),
        ]
    )

    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        lengths = table["length"].to_numpy().astype(np.int64)
        bins = best_fit_decreasing(lengths, row_tokens)
        order = np.argsort(bins, kind="stable")
        rows = np.split(order, np.flatnonzero(np.diff(bins[order])) + 1)
        id_bytes = len(table["ids"][0].as_py()) // int(lengths[0])
        kind = np.dtype(f"<u{id_bytes}")
        group = table["pack"][0].as_py()
        ids, positions, ends = [], [], []
        for row in rows:
            held = b"".join(table["ids"][int(i)].as_py() for i in row)
            padding = row_tokens - len(held) // id_bytes
            ids.append(held + np.full(padding, pad_id, dtype=kind).tobytes())
            steps = [np.arange(n, dtype=kind) for n in [*lengths[row], padding]]
            positions.append(np.concatenate(steps).tobytes())
            ends.append(np.concatenate(([0], np.cumsum(lengths[row]))).astype(np.int32))
        offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
        moved = table.select(["id", "start"]).take(order).combine_chunks()
        lists = [pa.ListArray.from_arrays(pa.array(offsets), moved[c].combine_chunks()) for c in ("id", "start")]
        columns = [pa.array((group << 32) + np.arange(len(rows))), pa.array(np.full(len(rows), id_bytes, np.int32))]
        columns += [pa.array(ids, pa.binary()), pa.array(positions, pa.binary()), pa.array(ends, pa.list_(pa.int32()))]
        return pa.table([*columns, *lists], names=schema.names)

    pieces = token_pieces(docs, tokenizer, row_tokens, end_id, id_col, text_col)
    groups = group_count(docs, text_col, group_chars)
    return grouped(pieces, groups).groupBy("pack").applyInArrow(pack, schema)
