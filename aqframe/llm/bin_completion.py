"""Packing token pieces into as few sequences as possible by bin completion.

Best-fit decreasing gives a first packing.  Where it uses more bins than the
pieces' total length needs, a branch-and-bound search fills one bin at a
time around the largest piece left.  It tries the undominated fillings of that
bin, those with least waste first, and gives up a branch as soon as its waste
exceeds what a packing with one bin less could afford.  Every better packing
replaces the best-fit one and tightens the bound.  Where trying longest pieces
first finds no more, second pieces of all lengths are tried.

The search looks at lengths only, and pieces of one length are alike, so its
state is a count per length.  ``steps`` bounds the effort; it never drops a
piece, it only ends the search for a still better packing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from aqframe.llm.best_fit import best_fit_decreasing
from aqframe.llm.pieces import GROUP_CHARS, group_count, grouped, token_pieces

#: Fillings compared per bin, and bins filled per search for each bin of the best packing so far.
FILLINGS = 48
STEPS = 3


class _Stock:
    """Pieces left: a count per length, and an integer whose set bits are the lengths left."""

    def __init__(self, sizes: np.ndarray, capacity: int):
        self.counts = np.bincount(sizes, minlength=capacity + 1).tolist()
        self.lengths = 1 | sum(1 << size for size, count in enumerate(self.counts) if count)
        self.up_to = [(2 << room) - 1 for room in range(capacity + 1)]

    def largest(self, room: int) -> int:
        """The largest length left of at most ``room``, or 0."""
        return (self.lengths & self.up_to[room]).bit_length() - 1

    def take(self, size: int) -> None:
        self.counts[size] -= 1
        if not self.counts[size]:
            self.lengths ^= 1 << size

    def put(self, size: int) -> None:
        self.counts[size] += 1
        self.lengths |= 1 << size


def _fillings(stock: _Stock, room: int, top: int) -> Iterator[tuple[int, ...]]:
    """Maximal sets of lengths of at most ``top`` that fit ``room``, larger lengths first."""
    size = stock.largest(min(room, top))
    if not size:
        if not stock.largest(room):
            yield ()
        return
    while size:
        stock.take(size)
        try:
            for rest in _fillings(stock, room - size, size):
                yield (size, *rest)
        finally:
            stock.put(size)
        size = stock.largest(size - 1)


def _dominated(stock: _Stock, filling: tuple[int, ...], waste: int) -> bool:
    """Whether a longer piece outside the filling could replace one of its pieces."""
    for size in filling:
        stock.take(size)
    better = any(stock.largest(size + waste) > size for size in set(filling))
    for size in filling:
        stock.put(size)
    return better


def _undominated(stock: _Stock, room: int, width: int) -> list[tuple[int, ...]]:
    """Fillings in which no piece can be swapped for a longer one left, least waste first."""
    found = []
    for filling in islice(_fillings(stock, room, room), width):
        waste = room - sum(filling)
        if waste == 0:
            return [filling]
        found.append((waste, filling))
    kept = [filling for waste, filling in found if not _dominated(stock, filling, waste)]
    return sorted(kept, key=sum, reverse=True)


def _around_the_largest(stock: _Stock, capacity: int, width: int) -> Iterator[tuple[int, ...]]:
    """Undominated fillings around the largest piece left, found longest pieces first."""
    head = stock.largest(capacity)
    stock.take(head)
    found = _undominated(stock, capacity - head, width)
    stock.put(head)
    return iter([(head, *filling) for filling in found])


def _spread(stock: _Stock, room: int, width: int) -> Iterator[tuple[int, ...]]:
    """Up to ``width`` first pieces, evenly spread over the room, each with the longest pieces that still fit."""
    for size in dict.fromkeys(stock.largest(room * part // width) for part in range(width, 0, -1)):
        filling, left = [], room
        while size:
            stock.take(size)
            filling.append(size)
            left -= size
            size = stock.largest(left)
        for size in filling:
            stock.put(size)
        if filling or not stock.largest(room):
            yield tuple(sorted(filling, reverse=True))


def _around_any_second(stock: _Stock, capacity: int, width: int) -> Iterator[tuple[int, ...]]:
    """Undominated fillings around the largest piece left, with second pieces of all lengths, least waste first.

    All perfect ones are kept, except where a single piece fills the room, which nothing betters.
    """
    head = stock.largest(capacity)
    room = capacity - head
    stock.take(head)
    if stock.largest(room) == room:
        kept = [(room,) if room else ()]
    else:
        found = dict.fromkeys(_spread(stock, room, width))
        kept = [filling for filling in found if not _dominated(stock, filling, room - sum(filling))]
    stock.put(head)
    return iter([(head, *filling) for filling in sorted(kept, key=sum, reverse=True)])


def _search(
    sizes: np.ndarray, capacity: int, bins: int, width: int, steps: int, options: Callable[[_Stock, int, int], Iterator[tuple[int, ...]]]
) -> list[tuple[int, ...]] | None:
    """Fillings of at most ``bins`` bins for all sizes, or None if the search ends without."""
    slack = bins * capacity - int(sizes.sum())
    if slack < 0:
        return None
    stock, chosen = _Stock(sizes, capacity), []
    choices: list[Iterator[tuple[int, ...]]] = []
    left = len(sizes)
    for _ in range(steps):
        if not left:
            return chosen
        if len(choices) == len(chosen):
            choices.append(options(stock, capacity, width))
        filling = next(choices[-1], None)
        if filling is None or capacity - sum(filling) > slack:  # later fillings waste more
            choices.pop()
            if not chosen:
                return None
            undone = chosen.pop()
            for size in undone:
                stock.put(size)
            slack += capacity - sum(undone)
            left += len(undone)
            continue
        for size in filling:
            stock.take(size)
        chosen.append(filling)
        slack -= capacity - sum(filling)
        left -= len(filling)
    return chosen if not left else None


def complete_bins(sizes: np.ndarray, capacity: int, width: int = FILLINGS, steps: int = STEPS) -> np.ndarray:
    """The bin (numbered from 0) of each size, in as few bins as the search finds."""
    bins = best_fit_decreasing(sizes, capacity)
    count = int(bins.max()) + 1 if len(bins) else 0
    # Each way of choosing goes on from the best packing of the one before.
    options = [_around_the_largest, _around_any_second]
    while count > -(-int(sizes.sum()) // capacity):
        better = _search(sizes, capacity, count - 1, width, steps * count + 1000, options[0])
        if better is None:
            options = options[1:]
            if not options:
                break
            continue
        by_size: dict[int, list[int]] = {}
        for at, size in enumerate(sizes.tolist()):
            by_size.setdefault(size, []).append(at)
        for number, filling in enumerate(better):
            for size in filling:
                bins[by_size[size].pop()] = number
        count = len(better)
    return bins


def packed_pieces(
    docs: DataFrame,
    tokenizer: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_chars: int = GROUP_CHARS,
) -> DataFrame:
    """Pack tokenized documents into sequences of at most ``max_tokens`` ids.

    Only documents longer than that are cut.  Returns one row per piece:
    ``id``, ``piece`` (from 0), ``start`` (ids of its document before it),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and
    ``offset`` (its place there, without gaps from 0).

    Null and empty texts give a piece that holds ``end_id`` alone; repeated
    rows are packed as often as they come; an empty table gives no rows; other
    columns are not read.  Pieces are packed within groups of some thousands
    of sequences, which bounds each task and costs at most one sparse sequence
    per group.
    """
    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id_col].dataType),
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )

    def pack(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy().astype(np.int64)
        bins = complete_bins(lengths, max_tokens)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(lengths[order])
        first = np.concatenate(([True], np.diff(bins[order]) > 0))
        begins = ends - lengths[order]
        offsets = np.empty(len(bins), dtype=np.int64)
        offsets[order] = begins - np.maximum.accumulate(np.where(first, begins, 0))
        narrow = np.dtype(f"<u{len(table['ids'][0].as_py()) // int(lengths[0])}")
        wide = [np.frombuffer(v.as_py(), dtype=narrow).astype("<u4").tobytes() for v in table["ids"]]
        columns = [*table.select(["id", "piece", "start"]).columns, pa.array(lengths), pa.array(wide, pa.binary())]
        sequence = (table["pack"][0].as_py() << 32) + bins
        return pa.table([*columns, pa.array(sequence), pa.array(offsets)], names=schema.names)

    pieces = token_pieces(docs, tokenizer, max_tokens, end_id, id_col, text_col)
    groups = group_count(docs, text_col, group_chars)
    return grouped(pieces, groups).groupBy("pack").applyInArrow(pack, schema)
