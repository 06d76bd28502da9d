"""Words of whole texts, found and fingerprinted in NumPy.

Words are maximal runs of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.  A word's fingerprint is a
polynomial over its UTF-8 bytes, so one cumulative sum serves every word of a
block and no Python object is made per word.  Texts are read in blocks cut at
white space, which bounds the working memory for a text of any length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np

BLOCK_BYTES = 1 << 20

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the SplitMix64 finaliser)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


#: Kinds of bytes: 0 white space, 1 ASCII letters, 2 ASCII punctuation but the apostrophe, 4 all others.
_KINDS = np.full(256, 4, dtype=np.uint8)
_KINDS[33:127] = 2
_KINDS[[*range(48, 58), 39]] = 4
_KINDS[[*range(65, 91), *range(97, 123)]] = 1
_KINDS[_IS_SPACE] = 0

_EXACT = mix(np.arange(1, 257, dtype=U64) * U64(0xD1342543DE82EF95))
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=U64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_tables: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_tables.get("up", ())) < n:
        size = max(n, BLOCK_BYTES + 2)
        _tables["up"], _tables["down"] = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    return _tables["up"], _tables["down"]


class Block(NamedTuple):
    """Words of some whole texts, or of a part of one long text."""

    data: np.ndarray  # bytes
    starts: np.ndarray  # of each word
    ends: np.ndarray
    prints: np.ndarray  # fingerprints of the words
    cuts: np.ndarray  # indexes of words at which the second and later texts start
    more: bool  # whether the block's text goes on in the next block


def _edges(data: np.ndarray, split_marks: bool) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of words, or of their runs of letters and of punctuation."""
    kinds = np.concatenate(([0], _KINDS[data], [0])).astype(np.uint8)
    before, after = kinds[:-1], kinds[1:]
    cut = before * after == 2 if split_marks else False
    return np.flatnonzero((after > 0) & ((before == 0) | cut)), np.flatnonzero((before > 0) & ((after == 0) | cut))


def _block(data: np.ndarray, bounds: np.ndarray, fold_case: bool, split_marks: bool, more: bool = False) -> Block:
    starts, ends = _edges(data, split_marks)
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=U64)
    np.cumsum((_FOLDED if fold_case else _EXACT)[data] * up[: len(data)], out=sums[1:])
    prints = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(U64))
    return Block(data, starts, ends, prints, np.searchsorted(starts, bounds), more)


def _split_long(data: np.ndarray) -> Iterator[tuple[np.ndarray, bool]]:
    """Parts of a long text that end at white space, each with whether more follow."""
    at = 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data):
            gaps = np.flatnonzero(_IS_SPACE[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
                break
            end = min(end + BLOCK_BYTES, len(data))
        yield data[at:end], end < len(data)
        at = end


def word_blocks(texts: Iterable[str | None], fold_case: bool, split_marks: bool = False) -> Iterator[Block]:
    """The texts' words in order; null counts as empty, ``fold_case`` reads A-Z as a-z.

    ``split_marks`` also cuts words where an ASCII letter meets ASCII
    punctuation other than an apostrophe.
    """
    held: list[bytes] = []
    size = 0

    def flush() -> Block:
        bounds = np.cumsum([len(b) + 1 for b in held])[:-1]
        return _block(np.frombuffer(b" ".join(held), dtype=np.uint8), bounds, fold_case, split_marks)

    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if held and size + len(data) > BLOCK_BYTES:
            yield flush()
            held, size = [], 0
        if len(data) > BLOCK_BYTES:
            for part, more in _split_long(np.frombuffer(data, dtype=np.uint8)):
                yield _block(part, np.empty(0, dtype=np.int64), fold_case, split_marks, more)
            continue
        held.append(data)
        size += len(data) + 1
    if held:
        yield flush()


def per_text(blocks: Iterable[Block], values: Callable[[Block], list[np.ndarray]]) -> Iterator[np.ndarray]:
    """One array per text, from a function that gives each block's arrays per text."""
    parts: list[np.ndarray] = []
    for block in blocks:
        arrays = values(block)
        if parts or block.more:
            parts.append(arrays[0])
            if block.more:
                continue
            arrays, parts = [np.concatenate(parts)], []
        yield from arrays


def word_fingerprints(texts: Iterable[str | None], fold_case: bool = True) -> Iterator[np.ndarray]:
    """One array of word fingerprints per text, in order."""
    return per_text(word_blocks(texts, fold_case), lambda b: np.split(b.prints, b.cuts))
