"""Sets of word shingles as sorted 64-bit fingerprints.

A text's set holds its distinct sequences of ``width`` words; a text with
fewer words has its whole sequence as its one shingle, and a text without
words has none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from aqframe.llm.words import U64, mix, word_fingerprints


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in ascending order (one plain sort, faster here than ``np.unique``)."""
    values = np.sort(values)
    keep = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=keep[1:])
    return values[keep]


def shingle_prints(words: np.ndarray, width: int) -> np.ndarray:
    """Fingerprints of the sequences of ``width`` words, in text order."""
    if len(words) == 0:
        return words
    take = min(width, len(words))
    count = len(words) - take + 1
    out = np.full(count, take, dtype=U64)
    for i in range(take):
        out = out * U64(0xA0761D6478BD642F) + words[i : i + count]
    return mix(out)


def shingle_sets(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """Each text's set, A-Z read as a-z."""
    for words in word_fingerprints(texts):
        yield sorted_distinct(shingle_prints(words, width))
