"""Token ids of whole texts, computed on executors with a public tokenizer file."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np

from aqframe.llm.words import U64, Block, per_text, word_blocks

#: Distinct words whose ids a worker keeps (about 40 bytes each); when full, it starts afresh.
CACHED_WORDS = 3_000_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in a folder, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ragged_take(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the runs ``starts[i] .. starts[i] + lengths[i]``, one run after another."""
    ends = np.cumsum(lengths)
    shift = np.repeat(starts - (ends - lengths), lengths)
    return shift + np.arange(len(shift))


class TextTokenizer:
    """Ids of texts under a ``tokenizers`` file, special strings read as plain text.

    Where the tokenizer drops white space, its ids for a text are those of
    the text's words in a row.  Each distinct word is then encoded once and
    looked up by its fingerprint afterwards, which takes a fraction of the time.
    Probes of the tokenizer decide whether this holds.
    """

    def __init__(self, path: str, cached_words: int = CACHED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        probe = [self._ids(t) for t in (" \n ", "ab", "CD", "ab \n CD", "cd")]
        self._drops_space = probe[0] == [] and probe[3] == probe[1] + probe[2]
        self._folds_case = probe[2] == probe[4]
        self._splits_marks = self._ids("ab.,cd") == probe[1] + self._ids(".,") + probe[4]
        self._limit = cached_words
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self._words = np.empty(0, dtype=U64)  # sorted fingerprints
        self._at = np.empty(0, dtype=np.int64)  # where each word's ids start in the pool
        self._count = np.empty(0, dtype=np.int32)
        self._pool = np.empty(0, dtype=self.dtype)

    def _learn(self, prints: np.ndarray, words: list[str]) -> None:
        """Encode new words and merge them into the sorted table."""
        if len(self._words) + len(words) > self._limit:
            self._forget()
        ids = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        count = np.fromiter(map(len, ids), dtype=np.int32, count=len(ids))
        new = np.fromiter((i for row in ids for i in row), dtype=self.dtype, count=int(count.sum()))
        at = len(self._pool) + np.cumsum(count) - count
        place = np.searchsorted(self._words, prints)
        self._words = np.insert(self._words, place, prints)
        self._at = np.insert(self._at, place, at)
        self._count = np.insert(self._count, place, count)
        self._pool = np.concatenate((self._pool, new))

    def _find(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each fingerprint in the table, and whether it is there."""
        if len(self._words) == 0:
            return np.zeros(len(prints), dtype=np.int64), np.zeros(len(prints), dtype=bool)
        place = np.minimum(np.searchsorted(self._words, prints), len(self._words) - 1)
        return place, self._words[place] == prints

    def _block_ids(self, block: Block) -> list[np.ndarray]:
        distinct, first, which = np.unique(block.prints, return_index=True, return_inverse=True)
        place, known = self._find(distinct)
        if not known.all():
            raw = block.data.tobytes()
            if len(self._words) + int((~known).sum()) > self._limit:
                known[:] = False
            spans = zip(block.starts[first[~known]].tolist(), block.ends[first[~known]].tolist(), strict=True)
            self._learn(distinct[~known], [raw[a:b].decode("utf-8", "surrogatepass") for a, b in spans])
            place, _ = self._find(distinct)
        place = place[which]
        count = self._count[place].astype(np.int64)
        ids = self._pool[ragged_take(self._at[place], count)]
        return np.split(ids, np.concatenate(([0], np.cumsum(count)))[block.cuts])

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """One array of ids per text, in order; null counts as empty."""
        if self._drops_space:
            return per_text(word_blocks(texts, self._folds_case, self._splits_marks), self._block_ids)
        return (np.array(self._ids(text or ""), dtype=self.dtype) for text in texts)


_loaded: dict[str, TextTokenizer] = {}


def worker_tokenizer(path: str) -> TextTokenizer:
    """The tokenizer of this Python worker, loaded once."""
    if path not in _loaded:
        _loaded.clear()
        _loaded[path] = TextTokenizer(path)
    return _loaded[path]
