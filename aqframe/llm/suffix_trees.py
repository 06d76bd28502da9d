"""Passages that occur more than once, found in prefix-partitioned suffix trees.

A suffix is a text from one of its words on.  Suffixes that share their first
``window`` words meet in an internal node of the suffix tree at least that deep, and
such nodes are the repeated passages.  The tree of all texts never exists as a whole:

1. Most suffixes are unique within a few words.  Every run of ``window`` words has a least
   string of ``_CORE`` words, by fingerprint, and equal runs have equal ones.  Only suffixes
   whose least string occurs again can reach a deep node; the others stop here.
2. The remaining suffixes are dealt out in the order of their first words.  Spark picks the borders so
   that each group fits a task's memory: a border is a short prefix where few suffixes share
   it, and a longer one where many do.
3. Each task holds the subtree of its group as sorted suffixes, in which a node is
   a run of rows with equal prefix.  The leaves below deep nodes are the result.

A passage copied any number of times is sent on once per block of texts, so no
group grows with the number of its copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqframe.executors import ship_package
from aqframe.llm.shingles import shingle_prints
from aqframe.llm.storage import Workspace
from aqframe.llm.words import U64, mix, word_fingerprints

#: Words looked at together in one task, and bytes of text per group of suffixes.
BLOCK_WORDS = 2_000_000
GROUP_BYTES = 64 << 20

_CORE = 12
_ROWS = 500

#: How a row takes part: alone in its block, first of equal ones there, or one of the others.
_ALONE, _FIRST, _OTHER = 0, 1, 2


def sliding(values: np.ndarray, width: int, pick: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    count, held = len(values) - width + 1, 1
    if count <= 0:
        return values[:0]
    while held * 2 <= width:
        values, held = pick(values[:-held], values[held:]), held * 2
    return pick(values[:count], values[width - held : width - held + count])


class WordBlock:
    """The words of some texts in a row, with the runs of ``window`` words that lie within one text."""

    def __init__(self, rows: list[int], words: list[np.ndarray], window: int):
        sizes = np.array([len(w) for w in words], dtype=np.int64)
        self.rows, self.starts = np.array(rows, dtype=np.int64), np.cumsum(sizes) - sizes
        self.words = np.concatenate(words)
        self.text = np.repeat(np.arange(len(words)), sizes)
        self.core = min(_CORE, window)
        runs = max(len(self.words) - window + 1, 0)
        self.whole = self.text[:runs] == self.text[len(self.text) - runs :]
        self.strings = shingle_prints(self.words, self.core) if runs else self.words[:0]
        self.least = sliding(self.strings, window - self.core + 1, np.minimum)

    def anchors(self, window: int) -> np.ndarray:
        """Places of the strings that are the least of some run."""
        spread = window - self.core
        least = np.where(self.whole, self.least, U64(0))
        edge = np.zeros(spread, dtype=np.uint64)
        most = sliding(np.concatenate((edge, least, edge)), spread + 1, np.maximum)
        return np.flatnonzero((most == self.strings) & (most > 0))

    def located(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Document number and word offset of places in the block."""
        text = self.text[at]
        return self.rows[text], (at - self.starts[text]).astype(np.int32)


def _blocks(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[tuple[WordBlock, list]]:
    """Blocks of about ``BLOCK_WORDS`` words from rows of number and text, and places in them, if there are any."""
    rows, words, extra, held = [], [], [], 0
    for batch in batches:
        numbers = batch.column("row").to_pylist()
        for n, found in enumerate(word_fingerprints((t.as_py() for t in batch.column("text")), fold_case=False)):
            if len(found) < window:
                continue
            rows.append(numbers[n])
            words.append(found)
            extra.append(batch.column("kept")[n].values.to_numpy() if "kept" in batch.schema.names else None)
            held += len(found)
            if held >= BLOCK_WORDS:
                yield WordBlock(rows, words, window), extra
                rows, words, extra, held = [], [], [], 0
    if rows:
        yield WordBlock(rows, words, window), extra


def _runs(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorting order of rows by keys, where runs of equal keys start in it, and the run of each row."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    return order, np.flatnonzero(new), np.cumsum(new) - 1


def _combined(keys: list[np.ndarray], rows: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """Columns of a block's rows, in which only the first of equal rows keeps its keys.

    The others are known to repeat, so they only pass through, dealt evenly.
    """
    order, starts, run = _runs(keys)
    kind = np.full(len(order), _OTHER, dtype=np.int8)
    kind[order[starts]] = np.where(np.bincount(run, minlength=len(starts)) > 1, _FIRST, _ALONE)
    anywhere = mix(rows.astype(U64) * U64(0x9E3779B97F4A7C15) + at.astype(U64))
    keys = [np.where(kind == _OTHER, anywhere.astype(k.dtype), k) for k in keys]
    return [*(k.view(f"i{k.itemsize}") for k in keys), rows, at, kind]


def _recurring(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[pa.RecordBatch]:
    """Document number and offset of a group's rows whose keys occur more than once."""
    held = list(batches)
    if not held:
        return
    *keyed, rows, at, kind = (column.to_numpy() for column in pa.Table.from_batches(held).columns)
    known = kind != _ALONE
    counted = np.flatnonzero(kind != _OTHER)
    order, starts, run = _runs([k[counted] for k in keyed[:keys]])
    known[counted[order]] |= (np.bincount(run, minlength=len(starts)) > 1)[run]
    for part in np.array_split(np.flatnonzero(known), known.sum() // 100_000 + 1):
        yield pa.RecordBatch.from_arrays([pa.array(rows[part]), pa.array(at[part])], names=["row", "at"])


def repeated_places(texts: DataFrame, groups: int, window: int, workspace: Workspace) -> DataFrame:
    """``row`` and ``starts``: the word offsets in each text at which a run of ``window`` words starts that occurs elsewhere.

    ``texts`` has ``row``, a unique number, and ``text``; texts without such runs are left out.  Its other columns go
    along: a caller who joins the result with the same table by ``row`` then has the texts shuffled only once.
    """

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _ in _blocks(batches, window):
            at = block.anchors(window)
            columns = _combined([block.strings[at]], *block.located(at))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["string", "row", "at", "kind"])

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, kept in _blocks(batches, window):
            kept = np.concatenate([start + at for start, at in zip(block.starts, kept, strict=True)])
            at = np.flatnonzero(np.isin(block.least, block.strings[kept]) & block.whole)
            short = shingle_prints(block.words, (window + 1) // 2)[at]
            long = shingle_prints(block.words, window)[at]
            columns = _combined([(short >> U64(32)).astype(np.uint32), long], *block.located(at))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["short", "long", "row", "at", "kind"])

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _recurring(batches, 1)

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _recurring(batches, 2)

    found = texts.select("row", "text").mapInArrow(anchors, "string bigint, row bigint, at int, kind tinyint")
    found = found.repartition(groups, "string").mapInArrow(again, "row bigint, at int")
    found = workspace.store(found.groupBy("row").agg(F.collect_list("at").alias("kept")))
    dealt = texts.join(found, "row").mapInArrow(suffixes, "short int, long bigint, row bigint, at int, kind tinyint")
    dealt = dealt.repartitionByRange(groups, "short", "long")
    return dealt.mapInArrow(leaves, "row bigint, at int").groupBy("row").agg(F.collect_list("at").alias("starts"))


def kept_words(text: str | None, starts: np.ndarray | None, window: int) -> tuple[int, int, str]:
    """Number of words, number of words in the runs that begin at ``starts``, and the other words joined by spaces."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if starts is None or len(starts) == 0:
        return len(words), 0, b" ".join(words).decode("utf-8", "surrogatepass")
    edges = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + window, minlength=len(words) + 1)
    kept = np.cumsum(edges)[:-1] == 0
    left = b" ".join(compress(words, kept.tolist())).decode("utf-8", "surrogatepass")
    return len(words), int(len(words) - kept.sum()), left


def without_repeated_passages(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take every word out of the texts that lies in a run of ``window`` words occurring more than once.

    Words are what white space (space, tab, line feed, vertical tab, form feed, carriage return) separates, compared
    as they are.  Every occurrence goes, the first one included, and a text may repeat itself.  All runs are judged on the
    texts as given.  Returns one row per document, in any order: ``id``, ``n_words``, ``n_removed`` and ``kept``
    (the words left, joined by one space).  A null text has no words; ids are passed on as they are, null
    and repeated ones too, and equal rows are different documents.  Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    workspace = Workspace(spark, "repeated-passages")
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # Written once, since the numbers must not change when a lost task runs again.
    texts = workspace.store(numbered, compression="zstd").where("row is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // GROUP_BYTES + 1)
    places = repeated_places(texts, groups, window, workspace)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, _ROWS) for whole in batches for at in range(0, whole.num_rows, _ROWS)):
            starts = (s.values.to_numpy() if s.is_valid else None for s in batch.column(2))
            results = [kept_words(t.as_py(), s, window) for t, s in zip(batch.column(1), starts, strict=True)]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*results, strict=True), (pa.int64(), pa.int64(), pa.string()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "n_words", "n_removed", "kept"])

    id_type = texts.schema["id"].dataType.simpleString()
    joined = texts.join(places, "row", "left").select("id", "text", "starts")
    return joined.mapInArrow(keep, f"id {id_type}, n_words bigint, n_removed bigint, kept string")
