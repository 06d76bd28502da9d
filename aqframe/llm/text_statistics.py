"""Statistics of whole texts that tell prose from junk, computed in NumPy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import tee

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqframe.executors import ship_package
from aqframe.llm.words import word_fingerprints

_KINDS = {
    "upper": [range(65, 91)],
    "lower": [range(97, 123)],
    "digit": [range(48, 58)],
    "space": [(9, 10, 11, 12, 13, 32)],
    "line": [(10,)],
    "stop": [b".,;:?'\"()-"],
    "mark": [b"!#$%&*+/<=>@[\\]^_`{|}~"],
}
_COUNTED = np.zeros((len(_KINDS), 256), dtype=np.int64)
for _row, _sets in enumerate(_KINDS.values()):
    for _bytes in _sets:
        _COUNTED[_row, list(_bytes)] = 1

#: What each statistic is; all are 0 for a text without words.
STATISTICS = {
    "log_words": "natural logarithm of 1 + words",
    "word_bytes": "mean bytes per word",
    "upper_share": "capitals among ASCII letters",
    "digit_share": "digits among bytes",
    "stop_rate": "sentence punctuation per word",
    "mark_rate": "other ASCII marks per word",
    "letter_share": "ASCII letters and bytes of other scripts among bytes",
    "line_words": "mean words per line",
    "distinct_share": "distinct words among words, by the square root of their number",
    "repeat_share": "words equal to the word before",
    "top_share": "share of the most frequent word",
}


def text_statistics(texts: Iterable[str | None]) -> Iterator[tuple[float, ...]]:
    """The values of :data:`STATISTICS` for each text."""
    texts, read = tee(texts)
    for text, words in zip(texts, word_fingerprints(read), strict=True):
        n = len(words)
        if n == 0:
            yield (0.0,) * len(STATISTICS)
            continue
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
        upper, lower, digit, space, line, stop, mark = (_COUNTED @ np.bincount(data, minlength=256)).tolist()
        size = len(data)
        order = np.sort(words)
        starts = np.flatnonzero(np.concatenate(([True], order[1:] != order[:-1], [True])))
        yield (
            float(np.log1p(n)),
            (size - space) / n,
            upper / max(upper + lower, 1),
            digit / size,
            stop / n,
            mark / n,
            (size - space - digit - stop - mark) / size,
            n / (line + 1),
            (len(starts) - 1) / n**0.5,
            float(np.count_nonzero(words[1:] == words[:-1])) / n,
            float(np.diff(starts).max()) / n,
        )


#: Texts measured at once.
_BATCH_ROWS = 1_000


def with_statistics(docs: DataFrame, text_col: str, into: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Documents with a struct column of their text's statistics; the columns in ``keep`` (all, if None) pass unchanged.

    Only the statistics come back from Python, the texts stay in Spark.
    """
    ship_package(docs.sparkSession)
    fields = T.StructType([T.StructField(name, T.DoubleType()) for name in STATISTICS])

    def measured(texts: pa.Array) -> pa.Array:
        parts = (texts.slice(at, _BATCH_ROWS) for at in range(0, len(texts), _BATCH_ROWS))
        rows = [row for part in parts for row in text_statistics(t.as_py() for t in part)]
        columns = np.array(rows).reshape(-1, len(STATISTICS)).T.copy()
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], names=list(STATISTICS))

    # Marked as not repeatable, so that Spark never measures a text once more for a filter on its score.
    measure = F.arrow_udf(measured, fields).asNondeterministic()
    kept = [name for name in docs.columns if name != into and (keep is None or name in keep)]
    return docs.select(*[F.col(f"`{name}`") for name in kept], measure(F.col(text_col)).alias(into))
