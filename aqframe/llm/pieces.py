"""Documents as token pieces of bounded length, dealt into groups for packing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqframe.executors import ship_package

#: Characters of text per packing group: some thousands of sequences, and tens of megabytes of ids in one task.
GROUP_CHARS = 16_000_000

#: Bytes of ids per batch that leaves a worker.
_BATCH_BYTES = 16 << 20


def token_pieces(
    docs: DataFrame, tokenizer: str, max_tokens: int, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenize whole texts and cut only those longer than ``max_tokens``.

    A document's ids are its text's (none for null or empty text) and then
    ``end_id``.  Returns one row per piece: ``id``, ``piece`` (from 0),
    ``start`` (ids of the document before it), ``length`` and ``ids``
    (little-endian, two bytes each if the vocabulary allows, else four).
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema[id_col].dataType
    schema = T.StructType(
        [
            T.StructField("id", id_type),
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.IntegerType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from aqframe.llm.tokens import worker_tokenizer

        encoder = worker_tokenizer(tokenizer)
        end = np.array([end_id], dtype=encoder.dtype)
        for batch in batches:
            keys = batch.column(0)
            rows, held = [], 0

            def packed(rows: list[tuple], keys: pa.Array = keys) -> pa.RecordBatch:
                at, piece, start, length, ids = zip(*rows, strict=True)
                columns = [keys.take(pa.array(at, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64())]
                columns += [pa.array(length, pa.int32()), pa.array(ids, pa.binary())]
                return pa.RecordBatch.from_arrays(columns, names=schema.names)

            texts = (value.as_py() for value in batch.column(1))
            for row, ids in enumerate(encoder.encode(texts)):
                ids = np.concatenate((ids, end))
                for piece, start in enumerate(range(0, len(ids), max_tokens)):
                    part = ids[start : start + max_tokens].tobytes()
                    rows.append((row, piece, start, len(part) // ids.itemsize, part))
                    held += len(part)
                    if held > _BATCH_BYTES:
                        yield packed(rows)
                        rows, held = [], 0
            if rows:
                yield packed(rows)

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(cut, schema)


def group_count(docs: DataFrame, text_col: str = "text", group_chars: int = GROUP_CHARS) -> int:
    """How many packing groups the texts fill."""
    total = docs.agg(F.sum(F.length(text_col)).alias("n")).first()["n"] or 0
    return int(total // group_chars) + 1


def grouped(pieces: DataFrame, groups: int) -> DataFrame:
    """Deal pieces evenly and repeatably into groups, whatever their source or length."""
    return pieces.withColumn("pack", F.pmod(F.xxhash64("id", "piece", "length"), F.lit(groups)).cast("int"))
