"""Batches of rows on their way through Python."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def in_slices(batches: Iterable[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds what a task holds of long texts and returns at once."""
    return (batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows))
