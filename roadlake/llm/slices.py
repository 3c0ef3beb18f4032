"""Batches of rows cut by the length of their texts, so that a task holds little at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices(batches: Iterator[pa.RecordBatch], name: str = "text", most: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts whose texts (or lists) in column ``name`` have ``most``
    bytes (or items) together at most, or that are a single row."""
    for batch in batches:
        column = batch.column(name)
        length = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        ends = np.cumsum(pc.fill_null(length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(at, upto - at)
            at = upto
