"""Batches of texts cut into portions, so that a task's memory does not follow Arrow's batch size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PORTION_BYTES = 1_000_000


def portions(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = PORTION_BYTES
             ) -> Iterator[pa.RecordBatch]:
    """The rows of `batches` in order, in portions whose `column` holds about `most` bytes.

    A longer value is a portion of its own or ends one; nothing is cut.
    """
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        # Rows count 100 bytes more, as short values have a cost of their own.
        part = np.cumsum(size.astype(np.int64) + 100) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for i, j in zip(cuts, cuts[1:]):
            if i < j:
                yield batch.slice(i, j - i)
