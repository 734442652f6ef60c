"""Arrow batches in handy sizes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

# Rows whose texts are held as Python objects at a time.
ROWS = 1000


def small(batches: Iterable[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that a task's memory stays low."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
