"""Arrow batches inside tasks: texts in small slices, and sorted rows in whole groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

ROWS_AT_ONCE = 256


def text_slices(batches: Iterable[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``rows``, so few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, rows: int = 100_000) -> Iterator[pa.Table]:
    """Tables of at least ``rows`` rows (but the last) that never split a run of equal ``key``.

    The input must be sorted by ``key``, a number without nulls.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(key).to_numpy()
        end = int(np.searchsorted(keys, keys[-1], "left"))
        if end:
            yield table.slice(0, end)
            held = table.slice(end).to_batches()
            count -= end
    if held:
        yield pa.Table.from_batches(held)
