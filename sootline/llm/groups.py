"""Working through sorted rows one group of equal keys after another."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def key_groups(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[pa.Table]:
    """Batches that are sorted by the columns ``by``, cut anew so that equal keys stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = np.ones(batch.num_rows, bool)
        for c in by:
            last &= batch[c].to_numpy() == batch[c][-1].as_py()
        begin = int(last.argmax())  # where the last key starts, which may go on in the next batch
        same = held and all(held[-1][c][-1] == batch[c][-1] for c in by)
        if begin or (held and not same):
            yield pa.Table.from_batches([*held, batch.slice(0, begin)])
            held = []
        held.append(batch.slice(begin))
    if held:
        yield pa.Table.from_batches(held)


def group_edges(rows: pa.Table, by: list[str]) -> list[int]:
    """Where the groups of equal keys begin in a sorted table, and its end."""
    columns = [rows[c].to_numpy() for c in by]
    return [0, *(np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1).tolist(), len(rows)]
