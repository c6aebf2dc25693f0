"""Whole groups from a sorted stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """(table, bounds) with each run of equal ``keys`` whole: group i is rows bounds[i] to bounds[i + 1].

    The input must be sorted by ``keys``, which are integers or booleans.  At
    most one batch and the open group are held.
    """
    pending: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([pending, table]).combine_chunks() if pending is not None else table
        changed = np.zeros(table.num_rows - 1, bool)
        for key in keys:
            values = np.asarray(table.column(key))
            changed |= values[1:] != values[:-1]
        bounds = np.concatenate(([0], np.flatnonzero(changed) + 1))
        if len(bounds) > 1:
            yield table.slice(0, int(bounds[-1])), bounds
        pending = table.slice(int(bounds[-1]))
    if pending is not None:
        yield pending, np.array([0, pending.num_rows])
