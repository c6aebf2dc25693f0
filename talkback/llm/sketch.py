"""Counts of hashed items over a whole corpus in a fixed number of counters.

An item counts in the counter its hash selects, so a counter holds at least
its items' counts.  Every task adds up its own counters and hands them on in
blocks; the blocks are summed on the executors and only the final counters,
whose number is fixed, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK = 4096


class Counters:
    """The counters of one task; ``size`` is a multiple of BLOCK."""

    def __init__(self, size: int) -> None:
        self.size, self.counts = size, np.zeros(size, np.int64)
        self.waiting: list[np.ndarray] = []
        self.held = 0

    def add(self, hashes: np.ndarray) -> None:
        self.waiting.append(hashes % np.uint64(self.size))
        self.held += len(hashes)
        if self.held > 2 * self.size:
            self._settle()

    def _settle(self) -> None:
        if self.waiting:
            self.counts += np.bincount(np.concatenate(self.waiting).astype(np.int64), minlength=self.size)
        self.waiting, self.held = [], 0

    def blocks(self) -> Iterator[tuple[int, bytes]]:
        """(block number, its counts as int32) of every block in use."""
        self._settle()
        for block, counts in enumerate(self.counts.astype(np.int32).reshape(-1, BLOCK)):
            if counts.any():
                yield block, counts.tobytes()


def summed_counters(parts: DataFrame, size: int) -> np.ndarray:
    """The sums of all tasks' (block int, counts binary) rows."""

    def run(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts.as_buffer(), np.int32).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([c.tobytes() for c in sums.values()], pa.binary())], ["block", "counts"])

    total = np.zeros((size // BLOCK, BLOCK), np.int64)
    for block, counts in parts.select("block", "counts").repartition("block").mapInArrow(run, "block int, counts binary").collect():
        total[block] = np.frombuffer(counts, np.int64)
    return total.ravel()
