"""Adding up one array of counters over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CHUNK = 1 << 16


def sum_counters(rows: DataFrame, count: Callable[[pa.RecordBatch, np.ndarray], None], size: int) -> np.ndarray:
    """The sum of the arrays of ``size`` counters that ``count`` fills for the batches of ``rows``.

    Each task sends its used counters once, in chunks; tasks that own a chunk add
    them up as they arrive. Only the final array comes to the driver, and its size
    does not depend on the table.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            count(batch, counts)
        for first in range(0, size, CHUNK):
            own = counts[first : first + CHUNK]
            used = np.flatnonzero(own)
            if 3 * len(used) > len(own):
                used = np.arange(len(own))
                places = b""
            else:
                places = used.astype("<u2").tobytes()
            wide = int(own.max(initial=0)) >= 1 << 32
            counts_sent = own[used].astype("<u8" if wide else "<u4").tobytes()
            yield pa.RecordBatch.from_pydict({"first": [first], "wide": [wide], "used": [places], "counts": [counts_sent]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for first, wide, used, values in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                values = np.frombuffer(values, "<u8" if wide else "<u4").astype(np.int64)
                places = np.frombuffer(used, "<u2") if used else slice(0, len(values))
                sums.setdefault(first, np.zeros(CHUNK, np.int64))[places] += values
        for first, own in sums.items():
            yield pa.RecordBatch.from_pydict({"first": [first], "counts": [own.astype("<i8").tobytes()]})

    total = np.zeros(-(-size // CHUNK) * CHUNK, np.int64)
    for row in (
        rows.mapInArrow(fill, "first long, wide boolean, used binary, counts binary")
        .repartition("first")
        .mapInArrow(add, "first long, counts binary")
        .toLocalIterator()
    ):
        total[row.first : row.first + CHUNK] = np.frombuffer(row.counts, "<i8")
    return total[:size]
