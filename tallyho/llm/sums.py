"""Sums of arrays over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Partial sums reach the caller in so many pieces at most.
_PIECES = 8


def summed(df: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None]) -> np.ndarray | None:
    """The sum of ``partial``'s arrays over the partitions of ``df``.

    Each partition gives one array of a fixed size, or None.  They are added up
    on the executors first, so what the caller receives doesn't grow with the
    table.  None if no partition gave an array.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = partial(batches)
        if total is not None:
            piece = TaskContext.get().partitionId() % _PIECES
            yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([total.astype(np.float64).tobytes()], pa.binary())], ["piece", "total"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for value in batch.column("total"):
                part = np.frombuffer(value.as_buffer(), np.float64)
                total = part.copy() if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    rows = (df.mapInArrow(run, "piece int, total binary").repartition(_PIECES, F.col("piece"))
            .mapInArrow(add, "total binary").collect())
    return sum(np.frombuffer(r[0], np.float64) for r in rows) if rows else None
