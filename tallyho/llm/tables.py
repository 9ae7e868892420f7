"""Intermediate tables in the cluster's shared folder, and joins with small sides.

A stored table cuts the lineage of what is built on it: a lost executor sends
a job back to the table's files, never to the work behind them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.session import stored

__all__ = ["SMALL_ROWS", "in_small_batches", "small_side", "stored"]

#: Rows of a few numbers each that are still cheap to send to every executor.
SMALL_ROWS = 1_000_000
#: Rows that a Python function gets at once where they hold whole texts.
BATCH_ROWS = 1_000
_BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_side(table: DataFrame, rows: int = SMALL_ROWS) -> DataFrame:
    """A stored table of narrow rows, marked for broadcasting if it has at
    most ``rows`` of them; a larger one is joined by a shuffle."""
    return F.broadcast(table) if table.count() <= rows else table


def in_small_batches(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``job``, a function of a table of texts, with at most ``BATCH_ROWS`` rows
    in a batch for the tables that it stores.

    Spark and the Python function each hold a batch several times over, in
    memory outside the heap.  The session's own setting holds again afterwards.
    """
    @wraps(job)
    def run(documents: DataFrame, *args, **kwargs) -> DataFrame:
        conf = documents.sparkSession.conf
        before = conf.get(_BATCH_KEY)
        conf.set(_BATCH_KEY, str(min(int(before), BATCH_ROWS) if int(before) > 0 else BATCH_ROWS))
        try:
            return job(documents, *args, **kwargs)
        finally:
            conf.set(_BATCH_KEY, before)
    return run
