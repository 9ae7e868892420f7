"""Reading the named tables a job works on.

Each table is a Parquet dataset ``<data_dir>/<name>.parquet``.  Scans are
lazy, so Catalyst prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def submissions(spark: SparkSession, data_dir: str, where=None) -> DataFrame:
    """Survey submissions, each ``resp_id`` once.

    A repeated ``resp_id`` is an exact copy of the same submission, so
    keeping one row per id is exact.  The de-duplication is a hash
    aggregate on ``resp_id``; columns a job does not use are pruned before
    the shuffle.

    ``where`` (a Column) filters before the de-duplication.  Because the
    copies of a submission are identical, keeping the rows a job needs and
    then one per id gives the same rows as the other order, while the
    shuffle carries only the rows that pass (Catalyst cannot move such a
    filter below the de-duplication by itself).
    """
    df = read_table(spark, data_dir, "responses")
    if where is not None:
        df = df.filter(where)
    return df.dropDuplicates(["resp_id"])
