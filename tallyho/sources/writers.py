"""Writers: Parquet tables, delimited files, JSON, per-key outputs.

Writes replace their target by default, so rerunning a job never appends
duplicate rows.  Paths may be local or on a cluster file system.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame


#: Stands for an unquoted empty field while a file is read; no text holds it.
NOTHING = "\x01nothing\x01"
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  fmt: str = "parquet", one_file_per_key: bool = False) -> None:
    """Write ``df`` to ``path``, replacing whatever a previous run left there.

    ``one_file_per_key`` first gathers each partition value's rows into one
    task, so a report split by city or question becomes one file per key
    instead of one per key and task.  Use it only for category-sized
    results: for data-sized tables a key holding a large share of the rows
    must stay spread over many writers.
    """
    out = df.repartition(*partition_by) if one_file_per_key and partition_by else df
    w = out.write.mode("overwrite").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                 fmt: str = "parquet") -> None:
    """Append ``df`` to the table at ``path``."""
    w = df.write.mode("append").format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True,
                    mode: str = "overwrite", single_file: bool = False) -> None:
    """Write delimited text with quoted fields.

    ``single_file`` writes one file with one header, a hand-off file a
    person opens: the rows are computed in parallel and only the final
    write runs in one task (``repartition(1)``, not ``coalesce(1)``, which
    would pull the whole computation into that task).  Leave it off for
    data-sized outputs, which then write in parallel, each file with its own
    header line; :func:`write_under_one_header` writes the header once.

    Values keep their white space, times their microseconds, and NULL (nothing
    between the separators) stays apart from empty text (two quotes).
    """
    out = df.repartition(1) if single_file else df
    (out.write.mode(mode).option("header", str(header).lower()).option("sep", sep)
        .option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .option("timestampFormat", TIME_FORMAT).option("timestampNTZFormat", TIME_FORMAT).csv(path))


def write_under_one_header(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write delimited rows without headers, and the header once, however often
    rows are appended.

    The header lies in ``_header`` in the same folder.  Spark skips it when it
    reads the folder; for one file, put it before the part files.
    """
    write_delimited(df, path, header=False, mode=mode)
    names = df.sparkSession.createDataFrame([tuple(df.columns)], [f"c{i}" for i in range(len(df.columns))])
    names.coalesce(1).write.mode("ignore").csv(f"{path}/_header")


def read_delimited(spark, path: str, sep: str = ",", header: bool = True,
                   infer_types: bool = False, schema=None) -> DataFrame:
    """Read delimited text; quoted fields may hold separators and line breaks.

    Without ``infer_types`` every column is a string and names are left as
    written, the safe choice for survey exports.  A quoted empty field is
    empty text, an unquoted one is NULL.
    """
    r = (spark.read.option("header", str(header).lower()).option("sep", sep)
         .option("multiLine", "true").option("quote", '"').option("escape", '"')
         .option("nullValue", NOTHING).option("emptyValue", ""))
    if schema is not None:
        r = r.schema(schema)
    else:
        r = r.option("inferSchema", str(infer_types).lower())
    return r.csv(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one UTF-8 JSON object per line."""
    df.write.mode(mode).option("encoding", "UTF-8").json(path)


def write_by_key(df: DataFrame, path: str, keys: Sequence[str], fmt: str = "csv") -> None:
    """One output folder per key value (``key=value/``), replacing old output."""
    w = df.write.mode("overwrite").partitionBy(*keys)
    if fmt == "csv":
        w.option("header", "true").option("escape", '"').csv(path)
    else:
        w.format(fmt).save(path)
