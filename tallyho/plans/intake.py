"""Intake jobs: folders of spreadsheet workbooks and comment exports, held as
one row per file with its bytes, turned into tables.

A file is decoded whole by one task and the work spreads over files.  Its rows
leave the task file by file, so a task holds one file's rows at a time.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.functions.text import trim_ws
from tallyho.session import materialize, new_work_dir
from tallyho.sources.tables import read_table
from tallyho.sources.workbooks import UNREADABLE, value_rows
from tallyho.sources.writers import append_table, replace_table, write_json

BYTE_ORDER_MARK = b"\xef\xbb\xbf"
COMMENT_SCHEMA = "case bigint, path string, record bigint, encoding string, text string"
RECORD_SCHEMA = "path string, record bigint, encoding string, text string"
LISTING_SCHEMA = "version int, path string, length bigint, modificationTime timestamp"


# ---------------------------------------------------------------------------
# Workbooks
# ---------------------------------------------------------------------------

def _decode_workbooks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                rows = [(path, *row, None) for row in value_rows(bytes(content or b""))]
            except UNREADABLE as e:
                rows = [(path, None, None, None, None, f"{type(e).__name__}: {e}")]
            yield pd.DataFrame(rows, columns=["path", "sheet", "row_no", "cells", "sheet_rows", "error"])


def workbook_rows(files: DataFrame) -> DataFrame:
    """Every sheet row of the ``.xlsx`` files among ``files`` (``path``, ``content``).

    Output ``(path, sheet, row_no, cells, sheet_rows, error)``.  A file that
    can't be opened as a workbook gives one row with only ``path`` and ``error``.
    """
    return files.filter(F.col("path").endswith(".xlsx")).select("path", "content").mapInPandas(
        _decode_workbooks,
        "path string, sheet string, row_no int, cells array<string>, sheet_rows bigint, error string")


def read_workbooks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The rows of every sheet of a folder of workbooks, with each sheet's row count.

    The workbooks that can't be opened are written as a list (``path``,
    ``error``) to ``out_dir``; they don't stop the job.
    """
    rows = materialize(workbook_rows(read_table(spark, data_dir, "workbook_files")))
    replace_table(rows.filter("error is not null").select("path", "error"),
                  out_dir or new_work_dir(spark, "unreadable-workbooks"))
    return rows.filter("error is null").drop("error")


# ---------------------------------------------------------------------------
# Comment exports
# ---------------------------------------------------------------------------

def comment_records(content: bytes, column: str = "Text") -> tuple[str, list[str]]:
    """The encoding of a delimited file's bytes and the values under ``column``.

    The file is UTF-8 if all its bytes are valid UTF-8, else Latin-1 throughout.
    Blank lines are no records, and a record that ends before the column has ''.
    """
    content = content.removeprefix(BYTE_ORDER_MARK)
    try:
        encoding, text = "UTF-8", content.decode("utf-8")
    except UnicodeDecodeError:
        encoding, text = "Latin-1", content.decode("latin-1")
    csv.field_size_limit(2**31 - 1)
    records = (r for r in csv.reader(io.StringIO(text, newline="")) if r)
    header = next(records, [])
    if column not in header:
        raise ValueError(f"no column {column!r} among {header}")
    at = header.index(column)
    return encoding, [r[at] if at < len(r) else "" for r in records]


def _decode_comments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                encoding, texts = comment_records(bytes(content or b""))
            except ValueError as e:
                raise ValueError(f"comment file {path}: {e}") from e
            yield pd.DataFrame({"path": path, "record": range(1, len(texts) + 1), "encoding": encoding, "text": texts})


def numbered_records(records: DataFrame) -> DataFrame:
    """Add ``case``, the position of each record when files follow each other
    by ascending ``path``.

    Only record counts per file are sorted: ranges of paths are counted each by
    itself, then shifted by the total of the ranges before.
    """
    sizes = records.groupBy("path").agg(F.count("*").alias("n"))
    sizes = materialize(sizes.repartitionByRange("path").withColumn("range", F.spark_partition_id()))
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = sizes.groupBy("range").agg(F.sum("n").alias("n"))
    ranges = ranges.select("range", before(Window.orderBy("range")).alias("range_start"))
    starts = sizes.withColumn("start", before(Window.partitionBy("range").orderBy("path"))).join(ranges, "range")
    starts = starts.select("path", (F.col("start") + F.col("range_start")).alias("start"))
    return records.join(starts, "path").withColumn("case", F.col("start") + F.col("record")).drop("start")


def load_comment_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Comment exports in mixed encodings as one numbered list.

    The list is saved as UTF-8 JSON to ``out_dir`` and returned as read back.  A
    file without a ``Text`` column stops the job with the file's path.
    """
    files = read_table(spark, data_dir, "comment_files").select("path", "content")
    records = materialize(files.mapInPandas(
        _decode_comments, RECORD_SCHEMA))
    path = out_dir or new_work_dir(spark, "comment-files")
    write_json(numbered_records(records).select("case", "path", "record", "encoding", "text"), path)
    return spark.read.schema(COMMENT_SCHEMA).option("encoding", "UTF-8").json(path)


def _last_listing(spark: SparkSession, store: str) -> tuple[int, DataFrame]:
    """The number and the files of the listing stored last; 0 and none at first."""
    # An empty append makes the folder, so that it can be read.
    append_table(spark.createDataFrame([], LISTING_SCHEMA), f"{store}/files")
    listings = spark.read.schema(LISTING_SCHEMA).parquet(f"{store}/files")
    version = listings.agg(F.max("version")).first()[0] or 0
    return version, listings.filter(F.col("version") == version).drop("version")


def file_changes(files: DataFrame, store: str) -> DataFrame:
    """``path`` and ``change`` of every file in the folder or in the listing that
    :func:`refresh_comments` stored last: ``new``, ``vanished``, ``changed`` (another
    size or time of change) or ``same``.  No file is opened.
    """
    state = lambda name: F.struct("length", "modificationTime").alias(name)
    found = files.select("path", state("found"))
    known = _last_listing(files.sparkSession, store)[1].select("path", state("known"))
    change = (F.when(F.col("known").isNull(), "new").when(F.col("found").isNull(), "vanished")
              .when(F.col("known") != F.col("found"), "changed").otherwise("same"))
    return found.join(known, "path", "full").select("path", change.alias("change"))


def refresh_comments(files: DataFrame, store: str) -> DataFrame:
    """Bring the comment list in ``store`` up to date with a folder of exports.

    ``files`` has the columns of Spark's ``binaryFile`` source.  Only files changed
    since the earliest new or changed one are opened; comments of other files are
    taken from the stored list.  The new list is stored beside the earlier ones and
    its listing last, so a run that stops half-way is done again by the next.
    Without changes nothing is written.
    """
    spark = files.sparkSession
    version, _ = _last_listing(spark, store)
    saved = lambda number: spark.read.schema(COMMENT_SCHEMA).option("encoding", "UTF-8").json(f"{store}/comments/version={number}")
    listing = materialize(files.select("path", "length", "modificationTime"))
    changes = materialize(file_changes(listing, store).filter("change != 'same'"))
    if version and changes.isEmpty():
        return saved(version)

    arrived = changes.filter("change != 'vanished'").select("path")
    since = listing.join(arrived, "path", "left_semi").agg(F.min("modificationTime")).first()[0]
    records = spark.createDataFrame([], RECORD_SCHEMA)
    if since is not None:
        # The source skips older files by this filter, before it reads their content.
        opened = files.filter(F.col("modificationTime") >= F.lit(since)).select("path", "content").join(arrived, "path", "left_semi")
        records = opened.mapInPandas(_decode_comments, RECORD_SCHEMA)
    if version:
        records = records.union(saved(version).join(changes, "path", "left_anti").select("path", "record", "encoding", "text"))
    version += 1
    write_json(numbered_records(materialize(records)).select("case", "path", "record", "encoding", "text"), f"{store}/comments/version={version}")
    append_table(listing.select(F.lit(version).alias("version"), "path", "length", "modificationTime"), f"{store}/files")
    return saved(version)


def topic_lists(files: DataFrame) -> DataFrame:
    """``path`` and ``topics``, the elements of each file's list as JSON values.

    NULL if the file isn't one complete list of only objects or only strings.
    """
    text = F.regexp_replace(F.try_validate_utf8(F.col("content").cast("string")), "^\ufeff", "")
    # Within another list, text after the end of the file's own is an error too.
    outer = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    topics = F.try_variant_get(F.try_variant_get(outer, "$[0]", "variant"), "$", "array<variant>")
    kinds = F.array_distinct(F.transform("topics", lambda t: F.substring_index(F.schema_of_variant(t), "<", 1)))
    usable = (F.size("kinds") == 0) | ((F.size("kinds") == 1) & F.get("kinds", F.lit(0)).isin("STRING", "OBJECT"))
    alone = F.try_variant_get(outer, "$[1]", "variant").isNull()
    return (files.select("path", F.when(alone, topics).alias("topics")).withColumn("kinds", kinds)
            .select("path", F.when(usable, F.col("topics")).alias("topics")))


def load_topic_lists(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The topics of a folder of saved lists, trimmed, one row per list element.

    The files that can't be used are listed in ``out_dir``.
    """
    lists = topic_lists(read_table(spark, data_dir, "topic_files"))
    replace_table(lists.filter("topics is null").select("path"), out_dir or new_work_dir(spark, "unusable-topic-lists"))
    rows = lists.select("path", F.posexplode("topics").alias("at", "topic"))
    bare = F.schema_of_variant("topic") == "STRING"
    text = lambda key: F.coalesce(trim_ws(F.try_variant_get("topic", key, "string")), F.lit(""))
    return rows.select("path", (F.col("at") + 1).cast("int").alias("position"),
                       F.when(bare, text("$")).otherwise(text("$.title")).alias("title"),
                       F.when(bare, F.lit("")).otherwise(text("$.description")).alias("description"))
