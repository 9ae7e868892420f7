"""File sources: listings, comment files in either text encoding, topic lists.

Listings use Spark's ``binaryFile`` source without its ``content`` column,
so no file body is read.  Comment files are checked for valid UTF-8 on the
executors; only the per-file verdict (one flag per file) reaches the
driver, which then reads each group of files with its own encoding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyho.functions.text import trim_ws

TOPIC = T.StructType([T.StructField("title", T.StringType()), T.StructField("description", T.StringType())])


def list_files(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """``(path, name, size_bytes, modified_at)`` of the files under ``folder``
    whose names match ``glob`` (sub-folders included)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder))
    return files.select("path", F.substring_index("path", "/", -1).alias("name"),
                        F.col("length").alias("size_bytes"),
                        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))


def file_encodings(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """``(path, encoding)``: ``UTF-8`` when a file's bytes are valid UTF-8,
    else ``ISO-8859-1`` (every byte string is valid Latin-1)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(folder))
    return files.select("path", F.when(F.is_valid_utf8("content"), F.lit("UTF-8"))
                        .otherwise(F.lit("ISO-8859-1")).alias("encoding"))


def read_comment_files(spark: SparkSession, folder: str, column: str = "Text",
                       glob: str = "*.csv") -> DataFrame:
    """The ``column`` of every delimited comment file under ``folder`` as
    ``(path, line_no, text)``.

    Each file is read as UTF-8 when it is valid UTF-8, else as Latin-1 for
    the whole file.  Empty cells become ``''`` and the literal ``NA`` stays
    an answer.  ``line_no`` is the 1-based position of the record in its
    file: with ``multiLine`` a file is never split, so one task reads it
    front to back and the position is taken in that read order.
    """
    groups = {}
    for r in file_encodings(spark, folder, glob).collect():  # one flag per file
        groups.setdefault(r["encoding"], []).append(r["path"])
    parts = []
    for encoding, paths in sorted(groups.items()):
        df = (spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
              .option("encoding", encoding).option("nullValue", None).csv(paths))
        parts.append(df.select(F.input_file_name().alias("path"),
                               F.monotonically_increasing_id().alias("_seq"),
                               F.coalesce(F.col(f"`{column}`"), F.lit("")).alias("text")))
    if not parts:
        return spark.createDataFrame([], "path string, line_no bigint, text string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    from pyspark.sql import Window
    pos = F.row_number().over(Window.partitionBy("path").orderBy("_seq"))
    return out.select("path", pos.cast("bigint").alias("line_no"), "text")


def read_topics_json(spark: SparkSession, path: str) -> DataFrame:
    """A topic list saved as one JSON array per file, of ``{title,
    description}`` objects or of bare titles: ``(position, title,
    description)`` with both trimmed and a missing description as ``''``.

    A file whose content is not a JSON array raises an error naming it.
    """
    raw = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("_file"), "value")
    as_objects = F.from_json("value", T.ArrayType(TOPIC))
    as_titles = F.from_json("value", T.ArrayType(T.StringType()))
    is_list = F.trim("value").startswith("[")
    objects_ok = F.exists(F.coalesce(as_objects, F.array()), lambda t: t["title"].isNotNull())
    topics = F.when(~is_list, F.raise_error(F.concat(F.lit("topic list is not a JSON array: "), F.col("_file")))
                    .cast(T.ArrayType(TOPIC))) \
        .when(objects_ok, as_objects) \
        .otherwise(F.transform(as_titles, lambda t: F.struct(t.alias("title"),
                                                             F.lit(None).cast("string").alias("description"))))
    out = raw.select(F.posexplode(topics).alias("_pos", "_t"))
    return out.select((F.col("_pos") + 1).cast("int").alias("position"),
                      trim_ws(F.col("_t.title")).alias("title"),
                      F.coalesce(trim_ws(F.col("_t.description")), F.lit("")).alias("description"))


def write_topics_json(topics: DataFrame, path: str) -> None:
    """Save a (small) topic list as one UTF-8 JSON array that
    :func:`read_topics_json` reloads."""
    doc = topics.agg(F.to_json(F.collect_list(F.struct(
        F.col("title").cast("string").alias("title"),
        F.coalesce(F.col("description").cast("string"), F.lit("")).alias("description")))).alias("value"))
    doc.coalesce(1).write.mode("overwrite").text(path)
