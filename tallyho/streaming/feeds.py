"""Structured Streaming versions of jobs that must keep up with arriving feeds.

Each job reads a folder of Parquet files as a stream and keeps a result
table current; checkpoints make a restart after a stop resume where it left
off, neither losing nor repeating rows.

* :func:`start_registration_counts` - registrations and registrants per
  college and cycle from the admissions feed, late rows included.
* :func:`start_survey_freq` - weighted frequency of the recommend question
  per survey year as submissions arrive.
* :func:`start_coded_rows` - coded rows appended as model replies are logged.

Exactness across micro-batches comes from Spark's state store: repeated
rows are dropped by streaming de-duplication keyed on the row (or on the
submission id), with no watermark because the feeds promise no bound on
lateness.  That state grows with the number of distinct keys; on a cluster
use the RocksDB state store provider, which keeps it on executor disk.

Sinks are restart-safe: ``foreachBatch`` writes go to a ``batch_id``
partition with dynamic partition overwrite, so a batch replayed after a
failure replaces its own output; the file sink of :func:`start_coded_rows`
is exactly-once through its own commit log.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyho.operators import coding

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``, one file or a folder of them, read as a stream."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    # A stream takes a single file only from a pattern that matches it.
    return spark.readStream.schema(spark.read.parquet(path).schema).parquet(path.removesuffix("parquet") + "{parquet}")


def _batch_writer(path: str, transform):
    """``foreachBatch`` function writing ``transform(batch)`` to the batch's own partition."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(path))
    return write


def _ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty table at ``path`` (appending nothing if it exists), so
    readers see an empty result before the first batch."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy("batch_id").parquet(path)


def _start(df: DataFrame, name: str, checkpoint: str, writer, output_mode: str,
           available_now: bool) -> StreamingQuery:
    w = (df.writeStream.queryName(name).outputMode(output_mode)
         .option("checkpointLocation", checkpoint).foreachBatch(writer))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


# ---------------------------------------------------------------------------
# Registration counts
# ---------------------------------------------------------------------------

_KEY = ["college_name", "app_cycle"]
_COUNT_SCHEMA = T.StructType([
    T.StructField("college_name", T.StringType()), T.StructField("app_cycle", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("batch_id", T.LongType())])


def _dedupe(df: DataFrame, keys: list[str] | None, event_time: str, lateness: str | None) -> DataFrame:
    """Drop repeated rows (or repeated ``keys``) across the whole stream.

    Without ``lateness`` the state keeps every key ever seen: exact for any
    lateness, growing with the distinct keys.  With a bound such as
    ``"400 days"`` the key state is dropped once the event-time watermark
    passes it, which keeps state bounded; a row or copy arriving later than
    the bound is then left out, so give a bound no real arrival exceeds.
    """
    if lateness is None:
        return df.dropDuplicates(keys) if keys else df.dropDuplicates()
    # Watermarks need a zoned timestamp; the session zone is UTC, so the cast keeps the instant.
    timed = df.withColumn("_event_time", F.col(event_time).cast("timestamp")) \
        .withWatermark("_event_time", lateness)
    out = timed.dropDuplicatesWithinWatermark(keys) if keys else timed.dropDuplicatesWithinWatermark()
    return out.drop("_event_time")


def start_registration_counts(activity: DataFrame, store: str, checkpoint: str,
                              available_now: bool = True, lateness: str | None = None) -> list[StreamingQuery]:
    """Keep registration counts per college and cycle current.

    ``activity`` is the admissions feed as a stream.  Two queries share it:
    one drops repeated registration rows (state keyed by the whole row) and
    counts new distinct rows per batch; the other drops repeated
    ``(college, cycle, applicant)`` keys and counts new registrants.  Each
    batch writes only its per-college increments, so the stored tables grow
    by a few rows per batch, never by the feed's size.  ``lateness`` bounds
    the de-duplication state (see :func:`_dedupe`); by default it is exact.
    """
    spark = activity.sparkSession
    use_rocksdb_state(spark)
    regs = activity.filter((F.col("enrolment_stage") == "Registration") & F.col("college_name").isNotNull())
    rows = _dedupe(regs, None, "recorded_at", lateness)
    people = _dedupe(regs.select(*_KEY, "applicant_id", "recorded_at"), [*_KEY, "applicant_id"],
                     "recorded_at", lateness).select(*_KEY, "applicant_id")

    def increments(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("n"))

    out = []
    for name, df in (("rows", rows), ("people", people)):
        _ensure_table(spark, f"{store}/{name}", _COUNT_SCHEMA)
        out.append(_start(df, f"registration_{name}", f"{checkpoint}/{name}",
                          _batch_writer(f"{store}/{name}", increments), "append", available_now))
    return out


def read_registration_counts(spark: SparkSession, store: str) -> DataFrame:
    """Current ``(college_name, app_cycle, registrations, registrants)``: the
    sums of the stored increments (a table of a few rows per batch)."""
    rows = spark.read.schema(_COUNT_SCHEMA).parquet(f"{store}/rows") \
        .groupBy(*_KEY).agg(F.sum("n").alias("registrations"))
    people = spark.read.schema(_COUNT_SCHEMA).parquet(f"{store}/people") \
        .groupBy(*_KEY).agg(F.sum("n").alias("registrants"))
    return rows.join(people, _KEY, "left").select(
        *_KEY, F.col("registrations").cast("bigint"),
        F.coalesce("registrants", F.lit(0)).cast("bigint").alias("registrants"))


# ---------------------------------------------------------------------------
# Survey frequencies
# ---------------------------------------------------------------------------

_FREQ_SCHEMA = T.StructType([
    T.StructField("survey_code", T.StringType()), T.StructField("q3", T.StringType()),
    T.StructField("weighted", T.DoubleType()), T.StructField("n", T.LongType()),
    T.StructField("batch_id", T.LongType())])


def start_survey_freq(responses: DataFrame, store: str, checkpoint: str,
                      available_now: bool = True, lateness: str | None = None) -> StreamingQuery:
    """Keep the weighted frequency of ``q3`` per survey year current.

    Submissions are de-duplicated on ``resp_id`` in state, so a copy that
    arrives in a later batch counts once; the aggregate runs in update mode
    and each batch stores the groups it changed (a handful of rows).
    ``lateness`` bounds the de-duplication state (see :func:`_dedupe`).
    """
    spark = responses.sparkSession
    use_rocksdb_state(spark)
    kept = _dedupe(responses.filter(F.col("weight").isNotNull() & F.col("q3").isNotNull())
                   .select("resp_id", "survey_code", "q3", "weight", "submitted_at"),
                   ["resp_id"], "submitted_at", lateness).drop("submitted_at")
    agg = kept.groupBy("survey_code", "q3").agg(
        F.sum("weight").alias("weighted"), F.count(F.lit(1)).alias("n"))
    _ensure_table(spark, store, _FREQ_SCHEMA)
    return _start(agg, "survey_freq", checkpoint, _batch_writer(store, lambda b: b), "update", available_now)


def read_survey_freq(spark: SparkSession, store: str) -> DataFrame:
    """Current frequencies: each group's newest running totals, with shares
    within the survey year (a window over a table of a few rows)."""
    stored = spark.read.schema(_FREQ_SCHEMA).parquet(store)
    newest = stored.groupBy("survey_code", "q3").agg(
        F.max_by(F.struct("weighted", "n"), "batch_id").alias("_v"))
    out = newest.select("survey_code", "q3", F.col("_v.weighted").alias("weighted"),
                        F.col("_v.n").cast("bigint").alias("n"))
    return out.withColumn("pct", F.col("weighted") / F.sum("weighted").over(Window.partitionBy("survey_code")))


# ---------------------------------------------------------------------------
# Coded rows
# ---------------------------------------------------------------------------

_WINNER_SCHEMA = T.StructType([T.StructField("comment_id", T.LongType()),
                               T.StructField("codes", T.ArrayType(T.StringType()))])
_DONE_SCHEMA = T.StructType([T.StructField("done", T.BooleanType())])


def _first_valid_once(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit a comment's lowest valid attempt the first time one arrives."""
    if state.exists:
        return
    best = None
    for pdf in batches:
        if len(pdf):
            row = pdf.loc[pdf["attempt"].idxmin()]
            if best is None or row["attempt"] < best["attempt"]:
                best = row
    if best is None:
        return
    state.update((True,))
    yield pd.DataFrame({"comment_id": [int(key[0])], "codes": [list(best["codes"])]})


def start_coded_rows(replies: DataFrame, titles: list[str], comments: DataFrame, out_path: str,
                     checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append coded rows as model replies are logged.

    Replies are parsed and validated as they arrive (``titles`` is the small
    coding frame as a list).  Keyed state per comment remembers whether its
    codes were written; within a batch the lowest valid attempt wins, and
    attempts of one comment arrive in order, so the first valid attempt
    written is the comment's first success.  Repeated log rows add nothing.
    Rows are joined to the static comment table for their text and go to an
    exactly-once Parquet file sink.
    """
    spark = replies.sparkSession
    use_rocksdb_state(spark)
    status, codes = coding.parse_reply_columns(F.col("reply"))
    title_arr = F.array(*[F.lit(t) for t in titles]) if titles else F.array().cast("array<string>")
    valid = replies.select("comment_id", "attempt", status.alias("status"), codes.alias("codes")) \
        .filter((F.col("status") == "ok")
                & (F.size(coding.unknown_codes(F.col("codes"), title_arr)) == 0)) \
        .select("comment_id", "attempt", "codes")
    winners = valid.groupBy("comment_id").applyInPandasWithState(
        _first_valid_once, _WINNER_SCHEMA, _DONE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    rows = winners.select("comment_id", F.explode_outer("codes").alias("code")) \
        .join(comments.select("comment_id", F.col("text").alias("comment")), "comment_id", "left") \
        .select("comment_id", "comment", F.coalesce("code", F.lit("")).alias("code"))
    w = (rows.writeStream.queryName("coded_rows").outputMode("append").format("parquet")
         .option("checkpointLocation", checkpoint).option("path", out_path))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


# ---------------------------------------------------------------------------
# Jobs over the stored tables
# ---------------------------------------------------------------------------

def _run_to_end(start) -> None:
    """Run a stream until it has consumed its input, then stop it.  A later
    start with the same checkpoint resumes after the last committed batch."""
    queries = start()
    for q in (queries if isinstance(queries, list) else [queries]):
        q.awaitTermination()


def stream_registration_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Registration counts kept by the streaming job over the activity feed."""
    from tallyho.session import new_work_dir
    base = out_dir or new_work_dir(spark, "registration-counts")
    _run_to_end(lambda: start_registration_counts(stream_table(spark, data_dir, "activity"),
                                                 f"{base}/store", f"{base}/checkpoint"))
    return read_registration_counts(spark, f"{base}/store")


STREAM_REGISTRATION_COUNTS_SQL = """
with r as (select distinct * from activity
           where enrolment_stage = 'Registration' and college_name is not null)
select college_name, app_cycle, count(*) as registrations, count(distinct applicant_id) as registrants
from r group by 1, 2
"""


def stream_survey_freq(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recommend-question frequencies kept by the streaming job over submissions."""
    from tallyho.session import new_work_dir
    base = out_dir or new_work_dir(spark, "survey-freq")
    _run_to_end(lambda: start_survey_freq(stream_table(spark, data_dir, "responses"),
                                         f"{base}/store", f"{base}/checkpoint"))
    return read_survey_freq(spark, f"{base}/store")


def stream_coded_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Coded rows appended by the streaming job over the reply log."""
    from tallyho.plans.comments import clean_topics
    from tallyho.session import new_work_dir
    from tallyho.sources.tables import read_table
    base = out_dir or new_work_dir(spark, "coded-rows-stream")
    titles = [r["title"] for r in clean_topics(read_table(spark, data_dir, "topics")).collect()]
    comments = read_table(spark, data_dir, "comments")
    _run_to_end(lambda: start_coded_rows(stream_table(spark, data_dir, "replies"), titles, comments,
                                        f"{base}/rows", f"{base}/checkpoint"))
    return spark.read.schema("comment_id long, comment string, code string").parquet(f"{base}/rows")
