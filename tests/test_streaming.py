"""Streaming jobs fed in two parts with a stop and restart in between: the
final results must equal the batch computation over everything fed, with
repeated rows arriving in different batches counted once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tallyho.plans import comments
from tallyho.streaming import feeds

ACTIVITY = ("applicant_id long, term string, app_cycle string, enrolment_stage string, entry_level string, "
            "college_name string, mcu_code string, mcu_title string, recorded_at timestamp_ntz")


def _act(aid, cycle, stage, college, day=1):
    return (aid, "Fall", cycle, stage, "1", college, "12345", "Prog", dt.datetime(int(cycle), 9, day))


def _run(start):
    qs = start()
    for q in (qs if isinstance(qs, list) else [qs]):
        q.awaitTermination()


def test_registration_counts_survive_restart(spark, scratch_dir):
    landing, store, cp = f"{scratch_dir}/in", f"{scratch_dir}/store", f"{scratch_dir}/cp"
    schema = spark.createDataFrame([], ACTIVITY).schema
    # Made-up feed: repeats within and across parts, a late row, a null college.
    part1 = [_act(1, "2023", "Registration", "A"), _act(1, "2023", "Registration", "A"),
             _act(2, "2023", "Registration", "A"), _act(3, "2023", "Offer", "A"),
             _act(4, "2024", "Registration", None), _act(5, "2024", "registration", "B")]
    part2 = [_act(2, "2023", "Registration", "A"), _act(1, "2023", "Registration", "A", day=2),
             _act(6, "2023", "Registration", "B"), _act(7, "2019", "Registration", "A", day=28)]
    spark.createDataFrame(part1, ACTIVITY).coalesce(1).write.parquet(f"{landing}/part1")

    def start():
        src = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
        return feeds.start_registration_counts(src, store, cp)

    _run(start)
    first = {(r[0], r[1]): (r[2], r[3]) for r in feeds.read_registration_counts(spark, store).collect()}
    assert first == {("A", "2023"): (2, 2)}
    spark.createDataFrame(part2, ACTIVITY).coalesce(1).write.parquet(f"{landing}/part2")
    _run(start)
    _run(start)
    final = {(r[0], r[1]): (r[2], r[3]) for r in feeds.read_registration_counts(spark, store).collect()}
    assert final == {("A", "2023"): (3, 2), ("B", "2023"): (1, 1), ("A", "2019"): (1, 1)}


RESPONSES = "resp_id long, survey_code string, q3 string, weight double, submitted_at timestamp_ntz"


def test_survey_freq_counts_copies_once(spark, scratch_dir):
    landing, store, cp = f"{scratch_dir}/in", f"{scratch_dir}/store", f"{scratch_dir}/cp"
    t = dt.datetime(2024, 3, 1)
    part1 = [(1, "SSS-2024", "Yes", 1.5, t), (2, "SSS-2024", "No", 0.5, t), (3, "SSS-2024", None, 1.0, t),
             (4, "SSS-2025", "Yes", None, t)]
    part2 = [(1, "SSS-2024", "Yes", 1.5, t), (5, "SSS-2024", "Yes", 2.0, t), (6, "SSS-2025", "Unsure", 1.0, t)]
    schema = spark.createDataFrame([], RESPONSES).schema

    def start():
        src = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing)
        return feeds.start_survey_freq(src, store, cp)

    spark.createDataFrame(part1, RESPONSES).coalesce(1).write.parquet(f"{landing}/part1")
    _run(start)
    spark.createDataFrame(part2, RESPONSES).coalesce(1).write.parquet(f"{landing}/part2")
    _run(start)
    _run(start)
    got = {(r["survey_code"], r["q3"]): (r["weighted"], r["n"], r["pct"])
           for r in feeds.read_survey_freq(spark, store).collect()}
    assert got == {("SSS-2024", "Yes"): (3.5, 2, 3.5 / 4.0), ("SSS-2024", "No"): (0.5, 1, 0.5 / 4.0),
                   ("SSS-2025", "Unsure"): (1.0, 1, 1.0)}


REPLIES = "comment_id long, attempt int, temperature double, reply string, replied_at timestamp_ntz"


def test_streaming_jobs_match_batch_jobs(spark, small_dir):
    counts = feeds.stream_registration_counts(spark, small_dir)
    act = spark.read.parquet(f"{small_dir}/activity.parquet").distinct() \
        .filter((F.col("enrolment_stage") == "Registration") & F.col("college_name").isNotNull())
    batch = act.groupBy("college_name", "app_cycle").agg(F.count(F.lit(1)).alias("r"),
                                                         F.countDistinct("applicant_id").alias("p"))
    assert sorted(tuple(r) for r in counts.collect()) == sorted(tuple(r) for r in batch.collect())
    coded = feeds.stream_coded_rows(spark, small_dir)
    assert sorted(tuple(r) for r in coded.collect()) == \
        sorted(tuple(r) for r in comments.coded_rows_table(spark, small_dir).collect())


@pytest.mark.parametrize("rows", [0, None])
def test_streaming_jobs_read_tables_of_many_files(spark, small_dir, scratch_dir, rows):
    for name in ("activity", "responses", "replies", "topics", "comments"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        (table if rows is None else table.limit(rows)).repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    expected = comments.coded_rows_table(spark, scratch_dir)
    assert sorted(map(tuple, feeds.stream_coded_rows(spark, scratch_dir).collect())) == sorted(map(tuple, expected.collect()))
    for job in (feeds.stream_registration_counts, feeds.stream_survey_freq):
        assert job(spark, scratch_dir).count() == (job(spark, small_dir).count() if rows is None else 0)


def test_bounded_lateness_gives_the_same_counts_within_the_bound(spark, scratch_dir):
    landing, store, cp = f"{scratch_dir}/in", f"{scratch_dir}/store", f"{scratch_dir}/cp"
    schema = spark.createDataFrame([], ACTIVITY).schema
    rows = [_act(1, "2023", "Registration", "A"), _act(1, "2023", "Registration", "A"),
            _act(2, "2023", "Registration", "A", day=3), _act(3, "2024", "Registration", "B")]
    spark.createDataFrame(rows, ACTIVITY).coalesce(1).write.parquet(f"{landing}/part1")
    spark.createDataFrame(rows[:1], ACTIVITY).coalesce(1).write.parquet(f"{landing}/part2")

    def start():
        src = spark.readStream.schema(schema).option("recursiveFileLookup", "true") \
            .option("maxFilesPerTrigger", "1").parquet(landing)
        return feeds.start_registration_counts(src, store, cp, lateness="800 days")

    _run(start)
    got = {(r[0], r[1]): (r[2], r[3]) for r in feeds.read_registration_counts(spark, store).collect()}
    assert got == {("A", "2023"): (2, 2), ("B", "2024"): (1, 1)}
