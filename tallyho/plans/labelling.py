"""Labelling comments in stored rounds, and reports of the coded comments.

Asking a model is the dear part of labelling.  Every round's answers are stored
before the next round starts, in batches, so a job that stops half-way has lost
one batch at most, and a restart asks only about what has no stored answer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators import coding
from tallyho.operators.scans import in_slices, row_number
from tallyho.operators.tabulate import join_on_keys
from tallyho.plans.comments import PARSED_SQL
from tallyho.session import new_work_dir
from tallyho.sources.tables import read_table
from tallyho.sources.writers import append_table, replace_table

#: Temperatures of the rounds: a failed comment is asked again a little hotter.
TEMPERATURES = [0.28, 0.43, 0.58, 0.73, 0.88]
#: Comments whose answers are stored at a time.
BATCH = 1_000_000

ANSWER_SCHEMA = "comment_id bigint, reply string, codes array<string>, success boolean, round int, temperature double"


def stored_answers(spark: SparkSession, path: str) -> DataFrame:
    """The answers stored so far; none if nothing is stored yet."""
    return spark.read.schema(ANSWER_SCHEMA).option("ignoreMissingFiles", "true").parquet(path)


def label_comments_in_rounds(comments: DataFrame, ask: Callable[[DataFrame, int, float], DataFrame], titles: Column, path: str,
                             temperatures: list[float] = TEMPERATURES, batch: int = BATCH) -> DataFrame:
    """Ask about every comment until it has a valid answer, one round for each
    temperature, and return all answers.

    ``ask(comments, round, temperature)`` returns ``comment_id`` and ``reply``, one
    row a comment, NULL if the call failed.  It is called with comments that have
    neither a success nor an answer of this round in ``path``.  An answer
    succeeds if all its codes are among ``titles``.
    """
    spark = comments.sparkSession
    # An empty append makes the folder, so that it can be read.
    append_table(spark.createDataFrame([], ANSWER_SCHEMA), path)
    for number, temperature in enumerate(temperatures, 1):
        answers = stored_answers(spark, path).filter(F.col("success") | (F.col("round") == number))
        left = comments.join(answers, "comment_id", "left_anti")
        parts = -(-left.count() // batch)
        for part in range(parts):
            # The part depends on the id alone, so answers stored meanwhile don't move a comment.
            mine = left.filter(F.pmod(F.xxhash64("comment_id"), F.lit(parts)) == part)
            status, codes = coding.parse_reply_columns(F.col("reply"))
            asked = ask(mine, number, temperature).select("comment_id", "reply", status.alias("status"), codes.alias("codes"))
            judged = coding.validate(asked, titles).select(
                "comment_id", "reply", F.when(F.col("valid"), F.col("codes")).alias("codes"), F.col("valid").alias("success"),
                F.lit(number).alias("round"), F.lit(temperature).alias("temperature"))
            append_table(judged, path, partition_by=["round"])
    return stored_answers(spark, path)


def replies_as_model(replies: DataFrame) -> Callable[[DataFrame, int, float], DataFrame]:
    """A model that answers from a log: in round k with the reply of attempt k."""
    log = replies.select("comment_id", "attempt", "reply").distinct()

    def ask(comments: DataFrame, number: int, temperature: float) -> DataFrame:
        return comments.select("comment_id").join(log.filter(F.col("attempt") == number), "comment_id", "left")
    return ask


def label_in_rounds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay a labelling run from its reply log, round by round.

    The answers lie in ``out_dir``; started again with the same folder, the job
    goes on where it stopped.
    """
    comments = read_table(spark, data_dir, "comments").select("comment_id", "question", "text")
    answers = label_comments_in_rounds(comments, replies_as_model(read_table(spark, data_dir, "replies")),
                                       coding.topic_titles(read_table(spark, data_dir, "topics")), out_dir or new_work_dir(spark, "label-rounds"))
    return answers.select("comment_id", "round", "temperature", "success", "codes")


def comment_reports_by_faculty(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every faculty's coded comments in reading order, one folder per faculty.

    A comment stands under each of its topics, or under '' if it has none.
    ``position`` counts the comments of a faculty, question and topic.
    """
    coded = coding.first_success(coding.validated_replies(read_table(spark, data_dir, "replies"), read_table(spark, data_dir, "topics")))
    topics = coded.select("comment_id", F.explode(F.when(F.size("codes") > 0, F.array_distinct("codes")).otherwise(F.array(F.lit("")))).alias("topic"))
    comments = read_table(spark, data_dir, "comments").select("comment_id", "resp_id", "question", F.replace(F.col("text"), F.lit("_x000D_"), F.lit("")).alias("text"))
    faculties = read_table(spark, data_dir, "responses").select("resp_id", "faculty").distinct()
    rows = topics.join(comments, "comment_id").join(faculties, "resp_id", "left").drop("resp_id")

    place = ["faculty", "question", "topic"]
    order = [F.col("faculty").asc_nulls_first(), "question", "topic", "comment_id"]
    numbered = row_number(in_slices(rows, order), ["comment_id"], "position", by=place)
    counts = numbered.groupBy(*place).agg(F.count("*").alias("topic_comments"))
    report = join_on_keys(numbered, counts, place).select("faculty", "question", "topic", "position", "comment_id", "text", "topic_comments")
    path = out_dir or new_work_dir(spark, "comments-by-faculty")
    # The folder's name is a column of its own: as a folder, '' would come back as NULL.
    replace_table(report.withColumn("report", F.coalesce("faculty", F.lit("unknown"))).sortWithinPartitions("report", "question", "topic", "position"),
                  path, partition_by=["report"])
    return spark.read.schema(report.schema).parquet(path).select(*report.columns)


COMMENT_REPORTS_BY_FACULTY_SQL = PARSED_SQL + """,
won as (select comment_id, arg_min(codes, attempt) as codes from validated where valid group by 1),
coded as (select distinct comment_id, topic from (select comment_id, unnest(case when len(codes) > 0 then codes else [''] end) as topic from won)),
placed as (select f.faculty, c.question, coded.topic, c.comment_id, replace(c.text, '_x000D_', '') as text
           from coded join comments c using (comment_id) left join (select distinct resp_id, faculty from responses) f using (resp_id))
select *, row_number() over (partition by faculty, question, topic order by comment_id) as position,
       count(*) over (partition by faculty, question, topic) as topic_comments from placed
"""

LABEL_IN_ROUNDS_SQL = PARSED_SQL + """,
won as (select comment_id, min(attempt) as won from validated where valid group by 1)
select c.comment_id, cast(k.round as integer) as round, round(0.13 + 0.15 * k.round, 2) as temperature,
       coalesce(a.valid, false) as success, case when a.valid then a.codes end as codes
from comments c cross join (select unnest([1, 2, 3, 4, 5]) as round) k
left join won on won.comment_id = c.comment_id left join validated a on a.comment_id = c.comment_id and a.attempt = k.round
where won.won is null or k.round <= won.won
"""
