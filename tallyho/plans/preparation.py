"""Preparing the survey for analysis: numeric codes and hand-made corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.text import is_blank
from tallyho.operators.prep import set_where
from tallyho.operators.scans import in_slices, row_number
from tallyho.session import materialize, new_work_dir
from tallyho.sources.tables import read_table
from tallyho.sources.writers import replace_table

CODED_COLUMNS = ["campus", "faculty", "gender", "age_band", "student_type", "q1", "q3", "instructor_type", "q10_6_text"]
CORRECTABLE = ["campus", "faculty", "gender", "age_band", "student_type", "q1", "q3"]


def coding_scheme(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name``, ``code``, ``caption``: each column's distinct captions in
    code point order, numbered from 1.  Blank texts are no captions.

    A column of typed answers may have millions of captions, so they are sorted
    and numbered in slices.
    """
    captions = df.select(*columns).unpivot([], columns, "column_name", "caption").filter(~is_blank("caption")).distinct()
    order = ["column_name", "caption"]
    return row_number(in_slices(captions, order), ["caption"], "code", by=["column_name"]).select("column_name", F.col("code").cast("int").alias("code"), "caption")


def with_codes(df: DataFrame, columns: list[str], scheme: DataFrame) -> DataFrame:
    """Add ``NAME_code`` for every column; NULL where the value is no caption."""
    for column in columns:
        codes = scheme.filter(F.col("column_name") == column).select(F.col("code").alias(f"{column}_code"), F.col("caption").alias("_caption"))
        df = df.join(codes, F.col(column) == F.col("_caption"), "left").drop("_caption")
    return df


def code_survey(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every submission with its text answers as numbers.

    The coding scheme is written to ``out_dir``, a folder per column.  Read from
    there, a closed question's few codes are known to be few and are sent to the
    rows; only typed answers are joined by a shuffle.
    """
    people = read_table(spark, data_dir, "responses").select("resp_id", *CODED_COLUMNS).distinct()
    path = out_dir or new_work_dir(spark, "coding-scheme")
    scheme = coding_scheme(people, CODED_COLUMNS)
    replace_table(scheme, path, partition_by=["column_name"])
    return with_codes(people, CODED_COLUMNS, spark.read.schema(scheme.schema).parquet(path)).select("resp_id", *(f"{c}_code" for c in CODED_COLUMNS))


CODE_SURVEY_SQL = f"""
with s as (select distinct resp_id, {", ".join(CODED_COLUMNS)} from responses)
select resp_id, {", ".join(f"cast(case when regexp_replace({c}, '^\\s+|\\s+$', '', 'g') <> '' then dense_rank() over (partition by regexp_replace({c}, '^\\s+|\\s+$', '', 'g') <> '' order by {c}) end as integer) as {c}_code" for c in CODED_COLUMNS)}
from s
"""


def corrected(df: DataFrame, corrections: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``df`` with its answers corrected, and ``changed``: how many differ now.

    Of several corrections of one answer the latest counts, among those of one
    time the one with the largest id.  A NULL value removes the answer.
    """
    when = F.struct("entered_at", "correction_id")
    latest = corrections.groupBy(key).agg(*(
        F.max_by(F.struct("new_value"), F.when(F.col("column_name") == c, when)).alias(f"_{c}") for c in columns))
    out = df.join(latest, key, "left").withColumn("changed", sum(
        F.when(F.col(f"_{c}").isNotNull() & ~F.col(f"_{c}.new_value").eqNullSafe(F.col(c)), 1).otherwise(0) for c in columns))
    for c in columns:
        out = set_where(out, c, F.col(f"_{c}").isNotNull(), F.col(f"_{c}.new_value"))
    return out.drop(*(f"_{c}" for c in columns))


def apply_corrections(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The survey with hand-made corrections applied.

    Corrections of unknown submissions or of columns that can't be corrected are
    listed in ``out_dir`` with the reason.
    """
    people = materialize(read_table(spark, data_dir, "responses").select("resp_id", *CORRECTABLE).distinct())
    corrections = read_table(spark, data_dir, "corrections")
    known = people.select("resp_id", F.lit(True).alias("_known"))
    reason = F.when(F.col("_known").isNull(), "unknown submission").when(~F.col("column_name").isin(CORRECTABLE), "not correctable")
    refused = corrections.join(known, "resp_id", "left").withColumn("reason", reason).filter("reason is not null").drop("_known")
    replace_table(refused, out_dir or new_work_dir(spark, "refused-corrections"))
    return corrected(people, corrections, "resp_id", CORRECTABLE)


APPLY_CORRECTIONS_SQL = f"""
with s as (select distinct resp_id, {", ".join(CORRECTABLE)} from responses),
c as (select distinct on (resp_id, column_name) * from corrections order by resp_id, column_name, entered_at desc, correction_id desc),
n as (select s.resp_id, {", ".join(f"case when {c}_c.resp_id is null then s.{c} else {c}_c.new_value end as {c}, s.{c} as old_{c}" for c in CORRECTABLE)}
      from s {" ".join(f"left join c {c}_c on {c}_c.resp_id = s.resp_id and {c}_c.column_name = '{c}'" for c in CORRECTABLE)})
select resp_id, {", ".join(CORRECTABLE)}, {" + ".join(f"({c} is distinct from old_{c})::int" for c in CORRECTABLE)} as changed from n
"""
