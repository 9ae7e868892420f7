"""Survey tables made for other tools and for study reports.

Jobs that hand the survey on (a battery's columns, a long table for dashboards,
a delimited file for a statistics package) and reports that cross many
questions at once.  As in :mod:`tallyho.plans.survey`, a repeated ``resp_id``
is a copy of one submission and counts once, and SQL that states a job's
result stands beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.functions import split_options
from tallyho.operators import stats, tabulate as tab
from tallyho.operators.reshape import order_levels, select_questions as select_battery, split_column, unpivot_range
from tallyho.plans.survey import BATTERY_ITEMS, _SUBMISSIONS, _options_sql, _significance_sql, crosstab_multi
from tallyho.session import new_work_dir
from tallyho.sources.tables import read_table, submissions
from tallyho.sources.writers import read_delimited, replace_table, write_delimited

CLOSED_QUESTIONS = ["q1", "q2", "q3", *BATTERY_ITEMS]
BREAKDOWNS = ["campus", "age_band", "student_type", "faculty"]


def select_questions(spark: SparkSession, data_dir: str, prefix: str = "Q10", out_dir: str | None = None) -> DataFrame:
    """The items of one question battery for every submission.

    The names of the chosen columns are written to ``out_dir``, so that a
    reader sees what a prefix picked.
    """
    chosen = select_battery(submissions(spark, data_dir), prefix=prefix, keep=["resp_id", "weight"])
    names = spark.createDataFrame(list(enumerate(chosen.columns[2:], 1)), "position int, column_name string")
    replace_table(names, out_dir or new_work_dir(spark, "chosen-questions"))
    return chosen


SELECT_QUESTIONS_SQL = f"""
select resp_id, weight, q10_1, q10_2, q10_3, q10_4, q10_5, q10_6 from ({_SUBMISSIONS})
"""


def survey_long_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per submission and closed question, missing answers kept.

    ``survey_code`` is split into the survey and its year; a code without
    exactly two parts stops the job.  The table is written to ``out_dir`` and
    returned as read back.
    """
    coded = split_column(submissions(spark, data_dir), "survey_code", "-", ["survey", "survey_year"])
    ids = ["resp_id", "survey", "survey_year", "campus", "weight"]
    path = out_dir or new_work_dir(spark, "survey-long")
    replace_table(unpivot_range(coded, CLOSED_QUESTIONS[0], CLOSED_QUESTIONS[-1], "question", "answer", ids=ids), path)
    return spark.read.parquet(path)


SURVEY_LONG_EXPORT_SQL = f"""
with s as (select resp_id, split_part(survey_code, '-', 1) as survey, split_part(survey_code, '-', 2) as survey_year,
                  campus, weight, {', '.join(CLOSED_QUESTIONS)} from ({_SUBMISSIONS}))
from s unpivot include nulls (answer for question in ({', '.join(CLOSED_QUESTIONS)}))
"""


def survey_breakdown_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every closed question crossed with every breakdown in each survey year.

    Submissions are first summed per combination of breakdown values and
    answer, so the crosstabs expand combinations, not submissions.
    """
    s = submissions(spark, data_dir, where=F.col("weight").isNotNull())
    answers = [F.struct(F.lit(q).alias("question"), (split_options(q) if q == "q2" else
                        F.when(F.col(q).isNotNull(), F.array(q))).alias("answers")) for q in CLOSED_QUESTIONS]
    combined = (s.select("survey_code", *BREAKDOWNS, "weight", F.explode(F.array(*answers)).alias("a"))
                .select("survey_code", *BREAKDOWNS, "weight", "a.*").filter(F.size("answers") > 0)
                .groupBy("survey_code", *BREAKDOWNS, "question", "answers").agg(F.sum("weight").alias("weight")))
    values = [F.struct(F.lit(b).alias("breakdown"), F.col(b).alias("value")) for b in BREAKDOWNS]
    crossed = combined.select("survey_code", "question", "answers", "weight", F.explode(F.array(*values)).alias("b"))
    crossed = crossed.select("survey_code", "question", "answers", "weight", "b.*").filter("value is not null")
    return tab.crosstab_cells(crossed, "value", "answer", weight="weight", by=["survey_code", "question", "breakdown"],
                              col_options=F.col("answers"))


SURVEY_BREAKDOWN_REPORT_SQL = f"""
with s as (select * from ({_SUBMISSIONS}) where weight is not null),
a as ({' union all '.join(
    f"select s.*, '{q}' as question, {_options_sql('q2') if q == 'q2' else f'[{q}]'} as answers from s where {q} is not null"
    for q in CLOSED_QUESTIONS)}),
k as ({' union all '.join(
    f"select survey_code, question, answers, weight, '{b}' as breakdown, {b} as value from a where {b} is not null and len(answers) > 0"
    for b in BREAKDOWNS)}),
r as (select *, false as is_overall from k union all by name select * replace (null as value), true as is_overall from k),
b as (select survey_code, question, breakdown, value, is_overall, sum(weight) as base from r group by all),
e as (select survey_code, question, breakdown, value, is_overall, weight, unnest(answers) as answer from r),
c as (select survey_code, question, breakdown, value, is_overall, answer, sum(weight) as count from e group by all)
select c.*, b.base, c.count / b.base as pct
from c join b on b.survey_code = c.survey_code and b.question = c.question and b.breakdown = c.breakdown
  and b.is_overall = c.is_overall and b.value is not distinct from c.value
"""


def prepare_rating_study(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Instructor types as numbers beside the ratings, from the survey saved
    as comma-delimited text.

    The file in ``out_dir`` holds every column under a header, for a
    statistics package; the result is read from it with the columns' types.
    """
    s = submissions(spark, data_dir)
    path = out_dir or new_work_dir(spark, "rating-study")
    write_delimited(s, path)
    back = read_delimited(spark, path, schema=s.schema)
    code = F.when(F.col("instructor_type") == "FT", 1).when(F.col("instructor_type") == "PT", 0).otherwise(
        F.when(F.trim("instructor_type").rlike(r"^[+-]?\d+$"), F.trim("instructor_type").try_cast("int")))
    return back.select("resp_id", "instructor_type", code.alias("faculty_code"), "q22", "q10_6_text")


PREPARE_RATING_STUDY_SQL = f"""
select resp_id, instructor_type, case instructor_type when 'FT' then 1 when 'PT' then 0
  else case when regexp_matches(trim(instructor_type), '^[+-]?\\d+$') then try_cast(trim(instructor_type) as integer) end
  end as faculty_code, q22, q10_6_text
from ({_SUBMISSIONS})
"""


def rating_histogram_centred(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Instructor ratings in bins centred on evenly spaced points from the
    lowest to the highest rating."""
    s = submissions(spark, data_dir, where=F.col("q22").isNotNull())
    return stats.histogram_centred(s, "q22", bins, right_closed=True).withColumnRenamed("center", "centre")


RATING_HISTOGRAM_CENTRED_SQL = f"""
with v as (select cast(round(q22 * 1000000) as hugeint) as v from ({_SUBMISSIONS}) where q22 is not null),
m as (select min(v) as lo, max(v) as hi, count(*) as n from v),
g as (select unnest(range(0, case when lo = hi then 1 else 11 end)) as bin, lo, hi, n from m)
select cast(g.bin as integer) as bin, (lo + g.bin * (hi - lo) / 10.0) / 1000000 as centre,
       count(v.v) as count, count(v.v) / any_value(n) as share
from g left join v on (20 * (v.v - lo) <= (2 * g.bin + 1) * (hi - lo))
                  and (g.bin = 0 or 20 * (v.v - lo) > (2 * g.bin - 1) * (hi - lo))
group by g.bin, lo, hi
"""


def crosstab_multi_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which genders choose which services more or less often than expected.

    The test assumes that a respondent falls in one cell; ``descriptive`` says
    that someone chose several services, so the flags only describe.
    """
    cells = crosstab_multi(spark, data_dir).filter("not is_overall").select("gender", "option", "count")
    several = (read_table(spark, data_dir, "responses").filter("weight is not null and gender is not null")
               .agg(F.coalesce(F.max(F.size(split_options("q2"))) >= 2, F.lit(False))))
    return stats.cell_flags(cells, [], "gender", "option").withColumn("descriptive", several.scalar())


CROSSTAB_MULTI_SIGNIFICANCE_SQL = f"""
with sub as (select gender, weight, {_options_sql('q2')} as opts from ({_SUBMISSIONS})
             where weight is not null and gender is not null),
long as (select gender, weight, unnest(opts) as option from sub),
obs as (select 1 as tbl, gender as r, option as c, sum(weight) as o from long group by all),
{_significance_sql('obs', 'tbl')}
select r as gender, c as option, observed, expected, z, cast(flag as integer) as flag,
       (select max(len(opts)) >= 2 from sub) as descriptive
from flags
"""


TREND_SURVEYS = {"SSS-2023": "pct_2023", "SSS-2024": "pct_2024", "SSS-2025": "pct_2025"}
ANSWER_LEVELS = ["Strongly agree", "Agree", "Neither agree nor disagree", "Disagree", "Strongly disagree", "Yes", "Unsure", "No"]


def answer_trends(responses: DataFrame, questions: list[str] = CLOSED_QUESTIONS, select_all: str = "q2") -> DataFrame:
    """Weighted shares of every answer, one column per survey, in publication order.

    A NULL answer is counted beside the given ones for everybody who answered a
    question at all: its weight is the base that the shares divide by.
    """
    surveys = F.col("survey_code").isin(list(TREND_SURVEYS)) & F.col("weight").isNotNull()
    people = responses.filter(surveys).select("resp_id", "survey_code", "weight", *questions).distinct()
    options = lambda q: split_options(q) if q == select_all else F.when(F.col(q).isNotNull(), F.array(q))
    asked = people.select("survey_code", "weight", F.explode(F.array(*(
        F.struct(F.lit(q).alias("question"), options(q).alias("answers")) for q in questions))).alias("a")).filter(F.size("a.answers") > 0)
    nobody = F.array(F.lit(None).cast("string"))
    given = asked.select("survey_code", "weight", "a.question", F.explode(F.concat("a.answers", nobody)).alias("answer"))
    sums = given.groupBy("question", "answer").agg(*(
        F.sum(F.when(F.col("survey_code") == code, F.col("weight"))).alias(name) for code, name in TREND_SURVEYS.items()))
    # From here on there is one row per question and answer.
    of_question = Window.partitionBy("question")
    base = lambda name: F.max(F.when(F.col("answer").isNull(), F.col(name))).over(of_question)
    shares = sums.select("question", "answer", *(F.try_divide(F.coalesce(name, F.lit(0.0)), base(name)).alias(name) for name in TREND_SURVEYS.values()))
    order = Window.orderBy(order_levels("question", questions), order_levels("answer", ANSWER_LEVELS).asc_nulls_last(), "answer")
    first, *_, last = TREND_SURVEYS.values()
    return (shares.filter("answer is not null").withColumn("row_order", F.row_number().over(order)).withColumn("change", F.col(last) - F.col(first))
            .select("row_order", "question", "answer", *TREND_SURVEYS.values(), "change"))


def survey_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the answers to every closed question moved over the survey years."""
    return answer_trends(read_table(spark, data_dir, "responses"))


SURVEY_TREND_REPORT_SQL = f"""
with s as (select * from ({_SUBMISSIONS}) where weight is not null and survey_code in ('SSS-2023', 'SSS-2024', 'SSS-2025')),
a as ({" union all ".join(f"select {i} as q, '{q}' as question, survey_code, weight, " + (_options_sql(q) if q == "q2" else f"case when {q} is not null then [{q}] end") + " as answers from s" for i, q in enumerate(CLOSED_QUESTIONS))}),
base as (select question, survey_code, sum(weight) as base from a where len(answers) > 0 group by 1, 2),
w as (select q, question, answer, survey_code, sum(weight) as w from (select q, question, survey_code, weight, unnest(answers) as answer from a) group by all),
k as (select distinct q, question, answer from w),
p as (select k.*, (select coalesce((select w from w where w.question = k.question and w.answer = k.answer and w.survey_code = 'SSS-2023'), 0) / nullif(base, 0) from base b where b.question = k.question and survey_code = 'SSS-2023') as pct_2023,
             (select coalesce((select w from w where w.question = k.question and w.answer = k.answer and w.survey_code = 'SSS-2024'), 0) / nullif(base, 0) from base b where b.question = k.question and survey_code = 'SSS-2024') as pct_2024,
             (select coalesce((select w from w where w.question = k.question and w.answer = k.answer and w.survey_code = 'SSS-2025'), 0) / nullif(base, 0) from base b where b.question = k.question and survey_code = 'SSS-2025') as pct_2025 from k)
select cast(row_number() over (order by q, coalesce(list_position({ANSWER_LEVELS}, answer), 99), answer) as integer) as row_order,
       question, answer, pct_2023, pct_2024, pct_2025, pct_2025 - pct_2023 as change from p
"""
