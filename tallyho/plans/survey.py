"""Survey jobs over the ``responses`` and ``questions`` tables.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame.
Where a job's result can be stated in plain SQL, the SQL sits beside it as
an upper-case constant; the test suite runs it in DuckDB over the same
Parquet files and compares.

Submissions: a repeated ``resp_id`` is an exact copy of one submission, so
jobs that count people first keep each ``resp_id`` once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.functions import (
    base_from_label, base_label, clean_wording, completed_years, format_count,
    format_percent, label_after_hyphen, parse_date, parse_value, percent_label,
    split_options, trim_ws, wrap_words,
)
from tallyho.operators import stats, tabulate as tab
from tallyho.operators.prep import auto_recode_columns, dummy_code, not_in as not_in_filter, recode
from tallyho.sources.tables import read_table, submissions
from tallyho.session import materialize
from tallyho.sources.writers import replace_table

# The agreement battery and its answer scale, in display order.
BATTERY_ITEMS = ["q10_1", "q10_2", "q10_3", "q10_4", "q10_5", "q10_6"]
AGREEMENT_SCALE = ["Strongly agree", "Agree", "Neither agree nor disagree",
                   "Disagree", "Strongly disagree"]
# Demographics crossed with the satisfaction question in the banner table.
BANNER_DEMOGRAPHICS = ["campus", "faculty", "gender", "age_band", "student_type"]

# DuckDB: one row per submission.
_SUBMISSIONS = "select distinct on (resp_id) * from responses"
# DuckDB: options of the select-all cell ``x`` (split at commas not followed
# by white space, pieces trimmed, empties dropped, each option once).
_OPTIONS_SQL = (
    "list_distinct(list_filter(list_transform(string_split(regexp_replace("
    "regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), ',(\\s)', chr(1) || '\\1', 'g'), ','), "
    "lambda p: regexp_replace(replace(p, chr(1), ','), '^\\s+|\\s+$', '', 'g')), lambda p: p <> ''))"
)


def _options_sql(x: str) -> str:
    return _OPTIONS_SQL.format(x=x)


def _codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(item, label)``: battery wording after the last hyphen separator."""
    q = read_table(spark, data_dir, "questions")
    return q.select(F.lower("q").alias("item"), label_after_hyphen("text").alias("label"))


# ---------------------------------------------------------------------------
# Frequencies
# ---------------------------------------------------------------------------

def freq_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted frequency and share of each overall-satisfaction answer."""
    s = submissions(spark, data_dir)
    return tab.freq_table(s, "q1", weight="weight").select("q1", "weighted", "count", "pct")


FREQ_TABLE_SQL = f"""
with s as ({_SUBMISSIONS}),
a as (select q1, sum(coalesce(weight, 0)) as weighted from s where q1 is not null group by q1)
select q1, weighted, cast(round_even(weighted, 0) as bigint) as count,
       weighted / sum(weighted) over () as pct from a
"""


def freq_by_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted frequency of the recommend question within each survey year."""
    s = submissions(spark, data_dir, where=F.col("weight").isNotNull())
    out = tab.freq_table(s, "q3", weight="weight", by=["survey_code"])
    return out.select("survey_code", "q3", "weighted", "n", "pct")


FREQ_BY_SURVEY_SQL = f"""
with s as ({_SUBMISSIONS}),
a as (select survey_code, q3, sum(weight) as weighted, count(*) as n from s
      where weight is not null and q3 is not null group by 1, 2)
select survey_code, q3, weighted, n, weighted / sum(weighted) over (partition by survey_code) as pct from a
"""


def freq_all_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted answer counts of every question column, with its wording."""
    s = submissions(spark, data_dir)
    questions = read_table(spark, data_dir, "questions")
    # The codebook is a fixed, small list of column names (plan metadata).
    codes = {r["q"] for r in questions.select("q").collect()}
    cols = [c for c in s.columns if c.upper() in codes and c.upper() != "Q22"]
    long = s.select(*[F.col(c).cast("string").alias(c.upper()) for c in cols]) \
        .unpivot([], [c.upper() for c in cols], "question", "answer")
    counts = long.groupBy("question", "answer").agg(F.count(F.lit(1)).alias("n"))
    wording = questions.select(F.col("q").alias("question"), clean_wording("text").alias("wording"))
    # Every submission gives each question exactly one answer (NULL included),
    # so a question's counts sum to the number of submissions.  Free text has
    # many answers: the totals are joined, so no task gathers one question.
    totals = counts.groupBy("question").agg(F.sum("n").alias("total"))
    out = counts.join(totals.join(wording, "question", "left"), "question")
    return out.select("question", "wording", "answer", "n", tab.share("n", "total").alias("pct"))


FREQ_ALL_QUESTIONS_SQL = f"""
with s as ({_SUBMISSIONS}),
l as (
  from (select cast(q1 as varchar) as "Q1", cast(q2 as varchar) as "Q2", cast(q3 as varchar) as "Q3",
           q10_1 as "Q10_1", q10_2 as "Q10_2", q10_3 as "Q10_3", q10_4 as "Q10_4", q10_5 as "Q10_5",
           q10_6 as "Q10_6", q10_6_text as "Q10_6_TEXT", q20 as "Q20", cast(q21 as varchar) as "Q21",
           dob as "DOB" from s)
  unpivot include nulls (answer for question in ("Q1", "Q2", "Q3", "Q10_1", "Q10_2", "Q10_3", "Q10_4",
                                                 "Q10_5", "Q10_6", "Q10_6_TEXT", "Q20", "Q21", "DOB"))
),
c as (select question, answer, count(*) as n from l group by all)
select c.question,
       replace(replace(replace(q.text, '_x000D_', ''), chr(13), ''), chr(10), ' ') as wording,
       c.answer, c.n, c.n / (select count(*) from s) as pct
from c left join questions q on q.q = c.question
"""


def survey_frequency_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every question's frequencies, one output folder per question.

    The folder is replaced on each run; the rows are returned as read back
    from the written files.
    """
    from tallyho.session import new_work_dir
    rows = freq_all_questions(spark, data_dir)
    path = out_dir or new_work_dir(spark, "survey-frequencies")
    replace_table(rows.hint("rebalance", "question"), path, partition_by=["question"])
    back = spark.read.parquet(path)
    return back.select(F.col("question").cast("string").alias("question"), "wording", "answer", "n", "pct")


# The export holds exactly the rows of the frequency table.
SURVEY_FREQUENCY_EXPORT_SQL = FREQ_ALL_QUESTIONS_SQL


def multi_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted share of respondents choosing each service, by campus."""
    s = submissions(spark, data_dir, where=F.col("weight").isNotNull() & F.col("campus").isNotNull())
    return tab.multi_freq(s, split_options("q2"), weight="weight", by=["campus"])


MULTI_FREQ_SQL = f"""
with s as (select *, {_options_sql('q2')} as opts from ({_SUBMISSIONS}) where weight is not null and campus is not null),
k as (select campus, sum(weight) as cases from s where len(opts) > 0 group by 1),
o as (select campus, unnest(opts) as option, weight from s)
select o.campus, o.option, sum(o.weight) as count, k.cases, sum(o.weight) / k.cases as pct
from o join k using (campus) group by o.campus, o.option, k.cases
"""


def multi_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 dummy of every observed option for every submission (NULL when unanswered)."""
    # Copies of a submission add no options, so the list needs no de-duplication.
    return dummy_code(submissions(spark, data_dir), "resp_id", split_options("q2"), observed=read_table(spark, data_dir, "responses"))


MULTI_CODE_SQL = f"""
with s as (select resp_id, q2, {_options_sql('q2')} as opts from ({_SUBMISSIONS})),
o as (select distinct unnest(opts) as option from s)
select s.resp_id, o.option,
       case when s.q2 is null then null when list_contains(s.opts, o.option) then 1 else 0 end as chosen
from s, o
"""


def coding_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single- or multiple-response classification of each answer column."""
    r = read_table(spark, data_dir, "responses")
    cols = ["q1", "q2", "q3"] + BATTERY_ITEMS
    aggs = [F.coalesce(F.max(F.size(split_options(c))), F.lit(0)).alias(c) for c in cols]
    wide = r.agg(*aggs)
    long = wide.unpivot([], cols, "question", "max_options")
    return long.select("question",
                       F.when(F.col("max_options") >= 2, "Multiple-response")
                       .otherwise("Single-response").alias("coding_type"),
                       F.col("max_options").cast("int").alias("max_options"))


CODING_TYPE_SQL = f"""
with l as (from (select cast(q1 as varchar) as q1, q2, cast(q3 as varchar) as q3,
                  q10_1, q10_2, q10_3, q10_4, q10_5, q10_6 from responses)
           unpivot include nulls (v for question in (q1, q2, q3, q10_1, q10_2, q10_3, q10_4, q10_5, q10_6))),
n as (select question, coalesce(len({_options_sql('v')}), 0) as k from l)
select question, case when max(k) >= 2 then 'Multiple-response' else 'Single-response' end as coding_type,
       cast(max(k) as integer) as max_options
from n group by 1
"""


def auto_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes 1..k for the sorted distinct captions of categorical columns."""
    r = read_table(spark, data_dir, "responses")
    return auto_recode_columns(r, ["campus", "faculty", "gender"])


AUTO_RECODE_SQL = """
with l as (unpivot (select campus, faculty, gender from responses) on campus, faculty, gender
           into name column_name value value),
d as (select distinct column_name, value from l where value is not null and regexp_replace(value, '^\\s+|\\s+$', '', 'g') <> '')
select column_name, value, cast(row_number() over (partition by column_name order by value collate "binary") as integer) as code from d
"""


def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement answers collapsed to Agree / Neutral / Disagree."""
    mapping = {"Strongly agree": "Agree", "Agree": "Agree",
               "Neither agree nor disagree": "Neutral",
               "Disagree": "Disagree", "Strongly disagree": "Disagree"}
    s = submissions(spark, data_dir)
    return s.select("resp_id", "q1", recode("q1", mapping).alias("q1_3"))


RECODE_VALUES_SQL = f"""
select resp_id, q1, case q1 when 'Strongly agree' then 'Agree' when 'Agree' then 'Agree'
  when 'Neither agree nor disagree' then 'Neutral' when 'Disagree' then 'Disagree'
  when 'Strongly disagree' then 'Disagree' else q1 end as q1_3
from ({_SUBMISSIONS})
"""


def not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions outside the excluded campuses; a missing campus passes."""
    s = submissions(spark, data_dir)
    return s.filter(not_in_filter("campus", ["Online", "Valley Campus"])).select("resp_id", "campus")


NOT_IN_SQL = f"""
select resp_id, campus from ({_SUBMISSIONS})
where campus is null or campus not in ('Online', 'Valley Campus')
"""


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that answered every required battery item (q10_6 optional)."""
    r = read_table(spark, data_dir, "responses")
    need = ["q10_1", "q10_2", "q10_3", "q10_4", "q10_5"]
    return r.dropna(how="any", subset=need).select("resp_id", *need)


DROP_MISSING_SQL = """
select resp_id, q10_1, q10_2, q10_3, q10_4, q10_5 from responses
where q10_1 is not null and q10_2 is not null and q10_3 is not null and q10_4 is not null and q10_5 is not null
"""


# ---------------------------------------------------------------------------
# Parsing and cleaning
# ---------------------------------------------------------------------------

def parse_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed-in weekly work hours read as a number."""
    s = submissions(spark, data_dir)
    return s.select("resp_id", "q20", parse_value("q20").alias("hours"))


PARSE_HOURS_SQL = f"""
select resp_id, q20,
  case when q20 is null or not regexp_matches(q20, '\\d') then null
       else try_cast(replace(regexp_extract(q20, '(\\d[\\d,]*(?:\\.[\\d,]*)?|\\.\\d[\\d,]*)', 1), ',', '') as double)
            / case when contains(q20, '%') then 100.0 else 1.0 end end as hours
from ({_SUBMISSIONS})
"""


def parse_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date of birth read from free-form text by a fixed list of layouts."""
    s = submissions(spark, data_dir)
    return s.select("resp_id", "dob", parse_date("dob").alias("birth_date"))


def _birth_date_sql(x: str) -> str:
    """DuckDB: the date-of-birth layouts applied to column ``x``."""
    t = f"trim({x})"
    return (
        f"coalesce(case when regexp_matches({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') "
        f"then cast(try_strptime({t}, '%Y-%m-%d') as date) end, "
        f"case when regexp_matches({t}, '^\\d{{2}}/\\d{{2}}/\\d{{4}}$') "
        f"then cast(try_strptime({t}, '%d/%m/%Y') as date) end, "
        f"case when regexp_matches({t}, '^[A-Za-z]+ \\d{{1,2}}, \\d{{4}}$') "
        f"then cast(try_strptime({t}, '%B %d, %Y') as date) end)"
    )


PARSE_BIRTH_DATES_SQL = f"""
select resp_id, dob, {_birth_date_sql('dob')} as birth_date
from ({_SUBMISSIONS})
"""


def age_at_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed years of age on the submission date."""
    s = submissions(spark, data_dir).select("resp_id", "submitted_at", parse_date("dob").alias("birth_date"))
    s = s.filter(F.col("birth_date").isNotNull())
    return s.select("resp_id", "birth_date", completed_years("birth_date", "submitted_at").alias("age"))


AGE_AT_SUBMISSION_SQL = f"""
with p as (select resp_id, cast(submitted_at as date) as d,
  {_birth_date_sql('dob')} as birth_date from ({_SUBMISSIONS}))
select resp_id, birth_date,
  cast(year(d) - year(birth_date) - case when month(d) < month(birth_date)
       or (month(d) = month(birth_date) and day(d) < day(birth_date)) then 1 else 0 end as integer) as age
from p where birth_date is not null
"""


def cleaned_responses(s: DataFrame) -> DataFrame:
    """Typed and validated submissions (one row per ``resp_id`` in, one out)."""
    g = trim_ws("gender")
    gender = (F.when(F.lower(g) == "woman", "Woman").when(F.lower(g) == "man", "Man").otherwise(g))
    birth = parse_date("dob")
    year = F.regexp_extract("survey_code", r"(\d{4})", 1).cast("int")
    # Wall-clock comparison: both sides stay timestamps without time zone.
    cutoff = F.date_add(F.make_date(year, F.lit(2), F.lit(1)), 42).cast("timestamp_ntz")
    out = s.select(
        "resp_id", "survey_code", "campus", gender.alias("gender"),
        parse_value("q20").alias("hours"), birth.alias("birth_date"), "submitted_at", "weight")
    out = out.withColumn("age", completed_years("birth_date", "submitted_at")) \
             .withColumn("weight_ok", F.col("weight").isNotNull()) \
             .withColumn("late", F.col("submitted_at") > cutoff) \
             .withColumn("valid", F.col("weight_ok") & F.col("birth_date").isNotNull())
    return out.select("resp_id", "survey_code", "campus", "gender", "hours", "birth_date", "age",
                      "weight_ok", "late", "valid")


def clean_responses(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load, de-duplicate, type and validate submissions; write the clean table
    partitioned by survey and the invalid rows to a quarantine table.

    Both tables are replaced on every run, so a rerun never appends copies.
    The returned DataFrame is read back from the written clean table.
    """
    from tallyho.session import new_work_dir
    base = out_dir or new_work_dir(spark, "clean-responses")
    clean = cleaned_responses(submissions(spark, data_dir))
    replace_table(clean, f"{base}/clean", partition_by=["survey_code"])
    stored = spark.read.parquet(f"{base}/clean")
    reason = F.concat_ws("; ", F.when(~F.col("weight_ok"), F.lit("missing weight")),
                         F.when(F.col("birth_date").isNull(), F.lit("unreadable date of birth")))
    replace_table(stored.filter(~F.col("valid")).withColumn("reason", reason), f"{base}/quarantine")
    return stored.select("resp_id", F.col("survey_code").cast("string").alias("survey_code"), "campus", "gender", "hours", "birth_date", "age",
                         "weight_ok", "late", "valid")


CLEAN_RESPONSES_SQL = f"""
with s as ({_SUBMISSIONS}),
p as (select resp_id, survey_code, campus,
  case when lower(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')) = 'woman' then 'Woman'
       when lower(regexp_replace(gender, '^\\s+|\\s+$', '', 'g')) = 'man' then 'Man'
       else regexp_replace(gender, '^\\s+|\\s+$', '', 'g') end as gender,
  case when q20 is null or not regexp_matches(q20, '\\d') then null
       else try_cast(replace(regexp_extract(q20, '(\\d[\\d,]*(?:\\.[\\d,]*)?|\\.\\d[\\d,]*)', 1), ',', '') as double)
            / case when contains(q20, '%') then 100.0 else 1.0 end end as hours,
  {_birth_date_sql('dob')} as birth_date,
  submitted_at, weight from s)
select resp_id, survey_code, campus, gender, hours, birth_date,
  cast(year(submitted_at) - year(birth_date) - case when month(submitted_at) < month(birth_date)
       or (month(submitted_at) = month(birth_date) and day(submitted_at) < day(birth_date)) then 1 else 0 end as integer) as age,
  weight is not null as weight_ok,
  submitted_at > cast(make_date(cast(regexp_extract(survey_code, '(\\d{{4}})', 1) as integer), 2, 1) + interval 42 day as timestamp) as late,
  weight is not null and birth_date is not null as valid
from p
"""


# ---------------------------------------------------------------------------
# Labels
# ---------------------------------------------------------------------------

def format_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campus bases and shares as display text, with an N label that reads back."""
    s = submissions(spark, data_dir, where=F.col("weight").isNotNull() & F.col("campus").isNotNull())
    agg = s.groupBy("campus").agg(F.sum("weight").alias("base"))
    agg = tab.attach_total(agg, "base", [], "_total")
    out = agg.select("campus", "base", tab.share("base", "_total").alias("share"))
    out = out.withColumn("base_text", format_count("base", 0)) \
             .withColumn("share_text", format_percent("share", 1)) \
             .withColumn("label", F.concat(F.col("campus"), F.lit(" (N = "), F.col("base_text"), F.lit(")")))
    return out.withColumn("n_back", base_from_label("label"))


FORMAT_LABELS_SQL = f"""
with a as (select campus, sum(weight) as base from ({_SUBMISSIONS}) where weight is not null and campus is not null group by 1),
b as (select campus, base, base / sum(base) over () as share from a)
select campus, base, share, format('{{:,.0f}}', base) as base_text,
       printf('%.1f', share * 100) || '%' as share_text,
       campus || ' (N = ' || format('{{:,.0f}}', base) || ')' as label,
       cast(replace(format('{{:,.0f}}', base), ',', '') as bigint) as n_back
from b
"""


def wrap_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codebook wording wrapped into lines shorter than 30 characters."""
    q = read_table(spark, data_dir, "questions")
    return q.select("q", wrap_words("text", 30).alias("wrapped"))


# DuckDB: greedy wrap of the wording into lines shorter than 30 characters.
WRAP_LABELS_SQL = """
with w as (select q, list_filter(regexp_split_to_array(regexp_replace(text, '^\\s+|\\s+$', '', 'g'), '\\s+'),
                                 lambda x: x <> '') as words from questions)
select q, case when len(words) = 0 then '' else list_reduce(words, lambda acc, x:
         case when (case when strpos(reverse(acc), chr(10)) = 0 then length(acc)
                         else strpos(reverse(acc), chr(10)) - 1 end) + 1 + length(x) < 30
              then acc || ' ' || x else acc || chr(10) || x end) end as wrapped
from w
"""


def label_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short battery item labels from the codebook wording."""
    q = read_table(spark, data_dir, "questions").filter(F.col("q").startswith("Q10_"))
    return q.select(F.lower("q").alias("item"), label_after_hyphen("text").alias("label"))


LABEL_ITEMS_SQL = """
select lower(q) as item, regexp_replace(text, '^[\\s\\S]*-[ \\t]', '') as label from questions where starts_with(q, 'Q10_')
"""


# ---------------------------------------------------------------------------
# Batteries
# ---------------------------------------------------------------------------

def battery_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted answer distribution of each agreement-battery item, labelled."""
    s = submissions(spark, data_dir)
    out = tab.battery_freq(s, BATTERY_ITEMS, weight="weight")
    labels = _codebook(spark, data_dir)
    return out.join(labels, "item", "left").select("item", "label", "answer", "count", "item_total", "pct")


BATTERY_FREQ_SQL = f"""
with s as ({_SUBMISSIONS}),
l as (unpivot (select weight, q10_1, q10_2, q10_3, q10_4, q10_5, q10_6 from s where weight is not null)
      on q10_1, q10_2, q10_3, q10_4, q10_5, q10_6 into name item value answer),
a as (select item, answer, sum(weight) as count from l group by 1, 2),
t as (select item, answer, count, sum(count) over (partition by item) as item_total from a)
select t.item, regexp_replace(q.text, '^[\\s\\S]*-[ \\t]', '') as label, answer, count, item_total, count / item_total as pct
from t left join questions q on lower(q.q) = t.item
"""


LIKERT_SIDES = [("Strongly agree", 1), ("Agree", 1), ("Disagree", -1), ("Strongly disagree", -1)]


def likert_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diverging stacked-bar data: signed agreement shares per battery item.

    One aggregate per item gives its total over the five agreement answers
    and the weight of each charted answer; the neutral answer counts in the
    total but is not charted, and an absent answer charts as 0.  The item
    range of totals is a window over the few item rows.
    """
    s = submissions(spark, data_dir).withColumn("_w", F.col("weight").cast("double"))
    long = tab.battery_long(s.filter(F.col("_w").isNotNull()), BATTERY_ITEMS, keep=["_w"]) \
        .filter(F.col("answer").isin(AGREEMENT_SCALE))
    per_item = long.groupBy("item").agg(
        F.sum("_w").alias("n"),
        *[F.sum(F.when(F.col("answer") == a, F.col("_w"))).alias(f"_a{i}") for i, (a, _) in enumerate(LIKERT_SIDES)])
    sides = F.array(*[F.struct(F.lit(a).alias("answer"), F.lit(sign).alias("sign"), F.col(f"_a{i}").alias("count"))
                      for i, (a, sign) in enumerate(LIKERT_SIDES)])
    all_items = Window.partitionBy()
    rows = per_item.select("item", "n", F.explode(sides).alias("_a"),
                           F.min("n").over(all_items).cast("double").alias("n_min"),
                           F.max("n").over(all_items).cast("double").alias("n_max"))
    share = F.coalesce(tab.share(F.col("_a.count"), F.col("n")), F.lit(0.0))
    rows = rows.select("item", F.col("_a.answer").alias("answer"), (share * F.col("_a.sign")).alias("value"),
                       share.alias("_share"), "n_min", "n_max")
    label = F.when(F.col("_share") < 0.045, F.lit("")).otherwise(percent_label("_share"))
    return rows.join(_codebook(spark, data_dir), "item", "left").select(
        "item", F.col("label").alias("label_text"), "answer", "value", label.alias("label"), "n_min", "n_max")


LIKERT_SERIES_SQL = f"""
with s as ({_SUBMISSIONS}),
l as (unpivot (select weight, q10_1, q10_2, q10_3, q10_4, q10_5, q10_6 from s where weight is not null)
      on q10_1, q10_2, q10_3, q10_4, q10_5, q10_6 into name item value answer),
f as (select item, answer, weight from l
      where answer in ('Strongly agree', 'Agree', 'Neither agree nor disagree', 'Disagree', 'Strongly disagree')),
n as (select item, sum(weight) as n from f group by 1),
sides as (select * from (values ('Strongly agree', 1), ('Agree', 1), ('Disagree', -1), ('Strongly disagree', -1))
          t(answer, sign)),
c as (select item, answer, sum(weight) as count from f group by 1, 2),
g as (select n.item, n.n, sides.answer, sides.sign, coalesce(c.count / n.n, 0) as share
      from n, sides left join c on c.item = n.item and c.answer = sides.answer)
select g.item, regexp_replace(q.text, '^[\\s\\S]*-[ \\t]', '') as label_text, g.answer, g.share * g.sign as value,
       case when g.share < 0.045 then '' else cast(cast(round(g.share * 100) as bigint) as varchar) || '%' end as label,
       (select min(n) from n) as n_min, (select max(n) from n) as n_max
from g left join questions q on lower(q.q) = g.item
"""


def bar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart-ready weighted shares of the recommend question with labels and N."""
    s = submissions(spark, data_dir, where=F.col("weight").isNotNull() & F.col("q3").isNotNull())
    agg = s.groupBy("q3").agg(F.sum("weight").alias("count"))
    agg = tab.attach_total(agg, "count", [], "_total")
    return agg.select("q3", "count", tab.share("count", "_total").alias("pct"),
                      percent_label(tab.share("count", "_total")).alias("pct_label"),
                      F.bround("_total", 0).cast("bigint").alias("n_total"))


BAR_SERIES_SQL = f"""
with a as (select q3, sum(weight) as count from ({_SUBMISSIONS}) where weight is not null and q3 is not null group by 1),
t as (select q3, count, sum(count) over () as total from a)
select q3, count, count / total as pct, cast(cast(round(count / total * 100) as bigint) as varchar) || '%' as pct_label,
       cast(round_even(total, 0) as bigint) as n_total from t
"""


# ---------------------------------------------------------------------------
# Crosstabs
# ---------------------------------------------------------------------------

def _campus_by_satisfaction(spark: SparkSession, data_dir: str, by=()) -> DataFrame:
    s = submissions(spark, data_dir, where=F.col("weight").isNotNull() & F.col("campus").isNotNull() & F.col("q1").isNotNull())
    return tab.crosstab_cells(s, "campus", "q1", weight="weight", by=list(by))


def crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted campus-by-satisfaction crosstab with row bases and Overall."""
    return _campus_by_satisfaction(spark, data_dir)


CROSSTAB_SQL = f"""
with s as (select * from ({_SUBMISSIONS}) where weight is not null and campus is not null and q1 is not null),
c as (select campus, q1, false as is_overall, sum(weight) as count from s group by 1, 2),
b as (select campus, sum(weight) as base from s group by 1),
o as (select cast(null as varchar) as campus, q1, true as is_overall, sum(weight) as count from s group by 2)
select c.campus, c.q1, c.is_overall, c.count, b.base, c.count / b.base as pct from c join b using (campus)
union all
select o.campus, o.q1, o.is_overall, o.count, (select sum(weight) from s) as base, o.count / (select sum(weight) from s) from o
"""


def crosstab_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campus-by-satisfaction crosstab within each survey year."""
    return _campus_by_satisfaction(spark, data_dir, by=["survey_code"]) \
        .select("survey_code", "campus", "q1", "is_overall", "count", "base", "pct")


CROSSTAB_GROUPED_SQL = f"""
with s as (select * from ({_SUBMISSIONS}) where weight is not null and campus is not null and q1 is not null),
c as (select survey_code, campus, q1, sum(weight) as count from s group by 1, 2, 3),
b as (select survey_code, campus, sum(weight) as base from s group by 1, 2),
o as (select survey_code, q1, sum(weight) as count from s group by 1, 2),
t as (select survey_code, sum(weight) as base from s group by 1)
select c.survey_code, c.campus, c.q1, false as is_overall, c.count, b.base, c.count / b.base as pct
from c join b using (survey_code, campus)
union all
select o.survey_code, null, o.q1, true, o.count, t.base, o.count / t.base from o join t using (survey_code)
"""


def crosstab_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender by the select-all services question; respondents counted once in bases."""
    s = submissions(spark, data_dir, where=F.col("weight").isNotNull() & F.col("gender").isNotNull() & F.col("q2").isNotNull())
    out = tab.crosstab_cells(s, "gender", "q2", weight="weight", col_options=split_options("q2"),
                             col_name="option")
    return out.select("gender", "option", "is_overall", "count", "base", "pct")


CROSSTAB_MULTI_SQL = f"""
with s as (select gender, weight, {_options_sql('q2')} as opts from ({_SUBMISSIONS})
           where weight is not null and gender is not null),
k as (select * from s where len(opts) > 0),
e as (select gender, weight, unnest(opts) as option from k),
b as (select gender, sum(weight) as base from k group by 1)
select e.gender, e.option, false as is_overall, sum(e.weight) as count, b.base, sum(e.weight) / b.base as pct
from e join b using (gender) group by e.gender, e.option, b.base
union all
select null, option, true, sum(weight), (select sum(weight) from k), sum(weight) / (select sum(weight) from k)
from e group by option
"""


def crosstab_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide display crosstab: Overall first, then campuses by base, labelled with N."""
    return tab.crosstab_wide(_campus_by_satisfaction(spark, data_dir), "campus", "q1", AGREEMENT_SCALE)


CROSSTAB_LAYOUT_SQL = f"""
with s as (select * from ({_SUBMISSIONS}) where weight is not null and campus is not null and q1 is not null),
r as (select campus, false as is_overall, sum(weight) as base from s group by 1
      union all select null, true, sum(weight) from s),
c as (select campus, q1, sum(weight) as count from s group by 1, 2
      union all select null, q1, sum(weight) from s group by 2)
select cast(row_number() over (order by r.is_overall desc, r.base desc, r.campus) as integer) as row_order,
  coalesce(r.campus, 'Overall') || ' (N = ' || format('{{:,.0f}}', round_even(r.base, 0)) || ')' as label,
  max(case when c.q1 = 'Strongly agree' then c.count / r.base end) as strongly_agree,
  max(case when c.q1 = 'Agree' then c.count / r.base end) as agree,
  max(case when c.q1 = 'Neither agree nor disagree' then c.count / r.base end) as neither_agree_nor_disagree,
  max(case when c.q1 = 'Disagree' then c.count / r.base end) as disagree,
  max(case when c.q1 = 'Strongly disagree' then c.count / r.base end) as strongly_disagree
from r join c on c.campus is not distinct from r.campus
group by r.campus, r.is_overall, r.base
"""


def item_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chose / did not choose Parking, by student type, both answers always present."""
    s = submissions(spark, data_dir, where=F.col("weight").isNotNull() & F.col("student_type").isNotNull() & F.col("q2").isNotNull())
    return tab.item_crosstab(s, split_options("q2"), "Parking", "student_type", weight="weight")


ITEM_CROSSTAB_SQL = f"""
with s as (select student_type, weight, list_contains({_options_sql('q2')}, 'Parking') as yes
           from ({_SUBMISSIONS}) where weight is not null and student_type is not null and q2 is not null),
g as (select student_type, false as is_overall, sum(case when yes then weight else 0 end) as y, sum(weight) as base from s group by 1
      union all select null, true, sum(case when yes then weight else 0 end), sum(weight) from s)
select student_type, 'Yes' as answer, is_overall, y as count, base, y / base as pct from g
union all
select student_type, 'No', is_overall, base - y, base, (base - y) / base from g
"""


def comparison_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campus-by-satisfaction cells as column shares in long chart form."""
    return tab.chart_series(_campus_by_satisfaction(spark, data_dir), "campus", "q1", "col")


COMPARISON_SERIES_SQL = f"""
with s as (select * from ({_SUBMISSIONS}) where weight is not null and campus is not null and q1 is not null),
c as (select q1, campus, sum(weight) as count from s group by 1, 2)
select q1, campus, count / sum(count) over (partition by q1) as value from c
"""


def banner_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Satisfaction against five demographics in one table, with significance flags.

    The demographics are unpivoted into ``(demo, value)`` pairs so one scan
    and one aggregate serve all five crosstabs.
    """
    s = submissions(spark, data_dir)
    pairs = F.explode(F.array(*[F.struct(F.lit(d).alias("demo"), F.col(d).alias("value"))
                                for d in BANNER_DEMOGRAPHICS])).alias("_d")
    long = s.select("weight", "q1", pairs).select("weight", "q1", "_d.demo", "_d.value")
    cells = materialize(tab.crosstab_cells(long, "value", "q1", weight="weight", by=["demo"]))
    flags = stats.cell_flags(cells.filter(~F.col("is_overall")), ["demo"], "value", "q1")
    out = cells.join(flags.select("demo", "value", "q1", "flag"), ["demo", "value", "q1"], "left")
    return out.select("demo", "value", "q1", "is_overall", "count", "base", "pct",
                      F.when(F.col("is_overall"), F.lit(10)).otherwise(F.col("flag")).cast("int").alias("flag"))


def battery_banner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every battery item crossed with campus, labelled from the codebook."""
    s = submissions(spark, data_dir)
    long = tab.battery_long(s, BATTERY_ITEMS, keep=["weight", "campus"])
    cells = tab.crosstab_cells(long, "campus", "answer", weight="weight", by=["item"])
    labels = _codebook(spark, data_dir)
    return cells.join(labels, "item", "left").select(
        "item", "label", "campus", "answer", "is_overall", "count", "base", "pct")


BATTERY_BANNER_SQL = f"""
with s as ({_SUBMISSIONS}),
l as (unpivot (select weight, campus, q10_1, q10_2, q10_3, q10_4, q10_5, q10_6 from s)
      on q10_1, q10_2, q10_3, q10_4, q10_5, q10_6 into name item value answer),
k as (select * from l where weight is not null and campus is not null and answer is not null),
c as (select item, campus, answer, false as is_overall, sum(weight) as count from k group by 1, 2, 3),
b as (select item, campus, sum(weight) as base from k group by 1, 2),
o as (select item, answer, sum(weight) as count from k group by 1, 2),
t as (select item, sum(weight) as base from k group by 1),
u as (select c.item, c.campus, c.answer, c.is_overall, c.count, b.base from c join b using (item, campus)
      union all select o.item, null, o.answer, true, o.count, t.base from o join t using (item))
select u.item, regexp_replace(q.text, '^[\\s\\S]*-[ \\t]', '') as label, u.campus, u.answer, u.is_overall,
       u.count, u.base, u.count / u.base as pct
from u left join questions q on lower(q.q) = u.item
"""


def _significance_sql(cells: str, by: str) -> str:
    """DuckDB CTEs over ``cells`` (columns ``<by>, r, c, o``: observed
    non-Overall cells of each table) giving ``tests`` (the chi-square test
    per table) and ``flags`` (every grid cell's expected count, adjusted
    residual and flag).  The upper tail is the series
    Q(k/2, x/2) = 1 - sum_n exp(-x/2 + (k/2 + n) ln(x/2) - lgamma(k/2 + n + 1))."""
    return f"""
sig_r as (select {by}, r, sum(o) as rt from {cells} group by all),
sig_c as (select {by}, c, sum(o) as ct from {cells} group by all),
sig_t as (select {by}, sum(o) as n, count(distinct r) as nr, count(distinct c) as nc from {cells} group by all),
sig_g as (select sig_r.{by}, sig_r.r, sig_c.c, coalesce(x.o, 0) as o, sig_r.rt, sig_c.ct, sig_t.n, sig_t.nr, sig_t.nc,
                 sig_r.rt * sig_c.ct / sig_t.n as e
          from sig_r join sig_c on sig_r.{by} = sig_c.{by} join sig_t on sig_t.{by} = sig_r.{by}
          left join {cells} x on x.{by} = sig_r.{by} and x.r = sig_r.r and x.c = sig_c.c),
sig_y as (select {by}, case when max(nr) = 2 and max(nc) = 2 then least(0.5, min(abs(o - e))) else 0 end as y
          from sig_g group by all),
sig_s as (select g.{by}, sum(pow(abs(g.o - g.e) - y.y, 2) / g.e) as chi2, max(g.nr) as nr, max(g.nc) as nc,
                 min(g.rt) as min_rt from sig_g g join sig_y y on y.{by} = g.{by} group by all),
tests as (select {by}, (nr < 2 or nc < 2 or min_rt <= 0) as skipped,
                 case when not (nr < 2 or nc < 2 or min_rt <= 0) then chi2 end as chi2,
                 case when not (nr < 2 or nc < 2 or min_rt <= 0) then cast((nr - 1) * (nc - 1) as integer) end as df
          from sig_s),
tests_p as (select *, case when chi2 is null then null when chi2 = 0 then 1.0
                 else 1 - list_sum(list_transform(range(0, 5000), lambda i:
                     exp(-chi2 / 2 + (df / 2 + i) * ln(chi2 / 2) - lgamma(df / 2 + i + 1)))) end as p_value
            from tests),
flags as (select g.{by}, g.r, g.c, g.o as observed, g.e as expected,
                 (g.o - g.e) / sqrt(g.e * (1 - g.rt / g.n) * (1 - g.ct / g.n)) as z,
                 case when t.skipped or t.p_value is null or t.p_value > 0.05 then 9
                      when g.e < 5 then 0
                      when (g.o - g.e) / sqrt(g.e * (1 - g.rt / g.n) * (1 - g.ct / g.n)) >= 2 then 1
                      when (g.o - g.e) / sqrt(g.e * (1 - g.rt / g.n) * (1 - g.ct / g.n)) <= -2 then -1
                      else 0 end as flag
          from sig_g g join tests_p t on t.{by} = g.{by})
"""


_CAMPUS_Q1_CELLS = f"""
sub as (select * from ({_SUBMISSIONS}) where weight is not null and campus is not null and q1 is not null),
obs as (select survey_code, campus as r, q1 as c, sum(weight) as o from sub group by all)"""

CHI_SQUARE_SQL = f"""
with {_CAMPUS_Q1_CELLS}, {_significance_sql('obs', 'survey_code')}
select survey_code, chi2, df, p_value, skipped from tests_p
"""

CELL_SIGNIFICANCE_SQL = f"""
with {_CAMPUS_Q1_CELLS}, {_significance_sql('obs', 'survey_code')}
select survey_code, r as campus, c as q1, observed, expected, z, cast(flag as integer) as flag from flags
"""

CROSSTAB_REPORT_SQL = f"""
with sub as (select * from ({_SUBMISSIONS}) where weight is not null and campus is not null and q1 is not null),
obs as (select 1 as tbl, campus as r, q1 as c, sum(weight) as o from sub group by all),
{_significance_sql('obs', 'tbl')},
base as (select campus, sum(weight) as base from sub group by 1),
cells as (select o.r as campus, o.c as q1, false as is_overall, o.o as count, b.base from obs o join base b on b.campus = o.r
          union all
          select null, q1, true, sum(weight), (select sum(weight) from sub) from sub group by q1)
select x.campus, x.q1, x.is_overall, x.count, x.count / x.base as pct, round_even(x.count / x.base, 2) as pct_rounded,
       cast(round_even(x.base, 0) as bigint) as row_total,
       cast(case when x.is_overall then 10 else f.flag end as integer) as flag
from cells x left join flags f on f.r = x.campus and f.c = x.q1 and not x.is_overall
"""

BANNER_CROSSTABS_SQL = f"""
with sub as (select * from ({_SUBMISSIONS}) where weight is not null and q1 is not null),
long as (select demo, value, q1, weight from sub
         unpivot (value for demo in (campus, faculty, gender, age_band, student_type)) where value is not null),
obs as (select demo, value as r, q1 as c, sum(weight) as o from long group by all),
{_significance_sql('obs', 'demo')},
base as (select demo, value, sum(weight) as base from long group by all),
tot as (select demo, sum(weight) as base from long group by all),
cells as (select o.demo, o.r as value, o.c as q1, false as is_overall, o.o as count, b.base
          from obs o join base b on b.demo = o.demo and b.value = o.r
          union all
          select l.demo, null, l.q1, true, sum(l.weight), max(t.base) from long l join tot t on t.demo = l.demo
          group by l.demo, l.q1)
select x.demo, x.value, x.q1, x.is_overall, x.count, x.base, x.count / x.base as pct,
       cast(case when x.is_overall then 10 else f.flag end as integer) as flag
from cells x left join flags f on f.demo = x.demo and f.r = x.value and f.c = x.q1 and not x.is_overall
"""


def chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson chi-square test of campus by satisfaction within each survey year."""
    cells = _campus_by_satisfaction(spark, data_dir, by=["survey_code"]).filter(~F.col("is_overall"))
    return stats.chi_square_test(cells, ["survey_code"], "campus", "q1")


def cell_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted residual and high/low flag of every campus-by-satisfaction cell."""
    cells = _campus_by_satisfaction(spark, data_dir, by=["survey_code"]).filter(~F.col("is_overall"))
    return stats.cell_flags(cells, ["survey_code"], "campus", "q1")


def crosstab_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row shares, rounded shares, row totals and flags in one table (all years)."""
    cells = materialize(_campus_by_satisfaction(spark, data_dir))
    flags = stats.cell_flags(cells.filter(~F.col("is_overall")), [], "campus", "q1")
    out = cells.join(flags.select("campus", "q1", "flag"), ["campus", "q1"], "left")
    return out.select("campus", "q1", "is_overall", "count", "pct",
                      F.bround("pct", 2).alias("pct_rounded"),
                      F.bround("base", 0).cast("bigint").alias("row_total"),
                      F.when(F.col("is_overall"), F.lit(10)).otherwise(F.col("flag")).cast("int").alias("flag"))


# ---------------------------------------------------------------------------
# Distributions and summaries
# ---------------------------------------------------------------------------

def histogram_discrete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the continue-next-term score, one bin per integer, empty bins kept."""
    return stats.histogram_discrete(submissions(spark, data_dir, where=F.col("q21").isNotNull()), "q21")


HISTOGRAM_DISCRETE_SQL = f"""
with s as (select q21 from ({_SUBMISSIONS}) where q21 is not null),
b as (select unnest(range((select min(q21) from s), (select max(q21) from s) + 1)) as bin)
select cast(b.bin as integer) as bin, count(s.q21) as count, count(s.q21) / (select count(*) from s) as share
from b left join s on s.q21 = b.bin group by b.bin
"""


def histogram_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instructor ratings between breaks 0, 0.5, ..., 5 (right-closed)."""
    return stats.histogram_breaks(submissions(spark, data_dir, where=F.col("q22").isNotNull()), "q22", 0.0, 5.0, 0.5)


HISTOGRAM_BREAKS_SQL = f"""
with s as (select q22 from ({_SUBMISSIONS}) where q22 is not null and q22 between 0 and 5),
k as (select greatest(cast(ceil(q22 / 0.5) as integer), 1) as bin from s),
b as (select cast(unnest(range(1, 11)) as integer) as bin)
select b.bin, 0.5 * (b.bin - 1) as lower, 0.5 * b.bin as upper, count(k.bin) as count,
       count(k.bin) / (select count(*) from s) as share
from b left join k using (bin) group by b.bin
"""


def histogram_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instructor ratings per instructor type in unit bins, with a fitted normal curve."""
    return stats.histogram_by_group(submissions(spark, data_dir, where=F.col("q22").isNotNull() & F.col("instructor_type").isNotNull()),
                                    "q22", "instructor_type", 1.0)


HISTOGRAM_BY_GROUP_SQL = f"""
with s as (select instructor_type, q22 from ({_SUBMISSIONS}) where q22 is not null and instructor_type is not null),
g as (select instructor_type, min(q22) as lo, avg(q22) as mu, stddev_samp(q22) as sd, count(*) as n from s group by 1),
b as (select s.instructor_type, cast(floor((s.q22 - g.lo) / 1.0) as integer) as bin, g.lo, g.mu, g.sd, g.n
      from s join g using (instructor_type))
select instructor_type, bin, lo + bin * 1.0 as lower, count(*) as count,
       n * 1.0 * exp(-0.5 * pow((lo + bin + 0.5 - mu) / sd, 2)) / (sd * sqrt(2 * pi())) as normal_height
from b group by instructor_type, bin, lo, mu, sd, n
"""


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, quartiles, mean and maximum of the numeric answers."""
    return describe_numeric_submissions(spark, data_dir, ["q21", "q22"])


def describe_numeric_submissions(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    out = stats.describe_numeric(submissions(spark, data_dir), columns)
    return out.select("column_name", "n", "min", "q1", "median", "mean", "q3", "max", "mean_rounded")


DESCRIBE_COLUMNS_SQL = f"""
with s as ({_SUBMISSIONS}),
l as (unpivot (select cast(q21 as double) as q21, q22 from s) on q21, q22 into name column_name value v)
select column_name, count(v) as n, min(v) as min, quantile_cont(v, 0.25) as q1, quantile_cont(v, 0.5) as median,
       avg(v) as mean, quantile_cont(v, 0.75) as q3, max(v) as max, round_even(avg(v), 0) as mean_rounded
from l where v is not null group by 1
"""


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate rating quartiles per instructor type (rank error far below 1%)."""
    return stats.approx_quartiles(submissions(spark, data_dir, where=F.col("q22").isNotNull() & F.col("instructor_type").isNotNull()),
                                  "q22", "instructor_type")
