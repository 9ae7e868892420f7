"""Admissions jobs: cohort reports, funnels, trends and feed ingestion.

Inputs are ``schools`` (a fixed lookup), ``schooling`` (school records of
applicants) and ``activity`` (one row per applicant event).  Identical rows
in any of them are one event, so every count works on de-duplicated rows.

The cohort of an area is every applicant with a school record at one of the
area's schools.  Cohort membership is a join on ``applicant_id``; it never
reaches the driver as a list of ids, and because the join key is the
applicant (not the city or the college), a city or college holding a large
share of the rows does not concentrate work in one task.  Top-20 lists rank
per-category counts, so their windows run over category-sized tables.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.functions import stage_name
from tallyho.operators.reshape import pick_rows, pivot_wide
from tallyho.operators.tabulate import attach_total, share
from tallyho.session import materialize
from tallyho.sources.tables import read_table
from tallyho.sources.writers import replace_table

# Report parameters of the standing admissions report.
REPORT_TERM = "Fall"
REPORT_YEARS = ["2023", "2024", "2025"]
TOP_K = 20
ENROLMENT_CYCLES = ["2019", "2020", "2021", "2022", "2023", "2024", "2025"]
STAGES = ["Application", "Offer", "Confirmation", "Registration"]

SECTION_COLUMNS = ["section", "rank", "key", "label", "count", "share"]
SECTION_SCHEMA = "section string, rank int, key string, label string, count bigint, share double"


# ---------------------------------------------------------------------------
# Building blocks
# ---------------------------------------------------------------------------

def distinct_rows(df: DataFrame) -> DataFrame:
    """Identical rows once (all columns equal)."""
    return df.distinct()


def choose_area(schools: DataFrame) -> DataFrame:
    """The city with the most schools, ties to the smallest name (one row)."""
    counts = schools.groupBy("city").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.agg(F.min_by("city", F.struct(-F.col("_n"), F.col("city"))).alias("city"))
    return best.filter(F.col("city").isNotNull())


def busiest_college(activity: DataFrame) -> DataFrame:
    """The college with the most (distinct) activity rows, ties to the smallest."""
    counts = activity.filter(F.col("college_name").isNotNull()) \
        .groupBy("college_name").agg(F.count(F.lit(1)).alias("_n"))
    return counts.agg(F.min_by("college_name", F.struct(-F.col("_n"), F.col("college_name")))
                      .alias("college_name")).filter(F.col("college_name").isNotNull())


def cohort_records(schools: DataFrame, schooling: DataFrame, cities: DataFrame) -> DataFrame:
    """School records at the chosen cities' schools: ``(city, mident, school_name,
    applicant_id, ...)``.  ``schooling`` must already be de-duplicated."""
    area_schools = schools.join(cities, "city", "left_semi") \
        .select("city", "mident", "school_name")
    return schooling.join(area_schools, schooling["mident_code"] == area_schools["mident"], "inner") \
        .drop("mident_code")


def cohort_activity(records: DataFrame, activity: DataFrame, term: str | None,
                    years: Sequence[str] | None) -> DataFrame:
    """Activity rows of each city's cohort within the term and cycles.

    An applicant with records in two cities belongs to both cohorts, so the
    join on ``(applicant_id)`` against distinct ``(city, applicant_id)``
    pairs yields each of their rows once per city.  The join is keyed by
    applicant, so a college or city holding a large share of the rows does
    not concentrate work in one task.  ``activity`` is the raw feed: identical
    rows are reduced to one after the join, when only the cohort's are left,
    and the rows already lie where the join's shuffle put them.
    """
    act = activity
    if term is not None:
        act = act.filter(F.col("term") == term)
    if years is not None:
        act = act.filter(F.col("app_cycle").isin(list(years)))
    members = records.select("city", "applicant_id").distinct()
    return distinct_rows(act.join(members, "applicant_id", "inner"))


APP, REG = "application", "registration"


def cohort_tables(schools: DataFrame, schooling: DataFrame, activity: DataFrame, cities: DataFrame,
                  term: str | None = REPORT_TERM, years: Sequence[str] | None = REPORT_YEARS,
                  store: bool = True, all_stages: bool = False,
                  with_facts: bool = True) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """The three tables every report section is computed from.

    * ``records`` - ``(city, mident, applicant_id)``: cohort school records
      (identical schooling rows once);
    * ``events`` - ``(city, stage, college_name, mcu_code, app_cycle,
      applicant_id)``: cohort activity rows (identical rows once) in the
      term and cycles, ``stage`` being ``application``, ``registration``
      (first level), or NULL for other stages, which are kept only with
      ``all_stages`` (otherwise the stage filter reaches the Parquet scan);
    * ``facts`` - row counts of ``events`` per city, stage, college,
      programme and cycle: a category-sized table (None when
      ``with_facts`` is off, for jobs that count their own way).

    With ``store`` (for jobs that build several sections) each table is
    stored once, so the big inputs are scanned, de-duplicated and joined
    once and every section reads the stored rows; a job that reads each
    table once leaves them lazy.
    """
    keep = materialize if store else (lambda df: df)
    records = keep(cohort_records(schools, schooling, cities).select("city", "mident", "applicant_id"))
    stage = F.when(is_application(), F.lit(APP)).when(is_first_level_registration(), F.lit(REG))
    act = activity if all_stages else activity.filter(is_application() | is_first_level_registration())
    events = keep(cohort_activity(records, act, term, years).select(
        "city", stage.alias("stage"), "college_name", "mcu_code", "app_cycle", "applicant_id"))
    if not with_facts:
        return records, events, None
    facts = keep(events.groupBy("city", "stage", "college_name", "mcu_code", "app_cycle")
                 .agg(F.count(F.lit(1)).alias("n")))
    return records, events, facts


def stage_counts(facts: DataFrame, stage: str, key: str, by: Sequence[str] = ("city",)) -> DataFrame:
    """Rows of one stage per ``by`` and non-NULL ``key``, summed from the facts."""
    return facts.filter((F.col("stage") == stage) & F.col(key).isNotNull()) \
        .groupBy(*by, key).agg(F.sum("n").alias("count"))


def is_application() -> F.Column:
    return F.col("enrolment_stage") == "Application"


def is_first_level_registration() -> F.Column:
    return (F.col("enrolment_stage") == "Registration") & (F.col("entry_level") == "1")


def smallest_titles(activity: DataFrame) -> DataFrame:
    """``(mcu_code, mcu_title)``: each code's smallest title by code point.

    A minimum is the same with or without repeated rows, so pass the raw
    table rather than a de-duplicated one: the aggregate then needs no
    full-row shuffle, only a partial ``min`` per code.
    """
    return activity.filter(F.col("mcu_code").isNotNull()) \
        .groupBy("mcu_code").agg(F.min("mcu_title").alias("mcu_title"))


def top_k(counts: DataFrame, by: Sequence[str], key: str, count: str = "count",
          k: int = TOP_K) -> DataFrame:
    """The ``k`` largest counts per ``by`` group, ranked 1..k by count
    descending then key; ``share`` divides by the group's total before the cut.

    ``counts`` is already aggregated (one row per key), so the ranking window
    holds one group's categories, never its raw rows.
    """
    by = list(by)
    withtot = attach_total(counts, count, by, "_total")
    w = Window.partitionBy(*by).orderBy(F.col(count).desc(), F.col(key).asc())
    ranked = withtot.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= k).withColumn("share", share(count, "_total")).drop("_total")


def _count_by(df: DataFrame, by: Sequence[str], key: str) -> DataFrame:
    return df.filter(F.col(key).isNotNull()).groupBy(*by, key).agg(F.count(F.lit(1)).alias("count"))


# ---------------------------------------------------------------------------
# Report sections for any set of areas
# ---------------------------------------------------------------------------

def area_sections(schools: DataFrame, schooling: DataFrame, activity: DataFrame,
                  cities: DataFrame, term: str | None = REPORT_TERM,
                  years: Sequence[str] | None = REPORT_YEARS, k: int = TOP_K,
                  all_cities_headline: bool = False, titles: DataFrame | None = None) -> DataFrame:
    """All sections of the area report for every city in ``cities``.

    Output ``(city, section, rank, key, label, count, share)``.  ``schooling``
    must be de-duplicated; ``activity`` is the raw feed.  Sections: ``schools`` (cohort records per school, no
    term or year filter), ``app_colleges``, ``reg_colleges``,
    ``app_programmes``, ``reg_programmes`` (top ``k``), ``app_years``,
    ``reg_years`` and ``headline``.  ``titles`` (from :func:`smallest_titles`
    over the raw activity) defaults to titles taken from ``activity``.
    """
    records, events, facts = cohort_tables(schools, schooling, activity, cities, term, years)
    titles = titles if titles is not None else smallest_titles(activity)

    def section(stage: str, name: str, key: str) -> DataFrame:
        ranked = top_k(stage_counts(facts, stage, key), ["city"], key, k=k)
        return ranked.select("city", F.lit(name).alias("section"), "rank",
                             F.col(key).cast("string").alias("key"), F.lit(None).cast("string").alias("label"),
                             F.col("count").cast("bigint").alias("count"), "share")

    school_counts = top_k(_count_by(records, ["city"], "mident"), ["city"], "mident", k=k)
    names = schools.select("mident", "school_name")
    schools_sec = school_counts.join(names, "mident", "left").select(
        "city", F.lit("schools").alias("section"), "rank", F.col("mident").alias("key"),
        F.col("school_name").alias("label"), F.col("count").cast("bigint").alias("count"), "share")

    def programmes(stage: str, name: str) -> DataFrame:
        ranked = top_k(stage_counts(facts, stage, "mcu_code"), ["city"], "mcu_code", k=k)
        return ranked.join(titles, "mcu_code", "left").select(
            "city", F.lit(name).alias("section"), "rank", F.col("mcu_code").alias("key"),
            F.col("mcu_title").alias("label"), F.col("count").cast("bigint").alias("count"), "share")

    def years_sec(stage: str, name: str) -> DataFrame:
        c = facts.filter(F.col("stage") == stage).groupBy("city", "app_cycle").agg(F.sum("n").alias("count"))
        return c.select("city", F.lit(name).alias("section"), F.lit(None).cast("int").alias("rank"),
                        F.col("app_cycle").alias("key"), F.lit(None).cast("string").alias("label"),
                        F.col("count").cast("bigint").alias("count"),
                        F.lit(None).cast("double").alias("share"))

    headline = headline_counts(records, events, facts, cities if all_cities_headline else None)
    metrics = ["schools", "prospect_records", "prospects", "applications", "registrants"]
    head = headline.select("city", F.explode(F.array(*[
        F.struct(F.lit(m).alias("key"), F.col(m).alias("count")) for m in metrics])).alias("_m")) \
        .select("city", F.lit("headline").alias("section"), F.lit(None).cast("int").alias("rank"),
                "_m.key", F.lit(None).cast("string").alias("label"),
                F.col("_m.count").cast("bigint").alias("count"), F.lit(None).cast("double").alias("share"))

    parts = [schools_sec, section(APP, "app_colleges", "college_name"),
             section(REG, "reg_colleges", "college_name"),
             programmes(APP, "app_programmes"), programmes(REG, "reg_programmes"),
             years_sec(APP, "app_years"), years_sec(REG, "reg_years"), head]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def headline_counts(records: DataFrame, events: DataFrame, facts: DataFrame,
                    cities: DataFrame | None = None) -> DataFrame:
    """Headline figures per city from the cohort tables.  With ``cities``,
    cities lacking a cohort get zeros instead of no row."""
    r = records.groupBy("city").agg(
        F.countDistinct("mident").alias("schools"),
        F.count(F.lit(1)).alias("prospect_records"),
        F.countDistinct("applicant_id").alias("prospects"))
    rows = facts.groupBy("city").agg(
        F.sum(F.when(F.col("stage") == APP, F.col("n"))).alias("applications"),
        F.sum(F.when(F.col("stage") == REG, F.col("n"))).alias("registrations"))
    people = events.filter(F.col("stage").isNotNull()).groupBy("city").agg(
        F.countDistinct(F.when(F.col("stage") == APP, F.col("applicant_id"))).alias("applicants"),
        F.countDistinct(F.when(F.col("stage") == REG, F.col("applicant_id"))).alias("registrants"))
    a = rows.join(people, "city", "full")
    base = cities.select("city").distinct() if cities is not None else r.select("city")
    out = base.join(r, "city", "left").join(a, "city", "left")
    cols = ["schools", "prospect_records", "prospects", "applications", "applicants",
            "registrations", "registrants"]
    return out.select("city", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return smallest_titles(read_table(spark, data_dir, "activity"))


def _admissions(spark: SparkSession, data_dir: str):
    schools = read_table(spark, data_dir, "schools")
    schooling = distinct_rows(read_table(spark, data_dir, "schooling"))
    return schools, schooling, read_table(spark, data_dir, "activity")


def _area(spark: SparkSession, data_dir: str):
    schools, schooling, activity = _admissions(spark, data_dir)
    return schools, schooling, activity, choose_area(schools)


def area_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole cohort report for the area with the most schools.

    Each section is written as its own table (one folder per section); when
    the area has no schools nothing is written and an empty result returns.
    """
    from tallyho.session import new_work_dir
    schools, schooling, activity, area = _area(spark, data_dir)
    if area.isEmpty():
        return spark.createDataFrame([], SECTION_SCHEMA)
    sections = area_sections(schools, schooling, activity, area,
                             titles=_titles(spark, data_dir)).select(*SECTION_COLUMNS)
    path = out_dir or new_work_dir(spark, "area-report")
    replace_table(sections, path, partition_by=["section"], one_file_per_key=True)
    back = spark.read.parquet(path).withColumn("section", F.col("section").cast("string"))
    return back.select(*SECTION_COLUMNS)


def area_top_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area's schools ranked by cohort school records."""
    schools, schooling, activity, area = _area(spark, data_dir)
    records = cohort_records(schools, schooling, area)
    counts = records.groupBy("mident", "school_name").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("applicant_id").alias("applicants"))
    w = Window.orderBy(F.col("records").desc(), F.col("mident").asc())
    # One row per area school: a category-sized table.
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= TOP_K)
    return ranked.select("rank", "mident", "school_name", "records", "applicants")


def _stage_tops(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    schools, schooling, activity, area = _area(spark, data_dir)
    _, _, facts = cohort_tables(schools, schooling, activity, area, store=False)
    counts = facts.filter(F.col("stage").isNotNull() & F.col(key).isNotNull()) \
        .groupBy("stage", key).agg(F.sum("n").alias("count"))
    return top_k(counts, ["stage"], key)


def area_top_colleges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 colleges by cohort applications and by first-level registrations."""
    ranked = _stage_tops(spark, data_dir, "college_name")
    return ranked.select("stage", "rank", "college_name", F.col("count").cast("bigint").alias("count"), "share")


def area_top_programmes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 20 programmes by cohort applications and registrations, one title per code."""
    ranked = _stage_tops(spark, data_dir, "mcu_code")
    return ranked.join(_titles(spark, data_dir), "mcu_code", "left").select(
        "stage", "rank", "mcu_code", "mcu_title", F.col("count").cast("bigint").alias("count"), "share")


def area_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort application and first-level registration rows per cycle."""
    schools, schooling, activity, area = _area(spark, data_dir)
    # Every cycle with any cohort row appears, so other stages stay in.
    _, events, _ = cohort_tables(schools, schooling, activity, area, store=False, all_stages=True,
                                 with_facts=False)
    stage = F.col("stage")
    return events.groupBy("app_cycle").agg(
        F.count(F.when(stage == APP, 1)).cast("bigint").alias("applications"),
        F.count(F.when(stage == REG, 1)).cast("bigint").alias("registrations"),
        F.countDistinct(F.when(stage == REG, F.col("applicant_id"))).cast("bigint").alias("registrants"))


def area_headline_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area report's headline figures in one row."""
    schools, schooling, activity, area = _area(spark, data_dir)
    records, events, _ = cohort_tables(schools, schooling, activity, area, store=False, with_facts=False)
    stage = F.col("stage")
    rows = events.filter(stage.isNotNull()).groupBy("city").agg(
        F.count(F.when(stage == APP, 1)).alias("applications"),
        F.countDistinct(F.when(stage == APP, F.col("applicant_id"))).alias("applicants"),
        F.count(F.when(stage == REG, 1)).alias("registrations"),
        F.countDistinct(F.when(stage == REG, F.col("applicant_id"))).alias("registrants"))
    head = records.groupBy("city").agg(F.countDistinct("mident").alias("schools"),
                       F.count(F.lit(1)).alias("prospect_records"),
                       F.countDistinct("applicant_id").alias("prospects"))
    cols = ["schools", "prospect_records", "prospects", "applications", "applicants",
            "registrations", "registrants"]
    # One row even when the area has no cohort: the area itself is the base.
    return area.join(head, "city", "left").join(rows, "city", "left").select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def college_sections(schools: DataFrame, records: DataFrame, events: DataFrame, titles: DataFrame,
                     colleges: DataFrame, k: int = TOP_K) -> DataFrame:
    """The college report's sections for every college in ``colleges``:
    ``(college_name, section, rank, key, label, count, share)``.

    ``records`` and ``events`` are one area's cohort tables (every stage
    kept).  ``schools`` counts the cohort records of applicants with any
    activity at the college; programme tops, yearly rows and the headline
    use the college's cohort activity.  Every grouping and ranking carries
    the college key, so all colleges come out of the same scans; a college
    with no cohort activity still gets zero headline rows.
    """
    col_events = materialize(events.join(colleges, "college_name", "left_semi"))
    pairs = col_events.select("city", "college_name", "applicant_id").distinct()
    with_college = records.join(pairs, ["city", "applicant_id"], "inner")
    facts = col_events.groupBy("college_name", "stage", "mcu_code", "app_cycle") \
        .agg(F.count(F.lit(1)).alias("n"))
    cols = ["college_name", "section", "rank", "key", "label", "count", "share"]

    school_counts = top_k(_count_by(with_college, ["college_name"], "mident"), ["college_name"], "mident", k=k)
    schools_sec = school_counts.join(schools.select("mident", "school_name"), "mident", "left").select(
        "college_name", F.lit("schools").alias("section"), "rank", F.col("mident").alias("key"),
        F.col("school_name").alias("label"), F.col("count").cast("bigint").alias("count"), "share")

    def programmes(stage: str, name: str) -> DataFrame:
        ranked = top_k(stage_counts(facts, stage, "mcu_code", by=["college_name"]), ["college_name"], "mcu_code", k=k)
        return ranked.join(titles, "mcu_code", "left").select(
            "college_name", F.lit(name).alias("section"), "rank", F.col("mcu_code").alias("key"),
            F.col("mcu_title").alias("label"), F.col("count").cast("bigint").alias("count"), "share")

    def years_sec(stage: str, name: str) -> DataFrame:
        c = facts.filter(F.col("stage") == stage).groupBy("college_name", "app_cycle").agg(F.sum("n").alias("count"))
        return c.select("college_name", F.lit(name).alias("section"), F.lit(None).cast("int").alias("rank"),
                        F.col("app_cycle").alias("key"), F.lit(None).cast("string").alias("label"),
                        F.col("count").cast("bigint").alias("count"), F.lit(None).cast("double").alias("share"))

    recs = with_college.groupBy("college_name").agg(F.countDistinct("mident").alias("schools"),
                                                    F.countDistinct("applicant_id").alias("prospects"))
    apps = facts.filter(F.col("stage") == APP).groupBy("college_name").agg(F.sum("n").alias("applications"))
    regs = col_events.filter(F.col("stage") == REG).groupBy("college_name").agg(
        F.countDistinct("applicant_id").alias("registrants"))
    metrics = ["schools", "prospects", "applications", "registrants"]
    head = colleges.select("college_name").distinct().join(recs, "college_name", "left") \
        .join(apps, "college_name", "left").join(regs, "college_name", "left")
    head_sec = head.select("college_name", F.explode(F.array(*[
        F.struct(F.lit(m).alias("key"), F.coalesce(F.col(m), F.lit(0)).alias("count")) for m in metrics])).alias("_m")) \
        .select("college_name", F.lit("headline").alias("section"), F.lit(None).cast("int").alias("rank"), "_m.key",
                F.lit(None).cast("string").alias("label"), F.col("_m.count").cast("bigint").alias("count"),
                F.lit(None).cast("double").alias("share"))
    parts = [schools_sec, programmes(APP, "app_programmes"), programmes(REG, "reg_programmes"),
             years_sec(APP, "app_years"), years_sec(REG, "reg_years"), head_sec]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*cols)


def college_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area cohort narrowed to the busiest college: schools, top programmes,
    yearly totals and headline figures (same filters as the area report)."""
    schools, schooling, activity, area = _area(spark, data_dir)
    # Any activity at the college puts an applicant's records in, so every stage stays.
    records, events, _ = cohort_tables(schools, schooling, activity, area, all_stages=True, with_facts=False)
    out = college_sections(schools, records, events, _titles(spark, data_dir), busiest_college(distinct_rows(activity)))
    return out.select(*SECTION_COLUMNS)


def reports_by_college(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The college report for every college with cohort activity in the area,
    computed at once and written one folder per college."""
    from tallyho.session import new_work_dir
    schools, schooling, activity, area = _area(spark, data_dir)
    records, events, _ = cohort_tables(schools, schooling, activity, area, all_stages=True, with_facts=False)
    colleges = events.filter(F.col("college_name").isNotNull()).select("college_name").distinct()
    out = college_sections(schools, records, events, _titles(spark, data_dir), colleges)
    path = out_dir or new_work_dir(spark, "reports-by-college")
    replace_table(out, path, partition_by=["college_name"], one_file_per_key=True)
    back = spark.read.parquet(path)
    return back.select(F.col("college_name").cast("string").alias("college_name"), *SECTION_COLUMNS)


def reports_by_area(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The area report for every city at once, written one folder per city.

    All cities share one scan and one cohort join; every grouping carries
    the city key, and cities without a cohort still get zero headlines.
    """
    from tallyho.session import new_work_dir
    schools, schooling, activity = _admissions(spark, data_dir)
    cities = schools.select("city").distinct()
    out = area_sections(schools, schooling, activity, cities, all_cities_headline=True,
                        titles=_titles(spark, data_dir))
    path = out_dir or new_work_dir(spark, "reports-by-area")
    replace_table(out, path, partition_by=["city"], one_file_per_key=True)
    back = spark.read.parquet(path)
    return back.select(F.col("city").cast("string").alias("city"), *SECTION_COLUMNS)


def college_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct applicants at each admission stage, per college and cycle.

    The distinct people come from one de-duplication of the narrow
    ``(college, cycle, stage, applicant)`` keys and a small count per
    stage, instead of one ``countDistinct`` per stage, which Spark would
    plan by copying every activity row once per stage before the shuffle.
    Rows of other stages keep their (college, cycle) pair in with NULL keys.
    """
    act = read_table(spark, data_dir, "activity").filter(F.col("college_name").isNotNull())
    stage = F.col("enrolment_stage")
    known = stage.isin(STAGES)
    keys = act.select("college_name", "app_cycle", F.when(known, stage).alias("_stage"),
                      F.when(known, F.col("applicant_id")).alias("_applicant")).distinct()
    people = keys.groupBy("college_name", "app_cycle").agg(
        *[F.count(F.when((F.col("_stage") == s) & F.col("_applicant").isNotNull(), 1)).alias(n)
          for s, n in zip(STAGES, ["applicants", "offered", "confirmed", "registered"])])
    distinct_apps = act.filter(stage == "Application").distinct() \
        .groupBy("college_name", "app_cycle").agg(F.count(F.lit(1)).alias("application_rows"))
    out = people.join(distinct_apps, ["college_name", "app_cycle"], "left")
    return out.select("college_name", "app_cycle",
                      *[F.col(c).cast("bigint").alias(c) for c in ["applicants", "offered", "confirmed", "registered"]],
                      F.coalesce("application_rows", F.lit(0)).cast("bigint").alias("application_rows"))


def programme_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One title per programme code, with the number of titles it carries."""
    act = read_table(spark, data_dir, "activity").filter(F.col("mcu_code").isNotNull())
    return act.groupBy("mcu_code").agg(
        F.min("mcu_title").alias("mcu_title"),
        F.countDistinct("mcu_title").alias("title_count"),
        F.count(F.lit(1)).alias("rows"))


def trend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity rows and distinct applicants per cycle and normalised stage."""
    act = distinct_rows(read_table(spark, data_dir, "activity"))
    return act.groupBy("app_cycle", stage_name("enrolment_stage").alias("stage")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("applicant_id").alias("applicants"))


def row_percents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each programme's registrations split by entry level (row shares)."""
    act = read_table(spark, data_dir, "activity") \
        .filter((F.col("enrolment_stage") == "Registration") & F.col("mcu_code").isNotNull()).distinct()
    counts = act.groupBy("mcu_code", "entry_level").agg(F.count(F.lit(1)).alias("count"))
    out = attach_total(counts, "count", ["mcu_code"], "row_count")
    return out.select("mcu_code", "entry_level", "count", F.col("row_count").cast("bigint").alias("row_count"),
                      share("count", "row_count").alias("pct"))


def col_percents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cycle's applications split across colleges (column shares)."""
    act = read_table(spark, data_dir, "activity") \
        .filter((F.col("enrolment_stage") == "Application") & F.col("college_name").isNotNull()).distinct()
    counts = act.groupBy("college_name", "app_cycle").agg(F.count(F.lit(1)).alias("count"))
    out = attach_total(counts, "count", ["app_cycle"], "_cycle_total")
    return out.select("college_name", "app_cycle", "count", share("count", "_cycle_total").alias("pct"))


def top_k_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 programmes with most applications; shares over all applications."""
    act = read_table(spark, data_dir, "activity")
    apps = act.filter(F.col("enrolment_stage") == "Application").distinct()
    ranked = top_k(_count_by(apps, [], "mcu_code"), [], "mcu_code")
    return ranked.join(smallest_titles(act), "mcu_code", "left").select(
        "rank", "mcu_code", "mcu_title", F.col("count").cast("bigint").alias("count"), "share")


def dedupe_schooling(spark: SparkSession, data_dir: str) -> DataFrame:
    """One school record per applicant and school, with its latest grad year."""
    s = read_table(spark, data_dir, "schooling")
    return s.groupBy("applicant_id", "mident_code").agg(
        F.max("grad_year").alias("grad_year"), F.count(F.lit(1)).alias("records"))


def approx_distinct_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct applicants per college and cycle (HyperLogLog++, 1% rsd)."""
    act = read_table(spark, data_dir, "activity").filter(F.col("college_name").isNotNull())
    return act.groupBy("college_name", "app_cycle").agg(
        F.approx_count_distinct("applicant_id", rsd=0.01).cast("bigint").alias("applicants"))


def programme_enrolment_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations of every college programme, one column per admission cycle.

    ``row_order`` is the order of publication: colleges by name, within a
    college the largest programmes first.  It is taken over the counted table,
    which has one row per programme.
    """
    keys = ["college_name", "mcu_code"]
    act = read_table(spark, data_dir, "activity").filter(
        (F.col("enrolment_stage") == "Registration") & F.col("college_name").isNotNull() & F.col("mcu_code").isNotNull())
    counts = distinct_rows(act).groupBy(*keys, "app_cycle").agg(F.count(F.lit(1)).alias("n"))
    counts = attach_total(counts, "n", keys, "total")
    wide = pivot_wide(counts, [*keys, "total"], "app_cycle", "n", ENROLMENT_CYCLES)
    order = Window.orderBy("college_name", F.col("total").desc(), "mcu_code")
    return wide.select(F.row_number().over(order).cast("int").alias("row_order"), *keys,
                       *[F.col(c).alias(f"y{c}") for c in ENROLMENT_CYCLES], "total")


PROGRAMME_ENROLMENT_TABLE_SQL = f"""
with a as (select distinct * from activity
           where enrolment_stage = 'Registration' and college_name is not null and mcu_code is not null),
t as (select college_name, mcu_code, {', '.join(f"nullif(count(*) filter (app_cycle = '{c}'), 0) as y{c}" for c in ENROLMENT_CYCLES)},
             count(*) as total from a group by 1, 2)
select cast(row_number() over (order by college_name, total desc, mcu_code) as integer) as row_order, * from t
"""


def school_report_pages(spark: SparkSession, data_dir: str, rows: Sequence[int] = (30, 7, 6)) -> DataFrame:
    """Report pages for chosen rows of the school list, in the order asked.

    Schools are numbered by ``mident``.  A row asked for twice gives two pages; a
    number beyond the list gives none.
    """
    schools = read_table(spark, data_dir, "schools").select("mident", "school_name", "city")
    listed = schools.withColumn("row_no", F.row_number().over(Window.orderBy("mident")))
    pages = pick_rows(listed, "row_no", rows, order_name="page")
    schooling = read_table(spark, data_dir, "schooling").withColumnRenamed("mident_code", "mident")
    applicants = schooling.join(pages.select("mident").distinct(), "mident", "left_semi") \
        .groupBy("mident").agg(F.countDistinct("applicant_id").alias("applicants"))
    return pages.join(applicants, "mident", "left").select(
        "page", F.col("row_no").cast("int").alias("row_no"), "mident", "school_name", "city",
        F.coalesce("applicants", F.lit(0)).cast("bigint").alias("applicants"))


SCHOOL_REPORT_PAGES_SQL = """
with l as (select *, row_number() over (order by mident) as row_no from schools),
r as (select unnest([30, 7, 6]) as row_no, unnest([1, 2, 3]) as page)
select cast(page as integer) as page, cast(row_no as integer) as row_no, mident, school_name, city,
       (select count(distinct applicant_id) from schooling where mident_code = l.mident) as applicants
from r join l using (row_no)
"""


# ---------------------------------------------------------------------------
# Feed ingestion and snapshots
# ---------------------------------------------------------------------------

def count_copies(raw: DataFrame) -> DataFrame:
    """The distinct rows of ``raw`` and how many ``copies`` each stands for.

    Rows are dealt out before they are counted.  Most occur once, so counting
    them within each piece of the feed would hold all its rows in memory.
    """
    return raw.repartition(*raw.columns).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))


def ingest_activity_table(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw feed into (clean, quarantined) distinct rows with copy counts.

    The counted rows are stored, so that the feed is read once for both.
    """
    counted = materialize(count_copies(raw))
    stage = stage_name("enrolment_stage")
    reason = F.concat_ws("; ",
                         F.when(F.col("college_name").isNull(), F.lit("missing college")),
                         F.when(F.col("mcu_code").isNull(), F.lit("missing programme")),
                         F.when(~F.coalesce(stage.isin(STAGES), F.lit(False)), F.lit("unknown stage")))
    typed = counted.withColumn("stage", stage).withColumn("reason", reason)
    cols = ["applicant_id", "term", "app_cycle", "stage", "entry_level", "college_name", "mcu_code",
            "mcu_title", "recorded_at", "copies"]
    clean = typed.filter(F.col("reason") == "").select(*cols)
    quarantine = typed.filter(F.col("reason") != "").select(*cols, "enrolment_stage", "reason")
    return clean, quarantine


def ingest_activity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the admissions feed: de-duplicate, normalise stage spelling, write
    the clean table by cycle and quarantine rows lacking a college, programme
    or known stage.  Reruns overwrite, so the same feed gives the same table."""
    from tallyho.session import new_work_dir
    base = out_dir or new_work_dir(spark, "ingest-activity")
    clean, quarantine = ingest_activity_table(read_table(spark, data_dir, "activity"))
    replace_table(clean, f"{base}/clean", partition_by=["app_cycle"])
    replace_table(quarantine, f"{base}/quarantine")
    back = spark.read.parquet(f"{base}/clean")
    return back.select("applicant_id", "term", F.col("app_cycle").cast("string").alias("app_cycle"), "stage", "entry_level", "college_name",
                       "mcu_code", "mcu_title", "recorded_at", "copies")


def snapshot_admissions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the admissions bundle as Parquet, one folder per table, then reload
    it and report each table's row and column counts from the stored copy."""
    from tallyho.session import new_work_dir
    base = out_dir or new_work_dir(spark, "admissions-snapshot")
    names = ["activity", "schooling", "schools"]
    for n in names:
        replace_table(read_table(spark, data_dir, n), f"{base}/{n}")
    parts = []
    for n in names:
        back = spark.read.parquet(f"{base}/{n}")
        parts.append(back.agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(n).alias("table_name"), "rows",
                             F.lit(len(back.columns)).cast("int").alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# DuckDB statements of what the jobs above return, used by the test suite
# ---------------------------------------------------------------------------

# Shared cohort definitions: the area, de-duplicated inputs, cohort records
# and cohort activity within the report term and cycles.
_COHORT_SQL = """
area as (select city from (select city, count(*) as n from schools group by city) order by n desc, city limit 1),
sg as (select distinct * from schooling),
act as (select distinct * from activity),
rec as (select sg.applicant_id, s.mident, s.school_name from sg join schools s on sg.mident_code = s.mident
        where s.city in (select city from area)),
ca as (select * from act where applicant_id in (select applicant_id from rec)
       and term = 'Fall' and app_cycle in ('2023', '2024', '2025')),
apps as (select * from ca where enrolment_stage = 'Application'),
regs as (select * from ca where enrolment_stage = 'Registration' and entry_level = '1'),
titles as (select mcu_code, min(mcu_title) as mcu_title from activity where mcu_code is not null group by 1)
"""

AREA_TOP_SCHOOLS_SQL = f"""
with {_COHORT_SQL},
c as (select mident, school_name, count(*) as records, count(distinct applicant_id) as applicants from rec group by 1, 2),
r as (select *, cast(row_number() over (order by records desc, mident) as integer) as rank from c)
select rank, mident, school_name, records, applicants from r where rank <= 20
"""

AREA_TOP_COLLEGES_SQL = f"""
with {_COHORT_SQL},
s as (select 'application' as stage, college_name from apps union all select 'registration', college_name from regs),
c as (select stage, college_name, count(*) as count from s where college_name is not null group by 1, 2),
r as (select *, cast(row_number() over (partition by stage order by count desc, college_name) as integer) as rank,
             count / sum(count) over (partition by stage) as share from c)
select stage, rank, college_name, count, share from r where rank <= 20
"""

AREA_TOP_PROGRAMMES_SQL = f"""
with {_COHORT_SQL},
s as (select 'application' as stage, mcu_code from apps union all select 'registration', mcu_code from regs),
c as (select stage, mcu_code, count(*) as count from s where mcu_code is not null group by 1, 2),
r as (select *, cast(row_number() over (partition by stage order by count desc, mcu_code) as integer) as rank,
             count / sum(count) over (partition by stage) as share from c)
select stage, rank, r.mcu_code, t.mcu_title, count, share from r left join titles t using (mcu_code) where rank <= 20
"""

AREA_YEARLY_TOTALS_SQL = f"""
with {_COHORT_SQL}
select app_cycle,
  count(*) filter (where enrolment_stage = 'Application') as applications,
  count(*) filter (where enrolment_stage = 'Registration' and entry_level = '1') as registrations,
  count(distinct applicant_id) filter (where enrolment_stage = 'Registration' and entry_level = '1') as registrants
from ca group by 1
"""

AREA_HEADLINE_COUNTS_SQL = f"""
with {_COHORT_SQL}
select (select count(distinct mident) from rec) as schools, (select count(*) from rec) as prospect_records,
  (select count(distinct applicant_id) from rec) as prospects, (select count(*) from apps) as applications,
  (select count(distinct applicant_id) from apps) as applicants, (select count(*) from regs) as registrations,
  (select count(distinct applicant_id) from regs) as registrants
"""

_SECTIONS_SQL = """
top_schools as (select 'schools' as section, mident as key, school_name as label, count(*) as count
                from rec group by mident, school_name),
top_app_col as (select 'app_colleges' as section, college_name as key, null as label, count(*) as count
                from apps where college_name is not null group by 2),
top_reg_col as (select 'reg_colleges' as section, college_name as key, null as label, count(*) as count
                from regs where college_name is not null group by 2),
top_app_prog as (select 'app_programmes' as section, a.mcu_code as key, t.mcu_title as label, count(*) as count
                 from apps a left join titles t using (mcu_code) where a.mcu_code is not null group by 2, 3),
top_reg_prog as (select 'reg_programmes' as section, a.mcu_code as key, t.mcu_title as label, count(*) as count
                 from regs a left join titles t using (mcu_code) where a.mcu_code is not null group by 2, 3),
tops as (select * from top_schools union all select * from top_app_col union all select * from top_reg_col
         union all select * from top_app_prog union all select * from top_reg_prog),
ranked as (select section, cast(row_number() over (partition by section order by count desc, key) as integer) as rank,
                  key, cast(label as varchar) as label, count, count / sum(count) over (partition by section) as share from tops),
years as (select 'app_years' as section, app_cycle as key, count(*) as count from apps group by 2
          union all select 'reg_years', app_cycle, count(*) from regs group by 2),
head as (select 'schools' as key, (select count(distinct mident) from rec) as count
         union all select 'prospect_records', (select count(*) from rec)
         union all select 'prospects', (select count(distinct applicant_id) from rec)
         union all select 'applications', (select count(*) from apps)
         union all select 'registrants', (select count(distinct applicant_id) from regs))
"""

AREA_REPORT_SQL = f"""
with {_COHORT_SQL}, {_SECTIONS_SQL}
select section, rank, key, label, count, share from ranked where rank <= 20
union all select section, cast(null as integer), key, cast(null as varchar), count, cast(null as double) from years
union all select 'headline', cast(null as integer), key, cast(null as varchar), count, cast(null as double) from head
"""

COLLEGE_REPORT_SQL = f"""
with {_COHORT_SQL},
college as (select college_name from (select college_name, count(*) as n from act where college_name is not null
            group by 1) order by n desc, college_name limit 1),
cact as (select * from ca where college_name in (select college_name from college)),
crec as (select * from rec where applicant_id in (select applicant_id from cact)),
capps as (select * from cact where enrolment_stage = 'Application'),
cregs as (select * from cact where enrolment_stage = 'Registration' and entry_level = '1'),
tops as (select 'schools' as section, mident as key, school_name as label, count(*) as count from crec group by 2, 3
         union all select 'app_programmes', a.mcu_code, t.mcu_title, count(*) from capps a left join titles t using (mcu_code)
                   where a.mcu_code is not null group by 2, 3
         union all select 'reg_programmes', a.mcu_code, t.mcu_title, count(*) from cregs a left join titles t using (mcu_code)
                   where a.mcu_code is not null group by 2, 3),
ranked as (select section, cast(row_number() over (partition by section order by count desc, key) as integer) as rank,
                  key, label, count, count / sum(count) over (partition by section) as share from tops),
years as (select 'app_years' as section, app_cycle as key, count(*) as count from capps group by 2
          union all select 'reg_years', app_cycle, count(*) from cregs group by 2),
head as (select 'schools' as key, (select count(distinct mident) from crec) as count
         union all select 'prospects', (select count(distinct applicant_id) from crec)
         union all select 'applications', (select count(*) from capps)
         union all select 'registrants', (select count(distinct applicant_id) from cregs))
select section, rank, key, label, count, share from ranked where rank <= 20
union all select section, cast(null as integer), key, cast(null as varchar), count, cast(null as double) from years
union all select 'headline', cast(null as integer), key, cast(null as varchar), count, cast(null as double) from head
"""

REPORTS_BY_COLLEGE_SQL = f"""
with {_COHORT_SQL},
cact as (select * from ca where college_name is not null),
colleges as (select distinct college_name from cact),
pairs as (select distinct college_name, applicant_id from cact),
crec as (select p.college_name, r.* from rec r join pairs p using (applicant_id)),
capps as (select * from cact where enrolment_stage = 'Application'),
cregs as (select * from cact where enrolment_stage = 'Registration' and entry_level = '1'),
tops as (select college_name, 'schools' as section, mident as key, school_name as label, count(*) as count
         from crec group by 1, 3, 4
         union all select a.college_name, 'app_programmes', a.mcu_code, t.mcu_title, count(*)
         from capps a left join titles t using (mcu_code) where a.mcu_code is not null group by 1, 3, 4
         union all select a.college_name, 'reg_programmes', a.mcu_code, t.mcu_title, count(*)
         from cregs a left join titles t using (mcu_code) where a.mcu_code is not null group by 1, 3, 4),
ranked as (select college_name, section,
                  cast(row_number() over (partition by college_name, section order by count desc, key) as integer) as rank,
                  key, label, count, count / sum(count) over (partition by college_name, section) as share from tops),
years as (select college_name, 'app_years' as section, app_cycle as key, count(*) as count from capps group by 1, 3
          union all select college_name, 'reg_years', app_cycle, count(*) from cregs group by 1, 3),
hs as (select college_name, count(distinct mident) as schools, count(distinct applicant_id) as prospects
       from crec group by 1),
ha as (select college_name, count(*) as applications from capps group by 1),
hr as (select college_name, count(distinct applicant_id) as registrants from cregs group by 1),
h as (select college_name, coalesce(schools, 0) as schools, coalesce(prospects, 0) as prospects,
             coalesce(applications, 0) as applications, coalesce(registrants, 0) as registrants
      from colleges left join hs using (college_name) left join ha using (college_name) left join hr using (college_name)),
head as (unpivot h on schools, prospects, applications, registrants into name key value count)
select college_name, section, rank, key, label, count, share from ranked where rank <= 20
union all select college_name, section, cast(null as integer), key, cast(null as varchar), count, cast(null as double)
from years
union all select college_name, 'headline', cast(null as integer), key, cast(null as varchar), count,
       cast(null as double) from head
"""

REPORTS_BY_AREA_SQL = """
with sg as (select distinct * from schooling),
act as (select distinct * from activity),
rec as (select s.city, sg.applicant_id, s.mident, s.school_name from sg join schools s on sg.mident_code = s.mident),
members as (select distinct city, applicant_id from rec),
ca as (select m.city, a.* from act a join members m using (applicant_id)
       where term = 'Fall' and app_cycle in ('2023', '2024', '2025')),
apps as (select * from ca where enrolment_stage = 'Application'),
regs as (select * from ca where enrolment_stage = 'Registration' and entry_level = '1'),
titles as (select mcu_code, min(mcu_title) as mcu_title from activity where mcu_code is not null group by 1),
tops as (select city, 'schools' as section, mident as key, school_name as label, count(*) as count from rec group by 1, 3, 4
         union all select city, 'app_colleges', college_name, null, count(*) from apps where college_name is not null group by 1, 3
         union all select city, 'reg_colleges', college_name, null, count(*) from regs where college_name is not null group by 1, 3
         union all select city, 'app_programmes', a.mcu_code, t.mcu_title, count(*) from apps a left join titles t using (mcu_code)
                   where a.mcu_code is not null group by 1, 3, 4
         union all select city, 'reg_programmes', a.mcu_code, t.mcu_title, count(*) from regs a left join titles t using (mcu_code)
                   where a.mcu_code is not null group by 1, 3, 4),
ranked as (select city, section, cast(row_number() over (partition by city, section order by count desc, key) as integer) as rank,
                  key, cast(label as varchar) as label, count, count / sum(count) over (partition by city, section) as share from tops),
years as (select city, 'app_years' as section, app_cycle as key, count(*) as count from apps group by 1, 3
          union all select city, 'reg_years', app_cycle, count(*) from regs group by 1, 3),
cities as (select distinct city from schools),
h as (select c.city,
        coalesce((select count(distinct mident) from rec r where r.city = c.city), 0) as schools,
        coalesce((select count(*) from rec r where r.city = c.city), 0) as prospect_records,
        coalesce((select count(distinct applicant_id) from rec r where r.city = c.city), 0) as prospects,
        coalesce((select count(*) from apps r where r.city = c.city), 0) as applications,
        coalesce((select count(distinct applicant_id) from regs r where r.city = c.city), 0) as registrants
      from cities c),
head as (unpivot h on schools, prospect_records, prospects, applications, registrants into name key value count)
select city, section, rank, key, label, count, share from ranked where rank <= 20
union all select city, section, cast(null as integer), key, cast(null as varchar), count, cast(null as double) from years
union all select city, 'headline', cast(null as integer), key, cast(null as varchar), count, cast(null as double) from head
"""

COLLEGE_FUNNEL_SQL = """
with a as (select * from activity where college_name is not null)
select college_name, app_cycle,
  count(distinct applicant_id) filter (where enrolment_stage = 'Application') as applicants,
  count(distinct applicant_id) filter (where enrolment_stage = 'Offer') as offered,
  count(distinct applicant_id) filter (where enrolment_stage = 'Confirmation') as confirmed,
  count(distinct applicant_id) filter (where enrolment_stage = 'Registration') as registered,
  (select count(*) from (select distinct * from activity d where d.enrolment_stage = 'Application'
     and d.college_name = a.college_name and d.app_cycle = a.app_cycle)) as application_rows
from a group by college_name, app_cycle
"""

PROGRAMME_TITLES_SQL = """
select mcu_code, min(mcu_title) as mcu_title, count(distinct mcu_title) as title_count, count(*) as rows
from activity where mcu_code is not null group by 1
"""

TREND_COUNTS_SQL = """
with a as (select distinct * from activity),
s as (select app_cycle, regexp_replace(enrolment_stage, '^\\s+|\\s+$', '', 'g') as t, applicant_id from a)
select app_cycle, upper(substr(t, 1, 1)) || lower(substr(t, 2)) as stage, count(*) as rows,
       count(distinct applicant_id) as applicants
from s group by 1, 2
"""

ROW_PERCENTS_SQL = """
with a as (select distinct * from activity where enrolment_stage = 'Registration' and mcu_code is not null),
c as (select mcu_code, entry_level, count(*) as count from a group by 1, 2)
select mcu_code, entry_level, count, sum(count) over (partition by mcu_code) as row_count,
       count / sum(count) over (partition by mcu_code) as pct from c
"""

COL_PERCENTS_SQL = """
with a as (select distinct * from activity where enrolment_stage = 'Application' and college_name is not null),
c as (select college_name, app_cycle, count(*) as count from a group by 1, 2)
select college_name, app_cycle, count, count / sum(count) over (partition by app_cycle) as pct from c
"""

TOP_K_SHARE_SQL = """
with a as (select distinct * from activity where enrolment_stage = 'Application' and mcu_code is not null),
c as (select mcu_code, count(*) as count from a group by 1),
r as (select *, cast(row_number() over (order by count desc, mcu_code) as integer) as rank,
             count / sum(count) over () as share from c),
t as (select mcu_code, min(mcu_title) as mcu_title from activity where mcu_code is not null group by 1)
select rank, r.mcu_code, t.mcu_title, count, share from r left join t using (mcu_code) where rank <= 20
"""

DEDUPE_SCHOOLING_SQL = """
select applicant_id, mident_code, max(grad_year) as grad_year, count(*) as records from schooling group by 1, 2
"""

INGEST_ACTIVITY_SQL = """
with c as (select applicant_id, term, app_cycle, enrolment_stage, entry_level, college_name, mcu_code, mcu_title,
                  recorded_at, count(*) as copies from activity group by all),
s as (select *, regexp_replace(enrolment_stage, '^\\s+|\\s+$', '', 'g') as t from c)
select applicant_id, term, app_cycle, upper(substr(t, 1, 1)) || lower(substr(t, 2)) as stage, entry_level,
       college_name, mcu_code, mcu_title, recorded_at, copies
from s where college_name is not null and mcu_code is not null
  and upper(substr(t, 1, 1)) || lower(substr(t, 2)) in ('Application', 'Offer', 'Confirmation', 'Registration')
"""

SNAPSHOT_ADMISSIONS_SQL = """
select 'activity' as table_name, (select count(*) from activity) as rows, 9 as columns
union all select 'schooling', (select count(*) from schooling), 4
union all select 'schools', (select count(*) from schools), 5
"""


def destinations(activity: DataFrame) -> DataFrame:
    """Where the applicants of each college and cycle registered: one row per
    college they went to, and one with a NULL ``destination`` for those who
    registered nowhere in that cycle."""
    of_stage = lambda stage: activity.filter((F.col("enrolment_stage") == stage) & F.col("college_name").isNotNull())
    applied = materialize(of_stage("Application").select("college_name", "app_cycle", "applicant_id").distinct())
    registered = of_stage("Registration").select("app_cycle", "applicant_id", F.col("college_name").alias("destination")).distinct()
    totals = applied.groupBy("college_name", "app_cycle").agg(F.count("*").alias("_all"))
    went = (applied.join(registered, ["app_cycle", "applicant_id"], "left")
            .groupBy("college_name", "app_cycle", "destination").agg(F.count("*").alias("applicants")))
    return went.join(totals, ["college_name", "app_cycle"]).select(
        "college_name", "app_cycle", "destination", F.col("destination").eqNullSafe(F.col("college_name")).alias("own"),
        "applicants", share("applicants", "_all").alias("share"))


def applicant_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each college's applicants registered there, elsewhere or nowhere."""
    return destinations(read_table(spark, data_dir, "activity"))


APPLICANT_DESTINATIONS_SQL = """
with a as (select distinct college_name, app_cycle, applicant_id from activity where enrolment_stage = 'Application' and college_name is not null),
r as (select distinct college_name as destination, app_cycle, applicant_id from activity where enrolment_stage = 'Registration' and college_name is not null),
n as (select college_name, app_cycle, count(*) as n from a group by 1, 2)
select college_name, app_cycle, destination, coalesce(destination = college_name, false) as own, count(*) as applicants, count(*) / any_value(n) as share
from a left join r using (app_cycle, applicant_id) join n using (college_name, app_cycle) group by 1, 2, 3
"""
