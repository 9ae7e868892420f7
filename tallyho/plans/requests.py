"""Cohort reports asked for in a parameter table.

Every row of the table asks for one report and brings its own area, college,
term and years.  All reports come out of one scan of the feed.  Applicants and
their activity are counted by area first, in groups that no request's limits
can tell apart; only these counts are joined to the requests.  The work grows
with the feed and with the requests, never with one times the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.operators.tabulate import attach_total, join_on_keys, share
from tallyho.plans.admissions import TOP_K, is_application, is_first_level_registration, smallest_titles
from tallyho.session import new_work_dir, stored
from tallyho.sources.tables import read_table
from tallyho.sources.writers import replace_table

LIMITS = ["area", "college", "term", "years"]
AREA_HEADLINES = ["schools", "prospect_records", "prospects", "applications", "registrants"]
COLLEGE_HEADLINES = ["schools", "prospects", "applications", "registrants"]


def with_limits(requests: DataFrame) -> DataFrame:
    """The requests with comparable parameters: upper-case names, an empty
    college as none, each year once in order."""
    return requests.select("request_id", F.upper("area").alias("area"), F.nullif(F.upper("college"), F.lit("")).alias("college"),
                           "term", F.array_sort(F.array_distinct("years")).alias("years"))


def requested_sections(requests: DataFrame, schools: DataFrame, schooling: DataFrame, activity: DataFrame, k: int = TOP_K) -> DataFrame:
    """``(request_id, section, rank, key, label, count, share)`` of every request.

    A report without a college has the area report's sections, one with a college
    the college report's.  Headline figures always appear, 0 if nothing matches.
    """
    asked = with_limits(requests)
    reports = stored(asked.groupBy(*LIMITS).agg(F.min("request_id").alias("report")), "reports")
    limits = reports.select("report", "area", F.col("college").alias("of"), F.col("term").alias("in_term"), "years")
    within = lambda season: ((F.col("in_term").isNull() | (season["term"] == F.col("in_term")))
                             & (F.col("years").isNull() | F.array_contains("years", season["app_cycle"])))

    places = schools.select("mident", F.col("city").alias("area")).join(reports.select("area").distinct(), "area")
    records = stored(schooling.distinct().join(places, F.col("mident_code") == F.col("mident")).select("area", "mident", "applicant_id"), "area-records")
    members = records.filter("applicant_id is not null").select("area", "applicant_id").distinct()
    stage = F.when(is_application(), "app").when(is_first_level_registration(), "reg")
    # Rows are dealt by applicant once, for dropping repeated ones and for the join.
    rows = activity.filter("applicant_id is not null").repartition("applicant_id").distinct()
    events = stored(rows.join(members, "applicant_id").select("area", "applicant_id", stage.alias("stage"), "college_name", "mcu_code",
                                                              F.struct("term", "app_cycle").alias("season")), "area-events")

    # When each applicant dealt with a college, and when they registered there or, without a college, anywhere.
    asked_of = limits.select("area", "of").distinct()
    seen = (events.select("area", "applicant_id", "stage", "season", F.explode(F.array(F.lit(None).cast("string"), "college_name")).alias("of"))
            .filter("of is not null or stage = 'reg'"))
    seasons = lambda kept: F.sort_array(F.collect_set(F.when(kept, F.col("season"))))
    habits = stored(seen.join(asked_of.withColumnRenamed("of", "_of").withColumnRenamed("area", "_area"),
                              (F.col("area") == F.col("_area")) & F.col("of").eqNullSafe(F.col("_of")), "left_semi")
                    .groupBy("area", "of", "applicant_id")
                    .agg(seasons(F.col("of").isNotNull()).alias("active"), seasons(F.col("stage") == "reg").alias("registered")), "applicant-seasons")
    alike = habits.groupBy("area", F.coalesce("of", F.lit("")).alias("at"), "active", "registered").agg(F.count("*").alias("n"))
    keyed = limits.withColumn("at", F.coalesce("of", F.lit("")))
    total = lambda kept: F.sum(F.when(kept, F.col("n")))
    people = keyed.join(alike, ["area", "at"]).groupBy("report").agg(
        total(F.exists("active", within)).alias("there"), total(F.exists("registered", within)).alias("registrants"))

    # A college report is about those who dealt with the college at all.
    whole = records.groupBy("area", "mident").agg(F.count("*").alias("n")).join(limits.filter("of is null"), "area").select("report", "mident", "n")
    partly = (records.join(habits.filter("of is not null"), ["area", "applicant_id"]).groupBy("area", F.col("of").alias("at"), "mident", "active")
              .agg(F.count("*").alias("n")).join(keyed.filter("of is not null"), ["area", "at"]).filter(F.exists("active", within))
              .groupBy("report", "mident").agg(F.sum("n").alias("n")))
    by_school = stored(whole.union(partly), "report-schools")

    cells = events.filter("stage is not null").groupBy("area", "stage", "season", "college_name", "mcu_code").agg(F.count("*").alias("n"))
    staged = stored(cells.join(limits, "area").filter(within(F.col("season")) & (F.col("of").isNull() | (F.col("college_name") == F.col("of"))))
                    .groupBy("report", "of", "stage", "college_name", "mcu_code", F.col("season.app_cycle").alias("app_cycle"))
                    .agg(F.sum("n").alias("n")), "report-cells")
    item = lambda what, key: F.struct(F.lit(what).alias("what"), key.alias("key"))
    items = F.array(item("colleges", F.when(F.col("of").isNull(), F.col("college_name"))), item("programmes", F.col("mcu_code")), item("years", F.col("app_cycle")))
    counted = (staged.select("report", "stage", "n", F.explode(items).alias("item"))
               .select("report", F.concat_ws("_", "stage", "item.what").alias("section"), "item.key", "n")
               .unionByName(by_school.select("report", F.lit("schools").alias("section"), F.col("mident").alias("key"), "n"))
               .filter("key is not null").groupBy("report", "section", "key").agg(F.sum("n").alias("count")))
    order = Window.partitionBy("report", "section").orderBy(F.col("count").desc(), "key")
    yearly = F.endswith("section", F.lit("_years"))
    ranked = (attach_total(counted, "count", ["report", "section"], "total").withColumn("place", F.row_number().over(order))
              .filter(yearly | (F.col("place") <= k))
              .select("report", "section", F.when(~yearly, F.col("place")).alias("rank"), "key", "count", F.when(~yearly, share("count", "total")).alias("share")))
    labels = (smallest_titles(activity).select(F.lit("programmes").alias("kind"), F.col("mcu_code").alias("key"), F.col("mcu_title").alias("label"))
              .union(schools.select(F.lit("schools"), "mident", "school_name")))
    ranked = ranked.withColumn("kind", F.substring_index("section", "_", -1)).join(labels, ["kind", "key"], "left").drop("kind")

    cohort = limits.filter("of is null").join(members.groupBy("area").agg(F.count("*").alias("all")), "area").select("report", "all")
    of_schools = by_school.groupBy("report").agg(F.countDistinct("mident").alias("schools"), F.sum("n").alias("prospect_records"))
    applications = staged.filter("stage = 'app'").groupBy("report").agg(F.sum("n").alias("applications"))
    of_college = F.col("college").isNotNull()
    figures = F.array(*(F.struct(F.lit(name).alias("key"), F.coalesce(name, F.lit(0)).alias("count")) for name in AREA_HEADLINES))
    wanted = F.when(of_college, F.array(*map(F.lit, COLLEGE_HEADLINES))).otherwise(F.array(*map(F.lit, AREA_HEADLINES)))
    headline = (reports.join(people, "report", "left").join(cohort, "report", "left").join(of_schools, "report", "left").join(applications, "report", "left")
                .withColumn("prospects", F.when(of_college, F.col("there")).otherwise(F.col("all")))
                .select("report", wanted.alias("wanted"), F.explode(figures).alias("f")).filter(F.array_contains("wanted", F.col("f.key")))
                .select("report", F.lit("headline").alias("section"), "f.key", "f.count"))
    found = ranked.unionByName(headline, allowMissingColumns=True)
    return (join_on_keys(asked, reports, LIMITS).join(found, "report")
            .select("request_id", "section", F.col("rank").cast("int").alias("rank"), "key", "label", F.col("count").cast("bigint").alias("count"), "share"))


def reports_by_request(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All reports of the parameter table, each written to its own folder."""
    sections = requested_sections(*(read_table(spark, data_dir, t) for t in ("report_requests", "schools", "schooling", "activity")))
    path = out_dir or new_work_dir(spark, "reports-by-request")
    replace_table(sections, path, partition_by=["request_id"], one_file_per_key=True)
    return spark.read.schema(sections.schema).parquet(path).select(*sections.columns)


REPORTS_BY_REQUEST_SQL = """
with r as (select request_id, upper(area) as city, nullif(upper(college), '') as college, term, years from report_requests),
members as (select r.*, s.mident, s.school_name, g.applicant_id from r join schools s using (city)
            join (select distinct * from schooling) g on g.mident_code = s.mident),
ev as (select m.request_id, m.college, a.*,
              case when enrolment_stage = 'Application' then 'app' when enrolment_stage = 'Registration' and entry_level = '1' then 'reg' end as stage
       from (select distinct * from activity) a
       join (select distinct request_id, college, term as in_term, years, applicant_id from members) m using (applicant_id)
       where (in_term is null or term = in_term) and (years is null or list_contains(years, app_cycle)) and (college is null or college_name = college)),
rec as (select * from members m where college is null
        or exists (select 1 from ev where ev.request_id = m.request_id and ev.applicant_id = m.applicant_id)),
titles as (select mcu_code, min(mcu_title) as title from activity group by 1),
tops as (select request_id, 'schools' as section, mident as key, school_name as label, count(*) as count from rec group by 1, 3, 4
         union all select request_id, stage || '_colleges', college_name, null, count(*) from ev
                   where stage is not null and college is null and college_name is not null group by 1, 2, 3
         union all select request_id, stage || '_programmes', mcu_code, any_value(title), count(*) from ev join titles using (mcu_code)
                   where stage is not null group by 1, 2, 3),
ranked as (select *, cast(row_number() over (partition by request_id, section order by count desc, key) as integer) as rank,
                  count / sum(count) over (partition by request_id, section) as share from tops),
head as (select r.request_id, r.college, k.key,
           case k.key when 'schools' then (select count(distinct mident) from rec where rec.request_id = r.request_id)
                      when 'prospect_records' then (select count(*) from rec where rec.request_id = r.request_id)
                      when 'prospects' then (select count(distinct applicant_id) from rec where rec.request_id = r.request_id)
                      when 'applications' then (select count(*) from ev where ev.request_id = r.request_id and stage = 'app')
                      else (select count(distinct applicant_id) from ev where ev.request_id = r.request_id and stage = 'reg') end as count
         from r cross join (select unnest(['schools', 'prospect_records', 'prospects', 'applications', 'registrants']) as key) k)
select request_id, section, rank, key, cast(label as varchar) as label, count, share from ranked where rank <= 20
union all select request_id, stage || '_years', null, app_cycle, null, count(*), null from ev where stage is not null group by 1, 2, 4
union all select request_id, 'headline', null, key, null, count, null from head where college is null or key <> 'prospect_records'
"""
