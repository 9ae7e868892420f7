"""Approximate aggregates against their stated error bounds, and jobs whose
result is another job's result written and read back."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import rows_of_spark
from tallyho.functions import split_options
from tallyho.plans import admissions, survey
from tallyho.sources.tables import submissions


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_approx_distinct_applicants_within_five_percent(spark, data_root, where):
    d = f"{data_root}/{where}"
    exact = spark.read.parquet(f"{d}/activity.parquet").filter(F.col("college_name").isNotNull()) \
        .groupBy("college_name", "app_cycle").agg(F.countDistinct("applicant_id").alias("n"))
    est = admissions.approx_distinct_applicants(spark, d)
    joined = exact.join(est, ["college_name", "app_cycle"], "full").collect()
    assert joined
    for r in joined:
        assert r["n"] is not None and r["applicants"] is not None
        assert abs(r["applicants"] - r["n"]) <= 0.05 * r["n"]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_approx_quartiles_rank_error(spark, data_root, where):
    d = f"{data_root}/{where}"
    s = submissions(spark, d).filter(F.col("q22").isNotNull() & F.col("instructor_type").isNotNull())
    values = {}
    for r in s.select("instructor_type", "q22").collect():
        values.setdefault(r["instructor_type"], []).append(r["q22"])
    for r in survey.approx_rating_quantiles(spark, d).collect():
        vals = sorted(values[r["instructor_type"]])
        n = len(vals)
        assert r["n"] == n
        for col, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            v = r[col]
            assert v in vals
            below = vals.index(v)                 # values smaller than v
            upto = n - vals[::-1].index(v)        # values up to and including v
            assert below / n - 0.01 <= p <= upto / n + 0.01


def test_coding_type_matches_brute_force(spark, small_dir):
    r = spark.read.parquet(f"{small_dir}/responses.parquet")
    cols = ["q1", "q2", "q3"] + survey.BATTERY_ITEMS
    sizes = r.select(*[F.size(split_options(c)).alias(c) for c in cols]).collect()
    got = {x["question"]: (x["coding_type"], x["max_options"]) for x in survey.coding_type(spark, small_dir).collect()}
    for c in cols:
        m = max([row[c] for row in sizes if row[c] is not None and row[c] >= 0] or [0])
        assert got[c] == ("Multiple-response" if m >= 2 else "Single-response", m)


def test_frequency_export_equals_frequencies(spark, small_dir, scratch_dir):
    out = survey.survey_frequency_export(spark, small_dir, out_dir=f"{scratch_dir}/freq")
    a = sorted(rows_of_spark(out), key=repr)
    b = sorted(rows_of_spark(survey.freq_all_questions(spark, small_dir)), key=repr)
    assert a == b
    import os
    assert all(name.startswith("question=") for name in os.listdir(f"{scratch_dir}/freq") if not name.startswith(("_", ".")))
