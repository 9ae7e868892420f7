"""Column helpers on small hand-made rows, including awkward ones."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tallyho.functions import (
    base_from_label, base_label, completed_years, format_count, format_percent,
    label_after_hyphen, parse_date, parse_value, report_full_name, snake_name,
    split_options, stage_name, wrap_words,
)
from tallyho.operators.prep import auto_recode_columns, not_in, recode


def _one_col(spark, values, typ="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")


def _values(df, col="out"):
    return [r[col] for r in df.orderBy("i").collect()]


def test_split_options_keeps_comma_space_options(spark):
    df = _one_col(spark, ["Yes, often,Never", "A ,B,", "A,A", "", None, "  Art,Music "])
    got = _values(df.select("i", split_options("v").alias("out")))
    assert got == [["Yes, often", "Never"], ["A", "B"], ["A"], [], None, ["Art", "Music"]]


def test_parse_value_reads_typed_numbers(spark):
    df = _one_col(spark, ["1,234", "12.5%", "n/a", "20 hours", "", None, "about 50%", "1,200"])
    got = _values(df.select("i", parse_value("v").alias("out")))
    assert got == [1234.0, 0.125, None, 20.0, None, None, 0.5, 1200.0]


def test_format_percent_and_count(spark):
    df = _one_col(spark, [0.125, None, 12.345, 0.5], "double")
    pct = _values(df.select("i", format_percent("v").alias("out")))
    assert pct[0] == "12%" and pct[1] is None and pct[3] == "50%"
    assert _values(df.select("i", format_count(F.lit(1234567.0)).alias("out")))[0] == "1,234,567"


def test_base_label_round_trips(spark):
    df = spark.createDataFrame([(0, "North", 1234.4), (1, "South", 2.5)], "i int, v string, b double")
    out = df.select("i", base_label("v", "b").alias("label")).select(
        "i", "label", base_from_label("label").alias("out"))
    rows = out.orderBy("i").collect()
    assert rows[0]["label"] == "North (N = 1,234)" and rows[0]["out"] == 1234
    assert rows[1]["label"] == "South (N = 2)" and rows[1]["out"] == 2  # half to even


def test_parse_date_formats_and_bad_dates(spark):
    df = _one_col(spark, ["1999-03-04", "04/03/1999", "March 4, 1999", "2001-02-29", "2000-02-29", "4/3/1999",
                          "", "unknown", None, " 1999-03-04 ", "1999-3-4"])
    got = _values(df.select("i", parse_date("v").alias("out")))
    d = dt.date(1999, 3, 4)
    assert got == [d, d, d, None, dt.date(2000, 2, 29), None, None, None, None, d, None]


def test_completed_years_leap_day(spark):
    df = spark.createDataFrame(
        [(0, dt.date(2000, 2, 29), dt.datetime(2019, 2, 28, 12)),
         (1, dt.date(2000, 2, 29), dt.datetime(2019, 3, 1)),
         (2, dt.date(1990, 6, 15), dt.datetime(2020, 6, 15)),
         (3, None, dt.datetime(2020, 1, 1))], "i int, b date, t timestamp_ntz")
    assert _values(df.select("i", completed_years("b", "t").alias("out"))) == [18, 19, 30, None]


def test_label_after_hyphen(spark):
    df = _one_col(spark, ["Rate - Part - time", "No hyphen here", "Rate your agreement - Services",
                          "Tab -\tafter", "Line -\nbreak"])
    assert _values(df.select("i", label_after_hyphen("v").alias("out"))) == \
        ["time", "No hyphen here", "Services", "after", "Line -\nbreak"]


def _wrap_brute(text, width=30):
    lines = []
    for w in re.split(r"\s+", text.strip()):
        if not w:
            continue
        if lines and len(lines[-1]) + 1 + len(w) < width:
            lines[-1] += " " + w
        else:
            lines.append(w)
    return "\n".join(lines)


def test_wrap_words_matches_greedy_wrap(spark):
    texts = ["Rate your agreement - Services - Part - time students are well served",
             "a " * 40, "supercalifragilisticexpialidocious word", "", "exactly twenty-nine chars long",
             "tab\tand\nnewline  separated words that go on and on and on"]
    df = _one_col(spark, texts)
    assert _values(df.select("i", wrap_words("v").alias("out"))) == [_wrap_brute(t) for t in texts]


def test_not_in_keeps_nulls(spark):
    df = _one_col(spark, ["a", "b", None])
    assert _values(df.filter(not_in("v", ["a"])).select("i", F.col("v").alias("out"))) == ["b", None]
    assert _values(df.filter(not_in("v", ["a", None])).select("i", F.col("v").alias("out"))) == ["b"]


def test_recode_keeps_unmatched(spark):
    df = _one_col(spark, ["Agree", "Strongly agree", "Other", None])
    m = {"Agree": "Agree (any)", "Strongly agree": "Agree (any)"}
    assert _values(df.select("i", recode("v", m).alias("out"))) == ["Agree (any)", "Agree (any)", "Other", None]


def test_auto_recode_blank_is_missing(spark):
    df = _one_col(spark, ["pear", " ", "apple", "pear", None])
    rows = {(r["value"], r["code"]) for r in auto_recode_columns(df, ["v"]).collect()}
    assert rows == {("apple", 1), ("pear", 2)}


@pytest.mark.parametrize("raw,expected", [(" offer ", "Offer"), ("registration", "Registration"),
                                          ("Application", "Application")])
def test_stage_name(spark, raw, expected):
    assert spark.range(1).select(stage_name(F.lit(raw)).alias("s")).first()["s"] == expected


def test_snake_name_and_report_names(spark):
    df = _one_col(spark, ["Your Age", "Option A", "  Pick / one  "])
    assert _values(df.select("i", snake_name("v").alias("out"))) == ["your_age", "option_a", "pick_one"]
    paths = _one_col(spark, ["/x/Report - Ada Lovelace.xlsx", "/x/Report - .xlsx", "/x/Report - Ada.XLSX",
                             "/x/notes.txt"])
    assert _values(paths.select("i", report_full_name("v").alias("out"))) == ["Ada Lovelace", None, None, None]


def test_to_numeric_and_lookup_join(spark):
    from tallyho.functions import to_numeric
    from tallyho.operators.prep import lookup_join
    df = _one_col(spark, ["12", " 3.5 ", "n/a", None])
    assert _values(df.select("i", to_numeric("v").alias("out"))) == [12.0, 3.5, None, None]
    schools = spark.createDataFrame([("123456", "North High")], "mident string, school_name string")
    rec = spark.createDataFrame([(0, "123456"), (1, "999999")], "i int, mident_code string")
    got = _values(lookup_join(rec, schools, "mident_code", "mident").select("i", F.col("school_name").alias("out")))
    assert got == ["North High", None]


def test_set_where_row_shares_and_write_by_key(spark, scratch_dir):
    import os
    from tallyho.operators.prep import set_where
    from tallyho.operators.windows import row_shares
    from tallyho.sources.writers import append_table, write_by_key
    df = spark.createDataFrame([("a", "x", 1.0), ("a", "y", 3.0), ("b", "x", None)], "k string, c string, v double")
    fixed = set_where(df, "v", F.col("k") == "b", 2.0)
    assert sorted(tuple(r) for r in fixed.collect())[-1] == ("b", "x", 2.0)
    shares = {(r["k"], r["c"]): (r["pct"], r["n"]) for r in row_shares(df, ["k"], "v", total_name="n").collect()}
    assert shares[("a", "x")] == (0.25, 4.0) and shares[("b", "x")] == (None, 0.0)
    out = os.path.join(scratch_dir, "by_key")
    write_by_key(fixed, out, ["k"])
    assert sorted(n for n in os.listdir(out) if n.startswith("k=")) == ["k=a", "k=b"]
    log = os.path.join(scratch_dir, "log")
    append_table(df, log)
    append_table(df, log)
    assert spark.read.parquet(log).count() == 6
