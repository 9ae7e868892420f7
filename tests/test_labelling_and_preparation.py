"""Stored labelling rounds, reply rules, codes, corrections and odd files."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tallyho.operators import stats
from tallyho.plans.exports import wide_export
from tallyho.plans.intake import topic_lists
from tallyho.plans.labelling import label_comments_in_rounds
from tallyho.plans.preparation import coding_scheme, corrected, with_codes
from tallyho.sources.writers import read_delimited, write_delimited


def test_a_stopped_run_asks_about_no_finished_comment_again(spark, scratch_dir):
    # Replies made up for the test: comment n succeeds in round n % 4 + 1, except those divisible by 7.
    asked: list[tuple[int, int]] = []
    stop_at = [6]

    def ask(comments, number, temperature):
        ids = sorted(r[0] for r in comments.select("comment_id").collect())
        stop_at[0] -= 1
        if stop_at[0] == 0:
            raise ConnectionError("the model server went away")
        asked.extend((i, number) for i in ids)
        good = (F.col("comment_id") % 7 != 0) & (F.col("comment_id") % 4 + 1 == number)
        return comments.select("comment_id", F.when(good, '{"coding": ["Food"]}').alias("reply"))

    comments = spark.range(40).select(F.col("id").alias("comment_id"))
    run = lambda: label_comments_in_rounds(comments, ask, F.array(F.lit("Food")), f"{scratch_dir}/rounds", batch=12)
    with pytest.raises(ConnectionError):
        run()
    done = len(asked)
    assert 0 < done
    found = {(r["comment_id"], r["round"]): r["success"] for r in run().collect()}
    assert len(asked) == len(set(asked)) == len(found)
    want = {(i, k): i % 7 != 0 and k == i % 4 + 1 for i in range(40) for k in range(1, 6) if i % 7 == 0 or k <= i % 4 + 1}
    assert found == want
    asked.clear()
    assert run().count() == len(want) and not asked


def test_codes_follow_the_order_of_captions(spark):
    rows = [(i, f"caption {i * 37 % 500:03}" if i % 5 else None, ["b", "B", " b", "", "é"][i % 5]) for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, typed string, closed string")
    scheme = coding_scheme(df, ["typed", "closed"])
    codes = {c: {v: n for n, v in enumerate(sorted({r[i] for r in rows if r[i] and r[i].strip()}), 1)} for i, c in ((1, "typed"), (2, "closed"))}
    assert {r["id"]: (r["typed_code"], r["closed_code"]) for r in with_codes(df, ["typed", "closed"], scheme).collect()} == {
        i: (codes["typed"].get(t), codes["closed"].get(c)) for i, t, c in rows}


def test_the_latest_correction_counts(spark):
    df = spark.createDataFrame([(1, "a", "x"), (2, None, "y"), (3, "c", "z")], "resp_id int, p string, q string")
    # Corrections made up for the test: two at one time, one that removes, one that changes nothing, two that can't be applied.
    fixes = spark.createDataFrame([(1, 1, "p", "old", 5), (2, 1, "p", "new", 5), (3, 2, "q", None, 1), (4, 3, "p", "c", 1), (5, 9, "p", "n", 1), (6, 3, "r", "n", 1)],
                                  "correction_id int, resp_id int, column_name string, new_value string, entered_at int")
    once = corrected(df, fixes, "resp_id", ["p", "q"])
    assert sorted(map(tuple, once.collect())) == [(1, "new", "x", 1), (2, None, None, 1), (3, "c", "z", 0)]
    assert corrected(once.drop("changed"), fixes, "resp_id", ["p", "q"]).filter("changed > 0").count() == 0


def test_topic_files_are_complete_lists_of_one_kind(spark):
    # Files made up for the test.
    good = ['["a", " b\\n"]', "﻿" + json.dumps([{"title": "é", "description": None}, {"x": 1}]), "[]", ' [ "]" ] ']
    bad = ['["a"', '{"title": "a"}', '["a", {"title": "b"}]', '["a"] x', '["a"], ["b"]', "[1]", '["a", null]', "", "null"]
    rows = [(t, t.encode()) for t in good + bad] + [("latin", b'["\xe9"]'), ("none", None)]
    found = {r["path"]: r["n"] for r in topic_lists(spark.createDataFrame(rows, "path string, content binary")).select("path", F.size("topics").alias("n"), F.col("topics").isNull().alias("unusable")).filter("not unusable").collect()}
    assert found == dict(zip(good, [2, 2, 0, 1]))


def test_exports_are_stacked_by_column_name(spark):
    rows = [("a", 1, ["Name", "Age"]), ("a", 2, ["Response", None]), ("a", 3, ["x", "1"]), ("a", 4, [None]), ("b", 1, ["Age", "Town"]), ("b", 2, [None, None]), ("b", 3, ["2", ""])]
    wide = wide_export(spark.createDataFrame(rows, "path string, row_no int, cells array<string>"))
    assert wide.columns == ["path", "row_no", "age", "name", "town"]
    assert sorted(map(tuple, wide.collect())) == [("a", 3, "1", "x", None), ("a", 4, None, None, None), ("b", 3, "2", None, "")]


def test_equal_ratings_keep_their_bin_without_a_curve(spark):
    df = spark.createDataFrame([("a", 2.5), ("a", 2.5), ("b", 1.0), ("b", 2.5), ("c", 4.0)], "g string, v double")
    found = {(r["g"], r["bin"]): (r["count"], r["normal_height"] is None) for r in stats.histogram_by_group(df, "v", "g").collect()}
    assert found == {("a", 0): (2, True), ("b", 0): (1, False), ("b", 1): (1, False), ("c", 0): (1, True)}


def test_delimited_files_keep_microseconds(spark, scratch_dir):
    df = spark.sql("select timestamp_ntz '2024-02-03 04:05:06.123456' as t, timestamp '2024-02-03 04:05:06.000007' as u")
    write_delimited(df, f"{scratch_dir}/times")
    assert read_delimited(spark, f"{scratch_dir}/times", schema=df.schema).collect() == df.collect()
