"""Comment numbering, reply parsing, the labelling retry loop and the
label-log merge, against brute-force Python versions and hand-worked cases."""

from __future__ import annotations

import json
import re
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tallyho.operators import models
from tallyho.operators.windows import batch_rows, fill_down, number_rows, take_until_blank
from tallyho.plans import comments

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _first_object_status(reply):
    """Brute-force reading of a reply: status and codes."""
    if reply is None or not reply.strip():
        return "no_reply", None
    i = reply.find("{")
    if i < 0:
        return "bad_json", None
    try:
        obj, _ = json.JSONDecoder().raw_decode(reply, i)
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None
    return "ok", [str(c) for c in obj.get("coding", [])]


@pytest.mark.parametrize("where", ["small", "odd"])
def test_parse_replies_matches_json_decoder(spark, small_dir, odd_dir, where):
    data_dir = small_dir if where == "small" else odd_dir
    raw = spark.read.parquet(f"{data_dir}/replies.parquet").dropDuplicates(["comment_id", "attempt"])
    expected = {(r["comment_id"], r["attempt"]): _first_object_status(r["reply"]) for r in raw.collect()}
    got = {(r["comment_id"], r["attempt"]): (r["status"], r["codes"])
           for r in comments.parse_replies(spark, data_dir).collect()}
    assert got == expected


class ScriptedModel:
    """Replies from a fixed script per comment, in order (made up for the test)."""

    name = "scripted"

    def __init__(self, script):
        self.script = script

    def open(self):
        self.calls = {}
        return self

    def complete(self, prompt, temperature):
        key = prompt.rsplit("COMMENT:\n", 1)[1].split("\n", 1)[0]
        i = self.calls.get(key, 0)
        self.calls[key] = i + 1
        replies = self.script[key]
        return models.Reply(replies[min(i, len(replies) - 1)], 10, 3, self.name)


class WordModel:
    """Codes a comment with the topics whose first word it holds, and makes topics of
    the words or topics that a prompt lists (made up for the test)."""

    def __init__(self, merges=True):
        self.merges = merges

    def open(self):
        return self

    def complete(self, prompt, temperature):
        listed = re.findall(r"^- ([^:\n]*):", prompt, re.M)
        if "COMMENT:\n" in prompt:
            comment = prompt.rsplit("COMMENT:\n", 1)[1].lower()
            return models.Reply(json.dumps({"coding": [t for t in listed if t.split()[0].lower() in comment]}), model="words")
        if "BASELINE:\n" in prompt and not self.merges:
            return models.Reply(None)
        goal = int(re.search(r"(?:at most|up to) (\d+)", prompt)[1])
        names = listed or re.findall(r"[a-z]{5,}", prompt.split("COMMENTS:\n", 1)[1])
        return models.Reply(json.dumps({"topics": list(dict.fromkeys(names))[:goal]}))


def test_label_comments_retry_cases(spark):
    script = {
        "c1": ['Sure: {"coding":["Food","Parking"]} done'],
        "c2": ['{"coding":[]}'],
        "c3": ['{"coding":["food"]}', '{"coding":["Food"]}'],
        "c4": [""] * 5,
        "c5": ["{}"],
    }
    topics = spark.createDataFrame([("Food", "Meals"), ("Parking", None)], "title string, description string")
    cmts = spark.createDataFrame([(i + 1, "Q30", k) for i, k in enumerate(script)],
                                 "comment_id long, question string, text string")
    prompts = comments.label_prompts(cmts, topics)
    out = {r["comment_id"]: r for r in
           models.label_comments(prompts, ["Food", "Parking"], ScriptedModel(script)).collect()}
    assert (out[1]["success"], out[1]["attempts"], out[1]["final_temperature"], out[1]["codes"]) == \
        (True, 1, pytest.approx(0.28), ["Food", "Parking"])
    assert (out[2]["success"], out[2]["attempts"], out[2]["codes"]) == (True, 1, [])
    assert (out[3]["success"], out[3]["attempts"], out[3]["final_temperature"]) == (True, 2, pytest.approx(0.43))
    assert (out[4]["success"], out[4]["attempts"], out[4]["final_temperature"], out[4]["model"],
            out[4]["prompt_tokens"]) == (False, 5, pytest.approx(1.0), "", 0)
    assert (out[5]["success"], out[5]["codes"]) == (True, [])


def test_label_log_merge_replaces_and_rerun_changes_nothing(spark, scratch_dir):
    schema = ("comment_id long, success boolean, attempts int, final_temperature double, duration_s double, "
              "model string, prompt_tokens long, completion_tokens long, code_count int")
    first = spark.createDataFrame([(1, False, 5, 1.0, 2.0, "", 0, 0, 0), (2, True, 1, 0.28, 1.0, "m", 5, 2, 1)],
                                  schema)
    second = spark.createDataFrame([(1, True, 2, 0.43, 3.0, "m", 6, 3, 2)], schema)
    store = f"{scratch_dir}/label-log"
    comments.merge_label_log(store, first, run=1)
    comments.merge_label_log(store, second, run=2)
    once = sorted(tuple(r) for r in comments.read_label_log(spark, store).collect())
    comments.merge_label_log(store, second, run=2)
    assert sorted(tuple(r) for r in comments.read_label_log(spark, store).collect()) == once
    assert once == [(1, True, 2, 0.43, 3.0, "m", 6, 3, 2), (2, True, 1, 0.28, 1.0, "m", 5, 2, 1)]


def test_number_rows_matches_sorted_positions(spark):
    ids = [7, 3, 100, 55, 56, 1, 999, 42, 8, 9, 10, 500, 501, 2, 77]
    df = spark.createDataFrame([(i, "A" if i % 3 else "B") for i in ids], "id long, g string")
    out = number_rows(number_rows(df, ["id"], name="n", slices=4), ["id"], by=["g"], name="ng", slices=3)
    got = {r["id"]: (r["n"], r["ng"]) for r in out.collect()}
    order = sorted(ids)
    for g in "AB":
        members = [i for i in order if ("A" if i % 3 else "B") == g]
        for pos, i in enumerate(members, start=1):
            assert got[i] == (order.index(i) + 1, pos)


def test_batch_rows_cuts_consecutive_batches(spark):
    df = spark.createDataFrame([(i, f"t{i}") for i in range(1, 8)], "case long, text string")
    rows = batch_rows(df, "case", "text", 3).orderBy("batch_no").collect()
    assert [(r["batch_no"], r["first_case"], r["last_case"], r["n"], r["text"]) for r in rows] == [
        (1, 1, 3, 3, "t1\nt2\nt3"), (2, 4, 6, 3, "t4\nt5\nt6"), (3, 7, 7, 1, "t7")]


def test_fill_down_and_take_until_blank(spark):
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate([None, "a", None, "b", None], start=1)],
                               "path string, row_no int, k string")
    got = [r["k"] for r in fill_down(df, ["k"], ["path"], "row_no").orderBy("row_no").collect()]
    assert got == [None, "a", "a", "b", "b"]
    keys = spark.createDataFrame([("f", i, v) for i, v in enumerate(["c1", "c2", "", "c3"], start=1)],
                                 "path string, row_no int, k string")
    kept = [r["k"] for r in take_until_blank(keys, F.col("k"), ["path"], "row_no").orderBy("row_no").collect()]
    assert kept == ["c1", "c2"]


def test_code_comments_with_rule_model(spark, small_dir, scratch_dir):
    log = comments.code_comments(spark, small_dir, WordModel(), out_dir=f"{scratch_dir}/coding")
    titles = {r["title"] for r in comments.load_topics(spark, small_dir).collect()}
    n_comments = spark.read.parquet(f"{small_dir}/comments.parquet").count()
    rows = log.collect()
    assert len(rows) == n_comments
    for r in rows:
        assert r["success"] and set(r["codes"]) <= titles and r["code_count"] == len(r["codes"])
    coded = comments.read_coded_rows(spark, f"{scratch_dir}/coding/coded_rows")
    assert coded.count() == sum(max(1, len(r["codes"])) for r in rows)


def test_discover_topics_logs_every_step(spark, small_dir):
    log = comments.discover_topics(spark, small_dir, WordModel(), size=40, topic_goal=6).collect()
    steps = {r["step"] for r in log}
    final = [r for r in log if r["step"] == max(steps)]
    assert 0 in steps and final and all(r["title"] for r in final if r["success"])
    assert len({r["source"] for r in log if r["step"] == 0}) == \
        -(-spark.read.parquet(f"{small_dir}/comments.parquet").count() // 40)


def test_code_comments_resumes_where_it_stopped(spark, scratch_dir, tmp_path):
    import os
    # Made-up comments and topic frame in a small table folder of their own.
    data = str(tmp_path / "tables")
    os.makedirs(data)
    spark.createDataFrame([(1, 10, "Q30", "c1"), (2, 11, "Q30", "c2"), (3, 12, "Q31", "c3")],
                          "comment_id long, resp_id long, question string, text string") \
        .write.parquet(f"{data}/comments.parquet")
    spark.createDataFrame([("Food", "Meals"), ("Parking", None)], "title string, description string") \
        .write.parquet(f"{data}/topics.parquet")
    out = f"{scratch_dir}/coding"
    first = ScriptedModel({"c1": ['{"coding": ["Food"]}'], "c2": ["oops"], "c3": ['{"coding": []}']})
    first.name = "run-one"
    log1 = {r["comment_id"]: (r["success"], r["model"]) for r in comments.code_comments(
        spark, data, model=first, out_dir=out).collect()}
    assert log1 == {1: (True, "run-one"), 2: (False, ""), 3: (True, "run-one")}
    second = ScriptedModel({"c1": ['{"coding": ["Parking"]}'], "c2": ['{"coding": ["Parking"]}'],
                            "c3": ['{"coding": ["Parking"]}']})
    second.name = "run-two"
    log2 = {r["comment_id"]: (r["success"], r["model"], list(r["codes"])) for r in comments.code_comments(
        spark, data, model=second, out_dir=out).collect()}
    assert log2 == {1: (True, "run-one", ["Food"]), 2: (True, "run-two", ["Parking"]), 3: (True, "run-one", [])}
    coded = sorted((r["comment_id"], r["code"]) for r in comments.read_coded_rows(spark, f"{out}/coded_rows").collect())
    assert coded == [(1, "Food"), (2, "Parking"), (3, "")]


def test_prompts_filled_in_spark_equal_python_formatting(spark):
    rows = [("Q30", "Parking is {never} free", "- Food: Meals\n- Parking: "), ("Q31", "", "")]
    df = spark.createDataFrame(rows, "question string, comment string, topics string")
    for template in (models.LABEL_TEMPLATE, models.MERGE_TEMPLATE):
        names = ["question", "topics", "comment"] if template is models.LABEL_TEMPLATE else ["goal", "baseline", "topics"]
        cols = {n: F.col(c) for n, c in zip(names, ["question", "comment", "topics"])}
        got = [r["p"] for r in df.select(comments.fill_template(template, **cols).alias("p")).collect()]
        want = [template.format(**{n: v for n, v in zip(names, row)}) for row in rows]
        assert got == want


def test_discover_topics_condenses_an_oversized_final_list(spark, small_dir):
    log = comments.discover_topics(spark, small_dir, WordModel(), size=10000, topic_goal=3, batch_topics_max=8).collect()
    last = max(r["step"] for r in log)
    final = [r for r in log if r["step"] == last]
    assert {r["source"] for r in final} == {"condense final list"}
    assert all(r["success"] for r in final) and len(final) <= 3


def test_a_failed_merge_keeps_both_lists(spark):
    # Topic lists made up for the test.
    steps = spark.createDataFrame([(i, f"batch {i}", True, [(f"T{i}", ""), ("Shared", "")]) for i in range(5)], models.TOPIC_STEP_SCHEMA)
    last = models.merge_topic_lists(steps, WordModel(merges=False), topic_goal=18)[-1].collect()
    assert len(last) == 1 and sorted(t["title"] for t in last[0]["topics"]) == ["Shared", "T0", "T1", "T2", "T3", "T4"]


def test_chat_client_request_body(monkeypatch):
    import io
    import urllib.request
    sent = {}

    class FakeResponse(io.BytesIO):
        def __enter__(self):
            return self

        def __exit__(self, *a):
            return False

    def fake_urlopen(req, timeout):
        sent["body"] = json.loads(req.data.decode("utf-8"))
        # A made-up server reply for the test.
        return FakeResponse(json.dumps({"model": "m1", "usage": {"prompt_tokens": 7, "completion_tokens": 2},
                                        "choices": [{"message": {"content": '{"coding": []}'}}]}).encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    client = models.HttpChatModel("http://model.invalid/v1/chat/completions", "m1",
                                  json_schema={"type": "object"}).open()
    reply = client.complete("hi", 0.28)
    assert (reply.text, reply.prompt_tokens, reply.completion_tokens, reply.model) == ('{"coding": []}', 7, 2, "m1")
    assert sent["body"]["temperature"] == 0.28 and sent["body"]["response_format"]["type"] == "json_schema"
