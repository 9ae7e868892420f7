"""Language-model coding of open-ended comments, run on Spark executors.

A *model* is any picklable object with a ``complete(prompt, temperature)``
method returning :class:`Reply`.  It is shipped to the executors and each
partition makes one client (``model.open()``), so a cluster of N tasks keeps
at most N requests in flight; ``repartition(n)`` before the call bounds that
concurrency.  Model calls are side effects: every action on a lazy result
would repeat them, so callers store the result once and derive other tables
from the stored copy.

Two models ship with the package:

* :class:`HttpChatModel` - a client for an OpenAI-compatible chat endpoint
  (for example a model server on the local network);
* :class:`KeywordModel` - a deterministic rule-based coder that matches topic
  words in the comment.  It needs no server, so pipelines can be dry-run and
  tested; its codes say nothing about what a language model would answer.
"""

from __future__ import annotations

import json
import time
from dataclasses import dataclass
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ---------------------------------------------------------------------------
# Prompt templates (our own wording)
# ---------------------------------------------------------------------------

LABEL_TEMPLATE = (
    "You code open-ended survey comments.\n"
    "QUESTION: {question}\n"
    "TOPICS:\n{topics}\n"
    "COMMENT:\n{comment}\n"
    "Answer with a JSON object {{\"coding\": [...]}} listing the exact titles of every topic "
    "the comment raises; use an empty list when none applies."
)

PROPOSE_TEMPLATE = (
    "Read these survey comments and propose up to {max_topics} topics that cover them.\n"
    "QUESTION: {question}\n"
    "COMMENTS:\n{comments}\n"
    "Answer with a JSON object {{\"topics\": [{{\"title\": ..., \"description\": ...}}]}}; "
    "end the list with a topic titled N/A for comments that fit nowhere."
)

CONDENSE_TEMPLATE = (
    "Condense this topic list to at most {goal} distinct topics, merging overlaps.\n"
    "TOPICS:\n{topics}\n"
    "Answer with a JSON object {{\"topics\": [{{\"title\": ..., \"description\": ...}}]}}."
)

MERGE_TEMPLATE = (
    "Merge the new topics into the baseline list, keeping at most {goal} topics.\n"
    "BASELINE:\n{baseline}\n"
    "NEW:\n{topics}\n"
    "Answer with a JSON object {{\"topics\": [{{\"title\": ..., \"description\": ...}}]}}."
)


def format_topics(topics: list[dict]) -> str:
    """``- title: description`` lines."""
    return "\n".join(f"- {t.get('title', '')}: {t.get('description', '')}" for t in topics)


def topic_lines_column(title: F.Column, description: F.Column) -> F.Column:
    """The same ``- title: description`` line as a Spark expression."""
    return F.concat(F.lit("- "), title, F.lit(": "), F.coalesce(description, F.lit("")))


# ---------------------------------------------------------------------------
# Replies and models
# ---------------------------------------------------------------------------

@dataclass
class Reply:
    text: str | None
    prompt_tokens: int | None = None
    completion_tokens: int | None = None
    model: str | None = None


#: Statuses below 500 after which the same request may succeed: timeout, too many requests.
PASSING_ERRORS = (408, 429)


class HttpChatModel:
    """Client for an OpenAI-compatible ``/v1/chat/completions`` endpoint.

    A failed connection or a busy server counts as a missing reply, which may be
    asked for again.  A request that the server refuses stops the job.
    """

    def __init__(self, url: str, model: str, timeout_s: float = 120.0, json_schema: dict | None = None):
        self.url = url
        self.model = model
        self.timeout_s = timeout_s
        self.json_schema = json_schema

    def open(self) -> "HttpChatModel":
        return self

    def complete(self, prompt: str, temperature: float) -> Reply:
        import urllib.error
        import urllib.request
        request = {"model": self.model, "temperature": temperature,
                   "messages": [{"role": "user", "content": prompt}]}
        if self.json_schema is not None:
            # Ask the server to constrain the reply to this JSON schema.
            request["response_format"] = {"type": "json_schema",
                                          "json_schema": {"name": "reply", "schema": self.json_schema}}
        body = json.dumps(request).encode("utf-8")
        req = urllib.request.Request(self.url, data=body, headers={"Content-Type": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                data = json.loads(resp.read().decode("utf-8"))
        except urllib.error.HTTPError as e:
            if e.code < 500 and e.code not in PASSING_ERRORS:
                raise  # a wrong address, model name or key fails for every comment
            return Reply(None)
        except (OSError, ValueError):
            return Reply(None)
        usage = data.get("usage") or {}
        choices = data.get("choices") or [{}]
        text = (choices[0].get("message") or {}).get("content")
        return Reply(text, usage.get("prompt_tokens"), usage.get("completion_tokens"), data.get("model"))


# ---------------------------------------------------------------------------
# Reply checks (the same rules as the Spark-side log analysis)
# ---------------------------------------------------------------------------

def _refuse(constant: str):
    raise ValueError(f"{constant} isn't JSON")


_DECODER = json.JSONDecoder(parse_constant=_refuse)


def first_object(text: str | None):
    """The first JSON object in ``text`` (from its first ``{``), or None."""
    if text is None or not text.strip():
        return None
    i = text.find("{")
    if i < 0:
        return None
    try:
        obj, _ = _DECODER.raw_decode(text, i)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def codes_if_valid(text: str | None, titles: set[str]) -> list[str] | None:
    """The reply's codes when every one is a known title, else None."""
    obj = first_object(text)
    if obj is None:
        return None
    codes = [] if obj.get("coding") is None else obj["coding"]
    if not isinstance(codes, list) or not all(isinstance(c, str) for c in codes):
        return None
    return codes if all(c in titles for c in codes) else None


def topics_if_valid(text: str | None, goal: int | None = None) -> list[dict] | None:
    """Topic objects from a reply; None when missing or (with ``goal``)
    not between 1 and ``goal`` topics."""
    obj = first_object(text)
    if obj is None or not isinstance(obj.get("topics"), list):
        return None
    out = []
    for t in obj["topics"]:
        if isinstance(t, dict):
            out.append({"title": str(t.get("title", "")).strip(),
                        "description": str(t.get("description", "") or "").strip()})
        elif isinstance(t, str):
            out.append({"title": t.strip(), "description": ""})
    if goal is not None and not 1 <= len(out) <= goal:
        return None
    return out


# ---------------------------------------------------------------------------
# Spark operators
# ---------------------------------------------------------------------------

REPLY_SCHEMA = T.StructType([
    T.StructField("reply", T.StringType()),
    T.StructField("prompt_tokens", T.LongType()),
    T.StructField("completion_tokens", T.LongType()),
    T.StructField("model", T.StringType()),
])


def model_replies(prompts: DataFrame, model, prompt_col: str = "prompt", temperature: float = 0.2,
                  partitions: int | None = None) -> DataFrame:
    """Each prompt's reply, token counts and model name.

    Token counts missing from the reply default to the prompt's word count
    and 0.  ``partitions`` bounds how many calls run at once.
    """
    df = prompts.repartition(partitions) if partitions else prompts
    schema = T.StructType(df.schema.fields + REPLY_SCHEMA.fields)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = model.open()
        for pdf in batches:
            rows = []
            for p in pdf[prompt_col]:
                r = client.complete(p, temperature)
                rows.append((r.text,
                             r.prompt_tokens if r.prompt_tokens is not None else len(str(p).split()),
                             r.completion_tokens if r.completion_tokens is not None else 0,
                             r.model))
            out = pdf.copy()
            out["reply"] = [r[0] for r in rows]
            out["prompt_tokens"] = pd.array([r[1] for r in rows], dtype="Int64")
            out["completion_tokens"] = pd.array([r[2] for r in rows], dtype="Int64")
            out["model"] = [r[3] for r in rows]
            yield out

    return df.mapInPandas(run, schema)


LABEL_RESULT_SCHEMA = T.StructType([
    T.StructField("comment_id", T.LongType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("final_temperature", T.DoubleType()),
    T.StructField("duration_s", T.DoubleType()),
    T.StructField("model", T.StringType()),
    T.StructField("prompt_tokens", T.LongType()),
    T.StructField("completion_tokens", T.LongType()),
    T.StructField("codes", T.ArrayType(T.StringType())),
])


def label_comments(prompts: DataFrame, titles: list[str], model, max_retries: int = 5,
                   temperature: float = 0.28, temp_increase: float = 0.15,
                   max_temperature: float = 1.0, partitions: int | None = None) -> DataFrame:
    """Code each prompt's comment, retrying at a rising temperature.

    ``prompts`` has ``comment_id`` and ``prompt``.  An attempt fails on a
    missing or empty reply, bad JSON or a code that is not a title; the
    temperature rises after every failure (capped).  Token counts and model
    come from the successful attempt; a failed comment logs 0, 0 and ''.
    """
    df = prompts.select("comment_id", "prompt")
    if partitions:
        df = df.repartition(partitions)
    title_set = set(titles)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = model.open()
        for pdf in batches:
            out = []
            for cid, prompt in zip(pdf["comment_id"], pdf["prompt"]):
                temp, spent, result = temperature, 0.0, None
                for attempt in range(1, max_retries + 1):
                    t0 = time.monotonic()
                    reply = client.complete(prompt, temp)
                    spent += time.monotonic() - t0
                    codes = codes_if_valid(reply.text, title_set)
                    if codes is not None:
                        result = (int(cid), True, attempt, temp, spent, reply.model or "",
                                  int(reply.prompt_tokens or len(prompt.split())),
                                  int(reply.completion_tokens or 0), codes)
                        break
                    temp = min(max_temperature, round(temp + temp_increase, 10))
                if result is None:
                    result = (int(cid), False, max_retries, temp, spent, "", 0, 0, None)
                out.append(result)
            yield pd.DataFrame(out, columns=[f.name for f in LABEL_RESULT_SCHEMA.fields])

    return df.mapInPandas(run, LABEL_RESULT_SCHEMA)


TOPIC_STEP_SCHEMA = T.StructType([
    T.StructField("node", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("topics", T.ArrayType(T.StructType([
        T.StructField("title", T.StringType()), T.StructField("description", T.StringType())]))),
])


def propose_topics(batches: DataFrame, model, question: str = "", batch_topics_max: int = 8,
                   temperature: float = 0.2, max_retries: int = 3) -> DataFrame:
    """One topic proposal per comment batch (``batch_no``, ``text``); a batch
    that keeps failing yields an empty, unsuccessful step."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = model.open()
        for pdf in parts:
            out = []
            for b, text in zip(pdf["batch_no"], pdf["text"]):
                prompt = PROPOSE_TEMPLATE.format(max_topics=batch_topics_max, question=question, comments=text)
                topics = None
                for _ in range(max_retries):
                    topics = topics_if_valid(client.complete(prompt, temperature).text)
                    if topics is not None:
                        break
                out.append((int(b), f"batch {int(b)}", topics is not None, topics or []))
            yield pd.DataFrame(out, columns=["node", "source", "success", "topics"])

    return batches.select("batch_no", "text").mapInPandas(run, TOPIC_STEP_SCHEMA)


def merge_topic_lists(steps: DataFrame, model, topic_goal: int = 18, temperature: float = 0.2,
                      temp_increase: float = 0.1, max_temperature: float = 1.0) -> list[DataFrame]:
    """Merge topic lists pairwise in rounds (a tree reduce) until one remains.

    Each round groups neighbouring nodes (``node // 2``) and asks the model
    to merge each pair; a merge must give 1 to ``topic_goal`` topics and is
    retried hotter until the temperature passes the cap, after which both
    lists stay as one, each title once, for the next round to merge.  A group
    holds two topic lists, never the comments.  When the last list still holds more than
    ``topic_goal`` topics it is condensed once more (kept as it is if that
    fails).  Returns the steps of every round.
    """
    rounds = []
    current = steps.filter(F.size("topics") > 0).select("node", "topics")
    level = 0
    # The number of rounds is log2 of the number of batches: plan metadata.
    n = current.count()
    while n > 1:
        level += 1

        def merge(pdf: pd.DataFrame, level=level) -> pd.DataFrame:
            client = model.open()
            pdf = pdf.sort_values("node")
            lists = [list(t) for t in pdf["topics"]]
            baseline = [dict(x) for x in lists[0]]
            new = [dict(x) for y in lists[1:] for x in y]
            result, temp = None, temperature
            if new:
                prompt = MERGE_TEMPLATE.format(goal=topic_goal, baseline=format_topics(baseline),
                                               topics=format_topics(new))
                while temp <= max_temperature + 1e-9 and result is None:
                    result = topics_if_valid(client.complete(prompt, temp).text, topic_goal)
                    temp = round(temp + temp_increase, 10)
            ok = result is not None or not new
            merged = result if result is not None else list({t["title"]: t for t in new + baseline}.values())
            node = int(pdf["node"].iloc[0]) // 2
            return pd.DataFrame([(node, f"merge level {level} node {node}", ok, merged)],
                                columns=["node", "source", "success", "topics"])

        step = current.withColumn("_g", F.floor(F.col("node") / 2)).groupBy("_g").applyInPandas(
            lambda pdf: merge(pdf.drop(columns=["_g"])), TOPIC_STEP_SCHEMA)
        step = step.checkpoint()
        rounds.append(step)
        current = step.select("node", "topics")
        n = step.count()
    if current.filter(F.size("topics") > topic_goal).count() > 0:

        def condense(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            client = model.open()
            for pdf in batches:
                out = []
                for node, topics in zip(pdf["node"], pdf["topics"]):
                    listed = [dict(x) for x in topics]
                    result, temp = None, temperature
                    if len(listed) > topic_goal:
                        prompt = CONDENSE_TEMPLATE.format(goal=topic_goal, topics=format_topics(listed))
                        while temp <= max_temperature + 1e-9 and result is None:
                            result = topics_if_valid(client.complete(prompt, temp).text, topic_goal)
                            temp = round(temp + temp_increase, 10)
                    out.append((int(node), "condense final list", result is not None,
                                result if result is not None else listed))
                yield pd.DataFrame(out, columns=["node", "source", "success", "topics"])

        rounds.append(current.mapInPandas(condense, TOPIC_STEP_SCHEMA).checkpoint())
    return rounds
