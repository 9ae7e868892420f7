"""Comment jobs over ``comments``, ``topics`` and the model-reply log ``replies``.

Open-ended answers are numbered, cut into prompt batches, coded against a
topic frame by a language model and audited.  The log-analysis jobs
(``parse_replies`` ... ``upsert_label_log``) read the stored reply log; the
model jobs (``model_replies``, ``code_comments``, ``discover_topics``) call
the model they are given on the executors.

Scale: everything is keyed by ``comment_id``.  A comment has a handful of
logged attempts, so per-comment groups stay small however large the log
grows; the topic frame is a small fixed table that rides along as one
array or one string (a scalar subquery), never as a join of the big side.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyho.functions.text import trim_ws
from tallyho.operators import coding, models
from tallyho.operators.scans import in_slices, row_number
from tallyho.operators.windows import batch_rows, number_rows as number_in_order
from tallyho.session import materialize
from tallyho.sources.tables import read_table
from tallyho.sources.writers import read_delimited, replace_table, write_json, write_under_one_header

BATCH_SIZE = 80

COMMENT_LIST_SCHEMA = T.StructType([
    T.StructField("case", T.LongType()),
    T.StructField("comment_id", T.LongType()),
    T.StructField("question", T.StringType()),
    T.StructField("text", T.StringType()),
])

LABEL_LOG_COLUMNS = ["comment_id", "success", "attempts", "final_temperature", "duration_s",
                     "model", "prompt_tokens", "completion_tokens", "code_count"]


# ---------------------------------------------------------------------------
# Building blocks
# ---------------------------------------------------------------------------

def numbered_comments(comments: DataFrame) -> DataFrame:
    """``(case, comment_id, question, text)``: 1-based case numbers in
    ``comment_id`` order; a NULL text becomes ``''`` while ``'NA'`` and
    blank answers stay as written."""
    df = comments.select("comment_id", "question", F.coalesce("text", F.lit("")).alias("text"))
    return number_in_order(df, ["comment_id"], name="case").select("case", "comment_id", "question", "text")


def clean_topics(topics: DataFrame) -> DataFrame:
    """The coding frame with titles and descriptions trimmed and an absent
    description turned into ``''``; titles stay case-sensitive."""
    return topics.select(trim_ws("title").alias("title"),
                         F.coalesce(trim_ws("description"), F.lit("")).alias("description"))


def topic_list_text(topics: DataFrame) -> Column:
    """The frame as ``- title: description`` lines in title order, as one
    string (a scalar subquery over the small frame)."""
    t = clean_topics(topics)
    lines = F.array_sort(F.collect_list(F.struct("title", "description")))
    return t.agg(F.array_join(F.transform(lines, lambda s: models.topic_lines_column(
        s["title"], s["description"])), "\n")).scalar()


def fill_template(template: str, **values: Column | str) -> Column:
    """Fill a ``str.format``-style template with Columns, as one Spark
    ``concat`` (doubled braces are literal braces).  Every placeholder must
    be given; plain strings are used as literals."""
    parts: list[Column] = []
    for literal, field, _spec, _conv in string.Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if field is not None:
            v = values[field]
            parts.append(F.lit(v) if isinstance(v, str) else F.coalesce(v.cast("string"), F.lit("")))
    return F.concat(*parts)


def label_prompts(comments: DataFrame, topics: DataFrame) -> DataFrame:
    """``(comment_id, question, prompt)``: the labelling prompt of each comment."""
    frame = topic_list_text(topics)
    df = comments.select("comment_id", "question", F.coalesce("text", F.lit("")).alias("text"))
    return df.select("comment_id", "question", fill_template(
        models.LABEL_TEMPLATE, question=F.col("question"), topics=frame,
        comment=F.col("text")).alias("prompt"))


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return coding.validated_replies(read_table(spark, data_dir, "replies"),
                                    read_table(spark, data_dir, "topics"))


# ---------------------------------------------------------------------------
# Numbering and loading
# ---------------------------------------------------------------------------

def number_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case numbers of comments in ``comment_id`` order, overall and per question.

    The comments are cut into ranges once, for both numbers, so no single task
    sees the whole table or a whole question.
    """
    c = read_table(spark, data_dir, "comments").select("comment_id", "question")
    sliced = in_slices(c, ["comment_id"])
    both = row_number(row_number(sliced, ["comment_id"], "case_no"), ["comment_id"], "case_in_question", by=["question"])
    return both.select("comment_id", "question", "case_no", "case_in_question")


NUMBER_ROWS_SQL = """
select comment_id, question,
       row_number() over (order by comment_id) as case_no,
       row_number() over (partition by question order by comment_id) as case_in_question
from comments
"""


def load_comments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The comments as a numbered list, saved as UTF-8 JSON and read back.

    A later run (or another tool) reloads the saved list with
    :func:`read_comment_list` instead of repeating the numbering.
    """
    from tallyho.session import new_work_dir
    listed = numbered_comments(read_table(spark, data_dir, "comments"))
    path = out_dir or new_work_dir(spark, "comment-list")
    write_json(listed, path)
    return read_comment_list(spark, path)


def read_comment_list(spark: SparkSession, path: str) -> DataFrame:
    """A comment list saved by :func:`load_comments`."""
    return spark.read.schema(COMMENT_LIST_SCHEMA).option("encoding", "UTF-8").json(path)


LOAD_COMMENTS_SQL = """
select row_number() over (order by comment_id) as "case", comment_id, question,
       coalesce(text, '') as text
from comments
"""


def load_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coding frame, trimmed, with absent descriptions as ``''``."""
    return clean_topics(read_table(spark, data_dir, "topics"))


LOAD_TOPICS_SQL = """
select regexp_replace(title, '^\\s+|\\s+$', '', 'g') as title,
       coalesce(regexp_replace(description, '^\\s+|\\s+$', '', 'g'), '') as description
from topics
"""


def batch_comments(spark: SparkSession, data_dir: str, size: int = BATCH_SIZE) -> DataFrame:
    """Consecutive batches of ``size`` numbered comments joined by newlines.

    Each batch holds at most ``size`` comments, so collecting its texts
    into one row is bounded.
    """
    listed = numbered_comments(read_table(spark, data_dir, "comments"))
    return batch_rows(listed, "case", "text", size)


BATCH_COMMENTS_SQL = """
with c as (select row_number() over (order by comment_id) as "case", coalesce(text, '') as text
           from comments)
select cast(floor(("case" - 1) / 80) + 1 as bigint) as batch_no, min("case") as first_case,
       max("case") as last_case, cast(count(*) as integer) as n,
       string_agg(text, chr(10) order by "case") as text
from c group by 1
"""


# ---------------------------------------------------------------------------
# Reply-log analysis
# ---------------------------------------------------------------------------

def parse_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and code list of every logged attempt (repeated log rows once)."""
    parsed = coding.parse_replies(read_table(spark, data_dir, "replies"))
    return parsed.select("comment_id", "attempt", "status", "codes")


def validate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each parsed attempt names only known topic titles."""
    return _validated(spark, data_dir).select("comment_id", "attempt", "valid", "unknown")


def coded_rows_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return coding.coded_rows(_validated(spark, data_dir), read_table(spark, data_dir, "comments"))


def coded_rows(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """One row per code of each successfully coded comment.

    The rows are appended to a folder of delimited files that holds the
    header once.
    """
    from tallyho.session import new_work_dir
    rows = materialize(coded_rows_table(spark, data_dir))
    write_under_one_header(rows, out_path or new_work_dir(spark, "coded-rows"))
    return rows


def read_coded_rows(spark: SparkSession, path: str) -> DataFrame:
    """Coded rows appended by :func:`coded_rows`."""
    schema = T.StructType([T.StructField("comment_id", T.LongType()),
                           T.StructField("comment", T.StringType()),
                           T.StructField("code", T.StringType())])
    return read_delimited(spark, path, header=False, schema=schema)


def label_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per comment the model attempted."""
    return coding.label_log(_validated(spark, data_dir)).select(*LABEL_LOG_COLUMNS)


def labelling_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far a labelling run is, per question, and how long the rest will take
    at the mean time of the comments coded so far."""
    log = coding.label_log(_validated(spark, data_dir)).select("comment_id", "success", "duration_s")
    found = read_table(spark, data_dir, "comments").select("comment_id", "question").join(log, "comment_id", "left")
    counts = found.groupBy("question").agg(
        F.count(F.lit(1)).alias("comments"), F.count_if("success").alias("coded"),
        F.count_if(~F.col("success")).alias("failed"), F.count_if(F.col("success").isNull()).alias("untried"),
        F.avg(F.when(F.col("success"), F.col("duration_s"))).alias("mean_seconds"))
    return counts.select("question", "comments", "coded", "failed", "untried",
                         ((F.col("coded") + F.col("failed")) / F.col("comments")).alias("processed"),
                         "mean_seconds", (F.col("untried") * F.col("mean_seconds")).alias("seconds_left"))


def resume_labeling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments a restarted labelling run still has to code.

    Already coded comments are removed with an anti join on ``comment_id``
    (a shuffle on the key, no id list on the driver).
    """
    return coding.remaining_comments(read_table(spark, data_dir, "comments"), _validated(spark, data_dir))


def merge_label_log(store: str, updates: DataFrame, run: int) -> None:
    """Merge one run's label log into the stored log at ``store``.

    The store is append-only and partitioned by ``run``: a merge writes the
    run's rows into its own partition, replacing only that partition, so
    rerunning the same run changes nothing and earlier runs are untouched.
    :func:`read_label_log` keeps, per ``comment_id``, the row of the newest
    run, which is the keyed merge.  Writing costs the size of the update,
    not of the stored log.
    """
    rows = updates.select(*LABEL_LOG_COLUMNS).withColumn("run", F.lit(int(run)))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run").parquet(store))


def read_label_log(spark: SparkSession, store: str) -> DataFrame:
    """The merged label log: per ``comment_id`` the row of the newest run
    (one aggregate keyed by comment, so no comment's history meets another's)."""
    stored = spark.read.parquet(store)
    newest = stored.groupBy("comment_id").agg(
        F.max_by(F.struct(*LABEL_LOG_COLUMNS[1:]), "run").alias("_row"))
    return newest.select("comment_id", *[F.col(f"_row.{c}").alias(c) for c in LABEL_LOG_COLUMNS[1:]])


def upsert_label_log(spark: SparkSession, updates: DataFrame, store: str, run: int) -> DataFrame:
    """Merge ``updates`` as run ``run`` and return the merged stored log."""
    merge_label_log(store, updates, run)
    return read_label_log(spark, store)


# DuckDB: the reply's first JSON object.  Coding replies are flat objects
# (a string array under one key), so the object ends at the first closing
# brace after its opening one.
PARSED_SQL = """
with r as (select distinct on (comment_id, attempt) * from replies),
b as (select *, regexp_extract(substr(reply, strpos(reply, '{')), '^\\{[^{}]*\\}') as obj from r),
p as (
  select comment_id, attempt, temperature, duration_s, model, prompt_tokens, completion_tokens,
         case when reply is null or regexp_replace(reply, '^\\s+|\\s+$', '', 'g') = '' then 'no_reply'
              when strpos(reply, '{') > 0 and obj <> '' and json_valid(obj) then 'ok'
              else 'bad_json' end as status,
         obj
  from b),
q as (select * exclude (obj),
        case when status = 'ok' then coalesce(cast(json_extract_string(obj, '$.coding[*]') as varchar[]),
                                               []::varchar[]) end as codes
      from p),
t as (select list(regexp_replace(title, '^\\s+|\\s+$', '', 'g')) as titles from topics),
v as (select q.*, case when status = 'ok' then list_filter(codes, lambda c: not list_contains(titles, c)) end
             as unknown from q, t),
validated as (select *, coalesce(status = 'ok' and len(unknown) = 0, false) as valid from v)
"""

PARSE_REPLIES_SQL = PARSED_SQL + "select comment_id, attempt, status, codes from validated"

VALIDATE_CODES_SQL = PARSED_SQL + "select comment_id, attempt, valid, unknown from validated"

CODED_ROWS_SQL = PARSED_SQL + """,
win as (select comment_id, arg_min(codes, attempt) as codes from validated where valid group by 1)
select w.comment_id, c.text as comment, coalesce(u.code, '') as code
from win w left join comments c on c.comment_id = w.comment_id
left join lateral (select unnest(w.codes) as code) u on true
"""

LABEL_LOG_SQL = PARSED_SQL + """,
g as (select comment_id, min(attempt) filter (where valid) as fv, count(*) as n,
             arg_max(temperature, attempt) as last_temp from validated group by 1),
w as (select v.* from validated v join g on g.comment_id = v.comment_id and v.attempt = g.fv)
select g.comment_id, g.fv is not null as success,
       cast(coalesce(g.fv, g.n) as integer) as attempts,
       case when g.fv is not null then w.temperature else least(g.last_temp + 0.15, 1.0) end
         as final_temperature,
       (select sum(v.duration_s) from validated v where v.comment_id = g.comment_id
          and (g.fv is null or v.attempt <= g.fv)) as duration_s,
       coalesce(w.model, '') as model,
       cast(coalesce(w.prompt_tokens, 0) as bigint) as prompt_tokens,
       cast(coalesce(w.completion_tokens, 0) as bigint) as completion_tokens,
       cast(coalesce(len(w.codes), 0) as integer) as code_count
from g left join w on w.comment_id = g.comment_id
"""

LABELLING_PROGRESS_SQL = f"""
with l as ({LABEL_LOG_SQL}),
c as (select question, count(*) as comments, count(*) filter (success) as coded, count(*) filter (not success) as failed,
             count(*) filter (success is null) as untried, avg(duration_s) filter (success) as mean_seconds
      from comments left join l using (comment_id) group by 1)
select *, (coded + failed) / comments as processed, untried * mean_seconds as seconds_left from c
"""

RESUME_LABELING_SQL = PARSED_SQL + """
select c.comment_id, c.text,
       cast((select count(distinct v.attempt) from validated v where v.comment_id = c.comment_id)
            as integer) as attempts_so_far
from comments c
where not exists (select 1 from validated v where v.comment_id = c.comment_id and v.valid)
"""


# ---------------------------------------------------------------------------
# Tabulating the coded topics
# ---------------------------------------------------------------------------

def coded_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(comment_id, resp_id, question, topics)``: each successfully coded
    comment with the distinct topics of its first valid attempt (possibly
    none)."""
    win = coding.first_success(_validated(spark, data_dir)) \
        .select("comment_id", F.array_distinct("codes").alias("topics"))
    c = read_table(spark, data_dir, "comments").select("comment_id", "resp_id", "question")
    return win.join(c, "comment_id", "inner").select("comment_id", "resp_id", "question", "topics")


def topic_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many coded comments of each question raise each topic.

    ``comments``: coded comments of the question naming the topic (each
    comment once however often it repeats the code); ``coded_comments``:
    all coded comments of the question, those with no topic included;
    ``pct`` = comments / coded_comments, so shares may sum past 1.  One
    aggregate: each comment's topics plus a NULL total marker are exploded
    and counted together.
    """
    t = coded_topics(spark, data_dir)
    marked = t.select("question", F.explode(F.concat("topics", F.array(F.lit(None).cast("string")))).alias("topic"))
    agg = marked.groupBy("question", "topic").agg(F.count(F.lit(1)).alias("comments"))
    per_q = Window.partitionBy("question")
    total = F.max(F.when(F.col("topic").isNull(), F.col("comments"))).over(per_q)
    out = agg.withColumn("coded_comments", total).filter(F.col("topic").isNotNull())
    return out.select("question", "topic", F.col("comments").cast("bigint"),
                      F.col("coded_comments").cast("bigint"),
                      (F.col("comments") / F.col("coded_comments")).alias("pct"))


TOPIC_FREQUENCIES_SQL = PARSED_SQL + """,
win as (select comment_id, list_distinct(arg_min(codes, attempt)) as topics from validated where valid group by 1),
ct as (select w.comment_id, c.question, w.topics from win w join comments c using (comment_id)),
n as (select question, count(*) as coded_comments from ct group by 1),
f as (select question, topic, count(*) as comments from (select question, unnest(topics) as topic from ct) group by 1, 2)
select f.question, f.topic, f.comments, n.coded_comments, f.comments / n.coded_comments as pct
from f join n using (question)
"""


def topic_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campus by topic of the coded comments, per question.

    Rows are the submitting campus (submissions each once), columns the
    topics a comment raises: a multi-response crosstab counting comments,
    built by the same one-shuffle cell-table plan as the survey crosstabs.
    Comments coded with no topic leave the bases, as an unanswered
    select-all question would.
    """
    from tallyho.operators.tabulate import crosstab_cells
    from tallyho.sources.tables import submissions
    t = coded_topics(spark, data_dir)
    campus = submissions(spark, data_dir).select("resp_id", "campus")
    rows = t.join(campus, "resp_id", "inner").filter(F.col("campus").isNotNull())
    cells = crosstab_cells(rows, "campus", "topics", by=["question"], col_options=F.col("topics"),
                           col_name="topic")
    return cells.select("question", "campus", "topic", "is_overall", "count", "base", "pct")


TOPIC_CROSSTAB_SQL = PARSED_SQL + """,
win as (select comment_id, list_distinct(arg_min(codes, attempt)) as topics from validated where valid group by 1),
s as (select distinct on (resp_id) resp_id, campus from responses),
ct as (select c.question, s.campus, w.topics from win w join comments c using (comment_id)
      join s using (resp_id) where s.campus is not null and len(w.topics) > 0),
x as (select question, campus, unnest(topics) as topic from ct),
cells as (select question, campus, topic, count(*) as count from x group by 1, 2, 3),
bases as (select question, campus, count(*) as base from ct group by 1, 2),
ov as (select question, topic, count(*) as count from x group by 1, 2),
tot as (select question, count(*) as base from ct group by 1)
select question, campus, topic, false as is_overall, cast(count as double) as count, cast(base as double) as base,
       count / base as pct from cells join bases using (question, campus)
union all
select question, null, topic, true, cast(count as double), cast(base as double), count / base
from ov join tot using (question)
"""


# ---------------------------------------------------------------------------
# Model jobs
# ---------------------------------------------------------------------------

def build_label_prompts(spark: SparkSession, data_dir: str, size: int = BATCH_SIZE,
                        topic_goal: int = 18, batch_topics_max: int = 8) -> DataFrame:
    """Filled prompts: one ``label`` prompt per comment, one ``propose``
    prompt per comment batch and one ``condense`` prompt for the coding
    frame, as ``(kind, key, prompt)``.

    Merge prompts pair two topic lists that only exist once a model has
    proposed them, so :func:`discover_topics` fills those as it runs.
    All filling is Spark ``concat``; the frame text is a scalar subquery.
    """
    comments = read_table(spark, data_dir, "comments")
    topics = read_table(spark, data_dir, "topics")
    label = label_prompts(comments, topics).select(
        F.lit("label").alias("kind"), F.col("comment_id").alias("key"), "prompt")
    batches = batch_comments(spark, data_dir, size)
    propose = batches.select(F.lit("propose").alias("kind"), F.col("batch_no").alias("key"), fill_template(
        models.PROPOSE_TEMPLATE, max_topics=str(batch_topics_max), question="open-ended comments",
        comments=F.col("text")).alias("prompt"))
    condense = spark.range(1).select(F.lit("condense").alias("kind"), F.lit(0).cast("bigint").alias("key"),
                                     fill_template(models.CONDENSE_TEMPLATE, goal=str(topic_goal),
                                                   topics=topic_list_text(topics)).alias("prompt"))
    return label.unionByName(propose).unionByName(condense)


def model_replies(spark: SparkSession, data_dir: str, model, partitions: int | None = None) -> DataFrame:
    """The model's reply to every comment's labelling prompt, with token
    counts and model name; one client per partition."""
    prompts = label_prompts(read_table(spark, data_dir, "comments"), read_table(spark, data_dir, "topics"))
    out = models.model_replies(prompts, model, partitions=partitions)
    return out.select("comment_id", "question", "prompt", "reply", "prompt_tokens", "completion_tokens", "model")


def stored_labels(spark: SparkSession, store: str) -> DataFrame | None:
    """Labelling results kept at ``store`` by earlier runs (with their ``run``
    number), or None when no run has stored any yet."""
    from pyspark.errors import AnalysisException
    try:
        return spark.read.parquet(store)
    except AnalysisException:
        return None


def newest_labels(stored: DataFrame) -> DataFrame:
    """Each comment's row from the newest run that labelled it."""
    cols = [f.name for f in models.LABEL_RESULT_SCHEMA.fields if f.name != "comment_id"]
    best = stored.groupBy("comment_id").agg(F.max_by(F.struct(*cols), "run").alias("_row"))
    return best.select("comment_id", *[F.col(f"_row.{c}").alias(c) for c in cols])


def code_comments(spark: SparkSession, data_dir: str, model, out_dir: str | None = None,
                  partitions: int | None = None) -> DataFrame:
    """Code every comment with zero or more topics, retrying at a rising
    temperature, and store the labelling results, the coded rows and the
    label log under ``out_dir``.

    Model calls are side effects, so each run's results are written once
    (to their own ``run`` partition of ``labels``) and every other table is
    derived from the stored copy.  Rerunning into the same ``out_dir``
    resumes: comments an earlier run coded successfully are skipped, the
    rest (never attempted or failed) are labelled again, and each comment's
    newest result wins.  Returns the label log with each comment's codes.
    """
    from tallyho.session import new_work_dir
    comments = read_table(spark, data_dir, "comments")
    topics = read_table(spark, data_dir, "topics")
    titles = [r["title"] for r in clean_topics(topics).select("title").collect()]  # small fixed frame
    base = out_dir or new_work_dir(spark, "code-comments")
    store = f"{base}/labels"
    prompts = label_prompts(comments, topics)
    earlier = stored_labels(spark, store)
    run = 1
    if earlier is not None:
        done = earlier.filter("success").select("comment_id").distinct()
        prompts = prompts.join(done, "comment_id", "left_anti")
        run = int(earlier.agg(F.max("run")).first()[0] or 0) + 1
    result = models.label_comments(prompts, titles, model, partitions=partitions)
    (result.withColumn("run", F.lit(run)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(store))
    current = materialize(newest_labels(spark.read.parquet(store)))
    coded = current.filter("success").select("comment_id", F.explode_outer("codes").alias("code")) \
        .join(comments.select("comment_id", F.col("text").alias("comment")), "comment_id", "left") \
        .select("comment_id", "comment", F.coalesce("code", F.lit("")).alias("code"))
    write_under_one_header(coded, f"{base}/coded_rows", mode="overwrite")
    log = current.select("comment_id", "success", "attempts", "final_temperature", "duration_s", "model",
                         "prompt_tokens", "completion_tokens",
                         F.coalesce(F.size("codes"), F.lit(0)).cast("int").alias("code_count"), "codes")
    replace_table(log, f"{base}/label_log")
    return spark.read.parquet(f"{base}/label_log")


TOPIC_LOG_SCHEMA = ["step", "source", "success", "position", "title", "description"]


def discover_topics(spark: SparkSession, data_dir: str, model, size: int = BATCH_SIZE,
                    topic_goal: int = 18, batch_topics_max: int = 8) -> DataFrame:
    """Propose topics per comment batch, merge them pairwise towards
    ``topic_goal`` and log every step: ``(step, source, success, position,
    title, description)``, one row per topic and one blank row per failed
    step.  ``step`` 0 holds the proposals; the highest step is the final list.

    Proposals run in parallel over batches; merges run as a tree (each
    round merges neighbouring lists in groups of two), so no task ever
    holds more than two bounded topic lists.
    """
    from tallyho.session import shared_dir
    shared_dir(spark)  # proposals and merge rounds are checkpointed there
    batches = batch_comments(spark, data_dir, size)
    proposals = models.propose_topics(batches, model, batch_topics_max=batch_topics_max)
    proposals = proposals.checkpoint()
    rounds = models.merge_topic_lists(proposals, model, topic_goal=topic_goal)
    steps = proposals.withColumn("step", F.lit(0))
    for i, r in enumerate(rounds, start=1):
        steps = steps.unionByName(r.withColumn("step", F.lit(i)))
    t = F.posexplode_outer("topics")
    out = steps.select("step", "source", "success", t.alias("pos", "topic"))
    return out.select(F.col("step").cast("int").alias("step"), "source", "success",
                      (F.col("pos") + 1).cast("int").alias("position"),
                      F.coalesce(F.col("topic.title"), F.lit("")).alias("title"),
                      F.coalesce(F.col("topic.description"), F.lit("")).alias("description"))
