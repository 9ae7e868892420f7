"""Benchmark decontamination by winnowed word fingerprints.

A text's fingerprints are the smallest of every few neighbouring k-gram
hashes.  Two texts that share a long enough run of words share a fingerprint,
so joining the fingerprints of documents and benchmark items misses no shared
span.  Each hit is then extended: the document's windows are compared with the
items' windows by hash, and the words inside matching windows are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.llm.columns import let
from tallyho.llm.tables import small_side, stored

#: Words of a k-gram.  With windows of w words, the smallest hash of every
#: ``w - GRAM + 1`` neighbours guarantees a common fingerprint.
GRAM = 5

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """A text's words: runs of digits, letters and characters beyond ASCII,
    with A-Z in lower case.  NULL has none."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))
    return F.filter(F.split(F.coalesce(lowered, F.lit("")), _BREAK), lambda w: w != "")


def _windows(words: Column, size: int) -> Column:
    """A hash for each run of ``size`` words, in order; none if there are fewer."""
    return let(words, lambda w: F.when(F.size(w) >= size, F.transform(
        F.sequence(F.lit(1), F.size(w) - (size - 1)),
        lambda i: F.xxhash64(F.slice(w, i, size)))).otherwise(F.array().cast("array<bigint>")))


def _winnow(hashes: Column, span: int) -> Column:
    """The distinct minima of every ``span`` neighbouring hashes."""
    return let(hashes, lambda h: F.array_distinct(F.when(F.size(h) >= span, F.transform(
        F.sequence(F.lit(1), F.size(h) - (span - 1)),
        lambda i: F.array_min(F.slice(h, i, span)))).otherwise(h)))


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Per document, how many words lie in passages of benchmark items.

    A window is ``window`` consecutive words of an item, or all words of a
    shorter item.  A document's word is hit if it lies in an occurrence of a
    window.  Returns ``doc_id``, ``row_key``, ``n_words``, ``n_hit``,
    ``n_items`` (items with an occurring window), ``items_sha256`` (over their
    ids, sorted as text and joined by commas) and ``contaminated`` (at least
    one word in 20 is hit).

    A NULL text has no words.  Every row is a document of its own; rows equal
    in id and text get equal results.  Items with the same id count as one, and
    an item without an id hits words without being counted.  Other columns are
    ignored.  Without documents the result is empty, without items nothing is
    hit.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).withColumn("size", F.least(F.size("words"), F.lit(window)))
    items = stored(items.filter("size > 0"), "benchmark-words")
    short = [r[0] for r in items.filter(F.col("size") < window).select("size").distinct().collect()]

    texts = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    span = window - GRAM + 1
    prints = stored(
        texts.select("doc_id", "row_key", let(words_of(F.col("text")), lambda w: F.struct(
            F.size(w).alias("n_words"), _winnow(_windows(w, GRAM), span).alias("prints"))).alias("found"))
        .select("doc_id", "row_key", "found.*"), "fingerprints")
    item_prints = small_side(stored(
        items.filter(F.col("size") == window)
        .select(F.explode(_winnow(_windows(F.col("words"), GRAM), span)).alias("print")).distinct(), "benchmark-fingerprints"))
    suspects = small_side(stored(
        prints.select("row_key", F.explode("prints").alias("print")).join(item_prints, "print").select("row_key").distinct(), "suspects"))

    item_windows = None
    hits = None
    for size in [window, *short]:
        # Items too short for a fingerprint are looked for in every document.
        within = texts.join(suspects, "row_key", "left_semi") if size == window else texts
        item_windows = small_side(stored(
            items.filter(F.col("size") == size)
            .select("item_id", F.explode(_windows(F.col("words"), size)).alias("hash")).distinct(), "benchmark-windows"))
        found = (within.select("row_key", F.posexplode(_windows(words_of(F.col("text")), size)).alias("at", "hash"))
                 .join(item_windows, "hash").select("row_key", "at", (F.col("at") + size).alias("to"), "item_id"))
        hits = found if hits is None else hits.union(found)
    hits = stored(hits.distinct(), "hits")

    # Words covered by overlapping windows count once: each window adds what
    # lies beyond the furthest end so far.
    spans = hits.groupBy("row_key", "at").agg(F.max("to").alias("to"))
    earlier = Window.partitionBy("row_key").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    covered = (spans.withColumn("reached", F.coalesce(F.max("to").over(earlier), F.lit(0)))
               .groupBy("row_key").agg(F.sum(F.greatest(F.lit(0), F.col("to") - F.greatest("at", "reached"))).alias("n_hit")))
    found_items = hits.select("row_key", "item_id").distinct().groupBy("row_key").agg(
        F.count("item_id").alias("n_items"), F.concat_ws(",", F.sort_array(F.collect_list(F.col("item_id").cast("string")))).alias("items"))
    return (prints.select("doc_id", "row_key", F.col("n_words").cast("long").alias("n_words"))
            .join(covered, "row_key", "left").join(found_items, "row_key", "left")
            .select("doc_id", "row_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
                    F.sha2(F.coalesce("items", F.lit("")), 256).alias("items_sha256"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))
