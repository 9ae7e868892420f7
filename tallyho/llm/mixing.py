"""Mixing the documents of several sources in given proportions.

Each source gets a target, a number of words that the mix should take from it.
Its documents are expected to occur target / source size times each, and
systematic sampling turns that into whole copies: the expected copies are summed
along the source, one random offset is added, and a document is taken once for
every whole number that the sum crosses at it.  Along a source documents are
ordered by size, so that neighbours can stand in for one another and the words
taken miss the target by about one long document at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.operators.scans import in_slices, running_sum
from tallyho.operators.tabulate import join_on_keys

#: Expected copies are summed exactly, as whole multiples of one in this many.
UNIT = 1 << 24


def n_words(text: Column) -> Column:
    """How many runs of characters other than white space a text has."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """``source``, ``source_size``, ``target`` from ``source``, ``source_size``.

    Sources in code point order, NULL last, take the weights in turn and
    divide ``share`` times the sum of all sizes by them.  No target passes
    ``limit`` times its source's size; what is cut off goes to the others by
    weight.  That raises a common level, target over weight, until the targets
    add up, so a source is at its limit if the level passes limit over weight.

    The table has one row a source, which its windows hold in one task.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = (sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int")))
                .withColumn("most", limit * F.col("source_size"))
                .withColumn("total", share * F.sum("source_size").over(everything)))
    by_level = everything.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full_before = F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    # The level with the first sources full is highest where it is the right one.
    return (weighted.withColumn("level", (F.col("total") - full_before) / weight_left)
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target")))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, limit: float = 2.0, seed: int = 0) -> DataFrame:
    """How often a mix takes each document.

    Per row of ``documents``: ``doc_id``, ``source``, ``size`` (its words),
    ``source_size``, ``target`` (words to take from its source, see
    :func:`source_targets`), ``copies`` and ``taken`` (copies times size).  No
    document has more than ``limit`` copies, rounded up.  The same rows and seed
    give the same copies, however the rows are spread.

    A NULL or empty text has size 0; a NULL source is a source of its own.
    Every row is a document; rows equal in all of id, source and text may swap
    their copies.  A text counts whole, however long it is.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    docs = documents.select("doc_id", "source", n_words(F.col("text")).alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"))
    order = [F.col("source").asc_nulls_last(), "size", "key", "doc_id"]
    docs = in_slices(docs, order)
    targets = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, limit)
    each = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * UNIT)).otherwise(0).cast("long")
    docs = join_on_keys(docs, F.broadcast(targets.withColumn("each", each)), ["source"])
    passed = F.col("upto") + F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(UNIT))
    copies = F.floor(passed / UNIT) - F.floor((passed - F.col("each")) / UNIT)
    return (running_sum(docs, "each", order[1:], "upto", by=["source"]).withColumn("copies", copies)
            .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))
