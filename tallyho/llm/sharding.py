"""Rendezvous hashing of record keys over weighted shards.

Every key draws a number for every shard and goes where it draws the
smallest.  The draws depend on the key and the shard alone, so adding a shard
moves only the records that the new shard wins, and removing one moves only
its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard of a record key, 0 to ``len(weights) - 1``.

    A shard receives keys in proportion to its weight; a shard of weight 0
    receives none.  A NULL key is a key like any other.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must be 0 or more, and one of them above 0")
    draws = []
    for shard, weight in enumerate(weights):
        if weight:
            # 53 bits of the hash, in (0, 1]: -ln is exponentially distributed,
            # and the smallest of such draws falls in proportion to the weights.
            unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 1) / float(1 << 53)
            draws.append(F.struct((-F.log(unit) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*draws))["shard"]


def with_slots(rows: DataFrame, shard: str, order: Sequence[str], slot: str = "slot") -> DataFrame:
    """Number each shard's rows from 0 without gaps.

    Rows are numbered within slices of a shard, as many as the session's
    shuffle partitions, and the slices are laid end to end; no task handles a
    whole shard.  ``order`` names columns that tell rows apart; rows equal in
    all of them get different slots in any order.
    """
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    counts = sliced.groupBy(F.col(shard).alias("_shard"), F.col("_slice").alias("_part")).agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy("_shard").orderBy("_part")) - F.col("_rows")
    counts = counts.select("_shard", "_part", before.alias("_before"))
    within = Window.partitionBy(shard, "_slice").orderBy(*order)
    return (sliced.withColumn("_number", F.row_number().over(within) - 1)
            .join(counts, (F.col(shard) == F.col("_shard")) & (F.col("_slice") == F.col("_part")))
            .withColumn(slot, (F.col("_number") + F.col("_before")).cast("long"))
            .drop("_slice", "_number", "_shard", "_part", "_before"))


def shard_documents(documents: DataFrame, shards: int = 24) -> DataFrame:
    """The shard of every document, by its ``doc_id`` and the shard count alone.

    Per document: ``doc_id``, ``size`` (UTF-8 bytes of the text, a NULL text
    having none, plus 8 for the record's frame), ``text_crc32``, ``law``
    (``key``), ``shard``, ``slot`` (the place in the shard, from 0 without
    gaps) and ``grown_shard`` (the shard if there were one more, which is
    either the same or the new one).  Rows with the same id share a shard.
    Other columns are ignored; an empty table gives an empty result.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    placed = documents.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col("doc_id"), [1.0] * shards).alias("shard"),
        shard_of(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"))
    return with_slots(placed, "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
