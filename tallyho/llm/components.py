"""Connected components of a graph given as an edge table.

The distributed union-find alternates two steps until nothing moves: every
node hooks its larger neighbours to the smallest node it knows, then its
smaller ones.  Edges turn into stars around each component's smallest node in
a number of rounds that grows with the logarithm of the longest path.  The
minima are partial aggregates and the joins can split a hot node, so no task
ever holds a whole component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node that has an edge to another one.

    ``edges`` has two columns of one orderable type; direction, repeats, loops
    and rows with a NULL end don't matter.  ``component`` is the smallest node
    of the component.  A table without edges gives no rows.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    edges = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), a.isNotNull() & b.isNotNull() & (a != b))
             .toDF("u", "v", "real").filter("real").select("u", "v").distinct())
    before, state = None, _state(edges := stored(edges, "edges"))
    while state != before and state[0]:
        edges = stored(_small_star(_large_star(edges)), "edges")
        before, state = state, _state(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Hook each node's larger neighbours to the smallest of it and its neighbours."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m"))
    return (both.filter("v > u").join(least, "u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hook each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    return (edges.join(least, "u")
            .select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
            .select(F.col("e.u").alias("u"), F.col("e.m").alias("v")).filter("u != v").distinct())


def _state(edges: DataFrame) -> tuple:
    """A digest that changes whenever an edge does."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
