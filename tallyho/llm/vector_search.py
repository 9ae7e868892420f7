"""Approximate nearest neighbours by cosine similarity.

The vectors are dealt to shards of bounded size.  Each shard builds a
hierarchical navigable small-world graph, kept as flat arrays of neighbour
numbers in one table row.  Blocks of queries search every shard, and the
shards' results are merged.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.llm.tables import stored

#: Vectors of a shard and queries of a block.
SHARD_VECTORS = 10_000
BLOCK_QUERIES = 1_000
#: Cosines equal in so many digits are ties; rounding errors are smaller.
TIE_DIGITS = 13


class SmallWorld:
    """The graph of one shard over unit vectors.

    ``links[level]`` has a row of neighbour numbers for each vector, -1 where
    there are fewer; a vector is on a level if its row has a neighbour or it is
    the entry.
    """

    def __init__(self, vectors: np.ndarray, width: int = 12, effort: int = 60, seed: int = 0):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        self.width, self.effort = width, effort
        self.links: list[np.ndarray] = []
        self.entry = 0
        levels = (-np.log(np.random.default_rng(seed).uniform(1e-9, 1, len(vectors))) / np.log(width)).astype(int)
        for i, level in enumerate(levels):
            self._insert(i, int(level))

    def _row(self, level: int, i: int) -> np.ndarray:
        row = self.links[level][i]
        return row[row >= 0]

    def _insert(self, i: int, level: int) -> None:
        top = len(self.links) - 1
        while len(self.links) <= level:
            self.links.append(np.full((len(self.vectors), self.width * (4 if not self.links else 2)), -1, np.int32))
        if i == 0:
            return
        near = [(float(self.vectors[self.entry] @ self.vectors[i]), self.entry)]
        for at in range(top, -1, -1):
            near = self._search(self.vectors[i], near, at, self.effort if at <= level else 1)
            if at <= level:
                chosen = self._choose(i, np.array([n for _, n in near]), self.width * (2 if at == 0 else 1))
                self.links[at][i, :len(chosen)] = chosen
                for n in chosen:
                    row = self.links[at][n]
                    free = np.flatnonzero(row < 0)
                    if len(free):
                        row[free[0]] = i
                    else:
                        kept = self._choose(int(n), np.append(row, i), self.width * (2 if at == 0 else 1))
                        row[:] = -1
                        row[:len(kept)] = kept
        if level > top:
            self.entry = i

    def _choose(self, i: int, near: np.ndarray, most: int) -> np.ndarray:
        """Neighbours in different directions: one that is closer to a chosen
        neighbour than to ``i`` comes last."""
        own = self.vectors[near] @ self.vectors[i]
        order = np.argsort(-own, kind="stable")
        near, own = near[order], own[order]
        between = self.vectors[near] @ self.vectors[near].T
        closest = np.full(len(near), -2.0, np.float32)
        chosen, later = [], []
        for k in range(len(near)):
            if len(chosen) == most:
                break
            if own[k] > closest[k]:
                chosen.append(k)
                np.maximum(closest, between[k], out=closest)
            else:
                later.append(k)
        return near[(chosen + later)[:most]]

    def _search(self, query: np.ndarray, entries: list[tuple[float, int]], level: int, effort: int) -> list[tuple[float, int]]:
        """The ``effort`` closest vectors found from the entries, closest first."""
        seen = np.zeros(len(self.vectors), bool)
        seen[[n for _, n in entries]] = True
        found = list(entries)
        heapq.heapify(found)
        ahead = [(-s, n) for s, n in entries]
        heapq.heapify(ahead)
        while ahead:
            score, at = heapq.heappop(ahead)
            if len(found) >= effort and -score < found[0][0]:
                break
            row = self._row(level, at)
            row = row[~seen[row]]
            if not len(row):
                continue
            seen[row] = True
            scores = self.vectors[row] @ query
            if len(found) >= effort:
                better = scores > found[0][0]
                row, scores = row[better], scores[better]
            for s, n in zip(scores.tolist(), row.tolist()):
                if len(found) < effort:
                    heapq.heappush(found, (s, n))
                elif s > found[0][0]:
                    heapq.heapreplace(found, (s, n))
                else:
                    continue
                heapq.heappush(ahead, (-s, n))
        return sorted(found, reverse=True)

    def search(self, query: np.ndarray, effort: int) -> np.ndarray:
        """Numbers of about the ``effort`` closest vectors."""
        near = [(float(self.vectors[self.entry] @ query), self.entry)]
        for level in range(len(self.links) - 1, -1, -1):
            near = self._search(query, near, level, effort if level == 0 else 1)
        return np.array([n for _, n in near])

    @classmethod
    def load(cls, vectors: np.ndarray, entry: int, links: list[np.ndarray]) -> SmallWorld:
        graph = cls.__new__(cls)
        graph.vectors, graph.entry, graph.links = np.ascontiguousarray(vectors, np.float32), entry, links
        return graph


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled by the largest component first, so that squares neither vanish nor overflow.
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.float64)


def _build(shard: pd.DataFrame) -> pd.DataFrame:
    shard = shard.sort_values("vector_key")
    vectors = _matrix(shard["vector"])
    graph = SmallWorld(_unit(vectors))
    return pd.DataFrame({
        "width": [vectors.shape[1]], "shard": [int(shard["shard"].iat[0])], "keys": [shard["vector_key"].to_numpy().tobytes()],
        "first_ids": [shard["vec_id"].to_numpy(np.int64).tobytes()],
        "vectors": [vectors.tobytes()], "entry": [graph.entry], "links": [[x.tobytes() for x in graph.links]]})


def _searcher(neighbours: int, effort: int):
    def run(pairs: pd.DataFrame) -> pd.DataFrame:
        out: list[pd.DataFrame] = []
        for r in pairs.itertuples():
            keys, first = np.frombuffer(r.keys, np.int64), np.frombuffer(r.first_ids, np.int64)
            vectors = np.frombuffer(r.vectors, np.float64).reshape(len(keys), -1)
            unit = _unit(vectors)
            graph = SmallWorld.load(unit, r.entry, [np.frombuffer(x, np.int32).reshape(len(keys), -1) for x in r.links])
            for query in r.queries:
                own = _unit(np.array(query["vector"], np.float64)[None])[0]
                found = graph.search(own.astype(np.float32), effort)
                scores = unit[found] @ own
                best = np.lexsort((first[found], -scores.round(TIE_DIGITS)))[:neighbours + 1]
                out.append(pd.DataFrame({"query_id": query["vec_id"], "vector_key": keys[found[best]], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vector_key": [], "score": []})
    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, neighbours: int = 5, effort: int = 100) -> DataFrame:
    """The nearest ``vectors`` of every query: ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the cosine in double precision.

    Both tables have ``vec_id`` and ``embedding``.  A query's own id is left
    out, ties go to the smaller id, and a query has fewer neighbours if there
    are no more.  Equal vectors are one node of the graph, which stands for all
    their ids; no more ids of a node than can be returned are kept with it.

    Vectors that are NULL, empty or zero, or hold NULL or non-finite
    components, take no part; vectors of different lengths don't meet.  Rows
    repeated exactly count once, and rows without an id not at all.  Other
    columns are ignored.  Empty tables give an empty result.
    """
    value = F.col("embedding").cast("array<double>")
    usable = (F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))

    def clean(df: DataFrame) -> DataFrame:
        return df.filter(usable).select("vec_id", value.alias("vector"), F.size("embedding").alias("width"), F.xxhash64(value).alias("vector_key"))

    rank = F.row_number().over(Window.partitionBy("vector_key").orderBy("vec_id"))
    rows = clean(vectors).select("vector_key", "vec_id", "width").distinct().withColumn("n", rank).filter(F.col("n") <= neighbours + 1)
    ids = stored(rows.groupBy("vector_key").agg(F.collect_list("vec_id").alias("vec_ids"), F.min("vec_id").alias("first"), F.min("width").alias("width")), "vector-ids")
    shards = ids.groupBy("width").agg(F.ceil(F.count("*") / SHARD_VECTORS).cast("int").alias("shards"))
    placed = (clean(vectors).join(ids.select("vector_key", F.col("first").alias("vec_id")), ["vector_key", "vec_id"])
              .dropDuplicates(["vector_key"]).join(shards, "width")
              .withColumn("shard", F.pmod(F.xxhash64("vector_key"), F.col("shards")).cast("int")))
    graphs = stored(placed.groupBy("width", "shard").applyInPandas(
        _build, "width int, shard int, keys binary, first_ids binary, vectors binary, entry int, links array<binary>"), "vector-graphs")

    asked = clean(queries).dropDuplicates(["vec_id"])
    totals = asked.groupBy("width").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("blocks"))
    blocks = (asked.join(totals, "width").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
              .groupBy("width", "block").agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries")))
    pairs = (blocks.join(shards, "width").withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
             .join(graphs, ["width", "shard"]))
    found = pairs.groupBy("width", "shard", "block").applyInPandas(
        _searcher(neighbours, effort), "query_id long, vector_key long, score double")
    best = Window.partitionBy("query_id").orderBy(F.round("score", TIE_DIGITS).desc(), "vec_id")
    return (found.join(ids.select("vector_key", F.explode("vec_ids").alias("vec_id")), "vector_key")
            .filter("vec_id != query_id").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
