"""Grouped prefix join: documents whose word shingles overlap almost entirely.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  The join is exact and never compares all pairs:

1. Each set is ordered by hash and cut into segments, one more than two linked
   sets of its size can differ in shingles.  Linked sets therefore agree on at
   least one whole segment.  That segment is the prefix of the set if the
   order starts there.  Documents with an identical prefix and size class
   collapse into one group.  A set also joins the groups of the next size
   class, so groups of sizes that can't link never meet.
2. Groups that share members form a family.  Only families of at least two
   different sets are expanded: their texts are read again, and their members
   are compared in blocks of bounded size.
3. Verified links are reduced to connected components.

Equal sets are one node throughout, so a text copied a million times costs as
much as one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.llm.components import components
from tallyho.llm.tables import in_small_batches, small_side, stored
from tallyho.llm.words import chunks, mix, text_bytes, word_hashes

#: A block of one family holds about so many shingles and so many sets.
BLOCK_SHINGLES = 500_000
BLOCK_SETS = 2_000

_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's sorted set of hashed ``words``-word shingles.  A text of
    fewer words is one shingle, a text without words or NULL has none."""
    data, offsets = text_bytes(column)
    for first, last in chunks(offsets):
        part = offsets[first:last + 1] - offsets[first]
        hashes, at = word_hashes(data[offsets[first]:offsets[last]], part)
        for i in range(last - first):
            h = hashes[at[i]:at[i + 1]]
            size = min(words, len(h))
            if not size:
                yield h
                continue
            total = np.full(len(h) - size + 1, size, np.uint64)
            for k in range(size):
                total += h[k:len(h) - size + 1 + k] * _MULTIPLIERS[k]
            yield np.unique(mix(total))


def _size_class(size: int, percent: int) -> int:
    return int(math.log(size) / math.log(100 / percent) + 1e-9)


def _most_different(smaller: int, larger: int, percent: int) -> int:
    """The shingles in which two linked sets of these sizes can differ."""
    return (smaller + larger) * (100 - percent) // (100 + percent)


def prefix_keys(shingles: np.ndarray, percent: int) -> tuple[list[np.ndarray], list[int]]:
    """The groups of a set under the segments of its own size class and of the
    next, a hash per segment, and how many of them a linked set shares at least.

    A shingle in which two sets differ spoils one segment of either.  There are
    more segments than that can spoil, so that most sets share several with a
    linked one.  Empty segments say little and count only if a set has so few
    others that all could be spoilt."""
    keys, least = [], []
    own = _size_class(len(shingles), percent)
    partner = len(shingles) * 100 // percent
    scrambled = mix(shingles)
    high = shingles >> np.uint64(32)
    for size_class in (own, own + 1):
        largest = int((100 / percent) ** (size_class + 1) + 1e-6) + 1
        spoilt = _most_different(len(shingles), min(partner, largest), percent)
        if not spoilt:  # only an equal set can link
            keys.append(np.zeros(0, np.uint64))
            least.append(0)
            continue
        count = _most_different(largest, largest, percent)
        count += count // 8 + 3
        segment = (high * np.uint64(count)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
        seed = np.uint64(size_class * 1_000_003)
        own_keys = mix(np.add.reduceat(scrambled, starts) ^ mix(segment[starts] + (seed << np.uint64(32))))
        shared = len(own_keys) - spoilt
        if shared <= 0:
            # A linked set without empty segments has an unspoilt one in common.
            shared = 1
            empty = np.setdiff1d(np.arange(count, dtype=np.uint64), segment[starts])
            own_keys = np.concatenate([own_keys, mix(mix(empty + (seed << np.uint64(32))))])
        keys.append(own_keys)
        least.append(shared)
    return keys, least


def _describe(words: int, percent: int):
    """Per text: its set's size, the set's hash, and its groups."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, keys, firsts, least = [], [], [], [], []
            for s in shingle_sets(batch.column("text"), words):
                sizes.append(len(s))
                ids.append(int(mix(mix(s ^ _MULTIPLIERS[9]).sum(keepdims=True)).view(np.int64)[0]) if len(s) else None)
                own, needed = prefix_keys(s, percent) if len(s) else ([np.zeros(0, np.uint64)], [0, 0])
                keys.append(np.concatenate(own).view(np.int64))
                firsts.append(len(own[0]))
                least.append(needed)
            at = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(at), pa.array(flat)), pa.array(firsts, pa.int32()), pa.array(least, pa.list_(pa.int32()))],
                ["doc_id", "row_key", "n_shingles", "set_id", "keys", "own_keys", "least"])
    return run


def _expand(words: int):
    """Per text of a family: its shingle set as sorted 64-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("family"), batch.column("set_id"), batch.column("blocks"), pa.array(sets, pa.binary())],
                ["family", "set_id", "blocks", "shingles"])
    return run


def verified_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links among the sets, without those that others imply: enough to
    connect every two sets that links connect."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets, ids = [sets[i] for i in order], np.asarray(ids)[order]
    sizes = np.array([len(s) for s in sets])
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    marked = np.zeros(int(tokens.max()) + 1, np.int32)
    root = np.arange(len(sets))
    links = []
    for i in range(len(sets) - 1):
        last = int(np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
        if last <= i + 1:
            continue
        own = tokens[ends[i] - sizes[i]:ends[i]]
        marked[own] = 1
        shared = np.add.reduceat(marked[tokens[ends[i]:ends[last - 1]]], ends[i:last - 1] - ends[i])
        marked[own] = 0
        linked = 100 * shared >= percent * (sizes[i] + sizes[i + 1:last] - shared)
        for j in np.flatnonzero(linked) + i + 1:
            if root[i] != root[j]:
                links.append((int(ids[i]), int(ids[j])))
                root[root == root[j]] = root[i]
    return links


def _verify(percent: int):
    """Links within a pair of blocks, which share the sets they have in common."""
    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("set_id")
        sets = [np.frombuffer(s, np.uint64) for s in block["shingles"]]
        return pd.DataFrame(verified_links(block["set_id"].to_numpy(), sets, percent), columns=["a", "b"], dtype="int64")
    return run


@in_small_batches
def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``doc_id``, ``row_key``, ``n_shingles`` and ``component_id``.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case.  Two documents link when ``100 * |intersection| >= percent *
    |union|`` of their sets of ``words``-word shingles; ``component_id`` is the
    smallest ``doc_id`` reachable by links, itself included.

    A text of fewer words is one shingle.  A NULL or blank text has no shingles
    and links with nothing.  Every row is a document of its own, also if rows
    or ids repeat; a NULL ``doc_id`` is never the smallest unless all are NULL.
    Other columns are ignored.  An empty table gives an empty result.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text").withColumn("row_key", F.xxhash64("doc_id", "text"))
    described = stored(texts.mapInArrow(
        _describe(words, percent), "doc_id long, row_key long, n_shingles long, set_id long, keys array<long>, own_keys int, least array<int>"), "shingle-groups")

    members = described.filter("n_shingles > 0").select("set_id", "own_keys", "least", F.posexplode("keys").alias("at", "key"))
    shared = small_side(stored(
        members.groupBy("key").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last"))
        .filter("first != last").select("key"), "shared-prefixes"))
    # Long texts meet strangers in a group or two; linked sets share more.
    found = members.join(shared, "key").select(
        "set_id", "key", (F.col("at") >= F.col("own_keys")).cast("int").alias("next"), "least").dropDuplicates(["set_id", "key"])
    enough = F.count("*").over(Window.partitionBy("set_id", "next")) >= F.get("least", "next")
    members = stored(found.withColumn("enough", enough).filter("enough").select("set_id", "key"), "prefix-groups")
    first = members.groupBy("key").agg(F.min("set_id").alias("first"))
    families = components(members.join(first, "key").select("set_id", "first"))

    sets = described.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"), F.min("n_shingles").alias("n"))
    sets = stored(sets.join(families.toDF("set_id", "family"), "set_id", "left"), "shingle-sets")
    in_family = sets.filter("family is not null")
    blocks = in_family.groupBy("family").agg(F.greatest(
        F.ceil(F.sum("n") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_SETS)).cast("int").alias("blocks"))
    chosen = small_side(stored(in_family.join(blocks, "family").select("row_key", "set_id", "family", "blocks"), "families"))
    expanded = texts.join(chosen, "row_key").select("family", "set_id", "blocks", "text").mapInArrow(
        _expand(words), "family long, set_id long, blocks int, shingles binary")
    # A set in block b meets every block of its family once: pairs (i, j), i <= j.
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    pairs = (expanded.withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")))
    links = pairs.groupBy("family", "i", "j").applyInPandas(_verify(percent), "a long, b long")
    linked = components(links).toDF("set_id", "root")

    rooted = sets.select("set_id", "doc_id").join(linked, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    by_set = rooted.join(smallest, "root").select("set_id", "component_id")
    return (described.select("doc_id", "row_key", "n_shingles", "set_id").join(by_set, "set_id", "left")
            .select("doc_id", "row_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def one_of_each(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without those similar to one with a smaller ``doc_id``.

    One row of each component stays, with all its columns: the one with the
    smallest id, and any one of rows equal in id and text.  Texts without words
    and rows without an id all stay.
    """
    found = stored(similar_documents(documents, words, percent), "components")
    first = F.min("row_key").over(Window.partitionBy("component_id", "doc_id"))
    grouped = found.filter("n_shingles > 0 and component_id is not null")
    gone = grouped.filter("doc_id is distinct from component_id").select("row_key")
    chosen = grouped.filter("doc_id = component_id").withColumn("first", first).withColumn(
        "rows", F.count("*").over(Window.partitionBy("row_key")))
    gone = small_side(stored(gone.union(chosen.filter("row_key != first").select("row_key")).distinct(), "similar-rows"))
    twice = small_side(stored(chosen.filter("row_key = first and rows > 1").select("row_key").distinct(), "repeated-rows"))
    keyed = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key")).join(gone, "row_key", "left_anti")
    return (keyed.join(twice, "row_key", "left_anti").select("row.*")
            .union(keyed.join(twice, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")))
