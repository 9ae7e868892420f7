"""De-duplication of near-identical lines across documents.

MinHash signatures over character shingles put similar lines into common
bands, the exact Jaccard similarity of their shingle sets confirms each
candidate, and connected components gather what belongs together.  One line of
each component stays, the first by document and position.

A band's lines are compared until every pair is, or is connected over others.
Comparing all pairs at once would cost the square of a large group's size.

Joins, groups and components are DataFrame work.  Shingles are hashed and
counted in NumPy passes over whole batches of lines.  The hashes of one
signature are a single 32-bit hash combined with different masks: each mask
orders the shingles anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.llm.components import components
from tallyho.llm.tables import SMALL_ROWS, in_small_batches, small_side, stored
from tallyho.llm.words import chunks, mix, text_bytes

#: Rows of several numbers that are still cheap to send to every executor.
WIDE_ROWS = SMALL_ROWS // 4
#: Characters of a shingle, and the similarity from which lines are the same.
#: A changed character spoils five shingles, which lines of 49 characters or
#: more bear; a changed word of six letters spoils ten, for 94 or more.
SHINGLE = 5
SIMILARITY = 0.8
#: A signature has 21 hashes and 21 bands of five, the points and lines of a
#: projective plane: any two bands have one hash in common.  Lines of that
#: similarity share a band with a probability of 98.7 percent, of 0.9 with more
#: than 99.9 percent.
HASHES = 21
BANDS = [[(hash_ + band) % HASHES for hash_ in (0, 1, 4, 14, 16)] for band in range(HASHES)]
#: A sketch holds the last three bits of every hash.  Only lines whose sketches
#: agree in 12 hashes are compared, which one similar pair in 1,000 fails.
AGREEING = 12
_FIRST_BITS = sum(1 << (3 * i) for i in range(HASHES))

#: Bytes of lines hashed at once; a longer line is hashed by itself.
CHUNK_BYTES = 250_000

_MASKS = np.random.default_rng(5).integers(0, 2**32, HASHES, dtype=np.uint32)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashed shingles of some lines, repeats included, and how many each
    has.  A line of fewer characters is one shingle, an empty one too."""
    characters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    first_bytes = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    at = first_bytes[offsets]
    length = np.diff(at)
    # Zeros after each line: its last shingles don't run into the next one.
    padded = np.zeros(len(characters) + SHINGLE * len(length), np.uint64)
    gaps = SHINGLE * np.arange(len(length))
    padded[np.arange(len(characters)) + np.repeat(gaps, length)] = characters
    count = np.maximum(length - SHINGLE + 1, 1)
    starts = np.repeat(at[:-1] + gaps - (np.cumsum(count) - count), count) + np.arange(count.sum())
    hashes = np.zeros(len(padded) - SHINGLE + 1, np.uint64)
    for k in range(SHINGLE):
        hashes *= _BASE
        hashes += padded[k:len(hashes) + k]
    return mix(hashes[starts]), count


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``line_id`` and the hashes ``m0``, ``m1``, ... of every line."""
    for batch in batches:
        data, offsets = text_bytes(batch.column("line"))
        for first, last in chunks(offsets, CHUNK_BYTES):
            shingles, count = _shingles(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
            high, starts = (shingles >> np.uint64(32)).astype(np.uint32), np.cumsum(count) - count
            least = [np.minimum.reduceat(high ^ mask, starts).view(np.int32) for mask in _MASKS]
            yield pa.RecordBatch.from_arrays([batch.column("line_id").slice(first, last - first), *map(pa.array, least)],
                                             ["line_id", *(f"m{i}" for i in range(HASHES))])


def _distinct(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Every line's set of shingles: the line's number in the upper 16 bits,
    48 bits of a shingle's hash below."""
    shingles, count = _shingles(data, offsets)
    marked = np.sort((np.repeat(np.arange(len(count), dtype=np.uint64), count) << np.uint64(48)) | (shingles >> np.uint64(16)))
    return marked[np.concatenate([[True], marked[1:] != marked[:-1]])]


def similar(lines: pa.Array, others: pa.Array) -> np.ndarray:
    """Whether the Jaccard similarity of the shingle sets of each line and its
    counterpart reaches the threshold."""
    (data_a, at_a), (data_b, at_b) = text_bytes(lines), text_bytes(others)
    result = np.zeros(len(lines), bool)
    for start in range(0, len(lines), 1 << 16):
        stop = min(start + (1 << 16), len(lines))
        both = at_a[start:stop + 1] + at_b[start:stop + 1]
        for first, last in chunks(both - both[0], CHUNK_BYTES):
            first, last = first + start, last + start
            a = _distinct(data_a[at_a[first]:at_a[last]], at_a[first:last + 1] - at_a[first])
            b = _distinct(data_b[at_b[first]:at_b[last]], at_b[first:last + 1] - at_b[first])
            together = np.sort(np.concatenate([a, b]))
            common = together[1:][together[1:] == together[:-1]]
            shared, total = (np.bincount((x >> np.uint64(48)).astype(np.int64), minlength=last - first) for x in (common, together))
            result[first:last] = shared >= SIMILARITY * (total - shared)
    return result


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``a``, ``b`` of the pairs that are similar."""
    for batch in batches:
        if len(batch):
            yield batch.select(["a", "b"]).filter(pa.array(similar(batch.column("line_a"), batch.column("line_b"))))


def _may_be_similar(a: str, b: str) -> Column:
    """Whether enough hashes of two sketches agree."""
    differing = F.col(a).bitwiseXOR(F.col(b))
    for shift in (1, 2):
        differing = differing.bitwiseOR(F.shiftrightunsigned(F.col(a).bitwiseXOR(F.col(b)), shift))
    return F.bit_count(differing.bitwiseAND(F.lit(_FIRST_BITS))) <= HASHES - AGREEING


def _signatures(lines: DataFrame) -> DataFrame:
    """``line_id`` and the hashes of every distinct line."""
    hashes = ", ".join(f"m{i} int" for i in range(HASHES))
    return lines.select("line_id", "line").mapInArrow(_sign, f"line_id long, {hashes}").dropDuplicates(["line_id"])


def _banded(signatures: DataFrame) -> DataFrame:
    """``band``, ``line_id``, ``sketch`` for every line and band."""
    keys = F.array(*(F.xxhash64(F.lit(b), *(f"m{i}" for i in band)) for b, band in enumerate(BANDS)))
    sketch = F.lit(0).cast("long")
    for i in range(HASHES):
        sketch = sketch.bitwiseOR(F.shiftleft(F.col(f"m{i}").bitwiseAND(F.lit(7)).cast("long"), 3 * i))
    return signatures.select("line_id", sketch.alias("sketch"), keys.alias("keys")).select(F.explode("keys").alias("band"), "line_id", "sketch")


def _linked(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """``line_id``, ``component`` of the lines that similar lines of common
    bands connect to others.

    The components are those of all similar pairs of every band, but pairs that
    are connected already aren't compared.  Each pass compares some lines of a
    band, its centres, with the lines of other components.  The first pass takes
    the line with the smallest id, which the bands of a group of copies mostly
    have in common.  When few lines are left outside the band's largest
    component, all of them are centres: then no pair of different components is
    left out, and the band is done.
    """
    open_lines = candidates.withColumn("component", F.col("line_id"))
    linked, compared, centres = None, None, 1
    while True:
        bands = (open_lines.groupBy("band", "component").agg(F.count("*").alias("lines"), F.min("line_id").alias("first")).groupBy("band")
                 .agg(F.sum("lines").alias("lines"), F.min("first").alias("first"), F.max(F.struct("lines", "component")).alias("largest"))
                 .select("band", "lines", "first", F.col("largest.component").alias("largest"), (F.col("lines") - F.col("largest.lines")).alias("outside")))
        bands = stored(bands.filter("outside > 0"), "open-bands")
        some = F.col("line_id") == F.col("first") if centres == 1 else F.pmod("line_id", "lines") < centres
        chosen = (open_lines.join(small_side(bands, WIDE_ROWS), "band")
                  .filter(F.when(F.col("outside") <= centres, F.col("component") != F.col("largest")).otherwise(some))
                  .select("band", F.col("line_id").alias("centre"), F.col("component").alias("of"), F.col("sketch").alias("other")))
        pairs = (open_lines.join(small_side(stored(chosen, "centres"), WIDE_ROWS), "band")
                 .filter((F.col("component") != F.col("of")) & _may_be_similar("sketch", "other"))
                 .select(F.least("line_id", "centre").alias("a"), F.greatest("line_id", "centre").alias("b")).distinct())
        pairs = stored(pairs if compared is None else pairs.join(compared, ["a", "b"], "left_anti"), "line-pairs")
        compared = pairs if compared is None else compared.union(pairs)
        links = (pairs.join(texts.toDF("b", "line_b"), "b").join(texts.toDF("a", "line_a"), "a")
                 .select("a", "b", "line_a", "line_b").mapInArrow(_compare, "a long, b long"))
        linked = stored(components(links if linked is None else links.union(linked)).toDF("line_id", "component"), "linked-lines")
        unfinished = bands.filter(F.col("outside") > centres).select("band")
        if unfinished.isEmpty():
            return linked
        open_lines = stored(open_lines.select("band", "line_id", "sketch").join(small_side(unfinished), "band").join(small_side(linked), "line_id", "left")
                            .select("band", "line_id", "sketch", F.coalesce("component", "line_id").alias("component")), "open-lines")
        centres *= 16


@in_small_batches
def deduplicate_lines(documents: DataFrame, drop_emptied: bool = False) -> DataFrame:
    """``documents`` with one line of each group of near-identical lines left.

    All columns stay as they are except ``text``, which loses the lines that
    another document, or an earlier place in the same one, has already.  The
    kept line is the first by ``doc_id``, then by position.  Blank lines always
    stay.  With ``drop_emptied``, documents that lose every line go.

    A NULL or empty text stays as it is.  Rows equal in ``doc_id`` and ``text``
    are one document given twice: they keep the same lines.  An empty table
    gives an empty result.
    """
    key = F.xxhash64("doc_id", "text")
    lines = (documents.select("doc_id", key.alias("row_key"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
             .filter(F.trim("line") != "").withColumn("line_id", F.xxhash64("line")))

    members = _banded(stored(_signatures(lines), "line-signatures"))
    shared = small_side(stored(members.groupBy("band").count().filter("count > 1").select("band"), "shared-bands"), 2 * SMALL_ROWS)
    candidates = stored(members.join(shared, "band"), "candidate-lines")
    needed = small_side(stored(candidates.select("line_id").distinct(), "compared-lines"))
    texts = stored(lines.select("line_id", "line").join(needed, "line_id", "left_semi").dropDuplicates(["line_id"]), "compared-texts")
    linked = small_side(_linked(candidates, texts))

    places = (lines.select("line_id", "doc_id", "row_key", "at").join(linked, "line_id", "left")
              .select(F.coalesce("component", "line_id").alias("group"), F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key", "at").alias("place")))
    places = stored(places, "line-places")
    repeated = small_side(stored(
        places.groupBy("group").agg(F.min("place").alias("first"), F.max("place").alias("latest"))
        .filter("first != latest").select("group", "first"), "repeated-lines"))
    removed = stored(places.join(repeated, "group").filter("place != first").select("place.row_key", "place.at")
                     .groupBy("row_key").agg(F.collect_set("at").alias("_removed")).withColumnRenamed("row_key", "_row_key"), "removed-lines")
    if (removed.agg(F.sum(F.size("_removed"))).first()[0] or 0) <= SMALL_ROWS:
        removed = F.broadcast(removed)

    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_removed", i)), "\n")
    out = documents.join(removed, key == F.col("_row_key"), "left").withColumn(
        "text", F.when(F.col("_removed").isNull(), F.col("text")).otherwise(kept))
    if drop_emptied:
        out = out.filter(F.col("_removed").isNull() | (F.trim("text") != ""))
    return out.select(*(F.col(f"`{c}`") for c in documents.columns))
