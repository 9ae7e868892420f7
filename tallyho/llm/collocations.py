"""Phrases whose words occur together more often than apart.

The counts of all phrases come from a weighted de Bruijn graph.  Its nodes are
runs of four words, and a run of five is an edge between two nodes that overlap
in three; only edges are counted in the texts, each weighted by how often it
occurs.  A node occurs as often as the edges that leave it, plus the times that
a piece of text ends with it, and so on for ever shorter runs.  A phrase whose
whole flow passes through one longer phrase lies on an unbranched path: the path
is compacted into its longest phrase.

Rare phrases would make up most of the graph.  All parts of a frequent one are
frequent, so the graph is built upwards: each pass over the texts counts, by hash,
the runs one word longer whose parts are frequent, up to the nodes.  The last pass
follows the edges between frequent nodes and ends a run where the next part is
rare.  That loses no frequent phrase, and the counts of frequent ones are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.llm.tables import small_side, stored
from tallyho.llm.words import chunks, mix, text_bytes, word_hashes, word_spans

#: Bits of the filters of frequent runs, one for each size.  They let every frequent one
#: pass, and of the rare ones those that share a bit with one.
BITS = 1 << 25

#: Bytes that end a piece of text (.,;:!? and line ends), and all that part words.
_PIECE_END = np.zeros(256, bool)
_PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BREAK = _PIECE_END.copy()
_BREAK[[0x20, 0x09]] = True


class FrequentFilter:
    """Hashes that occur often, as a bitmap of fixed size.

    Hashes are counted by half their bits, which makes less to shuffle.
    """

    def __init__(self, counts: DataFrame, least: int):
        """``counts`` has partial counts ``n`` of a ``key`` from :func:`_counted`."""
        often = counts.groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
        at = F.pmod("key", F.lit(BITS)) + 1
        rows = (often.groupBy(F.bitmap_bucket_number(at).alias("part"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).collect())
        self.bits = np.zeros(BITS // 8, np.uint8)
        for part, bits in rows:
            self.bits[(part - 1) * len(bits):part * len(bits)] = np.frombuffer(bits, np.uint8)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        at = _key(hashes) % BITS
        return (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0


def _key(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.uint32).view(np.int32)


def _counted(hashes: np.ndarray) -> pa.RecordBatch:
    keys, count = np.unique(_key(hashes), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(count)], ["key", "n"])


def _word_runs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For ranges of texts: the bytes, the words' starts, ends and hashes, whether
    the next word belongs to the same piece, and each word's text.  Hashes differ
    by language."""
    languages = batch.column("lang").to_pylist()
    salts = {lang: np.uint64(hash_) for lang, hash_ in zip(languages, batch.column("salt").to_numpy().view(np.uint64))}
    salt = np.array([salts[lang] for lang in languages], np.uint64)
    data, offsets = text_bytes(batch.column("text"))
    for first, last in chunks(offsets):
        part, at = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        starts, ends, words_at = word_spans(part, at, _BREAK)
        if len(starts):
            owner = np.repeat(np.arange(first, last), np.diff(words_at))
            hashes = mix(word_hashes(part, at, _BREAK)[0] ^ salt[owner])
            piece = np.cumsum(_PIECE_END[part])[starts]
            same = np.append((piece[1:] == piece[:-1]) & (owner[1:] == owner[:-1]), False)
            yield part, starts, ends, hashes, same, owner


def _frequent_runs(words: np.ndarray, same: np.ndarray, filters: list[FrequentFilter]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... words, up to one more than there are filters: the
    hash of the run that starts at each word, and whether it may be frequent: it
    lies within a piece, and all shorter runs in it are frequent."""
    hashes, possible = words, np.ones(len(words), bool)
    for size, frequent in enumerate(filters, 1):
        possible = possible & frequent(hashes)
        yield hashes, possible
        next_word = np.append(words[size:], np.zeros(min(size, len(words)), np.uint64))
        hashes = mix(hashes * np.uint64(0x9E3779B97F4A7C15) + next_word)
        possible = possible & same & np.append(possible[1:], False)
    yield hashes, possible


def _counter(filters: list[FrequentFilter]):
    """Counts the runs one word longer than those of the last filter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, words, same, _ in _word_runs(batch):
                *_, (hashes, possible) = _frequent_runs(words, same, filters)
                yield _counted(hashes[possible])
    return count


def _run_counter(filters: list[FrequentFilter]):
    """Emits the longest run that may be frequent from each word on.  An empty run
    stands for every word, frequent or not."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column("lang")
            for data, starts, ends, words, same, owner in _word_runs(batch):
                run, size = words.copy(), np.zeros(len(words), np.int64)
                for hashes, possible in _frequent_runs(words, same, filters):
                    run[possible] = hashes[possible]
                    size += possible
                begins = np.flatnonzero(size)
                _, where, count = np.unique(run[begins], return_index=True, return_counts=True)
                at = begins[where]
                text = data.tobytes().lower()
                phrases = [b" ".join(text[first:last].split()) for first, last in zip(starts[at].tolist(), ends[at + size[at] - 1].tolist())]
                texts, all_words = np.unique(owner, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [languages.take(pa.array(np.append(owner[at], texts))), pa.array(phrases + [b""] * len(texts), pa.binary()).cast(pa.string()),
                     pa.array(np.append(count, all_words))], ["lang", "phrase", "n"])
    return count


def _part(n_words: Column) -> Column:
    """The first words of ``phrase``, or the last if the number is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), n_words)


def phrase_counts(documents: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``phrase``, ``size``, ``n`` for all phrases of up to ``longest``
    words that occur ``least`` times or more, and ``lang``, ``words`` with the
    number of all words."""
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").withColumn("salt", F.xxhash64("lang"))
    filters: list[FrequentFilter] = []
    while len(filters) < longest - 1:
        filters.append(FrequentFilter(texts.mapInArrow(_counter(filters), "key int, n long"), least))
    runs = texts.mapInArrow(_run_counter(filters), "lang string, phrase string, n long")
    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    runs = stored(runs.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).select("lang", "phrase", size.alias("size"), "n"), "word-runs")

    flow = runs.filter(F.col("size") == longest)
    counts = [flow]
    for size in range(longest - 1, 0, -1):
        leaving = flow.select("lang", _part(F.lit(size)).alias("phrase"), "n")
        ending = runs.filter(F.col("size") == size).select("lang", "phrase", "n")
        flow = stored(leaving.union(ending).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
                      .select("lang", "phrase", F.lit(size).alias("size"), "n"), f"runs-of-{size}")
        counts.append(flow)
    every = counts[0]
    for flow in counts[1:]:
        every = every.union(flow)
    return every.filter(F.col("n") >= least), runs.filter("size = 0").select("lang", F.col("n").alias("words"))


def collocations(documents: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of every language by how much oftener their words
    occur together than they would by chance.

    Phrases have 2 to ``longest`` words within a piece of text between marks
    (``.,;:!?``) and line ends, and occur ``a >= least`` times.  Cut in two, with
    parts that occur ``l`` and ``r`` times among a language's ``n`` words, a
    phrase scores ``floor(1000 * a * n / (l * r))``; its lowest-scoring cut
    counts, of equal ones the first.  A phrase that occurs only within one longer
    phrase is left out.  Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` and ``score``; ties go to the larger ``a``, then by phrase.

    A-Z count as a-z.  A NULL language is ``und``; a NULL or empty text has no
    words.  Every row counts, repeated or not.  A text is counted whole, however
    long; one is held in memory at a time.  Other columns are ignored, and an
    empty table gives an empty result.
    """
    counts, words = phrase_counts(documents, least, longest)
    counts = stored(counts, "frequent-phrases")
    long_ones = counts.filter("size > 1")
    # The phrases one word shorter, without the last word and without the first.
    shorter = F.array(_part(F.col("size") - 1), _part(1 - F.col("size")))
    paths = (counts.filter("size > 2").select("lang", F.explode(shorter).alias("phrase"), "n")
             .groupBy("lang", "phrase").agg(F.max("n").alias("through")))
    kept = long_ones.join(paths, ["lang", "phrase"], "left").filter("through is null or through < n").select("lang", "phrase", "size", F.col("n").alias("a"))

    part = counts.select("lang", "phrase", "n")
    cuts = (kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumn("left", _part(F.col("k"))).withColumn("right", _part(F.col("k") - F.col("size")))
            .join(part.toDF("lang", "left", "l"), ["lang", "left"]).join(part.toDF("lang", "right", "r"), ["lang", "right"])
            .join(small_side(stored(words, "language-words")), "lang")
            .withColumn("over", 1000 * F.col("a").cast("decimal(19,0)") * F.col("words"))
            .withColumn("under", F.col("l").cast("decimal(19,0)") * F.col("r"))
            .withColumn("score", F.expr("over div under")))
    best = cuts.groupBy("lang", "phrase", "a", "words").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # A language's best are the best of its slices' best, so no task sorts all of them.
    order = [F.col("cut.score").desc(), F.col("a").desc(), F.col("phrase")]
    slices = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for by in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(slices))], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).filter(F.col("rank") <= top)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("words").alias("n"), "cut.score")
