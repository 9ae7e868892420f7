"""Drawing documents that resemble a target text collection.

Words and short runs of words are hashed into buckets.  A bucket gains what its
share in the target texts exceeds its share in all documents by, on a log scale,
and a document weighs the sum of its buckets' gains.  Adding Gumbel noise to the
weights and keeping the highest scores draws documents without replacement, with
chances in proportion to the weights' exponentials.

Texts are hashed a batch at a time: joined by separators, one pass of a regular
expression finds the words of all of them, and the texts' offsets, looked up for
every word, rule out runs that would reach into the next text.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.sums import summed
from tallyho.llm.tables import stored
from tallyho.operators.scans import in_slices, row_number

#: Words are runs of digits, letters and characters beyond ASCII.  In UTF-8 the
#: latter are bytes from 0x80 up, so bytes can be searched without decoding.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Bytes of text joined at once; a longer text is a batch of its own.
BATCH = 2_000_000


def _joined(texts: pa.Array) -> Iterator[tuple[bytes, np.ndarray]]:
    """The column's texts joined by newlines, in batches, and where each starts."""
    batch, size = [], 0
    for text in texts:
        data = text.as_py().encode() if text.is_valid else b""
        if batch and size + len(data) > BATCH:
            yield b"\n".join(batch), np.cumsum([0, *(len(t) + 1 for t in batch[:-1])])
            batch, size = [], 0
        batch.append(data)
        size += len(data)
    if batch:
        yield b"\n".join(batch), np.cumsum([0, *(len(t) + 1 for t in batch[:-1])])


def features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each batch of texts: how many words each text has, and the text and
    the bucket of every run of 1 to ``longest`` words."""
    for joined, starts in _joined(texts):
        words, at = [], []
        for match in WORD.finditer(joined.lower()):
            words.append(match.group())
            at.append(match.start())
        text = np.searchsorted(starts, np.array(at, np.int64), "right") - 1
        sums = list(map(zlib.crc32, words))
        owners, found = [text], [np.array(sums, np.int64)]
        for size in range(2, longest + 1):
            # A run's checksum continues that of the run one word shorter.
            sums = [zlib.crc32(b" " + word, before) for word, before in zip(words[size - 1:], sums)]
            inside = text[:len(sums)] == text[size - 1:]
            owners.append(text[:len(sums)][inside])
            found.append(np.array(sums, np.int64)[inside])
        yield np.bincount(text, minlength=len(starts)), np.concatenate(owners), np.concatenate(found) % buckets


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found in features(batch.column("text"), longest, buckets):
                total += np.bincount(found, minlength=buckets)
        return total
    total = summed(texts.select("text"), count)
    return np.zeros(buckets) if total is None else total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of each bucket's share in the target over that in the
    source, rounded down; every bucket counts one more than it holds."""
    all_source, all_target = source.sum() + len(source), target.sum() + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000,
             least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents so that they resemble the target texts.

    Per row of ``documents``: ``doc_id``, ``n_features`` (runs of 1 to
    ``longest`` words, repeats counted), ``weight``, ``score`` (weight and noise,
    both in thousandths) and ``rank`` (1, 2, ... for those drawn, highest score
    first, ties to the smaller id; else NULL).  Only documents of at least
    ``least_words`` words can be drawn, and ``percent`` counts them alone.

    The noise depends on ``seed`` and ``doc_id``, so a rerun draws the same
    documents and rows with equal ids and texts get equal scores.  A NULL id has
    noise of its own and comes last in ties.  A NULL or empty text has no
    features and weight 0.  A text is read whole; one is held in memory at a
    time.  Other columns are ignored, and without documents the result is empty.
    """
    gains = bucket_gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, sizes, weights = [], [], []
            for n_words, owner, found in features(batch.column("text"), longest, buckets):
                words.append(n_words)
                sizes.append(np.bincount(owner, minlength=len(n_words)))
                # Sums of whole numbers, exact in doubles up to 2 ** 53.
                weights.append(np.bincount(owner, gains[found], len(n_words)).astype(np.int64))
            if words:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(np.concatenate(c)) for c in (words, sizes, weights))],
                                                 ["doc_id", "n_words", "n_features", "weight"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    drawn = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    scored = stored(documents.select("doc_id", "text").mapInArrow(weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")
                    .withColumn("score", F.col("weight") + noise), "resampling-scores")

    able = scored.filter(F.col("n_words") >= least_words)
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    ranked = row_number(in_slices(able, order), order, "rank")
    unable = scored.filter(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    last = able.count() * percent // 100
    return ranked.select(*unable.columns).union(unable).select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= last, F.col("rank")).alias("rank"))
