"""Text quality from document statistics.

Random Fourier features approximate a Gaussian kernel over the statistics of a
text, a ridge regression on labelled documents scores them, and an isotonic
fit turns the scores into probabilities.  Both fits use sums over all labelled
rows, computed where the rows are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.sums import summed
from tallyho.llm.tables import stored
from tallyho.llm.words import chunks, text_bytes, word_hashes

#: Random features, ridge penalty per labelled row, and bins of the calibration.
FEATURES = 256
PENALTY = 1e-4
BINS = 1000

# Kinds of bytes: upper case, lower case, digit, space, line break, sentence
# mark, comma, bar, other symbol, first byte beyond ASCII, further byte.
_KIND = np.full(256, 8, np.int64)
for _kind, _bytes in enumerate([range(65, 91), range(97, 123), range(48, 58), b" \t\r\v\f", b"\n", b".?;:", b",'-", b"|"]):
    _KIND[[*_bytes]] = _kind
_KIND[128:192] = 10
_KIND[192:] = 9
_KINDS = 11
STATISTICS = _KINDS + 6


def statistics(column: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` numbers per text: the share of each kind of
    character, then the text's length, the length of its words and lines, and
    how often a word repeats the one, two or three before it."""
    data, offsets = text_bytes(column)
    out = np.zeros((len(column), STATISTICS))
    for first, last in chunks(offsets):
        part = data[offsets[first]:offsets[last]]
        at = offsets[first:last + 1] - offsets[first]
        rows = last - first
        text = np.repeat(np.arange(rows), np.diff(at))
        kinds = np.bincount(text * _KINDS + _KIND[part], minlength=rows * _KINDS).reshape(rows, _KINDS)
        hashes, words_at = word_hashes(part, at)
        words = np.diff(words_at)
        size = np.maximum(kinds.sum(1), 1)
        own = out[first:last]
        own[:, :_KINDS] = kinds / size[:, None]
        own[:, _KINDS] = np.log1p(words)
        own[:, _KINDS + 1] = np.log1p((size - kinds[:, 3] - kinds[:, 4]) / np.maximum(words, 1))
        own[:, _KINDS + 2] = np.log1p(words / (kinds[:, 4] + 1))
        word_text = np.repeat(np.arange(rows), words)
        for back in (1, 2, 3):
            same = (hashes[back:] == hashes[:-back]) & (word_text[back:] == word_text[:-back])
            own[:, _KINDS + 2 + back] = np.bincount(word_text[back:][same], minlength=rows) / np.maximum(words, 1)
    return out


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("statistics").to_pylist()), np.float32).reshape(-1, STATISTICS).astype(np.float64)


@dataclass
class QualityModel:
    """Scores statistics; ``levels`` are the calibrated scores of ``cuts``."""
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray
    levels: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        """Cosines whose products approximate a Gaussian kernel, and a constant."""
        z = np.cos(np.clip((x - self.mean) / self.scale, -8, 8) @ self.directions + self.phases) * np.sqrt(2 / FEATURES)
        return np.hstack([z, np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.features(x) @ self.weights, -0.5, 1.5)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1; a thousandth of it keeps the order of equally calibrated texts."""
        raw = self.raw(x)
        return 0.999 * np.interp(raw, self.cuts, self.levels) + 0.001 * (raw + 0.5) / 2


def isotonic(value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence closest to ``value`` (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for v, w in zip(value, weight):
        blocks.append([v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v2, w2, n2 = blocks.pop()
            v1, w1, n1 = blocks[-1]
            blocks[-1] = [(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2]
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def fit_quality(labelled: DataFrame, seed: int = 11) -> QualityModel:
    """Fit on all rows of ``statistics binary, label double``.  Without rows,
    every text scores one half."""
    def moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        total = None
        for batch in batches:
            x = _matrix(batch)
            part = np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)])
            total = part if total is None else total + part
        return total

    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(STATISTICS, FEATURES)) / np.sqrt(STATISTICS)
    phases = rng.uniform(0, 2 * np.pi, FEATURES)
    found = summed(labelled, moments)
    if found is None or not found[0]:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), directions, phases,
                            np.append(np.zeros(FEATURES), 0.5), np.array([0.0, 1.0]), np.array([0.5, 0.5]))
    rows, mean = found[0], found[1:STATISTICS + 1] / found[0]
    scale = np.sqrt(np.maximum(found[STATISTICS + 1:] / rows - mean ** 2, 0)) + 1e-3
    model = QualityModel(mean, scale, directions, phases, np.zeros(FEATURES + 1), np.zeros(0), np.zeros(0))

    def equations(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        total = None
        for batch in batches:
            z = model.features(_matrix(batch))
            part = np.hstack([z.T @ z, z.T @ batch.column("label").to_numpy(zero_copy_only=False)[:, None]])
            total = part if total is None else total + part
        return None if total is None else total.ravel()

    system = summed(labelled, equations).reshape(FEATURES + 1, FEATURES + 2)
    model.weights = np.linalg.solve(system[:, :-1] + PENALTY * rows * np.eye(FEATURES + 1), system[:, -1])

    def calibration(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        total = np.zeros(2 * BINS)
        for batch in batches:
            at = np.minimum(((model.raw(_matrix(batch)) + 0.5) / 2 * BINS).astype(int), BINS - 1)
            label = batch.column("label").to_numpy(zero_copy_only=False)
            total += np.concatenate([np.bincount(at, minlength=BINS), np.bincount(at, label, BINS)])
        return total

    count, good = summed(labelled, calibration).reshape(2, BINS)
    used = count > 0
    model.cuts = ((np.arange(BINS) + 0.5) / BINS * 2 - 0.5)[used]
    model.levels = isotonic(good[used] / count[used], count[used])
    return model


def score_quality(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Per document: ``doc_id``, ``row_key``, ``held_out``, ``score`` and ``predicted``.

    ``labels.quality`` (0 or 1) of a document is learnt from unless the crc32
    of its ``doc_id`` as text is divisible by 5 (``held_out``).  Scores depend
    on the text alone and lie between 0 and 1; ``predicted`` is 1 from
    ``threshold`` on.

    A NULL text scores as an empty one.  Conflicting labels of one document
    are averaged, NULL labels ignored.  Repeated rows get equal scores.  Other
    columns are ignored.  Without labels every text scores about one half.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = statistics(batch.column("text")).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), pa.array([row.tobytes() for row in x], pa.binary())],
                ["doc_id", "row_key", "statistics"])

    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    described = stored(documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text").mapInArrow(
        describe, "doc_id long, row_key long, statistics binary"), "text-statistics").withColumn("held_out", held_out)
    marks = labels.filter("quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("label"))
    model = fit_quality(stored(described.filter("not held_out").join(marks, "doc_id").select("statistics", "label"), "labelled"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value = model.score(_matrix(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row_key"), batch.column("held_out"), pa.array(value),
                 pa.array((value >= threshold).astype(np.int32))], ["doc_id", "row_key", "held_out", "score", "predicted"])

    return described.select("doc_id", "row_key", "held_out", "statistics").mapInArrow(
        score, "doc_id long, row_key long, held_out boolean, score double, predicted int")
