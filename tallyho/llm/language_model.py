"""Log-bilinear language model scores of whole texts.

The model predicts the class of each word from the two words before it.  The
most frequent words are classes of their own, all others are grouped by how
they end.  A word's probability is its class's times its share of the class.
Class vectors are trained with noise-contrastive estimation on every partition
of the training texts and averaged.  Because the model is bilinear, the
normalising sums of all contexts are a single matrix product, so scoring a
word is three look-ups, and its log-probability is exactly normalised.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.sums import summed
from tallyho.llm.tables import stored
from tallyho.llm.words import chunks, mix, text_bytes, word_hashes, word_spans

#: Classes: the end of a text, the frequent words, and the endings of others.
FREQUENT, ENDINGS = 767, 256
CLASSES = 1 + FREQUENT + ENDINGS
#: Words whose counts every worker holds; other words' counts are joined.
COMMON = 100_000
#: Vector length, texts' words and noise words of a training step, and the
#: steps that a small partition repeats its words for.
WIDTH, STEP, NOISE, LEAST_STEPS = 24, 2048, 40, 1500
#: Added to every count, also to that of one unseen word.
PRIOR = 0.1


def _encoded(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For ranges of texts: word hashes, the classes of their endings, and the
    texts' offsets into both."""
    data, offsets = text_bytes(column)
    for first, last in chunks(offsets):
        part, at = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        hashes, words_at = word_hashes(part, at)
        starts, ends, _ = word_spans(part, at)
        final = part[ends - 1].astype(np.uint64) if len(ends) else np.zeros(0, np.uint64)
        before = np.where(ends - starts > 1, part[np.maximum(ends - 2, 0)], 0).astype(np.uint64) if len(ends) else final
        endings = mix(final + (before << np.uint64(8)) + np.uint64(1)) % np.uint64(ENDINGS)
        yield first, last, hashes, (endings.astype(np.int64) + 1 + FREQUENT), words_at


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of a few texts at a time, with their ending's class and count."""
    for batch in batches:
        for first, last, hashes, endings, _ in _encoded(batch.column("text")):
            words, where, count = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(endings[where].astype(np.int32)), pa.array(count)], ["word", "ending", "count"])


@dataclass
class Vocabulary:
    """``words`` are the common words' hashes in order, with ``counts`` and
    ``classes``; ``texts``, ``tokens`` and ``distinct`` describe all training tokens, and
    ``inside`` is the log10 of each class's total of counts."""
    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    texts: int
    tokens: int
    distinct: int
    inside: np.ndarray
    unigram: np.ndarray

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place among the common words, and whether it is one."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return at, self.words[at] == hashes


def _vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    top = counts.orderBy(F.desc("count"), "word").limit(COMMON).toPandas()
    words = top["word"].to_numpy().astype(np.int64).view(np.uint64)
    classes = top["ending"].to_numpy().astype(np.int64)
    classes[:FREQUENT] = np.arange(1, min(FREQUENT, len(top)) + 1)
    total = np.zeros(CLASSES)
    distinct = np.zeros(CLASSES)
    for r in counts.groupBy("ending").agg(F.sum("count").alias("n"), F.count("*").alias("v")).collect():
        total[r["ending"]], distinct[r["ending"]] = r["n"], r["v"]
    tokens, words_seen = int(total.sum()) + texts, int(distinct.sum()) + (texts > 0)
    frequent = top[:FREQUENT]
    np.subtract.at(total, frequent["ending"].to_numpy(), frequent["count"].to_numpy())
    np.subtract.at(distinct, frequent["ending"].to_numpy(), 1)
    total[0], total[1:len(frequent) + 1] = texts, frequent["count"]
    order = np.argsort(words)
    return Vocabulary(words[order], top["count"].to_numpy().astype(float)[order], classes[order], texts, tokens, words_seen,
                      np.log10(total + PRIOR * (distinct + 1)), (total + PRIOR) / (total + PRIOR).sum())


def _contexts(classes: np.ndarray, words_at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's classes with its end, and the classes one and two before;
    before a text stands an end."""
    texts = len(words_at) - 1
    stream = np.zeros(len(classes) + texts, np.int64)
    ends = words_at[1:] + np.arange(texts)
    inside = np.ones(len(stream), bool)
    inside[ends] = False
    stream[inside] = classes
    one = np.concatenate([[0], stream[:-1]])
    two = np.concatenate([[0], one[:-1]])
    two[np.concatenate([[0], ends[:-1] + 1])] = 0
    return stream, one, two


class LogBilinear:
    """``one`` and ``two`` are context vectors of the classes before a word,
    ``target`` and ``bias`` belong to the predicted class."""

    def __init__(self, unigram: np.ndarray, seed: int = 3):
        rng = np.random.default_rng(seed)
        size = (len(unigram), WIDTH)
        self.one, self.two, self.target = (rng.normal(scale=0.1, size=size).astype(np.float32) for _ in range(3))
        self.bias = np.log(unigram).astype(np.float32)
        self.noise = unigram
        self.seen = [np.full(len(unigram), 1e-2, np.float32) for _ in range(4)]

    def _move(self, which: int, table: np.ndarray, rows: np.ndarray, gradient: np.ndarray, rate: float) -> None:
        """Add up the gradients of equal rows, and step by how often a row moved."""
        order = np.argsort(rows, kind="stable")
        ranked = rows[order]
        starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        total = np.add.reduceat(gradient[order], starts, axis=0)
        rows = ranked[starts]
        self.seen[which][rows] += (total ** 2).mean(axis=1) if total.ndim > 1 else total ** 2
        step = rate / np.sqrt(self.seen[which][rows])
        table[rows] += total * (step[:, None] if total.ndim > 1 else step)

    def train(self, word: np.ndarray, one: np.ndarray, two: np.ndarray, rng: np.random.Generator, rate: float = 0.1) -> None:
        """One step: tell the words from noise drawn by their frequency."""
        noise = rng.choice(len(self.noise), NOISE, p=self.noise)
        context = self.one[one] + self.two[two]
        log_noise = np.log(NOISE * self.noise).astype(np.float32)
        real = 1 / (1 + np.exp(np.clip((context * self.target[word]).sum(1) + self.bias[word] - log_noise[word], -30, 30)))
        false = -1 / (1 + np.exp(-np.clip(context @ self.target[noise].T + (self.bias - log_noise)[noise], -30, 30)))
        towards = real[:, None] * self.target[word] + false @ self.target[noise]
        rows = np.concatenate([word, noise])
        self._move(0, self.target, rows, np.concatenate([real[:, None] * context, false.T @ context]), rate)
        self._move(1, self.bias, rows, np.concatenate([real, false.sum(0)]), rate / 4)
        self._move(2, self.one, one, towards, rate)
        self._move(3, self.two, two, towards, rate)

    def parameters(self) -> np.ndarray:
        return np.concatenate([self.one.ravel(), self.two.ravel(), self.target.ravel(), self.bias])

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """log10 weights of (one before, word) and (two before, word), and
        log10 sums over all words for every context."""
        near = self.one.astype(np.float64) @ self.target.T.astype(np.float64) + self.bias
        far = self.two.astype(np.float64) @ self.target.T.astype(np.float64)
        near -= near.max(1, keepdims=True)
        far -= far.max(1, keepdims=True)
        sums = np.log10(np.maximum(np.exp(near) @ np.exp(far).T, 1e-300))
        return tuple((x / np.log(10)).astype(np.float32) for x in (near, far)) + (sums.astype(np.float32),)


def _fit(training: DataFrame, vocabulary: Vocabulary) -> LogBilinear:
    def run(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        model, rng, steps, tokens = LogBilinear(vocabulary.unigram), np.random.default_rng(1), 0, 0
        kept: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for _, _, hashes, endings, words_at in _encoded(batch.column("text")):
                at, known = vocabulary.look_up(hashes)
                classes = np.where(known, vocabulary.classes[at], endings) if len(vocabulary.words) else endings
                stream = _contexts(classes, words_at)
                order = rng.permutation(len(stream[0]))
                stream = tuple(x[order] for x in stream)
                tokens += len(order)
                if steps < LEAST_STEPS:
                    kept.append(stream)
                for i in range(0, len(order), STEP):
                    model.train(*(x[i:i + STEP] for x in stream), rng)
                    steps += 1
        while kept and steps < LEAST_STEPS:
            for stream in kept:
                for i in range(0, len(stream[0]), STEP):
                    model.train(*(x[i:i + STEP] for x in stream), rng)
                    steps += 1
        return np.append(model.parameters() * tokens, tokens) if tokens else None

    model = LogBilinear(vocabulary.unigram)
    total = summed(training, run)
    if total is not None:
        average = (total[:-1] / total[-1]).astype(np.float32)
        size = CLASSES * WIDTH
        model.one, model.two, model.target = (average[i * size:(i + 1) * size].reshape(CLASSES, WIDTH) for i in range(3))
        model.bias = average[3 * size:]
    return model


def score_texts(documents: DataFrame) -> DataFrame:
    """Log10 probabilities of every whole text.

    Tokens are words (runs of characters other than ASCII white space, A-Z in
    lower case) and an end after each text.  Documents whose crc32 of the
    ``doc_id`` as text is divisible by 10 are ``held_out``; all others train the
    model, and their tokens are counted.  Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (from smoothed token frequencies alone) and ``score`` (the
    model's).

    A NULL text is an empty one, which is just its end.  Every row is a
    document of its own, also if rows or ids repeat; a NULL ``doc_id`` isn't
    held out.  Other columns are ignored.  An empty table gives an empty result.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    texts = documents.select("doc_id", "text", held_out.alias("held_out"))
    training = texts.filter("not held_out").select("text")
    counts = stored(training.mapInArrow(_count, "word long, ending int, count long")
                    .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("count").alias("count")), "word-counts")
    vocabulary = _vocabulary(counts, training.count())
    near, far, sums = _fit(training, vocabulary).tables()
    scale = np.log10(vocabulary.tokens + PRIOR * (vocabulary.distinct + 1))
    log_counts = np.log10(vocabulary.counts + PRIOR)
    log_end = np.log10(vocabulary.texts + PRIOR)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, last, hashes, endings, words_at in _encoded(batch.column("text")):
                texts = last - first
                at, known = vocabulary.look_up(hashes)
                classes = np.where(known, vocabulary.classes[at], endings) if len(vocabulary.words) else endings
                own_count = np.where(known, log_counts[at], 0.0) if len(vocabulary.words) else np.zeros(len(hashes))
                stream, one, two = _contexts(classes, words_at)
                by_class = near[one, stream] + far[two, stream] - sums[one, two]
                text = np.repeat(np.arange(texts), np.diff(words_at))
                streamed = np.repeat(np.arange(texts), np.diff(words_at) + 1)
                base = np.bincount(text, own_count, texts)
                model = np.bincount(streamed, by_class, texts)
                # Words of an ending's class share its probability by their counts.
                shared = classes > FREQUENT
                model += np.bincount(text[shared], (own_count - vocabulary.inside[classes])[shared], texts)
                # Counts of rarer words come by a join; each text lists them once.
                rare, where = hashes[~known], text[~known]
                order = np.lexsort((rare, where))
                rare, where = rare[order], where[order]
                new = np.concatenate([[True], (rare[1:] != rare[:-1]) | (where[1:] != where[:-1])]) if len(rare) else np.zeros(0, bool)
                starts = np.flatnonzero(new)
                times = np.diff(np.append(starts, len(rare)))
                lists = pa.array(np.searchsorted(where[starts], np.arange(texts + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(texts)), batch.column("doc_id").slice(first, texts), batch.column("held_out").slice(first, texts),
                     pa.array(np.diff(words_at) + 1), pa.array(np.bincount(text[known], minlength=texts)), pa.array(base), pa.array(model),
                     pa.ListArray.from_arrays(lists, pa.array(rare[starts].view(np.int64))), pa.ListArray.from_arrays(lists, pa.array(times.astype(np.int32)))],
                    ["row", "doc_id", "held_out", "n_tokens", "common", "base", "model", "rare", "times"])
                row += texts

    scored = stored(texts.mapInArrow(
        score, "row long, doc_id long, held_out boolean, n_tokens long, common long, base double, model double, rare array<long>, times array<int>"), "partly-scored")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("row", F.col("w.rare").alias("word"), F.col("w.times").alias("times"))
    joined = rare.join(counts.select("word", "count"), "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("count").isNotNull(), F.col("times")).otherwise(0)).alias("known"),
        F.sum(F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + PRIOR)).alias("logs"))
    logs, end = F.coalesce("logs", F.lit(0.0)), int(vocabulary.texts > 0)
    return scored.drop("rare", "times").join(joined, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("common") + F.coalesce("known", F.lit(0)) + end).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs + float(log_end) - F.col("n_tokens") * float(scale)).alias("base_score"),
        (F.col("model") + logs).alias("score"))
