"""Harmonic packing of tokenized documents into fixed-length sequences.

A piece of ``n`` tokens belongs to class ``capacity // n``: that many of its
kind fit into one sequence.  A document is cut so that nearly all of its
tokens lie in pieces of exactly ``capacity // k`` tokens, which fill their
sequence; only a last small piece leaves a gap.  Every class fills its
sequences with a fixed number of pieces, so workers place pieces without
knowing what the others hold.  The few sequences that a class can't fill are
opened once more, and their pieces packed together.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.llm.tables import stored
from tallyho.llm.words import chunks, text_bytes, word_hashes, word_spans

#: Words, and parts of words, that one worker remembers the ids of.
KNOWN_WORDS = 2_000_000
KNOWN_PARTS = 200_000
#: Words and bytes handled at once.
_CHUNK_BYTES = 4_000_000


class WordEncoder:
    """Token ids of whole texts, each distinct word encoded once.

    For tokenizers that drop white space and see A-Z as a-z: the ids of a text
    are then those of its white-space separated words in a row, unless it holds
    a special token.
    """

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        # Words of Latin letters go straight to the merges: such a word is cut
        # by the file's own pattern, and its bytes stand for themselves as
        # characters, except that unprintable ones are shifted past 255.
        split = json.loads(self.tokenizer.to_str())["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(split).findall
        kept = {*range(33, 127), *range(161, 173), *range(174, 256)}
        shifted = [b for b in range(256) if b not in kept]
        self.byte_names = {b: 256 + i for i, b in enumerate(shifted)}
        tokens = [re.escape(t.content.encode()) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile(b"|".join(tokens)) if tokens else None
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.parts: dict[str, list[int]] = {}

    def _encode(self, word: str) -> list[int]:
        if not word.isascii() and max(word) > "\xff":
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        ids: list[int] = []
        for part in self.split(word.lower()):
            known = self.parts.get(part)
            if known is None:
                named = part if part.isascii() and part.isprintable() else part.encode().decode("latin-1").translate(self.byte_names)
                known = self.parts[part] = [t.id for t in self.tokenizer.model.tokenize(named)]
            ids += known
        return ids

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a batch of texts in a row, and each text's offsets into them."""
        ids, at = self._by_words(data, offsets)
        raw = data.tobytes()
        special = {int(np.searchsorted(offsets, m.start(), "right")) - 1 for m in self.special.finditer(raw)} if self.special else set()
        if special:
            # Special tokens are found in the text before it is cut into words.
            texts = np.split(ids, at[1:-1])
            for i in special:
                texts[i] = np.array(self.tokenizer.encode(raw[offsets[i]:offsets[i + 1]].decode(), add_special_tokens=False).ids, np.uint32)
            ids, at = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
        return ids, at

    def _by_words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes, at = word_hashes(data, offsets)
        if not len(hashes):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        distinct, where, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > KNOWN_WORDS:
            self.clear()
        slot = np.searchsorted(self.hashes, distinct)
        new = slot == len(self.hashes)
        new[~new] = self.hashes[slot[~new]] != distinct[~new]
        if new.any():
            starts, ends, _ = word_spans(data, offsets)
            raw = data.tobytes()
            if len(self.parts) > KNOWN_PARTS:
                self.parts.clear()
            found = [self._encode(raw[a:b].decode()) for a, b in zip(starts[where[new]].tolist(), ends[where[new]].tolist())]
            count = np.array([len(f) for f in found], np.int64)
            first = len(self.ids) + np.cumsum(count) - count
            self.ids = np.concatenate([self.ids, np.array([*chain.from_iterable(found)], np.uint32)])
            self.hashes = np.insert(self.hashes, slot[new], distinct[new])
            self.first = np.insert(self.first, slot[new], first)
            self.count = np.insert(self.count, slot[new], count)
            slot = np.searchsorted(self.hashes, distinct)
        count, first = self.count[slot][back], self.first[slot][back]
        ends = np.cumsum(count)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(first - ends + count, count)]
        return ids, np.concatenate([[0], ends])[at]


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of this worker process, which later tasks use again."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def cut(tokens: int, capacity: int, smallest: int = 32) -> list[int]:
    """Lengths of a document's pieces: full sequences, then up to two pieces
    that fill their class exactly, then the rest.  No piece is cut from less
    than ``smallest`` tokens."""
    pieces = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    for _ in range(2):
        if rest < smallest or capacity % rest == 0:
            break
        exact = capacity // (capacity // rest + 1)
        if rest - exact < smallest // 4:
            break
        pieces.append(exact)
        rest -= exact
    return pieces + [rest] * (rest > 0)


def _pieces(tokenizer: str, end_id: int, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for first, last in chunks(offsets, _CHUNK_BYTES):
                ids, at = encode(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
                row, start, length, crc, total = [], [], [], [], []
                for i in range(last - first):
                    own = np.append(ids[at[i]:at[i + 1]], np.uint32(end_id)).astype("<u4")
                    done = 0
                    for n in cut(len(own), capacity):
                        row.append(first + i)
                        start.append(done)
                        length.append(n)
                        crc.append(zlib.crc32(own[done:done + n]))
                        total.append(len(own))
                        done += n
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row, pa.int64())),
                     *(pa.array(x, pa.int64()) for x in (start, length, crc, total))],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
    return run


def first_fit(pieces: pd.DataFrame, capacity: int) -> np.ndarray:
    """A sequence number for each piece, the longest placed first."""
    room: list[int] = []
    out = np.zeros(len(pieces), np.int64)
    for i in np.argsort(-pieces["length"].to_numpy(), kind="stable"):
        n = int(pieces["length"].iat[i])
        at = next((k for k, r in enumerate(room) if r >= n), len(room))
        if at == len(room):
            room.append(capacity)
        room[at] -= n
        out[i] = at
    return out


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """All documents in sequences of at most ``capacity`` tokens.

    A document is its text's ids and then ``end_id``; ``tokenizer`` is the path
    of a tokenizer file that drops white space and lower-cases.  Per piece:
    ``doc_id``, ``start`` (ids of its document before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (its place there).

    A NULL or empty text is the end id alone.  Repeated rows and ids are packed
    as documents of their own.  Other columns are ignored; an empty table gives
    an empty result.
    """
    spark = documents.sparkSession
    pieces = documents.select("doc_id", "text").mapInArrow(
        _pieces(tokenizer, end_id, capacity),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")
    # Pieces are numbered within (class, slice); the slices are as many as the
    # session's shuffle partitions, so that one class is many tasks' work.
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = stored(pieces.withColumn("fits", F.floor(F.lit(capacity) / F.col("length")).cast("int"))
                    .withColumn("slice", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(slices)).cast("int")), "pieces")
    by_class = Window.partitionBy("fits").orderBy("slice")
    counts = pieces.groupBy("fits", "slice").agg(F.count("*").alias("n"))
    counts = counts.select("fits", "slice", (F.sum("n").over(by_class) - F.col("n")).alias("before"),
                           F.sum("n").over(Window.partitionBy("fits")).alias("of_class"))
    own = Window.partitionBy("fits", "slice").orderBy("doc_id", "start", "ids_crc32")
    placed = (pieces.withColumn("number", F.row_number().over(own) - 1).join(F.broadcast(counts), ["fits", "slice"])
              .withColumn("number", F.col("number") + F.col("before")))
    placed = placed.withColumn("full", F.col("number") < F.col("of_class") - F.col("of_class") % F.col("fits"))
    placed = stored(placed.drop("slice", "before", "of_class"), "placed-pieces")

    full = placed.filter("full").withColumn(
        "sequence_id", F.floor(F.col("number") / F.col("fits")) * (capacity + 1) + F.col("fits"))
    # A class leaves fewer pieces than fit into one sequence, so at most one
    # sequence's tokens for each class remain, however large the input.
    left = placed.filter("not full").groupBy(F.lit(0).alias("all")).applyInPandas(
        lambda rest: rest.assign(sequence_id=first_fit(rest, capacity) * (capacity + 1)), 
        full.schema)
    within = Window.partitionBy("sequence_id").orderBy("doc_id", "start", "ids_crc32", "number")
    return full.union(left).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        (F.sum("length").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")).alias("offset"))
