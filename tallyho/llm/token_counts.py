"""Token counts that survive edits.

A text is cut into pre-tokens, the pieces that a byte-level BPE tokenizer
encodes one by one.  A segment tree over runs of pre-tokens holds characters
and tokens of every subtree.  An edit encodes only the runs that it touches,
plus as much context as the cuts between pre-tokens can depend on, and updates
the sums above them.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

#: How GPT-2 style vocabularies cut a text: contractions, letters, digits,
#: other characters, and white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens of a leaf, and the characters past its end that can move a cut.
LEAF = 64
CONTEXT = 3
#: Pre-tokens whose counts a worker remembers.
KNOWN = 500_000


class PieceCounts(dict):
    """The number of tokens of each pre-token, encoded when first asked for."""

    def __init__(self, path: str):
        import tiktoken
        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}
        self.encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.split = regex.compile(PATTERN)

    def __missing__(self, piece: str) -> int:
        if len(self) >= KNOWN:
            self.clear()
        self[piece] = count = len(self.encode(piece))
        return count


class SegmentTree:
    """Characters and tokens of a text's runs of pre-tokens.

    ``sums[1]`` is the root and ``sums[i]`` the sum of ``sums[2 * i]`` and
    ``sums[2 * i + 1]``; the second half are the leaves.
    """

    def __init__(self, sums: np.ndarray, counts: PieceCounts):
        self.sums, self.counts = sums, counts

    @classmethod
    def of(cls, text: str, counts: PieceCounts) -> SegmentTree:
        pieces = counts.split.findall(text)
        size = 1 << max(0, (-(-len(pieces) // LEAF) - 1).bit_length())
        sums = np.zeros((2 * size, 2), np.int64)
        if pieces:
            starts = np.arange(0, len(pieces), LEAF)
            for column, values in enumerate((map(len, pieces), map(counts.__getitem__, pieces))):
                sums[size:size + len(starts), column] = np.add.reduceat(np.fromiter(values, np.int64, len(pieces)), starts)
        while size > 1:
            sums[size // 2:size] = sums[size:2 * size].reshape(-1, 2, 2).sum(1)
            size //= 2
        return cls(sums, counts)

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < len(self.sums) // 2:
            node *= 2
            if at >= start + self.sums[node, 0] and self.sums[node + 1, 0]:
                start += int(self.sums[node, 0])
                node += 1
        return node, start

    def edit(self, text: str, start: int, removed: int, inserted: str) -> tuple[str, int]:
        """Replace ``removed`` characters of ``text`` from ``start`` on; returns
        the new text and how many characters were encoded."""
        start = min(max(start, 0), len(text))
        end = min(start + max(removed, 0), len(text))
        changed = text[:start] + inserted + text[end:]
        first, begin = self._leaf(max(0, start - CONTEXT))
        last, at = self._leaf(end)
        # Where the last touched leaf ends in the new text.
        until = at + int(self.sums[last, 0]) + len(changed) - len(text)
        reached, tokens = begin, 0
        for piece in self.counts.split.finditer(changed, begin):
            if reached == until:
                break
            tokens += self.counts[piece[0]]
            reached = piece.end()
            while until < reached:
                last += 1
                until += int(self.sums[last, 0])
        self.sums[first:last + 1] = 0
        self.sums[first] = reached - begin, tokens
        low, high = first // 2, last // 2
        while low:
            self.sums[low:high + 1] = self.sums[2 * low:2 * high + 2].reshape(-1, 2, 2).sum(1)
            low, high = low // 2, high // 2
        return changed, reached - begin


_COUNTS: dict[str, PieceCounts] = {}


def _piece_counts(path: str) -> PieceCounts:
    """This worker process's counts, which later tasks use again."""
    if path not in _COUNTS:
        _COUNTS[path] = PieceCounts(path)
    return _COUNTS[path]


def count_tokens(documents: DataFrame, tokenizer: str) -> DataFrame:
    """``documents`` with ``n_tokens`` and ``token_tree``, the segment tree that
    ``recount_tokens`` needs.

    ``tokenizer`` is the path of a ``.tiktoken`` rank file.  A NULL or empty
    text has no tokens.  All columns stay; columns of these two names are
    replaced.
    """
    documents = documents.drop("n_tokens", "token_tree")
    schema = StructType([*documents.schema, StructField("n_tokens", LongType()), StructField("token_tree", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _piece_counts(tokenizer)
        for batch in batches:
            trees = [SegmentTree.of(text.as_py() or "", counts) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([t.tokens for t in trees], pa.int64()), pa.array([t.sums.astype("<i8").tobytes() for t in trees], pa.binary())],
                [*batch.schema.names, "n_tokens", "token_tree"])

    return documents.mapInArrow(run, schema)


def recount_tokens(counted: DataFrame, tokenizer: str) -> DataFrame:
    """Apply each row's ``edits`` to its ``text`` and update ``n_tokens`` and
    ``token_tree`` without encoding the rest of the text.

    ``edits`` is an array of ``start``, ``removed`` and ``inserted``: characters
    replaced one edit after the other, each in the text that the last one left.
    Places beyond the text are its end, a NULL insertion is empty, and NULL edits
    change nothing.  ``encoded_chars`` is added: how much was encoded again.
    """
    counted = counted.drop("encoded_chars")
    schema = StructType([*counted.schema, StructField("encoded_chars", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _piece_counts(tokenizer)
        for batch in batches:
            texts, tokens, trees, encoded = [], [], [], []
            for text, sums, edits in zip(*(batch.column(c) for c in ("text", "token_tree", "edits"))):
                text, total = text.as_py(), 0
                tree = SegmentTree(np.frombuffer(sums.as_py(), "<i8").reshape(-1, 2).copy(), counts)
                for edit in edits.as_py() or ():
                    if edit:
                        text, n = tree.edit(text or "", edit["start"] or 0, edit["removed"] or 0, edit["inserted"] or "")
                        total += n
                texts.append(text)
                tokens.append(tree.tokens)
                trees.append(tree.sums.tobytes())
                encoded.append(total)
            new = {"text": pa.array(texts, pa.string()), "n_tokens": pa.array(tokens, pa.int64()), "token_tree": pa.array(trees, pa.binary())}
            names = batch.schema.names
            yield pa.RecordBatch.from_arrays(
                [*(new.get(name, batch.column(i)) for i, name in enumerate(names)), pa.array(encoded, pa.int64())], [*names, "encoded_chars"])

    return counted.mapInArrow(run, schema)
