"""Resampling, mixing and collocations against plain versions on made-up texts."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyho.llm.collocations import collocations
from tallyho.llm.mixing import mix_sources
from tallyho.llm.resampling import features, resample

LOWER = {65 + i: 97 + i for i in range(26)}


def _rows(found) -> list[tuple]:
    return sorted(map(tuple, found), key=repr)


@pytest.mark.parametrize("longest, least", [(1, 20), (3, 5)])
def test_resampling_matches_a_plain_version(spark, documents, texts, longest, least):
    def buckets(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 100 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    target = [texts[3][1], texts[4][1] + "  É", None, ""]
    own, other = (collections.Counter(b for t in side for b in buckets(t)[1]) for side in ([t for _, t in texts], target))
    all_own, all_other = own.total() + 100, other.total() + 100
    gain = [math.floor(1000 * math.log((other[b] + 1) * all_own / ((own[b] + 1) * all_other))) for b in range(100)]
    rows = []
    for doc_id, text in texts:
        words, found = buckets(text)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        rows.append((words, doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[0] >= least), key=lambda r: (-r[4], r[1] is None, r[1] or 0))
    got = resample(documents, spark.createDataFrame([(t, 1) for t in target], "text string, weight int"), percent=25, longest=longest, buckets=100, least_words=least)
    assert _rows(r[:4] for r in got.collect()) == _rows(r[1:] for r in rows)
    drawn = sorted((r for r in got.collect() if r["rank"]), key=lambda r: r["rank"])
    assert [(r["doc_id"], r["score"], r["rank"]) for r in drawn] == [(r[1], r[4], i + 1) for i, r in enumerate(able[:len(able) * 25 // 100])]
    assert resample(documents.limit(0), documents).count() == 0
    assert resample(documents, documents.limit(0)).filter("rank is not null").count() == sum(r[0] >= 20 for r in rows) // 10


def test_runs_of_words_end_with_their_text():
    # Texts made up for the test; an empty one lies between two others.
    (words, owner, found), = features(pa.array(["a b", None, "C", "", "c d e"]), 2, 1 << 32)
    assert words.tolist() == [2, 0, 1, 0, 3]
    assert collections.Counter(zip(owner.tolist(), found.tolist())) == collections.Counter(
        (t, zlib.crc32(f)) for t, f in [(0, b"a"), (0, b"b"), (0, b"a b"), (2, b"c"), (4, b"c"), (4, b"d"), (4, b"e"), (4, b"c d"), (4, b"d e")])


def _targets(sizes: dict, weights: tuple, share: float, limit: float) -> dict:
    """Targets shared out step by step, the excess of full sources each time."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, target, open_ = share * sum(sizes.values()), {}, set(sizes)
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total >= limit * sizes[s]}
        for s in full or open_:
            target[s] = limit * sizes[s] if full else left * weight[s] / total
        left -= sum(target[s] for s in full)
        open_ -= full or open_
    return target


def test_sources_come_near_their_targets(spark):
    rng = random.Random(8)
    # Documents made up for the test: one source holds a third, one has no words, one no name.
    rows = [(i, rng.choices(["b", "a", "é", None, "tiny", "empty"], [30, 20, 15, 15, 1, 3])[0], rng.choice([1, 5, 30, 200])) for i in range(3000)]
    rows = [(i, s, None if s == "empty" else " ".join(["x"] * n) + "\x0b \n") for i, s, n in rows]
    rows += [(3000, "a", ""), (None, "a", "x y"), rows[0], rows[0]]
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, source string, text string, size int, target int")
    mixed = mix_sources(df)
    found = mixed.collect()
    size = lambda t: len((t or "").split())
    sizes = collections.Counter()
    for _, s, t in rows:
        sizes[s] += size(t)
    want = _targets(sizes, (5, 2, 1), 1.5, 2)
    assert _rows((r["doc_id"], r["source"], r["size"], r["source_size"]) for r in found) == _rows((i, s, size(t), sizes[s]) for i, s, t in rows)
    taken = collections.Counter()
    for r in found:
        assert math.isclose(r["target"], want[r["source"]], rel_tol=1e-9) and r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 2
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - want[s]) <= 200 for s in want)
    assert _rows(mix_sources(df.repartition(7)).collect()) == _rows(found)
    assert mix_sources(df.limit(0)).count() == 0


def test_collocations_match_a_full_count(spark):
    rng = random.Random(6)
    # Texts made up for the test: few words, so that phrases repeat; some phrases occur only within longer ones.
    words = ["ab", "Ba", "c", "é", "d-d", "x\x00", "(e)"]
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"]) for _ in range(rng.randint(0, 60)))
    rows = [(rng.choice(["en", "fr", None]), text() + rng.choice(["", " red hot chilli pan lids", "hot dog"])) for _ in range(400)] + [("en", None), ("de", ""), ("und", "c c")]
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, t in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (t or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(found)
            counts[lang or "und"].update(tuple(found[i:i + n]) for n in range(1, 6) for i in range(len(found) - n + 1))
    want = []
    for lang, f in counts.items():
        candidates = {p for p, a in f.items() if len(p) > 1 and a >= 20}
        within = {p[i:j] for p in candidates for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p[i:j]] == f[p]}
        scored = []
        for p in candidates - within:
            score, k = min((1000 * f[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        want += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:50])]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, phrase string")
    assert _rows(collocations(df, least=20, top=50).collect()) == _rows(want)
    assert collocations(df.limit(0)).count() == 0
