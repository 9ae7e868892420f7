"""Document operators against brute force on made-up texts."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyho.llm.components import components
from tallyho.llm.decontaminate import contamination
from tallyho.llm.language_model import LogBilinear, score_texts
from tallyho.llm.line_dedup import deduplicate_lines, similar
from tallyho.llm.packing import encoder, pack_documents
from tallyho.llm.sharding import shard_documents, shard_of
from tallyho.llm.similar_documents import _describe, one_of_each, similar_documents

LOWER = {65 + i: 97 + i for i in range(26)}


def _words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(LOWER))


def _rows(found) -> list[tuple]:
    return sorted(found, key=repr)


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_similar_documents_match_all_pairs(documents, texts, size, percent):
    sets = []
    for _, text in texts:
        words = _words(text)
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    least = {}
    for (doc_id, _), r in zip(texts, root):
        if doc_id is not None:
            least[r] = min(doc_id, least.get(r, doc_id))
    want = [(doc_id, len(s), least.get(r)) for (doc_id, _), s, r in zip(texts, sets, root)]
    got = similar_documents(documents, size, percent).select("doc_id", "n_shingles", "component_id").collect()
    assert _rows(map(tuple, got)) == _rows(want)


def test_small_sets_lose_no_link(spark):
    # Texts made up for the test: of each pair the second has words more at its end, up to the threshold.
    rng = random.Random(9)
    rows = []
    for pair in range(1500):
        size = rng.randint(1, 20)
        words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(size + 4 + size // 4)]
        rows += [(2 * pair, " ".join(words[:size + 4])), (2 * pair + 1, " ".join(words))]
    found = {r["doc_id"]: r["component_id"] for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 5, 80).collect()}
    assert all(found[i] == i - i % 2 for i in found) and len(found) == len(rows)


def test_python_gets_few_texts_at_once(spark, monkeypatch):
    def checked(words, percent):
        def run(batches):
            def small():
                for batch in batches:
                    assert len(batch) <= 1000
                    yield batch
            yield from _describe(words, percent)(small())
        return run
    monkeypatch.setattr("tallyho.llm.similar_documents._describe", checked)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    docs = spark.range(2500).selectExpr("id AS doc_id", "concat('text ', id) AS text").coalesce(1)
    assert similar_documents(docs).filter("component_id = doc_id").count() == 2500
    assert spark.conf.get(key) == before


def test_special_tokens_match_the_tokenizer():
    encode = encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Texts made up for the test.
    texts = ["a b", "one<|endoftext|>two <|ENDOFTEXT|>", "", "<|endoftext|>", "b a"]
    data = "".join(texts).encode()
    ids, at = encode(np.frombuffer(data, np.uint8), np.cumsum([0, *(len(t) for t in texts)]))
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [encode.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_one_document_of_each_group_stays(documents):
    kept = one_of_each(documents, 3, 90)
    assert kept.columns == documents.columns
    groups = similar_documents(kept, 3, 90).filter("n_shingles > 0 and doc_id is not null").groupBy("component_id").count()
    assert groups.filter("count > 1").count() == 0
    assert {91, 92, 93} <= {r["doc_id"] for r in kept.collect()}


def test_contamination_matches_a_scan(spark, documents, texts):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    spans = [" ".join(texts[i][1].split()[:n]) for i, n in ((1, 30), (2, 13), (3, 14), (96, 200))]
    items = [(1, spans[0], 0), (2, spans[1] + " end", 0), (10, spans[3], 0), (10, "two words", 0), (3, None, 0), (4, "...", 0), (5, "é", 0)]
    windows = collections.defaultdict(set)
    for item, text, _ in items:
        words = _words(text, pattern)
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i:i + size])].add(item)
    want = []
    for doc_id, text in texts:
        words, hit, found = _words(text, pattern), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if items_here := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    found |= items_here
        ids = ",".join(sorted(map(str, found)))
        want.append((doc_id, len(words), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(words)))
    benchmark = spark.createDataFrame(items, "item_id long, text string, words int")
    got = contamination(documents, benchmark).drop("row_key").collect()
    assert _rows(map(tuple, got)) == _rows(want)
    assert contamination(documents, benchmark.limit(0)).filter("contaminated or n_hit > 0").count() == 0


def test_near_identical_lines_stay_once(spark):
    # Lines made up for the test.
    line = "the quick brown fox jumps over the lazy dog while seventeen other animals are watching from the far side of the river"
    rows = [(2, line.replace("lazy", "hazy") + "\n\nown line of two", 1), (1, line + "\nmore", 2), (3, line, 3), (4, None, 4), (5, "", 5), (3, line, 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, band long")
    assert _rows(map(tuple, deduplicate_lines(df).collect())) == _rows(
        [(2, "\nown line of two", 1), (1, line + "\nmore", 2), (3, "", 3), (4, None, 4), (5, "", 5), (3, "", 3)])
    assert sorted(r[0] for r in deduplicate_lines(df, drop_emptied=True).select("doc_id").collect()) == [1, 2, 4, 5]
    assert deduplicate_lines(df.limit(0)).count() == 0


def test_copies_that_only_resemble_their_original_stay_once(spark):
    # Lines made up for the test: every copy has another word changed, so that two copies differ too much from each other.
    rng = random.Random(3)
    rows = []
    for group in range(5):
        line = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(36))
        for copy in range(40):
            at = rng.randrange(len(line) - 12)
            rows.append((100 * group + copy, line[:at] + "".join(rng.choices("ABCDEFGHIJ", k=12)) + line[at + 12:] if copy else line))
    kept = deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string"), drop_emptied=True)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 100, 200, 300, 400]


def test_short_lines_with_a_changed_character_stay_once(spark):
    # Lines made up for the test, of 50 to 90 characters.
    lines = ["The committee will meet again on the first Monday of May.", "Subscribe to our weekly letter for news, offers and events.",
             "All prices include sales tax and are subject to change without prior notice.",
             "Copyright by the authors; no part of this page may be copied without their permission."]
    rows = [(10 * i + at, line[:11 * at] + "#" + line[11 * at + 1:] if at else line) for i, line in enumerate(lines) for at in range(5)]
    kept = deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string"), drop_emptied=True)
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 10, 20, 30]


def test_packing_keeps_every_token_once(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = encoder(path).tokenizer
    pieces = pack_documents(documents, path, capacity=256).toPandas()
    for doc_id, text in texts:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = pieces[(pieces.doc_id == doc_id) if doc_id is not None else pieces.doc_id.isna()]
        for r in own[own.doc_tokens == len(ids)].drop_duplicates("start").itertuples():
            same = texts.count((doc_id, text)) >= 1 and sum(i == doc_id for i, _ in texts) == 1
            assert not same or r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length])
    assert pieces.length.sum() == sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in texts)
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all() and sequence.length.sum() <= 256


def test_shards_number_their_rows_and_grow_by_moves_to_the_new_one(spark, documents):
    rows = shard_documents(documents, 5).collect()
    for shard in {r["shard"] for r in rows}:
        own = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert own == list(range(len(own)))
    assert all(r["grown_shard"] in (r["shard"], 5) for r in rows) and len(rows) == documents.count()
    counts = {r["s"]: r["count"] for r in spark.range(20_000).select(shard_of(F.col("id"), [1, 0, 3]).alias("s")).groupBy("s").count().collect()}
    assert set(counts) == {0, 2} and abs(counts[2] / 20_000 - 0.75) < 0.02


def test_base_scores_match_counts_and_the_model_is_normalised(documents, texts):
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 10 == 0
    counts = collections.Counter(w for i, t in texts if not held(i) for w in [*_words(t), ""])
    total, distinct = sum(counts.values()), len(counts)
    log = lambda w: math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1)))
    want = [(i, held(i), len(_words(t)) + 1, sum(w in counts for w in [*_words(t), ""]), total, round(sum(map(log, [*_words(t), ""])), 3)) for i, t in texts]
    got = [(*r[:5], round(r["base_score"], 3)) for r in score_texts(documents).collect()]
    assert [x[:5] for x in _rows(got)] == [x[:5] for x in _rows(want)]
    assert np.allclose([x[5] for x in _rows(got)], [x[5] for x in _rows(want)], atol=2e-3)
    near, far, sums = LogBilinear(np.full(20, 0.05)).tables()
    assert np.allclose((10.0 ** (near[3] + far[4] - sums[3, 4])).sum(), 1, atol=1e-4)


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 5)]
    found = {r[0]: r[1] for r in components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}


def test_line_similarity_matches_sets():
    # Lines made up for the test, some of them empty, short or not in ASCII.
    rng = random.Random(3)
    lines = ["", "", "ab", "ab€", "ab€", "abcde"] + ["".join(rng.choices("abc dé€", k=rng.randrange(3, 90))) for _ in range(300)]
    others = ["", "x", "ab", "ab€", "ab", "abcdef"] + [line[:at] + "#" * rng.randrange(3) + line[at:] for line in lines[6:] for at in [rng.randrange(len(line))]]

    def shingles(line):
        return {line[i:i + 5] for i in range(max(1, len(line) - 4))}

    expected = [len(shingles(a) & shingles(b)) >= 0.8 * len(shingles(a) | shingles(b)) for a, b in zip(lines, others)]
    assert similar(pa.array(lines), pa.array(others)).tolist() == expected
    assert 50 < sum(expected) < 300
