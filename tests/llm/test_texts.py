"""Pages, vectors, quality scores and token counts on made-up inputs."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from tallyho.llm import main_text as main_text_module
from tallyho.llm.main_text import blocks, main_text
from tallyho.llm.quality import isotonic, score_quality
from tallyho.llm.token_counts import PieceCounts, SegmentTree, count_tokens, recount_tokens
from tallyho.llm.vector_search import nearest_vectors

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_main_text_of_marked_and_unmarked_pages(spark):
    # Pages made up for the test.
    article = ('<html><head><title>T</title><script>var a="</p>";</script></head><body><nav>Menu</nav><div class="ad">Buy</div><article><h1>A &amp;  B</h1>'
               '<p><b>one<br>two<p>th<i>re</i>e<aside>side</aside><section class="comments"><p>nice</p></section></article><footer>F</footer></body></html>')
    frame = "<div>all rights to this small site are reserved by its owners</div>"
    rows = [(1, "http://a.org/1", article), (2, "http://a.org/2", article), (3, "http://b.org/1", f"<div>first own text</div>{frame}"),
            (4, "http://b.org/2", f"<div>second own text</div>{frame}"), (5, None, None), (6, "x", ""), (3, "http://b.org/1", f"<div>first own text</div>{frame}")]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"], r["text"], r["n_chars"]) for r in found) == [
        (1, "A & B\none two\nthree", 19), (2, "A & B\none two\nthree", 19), (3, "first own text", 14), (3, "first own text", 14),
        (4, "second own text", 15), (5, "", 0), (6, "", 0)]


def test_copied_pages_without_markup_keep_their_text(spark):
    # Pages made up for the test; the second is a copy under another id and address.
    story = "the old mill by the river was sold to a young baker from the next town"
    frame = "<div>all rights to this small site are reserved by its owners</div>"
    rows = [(1, "http://a.org/1", f"<p>{story}</p>{frame}"), (2, "http://a.org/copy", f"<p class=x>{story}</p>{frame}"), (3, "http://a.org/3", f"<p>other news</p>{frame}"),
            (4, "http://b.org/1", f"<p>{story}</p>"), (5, "http://b.org/2", f"<p>{story}</p>")]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"], r["text"]) for r in found) == [(1, story), (2, story), (3, "other news"), (4, story), (5, story)]


@pytest.mark.parametrize("bundle", [100, 4])
def test_a_notice_on_most_articles_of_a_site_is_boilerplate(spark, monkeypatch, bundle):
    # Pages made up for the test.  No class name marks the notice; fewer than half of the articles quote the passage.
    monkeypatch.setattr(main_text_module, "BUNDLE", bundle)
    notice = "please support our small paper with a gift of any size today"
    quote = "we shall build the bridge before the winter comes to the valley"
    rows, want = [], []
    for site, pages in (("a", 12), ("b", 9)):
        for i in range(pages):
            own = f"Summary\nstory {i} of site {site}" + f"\n{quote}" * (i % 3 == 0)
            body = "".join(f"<p>{text}</p>" for text in [*own.split("\n"), *[notice] * (i != 5)])
            rows += [(100 * (site == "b") + i, f"http://{site}.org/{i}", f"<article>{body}</article>")]
            want += [(rows[-1][0], own if site == "a" or i == 5 else f"{own}\n{notice}")]
    copies = [(1000 + i, "http://a.org/copy", rows[5][2]) for i in range(30)]
    found = main_text(spark.createDataFrame(rows + copies, "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"], r["text"]) for r in found) == sorted(want + [(i, want[5][1]) for i, _, _ in copies])


def test_end_tags_may_be_left_out():
    # Markup made up for the test.
    cases = {"<article><p class=ad>Buy now<p>Real text here.<p>More text.</article>": ["Real text here.", "More text."],
             '<article><ul><li class="share">Share<li>First<li>Second</ul>End</article>': ["First", "Second", "End"],
             "<article><table><tr><td class=ad>Ad<td>Cell<tr><td>Next</table></article>": ["Cell", "Next"],
             "<article><p>super<wbr>market</article>": ["supermarket"], "<article><p title=it's>Hello</article>": ["Hello"],
             '<article><p title="a>b" class=\'x>y\'>Hello</p><div class="ad"><p>Buy<p>now</div>you</article>': ["Hello", "you"]}
    for page, want in cases.items():
        assert [text for text, _ in blocks(page)] == want, page


def test_ties_go_to_the_smaller_ids(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=8)
    rows = [(i, (base * (1 + i / 7)).tolist()) for i in range(20)] + [(i, rng.normal(size=8).tolist()) for i in range(20, 60)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(df, df.filter("vec_id = 0")).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [1, 2, 3, 4, 5]


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=16).tolist() for i in range(1200)}
    for i in range(300, 340):
        vectors[i] = vectors[7]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] + [1.0] * 15), (2004, []), (7, vectors[7])]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    found = nearest_vectors(df, df.filter("vec_id % 20 = 0")).toPandas()
    unit = np.array([vectors[i] for i in range(1200)])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for i in range(0, 1200, 20):
        scores = (unit @ unit[i]).round(12)
        scores[i] = -2
        best = np.lexsort((np.arange(1200), -scores))[:5]
        own = found[found.query_id == i].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        hits += len({*best} & {*own.vec_id})
    assert hits >= 0.95 * 300
    assert found[found.query_id == 300].sort_values("rank").vec_id.tolist() == [7, 301, 302, 303, 304]


def test_quality_is_learnt_from_labels(spark):
    rng = random.Random(1)
    good = lambda: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(20, 90))) + "."
    bad = lambda: " ".join(["SPAM!!"] * rng.randint(20, 90))
    rows = [(i, good() if i % 3 else bad()) for i in range(600)] + [(None, "x"), (1000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(5, None)], "doc_id long, quality int")
    found = [r for r in score_quality(docs, labels).collect() if r["held_out"] and r["doc_id"] < 600]
    assert len(found) > 80 and all(r["predicted"] == int(r["doc_id"] % 3 > 0) for r in found)
    assert score_quality(docs, labels.limit(0)).count() == 602
    assert isotonic(np.array([1.0, 3, 2, 4]), np.ones(4)).tolist() == [1, 2.5, 2.5, 4]


def test_edited_trees_count_like_new_texts(spark):
    counts, rng = PieceCounts(RANKS), random.Random(1)
    make = lambda n: "".join(rng.choice("ab 's 're\n\t12,.é  X") for _ in range(n))
    for _ in range(600):
        text = make(rng.choice([0, 3, 50, 900]))
        tree = SegmentTree.of(text, counts)
        for _ in range(4):
            text, _ = tree.edit(text, rng.randrange(len(text) + 3), rng.choice([0, 1, 5, 200]), make(rng.choice([0, 1, 2, 9, 300])))
            assert tree.tokens == len(counts.encode(text)) and tree.sums[1, 0] == len(text)
    df = spark.createDataFrame([(1, "some text here", [(5, 4, "words"), None]), (2, None, None), (3, "", [(9, 9, "new")])],
                               "doc_id long, text string, edits array<struct<start:int,removed:int,inserted:string>>")
    found = {r["doc_id"]: r for r in recount_tokens(count_tokens(df, RANKS), RANKS).collect()}
    assert found[1]["text"] == "some words here" and found[1]["n_tokens"] == len(counts.encode("some words here"))
    assert found[2]["text"] is None and found[2]["n_tokens"] == 0 and found[3]["text"] == "new"
