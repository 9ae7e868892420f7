"""The main text of web pages.

A page is cut into blocks of text.  Where the markup says which part is the
article, only that part without its notices, forms and comments is read on.
Then the site decides: the words of a host's pages form one token stream, its
suffixes are brought together by their first tokens, and runs of tokens that
recur on distinct pages are boilerplate.  What remains of a page is its main
text.

How often a run must recur depends on the markup.  Without an article, two
pages are enough.  Articles quote each other and share passages, so there only
a run on most of the site's pages is boilerplate, such as a notice that no
class name marks.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.llm.columns import let
from tallyho.llm.tables import small_side, stored

#: Tokens that a run on two pages must have to be boilerplate.
RUN = 8
#: Different articles that a site must have for its runs to be judged by how
#: many of them they are on.
SITE_PAGES = 10
#: Articles of one site whose runs are first counted together, and how many such
#: bundles a task gets on a large table.
BUNDLE = 100
TASK_BUNDLES = 20

_TAG = re.compile(r"<!--.*?(?:-->|$)|<![^>]*>|<\?[^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>", re.S)
_RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "title", "textarea", "noscript", "template", "iframe", "svg")}
_NAMES = re.compile(r"""(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPLIT = re.compile(r"[^a-z0-9]+")
# Elements that never hold main text, and names that mark such a part.
_ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "object", "audio", "video"}
_ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                "consent", "cookie", "cookies", "disclaimer", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
                "notice", "popup", "promo", "related", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe",
                "complementary", "contentinfo", "header", "masthead", "toolbar", "widget"}
_ARTICLE_NAMES = {"articlebody", "main"}
_BLOCK = {"address", "article", "blockquote", "body", "dd", "details", "div", "dl", "dt", "figcaption", "figure", "h1", "h2", "h3", "h4",
          "h5", "h6", "head", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul"}
_SPACED = {"br", "td", "th", "img"}
# Elements that a start tag ends, as their own end tags may be left out, and
# those beyond which it ends none.  Any block ends a paragraph.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}), "tr": ({"tr", "td", "th"}, {"table"})}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


def blocks(page: str) -> list[tuple[str, str, bool]]:
    """The blocks outside menus, notices and the like, in page order: the text,
    the text's place (``article`` or ``page``), with white space as one space."""
    out: list[tuple[str, bool]] = []
    text: list[str] = []
    open_elements: list[tuple[str, bool, bool]] = []
    hidden = inside = 0
    at = 0

    def close_block() -> None:
        words = " ".join("".join(text).split())
        text.clear()
        if words:
            out.append((words, inside > 0))

    def close_elements(names: set[str], within: set[str]) -> None:
        """Close the innermost element of these names and what was left open in
        it, unless it lies outside an element of ``within``."""
        nonlocal hidden, inside
        for depth in range(len(open_elements) - 1, -1, -1):
            if open_elements[depth][0] in names:
                for _, hides, holds in open_elements[depth:]:
                    hidden -= hides
                    inside -= holds
                del open_elements[depth:]
                return
            if open_elements[depth][0] in within:
                return

    while True:
        tag = _TAG.search(page, at)
        if not hidden:
            text.append(html.unescape(page[at:tag.start() if tag else len(page)]))
        if not tag:
            close_block()
            return out
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name in _SPACED:
            text.append(" ")
        if name in _BLOCK or name in _ASIDE:
            close_block()
        if tag[1]:
            close_elements({name}, set())
            continue
        if name in _ENDS:
            close_elements(*_ENDS[name])
        elif name in _BLOCK or name in _ASIDE:
            close_elements({"p"}, (_BLOCK | _ASIDE) - {"p"})
        if name in _RAW:
            end = _RAW[name].search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in _VOID or tag[3].endswith("/"):
            continue
        names = {word for found in _NAMES.findall(tag[3]) for word in _SPLIT.split("".join(found).lower())}
        hides = bool(names & _ASIDE_NAMES) and name not in ("html", "body") or name in _ASIDE and not (name == "header" and inside)
        holds = name in ("article", "main") or bool(names & _ARTICLE_NAMES)
        if hides or holds or name in _BLOCK or name in _ASIDE:
            open_elements.append((name, hides, holds and not hides))
            hidden += hides
            inside += holds and not hides


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every page's blocks, only those of the article if the page is ``marked``."""
    for batch in batches:
        marked, texts = [], []
        for value in batch.column("html"):
            found = blocks(value.as_py() or "")
            article = [text for text, inside in found if inside]
            marked.append(bool(article))
            texts.append(article or [text for text, _ in found])
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(marked, pa.bool_()), pa.array(texts, pa.list_(pa.string()))],
            ["page_id", "url", "marked", "blocks"])


def _start(words: Column, at: Column) -> Column:
    """The first tokens, hashed, of the suffix at a position counted from 0."""
    return F.xxhash64(F.slice(words, at + 1, RUN))


def _outside(words: Column, starts: Column) -> Column:
    """The words that no run from one of these positions covers."""
    return F.filter(words, lambda w, i: ~F.exists(starts, lambda s: (s <= i) & (i < s + RUN)))


def _full_runs(words: Column) -> Column:
    """The positions of a block that a whole run follows."""
    return F.when(F.size(words) >= RUN, F.sequence(F.lit(0), F.size(words) - RUN)).otherwise(F.array().cast("array<int>"))


def _site_runs(articles: DataFrame) -> DataFrame:
    """``host`` and ``site_runs``, the starts of the runs that are on more than
    half of a site's different articles.

    Such a run is on more than its share of pages in one bundle of them at
    least.  So runs are counted within bundles first, where each page is sent
    once, as two bytes a word.  Only the few runs found there are counted over
    the whole site, by their words.
    """
    keys = stored(articles.select("host", "page_key", "page_id"), "article-keys")
    sites = (keys.groupBy("host").agg(F.count_distinct("page_key").alias("pages")).filter(F.col("pages") >= SITE_PAGES)
             .withColumn("bundles", F.ceil(F.col("pages") / BUNDLE)))
    sites = small_side(stored(sites, "sites"))
    copied = small_side(stored(keys.groupBy("page_key").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
                               .filter("copies > 1").select("page_key", "first"), "copied-articles"))
    different = articles.join(copied, "page_key", "left").filter("first is null or page_id = first").join(sites, "host")

    def short(words: Column) -> Column:
        return F.transform(words, lambda word: F.shiftright(F.hash(word), 16).cast("short"))

    def starts(words: Column) -> Column:
        return F.transform(_full_runs(words), lambda at: _start(words, at))

    partitions = max(int(articles.sparkSession.conf.get("spark.sql.shuffle.partitions")), (sites.agg(F.sum("bundles")).first()[0] or 0) // TASK_BUNDLES)
    sent = (different.select("host", "pages", "bundles", F.pmod("page_key", "bundles").alias("bundle"),
                             F.transform("blocks", lambda block: short(F.split(block, " "))).alias("blocks"))
            .repartition(partitions, "host", "bundle"))
    frequent = (sent.withColumn("short_start", F.explode(F.array_distinct(F.flatten(F.transform("blocks", starts)))))
                .groupBy("host", "bundle", "short_start", "pages", "bundles").agg(F.count("*").alias("found"))
                .filter("2 * found * bundles > pages").select("host", "short_start").distinct())
    frequent = small_side(stored(frequent, "frequent-runs"))
    both = F.flatten(F.transform("blocks", lambda block: let(
        F.split(block, " "), lambda words: F.arrays_zip(let(short(words), starts), starts(words)))))
    return (different.select("host", "page_key", "pages", F.inline(both).alias("short_start", "start"))
            .join(frequent, ["host", "short_start"]).groupBy("host", "start", "pages").agg(F.count_distinct("page_key").alias("found"))
            .filter("2 * found > pages").groupBy("host").agg(F.collect_set("start").alias("site_runs")))


def main_text(pages: DataFrame) -> DataFrame:
    """Per page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Blocks are joined by line breaks in page order; inside a block white space
    is one space.  A page without main text, such as a NULL one, has an empty
    text.  Pages of a site with the same blocks, such as repeated rows or copies
    under another id, never make each other's text boilerplate.  Pages without a
    URL belong to one site.  Other columns are ignored; an empty table gives an empty
    result.
    """
    parsed = stored(pages.select("page_id", "url", "html")
                    .mapInArrow(_parse, "page_id long, url string, marked boolean, blocks array<string>"), "page-blocks")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    # Pages of a host with the same blocks are one page: copies of an article
    # don't make it boilerplate.
    keyed = parsed.withColumn("host", host).withColumn("page_key", F.xxhash64("host", "blocks"))
    articles, unmarked = keyed.filter("marked"), keyed.filter("not marked")
    tokens = (unmarked.dropDuplicates(["page_key"]).select("page_key", "host", F.posexplode("blocks").alias("block", "text"))
              .select("page_key", "host", "block", F.split("text", " ").alias("words")))
    # A suffix is known by its first tokens: equal neighbours of the suffix
    # array are the rows of one group.  Runs end with their block.
    suffixes = tokens.select("page_key", "host", "block", "words", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (RUN - 1))), lambda i: F.xxhash64(F.slice("words", i, RUN)))).alias("at", "start"))
    suffixes = suffixes.select("page_key", "host", "block", "at", "start")
    shared = (suffixes.groupBy("host", "start").agg(F.min("page_key").alias("a"), F.max("page_key").alias("b"))
              .filter("a != b").select("host", "start"))
    covered = (suffixes.join(shared, ["host", "start"]).groupBy("page_key", "block")
               .agg(F.collect_set("at").alias("starts")))
    unique = _outside(F.col("words"), F.col("starts"))
    runs = (tokens.join(covered, ["page_key", "block"], "left")
            .select("page_key", "block", F.array_join(F.when(F.col("starts").isNull(), F.col("words")).otherwise(unique), " ").alias("text"))
            .filter("text != ''").groupBy("page_key")
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("block", "text"))), lambda b: b["text"]), "\n").alias("runs")))

    def own(block: Column) -> Column:
        return let(F.split(block, " "), lambda words: F.array_join(let(
            F.filter(_full_runs(words), lambda at: F.array_contains("site_runs", _start(words, at))), lambda starts: _outside(words, starts)), " "))

    kept = F.when(F.col("site_runs").isNull(), F.col("blocks")).otherwise(F.filter(F.transform("blocks", own), lambda text: text != ""))
    site_runs = small_side(stored(_site_runs(articles), "site-runs"))
    return (articles.join(site_runs, "host", "left").select("page_id", "url", F.array_join(kept, "\n").alias("text"))
            .union(unmarked.join(runs, "page_key", "left").select("page_id", "url", F.coalesce("runs", F.lit(""))))
            .withColumn("n_chars", F.char_length("text").cast("long")))
