"""Extract the main text of web pages.

The host tells what is boilerplate: the word streams of all its pages are joined and sorted as a suffix
array, which shows on how many pages each run of words stands. Large hosts are sorted in groups of pages,
whose counts are added up by the runs' digests. The page's markup tells the rest: menus, footers, adverts
and the like are left out, and of a page with an article only the article stays. Without an article, runs on a
clear share of the host's distinct pages are boilerplate. Articles may share quotations and passages, so they lose
only whole blocks that nearly all pages of the host repeat, such as an unmarked call to subscribe.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import chain, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.common import read_table, saved
from cinelake.llm.suffix_arrays import common_prefixes, suffix_array
from cinelake.llm.url_filter import url_host

#: Boilerplate is found by runs of this many words and block ends.
BOILERPLATE_RUN = 6
#: Share of a host's distinct pages, two at least, that a run of boilerplate stands on; phrases and quotations stand on fewer.
BOILERPLATE_SHARE = 0.2
#: The same for whole blocks of an article, and the least number of pages that tells a host's habit from chance.
ARTICLE_SHARE, ARTICLE_PAGES = 0.8, 10
#: A host with more pages is sorted in groups of about this many.
HOST_PAGES = 2000

MAIN = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that hold no article text.
ASIDE = {"head", "nav", "header", "footer", "aside", "form", "script", "style", "template", "noscript", "button",
         "select", "textarea", "menu", "dialog", "iframe", "svg", "object", "title"}
# Whole class names, roles and ids that say the same.
ASIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
               "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer",
               "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup",
               "promo", "related", "replies", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
               "subscribe", "toolbar", "widget"} | {
    f"{place}-{part}" for place in ("site", "page", "main", "top", "global")
    for part in ("header", "footer", "nav", "navigation", "menu", "sidebar")} | {
    "ad-container", "ad-slot", "comment-form", "comment-list", "comments-area", "cookie-banner", "cookie-consent",
    "cookie-notice", "nav-menu", "newsletter-signup", "related-articles", "related-posts", "search-form", "share-buttons",
    "sidebar-widget", "social-links", "social-share"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements whose end tag may be left out: what a new one closes, and where the search for an open one stops.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
KEEPS_OPEN = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr"}


class PageReader(HTMLParser):
    """Collects a page's blocks of text: those of its article, and all others outside asides."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool]] = []  # tag, in the article, in an aside
        self.article: list[str] = []
        self.other: list[str] = []
        self.has_article = False
        self.pieces: list[str] = []
        self.unsure = 0  # depth of an element that only its id makes an aside, until its content starts

    def state(self) -> tuple[bool, bool]:
        return self.open[-1][1:] if self.open else (False, False)

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        self.pieces = []
        if text:
            (self.article if self.state()[0] else self.other).append(text)

    def close_open(self, tag: str) -> None:
        """End the elements that the start of ``tag`` ends: a paragraph, and an item or cell of the same list or row."""
        for closed, stops in (({"p"}, None), (CLOSES.get(tag, set()), KEEPS_OPEN.get(tag, set()))):
            for at in range(len(self.open) - 1, -1, -1) if closed else ():
                name = self.open[at][0]
                if name in closed:
                    del self.open[at:]
                    break
                if name not in INLINE if stops is None else name in stops:
                    break

    def is_aside(self, tag: str, attrs: list[tuple[str, str | None]], article: bool) -> bool:
        """Whether the element itself, by its tag or names, holds no article text. Ids are often made from
        titles, so a heading's says nothing, and in an article only readers' comments are known by theirs."""
        given = {name: (value or "").lower().replace("_", "-") for name, value in attrs}
        if tag in ASIDE or "hidden" in given:
            return True
        if tag in {"html", "body", *MAIN}:
            return False
        if not ASIDE_NAMES.isdisjoint(f"{given.get('class', '')} {given.get('role', '')}".split()):
            return True
        name = given.get("id", "").strip()
        if tag in HEADINGS or name not in ({"comments"} if article else ASIDE_NAMES):
            return False
        self.unsure = len(self.open) + 1
        return True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            if tag not in VOID - {"hr"} and tag not in {"script", "style", "template", "noscript"}:
                self.close_open(tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        article, aside = self.state()
        if tag in HEADINGS and article and self.unsure == len(self.open):
            aside = False  # a section of the text, whose id is its title
            self.open[-1] = (self.open[-1][0], article, aside)
        self.unsure = 0
        if tag == "body":
            article = aside = False
        aside = aside or self.is_aside(tag, attrs, article)
        if tag in MAIN and not aside:
            article = self.has_article = True
        self.open.append((tag, article, aside))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the slash

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        if not self.state()[1]:
            self.pieces.append(data)
        elif not data.isspace():
            self.unsure = 0


def read_page(html: str) -> tuple[list[str] | None, list[str]]:
    """The blocks of a page's article (None without one), and its other blocks outside asides."""
    last = html.rfind("<")
    if last > html.rfind(">") and re.match("[A-Za-z/!?]", html[last + 1:last + 2]):
        html = html[:last]  # the page was cut off within a tag; before anything else the sign is text
    reader = PageReader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return (reader.article if reader.has_article else None), reader.other


def word_codes(blocks: list[str], codes: dict[str, int]) -> list[int]:
    """A 64-bit code for each word and block end of a page; ``codes`` keeps those already known."""
    found = []
    for block in blocks:
        for word in (*block.split(" "), "\n"):
            code = codes.get(word)
            if code is None:
                code = codes[word] = xxhash.xxh64_intdigest(word)
            found.append(code)
    return found


def run_digests(codes: np.ndarray) -> np.ndarray:
    """Digest of the run that starts at each place, as far as a whole run fits."""
    size = max(len(codes) - BOILERPLATE_RUN + 1, 0)
    digests = np.zeros(size, np.uint64)
    for i in range(BOILERPLATE_RUN):
        digests = digests * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + size]
    digests ^= digests >> np.uint64(32)
    return (digests * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)


def count_runs(pages: list[list[str]], least: float = 1) -> tuple[np.ndarray, np.ndarray]:
    """Digests of all runs that stand on ``least`` of the pages, and on how many each does."""
    numbers: defaultdict[str, int] = defaultdict(count(1).__next__)
    coded = [[numbers[word] for word in " \n ".join([*blocks, ""]).split(" ")[:-1]] for blocks in pages]
    sizes = np.array([len(codes) + 1 for codes in coded])
    ends = np.cumsum(sizes) - 1
    words = np.fromiter(chain.from_iterable((*codes, 0) for codes in coded), np.uint32, sizes.sum())
    text = words.copy()
    text[ends] = len(numbers) + 1 + np.arange(len(ends))  # page ends differ from each other, so no shared run crosses one
    order = suffix_array(text)
    run = np.cumsum(common_prefixes(text, order) < BOILERPLATE_RUN) - 1
    page = np.repeat(np.arange(len(pages)), sizes)
    whole = ends[page[order]] - order >= BOILERPLATE_RUN
    whole &= np.bincount(run)[run] >= least  # a run stands on no more pages than places
    at, run = order[whole], run[whole]
    if not len(run):
        return np.empty(0, np.int64), run
    stands = np.bincount(np.unique(run * len(pages) + page[at]) // len(pages))
    runs, first = np.unique(run, return_index=True)
    often = stands[runs] >= least
    hashes = np.array([0, *map(xxhash.xxh64_intdigest, numbers)], np.uint64)
    return run_digests(hashes[words])[at[first[often]]], stands[runs[often]]


def without_runs(blocks: list[str], boilerplate: np.ndarray, known: dict[str, int], article: bool = False) -> list[str]:
    """A page's blocks without the words of the runs in ``boilerplate``, sorted digests. An ``article`` loses
    only whole blocks; if they hold most of its words, it is a copy of other articles and stays as it is."""
    if not len(boilerplate):
        return blocks
    codes = np.array(word_codes(blocks, known), np.uint64)
    digests = run_digests(codes)
    if not len(digests):
        return blocks
    found = boilerplate[np.minimum(np.searchsorted(boilerplate, digests), len(boilerplate) - 1)] == digests
    covered = np.zeros(len(codes), bool)
    for i in range(BOILERPLATE_RUN):
        covered[i:i + len(found)] |= found
    if article:
        sizes = np.array([block.count(" ") + 2 for block in blocks])  # words and the block's end
        starts = np.cumsum(sizes) - sizes
        covered[starts + sizes - 1] = True
        whole = np.logical_and.reduceat(covered, starts)
        return blocks if 2 * sizes[whole].sum() > sizes.sum() else [block for block, gone in zip(blocks, whole) if not gone]
    gone, left = iter(covered.tolist()), []
    for block in blocks:
        words = [word for word in block.split(" ") if not next(gone)]
        next(gone)
        if words:
            left.append(" ".join(words))
    return left


def _page_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each page adds to its host's comparison; of equal pages in one task, only the first."""
    seen = set()
    for batch in batches:
        rows = []
        for host, groups, html in zip(*(batch[c].to_pylist() for c in ("host", "groups", "html"))):
            article, other = read_page(html or "")
            text = "\n".join([*other, *(article or [])])
            page = xxhash.xxh64_intdigest(f"{article is None} {len(other)} {text}") >> 1
            if (host, page) not in seen:
                seen.add((host, page))
                rows.append((host, groups, page % groups, page, article is None, text))
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
            zip(*rows) if rows else [[]] * 6, (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.string()))],
            ["host", "groups", "group", "page", "bare", "text"])


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive by host, group and page; a group's pages are sorted once all have come.

    Gives the pages of each run that may be boilerplate and, without a run, those of the group. Pages are dealt
    to groups by chance, so a run on a host's share of pages stands on half that share of any large group."""

    def counted(host: str, groups: int, pages: list[list[str]], bare: bool) -> pa.RecordBatch:
        share = BOILERPLATE_SHARE * len(pages)
        runs, counts = count_runs(pages, max(share, 2) if groups == 1 else share / 2 if len(pages) >= HOST_PAGES / 4 else 1)
        return pa.RecordBatch.from_arrays(
            [pa.array([host] * (len(runs) + 1), pa.string()), pa.array([None, *runs.tolist()], pa.int64()),
             pa.array([len(pages), *counts.tolist()], pa.int64()), pa.array([bare] * (len(runs) + 1))],
            ["host", "run", "pages", "bare"])

    site, last, pages, any_bare = None, None, [], False
    for batch in batches:
        for host, groups, group, page, bare, text in zip(*(column.to_pylist() for column in batch.columns)):
            if site != (host, groups, group):
                if pages:
                    yield counted(*site[:2], pages, any_bare)
                site, last, pages, any_bare = (host, groups, group), None, [], False
            if page != last:
                last, any_bare = page, any_bare or bare
                pages.append(text.split("\n") if text else [])
    if pages:
        yield counted(*site[:2], pages, any_bare)


def _main_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page comes with the digests of its host's boilerplate."""
    for batch in batches:
        known: dict[str, int] = {}
        found = []
        for html, runs, article_runs in zip(batch["html"].to_pylist(), batch["runs"], batch["article_runs"]):
            article, other = read_page(html or "")
            runs = runs if article is None else article_runs
            boilerplate = np.sort(runs.values.to_numpy()) if runs.is_valid else np.empty(0, np.int64)
            found.append("\n".join(without_runs(other if article is None else article, boilerplate, known, article is not None)))
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(found, pa.string())], ["page_id", "url", "text"])


def host_boilerplate(pages: DataFrame) -> DataFrame:
    """Per host of ``pages`` (host, html) that has boilerplate, the digests of its runs: ``runs`` for pages
    without an article and ``article_runs`` for those with one."""
    # One row per HOST_PAGES pages at most, so broadcasting them is bounded.
    large = pages.groupBy("host").agg(F.count("*").alias("held")).where(F.col("held") > HOST_PAGES).select(
        "host", F.ceil(F.col("held") / HOST_PAGES).alias("groups"))
    streams = pages.join(F.broadcast(large), "host", "left").select(
        "host", F.coalesce("groups", F.lit(1)).cast("long").alias("groups"), "html").mapInArrow(
        _page_streams, "host string, groups long, group long, page long, bare boolean, text string")
    counts = saved(streams.repartition("host", "group").sortWithinPartitions("host", "group", "page").mapInArrow(
        _count_runs, "host string, run long, pages long, bare boolean"), "page-runs")
    sizes = counts.where("run is null").groupBy("host").agg(F.sum("pages").alias("size"), F.max("bare").alias("bare"))
    runs = counts.where("run is not null").groupBy("host", "run").agg(F.sum("pages").alias("pages")).where("pages > 1")
    in_articles = (F.col("pages") >= ARTICLE_SHARE * F.col("size")) & (F.col("pages") >= ARTICLE_PAGES)
    return (runs.join(sizes, "host").where((F.col("bare") & (F.col("pages") >= BOILERPLATE_SHARE * F.col("size"))) | in_articles)
            .groupBy("host").agg(F.collect_list(F.when(F.col("pages") >= BOILERPLATE_SHARE * F.col("size"), F.col("run"))).alias("runs"),
                                 F.collect_list(F.when(in_articles, F.col("run"))).alias("article_runs")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page.

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined in page order by a line end. All pages of a host are compared, equal ones counting once. A page with an
    article (``article`` or ``main``) gives the article's blocks outside menus, headers, footers, forms, adverts,
    notices and comments, less whole blocks made of runs of ``BOILERPLATE_RUN`` words that stand on ``ARTICLE_SHARE``
    of the host's pages and on ``ARTICLE_PAGES`` at least. Any other page gives its blocks outside such elements, less
    the runs that stand on ``BOILERPLATE_SHARE`` of the pages and on two at least. Null html is empty; without text,
    ``text`` is empty. Pages without a host are compared with each other. Other columns are ignored.
    """
    id_type = pages.schema["page_id"].dataType.simpleString()
    hosted = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host"))
    boilerplate = saved(host_boilerplate(hosted.select("host", "html")), "host-boilerplate")
    texts = hosted.join(boilerplate, "host", "left").select("page_id", "url", "html", "runs", "article_runs").mapInArrow(
        _main_text, f"page_id {id_type}, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_table(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the tables folder."""
    return extract_main_text(read_table(spark, folder, "pages"))
