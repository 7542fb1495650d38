"""The main text of web pages, without what a site repeats around it.

The pages of a host are merged into one site style tree: elements with the same
path of tags, classes and places are one node.  A node is important if it shows
something else on every page, and unimportant if it shows the same everywhere;
the entropy of what it shows measures that.  Branches of low importance are cut
from each page, as are elements whose tag, role or class says that they are
not part of the article.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.batches import map_slices
from streamtally.storage import Staging

LEAST_PAGES = 5
LEAST_IMPORTANCE = 0.2

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that run on within a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split()
)
# Elements that never hold article text.
ASIDE = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe menu nav noscript object script select style svg template textarea title video".split()
)
# Words in a class, id or role that mark menus, notices, adverts, comments and other parts around an article.
MARKS = frozenset(
    """ad ads advert adverts advertisement advertisements advertising alert banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies disqus footer gdpr masthead menu menus modal nav navbar navigation newsletter notice notices
    pager pagination popup promo promos promotion related replies reply search share sharing sidebar social sponsor sponsored
    subscribe toolbar widget widgets""".split()
)
# Open elements that a new one of the same group ends, as their end tags may be left out.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Elements that keep such a group apart from the ones around it.
SCOPES = frozenset("ul ol dl table menu".split())
# Repeated elements that share one node of the style tree; others are told apart by their place.
MERGED = frozenset("p li dt dd tr td th h1 h2 h3 h4 h5 h6 blockquote pre".split())


class _Element:
    __slots__ = ("tag", "path", "aside", "main", "places")

    def __init__(self, tag: str, path: tuple[str, ...], aside: bool, main: bool):
        self.tag, self.path, self.aside, self.main = tag, path, aside, main
        self.places: Counter[str] = Counter()


class PageBlocks(HTMLParser):
    """The blocks of text of one page, in order: style path, text, and whether they lie in an article.

    ``blocks`` leaves out elements that tag, role or class mark as no part of the article.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[tuple[str, ...], str, bool]] = []
        self._open = [_Element("", (), False, False)]
        self._text: list[str] = []
        self.feed(html)
        self.close()
        self._flush()

    def _flush(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            block = next(e for e in reversed(self._open) if e.tag not in INLINE)
            self.blocks.append((block.path, text, block.main))

    def _end(self, at: int) -> None:
        """Close the open element number ``at`` and all within it."""
        if any(e.tag not in INLINE for e in self._open[at:]):
            self._flush()
        del self._open[at:]

    def _end_implied(self, tag: str) -> None:
        closes = CLOSES.get(tag, set())
        for at in range(len(self._open) - 1, 0, -1):
            name = self._open[at].tag
            if name in closes or (name == "p" and tag not in INLINE):
                self._end(at)
            elif name in SCOPES or (not closes and name not in INLINE):
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag == "hr":
                self._flush()
            elif tag == "br":
                self._text.append("\n")
            return
        if tag == "body":
            self._end(1)
        self._end_implied(tag)
        if tag not in INLINE:
            self._flush()
        over, given = self._open[-1], dict(attrs)
        names = " ".join(given.get(a) or "" for a in ("class", "id", "role"))
        words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower()))
        main = over.main or tag in ("article", "main") or "main" in (given.get("role") or "").split()
        aside = tag in ASIDE or "hidden" in given or (tag not in ("html", "body", "article", "main") and bool(words & MARKS))
        aside = aside or (tag == "article" and bool(words & {"comment", "comments", "reply", "related"}))
        aside = aside or (not over.main and (tag == "header" or "header" in words) and tag not in ("html", "body", "article", "main"))
        path = over.path
        if tag not in INLINE:
            step = f"{tag}.{'.'.join(sorted(words))}"
            over.places[step] += 1
            path = (*path, step if tag in MERGED else f"{step}.{over.places[step]}")
        self._open.append(_Element(tag, path, over.aside or aside, main))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self._open) - 1, 0, -1):
            name = self._open[at].tag
            if name == tag:
                return self._end(at)
            if tag in INLINE and name not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].aside:
            self._text.append(data)


def _hash(*parts: str) -> int:
    digest = blake2b(digest_size=8)
    for part in parts:
        digest.update(part.encode("utf-8", "surrogatepass") + b"\0")
    return int.from_bytes(digest.digest(), "little", signed=True)


def _branches(path: tuple[str, ...], host: str, known: dict) -> list[int]:
    """The style tree nodes of a path, from the body down."""
    if path not in known:
        known[path] = [*(_branches(path[:-1], host, known) if len(path) > 1 else []), _hash(host, *path)] if path else []
    return known[path]


def _shown(part: pa.RecordBatch) -> pa.RecordBatch:
    """What each node shows on each page: page, node, content, and the page's longest block."""
    rows: list[tuple[int, int, int, int]] = []
    for page, host, html in zip(*(part.column(c).to_pylist() for c in ("page", "host", "html")), strict=True):
        blocks, known, shown = PageBlocks(html).blocks, {}, {}
        for path, text, _ in blocks:
            for node in _branches(path, host, known):
                shown.setdefault(node, []).extend((path[-1], text))
        lead = _hash(max((text for _, text, _ in blocks), key=len, default=""))
        rows += [(page, node, _hash(*texts), lead) for node, texts in shown.items()]
    columns = list(zip(*rows, strict=True)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["page", "node", "content", "lead"])


def unimportant_nodes(shown: DataFrame, least_pages: int = LEAST_PAGES, least_importance: float = LEAST_IMPORTANCE) -> DataFrame:
    """``node``: the style tree nodes that show nearly the same on all pages.

    Importance is the entropy of a node's contents divided by its greatest
    possible value: 0 if all pages show the same, 1 if each shows something
    else.  Pages with the same longest block are copies of one article and count
    once, so an article with copies stays important.  Nodes on fewer than
    ``least_pages`` different pages are not judged.
    """
    contents = shown.select("node", "content", "lead").distinct().groupBy("node", "content").agg(F.count(F.lit(1)).alias("n"))
    nodes = contents.groupBy("node").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("known"))
    importance = 1 - F.col("known") / F.col("pages") / F.log("pages")
    return nodes.where((F.col("pages") >= least_pages) & (importance < least_importance)).select("node")


def _text_of(host: str, html: str, cut: list[int] | None) -> str:
    blocks, known, cut = PageBlocks(html).blocks, {}, set(cut or ())
    if cut:
        blocks = [b for b in blocks if cut.isdisjoint(_branches(b[0], host, known))]
    article = [text for _, text, main in blocks if main]
    return "\n".join(article or [text for _, text, _ in blocks])


def main_texts(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), url: str = "url", html: str = "html") -> DataFrame:
    """``*keep, text, n_chars``: the main text of every page.

    If a page has an ``article`` or ``main`` element with text, only that
    counts; otherwise its whole body does.  Blocks are joined by line breaks, and
    white space within one becomes a single space.  Null pages count as empty and
    give an empty text.  Pages without a host in their address have no site to
    compare with.  Repeated rows are kept; an empty table gives no rows.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    source = F.coalesce(html, F.lit(""))
    rows = pages.select(F.struct(*keep).alias("keep"), F.xxhash64(host, source).alias("page"), host.alias("host"), source.alias("html"))
    sites = rows.where("host != ''").select("page", "host", "html")
    shown = Staging(pages.sparkSession, "pages").save(map_slices(sites, "html", _shown, "page long, node long, content long, lead long"), "shown")
    cuts = shown.join(unimportant_nodes(shown), "node").groupBy("page").agg(F.collect_set("node").alias("cut"))

    def extract(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = [_text_of(*row) for row in zip(*(part.column(c).to_pylist() for c in ("host", "html", "cut")), strict=True)]
        return pa.RecordBatch.from_arrays([part.column("keep"), pa.array(texts, pa.string())], ["keep", "text"])

    kept = rows.select("keep").schema["keep"].dataType.simpleString()
    texts = map_slices(rows.join(cuts, "page", "left").select("keep", "host", "html", "cut"), "html", extract, f"keep {kept}, text string")
    return texts.select("keep.*", "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all ``pages``."""
    return main_texts(spark.read.parquet(f"{data_dir}/pages.parquet"))
