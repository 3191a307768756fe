"""Main text of web pages, found with a style tree of each site.

The pages of a host are merged: elements at the same place, with the same tag, class and
id, become one node of the site's tree.  A node matters if its layout or its texts differ
from page to page, which their entropies tell.  Branches that look and read alike
everywhere are the site's frame, and each page is read without them.

Many elements say themselves what they are.  Menus, footers, adverts, comments and the
like go, and what is marked as the article stays, whatever other pages hold; the site's
tree decides about everything else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.storage import stored

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line of text; all others begin and end a block.
INLINE = frozenset("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark
    q s samp small span strike strong sub sup td th time tt u var wbr""".split())
#: Elements that never belong to the main text.
FRAME_TAGS = frozenset("""applet aside audio button canvas datalist dialog embed footer form frame
    frameset head iframe input math menu nav noscript object option script select style svg template
    textarea title video""".split())
#: Words in class names, ids and roles of such elements.
FRAME_WORDS = frozenset("""ad ads advert advertisement advertising adverts alert breadcrumb breadcrumbs
    complementary consent contentinfo cookie cookies copyright dialog footer gdpr login menu modal nav
    navbar navigation newsletter notice notification outbrain pager pagination popup promo promoted
    promotion recommended related search share sharing sidebar signup social sponsor sponsored subscribe
    taboola toolbar widget""".split())
COMMENT_WORDS = frozenset("comment comments commentlist discussion disqus replies reply respond".split())
#: The same, but only outside the article, which may have a header and a banner of its own.
PAGE_WORDS = frozenset("banner header masthead topbar".split())
#: First words of class names that only tell whether another element is there.
ABOUT_OTHERS = frozenset("has hide no not show with without".split())
NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
#: Open elements that the start of another one closes, as their end tags may be left out.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that an end tag left out further inside does not reach beyond.
SCOPES = frozenset("article aside body div footer form header main nav ol section table ul".split())
#: Elements nested deeper than this count as part of the last one.
DEEPEST = 60

FRAME, OPEN, ARTICLE = range(3)
LEAST_PAGES = 5
LEAST_SHARE = 0.01
LEAST_IMPORTANCE = 0.3
PAGES_PER_STEP = 100


def role_of(tag: str, attributes: dict[str, str | None], outside: int) -> int:
    """What an element's markup says about it, given the role of the element around it."""
    if outside == FRAME or tag in FRAME_TAGS or "hidden" in attributes:
        return FRAME
    if tag in ("html", "body"):
        return outside
    words: set[str] = set()
    for value in (attributes.get("class"), attributes.get("id"), attributes.get("role")):
        for name in (value or "").split():
            parts = [p.lower() for p in NAME_PART.findall(name)]
            if parts and parts[0] not in ABOUT_OTHERS:
                words.update(parts)
    if words & COMMENT_WORDS:
        return FRAME
    if tag in ("article", "main") or attributes.get("role") == "main" or attributes.get("itemprop") == "articleBody":
        return ARTICLE
    if words & FRAME_WORDS or outside != ARTICLE and (tag == "header" or words & PAGE_WORDS):
        return FRAME
    return outside


class PageReader(HTMLParser):
    """Reads the blocks of text of one page, and what its elements tell about its site.

    ``blocks`` are the texts outside of frames and of the nodes in ``removed``.
    ``layouts`` holds the children of every node whose role is open, ``texts`` the blocks
    directly in one, and ``branches`` each such node with those around it.
    """

    def __init__(self, html: str, removed: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.blocks: list[str] = []
        self.layouts: dict[int, list[str]] = {}
        self.texts: list[tuple[int, str]] = []
        self.branches: dict[int, tuple[int, ...]] = {}
        self._removed = removed
        self._open: list[tuple[str, int, int]] = [("", 0, OPEN)]  # tag, node, role
        self._line: list[str] = []
        self.feed(html)
        if re.match("<[a-zA-Z/!?]", self.rawdata):  # a tag or comment that the page's end cuts off
            self.rawdata = ""
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._line).split())
        self._line.clear()
        if text:
            self.blocks.append(text)
            _, node, role = self._open[-1]
            if role == OPEN and node:
                self.texts.append((node, text))

    def _close_until(self, depth: int) -> None:
        if any(tag not in INLINE for tag, *_ in self._open[depth:]):
            self._end_block()
        del self._open[depth:]

    def _find(self, tags: set[str], beyond_scopes: bool = False) -> int:
        """Depth of the innermost open element with one of the tags; 0 if there is none."""
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self._open[depth][0]
            if tag in tags:
                return depth
            if tag in SCOPES and not beyond_scopes:
                return 0
        return 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        closes = CLOSED_BY.get(tag) or (None if tag in INLINE else {"p"})
        depth = self._find(closes) if closes else 0
        if depth:
            self._close_until(depth)
        if tag in INLINE:
            if tag in ("br", "td", "th"):
                self._line.append(" ")
        else:
            self._end_block()
        if tag in VOID:
            return
        attributes = dict(attrs)
        _, parent, outside = self._open[-1]
        role, node = role_of(tag, attributes, outside), parent
        if role == OPEN and tag not in INLINE:
            label = f"{tag}.{attributes.get('class') or ''}#{re.sub('[0-9]+', '', attributes.get('id') or '')}"
            around = self.branches.get(parent, ())
            if len(around) < DEEPEST:
                node = xxhash.xxh64_intdigest(label, parent & (2**64 - 1)) - 2**63
                self.layouts.setdefault(parent, []).append(label)
                self.layouts.setdefault(node, [])
                self.branches[node] = (*around, node)
            if node in self._removed:
                role = FRAME
        self._open.append((tag, node, role))

    def handle_endtag(self, tag: str) -> None:
        depth = self._find({tag}, beyond_scopes=tag in SCOPES)
        if depth:
            self._close_until(depth)

    def handle_data(self, data: str) -> None:
        if self._open[-1][2] != FRAME:
            self._line.append(data)


def site_features(pages: DataFrame) -> DataFrame:
    """``host, node, branch, is_text, feature``: layouts and texts in each page's open nodes.

    ``branch`` lists the node and those around it.  A feature comes once for each page.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), PAGES_PER_STEP):
                found = []
                for host, html in batch[start:start + PAGES_PER_STEP].itertuples(index=False):
                    page = PageReader(html)
                    texts = {(node, xxhash.xxh64_intdigest(text) - 2**63) for node, text in page.texts}
                    found += [(host, node, page.branches[node], True, text) for node, text in texts]
                    found += [(host, node, page.branches[node], False, xxhash.xxh64_intdigest(" ".join(labels)) - 2**63)
                              for node, labels in page.layouts.items() if node]
                yield pd.DataFrame(found, columns=["host", "node", "branch", "is_text", "feature"])

    return pages.filter("host IS NOT NULL").select("host", "html").mapInPandas(
        rows, "host string, node long, branch array<long>, is_text boolean, feature long")


def site_frames(features: DataFrame, least_importance: float = LEAST_IMPORTANCE) -> DataFrame:
    """``host, removed``: the nodes of each site that are alike on its pages.

    With m pages that have a node, its layout's importance is the entropy of the layouts
    to the base m: 0 if all are equal, 1 if all differ.  A text on k pages has the entropy
    log k to the same base, and the importance of a branch's texts is 1 less their mean
    entropy.  A node goes if both are low.  It must be on ``LEAST_PAGES`` pages and on
    ``LEAST_SHARE`` of the site's, which also bounds the list of each site.
    """
    counted = stored(features.groupBy("host", "node", "is_text", "feature").agg(
        F.count(F.lit(1)).alias("pages"), F.any_value("branch").alias("branch")), "site_features")
    pages = F.sum("pages")
    layouts = counted.filter("NOT is_text").groupBy("host", "node").agg(
        pages.alias("pages"),
        (1 - F.sum(F.col("pages") * F.ln("pages")) / pages / F.ln(F.greatest(pages, F.lit(2)))).alias("layout"))
    texts = counted.filter("is_text").select("host", F.explode("branch").alias("node"), "pages").groupBy(
        "host", "node").agg(F.avg(F.ln("pages")).alias("repeats"))
    sites = layouts.groupBy("host").agg(F.max("pages").alias("site_pages"))
    alike = (1 - F.col("layout")) * F.col("repeats") / F.ln(F.greatest("pages", F.lit(2)))
    return (layouts.filter(F.col("pages") >= LEAST_PAGES).join(texts, ["host", "node"]).join(sites, "host")
            .filter((F.col("pages") >= LEAST_SHARE * F.col("site_pages")) & (1 - alike < least_importance))
            .groupBy("host").agg(F.collect_list("node").alias("removed")))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages(page_id, url, html)``.

    Blocks of the main text stand in page order with a line break between them; white
    space inside a block is one space.  A page of which the site's tree would leave
    nothing keeps what is not marked as frame, as its site may consist of copies.  Null
    html, and pages without main text, give the empty text.  Pages without a host are
    read on their own.

    The table of sites is small next to the pages.  Spark broadcasts it up to its size
    limit and beyond that joins it by host, splitting hosts with very many pages.
    """
    host = F.lower(F.regexp_extract("url", r"^\w+://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", F.when(host != "", host).alias("host"),
                         F.coalesce("html", F.lit("")).alias("html"))
    frames = stored(site_frames(site_features(pages)), "site_frames")

    @F.pandas_udf("string")
    def read(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        def text(html: str, removed: list[int] | None) -> str:
            blocks = PageReader(html, frozenset(() if removed is None else removed)).blocks
            return "\n".join(blocks or (PageReader(html).blocks if removed is not None else []))
        for batch in batches:
            for start in range(0, len(batch[0]), PAGES_PER_STEP):
                part = slice(start, start + PAGES_PER_STEP)
                yield pd.Series([text(*row) for row in zip(batch[0][part], batch[1][part], strict=True)], dtype=object)

    return pages.join(frames, "host", "left").select("page_id", "url", read("html", "removed").alias("text"))
