"""Main text of web pages, told from menus, notices and adverts by a site style tree.

Pages of one host are laid over each other: elements that stand at the same path (tags
and classes from the body down) become one node of the host's style tree. A node's
importance is an entropy over the host's different pages: of the layouts its elements
have inside (presentation) and of the texts they hold (content). An element that looks
and reads much the same everywhere is part of the site, not of the page, and its whole
branch is removed from every page. Parts that read differently on each page, such as
adverts and lists of other stories, are told by where they stand: beside the branch with
most of the page's text, where links, and texts that share no words with that branch,
count for little.

Elements whose tag says what they are (a ``nav``, a ``footer``) need no such evidence. A
class that says so (``ad``, ``sidebar``) is a hint: it lowers the importance, and removes a
branch by itself only if most of the page's own text lies elsewhere.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clustra.llm.url_rules import host_and_path
from clustra.session import work_dir, write_table

# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that begin and end a block of text.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "html",
    "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "tbody", "td",
    "tfoot", "th", "thead", "tr", "ul",
}
# Starting one of the values ends an open element of the key.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"},
    "option": {"option"}, "p": BLOCKS - {"caption", "tbody", "td", "tfoot", "th", "thead", "tr"},
}
# Elements that are never part of an article.
NOISE_TAGS = {
    "aside", "button", "canvas", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object", "script",
    "select", "style", "svg", "template", "textarea", "title",
}
# Elements whose text no reader sees.
HIDDEN = {"canvas", "head", "iframe", "noscript", "object", "script", "select", "style", "svg", "template", "textarea", "title"}
# Elements that can hold a whole article.
CONTAINERS = {"article", "center", "div", "main", "section", "td"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Words of a class, id or role that hint at the same.
NOISE_WORDS = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related",
    "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# Importance of a node so named, as a share of what its texts and layouts give.
NAMED_IMPORTANCE = 0.7
# How much less a node beside the article counts if all of its text is links.
LINKS_TAKE = 0.8
# A part beside the article is a stray if it has less than this share of the article's length and of its words in common.
STRAY_LENGTH, STRAY_WORDS = 0.5, 0.25
CONTENT_TAGS = {"article", "main"}
# For hashes of runs of texts, which cost the same for short and long runs.
_PRIME, _BASE = (1 << 61) - 1, 0x1F3D5B79A2C4E687


class Element:
    """An open element: its place in the style tree and what its own start says about it."""

    __slots__ = ("tag", "path", "begin", "layout", "noise", "content", "named", "kept_from", "hidden", "linked")

    def __init__(self, tag: str = "", path: int = 0, begin: int = 0, noise: bool = False, content: bool = False):
        self.tag, self.path, self.begin, self.noise, self.content = tag, path, begin, noise, content
        self.layout: list[str] = []
        self.named, self.kept_from = False, 0
        self.hidden = self.linked = False


class Page(HTMLParser):
    """One page, read once: the text left without noise, and the nodes that the style tree judges.

    Nodes are block elements at any depth, in declared content (``article``, ``main``) too;
    a branch that is noise by its own tag is one node, whatever it holds.
    """

    def __init__(self, html: str, dropped: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.dropped = dropped
        self.kept: list[str] = []  # text outside of noise; "\0" ends a block
        self.declared: list[int] = []  # characters of each of these in declared content
        self.hinted: list[tuple[int, int]] = []  # where branches with a listed word begin and end in ``kept``
        self.parents: dict[int, int] = {}
        self.named: set[int] = set()  # nodes with a listed word
        self.all: list[str] = []
        self.sums, self.powers = [0], [1]  # of the hashes of ``all`` up to each place
        self.nodes: dict[int, tuple[list[int], list[str]]] = {}  # id: hashes of texts, layouts
        self.tags: dict[int, str] = {}
        self.spans: dict[int, list[tuple[int, int]]] = {}  # where a node's elements begin and end in ``all``
        self.seen: list[int] = []  # characters of each piece of ``all`` that readers see
        self.links: list[int] = []  # and of these, characters in links
        self.open = [Element()]
        self.feed(html)
        self.close()
        while len(self.open) > 1:
            self.end()

    def text(self) -> str:
        blocks = (" ".join(block.split()) for block in "".join(self.without_hinted()).split("\0"))
        return "\n\n".join(filter(None, blocks))

    def without_hinted(self) -> list[str]:
        """``kept`` without the named branches, but for those with over half of the page's own text.

        That is the text in declared content, or all of it where the page declares none.
        """
        if not self.hinted:
            return self.kept
        own = self.declared if any(self.declared) else [len(piece.strip("\0 \n\r\t")) for piece in self.kept]
        before = [0, *accumulate(own)]
        left, at = [], 0
        for begin, end in sorted(self.hinted):
            if begin >= at and 2 * (before[end] - before[begin]) <= before[-1]:
                left += self.kept[at:begin]
                at = end
        return left + self.kept[at:]

    def keep(self, piece: str, declared: int = 0) -> None:
        self.kept.append(piece)
        self.declared.append(declared)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS or tag == "hr":
            self.keep("\0")
        elif tag == "br":
            self.keep(" ")
        if tag in VOID:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            above = self.open[depth].tag
            if tag in ENDED_BY.get(above, ()):
                while len(self.open) > depth:
                    self.end()
                break
            if above in BLOCKS:
                break
        parent = self.open[-1]
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()
        noise = parent.noise or tag in NOISE_TAGS or (tag == "header" and not parent.content)
        named = bool(names) and not noise and tag not in ("html", "body") and not NOISE_WORDS.isdisjoint(re.split("[^a-z]+", names))
        path = parent.path
        if tag in BLOCKS:
            parent.layout.append(tag)
            if not parent.noise:
                path = signed_hash(f"{parent.path}/{tag}.{names}")
                noise = noise or path in self.dropped
        self.open.append(Element(tag, path, len(self.all), noise, parent.content or tag in CONTENT_TAGS))
        self.open[-1].named, self.open[-1].kept_from = named, len(self.kept)
        self.open[-1].hidden, self.open[-1].linked = parent.hidden or tag in HIDDEN, parent.linked or tag == "a"

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # HTML knows no self-closing elements but the void ones

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.keep("\0")
        if any(element.tag == tag for element in self.open):
            while self.open[-1].tag != tag:
                self.end()
            self.end()

    def end(self) -> None:
        element = self.open.pop()
        if element.named:
            self.hinted.append((element.kept_from, len(self.kept)))
        if element.path != self.open[-1].path and element.tag not in ("html", "body"):
            texts, layouts = self.nodes.setdefault(element.path, ([], []))
            texts.append((self.sums[-1] - self.sums[element.begin] * self.powers[len(self.all) - element.begin]) % _PRIME)
            layouts.append(",".join(element.layout))
            self.parents[element.path], self.tags[element.path] = self.open[-1].path, element.tag
            self.spans.setdefault(element.path, []).append((element.begin, len(self.all)))
            if element.named:
                self.named.add(element.path)

    def handle_data(self, data: str) -> None:
        self.all.append(data)
        self.sums.append((self.sums[-1] * _BASE + signed_hash(data)) % _PRIME)
        self.powers.append(self.powers[-1] * _BASE % _PRIME)
        seen = 0 if self.open[-1].hidden else len(data.strip())
        self.seen.append(seen)
        self.links.append(seen if self.open[-1].linked else 0)
        if not self.open[-1].noise:
            self.keep(data.replace("\0", " "), len(data.strip()) if self.open[-1].content else 0)

    def beside_article(self) -> tuple[int | None, dict[int, tuple[float, float]]]:
        """The article's node, and (share of links, whether a stray) of the nodes beside it.

        The article is the innermost container with over half of the page's text outside of
        links; a page without one says nothing about its nodes. A stray is a short part that
        is no heading, holds no main heading, and has hardly a longer word in common with the
        article.
        """
        seen, links = [0, *accumulate(self.seen)], [0, *accumulate(self.links)]

        def length(node: int, counts: list[int]) -> int:
            return sum(counts[end] - counts[begin] for begin, end in self.spans[node])

        def words(node: int) -> set[str]:
            pieces = (self.all[i] for begin, end in self.spans[node] for i in range(begin, end) if self.seen[i])
            return set(re.findall(r"\w{5,}", " ".join(pieces).lower()))

        whole = seen[-1] - links[-1]
        holders = [n for n in self.nodes if self.tags[n] in CONTAINERS and 2 * (length(n, seen) - length(n, links)) > whole]
        if not holders:
            return None, {}
        article = min(holders, key=lambda n: (length(n, seen), self.spans[n][0][1] - self.spans[n][0][0]))
        begin, end = self.spans[article][0][0], self.spans[article][-1][1]
        told, size = words(article), length(article, seen)
        titles = [span for node, tag in self.tags.items() if tag == "h1" for span in self.spans[node]]
        found = {}
        for node, spans in self.spans.items():
            own = length(node, seen)
            if not own or any(a < end and b > begin for a, b in spans):
                continue
            titled = self.tags[node] in HEADINGS or any(a <= x and y <= b for a, b in spans for x, y in titles)
            stray = not titled and own < STRAY_LENGTH * size
            if stray:
                mine = words(node)
                stray = len(mine & told) <= STRAY_WORDS * len(mine)
            found[node] = (length(node, links) / own, float(stray))
        return article, found


def signed_hash(text: str) -> int:
    value = xxhash.xxh64_intdigest(text.encode("utf-8", "replace"))
    return value - (1 << 64) if value >> 63 else value


def site_nodes(pages: DataFrame, least_importance: float = 0.3, least_pages: int = 5) -> DataFrame:
    """(host, dropped): the ids of each host's style-tree nodes that are part of the site.

    ``pages`` has ``host`` and ``html``. Pages with the same text count once, so copies of
    a page do not make it part of the site. Importance is the entropy of a node's texts
    over the pages that have it, as a share of the most it could be; for nodes with
    elements inside, the mean of that and the entropy of their layouts. The texts of strays
    beside the article do not count, and links there take most of the rest. Judged are nodes
    on at least ``least_pages`` pages, however many their host has. Of a branch that goes,
    only the topmost node is listed.
    """

    @F.pandas_udf("array<struct<node: long, parent: long, text: long, layout: long, whole: long, named: boolean, article: long, linked: double, stray: double>>")
    def nodes(htmls: pd.Series) -> pd.Series:
        rows = []
        for html in htmls:
            page = Page(html)
            whole = signed_hash("".join(page.all))
            article, beside = page.beside_article()
            row = []
            for node, (texts, layouts) in page.nodes.items():
                linked, stray = beside.get(node, (0.0, 0.0))
                layout = signed_hash("|".join(layouts)) if any(layouts) else 0
                row.append(
                    {"node": node, "parent": page.parents[node], "text": signed_hash(str(texts)), "layout": layout,
                     "whole": whole, "named": node in page.named, "article": article, "linked": linked, "stray": stray}
                )
            rows.append(row)
        return pd.Series(rows, dtype=object)

    found = pages.filter(F.col("html").isNotNull()).select("host", F.explode(nodes("html")).alias("of"))
    single = write_table(found.select("host", "of.*").distinct(), work_dir(pages.sparkSession, "page_nodes"))

    def entropy(column: str) -> DataFrame:
        """Entropy of a node's values as a share of its maximum, and the node's pages."""
        counted = single.groupBy("host", "node", column).agg(F.count("*").alias("n"), F.max("named").alias("named"), F.max("parent").alias("parent"))
        n = F.sum("n")
        bits = F.log(n) - F.sum(F.col("n") * F.log("n")) / n
        return counted.groupBy("host", "node").agg(
            n.alias("pages"), (bits / F.log(F.greatest(n, F.lit(2)))).alias(f"{column}_entropy"), F.max(column).alias(f"{column}_any"), F.max("named").alias("named"), F.max("parent").alias("parent")
        )

    texts, layouts = entropy("text"), entropy("layout").drop("pages", "named", "parent")
    # What is taken for the article must itself be more than a part of the site.
    articles = texts.filter(F.col("text_entropy") >= least_importance).select("host", F.col("node").alias("article"))
    evidence = single.groupBy("host", "node", "article").agg(F.sum("linked").alias("linked"), F.sum("stray").alias("stray"))
    beside = evidence.join(articles, ["host", "article"]).groupBy("host", "node").agg(F.sum("linked").alias("linked"), F.sum("stray").alias("stray"))
    judged = texts.join(layouts, ["host", "node"]).join(beside, ["host", "node"], "left")
    judged = judged.withColumns({c: F.coalesce(F.col(c) / F.col("pages"), F.lit(0.0)) for c in ("linked", "stray")})
    content = F.col("text_entropy") * (1 - F.col("stray"))
    importance = F.when(F.col("layout_any") == 0, content).otherwise((content + F.col("layout_entropy")) / 2)
    importance = importance * (1 - LINKS_TAKE * F.col("linked")) * F.when(F.col("named"), NAMED_IMPORTANCE).otherwise(1.0)
    low = judged.filter((importance < least_importance) & (F.col("pages") >= least_pages)).select("host", "node", "parent")
    low = write_table(low, work_dir(pages.sparkSession, "low_nodes"))
    top = low.join(low.select("host", F.col("node").alias("parent")), ["host", "parent"], "left_anti")
    return write_table(
        top.groupBy("host").agg(F.collect_list("node").alias("dropped")), work_dir(pages.sparkSession, "site_nodes")
    )


def extract_main_text(pages: DataFrame, into: str = "text", url: str = "url", html: str = "html") -> DataFrame:
    """Add the page's main text in column ``into``: blocks in page order, an empty line between them.

    White space inside a block becomes one space. A null page, or one without text of its
    own, gives an empty string. Rows that repeat stay; pages without a host are judged
    together. A column named like ``into`` is replaced.
    """

    @F.pandas_udf("string")
    def text(htmls: pd.Series, dropped: pd.Series) -> pd.Series:
        return pd.Series(
            [Page(h, frozenset(() if d is None else d)).text() if h else "" for h, d in zip(htmls, dropped)], dtype=object
        )

    hosts = host_and_path(pages.select(F.col(url).alias("_url"), F.col(html).alias("html")), "_url")
    site = site_nodes(hosts.select("host", "html")).select(F.col("host").alias("_of"), F.col("dropped").alias("_dropped"))
    host = host_and_path(pages.select(F.struct("*").alias("_page")), f"_page.{url}").drop("path")
    joined = host.join(site, F.col("host") == F.col("_of"), "left")
    return joined.withColumn("_text", text(f"_page.{html}", "_dropped")).select("_page.*", "_text").withColumn(
        into, F.col("_text")
    ).drop("_text")
