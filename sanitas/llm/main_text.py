"""The main text of web pages, by scoring the element tree.

Paragraphs give points for their length and commas to the elements around
them, less with each level, and links take points away. The element with most
points is the article; its text and that of worthy siblings is kept.

Class names and forms only hint at what is no article: layout wrappers carry
the same words. An element so marked takes part in the scoring if the article
may be in it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from html import unescape
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|object|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-z][^>]*(?:>|\Z)", re.IGNORECASE | re.DOTALL)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that hold no article text.
_ASIDE = frozenset("nav footer aside button dialog menu head".split())
_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|popup|modal|newsletter|"
    r"subscri\w*|sidebar|widget|related|recommend\w*|share|sharing|social|comments?|disqus|replies|respond|nav\w*|menu|"
    r"breadcrumbs?|pagination|pager|footer|masthead|header|login|signup|search)(?:$|[\s_-])", re.IGNORECASE)
#: Names that tell what a page or a page builder's block has, not what the element is.
_STATES = re.compile(r"(?<![\w-])(?:(?:has|no|with|without)[_-][\w-]+|elementor-widget(?:-(?:wrap|container|text-editor|"
                     r"theme-post-content))?(?![\w-]))", re.IGNORECASE)
#: Readers' comments may well be longer than the article.
_TALK = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?:$|[\s_-])", re.IGNORECASE)
#: Levels up the tree that a paragraph's points reach.
REACH = 32
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


def _worth(text: str) -> float:
    """Points of a paragraph."""
    return 1 + text.count(",") + min(len(text) / 100, 3)


class _Tree:
    """Elements by number (parent, tag, in an aside), and text blocks with their element.

    An element's number is higher than its parent's, so that one pass over the
    numbers carries something down the tree, and one in reverse carries it up.
    `marked` has the elements that may be asides by their name or as forms,
    and whether they are named as comments; `heads` those that an article has.
    """

    def __init__(self, html: str) -> None:
        self.parent, self.tag, self.aside = [-1], ["#"], [False]
        self.inside = [False]  # in an <article> or <main>, or one itself
        self.open = Counter("#")
        self.marked: dict[int, bool] = {}
        self.heads: set[int] = set()
        self.blocks: list[tuple[int, str, int]] = []
        self.at, self.links, self.pieces, self.linked = 0, 0, [], 0
        last = 0
        for found in _TOKEN.finditer(html):
            self.add(html[last:found.start()])
            last = found.end()
            if found[3]:
                self.turn(found[3].lower(), bool(found[2]), found[4])
        self.add(html[last:])
        self.end()
        self.settle()

    def add(self, text: str) -> None:
        if text:
            text = unescape(text)
            self.pieces.append(text)
            self.linked += len(text.strip()) if self.links else 0

    def end(self) -> None:
        """Close the block of text gathered so far."""
        if self.pieces:
            text = " ".join("".join(self.pieces).split())
            if text:
                self.blocks.append((self.at, text, self.linked))
            self.pieces, self.linked = [], 0

    def turn(self, tag: str, closes: bool, attributes: str) -> None:
        if tag in _INLINE:
            if tag == "a":
                self.links = 0 if closes else 1
        elif tag == "br":
            self.pieces.append(" ")
        else:
            self.end()
            self.links = 0
            if closes:
                self.close(tag)
            elif tag not in _EMPTY:
                if self.tag[self.at] == "p" or tag == self.tag[self.at] == "li":
                    self.leave()
                names = " ".join(x or y or z for x, y, z in _NAMED.findall(attributes)) if attributes else ""
                names = _STATES.sub(" ", names)
                aside = self.aside[self.at] or tag in _ASIDE or tag == "header" and not self.inside[self.at]
                self.inside.append(self.inside[self.at] or tag in ("article", "main"))
                self.parent.append(self.at)
                self.tag.append(tag)
                self.aside.append(aside)
                self.at = len(self.tag) - 1
                self.open[tag] += 1
                if aside:
                    return
                if tag in ("main", "h1") or tag == "article" and not _TALK.search(names):
                    self.heads.add(self.at)
                if tag == "form" or tag not in ("html", "body", "article", "main") and _NAMES.search(names):
                    self.marked[self.at] = bool(_TALK.search(names))

    def settle(self) -> None:
        """Make asides of the marked elements that do not hold the article.

        From the outermost inwards, and likely ones first, an element is let
        through if it has an article's head and a tenth of the paragraph points
        let through so far, or more points than these. Paragraphs in an <article>
        or <main> count fourfold. Comments without such a head are let through
        only if there is nothing else.
        """
        if not self.marked:
            return
        around = [0] * len(self.tag)  # closest marked element
        factor = [1] * len(self.tag)
        inner: dict[int, list[int]] = {x: [] for x in (0, *self.marked)}
        for node in range(1, len(self.tag)):
            around[node] = node if node in self.marked else around[self.parent[node]]
            factor[node] = 4 if node in self.heads and self.tag[node] != "h1" else factor[self.parent[node]]
            if node in self.marked:
                inner[around[self.parent[node]]].append(node)
        own = dict.fromkeys(inner, 0.0)
        for node, text, linked in self.blocks:
            if not self.aside[node] and self.tag[node] not in ("h1", "h2", "h3", "h4", "h5", "h6"):
                own[around[node]] += factor[node] * _worth(text) * max(0, 1 - linked / len(text))
        headed = {around[x] for x in self.heads}
        total = dict(own)
        for node in sorted(self.marked, reverse=True):
            outer = around[self.parent[node]]
            total[outer] += total[node]
            if node in headed:
                headed.add(outer)
        rank = lambda x: (x not in headed, self.marked[x], -total[x], x)
        free, waiting = own[0], [rank(x) for x in inner[0]]
        heapify(waiting)
        through = set()
        while waiting:
            node = heappop(waiting)[-1]
            least = 0.1 * free if node in headed else free
            if total[node] > least and (node in headed or not self.marked[node] or not free):
                through.add(node)
                free += own[node]
                for x in inner[node]:
                    heappush(waiting, rank(x))
        for node in range(1, len(self.tag)):
            self.aside[node] |= self.aside[self.parent[node]] or node in self.marked and node not in through

    def above(self, node: int) -> Iterator[int]:
        while node >= 0:
            yield node
            node = self.parent[node]

    def leave(self) -> str:
        """Close the innermost element; returns its tag."""
        tag = self.tag[self.at]
        self.open[tag] -= 1
        self.at = self.parent[self.at]
        return tag

    def close(self, tag: str) -> None:
        while self.open[tag] and self.leave() != tag:
            pass


def main_text(html: str) -> str:
    """The article of a page: its blocks in page order, joined by a space; empty if there is none."""
    tree = _Tree(html)
    blocks = [x for x in tree.blocks if not tree.aside[x[0]]]
    if not blocks:
        return ""
    points: dict[int, float] = {}
    length, linked = [0] * len(tree.tag), [0] * len(tree.tag)
    for node, text, in_links in blocks:
        length[node] += len(text)
        linked[node] += in_links
        worth = _worth(text)
        # Loose text belongs to its element, a paragraph's to the one around it.
        start = tree.parent[node] if tree.tag[node] in ("p", "pre", "blockquote", "td", "li") and node else node
        for level, above in enumerate(islice(tree.above(start), REACH)):
            points[above] = points.get(above, 0) + worth / (1 + level)
    for node in range(len(tree.tag) - 1, 0, -1):
        length[tree.parent[node]] += length[node]
        linked[tree.parent[node]] += linked[node]
    density = [part / max(whole, 1) for part, whole in zip(linked, length, strict=True)]
    scores = {x: value * (1 - density[x]) for x, value in points.items()}
    best = max(scores, key=lambda x: (scores[x], -x))
    best = next((x for x in tree.above(best) if tree.tag[x] in ("article", "main")), best)
    around, limit = tree.parent[best], 0.2 * scores.get(best, 0)
    alone = tree.tag[best] in ("article", "main", "body", "html")
    kept = [best == 0] * len(tree.tag)
    for node in range(1, len(tree.tag)):
        if node == best:
            kept[node] = True
        elif tree.parent[node] == around:
            kept[node] = not alone and density[node] < 0.3 and (tree.tag[node] in ("p", "h1", "h2") or scores.get(node, 0) >= limit)
        else:
            kept[node] = node != around and kept[tree.parent[node]]
    return " ".join(text for node, text, _ in blocks if kept[node])


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(x or "") for x in batch.column("html").to_pylist()]
        yield batch.drop_columns(["html"]).append_column("text", pa.array(texts, pa.string())).append_column(
            "n_chars", pa.array([len(x) for x in texts], pa.int64()))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of each page.

    Needs page_id, url and html; null html is empty. Menus, page headers,
    footers, sidebars, notices, adverts, forms, comments, scripts and styles
    are left out, but not what merely wraps the article under such a name or
    in a form. Character references are decoded, white space within a block
    becomes one space, and blocks are joined by one. Broken markup is read as
    far as it goes. Returns page_id, url, text and n_chars for each input row.
    """
    return pages.select("page_id", "url", "html").mapInArrow(
        _extracted, "page_id long, url string, text string, n_chars long")


def extract_main_text_job(spark: SparkSession, path: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{path}/pages.parquet"))
