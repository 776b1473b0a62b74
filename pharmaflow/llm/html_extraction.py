"""Main text of web pages, by a wrapper learned from pages of the same host.

Pages of one host are made by the same program, in a few layouts. The trees of pages of like layout are aligned by
simple tree matching: nodes that hold the same text on most pages belong to the template, and slots whose text varies
are content. Headings in an article are content even if most articles have them. Elements that HTML or their class
names mark as menus, adverts, forms, comments and the like don't count as content. Class names can mislead, so they
never remove an element around an article or most of the page's text.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaflow.llm.common import read

#: Pages aligned with each other at a time, and different texts that a constant node must stand beside.
PAGES_AT_ONCE = 32
LEAST_PAGES = 4
#: Hosts with more than this share of all pages are spread over several tasks, in parts of so many pages at least.
HOT_SHARE = 0.001
PART_PAGES = 4 * PAGES_AT_ONCE
#: Levels of elements above an article, and in it, that the tree has. What is nested deeper becomes texts of the last one.
DEEPEST = 60

RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
BOILERPLATE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", "object", "label"}
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "header",
    "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination",
    "popup", "promo", "related", "replies", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget",
}
CONTENT = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "dt", "th", "figcaption", "caption"}
#: Articles of these names stand beside the page's own.
BESIDE = {"ad", "advert", "advertisement", "comment", "promo", "related", "sponsored"}
#: Elements that a start tag of the same kind, or of any block for ``p``, ends.
ENDS_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|<(?P<end2>/?)(?P<tag2>[a-zA-Z][^\s/>]*)(?P<attrs2>[^>]*+)>|<[!?][^>]*+>|</?[a-zA-Z!?][^>]*+\Z""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.I)


class Node:
    """An element with its child elements and texts in page order; ``shape`` is equal for trees of equal tags."""
    __slots__ = ("tag", "parts", "shape", "depth")

    def __init__(self, tag: str, depth: int = 0):
        self.tag, self.parts, self.shape, self.depth = tag, [], None, depth


def _excluded(tag: str, attrs: str, in_article: bool) -> bool:
    """Whether the element's kind, or that it is hidden, keeps it out of the content."""
    return tag in BOILERPLATE or tag == "header" and not in_article or bool(attrs and _HIDDEN.search(attrs))


def _named(tag: str, attrs: str, in_article: bool) -> set[str]:
    """Words for boilerplate in the element's class, id and role; the header of an article is part of it."""
    if not attrs or tag in ("body", "html"):
        return set()
    names = {w for m in _NAMES.finditer(attrs) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
    return names & BOILERPLATE_NAMES - ({"header"} if in_article else set())


def parse(page: str) -> Node:
    """The tree of block elements outside boilerplate; a text without markup inside is one part."""
    named: dict[int, tuple[int, int]] = {}
    root = _tree(page, set(), named)
    if not named:
        return root
    length = named.pop(-1)[0]
    return _tree(page, {at for at, (size, articles) in named.items() if articles or 2 * size > length})


def _tree(page: str, kept: set[int], named: dict[int, tuple[int, int]] | None = None) -> Node:
    """The page's tree without elements named as boilerplate, except those that start at a place in ``kept``.

    With ``named``, they all stay, and it gets the length of text and number of articles in each, by the place where
    it starts, and those of the page at -1. Articles inside another one are comments on it and don't count.
    """
    root = Node("html")
    measured: list[tuple[int, int, int, int]] = []  # open elements: depth, start, and the two counts before them
    length, own_articles = 0, 0
    open_nodes: list[tuple[str, Node | None]] = [("html", root)]  # None: inline, or inside boilerplate
    text: list[str] = []
    dropped, articles, at, size = 0, 0, 0, len(page)

    def block() -> Node:
        return next(node for _, node in reversed(open_nodes) if node)

    def flush() -> None:
        words = html.unescape("".join(text)).split()
        text.clear()
        if words:
            block().parts.append(" ".join(words))

    def close(k: int) -> None:
        nonlocal dropped, articles
        while measured and measured[-1][0] >= k:
            _, start, length_before, articles_before = measured.pop()
            named[start] = length - length_before, own_articles - articles_before
        if any(node for _, node in open_nodes[k:]):
            flush()
        for tag, node in open_nodes[k:]:
            dropped -= tag.startswith("!")
            articles -= tag == "article"
        del open_nodes[k:]

    while at < size:
        found = _TAG.search(page, at)
        if not found:
            if not dropped:
                text.append(page[at:])
                length += len(page[at:].strip())
            break
        if not dropped:
            text.append(page[at:found.start()])
            length += len(text[-1].strip())
        at = found.end()
        tag = (found["tag"] or found["tag2"] or "").lower()
        if not tag:
            continue
        if found["end"] or found["end2"]:
            k = next((k for k in range(len(open_nodes) - 1, 0, -1) if open_nodes[k][0].lstrip("!") == tag), 0)
            if k:
                close(k)
            elif tag == "p" and not dropped:
                flush()
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else size
            continue
        if tag == "br" and not dropped:
            text.append(" ")
        if tag in VOID:
            continue
        if tag not in INLINE:
            for k in range(len(open_nodes) - 1, 0, -1):
                name = open_nodes[k][0]
                if name == "p" or name == tag and tag in ENDS_ITSELF:
                    close(k)
                    break
                if name not in INLINE:
                    break
        attrs = found["attrs"] or found["attrs2"] or ""
        drop = dropped or _excluded(tag, attrs, articles > 0)
        names = set() if drop else _named(tag, attrs, articles > 0)
        if names and named is not None:
            measured.append((len(open_nodes), found.start(), length, own_articles))
        if tag in CONTENT and not drop and not articles and names.isdisjoint(BESIDE):
            own_articles += 1
        if drop or names and named is None and found.start() not in kept:
            if not dropped and tag not in INLINE:
                flush()
            dropped += 1
            open_nodes.append(("!" + tag, None))
        elif tag in INLINE:
            open_nodes.append((tag, None))
        else:
            flush()
            articles += tag == "article"
            above = block()
            # Depths from DEEPEST on are those in articles.
            depth = max(above.depth + 1, DEEPEST if tag in CONTENT else 0)
            if depth == 2 * DEEPEST or depth == DEEPEST and tag not in CONTENT:
                open_nodes.append((tag, above))
            else:
                above.parts.append(Node(tag, depth))
                open_nodes.append((tag, above.parts[-1]))
    close(1)
    flush()
    if named:
        named[-1] = length, own_articles
    return root


def _articles(node: Node) -> list[Node]:
    """The outermost elements marked as the page's article or main part."""
    if node.tag in CONTENT:
        return [node]
    return [found for part in node.parts if isinstance(part, Node) for found in _articles(part)]


def _shape(node: Node | str) -> tuple:
    """Tag and shapes of the children; texts have the shape of a leaf."""
    if isinstance(node, str):
        return ("#text",)
    if node.shape is None:
        node.shape = (node.tag, *map(_shape, node.parts))
    return node.shape


@lru_cache(100_000)
def _likeness(a: tuple, b: tuple) -> int:
    """Size of the largest common tree that keeps order and parents: simple tree matching."""
    if a[0] != b[0]:
        return 0
    row = [0] * len(b)
    for x in a[1:]:
        above, row = row, [0]
        for k, y in enumerate(b[1:]):
            row.append(max(above[k + 1], row[k], above[k] + _likeness(x, y)))
    return row[-1] + 1


def align(a: Node | str, b: Node | str, above: str = "") -> Iterator[tuple[str, str, str]]:
    """Pairs of texts that the best matching of two trees puts at the same place, after the tags down to it."""
    if isinstance(a, str) or isinstance(b, str):
        if isinstance(a, str) and isinstance(b, str):
            yield above, a, b
        return
    above = f"{above}/{a.tag}"
    left, right = list(a.parts), list(b.parts)
    while left and right and _shape(left[-1]) == _shape(right[-1]) and [*_texts(left[-1])] == [*_texts(right[-1])]:
        yield from align(left.pop(), right.pop(), above)  # what is equal at the end belongs together, whatever is before it
    same = 0
    while same < min(len(left), len(right)) and _shape(left[same]) == _shape(right[same]):
        yield from align(left[same], right[same], above)
        same += 1
    left, right = left[same:], right[same:]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, x in enumerate(left):
        for k, y in enumerate(right):
            best[i + 1][k + 1] = max(best[i][k + 1], best[i + 1][k], best[i][k] + _likeness(_shape(x), _shape(y)))
    i, k = len(left), len(right)
    while i and k:
        if best[i][k] == best[i - 1][k]:
            i -= 1
        elif best[i][k] == best[i][k - 1]:
            k -= 1
        else:
            i, k = i - 1, k - 1
            yield from align(left[i], right[k], above)


def _texts(node: Node | str) -> Iterator[str]:
    if isinstance(node, str):
        yield node
    else:
        for part in node.parts:
            yield from _texts(part)


def _placed(node: Node, above: str = "") -> Iterator[tuple[str, str]]:
    """Each text after its place: the tags from the page down to it."""
    here = f"{above}/{node.tag}"
    for part in node.parts:
        if isinstance(part, Node):
            yield from _placed(part, here)
        else:
            yield here, part


def _is_heading(place: str) -> bool:
    """Whether a text at this place is a heading in an article."""
    tags = place.split("/")
    return not CONTENT.isdisjoint(tags) and not HEADINGS.isdisjoint(tags)


def _layouts(regions: list[Node]) -> list[list[Node]]:
    """Groups of pages that have at least half of their places for text in common with the first of the group."""
    groups: list[tuple[set, list[Node]]] = []
    for region in regions:
        places = {place for place, _ in _placed(region)}
        alike = [len(places & first) / len(places | first) for first, _ in groups]
        if alike and max(alike) >= 0.5:
            groups[alike.index(max(alike))][1].append(region)
        else:
            groups.append((places, [region]))
    return [group for _, group in groups]


def extract(pages: list[str | None]) -> list[str]:
    """Main text of each page, given pages of one host; blocks are joined by line breaks.

    A text is taken for template if it stands at the same place of most neighbouring pages of one layout while these
    have at least ``LEAST_PAGES`` different texts, so copies of one article don't hide it. Pages of rarer layouts lose
    the same texts at the same places. Null and empty pages give "".
    """
    regions = []
    for page in pages:
        root = parse(page or "")
        region = Node("page")
        region.parts = _articles(root) or root.parts
        regions.append(region)
    different = {tuple(_texts(r)): r for r in regions}
    different.pop((), None)
    template: set[tuple[str, str]] = set()
    for group in _layouts(list(different.values())):
        if len(group) >= LEAST_PAGES:
            constant = defaultdict(int)
            for page, other in zip(group, group[1:]):
                for found in {(place, x) for place, x, y in align(page, other) if x == y}:
                    constant[found] += 1
            template |= {found for found, n in constant.items() if 2 * n > len(group) - 1 and not _is_heading(found[0])}
    return ["\n".join(found[1] for found in _placed(r) if found not in template) for r in regions]


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pages of one ``host`` and ``part``, ``PAGES_AT_ONCE`` at a time; the last slice takes what is left over.

    Rows come in order of host and part, and a part may go on in the next batch.
    """
    at, waiting = None, None
    for batch in batches:
        for key, group in batch.groupby(["host", "part"], sort=False):
            if key == at:
                group = pd.concat([waiting, group])
            elif waiting is not None:
                yield waiting
            while len(group) >= 2 * PAGES_AT_ONCE:
                yield group.iloc[:PAGES_AT_ONCE]
                group = group.iloc[PAGES_AT_ONCE:]
            at, waiting = key, group
    if waiting is not None:
        yield waiting


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every page; ``pages`` needs ``page_id``, ``url`` and ``html``.

    Pages meet by host; those without a url count as one host. Hosts with very many pages are spread over tasks in
    parts that are large enough to learn from, and no task holds more than a batch of pages at a time.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[^/]*//([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    most = max(HOT_SHARE * pages.count(), PART_PAGES)
    hot = (pages.groupBy("host").agg(F.count("*").alias("n")).where(F.col("n") >= 2 * most)
           .select("host", F.floor(F.col("n") / most).alias("parts")))
    dealt = (pages.join(F.broadcast(hot), "host", "left")  # at most 1 / HOT_SHARE hosts
             .withColumn("part", F.pmod(F.xxhash64("page_id", "html"), F.coalesce("parts", F.lit(1))))
             .repartition("host", "part").sortWithinPartitions("host", "part", "page_id")
             .select("page_id", "url", "html", "host", "part"))

    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _slices(batches):
            yield group[["page_id", "url"]].assign(text=extract(group["html"].tolist()))

    kinds = dict(pages.dtypes)
    return dealt.mapInPandas(texts, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages and its length."""
    return (extract_pages(read(spark, data_dir, "pages"))
            .withColumn("n_chars", F.length("text").cast("long")))
