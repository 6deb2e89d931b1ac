"""The article text of web pages.

A page is cut into flat text blocks. Each block is described by its words, the
share of them in links, the same figures of its neighbours and the kind of
container it stands in. A decision tree trained on a small labelled table says
which blocks belong to the article.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

from pyspark.sql import DataFrame

from shelfline.llm.tokens import rows_of

#: Elements that are no text of the page.
SKIPPED = {"script", "style", "title", "template", "noscript", "iframe", "svg", "textarea", "select", "object"}
#: Elements inside a line of text; all others end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
          "time", "tt", "u", "var", "wbr"}
EMPTY = {"br", "img", "hr", "input", "meta", "link", "wbr", "area", "base", "col", "embed", "source", "track"}
SIDE_ELEMENTS = {"nav", "footer", "aside", "menu", "dialog", "button", "header"}
MAIN_ELEMENTS = {"article", "main"}
#: Words in the class, id or role of containers that hold no article text.
SIDE_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs",
              "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "discussion",
              "footer", "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
              "notice", "pagination", "popup", "promo", "promotion", "related", "replies", "search", "share",
              "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
#: Words that may stand beside those in a name, as in ``site-footer``.
PLACE_NAMES = {"top", "bottom", "site", "list", "box", "links", "posts", "slot", "unit"}
#: Words that stand beside those for reader comments, as in ``comment-body``.
COMMENT_NAMES = {"comment", "comments", "commentlist", "disqus", "respond"}
COMMENT_PARTS = {"list", "body", "thread", "area", "section", "wrapper", "container", "author", "content", "text", "item",
                 "reply", "form", "meta"}
#: A quoted value starts after an equals sign only; any other quote is a slip.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""",
                 re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SIDE, OTHER, MAIN = 0, 1, 2
#: A side container by its name alone, which an article inside it overrules.
NAMED_SIDE = -1
#: Text in a form: part of the page if a form wraps all of it, else at its side.
FORM = -2

#: Labelled blocks of invented pages, one page per line and in page order:
#: container (m main, s side, o other), words, words in links, and + for article text.
LABELLED_PAGES = """
s6/6- s9/0- m7/0+ m40/0+ m3/0+ m85/2+ m1/0+ s12/3-
s14/14- m5/0+ m62/1+ m30/0+ m2/0+ m6/5+ s25/0- s8/8-
o5/5- o7/7- o6/0+ o45/0+ o70/3+ o12/0+ o38/0+ o4/4- o9/8- o6/0-
o3/3- o4/4- o8/0+ o120/4+ o33/0+ o5/5- o6/6- o5/0-
o9/9- o55/1+ o16/0+ o48/2+ o10/9- o3/3- o4/0-
s4/4- s30/0- o7/0+ o60/0+ o25/1+ s45/2- s60/0- s7/7-
m9/0+ m200/9+ m8/8+ m14/0+ s33/1- s18/0- s70/4-
o2/2- o2/2- o3/0- o2/2- o90/0+ o41/0+ o3/3- o7/0-
s5/0- m4/0+ m4/0+ m11/0+ s3/0-
s7/7- s8/0- m700/0+ m2/0+ m1/0+ m350/4+ s9/0- s12/12-
s3/3- m6/6+ m2/0+ m150/0+ m90/60+ m4/4+ m5/0+ s150/2- s90/0- s200/5-
m1/0+ m1/0+ m900/0+ s2/2- s400/0- s3/0- m12/0+ m7/7+ m30/25+ m220/8+ s1/0-
s5/5- s5/5- s40/1- m3/3+ m18/2+ m2000/0+ m9/0+ m140/0+ s7/0- s260/3- s5/5-
o4/4- o6/6- o7/0+ o9/0+ o5/0+ o11/0+ o3/0+ o8/0+ o14/0+ o6/0+ o2/0+ o10/0+ o5/5- o3/3-
s3/3- o5/0+ o48/0+ o6/0+ o4/0+ o9/0+ o27/0+ o3/0+ o7/0+ o1/0+ o62/1+ o8/0+ o5/0+ s6/4- s9/0-
o8/8- o6/0+ o2/0+ o4/0+ o3/0+ o5/0+ o20/0+ o11/0+ o33/2+ o4/0+ o2/0+ o6/6- o7/7- o4/0-
o10/0+ o7/0+ o12/0+ o4/0+ o25/0+ o9/0+ o3/0+ o1/0+
o80/0+
o9/0+
o5/5- o300/2+
o6/6- o3/3- o5/0+ o70/0+ o12/0+ o6/0+
o4/4- o35/0+ o8/0+ o50/1+
o5/5- o3/3- o24/0+
"""


def page_blocks(html: str) -> list[tuple[str, int, int, int]]:
    """(text, container, words, words in links) of every text block, in page order."""
    blocks, pieces, linked = [], [], []
    containers: list[tuple[str, int]] = []
    at, links = 0, 0

    def take(text: str) -> None:
        if text:
            text = unescape(text) if "&" in text else text
            pieces.append(text)
            if links:
                linked.append(text)

    def close_block() -> None:
        words = "".join(pieces).split()
        if words:
            kind = containers[-1][1] if containers else OTHER
            blocks.append((" ".join(words), SIDE if kind == NAMED_SIDE else kind, len(words),
                           len(" ".join(linked).split())))
        pieces.clear()
        linked.clear()

    while match := TAG.search(html, at):
        take(html[at:match.start()])
        at = match.end()
        closing, name, attributes = match[1], (match[2] or "").lower(), match[3]
        if not name:
            continue
        if name in SKIPPED and not closing:
            if attributes.endswith("/") and name == "svg":
                continue
            end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name == "a":
            links = 0 if closing else 1
        elif name == "br":
            take(" ")
        if name not in INLINE:
            close_block()
            links = 0
        if name in EMPTY:
            continue
        if closing:
            if any(name == container for container, _ in containers):
                while containers.pop()[0] != name:
                    pass
        elif name not in INLINE:
            if containers and containers[-1][0] in ("p", "li") and name in (containers[-1][0], "p", "li"):
                containers.pop()
            containers.append((name, _container(name, attributes, containers[-1][1] if containers else OTHER)))
    take(html[at:])
    close_block()
    form = SIDE if any(block[1] == MAIN for block in blocks) else OTHER
    return [(text, form if kind == FORM else kind, *figures) for text, kind, *figures in blocks]


def _container(name: str, attributes: str, outer: int) -> int:
    """The kind of a container, from its own name and what it stands in.

    Names mislead, as a wrapper may be called after the widget that made it. So
    an article in a container with a side name still counts, unless its own name
    is one too (a comment) or the container stands in an article (a teaser).
    """
    if outer == SIDE or name in SIDE_ELEMENTS and not (name == "header" and outer == MAIN):
        return SIDE
    if name == "form":
        return SIDE if outer == MAIN else FORM
    named = any(_is_side_name(word) for groups in NAMES.findall(attributes) for word in "".join(groups).split())
    if name in MAIN_ELEMENTS:
        return NAMED_SIDE if named and outer == NAMED_SIDE else MAIN
    if named and name not in ("body", "html"):
        return SIDE if outer == MAIN else NAMED_SIDE
    return outer


def _is_side_name(name: str) -> bool:
    """Whether a whole class, id or role name says that a container holds no article text."""
    parts = {part.lower() for part in PART.findall(name)}
    return (bool(parts & SIDE_NAMES) and parts <= SIDE_NAMES | PLACE_NAMES
            or bool(parts & COMMENT_NAMES) and parts <= COMMENT_NAMES | COMMENT_PARTS)


def block_features(blocks: list[tuple[int, int, int]]) -> list[list[float]]:
    """Per (container, words, words in links): the container, then words and
    link density of the block, the one before and the one after."""
    around = [(OTHER, 0, 0), *blocks, (OTHER, 0, 0)]
    figures = [(words, linked / words if words else 0.0) for _, words, linked in around]
    return [[blocks[i][0], *figures[i + 1], *figures[i], *figures[i + 2]] for i in range(len(blocks))]


@lru_cache(maxsize=1)
def article_tree() -> tuple:
    """The decision tree trained on ``LABELLED_PAGES``."""
    rows, labels = [], []
    for line in LABELLED_PAGES.split("\n"):
        marks = [re.fullmatch(r"([mso])(\d+)/(\d+)([+-])", mark) for mark in line.split()]
        rows += block_features([("som".index(m[1]), int(m[2]), int(m[3])) for m in marks])
        labels += [m[4] == "+" for m in marks]
    return grow_tree(rows, labels)


def grow_tree(rows: list[list[float]], labels: list[bool], depth: int = 6) -> tuple:
    """(feature, limit, tree up to the limit, tree above it), or (share of true labels,)."""
    share = sum(labels) / len(labels)
    if depth == 0 or share in (0, 1):
        return (share,)

    def impurity(part: list[bool]) -> float:
        return 2 * sum(part) * (len(part) - sum(part)) / len(part)

    cuts = []
    for feature in range(len(rows[0])):
        values = sorted({row[feature] for row in rows})
        for low, high in zip(values, values[1:]):
            limit = (low + high) / 2
            sides = [[label for row, label in zip(rows, labels) if (row[feature] <= limit) == side]
                     for side in (True, False)]
            cuts.append((impurity(sides[0]) + impurity(sides[1]), feature, limit))
    if not cuts:
        return (share,)
    _, feature, limit = min(cuts)
    split = [[(row, label) for row, label in zip(rows, labels) if (row[feature] <= limit) == side]
             for side in (True, False)]
    return (feature, limit, *(grow_tree([r for r, _ in part], [label for _, label in part], depth - 1)
                              for part in split))


def belongs(tree: tuple, features: list[float]) -> bool:
    while len(tree) > 1:
        tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
    return tree[0] >= 0.5


def article_text(html: str | None) -> str:
    """The article of a page: its blocks joined by blanks, empty if it has none."""
    blocks = page_blocks(html or "")
    tree = article_tree()
    return " ".join(block[0] for block, features in zip(blocks, block_features([block[1:] for block in blocks]))
                    if belongs(tree, features))


def extract_articles(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every page; other columns are ignored."""
    import pyarrow as pa

    def extract(batches):
        for batch in batches:
            texts = [article_text(html) for html, in rows_of([batch], "html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                names=["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string")
