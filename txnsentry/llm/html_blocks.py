"""Main text of web pages from flat text blocks.

A page is cut at its block-level tags into a flat list of text blocks.  Each is
described by its number of words and its link density (the share of its words
inside links), by those of the blocks before and after it, and by where it
stands: inside an article, or inside an element that holds no article text by
its tag, role or class name.  A decision tree, trained on the labelled blocks
below, tells article text from the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from txnsentry.llm.decision_tree import Leaf, Split, fit, predict

# words, link density, words before, density before, words after, density after, in article, in other element: is article text
LABELLED_BLOCKS = (
    # paragraphs, headings and short lines of an article
    (60, .00, 12, .0, 45, .0, 1, 0, 1), (1, .0, 50, .0, 1, .0, 1, 0, 1), (4, .0, 9, .0, 80, .0, 1, 0, 1),
    (9, .0, 1, 1., 9, .0, 1, 0, 1), (30, .2, 40, .0, 2, 1., 1, 0, 1), (2, .0, 3, .0, 2, .0, 1, 0, 1),
    (12, .5, 30, .0, 25, .1, 1, 0, 1), (3, 1., 40, .0, 35, .0, 1, 0, 1), (150, .05, 5, .0, 20, .9, 1, 0, 1),
    (7, .0, 0, .0, 0, .0, 1, 0, 1), (5, .0, 2, 1., 12, .0, 1, 0, 1), (1, .0, 0, .0, 60, .0, 1, 0, 1),
    (3, .0, 40, .0, 2, 1., 1, 0, 1), (8, .0, 30, .0, 1, 1., 1, 0, 1), (1, .0, 12, .0, 3, 1., 1, 0, 1),
    (5, .0, 2, 1., 3, 1., 1, 0, 1), (2, .0, 3, 1., 1, 1., 1, 0, 1), (14, .0, 1, 1., 4, .8, 1, 0, 1),
    (22, .6, 60, 1., 5, 1., 1, 0, 1), (60, 1., 5, .0, 60, 1., 1, 0, 1), (22, 1., 0, .0, 5, 1., 1, 0, 1),
    (60, .6, 3, 1., 4, 1., 1, 0, 1), (3, 1., 5, .0, 5, 1., 1, 0, 1), (2, 1., 30, 1., 30, .0, 1, 0, 1), (4, 1., 30, .0, 0, .0, 1, 0, 1),
    (4, .6, 5, 1., 2, 1., 1, 0, 1), (40, .8, 6, .0, 2, 1., 1, 0, 1), (3, 1., 2, 1., 50, .1, 1, 0, 1),
    # lists of links inside an article
    (2, 1., 2, 1., 2, 1., 1, 0, 1), (1, 1., 1, 1., 3, 1., 1, 0, 1), (4, 1., 5, 1., 2, 1., 1, 0, 1),
    # article text of pages that mark no article
    (45, .0, 50, .0, 60, .0, 0, 0, 1), (80, .1, 3, .0, 30, .0, 0, 0, 1), (25, .0, 2, 1., 40, .1, 0, 0, 1),
    (6, .0, 4, .0, 70, .0, 0, 0, 1), (3, .0, 40, .0, 55, .0, 0, 0, 1), (120, .02, 1, 1., 2, 1., 0, 0, 1),
    (18, .0, 35, .0, 22, .0, 0, 0, 1), (9, .0, 60, .0, 30, .0, 0, 0, 1), (33, .1, 0, .0, 0, .0, 0, 0, 1),
    # menus, adverts, notices and small print of such pages
    (1, 1., 1, 1., 1, 1., 0, 0, 0), (2, 1., 0, .0, 2, 1., 0, 0, 0), (3, 1., 60, .0, 2, 1., 0, 0, 0),
    (5, .0, 2, 1., 3, 1., 0, 0, 0), (8, .6, 1, 1., 1, 1., 0, 0, 0), (4, .0, 3, .0, 2, .0, 0, 0, 0),
    (30, .9, 2, 1., 40, .8, 0, 0, 0), (20, .7, 3, 1., 3, 1., 0, 0, 0), (6, .0, 40, .0, 0, .0, 0, 0, 0),
    (2, .0, 1, 1., 1, 1., 0, 0, 0), (7, .3, 5, .4, 4, 1., 0, 0, 0),
    (3, 1., 5, .0, 60, .0, 0, 0, 0), (22, 1., 60, .0, 60, .0, 0, 0, 0), (60, 1., 5, .0, 5, .0, 0, 0, 0),
    (3, 1., 60, 1., 5, .0, 0, 0, 0), (2, 1., 5, 1., 60, .0, 0, 0, 0), (25, .8, 60, .0, 5, 1., 0, 0, 0),
    (70, .9, 40, .0, 45, .0, 0, 0, 0), (5, .7, 50, .0, 80, .0, 0, 0, 0),
    # text of elements that hold no article text, inside an article or not
    (50, .0, 30, .0, 40, .0, 0, 1, 0), (4, .0, 9, .0, 80, .0, 0, 1, 0), (1, .0, 50, .0, 1, .0, 0, 1, 0),
    (12, .5, 30, .0, 25, .1, 0, 1, 0), (2, 1., 2, 1., 2, 1., 0, 1, 0), (90, .0, 20, .0, 60, .0, 1, 1, 0),
    (5, .0, 60, .0, 70, .0, 1, 1, 0), (2, 1., 40, .0, 3, 1., 1, 1, 0), (30, .1, 8, .0, 25, .0, 1, 1, 0),
    (1, .0, 0, .0, 0, .0, 1, 1, 0), (18, .0, 35, .0, 22, .0, 0, 1, 0), (120, .02, 1, 1., 2, 1., 0, 1, 0),
)

# Elements whose content is no page text at all.
_SILENT = "script|style|title|noscript|template|textarea|select|svg|iframe|object|canvas|audio|video"
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s "
                    "samp small span strike strong sub sup time tt u var wbr br".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SIBLINGS = frozenset("li dt dd tr td th option".split())
_OTHER_TAGS = frozenset("nav footer aside form menu dialog button".split())
_OTHER_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar".split())
# Words in class names and ids of elements that hold no article text.
_OTHER_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs pagination pager footer cookie cookies consent gdpr notice popup modal overlay newsletter "
    "subscribe subscription signup login share sharing social related recommended recommendations widget comment comments "
    "commentlist discussion disqus reply replies respond toolbar copyright disclaimer search".split())
# Those that, joined to other words, also name layouts around an article: "content-sidebar", "menu-closed".
_LAYOUT_NAMES = frozenset("ad ads banner sidebar menu nav navbar footer toolbar".split())
# What follows these words in a name is a feature or a subject of the element: "content-with-sidebar", "category-social".
_QUALIFIERS = frozenset("has with no without category cat tag topic".split())
# Those that a section of an article may also be about: "related-work", "story-search".
_SUBJECTS = frozenset("discussion related recommended recommendations search notice social share sharing reply replies respond promotion "
                      "copyright disclaimer consent subscription".split())
_COMMENTS = frozenset("comment comments reply".split())
_ARTICLE_NAMES = frozenset("articlebody article-body article-content entry-content post-content post-body story-body".split())
_WRAPPERS = frozenset("html body main".split())

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<silent>{_SILENT})\b[^>]*>.*?(?:</(?P=silent)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^>"']|"[^"]*"|'[^']*')*+)>|<[a-z/!?][^>]*>""", re.S | re.I)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""")


class Block(NamedTuple):
    """A run of text between block-level tags."""

    text: str
    words: int
    link_density: float
    in_article: bool
    in_other: bool


class _Element(NamedTuple):
    tag: str
    article: bool
    other: bool
    beside: bool        # in other text by a layout name, which does not hold for an article inside


def _other_name(name: str) -> str:
    """The word by which a class name or id stands for other text, its first part or its last; empty if none."""
    parts = re.split(r"[-_:]+", name)
    if parts[0] in _OTHER_NAMES:
        return parts[0]
    return parts[-1] if parts[-1] in _OTHER_NAMES and _QUALIFIERS.isdisjoint(parts) else ""


def _opened(tag: str, attrs: str, inside: _Element) -> _Element:
    """An element below ``inside``, with what its tag, role, class and id say about its text."""
    given = {name.lower(): value.strip("\"'").lower() for name, value in _ATTRIBUTE.findall(attrs)} if attrs.strip() else {}
    names = f"{given.get('class', '')} {given.get('id', '')}".split()
    article = tag in ("article", "main") or given.get("role") == "main" or any(n in _ARTICLE_NAMES for n in names)
    hidden = "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in given.get("style", "").replace(" ", "")
    # An article's own names tell its subjects and features, not what kind of text it holds, unless it is a comment.
    if tag == "article" and any(re.split("[-_]", name)[0] in _COMMENTS for name in given.get("class", "").split()):
        return _Element(tag, inside.article, True, inside.beside)
    marks = [] if article or tag in _WRAPPERS else [(name, word) for name in names if (word := _other_name(name))]
    if inside.article:      # there only classes that begin with such a word tell the kind of text
        classes = given.get("class", "").split()
        marks = [(name, word) for name, word in marks if word not in _SUBJECTS or tag != "section" and name in classes and name.startswith(word)]
    layout = [name for name, word in marks if word in _LAYOUT_NAMES and name != word]
    other = (tag in _OTHER_TAGS or tag == "header" and not inside.article or given.get("role") in _OTHER_ROLES or hidden
             or len(marks) > len(layout))
    return _Element(tag, inside.article or article, inside.other or other, not article and (inside.beside or bool(layout)))


def blocks(page: str) -> Iterator[Block]:
    """The text blocks of a page in order, white space collapsed and character references decoded."""
    stack = [_Element("", False, False, False)]
    texts: list[str] = []
    linked: list[str] = []
    links = 0

    def block() -> Iterator[Block]:
        words = html.unescape("".join(texts)).split()
        if words:
            in_links = len(html.unescape("".join(linked)).split())
            inside = stack[-1]
            yield Block(" ".join(words), len(words), min(1.0, in_links / len(words)), inside.article, inside.other or inside.beside)
        texts.clear()
        linked.clear()

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            texts.append(page[at:token.start()])
            if links:
                linked.append(texts[-1])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            texts.append(" ")
        elif tag == "a":
            links = 0 if token["close"] else 1
            linked.append(" ")
        elif tag not in _INLINE:
            yield from block()
            links = 0
            if token["close"]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), None)
                del stack[depth or len(stack):]
            else:
                if stack[-1].tag == "p":
                    stack.pop()
                if tag in _SIBLINGS and stack[-1].tag == tag:
                    stack.pop()
                if tag not in _VOID:
                    stack.append(_opened(tag, token["attrs"], stack[-1]))
    texts.append(page[at:])
    yield from block()


def train_tree(depth: int = 8) -> Split | Leaf:
    """The decision tree for blocks, from ``LABELLED_BLOCKS``."""
    table = np.array(LABELLED_BLOCKS, dtype=float)
    return fit(table[:, :-1], table[:, -1], depth)


def main_text(page: str | None, tree: Split | Leaf) -> str:
    """Blocks of article text joined by line breaks; empty for null, empty and text-free pages.

    On pages that mark no article, text without links counts as part of one.
    """
    found = list(blocks(page or ""))
    if not any(block.in_article for block in found):
        found = [block._replace(in_article=not block.link_density) for block in found]
    none = Block("", 0, 0.0, False, False)
    return "\n".join(
        block.text for before, block, after in zip([none, *found], found, [*found[1:], none])
        if predict(tree, (block.words, block.link_density, before.words, before.link_density, after.words,
                          after.link_density, block.in_article, block.in_other)) >= 0.5)


def extract_text(page: Column) -> Column:
    """Main text of a column of whole HTML pages."""
    tree = train_tree()

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: main_text(page, tree)).astype(object)

    return extract(page)
