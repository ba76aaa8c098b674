"""The main text of a web page, by composite text density.

Every element of a page gets a density: its characters per tag, lowered where
the characters belong to links.  The densities of an element's children and of
its own loose text add up to its sum; the element with the greatest sum holds
the main text.  The least density on the way from there up to the page's body
is the threshold: other parts of the page that reach it belong to the text too,
so that a text in several sections stays whole, and so do headings and short
blocks between them.  A text in an ``article`` or ``main`` element is that
element without the menus, adverts and lists of links at its begin and end,
together with the other articles that reach the threshold.

Menus, adverts and lists of links fall below the threshold whatever they are
called.  Elements that can only surround a text, by their tag, role or class
(footers, comments and so on), are neither chosen nor copied.  A form or a class
is only a hint, though: an element that holds most of the page's text is no
advert, whatever it is called.

One pass over a page's tags builds the elements; a page takes memory in
proportion to its own length.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_markup = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|title|noscript|template|iframe|svg)\b(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z)|[^>\"'])*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z)|[^>\"'])*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_names = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_word = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_white_space = re.compile(r"\s+")

EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags inside a line of text; all others begin a new block.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Blocks that are a piece of a text, never its container.
TEXT_TAGS = HEADINGS | frozenset("p li dt dd pre blockquote tr".split())
#: A block with at least this share of its characters in links, and sparser
#: than what it lies in, is a menu, an advert or a list of links.
LINKED_SHARE = 0.25
SURROUNDING_TAGS = frozenset("nav footer aside button select menu dialog head".split())
#: Tags of lists, which belong to a text where they stand between its paragraphs.
LIST_TAGS = frozenset("ul ol dl table".split())
#: Words of a class, id or role that mark what surrounds a text.
SURROUNDING_NAMES = frozenset(
    "ad ads adv advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer menu nav navbar navigation newsletter notice notices popup promo promoted related "
    "replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
COMMENT_NAMES = frozenset("comment comments disqus replies respond".split())
#: An open element of the first kind ends where one of the second begins.
CLOSED_BY = {
    "p": frozenset(
        "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
        "header hr main menu nav ol p pre section table ul".split()
    ),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr"]),
    "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]),
    "option": frozenset(["option"]),
}


@dataclass
class Element:
    """A page's element.  The counts hold all that lies in it."""

    tag: str
    parent: Element | None = None
    surrounds: bool = False
    hint: str = ""  # why it may surround the text, if only its form or name says so
    begin: int = 0  # places in the page's list of text parts
    end: int = 0
    loose_chars: int = 0  # outside its children
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    titles: int = 0  # headings of the first level
    paragraphs: int = 0
    children: list[Element] = field(default_factory=list)


@dataclass
class Page:
    root: Element
    elements: list[Element]
    #: Text parts in page order, each with its element; None ends a block.
    parts: list[tuple[str, Element] | None]


def _surroundings(tag: str, attributes: str, parent: Element) -> tuple[bool, str]:
    """Whether an element surrounds the text by its tag, and else a word that
    hints at it."""
    if tag in SURROUNDING_TAGS:
        return True, ""
    names = set()
    if "=" in attributes and tag not in ("html", "body", "main", "article"):
        values = (next(filter(None, m), "") for m in _names.findall(attributes))
        names = {word.lower() for value in values for word in _word.findall(value)}
    if tag == "header" or names & {"header", "masthead"}:
        return not _inside_article(parent), ""  # an article's own header holds its title
    return False, min(names & SURROUNDING_NAMES, default="form" if tag == "form" else "")


def _settle_hints(page: Page) -> None:
    """Follows the hints, but for elements with most of the text that no tag
    rules out, if they are built like a text: with a title or paragraphs.
    Comments can be longer than what they are about, so for those only the
    page's title counts."""
    ruled_out = sum(e.chars for e in page.elements if e.surrounds and not e.parent.surrounds)
    text = page.root.chars - ruled_out
    for e in page.elements[1:]:  # parents come before their children
        built_like_text = e.titles or (e.paragraphs > 1 and e.hint not in COMMENT_NAMES)
        is_text = built_like_text and 2 * e.chars > text
        e.surrounds |= e.parent.surrounds or bool(e.hint and not is_text)


def _inside_article(element: Element | None) -> bool:
    while element is not None:
        if element.tag == "article":
            return True
        element = element.parent
    return False


def parse(page: str) -> Page:
    """The elements and text parts of a page; broken markup closes where a
    browser would close it, or at the end."""
    root = now = Element("#page")
    elements, parts, at = [root], [], 0
    still_open: Counter[str] = Counter()

    def text(until: int) -> None:
        if raw := page[at:until]:
            part = html.unescape(raw) if "&" in raw else raw
            parts.append((part, now))
            now.loose_chars += len(_white_space.sub("", part))

    def close(element: Element) -> Element:
        element.end = len(parts)
        still_open[element.tag] -= 1
        return element.parent or root

    for m in _markup.finditer(page):
        text(m.start())
        at = m.end()
        if not (tag := (m["tag"] or "").lower()):
            continue
        if tag not in INLINE_TAGS:
            parts.append(None)
        elif tag == "br":
            parts.append((" ", now))
        if m["end"]:
            if still_open[tag] > 0 and tag not in ("body", "html"):  # what follows those still belongs to them
                while now.tag != tag:
                    now = close(now)
                now = close(now)
            continue
        ends = now
        while ends.tag in INLINE_TAGS and tag not in INLINE_TAGS:
            ends = ends.parent
        if tag in CLOSED_BY.get(ends.tag, ()):
            while now is not ends:
                now = close(now)
            now = close(now)
        now.tags += 1
        if tag in EMPTY_TAGS or m["attributes"].endswith("/"):
            continue
        by_tag, hint = _surroundings(tag, m["attributes"], now)
        child = Element(tag, now, now.surrounds or by_tag, hint, len(parts), titles=int(tag == "h1"), paragraphs=int(tag == "p"))
        now.children.append(child)
        elements.append(child)
        still_open[tag] += 1
        now = child
    text(len(page))
    while now is not root:
        now = close(now)
    root.end = len(parts)
    for element in reversed(elements):  # children come after their parents
        element.chars += element.loose_chars
        if element.tag == "a":
            element.link_chars, element.link_tags = element.chars, element.tags + 1
        if around := element.parent:
            around.chars += element.chars
            around.tags += element.tags
            around.link_chars += element.link_chars
            around.link_tags += element.link_tags
            around.titles += element.titles
            around.paragraphs += element.paragraphs
    parsed = Page(root, elements, parts)
    _settle_hints(parsed)
    return parsed


def density(element: Element, body: Element) -> float:
    """Characters per tag, lowered by the share of links in the element and
    raised a little on pages that are full of links."""
    if not element.chars:
        return 0.0
    chars, links = element.chars, max(element.link_chars, 1)
    per_tag = chars / max(element.tags, 1)
    plain = max(chars - element.link_chars, 1)
    base = math.log(chars / plain * links + body.link_chars / max(body.chars, 1) * chars + math.e)
    ratio = max(chars / links * max(element.tags, 1) / max(element.link_tags, 1), 1.0)
    return per_tag * math.log(ratio + 1) / base


def _around(element: Element, top: Element) -> Iterator[Element]:
    """The element and those around it, up to ``top``."""
    while element is not top:
        yield element
        element = element.parent
    yield top


def _linked_edges(home: Element, best: Element, linked: Callable[[Element, Element], bool]) -> list[Element]:
    """Blocks of links in front of and behind the text of an element, and those
    between its paragraphs that aren't lists."""
    left, holder = [], home
    while True:
        blocks = [c for c in holder.children if not c.surrounds and c.tag not in INLINE_TAGS and c.chars]
        text = [i for i, c in enumerate(blocks) if c.tag in TEXT_TAGS or not linked(c, holder)]
        for i, c in enumerate(blocks):
            between = text and text[0] < i < text[-1]
            if text and i not in text and not (between and c.tag in LIST_TAGS):
                left.append(c)
        # The text may lie deeper, beside further blocks of links.
        inner = next((c for c in blocks if c is not best and c.begin <= best.begin and best.end <= c.end), None)
        if inner is None or holder is best:
            inner = best if best in blocks else None
        if inner is None or inner in left:
            return left
        holder = inner


def main_elements(page: Page) -> tuple[list[Element], list[Element]]:
    """The elements that hold the main text, and those inside them that don't
    belong to it."""
    body = next((e for e in page.elements if e.tag == "body"), page.root)
    inside = [e for e in page.elements if e is body or (e.begin >= body.begin and e.parent and not e.surrounds)]
    densities = {id(e): density(e, body) for e in inside}
    sums = {
        id(e): density(Element("#text", chars=e.loose_chars), body) + sum(densities.get(id(c), 0.0) for c in e.children)
        for e in inside
        if e is body or e.tag not in INLINE_TAGS | TEXT_TAGS
    }
    densest = {id(e): e for e in inside}  # in each element
    for e in reversed(inside):
        if e is not body:
            inner, outer = densest[id(e)], densest[id(e.parent)]
            if sums.get(id(inner), -1.0) > sums.get(id(outer), -1.0):
                densest[id(e.parent)] = inner
    best = densest[id(body)]
    threshold = min(densities[id(e)] for e in _around(best, body))

    def linked(e: Element, around: Element) -> bool:
        return e.link_chars >= LINKED_SHARE * max(e.chars, 1) and densities[id(e)] < densities[id(around)]

    home = next((e for e in _around(best, body) if e.tag in ("article", "main")), None)
    if home is not None:
        alike = [e for e in inside if e.tag == "article" and densities[id(e)] >= threshold]
        homes = [home, *(alike if home.tag == "article" else [])]
        return homes, [block for e in homes for block in _linked_edges(e, best, linked)]

    # A sparse element is left with all that lies in it.
    dense, chosen = {id(body)}, {id(best): best}
    for e in inside:
        if e is not body and id(e.parent) in dense and e.tag not in INLINE_TAGS and densities[id(e)] >= threshold:
            dense.add(id(e))
            chosen[id(densest[id(e)])] = densest[id(e)]
    holding: dict[int, Element] = {}
    for e in chosen.values():
        for around in _around(e, body):
            if id(around) in holding:
                break
            holding[id(around)] = around
    kept, left = list(chosen.values()), []
    for around in holding.values():
        blocks = [c for c in around.children if id(c) in densities and c.tag not in INLINE_TAGS]
        if id(around) in chosen:
            text = [i for i, c in enumerate(blocks) if c.tag in TEXT_TAGS]
            for i, c in enumerate(blocks):
                in_text = c.tag in TEXT_TAGS or (c.tag in LIST_TAGS and text and text[0] < i < text[-1])
                if not in_text and id(c) not in holding and linked(c, around):
                    left.append(c)
            continue
        found, between = False, []
        for c in blocks:
            if id(c) in holding:
                kept += between
                found, between = True, []
            elif linked(c, around):
                between = between if found else []
            elif found or between or c.tag in HEADINGS:
                between.append(c)
    return kept, left


def main_text(page: str | None) -> str:
    """The page's main text: white space inside a block is one space, blocks
    are joined by line feeds.  Empty for None or a page without text."""
    if not page:
        return ""
    parsed = parse(page)
    kept, left = main_elements(parsed)
    copied = np.zeros(len(parsed.parts), bool)
    for elements, copy in ((kept, True), (left, False)):
        for element in elements:
            copied[element.begin : element.end] = copy
    blocks: list[list[str]] = [[]]
    for part, copy in zip(parsed.parts, copied.tolist()):
        if part is None:
            blocks.append([])
        elif copy and not part[1].surrounds:
            blocks[-1].append(part[0])
    lines = (_white_space.sub(" ", "".join(block)).strip() for block in blocks)
    return "\n".join(filter(None, lines))


def extract_main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Per row: ``id_col``, ``url_col``, ``text`` and ``n_chars`` (its code
    points).  A NULL or empty page has an empty text."""

    @F.pandas_udf("string")
    def text_of(page: pd.Series) -> pd.Series:
        return page.map(main_text, na_action=None)

    return pages.select(id_col, url_col, text_of(F.col(html_col)).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )
