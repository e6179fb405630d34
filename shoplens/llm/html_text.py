"""The main text of web pages.

A page is read into a tree of elements. Elements that are no article text by
their tag, role or name (menus, adverts, forms, comments and so on) are left
out. Every text block passes points for its length and commas to the elements
around it, fewer the further out; an element's points are discounted by the
share of its text that stands in links. The best container is the article. On
pages that mark no article it is widened to the outermost element around it whose
text is not mostly links; there, lists and boxes that are mostly links are left out.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Elements whose content is never article text.
_LEFT_OUT = frozenset("""head script style noscript template nav footer aside form button select option textarea
    input label iframe object svg canvas audio video map dialog menu""".split())
#: Elements that a page's head can hold; any other ends it.
_IN_HEAD = frozenset("head base link meta title style script noscript template".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that do not end a block of text.
_INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby
    s samp small span strike strong sub sup time tt u var wbr""".split())
#: An opening tag also closes an open element of these tags, if it comes before one of the containers.
_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
           "th": ("td", "th"), "option": ("option",)}
_CONTAINERS = frozenset("body article main section div table ul ol dl td th blockquote aside nav form footer".split())
#: Words of class names and ids that mark elements around an article, as the last word of a name or before a part's name.
_NAMES = frozenset("""ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner
    sidebar rail widget menu nav navbar navigation breadcrumb breadcrumbs pagination pager footer masthead topbar
    cookie cookies consent gdpr notice notices notification alert disclaimer popup modal overlay newsletter subscribe
    subscription signup login search share sharing social related recommended recommendations trending comment comments
    commentlist discussion disqus replies reply respond toolbar skip""".split())
#: Names of parts of a page, as in ``share-buttons`` and ``comment-list``; other words tell something else (``share-price``).
_PARTS = frozenset("""area articles bar block blocks body box btn button buttons col column container content feed form
    group header icons inner item items layer links list module panel placeholder posts region row section sections slot
    space stories strip teaser text this thread tools unit us widget widgets wrap wrapper""".split())
#: A class name that begins with one of these words tells how a page is laid out, such as ``has-sidebar``.
_LAYOUT = frozenset("has no with without".split())
_ROLES = frozenset("navigation banner complementary contentinfo search form dialog alert alertdialog menu menubar".split())
#: A block counts for so many elements around it.
FURTHEST = 200
_BASE_POINTS = {"article": 25.0, "main": 15.0, "div": 5.0, "section": 5.0, "td": 3.0, "blockquote": 3.0, "pre": 3.0,
                "ul": -3.0, "ol": -3.0, "dl": -3.0}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<rest>(?:[^"'>]++|"[^"]*"|'[^']*')*+|[^>]*)>"""
    r"|<[!?/][^>]*>", re.S | re.I)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|style|aria-hidden)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: A form with one of these inside is wrapped around the whole page.
_FORM_END = re.compile(r"</form\b|<(?P<part>article|main|nav|header|footer)\b", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)""", re.I)


@dataclass(slots=True)
class Element:
    tag: str
    parent: Element | None
    left_out: bool = False
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0

    def density(self) -> float:
        return self.link_chars / self.chars if self.chars else 0.0


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, and the element that holds it."""

    owner: Element
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""


def _is_named(value: str) -> bool:
    """Whether a class or id attribute names something around an article, as in ``related-posts`` or ``navBar``."""
    for name in value.split():
        words = [word.lower() for word in _WORDS.findall(name)]
        while len(words) > 1 and words[-1] in _PARTS and words[-1] not in _NAMES:
            words.pop()
        if words and words[-1] in _NAMES and words[0] not in _LAYOUT:
            return True
    return False


def _left_out(tag: str, rest: str, inside: Element, by_name: bool) -> bool:
    if inside.left_out or tag in _LEFT_OUT:
        return True
    if tag == "header":  # an article's own header holds its title
        above = inside
        while above.parent and above.tag not in ("article", "main"):
            above = above.parent
        return above.parent is None
    if not rest or tag in ("html", "body", "main"):
        return False
    for name, value in _ATTRIBUTE.findall(rest):
        name, value = name.lower(), value.strip("\"'")
        if by_name and name in ("class", "id") and _is_named(value):
            return True
        value = value.lower()
        if name == "role" and value in _ROLES or name == "aria-hidden" and value == "true":
            return True
        if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            return True
    return bool(_HIDDEN.search(re.sub(r""""[^"]*"|'[^']*'""", "", rest)))


def read_blocks(page: str, names_around: bool = True) -> list[Block]:
    """All text blocks outside left-out elements, in page order.

    Without ``names_around``, class names and ids leave out elements only inside
    an article. Takes time in line with the page's length.
    """
    root = here = Element("", None)
    links = at = 0
    block = Block(root)
    blocks = [block]
    opened: Counter[str] = Counter()  # the tags of the elements around ``here``
    ends = [(m.start(), m["part"]) for m in _FORM_END.finditer(page)] if re.search("<form", page, re.I) else []

    def put(text: str) -> None:
        if text and not here.left_out:
            text = html.unescape(text)
            block.pieces.append(text)
            block.link_chars += len(text) if links else 0

    def leave(element: Element) -> Element:
        """Close everything up to ``element``, itself included."""
        inner = here
        while inner is not element:
            opened[inner.tag] -= 1
            inner = inner.parent
        opened[element.tag] -= 1
        return element.parent

    for token in _TOKEN.finditer(page):
        put(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            put(" ")
            continue
        if tag == "a":
            links = 0 if token["end"] else 1
        if token["end"]:
            if opened[tag]:
                target = here
                while target.tag != tag:
                    target = target.parent
                here = leave(target)
        else:
            if opened["head"] and tag not in _IN_HEAD:
                target = here
                while target.tag != "head":
                    target = target.parent
                here = leave(target)
            closing = _CLOSES.get(tag, () if tag in _INLINE else ("p",))
            if any(opened[t] for t in closing):
                target = here
                while target.parent and target.tag not in _CONTAINERS and target.tag not in closing:
                    target = target.parent
                if target.tag in closing and target.parent:
                    here = leave(target)
            if tag not in _VOID and not token["rest"].endswith("/") or tag in ("div", "p"):
                next_end = bisect(ends, (at,)) if tag == "form" else len(ends)
                around_page = next_end < len(ends) and ends[next_end][1]
                by_name = tag != "article" and names_around or opened["article"] > 0
                here = Element(tag, here, _left_out("div" if around_page else tag, token["rest"], here, by_name))
                opened[tag] += 1
        if tag not in _INLINE:
            links = 0 if tag in _CONTAINERS else links
            block = Block(here)
            blocks.append(block)
    put(page[at:])
    for block in blocks:
        block.text = " ".join("".join(block.pieces).split())
    return [b for b in blocks if b.text]


def _in_article(block: Block) -> bool:
    above: Element | None = block.owner
    while above and above.tag not in ("article", "main"):
        above = above.parent
    return above is not None


def _container(element: Element) -> Element:
    """The nearest element around that can hold more than one block."""
    while element.parent and (element.tag in _INLINE or element.tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li")):
        element = element.parent
    return element


def main_text(page: str | None) -> str:
    """The article of a page as one line; empty if the page is null or has no text."""
    page = page or ""
    blocks = read_blocks(page)
    if re.search(r"<(article|main)\b", page, re.I) and not any(map(_in_article, blocks)):
        blocks = read_blocks(page, names_around=False)  # the article is inside an element named like a part around it
    scored: dict[int, Element] = {}
    for block in blocks:
        points = 1 + block.text.count(",") + min(len(block.text) / 100, 3)
        level, above = 0, _container(block.owner)
        while above and level < FURTHEST:
            above.chars += len(block.text)
            above.link_chars += min(block.link_chars, len(block.text))
            above.points += points / (1, 2)[level] if level < 2 else points / (3 * level)
            scored[id(above)] = above
            level, above = level + 1, above.parent
    if not scored:
        return ""

    def value(element: Element) -> float:
        return (element.points + _BASE_POINTS.get(element.tag, 0.0)) * (1 - element.density())

    best = outer = max(scored.values(), key=value)
    while outer.parent:  # an article is wanted whole, not its best section
        outer = outer.parent
        if outer.tag in ("article", "main") and best.tag != "article":
            best = outer
    if best.tag not in ("article", "main"):
        outer = best
        while outer.parent:
            outer = outer.parent
            if outer.density() <= 0.5:
                best = outer
    siblings = {id(e) for e in scored.values() if e.parent is best.parent and e is not best
                and value(e) >= max(5.0, 0.2 * value(best)) and e.density() < 0.3}

    def kept(block: Block) -> bool:
        element: Element | None = block.owner
        while element and element is not best and id(element) not in siblings:
            if best.tag != "article" and element.tag in ("ul", "ol", "table", "div", "section") and element.density() > 0.5:
                return False  # more likely a menu than part of the text
            if element.parent is best.parent and element.tag in (("h1",) if best.tag == "article" else ("p", "h1", "h2", "h3")):
                return block.link_chars == 0  # the title or loose paragraphs beside the container
            element = element.parent
        return element is not None

    return " ".join(b.text for b in blocks if kept(b))


@F.pandas_udf(T.StringType())
def main_text_of(pages: pd.Series) -> pd.Series:
    return pd.Series([main_text(page) for page in pages], dtype=object)


def extract_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """Add ``text``, the main text of column ``source``, to every row; a column of that name is replaced."""
    return pages.withColumn("text", main_text_of(F.col(source)))
