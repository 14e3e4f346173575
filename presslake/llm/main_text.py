"""Main text of raw web pages by composite text density.

Every element gets a density: its characters per tag, lowered by the share of characters and tags
that belong to links. The subtree whose children's densities sum highest is the core of the
article. It is then widened towards ``body`` for as long as an ancestor is at least as dense as
the whole body, which takes in titles and short paragraphs beside the densest block.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>"
    r"|<[!?/][^>]*+>",
    re.S,
)
_NAMES = re.compile(r"(?<![^\s\"'])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
# Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "iframe", "noscript", "template", "svg", "annotation", "annotation-xml", "xmp"}
HIDDEN = {"script", "style", "noscript", "template", "annotation", "annotation-xml"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
    "tt", "u", "var", "wbr", "img", "object", "math", "semantics", "mrow", "mi", "mn", "mo", "ms", "mtext", "msub", "msup",
    "msubsup", "munder", "mover", "munderover", "mfrac", "msqrt", "mroot", "mstyle", "mpadded",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that never belong to an article, and words in class or role, or whole ids, that mark such parts.
ASIDE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head"}
ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "discussion", "disqus", "footer",
    "gdpr", "masthead", "menu", "menubar", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
    "promo", "promotion", "related", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget",
}
# Classes that mark a reader's comment or a notice even inside an article.
NEVER_ARTICLE = {"comment", "comments", "comment-list", "comments-area", "user-comments", "reader-comments", "notice", "cookie-notice"}
# "has-sidebar" says what stands beside an element, not what the element is.
_BESIDE = re.compile(r"\b(?:has|no|with|without)[-_][a-z-_]+")
_FORM_END = re.compile("</form", re.I)
_CLOSED_BY = {
    "p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "body": {"head"},
}


@dataclass(slots=True)
class _Element:
    tag: str
    parent: int
    first: int  # of its pieces of text
    aside: bool
    link: bool
    last: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 1
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0


def _is_aside(tag: str, attributes: str, open_tags: list[str]) -> bool | None:
    """Whether an element is no part of an article; None if only its names say so, and its text must decide.

    Names inside an article, and ids of sections, which are often made from headings, can tell of the topic.
    """
    inside = not {"article", "main"}.isdisjoint(open_tags)
    if tag in ASIDE_TAGS or tag == "header" and not inside:
        return True
    if tag in ("html", "body", "article", "main") or tag in HEADINGS or "=" not in attributes:
        return False
    names = [(name.lower(), (a or b or c).lower()) for name, a, b, c in _NAMES.findall(attributes)]
    names = [(name, _BESIDE.sub("", value)) for name, value in names]
    if any(name == "class" and not NEVER_ARTICLE.isdisjoint(value.split()) for name, value in names):
        return True
    if any(name != "id" and not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", value)) for name, value in names):
        return None if inside else True
    if any(name == "id" and value.strip() in ASIDE_WORDS for name, value in names):
        return None if inside or tag == "section" else True
    return False


def _form_end(page: str, at: int) -> int:
    end = _FORM_END.search(page, at)
    return end.start() if end else len(page)


def _drop_asides(elements: list[_Element], pieces: list[str], doubtful: list[int]) -> None:
    """Empty the doubtful elements that are mostly links, or have less than half the text per tag of what they stand in."""
    for i in doubtful:
        node = elements[i]
        around = node.parent
        while around and elements[around].tag not in ("article", "main", "body"):
            around = elements[around].parent
        whole = elements[around]
        if node.aside or not node.chars or 2 * node.link_chars < node.chars and 2 * node.chars * whole.tags >= whole.chars * node.tags:
            continue
        pieces[node.first : node.last] = [" " if piece == " " else "" for piece in pieces[node.first : node.last]]
        up, chars = node.parent, node.chars
        while up >= 0:
            elements[up].chars -= chars
            up = elements[up].parent
        node.aside, node.chars = True, 0
        below = i + 1
        while below < len(elements) and elements[below].parent >= i:
            elements[below].aside, elements[below].chars = True, 0
            below += 1


def main_text(page: str | None) -> str:
    """The article of one page as plain text; empty when the page has none.

    Unclosed and stray tags are tolerated, character references are decoded, and white space
    becomes single spaces. Menus, page headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and comments are left out wherever they stand.
    """
    if not page:
        return ""
    pieces: list[str] = []
    elements = [_Element("#page", -1, 0, False, False)]
    stack = [0]
    doubtful: list[int] = []

    def add(text: str) -> None:
        top = elements[stack[-1]]
        if text and not top.aside:
            text = html.unescape(text) if "&" in text else text
            pieces.append(text)
            top.chars += len(text) - text.count(" ")
            if top.link:
                top.link_chars += len(text) - text.count(" ")
        elif text and top.link:
            top.link_chars += len(text)

    def close() -> None:
        node = elements[stack.pop()]
        node.last = len(pieces)
        up = elements[stack[-1]]
        up.chars += node.chars
        up.link_chars += node.link_chars
        up.tags += node.tags
        up.link_tags += node.link_tags + (node.tag == "a")

    at = 0
    while match := _MARKUP.search(page, at):
        add(page[at : match.start()])
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        if not tag:
            continue
        if tag not in INLINE and tag not in HIDDEN:
            pieces.append(" ")
        if match[1] or match[4]:
            open_tags = [elements[i].tag for i in stack]
            if tag in open_tags[1:] and not (tag in INLINE and "#stop" in open_tags):
                while elements[stack[-1]].tag != tag:
                    close()
                close()
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in VOID:
            elements[stack[-1]].tags += 1
            continue
        if tag not in INLINE:
            ends = _CLOSED_BY.get(tag, {"p"})
            for depth in range(len(stack) - 1, 0, -1):
                name = elements[stack[depth]].tag
                if name in ends:
                    while len(stack) > depth:
                        close()
                    break
                if name not in INLINE:
                    break
        up = elements[stack[-1]]
        around = tag == "form" and 2 * (_form_end(page, at) - at) > len(page)  # it encloses the page
        aside = up.aside or not around and _is_aside(tag, match[3] or match[6] or "", [elements[i].tag for i in stack])
        if aside is None:
            doubtful.append(len(elements))
        elements.append(_Element(tag, stack[-1], len(pieces), bool(aside), up.link or tag == "a"))
        stack.append(len(elements) - 1)
    add(page[at:])
    while len(stack) > 1:
        close()
    elements[0].last = len(pieces)
    _drop_asides(elements, pieces, doubtful)

    body = next((i for i, x in enumerate(elements) if x.tag == "body"), 0)
    whole = elements[body]
    link_share = whole.link_chars / max(whole.chars, 1)
    for node in reversed(elements):
        if node.chars and not node.aside:
            plain = max(node.chars - node.link_chars, 1)
            links = max(node.link_chars, 1)
            base = math.log(node.chars / plain * node.link_chars + link_share * node.chars + math.e)
            ratio = node.chars / links * node.tags / max(node.link_tags, 1)
            node.density = node.chars / node.tags * max(math.log(max(ratio, 1.0)) / base, 0.0)
            if node.parent >= 0:
                elements[node.parent].density_sum += node.density
    best = max(range(len(elements)), key=lambda i: (max(elements[i].density_sum, elements[i].density), -i))
    if not elements[best].chars:
        return ""
    while elements[best].parent > body or (elements[best].parent == body and elements[best].tag in INLINE | {"p"}):
        above = elements[elements[best].parent]
        if above.density < whole.density:
            break
        best = elements[best].parent
    chosen = [elements[best]]
    if elements[best].parent == body:  # an article may be laid out in several blocks side by side
        chosen = [x for i, x in enumerate(elements) if i == best or x.parent == body and _as_good(x, elements[best], whole)]
    return " ".join(" ".join("".join(pieces[x.first : x.last]) for x in chosen).split())


def _as_good(block: _Element, best: _Element, whole: _Element) -> bool:
    """Whether a block beside the densest one is as dense as the page and holds at least a quarter as much text."""
    return not block.aside and block.tag not in INLINE and block.density >= whole.density and 4 * block.chars >= best.chars > 0


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with ``text`` (the article, empty if none) and ``n_chars`` (its code points) for ``html``.

    All other columns stay, except earlier ones named ``text`` or ``n_chars``. One page is parsed at
    a time, wherever Spark reads it; nothing is shuffled. A null page has an empty text.
    """
    kept = [c for c in pages.columns if c not in (html_column, "text", "n_chars")]
    source = pages.select(*kept, pages[html_column].alias("text"))
    schema = StructType([*source.schema]).add("n_chars", "long")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page) for page in batch.column(len(kept)).to_pylist()]
            columns = [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "text", "n_chars"])

    return source.mapInArrow(parse, schema)
