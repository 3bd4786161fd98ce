"""The main text of web pages by tag-path ratios.

A page is cut into blocks of text. Each block belongs to a tag path, the open
elements from the root down to it. Per path the text length and the punctuation are
added up and divided by the number of blocks: prose paths have long, punctuated
blocks, while menus and notices have short ones, often links. Both ratios are
smoothed over the order in which paths appear, multiplied, and held against a
threshold. The element that holds the chosen paths is the article, and all of
its blocks are returned, short ones too, except elements that are never prose.
An element that looks like a menu or a form by its tag or name, but holds the article
or most of the page's prose, is only a wrapper and counts as any other. Where no
element is marked as the article, blocks of nothing but links go too, unless their path is chosen.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from quire.llm.batches import measure_texts
from quire.sources.tables import table

FIELDS = "text string, n_chars bigint"

# Elements without end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup: everything up to the end tag is skipped.
RAW = frozenset("script style textarea title noscript template iframe noframes xmp".split())
# Elements that are never part of an article's text.
APART = frozenset("head nav footer aside form button select menu dialog svg canvas object audio video math".split()) | RAW
# Elements that don't end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
# Words in the class, id or role of an element that is apart from the article.
APART_NAMES = frozenset(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comments contentinfo cookie cookies disqus footer gdpr"
    " masthead nav navbar newsletter pagination popup promo sidebar signup sponsored".split()
)
# Words that say so only if no word for some content stands beside them: a share-bar is apart, a share-price is not.
UNSURE_NAMES = frozenset(
    "banner comment complementary consent menu modal navigation notice notification promoted promotion related replies"
    " reply respond search share sharing social sponsor subscribe subscription toolbar widget".split()
)
# Words for the place or form of an element, not for its content.
LAYOUT_NAMES = frozenset(
    "area articles bar block body bottom box btn button buttons col column container content fixed form global group icons inner"
    " item items left links list main media outer page panel posts primary right row secondary section site sticky thread"
    " top wrap wrapper".split()
)
# An open element that the start of another one ends, as long as no element of the third kind is between them.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
    "option": ({"option"}, {"select"}),
}
TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
# The rest of a tag; its end doesn't stand in a quoted value.
ATTRIBUTES = re.compile(r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+>")
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
LETTER = re.compile(r"\w")
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")
# Elements that hold one block of an article, and never the article.
LEAVES = INLINE | frozenset("p li dt dd td th tr tbody pre blockquote ul ol dl h1 h2 h3 h4 h5 h6 figure figcaption".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Share of the chosen text that an article or main element must hold to be the article.
ARTICLE_SHARE = 0.9
SPACE = re.compile(r"\s+")
# Weights of the path before, the path itself and the path after.
SMOOTHING = np.array([0.25, 0.5, 0.25])


@dataclass
class Element:
    """An element of a page; ``parent`` is a number in the page's list, ``path`` stands for its tag path."""

    tag: str
    parent: int
    path: int
    apart: bool


class Page:
    """A page as elements in the order of their start tags, and blocks of decoded text with the element around each.

    ``only_links`` holds the numbers of the blocks without a letter outside links.
    """

    def __init__(self, markup: str):
        self.elements = [Element("", -1, 0, False)]
        self.blocks: list[tuple[int, str]] = []
        self.only_links: set[int] = set()
        self._paths: dict[tuple[int, str], int] = {}
        self._open = [0]
        self._n_open: Counter[str] = Counter()
        self._text: list[str] = []
        self._outside_links = False
        self._read(markup)

    def _tag(self, depth: int) -> str:
        return self.elements[self._open[depth]].tag

    def _end_block(self) -> None:
        if self._text:
            block = SPACE.sub(" ", html.unescape("".join(self._text))).strip()
            self._text.clear()
            if block:
                depth = len(self._open) - 1
                while self._tag(depth) in INLINE:
                    depth -= 1
                if not self._outside_links:
                    self.only_links.add(len(self.blocks))
                self.blocks.append((self._open[depth], block))
            self._outside_links = False

    def _close_to(self, depth: int) -> None:
        while len(self._open) > depth:
            self._n_open[self.elements[self._open.pop()].tag] -= 1

    def _read(self, markup: str) -> None:
        """Go through the markup once; tags that are missing or never end do no harm."""
        at, size = 0, len(markup)
        lower = ""
        while at < size:
            start = markup.find("<", at)
            if start < 0:
                start = size
            self._text.append(markup[at:start])
            if not self._outside_links and not self._n_open["a"]:
                self._outside_links = LETTER.search(html.unescape(markup[at:start])) is not None
            if start == size:
                break
            if markup.startswith(("<!", "<?"), start):
                comment = markup.startswith("<!--", start)
                end = markup.find("-->" if comment else ">", start + 2)
                at = size if end < 0 else end + (3 if comment else 1)
                continue
            found = TAG.match(markup, start)
            if not found:
                self._text.append("&lt;")
                at = start + 1
                continue
            rest = ATTRIBUTES.match(markup, found.end())
            if not rest:
                break
            end = rest.end() - 1
            tag, at = found[2].lower(), end + 1
            if found[1]:
                self._end(tag)
            elif tag == "br":
                self._text.append(" ")
            elif tag in RAW:
                lower = lower or markup.lower()
                end = lower.find(f"</{tag}", at)
                end = lower.find(">", end) if end >= 0 else -1
                at = size if end < 0 else end + 1
            elif tag not in VOID:
                self._start(tag, markup[found.end() : end])
            elif tag not in INLINE:
                self._end_block()
        self._end_block()

    def _end(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        if self._n_open[tag]:
            depth = len(self._open) - 1
            while self._tag(depth) != tag:
                if tag in INLINE and self._tag(depth) not in INLINE:
                    return  # an inline end tag ends nothing outside its own block
                depth -= 1
            self._close_to(depth)

    def _start(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self._end_block()
            # A block starts outside the paragraph, and outside the inline elements, left open before it.
            while self._tag(-1) in INLINE or self._tag(-1) == "p":
                self._close_to(len(self._open) - 1)
            ends, within = CLOSES.get(tag, ((), ()))
            if any(self._n_open[e] for e in ends):
                for depth in range(len(self._open) - 1, 0, -1):
                    if self._tag(depth) in within:
                        break
                    if self._tag(depth) in ends:
                        self._close_to(depth)
                        break
        parent = self._open[-1]
        above = self.elements[parent]
        path = above.path if tag in INLINE else self._paths.setdefault((above.path, tag), len(self._paths) + 1)
        self._open.append(len(self.elements))
        self._n_open[tag] += 1
        apart = _is_apart(tag, attributes) or (not self._n_open["article"] + self._n_open["main"] and _is_page_header(tag, above.tag, attributes))
        self.elements.append(Element(tag, parent, path, apart))


def _is_apart(tag: str, attributes: str) -> bool:
    """Whether an element's tag, class, id or role says that it is no part of an article."""
    if tag in APART:
        return True
    if tag in ("html", "body", "article", "main"):
        return False
    for parts in _names(attributes):
        if parts & APART_NAMES or (parts & UNSURE_NAMES and parts <= UNSURE_NAMES | LAYOUT_NAMES):
            return True
    return False


def _is_page_header(tag: str, parent: str, attributes: str) -> bool:
    """Whether an element outside the marked article heads the whole page, by its place, class, id or role."""
    if tag == "header" and parent in ("", "html", "body"):
        return True
    return tag not in HEADINGS and any("header" in parts and parts <= LAYOUT_NAMES | {"header"} for parts in _names(attributes))


def _names(attributes: str) -> Iterator[set[str]]:
    """The words of each class, id and role, in lower case."""
    for found in ATTRIBUTE.finditer(attributes):
        for name in (found[1] or found[2] or found[3] or "").split():
            yield {part.lower() for part in NAME_PART.findall(name)}


def path_scores(blocks: list[tuple[int, str]]) -> dict[int, float]:
    """The smoothed and fused ratios of each tag path; ``blocks`` are pairs of path and text."""
    sums: dict[int, list[float]] = {}
    for path, block in blocks:
        total = sums.setdefault(path, [0.0, 0.0, 0.0])
        total[0] += 1
        total[1] += len(block)
        total[2] += len(PUNCTUATION.findall(block))
    n, *totals = np.array(list(sums.values())).T
    length, marks = (np.convolve(np.pad(x / n, 1, "edge"), SMOOTHING, "valid") for x in totals)
    return dict(zip(sums, length * (1 + marks)))


def totals(elements: list[Element], own: list[int]) -> list[int]:
    """The sum of the ``own`` numbers of each element and all elements inside it."""
    found = own.copy()
    for at in range(len(elements) - 1, 0, -1):
        found[elements[at].parent] += found[at]
    return found


def set_apart(page: Page) -> None:
    """Extend ``apart`` to all that is inside such elements, except for those that only wrap the article.

    These hold the article or main element with most prose, or most of the page's prose, and little
    prose is elsewhere. So comments stay apart, even if each is an article element.
    """
    elements = page.elements
    within = [False] * len(elements)
    for at, element in enumerate(elements[1:], 1):
        within[at] = within[element.parent] or element.apart
    prose, elsewhere = [0] * len(elements), 0
    for at, block in page.blocks:
        if PUNCTUATION.search(block):
            prose[at] += len(block)
            elsewhere += 0 if within[at] else len(block)
    prose = totals(elements, prose)
    wrappers = {at for at, n in enumerate(prose) if 2 * n > prose[0] and n >= ARTICLE_SHARE * (n + elsewhere)}
    at = max((at for at, e in enumerate(elements) if e.tag in ("article", "main")), key=prose.__getitem__, default=0)
    if prose[at] >= elsewhere:
        while at:
            wrappers.add(at)
            at = elements[at].parent
    for at, element in enumerate(elements[1:], 1):
        element.apart = elements[element.parent].apart or (element.apart and at not in wrappers)


def main_text(markup: str) -> str:
    """The article's blocks in page order, one per line; empty if the page has no text."""
    page = Page(markup)
    set_apart(page)
    elements = page.elements
    of_links = [i in page.only_links for i, (at, _) in enumerate(page.blocks) if not elements[at].apart]
    blocks = [(at, block) for at, block in page.blocks if not elements[at].apart]
    if not blocks:
        return ""
    scores = path_scores([(elements[at].path, block) for at, block in blocks])
    threshold = min(float(np.std(list(scores.values()))), max(scores.values()))
    chosen = [0] * len(elements)  # characters on chosen paths inside each element
    for at, block in blocks:
        if scores[elements[at].path] >= threshold:
            chosen[at] += len(block)
    chosen = totals(elements, chosen)
    # The article is marked as such, or the innermost element, other than a single paragraph, with all of the chosen text.
    marked = [at for at, e in enumerate(elements) if e.tag in ("article", "main") and chosen[at] >= ARTICLE_SHARE * chosen[0]]
    root = max(marked or [at for at, e in enumerate(elements) if chosen[at] == chosen[0] and e.tag not in LEAVES])
    inside = [False] * len(elements)
    inside[root] = True
    for at in range(root + 1, len(elements)):
        inside[at] = inside[elements[at].parent]
    first = next(i for i, (at, _) in enumerate(blocks) if inside[at])
    while not marked and first and elements[blocks[first - 1][0]].tag in HEADINGS:  # headings directly before it belong to it
        first -= 1
        inside[blocks[first][0]] = True
    if not marked:
        menus = [links and scores[elements[at].path] < threshold and elements[at].tag not in HEADINGS for links, (at, _) in zip(of_links, blocks)]
        blocks = [block for is_menu, block in zip(menus, blocks) if not is_menu]
    return "\n".join(block for at, block in blocks if inside[at])


def extract_main_text(pages: DataFrame, keys: tuple[str, ...] = ("page_id", "url"), markup: str = "html") -> DataFrame:
    """The main text of every page and its length in characters: ``keys``, ``text``, ``n_chars``.

    A null or empty page, and one without any text outside menus and the like, gives
    an empty text. Pages are read one by one and whole: repeated rows give repeated
    rows, an empty table an empty one, and other columns don't matter.
    """

    def texts(pages: list[bytes]) -> list[tuple]:
        found = [main_text(page.decode("utf-8", "replace")) for page in pages]
        return [(text, len(text)) for text in found]

    return measure_texts(pages, list(keys), markup, FIELDS, lambda: texts)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(table(spark, tables_dir, "pages"))
