"""Main text of web pages, by consensus on where a host keeps it.

Every page votes for the container that holds most of its running text, named by
its path of tags and classes with numbers left out. The path with the most votes
of a host is then used for all its pages, so a page with little text or a long
comment section does not mislead. A page without that path uses its own best one.

The container with most text need not hold the whole article: a title, a lead or
a shorter section may stand beside it. So all of the ``article`` or ``main``
element around it is taken with the paragraphs right beside it, or else all
paragraphs around it.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.url_filter import url_host
from starload.operators.relational import broadcast_if_small
from starload.session import materialize

# Host tables up to this many rows travel to every task; larger ones are shuffled.
BROADCAST_HOSTS = 200_000

# A comment, a tag (a quote counts only where a value begins), a tag whose quotes never end, or a declaration.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*'|(?!["'])[^\s>]*))*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.S
)
_ATTRIBUTE = re.compile(r"""([^\s=/>]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*))""")

_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "xmp"}
_EMPTY = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", "object", "audio", "video", "canvas"}
_ARTICLE = {"article", "main"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE = {"p", "blockquote", *_HEADINGS}
_PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dd", "dt", "td", "th", "pre", "blockquote", "figcaption", "ul", "ol", "dl", "tr", "tbody", "table"}
# First words of class names, ids and roles of what is not part of an article.
_ASIDE_NAMES = re.compile(
    r"(?:ad|ads|adv|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|breadcrumb\w*|side-?bar\w*|footer|header|masthead|cookie\w*|consent|gdpr|notices?"
    r"|pop-?up\w*|modal|newsletter|subscri\w*|share|sharing|social|related|recommend\w*|comments?|commentlist|disqus\w*|respond|replies|complementary|contentinfo|navigation|search)(?:[-_].*)?",
    re.I,
)
# These say that readers wrote the text. Ids of sections are often made from their heading, as "related-work", so others say less there.
_READERS = re.compile(r"comments?|commentlist|disqus\w*|respond|replies", re.I)
_NAMES = {"class", "id", "role"}
# An opening tag of the first kind ends an open element of the second.
_ENDS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass(slots=True)
class _Element:
    """An element and its place: pieces ``start`` to ``end`` of the page's text. The
    lower half comes from the elements around it and in it, once the page is read."""

    tag: str
    path: bytes  # digest of the tags and classes down to here
    parent: int
    start: int
    end: int = 0
    holds: bool = False  # an article by its tag or role
    inside: bool = False  # inside such an element
    named: str = ""  # "aside", "readers" or "heading": what its tag or names say of it

    running: int = 0  # length of the text outside links
    links: int = 0
    paragraphs: int = 0
    core: bool = False  # holds the page's first article or title
    framed: bool = False  # in the head or foot of the page or a menu
    aside: bool = False  # not part of the article, as what is in it
    linked: bool = False
    prose: bool = False
    block: int = 0  # container around the paragraph
    home: int = 0  # container around the paragraph and its section
    score: float = 0.0


@dataclass
class Page:
    """Elements of a page in order, its text in pieces, the innermost element of every
    piece, and how many of the pieces before each one are running text in paragraphs.
    ``beside`` has the pieces that stand in an element's own paragraphs or sections."""

    elements: list[_Element] = field(default_factory=list)
    pieces: list[str] = field(default_factory=list)
    owners: list[int] = field(default_factory=list)
    prose: list[int] = field(default_factory=list)
    beside: dict[int, list[int]] = field(default_factory=dict)


def _named(tag: str, names: list[tuple[str, str]], inside: bool) -> str:
    """What the tag, class names, id and role say about an element."""
    if tag in ("html", "body"):
        return ""
    # The header of an article has its title.
    found = "aside" if tag in _ASIDE and not (tag == "header" and inside) else ""
    heading = tag in _HEADINGS
    titled = heading or tag == "section" or any(kind == "class" and n == "section" for kind, n in names)
    for kind, n in names:
        if _ASIDE_NAMES.fullmatch(n):
            from_heading = kind == "id" and titled and (heading or not _READERS.fullmatch(n))
            if not from_heading and _READERS.fullmatch(re.split("[-_]", n)[0]):
                return "readers"
            found = "aside" if not from_heading else found or "heading"
    return found


def read_page(source: str) -> Page:
    """Elements and text pieces of a page, however broken its markup is."""
    page = Page([_Element("", b"", -1, 0)])
    elements, pieces, owners = page.elements, page.pieces, page.owners
    open_, blocks, depth_of = [0], [0], {}  # open elements, those that are not inline, and the places of each tag in open_

    def text(raw: str) -> None:
        if raw:
            pieces.append(html.unescape(raw) if "&" in raw else raw)
            owners.append(open_[-1])

    def close(depth: int) -> None:
        while len(open_) > depth:
            k = open_.pop()
            elements[k].end = len(pieces)
            if depth_of.get(elements[k].tag):
                depth_of[elements[k].tag].pop()
            if blocks[-1] == k:
                blocks.pop()

    at = 0
    while found := _MARKUP.search(source, at):
        text(source[at : found.start()])
        at = found.end()
        shut, tag, attributes = (found[1], found[2], found[3]) if found[2] else (found[4], found[5], found[6])
        if not tag:
            continue
        tag = tag.lower()
        if tag not in _INLINE:
            text(" ")
        if shut:
            if depth_of.get(tag):
                close(depth_of[tag][-1])
            continue
        if tag in _RAW:
            over = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(source, at)
            at = over.end() if over else len(source)
            continue
        if tag in _EMPTY:
            continue
        if tag not in _INLINE and elements[blocks[-1]].tag in _ENDS.get(tag, {"p"}):
            close(depth_of[elements[blocks[-1]].tag][-1])
        named = [(m[1].lower(), n) for m in _ATTRIBUTE.finditer(attributes) if m[1].lower() in _NAMES for n in (m[2] or m[3] or m[4] or "").split()] if "=" in attributes else []
        around = elements[open_[-1]]
        label = ".".join([tag, *sorted({re.sub(r"\d+", "", n) for kind, n in named if kind == "class"})])
        holds = tag in _ARTICLE or any(kind == "role" and n.lower() in _ARTICLE for kind, n in named)
        inside = around.inside or around.holds
        path = hashlib.blake2b(around.path + label.encode(errors="replace"), digest_size=12).digest()
        elements.append(_Element(tag, path, open_[-1], len(pieces), holds=holds, inside=inside, named=_named(tag, named, inside)))
        depth_of.setdefault(tag, []).append(len(open_))
        open_.append(len(elements) - 1)
        if tag not in _INLINE:
            blocks.append(len(elements) - 1)
    text(source[at:])
    close(0)
    _judge(page)
    return page


def _is_aside(e: _Element, page_text: int) -> bool:
    """Whether an element is not part of the article. A name alone can mislead, as
    that of a wrapper called ``sidebar-right``: what holds most of the page's running
    text along with its title, or in several paragraphs, is no sidebar."""
    if e.named == "heading":
        return e.links > e.running
    most = 2 * e.running > page_text
    return bool(e.named) and not (most and (e.core or e.paragraphs > 2 and e.named == "aside" and e.tag not in ("nav", "footer")))


def _judge(page: Page) -> None:
    """Find what is not part of the article, and score containers by their running text."""
    elements = page.elements
    for k, e in enumerate(elements):
        around = elements[e.parent] if k else e
        e.linked = around.linked or e.tag == "a"
        e.framed = around.framed or e.tag in ("header", "footer", "nav", "aside") and not e.inside
        block = e.tag not in _INLINE and e.tag not in _PARAGRAPHS
        home = block and e.tag != "section"
        e.block, e.home = (k if block else around.block), (k if home else around.home)
        e.prose = e.tag in _PROSE or (not home and around.prose)
    sizes = [len(piece.strip()) for piece in page.pieces]
    for size, owner in zip(sizes, page.owners):
        if elements[owner].linked:
            elements[owner].links += size
        else:
            elements[owner].running += size
    for e in reversed(elements[1:]):  # what is in an element comes after it
        around = elements[e.parent]
        around.running += e.running
        around.links += e.links
        around.paragraphs += e.paragraphs + (e.tag == "p")
    core = next((k for k, e in enumerate(elements) if e.holds or e.tag == "h1" and not e.framed), -1)
    while core >= 0:
        elements[core].core = True
        core = elements[core].parent
    for e in elements[1:]:
        e.aside = elements[e.parent].aside or _is_aside(e, elements[0].running)
    count = 0
    for i, (size, owner) in enumerate(zip(sizes, page.owners)):
        page.prose.append(count)
        e = elements[owner]
        if not size or e.aside:
            continue
        if e.prose or not e.linked and elements[e.home].tag not in ("", "html", "body"):  # lists of links are menus
            page.beside.setdefault(e.home, []).append(i)
        count += e.prose
        if not e.linked:
            # Running text counts for the container around its paragraph, half for the one around that.
            elements[e.block].score += size
            if elements[e.block].parent >= 0:
                elements[elements[e.block].parent].score += size / 2
    page.prose.append(count)


def best_path(page: Page) -> str:
    """Path of the container with most running text; ``""`` if there is none."""
    best = max(page.elements, key=lambda e: e.score)
    return best.path.hex() or "page" if best.score > 0 else ""


def _around(page: Page, k: int) -> tuple[int, int]:
    """The element that holds the article around element ``k``, and the nearest one
    around that with more text of the same article (-1 if there is none)."""
    elements, whole = page.elements, k
    while whole > 0 and not elements[whole].holds:
        whole = elements[whole].parent
    marked = whole > 0
    whole = up = whole if marked else k
    while (up := elements[up].parent) >= 0:
        e, own = elements[up], elements[whole]
        if up in page.beside if marked else page.prose[e.end] - page.prose[e.start] > page.prose[own.end] - page.prose[own.start]:
            return whole, up
    return whole, -1


def text_at(page: Page, path: str) -> str | None:
    """Text of the articles around all containers with this path, or None if there
    is none. White space becomes one space, also between blocks; what is not part of
    the article goes."""
    elements = page.elements
    wanted = [k for k, e in enumerate(elements) if (e.path.hex() or "page") == path and not e.aside]
    if not path or not wanted:
        return None
    left = [False] * len(page.pieces)
    found = {_around(page, k) for k in wanted}
    for whole in {whole for whole, _ in found}:
        left[elements[whole].start : elements[whole].end] = [True] * (elements[whole].end - elements[whole].start)
    for up, marked in {(up, elements[whole].holds) for whole, up in found if up >= 0}:
        for i in page.beside.get(up, ()):
            left[i] = True
        if not marked:
            for i in range(elements[up].start, elements[up].end):
                left[i] |= elements[page.owners[i]].prose
    kept = (p if keep and not elements[owner].aside else " " * (not p.strip()) for p, keep, owner in zip(page.pieces, left, page.owners))
    return " ".join("".join(kept).split())


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = [best_path(read_page(source.as_py() or "")) for source in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(paths, pa.string())], ["host", "path"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for source, path in zip(batch.column("html"), batch.column("path")):
            page = read_page(source.as_py() or "")
            text = text_at(page, path.as_py() or "")
            texts.append((text_at(page, best_path(page)) or "") if text is None else text)
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def host_paths(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``host, path, votes``: where the pages of each host keep their main text."""
    votes = pages.select(url_host(F.col("url")).alias("host"), "html").mapInArrow(_vote, "host string, path string")
    counted = votes.where("path <> ''").groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes"))
    winner = counted.groupBy("host").agg(F.max(F.struct("votes", "path")).alias("best"))
    return materialize(winner.select("host", "best.path", "best.votes"), spark, "host-paths")


def extract_main_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page.

    A null or empty page has an empty text. Pages without a host vote together.
    """
    paths = broadcast_if_small(host_paths(spark, pages).select("host", "path"), BROADCAST_HOSTS)
    placed = pages.select("page_id", "url", "html", url_host(F.col("url")).alias("host")).join(paths, "host", "left")
    kind = dict(pages.dtypes)["page_id"]
    texts = placed.select("page_id", "url", "html", "path").mapInArrow(_extract, f"page_id {kind}, url string, text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))
