"""Main text of web pages, chosen by the ratio of text to tag paths.

A page is read as text blocks, each with the path of elements from the root
down to it.  Blocks of an article share a few paths that carry long,
punctuated text; menus, footers and adverts use other paths with short text.
Per path the page gives two ratios, characters and punctuation marks per
block, links aside.  Both are smoothed over neighbouring paths in page order, fused
into one score, and paths under the page's threshold are dropped.  An ``article``
or ``main`` element raises the score of the paths in it, but neither keeps all of
them nor excludes the text around it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|"
    r"""<(/?)([A-Za-z][A-Za-z0-9:-]*)([^>"']*(?:(?:"[^"]*"|'[^']*')[^>"']*)*>|[^>]*(?:>|\Z))""",
    re.S)
_LABELS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_MARKS = re.compile(r"[.,;:!?…。，、！？]")

# Elements whose content is not text to read.
_RAW = {"script", "style", "template", "noscript", "textarea", "title", "svg", "iframe", "object",
        "canvas", "math", "select"}
# Elements that may stand in a page's head; any other one begins its body.
_HEAD = {"meta", "link", "base", *_RAW}
# Elements that never hold the text of an article.
_FRAME = {"head", "nav", "footer", "aside", "form", "menu", "button", "dialog"}
# Words that mark such parts in class, id or role names, such as "post-comments".
_FRAME_WORDS = re.compile(
    r"(?:^|[_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|"
    r"notices?|popup|modal|newsletter|subscribe|sidebar|menu|nav|navbar|navigation|breadcrumbs?|"
    r"footer|masthead|comments?|replies|disqus|related|recommended|share|sharing|social|"
    r"toolbar|pagination|pager|search|login|signup|complementary|contentinfo|alert)(?:$|[_-])",
    re.I)
_LAYOUT_WORDS = re.compile(r"(?:^|[_-])(?:has|with|without|no)[_-]|open$|closed$", re.I)
_MAIN = {"article", "main"}
_VOID = {"br", "hr", "img", "input", "meta", "link", "wbr", "source", "area", "base", "col",
         "embed", "track", "param"}
# Formatting inside a block: no part of the path and no break in the text.
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em",
           "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span",
           "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Open elements that an opening tag of the same group ends.
_SIBLINGS = ({"li"}, {"dt", "dd"}, {"td", "th"}, {"option"})

# Parts of a text that are short by nature; they stay where the text around them does.
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_COMPANIONS = {"p", "header", "hgroup", "ul", "ol", "li", "dl", "dt", "dd", "table", "caption",
               "thead", "tbody", "tfoot", "tr", "td", "th", "blockquote", "pre", "figure",
               "figcaption", *_HEADINGS}

_SMOOTH = np.array([0.1, 0.8, 0.1])   # a short block between long ones stays under the threshold
THRESHOLD = 0.5
MAIN_WEIGHT = 2.0      # how much more a path in an article or main element scores
MOST_LINKED = 0.5      # share of linked characters from which short blocks are a link list


@dataclass
class Block:
    """Text between two block-level tags, and the elements it lies in."""

    path: int                       # number of the path in its page
    main: bool                      # inside an article or main element
    parts: list[str] = field(default_factory=list)
    links: list[str] = field(default_factory=list)      # those parts that are links
    text: str = ""
    linked: int = 0                 # characters of the text that are links


@dataclass
class _Element:
    name: str
    path: int
    main: bool                      # it or an element around it is an article or main element
    hidden: bool                    # in a frame part that no main element interrupts


def _is_frame(name: str, labels: list[str], in_main: bool) -> bool:
    if name in _FRAME or name == "header" and not in_main:
        return True
    return name not in ("html", "body", "main") and any(
        _FRAME_WORDS.search(word) and not _LAYOUT_WORDS.search(word) for word in labels)


@dataclass
class Paths:
    """The tag paths of one page, each given by the path around it and its last element.

    Path 0 is the page itself.  A path has a larger number than those around it.
    """

    around: list[int] = field(default_factory=lambda: [0])
    names: list[str] = field(default_factory=lambda: [""])
    numbers: dict[tuple[int, str], int] = field(default_factory=dict)

    def inner(self, around: int, name: str, label: str) -> int:
        """The path that leads from ``around`` to an element; ``label`` has its class and id too."""
        number = self.numbers.setdefault((around, label), len(self.names))
        if number == len(self.names):
            self.around.append(around)
            self.names.append(name)
        return number


class _Reader:
    """Follows the open elements of one page and collects its text blocks."""

    def __init__(self):
        self.paths = Paths()
        self.open: list[_Element] = [_Element("", 0, False, False)]
        self.depths: dict[str, list[int]] = {}      # of the open elements by name, outermost first
        self.blocks: list[Block] = []
        self.current: Block | None = None
        self.link: int | None = None        # number of elements around the open link

    def open_element(self, name: str, label: str, frame: bool) -> None:
        last = self.open[-1]
        self.depths.setdefault(name, []).append(len(self.open))
        self.open.append(_Element(name, self.paths.inner(last.path, name, label),
                                  last.main or name in _MAIN,
                                  frame or last.hidden and name != "main"))

    def close_to(self, depth: int) -> None:
        while len(self.open) > depth:
            self.depths[self.open.pop().name].pop()
        if self.link is not None and depth < self.link:
            self.link = None

    def depth_of(self, name: str) -> int | None:
        """Depth of the innermost open element of that name."""
        depths = self.depths.get(name)
        return depths[-1] if depths else None

    def add_text(self, text: str) -> None:
        if self.open[-1].hidden:
            return
        if self.current is None:
            self.current = Block(self.open[-1].path, self.open[-1].main)
            self.blocks.append(self.current)
        self.current.parts.append(text)
        if self.link is not None:
            self.current.links.append(text)

    def end_tag(self, name: str) -> None:
        if name == "a":
            self.link = None
        depth = self.depth_of(name)
        if depth is not None:
            self.close_to(depth)
        if name not in _INLINE:
            self.current = None

    def start_tag(self, name: str, attributes: str) -> None:
        labels = [w for m in _LABELS.finditer(attributes) for w in m[1].strip("\"'").split()]
        frame = _is_frame(name, labels, self.open[-1].main)
        head = self.depth_of("head")
        if head is not None and name not in _HEAD:
            self.close_to(head)
        if name == "br":
            if self.current:
                self.current.parts.append(" ")
            return
        if name == "a":
            self.link = len(self.open)
        if name in _INLINE:
            # Formatting is followed only to find the end of a frame part.
            if name not in _VOID and (frame or self.open[-1].hidden):
                self.open_element(name, name, frame)
            return
        self.current = None
        paragraph = self.depth_of("p")
        if paragraph is not None:            # a block ends the paragraph before it
            self.close_to(paragraph)
        for group in _SIBLINGS:
            if name in group and self.open[-1].name in group:
                self.close_to(len(self.open) - 1)
        if name not in _VOID:
            self.open_element(name, ".".join([name, *labels]), frame)


def _readable(parts: list[str]) -> str:
    return " ".join(unescape("".join(parts)).split())


def read_blocks(html: str) -> tuple[list[Block], Paths]:
    """Readable blocks of a page in order with its tag paths, without scripts, menus and other frame parts."""
    page, at = _Reader(), 0
    while at < len(html):
        token = _TOKEN.search(html, at)
        text = html[at:token.start() if token else len(html)]
        if text:
            page.add_text(text)
        if token is None:
            break
        at = token.end()
        name = (token[2] or "").lower()
        if not name:
            continue
        if token[1]:
            page.end_tag(name)
        elif name in _RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        else:
            page.start_tag(name, token[3])
    for block in page.blocks:
        block.text = _readable(block.parts)
        block.linked = min(len(_readable(block.links)), len(block.text))
    return [b for b in page.blocks if b.text], page.paths


def content_paths(blocks: list[Block]) -> set[int]:
    """Tag paths whose fused ratio reaches the threshold.

    Paths are measured against the page's best one, those in an article or
    main element against the best of these, so a short article beside a longer text stays.
    """
    paths = {path: i for i, path in enumerate(dict.fromkeys(b.path for b in blocks))}
    which = np.array([paths[b.path] for b in blocks])
    count = np.bincount(which)
    free = np.array([1 - b.linked / len(b.text) for b in blocks])
    fused = np.ones(len(blocks))
    for amount in ([len(b.text) for b in blocks], [1 + len(_MARKS.findall(b.text)) for b in blocks]):
        ratio = (np.bincount(which, weights=amount * free) / count)[which]
        padded = np.pad(ratio, 1, mode="edge")
        fused *= np.convolve(padded, _SMOOTH, mode="valid")
    main = np.bincount(which, weights=[b.main for b in blocks]) > 0
    score = np.sqrt(np.bincount(which, weights=fused) / count) * np.where(main, MAIN_WEIGHT, 1)
    least = np.where(main, score[main].max(initial=0), score.max()) * THRESHOLD
    return {path for path, i in paths.items() if score[i] >= least[i]}


def main_text(html: str) -> str:
    """Main text of a page: its blocks in page order, joined by an empty line.

    Beside the blocks of the chosen paths, headings, lists and other short parts
    stay if they lie in the same element and are not lists of links.
    """
    blocks, tree = read_blocks(html)
    if not blocks:
        return ""
    paths = content_paths(blocks)
    around = {tree.around[path] for path in paths}
    linked: dict[int, list[int]] = {}
    for b in blocks:
        total = linked.setdefault(b.path, [0, 0])
        total[0] += b.linked
        total[1] += len(b.text)

    # Whether a path leads through companions only from such an element, or from one at all.
    close, inside = [False], [False]
    for outer, name in zip(tree.around[1:], tree.names[1:]):
        close.append(name in _COMPANIONS and (outer in around or close[outer]))
        inside.append(outer > 0 and (outer in around or inside[outer]))

    def belongs(path: int) -> bool:
        if path in paths:
            return True
        if linked[path][0] >= MOST_LINKED * linked[path][1]:
            return False
        return path in around or close[path] or tree.names[path] == "h1" and inside[path]

    stays = {path: belongs(path) for path in linked}
    return "\n\n".join(b.text for b in blocks if stays[b.path])


def extract_main_text(html: str | Column) -> Column:
    """Main text of an HTML column; NULL, empty and text-free pages give an empty string."""

    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in column], type=pa.string())

    extract.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return F.arrow_udf(extract, "string")(html)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return (spark.read.parquet(f"{folder}/pages.parquet")
            .select("page_id", "url", extract_main_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
