"""Extract the main text of web pages by a minimum cut between content and boilerplate.

A page becomes a row of text blocks. What a block's tags, class names and links
say about it is the capacity of its edge to the content or to the boilerplate
terminal; blocks that follow each other are joined by edges that weigh more the
closer they are in the document tree, and less across the border of a marked
part of the page. The minimum cut labels all blocks at once, so that a short block,
or one whose class name only hints at boilerplate, goes with its surroundings.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.words import batches

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements whose content is no text of the page, or text of a control.
_SKIPPED = frozenset("script style head title template noscript textarea select button svg iframe object".split())
#: Those of them that hold plain text up to their closing tag, or else to the end of the page.
_RAW = ("script", "style", "title", "textarea")
#: Those that can't hold one of their own kind: where another starts, the one before was left open.
_FLAT = frozenset(["noscript", "select", "button", "iframe"])
_SKIPPED_TAG = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({"|".join(_RAW)})(?=[\s/>]).*?(?:</\1\s*>|\Z)"""
    rf"""|<(/?)({"|".join(sorted(_SKIPPED - {*_RAW, "head"}))})(?=[\s/>])((?:[^>"']|"[^"]*"|'[^']*')*)>""",
    re.S | re.I,
)
#: Elements within a line of text; all others end a block.
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
_SPACED = frozenset(["br", "td", "th"])
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of the first kind ends where another of its kind starts, within the given container.
_SIBLINGS = {"p": (), "li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table"), "option": ()}
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)

_CONTENT_TAGS = frozenset(["article", "main"])
_BOILERPLATE_TAGS = frozenset(["nav", "header", "footer", "aside", "form", "menu", "dialog"])
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disclaimer disqus footer header login masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    promotion related respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget widgets""".split()
)
#: First parts of names that describe an element or the whole page instead of naming it, as in "has-sidebar".
_DESCRIBING = frozenset("has with without no is not category tag type status format layout theme".split())
#: Last parts of names that say nothing about what an element holds, as in "cookie-bar".
_PLAIN_ENDINGS = frozenset(
    """area bar block body bottom box button buttons container content icon icons inner item items left link links list main outer
    panel primary right row secondary section slot text top wrap wrapper""".split()
)
#: With one of these before it, a header is that of the article.
_ARTICLE_NAMES = frozenset("article content entry page post story".split())
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Costs of going against a feature of a block, and of parting two neighbours.
_MARKED_CONTENT = 4.0
_MARKED_BOILERPLATE = 12.0
_HINT_OF_BOILERPLATE = 0.4
_MOSTLY_LINKS = 3.0
_ANY_TEXT, _LONG_TEXT = 0.3, 0.7
_SMOOTH = 1.5
#: What is left of an edge across the border of a marked part.
_ACROSS = 0.1


@dataclass
class _Block:
    path: tuple[int, ...]
    bias: float
    part: int
    text: list[str] = field(default_factory=list)
    linked: int = 0


@lru_cache(maxsize=10_000)
def _name_says(name: str) -> float | None:
    """What one class name, id or role says; None for the header of an article.

    The last telling part names the element: "site-footer" is a footer, "social-science"
    is no social bar but has a hint of one.
    """
    parts = [part.lower() for part in _NAME_PARTS.findall(name)]
    if not parts or parts[0] in _DESCRIBING:
        return 0.0
    while len(parts) > 1 and parts[-1] in _PLAIN_ENDINGS:
        parts.pop()
    if parts[-1] == "header" and not _ARTICLE_NAMES.isdisjoint(parts):
        return None
    if parts[-1] in _BOILERPLATE_NAMES:
        return -_MARKED_BOILERPLATE
    return 0.0 if _BOILERPLATE_NAMES.isdisjoint(parts) else -_HINT_OF_BOILERPLATE


def _bias_of(tag: str, attributes: str, inside_content: bool) -> float:
    """What an element says about all text in it: over 0 for content."""
    if tag in ("html", "body"):
        return 0.0
    said = [_name_says(name) for value in _NAMED.findall(attributes) for name in value.strip("\"'").split()]
    named = min((s for s in said if s is not None), default=0.0)
    if tag in _BOILERPLATE_TAGS and not (tag == "header" and (inside_content or None in said)):
        return -_MARKED_BOILERPLATE
    return named if named == -_MARKED_BOILERPLATE else named + _MARKED_CONTENT * (tag in _CONTENT_TAGS)


def _closed(page: str) -> dict[int, int]:
    """Where each skipped element ends that is closed, by the end of its opening tag; those of plain text are left out."""
    ends: dict[int, int] = {}
    opened: dict[str, list[int]] = {}
    for m in _SKIPPED_TAG.finditer(page):
        if m[3] is None:
            continue
        tag = m[3].lower()
        starts = opened.setdefault(tag, [])
        if m[2]:
            if starts:
                ends[starts.pop()] = m.end()
        elif tag != "svg" or not m[4].endswith("/"):
            if tag in _FLAT:
                starts.clear()
            starts.append(m.end())
    return ends


def _blocks(page: str) -> list[_Block]:
    """The blocks with text, in page order; unclosed and stray tags are taken as browsers do, in the main."""
    blocks: list[_Block] = []
    # Tag, number, the sum of what it and those around it say, and the number of the innermost marked one.
    stack: list[tuple[str, int, float, int]] = []
    current: _Block | None = None
    count = at = links = 0
    closed: dict[int, int] | None = None

    def add(text: str) -> None:
        nonlocal current
        if current is None:
            if not text.strip():
                return
            bias, part = stack[-1][2:] if stack else (0.0, 0)
            current = _Block(tuple(n for tag, n, _, _ in stack if tag not in _INLINE), bias, part)
            blocks.append(current)
        current.text.append(text)
        current.linked += len(text) * (links > 0)

    while at < len(page):
        m = _TOKEN.search(page, at)
        if m is None:
            add(page[at:])
            break
        if m.start() > at:
            add(page[at : m.start()])
        at = m.end()
        if m[2] is None:
            continue
        tag, closing = m[2].lower(), bool(m[1])
        if not closing and (tag in _RAW or tag == "head"):
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else (at if tag == "head" else len(page))
        elif not closing and tag in _SKIPPED:
            closed = _closed(page) if closed is None else closed
            at = closed.get(at, at)  # one that is empty or left open hides nothing
        if tag in _SPACED:
            add(" ")
        elif tag not in _INLINE and tag not in _SKIPPED:
            current = None
        if tag in _VOID or tag in _SKIPPED:
            continue
        if closing:
            if any(t == tag for t, *_ in stack):
                while stack.pop()[0] != tag:
                    pass
        else:
            for ended in ("p",) * (tag in _ENDS_PARAGRAPH) + (tag,) * (tag in _SIBLINGS and tag != "p"):
                for i in range(len(stack) - 1, -1, -1):
                    if stack[i][0] == ended:
                        del stack[i:]
                        break
                    if stack[i][0] in _SIBLINGS[ended] or stack[i][0] not in _INLINE and ended == "p":
                        break
            count += 1
            around, part = stack[-1][2:] if stack else (0.0, 0)
            bias = _bias_of(tag, m[3], around > 0)
            stack.append((tag, count, around + bias, count if abs(bias) > _HINT_OF_BOILERPLATE else part))
        links = sum(t == "a" for t, *_ in stack) if tag == "a" or not closing or links else 0
    return blocks


def minimum_cut(terminals: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Whether each node is on the source's side of a minimum cut.

    terminals: the capacity of each node's edge from the source, or if below 0 of
    the one to the sink. edges: between two nodes, with a capacity both ways.
    Flow is pushed along shortest paths until none is left.
    """
    if min(terminals, default=0) >= 0 or max(terminals) <= 0:
        return [t >= 0 for t in terminals]
    left = list(terminals)
    room: list[dict[int, float]] = [{} for _ in terminals]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    while True:
        came = {i: i for i, t in enumerate(left) if t > 1e-9}
        queue, end = deque(came), None
        while queue and end is None:
            a = queue.popleft()
            for b, free in room[a].items():
                if free > 1e-9 and b not in came:
                    came[b] = a
                    if left[b] < -1e-9:
                        end = b
                        break
                    queue.append(b)
        if end is None:
            return [i in came for i in range(len(left))]
        path = [end]
        while came[path[-1]] != path[-1]:
            path.append(came[path[-1]])
        flow = min(left[path[-1]], -left[end], *(room[a][b] for b, a in zip(path, path[1:], strict=False)))
        left[path[-1]] -= flow
        left[end] += flow
        for b, a in zip(path, path[1:], strict=False):
            room[a][b] -= flow
            room[b][a] += flow


def main_text(page: str | None) -> str:
    """The blocks of the page's article, parted by an empty line; empty if there is none.

    Character references are decoded; white space within a block becomes one space.
    """
    blocks, texts = [], []
    for block in _blocks(page or ""):
        if text := " ".join(html.unescape("".join(block.text)).split()):
            blocks.append(block)
            texts.append(text)
    terminals, edges = [], []
    for i, (block, text) in enumerate(zip(blocks, texts, strict=True)):
        prose = _ANY_TEXT + _LONG_TEXT * min(1.0, len(text) / 100)
        terminals.append(block.bias + (-_MOSTLY_LINKS if 2 * block.linked > len(text) else prose))
        if i:
            before = blocks[i - 1].path
            shared = sum(a == b for a, b in zip(before, block.path, strict=False))
            apart = len(before) + len(block.path) - 2 * shared
            edges.append((i - 1, i, _SMOOTH / (1 + apart) * (1.0 if blocks[i - 1].part == block.part else _ACROSS)))
    return "\n\n".join(t for t, kept in zip(texts, minimum_cut(terminals, edges), strict=True) if kept)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of each page: id, url, text and n_chars (code points), one row for each input row.

    NULL and empty pages have an empty text. Other columns are left out.
    """

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches(frames, chars=8_000_000):
            text = [main_text(page) for page in frame["text"]]
            yield pd.DataFrame({"id": frame["id"], "url": frame["url"], "text": text, "n_chars": [len(t) for t in text]})

    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    found = source.mapInPandas(extract, f"id {kind}, url string, text string, n_chars long")
    return found.withColumnsRenamed({"id": id_col, "url": url_col})
