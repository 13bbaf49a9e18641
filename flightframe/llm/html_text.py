"""Main text of web pages by tag-path ratios.

Text of the same kind stands under the same path of tags from the root.  Per path the text
length and the punctuation of its blocks are summed; their ratios to the number of blocks,
smoothed over paths that follow each other in the page and multiplied, tell prose from menus
and labels.  The container of the strongest path, and other paths that come near it, hold the
content.  Elements that never hold content are left out from the start, and so are those named
as notices, unless the content lies in them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightframe.llm.text import map_texts, record

# Elements whose content is never text of the page.
RAW = "script|style|template|textarea|noscript|iframe|svg|annotation|object|select|title|xmp"
# Elements that frame the page around its content.
FRAME = frozenset("head nav footer aside form button dialog menu".split())
# Whole names of classes, ids and roles that say the same of other elements.  Longer names with
# such a word in them may tell of a layout or a subject (has-sidebar, related-work).
NOTICE = re.compile(
    r"(?<!\S)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|"
    r"comments?|replies|respond|sidebar|menu|nav\w*|breadcrumbs?|footer|masthead|site-header|"
    r"share|sharing|social|related|recommended|newsletter|subscribe|pagination|search|"
    r"complementary|contentinfo)(?!\S)", re.I)
# Elements within a line of text; every other tag ends a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr img math semantics mrow mi mo mn ms mtext "
                   "mfrac msqrt mroot msup msub msubsup munder mover munderover".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# What an opening tag closes if it is still open, up to the nearest of the bounds.
CLOSES = {"li": ("li", "ul ol"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"),
          "tr": ("tr td th", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table"),
          "option": ("option", "select")}
CONTAINERS = frozenset(("article", "main"))
# A path outside the strongest one's container counts as content from this share of its score.
SHARE = 0.5

# A quote opens a value only after "=", and a tag that is not closed ends where the next begins.
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|$)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)(?:>|(?=<)|$)", re.S | re.I)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?。，！？]")


@dataclass
class _Notice:
    """An element named as a notice: the outermost container around it (0: none), those that lie
    in it, and the length of its text."""

    area: int
    holds: set[int] = field(default_factory=set)
    length: int = 0


class _Stack(list):
    """The open elements (tag, whether it lies in a frame, its notices, whether it lies in a container), with
    a count of each tag, so that a tag which is not open is not searched for."""

    def __init__(self):
        super().__init__()
        self.tags: Counter[str] = Counter()

    def push(self, *element) -> None:
        self.append(element)
        self.tags[element[0]] += 1

    def close(self, tags: list[str], bounds: list[str] = ()) -> None:
        """Close the innermost element of ``tags`` and all in it, unless one of ``bounds`` lies between."""
        if not any(self.tags[t] for t in tags):
            return
        for k in range(len(self) - 1, -1, -1):
            if self[k][0] in bounds:
                break
            if self[k][0] in tags:
                self.tags.subtract(t for t, *_ in self[k:])
                del self[k:]
                break


def _opens(stack: _Stack, tag: str) -> None:
    """Close what an opening tag ends by itself."""
    closed, bounds = CLOSES.get(tag, ("p", "table button") if tag not in INLINE | VOID else ("", ""))
    stack.close(closed.split(), bounds.split())


def _marked_blocks(page: str) -> Iterator[tuple[tuple[str, ...], str, int, tuple[_Notice, ...]]]:
    """Path, text, outermost container and notices of each block outside of frames, in page order."""
    stack = _Stack()
    text: list[str] = []
    path: tuple[str, ...] = ()
    at = area = 0

    def block() -> Iterator[tuple[tuple[str, ...], str, int, tuple[_Notice, ...]]]:
        found = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if found:
            yield path, found, area if stack and stack[-1][3] else 0, stack[-1][2] if stack else ()

    for token in _TOKEN.finditer(page):
        if token.start() > at and not (stack and stack[-1][1]):
            if not text:
                path = tuple(t for t, *_ in stack if t not in INLINE)
            text.append(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            yield from block()
        if token[2]:
            stack.close([tag])
            continue
        _opens(stack, tag)
        if tag in VOID:
            continue
        inside = bool(stack) and stack[-1][3]
        out = bool(stack) and stack[-1][1] or tag in FRAME or tag == "header" and not inside
        notices = stack[-1][2] if stack else ()
        if tag in CONTAINERS and not inside and not out:
            area += 1
            for notice in notices:
                notice.holds.add(area)
        elif tag not in ("html", "body"):
            # Within an article, ids name the subjects of its sections.
            names = " ".join("".join(x) for kind, *x in _NAMES.findall(token[4])
                             if not (inside and kind.lower() == "id"))
            if NOTICE.search(names):
                notices = (*notices, _Notice(area if inside else 0))
        stack.push(tag, out, notices, inside or tag in CONTAINERS)
    if not (stack and stack[-1][1]):
        path = path if text else tuple(t for t, *_ in stack if t not in INLINE)
        text.append(page[at:])
    yield from block()


def blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """Path and text of each block that may hold content, in page order.  A notice may if the
    container with most text lies in it, or most text of the container around it, or of a page
    without containers."""
    found = [*_marked_blocks(page)]
    length: Counter[int] = Counter()
    for _, text, area, notices in found:
        length[area] += len(text)
        for notice in notices:
            notice.length += len(text)
    main = max(filter(None, length), key=length.get, default=0)

    def content(notice: _Notice) -> bool:
        return main in notice.holds or (
            (notice.area > 0 or not main) and 2 * notice.length > length[notice.area])

    return [(path, text) for path, text, _, notices in found if all(map(content, notices))]


def main_text(page: str | None) -> str:
    """The blocks of the content, joined by one blank."""
    found = blocks(page or "")
    if not found:
        return ""
    paths = list(dict.fromkeys(path for path, _ in found))
    of = np.array([*map({p: k for k, p in enumerate(paths)}.get, (path for path, _ in found))])
    count = np.bincount(of)
    length = np.bincount(of, [len(text) for _, text in found]) / count
    marks = np.bincount(of, [len(_PUNCTUATION.findall(text)) for _, text in found]) / count
    around = [np.convolve(x, (0.25, 0.5, 0.25))[1:-1] for x in (length, marks)]
    score = around[0] * (1 + around[1])
    best = paths[int(np.argmax(score * np.sqrt(count)))]
    inner = [k for k, tag in enumerate(best) if tag in CONTAINERS]
    container = best[:inner[0] + 1] if inner else best[:-1]
    content = [p[:len(container)] == container or s >= SHARE * score.max() for p, s in zip(paths, score)]
    return " ".join(text for k, (_, text) in zip(of, found) if content[k])


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                 html_column: str = "html") -> DataFrame:
    """``id``, ``url`` and ``text`` of every page.  A null or empty page, and one without
    content, has an empty text."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return record(id=batch["id"], url=batch["url"],
                      text=pa.array([*map(main_text, batch["html"].to_pylist())], pa.string()))

    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"),
                        F.col(html_column).alias("html"))
    return map_texts(rows, "html", run, "id long, url string, text string")
