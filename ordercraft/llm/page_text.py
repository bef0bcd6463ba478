"""Main text of web pages, by comparing each page with its nearest neighbour.

Pages of a host that lie next to each other in URL order usually share a template.
Every page is aligned with the neighbour whose path is most alike, by a longest common
subsequence of text lines, and the shared lines are deleted.  Copies of a page tell
nothing about its template, so neighbours are pages with other lines; a run of copies
is compared as one page.

The markup corrects the comparison.  Two pages may also quote the same sentence, so
shared lines stay inside an article.  Lines that differ from page to page without being
article text, such as adverts, are known by their element.  Names of classes are hints
only, and give way when they would leave nothing.
"""

from __future__ import annotations

import html
import math
import os.path
import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache, partial
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordercraft.sources.tables import read_table

from .numbering import stored

# Elements whose text no reader sees as text, and parts of a page that are not its article.
HIDDEN = frozenset("button canvas iframe noscript object script select style svg template textarea title".split())
BOXES = frozenset("aside dialog footer header menu nav".split())
MAIN = frozenset(("article", "main"))
INLINE = HIDDEN | frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
                            "small span strike strong sub sup time tt u var".split())
VOID = frozenset("area base col embed img input link meta param source track wbr".split())
# Elements that end an open one of the same name; any block ends an open paragraph.
ITEMS = frozenset("dd dt li option td th tr".split())
# Words in a class, id or role that hint at something other than main text, and words
# that turn the hint into a remark about the page's layout, as in "no-sidebar".
MARKED = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
                   "cookies footer header menu nav navigation newsletter notice popup promo related share "
                   "sidebar social sponsored subscribe widget".split())
LAYOUT = frozenset("has no with without".split())

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z) | <(script|style)\b.*?(?:</\1\s*>|\Z)
                         | <(/?)([a-z][^\s/>]*)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z) | <[!?][^>]*>""",
                     re.S | re.I | re.X)
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _is_marked(attributes: str) -> bool:
    for found in _NAMES.findall(attributes):
        for name in "".join(found).lower().split():
            words = re.split(r"[_-]+", name)
            if not MARKED.isdisjoint(words) and LAYOUT.isdisjoint(words):
                return True
    return False


class Line(NamedTuple):
    """A text block and where it lies: inside how many hinted elements, and inside how
    many of them its innermost main element lies (None without a main element)."""

    text: str
    hints: int
    main_hints: int | None


class Place(NamedTuple):
    """What surrounds a spot of a page."""

    hints: int = 0
    main_hints: int | None = None
    boxed: bool = False
    skipped: bool = False


def page_lines(page: str) -> list[Line]:
    """The page's text blocks in order, without hidden elements and parts such as menus."""
    lines: list[Line] = []
    held: list[str] = []
    opened: list[tuple[str, Place]] = []
    count: defaultdict[str, int] = defaultdict(int)
    place = Place()

    def close_block() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        if text:
            lines.append(Line(text, place.hints, place.main_hints))
        held.clear()

    def leave(tag: str) -> None:
        nonlocal place
        name = None
        while name != tag:
            name, outside = opened.pop()
            count[name] -= 1
            if name not in INLINE and not outside.skipped:
                close_block()
            place = outside

    def leave_ended(tag: str) -> None:
        """Leave the elements that the start of block ``tag`` ends."""
        for ended in ("p", tag) if tag in ITEMS else ("p",):
            if count[ended] and ended == next(n for n, _ in reversed(opened) if n not in INLINE or n in HIDDEN):
                leave(ended)

    at = 0
    for found in _MARKUP.finditer(page):
        if not (place.skipped or place.boxed):
            held.append(page[at:found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag or tag in VOID:
            continue
        inline, marked = tag in INLINE, bool(found[4]) and not found[2] and _is_marked(found[4])
        # Other inline elements matter only where their end could be taken for a skipped one's.
        if inline and not (marked or tag in HIDDEN or count[tag]):
            continue
        if not inline and not place.skipped:
            close_block()
        if found[2]:
            if count[tag]:
                leave(tag)
            continue
        if not inline:
            leave_ended(tag)
        if tag in ("br", "hr"):
            continue
        opened.append((tag, place))
        count[tag] += 1
        if inline:
            place = place._replace(skipped=place.skipped or marked or tag in HIDDEN)
            continue
        hints = place.hints + (tag == "form" or marked and tag not in ("html", "body"))
        place = Place(hints, hints if tag in MAIN else place.main_hints, place.boxed or tag in BOXES, place.skipped)
    if not (place.skipped or place.boxed):
        held.append(page[at:])
    close_block()
    return lines


# What the markup says of a line: it is article text, or the comparison decides.
ARTICLE, OPEN = 1, 0


def choose_lines(lines: list[Line]) -> tuple[list[str], bytes]:
    """The lines that may be main text, and for each what the markup says of it.

    Names of classes are only hints: an element around all of the text, or around the
    main element, is no advert whatever its name.  So the lines inside the fewest hinted
    elements stay.
    """
    mains = [line.main_hints for line in lines if line.main_hints is not None and line.hints == line.main_hints]
    least = min(mains or (line.hints for line in lines), default=0)
    chosen, marks = [], bytearray()
    for line in lines:
        article = bool(mains) and line.main_hints == line.hints == least
        if article or line.main_hints is None and line.hints == (0 if mains else least):
            chosen.append(line.text)
            marks.append(ARTICLE if article else OPEN)
    return chosen, bytes(marks)


def kept_lines(marks: bytes, shared: set[int] | None) -> list[int]:
    """Positions of the main text, given the lines that the page shares with its neighbour.

    Without a neighbour (None) the markup alone decides.
    """
    if shared is None:
        return [i for i, mark in enumerate(marks) if mark == max(marks)]
    return [i for i, mark in enumerate(marks) if mark == ARTICLE or i not in shared]


def common_lines(left: list, right: list) -> set[int]:
    """Positions in ``left`` of a longest common subsequence of both lists.

    One row of the table of subsequence lengths is an integer with a bit per line of
    ``right``, so lines that occur many times cost no more than others.  Every n-th row is
    kept, and the rows between are computed again on the way back.
    """
    start, stop = 0, min(len(left), len(right))
    while start < stop and left[start] == right[start]:
        start += 1
    end = 0
    while end < stop - start and left[-1 - end] == right[-1 - end]:
        end += 1
    found = {*range(start), *range(len(left) - end, len(left))}
    both = set(left[start:len(left) - end]) & set(right[start:len(right) - end])
    rows = [i for i in range(start, len(left) - end) if left[i] in both]
    columns = [line for line in right[start:len(right) - end] if line in both]
    if not rows:
        return found
    places = defaultdict(list)
    for j, line in enumerate(columns):
        places[line].append(j)

    @lru_cache(256)
    def spots(line) -> int:
        bits = np.zeros(len(columns), np.uint8)
        bits[places[line]] = 1
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    every = (1 << len(columns)) - 1

    def following(row: int, first: int, last: int):
        for i in rows[first:last]:
            met = row & spots(left[i])
            row = (row + met | row - met) & every
            yield row

    # A bit is 0 where one more line of ``right`` makes the subsequence longer.
    step = math.isqrt(len(rows)) + 1
    kept = [every]
    for first in range(0, len(rows), step):
        *_, row = following(kept[-1], first, first + step)
        kept.append(row)
    column = len(columns)
    for part in reversed(range(len(kept) - 1)):
        table = [kept[part], *following(kept[part], part * step, part * step + step)]
        at = len(table) - 1
        while at and column:
            if table[at] >> column - 1 & 1:
                column -= 1
                continue
            at -= 1
            if table[at] >> column - 1 & 1:
                column -= 1
                found.add(rows[part * step + at])
    return found


@dataclass
class Run:
    """Pages of one host, next to each other in URL order, that have the same lines."""

    number: int
    host: str
    codes: bytes
    first_path: str
    last_path: str
    waiting: list[tuple] = field(default_factory=list)


def line_codes(lines: list[str]) -> bytes:
    """Eight bytes that stand for each line."""
    return b"".join(blake2b(line.encode(), digest_size=8).digest() for line in lines)


def read_page(page: str | None) -> tuple[list[str], str, bytes]:
    """A page's lines to compare, its text by the markup alone, and what the markup says of each line."""
    lines, marks = choose_lines(page_lines(page or ""))
    return lines, "\n".join(lines[i] for i in kept_lines(marks, None)), marks


def shared_lines(codes: bytes, before: tuple[str, bytes] | None, after: tuple[str, bytes] | None):
    """A function from a page's path to the positions of lines that its nearest neighbour has too.

    ``codes`` stand for the page's lines; a neighbour is its path and line codes.
    """
    found: dict[bool, set[int]] = {}

    def shared(path: str) -> set[int] | None:
        alike = [len(os.path.commonprefix([path, near[0]])) if near else -1 for near in (before, after)]
        if max(alike) < 0:
            return None
        side = alike[1] > alike[0]
        if side not in found:
            near = after if side else before
            found[side] = common_lines(*(np.frombuffer(c, "<u8").tolist() for c in (codes, near[1])))
        return found[side]

    return shared


_KEPT = {"page_id": pa.int64(), "content": pa.int64(), "kept": pa.list_(pa.int32())}
_FOUND = _KEPT | {"marks": pa.binary(), "part": pa.int32(), "run": pa.int32(), "host": pa.string(),
                  "first_path": pa.string(), "last_path": pa.string(), "codes": pa.binary()}


def _batches(rows, kinds: dict[str, pa.DataType]):
    held = []

    def batch():
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), kinds.values())], list(kinds))

    for row in rows:
        held.append(row)
        if len(held) == 500:
            yield batch()
            held = []
    if held:
        yield batch()


def _read(batches):
    """Line codes of every page that has lines, and what the markup says of them."""

    def rows():
        for batch in batches:
            for page_id, content, host, path, page in zip(*(column.to_pylist() for column in batch.columns)):
                lines, _, marks = read_page(page)
                if lines:
                    yield page_id, content, host, path, line_codes(lines), marks

    return _batches(rows(), {"page_id": pa.int64(), "content": pa.int64(), "host": pa.string(), "path": pa.string(),
                             "codes": pa.binary(), "marks": pa.binary()})


def _texts(batches):
    """Lines of every page, and which of them are its text by the markup alone."""

    def rows():
        for batch in batches:
            for page_id, url, content, page in zip(*(column.to_pylist() for column in batch.columns)):
                lines, _, marks = read_page(page)
                yield page_id, url, content, lines, kept_lines(marks, None)

    return _batches(rows(), {"page_id": pa.int64(), "url": pa.string(), "content": pa.int64(),
                             "lines": pa.list_(pa.string()), "marked": pa.list_(pa.int32())})


def _compare(batches):
    """Compare the pages of one range, which arrive in URL order, with their neighbours.

    A page comes out with its text's lines where these are not what the markup alone says.
    Pages of the first and last run may have neighbours in other ranges, so they come out
    with their run's number instead.  So that every range can find its neighbours, the
    two outermost runs at each end come out as rows with line codes.
    """
    part = TaskContext.get().partitionId()

    def edge(run):
        return None, None, None, None, part, run.number, run.host, run.first_path, run.last_path, run.codes

    def close(before, run, after):
        if run.number < 2 or after is None:
            yield edge(run)
        if after is None and before and before.number >= 2:
            yield edge(before)
        inner = run.number > 0 and after is not None
        if inner:
            shared = shared_lines(run.codes, (before.last_path, before.codes) if before.host == run.host else None,
                                  (after.first_path, after.codes) if after.host == run.host else None)
        for page_id, content, path, marks in run.waiting:
            if not inner:
                yield page_id, content, None, marks, part, run.number, None, path, None, None
            elif (kept := kept_lines(marks, shared(path))) != kept_lines(marks, None):
                yield page_id, content, kept, None, None, None, None, None, None, None
        run.waiting.clear()

    def rows():
        before = run = None
        for batch in batches:
            for page_id, content, host, path, codes, marks in zip(*(column.to_pylist() for column in batch.columns)):
                if run is None or run.host != host or run.codes != codes:
                    after = Run(run.number + 1 if run else 0, host, codes, path, path)
                    if run:
                        yield from close(before, run, after)
                    before, run = run, after
                run.last_path = path
                run.waiting.append((page_id, content, path, marks))
        if run:
            yield from close(before, run, None)

    return _batches(rows(), _FOUND)


def _nearest_before(runs: list) -> list:
    """For each run, the nearest earlier one of its host that has other lines, or None."""
    found: list = []
    for last, run in zip([None, *runs], runs):
        if last is None or last["host"] != run["host"]:
            found.append(None)
        else:
            found.append(found[-1] if last["codes"] == run["codes"] else last)
    return found


def _finish(batches, neighbours):
    """Compare the pages whose neighbours lie in other ranges."""

    def rows():
        at, shared = None, None
        for batch in batches:
            for page_id, content, marks, part, run, path in zip(*(column.to_pylist() for column in batch.columns)):
                if at != (part, run):
                    at, shared = (part, run), shared_lines(*neighbours.value[part, run])
                if (kept := kept_lines(marks, shared(path))) != kept_lines(marks, None):
                    yield page_id, content, kept

    return _batches(rows(), _KEPT)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    Needs ``page_id``, ``url`` and ``html``; other columns are ignored.  Pages are sorted
    by host and path over all tasks, so one host may hold most pages.  Pages at the edge
    of a task's range are compared with those beyond it, so the result does not depend on
    the number of tasks.  On a page whose host has no page with other lines the markup
    decides alone: its article, or all lines if none is marked.  A null or empty page gives
    an empty text.  Repeated rows are extracted alike, a table without rows gives none, and
    pages of any length are read whole.

    Returns page_id, url, text (blocks joined by newlines) and n_chars.
    """
    address = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    # Rows with the same id are told apart by their content.
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                         F.xxhash64("url", "html").alias("content"))
    # Pages are compared by eight bytes for each line, so no text is sorted.
    # The codes are stored first, since finding the ranges reads them once more.
    order = ("host", "path", "page_id", "content")
    ordered = (stored(pages.select("page_id", "content", F.lower(F.regexp_extract(url, address, 1)).alias("host"),
                                   F.regexp_extract(url, address, 2).alias("path"), "html")
                      .mapInArrow(_read, "page_id long, content long, host string, path string, codes binary, "
                                         "marks binary"), "page-lines")
               .repartitionByRange(*order).sortWithinPartitions(*order))
    found = stored(ordered.mapInArrow(
        _compare, "page_id long, content long, kept array<int>, marks binary, part int, run int, host string, "
                  "first_path string, last_path string, codes binary"), "page-runs")
    # At most four runs per range, with eight bytes for each line.
    runs = found.where("codes is not null").select("part", "run", "host", "first_path", "last_path", "codes").collect()
    runs.sort(key=lambda r: (r["part"], r["run"]))
    neighbours = pages.sparkSession.sparkContext.broadcast({
        (run["part"], run["run"]): (run["codes"], before and (before["last_path"], before["codes"]),
                                    after and (after["first_path"], after["codes"]))
        for run, before, after in zip(runs, _nearest_before(runs), _nearest_before(runs[::-1])[::-1])})
    edges = found.where("marks is not null").select("page_id", "content", "marks", "part", "run", "first_path")
    # Stored, so that Spark knows how many there are before it decides whether the join moves texts.
    compared = stored(found.where("kept is not null").select("page_id", "content", "kept")
                      .union(edges.mapInArrow(partial(_finish, neighbours=neighbours),
                                              "page_id long, content long, kept array<int>"))
                      .dropDuplicates(["page_id", "content"]), "page-kept").alias("compared")
    texts = pages.select("page_id", "url", "content", "html").mapInArrow(
        _texts, "page_id long, url string, content long, lines array<string>, marked array<int>").alias("texts")
    same = (F.col("texts.page_id").eqNullSafe(F.col("compared.page_id"))
            & (F.col("texts.content") == F.col("compared.content")))
    text = F.array_join(F.transform(F.coalesce("kept", "marked"), lambda i: F.get("lines", i)), "\n")
    return (texts.join(compared, same, "left").select("texts.page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def run_page_text(spark: SparkSession, root: str) -> DataFrame:
    """Extract the main text of the whole ``pages`` table."""
    return extract_main_text(read_table(spark, root, "pages"))
