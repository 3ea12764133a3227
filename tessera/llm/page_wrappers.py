"""Main text of web pages through wrappers inferred for each host.

A wrapper is a union-free regular expression over the elements of a page: groups may be optional
or repeated, text is fixed or a slot, and there is no choice between alternatives.  Pages of one
host are aligned one after the other.  Where they differ, a text becomes a slot, an element that
comes again makes its group repeated, and one that is missing becomes optional.  Aligning two
wrappers is the same step, so partial wrappers of many tasks merge into one for each host.

The wrapper then tells where the main text lies: in the article if there is one, else in the
innermost element that holds three quarters of the text that differs from page to page.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.workspace import Workspace, slices

#: Wrappers merged by one task in one step.
FAN = 64
#: Elements nested deeper count as part of the element at this depth.
MAX_DEPTH = 150
#: Text that never changes is part of the frame of a host, not of its articles, once so many pages show it.
FRAME_PAGES = 3

#: Elements whose content is not text of the page.
RAW = "script|style|title|textarea|noscript|template|iframe|noembed|noframes|xmp"
VOID = {"area", "base", "col", "embed", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements inside a line of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
#: Elements without which a page means the same.
FRAME = {"html", "body"}
#: A new element of the key ends an open element of the value.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements, and words of class, id or role, that mark what is not the main text.
ASIDE_TAGS = {"head", "nav", "aside", "footer", "form", "button", "select", "dialog", "menu", "svg", "canvas", "object", "audio", "video"}
ASIDE_WORDS = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
               "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup", "promo", "promotion", "related",
               "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar"}
MAIN_WORDS = {"article", "main", "content", "header"}

_ATTRIBUTES = r"(?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*+"
_TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>]){_ATTRIBUTES}(?:>.*?(?:</\1(?=[\s/>])[^>]*(?:>|\Z)|\Z)|\Z)"
                    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)


@lru_cache(100_000)
def element(tag: str, attributes: str) -> str:
    """Name of an element in wrappers: its tag and the telling words of its class, id and role."""
    words = {w for names in _NAMES.findall(attributes) for w in re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", names).lower())}
    known = words & ASIDE_WORDS or words & MAIN_WORDS
    return ".".join([tag.lower(), *sorted(known)])


@lru_cache(100_000)
def is_aside(name: str) -> bool:
    tag, *words = name.split(".")
    return tag in ASIDE_TAGS or not ASIDE_WORDS.isdisjoint(words)


def page_tokens(html: str) -> Iterator[tuple[str, str]]:
    """("open", name), ("close", ""), ("text", characters) and ("break", "") in page order, with every element closed.

    Inline elements leave no token unless their name tells something.  A break stands where a
    block begins or ends, so text between two breaks is one block.
    """
    stack: list[str] = []
    deeper: Counter[str] = Counter()
    at = 0
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            yield "text", unescape(html[at:token.start()])
        at = token.end()
        if not token[3]:
            continue
        tag, attributes = token[3].lower(), token[4]
        if token[2]:
            if deeper[tag]:
                deeper[tag] -= 1
            elif tag in stack:
                while stack[-1] != tag:
                    stack.pop()
                    yield "close", ""
                stack.pop()
                yield "close", ""
            if tag not in INLINE:
                yield "break", ""
        elif tag == "br":
            yield "text", " "
        elif tag in VOID or tag in FRAME:
            continue
        else:
            name = element(tag, attributes) if attributes else tag
            if tag in INLINE:
                if not is_aside(name):
                    continue
            else:
                yield "break", ""
                while stack and (stack[-1] == "p" or stack[-1] in ENDS.get(tag, ())):
                    stack.pop()
                    yield "close", ""
            if tag == "hr":
                continue
            if len(stack) >= MAX_DEPTH:
                deeper[tag] += 1
                continue
            stack.append(tag)
            yield "open", name
    if at < len(html):
        yield "text", unescape(html[at:])
    for _ in stack:
        yield "close", ""


@dataclass(slots=True)
class Part:
    """One element of a wrapper, or the text ``#`` of one.

    ``groups`` is its content in order.  A group of one part occurs as its marks say; a group of
    several is repeated as a whole, and each of its parts may be missing.
    """

    name: str
    optional: bool = False
    repeated: bool = False
    #: Checksum of a text that is always the same; None for a slot.
    fixed: int | None = None
    size: int = 0
    groups: list[list["Part"]] = field(default_factory=list)

    def packed(self) -> list:
        return [self.name, int(self.optional), int(self.repeated), self.fixed, self.size, [[p.packed() for p in g] for g in self.groups]]

    @classmethod
    def unpacked(cls, row: list) -> "Part":
        name, optional, repeated, fixed, size, groups = row
        return cls(name, bool(optional), bool(repeated), fixed, size, [[cls.unpacked(p) for p in g] for g in groups])

    def expression(self) -> str:
        """The wrapper as a regular expression, with # for a slot."""
        def one(part: "Part") -> str:
            body = ("#" if part.fixed is None else "text") if part.name == "#" else part.expression()
            mark = ("*" if part.optional else "+") if part.repeated else "?" if part.optional else ""
            return f"({body}){mark}" if mark else body

        inner = "".join(one(g[0]) if len(g) == 1 else f"({''.join(map(one, g))})+" for g in self.groups)
        return f"<{self.name}>{inner}</>" if self.name else inner


def place(groups: list[list[Part]], at: int, new: list[Part]) -> int:
    """Align one more group with a content, of which the first ``at`` groups are passed; returns how many are passed then."""
    if at == len(groups) > 0 and len(new) == 1 and len(groups[-1]) == 1 and groups[-1][0].name == new[0].name:  # the commonest case
        align(groups[-1][0], new[0]).repeated = True
        return at
    names = {p.name for p in new}
    hits = [k for k, group in enumerate(groups) if any(p.name in names for p in group)]
    if not hits:
        groups.insert(at, new)
        return at + 1
    again = hits[0] < at
    low, high = hits[0], max(hits[-1], at - 1) if again else hits[-1]
    merged = [part for group in groups[low:high + 1] for part in group]
    known = {p.name: p for p in merged}
    for part in new:
        if part.name in known:
            align(known[part.name], part)
        else:
            merged.append(part)
    if len(merged) == 1:
        merged[0].repeated |= again
    else:
        for part in merged:
            part.optional = True
    groups[low:high + 1] = [merged]
    return low + 1


def align(wrapper: Part, other: Part) -> Part:
    """Change ``wrapper`` so that it also fits what ``other`` fits."""
    wrapper.optional |= other.optional
    wrapper.repeated |= other.repeated
    wrapper.size += other.size
    if wrapper.fixed != other.fixed:
        wrapper.fixed = None
    if not wrapper.groups and not other.groups:
        return wrapper
    ours, theirs = ({p.name for g in part.groups for p in g} for part in (wrapper, other))
    at = 0
    for group in other.groups:
        at = place(wrapper.groups, at, group)
    if ours != theirs:
        for part in (p for g in wrapper.groups for p in g):
            part.optional |= (part.name in ours) != (part.name in theirs)
    return wrapper


def page_wrapper(html: str) -> Part:
    """The wrapper of one page: neighbours with the same name are aligned into repeated groups."""
    stack, text = [Part("")], []

    def end_text() -> None:
        words = " ".join("".join(text).split())
        text.clear()
        if words:
            groups = stack[-1].groups
            place(groups, len(groups), [Part("#", fixed=crc32(words.encode("utf-8", "replace")), size=len(words))])

    for kind, value in page_tokens(html):
        if kind == "text":
            text.append(value)
            continue
        if text:
            end_text()
        if kind == "open":
            stack.append(Part(value))
        elif kind == "close":
            done = stack.pop()
            place(stack[-1].groups, len(stack[-1].groups), [done])
    end_text()
    return stack[0]


def main_regions(wrapper: Part, pages: int) -> str:
    """Paths where the main text lies, each after a +, and parts within them that do not belong to it, each after a -."""
    marks: list[str] = []

    def find(part: Part, path: str, wanted) -> list[tuple[Part, str]]:
        found = []
        for child in (p for g in part.groups for p in g if p.name != "#" and not is_aside(p.name)):
            own = f"{path}/{child.name}"
            found += [(child, own)] if wanted(child.name.split(".")) else find(child, own, wanted)
        return found

    def varying(part: Part) -> int:
        if part.name == "#":
            return part.size if part.fixed is None or pages < FRAME_PAGES else 0
        return 0 if is_aside(part.name) else sum(varying(p) for g in part.groups for p in g)

    def leave_out(part: Part, path: str, frame: bool) -> None:
        for child in (p for g in part.groups for p in g):
            own = f"{path}/{child.name}"
            if child.name == "#":
                if frame and child.fixed is not None and not child.optional:
                    marks.append("-" + own)
            elif is_aside(child.name):
                marks.append("-" + own)
            else:
                leave_out(child, own, frame and not child.optional)

    regions = (find(wrapper, "", lambda n: n[0] == "article") or find(wrapper, "", lambda n: n[0] == "main" or "main" in n)
               or find(wrapper, "", lambda n: "article" in n or "content" in n))
    marked = bool(regions)
    if not marked:
        part, path = wrapper, ""
        while True:
            inner = [p for g in part.groups for p in g if len(g) == 1 and not p.repeated and p.name != "#" and 4 * varying(p) > 3 * varying(part)
                     and any(q.name != "#" for h in p.groups for q in h)]
            if not inner:
                break
            part, path = inner[0], f"{path}/{inner[0].name}"
        regions = [(part, path)]
    for part, path in regions:
        marks.append("+" + path)
        leave_out(part, path, not marked and pages >= FRAME_PAGES and varying(part) > 0)
    return "\n".join(marks)


@lru_cache(10_000)
def _marks(regions: str) -> dict[str, bool]:
    return {mark[1:]: mark[0] == "+" for mark in regions.split("\n") if mark}


def main_text(html: str, regions: str) -> str:
    """Blocks of the page within its regions, one a line."""
    marks = _marks(regions)
    blocks, text, stack = [], [], [("", marks.get("", False))]

    def end_block() -> None:
        words = " ".join("".join(text).split())
        text.clear()
        if words:
            blocks.append(words)

    for kind, value in page_tokens(html):
        path, inside = stack[-1]
        if kind == "text":
            if inside and marks.get(f"{path}/#", True):
                text.append(value)
        elif kind == "break":
            if text:
                end_block()
        elif kind == "open":
            own = f"{path}/{value}"
            stack.append((own, marks.get(own, inside)))
        else:
            stack.pop()
    end_block()
    return "\n".join(blocks)


def _merged(rows: list[tuple[int, str]]) -> tuple[int, Part]:
    """One wrapper of several; in a fixed order, since that decides where optional parts go."""
    rows = sorted(rows, key=lambda r: (r[1], r[0]))
    whole = Part.unpacked(json.loads(rows[0][1]))
    for _, packed in rows[1:]:
        align(whole, Part.unpacked(json.loads(packed)))
    return sum(n for n, _ in rows), whole


def host_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """host, pages, wrapper (a regular expression) and regions (where the main text lies) of each host.

    Each task aligns its own pages of a host first, and these partial wrappers are merged ``FAN`` at
    a time, so no task gathers the pages of a large host.  The size of a wrapper depends on the
    elements in use, not on the number of pages.
    """
    space = Workspace(pages.sparkSession, "wrappers")
    rows = _with_host(pages, url_col, html_col).select("host", "html")

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, tuple[int, Part]] = {}
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = page_wrapper(html.as_py())
                n, known = found.get(host, (0, None))
                found[host] = (n + 1, align(known, own) if known else own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.string()), pa.array([n for n, _ in found.values()], pa.int64()),
                 pa.array([json.dumps(w.packed()) for _, w in found.values()], pa.string())], names=["host", "pages", "packed"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [_merged([(r["pages"], r["packed"]) for r in group.as_py()]) for group in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in done], pa.int64()), pa.array([json.dumps(w.packed()) for _, w in done], pa.string()),
                 pa.array([w.expression() for _, w in done], pa.string()), pa.array([main_regions(w, n) for n, w in done], pa.string())],
                names=["host", "pages", "packed", "wrapper", "regions"])

    parts, step = space.save(rows.mapInArrow(partial, "host string, pages long, packed string"), "partial"), 0
    while True:
        most = parts.groupBy("host").count().agg(F.max("count")).first()[0] or 0
        share = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(-(-most // FAN) or 1))
        groups = parts.withColumn("share", share).groupBy("host", "share").agg(F.collect_list(F.struct("pages", "packed")).alias("group"))
        parts = space.save(groups.select("host", "group").mapInArrow(merge, "host string, pages long, packed string, wrapper string, regions string"),
                           f"merged{step}")
        step += 1
        if most <= FAN:
            return parts.drop("packed")


def _with_host(pages: DataFrame, url_col: str, html_col: str) -> DataFrame:
    """The pages with ``host`` (empty where the address has none) and ``html`` (null: empty) alone."""
    host = F.coalesce(F.lower(F.try_parse_url(F.col(url_col), F.lit("HOST"))), F.lit(""))
    return pages.select(host.alias("host"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """page_id, url and text of every row: the main text, white space in a block as one space, blocks joined by line ends.

    Null and empty pages have an empty text.  Pages whose address is null or has no host share a
    wrapper.  Repeated rows are read each on its own, extra columns are ignored, and an empty table
    gives an empty result.
    """
    regions = host_wrappers(pages, url_col, html_col).select("host", "regions")
    host = F.coalesce(F.lower(F.try_parse_url(F.col(url_col), F.lit("HOST"))), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"), host.alias("host"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, 2)):
            texts = [main_text(html.as_py(), where) for html, where in zip(part.column(2), part.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.join(regions, "host").select("page_id", "url", "html", "regions").mapInArrow(run, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
