"""The main text of web pages, by wrappers inferred from all pages of a host.

Pages of one host come from few templates.  The block elements of a page are
read as nested token streams, and the streams of a host are aligned one after
the other.  Where they agree, tokens merge; a stretch that only one side has
becomes optional; tokens that follow each other again become a repeated group;
texts that differ become slots.  The result is a regular expression without
unions: the host's wrapper.  It shows which part of a page carries the varying
running text, also where a single page has too little of it to tell.

Every partition first folds its own pages into one wrapper for each host, so
only those meet, however many pages a host has.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import scratch_path

# Elements that run within a line of text; all others start a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q rp rt ruby s samp small "
             "span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
IN_HEAD = set("base link meta noscript script style template title".split())
# Elements that never hold the article.
ASIDE = set("aside audio button canvas dialog footer form head iframe menu nav noscript object option script select "
            "style svg template textarea title video".split())
# Words in the class or id of blocks beside the article.
ASIDE_WORDS = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                  "disqus footer login menu modal nav navbar navigation newsletter notice pager pagination popup promo "
                  "recommended related respond search share sharing sidebar signup social sponsor sponsored subscribe "
                  "toolbar widget".split())
MAIN_WORDS = set("article body content entry main post story text".split())
# A start tag that ends an open element: that element, and where the search for it stops.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "option": ({"option"}, {"select"})}
DEEPEST = 100


class Element:
    """A block element of a page: its label and its child elements and texts in page order."""

    __slots__ = ("label", "children")

    def __init__(self, label: str):
        self.label, self.children = label, []


class _Reader(HTMLParser):
    """Reads a page leniently; elements nested over ``DEEPEST`` levels count as part of the one around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Element("page")
        self.open = [("", self.page)]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID or tag in INLINE:
            if tag == "br":
                self.handle_data("\n")
            elif tag == "hr":
                self.open[-1][1].children.append(Element("hr"))
            return
        if tag not in IN_HEAD:
            self._end({"head"}, set())
        self._end({"p"}, {"button", "table", "td", "th"})
        if tag in ENDS:
            self._end(*ENDS[tag])
        names = re.sub(r"\d+", "", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))).lower()
        above = self.open[-1][1]
        if len(self.open) > DEEPEST:
            self.open.append((tag, above))
            return
        own = Element(" ".join([tag, *names.split()]))
        above.children.append(own)
        self.open.append((tag, own))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in ("body", "html"):
            self._end({tag}, set())

    def _end(self, tags: set[str], within: set[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags:
                del self.open[at:]
                return
            if self.open[at][0] in within:
                return

    def handle_data(self, data: str) -> None:
        children = self.open[-1][1].children
        if children and isinstance(children[-1], list):
            children[-1].append(data)
        else:
            children.append([data])


def read_page(html: str | None) -> Element:
    """The block elements of a page; a text between two of them is one string, its white space made single spaces."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    todo = [reader.page]
    while todo:
        element = todo.pop()
        texts = (" ".join("".join(c).split()) if isinstance(c, list) else c for c in element.children)
        element.children = [c for c in texts if c != ""]
        todo += (c for c in element.children if isinstance(c, Element))
    return reader.page


class Part:
    """A piece of a wrapper: an element, a text (``#``) or a group of parts (``+``).

    ``text`` is the checksum of a text that was the same everywhere, else None.
    ``chars`` counts the characters of text in it over all pages.
    """

    __slots__ = ("label", "parts", "optional", "repeated", "text", "chars")

    def __init__(self, label, parts=(), optional=False, repeated=False, text=None, chars=0):
        self.label, self.parts, self.optional, self.repeated = label, list(parts), optional, repeated
        self.text, self.chars = text, chars

    def packed(self) -> list:
        return [self.label, [p.packed() for p in self.parts], int(self.optional), int(self.repeated), self.text, self.chars]

    @classmethod
    def unpacked(cls, row: list) -> Part:
        return cls(row[0], map(cls.unpacked, row[1]), bool(row[2]), bool(row[3]), *row[4:])


def pattern(element: Element) -> Part:
    """The wrapper of a single page or element."""
    parts = [Part("#", text=zlib.crc32(c.encode()), chars=len(c)) if isinstance(c, str) else pattern(c)
             for c in element.children]
    return Part(element.label, repeats(parts), chars=sum(p.chars for p in parts))


def merge(a: Part, b: Part) -> Part:
    """Two parts with one label as one."""
    return Part(a.label, align(a.parts, b.parts), a.optional or b.optional, a.repeated or b.repeated,
                a.text if a.text == b.text else None, a.chars + b.chars)


def _labels(parts: list[Part]) -> list[str]:
    return [p.label for p in parts]


def _alike(a: Part, b: Part) -> bool:
    """Whether neighbours are one thing repeated; boxes without a name must also hold the same elements."""
    return a.label == b.label and (a.label not in ("div", "section") or set(_labels(a.parts)) == set(_labels(b.parts)))


def _all_alike(xs: list[Part], ys: list[Part]) -> bool:
    return len(xs) == len(ys) and all(map(_alike, xs, ys))


def repeats(parts: list[Part]) -> list[Part]:
    """Folds parts that come several times in a row, alone or as a group."""
    out: list[Part] = []
    for part in parts:
        out.append(part)
        while True:
            last = out[-1].label
            if len(out) > 1 and _alike(out[-2], out[-1]):
                own = merge(out[-2], out.pop())
                own.repeated = True
                out[-1] = own
                continue
            # A group that comes again, after the group or after its first occurrence.
            group = next((k for k in range(1, len(out)) if out[-1 - k].label == "+" and
                          _all_alike(out[-1 - k].parts, out[-k:])), 0) if _ends_group(out) else 0
            if group:
                again = Part("+", out[-group:], repeated=True, chars=sum(p.chars for p in out[-group:]))
                del out[-group:]
                out[-1] = merge(out[-1], again)
                continue
            size = next((k for k in range(2, len(out) // 2 + 1) if out[-1 - k].label == last), 0)
            if size and _all_alike(out[-size:], out[-2 * size:-size]):
                both = [merge(a, b) for a, b in zip(out[-2 * size:-size], out[-size:])]
                del out[-2 * size:]
                out.append(Part("+", both, repeated=True, chars=sum(p.chars for p in both)))
                continue
            break
    return out


def _ends_group(parts: list[Part]) -> bool:
    """Whether the last part is the last of the group nearest before it."""
    group = next((p for p in reversed(parts) if p.label == "+"), None)
    return group is not None and group.parts[-1].label == parts[-1].label


def _optional(parts: list[Part]) -> list[Part]:
    for part in parts:
        part.optional = True
    return parts


def align(xs: list[Part], ys: list[Part]) -> list[Part]:
    """One sequence of parts that both sequences follow."""
    where: tuple[dict, dict] = defaultdict(list), defaultdict(list)
    for places, parts in zip(where, (xs, ys)):
        for at, part in enumerate(parts):
            places[part.label].append(at)

    def ahead(places: dict, label: str, at: int) -> int:
        known = places.get(label, ())
        next_one = bisect_left(known, at)
        return known[next_one] - at if next_one < len(known) else -1

    out, i, j = [], 0, 0
    while i < len(xs) and j < len(ys):
        x, y = xs[i], ys[j]
        if x.label == "+" != y.label and _all_alike(x.parts, ys[j:j + len(x.parts)]):
            out.append(merge(x, Part("+", ys[j:j + len(x.parts)])))
            i, j = i + 1, j + len(x.parts)
        elif y.label == "+" != x.label and _all_alike(y.parts, xs[i:i + len(y.parts)]):
            out.append(merge(Part("+", xs[i:i + len(y.parts)]), y))
            i, j = i + len(y.parts), j + 1
        elif x.label == y.label:
            out.append(merge(x, y))
            i, j = i + 1, j + 1
        else:
            # The side that reaches the other's token sooner has a stretch that the other lacks.
            in_ys, in_xs = ahead(where[1], x.label, j), ahead(where[0], y.label, i)
            if in_ys > 0 and (in_xs < 0 or in_ys <= in_xs):
                out += _optional(ys[j:j + in_ys])
                j += in_ys
            elif in_xs > 0:
                out += _optional(xs[i:i + in_xs])
                i += in_xs
            else:
                out += _optional([x, y])
                i, j = i + 1, j + 1
    return repeats(out + _optional(xs[i:] + ys[j:]))


def _is_aside(label: str) -> bool:
    tag, *names = label.split(" ")
    return tag in ASIDE or not ASIDE_WORDS.isdisjoint(re.split(r"[\s_-]+", " ".join(names)))


def _varying(part: Part) -> int:
    """Characters of the part that can belong to an article: not beside it, and not the same on every page."""
    if part.label == "#":
        return part.chars if part.text is None else 0
    return 0 if _is_aside(part.label) else sum(map(_varying, part.parts))


def main_part(wrapper: Part) -> Part:
    """The part that holds the article: one that says so, or the least one with most of the varying text."""
    named, todo = [], [wrapper]
    while todo:
        part = todo.pop()
        tag, *names = part.label.split(" ")
        if _is_aside(part.label):
            continue
        rank = 3 if tag == "article" else 2 if tag == "main" else \
            int(not MAIN_WORDS.isdisjoint(re.split(r"[\s_-]+", " ".join(names))))
        if rank:
            named.append((rank, part.chars, -len(named), part))
        todo += part.parts
    if named:
        return max(named, key=lambda n: n[:3])[3]
    part = wrapper
    while True:
        own = _varying(part)
        inner = next((p for p in part.parts if p.label != "#" and not p.repeated and 2 * _varying(p) > own), None)
        if inner is None:
            return part
        part = inner


def _texts(element: Element, part: Part | None, main: Part, inside: bool, out: list[str]) -> None:
    """Follows the wrapper through a page and gathers the texts of its main part."""
    parts, at = part.parts if part else [], 0
    for child in element.children:
        label = "#" if isinstance(child, str) else child.label
        found = None
        for step in range(at, len(parts)):
            own = parts[step]
            inner = next((p for p in own.parts if p.label == label), None) if own.label == "+" else None
            if inner or own.label == label:
                found, at = inner or own, step if own.repeated else step + 1
                break
        if isinstance(child, str):
            if inside:
                out.append(child)
        elif not _is_aside(label):
            _texts(child, found, main, inside or found is main, out)


def main_text(html: str | None, wrapper: Part | None, main: Part | None) -> str:
    """The article of a page, one line for each block.

    A page without the main part of its host's wrapper is judged by itself.
    """
    page, out = read_page(html), []
    if wrapper is not None:
        _texts(page, wrapper, main, wrapper is main, out)
    if not out:
        own = pattern(page)
        main = main_part(own)
        _texts(page, own, main, own is main, out)
    return "\n".join(out)


def _host(url: str):
    return F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def infer_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html", most_hosts: int = 5000) -> DataFrame:
    """(host, wrapper) for every host of ``pages``; pages without a host share one.

    ``most_hosts`` bounds the wrappers that a task holds before it hands them on.
    """
    schema = "host string, part int, wrapper string"

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, found = TaskContext.get().partitionId(), {}

        def rows() -> pa.RecordBatch:
            packed = [json.dumps(w.packed()) for w in found.values()]
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([part] * len(found), pa.int32()),
                                               pa.array(packed, pa.string())], names=["host", "part", "wrapper"])

        for batch in batches:
            for host, html in zip(batch[0].to_pylist(), batch[1]):
                own = pattern(read_page(html.as_py()))
                found[host] = merge(found[host], own) if host in found else own
                if len(found) > most_hosts:
                    yield rows()
                    found.clear()
        yield rows()

    def join(group: pd.DataFrame) -> pd.DataFrame:
        first, *others = (Part.unpacked(json.loads(w)) for w in group["wrapper"])
        for other in others:
            first = merge(first, other)
        return pd.DataFrame({"host": group["host"][:1], "part": group["part"][:1], "wrapper": [json.dumps(first.packed())]})

    found = pages.select(_host(url_col).alias("host"), F.col(html_col).cast("string")).mapInArrow(fold, schema)
    # In two steps, so no task gets a wrapper from every partition.
    found = found.groupBy("host", F.pmod("part", F.lit(500)).alias("_salt")).applyInPandas(join, schema)
    return found.groupBy("host").applyInPandas(join, schema).select("host", "wrapper")


def extract_articles(pages: DataFrame, id_cols: tuple[str, ...] = ("page_id", "url"), url_col: str = "url",
                     html_col: str = "html") -> DataFrame:
    """``id_cols`` and the main ``text`` of every page.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    comments of readers are left out.  A null or empty page gives an empty
    text; repeated rows each give a row.
    """
    spark = pages.sparkSession
    stored = scratch_path(spark, "wrappers")
    infer_wrappers(pages, url_col, html_col).write.parquet(stored)
    # Spark knows the size of stored files, and broadcasts only few wrappers.
    wrappers = spark.read.parquet(stored).withColumnsRenamed({"host": "_host", "wrapper": "_wrapper"})
    own = pages.select(*(F.col(c).alias(f"_id{i}") for i, c in enumerate(id_cols)), _host(url_col).alias("_own"),
                       F.col(html_col).cast("string").alias("_html"))
    joined = own.join(wrappers, F.col("_own") == F.col("_host"), "left").drop("_own")
    ids = [f"_id{i}" for i in range(len(id_cols))]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {None: (None, None)}
        for batch in batches:
            texts = []
            for html, host, wrapper in zip(batch["_html"], batch["_host"].to_pylist(), batch["_wrapper"]):
                if host not in known:
                    if len(known) > 5000:
                        known = {None: (None, None)}
                    own = Part.unpacked(json.loads(wrapper.as_py()))
                    known[host] = own, main_part(own)
                texts.append(main_text(html.as_py(), *known[host]))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ids), pa.array(texts, pa.string())], names=[*ids, "text"])

    schema = ", ".join([*(f"{i} {pages.schema[c].dataType.simpleString()}" for i, c in zip(ids, id_cols)), "text string"])
    return joined.mapInArrow(extract, schema).withColumnsRenamed(dict(zip(ids, id_cols)))
