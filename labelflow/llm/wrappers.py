"""Main text of web pages, by wrappers inferred from the pages of each host.

A page is a stream of text slots, each named by the elements around it.  Runs of the
same slot fold into one repeated slot, and the streams of a host are aligned with each
other: where they differ, the slots become optional.  The result is a union-free regular
expression, the host's wrapper.  Every page is then matched with its host's wrapper.
Slots in an article element are its main text; on pages without one, it is the slots
whose text is not the same on most pages of the host.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import reduce
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.session import cut_lineage

SALTS = 32
TEMPLATE_PAGES = 3

# Each alternative also ends at the end of the page, so broken pages are read once.
_INSIDE_TAG = r"""(?:=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))|[^>])*+(?:>|\Z)"""
_TOKEN = re.compile(
    rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?P<raw>script|style)\b{_INSIDE_TAG}.*?(?:</(?P=raw)\b[^>]*(?:>|\Z)|\Z)"
    rf"|</(?P<end>[a-z][^\s/>]*)[^>]*(?:>|\Z)|<(?P<start>[a-z][^\s/>]*)(?P<named>{_INSIDE_TAG})"
    r"|<[!?/][^>]*(?:>|\Z)|(?P<text>[^<]+|<)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr br img".split())
_PARAGRAPH = set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th option".split())
_SIDE = set("head title noscript template iframe svg nav aside footer form button select textarea dialog menu object canvas".split())
_SIDE_ROLES = set("navigation banner contentinfo complementary search dialog alert form menu".split())
# A class or id marks a side element if it consists of these words, alone or with the general ones.
_SIDE_NAMES = set(
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead siteheader pageheader ad ads advert adverts advertisement banner "
    "sponsor sponsored promo cookie cookies consent gdpr notice popup modal newsletter subscribe share sharing social related recommended "
    "comment comments disqus reply replies login signup search pagination pager widget".split()
)
_GENERAL_NAMES = set(
    "site page main top bottom left right box bar block list container wrapper section area slot unit inner outer item text post user reader form".split()
)


class _Element(NamedTuple):
    tag: str
    path: str  # names the elements down to this one
    inside: bool  # in an article
    side: int  # number of the innermost menu, advert or the like since the article began, or -1
    before: int  # the same for the elements around the article


def _is_side_name(name: str) -> bool:
    words = {w for w in re.split(r"[\W\d_]+", name) if w}
    if words in ({"site", "header"}, {"page", "header"}):
        return True
    return bool(words & _SIDE_NAMES) and words <= _SIDE_NAMES | _GENERAL_NAMES


class _Page:
    """Reads a page in one pass; the work for each tag does not grow with the page."""

    def __init__(self) -> None:
        self.open = [_Element("", "", False, -1, -1)]
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of each tag in ``open``
        self.solid = [0]  # places of the elements that are not inline
        self.sides: list[list[int]] = []  # for each side element, the one around it and whether an end tag closed it
        self.blocks: list[tuple[str, str, _Element]] = []
        self.text: list[str] = []

    def end_block(self) -> None:
        text = " ".join(unescape("".join(self.text)).split())
        if text:
            self.blocks.append((self.open[self.solid[-1]].path, text, self.open[-1]))
        self.text = []

    def close(self, place: int) -> None:
        for element in reversed(self.open[place:]):
            self.places[element.tag].pop()
        while self.solid[-1] >= place:
            self.solid.pop()
        del self.open[place:]

    def start(self, tag: str, named: str) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in _INLINE:
            self.end_block()
        if tag in _VOID:
            return
        if tag in _PARAGRAPH or tag not in _INLINE:
            # A new paragraph ends an open one, with the inline elements left open in it.
            last = self.open[self.solid[-1]].tag
            if last in _PARAGRAPH and (tag in _PARAGRAPH or len(self.open) - 1 > self.solid[-1]) and (last == tag or last[0] in "ph"):
                self.close(self.solid[-1])
        around = self.open[-1]
        values = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(named)} if len(named) > 1 else {}
        names = f"{values.get('class', '')} {values.get('id', '')}".lower().split()
        inside, side, before = around.inside, around.side, around.before
        if tag in ("article", "main") and not inside:
            inside, side, before = True, -1, side
        if (
            tag in _SIDE or (tag == "header" and not inside) or values.get("role", "").lower() in _SIDE_ROLES
            or "hidden" in values or (tag not in ("html", "body") and any(map(_is_side_name, names)))
        ):
            self.sides.append([side if side >= 0 else before, False])
            side = len(self.sides) - 1
        path = around.path
        if tag not in _INLINE:
            path = blake2b(f"{path}/{tag}.{names[0] if names else ''}".encode("utf-8", "replace"), digest_size=8).hexdigest()
            self.solid.append(len(self.open))
        self.places[tag].append(len(self.open))
        self.open.append(_Element(tag, path, inside, side, before))

    def end(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_block()
        if not self.places.get(tag):
            return
        place = self.places[tag][-1]
        if tag in _INLINE and self.solid[-1] > place:
            return
        closed, around = self.open[place], self.open[place - 1]
        if closed.side >= 0 and closed.side != around.side:
            self.sides[closed.side][1] = True
        self.close(place)


def text_blocks(html: str | None) -> list[tuple[str, str, bool]]:
    """``(path, text, whether in an article)`` for each block outside menus, adverts and the like.

    An article in a side element that is closed after it is a teaser, unless it is longer
    than the rest of the page.  A side element that is never closed ended before the article.
    """
    page = _Page()
    for token in _TOKEN.finditer(html or ""):
        if token["text"]:
            page.text.append(token["text"])
        elif token["start"]:
            page.start(token["start"].lower(), token["named"])
        elif token["end"]:
            page.end(token["end"].lower())
    page.end_block()
    closed: list[bool] = []
    for around, ended in page.sides:
        closed.append(bool(ended) or (around >= 0 and closed[around]))
    kept = [(path, text, e.inside, e.before >= 0 and closed[e.before]) for path, text, e in page.blocks if e.side < 0]
    teasers = sum(len(text) for _, text, _, teaser in kept if teaser)
    with_teasers = 2 * teasers > sum(len(text) for _, text, *_ in kept)
    return [(path, text, inside) for path, text, inside, teaser in kept if with_teasers or not teaser]


def fold(paths: Iterable[str]) -> list[str]:
    """A stream of slots with each run of one slot written once, marked ``+``."""
    out: list[str] = []
    for path in paths:
        if out and out[-1].rstrip("+") == path:
            out[-1] = path + "+"
        else:
            out.append(path)
    return out


def align(a: list[str], b: list[str]) -> list[str]:
    """Merge two wrappers: slots of only one of them become optional, marked ``?``."""
    plain = lambda slots: [s.rstrip("+?") for s in slots]
    out: list[str] = []
    for kind, i, j, k, m in SequenceMatcher(None, plain(a), plain(b), autojunk=False).get_opcodes():
        if kind == "equal":
            for x, y in zip(a[i:j], b[k:m], strict=True):
                marks = ("+" if "+" in x[-2:] + y[-2:] else "") + ("?" if "?" in x[-1] + y[-1] else "")
                out.append(x.rstrip("+?") + marks)
        else:
            out += [s if s.endswith("?") else s + "?" for s in (*a[i:j], *b[k:m])]
    return out


def match(slots: Iterable[str], wrapper: Iterable[str]) -> list[int]:
    """The place in the wrapper of each slot of a stream that the wrapper was inferred from."""
    places = enumerate(s.rstrip("+?") for s in wrapper)
    return [next(k for k, s in places if s == slot.rstrip("+")) for slot in slots]


def infer_wrappers(streams: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` from rows of ``host`` and ``slots``.

    Equal streams count once.  A host's streams are aligned in parts first and the
    parts with each other, so a host with very many layouts takes many tasks.
    """

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        wrapper = reduce(align, (list(s) for s in sorted(rows["slots"], key=lambda s: (-len(s), list(s)))))
        return rows.head(1).assign(slots=[wrapper])[["host", "slots"]]

    distinct = streams.select("host", "slots").distinct().withColumn("salt", F.pmod(F.xxhash64("slots"), F.lit(SALTS)))
    parts = distinct.groupBy("host", "salt").applyInPandas(merge, "host string, slots array<string>")
    return parts.groupBy("host").applyInPandas(merge, "host string, slots array<string>").withColumnRenamed("slots", "wrapper")


def match_layouts(streams: DataFrame, wrappers: DataFrame) -> DataFrame:
    """``host``, ``slots`` and ``places`` in the host's wrapper, for each distinct stream."""

    def places(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [match(s, w) for s, w in zip(rows["slots"], rows["wrapper"], strict=True)]
            yield rows[["host", "slots"]].assign(places=found)

    layouts = streams.select("host", "slots").distinct().join(wrappers, "host")
    return layouts.mapInPandas(places, "host string, slots array<string>, places array<int>")


def template_texts(blocks: DataFrame, min_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """``host``, ``place`` and ``hash`` of the texts that belong to a host's template.

    ``blocks`` has those columns and ``page``, a hash of the page's content, so copies of
    a page count once.  A text is template if at least ``min_pages`` pages have it in one
    slot, and more than half of the pages that fill the slot.
    """
    filled = blocks.groupBy("host", "place").agg(F.countDistinct("page").alias("pages"))
    texts = blocks.groupBy("host", "place", "hash").agg(F.countDistinct("page").alias("n")).where(F.col("n") >= min_pages)
    return texts.join(filled, ["host", "place"]).where(2 * F.col("n") > F.col("pages")).select("host", "place", "hash")


def main_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """One row per input row: ``id_col``, ``url_col``, ``text`` and ``n_chars``.

    The text has one line for each block of the main text.  A null or empty page gives an
    empty text.  Pages without a host form a group of their own.  Repeated rows and
    ids each keep their own text, and other columns are ignored.  On a host with fewer
    than three different pages nothing tells template from text, so all slots count.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))
    types = pages.select(id_col, url_col).schema.simpleString()[7:-1]
    strings = pa.list_(pa.string())

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, steps, article, rest = [], [], [], []
            for html in batch.column(3).to_pylist():
                blocks = text_blocks(html)
                paths = [path for path, *_ in blocks]
                held = [text for _, text, inside in blocks if inside]
                slots.append(fold(paths))
                step, numbers = -1, []
                for k, path in enumerate(paths):
                    step += k == 0 or path != paths[k - 1]
                    numbers.append(step)
                steps.append([n for n, (*_, inside) in zip(numbers, blocks, strict=True) if not inside])
                rest.append([text for _, text, inside in blocks if not inside])
                article.append("\n".join(held) if held else None)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(slots, strings), pa.array(steps, pa.list_(pa.int32())), pa.array(rest, strings), pa.array(article, pa.string())],
                [id_col, url_col, "host", "slots", "steps", "rest", "article"],
            )

    read_pages = pages.select(id_col, url_col, host.alias("host"), html_col).mapInArrow(
        read, f"{types}, host string, slots array<string>, steps array<int>, rest array<string>, article string"
    )
    # The row numbers stay fixed because they are written.
    read_pages = cut_lineage(read_pages.withColumn("row", F.monotonically_increasing_id()), "blocks")

    streams = read_pages.where(F.size("slots") > 0)
    layouts = match_layouts(streams, cut_lineage(infer_wrappers(streams), "wrappers"))
    outside = (
        read_pages.where(F.size("steps") > 0)
        .select("row", "host", "slots", F.col("article").isNull().alias("loose"), F.xxhash64("article", "rest").alias("page"), F.posexplode(F.arrays_zip("steps", "rest")).alias("k", "b"))
        .join(layouts, ["host", "slots"])
        .select("row", "host", "loose", "page", "k", F.get("places", F.col("b.steps")).alias("place"), F.xxhash64("b.rest").alias("hash"), F.col("b.rest").alias("text"))
    )
    template = template_texts(outside).withColumn("known", F.lit(True))
    plain = outside.where("loose").join(template, ["host", "place", "hash"], "left").where("known is null")
    plain = plain.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("k", "text"))).alias("b"))
    plain = plain.select("row", F.array_join("b.text", "\n").alias("plain"))

    text = F.coalesce("article", "plain", F.lit(""))
    without = read_pages.where("article is null").select("row", id_col, url_col, "article").join(plain, "row", "left")
    found = read_pages.where("article is not null").select(id_col, url_col, F.col("article").alias("text")).unionAll(without.select(id_col, url_col, text.alias("text")))
    return found.withColumn("n_chars", F.length("text").cast("long"))
