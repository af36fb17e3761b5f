"""Main text of web pages by inferred page wrappers.

The pages of a host come from few templates.  Their streams of tags and texts are
aligned one after another into a wrapper, a regular expression without
alternatives: what repeats becomes a repeated group, what only some pages have an
optional one, and texts become slots.  The wrapper's slots are then sorted into
the article and everything around it, and each page is read through them.
"""

from __future__ import annotations

import html as entities
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.session import cut_lineage, fits_broadcast, ship_module

ship_module(__name__)

#: Elements whose content is no text for readers.
UNREAD = "script|style|title|noscript|template|svg|iframe|object|canvas"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<unread>{UNREAD})\b[^>]*>.*?(?:</(?P=unread)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/a-zA-Z][^>]*(?:>|\Z)", re.S | re.I)
#: Elements that run on inside a line of text.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr img".split())
#: Elements that give a place its name in the page's structure.
PLACES = set("html body main article section div nav aside header footer form ul ol dl table figure details dialog "
             "select button textarea fieldset".split())
#: Places that are never part of an article.
AROUND = set("nav aside footer form select button textarea fieldset dialog".split())
#: Words in a place's class, id or role that say the same.
AROUND_WORDS = set("ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice "
                   "notices alert popup modal newsletter subscribe signup nav navigation navbar menu breadcrumb "
                   "breadcrumbs sidebar aside complementary footer contentinfo masthead topbar share sharing social "
                   "related recommended comment comments respond reply replies disqus search form login".split())
#: Words and places that mark the article.
ARTICLE = {"article", "main"}
ARTICLE_WORDS = set("article main articlebody post-content entry-content article-body post-body".split())


#: Layout classes such as "has-sidebar" name what stands beside a place, not the place.
LAYOUT_WORDS = set("has with no without layout open closed enabled".split())


def place_name(tag: str, attrs: str) -> str:
    """A place's tag, marked ``-`` when it lies around an article, ``~`` when it seems
    to, and ``+`` when it holds the article."""
    if tag in ("html", "body"):
        return tag
    found = re.findall(r"(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", attrs, re.I)
    words = set(" ".join(map("".join, found)).lower().split())
    if tag in AROUND or words & AROUND_WORDS:
        return f"-{tag}"
    if tag in ARTICLE or words & ARTICLE_WORDS:
        return f"+{tag}"
    pieces = [set(re.split(r"[-_]+", w)) for w in words]
    return f"~{tag}" if any(p & AROUND_WORDS and not p & LAYOUT_WORDS for p in pieces) else tag


def read_page(page: str) -> tuple[list[str], list[tuple[str, str, bool]]]:
    """A page's token stream and its blocks of text as ``(place, text, linked)``.

    Unclosed and stray tags are allowed; a cut-off page ends where it is cut.
    """
    stream: list[str] = []
    blocks: list[tuple[str, str, bool]] = []
    places: list[str] = []
    text: list[str] = []
    linked = plain = 0
    at, links = 0, 0

    def close_block() -> None:
        nonlocal linked, plain
        joined = " ".join(entities.unescape("".join(text)).split())
        if joined:
            place = "/".join([*places, "a"] if linked > plain else places)
            blocks.append((place, joined, linked > plain))
            stream.append(f"#{place}")
        text.clear()
        linked = plain = 0

    for token in TOKEN.finditer(page):
        if token.start() > at:
            piece = page[at: token.start()]
            text.append(piece)
            size = len(piece.strip())
            linked, plain = (linked + size, plain) if links else (linked, plain + size)
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = max(0, links + (-1 if token["end"] else 1))
        if tag in INLINE:
            continue
        if tag in ("br", "td", "th"):
            text.append(" ")
            continue
        close_block()
        stream.append(f"{token['end']}{tag}")
        if tag in PLACES:
            if not token["end"]:
                if not token["attrs"].rstrip().endswith("/"):
                    places.append(place_name(tag, token["attrs"]))
                # a header holds an article's title inside it and the site's elsewhere
                if tag == "header" and places and not any(p.startswith("+") for p in places[:-1]):
                    places[-1] = "-header"
                links = 0
            elif tag in (names := [p.lstrip("+-~") for p in places]):
                del places[len(names) - 1 - names[::-1].index(tag):]
    text.append(page[at:])
    plain += len(page[at:].strip())
    close_block()
    return stream, blocks


def fold(items: list, longest: int = 8) -> list:
    """Replace runs of an equal part by one repeated group ``["+", part...]``."""
    for width in range(1, longest + 1):
        out: list = []
        i = 0
        while i < len(items):
            part = items[i: i + width]
            n = 1
            while len(part) == width and items[i + n * width: i + (n + 1) * width] == part:
                n += 1
            if n > 1:
                out.append(part[0] if width == 1 and part[0][0] == "+" else ("+", *part))
                i += n * width
            else:
                out.append(items[i])
                i += 1
        # a part right before or after its own repeated group belongs to it
        joined: list = []
        for item in out:
            body = list(item[1:]) if item[0] == "+" and isinstance(item, tuple) else None
            if body and joined[-len(body):] == body:
                del joined[-len(body):]
            if joined and isinstance(joined[-1], tuple) and joined[-1] == item:
                continue
            joined.append(item)
        items = joined
    return items


def align(wrapper: list, stream: list) -> list:
    """The wrapper that also accepts ``stream``: what only one side has becomes optional."""
    plain = [item[1] if isinstance(item, tuple) and item[0] == "?" and len(item) == 2 else item for item in wrapper]
    other = [item[1] if isinstance(item, tuple) and item[0] == "?" and len(item) == 2 else item for item in stream]
    out: list = []

    def optional(item):
        return item if isinstance(item, tuple) and item[0] == "?" else ("?", item)

    for kind, a, b, c, d in SequenceMatcher(None, plain, other, autojunk=False).get_opcodes():
        if kind == "equal":
            for mine, theirs in zip(wrapper[a:b], stream[c:d]):
                out.append(mine if mine == theirs else optional(mine if isinstance(mine, tuple) and mine[0] == "?" else theirs))
        else:
            out += [optional(item) for item in wrapper[a:b]]
            out += [optional(item) for item in stream[c:d]]
    return out


def as_tuples(value):
    return tuple(map(as_tuples, value)) if isinstance(value, list) else value


class Wrapper:
    """A host's expression and, per text slot, characters seen, characters of links and
    whether all pages had the same text there."""

    def __init__(self, items: list | None = None, slots: dict | None = None):
        self.items, self.slots = items or [], slots or {}

    def add(self, items: list, slots: dict) -> None:
        if items != self.items:
            self.items = align(self.items, items) if self.items else items
        for place, (size, linked, text) in slots.items():
            mine = self.slots.get(place)
            self.slots[place] = (size, linked, text) if mine is None else (
                mine[0] + size, mine[1] + linked, text if text == mine[2] else "")

    def article_slots(self) -> tuple[list[str], list[str]]:
        """Slots that hold the article: those of pages that name it, and those of other pages.

        Places named as lying around an article are out.  On a page with a slot inside a
        named article, only such slots are in.  On others those are in that are not
        mostly links and not the same on every page, or all if nothing is left.
        """
        inner = [p for p in self.slots if "-" not in (marks := "".join(part[:1] for part in p.split("/")))
                 and "~" not in marks[marks.find("+") + 1:]]
        named = [p for p in inner if "+" in {part[:1] for part in p.split("/")}]
        others = [p for p in inner if "+" not in {part[:1] for part in p.split("/")}]
        told = [p for p in others if 2 * self.slots[p][1] <= self.slots[p][0] and not self.slots[p][2]]
        return named, told or others


def page_slots(blocks: list[tuple[str, str, bool]]) -> dict:
    slots: dict = {}
    for place, text, linked in blocks:
        size, links, joined = slots.get(place, (0, 0, 0))
        slots[place] = (size + len(text), links + len(text) * linked, crc32(text.encode("utf-8", "replace"), joined))
    return {p: (size, links, str(code)) for p, (size, links, code) in slots.items()}


def host(url: str = "url"):
    """Lower-cased host name of an address column; empty when there is none."""
    name = F.regexp_extract(F.lower(F.col(url)), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.coalesce(name, F.lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, named, others``: the article slots of each host's wrapper, from all its
    pages, for pages that name their article and for other pages.

    Tasks align the distinct streams they read and pass on one wrapper per host, so
    a host with most of the pages costs no more at the second step than any other.
    """

    def emit(wrappers: dict[str, Wrapper]) -> pa.RecordBatch:
        kept = [json.dumps([w.items, w.slots]) for w in wrappers.values()]
        return pa.RecordBatch.from_arrays([pa.array(list(wrappers), pa.string()), pa.array(kept, pa.string())],
                                          names=["host", "wrapper"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, Wrapper] = {}
        for batch in batches:
            for name, page in zip(batch.column(0), batch.column(1)):
                stream, blocks = read_page(page.as_py() or "")
                wrappers.setdefault(name.as_py(), Wrapper()).add(fold(stream), page_slots(blocks))
            if len(wrappers) > 10_000:
                yield emit(wrappers)
                wrappers = {}
        yield emit(wrappers)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, whole = None, Wrapper()
        for batch in batches:
            for name, kept in zip(batch.column(0).to_pylist(), batch.column(1)):
                items, slots = json.loads(kept.as_py())
                host = name
                whole.add(list(map(as_tuples, items)), {p: tuple(v) for p, v in slots.items()})
        named, others = whole.article_slots()
        yield pa.RecordBatch.from_arrays(
            [pa.array([host], pa.string()), pa.array([named], pa.list_(pa.string())), pa.array([others], pa.list_(pa.string())),
             pa.array([json.dumps(whole.items)], pa.string())], names=["host", "named", "others", "wrapper"])

    partial = pages.select(host().alias("host"), "html").mapInArrow(read, "host string, wrapper string")
    return partial.groupBy("host").applyInArrow(
        join, "host string, named array<string>, others array<string>, wrapper string")


def main_text(pages: DataFrame) -> DataFrame:
    """The article of every page: ``page_id, url, text, n_chars`` (code points).

    Character references are decoded, white space inside a block becomes one space and
    blocks are joined by an empty line.  Null and empty pages, and pages without an
    article, have an empty text; pages without an address share one wrapper.
    Repeated pages keep a row each.
    """
    wrappers = cut_lineage(infer_wrappers(pages).select(F.col("host").alias("_host"), F.struct("named", "others").alias("slots")))
    n, width = wrappers.agg(F.count("*"), F.max(F.length(F.to_json("slots")))).first()
    if fits_broadcast(pages.sparkSession, n, (width or 0) + 100):
        wrappers = F.broadcast(wrappers)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, slots in zip(batch.column(2), batch.column(3)):
                blocks = read_page(page.as_py() or "")[1]
                known = slots.as_py() or {"named": [], "others": []}
                inside = {place for place, _, _ in blocks}.intersection(known["named"]) or set(known["others"])
                texts.append("\n\n".join(text for place, text, _ in blocks if place in inside))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    rows = pages.select("page_id", "url", "html", host().alias("_host")).join(wrappers, "_host", "left")
    return rows.select("page_id", "url", "html", "slots").mapInArrow(
        read, "page_id long, url string, text string, n_chars long")
