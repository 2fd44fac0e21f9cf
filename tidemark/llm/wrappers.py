"""Main text of web pages by wrappers that the pages of a host teach.

A page is read as a sequence of text slots, each named by the elements around it. A
wrapper is a union-free regular expression over slots: slots in order, each one
perhaps optional or repeated, alone or as a group such as heading and paragraphs. The
first page of a host is its own wrapper. Every further page is aligned with it; a slot
that one side lacks becomes optional, and what either side has several times in a row
becomes repeated. Slots also remember whether their text ever changed, and whether
several different pages showed it.

The article of a page is what its article element holds. For a page without one, the
host's wrapper tells which slots are boilerplate: those that several different pages
showed with the same text. All others are the article, except for menus, notices,
adverts, forms and reader comments.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import lru_cache
from itertools import groupby
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import store

# Comments, elements whose content is no markup, declarations, tags, and text.
TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)"
    r"|(?P<text>[^<]+|<)",
    re.DOTALL | re.IGNORECASE,
)
# Names in class, id and role, and the attribute hidden; other values are passed over.
ATTRIBUTE = re.compile(
    r"""(?<![\w:-])(?:(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)|(hidden)(?![\w:-]))|"[^"]*"|'[^']*'""",
    re.IGNORECASE,
)
# Elements that run on inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a sibling closes when their end tag is missing.
SELF_CLOSING = {
    "p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
BOUNDS = frozenset("ul ol dl table article section nav aside div body main footer header form".split())
# Elements, and names in class, id or role, that mark what is not the article. A name of
# several words does if all of them are listed here or under PART_WORDS.
OUTSIDE = frozenset(
    "head nav footer aside form button select dialog menu object svg canvas audio video".split()
)
OUTSIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer masthead menu nav navbar navigation newsletter "
    "notice notices popup promo promotion related replies search share sharing sidebar social sponsored "
    "sponsor subscribe toolbar hidden".split()
)
PART_WORDS = frozenset(
    "area bar block bottom box button buttons container content inner items link links list main page post "
    "posts primary section secondary site top widget widgets wrap wrapper".split()
)
ARTICLE = frozenset(("article", "main"))


def _element(name: str, attributes: str) -> str:
    """Name of an element with its class, id and role names, without numbers."""
    marks = set()
    for key, value, hidden in ATTRIBUTE.findall(attributes) if attributes else ():
        for own in value.lower().split() if key else [hidden.lower()]:
            marks.add("-".join(re.findall(r"[a-z]+", own)))
    return ".".join([name, *sorted(marks - {""})])


def _is_marked(names: list[str]) -> bool:
    """Whether one of an element's names marks its content as not the article."""
    for words in (set(name.split("-")) for name in names):
        if not words.isdisjoint(OUTSIDE_WORDS) and words <= OUTSIDE_WORDS | PART_WORDS:
            return True
    return False


@lru_cache(maxsize=1 << 16)
def _place(path: str) -> tuple[bool, bool, int]:
    """Whether a path leads through an article element, whether its content is outside
    of any article, and how many names at or above the article element speak against it.
    """
    elements = [element.split(".") for element in path.split("/")]
    articles = [i for i, (name, *_) in enumerate(elements) if name in ARTICLE]
    last = articles[-1] if articles else -1
    outside, against = False, 0
    for i, (name, *names) in enumerate(elements):
        outside |= name in OUTSIDE or (name == "header" and not (articles and articles[0] < i))
        if name not in ("body", "html") and _is_marked(names):
            outside |= i > last
            against += i <= last
    return bool(articles), outside, against


def article_slots(paths: list[str]) -> list[bool]:
    """Which slots of a page its article element holds; none if it has no such element.

    Names never exclude a page's only article. Of several, those with the fewest names
    against them count, so that teasers and reader comments in articles of their own
    stay out."""
    against = [n if inside and not outside else None for inside, outside, n in map(_place, paths)]
    least = min((n for n in against if n is not None), default=-1)
    return [n == least for n in against]


def read_slots(page: str | None) -> list[tuple[str, str]]:
    """The page's blocks of text in order: the elements around each, and its text with
    character references decoded and white space turned into single spaces."""
    slots: list[tuple[str, str]] = []
    path: list[str] = []
    names: list[str] = []
    parts: list[str] = []

    def end_block() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                slots.append(("/".join(path), text))
            parts.clear()

    for token in TOKENS.finditer(page or ""):
        if token["text"]:
            parts.append(token["text"])
            continue
        name = (token["name"] or "").lower()
        if not name or name in INLINE:
            continue
        if name == "br":
            parts.append(" ")
            continue
        end_block()
        if token["close"]:
            if name in names:
                while names.pop() != name:
                    path.pop()
                path.pop()
            continue
        if name in EMPTY:
            continue
        closes = SELF_CLOSING.get(name, ())
        for i in range(len(names) - 1, -1, -1):
            if names[i] in closes:
                del names[i:], path[i:]
                break
            if names[i] in BOUNDS:
                break
        if name in BOUNDS and names and names[-1] == "p":
            names.pop()
            path.pop()
        if not token["attributes"].endswith("/"):
            names.append(name)
            path.append(_element(name, token["attributes"]))
    end_block()
    return slots


@dataclass(frozen=True)
class Slot:
    """A text slot of a wrapper. ``text`` is a hash of its text while that never changed,
    ``page`` one of the only page that showed it, None after several. Neighbours with
    the same ``group``, if not 0, repeat together."""

    path: str
    optional: bool = False
    repeated: bool = False
    text: int | None = None
    page: int | None = None
    group: int = 0


def _fold(slots: list[tuple[str, str]]) -> tuple[list[Slot], list[int]]:
    """The wrapper that one page alone suggests, and the place in it of every run of
    slots with the same path."""
    page = crc32("\n".join(text for path, text in slots if not _place(path)[1]).encode("utf-8", "replace"))
    runs = []
    for path, group in groupby(slots, key=lambda slot: slot[0]):
        texts = [text for _, text in group]
        runs.append(Slot(path, False, len(texts) > 1, crc32("\n".join(texts).encode("utf-8", "replace")), page))
    paths = [run.path for run in runs]
    following: list[int] = [0] * len(runs)
    seen: dict[str, int] = {}
    for i in range(len(runs) - 1, -1, -1):
        following[i] = seen.get(paths[i], 0)
        seen[paths[i]] = i
    found: list[Slot] = []
    places: list[int] = []
    i = 0
    while i < len(runs):
        size, copies, start = max(following[i] - i, 1), 1, len(found)
        while following[i] and paths[i + copies * size : i + (copies + 1) * size] == paths[i : i + size]:
            copies += 1
        if copies == 1:
            found.append(runs[i])
            places.append(start)
            i += 1
            continue
        for k in range(i, i + size):
            same = runs[k : k + copies * size - (k - i) : size]
            text = crc32(repr([run.text for run in same]).encode())
            found.append(Slot(paths[k], False, any(run.repeated for run in same), text, page, start + 1))
        places += list(range(start, start + size)) * copies
        i += copies * size
    return found, places


def page_wrapper(slots: list[tuple[str, str]]) -> list[Slot]:
    """The wrapper that one page alone suggests."""
    return _fold(slots)[0]


def align(one: list[Slot], other: list[Slot]) -> list[tuple[int | None, int | None]]:
    """Pairs of places in both sequences that match with the most slots in common;
    None where a side lacks the slot."""
    start = 0
    while start < min(len(one), len(other)) and one[start].path == other[start].path:
        start += 1
    end = 0
    while end < min(len(one), len(other)) - start and one[-1 - end].path == other[-1 - end].path:
        end += 1
    a, b = len(one) - end, len(other) - end
    common = [[0] * (b - start + 1) for _ in range(a - start + 1)]
    for i in range(a - 1, start - 1, -1):
        row, below = common[i - start], common[i - start + 1]
        for j in range(b - 1, start - 1, -1):
            same = one[i].path == other[j].path
            row[j - start] = below[j - start + 1] + 1 if same else max(below[j - start], row[j - start + 1])
    pairs: list[tuple[int | None, int | None]] = [(i, i) for i in range(start)]
    i = j = start
    while i < a or j < b:
        if i < a and j < b and one[i].path == other[j].path:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        elif j == b or (i < a and common[i - start + 1][j - start] >= common[i - start][j - start + 1]):
            pairs.append((i, None))
            i += 1
        else:
            pairs.append((None, j))
            j += 1
    return pairs + [(a + k, b + k) for k in range(end)]


def merge(one: list[Slot], other: list[Slot]) -> list[Slot]:
    """The wrapper that accepts all pages that either wrapper accepts."""
    merged: list[Slot] = []
    spans: dict[tuple[int, int], list[int]] = {}
    for i, j in align(one, other):
        a, b = None if i is None else one[i], None if j is None else other[j]
        for side, slot in enumerate((a, b)):
            if slot and slot.group:
                spans.setdefault((side, slot.group), [len(merged), 0])[1] = len(merged)
        if a is None or b is None:
            merged.append(replace(a or b, optional=True, group=0))
            continue
        merged.append(Slot(
            a.path, a.optional or b.optional, a.repeated or b.repeated,
            a.text if a.text == b.text else None, a.page if a.page == b.page else None,
        ))
    for first, last in sorted(spans.values()):  # groups that overlap become one
        group = merged[first].group or first + 1
        merged[first : last + 1] = [replace(slot, group=group) for slot in merged[first : last + 1]]
    return merged


def as_pattern(wrapper: list[Slot]) -> str:
    """The wrapper written as a regular expression over slots."""
    sign = {(False, False): "", (True, False): "?", (False, True): "+", (True, True): "*"}
    parts = []
    for group, slots in groupby(wrapper, key=lambda slot: slot.group):
        part = " ".join(f"({s.path}){sign[s.optional, s.repeated]}" for s in slots)
        parts.append(f"({part})+" if group else part)
    return " ".join(parts)


def boilerplate(wrapper: list[Slot]) -> list[bool]:
    """Which slots several different pages showed with the same text. A repeated group
    is boilerplate as a whole or not at all. If nothing else is left, nothing is."""
    fixed = [slot.text is not None and slot.page is None for slot in wrapper]
    changing = {slot.group for slot, same in zip(wrapper, fixed, strict=True) if not same} - {0}
    fixed = [same and slot.group not in changing for slot, same in zip(wrapper, fixed, strict=True)]
    rest = any(not same and not _place(slot.path)[1] for slot, same in zip(wrapper, fixed, strict=True))
    return fixed if rest else [False] * len(wrapper)


@lru_cache(maxsize=4096)
def _read_wrapper(written: str) -> tuple[list[Slot], list[bool]]:
    wrapper = [Slot(**slot) for slot in json.loads(written)]
    return wrapper, boilerplate(wrapper)


def _write_wrapper(wrapper: list[Slot]) -> str:
    return json.dumps([asdict(slot) for slot in wrapper])


def main_text(page: str | None, written_wrapper: str) -> str:
    """The article of a page, a block per line."""
    slots = read_slots(page)
    runs = [(path, [text for _, text in run]) for path, run in groupby(slots, key=lambda slot: slot[0])]
    holds = article_slots([path for path, _ in runs])
    if not any(holds):
        wrapper, fixed = _read_wrapper(written_wrapper)
        own, places = _fold(slots)
        known = {
            j for i, j in align(wrapper, own)
            if i is not None and j is not None and fixed[i] and wrapper[i].text == own[j].text
        }
        holds = [not _place(path)[1] and at not in known for (path, _), at in zip(runs, places, strict=True)]
    return "\n".join(text for ok, (_, texts) in zip(holds, runs, strict=True) if ok for text in texts)


def host_of(url: Column) -> Column:
    """Lower-case host of a web address; empty where there is none."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))


def infer_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The wrapper of every ``host`` (column ``wrapper``), from all of its pages.

    Each task merges the pages it reads into one wrapper per host; only those are
    shuffled, and merging them gives the host's wrapper.
    """

    def merge_all(batches: Iterator[pd.DataFrame], read) -> Iterator[pd.DataFrame]:
        wrappers: dict[str, list[Slot]] = {}
        for batch in batches:
            for host, value in zip(batch.iloc[:, 0], batch.iloc[:, 1], strict=True):
                if found := read(value):
                    known = wrappers.get(host)
                    wrappers[host] = merge(known, found) if known else found
        yield pd.DataFrame({
            "host": pd.Series(list(wrappers), dtype=object),
            "wrapper": pd.Series([_write_wrapper(w) for w in wrappers.values()], dtype=object),
        })

    def from_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return merge_all(batches, lambda page: page_wrapper(read_slots(page)))

    def from_wrappers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return merge_all(batches, lambda written: _read_wrapper(written)[0])

    schema = "host string, wrapper string"
    partial = pages.select(host_of(F.col(url_col)).alias("host"), html_col).mapInPandas(from_pages, schema)
    dealt = partial.repartition("host").sortWithinPartitions("host", "wrapper")
    return dealt.mapInPandas(from_wrappers, schema)


def extract_main_text(
    pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add the article of every page as ``text_col``, replacing a column of that name.

    Null and empty pages, and pages without an article, have an empty text. Pages
    without a host share a wrapper. Repeated rows are each extracted.
    """
    wrappers = store(infer_wrappers(pages, url_col, html_col), "wrappers")

    @F.pandas_udf("string")
    def extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for htmls, written in batches:
            yield pd.Series(
                [main_text(h, w) for h, w in zip(htmls, written, strict=True)], dtype=object
            )

    rows = pages.select(F.struct("*").alias("page"), host_of(F.col(url_col)).alias("host"))
    text = extract(F.col("page")[html_col], F.coalesce("wrapper", F.lit("[]")))
    found = rows.join(wrappers, "host", "left").select("page", text.alias("text"))
    others = [F.col("page")[c].alias(c) for c in pages.columns if c != text_col]
    return found.select(*others, F.col("text").alias(text_col))
