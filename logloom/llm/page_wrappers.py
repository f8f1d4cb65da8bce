"""Main text of web pages through wrappers inferred for each host.

Pages of one host come from the same templates. Each page becomes a stream of
tags and text slots. Repeated groups are folded, and all distinct streams of a
host are aligned one after the other: what only some pages have becomes optional.
The outcome is a union-free regular expression, the host's wrapper. It also
tells for each slot whether the pages show their article there. Every page is
read through it, so one with missing or misplaced landmarks is still read like
its neighbours.
"""

from __future__ import annotations

import html
import json
import math
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.components import saved

#: Wrappers of one host that a task merges, on average. More of them are merged in several steps.
MERGED_AT_ONCE = 16
#: Characters in a table of one or a few rows for each host up to which every task may hold it whole.
SMALL_TABLE = 16_000_000
#: Wrappers that a task remembers, and page structures for each of them.
REMEMBERED = 200
#: Longest group of tokens that is looked for as a repeated one.
LONGEST_GROUP = 8

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
_CALLED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|side-?bar|menu|nav\w*"
    r"|breadcrumbs?|comments?|replies|share|sharing|social|related|footer|complementary|contentinfo|search)(?:$|[\s_-])",
    re.I,
)
# such names tell what a page has or lacks, not what the element is
_LAYOUT_NAMES = re.compile(r"(?<![a-z0-9])(?:no|non|not|without|has|with)[_-]+\S*", re.I)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ASIDE_TAGS = frozenset("nav aside footer form button select dialog menu head".split())
_ARTICLE_TAGS = frozenset(("article", "main"))

#: A wrapper element: its tokens, whether it repeats, whether pages may lack it, and its votes for being article text.
Element = list


def blocks(page: str) -> Iterator[tuple[str, str | None, str]]:
    """The tags and text slots of a page as (token, text, region).

    A slot holds the text of one block, with character references decoded and
    white space reduced. Its region is ``aside`` within menus, adverts and
    the like, ``article`` within an article, else ``open``. Its token names
    the element around it, so that texts of unlike elements are never aligned.
    """
    stack: list[tuple[str, str]] = []
    region, text, last = "open", [], 0

    def slot():
        own = " ".join(html.unescape("".join(text)).split())
        text.clear()
        around = "aside" if region == "aside" else stack[-1][0] if stack else ""
        return [(f"text in {around}", own, region)] if own else []

    for m in _TOKEN.finditer(page):
        text.append(page[last : m.start()])
        last = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name == "br":
            text.append(" ")
        if name in _INLINE or name == "br":
            continue
        yield from slot()
        if m[2]:
            names = [n for n, _ in stack]
            if name in names:
                del stack[len(names) - 1 - names[::-1].index(name) :]
        elif name not in _EMPTY:
            if stack and stack[-1][0] == "p":
                stack.pop()
            if name in ("li", "tr", "td", "th", "dt", "dd", "option") and stack and stack[-1][0] == name:
                stack.pop()
            outer = stack[-1][1] if stack else "open"
            called = "" if name in ("html", "body") else " ".join(next(filter(None, c), "") for c in _CALLED.findall(m[4]))
            called = _LAYOUT_NAMES.sub("", called)
            if outer == "aside" or name in _ASIDE_TAGS or _ASIDE_NAMES.search(called) or (name == "header" and outer != "article"):
                stack.append((name, "aside"))
            else:
                stack.append((name, "article" if name in _ARTICLE_TAGS else outer))
        region = stack[-1][1] if stack else "open"
        yield ("/" if m[2] else "") + name, None, region
    text.append(page[last:])
    yield from slot()


def folded(tokens: list[str], votes: list[int]) -> tuple[list[Element], list[int]]:
    """Fold groups that repeat in a row; also tells the element of each token."""
    elements: list[Element] = []
    owner = []
    i = 0
    while i < len(tokens):
        size, times = 1, 1
        for group in range(1, min(LONGEST_GROUP, (len(tokens) - i) // 2) + 1):
            if tokens[i : i + group] == tokens[i + group : i + 2 * group]:
                size, times = group, 2
                while tokens[i : i + size] == tokens[i + size * times : i + size * (times + 1)]:
                    times += 1
                break
        span = size * times
        elements.append(["|".join(tokens[i : i + size]), times > 1, False, sum(votes[i : i + span])])
        owner += [len(elements) - 1] * span
        i += span
    return elements, owner


def aligned(wrapper: list[Element], page: list[Element]) -> tuple[list[Element], dict[int, int]]:
    """The wrapper widened to also fit a page, and where in it each of the page's elements went.

    Both are read side by side. Where they differ, each is searched for the
    element that the other one has there; what the nearer find skips is optional.
    """
    places: tuple[dict[str, list[int]], dict[str, list[int]]] = ({}, {})
    for side, elements in zip(places, (wrapper, page)):
        for at, element in enumerate(elements):
            side.setdefault(element[0], []).append(at)

    def ahead(side: int, tokens: str, since: int) -> float:
        found = places[side].get(tokens, ())
        at = bisect_left(found, since)
        return found[at] - since if at < len(found) else math.inf

    out, place = [], {}
    i = j = 0
    while i < len(wrapper) or j < len(page):
        known, own = wrapper[i] if i < len(wrapper) else None, page[j] if j < len(page) else None
        if known and own and known[0] == own[0]:
            place[j] = len(out)
            out.append([known[0], known[1] or own[1], known[2] or own[2], known[3] + own[3]])
            i, j = i + 1, j + 1
            continue
        # an element that the other side lacks from here on is passed alone
        in_wrapper, in_page = ahead(0, own[0], i) if own else 0, ahead(1, known[0], j) if known else 0
        if known and (not own or in_page == math.inf or in_wrapper <= in_page):
            skipped = in_wrapper if own and in_wrapper <= in_page < math.inf else 1
            out += [[*element[:2], True, element[3]] for element in wrapper[i : i + skipped]]
            i += skipped
        else:
            skipped = in_page if known and in_page < in_wrapper < math.inf else 1
            for own in page[j : j + skipped]:
                place[j] = len(out)
                out.append([*own[:2], True, own[3]])
                j += 1
    return out, place


def _has_article(tokens: list[tuple[str, str | None, str]]) -> bool:
    return any(region == "article" and text for _, text, region in tokens)


def _stream(page: str) -> tuple[list[tuple[str, str | None, str]], list[Element], list[int]]:
    tokens = list(blocks(page))
    # text outside the article of a page is known to be none; without an article, nothing is known
    votes = {"article": 1, "open": -1 if _has_article(tokens) else 0, "aside": -1}
    elements, owner = folded([t[0] for t in tokens], [votes[t[2]] if t[1] else 0 for t in tokens])
    # a page has one vote on an element, however often it repeats
    return tokens, [[*element[:3], (element[3] > 0) - (element[3] < 0)] for element in elements], owner


def infer(pages: list[str]) -> list[Element]:
    """The wrapper of some pages of one host."""
    return merged([_stream(page)[1] for page in pages])


def merged(wrappers: list[list[Element]]) -> list[Element]:
    """One wrapper that fits all pages that some wrappers fit."""
    out: list[Element] = []
    for wrapper in wrappers:
        out = aligned(out, wrapper)[0] if out else wrapper
    return out


def expression(wrapper: list[Element]) -> str:
    """A wrapper written as a regular expression over tags and text slots."""
    marks = {(False, False): "", (True, False): "+", (False, True): "?", (True, True): "*"}
    return " ".join(f"({e[0]}){marks[bool(e[1]), bool(e[2])]}" for e in wrapper)


def extract(page: str, wrapper: list[Element], known: dict | None = None) -> str:
    """The article text of one page, read through the wrapper of its host.

    The wrapper tells where the other pages have their article. Where that
    agrees with the page's own landmarks, these give its exact bounds. A page
    without any, or with most of its article outside them, as when only teasers
    are marked, is read by the wrapper alone. ``known`` keeps the votes of the
    other pages for each structure, so that pages built alike are aligned once.
    """
    tokens, elements, owner = _stream(page)
    known = {} if known is None else known
    shape = tuple(map(tuple, elements))
    if shape not in known:
        widened, place = aligned(wrapper, elements)
        # the page's own vote is in the wrapper, and was added once more by aligning
        known[shape] = [widened[place[own]][3] - 2 * element[3] if wrapper else 0 for own, element in enumerate(elements)]
    slots = [(text, region, known[shape][own]) for (_, text, region), own in zip(tokens, owner) if text]
    inside = sum(len(text) for text, region, _ in slots if region == "article")
    if inside and inside >= sum(len(text) for text, region, vote in slots if region == "open" and vote > 0):
        return " ".join(text for text, region, _ in slots if region == "article")
    # the slots where other pages of the host have their article, and unknown ones next to them
    votes = [-1 if region == "aside" or (region == "article" and vote <= 0) else vote for _, region, vote in slots]
    if max(votes, default=0) > 0:
        beside = zip(_follows_article(votes), reversed(_follows_article(votes[::-1])))
        return " ".join(text for (text, _, _), near in zip(slots, beside) if any(near))
    return " ".join(text for text, region, _ in slots if region == "open")


def _follows_article(votes: list[int]) -> list[bool]:
    """For each slot, whether the last known one up to it is article text."""
    out, inside = [], False
    for vote in votes:
        inside = vote > 0 if vote else inside
        out.append(inside)
    return out


def _small_or_shuffled(frame: DataFrame, *texts: str) -> DataFrame:
    """Save a table; mark it for broadcast if its texts and rows are small together, else it is joined by shuffling."""
    frame = saved(frame)
    size = frame.agg(F.sum(sum((F.length(text) for text in texts), F.lit(50)))).first()[0] or 0
    return F.broadcast(frame) if size <= SMALL_TABLE else frame


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article text of every page: the id, the URL, ``text`` and ``n_chars`` (its code points).

    Blocks are joined by single spaces in page order. A page that is NULL or
    has no article text gets an empty text. Pages without a URL share one
    wrapper. Every row gives one row, repeated ones too.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"), host.alias("host"))

    def shapes(batches):
        for batch in batches:
            found = set()
            for own, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found.add((own, json.dumps(_stream(text.as_py())[1])))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in zip(*sorted(found))] or [pa.array([], pa.string())] * 2, ["host", "wrapper"])

    def merge(table):
        texts = sorted(table["wrapper"].to_pylist(), key=lambda t: (-len(t), t))
        return pa.table({"host": table["host"][:1], "wrapper": [json.dumps(merged([json.loads(t) for t in texts]))]})

    wrappers = saved(rows.select("host", "html").mapInArrow(shapes, "host string, wrapper string").distinct())
    while (most := wrappers.groupBy("host").count().agg(F.max("count")).first()[0] or 0) > 1:
        part = F.pmod(F.xxhash64("wrapper"), F.lit(-(-most // MERGED_AT_ONCE)))
        wrappers = saved(wrappers.groupBy("host", part.alias("part")).applyInArrow(merge, "host string, wrapper string"))
    wrappers = _small_or_shuffled(wrappers, "host", "wrapper")

    def read(batches):
        known: dict[str, tuple[list[Element], dict]] = {}
        for batch in batches:
            ids, urls, texts, written = batch.columns
            out = []
            for text, wrapper in zip(texts, written):
                wrapper = wrapper.as_py() or "[]"
                if wrapper not in known:
                    known = {} if len(known) >= REMEMBERED else known
                    known[wrapper] = json.loads(wrapper), {}
                elements, votes = known[wrapper]
                if len(votes) >= REMEMBERED:
                    votes.clear()
                out.append(extract(text.as_py(), elements, votes))
            yield pa.RecordBatch.from_arrays([ids, urls, pa.array(out, pa.string()), pa.array(map(len, out), pa.int64())], ["page_id", "url", "text", "n_chars"])

    kind = pages.schema[id_col].dataType.simpleString()
    joined = rows.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper")
    found = joined.mapInArrow(read, f"page_id {kind}, url string, text string, n_chars long")
    return found.withColumnsRenamed({"page_id": id_col, "url": url_col})
