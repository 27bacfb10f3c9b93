"""Main text of web pages, by wrappers inferred from the pages of each host.

A page is a stream of text blocks, each with the path of its elements. Pages of
a host are aligned one after another: blocks that repeat side by side become a
repeated group, blocks that only some pages have become optional, and blocks
whose texts differ become slots. What is left with one text on all pages is the
host's template. The result is a regular expression without unions, so wrappers
can be merged in any grouping: first within a task, then per host.

The main text is what stands in the slots outside menus, notices, adverts and
the like. Where a page marks an article that holds most of this text, only what
stands in it.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidstar.llm.store import settled

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?>[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?][^>]*>", re.S | re.I)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby rb rp rt s samp small span strike"
    " strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in class, id and role, of what isn't main text.
_ASIDE = frozenset("nav header footer aside form button dialog menu head".split())
_ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|gdpr|popup|modal|nav\w*|menu|breadcrumbs?|sidebar|side"
    r"|footer|header|masthead|complementary|contentinfo|comments?|disqus|repl(?:y|ies)|respond|share|sharing|social|related|newsletter|subscribe|login|search)"
    r"(?=$|[\s_-])", re.I)
_ARTICLE_WORDS = re.compile(r"role\s*=\s*[\"']?(?:main|article)\b", re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: Class names that tell what a page has or lacks, such as has-sidebar, not what the element is.
_STATES = re.compile(r"(?:has|no|not|with|without|is|hide|show)[-_]", re.I)
#: Pages that must agree on a text before it counts as template.
TEMPLATE_PAGES = 3
#: From so many parts on, a wrapper sets those aside that few pages have; they are counted by path instead of aligned.
LONG_WRAPPER = 1000


def text_blocks(page: str) -> list[tuple[str, str]]:
    """Path and text of every block. In a path, ``!`` marks what isn't main text and ``*`` an article."""
    blocks, parts, stack, at = [], [], [], 0

    def flush() -> None:
        if text := " ".join(html.unescape("".join(parts)).split()):
            blocks.append(("/".join(stack), text))
        parts.clear()

    for token in _TOKEN.finditer(page):
        parts.append(page[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name or name in _INLINE:
            continue
        flush()
        if token[2]:
            for i in reversed(range(len(stack))):
                if stack[i].rstrip("!*") == name:
                    del stack[i:]
                    break
        elif name not in _EMPTY and not token[4].endswith("/"):
            if stack and stack[-1].rstrip("!*") == "p" or stack and stack[-1].rstrip("!*") == name == "li":
                stack.pop()
            in_article = any(x.endswith("*") for x in stack)
            names = " ".join(x for found in _NAMES.findall(token[4]) for x in found.strip("\"'").split() if not _STATES.match(x))
            aside = name in _ASIDE and not (name == "header" and in_article) or _ASIDE_WORDS.search(names) and name not in ("html", "body")
            article = name in ("article", "main") or _ARTICLE_WORDS.search(token[4])
            stack.append(name + ("!" if aside else "*" if article else ""))
    parts.append(page[at:])
    flush()
    return blocks


class Part(NamedTuple):
    """Part of a wrapper: the paths of its blocks, whether they repeat or may be missing, their text if all pages that have
    the part share it, and how many pages do."""

    paths: tuple[str, ...]
    repeated: bool
    optional: bool
    text: str | None
    pages: int


def _folded(parts: Iterable[Part]) -> list[Part]:
    """Side-by-side repeats of up to four parts become one repeated part."""
    done: list[Part] = []
    for part in parts:
        done.append(part)
        for size in range(1, 5):
            one, two = done[-2 * size : -size], done[-size:]
            if len(one) == size and [p.paths for p in one] == [p.paths for p in two]:
                done[-2 * size :] = [Part(tuple(x for p in one for x in p.paths), True, all(p.optional for p in one + two), None, max(p.pages for p in one + two))]
                break
            if len(one) and size > 1 and one[-1].repeated and one[-1].paths == tuple(x for p in two for x in p.paths):
                done[-size:] = []
                break
    return done


def page_wrapper(blocks: list[tuple[str, str]]) -> list[Part]:
    return _folded(Part((path,), False, False, hashlib.blake2b(text.encode(), digest_size=8).hexdigest(), 1) for path, text in blocks)


def aligned(one: list[Part], two: list[Part], aside: list[Part]) -> list[Part]:
    """The wrapper of the pages of both; what a long one sets aside is added to ``aside``."""
    if one == two:
        return one
    merged: list[Part] = []
    for kind, a, b, c, d in SequenceMatcher(None, [p.paths for p in one], [p.paths for p in two], False).get_opcodes():
        if kind == "equal":
            for p, q in zip(one[a:b], two[c:d], strict=True):
                merged.append(Part(p.paths, p.repeated or q.repeated, p.optional or q.optional, p.text if p.text == q.text else None, p.pages + q.pages))
        else:
            merged += [p._replace(optional=True) for p in one[a:b] + two[c:d]]
    if len(merged) > LONG_WRAPPER:
        aside += [p for p in merged if p.optional and p.pages < TEMPLATE_PAGES]
        merged = [p for p in merged if not p.optional or p.pages >= TEMPLATE_PAGES]
    return _folded(merged)


_WRAPPER = pa.list_(pa.struct([("paths", pa.list_(pa.string())), ("repeated", pa.bool_()), ("optional", pa.bool_()), ("text", pa.string()), ("pages", pa.int64())]))
_WRAPPER_SQL = "array<struct<paths: array<string>, repeated: boolean, optional: boolean, text: string, pages: bigint>>"


def _rows(wrappers: dict[str, tuple[int, list[Part]]]) -> pa.RecordBatch:
    hosts = list(wrappers)
    return pa.RecordBatch.from_arrays(
        [pa.array(hosts, pa.string()), pa.array([wrappers[h][0] for h in hosts], pa.int64()),
         pa.array([[p._asdict() for p in wrappers[h][1]] for h in hosts], _WRAPPER)], ["host", "pages", "wrapper"])


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host of a task's pages, and rows of 0 pages with the parts set aside."""
    found: dict[str, tuple[int, list[Part]]] = {}
    for batch in batches:
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            new = page_wrapper(text_blocks(page.as_py()))
            pages, old = found.get(host, (0, new))
            found[host] = (pages + 1, aligned(old, new, aside := []))
            if aside:
                yield _rows({host: (0, aside)})
        if len(found) > 10_000:
            yield _rows(found)
            found = {}
    yield _rows(found)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wrappers of each host as one; the rows come in order of host. Parts set aside pass through."""
    last, pages, wrapper = None, 0, []
    for batch in batches:
        for row in batch.to_pylist():
            new = [Part(tuple(p["paths"]), p["repeated"], p["optional"], p["text"], p["pages"]) for p in row["wrapper"]]
            if not row["pages"]:
                yield _rows({row["host"]: (0, new)})
                continue
            if row["host"] == last:
                pages, wrapper = pages + row["pages"], aligned(wrapper, new, aside := [])
                if aside:
                    yield _rows({last: (0, aside)})
                continue
            if last is not None:
                yield _rows({last: (pages, wrapper)})
            last, pages, wrapper = row["host"], row["pages"], new
    if last is not None:
        yield _rows({last: (pages, wrapper)})


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, its number of ``pages`` and its ``wrapper``; ``pages`` has host and html.

    Further rows of a host, with 0 pages, have the parts that its wrapper set aside.
    """
    schema = f"host string, pages long, wrapper {_WRAPPER_SQL}"
    partial = pages.select("host", "html").mapInArrow(_infer, schema)
    return partial.repartition("host").sortWithinPartitions("host").mapInArrow(_merge, schema)


def template_paths(wrappers: DataFrame) -> DataFrame:
    """``host`` and its ``template``: the paths whose texts its pages share.

    A part set aside meets others of its paths here, those that few pages have
    in the wrapper included. They count as one part of all their pages.
    """
    parts = wrappers.select("host", (F.col("pages") == 0).alias("aside"), F.explode("wrapper").alias("part")).select("host", "aside", "part.*")
    few = F.col("aside") | F.col("optional") & (F.col("pages") < TEMPLATE_PAGES)
    text = F.coalesce("text", F.lit(""))
    counted = parts.groupBy("host", "paths").agg(
        F.bool_or(~F.col("aside") & F.col("text").isNotNull() & (F.col("pages") >= TEMPLATE_PAGES)).alias("fixed"),
        F.bool_or(~F.col("aside") & F.col("text").isNull()).alias("slot"),
        F.bool_or("aside").alias("aside"), F.sum(F.when(few, F.col("pages"))).alias("pages"),
        F.min(F.when(few, text)).alias("first"), F.max(F.when(few, text)).alias("last"))
    shared = (F.col("first") == F.col("last")) & (F.col("first") != "")
    paths = counted.select(
        "host", F.explode("paths").alias("path"), (F.col("fixed") | F.col("aside") & shared & (F.col("pages") >= TEMPLATE_PAGES)).alias("fixed"),
        "slot")
    found = paths.groupBy("host", "path").agg((F.bool_or("fixed") & ~F.bool_or("slot")).alias("fixed")).where("fixed")
    return found.groupBy("host").agg(F.collect_list("path").alias("template"))


def main_text(page: str, template: set[str]) -> str:
    """The page's main text; ``template`` has the paths whose texts the host's pages share.

    Article marks decide where most of the page's own text stands in them. They
    don't where they mark teasers beside a longer text.
    """
    blocks = [(path, text) for path, text in text_blocks(page) if "!" not in path]
    inside = [text for path, text in blocks if "*" in path]
    own = [(path, text) for path, text in blocks if "*" in path or path not in template]
    if sum(map(len, inside)) >= sum(len(text) for path, text in own if "*" not in path):
        return " ".join(inside)
    return " ".join(text for _, text in own)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(page.as_py(), set(paths.as_py() or ())) for page, paths in zip(batch.column(2), batch.column(3), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and main text of every page; NULL html counts as empty and gives an empty text.

    Pages without a readable host share one wrapper. Repeated rows stay.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[^:/?#]+://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", host.alias("host"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    # Once it is written its size is known, so a small one goes to the pages and these aren't brought together by host.
    templates = settled(template_paths(infer_wrappers(pages)), "page-templates")
    found = pages.join(templates, "host", "left").select("page_id", "url", "html", "template")
    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    return found.mapInArrow(_extract, f"{kinds}, text string")
