"""Main text of web pages, by the container that a host's pages agree on.

Each page is cut into blocks of text, and every block lies in a chain of
containers. A container's path lists the tags and classes down to it, without
numbers, so that pages made from one template share paths. A page proposes the
smallest container that holds most of its running text. All pages of a host
vote, and each page is then read through the path with the most votes among
those that hold much of its text. A page whose own layout misleads, such as one
with a very long section, follows its siblings that way.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlens.llm.corpus import store, text_of
from firmlens.sources.tables import read_table

# Elements whose content is no text of the page, then comments and declarations, then tags.
MARKUP = re.compile(
    r"<(script|style|template|noscript|textarea|title|iframe|svg|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)

# Tags that do not end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
# Tags that hold blocks and so make up the paths.
CONTAINERS = frozenset(
    "article aside blockquote body center details dialog div dl fieldset figure footer form header"
    " main menu nav ol section table td ul".split()
)
# Containers that are never part of an article.
FURNITURE = frozenset("aside dialog footer form menu nav".split())
# Names of classes, ids and roles that say the same.
FURNITURE_NAMES = (
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies disqus footer form header login masthead menu modal"
    " nav navbar navigation newsletter notice pager pagination popup promo promoted recommended related"
    " replies respond responses search share sharing sidebar signup social sponsor sponsored subscribe"
    " subscription tags toolbar widget widgets"
)
NAMED_FURNITURE = re.compile(
    rf"(?:^|\s)(?:(?:site|page|main|top|bottom|left|right|reader|user|google|global)[-_]?)?"
    rf"(?:{'|'.join(FURNITURE_NAMES.split())})(?:[-_][^\s]*)?(?=\s|$)"
)
PAGE = (
    "struct<own: string, paths: array<string>, blocks: array<struct<path: string, text: string>>>"
)
MOST, MUCH = 0.7, 0.4  # shares of a page's running text


class _Container:
    """One element on the way down to a block."""

    __slots__ = ("tag", "path", "outside", "article")

    def __init__(self, tag: str, attributes: str, parent: _Container | None):
        found = {m[1].lower(): (m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(attributes)}
        classes = re.sub(r"\d+", "", " ".join((found.get("class", ""), found.get("id", "")))).lower().split()
        step = ".".join((tag, *sorted(set(classes))))
        self.tag = tag
        # Containers right inside one of their own kind count as one, as unclosed ones pile up.
        alike = parent and parent.path.rpartition(">")[2] == step
        self.path = step if not parent else parent.path if alike else f"{parent.path}>{step}"
        self.article = tag in ("article", "main") or bool(parent and parent.article)
        names = " ".join((*classes, found.get("role", "").lower()))
        # A heading block inside an article introduces it; elsewhere it belongs to the site.
        self.outside = bool(parent and parent.outside) or (
            tag != "body"
            and (
                tag in FURNITURE
                or (tag == "header" and not self.article)
                or "hidden" in found
                or (tag not in ("article", "main") and bool(NAMED_FURNITURE.search(names)))
            )
        )


def read_blocks(page: str) -> list[tuple[str, str, int, bool]]:
    """(path, text, letters outside links, whether in an article) of each block, site furniture left out."""
    root = _Container("body", "", None)
    stack, blocks = [root], []
    pieces: list[str] = []
    linked = plain = at = 0
    in_link = False

    def end_block() -> None:
        nonlocal pieces, plain
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text and not stack[-1].outside:
                blocks.append((stack[-1].path, text, plain, stack[-1].article))
            pieces, plain = [], 0

    for tag in MARKUP.finditer(page):
        if tag.start() > at:
            pieces.append(page[at : tag.start()])
            plain += 0 if in_link else tag.start() - at
        at = tag.end()
        name = (tag[3] or "").lower()
        if name in INLINE:
            if name == "a":
                in_link = not tag[2]
            elif name == "br":
                pieces.append(" ")
            continue
        if not name:
            continue
        end_block()
        in_link = False
        if name not in CONTAINERS or name == "body":
            continue
        if not tag[2]:
            stack.append(_Container(name, tag[4], stack[-1]))
        elif any(c.tag == name for c in stack[1:]):
            while stack.pop().tag != name:
                pass
    if at < len(page):
        pieces.append(page[at:])
        plain += 0 if in_link else len(page) - at
    end_block()
    return blocks


def propose(blocks: list[tuple[str, str, int, bool]]) -> tuple[str | None, list[str]]:
    """The path of the smallest container with most running text, and all paths with much of it."""
    held: dict[str, int] = {}
    for path, _, plain, article in blocks:
        weight = plain * (4 if article else 1)
        end = len(path)
        while end > 0:
            held[path[:end]] = held.get(path[:end], 0) + weight
            end = path.rfind(">", 0, end)
    whole = held.get("body", 0)
    paths = sorted((p for p, n in held.items() if n >= MUCH * whole), key=len)
    most = [p for p in paths if held[p] >= MOST * whole]
    return (most[-1] if most else None), paths


def _read_pages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for pages in batches:
        rows = []
        for page in pages:
            blocks = read_blocks(page)
            rows.append((*propose(blocks), [{"path": b[0], "text": b[1]} for b in blocks]))
        yield pd.DataFrame(rows, columns=["own", "paths", "blocks"])


def host_of(url: str):
    """The host in a web address, in lower case; other text has none."""
    return F.lower(F.regexp_extract(text_of(url), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))


def extract_main_text(pages: DataFrame, markup: str = "html", url: str = "url") -> DataFrame:
    """(doc, path, text) for every page: the caller's columns, the path it was read through, its main text.

    Blocks are joined by line feeds, white space within a block becomes one
    space. Null and empty pages, and pages of menus only, have an empty text.
    Pages without a host vote together; repeated rows vote and are read as often
    as they occur; an empty table gives an empty result.
    """
    read = F.pandas_udf(_read_pages, PAGE)(text_of(pages[markup]))
    parsed = store(
        pages.select(F.struct(*pages.columns).alias("doc"), host_of(url).alias("host"), read.alias("page")).select(
            "doc", "host", "page.*"
        ),
        "page-blocks",
    )
    votes = parsed.where("own IS NOT NULL").groupBy("host", F.col("own").alias("path")).agg(F.count("*").alias("votes"))
    # Pages of one layout choose alike, so the choice is made once for each layout.
    layouts = parsed.where("own IS NOT NULL").select("host", "paths").distinct()
    chosen = store(
        layouts.select("host", "paths", F.explode("paths").alias("path"))
        .join(votes, ["host", "path"])
        .groupBy("host", "paths")
        .agg(F.max(F.struct("votes", F.length("path"), "path"))["path"].alias("path")),
        "page-paths",
    )
    inside = F.filter(
        "blocks",
        lambda b: (b["path"] == F.col("path")) | F.startswith(b["path"], F.concat("path", F.lit(">"))),
    )
    text = F.array_join(F.transform(inside, lambda b: b["text"]), "\n")
    return parsed.join(chosen, ["host", "paths"], "left").select("doc", "path", F.coalesce(text, F.lit("")).alias("text"))


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of all ``pages`` of a data folder."""
    found = extract_main_text(read_table(spark, data_dir, "pages"))
    return found.select("doc.page_id", "doc.url", "text", F.length("text").cast("long").alias("n_chars"))
