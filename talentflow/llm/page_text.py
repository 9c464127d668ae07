"""The main text of web pages.

A page is cut into blocks of text. Menus, forms, adverts and the like are left out
by their markup, since many belong to a single page. The other blocks are compared
with the pages whose addresses are nearest on the same host: what stands there too,
in the same order, is the site's own furniture and is deleted. Articles share
headings and passages, so inside an article only lines of links are compared.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from talentflow.operators.components import saved

# Only an equals sign begins a quoted value. Nothing is read twice, and what isn't closed reaches to the end of the page.
ATTRIBUTES = r"(?:[^>=]|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+(?:>|\Z)"
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[|<(script|style|textarea|title)\b" + ATTRIBUTES + r".*?(?:</\1\b[^>]*+(?:>|\Z)|\Z)"
                 r"|<[!?][^>]*+(?:>|\Z)|<(/?)([a-z][a-z0-9-]*+)(" + ATTRIBUTES + ")", re.DOTALL | re.IGNORECASE)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
LEFT_OUT = frozenset("aside button dialog footer form head iframe menu nav noscript object select svg template".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that a class name can mark as furniture.
CONTAINERS = frozenset("details div dl fieldset figure header li ol p section table ul".split())
# Start tags that end an open paragraph.
ENDS_P = frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 "
                   "h4 h5 h6 header hgroup hr main menu nav ol p pre search section summary table ul".split())
TABLE = frozenset("caption table tbody td tfoot th thead tr".split())
# Elements beyond which no tag inside ends anything.
CLOSED_IN = frozenset("button caption object svg table td template th".split())
LISTS = CLOSED_IN | frozenset("article aside main menu nav ol section ul".split())
SELF_CLOSED = re.compile(r"(?:^|[\s\"'])/\s*>?$")
NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*+=\s*+(?:\"([^\"]*+)|'([^']*+)|([^\s>\"']++))", re.IGNORECASE)
# Classes, ids and roles that mark furniture, each as a whole name.
MARKED = frozenset("""
    ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments comment-form
    comment-list comments-area comments-section complementary contentinfo cookie cookies cookie-banner cookie-notice disclaimer
    footer menu menubar nav navbar navigation newsletter newsletter-signup notice notices popup promo promotion related related-articles
    related-posts share share-buttons sharing sidebar side-bar social social-links social-share sponsored subscribe toolbar widget
""".split())
HOST_AND_PATH = r"^[^:/?#]*://([^/?#]*)([^?#]*)"

# Pages with deleted blocks that may be sent to all tasks.
SENT_PAGES = 200_000

# What a block may lose to its neighbours: it goes if one of them has it, or only if both have it, or never.
SHARED_GOES, LINKS_IN_ARTICLE, STAYS = range(3)


def _is_marked(attributes: str) -> bool:
    return "=" in attributes and any(name in MARKED for found in NAMES.finditer(attributes) for name in (found[1] or found[2] or found[3] or "").lower().split())


class _Open:
    """The open elements of a page, each with whether its text is left out and whether it belongs to an article."""

    def __init__(self) -> None:
        self.elements: list[tuple[str, bool, bool]] = [("", False, False)]
        self.places: dict[str, list[int]] = defaultdict(list)

    def start(self, name: str, skipped: bool, article: bool) -> None:
        self.places[name].append(len(self.elements))
        self.elements.append((name, skipped, article))

    def end(self, name: str, within: frozenset) -> None:
        """Ends the latest element of this name and all in it, unless one of ``within`` lies between."""
        if not self.places[name] or any(self.places[n][-1] > self.places[name][-1] for n in within if self.places[n]):
            return
        for closed, _, _ in self.elements[(at := self.places[name][-1]):]:
            self.places[closed].pop()
        del self.elements[at:]


def page_blocks(html: str | None) -> list[tuple[str, int]]:
    """The text blocks of a page in order, each with what it may lose to its neighbours.

    Elements end where HTML ends them, also without a closing tag of their own. The time
    taken grows with the length of the page, however malformed it is.
    """
    html = html or ""
    blocks: list[tuple[str, bool, bool, bool]] = []
    pieces: list[str] = []
    opened = _Open()
    at, link, only_links = 0, False, True

    def add(text: str) -> None:
        nonlocal only_links
        if not opened.elements[-1][1] and text:
            pieces.append(text)
            only_links = only_links and (link or text.isspace())

    def close() -> None:
        nonlocal only_links
        if text := " ".join(unescape("".join(pieces)).split()):
            name, _, article = opened.elements[-1]
            blocks.append((text, article, name in HEADINGS, only_links))
        pieces.clear()
        only_links = True

    for tag in TAG.finditer(html):
        add(html[at:tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "br":
            pieces.append(" ")
        elif name == "a":
            link = not tag[2]
        if not name or name in INLINE:
            continue
        close()
        if tag[2]:
            opened.end(name, frozenset() if name in TABLE or name in LEFT_OUT else TABLE)
            continue
        if name in ENDS_P:
            opened.end("p", CLOSED_IN)
        elif name == "li":
            opened.end("li", LISTS)
        if name not in VOID and not SELF_CLOSED.search(tag[4]):
            _, skipped, article = opened.elements[-1]
            skipped = skipped or name in LEFT_OUT or name == "header" and not article or name in CONTAINERS and _is_marked(tag[4])
            opened.start(name, skipped, article or name in ("article", "main"))
    add(html[at:])
    close()
    has_article = any(article for _, article, _, _ in blocks)
    return [(text, (LINKS_IN_ARTICLE if links and not heading else STAYS) if article else STAYS if heading and not has_article else SHARED_GOES)
            for text, article, heading, links in blocks]


def common_lines(mine: list[str], other: list[str]) -> set[int]:
    """The places in ``mine`` of a longest common subsequence with ``other``."""
    places: dict[str, list[int]] = {}
    for i, line in enumerate(other):
        places.setdefault(line, []).append(i)
    tails: list[int] = []
    chains: list[tuple] = []
    for i, line in enumerate(mine):
        for j in reversed(places.get(line, ())):
            n = bisect_left(tails, j)
            chain = (i, chains[n - 1] if n else None)
            if n == len(tails):
                tails.append(j)
                chains.append(chain)
            else:
                tails[n], chains[n] = j, chain
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def furniture(lines: list, kinds: list, near: list[list]) -> list[int]:
    """The places of the blocks in ``lines`` that belong to the site, judged by its nearest other pages."""
    found = [common_lines(lines, other) for other in near]
    both = set.intersection(*found) if len(found) > 1 else set()
    return sorted(i for i in set.union(*found) if kinds[i] == SHARED_GOES or kinds[i] == LINKS_IN_ARTICLE and i in both)


def with_neighbours(pages: DataFrame) -> DataFrame:
    """Adds ``before`` and ``after``: the lines of the nearest pages of the same host in the order of paths, or null.

    ``pages`` (host, path, key, lines) are ordered in ranges, so a host's pages may lie in any number of tasks.
    """
    ranges = saved(pages.repartitionByRange("host", "path", "key").withColumn("range", F.spark_partition_id()))
    page = F.struct("host", "path", "key", "lines")
    # What a range's first and last page have next to them.
    along = W.orderBy("range")
    edges = (ranges.groupBy("range").agg(F.min(page).alias("first"), F.max(page).alias("last"))
             .select("range", F.lag("last").over(along).alias("last_before"), F.lead("first").over(along).alias("first_after")))
    order = W.partitionBy("range").orderBy("host", "path", "key")
    found = (ranges.withColumns({"_before": F.lag(page).over(order), "_after": F.lead(page).over(order)}).join(edges, "range", "left")
             .withColumns({"_before": F.coalesce("_before", "last_before"), "_after": F.coalesce("_after", "first_after")}))
    same = {n: F.when(F.col(f"_{n}.host") == F.col("host"), F.col(f"_{n}.lines")) for n in ("before", "after")}
    return found.withColumns(same).select(*pages.columns, "before", "after")


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    Blocks are joined by a line break; ``text`` is empty where nothing is left, as
    for a null page. Pages of a host with the same blocks count as one, which is
    compared with the pages before and after it in the order of paths. A page that
    no other page of its host differs from keeps all its blocks. Other columns of
    ``pages`` are ignored.

    Pages are compared by hashes of their blocks. Their texts are cut out again at
    the end, so that no text has to be stored or moved in between.
    """

    @F.pandas_udf("texts array<string>, kinds array<int>")
    def cut(pages: pd.Series) -> pd.DataFrame:
        found = [page_blocks(p) for p in pages]
        return pd.DataFrame({"texts": [[t for t, _ in f] for f in found], "kinds": [[k for _, k in f] for f in found]})

    @F.pandas_udf("array<int>")
    def judged(lines: pd.Series, kinds: pd.Series, before: pd.Series, after: pd.Series) -> pd.Series:
        return pd.Series([furniture(list(mine), k, [list(x) for x in near if x is not None])
                          for mine, k, *near in zip(lines, kinds, before, after)], dtype=object)

    address = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(address, HOST_AND_PATH, i) for i in (1, 2))
    blocks = pages.select("page_id", "url", F.lower(host).alias("host"), path.alias("path"), cut(F.col("html")).alias("b"))
    blocks = blocks.select("page_id", "url", "host", "path", "b.texts", "b.kinds").withColumn("key", F.xxhash64("texts", "kinds"))
    hashed = blocks.where(F.size("texts") > 0).select("host", "path", "key", F.transform("texts", lambda t: F.xxhash64(t)).alias("lines"), "kinds")
    different = hashed.groupBy("host", "key").agg(F.min("path").alias("path"), *[F.first(c).alias(c) for c in ("lines", "kinds")])
    near = with_neighbours(different).where("before IS NOT NULL OR after IS NOT NULL").where(F.exists("kinds", lambda k: k != STAYS))
    gone = saved(near.select("host", "key", judged("lines", "kinds", "before", "after").alias("gone")).where(F.size("gone") > 0))
    # Few enough to go to every task; otherwise the texts concerned are moved to them.
    gone = F.broadcast(gone) if gone.count() <= SENT_PAGES else gone
    left = F.filter("texts", lambda _, i: ~F.array_contains(F.coalesce("gone", F.array().cast("array<int>")), i))
    return blocks.join(gone, ["host", "key"], "left").select("page_id", "url", F.array_join(left, "\n").alias("text"))
