"""Main text of web pages, found where the pages of a host agree that it is.

Each page says which of its containers holds most of its prose. A host's pages
vote with the path of that container, its tags and classes from the root with
numbers left open, and every page is then read again at the paths that won. So
a page with little text of its own is read where its neighbours have theirs.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.arrow import map_batches
from eventide.session import run_folder

#: Elements that never hold main text.
SKIPPED = set(
    "head title script style noscript template iframe object svg math canvas audio video form input textarea select "
    "option button nav menu aside footer dialog".split()
)
#: Words in classes and ids of elements that aren't main text, with or without a plural s.
CLUTTER = set(
    "ad advert advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar navigation breadcrumb "
    "header footer masthead topbar toolbar comment disqus cookie consent notice popup modal overlay newsletter subscribe signup "
    "login share sharing social related recommended recommendation widget skip".split()
)
#: Elements without content or end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand in lines of their own.
BLOCKS = set(
    "html body main article section header footer nav aside div p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd blockquote pre figure "
    "figcaption address details summary fieldset table caption tr hr center".split()
)
#: Elements that can hold a page's main text.
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "center"}
#: Share of a page's prose that its best container has at least, and that an article or main element needs.
MOST, NAMED = 0.8, 0.4
#: A host's path counts with at least this share of its pages, so there are at most ten.
SUPPORT = 0.1


def is_clutter(tag: str, names: list[str], in_article: bool) -> bool:
    """Whether an element's tag, classes or id say that it isn't main text."""
    if tag in ("html", "body", "main"):
        return False
    if tag in SKIPPED or tag == "header" and not in_article:
        return True
    for name in names:
        words = [name] if tag == "article" else re.split("[^a-z]+", name)
        if words[0] not in ("has", "no", "with", "is", "not"):
            if any(w in CLUTTER or w[:-1] in CLUTTER and w[-1] == "s" for w in words if w and not (w == "header" and in_article)):
                return True
    return False


class Page(HTMLParser):
    """The text of a page outside of clutter, and which part of it each container holds.

    ``runs`` has the text in page order, with None where a block starts or ends.
    ``found`` has each container's path, tag, and first and last run. End tags may
    be missing or left over.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.runs: list[str | None] = []
        self.prose = [0]  # characters outside of links, up to each run
        self.found: list[list] = []
        #: Open elements: tag, whether in clutter, in a link, in an article, path, place in ``found``,
        #: and how deep the paragraph and the list item lie that a new one ends.
        self.open: list[tuple] = [("", False, False, False, "", None, 0, 0)]
        self.depth: dict[str, int] = {}
        last = html.rfind("<")  # a page may be cut off within a tag
        self.feed(html[:last] if last >= 0 and ">" not in html[last:] and html[last + 1 : last + 2].strip(" \n\t0123456789=") else html)
        self.close()
        self.close_from(1)

    def add(self, text: str | None, prose: int = 0) -> None:
        self.runs.append(text)
        self.prose.append(self.prose[-1] + prose)

    def close_from(self, place: int) -> None:
        """Close all elements from this place of the open ones on."""
        while len(self.open) > place:
            tag, clutter, *_, found, _, _ = self.open.pop()
            self.depth[tag] -= 1
            if tag in BLOCKS and not clutter:
                self.add(None)
            if found is not None:
                self.found[found][3] = len(self.runs)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS and self.open[-1][6]:
            self.close_from(self.open[-1][6])
        if tag == "li" and self.open[-1][7]:
            self.close_from(self.open[-1][7])
        _, clutter, link, article, path, _, paragraph, item = self.open[-1]
        if tag in BLOCKS and not clutter or tag in ("br", "td", "th"):
            self.add(None if tag in BLOCKS else " ")
        if tag in VOID:
            return
        place, found = len(self.open), None
        if not clutter:
            given = {k: v.lower() for k, v in attrs if v and k in ("class", "id")}
            names = given.get("class", "").split()
            clutter = is_clutter(tag, [*names, *filter(None, [given.get("id")])], article)
            if not clutter and tag in CONTAINERS:
                path = f"{path}>{'.'.join([tag, *(re.sub('[0-9]+', '#', n) for n in names)])}"
                found = len(self.found)
                self.found.append([path, tag, len(self.runs), None])
        if tag == "p":
            paragraph = place
        if tag in ("li", "ul", "ol"):
            item = place if tag == "li" else 0
        self.open.append((tag, clutter, link or tag == "a", article or tag == "article", path, found, paragraph, item))
        self.depth[tag] = self.depth.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if self.depth.get(tag):
            place = len(self.open) - 1
            while self.open[place][0] != tag:
                place -= 1
            self.close_from(place)

    def handle_data(self, data: str) -> None:
        _, clutter, link, *_ = self.open[-1]
        if not clutter:
            self.add(data, 0 if link else len(data) - data.count(" "))

    def best(self) -> str:
        """Path of the container with the main text: an article if it has enough prose, else the innermost with most of it."""
        total = self.prose[-1]
        shares = [((self.prose[b] - self.prose[a]) / total if total else 0, path, tag) for path, tag, a, b in self.found]
        for wanted in ("article", "main"):
            share, path = max(((s, p) for s, p, tag in shares if tag == wanted), key=lambda x: x[0], default=(0, ""))
            if share >= NAMED:
                return path
        return next((p for s, p, _ in reversed(shares) if s >= MOST), "")

    def text(self, path: str) -> str:
        """The blocks of all containers with this path, a line each; of the whole page if the path is empty."""
        parts, done = [], 0
        for start, end in [(a, b) for p, _, a, b in self.found if p == path] if path else [(0, len(self.runs))]:
            if start >= done:  # else it lies in the one before
                parts += [None, *self.runs[start:end]]
                done = end
        lines, block = [], []
        for run in [*parts, None]:
            if run is not None:
                block.append(run)
            elif block:
                lines.append(" ".join("".join(block).split()))
                block = []
        return "\n".join(filter(None, lines))


def main_text(html: str | None, paths: list[str] | None = None) -> str:
    """A page's text at the first of the paths where it has any, else in its own best container."""
    page = Page(html or "")
    here = {path for path, *_ in page.found}
    for path in paths or []:
        if path in here and (text := page.text(path)):
            return text
    return page.text(page.best())


def host_paths(pages: DataFrame) -> DataFrame:
    """The paths where the pages of each host have their main text, most votes first: host, paths."""

    def start():
        return lambda batch: {"host": batch["host"].to_pylist(), "path": [Page(h or "").best() for h in batch["html"].to_pylist()]}

    votes = map_batches(pages.where("host IS NOT NULL").select("host", "html"), start, {"host": "string", "path": "string"})
    counts = votes.where("path <> ''").groupBy("host", "path").agg(F.count("*").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("host"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("n"), "path")))
    return counts.withColumn("share", share).where(F.col("share") >= SUPPORT).groupBy("host").agg(ranked["path"].alias("paths"))


def extract_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url and text.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments are left out. White space within a block becomes
    one space; blocks are joined by line breaks. Pages without a host in their url
    are read at their own best container. A null or empty page has an empty text,
    repeated rows give repeated results, and an empty table gives no rows.

    The hosts' paths are stored first, so that Spark sees how small they are:
    below its broadcast limit the pages themselves aren't shuffled.
    """
    host = F.lower(F.try_parse_url("url", F.lit("HOST")))
    rows = pages.select("page_id", "url", "html", host.alias("host"))
    folder = run_folder(spark, "host-paths")
    host_paths(rows).write.parquet(folder)
    known = rows.join(spark.read.parquet(folder), "host", "left").select("page_id", "url", "html", "paths")

    def start():
        def run(batch: dict) -> dict:
            texts = [main_text(h, p) for h, p in zip(batch["html"].to_pylist(), batch["paths"].to_pylist())]
            return {"page_id": batch["page_id"].to_pylist(), "url": batch["url"].to_pylist(), "text": texts}

        return run

    return map_batches(known, start, {"page_id": "bigint", "url": "string", "text": "string"})
