"""Main text of web pages, without the parts that a site repeats on many of them.

Every element of a page is hashed with all that it holds.  Spark counts on how many
different pages of a host each hash occurs, and elements that recur on a good share of them
are the site's template.  They are deleted, as are those whose tag or class names a menu, form, advert
and the like.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.operators.lineage import cut

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
PROSE = INLINE | set("p h1 h2 h3 h4 h5 h6 blockquote pre li dd dt td th tr tbody".split())
MAIN = {"article", "main"}
UNWANTED = set("head script style noscript template nav footer aside form iframe button select textarea svg object dialog menu".split())
UNWANTED_NAMES = set("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer header masthead menu nav navbar navigation newsletter notice notices popup promo related share
    sharing sidebar social sponsor sponsored subscribe widget""".split())
#: Words that say nothing on their own.  Within an article a name is unwanted if it has no others:
#: "related-posts" is, "related-work" is not.
FILLERS = set("""area article articles bar block box button buttons container content form group icons inner item items
    link links list outer post posts row section signup slot text top unit wrap wrapper""".split())
#: What is named so may hold articles that are not the page's own.
OTHERS = {"comment", "comments", "disqus", "related"}


class Element:
    __slots__ = ("tag", "parent", "items", "names", "unwanted", "in_main", "digest", "size", "has_main", "gone")

    def __init__(self, tag: str, parent: Element | None, names: str = ""):
        self.tag, self.parent, self.items = tag, parent, []
        self.in_main = parent is not None and (parent.in_main or parent.tag in MAIN)
        self.names = set()
        for name in names.lower().split():
            words = set(re.split(r"[^a-z]+", name)) - {""}
            if not self.in_main or words <= UNWANTED_NAMES | FILLERS:
                self.names |= words & UNWANTED_NAMES
        if tag in MAIN or tag in ("html", "body"):
            self.names = set()
        elif self.in_main:
            self.names.discard("header")  # an article's own holds its title
        self.unwanted = bool(self.names) or self.unwanted_tag()
        self.digest, self.size, self.has_main, self.gone = b"", 0, tag in MAIN, False

    def unwanted_tag(self) -> bool:
        return self.tag in UNWANTED or self.tag == "header" and not self.in_main


class Page(HTMLParser):
    """The elements of a page, each before those within it; odd markup is closed where it must end."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.at = Element("", None)
        self.elements = [self.at]
        self.open: Counter[str] = Counter()
        self.feed(html)
        self.close()
        self._digest()
        self._keep_articles()
        for element in self.elements[1:]:
            element.gone = element.unwanted or element.parent.gone

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.at.items.append(" ")
        if tag in VOID:
            return
        if tag not in INLINE:
            self._end_paragraph()
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        element = Element(tag, self.at, names)
        self.at.items.append(element)
        self.elements.append(element)
        self.open[tag] += 1
        self.at = element

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def _end_paragraph(self):
        element = self.at
        while self.open["p"] and element.tag in INLINE:
            element = element.parent
        if element.tag == "p":
            self.handle_endtag("p")

    def handle_endtag(self, tag):
        if self.open[tag]:  # else nothing to close, however deep the page is
            closed = ""
            while closed != tag:
                closed = self.at.tag
                self.open[closed] -= 1
                self.at = self.at.parent

    def handle_data(self, data):
        self.at.items.append(data)

    def _digest(self):
        for element in reversed(self.elements):
            own = blake2b(element.tag.encode(), digest_size=8)
            for item in element.items:
                if isinstance(item, str):
                    text = "".join(item.split())
                    element.size += len(text)
                    own.update(text.encode("utf-8", "replace"))
                else:
                    element.size += item.size
                    element.has_main |= item.has_main
                    own.update(item.digest)
            element.digest = own.digest()

    def _keep_articles(self):
        """What holds an article is not unwanted by name, but for comments and the like beside the largest one.

        A form around the article, or around most of a page without one, is no form to fill in.
        """
        element = max((e for e in self.elements if e.tag in MAIN), key=lambda e: (e.tag == "article", e.size), default=None)
        around = set()
        while element is not None:
            around.add(element)
            element = element.parent
        for e in self.elements:
            if e.names and e.has_main and (e in around or e.names.isdisjoint(OTHERS)):
                e.unwanted = e.unwanted_tag()
            if e.tag == "form" and (e in around or not around and 2 * e.size > self.elements[0].size):
                e.unwanted = bool(e.names)

    def candidates(self) -> list[int]:
        """Hashes of the elements that may belong to the site's template.

        What goes anyway is left out.  Those around the article do not, nor does its running text or the bulk of it.  A page
        without an article is one as a whole, but a menu may be up to half of it.
        """
        whole = max((e.size for e in self.elements if e.tag in MAIN), default=self.elements[0].size)
        bulk = whole / 3 if self.elements[0].has_main else whole / 2
        return [int.from_bytes(e.digest, "big", signed=True) for e in self.elements[1:]
                if e.size and not e.gone and not e.has_main and e.tag not in ("html", "body")
                and not (self._in_article(e) and (e.tag in PROSE or e.size > bulk))]

    def _in_article(self, element: Element) -> bool:
        return element.in_main or not self.elements[0].has_main

    def content(self) -> int:
        """A hash of the article, by which copies of a page count as one."""
        main = next((e for e in self.elements if e.tag in MAIN and not e.unwanted), self.elements[0])
        return int.from_bytes(main.digest, "big", signed=True)

    def text(self, template: set[int]) -> str:
        top = [e for e in self.elements if e.tag in MAIN and not e.in_main and not e.gone]
        out: list[str] = []
        todo: list = list(reversed(top or self.elements[:1]))
        recurring = set(template) & set(self.candidates()) if template else set()
        while todo:
            item = todo.pop()
            if isinstance(item, str):
                out.append(item)
            elif not item.unwanted and (item.has_main or int.from_bytes(item.digest, "big", signed=True) not in recurring
                                        or self._in_article(item) and item.tag in PROSE):
                edge = [] if item.tag in INLINE else [" "]
                todo += edge + item.items[::-1] + edge
        return " ".join("".join(out).split())


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for key, host, html in zip(*(c.to_pylist() for c in batch.columns)):
            page = Page(html)
            content = page.content()
            rows += [(key, host, x, content) for x in {None, *page.candidates()}]  # None counts the page itself
        columns = zip(*rows) if rows else [[]] * 4
        types = [batch.schema.field(0).type, pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         names=["key", "host", "element", "content"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        html, template = batch.column("html").to_pylist(), batch.column("template").to_pylist()
        texts = [Page(h or "").text(set(t or ())) for h, t in zip(html, template)]
        yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("url"), pa.array(texts, pa.string())],
                                         names=["key", "url", "text"])


def extract(pages: DataFrame, *, key: str = "page_id", url: str = "url", html: str = "html",
            min_pages: int = 5, min_share: float = 0.2) -> DataFrame:
    """``key, url, text, n_chars`` of every page: its article, or all that is left if none is marked.

    Elements on at least ``min_pages`` pages of a host with different articles, and on at least
    ``min_share`` of all such pages, are its template.  White space becomes one space.  A null or
    empty page has an empty text.  Pages with a null key, or without a host in the address, are
    cleaned by tags and classes only.  Rows that share a key share a template.
    """
    rows = pages.select(F.col(f"`{key}`").alias("key"), F.col(f"`{url}`").alias("url"), F.col(f"`{html}`").alias("html"))
    key_type = pages.schema[key].dataType.simpleString()
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    placed = rows.select("key", host.alias("host"), "html").filter("key IS NOT NULL AND html IS NOT NULL AND host <> ''")
    found = cut(placed.mapInArrow(_subtrees, f"key {key_type}, host string, element bigint, content bigint"))
    counts = (found.groupBy("host", "element", "content").agg(F.lit(1).alias("_one")).groupBy("host", "element")
              .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_pages))
    hosts = counts.filter("element IS NULL").select("host", F.col("n").alias("pages"))
    shared = (counts.filter("element IS NOT NULL").join(hosts, "host")
              .filter(F.col("n") >= min_share * F.col("pages")).select("host", "element"))
    template = found.select("key", "host", "element").join(shared, ["host", "element"]).groupBy("key").agg(
        F.collect_set("element").alias("template"))
    texts = rows.join(template, "key", "left").mapInArrow(_texts, f"key {key_type}, url string, text string")
    return texts.select(F.col("key").alias(key), F.col("url").alias(url), "text",
                        F.char_length("text").cast("bigint").alias("n_chars"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page of ``pages``."""
    return extract(spark.read.parquet(f"{data_dir}/pages.parquet"))
