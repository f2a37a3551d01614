"""Main text of web pages, without the parts that a site repeats on its pages.

Element subtrees are hashed and Spark counts on how many pages of a host each occurs.  Subtrees that
recur on many pages are the site's template and go, next to everything that its markup names as
navigation, advert, form, comment and the like.  Inside an article paragraphs always stay: a
passage that several articles quote is text, not template.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensor_warehouse.llm.tables import stored
from sensor_warehouse.sources.tables import read_table

#: A subtree is template if it occurs on this many pages of a host and on this share of them.
MIN_PAGES, MIN_SHARE = 5, 0.1

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|math|iframe|object|select)\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_WORD = re.compile(r"[a-z]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tr ul""".split())
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd tr figcaption article main body html".split())
DROPPED = frozenset("head nav aside footer form button dialog menu".split())
#: Names in class, id or role of parts beside the main text.
BESIDE = frozenset("""ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies disclaimer footer masthead menu modal nav navbar navigation newsletter notice
popup promo promotion related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: Words that may stand next to those in one name, as in ``site-footer`` or ``comment-list``.
PLACES = frozenset("""area bar block bottom box button buttons container form global inner item items links list main outer page
post posts primary secondary section site slot top unit wrap wrapper""".split())


@dataclass
class Element:
    tag: str
    start: int
    gone: bool
    beside: bool
    dropped: bool
    main: int
    subtree: int = -1


@dataclass
class Page:
    """Blocks as ``(text, main, subtrees)`` and the hash of each subtree; ``main`` is 2 inside an
    article, 1 inside a main element and 0 elsewhere."""

    blocks: list[tuple[str, int, tuple[int, ...]]] = field(default_factory=list)
    subtrees: list[int] = field(default_factory=list)


def _is_gone(tag: str, attributes: str, main: int) -> bool:
    """Whether an element is template by its tag, or hidden."""
    if tag in DROPPED or tag == "header" and main < 2:
        return True
    return tag not in ("html", "body") and bool(attributes) and bool(_HIDDEN.search(attributes))


def _is_beside(tag: str, attributes: str) -> bool:
    """Whether a whole name of an element, not just a part as in ``has-sidebar``, tells that it is
    beside the main text."""
    if not attributes or tag in ("html", "body", "main", "article"):
        return False
    for name in " ".join("".join(m) for m in _NAMES.findall(attributes)).lower().split():
        parts = set(_WORD.findall(name))
        if not BESIDE.isdisjoint(parts) and parts <= BESIDE | PLACES:
            return True
    return False


def _hash(source: str) -> int:
    """Repeatable 63-bit hash of a subtree's source."""
    import hashlib

    return int.from_bytes(hashlib.blake2b(source.encode("utf-8", "replace"), digest_size=8).digest(), "big") >> 1


def read_page(source: str) -> Page:
    """Split a page into blocks and note the subtrees that hold each."""
    page, opened, parts, at = Page(), [Element("", 0, False, False, False, 0)], [], 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        parts.clear()
        if text:
            page.blocks.append((text, opened[-1].main, tuple(e.subtree for e in opened if e.subtree >= 0)))

    def close(element: Element, end: int) -> None:
        if element.subtree >= 0:
            page.subtrees[element.subtree] = _hash(source[element.start:end])

    for m in _MARKUP.finditer(source):
        if not opened[-1].dropped and m.start() > at:
            parts.append(source[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            close_block()
        elif tag in ("br", "td", "th", "img"):
            parts.append(" ")
        if m["end"]:
            depth = next((i for i in range(len(opened) - 1, 0, -1) if opened[i].tag == tag), 0)
            if depth:
                for element in reversed(opened[depth:]):
                    close(element, m.end())
                del opened[depth:]
        elif tag not in VOID:
            above = opened[-1]
            gone, beside = above.gone or _is_gone(tag, m["attributes"], above.main), _is_beside(tag, m["attributes"])
            main = max(above.main, {"article": 2, "main": 1}.get(tag, 0))
            if tag == "article" and above.beside:  # a comment or teaser, unless the page has no other article
                main = min(above.main, 1)
            dropped = gone or tag not in ("main", "article") and (above.dropped or beside)
            element = Element(tag, m.start(), gone, above.beside or beside, dropped, main)
            if tag in BLOCKS and not element.dropped and tag not in (PROSE if main == 2 else ("html", "body", "main")):
                element.subtree = len(page.subtrees)
                page.subtrees.append(0)
            opened.append(element)
    if not opened[-1].dropped:
        parts.append(source[at:])
    close_block()
    for element in opened:
        close(element, len(source))
    return page


def main_text(page: Page, template: frozenset[int] = frozenset()) -> str:
    """Blocks of the page's articles, else of its main element, else of all of it."""
    inside = max((main for _, main, _ in page.blocks), default=0)
    return "\n".join(text for text, main, subtrees in page.blocks
                     if main == inside and not any(page.subtrees[i] in template for i in subtrees))


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """``host`` and ``template``, the hashes of its recurring subtrees, from ``host`` and ``html``."""

    def subtrees(batches):
        for batch in batches:
            found = [sorted(set(read_page(source).subtrees)) if source else [] for source in batch.column(1).to_pylist()]
            of = np.repeat(np.arange(batch.num_rows), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of)), pa.array([h for f in found for h in f], pa.int64())], ["host", "subtree"])

    size = pages.groupBy(F.col("host").alias("_host")).agg(F.count("*").alias("_pages"))
    counts = pages.select("host", "html").mapInArrow(subtrees, "host string, subtree long").groupBy("host", "subtree").count()
    many = (F.col("count") >= min_pages) & (F.col("count") >= min_share * F.col("_pages"))
    return (counts.where(F.col("count") >= min_pages).join(size, F.col("host") == F.col("_host")).where(many)
            .groupBy("host").agg(F.collect_list("subtree").alias("template")))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; takes ``html`` too and ignores other columns.

    A null or empty page has an empty text.  Pages without a readable host form one site.
    Repeated rows give repeated results.  A host's template list is short, as each entry stands on
    a tenth of its pages, so pages meet it by a join on the host.
    """
    hosts = F.coalesce(F.lower(F.regexp_extract("url", r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    read = pages.select("page_id", "url", hosts.alias("host"), "html")
    templates = stored(site_templates(read), "templates").withColumnRenamed("host", "_host")

    def extract(batches):
        for batch in batches:
            texts = [main_text(read_page(source), frozenset(template or ())) if source else ""
                     for source, template in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return (read.join(templates, F.col("host") == F.col("_host"), "left")
            .select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html", "template")
            .mapInArrow(extract, "page_id long, url string, text string"))


def page_texts(spark, tables: str) -> DataFrame:
    """Main text of every page of a table folder and its length."""
    return extract_main_text(read_table(spark, tables, "pages")).withColumn("n_chars", F.length("text").cast("long"))
