"""Main text of web pages, without the templates of their sites.

Every block of a page's text gets a hash of its subtree. Spark counts on how many
different pages of a host each hash occurs; blocks that recur on a large share of them are
the site's template and are deleted, inside articles as well. Menus, adverts and the like that differ from page to page
are known by their tags, roles and class names.
"""

from __future__ import annotations

import html as references
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.llm.expressions import free_name
from churnforge.llm.storage import stored, with_package

#: A block on so many different pages of a host, and on this share of them, is part of its template.
TEMPLATE_PAGES, TEMPLATE_SHARE = 10, 0.3

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<[/a-zA-Z][^>]*(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([\w:-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|([\w:-]+)""")
#: Elements whose content isn't markup.
RAW = {name: re.compile(rf"</{name}\b", re.I) for name in ("script", "style", "textarea", "title", "noscript", "iframe", "xmp")}
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Headings, items and cells recur in real text too; they are deleted only with a block around them.
NO_TEMPLATE = INLINE | frozenset("html body head article main h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot caption figcaption summary legend".split())
UNWANTED_TAGS = frozenset("head nav header footer aside form button select menu dialog template svg object canvas".split()) | RAW.keys()
UNWANTED_ROLES = frozenset("navigation banner contentinfo complementary search form alert dialog menu menubar".split())
UNWANTED_NAMES = frozenset(
    "ad ads adbox advert adverts advertisement sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices notification popup modal overlay newsletter subscribe signup paywall"
    " sidebar menu nav navbar navigation breadcrumb breadcrumbs pagination pager footer header masthead comment comments disqus replies reply related recommended share sharing social widget toolbar skip".split()
)


class Element:
    __slots__ = ("tag", "parent", "unwanted", "digest", "holds_main", "place")

    def __init__(self, tag: str, parent: Element | None, unwanted: bool):
        self.tag, self.parent, self.unwanted = tag, parent, unwanted
        self.digest, self.holds_main = xxhash.xxh64_intdigest(tag), False
        self.place = parent.place if parent else ""  # the kind of main element around it


def _unwanted(tag: str, attributes: str) -> tuple[bool, str]:
    """Whether an element is no part of the text, and its role."""
    if tag in UNWANTED_TAGS:
        return True, ""
    if not attributes or tag in ("html", "body"):
        return False, ""
    found = {(m[1] or m[5]).lower(): references.unescape(m[2] or m[3] or m[4] or "").lower() for m in ATTRIBUTE.finditer(attributes)}
    role = found.get("role", "")
    hidden = "hidden" in found or re.search(r"display\s*:\s*none", found.get("style", ""))
    names = re.split(r"[\s_-]+", f"{found.get('class', '')} {found.get('id', '')}")
    return bool(hidden or role in UNWANTED_ROLES or tag not in ("article", "main") and not UNWANTED_NAMES.isdisjoint(names)), role


def read_page(page: str) -> tuple[list[Element], list[tuple[str, Element]]]:
    """Elements in page order, and pieces of text with the element that each lies in.
    Tags that are never closed end with the element around them."""
    top = Element("", None, False)
    elements, pieces, now, at = [], [], top, 0

    def text(piece: str) -> None:
        if piece:
            pieces.append((piece, now))
            if not piece.isspace():
                now.digest = now.digest * 31 + xxhash.xxh64_intdigest(" ".join(piece.split())) & 0xFFFFFFFFFFFFFFFF

    def close(to: Element) -> Element:
        """End elements up to and with one; each hands its digest on to the one around it."""
        element = now
        while True:
            element.parent.digest = element.parent.digest * 31 + element.digest & 0xFFFFFFFFFFFFFFFF
            if element is to:
                return element.parent
            element = element.parent

    while m := TAG.search(page, at):
        text(references.unescape(page[at : m.start()]))
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag not in INLINE:
            pieces.append((" ", now))
        if m[1]:
            open_one = now
            while open_one is not top and open_one.tag != tag:
                open_one = open_one.parent
            if open_one is not top:
                now = close(open_one)
            continue
        if tag in VOID:
            continue
        if tag not in INLINE:  # a new block ends a paragraph, an item ends the one before it
            open_one = now
            while open_one.tag in INLINE:
                open_one = open_one.parent
            if open_one.tag == "p" or open_one.tag == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
                now = close(open_one)
        unwanted, role = _unwanted(tag, m[3])
        now = Element(tag, now, now.unwanted or unwanted)
        elements.append(now)
        if not now.unwanted and (tag in ("article", "main") or role == "main"):
            now.place = "article" if "article" in (tag, now.place) else "main"
            above = now.parent
            while above and not above.holds_main:
                above.holds_main = True
                above = above.parent
        if tag in RAW:
            end = RAW[tag].search(page, at)
            at = end.start() if end else len(page)
    text(references.unescape(page[at:]))
    if now is not top:
        close(next(e for e in elements if e.parent is top and _inside(now, e)))
    return elements, pieces


def _inside(element: Element | None, outer: Element) -> bool:
    while element and element is not outer:
        element = element.parent
    return element is outer


def _place(elements: list[Element]) -> str:
    """The kind of main element that holds the page's text, if any."""
    places = {e.place for e in elements if not e.unwanted}
    return "article" if "article" in places else "main" if "main" in places else ""


def _text(elements: list[Element], pieces: list[tuple[str, Element]], wanted: str) -> str:
    return " ".join("".join(piece for piece, e in pieces if not e.unwanted and (not wanted or e.place == wanted)).split())


def _may_recur(e: Element) -> bool:
    return e.tag not in NO_TEMPLATE and not e.holds_main


def text_blocks(page: str) -> tuple[int, set[int]]:
    """A digest of the page's text, and those of the blocks in it that a site's template may consist of."""
    elements, pieces = read_page(page)
    wanted = _place(elements)
    blocks = {e.digest - (1 << 63) for e in elements if not e.unwanted and (not wanted or e.place == wanted) and _may_recur(e)}
    return xxhash.xxh64_intdigest(_text(elements, pieces, wanted)) - (1 << 63), blocks


def main_text(page: str, template: frozenset[int] = frozenset()) -> str:
    elements, pieces = read_page(page)
    wanted = _place(elements)
    for e in elements if template else ():  # parents come first
        e.unwanted = e.unwanted or e.parent.unwanted or _may_recur(e) and e.digest - (1 << 63) in template
    return _text(elements, pieces, wanted)


def extract_text(df: DataFrame, page: str = "html", url: str = "url") -> DataFrame:
    """Add main_text, the main text of each row's whole page: "" if there is none, or for a null page.

    Pages with the same text count once towards a template. Pages without a host, or with a null
    url, share one. A column named main_text is replaced; all others stay, and so does every row.
    """
    df = with_package(df).drop("main_text")
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url).cast("string"), r"^[a-zA-Z][\w+.-]*://(?:[^/?#]*@)?([^/?#:]*)", 1)), F.lit(""))
    whole = F.coalesce(F.col(page).cast("string"), F.lit(""))
    key = F.xxhash64(host, whole)

    def list_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each block, and one without a block for the page itself."""
        for batch in batches:
            found = [(h, k, body, d) for h, k, p in zip(*(c.to_pylist() for c in batch.columns)) for body, blocks in [text_blocks(p)] for d in (None, *blocks)]
            columns = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.int64()))], names=["page_host", "page_key", "body", "subtree"])

    found = df.select(host.alias("page_host"), key.alias("page_key"), whole.alias("page")).mapInArrow(list_blocks, "page_host string, page_key long, body long, subtree long")
    found = stored(found.distinct(), "subtrees")
    counts = found.select("page_host", "subtree", "body").distinct().groupBy("page_host", "subtree").agg(F.count("*").alias("pages")).where(F.col("pages") >= TEMPLATE_PAGES)
    hosts = counts.where("subtree is null").select("page_host", F.col("pages").alias("all_pages"))
    common = counts.where("subtree is not null").join(hosts, "page_host").where(F.col("pages") >= TEMPLATE_SHARE * F.col("all_pages")).select("page_host", "subtree")
    template = found.join(common, ["page_host", "subtree"], "left_semi").groupBy("page_key").agg(F.collect_set("subtree").alias("page_template"))
    # Once the templates are stored, their size is known: if they are small, no page is shuffled, else each once.
    template = stored(template, "templates")
    source = df.select(F.struct("*").alias("row"), key.alias("page_key")).join(template, "page_key", "left")
    own = [F.col("row")[c].alias(c) for c in df.columns]
    source = source.select(*own, F.coalesce(F.col("row")[page].cast("string"), F.lit("")).alias(free_name(df, "page")), F.col("page_template").alias(free_name(df, "page_template")))
    schema = df.withColumn("main_text", F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.columns[:-2]
            texts = [main_text(p, frozenset(t or ())) for p, t in zip(*(c.to_pylist() for c in batch.columns[-2:]))]
            yield pa.RecordBatch.from_arrays([*own, pa.array(texts, pa.string())], names=schema.names)

    return source.mapInArrow(run, schema)
