"""Main text of web pages, with a template deduced per site.

Elements are told apart by their path of tag, class and id names. Paths that occur equally often on every page of a
site (they share an occurrence vector) form an equivalence class; classes that span at least half of the site's pages
and hold several paths are its template. Slots of the template whose text is the same on all pages, or consists of
links, are boilerplate. Elements whose name says what they are (navigation, footers, forms, adverts, comments ...) are
boilerplate on every site, and where a page marks its article, the text is taken from there as it is.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.arrays import pieces
from ratecraft.llm.urls import host_and_path
from ratecraft.sources.tables import materialize, read_table

TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>?|[!?/][^>]*>?)""", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noembed noframes xmp".split())  # hold no markup
ARTICLE = frozenset(["article", "main"])
# Elements that never hold the article, and words in class and id names that say so.
ASIDE = frozenset("aside audio button canvas dialog footer form head iframe menu nav noscript object select svg template video".split())
ASIDE_WORDS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                        "footer menu modal nav navbar navigation newsletter notice popup promo related share sidebar social "
                        "sponsored subscribe widget".split())
ITEMS = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"},
         "option": {"select"}}


@lru_cache(100_000)
def _labelled(name: str, attributes: str) -> tuple[str, bool]:
    """(tag with its class and id names, digits left out; whether a name marks it as boilerplate)."""
    names = " ".join(x.strip("\"'") for x in NAMES.findall(attributes)).lower()
    words = re.split(r"[^a-z]+", names)
    return f"{name}.{re.sub(r'[0-9]+', '', names)}", bool(ASIDE_WORDS.intersection(words))


def read_page(html: str) -> tuple[dict[int, int], list[tuple[int, bool, int, str]]]:
    """({path: number of elements}, [(path, boilerplate by name, characters in links, text)] for each block of text)."""
    stack: list[tuple[str, int, bool, bool]] = [("", 0, False, False)]  # name, path, boilerplate, within the article
    counts: dict[int, int] = {}
    blocks, held, links, link = [], [], 0, False

    def end_block():
        nonlocal links
        text = " ".join("".join(held).split())
        if text:
            _, path, aside, article = stack[-1]
            blocks.append((path, aside, links, text, article))
        held.clear()
        links = 0

    at = 0
    while at < len(html):
        tag = TAG.search(html, at)
        text = html[at : tag.start() if tag else len(html)]
        if text:
            text = unescape(text) if "&" in text else text
            held.append(text)
            links += len(text) * link
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            if name == "a":
                link = False
            elif name not in INLINE or any(x[0] == name for x in stack[1:]):
                end_block()
                open_at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), None)
                if open_at:
                    del stack[open_at:]
            continue
        if name in RAW:
            close = re.compile(f"</{name}", re.I).search(html, at)
            at = close.start() if close else len(html)
            continue
        label, marked = _labelled(name, tag[3])
        if name in INLINE and not (marked and name not in EMPTY):
            if name == "br":
                held.append(" ")
            link = link or name == "a"
            continue
        end_block()
        link = False
        if name in EMPTY:
            continue
        if stack[-1][0] == "p":  # a paragraph ends where the next block begins
            stack.pop()
        if name in ITEMS:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in ITEMS[name]:
                    break
                if stack[i][0] == name or {stack[i][0], name} in ({"dt", "dd"}, {"td", "th"}):
                    del stack[i:]
                    break
        _, parent, aside, article = stack[-1]
        aside = aside or marked or name in ASIDE or (name == "header" and not article)
        path = xxhash.xxh3_64_intdigest(label.encode(), parent) >> 1
        counts[path] = counts.get(path, 0) + 1
        stack.append((name, path, aside, article or (name in ARTICLE and not aside)))
    end_block()
    marked = any(article and not aside for _, _, aside, _, article in blocks)
    # Path 0 belongs to no template: what an article holds is never boilerplate.
    return counts, [(0 if marked else path, aside or (marked and not article), n, text) for path, aside, n, text, article in blocks]


def _rows(kind: str):
    """``slots``: a row per page and path; ``blocks``: a row per page with its blocks."""
    def run(batches):
        for batch in batches:
            for part in pieces(batch, "html", 4 << 20):
                read = [read_page(h or "") for h in part.column("html").to_pylist()]
                if kind == "blocks":
                    made = [[{"path": p, "text": t} for p, aside, _, t in blocks if not aside] for _, blocks in read]
                    blocks = pa.array(made, pa.list_(pa.struct([("path", pa.int64()), ("text", pa.string())])))
                    yield pa.RecordBatch.from_arrays([part.column(c) for c in ("page_id", "url", "host")] + [blocks],
                                                     names=["page_id", "url", "host", "blocks"])
                    continue
                rows = []
                for page, host, (counts, blocks) in zip(*(part.column(c).to_pylist() for c in ("page_key", "host")), read, strict=True):
                    own: dict[int, list] = {}
                    for path, aside, links, text in blocks:
                        if not aside:
                            own.setdefault(path, []).append((links, text))
                    rows.append((host, 0, xxhash.xxh3_64_intdigest(b"", page & (1 << 63) - 1) >> 1, None, None, None))
                    for path, n in counts.items():
                        texts = own.get(path, [])
                        said = xxhash.xxh3_64_intdigest("\n".join(t for _, t in texts).encode()) >> 1 if texts else None
                        rows.append((host, path, xxhash.xxh3_64_intdigest(str(n).encode(), page & (1 << 63) - 1) >> 1, said,
                                     sum(len(t) for _, t in texts), sum(n for n, _ in texts)))
                columns = zip(*rows, strict=True) if rows else [[]] * 6
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, [pa.string()] + [pa.int64()] * 5, strict=True)],
                    names=["host", "path", "vector", "said", "chars", "links"])
    return run


def site_templates(pages: DataFrame) -> DataFrame:
    """(host, boilerplate paths) of sites with three pages or more whose template has such slots.

    A template's paths occur on half of the pages at least, so a site has at most twice as many as a page.
    """
    slots = pages.select("host", F.xxhash64("page_id", "url").alias("page_key"), "html").mapInArrow(
        _rows("slots"), "host string, path bigint, vector bigint, said bigint, chars bigint, links bigint")
    paths = slots.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("pages"), F.expr("bit_xor(vector)").alias("vector"), F.min("said").alias("a"),
        F.max("said").alias("b"), F.sum("chars").alias("chars"), F.sum("links").alias("links"))
    paths = materialize(paths, pages.sparkSession, "page_paths")
    sites = paths.where("path = 0").select("host", F.col("pages").alias("site_pages")).where("site_pages >= 3")
    classes = paths.where("path != 0").groupBy("host", "vector").agg(
        F.count(F.lit(1)).alias("members"), F.max("pages").alias("pages"))
    template = classes.join(sites, "host").where("members > 1 AND 2 * pages >= site_pages").select("host", "vector")
    boilerplate = paths.where("path != 0 AND chars > 0 AND (a = b OR 2 * links > chars) AND pages >= 3")
    return boilerplate.join(template, ["host", "vector"]).groupBy("host").agg(F.collect_list("path").alias("boilerplate"))


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every page (page_id, url, html).

    Character references are decoded, white space within a block becomes one space, blocks are joined by line breaks.
    A page without html or without main text gets an empty text. A url without a host belongs to the site ``''``.
    """
    pages = pages.select("page_id", "url", "html", host_and_path(F.col("url"))[0].alias("host"))
    # Written first, so that Spark knows its size when it chooses how to join.
    templates = materialize(site_templates(pages), pages.sparkSession, "site_templates")
    kind = pages.schema["page_id"].dataType.simpleString()
    blocks = pages.mapInArrow(
        _rows("blocks"), f"page_id {kind}, url string, host string, blocks array<struct<path: bigint, text: string>>")
    kept = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("boilerplate", b["path"]), F.lit(False)))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n")
    return blocks.join(templates, "host", "left").select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the whole pages table."""
    return extract_text(read_table(spark, data_dir, "pages"))
