"""Main text of web pages, with a style tree merged from all pages of a site.

Every page is parsed once into blocks of text. A block knows its branch: the
elements above it by tag, without ids and classes, which templates often number
or name after the page's topic. The pages of a host are merged by branch, and every text of a
branch is judged by the share of the site's pages that repeat it there, which
does not depend on the size of the site. Equal pages count once. A slogan or
notice that most pages repeat is removed from each page. A repeated section
heading stays where text of the page's own follows it in the same element.

Repetition cannot tell an advert that changes with every page from an article,
so elements that are never main text by their meaning (navigation, footers,
forms, scripts and the like, or a class that says so) are dropped while parsing.
Where a page marks an article or main part, all of that counts and only that.

Defined results: null and empty pages give an empty text; a page that only
repeats what others say keeps it; a null url belongs to a site of its own;
repeated rows are extracted separately; an empty table gives no rows.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.llm.rows import whole_row, with_row
from playstats.llm.storage import stored

TEMPLATE_SHARE = 0.5  # of a site's pages; what more of them repeat is the template's
LEAST_PAGES = 5  # fewer may be an article and the lists that show it too

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?][^>]*>""", re.DOTALL
)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_RAW = frozenset("script style textarea title noscript iframe template xmp".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead"
    " tr ul".split()
)
_NEVER_MAIN = frozenset(
    "head script style textarea title noscript iframe template xmp nav footer aside form menu button select dialog"
    " svg object canvas".split()
)
# Whole names of classes and roles: a part of a name may just as well speak of the layout or the topic.
_NEVER_MAIN_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies"
    " disqus footer menu nav navbar navigation newsletter notice popup promo related share sharing sidebar social"
    " sponsor sponsored subscribe widget"
    " ad-banner ad-container ad-slot ad-unit ad-wrapper adsbygoogle comment-form comment-list comment-respond"
    " comments-area comments-section commentlist cookie-banner cookie-bar cookie-consent cookie-notice main-menu"
    " main-nav main-navigation nav-links nav-menu newsletter-signup page-footer post-navigation related-articles"
    " related-posts share-buttons sidebar-left sidebar-right site-footer site-navigation social-icons social-links"
    " social-media social-share widget-area".split()
)
_NEVER_MAIN_IDS = frozenset(("comments",))  # other ids are anchors, named after the topic of their section
_ANY_NAME = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())  # hold main text whatever they are called
_MAIN = frozenset(("article", "main"))
_SECTION_HEADINGS = {"h2": 2, "h3": 3, "h4": 4, "h5": 5, "h6": 6}  # an h1 that most pages share is the site's name
# An opening tag on the left also closes an open element on the right.
_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}


class Block(NamedTuple):
    branch: str
    text: str
    main: bool  # below a marked article or main part
    level: int  # of a heading, else 0
    parent: int  # a heading's parent element


def _parsed(page: str) -> tuple[list[Block], list[int]]:
    """All blocks that are not dropped, and how many of the following ones each heads."""
    blocks: list[Block] = []
    ends: dict[int, int] = {}  # number of blocks when an element ended
    texts: list[str] = []
    stack: list[tuple[str, str, bool, bool, int]] = [("", "", False, False, 0)]  # tag, branch, dropped, main, start

    def end_block() -> None:
        _, branch, dropped, main, _ = stack[-1]
        text = "" if dropped else " ".join(html.unescape("".join(texts)).split())
        if text:
            # Inline elements don't tell branches apart.
            heading = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] in _BLOCKS), 0)
            level = 1 if stack[heading][0] == "h1" else _SECTION_HEADINGS.get(stack[heading][0], 0)
            blocks.append(Block(branch, text, main, level, stack[heading - 1][4] if level else 0))
        texts.clear()

    def close(tag: str, stop: frozenset[str] = frozenset()) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] == tag:
                if any(entry[0] in _BLOCKS for entry in stack[depth:]):
                    end_block()
                ends.update((entry[4], len(blocks)) for entry in stack[depth:])
                del stack[depth:]
                return
            if stack[depth][0] in stop:
                return

    at = 0
    while found := _TOKEN.search(page, at):
        if not stack[-1][2]:
            texts.append(page[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            close(tag)
            continue
        if tag in _BLOCKS:
            if tag not in _MAIN:
                close("p", _BLOCKS - {"p"})
            for other in _CLOSES.get(tag, ()):
                close(other, frozenset(("ul", "ol", "dl", "table")))
            end_block()
        elif tag == "br":
            texts.append(" ")
        if tag in _VOID or found[3].endswith("/") and tag not in _BLOCKS:
            continue
        if tag in _RAW:
            end = re.compile(f"</{tag}", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
        _, branch, dropped, main, _ = stack[-1]
        named = {(kind.lower() == "id", name) for kind, *value in _NAMES.findall(found[3]) for name in "".join(value).lower().split()}
        never = tag in _NEVER_MAIN or tag == "header" and not main or tag not in _ANY_NAME and any(
            name in (_NEVER_MAIN_IDS if is_id else _NEVER_MAIN_NAMES) for is_id, name in named
        )
        if tag in _BLOCKS:
            branch = f"{branch}/{tag}"
        stack.append((tag, branch, dropped or never, main or tag in _MAIN or any(name == "main" for _, name in named), found.start()))
    if not stack[-1][2]:
        texts.append(page[at:])
    end_block()
    headed = []
    for k, block in enumerate(blocks):
        end = k + 1
        if block.level > 1:
            while end < ends.get(block.parent, len(blocks)) and not 0 < blocks[end].level <= block.level:
                end += 1
        headed.append(end - k - 1)
    return blocks, headed


def page_blocks(page: str) -> list[tuple[str, str]]:
    """The blocks of text of a page that may be main text, each with its branch."""
    blocks, _ = _parsed(page)
    marked = any(block.main for block in blocks)
    return [(block.branch, block.text) for block in blocks if block.main or not marked]


def _key(block: Block) -> int:
    """A hash of the text and its branch."""
    return int.from_bytes(blake2b(f"{block.branch}\n{block.text}".encode(), digest_size=8).digest(), "big", signed=True)


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("text", pa.string()), ("headed", pa.int32())])
    for batch in batches:
        pages, keys, marks = [], [], []
        for page in batch.column("html").to_pylist():
            blocks, headed = _parsed(page or "")
            marks.append(any(block.main for block in blocks))
            keys.append([_key(block) for block in blocks])
            pages.append([
                {"text": block.text, "headed": n} for block, n in zip(blocks, headed, strict=True) if block.main or not marks[-1]
            ])
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("site"), pa.array(marks, pa.bool_()), pa.array(keys, pa.list_(pa.int64())), pa.array(pages, pa.list_(kind))],
            ["row", "site", "marked", "keys", "blocks"],
        )


def template_texts(parsed: DataFrame) -> DataFrame:
    """``site, template``: the keys of what most of a site's different pages repeat.

    A page of average length bounds their number, however large the site is.
    """
    pages = parsed.select("site", "keys").distinct()
    sizes = pages.groupBy("site").agg(F.count("*").alias("n_pages"))
    texts = pages.select("site", F.explode(F.array_distinct("keys")).alias("key")).groupBy("site", "key").agg(F.count("*").alias("n"))
    return (
        texts.where(F.col("n") >= LEAST_PAGES).join(sizes, "site").where(F.col("n") > TEMPLATE_SHARE * F.col("n_pages"))
        .groupBy("site").agg(F.collect_set("key").alias("template"))
    )


def main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``main_text``: one line per block of main text, in page order."""
    rows = pages.select(
        whole_row(pages, without=("html", "main_text")),
        F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]+://([^/?#]*)", 1)).alias("site"),
        "html",
    )
    columns = "site string, marked boolean, keys array<bigint>, blocks array<struct<text: string, headed: int>>"
    parsed = stored(rows.mapInArrow(_parse, with_row(columns, rows)))
    # A block stays if it, or one that it heads, is not the template's.
    kept = F.expr(
        "filter(blocks, (b, i) -> marked or template is null"
        " or exists(slice(keys, i + 1, b.headed + 1), key -> not array_contains(template, key)))"
    )
    return (
        parsed.join(stored(template_texts(parsed)), "site", "left")
        .select("row", "blocks", kept.alias("kept"))
        .select("row.*", F.array_join(F.when(F.size("kept") > 0, F.col("kept.text")).otherwise(F.col("blocks.text")), "\n").alias("main_text"))
    )


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    texts = main_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return texts.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
