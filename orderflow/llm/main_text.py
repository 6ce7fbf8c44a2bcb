"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block elements. The first pass decides what it
can: blocks in menus, footers, forms, adverts and the like are boilerplate; long
blocks with enough stop words and few links are text. Where a page marks its
article, everything outside it is boilerplate. In the second pass, blocks left
undecided (mostly short ones) take the label of the nearest decided block of the
same part of the page. Without any, they count as text.

Null, empty and text-free pages give an empty text. Pages are cut whole, and
repeated rows are extracted one by one.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from orderflow.llm.batches import map_batches, read_table

#: From so many words on, a block is decided by its words.
LONG_BLOCK = 12
STOP_WORD_DENSITY = 0.15
LINK_DENSITY = 0.4

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a about all an and are as at be but by can for from had has have he her his i if in is it its more no not of on one
or our she so than that the their there they this to up was we were what when which who will with would you
als am auch auf aus bei bis das dass dem den der des die durch ein eine einem einen einer es für hat ich im ist
man mit nach nicht noch nur oder sich sie sind über um und von vor war wenn werden wie wird zu zum zur
au aux avec ce cette ces comme dans de du elle en est et il ils je la le les leur lui mais ne nous on ou où par pas
plus pour que qui sa se ses son sont sur un une vous à été
al como con del el ella era esta este ha hay las lo los más me mi muy no nos o para pero por se ser si sin sobre su
sus también todo una uno y ya
""".split())

BLOCK_TAGS = frozenset("""
address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre search section summary table
tbody td tfoot th thead tr ul
""".split())
#: Elements that are kept on the stack of open ones, so that a part of the page ends with its element.
HOLDERS = BLOCK_TAGS - {"p", "hr", "h1", "h2", "h3", "h4", "h5", "h6", "option", "html", "body"} | {"button", "label"}
BOILERPLATE_TAGS = frozenset("aside button dialog footer form head menu nav search".split())
ARTICLE_TAGS = frozenset(("article", "main"))
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?"
    r"|disqus|footer|login|menu|modal|nav|navbar|navigation|newsletter|notice|overlay|pager|pagination|popup|promo"
    r"|promotion|recommended|related|replies|responses|search|share|sharing|sidebar|signup|skip|social|sponsor(?:ed)?"
    r"|subscribe|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"""\shidden(?=[\s=>/])|\baria-hidden\s*=\s*["']?true|\bdisplay\s*:\s*none""", re.IGNORECASE)
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|iframe|object|svg|math|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|<[!?/][^>]*>|<[a-z/][^>]*>", re.IGNORECASE | re.DOTALL)


@dataclass
class Part:
    """A part of a page: an article, a piece of boilerplate, or what is around them."""

    kind: str  # "article", "boilerplate" or "page"
    wrapper: int | None = None  # where its tag begins, if only a name or a form speaks for boilerplate


@dataclass
class Block:
    """The text between two block borders."""

    part: Part
    pieces: list[str] = field(default_factory=list)
    link_chars: int = 0
    text: str = ""
    keep: bool | None = None


def cut_blocks(page: str, plain: frozenset[int] = frozenset()) -> list[Block]:
    """The page's blocks that have text, in page order."""
    part = Part("page")
    open_elements: list[tuple[str, Part]] = []
    blocks, block, links, at = [], Block(part), 0, 0

    def add(text: str) -> None:
        if text:
            block.pieces.append(text)
            if links:
                block.link_chars += len(text)

    for mark in MARKUP.finditer(page):
        add(page[at:mark.start()])
        at = mark.end()
        name = (mark[3] or "").lower()
        if name == "br":
            add(" ")
        elif name == "a":
            links = 0 if mark[2] else 1
        elif name in BLOCK_TAGS or name in HOLDERS:
            if name in HOLDERS:
                part = _close(open_elements, name, part) if mark[2] else _open(open_elements, name, mark[4], part, mark.start(), plain)
            blocks.append(block)
            block, links = Block(part), 0
    add(page[at:])
    blocks.append(block)
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.pieces)).split())
    return [block for block in blocks if block.text]


def _open(open_elements: list[tuple[str, Part]], name: str, attributes: str, part: Part, at: int,
          plain: frozenset[int]) -> Part:
    """The part that an element begins or goes on with; the part before it is kept for its end."""
    open_elements.append((name, part))
    if part.kind == "boilerplate":
        return part
    if at in plain:
        return Part("article") if name in ARTICLE_TAGS and part.kind == "page" else part
    names = " ".join(a or b or c for a, b, c in NAMES.findall(attributes)) if attributes else ""
    page_header = part.kind == "page" and (name == "header" or re.search(r"(?:^|\s)(?:site-|page-)?header\b", names, re.I))
    hidden = attributes and HIDDEN.search(attributes + ">")
    if name in BOILERPLATE_TAGS or page_header or names and BOILERPLATE_NAMES.search(names) or hidden:
        certain = hidden or page_header or name in BOILERPLATE_TAGS - {"form"}
        return Part("boilerplate", None if certain else at)
    if name in ARTICLE_TAGS and part.kind == "page":
        return Part("article")
    return part


def _close(open_elements: list[tuple[str, Part]], name: str, part: Part) -> Part:
    """The part that goes on after an end tag; end tags of elements that aren't open count for nothing."""
    for place in range(len(open_elements) - 1, -1, -1):
        if open_elements[place][0] == name:
            part = open_elements[place][1]
            del open_elements[place:]
            break
    return part


def decide(blocks: list[Block]) -> None:
    """Set ``keep`` of every block by the two passes."""
    has_article = any(block.part.kind == "article" for block in blocks)
    for block in blocks:
        words = block.text.split(" ")
        if block.part.kind == "boilerplate" or has_article and block.part.kind == "page":
            block.keep = False
        elif len(words) >= LONG_BLOCK:
            density = sum(word.strip(".,;:!?").lower() in STOP_WORDS for word in words) / len(words)
            if block.link_chars > LINK_DENSITY * len(block.text):
                block.keep = None if block.part.kind == "article" else False
            elif density >= STOP_WORD_DENSITY:
                block.keep = True
        elif block.part.kind == "page" and block.link_chars > LINK_DENSITY * len(block.text):
            block.keep = False
    nearest: dict[int, tuple[int, bool]] = {}  # distance, and whether it is boilerplate
    for places in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last: dict[int, int] = {}
        for place in places:
            part = id(blocks[place].part)
            if blocks[place].keep is not None:
                last[part] = place
            elif part in last:
                found = abs(place - last[part]), not blocks[last[part]].keep
                nearest[place] = min(found, nearest.get(place, found))
    for place, block in enumerate(blocks):
        if block.keep is None:
            block.keep = not nearest[place][1] if place in nearest else True


def extract(page: str | None) -> str:
    """The page's main text: its text blocks, joined by empty lines.

    Themes also give names like "sidebar-wrap" to elements around the whole page,
    and some pages are one large form. Where nothing else is left of a page, the
    first such element with prose in it counts as a plain one.
    """
    plain: frozenset[int] = frozenset()
    while True:
        blocks = cut_blocks(page or "", plain)
        decide(blocks)
        kept = [block.text for block in blocks if block.keep]
        wrappers = [] if kept else [block.part.wrapper for block in blocks
                                    if block.part.wrapper is not None and _is_prose(block)]
        if not wrappers:
            return "\n\n".join(kept)
        plain |= {wrappers[0]}


def _is_prose(block: Block) -> bool:
    """Whether a block is long, with the usual share of stop words and few links."""
    words = block.text.split(" ")
    return (len(words) >= LONG_BLOCK and block.link_chars <= LINK_DENSITY * len(block.text)
            and sum(word.strip(".,;:!?").lower() in STOP_WORDS for word in words) >= STOP_WORD_DENSITY * len(words))


def extract_column(pages: DataFrame, *, page: str = "html", to: str = "text") -> DataFrame:
    """The pages with their main text in place of their markup."""
    names = [name for name in pages.columns if name not in (page, to)]
    schema = ", ".join([*(f"`{name}` {pages.schema[name].dataType.simpleString()}" for name in names), f"`{to}` string"])

    def extracted(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [extract(value) for value in batch.column(page).to_pylist()]
        return pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), pa.array(texts, pa.string())],
                                          [*names, to])

    return map_batches(pages, extracted, schema)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Page id, address, main text and its length for every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_column(pages).selectExpr("page_id", "url", "text", "cast(char_length(text) as long) as n_chars")
