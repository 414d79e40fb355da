"""Main text of web pages by wrapper induction over pages of the same host."""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, shared_folder, shuffles_removed

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea)\b[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z][^>]*>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements that begin a new block of text; all others are part of a line.
_BLOCKS = frozenset("""html head title body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption
    thead tbody tfoot tr td th blockquote pre figure figcaption address details summary nav header footer aside form
    fieldset legend menu dialog hr br""".split())
_EMPTY = frozenset(("br", "hr"))
# Elements within a line whose content is no text of the page, each with what finds its next start or end tag.
_HIDDEN = {tag: re.compile(rf"<(/?){tag}\b", re.I) for tag in ("noscript", "template", "svg", "select", "button", "iframe")}
# A start tag that ends an open element of these kinds.
_ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"},
         "th": {"td", "th", "p"}}
_ASIDE = frozenset("head title nav footer aside form menu dialog fieldset legend".split())
_ASIDE_WORDS = (r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|nav\w*|menu|breadcrumbs?|footer|"
                r"sidebar|widget|related|recommended|share|social|comments?|replies|respond|disqus|login|signup|subscribe|newsletter|"
                r"search|complementary|contentinfo")


def _names_of(words: str) -> re.Pattern:
    """Finds a whole name that consists of ``words`` alone, such as cookie-notice but not has-sidebar."""
    return re.compile(rf"(?:^|\s)(?:{words})(?:[_-]+(?:{words}))*(?:$|\s)", re.I)


_ASIDE_NAMES = _names_of(_ASIDE_WORDS + "|header|masthead")
# Inside an article a header holds its headline.
_ASIDE_NAMES_IN_MAIN = _names_of(_ASIDE_WORDS)
_MAIN = ("article", "main")
# Their names tell of the page as a whole.
_WHOLE = frozenset(("html", "body", *_MAIN))
_DEEPEST = 100
# Pages that hardly share a text by chance when nearly all of a host's pages have it.
_SHARED_PAGES = 10

Tree = tuple  # (label, children)


class _Node:
    __slots__ = ("label", "tag", "children", "slot", "aside", "main")

    def __init__(self, label: str, tag: str, parent: _Node | None, slot: int):
        self.label, self.tag, self.children, self.slot = label, tag, [], slot
        self.main = tag in _MAIN or parent is not None and parent.main
        names = _ASIDE_NAMES_IN_MAIN if self.main else _ASIDE_NAMES
        beside = (tag in _ASIDE or tag == "header" and not self.main
                  or tag not in _WHOLE and bool(names.search(label.partition(" ")[2])))
        self.aside = beside or parent is not None and parent.aside

    def tree(self) -> Tree:
        return self.label, tuple(child.tree() for child in self.children)


def parse(page: str) -> tuple[Tree, list[tuple[int, bool, str]]]:
    """The page's tree of block elements and its blocks of text (slot, main, text).

    Like siblings in a row are one node, so that a list or an article has the
    same tree whatever its length; a slot is a node's place in that tree.
    Text beside the content (menus, forms, adverts and the like) is left out.
    A button or another hidden element hides nothing if the next one begins
    before it is closed, and no more than the rest of the block it began in.
    """
    root = _Node("", "", None, 0)
    stack, line, blocks, at, slots = [root], [], [], 0, 1
    hidden, outside = "", 0  # the hidden element that is open, and the blocks that were open before it

    def end_block() -> None:
        if line:
            text = " ".join(html.unescape("".join(line)).split())
            line.clear()
            if text and not stack[-1].aside:
                blocks.append((stack[-1].slot, stack[-1].main, text))

    for match in _MARKUP.finditer(page):
        if match.start() > at and not hidden:
            line.append(page[at:match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if tag in _HIDDEN:
            if match[2] and tag == hidden:
                del stack[outside:]
                hidden = ""
            elif not match[2] and not hidden and not match[4].endswith("/"):
                edge = _HIDDEN[tag].search(page, at)
                if edge and edge[1]:
                    hidden, outside = tag, len(stack)
            continue
        if tag not in _BLOCKS:
            continue
        if hidden:
            if not match[2]:
                if tag not in _EMPTY:
                    stack.append(_Node(tag, tag, stack[-1], stack[-1].slot))
                continue
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth == 0 or depth >= outside:  # a block within the hidden element
                del stack[depth or len(stack):]
                continue
            del stack[outside:]
            hidden = ""
        end_block()
        if tag in _EMPTY:
            continue
        if match[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            del stack[depth or len(stack):]
            continue
        while stack[-1].tag in _ENDS.get(tag, ("p",)):
            stack.pop()
        names = " ".join("".join(found) for found in _NAMES.findall(match[4])) if match[4] else ""
        label, parent = f"{tag} {names}".rstrip(), stack[-1]
        if len(stack) > _DEEPEST:  # still told apart from what lies beside the content, but not a slot of its own
            stack.append(_Node(label, tag, parent, parent.slot))
            continue
        if not parent.children or parent.children[-1].label != label:
            parent.children.append(_Node(label, tag, parent, slots))
            slots += 1
        stack.append(parent.children[-1])
    if hidden:
        del stack[outside:]
    else:
        line.append(page[at:])
    end_block()
    return root.tree(), blocks


def _numbered(tree: Tree, first: int = 0) -> tuple:
    """(label, children, slot, next free slot) with slots in page order."""
    free, children = first + 1, []
    for child in tree[1]:
        children.append(_numbered(child, free))
        free = children[-1][3]
    return tree[0], children, first, free


def _match(a: tuple, b: tuple) -> tuple[int, list]:
    """Simple tree matching: the most nodes that two trees with equal roots
    share in the same order, as (number, linked list of slot pairs)."""
    if a[0] != b[0]:
        return 0, []
    row = [(0, [])] * (len(b[1]) + 1)
    for left in a[1]:
        above, row = row, [(0, [])]
        for j, right in enumerate(b[1]):
            count, pairs = _match(left, right)
            both = above[j][0] + count, [above[j][1], pairs]
            row.append(max(above[j + 1], row[j], both, key=lambda found: found[0]))
    return row[-1][0] + 1, [(a[2], b[2]), row[-1][1]]


def align(tree: Tree, reference: Tree) -> list[int]:
    """For each slot of ``tree`` the slot of ``reference`` that it matches, or -1."""
    numbered = _numbered(tree)
    slots, open_ = [-1] * numbered[3], [_match(numbered, _numbered(reference))[1]]
    while open_:
        item = open_.pop()
        if isinstance(item, tuple):
            slots[item[0]] = item[1]
        else:
            open_.extend(item)
    return slots


def _parse_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for page_id, url, page in batch.itertuples(index=False):
            tree, blocks = parse(page or "")
            if any(main for _, main, _ in blocks):
                blocks = [block for block in blocks if block[1]]
            rows.append((page_id, url, json.dumps(tree), [slot for slot, _, _ in blocks], [text for _, _, text in blocks]))
        yield pd.DataFrame(rows, columns=["page_id", "url", "tree", "slots", "texts"])


def _align_trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [align(json.loads(tree), json.loads(reference)) for tree, reference in zip(batch["tree"], batch["reference"])]
        yield batch[["host", "shape"]].assign(places=found)


def page_copies(parsed: DataFrame) -> DataFrame:
    """Rows whose blocks are those of an earlier row of the host: they don't tell a template from an article."""
    page = ["host", "shape", "content"]
    repeated = parsed.groupBy(page).agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1")
    return parsed.select("row", *page).join(repeated, page).where("row > first").select("row")


def template_texts(parsed: DataFrame, constant_share: float, least_pages: int) -> DataFrame:
    """(host, shape, constant): hashes of the blocks that belong to a host's
    template, for each shape of its pages.

    The trees of a host are aligned with its most frequent one. A text that
    fills the same slot on ``constant_share`` of the host's pages, and on
    ``least_pages`` at least, is constant, and a slot that holds nothing else is
    template. Among other text it is template only if _SHARED_PAGES pages have
    it, as two articles may well share a sentence. Pages are counted before they
    are shuffled, so the size of a host doesn't matter."""
    shapes = parsed.groupBy("host", "shape").agg(F.count("*").alias("pages"), F.min("tree").alias("tree"))
    hosts = shapes.groupBy("host").agg(F.sum("pages").alias("host_pages"), F.max_by("tree", F.struct("pages", "shape")).alias("reference"))
    hosts = hosts.where(F.col("host_pages") >= least_pages)
    places = (shapes.join(hosts, "host").select("host", "shape", "tree", "reference")
              .mapInPandas(_align_trees, "host string, shape long, places array<int>"))
    block = F.explode(F.array_distinct(F.transform(F.arrays_zip("slots", "texts"), lambda b: F.struct(
        b["slots"].alias("slot"), F.xxhash64(b["texts"]).alias("text"))))).alias("block")
    counted = parsed.select("host", "shape", block).groupBy("host", "shape", "block").agg(F.count("*").alias("n"))
    placed = counted.join(places, ["host", "shape"]).select("host", "shape", "block", "n", F.get("places", F.col("block.slot")).alias("place"))
    texts = (placed.groupBy("host", "place", F.col("block.text").alias("text")).agg(F.sum("n").alias("n")).join(hosts, "host")
             .withColumn("fixed", (F.col("n") >= constant_share * F.col("host_pages")) & (F.col("n") >= least_pages)))
    varying = texts.groupBy("host", "place").agg(F.sum(F.when(F.col("fixed"), 0).otherwise(F.col("n"))).alias("others"))
    often = (texts.where("fixed").join(varying, ["host", "place"])
             .where((F.col("others") <= (1 - constant_share) * F.col("host_pages")) | (F.col("n") >= _SHARED_PAGES)).select("host", "place", "text"))
    return (placed.withColumn("text", F.col("block.text")).join(often, ["host", "place", "text"])
            .groupBy("host", "shape").agg(F.collect_set(F.xxhash64("block.slot", "text")).alias("constant")))


def main_text(pages: DataFrame, constant_share: float = 0.9, least_pages: int = 2) -> DataFrame:
    """One row (page_id, url, text) for each row of ``pages`` (page_id, url, html).

    ``text`` holds the blocks of the article, or of the whole page if it marks
    none, one to a line and with single spaces, without what lies beside the
    content and without the template of the page's host (see template_texts),
    which is induced from ``least_pages`` differing pages on.
    Null and empty pages have an empty text; pages without a url form one
    host. Repeated rows are kept, and other columns are ignored.
    """
    spark = pages.sparkSession
    parsed_at, template_at = shared_folder(spark, "parsed-pages"), shared_folder(spark, "page-templates")
    # Ids travel as text, since pandas would round large ones beside a null.
    parsed = pages.select(F.col("page_id").cast("string"), "url", "html").mapInPandas(
        _parse_pages, "page_id string, url string, tree string, slots array<int>, texts array<string>").withColumn(
        "page_id", F.col("page_id").cast("long"))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@]*@)?([^/:?#]*)", 1))
    parsed.withColumns({"host": host, "shape": F.xxhash64("tree"), "content": F.xxhash64("slots", "texts"),
                        "row": F.monotonically_increasing_id()}).write.parquet(parsed_at)
    parsed = spark.read.parquet(parsed_at)
    # Both are stored, so that Spark knows their size before it chooses the join.
    copies_at = shared_folder(spark, "page-copies")
    with shuffles_removed(spark):
        page_copies(parsed).write.parquet(copies_at)
        differing = parsed.join(spark.read.parquet(copies_at), "row", "left_anti")
        template_texts(differing, constant_share, least_pages).write.parquet(template_at)
    blocks = F.filter(F.arrays_zip("slots", "texts"), lambda b: ~F.coalesce(
        F.array_contains("constant", F.xxhash64(b["slots"], F.xxhash64(b["texts"]))), F.lit(False)))
    return (parsed.select("page_id", "url", "host", "shape", "slots", "texts")
            .join(spark.read.parquet(template_at), ["host", "shape"], "left")
            .select("page_id", "url", F.array_join(F.transform(blocks, lambda b: b["texts"]), "\n").alias("text")))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every row of the pages table."""
    return main_text(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
