"""Main text of web pages, by wrappers that are induced from the pages of each host.

Pages of a host come from one template. The most common element tree of the host is its
reference, and every page's tree is aligned with it by simple tree matching. A place of
the reference whose text is the same on most pages belongs to the template; a place
whose text varies holds content. Elements that say what they are (navigation, footers,
adverts, forms, comments and the like) are left out on every page, so a page whose host
has no others is still read sensibly. A class or id can also speak of what an element holds
("has-sidebar"), so an element with most of the page's own text stays.

Copies of a page are no sign of a template: pages count as different when their texts,
taken together, differ.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leavewise.operators.storage import written

#: A text is template when at least this many different pages of a host have it in one place,
SAME_PAGES = 5
#: and at least this share of all its different pages.
SAME_SHARE = 0.6
#: Articles are teasers if the rest of the page has this many times their text.
TEASER = 2
#: Elements nested deeper than this are aligned as part of the one above them.
DEPTH = 60

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
#: Elements that never hold main text.
LEFT_OUT = set("aside button datalist dialog footer form head iframe menu nav noscript object select svg template".split())
#: Words in a class or id that say the same of an element, unless it has most of the text.
LEFT_OUT_NAMES = set(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
    footer gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related
    replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
#: Words that go with them in names of page furniture ("related-posts"). In an article, a name with any other
#: word ("related-work", "share-price") is about the article.
FURNITURE = set(
    """area articles bar block box btn button buttons col column container content count footer group icon icons inline inner item items
    left link links list main module outer overlay panel posts right row section slot stories thread top bottom unit wrap wrapper""".split()
)
LEFT_OUT_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
ARTICLE = {"article", "main"}
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title|textarea|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>|<[!?/][^>]*>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


@dataclass
class Node:
    """An element that structures the page."""

    tag: str
    label: str
    left_out: bool
    in_article: bool
    depth: int
    #: The elements around it, and itself, that a class or id would leave out, outermost first.
    named: tuple[object, ...] = ()
    children: list[Node] = field(default_factory=list)
    number: int = 0


@dataclass
class Block:
    """A stretch of text between two structuring tags."""

    node: Node
    text: str


def element(tag: str, attributes: str, parent: Node) -> Node:
    """A new element under ``parent``, with what its names say about it."""
    names = {k.lower(): (a or b or c).lower() for k, a, b, c in ATTRIBUTE.findall(attributes)} if attributes else {}
    called = [set(re.findall(r"[a-z]+", name)) for name in f"{names.get('class', '')} {names.get('id', '')}".split()] if names else []
    own = tag in LEFT_OUT or names.get("role") in LEFT_OUT_ROLES
    if tag == "header" and not parent.in_article:
        own = True
    named = parent.named
    if tag in ARTICLE | {"body", "html"}:
        own = False
    elif any(words & LEFT_OUT_NAMES and (not parent.in_article or words <= LEFT_OUT_NAMES | FURNITURE) for words in called):
        named = (*named, object())
    label = f"{tag}.{names['class']}" if names.get("class") else tag
    if tag == "main":
        return Node(tag, label, False, True, parent.depth + 1)
    return Node(tag, label, parent.left_out or own, parent.in_article or tag in ARTICLE, parent.depth + 1, named)


def parse(page: str) -> tuple[Node, list[Block]]:
    """The page's element tree and its blocks of text in order, white space inside them as single spaces."""
    root = Node("", "", False, False, 0)
    stack, blocks, parts = [root], [], []

    def close_block() -> None:
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            blocks.append(Block(stack[-1], text))
        parts.clear()

    at = 0
    for token in TOKEN.finditer(page):
        parts.append(page[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in VOID:
            parts.append(" " if tag in ("br", "hr") else "")
            continue
        if token["end"]:
            if tag in INLINE and not any(n.tag == tag for n in stack[-3:]):
                continue
            close_block()
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    break
            continue
        node = element(tag, token["rest"], stack[-1])
        if tag in INLINE and (node.left_out, node.named) == (stack[-1].left_out, stack[-1].named):
            continue
        close_block()
        if stack[-1].tag == "p" and tag not in INLINE or stack[-1].tag == tag and tag in ("li", "dt", "dd", "tr", "td", "th", "option"):
            stack.pop()
            node = element(tag, token["rest"], stack[-1])
        (stack[-1] if stack[-1].depth < DEPTH else stack[DEPTH - 1]).children.append(node)
        if not token["rest"].endswith("/") or tag not in ("svg", "path"):
            stack.append(node)
    parts.append(page[at:])
    close_block()
    return root, blocks


def without_named(blocks: list[Block]) -> list[Block]:
    """Leave out elements by their class or id, but none that has most of the text while no article is outside it."""
    for level in range(max((len(b.node.named) for b in blocks), default=0)):
        sizes: dict[object, int] = {}
        for b in blocks:
            own = b.node.named[level] if len(b.node.named) > level else None
            sizes[own] = sizes.get(own, 0) + len(b.text)
        article = any(b.node.in_article and len(b.node.named) <= level for b in blocks)
        stay = {own for own, size in sizes.items() if own is None or not article and 2 * size > sum(sizes.values())}
        blocks = [b for b in blocks if len(b.node.named) <= level or b.node.named[level] in stay]
    return blocks


def main_part(blocks: list[Block]) -> list[Block]:
    """The text of the page's articles. Where far more text stands outside them, they are teasers, and that text is it."""
    inside = [b for b in blocks if b.node.in_article]
    size = sum(len(b.text) for b in inside)
    if sum(len(b.text) for b in blocks) > (1 + TEASER) * size:
        return [b for b in blocks if not b.node.in_article]
    return inside


def skeleton(root: Node) -> str:
    """The tree of labels as JSON. Siblings with equal trees count once, and nodes are numbered as they appear in it."""
    shapes: dict[int, int] = {}

    def shape(node: Node) -> int:
        below = dict.fromkeys(shape(child) for child in node.children)
        shapes[id(node)] = found = hash((node.label, *below))
        return found

    known: dict[tuple[int, int], int] = {}

    def fold(node: Node, parent: int, out: list) -> None:
        key = parent, shapes[id(node)]
        tree = [node.label, []]
        if key not in known:
            known[key] = len(known)
            out.append(tree)
        node.number = known[key]
        for child in node.children:
            fold(child, node.number, tree[1])

    shape(root)
    whole: list = []
    fold(root, -1, whole)
    return json.dumps(whole[0], ensure_ascii=False, separators=(",", ":"))


@lru_cache(maxsize=10_000)
def alignment(page: str, reference: str) -> dict[int, int]:
    """Simple tree matching of two skeletons: the reference's node number for each matched node of the page."""

    def numbered(tree: list, counter: Iterator[int]) -> tuple:
        own = next(counter)
        return own, tree[0], [numbered(child, counter) for child in tree[1]]

    def match(a: tuple, b: tuple) -> tuple[int, tuple]:
        if a[1] != b[1]:
            return 0, ()
        # The best order-preserving assignment of children to children. Each state points back to those it is made of.
        rows = [(0, ())] * (len(b[2]) + 1)
        for x in a[2]:
            last, rows = rows, [(0, ())]
            for k, y in enumerate(b[2]):
                best = max(last[k + 1], rows[k], key=lambda r: r[0])
                if x[1] == y[1]:
                    size, pairs = match(x, y)
                    if last[k][0] + size > best[0]:
                        best = last[k][0] + size, (last[k][1], pairs)
                rows.append(best)
        return rows[-1][0] + 1, ((a[0], b[0]), rows[-1][1])

    found, open_ = {}, [match(*(numbered(json.loads(t), iter(range(1 << 30))) for t in (page, reference)))[1]]
    while open_:
        state = open_.pop()
        if state and isinstance(state[0], int):
            found[state[0]] = state[1]
        else:
            open_ += state
    return found


def place_hash(place: int, text: str) -> int:
    """One number for a text in a place of the reference."""
    return xxhash.xxh3_64_intdigest(text, place) - (1 << 63)


def _skeletons(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [skeleton(parse(page or "")[0]) for page in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(found, pa.string())], ["host", "reference"])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's texts by place, with a hash of them all."""
    for batch in batches:
        hosts, wholes, places = [], [], []
        for host, page, reference in zip(*(batch.column(c).to_pylist() for c in ("host", "html", "reference")), strict=True):
            root, blocks = parse(page or "")
            blocks = [b for b in blocks if not b.node.left_out]
            if not blocks:
                continue
            matched = alignment(skeleton(root), reference)
            whole = place_hash(0, "\n".join(b.text for b in blocks))
            own = {place_hash(matched[b.node.number], b.text) for b in blocks if b.node.number in matched}
            hosts += [host] * len(own)
            wholes += [whole] * len(own)
            places += own
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(wholes, pa.int64()), pa.array(places, pa.int64())], ["host", "whole", "place"])


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """For each ``host`` its ``reference`` tree and ``template``, the texts by place that most of its pages share."""
    common = pages.mapInArrow(_skeletons, "host string, reference string").groupBy("host", "reference").count()
    reference = written(common.groupBy("host").agg(F.max_by("reference", F.struct("count", "reference")).alias("reference")), "references")
    places = written(pages.join(reference, "host").select("host", "html", "reference").mapInArrow(_places, "host string, whole bigint, place bigint"), "places")
    different = places.groupBy("host").agg(F.count_distinct("whole").alias("pages"))
    same = places.groupBy("host", "place").agg(F.count_distinct("whole").alias("same")).where(F.col("same") >= SAME_PAGES)
    same = same.join(different, "host").where(F.col("same") >= SAME_SHARE * F.col("pages"))
    # At most 1 / SAME_SHARE texts of one place can be on so many pages.
    template = same.groupBy("host").agg(F.collect_list("place").alias("template"))
    return reference.join(template, "host", "left")


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """The main text of each page: ``key``, ``url`` and ``text``.

    Character references are decoded, white space in a block becomes one space, and blocks are
    joined in page order by one space. A null or empty page has an empty text. Pages whose url is
    null or names no host form one host. Other columns are left out.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    pages = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host.alias("host"), F.col(page).alias("html"))
    wrappers = written(induce_wrappers(pages), "wrappers")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for own, reference, template in zip(*(batch.column(c).to_pylist() for c in ("html", "reference", "template")), strict=True):
                root, blocks = parse(own or "")
                blocks = [b for b in blocks if not b.node.left_out]
                if template:
                    matched, fixed = alignment(skeleton(root), reference), set(template)
                    blocks = [b for b in blocks if place_hash(matched.get(b.node.number, len(matched) + 1), b.text) not in fixed]
                blocks = without_named(blocks)
                if any(b.node.in_article for b in blocks):
                    blocks = main_part(blocks)
                texts.append(" ".join(b.text for b in blocks))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("url"), pa.array(texts, pa.string())], ["key", "url", "text"])

    found = pages.join(wrappers, "host", "left").select("key", "url", "html", "reference", "template")
    kind = pages.schema["key"].dataType.simpleString()
    return found.mapInArrow(extract, f"key {kind}, url string, text string").withColumnRenamed("key", key)
