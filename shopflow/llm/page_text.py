"""The main text of web pages, with a template (wrapper) learned for every site.

Pages of a site are aligned with a few of its own pages by simple tree
matching. What is the same on nearly all pages aligned at a place belongs to the
site's template and goes. What varies is content, unless its element says
that it is a menu, an advert, a form, reader comments or the like.
"""

from __future__ import annotations

import html as markup
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import or_
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.frames import free_name, stored

#: A site's template is learned from at least so many pages, and holds what so large a share of them has in common.
LEAST_PAGES, LEAST_SHARE = 10, 0.9
#: So many pages of a site serve as references. A template text that 90 % of the pages have is on one of three but for 0.1 %.
REFERENCES = 3
BROADCAST_BYTES = 64 << 20
DEEPEST = 100  # elements nested further count as part of the one at this depth

INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup "
                   "time tt u var".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LEFT_OUT = frozenset("aside audio button canvas datalist dialog fieldset footer form iframe label legend map menu nav noscript object "
                     "option select svg template title video".split())
#: Words of a class, id or role that mark an element as something other than the article.
LEFT_OUT_WORDS = frozenset("ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs consent cookie cookies footer header "
                           "login menu modal nav navbar navigation newsletter notice notices pagination popup promo related search share "
                           "sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
COMMENT_WORDS = frozenset("comment comments disqus replies reply respond".split())
#: Elements whose end tag may be missing, with the start tags that end them; a paragraph ends at any block.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr", "tbody", "tfoot"},
            "th": {"td", "th", "tr", "tbody", "tfoot"}, "option": {"option"}, "thead": {"tbody", "tfoot"}, "tbody": {"tbody", "tfoot"}}

_TOKEN = re.compile(
    r"<!--(?:.*?-->|.*)|<(?P<raw>script|style|textarea|xmp)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>"""
    r"|<[!?/][^>]*>|<[!?/a-z][^<>]*\Z|(?P<text>[^<]+|<)", re.I | re.S)
_NAMES = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none""", re.I)

Tree = tuple  # (label, children): like siblings in a row are one node


class Block(NamedTuple):
    """One block of text, with the number of its node in preorder."""

    node: int
    text: str
    in_article: bool
    is_link: bool

    def digest(self) -> int:
        return xxhash.xxh3_64_intdigest(self.text) - (1 << 63)


class _Node:
    __slots__ = ("label", "children", "at", "number")

    def __init__(self, label: str) -> None:
        self.label, self.children, self.at, self.number = label, [], -1, 0

    def child(self, label: str) -> _Node:
        """The current child if it has this label, one further on that an earlier like element left, or a new one."""
        for i in range(max(0, self.at), len(self.children)):
            if self.children[i].label == label:
                self.at = i
                self.children[i].at = -1
                return self.children[i]
        self.children.append(_Node(label))
        self.at = len(self.children) - 1
        return self.children[-1]

    def freeze(self, numbers: Iterator[int]) -> Tree:
        self.number = next(numbers)
        return self.label, tuple([c.freeze(numbers) for c in self.children])


class _Element(NamedTuple):
    tag: str
    node: _Node
    left_out: int  # 1: by a name, which an article inside overrides; 2: in any case
    in_article: bool
    in_link: bool


def _open(tag: str, attributes: str, parent: _Element, depth: int) -> _Element:
    names = {k.lower(): v.strip("\"'").lower() for k, v in _NAMES.findall(attributes)} if attributes else {}
    words = set(re.split(r"[^a-z0-9]+", " ".join(names.values()))) if names else set()
    article = tag in ("article", "main") or names.get("role") == "main" or names.get("itemprop") == "articlebody"
    left_out = parent.left_out
    if tag in LEFT_OUT or (tag == "header" and not parent.in_article) or words & COMMENT_WORDS or (attributes and _HIDDEN.search(attributes)):
        left_out = 2
    elif article:
        left_out = 0 if left_out == 1 else left_out
    elif words & LEFT_OUT_WORDS and tag not in ("html", "body"):
        left_out = max(left_out, 1)
    inline = tag in INLINE or depth > DEEPEST
    label = f"{tag}.{names.get('class') or names.get('id') or ''}".split(" ")[0]
    return _Element(tag, parent.node if inline else parent.node.child(label), left_out,
                    parent.in_article or article, parent.in_link or tag == "a")


def read_page(page: str) -> tuple[Tree, list[Block]]:
    """A page's tree of elements and its blocks of text, without those that are not part of an article by their element."""
    root = _Node("")
    stack = [_Element("", root, 0, False, False)]
    pieces: list[str] = []
    found: list[tuple[_Node, str, bool, bool]] = []
    linked = True

    def end_block() -> None:
        nonlocal linked
        if pieces:
            text, top = "".join(pieces), stack[-1]
            words = (markup.unescape(text) if "&" in text else text).split()
            if words:
                found.append((top.node, " ".join(words), top.in_article, linked))
            pieces.clear()
        linked = True

    for token in _TOKEN.finditer(page):
        text, tag = token["text"], token["tag"]
        if text:
            if not stack[-1].left_out:
                pieces.append(text)
                linked = linked and (stack[-1].in_link or text.isspace())
            continue
        if not tag:
            continue
        tag = tag.lower()
        if tag in VOID:
            if tag in ("br", "hr"):
                pieces.append(" ")
            continue
        if token["end"]:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if at:
                if tag not in INLINE or stack[at].left_out != stack[at - 1].left_out:
                    end_block()
                del stack[at:]
            continue
        if tag not in INLINE:
            end_block()
            while True:
                at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag not in INLINE), 0)
                if not at or not (stack[at].tag == "p" or tag in ENDED_BY.get(stack[at].tag, ())):
                    break
                del stack[at:]
        element = _open(tag, token["attributes"], stack[-1], len(stack))
        if element.left_out and not stack[-1].left_out:
            end_block()
        stack.append(element)
    end_block()
    tree = root.freeze(iter(range(1 << 62)))
    return tree, [Block(node.number, *rest) for node, *rest in found]


def _size(tree: Tree) -> int:
    return 1 + sum(map(_size, tree[1]))


def _match(a: Tree, b: Tree, at_a: int, at_b: int) -> tuple[int, tuple]:
    """Simple tree matching: the largest number of nodes matched in order, and the matches as nested pairs."""
    if a[0] != b[0]:
        return 0, ()
    starts_b = [at_b + 1]
    for child in b[1]:
        starts_b.append(starts_b[-1] + _size(child))
    best: list[tuple[int, tuple]] = [(0, ())] * (len(b[1]) + 1)
    start_a = at_a + 1
    for child_a in a[1]:
        row = [(0, ())]
        for j, child_b in enumerate(b[1]):
            choice = max(row[j], best[j + 1], key=lambda c: c[0])
            if child_a[0] == child_b[0]:
                score, pairs = _match(child_a, child_b, start_a, starts_b[j])
                if best[j][0] + score > choice[0]:
                    choice = best[j][0] + score, (best[j][1], pairs)
            row.append(choice)
        best = row
        start_a += _size(child_a)
    return best[-1][0] + 1, ((at_a, at_b), best[-1][1])


@lru_cache(maxsize=4096)
def align(page: Tree, reference: Tree) -> dict[int, int]:
    """Nodes of a page -> nodes of the reference, by preorder numbers. Pages of a site share few trees, so results are kept."""
    pairs, open_parts = {}, [_match(page, reference, 0, 0)[1]]
    while open_parts:
        part = open_parts.pop()
        if part and isinstance(part[0], int):
            pairs[part[0]] = part[1]
        else:
            open_parts += part
    return pairs


def _tree(value: list) -> Tree:
    return value[0], tuple([_tree(c) for c in value[1]])


@lru_cache(maxsize=1024)
def _references(site: str) -> list[tuple[Tree, list[tuple[int, int]]]]:
    """References or templates of a site: trees with (node, digest) of their texts."""
    return [(_tree(json.loads(r["tree"])), [(t["node"], t["digest"]) for t in r["texts"]]) for r in json.loads(site)]


def _describe(pages: pa.Array) -> pa.Array:
    """A reference page as its tree and the digests of its texts."""
    rows = []
    for page in pages.to_pylist():
        tree, blocks = read_page(page or "")
        texts = sorted({(b.node, b.digest()) for b in blocks})
        rows.append({"tree": json.dumps(tree, ensure_ascii=False), "texts": [{"node": n, "digest": d} for n, d in texts]})
    return pa.array(rows, pa.struct([("tree", pa.string()), ("texts", pa.list_(pa.struct([("node", pa.int32()), ("digest", pa.int64())])))]))


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text of the references: how many pages have its node, and how many the same text there."""
    counts: dict[tuple, list[int]] = defaultdict(lambda: [0, 0])

    def flush() -> pa.RecordBatch:
        keys, values = list(zip(*counts, strict=True)), list(zip(*counts.values(), strict=True))
        counts.clear()
        kinds = (pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip([*keys, *values], kinds, strict=True)],
                                          names=["site", "reference", "node", "digest", "aligned", "equal"])

    for batch in batches:
        for site, page, references in zip(*(batch.column(c).to_pylist() for c in ("site", "html", "references")), strict=True):
            tree, blocks = read_page(page or "")
            texts = {(b.node, b.digest()) for b in blocks}
            for number, (reference, known) in enumerate(_references(references)):
                pairs = align(tree, reference)
                there, same = set(pairs.values()), {(pairs.get(n), d) for n, d in texts}
                for text in known:
                    if text[0] in there:
                        count = counts[site, number, *text]
                        count[0] += 1
                        count[1] += text in same
        if len(counts) > 200_000:
            yield flush()
    if counts:
        yield flush()


def _join_sites(pages: DataFrame, sites: DataFrame, key: str, how: str) -> DataFrame:
    """Join a column of site descriptions; broadcast if all of them are small, or else shuffled by Spark."""
    size = sites.agg(F.sum(F.octet_length(sites.columns[1]))).first()[0] or 0
    return pages.join(F.broadcast(sites) if size <= BROADCAST_BYTES else sites, key, how)


def learn_templates(pages: DataFrame) -> DataFrame:
    """Templates of the sites in `pages` (site, html): (site, templates), for sites that have any."""
    marks = [F.xxhash64("html", F.lit(seed)) for seed in range(REFERENCES)]
    chosen = pages.groupBy("site").agg(F.count(F.lit(1)).alias("pages"), F.array(*[F.min(m) for m in marks]).alias("least"))
    chosen = stored(chosen.filter((F.col("pages") >= LEAST_PAGES) & F.col("site").isNotNull()).drop("pages"), "site-references")
    is_chosen = reduce(or_, [m == F.get("least", F.lit(i)) for i, m in enumerate(marks)])
    described = (pages.join(chosen, "site").filter(is_chosen)
                 .groupBy("site", marks[0].alias("mark")).agg(F.first("html").alias("html"))
                 .withColumn("page", F.arrow_udf(_describe, "struct<tree:string,texts:array<struct<node:int,digest:long>>>")("html")))
    references = stored(described.groupBy("site").agg(F.to_json(F.sort_array(F.collect_list("page"))).alias("references")), "references")

    counts = (_join_sites(pages, references, "site", "inner").select("site", "html", "references")
              .mapInArrow(_tally, "site string, reference int, node int, digest long, aligned long, equal long")
              .groupBy("site", "reference", "node", "digest").agg(F.sum("aligned").alias("aligned"), F.sum("equal").alias("equal")))
    constant = counts.filter((F.col("aligned") >= LEAST_PAGES) & (F.col("equal") >= F.col("aligned") * LEAST_SHARE))
    texts = constant.groupBy("site", "reference").agg(F.collect_list(F.struct("node", "digest")).alias("texts"))
    trees = references.select("site", F.posexplode(F.from_json("references", "array<struct<tree:string>>")).alias("reference", "page"))
    template = F.struct(F.col("page.tree").alias("tree"), "texts")
    return stored(texts.join(trees, ["site", "reference"]).groupBy("site").agg(
        F.to_json(F.collect_list(template)).alias("templates")), "site-templates")


def main_text(page: str, templates: str | None) -> str:
    """The article of a page, without the texts of its site's templates."""
    tree, blocks = read_page(page)
    article = [b for b in blocks if b.in_article] or [b for b in blocks if not b.is_link]
    for template, constant in _references(templates) if templates else ():
        pairs, texts = align(tree, template), set(constant)
        varying = [b for b in article if (pairs.get(b.node), b.digest()) not in texts]
        article = varying or article  # a site of copies has no template to tell from its article
    return " ".join([b.text for b in article])


def extract_text(pages: DataFrame) -> DataFrame:
    """Add `text`, the main text of each page, to `pages` (url, html and any other columns).

    Blocks follow each other in page order, joined by one space, and white space
    inside them is one space. If a page marks its article (article, main), only
    what is in there counts, or else everything that is not a mere link.
    Menus, headers, footers, sidebars, notices, adverts, forms and comments are
    told by their elements or, where a site repeats them, by its template. Pages
    belong to a site by the host in their URL.

    A missing or empty page gives an empty text. Pages without a URL, and sites
    with under 10 pages, do without a template. Repeated rows count as further
    pages and stay. If the table has a column `text`, the new one gets
    underscores at its end.
    """
    site, templates, text = (free_name(pages, c) for c in ("site", "templates", "text"))
    host = F.lower(F.regexp_extract(F.col("url"), r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    learned = learn_templates(pages.select(host.alias("site"), F.col("html")).filter("html IS NOT NULL AND site <> ''"))
    learned = learned.select(F.col("site").alias(site), F.col("templates").alias(templates))

    def extract(page: pa.Array, known: pa.Array) -> pa.Array:
        return pa.array([main_text(p or "", t) for p, t in zip(page.to_pylist(), known.to_pylist(), strict=True)], pa.string())

    return (_join_sites(pages.withColumn(site, host), learned, site, "left")
            .select(*[F.col(f"`{c}`") for c in pages.columns], F.arrow_udf(extract, "string")("html", F.col(templates)).alias(text)))
