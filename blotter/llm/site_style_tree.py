"""HTML extraction: the main text of web pages, judged by the style tree of their site.

The pages of a host are merged into one tree.  Its nodes are places in the markup
(the path of tags and classes from the root), and each page adds to its places all that
they hold: how the markup below looks, every pair of words, and every link target.  A place is
important if that differs from page to page.  Importance is the mean surprise of finding these
things there: nothing if all pages have them, most if only one has.  So a menu or a
footer stays unimportant when a few of its words change.  Copies of a page count once,
as an article served under many addresses is no banner.  Places seen on fewer than
``FEW`` pages of a host are judged by all hosts together.

A page then loses the branches whose importance is low beside the site's most
important place, inside and outside of articles.  Elements whose tag or whole class
name says what they are (navigation, forms, adverts, comments and so on) go in any
case, unless the page's only article is in them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from hashlib import blake2b
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.store import documents, written

FEW, LEAST = 8, 0.3
#: Characters of markup for each part that the things held at a place are counted in, and the least number of parts.
PART_CHARS, PARTS = 16_000_000, 32
#: Words whose pairs a task gathers before it passes them on.
GATHERED = 2_000_000
#: Tasks that the pages of one host may be dealt over.
HOST_PARTS = 64
#: Levels of the tree; deeper elements count to the place above them.
DEPTH = 6

#: Elements without a closing tag, and elements that start a block of text.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCK = set("address article aside blockquote body br caption dd details dialog div dl dt fieldset figcaption figure "
            "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main nav ol option p pre section summary table "
            "tbody td tfoot th thead title tr ul".split())
#: Elements that never hold main text.
DROPPED = set("aside audio button canvas datalist dialog footer form head iframe input menu nav noscript object "
              "script select style svg template textarea title video".split())
#: Words that say so in a class, id or role, and words that may stand beside them: ``site-footer``, not ``no-sidebar``.
DROPPED_WORDS = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                    "disqus footer header menu modal nav navbar navigation newsletter notice popup promo promoted "
                    "related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
BESIDE = set("area articles bar block bottom box buttons container content global inner left links list main message "
             "outer page panel posts primary right secondary section site stories thread top wrap wrapper".split())
#: Elements that hold the page's content whatever their classes say.
WHOLE = {"body", "main"}
_ARTICLE = {"article", "main"}

_RAW = ("script", "style", "textarea", "title", "noscript", "iframe")
#: A tag ends at the next ``>`` outside of quotes, and never runs into another one.
_MARKUP = re.compile(r"<!--.*?(?:-->|$)|<(/?)([A-Za-z][^\s/<>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^<>]*>", re.DOTALL)
_NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_TARGET = re.compile(r"""\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_RAW_END = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in _RAW}
#: The place of a header that belongs to the page, not to an article or a part of it.
_BANNER = re.compile(r"(/body[^/]*)?/[^/]*")
#: What an opening tag closes by itself.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Node:
    """An element: its tag, class names, place in the style tree, link target, and texts and elements in order."""

    tag: str
    names: list[str]
    place: str
    depth: int = 0
    target: str = ""
    parts: list = field(default_factory=list)


class _Open:
    """The elements that are open while a page is read; every step takes the same time however deep they lie."""

    def __init__(self, root: Node):
        self.nodes, self.blocks, self.by_tag = [root], [0], {}

    def push(self, node: Node) -> None:
        self.by_tag.setdefault(node.tag, []).append(len(self.nodes))
        if node.tag in BLOCK:
            self.blocks.append(len(self.nodes))
        self.nodes.append(node)

    def cut(self, depth: int) -> None:
        while len(self.nodes) > depth:
            self.by_tag[self.nodes.pop().tag].pop()
            if self.blocks[-1] == len(self.nodes):
                self.blocks.pop()

    def close(self, tag: str) -> None:
        """End the last element ``tag``; one inside a line doesn't end the block it stands in."""
        depth = (self.by_tag.get(tag) or [0])[-1]
        if depth and (tag in BLOCK or depth > self.blocks[-1]):
            self.cut(depth)


def parse(html: str) -> Node:
    """The tree of a page.  Unclosed elements end with the one around them; stray closing tags are ignored."""
    root = Node("html", [], "")
    is_open, at = _Open(root), 0
    while at < len(html):
        found = _MARKUP.search(html, at)
        text = html[at : found.start() if found else len(html)]
        if text:
            is_open.nodes[-1].parts.append(unescape(text))
        if not found:
            break
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag or tag == "html":
            continue
        if found[1]:
            is_open.close(tag)
            continue
        if tag in _CLOSES and is_open.nodes[-1].tag in _CLOSES[tag]:
            is_open.cut(len(is_open.nodes) - 1)
        elif tag in BLOCK and tag != "br" and is_open.nodes[is_open.blocks[-1]].tag == "p":
            is_open.cut(is_open.blocks[-1])  # a paragraph ends where the next block begins
        above = is_open.nodes[-1]
        names = " ".join(map("".join, _NAMING.findall(found[3]))).lower().split() if found[3] else []
        place, depth = above.place, above.depth
        if tag in BLOCK and depth < DEPTH:  # what stands inside a line belongs to its block
            place += "/" + ".".join([tag, *sorted(set(re.findall("[a-z]+", " ".join(names))))[:3]])
            depth += 1
        node = Node(tag, names, place, depth)
        if tag == "a" and found[3]:
            node.target = "".join("".join(t) for t in _TARGET.findall(found[3])[:1])
        above.parts.append(node)
        if tag in _RAW:
            end = _RAW_END[tag].search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID and not found[3].rstrip().endswith("/"):
            is_open.push(node)
    return root


def tagged_away(node: Node) -> bool:
    """Whether the element is no main text by its tag, or is the header of the page."""
    return node.tag in DROPPED or node.tag == "header" and bool(_BANNER.fullmatch(node.place))


def named_away(node: Node) -> bool:
    """Whether a whole class name, id or role says that the element is not main text."""
    if node.tag in WHOLE:
        return False
    named = [set(re.split("[-_]+", name)) - {""} for name in node.names]
    return any(words & DROPPED_WORDS and words <= DROPPED_WORDS | BESIDE for words in named)


def holds(page: Node) -> dict[str, list[list[str]]]:
    """For each place of a page: how it looks, its links, and the words of its texts."""
    looks: dict[str, list[str]] = {}
    found: dict[str, list[list[str]]] = {}
    stack = [page]
    while stack:
        node = stack.pop()
        own = found.setdefault(node.place, [])
        if node.target:
            own.append([f"\nhref={node.target}"])
        for part in node.parts:
            if isinstance(part, Node):
                looks.setdefault(node.place, []).append(part.tag)
                stack.append(part)
            elif words := part.lower().split():
                own.append(words)
    return {place: [["\n".join(["", *looks.get(place, [])])], *texts] for place, texts in found.items()}


def _only_article(page: Node) -> set[int]:
    """The elements around the page's article if every article is inside an element named away."""
    stack: list[tuple[Node, tuple]] = [(page, ())]
    hidden: tuple = ()
    while stack:
        node, named = stack.pop()
        if tagged_away(node):
            continue
        if named_away(node):
            if node.tag in _ARTICLE:
                continue
            named = (named, node)
        if node.tag in _ARTICLE:
            if not named:
                return set()
            hidden = hidden or named
        stack += [(part, named) for part in reversed(node.parts) if isinstance(part, Node)]
    around = set()
    while hidden:
        hidden, node = hidden
        around.add(id(node))
    return around


def extract(page: Node, low: set[str]) -> str:
    """The page's text without elements named away and branches of low importance; blocks joined by a space."""
    out, stack, kept = [], [page], _only_article(page)
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            out.append(node)
        elif not tagged_away(node) and (id(node) in kept or not named_away(node)) and node.place not in low:
            edge = [" "] if node.tag in BLOCK else []
            stack += [*edge, *reversed(node.parts), *edge]
    return " ".join("".join(out).split())


#: Things held at a place, with the host and the number of pages of each; those of one place are dealt over parts by checksum.
HELD = "place string, part long, hosts array<long>, held array<int>, pages array<long>"
#: Stands for the page itself among the things that a place holds.
_PAGE = 0
#: Makes the checksum of two words depend on their order.
_ORDER = np.uint64(0x9E3779B97F4A7C15)


class _Checksums(dict):
    """Words and their checksums of 64 bits."""

    def __missing__(self, word: str) -> int:
        self[word] = found = int.from_bytes(blake2b(word.encode("utf-8", "replace"), digest_size=8).digest(), "little")
        return found


class _Gathered:
    """What the places of some pages hold."""

    def __init__(self):
        self.checksums, self.places = _Checksums(), {}
        self.words, self.lengths = [], []  # of all texts
        self.hosts, self.place, self.texts = [], [], []  # of each place on each page

    def add(self, host: int, page: Node) -> None:
        for place, texts in holds(page).items():
            for words in texts:
                self.words.extend(map(self.checksums.__getitem__, words))
                self.lengths.append(len(words))
            self.hosts.append(host)
            self.place.append(self.places.setdefault(place, len(self.places)))
            self.texts.append(len(texts))

    def dealt(self, parts: int) -> pa.RecordBatch:
        """Rows of ``HELD``: every pair of words, and texts of one word, with the number of pages that have them there."""
        word, length, views = np.array(self.words, np.uint64), np.array(self.lengths), len(self.hosts)
        text = np.repeat(np.arange(len(length)), length)
        alone, followed = length[text] == 1, np.append(text[1:] == text[:-1], False)
        thing = np.where(alone, word, word * _ORDER + np.roll(word, -1))[alone | followed]
        view = np.repeat(np.arange(views), self.texts)[text[alone | followed]]
        part, held = (found.astype(np.int64) for found in (thing % np.uint64(parts), thing // np.uint64(parts) % np.uint64(2**32)))
        part, view = np.append(part, np.zeros(views, np.int64)), np.append(view, np.arange(views))
        held = np.append(np.maximum(held, _PAGE + 1), np.full(views, _PAGE))
        key, held, _ = _distinct(view * parts + part, held)
        view, part = np.divmod(key, parts)
        # A site is a place on a host.
        hosts, place = np.array(self.hosts, np.int64), np.array(self.place)
        order = np.lexsort((hosts, place))
        first = _starts(place[order], hosts[order])
        site = np.empty_like(order)
        site[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, views)))
        key, held, pages = _distinct(part * len(first) + site[view], held)
        part, site = np.divmod(key, len(first))
        hosts, place = hosts[order[first]][site], place[order[first]][site]
        first = _starts(part, place)
        ends = pa.array(np.append(first, len(part)), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.array(column)) for column in (hosts, held.astype(np.uint32).view(np.int32), pages)]
        return pa.RecordBatch.from_arrays(
            [pa.array(list(self.places), pa.string()).take(pa.array(place[first])), pa.array(part[first]), *lists], _names(HELD))


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the row before."""
    return np.flatnonzero(np.append(True, np.any([column[1:] != column[:-1] for column in columns], axis=0)))


def _distinct(key: np.ndarray, held: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different rows in order, and how often each is there; keys are 0 or more, and ``held`` has 32 bits."""
    if times is None and key.max() < 2**31:  # both fit into one number, which sorts faster
        rows = np.sort(key << 32 | held)
        first = _starts(rows)
        return rows[first] >> 32, rows[first] & (2**32 - 1), np.diff(np.append(first, len(rows)))
    order = np.lexsort((held, key))
    key, held = key[order], held[order]
    first = _starts(key, held)
    return key[first], held[first], np.add.reduceat(np.ones_like(order) if times is None else times[order], first)


def _held(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    gathered = _Gathered()
    for batch in batches:
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html")):
            gathered.add(host, parse(html.as_py() or ""))
            if len(gathered.words) >= GATHERED:
                yield gathered.dealt(parts)
                gathered = _Gathered()
    if gathered.hosts:
        yield gathered.dealt(parts)


COUNTED = "host long, place string, pages long, things long, logs double"


def _counted(held: pa.Table) -> pa.Table:
    """Sums over one part of a place, for each host and (host null) for all: pages, things, and n log n of things on n pages."""
    hosts, things, times = (pc.list_flatten(held[name]).to_numpy() for name in ("hosts", "held", "pages"))
    first, things = _starts(hosts), things.view(np.uint32).astype(np.int64)
    names, number = np.unique(hosts[first], return_inverse=True)
    number = np.repeat(number, np.diff(np.append(first, len(hosts))))
    tables = []
    for site, labels in ((number, pa.array(names)), (np.zeros_like(number), pa.nulls(1, pa.int64()))):
        site, thing, n = _distinct(site, things, times)
        first, pages = _starts(site), np.where(thing == _PAGE, n, 0)
        sums = [np.add.reduceat(column, first) for column in (pages, n - pages, (n - pages) * np.log(n))]
        tables.append(pa.Table.from_arrays([labels, pa.repeat(held["place"][0], len(labels)), *map(pa.array, sums)], _names(COUNTED)))
    return pa.concat_tables(tables)


def _once(pages: DataFrame) -> DataFrame:
    """(host, html) without further copies of a page on its host; only pages that have copies are moved for it."""
    pages = pages.select("host", F.xxhash64("html").alias("copy"), "html")
    copied = written(pages.groupBy("host", "copy").count().filter("count > 1").drop("count"), "copied")
    found = pages.join(copied, ["host", "copy"], "left_semi").dropDuplicates(["host", "copy"])
    return pages.join(copied, ["host", "copy"], "left_anti").unionByName(found).select("host", "html")


def styles(pages: DataFrame) -> DataFrame:
    """``COUNTED`` for each place of each host's style tree, and (host null) of all hosts together, from (host, html)."""
    parts = max(PARTS, (pages.agg(F.sum(F.length("html"))).first()[0] or 0) // PART_CHARS)
    held = _once(pages).mapInArrow(partial(_held, parts=parts), HELD)
    counted = held.repartition(parts, "place", "part").groupBy("place", "part").applyInArrow(_counted, COUNTED)
    return (counted.groupBy("host", "place")
            .agg(*(F.sum(name).alias(name) for name in ("pages", "things", "logs"))))


def _importance(counted: DataFrame) -> DataFrame:
    """pages and importance of each place; 1 is that of the site's most important place.

    Something that n of N pages hold at a place is worth log(N / n) of log(N).
    """
    surprise = F.greatest(1 - F.col("logs") / F.col("things") / F.log(F.greatest("pages", F.lit(2))), F.lit(0.0))
    most = F.max(F.when(F.col("pages") >= FEW, F.col("importance"))).over(Window.partitionBy("host"))
    return (counted.select("host", "place", "pages", surprise.alias("importance"))
            .withColumn("importance", F.when(most > 0, F.col("importance") / most).otherwise(0.0)))


def low_places(pages: DataFrame) -> DataFrame:
    """(host, low): the places of each host's style tree whose importance is low."""
    found = _importance(written(styles(pages), "styles"))
    own, overall = found.filter("host is not null"), found.filter("host is null")
    joint = own.join(overall.select("place", F.col("importance").alias("_all"), F.col("pages").alias("_pages")), "place")
    judged = F.when(F.col("pages") >= FEW, F.col("importance")).when(F.col("_pages") >= FEW, F.col("_all"))
    # A branch is as important as the most important place in it; places not judged count as important.
    names = F.split("place", "/")
    branches = F.transform(F.sequence(F.lit(1), F.size(names)), lambda k: F.array_join(F.slice(names, 1, k), "/"))
    return (joint.select("host", F.explode(branches).alias("place"), F.coalesce(judged, F.lit(1.0)).alias("importance"))
            .groupBy("host", "place").agg(F.max("importance").alias("importance"))
            .filter((F.col("importance") < LEAST) & (F.col("place") != ""))
            .groupBy("host").agg(F.collect_list("place").alias("low")))


EXTRACTED = "page_id long, url string, text string, n_chars long"


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [extract(parse(html.as_py() or ""), set(low or ()))
                 for html, low in zip(batch.column("html"), batch.column("low").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
             pa.array([len(text) for text in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])


def main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html).

    Character references are decoded, white space inside a block is one space, and blocks follow in
    page order, one space apart.  Null and empty pages have an empty text; pages without a readable
    host share one style tree; repeated rows are extracted each.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = (documents(pages, "page_id", "url", "html")
             .withColumn("page_id", F.col("page_id").cast("long")).withColumn("host", F.xxhash64(host)))
    # The pages of a large host are dealt over many tasks, each of which gets the host's places.
    low = written(low_places(pages), "low-places").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    pages = pages.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_PARTS)).cast("int"))
    return pages.join(low, ["host", "part"], "left").mapInArrow(_extracted, EXTRACTED)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page of the table."""
    return main_text(spark.read.parquet(f"{root}/pages.parquet"))
