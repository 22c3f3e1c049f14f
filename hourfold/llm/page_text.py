"""Main text of web pages, without the parts their site repeats.

Every element subtree of a page is hashed, those of the article too.  Spark
counts in how many different surroundings each hash occurs on a host, and
subtrees that recur on pages which otherwise differ are the site's template.
They are deleted, as are elements that by their tag, role, class or id hold
no article text.  Copies of one page do not make its text a template.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourfold.llm.tables import stored

# A subtree is template if it recurs in this many different surroundings on its host.
TEMPLATE_PAGES = 3
# So many template subtrees, at 8 bytes each, are sent to all workers; more are joined to their pages.
BROADCAST_SUBTREES = 3_000_000
# Edited copies of a page have fewer different surroundings per page than this.
DIFFERENT_SHARE = 0.5
# So many of the longest texts outside a subtree tell its surroundings.
SURROUNDING_TEXTS = 3
BATCH_PAGES = 500
MAX_DEPTH = 250  # of nested elements

# Elements without a closing tag, whose content is not text, and that stand inside a line of text.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg select".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
# Elements, roles and words of class or id that mark what is not the article.
ASIDE_TAGS = frozenset("nav footer aside form button dialog menu".split()) | RAW
ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsored promo sidebar menu nav navbar navigation breadcrumb breadcrumbs footer"
    " cookie cookies consent gdpr notice newsletter subscribe subscription popup modal comment comments reply replies"
    " disqus related share sharing social widget".split()
)
# Elements that a new one of the same group closes when they were left open.
CLOSED_BY = {
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "td", "th"]), "td": frozenset(["td", "th"]), "th": frozenset(["td", "th"]),
    "option": frozenset(["option"]),
}
# Asides by their tag alone, however much text they hold.
LANDMARKS = frozenset("nav footer aside button dialog menu".split()) | RAW
PARAGRAPH_ENDS = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav"
    " ol p pre section table ul".split()
)
# Elements that say little without their neighbours: in an article they go only with all of their list, table or section,
# as do paragraphs, since different articles can end with the same sentence.  The same holds for cells and items of bare
# text anywhere: a large site has every number in some table.
CELLS = frozenset("li dt dd tr td th thead tbody tfoot caption figcaption".split())
PIECES = CELLS | frozenset("h1 h2 h3 h4 h5 h6".split())

# A tag, with ">" allowed in quoted attributes or not.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_NAME = re.compile(r"/?[a-zA-Z]")
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


class Node:
    __slots__ = ("tag", "parts", "aside", "key")

    def __init__(self, tag: str, aside: bool) -> None:
        self.tag, self.aside, self.key = tag, aside, None
        self.parts: list[Node | str] = []


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE_TAGS or (tag == "header" and not in_article):
        return True
    for name, *values in _ATTRIBUTE.findall(attributes):
        words = re.split(r"[^a-z]+", "".join(values).lower())
        if not (ASIDE_ROLES if name.lower() == "role" else ASIDE_NAMES).isdisjoint(words):
            return tag not in ("html", "body", "article", "main")
    return False


def _markup(page: str) -> Iterator[tuple[int, int, re.Match[str] | None]]:
    """Start and end of every piece of markup from left to right, with its match if it is a tag.

    The one asking may send a place to go on from.  Each character is read a
    bounded number of times, whatever the page leaves open.
    """
    last_end, last_data = page.rfind(">"), page.rfind("]]>")
    tag = _TAG
    at = 0
    while (at := page.find("<", at)) >= 0:
        found = None
        if page.startswith("<!--", at):
            end = page.find("-->", at + 4) + 3
            end = end if end > 2 else len(page)
        elif at > last_end:
            return
        elif page.startswith("<![CDATA[", at) and at < last_data:
            end = page.index("]]>", at) + 3
        elif page[at + 1] in "!?":
            end = page.index(">", at) + 1
        else:
            found = tag.match(page, at)
            if found is None and _NAME.match(page, at + 1):
                # A quote is never closed: from here on quotes mean nothing.
                tag = _PLAIN_TAG
                found = tag.match(page, at)
            if found is None:
                at += 1  # a "<" of the text
                continue
            end = found.end()
        further = yield at, end, found
        at = further or end


class _Open:
    """The elements that are open, outermost first."""

    def __init__(self, root: Node) -> None:
        self.stack = [root]
        self.tags: Counter[str] = Counter()
        self.deeper: Counter[str] = Counter()

    def push(self, node: Node) -> None:
        if len(self.stack) < MAX_DEPTH:
            self.stack.append(node)
            self.tags[node.tag] += 1
        else:
            self.deeper[node.tag] += 1

    def cut(self, depth: int) -> None:
        self.tags.subtract(node.tag for node in self.stack[depth:])
        del self.stack[depth:]
        self.deeper.clear()

    def close(self, tag: str) -> None:
        if self.deeper[tag]:
            self.deeper[tag] -= 1
        elif self.tags[tag]:
            self.cut(next(k for k in range(len(self.stack) - 1, 0, -1) if self.stack[k].tag == tag))

    def close_left_open(self, tags: frozenset[str], within: frozenset[str]) -> None:
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag in tags:
                self.cut(depth)
                return
            if self.stack[depth].tag in within:
                return


def parse(page: str) -> Node:
    """The tree of a page's elements and decoded texts; unclosed elements end with their parent.

    What is nested deeper than ``MAX_DEPTH`` belongs to the element there.
    """
    root = Node("", False)
    opened = _Open(root)
    markup = _markup(page)
    place = 0
    piece = next(markup, None)
    while piece:
        start, end, found = piece
        if start > place:
            opened.stack[-1].parts.append(html.unescape(page[place:start]))
        place = end
        further = None
        if found:
            closing, tag, attributes = found.groups()
            tag = tag.lower()
            if closing:
                opened.close(tag)
            else:
                if tag in PARAGRAPH_ENDS:
                    opened.close_left_open(frozenset("p"), PARAGRAPH_ENDS)
                elif tag in CLOSED_BY:
                    opened.close_left_open(CLOSED_BY[tag], frozenset(["ul", "ol", "dl", "table", "select"]))
                node = Node(tag, _is_aside(tag, attributes, opened.tags["article"] + opened.tags["main"] > 0))
                opened.stack[-1].parts.append(node)
                if tag in RAW:
                    closed = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, place)
                    place = further = closed.end() if closed else len(page)
                elif tag not in VOID and not attributes.endswith("/"):
                    opened.push(node)
        try:
            piece = markup.send(further)
        except StopIteration:
            break
    if place < len(page):
        opened.stack[-1].parts.append(html.unescape(page[place:]))
    _free_wrappers(root)
    return root


def _free_wrappers(root: Node) -> None:
    """Elements around the article or most of the page's text are no asides, whatever they are called."""
    sizes: dict[Node, int] = {}
    _measure(root, sizes)
    story = max((node for node in sizes if node.tag in ("article", "main")), key=sizes.__getitem__, default=None)
    # A teaser in an aside is not the page's article.
    if story and sizes[story] <= _shown(root):
        story = None
    _free(root, story, sizes, sizes[root] / 2)


def _measure(node: Node, sizes: dict[Node, int]) -> int:
    sizes[node] = sum(len(part.strip()) if isinstance(part, str) else _measure(part, sizes) for part in node.parts)
    return sizes[node]


def _shown(node: Node) -> int:
    """Characters outside asides."""
    return sum(len(part.strip()) if isinstance(part, str) else 0 if part.aside else _shown(part) for part in node.parts)


def _free(node: Node, story: Node | None, sizes: dict[Node, int], half: float) -> bool:
    """Whether ``story`` is ``node`` or in it."""
    inside = [_free(part, story, sizes, half) for part in node.parts if isinstance(part, Node)]
    holds = node is story or any(inside)
    if holds or (sizes[node] > half and node.tag not in LANDMARKS):
        node.aside = False
    return holds


class Subtrees:
    """Hashes of a page's elements, from their host, tags, texts and children, and for each what surrounds it.

    Asides are left out: they are deleted anyway.  So are elements within a
    line of text, and an article's paragraphs and pieces of its lists and
    tables, as different articles can share them.  In an article only
    elements that hold others are template.
    """

    def __init__(self, root: Node, host: str = "") -> None:
        self.texts: list[str] = []
        self._host = host.encode(errors="replace")
        self._places: dict[int, tuple[int, int]] = {}
        self._marks: dict[int, int] = {}
        self._hash(root, False, False)

    def _hash(self, node: Node, in_article: bool, in_line: bool) -> int:
        start = len(self.texts)
        in_article = in_article or node.tag in ("article", "main")
        has_text = any(isinstance(part, str) and not part.isspace() for part in node.parts)
        inner = []
        for part in node.parts:
            if isinstance(part, str):
                if text := " ".join(part.split()):
                    inner.append(text)
                    self.texts.append(text)
            elif not part.aside:
                inner.append(f"{self._hash(part, in_article, has_text):x}")
        content = "\x1f".join(inner)
        digest = blake2b(self._host + f"\x1e{node.tag}\x1e{content}".encode(errors="replace"), digest_size=8).digest()
        key = int.from_bytes(digest, "little", signed=True)
        is_bare = not any(isinstance(part, Node) for part in node.parts)
        if in_article:
            whole = node.tag not in PIECES and any(isinstance(part, Node) and part.tag not in INLINE | VOID for part in node.parts)
        else:
            whole = not (in_line and node.tag in INLINE) and not (is_bare and node.tag in CELLS)
        if len(self.texts) > start and whole and node.tag not in ("", "html", "body", "head"):
            node.key = key
            self._places[key] = start, len(self.texts)
        return key

    def keys(self) -> list[int]:
        return list(self._places)

    def surroundings(self) -> dict[int, int]:
        """Per hash a number that pages with the same or slightly edited text around the subtree mostly share."""
        longest = sorted(range(len(self.texts)), key=lambda k: -len(self.texts[k]))
        found = {}
        for key, (start, end) in self._places.items():
            around = []
            for k in longest:
                if not start <= k < end:
                    around.append(k)
                    if len(around) == SURROUNDING_TEXTS:
                        break
            found[key] = hash(tuple(sorted(map(self._mark, around))))
        return found

    def _mark(self, place: int) -> int:
        """The smallest hash of 16 bytes in a row, which an edit elsewhere in the text leaves as it is."""
        if place not in self._marks:
            data = self.texts[place].encode(errors="replace").ljust(16, b"\0")
            eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
            mixed = eights[:-8] * np.uint64(0x9E3779B97F4A7C15) + eights[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
            self._marks[place] = int(mixed.min())
        return self._marks[place]


def _articles(node: Node, tag: str) -> list[Node]:
    if node.tag == tag:
        return [] if node.aside else [node]
    return [found for part in node.parts if isinstance(part, Node) and not part.aside for found in _articles(part, tag)]


def _collect(node: Node, template: frozenset[int], out: list[str]) -> None:
    for part in node.parts:
        if isinstance(part, str):
            out.append(part)
        elif part.aside or part.key in template:
            continue
        elif part.tag in INLINE:
            _collect(part, template, out)
        else:
            out.append("\n")
            _collect(part, template, out)
            out.append("\n")


def main_text(page: str, template: Callable[[list[int]], Iterable[int]] | None = None, host: str = "") -> str:
    """The article's blocks in page order, joined by single spaces.

    That is the text of the article elements, or of the main element if they
    hold less than half of its text, or else all that is left once template
    and asides are gone.  ``template`` picks the template's out of a page's
    subtree hashes.
    """
    root = parse(page)
    articles, mains = _articles(root, "article"), _articles(root, "main")
    if sum(map(_shown, articles)) * 2 < sum(map(_shown, mains)):
        articles = []
    tops = articles or mains or [root]
    deleted = frozenset(template(Subtrees(root, host).keys()) if template else ())
    out: list[str] = []
    for top in tops:
        out.append("\n")
        _collect(top, deleted, out)
    return " ".join("".join(out).split())


def _key_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_PAGES):
            part = batch.slice(start, BATCH_PAGES)
            sited = zip(part.column("html").to_pylist(), part.column("host").to_pylist())
            found = [Subtrees(parse(page or ""), host).surroundings() for page, host in sited]
            keys = [pa.array([list(of(page)) for page in found], pa.list_(pa.int64())) for of in (dict.keys, dict.values)]
            yield pa.RecordBatch.from_arrays([part.column("page"), *keys], ["page", "keys", "around"])


def _among(template: np.ndarray) -> Callable[[list[int]], Iterable[int]]:
    """Picks the hashes that are in a sorted array."""

    def pick(keys: list[int]) -> list[int]:
        wanted = np.array(keys, np.int64)
        places = np.searchsorted(template, wanted)
        return wanted[template[np.minimum(places, len(template) - 1)] == wanted].tolist() if len(template) else []

    return pick


def _texts(part: pa.RecordBatch, templates: Iterable[Callable[[list[int]], Iterable[int]]]) -> pa.RecordBatch:
    rows = zip(part.column("html").to_pylist(), templates, part.column("host").to_pylist())
    texts = [main_text(page or "", template, host) for page, template, host in rows]
    return pa.RecordBatch.from_arrays(
        [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
        ["page_id", "url", "text", "n_chars"],
    )


def site_templates(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The subtree hashes of every page, and those that recur on their host in different surroundings."""
    found = stored(pages.select("page", "host", "html").mapInArrow(_key_batches, "page long, keys array<long>, around array<long>"), "subtrees")
    subtrees = found.select("page", F.inline(F.arrays_zip(F.col("keys").alias("key"), F.col("around").alias("around"))))
    alike = subtrees.groupBy("key", "around").agg(F.count("*").alias("n"))
    counts = alike.groupBy("key").agg(F.sum("n").alias("n"), F.count("*").alias("different"))
    recurring = counts.where((F.col("different") >= TEMPLATE_PAGES) & (F.col("different") >= DIFFERENT_SHARE * F.col("n")))
    return subtrees.select("page", "key"), stored(recurring.select("key"), "templates")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``, its code points.
    Character references are decoded.  A null or empty page has an empty
    text; pages without a host form a site of their own.  Other columns are
    ignored, and an empty table gives an empty result.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#]*)", 1))
    sited = pages.select("page_id", "url", "html", host.alias("host"))
    # Equal pages of a host have the same template, so their hash is enough to find it.
    hashed = sited.withColumn("page", F.xxhash64("host", "html"))
    subtrees, recurring = site_templates(hashed)
    schema = "page_id long, url string, text string, n_chars long"
    if recurring.count() > BROADCAST_SUBTREES:
        of_pages = subtrees.join(recurring, "key").groupBy("page").agg(F.collect_set("key").alias("template"))
        return hashed.join(of_pages, "page", "left").drop("page").mapInArrow(_joined_text_batches, schema)
    keys = np.sort(recurring.toArrow().column("key").to_numpy())
    shipped = pages.sparkSession.sparkContext.broadcast(keys)

    def text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template = _among(shipped.value)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_PAGES):
                yield _texts(batch.slice(start, BATCH_PAGES), repeat(template))

    return sited.mapInArrow(text_batches, schema)


def _joined_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_PAGES):
            part = batch.slice(start, BATCH_PAGES)
            yield _texts(part, [set(keys or ()).intersection for keys in part.column("template").to_pylist()])
