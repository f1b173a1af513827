"""Main text of web pages by wrappers learned from pages of the same host."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.staging import staged
from tessera.llm.url_rules import url_host

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: elements that run on within a line; all others separate blocks
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q",
          "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var"}
#: elements that hold the text of a page
ARTICLE = {"article", "main"}
#: elements that never hold article text
CHROME = {"head", "script", "style", "template", "noscript", "nav", "aside", "footer", "form", "button", "select", "textarea",
          "dialog", "menu", "iframe", "object", "svg", "canvas", "audio", "video"}
#: class names and ids of such a part: one of these words, or several joined
_WORD = (r"(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|sidebar|menu|nav\w*|"
         r"breadcrumbs?|header|masthead|footer|comments?|disqus|share|sharing|social|related|newsletter|subscribe)")
CHROME_NAME = re.compile(rf"{_WORD}([_-]+{_WORD})*", re.I)
#: names that an article may also give to its own text, such as an inn's menu
AMBIGUOUS = re.compile(r"menu|nav\w*", re.I)
#: what becomes of a block: it is no article text, it goes if the template holds it, it stays
OUTSIDE, SLOT, KEPT = 0, 1, 2

_BLOCKS = "array<struct<node:int,fate:int,text:string>>"
_OUTLINE = pa.schema([("host", pa.string()), ("content", pa.binary()), ("marks", pa.list_(pa.struct([("mark", pa.int64()), ("chars", pa.int64())])))])


class Node:
    """A block element: its children and, between them, runs of text."""

    __slots__ = ("tag", "parent", "parts", "chrome", "named", "hidden", "names", "inside", "chars", "linked", "kind", "place")

    def __init__(self, tag: str, parent: Node | None = None, chrome: bool = False, named: str = ""):
        self.tag, self.parent, self.parts, self.chrome, self.named = tag, parent, [], chrome, named
        self.hidden = chrome or parent is not None and parent.hidden
        #: how many elements from here up are furniture by name only
        self.names = bool(named) + (parent.names if parent else 0)
        self.inside = tag in ARTICLE or parent is not None and parent.inside
        self.chars = self.linked = 0

    def texts(self) -> Iterator[str | Node]:
        """Child elements and runs of text, white space as one space, without empty runs."""
        run: list[str] = []
        for part in [*self.parts, None]:
            if isinstance(part, str):
                run.append(part)
            else:
                if text := " ".join("".join(run).split()):
                    yield text
                run = []
                if part is not None:
                    yield part


class PageParser(HTMLParser):
    """Builds the tree of block elements of one page, in time that grows with its length."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("")]
        self.open: list[tuple[str, Node]] = [("", self.nodes[0])]
        self.count = Counter()

    def push(self, tag: str, node: Node):
        self.open.append((tag, node))
        self.count[tag] += 1

    def pop(self) -> str:
        tag, _ = self.open.pop()
        self.count[tag] -= 1
        return tag

    def handle_starttag(self, tag, attrs):
        node = self.open[-1][1]
        if tag in VOID:
            node.parts.append(" " if tag in ("br", "hr") else "")
            return
        names = {n.lower() for k, v in attrs if k in ("class", "id") and v for n in v.split() if CHROME_NAME.fullmatch(n)}
        if node.inside and names == {"header"}:  # an article's header holds its title
            names = set()
        chrome = tag in CHROME or tag == "header" and not node.inside
        named = "" if chrome or tag in {"html", "body", "header"} | ARTICLE else " ".join(names)
        if tag in INLINE and not chrome and not named:
            self.push(tag, node)
            return
        while tag not in INLINE and self.count["p"] and self.open[-1][0] in {"p"} | INLINE:
            self.pop()  # a block ends an open paragraph
        if tag in ("li", "tr", "td", "th", "dt", "dd", "option") and self.open[-1][0] == tag:
            self.pop()
        above = self.open[-1][1]
        child = Node(tag, above, chrome, named)
        above.parts.append(child)
        self.nodes.append(child)
        self.push(tag, child)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.count[tag]:
            while self.pop() != tag:
                pass

    def handle_data(self, data):
        node, size = self.open[-1][1], len(data.strip())
        node.parts.append(data)
        node.chars += size
        node.linked += size if self.count["a"] else 0


def tree(html: str) -> list[Node]:
    """The page's elements, each before those it holds, with ``chrome`` set on page furniture.

    A name does not make furniture of what holds the page's article.  That is the article with
    the fewest such names around it, so comments that are articles themselves still go with
    their list.  Within an article a name like "menu" only counts for parts that are mostly links.
    """
    parser = PageParser()
    parser.feed(html)
    parser.close()
    nodes = parser.nodes
    shown = [n for n in nodes if n.tag in ARTICLE and not n.hidden]
    shown = [n for n in shown if n.tag == "article"] or shown
    least, held = min((n.names for n in shown), default=0), set()
    for node in (n for n in shown if n.names == least and least):
        while node is not None and node not in held:
            held.add(node)
            node = node.parent
    chars, linked = ({n: getattr(n, size) for n in nodes} for size in ("chars", "linked"))
    for node in reversed(nodes[1:]):
        chars[node.parent] += chars[node]
        linked[node.parent] += linked[node]
    for node in nodes:
        own = node.inside and all(map(AMBIGUOUS.fullmatch, node.named.split())) and 2 * linked[node] <= chars[node]
        node.chrome |= bool(node.named) and node not in held and not own
    return nodes


def layout(nodes: list[Node]) -> str:
    """The page's structure as ``tag:parent`` of each element; neighbours of equal structure are one.

    Sets ``place``, the number of each element in that list.
    """
    kinds: dict[tuple, int] = {}
    below: defaultdict[Node, list[int]] = defaultdict(list)
    for node in reversed(nodes):
        inner = below.pop(node, [])
        node.kind = kinds.setdefault((node.tag, *inner[::-1]), len(kinds))
        if node.parent and below[node.parent][-1:] != [node.kind]:
            below[node.parent].append(node.kind)
    places: dict[tuple, int] = {}
    runs: dict[Node, tuple[int, int]] = {}
    found = []
    for node in nodes:
        above = node.parent.place if node.parent else -1
        kind, run = runs.get(node.parent, (-1, 0))
        run += kind != node.kind
        runs[node.parent] = node.kind, run
        node.place = places.setdefault((above, run), len(places))
        if node.place == len(found):
            found.append(f"{node.tag}:{above}")
    return " ".join(found)


def _children(shape: str) -> tuple[list[str], list[list[int]], list[list[int]]]:
    """Tags, children and, by depth, all elements of a layout."""
    tags, inner, depth, levels = [], [], [], []
    for i, entry in enumerate(shape.split(" ")):
        tag, _, above = entry.rpartition(":")
        tags.append(tag)
        inner.append([])
        depth.append(depth[int(above)] + 1 if i else 0)
        if i:
            inner[int(above)].append(i)
        if depth[i] == len(levels):
            levels.append([])
        levels[depth[i]].append(i)
    return tags, inner, levels


def _structures(tags: list[str], inner: list[list[int]], known: dict[tuple, int]) -> list[int]:
    """A number for the structure of each element, equal for equal ones; ``known`` holds those met so far."""
    kinds = [0] * len(tags)
    for i in reversed(range(len(tags))):
        kinds[i] = known.setdefault((tags[i], *(kinds[j] for j in inner[i])), len(known))
    return kinds


@lru_cache(64)
def aligned(page: str, wrapper: str) -> list[int]:
    """For each element of ``page`` its counterpart in ``wrapper``, or -1, by simple tree matching.

    Elements match if their tags and parents do, in order, such that most elements have a
    counterpart.  How well two elements match depends only on what they hold, so elements with the
    same structure are compared once.
    """
    if page == wrapper:
        return list(range(page.count(" ") + 1))
    (tags, inner, levels), (others, slots, floors) = _children(page), _children(wrapper)
    found = [-1] * len(tags)
    known: dict[tuple, int] = {}
    kinds, forms = _structures(tags, inner, known), _structures(others, slots, known)
    score: dict[tuple[int, int], int] = {}

    def table(a: int, b: int) -> list[list[int]]:
        """The best scores of the first i children of ``a`` with the first j of ``b``."""
        best = [[0] * (len(slots[b]) + 1)]
        for i in inner[a]:
            row = [0]
            for j, slot in enumerate(slots[b]):
                row.append(max(row[j], best[-1][j + 1], best[-1][j] + score.get((kinds[i], forms[slot]), 0)))
            best.append(row)
        return best

    for level, floor in reversed(list(zip(levels, floors))):
        for kind, a in {kinds[a]: a for a in level}.items():
            for form, b in {forms[b]: b for b in floor}.items():
                if tags[a] == others[b] and (kind, form) not in score:
                    score[kind, form] = 1 + table(a, b)[-1][-1]
    found[0], pairs = 0, [(0, 0)]
    while pairs:
        a, b = pairs.pop()
        best, i, j = table(a, b), len(inner[a]), len(slots[b])
        while i and j:
            if best[i][j] == best[i - 1][j]:
                i -= 1
            elif best[i][j] == best[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                found[inner[a][i]] = slots[b][j]
                pairs.append((inner[a][i], slots[b][j]))
    return found


def blocks(html: str) -> tuple[str, list[tuple[int, int, str]]]:
    """The page's layout and its text blocks in order: place in the layout, fate, text.

    If the page has an article, only that is its text.  All of it stays but lines that are
    links, which go if the template holds them.
    """
    nodes = tree(html)
    shape, found, below = layout(nodes), [], [(nodes[0], nodes[0].texts())]
    while below:
        node, texts = below[-1]
        part = next(texts, None)
        if part is None:
            below.pop()
        elif isinstance(part, str):
            found.append((node, part))
        elif not part.chrome:
            below.append((part, part.texts()))
    article = any(node.inside for node, _ in found)
    return shape, [(node.place, OUTSIDE if node.inside != article else KEPT if article and node.linked < node.chars else SLOT, text)
                   for node, text in found]


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [blocks(html) for html in batch["html"].to_pylist()]
        found = [[{"node": n, "fate": f, "text": t} for n, f, t in page] for _, page in pages]
        kind = pa.list_(pa.struct([("node", pa.int32()), ("fate", pa.int32()), ("text", pa.string())]))
        yield pa.record_batch([batch["id"], batch["url"], batch["host"], pa.array([shape for shape, _ in pages], pa.string()), pa.array(found, kind)],
                              names=["id", "url", "host", "layout", "blocks"])


def _marked(batch: pa.RecordBatch) -> Iterator[list[tuple[int | None, int, str]]]:
    """For every page its blocks: a hash of slot and text (none without a counterpart in the wrapper), fate, text."""
    for shape, wrapper, page in zip(*(batch[c].to_pylist() for c in ("layout", "wrapper", "blocks"))):
        slots = aligned(shape, wrapper or "")
        yield [(None if slots[b["node"]] < 0 else int.from_bytes(
            blake2b(slots[b["node"]].to_bytes(4, "little") + b["text"].encode(), digest_size=8).digest(), "little", signed=True),
            b["fate"], b["text"]) for b in page]


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each page a digest of its text, and every block's mark with the characters that it could take away.

    The entry without a mark stands for the page as a whole.
    """
    for batch in batches:
        rows = []
        for host, page in zip(batch["host"].to_pylist(), _marked(batch)):
            content, sizes, total = blake2b(digest_size=16), Counter(), 0
            for mark, fate, text in page:
                total += len(text) if fate else 0
                if fate:
                    content.update(text.encode() + b"\0")
                if mark is not None:
                    sizes[mark] += len(text) if fate == SLOT else 0
            marks = [(None, total), *sorted(sizes.items())]
            rows.append({"host": host, "content": content.digest(), "marks": [{"mark": m, "chars": n} for m, n in marks]})
        yield pa.RecordBatch.from_pylist(rows, _OUTLINE)


def templates(pages: DataFrame) -> DataFrame:
    """``host, constant``: hashes of the texts that stand in one slot of most different pages of a host.

    ``pages`` has ``host, layout, wrapper, blocks`` of pages with text.  Pages with the same text
    count once.  Hosts with fewer than four different pages have no template, nor have those
    where it would take over nine tenths of all text: their pages are versions of one page.
    """
    different = pages.mapInArrow(_outlines, "host string, content binary, marks array<struct<mark:long,chars:long>>") \
        .groupBy("host", "content").agg(F.min("marks").alias("marks"))
    counted = staged(different.select("host", F.inline("marks")).groupBy("host", "mark")
                     .agg(F.count("*").alias("n"), F.sum("chars").alias("chars")).where("n > 2"), "page-text")
    hosts = counted.where("mark is null and n >= 4").select("host", F.col("n").alias("pages"), F.col("chars").alias("total"))
    return counted.where("mark is not null").join(hosts, "host").where("2 * n > pages").groupBy("host", "total") \
        .agg(F.collect_list("mark").alias("constant"), F.sum("chars").alias("shared")).where("10 * shared <= 9 * total").select("host", "constant")


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for constant, page in zip(batch["constant"].to_pylist(), _marked(batch)):
            gone = set(constant or ())
            found.append(" ".join(text for mark, fate, text in page if fate == KEPT or fate == SLOT and mark not in gone))
        yield pa.record_batch([batch["id"], batch["url"], pa.array(found, pa.string()), pa.array([len(t) for t in found], pa.int64())],
                              names=["id", "url", "text", "n_chars"])


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article of every page, without menus, headers, adverts, forms, comments and the like.

    A host's wrapper is the structure that most of its pages have.  Every page is aligned with
    it by simple tree matching.  Text that is the same in one slot of most pages is template and
    goes; slots that vary hold the content (see ``templates``).  Furniture that varies too is
    known by its element, class or id.  A page with an article element keeps all text of it,
    headings that recur on every page included; only recurring links go from there.

    What is left is the text: character references decoded, white space within a block as one
    space, blocks joined by one space.  Null html counts as empty, null URLs as one host without
    a name.  Returns ``<id_col>, <url_col>, text`` (empty if there is none) and ``n_chars``, one
    row per input row.
    """
    named = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), url_host(url_col).alias("host"),
                         F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    kind = named.schema["id"].dataType.simpleString()
    parsed = staged(named.mapInArrow(_parsed, f"id {kind}, url string, host string, layout string, blocks {_BLOCKS}"), "page-text")
    wrappers = staged(parsed.where("size(blocks) > 0").groupBy("host", "layout").agg(F.count("*").alias("n"))
                      .groupBy("host").agg(F.max(F.struct("n", "layout")).alias("most")).select("host", F.col("most.layout").alias("wrapper")), "page-text")
    constant = templates(parsed.where("size(blocks) > 0").join(wrappers, "host").select("host", "layout", "wrapper", "blocks"))
    learned = staged(constant.join(wrappers, "host"), "page-text")  # its measured size spares the pages a shuffle
    return parsed.join(learned, "host", "left").select("id", "url", "layout", "wrapper", "blocks", "constant") \
        .mapInArrow(_extract, f"id {kind}, url string, text string, n_chars long").withColumnsRenamed({"id": id_col, "url": url_col})
