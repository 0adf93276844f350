"""Main text of web pages, told from boilerplate by markup and by the sorted suffixes of each host's pages."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial
from html import unescape
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallo.llm.arrow import slices
from medallo.llm.storage import stored

# A comment, or a tag with its name, attributes and closing slash. Attributes follow the rules of HTML: quotes
# count only around a whole value. Every repeat is possessive and a tag may end with the page, so one pass is enough.
TAG = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-z]))[^>]*+>?+|"""
    r"""<(/?)([a-z][^\s>/]*+)((?:\s++|/(?!>)|(?:=[^\s/>=]*+|[^\s/>=]++)(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]++)?+)?+)*+)(/?)(?:>|\Z)""",
    re.DOTALL | re.ASCII | re.IGNORECASE,
)
# Elements whose content is no main text unless they wrap the article, and those that are skipped unparsed.
ASIDE = frozenset("head title nav header footer aside menu form button select textarea dialog noscript template iframe object svg".split())
UNPARSED = frozenset(("script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"))
IN_HEAD = UNPARSED | {"base", "link", "meta"}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that end where the next of their kind begins.
ITEMS = frozenset("li dt dd tr td th option".split())
ARTICLE = frozenset(("article", "main"))
NAMED_ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|side-?bar|menu|nav\w*|header|footer|cookies?|consent|notice|popup|modal|comments?|replies|"
    r"disqus|share|sharing|social|newsletter|subscribe|related|breadcrumbs?|widget)(?:$|[\s_-])"
)
# Names that tell whether a page has such a part, not that the element is one.
TOLD_OF = re.compile(r"(?<![^\s_-])(?:no|has|with|without)[_-]\S*")
NAMED_ARTICLE = re.compile(r"(?:^|[\s_-])(?:article|post|entry|story|main)(?:-?(?:body|content|text))?(?:$|\s)")
NAMES = re.compile(r"""(?<![^\s"'/])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# A passage of this many words on two different pages of a host is boilerplate.
REPEATED_WORDS = 8
# Pages whose suffixes one task holds at once.
PAGES_AT_ONCE = 256


class _Page:
    """Open elements of a page being read, and its pieces of text.

    Elements that look like boilerplate are numbered; ``outer`` and ``depth`` give the
    next such element around each and how many there are. Number 0 is the page itself.
    """

    def __init__(self) -> None:
        self.stack: list[tuple[str, bool, int]] = []
        self.open: Counter[str] = Counter()
        self.outer, self.depth, self.holders = [0], [0], {0}
        self.pieces: list[tuple[int, bool, int, str]] = []
        self.block = 0

    def state(self) -> tuple[bool, int]:
        """Whether an article is open, and the innermost element that looks like boilerplate."""
        return self.stack[-1][1:] if self.stack else (False, 0)

    def add(self, text: str) -> None:
        if text:
            self.pieces.append((self.block, *self.state(), text))

    def cut(self, size: int) -> None:
        while len(self.stack) > size:
            self.open[self.stack.pop()[0]] -= 1

    def nearest(self, name: str) -> int | None:
        """Place of the innermost open ``name``; an inline element is not looked for outside the current block."""
        if self.open[name]:
            for i in range(len(self.stack) - 1, -1, -1):
                if self.stack[i][0] == name:
                    return i
                if name in INLINE and self.stack[i][0] not in INLINE:
                    break
        return None

    def end(self, name: str) -> None:
        at = self.nearest(name)
        if at is not None:
            self.cut(at)

    def start(self, name: str, attributes: str) -> None:
        if self.stack and self.stack[-1][0] == "head" and name not in IN_HEAD:
            self.cut(len(self.stack) - 1)
        if name not in INLINE:
            inner = len(self.stack)
            while inner and self.stack[inner - 1][0] in INLINE:
                inner -= 1
            if inner and (self.stack[inner - 1][0] == "p" or self.stack[inner - 1][0] == name in ITEMS):
                self.cut(inner - 1)
        article, around = self.state()
        named = " ".join("".join(m) for m in NAMES.findall(attributes)).lower() if attributes else ""
        like_aside = name in ASIDE or bool(named and name not in ("body", "main") and NAMED_ASIDE.search(TOLD_OF.sub("", named)))
        if like_aside:
            self.outer.append(around)
            self.depth.append(self.depth[around] + 1)
            around = len(self.outer) - 1
        elif name in ARTICLE:
            holder = around
            while holder not in self.holders:
                self.holders.add(holder)
                holder = self.outer[holder]
        self.stack.append((name, article or name in ARTICLE or bool(named and NAMED_ARTICLE.search(named)), around))
        self.open[name] += 1

    def blocks(self) -> list[tuple[bool, str]]:
        """The blocks outside boilerplate, unless such an element wraps the page's article.

        Related pages and comments can be marked as articles too. They lie deeper in such
        elements than the page's own article, which has the most text. Text outside all
        such elements counts as the article where none is marked there.
        """
        found = [p for p in self.pieces if p[2] in self.holders]
        sizes: Counter[int] = Counter()
        for _, article, around, text in found:
            sizes[self.depth[around]] += len(text) if article else 0
        sizes[0] = sizes[0] or sum(len(text) for _, _, around, text in found if not around)
        depth = max(sorted(sizes), key=sizes.__getitem__, default=0)
        out = []
        for _, block in groupby((p for p in found if self.depth[p[2]] <= depth), key=itemgetter(0)):
            pieces = list(block)
            text = " ".join(unescape("".join(p[3] for p in pieces)).split())
            if text:
                out.append((any(p[1] for p in pieces), text))
        return out


def blocks(html: str) -> list[tuple[bool, str]]:
    """Text blocks in page order without marked boilerplate; true where markup says it is the article.

    Takes time in proportion to the page's length, whatever its tags. A tag that the
    page's end cuts off is no text.
    """
    page, at, unclosed = _Page(), 0, set()
    for tag in iter(lambda: TAG.search(html, at), None):
        page.add(html[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            page.block += 1
        elif name in VOID:
            page.add(" ")
        if tag[1]:
            page.end(name)
        elif name in UNPARSED:
            close = None if name in unclosed else re.compile(rf"</{name}(?![^\s/>])[^>]*+>?+", re.IGNORECASE).search(html, at)
            if close:
                at = close.end()
            else:  # as if the tag were not there
                unclosed.add(name)
        elif name not in VOID and not tag[4]:
            page.start(name, tag[3])
    page.add(html[at:])
    return page.blocks()


def _settled(found: list[tuple[bool, str]]) -> str | None:
    """The text where markup settles it: the article's blocks, or nothing at all."""
    article = [text for own, text in found if own]
    return "\n".join(article) if article or not found else None


def _page_batches(batches: Iterator[pa.RecordBatch], settled: bool) -> Iterator[pa.RecordBatch]:
    """Pages whose text markup settles, or else the blocks of the others."""
    for batch in slices(batches, "html"):
        found = [blocks(h or "") for h in batch.column("html").to_pylist()]
        texts = [_settled(f) for f in found]
        mask = pa.array([(t is not None) == settled for t in texts], pa.bool_())
        column = pa.array(texts, pa.string()) if settled else pa.array([[t for _, t in f] for f in found], pa.list_(pa.string()))
        names = ["page_id", "url", "text" if settled else "blocks"]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), column], names).filter(mask)


def _suffixes(host: str, words: list[str]) -> list[bytes]:
    """Digests of the first words of a block's suffixes, as many as make a passage; of one host alone."""
    starts = range(len(words) - REPEATED_WORDS + 1)
    return [xxhash.xxh3_128_digest("\n".join((host, *words[i : i + REPEATED_WORDS]))) for i in starts]


def _suffix_groups(table: pa.Table) -> pa.Table:
    """Each different suffix of some pages once, with the lowest and highest number of a page that has it."""
    pages: dict[bytes, tuple[int, int]] = {}
    for host, blocks_ in zip(table.column("host").to_pylist(), table.column("blocks").to_pylist(), strict=True):
        page = xxhash.xxh3_64_intdigest("\n".join(blocks_)) >> 1  # a page and its copy are one page
        for suffix in {s for block in blocks_ for s in _suffixes(host, block.split(" "))}:
            low, high = pages.get(suffix, (page, page))
            pages[suffix] = min(low, page), max(high, page)
    part = pa.array([table.column("part")[0].as_py()] * len(pages), pa.int64())
    ends = [pa.array([p[i] for p in pages.values()], pa.int64()) for i in (0, 1)]
    return pa.table([part, pa.array(list(pages), pa.binary()), *ends], ["part", "suffix", "low", "high"])


def _unique_runs(table: pa.Table, repeated: pa.Table) -> pa.Table:
    """The text of some pages without the passages that start one of the ``repeated`` suffixes."""
    shared, out = set(repeated.column("suffix").to_pylist()), []
    for host, blocks_ in zip(table.column("host").to_pylist(), table.column("blocks").to_pylist(), strict=True):
        kept = []
        for block in blocks_:
            words, end, own = block.split(" "), 0, []
            starts = {i for i, s in enumerate(_suffixes(host, words)) if s in shared}
            for i, word in enumerate(words):
                end = i + REPEATED_WORDS if i in starts else end
                if i >= end:
                    own.append(word)
            kept.append(" ".join(own))
        out.append("\n".join(k for k in kept if k))
    return pa.table({"page_id": table.column("page_id"), "url": table.column("url"), "text": pa.array(out, pa.string())})


def extract(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every page: blocks in page order, one per line, white space inside them as one space.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    comments go by their elements and names. Where an article is marked, its blocks are
    the text, also if other pages have them. Where none is, the suffixes of all pages of
    the same host are brought together by their first words, which finds the passages
    that any two pages share; what only one page has is kept. A page and its copies count
    as one page there. Extra columns are left out, and an empty table gives an empty one.

    Returns one row per row of ``pages``: page_id, url, text (empty if there is none or
    html is null).
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).cast("string").alias("url"), F.col(html).cast("string").alias("html"))
    kind = rows.schema["page_id"].dataType.simpleString()
    settled = rows.mapInArrow(partial(_page_batches, settled=True), f"page_id {kind}, url string, text string")
    others = rows.mapInArrow(partial(_page_batches, settled=False), f"page_id {kind}, url string, blocks array<string>")
    others = others.withColumn("host", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1)))
    others = stored(others.withColumn("row", F.monotonically_increasing_id()), "unmarked-pages")
    count = others.count()
    if not count:
        return settled
    parts = others.withColumn("part", F.pmod("row", F.lit(count // PAGES_AT_ONCE + 1))).select("part", "host", "page_id", "url", "blocks")
    suffixes = stored(parts.groupBy("part").applyInArrow(_suffix_groups, "part long, suffix binary, low long, high long"), "suffixes")
    repeated = suffixes.groupBy("suffix").agg(F.min("low").alias("first"), F.max("high").alias("last")).where("first < last")
    repeated = suffixes.join(repeated, "suffix", "left_semi").select("part", "suffix")
    unique = parts.groupBy("part").cogroup(repeated.groupBy("part")).applyInArrow(_unique_runs, f"page_id {kind}, url string, text string")
    return settled.unionByName(unique)
