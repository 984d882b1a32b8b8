"""Main text of web pages, from the containers on which a host's pages agree.

Every page scores its containers by the running text they hold.  The page's best
container votes with its generalised path (tags and classes, without numbers),
votes are summed per host in Spark, and all pages of the host are then read from
the path that won.  A page without that path is read from its own best container.
Page furniture inside the container (menus, adverts, comments, forms) is left out
in either case.
"""

from __future__ import annotations

import html as markup
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import stored

# Comments, raw-text elements, tags with quoted attribute values, declarations.  Each
# alternative runs to the end of the page when it is never closed, as browsers do.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|iframe|textarea|svg)\b(?:[^>]*+)(?:>|\Z).*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|))*+)(?:>|\Z)
    |<[!?/][^>]*(?:>|\Z)""",
    re.I | re.S | re.X,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
# Elements that hold no article text, wherever they stand.
FURNITURE = frozenset("aside button datalist dialog footer head header menu nav object select title".split())
# Their class describes the page, such as its layout; so does that of an article outside other articles.
PAGE_PARTS = frozenset(["html", "body", "main"])
# Words in a class, id or role that mark page furniture, as a form tag does.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies discussion disqus footer login masthead menu nav navbar navigation newsletter notice "
    "notices pagination popup promo promotion related replies respond search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# A marked element with so many times the running text left without it wraps the page's content.
WRAPS = 9
# An element of the key is closed by the start of one of these.
CLOSED_BY = {
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]),
    "td": frozenset(["td", "th", "tr"]),
    "th": frozenset(["td", "th", "tr"]),
    "option": frozenset(["option"]),
}


@dataclass
class Page:
    """Elements in page order (parent number, generalised path, whether furniture) and the text blocks in them."""

    parents: list[int] = field(default_factory=lambda: [-1])
    paths: list[str] = field(default_factory=lambda: [""])
    furniture: list[bool] = field(default_factory=lambda: [False])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)

    def _spread(self) -> None:
        for node, parent in enumerate(self.parents):
            self.furniture[node] = self.furniture[node] or (parent >= 0 and self.furniture[parent])

    def settle(self, marked: list[bool]) -> None:
        """Make marked elements furniture, except wrappers of the page's content, and with all furniture what is in it."""
        self._spread()
        held = [0.0] * len(self.parents)
        for node, text, linked in self.blocks:
            if not self.furniture[node]:
                held[node] += max(0.0, len(text) - 2.0 * linked)
        plain = held[:]  # without what stands in marked elements further down
        for node in range(len(held) - 1, 0, -1):
            held[self.parents[node]] += held[node]
            plain[self.parents[node]] += 0.0 if marked[node] else plain[node]
        # Elements with more than half of the text lie inside each other, so the outermost comes first.
        left = plain[0]
        for node, is_marked in enumerate(marked):
            if is_marked and 2 * held[node] > held[0]:
                if held[node] <= WRAPS * left:
                    break
                marked[node] = False
                left += plain[node]
        self.furniture = [f or m for f, m in zip(self.furniture, marked)]
        self._spread()

    def scores(self) -> dict[int, float]:
        """Running text per container: what stands outside links, half as much for each level further up."""
        out: dict[int, float] = {}
        for node, text, linked in self.blocks:
            worth = max(0.0, len(text) - 2.0 * linked)
            if worth and not self.furniture[node]:
                node = self.parents[node] if self.parents[node] >= 0 else node
                while node >= 0 and worth >= 1e-3:
                    out[node] = out.get(node, 0.0) + worth
                    node, worth = self.parents[node], worth / 2
        return out

    def best_path(self) -> tuple[str, float] | None:
        scores = self.scores()
        node = max(scores, key=lambda k: (scores[k], -k), default=None)
        return None if node is None else (self.paths[node], scores[node])

    def text(self, path: str | None) -> str:
        """Blocks inside the elements with this path, or inside the page's own best container."""
        roots = {k for k, p in enumerate(self.paths) if p == path and not self.furniture[k]}
        inside = [False] * len(self.parents)
        for k, parent in enumerate(self.parents):
            inside[k] = k in roots or (parent >= 0 and inside[parent])
        found = "\n".join(text for node, text, _ in self.blocks if inside[node] and not self.furniture[node])
        own = None if found else self.best_path()
        return self.text(own[0]) if own and own[0] != path else found


def read_page(source: str) -> Page:
    page, open_elements = Page(), [("", 0)]
    pieces: list[str] = []
    marked = [False]
    linked = links = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            page.blocks.append((open_elements[-1][1], text, min(linked, len(text))))
        pieces.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = markup.unescape(text)
            pieces.append(text)
            linked += len(text) if links else 0

    for found in _MARKUP.finditer(source):
        add(source[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = 0 if found["close"] else 1
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            continue
        flush()
        if found["close"]:
            names = [name for name, _ in open_elements]
            if tag in names:
                del open_elements[len(names) - 1 - names[::-1].index(tag) :]
            continue
        if tag in VOID:
            continue
        if open_elements[-1][0] == "p" or tag in CLOSED_BY.get(open_elements[-1][0], ()):
            open_elements.pop()
            if tag in CLOSED_BY.get(open_elements[-1][0], ()):
                open_elements.pop()
        parent = open_elements[-1][1]
        attributes = found["attributes"]
        names = " ".join("".join(m) for m in _NAMES.findall(attributes)).lower() if attributes else ""
        words = re.findall(r"[a-z]+", names)
        page.parents.append(parent)
        page.paths.append(f"{page.paths[parent]}/{'.'.join([tag, *words])}")
        page.furniture.append(tag in FURNITURE or bool(attributes and _HIDDEN.search(attributes)))
        named = not FURNITURE_NAMES.isdisjoint(words) and tag not in PAGE_PARTS
        if named and tag == "article":  # inside another one it may be a comment
            named = any(name == "article" for name, _ in open_elements)
        marked.append(named or tag == "form")
        open_elements.append((tag, len(page.parents) - 1))
    add(source[at:])
    flush()
    page.settle(marked)
    return page


def host_paths(pages: DataFrame) -> DataFrame:
    """The winning container path of every host: most pages, then most text, then the least path."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = [read_page(text or "").best_path() or (None, 0.0) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([b[0] for b in best], pa.string()), pa.array([b[1] for b in best], pa.float64())],
                ["host", "path", "score"],
            )

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string, score double")
    counted = votes.where("path is not null").groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("score").alias("score"))
    order = F.struct("n", F.round("score", 0).alias("score"), F.negate(F.xxhash64("path")).alias("tie"))
    return counted.groupBy("host").agg(F.max_by("path", order).alias("winner"))


def extract_text(pages: DataFrame, column: str = "text") -> DataFrame:
    """Add the main text of every page; empty for a NULL or textless page.

    ``pages`` has ``url`` and ``html``; pages without a host vote together.
    Other columns and repeated rows are kept; an existing ``column`` is replaced.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))
    pages = pages.drop(column)
    names = pages.columns
    keyed = pages.select(F.struct(*names).alias("row"), host.alias("host"))
    winners = stored(host_paths(keyed.select("host", "row.html")), "host-paths")
    joined = keyed.join(winners, "host", "left").select("row.*", F.col("winner").alias("_winner"))
    place = names.index("html")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources, winners = batch.column(place).to_pylist(), batch.column(len(names)).to_pylist()
            texts = [read_page(s).text(w) if s else "" for s, w in zip(sources, winners)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*names, column])

    return joined.mapInArrow(extracted, T.StructType([*pages.schema.fields, T.StructField(column, T.StringType())]))
