"""The main text of web pages, by a tree-structured model of the page.

Each element that forms a block is a node, and each node is either content or not.
Node potentials say how typical its tag, class names, text length and share of links are of either;
parent-child potentials say how seldom the two differ between an element and the
one around it.  Sum-product message passing, from the leaves to the root and back,
gives each node's marginal probability of being content in view of the whole page.

The potentials are counted on labelled pages: pages that mark their main text with
``<article>`` or ``<main>``.  Each is counted twice, once with these tags hidden, so that the
model also learns to do without them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labcube.llm.common import read_table

# Labelled pages that the model is fitted on at most, and their greatest length in characters.
TRAINING_PAGES, TRAINING_LENGTH = 1000, 100_000

TAG = re.compile(r"(/?)([a-zA-Z][^\s/>]*)")
# The rest of a tag.  A quotation may hold a ">", but only right after "=": other quotes are characters like any other.
TAG_END = re.compile(r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
NAMES = re.compile(r"""\b(?:class|id|role|itemprop|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""\bhidden\b|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
NAME_PART = re.compile(r"[A-Za-z][a-z]*")

# Elements whose text is no text of the page.
SKIPPED = {"script", "style", "noscript", "template", "svg", "iframe", "head", "textarea", "select", "button", "canvas"}
RAW = {"script", "style", "textarea", "title"}
EMPTY = {"br", "hr", "img", "input", "meta", "link", "area", "base", "col", "embed", "source", "track", "wbr"}
BLOCKS = {
    "html", "body", "article", "main", "section", "div", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd",
    "table", "caption", "tr", "blockquote", "pre", "figure", "figcaption", "nav", "aside", "header", "footer", "form", "fieldset",
    "address", "details", "summary", "center",
}
# An opening tag ends these open elements, up to the nearest element that holds them.
CLOSES = {"li": {"li"}, "tr": {"tr"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
HOLDERS = {"ul", "ol", "table", "dl", "div", "section", "article", "main", "body"}
MARKED = {"article", "main"}
# What is no main text even within it: by element, and by the names that sites give such parts.
SIDE_TAGS = {"nav", "aside", "footer", "form", "fieldset"}
SIDE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "disqus", "footer", "form", "hidden", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promoted",
    "recommended", "related", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "widget",
}
MAIN_NAMES = {"article", "content", "entry", "main", "post", "story", "text"}


@dataclass
class Page:
    """The blocks of a page as a tree, parents first, and its pieces of text in order."""

    parent: list[int] = field(default_factory=list)
    tag: list[str] = field(default_factory=list)
    names: list[tuple[str, ...]] = field(default_factory=list)
    texts: list[tuple[int, str]] = field(default_factory=list)
    letters: list[int] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)


def markup(html: str) -> Iterator[tuple[int, int, str, str, str]]:
    """Start and end of each comment and tag, and for tags ``/`` or nothing, name and attributes.

    The time grows with the length of the page alone: once a tag's quotations leave it open
    to the end, quotes mean nothing on the rest of the page, and without a further ``>`` there are no more tags.
    An unclosed comment goes on to the end.
    """
    at, quotes = html.find("<"), True
    while at >= 0:
        end = at + 1
        if html.startswith("!--", end):
            close = html.find("-->", at + 4)
            end = close + 3 if close >= 0 else len(html)
            yield at, end, "", "", ""
        elif html.startswith(("!", "?"), end):
            end = html.find(">", at) + 1
            if not end:
                return
            yield at, end, "", "", ""
        elif tag := TAG.match(html, end):
            rest = TAG_END.match(html, tag.end()) if quotes else None
            quotes = rest is not None
            end = rest.end() if rest else html.find(">", at) + 1
            if not end:
                return
            end = (yield at, end, tag[1], tag[2].lower(), html[tag.end() : end - 1]) or end
        at = html.find("<", end)


def parse(html: str) -> Page:
    """Reads a page, however its tags are closed; blocks end where one starts or ends, and at a line break."""
    page, held = Page(), []
    open_tags: list[tuple[str, int]] = []
    n_open: Counter[str] = Counter()
    done, links, skipped = 0, 0, 0

    def start(tag: str, names: tuple[str, ...]) -> None:
        page.parent.append(node())
        page.tag.append(tag)
        page.names.append(names)
        page.letters.append(0)
        page.linked.append(0)

    def node() -> int:
        return open_tags[-1][1] if open_tags else (0 if page.tag else -1)

    def flush() -> None:
        if held and (text := " ".join(unescape("".join(held)).split())):
            page.texts.append((node(), text))
            page.letters[node()] += len(text)
        held.clear()

    def hold(text: str) -> None:
        if text and not skipped:
            held.append(text)
            if links:
                page.linked[node()] += len(text)

    def open_tag(tag: str, block: int) -> None:
        nonlocal skipped
        open_tags.append((tag, block))
        n_open[tag] += 1
        skipped += tag in SKIPPED

    def close(k: int) -> None:
        nonlocal skipped
        for tag, _ in open_tags[k:]:
            n_open[tag] -= 1
            skipped -= tag in SKIPPED
        del open_tags[k:]

    start("html", ())
    tags, jump = markup(html), None
    while True:
        try:
            begin, end, closing, tag, attributes = tags.send(jump)
        except StopIteration:
            break
        jump = None
        hold(html[done:begin])
        done = end
        if tag == "a":
            links = 0 if closing else 1
        elif tag in ("td", "th") and held:
            held.append(" ")
        elif tag in EMPTY:
            if tag in ("br", "hr"):
                flush()
        elif tag in BLOCKS or tag in SKIPPED:
            if tag in BLOCKS:  # icons and scripts stand within a line
                flush()
            if closing:
                if n_open[tag]:
                    close(next(k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == tag))
                continue
            if tag == "body" and n_open["head"]:
                close(next(k for k, (t, _) in enumerate(open_tags) if t == "head"))
            if tag == "html":
                continue
            ends = CLOSES.get(tag, set()) | ({"p"} if tag in BLOCKS else set())
            if any(n_open[t] for t in ends):
                for k in range(len(open_tags) - 1, -1, -1):
                    if open_tags[k][0] in ends:
                        close(k)
                        break
                    if open_tags[k][0] in HOLDERS:
                        break
            if tag in RAW:
                stop = re.compile(f"</{tag}", re.I).search(html, end)
                done = jump = stop.start() if stop else len(html)
            if tag in SKIPPED:
                open_tag(tag, node())
                continue
            names: tuple[str, ...] = ()
            if attributes:
                names = tuple({p.lower() for v in NAMES.findall(attributes) for p in NAME_PART.findall(" ".join(v))})
                if HIDDEN.search(attributes):
                    names += ("hidden",)
            start(tag, names)
            open_tag(tag, len(page.tag) - 1)
    hold(html[done:])
    flush()
    return page


def features(page: Page, hide_marks: bool = False) -> list[list[str]]:
    """What the potentials look at, for each node; parts of a side block share what tells that it is one."""
    out: list[list[str]] = []
    around: list[set[str]] = []
    for parent, tag, names, letters, linked in zip(page.parent, page.tag, page.names, page.letters, page.linked):
        if hide_marks and tag in MARKED:
            tag = "div"
        side = (around[parent] if parent >= 0 else set()) | (SIDE_NAMES & set(names)) | ({f"<{tag}>"} if tag in SIDE_TAGS else set())
        around.append(side)
        seen = [*{f"<{tag}>", *names} | side]
        if letters:
            seen += [f"length {min(letters.bit_length() // 2, 5)}", f"links {min(4, 4 * linked // letters)}"]
        out.append(seen)
    return out


def labels(page: Page) -> list[bool] | None:
    """Which nodes are content on a page that marks its main text; None for other pages."""
    if not MARKED & set(page.tag):
        return None
    out: list[bool] = []
    for parent, tag, names in zip(page.parent, page.tag, page.names):
        side = tag in SIDE_TAGS or SIDE_NAMES & set(names)
        out.append(not side and (tag in MARKED or (parent >= 0 and out[parent])))
    return out


@dataclass
class Model:
    """Log-odds of content for each feature, and log P(child | parent) with states (other, content)."""

    weights: dict[str, float]
    between: np.ndarray
    root: np.ndarray

    @classmethod
    def trained(cls, pages: list[str]) -> "Model":
        seen, nodes = {True: Counter(), False: Counter()}, Counter({True: 100, False: 100})
        pairs = np.array([[50.0, 2.0], [1.0, 50.0]])
        for page in map(parse, pages):
            if (truth := labels(page)) is None:
                continue
            for hide in (False, True):
                for content, found in zip(truth, features(page, hide)):
                    seen[content].update(found)
                    nodes[content] += 1
            for parent, content in zip(page.parent[1:], truth[1:]):
                pairs[int(truth[parent]), int(content)] += 1
        # Telling names count as seen in half of the nodes, so that they tell also where no marked page has them.
        tags = lambda names: {f"<{t}>" for t in names}
        seen[True].update({f: nodes[True] // 2 for f in MAIN_NAMES | tags(MARKED)})
        seen[False].update({f: nodes[False] // 2 for f in SIDE_NAMES | tags(SIDE_TAGS)})
        odds = lambda f: np.log((seen[True][f] + 0.5) / (nodes[True] + 1)) - np.log((seen[False][f] + 0.5) / (nodes[False] + 1))
        # A tag or a length that is always content in the sample says less than a name does.
        bound = lambda f: 6.0 if f.isalpha() or f[1:-1] in MARKED | SIDE_TAGS else 2.0
        weights = {f: float(np.clip(odds(f), -bound(f), bound(f))) for f in {*seen[True], *seen[False]}}
        return cls(weights, np.log(pairs / pairs.sum(1, keepdims=True)), np.log([0.95, 0.05]))

    def marginals(self, pages: list[Page]) -> list[np.ndarray]:
        """P(content) for every node, by one pass up and one pass down all the trees at once."""
        sizes = [len(p.tag) for p in pages]
        starts = np.concatenate([[0], np.cumsum(sizes)]).astype(int)
        parent = np.concatenate([np.where(np.array(p.parent) < 0, -1, np.array(p.parent) + s) for p, s in zip(pages, starts)])
        depth = np.zeros(len(parent), int)
        for p, s in zip(pages, starts):
            level = [0]
            for up in p.parent[1:]:
                level.append(level[up] + 1)
            depth[s : s + len(level)] = level
        evidence = np.zeros((len(parent), 2))
        get = self.weights.get
        evidence[:, 1] = [sum(get(f, 0.0) for f in found) for p in pages for found in features(p)]
        levels = np.split(np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1])
        below, up = evidence.copy(), np.zeros_like(evidence)
        for rows in levels[:0:-1]:
            up[rows] = np.logaddexp(self.between[:, 0] + below[rows, :1], self.between[:, 1] + below[rows, 1:])
            np.add.at(below, parent[rows], up[rows])
        whole = below + np.where(parent[:, None] < 0, self.root, 0.0)
        for rows in levels[1:]:
            rest = whole[parent[rows]] - up[rows]
            whole[rows] += np.logaddexp(rest[:, :1] + self.between[0], rest[:, 1:] + self.between[1])
        content = 1 / (1 + np.exp(np.clip(whole[:, 0] - whole[:, 1], -500, 500)))
        return np.split(content, starts[1:-1])

    def main_texts(self, htmls: list[str]) -> list[str]:
        """The main text of each page: its content blocks in order, one a line."""
        pages = [*map(parse, htmls)]
        if not pages:
            return []
        return ["\n".join(t for node, t in page.texts if p[node] >= 0.5) for page, p in zip(pages, self.marginals(pages))]


def fit(pages: DataFrame, html: str = "html") -> Model:
    """A model from a seeded choice of up to ``TRAINING_PAGES`` marked pages.

    Of a large table, only a share of the pages is looked at, chosen by hash, so that tasks send few of them.
    """
    share = min(1.0, 10 * TRAINING_PAGES / max(1, pages.count()))
    looked_at = pages.where(F.pmod(F.xxhash64(html), F.lit(1 << 30)) < int(share * (1 << 30)))
    marked = looked_at.where(F.regexp_like(html, F.lit("(?i)<(article|main)[ >]")) & (F.length(html) <= TRAINING_LENGTH))
    chosen = marked.select(F.col(html).alias("html")).orderBy(F.xxhash64("html"), "html").limit(TRAINING_PAGES)
    return Model.trained([r["html"] for r in chosen.collect()])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page; empty for empty and null pages."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    model = spark.sparkContext.broadcast(fit(pages))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = model.value.main_texts([h or "" for h in part.column("html").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                                                  pa.array([*map(len, texts)], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
