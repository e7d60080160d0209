"""Main text of web pages from a tree-structured graphical model.

Every block of a page is a node that is furniture, content, or part of the frame
that holds the content. What a node looks like speaks for one of the three, and
parent-child potentials tie it to the block around it. Sum-product messages, first from the leaves upward and then
from the root downward, give each node its exact marginal; blocks likelier content
than not make up the text.
"""

from __future__ import annotations

import html
import math
import re
from ast import literal_eval
from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keytide.llm.common import prepare

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^\"'>]|\"[^\"]*\"|'[^']*')*+>|[^>]*+(?:>|\Z))|<[!?/][^>]*+(?:>|\Z)", re.S
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# The words of a name, also of one in camel case.
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# What ends a sentence, or parts one.
MARKS = re.compile(r"[.!?,;:\u2026\u3001\u3002](?=\s|$)")
# Elements whose inside is never text of the page.
RAW = {"script", "style", "title", "textarea", "iframe", "noscript", "template", "select", "svg", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {
    "html", "head", "body", "address", "article", "aside", "blockquote", "button", "caption", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "legend", "li", "main", "menu",
    "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
# An opening tag of the first kind ends an open element of the second, up to the third.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}),
    "th": ({"td", "th"}, {"table", "tr"}),
}
# Words in class, id and role names that tell what a block is for.
FURNITURE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "disclaimer", "discussion", "footer", "form", "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "pagination", "popup", "promo", "promotion", "related", "reply", "replies", "search", "share", "sharing", "sidebar", "signup",
    "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
CONTENT_NAMES = {"article", "body", "content", "entry", "main", "post", "story", "text"}
FURNITURE_TAGS = {"nav", "aside", "footer", "form", "header", "menu", "button", "dialog"}
MAIN_TAGS = {"article", "main"}
FURNITURE, CONTENT, FRAME = STATES = 0, 1, 2

# Pages made up to show the model what a sample of real pages may lack.
EXAMPLES = (
    """<html><body><header class="site-header"><a href="/">Home</a></header><nav class="menu"><ul><li><a>News</a></li></ul></nav>
<div class="cookie notice"><p>We use cookies on this site.</p></div><div class="banner"><p>Buy now.</p></div>
<main><article><h1>How rivers move</h1><p>A river carries sand and stones to the sea, and every flood moves its banks a little.</p>
<h2>Banks</h2><div><p>The outer bank of a bend wears away while the inner bank grows.</p></div>
<ul><li>Sand settles where the water is slow.</li></ul><blockquote><p>No one steps into the same river twice.</p></blockquote>
<table><tr><td>Length of the river</td></tr></table><pre>depth = 4</pre><section><p>Old maps show where the river once ran through the valley.</p></section>
<aside class="related"><p>More about lakes</p></aside></article>
<section class="comments"><h2>Comments</h2><div class="comment"><p>I liked this piece, thank you for writing about rivers.</p></div></section></main>
<div class="sidebar"><h3>Popular</h3><ul><li><a>Ten lakes</a></li></ul></div><form><p>Sign up</p><button>Send</button></form>
<aside><p>About us</p></aside><footer><p>Terms of use</p></footer></body></html>""",
    """<html><body><div class="navbar"><a>Start</a></div><div class="promo"><div><p>Only today: two for one.</p></div></div><div id="content">
<h1>Bread at home</h1><p>Flour, water and salt are all that a good loaf needs, and time.</p><div><p>Let the dough rest for a night.</p></div>
<ol><li>Mix the flour and the water.</li></ol></div><div id="comments"><h3>Two replies</h3><div><p>My loaf came out flat, what did I do wrong?</p></div></div>
<div class="widget"><h3>Archive</h3><ul><li><a>March</a></li></ul></div><div class="footer"><p>All rights reserved</p></div></body></html>""",
)


@dataclass
class Page:
    """A page's blocks in page order: parents come before their children."""

    parent: list[int] = field(default_factory=list)
    tag: list[str] = field(default_factory=list)
    names: list[str] = field(default_factory=list)
    text_size: list[int] = field(default_factory=list)
    link_size: list[int] = field(default_factory=list)
    marks: list[int] = field(default_factory=list)
    # (node, line, text): texts of one line stand in one block without a break.
    texts: list[tuple[int, int, str]] = field(default_factory=list)


def name_kind(attrs: str) -> str:
    """Whether the element's class, id or role names it furniture, content or neither.
    Names that speak for both are ``mixed`` and leave the choice to other evidence."""
    kinds = set()
    for name in " ".join("".join(m) for m in NAMES.findall(attrs)).split():
        words = {w.lower() for w in WORDS.findall(name)}
        kinds.add("furniture" if words & FURNITURE_NAMES else "content" if words & CONTENT_NAMES else "none")
    return "mixed" if {"furniture", "content"} <= kinds else "furniture" if "furniture" in kinds else "content" if "content" in kinds else "none"


def parse_page(source: str) -> Page:
    """Blocks and texts of a page, with the usual repairs: unclosed paragraphs, list
    items and cells end where the next begins, stray end tags are ignored. Inline
    elements belong to their block unless their name marks them as furniture."""
    page = Page([-1], ["html"], ["none"], [0], [0], [0])
    open_: list[tuple[str, int]] = [("html", 0)]  # tag, node in force
    counts: Counter = Counter()
    line = at = links = 0

    def text(upto: int) -> None:
        piece = source[at:upto]
        if piece:
            node = open_[-1][1]
            page.texts.append((node, line, piece))
            size = len(piece.strip())
            page.text_size[node] += size
            page.marks[node] += len(MARKS.findall(piece))
            if links:
                page.link_size[node] += size

    def close(depth: int) -> None:
        nonlocal links
        for tag, _ in open_[depth:]:
            counts[tag] -= 1
            links -= tag == "a"
        del open_[depth:]

    def last_open(tags: set[str], within: set[str]) -> int:
        if any(counts[t] for t in tags):
            for i in range(len(open_) - 1, 0, -1):
                if open_[i][0] in tags:
                    return i
                if open_[i][0] in within:
                    break
        return 0

    while found := MARKUP.search(source, at):
        text(found.start())
        at = found.end()
        if not found["tag"]:
            continue
        tag = found["tag"].lower()
        block = tag in BLOCKS
        line += block
        if found["end"]:
            if counts[tag] and (depth := last_open({tag}, set())):
                close(depth)
            continue
        if tag == "svg" and found["attrs"].endswith("/>"):
            continue  # a drawing that ends with its own tag has no inside
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}\\b[^>]*>?", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        if tag in VOID:
            if tag == "br":
                page.texts.append((open_[-1][1], line, " "))
            continue
        if block and (depth := last_open({"p"}, {"td", "th", "button", "caption"})):
            close(depth)
        if tag in CLOSES and (depth := last_open(*CLOSES[tag])):
            close(depth)
        node = open_[-1][1]
        kind = name_kind(found["attrs"]) if "=" in found["attrs"] else "none"
        if block and tag != "html" or kind == "furniture":
            for column, value in ((page.parent, node), (page.tag, tag), (page.names, kind), (page.text_size, 0), (page.link_size, 0), (page.marks, 0)):
                column.append(value)
            node = len(page.parent) - 1
        open_.append((tag, node))
        counts[tag] += 1
        links += tag == "a"
    text(len(source))
    for i in range(len(page.parent) - 1, 0, -1):
        page.text_size[page.parent[i]] += page.text_size[i]
        page.link_size[page.parent[i]] += page.link_size[i]
        page.marks[page.parent[i]] += page.marks[i]
    return page


def looks(page: Page, i: int) -> tuple[tuple[str, object], ...]:
    """What the model sees of a node: its tag, its name, how much of its text is links, how
    long it is and how many sentence marks it has."""
    size = page.text_size[i]
    linked = page.link_size[i] / size if size else 0
    return ("tag", page.tag[i]), ("name", page.names[i]), ("links", 0 if linked < 0.3 else 1 if linked < 0.7 else 2), ("size", min(size, 400).bit_length() // 3), ("marks", min(page.marks[i], 3))


def markup_labels(page: Page) -> list[int] | None:
    """Labels of a page that marks its article itself, by element or else by name;
    None for a page that does not."""
    by_tag = bool(MAIN_TAGS & set(page.tag))
    if not by_tag and "content" not in page.names:
        return None
    labels = [FURNITURE] * len(page.parent)
    blocked = [False] * len(page.parent)
    for i in range(1, len(page.parent)):
        above = page.parent[i]
        # Below furniture inside an article nothing is content any more.
        blocked[i] = blocked[above] or page.tag[i] in FURNITURE_TAGS or page.names[i] == "furniture"
        main = page.tag[i] in MAIN_TAGS if by_tag else page.names[i] == "content"
        if not blocked[i] and (main or labels[above] == CONTENT):
            labels[i] = CONTENT
            while labels[above] == FURNITURE and above >= 0:
                labels[above] = FRAME
                above = page.parent[above]
    return labels


def scaled(values: list[float]) -> list[float]:
    """Values with the sum 1, none so small that a product of many becomes zero."""
    total = sum(values)
    return [max(v / total, 1e-100) for v in values]


@dataclass(frozen=True)
class PageModel:
    """Potentials: the three log-likelihoods of a look, and P(child | parent) as
    ``tie[parent][child]``."""

    looks: dict[tuple[str, object], tuple[float, float, float]]
    tie: tuple[tuple[float, float, float], ...]

    def marginals(self, page: Page) -> list[float]:
        """P(content) of every node, by sum-product over the page's tree."""
        n = len(page.parent)
        below = []
        for i in range(n):
            logs = [sum(column) for column in zip(*(self.looks.get(x, (0.0, 0.0, 0.0)) for x in looks(page, i)), strict=True)]
            most = max(logs)
            below.append([math.exp(x - most) for x in logs])
        up = [[1.0, 1.0, 1.0]] * n
        for i in range(n - 1, 0, -1):
            f, c, w = below[i]
            up[i] = [t[0] * f + t[1] * c + t[2] * w for t in self.tie]
            below[page.parent[i]] = scaled([a * b for a, b in zip(below[page.parent[i]], up[i], strict=True)])
        # The page as a whole is never content itself.
        full = [scaled([below[0][FURNITURE], 0.0, below[0][FRAME] + 1e-300])] + [[]] * (n - 1)
        for i in range(1, n):
            f, c, w = [a / b for a, b in zip(full[page.parent[i]], up[i], strict=True)]
            down = [f * self.tie[0][s] + c * self.tie[1][s] + w * self.tie[2][s] for s in STATES]
            full[i] = scaled([a * b for a, b in zip(below[i], down, strict=True)])
        return [p[CONTENT] for p in full]

    def main_text(self, source: str | None) -> str:
        """The page's content blocks, one a line."""
        if not source:
            return ""
        page = parse_page(source)
        content = self.marginals(page)
        lines: dict[int, list[str]] = {}
        for node, line, piece in page.texts:
            if content[node] > 0.5:
                lines.setdefault(line, []).append(piece)
        blocks = (" ".join(html.unescape("".join(pieces)).split()) for pieces in lines.values())
        return "\n".join(b for b in blocks if b)

    def extract(self, pages: DataFrame, source: Column) -> Column:
        """A column with the main text of each page."""
        model = pages.sparkSession.sparkContext.broadcast(self)

        @F.pandas_udf("string")
        def text_of(sources: pd.Series) -> pd.Series:
            return sources.map(lambda s: model.value.main_text(s))

        return text_of(source)


def count_page(source: str, counts: Counter) -> None:
    """Add a labelled page's nodes to the training counts."""
    page = parse_page(source)
    labels = markup_labels(page)
    if labels is not None:
        for i in range(1, len(labels)):
            counts["tie", labels[page.parent[i]], labels[i]] += 1
            for look in looks(page, i):
                counts["look", look, labels[i]] += 1


def fit_pages(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", sample_pages: int = 2000) -> PageModel:
    """Train on at most ``sample_pages`` pages that mark their own article, and on
    the built-in examples, which together weigh as much as half of the sample. Pages
    are picked by the hash of their id."""
    prepare(pages.sparkSession)
    chosen = pages.select(F.col(id_col).alias("id")).orderBy(F.xxhash64("id"), "id").limit(sample_pages).distinct()
    sample = pages.select(F.col(id_col).alias("id"), F.col(html_col).alias("html")).join(F.broadcast(chosen), "id")

    def counted(batches):
        counts: Counter = Counter()
        for batch in batches:
            for source in batch["html"]:
                count_page(source or "", counts)
        yield pd.DataFrame([(repr(k), n) for k, n in counts.items()], columns=["what", "n"])

    rows = sample.select("html").mapInPandas(counted, "what string, n bigint").groupBy("what").agg(F.sum("n").alias("n")).collect()
    known = {r["what"]: r["n"] for r in rows}
    counts: Counter = Counter()
    for source in EXAMPLES:
        count_page(source, counts)
    weight = 1 + known.get(repr(("look", ("tag", "body"), FRAME)), 0) // (2 * len(EXAMPLES))
    counts = Counter({key: n * weight for key, n in counts.items()})
    for what, n in known.items():
        counts[literal_eval(what)] += n
    ties = [[counts["tie", a, b] + 0.1 for b in STATES] for a in STATES]
    tie = tuple(tuple(t / sum(row) for t in row) for row in ties)
    kinds = {key[1] for key in counts if key[0] == "look"}
    nodes = [sum(counts["look", kind, s] for kind in kinds if kind[0] == "tag") for s in STATES]
    odds = {k: tuple(math.log((counts["look", k, s] + 0.5) / (nodes[s] + 1)) for s in STATES) for k in kinds}
    return PageModel(odds, tie)


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", **fit) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars`` (code points).

    One row per input row, from the whole source. Character references are decoded,
    white space inside a block becomes one space, and blocks are joined by one line
    feed. Null and empty pages, and pages without content, give an empty text.
    """
    model = fit_pages(pages, id_col, html_col, **fit)
    texts = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), model.extract(pages, F.col(html_col)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))
