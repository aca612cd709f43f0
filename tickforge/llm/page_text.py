"""Extract the main text of web pages with a tree-structured graphical model.

A page's block elements and text blocks form a tree of nodes that are content or not.  Each node's
tag, attribute words, length and links are evidence, and potentials between parent and child say
how labels continue downwards.  Messages passed up and then down the tree give every text block's
probability of being content.  The model is fitted to labelled pages: pages whose markup names
their article, and composed pages that cover common layouts.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.tokens import portions

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>", re.S)
#: Elements that hold plain characters up to their end tag, or else to the end of the page.
RAW = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>", re.I) for name in ("script", "style", "textarea", "title")}
#: Elements whose content is no text of the page, and those of them that cannot hold a section.
HIDDEN = frozenset("noscript template select button svg iframe object".split())
SHORT = ("select", "button", "svg", "iframe")
SECTIONS = frozenset("article main section body".split())
ATTRIBUTE = re.compile(r"""\b(class|id|role|aria-label|itemprop|data-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter "
                   "nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag that ends the open element of the same kind.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
            "th": ("td", "th"), "option": ("option",)}
LISTS = frozenset("ul ol dl table".split())

#: Words that page authors use in class, id and role attributes: for the main text, and for the rest.
MAIN_WORDS = ("article body content entry main post story text page single blog news detail hentry copy "
              "paragraph chapter section").split()
OTHER_WORDS = ("ad ads adv advert advertisement advertising sponsor sponsored promo promotion banner sidebar aside "
               "widget menu nav navigation navbar breadcrumb breadcrumbs header masthead footer copyright legal "
               "comment comments respond reply disqus discussion share sharing social related recommended more "
               "newsletter subscribe subscription signup login form search cookie cookies consent gdpr notice "
               "alert popup modal overlay pagination pager tags toolbar skip").split()


@dataclass
class Page:
    """A page's nodes in document order: parent position, evidence, text, and label if known."""

    parents: list = field(default_factory=list)
    evidence: list = field(default_factory=list)
    texts: list = field(default_factory=list)
    labels: list = field(default_factory=list)


def attribute_words(attributes: str) -> tuple[list[str], str | None]:
    words, label = [], None
    for name, *values in ATTRIBUTE.findall(attributes):
        value = "".join(values)
        if name.lower() == "data-label":
            label = value
        else:
            words += ["word:" + w.lower() for w in WORD.findall(value)]
    return words, label


def markup(source: str) -> list[tuple[int, int, str | None, str, str]]:
    """Where each tag or other markup begins and ends, with a tag's slash, name and attributes.

    Raw and hidden elements are one piece with all they hold.  A hidden element without an end tag of
    its own, or closed in its start tag as drawings may be, hides nothing.
    """
    pieces, opened, at = [], {name: [] for name in HIDDEN}, 0
    while match := MARKUP.search(source, at):
        begin, at = match.span()
        end, name, attributes = match.groups()
        name = name and name.lower()
        if name in RAW:
            if not end and not (opened["svg"] and attributes.endswith("/")):
                last = RAW[name].search(source, at)
                at = last.end() if last else len(source)
            name = None
        elif name in HIDDEN:
            if end and opened[name]:
                first = opened[name].pop()
                begin = pieces[first][0]
                del pieces[first:]
                for others in opened.values():
                    while others and others[-1] >= first:
                        others.pop()
            elif not end and not (name == "svg" and attributes.endswith("/")):
                opened[name].append(len(pieces))
            name = None
        elif name in SECTIONS:
            for short in SHORT:
                opened[short].clear()
        pieces.append((begin, at, end, name, attributes))
    return pieces


def parse(source: str | None) -> Page:
    """Build the tree of a page.  Unclosed and misplaced tags are handled as browsers do: a block
    closes an open paragraph, and an end tag closes everything inside its element."""
    page, stack, text, linked, at = Page(), [("", 0, None)], [], 0, 0
    page.parents, page.evidence, page.texts, page.labels = [-1], [["root"]], [None], [None]
    links = 0

    def close_block():
        nonlocal text, linked
        words = " ".join("".join(text).split())
        if words:
            parent = stack[-1][1]
            if not parent:                                      # text outside all elements: a paragraph of its own
                page.parents.append(0)
                page.evidence.append(["tag:p"])
                page.texts.append(None)
                page.labels.append(stack[-1][2])
                parent = len(page.parents) - 1
            page.parents.append(parent)
            page.evidence.append(["text", f"length:{min(9, int(math.log2(len(words))))}",
                                  f"links:{min(4, 4 * linked // len(words))}"])
            page.texts.append(words)
            page.labels.append(stack[-1][2])
        text, linked = [], 0

    def add(piece: str):
        nonlocal linked
        if piece:
            piece = html.unescape(piece) if "&" in piece else piece
            text.append(piece)
            linked += len(piece) if links else 0

    source = source or ""
    for begin, after, end, name, attributes in markup(source):
        add(source[at:begin])
        at = after
        if name is None:
            continue
        if name in INLINE:
            if name == "a":
                links = 0 if end else 1
            elif name == "br":
                text.append(" ")
            continue
        close_block()
        links = 0
        names = [s[0] for s in stack]
        if end:
            if name in names:
                del stack[len(names) - 1 - names[::-1].index(name):]
            continue
        if "p" in names:
            del stack[len(names) - 1 - names[::-1].index("p"):]
        for position in range(len(stack) - 1, 0, -1):
            if stack[position][0] in LISTS:
                break
            if stack[position][0] in SIBLINGS.get(name, ()):
                del stack[position:]
                break
        words, label = attribute_words(attributes) if attributes else ([], None)
        page.parents.append(stack[-1][1])
        page.evidence.append(["tag:" + name, *words])
        page.texts.append(None)
        page.labels.append(label or stack[-1][2])
        if name not in VOID:
            stack.append((name, len(page.parents) - 1, page.labels[-1]))
    add(source[at:])
    close_block()
    return page


def composed_pages(count: int = 400, seed: int = 5) -> list[str]:
    """Labelled pages of invented text that combine common ways to mark up articles and what
    surrounds them.  ``data-label`` is 1 for content and 0 for the rest, down to the next label."""
    rng = random.Random(seed)
    prose = lambda low, high: " ".join("".join(rng.choices("aeiounrst", k=rng.randint(2, 8))) for _ in range(rng.randint(low, high)))
    other_tags = ["nav", "header", "footer", "aside", "form"]

    def other() -> str:
        tag = rng.choice([*other_tags, *["div", "section", "ul", "p"] * 3])
        name = rng.choice(OTHER_WORDS) if tag not in other_tags or rng.random() < 0.5 else ""
        if tag == "p":                                          # a paragraph holds no other blocks
            return f'<p class="{name}" data-label=0>{prose(1, 40)}</p>'
        inner = rng.choice([lambda: prose(1, 40), lambda: f"<p>{prose(2, 60)}</p>", lambda: f"<h3>{prose(1, 4)}</h3><p>{prose(5, 50)}</p>",
                            lambda: "<ul>" + "".join(f"<li><a href=x>{prose(1, 3)}</a></li>" for _ in range(5)) + "</ul>"])()
        return f'<{tag} {rng.choice(["class", "id"])}="{name}" data-label=0>{inner}</{tag}>'

    def main() -> str:
        blocks = [f"<h1>{prose(2, 12)}</h1>"] if rng.random() < 0.8 else []
        for _ in range(rng.randint(1, 12)):
            blocks.append(rng.choice([f"<p>{prose(1, 90)}</p>"] * 6 + [f"<h2>{prose(1, 6)}</h2>", f"<blockquote>{prose(3, 40)}</blockquote>",
                                      f"<ul><li>{prose(1, 20)}</li><li>{prose(1, 20)}</li></ul>", f"<pre>{prose(3, 30)}</pre>",
                                      f"<div>{prose(3, 60)}</div>", f"<table><tr><td>{prose(1, 5)}</td></tr></table>"]))
            if rng.random() < 0.12:
                blocks.append(other())
        tag = rng.choice(["article"] * 3 + ["main", "div", "div", "section"])
        named = 0.6 if tag in ("div", "section") else 0.3      # many simple pages mark nothing up
        name = f' class="{rng.choice(MAIN_WORDS)}"' if rng.random() < named else ""
        return f"<{tag}{name} data-label=1>{''.join(blocks)}</{tag}>"

    pages = []
    for _ in range(count):
        parts = [*(other() for _ in range(rng.randint(0, 4))), main(), *(other() for _ in range(rng.randint(0, 4)))]
        inner = "".join(parts)
        pages.append(f"<html data-label=0><body>{f'<div>{inner}</div>' if rng.random() < 0.3 else inner}</body></html>")
    # Short texts alone on their page, with hardly any markup or none but the label's.
    for _ in range(count // 10):
        blocks = "".join(f"<p>{prose(3, 20)}</p>" for _ in range(rng.randint(1, 3)))
        pages.append(rng.choice([f"<html data-label=1><body><div>{blocks}</div></body></html>", f"<html data-label=1><body>{blocks}</body></html>",
                                 f"<div data-label=1>{prose(3, 40)}</div>", f"<body data-label=1>{prose(3, 40)}</body>"]))
    return pages


def label_articles(page: Page) -> bool:
    """Label a page from its own markup: what stands in an ``article`` is content, unless an element
    in between is of a kind that never is.  Returns whether the page has such markup."""
    never = {"tag:" + t for t in ("nav", "header", "footer", "aside", "form")} | {"word:" + w for w in OTHER_WORDS}
    for i, (parent, evidence) in enumerate(zip(page.parents, page.evidence)):
        above = page.labels[parent] if i else "0"
        page.labels[i] = "0" if never.intersection(evidence) else "1" if "tag:article" in evidence else above
    return "1" in page.labels


class Forest:
    """The trees of many pages as arrays, with messages passed level by level."""

    def __init__(self, pages: list[Page]):
        self.begins = np.cumsum([0, *(len(p.parents) for p in pages)])
        self.parents = np.concatenate([np.array(p.parents) + b for p, b in zip(pages, self.begins)])
        self.roots = self.begins[:-1]
        self.parents[self.roots] = -1
        self.kind = np.array([t is not None for p in pages for t in p.texts], int)
        depth = [0] * len(self.parents)
        for i, parent in enumerate(self.parents.tolist()):
            if parent >= 0:
                depth[i] = depth[parent] + 1
        self.levels = np.split(np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1])

    def sum_product(self, odds: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each node's probability of being content, and the joint log-probabilities of each node's
        parent's and its own label, given the nodes' evidence and the edge potentials."""
        below = np.stack([np.zeros(len(odds)), odds], 1)           # own evidence and messages from children
        below[self.roots, 1] = -20.0                               # the page as a whole is no content
        upward = np.zeros_like(below)
        for level in self.levels[:0:-1]:
            upward[level] = np.logaddexp.reduce(edges[self.kind[level]] + below[level][:, None, :], axis=2)
            np.add.at(below, self.parents[level], upward[level])
        belief, pairs = below.copy(), np.full((len(odds), 2, 2), -np.inf)
        for level in self.levels[1:]:
            above = belief[self.parents[level]] - upward[level]    # the parent without this child's own message
            joint = above[:, :, None] + edges[self.kind[level]] + below[level][:, None, :]
            joint -= np.logaddexp.reduce(joint, axis=(1, 2))[:, None, None]
            pairs[level], belief[level] = joint, np.logaddexp.reduce(joint, axis=1)
        return 1 / (1 + np.exp(np.clip(belief[:, 0] - belief[:, 1], -500, 500))), pairs


@dataclass
class ContentModel:
    evidence: dict                          # feature -> weight for content
    edges: np.ndarray                       # log potentials by (is text, parent's label, own label)

    @staticmethod
    def fit(pages: list[Page], steps: int = 120, rate: float = 1.0) -> ContentModel:
        """Maximum likelihood by gradient steps: observed minus expected labels and label pairs."""
        forest, names = Forest(pages), {}
        found = [[names.setdefault(f, len(names)) for f in e] for p in pages for e in p.evidence]
        node = np.repeat(np.arange(len(found)), [len(f) for f in found])
        column = np.array([f for own in found for f in own])
        label = np.array([y == "1" for p in pages for y in p.labels], int)
        inner = np.flatnonzero(forest.parents >= 0)
        seen = np.zeros((2, 2, 2))
        np.add.at(seen, (forest.kind[inner], label[forest.parents[inner]], label[inner]), 1)
        weights, uses, edges = np.zeros(len(names)), np.bincount(column) + 5, np.zeros((2, 2, 2))
        for _ in range(steps):
            chance, pairs = forest.sum_product(np.bincount(node, weights[column], len(label)), edges)
            weights += rate * np.bincount(column, (label - chance)[node]) / uses - 1e-3 * weights
            expected = np.stack([np.exp(pairs[inner][forest.kind[inner] == k]).sum(0) for k in (0, 1)])
            edges += rate * (seen - expected) / (seen.sum((1, 2), keepdims=True) + 5)
        return ContentModel({n: float(weights[i]) for n, i in names.items()}, edges)

    def marginals(self, pages: list[Page]) -> list[np.ndarray]:
        """Each node's probability of being content, for all pages at once."""
        forest = Forest(pages)
        odds = np.array([sum(self.evidence.get(f, 0.0) for f in e) for p in pages for e in p.evidence])
        return np.split(forest.sum_product(odds, self.edges)[0], forest.begins[1:-1])


def main_blocks(page: Page, chances: np.ndarray) -> list[str]:
    """The page's text blocks that are more likely content than not.  A page without any, such as a few short lines
    without markup, gives those at least half as likely as its best block, unless that is surely none."""
    found = [(text, chance) for text, chance in zip(page.texts, chances) if text is not None]
    best = max((chance for _, chance in found), default=0.0)
    bar = 0.5 if best > 0.5 or best < 0.05 else best / 2
    return [text for text, chance in found if chance > bar]


def train(pages: DataFrame, sample_size: int = 300) -> ContentModel:
    """Fit on composed pages and on about ``sample_size`` different ones of ``pages`` that mark up an article."""
    usable = pages.where(F.col("html").contains("<article")).select("html", F.xxhash64("html").alias("turn"))
    # The hash draws the sample within the tasks, so no others reach the driver; copies count once.
    kinds = max(1, usable.agg(F.approx_count_distinct("turn")).first()[0])
    found = sorted(usable.where(F.pmod("turn", F.lit(kinds)) < sample_size).dropDuplicates(["turn"]).select("turn", "html").collect())
    marked = [parse(r["html"]) for r in found]
    return ContentModel.fit([*map(parse, composed_pages()), *(p for p in marked if label_articles(p))])


def extract_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """The main text of every whole page of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url``, ``text`` (content blocks in page order, joined by blank lines;
    white space within a block is one space) and ``n_chars``.  A NULL, empty or text-free page
    gives empty text.
    """
    sent = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources = batch.column("html").to_pylist()
            for begin, end in portions(sources):
                trees = [parse(s) for s in sources[begin:end]]
                texts = ["\n\n".join(main_blocks(*found)) for found in zip(trees, sent.value.marginals(trees))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("page_id").slice(begin, end - begin), batch.column("url").slice(begin, end - begin),
                     pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
            .mapInArrow(run, "page_id long, url string, text string, n_chars long"))
