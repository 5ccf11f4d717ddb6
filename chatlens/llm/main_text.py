"""Main text of web pages by minimum-cut labelling of their blocks.

A page is cut into blocks of text at its block-level tags.  A simple
classifier gives each block a cost for being called content and a cost for
being called boilerplate.  These are the capacities from the source and to
the sink of a flow network; neighbours in the page, and blocks under the same
parent, are tied by smoothness edges.  The minimum cut is the cheapest
labelling of the whole page, and the blocks on the source side are its text.

Class names and forms mark sections that are rarely part of the article.  Such
a mark says little when it stands around the whole article, so only sections
marked more often than the page's prose count as marked.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chatlens.llm import corpus

# Elements whose content is never text of the page.
HIDDEN = "script|style|noscript|template|title|svg|iframe|canvas|audio|video|textarea|select"
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(?P<hidden>{HIDDEN})\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</(?P=hidden)\s*+>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<more>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+[^>]*+)(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# The attribute hidden, but not a value such as "overflow-hidden".
UNSEEN = re.compile(r"^(?:[^\"']|\"[^\"]*\"|'[^']*')*?\shidden(?![\w-])(?!\s*=\s*[\"']?false)"
                    r"|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Sections that are not the article, wherever they stand.
ASIDE = frozenset("nav footer aside menu dialog".split())
# Words in class, id and role attributes of such sections.
BOILERPLATE = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs byline comment comments consent cookie "
    "cookies copyright disqus footer form masthead menu modal nav navbar navigation newsletter notice notification "
    "pager pagination paywall popup promo promoted recommended related search share sharing sidebar signup social "
    "sponsor sponsored subscribe subscription tags toolbar widget".split())
ARTICLE = frozenset("article content entry main post story text".split())
# Sections that show parts of other articles, or answers, as articles of their own.
OTHERS = frozenset("comment comments disqus related recommended sidebar".split())
# Names such as has-sidebar or comments-open tell the state of a page, not what a section is.
STATES = frozenset("closed disabled enabled has no off on open with without".split())

# Costs: a block in a section that is no article, in an article, in a section
# that may be none, and the ties.
SURE, LIKELY, HINT, TIE, PARENT_TIE = 400, 80, 40, 12, 6
# Unlinked sentences of this many characters are prose wherever they stand.
PROSE = 200


@dataclass
class Block:
    text: str
    parent: int          # number of the element the block stands in
    content: int         # capacity from the source: cost of calling it boilerplate
    boilerplate: int     # capacity to the sink: cost of calling it content


@dataclass
class Section:
    """An open element, with what it takes over from those around it."""

    tag: str
    number: int
    aside: bool = False      # in a section that is never the article
    article: bool = False
    marks: int = 0           # sections around it whose name is that of boilerplate
    hints: int = 0           # forms, and sections with such a word in their name
    others: bool = False     # among parts of other articles


def name_marks(names: str) -> tuple[bool, bool, bool, bool]:
    """Whether class names say boilerplate, hint at it, or say article or other articles."""
    whole = set(names.lower().split())
    compound = [set(re.split(r"[^a-z]+", name)) for name in whole - BOILERPLATE]
    hint = any(words & BOILERPLATE and not words & STATES for words in compound)
    return bool(whole & BOILERPLATE), hint, any(words & ARTICLE for words in [whole, *compound]), bool(whole & OTHERS)


def page_blocks(html: str) -> list[Block]:
    """The blocks of text of a page, with the classifier's costs."""
    blocks: list[Block] = []
    marked: list[tuple[int, int, bool]] = []  # marks and hints of every block, and whether it is prose
    stack = [Section("", 0)]
    parts: list[str] = []
    number, linked, link = 0, 0, False

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            top = stack[-1]
            share = min(1.0, linked / len(text))
            sentence = text[-1] in ".!?…:\"”»"
            content = min(60, len(text) // 4) + (30 if top.tag in HEADINGS or sentence else 0)
            content = int(content * (1 - share)) + (LIKELY if top.article else 0)
            other = int(LIKELY * share) + (SURE if top.aside else 0) + (0 if top.article else 25)
            blocks.append(Block(text, stack[-2].number if len(stack) > 1 else top.number, content, other))
            prose = sentence and share < 0.5 and not top.aside and (top.article or len(text) >= PROSE)
            marked.append((top.marks, top.hints, prose))
        parts.clear()
        linked = 0

    at = 0
    for found in MARKUP.finditer(html):
        if found.start() > at:
            piece = html[at:found.start()]
            parts.append(piece)
            linked += len(piece) if link else 0
        at = found.end()
        tag = found["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            link = not found["close"]
        if tag == "br":
            parts.append(" ")
        if tag not in BLOCKS:
            continue
        flush()
        if found["close"]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        if stack[-1].tag == "p" or stack[-1].tag == tag == "li" or (tag in HEADINGS and stack[-1].tag in HEADINGS):
            stack.pop()  # these end where the next one begins
        if tag == "hr":
            continue
        number += 1
        top = stack[-1]
        section = Section(tag, number, top.aside, top.article, top.marks, top.hints, top.others)
        if tag == "main" or tag == "article" and not section.article and not section.others:
            section.marks = section.hints = 0
        more = found["more"]
        if more:
            mark, hint, article, others = name_marks(" ".join("".join(groups) for groups in NAMES.findall(more)))
            section.marks += (mark and tag != "body") + bool(UNSEEN.search(more))
            section.hints += hint and tag != "body"
            section.article |= article
            section.others |= others
        section.hints += tag == "form"
        section.aside |= tag in ASIDE or tag == "header" and not section.article
        section.article |= tag in ("article", "main")
        stack.append(section)
    parts.append(html[at:])
    flush()

    # The marks that stand around all prose of the page do not count.
    marks = min((m for m, _, prose in marked if prose), default=0)
    hints = min((h for m, h, prose in marked if prose and m == marks), default=0)
    for block, (m, h, _) in zip(blocks, marked, strict=True):
        block.boilerplate += SURE if m > marks else HINT if h > hints else 0
    return blocks


def minimum_cut(source: list[int], sink: list[int], ties: list[tuple[int, int, int]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.

    ``source`` and ``sink`` are the terminal capacities of the nodes; a tie
    ``(i, j, capacity)`` works both ways.  Each node first passes on what it can
    by itself.  The rest flows in rounds, each along all shortest paths, so a
    page of many blocks takes few passes over its ties.
    """
    n = len(source)
    edges: list[list[list[int]]] = [[] for _ in range(n)]  # [to, residual, place of the reverse edge]
    for i, j, capacity in ties:
        edges[i].append([j, capacity, len(edges[j])])
        edges[j].append([i, capacity, len(edges[i]) - 1])
    supply = [max(0, a - b) for a, b in zip(source, sink, strict=True)]
    demand = [max(0, b - a) for a, b in zip(source, sink, strict=True)]
    while True:
        starts = [i for i in range(n) if supply[i]]
        steps, queue = dict.fromkeys(starts, 0), list(starts)
        for node in queue:
            for to, residual, _ in edges[node]:
                if residual and to not in steps:
                    steps[to] = steps[node] + 1
                    queue.append(to)
        if not any(demand[i] for i in queue):
            return [i in steps for i in range(n)]
        tried = [0] * n  # edges of each node that lead no further in this round
        for start in starts:
            path, node = [], start
            while supply[start]:
                if demand[node]:
                    flow = min(supply[start], demand[node], *(edge[1] for edge in path))
                    for edge in path:
                        edge[1] -= flow
                        edges[edge[0]][edge[2]][1] += flow
                    supply[start] -= flow
                    demand[node] -= flow
                    path, node = [], start
                elif tried[node] == len(edges[node]):
                    if not path:
                        break
                    to, _, back = path.pop()
                    node = edges[to][back][0]
                    tried[node] += 1
                else:
                    edge = edges[node][tried[node]]
                    if edge[1] and steps[edge[0]] == steps[node] + 1:
                        path.append(edge)
                        node = edge[0]
                    else:
                        tried[node] += 1


def main_text(html: str | None) -> str:
    """The main text of one page; empty for null, empty and textless pages.

    If the cut keeps nothing, as on a page of a few short paragraphs, the
    blocks stay that nothing marks as boilerplate.
    """
    blocks = page_blocks(html or "")
    ties, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            ties.append((i - 1, i, TIE))
        if block.parent in last and last[block.parent] != i - 1:
            ties.append((last[block.parent], i, PARENT_TIE))
        last[block.parent] = i
    kept = minimum_cut([b.content for b in blocks], [b.boilerplate for b in blocks], ties)
    if not any(kept):
        kept = [b.boilerplate < HINT for b in blocks]
    return "\n".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep)


def with_main_text(pages: DataFrame) -> DataFrame:
    """Adds the main text of ``html`` as ``text``; other columns stay."""
    extract = F.pandas_udf(lambda pages: pd.Series([main_text(p) for p in pages], dtype="object"), StringType())
    return pages.withColumn("text", extract("html"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = corpus.read(spark, folder, "pages").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
