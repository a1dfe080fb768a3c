"""Main text of web pages by a tree-structured graphical model.

The block elements of a page form a tree. Each is a frame for others, content, or
part of the surroundings: its tag, names, links and length speak for one of these,
and so does the state of its parent. Sum-product messages, upward and then downward, give each block the
probability that it is content. Pages that mark their article in HTML are the
labelled ones from which the potentials of blocks and of pairs are counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What stands in a tag. Outside quotes it ends at the next "<", so tags left open don't each search the rest of the page.
INSIDE = r"""(?:[^<>"']|"[^"]*"|'[^']*')*+"""
#: Comments and declarations, elements whose content is no text, tags.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?]{INSIDE}>|<(script|style|noscript|template|svg|iframe|title|textarea|select|button)\b{INSIDE}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][a-z0-9:-]*+)({INSIDE})>", re.I | re.S)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that break the text; all others are part of the line around them.
BLOCKS = frozenset(
    "html head body main article section aside nav header footer div form fieldset p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd "
    "table thead tbody tfoot tr td th caption blockquote pre figure figcaption address details summary hr".split())
#: Elements whose ids are usually made from their text, and so say nothing about their part in the page.
TEXT_IDS = frozenset("h1 h2 h3 h4 h5 h6 p dt".split())
#: Elements that end an open one of the same group.
CLOSES = {**dict.fromkeys(("p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "table", "div", "blockquote", "pre", "section", "article", "form"), ("p",)),
          "li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"), "tr": ("tr", "td", "th", "p"), "td": ("td", "th", "p"), "th": ("td", "th", "p")}
#: Tags and parts of names that usually mark what surrounds an article.
AROUND_TAGS = frozenset(("nav", "header", "footer", "aside", "form", "head", "menu", "address"))
AROUND = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|form|header|login|masthead|menu|modal|nav\w*|newsletter"
    r"|notice|pagination|popup|promo\w*|related|replies|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])", re.I)
ARTICLE = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story|text)(?=$|[\s_-])", re.I)
#: Features: hint (around, none, article), share of letters in links, length of the own text.
SHAPE = (3, 3, 4)
#: Pages that the model learns from.
TRAINING_PAGES = 500
STRENGTH = 50.0
#: Weight of all blocks of the labelled pages, in blocks.
SEEN_BLOCKS = 1000.0
FRAME, CONTENT, AROUND_IT = range(3)


class Block:
    __slots__ = ("linked", "names", "parent", "size", "tag")

    def __init__(self, parent: int, tag: str, names: str):
        self.parent, self.tag, self.names, self.size, self.linked = parent, tag, names, 0, 0


def parsed(html: str) -> tuple[list[Block], list[tuple[int, str]]]:
    """Blocks of a page, parents first, and its lines of text with the block of each, in page order."""
    blocks, lines, line = [Block(-1, "page", "")], [], []
    at, last, links = 0, 0, 0

    def close_line() -> None:
        text = " ".join(unescape("".join(line)).split())
        line.clear()
        if text:
            lines.append((at, text))

    def read(text: str) -> None:
        line.append(text)
        size = len(text) - text.count(" ")
        blocks[at].size += size
        blocks[at].linked += size if links else 0

    for m in MARKUP.finditer(html):
        if m.start() > last:
            read(html[last : m.start()])
        last = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            links = 0 if m[2] else 1
        elif tag == "br":
            line.append(" ")
        elif tag in BLOCKS:
            close_line()
            if m[2]:
                up = at
                while up > 0 and blocks[up].tag != tag:
                    up = blocks[up].parent
                at = blocks[up].parent if up > 0 else at
            else:
                while blocks[at].tag in CLOSES.get(tag, ()):
                    at = blocks[at].parent
                if tag != "hr":
                    names = (a or b or c for name, a, b, c in NAMES.findall(m[4]) if name.lower() != "id" or tag not in TEXT_IDS)
                    blocks.append(Block(at, tag, " ".join(names)))
                    at = len(blocks) - 1
    if last < len(html):
        read(html[last:])
    close_line()
    return blocks, lines


def features(block: Block) -> tuple[int, int, int]:
    around = block.tag in AROUND_TAGS or AROUND.search(block.names)
    hint = 0 if around else 2 if block.tag in ("article", "main") or ARTICLE.search(block.names) else 1
    links = 0 if not block.linked else 1 if 2 * block.linked < block.size else 2
    return hint, links, 0 if not block.size else 1 if block.size < 20 else 2 if block.size < 100 else 3


def first_guess() -> tuple[np.ndarray, np.ndarray]:
    """Counts before any page is seen: by state and features, and by state of parent and child."""
    own = np.ones((3, *SHAPE))
    own[FRAME, 1:, 0, 0] = STRENGTH
    own[CONTENT, 1:, 0] = (1, 3, 5, 5)
    own[CONTENT, 1:, 1] = (1, 10, 30, 30)
    own[(CONTENT, FRAME), 0] = 0.02
    own[AROUND_IT] = STRENGTH / 5
    own[AROUND_IT, 0] = STRENGTH
    return own, np.array([[0.5, 0.3, 0.2], [0.01, 0.94, 0.05], [0.005, 0.005, 0.99]]) * STRENGTH


def labelled(blocks: list[Block]) -> list[int] | None:
    """The state of each block by the page's own markup; None if it marks no article."""
    if not any(b.tag in ("article", "main") for b in blocks):
        return None
    states = []
    for b in blocks:
        above = states[b.parent] if b.parent >= 0 else FRAME
        if above == AROUND_IT or features(b)[0] == 0:
            states.append(AROUND_IT)
        else:
            states.append(CONTENT if b.tag in ("article", "main") else above)
    return states


def fitted(pages: DataFrame, most: int = TRAINING_PAGES) -> tuple[np.ndarray, np.ndarray]:
    """Both tables of potentials, counted over `most` pages at most, in order of a hash of their ids."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, pairs = np.zeros((3, *SHAPE)), np.zeros((3, 3))
        for batch in batches:
            for html in batch["html"]:
                blocks, _ = parsed(html)
                states = labelled(blocks)
                for b, state in zip(blocks, states or (), strict=False):
                    own[(state, *features(b))] += 1
                    if b.parent >= 0:
                        pairs[states[b.parent], state] += 1
        yield pd.DataFrame({"counts": [np.concatenate([own.ravel(), pairs.ravel()])]})

    chosen = pages.where("html is not null").orderBy(F.xxhash64("page_id"), "page_id").limit(most)
    own, pairs = first_guess()
    counts = sum((np.array(r["counts"]) for r in chosen.select("html").mapInPandas(count, "counts array<double>").collect()), np.zeros(own.size + pairs.size))
    # Pages of one site repeat their template, so all together weigh no more than a few pages.
    counts *= SEEN_BLOCKS / max(counts[: own.size].sum(), SEEN_BLOCKS)
    own += counts[: own.size].reshape(own.shape)
    pairs += counts[own.size :].reshape(pairs.shape)
    return own / own.reshape(3, -1).sum(axis=1).reshape(3, 1, 1, 1), pairs / pairs.sum(axis=1, keepdims=True)


def marginals(blocks: list[Block], own: np.ndarray, pairs: np.ndarray) -> list[float]:
    """The probability of each block to be content."""
    table, rows = {}, pairs.tolist()
    up = []
    for f in map(features, blocks):
        if f not in table:
            table[f] = [float(own[(s, *f)]) for s in range(3)]
        up.append(table[f])
    sent = [(1.0, 1.0, 1.0)] * len(blocks)
    for k in range(len(blocks) - 1, 0, -1):
        x, y, z = up[k]
        a, b, c = (r[0] * x + r[1] * y + r[2] * z for r in rows)
        most = max(a, b, c)
        sent[k] = a, b, c = a / most, b / most, c / most
        x, y, z = up[blocks[k].parent]
        most = max(x * a, y * b, z * c)
        up[blocks[k].parent] = [x * a / most, y * b / most, z * c / most]
    found = [(1.0, 0.0, 0.0)]  # the page itself is a frame
    for k in range(1, len(blocks)):
        # What the parent knows without this block, then through the pair to its own states.
        a, b, c = (p / max(m, 1e-200) for p, m in zip(found[blocks[k].parent], sent[k], strict=True))
        x, y, z = (u * (a * rows[0][s] + b * rows[1][s] + c * rows[2][s]) for s, u in enumerate(up[k]))
        found.append((x / (x + y + z), y / (x + y + z), z / (x + y + z)))
    return [p[CONTENT] for p in found]


def main_texts(pages: DataFrame, potentials: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """page_id, url, text and n_chars: the lines of each page's content blocks, in page order.

    Character references are decoded and white space within a line becomes one space.
    A null or empty page, or one without content, has an empty text. Columns besides
    page_id, url and html are ignored.
    """
    own, pairs = potentials

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for html in batch["html"]:
                blocks, lines = parsed(html if isinstance(html, str) else "")
                content = marginals(blocks, own, pairs)
                texts.append("\n".join(text for k, text in lines if content[k] > 0.5))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string, n_chars long")
