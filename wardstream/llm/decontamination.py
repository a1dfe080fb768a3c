"""Passages of benchmark items in documents, found and removed.

Items are cut into windows of consecutive words. The tasks hold the hashes of all
windows, look up every window of the documents among them, and compare the words
of each hit with those of the item.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstream.llm.storage import stored
from wardstream.llm.words import MARKS, bounded_words, hashes_of, in_slices, mixed

WINDOW_WORDS = 10
#: Bytes of item texts whose windows the tasks hold at once. A larger benchmark takes several scans, each of about this much.
PART_BYTES = 16 << 20
#: Share of a document's words in passages from which on the whole document goes.
MOST_HIT = 0.5
FOUND = "n_words long, runs array<int>, items array<string>, rest string"


def _runs(hashes: np.ndarray, widths: set[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each width the hashes of all runs of so many words, across texts as well."""
    run = mixed(hashes)
    for width in range(1, max(widths, default=0) + 1):
        if width > 1:
            run = mixed(run[:-1] + hashes[width - 1 :])
        if width in widths:
            yield width, run


class Windows(NamedTuple):
    """The windows of some items: by width their sorted hashes, the place of each and its item."""

    ids: list[str | None]
    words: tuple[np.ndarray, np.ndarray, np.ndarray]
    by_width: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]


def indexed(ids: list[str | None], texts: list[str], size: int = WINDOW_WORDS) -> Windows:
    """Windows of `size` words of each text; a text with fewer words, but not none, is one window."""
    data, starts, ends, begins = bounded_words([t.encode() for t in texts], MARKS)
    counts = np.diff(begins)
    item = np.repeat(np.arange(len(texts)), counts)
    widths = np.minimum(counts, size)[item]
    by_width = {}
    for width, run in _runs(hashes_of(data, starts, ends), set(widths.tolist())):
        places = np.flatnonzero((widths == width) & (np.arange(len(item)) + width <= begins[item + 1]))
        places = places[np.argsort(run[places], kind="stable")]
        by_width[width] = run[places], places, item[places]
    return Windows(ids, (data, starts, ends), by_width)


def _text_at(words: tuple[np.ndarray, np.ndarray, np.ndarray], place: int, width: int) -> bytes:
    data, starts, ends = words
    return b" ".join(data[a:b].tobytes() for a, b in zip(starts[place : place + width], ends[place : place + width], strict=True))


def _look_up(texts: list[bytes], known: Windows) -> Iterator[tuple[int, np.ndarray, set[int]]]:
    """For each text the number of its words, which of them are in a window, and the items of these windows."""
    data, starts, ends, begins = bounded_words(texts, MARKS)
    change = np.zeros(len(starts) + 1, np.int64)
    items: dict[int, set[int]] = {}
    for width, run in _runs(hashes_of(data, starts, ends), set(known.by_width)):
        keys, places, owners = known.by_width[width]
        at = np.minimum(np.searchsorted(keys, run), len(keys) - 1)
        hits = np.flatnonzero(keys[at] == run)
        text = np.searchsorted(begins, hits, "right") - 1
        inside = hits + width <= begins[text + 1]
        for hit, k, own in zip(hits[inside].tolist(), at[hits[inside]].tolist(), text[inside].tolist(), strict=True):
            if _text_at((data, starts, ends), hit, width) == _text_at(known.words, places[k], width):
                change[hit] += 1
                change[hit + width] -= 1
                items.setdefault(own, set()).add((width, k))
    within = np.cumsum(change) > 0
    for k, (a, b) in enumerate(zip(begins, begins[1:], strict=False)):
        found = set()
        for width, at in items.get(k, ()):
            keys, _, owners = known.by_width[width]
            found.update(owners[at : np.searchsorted(keys, keys[at], "right")].tolist())
        yield b - a, within[a:b], found


def _without(text: str, runs: np.ndarray) -> str:
    """text without the given runs of words, which one space replaces."""
    data = text.encode()
    _, starts, ends, _ = bounded_words([data], MARKS)
    kept, at = [], 0
    for a, b in runs.reshape(-1, 2):
        kept.append(data[at : starts[a]].rstrip())
        at = ends[b - 1]
    return b" ".join(x for x in (*kept, data[at:].lstrip()) if x).decode()


def _scan(known: Broadcast, cut: bool) -> Callable[..., Column]:
    """A function of a text, and of the runs and items found in it before, that adds those of `known`."""

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        own = known.value
        for texts, before, earlier in batches:
            out = []
            for first, part in in_slices(texts.tolist()):
                for k, (n, within, items) in enumerate(_look_up(part, own), first):
                    for a, b in np.reshape([] if before.iloc[k] is None else before.iloc[k], (-1, 2)).astype(int):
                        within[a:b] = True
                    runs = np.flatnonzero(np.diff(np.concatenate(([False], within, [False])).astype(np.int8)))
                    ids = {*(earlier.iloc[k] if earlier.iloc[k] is not None else ()), *(own.ids[x] for x in items)} - {None}
                    out.append((n, runs.astype(np.int32), sorted(ids), _without(texts.iloc[k], runs) if cut and len(runs) else None))
            yield pd.DataFrame(out, columns=["n_words", "runs", "items", "rest"])

    return scan.asNondeterministic()


def _marked(docs: DataFrame, items: DataFrame, size: int, cut: bool) -> DataFrame:
    """Each row of docs as `row`, and what was found in its text as `found`."""
    known = items.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    parts = max(1, ceil((known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / PART_BYTES))
    rows = docs.select(F.struct("*").alias("row"), F.lit(None).cast(f"struct<{FOUND.replace(' ', ':').replace(',:', ',')}>").alias("found"))
    for part in range(parts):
        some = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        windows = docs.sparkSession.sparkContext.broadcast(indexed([r["item_id"] for r in some], [r["text"] for r in some], size))
        last = part == parts - 1
        rows = rows.select("row", _scan(windows, cut and last)("row.text", "found.runs", "found.items").alias("found"))
        rows = rows if last else stored(rows)
    return rows


def _n_hit() -> Column:
    """Words in the runs found: the sum of their ends less that of their starts."""
    signed = F.transform("found.runs", lambda at, k: F.when(k % 2 == 1, at).otherwise(-at).cast("long"))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda total, at: total + at)


def passages(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, runs and items.

    n_hit counts the words inside any occurrence of a window of `size` words of an item
    (item_id, text); an item of fewer words is one window. runs holds where each stretch
    of such words begins and ends, as numbers of words from 0, the end not included.
    items lists the ids with windows that occur, as strings in order, each once; an item
    whose id is null marks words but isn't listed. Words are runs of ASCII letters, digits
    and characters beyond ASCII, compared without the case of A to Z. A null text, or one
    without words, has none, and an empty benchmark hits nothing. Other columns are ignored.
    """
    found = _marked(docs.select("doc_id", "text"), items, size, cut=False)
    return found.select("row.doc_id", "found.n_words", _n_hit().alias("n_hit"), "found.runs", "found.items")


def decontaminated(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, most: float = MOST_HIT) -> DataFrame:
    """docs without the passages of items; a document with the share `most` of its words in them, or more, goes whole.

    Words and windows are those of passages(). All columns stay, and so do null texts and
    texts without a hit. Repeated rows are treated alike.
    """
    found = _marked(docs, items, size, cut=True).where(_n_hit() < F.greatest(F.col("found.n_words") * most, F.lit(1)))
    return found.select(*(F.coalesce("found.rest", "row.text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
