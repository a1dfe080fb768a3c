"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its distinct word shingles; two are linked when their
Jaccard similarity is 0.8 or more. Equal sets are merged first. The others carry
minwise tokens: each node of a random tree picks a few token positions and
branches its documents by the tokens there, so that similar sets stay together.
Small nodes are compared exhaustively. A large node compares its documents with
one pivot and branches on only while it holds documents of several groups. After the
last branching it takes more pivots, and then compares those still apart with all others.
Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstream.llm.storage import short_shuffles, stored
from wardstream.llm.words import hashed_words, in_slices, mixed, windows

SHINGLE_WORDS = 4
#: Similarity of linked sets, in percent.
SIMILAR = 80
TOKENS = 64
#: Bits of a set's parity sketch: each shingle flips one, so that two sketches differ in no more bits than the sets in shingles.
PARITY_BITS = 1024
TREES = 2
#: Token positions that a node picks. A pair at the threshold parts in one node with probability 0.2 ** 3.
BRANCHES = 3
DEPTH = 3
#: Comparisons that a node makes at once, rather than branch.
SMALL_NODE = 64
#: Pivots of a node that is large after the last branching, before its documents are compared with all of it.
MORE_PIVOTS = 16


def _shingle_sets(texts: pd.Series, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, part in in_slices(texts.tolist()):
        hashes, begins = hashed_words(part)
        for a, b in zip(begins, begins[1:], strict=False):
            yield np.unique(windows(hashes[a:b], words))


def _minwise(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """For each seed the shingle that comes first in its random order, as 32 bits."""
    least = np.full(len(seeds), np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 1 << 14):
        np.minimum(least, (shingles[None, k : k + (1 << 14)] * seeds[:, None]).min(axis=1), out=least)
    return (mixed(least) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _parity(shingles: np.ndarray) -> np.ndarray:
    """Which parts of the hash range hold an odd number of shingles, as bits of 64-bit integers."""
    odd = np.bincount((shingles >> np.uint64(64 - PARITY_BITS.bit_length() + 1)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_be_similar(a: str, b: str) -> Column:
    """Whether the sets of a and b can reach SIMILAR, by their sizes and sketches. Never wrong about a similar pair."""
    differing = sum((F.bit_count(F.get(f"{a}_parity", F.lit(k)).bitwiseXOR(F.get(f"{b}_parity", F.lit(k)))) for k in range(PARITY_BITS // 64)), F.lit(0))
    n, m = F.col(f"{a}_n"), F.col(f"{b}_n")
    # Sets of n and m shingles are similar if they differ in (n + m) * (100 - SIMILAR) / (100 + SIMILAR) at most.
    return (100 * F.least(n, m) >= SIMILAR * F.greatest(n, m)) & (differing * (100 + SIMILAR) <= (n + m) * (100 - SIMILAR))


def signed(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles, a fingerprint of the whole set, its minwise tokens and its parity sketch (both null for an empty set)."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seeds = mixed(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            sets = [
                (i, len(s), blake2b(s.tobytes(), digest_size=16).digest(), _minwise(s, seeds) if len(s) else None, _parity(s) if len(s) else None)
                for i, s in zip(batch["doc_id"], _shingle_sets(batch["text"], words), strict=True)]
            yield pd.DataFrame(sets, columns=["doc_id", "n_shingles", "fingerprint", "tokens", "parity"])

    return docs.select("doc_id", "text").mapInPandas(sign, "doc_id long, n_shingles long, fingerprint binary, tokens array<int>, parity array<long>")


def _branches(rows: DataFrame) -> DataFrame:
    """Each row (node, id, tokens) once for each token position that its node picks."""
    picks = [F.pmod(F.xxhash64("node", F.lit(k)), F.lit(TOKENS // BRANCHES)).cast("int") + k * (TOKENS // BRANCHES) for k in range(BRANCHES)]
    return rows.select("id", F.explode(F.array(*(F.xxhash64("node", p, F.get("tokens", p)) for p in picks))).alias("node"))


def _sketches(sets: DataFrame, name: str) -> DataFrame:
    return sets.select("id", F.col("parity").alias(f"{name}_parity"), F.col("n_shingles").alias(f"{name}_n"))


def _confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    a, b = (_sketches(sets, x).withColumnRenamed("id", x) for x in "ab")
    likely = stored(pairs.distinct().join(a, "a").join(b, "b").where(_may_be_similar("a", "b")).select("a", "b"))

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k, s in enumerate(_shingle_sets(batch["text"], words)):
                yield pd.DataFrame({"id": [batch["doc_id"].iloc[k]], "shingles": [s.view(np.int64)]})

    wanted = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    full = stored(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").mapInPandas(shingle, "id long, shingles array<long>"))
    a, b = (full.select(F.col("id").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "ab")
    both = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - both
    return likely.join(a, "a").join(b, "b").where(100 * both >= SIMILAR * union).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """id and component, the smallest id that it reaches, for every id in links (a, b) but the smallest ones.

    Alternates large-star and small-star steps until nothing changes; each
    step sends one row per link, whatever the size of a component.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct())
    before = None
    while True:
        both = edges.union(edges.select("low", "high")).toDF("id", "other")
        least = both.groupBy("id").agg(F.least("id", F.min("other")).alias("least"))
        large = both.join(least, "id").where("other > id").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = stored(small.union(least).distinct())
        with short_shuffles(edges.sparkSession):
            after = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.toDF("id", "component")
        before = after


def _grouped(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """rows with the component found so far of each id."""
    return rows.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))


def _placed(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """rows (node, id) with their components, in the nodes that hold documents of several.

    work is the number of comparisons in a node between the documents outside its largest component and all of it.
    """
    rows = stored(_grouped(rows, groups))
    parts = rows.groupBy("node", "component").agg(F.count("*").alias("size"), F.min(F.struct(F.xxhash64("id", "node"), "id"))["id"].alias("pivot"))
    nodes = parts.groupBy("node").agg(F.sum("size").alias("size"), F.max(F.struct("size", "component", "pivot")).alias("main")).select(
        "node", "size", F.col("main.component").alias("main"), F.col("main.pivot").alias("pivot"),
        ((F.col("size") - F.col("main.size")) * F.col("size")).alias("work")).where("work > 0")
    return stored(rows.join(nodes, "node"))


def _pairs(some: DataFrame, others: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of the same node, one of each side and of different components, that may be similar."""
    one = some.select("node", "id", "component").join(_sketches(sets, "a"), "id")
    other = others.select("node", F.col("id").alias("other"), F.col("component").alias("b_component")).join(_sketches(sets, "b").withColumnRenamed("id", "other"), "other")
    found = one.join(other, "node").where((F.col("component") != F.col("b_component")) & _may_be_similar("a", "b"))
    return found.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))


def links(sets: DataFrame, docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """id and component of the sets (id, n_shingles, tokens) that are linked with a smaller id."""
    spark = sets.sparkSession
    groups = spark.createDataFrame([], "id long, component long")
    rows = _branches(sets.select("id", "tokens", F.explode(F.array(*map(F.lit, range(TREES)))).alias("node")))
    small, outside = F.col("work") <= SMALL_NODE, F.col("component") != F.col("main")
    for level in range(DEPTH):
        placed = _placed(rows, groups)
        large = placed.where(~small & outside).select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b"))
        pairs = _pairs(placed.where(small & outside), placed.where(small), sets).union(large)
        groups = components(groups.toDF("a", "b").union(_confirmed(pairs, sets, docs, words)))
        rows = placed.where(~small).select("node", "id")
        if level < DEPTH - 1:
            rows = _branches(rows.join(sets.select("id", "tokens"), "id"))
    # What is still large shares many tokens. A few more pivots join most of it, and the rest is compared whole.
    for pivots in (MORE_PIVOTS, None):
        if rows.isEmpty():
            break
        placed = _placed(rows, groups)
        chosen = F.pmod(F.xxhash64("node", "id"), F.lit(1 << 20)) * F.col("size") < (pivots or 0) << 20
        pairs = _pairs(placed.where(outside), placed.where(chosen) if pivots else placed, sets)
        groups = components(groups.toDF("a", "b").union(_confirmed(pairs, sets, docs, words)))
        rows = placed.select("node", "id")
    return groups


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    component_id is the smallest doc_id that the document reaches over links, itself
    included; kept says whether that is its own. A text with fewer words than a
    shingle counts as one shingle. A null text, or one without words, has the empty
    set and no links. Columns besides doc_id and text are ignored.
    """
    marks = stored(signed(docs, words))
    sets = stored(marks.where("n_shingles > 0").groupBy("fingerprint").agg(
        F.min(F.struct("doc_id", "n_shingles", "tokens", "parity")).alias("s")).select("fingerprint", F.col("s.doc_id").alias("id"), "s.n_shingles", "s.tokens", "s.parity"))
    groups = _grouped(sets.select("fingerprint", "id"), links(sets.drop("fingerprint"), docs, words))
    joined = marks.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("fingerprint")).alias("fingerprint")).join(
        groups.select("fingerprint", "component"), "fingerprint", "left")
    found = F.coalesce("component", "doc_id")
    return joined.select("doc_id", "n_shingles", found.alias("component_id"), (F.col("doc_id") == found).alias("kept"))
