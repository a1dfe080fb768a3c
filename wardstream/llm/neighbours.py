"""Nearest neighbours by shifted space-filling curves.

Vectors are projected to a few dimensions and put in order along several Hilbert
curves, each shifted by its own random amount. Every curve is cut into blocks of
neighbouring keys; a query meets the blocks around its own key on each curve, and
the best of all curves are merged. Points far apart on every curve can still be
near in high dimensions. So each block of the first curve keeps its centre and
radius, and a query also visits those blocks that could hold something better
than what it has found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstream.llm.storage import stored

CURVES = 3
DIMENSIONS = 6
#: Bits of each coordinate.
BITS = 8
BLOCK_ROWS = 2048


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each row of whole coordinates below 2 ** bits on the Hilbert curve.

    Undoes the rotations of each level from the top, then reads the bits as a Gray code.
    """
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for k in range(len(x)):
            high = (x[k] >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(high, low, swap)
            x[k] ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> level) & 1
    return key


def _placed(vectors: DataFrame) -> DataFrame:
    """vec_id, embedding and its key on each curve, for usable vectors."""

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["embedding"].str.len()):
                x = np.array(rows["embedding"].tolist(), float)
                random = np.random.default_rng(size)
                near = (x / np.linalg.norm(x, axis=1, keepdims=True)) @ random.standard_normal((size, DIMENSIONS))
                shifts = random.random((CURVES, DIMENSIONS))
                # Coordinates are about normal, so that most lie within two of zero.
                keys = [hilbert_keys(np.clip((near / 5 + 0.3 + 0.4 * s) * (1 << BITS), 0, (1 << BITS) - 1)) for s in shifts]
                yield rows.assign(keys=np.stack(keys, axis=1).tolist())

    usable = F.expr("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x != 0)")
    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.where(usable).select("vec_id", "embedding").mapInPandas(place, f"vec_id long, embedding {kind}, keys array<long>")


def _blocks(placed: DataFrame) -> DataFrame:
    """curve, block, vec_id and embedding: along each curve, every BLOCK_ROWS rows in a row are a block."""
    found = []
    for curve in range(CURVES):
        key = F.get("keys", F.lit(curve))
        in_order = placed.repartitionByRange(key, "vec_id").sortWithinPartitions(key, "vec_id")
        # The id holds the partition in its upper bits and counts the rows of each from 0 in the lower 33.
        found.append(in_order.select(F.lit(curve).alias("curve"), F.monotonically_increasing_id().alias("place"), "vec_id", "embedding"))
    rows = stored(reduce(DataFrame.union, found)).withColumn("part", F.shiftright("place", 33))
    ahead = Window.partitionBy("curve").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("curve", "part").agg(F.count("*").alias("size")).select("curve", "part", F.coalesce(F.sum("size").over(ahead), F.lit(0)).alias("ahead"))
    block = F.floor((F.col("ahead") + F.col("place").bitwiseAND((1 << 33) - 1)) / BLOCK_ROWS)
    return rows.join(parts, ["curve", "part"]).select("curve", block.alias("block"), "vec_id", "embedding")


def _compared(queries: DataFrame, rows: DataFrame, most: int) -> DataFrame:
    """query_id, vec_id and score of the `most` nearest rows in each block that a query is sent to, from its edge up."""

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        lengths = right["embedding"].str.len()
        for size, part in left.groupby(left["query"].str.len()):
            same = right[lengths == size]
            if same.empty:
                continue
            ids, x = same["vec_id"].to_numpy(), np.array(same["embedding"].tolist(), float)
            for query, own, edge in zip(part["query_id"], np.array(part["query"].tolist(), float), part["edge"].fillna(-np.inf), strict=True):
                scores = (x * own).sum(axis=1)  # equal vectors get equal sums, wherever they stand
                found = np.flatnonzero((ids != query) & (scores >= edge))
                if len(found) > most:
                    found = found[scores[found] >= np.partition(scores[found], -most)[-most]]
                found = found[np.lexsort((ids[found], -scores[found]))][:most]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[found], "score": scores[found]}))
        return pd.concat(out)

    return queries.groupBy("curve", "block").cogroup(rows.groupBy("curve", "block")).applyInPandas(compare, "query_id long, vec_id long, score double")


def _nearest(pairs: DataFrame, most: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def _balls(rows: DataFrame) -> DataFrame:
    """The centre, radius and dimension of each block's vectors, for each dimension in it."""

    def surround(block: pd.DataFrame) -> pd.DataFrame:
        out = []
        for size, part in block.groupby(block["embedding"].str.len()):
            x = np.array(part["embedding"].tolist(), float)
            centre = x.mean(axis=0)
            out.append((block["curve"].iloc[0], block["block"].iloc[0], size, centre, np.linalg.norm(x - centre, axis=1).max()))
        return pd.DataFrame(out, columns=["curve", "block", "dimension", "centre", "radius"])

    return rows.groupBy("curve", "block").applyInPandas(surround, "curve int, block long, dimension int, centre array<double>, radius double")


def nearest_neighbours(vectors: DataFrame, queries: Column, most: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the `most` nearest other rows of each query.

    queries says which rows of vectors (vec_id, embedding) are queries. The score is
    the inner product in double precision; ties go to the smaller vec_id. Vectors that
    are null, empty or zero, or hold a null or non-finite number, take no part, and
    vectors are compared only with those of their own dimension. A query without other
    rows has no result. The result is exact up to rounding.
    """
    rows = stored(_blocks(stored(_placed(vectors))))
    asked = rows.where(queries).select("curve", "block", F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"), F.lit(None).cast("double").alias("edge"))
    first = stored(_compared(asked, rows, most))
    edge = _nearest(first, most).groupBy("query_id").agg(F.when(F.count("*") == most, F.min("score")).alias("edge"))

    base = rows.where("curve = 0")
    balls = stored(_balls(base))
    # Each query looks at every ball, a group of balls at a time.
    group = F.pmod(F.xxhash64("block"), F.lit(max(1, balls.count() // 64))).cast("int")
    grouped = balls.withColumn("group", group).groupBy("group", "dimension").agg(F.collect_list(F.struct("block", "centre", "radius")).alias("balls"))
    groups = F.array_distinct(F.sequence(F.lit(0), F.lit(max(0, balls.count() // 64 - 1))))
    dot = F.aggregate(F.zip_with("query", "ball.centre", lambda x, y: x * y), F.lit(0.0), lambda n, x: n + x)
    norm = F.sqrt(F.aggregate("query", F.lit(0.0), lambda n, x: n + x.cast("double") * x))
    open_blocks = (
        asked.where("curve = 0").select("query_id", "query", F.size("query").alias("dimension"), F.col("block").alias("own"), norm.alias("norm"))
        .join(edge, "query_id", "left").withColumn("group", F.explode(groups)).join(grouped, ["group", "dimension"])
        .withColumn("ball", F.explode("balls")).where(F.col("ball.block") != F.col("own"))
        .where(F.col("edge").isNull() | (dot + F.col("norm") * F.col("ball.radius") * (1 + 1e-9) >= F.col("edge") - 1e-9))
        .select(F.lit(0).alias("curve"), F.col("ball.block").alias("block"), "query_id", "query", "edge"))
    return _nearest(first.union(_compared(open_blocks, base, most)), most).select("query_id", "rank", "vec_id", "score")
