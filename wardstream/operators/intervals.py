"""For each point in time, the latest-starting interval of the same key that covers it.

A join on the key with a range condition pairs every point of a key with every
interval of it, which grows with the square of a frequent key. Here time is cut
into minutes, and minutes into blocks of 8, 64, 512 and so on. Each interval is
the sum of few whole blocks, and each point lies in one block per size, so both
sides meet in an equi-join on (key, block size, block). A whole block is covered
by all its intervals alike, so only the latest-starting one of each block is kept,
in a partial aggregate before the shuffle. The first and last minute of an
interval are compared exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
FANOUT = 8
# Eleven sizes reach over 16,000 years of minutes, more than a timestamp can hold.
SIZES = 11
# End of an open interval: the year 10000, after every timestamp.
FAR_MINUTE = 253402300800 // SECONDS_PER_MINUTE


def _minute(ts: str) -> Column:
    return F.floor(F.unix_timestamp(F.col(ts)) / F.lit(SECONDS_PER_MINUTE))


def _blocks(size: int, first: Column, end: Column) -> Column:
    """Structs (size, block) for first <= block < end."""
    some = F.transform(F.sequence(first, end - 1), lambda b: F.struct(F.lit(size).alias("size"), b.alias("block")))
    return F.when(first < end, some).otherwise(F.array().cast("array<struct<size:int,block:bigint>>"))


def _whole_blocks(first: Column, end: Column) -> Column:
    """The fewest whole blocks that make up the minutes first <= m < end."""
    lo = [F.ceil(first / F.lit(float(FANOUT**i))) for i in range(SIZES)]
    hi = [F.floor(end / F.lit(float(FANOUT**i))) for i in range(SIZES)]
    parts = []
    for i in range(SIZES - 1):
        # Larger blocks take the middle, from lo[i + 1] to hi[i + 1] of the next size.
        left_end = F.least(hi[i], lo[i + 1] * FANOUT)
        parts += [_blocks(i, lo[i], left_end), _blocks(i, F.greatest(left_end, lo[i], hi[i + 1] * FANOUT), hi[i])]
    return F.concat(*parts, _blocks(SIZES - 1, lo[-1], hi[-1]))


def latest_covering(
    points: DataFrame, at: str, intervals: DataFrame, start: str, end: str, key: str, order: Sequence[str], out: str
) -> DataFrame:
    """Add ``out``: a struct of the ``order`` columns of the covering interval greatest in them.

    An interval covers ``start <= at < end``; a NULL ``end`` leaves it open. ``order``
    begins with ``start``; NULLs in it sort lowest. A NULL key matches nothing, and a
    point without a covering interval gets NULL. ``points`` hold no row twice.
    """
    found = F.struct(*order)
    known = intervals.where(F.col(key).isNotNull() & F.col(start).isNotNull())
    last = F.coalesce(_minute(end), F.lit(FAR_MINUTE))
    whole = (
        known.select(key, found.alias(out), F.explode(_whole_blocks(_minute(start) + 1, last)).alias("__b"))
        .groupBy(key, "__b.size", "__b.block")
        .agg(F.max(out).alias(out))
        .withColumnsRenamed({"size": "__size", "block": "__block"})
    )
    edges = known.select(
        key, found.alias(out), F.col(start).alias("__start"), F.col(end).alias("__end"),
        F.explode(F.array_distinct(F.array(_minute(start), last))).alias("__block"),
    )
    cols = points.columns
    timed = points.where(F.col(key).isNotNull())
    sizes = F.explode(F.array(*[F.struct(F.lit(i).alias("size"), F.floor(_minute(at) / F.lit(float(FANOUT**i))).alias("block")) for i in range(SIZES)]))
    in_blocks = timed.select("*", sizes.alias("__b")).select(*cols, F.col("__b.size").alias("__size"), F.col("__b.block").alias("__block"))
    by_block = in_blocks.join(whole, [key, "__size", "__block"]).select(*cols, out)
    by_edge = timed.withColumn("__block", _minute(at)).join(edges, [key, "__block"])
    by_edge = by_edge.where((F.col("__start") <= F.col(at)) & (F.col("__end").isNull() | (F.col(at) < F.col("__end"))))
    none = points.withColumn(out, F.lit(None).cast(whole.schema[out].dataType))
    every = none.unionByName(by_block).unionByName(by_edge.select(*cols, out))
    return every.groupBy(*cols).agg(F.max(out).alias(out))
