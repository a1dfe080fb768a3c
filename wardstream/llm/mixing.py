"""Mix sources to target weights with a low-discrepancy schedule.

Each source lines up its documents in shuffled order and cuts the line into
blocks of equal size. Slots of the mix are the points of a van der Corput
sequence, mapped through the cumulative weights of the sources, so that every
stretch of the mix holds the sources in their proportions. The r-th slot of a
source takes its r-th block, and starts over when the blocks run out.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstream.llm.storage import stored
from wardstream.llm.words import WORD

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No source gives more than this many times its size.
MOST_PASSES = 3
BLOCK_WORDS = 2048
#: A small source is still cut into this many blocks, or single words.
LEAST_BLOCKS = 500


def sized(docs: DataFrame) -> DataFrame:
    """docs with `size`, the words of the whole text; 0 for a null text."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def running_total(rows: DataFrame, keys: list[str], order: Column, value: str, name: str, parts: int = 1024) -> DataFrame:
    """rows with the total of `value` over the earlier rows of the same keys.

    order is a long spread evenly over its range. Totals of parts of that range come first,
    so that one task holds a part of a large key, never all of it.
    """
    rows = rows.withColumn("_order", order).withColumn("_part", F.floor(F.shiftrightunsigned("_order", 1) / F.lit(2.0**63 / parts)).cast("int"))
    totals = rows.groupBy(*keys, "_part").agg(F.sum(value).alias("_total"))
    ahead = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*keys, "_part").orderBy("_order", *(c for c in rows.columns if c.endswith("_id"))).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, "_part", F.coalesce(F.sum("_total").over(ahead), F.lit(0)).alias("_ahead"))
    summed = rows.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
    return summed.join(totals, [*keys, "_part"]).withColumn(name, F.col(name) + F.col("_ahead")).drop("_order", "_part", "_ahead")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """source, key, source_size and target words of each source; a null source comes last.

    Sources share all words by weight; one that would pass MOST_PASSES times its
    size stops there, and the others share the excess. Works on the table of
    sources, one row each.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("most", MOST_PASSES * F.col("source_size"))
    # In order of most / weight, a source is full if even an equal share of what is left exceeds it.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    ahead = filling.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({
        "left": F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("most").over(ahead), F.lit(0)),
        "sharing": F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
    }).withColumn("full", F.col("most") * F.col("sharing") <= F.col("left") * F.col("weight"))
    open_size = F.sum("source_size").over(Window.partitionBy()) - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0)).over(Window.partitionBy())
    open_weight = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(Window.partitionBy())
    share = F.when(F.col("full"), F.col("most").cast("double")).otherwise(open_size * F.col("weight") / open_weight)
    return rows.select("source", F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull()).alias("key"), "source_size", share.alias("target"))


def schedule(targets: DataFrame) -> DataFrame:
    """slot, key and block: which block of which source each slot of the mix takes, in order of slot."""
    spark = targets.sparkSession
    blocks = F.greatest(F.ceil(F.col("source_size") / BLOCK_WORDS), F.least("source_size", F.lit(LEAST_BLOCKS))).cast("long")
    cut = targets.where("source_size > 0").withColumn("blocks", blocks).withColumn(
        "wanted", F.least(F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"), MOST_PASSES * F.col("blocks")))
    wanted, sources = cut.agg(F.sum("wanted"), F.count("*")).first()
    if not wanted:
        return spark.createDataFrame([], "slot long, key long, block long")
    # The first 2 ** bits points are evenly spaced: at twice the wanted slots, each source gets all it wants.
    bits = ceil(log2(wanted)) + 1
    size, cells = 1 << bits, 1 << min(bits, ceil(log2(sources + 1)) + 3)
    upto = F.sum("wanted").over(Window.orderBy("key"))
    parts = cut.select("key", "blocks", "wanted", F.floor((upto - F.col("wanted")) * size / wanted).cast("long").alias("low"), F.floor(upto * size / wanted).cast("long").alias("high"))
    parts = parts.where("high > low").withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") / (size // cells)), F.floor((F.col("high") - 1) / (size // cells)))))
    point = F.conv(F.reverse(F.lpad(F.bin("slot"), bits, "0")), 2, 10).cast("long")
    slots = spark.range(size).withColumnRenamed("id", "slot").withColumn("point", point).withColumn("cell", F.floor(F.col("point") / (size // cells)))
    slots = slots.join(parts, "cell").where("point >= low and point < high").select("slot", "key", "blocks", "wanted", F.lit(1).alias("one"))
    # Slot numbers, stretched over the whole range of a long, put the ranks of a large source in parts.
    stretched = F.col("slot") * (1 << (62 - bits)) * 2
    ranked = running_total(slots, ["key"], stretched, "one", "rank")
    return ranked.where("rank < wanted").select("slot", "key", (F.col("rank") % F.col("blocks")).alias("block"))


def _scaled(value: Column, by: str, over: str, more: Column | int = 0) -> Column:
    """(value * by + more) / over, rounded down. The product of two longs needs a decimal."""
    product = value.cast("decimal(19,0)") * F.col(by).cast("decimal(19,0)")
    return F.call_function("div", product + more, F.col(over).cast("decimal(19,0)"))


def block_start(block: Column) -> Column:
    """First word of a block, where `source_size` words make `blocks` blocks of equal size, up to one word."""
    return _scaled(block, "source_size", "blocks", F.col("blocks") - 1)


def block_of(word: Column) -> Column:
    """The block that holds a word of the source, as block_start cuts it."""
    return _scaled(word, "blocks", "source_size")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row per document: doc_id, size, source_size, target and taken.

    taken counts the words that the mix takes from the document, repeats included,
    at most MOST_PASSES times its size. A null or empty text has size 0 and gives
    nothing. The shuffle depends on doc_id alone, so reruns agree. Columns besides
    doc_id, source and text are ignored.
    """
    rows = stored(sized(docs.select("doc_id", "source", "text")).select(
        "doc_id", "size", "source", F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull()).alias("key")))
    targets = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights))
    times = schedule(targets).groupBy("key", "block").agg(F.count("*").alias("times"))
    line = running_total(rows.where("size > 0").select("doc_id", "key", "size"), ["key"], F.xxhash64("doc_id", F.lit("shuffle")), "size", "start")
    blocks = F.greatest(F.ceil(F.col("source_size") / BLOCK_WORDS), F.least("source_size", F.lit(LEAST_BLOCKS))).cast("long")
    line = line.join(targets.select("key", "source_size"), "key").withColumn("blocks", blocks).withColumn("end", F.col("start") + F.col("size"))
    pieces = line.withColumn("block", F.explode(F.sequence(block_of(F.col("start")), block_of(F.col("end") - 1))))
    words = F.least("end", block_start(F.col("block") + 1)) - F.greatest("start", block_start(F.col("block")))
    taken = pieces.join(times, ["key", "block"]).groupBy("doc_id").agg(F.sum(words * F.col("times")).cast("long").alias("taken"))
    return rows.join(targets.drop("source"), "key").join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
