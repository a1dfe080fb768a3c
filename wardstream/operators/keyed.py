"""Per-key operators: newest or oldest row per key, event de-duplication, and rows that a table lacks.

``first_per_key`` is a ``row_number() == 1`` filter next to its window. Spark
plans it as a partial ``WindowGroupLimit`` before the shuffle and a final one
after it, so every map task forwards at most one row per key. A key holding a
third of all rows therefore never reaches a single task whole, and NULL keys
(which a window groups together) stay cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# Tie-breakers of the first-loaded rule: earliest load, then lowest bus offset,
# then the smaller message text, so the choice never depends on row order.
LOAD_ORDER = ("loaded_at", "source_offset", "raw_json")
# Parts of the hash range of event ids, by which texts are left out that no tie needs.
TIE_PARTS = 1024


def asc(c: str) -> Column:
    """Ascending, NULLs last."""
    return F.col(c).asc_nulls_last()


def desc(c: str) -> Column:
    """Descending, NULLs last."""
    return F.col(c).desc_nulls_last()


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, for each key, the row that sorts first under ``order``.

    NULL keys form one group. Rows that tie on ``order`` are told apart by all
    other columns in turn (ascending, NULL last), so the kept row never depends
    on row order and a recomputed task after an executor loss keeps the same one.
    """
    rank = "__rank"
    tie_break = [asc(c) for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*order, *tie_break)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def first_copies(df: DataFrame, key: str = "event_id") -> DataFrame:
    """Per event id (all NULL ids form one group) the least and greatest of its first-loaded copies, as ``row`` and ``other``.

    The copies are picked and given without their message text. They differ only if several tie on load time and offset.
    """
    columns = [c for c in df.columns if c != "raw_json"]
    rank = "__rank"
    w = Window.partitionBy(key).orderBy(asc("loaded_at"), asc("source_offset"))
    first = df.select(*columns).withColumn(rank, F.rank().over(w)).where(F.col(rank) == 1)
    # Copies equal in all columns are one. The rows already sit by key, so this needs no shuffle.
    row = F.struct(*columns)
    return first.groupBy(key).agg(F.min(row).alias("row"), F.max(row).alias("other"))


def tie_winners(df: DataFrame, copies: DataFrame, key: str = "event_id") -> DataFrame:
    """The first-loaded copy of each event whose ``first_copies`` differ, by message text, then the other columns."""
    tied = copies.where(F.col("row") != F.col("other")).select(F.col(key).alias("__tied"))
    # The parts of the keys' hash range that hold ties are few, mostly none. Texts outside them aren't shuffled for the join.
    part = F.pmod(F.xxhash64(key), F.lit(TIE_PARTS))
    parts = tied.agg(F.collect_set(F.pmod(F.xxhash64("__tied"), F.lit(TIE_PARTS)))).scalar()
    again = df.where(F.array_contains(parts, part)).join(tied, df[key].eqNullSafe(tied["__tied"]), "left_semi")
    return first_per_key(again, [key], [asc(c) for c in LOAD_ORDER]).drop("raw_json")


def first_loaded(df: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per event id: the first-loaded copy (all NULL ids form one group), without its message text.

    The text only decides between copies that tie on load time and offset and differ in
    another column. So the rows are picked without it, and only the events with such ties
    are read again, texts included.
    """
    copies = first_copies(df, key)
    settled = copies.where(F.col("row") == F.col("other")).select("row.*")
    return settled.unionByName(tie_winners(df, copies, key))


def missing_rows(rows: DataFrame, present: DataFrame, keys: list[str]) -> DataFrame:
    """Of the rows that agree in ``keys``, as many as there are beyond those in ``present``. NULL equals NULL.

    Long texts are compared by their SHA-256, so that they aren't shuffled twice.
    """
    def key(df: DataFrame) -> DataFrame:
        return df.withColumn("__key", F.sha2(F.to_json(F.struct(*keys), {"ignoreNullFields": "false"}), 256))

    counts = key(present.select(*keys)).groupBy("__key").agg(F.count("*").alias("__present"))
    nth = F.row_number().over(Window.partitionBy("__key").orderBy("__key"))
    numbered = key(rows).withColumn("__nth", nth).join(counts, "__key", "left")
    return numbered.where(F.col("__nth") > F.coalesce("__present", F.lit(0))).select(*rows.columns)
