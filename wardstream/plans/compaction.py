"""Few large files in place of the many small ones that continuous landing leaves.

Small batch folders of a landing table are copied into one group of larger files. A note that
lists them is written last, as a single file; from then on ``landing_rows_of`` reads the group instead
of the folders. Groups that are still small join the next one, so a table isn't rewritten whole.

The batch folders themselves stay. Readers that list them, now or before, find each row once,
and a batch that is repeated after a failure rewrites its own folder, which the note already covers.
Folders whose write hasn't finished are left for the next run.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstream.plans.incremental import LANDED_BATCH
from wardstream.sources.feeds import Feed
from wardstream.sources.lake import Lake

#: Bytes of small files that go into one large file, or up to twice as many. One task writes each, and its rows take more room on the way.
FILE_BYTES = 128 << 20


def _groups(lake: Lake, feed: Feed) -> str:
    return f"{lake.root}/{feed.table}.compacted"


def _notes(lake: Lake, feed: Feed) -> dict[str, set[str]]:
    """By group of merged files: the batches and groups that it stands for."""
    try:
        rows = lake.spark.read.text(f"{_groups(lake, feed)}-notes").select("value", "merged").collect()
    except AnalysisException:
        return {}
    found: dict[str, set[str]] = {}
    for r in rows:
        found.setdefault(r["merged"], set()).add(r["value"])
    return found


def _parts(lake: Lake, feed: Feed, notes: dict[str, set[str]]) -> list[DataFrame]:
    """The table's rows with the name of their folder: those of single batches, then those of merged files."""
    covered = set().union(*notes.values())
    batch = F.col(LANDED_BATCH).cast("string")
    rows = lake.read(feed.table, feed.landing_schema().add(LANDED_BATCH, "long"))
    parts = [rows.where(~F.col(LANDED_BATCH).isin([int(c) for c in covered if c not in notes])).withColumn("folder", batch)]
    if notes:
        merged = lake.spark.read.schema(feed.landing_schema().add("merged", "string")).parquet(_groups(lake, feed))
        parts.append(merged.where(F.col("merged").isin(sorted(notes.keys() - covered))).withColumn("folder", F.col("merged")))
    return parts


def landing_rows_of(lake: Lake, feed: Feed) -> DataFrame:
    """A landing table with exactly its landing columns, from merged files where there are some."""
    columns = feed.landing_schema().fieldNames()
    notes = _notes(lake, feed)
    if not notes or lake.version(feed.table) is not None:  # never merged, or written whole since
        return lake.read(feed.table).select(*columns)
    batches, merged = (p.select(*columns) for p in _parts(lake, feed, notes))
    return batches.unionByName(merged)


def _finished(lake: Lake, feed: Feed) -> dict[str, int]:
    """Batches whose write is complete, with the time when it was."""
    jvm, conf = lake.spark._jvm, lake.spark._jsc.hadoopConfiguration()
    marks = jvm.org.apache.hadoop.fs.Path(f"{lake.path(feed.table)}/{LANDED_BATCH}=*/_SUCCESS")
    found = marks.getFileSystem(conf).globStatus(marks) or ()
    return {m.getPath().getParent().getName().partition("=")[2]: m.getModificationTime() for m in found}


def _files(parts: list[DataFrame]) -> dict[str, tuple[int, int]]:
    """By folder with rows: its data files and their bytes."""
    found = {}
    for part in parts:
        files = part.select("folder", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")).distinct()
        found |= {r["folder"]: (r["files"], r["bytes"]) for r in files.groupBy("folder").agg(F.count("*").alias("files"), F.sum("size").alias("bytes")).collect()}
    return found


def compact(lake: Lake, feed: Feed, file_bytes: int = FILE_BYTES) -> tuple[int, int]:
    """Merge the table's small folders and return its data files before and after.

    A folder is small if it holds less than ``file_bytes``. Nothing is written unless that leaves fewer files.
    Run one compaction of a table at a time; landing and reading may go on.
    """
    if lake.fmt != "parquet" or lake.version(feed.table) is not None:
        raise ValueError(f"{feed.table} isn't stored as Parquet in batches")
    finished, notes = _finished(lake, feed), _notes(lake, feed)
    parts = _parts(lake, feed, notes)
    files = _files(parts)
    small = {f: n for f, n in files.items() if n[1] < file_bytes and (f in finished or f in notes)}
    before, wanted = sum(n for n, _ in files.values()), max(1, sum(b for _, b in small.values()) // file_bytes)
    replaced = sum(n for n, _ in small.values())
    if replaced <= wanted:
        return before, before
    columns, name = feed.landing_schema().fieldNames(), f"m{uuid.uuid4().hex}"
    batches, merged = [*parts, None][:2]
    rows = batches.where(F.col(LANDED_BATCH).isin([int(f) for f in small if f in finished])).select(*columns)
    if merged is not None:
        rows = rows.unionByName(merged.where(F.col("merged").isin([f for f in small if f in notes])).select(*columns))
    group = f"{_groups(lake, feed)}/merged={name}"
    rows.repartition(wanted).write.parquet(group)
    now = _finished(lake, feed)
    if any(now.get(f) != finished[f] for f in small if f in finished):
        raise RuntimeError(f"a batch of {feed.table} was landed again meanwhile; its folders stay in use, so run the compaction again")
    lake.spark.createDataFrame([(f,) for f in small], "value string").coalesce(1).write.text(f"{_groups(lake, feed)}-notes/merged={name}")
    return before, before - replaced + len(lake.spark.read.parquet(group).inputFiles())
