"""Event files: each file one JSON array of event objects.

Read with the feed's declared schema, never inferred, with Spark's multi-line
JSON reader, which splits work per file; a missing field reads as NULL. A file that
breaks off or isn't JSON counts as broken as a whole: none of its events is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from wardstream.sources.feeds import Feed, feed_named


def read_event_files(spark: SparkSession, path: str, feed: str | Feed = "admissions") -> DataFrame:
    """Rows of every event object in the JSON-array files at ``path``."""
    f = feed if isinstance(feed, Feed) else feed_named(feed)
    return (
        spark.read.schema(f.event_schema())
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .json(path)
    )


UNREADABLE = "_unreadable"
# Rows of one file that offsets leave room for.
FILE_ROWS_BITS = 33


def _files_with_marks(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Events with their file, and the text of what could not be read."""
    schema = T.StructType([*feed.event_schema().fields, T.StructField(UNREADABLE, T.StringType())])
    reader = spark.read.schema(schema).option("multiLine", True).option("mode", "PERMISSIVE")
    return reader.option("columnNameOfCorruptRecord", UNREADABLE).json(path).select("*", F.col("_metadata.file_path").alias("file_path"))


def broken_files(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """file_path and events_read of each file at ``path`` that is broken, once; the events read before the break aren't used."""
    files = _files_with_marks(spark, path, feed).groupBy("file_path").agg(
        F.count_if(F.col(UNREADABLE).isNotNull()).alias("breaks"), F.count(feed.event_fields[0]).alias("events_read"))
    return files.where("breaks > 0").select("file_path", "events_read")


def whole_event_files(spark: SparkSession, path: str, feed: Feed, broken: DataFrame) -> DataFrame:
    """Events of the files at ``path`` that aren't in ``broken``, with an ``offset`` that rises with the file's path, then the place in it."""
    rows = _files_with_marks(spark, path, feed).withColumn("place", F.monotonically_increasing_id())
    files = rows.select("file_path").distinct().join(broken.select("file_path"), "file_path", "left_anti")
    # One row per file, so one task can number them.
    numbered = files.withColumn("number", F.row_number().over(Window.orderBy("file_path")).cast("long"))
    # Rows of a file are numbered in order within their task.
    offset = F.shiftleft("number", FILE_ROWS_BITS) + F.col("place") % F.lit(1 << FILE_ROWS_BITS)
    return rows.join(F.broadcast(numbered), "file_path").select(*feed.event_fields, offset.alias("offset"))
