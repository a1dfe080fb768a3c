"""Tables stored as folders under one root, in a format Spark can write.

A table named ``t`` lives at ``<root>/t.<format>``. Landing tables are only
appended to. Cleaned and KPI tables are overwritten whole: the new rows go to a
folder of their own, and one small file, written last, makes it the table's
current version. Until then, and if the write fails, readers get the version before.
Each table keeps two folders, which versions take in turn, so the version before
the current one stays readable until the next write begins.

The default format is Parquet. Any format with a Spark writer can be named
(``delta`` if its package is on the classpath).
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

ROW_COUNT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)


# Folders that the versions of a table take in turn.
SLOTS = 2


class Lake:
    """A folder of named tables. Each table has one writer at a time, and any number of readers."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def _versions(self, name: str) -> str:
        return f"{self.root}/{name}.versions"

    def version(self, name: str) -> int | None:
        """Number of the table's current version; None if it was never overwritten."""
        marks = self.spark.read.option("recursiveFileLookup", "true")
        try:
            files = marks.text(self._versions(name)).inputFiles()
        except AnalysisException:
            return None
        return max((int(re.search(r"/version=(\d+)/", f)[1]) for f in files), default=None)

    def folder(self, name: str) -> str:
        """Where the rows of the table's current version are."""
        version = self.version(name)
        return self.path(name) if version is None else f"{self.path(name)}/slot={version % SLOTS}"

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read.format(self.fmt)
        if schema is not None:
            reader = reader.schema(schema)
        try:
            return reader.load(self.folder(name))
        except AnalysisException:
            version = self.version(name)
            if version is None:
                raise
            # Partitioned tables without rows have no file to tell their columns.
            stored = self.spark.read.text(f"{self._versions(name)}/version={version}").first()["value"]
            return reader.schema(T.StructType.fromJson(json.loads(stored))).load(self.folder(name))

    def exists(self, name: str) -> bool:
        if self.version(name) is not None:
            return True
        try:
            self.spark.read.format(self.fmt).load(self.folder(name)).schema
            return True
        except AnalysisException:
            return False

    def create_if_absent(self, name: str, schema: T.StructType) -> None:
        """Create an empty table with ``schema`` unless one is already there."""
        if not self.exists(name):
            self.spark.createDataFrame([], schema).write.format(self.fmt).mode("ignore").save(self.path(name))

    def overwrite(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = (), more: Callable[[], DataFrame | None] | None = None
    ) -> None:
        """Make the rows of ``df``, which may come from the table itself, its next version.

        ``more`` is called once they are written and may give further rows of that version.
        """
        version = (self.version(name) or 0) + 1
        folder = f"{self.path(name)}/slot={version % SLOTS}"
        df.write.format(self.fmt).mode("overwrite").partitionBy(*partition_by).save(folder)
        rest = more() if more else None
        if rest is not None:
            rest.write.format(self.fmt).mode("append").partitionBy(*partition_by).save(folder)
        done = self.spark.range(1).select(F.lit(df.schema.json()).alias("value")).coalesce(1)
        done.write.mode("overwrite").text(f"{self._versions(name)}/version={version}")

    def append(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
        writer = df.write.format(self.fmt).mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(self.folder(name))

    def replace_partitions(self, df: DataFrame, name: str, partition_by: Sequence[str]) -> None:
        """Rewrite only the partitions that ``df`` has rows for; leave all others untouched."""
        (
            df.write.format(self.fmt)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .save(self.folder(name))
        )

    def register(self, database: str, tables: dict[str, Sequence[str]]) -> None:
        """Name stored tables in the session catalog as ``database.<name>``, each with the given columns.

        Each name is a view of the table's folder, so it shows the columns that belong to the
        table, not those that merges keep beside them, and always its current version.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for name, columns in tables.items():
            listed = ", ".join(f"`{c}`" for c in columns)
            view = f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT {listed} FROM {self.fmt}.`{self.path(name)}`"
            if self.version(name) is not None:
                view += f" WHERE slot = (SELECT max(version) % {SLOTS} FROM text.`{self._versions(name)}`)"
            self.spark.sql(view)

    def row_counts(self, names: Iterable[str]) -> DataFrame:
        """One row per table: its name and the number of rows stored."""
        parts = [
            self.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(n).alias("table_name"), F.col("row_count")
            )
            for n in names
        ]
        if not parts:
            return self.spark.createDataFrame([], ROW_COUNT_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints; jobs write their tables below it.

    Where the session names none, a folder below the warehouse directory (where
    Spark keeps managed tables, so shared storage on a cluster) is used and set
    as the checkpoint folder, so ``DataFrame.checkpoint`` works too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        context = None  # a Spark Connect session has no local context
    if not root and context is not None:
        root = context.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_wardstream_checkpoints"
        if context is not None:
            context.setCheckpointDir(root)
            root = context.getCheckpointDir()
        else:
            try:
                spark.conf.set("spark.checkpoint.dir", root)
            except Exception:
                pass  # fixed at server start; tables still go below ``root``
    return root.rstrip("/")
