"""Landing into tables that are found by name and that other programs write too.

The tables belong to the catalog: they are created where absent and else kept as they
are, and rows are appended by column name. Such tables hold no batch number that a
repeated batch could overwrite. So each batch notes its load time before its first
append, and a repeated one appends only the rows that the tables lack under that time.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstream.operators.keyed import missing_rows
from wardstream.sources.feeds import FEEDS, REJECT_SCHEMA, REJECTS_TABLE
from wardstream.sources.messages import classify, landing_rows, rejected_rows
from wardstream.streaming.ingest import read_message_stream

SCHEMAS = {f.table: f.landing_schema() for f in FEEDS} | {
    REJECTS_TABLE: T.StructType([*REJECT_SCHEMA.fields, T.StructField("loaded_at", T.TimestampType())])}
# Fewest files that a batch is cut into, so that many tasks share it, unless it has fewer messages.
FILES_PER_BATCH = 16
# Most messages of a file, so that a task's share of a batch doesn't grow with the batch.
MESSAGES_PER_FILE = 25_000


@dataclass
class Landed:
    """Rows that a run appended to each table, and the messages of its largest batch."""

    rows: dict[str, int] = field(default_factory=lambda: dict.fromkeys(SCHEMAS, 0))
    largest_batch: int = 0


def create_named_tables(spark: SparkSession, database: str) -> None:
    """Create the database, the landing tables and the quarantine where absent; existing ones stay as they are."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, schema in SCHEMAS.items():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({columns}) USING parquet")


def row_counts(spark: SparkSession, database: str) -> dict[str, int]:
    """Rows of each table as found by name; 0 for one that is absent."""
    found = {name: f"`{database}`.`{name}`" for name in SCHEMAS if spark.catalog.tableExists(f"`{database}`.`{name}`")}
    for full in found.values():
        spark.catalog.refreshTable(full)
    return {name: spark.table(found[name]).count() if name in found else 0 for name in SCHEMAS}


def _noted_time(spark: SparkSession, folder: str, now: str) -> tuple[str, bool]:
    """The load time noted for a batch, and whether an earlier attempt noted it."""
    try:
        return spark.read.text(folder).first()["value"], True
    except (AnalysisException, TypeError):  # no note, or one that broke off before anything was appended
        spark.createDataFrame([(now,)], "value string").coalesce(1).write.mode("overwrite").text(folder)
        return now, False


def append_batch(batch: DataFrame, database: str, notes: str, landed: Landed) -> None:
    """Append one batch of messages to the named tables. ``notes`` is the batch's own folder."""
    spark = batch.sparkSession
    now = spark.sql("SELECT date_format(current_timestamp(), 'yyyy-MM-dd HH:mm:ss.SSSSSS')").first()[0]
    at, again = _noted_time(spark, notes, now)
    stamp = F.lit(at).cast("timestamp")
    classified = classify(batch).persist()
    try:
        outputs = {f.table: landing_rows(classified, f, stamp) for f in FEEDS}
        outputs[REJECTS_TABLE] = rejected_rows(classified).withColumn("loaded_at", stamp)
        names = {f.name: f.table for f in FEEDS}
        counts = classified.groupBy(F.when(F.col("reason").isNull(), F.col("feed")).alias("feed")).count().collect()
        found = {names.get(r["feed"], REJECTS_TABLE): r["count"] for r in counts}
        for table in found:
            rows, name = outputs[table], f"`{database}`.`{table}`"
            if again:
                rows = missing_rows(rows, spark.table(name).where(F.col("loaded_at") == stamp), rows.columns)
            spark.sql(f"INSERT INTO {name} BY NAME SELECT * FROM {{rows}}", rows=rows)
            landed.rows[table] += found[table]
        landed.largest_batch = max(landed.largest_batch, sum(found.values()))
    finally:
        classified.unpersist()


def batch_files(limit: int) -> tuple[int, int]:
    """Files of a batch and messages of a file, so that a batch has ``limit`` messages, or few less where no number of files divides it."""
    fewest = min(limit, max(FILES_PER_BATCH, -(-limit // MESSAGES_PER_FILE)))
    files = max(range(fewest, fewest + 3 * FILES_PER_BATCH), key=lambda n: (limit // n * n, -n))
    return files, limit // files


def land_by_name(spark: SparkSession, bus: str, database: str, limit: int, progress: str) -> Landed:
    """Land all pending messages of the folder ``bus`` in batches of ``limit`` at most, and report what was appended.

    ``progress`` is a folder of the job's own. The next run with it lands only what has come since. A backlog may
    lie in a few large files, so it is first cut into small ones, of which each batch takes a fixed number.
    """
    create_named_tables(spark, database)
    files, messages_per_file = batch_files(limit)
    cut = read_message_stream(spark, bus).writeStream.format("parquet").option("maxRecordsPerFile", messages_per_file)
    cut.options(path=f"{progress}/messages", checkpointLocation=f"{progress}/cut").trigger(availableNow=True).start().awaitTermination()
    landed = Landed()
    messages = read_message_stream(spark, f"{progress}/messages", options={"maxFilesPerTrigger": str(files)})
    query = messages.writeStream.foreachBatch(lambda df, n: append_batch(df, database, f"{progress}/notes/batch={n}", landed))
    query.option("checkpointLocation", f"{progress}/landing").trigger(availableNow=True).start().awaitTermination()
    # The stream writes in a session of its own, so this one still knows the old files.
    for name in SCHEMAS:
        spark.catalog.refreshTable(f"`{database}`.`{name}`")
    return landed
