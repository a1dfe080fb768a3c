"""Continuous landing of the three feeds, and the drain-then-refresh job.

One streaming query reads the bus once. Each micro-batch is classified
(``wardstream.sources.messages``), and its accepted rows are appended to the
three landing tables, its rejects to the quarantine table.

Exactly once: every micro-batch writes, per target table, one folder named by
its checkpoint and batch id, in overwrite mode. If a batch is replayed after a failure (the
checkpoint had not yet committed it), it rewrites the same folders, so no
message is lost or landed twice over any sequence of stops and restarts. The
batch folder doubles as a landing partition (``landed_batch``), which lets
incremental jobs find newly landed rows by partition pruning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstream.operators.keyed import missing_rows
from wardstream.plans.incremental import run_batch
from wardstream.sources.feeds import FEEDS, MESSAGE_SCHEMA, REJECT_SCHEMA, REJECTS_TABLE
from wardstream.sources.lake import Lake
from wardstream.sources.messages import classified_feed, classify, landing_rows, rejected_rows

LANDED_BATCH = "landed_batch"
INGEST_TARGETS = tuple(f.table for f in FEEDS) + (REJECTS_TABLE,)
TARGET_COLUMNS = {f.table: f.landing_schema().fieldNames() for f in FEEDS} | {REJECTS_TABLE: REJECT_SCHEMA.fieldNames()}


def read_message_stream(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Bus messages as a stream, from the earliest offset on first start.

    ``fmt='kafka'`` subscribes to a broker (pass ``kafka.bootstrap.servers`` and
    ``subscribe`` or ``subscribePattern`` in ``options``); any file format reads
    a folder of message files with the envelope columns. Bound the size of a
    micro-batch with ``maxOffsetsPerTrigger`` (Kafka) or ``maxFilesPerTrigger``
    (files), so a backlog lands in several batches instead of one huge one.
    """
    reader = spark.readStream.format(fmt)
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        return reader.options(**opts).load()
    return reader.schema(MESSAGE_SCHEMA).options(**opts).load(source)


def stream_batch(batch: DataFrame, batch_id: int) -> int:
    """Number of a micro-batch that no other stream or checkpoint shares.

    Spark keeps a query's id in its checkpoint, so a replayed batch keeps its number.
    """
    return run_batch(batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id)


# Batch folder that holds the empty file a new table is created with.
EMPTY_BATCH = -1


def create_landing_tables(lake: Lake, database: str | None = None) -> None:
    """Create the three landing tables and the quarantine, empty, where absent.

    With ``database``, also create the database and name the tables in the catalog.
    """
    schemas = {f.table: f.landing_schema() for f in FEEDS}
    schemas[REJECTS_TABLE] = REJECT_SCHEMA
    for table, schema in schemas.items():
        if not lake.exists(table):
            lake.spark.createDataFrame([], schema).write.format(lake.fmt).mode("ignore").save(
                f"{lake.path(table)}/{LANDED_BATCH}={EMPTY_BATCH}"
            )
    if database:
        lake.register(database, TARGET_COLUMNS)


def land_batch(
    batch: DataFrame,
    batch_id: int,
    lake: Lake,
    topics: dict[str, str] | None = None,
    not_before: str | None = None,
    landed_at: str | None = None,
) -> None:
    """Append one micro-batch of messages to the landing tables and the quarantine.

    Rows are stamped with the landing time, or ``not_before`` if the clock is
    behind it, so newly landed rows always sort after the history they join.
    ``landed_at`` sets the time instead.
    """
    stamp = F.current_timestamp()
    if not_before is not None:
        stamp = F.greatest(stamp, F.lit(not_before).cast("timestamp"))
    if landed_at is not None:
        stamp = F.lit(landed_at).cast("timestamp")
    outputs = {f.table: landing_rows(classified_feed(batch, f, topics), f, stamp) for f in FEEDS}
    outputs[REJECTS_TABLE] = rejected_rows(classify(batch, topics))
    for table, rows in outputs.items():
        rows.write.format(lake.fmt).mode("overwrite").save(
            f"{lake.path(table)}/{LANDED_BATCH}={batch_id}"
        )


def start_landing(
    messages: DataFrame,
    lake: Lake,
    checkpoint: str,
    topics: dict[str, str] | None = None,
    trigger: dict | None = None,
    not_before: str | None = None,
    landed_at: str | None = None,
):
    """Start the landing query; ``trigger`` defaults to running until no input remains."""
    create_landing_tables(lake)
    writer = (
        messages.writeStream.foreachBatch(lambda df, bid: land_batch(df, stream_batch(df, bid), lake, topics, not_before, landed_at))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def stream_to_bronze(
    messages: DataFrame,
    lake: Lake,
    checkpoint: str,
    topics: dict[str, str] | None = None,
    not_before: str | None = None,
    landed_at: str | None = None,
) -> DataFrame:
    """Land every pending message, stop when none remain, and report rows per target.

    Returns ``target_table, rows_appended`` for the three landing tables and
    the quarantine, counting every row the query has landed there.
    """
    query = start_landing(messages, lake, checkpoint, topics, not_before=not_before, landed_at=landed_at)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return lake.row_counts(INGEST_TARGETS).select(
        F.col("table_name").alias("target_table"), F.col("row_count").alias("rows_appended")
    )


def recover_lost(messages: DataFrame, lake: Lake, batch_id: int, landed_at: str | None = None) -> DataFrame:
    """Append the accepted messages that the landing tables lack; landed rows stay as they are.

    A landed row stands for one message of its feed with the same offset and text. Of the
    messages alike in both, as many are appended as there are beyond the rows, so running
    it again appends nothing, whatever broke off before. Returns per table_name the
    accepted_messages, rows_before, recovered_rows and row_count.
    """
    stamp = F.current_timestamp() if landed_at is None else F.lit(landed_at).cast("timestamp")
    classified, spark = classify(messages), lake.spark
    found = []
    for feed in FEEDS:
        columns = feed.landing_schema().fieldNames()
        accepted, there = landing_rows(classified, feed, stamp), lake.read(feed.table)
        before, n = there.count(), accepted.count()
        lost = missing_rows(accepted, there, ["source_offset", "raw_json"])
        folder = f"{lake.path(feed.table)}/{LANDED_BATCH}={batch_id}"
        lost.select(columns).write.format(lake.fmt).mode("append").save(folder)
        after = lake.read(feed.table).count()
        found.append((feed.table, n, before, after - before, after))
    return spark.createDataFrame(found, "table_name string, accepted_messages bigint, rows_before bigint, recovered_rows bigint, row_count bigint")
