"""Streaming jobs that keep cleaned and KPI tables current as landing rows arrive.

Each job reads a landing table as a stream of appended rows and, per
micro-batch, folds the batch into its stored table with the incremental merges
of ``wardstream.plans.incremental``. The merges are keyed by the micro-batch
id and compare with stored winners, so a batch replayed after a failure gives
the same table; the checkpoint makes a restart resume where it stopped.

Exact distinct counts, the per-patient look-back and first/latest picks are
not expressible as streaming aggregates without a watermark, and a watermark
would drop the late rows these tables must count. Keeping the state in stored
tables and merging per micro-batch keeps them exact under any lateness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardstream.plans import incremental
from wardstream.plans.beds import BOARD_SCHEMA
from wardstream.sources.feeds import ADMISSIONS, BED_EVENTS, DIAGNOSES, Feed
from wardstream.sources.lake import Lake
from wardstream.streaming.ingest import stream_batch

# Landing feed each maintained table is built from.
SOURCES: dict[str, Feed] = {
    "fact_admissions": ADMISSIONS,
    "fact_bed_utilization": BED_EVENTS,
    "dim_patients": ADMISSIONS,
    "dim_diagnoses": DIAGNOSES,
    "dim_physicians": ADMISSIONS,
    "kpi_bed_utilization": BED_EVENTS,
    "bed_board": BED_EVENTS,
    "kpi_er_wait_times": ADMISSIONS,
    "kpi_readmission_risk": ADMISSIONS,
}

READERS: dict[str, Callable[[Lake], DataFrame]] = {
    "fact_admissions": lambda lake: incremental.read_facts(lake, "fact_admissions"),
    "fact_bed_utilization": lambda lake: incremental.read_facts(lake, "fact_bed_utilization"),
    "dim_patients": incremental.read_dim_patients,
    "dim_diagnoses": incremental.read_dim_diagnoses,
    "dim_physicians": incremental.read_dim_physicians,
    "kpi_bed_utilization": lambda lake: incremental.read_kpi(lake, "kpi_bed_utilization"),
    "bed_board": lambda lake: lake.read("bed_board", BOARD_SCHEMA),
    "kpi_er_wait_times": lambda lake: incremental.read_kpi(lake, "kpi_er_wait_times"),
    "kpi_readmission_risk": lambda lake: incremental.read_kpi(lake, "kpi_readmission_risk"),
}


def fold_batch(lake: Lake, table: str, batch: DataFrame, batch_id: int, as_of=None) -> None:
    """Fold one micro-batch of landing rows into ``table``."""
    if table in incremental.FACT_TABLES:
        incremental.merge_facts(lake, table, batch, batch_id)
    elif table == "dim_patients":
        incremental.merge_dim_patients(lake, batch, as_of)
    elif table == "dim_diagnoses":
        incremental.merge_dim_diagnoses(lake, batch)
    elif table == "dim_physicians":
        incremental.merge_dim_physicians(lake, batch, batch_id)
    elif table in incremental.KPI_REFRESHERS:
        incremental.merge_and_refresh_kpi(lake, table, batch, batch_id)
    else:
        raise KeyError(f"no maintained table named {table!r}")


def read_landing_stream(spark: SparkSession, source: str, feed: Feed, options: dict | None = None) -> DataFrame:
    """A landing table as a stream of appended rows, from the start."""
    return spark.readStream.schema(feed.landing_schema()).options(**(options or {})).parquet(source)


def start_maintaining(
    rows: DataFrame,
    lake: Lake,
    table: str,
    checkpoint: str,
    as_of=None,
    trigger: dict | None = None,
):
    """Start keeping ``table`` current from a stream of landing rows."""
    writer = (
        rows.writeStream.foreachBatch(lambda df, bid: fold_batch(lake, table, df, stream_batch(df, bid), as_of))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


def maintain_until_caught_up(rows: DataFrame, lake: Lake, table: str, checkpoint: str, as_of=None) -> DataFrame:
    """Process every pending landing row, stop, and return the table's current rows."""
    query = start_maintaining(rows, lake, table, checkpoint, as_of)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return READERS[table](lake)
