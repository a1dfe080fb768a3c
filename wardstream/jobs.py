"""Runnable jobs: each reads the tables in a data folder and returns a DataFrame.

A data folder holds one table per name at ``<folder>/<name>.parquet``: the bus
messages (``feed_messages``) and the three landing tables. Every job takes
``(spark, data_dir)`` plus keyword parameters, pins the session to UTC, and
returns a lazy DataFrame; nothing is collected to the driver.

Jobs that write tables (refreshes, landing, quarantine, published messages)
write below the session's ``spark.checkpoint.dir``, the folder a cluster shares
between executors, in a new folder per run, and return what they stored.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardstream.plans import beds, compaction, gold, history, incremental, quality, refresh, reports, silver
from wardstream.session import use_utc
from wardstream.sources import files as event_files
from wardstream.sources import messages as msg
from wardstream.sources.feeds import (
    ADMISSIONS,
    BED_EVENTS,
    DIAGNOSES,
    FEEDS,
    MESSAGE_SCHEMA,
    REJECT_SCHEMA,
    REJECTS_TABLE,
    feed_named,
)
from wardstream.sources.lake import Lake, work_root
from wardstream.streaming import ingest, maintained, named

MESSAGES_TABLE = "feed_messages"
BROKEN_FILES_TABLE = "broken_files"
# Input files of one micro-batch, so that a backlog lands in steps.
BATCH_SIZE = {"maxBytesPerTrigger": str(16 << 30)}

# Reporting defaults of the scheduled jobs: the refresh for March 2026 runs at
# 06:00 UTC on 1 April 2026 and stamps dimension rows with that time; the range
# report covers that month. Every job takes them as parameters.
REFRESH_TIME = "2026-04-01 06:00:00"
REPORT_FIRST_DAY = "2026-03-01"
REPORT_LAST_DAY = "2026-03-31"


def _source(spark: SparkSession, data_dir: str) -> Lake:
    use_utc(spark)
    return Lake(spark, data_dir)


def new_work_lake(spark: SparkSession, label: str) -> Lake:
    """A fresh folder of tables below the shared checkpoint folder."""
    return Lake(spark, f"{work_root(spark)}/wardstream/{label}-{uuid.uuid4().hex}")


def _admissions(spark, data_dir) -> DataFrame:
    return refresh.landing_table(_source(spark, data_dir), ADMISSIONS)


def _bed_events(spark, data_dir) -> DataFrame:
    return refresh.landing_table(_source(spark, data_dir), BED_EVENTS)


def _diagnoses(spark, data_dir) -> DataFrame:
    return refresh.landing_table(_source(spark, data_dir), DIAGNOSES)


def _messages(spark, data_dir) -> DataFrame:
    return _source(spark, data_dir).read(MESSAGES_TABLE, MESSAGE_SCHEMA)


# Cleaned tables ------------------------------------------------------------


def fact_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per admission event, the first-loaded copy of each."""
    return silver.fact_admissions(_admissions(spark, data_dir))


def fact_bed_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per bed status event, the first-loaded copy of each."""
    return silver.fact_bed_utilization(_bed_events(spark, data_dir))


def dim_patients(spark: SparkSession, data_dir: str, as_of: str | None = REFRESH_TIME) -> DataFrame:
    """Each patient's demographics from their newest admission row, stamped ``as_of``."""
    return silver.dim_patients(_admissions(spark, data_dir), as_of)


def dim_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's first-ever diagnosis code beside the latest one."""
    return silver.dim_diagnoses(_diagnoses(spark, data_dir))


def dim_physicians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per physician: distinct patients and wards, first and last admission time text."""
    return silver.dim_physicians(_admissions(spark, data_dir))


# KPI tables ------------------------------------------------------------------


def kpi_bed_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and ward: beds seen, occupied events, their share, beds seen available."""
    return gold.kpi_bed_utilization(fact_bed_utilization(spark, data_dir))


def kpi_er_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admission day: emergency stay count, mean, median, p90 and stays over 24 hours."""
    return gold.kpi_er_wait_times(fact_admissions(spark, data_dir))


def flag_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dated admission: the previous discharge, the gap in days and the 30-day flag."""
    return gold.flag_readmissions(fact_admissions(spark, data_dir))


def kpi_readmission_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admission day and ward: admissions, 30-day readmissions and their rate."""
    return gold.kpi_readmission_risk(fact_admissions(spark, data_dir))


def readmission_risk_for_range(
    spark: SparkSession,
    data_dir: str,
    first_day: str = REPORT_FIRST_DAY,
    last_day: str = REPORT_LAST_DAY,
    wards: list[str] | None = None,
) -> DataFrame:
    """The readmission KPI for days in a range (and wards), flagged against all history."""
    return gold.readmission_risk_for_range(fact_admissions(spark, data_dir), first_day, last_day, wards)


# Beds and patients over time --------------------------------------------------


def ward_daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and ward: beds at the end of the day, those occupied, and their share."""
    return beds.ward_daily_census(fact_bed_utilization(spark, data_dir))


def match_beds_to_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each occupied-bed event with the patient's admission under way at that time."""
    return beds.match_beds_to_admissions(fact_bed_utilization(spark, data_dir), fact_admissions(spark, data_dir))


def bed_turnaround_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and ward: how long beds stood between a patient leaving and being available again."""
    return beds.bed_turnaround_times(fact_bed_utilization(spark, data_dir))


def readmissions_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day readmission rate by diagnosis category and by whether the diagnosis was revised."""
    return history.readmissions_by_diagnosis(fact_admissions(spark, data_dir), dim_diagnoses(spark, data_dir))


def dim_patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each patient's demographics to a new table and return it."""
    lake = new_work_lake(spark, "history")
    lake.overwrite(history.dim_patient_history(_admissions(spark, data_dir)), "dim_patient_history")
    return lake.read("dim_patient_history")


# Dashboard reads ---------------------------------------------------------------


def bed_utilization_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bed utilization, newest day first, fullest ward first."""
    return reports.bed_utilization_report(kpi_bed_utilization(spark, data_dir))


def er_wait_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emergency stay statistics, newest day first."""
    return reports.er_wait_report(kpi_er_wait_times(spark, data_dir))


def readmission_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission risk, newest day first, highest rate first."""
    return reports.readmission_report(kpi_readmission_risk(spark, data_dir))


def latest_bed_kpi_rows(spark: SparkSession, data_dir: str, n: int = reports.DEFAULT_LATEST_ROWS) -> DataFrame:
    """The ``n`` newest bed utilization rows."""
    return reports.latest_kpi_rows(kpi_bed_utilization(spark, data_dir), n)


def latest_er_kpi_rows(spark: SparkSession, data_dir: str, n: int = reports.DEFAULT_LATEST_ROWS) -> DataFrame:
    """The ``n`` newest emergency stay rows."""
    return reports.latest_kpi_rows(kpi_er_wait_times(spark, data_dir), n)


def latest_readmission_kpi_rows(
    spark: SparkSession, data_dir: str, n: int = reports.DEFAULT_LATEST_ROWS
) -> DataFrame:
    """The ``n`` newest readmission rows."""
    return reports.latest_kpi_rows(kpi_readmission_risk(spark, data_dir), n)


# Landing-table checks ------------------------------------------------------------


def _landing(spark, data_dir) -> dict[str, DataFrame]:
    return refresh.landing_tables(_source(spark, data_dir))


def bronze_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing table: rows, ids, repeats, identical rows and unusable event times."""
    return quality.bronze_quality_summary(_landing(spark, data_dir))


def conflicting_event_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events landed more than once whose copies differ in message text."""
    return quality.conflicting_event_copies(_landing(spark, data_dir))


def diagnosis_category_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis events whose stated category is not the code up to its dot."""
    return quality.diagnosis_category_mismatches(_diagnoses(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing table and event day: rows, rows over a day late, longest delay."""
    return quality.late_arrival_profile(_landing(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows of the bus messages and the three landing tables."""
    names = (MESSAGES_TABLE, ADMISSIONS.table, BED_EVENTS.table, DIAGNOSES.table)
    return _source(spark, data_dir).row_counts(names)


# Bus messages ----------------------------------------------------------------------


def route_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bus message with the feed its topic names, or NULL."""
    return msg.route_by_topic(_messages(spark, data_dir))


def decode_admission_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted admission messages as landing rows."""
    return msg.decode_messages(_messages(spark, data_dir), ADMISSIONS)


def decode_bed_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted bed status messages as landing rows."""
    return msg.decode_messages(_messages(spark, data_dir), BED_EVENTS)


def decode_diagnosis_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted diagnosis messages as landing rows."""
    return msg.decode_messages(_messages(spark, data_dir), DIAGNOSES)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejects of all pending messages to a quarantine table and return it."""
    rejects = msg.rejected_messages(_messages(spark, data_dir))
    lake = new_work_lake(spark, "quarantine")
    lake.overwrite(rejects, REJECTS_TABLE)
    return lake.read(REJECTS_TABLE)


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every landed row as a bus message, write them to a message folder, return them."""
    out = msg.publish_events(_landing(spark, data_dir))
    lake = new_work_lake(spark, "published")
    msg.write_messages(out, lake.path("messages"))
    return lake.read("messages")


# Table-writing jobs -----------------------------------------------------------------


def build_silver_tables(spark: SparkSession, data_dir: str, as_of: str | None = REFRESH_TIME) -> DataFrame:
    """Overwrite the five cleaned tables in a new folder; return their stored row counts."""
    return refresh.build_silver_tables(_landing(spark, data_dir), new_work_lake(spark, "silver"), as_of)


def build_gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the three KPI tables in a new folder; return their stored row counts."""
    return refresh.build_gold_tables(
        fact_admissions(spark, data_dir), fact_bed_utilization(spark, data_dir), new_work_lake(spark, "gold")
    )


def refresh_tables(
    spark: SparkSession,
    data_dir: str,
    as_of: str | None = REFRESH_TIME,
    database: str | None = None,
    target_root: str | None = None,
) -> DataFrame:
    """Daily refresh of the eight tables into ``target_root`` (default: a new folder).

    With ``database``, the tables are also named in the catalog. Later runs of
    ``merge_landed_since`` continue from the same ``target_root``.
    """
    lake = Lake(spark, target_root) if target_root else new_work_lake(spark, "refresh")
    counts = refresh.refresh_tables(_landing(spark, data_dir), lake, as_of)
    if database:
        lake.register(database, refresh.TABLE_COLUMNS)
    return counts


def merge_landed_since(
    spark: SparkSession,
    data_dir: str,
    target_root: str,
    since: str,
    batch_id: int,
    as_of: str | None = REFRESH_TIME,
) -> DataFrame:
    """Fold rows landed at or after ``since`` into the maintained tables at ``target_root``.

    The load-time filter reaches the Parquet scan, so only recent files are
    read. ``batch_id`` and ``since`` name this run; rerunning it gives the same tables.
    Returns the stored row counts of the eight tables.
    """
    landing = _landing(spark, data_dir)
    cut = F.lit(since).cast("timestamp")
    new = {t: rows.where(F.col("loaded_at") >= cut) for t, rows in landing.items()}
    lake = Lake(spark, target_root)
    incremental.merge_landed(lake, new, incremental.run_batch("merge", batch_id, since), as_of)
    return lake.row_counts(refresh.SILVER_TABLES + refresh.GOLD_TABLES)


def _stream_path(data_dir: str, table: str) -> str:
    """A pattern that matches one table alone. Streams take a single file only by a pattern, and a folder either way."""
    return f"{data_dir}/[{table[0]}]{table[1:]}.parquet"


def _land_pending(
    spark: SparkSession, data_dir: str, lake: Lake, not_before: str | None = None, landed_at: str | None = None
) -> DataFrame:
    _source(spark, data_dir)
    stream = ingest.read_message_stream(spark, _stream_path(data_dir, MESSAGES_TABLE), options=BATCH_SIZE)
    return ingest.stream_to_bronze(stream, lake, f"{lake.root}/_checkpoints/landing", not_before=not_before, landed_at=landed_at)


def _after_history(history: dict[str, DataFrame]) -> str | None:
    """One microsecond after the latest load time in the landed history, as UTC text."""
    latest = None
    for rows in history.values():
        part = rows.select("loaded_at")
        latest = part if latest is None else latest.unionByName(part)
    after = F.max("loaded_at") + F.expr("INTERVAL 1 MICROSECOND")
    return latest.agg(F.date_format(after, "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]


def stream_to_bronze(spark: SparkSession, data_dir: str, target_root: str | None = None) -> DataFrame:
    """Land every pending bus message into the landing tables and the quarantine at ``target_root``.

    Another run with the same target lands only what has come since; without a target the tables are new.
    """
    return _land_pending(spark, data_dir, Lake(spark, target_root) if target_root else new_work_lake(spark, "landing"))


def stream_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the landing stream to completion and return its quarantine table."""
    lake = new_work_lake(spark, "landing")
    _land_pending(spark, data_dir, lake)
    return lake.read(REJECTS_TABLE).select(*REJECT_SCHEMA.fieldNames())


def drain_and_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: str | None = REFRESH_TIME,
    target_root: str | None = None,
    bus_dir: str | None = None,
    landed_at: str | None = None,
) -> DataFrame:
    """Land all pending messages after the landed history, then run the daily refresh.

    The landed history stays where it is: the landing tables the refresh reads
    are the history plus the newly landed rows, unioned without a copy. Returns
    twelve stored row counts: three landing tables and the quarantine after
    landing, then the eight refreshed tables. With ``target_root``, the next run
    continues there and lands only new messages. The messages are read from
    ``bus_dir`` if they lie apart from the history; ``landed_at`` is the load time of
    new rows, by default that of the run.
    """
    history = _landing(spark, data_dir)
    lake = Lake(spark, target_root) if target_root else new_work_lake(spark, "drain")
    not_before = None if landed_at else _after_history(history)
    _land_pending(spark, bus_dir or data_dir, lake, not_before, landed_at)
    landing = {
        f.table: history[f.table].unionByName(refresh.landing_table(lake, f)) for f in FEEDS
    }
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in list(landing.items())
        + [(REJECTS_TABLE, lake.read(REJECTS_TABLE))]
    ]
    refreshed = refresh.refresh_tables(landing, lake, as_of)
    out = counts[0]
    for c in counts[1:] + [refreshed]:
        out = out.unionByName(c)
    return out


def set_up_named_tables(
    spark: SparkSession,
    data_dir: str,
    database: str = "hospital",
    target_root: str | None = None,
    as_of: str | None = REFRESH_TIME,
    landed_at: str | None = None,
) -> DataFrame:
    """First run on a new site: land all messages, build every table, and name them in ``database``.

    Returns each table's columns and rows as found by name. The database keeps where its
    tables are, ``target_root`` or else a new folder, so another run keeps the tables and
    lands only new messages.
    """
    if not spark.catalog.databaseExists(database):
        root = target_root or new_work_lake(spark, "named").root
        spark.sql(f"CREATE DATABASE `{database}` LOCATION '{root}'")
    lake = Lake(spark, spark.catalog.getDatabase(database).locationUri)
    _land_pending(spark, data_dir, lake, landed_at=landed_at)
    refresh.refresh_tables(refresh.landing_tables(lake), lake, as_of)
    tables = {f.table: ingest.TARGET_COLUMNS[f.table] for f in FEEDS} | refresh.TABLE_COLUMNS
    lake.register(database, tables)
    found = []
    for name in tables:
        rows = spark.table(f"`{database}`.`{name}`")
        columns = F.array(*[F.lit(c) for c in rows.columns])
        found.append(rows.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), columns.alias("column_names"), "row_count"))
    return reduce(DataFrame.unionByName, found)


def land_backlog_by_name(spark: SparkSession, data_dir: str, database: str, limit: int, progress: str) -> DataFrame:
    """Append the pending messages to the named landing tables of ``database``, at most ``limit`` at a time.

    Other programs may write the tables too. Returns per table the rows before, those landed by this
    run, and the messages of its largest batch. The next run with the same ``progress`` folder continues.
    """
    use_utc(spark)
    before = named.row_counts(spark, database)
    landed = named.land_by_name(spark, _stream_path(data_dir, MESSAGES_TABLE), database, limit, progress)
    counts = [(table, before[table], rows, landed.largest_batch) for table, rows in landed.rows.items()]
    return spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_landed bigint, largest_batch bigint")


def recover_lost_messages(spark: SparkSession, data_dir: str, target_root: str, landed_at: str | None = None) -> DataFrame:
    """Read all bus messages again and land exactly those that the landing tables at ``target_root`` lack."""
    lake = Lake(spark, target_root)
    return ingest.recover_lost(_messages(spark, data_dir), lake, incremental.run_batch("recover", uuid.uuid4().hex), landed_at)


def compact_landing_tables(spark: SparkSession, target_root: str) -> DataFrame:
    """Merge the small files of the landing tables at ``target_root``, while landing and reading go on.

    Returns per table_name the row_count stored afterwards and the data files that hold the table before and after.
    """
    use_utc(spark)
    lake, found = Lake(spark, target_root), []
    for feed in FEEDS:
        before, after = compaction.compact(lake, feed)
        found.append((feed.table, refresh.landing_table(lake, feed).count(), before, after))
    return spark.createDataFrame(found, "table_name string, row_count bigint, files_before bigint, files_after bigint")


def run_daily_workflow(
    spark: SparkSession, files: dict[str, str], target_root: str, as_of: str | None = REFRESH_TIME, landed_at: str | None = None
) -> DataFrame:
    """Publish the event files of all feeds, land the messages, refresh every table and list broken files.

    ``files`` maps a feed's name to the path or pattern of its new files. Nothing of a broken file is
    published; table ``broken_files`` names it. Returns the stored rows of the landing tables, the
    quarantine, the eight refreshed tables and ``broken_files``.
    """
    use_utc(spark)
    lake = Lake(spark, target_root)
    messages, broken = [], []
    for name, path in files.items():
        feed = feed_named(name)
        broken.append(event_files.broken_files(spark, path, feed).select(F.lit(name).alias("feed"), "*"))
    lake.overwrite(reduce(DataFrame.unionByName, broken), BROKEN_FILES_TABLE)
    for name, path in files.items():
        feed = feed_named(name)
        events = event_files.whole_event_files(spark, path, feed, lake.read(BROKEN_FILES_TABLE))
        envelope = {"partition": F.lit(0), "timestamp": F.current_timestamp()}
        messages.append(msg.encode_messages(events, feed, keep=("offset",)).withColumns(envelope).select(*MESSAGE_SCHEMA.fieldNames()))
    msg.write_messages(reduce(DataFrame.unionByName, messages), lake.path(MESSAGES_TABLE))
    _land_pending(spark, target_root, lake, landed_at=landed_at)
    refreshed = refresh.refresh_tables(refresh.landing_tables(lake), lake, as_of)
    return lake.row_counts((*ingest.INGEST_TARGETS, BROKEN_FILES_TABLE)).unionByName(refreshed)


def reprocess_landed_messages(spark: SparkSession, data_dir: str, target_root: str | None = None) -> DataFrame:
    """Decode the kept text of every landed row again, and write repaired landing tables.

    The tables in ``data_dir`` stay as they are. Returns per table the rows, those with a
    changed event column, and those whose text can't be decoded, which keep their columns.
    """
    lake = Lake(spark, target_root) if target_root else new_work_lake(spark, "repaired")
    counts = []
    for feed in FEEDS:
        seen = Observation()
        rows = msg.redecoded(refresh.landing_table(_source(spark, data_dir), feed), feed).observe(
            seen,
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if("is_changed").alias("changed_rows"),
            F.count_if(~F.col("is_decodable")).alias("undecodable_rows"),
        )
        lake.overwrite(rows.drop("is_changed", "is_decodable"), feed.table)
        counts.append((feed.table, *(seen.get[c] for c in ("total_rows", "changed_rows", "undecodable_rows"))))
    return spark.createDataFrame(counts, "table_name string, total_rows bigint, changed_rows bigint, undecodable_rows bigint")


def publish_event_files(
    spark: SparkSession,
    files: dict[str, str],
    sink: str,
    fmt: str = "parquet",
    options: dict | None = None,
    topics: dict[str, str] | None = None,
) -> None:
    """Send each object of the event files as a keyed message to ``sink``, after what is there.

    ``files`` maps a feed's name to the path or pattern of its files, ``topics`` to its topic
    where that isn't the usual one.
    """
    use_utc(spark)
    sent = [msg.encode_messages(event_files.read_event_files(spark, path, feed), feed, (topics or {}).get(feed)) for feed, path in files.items()]
    msg.write_messages(reduce(DataFrame.unionByName, sent), sink, fmt, options)


# Streamed tables ----------------------------------------------------------------------


def _maintain(spark: SparkSession, data_dir: str, table: str, as_of=None) -> DataFrame:
    """Keep ``table`` current from its landing table read as a stream; return it when caught up."""
    _source(spark, data_dir)
    lake = new_work_lake(spark, f"stream-{table}")
    feed = maintained.SOURCES[table]
    rows = maintained.read_landing_stream(spark, _stream_path(data_dir, feed.table), feed, BATCH_SIZE)
    return maintained.maintain_until_caught_up(rows, lake, table, f"{lake.root}/_checkpoints/{table}", as_of)


def stream_fact_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep an admission fact table current from the landing table read as a stream."""
    return _maintain(spark, data_dir, "fact_admissions")


def stream_fact_bed_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a bed event fact table current from the landing table read as a stream."""
    return _maintain(spark, data_dir, "fact_bed_utilization")


def stream_dim_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the patient dimension current from the landing table read as a stream."""
    return _maintain(spark, data_dir, "dim_patients")


def stream_dim_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the diagnosis dimension current from the landing table read as a stream."""
    return _maintain(spark, data_dir, "dim_diagnoses")


def stream_dim_physicians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep physician activity current from the landing table read as a stream."""
    return _maintain(spark, data_dir, "dim_physicians")


def stream_bed_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each bed's last reported ward, status and patient current from the landing table read as a stream."""
    return _maintain(spark, data_dir, "bed_board")


def stream_kpi_bed_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep bed utilization current from the landing table read as a stream."""
    return _maintain(spark, data_dir, "kpi_bed_utilization")


def stream_kpi_er_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep emergency stay statistics current from the landing table read as a stream."""
    return _maintain(spark, data_dir, "kpi_er_wait_times")


def stream_kpi_readmission_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep readmission risk current from the landing table read as a stream."""
    return _maintain(spark, data_dir, "kpi_readmission_risk")
