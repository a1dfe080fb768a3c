"""Streaming landing and maintained tables: stream equals batch, restarts lose and repeat nothing."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from wardstream import jobs
from wardstream.plans import incremental
from wardstream.sources import messages as msg
from wardstream.sources.feeds import ADMISSIONS, DIAGNOSES, FEEDS, MESSAGE_SCHEMA, REJECTS_TABLE
from wardstream.sources.lake import Lake
from wardstream.streaming import ingest, maintained


def _split_into_files(df, folder: str, parts: int, order: str) -> None:
    """Write ``df`` as ``parts`` files, each a later range of ``order`` than the one before."""
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order)))
    for p in range(1, parts + 1):
        part = ranked.where(F.col("__part") == p).drop("__part")
        if "__pos" in part.columns:
            part = part.drop("__pos")
        part.coalesce(1).write.parquet(f"{folder}/part{p}")


def test_landing_stream_resumes_without_loss_or_repeats(spark, sf_small, scratch):
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{sf_small}/feed_messages.parquet")
    source = f"{scratch}/bus"
    _split_into_files(messages, source, 3, "offset")
    lake = Lake(spark, f"{scratch}/lake")
    checkpoint = f"{scratch}/checkpoint"
    opts = {"recursiveFileLookup": "true", "maxFilesPerTrigger": "1"}

    # First run sees only the first two files; the second run, after a restart, the third too.
    first = ingest.read_message_stream(spark, f"{source}/part[12]", options=opts)
    ingest.stream_to_bronze(first, lake, checkpoint).collect()
    again = ingest.read_message_stream(spark, f"{source}/part[12]", options=opts)
    ingest.stream_to_bronze(again, lake, checkpoint).collect()
    everything = ingest.read_message_stream(spark, f"{source}/part[123]", options=opts)
    counts = {r.target_table: r.rows_appended for r in ingest.stream_to_bronze(everything, lake, checkpoint).collect()}

    classified = msg.classify(messages)
    for f in FEEDS:
        expected = msg.landing_rows(classified, f).drop("loaded_at")
        landed = lake.read(f.table).select(*f.landing_schema().fieldNames()).drop("loaded_at")
        assert counts[f.table] == expected.count()
        assert landed.exceptAll(expected).count() == 0 and expected.exceptAll(landed).count() == 0
    assert counts[REJECTS_TABLE] == msg.rejected_rows(classified).count()


def test_replayed_micro_batch_lands_once(spark, sf_small, scratch):
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{sf_small}/feed_messages.parquet")
    lake = Lake(spark, f"{scratch}/lake")
    ingest.create_landing_tables(lake)
    ingest.land_batch(messages, 0, lake)
    ingest.land_batch(messages, 0, lake)  # the same batch after a failure before its commit
    landed = lake.read(ADMISSIONS.table).where(F.col(ingest.LANDED_BATCH) == 0).count()
    assert landed == msg.decode_messages(messages, ADMISSIONS).count()


def _maintain_in_batches(spark, data_dir, scratch, table, parts=4, order="source_offset"):
    feed = maintained.SOURCES[table]
    rows = spark.read.parquet(f"{data_dir}/{feed.table}.parquet").select(*feed.landing_schema().fieldNames())
    if order == "file":
        rows = rows.withColumn("__pos", F.monotonically_increasing_id())
        order = "__pos"
    source = f"{scratch}/{table}-source"
    _split_into_files(rows.drop("__pos") if order != "__pos" else rows, source, parts, order)
    lake = Lake(spark, f"{scratch}/{table}-lake")
    checkpoint = f"{scratch}/{table}-checkpoint"
    opts = {"recursiveFileLookup": "true", "maxFilesPerTrigger": "1"}
    half = maintained.read_landing_stream(spark, f"{source}/part[12]", feed, opts)
    maintained.maintain_until_caught_up(half, lake, table, checkpoint)
    rest = maintained.read_landing_stream(spark, f"{source}/part*", feed, opts)
    return maintained.maintain_until_caught_up(rest, lake, table, checkpoint)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streamed_readmission_kpi_equals_batch(spark, sf_medium, scratch):
    got = _maintain_in_batches(spark, sf_medium, scratch, "kpi_readmission_risk")
    _same(got, jobs.kpi_readmission_risk(spark, sf_medium))


def test_streamed_dimensions_equal_batch(spark, sf_small, scratch):
    _same(_maintain_in_batches(spark, sf_small, scratch, "dim_diagnoses"), jobs.dim_diagnoses(spark, sf_small))
    _same(_maintain_in_batches(spark, sf_small, scratch, "dim_physicians"), jobs.dim_physicians(spark, sf_small))
    patients = _maintain_in_batches(spark, sf_small, scratch, "dim_patients").drop("updated_at")
    _same(patients, jobs.dim_patients(spark, sf_small).drop("updated_at"))


def test_streamed_bed_kpi_equals_batch(spark, sf_small, scratch):
    _same(_maintain_in_batches(spark, sf_small, scratch, "kpi_bed_utilization"), jobs.kpi_bed_utilization(spark, sf_small))


def test_merges_are_idempotent(spark, sf_small, scratch):
    rows = spark.read.parquet(f"{sf_small}/{ADMISSIONS.table}.parquet")
    diagnoses = spark.read.parquet(f"{sf_small}/{DIAGNOSES.table}.parquet")
    lake = Lake(spark, f"{scratch}/lake")
    for _ in range(2):
        incremental.merge_facts(lake, "fact_admissions", rows, 5)
        incremental.merge_dim_physicians(lake, rows, 5)
        incremental.merge_dim_diagnoses(lake, diagnoses)
    _same(incremental.read_facts(lake, "fact_admissions"), jobs.fact_admissions(spark, sf_small))
    _same(incremental.read_dim_physicians(lake), jobs.dim_physicians(spark, sf_small))
    _same(incremental.read_dim_diagnoses(lake), jobs.dim_diagnoses(spark, sf_small))


def test_refresh_twice_gives_the_same_tables(spark, sf_small):
    first = {r.table_name: r.row_count for r in jobs.refresh_tables(spark, sf_small).collect()}
    second = {r.table_name: r.row_count for r in jobs.refresh_tables(spark, sf_small).collect()}
    assert first == second and len(first) == 8


def test_drain_lands_then_refreshes(spark, sf_small):
    counts = {r.table_name: r.row_count for r in jobs.drain_and_refresh(spark, sf_small).collect()}
    assert len(counts) == 12
    landed = spark.read.parquet(f"{sf_small}/{ADMISSIONS.table}.parquet").count()
    decoded = jobs.decode_admission_messages(spark, sf_small).count()
    assert counts[ADMISSIONS.table] == landed + decoded
    assert counts[REJECTS_TABLE] == jobs.rejected_messages(spark, sf_small).count()


def test_landing_tables_are_named_in_the_catalog(spark, scratch):
    lake = Lake(spark, f"{scratch}/lake")
    ingest.create_landing_tables(lake, database="hospital_test")
    for table in ingest.INGEST_TARGETS:
        assert spark.catalog.tableExists(f"hospital_test.{table}")
    assert spark.table(f"hospital_test.{ADMISSIONS.table}").count() == 0
    ingest.create_landing_tables(lake, database="hospital_test")  # a second call changes nothing


def test_copies_out_of_load_order_still_keep_the_first_loaded(spark, scratch):
    """The odd tables store rows out of load order; fed in that order, batches
    bring later-loaded copies before earlier ones."""
    import os

    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    _same(_maintain_in_batches(spark, odd, scratch, "fact_admissions", order="file"), jobs.fact_admissions(spark, odd))
    _same(
        _maintain_in_batches(spark, odd, scratch, "kpi_readmission_risk", order="file"),
        jobs.kpi_readmission_risk(spark, odd),
    )
    _same(
        _maintain_in_batches(spark, odd, scratch, "kpi_bed_utilization", order="file"),
        jobs.kpi_bed_utilization(spark, odd),
    )


def test_refreshed_tables_are_named_in_the_catalog(spark, sf_small):
    counts = {r.table_name: r.row_count for r in jobs.refresh_tables(spark, sf_small, database="hospital_refresh").collect()}
    for name, n in counts.items():
        assert spark.table(f"hospital_refresh.{name}").count() == n, name


def test_a_landed_batch_is_not_held_in_memory(spark, sf_small, tmp_path, monkeypatch):
    messages = spark.read.parquet(f"{sf_small}/feed_messages.parquet")
    kept = []
    monkeypatch.setattr(type(messages), "persist", lambda df, *level: kept.append(df) or df)
    lake = Lake(spark, str(tmp_path))
    ingest.land_batch(messages, 1, lake)
    assert sum(r.row_count for r in lake.row_counts(ingest.INGEST_TARGETS).collect()) == messages.count()
    assert not kept
