"""Landing into tables found by name, messages lost and found again, and event files that break off."""

import json

import pytest
from pyspark.sql import functions as F

from wardstream import jobs
from wardstream.operators.keyed import missing_rows
from wardstream.sources.feeds import ADMISSIONS, FEEDS
from wardstream.sources.lake import Lake
from wardstream.sources.messages import decode_messages
from wardstream.streaming import named


@pytest.fixture
def database(spark, tmp_path):
    spark.sql(f"CREATE DATABASE backlog_test LOCATION '{tmp_path}/tables'")
    yield "backlog_test"
    spark.sql("DROP DATABASE backlog_test CASCADE")


def test_missing_rows_are_those_beyond_the_ones_there(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (None, "b"), (2, None), (3, "c")], "k int, v string")
    there = spark.createDataFrame([(1, "a"), (None, "b"), (4, "d")], "k int, v string")
    assert sorted(missing_rows(rows, there, ["k", "v"]).collect(), key=str) == sorted([(1, "a"), (1, "a"), (2, None), (3, "c")], key=str)


def test_a_backlog_lands_in_bounded_batches_beside_other_writers(spark, sf_small, database, tmp_path, monkeypatch):
    given = spark.read.parquet(f"{sf_small}/bronze_admissions.parquet").limit(50)
    given.write.saveAsTable(f"{database}.bronze_admissions")
    accepted = {f.table: decode_messages(spark.read.parquet(f"{sf_small}/feed_messages.parquet"), f).count() for f in FEEDS}

    # The first run fails in its second batch or later, between two tables if the batch has rows for several.
    append, appended = named.landing_rows, []

    def failing(classified, feed, stamp):
        appended.append(feed)
        rows = append(classified, feed, stamp)
        broken = F.when(F.col("source_offset") >= 0, F.raise_error(F.lit("made to fail for the test")).cast("string"))
        return rows.withColumn("raw_json", broken) if len(appended) > 4 else rows

    monkeypatch.setattr(named, "landing_rows", failing)
    with pytest.raises(Exception, match="made to fail"):
        jobs.land_backlog_by_name(spark, sf_small, database, 100, f"{tmp_path}/progress")
    monkeypatch.undo()
    for again in (False, True):
        found = {r.table_name: r for r in jobs.land_backlog_by_name(spark, sf_small, database, 100, f"{tmp_path}/progress").collect()}
        for table, n in accepted.items():
            assert spark.table(f"{database}.{table}").count() == n + 50 * (table == ADMISSIONS.table)
        assert all(r.largest_batch <= 100 for r in found.values())
        assert any(r.rows_landed for r in found.values()) != again


@pytest.mark.parametrize("limit", [1, 7, 100, 2577, 25763, 257639, 20_000_003])
def test_many_tasks_share_a_batch_of_any_size(limit):
    files, messages = named.batch_files(limit)
    assert 0.99 * limit < files * messages <= limit
    assert files >= min(limit, 16) and messages <= 25_000


def test_broken_files_are_named_and_nothing_of_them_is_used(spark, tmp_path):
    # Made up for the test: two whole files, one that breaks off, one that is no JSON, and an empty list.
    events = [dict.fromkeys(ADMISSIONS.event_fields) | {"event_id": f"e{k}", "patient_id": "p", "age": k, "ward": "ICU"} for k in range(30)]
    (tmp_path / "files").mkdir()
    texts = {"b": json.dumps(events[:10]), "a": json.dumps(events[10:15], indent=1), "cut": json.dumps(events[15:])[:900], "no": "not json", "none": "[]"}
    for name, text in texts.items():
        (tmp_path / "files" / f"{name}.json").write_text(text)
    counts = {r.table_name: r.row_count for r in jobs.run_daily_workflow(
        spark, {"admissions": f"{tmp_path}/files/*.json"}, f"{tmp_path}/site", landed_at="2026-05-01 06:00:00").collect()}
    assert (counts["bronze_admissions"], counts["broken_files"], counts["fact_admissions"], counts["bronze_bed_events"]) == (15, 2, 15, 0)
    lake = Lake(spark, f"{tmp_path}/site")
    assert {r.file_path.rsplit("/")[-1] for r in lake.read("broken_files").collect()} == {"cut.json", "no.json"}
    landed = lake.read("bronze_admissions").orderBy("source_offset").select("event_id").collect()
    assert [r.event_id for r in landed] == [f"e{k}" for k in (*range(10, 15), *range(10))]


def test_lost_messages_are_recovered_once(spark, sf_small, tmp_path):
    site = Lake(spark, str(tmp_path))
    messages = spark.read.parquet(f"{sf_small}/feed_messages.parquet")
    for f in FEEDS:
        decode_messages(messages.where("offset % 3 != 0"), f).write.parquet(f"{site.path(f.table)}/landed_batch=0")
    first, second = (jobs.recover_lost_messages(spark, sf_small, site.root).collect() for _ in range(2))
    for f, a, b in zip(FEEDS, first, second, strict=True):
        assert a.row_count == a.accepted_messages == b.row_count == decode_messages(messages, f).count()
        assert a.recovered_rows == decode_messages(messages.where("offset % 3 = 0"), f).count() > 0 == b.recovered_rows
