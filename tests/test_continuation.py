"""Tables of many files, new checkpoints, repeated runs and text after a message's object."""

import shutil

import pytest
from pyspark.sql import functions as F

from wardstream import jobs
from wardstream.functions.columns import parse_event_time
from wardstream.sources.feeds import FEEDS
from wardstream.sources.lake import Lake
from wardstream.sources.messages import classify


@pytest.fixture
def in_folders(spark, sf_small, tmp_path):
    """The small tables, with the messages and landed admissions as folders of several files."""
    for table in ["feed_messages", *(f.table for f in FEEDS)]:
        spark.read.parquet(f"{sf_small}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    return str(tmp_path)


def _counts(df):
    return {r[0]: r[1] for r in df.collect()}


def test_tables_of_many_files_stream_whole(spark, sf_small, in_folders):
    assert _counts(jobs.stream_to_bronze(spark, in_folders)) == _counts(jobs.stream_to_bronze(spark, sf_small))
    streamed = jobs.stream_fact_admissions(spark, in_folders)
    batch = jobs.fact_admissions(spark, sf_small)
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch.select(streamed.columns)).count() == 0


def test_runs_continue_and_a_new_checkpoint_adds(spark, sf_small, tmp_path):
    target = str(tmp_path / "tables")
    first = _counts(jobs.stream_to_bronze(spark, sf_small, target))
    assert _counts(jobs.stream_to_bronze(spark, sf_small, target)) == first
    shutil.move(f"{target}/_checkpoints", str(tmp_path / "old"))
    assert _counts(jobs.stream_to_bronze(spark, sf_small, target)) == {k: 2 * v for k, v in first.items()}


def test_merges_with_one_id_keep_all_rows(spark, sf_small, tmp_path):
    target = str(tmp_path / "tables")
    before = _counts(jobs.refresh_tables(spark, sf_small, target_root=target))
    for since in ("2026-03-01 00:00:00", "2026-02-01 00:00:00"):
        assert _counts(jobs.merge_landed_since(spark, sf_small, target, since, 0)) == before


def test_landed_rows_answer_by_name(spark, sf_small, tmp_path):
    lake = Lake(spark, str(tmp_path / "tables"))
    counts = _counts(jobs.stream_to_bronze(spark, sf_small, lake.root))
    lake.register("landed_by_name", {"bronze_admissions": ["event_id", "loaded_at"]})
    assert spark.table("landed_by_name.bronze_admissions").columns == ["event_id", "loaded_at"]
    assert spark.table("landed_by_name.bronze_admissions").count() == counts["bronze_admissions"] > 0
    spark.sql("DROP DATABASE landed_by_name CASCADE")


@pytest.mark.parametrize(("value", "lands"), [
    # made up for the test: whole objects, and objects with something after them
    ('{"event_id":"a"}', True), (' {"event_id":"a"} \n', True), ('{"event_id":"a"} junk', False),
    ('{"event_id":"a"}{"event_id":"b"}', False), ('{"event_id":"a"},{"event_id":"b"}', False),
    ('{"event_id":"a"}]', False), ('{"event_id":"a"}],[{"event_id":"b"}', False), ("[1]", False), ("null", False),
    ('{"event_id":"a","age":"41"}', True), ('{"event_id":"a","age":"41\\n"}', False), ("{}", True)])
def test_only_a_single_object_lands(spark, value, lands):
    row = spark.createDataFrame([("hospital.admissions", bytearray(value.encode()))], "topic string, value binary")
    assert (classify(row).first()["reason"] is None) == lands


def test_each_message_is_parsed_once(spark, sf_small, capsys):
    jobs.decode_admission_messages(spark, sf_small).explain()
    assert capsys.readouterr().out.count("from_json") == 1


def test_a_line_break_after_a_time_is_no_time(spark):
    assert spark.range(1).select(parse_event_time(F.lit("2026-01-01T00:00:00\n"))).first()[0] is None
