"""Tables found by name, landed rows decoded again, and event files sent as messages."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from wardstream import jobs
from wardstream.plans.refresh import TABLE_COLUMNS
from wardstream.sources.feeds import ADMISSIONS, FEEDS
from wardstream.sources.lake import Lake


def test_named_tables_hold_their_columns_and_a_second_run_changes_nothing(spark, sf_small, tmp_path):
    runs = [
        {r.table_name: (tuple(r.column_names), r.row_count) for r in jobs.set_up_named_tables(spark, sf_small, "ward_setup", root).collect()}
        for root in (str(tmp_path), None)
    ]
    assert runs[0] == runs[1] and len(runs[0]) == 11
    for name, columns in TABLE_COLUMNS.items():
        assert runs[0][name][0] == tuple(columns) and runs[0][name][1] > 0
    assert runs[0][ADMISSIONS.table][1] == jobs.decode_admission_messages(spark, sf_small).count()
    spark.sql("DROP DATABASE ward_setup CASCADE")


def test_landed_rows_are_repaired_once(spark, tmp_path):
    # Made up for the test: a missing ward stored as text, text that is no object, and a sound row.
    texts = [('{"event_id":"a","age":4}', "None", 4), ("no object", "ICU", 5), ('{"event_id":"c","ward":"ICU","age":6}', "ICU", 6)]
    for feed in FEEDS:
        rows = spark.createDataFrame(texts, "raw_json string, ward string, age int") if feed is ADMISSIONS else spark.createDataFrame([], "raw_json string")
        event_id = F.get_json_object("raw_json", "$.event_id")
        given = {"event_id": event_id, "patient_name": F.lit("")} | {c: F.col(c) for c in rows.columns}
        cols = [given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in feed.landing_schema()]
        rows.select(*cols).write.parquet(f"{tmp_path}/old/{feed.table}.parquet")
    first = {r.table_name: tuple(r)[1:] for r in jobs.reprocess_landed_messages(spark, f"{tmp_path}/old", f"{tmp_path}/new").collect()}
    assert first == {"bronze_admissions": (3, 1, 1), "bronze_bed_events": (0, 0, 0), "bronze_diagnoses": (0, 0, 0)}
    repaired = Lake(spark, f"{tmp_path}/new").read("bronze_admissions")
    assert repaired.columns == ADMISSIONS.landing_schema().fieldNames()
    assert sorted((r.age, r.ward) for r in repaired.collect()) == [(4, None), (5, "ICU"), (6, "ICU")]
    again = jobs.reprocess_landed_messages(spark, f"{tmp_path}/new", f"{tmp_path}/newer").collect()
    assert [r.changed_rows for r in again] == [0, 0, 0]


def test_event_files_are_sent_after_what_is_there(spark, tmp_path):
    # Made up for the test.
    event = dict.fromkeys(ADMISSIONS.event_fields) | {"event_id": "a", "patient_id": "p", "patient_name": " Zoë ", "age": 4}
    (tmp_path / "a.json").write_text(json.dumps([event, event]))
    for times in (1, 2):
        jobs.publish_event_files(spark, {"admissions": f"{tmp_path}/a.json"}, f"{tmp_path}/bus", topics={"admissions": "here"})
        sent = spark.read.parquet(f"{tmp_path}/bus").collect()
        assert len(sent) == 2 * times
    assert (sent[0].topic, bytes(sent[0].key), json.loads(bytes(sent[0].value))) == ("here", b"p", event)
