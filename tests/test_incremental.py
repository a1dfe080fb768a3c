"""A prior build plus one merge of later-landed rows equals the full rebuild, table by table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wardstream import jobs
from wardstream.plans import incremental, silver
from wardstream.plans.refresh import landing_tables, refresh_tables
from wardstream.sources.lake import Lake

CUT = "2026-03-01 00:00:00"
RUN = "2026-04-01 06:00:00"


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_after_cut_equals_full_rebuild(spark, sf_medium):
    landing = landing_tables(Lake(spark, sf_medium))
    cut = F.lit(CUT).cast("timestamp")
    lake = jobs.new_work_lake(spark, "merge-test")
    refresh_tables({t: r.where(F.col("loaded_at") < cut) for t, r in landing.items()}, lake, CUT)
    jobs.merge_landed_since(spark, sf_medium, lake.root, CUT, 1, RUN)

    _same(incremental.read_facts(lake, "fact_admissions"), jobs.fact_admissions(spark, sf_medium))
    _same(incremental.read_facts(lake, "fact_bed_utilization"), jobs.fact_bed_utilization(spark, sf_medium))
    _same(incremental.read_dim_diagnoses(lake), jobs.dim_diagnoses(spark, sf_medium))
    _same(incremental.read_dim_physicians(lake), jobs.dim_physicians(spark, sf_medium))
    for name in ("kpi_bed_utilization", "kpi_er_wait_times", "kpi_readmission_risk"):
        _same(incremental.read_kpi(lake, name), getattr(jobs, name)(spark, sf_medium))

    # Patients: values as over all rows; the run time only where something changed.
    merged = incremental.read_dim_patients(lake)
    _same(merged.drop("updated_at"), jobs.dim_patients(spark, sf_medium).drop("updated_at"))
    admissions = landing["bronze_admissions"]
    before = silver.dim_patients(admissions.where(F.col("loaded_at") < cut), CUT)
    attrs = ("patient_name", "age", "gender", "insurance_type")
    prior = {r.patient_id: tuple(r[a] for a in attrs) for r in before.collect()}
    for r in merged.collect():
        same = r.patient_id in prior and prior[r.patient_id] == tuple(r[a] for a in attrs)
        assert r.updated_at == (dt.datetime(2026, 3, 1) if same else dt.datetime(2026, 4, 1, 6)), r.patient_id


def test_a_full_build_picks_copies_once_and_settles_ties(spark, scratch):
    plans = []

    class Watched(Lake):
        def overwrite(self, df, *args):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
            super().overwrite(df, *args)

    # Texts made up for the test: copies of event "tie" differ in their bed, and the lesser text decides.
    rows = [("a", "B1", "x", 1, 5), ("a", "B2", "w", 2, 1), (None, "B3", "x", 1, 1), ("tie", "B4", "z", 1, 1), ("tie", "B5", "y", 1, 1), ("tie", "B6", "a", 1, 2)]
    landing = spark.createDataFrame(rows, "event_id string, bed_id string, raw_json string, hour int, source_offset long").select(
        "event_id", "bed_id", *[F.lit("w").alias(c) for c in ("ward", "status", "patient_id", "event_timestamp")], "raw_json",
        F.make_timestamp(F.lit(2026), F.lit(1), F.lit(1), "hour", F.lit(0), F.lit(0)).alias("loaded_at"), "source_offset")
    lake = Watched(spark, scratch)
    for given, beds in ((landing, {"a": "B1", None: "B3", "tie": "B5"}), (landing.where("event_id = 'a'"), {"a": "B1"})):
        incremental.build_facts(lake, "fact_bed_utilization", given)
        found = incremental.read_facts(lake, "fact_bed_utilization")
        assert sorted(map(str, beds.items())) == sorted(str((r.event_id, r.bed_id)) for r in found.collect())
    assert len(plans) == 2 and not any("Join" in p or "Union" in p for p in plans)


def test_diagnosis_picks_are_joined_without_another_shuffle(spark, sf_small):
    landing = landing_tables(Lake(spark, sf_small))["bronze_diagnoses"]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = incremental._diagnosis_rows(landing, landing)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 2
