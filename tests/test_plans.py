"""Plan properties: Spark built-ins only, partitioned windows, pruned scans; results that
do not depend on row order, partitioning or exact repeats."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from wardstream import jobs
from wardstream.plans import gold, silver

READ_ONLY_JOBS = [
    "fact_admissions", "fact_bed_utilization", "dim_patients", "dim_diagnoses", "dim_physicians",
    "kpi_bed_utilization", "kpi_er_wait_times", "flag_readmissions", "kpi_readmission_risk",
    "readmission_risk_for_range", "bed_utilization_report", "er_wait_report", "readmission_report",
    "latest_bed_kpi_rows", "latest_er_kpi_rows", "latest_readmission_kpi_rows",
    "bronze_quality_summary", "conflicting_event_copies", "diagnosis_category_mismatches",
    "late_arrival_profile", "route_by_topic", "decode_admission_messages",
    "decode_bed_event_messages", "decode_diagnosis_messages", "ward_daily_census",
    "match_beds_to_admissions", "readmissions_by_diagnosis",
]


def physical_plan(df) -> str:
    """The physical plan text that ``explain()`` prints."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_and_no_unpartitioned_window(spark, sf_small, name):
    plan = physical_plan(getattr(jobs, name)(spark, sf_small))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only partial aggregates (one row per task) may meet in one partition.
            assert "partial_" in lines[i + 1], f"{name} moves all rows to one partition"
    for line in lines:
        if line.strip().startswith("+- Window [") or line.strip().startswith("Window ["):
            assert "], [" in line and "], []," not in line, f"{name}: window without partition key"


def test_physician_scan_reads_only_its_columns(spark, sf_small):
    plan = physical_plan(jobs.dim_physicians(spark, sf_small))
    assert "raw_json" not in plan and "patient_name" not in plan


def test_route_reads_no_values(spark, sf_small):
    plan = physical_plan(jobs.route_by_topic(spark, sf_small))
    assert "value" not in plan.split("ReadSchema:")[1].split("\n")[0]


def _kpis(adm, beds):
    facts = silver.fact_admissions(adm)
    return [
        gold.kpi_readmission_risk(facts),
        gold.kpi_er_wait_times(facts),
        gold.kpi_bed_utilization(silver.fact_bed_utilization(beds)),
    ]


def test_row_order_partitions_and_exact_repeats_change_nothing(spark, sf_small):
    adm = spark.read.parquet(f"{sf_small}/bronze_admissions.parquet")
    beds = spark.read.parquet(f"{sf_small}/bronze_bed_events.parquet")
    variants = [
        (adm.repartition(7).orderBy(F.rand(1)), beds.repartition(5).orderBy(F.rand(2))),
        (adm.unionByName(adm), beds.unionByName(beds)),
    ]
    base = _kpis(adm, beds)
    for a, b in variants:
        for want, got in zip(base, _kpis(a, b)):
            assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0
    dims = [silver.dim_patients(adm, "2026-04-01 06:00:00"), silver.dim_physicians(adm)]
    for a, _ in variants:
        for want, got in zip(dims, [silver.dim_patients(a, "2026-04-01 06:00:00"), silver.dim_physicians(a)]):
            assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0


def test_merge_lookup_does_not_shuffle_the_stored_table(spark, sf_small, scratch):
    from wardstream.plans import incremental
    from wardstream.sources.lake import Lake

    rows = spark.read.parquet(f"{sf_small}/bronze_admissions.parquet")
    lake = Lake(spark, f"{scratch}/lake")
    incremental.build_facts(lake, "fact_admissions", rows)
    stored = incremental.read_facts(lake, "fact_admissions")
    plan = physical_plan(incremental.stored_rows_for_keys(stored, rows.limit(10), ["event_id"]))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    stored_side = plan.split("BroadcastHashJoin")[1].split("BroadcastExchange")[0]
    assert "Exchange hashpartitioning" not in stored_side
