"""Hand-made cases for the cleaned and KPI tables.

All rows below are made up for the tests: patients P1-P3, physicians D1-D2 and
beds B1-B2 are invented and stand for no real person or hospital.
"""

from __future__ import annotations

import datetime as dt

import pytest

from wardstream.plans import gold, silver
from wardstream.sources.feeds import ADMISSIONS, BED_EVENTS, DIAGNOSES

T0 = dt.datetime(2025, 6, 1)

# event_id, patient_id, ward, physician_id, insurance_type, admit_timestamp, discharge_ts
ADMITTED = [
    ("e1", "P1", "Emergency", "D1", "Private", "2024-01-01T00:00:00", "2024-01-02T00:00:00"),
    ("e2", "P1", "ICU", "D2", "Medicare", "2024-02-01T00:00:00", "2024-02-05T00:00:00"),
    ("e3", "P1", "ICU", "D2", "Medicaid", "2024-03-06T00:00:01", None),
    ("e4", "P2", "Emergency", "D1", "Private", "2024-01-01T06:00:00", "2024-01-03T06:00:00"),
    ("e5", "P2", "ICU", "D2", "Private", "2024-01-02T06:00:00", "2024-01-04T06:00:00"),
    ("e6", "P3", "Emergency", "D1", "Self-pay", "2024-01-01T12:00:00", None),
    ("e7", "P3", "ICU", "D2", "Self-pay", "2024-01-02T12:00:00", "2024-01-02T18:00:00"),
    ("e8", "P3", "Emergency", "D1", "Private", None, None),
    # A later copy of e1: not a fact, yet a dimension row.
    ("e1", "P1", "ICU", "D1", "Private", "2024-01-01T00:00:00", "2024-01-02T00:00:00"),
]


@pytest.fixture(scope="module")
def admissions(spark):
    rows = []
    for i, (eid, pid, ward, doc, ins, admit, dis) in enumerate(ADMITTED):
        rows.append(
            (eid, pid, "Name " + pid, 40, "F", ward, admit, dis, "I21.0", doc, ins,
             f'{{"event_id": "{eid}", "n": {i}}}', T0 + dt.timedelta(seconds=i), i)
        )
    return spark.createDataFrame(rows, ADMISSIONS.landing_schema())


def test_facts_keep_the_first_loaded_copy(admissions):
    facts = {r.event_id: r for r in silver.fact_admissions(admissions).collect()}
    assert len(facts) == 8
    assert facts["e1"].ward == "Emergency"
    assert facts["e1"].length_of_stay_hours == 24.0
    assert facts["e8"].admit_ts is None and facts["e8"].is_er_admission is True


def test_patient_dimension_takes_the_newest_admission(admissions):
    dim = {r.patient_id: r for r in silver.dim_patients(admissions, "2026-04-01 06:00:00").collect()}
    assert {p: r.insurance_type for p, r in dim.items()} == {
        "P1": "Medicaid", "P2": "Private", "P3": "Self-pay",
    }
    assert dim["P1"].updated_at == dt.datetime(2026, 4, 1, 6, 0)


def test_physician_dimension_counts_repeats_as_seen(admissions):
    rows = sorted(tuple(r) for r in silver.dim_physicians(admissions).collect())
    assert rows == [
        ("D1", 3, 2, "2024-01-01T00:00:00", "2024-01-01T12:00:00"),
        ("D2", 3, 1, "2024-01-02T06:00:00", "2024-03-06T00:00:01"),
    ]


def test_er_wait_times(admissions):
    rows = [tuple(r) for r in gold.kpi_er_wait_times(silver.fact_admissions(admissions)).collect()]
    assert rows == [(dt.date(2024, 1, 1), 3, 36.0, 24.0, 48.0, 1)]


def test_readmission_risk(admissions):
    rows = sorted(tuple(r) for r in gold.kpi_readmission_risk(silver.fact_admissions(admissions)).collect())
    assert rows == [
        (dt.date(2024, 1, 1), "Emergency", 3, 0, 0.0),
        (dt.date(2024, 1, 2), "ICU", 2, 1, 50.0),
        (dt.date(2024, 2, 1), "ICU", 1, 1, 100.0),
        (dt.date(2024, 3, 6), "ICU", 1, 0, 0.0),
    ]


def test_readmission_flags_at_the_edges(admissions):
    flags = {r.event_id: r for r in gold.flag_readmissions(silver.fact_admissions(admissions)).collect()}
    assert flags["e2"].days_since_last_discharge == pytest.approx(30.0)
    assert flags["e2"].is_30day_readmission is True
    assert flags["e3"].is_30day_readmission is False  # 30 days and one second
    assert flags["e5"].days_since_last_discharge < 0 and flags["e5"].is_30day_readmission is True
    assert flags["e7"].prev_discharge_ts is None and flags["e7"].is_30day_readmission is False
    assert "e8" not in flags


def test_range_filter_never_changes_a_flag(admissions):
    facts = silver.fact_admissions(admissions)
    rows = [tuple(r) for r in gold.readmission_risk_for_range(facts, "2024-02-01", "2024-02-29").collect()]
    assert rows == [(dt.date(2024, 2, 1), "ICU", 1, 1, 100.0)]


def _diagnoses(spark, codes):
    rows = []
    for i, (pid, code) in enumerate(codes):
        rows.append(
            (f"d{i}", pid, code, "desc", None if code is None else code.split(".")[0],
             f"2024-01-0{1 + i}T00:00:00", "{}", T0, i)
        )
    return spark.createDataFrame(rows, DIAGNOSES.landing_schema())


def test_diagnosis_dimension_keeps_first_and_latest(spark):
    df = _diagnoses(
        spark,
        [("Q1", "I21.0"), ("Q1", "J18.9"),
         ("Q2", "I21.0"), ("Q2", "J18.9"), ("Q2", "I21.0"),
         ("Q3", "E11.9"),
         ("Q4", None), ("Q4", "E11.9")],
    )
    dim = {r.patient_id: r for r in silver.dim_diagnoses(df).collect()}
    got = {p: (r.original_diagnosis_code, r.current_diagnosis_code, r.diagnosis_was_revised) for p, r in dim.items()}
    assert got == {
        "Q1": ("I21.0", "J18.9", True),
        "Q2": ("I21.0", "I21.0", False),
        "Q3": ("E11.9", "E11.9", False),
        "Q4": (None, "E11.9", None),
    }


def test_diagnosis_dimension_groups_null_patients(spark):
    df = _diagnoses(spark, [(None, "A10.0"), (None, "B20.1")])
    rows = [tuple(r) for r in silver.dim_diagnoses(df).select(
        "patient_id", "original_diagnosis_code", "current_diagnosis_code").collect()]
    assert rows == [(None, "A10.0", "B20.1")]


def test_bed_utilization_counts_events_not_beds(spark):
    events = [("B1", "OCCUPIED")] * 3 + [("B1", "AVAILABLE"), ("B2", "CLEANING")] + [("B2", "AVAILABLE")] * 2
    rows = [
        (f"b{i}", bed, "ICU", status, None, f"2024-01-01T0{i}:00:00.000000", "{}", T0, i)
        for i, (bed, status) in enumerate(events)
    ]
    df = spark.createDataFrame(rows, BED_EVENTS.landing_schema())
    kpi = [tuple(r) for r in gold.kpi_bed_utilization(silver.fact_bed_utilization(df)).collect()]
    assert kpi == [(dt.date(2024, 1, 1), "ICU", 2, 3, 42.9, 2)]


def test_event_time_parsing_is_strict(spark):
    from wardstream.functions.columns import parse_event_time

    texts = ["2025-10-01T10:00:00", "2025-10-01 10:00:00.123456", "None", "soon", "",
             "31/12/2025 10:00", "2025-13-40T25:61:00", "2025-10-01T10:00:00Z", "2025-10-01"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    assert got[0] == dt.datetime(2025, 10, 1, 10, 0)
    assert got[1] == dt.datetime(2025, 10, 1, 10, 0, 0, 123456)
    assert got[2:] == [None] * 7


def test_range_report_filters_wards_after_the_look_back(admissions):
    facts = silver.fact_admissions(admissions)
    rows = [tuple(r) for r in gold.readmission_risk_for_range(facts, "2024-01-01", "2024-12-31", wards=["ICU"]).collect()]
    assert sorted(rows) == [
        (dt.date(2024, 1, 2), "ICU", 2, 1, 50.0),
        (dt.date(2024, 2, 1), "ICU", 1, 1, 100.0),
        (dt.date(2024, 3, 6), "ICU", 1, 0, 0.0),
    ]
