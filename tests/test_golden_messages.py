"""Hand-made bus messages through landing and into facts.

Every message below is made up for the test; names and ids are invented.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from wardstream.plans import silver
from wardstream.sources import messages as msg
from wardstream.sources.feeds import ADMISSIONS, MESSAGE_SCHEMA

T0 = dt.datetime(2026, 3, 1, 12, 0)


def _admission(**fields):
    base = {
        "event_id": "e1", "patient_id": "PT000000001", "patient_name": "Ada Test", "age": 40,
        "gender": "F", "ward": "ICU", "admit_timestamp": "2026-02-01T10:00:00",
        "discharge_ts": "2026-02-02T10:00:00", "diagnosis_code": "K47.2", "physician_id": "DR00001",
        "insurance_type": "Private",
    }
    base.update(fields)
    return {k: v for k, v in base.items() if v is not ...}


def _frame(spark, rows):
    data = []
    for i, (topic, value) in enumerate(rows):
        raw = value if isinstance(value, (bytes, type(None))) else json.dumps(value, ensure_ascii=False).encode("utf-8")
        data.append((topic, None, bytearray(raw) if raw is not None else None, 0, i, T0))
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


def test_defaults_types_and_text(spark):
    rows = [
        ("hospital.admissions", _admission(event_id="a1", patient_name=..., age=...)),
        ("hospital.admissions", _admission(event_id="a2", patient_name=None, age=None)),
        ("hospital.admissions", _admission(event_id="a3", discharge_ts=...)),
        ("hospital.admissions", _admission(event_id="a4", age="41")),
        ("hospital.admissions", _admission(event_id="a5", patient_name='Zoë "Q" O\'Brien \\ Łucja')),
        ("hospital.admissions", _admission(event_id="a6", note="extra", tags=[1, 2])),
        ("hospital.admissions", _admission(event_id="a7", admit_timestamp="soon")),
    ]
    landed = {r.event_id: r for r in msg.decode_messages(_frame(spark, rows), ADMISSIONS).collect()}
    assert (landed["a1"].patient_name, landed["a1"].age) == ("", 0)
    assert (landed["a2"].patient_name, landed["a2"].age) == ("", 0)
    assert landed["a3"].discharge_ts is None
    assert landed["a4"].age == 41
    assert landed["a5"].patient_name == 'Zoë "Q" O\'Brien \\ Łucja'
    assert json.loads(landed["a5"].raw_json)["patient_name"] == landed["a5"].patient_name
    assert "note" in landed["a6"].raw_json and "note" not in landed["a6"].asDict()
    assert landed["a7"].admit_timestamp == "soon"
    facts = {r.event_id: r for r in silver.fact_admissions(msg.decode_messages(_frame(spark, rows), ADMISSIONS)).collect()}
    assert facts["a7"].admit_ts is None and facts["a1"].admit_ts == dt.datetime(2026, 2, 1, 10)


def test_two_copies_in_one_batch_keep_the_lower_offset(spark):
    rows = [
        ("hospital.admissions", _admission(event_id="c1", insurance_type="Medicare")),
        ("hospital.admissions", _admission(event_id="c1", insurance_type="Repeat")),
    ]
    landed = msg.decode_messages(_frame(spark, rows), ADMISSIONS, loaded_at=F.lit(T0))
    facts = silver.fact_admissions(landed).collect()
    assert len(facts) == 1 and facts[0].insurance_type == "Medicare"


def test_rejects_carry_their_reason_and_the_rest_lands(spark):
    rows = [
        ("hospital.pharmacy_orders", _admission(event_id="r1")),
        ("hospital.admissions", None),
        ("hospital.admissions", b""),
        ("hospital.admissions", b"{oops"),
        ("hospital.admissions", b"[1]"),
        ("hospital.admissions", b"null"),
        ("hospital.admissions", _admission(event_id="r7", age="x")),
        ("hospital.admissions", b'{"event_id": "caf\xe9"}'),
        ("hospital.admissions", _admission(event_id="ok")),
    ]
    frame = _frame(spark, rows)
    reasons = {r.offset: r.reason for r in msg.rejected_messages(frame).collect()}
    assert reasons == {
        0: "unknown_topic", 1: "empty", 2: "empty", 3: "malformed", 4: "malformed",
        5: "malformed", 6: "malformed", 7: "malformed",
    }
    assert [r.event_id for r in msg.decode_messages(frame, ADMISSIONS).collect()] == ["ok"]
    value = msg.rejected_messages(frame).where("offset = 7").first()["value"]
    assert bytes(value) == b'{"event_id": "caf\xe9"}'
