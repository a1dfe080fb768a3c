"""Landing of bus messages, checked against a plain-Python reading of every message."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from wardstream import jobs
from wardstream.sources import messages as msg
from wardstream.sources.feeds import FEEDS, MESSAGE_SCHEMA, topic_map

TOPICS = topic_map()
FEED_BY_NAME = {f.name: f for f in FEEDS}


def classify_py(topic, value):
    """Reason a message is rejected, or None, by the documented rules."""
    if topic not in TOPICS:
        return "unknown_topic"
    if value is None or len(value) == 0:
        return "empty"
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    age = obj.get("age")
    if age is not None:
        ok = (isinstance(age, int) and not isinstance(age, bool)) or (
            isinstance(age, str) and re.fullmatch(r"[+-]?[0-9]+", age) is not None
        )
        if not ok or not (-(2**31) <= int(age) < 2**31):
            return "malformed"
    return None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v)


def expected_rows(data_dir):
    table = pq.read_table(f"{data_dir}/feed_messages.parquet").to_pylist()
    landed = {f.name: [] for f in FEEDS}
    rejected = []
    for m in table:
        reason = classify_py(m["topic"], m["value"])
        if reason:
            rejected.append((m["topic"], m["partition"], m["offset"], reason, m["value"]))
            continue
        feed = FEED_BY_NAME[TOPICS[m["topic"]]]
        text = bytes(m["value"]).decode("utf-8")
        obj = json.loads(text)
        row = []
        for name in feed.event_fields:
            v = obj.get(name)
            if name in feed.int_fields and v is not None:
                v = int(v)
            if v is None and name in feed.defaults:
                v = feed.defaults[name]
            row.append(v if name in feed.int_fields else _text(v))
        landed[feed.name].append(tuple(row) + (text, m["offset"]))
    return landed, rejected


@pytest.fixture(scope="module")
def expected(sf_medium):
    return expected_rows(sf_medium)


@pytest.mark.parametrize(
    "job,feed",
    [
        ("decode_admission_messages", "admissions"),
        ("decode_bed_event_messages", "bed_events"),
        ("decode_diagnosis_messages", "diagnoses"),
    ],
)
def test_decode_matches_python(spark, sf_medium, expected, job, feed):
    df = getattr(jobs, job)(spark, sf_medium)
    got = df.drop("loaded_at").collect()
    assert_same(got, (None, expected[0][feed]), label=job)
    assert df.where(F.col("loaded_at").isNull()).count() == 0


def test_rejects_match_python(spark, sf_medium, expected):
    got = jobs.rejected_messages(spark, sf_medium).collect()
    assert_same(got, (None, expected[1]), label="rejected_messages")


def test_every_message_lands_once_or_is_rejected(spark, sf_medium, expected):
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{sf_medium}/feed_messages.parquet")
    classified = msg.classify(messages)
    landed = sum(msg.landing_rows(classified, f).count() for f in FEEDS)
    rejected = msg.rejected_rows(classified).count()
    assert landed + rejected == messages.count()


def test_route_by_topic_keeps_every_message(spark, sf_medium):
    routed = jobs.route_by_topic(spark, sf_medium)
    assert routed.count() == spark.read.parquet(f"{sf_medium}/feed_messages.parquet").count()
    assert routed.where(F.col("feed").isNull()).count() == routed.where(
        ~F.col("topic").isin(list(TOPICS))
    ).count()


def test_publish_then_decode_gives_back_the_rows(spark, sf_small):
    """Encoding landed rows as messages and decoding them returns the event columns."""
    published = jobs.publish_events(spark, sf_small)
    framed = published.select(
        "topic", "key", "value",
        F.lit(0).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    assert msg.rejected_messages(framed).count() == 0
    for f in FEEDS:
        decoded = msg.decode_messages(framed, f).select(*f.event_fields)
        original = spark.read.parquet(f"{sf_small}/{f.table}.parquet").select(*f.event_fields)
        assert decoded.exceptAll(original).count() == 0, f.name
        assert original.exceptAll(decoded).count() == 0, f.name


def test_published_keys_follow_the_feed(spark, sf_small):
    published = jobs.publish_events(spark, sf_small)
    adm = published.where(F.col("topic") == "hospital.admissions")
    row = adm.where(F.col("key").isNotNull()).first()
    body = json.loads(bytes(row["value"]).decode("utf-8"))
    assert bytes(row["key"]).decode("utf-8") == body["patient_id"]
    assert set(body) == set(FEED_BY_NAME["admissions"].event_fields)
