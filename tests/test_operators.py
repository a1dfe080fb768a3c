"""Per-key operators against straightforward formulations on skewed random data."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from wardstream.operators.keyed import asc, first_loaded
from wardstream.operators.sequence import previous_value


def _skewed_rows(n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    base = dt.datetime(2025, 10, 1)
    for i in range(n):
        r = rnd.random()
        key = "HOT" if r < 0.35 else (None if r < 0.45 else f"K{rnd.randrange(60)}")
        t = base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 20))
        eid = None if rnd.random() < 0.01 else f"e{i:05d}"
        v = None if rnd.random() < 0.1 else t + dt.timedelta(hours=rnd.randrange(1, 200))
        rows.append((key, t, eid, v))
    return rows


def test_previous_value_equals_plain_lag(spark):
    df = spark.createDataFrame(_skewed_rows(), "k string, t timestamp, id string, v timestamp")
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first(), F.col("id").asc_nulls_first())
    expected = df.withColumn("prev", F.lag("v").over(w))
    for seconds in (600, 3600, 86400 * 3):
        got = previous_value(df, "k", ["t", "id"], "v", "prev", F.floor(F.unix_timestamp("t") / seconds))
        assert got.select(*expected.columns).exceptAll(expected).count() == 0, seconds
        assert expected.exceptAll(got.select(*expected.columns)).count() == 0, seconds


def test_first_loaded_is_order_independent(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(2000):
        eid = "HOT" if i % 3 == 0 else (None if i % 17 == 0 else f"e{rnd.randrange(500)}")
        rows.append((eid, dt.datetime(2026, 1, 1) + dt.timedelta(seconds=rnd.randrange(50)), rnd.randrange(5),
                     f"m{rnd.randrange(3)}", f"x{i % 7}"))
    schema = "event_id string, loaded_at timestamp, source_offset long, raw_json string, other string"
    df = spark.createDataFrame(rows, schema)
    shuffled = spark.createDataFrame(list(reversed(rows)), schema).repartition(7)
    a = first_loaded(df)
    b = first_loaded(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    w = Window.partitionBy("event_id").orderBy(*[asc(c) for c in ("loaded_at", "source_offset", "raw_json", "other")])
    brute = df.withColumn("r", F.row_number().over(w)).where("r = 1").drop("r", "raw_json")
    assert a.exceptAll(brute).count() == 0 and brute.exceptAll(a).count() == 0


def test_top1_is_limited_before_the_shuffle(spark):
    df = spark.createDataFrame(_skewed_rows(200), "k string, t timestamp, id string, v timestamp").withColumnsRenamed(
        {"k": "event_id", "t": "loaded_at"}).withColumn("source_offset", F.lit(1)).withColumn("raw_json", F.lit("{}"))
    from tests.test_plans import physical_plan

    plan = physical_plan(first_loaded(df))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_message_texts_are_shuffled_for_ties_alone(spark, sf_small):
    from tests.test_plans import physical_plan

    plan = physical_plan(first_loaded(spark.read.parquet(f"{sf_small}/bronze_admissions.parquet")))
    picked, again = plan.split("row_number()", 1)
    assert "Exchange hashpartitioning" in picked and "raw_json" not in picked
    # Only events with ties are looked up again.
    assert "LeftSemi" in again


def test_first_loaded_joins_only_texts_that_a_tie_may_need(spark, scratch):
    rows = [(f"e{k}", k % 3, 0, "2026-01-01", f"text {k} {copy}") for k in range(300) for copy in range(2)]
    rows += [("tie", 1, 0, "2026-01-01", "b"), ("tie", 2, 0, "2026-01-01", "a"), (None, 3, 0, "2026-01-01", "d"), (None, 4, 0, "2026-01-01", "c")]
    spark.createDataFrame(rows, "event_id string, n int, source_offset int, loaded_at string, raw_json string").write.parquet(f"{scratch}/rows")
    found = first_loaded(spark.read.parquet(f"{scratch}/rows"))
    kept = {r["event_id"]: r["n"] for r in found.collect()}
    assert kept == {f"e{k}": k % 3 for k in range(300)} | {"tie": 2, None: 4}
    joined = found._jdf.queryExecution().optimizedPlan().toString().split("LeftSemi")[1]
    assert "array_contains(scalar-subquery" in joined
