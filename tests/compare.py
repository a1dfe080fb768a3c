"""Result comparison: Spark rows against DuckDB rows, as multisets or in order."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ("feed_messages", "bronze_admissions", "bronze_bed_events", "bronze_diagnoses")


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(data_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return norm(v.item())
    return v


def _key(row):
    return tuple((x is None, repr(type(x).__name__) if x is not None else "", repr(x)) for x in row)


def normalized(rows, ordered: bool):
    out = [tuple(norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=_key)


def assert_same(spark_rows, duck, ordered: bool = False, label: str = ""):
    expected_cols, expected = duck
    got = normalized([tuple(r) for r in spark_rows], ordered)
    want = normalized(expected, ordered)
    assert len(got) == len(want), f"{label}: {len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"{label}: row {i} differs\n got  {g}\n want {w}"
