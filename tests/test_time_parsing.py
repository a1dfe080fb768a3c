"""Strict event-time parsing against a plain-Python reading of the same rule."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wardstream.functions.columns import parse_event_time

SHAPE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?")


def parse_py(text):
    if text is None or SHAPE.fullmatch(text) is None:
        return None
    base, _, frac = text.replace("T", " ").partition(".")
    try:
        t = dt.datetime.strptime(base, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return t.replace(microsecond=int(frac.ljust(6, "0"))) if frac else t


def _two(lo, hi):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


near_times = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, tail: f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{tail}",
    st.integers(1000, 2999).map(str),
    _two(0, 13),
    _two(0, 32),
    st.sampled_from(["T", " ", "t", "_"]),
    _two(0, 25),
    _two(0, 61),
    _two(0, 61),
    st.one_of(st.just(""), st.text("0123456789", min_size=0, max_size=8).map(lambda d: "." + d)),
    st.sampled_from(["", "", "", "Z", " ", "+01:00"]),
)
texts = st.one_of(near_times, st.text(max_size=30), st.sampled_from(["None", "", "soon", "TBD", "31/12/2025 10:00"]))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=50, max_size=200))
def test_parse_matches_plain_python(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r[0] for r in df.select(parse_event_time("t")).collect()]
    assert got == [parse_py(t) for t in batch]
