"""Landing tables keep every row exactly once while their small files are merged."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from wardstream import jobs
from wardstream.plans import compaction
from wardstream.plans.refresh import landing_table
from wardstream.sources.feeds import ADMISSIONS
from wardstream.sources.lake import Lake
from wardstream.streaming import ingest


def land(lake, rows, batch):
    rows.coalesce(1).write.mode("overwrite").parquet(f"{lake.path(ADMISSIONS.table)}/{ingest.LANDED_BATCH}={batch}")


@pytest.fixture
def site(spark, sf_small, tmp_path):
    """A lake with six batches, and the rows of each; the last two hold the same ones, some with NULLs."""
    lake = Lake(spark, str(tmp_path))
    rows = landing_table(Lake(spark, sf_small), ADMISSIONS)
    parts = [rows.where(F.crc32("raw_json") % 5 == k) for k in range(5)]
    parts.append(parts[4])
    for k, part in enumerate(parts):
        land(lake, part, k + 1)
    return lake, parts


def held(df):
    return Counter(map(tuple, df.collect()))


def test_rows_stay_and_a_second_run_changes_nothing(spark, site):
    lake, parts = site
    earlier = landing_table(lake, ADMISSIONS)
    want = held(earlier)
    assert compaction.compact(lake, ADMISSIONS) == (6, 1)
    assert held(landing_table(lake, ADMISSIONS)) == held(earlier) == want
    assert compaction.compact(lake, ADMISSIONS) == (1, 1)
    # A batch repeated after a failure lands nothing twice; a new one is appended and merged in turn.
    land(lake, parts[2], 3)
    assert held(landing_table(lake, ADMISSIONS)) == want
    land(lake, parts[0], 7)
    want += held(parts[0])
    assert held(landing_table(lake, ADMISSIONS)) == want
    assert compaction.compact(lake, ADMISSIONS) == (2, 1)
    assert held(landing_table(lake, ADMISSIONS)) == want


def test_a_run_that_breaks_off_leaves_the_table_as_it_was(site, monkeypatch):
    lake, parts = site
    want, finished, calls = held(landing_table(lake, ADMISSIONS)), compaction._finished, []

    def landed_again(*args):
        if calls:
            land(lake, parts[1], 2)
        calls.append(1)
        return finished(*args)

    monkeypatch.setattr(compaction, "_finished", landed_again)
    with pytest.raises(RuntimeError, match="landed again"):
        compaction.compact(lake, ADMISSIONS)
    monkeypatch.undo()
    assert held(landing_table(lake, ADMISSIONS)) == want
    assert compaction.compact(lake, ADMISSIONS) == (6, 1)
    assert held(landing_table(lake, ADMISSIONS)) == want


def test_unfinished_batches_wait_and_large_files_stay(site):
    lake, _ = site
    want = held(landing_table(lake, ADMISSIONS))
    assert compaction.compact(lake, ADMISSIONS, file_bytes=1) == (6, 6)
    finished = compaction._finished(lake, ADMISSIONS)
    assert finished.keys() == set("123456")
    folder = f"{lake.path(ADMISSIONS.table)}/{ingest.LANDED_BATCH}=8"
    # As a write leaves it that broke off before its end.
    landing_table(lake, ADMISSIONS).limit(3).coalesce(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder)
    assert compaction.compact(lake, ADMISSIONS) == (7, 2)
    assert sum(held(landing_table(lake, ADMISSIONS)).values()) == sum(want.values()) + 3


def test_a_landing_stream_continues_after_compaction(spark, sf_small, tmp_path):
    jobs.stream_to_bronze(spark, sf_small, str(tmp_path))
    lake = Lake(spark, str(tmp_path))
    want = held(landing_table(lake, ADMISSIONS))
    for _ in range(2):
        found = {r["table_name"]: r for r in jobs.compact_landing_tables(spark, str(tmp_path)).collect()}
        assert found[ADMISSIONS.table]["row_count"] == sum(want.values()) and found[ADMISSIONS.table]["files_after"] == 1
        jobs.stream_to_bronze(spark, sf_small, str(tmp_path))
        assert held(landing_table(lake, ADMISSIONS)) == want
