"""Tables keep their last complete version when a write fails, and the repeated run gives a full rebuild."""

import pytest
from pyspark.sql import functions as F

from wardstream import jobs
from wardstream.plans import incremental
from wardstream.sources.feeds import ADMISSIONS, BED_EVENTS
from wardstream.sources.lake import Lake


def boom():
    return F.raise_error(F.lit("made to fail for the test"))


def ids(df):
    return sorted(r[0] for r in df.collect())


def test_a_failed_overwrite_leaves_the_version_before(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    for n in (3, 5, 7):
        lake.overwrite(spark.range(n), "t")
        before = lake.read("t")
        with pytest.raises(Exception, match="made to fail"):
            lake.overwrite(spark.range(100).withColumn("id", F.when(F.col("id") < 90, F.col("id")).otherwise(boom().cast("long"))), "t")
        assert ids(lake.read("t")) == ids(before) == list(range(n))


def test_a_table_may_be_rewritten_from_itself_and_is_named_by_its_current_version(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.overwrite(spark.range(2), "t")
    lake.register("versions_test", {"t": ["id"]})
    for n in (3, 4):
        lake.overwrite(lake.read("t").union(spark.range(n - 1, n)), "t")
        assert ids(lake.read("t")) == ids(spark.table("versions_test.t")) == list(range(n))
    spark.sql("DROP DATABASE versions_test CASCADE")


@pytest.mark.parametrize(("kpi", "feed", "full"), [
    ("kpi_bed_utilization", BED_EVENTS, jobs.kpi_bed_utilization), ("kpi_er_wait_times", ADMISSIONS, jobs.kpi_er_wait_times)])
def test_a_replay_after_a_failed_write_equals_a_full_rebuild(spark, sf_small, tmp_path, monkeypatch, kpi, feed, full):
    lake = Lake(spark, str(tmp_path))
    rows = spark.read.parquet(f"{sf_small}/{feed.table}.parquet")
    cut = F.lit("2026-02-01 00:00:00").cast("timestamp")
    incremental.merge_and_refresh_kpi(lake, kpi, rows.where(F.col("loaded_at") < cut), 1)
    before = lake.read(kpi).count()
    overwrite = Lake.overwrite

    def broken(self, df, name, partition_by=()):
        # Some rows are written before the failure.
        overwrite(self, df.withColumn("ok", F.when(F.rand(1) < 0.7, F.lit(1)).otherwise(boom().cast("int"))), name, partition_by)

    monkeypatch.setattr(Lake, "overwrite", broken)
    with pytest.raises(Exception, match="made to fail"):
        incremental.merge_and_refresh_kpi(lake, kpi, rows.where(F.col("loaded_at") >= cut), 2)
    monkeypatch.undo()
    assert lake.read(kpi).count() == before
    incremental.merge_and_refresh_kpi(lake, kpi, rows.where(F.col("loaded_at") >= cut), 2)
    got, want = incremental.read_kpi(lake, kpi), full(spark, sf_small)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
