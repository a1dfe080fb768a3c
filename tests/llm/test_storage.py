"""Intermediate tables leave no shuffle files behind."""

import time

from pyspark.sql import functions as F

from wardstream.llm.storage import SHUFFLE_CLEANUP, stored


def shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {f for f in files.split("\n") if "/shuffle_" in f}


def test_shuffle_files_go_once_the_table_is_stored(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP, None)
    counted = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    kept = stored(counted)
    for _ in range(50):
        if not shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
    assert kept.count() == 10
