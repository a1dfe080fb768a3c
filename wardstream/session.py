"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Event times are written without a zone and mean UTC; parsing them and taking
    their calendar day both follow the session zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


# Target bytes per task for scans and shuffle partitions: large enough to keep
# task overhead small, small enough to sort and aggregate in executor memory.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Shuffle partitions for a job reading ``input_bytes``.

    Sized so the widest shuffle (every landing row, as in de-duplication) gets
    about ``target_bytes`` per partition; adaptive execution then merges the
    small partitions of narrower shuffles.
    """
    return max(8, -(-int(input_bytes) // target_bytes))


def build_session(
    app_name: str = "wardstream",
    master: str | None = None,
    input_bytes: int | None = None,
    **conf: str,
) -> SparkSession:
    """A session with the settings the jobs expect: UTC, adaptive execution, skew joins.

    ``input_bytes`` (the size of the landing tables) sizes the shuffle
    partitions; without it Spark's default is kept.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.ui.enabled": "false",
    }
    if input_bytes is not None:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions_for(input_bytes))
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
