"""KPI (gold) tables computed from the fact tables.

The KPI tables promise no row order; dashboards sort on reading
(``wardstream.plans.reports``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstream.functions.columns import (
    SECONDS_PER_HOUR,
    elapsed_days,
    flag_to_int,
    percent,
    report_date,
    round_one_decimal,
)
from wardstream.operators.keyed import first_per_key
from wardstream.operators.sequence import previous_value

AVAILABLE = "AVAILABLE"
LONG_STAY_HOURS = 24
READMISSION_DAYS = 30
# Rank accuracy of the percentile sketch: exact below 5,000 values per day, and
# within n/10,000 ranks above.
PERCENTILE_ACCURACY = 10000

KPI_BED_COLUMNS = (
    "report_date", "ward", "total_beds", "occupied_count", "utilization_pct", "available_beds",
)
KPI_ER_COLUMNS = (
    "report_date", "er_admission_count", "avg_los_hours", "median_los_hours", "p90_los_hours",
    "long_stays_over_24h",
)
KPI_READMISSION_COLUMNS = (
    "report_date", "ward", "total_admissions", "readmissions_30day", "readmission_rate_pct",
)
# Stored schemas of the KPI tables, in their documented column order.
GOLD_SCHEMAS = {
    "kpi_bed_utilization": T.StructType(
        [
            T.StructField("report_date", T.DateType()),
            T.StructField("ward", T.StringType()),
            T.StructField("total_beds", T.LongType()),
            T.StructField("occupied_count", T.LongType()),
            T.StructField("utilization_pct", T.DoubleType()),
            T.StructField("available_beds", T.LongType()),
        ]
    ),
    "kpi_er_wait_times": T.StructType(
        [
            T.StructField("report_date", T.DateType()),
            T.StructField("er_admission_count", T.LongType()),
            T.StructField("avg_los_hours", T.DoubleType()),
            T.StructField("median_los_hours", T.DoubleType()),
            T.StructField("p90_los_hours", T.DoubleType()),
            T.StructField("long_stays_over_24h", T.LongType()),
        ]
    ),
    "kpi_readmission_risk": T.StructType(
        [
            T.StructField("report_date", T.DateType()),
            T.StructField("ward", T.StringType()),
            T.StructField("total_admissions", T.LongType()),
            T.StructField("readmissions_30day", T.LongType()),
            T.StructField("readmission_rate_pct", T.DoubleType()),
        ]
    ),
}
GOLD_COLUMNS = {
    "kpi_bed_utilization": KPI_BED_COLUMNS,
    "kpi_er_wait_times": KPI_ER_COLUMNS,
    "kpi_readmission_risk": KPI_READMISSION_COLUMNS,
}

FLAG_COLUMNS = (
    "event_id", "patient_id", "ward", "admit_ts", "discharge_ts", "prev_discharge_ts",
    "days_since_last_discharge", "is_30day_readmission",
)


def kpi_bed_utilization(bed_facts: DataFrame) -> DataFrame:
    """Per day and ward: beds seen, occupied events and their share, beds seen available.

    ``utilization_pct`` is occupied *events* over events with a bed id, so it is
    a share of events, not of beds, and ``occupied_count`` can exceed
    ``total_beds``. ``available_beds`` counts beds with any ``AVAILABLE`` event
    that day. NULL day or ward forms its own group.

    Rows are first reduced to one per (day, ward, bed) with a map-side partial
    aggregate, so the distinct counts need no row expansion and a hot bed is
    combined before the shuffle.
    """
    per_bed = (
        bed_facts.withColumn("report_date", report_date("event_ts"))
        .groupBy("report_date", "ward", "bed_id")
        .agg(
            F.sum("is_occupied").alias("occupied"),
            F.count("bed_id").alias("events_with_bed"),
            F.max(F.col("status") == F.lit(AVAILABLE)).alias("seen_available"),
        )
    )
    occupied = F.sum("occupied")
    return per_bed.groupBy("report_date", "ward").agg(
        F.count("bed_id").alias("total_beds"),
        occupied.alias("occupied_count"),
        percent(occupied, F.sum("events_with_bed")).alias("utilization_pct"),
        F.count_if(F.col("seen_available") & F.col("bed_id").isNotNull()).alias("available_beds"),
    )


def kpi_er_wait_times(admission_facts: DataFrame, long_stay_hours: float = LONG_STAY_HOURS) -> DataFrame:
    """Per admission day, emergency stays only: count, mean, median, p90 and long stays.

    Open stays count as admissions but not in the statistics. Percentiles pick
    an actual value of rank ceil(q·n) (no interpolation) from a mergeable
    sketch, so a day holding most of the rows is combined map-side.
    """
    er = admission_facts.where(F.col("is_er_admission") & F.col("admit_ts").isNotNull())
    los = F.col("length_of_stay_hours")
    pct = F.percentile_approx(los, [0.5, 0.9], PERCENTILE_ACCURACY)
    agg = er.groupBy(report_date("admit_ts").alias("report_date")).agg(
        F.count(F.lit(1)).alias("er_admission_count"),
        round_one_decimal(F.avg(los)).alias("avg_los_hours"),
        pct.alias("__pct"),
        F.count_if(los > F.lit(long_stay_hours)).alias("long_stays_over_24h"),
    )
    return agg.select(
        "report_date", "er_admission_count", "avg_los_hours",
        round_one_decimal(F.col("__pct")[0]).alias("median_los_hours"),
        round_one_decimal(F.col("__pct")[1]).alias("p90_los_hours"),
        "long_stays_over_24h",
    )


def flag_readmissions(
    admission_facts: DataFrame,
    days: float = READMISSION_DAYS,
    bucket_seconds: int = SECONDS_PER_HOUR,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Per dated admission: previous discharge of the same patient and the 30-day flag.

    Admissions of a patient (NULL is one patient) are ordered by admission time,
    then event id with NULL first. The gap is whole-second admission minus
    previous discharge in days, unrounded, with no lower bound, so overlapping
    stays count. The flag is never NULL: no previous discharge means false.

    The look-back runs per patient and per ``bucket_seconds`` of admission time
    (see ``previous_value``), so a patient with a large share of all admissions
    is spread over many tasks. ``keep`` names further fact columns to return.
    """
    dated = admission_facts.where(F.col("admit_ts").isNotNull())
    bucket = F.floor(F.unix_timestamp("admit_ts") / F.lit(bucket_seconds))
    with_prev = previous_value(
        dated, "patient_id", ["admit_ts", "event_id"], "discharge_ts", "prev_discharge_ts", bucket
    )
    gap = elapsed_days("prev_discharge_ts", "admit_ts")
    return with_prev.select(
        "event_id", "patient_id", "ward", "admit_ts", "discharge_ts", "prev_discharge_ts",
        gap.alias("days_since_last_discharge"),
        (F.col("prev_discharge_ts").isNotNull() & (gap <= F.lit(float(days)))).alias(
            "is_30day_readmission"
        ),
        *keep,
    )


def readmission_counts(flags: DataFrame) -> DataFrame:
    """Per admission day and ward: admissions, readmissions and rate in percent."""
    readmitted = F.sum(flag_to_int("is_30day_readmission"))
    return flags.groupBy(report_date("admit_ts").alias("report_date"), "ward").agg(
        F.count(F.lit(1)).alias("total_admissions"),
        readmitted.alias("readmissions_30day"),
        percent(readmitted, F.count(F.lit(1))).alias("readmission_rate_pct"),
    )


def kpi_readmission_risk(admission_facts: DataFrame, days: float = READMISSION_DAYS) -> DataFrame:
    """Per admission day and ward: admissions, 30-day readmissions and their rate.

    A readmission counts on the new admission's day and ward.
    """
    return readmission_counts(flag_readmissions(admission_facts, days))


def readmission_risk_for_range(
    admission_facts: DataFrame,
    first_day: dt.date | str,
    last_day: dt.date | str,
    wards: Sequence[str] | None = None,
    days: float = READMISSION_DAYS,
) -> DataFrame:
    """Readmission KPI rows for days in [first_day, last_day], optionally some wards.

    Flags look back over all earlier admissions; the range and ward filters
    apply only after the look-back, so filtering never changes a flag. An
    admission in the range looks back only to the admission right before it,
    so the history before the range is cut to each patient's latest admission
    (a per-patient top-1, limited before its shuffle), and admissions after the
    range are dropped: the look-back then runs over the range alone.
    """
    first = F.lit(str(first_day)).cast("date")
    last = F.lit(str(last_day)).cast("date")
    dated = admission_facts.where(F.col("admit_ts").isNotNull())
    day = report_date("admit_ts")
    in_range = dated.where((day >= first) & (day <= last))
    before = first_per_key(
        dated.where(day < first),
        ["patient_id"],
        [F.col("admit_ts").desc(), F.col("event_id").desc_nulls_last()],
    )
    kpi = readmission_counts(flag_readmissions(in_range.unionByName(before), days))
    kpi = kpi.where((F.col("report_date") >= first) & (F.col("report_date") <= last))
    if wards is not None:
        kpi = kpi.where(F.col("ward").isin(list(wards)))
    return kpi
