"""Beds over time: the daily census, the bed board, and the admission behind each occupied bed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from wardstream.functions.columns import SECONDS_PER_HOUR, is_missing_text, percent, report_date
from wardstream.operators.intervals import latest_covering
from wardstream.operators.sequence import previous_value
from wardstream.plans.gold import AVAILABLE
from wardstream.plans.silver import OCCUPIED

BOARD_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("bed_id", "ward", "status", "patient_id")]
    + [T.StructField("event_ts", T.TimestampType())]
)


def _latest(*columns: str):
    """The given columns of the latest event, a struct; ties in time go to the greater event id, NULL lowest."""
    return F.max_by(F.struct(*columns), F.struct("event_ts", "event_id"))


def ward_daily_census(bed_facts: DataFrame) -> DataFrame:
    """Per day and ward: the ward's beds at the end of the day and how many were occupied.

    A bed keeps the ward and status of its last event until its next one, so days
    without events are counted too. Events without a bed, time or status are left out.

    Events are first reduced to each bed's last of the day. Each of these adds the bed to
    its ward that day and takes it away on the day of the next one; running totals of
    these changes per ward give the census, so no bed is repeated for each day it stands.
    """
    known = bed_facts.where(~is_missing_text("bed_id") & ~is_missing_text("status") & F.col("event_ts").isNotNull())
    per_day = known.groupBy("bed_id", report_date("event_ts").alias("day")).agg(_latest("ward", "status").alias("last"))
    until = F.lead("day").over(Window.partitionBy("bed_id").orderBy("day"))
    occupied = (F.col("last.status") == OCCUPIED).cast("long")
    changes = (
        per_day.select("day", until.alias("until"), F.col("last.ward").alias("ward"), occupied.alias("occupied"))
        .select("ward", F.explode(F.array(
            F.struct("day", F.lit(1).cast("long").alias("beds"), "occupied"),
            F.struct(F.col("until").alias("day"), F.lit(-1).cast("long").alias("beds"), (-F.col("occupied")).alias("occupied")),
        )).alias("change"))
        .where("change.day IS NOT NULL")
        .groupBy("ward", "change.day")
        .agg(F.sum("change.beds").alias("beds"), F.sum("change.occupied").alias("occupied"))
    )
    so_far = Window.partitionBy("ward").orderBy("day")
    last_day = known.agg(F.max(report_date("event_ts"))).scalar()
    totals = changes.select(
        "ward", "day",
        F.sum("beds").over(so_far).alias("total_beds"),
        F.sum("occupied").over(so_far).alias("occupied_beds"),
        F.lead("day").over(so_far).alias("next_day"),
    ).where("total_beds > 0")
    days = F.sequence("day", F.coalesce(F.date_sub("next_day", 1), last_day))
    return totals.select(
        F.explode(days).alias("report_date"), "ward", "total_beds", "occupied_beds",
        percent("occupied_beds", F.col("total_beds")).alias("occupied_pct"),
    )


def bed_board(bed_facts: DataFrame) -> DataFrame:
    """Each bed's ward, status, patient and time as last reported."""
    known = bed_facts.where(~is_missing_text("bed_id") & F.col("event_ts").isNotNull())
    last = known.groupBy("bed_id").agg(_latest("ward", "status", "patient_id", "event_ts").alias("last"))
    return last.select("bed_id", "last.*")


def match_beds_to_admissions(bed_facts: DataFrame, admission_facts: DataFrame) -> DataFrame:
    """Each occupied-bed event with the patient's admission under way at that time, if any.

    Of several such admissions the latest begun counts. Wards may differ: a patient
    can lie in another ward than the one admitting them.
    """
    patient = F.when(~is_missing_text("patient_id"), F.col("patient_id"))
    events = bed_facts.where((F.col("status") == OCCUPIED) & F.col("event_ts").isNotNull())
    events = events.select("event_id", "bed_id", "ward", "patient_id", "event_ts", patient.alias("known_patient"))
    stays = admission_facts.select(
        patient.alias("known_patient"), "admit_ts", "discharge_ts",
        F.col("event_id").alias("admission_event_id"), F.col("ward").alias("admission_ward"),
    )
    order = ["admit_ts", "admission_event_id", "admission_ward"]
    found = latest_covering(events, "event_ts", stays, "admit_ts", "discharge_ts", "known_patient", order, "stay")
    return found.select(
        "event_id", "bed_id", "ward", "patient_id", "event_ts", "stay.admission_event_id", "stay.admission_ward", "stay.admit_ts"
    )


def bed_turnaround_times(bed_facts: DataFrame, bucket_seconds: int = SECONDS_PER_HOUR) -> DataFrame:
    """Per day and ward of the end: how long beds stood between a patient leaving and being available again.

    A turnaround starts at the event right after an occupied one and ends at the bed's first
    available event from there on, the same event included. If the bed is occupied again
    before that, there is none. Times are in hours, exact to the microsecond.

    Both look-backs run per bed and per ``bucket_seconds`` of time (see ``previous_value``),
    so a bed with many events is spread over tasks.
    """
    def before(rows: DataFrame, value: str, out: str) -> DataFrame:
        bucket = F.floor(F.unix_timestamp("event_ts") / F.lit(bucket_seconds))
        return previous_value(rows, "bed_id", ["event_ts", "event_id", "status", "ward"], value, out, bucket)

    known = bed_facts.where(~is_missing_text("bed_id") & ~is_missing_text("status") & F.col("event_ts").isNotNull())
    events = before(known.select("event_id", "bed_id", "ward", "status", "event_ts"), "status", "status_before")
    available = F.col("status") == AVAILABLE
    left = (F.col("status_before") == OCCUPIED) & (F.col("status") != OCCUPIED)
    # An occupied event between two others makes the later one a start, so starts and available events say enough.
    marks = events.where(available | left).withColumns({"left": F.coalesce(left, F.lit(False)), "waiting_since": F.when(left & ~available, F.col("event_ts"))})
    marks = before(marks, "waiting_since", "left_at")
    start = F.when(F.col("left"), F.col("event_ts")).otherwise(F.col("left_at"))
    micros = F.unix_micros("event_ts") - F.unix_micros(start)
    hour = F.lit(SECONDS_PER_HOUR * 1e6)
    return marks.where(available & start.isNotNull()).groupBy(report_date("event_ts").alias("report_date"), "ward").agg(
        F.count("*").alias("turnarounds"), (F.sum(micros) / F.count("*") / hour).alias("avg_hours"), (F.max(micros) / hour).alias("longest_hours"))
