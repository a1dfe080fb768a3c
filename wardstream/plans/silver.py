"""Cleaned (silver) tables: typed facts and slowly changing dimensions.

Every function takes landing-table DataFrames and returns a DataFrame; reading
and writing tables is left to ``wardstream.sources.lake``. Facts keep the
first-loaded copy of each event. Dimensions read every landed row, repeats
included, and order event times as text, the way the landed data states them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstream.functions.columns import elapsed_hours, flag_to_int, parse_event_time
from wardstream.operators.keyed import LOAD_ORDER, asc, desc, first_loaded, first_per_key

ER_WARD = "Emergency"
OCCUPIED = "OCCUPIED"

FACT_ADMISSIONS_COLUMNS = (
    "event_id", "patient_id", "physician_id", "ward", "diagnosis_code", "insurance_type",
    "admit_ts", "discharge_ts", "length_of_stay_hours", "is_er_admission",
)
FACT_BED_COLUMNS = ("event_id", "bed_id", "ward", "status", "patient_id", "event_ts", "is_occupied")
DIM_PATIENTS_COLUMNS = ("patient_id", "patient_name", "age", "gender", "insurance_type", "updated_at")
DIM_DIAGNOSES_COLUMNS = (
    "patient_id", "current_diagnosis_code", "current_diagnosis_desc", "icd10_category",
    "last_updated", "original_diagnosis_code", "diagnosis_was_revised",
)
DIM_PHYSICIANS_COLUMNS = (
    "physician_id", "total_patients_treated", "wards_worked_in", "first_activity", "last_activity",
)


def run_time(as_of: dt.datetime | str | None) -> Column:
    """The time a dimension row is stamped with: ``as_of`` if given, else now."""
    if as_of is None:
        return F.current_timestamp()
    return F.lit(as_of).cast("timestamp")


def admission_fact_columns(rows: DataFrame, er_ward: str = ER_WARD, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed admission columns for landed rows (no de-duplication), plus any ``keep`` columns."""
    admit = parse_event_time("admit_timestamp")
    discharge = parse_event_time("discharge_ts")
    return rows.select(
        "event_id", "patient_id", "physician_id", "ward", "diagnosis_code", "insurance_type",
        admit.alias("admit_ts"),
        discharge.alias("discharge_ts"),
        elapsed_hours(admit, discharge).alias("length_of_stay_hours"),
        (F.col("ward") == F.lit(er_ward)).alias("is_er_admission"),
        *keep,
    )


def bed_fact_columns(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed bed event columns for landed rows (no de-duplication), plus any ``keep`` columns."""
    return rows.select(
        "event_id", "bed_id", "ward", "status", "patient_id",
        parse_event_time("event_timestamp").alias("event_ts"),
        flag_to_int(F.col("status") == F.lit(OCCUPIED)).alias("is_occupied"),
        *keep,
    )


def fact_admissions(bronze_admissions: DataFrame, er_ward: str = ER_WARD) -> DataFrame:
    """One row per admission event: the first-loaded copy, typed.

    ``length_of_stay_hours`` is whole-second discharge minus admission, in
    hours, unrounded (NULL for open stays, negative if discharge precedes
    admission). ``is_er_admission`` compares the ward text exactly.
    """
    return admission_fact_columns(first_loaded(bronze_admissions), er_ward)


def fact_bed_utilization(bronze_bed_events: DataFrame) -> DataFrame:
    """One row per bed status event: the first-loaded copy, typed.

    ``is_occupied`` is 1 for status ``OCCUPIED`` (exact case), 0 for any other
    status, NULL when the status is NULL.
    """
    return bed_fact_columns(first_loaded(bronze_bed_events))


def patient_latest_order() -> list[Column]:
    """Newest admission row first; ties go to the greater event id, then load order."""
    return [desc("admit_timestamp"), desc("event_id")] + [asc(c) for c in LOAD_ORDER]


def dim_patients(bronze_admissions: DataFrame, as_of=None) -> DataFrame:
    """Type 1 patient dimension: demographics of each patient's newest admission row.

    Times compare as text, NULL last; every landed row counts, repeats included.
    ``updated_at`` is ``as_of`` (or the run time).
    """
    latest = first_per_key(bronze_admissions, ["patient_id"], patient_latest_order())
    return latest.select(
        "patient_id", "patient_name", "age", "gender", "insurance_type",
        run_time(as_of).alias("updated_at"),
    )


def diagnosis_latest_order() -> list[Column]:
    """Latest record first: greatest recorded_at text, then event id, then load order."""
    return [desc("recorded_at"), desc("event_id")] + [asc(c) for c in LOAD_ORDER]


def diagnosis_first_order() -> list[Column]:
    """First record first: least recorded_at text, then event id, then load order."""
    return [asc("recorded_at"), asc("event_id")] + [asc(c) for c in LOAD_ORDER]


def latest_diagnosis(bronze_diagnoses: DataFrame) -> DataFrame:
    """Each patient's latest diagnosis record as the current columns."""
    latest = first_per_key(bronze_diagnoses, ["patient_id"], diagnosis_latest_order())
    return latest.select(
        "patient_id",
        F.col("diagnosis_code").alias("current_diagnosis_code"),
        F.col("diagnosis_desc").alias("current_diagnosis_desc"),
        "icd10_category",
        F.col("recorded_at").alias("last_updated"),
    )


def first_diagnosis(bronze_diagnoses: DataFrame) -> DataFrame:
    """Each patient's first-ever diagnosis code."""
    first = first_per_key(bronze_diagnoses, ["patient_id"], diagnosis_first_order())
    return first.select("patient_id", F.col("diagnosis_code").alias("original_diagnosis_code"))


def dim_diagnoses(bronze_diagnoses: DataFrame) -> DataFrame:
    """Type 3 diagnosis dimension: first-ever code beside the latest one.

    Both picks order recorded_at as text (NULL last), then event id, then load
    order. ``diagnosis_was_revised`` compares the two codes exactly and is NULL
    if either is NULL, so A→B→A is not revised. Both sides hold one row per
    patient, so the join is balanced whatever the skew of the input.
    """
    latest = latest_diagnosis(bronze_diagnoses)
    first = first_diagnosis(bronze_diagnoses).withColumnRenamed("patient_id", "__pid")
    joined = latest.join(first, latest["patient_id"].eqNullSafe(first["__pid"]), "left")
    return joined.select(
        "patient_id", "current_diagnosis_code", "current_diagnosis_desc", "icd10_category",
        "last_updated", "original_diagnosis_code",
        (F.col("original_diagnosis_code") != F.col("current_diagnosis_code")).alias(
            "diagnosis_was_revised"
        ),
    )


def dim_physicians(bronze_admissions: DataFrame) -> DataFrame:
    """Per physician: distinct patients and wards, first and last admission time text.

    Counts ignore NULLs; ward text is exact. The time bounds compare text, so
    'None' and junk count as text.
    """
    return bronze_admissions.groupBy("physician_id").agg(
        F.count_distinct("patient_id").alias("total_patients_treated"),
        F.count_distinct("ward").alias("wards_worked_in"),
        F.min("admit_timestamp").alias("first_activity"),
        F.max("admit_timestamp").alias("last_activity"),
    )
