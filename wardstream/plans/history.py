"""What changed over time for a patient: demographic versions, and readmissions by diagnosis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from wardstream.functions.columns import derived_category, flag_to_int, is_missing_text, parse_event_time, percent
from wardstream.operators.keyed import first_loaded
from wardstream.plans.gold import flag_readmissions

PATIENT_ATTRIBUTES = ("patient_name", "age", "gender", "insurance_type")


def dim_patient_history(bronze_admissions: DataFrame) -> DataFrame:
    """Type 2 patient dimension: one row per run of admissions with equal demographics.

    Admissions without a patient or a usable time are left out, and the text 'None'
    counts as NULL. Values that return later begin a new version. ``valid_to`` is the start
    of the next version, NULL for the current one.

    Runs are found per patient and day first, then joined per patient, so a patient with
    very many admissions sends one row per day and change to a single task.
    """
    text = [F.when(~is_missing_text(c), F.col(c)).alias(c) for c in ("patient_name", "gender", "insurance_type")]
    rows = first_loaded(bronze_admissions).select("event_id", "patient_id", *text, "age", parse_event_time("admit_timestamp").alias("at"))
    rows = rows.where(~is_missing_text("patient_id") & F.col("at").isNotNull())
    rows = rows.select("patient_id", F.to_date("at").alias("day"), "at", "event_id", F.struct(*PATIENT_ATTRIBUTES).alias("who"))

    def numbered(df: DataFrame, keys: list[str], order: list[str], out: str) -> DataFrame:
        """Number the runs of equal ``who`` within ``keys`` from 1."""
        w = Window.partitionBy(*keys).orderBy(*order)
        df = df.withColumn("begins", F.when((F.row_number().over(w) > 1) & F.lag("who").over(w).eqNullSafe(F.col("who")), 0).otherwise(1))
        return df.withColumn(out, F.sum("begins").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))

    in_day = numbered(rows, ["patient_id", "day"], ["at", "event_id"], "run").groupBy("patient_id", "day", "run").agg(
        F.first("who").alias("who"), F.min("at").alias("valid_from"), F.count("*").alias("admissions")
    )
    versions = numbered(in_day, ["patient_id"], ["day", "run"], "version").groupBy("patient_id", "version").agg(
        F.first("who").alias("who"), F.min("valid_from").alias("valid_from"), F.sum("admissions").alias("admissions")
    )
    following = F.lead("valid_from").over(Window.partitionBy("patient_id").orderBy("version"))
    return versions.withColumn("valid_to", following).select(
        "patient_id", "version", "who.*", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "admissions"
    )


def readmissions_by_diagnosis(admission_facts: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """30-day readmission rate per diagnosis category, split by whether the diagnosis was revised.

    ``diagnoses`` is ``dim_diagnoses``. Admissions are counted per patient and category
    before they meet it, so a frequent patient joins as a few rows.
    """
    code = F.when(~is_missing_text("diagnosis_code"), F.col("diagnosis_code"))
    per_patient = (
        flag_readmissions(admission_facts, keep=("diagnosis_code",))
        .groupBy(F.when(~is_missing_text("patient_id"), F.col("patient_id")).alias("patient_id"), derived_category(code).alias("diagnosis_category"))
        .agg(F.count("*").alias("admissions"), F.sum(flag_to_int("is_30day_readmission")).alias("readmissions"))
    )
    revised = diagnoses.select("patient_id", "diagnosis_was_revised")
    total, again = F.sum("admissions"), F.sum("readmissions")
    return per_patient.join(revised, "patient_id", "left").groupBy("diagnosis_category", "diagnosis_was_revised").agg(
        total.alias("total_admissions"), again.alias("readmissions_30day"), percent(again, total).alias("readmission_rate_pct")
    )
