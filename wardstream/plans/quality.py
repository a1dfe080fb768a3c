"""Checks on the landing tables: repeats, missing ids, bad times, late rows.

These size the clean-up that the silver tables do, and tell an operator how far
back a refresh has to look.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstream.functions.columns import derived_category, is_missing_text, parse_event_time
from wardstream.operators.keyed import first_loaded
from wardstream.sources.feeds import FEEDS

MICROS_PER_HOUR = 3_600_000_000
LATE_AFTER_HOURS = 24


def _landing(tables: dict[str, DataFrame]):
    """(feed, DataFrame) for each feed, in feed order, keyed by landing table name."""
    return [(f, tables[f.table]) for f in FEEDS]


def table_quality(df: DataFrame, table_name: str, time_field: str) -> DataFrame:
    """One summary row for one landing table.

    Rows are first grouped by every column, which both counts exact duplicate
    rows and pre-combines repeats map-side; the summary is a second, tiny
    aggregate over those groups, so there is no join.
    """
    cols = df.columns
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    n = F.col("__n")
    missing_id = is_missing_text("event_id")
    time_text = F.col(time_field)
    missing_time = is_missing_text(time_field)
    unparseable = ~missing_time & parse_event_time(time_text).isNull()
    summary = groups.agg(
        F.sum(n).alias("total_rows"),
        F.count_distinct(F.when(~missing_id, F.col("event_id"))).alias("distinct_event_ids"),
        F.sum(F.when(missing_id, n).otherwise(0)).alias("missing_event_ids"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(missing_time, n).otherwise(0)).alias("missing_times"),
        F.sum(F.when(unparseable, n).otherwise(0)).alias("unparseable_times"),
    )
    total = F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint")
    missing_ids = F.coalesce(F.col("missing_event_ids"), F.lit(0)).cast("bigint")
    return summary.select(
        F.lit(table_name).alias("table_name"),
        total.alias("total_rows"),
        F.col("distinct_event_ids"),
        missing_ids.alias("missing_event_ids"),
        (total - F.col("distinct_event_ids") - missing_ids).alias("repeated_event_rows"),
        (total - F.col("distinct_rows")).alias("identical_rows"),
        F.coalesce(F.col("missing_times"), F.lit(0)).cast("bigint").alias("missing_times"),
        F.coalesce(F.col("unparseable_times"), F.lit(0)).cast("bigint").alias("unparseable_times"),
    )


def bronze_quality_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct and missing event ids, repeats, identical rows and bad times per table."""
    parts = [table_quality(df, f.table, f.time_field) for f, df in _landing(tables)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conflicting_event_copies(tables: dict[str, DataFrame]) -> DataFrame:
    """Events landed more than once whose copies differ in message text.

    Identical repeats alone do not qualify; NULL and 'None' ids are skipped.
    """
    parts = []
    for f, df in _landing(tables):
        keyed = df.where(~is_missing_text("event_id"))
        parts.append(
            keyed.groupBy("event_id")
            .agg(
                F.count(F.lit(1)).alias("copies"),
                F.count_distinct("raw_json").alias("versions"),
                F.min("loaded_at").alias("first_loaded_at"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
            .where(F.col("versions") >= 2)
            .select(
                F.lit(f.table).alias("table_name"), "event_id", "copies", "versions",
                "first_loaded_at", "last_loaded_at",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def diagnosis_category_mismatches(bronze_diagnoses: DataFrame) -> DataFrame:
    """First-loaded diagnosis events whose stated category is not the code up to its dot.

    The comparison is exact; a NULL on exactly one side is a difference.
    """
    kept = first_loaded(bronze_diagnoses)
    derived = derived_category("diagnosis_code")
    return kept.where(~F.col("icd10_category").eqNullSafe(derived)).select(
        "event_id", "patient_id", "diagnosis_code", "icd10_category",
        derived.alias("derived_category"),
    )


def late_arrival_profile(tables: dict[str, DataFrame], late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per feed and event day: rows, rows landed over a day late, and the longest delay.

    Rows whose event time does not parse are left out. Delays are exact to the
    microsecond and may be negative.
    """
    parts = []
    for f, df in _landing(tables):
        t = parse_event_time(f.time_field)
        delay = F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("__t"))
        parts.append(
            df.select(F.col("loaded_at"), t.alias("__t"))
            .where(F.col("__t").isNotNull())
            .groupBy(F.to_date("__t").alias("event_date"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(delay > F.lit(late_after_hours * MICROS_PER_HOUR)).alias("late_rows"),
                (F.max(delay) / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
            )
            .select(F.lit(f.table).alias("table_name"), "event_date", "rows", "late_rows", "max_delay_hours")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
