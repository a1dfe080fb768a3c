"""Incremental maintenance of the cleaned and KPI tables.

The full refresh rebuilds every table from all landed history. These functions
fold only newly landed rows into stored tables instead, with results equal to a
full rebuild. They are the bodies of the batch merges and of the streaming
jobs, which call them once per micro-batch.

Storage layout of the maintained tables:

* Facts are partitioned by ``landed_batch``, the run (or micro-batch) that
  inserted them, and keep the load time and offset of the copy they hold. A
  merge compares new copies with every *other* batch and overwrites its own
  partition, so replaying a batch after a failure writes the same rows again
  instead of losing or doubling them. A new copy loaded before the stored one
  (copies arriving out of load order) replaces it, rewriting only the batch
  partitions that held the replaced events.
* Dimensions keep, beside their documented columns, the landing row(s) that won
  (``latest``, and ``first`` for diagnoses) as struct columns, so a merge compares
  new rows with the stored winners instead of re-reading history.
* Physician counts are exact: the distinct (physician, patient) and (physician,
  ward) pairs are kept in two pair tables, appended per batch like facts.
* KPI tables are small at any scale (one row per day and ward); a refresh
  recomputes only the affected (day, ward) rows from the facts, which is where
  the work is.

Dimensions and KPI tables are written as new versions (``Lake.overwrite``), with the
untouched rows copied, since a merge touches keys all over them. A write that fails
leaves the version before, and the run can be repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import blake2b

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstream.functions.columns import report_date
from wardstream.operators.keyed import first_copies, first_loaded, first_per_key, tie_winners
from wardstream.operators.sequence import previous_value
from wardstream.plans import beds, gold, silver
from wardstream.plans.gold import GOLD_COLUMNS, GOLD_SCHEMAS
from wardstream.sources.feeds import ADMISSIONS, BED_EVENTS, DIAGNOSES
from wardstream.sources.lake import Lake

LANDED_BATCH = "landed_batch"

FACT_TABLES = {
    "fact_admissions": (ADMISSIONS, silver.admission_fact_columns, silver.FACT_ADMISSIONS_COLUMNS),
    "fact_bed_utilization": (BED_EVENTS, silver.bed_fact_columns, silver.FACT_BED_COLUMNS),
}
PHYSICIAN_PATIENTS = "dim_physicians_patients"
PHYSICIAN_WARDS = "dim_physicians_wards"


# Generic pieces -----------------------------------------------------------------


def _null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; ``right`` keys are renamed away."""
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[f"__r_{k}" for k in keys])


def run_batch(*names: object) -> int:
    """Batch number of a run, the same whenever its names are, and never that of a full build."""
    return int.from_bytes(blake2b("|".join(map(str, names)).encode(), digest_size=8).digest()) >> 1 | 1


def stored_rows_for_keys(stored: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose keys appear in ``keys_df`` (NULL matching NULL).

    Adaptive execution sees the size of the distinct keys and broadcasts them if they are few.
    """
    return _null_safe(stored, keys_df.select(*keys).distinct(), keys, "left_semi")


def _schema_with(df_schema: T.StructType, extra: dict[str, T.DataType]) -> T.StructType:
    return T.StructType(list(df_schema.fields) + [T.StructField(n, t) for n, t in extra.items()])


def upsert_table(
    lake: Lake,
    name: str,
    rows: DataFrame,
    keys: Sequence[str],
    schema: T.StructType,
    replaced: DataFrame | None = None,
) -> None:
    """Write a new version of a table with some rows replaced and all others copied.

    Stored rows whose keys appear in ``replaced`` (default: the keys of
    ``rows``) are dropped and ``rows`` added, so a group that no longer has any
    input disappears rather than keeping its old values.
    """
    rows = rows.select(*schema.fieldNames())
    if lake.exists(name):
        stored = lake.read(name, schema).select(*schema.fieldNames())
        gone = (replaced if replaced is not None else rows).select(*keys)
        rows = _null_safe(stored, gone, keys, "left_anti").unionByName(rows)
    lake.overwrite(rows, name)


def _stored_or_empty(lake: Lake, name: str, schema: T.StructType) -> DataFrame:
    if lake.exists(name):
        return lake.read(name, schema)
    return lake.spark.createDataFrame([], schema)


# Facts -----------------------------------------------------------------------------


FACT_SCHEMAS = {
    "fact_admissions": T.StructType(
        [T.StructField(c, T.StringType()) for c in silver.FACT_ADMISSIONS_COLUMNS[:6]]
        + [
            T.StructField("admit_ts", T.TimestampType()),
            T.StructField("discharge_ts", T.TimestampType()),
            T.StructField("length_of_stay_hours", T.DoubleType()),
            T.StructField("is_er_admission", T.BooleanType()),
        ]
    ),
    "fact_bed_utilization": T.StructType(
        [T.StructField(c, T.StringType()) for c in silver.FACT_BED_COLUMNS[:5]]
        + [T.StructField("event_ts", T.TimestampType()), T.StructField("is_occupied", T.IntegerType())]
    ),
}


# Load order of the copy a fact holds, stored beside it.
KEPT_ORDER = ("loaded_at", "source_offset")
OLD_VERSION = "is_old_version"


def fact_schema(name: str) -> T.StructType:
    """Stored schema of a maintained fact table: its columns, the kept copy's load
    order, then the inserting batch."""
    return _schema_with(
        FACT_SCHEMAS[name],
        {"loaded_at": T.TimestampType(), "source_offset": T.LongType(), LANDED_BATCH: T.LongType()},
    )


def _typed_facts(name: str, kept: DataFrame) -> DataFrame:
    feed, typed, cols = FACT_TABLES[name]
    return typed(kept, keep=KEPT_ORDER)


def read_facts(lake: Lake, name: str) -> DataFrame:
    """A maintained fact table with its documented columns."""
    return lake.read(name, fact_schema(name)).select(*FACT_TABLES[name][2])


def merge_facts(lake: Lake, name: str, new_rows: DataFrame, batch_id: int) -> DataFrame:
    """Fold new landing rows into a fact table; return the facts whose KPI groups changed.

    Each new event's first-loaded copy is inserted. For an event already
    stored, the new copy replaces the stored one only if it was loaded earlier
    (by load time, then offset); landing tables are appended in load order, so
    normally a stored copy stays. Events are compared with every stored batch
    except ``batch_id`` itself, which is rewritten whole, so running the same
    batch again gives the same table.

    The result holds the inserted facts and, for replaced events, the old
    versions too, flagged by ``is_old_version``, so KPI refreshes can recount
    the groups the old versions left.
    """
    feed, typed, cols = FACT_TABLES[name]
    schema = fact_schema(name)
    stored = _stored_or_empty(lake, name, schema)
    others = stored.where(F.col(LANDED_BATCH) != F.lit(batch_id))
    landing_cols = [c for c in feed.landing_schema().fieldNames() if c != "raw_json"]
    candidates = first_loaded(new_rows.select(*feed.landing_schema().fieldNames()))
    hits = stored_rows_for_keys(others, new_rows, ["event_id"]).checkpoint()
    prior = hits.select(
        "event_id", F.struct(*KEPT_ORDER).alias("__prior_order"), F.col(LANDED_BATCH).alias("__prior_batch")
    )
    earlier = F.struct(*KEPT_ORDER) < F.col("__prior_order")
    winners = _null_safe(candidates, prior, ["event_id"], "left").where(F.col("__prior_batch").isNull() | earlier)
    # Only copies of stored events can replace any, so the others aren't sorted for this.
    again = first_loaded(stored_rows_for_keys(new_rows.select(*feed.landing_schema().fieldNames()), hits, ["event_id"]))
    replaced_keys = _null_safe(again, prior, ["event_id"], "inner").where(earlier).select("event_id").checkpoint()

    old_versions = None
    if replaced_keys.count() > 0:
        old_versions = stored_rows_for_keys(hits, replaced_keys, ["event_id"]).checkpoint()
        batches = F.broadcast(old_versions.select(LANDED_BATCH).distinct())
        kept = _null_safe(stored.join(batches, LANDED_BATCH, "left_semi"), replaced_keys, ["event_id"], "left_anti")
        lake.replace_partitions(kept.select(*schema.fieldNames()).checkpoint(), name, [LANDED_BATCH])

    facts = _typed_facts(name, winners.select(*landing_cols))
    facts = facts.withColumn(LANDED_BATCH, F.lit(batch_id).cast("long"))
    # These rows come from the new ones and the checkpointed hits, never from the table that they are written to.
    lake.replace_partitions(facts.select(*schema.fieldNames()), name, [LANDED_BATCH])
    changed = lake.read(name, schema).where(F.col(LANDED_BATCH) == F.lit(batch_id)).select(
        *cols, F.lit(False).alias(OLD_VERSION)
    )
    if old_versions is not None:
        changed = changed.unionByName(old_versions.select(*cols, F.lit(True).alias(OLD_VERSION)))
    return changed


def build_facts(lake: Lake, name: str, landing: DataFrame, batch_id: int = 0) -> None:
    """Write a maintained fact table from all landed rows, replacing what was there.

    The copies are picked once, as they are written. Only if some tie are those events looked up again and added.
    """
    rows, ties = landing.select(*FACT_TABLES[name][0].landing_schema().fieldNames()), Observation()

    def facts(kept: DataFrame) -> DataFrame:
        return _typed_facts(name, kept).withColumn(LANDED_BATCH, F.lit(batch_id).cast("long")).select(*fact_schema(name).fieldNames())

    copies = first_copies(rows)
    same = F.col("row") == F.col("other")
    settled = copies.observe(ties, F.count_if(~same).alias("events")).where(same).select("row.*")
    lake.overwrite(facts(settled), name, [LANDED_BATCH], lambda: facts(tie_winners(rows, copies)) if ties.get["events"] else None)


# Patient dimension (type 1) ------------------------------------------------------------


def dim_patients_schema() -> T.StructType:
    """Stored patient dimension: its columns and the winning landing row."""
    base = T.StructType(
        [
            T.StructField("patient_id", T.StringType()),
            T.StructField("patient_name", T.StringType()),
            T.StructField("age", T.IntegerType()),
            T.StructField("gender", T.StringType()),
            T.StructField("insurance_type", T.StringType()),
            T.StructField("updated_at", T.TimestampType()),
        ]
    )
    return _schema_with(base, {"latest": ADMISSIONS.landing_schema()})


def read_dim_patients(lake: Lake) -> DataFrame:
    """The stored patient dimension with its documented columns."""
    return lake.read("dim_patients", dim_patients_schema()).select(*silver.DIM_PATIENTS_COLUMNS)


def _patient_rows(candidates: DataFrame, stored: DataFrame | None, as_of) -> DataFrame:
    """Winning landing row per patient, stamped ``as_of`` where the attributes changed.

    With no stored rows (a full build) every patient is new and is stamped ``as_of``.
    """
    landing_cols = ADMISSIONS.landing_schema().fieldNames()
    winners = first_per_key(candidates.select(*landing_cols), ["patient_id"], silver.patient_latest_order())
    stamp = silver.run_time(as_of)
    if stored is not None:
        prior = stored.select(
            "patient_id",
            *[F.col(c).alias(f"__prior_{c}") for c in ("patient_name", "age", "gender", "insurance_type", "updated_at")],
            F.lit(True).alias("__present"),
        )
        winners = _null_safe(winners, prior, ["patient_id"], "left")
        same = F.col("__present").isNotNull()
        for c in ("patient_name", "age", "gender", "insurance_type"):
            same = same & F.col(c).eqNullSafe(F.col(f"__prior_{c}"))
        stamp = F.when(same, F.col("__prior_updated_at")).otherwise(stamp)
    return winners.select(
        "patient_id", "patient_name", "age", "gender", "insurance_type",
        stamp.alias("updated_at"),
        F.struct(*[F.col(c) for c in landing_cols]).alias("latest"),
    )


def build_dim_patients(lake: Lake, landing: DataFrame, as_of=None) -> None:
    """Write the patient dimension from all landed rows, replacing what was there."""
    rows = _patient_rows(landing, None, as_of)
    lake.overwrite(rows, "dim_patients")


def merge_dim_patients(lake: Lake, new_rows: DataFrame, as_of=None) -> None:
    """Type 1 upsert: touched patients get their newest row overall.

    ``updated_at`` moves to ``as_of`` only for new patients and for patients whose
    name, age, gender or insurance changed (NULL-safe).
    """
    schema = dim_patients_schema()
    stored = _stored_or_empty(lake, "dim_patients", schema)
    stored_touched = stored_rows_for_keys(stored, new_rows, ["patient_id"])
    candidates = new_rows.select(*ADMISSIONS.landing_schema().fieldNames()).unionByName(stored_touched.select("latest.*"))
    rows = _patient_rows(candidates, stored_touched, as_of)
    upsert_table(lake, "dim_patients", rows, ["patient_id"], schema, replaced=new_rows.select("patient_id").distinct())


# Diagnosis dimension (type 3) ----------------------------------------------------------


def dim_diagnoses_schema() -> T.StructType:
    """Stored diagnosis dimension: its columns, and the first and latest landing rows."""
    base = T.StructType(
        [
            T.StructField("patient_id", T.StringType()),
            T.StructField("current_diagnosis_code", T.StringType()),
            T.StructField("current_diagnosis_desc", T.StringType()),
            T.StructField("icd10_category", T.StringType()),
            T.StructField("last_updated", T.StringType()),
            T.StructField("original_diagnosis_code", T.StringType()),
            T.StructField("diagnosis_was_revised", T.BooleanType()),
        ]
    )
    landing = DIAGNOSES.landing_schema()
    return _schema_with(base, {"first": landing, "latest": landing})


def read_dim_diagnoses(lake: Lake) -> DataFrame:
    """The stored diagnosis dimension with its documented columns."""
    return lake.read("dim_diagnoses", dim_diagnoses_schema()).select(*silver.DIM_DIAGNOSES_COLUMNS)


def _diagnosis_rows(first_candidates: DataFrame, latest_candidates: DataFrame) -> DataFrame:
    cols = DIAGNOSES.landing_schema().fieldNames()
    # A struct equals another whose field is NULL too, so the two picks are joined where they lie, without another shuffle.
    patient = F.struct("patient_id").alias("__patient")
    first = first_per_key(first_candidates.select(*cols, patient), ["__patient"], silver.diagnosis_first_order())
    latest = first_per_key(latest_candidates.select(*cols, patient), ["__patient"], silver.diagnosis_latest_order())
    first = first.select("__patient", F.struct(*[F.col(c) for c in cols]).alias("first"))
    latest = latest.select("__patient", "patient_id", F.struct(*[F.col(c) for c in cols]).alias("latest"))
    both = latest.join(first, "__patient", "left")
    return both.select(
        "patient_id",
        F.col("latest.diagnosis_code").alias("current_diagnosis_code"),
        F.col("latest.diagnosis_desc").alias("current_diagnosis_desc"),
        F.col("latest.icd10_category").alias("icd10_category"),
        F.col("latest.recorded_at").alias("last_updated"),
        F.col("first.diagnosis_code").alias("original_diagnosis_code"),
        (F.col("first.diagnosis_code") != F.col("latest.diagnosis_code")).alias("diagnosis_was_revised"),
        "first",
        "latest",
    )


def build_dim_diagnoses(lake: Lake, landing: DataFrame) -> None:
    """Write the diagnosis dimension from all landed rows, replacing what was there."""
    rows = _diagnosis_rows(landing, landing)
    lake.overwrite(rows, "dim_diagnoses")


def merge_dim_diagnoses(lake: Lake, new_rows: DataFrame) -> None:
    """Type 3 upsert: the latest record overall becomes current; the original
    changes only if a new record sorts before the stored first one."""
    schema = dim_diagnoses_schema()
    stored = _stored_or_empty(lake, "dim_diagnoses", schema)
    new_rows = new_rows.select(*DIAGNOSES.landing_schema().fieldNames())
    stored_touched = stored_rows_for_keys(stored, new_rows, ["patient_id"])
    rows = _diagnosis_rows(
        new_rows.unionByName(stored_touched.select("first.*")),
        new_rows.unionByName(stored_touched.select("latest.*")),
    )
    upsert_table(lake, "dim_diagnoses", rows, ["patient_id"], schema, replaced=new_rows.select("patient_id").distinct())


# Physician dimension --------------------------------------------------------------------

PAIR_SCHEMAS = {
    PHYSICIAN_PATIENTS: T.StructType(
        [
            T.StructField("physician_id", T.StringType()),
            T.StructField("patient_id", T.StringType()),
            T.StructField(LANDED_BATCH, T.LongType()),
        ]
    ),
    PHYSICIAN_WARDS: T.StructType(
        [
            T.StructField("physician_id", T.StringType()),
            T.StructField("ward", T.StringType()),
            T.StructField(LANDED_BATCH, T.LongType()),
        ]
    ),
}


def dim_physicians_schema() -> T.StructType:
    """Stored physician dimension: its columns."""
    base = T.StructType(
        [
            T.StructField("physician_id", T.StringType()),
            T.StructField("total_patients_treated", T.LongType()),
            T.StructField("wards_worked_in", T.LongType()),
            T.StructField("first_activity", T.StringType()),
            T.StructField("last_activity", T.StringType()),
        ]
    )
    return base


def read_dim_physicians(lake: Lake) -> DataFrame:
    """The stored physician dimension with its documented columns."""
    return lake.read("dim_physicians", dim_physicians_schema()).select(*silver.DIM_PHYSICIANS_COLUMNS)


def _append_new_pairs(lake: Lake, table: str, new_rows: DataFrame, other: str, batch_id: int) -> None:
    schema = PAIR_SCHEMAS[table]
    pairs = new_rows.where(F.col(other).isNotNull()).select("physician_id", other).distinct()
    stored = _stored_or_empty(lake, table, schema).where(F.col(LANDED_BATCH) != F.lit(batch_id))
    seen = stored_rows_for_keys(stored.select("physician_id", other), pairs, ["physician_id", other])
    fresh = _null_safe(pairs, seen, ["physician_id", other], "left_anti")
    fresh = fresh.withColumn(LANDED_BATCH, F.lit(batch_id).cast("long")).checkpoint()
    lake.replace_partitions(fresh, table, [LANDED_BATCH])


def _physician_rows(lake: Lake, touched: DataFrame, activity: DataFrame) -> DataFrame:
    """Dimension rows of touched physicians: counts from the pair tables, time bounds given."""
    counts = []
    for table, other, out in (
        (PHYSICIAN_PATIENTS, "patient_id", "total_patients_treated"),
        (PHYSICIAN_WARDS, "ward", "wards_worked_in"),
    ):
        pairs = stored_rows_for_keys(lake.read(table, PAIR_SCHEMAS[table]), touched, ["physician_id"])
        counts.append(pairs.groupBy("physician_id").agg(F.count(F.lit(1)).alias(out)))
    rows = _null_safe(activity, counts[0], ["physician_id"], "left")
    rows = _null_safe(rows, counts[1], ["physician_id"], "left")
    return rows.select(
        "physician_id",
        F.coalesce("total_patients_treated", F.lit(0)).cast("long").alias("total_patients_treated"),
        F.coalesce("wards_worked_in", F.lit(0)).cast("long").alias("wards_worked_in"),
        "first_activity",
        "last_activity",
    )


def _activity(rows: DataFrame) -> DataFrame:
    return rows.groupBy("physician_id").agg(
        F.min("admit_timestamp").alias("first_activity"), F.max("admit_timestamp").alias("last_activity")
    )


def build_dim_physicians(lake: Lake, landing: DataFrame, batch_id: int = 0) -> None:
    """Write the physician pair tables and dimension from all landed rows."""
    for table, other in ((PHYSICIAN_PATIENTS, "patient_id"), (PHYSICIAN_WARDS, "ward")):
        pairs = landing.where(F.col(other).isNotNull()).select("physician_id", other).distinct()
        lake.overwrite(pairs.withColumn(LANDED_BATCH, F.lit(batch_id).cast("long")), table, [LANDED_BATCH])
    activity = _activity(landing)
    rows = _physician_rows(lake, activity.select("physician_id"), activity)
    lake.overwrite(rows, "dim_physicians")


def merge_dim_physicians(lake: Lake, new_rows: DataFrame, batch_id: int) -> None:
    """Fold new admissions into physician activity without re-reading history.

    New (physician, patient) and (physician, ward) pairs are appended to the
    pair tables, so a patient seen before and after never counts twice; the
    time bounds are the text minimum and maximum of the stored and new values.
    """
    schema = dim_physicians_schema()
    _append_new_pairs(lake, PHYSICIAN_PATIENTS, new_rows, "patient_id", batch_id)
    _append_new_pairs(lake, PHYSICIAN_WARDS, new_rows, "ward", batch_id)
    new_activity = _activity(new_rows)
    stored = stored_rows_for_keys(_stored_or_empty(lake, "dim_physicians", schema), new_activity, ["physician_id"])
    stored = stored.select("physician_id", "first_activity", "last_activity")
    activity = _activity(
        new_activity.select("physician_id", F.col("first_activity").alias("admit_timestamp"))
        .unionByName(new_activity.select("physician_id", F.col("last_activity").alias("admit_timestamp")))
        .unionByName(stored.select("physician_id", F.col("first_activity").alias("admit_timestamp")))
        .unionByName(stored.select("physician_id", F.col("last_activity").alias("admit_timestamp")))
    )
    rows = _physician_rows(lake, activity.select("physician_id"), activity)
    upsert_table(lake, "dim_physicians", rows, ["physician_id"], schema)


# KPI tables ------------------------------------------------------------------------------


def within_days(ts: str, days: DataFrame) -> Column:
    """A scan filter on timestamp column ``ts`` covering the ``report_date`` values of ``days``.

    Reads the first and last affected day (two values) so the range reaches the
    Parquet scan: files of long-past batches are skipped by their statistics
    instead of being read and joined. A NULL day keeps rows with a NULL time.
    """
    first, last, has_null = days.agg(
        F.min("report_date"), F.max("report_date"), F.max(F.col("report_date").isNull())
    ).first()
    keep = F.lit(False)
    if first is not None:
        start = F.lit(first).cast("timestamp")
        end = F.date_add(F.lit(last), 1).cast("timestamp")
        keep = (F.col(ts) >= start) & (F.col(ts) < end)
    if has_null:
        keep = keep | F.col(ts).isNull()
    return keep


def read_kpi(lake: Lake, name: str) -> DataFrame:
    """A stored KPI table with its documented columns."""
    return lake.read(name, GOLD_SCHEMAS[name]).select(*GOLD_COLUMNS[name])


def _upsert_kpi(lake: Lake, name: str, rows: DataFrame, keys: Sequence[str], groups: DataFrame) -> None:
    """Replace the KPI rows of the affected ``groups`` with their recount ``rows``."""
    upsert_table(lake, name, rows, keys, GOLD_SCHEMAS[name], replaced=groups)


def refresh_bed_kpi(lake: Lake, inserted_bed_facts: DataFrame) -> None:
    """Recompute the (day, ward) rows that newly inserted bed events fall in."""
    groups = inserted_bed_facts.select(report_date("event_ts").alias("report_date"), "ward").distinct().checkpoint()
    facts = read_facts(lake, "fact_bed_utilization").where(within_days("event_ts", groups))
    facts = facts.withColumn("report_date", report_date("event_ts"))
    affected = stored_rows_for_keys(facts, groups, ["report_date", "ward"]).drop("report_date")
    _upsert_kpi(lake, "kpi_bed_utilization", gold.kpi_bed_utilization(affected), ["report_date", "ward"], groups)


def refresh_er_kpi(lake: Lake, inserted_admission_facts: DataFrame) -> None:
    """Recompute the days that newly inserted dated emergency admissions fall in."""
    er = F.col("is_er_admission") & F.col("admit_ts").isNotNull()
    days = inserted_admission_facts.where(er).select(report_date("admit_ts").alias("report_date")).distinct().checkpoint()
    facts = read_facts(lake, "fact_admissions").where(within_days("admit_ts", days))
    facts = facts.withColumn("report_date", report_date("admit_ts"))
    affected = stored_rows_for_keys(facts, days, ["report_date"]).drop("report_date")
    _upsert_kpi(lake, "kpi_er_wait_times", gold.kpi_er_wait_times(affected), ["report_date"], days)


def refresh_readmission_kpi(lake: Lake, inserted_admission_facts: DataFrame) -> None:
    """Recompute the (day, ward) rows of new admissions and of the admissions right after them.

    A late admission changes the flag of the same patient's next admission, so
    the look-back runs over the touched patients' whole history to find those
    successors; the affected groups are then recounted from every admission in
    them, flagged against its own patient's history.
    """
    dated = read_facts(lake, "fact_admissions").where(F.col("admit_ts").isNotNull())
    changed = inserted_admission_facts.where(F.col("admit_ts").isNotNull())
    if OLD_VERSION not in changed.columns:
        changed = changed.withColumn(OLD_VERSION, F.lit(False))
    new_ids = changed.where(~F.col(OLD_VERSION)).select("event_id", F.lit(True).alias("is_new"))
    # A replaced admission moved within its patient's history: recount all of that patient.
    moved = changed.where(F.col(OLD_VERSION)).select("patient_id", F.lit(True).alias("moved")).distinct()
    patients = changed.select("patient_id").distinct()
    history = stored_rows_for_keys(dated, patients, ["patient_id"])
    marked = _null_safe(history, new_ids, ["event_id"], "left")
    marked = _null_safe(marked, moved, ["patient_id"], "left")
    marked = marked.withColumn("is_new", F.coalesce("is_new", F.lit(False)) | F.coalesce("moved", F.lit(False)))
    bucket = F.floor(F.unix_timestamp("admit_ts") / F.lit(3600))
    marked = previous_value(marked, "patient_id", ["admit_ts", "event_id"], "is_new", "prev_is_new", bucket)
    groups = (
        marked.where(F.col("is_new") | F.coalesce(F.col("prev_is_new"), F.lit(False)))
        .select(report_date("admit_ts").alias("report_date"), "ward")
        .unionByName(changed.select(report_date("admit_ts").alias("report_date"), "ward"))
        .distinct()
    )
    groups = groups.checkpoint()
    in_range = dated.where(within_days("admit_ts", groups)).withColumn("report_date", report_date("admit_ts"))
    in_groups = stored_rows_for_keys(in_range, groups, ["report_date", "ward"])
    flags = gold.flag_readmissions(stored_rows_for_keys(dated, in_groups, ["patient_id"]))
    flags = stored_rows_for_keys(flags.withColumn("report_date", report_date("admit_ts")), groups, ["report_date", "ward"])
    counts = gold.readmission_counts(flags.drop("report_date"))
    _upsert_kpi(lake, "kpi_readmission_risk", counts, ["report_date", "ward"], groups)


def refresh_bed_board(lake: Lake, inserted_bed_facts: DataFrame) -> None:
    """Recompute the rows of the beds that newly inserted events name."""
    touched = inserted_bed_facts.select("bed_id").distinct().checkpoint()
    rows = beds.bed_board(stored_rows_for_keys(read_facts(lake, "fact_bed_utilization"), touched, ["bed_id"]))
    upsert_table(lake, "bed_board", rows, ["bed_id"], beds.BOARD_SCHEMA, replaced=touched)


KPI_REFRESHERS: dict[str, tuple[str, Callable[[Lake, DataFrame], None]]] = {
    "kpi_bed_utilization": ("fact_bed_utilization", refresh_bed_kpi),
    "bed_board": ("fact_bed_utilization", refresh_bed_board),
    "kpi_er_wait_times": ("fact_admissions", refresh_er_kpi),
    "kpi_readmission_risk": ("fact_admissions", refresh_readmission_kpi),
}


def build_kpi(lake: Lake, name: str) -> None:
    """Write a KPI table from the maintained facts, replacing what was there."""
    if name == "kpi_bed_utilization":
        rows = gold.kpi_bed_utilization(read_facts(lake, "fact_bed_utilization"))
    elif name == "kpi_er_wait_times":
        rows = gold.kpi_er_wait_times(read_facts(lake, "fact_admissions"))
    else:
        rows = gold.kpi_readmission_risk(read_facts(lake, "fact_admissions"))
    lake.overwrite(rows.select(*GOLD_SCHEMAS[name].fieldNames()), name)


def merge_and_refresh_kpi(lake: Lake, name: str, new_rows: DataFrame, batch_id: int) -> None:
    """Fold new landing rows into the KPI's fact table, then refresh the affected rows."""
    fact_name, refresher = KPI_REFRESHERS[name]
    inserted = merge_facts(lake, fact_name, new_rows, batch_id)
    refresher(lake, inserted)


def merge_landed(
    lake: Lake, landing: dict[str, DataFrame], batch_id: int, as_of=None
) -> None:
    """Fold rows landed since the last run into all eight maintained tables.

    ``landing`` holds only the new rows of each landing table. Facts go first,
    so the KPI refreshes see the inserted events; dimensions read only the new
    rows and their stored winners.
    """
    admissions = landing[ADMISSIONS.table]
    inserted_admissions = merge_facts(lake, "fact_admissions", admissions, batch_id)
    inserted_beds = merge_facts(lake, "fact_bed_utilization", landing[BED_EVENTS.table], batch_id)
    merge_dim_patients(lake, admissions, as_of)
    merge_dim_diagnoses(lake, landing[DIAGNOSES.table])
    merge_dim_physicians(lake, admissions, batch_id)
    refresh_bed_kpi(lake, inserted_beds)
    refresh_er_kpi(lake, inserted_admissions)
    refresh_readmission_kpi(lake, inserted_admissions)
