"""The daily refresh: rebuild the cleaned tables, then the KPI tables.

Each step overwrites whole tables and then counts the stored rows (not the
plan, which would run it a second time). The cleaned tables are written in the
layout the incremental merges continue from (``wardstream.plans.incremental``).
KPI tables hold one row per day (and ward), small at any scale, so they are
stored unpartitioned rather than as thousands of one-day files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardstream.plans import compaction, gold, incremental, silver
from wardstream.plans.gold import GOLD_COLUMNS, GOLD_SCHEMAS
from wardstream.sources.feeds import ADMISSIONS, BED_EVENTS, DIAGNOSES, FEEDS, Feed
from wardstream.sources.lake import Lake

SILVER_TABLES = ("dim_patients", "dim_diagnoses", "dim_physicians", "fact_admissions", "fact_bed_utilization")
GOLD_TABLES = ("kpi_bed_utilization", "kpi_er_wait_times", "kpi_readmission_risk")
# The columns that belong to each table; the cleaned ones are stored with more, for merges to continue from.
TABLE_COLUMNS = {
    "dim_patients": silver.DIM_PATIENTS_COLUMNS,
    "dim_diagnoses": silver.DIM_DIAGNOSES_COLUMNS,
    "dim_physicians": silver.DIM_PHYSICIANS_COLUMNS,
    "fact_admissions": silver.FACT_ADMISSIONS_COLUMNS,
    "fact_bed_utilization": silver.FACT_BED_COLUMNS,
    **GOLD_COLUMNS,
}


def landing_table(lake: Lake, feed: Feed) -> DataFrame:
    """A landing table with exactly its landing columns (storage columns dropped)."""
    return compaction.landing_rows_of(lake, feed)


def landing_tables(lake: Lake) -> dict[str, DataFrame]:
    """The three landing tables of a folder, by table name."""
    return {f.table: landing_table(lake, f) for f in FEEDS}


def write_silver(landing: dict[str, DataFrame], out: Lake, as_of=None) -> None:
    """Write the five cleaned tables in the layout incremental merges continue from."""
    admissions = landing[ADMISSIONS.table]
    incremental.build_dim_patients(out, admissions, as_of)
    incremental.build_dim_diagnoses(out, landing[DIAGNOSES.table])
    incremental.build_dim_physicians(out, admissions)
    incremental.build_facts(out, "fact_admissions", admissions)
    incremental.build_facts(out, "fact_bed_utilization", landing[BED_EVENTS.table])


def write_gold(admission_facts: DataFrame, bed_facts: DataFrame, out: Lake) -> None:
    """Overwrite the three KPI tables from the fact tables."""
    kpis = {
        "kpi_bed_utilization": gold.kpi_bed_utilization(bed_facts),
        "kpi_er_wait_times": gold.kpi_er_wait_times(admission_facts),
        "kpi_readmission_risk": gold.kpi_readmission_risk(admission_facts),
    }
    for name, rows in kpis.items():
        out.overwrite(rows.select(*GOLD_SCHEMAS[name].fieldNames()), name)


def build_silver_tables(landing: dict[str, DataFrame], out: Lake, as_of=None) -> DataFrame:
    """Overwrite the five cleaned tables from the landing tables; return stored row counts.

    A rerun after a failure repairs partial writes, since each table is
    rewritten whole from the landing tables.
    """
    write_silver(landing, out, as_of)
    return out.row_counts(SILVER_TABLES)


def build_gold_tables(admission_facts: DataFrame, bed_facts: DataFrame, out: Lake) -> DataFrame:
    """Overwrite the three KPI tables from the fact tables; return stored row counts."""
    write_gold(admission_facts, bed_facts, out)
    return out.row_counts(GOLD_TABLES)


def refresh_tables(
    landing: dict[str, DataFrame],
    out: Lake,
    as_of=None,
    retries: int = 1,
) -> DataFrame:
    """Cleaned tables, then KPI tables from the stored facts; eight stored row counts.

    KPI tables start only after all five cleaned tables are written. A failed
    attempt is retried ``retries`` times; every write is an overwrite, so a
    retry repairs whatever the failed attempt left.
    """
    attempt = 0
    while True:
        try:
            write_silver(landing, out, as_of)
            write_gold(
                incremental.read_facts(out, "fact_admissions"),
                incremental.read_facts(out, "fact_bed_utilization"),
                out,
            )
            return out.row_counts(SILVER_TABLES + GOLD_TABLES)
        except Exception:
            attempt += 1
            if attempt > retries:
                raise
