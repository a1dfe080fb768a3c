"""Dashboard views of the KPI tables: sorted reads and newest-rows panels.

The KPI tables are stored unordered; these views impose the order dashboards
show, with NULLs last in every sort key. ``latest_kpi_rows`` is a top-n read,
planned by Spark as a bounded ``TakeOrderedAndProject`` rather than a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LATEST_ROWS = 20


def bed_utilization_report(kpi: DataFrame) -> DataFrame:
    """Newest day first, fullest ward first, then ward name."""
    return kpi.orderBy(
        F.col("report_date").desc_nulls_last(),
        F.col("utilization_pct").desc_nulls_last(),
        F.col("ward").asc_nulls_last(),
    )


def er_wait_report(kpi: DataFrame) -> DataFrame:
    """Newest day first."""
    return kpi.orderBy(F.col("report_date").desc_nulls_last())


def readmission_report(kpi: DataFrame) -> DataFrame:
    """Newest day first, highest readmission rate first, then ward name."""
    return kpi.orderBy(
        F.col("report_date").desc_nulls_last(),
        F.col("readmission_rate_pct").desc_nulls_last(),
        F.col("ward").asc_nulls_last(),
    )


def latest_kpi_rows(kpi: DataFrame, n: int = DEFAULT_LATEST_ROWS) -> DataFrame:
    """The first ``n`` rows by day descending, then ward ascending where there is a ward."""
    order = [F.col("report_date").desc_nulls_last()]
    if "ward" in kpi.columns:
        order.append(F.col("ward").asc_nulls_last())
    return kpi.orderBy(*order).limit(n)
