"""Every job with a SQL statement of its result beside its code matches DuckDB on the test tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.compare import assert_same, duck_rows
from wardstream import jobs

SQL_DIR = Path(jobs.__file__).resolve().parent / "plans"
ORDERED = {
    "bed_utilization_report", "er_wait_report", "readmission_report",
    "latest_bed_kpi_rows", "latest_er_kpi_rows", "latest_readmission_kpi_rows",
}
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_matches_sql(spark, request, name, folder):
    if folder == "odd":
        from tests.conftest import data_root
        import os

        data_dir = os.path.join(data_root(), "odd")
    else:
        data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    duck = duck_rows((SQL_DIR / f"{name}.sql").read_text(), data_dir)
    assert df.columns == duck[0], f"{name}: columns {df.columns} != {duck[0]}"
    assert_same(df.collect(), duck, ordered=name in ORDERED, label=name)
