"""The command-line entry runs the refresh, a merge and a report."""

from __future__ import annotations

from wardstream.__main__ import main
from wardstream.plans import incremental
from wardstream.sources.lake import Lake


def test_refresh_merge_and_show(spark, sf_small, scratch, capsys):
    target = f"{scratch}/tables"
    main(["refresh", sf_small, target, "--as-of", "2026-03-01 00:00:00"])
    main(["merge", sf_small, target, "--since", "2026-03-01 00:00:00", "--batch-id", "1"])
    main(["show", "latest_er_kpi_rows", sf_small, "-n", "5"])
    out = capsys.readouterr().out
    assert "dim_patients" in out and "kpi_readmission_risk" in out and "er_admission_count" in out
    facts = incremental.read_facts(Lake(spark, target), "fact_admissions")
    assert facts.count() == facts.select("event_id").distinct().count()
