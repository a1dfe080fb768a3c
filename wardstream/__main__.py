"""Run wardstream jobs from the command line, for example with spark-submit.

    python -m wardstream refresh DATA_DIR TARGET [--as-of TIME] [--database DB]
    python -m wardstream merge DATA_DIR TARGET --since TIME --batch-id N
    python -m wardstream land BUS_DIR TARGET [--kafka-servers HOSTS --topics A,B,C]
    python -m wardstream compact TARGET
    python -m wardstream show JOB DATA_DIR [-n ROWS]

``refresh`` rebuilds the eight tables into TARGET, ``merge`` folds rows landed
since TIME into them, ``land`` drains the bus into the landing tables under
TARGET (resuming from its checkpoint there), ``compact`` merges the small files
that landing leaves there, and ``show`` prints the result of a read-only job such as ``readmission_report``.
"""

from __future__ import annotations

import argparse

from wardstream import jobs
from wardstream.session import build_session
from wardstream.sources.lake import Lake
from wardstream.streaming import ingest

READ_ONLY_JOBS = (
    "fact_admissions", "fact_bed_utilization", "dim_patients", "dim_diagnoses", "dim_physicians",
    "kpi_bed_utilization", "kpi_er_wait_times", "flag_readmissions", "kpi_readmission_risk",
    "readmission_risk_for_range", "bed_utilization_report", "er_wait_report", "readmission_report",
    "latest_bed_kpi_rows", "latest_er_kpi_rows", "latest_readmission_kpi_rows",
    "bronze_quality_summary", "conflicting_event_copies", "diagnosis_category_mismatches",
    "late_arrival_profile", "table_row_counts", "route_by_topic",
)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="wardstream", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("refresh", help="rebuild the cleaned and KPI tables")
    r.add_argument("data_dir")
    r.add_argument("target")
    r.add_argument("--as-of", help="time to stamp dimension rows with; now by default")
    r.add_argument("--database")

    m = sub.add_parser("merge", help="fold rows landed since a time into the tables")
    m.add_argument("data_dir")
    m.add_argument("target")
    m.add_argument("--since", required=True)
    m.add_argument("--batch-id", type=int, required=True)
    m.add_argument("--as-of", default=None)

    land = sub.add_parser("land", help="drain pending bus messages into the landing tables")
    land.add_argument("bus")
    land.add_argument("target")
    land.add_argument("--kafka-servers")
    land.add_argument("--topics", help="comma-separated topics to subscribe to (Kafka only)")
    land.add_argument("--database")

    c = sub.add_parser("compact", help="merge the small files of the landing tables")
    c.add_argument("target")

    d = sub.add_parser("daily", help="land pending messages, then rebuild the tables; run it again to continue")
    d.add_argument("data_dir")
    d.add_argument("target")
    d.add_argument("--as-of")

    s = sub.add_parser("show", help="print the result of a read-only job")
    s.add_argument("job", choices=READ_ONLY_JOBS)
    s.add_argument("data_dir")
    s.add_argument("-n", type=int, default=20)
    return p


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    args = _parser().parse_args(argv)
    spark = build_session()
    if args.command == "refresh":
        jobs.refresh_tables(spark, args.data_dir, args.as_of, args.database, target_root=args.target).show()
    elif args.command == "merge":
        jobs.merge_landed_since(
            spark, args.data_dir, args.target, args.since, args.batch_id, args.as_of
        ).show()
    elif args.command == "land":
        lake = Lake(spark, args.target)
        ingest.create_landing_tables(lake, args.database)
        if args.kafka_servers:
            options = {"kafka.bootstrap.servers": args.kafka_servers, "subscribe": args.topics}
            messages = ingest.read_message_stream(spark, args.bus, "kafka", options)
        else:
            messages = ingest.read_message_stream(spark, args.bus)
        ingest.stream_to_bronze(messages, lake, f"{lake.root}/_checkpoints/landing").show()
    elif args.command == "compact":
        jobs.compact_landing_tables(spark, args.target).show()
    elif args.command == "daily":
        jobs.drain_and_refresh(spark, args.data_dir, args.as_of, args.target).show()
    else:
        getattr(jobs, args.job)(spark, args.data_dir).show(args.n, truncate=False)


if __name__ == "__main__":
    main()
