"""Command line: the steps from samples to reports, and all other jobs.

    python -m pulsegrid publish --tables /data/telemetry --kafka broker:9092
    python -m pulsegrid land cpu_mem --kafka broker:9092 --sink /lake --checkpoint /lake/_chk/cpu_mem --continuous
    python -m pulsegrid report net_disk --tables /lake --out /reports/net_disk --size 60 --slide 20
    python -m pulsegrid list
    python -m pulsegrid run correlated_alerts --tables /data/telemetry --out /reports/correlated --format csv --single-file

Instead of ``--kafka``, ``--captured`` names a folder of files that hold topic records.
CSV output has a header; ``--single-file`` writes one ordered part file.
Spark settings come from ``spark-submit`` or ``spark-defaults.conf`` as usual.
"""

from __future__ import annotations

import argparse
import datetime
import sys

from pulsegrid.operators.alerts import CpuMemLimits, NetDiskLimits
from pulsegrid.plans import (
    alert_views,
    chain,
    clusters,
    cpu_mem,
    delivery,
    history,
    landed,
    messages,
    net_disk,
    regular_series,
    repartition,
    settings_trial,
)
from pulsegrid.sources.csv_io import read_landed_csv
from pulsegrid.sources.report_sink import write_report
from pulsegrid.sources.tables import read_landed, read_wide
from pulsegrid.sources.topics import publish
from pulsegrid.streaming import jobs as streams
from pulsegrid.streaming.landing import start_landing
from pulsegrid.streaming.sources import drain, message_stream

# Jobs by name; each takes (spark, folder of tables) and returns a DataFrame.
JOBS = {
    "cpu_mem_alerts": cpu_mem.cpu_mem_alerts,
    "cpu_mem_alerts_dated": cpu_mem.cpu_mem_alerts_dated,
    "cpu_mem_window_averages": cpu_mem.cpu_mem_window_averages,
    "cpu_mem_run_summary": cpu_mem.cpu_mem_run_summary,
    "pair_cpu_mem": cpu_mem.paired_cpu_mem,
    "first_sample_window_spine": cpu_mem.first_sample_windows,
    "sample_cpu_mem_alerts": cpu_mem.cpu_mem_sample_alerts,
    "net_disk_alerts": net_disk.net_disk_alerts,
    "net_disk_report_preview": net_disk.net_disk_report_preview,
    "net_disk_run_summary": net_disk.net_disk_run_summary,
    "net_disk_window_maxima": net_disk.net_disk_window_maxima,
    "net_disk_alerts_bounded": net_disk.net_disk_alerts_bounded,
    "pair_net_disk": net_disk.matched_net_disk,
    "aligned_window_spine": net_disk.aligned_windows,
    "server_window_grid": net_disk.net_disk_grid,
    "sample_net_disk_alerts": net_disk.net_disk_sample_alerts,
    "publish_metrics": messages.publish_metrics,
    "read_wide_samples": messages.read_wide_samples,
    "decode_metric_messages": messages.decode_metric_messages,
    "message_rejects": messages.message_rejects,
    "metric_name_census": messages.metric_name_census,
    "message_delivery_audit": messages.message_delivery_audit,
    "late_messages": messages.late_messages,
    "ingest_reconciliation": messages.ingest_reconciliation,
    "collector_census": messages.collector_census,
    "active_servers_per_minute_approx": messages.active_servers_per_minute_approx,
    "wide_sample_window_stats": messages.wide_sample_window_stats,
    "landed_row_rejects": landed.landed_row_rejects,
    "duplicate_sample_keys": landed.duplicate_sample_keys,
    "dedup_landed_samples": landed.dedup_landed_samples,
    "server_activity": landed.server_activity,
    "compact_landed_tables": landed.compact_landed_tables,
    "hot_server_split_check": landed.hot_server_split_check,
    "sample_gaps": landed.sample_gaps,
    "minute_metric_stats": landed.minute_metric_stats,
    "hourly_fleet_rollup": landed.hourly_fleet_rollup,
    "metric_percentiles_approx": landed.metric_percentiles_approx,
    "metric_histograms": landed.metric_histograms,
    "zscore_outliers": landed.zscore_outliers,
    "ewma_smoothed_series": landed.ewma_smoothed_series,
    "baseline_threshold_alerts": landed.baseline_threshold_alerts,
    "server_id_variants": landed.server_id_variants,
    "sample_gaps_all_metrics": history.sample_gaps_all_metrics,
    "memory_leak_forecast": history.memory_leak_forecast,
    "wide_metric_history": history.wide_metric_history,
    "alert_settings_trial": settings_trial.alert_settings_trial,
    "republish_missing_messages": delivery.republish_missing_messages,
    "late_message_alert_changes": delivery.late_message_alert_changes,
    "server_load_clusters": clusters.server_load_clusters,
    "alert_counts_by_server": alert_views.alert_counts_by_server,
    "top_alerting_servers": alert_views.top_alerting_servers,
    "net_disk_alert_incidents": alert_views.net_disk_alert_incidents,
    "cpu_mem_alert_incidents": alert_views.cpu_mem_alert_incidents,
    "alert_state_changes": alert_views.alert_state_changes,
    "correlated_alerts": alert_views.correlated_alerts,
    "server_alert_seconds": alert_views.server_alert_seconds,
    "hourly_alert_summary": alert_views.hourly_alert_summary,
    "fleet_alert_storms": alert_views.fleet_alert_storms,
    "regular_metric_series": regular_series.regular_metric_series,
    "repartition_message_log": repartition.repartition_message_log,
    "wide_to_alert_reports": chain.wide_to_alert_reports,
    "alerts_from_message_log": chain.alerts_from_message_log,
    "land_cpu_mem": streams.land_cpu_mem,
    "land_net_disk": streams.land_net_disk,
    "stream_land_by_metric": streams.stream_land_by_metric,
    "stream_publish_metrics": streams.stream_publish_metrics,
    "stream_net_disk_window_alerts": streams.stream_net_disk_window_alerts,
    "stream_cpu_mem_window_alerts": streams.stream_cpu_mem_window_alerts,
    "stream_replay_dedup": streams.stream_replay_dedup,
    "stream_minute_message_counts": streams.stream_minute_message_counts,
    "stream_lateness_monitor": streams.stream_lateness_monitor,
    "stream_alerts_with_watermark": streams.stream_alerts_with_watermark,
}


def run(spark, job: str, tables: str, out: str, fmt: str = "parquet", single_file: bool = False) -> int:
    """Run ``job`` over ``tables`` and overwrite ``out`` with its result; returns the row count."""
    return write_report(JOBS[job](spark, tables), out, single_file=single_file, fmt=fmt)


def publish_samples(spark, tables: str, date_text: str, captured: str | None, kafka: str | None) -> int:
    """Publish all wide samples in ``tables`` as metric messages; returns how many."""
    return publish(messages.publish_messages(read_wide(spark, tables), date_text), captured, _broker(kafka))


def land(spark, args: argparse.Namespace) -> None:
    """Land one consumer's topics, until all there is has landed or, with ``--continuous``, for good."""
    topics = [f"topic-{m}" for m in args.consumer.split("_")]
    stream = (message_stream(spark, fmt="kafka", topics=topics, options=_broker(args.kafka)) if args.kafka
              else message_stream(spark, args.captured, glob="*.parquet"))
    drain(start_landing(stream, args.consumer, args.sink, args.checkpoint, available_now=not args.continuous,
                        dedup_positions=args.drop_repeats, fmt=args.format))


def report(spark, args: argparse.Namespace) -> int:
    """Write one of the two reports as CSV; returns its row count."""
    one, two = args.report.split("_")
    read = (lambda m: read_landed_csv(spark, f"{args.tables}/{m}_landed", m)) if args.csv else (
        lambda m: read_landed(spark, args.tables, m))
    single = not args.part_files
    if args.report == "cpu_mem":
        limits = CpuMemLimits(*args.limits) if args.limits else CpuMemLimits()
        settings = cpu_mem.CpuMemSettings(args.size, args.slide, limits)
        return write_report(cpu_mem.cpu_mem_report(read(one), read(two), settings), args.out, single)
    limits = NetDiskLimits(*args.limits) if args.limits else NetDiskLimits()
    settings = net_disk.NetDiskSettings(args.size, args.slide, limits)
    return net_disk.write_net_disk_report(read(one), read(two), args.out, single, settings)


def _broker(servers: str | None) -> dict:
    return {"kafka.bootstrap.servers": servers} if servers else {}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pulsegrid", description="Telemetry alerting jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")

    def with_topics(p: argparse.ArgumentParser) -> None:
        where = p.add_mutually_exclusive_group(required=True)
        where.add_argument("--kafka", help="bootstrap servers of the Kafka cluster")
        where.add_argument("--captured", help="folder of files with topic records")

    p = sub.add_parser("publish", help="publish wide samples as metric messages")
    p.add_argument("--tables", required=True, help="folder holding wide_samples")
    p.add_argument("--date", type=datetime.date.fromisoformat, help="publishing date, YYYY-MM-DD (default: today, UTC)")
    with_topics(p)
    p = sub.add_parser("land", help="land the topics of one consumer as tables")
    p.add_argument("consumer", choices=["cpu_mem", "net_disk"])
    p.add_argument("--sink", required=True, help="folder of the landed tables")
    p.add_argument("--checkpoint", required=True, help="folder of the saved progress")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    p.add_argument("--drop-repeats", action="store_true", help="land one record per position of a captured log that repeats some")
    p.add_argument("--continuous", action="store_true", help="keep running instead of stopping at the end of the topics")
    with_topics(p)
    p = sub.add_parser("report", help="write one of the two alert reports as ordered CSV")
    p.add_argument("report", choices=["cpu_mem", "net_disk"])
    p.add_argument("--tables", required=True, help="folder holding the landed tables")
    p.add_argument("--csv", action="store_true", help="the landed tables are headered CSV files")
    p.add_argument("--out", required=True, help="output path (replaced)")
    p.add_argument("--size", type=int, default=30, help="window length in seconds")
    p.add_argument("--slide", type=int, default=10, help="seconds from one window to the next")
    p.add_argument("--limits", type=float, nargs=2, help="limits of the two measures")
    p.add_argument("--part-files", action="store_true", help="write ordered part files, for large fleets")
    p = sub.add_parser("run", help="run one job and write its result")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("--tables", required=True, help="folder holding the tables (<name>.parquet)")
    p.add_argument("--out", required=True, help="output path (replaced)")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv", "json", "orc"])
    p.add_argument("--single-file", action="store_true", help="write one ordered part file")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        print(*sorted(JOBS), sep="\n")
        return 0
    from pulsegrid.session import build_session

    spark = build_session(f"pulsegrid-{args.command}")
    try:
        if args.command == "publish":
            day = args.date or datetime.datetime.now(datetime.timezone.utc).date()
            print(f"{publish_samples(spark, args.tables, day.isoformat(), args.captured, args.kafka)} messages published")
        elif args.command == "land":
            land(spark, args)
        elif args.command == "report":
            print(f"{report(spark, args)} rows written to {args.out}")
        else:
            rows = run(spark, args.job, args.tables, args.out, args.format, args.single_file)
            print(f"{args.job}: {rows} rows written to {args.out}")
    except net_disk.EmptyInputError as empty:
        print(f"error: {empty}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
