"""Both alert reports from landed CSV files to published CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.plans.cpu_mem import CpuMemSettings, cpu_mem_report
from pulsegrid.plans.net_disk import NetDiskSettings, write_net_disk_report
from pulsegrid.sources.csv_io import read_landed_csv
from pulsegrid.sources.report_sink import read_report_file, write_report


def publish_csv_reports(
    spark: SparkSession, landed: str, out: str,
    cpu_mem: CpuMemSettings = CpuMemSettings(), net_disk: NetDiskSettings = NetDiskSettings(),
) -> None:
    """Compute both reports from the CSV tables under ``landed`` and replace them under ``out``.

    ``landed`` holds a folder of headered CSV files for each table (``cpu_landed``, ...), as the
    consumers leave them. Each report becomes one ordered, headered file, in ``cpu_mem_report``
    and ``net_disk_report``. Without any network or disk sample the latter is empty and an ``EmptyInputError`` follows.
    """
    cpu, mem, net, disk = (read_landed_csv(spark, f"{landed}/{m}_landed", m) for m in ("cpu", "mem", "net", "disk"))
    write_report(cpu_mem_report(cpu, mem, cpu_mem), f"{out}/cpu_mem_report")
    write_net_disk_report(net, disk, f"{out}/net_disk_report", settings=net_disk)


def read_csv_reports(spark: SparkSession, out: str) -> DataFrame:
    """Both published reports, one row per record with its place in its file."""
    measures = {"cpu_mem": ("avg_cpu", "avg_mem"), "net_disk": ("max_net_in", "max_disk_io")}
    one, two = (
        read_report_file(spark, f"{out}/{report}_report").select(
            F.lit(report).alias("report"), "line", "server_id", "window_start", "window_end",
            F.col(a).cast("double").alias("measure_a"), F.col(b).cast("double").alias("measure_b"),
            F.nullif(F.col("alert"), F.lit("")).alias("alert"))
        for report, (a, b) in measures.items()
    )
    return one.unionByName(two)
