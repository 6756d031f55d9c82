"""Writing reports and quarantine tables.

A report is replaced as a whole on every run.  ``single_file=True`` gives one
headered, ordered CSV file (one writer task, for small reports such as a
day of a fleet); with ``single_file=False`` each task writes its range of the
ordered report, so part files read back in name order keep the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pulsegrid.session import observed_rows
from pulsegrid.sources.csv_io import EXACT_TEXT


def write_report(report: DataFrame, path: str, single_file: bool = True, fmt: str = "csv") -> int:
    """Overwrite ``path`` with the report and return the number of rows written.

    The count is taken with ``observe`` while writing, so the report is
    computed once.  Empty strings and NULLs stay distinct in CSV text: an
    empty string is written as ``""`` and NULL as nothing.  A single file keeps
    the report's order: rows are numbered by it before they meet in one task.
    """
    obs = Observation("report_rows")
    out = report.observe(obs, F.count(F.lit(1)).alias("rows"))
    if single_file:
        numbered = out.withColumn("_place", F.monotonically_increasing_id())
        out = numbered.repartition(1).sortWithinPartitions("_place").drop("_place")
    writer = out.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**EXACT_TEXT).csv(path)
    else:
        writer.format(fmt).save(path)
    return observed_rows(obs)


def read_report_file(spark: SparkSession, path: str) -> DataFrame:
    """A report written as a single CSV file, all fields as text, with ``line``: each record's place in it from 1."""
    # A file whose text may hold line breaks is read by one task, so its rows are numbered in order.
    rows = spark.read.options(**EXACT_TEXT, multiLine=True).csv(path)
    return rows.withColumn("line", F.monotonically_increasing_id() + 1)


def write_quarantine(rejects: DataFrame, path: str) -> DataFrame:
    """Write the rejected rows as a new quarantine table and return it."""
    rejects.write.parquet(path)
    return rejects.sparkSession.read.parquet(path)
