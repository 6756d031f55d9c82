"""Plan shapes of the reports, and the CSV round trip of landing and reporting."""

import os
import tempfile

from pyspark.sql import functions as F

from pulsegrid.plans import cpu_mem, net_disk
from pulsegrid.plans.cpu_mem import cpu_mem_report
from pulsegrid.plans.net_disk import net_disk_report
from pulsegrid.sources.csv_io import read_wide_csv
from pulsegrid.operators.pairing import pair_totals
from pulsegrid.sources.tables import read_landed, read_wide
from support import normalized


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_have_no_python_and_no_range_join(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for df in (cpu_mem.cpu_mem_alerts(spark, folder), net_disk.net_disk_alerts(spark, folder)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "CartesianProduct" not in plan
        # The only nested-loop join attaches the one-row bounds; no window list is joined by range.
        for line in plan.splitlines():
            if "NestedLoopJoin" in line:
                assert "Cross" in line and "BuildRight" in line


def test_scans_are_pruned_and_filtered(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    pairing = _plan(pair_totals(read_landed(spark, folder, "cpu"), read_landed(spark, folder, "mem")))
    assert "PushedFilters: [IsNotNull(ts), IsNotNull(server_id)]" in pairing
    # The bounds of the report read only the second column of the written per-key totals.
    assert "ReadSchema: struct<second:bigint>" in _plan(cpu_mem.cpu_mem_alerts(spark, folder))


def test_wide_csv_binds_columns_by_name(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    wide = read_wide(spark, folder)
    out = tempfile.mkdtemp(prefix="pulsegrid-wide-") + "/wide"
    # Reordered columns plus an extra one: binding must still be by name.
    wide.select("disk_io", "collector", "server_id", F.lit("x").alias("extra"), "net_in", "ts", "mem_pct",
                "cpu_pct").write.option("header", True).option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False).csv(out)
    back = read_wide_csv(spark, out)
    assert back.columns == wide.columns
    assert normalized(tuple(r) for r in back.collect()) == normalized(tuple(r) for r in wide.collect())
    assert os.path.isdir(out)
