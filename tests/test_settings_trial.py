"""Tried settings give the counts of full reports with these settings."""

import pytest
from pyspark.sql import functions as F

from pulsegrid.operators.alerts import CpuMemLimits, NetDiskLimits
from pulsegrid.plans import cpu_mem, net_disk
from pulsegrid.plans.settings_trial import AlertSetting, alert_settings_trial, pane_seconds, settings_trial
from pulsegrid.sources.tables import read_landed

# Windows of any length, windows with gaps between them, and limits that empty windows exceed.
SETTINGS = (
    AlertSetting("reference"), AlertSetting("minute", 60, 60, 70.0, 60.0, 3000.0, 3000.0),
    AlertSetting("sparse", 5, 20, 50.0, 50.0, 100.0, 100.0), AlertSetting("odd", 35, 15, 10.0, 99.0, -1.0, 4000.0),
)


def _counted(report, setting, rows):
    label = F.when(F.coalesce("alert", F.lit("")) == "", "none").otherwise(F.col("alert"))
    servers = F.countDistinct(F.coalesce("server_id", F.lit("\0")))
    found = rows.groupBy(label.alias("label")).agg(F.count(F.lit(1)), servers).collect()
    return {(setting, report, *r) for r in found}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_counts_equal_full_reports(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    cpu, mem, net, disk = (read_landed(spark, root, m) for m in ("cpu", "mem", "net", "disk"))
    want = set()
    for s in SETTINGS:
        one = cpu_mem.CpuMemSettings(s.size, s.slide, CpuMemLimits(s.cpu, s.mem))
        two = net_disk.NetDiskSettings(s.size, s.slide, NetDiskLimits(s.net, s.disk))
        want |= _counted("cpu_mem", s.setting, cpu_mem.report_by_epoch(cpu, mem, one))
        want |= _counted("net_disk", s.setting, net_disk.report_by_epoch(net, disk, two))
    assert {tuple(r) for r in alert_settings_trial(spark, root, SETTINGS).collect()} == want


def test_settings_without_samples(spark, data_dir, tmp_path):
    for m in ("cpu", "mem", "net", "disk"):
        read_landed(spark, f"{data_dir}/sf0.001", m).limit(0).write.parquet(f"{tmp_path}/{m}_landed.parquet")
    assert alert_settings_trial(spark, str(tmp_path)).count() == 0


def test_panes():
    assert pane_seconds(SETTINGS) == 5
    with pytest.raises(ValueError, match="names"):
        settings_trial({}, (AlertSetting("a"), AlertSetting("a", 60)))
