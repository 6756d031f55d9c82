"""How both alert reports would change under other windows and limits.

All settings are tried in one pass.  Samples are first summed up in panes, short
stretches of time that every setting's windows are made of, so the raw samples are
read and shuffled once however many settings there are.  Each pane is then handed
to the windows that hold it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.parsing import floor_to
from pulsegrid.functions.rounding import round_half_up_exact
from pulsegrid.operators.alerts import (
    CPU_LIMIT,
    DISK_LIMIT,
    MEM_LIMIT,
    NET_LIMIT,
    CpuMemLimits,
    NetDiskLimits,
    cpu_mem_alert,
    net_disk_alert,
)
from pulsegrid.operators.windows import covering_starts, first_sample_last_start, second_bounds
from pulsegrid.plans.cpu_mem import per_second_pairs
from pulsegrid.plans.net_disk import matched_once
from pulsegrid.sources.tables import read_landed


@dataclass(frozen=True)
class AlertSetting:
    """Name, window size and slide in seconds, and the alert limits of both reports."""

    setting: str
    size: int = 30
    slide: int = 10
    cpu: float = CPU_LIMIT
    mem: float = MEM_LIMIT
    net: float = NET_LIMIT
    disk: float = DISK_LIMIT


DEFAULT_SETTINGS = (
    AlertSetting("reference"),
    AlertSetting("minute", 60, 60),
    AlertSetting("strict", 30, 10, 90.0, 80.0, 6000.0, 6000.0),
)


def pane_seconds(settings: Sequence[AlertSetting]) -> int:
    """Length of the longest pane that all windows of all settings are made of."""
    return math.gcd(*(n for s in settings for n in (s.size, s.slide)))


def _for_each(settings: Sequence[AlertSetting]):
    """The settings as rows to explode: their fields become columns."""
    names = list(AlertSetting.__dataclass_fields__)
    rows = [F.struct(*(F.lit(v).cast(_TYPES.get(n, "double")).alias(n) for n, v in zip(names, astuple(s)))) for s in settings]
    return F.inline(F.array(*rows))


_TYPES = {"setting": "string", "size": "long", "slide": "long"}


def cpu_mem_trial(per_second: DataFrame, settings: Sequence[AlertSetting]) -> DataFrame:
    """Report 1's windows by setting, server and alert, from per-second pair totals."""
    pane = pane_seconds(settings)
    sums = ["cpu_sum", "cpu_count", "mem_sum", "mem_count"]
    bounds = second_bounds(per_second)
    framed = per_second.filter("second IS NOT NULL").crossJoin(F.broadcast(bounds))
    start = F.col("lo") + floor_to(F.col("second") - F.col("lo"), pane)
    panes = framed.groupBy("server_id", "lo", "hi", start.alias("pane")).agg(*(F.sum(c).alias(c) for c in sums))
    tried = panes.select("*", _for_each(settings))
    last = first_sample_last_start("lo", "hi", F.col("slide"))
    starts = covering_starts("pane", F.col("size"), F.col("slide"), F.col("lo"), F.col("lo"), last)
    windows = tried.select("setting", "cpu", "mem", "server_id", *sums, F.explode(starts).alias("win_start"))
    totals = windows.groupBy("setting", "cpu", "mem", "server_id", "win_start").agg(*(F.sum(c).alias(c) for c in sums))
    cpu, mem = (round_half_up_exact(F.when(F.col(f"{m}_count") > 0, F.col(f"{m}_sum") / F.col(f"{m}_count"))) for m in ("cpu", "mem"))
    alert = cpu_mem_alert(cpu, mem, CpuMemLimits(F.col("cpu"), F.col("mem")))
    labelled = totals.select("setting", "server_id", F.when(alert == "", "none").otherwise(alert).alias("alert"))
    return labelled.groupBy("setting", "server_id", "alert").agg(F.count(F.lit(1)).alias("windows"))


def net_disk_trial(matched: DataFrame, settings: Sequence[AlertSetting]) -> DataFrame:
    """Report 2's windows by setting, server and alert, from matched samples.

    The report also has the windows without samples, for every server.  They are
    counted, not made: each server starts with all windows of the range as empty
    ones, and every window that holds a sample moves from there to its own alert.
    """
    pane = pane_seconds(settings)
    bounds = F.broadcast(second_bounds(matched))
    limits = NetDiskLimits(F.col("net"), F.col("disk"))
    empty = F.coalesce(net_disk_alert(F.lit(0.0), F.lit(0.0), limits), F.lit("none")).alias("alert")
    first, last = floor_to("lo", F.col("slide")), floor_to("hi", F.col("slide"))
    every = matched.select("server_id").distinct().crossJoin(bounds).select("*", _for_each(settings)).select(
        "setting", "server_id", empty, F.coalesce((last - first) / F.col("slide") + 1, F.lit(0)).cast("long").alias("windows"))
    # A NULL server has no samples of its own in the report.
    timed = matched.filter("second IS NOT NULL AND server_id IS NOT NULL")
    panes = timed.groupBy("server_id", floor_to("second", pane).alias("pane")).agg(
        F.max("net_in").alias("net_in"), F.max("disk_io").alias("disk_io"))
    tried = panes.crossJoin(bounds).select("*", _for_each(settings))
    starts = covering_starts("pane", F.col("size"), F.col("slide"), 0, first, last)
    peaks = tried.select("setting", "net", "disk", "server_id", "net_in", "disk_io", F.explode(starts).alias("win_start"))
    peaks = peaks.groupBy("setting", "net", "disk", "server_id", "win_start").agg(
        F.coalesce(F.max("net_in"), F.lit(0.0)).alias("net_in"), F.coalesce(F.max("disk_io"), F.lit(0.0)).alias("disk_io"))
    own = F.coalesce(net_disk_alert("net_in", "disk_io", limits), F.lit("none")).alias("alert")
    moved = F.array(F.struct(own, F.lit(1).cast("long").alias("windows")), F.struct(empty, F.lit(-1).cast("long").alias("windows")))
    counted = every.unionByName(peaks.select("setting", "server_id", F.inline(moved)))
    return counted.groupBy("setting", "server_id", "alert").agg(F.sum("windows").alias("windows")).filter("windows > 0")


def settings_trial(landed: dict[str, DataFrame], settings: Sequence[AlertSetting] = DEFAULT_SETTINGS) -> DataFrame:
    """Windows and servers per setting, report and alert ('none' for windows without one)."""
    if len({s.setting for s in settings}) < len(settings):
        raise ValueError("settings need different names")
    by_report = {
        "cpu_mem": cpu_mem_trial(per_second_pairs(landed["cpu"], landed["mem"]), settings),
        "net_disk": net_disk_trial(matched_once(landed["net"], landed["disk"]), settings),
    }
    one, two = (df.select("setting", F.lit(report).alias("report"), "alert", "windows") for report, df in by_report.items())
    return one.unionByName(two).groupBy("setting", "report", "alert").agg(
        F.sum("windows").alias("windows"), F.count(F.lit(1)).alias("servers"))


def alert_settings_trial(spark: SparkSession, root: str, settings: Sequence[AlertSetting] = DEFAULT_SETTINGS) -> DataFrame:
    """How many windows and servers alert under each setting."""
    return settings_trial({m: read_landed(spark, root, m) for m in ("cpu", "mem", "net", "disk")}, settings)
