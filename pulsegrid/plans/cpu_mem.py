"""Report 1: cpu and memory averages over sliding windows, with alerts.

Pipeline: parse both landed tables -> pair rows on identical (time text,
server) -> take the first and last paired second over all servers -> assign
each pair to the windows lo, lo+10, ... (below hi) that hold it -> average
per server and window -> round half-up on the exact binary mean -> classify.

Physical shape: the pairs are never formed row by row.  Each table is
aggregated per (time text, server) first (counts and sums, combined map-side
before one shuffle per side), and the join then matches one row per key,
reusing that partitioning; a key with ``a`` cpu and ``b`` mem rows stands for
``a*b`` pairs.  These per-key totals are written once to the shared work
folder, because both the one-row bounds (broadcast) and the window aggregate
read them.  The window aggregate is one more shuffle.  There is no
nested-loop join between samples and windows and no Python UDF.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.labels import as_timestamp, clock_label
from pulsegrid.functions.parsing import parse_epoch_second
from pulsegrid.functions.rounding import round_half_up_exact
from pulsegrid.functions.sql_text import sql_clock, sql_round_exact, sql_second, sql_single, sql_ts
from pulsegrid.operators.alerts import CpuMemLimits, cpu_mem_alert
from pulsegrid.operators.pairing import pair_cpu_mem, pair_totals
from pulsegrid.operators.windows import (
    explode_windows,
    first_sample_last_start,
    first_sample_spine,
    second_bounds,
)
from pulsegrid.session import materialize
from pulsegrid.sources.tables import read_landed


@dataclass(frozen=True)
class CpuMemSettings:
    """Window size and slide in seconds, and the alert limits."""

    size: int = 30
    slide: int = 10
    limits: CpuMemLimits = field(default_factory=CpuMemLimits)


def per_second_pairs(cpu: DataFrame, mem: DataFrame) -> DataFrame:
    """Per-key pair totals, written once: both the bounds and the windows read them."""
    return materialize(pair_totals(cpu, mem), "cpu-mem-per-second")


def window_averages(per_second: DataFrame, settings: CpuMemSettings = CpuMemSettings()) -> DataFrame:
    """Unrounded averages per server and first-sample window, from per-key pair totals.

    Output: server_id, win_start, win_end, pairs, cpu_count, mem_count,
    avg_cpu, avg_mem (averages of the single-precision values, in double).
    """
    bounds = second_bounds(per_second)
    framed = per_second.crossJoin(F.broadcast(bounds))
    last = first_sample_last_start("lo", "hi", settings.slide)
    assigned = explode_windows(
        framed, "second", settings.size, settings.slide, origin=F.col("lo"),
        first=F.col("lo"), last=last,
        keep=["server_id", "pairs", "cpu_sum", "cpu_count", "mem_sum", "mem_count"])
    agg = assigned.groupBy("server_id", "win_start").agg(
        F.sum("pairs").alias("pairs"),
        F.sum("cpu_count").alias("cpu_count"),
        F.sum("mem_count").alias("mem_count"),
        F.sum("cpu_sum").alias("cpu_sum"),
        F.sum("mem_sum").alias("mem_sum"),
    )
    return agg.select(
        "server_id", "win_start", (F.col("win_start") + F.lit(settings.size).cast("long")).alias("win_end"),
        "pairs", "cpu_count", "mem_count",
        F.when(F.col("cpu_count") > 0, F.col("cpu_sum") / F.col("cpu_count")).alias("avg_cpu"),
        F.when(F.col("mem_count") > 0, F.col("mem_sum") / F.col("mem_count")).alias("avg_mem"),
    )


def report_by_epoch(cpu: DataFrame, mem: DataFrame, settings: CpuMemSettings = CpuMemSettings(),
                    per_second: DataFrame | None = None) -> DataFrame:
    """Rounded averages and alert per server and window, with epoch bounds."""
    per_second = per_second_pairs(cpu, mem) if per_second is None else per_second
    avgs = window_averages(per_second, settings)
    rounded = avgs.select(
        "server_id", "win_start", "win_end",
        round_half_up_exact("avg_cpu").alias("avg_cpu"),
        round_half_up_exact("avg_mem").alias("avg_mem"),
    )
    return rounded.withColumn("alert", cpu_mem_alert("avg_cpu", "avg_mem", settings.limits))


def cpu_mem_report(cpu: DataFrame, mem: DataFrame,
                   settings: CpuMemSettings = CpuMemSettings(), ordered: bool = True) -> DataFrame:
    """Report 1 with clock labels, ordered by server_id then window_start text (and the day, for equal labels)."""
    rep = report_by_epoch(cpu, mem, settings)
    rep = rep.orderBy("server_id", clock_label("win_start"), "win_start") if ordered else rep
    return rep.select(
        "server_id",
        clock_label("win_start").alias("window_start"),
        clock_label("win_end").alias("window_end"),
        "avg_cpu", "avg_mem", "alert",
    )


def cpu_mem_report_dated(cpu: DataFrame, mem: DataFrame,
                         settings: CpuMemSettings = CpuMemSettings()) -> DataFrame:
    """Report 1 with UTC timestamps as window bounds, so days never merge."""
    rep = report_by_epoch(cpu, mem, settings)
    return rep.select(
        "server_id",
        as_timestamp("win_start").alias("window_start"),
        as_timestamp("win_end").alias("window_end"),
        "avg_cpu", "avg_mem", "alert",
    ).orderBy("server_id", "window_start")


def cpu_mem_summary(cpu: DataFrame, mem: DataFrame,
                    settings: CpuMemSettings = CpuMemSettings()) -> DataFrame:
    """One-row run summary of report 1 (counts, range, windows, alerts)."""
    per_second = per_second_pairs(cpu, mem)
    counts = cpu.agg(F.count(F.lit(1)).alias("cpu_rows")).crossJoin(
        mem.agg(F.count(F.lit(1)).alias("mem_rows")))
    paired = per_second.agg(
        F.coalesce(F.sum("pairs"), F.lit(0)).cast("long").alias("paired_rows"),
        F.min("second").alias("min_second"),
        F.max("second").alias("max_second"),
        F.countDistinct("server_id").alias("servers"),
    )
    rep = report_by_epoch(cpu, mem, settings, per_second).agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count(F.when(F.col("alert") != "", True)).alias("alert_rows"),
    )
    lo, hi = F.col("min_second"), F.col("max_second")
    windows = F.coalesce(
        F.when(hi > lo, F.floor((hi - lo - F.lit(1)) / F.lit(settings.slide)) + 1),
        F.lit(0)).cast("long")
    return counts.crossJoin(paired).crossJoin(rep).select(
        "cpu_rows", "mem_rows", "paired_rows", "min_second", "max_second",
        windows.alias("windows"), "servers", "report_rows", "alert_rows",
        (F.col("paired_rows") == 0).alias("is_empty"),
    )


def sample_alerts(pairs: DataFrame, limits: CpuMemLimits = CpuMemLimits()) -> DataFrame:
    """Report 1's rule applied to each pair's own (rounded) values; alerting pairs only."""
    rounded = pairs.select(
        "server_id", "ts",
        round_half_up_exact("cpu_pct").alias("cpu_pct"),
        round_half_up_exact("mem_pct").alias("mem_pct"),
    )
    flagged = rounded.withColumn("alert", cpu_mem_alert("cpu_pct", "mem_pct", limits))
    return flagged.filter(F.col("alert") != "")


# Window origin of the fixed-origin variants: 2026-03-02 00:00:00 UTC, the
# publishing day of the sample fleet.
DEFAULT_ORIGIN = 1772409600


def cpu_mem_windows_from_totals(totals: DataFrame, origin: int = DEFAULT_ORIGIN, size: int = 30,
                                slide: int = 10) -> DataFrame:
    """Report 1 rows over windows [origin + slide*k, +size) from per-key cpu/mem totals."""
    keyed = totals.filter((F.col("cpu_rows") > 0) & (F.col("mem_rows") > 0)).select(
        "server_id", F.col("ts"),
        (F.col("cpu_rows") * F.col("mem_rows")).alias("pairs"),
        (F.col("mem_rows") * F.col("cpu_sum")).alias("cpu_sum"),
        (F.col("mem_rows") * F.col("cpu_valued")).alias("cpu_count"),
        (F.col("cpu_rows") * F.col("mem_sum")).alias("mem_sum"),
        (F.col("cpu_rows") * F.col("mem_valued")).alias("mem_count"),
    )
    keyed = keyed.withColumn("second", parse_epoch_second("ts"))
    assigned = explode_windows(keyed, "second", size, slide, origin=origin,
                               keep=["server_id", "cpu_sum", "cpu_count", "mem_sum", "mem_count"])
    agg = assigned.groupBy("server_id", "win_start", "win_end").agg(
        F.sum("cpu_sum").alias("cs"), F.sum("cpu_count").alias("cc"),
        F.sum("mem_sum").alias("ms"), F.sum("mem_count").alias("mc"))
    avg_cpu = round_half_up_exact(F.when(F.col("cc") > 0, F.col("cs") / F.col("cc")))
    avg_mem = round_half_up_exact(F.when(F.col("mc") > 0, F.col("ms") / F.col("mc")))
    rows = agg.select("server_id", "win_start", "win_end", avg_cpu.alias("avg_cpu"), avg_mem.alias("avg_mem"))
    return rows.select("server_id", F.timestamp_seconds("win_start").alias("window_start"),
                       F.timestamp_seconds("win_end").alias("window_end"), "avg_cpu", "avg_mem",
                       cpu_mem_alert("avg_cpu", "avg_mem").alias("alert"))


# Jobs over a folder of tables ------------------------------------------------

def cpu_mem_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Report 1 over the cpu and mem landed tables in ``root``."""
    return cpu_mem_report(read_landed(spark, root, "cpu"), read_landed(spark, root, "mem"))


def cpu_mem_alerts_dated(spark: SparkSession, root: str) -> DataFrame:
    """Report 1 with full window timestamps."""
    return cpu_mem_report_dated(read_landed(spark, root, "cpu"), read_landed(spark, root, "mem"))


def cpu_mem_window_averages(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded window averages with pair and value counts."""
    return window_averages(per_second_pairs(read_landed(spark, root, "cpu"), read_landed(spark, root, "mem")))


def cpu_mem_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row run summary of report 1."""
    return cpu_mem_summary(read_landed(spark, root, "cpu"), read_landed(spark, root, "mem"))


def paired_cpu_mem(spark: SparkSession, root: str) -> DataFrame:
    """Paired cpu and memory samples, as report 1 sees them before windowing."""
    return pair_cpu_mem(read_landed(spark, root, "cpu"), read_landed(spark, root, "mem"))


def first_sample_windows(spark: SparkSession, root: str,
                         settings: CpuMemSettings = CpuMemSettings()) -> DataFrame:
    """The window list of report 1."""
    totals = pair_totals(read_landed(spark, root, "cpu"), read_landed(spark, root, "mem"))
    return first_sample_spine(second_bounds(totals), settings.size, settings.slide)


def cpu_mem_sample_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Report 1's rule applied to every paired sample."""
    return sample_alerts(paired_cpu_mem(spark, root))


# Reference SQL (DuckDB, tables registered as views by name) ------------------


_PAIRS_SQL = f"""
c AS (SELECT ts, server_id, {sql_single('cpu_pct')} AS cpu FROM cpu_landed),
m AS (SELECT ts, server_id, {sql_single('mem_pct')} AS mem FROM mem_landed),
p AS (SELECT c.server_id, c.ts, {sql_second('c.ts')} AS sec, c.cpu, m.mem
      FROM c JOIN m ON c.ts = m.ts AND c.server_id = m.server_id),
b AS (SELECT min(sec) AS lo, max(sec) AS hi FROM p),
spine AS (SELECT unnest(range(lo, hi, 10)) AS s FROM b WHERE hi > lo)"""

_WINDOWS_SQL = """
w AS (
  SELECT p.server_id, spine.s, count(*) AS pairs, count(p.cpu) AS cpu_count, count(p.mem) AS mem_count,
         avg(p.cpu::DOUBLE) AS avg_cpu, avg(p.mem::DOUBLE) AS avg_mem
  FROM p JOIN spine ON p.sec >= spine.s AND p.sec < spine.s + 30
  GROUP BY p.server_id, spine.s)"""

_ALERT_SQL = """
  CASE WHEN avg_cpu >= 81.48 AND avg_mem > 72.92 THEN 'High CPU + Memory stress'
       WHEN avg_cpu >= 81.48 AND avg_mem <= 72.92 THEN 'CPU spike suspected'
       WHEN avg_mem > 72.92 AND avg_cpu < 81.48 THEN 'Memory saturation suspected'
       ELSE '' END"""

# Report 1 as a literal range join between pairs and the window list.
CPU_MEM_ALERTS_SQL = f"""
WITH {_PAIRS_SQL}, {_WINDOWS_SQL},
r AS (SELECT server_id, s, {sql_round_exact('avg_cpu')} AS avg_cpu, {sql_round_exact('avg_mem')} AS avg_mem FROM w)
SELECT server_id, {sql_clock('s')} AS window_start, {sql_clock('s + 30')} AS window_end,
       avg_cpu, avg_mem, {_ALERT_SQL} AS alert
FROM r ORDER BY server_id, window_start
"""

# Report 1 with timestamp window bounds.
CPU_MEM_ALERTS_DATED_SQL = f"""
WITH {_PAIRS_SQL}, {_WINDOWS_SQL},
r AS (SELECT server_id, s, {sql_round_exact('avg_cpu')} AS avg_cpu, {sql_round_exact('avg_mem')} AS avg_mem FROM w)
SELECT server_id, {sql_ts('s')} AS window_start, {sql_ts('s + 30')} AS window_end,
       avg_cpu, avg_mem, {_ALERT_SQL} AS alert
FROM r ORDER BY server_id, window_start
"""

# Unrounded window averages with counts.
CPU_MEM_WINDOW_AVERAGES_SQL = f"""
WITH {_PAIRS_SQL}, {_WINDOWS_SQL}
SELECT server_id, s AS win_start, s + 30 AS win_end, pairs, cpu_count, mem_count, avg_cpu, avg_mem FROM w
"""

# The paired samples.
PAIR_CPU_MEM_SQL = f"""
WITH {_PAIRS_SQL}
SELECT server_id, ts, sec AS second, cpu AS cpu_pct, mem AS mem_pct FROM p
"""

# The first-sample window list.
FIRST_SAMPLE_WINDOW_SPINE_SQL = f"""
WITH {_PAIRS_SQL}
SELECT s AS win_start, s + 30 AS win_end FROM spine
"""

# Report 1's rule applied to every pair.
SAMPLE_CPU_MEM_ALERTS_SQL = f"""
WITH {_PAIRS_SQL},
r AS (SELECT server_id, ts, {sql_round_exact('cpu')} AS avg_cpu, {sql_round_exact('mem')} AS avg_mem FROM p)
SELECT server_id, ts, avg_cpu AS cpu_pct, avg_mem AS mem_pct, {_ALERT_SQL} AS alert
FROM r WHERE {_ALERT_SQL} <> ''
"""

# One-row run summary of report 1.
CPU_MEM_RUN_SUMMARY_SQL = f"""
WITH {_PAIRS_SQL}, {_WINDOWS_SQL},
r AS (SELECT {sql_round_exact('avg_cpu')} AS avg_cpu, {sql_round_exact('avg_mem')} AS avg_mem FROM w)
SELECT (SELECT count(*) FROM cpu_landed) AS cpu_rows,
       (SELECT count(*) FROM mem_landed) AS mem_rows,
       (SELECT count(*) FROM p) AS paired_rows,
       (SELECT lo FROM b) AS min_second,
       (SELECT hi FROM b) AS max_second,
       (SELECT count(*) FROM spine) AS windows,
       (SELECT count(DISTINCT server_id) FROM p) AS servers,
       (SELECT count(*) FROM r) AS report_rows,
       (SELECT count(*) FROM r WHERE {_ALERT_SQL} <> '') AS alert_rows,
       (SELECT count(*) FROM p) = 0 AS is_empty
"""

# Report 1 rows with epoch window bounds.
REPORT1_EPOCH_SQL = f"""
WITH {_PAIRS_SQL}, {_WINDOWS_SQL},
r AS (SELECT server_id, s, {sql_round_exact('avg_cpu')} AS avg_cpu, {sql_round_exact('avg_mem')} AS avg_mem FROM w)
SELECT server_id, s AS win_start, s + 30 AS win_end, avg_cpu, avg_mem, {_ALERT_SQL} AS alert FROM r
"""
