"""Report 2: network and disk peaks over aligned sliding windows, with alerts.

Pipeline: parse both landed tables -> keep one row per (time text, server),
the largest value -> full outer match on (server, second) -> aggregate the
peaks per server and aligned window (starts at multiples of 10) -> left join
from the dense server x window grid, so empty windows appear with zeros ->
classify on the unrounded peaks -> round for display.

Physical shape: timed samples are hash-partitioned on (server, second), so
the dedup aggregate and the full outer match share one shuffle per side;
untimed samples never match and are reduced on their own.  The matched
samples are written once to the shared work folder, because the server list,
the time bounds and the peaks all read them.  The peak aggregate is
partitioned on (server, window start), the grid join's keys, so only the
grid is shuffled into that join.  The grid is generated from a one-row
bounds frame (broadcast) by the tasks that hold the servers, in bounded
chunks, so a long time range does not funnel through one task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.labels import as_timestamp, clock_label
from pulsegrid.functions.parsing import floor_to
from pulsegrid.functions.sql_text import sql_clock, sql_decimal, sql_round_display, sql_second
from pulsegrid.operators.alerts import NetDiskLimits, net_disk_alert
from pulsegrid.operators.pairing import dedup_landed, match_net_disk
from pulsegrid.operators.windows import (
    aligned_bounds,
    aligned_spine,
    explode_windows,
    second_bounds,
    server_window_grid,
)
from pulsegrid.session import materialize
from pulsegrid.sources.tables import read_landed


class EmptyInputError(RuntimeError):
    """Raised by the report writer when no sample reached the report."""


@dataclass(frozen=True)
class NetDiskSettings:
    """Window size and slide in seconds, and the alert limits."""

    size: int = 30
    slide: int = 10
    limits: NetDiskLimits = field(default_factory=NetDiskLimits)


def window_peaks(matched: DataFrame, settings: NetDiskSettings = NetDiskSettings()) -> DataFrame:
    """Peaks per server (NULL included) and aligned window holding at least one row.

    Output: server_id, win_start, win_end, samples, max_net_in, max_disk_io
    (unrounded, NULL when the window has no value of that metric).
    """
    timed = matched.filter(F.col("second").isNotNull())
    assigned = explode_windows(timed, "second", settings.size, settings.slide,
                               keep=["server_id", "net_in", "disk_io"])
    # Grouped on exactly the grid join keys, so the join reuses this partitioning.
    agg = assigned.groupBy("server_id", "win_start").agg(
        F.count(F.lit(1)).alias("samples"),
        F.max("net_in").alias("max_net_in"),
        F.max("disk_io").alias("max_disk_io"),
    )
    return agg.select("server_id", "win_start",
                      (F.col("win_start") + F.lit(settings.size).cast("long")).alias("win_end"),
                      "samples", "max_net_in", "max_disk_io")


def _servers(matched: DataFrame) -> DataFrame:
    return matched.select("server_id").distinct()


def _grid_report(grid: DataFrame, peaks: DataFrame, settings: NetDiskSettings) -> DataFrame:
    """Left join peaks onto the grid, zero-fill, classify, then round."""
    return _classified(grid.join(peaks.drop("win_end"), ["server_id", "win_start"], "left"), settings)


def _classified(windows: DataFrame, settings: NetDiskSettings) -> DataFrame:
    net = F.coalesce(F.col("max_net_in"), F.lit(0.0))
    disk = F.coalesce(F.col("max_disk_io"), F.lit(0.0))
    return windows.select(
        "server_id", "win_start", "win_end",
        F.round(net, 2).alias("max_net_in"),
        F.round(disk, 2).alias("max_disk_io"),
        net_disk_alert(net, disk, settings.limits).alias("alert"),
    )


def matched_once(net: DataFrame, disk: DataFrame) -> DataFrame:
    """Matched samples, written once: the servers, the bounds and the peaks all read them."""
    return materialize(match_net_disk(net, disk), "net-disk-matched")


def report_by_epoch(net: DataFrame, disk: DataFrame,
                    settings: NetDiskSettings = NetDiskSettings(), matched: DataFrame | None = None) -> DataFrame:
    """Report 2 rows with epoch window bounds, unordered."""
    matched = matched_once(net, disk) if matched is None else matched
    a_bounds = aligned_bounds(second_bounds(matched), settings.slide)
    grid = server_window_grid(_servers(matched), a_bounds, settings.size, settings.slide)
    return _grid_report(grid, window_peaks(matched, settings), settings)


def alerting_windows(net: DataFrame, disk: DataFrame,
                     settings: NetDiskSettings = NetDiskSettings(), matched: DataFrame | None = None) -> DataFrame:
    """The rows of report 2 that have an alert, unordered.

    With limits of zero or more a window without samples can't alert, so the
    server x window grid isn't built and the work grows with the samples, not
    with the time they span.
    """
    if min(vars(settings.limits).values()) < 0:
        return report_by_epoch(net, disk, settings, matched).filter(F.col("alert").isNotNull())
    matched = matched_once(net, disk) if matched is None else matched
    first = aligned_bounds(second_bounds(matched), settings.slide).select("a_lo")
    known = window_peaks(matched, settings).filter(F.col("server_id").isNotNull())
    listed = known.crossJoin(F.broadcast(first)).filter(F.col("win_start") >= F.col("a_lo"))
    return _classified(listed, settings).filter(F.col("alert").isNotNull())


def net_disk_report(net: DataFrame, disk: DataFrame,
                    settings: NetDiskSettings = NetDiskSettings(), ordered: bool = True) -> DataFrame:
    """Report 2 with clock labels, ordered by server_id (NULL first) then window start."""
    rep = report_by_epoch(net, disk, settings)
    rep = rep.orderBy("server_id", "win_start") if ordered else rep
    return rep.select(
        "server_id",
        clock_label("win_start").alias("window_start"),
        clock_label("win_end").alias("window_end"),
        "max_net_in", "max_disk_io", "alert",
    )


def net_disk_report_bounded(net: DataFrame, disk: DataFrame, from_second: int, to_second: int,
                            settings: NetDiskSettings = NetDiskSettings()) -> DataFrame:
    """Report 2 over a caller-given range, with timestamp bounds.

    Window starts run from floor(from_second) to floor(to_second); samples
    outside those windows do not count, and stray timestamps cannot stretch
    the grid.
    """
    matched = matched_once(net, disk)
    spark = net.sparkSession
    a_bounds = spark.range(1).select(
        floor_to(F.lit(from_second).cast("long"), settings.slide).alias("a_lo"),
        floor_to(F.lit(to_second).cast("long"), settings.slide).alias("a_hi"))
    grid = server_window_grid(_servers(matched), a_bounds, settings.size, settings.slide)
    rep = _grid_report(grid, window_peaks(matched, settings), settings)
    return rep.orderBy("server_id", "win_start").select(
        "server_id",
        as_timestamp("win_start").alias("window_start"),
        as_timestamp("win_end").alias("window_end"),
        "max_net_in", "max_disk_io", "alert",
    )


def net_disk_summary(net: DataFrame, disk: DataFrame,
                     settings: NetDiskSettings = NetDiskSettings()) -> DataFrame:
    """One-row run summary of report 2."""
    matched = matched_once(net, disk)
    counts = (net.agg(F.count(F.lit(1)).alias("net_rows"))
              .crossJoin(disk.agg(F.count(F.lit(1)).alias("disk_rows")))
              .crossJoin(dedup_landed(net, "net").agg(F.count(F.lit(1)).alias("net_kept")))
              .crossJoin(dedup_landed(disk, "disk").agg(F.count(F.lit(1)).alias("disk_kept"))))
    m = matched.agg(
        F.count(F.lit(1)).alias("matched_rows"),
        floor_to(F.min("second"), settings.slide).alias("aligned_start"),
        floor_to(F.max("second"), settings.slide).alias("aligned_end"),
        (F.countDistinct("server_id")
         + F.max(F.col("server_id").isNull().cast("long"))).alias("servers"),
    )
    rep = report_by_epoch(net, disk, settings, matched).agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count("alert").alias("alert_rows"),
    )
    windows = F.coalesce(
        (F.col("aligned_end") - F.col("aligned_start")) / F.lit(settings.slide) + 1,
        F.lit(0)).cast("long")
    servers = F.coalesce(F.col("servers"), F.lit(0)).cast("long")
    return counts.crossJoin(m).crossJoin(rep).select(
        "net_rows", "disk_rows", "net_kept", "disk_kept", "matched_rows",
        "aligned_start", "aligned_end",
        (F.col("aligned_end") - F.col("aligned_start")).alias("span_seconds"),
        servers.alias("servers"), windows.alias("windows"), (servers * windows).alias("expected_rows"),
        "report_rows", "alert_rows", (F.col("matched_rows") == 0).alias("is_empty"),
    )


def sample_alerts(matched: DataFrame, settings: NetDiskSettings = NetDiskSettings()) -> DataFrame:
    """Report 2's rule applied to each matched sample (missing values count as 0.0)."""
    alert = net_disk_alert(F.coalesce("net_in", F.lit(0.0)), F.coalesce("disk_io", F.lit(0.0)),
                           settings.limits)
    return matched.select("server_id", "second", "net_in", "disk_io", alert.alias("alert")).filter(
        F.col("alert").isNotNull())


def grid_sample_counts(matched: DataFrame, settings: NetDiskSettings = NetDiskSettings()) -> DataFrame:
    """The server x window grid with the number of samples in each cell."""
    a_bounds = aligned_bounds(second_bounds(matched), settings.slide)
    grid = server_window_grid(_servers(matched), a_bounds, settings.size, settings.slide)
    counts = window_peaks(matched, settings).select("server_id", "win_start", "samples")
    return grid.join(counts, ["server_id", "win_start"], "left").select(
        "server_id", "win_start", "win_end", F.coalesce("samples", F.lit(0)).cast("long").alias("samples"))


def write_net_disk_report(net: DataFrame, disk: DataFrame, path: str, single_file: bool = True,
                          settings: NetDiskSettings = NetDiskSettings()) -> int:
    """Overwrite ``path`` with report 2 (ordered, headered CSV) and return its row count.

    When no sample reached the report, the empty report is still written (so
    readers never see a stale one) and ``EmptyInputError`` is raised.
    """
    from pulsegrid.sources.report_sink import write_report

    rows = write_report(net_disk_report(net, disk, settings), path, single_file)
    if rows == 0:
        raise EmptyInputError(f"no net or disk sample reached the report written to {path}")
    return rows


# Jobs over a folder of tables ------------------------------------------------

def _tables(spark: SparkSession, root: str):
    return read_landed(spark, root, "net"), read_landed(spark, root, "disk")


def net_disk_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Report 2 over the net and disk landed tables in ``root``."""
    return net_disk_report(*_tables(spark, root))


def net_disk_report_preview(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of report 2 in its published order."""
    return net_disk_report(*_tables(spark, root)).limit(n)


def net_disk_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row run summary of report 2."""
    return net_disk_summary(*_tables(spark, root))


def net_disk_window_maxima(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded window peaks for windows that hold samples, without zero-fill."""
    return window_peaks(match_net_disk(*_tables(spark, root))).select(
        "server_id", "win_start", "win_end", "samples", "max_net_in", "max_disk_io")


def matched_net_disk(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated net and disk samples matched on server and second."""
    return match_net_disk(*_tables(spark, root))


def aligned_windows(spark: SparkSession, root: str,
                    settings: NetDiskSettings = NetDiskSettings()) -> DataFrame:
    """The window list of report 2."""
    return aligned_spine(second_bounds(matched_net_disk(spark, root)), settings.size, settings.slide)


def net_disk_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every server paired with every aligned window, with sample counts."""
    return grid_sample_counts(matched_once(*_tables(spark, root)))


def net_disk_sample_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Report 2's rule applied to every matched sample."""
    return sample_alerts(matched_net_disk(spark, root))


def net_disk_alerts_bounded(spark: SparkSession, root: str,
                            from_second: int | None = None, to_second: int | None = None) -> DataFrame:
    """Report 2 over an explicit range; by default the full publishing day of the fleet."""
    lo = DEFAULT_DAY_START if from_second is None else from_second
    hi = DEFAULT_DAY_START + 86399 if to_second is None else to_second
    return net_disk_report_bounded(*_tables(spark, root), lo, hi)


# 2026-03-02 00:00:00 UTC, the publishing day of the sample fleet.
DEFAULT_DAY_START = 1772409600


# Reference SQL (DuckDB, tables registered as views by name) ------------------

_MATCHED_SQL = f"""
n0 AS (SELECT timestamp AS tt, server_id, {sql_decimal('value')} AS v FROM net_landed),
d0 AS (SELECT timestamp AS tt, server_id, {sql_decimal('value')} AS v FROM disk_landed),
n AS (SELECT server_id, {sql_second('tt')} AS sec, max(v) AS v FROM n0 GROUP BY tt, server_id),
d AS (SELECT server_id, {sql_second('tt')} AS sec, max(v) AS v FROM d0 GROUP BY tt, server_id),
mt AS (SELECT coalesce(n.server_id, d.server_id) AS server_id, coalesce(n.sec, d.sec) AS sec,
              n.v AS net_in, d.v AS disk_io
       FROM n FULL OUTER JOIN d ON n.server_id = d.server_id AND n.sec = d.sec),
b AS (SELECT (floor(min(sec) / 10.0) * 10)::BIGINT AS lo, (floor(max(sec) / 10.0) * 10)::BIGINT AS hi FROM mt),
spine AS (SELECT unnest(range(lo, hi + 1, 10)) AS s FROM b WHERE lo IS NOT NULL),
servers AS (SELECT DISTINCT server_id FROM mt)"""

_GRID_SQL = """
g AS (
  SELECT sv.server_id, spine.s, count(mt.sec) AS samples,
         coalesce(max(mt.net_in), 0.0) AS mn, coalesce(max(mt.disk_io), 0.0) AS md
  FROM servers sv CROSS JOIN spine
  LEFT JOIN mt ON mt.server_id = sv.server_id AND mt.sec >= spine.s AND mt.sec < spine.s + 30
  GROUP BY sv.server_id, spine.s)"""

_ND_ALERT_SQL = """
  CASE WHEN mn > 4776.43 AND md > 4881.54 THEN 'Network flood + Disk thrash suspected'
       WHEN mn > 4776.43 THEN 'Possible DDoS'
       WHEN md > 4881.54 THEN 'Disk thrash suspected' END"""

# Report 2 as a literal range join from the server x window grid.
NET_DISK_ALERTS_SQL = f"""
WITH {_MATCHED_SQL}, {_GRID_SQL}
SELECT server_id, {sql_clock('s')} AS window_start, {sql_clock('s + 30')} AS window_end,
       {sql_round_display('mn')} AS max_net_in, {sql_round_display('md')} AS max_disk_io,
       {_ND_ALERT_SQL} AS alert
FROM g ORDER BY server_id NULLS FIRST, s
"""

# The first ten rows of report 2.
NET_DISK_REPORT_PREVIEW_SQL = NET_DISK_ALERTS_SQL.rstrip().rstrip(";") + "\nLIMIT 10\n"

# Matched net and disk samples.
PAIR_NET_DISK_SQL = f"""
WITH {_MATCHED_SQL}
SELECT server_id, sec AS second, net_in, disk_io FROM mt
"""

# The aligned window list.
ALIGNED_WINDOW_SPINE_SQL = f"""
WITH {_MATCHED_SQL}
SELECT s AS win_start, s + 30 AS win_end FROM spine
"""

# The server x window grid with sample counts.
SERVER_WINDOW_GRID_SQL = f"""
WITH {_MATCHED_SQL}, {_GRID_SQL}
SELECT server_id, s AS win_start, s + 30 AS win_end, samples FROM g
"""

# Window peaks without zero-fill, for every window that holds a timed sample.
NET_DISK_WINDOW_MAXIMA_SQL = f"""
WITH {_MATCHED_SQL},
x AS (SELECT mt.*, w.s FROM mt, (SELECT unnest(range(0, 30, 10)) AS k) kk,
      LATERAL (SELECT (floor(mt.sec / 10.0) * 10)::BIGINT - kk.k AS s) w
      WHERE mt.sec IS NOT NULL)
SELECT server_id, s AS win_start, s + 30 AS win_end, count(*) AS samples,
       max(net_in) AS max_net_in, max(disk_io) AS max_disk_io
FROM x GROUP BY server_id, s
"""

# Report 2's rule applied to every matched sample.
SAMPLE_NET_DISK_ALERTS_SQL = f"""
WITH {_MATCHED_SQL},
y AS (SELECT server_id, sec, net_in, disk_io, coalesce(net_in, 0.0) AS mn, coalesce(disk_io, 0.0) AS md FROM mt)
SELECT server_id, sec AS second, net_in, disk_io, {_ND_ALERT_SQL} AS alert FROM y
WHERE {_ND_ALERT_SQL} IS NOT NULL
"""

# One-row run summary of report 2.
NET_DISK_RUN_SUMMARY_SQL = f"""
WITH {_MATCHED_SQL}, {_GRID_SQL}
SELECT (SELECT count(*) FROM net_landed) AS net_rows,
       (SELECT count(*) FROM disk_landed) AS disk_rows,
       (SELECT count(*) FROM n) AS net_kept,
       (SELECT count(*) FROM d) AS disk_kept,
       (SELECT count(*) FROM mt) AS matched_rows,
       (SELECT lo FROM b) AS aligned_start,
       (SELECT hi FROM b) AS aligned_end,
       (SELECT hi - lo FROM b) AS span_seconds,
       (SELECT count(*) FROM servers) AS servers,
       (SELECT count(*) FROM spine) AS windows,
       (SELECT count(*) FROM servers) * (SELECT count(*) FROM spine) AS expected_rows,
       (SELECT count(*) FROM g) AS report_rows,
       (SELECT count(*) FROM g WHERE {_ND_ALERT_SQL} IS NOT NULL) AS alert_rows,
       (SELECT count(*) FROM mt) = 0 AS is_empty
"""

# Report 2 rows with epoch window bounds.
REPORT2_EPOCH_SQL = f"""
WITH {_MATCHED_SQL}, {_GRID_SQL}
SELECT server_id, s AS win_start, s + 30 AS win_end,
       {sql_round_display('mn')} AS max_net_in, {sql_round_display('md')} AS max_disk_io, {_ND_ALERT_SQL} AS alert
FROM g
"""

# Report 2 over the publishing day of the sample fleet, with timestamp bounds.
NET_DISK_ALERTS_BOUNDED_SQL = f"""
WITH {_MATCHED_SQL.replace("spine AS (SELECT unnest(range(lo, hi + 1, 10)) AS s FROM b WHERE lo IS NOT NULL)",
                           f"spine AS (SELECT unnest(range({DEFAULT_DAY_START}, {DEFAULT_DAY_START + 86400}, 10)) AS s)")},
{_GRID_SQL}
SELECT server_id, make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 30) * 1000000) AS window_end,
       {sql_round_display('mn')} AS max_net_in, {sql_round_display('md')} AS max_disk_io, {_ND_ALERT_SQL} AS alert
FROM g ORDER BY server_id NULLS FIRST, s
"""
