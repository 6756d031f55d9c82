"""The four landed tables together: one history table, outages, and where memory use is heading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions.labels import hour_of
from pulsegrid.functions.sql_text import sql_ts
from pulsegrid.operators.alerts import MEM_LIMIT
from pulsegrid.operators.reshape import METRIC_COLUMNS
from pulsegrid.plans.landed import METRICS, TYPED_SAMPLES_CTE, deduped_landed, series_gaps, typed_landed
from pulsegrid.session import fresh_work_path, materialize


def gaps_by_metric(samples: DataFrame, limit: int = 15) -> DataFrame:
    """Stretches in which a server sent no sample of a metric for more than ``limit`` seconds.

    Every metric's series also holds the server's first and last second over all
    metrics, so one that starts late, stops early or never appears has a gap.
    ``agent_outage`` is true when the other metrics paused for more than the
    limit within the gap too, false when they kept coming.

    Samples are reduced to one row per server and second first.  All seconds
    together form one more series, ``any``; each of its gaps lies between two
    neighbours of every metric, so the last one that ended tells whether it falls
    into a metric's gap.  Only gaps are ordered for that, not samples.
    """
    timed = samples.filter(F.col("server_id").isNotNull() & F.col("second").isNotNull())
    seconds = materialize(timed.groupBy("server_id", "second").agg(
        *(F.max(F.col("table_name") == m).alias(m) for m in METRICS)), "seconds")
    present = F.array(F.lit("any"), *(F.when(F.col(m), F.lit(m)) for m in METRICS))
    sent = seconds.select(F.explode(F.array_compact(present)).alias("metric"), "server_id", "second")
    ends = seconds.groupBy("server_id").agg(F.array(F.min("second"), F.max("second")).alias("ends"))
    ends = ends.select("server_id", F.explode("ends").alias("second"))
    ends = ends.select(F.explode(F.array(*map(F.lit, METRICS))).alias("metric"), "server_id", "second")
    found = series_gaps(sent.unionByName(ends), ["metric", "server_id"], limit)
    so_far = (Window.partitionBy("server_id").orderBy("gap_end")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    paused = F.max(F.when(F.col("metric") == "any", F.col("gap_end"))).over(so_far)
    outage = F.coalesce(paused > F.col("gap_start"), F.lit(False))
    return found.withColumn("agent_outage", outage).filter(F.col("metric") != "any").select(
        "metric", "server_id", "gap_start", "gap_end", "gap_seconds", "agent_outage")


def memory_trends(dedup: DataFrame, limit: float = MEM_LIMIT) -> DataFrame:
    """Per server and clock hour: how fast memory use climbs, and the hours left until ``limit``.

    A least-squares line over the hour's samples; its sums are merged like any
    other aggregate.  ``level`` is the line's value at the last sample, from which
    ``hours_to_limit`` counts: 0 above the limit, NULL when memory use doesn't climb.
    """
    rows = dedup.filter((F.col("table_name") == "mem") & F.col("second").isNotNull() & F.col("value").isNotNull()
                        & F.col("server_id").isNotNull())
    # Hours since the hour's start: small numbers, so the squares keep their digits.
    since = F.pmod("second", F.lit(3600)) / F.lit(3600.0)
    fitted = rows.withColumn("since", since).groupBy("server_id", hour_of("second").alias("hour")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.regr_slope("value", "since").alias("slope"),
        F.avg("value").alias("mean"), F.avg("since").alias("middle"), F.max("since").alias("last"),
    ).filter(F.col("samples") >= 2)
    level = F.col("mean") + F.col("slope") * (F.col("last") - F.col("middle"))
    lines = fitted.select("server_id", "hour", "samples", F.round("slope", 3).alias("slope"), F.round(level, 3).alias("level"))
    left = (F.when(F.col("level") > limit, F.lit(0.0))
            .when(F.col("slope") > 0, (F.lit(limit) - F.col("level")) / F.col("slope")))
    return lines.withColumn("hours_to_limit", left)


def metric_history(samples: DataFrame) -> DataFrame:
    """One row per server (NULL is one too) and second, with the largest value of each metric.

    The tables are matched by grouping them together: that is one shuffle for all
    four, and NULL servers meet like any other.
    """
    values = (F.max(F.when(F.col("table_name") == m, F.col("value"))).alias(c) for m, c in METRIC_COLUMNS)
    return samples.filter(F.col("second").isNotNull()).groupBy("server_id", "second").agg(*values)


def write_history(history: DataFrame, path: str) -> DataFrame:
    """Write a new history table and return it; its files each hold a stretch of time, so readers of a period skip the others."""
    history.repartitionByRange("second").sortWithinPartitions("second", "server_id").write.parquet(path)
    return history.sparkSession.read.parquet(path)


# Jobs over a folder of tables ------------------------------------------------

def sample_gaps_all_metrics(spark: SparkSession, root: str, limit: int = 15) -> DataFrame:
    """Stretches without samples per server and metric, telling agent outages from lost topics."""
    return gaps_by_metric(typed_landed(spark, root), limit)


def memory_leak_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per server and hour: how fast memory use climbs and when it reaches report 1's limit."""
    return memory_trends(deduped_landed(spark, root, ("mem",)))


def wide_metric_history(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The four landed tables as one history table, written to ``path`` (by default the shared work folder)."""
    return write_history(metric_history(typed_landed(spark, root)), path or fresh_work_path(spark, "history"))


# Reference SQL (DuckDB, tables registered as views by name) ------------------

# Gaps of every metric, found by comparing each gap with the seconds of all tables.
SAMPLE_GAPS_ALL_METRICS_SQL = f"""
WITH {TYPED_SAMPLES_CTE},
u AS (SELECT DISTINCT table_name AS metric, server_id, second FROM ty WHERE second IS NOT NULL AND server_id IS NOT NULL),
e AS (SELECT server_id, min(second) AS lo, max(second) AS hi FROM u GROUP BY server_id),
m AS (SELECT unnest(['cpu', 'mem', 'net', 'disk']) AS metric),
s AS (SELECT * FROM u UNION SELECT metric, server_id, lo FROM e, m UNION SELECT metric, server_id, hi FROM e, m),
g AS (SELECT metric, server_id, second AS a, lead(second) OVER (PARTITION BY metric, server_id ORDER BY second) AS b FROM s),
al AS (SELECT server_id, second AS a, lead(second) OVER (PARTITION BY server_id ORDER BY second) AS b
       FROM (SELECT DISTINCT server_id, second FROM u))
SELECT metric, server_id, a AS gap_start, b AS gap_end, b - a AS gap_seconds,
       EXISTS (SELECT 1 FROM al WHERE al.server_id = g.server_id AND al.a >= g.a AND al.b <= g.b AND al.b - al.a > 15) AS agent_outage
FROM g WHERE b - a > 15
"""

# Hourly memory trend from the textbook sums.
MEMORY_LEAK_FORECAST_SQL = f"""
WITH {TYPED_SAMPLES_CTE},
x AS (SELECT server_id, second - second % 3600 AS h, second % 3600 / 3600.0::DOUBLE AS t, value FROM dd
      WHERE table_name = 'mem' AND second IS NOT NULL AND value IS NOT NULL AND server_id IS NOT NULL),
c AS (SELECT server_id, h, count(*) AS n, avg(t) AS mt, avg(value) AS mv, max(t) AS last FROM x GROUP BY ALL HAVING n > 1),
f AS (SELECT server_id, h, n, mt, mv, last, sum((t - mt) * (value - mv)) / sum((t - mt) ** 2) AS b
      FROM x JOIN c USING (server_id, h) GROUP BY ALL),
r AS (SELECT server_id, h, n, round(b, 3) AS slope, round(mv + b * (last - mt), 3) AS level FROM f)
SELECT server_id, {sql_ts('h')} AS hour, n AS samples, slope, level,
       CASE WHEN level > 72.92 THEN 0.0 WHEN slope > 0 THEN (72.92 - level) / slope END AS hours_to_limit
FROM r
"""

# The four tables joined side by side.
WIDE_METRIC_HISTORY_SQL = f"""
WITH {TYPED_SAMPLES_CTE},
k AS (SELECT DISTINCT server_id, second FROM dd WHERE second IS NOT NULL)
SELECT k.server_id, k.second, c.value AS cpu_pct, m.value AS mem_pct, n.value AS net_in, d.value AS disk_io FROM k
{" ".join(f"LEFT JOIN dd {t[0]} ON {t[0]}.table_name = '{t}' AND {t[0]}.second = k.second AND {t[0]}.server_id IS NOT DISTINCT FROM k.server_id" for t in METRICS)}
"""
