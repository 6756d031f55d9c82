"""Quality checks and statistics over the four landed tables.

The tables are stacked into one typed sample frame (``typed_landed``) with a
``table_name`` column, so each job is a single aggregation over all metrics.
Grouping keys always include the time or the window next to the server, or
the aggregation is partial (map-side), so a server id shared by many machines
does not pile its rows into one task.  Where a job orders one server's
samples (lags, smoothing), it first reduces them to one row per second, which
bounds a server's rows by the time span rather than by how many machines
report under its name.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions.labels import hour_of, minute_of
from pulsegrid.functions.sql_text import sql_decimal, sql_second
from pulsegrid.operators.pairing import dedup_samples, typed_samples
from pulsegrid.operators.windows import explode_windows
from pulsegrid.session import fresh_work_path, materialize
from pulsegrid.sources.schemas import LANDED_LAYOUT
from pulsegrid.sources.tables import read_landed, read_wide

METRICS = ("cpu", "mem", "net", "disk")
# Histogram bin widths per metric.
BIN_WIDTHS = {"cpu": 5.0, "mem": 5.0, "net": 250.0, "disk": 250.0}


def typed_landed(spark: SparkSession, root: str, metrics=METRICS) -> DataFrame:
    """All landed tables stacked: table_name, time_text, server_id, value_text, value, second."""
    frames = [typed_samples(read_landed(spark, root, m), m) for m in metrics]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def deduped_landed(spark: SparkSession, root: str, metrics=METRICS) -> DataFrame:
    """One row per table, time text and server (largest value)."""
    return dedup_samples(typed_landed(spark, root, metrics))


def row_rejects(samples: DataFrame) -> DataFrame:
    """Landed rows with an unparsable time, an unparsable measure or no server."""
    flagged = samples.select(
        "table_name", "time_text", "server_id", "value_text",
        F.col("second").isNull().alias("bad_time"),
        (F.col("value_text").isNotNull() & F.col("value").isNull()).alias("bad_value"),
        F.col("server_id").isNull().alias("null_server"),
    )
    return flagged.filter(F.col("bad_time") | F.col("bad_value") | F.col("null_server"))


def duplicate_keys(samples: DataFrame) -> DataFrame:
    """Sample keys (time text, server) seen more than once, with value conflicts."""
    agg = samples.groupBy("table_name", "time_text", "server_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("value").alias("distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return agg.filter(F.col("rows") > 1).withColumn("conflicting", F.col("distinct_values") > 1)


def activity(samples: DataFrame) -> DataFrame:
    """Per table and server: rows, distinct seconds, first and last second, gaps in quality."""
    return samples.groupBy("table_name", "server_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("second").alias("distinct_seconds"),
        F.min("second").alias("first_second"),
        F.max("second").alias("last_second"),
        F.count(F.when(F.col("value").isNull(), True)).alias("missing_values"),
        F.count(F.when(F.col("second").isNull(), True)).alias("untimed_rows"),
    )


def compacted(landed: DataFrame) -> DataFrame:
    """Distinct whole rows of a landed table, without stray header lines."""
    fields = [F.coalesce(F.col(c) == F.lit(c), F.lit(False)) for c in landed.columns]
    return landed.filter(~reduce(Column.__and__, fields)).distinct()


def write_compacted(spark: SparkSession, root: str, target: str, metrics=METRICS) -> None:
    """Write compacted copies of the landed tables under ``target``, one new folder per table.

    The original tables are left untouched; pointing readers at the new
    folders (or swapping them in a catalog) completes the rewrite.
    """
    for m in metrics:
        compacted(read_landed(spark, root, m)).write.parquet(f"{target.rstrip('/')}/{LANDED_LAYOUT[m][0]}")


def shared_ids(cpu_samples: DataFrame) -> DataFrame:
    """Servers whose id several machines share: many conflicting values in the same second."""
    ok = cpu_samples.filter(F.col("second").isNotNull() & F.col("value").isNotNull()
                            & F.col("server_id").isNotNull())
    per_second = ok.groupBy("server_id", "second").agg(F.countDistinct("value").alias("n"))
    agg = per_second.groupBy("server_id").agg(
        F.count(F.lit(1)).alias("seconds"),
        F.count(F.when(F.col("n") > 1, True)).alias("conflicting_seconds"),
        F.max("n").alias("max_values_per_second"),
    )
    return agg.withColumn("shared", F.col("conflicting_seconds") > F.col("seconds") * F.lit(0.01))


def series_gaps(seconds: DataFrame, keys: list[str], limit: int, bucket_seconds: int = 86400) -> DataFrame:
    """Neighbouring seconds of each series (``keys``) that are more than ``limit`` apart.

    Seconds are ordered within (series, day) windows, so no task orders more
    than a day of one series.  Gaps that cross a day boundary come from a
    per-day summary (first and last second), which is ordered per series and is
    small.  Output: the keys, gap_start, gap_end, gap_seconds.
    """
    seconds = seconds.select(*keys, "second").withColumn("bucket", F.floor(F.col("second") / F.lit(bucket_seconds)))
    within = Window.partitionBy(*keys, "bucket").orderBy("second")
    inner = seconds.select(*keys, "second", F.lead("second").over(within).alias("next_second"))
    days = seconds.groupBy(*keys, "bucket").agg(F.min("second").alias("first"), F.max("second").alias("last"))
    next_day = F.lead("first").over(Window.partitionBy(*keys).orderBy("bucket"))
    across = days.select(*keys, F.col("last").alias("second"), next_day.alias("next_second"))
    apart = F.col("next_second") - F.col("second")
    return inner.unionByName(across).filter(apart > F.lit(limit)).select(
        *keys, F.col("second").alias("gap_start"), F.col("next_second").alias("gap_end"), apart.alias("gap_seconds"))


def gaps(cpu_samples: DataFrame, limit: int = 15, bucket_seconds: int = 86400) -> DataFrame:
    """Stretches longer than ``limit`` seconds between consecutive distinct seconds of a server."""
    seconds = (cpu_samples.filter(F.col("server_id").isNotNull() & F.col("second").isNotNull())
               .select("server_id", "second").distinct())
    return series_gaps(seconds, ["server_id"], limit, bucket_seconds)


def minute_stats(dedup: DataFrame) -> DataFrame:
    """Tumbling one-minute statistics per metric and server."""
    timed = dedup.filter(F.col("second").isNotNull())
    return timed.groupBy(F.col("table_name").alias("metric"), "server_id",
                         minute_of("second").alias("minute")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.count("value").alias("valued"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
    )


def fleet_hourly(dedup: DataFrame) -> DataFrame:
    """Per metric and hour: samples, servers, mean, peak and the busiest server."""
    rows = dedup.filter(F.col("second").isNotNull() & F.col("value").isNotNull()).select(
        F.col("table_name").alias("metric"), hour_of("second").alias("hour"), "server_id", "value")
    stats = rows.groupBy("metric", "hour").agg(
        F.count(F.lit(1)).alias("samples"),
        F.countDistinct("server_id").alias("servers"),
        F.avg("value").alias("avg_value"),
        F.max("value").alias("max_value"),
    )
    per_server = (rows.filter(F.col("server_id").isNotNull())
                  .groupBy("metric", "hour", "server_id").agg(F.count(F.lit(1)).alias("n")))
    busiest = per_server.groupBy("metric", "hour").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("server_id"))).alias("top"))
    return stats.join(busiest.select("metric", "hour", F.col("top.server_id").alias("busiest_server")),
                      ["metric", "hour"], "left")


def percentiles(dedup: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95, p99 per metric and server (values are actual samples)."""
    valued = dedup.filter(F.col("value").isNotNull())
    agg = valued.groupBy(F.col("table_name").alias("metric"), "server_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy).alias("p"),
    )
    return agg.select("metric", "server_id", "samples",
                      F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95"), F.col("p")[2].alias("p99"))


def histograms(dedup: DataFrame, widths: dict[str, float] = BIN_WIDTHS) -> DataFrame:
    """Fixed-width value histograms per metric."""
    width = F.create_map(*[x for m, w in widths.items() for x in (F.lit(m), F.lit(float(w)))])[
        F.col("table_name")]
    valued = dedup.filter(F.col("value").isNotNull()).select(
        F.col("table_name").alias("metric"), "server_id", "value", width.alias("width"))
    bins = F.col("value") / F.col("width")
    # A double this large has no fraction, and would not fit in the long that floor() gives.
    number = F.when(F.abs(bins) < F.lit(float(1 << 53)), F.floor(bins).cast("double")).otherwise(bins)
    binned = valued.select("metric", "server_id", "width", (number * F.col("width")).alias("bin_low"))
    return binned.groupBy("metric", "bin_low", "width").agg(
        F.count(F.lit(1)).alias("samples"), F.countDistinct("server_id").alias("servers"),
    ).select("metric", "bin_low", (F.col("bin_low") + F.col("width")).alias("bin_high"),
             "samples", "servers")


def zscores(dedup: DataFrame, limit: float = 3.0) -> DataFrame:
    """Samples more than ``limit`` population standard deviations from their server's mean."""
    valued = dedup.filter(F.col("value").isNotNull() & F.col("server_id").isNotNull()).select(
        F.col("table_name").alias("metric"), "server_id", "time_text", "second", "value")
    stats = valued.groupBy("metric", "server_id").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("deviation"))
    joined = valued.join(stats.filter(F.col("deviation") > 0), ["metric", "server_id"])
    z = (F.col("value") - F.col("mean")) / F.col("deviation")
    return joined.select("metric", "server_id", "time_text", "second", "value", "mean", "deviation",
                         z.alias("z")).filter(F.abs("z") > F.lit(limit))


EWMA_SCHEMA = "metric string, server_id string, time_text string, second bigint, value double, smoothed double"
_SUMMARY_SCHEMA = ("metric string, server_id string, bucket bigint, local_end double, decay_end double, "
                   "first_value double")
_CARRY_SCHEMA = "metric string, server_id string, bucket bigint, carry double, first_bucket boolean"


def ewma(dedup: DataFrame, alpha: float = 0.3, bucket_seconds: int = 86400) -> DataFrame:
    """Exponentially smoothed series per metric and server, ordered by second then time text.

    ``s1 = x1`` and ``s_k = alpha*x_k + (1-alpha)*s_(k-1)``.  The recurrence is
    linear, so it runs as a scan over bounded groups instead of one group per
    whole series:

    1. each (metric, server, day) is summarised by one Arrow-batched pandas
       call: its smoothing started from zero at the day's end (``local_end``)
       and the decay ``(1-alpha)^n`` of its ``n`` samples;
    2. the value carried into each day follows from those one-row summaries,
       ``carry_d = local_end_(d-1) + decay_end_(d-1) * carry_(d-1)``;
    3. each day is smoothed sequentially from its carry (the first day from
       its first value).
    """
    rows = dedup.filter(F.col("second").isNotNull() & F.col("value").isNotNull()
                        & F.col("server_id").isNotNull()).select(
        F.col("table_name").alias("metric"), "server_id",
        F.floor(F.col("second") / F.lit(bucket_seconds)).cast("long").alias("bucket"),
        "time_text", "second", "value")
    keys = ["metric", "server_id", "bucket"]

    def ordered(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.sort_values(["second", "time_text"], kind="mergesort").reset_index(drop=True)

    def summarise_day(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = ordered(pdf)
        x = pd.concat([pd.Series([0.0]), pdf["value"].astype("float64")], ignore_index=True)
        local_end = float(x.ewm(alpha=alpha, adjust=False).mean().iloc[-1])
        return pd.DataFrame({"metric": [pdf["metric"].iloc[0]], "server_id": [pdf["server_id"].iloc[0]],
                             "bucket": [int(pdf["bucket"].iloc[0])], "local_end": [local_end],
                             "decay_end": [(1.0 - alpha) ** len(pdf)],
                             "first_value": [float(pdf["value"].iloc[0])]})

    def carry_days(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bucket").reset_index(drop=True)
        carry = float(pdf["first_value"].iloc[0])
        carries = []
        for local_end, decay_end in zip(pdf["local_end"], pdf["decay_end"]):
            carries.append(carry)
            carry = float(local_end) + float(decay_end) * carry
        pdf["carry"] = carries
        pdf["first_bucket"] = [True] + [False] * (len(pdf) - 1)
        return pdf[["metric", "server_id", "bucket", "carry", "first_bucket"]]

    def smooth_day(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = ordered(pdf)
        values = pdf["value"].astype("float64")
        if bool(pdf["first_bucket"].iloc[0]):
            smoothed = values.ewm(alpha=alpha, adjust=False).mean()
        else:
            seeded = pd.concat([pd.Series([float(pdf["carry"].iloc[0])]), values], ignore_index=True)
            smoothed = seeded.ewm(alpha=alpha, adjust=False).mean().iloc[1:].reset_index(drop=True)
        pdf["smoothed"] = smoothed.to_numpy()
        return pdf[["metric", "server_id", "time_text", "second", "value", "smoothed"]]

    summary = rows.groupBy(*keys).applyInPandas(summarise_day, _SUMMARY_SCHEMA)
    carries = summary.groupBy("metric", "server_id").applyInPandas(carry_days, _CARRY_SCHEMA)
    return rows.join(carries, keys).groupBy(*keys).applyInPandas(smooth_day, EWMA_SCHEMA)


def learned_limit_alerts(dedup: DataFrame, split_second: int | None = None,
                         size: int = 30, slide: int = 10) -> DataFrame:
    """Per-server limits learned before ``split_second`` (nearest-rank p99), applied after it.

    Scoring windows start at multiples of ``slide`` at or after the split.  By
    default the split is the first such multiple from the middle of the data's
    time range on.
    """
    rows = dedup.filter(F.col("second").isNotNull() & F.col("value").isNotNull()
                        & F.col("server_id").isNotNull()).select(
        F.col("table_name").alias("metric"), "server_id", "second", "value")
    if split_second is None:
        rows = materialize(rows, "timed-samples")
        ends = rows.agg(F.min("second"), F.max("second")).first()
        split_second = -(-((ends[0] or 0) + (ends[1] or 0)) // (2 * slide)) * slide
    training = rows.filter(F.col("second") < F.lit(split_second))
    limits = training.groupBy("metric", "server_id").agg(
        F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY value)").alias("threshold"))
    scoring = rows.filter(F.col("second") >= F.lit(split_second))
    first = -(-split_second // slide) * slide
    windows = explode_windows(scoring, "second", size, slide, first=first,
                              keep=["metric", "server_id", "value"])
    peaks = windows.groupBy("metric", "server_id", "win_start", "win_end").agg(
        F.count(F.lit(1)).alias("samples"), F.max("value").alias("peak"))
    return peaks.join(limits, ["metric", "server_id"]).filter(F.col("peak") > F.col("threshold")).select(
        "metric", "server_id", "win_start", "win_end", "samples", "peak", "threshold")


def id_variants(spark: SparkSession, root: str) -> DataFrame:
    """Server ids that differ only in letter case or surrounding white space."""
    ids = read_wide(spark, root).select("server_id")
    for m in METRICS:
        ids = ids.unionByName(read_landed(spark, root, m).select("server_id"))
    normal = F.lower(F.regexp_replace("server_id", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    grouped = ids.filter(F.col("server_id").isNotNull()).groupBy(normal.alias("normal_id")).agg(
        F.array_sort(F.collect_set("server_id")).alias("variants"),
        F.count(F.lit(1)).alias("rows"))
    return grouped.filter(F.size("variants") >= 2)


# Jobs over a folder of tables ------------------------------------------------

def landed_row_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows that fail validation."""
    return row_rejects(typed_landed(spark, root))


def duplicate_sample_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated sample keys with their value conflicts."""
    return duplicate_keys(typed_landed(spark, root)).select(
        "table_name", "time_text", "server_id", "rows", "distinct_values", "min_value", "max_value",
        "conflicting")


def dedup_landed_samples(spark: SparkSession, root: str) -> DataFrame:
    """Each landed table reduced to one sample per time text and server."""
    return deduped_landed(spark, root)


def server_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per server and landed table: first and last sample, counts and quality."""
    return activity(typed_landed(spark, root))


def compact_landed_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The landed tables without repeated rows and stray header lines, written to ``target`` (by default the shared work folder)."""
    target = target or fresh_work_path(spark, "compacted")
    write_compacted(spark, root, target)
    tables = []
    for m in METRICS:
        _, time_col, value_col = LANDED_LAYOUT[m]
        rows = read_landed(spark, target, m)
        metric = F.col("metric") if "metric" in rows.columns else F.lit(None).cast("string")
        tables.append(rows.select(F.lit(m).alias("table_name"), F.col(time_col).alias("time_text"), "server_id",
                                  metric.alias("metric"), F.col(value_col).alias("value_text")))
    return reduce(DataFrame.unionByName, tables)


def hot_server_split_check(spark: SparkSession, root: str) -> DataFrame:
    """Server ids shared by several machines."""
    return shared_ids(typed_samples(read_landed(spark, root, "cpu"), "cpu"))


def sample_gaps(spark: SparkSession, root: str, limit: int = 15) -> DataFrame:
    """Stretches without a cpu sample longer than ``limit`` seconds."""
    return gaps(typed_samples(read_landed(spark, root, "cpu"), "cpu"), limit)


def minute_metric_stats(spark: SparkSession, root: str) -> DataFrame:
    """One-minute statistics per server and metric."""
    return minute_stats(deduped_landed(spark, root))


def hourly_fleet_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly fleet statistics per metric."""
    return fleet_hourly(deduped_landed(spark, root)).select(
        "metric", "hour", "samples", "servers", "avg_value", "max_value", "busiest_server")


def metric_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles per metric and server."""
    return percentiles(deduped_landed(spark, root))


def metric_histograms(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-bin histograms per metric."""
    return histograms(deduped_landed(spark, root))


def zscore_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Samples far from their server's own mean."""
    return zscores(deduped_landed(spark, root))


def ewma_smoothed_series(spark: SparkSession, root: str, alpha: float = 0.3) -> DataFrame:
    """Smoothed series per server and metric."""
    return ewma(deduped_landed(spark, root), alpha)


def baseline_threshold_alerts(spark: SparkSession, root: str,
                              split_second: int | None = None) -> DataFrame:
    """Windows whose peak exceeds the server's learned limit."""
    return learned_limit_alerts(deduped_landed(spark, root), split_second)


def server_id_variants(spark: SparkSession, root: str) -> DataFrame:
    """Groups of server ids that differ only in case or surrounding space."""
    return id_variants(spark, root)


# Reference SQL (DuckDB, tables registered as views by name) ------------------

TYPED_SAMPLES_CTE = f"""
typed AS (
  SELECT 'cpu' AS table_name, ts AS time_text, server_id, cpu_pct AS value_text FROM cpu_landed
  UNION ALL SELECT 'mem', ts, server_id, mem_pct FROM mem_landed
  UNION ALL SELECT 'net', timestamp, server_id, value FROM net_landed
  UNION ALL SELECT 'disk', timestamp, server_id, value FROM disk_landed),
ty AS (SELECT *, {sql_decimal('value_text')} AS value, {sql_second('time_text')} AS second FROM typed),
dd AS (SELECT table_name, time_text, server_id, {sql_second('time_text')} AS second, max(value) AS value,
              count(*) AS rows
       FROM ty GROUP BY table_name, time_text, server_id)"""

# Rows failing validation.
LANDED_ROW_REJECTS_SQL = f"""
WITH {TYPED_SAMPLES_CTE}
SELECT table_name, time_text, server_id, value_text, second IS NULL AS bad_time,
       value_text IS NOT NULL AND value IS NULL AS bad_value, server_id IS NULL AS null_server
FROM ty WHERE second IS NULL OR (value_text IS NOT NULL AND value IS NULL) OR server_id IS NULL
"""

# Repeated sample keys.
DUPLICATE_SAMPLE_KEYS_SQL = f"""
WITH {TYPED_SAMPLES_CTE}
SELECT table_name, time_text, server_id, count(*) AS rows, count(DISTINCT value) AS distinct_values,
       min(value) AS min_value, max(value) AS max_value, count(DISTINCT value) > 1 AS conflicting
FROM ty GROUP BY table_name, time_text, server_id HAVING count(*) > 1
"""

# One sample per key.
DEDUP_LANDED_SAMPLES_SQL = f"""
WITH {TYPED_SAMPLES_CTE}
SELECT table_name, time_text, server_id, second, value, rows FROM dd
"""

# Activity per table and server.
SERVER_ACTIVITY_SQL = f"""
WITH {TYPED_SAMPLES_CTE}
SELECT table_name, server_id, count(*) AS rows, count(DISTINCT second) AS distinct_seconds,
       min(second) AS first_second, max(second) AS last_second,
       count(*) FILTER (WHERE value IS NULL) AS missing_values,
       count(*) FILTER (WHERE second IS NULL) AS untimed_rows
FROM ty GROUP BY table_name, server_id
"""

# Distinct rows without header lines.
COMPACT_LANDED_TABLES_SQL = """
SELECT DISTINCT 'cpu' AS table_name, ts AS time_text, server_id, NULL::VARCHAR AS metric, cpu_pct AS value_text
FROM cpu_landed WHERE NOT (ts IS NOT DISTINCT FROM 'ts' AND server_id IS NOT DISTINCT FROM 'server_id'
                           AND cpu_pct IS NOT DISTINCT FROM 'cpu_pct')
UNION ALL
SELECT DISTINCT 'mem', ts, server_id, NULL, mem_pct
FROM mem_landed WHERE NOT (ts IS NOT DISTINCT FROM 'ts' AND server_id IS NOT DISTINCT FROM 'server_id'
                           AND mem_pct IS NOT DISTINCT FROM 'mem_pct')
UNION ALL
SELECT DISTINCT 'net', timestamp, server_id, metric, value
FROM net_landed WHERE NOT (timestamp IS NOT DISTINCT FROM 'timestamp' AND server_id IS NOT DISTINCT FROM 'server_id'
                           AND metric IS NOT DISTINCT FROM 'metric' AND value IS NOT DISTINCT FROM 'value')
UNION ALL
SELECT DISTINCT 'disk', timestamp, server_id, metric, value
FROM disk_landed WHERE NOT (timestamp IS NOT DISTINCT FROM 'timestamp' AND server_id IS NOT DISTINCT FROM 'server_id'
                            AND metric IS NOT DISTINCT FROM 'metric' AND value IS NOT DISTINCT FROM 'value')
"""

# Shared server ids.
HOT_SERVER_SPLIT_CHECK_SQL = f"""
WITH c AS (SELECT server_id, {sql_second('ts')} AS second, {sql_decimal('cpu_pct')} AS value FROM cpu_landed),
p AS (SELECT server_id, second, count(DISTINCT value) AS n FROM c
      WHERE server_id IS NOT NULL AND second IS NOT NULL AND value IS NOT NULL GROUP BY ALL)
SELECT server_id, count(*) AS seconds, count(*) FILTER (WHERE n > 1) AS conflicting_seconds,
       max(n) AS max_values_per_second, count(*) FILTER (WHERE n > 1) > 0.01 * count(*) AS shared
FROM p GROUP BY server_id
"""

# Gaps longer than 15 seconds between a server's cpu seconds.
SAMPLE_GAPS_SQL = f"""
WITH s AS (SELECT DISTINCT server_id, {sql_second('ts')} AS second FROM cpu_landed
           WHERE server_id IS NOT NULL AND {sql_second('ts')} IS NOT NULL),
n AS (SELECT server_id, second, lead(second) OVER (PARTITION BY server_id ORDER BY second) AS nxt FROM s)
SELECT server_id, second AS gap_start, nxt AS gap_end, nxt - second AS gap_seconds FROM n WHERE nxt - second > 15
"""

# One-minute statistics.
MINUTE_METRIC_STATS_SQL = f"""
WITH {TYPED_SAMPLES_CTE}
SELECT table_name AS metric, server_id, make_timestamp((second - second % 60) * 1000000) AS minute,
       count(*) AS samples, count(value) AS valued, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS avg_value
FROM dd WHERE second IS NOT NULL GROUP BY ALL
"""

# Hourly fleet statistics.
HOURLY_FLEET_ROLLUP_SQL = f"""
WITH {TYPED_SAMPLES_CTE},
x AS (SELECT table_name AS metric, make_timestamp((second - second % 3600) * 1000000) AS hour, server_id, value
      FROM dd WHERE second IS NOT NULL AND value IS NOT NULL),
s AS (SELECT metric, hour, count(*) AS samples, count(DISTINCT server_id) AS servers, avg(value) AS avg_value,
             max(value) AS max_value FROM x GROUP BY ALL),
c AS (SELECT metric, hour, server_id, count(*) AS n FROM x WHERE server_id IS NOT NULL GROUP BY ALL),
t AS (SELECT metric, hour, server_id FROM c
      QUALIFY row_number() OVER (PARTITION BY metric, hour ORDER BY n DESC, server_id) = 1)
SELECT s.metric, s.hour, samples, servers, avg_value, max_value, t.server_id AS busiest_server
FROM s LEFT JOIN t ON s.metric = t.metric AND s.hour = t.hour
"""

# Fixed-bin histograms.
METRIC_HISTOGRAMS_SQL = f"""
WITH {TYPED_SAMPLES_CTE},
x AS (SELECT table_name AS metric, server_id, value,
             CASE WHEN table_name IN ('cpu', 'mem') THEN 5.0 ELSE 250.0 END AS width FROM dd WHERE value IS NOT NULL)
SELECT metric, floor(value / width) * width AS bin_low, floor(value / width) * width + width AS bin_high,
       count(*) AS samples, count(DISTINCT server_id) AS servers
FROM x GROUP BY metric, floor(value / width) * width, width
"""

# Z-score outliers.
ZSCORE_OUTLIERS_SQL = f"""
WITH {TYPED_SAMPLES_CTE},
x AS (SELECT table_name AS metric, server_id, time_text, second, value FROM dd
      WHERE value IS NOT NULL AND server_id IS NOT NULL),
g AS (SELECT metric, server_id, avg(value) AS mean, stddev_pop(value) AS deviation FROM x GROUP BY ALL),
z AS (SELECT x.*, g.mean, g.deviation, (x.value - g.mean) / g.deviation AS z FROM x JOIN g USING (metric, server_id)
      WHERE g.deviation > 0)
SELECT metric, server_id, time_text, second, value, mean, deviation, z FROM z WHERE abs(z) > 3
"""

# Learned per-server limits applied after the split second.
BASELINE_THRESHOLD_ALERTS_SQL = f"""
WITH {TYPED_SAMPLES_CTE},
x AS (SELECT table_name AS metric, server_id, second, value FROM dd
      WHERE second IS NOT NULL AND value IS NOT NULL AND server_id IS NOT NULL),
cut AS (SELECT (ceil((min(second) + max(second)) / 20.0) * 10)::BIGINT AS split FROM x),
lim AS (SELECT metric, server_id, quantile_disc(value, 0.99) AS threshold FROM x, cut
        WHERE second < split GROUP BY metric, server_id),
sc AS (SELECT x.* FROM x, cut WHERE second >= split),
spine AS (SELECT unnest(range(split, (SELECT coalesce(max(second), 0) + 1 FROM sc), 10)) AS s FROM cut),
pk AS (SELECT metric, server_id, s, count(*) AS samples, max(value) AS peak
       FROM sc JOIN spine ON sc.second >= spine.s AND sc.second < spine.s + 30 GROUP BY ALL)
SELECT pk.metric, pk.server_id, s AS win_start, s + 30 AS win_end, samples, peak, threshold
FROM pk JOIN lim USING (metric, server_id) WHERE peak > threshold
"""

# Server ids differing only in case or surrounding white space.
SERVER_ID_VARIANTS_SQL = """
WITH ids AS (SELECT server_id FROM wide_samples UNION ALL SELECT server_id FROM cpu_landed
             UNION ALL SELECT server_id FROM mem_landed UNION ALL SELECT server_id FROM net_landed
             UNION ALL SELECT server_id FROM disk_landed),
n AS (SELECT server_id, lower(regexp_replace(server_id, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')) AS normal_id
      FROM ids WHERE server_id IS NOT NULL)
SELECT normal_id, list_sort(list(DISTINCT server_id)) AS variants, count(*) AS rows
FROM n GROUP BY normal_id HAVING count(DISTINCT server_id) >= 2
"""
