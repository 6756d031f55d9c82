"""Jobs over the wide sample table and the broker message log.

Publishing (wide samples -> metric messages), decoding the log, the landing
rules of both consumers in batch form, quarantine lists and delivery audits.
Every job works on whole tables; deduplication by broker position is a hash
aggregate on (topic, partition, offset), which has no hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.sql_text import sql_decimal as _dec
from pulsegrid.functions.sql_text import sql_second as _sec
from pulsegrid.operators.reshape import (
    METRIC_COLUMNS,
    decode_messages,
    distinct_messages,
    reject_reason,
    route_topics,
    split_named_metrics,
    split_with_fallback,
    typed_wide,
    unpivot_metrics,
)
from pulsegrid.session import fresh_work_path
from pulsegrid.sources.report_sink import write_quarantine
from pulsegrid.sources.tables import read_landed, read_messages, read_wide

# Publishing date of the sample fleet, used when a caller gives none.
DEFAULT_DATE = "2026-03-02"
# Lateness, in seconds, beyond which a message counts as late.
DEFAULT_LATENESS = 60


def publish_messages(wide: DataFrame, date_text: str = DEFAULT_DATE) -> DataFrame:
    """Four messages per wide row: topic, stamp, server_id, metric, value, payload."""
    return route_topics(unpivot_metrics(wide, date_text))


def decoded_log(messages: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Distinct broker messages with decoded fields.

    Records of one position are exact copies, so the payload is decoded first
    and the deduplication shuffles the narrow decoded columns, not the raw
    payload text (kept only when ``keep_payload`` is set).
    """
    decoded = decode_messages(messages)
    if not keep_payload:
        decoded = decoded.drop("payload")
    return distinct_messages(decoded)


def landed_cpu_mem(messages: DataFrame) -> DataFrame:
    """Rows the cpu/mem consumer lands: table, ts, server_id, measure."""
    log = decoded_log(messages.filter(F.col("topic").isin("topic-cpu", "topic-mem")))
    return split_named_metrics(log)


def landed_net_disk(messages: DataFrame) -> DataFrame:
    """Rows the net/disk consumer lands: table, timestamp, server_id, metric, value."""
    log = decoded_log(messages.filter(F.col("topic").isin("topic-net", "topic-disk")))
    return split_with_fallback(log)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot land, with the first reason that applies.

    Rejects are found before deduplication (copies share their reason), so
    only the few rejected records are shuffled with their payload text.
    """
    flagged = reject_reason(decode_messages(messages))
    rejected = flagged.filter(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason", "payload")
    return distinct_messages(rejected)


def metric_names(messages: DataFrame) -> DataFrame:
    """Messages per topic and payload metric name, with reporting servers."""
    log = decoded_log(messages).filter("decoded")
    expected = F.coalesce(F.col("metric") == F.substring_index(F.col("topic"), "-", -1), F.lit(False))
    return log.groupBy("topic", "metric", "has_metric_key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.countDistinct("server_id").alias("servers"),
    ).withColumn("expected", expected)


def delivery_audit(messages: DataFrame) -> DataFrame:
    """Per topic partition: rows, messages, repeats, replayed payloads and offset gaps."""
    agg = messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("offset").alias("message_count"),
        F.countDistinct("value").alias("distinct_payloads"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    return agg.select(
        "topic", "partition", "row_count", "message_count",
        (F.col("row_count") - F.col("message_count")).alias("repeated_rows"),
        "distinct_payloads",
        (F.col("message_count") - F.col("distinct_payloads")).alias("replayed"),
        "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("message_count")).alias("offset_gaps"),
        "first_time", "last_time",
    )


def lateness_seconds() -> F.Column:
    """Broker time minus the stamped second, in seconds with fractions."""
    return F.unix_micros("broker_time") / F.lit(1e6) - F.col("second")


def late_log(messages: DataFrame, lateness: float = DEFAULT_LATENESS) -> DataFrame:
    """Messages that reached the broker more than ``lateness`` seconds after their stamp."""
    log = decoded_log(messages).filter(F.col("decoded") & F.col("second").isNotNull())
    return log.select(
        "topic", "partition", "offset", "server_id", "metric",
        F.col("second").alias("event_second"), "broker_time",
        lateness_seconds().alias("lateness_seconds"),
    ).filter(F.col("lateness_seconds") > F.lit(float(lateness)))


def reconciliation(wide: DataFrame, messages: DataFrame, landed: dict[str, DataFrame]) -> DataFrame:
    """Per server and metric: wide rows, broker messages and landed rows.

    The three counts are stacked and summed by (server_id, metric), so a NULL
    server forms its own group without a null-safe join.
    """
    metrics = F.array(*[F.lit(m) for m, _ in METRIC_COLUMNS])
    wide_counts = (wide.groupBy("server_id").agg(F.count(F.lit(1)).alias("n"))
                   .select("server_id", F.explode(metrics).alias("metric"),
                           F.col("n").alias("wide_rows"), F.lit(0).cast("long").alias("message_rows"),
                           F.lit(0).cast("long").alias("landed_rows")))
    log = decoded_log(messages.filter(F.col("topic").isin(*[f"topic-{m}" for m, _ in METRIC_COLUMNS])))
    msg_counts = (log.filter("decoded")
                  .groupBy("server_id", F.substring_index("topic", "-", -1).alias("metric"))
                  .agg(F.count(F.lit(1)).alias("message_rows"))
                  .select("server_id", "metric", F.lit(0).cast("long").alias("wide_rows"),
                          "message_rows", F.lit(0).cast("long").alias("landed_rows")))
    parts = [wide_counts, msg_counts]
    for metric, df in landed.items():
        parts.append(df.groupBy("server_id").agg(F.count(F.lit(1)).alias("landed_rows")).select(
            "server_id", F.lit(metric).alias("metric"), F.lit(0).cast("long").alias("wide_rows"),
            F.lit(0).cast("long").alias("message_rows"), "landed_rows"))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    total = stacked.groupBy("server_id", "metric").agg(
        F.sum("wide_rows").alias("wide_rows"), F.sum("message_rows").alias("message_rows"),
        F.sum("landed_rows").alias("landed_rows"))
    return total.withColumn("lost_or_extra", F.col("message_rows") - F.col("wide_rows"))


def active_servers(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct servers per topic and event-time minute (HyperLogLog++).

    The sketch is merged map-side, so a busy minute costs a fixed-size register
    set rather than a set of ids; the estimate is capped by the exact message
    count, which it can never exceed.
    """
    from pulsegrid.functions.labels import minute_of

    log = decoded_log(messages).filter(F.col("decoded") & F.col("second").isNotNull()
                                       & F.col("server_id").isNotNull())
    agg = log.groupBy("topic", minute_of("second").alias("minute")).agg(
        F.approx_count_distinct("server_id", rsd).alias("estimate"),
        F.count(F.lit(1)).alias("messages"))
    return agg.select("topic", "minute", F.least("estimate", "messages").alias("servers"), "messages")


def collector_rows(wide: DataFrame) -> DataFrame:
    """Rows per (collector, server_id), with rows missing any measure."""
    missing = None
    for _, c in METRIC_COLUMNS:
        cond = F.col(c).isNull() | F.isnan(c)
        missing = cond if missing is None else (missing | cond)
    return wide.groupBy("collector", "server_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(missing, True)).alias("missing_measures"))


# Jobs over a folder of tables ------------------------------------------------

def publish_metrics(spark: SparkSession, root: str, date_text: str = DEFAULT_DATE) -> DataFrame:
    """Every wide sample as four metric messages addressed to their topics."""
    return publish_messages(read_wide(spark, root), date_text)


def read_wide_samples(spark: SparkSession, root: str, date_text: str = DEFAULT_DATE) -> DataFrame:
    """Typed wide samples with stamped time, epoch second and a timed flag."""
    return typed_wide(read_wide(spark, root), date_text).select(
        "server_id", "stamp", "second", *[c for _, c in METRIC_COLUMNS], "timed")


def decode_metric_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct broker message decoded into one typed event table."""
    return decoded_log(read_messages(spark, root)).select(
        "topic", "partition", "offset", "broker_time", "decoded", "event_time",
        "server_id", "metric", "value_num", "second")


def message_rejects(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Messages the landing jobs cannot land, written to a quarantine table (by default in the shared work folder)."""
    return write_quarantine(rejected_messages(read_messages(spark, root)), path or fresh_work_path(spark, "quarantine"))


def metric_name_census(spark: SparkSession, root: str) -> DataFrame:
    """Messages per topic and payload metric name."""
    return metric_names(read_messages(spark, root))


def message_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Delivery audit per topic partition."""
    return delivery_audit(read_messages(spark, root))


def late_messages(spark: SparkSession, root: str, lateness: float = DEFAULT_LATENESS) -> DataFrame:
    """Messages stamped more than ``lateness`` seconds before they reached the broker."""
    return late_log(read_messages(spark, root), lateness)


def ingest_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Sample counts per server and metric across wide table, broker log and landed tables."""
    landed = {m: read_landed(spark, root, m) for m in ("cpu", "mem", "net", "disk")}
    return reconciliation(read_wide(spark, root), read_messages(spark, root), landed)


def active_servers_per_minute_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate reporting servers per topic and minute over the whole log."""
    return active_servers(read_messages(spark, root))


def collector_census(spark: SparkSession, root: str) -> DataFrame:
    """Collector versions per server, with row counts."""
    return collector_rows(read_wide(spark, root))


def land_cpu_mem_rows(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the cpu/mem landing rule over the whole log."""
    return landed_cpu_mem(read_messages(spark, root))


def land_net_disk_rows(spark: SparkSession, root: str) -> DataFrame:
    """Batch form of the net/disk landing rule over the whole log."""
    return landed_net_disk(read_messages(spark, root))


def wide_window_stats(wide: DataFrame, date_text: str = DEFAULT_DATE, size: int = 30,
                      slide: int = 10) -> DataFrame:
    """Per server and aligned window: averages of cpu and memory, peaks of network and disk.

    Exact repeated wide rows count once; rows whose stamped time does not
    parse are skipped.  One pass: each row is exploded into its windows and
    aggregated once.
    """
    from pulsegrid.operators.windows import explode_windows

    typed = typed_wide(wide.distinct(), date_text).filter("timed")
    assigned = explode_windows(typed, "second", size, slide,
                               keep=["server_id", "cpu_pct", "mem_pct", "net_in", "disk_io"])
    return assigned.groupBy("server_id", "win_start", "win_end").agg(
        F.count(F.lit(1)).alias("samples"),
        F.avg("cpu_pct").alias("avg_cpu"),
        F.avg("mem_pct").alias("avg_mem"),
        F.max("net_in").alias("max_net_in"),
        F.max("disk_io").alias("max_disk_io"),
    )


def wide_sample_window_stats(spark: SparkSession, root: str, date_text: str = DEFAULT_DATE) -> DataFrame:
    """Window statistics straight from the wide table."""
    return wide_window_stats(read_wide(spark, root), date_text)


# Reference SQL (DuckDB, tables registered as views by name) ------------------


# Distinct broker messages with decoded payload fields (a NaN token is kept
# as text and is not a decimal, so it decodes to a NULL value).
DECODED_MESSAGES_CTE = f"""
dm AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM metric_messages),
a AS (SELECT topic, "partition", "offset", "timestamp" AS broker_time, decode(value) AS payload, value AS raw FROM dm),
j AS (SELECT *, (CASE WHEN json_valid(payload) THEN payload END)::JSON AS j0 FROM a),
o AS (SELECT *, CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS o FROM j),
dec AS (
  SELECT topic, "partition", "offset", broker_time, payload, raw, o IS NOT NULL AS decoded,
         json_extract_string(o, '$.timestamp') AS event_time,
         json_extract_string(o, '$.server_id') AS server_id,
         json_extract_string(o, '$.metric') AS metric,
         coalesce(json_exists(o, '$.metric'), false) AS has_metric_key,
         {_dec("json_extract_string(o, '$.value')")} AS value_num,
         {_sec("json_extract_string(o, '$.timestamp')")} AS second
  FROM o)"""

# Every distinct message decoded.
DECODE_METRIC_MESSAGES_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT topic, "partition" AS partition, "offset" AS offset, broker_time, decoded, event_time, server_id, metric,
       value_num, second
FROM dec
"""

# Messages that cannot land, with the first applicable reason.
MESSAGE_REJECTS_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
r AS (SELECT *, CASE
        WHEN topic NOT IN ('topic-cpu', 'topic-mem', 'topic-net', 'topic-disk') THEN 'unknown_topic'
        WHEN NOT decoded THEN 'invalid_json'
        WHEN NOT has_metric_key THEN 'missing_metric'
        WHEN topic IN ('topic-cpu', 'topic-mem') AND (metric IS NULL OR metric NOT IN ('cpu', 'mem')) THEN 'dropped_metric'
      END AS reason FROM dec)
SELECT topic, "partition" AS partition, "offset" AS offset, reason, payload FROM r WHERE reason IS NOT NULL
"""

# Messages per topic and payload metric name.
METRIC_NAME_CENSUS_SQL = f"""
WITH {DECODED_MESSAGES_CTE}
SELECT topic, metric, has_metric_key, count(*) AS messages, count(DISTINCT server_id) AS servers,
       coalesce(metric = substr(topic, 7), false) AS expected
FROM dec WHERE decoded GROUP BY topic, metric, has_metric_key
"""

# Delivery audit per topic partition.
MESSAGE_DELIVERY_AUDIT_SQL = """
SELECT topic, "partition" AS partition, count(*) AS row_count, count(DISTINCT "offset") AS message_count,
       count(*) - count(DISTINCT "offset") AS repeated_rows,
       count(DISTINCT value) AS distinct_payloads,
       count(DISTINCT "offset") - count(DISTINCT value) AS replayed,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS offset_gaps,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM metric_messages GROUP BY topic, "partition"
"""

# Messages more than 60 seconds late.
LATE_MESSAGES_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
l AS (SELECT *, epoch_us(broker_time) / 1e6 - second AS lateness_seconds FROM dec WHERE decoded AND second IS NOT NULL)
SELECT topic, "partition" AS partition, "offset" AS offset, server_id, metric, second AS event_second, broker_time,
       lateness_seconds
FROM l WHERE lateness_seconds > 60
"""

# Counts per server and metric across the wide table, the log and the landed tables.
INGEST_RECONCILIATION_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
metrics AS (SELECT unnest(['cpu', 'mem', 'net', 'disk']) AS metric),
w AS (SELECT server_id, metric, count(*) AS n FROM wide_samples, metrics GROUP BY ALL),
m AS (SELECT server_id, substr(topic, 7) AS metric, count(*) AS n FROM dec
      WHERE decoded AND topic IN ('topic-cpu', 'topic-mem', 'topic-net', 'topic-disk') GROUP BY ALL),
l AS (SELECT server_id, 'cpu' AS metric, count(*) AS n FROM cpu_landed GROUP BY ALL
      UNION ALL SELECT server_id, 'mem', count(*) FROM mem_landed GROUP BY ALL
      UNION ALL SELECT server_id, 'net', count(*) FROM net_landed GROUP BY ALL
      UNION ALL SELECT server_id, 'disk', count(*) FROM disk_landed GROUP BY ALL),
k AS (SELECT server_id, metric FROM w UNION SELECT server_id, metric FROM m UNION SELECT server_id, metric FROM l)
SELECT k.server_id, k.metric, coalesce(w.n, 0) AS wide_rows, coalesce(m.n, 0) AS message_rows,
       coalesce(l.n, 0) AS landed_rows, coalesce(m.n, 0) - coalesce(w.n, 0) AS lost_or_extra
FROM k
LEFT JOIN w ON k.server_id IS NOT DISTINCT FROM w.server_id AND k.metric = w.metric
LEFT JOIN m ON k.server_id IS NOT DISTINCT FROM m.server_id AND k.metric = m.metric
LEFT JOIN l ON k.server_id IS NOT DISTINCT FROM l.server_id AND k.metric = l.metric
"""

# Rows per collector and server.
COLLECTOR_CENSUS_SQL = """
SELECT collector, server_id, count(*) AS rows,
       count(*) FILTER (WHERE cpu_pct IS NULL OR isnan(cpu_pct) OR mem_pct IS NULL OR isnan(mem_pct)
                        OR net_in IS NULL OR isnan(net_in) OR disk_io IS NULL OR isnan(disk_io)) AS missing_measures
FROM wide_samples GROUP BY collector, server_id
"""

_WIDE_TYPED_SQL = f"""
wt AS (SELECT server_id, '2026-03-02 ' || trim(ts, ' ' || chr(9)) AS stamp,
              CASE WHEN isnan(cpu_pct) THEN NULL ELSE cpu_pct END AS cpu_pct,
              CASE WHEN isnan(mem_pct) THEN NULL ELSE mem_pct END AS mem_pct,
              CASE WHEN isnan(net_in) THEN NULL ELSE net_in END AS net_in,
              CASE WHEN isnan(disk_io) THEN NULL ELSE disk_io END AS disk_io
       FROM wide_samples),
wts AS (SELECT *, {_sec('stamp')} AS second FROM wt)"""

# Typed wide samples.
READ_WIDE_SAMPLES_SQL = f"""
WITH {_WIDE_TYPED_SQL}
SELECT server_id, stamp, second, cpu_pct, mem_pct, net_in, disk_io, second IS NOT NULL AS timed FROM wts
"""

# Four messages per wide row.
PUBLISH_METRICS_SQL = f"""
WITH {_WIDE_TYPED_SQL},
u AS (SELECT stamp, server_id, 'cpu' AS metric, cpu_pct AS value FROM wt
      UNION ALL SELECT stamp, server_id, 'mem', mem_pct FROM wt
      UNION ALL SELECT stamp, server_id, 'net', net_in FROM wt
      UNION ALL SELECT stamp, server_id, 'disk', disk_io FROM wt)
SELECT 'topic-' || metric AS topic, stamp, server_id, metric, value,
       '{{"timestamp": ' || coalesce(to_json(stamp)::VARCHAR, 'null') ||
       ', "server_id": ' || coalesce(to_json(server_id)::VARCHAR, 'null') ||
       ', "metric": ' || to_json(metric)::VARCHAR ||
       ', "value": ' || coalesce(value::VARCHAR, 'null') || '}}' AS payload
FROM u
"""

# Window statistics from the wide table (literal range join on aligned windows).
WIDE_SAMPLE_WINDOW_STATS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM wide_samples),
wt AS (SELECT server_id, '2026-03-02 ' || trim(ts, ' ' || chr(9)) AS stamp,
              CASE WHEN isnan(cpu_pct) THEN NULL ELSE cpu_pct END AS cpu_pct,
              CASE WHEN isnan(mem_pct) THEN NULL ELSE mem_pct END AS mem_pct,
              CASE WHEN isnan(net_in) THEN NULL ELSE net_in END AS net_in,
              CASE WHEN isnan(disk_io) THEN NULL ELSE disk_io END AS disk_io
       FROM d),
wts AS (SELECT *, {_sec('stamp')} AS second FROM wt WHERE {_sec('stamp')} IS NOT NULL),
b AS (SELECT (floor(min(second) / 10.0) * 10)::BIGINT - 20 AS lo, max(second) AS hi FROM wts),
spine AS (SELECT unnest(range(lo, hi + 1, 10)) AS s FROM b)
SELECT server_id, s AS win_start, s + 30 AS win_end, count(*) AS samples, avg(cpu_pct) AS avg_cpu,
       avg(mem_pct) AS avg_mem, max(net_in) AS max_net_in, max(disk_io) AS max_disk_io
FROM wts JOIN spine ON wts.second >= spine.s AND wts.second < spine.s + 30
GROUP BY server_id, s
"""
