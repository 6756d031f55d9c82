"""Whole chains in batch: wide samples or the broker log straight to both reports.

``wide_to_alert_reports`` publishes every wide sample as four messages, lands
them with the two landing rules (each message once), writes the measures as
decimal text like the landed tables, and computes both reports.
``alerts_from_message_log`` starts from the broker log instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.plans import cpu_mem, net_disk
from pulsegrid.plans.messages import DEFAULT_DATE, decoded_log, publish_messages
from pulsegrid.operators.reshape import decode_messages, split_named_metrics, split_with_fallback
from pulsegrid.session import materialize
from pulsegrid.sources.report_sink import write_report
from pulsegrid.sources.tables import read_messages, read_wide


def landed_from_rows(cpu_mem_rows: DataFrame, net_disk_rows: DataFrame) -> dict[str, DataFrame]:
    """Landed-table layout (text measures) from landing-rule output."""
    text = F.col("measure").cast("string")
    cpu = cpu_mem_rows.filter(F.col("table") == "cpu").select("ts", "server_id", text.alias("cpu_pct"))
    mem = cpu_mem_rows.filter(F.col("table") == "mem").select("ts", "server_id", text.alias("mem_pct"))
    env = [F.col("timestamp"), F.col("server_id"), F.col("metric"), F.col("value").cast("string").alias("value")]
    net = net_disk_rows.filter(F.col("table") == "net").select(*env)
    disk = net_disk_rows.filter(F.col("table") == "disk").select(*env)
    return {"cpu": cpu, "mem": mem, "net": net, "disk": disk}


def both_reports(landed: dict[str, DataFrame]) -> DataFrame:
    """Union of report 1 and report 2 with a report column and generic measure names, unordered."""
    r1 = cpu_mem.cpu_mem_report(landed["cpu"], landed["mem"], ordered=False).select(
        F.lit("cpu_mem").alias("report"), "server_id", "window_start", "window_end",
        F.col("avg_cpu").alias("measure_a"), F.col("avg_mem").alias("measure_b"), "alert")
    r2 = net_disk.net_disk_report(landed["net"], landed["disk"], ordered=False).select(
        F.lit("net_disk").alias("report"), "server_id", "window_start", "window_end",
        F.col("max_net_in").alias("measure_a"), F.col("max_disk_io").alias("measure_b"), "alert")
    return r1.unionByName(r2)


def published_landing(wide: DataFrame, date_text: str = DEFAULT_DATE) -> dict[str, DataFrame]:
    """Publish the wide samples, then land the messages: four landed tables."""
    msgs = publish_messages(wide, date_text).select("topic", F.col("payload").alias("value"))
    decoded = decode_messages(msgs.select(
        "topic", F.lit(0).alias("partition"), F.lit(None).cast("long").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"), "value"))
    decoded = materialize(decoded, "published-messages")
    cpu_mem_rows = split_named_metrics(decoded.filter(F.col("topic").isin("topic-cpu", "topic-mem")))
    net_disk_rows = split_with_fallback(decoded.filter(F.col("topic").isin("topic-net", "topic-disk")))
    return landed_from_rows(cpu_mem_rows, net_disk_rows)


def write_chain(spark: SparkSession, root: str, target: str, date_text: str = DEFAULT_DATE) -> None:
    """Run the whole chain and write the four landed tables and both ordered reports under ``target``."""
    landed = published_landing(read_wide(spark, root), date_text)
    target = target.rstrip("/")
    for name, df in landed.items():
        df.write.mode("overwrite").parquet(f"{target}/{name}_landed")
    stored = {m: spark.read.parquet(f"{target}/{m}_landed") for m in landed}
    write_report(cpu_mem.cpu_mem_report(stored["cpu"], stored["mem"]), f"{target}/cpu_mem_report")
    write_report(net_disk.net_disk_report(stored["net"], stored["disk"]), f"{target}/net_disk_report")


# Jobs over a folder of tables ------------------------------------------------

def wide_to_alert_reports(spark: SparkSession, root: str, date_text: str = DEFAULT_DATE) -> DataFrame:
    """Both reports computed from the wide samples through publishing and landing."""
    return both_reports(published_landing(read_wide(spark, root), date_text))


def alerts_from_message_log(spark: SparkSession, root: str) -> DataFrame:
    """Both reports computed straight from the broker log.

    The log is decoded and deduplicated once and written to the shared work
    folder; the four tables are split from that copy.
    """
    log = materialize(decoded_log(read_messages(spark, root)), "decoded-log")
    cpu_mem_rows = split_named_metrics(log.filter(F.col("topic").isin("topic-cpu", "topic-mem")))
    net_disk_rows = split_with_fallback(log.filter(F.col("topic").isin("topic-net", "topic-disk")))
    return both_reports(landed_from_rows(cpu_mem_rows, net_disk_rows))


# Reference SQL (DuckDB, tables registered as views by name) ------------------

def _reports_over(landed_ctes: str) -> str:
    """Both reports over landed tables defined by ``landed_ctes`` (which shadow the stored ones)."""
    return f"""
WITH {landed_ctes},
r1 AS ({cpu_mem.CPU_MEM_ALERTS_SQL}),
r2 AS ({net_disk.NET_DISK_ALERTS_SQL})
SELECT 'cpu_mem' AS report, server_id, window_start, window_end, avg_cpu AS measure_a, avg_mem AS measure_b, alert
FROM r1
UNION ALL
SELECT 'net_disk', server_id, window_start, window_end, max_net_in, max_disk_io, alert FROM r2
"""


# Both reports from the wide table: every wide row lands once in each table,
# with its trimmed, dated time and its measure as text (NaN as NULL).
WIDE_TO_ALERT_REPORTS_SQL = _reports_over("""
wt AS (SELECT '2026-03-02 ' || trim(ts, ' ' || chr(9)) AS stamp, server_id,
              CASE WHEN isnan(cpu_pct) THEN NULL ELSE cpu_pct END::VARCHAR AS cpu_pct,
              CASE WHEN isnan(mem_pct) THEN NULL ELSE mem_pct END::VARCHAR AS mem_pct,
              CASE WHEN isnan(net_in) THEN NULL ELSE net_in END::VARCHAR AS net_in,
              CASE WHEN isnan(disk_io) THEN NULL ELSE disk_io END::VARCHAR AS disk_io
       FROM wide_samples),
cpu_landed AS (SELECT stamp AS ts, server_id, cpu_pct FROM wt),
mem_landed AS (SELECT stamp AS ts, server_id, mem_pct FROM wt),
net_landed AS (SELECT stamp AS timestamp, server_id, 'net' AS metric, net_in AS value FROM wt),
disk_landed AS (SELECT stamp AS timestamp, server_id, 'disk' AS metric, disk_io AS value FROM wt)""")

# Both reports from the broker log, landed by the two landing rules.
ALERTS_FROM_MESSAGE_LOG_SQL = _reports_over("""
dm AS (SELECT DISTINCT topic, "partition", "offset", value FROM metric_messages),
a AS (SELECT topic, decode(value) AS payload FROM dm),
j AS (SELECT *, (CASE WHEN json_valid(payload) THEN payload END)::JSON AS j0 FROM a),
o AS (SELECT topic, CASE WHEN json_type(j0) = 'OBJECT' THEN j0 END AS o FROM j),
dec AS (SELECT topic, json_extract_string(o, '$.timestamp') AS event_time,
               json_extract_string(o, '$.server_id') AS server_id, json_extract_string(o, '$.metric') AS metric,
               json_exists(o, '$.metric') AS has_metric, json_extract_string(o, '$.value') AS value_text
        FROM o WHERE o IS NOT NULL),
cpu_landed AS (SELECT event_time AS ts, server_id, value_text AS cpu_pct FROM dec
               WHERE topic IN ('topic-cpu', 'topic-mem') AND metric = 'cpu'),
mem_landed AS (SELECT event_time AS ts, server_id, value_text AS mem_pct FROM dec
               WHERE topic IN ('topic-cpu', 'topic-mem') AND metric = 'mem'),
net_landed AS (SELECT event_time AS timestamp, server_id, metric, value_text AS value FROM dec
               WHERE topic IN ('topic-net', 'topic-disk') AND has_metric AND metric = 'net'),
disk_landed AS (SELECT event_time AS timestamp, server_id, metric, value_text AS value FROM dec
                WHERE topic IN ('topic-net', 'topic-disk') AND has_metric AND metric IS DISTINCT FROM 'net')""")
