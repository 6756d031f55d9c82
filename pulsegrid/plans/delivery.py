"""What lost and late messages do to the alerts, and how to make up for lost ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.functions.payload import decode_payloads, encode_payload
from pulsegrid.operators.reshape import TOPIC_PREFIX, split_named_metrics, split_with_fallback, unpivot_metrics
from pulsegrid.plans.cpu_mem import DEFAULT_ORIGIN, cpu_mem_windows_from_totals
from pulsegrid.plans.messages import (
    DECODED_MESSAGES_CTE,
    DEFAULT_DATE,
    DEFAULT_LATENESS,
    PUBLISH_METRICS_SQL,
    decoded_log,
    lateness_seconds,
)
from pulsegrid.session import fresh_work_path, materialize
from pulsegrid.sources.tables import read_messages, read_wide
from pulsegrid.sources.topics import publish
from pulsegrid.streaming.continuous import net_disk_window_peaks, pair_key_totals, peak_alerts, with_event_time
from pulsegrid.streaming.jobs import STREAM_CPU_MEM_WINDOW_ALERTS_SQL, STREAM_NET_DISK_WINDOW_ALERTS_SQL
from pulsegrid.streaming.landing import CPU_MEM_TOPICS, NET_DISK_TOPICS


def missing_messages(wide: DataFrame, records: DataFrame, date_text: str = DEFAULT_DATE) -> DataFrame:
    """The messages of ``wide`` that no record (``topic``, ``value``) on their topic holds intact.

    A message is a distinct topic, stamp, server, metric and finite value. Samples and
    records are put on top of each other and grouped by these, so NULLs meet
    like other values, and only groups without a record are left. Output as ``publish_metrics``.
    """
    keys = ["topic", "stamp", "server_id", "metric", "value"]
    wanted = unpivot_metrics(wide, date_text).filter(F.abs("value") < float("inf"))
    wanted = wanted.select(F.concat(F.lit(TOPIC_PREFIX), "metric").alias("topic"), *keys[1:], F.lit(False).alias("arrived"))
    came = decode_payloads(records, keep=["topic"]).filter(F.col("value_num").isNotNull()).select(
        "topic", F.col("event_time").alias("stamp"), "server_id", "metric", F.col("value_num").alias("value"),
        F.lit(True).alias("arrived"))
    both = wanted.unionByName(came).groupBy(*keys).agg(F.bool_or("arrived").alias("arrived"))
    return both.filter(~F.col("arrived")).select(
        *keys, encode_payload("stamp", "server_id", "metric", "value", plain_metric=True).alias("payload"))


def alert_changes(messages: DataFrame, lateness: float = DEFAULT_LATENESS, origin: int = DEFAULT_ORIGIN) -> DataFrame:
    """Alerts that appear, vanish or change once messages later than ``lateness`` seconds count.

    The log is decoded once. Each report is made twice from that copy, with and without
    the late messages, and only windows with an alert are compared.
    Output: report, server_id, window_start, punctual_alert, final_alert.
    """
    log = decoded_log(messages).withColumn("late", F.coalesce(lateness_seconds() > lateness, F.lit(False)))
    log = materialize(log, "decoded-log")
    versions = []
    for version, part in (("final_alert", log), ("punctual_alert", log.filter(~F.col("late")))):
        pairs = pair_key_totals(split_named_metrics(part.filter(F.col("topic").isin(CPU_MEM_TOPICS))))
        samples = with_event_time(split_with_fallback(part.filter(F.col("topic").isin(NET_DISK_TOPICS))), "timestamp")
        reports = {"cpu_mem": cpu_mem_windows_from_totals(pairs, origin), "net_disk": peak_alerts(net_disk_window_peaks(samples))}
        for report, rows in reports.items():
            versions.append(rows.filter("alert <> ''").select(
                F.lit(report).alias("report"), "server_id", "window_start", F.lit(version).alias("version"), "alert"))
    stacked = versions[0]
    for v in versions[1:]:
        stacked = stacked.unionByName(v)
    alert = {v: F.max(F.when(F.col("version") == v, F.col("alert"))).alias(v) for v in ("punctual_alert", "final_alert")}
    compared = stacked.groupBy("report", "server_id", "window_start").agg(*alert.values())
    return compared.filter(~F.col("punctual_alert").eqNullSafe(F.col("final_alert")))


# Jobs over a folder of tables ------------------------------------------------

def republish_missing_messages(spark: SparkSession, root: str, topics: str | None = None) -> DataFrame:
    """Publish the messages that never reached the broker intact, and return them.

    They are added to the captured topics in ``topics``, by default in the shared work folder.
    """
    missing = materialize(missing_messages(read_wide(spark, root), read_messages(spark, root)), "missing-messages")
    publish(missing, topics or fresh_work_path(spark, "topics"))
    return missing


def late_message_alert_changes(spark: SparkSession, root: str) -> DataFrame:
    """Alerts that appear, vanish or change once late messages are counted."""
    return alert_changes(read_messages(spark, root))


# Reference SQL (DuckDB, tables registered as views by name) ------------------

# Published messages without an equal message on their topic.
REPUBLISH_MISSING_MESSAGES_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
p AS ({PUBLISH_METRICS_SQL})
SELECT DISTINCT topic, stamp, server_id, metric, value, payload FROM p
WHERE isfinite(value) AND NOT EXISTS (
  SELECT 1 FROM dec WHERE dec.topic = p.topic AND dec.metric = p.metric AND dec.value_num = p.value
    AND dec.event_time IS NOT DISTINCT FROM p.stamp AND dec.server_id IS NOT DISTINCT FROM p.server_id)
"""


def _both_reports(table: str) -> str:
    """Alerting windows of both continuous reports over the messages in ``table``."""
    one, two = (sql.replace("FROM metric_messages", f"FROM {table}")
                for sql in (STREAM_CPU_MEM_WINDOW_ALERTS_SQL, STREAM_NET_DISK_WINDOW_ALERTS_SQL))
    return f"""SELECT 'cpu_mem' AS report, server_id, window_start, alert FROM ({one}) WHERE alert <> ''
UNION ALL SELECT 'net_disk', server_id, window_start, alert FROM ({two}) WHERE alert IS NOT NULL"""


# Both reports with and without the late messages, joined by window.
LATE_MESSAGE_ALERT_CHANGES_SQL = f"""
WITH punctual AS (
  WITH {DECODED_MESSAGES_CTE}
  SELECT m.* FROM metric_messages m JOIN dec USING (topic, "partition", "offset")
  WHERE NOT coalesce(decoded AND epoch_us(broker_time) / 1e6 - second > 60, false)),
a AS ({_both_reports("metric_messages")}),
b AS ({_both_reports("punctual")})
SELECT coalesce(a.report, b.report) AS report, coalesce(a.server_id, b.server_id) AS server_id,
       coalesce(a.window_start, b.window_start) AS window_start, b.alert AS punctual_alert, a.alert AS final_alert
FROM a FULL JOIN b ON a.report = b.report AND a.server_id = b.server_id AND a.window_start = b.window_start
WHERE a.alert IS DISTINCT FROM b.alert
"""
