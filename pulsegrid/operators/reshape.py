"""Reshaping between the wide sample layout, metric messages and landed tables.

* ``unpivot_metrics``: one wide row becomes four metric rows (cpu, mem, net,
  disk), missing measures included.
* ``route_topics``: metric *m* is addressed to topic ``topic-m``.
* ``decode_messages``: broker records to typed envelope fields.
* ``split_named_metrics`` / ``split_with_fallback``: the two landing rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.parsing import nan_to_null, parse_epoch_second, stamp_date
from pulsegrid.functions.payload import decode_payloads, encode_payload

# The four metrics of a wide sample, in publishing order, with their columns.
METRIC_COLUMNS = (("cpu", "cpu_pct"), ("mem", "mem_pct"), ("net", "net_in"), ("disk", "disk_io"))
METRIC_TOPICS = tuple(f"topic-{m}" for m, _ in METRIC_COLUMNS)
TOPIC_PREFIX = "topic-"


def typed_wide(wide: DataFrame, date_text: str) -> DataFrame:
    """Wide samples with a stamped time and epoch second; NaN measures become NULL."""
    stamp = stamp_date(date_text, "ts")
    return wide.select(
        "server_id",
        stamp.alias("stamp"),
        parse_epoch_second(stamp).alias("second"),
        *[nan_to_null(c).alias(c) for _, c in METRIC_COLUMNS],
    ).withColumn("timed", F.col("second").isNotNull())


def unpivot_metrics(wide: DataFrame, date_text: str) -> DataFrame:
    """Four rows per wide row: (stamp, server_id, metric, value), in cpu, mem, net, disk order.

    No row is dropped or merged; a missing or NaN measure gives a NULL value.
    """
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), nan_to_null(c).cast("double").alias("value"))
                      for m, c in METRIC_COLUMNS])
    return wide.select(stamp_date(date_text, "ts").alias("stamp"), "server_id",
                       F.inline(pairs))


def route_topics(events: DataFrame) -> DataFrame:
    """Add the topic of each metric and its JSON payload."""
    return events.select(
        F.concat(F.lit(TOPIC_PREFIX), F.col("metric")).alias("topic"),
        "stamp", "server_id", "metric", "value",
        encode_payload("stamp", "server_id", "metric", "value", plain_metric=True).alias("payload"),
    )


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per broker position (topic, partition, offset); exact copies collapse."""
    return messages.dropDuplicates(["topic", "partition", "offset"])


def decode_messages(messages: DataFrame) -> DataFrame:
    """Broker records with decoded envelope fields.

    Output: topic, partition, offset, broker_time, decoded, event_time,
    server_id, metric, has_metric_key, value_num, second, payload.
    """
    position = ["topic", "partition", "offset", F.col("timestamp").alias("broker_time")]
    decoded = decode_payloads(messages, keep=[*position, F.col("value").cast("string").alias("payload")])
    return decoded.withColumn("second", parse_epoch_second("event_time"))


def split_named_metrics(decoded: DataFrame, names=("cpu", "mem")) -> DataFrame:
    """Landing rule of the cpu and mem topics: split on the payload's metric name.

    Only messages whose metric is exactly one of ``names`` land; others are
    dropped.  Output: table, ts, server_id, measure.
    """
    kept = decoded.filter(F.col("decoded") & F.col("metric").isin(*names))
    return kept.select(F.col("metric").alias("table"), F.col("event_time").alias("ts"),
                       "server_id", F.col("value_num").alias("measure"))


def split_with_fallback(decoded: DataFrame, match: str = "net", default: str = "disk") -> DataFrame:
    """Landing rule of the net and disk topics: ``match`` to its table, every other metric to ``default``.

    Messages without a metric key do not land.  Output: table, timestamp,
    server_id, metric, value.
    """
    kept = decoded.filter(F.col("decoded") & F.col("has_metric_key"))
    table = F.when(F.col("metric") == match, F.lit(match)).otherwise(F.lit(default))
    return kept.select(table.alias("table"), F.col("event_time").alias("timestamp"),
                       "server_id", "metric", F.col("value_num").alias("value"))


def reject_reason(decoded: DataFrame, named_topics=("topic-cpu", "topic-mem"),
                  named_metrics=("cpu", "mem")) -> DataFrame:
    """Decoded messages with the first reason they cannot land, NULL when they can."""
    reason = (
        F.when(~F.col("topic").isin(*METRIC_TOPICS), F.lit("unknown_topic"))
        .when(~F.col("decoded"), F.lit("invalid_json"))
        .when(~F.col("has_metric_key"), F.lit("missing_metric"))
        .when(F.col("topic").isin(*named_topics)
              & ~F.coalesce(F.col("metric").isin(*named_metrics), F.lit(False)),
              F.lit("dropped_metric"))
    )
    return decoded.withColumn("reason", reason)
