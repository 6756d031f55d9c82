"""Topics dealt anew over several partitions, with all messages of a server in one of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.functions.payload import decode_payloads
from pulsegrid.plans.messages import DECODED_MESSAGES_CTE
from pulsegrid.session import fresh_work_path, materialize
from pulsegrid.sources.tables import read_messages

_BY_TIME = ("timestamp", "old_partition", "old_offset")


def _numbered(messages: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Number the messages of each group from 0 in order of time, minute by minute.

    Only the minutes' counts are added up along a group, so no task orders more
    than a minute of it.
    """
    timed = messages.withColumn("minute", F.date_trunc("minute", "timestamp"))
    minutes = timed.groupBy(*keys, "minute").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy(*keys).orderBy("minute")) - F.col("n")
    inside = F.row_number().over(Window.partitionBy(*keys, "minute").orderBy(*_BY_TIME)) - 1
    placed = timed.withColumn("inside", inside).join(minutes.select(*keys, "minute", earlier.alias("earlier")), [*keys, "minute"])
    return placed.withColumn(name, F.col("earlier") + F.col("inside")).drop("minute", "inside", "earlier")


def repartitioned(messages: DataFrame, partitions: int = 8) -> DataFrame:
    """Each distinct message with its server as key and its place among ``partitions`` of its topic.

    The keys of a topic are laid end to end, each as long as it has messages,
    followed by the messages without a key.  The line is cut into equal parts,
    and a key belongs to the part it begins in.  So no partition holds
    more than its even share and one key.
    Output: topic, partition, offset, key, value, timestamp, old_partition, old_offset.
    """
    place = ["topic", F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset")]
    log = decode_payloads(messages, keep=[*place, "timestamp", "value"])
    log = log.select("topic", "old_partition", "old_offset", "timestamp", "value", "server_id")
    log = materialize(log.dropDuplicates(["topic", "old_partition", "old_offset"]), "message-log")

    keys = log.groupBy("topic", "server_id").agg(F.count(F.lit(1)).alias("n"))
    topic = Window.partitionBy("topic")
    line = topic.orderBy(F.asc_nulls_last("server_id"))
    keys = materialize(keys.select("topic", "server_id", F.sum("n").over(topic).alias("messages"),
                                   (F.sum("n").over(line) - F.col("n")).alias("begins")), "message-keys")

    def part(begins: Column) -> Column:
        return F.floor(begins * partitions / F.col("messages")).cast("int").alias("partition")

    columns = [F.col(c) for c in log.columns]
    with_key = log.join(keys.filter(F.col("server_id").isNotNull()), ["topic", "server_id"]).select(*columns, part(F.col("begins")))
    alone = _numbered(log.filter(F.col("server_id").isNull()), ["topic"], "number")
    alone = alone.join(keys.filter(F.col("server_id").isNull()).drop("server_id"), "topic")
    dealt = with_key.unionByName(alone.select(*columns, part(F.col("begins") + F.col("number"))))
    return _numbered(dealt, ["topic", "partition"], "offset").select(
        "topic", "partition", F.col("offset").cast("long").alias("offset"), F.col("server_id").cast("binary").alias("key"),
        "value", "timestamp", "old_partition", "old_offset")


def repartition_message_log(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the message log with eight partitions a topic to a new folder, ``path``, and return it."""
    path = path or fresh_work_path(spark, "repartitioned-log")
    log = repartitioned(read_messages(spark, root))
    log.write.partitionBy("partition").parquet(path)
    return spark.read.schema(log.schema).parquet(path).select(*log.columns)


# The same line of keys, over single messages.
REPARTITION_MESSAGE_LOG_SQL = f"""
WITH {DECODED_MESSAGES_CTE},
l AS (SELECT *, count(*) OVER (PARTITION BY topic) AS messages, row_number() OVER (
        PARTITION BY topic ORDER BY server_id NULLS LAST, broker_time, "partition", "offset") - 1 AS place FROM dec),
p AS (SELECT *, (CASE WHEN server_id IS NULL THEN place ELSE min(place) OVER (PARTITION BY topic, server_id) END)
        * 8 // messages AS part FROM l)
SELECT topic, part::INTEGER AS "partition", row_number() OVER (
         PARTITION BY topic, part ORDER BY broker_time, "partition", "offset") - 1 AS "offset",
       encode(server_id) AS key, raw AS value, broker_time AS "timestamp", "partition" AS old_partition,
       "offset" AS old_offset
FROM p
"""
