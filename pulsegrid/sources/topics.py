"""Publishing finished messages to topics, and reading captured topics back.

A topic lives on a Kafka cluster or, where there is none, in a folder of files
that hold records in the same layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.session import observed_rows

RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()), T.StructField("topic", T.StringType()),
])


def keyless_records(messages: DataFrame) -> DataFrame:
    """One record without a key for each message (``topic``, ``payload``)."""
    return messages.select(F.lit(None).cast("binary").alias("key"), F.col("payload").cast("binary").alias("value"), "topic")


def publish(messages: DataFrame, path: str | None = None, options: dict | None = None) -> int:
    """Write each message to its topic and return how many there were.

    With ``path`` the records are added to a folder of captured topics; they appear there
    together when all of them are written, so a failed run that is repeated leaves none
    twice. Without it they go to the Kafka cluster that ``options`` names (such as
    ``{"kafka.bootstrap.servers": ...}``), where a task that is retried may send some of its records again.
    All records are flushed when this returns.
    """
    sent = Observation("sent")
    records = keyless_records(messages).observe(sent, F.count(F.lit(1)).alias("rows"))
    if path is None:
        records.write.format("kafka").options(**(options or {})).save()
    else:
        records.write.mode("append").parquet(path)
    return observed_rows(sent)


def read_captured(spark: SparkSession, path: str) -> DataFrame:
    """All records in a folder of captured topics: ``key``, ``value`` and ``topic``."""
    return spark.read.schema(RECORDS).parquet(path)
