"""Declared schemas of every table the jobs read or write.

Schemas are declared once here and applied by name when reading, so extra
columns in the files are ignored and a reordered file still binds correctly.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Wide agent samples, one row per sample; ts is a time of day without a date.
WIDE_SAMPLES = T.StructType([
    T.StructField("ts", T.StringType()),
    T.StructField("server_id", T.StringType()),
    T.StructField("cpu_pct", T.DoubleType()),
    T.StructField("mem_pct", T.DoubleType()),
    T.StructField("net_in", T.DoubleType()),
    T.StructField("disk_io", T.DoubleType()),
    T.StructField("collector", T.StringType()),
])

# Broker records, in the layout a Kafka source produces.
METRIC_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Narrow landed tables: every field is kept as the text that was landed.
CPU_LANDED = T.StructType([
    T.StructField("ts", T.StringType()),
    T.StructField("server_id", T.StringType()),
    T.StructField("cpu_pct", T.StringType()),
])
MEM_LANDED = T.StructType([
    T.StructField("ts", T.StringType()),
    T.StructField("server_id", T.StringType()),
    T.StructField("mem_pct", T.StringType()),
])

# Envelope landed tables (net and disk): the message fields unchanged.
ENVELOPE_LANDED = T.StructType([
    T.StructField("timestamp", T.StringType()),
    T.StructField("server_id", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.StringType()),
])

TABLE_SCHEMAS = {
    "wide_samples": WIDE_SAMPLES,
    "metric_messages": METRIC_MESSAGES,
    "cpu_landed": CPU_LANDED,
    "mem_landed": MEM_LANDED,
    "net_landed": ENVELOPE_LANDED,
    "disk_landed": ENVELOPE_LANDED,
}

# How each landed table names its time and measure columns.
LANDED_LAYOUT = {
    "cpu": ("cpu_landed", "ts", "cpu_pct"),
    "mem": ("mem_landed", "ts", "mem_pct"),
    "net": ("net_landed", "timestamp", "value"),
    "disk": ("disk_landed", "timestamp", "value"),
}

# Report 1: windowed averages of cpu and memory with an alert label.
CPU_MEM_REPORT = T.StructType([
    T.StructField("server_id", T.StringType()),
    T.StructField("window_start", T.StringType()),
    T.StructField("window_end", T.StringType()),
    T.StructField("avg_cpu", T.DoubleType()),
    T.StructField("avg_mem", T.DoubleType()),
    T.StructField("alert", T.StringType()),
])

# Report 2: windowed peaks of network and disk with an alert label.
NET_DISK_REPORT = T.StructType([
    T.StructField("server_id", T.StringType()),
    T.StructField("window_start", T.StringType()),
    T.StructField("window_end", T.StringType()),
    T.StructField("max_net_in", T.DoubleType()),
    T.StructField("max_disk_io", T.DoubleType()),
    T.StructField("alert", T.StringType()),
])
