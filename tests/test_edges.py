"""More hand-worked cases: window edges, the shared spine and the landing rules."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from pulsegrid.operators.reshape import decode_messages, split_named_metrics, split_with_fallback
from pulsegrid.plans.cpu_mem import report_by_epoch as r1_epoch
from pulsegrid.plans.messages import publish_messages
from pulsegrid.plans.net_disk import report_by_epoch as r2_epoch
from test_reports import BASE, cpu_mem_frames, net_disk_frames, ts


def _cells(df, value_col):
    return {(r.win_start - BASE): getattr(r, value_col) for r in df.collect()}


def test_half_open_windows(spark):
    cpu, mem = cpu_mem_frames(spark, [(ts(100), "a", "10"), (ts(130), "a", "40")],
                              [(ts(100), "a", "50"), (ts(130), "a", "50")])
    assert _cells(r1_epoch(cpu, mem), "avg_cpu") == {100: 10.0, 110: 40.0, 120: 40.0}
    net, disk = net_disk_frames(spark, [(ts(100), "a", "net", "10"), (ts(130), "a", "net", "40")], [])
    assert _cells(r2_epoch(net, disk), "max_net_in") == {100: 10.0, 110: 40.0, 120: 40.0, 130: 40.0}


def test_servers_share_one_spine(spark):
    rows = [(ts(103), "a", "50"), (ts(108), "b", "50"), (ts(118), "b", "50"), (ts(130), "a", "50")]
    cpu, mem = cpu_mem_frames(spark, rows, rows)
    starts = {(r.server_id, r.win_start - BASE) for r in r1_epoch(cpu, mem).collect()}
    assert starts == {("a", 103), ("a", 113), ("a", 123), ("b", 103), ("b", 113)}


def test_landing_rules_on_made_up_messages(spark):
    # Made-up payloads: a misnamed metric, an unknown metric, a NaN value and a missing metric key.
    msgs = [("topic-cpu", '{"timestamp": "t", "server_id": "s", "metric": "CPU", "value": 1}'),
            ("topic-cpu", '{"timestamp": "t", "server_id": "s", "metric": "mem", "value": 2}'),
            ("topic-disk", '{"timestamp": "t", "server_id": "s", "metric": "gpu", "value": 3}'),
            ("topic-net", '{"timestamp": "t", "server_id": "s", "metric": "net", "value": NaN}'),
            ("topic-net", '{"timestamp": "t", "server_id": "s", "value": 5}')]
    df = spark.createDataFrame(msgs, "topic string, value string").select(
        "topic", F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"), F.col("value").cast("binary").alias("value"))
    dec = decode_messages(df)
    named = [(r.table, r.measure) for r in split_named_metrics(dec.filter("topic = 'topic-cpu'")).collect()]
    assert named == [("mem", 2.0)]
    env = sorted((r.table, r.metric, r.value) for r in
                 split_with_fallback(dec.filter("topic in ('topic-net', 'topic-disk')")).collect())
    assert env == [("disk", "gpu", 3.0), ("net", "net", None)]


def test_padded_time_is_trimmed_when_publishing(spark):
    wide = spark.createDataFrame([(" \t00:00:03 ", "server_1", 1.0, float("nan"), None, 4.0, "c")],
                                 "ts string, server_id string, cpu_pct double, mem_pct double, net_in double, "
                                 "disk_io double, collector string")
    rows = publish_messages(wide, "2026-03-02").collect()
    assert [r.metric for r in rows] == ["cpu", "mem", "net", "disk"]
    assert {r.stamp for r in rows} == {"2026-03-02 00:00:03"}
    assert [r.value for r in rows] == [1.0, None, None, 4.0]
    assert rows[1].payload.endswith('"value": null}')
