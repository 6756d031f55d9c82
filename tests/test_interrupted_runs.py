"""Publishing, landing and stored reports give the same result when runs are stopped or repeated."""

import json

import pytest
from pyspark.sql import functions as F
from support import normalized

from pulsegrid.plans import delivery, messages
from pulsegrid.sources.tables import read_messages, read_wide
from pulsegrid.sources.topics import publish, read_captured


def test_published_records_are_the_messages(spark, data_dir, tmp_path):
    published = messages.publish_metrics(spark, f"{data_dir}/sf0.001")
    assert publish(published, str(tmp_path / "topics")) == published.count()
    records = read_captured(spark, str(tmp_path / "topics"))
    assert records.filter("key IS NOT NULL").count() == 0
    found = records.select("topic", F.col("value").cast("string")).collect()
    assert normalized(found) == normalized(published.select("topic", "payload").collect())


def test_nothing_is_missing_once_it_is_published_again(spark, data_dir, tmp_path):
    root = f"{data_dir}/odd"
    topics = str(tmp_path / "topics")
    missing = delivery.republish_missing_messages(spark, root, topics)
    assert missing.count() > 0
    log = read_messages(spark, root).select("topic", "value").unionByName(read_captured(spark, topics).select("topic", "value"))
    assert delivery.missing_messages(read_wide(spark, root), log).count() == 0


def test_missing_messages_of_made_up_samples(spark):
    wide = spark.createDataFrame(
        [("00:00:01", "a", 1.0, None, 3.0, float("nan"), None), ("00:00:01", "a", 1.0, None, 3.0, 4.0, "x"), (None, None, 5.0, 6.0, None, None, None)],
        "ts string, server_id string, cpu_pct double, mem_pct double, net_in double, disk_io double, collector string")
    day = "2026-03-02 00:00:01"
    records = [
        ("topic-cpu", {"timestamp": day, "server_id": "a", "metric": "cpu", "value": "1"}),  # the same number
        ("topic-net", {"timestamp": day, "server_id": "a", "metric": "Net", "value": 3.0}),  # under another name
        ("topic-cpu", {"metric": "cpu", "value": 5}),  # absent fields are NULL
        ("topic-cpu", {"timestamp": None, "server_id": None, "metric": "mem", "value": 6.0}),  # on another topic
    ]
    log = spark.createDataFrame([(t, json.dumps(r).encode()) for t, r in records], "topic string, value binary")
    found = {(r.metric, r.stamp, r.server_id, r.value) for r in delivery.missing_messages(wide, log).collect()}
    assert found == {("net", day, "a", 3.0), ("disk", day, "a", 4.0), ("mem", None, None, 6.0)}


def test_no_alert_changes_without_late_messages(spark, data_dir):
    log = read_messages(spark, f"{data_dir}/sf0.001")
    assert delivery.alert_changes(log).count() > 0
    late = messages.late_log(log).select("topic", "partition", "offset")
    assert delivery.alert_changes(log.join(late, ["topic", "partition", "offset"], "left_anti")).count() == 0
