"""Small, hand-made cases for regular series, alert storms and repartitioned topics."""

from collections import Counter
from datetime import datetime, timedelta
from pulsegrid.plans.regular_series import regular_series
from pulsegrid.plans.repartition import repartitioned

MIDNIGHT = 1772409600


def _series(spark, samples):
    rows = [("cpu", "a", MIDNIGHT + s, v) for s, v in samples]
    found = regular_series(spark.createDataFrame(rows, "table_name string, server_id string, second long, value double"))
    return {r.second - MIDNIGHT: (r.value, r.measured) for r in found.collect()}


def test_lines_bridge_short_gaps_also_across_midnight(spark):
    found = _series(spark, [(-15, 1.0), (15, 4.0), (20, 7.0), (51, 9.0), (60, None)])
    assert found == {-10: (1.5, False), 0: (2.5, False), 10: (3.5, False), 20: (7.0, True)}


def test_a_series_without_values_has_no_rows(spark):
    assert _series(spark, [(0, None)]) == {}


def test_one_busy_server_leaves_the_other_partitions_even(spark):
    """The messages are made up: one server sends a third of them, and some have no server."""
    start = datetime(2026, 3, 2)
    servers = ["hot"] * 100 + [f"s{i % 40}" for i in range(160)] + [None] * 40
    rows = [
        ("topic-cpu", i % 3, i // 3, start + timedelta(seconds=i * 37 % 600), f'{{"server_id": "{s}"}}' if s else "broken")
        for i, s in enumerate(servers)
    ]
    log = spark.createDataFrame(rows + rows[:5], "topic string, partition int, offset long, timestamp timestamp, value string")
    found = repartitioned(log.withColumn("value", log.value.cast("binary"))).collect()
    assert len(found) == len(rows)
    assert max(Counter(r.partition for r in found).values()) <= len(rows) / 8 + 100
    assert len({(r.key, r.partition) for r in found if r.key}) == 41
    for p in {r.partition for r in found}:
        own = sorted((r for r in found if r.partition == p), key=lambda r: r.offset)
        assert [r.offset for r in own] == list(range(len(own)))
        assert own == sorted(own, key=lambda r: (r.timestamp, r.old_partition, r.old_offset))
