"""A server id shared by many machines: one id holds a third of all rows.

The tables are made up for the test: 'server_hot' reports 24 conflicting
samples per second, five ordinary servers one sample every five seconds,
with a few repeated rows and unparsable values mixed in.
"""

import random
import tempfile

import pytest

from pulsegrid.plans import landed
from support import assert_same_rows

BASE = 1772409600


def _stamp(s):
    import datetime as dt
    return dt.datetime.fromtimestamp(BASE + s, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


@pytest.fixture(scope="module")
def hot_folder(spark):
    rng = random.Random(11)
    cpu, mem, net, disk = [], [], [], []
    for s in range(0, 240):
        for _ in range(24):
            cpu.append((_stamp(s), "server_hot", f"{rng.uniform(40, 100):.2f}"))
            mem.append((_stamp(s), "server_hot", f"{rng.uniform(40, 95):.2f}"))
            net.append((_stamp(s), "server_hot", "net", f"{rng.uniform(0, 6000):.2f}"))
            disk.append((_stamp(s), "server_hot", "disk", f"{rng.uniform(0, 6000):.2f}"))
    for k in range(5):
        for s in range(k, 240, 5):
            cpu.append((_stamp(s), f"server_{k}", f"{rng.uniform(40, 100):.2f}"))
            mem.append((_stamp(s), f"server_{k}", rng.choice([f"{rng.uniform(40, 95):.2f}", "n/a", None])))
            net.append((_stamp(s), f"server_{k}", "net", f"{rng.uniform(0, 6000):.2f}"))
            disk.append((_stamp(s), f"server_{k}", "disk", f"{rng.uniform(0, 6000):.2f}"))
    cpu += cpu[:50]
    net += net[-40:]
    folder = tempfile.mkdtemp(prefix="pulsegrid-hot-")
    spark.createDataFrame(cpu, "ts string, server_id string, cpu_pct string").write.parquet(
        f"{folder}/cpu_landed.parquet")
    spark.createDataFrame(mem, "ts string, server_id string, mem_pct string").write.parquet(
        f"{folder}/mem_landed.parquet")
    env = "timestamp string, server_id string, metric string, value string"
    spark.createDataFrame(net, env).write.parquet(f"{folder}/net_landed.parquet")
    spark.createDataFrame(disk, env).write.parquet(f"{folder}/disk_landed.parquet")
    return folder


def test_hot_server_is_flagged_as_shared(spark, hot_folder):
    rows = {r.server_id: r.shared for r in landed.hot_server_split_check(spark, hot_folder).collect()}
    assert rows["server_hot"] and not any(v for k, v in rows.items() if k != "server_hot")
