"""Each job equals its reference SQL run by DuckDB over the same tables.

The reference SQL is written independently of the Spark plans (literal range
joins instead of exploded windows, JSON functions instead of map decoding).
The odd tables carry NULLs, repeated rows, repeated keys and malformed text.
"""

import pytest

from pulsegrid.plans import cpu_mem, messages, net_disk, repartition
from support import assert_same_rows


def test_report_one_order(spark, data_dir):
    folder = f"{data_dir}/odd"
    assert_same_rows(cpu_mem.cpu_mem_alerts(spark, folder), folder, cpu_mem.CPU_MEM_ALERTS_SQL, ordered=True)


def test_report_two_order(spark, data_dir):
    folder = f"{data_dir}/odd"
    assert_same_rows(net_disk.net_disk_alerts(spark, folder), folder, net_disk.NET_DISK_ALERTS_SQL, ordered=True)
