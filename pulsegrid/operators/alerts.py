"""Alert rules of the two reports.

"High" always means strictly above the limit.

Report 1 compares averages that were rounded and stored as 32-bit floats with
double limits, so the comparison is made on the single-precision value
widened back to double.  For the default limits this means an average of
exactly 81.48 counts as high cpu (81.48f is 81.4800034) while one of exactly
72.92 does not count as high memory (72.92f is 72.9199982).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsegrid.functions.parsing import col_of

# Alert labels and limits of report 1 (cpu and memory averages).
CPU_MEM_BOTH = "High CPU + Memory stress"
CPU_ONLY = "CPU spike suspected"
MEM_ONLY = "Memory saturation suspected"
CPU_LIMIT = 81.48
MEM_LIMIT = 72.92

# Alert labels and limits of report 2 (network and disk peaks).
NET_DISK_BOTH = "Network flood + Disk thrash suspected"
NET_ONLY = "Possible DDoS"
DISK_ONLY = "Disk thrash suspected"
NET_LIMIT = 4776.43
DISK_LIMIT = 4881.54


@dataclass(frozen=True)
class CpuMemLimits:
    cpu: float = CPU_LIMIT
    mem: float = MEM_LIMIT


@dataclass(frozen=True)
class NetDiskLimits:
    net: float = NET_LIMIT
    disk: float = DISK_LIMIT


def _as_single(c: Column) -> Column:
    return c.cast("float").cast("double")


def cpu_mem_alert(avg_cpu, avg_mem, limits: CpuMemLimits = CpuMemLimits()) -> Column:
    """Four-way rule on rounded averages; '' when neither is high or either is NULL."""
    cpu_high = _as_single(col_of(avg_cpu)) > F.lit(limits.cpu)
    mem_high = _as_single(col_of(avg_mem)) > F.lit(limits.mem)
    return (F.when(cpu_high & mem_high, F.lit(CPU_MEM_BOTH))
            .when(cpu_high & ~mem_high, F.lit(CPU_ONLY))
            .when(mem_high & ~cpu_high, F.lit(MEM_ONLY))
            .otherwise(F.lit("")))


def net_disk_alert(net, disk, limits: NetDiskLimits = NetDiskLimits()) -> Column:
    """First-match rule on unrounded peaks; NULL when nothing is high."""
    net_high = col_of(net) > F.lit(limits.net)
    disk_high = col_of(disk) > F.lit(limits.disk)
    return (F.when(net_high & disk_high, F.lit(NET_DISK_BOTH))
            .when(net_high, F.lit(NET_ONLY))
            .when(disk_high, F.lit(DISK_ONLY)))
