"""Cleaning, deduplicating and pairing landed metric samples.

Landed tables keep every field as text.  These operators parse the text,
reduce repeated sample keys and pair two metrics of the same server and time.
All joins are equi-joins on (time, server), so they hash-partition on a key
with many distinct values; a server that reports many samples per second is
spread over the partitions by its seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.parsing import parse_decimal, parse_epoch_second, parse_single
from pulsegrid.sources.schemas import LANDED_LAYOUT


def typed_samples(landed: DataFrame, metric: str) -> DataFrame:
    """One landed table as (table_name, time_text, server_id, value_text, value, second).

    ``value`` is the measure text parsed as a finite decimal (else NULL) and
    ``second`` the time text read exactly as ``yyyy-MM-dd HH:mm:ss`` UTC.
    """
    _, time_col, value_col = LANDED_LAYOUT[metric]
    return landed.select(
        F.lit(metric).alias("table_name"),
        F.col(time_col).alias("time_text"),
        F.col("server_id"),
        F.col(value_col).alias("value_text"),
        parse_decimal(value_col).alias("value"),
        parse_epoch_second(time_col).alias("second"),
    )


def pair_cpu_mem(cpu: DataFrame, mem: DataFrame) -> DataFrame:
    """Pair cpu and mem rows with identical time text and server text.

    Inner join: unpaired rows vanish, NULL keys never pair and repeated rows
    multiply.  Measures are narrowed to single precision, as the report is
    defined on 32-bit floats.  Output: server_id, ts, second, cpu_pct, mem_pct.
    """
    c = cpu.select("ts", "server_id", parse_single("cpu_pct").alias("cpu_pct"))
    m = mem.select("ts", "server_id", parse_single("mem_pct").alias("mem_pct"))
    joined = c.join(m, ["ts", "server_id"], "inner")
    return joined.select(
        "server_id", "ts", parse_epoch_second("ts").alias("second"), "cpu_pct", "mem_pct"
    )


def pair_totals(cpu: DataFrame, mem: DataFrame) -> DataFrame:
    """Per (ts, server) totals of the cpu/mem pairs, without forming the pairs.

    A key with ``a`` cpu rows and ``b`` mem rows forms ``a*b`` pairs whose cpu
    values sum to ``b * sum(cpu)`` (and mem values to ``a * sum(mem)``).  Each
    side is aggregated per key first (map-side partial aggregation combines a
    server's repeated samples before the shuffle), and the join then matches
    one row per key on each side, reusing the aggregates' partitioning.
    Output: server_id, ts, second, pairs, cpu_sum, cpu_count, mem_sum, mem_count.
    """
    c = cpu.select("ts", "server_id", parse_single("cpu_pct").cast("double").alias("v")).groupBy(
        "ts", "server_id").agg(F.count(F.lit(1)).alias("a"), F.sum("v").alias("cs"), F.count("v").alias("cc"))
    m = mem.select("ts", "server_id", parse_single("mem_pct").cast("double").alias("v")).groupBy(
        "ts", "server_id").agg(F.count(F.lit(1)).alias("b"), F.sum("v").alias("ms"), F.count("v").alias("mc"))
    j = c.join(m, ["ts", "server_id"], "inner")
    return j.select(
        "server_id", "ts", parse_epoch_second("ts").alias("second"),
        (F.col("a") * F.col("b")).alias("pairs"),
        (F.col("b") * F.col("cs")).alias("cpu_sum"), (F.col("b") * F.col("cc")).alias("cpu_count"),
        (F.col("a") * F.col("ms")).alias("mem_sum"), (F.col("a") * F.col("mc")).alias("mem_count"),
    )


def dedup_samples(samples: DataFrame) -> DataFrame:
    """One row per (table_name, time_text, server_id), NULL equal to NULL.

    Keeps the largest parsed value (NULL when all are NULL) and the group size.
    The aggregation is partial on the map side, so repeated keys are combined
    before the shuffle.
    """
    return (
        samples.groupBy("table_name", "time_text", "server_id")
        .agg(F.max("value").alias("value"), F.count(F.lit(1)).alias("rows"))
        .select("table_name", "time_text", "server_id",
                parse_epoch_second("time_text").alias("second"), "value", "rows")
    )


def dedup_landed(landed: DataFrame, metric: str) -> DataFrame:
    """``dedup_samples`` of one landed table."""
    return dedup_samples(typed_samples(landed, metric))


def _dedup_timed(typed: DataFrame) -> DataFrame:
    """Deduplicated timed samples, hash-partitioned on (server_id, second), the match-join keys.

    The second is a function of the time text, so grouping on (server, second,
    time text) is the same reduction; partitioning on (server, second) first
    lets the join that follows reuse the partitioning instead of shuffling
    again, and spreads a busy server over partitions by its seconds.
    """
    timed = typed.filter(F.col("second").isNotNull()).repartition("server_id", "second")
    return timed.groupBy("server_id", "second", "time_text").agg(F.max("value").alias("value"))


def match_net_disk(net: DataFrame, disk: DataFrame) -> DataFrame:
    """Full outer match of deduplicated net and disk samples on (server_id, second).

    Rows with a NULL server or an unparsable time never match and appear once
    each.  Untimed rows are deduplicated on their own (a plain aggregate with
    map-side combining) and added unmatched, so they never gather in one join
    partition.  Output: server_id, second, net_in, disk_io.
    """
    tn, td = typed_samples(net, "net"), typed_samples(disk, "disk")
    n = _dedup_timed(tn).select(
        F.col("server_id").alias("n_server"), F.col("second").alias("n_second"),
        F.col("value").alias("net_in"))
    d = _dedup_timed(td).select(
        F.col("server_id").alias("d_server"), F.col("second").alias("d_second"),
        F.col("value").alias("disk_io"))
    cond = (F.col("n_server") == F.col("d_server")) & (F.col("n_second") == F.col("d_second"))
    timed = n.join(d, cond, "full").select(
        F.coalesce("n_server", "d_server").alias("server_id"),
        F.coalesce("n_second", "d_second").alias("second"),
        "net_in", "disk_io",
    )
    null_second = F.lit(None).cast("long").alias("second")
    untimed_net = (tn.filter(F.col("second").isNull()).groupBy("time_text", "server_id")
                   .agg(F.max("value").alias("net_in"))
                   .select("server_id", null_second, "net_in", F.lit(None).cast("double").alias("disk_io")))
    untimed_disk = (td.filter(F.col("second").isNull()).groupBy("time_text", "server_id")
                    .agg(F.max("value").alias("disk_io"))
                    .select("server_id", null_second, F.lit(None).cast("double").alias("net_in"), "disk_io"))
    return timed.unionByName(untimed_net).unionByName(untimed_disk)
