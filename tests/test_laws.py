"""Laws and brute-force checks for jobs whose output is not stated by SQL alone."""

import math
import os
import shutil
import tempfile

import duckdb
from pyspark.sql import functions as F

from pulsegrid.plans import chain, landed, messages
from pulsegrid.plans.net_disk import alerting_windows, report_by_epoch
from pulsegrid.sources.report_sink import write_report
from pulsegrid.sources.tables import read_landed, read_wide
from support import normalized


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_ewma_equals_sequential_recurrence(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = landed.ewma_smoothed_series(spark, folder).toPandas()
    for (metric, server), g in got.groupby(["metric", "server_id"]):
        g = g.sort_values(["second", "time_text"])
        s = None
        for v, sm in zip(g["value"], g["smoothed"]):
            s = v if s is None else 0.3 * v + 0.7 * s
            assert math.isclose(s, sm, rel_tol=1e-9, abs_tol=1e-9)


def test_ewma_keeps_a_constant_series_constant(spark):
    rows = [("cpu", f"2026-03-02 00:00:{i:02d}", "a", 1772409600 + i, 42.0, 1) for i in range(30)]
    df = spark.createDataFrame(rows, "table_name string, time_text string, server_id string, second long, "
                                     "value double, rows long")
    assert {r.smoothed for r in landed.ewma(df).collect()} == {42.0}


def test_percentiles_are_samples_within_rank_tolerance(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = landed.metric_percentiles_approx(spark, folder).collect()
    dedup = landed.dedup_landed_samples(spark, folder).filter(F.col("value").isNotNull()).toPandas()
    for r in got:
        sel = dedup[(dedup.table_name == r.metric)
                    & ((dedup.server_id == r.server_id) if r.server_id is not None else dedup.server_id.isna())]
        vals = sorted(sel["value"])
        n = len(vals)
        assert r.samples == n and r.p50 <= r.p95 <= r.p99
        for p, q in ((r.p50, 0.5), (r.p95, 0.95), (r.p99, 0.99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == p]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_active_servers_estimate_is_close_and_capped(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = {(r.topic, r.minute): r for r in messages.active_servers_per_minute_approx(spark, folder).collect()}
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    exact = con.execute(f"""
        WITH d AS (SELECT DISTINCT topic, "partition", "offset", decode(value) AS p
                   FROM read_parquet('{folder}/metric_messages.parquet')),
        j AS (SELECT topic, (CASE WHEN json_valid(p) THEN p END)::JSON AS j FROM d),
        o AS (SELECT topic, json_extract_string(j, '$.timestamp') AS t, json_extract_string(j, '$.server_id') AS s
              FROM j WHERE json_type(j) = 'OBJECT')
        SELECT topic, strptime(t, '%Y-%m-%d %H:%M:%S') AS ts, s FROM o
        WHERE regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
          AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND s IS NOT NULL""").df()
    exact["minute"] = exact["ts"].dt.floor("min")
    truth = exact.groupby(["topic", "minute"]).agg(servers=("s", "nunique"), messages=("s", "size"))
    assert len(truth) == len(got)
    good = 0
    for (topic, minute), row in truth.iterrows():
        r = got[(topic, minute.to_pydatetime())]
        assert r.messages == row.messages and r.servers <= r.messages
        good += abs(r.servers - row.servers) <= 0.05 * row.servers
    assert good >= 0.95 * len(truth)


def test_message_log_reports_equal_wide_reports_for_published_messages(spark, data_dir):
    folder = f"{data_dir}/odd"
    msgs = messages.publish_metrics(spark, folder).withColumn("offset", F.monotonically_increasing_id())
    log = msgs.select(F.lit(None).cast("binary").alias("key"), F.col("payload").cast("binary").alias("value"),
                      "topic", F.lit(0).alias("partition"), "offset",
                      F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    tmp = tempfile.mkdtemp(prefix="pulsegrid-law-")
    log.write.parquet(f"{tmp}/metric_messages.parquet")
    a = _rows(chain.alerts_from_message_log(spark, tmp))
    b = _rows(chain.wide_to_alert_reports(spark, folder))
    assert a == b


def _halves(df):
    pdf = df.toPandas()
    mid = len(pdf) // 2
    return pdf.iloc[:mid], pdf.iloc[mid:]


def test_alerting_windows_are_the_alerts_of_the_report_without_its_grid(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    net, disk = read_landed(spark, folder, "net"), read_landed(spark, folder, "disk")
    report = report_by_epoch(net, disk).filter("alert is not null")
    found = alerting_windows(net, disk)
    assert _rows(found) == _rows(report)
    grid = ["chunk#" in df._jdf.queryExecution().analyzed().toString() for df in (report, found)]
    assert grid == [True, False]


def test_report_sink_writes_one_ordered_headered_file(spark, data_dir):
    from pulsegrid.plans.cpu_mem import cpu_mem_alerts
    out = tempfile.mkdtemp(prefix="pulsegrid-sink-") + "/report"
    rep = cpu_mem_alerts(spark, f"{data_dir}/sf0.001")
    n = write_report(rep, out)
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(files) == 1
    text = open(f"{out}/{files[0]}").read().splitlines()
    assert text[0] == "server_id,window_start,window_end,avg_cpu,avg_mem,alert"
    assert len(text) == n + 1 == rep.count() + 1
    keys = [tuple(line.split(",")[:2]) for line in text[1:]]
    assert keys == sorted(keys)
    assert any(line.endswith(',""') for line in text[1:])


def test_gaps_cross_day_boundaries(spark):
    from pulsegrid.plans.landed import gaps
    base = 1772409600
    seconds = [base + s for s in (0, 5, 40, 86395, 86400 + 30, 86400 + 35, 3 * 86400)]
    rows = [("cpu", "t", "a", "v", 1.0, s) for s in seconds] + [("cpu", "t", "a", "v", 1.0, seconds[1])]
    df = spark.createDataFrame(rows, "table_name string, time_text string, server_id string, value_text string, "
                                     "value double, second long")
    got = sorted((r.gap_start - base, r.gap_end - base) for r in gaps(df, 15, bucket_seconds=86400).collect())
    want = [(a - base, b - base) for a, b in zip(seconds, seconds[1:]) if b - a > 15]
    assert got == want


def test_empty_report_two_is_written_then_reported(spark):
    import pytest
    from pulsegrid.plans.net_disk import EmptyInputError, write_net_disk_report
    schema = "timestamp string, server_id string, metric string, value string"
    empty = spark.createDataFrame([], schema)
    out = tempfile.mkdtemp(prefix="pulsegrid-empty-") + "/report"
    with pytest.raises(EmptyInputError):
        write_net_disk_report(empty, empty, out)
    part = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(part) <= 1
    if part:
        assert open(f"{out}/{part[0]}").read().strip() in ("", "server_id,window_start,window_end,"
                                                                "max_net_in,max_disk_io,alert")


def test_whole_chain_writes_tables_and_reports(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = tempfile.mkdtemp(prefix="pulsegrid-chain-")
    chain.write_chain(spark, folder, out)
    for name in ("cpu", "mem", "net", "disk"):
        assert spark.read.parquet(f"{out}/{name}_landed").count() == read_wide(spark, folder).count()
    reports = chain.wide_to_alert_reports(spark, folder)
    r1 = spark.read.option("header", True).csv(f"{out}/cpu_mem_report")
    r2 = spark.read.option("header", True).csv(f"{out}/net_disk_report")
    assert r1.count() == reports.filter("report = 'cpu_mem'").count()
    assert r2.count() == reports.filter("report = 'net_disk'").count()


def test_ewma_carries_across_days(spark):
    base = 1772409600
    rows = []
    vals = [5.0, 80.0, -1.0, 33.3, 12.5, 99.9, 0.0, 47.0]
    secs = [0, 10, 86390, 86400 + 5, 86400 + 6, 5 * 86400, 5 * 86400 + 1, 9 * 86400]
    for s, v in zip(secs, vals):
        rows.append(("net", f"t{s:09d}", "a", base + s, v, 1))
    df = spark.createDataFrame(rows, "table_name string, time_text string, server_id string, second long, "
                                     "value double, rows long")
    got = [r.smoothed for r in landed.ewma(df).orderBy("second").collect()]
    s, want = None, []
    for v in vals:
        s = v if s is None else 0.3 * v + 0.7 * s
        want.append(s)
    assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12) for a, b in zip(got, want))
