"""Hand-worked cases for both alert reports, built from small made-up landed rows."""

from pulsegrid.plans.cpu_mem import cpu_mem_report, cpu_mem_summary, report_by_epoch as r1_epoch
from pulsegrid.plans.net_disk import net_disk_report, net_disk_report_bounded, net_disk_summary

BASE = 1772409600  # 2026-03-02 00:00:00 UTC


def ts(sec):
    import datetime as dt
    return dt.datetime.fromtimestamp(BASE + sec, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def cpu_mem_frames(spark, cpu_rows, mem_rows):
    cpu = spark.createDataFrame(cpu_rows, "ts string, server_id string, cpu_pct string")
    mem = spark.createDataFrame(mem_rows, "ts string, server_id string, mem_pct string")
    return cpu, mem


def net_disk_frames(spark, net_rows, disk_rows):
    schema = "timestamp string, server_id string, metric string, value string"
    return spark.createDataFrame(net_rows, schema), spark.createDataFrame(disk_rows, schema)


def starts(df):
    return sorted({r.win_start - BASE for r in df.collect()})


def test_first_sample_windows_start_at_the_first_pair(spark):
    rows = [(ts(s), "a", "50") for s in (103, 108, 113, 118, 123)]
    cpu, mem = cpu_mem_frames(spark, rows, rows)
    assert starts(r1_epoch(cpu, mem)) == [103, 113]


def test_aligned_windows_start_at_multiples_of_ten(spark):
    rows = [(ts(s), "a", "net", "5") for s in (103, 108, 113, 118, 123)]
    net, disk = net_disk_frames(spark, rows, [])
    rep = net_disk_report(net, disk).collect()
    assert [r.window_start for r in rep] == ["00:01:40", "00:01:50", "00:02:00"]


def test_gap_gives_zero_rows_only_in_report_two(spark):
    cpu, mem = cpu_mem_frames(spark, [(ts(100), "a", "50"), (ts(160), "a", "50")],
                              [(ts(100), "a", "50"), (ts(160), "a", "50")])
    assert starts(r1_epoch(cpu, mem)) == [100, 140, 150]
    net, disk = net_disk_frames(spark, [(ts(100), "a", "net", "5"), (ts(160), "a", "net", "5")], [])
    rep = net_disk_report(net, disk).collect()
    assert len(rep) == 7
    zero = [r.window_start for r in rep if r.max_net_in == 0.0]
    assert zero == ["00:01:50", "00:02:00", "00:02:10"]


def test_one_second_only(spark):
    cpu, mem = cpu_mem_frames(spark, [(ts(103), "a", "50")], [(ts(103), "a", "50")])
    assert cpu_mem_report(cpu, mem).count() == 0
    net, disk = net_disk_frames(spark, [(ts(103), "a", "net", "5")], [])
    assert [r.window_start for r in net_disk_report(net, disk).collect()] == ["00:01:40"]


def test_duplicates_weight_the_mean(spark):
    cpu, mem = cpu_mem_frames(spark, [(ts(100), "a", "10"), (ts(100), "a", "10"), (ts(105), "a", "40")],
                              [(ts(100), "a", "50"), (ts(105), "a", "50")])
    rows = r1_epoch(cpu, mem).collect()
    assert rows[0].avg_cpu == 20.0


def test_null_average_gives_empty_alert(spark):
    cpu, mem = cpu_mem_frames(spark, [(ts(100), "a", "90"), (ts(110), "a", "90")],
                              [(ts(100), "a", None), (ts(110), "a", "n/a")])
    rows = cpu_mem_report(cpu, mem).collect()
    assert rows and all(r.avg_mem is None and r.alert == "" for r in rows)


def test_limits_of_report_one_follow_single_precision(spark):
    cpu, mem = cpu_mem_frames(spark, [(ts(100), "a", "81.48"), (ts(110), "a", "81.48")],
                              [(ts(100), "a", "72.92"), (ts(110), "a", "72.92")])
    rows = cpu_mem_report(cpu, mem).collect()
    assert {r.alert for r in rows} == {"CPU spike suspected"}


def test_limits_of_report_two_are_strict_and_judged_before_rounding(spark):
    net, disk = net_disk_frames(spark, [(ts(100), "a", "net", "4776.43")], [(ts(100), "a", "disk", "4881.54")])
    assert {r.alert for r in net_disk_report(net, disk).collect()} == {None}
    net, disk = net_disk_frames(spark, [(ts(100), "a", "net", "4776.434")], [(ts(100), "a", "disk", "0")])
    rows = net_disk_report(net, disk).collect()
    assert rows[0].alert == "Possible DDoS" and rows[0].max_net_in == 4776.43


def test_separate_peaks_and_negative_values(spark):
    net, disk = net_disk_frames(spark, [(ts(100), "a", "net", "4900")], [(ts(105), "a", "disk", "4900")])
    rows = net_disk_report(net, disk).collect()
    assert rows[0].alert == "Network flood + Disk thrash suspected"
    net, disk = net_disk_frames(spark, [(ts(100), "a", "net", "-5")], [(ts(105), "a", "disk", "1")])
    assert net_disk_report(net, disk).collect()[0].max_net_in == -5.0


def test_server_order_is_textual_and_midnight_order_differs(spark):
    rows = [(ts(86390), "server_2", "50"), (ts(86400), "server_2", "50"), (ts(86395), "server_10", "50")]
    cpu, mem = cpu_mem_frames(spark, rows, rows)
    rep = cpu_mem_report(cpu, mem).collect()
    assert rep[0].server_id == "server_10"
    s2 = [r.window_start for r in rep if r.server_id == "server_2"]
    assert s2 == sorted(s2)
    env = [(t, s, "net", v) for t, s, v in rows]
    net, disk = net_disk_frames(spark, env, [])
    rep2 = [r for r in net_disk_report(net, disk).collect() if r.server_id == "server_2"]
    assert rep2[-1].window_start == "00:00:00"


def test_unpaired_samples(spark):
    cpu, mem = cpu_mem_frames(spark, [(ts(100), "a", "50"), (ts(105), "a", "50")], [(ts(100), "a", "50")])
    assert cpu_mem_summary(cpu, mem).collect()[0].paired_rows == 1
    net, disk = net_disk_frames(spark, [(ts(100), "a", "net", "7")], [])
    assert net_disk_report(net, disk).collect()[0].max_disk_io == 0.0


def test_null_server_gets_a_zero_row_per_window(spark):
    net, disk = net_disk_frames(spark, [(ts(100), None, "net", "9000"), (ts(110), "a", "net", "1")], [])
    rows = [r for r in net_disk_report(net, disk).collect() if r.server_id is None]
    assert len(rows) == 2 and all(r.max_net_in == 0.0 and r.alert is None for r in rows)


def test_empty_input_gives_empty_reports_and_flags(spark):
    cpu, mem = cpu_mem_frames(spark, [], [])
    assert cpu_mem_report(cpu, mem).count() == 0
    assert cpu_mem_summary(cpu, mem).collect()[0].is_empty
    net, disk = net_disk_frames(spark, [], [])
    assert net_disk_report(net, disk).count() == 0
    s = net_disk_summary(net, disk).collect()[0]
    assert s.is_empty and s.windows == 0 and s.expected_rows == 0


def test_bounded_report_ignores_stray_times(spark):
    net, disk = net_disk_frames(spark, [(ts(100), "a", "net", "5000"), ("1999-01-01 00:00:00", "a", "net", "9")], [])
    rep = net_disk_report_bounded(net, disk, BASE + 90, BASE + 110).collect()
    assert len(rep) == 3 and rep[0].alert == "Possible DDoS"
    assert rep[0].window_start.replace(tzinfo=None).isoformat() == "2026-03-02T00:01:30"


def test_replayed_rows_do_not_change_report_two(spark):
    base = [(ts(s), "a", "net", str(s)) for s in range(100, 200, 5)]
    net, disk = net_disk_frames(spark, base, [])
    net2, _ = net_disk_frames(spark, base + base[::3], [])
    a = sorted(tuple(r) for r in net_disk_report(net, disk).collect())
    b = sorted(tuple(r) for r in net_disk_report(net2, disk).collect())
    assert a == b
    assert net_disk_summary(net2, disk).collect()[0].expected_rows == len(b)
