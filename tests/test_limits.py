"""Values and payloads at the edge of what the jobs accept."""

from types import SimpleNamespace

import pytest

from pulsegrid import session
from pulsegrid.functions.payload import decode_payloads
from pulsegrid.plans.cpu_mem import cpu_mem_report
from pulsegrid.plans.landed import histograms


def test_huge_average_keeps_its_alert(spark):
    times = [f"2026-03-02 00:00:{s}" for s in (10, 20, 30, 40, 50)]
    cpu = spark.createDataFrame([(t, "a", "1e20") for t in times], "ts string, server_id string, cpu_pct string")
    mem = spark.createDataFrame([(t, "a", "10") for t in times], "ts string, server_id string, mem_pct string")
    found = cpu_mem_report(cpu, mem).collect()
    assert found and {r.alert for r in found} == {"CPU spike suspected"}
    assert [r.avg_cpu for r in found] == pytest.approx([1e20] * len(found), rel=1e-6)  # samples are single-precision


def test_large_values_have_their_own_bins(spark):
    rows = spark.createDataFrame([("cpu", "a", 1e30), ("cpu", "a", 1e25), ("cpu", "a", 7.0)], "table_name string, server_id string, value double")
    found = {r.bin_low: r.samples for r in histograms(rows, {"cpu": 5.0}).collect()}
    assert found == {1e30: 1, 1e25: 1, 5.0: 1}


@pytest.mark.parametrize("payload, metric", [
    ('{"metric": "cpu", "value": NaN}', "cpu"),
    (' {"metric": "cpu"} ', "cpu"),
    ('{"metric": "cpu"} xyz', None),
    ('{"metric": "cpu"}{"metric": "mem"}', None),
    ('{"metric": "cpu"}, {"metric": "mem"}', None),
    ("{'metric': 'cpu'}", None),
    ('["cpu"]', None),
    ("null", None),
    ("", None),
])
def test_only_json_objects_decode(spark, payload, metric):
    """The payloads are made up for the test."""
    row = decode_payloads(spark.createDataFrame([(payload,)], "value string")).first()
    assert (row.decoded, row.metric) == (metric is not None, metric)


def test_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None, getConf=lambda: {})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_work_dir(SimpleNamespace(sparkContext=context))
