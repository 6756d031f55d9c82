import decimal
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulsegrid.functions import (
    decode_payloads,
    encode_payload,
    parse_decimal,
    parse_epoch_second,
    stamp_date,
)


def test_parse_decimal_accepts_only_finite_decimals(spark):
    cases = [(" 89.63 ", 89.63), ("89,63", None), ("1e400", None), ("NaN", None), ("n/a", None),
             ("--", None), ("1.5d", None), ("-3", -3.0), (".5", 0.5), ("1e3", 1000.0), (None, None),
             ("\t72.88\t", 72.88), ("cpu_pct", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "v string")
    got = [r[0] for r in df.select(parse_decimal("v")).collect()]
    assert got == [e for _, e in cases]


def test_parse_epoch_second_is_exact_and_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        cases = [("2026-03-02 00:00:03", 1772409603), ("2026-03-02 6:0:3", None), ("2026-03-02 nan", None),
                 ("2026-02-30 00:00:00", None), (" 2026-03-02 00:00:03", None), ("2026-03-02 00:00:03.5", None),
                 (None, None), ("ts", None)]
        df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
        got = [r[0] for r in df.select(parse_epoch_second("t")).collect()]
        assert got == [e for _, e in cases]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_stamp_date_strips_spaces_and_tabs_only(spark):
    df = spark.createDataFrame([(" 00:00:03\t",), ("6:0:3",), (None,)], "ts string")
    got = [r[0] for r in df.select(stamp_date("2026-03-02", "ts")).collect()]
    assert got == ["2026-03-02 00:00:03", "2026-03-02 6:0:3", None]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=8)),
                          st.one_of(st.none(), st.text(max_size=8)),
                          st.sampled_from(["cpu", "mem", "net", "disk"]),
                          st.one_of(st.none(), st.floats(min_value=-1e4, max_value=1e4, allow_nan=False))),
                min_size=1, max_size=10))
def test_decode_undoes_encode(spark, rows):
    df = spark.createDataFrame(rows, "t string, s string, m string, v double")
    enc = df.select(encode_payload("t", "s", "m", "v").alias("payload"))
    texts = [r[0] for r in enc.collect()]
    for text, row in zip(texts, rows):
        assert list(json.loads(text).keys()) == ["timestamp", "server_id", "metric", "value"]
    dec = decode_payloads(enc, "payload").collect()
    for d, (t, s, m, v) in zip(dec, rows):
        assert d.decoded and d.has_metric_key
        assert (d.event_time, d.server_id, d.metric) == (t, s, m)
        assert d.value_num == v


def test_decode_tells_bad_payloads_apart(spark):
    # Made-up payloads covering a NaN value, a quoted number, a JSON null
    # metric, a missing metric key and text cut off mid-object.
    payloads = ['{"timestamp": "2026-03-02 00:00:01", "server_id": "s", "metric": "cpu", "value": NaN}',
                '{"metric": "mem", "value": "99.9"}', '{"metric": null, "value": 1}', '{"value": 2}',
                '{"timestamp": "2026-03-02 ', "[1, 2]"]
    df = spark.createDataFrame([(p,) for p in payloads], "p string")
    rows = decode_payloads(df, "p").collect()
    assert [r.decoded for r in rows] == [True, True, True, True, False, False]
    assert [r.has_metric_key for r in rows] == [True, True, True, False, False, False]
    assert [r.value_num for r in rows] == [None, 99.9, 1.0, 2.0, None, None]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(alphabet=st.characters(max_codepoint=126), max_size=10)),
                          st.one_of(st.none(), st.floats(min_value=-1e15, max_value=1e15, allow_nan=False))),
                min_size=1, max_size=20))
def test_payload_text_matches_common_json_layout(spark, rows):
    df = spark.createDataFrame([(t, "server_1", "cpu", v) for t, v in rows], "t string, s string, m string, v double")
    got = [r[0] for r in df.select(encode_payload("t", "s", "m", "v")).collect()]
    want = [json.dumps({"timestamp": t, "server_id": "server_1", "metric": "cpu", "value": v}) for t, v in rows]
    assert got == want


def test_encode_keeps_line_terminators_inside_strings(spark):
    # Made-up server ids holding control and line-terminator characters.
    ids = ["\x1f\x85", "a b", "tab\there", 'quote"d', "back\\slash"]
    df = spark.createDataFrame([(s,) for s in ids], "s string")
    texts = [r[0] for r in df.select(encode_payload(F.lit("t"), "s", F.lit("cpu"), F.lit(1.0))).collect()]
    assert [json.loads(t)["server_id"] for t in texts] == ids
    assert texts == [json.dumps({"timestamp": "t", "server_id": s, "metric": "cpu", "value": 1.0},
                                ensure_ascii=False) for s in ids]
