"""Column functions on small rows built here, including odd and broken values."""

import datetime as dt

from pyspark.sql import functions as F

from conveyor.functions import (clean_expiry_date, fill_string, is_json_object, parse_iso_timestamp,
                                payload_text, shift_timestamp, to_flag)
from conveyor.operators.decode import decode_messages
from conveyor.operators.validate import bad_message_report
from conveyor.schemas import MESSAGE_FIELDS
from conveyor.streaming.live_tables import handled_items, worked_messages


def _one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_parse_iso_timestamp_shapes(spark):
    cases = {
        "2024-03-01T10:00:00Z": dt.datetime(2024, 3, 1, 10, 0, 0),
        "2024-03-01T10:00:00+03:00": dt.datetime(2024, 3, 1, 7, 0, 0),
        "2024-03-01 10:00:00.5-05:30": dt.datetime(2024, 3, 1, 15, 30, 0, 500000),
        "2024-03-01T22:30:00.987654": dt.datetime(2024, 3, 1, 22, 30, 0, 987654),
        "20240301T100000Z": dt.datetime(2024, 3, 1, 10, 0, 0),
        "20240301T100000": dt.datetime(2024, 3, 1, 10, 0, 0),
        "2024-02-30T10:00:00Z": None,
        "2024-03-01T24:00:00": None,
        "2024-03-01T23:59:60": None,
        "2024-03-01T10:00:00.1234567": None,
        "2024-03-01T10:00": None,
        "10:00:00": None,
        "0000-00-00T00:00:00": None,
        "n/a": None,
        "": None,
        "2024-03-01T10:00:00Z\n": None,
        None: None,
    }
    df = _one_col(spark, list(cases)).select("s", parse_iso_timestamp("s").alias("t"))
    got = {r.s: r.t for r in df.collect()}
    assert got == cases


def test_parse_is_independent_of_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = _one_col(spark, ["2024-03-10T02:30:00Z"]).select(parse_iso_timestamp("s").alias("t"))
        assert df.first().t == dt.datetime(2024, 3, 10, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_shift_timestamp_adds_three_hours_and_truncates(spark):
    cases = {
        "2024-03-01T10:00:00Z": dt.datetime(2024, 3, 1, 13, 0, 0),
        "2024-03-01T10:00:00+03:00": dt.datetime(2024, 3, 1, 10, 0, 0),
        "2024-03-01T22:30:00.987654": dt.datetime(2024, 3, 2, 1, 30, 0),
        "1969-12-31T20:59:59.5Z": dt.datetime(1969, 12, 31, 23, 59, 59),
        "junk": None,
    }
    df = _one_col(spark, list(cases)).select("s", shift_timestamp("s").alias("t"))
    assert {r.s: r.t for r in df.collect()} == cases


def test_clean_expiry_date(spark):
    cases = {
        None: dt.date(1970, 1, 1),
        "2270-01-01T00:00:00": dt.date(2260, 1, 1),
        "2271-01-01": dt.date(2271, 1, 1),
        "2025-06-30T23:00:00-05:00": dt.date(2025, 6, 30),
        "2025-02-30": None,
        "": None,
        "2027.05.31": None,
        "9999-12-31": dt.date(9999, 12, 31),
    }
    df = _one_col(spark, list(cases)).select("s", clean_expiry_date("s").alias("d"))
    assert {r.s: r.d for r in df.collect()} == cases


def test_flags_and_fill(spark):
    df = spark.createDataFrame([(True, "x"), (False, None), (None, "")], "b boolean, s string")
    got = df.select(to_flag("b").alias("f"), fill_string("s").alias("s")).collect()
    assert [(r.f, r.s) for r in got] == [(1, "x"), (0, ""), (0, "")]


def test_payload_text_replaces_invalid_utf8(spark):
    # made-up payload bytes with one invalid byte inside a string value
    df = spark.createDataFrame([(bytearray(b'{"place_name":"a\xffb"}'),)], "value binary")
    got = df.select(payload_text("value").alias("t")).first().t
    assert got == '{"place_name":"a�b"}'


def test_decode_rules(spark):
    # made-up payloads covering each decoding rule
    payloads = [
        b'{"shk_id":1,"unknown":2}',
        b'{"shk_id":"7","barcode":"x"}',
        b'{"ext_ids":[1, 2]}',
        b'{"ext_ids":{"a": "b", "c": [1, 2]}}',
        b'{oops',
        b'',
        None,
        b'[{"shk_id":1}]',
        b'\xef\xbb\xbf{"shk_id":5}',
        b'{"shk_id":3} trailing text',
        b'{"shk_id":1,"shk_id":4}',
        b'{"SHK_ID":1}',
        b'{"shk_id":1.5}',
        b'{"shk_id":99999999999999999999}',
        b'{"has_excise":1}',
        b'{"shk_id":9007199254740993}',
        b'  \n{"shk_id":6}',
    ]
    raw = spark.createDataFrame([(0, i, p) for i, p in enumerate(payloads)], "partition int, offset long, value binary")
    d = {r.offset: r for r in decode_messages(raw, MESSAGE_FIELDS, None).collect()}
    assert d[0].shk_id == 1 and d[0].barcode is None
    assert d[1].shk_id is None and d[1].barcode == "x"
    assert d[2].ext_ids == "[1,2]"
    assert d[3].ext_ids == '{"a":"b","c":[1,2]}'
    for i in (4, 5, 6, 7, 8):
        assert all(v is None for k, v in d[i].asDict().items() if k not in ("partition", "offset"))
    assert d[9].shk_id == 3
    assert d[10].shk_id == 4
    assert d[11].shk_id is None
    assert d[12].shk_id is None and d[13].shk_id is None
    assert d[14].has_excise is None
    assert d[15].shk_id == 9007199254740993
    assert d[16].shk_id == 6
    assert len(d) == len(payloads)


def test_is_json_object(spark):
    cases = {'{"a":1}': True, '{"a":1} x': True, "{}": True, "[1]": False, "{oops": False,
             "﻿{}": False, "": False, "null": False, " {\"a\":2}": True}
    df = _one_col(spark, list(cases)).select("s", is_json_object(F.col("s")).alias("ok"))
    assert {r.s: r.ok for r in df.collect()} == cases


def test_a_payload_cut_anywhere_has_no_fields(spark):
    whole = '{"shk_id":12,"nm_id":7,"ext_ids":{"src":[1,2],"a":"b"},"dt":"2026-03-04T10:15:30Z"}'
    # Cut-off, single-quoted and non-numeric payloads are made up for the test.
    bad = [whole[:n] for n in range(len(whole))] + ["{'shk_id':1}", '{"shk_id":NaN,"nm_id":']
    rows = [(0, n, t.encode()) for n, t in enumerate([*bad, whole, '{"shk_id":"x","nm_id":7}'])]
    raw = spark.createDataFrame(rows, "partition int, offset long, value binary")
    got = {r["offset"]: r for r in decode_messages(raw, names=("shk_id", "nm_id", "ext_ids", "dt")).collect()}
    assert all(v is None for n in range(len(bad)) for v in got[n][2:])
    assert (got[len(bad)]["shk_id"], got[len(bad)]["nm_id"]) == (12, 7)
    assert (got[len(bad) + 1]["shk_id"], got[len(bad) + 1]["nm_id"]) == (None, 7)
    assert {r["offset"] for r in bad_message_report(raw).collect()} == set(range(len(bad))) | {len(bad) + 1}


def test_payloads_are_parsed_once(spark):
    raw = spark.createDataFrame([(0, 0, bytearray(b'{"shk_id":1}'))], "partition int, offset long, value binary")
    for decoded in (decode_messages(raw, names=["shk_id"]), worked_messages(raw), handled_items(raw)):
        plan = decoded._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("_unparsed,StringType") == 1


def test_repeated_names_and_odd_payloads(spark):
    # Payloads made up for this test.
    payloads = {
        b'{"shk_id":4,"dt":"a","shk_id":"x"}': (None, "a", None, None, "no_shk_id"),
        b'{"shk_id":"x","dt":"a","shk_id":4}': (4, "a", None, None, None),
        b'{"shk_id":4,"shk_id":null,"dt":"a"}': (None, "a", None, None, "no_shk_id"),
        b'{"shk_id":4,"dt":"a","is_stock":true,"is_stock":1,"ext_ids":"b","ext_ids":[1, 2]} tail': (4, "a", None, "[1,2]", None),
        b'{"shk_id":4,"dt":"a","dt":5,"is_stock":0,"is_stock":true,"nm_id":"y"}': (4, "5", True, None, None),
        b'{"shk_id":4,"dt":"a","ext_ids":"tab\there"}': (None, None, None, None, "not_object"),
        b"{'shk_id':4,'dt':'a'}": (None, None, None, None, "not_object"),
        b'{"nm_id":"y","shk_id":4,"dt":"a"': (None, None, None, None, "not_object"),
    }
    raw = spark.createDataFrame([(0, i, p) for i, p in enumerate(payloads)], "partition int, offset long, value binary")
    decoded = decode_messages(raw, MESSAGE_FIELDS, ["shk_id", "dt", "is_stock", "ext_ids", "nm_id"]).orderBy("offset").collect()
    assert [tuple(r)[2:6] for r in decoded] == [want[:4] for want in payloads.values()]
    reasons = {r.offset: r.reason for r in bad_message_report(raw).collect()}
    assert [reasons.get(i) for i in range(len(payloads))] == [want[4] for want in payloads.values()]
