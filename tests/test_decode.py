"""Payload decoding: the converter's rules on hand-picked payloads."""

import math

import pytest
from pyspark.sql import functions as F

from metricweave.functions.decode import decode_payload, payload_id_bytes
from metricweave.specs import CPU, INTERFACE

CPU_CASES = [
    (b"1000,a,42.5", ("a", 1000, 42.5)),
    (b"1000,a,42.5,x,y", ("a", 1000, 42.5)),
    (b"1000,,42.5", ("", 1000, 42.5)),
    (b"1000, a, 42.5 ", (" a", 1000, 42.5)),
    (b"+1000,a,1.5f", ("a", 1000, 1.5)),
    (b"-5,a,1e2", ("a", -5, 100.0)),
    (b"1000,a,16777217", ("a", 1000, 16777216.0)),
    (b"1000,a,NaN", ("a", 1000, float("nan"))),
    (b"1000,a,-Infinity", ("a", 1000, float("-inf"))),
    (b"1000,a,2.5D", ("a", 1000, 2.5)),
    (b"1000,a,5,", ("a", 1000, 5.0)),
    (b" 1000,a,1", None),
    (b"1000.0,a,1", None),
    (b"9223372036854775808,a,1", None),
    (b"1000,a", None),
    (b"1000,a,", None),
    (b'1000,"a,b",1', None),
    (b"1000,a,inf", None),
    (b"1000,a,n/a", None),
    (b"1000;a;1", None),
    (b"2026-11-02,a,1", None),
    (b"", None),
    (None, None),
]


def _decode(spark, rows, spec):
    df = spark.createDataFrame([(i, p) for i, p in enumerate(rows)], "i int, payload binary")
    out = df.select("i", decode_payload(F.col("payload"), spec.value_columns).alias("d")).orderBy("i")
    return [r["d"] for r in out.collect()]


def test_cpu_payload_rules(spark):
    got = _decode(spark, [p for p, _ in CPU_CASES], CPU)
    for (payload, expected), d in zip(CPU_CASES, got):
        if expected is None:
            assert d["reason"] is not None, payload
            continue
        assert d["reason"] is None, (payload, d)
        assert (d["id"], d["ts_ms"]) == expected[:2], payload
        if math.isnan(expected[2]):
            assert math.isnan(d["util"])
        else:
            assert d["util"] == pytest.approx(expected[2]), payload


def test_interface_payload_needs_four_tokens(spark):
    got = _decode(spark, [b"1000,a,10,20", b"1000,a,10", b"1000,a,4294967295,1e3f"], INTERFACE)
    assert got[0]["reason"] is None and (got[0]["in_bytes"], got[0]["out_bytes"]) == (10.0, 20.0)
    assert got[1]["reason"] == "too few tokens"
    assert got[2]["in_bytes"] == 4294967296.0 and got[2]["out_bytes"] == 1000.0


def test_invalid_utf8_becomes_replacement_character(spark):
    got = _decode(spark, [b"1000,a\xffb,1"], CPU)
    assert got[0]["id"] == "a�b"


def test_payload_id_bytes_are_raw(spark):
    df = spark.createDataFrame([(b"1,ab\xff,3",), (b"1,x",), (b"nocomma",)], "payload binary")
    got = [r[0] for r in df.select(payload_id_bytes(F.col("payload"))).collect()]
    assert got == [bytearray(b"ab\xff"), bytearray(b"x"), None]


def test_minutes_of_impossible_times_are_null(spark):
    from metricweave.functions.decode import truncate_ts

    rows = spark.createDataFrame([(2**63 - 1,), (-(2**63),), (60_001,)], "ts_ms bigint")
    assert [r[0] for r in rows.select(F.unix_millis(truncate_ts(F.col("ts_ms"), 60_000))).collect()] == [None, None, 60_000]
