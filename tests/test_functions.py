"""Scalar conversions: strict times and amounts, JSON bodies."""

import json

import pytest
from pyspark.sql import types as T

from docfill.functions import json_body, strict_long, text_epoch_millis, wall_clock_millis

T0 = 1678154400000  # 2023-03-07 10:00:00 at +08:00


@pytest.mark.parametrize("text,expected", [
    (None, 0), ("", 0), ("0000-00-00 00:00:00", 0),
    ("2023-03-07 10:00:00", T0), ("2023-03-07 10:00:00.987", T0), ("2023-03-07 10:00:00 x", T0),
    ("2023-03-07 10:00:00 +08", T0), ("2023-03-07 10:00:00.8", T0),
    ("2023-03-07", None), ("2023-03-07T10:00:00", None), ("n/a", None), (" ", None),
    (" 2023-03-07 10:00:00", None), ("2023-02-30 10:00:00", None), ("2023-3-7 1:2:3", None),
    ("2023-03-07 24:00:00", None),
])
def test_text_epoch_millis(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t STRING")
    assert df.select(text_epoch_millis("t")).first()[0] == expected


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
@pytest.mark.parametrize("zone", ["+08:00", "Asia/Shanghai"])
def test_text_epoch_millis_zone_forms(spark, zone, session_zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame([("2023-03-07 10:00:00",), ("2021-07-01 00:00:00.5",)], "t STRING")
        got = [r[0] for r in df.select(text_epoch_millis("t", zone)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [T0, 1625068800000]


@pytest.mark.parametrize("text,expected", [
    ("100", 100), ("+7", 7), ("-5", -5), ("007", 7), ("-9223372036854775808", -9223372036854775808),
    (None, None), ("", None), (" 12", None), ("12\n", None), ("12.50", None), ("100.00", None),
    ("1e3", None), ("9223372036854775808", None), ("١٢", None),
])
def test_strict_long(spark, text, expected):
    df = spark.createDataFrame([(text,)], "a STRING")
    assert df.select(strict_long("a")).first()[0] == expected


def test_strict_long_passes_integers(spark):
    df = spark.createDataFrame([(5,), (None,)], "a BIGINT")
    assert [r[0] for r in df.select(strict_long("a", T.LongType())).collect()] == [5, None]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_wall_clock_millis_ignores_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql("SELECT timestamp_ntz'2023-03-07 10:00:00.987' AS t, "
                       "CAST(NULL AS TIMESTAMP_NTZ) AS n, '2023-03-07 10:00:00' AS s")
        row = df.select(wall_clock_millis("t"), wall_clock_millis("n"), text_epoch_millis("s")).first()
        assert tuple(row) == (T0, 0, T0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_json_body_leaves_out_nulls_and_sorts(spark):
    df = spark.createDataFrame(
        [(None, None, 10, 1, "pay_record", 0, 0, "S", "1")],
        "applicationId STRING, userId STRING, costCount BIGINT, costType INT, form STRING, "
        "payTime BIGINT, status INT, tradeNo STRING, version STRING")
    body = df.select(json_body(df.columns)).first()[0]
    assert body == ('{"costCount":10,"costType":1,"form":"pay_record","payTime":0,'
                    '"status":0,"tradeNo":"S","version":"1"}')


def test_json_body_escapes_text(spark):
    df = spark.createDataFrame([('a"b\\c\n首次', "x")], "walletNo STRING, userId STRING")
    body = df.select(json_body(["walletNo", "userId"])).first()[0]
    assert json.loads(body) == {"userId": "x", "walletNo": 'a"b\\c\n首次'}
