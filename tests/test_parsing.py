"""Tolerant typing of landing text."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from orderflow.functions.parsing import parse_double, parse_int, parse_timestamp


def _one(spark, fn, text):
    return spark.createDataFrame([(text,)], "s string").select(fn(F.col("s")).alias("v")).first()[0]


@pytest.mark.parametrize("text,want", [
    ("7", 7), ("+7", 7), (" 7 ", 7), ("-1", -1), (" 20042", 20042), ("2147483647", 2147483647),
    ("abc", None), ("2147483648", None), ("3.0", None), ("3.7", None), ("1e2", None),
    ("1_000", None), ("0x10", None), ("0x4e5a", None), ("20042.0", None), ("two", None),
    ("", None), (None, None),
])
def test_int(spark, text, want):
    assert _one(spark, parse_int, text) == want


@pytest.mark.parametrize("text,want", [
    ("41.93", 41.93), ("5.0", 5.0), ("1e2", 100.0), ("1.5d", 1.5), ("1.5f", 1.5), (".5", 0.5),
    ("inf", math.inf), ("-inf", -math.inf), ("Infinity", math.inf),
    ("45,90", None), ("n/a", None), ("-", None), ("1_0", None), ("abc", None), (None, None),
])
def test_double(spark, text, want):
    assert _one(spark, parse_double, text) == want


def test_double_nan(spark):
    assert math.isnan(_one(spark, parse_double, "NaN"))


@pytest.mark.parametrize("text", [
    "2024-05-10 12:03:44", "2024-5-10T12:03:44Z", "2024-05-10T12:03:44.250Z",
    "2024-05-10T12:03:44+00:00", " 2024-05-10T12:03:44Z", "2024-02-30T10:00:00Z", "bad", "0",
    "10/05/2024 12:03", "2024-05-10T24:00:00Z",
])
def test_timestamp_rejects(spark, text):
    assert _one(spark, parse_timestamp, text) is None


def test_timestamp_reads_utc_whatever_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        v = spark.createDataFrame([("2024-05-10T12:03:44Z",)], "s string") \
            .select(F.unix_seconds(parse_timestamp(F.col("s")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert v == int(dt.datetime(2024, 5, 10, 12, 3, 44, tzinfo=dt.timezone.utc).timestamp())
