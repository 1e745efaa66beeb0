import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.functions.text import (
    clean_column_name,
    date_from_prefix,
    date_prefix,
    normalize_identity,
    parse_event_time,
    parse_integer,
    parse_number,
)


def one(spark, expr, value, schema="v STRING"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,expected",
    [(" 12 ", 12.0), ("1e3", 1000.0), ("8.497e-05", 8.497e-05), ("-3.5", -3.5), (".5", 0.5),
     ("n/a", None), ("", None), ("NaN", None), ("1d", None), ("Infinity", None), (None, None), ("1_000", None)],
)
def test_parse_number(spark, text, expected):
    assert one(spark, parse_number, text) == expected


def test_rank_is_floored(spark):
    assert one(spark, parse_integer, "12.0") == 12
    assert one(spark, parse_integer, "2.7") == 2


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-01T23:30:00-02:00", dt.datetime(2024, 1, 2, 1, 30)),
        ("2025-01-17T00:06:54.844Z", dt.datetime(2025, 1, 17, 0, 6, 54, 844000)),
        ("2025-01-17T00:06:54", dt.datetime(2025, 1, 17, 0, 6, 54)),
        ("junk", None),
        ("10:00:00", None),
        ("2025-02-30T00:00:00Z", None),
        ("2025-01-17T00:06:54+0200", None),
        (None, None),
    ],
)
def test_parse_event_time(spark, text, expected):
    assert one(spark, parse_event_time, text) == expected


def test_unicode_trim_and_case(spark):
    raw = "\t  Coin-A\n  "
    assert one(spark, normalize_identity, raw) == "coin-a"
    assert one(spark, lambda c: normalize_identity(c, lower=False), raw) == "Coin-A"
    assert one(spark, normalize_identity, "inner  space") == "inner  space"
    assert one(spark, normalize_identity, None) is None


def test_column_names(spark):
    assert one(spark, clean_column_name, "Current Price") == "current_price"
    assert one(spark, clean_column_name, "marketCap") == "marketcap"


def test_iso_week_beside_calendar_year(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2021, 1, 3),)], "d DATE")
    got = {(r["y"], r["w"]) for r in df.select(F.year("d").alias("y"), F.weekofyear("d").alias("w")).collect()}
    assert got == {(2024, 1), (2021, 53)}


def test_date_prefix_roundtrip(spark):
    df = spark.createDataFrame([("2025/01/07/raw-00001.json",)], "p STRING")
    row = df.select(date_from_prefix("p").alias("d")).select("d", date_prefix("d").alias("x")).first()
    assert row["d"] == dt.date(2025, 1, 7) and row["x"] == "2025/01/07"
