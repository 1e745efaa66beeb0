"""Coin periods, performance, rejected records and the star from staging, on small invented rows."""

import math
from datetime import date, datetime

import pytest

from tidewater.operators import analytics, star
from tidewater.operators.clean import EmptyInputError
from tidewater.plans import bronze, feed, silver
from tidewater.session import new_run_dir
from tidewater.streaming.staging import typed_bronze_records

from tests.conftest import data_root


def at(day, hour=0):
    return datetime(2025, 1, day, hour)


def test_a_coin_that_returns_to_its_name_starts_a_new_period(spark):
    rows = [("a", at(1), "x", "A"), ("a", at(1, 5), "x", "B"), ("a", at(2), "x", "B"), ("a", at(4), "x", "A"), ("b", at(3), "y", "C")]
    found = star.coin_periods(spark.createDataFrame(rows, "id string, last_updated timestamp, symbol string, name string"))
    assert sorted(map(tuple, found.collect())) == [
        ("a", "x", "A", 1, at(1), at(1, 5), False),
        ("a", "x", "A", 3, at(4), None, True),
        ("a", "x", "B", 2, at(1, 5), at(4), False),
        ("b", "y", "C", 1, at(3), None, True),
    ]


def test_performance_over_closes(spark):
    prices = [("a", 1, 100.0), ("a", 2, 200.0), ("a", 5, 50.0), ("a", 6, math.nan), ("a", 7, 110.0), ("b", 1, 3.0), ("c", 1, 0.0), ("c", 2, None)]
    closes = spark.createDataFrame([(i, date(2025, 1, d), p) for i, d, p in prices], "id string, date date, current_price double")
    found = {r["id"]: r for r in analytics.coin_performance(closes).collect()}
    assert set(found) == {"a", "b"}
    a, b = found["a"], found["b"]
    assert (a["first_date"], a["last_date"], a["closes"]) == (date(2025, 1, 1), date(2025, 1, 7), 4)
    assert a["return_pct"] == pytest.approx(10) and a["max_drawdown_pct"] == pytest.approx(75)
    assert a["volatility_pct"] == pytest.approx(math.sqrt(((100 - 145 / 3) ** 2 + (-75 - 145 / 3) ** 2 + (120 - 145 / 3) ** 2) / 2))
    assert (b["return_pct"], b["volatility_pct"], b["max_drawdown_pct"]) == (0, None, 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejected_and_silver_rows_make_up_the_feed(spark, folder):
    root, lake = data_root(folder), new_run_dir(spark, "rejects")
    for _ in range(2):
        rejected = silver.quarantine_rejects(spark, root, lake=lake)
    received = silver.feed(spark, root)
    assert rejected.count() + spark.read.parquet(f"{lake}/silver").count() == received.count()
    assert rejected.drop("reasons").exceptAll(received).isEmpty()
    assert rejected.where("reasons = '' or reasons like '%max_supply%'").isEmpty()


def test_star_from_staging_ignores_arrival_order(spark):
    staged = typed_bronze_records(bronze.documents(spark, data_root("sf0.01")))
    lake = new_run_dir(spark, "staged")
    first = feed.gold_from_staging(spark, staged, f"{lake}/a")
    second = feed.gold_from_staging(spark, staged.orderBy("pos"), f"{lake}/b")
    assert first.count() == first.select("id", "timestamp").distinct().count() > 0
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()
    with pytest.raises(EmptyInputError):
        feed.gold_from_staging(spark, staged.limit(0), f"{lake}/c")
