"""Rolling activity from stored summaries against the exact figures, and the as-of join of coin periods."""

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.conftest import data_root
from tests.helpers import feed_frame, feed_row, new_root
from tidewater.functions.text import normalize_identity, parse_event_time, parse_measure
from tidewater.operators import star, summaries
from tidewater.plans import silver


def assert_close(row, coins, volumes, snapshots):
    volumes = sorted(volumes)
    assert (row["snapshots"], row["volumes"]) == (snapshots, len(volumes))
    assert abs(row["coins_approx"] - len(coins)) <= max(1, 0.05 * len(coins))
    for name, q in summaries.QUANTILES.items():
        if not volumes:
            assert row[name] is None
            continue
        first, last = bisect_left(volumes, row[name]) + 1, bisect_right(volumes, row[name])
        allowed = max(1, 0.02 * len(volumes))
        assert first <= last and first - allowed <= q * len(volumes) <= last + allowed


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rolling_activity_is_within_its_errors(spark, scale):
    root = data_root(scale)
    rows = silver.feed(spark, root).select(normalize_identity("id"), parse_event_time("last_updated").cast("date"), parse_measure("total_volume")).collect()
    per_day = defaultdict(list)
    for coin, day, volume in rows:
        if coin and day:
            per_day[day].append((coin, volume))
    found = {r["date"]: r for r in silver.rolling_market_activity(spark, root).collect()}
    assert set(found) == set(per_day)
    for day, row in found.items():
        period = [x for back in range(30) for x in per_day.get(day - dt.timedelta(back), [])]
        assert_close(row, {c for c, _ in period}, [v for _, v in period if v is not None], len(period))


def test_a_late_record_renews_only_its_day(spark):
    path = new_root() + "/daily"
    time = "2025-01-0{}T10:00:00Z".format
    first = [feed_row(0, last_updated=time(1), volume="5"), feed_row(1, last_updated=time(3), volume="n/a"), feed_row(2, coin=None, last_updated=time(2))]
    silver.store_summaries(feed_frame(spark, first), path)
    late = [feed_row(3, coin="beta", last_updated=time(1), volume="7"), feed_row(4, last_updated=time(3), volume="9")]
    silver.store_summaries(feed_frame(spark, first + late), path, [dt.date(2025, 1, 1)])
    stored = spark.read.parquet(path)
    between = lambda a, b: [tuple(r) for r in summaries.activity_between(stored, dt.date(2025, 1, a), dt.date(2025, 1, b)).collect()]
    assert between(1, 1) == [(2, 2, 2, 5.0, 7.0, 7.0)]
    assert between(2, 3) == [(1, 0, 1, None, None, None)]
    assert between(1, 3) == [(3, 2, 2, 5.0, 7.0, 7.0)]
    assert between(4, 9) == []


def test_snapshots_take_the_period_in_force(spark):
    at = lambda day, hour=0: dt.datetime(2025, 1, day, hour)
    periods = spark.createDataFrame(
        [("a", 1, "x", "X", at(2, 5), at(4, 9)), ("a", 2, "y", "Y", at(4, 9), at(4, 10)), ("a", 3, "x", "X", at(4, 10), None), ("b", 1, "b", "B", at(9), None)],
        "id STRING, version INT, symbol STRING, name STRING, valid_from TIMESTAMP, valid_to TIMESTAMP",
    )
    expected = {
        ("a", at(2, 4)): None, ("a", at(2, 5)): 1, ("a", at(4, 8)): 1, ("a", at(4, 9)): 2, ("a", at(4, 10)): 3, ("a", at(30)): 3,
        ("b", at(8)): None, ("c", at(8)): None, (None, at(8)): None,
    }
    rows = spark.createDataFrame(list(expected), "id STRING, last_updated TIMESTAMP")
    found = star.with_period_in_force(rows, periods).collect()
    assert len(found) == len(expected) and {(r["id"], r["last_updated"]): r["version"] for r in found} == expected
