"""The approximate queries against exact answers computed by brute force."""

import bisect

from pyspark.sql import functions as F

from tests.conftest import data_root
from tidewater.functions.text import normalize_identity, parse_event_time, parse_number
from tidewater.plans import silver


def _within_rank(values: list[float], picked: float, target: float, tolerance: float) -> bool:
    """True when some position of ``picked`` in sorted ``values`` lies within tolerance
    of ``target`` (positions counted from 1)."""
    lo = bisect.bisect_left(values, picked) + 1
    hi = bisect.bisect_right(values, picked)
    return lo <= hi and (lo - tolerance <= target <= hi + tolerance or abs(lo - target) <= tolerance or abs(hi - target) <= tolerance)


def test_approximate_median_is_a_value_near_the_middle(spark):
    root = data_root("sf0.01")
    row = silver.approx_median_max_supply(spark, root).first()
    values = sorted(
        r[0] for r in spark.read.parquet(f"{root}/feed_records.parquet").select(parse_number("max_supply")).collect() if r[0] is not None
    )
    assert row["n"] == len(values)
    assert _within_rank(values, row["median_approx"], len(values) / 2, max(1.0, 0.01 * len(values)))


def test_approximate_distinct_times_within_three_percent(spark):
    root = data_root("sf0.01")
    got = {r["ingest_date"]: (r["rows"], r["distinct_approx"]) for r in silver.approx_distinct_event_times(spark, root).collect()}
    times = spark.read.parquet(f"{root}/feed_records.parquet").select("ingest_date", parse_event_time("last_updated").alias("t"))
    times = times.where(F.col("t").isNotNull())
    exact = {r["ingest_date"]: (r["n"], r["d"]) for r in times.groupBy("ingest_date").agg(F.count("t").alias("n"), F.count_distinct("t").alias("d")).collect()}
    total = times.agg(F.count("t"), F.count_distinct("t")).first()
    exact[None] = (total[0], total[1])
    assert set(got) == set(exact)
    for day, (n, d) in exact.items():
        assert got[day][0] == n
        assert abs(got[day][1] - d) <= 0.03 * d


def test_approximate_volume_quantiles_per_coin(spark):
    root = data_root("sf0.01")
    got = {r["id"]: r for r in silver.approx_volume_quantiles_per_coin(spark, root).collect()}
    rows = spark.read.parquet(f"{root}/feed_records.parquet").select(
        normalize_identity("id").alias("id"), parse_number("total_volume").alias("v")
    ).where("id IS NOT NULL AND id <> '' AND v IS NOT NULL")
    per_coin: dict[str, list[float]] = {}
    for r in rows.collect():
        per_coin.setdefault(r["id"], []).append(r["v"])
    assert set(got) == set(per_coin)
    for coin, values in per_coin.items():
        values.sort()
        n = len(values)
        assert got[coin]["n"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _within_rank(values, got[coin][name], q * n, max(1.0, 0.01 * n)), (coin, name)
