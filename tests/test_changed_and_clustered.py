"""The warehouse loaded by changes, the fact clustered by coin and day, and the market index."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import new_root
from tidewater.operators import analytics
from tidewater.schema import CALENDAR, FACT_COLUMNS, MEASURES
from tidewater.sinks import clustered
from tidewater.sinks.changes import COUNTS, ChangedWarehouse
from tidewater.sinks.warehouse import LoadMismatchError

RUNS = [dt.date(2025, 1, day) for day in (3, 5, 8)]


def gold(spark, versions):
    """Gold tables from {run_date: [(coin, hour, price)]}; keys differ from version to version."""
    coins, times, facts = [], [], []
    for run, rows in versions.items():
        order = sorted({r[0] for r in rows}, reverse=run.day % 2 == 0)
        hours = sorted({r[1] for r in rows}, reverse=run.day % 2 == 0)
        coins += [(run, i, c, c[:1], c.title()) for i, c in enumerate(order, 1)]
        times += [(run, i, dt.datetime(2025, 1, 1, h), dt.date(2025, 1, 1), 2025, 1, 1, h, 0, 1, 1) for i, h in enumerate(hours, 1)]
        facts += [(run, order.index(c) + 1, hours.index(h) + 1, float(p), 1.0, 1, *[1.0] * 8) for c, h, p in rows]
        facts.append((run, 99, 1, 5.0, 1.0, 1, *[1.0] * 8))  # no such coin
    types = ", ".join(f"{m} {'BIGINT' if m == 'market_cap_rank' else 'DOUBLE'}" for m in MEASURES)
    parts = ", ".join(f"`{c}` {'DATE' if c == 'date' else 'INT'}" for c in CALENDAR)
    return (
        spark.createDataFrame(coins, "run_date DATE, crypto_key BIGINT, id STRING, symbol STRING, name STRING"),
        spark.createDataFrame(times, f"run_date DATE, date_key BIGINT, `timestamp` TIMESTAMP, {parts}"),
        spark.createDataFrame(facts, f"run_date DATE, crypto_key BIGINT, date_key BIGINT, {types}"),
    )


def test_versions_load_by_their_changes(spark):
    """A repeated row loses one copy, a price changes, a coin leaves and comes back."""
    versions = {
        RUNS[0]: [("ant", 1, 1), ("ant", 1, 1), ("bee", 2, 1)],
        RUNS[1]: [("ant", 1, 1), ("cat", 1, 1), ("ant", 3, 7)],
        RUNS[2]: [("ant", 1, 2), ("bee", 2, 1), ("cat", 1, 1), ("ant", 3, 7)],
    }
    tables, target = gold(spark, versions), ChangedWarehouse(spark, new_root())
    keys = {}
    for run, rows in versions.items():
        for _ in range(2):  # loading a version again changes nothing
            target.load(*tables, run)
        held = target.facts().join(target.coins(), "crypto_key").join(target.times(), "date_key")
        assert sorted(map(tuple, held.select("id", "hour", "current_price").collect())) == sorted(rows)
        now = {r["id"]: r["crypto_key"] for r in target.coins().collect()}
        assert keys.items() <= now.items() and sorted(now.values()) == list(range(1, len(now) + 1))
        keys = now
    target.load(*tables, RUNS[0])
    found = target.loads().select("run_date", *COUNTS).orderBy("run_date").collect()
    assert [tuple(r) for r in found] == [(RUNS[0], 3, 0, 3, 0, 2, 2), (RUNS[1], 3, 1, 2, 2, 1, 1), (RUNS[2], 4, 2, 2, 1, 0, 0)]


def test_a_warehouse_that_was_changed_by_others_is_noticed(spark):
    versions = {RUNS[0]: [("ant", 1, 1), ("bee", 2, 1)], RUNS[1]: [("ant", 1, 1), ("bee", 2, 1), ("ant", 3, 1)]}
    tables, target = gold(spark, versions), ChangedWarehouse(spark, new_root())
    target.load(*tables, RUNS[0])
    folder = os.path.join(target.path, target.loads().first()["folder"], "coins")
    target.coins().where("id = 'ant'").withColumn("crypto_key", F.lit(7).cast("bigint")).write.mode("append").parquet(folder)
    with pytest.raises(LoadMismatchError):
        target.load(*tables, RUNS[1])
    assert target.loads().count() == 1


def test_hilbert_places_visit_every_cell_by_single_steps(spark):
    cells = spark.range(64).select((F.col("id") % 8).cast("int").alias("x"), F.floor(F.col("id") / 8).cast("int").alias("y"))
    path = [(r["x"], r["y"]) for r in cells.withColumn("at", clustered.on_curve(F.col("x"), F.col("y"), 3)).orderBy("at").collect()]
    assert len(set(path)) == 64
    assert all(abs(a[0] - b[0]) + abs(a[1] - b[1]) == 1 for a, b in zip(path, path[1:]))


def test_clustered_reads_are_whole_and_small(spark):
    """Coin 1 has a third of all rows; coin 9 has a single one."""
    coin = F.when(F.col("id") % 3 == 0, 1).when(F.col("id") == 1, 9).otherwise(10 + F.col("id") % 40).cast("bigint")
    day = F.date_add(F.lit(dt.date(2025, 1, 1)), (F.xxhash64("id") % 60 + 60).cast("int"))
    measures = [F.col("id").cast("double").alias(c) for c in FACT_COLUMNS[2:]]
    rows = spark.range(20_000).select(coin.alias("crypto_key"), day.alias("date"), *measures)
    root = new_root()
    clustered.write_clustered(rows, root, rows_per_file=100)
    files = spark.read.parquet(f"{root}/files")
    assert files.agg(F.sum("rows")).first()[0] == 20_000 and files.agg(F.max("rows")).first()[0] < 1_000
    start, end = dt.date(2025, 2, 10), dt.date(2025, 2, 16)
    in_week = F.col("date").between(F.lit(start), F.lit(end))
    for asked, where, most in [
        ({"coins": [1]}, F.col("crypto_key") == 1, 0.5),
        ({"coins": [9, 12]}, F.col("crypto_key").isin(9, 12), 0.3),
        ({"start": start, "end": end}, in_week, 0.3),
        ({"coins": [12], "start": start, "end": end}, in_week & (F.col("crypto_key") == 12), 0.1),
        ({"coins": []}, F.lit(False), 0.0),
        ({}, F.lit(True), 1.0),
    ]:
        found = clustered.read_clustered(spark, root, **asked)
        assert sorted(r[0] for r in found.select("ath").collect()) == sorted(r[0] for r in rows.where(where).select("ath").collect())
        assert clustered.files_covering(spark, root, **asked).count() <= most * files.count()


def test_an_empty_fact_is_clustered(spark):
    root = new_root()
    clustered.write_clustered(spark.createDataFrame([], "crypto_key BIGINT, `date` DATE"), root)
    assert clustered.read_clustered(spark, root, coins=[1]).count() == 0


def test_index_follows_the_coins_of_the_day_before(spark):
    """b enters on day 2 without moving the index; a's bad caps are ignored, so it keeps its old one."""
    nan, inf = float("nan"), float("inf")
    caps = [("a", 1, 100.0), ("b", 2, 900.0), ("a", 3, 150.0), ("a", 4, nan), ("a", 5, -1.0), ("b", 5, 450.0), ("c", 6, inf), ("c", 7, None), ("c", 8, 50.0)]
    rows = spark.createDataFrame([(c, dt.date(2025, 1, d), v) for c, d, v in caps], "id STRING, date DATE, market_cap DOUBLE")
    found = [(r[0].day, r[1], r[2], pytest.approx(r[3])) for r in analytics.market_index(rows).orderBy("date").collect()]
    assert found == [(1, 1, 100.0, 100.0), (2, 2, 1000.0, 100.0), (3, 2, 1050.0, 105.0), (5, 2, 600.0, 60.0), (8, 3, 650.0, 60.0)]
    assert analytics.market_index(rows.limit(0)).count() == 0
