import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators.keys import dense_keys, lead_day_page_pos, lead_nulls_last, lead_string_prefix


def test_dense_keys_equal_global_numbering_under_any_partitioning(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 50) if rng.random() > 0.1 else None, rng.randint(0, 10**6), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "seq BIGINT, ts BIGINT, id INT")
    order = [F.col("seq").asc_nulls_last(), F.col("ts").asc(), F.col("id").asc()]
    expected = {
        r["id"]: r["k"]
        for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("k")).collect()
    }
    lead = lead_nulls_last(F.col("seq"), F.col("ts"))
    for parts in (1, 7, 31):
        keyed, n = dense_keys(df.repartition(parts), order, lead, "k", rows_per_bucket=50)
        got = {r["id"]: r["k"] for r in keyed.select("id", "k").collect()}
        assert n == 3000
        assert got == expected


def test_first_seen_order(spark):
    df = spark.createDataFrame([("b", 1), ("a", 2), ("c", 4)], "id STRING, first INT")
    keyed, _ = dense_keys(df, [F.col("first")], F.col("first").cast("double"), "k")
    assert {r["id"]: r["k"] for r in keyed.collect()} == {"b": 1, "a": 2, "c": 3}


def test_day_page_pos_lead_is_monotone(spark):
    import datetime as dt

    rows = [(dt.date(2025, 1, d), p, q) for d in (1, 2) for p in (-5, 0, 1, 2**31 - 1) for q in (-(2**31), 0, 7, 2**31 - 1)]
    df = spark.createDataFrame(rows, "d DATE, p INT, q INT").select("d", "p", "q", lead_day_page_pos(F.col("d"), F.col("p"), F.col("q")).alias("l"))
    leads = [r["l"] for r in df.orderBy("d", "p", "q").collect()]
    assert leads == sorted(leads)


def test_string_prefix_lead_is_monotone(spark):
    paths = sorted(f"2025/{m:02d}/{d:02d}/raw-{p:05d}.json" for m in (1, 6) for d in (1, 30) for p in (1, 20))
    df = spark.createDataFrame([(p,) for p in paths], "p STRING")
    lead = lead_string_prefix(df, "p")
    leads = [r["l"] for r in df.select("p", lead.alias("l")).orderBy("p").collect()]
    assert leads == sorted(leads) and len(set(leads)) > 1
