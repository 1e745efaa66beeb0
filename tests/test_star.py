import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import new_root, write_table
from tidewater.operators import analytics, star
from tidewater.plans import gold

SILVER_SCHEMA = (
    "run_date DATE, id STRING, symbol STRING, name STRING, current_price DOUBLE, market_cap DOUBLE, "
    "market_cap_rank BIGINT, total_volume DOUBLE, high_24h DOUBLE, low_24h DOUBLE, price_change_24h DOUBLE, "
    "price_change_percentage_24h DOUBLE, circulating_supply DOUBLE, max_supply DOUBLE, ath DOUBLE, "
    "last_updated TIMESTAMP, timestamp TIMESTAMP, date DATE, year INT, month INT, day INT, hour INT, minute INT, "
    "week INT, quarter INT, collection_date TIMESTAMP, seq BIGINT"
)


def silver_row(version: int, coin="alpha", name="Alpha", ts=dt.datetime(2025, 1, 1, 0, 5), seq=1, volume=10.0, symbol="alp"):
    run = dt.date(2025, 1, version)
    return (
        run, coin, symbol, name, 1.0, 2.0, 1, volume, 1.1, 0.9, 0.1, 1.0, 5.0, 9.0, 3.0, ts, ts, ts.date(),
        ts.year, ts.month, ts.day, ts.hour, ts.minute, int(ts.strftime("%V")), (ts.month - 1) // 3 + 1,
        dt.datetime(2025, 1, version, 0, 10), seq,
    )


def history(spark, rows):
    root = new_root()
    write_table(spark.createDataFrame(rows, SILVER_SCHEMA), root, "silver_history")
    return root


def test_snapshot_in_two_versions_gives_one_fact_row(spark):
    root = history(spark, [silver_row(1), silver_row(2)])
    assert gold.fact_snapshot(spark, root).count() == 1
    compat = gold.gold_star_compat(spark, root).first()
    assert compat["silver_rows"] == 2


def test_padded_name_is_kept_by_default_and_orphaned_in_compat(spark):
    root = history(spark, [silver_row(1, name="Alpha "), silver_row(1, coin="beta", name="Beta", seq=2, symbol="bet")])
    names = {r["name"] for r in gold.dim_crypto(spark, root).collect()}
    assert names == {"Alpha", "Beta"}
    assert gold.fact_snapshot(spark, root).count() == 2
    integrity = gold.check_referential_integrity(spark, root).first()
    assert (integrity["rows"], integrity["missing_crypto_key"], integrity["orphans"]) == (2, 1, 1)


def test_text_none_identity_is_dropped_by_default_kept_in_compat(spark):
    root = history(spark, [silver_row(1, coin="None"), silver_row(1, coin="beta", seq=2)])
    assert {r["id"] for r in gold.dim_crypto(spark, root).collect()} == {"beta"}
    assert gold.gold_star_compat(spark, root).first()["dim_crypto_rows"] == 2


def test_keys_follow_first_appearance(spark):
    t = dt.datetime(2025, 1, 1, 0, 5)
    rows = [
        silver_row(1, coin="b", seq=1, ts=t),
        silver_row(1, coin="a", seq=2, ts=t + dt.timedelta(minutes=1)),
        silver_row(1, coin="b", seq=3, ts=t + dt.timedelta(minutes=2)),
        silver_row(1, coin="c", seq=4, ts=t + dt.timedelta(minutes=3)),
    ]
    root = history(spark, rows)
    assert {r["id"]: r["crypto_key"] for r in gold.dim_crypto(spark, root).collect()} == {"b": 1, "a": 2, "c": 3}


def test_two_timestamps_in_one_minute_get_two_keys_with_equal_parts(spark):
    t = dt.datetime(2025, 1, 1, 0, 5, 1)
    root = history(spark, [silver_row(1, ts=t, seq=1), silver_row(1, ts=t + dt.timedelta(seconds=30), seq=2)])
    dims = gold.dim_date(spark, root).collect()
    assert len(dims) == 2 and len({r["date_key"] for r in dims}) == 2
    assert len({(r["date"], r["hour"], r["minute"]) for r in dims}) == 1


def test_renamed_coin_has_two_keys_but_one_dashboard_row(spark):
    t = dt.datetime(2025, 1, 1, 0, 5)
    root = history(spark, [silver_row(1, name="Alpha", ts=t, seq=1), silver_row(1, name="Alpha Two", ts=t + dt.timedelta(hours=1), seq=2, volume=20.0)])
    assert gold.dim_crypto(spark, root).count() == 2
    rows = gold.gold_star_schema(spark, root)
    latest = analytics.latest_per(rows, ["id"], ["total_volume"])
    top = analytics.top_by_volume(latest).collect()
    assert [(r["rank"], r["id"], r["total_volume"]) for r in top] == [(1, "alpha", 20.0)]


def test_newest_version_without_fact_is_skipped(spark):
    from tidewater.operators.versions import NoCompleteVersionError, latest_complete_version

    coins = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2025, 1, 2),)], "run_date DATE")
    facts = spark.createDataFrame([(dt.date(2025, 1, 1),)], "run_date DATE")
    assert latest_complete_version(coins, coins, facts) == dt.date(2025, 1, 1)
    import pytest

    with pytest.raises(NoCompleteVersionError):
        latest_complete_version(coins, facts.where(F.lit(False)))


def test_keys_survive_repartitioned_input(spark):
    rows = [silver_row(1, coin=f"c{i % 17}", seq=i, ts=dt.datetime(2025, 1, 1) + dt.timedelta(minutes=i)) for i in range(200)]
    df = spark.createDataFrame(rows, SILVER_SCHEMA)
    keys = [
        {r["id"]: r["crypto_key"] for r in star.build_star_from_silver(df.repartition(n))["dim_crypto"].collect()}
        for n in (1, 5)
    ]
    assert keys[0] == keys[1] and sorted(keys[0].values()) == list(range(1, 18))


def test_compat_build_reproduces_the_compat_counts(spark):
    from tests.conftest import data_root

    root = data_root("sf0.01")
    built = star.build_star_from_silver(gold.silver_history(spark, root), compat=True)
    counts = gold.gold_star_compat(spark, root).first()
    assert built["kept"].count() == counts["silver_rows"]
    assert built["dim_crypto"].count() == counts["dim_crypto_rows"]
    assert built["dim_date"].count() == counts["dim_date_rows"]
    assert built["keyed"].count() == counts["fact_rows"]
    assert built["observation"].get["missing_crypto_key"] == counts["orphan_rows"]
    star.release(built)


def test_compat_cast_writes_none(spark):
    from tidewater.operators.clean import cast_strings

    df = spark.createDataFrame([(None, "x", "y")], "id STRING, symbol STRING, name STRING")
    assert cast_strings(df, compat=True).first()["id"] == "None"
    assert cast_strings(df).first()["id"] is None
