import datetime as dt

from tests.helpers import FEED_COLUMNS, feed_frame, feed_row, new_root
from tidewater.plans.warehouse import loaded_dates, publish_tables
from tidewater.sinks import warehouse
from tidewater.streaming import staging, state


def test_full_refresh_twice_matches_by_name(spark):
    v = dt.date(2025, 1, 1)
    coins = spark.createDataFrame([(v, "alpha", "alp", "Alpha", 1)], "run_date DATE, id STRING, symbol STRING, name STRING, crypto_key BIGINT")
    ts = dt.datetime(2025, 1, 1, 0, 5)
    times = spark.createDataFrame(
        [(v, ts, ts.date(), 2025, 1, 1, 0, 5, 1, 1, 1), (v, ts.replace(second=30), ts.date(), 2025, 1, 1, 0, 5, 1, 1, 2)],
        "run_date DATE, timestamp TIMESTAMP, date DATE, year INT, month INT, day INT, hour INT, minute INT, week INT, quarter INT, date_key BIGINT",
    )
    facts = spark.createDataFrame(
        [(v, 2, 1) + (1.0, 2.0, 3, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0, 11.0)],
        "run_date DATE, date_key BIGINT, crypto_key BIGINT, current_price DOUBLE, market_cap DOUBLE, market_cap_rank BIGINT, "
        "total_volume DOUBLE, high_24h DOUBLE, low_24h DOUBLE, price_change_24h DOUBLE, price_change_percentage_24h DOUBLE, "
        "circulating_supply DOUBLE, max_supply DOUBLE, ath DOUBLE",
    )
    for _ in range(2):
        table = publish_tables(spark, coins, times, facts)
    assert {r["table_name"]: r["loaded_rows"] for r in table.collect()} == {"DIM_CRYPTO": 1, "DIM_DATE": 2, "FACT_CRYPTO_SNAPSHOT": 1}
    fact = spark.table("tidewater_warehouse.FACT_CRYPTO_SNAPSHOT").first()
    assert (fact["CRYPTO_KEY"], fact["DATE_KEY"], fact["MARKET_CAP_RANK"]) == (1, 2, 3)
    assert [r["DATE"] for r in loaded_dates(spark).collect()] == [dt.date(2025, 1, 1)]
    assert "TIMESTAMP" not in spark.table("tidewater_warehouse.DIM_DATE").columns
    assert warehouse.ddl("db", "DIM_CRYPTO").startswith("CREATE TABLE IF NOT EXISTS db.DIM_CRYPTO (CRYPTO_KEY BIGINT")


def test_incremental_staging_equals_batch_with_a_late_file(spark):
    out = new_root()
    landing, table, checkpoint = f"{out}/landing", f"{out}/staging", f"{out}/checkpoint"
    batches = [
        [feed_row(0, day=dt.date(2025, 1, 1)), feed_row(1, day=dt.date(2025, 1, 1), price="n/a")],
        [feed_row(0, day=dt.date(2025, 1, 2), coin="beta")],
        [feed_row(5, day=dt.date(2025, 1, 3), last_updated="2024-12-30T00:00:00Z")],
    ]
    everything = []
    for rows in batches:
        everything += rows
        frame = feed_frame(spark, rows)
        frame.coalesce(1).write.mode("append").parquet(landing)
        staging.stage_feed(spark, landing, frame.schema, table, checkpoint)
    streamed = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    batch = sorted(tuple(r) for r in staging.type_raw_fields(feed_frame(spark, everything), staging.FEED_KEEP).collect())
    assert streamed == batch


def test_latest_state_keeps_newest_even_with_late_rows(spark):
    out = new_root()
    landing = f"{out}/landing"
    log = state.coin_state_table(spark, f"{out}/state")
    first = [feed_row(0, last_updated="2025-01-02T00:00:00Z", price="2")]
    late = [feed_row(1, last_updated="2025-01-01T00:00:00Z", price="1"), feed_row(2, coin=" BETA ", price="7")]
    for rows in (first, late):
        frame = feed_frame(spark, rows)
        frame.write.mode("append").parquet(landing)
        typed = staging.type_raw_fields(staging.feed_stream(spark, landing, frame.schema), staging.FEED_KEEP)
        state.run_upserts(state.latest_coin_updates(typed), log, f"{out}/checkpoint")
    got = {r["id"]: r["current_price"] for r in log.current(spark).collect()}
    assert got == {"alpha": 2.0, "beta": 7.0}
    assert len(FEED_COLUMNS) == 20
