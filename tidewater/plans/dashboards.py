"""Dashboard jobs over the published Gold versions.

Every job reads the newest complete version (the greatest ``run_date`` present in all
three Gold tables) and answers one view of the dashboards.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators import analytics
from tidewater.operators.versions import at_version, latest_complete_version
from tidewater.schema import CALENDAR, FACT_COLUMNS
from tidewater.session import ensure_utc, new_run_dir
from tidewater.sinks import clustered
from tidewater.sources.tables import GOLD_COINS, GOLD_FACTS, GOLD_TIMES, read_gold

# Dashboard defaults: the global filter and the drill-down coin.
FILTER_START = date(2025, 3, 1)
FILTER_END = date(2025, 3, 31)
FILTER_IDS = ("aurelia-usd", "quorix", "velmora-chain")
WINDOW_START = date(2025, 4, 1)
WINDOW_END = date(2025, 4, 30)
HISTORY_ID = "quorix"


def published(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame, date]:
    ensure_utc(spark)
    coins, times, facts = read_gold(spark, root)
    return coins, times, facts, latest_complete_version(coins, times, facts)


def published_star(spark: SparkSession, root: str) -> DataFrame:
    coins, times, facts, version = published(spark, root)
    return analytics.star(coins, times, facts, version)


def latest_snapshot_per_coin(spark: SparkSession, root: str) -> DataFrame:
    return analytics.latest_snapshot_per_coin(published_star(spark, root))


def kpi_cards(spark: SparkSession, root: str) -> DataFrame:
    return analytics.kpi_cards(analytics.latest_snapshot_per_coin(published_star(spark, root)))


def price_evolution(spark: SparkSession, root: str) -> DataFrame:
    return analytics.price_evolution(published_star(spark, root))


def compare_coin_performance(spark: SparkSession, root: str) -> DataFrame:
    """Return, volatility and deepest fall of every coin over the published history."""
    return analytics.coin_performance(price_evolution(spark, root))


def top_by_volume(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    latest = analytics.latest_per(published_star(spark, root), ["id"], ["total_volume"])
    return analytics.top_by_volume(latest, k)


def performance_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return analytics.performance_heatmap(published_star(spark, root))


def volume_price_scatter(spark: SparkSession, root: str) -> DataFrame:
    latest = analytics.latest_per(published_star(spark, root), ["id"], ["total_volume", "current_price"])
    return analytics.volume_price_scatter(latest)


def global_filters(spark: SparkSession, root: str) -> DataFrame:
    rows = analytics.global_filters(published_star(spark, root), FILTER_START, FILTER_END, FILTER_IDS)
    return rows.select("id", "timestamp", "crypto_key", "date_key", "current_price", "total_volume")


def coin_history(spark: SparkSession, root: str) -> DataFrame:
    return analytics.coin_history(published_star(spark, root), HISTORY_ID)


def coin_profile(spark: SparkSession, root: str) -> DataFrame:
    return analytics.coin_profile(published_star(spark, root))


def filtered_top_by_volume(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    window = analytics.global_filters(published_star(spark, root), WINDOW_START, WINDOW_END)
    latest = analytics.latest_per(window, ["id"], ["total_volume"])
    return analytics.top_by_volume(latest, k)


def daily_market_totals(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_market_totals(published_star(spark, root))


def market_cap_share(spark: SparkSession, root: str) -> DataFrame:
    latest = analytics.latest_per(published_star(spark, root), ["id"], ["market_cap"])
    total = latest.agg(F.sum("market_cap")).first()[0]
    return analytics.market_cap_share(latest, total)


def market_index(spark: SparkSession, root: str) -> DataFrame:
    """The whole market as an index, a yardstick for single coins."""
    return analytics.market_index(analytics.latest_per(published_star(spark, root), ["id", "date"], ["market_cap"]))


def clustered_fact(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store the published fact by coin and day, and measure what two common questions read of it.

    Writes under ``path`` (a fresh folder of the shared root when not given). One row for
    the history of a coin and one for the last seven days of all coins: the files and rows
    stored, those read, and the rows that answer the question.
    """
    path = path or new_run_dir(spark, "clustered-fact")
    coins, _, _, version = published(spark, root)
    clustered.write_clustered(published_star(spark, root).select("id", "date", *FACT_COLUMNS), path)
    # A coin has one key per name it had.
    keys = [r[0] for r in at_version(coins, version).where(F.col("id") == HISTORY_ID).select("crypto_key").distinct().collect()]
    files = spark.read.parquet(f"{path}/files")
    stored = files.agg(F.count(F.lit(1)), F.coalesce(F.sum("rows"), F.lit(0)), F.max("last_date")).first()
    week = {"start": stored[2] - timedelta(days=6), "end": stored[2]} if stored[2] else {}
    measured = []
    for question, asked in (("coin history", {"coins": keys}), ("week totals", week)):
        read = clustered.files_covering(spark, path, **asked).agg(F.count(F.lit(1)), F.coalesce(F.sum("rows"), F.lit(0))).first()
        measured.append((question, stored[0], read[0], stored[1], read[1], clustered.read_clustered(spark, path, **asked).count()))
    return spark.createDataFrame(measured, "question STRING, files BIGINT, files_read BIGINT, rows BIGINT, rows_read BIGINT, rows_found BIGINT")


def src_latest_gold(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the newest complete version in each Gold table."""
    coins, times, facts, version = published(spark, root)
    parts = [
        at_version(df, version).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(version).alias("run_date"), "rows"
        )
        for name, df in ((GOLD_COINS, coins), (GOLD_TIMES, times), (GOLD_FACTS, facts))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def project_fact(spark: SparkSession, root: str) -> DataFrame:
    _, _, facts, version = published(spark, root)
    return at_version(facts, version).select(*FACT_COLUMNS)


def conform_time_dimension(times: DataFrame) -> DataFrame:
    """Warehouse form of the time dimension: upper-case names, no timestamp, typed date."""
    return times.select(
        F.col("date_key").alias("DATE_KEY"),
        F.col("date").try_cast("date").alias("DATE"),
        *[F.col(c).alias(c.upper()) for c in CALENDAR if c != "date"],
    )


def conform_for_warehouse(spark: SparkSession, root: str) -> DataFrame:
    _, times, _, version = published(spark, root)
    return conform_time_dimension(at_version(times, version))


def preview_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` time-dimension rows by key and fact rows by (keys, volume)."""
    _, times, facts, version = published(spark, root)
    dims = at_version(times, version).select("date_key").orderBy("date_key").limit(n)
    dims = dims.select(
        F.lit("dim_date").alias("table_name"),
        F.row_number().over(Window.orderBy("date_key")).cast("int").alias("position"),
        F.lit(None).cast("bigint").alias("crypto_key"),
        "date_key",
    )
    fact = at_version(facts, version).select("crypto_key", "date_key", "total_volume")
    fact = fact.orderBy("crypto_key", "date_key", "total_volume").limit(n)
    fact = fact.select(
        F.lit("fact").alias("table_name"),
        F.row_number().over(Window.orderBy("crypto_key", "date_key", "total_volume")).cast("int").alias("position"),
        "crypto_key",
        "date_key",
    )
    return dims.unionByName(fact)

