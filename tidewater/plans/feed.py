"""The landed feed modelled straight into the star, and the flagship ranking on it.

Silver is cleaned from the whole feed and written; its rows are normalised, one row is
kept per (id, timestamp) -- the latest landed, by (ingest_date, page, pos) -- and both
dimensions are keyed by first appearance before the fact is written.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import analytics, clean, star
from tidewater.operators.keys import lead_day_page_pos, lead_string_prefix
from tidewater.plans.common import DEFAULT_RUN_TS, log, run_date_of
from tidewater.plans.gold import publish_star
from tidewater.plans.silver import KEEP, SILVER_COLUMNS, dim_crypto_history, feed, typed_feed, write_silver
from tidewater.schema import MEASURES, SILVER_VALUES
from tidewater.session import new_run_dir
from tidewater.sinks.lake import write_version
from tidewater.sources.tables import FEED_RECORDS, read_table


def _lead(seq: str):
    return lead_day_page_pos(F.col(f"{seq}.ingest_date"), F.col(f"{seq}.page"), F.col(f"{seq}.pos"))


def latest_landed(silver: DataFrame, landing: list[str] = KEEP) -> DataFrame:
    """Normalised Silver rows, one per (id, timestamp): the latest landed.

    ``seq`` holds the landing position, the columns ``landing``.
    """
    rows = star.normalize_keys(silver).withColumn("seq", F.struct(*landing))
    return star.keep_one_per_snapshot(rows, [F.col("seq").desc(), *star.row_order([*landing, *SILVER_VALUES])])


def build_star_from_landed_silver(silver: DataFrame, landing: list[str], lead: Callable[[DataFrame], Column]) -> dict[str, object]:
    """The star of one Silver version of landed records.

    seq is the landing position; ``lead`` balances the numbering of members along it. The kept row per (id,
    timestamp) has the greatest seq, then is least in column order; coin keys follow
    least seq, then identity; time keys follow least seq, then timestamp.
    """
    kept = latest_landed(silver, landing)
    coin_order = [F.col("first_seq").asc(), F.col("id").asc(), F.col("symbol").asc(), F.col("name").asc()]
    time_order = [F.col("first_seq").asc(), F.col("timestamp").asc()]
    return star.build_star(kept, coin_order, lead, time_order, lead)


def feed_gold_star(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Clean the feed into Silver, write it, model it into the star and write Gold."""
    clean.require_non_empty(read_table(spark, root, FEED_RECORDS), FEED_RECORDS)
    silver, _ = clean.silver_rows(feed(spark, root), run_ts, KEEP)
    lake = new_run_dir(spark, "feed-lake")
    write_silver(silver.select(*SILVER_COLUMNS), f"{lake}/silver", run_ts)
    run_date = run_date_of(run_ts)
    stored = spark.read.parquet(f"{lake}/silver").where(F.col("run_date") == F.lit(run_date)).drop("run_date")
    built = build_star_from_landed_silver(stored, KEEP, lambda members: _lead("first_seq"))
    return publish_star(spark, built, f"{lake}/gold", run_date)


def feed_top_by_volume(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The flagship end to end: raw feed to the ``k`` coins with the highest latest volume."""
    silver, _ = clean.silver_rows(feed(spark, root), DEFAULT_RUN_TS, KEEP)
    latest = analytics.latest_per(latest_landed(silver), ["id"], ["total_volume"], order=["timestamp"])
    return analytics.top_by_volume(latest, k)


def gold_from_staging(spark: SparkSession, staged: DataFrame, lake: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Silver and the star of all staged Bronze records, written as the run's version.

    Records count in the order of (path, pos), however they arrived.
    """
    clean.require_non_empty(staged, "staging")
    landing = ["path", "pos"]
    typed = clean.stamp_event_time(staged)
    silver = clean.finish_silver(typed, clean.median_value(typed, "max_supply"), run_ts)
    write_silver(silver.select(*landing, *SILVER_VALUES), f"{lake}/silver", run_ts)
    run_date = run_date_of(run_ts)
    stored = spark.read.parquet(f"{lake}/silver").where(F.col("run_date") == F.lit(run_date)).drop("run_date")
    built = build_star_from_landed_silver(stored, landing, lambda members: lead_string_prefix(members, "first_seq.path"))
    return publish_star(spark, built, f"{lake}/gold", run_date)


def gold_star_by_coin_version(
    spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS, lake: str | None = None
) -> DataFrame:
    """The star on the coin dimension with periods: each snapshot has the name and symbol in force at its time.

    Writes the dimension and then the fact as the run's version under ``lake`` (a fresh
    folder of the shared root when not given). A snapshot needs an id, a time and all
    measures, but no name or symbol of its own. Those from before their coin's first
    period are counted and dropped.
    """
    clean.require_non_empty(read_table(spark, root, FEED_RECORDS), FEED_RECORDS)
    lake, run_date = lake or new_run_dir(spark, "coin-version-star"), run_date_of(run_ts)
    write_version(dim_crypto_history(spark, root), f"{lake}/dim_crypto_history", run_date)
    periods = spark.read.parquet(f"{lake}/dim_crypto_history/run_date={run_date.isoformat()}")

    typed = typed_feed(spark, root)
    filled = clean.impute(star.normalize_keys(typed), "max_supply", clean.median_value(typed, "max_supply"))
    rows = filled.where(clean.complete_rows(["id", "last_updated", *MEASURES]))
    latest_first = [-F.unix_date("ingest_date"), -F.col("page").cast("bigint"), -F.col("pos").cast("bigint")]
    kept = rows.groupBy("id", "last_updated").agg(F.min(F.struct(*latest_first, *MEASURES)).alias("_row"))
    kept = kept.select("id", "last_updated", *(F.col(f"_row.{m}").alias(m) for m in MEASURES))
    outcome = Observation("periods")
    found = star.with_period_in_force(kept, periods).observe(outcome, F.count_if(F.col("version").isNull()).alias("without"))
    fact = found.where("version IS NOT NULL").select("id", F.col("last_updated").alias("timestamp"), "version", "symbol", "name", *MEASURES)
    write_version(fact, f"{lake}/fact", run_date)
    log.info("star %s: %s snapshots had no coin version; dropped", run_date, outcome.get["without"])
    return spark.read.parquet(f"{lake}/fact/run_date={run_date.isoformat()}")
