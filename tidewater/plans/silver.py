"""Jobs over the landed record feed: typing, cleaning, profiling and Silver writes.

Each job takes a session and the lake root holding ``feed_records`` and returns a
DataFrame. Typing follows one set of rules everywhere: a measure is a trimmed decimal
number or NULL, an event time is ISO-8601 or NULL, and calendar parts are UTC.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import normalize_identity, parse_event_time, parse_measure, parse_number
from tidewater.operators import clean, profile, star, summaries
from tidewater.operators.keys import dense_keys, into_buckets, key_plans, lead_day_page_pos
from tidewater.plans.common import DEFAULT_RUN_TS, log, run_date_of
from tidewater.schema import CALENDAR, CONTRACT_FIELDS, IDENTITY, MEASURES, SILVER_VALUES
from tidewater.session import ensure_utc, new_run_dir
from tidewater.sinks.lake import write_partitions, write_version
from tidewater.sources.tables import FEED_RECORDS, read_spread

KEEP = ["ingest_date", "page", "pos"]

SILVER_COLUMNS = KEEP + SILVER_VALUES
PROFILED = IDENTITY + MEASURES + ["last_updated", "timestamp"] + CALENDAR


def feed(spark: SparkSession, root: str) -> DataFrame:
    """The landed feed, spread over the cores for parsing."""
    ensure_utc(spark)
    return read_spread(spark, root, FEED_RECORDS)


def typed_feed(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows typed, before the fill and the final filter."""
    return clean.type_records(feed(spark, root), KEEP)


def silver_table(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Silver rows of the whole feed: typed, filled, complete, stamped with ``run_ts``."""
    silver, _ = clean.silver_rows(feed(spark, root), run_ts, KEEP)
    return silver.select(*SILVER_COLUMNS)


def cast_strings(spark: SparkSession, root: str) -> DataFrame:
    return clean.cast_strings(feed(spark, root)).select(*KEEP, *IDENTITY)


def coerce_numerics(spark: SparkSession, root: str) -> DataFrame:
    return clean.coerce_numerics(feed(spark, root)).select(*KEEP, *MEASURES)


def coerce_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return feed(spark, root).select(
        *KEEP, F.col("last_updated").alias("raw"), parse_event_time("last_updated").alias("last_updated")
    )


def stamp_audit_columns(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    stamped = clean.stamp_collection_time(typed_feed(spark, root), run_ts)
    return stamped.select(*KEEP, "timestamp", "collection_date")


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    typed = typed_feed(spark, root)
    return typed.where(F.col("timestamp").isNotNull()).select(*KEEP, "timestamp", *CALENDAR)


def normalize_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw identity triple beside its normalised form."""
    raw = feed(spark, root).select(*IDENTITY).distinct()
    return raw.select(
        *[F.col(c).alias(f"raw_{c}") for c in IDENTITY],
        normalize_identity("id").alias("id"),
        normalize_identity("symbol").alias("symbol"),
        normalize_identity("name", lower=False).alias("name"),
    )


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    raw = feed(spark, root)
    typed = raw.select(*KEEP, "id", F.col("max_supply").alias("raw"), parse_number("max_supply").alias("max_supply"))
    fill = clean.median_value(typed, "max_supply")
    return clean.impute(typed, "max_supply", fill)


def _fill(spark: SparkSession, root: str) -> tuple[DataFrame, float | None]:
    typed = typed_feed(spark, root)
    return typed, clean.median_value(typed, "max_supply")


def drop_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    typed, fill = _fill(spark, root)
    filled = clean.impute(typed, "max_supply", fill)
    complete = clean.complete_rows(clean.SILVER_REQUIRED)
    return filled.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(complete).alias("rows_after")).select(
        "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_dropped"), "rows_after"
    )


def profile_time_range(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile_time_range(typed_feed(spark, root), "last_updated")


def profile_nulls(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile_nulls(typed_feed(spark, root), PROFILED)


def profile_skewness(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile_skewness(typed_feed(spark, root), "max_supply")


def exact_median(spark: SparkSession, root: str, values_per_bucket: int = 200_000) -> DataFrame:
    return clean.exact_median(typed_feed(spark, root), "max_supply", values_per_bucket)


def approx_median_max_supply(spark: SparkSession, root: str) -> DataFrame:
    return clean.approx_median(typed_feed(spark, root), "max_supply")


def cleaning_row_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day: rows in, dropped for a bad time, dropped for other gaps, kept."""
    typed, fill = _fill(spark, root)
    filled = clean.impute(typed, "max_supply", fill)
    complete = clean.complete_rows(clean.SILVER_REQUIRED)
    bad_time = F.col("timestamp").isNull()
    return filled.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(bad_time).alias("bad_time"),
        F.count_if(~bad_time & ~complete).alias("other_dropped"),
        F.count_if(complete).alias("rows_kept"),
    )


def profile_calendar_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.profile_calendar_counts(silver_table(spark, root))


def sorted_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    return profile.sorted_distinct_values(silver_table(spark, root))


def collection_slots(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (date, hour, minute) slots ranked by time of day, then date."""
    # At most one row per minute of the calendar span: small, and read three times.
    slots = silver_table(spark, root).select("date", "hour", "minute").distinct().persist()
    order = [F.col("hour").asc(), F.col("minute").asc(), F.col("date").asc()]
    lead = (F.col("hour") * 60 + F.col("minute")).cast("double")
    ranked, _ = dense_keys(slots, order, lead, "position")
    return ranked.select("date", "hour", "minute", "position")


def silver_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One row combining time range, NULL cells, skewness, median fill and row audit."""
    typed, fill = _fill(spark, root)
    filled = clean.impute(typed.withColumn("_raw_max_supply", F.col("max_supply")), "max_supply", fill)
    complete = clean.complete_rows(clean.SILVER_REQUIRED)
    contract_nulls = [c if c != "max_supply" else "_raw_max_supply" for c in CONTRACT_FIELDS]
    report = filled.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(complete).alias("rows_kept"),
        profile.null_cells(contract_nulls).alias("null_cells"),
        F.min("last_updated").alias("min_time"),
        F.max("last_updated").alias("max_time"),
        profile.sample_skewness("_raw_max_supply").alias("skewness"),
        F.count_distinct(F.when(complete, F.col("date"))).alias("dates"),
    )
    return report.select(
        "rows_in",
        "rows_kept",
        "null_cells",
        "min_time",
        "max_time",
        "skewness",
        profile.recommendation(F.col("skewness")).alias("recommendation"),
        F.lit(fill).cast("double").alias("fill"),
        "dates",
    )


def approx_distinct_event_times(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day and overall (ingest_date NULL): exact rows, approximate distinct."""
    times = typed_feed(spark, root).where(F.col("last_updated").isNotNull())
    return times.rollup("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"), profile.approx_distinct("last_updated").alias("distinct_approx")
    )


def approx_volume_quantiles_per_coin(spark: SparkSession, root: str) -> DataFrame:
    rows = feed(spark, root).select(normalize_identity("id").alias("id"), parse_number("total_volume").alias("v"))
    rows = rows.where(F.col("id").isNotNull() & (F.col("id") != "") & F.col("v").isNotNull())
    q = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n"), profile.approx_quantiles("v", [0.5, 0.9, 0.99]).alias("q"))
    return q.select("id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def coin_name_changes(spark: SparkSession, root: str) -> DataFrame:
    """Coins seen under two or more names, with when and how often each name was used."""
    rows = feed(spark, root).select(
        normalize_identity("id").alias("id"),
        normalize_identity("name", lower=False).alias("name"),
        parse_event_time("last_updated").alias("t"),
    )
    rows = rows.where(
        F.col("id").isNotNull() & (F.col("id") != "") & F.col("name").isNotNull() & (F.col("name") != "") & F.col("t").isNotNull()
    )
    names = rows.groupBy("id", "name").agg(
        F.min("t").alias("first_seen"), F.max("t").alias("last_seen"), F.count(F.lit(1)).alias("rows")
    )
    counted = names.withColumn("_names", F.count(F.lit(1)).over(Window.partitionBy("id")))
    return counted.where(F.col("_names") >= 2).drop("_names")


def ingest_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day: how far landing time trails event time, in seconds."""
    rows = feed(spark, root).select(
        "ingest_date",
        parse_event_time("ingestion_time").alias("landed"),
        parse_event_time("last_updated").alias("event"),
    )
    rows = rows.where(F.col("landed").isNotNull() & F.col("event").isNotNull())
    lag = (F.unix_micros("landed") - F.unix_micros("event")) / F.lit(1_000_000.0)
    rows = rows.withColumn("lag", lag)
    return rows.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag") > 86_400).alias("late_rows"),
        F.max("lag").cast("bigint").alias("max_lag_seconds"),
        F.min("lag").cast("bigint").alias("min_lag_seconds"),
    )


def surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Coins numbered 1..N by first appearance (ingest_date, page, pos), ties by id."""
    rows = feed(spark, root).select(normalize_identity("id").alias("id"), *KEEP)
    rows = rows.where(F.col("id").isNotNull() & (F.col("id") != ""))
    # One row per coin, read three times by the numbering.
    firsts = rows.groupBy("id").agg(F.min(F.struct(*KEEP)).alias("_first")).persist()
    firsts = firsts.select(
        "id",
        F.col("_first.ingest_date").alias("first_ingest_date"),
        F.col("_first.page").alias("first_page"),
        F.col("_first.pos").alias("first_pos"),
    )
    order = [F.col("first_ingest_date"), F.col("first_page"), F.col("first_pos"), F.col("id")]
    lead = lead_day_page_pos(F.col("first_ingest_date"), F.col("first_page"), F.col("first_pos"))
    keyed, _ = dense_keys(firsts, order, lead, "coin_key")
    return keyed


def daily_version_replay(spark: SparkSession, root: str, values_per_bucket: int = 200_000) -> DataFrame:
    """For each landing day d, the Silver version over every row landed by d."""
    return daily_versions(typed_feed(spark, root), values_per_bucket)


def daily_versions(typed: DataFrame, values_per_bucket: int = 200_000) -> DataFrame:
    """``run_date, rows_in, rows_kept, max_supply_fill`` per landing day of typed feed rows.

    Counts are running sums over a per-day table (one row per day). The fill of day d
    is the exact median of all ``max_supply`` values landed by d. The values are cut
    into ordered buckets; running counts per bucket and calendar day tell which bucket
    holds a day's median, and only that bucket's values are ranked for the day.
    """
    others = clean.complete_rows([c for c in clean.SILVER_REQUIRED if c != "max_supply"])
    # One row per landing day, read three times: small, so kept in memory.
    per_day = typed.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(others).alias("complete_others"),
        F.count_if(others & F.col("max_supply").isNotNull()).alias("complete_all"),
    ).persist()
    upto = Window.orderBy("ingest_date").rowsBetween(Window.unboundedPreceding, 0)
    running = per_day.select(
        F.col("ingest_date").alias("run_date"),
        F.sum("rows").over(upto).alias("rows_in"),
        F.sum("complete_others").over(upto).alias("_complete_others"),
        F.sum("complete_all").over(upto).alias("_complete_all"),
    )
    counts = typed.where(F.col("max_supply").isNotNull()).groupBy("ingest_date", "max_supply").agg(
        F.count(F.lit(1)).alias("n")
    )
    [(_, bounds)] = key_plans([(counts, F.col("max_supply"))], values_per_bucket)
    bucketed = into_buckets(counts, F.col("max_supply"), bounds, "_b")
    landed = bucketed.groupBy("_b", F.col("ingest_date").alias("run_date")).agg(F.sum("n").alias("_landed"))
    last_day = F.lit(per_day.agg(F.max("ingest_date")).first()[0]).cast("date")
    days = landed.groupBy("_b").agg(F.explode(F.sequence(F.min("run_date"), last_day)).alias("run_date"))
    by_bucket = Window.partitionBy("_b").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    sizes = days.join(landed, ["_b", "run_date"], "left").select("run_date", "_b", F.sum("_landed").over(by_bucket).alias("_rows"))
    lower, upper = (clean.covers(F.col("_offset"), F.col("_rows"), rank) for rank in clean.middle_ranks())
    middle = clean.bucket_offsets(sizes, ["run_date"]).where(lower | upper)
    values = middle.join(bucketed, "_b").where(F.col("ingest_date") <= F.col("run_date"))
    values = values.groupBy("run_date", "_b", "_offset", "_n", "max_supply").agg(F.sum("n").alias("_total"))
    fills = clean.middle_values(values, ["run_date"], "max_supply", "_total").select(
        "run_date", F.col("median").alias("max_supply_fill")
    )
    joined = running.join(fills, "run_date", "left")
    return joined.select(
        "run_date",
        "rows_in",
        F.when(F.col("max_supply_fill").isNotNull(), F.col("_complete_others"))
        .otherwise(F.col("_complete_all"))
        .alias("rows_kept"),
        "max_supply_fill",
    )


def sink_silver_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Write Silver for 2025-07-01, then 2025-07-02 twice; read back rows per version."""
    out = new_run_dir(spark, "silver")
    base, _ = clean.silver_rows(feed(spark, root), DEFAULT_RUN_TS, KEEP)
    base = base.drop("collection_date").persist()
    runs = [
        datetime(2025, 7, 1, 0, 10, tzinfo=timezone.utc),
        datetime(2025, 7, 2, 0, 10, tzinfo=timezone.utc),
        datetime(2025, 7, 2, 0, 10, tzinfo=timezone.utc),
    ]
    for run_ts in runs:
        write_silver(clean.stamp_collection_time(base, run_ts).select(*SILVER_COLUMNS), out, run_ts)
    base.unpersist()
    back = spark.read.parquet(out)
    return back.groupBy("run_date").agg(F.count(F.lit(1)).alias("rows"))


def write_silver(silver: DataFrame, path: str, run_ts: datetime) -> None:
    """Store a Silver result as the partition of its run day, replacing only that day."""
    write_version(silver, path, run_date_of(run_ts))
    log.info("silver version %s written to %s", run_date_of(run_ts), path)


def dim_crypto_history(spark: SparkSession, root: str) -> DataFrame:
    """Each coin's names and symbols with the period in which they held, by event time.

    Of a coin's rows with one event time the latest landed counts, then the least identity.
    """
    rows = star.normalize_keys(feed(spark, root)).select(*IDENTITY, parse_event_time("last_updated").alias("last_updated"), *KEEP)
    rows = rows.where(" and ".join(f"{c} <> ''" for c in IDENTITY)).where("last_updated is not null")
    latest_first = [-F.unix_date("ingest_date"), -F.col("page").cast("bigint"), -F.col("pos").cast("bigint")]
    counted = rows.groupBy("id", "last_updated").agg(F.min(F.struct(*latest_first, "symbol", "name")).alias("_row"))
    return star.coin_periods(counted.select("id", "last_updated", "_row.symbol", "_row.name"))


def quarantine_rejects(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS, lake: str | None = None) -> DataFrame:
    """Clean the feed and keep what the cleaning drops, as received, with the missing fields.

    Writes the surviving rows as the run's Silver version under ``lake`` (a fresh folder
    of the shared root when not given) and the rejected ones beside it.
    """
    lake = lake or new_run_dir(spark, "cleaned-feed")
    received = feed(spark, root)
    typed = clean.type_records(received.withColumn("_received", F.struct(*received.columns)), [*KEEP, "_received"])
    fill = clean.median_value(typed, "max_supply")
    write_silver(clean.finish_silver(typed.drop("_received"), fill, run_ts).select(*SILVER_COLUMNS), f"{lake}/silver", run_ts)
    reasons = clean.missing_fields([*IDENTITY, *MEASURES, "last_updated"])
    rejected = clean.impute(typed, "max_supply", fill).select("_received.*", reasons.alias("reasons")).where("reasons <> ''")
    write_version(rejected, f"{lake}/quarantine", run_date_of(run_ts))
    return spark.read.parquet(f"{lake}/quarantine").where(F.col("run_date") == F.lit(run_date_of(run_ts))).drop("run_date")


def store_summaries(received: DataFrame, path: str, days: list[date] | None = None) -> None:
    """Summarise raw records per day of their event time; with ``days``, only those are renewed.

    Records without an id or a time are ignored.
    """
    rows = received.select(
        normalize_identity("id").alias("id"), parse_event_time("last_updated").alias("last_updated"), parse_measure("total_volume").alias("total_volume")
    ).where("id <> '' AND last_updated IS NOT NULL")
    if days is not None:
        rows = rows.where(F.to_date("last_updated").isin(days))
    write_partitions(summaries.daily_summaries(rows).repartition("date"), path, "date")


def rolling_market_activity(spark: SparkSession, root: str, days: int = 30, lake: str | None = None) -> DataFrame:
    """Snapshots, coins and volume quantiles of the ``days`` days up to each date, from stored daily summaries."""
    path = f"{lake or new_run_dir(spark, 'market-activity')}/daily"
    store_summaries(feed(spark, root), path)
    return summaries.trailing_activity(spark.read.parquet(path), days)
