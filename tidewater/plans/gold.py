"""Jobs that model Silver into the Gold star and audit that modelling.

Input is the cumulative Silver history: every version repeats earlier snapshots with
a new ``collection_date``. The default rules keep one row per normalised coin and
event time; the compat jobs measure what the older all-column deduplication and
untrimmed-name lookup produced.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.text import normalize_identity
from tidewater.operators import star
from tidewater.operators.clean import require_non_empty
from tidewater.plans.common import DEFAULT_RUN_TS, log, run_date_of
from tidewater.schema import DIM_CRYPTO_COLUMNS, DIM_DATE_COLUMNS, FACT_COLUMNS, IDENTITY, MEASURES
from tidewater.session import ensure_utc, new_run_dir
from tidewater.sinks.lake import write_gold
from tidewater.sources.tables import SILVER_HISTORY


def silver_history(spark: SparkSession, root: str) -> DataFrame:
    """Every Silver version as one table; columns missing from a version read as NULL."""
    ensure_utc(spark)
    return spark.read.option("mergeSchema", "true").parquet(f"{root.rstrip('/')}/{SILVER_HISTORY}.parquet")


def union_silver_versions(spark: SparkSession, root: str) -> DataFrame:
    """All versions combined by name: the ``mergeSchema`` read reconciles versions
    written before ``seq`` existed, whose rows carry NULL there."""
    return silver_history(spark, root).select("run_date", "id", "timestamp", "collection_date", "seq")


def src_silver_history(spark: SparkSession, root: str) -> DataFrame:
    return silver_history(spark, root).groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("seq").isNull()).alias("null_seq_rows"),
        F.min("collection_date").alias("min_collection_date"),
        F.max("collection_date").alias("max_collection_date"),
    )


def iso_week(spark: SparkSession, root: str) -> DataFrame:
    dates = silver_history(spark, root).select("date").distinct()
    return dates.select("date", F.year("date").alias("year"), F.weekofyear("date").alias("week"))


def drop_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per version: rows in, rows lacking id, symbol, name or timestamp (None is NULL), rows out."""
    history = star.none_as_null(silver_history(spark, root))
    keys_present = F.col("id").isNotNull() & F.col("symbol").isNotNull() & F.col("name").isNotNull() & F.col("timestamp").isNotNull()
    counted = history.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if(keys_present).alias("rows_out")
    )
    return counted.select("run_date", "rows_in", (F.col("rows_in") - F.col("rows_out")).alias("rows_dropped"), "rows_out")


def dedupe_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per stored id: rows, and rows left after removing copies equal in every column
    but run_date and seq."""
    history = silver_history(spark, root)
    compared = [c for c in history.columns if c not in ("run_date", "seq")]
    rows_in = history.groupBy("id").agg(F.count(F.lit(1)).alias("rows_in"))
    rows_out = history.select(*compared).distinct().groupBy("id").agg(F.count(F.lit(1)).alias("rows_out"))
    return rows_in.join(rows_out, rows_in["id"].eqNullSafe(rows_out["id"])).select(rows_in["id"], "rows_in", "rows_out")


def dedupe_snapshots(spark: SparkSession, root: str) -> DataFrame:
    kept = star.dedupe_snapshots(silver_history(spark, root))
    return kept.select(*IDENTITY, "timestamp", "collection_date", "seq", *MEASURES)


def distinct_members(spark: SparkSession, root: str) -> DataFrame:
    kept = star.dedupe_snapshots(silver_history(spark, root))
    return star.coin_members(kept)


def _star(spark: SparkSession, root: str) -> dict[str, object]:
    return star.build_star_from_silver(silver_history(spark, root))


def dim_crypto(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root)["dim_crypto"]


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root)["dim_date"].select(*DIM_DATE_COLUMNS)


def fact_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return star.fact_rows(_star(spark, root)["keyed"])


def join_entity_key(spark: SparkSession, root: str) -> DataFrame:
    built = _star(spark, root)
    return built["kept"].join(built["dim_crypto"], IDENTITY, "left").select("id", "timestamp", "crypto_key")


def join_time_key(spark: SparkSession, root: str) -> DataFrame:
    built = _star(spark, root)
    times = built["dim_date"].select("timestamp", "date_key")
    return built["kept"].join(times, "timestamp", "left").select("id", "timestamp", "date_key")


def check_referential_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Compat lookups: rows counted, rows with no coin, rows with no time, orphans."""
    looked = star.compat_lookup(silver_history(spark, root))
    return looked.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("coin_found")).alias("missing_crypto_key"),
        F.count_if(~F.col("time_found")).alias("missing_date_key"),
        F.count_if(~F.col("coin_found") | ~F.col("time_found")).alias("orphans"),
    )


def drop_orphan_facts(spark: SparkSession, root: str) -> DataFrame:
    """Per normalised id that lost rows under the compat lookups: rows dropped and kept."""
    looked = star.compat_lookup(silver_history(spark, root))
    found = F.col("coin_found") & F.col("time_found")
    per_id = looked.groupBy(F.col("_id").alias("id")).agg(
        F.count_if(~found).alias("dropped"), F.count_if(found).alias("kept")
    )
    return per_id.where(F.col("dropped") > 0)


def gold_star_compat(spark: SparkSession, root: str) -> DataFrame:
    """Row counts the older modelling produced, orphans included."""
    looked = star.compat_lookup(silver_history(spark, root))
    counts = looked.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_distinct(
            normalize_identity("id"), normalize_identity("symbol"), normalize_identity("name", lower=False)
        ).alias("dim_crypto_rows"),
        F.count_distinct("timestamp").alias("dim_date_rows"),
        F.count_if(~F.col("coin_found") | ~F.col("time_found")).alias("orphan_rows"),
    )
    return counts.select(
        "silver_rows",
        "dim_crypto_rows",
        "dim_date_rows",
        "orphan_rows",
        (F.col("silver_rows") - F.col("orphan_rows")).alias("fact_rows"),
    )


def publish_star(spark: SparkSession, built: dict[str, object], out: str, run_date: date) -> DataFrame:
    """Write dim_crypto, dim_date and then the fact as version ``run_date`` and return
    the star read back from the written tables."""
    write_gold(
        out,
        run_date,
        built["dim_crypto"].select(*DIM_CRYPTO_COLUMNS),
        built["dim_date"].select(*DIM_DATE_COLUMNS),
        star.fact_rows(built["keyed"]).select(*FACT_COLUMNS),
    )
    metrics = built["observation"].get
    log.info(
        "gold %s: %s fact rows missed a coin key, %s missed a time key; dropped",
        run_date,
        metrics.get("missing_crypto_key"),
        metrics.get("missing_date_key"),
    )
    star.release(built)
    return read_star(spark, out, run_date)


def read_star(spark: SparkSession, out: str, run_date: date) -> DataFrame:
    """Modelled rows of one written version: identity, timestamp, both keys, measures."""
    from tidewater.operators.analytics import star as star_view

    coins = spark.read.parquet(f"{out}/dim_crypto")
    times = spark.read.parquet(f"{out}/dim_date")
    facts = spark.read.parquet(f"{out}/fact")
    joined = star_view(coins, times, facts, run_date)
    return joined.select(*IDENTITY, "timestamp", "crypto_key", "date_key", *MEASURES)


def gold_star_schema(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Build and write the Gold star from all Silver versions; return its rows."""
    history = silver_history(spark, root)
    require_non_empty(history, "gold")
    built = star.build_star_from_silver(history)
    return publish_star(spark, built, new_run_dir(spark, "gold"), run_date_of(run_ts))


def sink_gold_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the star as version 2025-07-05 twice; read back rows per table."""
    history = silver_history(spark, root)
    require_non_empty(history, "gold")
    out = new_run_dir(spark, "gold")
    version = date(2025, 7, 5)
    for _ in range(2):
        built = star.build_star_from_silver(history)
        publish_star(spark, built, out, version)
    parts = [
        spark.read.parquet(f"{out}/{name}").groupBy("run_date").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "run_date", "rows"
        )
        for name in ("dim_crypto", "dim_date", "fact")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def version_repeat_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per version: rows, distinct snapshots, those new in it, those seen before."""
    history = silver_history(spark, root)
    snaps = history.select("run_date", normalize_identity("id").alias("sid"), "timestamp")
    rows = snaps.groupBy("run_date").agg(F.count(F.lit(1)).alias("rows"))
    distinct = snaps.distinct()
    first = distinct.withColumn("_first", F.min("run_date").over(Window.partitionBy("sid", "timestamp")))
    per_version = first.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("snapshots"), F.count_if(F.col("run_date") == F.col("_first")).alias("new_snapshots")
    )
    return rows.join(per_version, "run_date", "left").select(
        "run_date",
        "rows",
        F.coalesce("snapshots", F.lit(0)).alias("snapshots"),
        F.coalesce("new_snapshots", F.lit(0)).alias("new_snapshots"),
        (F.coalesce("snapshots", F.lit(0)) - F.coalesce("new_snapshots", F.lit(0))).alias("repeated"),
    )
