"""Publishing the newest complete Gold version to the warehouse, and validating it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.clean import require_non_empty
from tidewater.operators.keys import lead_string_prefix
from tidewater.operators.versions import at_version, common_versions, latest_complete_version
from tidewater.plans.bronze import BRONZE_KEEP, write_bronze_silver
from tidewater.plans.common import DEFAULT_RUN_TS, log, run_date_of
from tidewater.plans.dashboards import conform_time_dimension, published
from tidewater.plans.feed import build_star_from_landed_silver
from tidewater.plans.gold import publish_star
from tidewater.plans.ingest import land_recorded_runs
from tidewater.schema import CALENDAR, IDENTITY, MEASURES
from tidewater.session import ensure_utc, new_run_dir, shared_root
from tidewater.sinks import warehouse
from tidewater.sinks.bronze import stored_documents
from tidewater.sinks.changes import COUNTS, ChangedWarehouse
from tidewater.sources.tables import read_gold

DATABASE = "tidewater_warehouse"


def _location(spark: SparkSession) -> str:
    return f"{shared_root(spark).rstrip('/')}/warehouse-{spark.sparkContext.applicationId}"


def load_tables(
    spark: SparkSession, coins: DataFrame, dates: DataFrame, facts: DataFrame, database: str = DATABASE, times: int = 1
) -> tuple[DataFrame, object]:
    """Create the warehouse tables when absent and full-refresh them ``times`` times
    from the newest complete version of the given Gold tables.

    Returns the source row counts per table and the version loaded.
    """
    version = latest_complete_version(coins, dates, facts)
    sources = {
        "DIM_CRYPTO": at_version(coins, version),
        "DIM_DATE": conform_time_dimension(at_version(dates, version)),
        "FACT_CRYPTO_SNAPSHOT": at_version(facts, version),
    }
    warehouse.create_tables(spark, database, _location(spark))
    for _ in range(times):
        warehouse.full_refresh(spark, database, sources)
    counts = [
        df.agg(F.count(F.lit(1)).alias("source_rows")).select(F.lit(t).alias("table_name"), "source_rows")
        for t, df in sources.items()
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2]), version


def load_latest(spark: SparkSession, root: str, database: str = DATABASE, times: int = 1) -> tuple[DataFrame, object]:
    coins, dates, facts, _ = published(spark, root)
    return load_tables(spark, coins, dates, facts, database, times)


def publish_tables(spark: SparkSession, coins: DataFrame, dates: DataFrame, facts: DataFrame) -> DataFrame:
    """Full refresh from the given Gold tables, then validate counts."""
    sources, _ = load_tables(spark, coins, dates, facts)
    return validation(spark, sources)


def validation(spark: SparkSession, source_counts: DataFrame, database: str = DATABASE) -> DataFrame:
    """Source and loaded counts per table; raises after logging when any differ.

    The check needs the three counts on the driver anyway, so the result is built
    from them rather than counting the tables a second time.
    """
    table = source_counts.join(warehouse.loaded_counts(spark, database), "table_name")
    table = table.withColumn("matches", F.col("source_rows") == F.col("loaded_rows"))
    rows = table.select("table_name", "source_rows", "loaded_rows", "matches").collect()
    for r in rows:
        log.info("%s: source %s, loaded %s", r["table_name"], r["source_rows"], r["loaded_rows"])
    if not all(r["matches"] for r in rows):
        raise warehouse.LoadMismatchError("loaded row counts differ from the Gold source")
    return spark.createDataFrame(
        [tuple(r) for r in rows], "table_name STRING, source_rows BIGINT, loaded_rows BIGINT, matches BOOLEAN"
    )


def loaded_dates(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """Distinct dates of the loaded time dimension, ascending, with their position.

    Distinct dates are bounded by the calendar span, so one ranking task suffices.
    """
    dates = spark.table(f"{database}.DIM_DATE").select("DATE").distinct()
    return dates.select("DATE", F.row_number().over(Window.orderBy("DATE")).cast("int").alias("position"))


def publish_warehouse(spark: SparkSession, root: str) -> DataFrame:
    sources, version = load_latest(spark, root)
    table = validation(spark, sources)
    log.info("loaded dates: %s", [r["DATE"] for r in loaded_dates(spark).orderBy("position").collect()])
    return table.select("table_name", F.lit(version).alias("run_date"), "source_rows", "loaded_rows")


def sink_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    sources, _ = load_latest(spark, root, times=2)
    return validation(spark, sources).select("table_name", F.col("loaded_rows").alias("rows"))


def validate_load_counts(spark: SparkSession, root: str) -> DataFrame:
    sources, _ = load_latest(spark, root)
    return validation(spark, sources).select("table_name", "source_rows", "loaded_rows", "matches")


def validate_loaded_dates(spark: SparkSession, root: str) -> DataFrame:
    load_latest(spark, root)
    return loaded_dates(spark)


def load_warehouse_changes(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Bring a warehouse from each complete Gold version to the next, writing only what changes.

    The warehouse lies under ``path`` (a fresh folder of the shared root when not given);
    a later run loads only newer versions. Returns what every load kept, added and removed.
    """
    ensure_utc(spark)
    gold = read_gold(spark, root)
    target = ChangedWarehouse(spark, path or new_run_dir(spark, "changed-warehouse"))
    for version in sorted(r[0] for r in common_versions(*gold).collect()):
        target.load(*gold, version)
    return target.loads().select("run_date", *COUNTS)


def warehouse_rows(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """The warehouse's fact rows with what both dimensions say of them."""
    coins, dates, facts = (spark.table(f"{database}.{table}") for table in ("DIM_CRYPTO", "DIM_DATE", "FACT_CRYPTO_SNAPSHOT"))
    joined = facts.join(coins, "CRYPTO_KEY").join(dates, "DATE_KEY")
    wanted = ["crypto_key", "date_key", *IDENTITY, *(c for c in CALENDAR if c in ("date", "hour", "minute")), *MEASURES]
    return joined.select(*[F.col(c.upper()).alias(c) for c in wanted])


def market_api_to_warehouse(
    spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS, lake: str | None = None
) -> DataFrame:
    """The daily job from end to end: recorded API runs to Bronze, Silver, Gold and the warehouse.

    Every layer is written before the next reads it, under ``lake`` (a fresh folder of the
    shared root when not given). Failed runs are reported and add nothing. Where no run
    landed, the job stops before it overwrites anything.
    """
    lake = lake or new_run_dir(spark, "daily-job")
    require_non_empty(land_recorded_runs(spark, root, f"{lake}/bronze"), "daily job")
    silver = write_bronze_silver(spark, stored_documents(spark, f"{lake}/bronze"), f"{lake}/silver", run_ts)
    built = build_star_from_landed_silver(silver, BRONZE_KEEP, lambda members: lead_string_prefix(members, "first_seq.path"))
    publish_star(spark, built, f"{lake}/gold", run_date_of(run_ts))
    publish_tables(spark, *(spark.read.parquet(f"{lake}/gold/{name}") for name in ("dim_crypto", "dim_date", "fact")))
    return warehouse_rows(spark)
