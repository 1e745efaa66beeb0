"""Reading the lake's tables: one Parquet dataset per table under a root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_RECORDS = "feed_records"
BRONZE_DOCS = "bronze_docs"
API_RESPONSES = "api_responses"
SILVER_HISTORY = "silver_history"
SILVER_ARCHIVE = "silver_archive"
GOLD_COINS = "gold_coin_versions"
GOLD_TIMES = "gold_time_versions"
GOLD_FACTS = "gold_fact_versions"

ALL_TABLES = [FEED_RECORDS, BRONZE_DOCS, API_RESPONSES, SILVER_HISTORY, GOLD_COINS, GOLD_TIMES, GOLD_FACTS]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table with its stored schema; nothing is inferred from the data."""
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a table scan over every core when it yields fewer tasks than cores.

    Typing and JSON decoding are CPU-bound; a table stored as one file with one row
    group would otherwise be parsed by a single task. Large tables already scan in
    many splits and pass through unchanged, so no shuffle is added at scale. Apply it
    to a plain scan: counting the partitions of a plan that already shuffles would
    run that shuffle.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_spread(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``read_table`` for inputs that are parsed row by row (text feeds, JSON bodies)."""
    return spread(read_table(spark, root, name))


def read_gold(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, root, GOLD_COINS),
        read_table(spark, root, GOLD_TIMES),
        read_table(spark, root, GOLD_FACTS),
    )
