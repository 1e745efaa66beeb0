"""Audits of the inputs every job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.clean import EmptyInputError
from tidewater.operators.records import document_records
from tidewater.session import ensure_utc
from tidewater.sources.tables import ALL_TABLES, BRONZE_DOCS, FEED_RECORDS, SILVER_HISTORY, read_table


def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Rows (repeats included) and top-level columns of every input table."""
    ensure_utc(spark)
    parts = []
    for name in ALL_TABLES:
        df = read_table(spark, root, name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stage_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Input size of each stage: feed rows, Bronze records, Silver history rows."""
    ensure_utc(spark)
    feed = read_table(spark, root, FEED_RECORDS).agg(F.count(F.lit(1)).alias("rows"))
    bronze = document_records(read_table(spark, root, BRONZE_DOCS)).agg(F.count(F.lit(1)).alias("rows"))
    silver = read_table(spark, root, SILVER_HISTORY).agg(F.count(F.lit(1)).alias("rows"))
    return (
        feed.select(F.lit("silver_from_feed").alias("stage"), "rows")
        .unionByName(bronze.select(F.lit("silver_from_bronze").alias("stage"), "rows"))
        .unionByName(silver.select(F.lit("gold_from_silver").alias("stage"), "rows"))
    )


def require_non_empty(spark: SparkSession, root: str) -> DataFrame:
    """Every stage's input size; raises naming the stages with nothing to process."""
    sizes = stage_inputs(spark, root)
    rows = sizes.collect()
    empty = [r["stage"] for r in rows if not r["rows"]]
    if empty:
        raise EmptyInputError(f"empty input for {', '.join(empty)}; nothing was written")
    return sizes
