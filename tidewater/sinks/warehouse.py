"""Publishing Gold to warehouse tables by full refresh.

Tables live in the session catalog (``CREATE TABLE IF NOT EXISTS ... USING parquet``)
or, through ``write_jdbc``, in an external database. Loads match columns by name,
never by position, and load the dimensions before the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.schema import WAREHOUSE_TABLES

COLUMN_TYPES = {
    "CRYPTO_KEY": "BIGINT",
    "DATE_KEY": "BIGINT",
    "ID": "STRING",
    "SYMBOL": "STRING",
    "NAME": "STRING",
    "DATE": "DATE",
    "YEAR": "INT",
    "MONTH": "INT",
    "DAY": "INT",
    "HOUR": "INT",
    "MINUTE": "INT",
    "WEEK": "INT",
    "QUARTER": "INT",
    "MARKET_CAP_RANK": "BIGINT",
}

LOAD_ORDER = ["DIM_CRYPTO", "DIM_DATE", "FACT_CRYPTO_SNAPSHOT"]


class LoadMismatchError(RuntimeError):
    """A loaded table's row count differs from its source."""


def ddl(database: str, table: str) -> str:
    cols = ", ".join(f"{c} {COLUMN_TYPES.get(c, 'DOUBLE')}" for c in WAREHOUSE_TABLES[table])
    return f"CREATE TABLE IF NOT EXISTS {database}.{table} ({cols}) USING parquet"


def create_tables(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database and the three tables when absent."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    for table in LOAD_ORDER:
        spark.sql(ddl(database, table))


def conform(df: DataFrame, table: str) -> DataFrame:
    """Upper-case column names and keep the table's columns, in its order, by name."""
    upper = df.toDF(*[c.upper() for c in df.columns])
    return upper.select(*[F.col(c).cast(COLUMN_TYPES.get(c, "DOUBLE")).alias(c) for c in WAREHOUSE_TABLES[table]])


def full_refresh(spark: SparkSession, database: str, tables: dict[str, DataFrame]) -> None:
    """Replace each table's content, dimensions first; a failed load raises."""
    for table in LOAD_ORDER:
        if table in tables:
            conform(tables[table], table).write.insertInto(f"{database}.{table}", overwrite=True)


def loaded_counts(spark: SparkSession, database: str) -> DataFrame:
    parts = [
        spark.table(f"{database}.{t}").agg(F.count(F.lit(1)).alias("loaded_rows")).select(
            F.lit(t).alias("table_name"), "loaded_rows"
        )
        for t in LOAD_ORDER
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def write_jdbc(df: DataFrame, table: str, url: str, properties: dict[str, str]) -> None:
    """Full refresh of an external table over JDBC: truncate keeps its DDL, then load."""
    conform(df, table).write.option("truncate", "true").jdbc(url, table, mode="overwrite", properties=properties)
