"""Intermediate results in the cluster's shared folder, and small tables from Python values."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewater.session import new_run_dir


def stored(rows: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``rows`` once as Parquet under the shared folder and read them from there.

    Later jobs then neither repeat the work nor depend on executors that are gone.
    """
    spark = rows.sparkSession
    path = f"{new_run_dir(spark, name)}/rows"
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of a few rows, handed over through Arrow.

    For rows in a plain list, executors start more Python workers, which then keep their memory for a while.
    """
    columns = {name: [row[i] for row in rows] for i, name in enumerate(StructType.fromDDL(schema).names)}
    return spark.createDataFrame(pa.table(columns), schema)
