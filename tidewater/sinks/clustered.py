"""A fact table whose files each cover few coins and few days.

Rows lie along a Hilbert curve over coin and day, so that both questions about one coin
and questions about one period read a small share of the files. A small table beside the
rows says which coins and days each file covers.
"""

from __future__ import annotations

import math
from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.keys import into_buckets

# Bits of a place along each axis of the curve: 256 cells of coins by 256 of days.
AXIS_BITS = 8
# With fewer files there is little to leave unread.
LEAST_FILES = 64


def on_curve(first: Column, second: Column, bits: int = AXIS_BITS) -> Column:
    """The place of a cell on a Hilbert curve, on which neighbours are neighbours in the plane too.

    From the largest squares to the smallest: a square's quarter gives two bits of the
    place, and the cell is turned as the curve turns in that quarter.
    """
    side = 1 << bits

    def into_quarter(cell: Column, half: Column) -> Column:
        x, y = cell["x"], cell["y"]
        right, upper = x.bitwiseAND(half) != 0, y.bitwiseAND(half) != 0
        quarter = F.when(right, F.when(upper, 2).otherwise(3)).otherwise(F.when(upper, 1).otherwise(0))
        turned = lambda same, other: F.when(upper, same).when(right, side - 1 - other).otherwise(other)
        return F.struct(turned(x, y).alias("x"), turned(y, x).alias("y"), (cell["place"] + half * half * quarter).alias("place"))

    start = F.struct(first.alias("x"), second.alias("y"), F.lit(0).alias("place"))
    return F.aggregate(F.array(*(F.lit(1 << i) for i in reversed(range(bits)))), start, into_quarter, lambda cell: cell["place"])


def write_clustered(rows: DataFrame, path: str, rows_per_file: int = 2_000_000) -> None:
    """Write ``rows`` (with ``crypto_key`` and ``date``) under ``path``, and what each file covers.

    Cells hold about equally many rows. A coin with more rows than a cell takes has one to
    itself, which is cut by day.
    """
    fractions = [i / (1 << AXIS_BITS) for i in range(1, 1 << AXIS_BITS)]
    axes = {"_coin": F.col("crypto_key").cast("double"), "_day": F.unix_date("date").cast("double")}
    found = rows.agg(F.count(F.lit(1)), *(F.percentile_approx(lead, fractions, 10_000) for lead in axes.values())).first()
    placed = rows
    for (name, lead), cuts in zip(axes.items(), found[1:]):
        placed = into_buckets(placed, lead, sorted(set(cuts or [])), name)
    curve = on_curve(F.col("_coin").cast("int"), F.col("_day").cast("int"))
    order = ["_curve", "crypto_key", "date"]
    files = max(LEAST_FILES, math.ceil(found[0] / rows_per_file))
    # What follows the order only splits a cell that is larger than a file.
    dealt = placed.withColumn("_curve", curve).repartitionByRange(files, *order, F.xxhash64(*rows.columns))
    dealt.sortWithinPartitions(*order).select(*rows.columns).write.parquet(f"{path}/rows")
    covered = rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/rows").groupBy(F.col("_metadata.file_name").alias("file"))
    covered.agg(
        F.count(F.lit(1)).alias("rows"),
        *(end(c).alias(f"{name}_{c}") for c in ("crypto_key", "date") for name, end in (("first", F.min), ("last", F.max))),
    ).write.parquet(f"{path}/files")


def files_covering(spark: SparkSession, path: str, coins: Collection[int] | None = None, start: date | None = None, end: date | None = None) -> DataFrame:
    """The files that may hold rows of any of ``coins`` on days from ``start`` to ``end``."""
    files = spark.read.parquet(f"{path}/files")
    if coins is not None:
        within = [F.lit(key).between(F.col("first_crypto_key"), F.col("last_crypto_key")) for key in coins]
        files = files.where(reduce(Column.__or__, within, F.lit(False)))
    if start is not None:
        files = files.where(F.col("last_date") >= F.lit(start))
    if end is not None:
        files = files.where(F.col("first_date") <= F.lit(end))
    return files


def read_clustered(spark: SparkSession, path: str, coins: Collection[int] | None = None, start: date | None = None, end: date | None = None) -> DataFrame:
    """The rows of ``coins`` from ``start`` to ``end``; opens only the files that may have some."""
    names = [r["file"] for r in files_covering(spark, path, coins, start, end).select("file").collect()]
    whole = spark.read.parquet(f"{path}/rows")
    rows = spark.read.schema(whole.schema).parquet(*(f"{path}/rows/{name}" for name in names)) if names else whole.limit(0)
    if coins is not None:
        rows = rows.where(F.col("crypto_key").isin(list(coins)))
    if start is not None:
        rows = rows.where(F.col("date") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("date") <= F.lit(end))
    return rows
