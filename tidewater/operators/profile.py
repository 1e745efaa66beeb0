"""Data-quality profiles of a cleaning run, each a single aggregate pass.

Statistics are global; several are folded into one ``agg`` so a profile reads its
input once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# |skewness| above this recommends the median for filling gaps, otherwise the mean.
SKEW_THRESHOLD = 1.0


def sample_skewness(column: str) -> Column:
    """Bias-corrected sample skewness sqrt(n(n-1))/(n-2) * m3/m2^1.5 of non-NULL values.

    NULL when fewer than 3 values; 0 when all values are equal.
    """
    n = F.count(column).cast("double")  # n * (n - 1) exceeds BIGINT from 3 billion values on
    g1 = F.skewness(column)
    adjusted = g1 * F.sqrt(n * (n - 1)) / (n - 2)
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(F.min(column) == F.max(column), F.lit(0.0))
        .otherwise(adjusted)
    )


def recommendation(skew: Column) -> Column:
    """``median`` when |skewness| exceeds the threshold, else ``mean`` (also for NULL)."""
    return F.when(F.abs(skew) > F.lit(SKEW_THRESHOLD), F.lit("median")).otherwise(F.lit("mean"))


def profile_skewness(df: DataFrame, column: str) -> DataFrame:
    return df.agg(F.count(column).alias("n"), sample_skewness(column).alias("skewness")).select(
        "n", "skewness", recommendation(F.col("skewness")).alias("recommendation")
    )


def profile_time_range(df: DataFrame, column: str) -> DataFrame:
    """Earliest, latest and distinct count of parsed times, and rows left unparsed."""
    return df.agg(
        F.min(column).alias("min_time"),
        F.max(column).alias("max_time"),
        F.count_distinct(column).alias("distinct_times"),
        F.count_if(F.col(column).isNull()).alias("unparsed"),
    )


def profile_nulls(df: DataFrame, columns: list[str]) -> DataFrame:
    """NULL count per column, one aggregate, reporting only columns with some."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.unpivot([], columns, "column_name", "nulls")
    return stacked.where(F.col("nulls") > 0)


def null_cells(columns: list[str]) -> Column:
    """Aggregate: NULL cells across ``columns``."""
    total = F.lit(0).cast("bigint")
    for c in columns:
        total = total + F.count_if(F.col(c).isNull())
    return total


def profile_calendar_counts(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count_distinct("date").alias("dates"),
        F.count_distinct("hour").cast("int").alias("hours"),
        F.count_distinct("minute").cast("int").alias("minutes"),
    )


def sorted_distinct_values(df: DataFrame) -> DataFrame:
    """Distinct dates, hours and minutes with their ascending rank per kind.

    The rank window is partitioned by kind over distinct values only, a table bounded
    by the calendar span rather than by the row count.
    """
    kinds = df.select(
        F.explode(
            F.array(
                F.struct(F.lit("date").alias("kind"), F.date_format("date", "yyyy-MM-dd").alias("value"), F.unix_date("date").cast("bigint").alias("ord")),
                F.struct(F.lit("hour").alias("kind"), F.col("hour").cast("string").alias("value"), F.col("hour").cast("bigint").alias("ord")),
                F.struct(F.lit("minute").alias("kind"), F.col("minute").cast("string").alias("value"), F.col("minute").cast("bigint").alias("ord")),
            )
        ).alias("v")
    ).select("v.*")
    distinct = kinds.distinct()
    w = Window.partitionBy("kind").orderBy("ord")
    return distinct.select("kind", "value", F.row_number().over(w).cast("int").alias("position"))


def approx_distinct(column: str, rsd: float = 0.005) -> Column:
    """HyperLogLog++ distinct count; at ``rsd`` 0.005 an error of 3% is six standard deviations."""
    return F.approx_count_distinct(column, rsd)


def approx_quantiles(column: str, quantiles: list[float], accuracy: int = 10_000) -> Column:
    """Approximate quantiles, each an actual value within ``1/accuracy`` of its rank."""
    return F.percentile_approx(column, quantiles, accuracy)
