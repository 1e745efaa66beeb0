"""Small daily summaries of market activity that can be combined for any dates.

A day keeps exact counts, an HLL sketch of its coins and a KLL sketch of its traded
volumes. Sketches of several days merge into that of the whole period, so its distinct
coins and quantiles need no raw rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Standard error of distinct counts about 0.8%, of a quantile's rank about 0.4%.
HLL_BITS = 14
KLL_SIZE = 800
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_summaries(rows: DataFrame) -> DataFrame:
    """One summary per UTC date of ``last_updated``, from ``id, last_updated, total_volume``."""
    return rows.groupBy(F.to_date("last_updated").alias("date")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count("total_volume").alias("volumes"),
        F.hll_sketch_agg("id", HLL_BITS).alias("coins"),
        F.kll_sketch_agg_double("total_volume", KLL_SIZE).alias("volume_ranks"),
    )


def _merged() -> list[Column]:
    return [
        F.sum("snapshots").alias("snapshots"), F.sum("volumes").alias("volumes"),
        F.hll_union_agg("coins").alias("coins"),
        # A day without volumes has nothing to add.
        F.kll_merge_agg_double(F.when(F.col("volumes") > 0, F.col("volume_ranks"))).alias("volume_ranks"),
    ]


def _figures(merged: DataFrame, *columns: str) -> DataFrame:
    value = lambda q: F.when(F.col("volumes") > 0, F.kll_sketch_get_quantile_double("volume_ranks", F.lit(q)))
    return merged.select(
        *columns, "snapshots", "volumes", F.hll_sketch_estimate("coins").alias("coins_approx"),
        *(value(q).alias(name) for name, q in QUANTILES.items()),
    )


def activity_between(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """One row with the figures of all dates from ``first`` to ``last``, or none where no date has a summary."""
    chosen = summaries.where(F.col("date").between(F.lit(first), F.lit(last)))
    return _figures(chosen.agg(*_merged()).where("snapshots IS NOT NULL"))


def trailing_activity(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Per date with a summary, the figures of the ``days`` calendar days that end with it."""
    dates = summaries.select("date")
    later = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    spread = summaries.select("*", later.alias("_later")).withColumn("date", F.date_add("date", F.col("_later")))
    return _figures(spread.join(dates, "date", "left_semi").groupBy("date").agg(*_merged()), "date")
