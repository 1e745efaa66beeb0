"""Dense, order-defined surrogate keys without a single-partition window.

A global ``row_number()`` moves every row into one task. Instead, rows are split into
ordered buckets by approximate quantiles of a numeric *lead* (a value that never
decreases along the requested order), numbered inside each bucket, and shifted by the
number of rows in earlier buckets. The number of buckets follows from the number of
rows. The result does not
depend on partitioning: it equals the global numbering.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TWO_31 = float(2**31)
_TWO_32 = float(2**32)
_TWO_64 = float(2**64)

# Shift that places NULL leads after every BIGINT (the largest is about 9.22e18).
NULLS_LAST_SHIFT = 1.0e19


def lead_day_page_pos(day: Column, page: Column, pos: Column) -> Column:
    """A DOUBLE that never decreases along (day, page, pos) for any INT page and pos.

    day + (page + 2^31) / 2^32 + (pos + 2^31) / 2^64 is strictly increasing in
    lexicographic order; rounding to DOUBLE keeps it non-decreasing.
    """
    return (
        F.unix_date(day).cast("double")
        + (page.cast("double") + F.lit(_TWO_31)) / F.lit(_TWO_32)
        + (pos.cast("double") + F.lit(_TWO_31)) / F.lit(_TWO_64)
    )


def lead_nulls_last(value: Column, fallback: Column) -> Column:
    """Lead for an order by a nullable BIGINT with NULLs last, then by ``fallback``."""
    return F.when(value.isNotNull(), value.cast("double")).otherwise(
        F.lit(NULLS_LAST_SHIFT) + fallback.cast("double")
    )


def lead_timestamp(ts: Column) -> Column:
    return F.unix_micros(ts).cast("double")


def key_plans(inputs: list[tuple[DataFrame, Column]], rows_per_bucket: int = 200_000) -> list[tuple[int, list[float]]]:
    """Row count and bucket bounds for each (rows, lead) input.

    One job counts all inputs. The counts give the number of buckets, whose bounds a
    second job finds where more than one bucket is needed.
    """
    tagged = None
    for i, (df, lead) in enumerate(inputs):
        part = df.select(F.lit(i).alias("_input"), lead.cast("double").alias("_lead"))
        tagged = part if tagged is None else tagged.unionByName(part)
    sizes = dict(tagged.groupBy("_input").count().collect())
    buckets = {i: math.ceil(n / rows_per_bucket) for i, n in sizes.items()}
    most = max(buckets.values(), default=1)
    quantiles: dict[int, list[float]] = {}
    if most > 1:
        fractions = [i / most for i in range(1, most)]
        quantiles = dict(tagged.groupBy("_input").agg(F.percentile_approx("_lead", fractions, max(1000, 10 * most))).collect())
    plans = []
    for i in range(len(inputs)):
        found, wanted = quantiles.get(i) or [], buckets.get(i, 1)
        picked = [found[round(most * j / wanted) - 1] for j in range(1, wanted)] if found else []
        plans.append((sizes.get(i, 0), sorted({float(x) for x in picked if math.isfinite(x)})))
    return plans


def into_buckets(df: DataFrame, lead: Column, bounds: list[float], bucket: str) -> DataFrame:
    """Add the number of the bucket that ``lead`` falls into; without bounds there is one."""
    if not bounds:
        return df.withColumn(bucket, F.lit(0.0))
    cutter = Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol="_lead", outputCol=bucket, handleInvalid="keep")
    return cutter.transform(df.withColumn("_lead", lead.cast("double"))).drop("_lead")


def apply_keys(
    df: DataFrame, order: list[Column], lead: Column, key: str, bounds: list[float], weight: Column | None = None
) -> DataFrame:
    """Number ``df`` 1..N along ``order`` using bucket ``bounds`` from ``key_plans``.

    With ``weight``, a row's key is the sum of the weights up to and including its own.
    """
    bucketed = into_buckets(df.withColumn("_weight", F.lit(1) if weight is None else weight), lead, bounds, "_bucket")
    # One row per bucket: the running total may run in one task.
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucketed.groupBy("_bucket").agg(F.sum("_weight").alias("_total")).select(
        "_bucket", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset")
    )
    upto = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    place = (F.row_number() if weight is None else F.sum("_weight")).over(upto)
    numbered = bucketed.join(offsets, "_bucket").withColumn(key, (F.col("_offset") + place).cast("bigint"))
    return numbered.drop("_bucket", "_offset", "_weight")


def dense_keys(
    df: DataFrame, order: list[Column], lead: Column, key: str, rows_per_bucket: int = 200_000, weight: Column | None = None
) -> tuple[DataFrame, int]:
    """Add ``key`` numbering the rows of ``df`` 1..N in ``order``, or summing ``weight``.

    ``order`` must be a total order over the rows (ties give arbitrary but dense keys).
    ``lead`` must be a non-NULL number that never decreases along ``order``; it only
    balances the buckets, so a coarse lead stays correct. Returns the numbered rows
    and N, the row count measured on the way.
    """
    [(n, bounds)] = key_plans([(df, lead)], rows_per_bucket)
    return apply_keys(df, order, lead, key, bounds, weight), n


def _common_prefix_bytes(a: bytes, b: bytes) -> int:
    n = 0
    for x, y in zip(a, b):
        if x != y:
            break
        n += 1
    return n


def lead_string_prefix(df: DataFrame, column: str, width: int = 6) -> Column:
    """A DOUBLE that never decreases in the byte order of a string column of ``df``.

    Skips the prefix shared by the least and greatest value (and so by every value in
    between), then reads the next ``width`` bytes as a big-endian number.
    """
    bounds = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    skip = _common_prefix_bytes(lo.encode("utf-8"), hi.encode("utf-8")) if lo is not None and hi is not None else 0
    raw = F.substring(F.encode(F.col(column), "UTF-8"), skip + 1, width)
    digits = F.rpad(F.hex(raw), 2 * width, "0")
    return F.coalesce(F.conv(digits, 16, 10).cast("double"), F.lit(0.0))
