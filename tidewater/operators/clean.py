"""Typing and cleaning of raw snapshot records into Silver rows.

The order of the steps matters and follows the Silver contract: type identities,
measures and event time; derive the calendar parts; fill missing ``max_supply`` with
the exact median of the whole input, taken before any row drops; drop every row with a
missing value; stamp the run's collection time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tidewater.functions.text import (
    calendar_columns,
    number_from_trimmed,
    parse_event_time,
    parse_measure,
    trim_unicode,
)
from tidewater.operators import keys
from tidewater.schema import CALENDAR, CONTRACT_FIELDS, IDENTITY, INTEGER_MEASURES, MEASURES


class EmptyInputError(RuntimeError):
    """A stage found nothing to process and stopped before writing."""


def require_non_empty(df: DataFrame, stage: str) -> DataFrame:
    """Raise before any overwrite when ``df`` has no rows."""
    if df.isEmpty():
        raise EmptyInputError(f"{stage}: input is empty; nothing was written")
    return df


def cast_strings(df: DataFrame, columns: list[str] = IDENTITY, compat: bool = False) -> DataFrame:
    """Identity fields as text; NULL stays NULL (``compat``: the text ``None``, as the
    older cleaning wrote it, which later null filters then keep)."""
    if compat:
        return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("None")) for c in columns})
    return df.withColumns({c: F.col(c).cast("string") for c in columns})


def coerce_numerics(df: DataFrame, columns: list[str] = MEASURES) -> DataFrame:
    """Parse measures from text; unparsable values become NULL, the rank is floored."""
    return df.withColumns({c: parse_measure(c) for c in columns})


def coerce_timestamps(df: DataFrame, column: str = "last_updated") -> DataFrame:
    return df.withColumn(column, parse_event_time(column))


def stamp_event_time(df: DataFrame, source: str = "last_updated") -> DataFrame:
    """``timestamp`` equals the parsed event time, and its UTC calendar parts follow."""
    return df.withColumn("timestamp", F.col(source)).withColumns(calendar_columns("timestamp"))


def stamp_collection_time(df: DataFrame, run_ts: datetime) -> DataFrame:
    """One collection time for the whole run, given by the caller (never the clock)."""
    return df.withColumn("collection_date", F.lit(run_ts).cast("timestamp"))


def type_records(df: DataFrame, keep: list[str]) -> DataFrame:
    """Type raw text records: the columns in ``keep`` pass through first.

    Output: keep, id, symbol, name, 11 measures, last_updated, timestamp, calendar parts.
    Each value is trimmed and parsed once: the steps are separate projections, which
    the optimizer keeps apart because their results are read more than once.
    """
    return stamp_event_time(parse_fields(df, keep))


def parse_fields(df: DataFrame, keep: list[str]) -> DataFrame:
    """keep, identity text, the 11 measures and last_updated parsed, nothing dropped."""
    trimmed = df.select(
        *keep,
        *[F.col(c).cast("string").alias(c) for c in IDENTITY],
        *[trim_unicode(F.col(c).cast("string")).alias(c) for c in MEASURES],
        F.col("last_updated").cast("string").alias("last_updated"),
    )
    return trimmed.select(
        *keep,
        *IDENTITY,
        *[
            (F.floor(number_from_trimmed(c)).cast("bigint") if c in INTEGER_MEASURES else number_from_trimmed(c)).alias(c)
            for c in MEASURES
        ],
        parse_event_time("last_updated").alias("last_updated"),
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """(_v, _c, _g): each non-NULL value of ``column`` as DOUBLE with its count, in one group."""
    values = df.select(F.col(column).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    return values.groupBy("_v").agg(F.count(F.lit(1)).alias("_c")).withColumn("_g", F.lit(0))


def exact_median(df: DataFrame, column: str, values_per_bucket: int = 200_000) -> DataFrame:
    """One row: ``n`` non-NULL values (repeats counted) and their exact median.

    The middle pair is averaged. Each distinct value is counted first (combined
    map-side), then ``exact_medians`` ranks the counted values without ever holding
    all of them in one task.
    """
    return median_of_counts(value_counts(df, column), values_per_bucket)


def median_of_counts(counts: DataFrame, values_per_bucket: int = 200_000) -> DataFrame:
    medians = exact_medians(counts, ["_g"], "_v", "_c", values_per_bucket)
    # A single group, so at most one row; a global aggregate still yields one row,
    # n = 0, for an input without values.
    return medians.agg(
        F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("n"), F.max("median").alias("median")
    )


def exact_medians(
    counts: DataFrame, group: list[str], value: str, count: str, values_per_bucket: int = 200_000
) -> DataFrame:
    """Exact median per group of a multiset given as (group..., value, count) rows.

    ``value`` is a non-NULL DOUBLE, ``count`` its positive multiplicity, at most one row
    per group and value. Returns one row per group: the group columns, ``n`` (the sum
    of counts) and ``median`` (the middle pair averaged as Spark's percentile does).

    The values are cut into ordered buckets by approximate quantiles. Counts per
    (group, bucket) are small (groups x buckets rows) and give each bucket's offset in
    its group; a running count inside each (group, bucket) then gives the rank range
    every value covers. No task holds more than one bucket of one group's values.
    """
    [(_, bounds)] = keys.key_plans([(counts, F.col(value))], rows_per_bucket=values_per_bucket)
    bucketed = keys.into_buckets(counts, F.col(value), bounds, "_b")
    offsets = bucket_offsets(bucketed.groupBy(*group, "_b").agg(F.sum(count).alias("_rows")), group)
    return middle_values(bucketed.join(offsets, [*group, "_b"]), group, value, count)


def bucket_offsets(sizes: DataFrame, group: list[str]) -> DataFrame:
    """(group..., _b, _rows) with ``_offset``, the rows in earlier buckets, and ``_n``, all rows."""
    earlier = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumns({
        "_offset": F.coalesce(F.sum("_rows").over(earlier), F.lit(0)),
        "_n": F.sum("_rows").over(Window.partitionBy(*group)),
    })


def middle_ranks() -> tuple[Column, Column]:
    """The 0-based ranks of the middle pair of ``_n`` values; one rank twice where ``_n`` is odd."""
    return F.floor((F.col("_n") - 1) / 2), F.ceil((F.col("_n") - 1) / 2)


def covers(start: Column, count: Column, rank: Column) -> Column:
    """Whether ``count`` ranks from ``start`` on include ``rank``."""
    return (start <= rank) & (start + count > rank)


def middle_values(rows: DataFrame, group: list[str], value: str, count: str) -> DataFrame:
    """The median per group of counted values that carry their bucket's offset."""
    before = Window.partitionBy(*group, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = rows.withColumn("_start", F.col("_offset") + F.coalesce(F.sum(count).over(before), F.lit(0)))
    lower, upper = (covers(F.col("_start"), F.col(count), rank) for rank in middle_ranks())
    picked = ranked.where(lower | upper).groupBy(*group).agg(
        F.max("_n").alias("n"),
        F.max(F.when(lower, F.col(value))).alias("_lo"),
        F.max(F.when(upper, F.col(value))).alias("_hi"),
    )
    return picked.select(
        *group,
        F.col("n").cast("bigint").alias("n"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo"))
        .otherwise(F.lit(0.5) * F.col("_lo") + F.lit(0.5) * F.col("_hi"))
        .alias("median"),
    )


def approx_median(df: DataFrame, column: str, accuracy: int = 10_000) -> DataFrame:
    """One row: exact ``n`` and an approximate median within ``1/accuracy`` of rank."""
    return df.agg(
        F.count(column).alias("n"),
        F.percentile_approx(column, 0.5, accuracy).cast("double").alias("median_approx"),
    )


def median_value(df: DataFrame, column: str, values_per_bucket: int = 200_000) -> float | None:
    """The exact median as a driver-side scalar; the counts are kept so the input is scanned once."""
    counts = value_counts(df, column).persist()
    try:
        return median_of_counts(counts, values_per_bucket).first()["median"]
    finally:
        counts.unpersist()


def impute(df: DataFrame, column: str, value: float | None) -> DataFrame:
    """Fill NULLs of ``column`` with a constant; a NULL constant changes nothing."""
    if value is None:
        return df
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(float(value))))


def complete_rows(columns: list[str]) -> Column:
    """True when none of ``columns`` is NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def missing_fields(columns: list[str]) -> Column:
    """The names of the NULL ones among ``columns``, joined by commas."""
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])


def drop_incomplete_rows(df: DataFrame, columns: list[str], audit: Observation | None = None) -> DataFrame:
    """Drop rows with a NULL in any of ``columns``.

    With ``audit``, the rows before and after are observed in the same pass
    (``rows_in``, ``rows_kept``). The observation also keeps the optimizer from
    pushing the completeness test below the typing, where it would parse every value
    a second time.
    """
    complete = complete_rows(columns)
    if audit is not None:
        df = df.observe(audit, F.count(F.lit(1)).alias("rows_in"), F.count_if(complete).alias("rows_kept"))
    return df.where(complete)


SILVER_REQUIRED = CONTRACT_FIELDS + ["timestamp"] + CALENDAR


def silver_rows(
    raw: DataFrame,
    run_ts: datetime,
    keep: list[str],
    fill: object = ...,
) -> tuple[DataFrame, float | None]:
    """Clean raw text records into Silver rows.

    Returns the Silver DataFrame (``keep`` columns first, then the Silver values) and
    the median used to fill ``max_supply``. The median spans every input row, before
    any row drops. Pass ``fill`` to reuse a median already computed.
    """
    typed = type_records(raw, keep)
    if fill is ...:
        fill = median_value(typed, "max_supply")
    return finish_silver(typed, fill, run_ts), fill


def finish_silver(typed: DataFrame, fill: float | None, run_ts: datetime, audit: Observation | None = None) -> DataFrame:
    """Fill, drop incomplete rows (observing the audit) and stamp the run."""
    filled = impute(typed, "max_supply", fill)
    kept = drop_incomplete_rows(filled, SILVER_REQUIRED, audit or Observation())
    return stamp_collection_time(kept, run_ts)
