"""Gold star schema: coin dimension, timestamp dimension and snapshot fact.

Default rules: the text ``None`` counts as missing, rows without identity or time
drop, identities are normalised (id and symbol lower-cased, all three trimmed of
Unicode white space), and one row stays per (id, timestamp). Keys number dimension
members densely in order of first appearance (see ``tidewater.operators.keys``).

Compat rules reproduce the older modelling for audits: ``None`` stays text, rows are
deduplicated on every column, and the fact side looks coins up with its untrimmed name,
so padded names become orphans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tidewater.functions.text import calendar_columns, normalize_identity
from tidewater.operators.keys import apply_keys, key_plans, lead_nulls_last, lead_timestamp
from tidewater.schema import IDENTITY, MEASURES

KEYS = ["id", "symbol", "name", "timestamp"]


def none_as_null(df: DataFrame, columns: list[str] = IDENTITY) -> DataFrame:
    """The text ``None`` written for a missing identity counts as NULL."""
    return df.withColumns({c: F.when(F.col(c) != "None", F.col(c)) for c in columns})


def drop_null_keys(df: DataFrame, columns: list[str] = KEYS) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def normalize_keys(df: DataFrame) -> DataFrame:
    """id and symbol lower-cased and trimmed; name only trimmed."""
    return df.withColumns(
        {
            "id": normalize_identity("id"),
            "symbol": normalize_identity("symbol"),
            "name": normalize_identity("name", lower=False),
        }
    )


def gold_rows(df: DataFrame) -> DataFrame:
    """Apply the default Gold row rules: None is NULL, keys present, keys normalised."""
    return normalize_keys(drop_null_keys(none_as_null(df)))


def keep_one_per_snapshot(df: DataFrame, preference: list[Column]) -> DataFrame:
    """One row per (id, timestamp): the first by ``preference``.

    Rows are hash-partitioned by ``timestamp`` alone. That clustering also satisfies
    the window on (id, timestamp), the time-member aggregation and the join to the
    time dimension, so the largest table is shuffled once instead of three times; a
    timestamp holds at most one row per coin, so a dominant coin is spread too.
    """
    w = Window.partitionBy("id", "timestamp").orderBy(*preference)
    clustered = df.repartition("timestamp")
    return clustered.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def row_order(columns: list[str]) -> list[Column]:
    """Ascending order over ``columns``: the least row in column order wins."""
    return [F.col(c).asc_nulls_first() for c in columns]


def coin_members(kept: DataFrame, seq: str = "seq") -> DataFrame:
    """Distinct normalised identities with their least seq and least timestamp."""
    return kept.groupBy(*IDENTITY).agg(
        F.min(seq).alias("first_seq"), F.min("timestamp").alias("first_timestamp")
    )


def time_members(kept: DataFrame, seq: str = "seq") -> DataFrame:
    return kept.groupBy("timestamp").agg(F.min(seq).alias("first_seq"))


def with_calendar(dim_date: DataFrame) -> DataFrame:
    return dim_date.select("timestamp", *[v.alias(k) for k, v in calendar_columns("timestamp").items()], "date_key")


def attach_keys(
    kept: DataFrame,
    dim_crypto: DataFrame,
    dim_date: DataFrame,
    observation: Observation | None = None,
    lookup_name: Column | None = None,
) -> DataFrame:
    """Look up both keys (left joins), count the misses, and drop fact rows that missed.

    ``observation`` receives ``missing_crypto_key`` and ``missing_date_key`` when the
    result is first computed, without a separate pass.
    """
    coins = dim_crypto.select(*IDENTITY, "crypto_key")
    side = kept if lookup_name is None else kept.withColumn("_lookup_name", lookup_name)
    if lookup_name is None:
        joined = side.join(coins, IDENTITY, "left")
    else:
        coins = coins.withColumnRenamed("name", "_lookup_name")
        joined = side.join(coins, ["id", "symbol", "_lookup_name"], "left").drop("_lookup_name")
    joined = joined.join(dim_date.select("timestamp", "date_key"), "timestamp", "left")
    if observation is not None:
        joined = joined.observe(
            observation,
            F.count_if(F.col("crypto_key").isNull()).alias("missing_crypto_key"),
            F.count_if(F.col("date_key").isNull()).alias("missing_date_key"),
        )
    return joined.where(F.col("crypto_key").isNotNull() & F.col("date_key").isNotNull())


def fact_rows(keyed: DataFrame) -> DataFrame:
    return keyed.select("crypto_key", "date_key", *MEASURES)


# ---------------------------------------------------------------- Silver history


def silver_preference(columns: list[str]) -> list[Column]:
    """Greatest collection_date, then greatest seq (NULL lowest), then least row."""
    rest = [c for c in columns if c not in ("collection_date", "seq")]
    return [F.col("collection_date").desc(), F.col("seq").desc_nulls_last(), *row_order(rest)]


def dedupe_snapshots(silver: DataFrame) -> DataFrame:
    """Gold rows of Silver history, one per (id, timestamp)."""
    rows = gold_rows(silver)
    return keep_one_per_snapshot(rows, silver_preference(rows.columns))


def build_star(
    kept: DataFrame,
    coin_order: list[Column],
    coin_lead: Callable[[DataFrame], Column],
    time_order: list[Column],
    time_lead: Callable[[DataFrame], Column],
) -> dict[str, object]:
    """Dimensions and keyed rows from deduplicated rows carrying ``seq``.

    ``coin_order`` and ``time_order`` order the members (columns ``first_seq``,
    ``first_timestamp``, identity or ``timestamp``); the leads map the member table to
    a numeric column that never decreases along that order. Both dimensions are
    persisted because the fact join and the writes read them again.

    Returns ``kept``, ``dim_crypto``, ``dim_date`` (with calendar parts), ``keyed``
    (kept rows with both keys, misses dropped) and the integrity
    observation; call ``release`` when done.
    """
    kept = kept.persist()
    coins = coin_members(kept)
    times = time_members(kept)
    coin_lead_col, time_lead_col = coin_lead(coins), time_lead(times)
    (_, coin_bounds), (_, time_bounds) = key_plans([(coins, coin_lead_col), (times, time_lead_col)])
    dim_crypto = apply_keys(coins, coin_order, coin_lead_col, "crypto_key", coin_bounds)
    dim_date = apply_keys(times, time_order, time_lead_col, "date_key", time_bounds)
    dim_crypto = dim_crypto.select(*IDENTITY, "crypto_key").persist()
    dim_date = with_calendar(dim_date).persist()
    observation = Observation("integrity")
    keyed = attach_keys(kept, dim_crypto, dim_date, observation)
    return {
        "kept": kept,
        "dim_crypto": dim_crypto,
        "dim_date": dim_date,
        "keyed": keyed,
        "observation": observation,
    }


def release(built: dict[str, object]) -> None:
    for name in ("kept", "dim_crypto", "dim_date"):
        built[name].unpersist()


def silver_coin_order() -> list[Column]:
    """Coin members by least seq (NULL last), least timestamp, then identity."""
    return [
        F.col("first_seq").asc_nulls_last(),
        F.col("first_timestamp").asc(),
        F.col("id").asc(),
        F.col("symbol").asc(),
        F.col("name").asc(),
    ]


def silver_time_order() -> list[Column]:
    """Time members by least seq (NULL last), then timestamp."""
    return [F.col("first_seq").asc_nulls_last(), F.col("timestamp").asc()]


def build_star_from_silver(silver: DataFrame, compat: bool = False) -> dict[str, object]:
    """The star of all Silver versions by the default rules.

    Coin keys follow least seq (NULL last), least timestamp, then identity; time keys
    follow least seq (NULL last), then timestamp. With ``compat`` the older rules
    apply instead: ``None`` stays text, rows equal in every column but version and seq
    count once (so a snapshot repeats once per version), and the fact looks its coin
    up with the untrimmed name, dropping the misses as orphans.
    """
    if compat:
        return build_compat_star(silver)
    return build_star(
        dedupe_snapshots(silver),
        silver_coin_order(),
        lambda m: lead_nulls_last(F.col("first_seq"), lead_timestamp(F.col("first_timestamp"))),
        silver_time_order(),
        lambda m: lead_nulls_last(F.col("first_seq"), lead_timestamp(F.col("timestamp"))),
    )


# ---------------------------------------------------------------- compat audit


def build_compat_star(silver: DataFrame) -> dict[str, object]:
    """The star as the older modelling built it, keyed by first appearance."""
    compared = [c for c in silver.columns if c not in ("run_date", "seq")]
    counted = drop_null_keys(silver).groupBy(*compared).agg(F.min("seq").alias("seq"))
    kept = normalize_keys(counted.withColumn("_raw_name", F.col("name"))).persist()
    coins = coin_members(kept)
    times = time_members(kept)
    coin_lead_col = lead_nulls_last(F.col("first_seq"), lead_timestamp(F.col("first_timestamp")))
    time_lead_col = lead_nulls_last(F.col("first_seq"), lead_timestamp(F.col("timestamp")))
    (_, coin_bounds), (_, time_bounds) = key_plans([(coins, coin_lead_col), (times, time_lead_col)])
    dim_crypto = apply_keys(coins, silver_coin_order(), coin_lead_col, "crypto_key", coin_bounds)
    dim_crypto = dim_crypto.select(*IDENTITY, "crypto_key").persist()
    dim_date = with_calendar(apply_keys(times, silver_time_order(), time_lead_col, "date_key", time_bounds)).persist()
    observation = Observation("integrity")
    keyed = attach_keys(kept, dim_crypto, dim_date, observation, lookup_name=F.col("_raw_name"))
    return {
        "kept": kept,
        "dim_crypto": dim_crypto,
        "dim_date": dim_date,
        "keyed": keyed.drop("_raw_name"),
        "observation": observation,
    }


def compat_rows(silver: DataFrame) -> DataFrame:
    """Older rules: None stays text, NULL keys drop, rows equal but for version and
    seq count once."""
    rows = drop_null_keys(silver)
    return rows.drop("run_date", "seq").distinct()


def compat_lookup(silver: DataFrame) -> DataFrame:
    """Counted compat rows with ``coin_found`` and ``time_found`` flags.

    Members are normalised triples; a row looks its coin up with normalised id and
    symbol but its untrimmed name. The time dimension has every timestamp of the same
    rows, so a time is always found.
    """
    counted = compat_rows(silver)
    members = normalize_keys(counted).select(*IDENTITY).distinct()
    coins = members.select(
        F.col("id").alias("_id"), F.col("symbol").alias("_symbol"), "name", F.lit(True).alias("coin_found")
    )
    probe = counted.withColumns({"_id": normalize_identity("id"), "_symbol": normalize_identity("symbol")})
    return (
        probe.join(coins, ["_id", "_symbol", "name"], "left")
        .withColumns({"coin_found": F.coalesce("coin_found", F.lit(False)), "time_found": F.lit(True)})
        .drop("_symbol")
    )


# ---------------------------------------------------------------- coin history


def _changes(rows: DataFrame, by: list[str]) -> DataFrame:
    """Rows whose symbol or name differs from the row before, by time within ``by``; first rows stay."""
    identity = F.struct("symbol", "name")
    before = F.lag(identity).over(Window.partitionBy(*by).orderBy("last_updated"))
    return rows.withColumn("_before", before).where(F.col("_before").isNull() | (F.col("_before") != identity)).drop("_before")


def coin_periods(rows: DataFrame) -> DataFrame:
    """Versions of each coin's symbol and name with the period in which they held.

    ``rows`` has one row per (id, last_updated). Changes are found per coin and day
    first, so that only a few rows per day of a coin with many snapshots meet in one task.
    """
    changes = _changes(_changes(rows.withColumn("_day", F.to_date("last_updated")), ["id", "_day"]), ["id"])
    by_time = Window.partitionBy("id").orderBy("last_updated")
    periods = changes.select(
        "id", "symbol", "name",
        F.row_number().over(by_time).cast("int").alias("version"),
        F.col("last_updated").alias("valid_from"),
        F.lead("last_updated").over(by_time).alias("valid_to"),
    )
    return periods.withColumn("is_current", F.col("valid_to").isNull())


def with_period_in_force(rows: DataFrame, periods: DataFrame, time: str = "last_updated") -> DataFrame:
    """``rows`` with ``version, symbol, name`` of the period of ``coin_periods`` that held at ``time``, or NULLs.

    ``rows`` has an ``id`` and none of these columns. Periods are laid out by day up to the
    coin's last row, and rows meet only those of their coin and day. So the rows of one
    coin are spread over its days, and its other periods are never looked at.
    """
    ends = rows.groupBy(F.col("id").alias("_id")).agg(F.max(time).alias("_last"))
    until = F.least(F.coalesce("valid_to", "_last"), F.col("_last"))
    days = periods.join(ends, F.col("id") == F.col("_id")).where(F.col("valid_from") <= F.col("_last")).select(
        "_id", "version", "symbol", "name", "valid_from", "valid_to",
        F.explode(F.sequence(F.to_date("valid_from"), F.to_date(until))).alias("_day"),
    )
    holds = (F.col("valid_from") <= F.col(time)) & (F.col("valid_to").isNull() | (F.col(time) < F.col("valid_to")))
    met = (F.col("id") == F.col("_id")) & (F.to_date(time) == F.col("_day")) & holds
    return rows.join(days, met, "left").drop("_id", "_day", "valid_from", "valid_to")
