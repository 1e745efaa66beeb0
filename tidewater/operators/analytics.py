"""Dashboard queries over the published star.

The star is the fact of one version joined to both dimensions of that version.
Volume and market cap are levels: they are summed across coins, never across time.
A coin's latest row is the one with the greatest (timestamp, crypto_key, date_key,
total_volume, current_price); dashboards group by ``id``, so a renamed coin stays one.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.versions import at_version
from tidewater.schema import CALENDAR, MEASURES

LATEST_ORDER = ["timestamp", "crypto_key", "date_key", "total_volume", "current_price"]
STAR_COLUMNS = ["id", "symbol", "name", "timestamp", *CALENDAR, "crypto_key", "date_key", *MEASURES]


def star(coins: DataFrame, times: DataFrame, facts: DataFrame, version: date) -> DataFrame:
    """Fact rows of ``version`` with their coin and time; unmatched fact rows drop."""
    c = at_version(coins, version).select("crypto_key", "id", "symbol", "name")
    t = at_version(times, version).select("date_key", "timestamp", *CALENDAR)
    f = at_version(facts, version).select("crypto_key", "date_key", *MEASURES)
    return f.join(c, "crypto_key").join(t, "date_key").select(*STAR_COLUMNS)


def _latest_struct(columns: list[str], order: list[str]) -> Column:
    rest = [c for c in columns if c not in order]
    return F.max(F.struct(*order, *rest)).alias("_latest")


def latest_per(df: DataFrame, by: list[str], columns: list[str], order: list[str] = LATEST_ORDER) -> DataFrame:
    """Per group, the values of the row greatest in ``order``.

    A max over a struct led by the ordering fields: a single aggregate with a map-side
    partial step, so a coin holding a large share of rows is combined before the shuffle.
    """
    picked = df.groupBy(*by).agg(_latest_struct(columns, order))
    return picked.select(*by, *[F.col(f"_latest.{c}").alias(c) for c in columns])


def latest_snapshot_per_coin(star_df: DataFrame) -> DataFrame:
    cols = ["symbol", "name", "timestamp", "crypto_key", "date_key", *MEASURES]
    return latest_per(star_df, ["id"], cols).select("id", *cols)


def kpi_cards(latest: DataFrame) -> DataFrame:
    """Coin count, total market cap and volume, and mean 24-hour change of latest rows."""
    return latest.agg(
        F.count_distinct("id").alias("coins"),
        F.sum("market_cap").alias("total_market_cap"),
        F.sum("total_volume").alias("total_volume"),
        F.avg("price_change_percentage_24h").alias("avg_change_pct"),
    )


def price_evolution(star_df: DataFrame) -> DataFrame:
    """Closing price per coin and day: the price of the day's latest row."""
    return latest_per(star_df, ["id", "date"], ["current_price"])


def top_by_volume(latest: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` coins with the highest latest volume, ties by id; rank 1..k.

    The limit runs as a distributed top-k; only ``k`` rows reach the ranking window.
    """
    top = latest.select("id", "total_volume").orderBy(F.col("total_volume").desc_nulls_last(), F.col("id").asc()).limit(k)
    w = Window.orderBy(F.col("total_volume").desc_nulls_last(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "total_volume")


def performance_heatmap(star_df: DataFrame) -> DataFrame:
    """Mean 24-hour percentage change per coin and day; repeated rows count each time."""
    return star_df.groupBy("id", "date").agg(
        F.avg("price_change_percentage_24h").alias("avg_change_pct"),
        F.count(F.lit(1)).alias("snapshots"),
    )


def volume_price_scatter(latest: DataFrame) -> DataFrame:
    return latest.select("id", "total_volume", "current_price")


def global_filters(
    star_df: DataFrame, start: date | None = None, end: date | None = None, ids: Iterable[str] | None = None
) -> DataFrame:
    """Restrict the star to dates in [start, end] and to coins in ``ids`` (any case)."""
    out = star_df
    if start is not None:
        out = out.where(F.col("date") >= F.lit(start))
    if end is not None:
        out = out.where(F.col("date") <= F.lit(end))
    if ids is not None:
        wanted = sorted({i.lower() for i in ids})
        out = out.where(F.lower("id").isin(wanted))
    return out


def coin_history(star_df: DataFrame, coin_id: str) -> DataFrame:
    """One coin's rows over time, ascending."""
    return (
        star_df.where(F.col("id") == F.lit(coin_id))
        .select("timestamp", "current_price", "total_volume", "market_cap", "price_change_percentage_24h")
        .orderBy("timestamp")
    )


def coin_profile(star_df: DataFrame) -> DataFrame:
    """Identity, latest rank, supply and all-time high, first and last sighting."""
    cols = ["symbol", "name", "market_cap_rank", "circulating_supply", "max_supply", "ath"]
    picked = star_df.groupBy("id").agg(
        _latest_struct(cols, LATEST_ORDER),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return picked.select("id", *[F.col(f"_latest.{c}").alias(c) for c in cols], "first_seen", "last_seen")


def daily_market_totals(star_df: DataFrame) -> DataFrame:
    """Per day: coins seen, and market cap and volume summed across coins, each coin
    counted once at its last snapshot of that day (levels are never summed over time)."""
    closing = latest_per(star_df, ["id", "date"], ["market_cap", "total_volume"])
    return closing.groupBy("date").agg(
        F.count(F.lit(1)).alias("coins"),
        F.sum("market_cap").alias("total_market_cap"),
        F.sum("total_volume").alias("total_volume"),
    )


def market_cap_share(latest: DataFrame, total_market_cap: float | None) -> DataFrame:
    """Each coin's share of the total market cap of the latest rows (one per coin).

    The total is a single number computed by the caller, so no join is needed.
    """
    total = F.lit(total_market_cap).cast("double")
    return latest.select("id", "market_cap", (F.col("market_cap") / total).alias("share"))


def coin_performance(closes: DataFrame) -> DataFrame:
    """Per coin: return, volatility and deepest fall in percent over its daily closes.

    ``closes`` has one row per (id, date). Prices that are no finite number above 0 are
    ignored. A change runs from one close to the coin's next, however far apart.
    """
    price = F.col("current_price")
    usable = closes.where((price > 0) & (price < float("inf")))
    by_date = Window.partitionBy("id").orderBy("date")
    percent = lambda new, old: (new / old - 1) * 100
    moves = usable.withColumns({
        "_change": percent(price, F.lag(price).over(by_date)),
        "_fall": -percent(price, F.max(price).over(by_date)),
    })
    return moves.groupBy("id").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("closes"),
        percent(F.max_by(price, "date"), F.min_by(price, "date")).alias("return_pct"),
        F.stddev_samp("_change").alias("volatility_pct"),
        F.greatest(F.max("_fall"), F.lit(0.0)).alias("max_drawdown_pct"),
    )


def market_index(caps: DataFrame) -> DataFrame:
    """The market's value per day, and an index of it that new coins do not move.

    ``caps`` has one row per (id, date). Caps that are no finite number above 0 are ignored.
    A coin keeps its cap until its next one. The index starts at 100 and changes by the
    total of the coins that counted the day before, over what they were worth then.
    """
    cap = F.col("market_cap")
    usable = caps.where((cap > 0) & (cap < float("inf")))
    # One row per day with a cap: one task may order them.
    days = usable.select("date").distinct()
    days = days.select("date", F.row_number().over(Window.orderBy("date")).alias("day"), F.count(F.lit(1)).over(Window.partitionBy()).alias("_days"))
    by_day = Window.partitionBy("id").orderBy("day")
    held = usable.join(days, "date").select(
        "day",
        cap.alias("now"),
        F.lag(cap).over(by_day).alias("then"),
        F.coalesce(F.lead("day").over(by_day) - 1, F.col("_days")).alias("until"),
    )
    # Summed per day before the shuffle. Sums of whole caps keep their digits; running sums of changes would not.
    each_day = held.select("now", "then", F.posexplode(F.sequence("day", "until")).alias("after", "day"))
    then = F.when(F.col("after") == 0, F.col("then")).otherwise(F.col("now"))
    totals = each_day.groupBy("day").agg(
        F.count(F.lit(1)).alias("coins"),
        F.sum("now").alias("total_cap"),
        F.sum(F.when(then.isNotNull(), F.col("now"))).alias("_now"),
        F.sum(then).alias("_then"),
    )
    growth = F.coalesce(F.sum(F.log(F.col("_now") / F.col("_then"))).over(Window.orderBy("day")), F.lit(0.0))
    return totals.join(days, "day").select("date", "coins", "total_cap", (100 * F.exp(growth)).alias("index_value"))
