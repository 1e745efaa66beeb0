"""Small tables written by the tests themselves."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

FEED_COLUMNS = [
    "ingest_date", "page", "pos", "ingestion_time", "id", "symbol", "name",
    "current_price", "market_cap", "market_cap_rank", "total_volume", "high_24h", "low_24h",
    "price_change_24h", "price_change_percentage_24h", "circulating_supply", "max_supply", "ath",
    "last_updated", "image",
]
FEED_SCHEMA = (
    "ingest_date DATE, page INT, pos INT, ingestion_time STRING, id STRING, symbol STRING, name STRING, "
    + ", ".join(f"{c} STRING" for c in FEED_COLUMNS[7:18])
    + ", last_updated STRING, image STRING"
)


def feed_row(
    pos: int,
    coin: str | None = "alpha",
    day: dt.date = dt.date(2025, 1, 1),
    page: int = 1,
    price: str | None = "1.5",
    volume: str | None = "100",
    max_supply: str | None = "1000",
    last_updated: str | None = "2025-01-01T00:05:00.000Z",
    name: str | None = None,
    symbol: str | None = None,
    **overrides: str | None,
) -> dict:
    row = {
        "ingest_date": day,
        "page": page,
        "pos": pos,
        "ingestion_time": f"{day.isoformat()}T00:10:00",
        "id": coin,
        "symbol": symbol if symbol is not None else (coin[:3] if coin else None),
        "name": name if name is not None else (coin.title() if coin else None),
        "current_price": price,
        "market_cap": "1000000",
        "market_cap_rank": "1",
        "total_volume": volume,
        "high_24h": "1.6",
        "low_24h": "1.4",
        "price_change_24h": "0.1",
        "price_change_percentage_24h": "2.5",
        "circulating_supply": "500",
        "max_supply": max_supply,
        "ath": "3.0",
        "last_updated": last_updated,
        "image": "unused",
    }
    row.update(overrides)
    return row


def feed_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[c] for c in FEED_COLUMNS) for r in rows], FEED_SCHEMA)


def new_root() -> str:
    return tempfile.mkdtemp(prefix="tidewater-table-")


def write_table(df: DataFrame, root: str, name: str) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(root, f"{name}.parquet"))
