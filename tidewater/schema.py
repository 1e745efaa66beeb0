"""Column contracts shared by every layer."""

from __future__ import annotations

# Identity columns of a snapshot record.
IDENTITY = ["id", "symbol", "name"]

# The 11 measures, in Silver and fact order; market_cap_rank is an integer.
MEASURES = [
    "current_price",
    "market_cap",
    "market_cap_rank",
    "total_volume",
    "high_24h",
    "low_24h",
    "price_change_24h",
    "price_change_percentage_24h",
    "circulating_supply",
    "max_supply",
    "ath",
]
INTEGER_MEASURES = {"market_cap_rank"}

# Calendar parts derived from an event time, in Silver and dim_date order.
CALENDAR = ["date", "year", "month", "day", "hour", "minute", "week", "quarter"]

# The 15 record fields every Silver run requires, in fixed order.
CONTRACT_FIELDS = IDENTITY + MEASURES + ["last_updated"]

# Silver value columns after typing, in order.
SILVER_VALUES = IDENTITY + MEASURES + ["last_updated", "timestamp"] + CALENDAR + ["collection_date"]

# Gold tables.
DIM_CRYPTO_COLUMNS = IDENTITY + ["crypto_key"]
DIM_DATE_COLUMNS = ["timestamp"] + CALENDAR + ["date_key"]
FACT_COLUMNS = ["crypto_key", "date_key"] + MEASURES

# Warehouse tables: upper-case names, key first, DIM_DATE without the timestamp.
WAREHOUSE_TABLES = {
    "DIM_CRYPTO": ["CRYPTO_KEY", "ID", "SYMBOL", "NAME"],
    "DIM_DATE": ["DATE_KEY"] + [c.upper() for c in CALENDAR],
    "FACT_CRYPTO_SNAPSHOT": [c.upper() for c in FACT_COLUMNS],
}
