"""Reference statements (DuckDB) for the feed-to-star jobs in ``feed``."""

from __future__ import annotations

from tidewater.plans.duckdb_text import not_null, trim, typed_feed
from tidewater.plans.silver_sql import SILVER_CTES
from tidewater.schema import CALENDAR, MEASURES

_M = ", ".join(MEASURES)
_SILVER_ORDER = (
    "ingest_date, page, pos, id, symbol, name, " + _M + ", last_updated, \"timestamp\", " + ", ".join(CALENDAR) + ", collection_date"
)
_NORM = (
    f"norm AS (SELECT * REPLACE (lower({trim('id')}) AS id, lower({trim('symbol')}) AS symbol, {trim('name')} AS name) FROM silver)"
)
_KEPT = (
    "kept AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id, \"timestamp\" ORDER BY "
    "ingest_date DESC, page DESC, pos DESC, " + ", ".join(f"{c} ASC NULLS FIRST" for c in _SILVER_ORDER.split(", ")) + ") AS rn FROM norm) WHERE rn = 1)"
)
_COINS = (
    "coins AS (SELECT id, symbol, name, row_number() OVER (ORDER BY min((ingest_date, page, pos)), id, symbol, name) AS crypto_key "
    "FROM kept GROUP BY id, symbol, name)"
)
_TIMES = (
    "times AS (SELECT \"timestamp\", row_number() OVER (ORDER BY min((ingest_date, page, pos)), \"timestamp\") AS date_key "
    "FROM kept GROUP BY \"timestamp\")"
)
_STAR = (
    "star AS (SELECT k.id, k.symbol, k.name, k.\"timestamp\", c.crypto_key, t.date_key, "
    + ", ".join(f"k.{m}" for m in MEASURES)
    + " FROM kept k JOIN coins c USING (id, symbol, name) JOIN times t USING (\"timestamp\"))"
)
FEED_STAR_CTES = f"{SILVER_CTES}, {_NORM}, {_KEPT}, {_COINS}, {_TIMES}, {_STAR}"

FEED_GOLD_STAR = f"{FEED_STAR_CTES} SELECT * FROM star"

FEED_TOP_BY_VOLUME = (
    f"{FEED_STAR_CTES}, latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY \"timestamp\" DESC, "
    "crypto_key DESC) AS rn FROM star) WHERE rn = 1) "
    "SELECT CAST(row_number() OVER (ORDER BY total_volume DESC, id ASC) AS INTEGER) AS rank, id, total_volume FROM latest "
    "ORDER BY total_volume DESC, id ASC LIMIT 10"
)

_LANDED_LAST = "ingest_date DESC, page DESC, pos DESC"
GOLD_STAR_BY_COIN_VERSION = (
    f"WITH typed AS (SELECT * REPLACE (lower({trim('id')}) AS id, lower({trim('symbol')}) AS symbol, {trim('name')} AS name, "
    f"coalesce(max_supply, median(max_supply) OVER ()) AS max_supply) FROM ({typed_feed()})), "
    "named AS (SELECT * FROM typed WHERE id <> '' AND symbol <> '' AND name <> '' AND last_updated IS NOT NULL "
    f"QUALIFY row_number() OVER (PARTITION BY id, last_updated ORDER BY {_LANDED_LAST}, symbol, name) = 1), "
    "changes AS (SELECT * FROM named QUALIFY (symbol, name) IS DISTINCT FROM lag((symbol, name)) OVER (PARTITION BY id ORDER BY last_updated)), "
    "periods AS (SELECT id, symbol, name, CAST(row_number() OVER w AS INTEGER) AS version, last_updated AS valid_from, "
    "lead(last_updated) OVER w AS valid_to FROM changes WINDOW w AS (PARTITION BY id ORDER BY last_updated)), "
    f"kept AS (SELECT * FROM typed WHERE {not_null(['id', 'last_updated', *MEASURES])} "
    f"QUALIFY row_number() OVER (PARTITION BY id, last_updated ORDER BY {_LANDED_LAST}, {_M}) = 1) "
    "SELECT k.id, k.last_updated AS \"timestamp\", p.version, p.symbol, p.name, "
    + ", ".join(f"k.{m}" for m in MEASURES)
    + " FROM kept k JOIN periods p ON p.id = k.id AND p.valid_from <= k.last_updated AND (p.valid_to IS NULL OR k.last_updated < p.valid_to)"
)
