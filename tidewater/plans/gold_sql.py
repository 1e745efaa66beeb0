"""Reference statements (DuckDB) for the Silver-history jobs in ``gold``."""

from __future__ import annotations

from tidewater.plans.duckdb_text import calendar, trim
from tidewater.schema import CALENDAR, MEASURES

_M = ", ".join(MEASURES)
_SILVER_COLS = (
    "run_date, id, symbol, name, " + _M + ", last_updated, \"timestamp\", " + ", ".join(CALENDAR) + ", collection_date, seq"
)

# Default Gold rules: None is NULL, keys present, keys normalised, one row per snapshot.
_NORMALISED = (
    "norm AS (SELECT * REPLACE ("
    f"lower({trim('id')}) AS id, lower({trim('symbol')}) AS symbol, {trim('name')} AS name) "
    "FROM (SELECT * REPLACE (nullif(id, 'None') AS id, nullif(symbol, 'None') AS symbol, nullif(name, 'None') AS name) "
    "FROM silver_history) WHERE id IS NOT NULL AND symbol IS NOT NULL AND name IS NOT NULL AND \"timestamp\" IS NOT NULL)"
)
_ROW_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in _SILVER_COLS.split(", ") if c not in ("collection_date", "seq"))
_KEPT = (
    "kept AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id, \"timestamp\" "
    f"ORDER BY collection_date DESC, seq DESC NULLS LAST, {_ROW_ORDER}) AS rn FROM norm) WHERE rn = 1)"
)
_COINS = (
    "coins AS (SELECT id, symbol, name, row_number() OVER (ORDER BY min(seq) ASC NULLS LAST, min(\"timestamp\"), id, symbol, name) "
    "AS crypto_key FROM kept GROUP BY id, symbol, name)"
)
_TIMES = (
    "times AS (SELECT \"timestamp\", row_number() OVER (ORDER BY min(seq) ASC NULLS LAST, \"timestamp\") AS date_key "
    "FROM kept GROUP BY \"timestamp\")"
)
STAR_CTES = f"WITH {_NORMALISED}, {_KEPT}, {_COINS}, {_TIMES}"

DEDUPE_SNAPSHOTS = f"WITH {_NORMALISED}, {_KEPT} SELECT id, symbol, name, \"timestamp\", collection_date, seq, {_M} FROM kept"

DISTINCT_MEMBERS = (
    f"WITH {_NORMALISED}, {_KEPT} SELECT id, symbol, name, min(seq) AS first_seq, min(\"timestamp\") AS first_timestamp "
    "FROM kept GROUP BY id, symbol, name"
)

DIM_CRYPTO = f"{STAR_CTES} SELECT id, symbol, name, crypto_key FROM coins"

DIM_DATE = f"{STAR_CTES} SELECT \"timestamp\", {calendar(chr(34) + 'timestamp' + chr(34))}, date_key FROM times"

_KEYED = (
    "keyed AS (SELECT k.*, c.crypto_key, t.date_key FROM kept k JOIN coins c USING (id, symbol, name) "
    "JOIN times t USING (\"timestamp\"))"
)
FACT_SNAPSHOT = f"{STAR_CTES}, {_KEYED} SELECT crypto_key, date_key, {_M} FROM keyed"

GOLD_STAR_SCHEMA = f"{STAR_CTES}, {_KEYED} SELECT id, symbol, name, \"timestamp\", crypto_key, date_key, {_M} FROM keyed"

JOIN_ENTITY_KEY = f"{STAR_CTES} SELECT k.id, k.\"timestamp\", c.crypto_key FROM kept k LEFT JOIN coins c USING (id, symbol, name)"

JOIN_TIME_KEY = f"{STAR_CTES} SELECT k.id, k.\"timestamp\", t.date_key FROM kept k LEFT JOIN times t USING (\"timestamp\")"

SINK_GOLD_TABLES = (
    f"{STAR_CTES}, {_KEYED} SELECT 'dim_crypto' AS table_name, DATE '2025-07-05' AS run_date, count(*) AS rows FROM coins "
    "UNION ALL SELECT 'dim_date', DATE '2025-07-05', count(*) FROM times "
    "UNION ALL SELECT 'fact', DATE '2025-07-05', count(*) FROM keyed"
)

DROP_NULL_KEYS = (
    "SELECT run_date, count(*) AS rows_in, count(*) FILTER (WHERE NOT (k)) AS rows_dropped, count(*) FILTER (WHERE k) AS rows_out "
    "FROM (SELECT run_date, (nullif(id, 'None') IS NOT NULL AND nullif(symbol, 'None') IS NOT NULL AND "
    "nullif(name, 'None') IS NOT NULL AND \"timestamp\" IS NOT NULL) AS k FROM silver_history) GROUP BY run_date"
)

_COMPARED = ", ".join(c for c in _SILVER_COLS.split(", ") if c not in ("run_date", "seq"))
DEDUPE_ROWS = (
    "WITH i AS (SELECT id, count(*) AS rows_in FROM silver_history GROUP BY id), "
    f"o AS (SELECT id, count(*) AS rows_out FROM (SELECT DISTINCT {_COMPARED} FROM silver_history) GROUP BY id) "
    "SELECT i.id, rows_in, rows_out FROM i JOIN o ON i.id IS NOT DISTINCT FROM o.id"
)

# Compat rules: None kept, rows deduplicated on every column but version and seq,
# coins looked up with the untrimmed name.
_COUNTED = (
    f"counted AS (SELECT DISTINCT {_COMPARED} FROM silver_history WHERE id IS NOT NULL AND symbol IS NOT NULL "
    "AND name IS NOT NULL AND \"timestamp\" IS NOT NULL)"
)
_MEMBERS = f"members AS (SELECT DISTINCT lower({trim('id')}) AS id, lower({trim('symbol')}) AS symbol, {trim('name')} AS name FROM counted)"
_LOOKED = (
    f"looked AS (SELECT c.*, lower({trim('c.id')}) AS nid, EXISTS (SELECT 1 FROM members m WHERE m.id = lower({trim('c.id')}) "
    f"AND m.symbol = lower({trim('c.symbol')}) AND m.name = c.name) AS coin_found, TRUE AS time_found FROM counted c)"
)
COMPAT_CTES = f"WITH {_COUNTED}, {_MEMBERS}, {_LOOKED}"

CHECK_REFERENTIAL_INTEGRITY = (
    f"{COMPAT_CTES} SELECT count(*) AS rows, count(*) FILTER (WHERE NOT coin_found) AS missing_crypto_key, "
    "count(*) FILTER (WHERE NOT time_found) AS missing_date_key, "
    "count(*) FILTER (WHERE NOT coin_found OR NOT time_found) AS orphans FROM looked"
)

DROP_ORPHAN_FACTS = (
    f"{COMPAT_CTES} SELECT nid AS id, count(*) FILTER (WHERE NOT coin_found) AS dropped, "
    "count(*) FILTER (WHERE coin_found) AS kept FROM looked GROUP BY nid HAVING count(*) FILTER (WHERE NOT coin_found) > 0"
)

GOLD_STAR_COMPAT = (
    f"{COMPAT_CTES}, s AS (SELECT count(*) AS silver_rows, count(*) FILTER (WHERE NOT coin_found) AS orphan_rows, "
    "count(DISTINCT \"timestamp\") AS dim_date_rows FROM looked) "
    "SELECT silver_rows, (SELECT count(*) FROM members) AS dim_crypto_rows, dim_date_rows, orphan_rows, "
    "silver_rows - orphan_rows AS fact_rows FROM s"
)

UNION_SILVER_VERSIONS = "SELECT run_date, id, \"timestamp\", collection_date, seq FROM silver_history"

SRC_SILVER_HISTORY = (
    "SELECT run_date, count(*) AS rows, count(*) FILTER (WHERE seq IS NULL) AS null_seq_rows, "
    "min(collection_date) AS min_collection_date, max(collection_date) AS max_collection_date FROM silver_history GROUP BY run_date"
)

ISO_WEEK = "SELECT DISTINCT date, CAST(year(date) AS INTEGER) AS year, CAST(week(date) AS INTEGER) AS week FROM silver_history"

VERSION_REPEAT_AUDIT = (
    f"WITH s AS (SELECT run_date, lower({trim('id')}) AS sid, \"timestamp\" FROM silver_history), "
    "f AS (SELECT sid, \"timestamp\", min(run_date) AS first_run FROM s GROUP BY sid, \"timestamp\"), "
    "d AS (SELECT DISTINCT run_date, sid, \"timestamp\" FROM s), "
    "v AS (SELECT d.run_date, count(*) AS snapshots, count(*) FILTER (WHERE d.run_date = f.first_run) AS new_snapshots "
    "FROM d JOIN f ON d.sid IS NOT DISTINCT FROM f.sid AND d.\"timestamp\" IS NOT DISTINCT FROM f.\"timestamp\" GROUP BY d.run_date), "
    "r AS (SELECT run_date, count(*) AS rows FROM s GROUP BY run_date) "
    "SELECT r.run_date, rows, snapshots, new_snapshots, snapshots - new_snapshots AS repeated FROM r JOIN v USING (run_date)"
)
