"""Reference statements (DuckDB) for the dashboard jobs in ``dashboards``."""

from __future__ import annotations

from tidewater.schema import CALENDAR, MEASURES

_M = ", ".join(MEASURES)
_VERSION = (
    "v AS (SELECT max(run_date) AS run_date FROM (SELECT DISTINCT run_date FROM gold_coin_versions "
    "INTERSECT SELECT DISTINCT run_date FROM gold_time_versions INTERSECT SELECT DISTINCT run_date FROM gold_fact_versions))"
)
_STAR = (
    "star AS (SELECT c.id, c.symbol, c.name, t.\"timestamp\", " + ", ".join(f"t.{c}" for c in CALENDAR)
    + ", f.crypto_key, f.date_key, " + ", ".join(f"f.{m}" for m in MEASURES)
    + " FROM gold_fact_versions f JOIN gold_coin_versions c ON c.crypto_key = f.crypto_key AND c.run_date = f.run_date "
    "JOIN gold_time_versions t ON t.date_key = f.date_key AND t.run_date = f.run_date WHERE f.run_date = (SELECT run_date FROM v))"
)
_LATEST_ORDER = "\"timestamp\" DESC, crypto_key DESC, date_key DESC, total_volume DESC, current_price DESC"
_LATEST = (
    "latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "
    f"{_LATEST_ORDER}) AS rn FROM star) WHERE rn = 1)"
)
STAR_CTES = f"WITH {_VERSION}, {_STAR}"
LATEST_CTES = f"{STAR_CTES}, {_LATEST}"

LATEST_SNAPSHOT_PER_COIN = f"{LATEST_CTES} SELECT id, symbol, name, \"timestamp\", crypto_key, date_key, {_M} FROM latest"

KPI_CARDS = (
    f"{LATEST_CTES} SELECT count(DISTINCT id) AS coins, sum(market_cap) AS total_market_cap, "
    "sum(total_volume) AS total_volume, avg(price_change_percentage_24h) AS avg_change_pct FROM latest"
)

PRICE_EVOLUTION = (
    f"{STAR_CTES} SELECT id, date, current_price FROM (SELECT id, date, current_price, row_number() OVER "
    f"(PARTITION BY id, date ORDER BY {_LATEST_ORDER}) AS rn FROM star) WHERE rn = 1"
)

TOP_BY_VOLUME = (
    f"{LATEST_CTES} SELECT CAST(row_number() OVER (ORDER BY total_volume DESC, id ASC) AS INTEGER) AS rank, id, total_volume "
    "FROM latest ORDER BY total_volume DESC, id ASC LIMIT 10"
)

PERFORMANCE_HEATMAP = (
    f"{STAR_CTES} SELECT id, date, avg(price_change_percentage_24h) AS avg_change_pct, count(*) AS snapshots "
    "FROM star GROUP BY id, date"
)

VOLUME_PRICE_SCATTER = f"{LATEST_CTES} SELECT id, total_volume, current_price FROM latest"

GLOBAL_FILTERS = (
    f"{STAR_CTES} SELECT id, \"timestamp\", crypto_key, date_key, current_price, total_volume FROM star "
    "WHERE date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31' AND lower(id) IN ('aurelia-usd', 'quorix', 'velmora-chain')"
)

COIN_HISTORY = (
    f"{STAR_CTES} SELECT \"timestamp\", current_price, total_volume, market_cap, price_change_percentage_24h "
    "FROM star WHERE id = 'quorix' ORDER BY \"timestamp\""
)

COIN_PROFILE = (
    f"{LATEST_CTES}, seen AS (SELECT id, min(\"timestamp\") AS first_seen, max(\"timestamp\") AS last_seen FROM star GROUP BY id) "
    "SELECT l.id, symbol, name, market_cap_rank, circulating_supply, max_supply, ath, first_seen, last_seen "
    "FROM latest l JOIN seen s USING (id)"
)

FILTERED_TOP_BY_VOLUME = (
    f"{STAR_CTES}, w AS (SELECT * FROM star WHERE date BETWEEN DATE '2025-04-01' AND DATE '2025-04-30'), "
    f"l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_LATEST_ORDER}) AS rn FROM w) WHERE rn = 1) "
    "SELECT CAST(row_number() OVER (ORDER BY total_volume DESC, id ASC) AS INTEGER) AS rank, id, total_volume FROM l "
    "ORDER BY total_volume DESC, id ASC LIMIT 10"
)

SRC_LATEST_GOLD = (
    f"WITH {_VERSION} SELECT 'gold_coin_versions' AS table_name, (SELECT run_date FROM v) AS run_date, count(*) AS rows "
    "FROM gold_coin_versions WHERE run_date = (SELECT run_date FROM v) "
    "UNION ALL SELECT 'gold_time_versions', (SELECT run_date FROM v), count(*) FROM gold_time_versions WHERE run_date = (SELECT run_date FROM v) "
    "UNION ALL SELECT 'gold_fact_versions', (SELECT run_date FROM v), count(*) FROM gold_fact_versions WHERE run_date = (SELECT run_date FROM v)"
)

PROJECT_FACT = f"WITH {_VERSION} SELECT crypto_key, date_key, {_M} FROM gold_fact_versions WHERE run_date = (SELECT run_date FROM v)"

CONFORM_FOR_WAREHOUSE = (
    f"WITH {_VERSION} SELECT date_key AS DATE_KEY, CAST(date AS DATE) AS DATE, "
    + ", ".join(f"{c} AS {c.upper()}" for c in CALENDAR if c != "date")
    + " FROM gold_time_versions WHERE run_date = (SELECT run_date FROM v)"
)

PREVIEW_ROWS = (
    f"WITH {_VERSION}, d AS (SELECT date_key FROM gold_time_versions WHERE run_date = (SELECT run_date FROM v) ORDER BY date_key LIMIT 5), "
    "f AS (SELECT crypto_key, date_key, total_volume FROM gold_fact_versions WHERE run_date = (SELECT run_date FROM v) "
    "ORDER BY crypto_key, date_key, total_volume LIMIT 5) "
    "SELECT 'dim_date' AS table_name, CAST(row_number() OVER (ORDER BY date_key) AS INTEGER) AS position, "
    "CAST(NULL AS BIGINT) AS crypto_key, date_key FROM d "
    "UNION ALL SELECT 'fact', CAST(row_number() OVER (ORDER BY crypto_key, date_key, total_volume) AS INTEGER), crypto_key, date_key FROM f"
)

_WAREHOUSE_SOURCES = (
    f"WITH {_VERSION}, s AS (SELECT 'DIM_CRYPTO' AS table_name, count(*) AS n FROM gold_coin_versions WHERE run_date = (SELECT run_date FROM v) "
    "UNION ALL SELECT 'DIM_DATE', count(*) FROM gold_time_versions WHERE run_date = (SELECT run_date FROM v) "
    "UNION ALL SELECT 'FACT_CRYPTO_SNAPSHOT', count(*) FROM gold_fact_versions WHERE run_date = (SELECT run_date FROM v))"
)
PUBLISH_WAREHOUSE = f"{_WAREHOUSE_SOURCES} SELECT table_name, (SELECT run_date FROM v) AS run_date, n AS source_rows, n AS loaded_rows FROM s"
SINK_FULL_REFRESH = f"{_WAREHOUSE_SOURCES} SELECT table_name, n AS rows FROM s"
VALIDATE_LOAD_COUNTS = f"{_WAREHOUSE_SOURCES} SELECT table_name, n AS source_rows, n AS loaded_rows, TRUE AS matches FROM s"
VALIDATE_LOADED_DATES = (
    f"WITH {_VERSION}, d AS (SELECT DISTINCT CAST(date AS DATE) AS DATE FROM gold_time_versions WHERE run_date = (SELECT run_date FROM v)) "
    "SELECT DATE, CAST(row_number() OVER (ORDER BY DATE) AS INTEGER) AS position FROM d"
)

DAILY_MARKET_TOTALS = (
    f"{STAR_CTES}, c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, date ORDER BY {_LATEST_ORDER}) AS rn "
    "FROM star) WHERE rn = 1) SELECT date, count(*) AS coins, sum(market_cap) AS total_market_cap, "
    "sum(total_volume) AS total_volume FROM c GROUP BY date"
)

MARKET_CAP_SHARE = (
    f"{LATEST_CTES} SELECT id, market_cap, market_cap / (SELECT sum(market_cap) FROM latest) AS share FROM latest"
)

MARKET_INDEX = (
    f"{STAR_CTES}, caps AS (SELECT id, date, market_cap FROM (SELECT id, date, market_cap, row_number() OVER "
    f"(PARTITION BY id, date ORDER BY {_LATEST_ORDER}) AS rn FROM star) WHERE rn = 1 AND market_cap > 0 AND isfinite(market_cap)), "
    "held AS (SELECT d.date, c.id, arg_max(c.market_cap, c.date) AS now FROM (SELECT DISTINCT date FROM caps) d "
    "JOIN caps c ON c.date <= d.date GROUP BY d.date, c.id), "
    'pairs AS (SELECT *, lag(now) OVER (PARTITION BY id ORDER BY date) AS "then" FROM held), '
    'totals AS (SELECT date, count(*) AS coins, sum(now) AS total_cap, '
    'coalesce(sum(now) FILTER ("then" IS NOT NULL) / sum("then"), 1) AS ratio FROM pairs GROUP BY date) '
    "SELECT date, coins, total_cap, 100 * product(ratio) OVER (ORDER BY date) AS index_value FROM totals"
)

_ROW = ", ".join(["id", "symbol", "name", '"timestamp"', *MEASURES])
LOAD_WAREHOUSE_CHANGES = (
    "WITH v AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS n FROM (SELECT run_date FROM gold_coin_versions "
    "INTERSECT SELECT run_date FROM gold_time_versions INTERSECT SELECT run_date FROM gold_fact_versions)), "
    f"held AS (SELECT n, {_ROW}, count(*) AS copies FROM gold_fact_versions JOIN v USING (run_date) "
    f"JOIN gold_coin_versions USING (run_date, crypto_key) JOIN gold_time_versions USING (run_date, date_key) GROUP BY n, {_ROW}), "
    f"both_sides AS (SELECT n, {_ROW}, copies AS own, 0 AS earlier FROM held UNION ALL "
    f"SELECT n + 1, {_ROW}, 0, copies FROM held WHERE n < (SELECT max(n) FROM v)), "
    f"compared AS (SELECT n, sum(own) AS own, sum(earlier) AS earlier FROM both_sides GROUP BY n, {_ROW}), "
    "changes AS (SELECT n, sum(own) AS fact_rows, sum(least(own, earlier)) AS kept_rows, sum(greatest(own - earlier, 0)) AS added_rows, "
    "sum(greatest(earlier - own, 0)) AS removed_rows FROM compared GROUP BY n), "
    "coins AS (SELECT n, count(*) AS new_coins FROM (SELECT min(n) AS n FROM gold_coin_versions JOIN v USING (run_date) GROUP BY id, symbol, name) GROUP BY n), "
    'times AS (SELECT n, count(*) AS new_times FROM (SELECT min(n) AS n FROM gold_time_versions JOIN v USING (run_date) GROUP BY "timestamp") GROUP BY n) '
    "SELECT run_date, " + ", ".join(f"CAST(coalesce({c}, 0) AS BIGINT) AS {c}" for c in ("fact_rows", "kept_rows", "added_rows", "removed_rows", "new_coins", "new_times"))
    + " FROM v LEFT JOIN changes USING (n) LEFT JOIN coins USING (n) LEFT JOIN times USING (n)"
)
