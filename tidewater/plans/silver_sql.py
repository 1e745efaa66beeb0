"""Reference statements (DuckDB) for the feed jobs in ``silver``.

Each constant states, as one SELECT over the tables, what the job of the same name
returns.
"""

from __future__ import annotations

from tidewater.plans.duckdb_text import event_time, measure, not_null, number, trim, typed_feed
from tidewater.schema import CALENDAR, CONTRACT_FIELDS, IDENTITY, MEASURES

REQUIRED = CONTRACT_FIELDS + ["\"timestamp\""] + CALENDAR
OTHERS = [c for c in REQUIRED if c != "max_supply"]
RUN_TS = "TIMESTAMPTZ '2025-07-01 00:10:00+00'"

_TYPED = f"typed AS ({typed_feed()})"
_FILL = "fill AS (SELECT median(max_supply) AS m FROM typed)"
_FILLED = (
    "filled AS (SELECT * REPLACE (coalesce(max_supply, (SELECT m FROM fill)) AS max_supply) FROM typed)"
)
_SILVER = f"silver AS (SELECT *, {RUN_TS} AS collection_date FROM filled WHERE {not_null(REQUIRED)})"
SILVER_CTES = f"WITH {_TYPED}, {_FILL}, {_FILLED}, {_SILVER}"

SILVER_TABLE = f"{SILVER_CTES} SELECT * FROM silver"

CAST_STRINGS = "SELECT ingest_date, page, pos, id, symbol, name FROM feed_records"

COERCE_NUMERICS = "SELECT ingest_date, page, pos, " + ", ".join(f"{measure(m)} AS {m}" for m in MEASURES) + " FROM feed_records"

COERCE_TIMESTAMPS = f"SELECT ingest_date, page, pos, last_updated AS raw, {event_time('last_updated')} AS last_updated FROM feed_records"

STAMP_AUDIT_COLUMNS = f"SELECT ingest_date, page, pos, {event_time('last_updated')} AS \"timestamp\", {RUN_TS} AS collection_date FROM feed_records"

CALENDAR_PARTS = f"WITH {_TYPED} SELECT ingest_date, page, pos, \"timestamp\", {', '.join(CALENDAR)} FROM typed WHERE \"timestamp\" IS NOT NULL"

NORMALIZE_KEYS = (
    "SELECT DISTINCT id AS raw_id, symbol AS raw_symbol, name AS raw_name, "
    f"lower({trim('id')}) AS id, lower({trim('symbol')}) AS symbol, {trim('name')} AS name FROM feed_records"
)

IMPUTE_MEDIAN = (
    f"WITH v AS (SELECT ingest_date, page, pos, id, max_supply AS raw, {number('max_supply')} AS max_supply FROM feed_records) "
    "SELECT ingest_date, page, pos, id, raw, coalesce(max_supply, (SELECT median(max_supply) FROM v)) AS max_supply FROM v"
)

DROP_INCOMPLETE_ROWS = (
    f"WITH {_TYPED}, {_FILL}, {_FILLED} SELECT count(*) AS rows_before, "
    f"count(*) - count(*) FILTER (WHERE {not_null(REQUIRED)}) AS rows_dropped, "
    f"count(*) FILTER (WHERE {not_null(REQUIRED)}) AS rows_after FROM filled"
)

PROFILE_TIME_RANGE = (
    f"WITH {_TYPED} SELECT min(last_updated) AS min_time, max(last_updated) AS max_time, "
    "count(DISTINCT last_updated) AS distinct_times, count(*) FILTER (WHERE last_updated IS NULL) AS unparsed FROM typed"
)

_PROFILED = IDENTITY + MEASURES + ["last_updated", "\"timestamp\""] + CALENDAR
PROFILE_NULLS = (
    f"WITH {_TYPED}, c AS (SELECT "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _PROFILED)
    + " FROM typed) SELECT column_name, nulls FROM (UNPIVOT c ON "
    + ", ".join(_PROFILED)
    + " INTO NAME column_name VALUE nulls) WHERE nulls > 0"
)

_SKEW = (
    "CASE WHEN count(max_supply) < 3 THEN NULL WHEN min(max_supply) = max(max_supply) THEN 0.0 "
    "ELSE skewness(max_supply) END"
)
PROFILE_SKEWNESS = (
    f"WITH {_TYPED}, s AS (SELECT count(max_supply) AS n, {_SKEW} AS skewness FROM typed) "
    "SELECT n, skewness, CASE WHEN abs(skewness) > 1 THEN 'median' ELSE 'mean' END AS recommendation FROM s"
)

EXACT_MEDIAN = f"WITH {_TYPED} SELECT count(max_supply) AS n, median(max_supply) AS median FROM typed"

CLEANING_ROW_AUDIT = (
    f"WITH {_TYPED}, {_FILL}, {_FILLED} SELECT ingest_date, count(*) AS rows_in, "
    "count(*) FILTER (WHERE \"timestamp\" IS NULL) AS bad_time, "
    f"count(*) FILTER (WHERE \"timestamp\" IS NOT NULL AND NOT ({not_null(REQUIRED)})) AS other_dropped, "
    f"count(*) FILTER (WHERE {not_null(REQUIRED)}) AS rows_kept FROM filled GROUP BY ingest_date"
)

PROFILE_CALENDAR_COUNTS = (
    f"{SILVER_CTES} SELECT count(DISTINCT date) AS dates, CAST(count(DISTINCT hour) AS INTEGER) AS hours, "
    "CAST(count(DISTINCT minute) AS INTEGER) AS minutes FROM silver"
)

SILVER_QUALITY_REPORT = (
    f"WITH {_TYPED}, {_FILL}, {_FILLED}, p AS (SELECT count(*) AS rows_in, "
    + " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in CONTRACT_FIELDS)
    + f" AS null_cells, min(last_updated) AS min_time, max(last_updated) AS max_time, {_SKEW} AS skewness FROM typed), "
    f"k AS (SELECT count(*) AS rows_kept, count(DISTINCT date) AS dates FROM filled WHERE {not_null(REQUIRED)}) "
    "SELECT rows_in, rows_kept, null_cells, min_time, max_time, skewness, "
    "CASE WHEN abs(skewness) > 1 THEN 'median' ELSE 'mean' END AS recommendation, (SELECT m FROM fill) AS fill, dates FROM p, k"
)

SORTED_DISTINCT_VALUES = (
    f"{SILVER_CTES}, v AS ("
    "SELECT DISTINCT 'date' AS kind, strftime(date, '%Y-%m-%d') AS value, CAST(epoch(date) AS BIGINT) AS ord FROM silver "
    "UNION ALL SELECT DISTINCT 'hour', CAST(hour AS VARCHAR), hour FROM silver "
    "UNION ALL SELECT DISTINCT 'minute', CAST(minute AS VARCHAR), minute FROM silver) "
    "SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY ord) AS INTEGER) AS position FROM v"
)

COLLECTION_SLOTS = (
    f"{SILVER_CTES}, s AS (SELECT DISTINCT date, hour, minute FROM silver) "
    "SELECT date, hour, minute, row_number() OVER (ORDER BY hour, minute, date) AS position FROM s"
)

_CLEAN_ID = f"lower({trim('id')})"
COIN_NAME_CHANGES = (
    f"WITH r AS (SELECT {_CLEAN_ID} AS id, {trim('name')} AS name, {event_time('last_updated')} AS t FROM feed_records), "
    "k AS (SELECT * FROM r WHERE id IS NOT NULL AND id <> '' AND name IS NOT NULL AND name <> '' AND t IS NOT NULL), "
    "g AS (SELECT id, name, min(t) AS first_seen, max(t) AS last_seen, count(*) AS rows FROM k GROUP BY id, name) "
    "SELECT * FROM g WHERE id IN (SELECT id FROM g GROUP BY id HAVING count(*) >= 2)"
)

INGEST_LAG_PROFILE = (
    f"WITH r AS (SELECT ingest_date, {event_time('ingestion_time')} AS landed, {event_time('last_updated')} AS event FROM feed_records), "
    "l AS (SELECT ingest_date, (epoch_us(landed) - epoch_us(event)) / 1e6 AS lag FROM r WHERE landed IS NOT NULL AND event IS NOT NULL) "
    "SELECT ingest_date, count(*) AS rows, count(*) FILTER (WHERE lag > 86400) AS late_rows, "
    "CAST(trunc(max(lag)) AS BIGINT) AS max_lag_seconds, CAST(trunc(min(lag)) AS BIGINT) AS min_lag_seconds FROM l GROUP BY ingest_date"
)

SURROGATE_KEYS = (
    f"WITH r AS (SELECT {_CLEAN_ID} AS id, ingest_date, page, pos FROM feed_records), "
    "f AS (SELECT id, arg_min(ingest_date, (ingest_date, page, pos)) AS first_ingest_date, "
    "arg_min(page, (ingest_date, page, pos)) AS first_page, arg_min(pos, (ingest_date, page, pos)) AS first_pos "
    "FROM r WHERE id IS NOT NULL AND id <> '' GROUP BY id) "
    "SELECT *, row_number() OVER (ORDER BY first_ingest_date, first_page, first_pos, id) AS coin_key FROM f"
)

DAILY_VERSION_REPLAY = (
    f"WITH {_TYPED}, days AS (SELECT DISTINCT ingest_date AS run_date FROM typed), "
    "v AS (SELECT d.run_date, t.* FROM days d JOIN typed t ON t.ingest_date <= d.run_date), "
    "m AS (SELECT run_date, count(*) AS rows_in, median(max_supply) AS fill, "
    f"count(*) FILTER (WHERE {not_null(OTHERS)}) AS c_others, "
    f"count(*) FILTER (WHERE {not_null(REQUIRED)}) AS c_all FROM v GROUP BY run_date) "
    "SELECT run_date, rows_in, CASE WHEN fill IS NULL THEN c_all ELSE c_others END AS rows_kept, fill AS max_supply_fill FROM m"
)


SINK_SILVER_PARQUET = (
    f"{SILVER_CTES} SELECT DATE '2025-07-01' AS run_date, count(*) AS rows FROM silver "
    "UNION ALL SELECT DATE '2025-07-02', (SELECT count(*) FROM silver)"
)
