"""Reference statements (DuckDB) for the Bronze and ingest jobs."""

from __future__ import annotations

_RECORDS = (
    "recs AS (SELECT d.path, json_extract_string(d.body, '$.ingestion_time') AS ingestion_time, "
    "CAST(json_extract(d.body, '$.page') AS INTEGER) AS page, CAST(r.pos - 1 AS INTEGER) AS pos, r.rec "
    "FROM bronze_docs d, LATERAL (SELECT unnest(range(1, CAST(coalesce(json_array_length(d.body, '$.data'), 0) AS BIGINT) + 1)) AS pos) p, "
    "LATERAL (SELECT p.pos, json_extract(d.body, '$.data[' || CAST(p.pos - 1 AS VARCHAR) || ']') AS rec) r)"
)

FLATTEN_ENVELOPE = f"WITH {_RECORDS} SELECT path, pos, array_to_string(list_sort(json_keys(rec)), ',') AS keys FROM recs"

SRC_BRONZE_JSON = (
    f"WITH {_RECORDS} SELECT path, ingestion_time, page, pos, json_extract_string(rec, '$.id') AS id, "
    "json_extract_string(rec, '$.last_updated') AS last_updated FROM recs"
)

SRC_LATEST_BRONZE = (
    f"WITH {_RECORDS} SELECT path, pos, json_extract_string(rec, '$.id') AS id FROM recs "
    "WHERE path = (SELECT path FROM bronze_docs ORDER BY modified_at DESC, path DESC LIMIT 1)"
)

UNION_BRONZE_BATCHES = (
    f"WITH {_RECORDS} SELECT path, pos, json_extract_string(rec, '$.id') AS id, "
    "row_number() OVER (ORDER BY path, pos) AS seq FROM recs"
)

NORMALIZE_COLUMN_NAMES = (
    f"WITH {_RECORDS}, k AS (SELECT unnest(json_keys(rec)) AS raw_name FROM recs) "
    "SELECT raw_name, replace(lower(raw_name), ' ', '_') AS clean_name, count(*) AS records FROM k GROUP BY raw_name"
)

BRONZE_SCHEMA_DRIFT = (
    f"WITH {_RECORDS}, k AS (SELECT path, pos, rec, unnest(json_keys(rec)) AS field FROM recs), "
    "v AS (SELECT CAST(strptime(substr(path, 1, 10), '%Y/%m/%d') AS DATE) AS date, field, "
    "CASE json_type(rec, '$.\"' || field || '\"') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' "
    "WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END AS t FROM k), "
    "daily AS (SELECT date, field, coalesce(string_agg(DISTINCT t, ',' ORDER BY t), 'null') AS types, count(*) AS records FROM v GROUP BY date, field), "
    "days AS (SELECT date, lag(date) OVER (ORDER BY date) AS before FROM (SELECT DISTINCT date FROM daily)), "
    "grid AS (SELECT d.date, d.before, f.field FROM days d, (SELECT DISTINCT field FROM daily) f) "
    "SELECT g.date, g.field, b.types AS types_before, n.types, coalesce(n.records, 0) AS records FROM grid g "
    "LEFT JOIN daily n ON n.date = g.date AND n.field = g.field LEFT JOIN daily b ON b.date = g.before AND b.field = g.field "
    "WHERE n.types IS DISTINCT FROM b.types"
)

DATE_PARTITION_PATH = (
    "SELECT path, CAST(strptime(substr(path, 1, 10), '%Y/%m/%d') AS DATE) AS day, "
    "strftime(CAST(strptime(substr(path, 1, 10), '%Y/%m/%d') AS DATE), '%Y/%m/%d') AS prefix FROM bronze_docs"
)

JSON_ENVELOPE_ROUNDTRIP = (
    "SELECT path, CAST(coalesce(json_array_length(body, '$.data'), 0) AS INTEGER) AS records, "
    "json_extract_string(body, '$.ingestion_time') AS ingestion_time, TRUE AS same FROM bronze_docs"
)

REQUIRE_NON_EMPTY = (
    "SELECT 'silver_from_feed' AS stage, count(*) AS rows FROM feed_records "
    "UNION ALL SELECT 'silver_from_bronze', CAST(sum(coalesce(json_array_length(body, '$.data'), 0)) AS BIGINT) FROM bronze_docs "
    "UNION ALL SELECT 'gold_from_silver', count(*) FROM silver_history"
)

# Latest attempt per (run, page); the run's pages up to the first short or empty one.
_PAGES = (
    "pages AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, page ORDER BY attempt DESC) AS rn "
    "FROM api_responses) WHERE rn = 1), "
    "judged AS (SELECT *, (status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY') IS TRUE AS ok, "
    "CASE WHEN (status_code = 200 AND json_valid(body) AND json_type(body) = 'ARRAY') IS TRUE THEN json_array_length(body) END AS n FROM pages), "
    "runs AS (SELECT run_id, min(requested_at) AS started_at FROM api_responses GROUP BY run_id), "
    "last AS (SELECT run_id, min(page) FILTER (WHERE ok AND n < per_page) AS last_page FROM judged GROUP BY run_id), "
    "outcome AS (SELECT r.run_id, r.started_at, CAST(timezone('UTC', r.started_at) AS DATE) AS ingest_date, l.last_page, "
    "coalesce(l.last_page IS NOT NULL AND (SELECT count(DISTINCT j.page) FROM judged j WHERE j.run_id = r.run_id AND j.ok AND j.page <= l.last_page) = l.last_page, FALSE) AS succeeded "
    "FROM runs r LEFT JOIN last l USING (run_id))"
)

FETCH_ERROR_AUDIT = (
    f"WITH {_PAGES}, a AS (SELECT run_id, CAST(count(DISTINCT page) AS INTEGER) AS pages, CAST(count(*) AS INTEGER) AS attempts, "
    "CAST(count(*) FILTER (WHERE status_code IS NOT NULL AND status_code <> 200) AS INTEGER) AS http_errors, "
    "CAST(count(*) FILTER (WHERE status_code IS NULL) AS INTEGER) AS timeouts, "
    "CAST(count(*) FILTER (WHERE status_code = 200 AND NOT json_valid(body)) AS INTEGER) AS bad_bodies FROM api_responses GROUP BY run_id), "
    "rec AS (SELECT j.run_id, sum(j.n) AS records FROM judged j JOIN outcome o USING (run_id) WHERE o.succeeded AND j.page <= o.last_page GROUP BY j.run_id) "
    "SELECT a.*, CAST(coalesce(rec.records, 0) AS BIGINT) AS records, o.succeeded AS landed FROM a JOIN outcome o USING (run_id) "
    "LEFT JOIN rec USING (run_id)"
)

_LANDED = (
    "winners AS (SELECT ingest_date, arg_max(run_id, (started_at, run_id)) AS run_id FROM outcome WHERE succeeded GROUP BY ingest_date), "
    "landed AS (SELECT j.run_id, w.ingest_date, j.page, j.body, o.started_at FROM judged j JOIN winners w USING (run_id) "
    "JOIN outcome o USING (run_id) WHERE j.page <= o.last_page), "
    "items AS (SELECT l.run_id, l.ingest_date, l.page, l.started_at, CAST(p.i AS INTEGER) AS pos, json_extract(l.body, '$[' || CAST(p.i AS VARCHAR) || ']') AS rec "
    "FROM landed l, LATERAL (SELECT unnest(range(0, CAST(json_array_length(l.body) AS BIGINT))) AS i) p)"
)

INGEST_MARKET_PAGES = (
    f"WITH {_PAGES}, {_LANDED} SELECT run_id, ingest_date, page, pos, json_extract_string(rec, '$.id') AS id, "
    "json_extract_string(rec, '$.last_updated') AS last_updated FROM items"
)

SINK_BRONZE_JSON = (
    f"WITH {_PAGES}, {_LANDED} SELECT ingest_date, page, strftime(timezone('UTC', started_at), '%Y-%m-%dT%H:%M:%S.%f') AS ingestion_time, "
    "CAST(count(*) AS INTEGER) AS records FROM items GROUP BY ingest_date, page, started_at"
)


def _field(name: str) -> str:
    """A record value by its normalised key (lower case, spaces to underscores)."""
    key = f"list_filter(json_keys(rec), lambda k: replace(lower(k), ' ', '_') = '{name}')[1]"
    return f"json_extract_string(rec, '$.\"' || {key} || '\"')"


def _bronze_silver() -> str:
    from tidewater.plans.duckdb_text import calendar, event_time, measure, not_null, trim
    from tidewater.schema import CALENDAR, CONTRACT_FIELDS, MEASURES

    required = CONTRACT_FIELDS + ['"timestamp"'] + CALENDAR
    lu = event_time("lu_raw")
    typed = (
        "typed AS (SELECT path, pos, "
        + ", ".join(f"{_field(c)} AS {c}" for c in ("id", "symbol", "name"))
        + ", "
        + ", ".join(f"{measure(m, _field(m))} AS {m}" for m in MEASURES)
        + f", {lu} AS last_updated, {lu} AS \"timestamp\", {calendar(lu)} FROM (SELECT *, {_field('last_updated')} AS lu_raw FROM recs))"
    )
    recs = (
        "recs AS (SELECT d.path, CAST(p.pos - 1 AS INTEGER) AS pos, json_extract(d.body, '$.data[' || CAST(p.pos - 1 AS VARCHAR) || ']') AS rec "
        "FROM bronze_docs d, LATERAL (SELECT unnest(range(1, CAST(coalesce(json_array_length(d.body, '$.data'), 0) AS BIGINT) + 1)) AS pos) p)"
    )
    silver = (
        "silver AS (SELECT * REPLACE (coalesce(max_supply, (SELECT median(max_supply) FROM typed)) AS max_supply), "
        "TIMESTAMPTZ '2025-07-01 00:10:00+00' AS collection_date FROM typed "
        f"WHERE {not_null([c for c in required if c != 'max_supply'])} "
        "AND coalesce(max_supply, (SELECT median(max_supply) FROM typed)) IS NOT NULL)"
    )
    norm = (
        f"norm AS (SELECT * REPLACE (lower({trim('id')}) AS id, lower({trim('symbol')}) AS symbol, {trim('name')} AS name) FROM silver)"
    )
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in ["path", "pos", "id", "symbol", "name"] + MEASURES)
    kept = (
        "kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, \"timestamp\" ORDER BY path DESC, pos DESC, "
        f"{order}) AS rn FROM norm) WHERE rn = 1)"
    )
    return f"WITH {recs}, {typed}, {silver}, {norm}, {kept}"


BRONZE_DOCS_TO_SILVER = _bronze_silver() + (
    " SELECT path, pos, id, symbol, name, current_price, market_cap, market_cap_rank, total_volume, high_24h, low_24h, "
    "price_change_24h, price_change_percentage_24h, circulating_supply, max_supply, ath, last_updated, \"timestamp\", "
    "date, year, month, day, hour, minute, week, quarter, collection_date FROM silver"
)

REPLAY_ALL_LAYERS = _bronze_silver() + (
    " SELECT 'silver' AS table_name, count(*) AS rows FROM silver "
    "UNION ALL SELECT 'dim_crypto', count(*) FROM (SELECT DISTINCT id, symbol, name FROM kept) "
    "UNION ALL SELECT 'dim_date', count(*) FROM (SELECT DISTINCT \"timestamp\" FROM kept) "
    "UNION ALL SELECT 'fact', count(*) FROM kept"
)

MARKET_API_TO_WAREHOUSE = _bronze_silver().replace("WITH ", f"WITH {_PAGES}, {_LANDED}, bronze_docs AS (SELECT strftime(ingest_date, '%Y/%m/%d') || printf('/%010d', page) AS path, '{{\"data\":' || body || '}}' AS body FROM landed), ", 1) + (
    ", coins AS (SELECT id, symbol, name, row_number() OVER (ORDER BY min((path, pos)), id, symbol, name) AS crypto_key FROM kept GROUP BY id, symbol, name), "
    "times AS (SELECT \"timestamp\", row_number() OVER (ORDER BY min((path, pos)), \"timestamp\") AS date_key FROM kept GROUP BY \"timestamp\") "
    "SELECT crypto_key, date_key, id, symbol, name, date, hour, minute, current_price, market_cap, market_cap_rank, total_volume, high_24h, low_24h, "
    "price_change_24h, price_change_percentage_24h, circulating_supply, max_supply, ath "
    "FROM kept JOIN coins USING (id, symbol, name) JOIN times USING (\"timestamp\")"
)

TABLE_SHAPES = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows, CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS columns FROM {t}"
    for t in ["feed_records", "bronze_docs", "api_responses", "silver_history", "gold_coin_versions", "gold_time_versions", "gold_fact_versions"]
)
