"""Reference statements (DuckDB) for the jobs in ``history``."""

from __future__ import annotations

from tidewater.plans.duckdb_text import not_null, typed_feed
from tidewater.plans.silver_sql import OTHERS, REQUIRED
from tidewater.schema import IDENTITY, MEASURES

_RECORD = ", ".join([*IDENTITY, *(m for m in MEASURES if m != "max_supply"), '"timestamp"'])

SILVER_HISTORY_FROM_FEED = (
    f"WITH typed AS ({typed_feed()}), "
    "days AS (SELECT DISTINCT ingest_date AS run_date FROM typed UNION SELECT DISTINCT run_date FROM silver_archive), "
    "all_rows AS (SELECT d.run_date, t.*, count(max_supply) OVER (PARTITION BY d.run_date) AS known FROM days d JOIN typed t ON t.ingest_date <= d.run_date), "
    f"rebuilt AS (SELECT * FROM all_rows WHERE {not_null(OTHERS)} AND (known > 0 OR {not_null(REQUIRED)})), "
    f"a AS (SELECT run_date, {_RECORD}, count(*) AS n FROM rebuilt GROUP BY ALL), "
    f"b AS (SELECT run_date, {_RECORD}, count(*) AS n FROM silver_archive GROUP BY ALL), "
    f"m AS (SELECT run_date, sum(least(a.n, b.n)) AS n FROM a JOIN b USING (run_date, {_RECORD}) GROUP BY run_date), "
    "ra AS (SELECT run_date, count(*) AS n FROM rebuilt GROUP BY run_date), "
    "rb AS (SELECT run_date, count(*) AS n FROM silver_archive GROUP BY run_date) "
    "SELECT d.run_date, coalesce(ra.n, 0) AS rebuilt_rows, coalesce(rb.n, 0) AS stored_rows, CAST(coalesce(m.n, 0) AS BIGINT) AS matched_rows, "
    "CAST(coalesce(ra.n, 0) - coalesce(m.n, 0) AS BIGINT) AS missing_rows, CAST(coalesce(rb.n, 0) - coalesce(m.n, 0) AS BIGINT) AS extra_rows "
    "FROM days d LEFT JOIN ra USING (run_date) LEFT JOIN rb USING (run_date) LEFT JOIN m USING (run_date)"
)

_CONTENT = ", ".join([*IDENTITY, *MEASURES, '"timestamp"', "seq"])
COMPACT_SILVER_HISTORY = (
    "WITH versions AS (SELECT run_date, row_number() OVER (ORDER BY run_date) AS number FROM (SELECT DISTINCT run_date FROM silver_history)), "
    f"counted AS (SELECT {_CONTENT}, run_date, count(*) AS copies FROM silver_history GROUP BY ALL), "
    f"placed AS (SELECT *, number - row_number() OVER (PARTITION BY {_CONTENT}, copies ORDER BY number) AS stretch FROM counted JOIN versions USING (run_date)) "
    f"SELECT {_CONTENT}, copies, min(run_date) AS first_run, max(run_date) AS last_run FROM placed GROUP BY {_CONTENT}, copies, stretch"
)
