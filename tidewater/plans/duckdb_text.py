"""DuckDB fragments for the reference statements that state what the jobs return.

The statements run in DuckDB over the same tables (one view per table name) and are
written independently of the Spark plans, from the same rules.
"""

from __future__ import annotations

from tidewater.schema import CALENDAR, INTEGER_MEASURES, MEASURES

TRIM = r"'^[\s\p{Z}]+|[\s\p{Z}]+$'"
NUMBER = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
ISO = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$'"


def trim(x: str) -> str:
    return f"regexp_replace({x}, {TRIM}, '', 'g')"


def number(x: str) -> str:
    t = trim(x)
    return f"(CASE WHEN regexp_matches({t}, {NUMBER}) THEN TRY_CAST({t} AS DOUBLE) END)"


def measure(name: str, x: str | None = None) -> str:
    src = x or name
    if name in INTEGER_MEASURES:
        return f"CAST(floor({number(src)}) AS BIGINT)"
    return number(src)


def measures(prefix: str = "") -> str:
    return ", ".join(f"{measure(m, prefix + m)} AS {m}" for m in MEASURES)


def event_time(x: str) -> str:
    """UTC instant of ISO text as TIMESTAMPTZ; zoneless means UTC."""
    naive = f"TRY_CAST(regexp_replace(regexp_replace({x}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', ''), 'T', ' ') AS TIMESTAMP)"
    offset = (
        f"(CASE WHEN regexp_matches({x}, '[+-][0-9]{{2}}:[0-9]{{2}}$') THEN "
        f"(CASE WHEN substr({x}, -6, 1) = '-' THEN -1 ELSE 1 END) * "
        f"(CAST(substr({x}, -5, 2) AS INTEGER) * 60 + CAST(substr({x}, -2, 2) AS INTEGER)) ELSE 0 END)"
    )
    return f"(CASE WHEN regexp_matches({x}, {ISO}) THEN timezone('UTC', {naive} - to_minutes({offset})) END)"


def calendar(ts: str) -> str:
    """UTC calendar parts of a TIMESTAMPTZ, typed like Spark's."""
    u = f"timezone('UTC', {ts})"
    parts = {
        "date": f"CAST({u} AS DATE)",
        "year": f"CAST(year({u}) AS INTEGER)",
        "month": f"CAST(month({u}) AS INTEGER)",
        "day": f"CAST(day({u}) AS INTEGER)",
        "hour": f"CAST(hour({u}) AS INTEGER)",
        "minute": f"CAST(minute({u}) AS INTEGER)",
        "week": f"CAST(week({u}) AS INTEGER)",
        "quarter": f"CAST(quarter({u}) AS INTEGER)",
    }
    return ", ".join(f"{parts[c]} AS {c}" for c in CALENDAR)


def not_null(columns: list[str]) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in columns)


def typed_feed() -> str:
    """The feed typed as Silver types it, before the fill and the filter."""
    lu = event_time("last_updated")
    return (
        "SELECT ingest_date, page, pos, id, symbol, name, "
        f"{measures()}, {lu} AS last_updated, {lu} AS \"timestamp\", {calendar(lu)} FROM feed_records"
    )
