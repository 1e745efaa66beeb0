import datetime as dt
import json

import pytest

from tests.helpers import new_root, write_table
from tidewater.operators.clean import EmptyInputError
from tidewater.plans import ingest, warehouse

API_SCHEMA = (
    "request_id BIGINT, run_id BIGINT, requested_at TIMESTAMP, vs_currency STRING, order_by STRING, page INT, "
    "per_page INT, attempt INT, status_code INT, elapsed_ms INT, body STRING"
)


def page(n: int, start: int = 0) -> str:
    return json.dumps([{"id": f"c{start + i}", "last_updated": "2025-01-01T00:00:00Z"} for i in range(n)])


def api_root(spark, rows):
    root = new_root()
    full = [(i + 1, run, at, "usd", "market_cap_desc", pg, 3, att, st, 100, body) for i, (run, at, pg, att, st, body) in enumerate(rows)]
    write_table(spark.createDataFrame(full, API_SCHEMA), root, "api_responses")
    return root


T = dt.datetime(2025, 1, 1, 0, 5)


def test_full_then_short_page_in_page_order(spark):
    root = api_root(spark, [(1, T, 1, 1, 200, page(3)), (1, T, 2, 1, 200, page(1, 3)), (1, T, 3, 1, 200, "[]")])
    rows = ingest.src_market_pages(spark, root, 1).collect()
    assert [(r["page"], r["pos"], r["id"]) for r in rows] == [(1, 0, "c0"), (1, 1, "c1"), (1, 2, "c2"), (2, 0, "c3")]


def test_failing_page_raises(spark):
    # Made up for the test: a rate-limit error document that was never retried.
    root = api_root(spark, [(1, T, 1, 1, 200, page(3)), (1, T, 2, 1, 429, '{"status": {"error_code": 429}}')])
    with pytest.raises(ingest.IngestFailedError):
        ingest.src_market_pages(spark, root, 1).collect()


def test_retry_counts_and_later_run_replaces_same_day(spark):
    rows = [
        (1, T, 1, 1, 500, "<html>oops</html>"), (1, T, 1, 2, 200, page(2)),
        (2, T + dt.timedelta(hours=1), 1, 1, 200, page(1, 10)),
        (3, T + dt.timedelta(days=1), 1, 1, None, None),
    ]
    root = api_root(spark, rows)
    audit = {r["run_id"]: r for r in ingest.fetch_error_audit(spark, root).collect()}
    assert (audit[1]["attempts"], audit[1]["http_errors"], audit[1]["landed"], audit[1]["records"]) == (2, 1, True, 2)
    assert (audit[3]["timeouts"], audit[3]["landed"], audit[3]["records"]) == (1, False, 0)
    landed = ingest.ingest_market_pages(spark, root).collect()
    assert {(r["run_id"], r["id"]) for r in landed} == {(2, "c10")}


def test_first_page_empty_reads_as_no_rows(spark):
    root = api_root(spark, [(1, T, 1, 1, 200, "[]")])
    assert ingest.src_market_pages(spark, root, 1).collect() == []


@pytest.mark.parametrize(
    "body, bad, landed",
    [
        ('[{"id": "a"}] x', 1, False), ("[1][2]", 1, False), ('[{"id": "a", "id": "b"}]', 0, True),
        ('{"data": []}', 0, False), ("", 1, False), (None, 1, False), ('[{"p": NaN}]', 1, False),
    ],
)
def test_bodies_are_judged_alike_by_audit_and_ingest(spark, body, bad, landed):
    """Made up for the test: bodies that some JSON readers take and others refuse."""
    [row] = ingest.fetch_error_audit(spark, api_root(spark, [(1, T, 1, 1, 200, body)])).collect()
    assert (row["bad_bodies"], row["landed"], row["records"]) == (bad, landed, int(landed))


def test_daily_job_stops_before_any_overwrite_when_nothing_landed(spark, sf001):
    before = warehouse.market_api_to_warehouse(spark, sf001).count()
    root = api_root(spark, [(1, T, 1, 1, None, None), (2, T, 1, 1, 500, "<html>")])
    with pytest.raises(EmptyInputError):
        warehouse.market_api_to_warehouse(spark, root)
    assert warehouse.warehouse_rows(spark).count() == before > 0
