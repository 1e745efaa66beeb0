import datetime as dt
import json
import os

import pytest

from tests.helpers import new_root
from tidewater.plans import ingest
from tidewater.sinks.bronze import read_envelopes
from tidewater.sources.market_api import IngestFailedError, read_market_run


def pages_dir(bodies: dict[int, str]) -> str:
    root = new_root()
    for page, body in bodies.items():
        with open(os.path.join(root, f"page-{page}.json"), "w") as fh:
            fh.write(body)
    return "file://" + root + "/page-{page}.json"


def records(n: int, start: int = 0) -> str:
    return json.dumps([{"id": f"c{start + i}", "last_updated": "2025-01-01T00:00:00Z", "p": 8.497e-05} for i in range(n)])


def test_pages_read_in_parallel_and_stop_at_short_page(spark):
    url = pages_dir({1: records(2), 2: records(1, 2), 3: "[]"})
    rows = read_market_run(spark, url, per_page=2, max_pages=4).collect()
    assert [(r["page"], r["pos"], r["id"]) for r in rows] == [(1, 0, "c0"), (1, 1, "c1"), (2, 0, "c2")]
    assert '"p": 8.497e-05' in rows[0]["record"]


def test_missing_page_before_the_end_raises(spark):
    # Made up for the test: page 2 is absent, as a failed call would leave it.
    url = pages_dir({1: records(2), 3: "[]"})
    with pytest.raises(IngestFailedError):
        read_market_run(spark, url, per_page=2, max_pages=3)


def test_invalid_body_raises(spark):
    # Made up for the test: a body cut off mid-array.
    url = pages_dir({1: '[{"id": "a"}, {"id"'})
    with pytest.raises(IngestFailedError):
        read_market_run(spark, url, per_page=2, max_pages=1)


def test_a_set_number_of_pages_may_end_with_a_full_one(spark):
    url = pages_dir({1: records(2), 2: records(2, 2), 3: records(2, 4)})
    assert read_market_run(spark, url, per_page=2, max_pages=1).count() == 2
    assert read_market_run(spark, url, per_page=2, max_pages=2).count() == 4


def test_a_run_without_records_reads_as_no_rows(spark):
    assert read_market_run(spark, pages_dir({1: "[]"}), per_page=2).collect() == []


START = dt.datetime(2025, 1, 1, 23, 30, tzinfo=dt.timezone.utc)


def runs_dir(bodies: dict[tuple[int, int], str]) -> str:
    root = new_root()
    for (run, page), body in bodies.items():
        with open(os.path.join(root, f"{run}-{page}.json"), "w") as fh:
            fh.write(body)
    return "file://" + root + "/{run_id}-{page}.json"


def stored_ids(spark, bronze):
    return {(str(r["ingest_date"]), r["page"]): [json.loads(x)["id"] for x in r["data"]] for r in read_envelopes(spark, bronze).collect()}


def test_live_runs_land_one_after_the_other(spark):
    """Made up for the test: run 3 lacks a page, run 4 is empty, run 5 has a body that is no array."""
    url = runs_dir({
        (1, 1): records(2), (1, 2): records(1, 2), (2, 1): records(1, 10), (3, 1): records(2),
        (4, 1): "[]", (5, 1): '{"status": 1}', (6, 1): '[{"id": " A ", "symbol": null, "last_updated": "x"}]',
    })
    hour = dt.timedelta(hours=1)
    starts = {6: START + hour, 1: START - 2 * hour, 2: START - hour, 3: START, 4: START + 2 * hour, 5: START + 30 * hour}
    bronze = new_root() + "/bronze"
    held = ingest.ingest_live_runs(spark, url, starts, bronze, per_page=2)
    assert sorted((r["run_id"], str(r["ingest_date"]), r["page"], r["pos"], r["id"]) for r in held.collect()) == [
        (1, "2025-01-01", 1, 0, "c0"), (1, "2025-01-01", 1, 1, "c1"), (1, "2025-01-01", 2, 0, "c2"),
        (2, "2025-01-01", 1, 0, "c10"), (6, "2025-01-02", 1, 0, " A "),
    ]
    assert stored_ids(spark, bronze) == {("2025-01-01", 1): ["c10"], ("2025-01-02", 1): [" A "]}


def test_a_failed_single_run_raises_and_changes_nothing(spark):
    url = runs_dir({(1, 1): records(1), (2, 1): records(2), (3, 1): "[]"})
    bronze = new_root() + "/bronze"
    ingest.land_run(spark, url, 1, START, bronze, per_page=2)
    for run in (2, 3):
        with pytest.raises(IngestFailedError):
            ingest.land_run(spark, url, run, START, bronze, per_page=2)
    assert stored_ids(spark, bronze) == {("2025-01-01", 1): ["c0"]}


def test_runs_of_one_day_do_not_land_together(spark):
    with pytest.raises(ValueError):
        ingest.land_runs(spark, "file:///none/{page}", {1: START, 2: START}, new_root())
