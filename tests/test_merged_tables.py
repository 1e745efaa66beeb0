"""Tables merged by key, and staging that follows replaced documents."""

import datetime as dt
import json
import os

import pytest

from tests.helpers import new_root
from tidewater.operators.clean import EmptyInputError
from tidewater.schema import MEASURES
from tidewater.streaming.documents import StagedDocuments
from tidewater.streaming.merged import MergedTable


def frame(spark, rows):
    return spark.createDataFrame(rows, "id STRING, n INT")


def content(table, spark):
    return sorted(tuple(r) for r in table.current(spark).collect())


def test_a_batch_replaces_the_rows_of_its_keys_and_only_their_buckets(spark):
    table = MergedTable(new_root() + "/t", "id STRING, n INT", ["id"], buckets=8).create(spark)
    first = frame(spark, [(f"k{i}", i) for i in range(20)] + [("k1", 100), (None, 5)])
    table.merge(first, first, 0)
    files = set(table.current(spark).inputFiles())
    changed = frame(spark, [("k1", 7), ("k3", 0), (None, 6)])
    table.merge(changed, changed.where("n > 0"), 3)  # k3 has no rows any more
    found = {(r["id"], r["n"]) for r in table.current(spark).collect()}
    assert found == {(f"k{i}", 7 if i == 1 else i) for i in range(20) if i != 3} | {(None, 6)}
    assert 0 < len(files & set(table.current(spark).inputFiles()))


def test_a_batch_is_merged_once_and_a_stopped_one_changes_nothing(spark, monkeypatch):
    table = MergedTable(new_root() + "/t", "id STRING, n INT", ["id"], buckets=2).create(spark)
    one, two = frame(spark, [("a", 1)]), frame(spark, [("a", 2)])
    table.merge(one, one, 0)
    table.merge(two, two, 0)
    assert content(table, spark) == [("a", 1)]
    places = table._places
    # Made up for the test: the run ends after the rows are written and before they count.
    monkeypatch.setattr(type(spark), "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        table.merge(two, two, 1)
    monkeypatch.undo()
    assert content(table, spark) == [("a", 1)] and places(spark)[0] == 0
    table.merge(two, two, 1)
    table.merge(two, two.where("false"), 2)
    assert content(table, spark) == []


def store(root, path, supplies, time):
    """Write a document with one record per value of ``supplies``."""
    record = {m: 1.5 for m in MEASURES} | {"symbol": "a", "name": "A", "last_updated": "2025-01-01T00:00:00Z"}
    data = [{**record, "id": f"{path}-{i}", "max_supply": supply} for i, supply in enumerate(supplies)]
    target = os.path.join(root, path)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "w") as fh:
        json.dump({"ingestion_time": "2025-01-01T00:00:00", "page": 1, "data": data}, fh)
    os.utime(target, (time, time))


def test_replaced_documents_leave_nothing_behind(spark):
    root = new_root()
    bronze, run_ts = f"{root}/bronze", dt.datetime(2025, 1, 5, tzinfo=dt.timezone.utc)
    staged = lambda: StagedDocuments(spark, bronze, f"{root}/staging", buckets=4)  # as after a restart
    staged().refresh()
    with pytest.raises(EmptyInputError):
        staged().write_silver(f"{root}/silver", run_ts)
    store(bronze, "2025/01/01/a.json", [10, 20, 90, None], 100)
    store(bronze, "2025/01/01/b.json", [30], 100)
    staged().refresh()
    assert staged().max_supply_median() == 25
    store(bronze, "2025/01/01/a.json", [None, 50], 200)  # shrinks
    store(bronze, "2025/01/02/c.json", [], 200)
    staged().refresh()
    staged().refresh()
    silver = staged().write_silver(f"{root}/silver", run_ts).select("path", "pos", "max_supply").collect()
    assert sorted(map(tuple, silver)) == [("2025/01/01/a.json", 0, 40.0), ("2025/01/01/a.json", 1, 50.0), ("2025/01/01/b.json", 0, 30.0)]
    store(bronze, "2025/01/01/b.json", [], 300)
    staged().refresh()
    assert staged().max_supply_median() == 50
