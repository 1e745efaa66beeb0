import datetime as dt
import json
import os

import pytest

from tests.helpers import new_root, write_table
from tidewater.functions.json_raw import array_element_texts, data_field_texts
from tidewater.operators import records
from tidewater.plans import bronze
from tidewater.sources.bronze import read_documents

DOCS_SCHEMA = "path STRING, modified_at TIMESTAMP, size_bytes BIGINT, body STRING"
FIELDS = ["id", "symbol", "name", "current_price", "market_cap", "market_cap_rank", "total_volume", "high_24h",
          "low_24h", "price_change_24h", "price_change_percentage_24h", "circulating_supply", "max_supply", "ath",
          "last_updated"]


def record(coin: str, **extra) -> dict:
    rec = {f: 1 for f in FIELDS}
    rec.update({"id": coin, "symbol": coin[:3], "name": coin.title(), "last_updated": "2025-01-01T00:00:00Z"})
    rec.update(extra)
    return rec


def docs_root(spark, docs: list[tuple[str, dt.datetime, str]]) -> str:
    root = new_root()
    rows = [(p, m, len(b.encode()), b) for p, m, b in docs]
    write_table(spark.createDataFrame(rows, DOCS_SCHEMA), root, "bronze_docs")
    return root


T0 = dt.datetime(2025, 1, 1, 0, 10)


def test_documents_without_data_yield_nothing(spark):
    root = docs_root(spark, [
        ("2025/01/01/raw-00001.json", T0, json.dumps({"ingestion_time": "x", "status": {"error": 1}})),
        ("2025/01/02/raw-00001.json", T0, json.dumps({"ingestion_time": "x", "page": 1, "data": []})),
        ("2025/01/03/raw-00001.json", T0, json.dumps({"ingestion_time": "x", "page": 1, "data": [record("a")]}, indent=4)),
    ])
    assert [(r["path"], r["pos"]) for r in bronze.src_bronze_json(spark, root).collect()] == [("2025/01/03/raw-00001.json", 0)]


def test_truncated_document_raises(spark):
    # Made up for the test: a document cut off mid-record.
    root = docs_root(spark, [("2025/01/01/raw-00001.json", T0, '{"ingestion_time": "x", "data": [{"id": "a", "cur')])
    with pytest.raises(Exception):
        bronze.src_bronze_json(spark, root).collect()


def test_key_names_normalised_and_collisions_raise(spark):
    ok = record("a")
    del ok["current_price"]
    ok["Current Price"] = 2.5
    ok["marketCap"] = 7
    root = docs_root(spark, [("2025/01/01/raw-00001.json", T0, json.dumps({"data": [ok]}))])
    names = {r["raw_name"]: r["clean_name"] for r in bronze.normalize_column_names(spark, root).collect()}
    assert names["Current Price"] == "current_price" and names["marketCap"] == "marketcap"
    silver = bronze.bronze_docs_to_silver(spark, root).first()
    assert silver["current_price"] == 2.5
    clash = record("b", **{"Current Price": 3})
    root = docs_root(spark, [("2025/01/01/raw-00001.json", T0, json.dumps({"data": [clash]}))])
    with pytest.raises(records.ColumnNameCollisionError):
        bronze.normalize_column_names(spark, root)


def test_field_absent_from_one_record_is_null_absent_from_all_raises(spark):
    partial = record("b")
    del partial["ath"]
    root = docs_root(spark, [("2025/01/01/raw-00001.json", T0, json.dumps({"data": [record("a"), partial]}))])
    rows = {r["id"]: r["ath"] for r in bronze.select_contract(spark, root).collect()}
    assert rows == {"a": "1", "b": None}
    assert [r["id"] for r in bronze.bronze_docs_to_silver(spark, root).collect()] == ["a"]
    gone = [record("a"), record("b")]
    for r in gone:
        del r["ath"]
    root = docs_root(spark, [("2025/01/01/raw-00001.json", T0, json.dumps({"data": gone}))])
    with pytest.raises(records.MissingFieldError):
        bronze.select_contract(spark, root)


def test_values_as_written(spark):
    body = '{"data": [{"id": "a", "price": 8.497e-05, "rank": 3, "big": 12345678901234567890, "s": "n/a", "z": null}]}'
    assert data_field_texts(body)[0] == [
        {"key": "id", "value": "a"}, {"key": "price", "value": "8.497e-05"}, {"key": "rank", "value": "3"},
        {"key": "big", "value": "12345678901234567890"}, {"key": "s", "value": "n/a"}, {"key": "z", "value": None},
    ]
    assert array_element_texts('[ {"a": 1.0} , {"b":[2]} ]') == ['{"a": 1.0}', '{"b":[2]}']
    assert array_element_texts("[]") == []
    # Made up for the test: an array cut off mid-element, and an error document.
    assert array_element_texts('[{"a": 1}, {"b"') is None
    assert array_element_texts('{"status": 429}') is None


def test_latest_modified_document_wins_over_path_order(spark):
    root = docs_root(spark, [
        ("2025/01/01/raw-00001.json", T0 + dt.timedelta(days=5), json.dumps({"data": [record("old")]})),
        ("2025/01/03/raw-00001.json", T0, json.dumps({"data": [record("new")]})),
    ])
    assert [r["id"] for r in bronze.src_latest_bronze(spark, root).collect()] == ["old"]


def test_files_read_recursively_with_relative_paths(spark):
    root = new_root()
    for day in ("2025/01/01", "2025/01/02"):
        os.makedirs(os.path.join(root, day))
        with open(os.path.join(root, day, "raw-00001.json"), "w") as fh:
            json.dump({"ingestion_time": "x", "page": 1, "data": [record("a"), record("b")]}, fh, indent=4)
    docs = read_documents(spark, root)
    assert sorted(r["path"] for r in docs.collect()) == ["2025/01/01/raw-00001.json", "2025/01/02/raw-00001.json"]
    assert records.document_records(docs).count() == 4


def test_record_seq_follows_path_then_position(spark):
    root = docs_root(spark, [
        ("2025/01/02/raw-00001.json", T0, json.dumps({"data": [record("c")]})),
        ("2025/01/01/raw-00001.json", T0, json.dumps({"data": [record("a"), record("b")]})),
    ])
    got = [(r["id"], r["seq"]) for r in bronze.union_bronze_batches(spark, root).orderBy("seq").collect()]
    assert got == [("a", 1), ("b", 2), ("c", 3)]


def test_replay_twice_into_one_lake_leaves_identical_tables(spark):
    from tests.conftest import data_root

    root, lake = data_root("sf0.01"), new_root()
    first = {r["table_name"]: r["rows"] for r in bronze.replay_all_layers(spark, root, lake=lake).collect()}
    snapshot = {t: sorted(map(tuple, spark.read.parquet(f"{lake}/gold/{t}").collect())) for t in ("dim_crypto", "dim_date", "fact")}
    second = {r["table_name"]: r["rows"] for r in bronze.replay_all_layers(spark, root, lake=lake).collect()}
    assert first == second
    for t, rows in snapshot.items():
        assert sorted(map(tuple, spark.read.parquet(f"{lake}/gold/{t}").collect())) == rows
