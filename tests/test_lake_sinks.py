import datetime as dt

from tests.helpers import feed_frame, feed_row, new_root
from tidewater.operators import clean
from tidewater.plans.silver import KEEP, SILVER_COLUMNS, write_silver
from tidewater.sinks.bronze import read_envelopes, write_envelopes


def test_silver_rerun_replaces_only_its_day(spark):
    out = new_root() + "/silver"
    raw = feed_frame(spark, [feed_row(0), feed_row(1, coin="beta")])
    for day, rows in ((1, raw), (2, raw), (2, raw.limit(1))):
        run_ts = dt.datetime(2025, 7, day, 0, 10, tzinfo=dt.timezone.utc)
        silver, _ = clean.silver_rows(rows, run_ts, KEEP)
        write_silver(silver.select(*SILVER_COLUMNS), out, run_ts)
    counts = {r["run_date"]: r["count"] for r in spark.read.parquet(out).groupBy("run_date").count().collect()}
    assert counts == {dt.date(2025, 7, 1): 2, dt.date(2025, 7, 2): 1}


def test_bronze_envelopes_keep_records_untouched_and_rerun_replaces_day(spark):
    out = new_root() + "/bronze"
    schema = "ingest_date DATE, page INT, pos INT, record STRING, ingestion_time STRING"
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    first = spark.createDataFrame(
        [(d1, 1, 1, '{"id":"b","p":8.497e-05}', "t1"), (d1, 1, 0, '{"id":"a"}', "t1"), (d2, 1, 0, '{"id":"x"}', "t2")], schema
    )
    write_envelopes(first, out)
    write_envelopes(spark.createDataFrame([(d2, 1, 0, '{"id":"y"}', "t3")], schema), out)
    back = {r["ingest_date"]: (r["ingestion_time"], list(r["data"])) for r in read_envelopes(spark, out).collect()}
    assert back[d1] == ("t1", ['{"id":"a"}', '{"id":"b","p":8.497e-05}'])
    assert back[d2] == ("t3", ['{"id":"y"}'])
