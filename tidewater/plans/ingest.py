"""Ingest of recorded market API pages into Bronze, and audits of the calls.

Each row of ``api_responses`` is one HTTP attempt. Per run and page only the latest
attempt counts. A run reads pages from 1 up to the first page that is empty or
shorter than ``per_page``; it succeeds when every one of those pages returned 200 with
a valid JSON array, and otherwise lands nothing. A run lands on the UTC date of its
first request; a later successful run on the same day replaces the earlier one.
"""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.json_raw import json_array_elements, valid_json
from tidewater.plans.common import log
from tidewater.session import ensure_utc, new_run_dir
from tidewater.sinks.bronze import read_envelopes, write_envelopes
from tidewater.sources.market_api import IngestFailedError, read_pages
from tidewater.sources.tables import API_RESPONSES, read_spread

# Run whose pages the paged source reads when no run is named.
DEFAULT_RUN_ID = 1


def responses(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_spread(spark, root, API_RESPONSES)


def counted_pages(api: DataFrame) -> DataFrame:
    """Latest attempt per (run_id, page), with its records as written and its state.

    ``elements`` is NULL unless the body is a valid JSON array; ``ok`` means status 200
    with such a body.
    """
    # Found without the bodies, which are most of the table.
    last = api.groupBy("run_id", "page").agg(F.max_by("request_id", F.struct("attempt", "request_id")).alias("request_id"))
    latest = api.join(last.select("request_id"), "request_id", "left_semi")
    with_records = latest.withColumn("elements", json_array_elements(F.col("body")))
    return with_records.withColumns(
        {
            "ok": F.coalesce((F.col("status_code") == 200) & F.col("elements").isNotNull(), F.lit(False)),
            "n": F.size("elements"),
        }
    )


def run_outcomes(api: DataFrame, pages: DataFrame) -> DataFrame:
    """Per run: its first request, landing day, last page and whether it succeeded."""
    starts = api.groupBy("run_id").agg(F.min("requested_at").alias("started_at"))
    last = pages.groupBy("run_id").agg(
        F.min(F.when(F.col("ok") & (F.col("n") < F.col("per_page")), F.col("page"))).alias("last_page")
    )
    upto = pages.join(last, "run_id").groupBy("run_id", "last_page").agg(
        F.count_distinct(F.when(F.col("ok") & (F.col("page") <= F.col("last_page")), F.col("page"))).alias("_ok_pages")
    )
    outcome = starts.join(upto, "run_id", "left").withColumn(
        "succeeded", F.coalesce(F.col("last_page").isNotNull() & (F.col("_ok_pages") == F.col("last_page")), F.lit(False))
    )
    return outcome.select(
        "run_id", "started_at", F.to_date("started_at").alias("ingest_date"), "last_page", "succeeded"
    )


def landed_runs(outcomes: DataFrame) -> DataFrame:
    """Per landing day, the latest successful run (latest start, then greatest run_id)."""
    ok = outcomes.where("succeeded")
    best = ok.groupBy("ingest_date").agg(F.max(F.struct("started_at", "run_id")).alias("_best"))
    return best.select("ingest_date", F.col("_best.run_id").alias("run_id"), F.col("_best.started_at").alias("started_at"))


def page_records(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Records of the pages 1..last_page of ``runs``, with their position and text."""
    counted = pages.join(runs, "run_id").where(F.col("page") <= F.col("last_page"))
    return counted.select(
        "run_id", "ingest_date", "started_at", "page", F.posexplode("elements").alias("pos", "record")
    ).withColumn("pos", F.col("pos").cast("int"))


def with_id_and_time(recs: DataFrame) -> DataFrame:
    return recs.withColumns(
        {
            "id": F.get_json_object("record", "$.id"),
            "last_updated": F.get_json_object("record", "$.last_updated"),
        }
    )


def iso_text(ts: Column) -> Column:
    """ISO-8601 text of a UTC timestamp without zone; a fraction only when present."""
    return F.when(
        F.unix_micros(ts) % 1_000_000 == 0, F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    ).otherwise(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))


def landed_records(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    api = responses(spark, root)
    # Decoded once: the run outcome and the landed records both read the pages.
    pages = counted_pages(api).drop("body").persist()
    outcomes = run_outcomes(api, pages)
    winners = landed_runs(outcomes).join(outcomes.select("run_id", "last_page"), "run_id")
    return page_records(pages, winners), outcomes


def land_recorded_runs(spark: SparkSession, root: str, bronze: str) -> DataFrame:
    """Land every day's latest successful run as Bronze envelopes, one per page; returns their records."""
    recs, outcomes = landed_records(spark, root)
    failed = outcomes.where(~F.col("succeeded")).select("run_id").persist()
    if not failed.isEmpty():
        some = [r["run_id"] for r in failed.orderBy("run_id").limit(20).collect()]
        log.warning("%s ingest runs failed and landed nothing, among them %s", failed.count(), some)
    failed.unpersist()
    write_envelopes(recs.withColumn("ingestion_time", iso_text(F.col("started_at"))), bronze)
    return recs


def ingest_market_pages(spark: SparkSession, root: str) -> DataFrame:
    """Land every day's latest successful run as Bronze envelopes, one per page."""
    recs = land_recorded_runs(spark, root, new_run_dir(spark, "bronze"))
    return with_id_and_time(recs).select("run_id", "ingest_date", "page", "pos", "id", "last_updated")


def sink_bronze_json(spark: SparkSession, root: str) -> DataFrame:
    """Land runs as Bronze envelopes and read them back, one row per envelope."""
    bronze = new_run_dir(spark, "bronze")
    land_recorded_runs(spark, root, bronze)
    back = read_envelopes(spark, bronze)
    return back.select("ingest_date", "page", "ingestion_time", F.size("data").cast("int").alias("records"))


def src_market_pages(spark: SparkSession, root: str, run_id: int = DEFAULT_RUN_ID) -> DataFrame:
    """One run's pages as a paged source of records, in page order; a failure raises."""
    return read_run(responses(spark, root), run_id)


def read_run(api: DataFrame, run_id: int) -> DataFrame:
    pages = counted_pages(api.where(F.col("run_id") == F.lit(run_id))).drop("body").persist()
    last = pages.agg(F.min(F.when(F.col("ok") & (F.col("n") < F.col("per_page")), F.col("page")))).first()[0]
    if last is None:
        raise IngestFailedError(f"run {run_id} never reached a last page")
    wanted = pages.where(F.col("page") <= F.lit(last))
    bad = wanted.where(~F.col("ok")).select("page", "status_code").collect()
    present = wanted.select("page").distinct().count()
    if bad or present != last:
        raise IngestFailedError(f"run {run_id} failed: pages {[(r['page'], r['status_code']) for r in bad]}")
    recs = wanted.select("page", F.posexplode("elements").alias("pos", "record"))
    out = with_id_and_time(recs.withColumn("pos", F.col("pos").cast("int")))
    return out.select("page", "pos", "id", "last_updated", "record").orderBy("page", "pos")


def fetch_error_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per run: pages, attempts, HTTP errors, time-outs, bad bodies, records landed."""
    api = responses(spark, root)
    pages = counted_pages(api).drop("body").persist()
    outcomes = run_outcomes(api, pages)
    judged = api.withColumn("_bad_body", F.when(F.col("status_code") == 200, ~valid_json("body")))
    attempts = judged.groupBy("run_id").agg(
        F.count_distinct("page").cast("int").alias("pages"),
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.count_if(F.col("status_code").isNotNull() & (F.col("status_code") != 200)).cast("int").alias("http_errors"),
        F.count_if(F.col("status_code").isNull()).cast("int").alias("timeouts"),
        F.count_if("_bad_body").cast("int").alias("bad_bodies"),
    )
    landed = pages.join(outcomes.where("succeeded").select("run_id", "last_page"), "run_id").where(
        F.col("page") <= F.col("last_page")
    )
    records = landed.groupBy("run_id").agg(F.sum("n").alias("records"))
    return (
        attempts.join(outcomes.select("run_id", F.col("succeeded").alias("landed")), "run_id")
        .join(records, "run_id", "left")
        .select(
            "run_id", "pages", "attempts", "http_errors", "timeouts", "bad_bodies",
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"), "landed",
        )
    )


def land_runs(
    spark: SparkSession, url_template: str, runs: dict[int, datetime], bronze: str, per_page: int = 250,
    max_pages: int | None = None, timeout: float = 10.0,
) -> dict[int, date]:
    """Ingest live runs side by side and land each under its UTC day; returns the days of those that landed.

    ``runs`` holds the start of each run; no two may share a day, as one would replace the
    other. A run with a failed page or without records is reported and changes nothing.
    """
    days = {run: start.astimezone(timezone.utc).date() for run, start in runs.items()}
    if len(set(days.values())) < len(runs):
        raise ValueError("two of the runs land on the same day")
    # Kept as received: asking the API again could give other pages.
    received = f"{new_run_dir(spark, 'received-pages')}/pages"
    read_pages(spark, url_template, list(runs), per_page, max_pages, timeout).write.parquet(received)
    pages = spark.read.parquet(received)
    outcomes = pages.groupBy("run_id").agg(F.count("pos").alias("records"), F.max(F.when(F.col("records").isNull(), F.col("page"))).alias("failed"))
    landed = []
    for run, records, failed in outcomes.collect():  # one row per run
        if failed is None and records:
            landed.append((run, days[run], runs[run].astimezone(timezone.utc).replace(tzinfo=None).isoformat()))
        else:
            log.warning("run %s landed nothing: %s", run, f"page {failed} failed" if failed else "no records")
    if landed:
        starts = spark.createDataFrame(landed, "run_id BIGINT, ingest_date DATE, ingestion_time STRING")
        write_envelopes(pages.where("pos IS NOT NULL").join(starts, "run_id"), bronze)
    return {run: day for run, day, _ in landed}


def land_run(spark: SparkSession, url_template: str, run_id: int, started_at: datetime, bronze: str, **options: object) -> None:
    """Ingest one live run; raises, and leaves Bronze as it is, when a page fails or no records come."""
    if not land_runs(spark, url_template, {run_id: started_at}, bronze, **options):
        raise IngestFailedError(f"run {run_id} landed nothing")


def ingest_live_runs(
    spark: SparkSession, url_template: str, runs: dict[int, datetime], bronze: str, **options: object
) -> DataFrame:
    """Land live runs in the order of their starts, and return what Bronze held when each ended.

    Runs of different days are read side by side. Later runs of a day replace the day's
    earlier ones.
    """
    ensure_utc(spark)
    turns: dict[int, dict[int, datetime]] = {}
    seen: Counter[date] = Counter()
    for run, start in sorted(runs.items(), key=lambda item: (item[1], item[0])):
        day = start.astimezone(timezone.utc).date()
        turns.setdefault(seen[day], {})[run] = start
        seen[day] += 1
    held = f"{new_run_dir(spark, 'live-runs')}/records"
    columns = ["id", "symbol", "name", "last_updated"]
    schema = "run_id BIGINT, ingest_date DATE, page INT, pos INT, " + ", ".join(f"{c} STRING" for c in columns)
    spark.createDataFrame([], schema).write.parquet(held)
    for turn in turns.values():
        landed = land_runs(spark, url_template, turn, bronze, **options)
        if landed:
            days = spark.createDataFrame(list(landed.items()), "run_id BIGINT, ingest_date DATE")
            records = read_envelopes(spark, bronze).join(F.broadcast(days), "ingest_date").select(
                "run_id", "ingest_date", "page", F.posexplode("data").alias("pos", "record")
            )
            fields = [F.get_json_object("record", f"$.{c}").alias(c) for c in columns]
            records.select("run_id", "ingest_date", "page", "pos", *fields).write.mode("append").parquet(held)
    return spark.read.schema(schema).parquet(held)
