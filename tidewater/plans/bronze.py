"""Jobs over Bronze JSON documents: scans, record shaping and Bronze-to-Silver.

Input is the ``bronze_docs`` table (path, modified_at, size_bytes, body) -- the
documents of the Bronze layer, one per stored file -- or the same columns read from
files with ``sources.bronze.read_documents``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import date_from_prefix, date_prefix
from tidewater.operators import clean, profile, records, star
from tidewater.operators.keys import lead_string_prefix
from tidewater.plans.common import DEFAULT_RUN_TS, log, run_date_of
from tidewater.plans.gold import publish_star
from tidewater.schema import CONTRACT_FIELDS, SILVER_VALUES
from tidewater.session import ensure_utc, new_run_dir
from tidewater.sinks.lake import write_version
from tidewater.sources.tables import BRONZE_DOCS, read_spread

BRONZE_KEEP = ["path", "pos"]
BRONZE_SILVER_COLUMNS = BRONZE_KEEP + SILVER_VALUES


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The Bronze documents, spread over the cores for decoding."""
    ensure_utc(spark)
    return read_spread(spark, root, BRONZE_DOCS)


def flatten_envelope(spark: SparkSession, root: str) -> DataFrame:
    recs = records.document_records(documents(spark, root))
    return recs.select("path", "pos", records.record_keys(recs).alias("keys"))


def normalize_column_names(spark: SparkSession, root: str) -> DataFrame:
    recs = records.document_records(documents(spark, root))
    records.check_key_collisions(recs)
    return records.key_name_counts(recs)


def select_contract(spark: SparkSession, root: str) -> DataFrame:
    """The 15 contract fields of every record as written in the document.

    Key presence is checked on Spark's JSON reader; only the values go through the
    literal-preserving decoder.
    """
    docs = documents(spark, root)
    keys = records.normalize_record_keys(records.document_records(docs))
    records.require_fields(keys.agg(*records.field_presence(keys)).first())
    recs = records.normalize_record_keys(records.records_as_written(docs))
    return records.select_fields(recs, BRONZE_KEEP)


def src_bronze_json(spark: SparkSession, root: str) -> DataFrame:
    recs = records.document_records(documents(spark, root))
    return recs.select(
        "path",
        "ingestion_time",
        "page",
        "pos",
        F.col("record").getItem("id").alias("id"),
        F.col("record").getItem("last_updated").alias("last_updated"),
    )


def latest_document(docs: DataFrame) -> DataFrame:
    """The most recently modified document; ties go to the greatest path."""
    return docs.orderBy(F.col("modified_at").desc(), F.col("path").desc()).limit(1)


def src_latest_bronze(spark: SparkSession, root: str) -> DataFrame:
    recs = records.document_records(latest_document(documents(spark, root)))
    return recs.select("path", "pos", F.col("record").getItem("id").alias("id"))


def union_bronze_batches(spark: SparkSession, root: str) -> DataFrame:
    """All records of all documents, repeats kept, ranked by (path, pos)."""
    return records.numbered_records(documents(spark, root)).select("path", "pos", "id", "seq")


def date_partition_path(spark: SparkSession, root: str) -> DataFrame:
    docs = documents(spark, root).select("path", date_from_prefix("path").alias("day"))
    return docs.select("path", "day", date_prefix("day").alias("prefix"))


def json_envelope_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Decode each envelope, encode it again and decode the result; compare all values."""
    docs = documents(spark, root).select("path", F.parse_json("body").alias("first"))
    again = docs.withColumn("second", F.parse_json(F.to_json("first")))
    return again.select(
        "path",
        F.coalesce(F.size(F.try_variant_get("second", "$.data", "array<variant>")), F.lit(0)).cast("int").alias("records"),
        F.variant_get("second", "$.ingestion_time", "string").alias("ingestion_time"),
        (F.to_json("first") == F.to_json("second")).alias("same"),
    )


def bronze_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """The days on which a field of the raw records appears, vanishes or changes type."""
    return records.type_changes(records.daily_field_types(documents(spark, root)))


def bronze_silver_rows(docs: DataFrame, run_ts: datetime) -> tuple[DataFrame, dict[str, object]]:
    """Silver rows of Bronze documents, with the run's quality profile.

    One aggregate pass checks that every contract field occurs somewhere and profiles
    NULLs, skewness and drops; a field absent from every record raises before anything is
    written. The median fill takes a pass of its own.
    """
    recs = records.normalize_record_keys(records.document_records(docs))
    flags = [F.map_contains_key("record", f).alias(f"_has_{f}") for f in CONTRACT_FIELDS]
    fields = records.select_fields(recs.select(*BRONZE_KEEP, "record", *flags), BRONZE_KEEP + [f"_has_{f}" for f in CONTRACT_FIELDS])
    flagged = clean.type_records(fields, BRONZE_KEEP + [f"_has_{f}" for f in CONTRACT_FIELDS])
    typed = flagged.drop(*[f"_has_{f}" for f in CONTRACT_FIELDS])
    others = clean.complete_rows([c for c in clean.SILVER_REQUIRED if c != "max_supply"])
    stats = (
        flagged.agg(
            *[F.count_if(f"_has_{f}").alias(f"_has_{f}") for f in CONTRACT_FIELDS],
            F.count(F.lit(1)).alias("rows_in"),
            profile.sample_skewness("max_supply").alias("skewness"),
            F.count_if(others).alias("_complete_others"),
            F.count_if(others & F.col("max_supply").isNotNull()).alias("_complete_all"),
            *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in CONTRACT_FIELDS],
        )
        .first()
    )
    records.require_fields(stats)
    fill = clean.median_value(typed, "max_supply")
    report = {
        "rows_in": stats["rows_in"],
        "rows_kept": stats["_complete_others"] if fill is not None else stats["_complete_all"],
        "fill": fill,
        "skewness": stats["skewness"],
        "nulls": {c: stats[f"nulls_{c}"] for c in CONTRACT_FIELDS if stats[f"nulls_{c}"]},
    }
    silver = clean.finish_silver(typed, fill, run_ts)
    return silver.select(*BRONZE_SILVER_COLUMNS), report


def write_bronze_silver(spark: SparkSession, docs: DataFrame, out: str, run_ts: datetime) -> DataFrame:
    """Bronze documents to one Silver version at ``out``; returns that version."""
    clean.require_non_empty(docs, "silver from bronze")
    silver, report = bronze_silver_rows(docs, run_ts)
    log.info(
        "silver %s: %s rows in, %s kept, %s dropped; nulls %s; skewness %s; max_supply fill %s",
        run_date_of(run_ts),
        report["rows_in"],
        report["rows_kept"],
        report["rows_in"] - report["rows_kept"],
        report["nulls"],
        report["skewness"],
        report["fill"],
    )
    write_version(silver, out, run_date_of(run_ts))
    return spark.read.parquet(out).where(F.col("run_date") == F.lit(run_date_of(run_ts))).drop("run_date")


def bronze_docs_to_silver(spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    out = new_run_dir(spark, "silver")
    return write_bronze_silver(spark, documents(spark, root), out, run_ts).select(*BRONZE_SILVER_COLUMNS)


def build_star_from_bronze_silver(silver: DataFrame) -> dict[str, object]:
    """The star of one Silver version built from Bronze, with seq = (path, pos)."""
    rows = star.gold_rows(silver).withColumn("seq", F.struct("path", "pos"))
    kept = star.keep_one_per_snapshot(rows, star.silver_preference(rows.columns))
    return star.build_star(kept, star.silver_coin_order(), _path_lead, star.silver_time_order(), _path_lead)


def _path_lead(members: DataFrame):
    """Balancing lead for members ordered by their first (path, pos)."""
    return lead_string_prefix(members, "first_seq.path")


def replay_all_layers(
    spark: SparkSession, root: str, run_ts: datetime = DEFAULT_RUN_TS, lake: str | None = None
) -> DataFrame:
    """Rebuild Silver and Gold from every retained Bronze document, then publish.

    Writes only the run's own partitions of the tables under ``lake`` (a fresh folder
    of the shared root when not given), so a rerun with the same ``run_ts`` leaves
    identical tables.
    """
    from tidewater.plans.warehouse import publish_tables

    lake = lake or new_run_dir(spark, "replay")
    silver = write_bronze_silver(spark, documents(spark, root), f"{lake}/silver", run_ts)
    built = build_star_from_bronze_silver(silver)
    publish_star(spark, built, f"{lake}/gold", run_date_of(run_ts))
    coins = spark.read.parquet(f"{lake}/gold/dim_crypto")
    times = spark.read.parquet(f"{lake}/gold/dim_date")
    facts = spark.read.parquet(f"{lake}/gold/fact")
    publish_tables(spark, coins, times, facts)
    parts = [silver.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("silver").alias("table_name"), "rows")]
    parts += [
        spark.read.parquet(f"{lake}/gold/{name}")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows")
        for name in ("dim_crypto", "dim_date", "fact")
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

