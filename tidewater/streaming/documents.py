"""Staging of Bronze documents that may be replaced, and Silver from it.

Staging holds the typed records of the present documents only. Beside it lie the counts
of every ``max_supply`` value per bucket of staging. A bucket's counts are taken anew when
the bucket is rewritten, so the median of all records needs only the counts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import clean
from tidewater.plans.bronze import BRONZE_SILVER_COLUMNS
from tidewater.plans.common import run_date_of
from tidewater.schema import IDENTITY, INTEGER_MEASURES, MEASURES
from tidewater.sinks.lake import write_version
from tidewater.sources.changed_files import changed_files
from tidewater.streaming.merged import MergedTable
from tidewater.streaming.staging import typed_bronze_records

RECORDS = (
    "path STRING, pos INT, " + ", ".join(f"{c} STRING" for c in IDENTITY) + ", "
    + ", ".join(f"{m} {'BIGINT' if m in INTEGER_MEASURES else 'DOUBLE'}" for m in MEASURES) + ", last_updated TIMESTAMP"
)
COUNTS = "part INT, _v DOUBLE, _c BIGINT"


class StagedDocuments:
    """Typed records of all documents under ``bronze``, kept in step with them at ``path``."""

    def __init__(self, spark: SparkSession, bronze: str, path: str, buckets: int = 64):
        self.spark, self.bronze, self.path = spark, bronze, path.rstrip("/")
        self.records = MergedTable(f"{self.path}/records", RECORDS, ["path"], buckets).create(spark)
        self.counts = MergedTable(f"{self.path}/max-supply-counts", COUNTS, ["part"], buckets).create(spark)

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        documents = batch.persist()
        self.records.merge(documents, typed_bronze_records(documents), batch_id)
        parts = documents.select(self.records.bucket().alias("part")).distinct()
        touched = {r["part"] for r in parts.collect()}  # at most one row per bucket
        staged = self.records.current(self.spark, touched).withColumn("part", self.records.bucket())
        counts = staged.where("max_supply IS NOT NULL").groupBy("part", F.col("max_supply").alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
        self.counts.merge(parts, counts, batch_id)
        documents.unpersist()

    def refresh(self) -> None:
        """Take in all documents written since the last refresh, replaced ones included, then stop."""
        query = (
            changed_files(self.spark, self.bronze).writeStream.foreachBatch(self._merge)
            .option("checkpointLocation", f"{self.path}/checkpoint").trigger(availableNow=True).start()
        )
        query.awaitTermination()

    def max_supply_median(self) -> float | None:
        """The exact median over all staged records, from the stored counts."""
        counts = self.counts.current(self.spark).groupBy("_v").agg(F.sum("_c").alias("_c")).withColumn("_g", F.lit(0))
        return clean.median_of_counts(counts).first()["median"]

    def write_silver(self, path: str, run_ts: datetime) -> DataFrame:
        """Clean all staged records into the run's Silver version at ``path``; returns that version."""
        staged = clean.require_non_empty(self.records.current(self.spark), "staging")
        silver = clean.finish_silver(clean.stamp_event_time(staged), self.max_supply_median(), run_ts)
        write_version(silver.select(*BRONZE_SILVER_COLUMNS), path, run_date_of(run_ts))
        return self.spark.read.parquet(path).where(F.col("run_date") == F.lit(run_date_of(run_ts))).drop("run_date")
