"""Incremental ingestion into typed staging tables with Structured Streaming.

Only the stateless steps run on the stream -- decoding, key normalisation and typing
-- so a late or rewritten file only adds rows. Imputation needs a statistic over all
history and runs in batch on the staging table afterwards. The file sink with a
checkpoint commits each micro-batch exactly once, so a stopped query resumes without
loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.operators import records
from tidewater.operators.clean import parse_fields
from tidewater.schema import IDENTITY, MEASURES

FEED_KEEP = ["ingest_date", "page", "pos"]
TYPED_FIELDS = IDENTITY + MEASURES + ["last_updated"]


def type_raw_fields(df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep``, identity text as received, measures parsed, event time parsed."""
    return parse_fields(df, keep)


def typed_bronze_records(docs: DataFrame) -> DataFrame:
    """Records of Bronze documents with normalised keys, typed, nothing dropped."""
    recs = records.normalize_record_keys(records.document_records(docs))
    return type_raw_fields(records.select_fields(recs, ["path", "pos"]), ["path", "pos"])


def _batch_limit(files: int | None) -> dict[str, int]:
    """Without a limit, a micro-batch takes every file that has arrived."""
    return {} if files is None else {"maxFilesPerTrigger": files}


def feed_stream(spark: SparkSession, landing: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed files as a stream, oldest first."""
    return (
        spark.readStream.schema(schema)
        .options(**_batch_limit(max_files_per_trigger))
        .parquet(landing)
    )


def bronze_document_stream(spark: SparkSession, bronze_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze documents (``YYYY/MM/DD/*.json``) as a stream in modification order."""
    raw = (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .options(**_batch_limit(max_files_per_trigger))
        .load(f"{bronze_root.rstrip('/')}/*/*/*/*.json")
    )
    path = F.regexp_extract(F.col("_metadata.file_path"), r"([0-9]{4}/[0-9]{2}/[0-9]{2}/[^/]+)$", 1)
    return raw.select(path.alias("path"), F.col("value").alias("body"))


def run_available(stream: DataFrame, sink_path: str, checkpoint: str, fmt: str = "parquet") -> None:
    """Process everything that has arrived, commit it exactly once, then stop."""
    query = (
        stream.writeStream.format(fmt)
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stage_feed(spark: SparkSession, landing: str, schema: StructType, staging: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Append newly landed feed files to the typed staging table."""
    run_available(type_raw_fields(feed_stream(spark, landing, schema, max_files_per_trigger), FEED_KEEP), staging, checkpoint)


def stage_bronze(spark: SparkSession, bronze_root: str, staging: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    """Append the records of newly arrived Bronze documents to the typed staging table."""
    docs = bronze_document_stream(spark, bronze_root, max_files_per_trigger)
    run_available(typed_bronze_records(docs), staging, checkpoint)
