"""The Bronze sink: one JSON envelope per landing day and page, records untouched.

Envelopes are JSON Lines under ``ingest_date=YYYY-MM-DD`` partitions. A rerun for a
day replaces that day's partition only (dynamic overwrite), so other days stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.json_raw import json_array_elements


def envelopes(records: DataFrame) -> DataFrame:
    """One envelope line per (ingest_date, page): records as written, in array order.

    A page holds at most ``per_page`` records, so collecting one page into a row is
    bounded.
    """
    pages = records.groupBy("ingest_date", "page", "ingestion_time").agg(
        F.array_sort(F.collect_list(F.struct("pos", "record"))).alias("_items")
    )
    line = F.concat(
        F.lit("{"),
        F.regexp_replace(F.to_json(F.struct("ingestion_time", "page")), r"^\{|\}$", ""),
        F.lit(',"data":['),
        F.array_join(F.transform("_items", lambda i: i["record"]), ","),
        F.lit("]}"),
    )
    return pages.select("ingest_date", line.alias("value"))


def write_envelopes(records: DataFrame, path: str) -> None:
    """Write ``records`` (ingest_date, page, pos, record, ingestion_time) as Bronze."""
    (
        envelopes(records)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingest_date")
        .text(path)
    )


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """Envelopes written by ``write_envelopes`` as documents: ``path`` (``YYYY/MM/DD/`` and the page) and ``body``."""
    lines = spark.read.text(path)
    page = F.from_json("value", "page INT", {"mode": "FAILFAST"})["page"]
    file = F.format_string("/raw-%010d.json", page)
    return lines.select(F.concat(F.date_format("ingest_date", "yyyy/MM/dd"), file).alias("path"), F.col("value").alias("body"))


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Envelopes written by ``write_envelopes``: ingest_date, ingestion_time, page and
    data, the records exactly as stored."""
    lines = spark.read.text(path)
    head = F.from_json("value", "ingestion_time STRING, page INT", {"mode": "FAILFAST"})
    data = F.regexp_extract("value", r',"data":(\[.*\])\}$', 1)
    return lines.select(
        "ingest_date",
        head["ingestion_time"].alias("ingestion_time"),
        head["page"].alias("page"),
        json_array_elements(data).alias("data"),
    )
