"""Reading Bronze documents from storage.

Bronze files are indented JSON documents under ``YYYY/MM/DD/`` folders. They are read
whole (``wholetext``) and recursively, so every file is exactly one document; the
result has the columns of the ``bronze_docs`` table, paths relative to the root.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """One row per file: path (relative to ``root``), modified_at, size_bytes, body."""
    raw = (
        spark.read.format("text")
        .option("wholetext", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .load(root)
    )
    return relative_documents(raw, root)


def relative_documents(raw: DataFrame, root: str) -> DataFrame:
    base = root.rstrip("/") + "/"
    full = F.col("_metadata.file_path")
    rel = F.regexp_replace(full, r"^.*?" + re.escape(base.split("://")[-1].lstrip("/")), "")
    return raw.select(
        rel.alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("value").alias("body"),
    )
