"""Versioned layers: every Silver and Gold write is one ``run_date`` version."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class NoCompleteVersionError(RuntimeError):
    """No version is present in every table of a set."""


def common_versions(*tables: DataFrame, column: str = "run_date") -> DataFrame:
    """Versions present in all ``tables``; on partitioned tables only metadata is read."""
    result = tables[0].select(column).distinct()
    for t in tables[1:]:
        result = result.join(t.select(column).distinct(), column, "left_semi")
    return result


def latest_complete_version(*tables: DataFrame, column: str = "run_date") -> date:
    """The greatest version present in every table; a newer partial one is skipped.

    A version whose fact was never written is therefore never read.
    """
    latest = common_versions(*tables, column=column).agg(F.max(column)).first()[0]
    if latest is None:
        raise NoCompleteVersionError("no version is present in every table")
    return latest


def at_version(df: DataFrame, version: date, column: str = "run_date") -> DataFrame:
    """Rows of one version; the filter prunes partitions or pushes into the scan."""
    return df.where(F.col(column) == F.lit(version))
