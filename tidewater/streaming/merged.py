"""Tables that a stream keeps up to date by key, without rewriting them whole.

Rows lie in buckets by their key. A batch rewrites only the buckets of its own keys. Every
bucket has two places: the new content goes to the one not in use, and one appended line
per bucket then says which place counts. A run that stops half-way leaves the old content
in use, and a batch that was merged before is not merged again.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PLACES = "batch_id BIGINT, bucket INT, place INT"
# A bucket without rows has nothing in either place.
NO_PLACE = -1


class MergedTable:
    """A table of ``schema`` at ``path``, merged by ``keys``; a key may have many rows."""

    def __init__(self, path: str, schema: str, keys: list[str], buckets: int = 64):
        self.path, self.schema, self.keys, self.buckets = path.rstrip("/"), schema, keys, buckets

    def bucket(self) -> Column:
        """The bucket of a row, from its key columns."""
        return F.pmod(F.hash(*self.keys), F.lit(self.buckets)).cast("int")

    def create(self, spark: SparkSession) -> MergedTable:
        """Make the table where there is none."""
        spark.createDataFrame([], PLACES).write.mode("ignore").json(f"{self.path}/places")
        return self

    def _places(self, spark: SparkSession) -> tuple[int, dict[int, int]]:
        """The last batch merged, and the place in use of every bucket; a few rows per bucket."""
        lines = spark.read.schema(PLACES).json(f"{self.path}/places")
        rows = lines.groupBy("bucket").agg(F.max("batch_id").alias("last"), F.max_by("place", "batch_id").alias("place")).collect()
        return max((r["last"] for r in rows), default=-1), {r["bucket"]: r["place"] for r in rows}

    def _read(self, spark: SparkSession, places: dict[int, int]) -> DataFrame:
        paths = [f"{self.path}/rows/place={place}/bucket={bucket}" for bucket, place in places.items() if place != NO_PLACE]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def current(self, spark: SparkSession, buckets: set[int] | None = None) -> DataFrame:
        """The rows of the table, or of some of its buckets."""
        _, places = self._places(spark)
        return self._read(spark, {b: p for b, p in places.items() if buckets is None or b in buckets})

    def merge(self, changed: DataFrame, rows: DataFrame, batch_id: int) -> None:
        """Replace all rows of the keys in ``changed`` by those in ``rows``."""
        spark = rows.sparkSession
        last, places = self._places(spark)
        if batch_id <= last:
            return
        keys = changed.select(*self.keys).distinct().persist()
        touched = {r[0] for r in keys.select(self.bucket()).distinct().collect()}
        if not touched:
            return
        old = self._read(spark, {b: p for b, p in places.items() if b in touched})
        replaced = reduce(and_, (F.col(f"old.{k}").eqNullSafe(F.col(f"changed.{k}")) for k in self.keys))
        merged = old.alias("old").join(keys.alias("changed"), replaced, "left_anti").unionByName(rows).withColumn("bucket", self.bucket()).persist()
        free = {bucket: 1 - max(places.get(bucket, 1), 0) for bucket in touched}
        filled = {r[0] for r in merged.select("bucket").distinct().collect()}
        in_first = F.col("bucket").isin([bucket for bucket, place in free.items() if place == 0])
        (
            merged.withColumn("place", F.when(in_first, 0).otherwise(1)).repartition("bucket")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("place", "bucket").parquet(f"{self.path}/rows")
        )
        lines = [(batch_id, bucket, free[bucket] if bucket in filled else NO_PLACE) for bucket in sorted(touched)]
        spark.createDataFrame(lines, PLACES).coalesce(1).write.mode("append").json(f"{self.path}/places")
        merged.unpersist()
        keys.unpersist()
