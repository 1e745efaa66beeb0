"""Current-state tables maintained from a stream.

A streaming aggregation keeps the running state per key in Spark's state store (no
watermark, so late rows still update their key). Each micro-batch emits the keys it
changed, which replace their rows in a ``MergedTable``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import normalize_identity
from tidewater.streaming.merged import MergedTable


def coin_state_table(spark: SparkSession, path: str) -> MergedTable:
    """The table of ``latest_coin_updates``: one row per coin."""
    schema = "id STRING, last_updated TIMESTAMP, current_price DOUBLE, total_volume DOUBLE, market_cap DOUBLE"
    return MergedTable(path, schema, ["id"]).create(spark)


def heatmap_table(spark: SparkSession, path: str) -> MergedTable:
    """The table of ``heatmap_updates``: one row per coin and day."""
    return MergedTable(path, "id STRING, date DATE, change_sum DOUBLE, snapshots BIGINT", ["id", "date"]).create(spark)


def run_upserts(updates: DataFrame, table: MergedTable, checkpoint: str) -> None:
    """Run a streaming aggregation in update mode into ``table`` until caught up."""
    query = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda changed, batch_id: table.merge(changed, changed, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def coin_rows(typed: DataFrame) -> DataFrame:
    """Stream rows with a normalised id and a parsed time; others are ignored."""
    rows = typed.withColumn("id", normalize_identity("id"))
    return rows.where(F.col("id").isNotNull() & (F.col("id") != "") & F.col("last_updated").isNotNull())


def latest_coin_updates(typed: DataFrame) -> DataFrame:
    """Per coin, its newest snapshot by (last_updated, ingest_date, page, pos)."""
    newest = coin_rows(typed).groupBy("id").agg(
        F.max(
            F.struct("last_updated", "ingest_date", "page", "pos", "current_price", "total_volume", "market_cap")
        ).alias("_s")
    )
    return newest.select(
        "id",
        F.col("_s.last_updated").alias("last_updated"),
        F.col("_s.current_price").alias("current_price"),
        F.col("_s.total_volume").alias("total_volume"),
        F.col("_s.market_cap").alias("market_cap"),
    )


def heatmap_updates(typed: DataFrame) -> DataFrame:
    """Per coin and UTC day, the running sum and count of 24-hour changes.

    The sum is a DOUBLE, as the values are; the split into micro-batches can change its
    last digits.
    """
    rows = coin_rows(typed).where(F.col("price_change_percentage_24h").isNotNull())
    return rows.groupBy("id", F.to_date("last_updated").alias("date")).agg(
        F.sum("price_change_percentage_24h").alias("change_sum"),
        F.count(F.lit(1)).alias("snapshots"),
    )


def heatmap_cells(current: DataFrame) -> DataFrame:
    mean = (F.col("change_sum") / F.col("snapshots")).cast("double")
    return current.select("id", "date", mean.alias("avg_change_pct"), "snapshots")
