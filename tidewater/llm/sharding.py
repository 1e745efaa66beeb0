"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of cells. A row's id picks its cell, the next virtual node
clockwise its shard. A shard takes no more than its even share: rows beyond that go on
clockwise to the next shard with room. Only the number of rows per cell is needed to
settle this, so the plan is made from one small table of fixed size, and rows find their
place by their rank inside their cell.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.texts import text_or_empty
from tidewater.sources.tables import read_table

CELLS = 16_384
NODES_PER_SHARD = 64
ROW_OVERHEAD_BYTES = 16


def ring_owners(shards: int) -> list[tuple[int, int]]:
    """The virtual nodes as ``(cell, shard)`` in ring order."""
    return sorted(
        (zlib.crc32(f"shard {shard} node {node}".encode()) % CELLS, shard)
        for shard in range(shards)
        for node in range(NODES_PER_SHARD)
    )


def plan_ring(rows_per_cell: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Where each cell's rows go: ``(cell, first rank, last rank, shard, first slot)``.

    Shares differ by one row at most. Rows fill their own shard first; only then does the
    overflow move on, so that a full shard never turns its own rows away for others.
    """
    total = sum(rows_per_cell.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    slots = [0] * shards
    nodes = ring_owners(shards)
    plan: list[tuple[int, int, int, int, int]] = []
    overflow: list[tuple[int, int, int, int]] = []

    def place(cell: int, first: int, last: int, shard: int) -> int:
        """Put as many of ranks first..last into the shard as it has room for."""
        taken = min(last - first + 1, room[shard])
        if taken:
            plan.append((cell, first, first + taken - 1, shard, slots[shard]))
            room[shard] -= taken
            slots[shard] += taken
        return first + taken

    at = 0
    for cell in sorted(rows_per_cell):
        while at < len(nodes) and nodes[at][0] < cell:
            at += 1
        home = at % len(nodes)
        rest = place(cell, 1, rows_per_cell[cell], nodes[home][1])
        if rest <= rows_per_cell[cell]:
            overflow.append((cell, rest, rows_per_cell[cell], home))
    for cell, first, last, node in overflow:
        while first <= last:
            node = (node + 1) % len(nodes)
            first = place(cell, first, last, nodes[node][1])
    return plan


def assign_shards(rows: DataFrame, shards: int, id_col: str = "doc_id") -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, the gapless position inside the shard from 0.

    Shards differ by one row at most. The same rows always get the same places. Rows
    without an id share one cell of the ring; rows that repeat an id follow each other.
    """
    spark = rows.sparkSession
    cell = F.pmod(F.xxhash64(F.col(id_col)), F.lit(CELLS)).cast("int")
    counts = {r["cell"]: r["count"] for r in rows.groupBy(cell.alias("cell")).count().collect()}
    schema = "_cell int, _first bigint, _last bigint, shard int, _slot bigint"
    plan = spark.createDataFrame(plan_ring(counts, shards), schema)
    order = [F.xxhash64(F.lit(1), F.col(id_col)), *(F.col(c) for c in rows.columns)]
    ranked = rows.withColumn("_cell", cell).withColumn("_rank", F.row_number().over(Window.partitionBy("_cell").orderBy(*order)))
    here = F.col("_rank").between(F.col("_first"), F.col("_last"))
    return (
        ranked.alias("r")
        .join(F.broadcast(plan).alias("p"), (F.col("r._cell") == F.col("p._cell")) & here)
        .select(*(F.col(f"r.{c}") for c in rows.columns), "shard", (F.col("_slot") + F.col("_rank") - F.col("_first")).alias("slot"))
    )


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """A shard from 0 to 39 and a slot in it for every document, with equal row counts."""
    text = text_or_empty(F.col("text"))
    docs = read_table(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(docs, shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
