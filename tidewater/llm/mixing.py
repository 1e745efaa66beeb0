"""Mixing sources to target weights, in blocks of words.

The documents of a source form one stream of words, cut into blocks of fixed length. Each
output shard draws how many blocks it takes from every source; its slots reach the blocks
through a pseudorandom permutation of the source's block numbers, so a source is read
through before any block repeats. Blocks are joined to documents by number.
"""

from __future__ import annotations

from itertools import cycle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tidewater.llm.intermediate import small_table, stored
from tidewater.llm.texts import WORD, text_or_empty
from tidewater.sources.tables import read_table

BLOCK_WORDS = 128
OUTPUT_SHARDS = 64
STREAM_PARTS = 1024
SLOTS_PER_ROW = 65_536
SLOTS_PER_TASK = 1_000_000


def source_targets(sizes: dict[str | None, int], weights: list[float], share: float, most: float) -> dict[str | None, float]:
    """Words to take per source: ``share`` of all words, split by weight.

    Weights repeat over the sources by code point, null last. A source gives at most
    ``most`` times its size; what it can't give goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(order, cycle(weights)))
    targets: dict[str | None, float] = {}
    left, open_ = share * sum(sizes.values()), set(order)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in open_}
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def permuted(slot: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """The place of each slot in a pseudorandom permutation of 0 to size - 1.

    A four-round Feistel network permutes the next larger power of four; places outside
    the range are permuted again until they fall inside.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    place, todo = slot.astype(np.uint64), np.arange(len(slot))
    while len(todo):
        left, right = place[todo] >> half[todo], place[todo] & mask[todo]
        for turn in range(4):
            mixed = (right + seed[todo].astype(np.uint64) * np.uint64(4) + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask[todo])
        place[todo] = (left << half[todo]) | right
        todo = todo[place[todo] >= size[todo].astype(np.uint64)]
    return place.astype(np.int64)


@F.pandas_udf(LongType())
def _block_of_slot(slot: pd.Series, blocks: pd.Series, source: pd.Series) -> pd.Series:
    epoch = slot // blocks
    return pd.Series(permuted((slot % blocks).to_numpy(), blocks.to_numpy(), (source * 1000 + epoch).to_numpy()))


def mixture_slots(spark: SparkSession, blocks: dict[int, int], draws: dict[int, int], seed: int) -> DataFrame:
    """The mixture as ``shard, source_no, slot, block``: every slot of every output shard.

    ``draws[s]`` blocks come from source ``s``, whose stream has ``blocks[s]``. Their
    spread over the shards is a multinomial draw.
    """
    chance = np.random.default_rng(seed)
    rows, evenly = [], [1 / OUTPUT_SHARDS] * OUTPUT_SHARDS
    for source, count in draws.items():
        first = 0
        for shard, taken in enumerate(chance.multinomial(count, evenly).tolist()):
            if taken:
                rows.append((shard, source, blocks[source], first, first + taken - 1))
                first += taken
    plan = small_table(spark, rows, "shard int, source_no int, blocks bigint, first bigint, last bigint")
    runs = plan.withColumn("first", F.explode(F.sequence("first", "last", F.lit(SLOTS_PER_ROW))))
    # A fixed count: few rows go in, but each becomes thousands of slots.
    runs = runs.repartition(1 + sum(draws.values()) // SLOTS_PER_TASK, "shard", "source_no", "first")
    slots = runs.withColumn("slot", F.explode(F.sequence("first", F.least(F.col("last"), F.col("first") + SLOTS_PER_ROW - 1))))
    return slots.select("shard", "source_no", "slot", _block_of_slot("slot", "blocks", "source_no").alias("block"))


def count_words(text: Column) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("bigint")


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    share: float,
    most: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """What the mixture takes of each row: ``id, version, source, size, source_size, target, pieces``.

    ``version`` is the hash of the text. ``pieces`` lists the parts of the document by
    block: first word, words, and how many times they are taken, at most ``most``.
    Documents without words (null text too) have size 0 and no pieces. A null source is a
    source of its own. Every row gets one row back, repeated rows and ids included.
    """
    spark = docs.sparkSession
    sized = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(text_or_empty(F.col(text_col))).alias("version"),
            F.col(source_col).cast("string").alias("source"),
            count_words(F.col(text_col)).alias("size"),
        ),
        "mixing-sizes",
    )
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights, share, most)
    numbers = {source: n for n, source in enumerate(targets)}
    blocks = {numbers[s]: -(-size // BLOCK_WORDS) for s, size in sizes.items() if size}
    draws = {numbers[s]: min(round(targets[s] / size * blocks[numbers[s]]), most * blocks[numbers[s]]) for s, size in sizes.items() if size}
    sources = small_table(
        spark,
        [(s, numbers[s], sizes[s], float(targets[s])) for s in targets],
        "name string, source_no int, source_size bigint, target double",
    )
    part = ["source_no", "part"]
    rows = sized.join(sources, F.col("source").eqNullSafe(F.col("name"))).withColumn(
        "part", F.pmod(F.xxhash64("id", "version"), F.lit(STREAM_PARTS))
    )
    part_starts = (
        rows.groupBy(part).agg(F.sum("size").alias("words"))
        .withColumn("part_start", F.sum("words").over(Window.partitionBy("source_no").orderBy("part")) - F.col("words"))
        .drop("words")
    )
    in_part = Window.partitionBy(part).orderBy("id", "version").rowsBetween(Window.unboundedPreceding, 0)
    start, end = F.col("start"), F.col("start") + F.col("size")
    placed = (
        rows.withColumn("row", F.count(F.lit(1)).over(in_part))
        .withColumn("before", F.sum("size").over(in_part) - F.col("size"))
        .join(part_starts, part)
        .withColumn("start", F.col("part_start") + F.col("before"))
        .withColumn("last", F.expr(f"(start + size - 1) div {BLOCK_WORDS}"))
        .withColumn("block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(F.expr(f"start div {BLOCK_WORDS}"), F.col("last")))))
        .withColumn("first", F.greatest(F.col("block") * BLOCK_WORDS, start) - start)
        .withColumn("words", F.least((F.col("block") + 1) * BLOCK_WORDS, end) - start - F.col("first"))
    )
    times = mixture_slots(spark, blocks, draws, seed).groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("times"))
    kept = ["id", "version", "source", "size", "source_size", "target"]
    piece = F.when(F.col("times").isNotNull(), F.struct("first", "words", "times"))
    return (
        # Without the hint, Spark takes the slots for as few as the rows they are made from.
        placed.join(times.hint("merge"), ["source_no", "block"], "left")
        .groupBy(*part, "row", *kept)
        .agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
        .select(*kept, "pieces")
    )


def take_mixture(docs: DataFrame, weights: list[float], share: float, most: int = 2) -> DataFrame:
    """``docs`` cut to what the mixture takes, with columns ``doc_id, text, source`` and others as they are.

    A document of which some words are taken twice has a second row with those words.
    Documents of which nothing is taken have no row. Rows that repeat an id and text each
    get pieces of their own, in the order of their other columns.
    """
    mixed = mix_sources(docs, weights, share, most)
    pieces = mixed.select(
        *(F.col(c).alias(f"mixed_{c}") for c in ("id", "version", "source")), "pieces",
        F.row_number().over(Window.partitionBy("id", "version", "source").orderBy("pieces")).alias("mixed_repeat"),
    )
    others = F.to_json(F.struct(*(c for c in docs.columns if c != "text")))
    numbered = docs.withColumn("own_version", F.xxhash64("text")).withColumn(
        "own_repeat", F.row_number().over(Window.partitionBy("doc_id", "own_version", "source").orderBy(others))
    )
    same = (
        F.col("doc_id").eqNullSafe(F.col("mixed_id")) & (F.col("own_version") == F.col("mixed_version"))
        & F.col("source").cast("string").eqNullSafe(F.col("mixed_source")) & (F.col("own_repeat") == F.col("mixed_repeat"))
    )
    words = F.regexp_extract_all("text", F.lit(f"{WORD}[\\x20\\x09-\\x0D]*"), F.lit(0))
    parts = F.filter("pieces", lambda p: p["times"] >= F.col("turn"))
    cut = lambda own: F.flatten(F.transform(parts, lambda p: F.slice(own, p["first"].cast("int") + 1, p["words"].cast("int"))))
    # As a variable of an outer function the words are found once, not again for every piece.
    taken = F.array_join(F.transform(F.array(words), cut)[0], "")
    return (
        numbered.join(pieces.where(F.size("pieces") > 0), same)
        .withColumn("turn", F.explode(F.sequence(F.lit(1).cast("bigint"), F.array_max(F.col("pieces.times")))))
        .withColumn("text", taken)
        .select(docs.columns)
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mixture of 150% of the corpus, sources weighted 3:1:2, takes of each document."""
    taken = F.aggregate("pieces", F.lit(0).cast("bigint"), lambda n, piece: n + piece["words"] * piece["times"])
    return mix_sources(read_table(spark, root, "documents"), weights=[3, 1, 2], share=1.5).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken")
    )
