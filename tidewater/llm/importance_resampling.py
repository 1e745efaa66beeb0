"""Drawing documents that resemble a target text set, by importance resampling.

Runs of words are hashed to a fixed number of buckets. A bucket's gain says how much more
often it occurs in the target than in the corpus; a document's weight is the sum of the
gains over its runs. With random noise of the right shape added, the highest scores are a
draw without replacement in proportion to the weights.

The score at which the draw ends is found without sorting the corpus: every partition
names the median of its keys that are still in question, and the median of these,
weighted by how many keys each stands for, leaves at least a quarter of all keys on
either side. One pass counts them, and those on the wrong side are out of question.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.intermediate import stored
from tidewater.operators.keys import dense_keys
from tidewater.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bytes as they count: A-Z in lower case, and ASCII but letters and digits as spaces.
PLAIN = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256)).lower()
LAST = np.iinfo(np.int64).max
# Words whose bucket a task remembers.
REMEMBERED = 1 << 18

Batches = Iterator[pa.RecordBatch]


class Buckets(dict):
    """The bucket of each run of words."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, run: bytes) -> int:
        bucket = crc32(run) % self.buckets
        if len(self) < REMEMBERED:
            self[run] = bucket
        return bucket

    def of(self, text: str | None, longest: int) -> tuple[int, np.ndarray]:
        """The number of words in a text, and the bucket of every run of 1 to ``longest`` of them."""
        words = (text or "").encode().translate(PLAIN).split()
        runs = list(map(self.__getitem__, words))
        for length in range(2, longest + 1):
            runs += (self[b" ".join(words[i : i + length])] for i in range(len(words) - length + 1))
        return len(words), np.array(runs, np.int64)


def bucket_counts(docs: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How often every bucket occurs in all texts."""

    def count(batches: Batches) -> Batches:
        bucket, total = Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            runs = [bucket.of(text.as_py(), longest)[1] for text in batch.column(0)]
            total += np.bincount(np.concatenate(runs), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    found = docs.select(text_col).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for bucket, n in found.collect():  # one row per bucket
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of a bucket's smoothed shares in the target and the corpus."""
    buckets, total, wanted = len(corpus), int(corpus.sum()), int(target.sum())
    ratio = lambda s, t: (t + 1) * (total + buckets) / ((s + 1) * (wanted + buckets))
    return np.array([math.floor(1000 * math.log(ratio(int(s), int(t)))) for s, t in zip(corpus, target)], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray, longest: int, text_col: str) -> DataFrame:
    """``docs`` without the text, with ``n_words``, ``n_features`` and ``weight``."""
    kept = [c for c in docs.columns if c != text_col]

    def score(batches: Batches) -> Batches:
        bucket = Buckets(len(gain))
        for batch in batches:
            found = [bucket.of(text.as_py(), longest) for text in batch.column(text_col)]
            own = [[words for words, _ in found], [len(runs) for _, runs in found], [int(gain[runs].sum()) for _, runs in found]]
            arrays = [batch.column(name) for name in kept] + [pa.array(values, pa.int64()) for values in own]
            yield pa.RecordBatch.from_arrays(arrays, [*kept, "n_words", "n_features", "weight"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema)
    return docs.mapInArrow(score, f"{types}, n_words bigint, n_features bigint, weight bigint")


def _medians(batches: Batches) -> Batches:
    """The number of keys in a partition and their median."""
    tables = [pa.Table.from_batches([batch]) for batch in batches]
    keys = pa.concat_tables(tables) if tables else None
    if keys is not None and len(keys):
        low, tie = keys.column("low").to_numpy(), keys.column("tie").to_numpy()
        middle = np.lexsort((tie, low))[len(keys) // 2]
        yield pa.RecordBatch.from_pylist([{"low": int(low[middle]), "tie": int(tie[middle]), "n": len(keys)}])


def key_of_rank(keys: DataFrame, rank: int) -> tuple[int, int]:
    """The key ``(low, tie)`` that ``rank`` keys come up to, itself included, smallest first."""
    above, below = F.lit(True), F.lit(True)  # between these the key can still be
    while True:
        left = keys.where(above & below)
        medians = sorted(map(tuple, left.mapInArrow(_medians, "low bigint, tie bigint, n bigint").collect()))  # one row per partition
        half = sum(n for *_, n in medians) / 2
        low, tie = next(key for *key, upto in zip(*list(zip(*medians))[:2], accumulate(n for *_, n in medians)) if upto >= half)
        smaller = (F.col("low") < low) | ((F.col("low") == low) & (F.col("tie") < tie))
        same = (F.col("low") == low) & (F.col("tie") == tie)
        before, equal = left.agg(F.count_if(smaller), F.count_if(same)).first()
        if before < rank <= before + equal:
            return low, tie
        if rank <= before:
            below = smaller
        else:
            rank -= before + equal
            above = ~smaller & ~same


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """All columns of ``docs`` but the text, with ``_n_features, _weight, _score, _rank``.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn
    (rounded down): those with the highest scores, ties to the smaller id. ``_rank``
    numbers them in that order and is null for all others. The noise depends on ``seed``
    and the id alone, so reruns draw the same documents. Null and empty texts have no
    features and weight 0. A missing id comes after all others. Rows that repeat an id
    count one by one.
    """
    gain = gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, text_col, longest, buckets))
    others = [c for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*others).alias("row"), F.col(id_col).cast("bigint").alias("id"), text_col)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(chance))).cast("bigint")
    scored = weigh(rows, gain, longest, text_col).withColumn("score", F.col("weight") + noise)
    # Highest scores first, as ascending numbers.
    scored = stored(scored.withColumns({"low": -F.col("score"), "tie": F.coalesce("id", F.lit(int(LAST)))}), "scored-documents")
    eligible = F.col("n_words") >= min_words
    drawn = scored.where(eligible).count() * percent // 100
    unranked = F.lit(None).cast("bigint")
    if drawn:
        low, tie = key_of_rank(scored.where(eligible).select("low", "tie"), drawn)
        ahead = eligible & ((F.col("low") < low) | ((F.col("low") == low) & (F.col("tie") <= tie)))
        order = [F.col("low"), F.col("tie"), F.xxhash64("row")]
        winners, _ = dense_keys(scored.where(ahead), order, F.col("low"), "rank")
        # Rows that repeat the last id drawn share its key, and may be more than are drawn.
        winners = winners.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
        ranked = winners.unionByName(scored.where(~ahead).withColumn("rank", unranked))
    else:
        ranked = scored.withColumn("rank", unranked)
    return ranked.select(
        "row.*", F.col("n_features").alias("_n_features"), F.col("weight").alias("_weight"), F.col("score").alias("_score"), F.col("rank").alias("_rank")
    )


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark's texts."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return resample(docs, read_table(spark, root, "benchmark")).select(
        "doc_id", *(F.col(f"_{name}").alias(name) for name in ("n_features", "weight", "score", "rank"))
    )
