"""What each text filter removes, alone and in every order with the others.

The filters on words read a sparse document-term matrix. Tasks cut their documents into
shards with a dictionary of their own. The words of all shards are numbered together, and
every shard gets the numbers of its words back: a row of the matrix lists a document's
terms and their counts. Its sum is the number of words, its length that of distinct words.

Filters by letter:

- A: too few words
- B: too small a share of distinct words
- C: too many capital letters
- D: has a character that prose seldom has
- E: a document with a smaller id has the same text
"""

from __future__ import annotations

import hashlib
import math
import sys
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import permutations
from string import ascii_uppercase

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.intermediate import stored
from tidewater.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILTERS = "ABCDE"
A, B, C, D, E = (1 << i for i in range(len(FILTERS)))
MARKS = b"#$%&*|"

# A shard ends with the document that brings it to so many words and documents.
SHARD_WORDS = 1 << 21
# Copies of one text meet in so many tasks.
SLICES = 64

FACTS = pa.schema([("id", pa.int64()), ("part", pa.string()), ("digest", pa.binary()), ("fails", pa.int32())])
SHARD = pa.schema([
    ("shard", pa.int64()), *((field.name, pa.list_(field.type)) for field in FACTS),
    ("sizes", pa.list_(pa.int32())), ("words", pa.list_(pa.binary())), ("places", pa.binary()), ("counts", pa.binary()),
])
SHARD_TYPE = (
    "shard bigint, id array<bigint>, part array<string>, digest array<binary>, fails array<int>, "
    "sizes array<int>, words array<binary>, places binary, counts binary"
)

Batches = Iterator[pa.RecordBatch]


def pack(values: array) -> bytes:
    """Compress integers byte by byte, as the upper bytes of most are 0."""
    return zstandard.ZstdCompressor().compress(np.array(values, np.int32).view(np.uint8).reshape(-1, 4).T.tobytes())


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.int32).ravel()


def _shards(batches: Batches, max_capitals: int) -> Batches:
    """Shards of documents ``(id, part, text)``, with the filters on characters applied."""
    number = TaskContext.get().partitionId() << 32
    place: defaultdict[bytes, int] = defaultdict()
    place.default_factory = place.__len__
    lists, places, counts = defaultdict(list), array("i"), array("i")

    def shard() -> pa.RecordBatch:
        own = {"shard": number, **lists, "words": list(place), "places": pack(places), "counts": pack(counts)}
        return pa.RecordBatch.from_pylist([own], SHARD)

    for batch in batches:
        for doc, part, text in zip(batch.column("id").to_pylist(), batch.column("part").to_pylist(), batch.column("text")):
            text = text.as_py() or ""
            data = text.encode()
            capitals = len(data) - len(data.translate(None, ascii_uppercase.encode()))
            marked = len(data.translate(None, MARKS)) < len(data)
            fails = C * (100 * capitals > max_capitals * len(text)) + D * marked
            terms = Counter(data.split())  # at space and tab to carriage return
            row = {"id": doc, "part": part, "digest": hashlib.sha256(data).digest(), "fails": fails, "sizes": len(terms)}
            for name, value in row.items():
                lists[name].append(value)
            places.extend(map(place.__getitem__, terms))
            counts.extend(terms.values())
            if len(places) + len(lists["id"]) >= SHARD_WORDS:
                yield shard()
                number += 1
                place.clear()
                lists.clear()
                places, counts = array("i"), array("i")
    if lists:
        yield shard()


def _matrix_rows(shard: pa.Table, words: pa.Table) -> pa.Table:
    """The documents of a shard with the common numbers of their terms."""
    own = {name: shard.column(name).combine_chunks().flatten() for name in (*FACTS.names, "sizes")}
    places, counts = (unpack(shard.column(name)[0].as_py()) for name in ("places", "counts"))
    terms = np.empty(len(words), np.int64)
    terms[words.column("place").to_numpy()] = words.column("term").to_numpy()
    offsets = pa.array(np.concatenate([[0], np.cumsum(own["sizes"].to_numpy())]), pa.int32())
    rows = {name: own[name] for name in FACTS.names}
    rows["terms"] = pa.ListArray.from_arrays(offsets, pa.array(terms[places]))
    rows["counts"] = pa.ListArray.from_arrays(offsets, pa.array(counts))
    return pa.table(rows)


def term_matrix(docs: DataFrame, max_capitals: int) -> DataFrame:
    """``id, part, digest, fails, terms, counts`` for documents ``(id, part, text)``.

    Equal words have the same number in ``terms`` everywhere, and no others have it.
    """
    shards = stored(docs.mapInArrow(lambda batches: _shards(batches, max_capitals), SHARD_TYPE), "term-shards")
    words = shards.select(F.col("shard").alias("in_shard"), F.posexplode("words").alias("place", "word"))
    # Words with one hash are told apart by their order.
    number = F.dense_rank().over(Window.partitionBy("hash").orderBy("word"))
    words = words.withColumn("hash", F.hash("word")).select(
        "in_shard", "place", (F.shiftleft(F.col("hash").cast("bigint"), 32) + number).alias("term")
    )
    return (
        shards.drop("words").groupBy("shard").cogroup(words.groupBy("in_shard"))
        .applyInArrow(_matrix_rows, "id bigint, part string, digest binary, fails int, terms array<bigint>, counts array<int>")
    )


def failed_filters(
    docs: DataFrame, min_words: int = 50, min_distinct: int = 65, max_capitals: int = 5,
    id_col: str = "doc_id", part_col: str = "source", text_col: str = "text",
) -> DataFrame:
    """``id, part, fails`` for every row: the filters that it fails, as bits from A on.

    The limits of B and C are in percent. Null texts are empty, and a missing part is the
    empty string. Rows without an id have no smaller id. Rows that repeat an id are judged
    one by one.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.col(text_col).alias("text"))
    matrix = term_matrix(rows, max_capitals).select(
        "id", "part", "digest", "fails",
        F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, n: total + n).alias("words"),
        F.size("terms").alias("distinct"),
    )
    few = F.when(F.col("words") < min_words, A).otherwise(0)
    repetitive = F.when(100 * F.col("distinct") < min_distinct * F.col("words"), B).otherwise(0)
    judged = stored(
        matrix.select("id", "part", "digest", (F.col("fails") + few + repetitive).alias("fails"), F.pmod(F.xxhash64("id"), F.lit(SLICES)).alias("slice")),
        "judged-documents",
    )
    firsts = judged.groupBy("digest", "slice").agg(F.min("id").alias("first"))
    firsts = firsts.withColumn("first", F.min("first").over(Window.partitionBy("digest")))
    copied = F.when(F.col("first") < F.col("id"), E).otherwise(0)
    return judged.join(firsts, ["digest", "slice"]).select("id", "part", (F.col("fails") + copied).alias("fails"))


def effects(spark: SparkSession) -> DataFrame:
    """What each step of each order of the filters does to a document, by the filters that it fails."""
    rows = []
    orders = math.factorial(len(FILTERS))
    for order in permutations(FILTERS):
        before = 0
        for step, letter in enumerate(order, 1):
            own = 1 << FILTERS.index(letter)
            for fails in range(1 << len(FILTERS)):
                hit, gone = bool(fails & own), bool(fails & before)
                # In one of so many orders as it fails filters, this one comes first of them.
                shapley = orders // fails.bit_count() if hit else 0
                rows.append(("".join(order), step, fails, int(not hit and not gone), int(hit and not gone), int(hit and gone), int(fails == own), shapley))
            before |= own
    return spark.createDataFrame(rows, "filter_order string, step int, fails int, keeps int, removes int, repeats int, alone int, shapley int")


def audit_filters(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of filters and step, from ``id, part, fails`` and ``id, good, toxic``.

    Counts documents kept after the step, removed by it, failing its filter but removed
    before (``redundant``) and failing no other filter (``unique_fails``); the good and the
    toxic ones that it removes; and what its filter removes over all orders (``shapley``).
    """
    known = labels.groupBy("id").agg(F.max(F.col("good").cast("int")).alias("good"), F.max(F.col("toxic").cast("int")).alias("toxic"))
    # At most 32 rows per part from here on.
    counts = judged.join(known, "id", "left").groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")
    )
    total = lambda count, effect: F.sum(F.col(count) * F.col(effect)).cast("bigint")
    return counts.join(F.broadcast(effects(judged.sparkSession)), "fails").groupBy("part", "filter_order", "step").agg(
        total("docs", "keeps").alias("kept"),
        total("docs", "removes").alias("removed"),
        total("docs", "repeats").alias("redundant"),
        total("docs", "alone").alias("unique_fails"),
        total("good", "removes").alias("good_lost"),
        total("toxic", "removes").alias("toxic_lost"),
        total("docs", "shapley").alias("shapley"),
    )


def filters_of_documents_audited(spark: SparkSession, root: str) -> DataFrame:
    """How the filters interact on the documents of every source."""
    labels = read_table(spark, root, "labels").select(
        F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic")
    )
    return audit_filters(failed_filters(read_table(spark, root, "documents")), labels)
