"""Near duplicates by word n-grams: an exact Jaccard join with prefix trees.

1. Every document becomes a set of hashed n-grams; equal sets count once from here on.
2. N-grams have one global order, rare ones first. Similar sets must share some of their
   first n-grams, so only those are dealt out, to find which sets share any.
3. Sets that share a first n-gram meet in a group under the smallest set of that n-gram.
   A group's sets form a prefix tree: walking it counts shared n-grams once for all sets
   below a node and leaves subtrees that can't reach the threshold.
4. A group too large for a task is cut into blocks that all hold one common set. What
   isn't connected to it inside its block is compared with the other blocks as well.

Links inside a group are returned as a star, never as all pairs.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.intermediate import stored
from tidewater.llm.shingles import shingle_sets
from tidewater.sources.tables import read_table

WORDS = 5
# Linked when 100 * shared n-grams >= PERCENT * n-grams of either.
PERCENT = 75
# Prefixes are longer by 1 n-gram in so many; sets that share fewer drop out early.
SPARE = 20

COUNTERS = 1 << 22
CHUNKS = 64
BLOCK_GRAMS = 1_000_000
BATCH_DOCS = 500

Batches = Iterator[pa.RecordBatch]


def _counter(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(42)).astype(np.int64)


def _set_ids(sets: list[np.ndarray]) -> list[int | None]:
    """A hash of each set as a signed integer; empty sets have none."""
    factors = np.uint64(0x9E3779B97F4A7C15)
    return [int(np.bitwise_xor.reduce(s * factors ^ (s >> np.uint64(17))).view(np.int64)) if len(s) else None for s in sets]


def _docs(batches: Batches) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for whole in batches:
        for start in range(0, whole.num_rows, BATCH_DOCS):
            batch = whole.slice(start, BATCH_DOCS)
            yield batch, shingle_sets(batch.column("text").to_pylist(), WORDS)


def _describe(batches: Batches) -> Batches:
    """A row per document, and at the end of the task how often it saw each counter's n-grams."""
    counts = np.zeros(COUNTERS, np.int32)
    for batch, sets in _docs(batches):
        for grams in sets:
            np.add.at(counts, _counter(grams), 1)
        n, nulls = batch.num_rows, pa.nulls(batch.num_rows, pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(_set_ids(sets), pa.int64()), pa.array([len(s) for s in sets], pa.int32()), pa.array([-1] * n, pa.int32()), nulls],
            ["id", "set_id", "n", "chunk", "counts"],
        )
    for chunk, part in enumerate(np.split(counts, CHUNKS)):
        packed = zlib.compress(part.tobytes(), 1)
        yield pa.RecordBatch.from_pylist([{"id": None, "set_id": None, "n": None, "chunk": chunk, "counts": packed}], DESCRIBED)


DESCRIBED = pa.schema([("id", pa.int64()), ("set_id", pa.int64()), ("n", pa.int32()), ("chunk", pa.int32()), ("counts", pa.binary())])


def _summed(batches: Batches) -> Batches:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, packed in zip(batch.column("chunk").to_pylist(), batch.column("counts")):
            part = np.frombuffer(zlib.decompress(packed.as_py()), np.int32).astype(np.int64)
            sums[chunk] = sums.get(chunk, 0) + part
    for chunk, total in sums.items():
        levels = np.minimum(np.log2(total + 1) * 6, 255).astype(np.uint8)
        yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk], pa.int32()), "levels": [levels.tobytes()]})


def frequency_levels(described: DataFrame) -> np.ndarray:
    """How common the n-grams of each counter are, on a scale of 0 to 255.

    The table has a fixed size, whatever the corpus. It only orders n-grams: a coarse
    count costs time, never a link.
    """
    parts = described.where("chunk >= 0").select("chunk", "counts").repartition("chunk").mapInArrow(_summed, "chunk int, levels binary").collect()
    levels = np.zeros(COUNTERS, np.uint8)
    size = COUNTERS // CHUNKS
    for row in parts:
        levels[row["chunk"] * size : (row["chunk"] + 1) * size] = np.frombuffer(row["levels"], np.uint8)
    return levels


def _first_grams(levels):
    """The first n-grams of every set in the global order, once per set and task."""

    def run(batches: Batches) -> Batches:
        seen: set[int] = set()
        for _, sets in _docs(batches):
            grams, owners = [], []
            for set_id, own in zip(_set_ids(sets), sets):
                if set_id is None or set_id in seen:
                    continue
                seen.add(set_id)
                order = np.lexsort((own, levels.value[_counter(own)]))
                length = len(own) - -(-PERCENT * len(own) // 100) + 1 + len(own) // SPARE
                grams.append(own[order[:length]].view(np.int64))
                owners.append(np.full(len(grams[-1]), set_id))
            if grams:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(grams)), pa.array(np.concatenate(owners))], ["gram", "set_id"])

    return run


def _shared(batches: Batches) -> Batches:
    """Of rows sorted by n-gram and set, those whose n-gram another set has.

    The first and last n-gram of a task may go on in the next one and pass as well.
    """
    rest, first = np.zeros((2, 0), np.int64), True
    for batch in batches:
        rows = np.concatenate([rest, np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])], axis=1)
        rows = rows[:, np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)])]
        # The last two rows wait: the next batch may hold their neighbours.
        same = rows[0, 1:] == rows[0, :-1]
        keep = np.concatenate([[first], same]) | np.concatenate([same, [True]])
        start = 0 if first else 1
        if rows.shape[1] > start + 1:
            yield _pairs(rows[:, start:-1][:, keep[start:-1]])
            rest, first = rows[:, -2:], False
        else:
            rest = rows
    if rest.shape[1]:
        yield _pairs(rest[:, 0 if first else 1 :])


def _pairs(rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(rows[0]), pa.array(rows[1])], ["gram", "set_id"])


class PrefixTree:
    """Sets of ranks in ascending order, with the sets' sizes and connections."""

    SEGMENT, CHILDREN, ENDS, DEPTH, LONGEST, SMALLEST, MEMBER = range(7)
    MIXED = -1

    def __init__(self, sizes: list[int]):
        self.sizes = sizes
        self.parent = list(range(len(sizes)))
        self.root: list = [(), {}, [], 0, 0, 1 << 60, None]

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def connect(self, number: int, ranks: list[int]) -> None:
        """Connect a set with every similar set in the tree."""
        own, size, stack = frozenset(ranks), self.sizes[number], [(self.root, 0)]
        while stack:
            node, shared = stack.pop()
            segment, member = node[self.SEGMENT], node[self.MEMBER]
            if member is not None and member != self.MIXED and self.find(member) == self.find(number):
                continue  # all of this subtree is connected with the set already
            shared += len(own.intersection(segment))
            left = len(ranks) - bisect_right(ranks, segment[-1]) if segment else len(ranks)
            most = shared + min(left, node[self.LONGEST] - node[self.DEPTH])
            if (100 + PERCENT) * most < PERCENT * (size + node[self.SMALLEST]):
                continue
            for other in node[self.ENDS]:
                if (100 + PERCENT) * shared >= PERCENT * (size + self.sizes[other]):
                    self.parent[self.find(other)] = self.find(number)
            stack.extend((child, shared) for child in node[self.CHILDREN].values())

    def insert(self, number: int, ranks: list[int]) -> None:
        node, at = self.root, 0
        while True:
            node[self.LONGEST] = max(node[self.LONGEST], len(ranks))
            node[self.SMALLEST] = min(node[self.SMALLEST], self.sizes[number])
            if node[self.MEMBER] is None:
                node[self.MEMBER] = number
            elif node[self.MEMBER] != self.MIXED and self.find(node[self.MEMBER]) != self.find(number):
                node[self.MEMBER] = self.MIXED
            if at == len(ranks):
                node[self.ENDS].append(number)
                return
            child = node[self.CHILDREN].get(ranks[at])
            if child is None:
                child = [tuple(ranks[at:]), {}, [], len(ranks), 0, 1 << 60, None]
                node[self.CHILDREN][ranks[at]] = child
            else:
                segment, same = child[self.SEGMENT], 0
                while same < len(segment) and at + same < len(ranks) and segment[same] == ranks[at + same]:
                    same += 1
                if same < len(segment):
                    fork = [segment[:same], {segment[same]: child}, [], at + same, *child[self.LONGEST :]]
                    child[self.SEGMENT] = segment[same:]
                    node[self.CHILDREN][ranks[at]] = child = fork
            node, at = child, child[self.DEPTH]


def connected_sets(sets: list[np.ndarray]) -> list[int]:
    """For each set the number of one that all sets connected with it share."""
    sizes = [len(s) for s in sets]
    _, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Common n-grams first, so that similar sets share long paths; unshared ones only count in the sizes.
    rank = np.empty(len(count), np.int64)
    rank[np.argsort(-count, kind="stable")] = np.arange(len(count))
    ranks = np.where(count > 1, rank, -1)[number]
    tree, ends = PrefixTree(sizes), np.cumsum(sizes)
    for i in sorted(range(len(sets)), key=sizes.__getitem__):
        own = np.sort(ranks[ends[i] - sizes[i] : ends[i]])
        own = own[np.searchsorted(own, 0) :].tolist()
        tree.connect(i, own)
        tree.insert(i, own)
    return [tree.find(i) for i in range(len(sets))]


MEMBER_SCHEMA = "leader bigint, block bigint, chunk bigint, set_id bigint, common boolean, grams binary"


def _members(batches: Batches) -> Batches:
    """A row with its n-grams for every group that a document's set goes to."""
    for batch, sets in _docs(batches):
        rows = [
            (r["leader"], r["block"], r["chunk"], wanted, r["common"], grams.tobytes())
            for wanted, found, grams, routes in zip(batch.column("set_id").to_pylist(), _set_ids(sets), sets, batch.column("routes").to_pylist())
            if wanted == found
            for r in routes
        ]
        kinds = [pa.int64()] * 4 + [pa.bool_(), pa.binary()]
        for start in range(0, len(rows), BATCH_DOCS):
            columns = zip(*rows[start : start + BATCH_DOCS])
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["leader", "block", "chunk", "set_id", "common", "grams"])


def _join_groups(batches: Batches) -> Batches:
    """Join each group of rows sorted by group; ``apart`` marks sets not connected to the common one."""
    rows: Iterable[tuple] = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for (leader, _, _), members in groupby(rows, key=lambda row: row[:3]):
        unique = {row[3]: row for row in members}
        ids = list(unique)
        roots = connected_sets([np.frombuffer(row[5], np.uint64) for row in unique.values()])
        common = {roots[i] for i, row in enumerate(unique.values()) if row[4]}
        yield pa.RecordBatch.from_pydict(
            {"leader": [leader] * len(ids), "a": ids, "b": [ids[r] for r in roots], "apart": [r not in common for r in roots]}
        )


def _links(texts: DataFrame, routes: DataFrame) -> DataFrame:
    """Join the groups that ``routes (leader, block, chunk, set_id, common, id)`` describe."""
    wanted = routes.groupBy("id", "set_id").agg(F.collect_list(F.struct("leader", "block", "chunk", "common")).alias("routes"))
    groups = (
        texts.join(wanted, "id")
        .select("text", "set_id", "routes")
        .mapInArrow(_members, MEMBER_SCHEMA)
        .repartition("leader", "block", "chunk")
        .sortWithinPartitions("leader", "block", "chunk")
    )
    return stored(groups.mapInArrow(_join_groups, "leader bigint, a bigint, b bigint, apart boolean"), "near-links")


def _blocks(size: str) -> Column:
    return F.ceil(F.col(size) / BLOCK_GRAMS)


def _across_blocks(members: DataFrame, apart: DataFrame) -> DataFrame:
    """Routes that bring the sets ``apart``, in chunks of bounded size, to every block of their group."""
    chunks = apart.groupBy("leader").agg(F.sum("n").alias("grams")).select("leader", _blocks("grams").alias("chunks"))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))
    columns = ["leader", "block", "chunk", "set_id", "common", "id"]
    probes = apart.join(chunks, "leader").withColumn("chunk", F.pmod(F.xxhash64("set_id"), "chunks")).withColumn("block", every("blocks"))
    return probes.select(columns).unionByName(members.join(chunks, "leader").withColumn("chunk", every("chunks")).select(columns))


def link_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_shingles, component_id`` for each row.

    Documents are linked when they share enough of their distinct 5-word n-grams (A-Z in
    lower case); ``component_id`` is the smallest id that links reach. Null texts and
    texts without words have no n-grams and link with nothing. Rows that repeat an id
    count as one document with several texts. A component without any id has a null one.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    described = stored(texts.mapInArrow(_describe, "id bigint, set_id bigint, n int, chunk int, counts binary"), "ngram-sets")
    levels = docs.sparkSession.sparkContext.broadcast(frequency_levels(described))
    rows = described.where("chunk < 0").select("id", "set_id", "n")
    sets = rows.where("set_id is not null").groupBy("set_id").agg(F.min("id").alias("id"), F.max("n").alias("n"))

    firsts = texts.mapInArrow(_first_grams(levels), "gram bigint, set_id bigint")
    shared = stored(
        firsts.repartitionByRange("gram", "set_id").sortWithinPartitions("gram", "set_id").mapInArrow(_shared, "gram bigint, set_id bigint"),
        "shared-ngrams",
    )
    # A set needs this many shared first n-grams to be similar to a smaller or equal one.
    needed = 1 + F.floor(F.ceil(F.col("n") * PERCENT / 100) / SPARE)
    candidates = shared.groupBy("set_id").agg(F.count(F.lit(1)).alias("shared")).join(sets, "set_id").where(F.col("shared") >= needed)
    leaders = shared.groupBy("gram").agg(F.min("set_id").alias("leader"), F.max("set_id").alias("last")).where("leader <> last")
    met = stored(
        shared.join(leaders.drop("last"), "gram").select("leader", "set_id").distinct().join(candidates.drop("shared"), "set_id"), "candidates"
    )
    groups = met.groupBy("leader").agg(F.sum("n").alias("grams"), F.min("set_id").alias("first"), F.max("set_id").alias("last"))
    sized = met.join(groups.where("first <> last").withColumn("blocks", _blocks("grams")), "leader")
    common = F.col("set_id") == F.col("first")
    own_block = F.pmod(F.xxhash64("set_id"), "blocks")
    routes = sized.select(
        "leader", "set_id", "id", "n", "blocks", common.alias("common"),
        F.explode(F.when(common, F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).otherwise(F.array(own_block))).alias("block"),
    )
    inside = _links(texts, routes.withColumn("chunk", F.lit(0).cast("bigint")))

    # Second pass, for groups of several blocks: what the common set doesn't reach meets every block.
    cut = routes.where("blocks > 1").drop("common").withColumn("common", F.lit(False))
    apart = inside.where("apart").select("leader", F.col("a").alias("set_id")).distinct()
    apart = stored(cut.join(apart, ["leader", "set_id"]), "apart")
    links = inside if apart.isEmpty() else inside.unionByName(_links(texts, _across_blocks(cut, apart)))

    ids = sets.select("set_id", "id")
    links = links.where("a <> b").select("a", "b")
    for end in ("a", "b"):
        links = links.join(ids.select(F.col("set_id").alias(end), F.col("id").alias(f"{end}_id")), end)
    components = connected_components(links.select(F.col("a_id").alias("a"), F.col("b_id").alias("b")))
    of_set = ids.join(components, ids["id"] == components["node"], "left").select("set_id", F.coalesce("component", "id").alias("component_id"))
    return rows.join(of_set, "set_id", "left").select(
        F.col("id").alias(id_col), F.col("n").cast("bigint").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The component of near duplicates of every document."""
    return link_near_duplicates(read_table(spark, root, "documents"))
