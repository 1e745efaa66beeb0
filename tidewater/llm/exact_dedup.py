"""Exact deduplication of texts with radix tries.

Every scan task first merges its own copies in a trie, so a text that fills a third of
the table leaves each task once. The remaining texts are dealt out by length and content
hash and merged in a second trie, which compares whole byte strings and keeps one owner
per text. A trie over its memory limit spills its largest subtree to the task's scratch
file and finishes it later.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

TRIE_BYTES = 96 << 20
BATCH_BYTES = 8 << 20
NODE_BYTES = 300

LABEL, CHILDREN, OWNER = range(3)


class OwnerTrie:
    """A compressed radix trie from byte strings to ``[digest, owner id, copies]``."""

    def __init__(self, keep_largest: bool):
        self.better = max if keep_largest else min
        self.root: list = [b"", {}, None]
        self.held = 0
        self.texts = 0

    def insert(self, text: bytes, digest: bytes, owner: int | None, copies: int) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node[CHILDREN].get(text[at])
            if child is None:
                child = [text[at:], {}, None]
                node[CHILDREN][text[at]] = child
                self.held += len(text) - at + NODE_BYTES
                node = child
                break
            label = child[LABEL]
            if not text.startswith(label, at):
                shared = _shared_length(label, text, at)
                fork = [label[:shared], {label[shared]: child}, None]
                child[LABEL] = label[shared:]
                node[CHILDREN][text[at]] = fork
                self.held += NODE_BYTES
                child, label = fork, fork[LABEL]
            node, at = child, at + len(label)
        if node[OWNER] is None:
            node[OWNER] = [digest, owner, copies]
            self.texts += 1
            return
        entry = node[OWNER]
        entry[1] = self.better((x for x in (entry[1], owner) if x is not None), default=None)
        entry[2] += copies

    def entries(self, node: list | None = None, prefix: bytes = b"") -> Iterator[tuple[bytes, list]]:
        """Each text under ``node`` with its entry; ``prefix`` leads to the node."""
        stack = [(node or self.root, prefix)]
        while stack:
            node, prefix = stack.pop()
            text = prefix + node[LABEL]
            if node[OWNER] is not None:
                yield text, node[OWNER]
            stack.extend((child, text) for child in node[CHILDREN].values())

    def cut_largest(self) -> tuple[bytes, list[tuple[bytes, list]]]:
        """Remove the largest subtree below the first fork: its prefix and its entries."""
        node, prefix = self.root, b""
        while len(node[CHILDREN]) == 1 and node[OWNER] is None:
            node = next(iter(node[CHILDREN].values()))
            prefix += node[LABEL]
        sizes = {first: _subtree_bytes(child) for first, child in node[CHILDREN].items()}
        first = max(sizes, key=sizes.get)
        cut = list(self.entries(node[CHILDREN].pop(first)))
        self.held -= sizes[first]
        self.texts -= len(cut)
        return prefix + bytes([first]), [(text[1:], entry) for text, entry in cut]


def _subtree_bytes(node: list) -> int:
    total, stack = 0, [node]
    while stack:
        node = stack.pop()
        total += len(node[LABEL]) + NODE_BYTES
        stack.extend(node[CHILDREN].values())
    return total


def _shared_length(label: bytes, text: bytes, at: int) -> int:
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


def merge_owners(rows: Iterable[tuple], keep_largest: bool, limit: int = TRIE_BYTES) -> Iterator[list]:
    """One ``[digest, owner, copies]`` per distinct text of ``(text, digest, owner, copies)`` rows.

    Beyond ``limit`` bytes the largest subtree moves to a scratch file, which takes all
    later texts under its prefix and is merged on its own at the end.
    """
    trie = OwnerTrie(keep_largest)
    spilled: dict[bytes, object] = {}
    for text, digest, owner, copies in rows:
        prefix = next((p for p in spilled if text.startswith(p)), None)
        if prefix is not None:
            pickle.dump((text[len(prefix) :], digest, owner, copies), spilled[prefix])
            continue
        trie.insert(text, digest, owner, copies)
        while trie.held > limit and trie.texts > 1:
            prefix, cut = trie.cut_largest()
            spilled[prefix] = tempfile.TemporaryFile()
            for rest, entry in cut:
                pickle.dump((rest, *entry), spilled[prefix])
    yield from (entry for _, entry in trie.entries())
    del trie
    for file in spilled.values():
        file.seek(0)
        yield from merge_owners(_unpickled(file), keep_largest, limit)
        file.close()


def _unpickled(file) -> Iterator[tuple]:
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _normalised(batch: pa.RecordBatch) -> Iterator[bytes]:
    """UTF-8 bytes with A-Z lower-cased; a null text is empty."""
    for text in batch.column("text").cast(pa.binary()):
        yield (text.as_py() or b"").lower()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256(text).digest() for text in _normalised(batch)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(digests, pa.binary())], ["id", "digest"])


def _merge_local(keep_largest: bool):
    """Merge the copies inside one scan task; over the limit, emit and start afresh."""

    def emit(trie: OwnerTrie) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0
        for text, entry in trie.entries():
            rows.append((text, *entry))
            size += len(text)
            if size > BATCH_BYTES:
                yield _text_batch(rows)
                rows, size = [], 0
        if rows:
            yield _text_batch(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = OwnerTrie(keep_largest)
        for batch in batches:
            for id_, text in zip(batch.column("id").to_pylist(), _normalised(batch)):
                trie.insert(text, hashlib.sha256(text).digest(), id_, 1)
                if trie.held > TRIE_BYTES:
                    yield from emit(trie)
                    trie = OwnerTrie(keep_largest)
        yield from emit(trie)

    return run


def _text_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.binary(), pa.binary(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows), types)], ["text", "digest", "owner", "copies"]
    )


def _merge_all(keep_largest: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        owners = merge_owners(rows, keep_largest)
        while some := list(islice(owners, 10_000)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*some), (pa.binary(), pa.int64(), pa.int64()))],
                ["digest", "owner", "copies"],
            )

    return run


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_largest: bool = False) -> DataFrame:
    """One row per input row: ``id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after lower-casing A-Z; a null text counts as empty.
    The smallest id of a group stays, or the largest with ``keep_largest``. Rows without
    an id lose to any row with one; a group of only such rows has a null ``keep_id`` and
    keeps them all. Rows repeated with the same id are all kept or all dropped together.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    owners = (
        texts.mapInArrow(_merge_local(keep_largest), "text binary, digest binary, owner bigint, copies bigint")
        .repartition(F.octet_length("text"), F.xxhash64("text"))
        .mapInArrow(_merge_all(keep_largest), "digest binary, owner bigint, copies bigint")
    )
    return (
        texts.mapInArrow(_digests, "id bigint, digest binary")
        .join(owners, "digest")
        .select(
            F.col("id").alias(id_col),
            F.col("owner").alias("keep_id"),
            F.col("copies").alias("group_size"),
            F.col("id").eqNullSafe(F.col("owner")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def copies_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Mark the copies among all documents; of equal texts the newest (largest id) stays."""
    return find_copies(read_table(spark, root, "documents"), keep_largest=True)
