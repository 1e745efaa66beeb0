"""Document fingerprints that tell two versions apart: invertible Bloom lookup tables.

A text is a set of paragraph digests. Its sketch adds each digest to three cells. The
difference of two sketches holds only what the texts don't share, and peeling cells with a
single digest recovers it. Where too much differs for the sketch, larger ones are tried.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame

# A paragraph is a line; long lines are cut at sentence ends, and sentences after 200 characters.
# Marks that no sentence precedes are a paragraph too.
PARAGRAPH = regex.compile(r"[^\n.!?]{1,200}[.!?]*|[.!?]+")
HASHES = 3
FINGERPRINT_CELLS = 24
GROWTH = 4
CHUNK_CELLS = 1 << 21

Digests = tuple[np.ndarray, np.ndarray]


def _mixed(keys: np.ndarray, turn: int) -> np.ndarray:
    mixed = (keys + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(32))


def paragraph_digests(texts: list[str | None]) -> Digests:
    """``(text number, digest)`` of all paragraphs; a repeated one gets a new digest each time."""
    counts, keys = [], []
    for text in texts:
        own = [xxhash.xxh3_64_intdigest(p) for p in PARAGRAPH.findall(text or "")]
        counts.append(len(own))
        keys += own
    owner, keys = np.repeat(np.arange(len(texts)), counts), np.array(keys, np.uint64)
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    at = np.arange(len(keys))
    repeat = at - np.maximum.accumulate(np.where(fresh, at, 0))
    return owner, np.where(repeat > 0, _mixed(keys ^ repeat.astype(np.uint64), 9), keys)


class Sketches:
    """One sketch of ``cells`` cells for each of ``texts`` texts."""

    def __init__(self, texts: int, cells: int):
        self.texts, self.cells = texts, cells
        self.count = np.zeros(texts * cells, np.int32)
        self.keys = np.zeros(texts * cells, np.uint64)
        self.checks = np.zeros(texts * cells, np.uint32)

    def add(self, owner: np.ndarray, keys: np.ndarray, sign: np.ndarray | int = 1) -> None:
        part, checks = self.cells // HASHES, _mixed(keys, HASHES).astype(np.uint32)
        for turn in range(HASHES):
            at = owner * self.cells + turn * part + (_mixed(keys, turn) % np.uint64(part)).astype(np.int64)
            np.add.at(self.count, at, sign)
            np.bitwise_xor.at(self.keys, at, keys)
            np.bitwise_xor.at(self.checks, at, checks)

    def subtract(self, other: Sketches) -> None:
        self.count -= other.count
        self.keys ^= other.keys
        self.checks ^= other.checks

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Recover ``(text number, digest, sign)``; the last array says which texts are complete."""
        found: list[tuple[np.ndarray, ...]] = []
        for _ in range(self.cells + 1):
            at = np.flatnonzero(np.abs(self.count) == 1)
            at = at[_mixed(self.keys[at], HASHES).astype(np.uint32) == self.checks[at]]
            if not len(at):
                break
            pure = np.unique(np.rec.fromarrays([at // self.cells, self.keys[at], self.count[at]], names="owner,key,sign"))
            owner, keys, sign = pure["owner"], pure["key"], pure["sign"]
            self.add(owner, keys, -sign)
            found.append((owner, keys, sign))
        rest = (self.count != 0) | (self.keys != 0)
        complete = ~rest.reshape(self.texts, self.cells).any(axis=1)
        merged = [np.concatenate(x) for x in zip(*found)] if found else [np.array([], t) for t in (np.int64, np.uint64, np.int32)]
        return *merged, complete

    def texts_encoded(self) -> list[str]:
        cell = np.rec.fromarrays([self.count.astype("<i2"), self.keys.astype("<u8"), self.checks.astype("<u4")])
        rows = cell.reshape(self.texts, self.cells)
        return [base64.b64encode(row.tobytes()).decode("ascii") for row in rows]


def _sketched(digests: Digests, texts: int, cells: int) -> Sketches:
    sketches = Sketches(texts, cells)
    sketches.add(*digests)
    return sketches


def _of_texts(digests: Digests, numbers: np.ndarray) -> Digests:
    """The digests of the given texts only (ascending), numbered from 0."""
    owner, keys = digests
    at = np.searchsorted(numbers, owner)
    own = (at < len(numbers)) & (numbers[np.minimum(at, len(numbers) - 1)] == owner)
    return at[own], keys[own]


def differing_digests(old: Digests, new: Digests, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(text number, digest, sign)`` of all paragraphs in one version only: 1 old, -1 new."""
    done: list[tuple[np.ndarray, ...]] = []
    todo, cells = np.arange(texts), FINGERPRINT_CELLS
    while len(todo):
        failed = []
        step = max(1, CHUNK_CELLS // cells)
        for start in range(0, len(todo), step):
            numbers = todo[start : start + step]
            difference = _sketched(_of_texts(old, numbers), len(numbers), cells)
            difference.subtract(_sketched(_of_texts(new, numbers), len(numbers), cells))
            owner, keys, sign, complete = difference.peel()
            good = complete[owner]
            done.append((numbers[owner[good]], keys[good], sign[good]))
            failed.append(numbers[~complete])
        todo, cells = np.concatenate(failed), cells * GROWTH
    return tuple(np.concatenate(x) for x in zip(*done))


def likeness(old: Digests, new: Digests, texts: int) -> np.ndarray:
    """Shared paragraphs as a share of all paragraphs of both versions; 1 for two empty texts."""
    both = np.bincount(old[0], minlength=texts) + np.bincount(new[0], minlength=texts)
    apart = np.bincount(differing_digests(old, new, texts)[0], minlength=texts)
    return np.where(both == 0, 1.0, (both - apart) / np.maximum(both + apart, 1))


def compare_versions(rows: DataFrame, id_col: str, text_col: str, versions: dict[str, str], kept: list[str]) -> DataFrame:
    """Sketch texts and compare each with other columns of its row.

    ``versions`` maps a column of texts to the name of its likeness, a number from 0 to 1.
    Returns the id and ``kept`` columns, ``<column>_fingerprint`` for all text columns and
    the likenesses. Null texts count as empty. Equal texts have equal fingerprints.
    """
    columns = [text_col, *versions]
    plain = rows.select(id_col, *kept).schema
    names = [*(f"{c}_fingerprint" for c in columns), *versions.values()]
    kinds = ["string"] * len(columns) + ["double"] * len(versions)
    schema = ", ".join(
        [f"`{f.name}` {f.dataType.simpleString()}" for f in plain] + [f"`{n}` {k}" for n, k in zip(names, kinds)]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                n = batch.num_rows
                digests = {c: paragraph_digests(batch.column(c).to_pylist()) for c in columns}
                prints = [pa.array(_sketched(digests[c], n, FINGERPRINT_CELLS).texts_encoded()) for c in columns]
                alike = [pa.array(likeness(digests[text_col], digests[c], n)) for c in versions]
                own = [batch.column(f.name) for f in plain]
                yield pa.RecordBatch.from_arrays([*own, *prints, *alike], [*plain.names, *names])

    return rows.select(id_col, *kept, *columns).mapInArrow(run, schema)
