"""Hashed word n-grams of whole batches of texts, computed with array operations."""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_chance = np.random.default_rng(5)
_BYTE = _chance.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(max(count - 1, 0), base)]))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z in lower case, and how many each text has."""
    encoded = [(text or "").encode().lower() + b" " for text in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    ends = np.cumsum([len(e) for e in encoded])
    counts = np.diff(np.searchsorted(starts, np.concatenate([[0], ends])))
    if not len(starts):
        return np.array([], np.uint64), counts
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data)))).astype(np.int64) if starts[0] == 0 else None
    if place is None:
        place = np.concatenate([np.zeros(starts[0], np.int64), np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))])
    longest = int(place.max()) + 1
    values = np.where(space, np.uint64(0), _BYTE[data] * _powers(_STEP, longest)[place])
    return mixed(np.add.reduceat(values, starts)), counts


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """Each text's distinct n-grams of ``words`` words, as sorted hashes.

    A text with fewer words is one n-gram of all its words; one without words has none.
    """
    hashes, counts = word_hashes(texts)
    powers = _powers(_STEP, words)
    grams = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for turn in range(words):
        grams += hashes[turn : turn + len(grams)] * powers[turn]
    grams = mixed(grams)
    sets, at = [], 0
    for count in counts.tolist():
        if count >= words:
            sets.append(np.unique(grams[at : at + count - words + 1]))
        elif count:
            whole = (hashes[at : at + count] * powers[:count]).sum(dtype=np.uint64) + np.uint64(count)
            sets.append(mixed(np.array([whole], np.uint64)))
        else:
            sets.append(np.array([], np.uint64))
        at += count
    return sets
