"""Hashes of words and word shingles for whole Arrow batches at once.

Words are runs of characters other than space and the controls 9 to 13. Word
hashes come from one running polynomial sum over the batch's bytes, so no word
is ever made into a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1_500_000
# Hashing takes about fifty bytes of working memory for each byte of text, and a worker keeps some of it for its next task.
HASHED_BYTES = 500_000
SHINGLE_WORDS = 5

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
_random = np.random.default_rng(20240607)
_BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_STEPS = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


class Words(NamedTuple):
    """Word hashes of several texts; those of text i are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64, and of its inverse."""
    if len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:size], _powers["down"][:size]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins; null counts as empty."""
    texts = texts.cast(pa.string()).fill_null("")
    _, places, data = texts.buffers()
    offsets = np.frombuffer(places, dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], text: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``limit`` bytes of text; a longer text gets a slice of its own."""
    for batch in batches:
        if not len(batch):
            continue
        _, offsets = text_bytes(batch[text])
        start = 0
        while start < len(batch):
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def hash_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> Words:
    """Hash every word of the texts; ``fold_case`` lower-cases A-Z first."""
    size = len(data)
    if not size:
        return Words(np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64))
    inside = ~_IS_SPACE[data]
    before = np.empty(size, dtype=bool)
    before[0], before[1:] = False, inside[:-1]
    before[offsets[:-1][offsets[:-1] < size]] = False
    after = np.empty(size, dtype=bool)
    after[-1], after[:-1] = False, inside[1:]
    last = offsets[1:] - 1
    after[last[last >= 0]] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    up, down = powers(size)
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum((_FOLDED_CODES if fold_case else _BYTE_CODES)[data] * up, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray) -> np.ndarray:
    """Hash of each run of five words in a row; runs may cross from one text to the next."""
    count = len(hashes) - SHINGLE_WORDS + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for i, step in enumerate(_STEPS):
        total += hashes[i : i + count] * step
    return mix(total)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """For each text its sorted distinct shingle hashes: five words, or all words where there are fewer."""
    words = hash_words(*text_bytes(texts))
    runs = windows(words.hashes)
    found = []
    for start, stop in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if stop - start >= SHINGLE_WORDS:
            found.append(np.unique(runs[start : stop - SHINGLE_WORDS + 1]))
        elif stop > start:
            few = words.hashes[start:stop]
            found.append(mix((few * _STEPS[: len(few)]).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(few))))
        else:
            found.append(np.zeros(0, dtype=np.uint64))
    return found
