"""Hashed word shingles of whole Arrow text columns, computed with array operations.

A word is a run of bytes other than the ASCII white space (space, tab to carriage return),
with A-Z lower-cased. A document's shingle set holds the 64-bit hashes of its distinct runs
of `size` words; a shorter document has its whole word sequence as its only shingle, and a
document without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dailygrid.llm.worker_memory import give_back

SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, *range(9, 14)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(4)
def _powers(base: int, bits: int) -> np.ndarray:
    powers = np.full(1 << bits, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def sliced(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that `column` holds about `limit` bytes in each, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes) // limit
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(start, end - start)
        give_back()


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of a text column, and each row's first word (one more at the end)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.concatenate([[False], ~_IS_SPACE[data], [False]])
    first, last = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    joints = offsets[(offsets > 0) & (offsets < len(data))]
    joints = joints[inside[joints] & inside[joints + 1]]
    first[joints] = last[joints] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    bits = max(16, int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, bits)[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, bits)[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, size: int = 3) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each row; empty for null or wordless texts."""
    words, bounds = word_hashes(texts)
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for place in range(size):
        runs = mix(runs + words[place : place + len(runs)])
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= size:
            ordered = np.sort(runs[start : end - size + 1])
            sets.append(ordered[np.append(True, ordered[1:] != ordered[:-1])])
        else:
            whole = np.zeros(min(1, end - start), np.uint64)
            for word in words[start:end]:
                whole = mix(whole + word)
            sets.append(mix(whole + np.uint64(end - start)))
    return sets
