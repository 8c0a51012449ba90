"""Word and shingle hashes of Arrow text batches, computed in numpy over whole buffers.

Texts are read as the UTF-8 bytes Arrow already holds, so no Python string is
made per word.  A word's hash is a polynomial over its bytes (modulo 2^64)
followed by a bit mixer; a shingle's hash combines the hashes of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20  # texts are hashed in slices of about this size, which bounds the work arrays

_RNG = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z count as a-z
_BASE = np.uint64(0x9E3779B97F4A7C15)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, *range(9, 14)]] = True
_powers = np.cumprod(np.full(4096, _BASE, dtype=np.uint64), dtype=np.uint64)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of a standard 64-bit mixer)."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(n: int) -> np.ndarray:
    global _powers
    if n > len(_powers):
        _powers = np.cumprod(np.full(2 * n, _BASE, dtype=np.uint64), dtype=np.uint64)
    return _powers


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null reads as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the space-separated words of some texts, and where each text's words begin."""
    solid = ~_IS_SPACE[data]
    after_space = np.ones(len(data), dtype=bool)
    after_space[1:] = ~solid[:-1]
    after_space[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(solid & after_space)
    firsts = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), firsts
    data, solid = data[starts[0]:], solid[starts[0]:]
    begins = starts - starts[0]
    place = np.arange(len(data)) - np.repeat(begins, np.diff(begins, append=len(data)))
    codes = _BYTE_CODES[data] * _power_table(int(place.max()) + 1)[place]
    codes[~solid] = 0
    return mix(np.add.reduceat(codes, begins)), firsts


def word_hashes(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text in turn, the hashes of its words in order (A-Z lower-cased, split on ASCII space)."""
    data, offsets = text_buffer(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        base = offsets[row]
        words, firsts = _hash_words(data[base:offsets[end]], offsets[row:end + 1] - base)
        for i in range(end - row):
            yield words[firsts[i]:firsts[i + 1]]
        row = end


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run, an empty one has none."""
    n = len(words)
    if n == 0:
        return words
    runs = np.zeros(max(1, n - width + 1), dtype=np.uint64)
    for i in range(min(n, width)):
        runs = (runs + words[i:i + len(runs)]) * np.uint64(0xD6E8FEB86659FD93)
    runs = mix(runs, seed=min(n, width))
    runs.sort()
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]


def characters(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text in turn, its code points, A-Z lower-cased."""
    data, offsets = text_buffer(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        part, base = data[offsets[row]:offsets[end]], offsets[row]
        begun = np.concatenate(([0], np.cumsum((part & 0xC0) != 0x80)))
        codes = np.frombuffer(part.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32).copy()
        codes[(codes >= 65) & (codes <= 90)] += 32
        for i in range(row, end):
            yield codes[begun[offsets[i] - base]:begun[offsets[i + 1] - base]]
        row = end
