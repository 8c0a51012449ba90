"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed as a compressor would: each phrase is the shortest run of
UTF-8 bytes that is no phrase yet.  Texts that compress well together share
many phrases.  A fingerprint keeps, for each of ``SLOTS`` hash functions, 16
bits of the smallest hash of any phrase; the share of equal slots of two
fingerprints estimates the Jaccard index of the two phrase sets.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.hashing import mix

SLOTS = 64
_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, SLOTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_CHUNK = 4096  # phrases hashed at a time
NO_PHRASE = np.full(SLOTS, 2**64 - 1, dtype=np.uint64)


def parse(data: bytes, known: dict[int, int]) -> dict[int, int]:
    """Add the phrases of ``data`` to ``known``.

    Phrases are numbered from 1 in order of appearance.  A key holds the
    number of the phrase without its last byte (0: none), then that byte.
    """
    phrase, following, get = 0, len(known) + 1, known.get
    for byte in data:
        key = phrase << 8 | byte
        phrase = get(key)
        if phrase is None:
            known[key] = following
            following += 1
            phrase = 0
    return known


def phrase_hashes(known: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Hash and length of each phrase, in order."""
    keys = np.fromiter(known, dtype=np.int64, count=len(known))
    parent = np.concatenate(([0], keys >> 8))
    value = np.concatenate(([0], (keys & 255) + 1)).astype(np.uint64)
    factor = np.full(len(parent), _BASE)
    length = np.ones(len(parent), dtype=np.int64)
    factor[0], length[0] = 1, 0
    while parent.any():  # each turn doubles the number of bytes taken in
        value = value + factor * value[parent]
        factor = factor * factor[parent]
        length = length + length[parent]
        parent = parent[parent]
    return mix(value[1:] + factor[1:]), length[1:]


def _least(hashes: np.ndarray) -> np.ndarray:
    least = NO_PHRASE
    for i in range(0, len(hashes), _CHUNK):
        least = np.minimum(least, (hashes[i:i + _CHUNK, None] * _FACTORS).min(axis=0))
    return least


def _written(least: np.ndarray) -> str:
    return (least >> np.uint64(48)).astype(">u2").tobytes().hex()


def fingerprint(text: str) -> str:
    """``SLOTS`` groups of four hexadecimal digits; all f for an empty text."""
    return _written(_least(phrase_hashes(parse(text.encode(), {}))[0]))


def fingerprint_both(text: str, revised: str) -> tuple[str, str]:
    """The fingerprints of a text and of a revision; what they have in common at the start is parsed once."""
    old, new = text.encode(), revised.encode()
    known = parse(old, {})
    hashes, lengths = phrase_hashes(known)
    n = min(len(old), len(new))
    differ = np.flatnonzero(np.frombuffer(old, np.uint8, n) != np.frombuffer(new, np.uint8, n))
    ends = np.cumsum(lengths)
    kept = int(np.searchsorted(ends, differ[0] if len(differ) else n, side="right"))
    again = parse(new[ends[kept - 1] if kept else 0:], dict(islice(known.items(), kept)))
    shared = _least(hashes[:kept])
    return (_written(np.minimum(shared, _least(hashes[kept:]))),
            _written(np.minimum(shared, _least(phrase_hashes(again)[0][kept:]))))


def add_fingerprint(docs: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of the whole text in column ``name``; null texts count as empty."""
    @F.arrow_udf("string")
    def of(column: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text.as_py() or "") for text in column], pa.string())

    return docs.withColumn(name, of(F.col(text_col).cast("string")))


def add_revision_fingerprints(docs: DataFrame, text_col: str, revised_col: str, name: str = "fingerprint",
                              revised_name: str = "revised_fingerprint") -> DataFrame:
    """``docs`` with the fingerprints of a text and of its revision, each the same as ``add_fingerprint`` gives."""
    @F.arrow_udf("old string, new string")
    def of(column: pa.Array, revised: pa.Array) -> pa.Array:
        both = [fingerprint_both(a.as_py() or "", b.as_py() or "") for a, b in zip(column, revised)]
        return pa.StructArray.from_arrays([pa.array([x[i] for x in both], pa.string()) for i in (0, 1)], names=["old", "new"])

    found = docs.withColumn("_both", of(F.col(text_col).cast("string"), F.col(revised_col).cast("string")))
    return found.withColumns({name: F.col("_both.old"), revised_name: F.col("_both.new")}).drop("_both")


def likeness(a: str | Column, b: str | Column) -> Column:
    """Share of equal slots of two fingerprint columns, 0 to 1; null if either is null."""
    @F.arrow_udf("double")
    def share(left: pa.Array, right: pa.Array) -> pa.Array:
        def slots(column: pa.Array) -> np.ndarray:
            text = "".join(x or " " * 4 * SLOTS for x in column.to_pylist())
            return np.frombuffer(text.encode(), dtype=np.uint32).reshape(-1, SLOTS)

        absent = [not (x.is_valid and y.is_valid) for x, y in zip(left, right)]
        return pa.array((slots(left) == slots(right)).mean(axis=1), mask=np.array(absent, dtype=bool))

    return share(a, b)
