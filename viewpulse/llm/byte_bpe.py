"""Byte-level BPE encoding and decoding of whole texts, with the vocabulary of a public tokenizer.

A text is first split into pre-tokens, and each pre-token is encoded by
itself; a text of one chunk leaves both to the encoder.  A long text is cut into overlapping chunks that are split at the same
time in different tasks.  A chunk may begin inside a pre-token, so its first
boundaries can be wrong; from the first boundary that it shares with the chunk
before it, both agree.  There the chunks are stitched.  Where no boundary of
the overlap is shared, as in a very long word, splitting goes on from the last
sure boundary until it meets one of the next chunk.  Decoding joins the bytes
of the tokens.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The split pattern that the public rank files are made for.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
AHEAD = 2  # characters behind a pre-token that the pattern may look at
CHUNK, OVERLAP = 1 << 15, 256  # characters
_KEPT_PIECES = 500_000  # encoded pre-tokens that a task remembers
_SINGLE_BYTES = {bytes([i]): i for i in range(256)}


class _Pieces(dict):
    """Token ids of pre-tokens, as little-endian 32-bit integers."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding = encoding

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= _KEPT_PIECES:
            self.clear()
        found = np.array(self.encoding.encode_ordinary(piece), dtype="<u4").tobytes()
        if len(piece) < 100:
            self[piece] = found
        return found


class Tokenizer:
    """A vocabulary and its split pattern, which must match every character of a text."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks, self.split = ranks, split
        self.stand_ins = _stand_ins()

    def __getstate__(self) -> dict:
        return {name: getattr(self, name) for name in ("ranks", "split", "stand_ins")}

    @cached_property
    def _pattern(self) -> regex.Pattern:
        return regex.compile(self.split)

    @cached_property
    def _unlike(self) -> re.Pattern:
        # Rare planes are looked at as a whole: a class of many single characters beyond 16 bits is searched one by one.
        return re.compile(f"[{re.escape(''.join(chr(c) for c in self.stand_ins if c < 0x10000))}\U00010000-\U0010ffff]")

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("texts", pat_str=self.split, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def _pieces(self) -> _Pieces:
        return _Pieces(self._encoding)

    @cached_property
    def _bytes(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    def _shown(self, text: str) -> str:
        return text if text.isascii() or not self._unlike.search(text) else text.translate(self.stand_ins)

    def boundaries(self, text: str, start: int = 0) -> np.ndarray:
        """Where the pre-tokens of ``text`` begin and end, counted from ``start``."""
        return start + np.cumsum([0, *map(len, self._pattern.findall(self._shown(text)))])

    def stitch(self, text: str, chunks: list[tuple[int, np.ndarray]], chunk: int = CHUNK, overlap: int = OVERLAP) -> np.ndarray:
        """The boundaries of ``text`` from those of its overlapping chunks, given as (start, boundaries) in order."""
        sure, shown = np.zeros(1, dtype=np.int64), None
        for start, own in chunks:
            end = start + chunk + overlap
            shared = np.intersect1d(sure[np.searchsorted(sure, start):], own)
            if not len(shared) and sure[-1] < end:
                shown, more = shown or self._shown(text), [int(sure[-1])]
                known = set(own.tolist())
                while more[-1] not in known and more[-1] < len(text):
                    more.append(self._pattern.match(shown, more[-1]).end())
                sure = np.concatenate((sure, more[1:]))
                shared = sure[-1:]
            if len(shared):
                own = own[own > shared[0]]
                sure = np.concatenate((sure[sure <= shared[0]], own if end >= len(text) else own[own <= end - AHEAD]))
        return sure

    def encode(self, text: str, boundaries: np.ndarray | None = None) -> np.ndarray:
        """The token ids of ``text``; ``boundaries`` are those of its pre-tokens, if they are known."""
        if boundaries is None:
            return self._encoding.encode_to_numpy(text, disallowed_special=()).view(np.int32)
        pieces = [text[a:b] for a, b in pairwise(boundaries.tolist())]
        return np.frombuffer(b"".join(map(self._pieces.__getitem__, pieces)), dtype="<i4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self._bytes.__getitem__, ids.tolist()))


def _stand_ins() -> dict[int, str]:
    """Characters that the two regular-expression libraries class differently, with one that is classed as the encoder does.

    The libraries know different versions of Unicode, so characters added
    lately can be letters to one and unassigned to the other.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    found, unlike = {}, set()
    for kind, like in ((r"\p{L}", "a"), (r"\p{N}", "0"), (r"\s", "\t")):
        single = tiktoken.Encoding("characters", pat_str=kind, mergeable_ranks=_SINGLE_BYTES, special_tokens={})
        theirs = set(single.decode(single.encode_ordinary(every)))
        differing = theirs ^ set(regex.findall(kind, every))
        unlike |= differing
        found |= {ord(c): like for c in differing & theirs}
    return {ord(c): "!" for c in unlike} | found


def load_tokenizer(path: str | None = None, split: str = SPLIT) -> Tokenizer:
    """The tokenizer of a rank file: base64 token and rank per line.

    ``path`` may default to the file ``byte_bpe_50k.tiktoken`` in the folder
    that the environment variable ``TOKENIZER_DIR`` names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return Tokenizer({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}, split)


def _long_boundaries(docs: DataFrame, known, chunk: int, overlap: int) -> DataFrame:
    """Rows (_digest, _chunks) for the distinct texts in ``docs`` (_digest, _text): the boundaries of each chunk."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                starts = list(range(0, len(text), chunk))
                for at in range(0, len(starts), 100):
                    part = starts[at:at + 100]
                    yield pa.RecordBatch.from_arrays([pa.array([digest.as_py()] * len(part)), pa.array(part),
                                                      pa.array([text[s:s + chunk + overlap] for s in part])],
                                                     names=["_digest", "start", "part"])

    @F.arrow_udf("array<long>")
    def split(start: pa.Array, part: pa.Array) -> pa.Array:
        return pa.array([known.value.boundaries(p.as_py(), s.as_py()) for s, p in zip(start, part)], pa.list_(pa.int64()))

    # Dropping repeated chunks also spreads those of one text over the tasks.
    parts = docs.mapInArrow(cut, "_digest string, start long, part string").dropDuplicates(["_digest", "start"])
    return parts.select("_digest", F.struct("start", split("start", "part").alias("ends")).alias("found")).groupBy("_digest").agg(
        F.sort_array(F.collect_list("found")).alias("_chunks"))


def encode_texts(docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text", name: str = "token_ids",
                 chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``docs`` with the token ids of the whole text in column ``name`` (array<int>).

    Null and empty texts have no tokens.  Repeated rows stay, each with its
    ids.  Text that looks like a special token is encoded as ordinary text.
    A column called ``name`` is replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(tokenizer)  # a vocabulary of fixed size
    own = [F.col(f"_row.`{c}`").alias(c) for c in docs.columns if c != name]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("_text"))

    @F.arrow_udf("array<int>")
    def whole(text: pa.Array) -> pa.Array:
        return pa.array([known.value.encode(t.as_py()) for t in text], pa.list_(pa.int32()))

    @F.arrow_udf("array<int>")
    def stitched(text: pa.Array, chunks: pa.Array) -> pa.Array:
        found = []
        for t, parts in zip(text, chunks):
            t = t.as_py()
            parts = [(p["start"].as_py(), p["ends"].values.to_numpy()) for p in parts]
            found.append(known.value.encode(t, known.value.stitch(t, parts, chunk, overlap)))
        return pa.array(found, pa.list_(pa.int32()))

    short, long = rows.where(F.length("_text") <= chunk), rows.where(F.length("_text") > chunk).withColumn("_digest", F.sha2("_text", 256))
    chunks = _long_boundaries(long.select("_digest", "_text"), known, chunk, overlap)
    return short.select(*own, whole("_text").alias(name)).unionByName(
        long.join(chunks, "_digest").select(*own, stitched("_text", "_chunks").alias(name)))


def decode_ids(ids: str | Column, tokenizer: Tokenizer) -> Column:
    """The bytes that the token ids of an array<int> column stand for; null ids give null."""
    @F.arrow_udf("binary")
    def decoded(column: pa.Array) -> pa.Array:
        return pa.array([tokenizer.decode(x.values.to_numpy()) if x.is_valid else None for x in column], pa.binary())

    return decoded(ids)
