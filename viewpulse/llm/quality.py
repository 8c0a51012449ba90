"""Text quality scores from an additive model with pairwise interactions.

A text is described by a few shares and means (``FEATURES``).  Each feature is
cut into bins, and boosting visits the features in turn, adding a small part
of a shallow tree on that feature alone to its table of bin scores.  Then the
pairs of features that explain most of the remaining error get tables of their
own in the same way.  A score is the sum of one entry per table, so it can be
read and explained entry by entry.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.hashing import text_buffer, word_hashes
from viewpulse.llm.rows import fields, packed
from viewpulse.llm.training import fit_on_sample

FEATURES = ("log_bytes", "upper", "digits", "marks", "symbols", "breaks", "non_ascii", "word_bytes",
            "distinct_words", "repeated_next", "top_word", "distinct_pairs")
BINS, PAIR_BINS = 32, 8

# Byte classes: 0 small letter, 1 capital, 2 digit, 3 sentence mark, 4 other symbol, 5 blank, 6 line end, 7 not ASCII.
_CLASS = np.full(256, 4, dtype=np.uint8)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 0, 1, 2, 7
_CLASS[[ord(c) for c in ".,;:?'\"-"]], _CLASS[[32, 9, 11, 12, 13]], _CLASS[10] = 3, 5, 6


def text_features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; null and empty texts are all zero."""
    data, offsets = text_buffer(column)
    found = np.zeros((len(column), len(FEATURES)))
    for i, words in enumerate(word_hashes(column)):
        size, n = int(offsets[i + 1] - offsets[i]), len(words)
        if not n:
            continue
        count = np.bincount(_CLASS[data[offsets[i]:offsets[i + 1]]], minlength=8)
        letters = max(1, count[0] + count[1])
        ordered = np.sort(words)
        starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        pairs = words[1:] * np.uint64(3) + words[:-1]
        pairs.sort()
        found[i] = (np.log1p(size), count[1] / letters, count[2] / size, count[3] / n, count[4] / n, count[6] / n,
                    count[7] / size, (size - count[5] - count[6]) / n, len(starts) / n,
                    np.count_nonzero(words[1:] == words[:-1]) / n, np.diff(starts, append=n).max() / n,
                    (1 + np.count_nonzero(pairs[1:] != pairs[:-1])) / n)
    return found


@dataclass
class AdditiveModel:
    """Bin edges per feature, and a table of scores per feature and per chosen pair."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_edges: list[np.ndarray]
    pair_tables: list[np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row."""
        margin = np.full(len(features), self.base)
        for j, table in enumerate(self.tables):
            margin += table[np.searchsorted(self.edges[j], features[:, j], side="right")]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            margin += table[tuple(np.searchsorted(self.pair_edges[j], features[:, j], side="right") for j in (a, b))]
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _cuts(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins))


def _best_cut(slope: np.ndarray, curve: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of some bins in two."""
    g, h = np.cumsum(slope)[:-1], np.cumsum(curve)[:-1]
    if not len(g):
        return 0.0, 0
    total_g, total_h = slope.sum(), curve.sum()
    gain = g ** 2 / (h + 1) + (total_g - g) ** 2 / (total_h - h + 1) - total_g ** 2 / (total_h + 1)
    return float(gain.max()), int(gain.argmax()) + 1


def _tree(slope: np.ndarray, curve: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values per bin of a tree on one feature, from the sums of slope and curvature per bin."""
    gain, at = _best_cut(slope, curve)
    if depth == 0 or gain <= 1e-9:
        return np.full(len(slope), slope.sum() / (curve.sum() + 1))
    return np.concatenate((_tree(slope[:at], curve[:at], depth - 1), _tree(slope[at:], curve[at:], depth - 1)))


def _pair_tree(slope: np.ndarray, curve: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of a tree that cuts a table of bins by one feature, then each part by the other."""
    best = (0.0, np.zeros_like(slope))
    for turn in (False, True):
        g, h = (slope.T, curve.T) if turn else (slope, curve)
        _, at = _best_cut(g.sum(axis=1), h.sum(axis=1))
        if not at:
            continue
        leaves, gain = np.zeros_like(g), 0.0
        for part in (slice(0, at), slice(at, None)):
            across_g, across_h = g[part].sum(axis=0), h[part].sum(axis=0)
            leaves[part] = _tree(across_g, across_h, 1)
            gain += _best_cut(across_g, across_h)[0] + across_g.sum() ** 2 / (across_h.sum() + 1)
        if gain > best[0]:
            best = (gain, leaves.T if turn else leaves)
    return best


def fit_additive(features: np.ndarray, label: np.ndarray, rounds: int = 150, pairs: int = 6, rate: float = 0.15) -> AdditiveModel:
    """Fit the tables to 0/1 labels.  With one label only, every score is close to that label."""
    share = (label.sum() + 0.5) / (len(label) + 1)
    base = float(np.log(share / (1 - share)))
    width = features.shape[1]
    edges = [_cuts(features[:, j], BINS) for j in range(width)]
    pair_edges = [_cuts(features[:, j], PAIR_BINS) for j in range(width)]
    bins = [np.searchsorted(e, features[:, j], side="right") for j, e in enumerate(edges)]
    rough = [np.searchsorted(e, features[:, j], side="right") for j, e in enumerate(pair_edges)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    margin = np.full(len(label), base)

    def sums(cell: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        return np.bincount(cell, label - p, size), np.bincount(cell, p * (1 - p), size)

    for _ in range(rounds):
        for j in range(width):
            step = rate * _tree(*sums(bins[j], len(tables[j])))
            tables[j] += step
            margin += step[bins[j]]

    cells = {}
    for a, b in combinations(range(width), 2):
        shape = (len(pair_edges[a]) + 1, len(pair_edges[b]) + 1)
        cells[a, b] = (rough[a] * shape[1] + rough[b], shape)

    def tree(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        cell, shape = cells[pair]
        slope, curve = sums(cell, shape[0] * shape[1])
        return _pair_tree(slope.reshape(shape), curve.reshape(shape))

    chosen = sorted(cells, key=lambda pair: -tree(pair)[0])[:pairs]
    pair_tables = [np.zeros(cells[pair][1]) for pair in chosen]
    for _ in range(rounds):
        for table, pair in zip(pair_tables, chosen):
            step = rate * tree(pair)[1]
            table += step
            margin += step.ravel()[cells[pair][0]]
    return AdditiveModel(base, edges, tables, chosen, pair_edges, pair_tables)


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 10_000,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``quality_score`` (0 to 1) and ``quality_predicted`` (1 if the score is at least a half).

    ``labels`` (id, label) names the documents to learn from; at most
    ``per_class`` of either label are used, picked by the hash of their ids.
    Whole texts are scored, null as empty.  Without any labelled text the
    score is 1 for all.
    """
    model = fit_on_sample(docs, labels, label, per_class, lambda column: list(text_features(column)),
                          lambda rows, good: fit_additive(np.array(rows), good), id_col, text_col)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(np.ones(len(column)) if model is None else model.score(text_features(column)))

    return (docs.withColumn("quality_score", score(F.col(text_col).cast("string")))
            .withColumn("quality_predicted", (F.col("quality_score") >= 0.5).cast("int")))


def drop_poor(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that ``score_quality`` predicts to be poor; all others stay as they are."""
    labels = labels.withColumnRenamed(id_col, "doc_id")
    found = score_quality(packed(docs, doc_id=id_col, text=text_col), labels, **options)
    return found.where("quality_predicted = 1").select(*fields(docs.columns))
