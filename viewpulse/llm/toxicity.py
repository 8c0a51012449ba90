"""Toxicity scores from a linear classifier over character n-grams.

Which n-grams a text holds matters, not how often, so one insult in a long
text counts as much as in a short one.  Each n-gram's feature is its naive
Bayes log-count ratio: how much more often labelled toxic texts hold it than
clean ones.  A logistic regression over these scaled features gives the
weights.  N-grams are hashed to ``2 ** BITS`` columns.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.hashing import characters, mix
from viewpulse.llm.rows import fields, packed
from viewpulse.llm.training import fit_on_sample

BITS = 18
LENGTHS = (4, 6)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def columns_of(codes: np.ndarray) -> np.ndarray:
    """The distinct feature columns of one text, given its lower-cased code points; line ends and tabs count as blanks."""
    codes = np.concatenate(([32], codes, [32])).astype(np.uint64)
    codes[(codes >= 9) & (codes <= 13)] = 32
    found = []
    for n in LENGTHS:
        if len(codes) >= n:
            h = codes[:len(codes) - n + 1].copy()
            for i in range(1, n):
                h = h * _STEP + codes[i:len(codes) - n + 1 + i]
            found.append((mix(h, n) >> np.uint64(64 - BITS)).astype(np.int32))
    if not found:
        return np.zeros(0, dtype=np.int32)
    cells = np.concatenate(found)
    last = _scratch()
    place = np.arange(len(cells), dtype=np.int32)
    last[cells] = place  # of equal columns only the last one finds its own place again
    return cells[last[cells] == place]


_last: np.ndarray | None = None


def _scratch() -> np.ndarray:
    global _last
    if _last is None:
        _last = np.zeros(1 << BITS, dtype=np.int32)
    return _last


def fit_weights(rows: list[np.ndarray], toxic: np.ndarray, strength: float = 0.1, rounds: int = 300) -> np.ndarray:
    """Weights per column, with the intercept as the last entry.

    ``rows`` holds the feature columns of each text, ``toxic`` its label.
    Columns whose log-count ratio is within two standard errors of none
    carry no signal and get no weight.
    """
    out = np.zeros((1 << BITS) + 1)
    hits = [np.bincount(np.concatenate([r for r, t in zip(rows, toxic) if t == side] + [np.zeros(0, dtype=np.int32)]),
                        minlength=1 << BITS) + 1.0 for side in (1, 0)]
    n = [int((toxic == side).sum()) + 2.0 for side in (1, 0)]
    ratio = np.log(hits[0] / n[0]) - np.log(hits[1] / n[1])
    used = np.flatnonzero(np.abs(ratio) > 2 * np.sqrt(1 / hits[0] + 1 / hits[1]))
    place = np.full(1 << BITS, -1)
    place[used] = np.arange(len(used))
    cells = [place[r] for r in rows]
    cells = [c[c >= 0] for c in cells]
    texts, cells = np.repeat(np.arange(len(rows)), [len(c) for c in cells]), np.concatenate(cells)
    length = np.bincount(texts, ratio[used][cells] ** 2, len(rows))
    scale = ratio[used] / np.sqrt(max(1.0, length.mean()))
    weights, bias, moment = np.zeros(len(used)), 0.0, np.zeros(len(used) + 1)
    for _ in range(rounds):  # gradient descent with momentum; texts have unit mean length
        margin = np.bincount(texts, (weights * scale)[cells], len(rows)) + bias
        miss = 1 / (1 + np.exp(-np.clip(margin, -50, 50))) - toxic
        slope = np.bincount(cells, miss[texts], len(used)) * scale + strength * weights
        moment = 0.9 * moment + np.append(slope, miss.sum()) / len(rows)
        weights, bias = weights - moment[:-1], bias - moment[-1]
    out[used], out[-1] = weights * scale, bias
    return out


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 1500,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxic_score`` (0 to 1) and ``toxic_predicted`` (1 if the score is at least a half).

    ``labels`` (id, label) names the documents to learn from; at most
    ``per_class`` of either label are used, picked by the hash of their ids.
    Whole texts are scored, null as empty.  Without a labelled text of both
    kinds the score is 0 for all.
    """
    weights = fit_on_sample(docs, labels, label, per_class, lambda column: [columns_of(codes) for codes in characters(column)],
                            lambda rows, toxic: fit_weights(rows, toxic) if 0 < toxic.sum() < len(toxic) else None,
                            id_col, text_col)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        if weights is None:
            return pa.array(np.zeros(len(column)))
        margin = np.array([weights[columns_of(codes)].sum() for codes in characters(column)], dtype=float) + weights[-1]
        return pa.array(1 / (1 + np.exp(-np.clip(margin, -500, 500))))

    return (docs.withColumn("toxic_score", score(F.col(text_col).cast("string")))
            .withColumn("toxic_predicted", (F.col("toxic_score") >= 0.5).cast("int")))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the documents that ``score_toxicity`` predicts to be toxic; all others stay as they are."""
    labels = labels.withColumnRenamed(id_col, "doc_id")
    found = score_toxicity(packed(docs, doc_id=id_col, text=text_col), labels, **options)
    return found.where("toxic_predicted = 0").select(*fields(docs.columns))
