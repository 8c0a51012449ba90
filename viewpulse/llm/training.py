"""Fitting of a classifier in one Spark task, on a bounded sample of labelled documents."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_on_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                  features: Callable[[pa.Array], list[np.ndarray]],
                  fit: Callable[[list[np.ndarray], np.ndarray], object],
                  id_col: str = "doc_id", text_col: str = "text") -> object:
    """The model that ``fit`` makes of up to ``per_class`` texts of each label, 0 and 1.

    The sample is spread evenly over the ids by their hash and is the same in
    every run.  It is picked from ids and labels alone, and only its texts are
    turned into features, on all executors.  Ids without a text or a label
    don't count.  Returns None when no labelled text is found.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col(label).cast("int").alias("_label")).dropna().distinct()
    order = [F.xxhash64(F.col("_id").cast("string")), "_id"]
    sample = known.where("_label = 0").orderBy(*order).limit(per_class).unionByName(
        known.where("_label = 1").orderBy(*order).limit(per_class))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [pickle.dumps(row) for row in features(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1), batch.column(2)],
                                             names=["features", "label", "place"])

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))]
        if rows:
            rows.sort(key=lambda row: (row[2], row[1], row[0]))  # tasks may deliver in any order
            model = fit([pickle.loads(row[0]) for row in rows], np.array([row[1] for row in rows], dtype=float))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text")).where("_text is not null")
    found = (texts.join(F.broadcast(sample), "_id")  # at most 2 * per_class rows
             .select("_text", "_label", order[0].alias("place"))
             .mapInArrow(described, "features binary, label int, place long")
             .repartition(1).mapInArrow(fitted, "model binary").first())
    return pickle.loads(found["model"]) if found else None
