"""A training corpus made from raw documents, stage by stage.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame; ``run``
writes it as Parquet to a new shared folder and hands the stored table to the
next stage.  All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewpulse.llm.decontamination import remove_contamination
from viewpulse.llm.mixing import mix_sources
from viewpulse.llm.ngram_join import drop_near_copies
from viewpulse.llm.quality import drop_poor
from viewpulse.llm.toxicity import drop_toxic
from viewpulse.session import run_folder
from viewpulse.sources.sinks import write_then_read


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labels, doesn't reject."""
    return drop_poor(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))


def keep_civil(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, fitted on the labels, doesn't reject."""
    return drop_toxic(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies; a text that repeats stays once, whatever its ids."""
    return drop_near_copies(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages they share with the benchmark; those made mostly of them go."""
    return remove_contamination(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Copies of the documents in random order, such that all sources have an equal share of the text."""
    return mix_sources(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", remove_benchmark_passages),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mixed corpus of ``<base_dir>/documents.parquet``."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_then_read(stage(spark, docs, base_dir), f"{folder}/{i}")
    return docs
