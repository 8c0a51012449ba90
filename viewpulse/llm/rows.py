"""Rows kept whole while an operator adds columns of its own, so that no names can clash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(docs: DataFrame, **columns: str | Column) -> DataFrame:
    """``docs`` with each row as the struct ``doc``, beside the given columns."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *[
        (F.col(f"`{c}`") if isinstance(c, str) else c).alias(name) for name, c in columns.items()])


def fields(columns: list[str], **replaced: str | Column) -> list[Column]:
    """The columns of packed rows, some of them replaced by others."""
    new = {name: F.col(c) if isinstance(c, str) else c for name, c in replaced.items()}
    return [new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in columns]
