"""Documents for retrieval: word chunks, embeddings, and word-overlap candidate search with re-ranking.

Chunking is pure Spark array work on whole texts (no prefix is cut).
Embedding runs a pluggable model over Arrow batches of chunk texts; the
default model is a hashed bag of words that needs no outside service.
Candidate search is an exact word-overlap count between every query and
every document: documents are cut into blocks, and each block builds an
in-memory inverted index (numpy) that scores all queries at once, so a
word shared by every document never turns into one row per pair; only
each query's best candidates per block leave the task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

CHUNK_TOKENS = 500
CHUNK_OVERLAP = 50
# Characters that separate tokens: the Unicode white-space characters.  The
# ones outside ASCII are first mapped to a blank (a plain character map), so
# the split itself only needs a small ASCII class.
WIDE_SPACES = "".join(chr(c) for c in [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
                                       0x205F, 0x3000])
ASCII_SPACES = r"[\t\n\x0B\f\r\x1C-\x1F ]+"
WORD = r"[\p{L}\p{N}]+"
CANDIDATES = 20
TOP_K = 5
EMBED_DIM = 256
EMBED_BATCH = 150
DOC_BLOCK_ROWS = 5000


def tokens(text: Column) -> Column:
    """Maximal runs of non-white-space characters, in order (empty for null or blank text)."""
    blanked = F.translate(F.coalesce(text, F.lit("")), WIDE_SPACES, " " * len(WIDE_SPACES))
    parts = F.split(blanked, ASCII_SPACES)
    return F.filter(parts, lambda t: t != F.lit(""))


def chunk_documents(documents: DataFrame, size: int = CHUNK_TOKENS, overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Chunks of ``size`` tokens, each starting ``size - overlap`` tokens after the last.

    Chunk i holds tokens stride*i .. stride*i + size - 1; a chunk whose
    tokens all lie in the previous chunk (n <= stride*i + overlap) is not made.
    """
    stride = size - overlap
    toks = documents.select("doc_id", tokens(F.col("text")).alias("t")).withColumn("n", F.size("t"))
    last = F.when(F.col("n") <= overlap, F.lit(0)).otherwise(
        F.floor((F.col("n") - overlap - 1) / F.lit(stride)))
    # The token array rides along the exploded rows only inside one code-generated
    # stage: the next projection keeps just the chunk's own slice.
    # Blank texts go with an empty sequence: a filter would have every text split a second time.
    numbers = F.when(F.col("n") > 0, F.sequence(F.lit(0), last.cast("int"))).otherwise(F.array().cast("array<int>"))
    chunks = toks.select("doc_id", "t", F.explode(numbers).alias("chunk_no"))
    piece = F.slice("t", F.col("chunk_no") * stride + 1, size)
    return chunks.select("doc_id", F.col("chunk_no").cast("int").alias("chunk_no"),
                         F.size(piece).cast("int").alias("n_tokens"), F.array_join(piece, " ").alias("chunk_text"))


def hashed_words_model(dim: int = EMBED_DIM) -> Callable[[DataFrame], DataFrame]:
    """Default embedding: counts of lower-cased words hashed into ``dim`` slots, scaled to unit length."""
    def embed(chunks: DataFrame) -> DataFrame:
        words = chunks.withColumn("_w", F.regexp_extract_all(F.lower("chunk_text"), F.lit(WORD), 0))
        tf = HashingTF(inputCol="_w", outputCol="_v", numFeatures=dim).transform(words)
        unit = Normalizer(inputCol="_v", outputCol="_u").transform(tf)
        return unit.select(*chunks.columns, vector_to_array("_u", "float32").alias("embedding"))
    return embed


def batched_model(encode: Callable[[list[str]], list[list[float]]], batch: int = EMBED_BATCH
                  ) -> Callable[[DataFrame], DataFrame]:
    """Wrap ``encode`` (texts -> vectors, e.g. a local model or a client of an embedding service)
    so it runs on the executors over Arrow batches of ``batch`` chunk texts."""
    def embed(chunks: DataFrame) -> DataFrame:
        schema = StructType(chunks.schema.fields + [StructField("embedding", ArrayType(FloatType()))])

        def run(frames):
            for pdf in frames:
                for lo in range(0, len(pdf), batch):
                    part = pdf.iloc[lo:lo + batch].copy()
                    part["embedding"] = [np.asarray(v, dtype=np.float32) for v in encode(part["chunk_text"].tolist())]
                    yield part
        return chunks.mapInPandas(run, schema)
    return embed


def embed_documents(documents: DataFrame, model: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """One vector per chunk: doc_id, chunk_no, n_tokens, embedding."""
    chunks = chunk_documents(documents).select("doc_id", "chunk_no", "n_tokens", "chunk_text")
    return (model or hashed_words_model())(chunks).drop("chunk_text")


def word_set(text: Column) -> Column:
    """Distinct lower-cased runs of letters or digits."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), 0))


def _block_candidates(top: int):
    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"item_id": pd.Series([], dtype="int64"), "doc_id": pd.Series([], dtype="int64"),
                              "shared": pd.Series([], dtype="int64")})
        docs = pdf[pdf["role"] == "d"]
        items = pdf[pdf["role"] == "q"]
        if docs.empty or items.empty:
            return empty
        doc_ids = docs["id"].to_numpy(np.int64)
        lens = np.array([len(w) for w in docs["words"]])
        if lens.sum() == 0:
            return empty
        postings_word = np.concatenate([np.asarray(w, dtype=np.int64) for w in docs["words"]])
        postings_doc = np.repeat(np.arange(len(doc_ids)), lens)
        order = np.argsort(postings_word, kind="stable")
        pw, pd_ = postings_word[order], postings_doc[order]
        out_i, out_d, out_s = [], [], []
        for item_id, words in zip(items["id"].to_numpy(np.int64), items["words"]):
            w = np.asarray(words, dtype=np.int64)
            lo, hi = np.searchsorted(pw, w, "left"), np.searchsorted(pw, w, "right")
            if (hi - lo).sum() == 0:
                continue
            hits = np.concatenate([pd_[a:b] for a, b in zip(lo, hi)])
            counts = np.bincount(hits, minlength=len(doc_ids))
            found = np.flatnonzero(counts)
            best = found[np.lexsort((doc_ids[found], -counts[found]))][:top]
            out_i.append(np.full(len(best), item_id))
            out_d.append(doc_ids[best])
            out_s.append(counts[best])
        if not out_i:
            return empty
        return pd.DataFrame({"item_id": np.concatenate(out_i), "doc_id": np.concatenate(out_d),
                             "shared": np.concatenate(out_s).astype(np.int64)})
    return score


def rerank_candidates(items: DataFrame, documents: DataFrame, candidates: int = CANDIDATES, top: int = TOP_K,
                      block_rows: int = DOC_BLOCK_ROWS) -> DataFrame:
    """Per query item: the ``candidates`` documents sharing most words, re-ranked by Jaccard; top ``top``."""
    hashed = lambda c: F.transform(c, lambda w: F.xxhash64(w))
    docs = documents.select(F.col("doc_id").alias("id"), word_set(F.col("text")).alias("ws"))
    qs = items.select(F.col("item_id").alias("id"), word_set(F.col("text")).alias("ws"))
    n_docs = docs.count()
    doc_blocks, item_blocks = (max(1, math.ceil(n / block_rows)) for n in (n_docs, qs.count()))

    def own(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    words = hashed(F.col("ws")).alias("words")
    doc_rows = docs.select("id", words, own(doc_blocks).alias("doc_block"), every(item_blocks).alias("item_block"), F.lit("d").alias("role"))
    item_rows = qs.select("id", words, every(doc_blocks).alias("doc_block"), own(item_blocks).alias("item_block"), F.lit("q").alias("role"))
    per_block = doc_rows.unionByName(item_rows).groupBy("doc_block", "item_block").applyInPandas(
        _block_candidates(candidates), "item_id bigint, doc_id bigint, shared bigint")
    first = Window.partitionBy("item_id").orderBy(F.desc("shared"), "doc_id")
    kept = per_block.withColumn("r1", F.row_number().over(first)).filter(F.col("r1") <= candidates)
    sizes_d = docs.select(F.col("id").alias("doc_id"), F.size("ws").alias("nd"))
    sizes_q = qs.select(F.col("id").alias("item_id"), F.size("ws").alias("nq"))
    scored = (kept.join(sizes_d, "doc_id").join(sizes_q, "item_id")
              .withColumn("jaccard", F.col("shared") / (F.col("nd") + F.col("nq") - F.col("shared"))))
    second = Window.partitionBy("item_id").orderBy(F.desc("jaccard"), "doc_id")
    return (scored.withColumn("rank", F.row_number().over(second).cast("int")).filter(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "shared", "jaccard"))


# Independent SQL (DuckDB) of the same tables.
CHUNK_DOCUMENTS_SQL = r"""
WITH t AS (
  SELECT doc_id, list_filter(regexp_split_to_array(COALESCE(text, ''),
           '[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
           lambda x: x <> '') AS tok FROM documents),
n AS (SELECT doc_id, tok, len(tok) AS n FROM t WHERE len(tok) > 0),
c AS (SELECT doc_id, tok, n, UNNEST(range(0, CASE WHEN n <= 50 THEN 1 ELSE (n - 51) // 450 + 1 END)) AS chunk_no FROM n)
SELECT doc_id, CAST(chunk_no AS INTEGER) AS chunk_no, CAST(len(tok[chunk_no * 450 + 1: chunk_no * 450 + 500]) AS INTEGER) AS n_tokens,
       array_to_string(tok[chunk_no * 450 + 1: chunk_no * 450 + 500], ' ') AS chunk_text
FROM c
"""

RERANK_CANDIDATES_SQL = r"""
WITH dw AS (SELECT DISTINCT doc_id, UNNEST(regexp_extract_all(lower(COALESCE(text, '')), '[\p{L}\p{N}]+')) AS w
            FROM documents),
qw AS (SELECT DISTINCT item_id, UNNEST(regexp_extract_all(lower(COALESCE(text, '')), '[\p{L}\p{N}]+')) AS w
       FROM benchmark),
nd AS (SELECT doc_id, COUNT(*) AS nd FROM dw GROUP BY 1),
nq AS (SELECT item_id, COUNT(*) AS nq FROM qw GROUP BY 1),
s AS (SELECT item_id, doc_id, COUNT(*) AS shared FROM qw JOIN dw USING (w) GROUP BY 1, 2),
c AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY shared DESC, doc_id) AS r1 FROM s)
      WHERE r1 <= 20),
j AS (SELECT c.item_id, c.doc_id, c.shared, c.shared / (nd.nd + nq.nq - c.shared) AS jaccard
      FROM c JOIN nd USING (doc_id) JOIN nq USING (item_id))
SELECT item_id, rank, doc_id, shared, jaccard FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY item_id ORDER BY jaccard DESC, doc_id) AS INTEGER) AS rank FROM j)
WHERE rank <= 5
"""
