"""The corpus jobs: ``job(spark, base_dir)`` over the tables of one data folder.

``base_dir`` holds ``documents``, ``labels``, ``pages`` and ``benchmark`` as
Parquet.  Each job runs its operator over whole tables and texts.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.llm.byte_bpe import decode_ids, encode_texts, load_tokenizer
from viewpulse.llm.decontamination import contamination_report
from viewpulse.llm.licenses import find_licenses
from viewpulse.llm.mixing import mix_sources
from viewpulse.llm.ngram_join import ngram_components
from viewpulse.llm.quality import score_quality
from viewpulse.llm.toxicity import score_toxicity
from viewpulse.llm.url_rules import Rule, judge_urls
from viewpulse.llm.warc import read_archives, write_archives
from viewpulse.session import run_folder

CRAWL_RULES = [Rule("allow", "com/"), Rule("block", "example.com/en/"), Rule("allow", "www.example.com/en/"),
               Rule("block", "net/es/"), Rule("block", "net/fr/")]


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, from the checksum of its id; stable whatever else the table holds."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


PAGE_VERDICTS_SQL = """
WITH rules(rule, verdict) AS (VALUES ('com/', 'allow'), ('example.com/en/', 'block'), ('www.example.com/en/', 'allow'),
                              ('net/es/', 'block'), ('net/fr/', 'block')),
rest AS (SELECT page_id, CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest FROM pages),
parts AS (SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
                 regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path FROM rest)
SELECT page_id, host, path, max_by(rule, length(rule)) AS rule, coalesce(max_by(verdict, length(rule)), 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || split_part(rule, '/', 1))
                          AND starts_with(path, substr(rule, strpos(rule, '/')))
GROUP BY page_id, host, path
"""


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    return judge_urls(_table(spark, base_dir, "pages").select("page_id", "url"), CRAWL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out to measure it."""
    held_out = _fold(5) == 0
    labels = _table(spark, base_dir, "labels").where(~held_out)
    return score_toxicity(_table(spark, base_dir, "documents").select("doc_id", "text"), labels).select(
        "doc_id", held_out.alias("held_out"), F.col("toxic_score").alias("score"), F.col("toxic_predicted").alias("predicted"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a third of the labels is held out to measure it."""
    held_out = _fold(3) == 1
    labels = _table(spark, base_dir, "labels").where(~held_out)
    return score_quality(_table(spark, base_dir, "documents").select("doc_id", "text"), labels).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"), F.col("quality_predicted").alias("predicted"))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document inside benchmark windows, with a digest of the benchmark items found."""
    found = contamination_report(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


PAGE_ARCHIVES_SQL = """
WITH p AS (SELECT page_id, encode(coalesce(html, '')) AS body FROM pages),
d AS (SELECT page_id, octet_length(body) AS payload_bytes, sha1(body) AS payload_digest FROM p),
m AS (SELECT *, CASE WHEN payload_bytes >= 1000 THEN max(page_id) OVER (PARTITION BY payload_digest) ELSE page_id END AS kept FROM d)
SELECT page_id, payload_bytes, payload_digest, CASE WHEN page_id = kept THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN page_id <> kept THEN kept END AS refers_to
FROM m
"""


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to archives in a new shared folder and list the records read back from them."""
    folder = run_folder(spark, "page-archives")
    write_archives(_table(spark, base_dir, "pages"), folder)
    return read_archives(spark, folder, payloads=False).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All sources mixed to equal shares of the text, in random order."""
    return mix_sources(_table(spark, base_dir, "documents"))


def near_copy_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents connected by at least nine tenths of common three-word shingles."""
    return ngram_components(_table(spark, base_dir, "documents"), width=3, percent=90)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licenses whose notices each document holds."""
    return find_licenses(_table(spark, base_dir, "documents"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded and decoded again: its number of tokens, and digests of the ids and of the decoded bytes."""
    @F.arrow_udf("string")
    def digest(ids: pa.Array) -> pa.Array:
        return pa.array([hashlib.sha256(x.values.to_numpy().astype("<u4").tobytes()).hexdigest() for x in ids], pa.string())

    tokenizer = load_tokenizer()
    return encode_texts(_table(spark, base_dir, "documents").select("doc_id", "text"), tokenizer).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), digest("token_ids").alias("ids_sha256"),
        F.sha2(decode_ids("token_ids", tokenizer), 256).alias("decoded_sha256"))
