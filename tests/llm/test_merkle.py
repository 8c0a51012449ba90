"""The hash tree against plain Python, and proofs of changed rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from viewpulse.llm.merkle import fold, manifest, row_digest

SCHEMA = "doc_id long, text string, lang string, root string, `a.b` string, lo long"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def top(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 9}, {"en": 65, "": 1, "-": 64, "=": 513, None: 7},
                                   {f"l{i}": i for i in range(1, 12)}])
def test_roots_equal_plain_python(spark, sizes):
    rows = [(i, f"text {i} é", lang, "own", None, 1) for lang, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("leaf", row_digest("doc_id", "text", "lang"))
    enc = [lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"][0]
    leaves = {(r[0], r[2]): digest(*map(enc, r[:3])) for r in rows}
    subroots = {lang: top([leaves[i, lang] for i in range(n)]) for lang, n in sizes.items()}
    root = top([subroots[lang] for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))])
    found = manifest(docs, "leaf", "lang", "doc_id")
    assert found.columns == ["doc_id", "text", "lang", "a.b", "lo", "leaf", "subroot", "root", "path"]
    found = found.select("*", fold("leaf", "path").alias("again"), fold(F.sha2("leaf", 256), "path").alias("other")).collect()
    assert {(r.doc_id, r.lang): (r.leaf, r.subroot, r.root) for r in found} == {k: (leaf, subroots[k[1]], root) for k, leaf in leaves.items()}
    assert all(r.again == root != r.other for r in found) and len(found) == len(rows)


def test_repeated_and_missing_rows(spark):
    rows = [(None, None, None, None, None, None)] * 20 + [(1, "a", "en", None, None, None)] * 30
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", row_digest("doc_id", "text", "lang"))
    found = manifest(docs, "leaf", "lang", "doc_id").select("root", fold("leaf", "path").alias("again")).collect()
    assert len(found) == 50 and len({r.root for r in found}) == 1 and all(r.root == r.again for r in found)
    assert manifest(docs.limit(0), "leaf", "lang", "doc_id").count() == 0
