"""Document chunks, embeddings, vector search and candidate re-ranking."""

import math

import pytest
from viewpulse.operators import documents


def test_chunk_edges(spark):
    words = lambda n: " ".join(f"w{i}" for i in range(n))
    docs = spark.createDataFrame(
        [(1, words(500)), (2, words(501)), (3, "  \t\n "), (4, None), (5, words(950) + " tail"), (6, "one")],
        "doc_id bigint, text string")
    got = {(r.doc_id, r.chunk_no): (r.n_tokens, r.chunk_text.split(" ")[0])
           for r in documents.chunk_documents(docs).collect()}
    assert got == {(1, 0): (500, "w0"), (2, 0): (500, "w0"), (2, 1): (51, "w450"),
                   (5, 0): (500, "w0"), (5, 1): (500, "w450"), (5, 2): (51, "w900"), (6, 0): (1, "one")}


def test_vectors_are_scaled_as_a_whole(spark):
    """The length of a vector isn't worked out again for each of its numbers."""
    found = documents.embed_documents(spark.createDataFrame([(1, "one two two"), (2, "--")], "doc_id long, text string"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "aggregate(" not in plan and "transform(" not in plan
    assert [round(sum(x * x for x in r.embedding), 5) for r in found.orderBy("doc_id").collect()] == [1, 0]
