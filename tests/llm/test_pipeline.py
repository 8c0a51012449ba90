"""The corpus pipeline from end to end, on tables made up for the test."""

import random

import corpus_pipeline
from tests.llm.test_corpus import prose


def test_pipeline_keeps_clean_documents_and_nothing_else(spark, tmp_path):
    rng, rows, labels = random.Random(12), [], []
    passage = prose(rng, 12)
    for i in range(400):
        words = prose(rng, rng.randint(40, 90)).split()
        toxic, good = int(i % 5 == 1), int(i % 5 != 2)
        if toxic:
            words[::9] = ["insultword"] * len(words[::9])  # made up for the test
        rows.append((i, " ".join(w if good else w + "%%$" for w in words), "en", f"s{i % 2}"))
        labels.append((i, good, toxic))
    clean = [r for r, (_, good, toxic) in zip(rows, labels) if good and not toxic]
    rows += [(1000 + r[0], r[1] + " end", *r[2:]) for r in clean[:30]]  # near copies
    rows += [(2000, f"{clean[50][1]} {passage} {clean[51][1]}", "en", "s0"), (2001, passage, "en", "s0"), (None, clean[0][1], None, "s1")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr(
        "*", "length(text) as n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    stages = dict(corpus_pipeline.STAGES)
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name in list(stages)[:-1]:
        before, docs = docs, stages[name](spark, docs, str(tmp_path))
        assert docs.columns == before.columns
        docs.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    wanted = {r[0] for r in clean}
    assert len(wanted ^ (set(left["toxicity"]) - {None, *range(1000, 3000)})) <= 0.03 * len(rows)
    assert not set(left["near copies"]) & {None, *range(1000, 2000)}
    assert 2001 not in left["benchmark passages"] and passage not in " ".join(left["benchmark passages"].values())
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mixed} <= set(left["benchmark passages"]) and {r.source for r in mixed} == {"s0", "s1"}
