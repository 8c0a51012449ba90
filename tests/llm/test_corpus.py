"""Corpus tools against brute force, exact round trips and held-out accuracy, on small rows made up for the tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck
from viewpulse.llm import decontamination, jobs, licenses, lz_fingerprints, mixing, ngram_join, quality, toxicity, transcripts, warc
from viewpulse.llm.components import connected_components
from viewpulse.llm.url_rules import Rule, RuleIndex, judge_urls

DOCS = "doc_id long, text string, lang string, source string, rule string, component_id string, _words string"
WORDS = [a + b for a in "bcdfglmnprst" for b in ("ane", "ilo", "orum", "ut", "\u00e9s")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, short, long, empty and null texts, a null id, and columns named like the tools' own."""
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(60)]
    texts += texts[:10] + ["", None, None, "One", "Two words", "a " * 5000, prose(rng, 20_000)]
    for _ in range(60):
        words = rng.choice(texts[:60]).split()
        words[rng.randrange(len(words))] = "other"
        texts.append(" ".join(words))
    return [(i, t, "en", f"s{i % 3}", "x", "y", "z") for i, t in enumerate(texts)] + [(None, texts[0], None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def tokens(text, pattern):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (2, 50)])
def test_ngram_components_equal_all_pairs(docs, rows, width, percent):
    sets, parent = {}, {}
    for i, text, *_ in rows[:-1]:
        words = tokens(text, "[^\x20\x09-\x0D]+")
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
        parent[i] = i
    def top(i):
        return i if parent[i] == i else top(parent[i])
    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                parent[max(top(i), top(j))] = min(top(i), top(j))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.ngram_components(docs, width=width, percent=percent).collect()}
    assert found.pop(None) == (len(sets[0]), None)
    assert found == {i: (len(sets[i]), top(i)) for i in sets}


def test_large_groups_are_split_without_losing_links(docs, monkeypatch):
    whole = {tuple(r) for r in ngram_join.ngram_components(docs).collect()}
    monkeypatch.setattr(ngram_join, "GROUP_SHINGLES", 300)
    assert {tuple(r) for r in ngram_join.ngram_components(docs).collect()} == whole


def test_a_chain_of_near_copies_holds_across_blocks(spark, monkeypatch):
    """Each text is linked with its neighbours alone, and most neighbours are in different blocks."""
    monkeypatch.setattr(ngram_join, "GROUP_SHINGLES", 300)
    words = [f"w{i}" for i in range(400)]
    rows = [(1000 * c + i, " ".join(f"{w}{c}" for w in words[4 * i:4 * i + 64])) for c in (1, 2) for i in range(60)]
    found = ngram_join.ngram_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(i, i // 1000 * 1000) for i, _ in rows}


def test_texts_that_share_a_few_shingles_are_not_copied_between_blocks(spark, monkeypatch):
    """Long texts that have little in common meet by chance; none of them goes on to be compared across blocks."""
    rng = random.Random(5)
    passages = [prose(rng, 8) for _ in range(400)]
    rows = [(i, " ".join(rng.sample(passages, 60))) for i in range(60)]
    placed, links = [], ngram_join._links
    monkeypatch.setattr(ngram_join, "GROUP_SHINGLES", 3000)
    monkeypatch.setattr(ngram_join, "_links", lambda texts, *a: placed.append(texts.count()) or links(texts, *a))
    found = ngram_join.ngram_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id for r in found)
    assert placed[0] > 30 and placed[1:] == [0]


def test_shuffle_files_of_the_join_go_with_each_step(docs, monkeypatch):
    setting, seen, write = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", [], ngram_join.write_then_read
    before = docs.sparkSession.conf.get(setting)
    monkeypatch.setattr(ngram_join, "write_then_read", lambda *a: seen.append(docs.sparkSession.conf.get(setting)) or write(*a))
    ngram_join.drop_near_copies(docs)
    assert set(seen) == {"true"} and docs.sparkSession.conf.get(setting) == before


def test_one_of_each_component_stays(docs):
    left = ngram_join.drop_near_copies(docs)
    assert left.columns == docs.columns
    firsts = {r.component_id for r in ngram_join.ngram_components(docs.where("doc_id is not null")).collect()}
    assert {r.doc_id for r in left.collect()} == firsts  # the row without an id is a copy of the first one


def test_one_of_exact_copies_stays_whatever_their_ids(spark):
    text = prose(random.Random(6), 40)
    rows = [(4, text), (4, text), (None, text), (4, ""), (4, ""), (None, None), (9, text + " end"), (None, "alone"), (None, "alone")]
    docs = spark.createDataFrame(rows, "component_id long, text string")
    left = ngram_join.drop_near_copies(docs, id_col="component_id")
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, [(4, text), (4, ""), (4, ""), (None, None), (None, "alone")]))
    assert ngram_join.ngram_components(docs, id_col="component_id").count() == len(rows)


def test_linked_sets_share_a_key():
    rng, bounds = np.random.default_rng(1), ngram_join.size_bands(5000, 80)
    for n in [*range(2, 60), 200, 1000, 4000]:
        base = rng.integers(0, 2**63, 2 * n, dtype=np.uint64)
        changed = n // 9  # n - changed common ones of n + changed: four fifths
        a, b = np.sort(base[:n]), np.sort(base[changed:n + changed])
        frequent = np.sort(base[changed:n:2])
        if changed:
            assert np.intersect1d(*(ngram_join.meeting_keys(s, 80, bounds, frequent) for s in (a, b))).size


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(900, 901), (7, 7), (None, 3)], "x long, y long")
    found = dict(connected_components(chain, "x", "y").collect())
    assert found == {**dict.fromkeys(range(201), 0), 900: 900, 901: 900}


@pytest.mark.parametrize("set_limit", [decontamination.SET_LIMIT, 0])
def test_contamination_equals_brute_force(spark, docs, rows, set_limit):
    items = [(1, rows[5][1]), (2, " ".join(rows[6][1].split()[:4])), (3, "one"), (4, None), (5, "."), (6, "ONE!"), (12, rows[76][1][500:900])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pattern, expected = "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", {}
    windows = {}
    for item, text in items:
        words = tokens(text, pattern)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(str(item))
    for i, text, *_ in rows:
        words, hit, found = tokens(text, pattern), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[tuple(words[k:k + n])]
        expected[i] = (len(words), len(hit), sorted(found))
    report = decontamination.contamination_report(docs, benchmark, set_limit=set_limit)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in report.collect()} == expected
    clean = decontamination.remove_contamination(docs, benchmark, set_limit=set_limit)
    left, before = {r.doc_id: r.text for r in clean.collect()}, {r[0]: r[1] for r in rows}
    assert clean.columns == docs.columns and {r._words for r in clean.collect()} == {"z", None}
    assert set(left) == {i for i, (n, hit, _) in expected.items() if hit < 0.5 * n or hit == 0}
    assert all(left[i] == before[i] for i in left if expected[i][1] == 0)


def test_a_passage_is_cut_out_of_its_text(spark):
    passage = "these ten words are what the hidden benchmark asks for"
    docs = spark.createDataFrame([(1, f"Before it, 12 more words stand here so that most remain. {passage}! After.  ")], "doc_id long, text string")
    item = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert decontamination.remove_contamination(docs, item).first()["text"] == (
        "Before it, 12 more words stand here so that most remain! After.  ")


def test_fingerprints(spark, docs):
    def plain(data):
        seen, start = set(), 0
        for end in range(1, len(data) + 1):
            if data[start:end] not in seen:
                seen.add(data[start:end])
                start = end
        return seen
    for text in ("", "a", "aaaaaaaa", "abababababab", "\u00e9t\u00e9 \u00e9t\u00e9", prose(random.Random(1), 300)):
        assert len(lz_fingerprints.parse(text.encode(), {})) == len(plain(text.encode()))
        for revised in ("", text, text[:40] + "changed" + text[50:], "z" + text):
            assert lz_fingerprints.fingerprint_both(text, revised) == tuple(map(lz_fingerprints.fingerprint, (text, revised)))
    found = lz_fingerprints.add_fingerprint(docs).withColumn("same", lz_fingerprints.likeness("fingerprint", "fingerprint"))
    assert found.select("text", "fingerprint").distinct().count() == found.select(F.coalesce("text", F.lit(""))).distinct().count() + 1
    assert {r.same for r in found.collect()} == {1.0}


def test_toxic_and_poor_texts_are_told_apart(spark):
    rng = random.Random(5)
    texts = []
    for i in range(600):
        words = prose(rng, rng.randint(5, 80)).split()
        toxic, good = int(i % 4 == 0), int(i % 5 != 0)
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["insultword", "slurword"]))  # made up for the test
        if not good:
            words = [w + "%%$" for w in words]
        texts.append((i, " ".join(words), toxic, good))
    table = spark.createDataFrame([*texts, (None, None, None, None), (900, None, 1, 1), (901, "", 0, 1)],
                                  "doc_id long, text string, toxic int, quality int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "toxic", "quality").where("doc_id % 3 != 0")
    scored = toxicity.score_toxicity(quality.score_quality(docs, labels), labels).join(table.drop("text"), "doc_id").where(
        "doc_id % 3 = 0 and doc_id < 900").toPandas()
    assert (scored.toxic_predicted == scored.toxic).mean() > 0.95
    assert (scored.quality_predicted == scored.quality).mean() > 0.97
    for drop in (toxicity.drop_toxic, quality.drop_poor):
        named = docs.selectExpr("*", "'kept' as toxic_score", "'kept' as quality_score")
        assert {tuple(r)[2:] for r in drop(named, labels).collect()} == {("kept", "kept")}
        assert drop(docs, labels).columns == docs.columns
        assert drop(docs, labels.limit(0)).count() == docs.count()  # nothing to learn from: all stay
        assert drop(docs.limit(0), labels).count() == 0


def test_url_rules(spark):
    index = RuleIndex([Rule("allow", "com/"), Rule("block", "ads.com/x*/pic"), Rule("block", "spam.org"), Rule("allow", "*.net/")])
    assert index.match("a.ads.com", "/xyz/picture").pattern == "ads.com/x*/pic"
    assert index.match("ads.com", "/y/pic").pattern == "com/"
    assert index.match("spam.org", "").verdict == "block"
    assert index.match("spam.organ", "") is index.match("com", "") is index.match("xcom", "/") is None
    urls = spark.createDataFrame([(1, "HTTP://A.Com/P?q"), (2, None), (3, "no address"), (4, "x://spam.org#f")], "page_id int, url string")
    assert [tuple(r)[2:] for r in judge_urls(urls, index.rules).orderBy("page_id").collect()] == [
        ("a.com", "/P", "com/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("spam.org", "", "spam.org", "block")]


@pytest.mark.parametrize("job, sql", [(jobs.page_verdicts, jobs.PAGE_VERDICTS_SQL), (jobs.page_archives, jobs.PAGE_ARCHIVES_SQL)])
def test_page_jobs_equal_sql(spark, odd_dir, job, sql):
    tables = duck(odd_dir)
    tables.sql(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{odd_dir}/pages.parquet')")
    assert_same(job(spark, odd_dir), tables, sql)


def test_archives_round_trip(spark, tmp_path):
    bodies = ["x" * 2000, "x" * 2000, "short", "short", None, "\u00e9\r\n\r\n" * 400, "x" * 2000]
    pages = spark.createDataFrame([(i, f"http://h/{i}\n", b) for i, b in enumerate(bodies)] + [(None, None, "x" * 2000)],
                                  "page_id long, url string, html string")
    first, second = (warc.write_archives(pages, str(tmp_path / n), roll_bytes=300) for n in "ab")
    assert first.count() > 1 and {tuple(r) for r in first.collect()} == {tuple(r) for r in second.collect()}
    for r in first.collect():
        assert (tmp_path / "a" / r.file).read_bytes() == (tmp_path / "b" / r.file).read_bytes()
    found = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert len(found) == len(bodies) + 1
    for i, body in [*enumerate(bodies), (None, bodies[0])]:
        data = (body or "").encode()
        assert found[i].refers_to == (6 if i in (0, 1) else None)
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert bytes(found[i].payload) == (b"" if i in (0, 1) else data)


def test_equal_records_give_equal_files(spark, tmp_path):
    """However the records are dealt out: here from other partitions each time, to four tasks that are never merged."""
    pages = spark.range(20_000).selectExpr("id * id % 7919 * 3 as page_id", "'http://h/' || id as url", "repeat(id, 1 + id % 9) as html")
    pages = pages.unionByName(pages.limit(500).selectExpr("null as page_id", "url", "html"))
    before, found = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled"), []
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for n in (3, 7):
        files = warc.write_archives(pages.repartition(n, "url"), str(tmp_path / str(n)), roll_bytes=20_000, range_bytes=50_000)
        found.append({r.file: (tmp_path / str(n) / r.file).read_bytes() for r in files.collect()})
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert found[0] == found[1] and len(found[0]) > 10


def test_licenses_equal_brute_force(spark):
    """Every template, whole license texts too, inside a longer document, against the share of its word triples found."""
    rng, known = random.Random(9), licenses.known_licenses()
    rows = [(i, prose(rng, 30 + i) + "\n" + text + "\n" + prose(rng, 7 * i)) for i, (_, text) in enumerate(known)]
    half = known[0][1].split()
    rows += [(90, None), (91, ""), (92, "under the MIT"), (93, prose(rng, 3000)), (None, licenses.NOTICES["MIT"]), (94, " ".join(half[:len(half) // 2])),
             (95, "\n".join(text for name, text in known if name in ("MIT", "ISC", "GPL-2.0-or-later"))), (95, "it is free software under the terms of")]

    def triples(text):
        words = tokens(text, "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
        return {tuple(words[i:i + 3]) for i in range(len(words) - 2)}

    sets = [(name, triples(text)) for name, text in known]

    def expected(text):
        here = triples(text)
        held = [(name, x) for name, x in sets if len(x & here) >= 0.95 * len(x)]
        return sorted({name for name, x in held if not any(len(x) < len(y) and len(x & y) >= 0.95 * len(x) for _, y in held)})

    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.licenses) for r in found) == sorted((str(i), expected(text)) for i, text in rows)
    assert all(name in expected(text) for (name, _), (_, text) in zip(known, rows))


def test_mixing_reaches_the_weights(spark):
    docs = spark.range(12_000).selectExpr("id as doc_id", "repeat('ab ', 5) as text", "if(id % 3 = 0, 'rare', if(id % 7 = 0, null, 'big')) as source",
                                          "id as copy_of")
    mixed = mixing.mix_sources(docs, {"rare": 3, "big": 1}, epochs=2)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"rare", "big"}  # a source without a weight goes
    assert abs(counts["rare"] / 18_000 - 1) < 0.05 and abs(counts["big"] / 6_000 - 1) < 0.05
    assert [tuple(r) for r in mixed.take(50)] == [tuple(r) for r in mixing.mix_sources(docs, {"rare": 3, "big": 1}, epochs=2).take(50)]
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    for mean in (0.2, 5.0, 400.0):
        drawn = mixing.poisson_count(np.random.default_rng(1).random(50_000), np.full(50_000, mean))
        assert abs(drawn.mean() / mean - 1) < 0.03 and abs(drawn.var() / mean - 1) < 0.05


def test_a_mix_is_the_same_in_batches_of_any_size(spark):
    """One tiny source needs thousands of copies; those of other documents don't depend on who shares their batch."""
    docs = spark.range(2001).selectExpr("id as doc_id", "repeat('ab ', 50) as text", "if(id = 7, 'tiny', 'big') as source", "'old' as copy", "1 as rate")
    before, found = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"), []
    for size in (50, 10_000):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
        mixed = mixing.mix_sources(docs)
        found.append({r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()})
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found[0] == found[1] and found[0][7] > 800
    assert mixed.columns == ["doc_id", "text", "source", "rate", "copy"] and mixed.schema["copy"].dataType.typeName() == "integer"


def test_transcripts(spark):
    # Chats made up for the test.
    rng, rows = random.Random(2), []
    for i in range(60):
        parts, states = [], []
        for turn in range(6):
            role = 1 + turn % 2
            mark = "" if rng.random() < 0.1 and turn else ("User: ", "Assistant: ")[role - 1]
            parts.append(mark + prose(rng, 8) + ("?" if role == 1 else ".\n" + prose(rng, 30)))
            states += [role] if role == 1 else [role, role + 3]
        rows.append((i, "\n\n".join(parts), states))
    labelled = spark.createDataFrame([*rows, (90, None, None), (91, " \n", []), (30, "what is said without a role\nUser: q?", [None, 1])], "id int, text string, line_roles array<int>")
    model = transcripts.fit_speakers(labelled.where("id < 40"))
    found = {r.id: r for r in transcripts.format_chats(labelled, model).collect()}
    assert np.mean([found[i].line_states == states for i, _, states in rows[40:]]) > 0.9
    assert found[90].chat == found[91].chat == ""
    assert transcripts.to_turns("User: hi <|im_end|>\nAssistant: yes", model)[1][0]["role"] == "user"
    assert found[0].chat.startswith("<|im_start|>user\n") and found[0].chat.endswith("<|im_end|>\n")
