"""Removal of benchmark passages from training documents, in DataFrame operations only.

Benchmark texts are cut into windows of ``width`` words (a shorter text is one
window).  The hashes of these windows form a set that travels with the query;
every window of every document is looked up in it, and a hit counts only if
the words themselves are equal.  Documents are neither joined nor shuffled.  A
benchmark of more than ``SET_LIMIT`` windows is joined instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.rows import fields, packed

SET_LIMIT = 100_000  # windows of about a hundred bytes that travel as a set
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_WORD, _BETWEEN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
_WINDOW = "array_join(slice(_words, i, {0}), ' ')"


def words_of(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII; only A-Z are lower-cased.  Null has none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL), F.lit(_WORD), 0)


def _starts(length: int) -> str:
    return f"if(size(_words) >= {length}, sequence(1, size(_words) - {length - 1}), array())"


def benchmark_windows(benchmark: DataFrame, width: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Rows (item_id, length, window): each distinct window of each benchmark text, its words joined by blanks."""
    words = benchmark.select(F.col(id_col).alias("item_id"), words_of(F.col(text_col)).alias("_words"))
    return words.select("item_id", F.least(F.size("_words"), F.lit(width)).alias("length"), F.explode(F.expr(
        f"if(size(_words) between 1 and {width - 1}, array(array_join(_words, ' ')), "
        f"transform({_starts(width)}, i -> {_WINDOW.format(width)}))")).alias("window")).distinct()


def find_windows(docs: DataFrame, windows: DataFrame, text_col: str = "text", set_limit: int = SET_LIMIT) -> DataFrame:
    """``docs`` with ``_words`` and ``_hits``: (start, length, window) of each benchmark window, starts from 1."""
    known = windows.select("length", "window", F.expr("xxhash64(split(window, ' '))").alias("hash")).distinct()
    lengths = sorted(r[0] for r in known.select("length").distinct().collect())
    texts = docs.withColumn("_words", words_of(F.col(text_col)))
    if known.count() > set_limit:
        return _join_windows(texts, known, lengths)
    found = []
    for length in lengths:
        rows = known.where(F.col("length") == length).collect()
        hashes, texts_in = ",".join(f"{r['hash']}L" if r["hash"] != -2**63 else "bigint('-9223372036854775808')" for r in rows), ",".join(
            f"'{r['window']}'" for r in rows)  # words hold no quotes or backslashes
        found.append(f"transform(filter({_starts(length)}, i -> xxhash64(slice(_words, i, {length})) in ({hashes}) "
                     f"and {_WINDOW.format(length)} in ({texts_in})), "
                     f"i -> struct(i as start, {length} as length, {_WINDOW.format(length)} as window))")
    nothing = "cast(array() as array<struct<start: int, length: int, window: string>>)"
    return texts.withColumn("_hits", F.expr(f"concat({', '.join(found)})" if found else nothing))


def _join_windows(texts: DataFrame, known: DataFrame, lengths: list[int]) -> DataFrame:
    """The same hits by a join of all windows; equal word lists are looked up once."""
    texts = texts.withColumn("_digest", F.sha2(F.array_join("_words", " "), 256))
    every = ", ".join(f"transform({_starts(n)}, i -> struct(i as start, {n} as length, {_WINDOW.format(n)} as window))" for n in lengths)
    hits = (texts.select("_digest", "_words").dropDuplicates(["_digest"])
            .select("_digest", F.inline(F.expr(f"concat({every})"))).join(known.select("length", "window"), ["length", "window"])
            .groupBy("_digest").agg(F.sort_array(F.collect_list(F.struct("start", "length", "window"))).alias("_hits")))
    return texts.join(hits, "_digest", "left").drop("_digest").withColumn("_hits", F.coalesce("_hits", F.array()))


def _covered() -> Column:
    """Positions of the words inside any hit."""
    return F.expr("array_distinct(flatten(transform(_hits, h -> sequence(h.start, h.start + h.length - 1))))")


def contamination_report(docs: DataFrame, benchmark: DataFrame, width: int = 10, id_col: str = "doc_id",
                         text_col: str = "text", set_limit: int = SET_LIMIT) -> DataFrame:
    """Per row of ``docs``: id, n_words, n_hit (words inside benchmark windows) and items (ids found, as sorted strings).

    Null and empty texts have no words and no items.  Rows that are repeated are reported each time.
    """
    windows = benchmark_windows(benchmark, width)
    rows = find_windows(docs.select(F.col(id_col), F.col(text_col)), windows, text_col, set_limit).select(
        F.monotonically_increasing_id().alias("_row"), F.col(id_col), F.size("_words").cast("long").alias("n_words"),
        F.size(_covered()).cast("long").alias("n_hit"), F.array_distinct("_hits.window").alias("_windows"))
    items = windows.select(F.col("item_id").cast("string").alias("_item"), F.col("window").alias("_window"))
    if items.count() <= set_limit:
        items = F.broadcast(items)
    return (rows.select("*", F.explode_outer("_windows").alias("_window")).drop("_windows").join(items, "_window", "left")
            .groupBy("_row", id_col, "n_words", "n_hit").agg(F.sort_array(F.collect_set("_item")).alias("items")).drop("_row"))


def remove_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10, drop_share: float = 0.5,
                         text_col: str = "text", set_limit: int = SET_LIMIT) -> DataFrame:
    """``docs`` without benchmark passages.

    The words of a hit go, each with the marks and blanks before it; a document of which
    at least ``drop_share`` of the words are hit goes as a whole.  All other
    texts, null and empty ones too, stay as they are.
    """
    pieces = F.regexp_extract_all("text", F.lit(f"{_BETWEEN}{_WORD}"), 0)
    kept = F.array_except(F.sequence(F.lit(1), F.size("_words")), "_hit")
    rest = F.concat(F.array_join(F.transform(kept, lambda i: F.element_at("_pieces", i)), ""),
                    F.expr("substring(text, length(array_join(_pieces, '')) + 1)"))
    found = (find_windows(packed(docs, text=text_col), benchmark_windows(benchmark, width), "text", set_limit).withColumn("_hit", _covered())
             .withColumn("_pieces", F.when(F.size("_hit") > 0, pieces)))
    text = (F.when(F.size("_hit") == 0, F.array("text"))
            .when(F.size("_hit") < drop_share * F.size("_words"), F.array(rest)).otherwise(F.array()))
    # Exploding a list of none or one text drops rows without working out the hits a second time in a filter.
    return found.select("doc", F.explode(text).alias("left")).select(*fields(docs.columns, **{text_col: "left"}))
