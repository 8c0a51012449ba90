"""Jaccard self-join of documents on word shingles with signature trees.

Two documents link when ``100 * common shingles >= percent * all shingles``.
The join is exact and runs in three parts:

1. **Meeting keys.**  Linked sets of a and b shingles differ in at most
   ``(a + b) (100 - percent) / (100 + percent)`` of them.  Cutting the hash
   range into more segments than that leaves at least one segment in which
   both agree, so linked documents share the hash of one whole segment.  Only
   these short keys are shuffled; documents that share one, directly or
   through others, form a candidate group.
2. **Signature trees.**  The distinct shingle sets of a candidate group become
   the leaves of a tree whose nodes hold the OR (and the AND) of their leaves'
   bitmaps and the range of their sizes.  A traversal of node pairs drops a
   pair when the largest possible overlap is too small for a link, or when
   all its leaves are already connected.  Leaves that remain are compared
   exactly.  Groups above ``GROUP_SHINGLES`` are cut into blocks.  Each block
   is connected by itself first, with two sets of the whole group in all of
   them to hold its blocks together.  Then only sets that share a key with a
   set of another component, and are alike by their bitmaps, go on to be
   compared across blocks.
3. **Components.**  The links found are joined into connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.components import connected_components
from viewpulse.llm.hashing import mix, shingle_set, word_hashes
from viewpulse.llm.rows import fields, packed
from viewpulse.session import run_folder
from viewpulse.sources.sinks import brief_shuffles, write_then_read

GROUP_SHINGLES = 500_000  # shingles of one block of a candidate group: 4 MB of hashes
BITMAP_BITS = 2048
KEY_PASSES = 2  # the keys take more room than the texts, so they are made and shuffled a part at a time
WIDE_KEY = 1_000  # sets of a key whose bitmaps are compared at once
FREQUENT = 100_000  # hashes that travel with the tasks: 800 kB
WAYS = 16  # to cut a set in segments
FANOUT = 32


# --- meeting keys -----------------------------------------------------------

def size_bands(upto: int, percent: int) -> list[int]:
    """Lower bounds of size bands over 1 to ``upto`` shingles, so wide that links reach no further than the next one."""
    bounds = [1]
    while bounds[-1] <= upto:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 5 // 4, -(-bounds[-1] * 100 // percent)))
    return [*bounds, bounds[-1] * 2]


def meeting_keys(hashes: np.ndarray, percent: int, bounds: list[int], frequent: np.ndarray) -> np.ndarray:
    """Keys of a sorted shingle set; the sets of any two different linked documents share one.

    A set gives keys for its own size band, and for the next lower one if a
    set in there can link with it.  Some segments more than needed are cut:
    as long as a set has no more empty segments than these, it shares one that
    is not empty with each set it links with.  A set with more of them cuts its
    shingles another way too, until a way does.  Two linked sets both use the
    first way that does for either.  The first way leaves out ``frequent``
    shingles (sorted hashes), so a passage that many documents quote brings
    few of them together; any shingles may be left out, as that only lowers
    the number of differences.
    """
    n, keys = len(hashes), []
    band = int(np.searchsorted(bounds, n, side="right")) - 1
    for at in (band, band - 1):
        top = bounds[at + 1] - 1
        if at < 0 or at < band and n * percent > 100 * top:
            break
        differ = (top + top * 100 // percent) * (100 - percent) // (100 + percent)
        if differ == 0:
            continue  # such small sets link only when they are equal
        spare = 1 + differ // 8
        segments = differ + 1 + spare
        for way in range(WAYS):
            part = hashes if way else hashes[~_among(hashes, frequent)]
            if way > 1:
                part = np.sort(mix(hashes, 10 + way))
            segment = (part >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
            cuts = np.searchsorted(segment, np.arange(segments + 1, dtype=np.uint64))
            sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(mix(part, 1), dtype=np.uint64)))
            used = cuts[1:] > cuts[:-1]
            done = segments - np.count_nonzero(used) <= spare
            if way == WAYS - 1 and not done:
                used[:] = True  # empty segments count as well
            place = np.arange(segments, dtype=np.uint64) + np.uint64((at * WAYS + way) << 32)
            keys.append(mix((sums[cuts[1:]] - sums[cuts[:-1]])[used] + mix(place[used], 2), 3))
            if done:
                break
    return np.concatenate(keys) if keys else np.zeros(0, dtype=np.uint64)


def _among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(hashes), dtype=bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def _often(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Shingles that more than a few texts of a batch hold, with their number of texts."""
    for batch in batches:
        sets = [shingle_set(words, width) for words in word_hashes(batch.column(0))]
        found, counts = np.unique(np.concatenate(sets or [np.zeros(0, dtype=np.uint64)]), return_counts=True)
        often = counts > 4 + len(sets) // 1000
        yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(counts[often])], names=["shingle", "n"])


def frequent_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """Sorted hashes of the most frequent shingles, at most ``FREQUENT``; which ones affects speed, not results."""
    counts = texts.select("text").mapInArrow(lambda batches: _often(batches, width), "shingle long, n long")
    rows = counts.groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(FREQUENT).collect()
    return np.sort(np.array([r["shingle"] for r in rows], dtype=np.int64).view(np.uint64))


def _content(hashes: np.ndarray, seed: int) -> np.uint64:
    return mix(hashes, seed).sum(dtype=np.uint64)


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(s), _content(s, 4), _content(s, 5)) for s in (shingle_set(w, width) for w in word_hashes(batch.column(1)))]
        sizes, low, high = np.array(sets, dtype=np.uint64).reshape(-1, 3).T.copy().view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(low), pa.array(high)],
                                         names=["doc_id", "n_shingles", "set_a", "set_b"])


def _keys(batches: Iterator[pa.RecordBatch], width: int, percent: int, frequent: np.ndarray,
          turn: int = 0, passes: int = 1) -> Iterator[pa.RecordBatch]:
    """From rows (doc_id, text, ...): the keys of each text beside its set and the columns after the text, all 64-bit.

    One of several ``passes`` gives the keys whose remainder is ``turn``.
    """
    bounds = size_bands(1, percent)
    for batch in batches:
        nodes, keys = [], []
        for words in word_hashes(batch.column(1)):
            hashes = shingle_set(words, width)
            if len(hashes) >= bounds[-3]:
                bounds = size_bands(2 * len(hashes), percent)
            found = meeting_keys(hashes, percent, bounds, frequent)
            keys.append(found[found % np.uint64(passes) == turn] if passes > 1 else found)
            nodes.append(_content(hashes, 4))
        if keys:
            beside = [np.array(nodes, dtype=np.uint64), *(c.to_numpy() for c in batch.columns[2:])]
            columns = [np.concatenate(keys), *(np.repeat(c, [len(k) for k in keys]) for c in beside)]
            yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in columns],
                                             names=["key", "set_a", *batch.schema.names[2:]])


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows (key, set_a) sorted by key: each set linked to the first of its key, once per batch."""
    last_key, last_first = None, None
    for batch in batches:
        key, node = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        if not len(key):
            continue
        starts = np.concatenate(([True], key[1:] != key[:-1]))
        first = node[np.maximum.accumulate(np.where(starts, np.arange(len(key)), 0))]
        if last_key == key[0]:
            first[key == last_key] = last_first
        last_key, last_first = key[-1], first[-1]
        pairs = np.unique(np.stack((first, node), axis=1)[first != node], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], names=["a", "b"])


def _bitmap(hashes: np.ndarray) -> bytes:
    """A bitmap of a shingle set, with a bit for each shingle at least; its length is a power of two."""
    bits = np.zeros(1 << max(6, (len(hashes) - 1).bit_length()), dtype=bool)
    bits[hashes & np.uint64(len(bits) - 1)] = True
    return np.packbits(bits).tobytes()


def _bitmaps(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [s for s in (shingle_set(words, width) for words in word_hashes(batch.column(0))) if len(s)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.array([_content(s, 4) for s in sets], dtype=np.uint64).view(np.int64)),
             pa.array([len(s) for s in sets], pa.int64()), pa.array([_bitmap(s) for s in sets], pa.binary())], names=["set_a", "size", "bits"])


def alike(parts: np.ndarray, sizes: np.ndarray, bitmaps: list[bytes], percent: int) -> np.ndarray:
    """For each set the position of one that it may link with, directly or through others; its own if there is none.

    Sets of one part are known to be connected.  Bitmaps are folded to the
    length of the shortest, and never differ in more bits than the sets do in
    shingles, so no link is lost.
    """
    short = min(map(len, bitmaps))
    bits = np.stack([np.bitwise_or.reduce(np.frombuffer(b, dtype=np.uint64).reshape(-1, short // 8), axis=0) for b in bitmaps])
    apart = np.stack([np.bitwise_count(bits ^ row).sum(axis=1, dtype=np.int64) for row in bits])
    both = sizes[:, None] + sizes
    may = (apart * (100 + percent) <= both * (100 - percent)) & (parts[:, None] != parts)
    np.fill_diagonal(may, True)
    found = np.arange(len(parts))
    while True:
        least = np.where(may, found, len(found)).min(axis=1)
        if (least == found).all():
            return found
        found = least


def _met_alike(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """From rows (key, set_a, part, size, bits) sorted by key: links between sets of a key that may be linked."""
    last, rows = None, []

    def links() -> pa.RecordBatch:
        nodes, parts, sizes, bitmaps = zip(*rows)
        stands = alike(np.array(parts), np.array(sizes), bitmaps, percent).tolist()
        pairs = [(nodes[i], nodes[j]) for j, i in enumerate(stands) if i != j]
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["a", "b"])

    for batch in batches:
        for key, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if key != last:
                if len(rows) > 1:
                    yield links()
                last, rows = key, []
            rows.append(row)
    if len(rows) > 1:
        yield links()


# --- signature trees --------------------------------------------------------

class SignatureTree:
    """A tree over shingle sets; nodes hold combined bitmaps and size ranges of the leaves below."""

    def __init__(self, sets: list[np.ndarray], percent: int, parts: list[int]):
        """``sets``: sorted, not empty; those of equal ``parts`` are known to be connected.

        Neighbours in the order of their least hash are alike more often.
        """
        self.percent = percent
        self.order = sorted(range(len(sets)), key=lambda i: (sets[i][0], len(sets[i])))
        self.sets = [sets[i] for i in self.order]
        _, first, part = np.unique(np.array(parts)[self.order], return_index=True, return_inverse=True)
        self.group = first[part]
        bits = np.zeros((len(sets), BITMAP_BITS // 8), dtype=np.uint8)
        for i, hashes in enumerate(self.sets):
            row = np.zeros(BITMAP_BITS, dtype=bool)
            row[hashes & np.uint64(BITMAP_BITS - 1)] = True
            bits[i] = np.packbits(row)
        some, sizes = bits.view(np.uint64), np.array([len(s) for s in self.sets])
        self.levels = [(some, some, sizes, sizes)]  # bits of any leaf, bits of every leaf, least and greatest size
        while len(self.levels[-1][2]) > 1:
            some, every, low, high = self.levels[-1]
            at = np.arange(0, len(low), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(some, at), np.bitwise_and.reduceat(every, at),
                                np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)))

    def _possible(self, depth: int, a: slice, b: slice) -> np.ndarray:
        """Which pairs of nodes may hold a link: sizes in reach and the largest possible overlap large enough."""
        some, every, low, high = self.levels[depth]
        apart = (np.bitwise_count(every[a, None] & ~some[None, b]).sum(axis=2, dtype=np.int64)
                 + np.bitwise_count(every[None, b] & ~some[a, None]).sum(axis=2, dtype=np.int64))
        p = self.percent
        return ((apart * (100 + p) <= (high[a, None] + high[None, b]) * (100 - p))
                & (low[a, None] * p <= 100 * high[None, b]) & (low[None, b] * p <= 100 * high[a, None]))

    def _connected(self, depth: int, i: int, j: int) -> bool:
        step = FANOUT ** depth
        one = self.group[i * step]
        return bool((self.group[i * step:(i + 1) * step] == one).all() and (self.group[j * step:(j + 1) * step] == one).all())

    def _visit(self, depth: int, i: int, j: int) -> None:
        """Compare the leaves below nodes i and j of one level."""
        if depth == 0:
            if i != j and self._linked(self.sets[i], self.sets[j]):
                self.group[self.group == self.group[j]] = self.group[i]
            return
        n = len(self.levels[depth - 1][2])
        a, b = (slice(k * FANOUT, min(n, (k + 1) * FANOUT)) for k in (i, j))
        pairs = np.argwhere(self._possible(depth - 1, a, b)) + (a.start, b.start)
        if i == j:  # each node with itself first, so that most of the others are connected by then
            pairs = pairs[pairs[:, 0] <= pairs[:, 1]]
            pairs = pairs[np.argsort(pairs[:, 0] != pairs[:, 1], kind="stable")]
        for x, y in pairs.tolist():
            if depth == 1 and self.group[x] != self.group[y] or depth > 1 and not self._connected(depth - 1, x, y):
                self._visit(depth - 1, x, y)

    def _linked(self, a: np.ndarray, b: np.ndarray) -> bool:
        common = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
        return 100 * common >= self.percent * (len(a) + len(b) - common)

    def components(self) -> list[int]:
        """For each set, the position of a set that stands for its component."""
        self._visit(len(self.levels) - 1, 0, 0)
        found = [0] * len(self.sets)
        for leaf, group in enumerate(self.group.tolist()):
            found[self.order[leaf]] = self.order[group]
        return found


def _joined(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """From rows (candidates, block_a, block_b, doc_id, part, text) sorted by the first three: the links of each group."""
    group, ids, parts, sets = None, [], [], []

    def links() -> pa.RecordBatch:
        stands = SignatureTree(sets, percent, parts).components() if len(sets) > 1 else range(len(sets))
        pairs = [(ids[i], ids[j]) for i, j in enumerate(stands) if ids[i] != ids[j]]
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["a", "b"])

    for batch in batches:
        rows = zip(*(batch.column(i).to_pylist() for i in range(5)), word_hashes(batch.column(5)))
        for *at, doc_id, part, words in rows:
            if at != group:
                if len(sets) > 1:
                    yield links()
                group, ids, parts, sets = at, [], [], []
            if len(words):  # an id can have an empty text besides another one
                ids.append(doc_id)
                parts.append(part)
                sets.append(shingle_set(words, width))
    if len(sets) > 1:
        yield links()


# --- the join ---------------------------------------------------------------

def _meetings(keys: DataFrame) -> DataFrame:
    """Links (a, b) that join all sets of each key."""
    return keys.repartition("key").sortWithinPartitions("key", "set_a").mapInArrow(_met, "a long, b long")


def _candidates(met: DataFrame) -> DataFrame:
    """Rows (set_a, candidates): the sets that have met, directly or through others."""
    return connected_components(met, "a", "b").select(F.col("node").alias("set_a"), F.col("component").alias("candidates"))


def _in_blocks(members: DataFrame) -> DataFrame:
    """Members of candidate groups with their block, the number of blocks and two ids of the group."""
    groups = members.groupBy("candidates").agg(
        F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).cast("int").alias("blocks"),
        F.array(F.min("doc_id"), F.max("doc_id")).alias("ends"))
    return members.join(groups, "candidates").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))


def _links(placed: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between texts in the same place: rows (candidates, block_a, block_b, doc_id, part, text)."""
    at = ["candidates", "block_a", "block_b"]
    return (placed.select(*at, "doc_id", "part", "text").repartition(*at).sortWithinPartitions(*at)
            .mapInArrow(lambda batches: _joined(batches, width, percent), "a long, b long"))


def _links_across(large: DataFrame, links: DataFrame, width: int, percent: int, frequent: np.ndarray, folder: str) -> DataFrame:
    """Links between the blocks of ``large`` groups that ``links``, those within blocks, leave to be found.

    A link that joins two components runs between sets that share a key, so a
    key whose sets are all in one component is done with.  Most sets of the
    other keys only have a few shingles in common, ever more of them as the
    corpus grows; their bitmaps show that.  The rest forms new, small groups;
    a text is copied once for each block of its new group.
    """
    texts = large.select("doc_id", "text")
    parts = connected_components(links, "a", "b")
    large = write_then_read(large.select("doc_id", "set_a", "n_shingles").distinct()
                            .join(parts, F.col("doc_id") == F.col("node"), "left")
                            .select("doc_id", "set_a", "n_shingles", F.coalesce("component", "doc_id").alias("part")), f"{folder}/large")
    keys = write_then_read(
        texts.join(large.select("doc_id", "part").distinct().hint("merge"), "doc_id").select("doc_id", "text", "part")
        .mapInArrow(lambda batches: _keys(batches, width, percent, frequent), "key long, set_a long, part long"), f"{folder}/keys")
    still_open = keys.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("n")).where("low < high")
    met = write_then_read(keys.join(still_open, "key").select("key", "set_a", "part", "n").distinct(), f"{folder}/met")
    bitmaps = texts.select("text").mapInArrow(lambda batches: _bitmaps(batches, width), "set_a long, size long, bits binary")
    may_link = (met.where(F.col("n") <= WIDE_KEY).join(bitmaps.dropDuplicates(["set_a"]), "set_a")
                .select("key", "set_a", "part", "size", "bits").repartition("key").sortWithinPartitions("key")
                .mapInArrow(lambda batches: _met_alike(batches, percent), "a long, b long"))
    wide = _meetings(met.where(F.col("n") > WIDE_KEY).select("key", "set_a"))
    members = write_then_read(_in_blocks(large.join(_candidates(may_link.unionByName(wide)), "set_a")), f"{folder}/open")
    places = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "candidates", F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b"), "doc_id", "part")
    return _links(texts.join(places.hint("merge"), "doc_id"), width, percent)


def ngram_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     width: int = 5, percent: int = 80) -> DataFrame:
    """Shingle counts and link components of documents: rows (doc_id, n_shingles, component_id).

    Words are split on ASCII white space, A-Z lower-cased.  A set holds the
    distinct runs of ``width`` words, or the whole text if it has fewer.  Null
    and empty texts have no shingles and link with nothing.  Rows that repeat
    an id count as one document for links; rows without an id have a count
    but no component.  Equal texts are compared once, however often they occur.
    """
    with brief_shuffles(docs.sparkSession):
        folder = run_folder(docs.sparkSession, "ngram-join")
        texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
        sketches = write_then_read(texts.mapInArrow(
            lambda batches: _sketches(batches, width), "doc_id long, n_shingles long, set_a long, set_b long"), f"{folder}/sketches")
        known = sketches.where("n_shingles > 0 and doc_id is not null")

        # Keys are many and short-lived: made again for the shuffle rather than stored.
        frequent = frequent_shingles(texts, width)
        met = [write_then_read(_meetings(texts.where("doc_id is not null").mapInArrow(
            lambda batches, turn=turn: _keys(batches, width, percent, frequent, turn, KEY_PASSES), "key long, set_a long")),
            f"{folder}/met-{turn}") for turn in range(KEY_PASSES)]
        candidates = _candidates(reduce(DataFrame.unionByName, met))

        # The size is a key of its own here, so that Spark shuffles both sides of the last join and can split large classes.
        classes = known.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id"), F.min("n_shingles").alias("n_shingles"))
        members = write_then_read(_in_blocks(
            classes.join(candidates, "set_a").withColumnRenamed("first_id", "doc_id")), f"{folder}/members")
        # The ids grow with the corpus, so they are merged with the texts at any size rather than broadcast.  The texts
        # of groups are stored, so that large groups can be read again without the rest.
        held = write_then_read(texts.join(members.hint("merge"), "doc_id"), f"{folder}/held")
        large, place = held.where("blocks > 1"), ["candidates", F.col("block").alias("block_a"), F.col("block").alias("block_b")]
        ends = members.where("blocks > 1").select(*place, "ends").distinct().withColumn("doc_id", F.explode("ends")).drop("ends")
        placed = held.select(*place, "doc_id", "text").unionByName(large.select("doc_id", "text").join(ends, "doc_id"))
        links = write_then_read(_links(placed.withColumn("part", F.col("doc_id")), width, percent), f"{folder}/links")
        if not large.isEmpty():
            links = links.unionByName(_links_across(large, links, width, percent, frequent, folder))

        # Sets too small for keys link only with equal ones; ids that stand for two classes join them.
        components = connected_components(links, "a", "b")
    named = classes.join(components, F.col("first_id") == F.col("node"), "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    return (sketches.join(named, ["set_a", "set_b", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component: that with the smallest id, or the first if ids are equal or missing.

    Texts without words are no copies of each other and stay.
    """
    with brief_shuffles(docs.sparkSession):
        folder = run_folder(docs.sparkSession, "near-copies")
        # Rows get a key of their own, as ids may repeat; storing them keeps the keys the same for all that follows.
        rows = write_then_read(packed(docs, row=F.monotonically_increasing_id()), f"{folder}/rows")
        found = ngram_components(rows.select("row", F.col(f"doc.`{text_col}`").alias("text")), "row", "text", width, percent)
        joined = found.where("component_id != doc_id").select("component_id").distinct()
        order = F.struct(F.col("id").isNull(), "id", "row")
        members = write_then_read(
            found.join(joined, "component_id").select(F.col("doc_id").alias("row"), "component_id")
            .join(rows.select("row", F.col(f"doc.`{id_col}`").alias("id")), "row"), f"{folder}/members")
    kept = members.groupBy("component_id").agg(F.min(order)["row"].alias("kept"))
    copies = members.join(kept, "component_id").where("row != kept").select("row")
    return rows.join(copies.hint("merge"), "row", "left_anti").select(*fields(docs.columns))
