"""A manifest of a data set as a hash tree, with a proof for every row.

Every row is a leaf with a digest of its values.  The leaves of a group are
put in order, and every node covers an interval of their positions: a leaf
[r, r + 1), and each node above it the intervals of up to ``FANOUT``
neighbours.  The digests of the groups are the leaves of a second tree over
the whole data set, whose top is the root.

A node's parent is the node one level up whose interval contains its own; both
lie in the same bucket, as intervals of one level are equally long.  What the
parent's interval holds besides the node's own are its siblings.  The siblings
on the way up prove that a row belongs to the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewpulse.llm.ranking import ranked
from viewpulse.session import run_folder
from viewpulse.sources.sinks import write_then_read

FANOUT = 8


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of some values: each as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _levels(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """The nodes of each level, rows (group, lo, hi, digest), from the leaves to one node per group.

    A group that is down to one node is carried on as it is, so that all
    groups have a node on every level.
    """
    found, most = [leaves], leaves.agg(F.max("hi")).first()[0] or 0
    while (length := FANOUT ** len(found)) < FANOUT * most:
        level = (found[-1].groupBy("group", F.expr(f"lo div {length}").alias("bucket"))
                 .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.sort_array(F.collect_list(F.struct("lo", "digest"))).alias("nodes"))
                 .select("group", "lo", "hi", F.when((F.size("nodes") == 1) & (F.col("lo") == 0), F.col("nodes")[0]["digest"])
                         .otherwise(F.sha2(F.array_join("nodes.digest", ""), 256)).alias("digest")))
        found.append(write_then_read(level, f"{folder}/{len(found)}"))
    return found


def _attach_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The column ``row`` of each leaf with ``path``, the siblings before and after it on every level up to the root.

    ``above``: rows (group, path) for the top of each group; other columns are
    handed down.  Only the parents, an eighth of the rows, are shuffled with
    their paths.
    """
    handed = [c for c in above.columns if c != "group"]
    levels = [levels[0], *(level.withColumn("row", F.lit(None)) for level in levels[1:])]
    found = levels[-1].join(above, "group").select("group", "lo", "hi", "row", *handed)
    for depth in range(len(levels) - 2, -1, -1):
        bucket = F.expr(f"lo div {FANOUT ** (depth + 1)}").alias("bucket")
        family = levels[depth].groupBy("group", bucket).agg(F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("nodes"),
                                                            F.collect_list(F.struct("lo", "hi", "row")).alias("members"))
        parents = found.select("group", bucket, F.col("lo").alias("from"), F.col("hi").alias("to"), *handed)
        inside = (F.col("nodes")[0]["lo"] >= F.col("from")) & (F.element_at("nodes", -1)["hi"] <= F.col("to"))
        # The interval of the parent without the node's own: what ends before it and what begins after it.
        before = F.array_join(F.transform(F.filter("nodes", lambda n: n["hi"] <= F.col("node.lo")), lambda n: n["digest"]), "")
        after = F.array_join(F.transform(F.filter("nodes", lambda n: n["lo"] >= F.col("node.hi")), lambda n: n["digest"]), "")
        carried_on = (F.size("nodes") == 1) & (F.col("node.lo") == 0)
        path = F.when(carried_on, F.col("path")).otherwise(F.concat(F.array(F.struct(before.alias("before"), after.alias("after"))), "path"))
        found = (family.join(parents, ["group", "bucket"]).where(inside).select("*", F.explode("members").alias("node"))
                 .select("group", "node.lo", "node.hi", "node.row", *[path.alias(c) if c == "path" else c for c in handed]))
    return found.select("row", *handed)


def fold(digest: str | Column, path: str | Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its path."""
    digest, path = (F.col(c) if isinstance(c, str) else c for c in (digest, path))
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def manifest(rows: DataFrame, digest_col: str, group_col: str, order_col: str) -> DataFrame:
    """``rows`` with ``subroot`` (the digest of the group), ``root`` and ``path``, the leaf's siblings on its way to the root.

    Groups are ordered by name, null first; leaves by ``order_col``, null
    first, and by digest where that repeats.  ``path`` has a step (before,
    after) per level, each the digests of the siblings on that side joined
    together.  A table without rows gives none.  The columns of ``rows`` stay,
    but for those with the three names above.
    """
    folder = run_folder(rows.sparkSession, "manifest")
    own = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    # A null group sorts before all others: "-" comes before "=".
    leaves = rows.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"), F.col(order_col).alias("order"),
                         F.col(digest_col).alias("digest"), F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-")).alias("group"))
    groups = _levels(_as_leaves(leaves, "group", ["order", "digest"], f"{folder}/rows"), f"{folder}/groups")
    tops = groups[-1].select(F.struct("group", "digest").alias("row"), F.lit("all").alias("group"), F.col("group").alias("order"), "digest")
    whole = _levels(_as_leaves(tops, "group", ["order"], f"{folder}/tops"), f"{folder}/whole")
    start = whole[-1].select("group", F.array().cast("array<struct<before: string, after: string>>").alias("path"), F.col("digest").alias("root"))
    summit = _attach_paths(whole, start).select("row.group", F.col("row.digest").alias("subroot"), "root", "path")
    return _attach_paths(groups, summit).select(*[F.col(f"row.`{c}`").alias(c) for c in own], "subroot", "root", "path")


def _as_leaves(rows: DataFrame, group: str, order: list[str], path: str) -> DataFrame:
    return ranked(rows, group, order, path, "lo").select("group", "lo", (F.col("lo") + 1).alias("hi"), "digest", "row")
