"""A manifest that proves what a dataset holds.

Every row is a leaf of a hash tree: three neighbours at a time are hashed into
their parent, first within each source, then over the sources, until one root is
left.  Whoever knows the root can check any single row by its path, the digests
that stand beside it on the way up.

Window functions build the tree.  A node is kept in the row of its first leaf, so
on each level its siblings lie a fixed number of rows before or after it.  Several
levels are hashed in one pass over blocks of leaves, and only the blocks' tops go
on to the next pass, so no task ever holds a whole source.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.llm.running import running_total
from spendlens.llm.store import beside, settle

#: Nodes that one parent joins.
FANOUT = 3
#: Levels hashed in one pass.
LEVELS = 6
CONTENT = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts put together, in lower-case hexadecimal."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf_digest(values: Sequence[Column]) -> Column:
    """The leaf of a row: each value by its length in bytes and itself, null as ``-``."""

    def told(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*map(told, values))


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to over ``path``."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["before"], node, beside["after"]))


def path_digest(path: Column) -> Column:
    """SHA-256 of all digests on ``path``, level by level and from left to right."""
    return digest(F.array_join(F.transform(path, lambda p: F.concat(p["before"], p["after"])), ""))


def _hashed(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their path through the next ``LEVELS`` levels and, as ``node``, their block's top.

    ``nodes`` has group, at (numbered from 0 in each group) and node.  The top
    stands in the first row of its block.
    """
    out = nodes.withColumn("block", F.floor(F.col("at") / FANOUT**LEVELS))
    rows = Window.partitionBy("group", "block").orderBy("at")
    so_far = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = out.withColumn("held", F.count(F.lit(1)).over(Window.partitionBy("group", "block")))
    paths = [f"path_{level}" for level in range(LEVELS)]
    for level, path in enumerate(paths):
        step = FANOUT**level
        apart = range(1, FANOUT)
        out = out.withColumns(
            {f"lag_{k}": F.lag("node", k * step).over(rows) for k in apart}
            | {f"lead_{k}": F.lead("node", k * step).over(rows) for k in apart}
        )
        slot = F.floor(F.col("at") / step) % FANOUT
        # The last run of a group may be shorter: nothing leads there.
        before = F.concat(*[F.when(slot >= k, F.col(f"lag_{k}")).otherwise("") for k in reversed(apart)])
        after = F.concat(*[F.when(slot + k < FANOUT, F.coalesce(f"lead_{k}", F.lit(""))).otherwise("") for k in apart])
        # A group's only node is its top already.
        climbs = (F.col("block") > 0) | (F.col("held") > step)
        out = out.withColumn(path, F.when(climbs & (F.col("at") % step == 0), F.struct(before.alias("before"), after.alias("after"))))
        parent = F.when(climbs, digest(F.col("node"), F.col(f"{path}.after"))).otherwise(F.col("node"))
        out = out.withColumn("node", F.when(F.col("at") % (step * FANOUT) == 0, parent))
        # Every leaf below a node shares its siblings.
        out = out.withColumn(path, F.last(path, ignorenulls=True).over(so_far))
    beside_it = [f"{way}_{k}" for way in ("lag", "lead") for k in range(1, FANOUT)]
    return out.withColumn("path", F.array_compact(F.array(*paths))).drop("held", *paths, *beside_it)


def _proved(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` with ``path`` up to the root, and what ``finish`` says about their group.

    ``finish`` takes the top of each group (group, at, node) and returns group,
    at, path and further columns.
    """
    here = settle(_hashed(nodes))
    tops = settle(here.where(F.col("at") % FANOUT**LEVELS == 0).select("group", F.col("block").alias("at"), "node"))
    above = finish(tops) if tops.where("at > 0").isEmpty() else _proved(tops, finish)
    above = settle(above.withColumnsRenamed({"at": "block", "path": "upper"}))
    joined = here.drop("node").join(beside(above), ["group", "block"])
    return joined.withColumn("path", F.concat("path", "upper")).drop("upper", "block")


def _over_groups(tops: DataFrame) -> DataFrame:
    """The tree over the groups' tops, in order of their names."""
    named = tops.select(F.col("group").alias("name"), "node", F.col("node").alias("subroot"))
    numbered = running_total(named, [], ["name"], None, "at").withColumn("group", F.lit(""))
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    proved = _proved(numbered, lambda top: top.select("group", "at", nothing.alias("path"), F.col("node").alias("root")))
    return proved.select(F.col("name").alias("group"), F.lit(0).cast("long").alias("at"), "path", "subroot", "root")


def build_manifest(
    documents: DataFrame,
    content: Sequence[str] = CONTENT,
    by: str = "source",
    order: str = "doc_id",
    received: Mapping[str, str] | None = None,
) -> DataFrame:
    """The place of every row in the hash tree over all rows.

    A leaf covers the columns ``content``.  Each ``by`` group has a tree of its
    own, with leaves in ascending ``order``; the groups' tops, in byte order of
    their names and null first, are the leaves of the last tree.  Returns
    ``order``, leaf, path (before and after: the digests beside each node on the
    way up), subroot and root.

    ``received`` names, for some of the content columns, columns that hold the
    values of a copy.  ``received_leaf`` is then the copy's leaf;
    :func:`folded_root` shows whether it leads to the same root.

    Nulls count as values that differ from every text.  Repeated rows are leaves
    of their own; rows equal in ``order`` go by their leaves.  Other columns play
    no part.  An empty table gives an empty result.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col(by).cast("string")), F.lit(""))
    columns = [F.col(order).alias("doc_id"), group.alias("group"), leaf_digest([F.col(c) for c in content]).alias("leaf")]
    if received:
        columns.append(leaf_digest([F.col(received.get(c, c)) for c in content]).alias("received_leaf"))
    leaves = documents.select(columns)
    numbered = running_total(leaves, ["group"], ["doc_id", *leaves.columns[2:]], None, "at")
    proved = _proved(numbered.withColumn("node", F.col("leaf")), _over_groups)
    return proved.select(F.col("doc_id").alias(order), *leaves.columns[2:], "path", "subroot", "root")
