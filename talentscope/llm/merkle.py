"""A Merkle manifest of a dataset: digests that prove each row belongs to it, unchanged.

Rows are the leaves of one hash tree for each partition of the dataset, and the partitions' roots
are the leaves of a last tree, whose root stands for the whole dataset.  Only every few levels are
written.  A proof needs the levels between as well: they are computed again from the written nodes
below, for one aligned subtree at a time, give up the digests beside the row's way to the root, and
are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentscope.llm.common import numbered, store

FAN, EVERY = 8, 3


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes before it; a null is ``-``."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _depth(size: Column) -> Column:
    """Levels above the leaves of a tree of ``size`` leaves."""
    return F.size(F.filter(F.array(*[F.lit(FAN**i) for i in range(21)]), lambda full: full < size))


def _subtrees(nodes: DataFrame, level: int, *carried: str) -> DataFrame:
    """Written nodes of ``level`` gathered by aligned subtree, with the levels above as arrays.

    ``level0`` holds the nodes' digests in order and ``level3`` the subtree's top.  A tree that
    ends below keeps its root.
    """
    width = F.lit(FAN**EVERY)
    groups = (nodes.groupBy("tree", "depth", F.floor(F.col("place") / width).alias("group"))
              .agg(F.array_sort(F.collect_list(F.struct("place", "digest", *carried))).alias("nodes"))
              .withColumn("level0", F.col("nodes.digest")))
    for i in range(EVERY):
        below = F.col(f"level{i}")
        runs = F.sequence(F.lit(0), F.floor((F.size(below) - 1) / FAN).cast("int"))
        above = F.transform(runs, lambda r: F.sha2(F.array_join(F.slice(below, r * FAN + 1, F.lit(FAN)), ""), 256))
        groups = groups.withColumn(f"level{i + 1}", F.when(F.col("depth") > level + i, above).otherwise(below))
    return groups


def _grow(leaves: DataFrame, depth: int, name: str) -> list[DataFrame]:
    """The written levels from the leaves up to the roots, ``EVERY`` levels apart.

    ``depth`` is that of the highest tree.
    """
    levels = [leaves]
    for level in range(0, depth, EVERY):
        tops = _subtrees(levels[-1].select("tree", "depth", "place", "digest"), level).select(
            "tree", "depth", F.col("group").alias("place"), F.get(f"level{EVERY}", F.lit(0)).alias("digest"))
        levels.append(store(tops, name))
    return levels


def _descend(levels: list[DataFrame], proven: DataFrame, carried: str) -> DataFrame:
    """Extend the proofs of all roots to the leaves.

    ``proven`` has a root's ``tree`` and ``place`` 0, ``subroot``, ``root`` and ``path``.  Returns
    the leaves' ``digest`` and ``carried`` column with the same columns.
    """
    if len(levels) == 1:
        return levels[0].join(proven.drop("place"), "tree").select("digest", carried, "subroot", "root", "path")
    for i in range(len(levels) - 2, -1, -1):
        groups = _subtrees(levels[i], i * EVERY, *[carried] * (i == 0)).join(
            proven.withColumnRenamed("place", "group"), ["tree", "group"])
        proven = (groups.select("tree", "subroot", "root", F.explode(_ways(i * EVERY)).alias("found"))
                  .select("tree", "subroot", "root", "found.path", "found.node.*"))
    return proven.select("digest", carried, "subroot", "root", "path")


def _ways(level: int) -> Column:
    """Each node of a subtree with the steps to the subtree's top and on to the root."""
    def way(node: Column, at: Column) -> Column:
        steps = [F.when(F.col("depth") > level + i, _step(F.col(f"level{i}"), at, i)) for i in range(EVERY)]
        return F.struct(node.alias("node"), F.concat(F.array_compact(F.array(*steps)), F.col("path")).alias("path"))

    return F.transform("nodes", way)


def _step(nodes: Column, leaf: Column, levels: int) -> Column:
    """The digests beside the ancestor, ``levels`` up, of the node at ``leaf`` of a subtree."""
    at = F.floor(leaf / FAN**levels).cast("int")
    place = at % FAN
    run = F.slice(nodes, at - place + 1, F.lit(FAN))
    return F.struct(place.alias("place"), F.filter(run, lambda _, i: i != place).alias("others"))


def merkle_proofs(table: DataFrame, digest: Column, partition: Column, order: Column,
                  keep: list[str]) -> DataFrame:
    """Prove every row: ``leaf``, ``subroot`` (its partition's root), ``root`` and ``path``.

    ``digest`` is a row's leaf (see :func:`row_digest`).  Leaves of a ``partition`` ascend by
    ``order``, then by digest, so equal rows are interchangeable and a rerun gives the same root;
    partitions ascend as well, null before all others.  Every ``FAN`` neighbours become the digest
    of their concatenation until one is left.  ``path`` lists for each level the digests of the
    run's ``others`` and the own ``place`` among them.  Returned beside the columns ``keep``, which
    should be short, as some hundred rows are gathered at a time.  An empty table has no rows.
    """
    rows = table.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), partition.alias("partition"),
                        order.alias("order"), digest.alias("digest"))
    placed = numbered(rows, ["partition", "order", "digest"], "merkle-rows")
    # A partition's first position names its tree.  Looked up by range too, as one may hold most rows.
    pieces = store(placed.groupBy("partition", "part").agg(F.min("position").alias("tree"), F.count("*").alias("size")),
                   "merkle-partitions")
    trees = pieces.groupBy("partition").agg(F.min("tree").alias("tree"), _depth(F.sum("size")).alias("depth"))
    trees = (pieces.select(F.col("partition").alias("_of"), F.col("part").alias("_part"))
             .join(trees, F.col("_of").eqNullSafe(F.col("partition"))).drop("partition"))
    leaves = placed.join(trees, (F.col("part") == F.col("_part")) & F.col("partition").eqNullSafe(F.col("_of"))).select(
        "tree", "depth", (F.col("position") - F.col("tree")).alias("place"), "digest", "row")
    count, highest = pieces.groupBy("partition").agg(F.sum("size").alias("size")).agg(
        F.count("*"), F.max(_depth(F.col("size")))).first()
    levels = _grow(leaves, highest or 0, "merkle-level")
    tops = numbered(levels[-1].select("digest", F.col("tree").alias("of")), ["of"], "merkle-roots")
    tops = tops.select(F.lit(0).cast("long").alias("tree"), _depth(F.lit(count)).alias("depth"),
                       F.col("position").alias("place"), "digest", "of")
    top_levels = _grow(tops, len([i for i in range(21) if FAN**i < count]), "merkle-top-level")
    nothing = F.array().cast("array<struct<place:int,others:array<string>>>")
    whole = top_levels[-1].select("tree", "place", F.lit("").alias("subroot"), F.col("digest").alias("root"), nothing.alias("path"))
    subroots = _descend(top_levels, whole, "of").select(
        F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "path")
    found = _descend(levels, store(subroots, "merkle-subroots"), "row")
    kept = [F.col("row").getField(c).alias(c) for c in keep]
    return found.select(*kept, F.col("digest").alias("leaf"), "subroot", "root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    joined = lambda nodes: F.array_join(nodes, "")
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(
        joined(F.slice(step.others, F.lit(1), step.place)), node,
        joined(F.slice(step.others, step.place + 1, F.lit(FAN)))), 256))
