"""A Merkle tree over a dataset: one root to publish, and a short proof for each row.

Rows are the leaves, in one tree for each group; the groups' roots are the
leaves of a last tree. :data:`FANOUT` neighbours share a parent. To hash a level,
conditional aggregates spread each parent's children into slot columns. All
slots joined and hashed are the parent; the slots beside a child's own are what
its proof needs.

A level has an eighth of the rows of the one below. Parents are found by number,
so no group has to be in one task, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventrail.llm.common import besides
from eventrail.sinks.tables import written

FANOUT = 8
SLOTS = [f"slot{k}" for k in range(FANOUT)]
_ROW_BITS = (1 << 33) - 1


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the joined parts."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def field_digest(*fields: Column) -> Column:
    """The digest of a row's fields: each ``-`` if null, else its length in bytes, ``:`` and its text."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                    for t in texts])


def numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with ``at``, their place from 0 in their tree, and ``width``, the tree's rows.

    Ranges of the sorted rows go to tasks, which count along; what comes before a
    range is a sum over one small row for each range and tree.
    """
    ranged = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    placed = written(ranged.select(
        "*", F.spark_partition_id().alias("range"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS)).alias("row")), "manifest-order")
    ranges = placed.groupBy(tree, "range").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(tree).orderBy("range")
    ranges = written(ranges.select(
        tree, "range", (F.sum("n").over(earlier) - F.col("n") - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy(tree)).alias("width")), "manifest-ranges")
    return (placed.join(ranges, [tree, "range"]).withColumn("at", F.col("row") + F.col("shift"))
            .drop("range", "row", "shift"))


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level above ``nodes`` (tree, at, width, node): their slots and digest."""
    up = nodes.where(F.col("width") > 1).groupBy(
        "tree", F.floor(F.col("at") / FANOUT).alias("at"), F.ceil(F.col("width") / FANOUT).alias("width"))
    slots = [F.max(F.when(F.col("at") % FANOUT == k, F.col("node"))).alias(s) for k, s in enumerate(SLOTS)]
    return up.agg(*slots).withColumn("node", digest(*[F.coalesce(s, F.lit("")) for s in SLOTS]))


def _with_path(children: DataFrame, parents: DataFrame | None) -> DataFrame:
    """``children`` with ``path``: from their own level up, what stands left and right of the way to the top."""
    none = F.array().cast("array<struct<left:string,right:string>>")
    if parents is None:
        return children.withColumn("path", none)
    slot = (F.col("at") % FANOUT).cast("int")
    slots = F.array(*[F.coalesce(s, F.lit("")) for s in SLOTS])
    above = parents.select("tree", F.col("at").alias("parent"), slots.alias("slots"), F.col("path").alias("rest"))
    beside = F.struct(F.array_join(F.slice("slots", F.lit(1), slot), "").alias("left"),
                      F.array_join(F.slice("slots", slot + 2, F.lit(FANOUT)), "").alias("right"))
    return (children.withColumn("parent", F.floor(F.col("at") / FANOUT)).join(above, ["tree", "parent"], "left")
            .withColumn("path", F.when(F.col("slots").isNull(), none)
                        .otherwise(F.concat(F.array(beside), F.col("rest"))))
            .drop("parent", "slots", "rest"))


def _trees(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``leaves`` (tree, at, width, node, more) with their path, and the top (tree, node) of each tree."""
    widest = leaves.agg(F.max("width")).first()[0] or 0
    levels = []
    below = leaves
    while widest > 1:
        below = written(_parents(below), "manifest-level")
        levels.append(below)
        widest = -(-widest // FANOUT)
    tops = leaves.where(F.col("width") == 1).select("tree", "node")
    for level in levels:
        tops = tops.unionByName(level.where(F.col("width") == 1).select("tree", "node"))
    above = None
    for level in reversed(levels):
        above = _with_path(level, above)
    return _with_path(leaves, above), tops


def build(leaves: DataFrame) -> DataFrame:
    """The manifest of ``leaves`` (doc_id, group, leaf, more columns): one row for each leaf.

    Adds subroot (the top of its group's tree), root (of the whole dataset) and
    path, which :func:`folded` and :func:`proof` take. In a group, leaves stand in
    ascending order of doc_id, null first, and equal ids in that of their leaf.
    Groups stand in the order of their text's bytes, the null group first. No
    rows give no rows.
    """
    others = besides(leaves, "doc_id", "group", "leaf")
    # A null group can't be a join key; the sign keeps it apart from the empty text.
    tree = F.coalesce(F.concat(F.lit("="), F.col("group")), F.lit(""))
    rows = written(leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("node"),
                                 F.struct("group", *[F.col(f"`{c}`") for c in others]).alias("others")),
                   "manifest-leaves")
    placed = written(numbered(rows, "tree", "doc_id", "node"), "manifest-numbers")
    inner, tops = _trees(placed)
    groups = written(tops, "manifest-groups").select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    outer, root = _trees(written(numbered(groups, "tree", "name"), "manifest-group-numbers"))
    # Written, so that Spark knows how small it is and leaves the rows of a large group in place.
    outer = written(outer.join(root.select("tree", F.col("node").alias("root")), "tree").select(
        F.col("name").alias("tree"), F.col("node").alias("subroot"), "root",
        F.col("path").alias("group_path")), "manifest-tops")
    return inner.join(outer, "tree").select(
        "doc_id", "others.group", F.col("node").alias("leaf"), *[F.col("others")[c].alias(c) for c in others],
        "subroot", "root", F.concat("path", "group_path").alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to: the manifest's own only for an unchanged row."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside.left, node, beside.right))


def proof(path: Column) -> Column:
    """One digest over all that a leaf's proof consists of."""
    return digest(F.array_join(F.transform(path, lambda x: F.concat(x.left, x.right)), ""))
