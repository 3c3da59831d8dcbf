"""A Merkle manifest of a dataset: one root names every row, one short proof checks a row.

A row's leaf is the SHA-256 of its fields. Leaves are ordered within their group (a
source), every ``FANOUT`` neighbours are hashed into a parent until one node is left, and
the groups' roots are hashed into the dataset's root in the same way.

Leaves are cut into aligned blocks of ``BLOCK`` neighbours. A block keeps each of its
levels as one string of digests of fixed width, so a parent is the hash of a substring and
a node's siblings are the substrings beside it. The tops of the blocks are the nodes of a
next, ``BLOCK`` times smaller round, so no task ever sees more than one block and a group
that holds most rows is spread like any other.

Any rows are fine: null fields are told from empty ones, rows with equal ids follow each
other by their leaf, a null group or id comes first, and an empty dataset has an empty manifest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.shared import stored
from eventide.operators.sequence import keyed_positions

FANOUT = 3
LEVELS = 6
BLOCK = FANOUT ** LEVELS
WIDTH = 64  # hexadecimal digits of one SHA-256


def leaf_hash(fields: Sequence[Column | str]) -> Column:
    """SHA-256 of the fields: ``-`` for null, else ``<UTF-8 bytes>:<value>``, one after another."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(
        F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that follows from a leaf and its proof: equal to the dataset's unless the row changed."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(
        F.concat(beside["left"], node, beside["right"]), 256))


def _parents(level: Column) -> Column:
    run = FANOUT * WIDTH
    starts = F.sequence(F.lit(0), F.ceil(F.length(level) / run).cast("int") - 1)
    return F.array_join(F.transform(starts, lambda i: F.sha2(
        F.substring(level, i * run + 1, F.lit(run)), 256)), "")


def _beside(levels: Column, position: Column) -> Column:
    """Left and right siblings of the node ``position`` and of its parents, level by level."""
    def siblings(level: Column, height: Column) -> Column:
        node = F.floor(position / F.pow(F.lit(FANOUT), height)).cast("int")
        place = node % FANOUT
        return F.struct(
            F.substring(level, (node - place) * WIDTH + 1, place * WIDTH).alias("left"),
            F.substring(level, (node + 1) * WIDTH + 1, (FANOUT - 1 - place) * WIDTH).alias("right"))
    # The last level is the block's top.
    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), siblings)


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of the nodes ``(tree, position, n_nodes, hash, row)`` with all their levels."""
    members = F.sort_array(F.collect_list(F.struct("position", "hash", "row")))
    blocks = nodes.groupBy("tree", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        members.alias("members"), F.max("n_nodes").alias("n_nodes"))
    first = F.array(F.array_join(F.col("members.hash"), ""))
    # A tree's only block ends at its root; other blocks all end on the same height.
    levels = F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), first, lambda found, _: F.when(
        (F.col("n_nodes") <= BLOCK) & (F.length(F.element_at(found, -1)) == WIDTH), found)
        .otherwise(F.concat(found, F.array(_parents(F.element_at(found, -1))))))
    return stored(blocks.withColumn("levels", levels))


def _trees(nodes: DataFrame) -> DataFrame:
    """``(tree, row, proof, root)`` for every node ``(tree, position, n_nodes, hash, row)``."""
    rounds = [_blocks(nodes)]
    top = F.element_at("levels", -1)
    while not rounds[-1].where(F.col("n_nodes") > BLOCK).isEmpty():
        rounds.append(_blocks(rounds[-1].select(
            "tree", F.col("block").alias("position"),
            F.ceil(F.col("n_nodes") / BLOCK).alias("n_nodes"), top.alias("hash"),
            F.lit(None).cast("int").alias("row"))))
    above = None
    for blocks in reversed(rounds):
        if above is None:
            placed = blocks.withColumns({"root": top, "upper": F.array().cast(
                "array<struct<left:string,right:string>>")})
        else:
            placed = blocks.join(above, ["tree", "block"])
        proofs = F.transform("members", lambda m: F.struct(
            m["position"].alias("block"), m["row"].alias("row"),
            F.concat(_beside(F.col("levels"), (m["position"] % BLOCK).cast("int")),
                     F.col("upper")).alias("upper")))
        above = placed.select("tree", "root", F.inline(proofs))
    return above.select("tree", "row", F.col("upper").alias("proof"), "root")


def manifest(docs: DataFrame, fields: Sequence[str], group: str = "source",
             order: str = "doc_id", carry: Sequence[str] = ()) -> DataFrame:
    """``order, group, carry, leaf, proof, subroot, root`` for every row of ``docs``.

    ``subroot`` is the root of the row's group. ``proof`` holds the row's siblings from the
    leaf up to ``root`` as ``array<struct<left, right>>``; :func:`fold` applies it. ``carry``
    names short columns to keep.
    """
    # A null group has a tree of its own, ahead of all others.
    tree = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group)))
    kept = F.struct(F.col(order).alias("id"), F.col(group).alias("group"),
                    F.struct(F.lit(0).alias("_"), *carry).alias("carry"))
    leaves = docs.select(tree.alias("tree"), F.col(order).alias("id"),
                         leaf_hash(fields).alias("hash"), kept.alias("row"))
    # Neighbours share a range, so the number of a range never falls along the order.
    ranges = stored(leaves.repartitionByRange("tree", "id", "hash")
                    .withColumn("range", F.spark_partition_id()))
    sizes = ranges.groupBy("tree").agg(F.count(F.lit(1)).alias("n_nodes"))
    placed = keyed_positions(ranges, ["tree"], ["id", "hash"], "range", row_no="position")
    rows = _trees(placed.withColumn("position", F.col("position") - 1).join(stored(sizes), "tree")
                  .select("tree", "position", "n_nodes", "hash",
                          F.struct("row", F.col("hash").alias("leaf")).alias("row")))
    rows = stored(rows)
    groups = stored(rows.groupBy("tree").agg(F.first("root").alias("hash"))
                    .repartitionByRange("tree").withColumn("range", F.spark_partition_id()))
    numbered = keyed_positions(groups.withColumn("all", F.lit("")), ["all"], ["tree"], "range",
                               row_no="position")
    whole = _trees(numbered.select(
        F.col("all").alias("tree"), (F.col("position") - 1).alias("position"), F.lit(groups.count()).alias("n_nodes"),
        "hash", F.col("tree").alias("row")))
    whole = stored(whole.select(F.col("row").alias("tree"), F.col("proof").alias("upper"),
                                F.col("root").alias("whole")))
    return rows.join(whole, "tree").select(
        F.col("row.row.id").alias(order), F.col("row.row.group").alias(group),
        *[F.col(f"row.row.carry.{c}").alias(c) for c in carry], F.col("row.leaf").alias("leaf"),
        F.concat("proof", "upper").alias("proof"), F.col("root").alias("subroot"),
        F.col("whole").alias("root"))
