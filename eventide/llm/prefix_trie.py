"""Conversations as a trie of shared beginnings, with totals of every subtree.

A node is a distinct sequence of first turns. Serving or training on a node once instead of
once per conversation saves its tokens; the totals say how much, and where.

Totals of subtrees are added up by centroid decomposition of the forest of parent edges, not
level by level, so a conversation of a million turns takes twenty rounds and no node or
conversation is ever gathered in one task. In every round each component gives up its centroid,
the deepest node that still has at least half of its weight (to the power of two below).
The total below the centroid is added to the path from there to the component's top, and
what remains are components of less than half that power.

A node is named by ``(conv_id, depth)``: the smallest conversation that begins with it. Of
the nodes in a component only those above the centroid outweigh it, which makes the path a
comparison, and a conversation's own nodes tell which component a lower node joins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.shared import stored

SPAN = 1024  # rows of one conversation, or ids in one text, that a task holds at once
WORD = r"[^\x20\x09-\x0D]+"


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, role, text)``: turns numbered from 1 by ``turn``, null first.

    Null roles and texts are empty. Rows with the same turn follow each other by role and text.
    """
    span = F.coalesce(F.floor(F.col("turn") / SPAN), F.lit(-(1 << 62)))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"), span.alias("span"))
    place = F.row_number().over(Window.partitionBy("conv_id", "span").orderBy("turn", "role", "text"))
    earlier = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("conv_id", "span").count().select(
        "conv_id", "span", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return rows.withColumn("place", place).join(before, ["conv_id", "span"]).select(
        "conv_id", (F.col("before") + F.col("place")).cast("int").alias("depth"), "role", "text")


def _beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``(conv_id, depth, a, b, words, n_turns)``: for each beginning 128 bits that name it.

    The bits of all turns up to a depth are combined by exclusive or; each turn's bits are
    taken from its depth, role and text, so their order counts.
    """
    digest = F.md5(F.concat_ws(":", "depth", F.octet_length("role"), F.concat("role", "text")))
    bits = lambda first: F.conv(F.substring(digest, first, 16), 16, -10).cast("long")
    rows = turns.select("conv_id", "depth", F.floor(F.col("depth") / SPAN).alias("span"), bits(1).alias("a"),
                        bits(17).alias("b"), F.regexp_count("text", F.lit(WORD)).alias("words"))
    upto = Window.partitionBy("conv_id", "span").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    every = Window.partitionBy("conv_id")
    earlier = every.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy("conv_id", "span").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"),
                                                F.max("depth").alias("last"))
    spans = spans.select("conv_id", "span", F.max("last").over(every).alias("n_turns"),
                         *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "ab"])
    running = rows.select("conv_id", "depth", "span", "words",
                          *[F.bit_xor(c).over(upto).alias(c) for c in "ab"]).join(spans, ["conv_id", "span"])
    named = running.select("conv_id", "depth", *[F.col(c).bitwiseXOR(F.col(f"{c}_before")).alias(c) for c in "ab"],
                           "words", "n_turns")
    # The root: every conversation begins with no turns.
    lengths = spans.select("conv_id", "n_turns").distinct()
    ids = conversations.select("conv_id").unionByName(turns.select("conv_id")).distinct()
    root = ids.join(lengths, "conv_id", "left").select(
        "conv_id", F.lit(0).alias("depth"), F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"),
        F.lit(0).alias("words"), F.coalesce("n_turns", F.lit(0)).alias("n_turns"))
    return named.unionByName(root)


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts, which come one after another, joined by commas."""
    node, state = None, None
    for batch in batches:
        done = []
        for owner, depth, text in zip(*(batch.column(c).to_pylist() for c in ("owner", "depth", "ids"))):
            if node != (owner, depth):
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (owner, depth), hashlib.sha256(text.encode())
            else:
                state.update(b"," + text.encode())
        yield _digests(done)
    if node:
        yield _digests([(*node, state.hexdigest())])


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    kinds = {"conv_id": pa.int64(), "depth": pa.int32(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_pydict({name: pa.array([r[i] for r in rows], kind)
                                       for i, (name, kind) in enumerate(kinds.items())})


def _endings(paths: DataFrame) -> DataFrame:
    """``(conv_id, depth, ends_sha256)`` for the nodes where conversations end."""
    span = F.floor(F.col("conv_id") / SPAN)
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    texts = paths.where("depth = n_turns").groupBy("owner", "depth", span.alias("span")).agg(ids.alias("ids"))
    return texts.repartition("owner", "depth").sortWithinPartitions("owner", "depth", "span").mapInArrow(
        _listed, "conv_id long, depth int, ends_sha256 string")


def subtree_totals(nodes: DataFrame, paths: DataFrame, values: list[str]) -> DataFrame:
    """``(conv_id, depth, values)``: each node's values added up over its subtree.

    ``nodes`` is ``(conv_id, depth, weight, values)``; ``weight`` is a positive weight, already
    summed over the node's subtree. ``paths`` is ``(conv_id, depth, owner, above)``: the owner of the
    node that a conversation has at a depth, and of that node's parent. All nodes hang from
    one root of depth 0.
    """
    node = F.struct("conv_id", "depth")
    power = F.length(F.bin("weight"))
    root = nodes.where("depth = 0").select(node.alias("top")).first()
    left = nodes.withColumn("top", F.struct(F.lit(root and root.top.conv_id).cast("long").alias("conv_id"),
                                            F.lit(0).alias("depth")))
    rounds = []
    while root:
        heaviest = F.max(F.struct(power.alias("power"), (-F.col("weight")).alias("light"), node.alias("node")))
        centroids = stored(left.groupBy("top").agg(heaviest.alias("c")).select(
            "top", F.col("c.node").alias("centroid"), (-F.col("c.light")).alias("cut")))
        placed = left.join(centroids, "top")
        # Only deeper nodes can lie below the centroid. The others ask for no node, each for another.
        deeper = F.col("depth") > F.col("centroid.depth")
        wanted = F.when(deeper, F.col("centroid.depth") + 1).otherwise(-1 - F.col("depth"))
        steps = paths.select("conv_id", F.col("depth").alias("wanted"), "owner", "above")
        placed = placed.withColumn("wanted", wanted).join(steps, ["conv_id", "wanted"], "left")
        below = F.coalesce(F.col("above") == F.col("centroid.conv_id"), F.lit(False))
        role = (F.when(node == F.col("centroid"), "centroid").when(below, "below")
                .when(F.col("weight") > F.col("cut"), "above").otherwise("beside"))
        placed = stored(placed.select("conv_id", "depth", "weight", *values, "top", "cut", role.alias("role"),
                                      F.struct("owner", F.col("wanted").alias("depth")).alias("child")))
        rounds.append(placed.withColumn("round", F.lit(len(rounds))))
        rest = placed.where("role <> 'centroid'")
        if rest.isEmpty():
            break
        top = F.when(F.col("role") == "below", F.struct(F.col("child.owner").alias("conv_id"),
                                                        F.col("child.depth").alias("depth"))).otherwise(F.col("top"))
        weight = F.when(F.col("role") == "above", F.col("weight") - F.col("cut")).otherwise(F.col("weight"))
        left = rest.select("conv_id", "depth", weight.alias("weight"), *values, top.alias("top"))
    if not rounds:
        return nodes.select("conv_id", "depth", *values)
    every = rounds[0]
    for placed in rounds[1:]:
        every = every.unionByName(placed)
    parts = stored(every.where("role in ('centroid', 'below')").groupBy("round", "top").agg(
        *[F.sum(v).alias(v) for v in values]))
    return every.where("role in ('centroid', 'above')").select("round", "top", "conv_id", "depth").join(
        parts, ["round", "top"]).groupBy("conv_id", "depth").agg(*[F.sum(v).alias(v) for v in values])


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node of the trie over ``turns`` ``(conv_id, turn, role, text)``.

    Returns ``conv_id`` (the smallest conversation that begins so), ``depth`` (turns),
    ``parent_conv_id``, ``n_convs`` (conversations that begin so), ``n_children``, ``n_leaves``
    (childless nodes of the subtree), ``saved_tokens`` (words of repeated turns in the subtree) and
    ``ends_sha256`` (of the ids of conversations that end there, ascending, joined by commas).

    ``conversations`` may name ``conv_id`` without turns; they end at the root. Rows with a null
    ``conv_id`` belong to no conversation. Without conversations there are no nodes.
    """
    known = turns.where("conv_id is not null")
    rows = stored(_beginnings(numbered_turns(known), conversations.where("conv_id is not null")))
    shared = stored(rows.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("owner"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"),
        F.sum(F.col("n_turns") - F.col("depth") + 1).alias("weight")))
    owners = stored(rows.select("conv_id", "depth", "n_turns", "a", "b").join(
        shared.select("depth", "a", "b", "owner"), ["depth", "a", "b"]).drop("a", "b"))
    parents = owners.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("owner").alias("above"))
    paths = stored(owners.join(parents, ["conv_id", "depth"], "left"))
    nodes = shared.select(F.col("owner").alias("conv_id"), "depth", "n_convs", "words", "weight").join(
        paths.where("conv_id = owner").select("conv_id", "depth", "above"), ["conv_id", "depth"])
    children = nodes.where("depth > 0").groupBy(F.col("above").alias("conv_id"), (F.col("depth") - 1).alias("depth")
                                                ).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"]))
    totals = subtree_totals(nodes.select(
        "conv_id", "depth", "weight", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), paths, ["n_leaves", "saved_tokens"])
    found = nodes.join(totals, ["conv_id", "depth"]).join(_endings(paths), ["conv_id", "depth"], "left")
    return found.select("conv_id", F.col("depth").cast("long").alias("depth"), F.col("above").alias("parent_conv_id"),
                        "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
