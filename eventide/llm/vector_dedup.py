"""Near-duplicate vectors within a label, found on robust-pruned neighbour graphs.

Equal vectors are one class. Each class of a label has one home among cluster
shards and is a guest in every other shard that a link from it can reach. A home
builds a graph, and every class searches it from its medoid, widening the search
while it stays in range; guests are compared with all of the home. Links are
confirmed in double precision. Shards return counts and local groups, never pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.shared import read_table, stored
from eventide.llm.vector_graph import VectorGraph

SHARD_VECTORS = 10_000
SAMPLE_VECTORS = 50_000
SLACK = 0.03
BLOCK = 500
AUDITED = 500


def vector_classes(vectors: DataFrame) -> DataFrame:
    """One row for each label and distinct vector: its smallest id, its copies, and length one.

    Vectors that are null, zero or not finite in every component are left out, as
    are those without a label or id.
    """
    sound = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL").where(
        F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                            & (F.abs(x) < float("inf"))), F.lit(False))
        & F.exists("embedding", lambda x: x != 0))
    return (sound.groupBy(F.col("label").cast("long").alias("label"), "embedding")
            .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
            .withColumn("vector", F.transform("embedding", lambda x: x.cast("double")))
            .withColumn("size", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)))
            .select("label", "node", "copies", "embedding",
                    F.transform("vector", lambda x: x / F.col("size")).alias("vector")))


def shard_centroids(classes: DataFrame, shard_vectors: int, steps: int = 8) -> list[np.ndarray]:
    """Cluster centres for each vector width, so that a label's shard holds about ``shard_vectors``.

    Fitted on about `SAMPLE_VECTORS` vectors.
    """
    widths = classes.groupBy(F.size("vector").alias("width"), "label").count()
    sizes = widths.groupBy("width").agg(F.max("count").alias("largest"), F.sum("count").alias("all"))
    centers = []
    for width, largest, total in sizes.collect():
        # Clusters differ in size, and guests need room too.
        count = 1 if largest <= shard_vectors else -(-2 * largest // shard_vectors)
        if count == 1:
            centers.append(np.zeros((1, width)))
            continue
        share = min(1.0, SAMPLE_VECTORS / total)
        sample = classes.where((F.size("vector") == width) & (
            F.pmod(F.xxhash64("node"), F.lit(1_000_003)) / 1_000_003 <= share)).select("vector")
        points = np.stack(sample.toPandas().vector.to_numpy())
        rng = np.random.default_rng(11)
        found = points[rng.choice(len(points), min(count, len(points)), replace=False)]
        for _ in range(steps):
            own = (points @ found.T).argmax(1)
            sums = np.zeros_like(found)
            np.add.at(sums, own, points)
            length = np.linalg.norm(sums, axis=1, keepdims=True)
            found = np.where(length > 0, sums / np.maximum(length, 1e-12), found)
        centers.append(found)
    return centers


def deal_to_shards(classes: DataFrame, centers: list[np.ndarray], least: float) -> DataFrame:
    """Every class in its home shard, that of the nearest centre, and as a guest where links can lead.

    Homes meet in a plane through the origin. A vector's sine to that plane is its
    distance from it, so a link across needs one of at most that of the link's angle.
    """
    by_width = {found.shape[1]: found for found in centers}
    reach = np.sqrt(max(0.0, 1 - least * least)) if least > 0 else 1.0

    @F.pandas_udf("array<int>")
    def reached(vectors: pd.Series) -> pd.Series:
        def shards(vector: np.ndarray) -> np.ndarray:
            found = by_width[len(vector)]
            similar = found @ vector
            home = int(similar.argmax())
            apart = np.linalg.norm(found - found[home], axis=1)
            near = np.flatnonzero(similar[home] - similar <= reach * apart + 1e-9)
            return np.concatenate([[home], near[near != home]]).astype(np.int32)
        return vectors.map(shards)

    return classes.withColumn("shards", reached("vector")).select(
        "label", F.posexplode("shards").alias("place", "shard"), "node", "copies", "vector"
    ).withColumn("home", F.col("place") == 0).drop("place")


def linked_at_home(exact: np.ndarray, least: float) -> np.ndarray:
    """Which vectors of a home are linked, found on their neighbour graph."""
    graph = VectorGraph.build(exact)
    linked = np.zeros((len(exact), len(exact)), bool)
    ends, _ = graph.search(graph.vectors)
    starts = np.column_stack([ends, np.arange(len(exact))])
    for first in range(0, len(exact), BLOCK):
        block = slice(first, first + BLOCK)
        for node, reached in enumerate(graph.within(starts[block], graph.vectors[block], least, SLACK), first):
            linked[node, reached[exact[reached] @ exact[node] >= least]] = True
    # A link that either end found belongs to both.
    linked |= linked.T
    np.fill_diagonal(linked, False)
    return linked


def search_shard(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Per class of a shard: the linked vectors of a class at home, and its local group.

    Guests are compared with the whole home, a block at a time. Their own links are
    counted in their homes.
    """
    rows = rows.sort_values("node", ignore_index=True)
    home, guests = rows[rows.home], rows[~rows.home]
    if home.empty:
        return pd.DataFrame({"node": [], "links": [], "group": []}, dtype=np.int64)
    ids, exact, copies = home.node.to_numpy(), np.stack(home.vector.to_numpy()), home.copies.to_numpy()
    linked = linked_at_home(exact, least)
    links = np.concatenate([linked[first:first + BLOCK] @ copies for first in range(0, len(ids), BLOCK)])
    group = np.full(len(ids), -1)
    for node in range(len(ids)):
        frontier = np.array([node]) if group[node] < 0 else np.zeros(0, int)
        group[frontier] = node
        while len(frontier):
            near = np.zeros(len(ids), bool)
            for first in range(0, len(frontier), BLOCK):
                near |= linked[frontier[first:first + BLOCK]].any(0)
            frontier = np.flatnonzero(near & (group < 0))
            group[frontier] = node
    hosts = np.full(len(guests), -1)
    for first in range(0, len(guests), BLOCK):
        part = guests.iloc[first:first + BLOCK]
        hits = np.stack(part.vector.to_numpy()) @ exact.T >= least
        links += part.copies.to_numpy() @ hits
        some = np.flatnonzero(hits.any(1))
        hosts[first + some] = hits[some].argmax(1)
        # A guest joins the groups of all that it is linked to.
        for row in some:
            own = group[hits[row]]
            if own.min() < own.max():
                group[np.isin(group, own)] = own.min()
    met = hosts >= 0
    return pd.DataFrame({
        "node": np.concatenate([ids, guests.node.to_numpy()[met]]),
        "links": np.concatenate([links, np.zeros(met.sum(), np.int64)]),
        "group": np.concatenate([ids[group], ids[group[hosts[met]]]])})


def audit_links(classes: DataFrame, totals: DataFrame, least: float) -> DataFrame:
    """``expected`` and ``met`` links of `AUDITED` classes, compared with every vector of their label."""
    sample = classes.orderBy(F.xxhash64("node")).limit(AUDITED).select(
        "label", F.col("node").alias("audited"), F.col("vector").alias("own"))
    cosine = F.aggregate(F.zip_with("own", "vector", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    other = (F.col("node") != F.col("audited")) & (F.size("own") == F.size("vector")) & (cosine >= least)
    expected = sample.join(classes, "label").groupBy("audited").agg(
        F.sum(F.when(other, F.col("copies")).otherwise(0)).alias("expected"))
    return expected.join(totals, expected.audited == totals.node).select(
        "node", "expected", F.col("links").alias("met"))


def link_vectors(vectors: DataFrame, least: float = 0.98, shard_vectors: int = SHARD_VECTORS
                 ) -> tuple[DataFrame, DataFrame]:
    """Links of all vectors, and an audit of them that runs only when it is read.

    The first table has ``vec_id, n_links, component_id`` for every row of ``vectors``
    ``(vec_id, embedding, label)``: vectors are linked if their labels are equal and
    their cosine is at least ``least``; a component is named by its smallest id. Vectors
    that cannot be compared, and those without a label, have no links. The second
    has the ``expected`` and ``met`` links of a sample.
    """
    classes = stored(vector_classes(vectors))
    shards = deal_to_shards(classes.drop("embedding"), shard_centroids(classes, shard_vectors), least)
    found = stored(shards.groupBy("label", "shard", F.size("vector")).applyInPandas(
        lambda rows: search_shard(rows, least), "node long, links long, `group` long"))
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("group").alias("b")))
    members = (vectors.select("vec_id", F.col("label").cast("long").alias("label"), "embedding")
               .join(classes.drop("vector"), ["label", "embedding"], "left")
               .join(totals, "node", "left").join(groups, "node", "left"))
    return members.select(
        "vec_id", F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("component", "node", "vec_id").alias("component_id")), audit_links(classes, totals, least)


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding with its number of near-duplicates; the smallest id of a group is kept."""
    linked, _ = link_vectors(read_table(spark, tables, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
