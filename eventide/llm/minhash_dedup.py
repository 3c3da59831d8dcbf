"""Near-duplicate documents by joining MinHash signatures on their coordinates.

Documents with equal shingle sets are one class, represented by its smallest
id. Each class posts its signature under every coordinate-value pair. Values
held once cannot match and are skipped; a class that shares too few of its
values with anyone is dropped. Of the rest only the rarest values of a class are
joined: two classes that agree in enough coordinates must meet in one of them, and
equal values are counted there before a pair counts as a candidate. Every bucket is
first compared with its smallest member only, which joins large groups of copies at
linear cost, then classes still apart are compared with each other. All links are confirmed on the whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.shared import read_table, stored
from eventide.llm.textblocks import mix, shingle_hashes, text_blocks

# Coordinates that are posted, and those counted to judge a pair, of which one byte is kept.
POSTED, COUNTED = 64, 256
PACKED = COUNTED // 8
MISS_CHANCE = 1e-4
SIGNATURE = ("doc_id long, n_shingles long, set_key binary, signature array<long>, "
             + ", ".join(f"p{i} long" for i in range(PACKED)))


def least_matches(percent: int, coordinates: int) -> int:
    """Equal values that a pair of this similarity has, but for a chance of `MISS_CHANCE`."""
    share, missed, matches = percent / 100, 0.0, 0
    while True:
        missed += comb(coordinates, matches) * share ** matches * (1 - share) ** (coordinates - matches)
        if missed > MISS_CHANCE:
            return matches
        matches += 1


def minhash(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of `COUNTED` minimum hashes for every document that has shingles."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.zeros((len(starts), COUNTED), np.uint64)
    for place in range(COUNTED if len(starts) else 0):
        factor, shift = mix(np.array([2 * place + 1, 2 * place + 2], np.uint64))
        out[:, place] = np.minimum.reduceat(shingles * (factor | np.uint64(1)) + shift, starts)
    return mix(out)


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """Shingle count, 128-bit key of the shingle set and MinHash signature of every document.

    The posted values hold their coordinate in the low six bits; ``p0`` and on have
    one byte of each counted value.
    """
    import hashlib

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            shingles, bounds = shingle_hashes(data, offsets, words)
            sizes, keys = [], []
            for start, end in zip(bounds[:-1], bounds[1:]):
                own = np.unique(shingles[start:end])
                sizes.append(len(own))
                keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
            signed = np.zeros((len(sizes), COUNTED), np.uint64)
            signed[np.diff(bounds) > 0] = minhash(shingles, bounds)
            packed = np.ascontiguousarray((signed >> np.uint64(32)).astype(np.uint8)).view(np.int64)
            places = (signed[:, :POSTED] & ~np.uint64(63)) | np.arange(POSTED, dtype=np.uint64)
            ends = np.arange(0, len(sizes) * POSTED + 1, POSTED, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(places.view(np.int64).ravel())),
                 *[pa.array(np.ascontiguousarray(packed[:, i])) for i in range(PACKED)]],
                ["doc_id", "n_shingles", "set_key", "signature", *[f"p{i}" for i in range(PACKED)]])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, SIGNATURE)


def alike(a: str, b: str, percent: int) -> Column:
    """Whether two classes can be similar enough, from their sizes and equal signature bytes."""
    unequal = F.lit(0)
    for place in range(PACKED):
        bits = F.col(f"{a}.p{place}").bitwiseXOR(F.col(f"{b}.p{place}"))
        for shift in (4, 2, 1):  # gathers each byte's bits in its lowest
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, shift))
        unequal = unequal + F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))
    small, large = (pick(f"{a}.n_shingles", f"{b}.n_shingles") for pick in (F.least, F.greatest))
    return (100 * small >= percent * large) & (unequal <= COUNTED - least_matches(percent, COUNTED))


def entries(classes: DataFrame, matches: int) -> DataFrame:
    """Every class that can have a partner, with the rarest ``values`` of its signature.

    A partner shares at least ``matches`` values, so it is found under one of these.
    """
    values = classes.select("doc_id", F.explode("signature").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    ranked = (values.join(shared.hint("merge"), "value").groupBy("doc_id")
              .agg(F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("ranked"))
              .where(F.size("ranked") >= matches))
    rarest = F.slice("ranked", 1, F.size("ranked") - matches + 1)
    return ranked.select("doc_id", rarest["value"].alias("values")).join(
        classes.drop("signature").hint("merge"), "doc_id")


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole shingle sets are similar enough."""
    @F.arrow_udf("boolean")
    def similar(first: pa.Array, second: pa.Array) -> pa.Array:
        verdicts = []
        batch = pa.RecordBatch.from_arrays([first, second], ["first", "second"])
        for rows, data, offsets in text_blocks([batch], "first"):
            left, left_bounds = shingle_hashes(data, offsets, words)
            at = 0
            for _, other, other_offsets in text_blocks([rows], "second"):
                right, bounds = shingle_hashes(other, other_offsets, words)
                for start, end in zip(bounds[:-1], bounds[1:]):
                    a = np.unique(left[left_bounds[at]:left_bounds[at + 1]])
                    b = np.unique(right[start:end])
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    verdicts.append(100 * both >= percent * (len(a) + len(b) - both))
                    at += 1
        return pa.array(verdicts, pa.bool_())

    first, second = (texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
                     for name in ("a", "b"))
    return (pairs.hint("merge").join(second, "b").join(first.hint("merge"), "a")
            .where(similar("text_a", "text_b")).select("a", "b"))


def near_duplicates(docs: DataFrame, percent: int = 85, words: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Documents are linked when their sets of distinct ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` in a hundred (80 or more); a component
    is named by the smallest id reachable over links. A text with fewer words is
    one shingle; one without words is linked with nothing. Rows that share an id
    share their links; rows without an id are not compared.
    """
    sketches = stored(sketch(docs, words))
    columns = ["n_shingles", "signature", *[f"p{i}" for i in range(PACKED)]]
    comparable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    # Stored, so that adaptive execution can split the joins with a large group of copies.
    members = stored(comparable.groupBy("set_key").agg(F.min("doc_id").alias("first_id"))).hint("merge")
    classes = comparable.join(members, "set_key").where("doc_id = first_id").select(
        "doc_id", *columns).dropDuplicates(["doc_id"])
    listed = stored(entries(classes, least_matches(percent, POSTED)))
    texts = stored(docs.select(F.col("doc_id").cast("long"), "text").hint("merge").join(
        listed.select("doc_id"), "doc_id", "left_semi"))

    # Only ids travel with the values; the signatures join once for each pair found.
    posted = listed.select("doc_id", F.explode("values").alias("value"))
    leaders = posted.groupBy("value").agg(F.min("doc_id").alias("a"))
    met = (posted.withColumnRenamed("doc_id", "b").join(leaders.hint("merge"), "value")
           .where("b > a").select("a", "b").distinct())
    signed = F.struct("n_shingles", *[f"p{i}" for i in range(PACKED)])
    pairs = stored(met.hint("merge").join(listed.select(F.col("doc_id").alias("b"), signed.alias("m")), "b")
                   .join(listed.select(F.col("doc_id").alias("a"), signed.alias("l")).hint("merge"), "a")
                   .where(alike("l", "m", percent)).select("a", "b"))
    links = stored(confirmed(pairs, texts, words, percent))
    groups = connected_components(links)

    placed = posted.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    split = placed.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = stored(placed.join(split.where("low < high").select("value"), "value")
                   .join(listed, "doc_id"))
    rest = (apart.alias("l").join(apart.alias("m"), "value")
            .where((F.col("l.component") < F.col("m.component")) & alike("l", "m", percent)
                   # A pair that shares several values counts under the smallest.
                   & (F.array_min(F.array_intersect("l.values", "m.values")) == F.col("value")))
            .select(F.col("l.doc_id").alias("a"), F.col("m.doc_id").alias("b"))
            .join(pairs, ["a", "b"], "left_anti"))
    more = stored(confirmed(rest, texts, words, percent))
    groups = connected_components(links.unionByName(more))

    found = (sketches.select("doc_id", "n_shingles", "set_key").join(members, "set_key", "left")
             .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left"))
    own = F.when(F.col("n_shingles") > 0, F.coalesce("component", "first_id"))
    return found.select("doc_id", "n_shingles", F.coalesce(own, "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its group of near-duplicates; the smallest id of a group is kept."""
    found = near_duplicates(read_table(spark, tables, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
