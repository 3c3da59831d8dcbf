"""Finding test items inside documents by MinHash containment.

A short item inside a long document has a tiny Jaccard similarity, so signatures
of whole documents cannot find it. Instead each item is represented by the word
shingles with its smallest hashes, and a document that contains the item holds
most of them. Items are partitioned by size: larger ones get more of these
shingles and need more of them to be found, at the same chance of a miss. Every
document that passes is then checked against the item's whole shingle set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.shared import read_table, stored
from eventide.llm.textblocks import mix, shingle_hashes, text_blocks, word_hashes

MISS_CHANCE = 1e-9
# Items are sent to the tasks in groups of at most about so many shingles (8 bytes each).
GROUP_SHINGLES = 2_000_000
FOUND = "array<struct<item_id:long,n_shared:long,n_shingles:long>>"


def sketch_rule(size: int, threshold: float) -> tuple[int, int]:
    """How many minimum shingles stand for an item of ``size``, and how many a document must hold.

    All items between two powers of two share a rule. Items of a few shingles are
    sketched whole.
    """
    count = min(size, 8 * max(1, size.bit_length() - 2))
    misses, need = 0.0, 0
    while need < count:
        misses += comb(count, need) * threshold ** need * (1 - threshold) ** (count - need)
        if misses > MISS_CHANCE:
            break
        need += 1
    return count, max(need, 1)


@dataclass(frozen=True)
class ItemSketches:
    """Items ready for searching: whole shingle sets and an index from sketch shingle to items."""

    ids: list[int | None]
    sets: list[np.ndarray]
    needs: np.ndarray
    keys: np.ndarray
    """Sketch shingles in order; one that several items share is repeated."""
    owners: np.ndarray
    maybe: np.ndarray
    """Which low 16 bits occur among the keys."""
    threshold: float

    @classmethod
    def of(cls, ids: list[int | None], sets: list[np.ndarray], threshold: float) -> ItemSketches:
        keys, owners, needs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], []
        for number, own in enumerate(sets):
            count, need = sketch_rule(len(own), threshold)
            keys.append(own[np.argsort(mix(own + np.uint64(1)))[:count]])
            owners.append(np.full(count, number))
            needs.append(need)
        keys, owners = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(keys, kind="stable")
        maybe = np.zeros(1 << 16, bool)
        maybe[(keys & np.uint64(0xFFFF)).astype(np.int64)] = True
        return cls(ids, sets, np.array(needs, np.int64), keys[order], owners[order], maybe, threshold)

    def search(self, shingles: np.ndarray, bounds: np.ndarray) -> list[list[tuple]]:
        """For each document, ``(item_id, n_shared, n_shingles)`` of the items it contains."""
        found: list[list[tuple]] = [[] for _ in bounds[1:]]
        if not len(self.keys):
            return found
        likely = np.flatnonzero(self.maybe[(shingles & np.uint64(0xFFFF)).astype(np.int64)])
        first = np.searchsorted(self.keys, shingles[likely])
        hit = first < len(self.keys)
        hit[hit] = self.keys[first[hit]] == shingles[likely[hit]]
        likely, first = likely[hit], first[hit]
        rows = np.searchsorted(bounds, likely, "right") - 1
        # One hit for each document and shingle, then one for each of the shingle's items.
        rows, first = np.unique(np.stack([rows, first]), axis=1)
        owners = np.searchsorted(self.keys, self.keys[first], "right") - first
        ends = np.cumsum(owners)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + owners, owners)
        pairs, counts = np.unique(np.stack([np.repeat(rows, owners), self.owners[places]]), axis=1,
                                  return_counts=True)
        for row, item in pairs[:, counts >= self.needs[pairs[1]]].T:
            own = self.sets[item]
            shared = int(np.isin(own, shingles[bounds[row]:bounds[row + 1]]).sum())
            if shared >= self.threshold * len(own) - 1e-9:
                found[row].append((self.ids[item], shared, len(own)))
        return found


def item_groups(items: DataFrame, words: int
                ) -> Iterator[tuple[int, list[int | None], list[np.ndarray]]]:
    """Ids and shingle sets of all items with words, in groups small enough to send to every task.

    The first value is the number of words in each of a group's shingles: ``words``, or the
    items' own number of words if they have fewer.
    """
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            runs = np.clip(np.diff(word_hashes(data, offsets)[1]), 1, words)
            found = {run: shingle_hashes(data, offsets, run) for run in np.unique(runs).tolist()}
            sets = [np.unique(found[run][0][slice(*found[run][1][row:row + 2])])
                    for row, run in enumerate(runs.tolist())]
            yield pa.RecordBatch.from_arrays(
                [rows.column("item_id"), pa.array(runs, pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["item_id", "run", "size", "shingles"])

    sets = stored(items.select(F.col("item_id").cast("long"), "text")
                  .mapInArrow(shingle, "item_id long, run long, size long, shingles binary")
                  .where("size > 0").distinct())
    for run, size in sets.groupBy("run").agg(F.sum("size")).collect():
        groups = -(-size // GROUP_SHINGLES)
        for group in range(groups):
            rows = sets.where((F.col("run") == run)
                              & (F.pmod(F.xxhash64("shingles"), F.lit(groups)) == group)).collect()
            yield run, [row.item_id for row in rows], [np.frombuffer(row.shingles, np.uint64) for row in rows]


def items_within(items: DataFrame, threshold: float = 0.8, words: int = 5) -> Column:
    """The items of which the column ``text`` holds at least ``threshold``, as an array."""
    def search(run: int, sketches: ItemSketches) -> Column:
        @F.arrow_udf(FOUND)
        def find(texts: pa.Array) -> pa.Array:
            found = []
            for _, data, offsets in text_blocks([pa.RecordBatch.from_arrays([texts], ["text"])]):
                found += sketches.search(*shingle_hashes(data, offsets, run))
            kind = pa.struct([(name, pa.int64()) for name in ("item_id", "n_shared", "n_shingles")])
            return pa.array([[dict(zip(("item_id", "n_shared", "n_shingles"), hit)) for hit in hits]
                             for hits in found], pa.list_(kind))
        # Else a filter on what is found would be pushed down with a copy of the search.
        return find.asNondeterministic()("text")

    parts = [search(run, ItemSketches.of(ids, sets, threshold)) for run, ids, sets in item_groups(items, words)]
    return F.concat(*parts) if parts else F.array().cast(FOUND)


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8,
                    words: int = 5) -> DataFrame:
    """Add ``contained``: the items of which a document holds at least ``threshold``.

    An item's shingles are its distinct runs of ``words`` words. An item of fewer words is one
    run, found wherever a document has these words in a row; items without words are never
    found. ``contained`` lists ``item_id, n_shared, n_shingles``; it is empty for texts that are
    null or empty, and replaces a column of that name.
    """
    return docs.withColumn("contained", items_within(items, threshold, words))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no test item, unchanged."""
    return docs.where(F.size(items_within(items)) == 0)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    found = contained_items(read_table(spark, tables, "documents").select("doc_id", "text"),
                            read_table(spark, tables, "benchmark"))
    return (found.select("doc_id", F.explode("contained").alias("hit")).select("doc_id", "hit.*")
            .withColumn("containment", F.col("n_shared") / F.col("n_shingles")))
