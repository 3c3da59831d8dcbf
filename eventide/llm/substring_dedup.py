"""Removing long byte strings that an earlier document already holds.

Every string of `LENGTH` bytes contains one anchor: its `GRAM`-byte substring with
the smallest hash. Equal strings have the same anchor at the same place, so only
anchors, about one in eighteen bytes, are compared across documents.

Successive strings with one anchor form a region. Anchors are first put into
buckets by their bytes. In a bucket, a region that occurs in an earlier document
is repeated as a whole. What remains are buckets with different regions, at the
edges of repeated passages. Their strings are told apart as in a suffix array
built by bucket-pointer refinement: strings that share a bucket are sorted by the
bucket numbers found at later and later offsets, each pass starting from the
buckets of the last and leaving out strings already alone, until a bucket stands
for one whole string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.shared import read_table, stored
from eventide.llm.textblocks import MULTIPLIER, SpanHash, mix, text_blocks

LENGTH = 50
GRAM = 16
# Buckets are refined so many regions at a time; a fuller one is split into single strings first.
REFINED_REGIONS = 20_000


def anchor_regions(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor bucket, region hash, row, first string and number of strings of every region of a block."""
    hashes = SpanHash(data)
    strings = np.concatenate([[0], np.cumsum(np.maximum(np.diff(offsets) - LENGTH + 1, 0))])
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(strings))
    starts = np.arange(strings[-1]) + (offsets[:-1] - strings[:-1])[rows]
    if not len(starts):
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    places = np.arange(len(data) - GRAM + 1)
    bits = np.uint64(len(data).bit_length())
    # Hash above, place below: the minimum is the leftmost smallest.
    least = (hashes.of(places, places + GRAM) >> bits << bits) | places.astype(np.uint64)
    width, span = LENGTH - GRAM + 1, 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    anchors = np.minimum(least[starts], least[starts + width - span])
    anchors = (anchors & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    count = np.diff(np.append(first, len(starts)))
    start, anchor = starts[first], anchors[first]
    return (hashes.of(anchor, anchor + GRAM), hashes.of(start, start + count + LENGTH - 1),
            rows[first], start - offsets[rows[first]], count)


def regions(docs: DataFrame) -> DataFrame:
    """One row for each region of every document."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, offsets in text_blocks(batches):
            bucket, region, row, start, count = anchor_regions(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket.view(np.int64)), pa.array(region.view(np.int64)),
                 block.column("doc_id").take(pa.array(row)), pa.array(start.astype(np.int32)),
                 pa.array(count.astype(np.int32))], ["bucket", "region", "doc_id", "start", "strings"])

    return docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "bucket long, region long, doc_id long, start int, strings int")


def compared_regions(found: DataFrame) -> DataFrame:
    """Regions that an earlier document repeats ``whole``, and the others of buckets that hold several.

    Of equal regions only those of the first document stay to be refined, since
    whatever the rest share with other regions, that document shares too.
    """
    bucket, region = Window.partitionBy("bucket"), Window.partitionBy("bucket", "region")
    return (found.repartition("bucket")
            .withColumn("first_id", F.min("doc_id").over(region))
            .withColumn("low", F.min("region").over(bucket))
            .withColumn("high", F.max("region").over(bucket))
            .withColumn("split", F.count("*").over(bucket) > REFINED_REGIONS)
            .withColumn("whole", F.col("doc_id") > F.col("first_id"))
            .where("whole OR low <> high")
            .select("bucket", "doc_id", "start", "strings", "whole", "split"))


def with_bytes(open_regions: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each region's bytes; a region of a ``split`` bucket becomes one row, and bucket, per string."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, data, offsets in text_blocks(batches):
            rows: list[tuple] = []
            for doc_id, at, own in zip(block.column("doc_id").to_pylist(), offsets.tolist(),
                                       block.column("own").to_pylist()):
                for region in own:
                    first, count = at + region["start"], region["strings"]
                    if not region["split"]:
                        rows.append((region["bucket"], doc_id, region["start"], False,
                                     data[first:first + count + LENGTH - 1].tobytes()))
                        continue
                    places = np.arange(first, first + count)
                    keys = SpanHash(data[first:first + count + LENGTH - 1]).of(
                        places - first, places - first + LENGTH).view(np.int64)
                    rows += [(key, doc_id, place - at, True, data[place:place + LENGTH].tobytes())
                             for key, place in zip(keys.tolist(), places.tolist())]
            for start in range(0, len(rows), 20_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        zip(*rows[start:start + 20_000]),
                        (pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary()))],
                    ["bucket", "doc_id", "start", "single", "bytes"])

    own = open_regions.groupBy("doc_id").agg(
        F.collect_list(F.struct("bucket", "start", "strings", "split")).alias("own"))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.join(own, "doc_id").mapInArrow(
        cut, "bucket long, doc_id long, start int, single boolean, bytes binary")


def begins(values: np.ndarray) -> np.ndarray:
    """Which of the ordered values differ from the one before."""
    return np.concatenate([[True], values[1:] != values[:-1]])[:len(values)]


def refine(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Row and place of every string of whole buckets that a smaller document holds too."""
    raw = table.column("bytes").combine_chunks()
    offsets = np.frombuffer(raw.buffers()[1], np.int32)[raw.offset:raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets.astype(np.int64) - offsets[0]
    count = np.diff(offsets) - LENGTH + 1
    row = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    string = offsets[row] + place
    grams = np.arange(len(data) - GRAM + 1)
    numbers = SpanHash(data).of(grams, grams + GRAM)
    bucket = table.column("bucket").to_numpy().view(np.uint64)[row]
    docs = table.column("doc_id").to_numpy()
    for later in (0, GRAM, 2 * GRAM, LENGTH - GRAM):
        pairs = mix(bucket * np.uint64(MULTIPLIER) + numbers[string + later])
        order = np.argsort(pairs, kind="stable")
        new = begins(pairs[order])
        order = np.sort(order[~(new & np.append(new, True)[1:])])
        row, place, string, bucket = row[order], place[order], string[order], pairs[order]
    order = np.lexsort([docs[row], bucket])
    row, place, bucket = row[order], place[order], bucket[order]
    starts = np.flatnonzero(begins(bucket))
    first = np.repeat(docs[row[starts]], np.diff(np.append(starts, len(row))))
    repeated = docs[row] > first
    return row[repeated], place[repeated]


def repeated_strings(bucketed: DataFrame) -> DataFrame:
    """Runs ``(doc_id, start, strings)`` of strings that a smaller document of their bucket holds."""
    def runs(table: pa.Table) -> pa.RecordBatch:
        row, place = refine(table)
        order = np.lexsort([place, row])
        row, place = row[order], place[order]
        # Within a run, place and position grow together.
        first = np.flatnonzero(begins(row) | begins(place - np.arange(len(place))))
        return pa.RecordBatch.from_arrays(
            [table.column("doc_id").combine_chunks().take(pa.array(row[first])),
             pa.array((table.column("start").to_numpy()[row[first]] + place[first]).astype(np.int32)),
             pa.array(np.diff(np.append(first, len(row))).astype(np.int32))],
            ["doc_id", "start", "strings"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < REFINED_REGIONS:
                continue
            table = pa.Table.from_batches(held)
            buckets = table.column("bucket").to_numpy()
            border = int(np.searchsorted(buckets, buckets[-1]))
            if border:
                yield runs(table.slice(0, border))
                held = table.slice(border).to_batches()
            elif table.column("single")[0].as_py():
                # Equal strings in order of documents: the first is all that later ones need.
                yield runs(table)
                held = table.slice(0, 1).to_batches()
        if held:
            yield runs(pa.Table.from_batches(held))

    return (bucketed.repartition("bucket").sortWithinPartitions("bucket", "doc_id")
            .mapInArrow(compare, "doc_id long, start int, strings int"))


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a `LENGTH`-byte string that also starts in a smaller document.

    Adds ``kept`` (``bytes, n_bytes, n_removed, n_spans``). Texts are compared as UTF-8 as they
    were given, never across documents; a null text is empty. Rows that share an
    id are cut alike and do not count as each other's copies; rows without an id
    are neither compared nor cut.
    """
    compared = stored(compared_regions(regions(docs)))
    edges = stored(repeated_strings(with_bytes(compared.where("NOT whole"), docs)))
    runs = compared.where("whole").select("doc_id", "start", "strings").unionByName(edges)
    spans = runs.groupBy("doc_id").agg(F.collect_list(
        F.shiftleft(F.col("start").cast("long"), 32) + F.col("strings")).alias("_runs"))

    @F.arrow_udf("bytes binary, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, runs):
            raw = (text.as_py() or "").encode()
            if not own.is_valid:
                rows.append((raw, len(raw), 0, 0))
                continue
            packed = np.sort(own.values.to_numpy())
            start, end = packed >> 32, (packed >> 32) + (packed & 0xFFFFFFFF) + LENGTH - 1
            reach = np.maximum.accumulate(end)
            new = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]]))
            start, end = start[new], np.append(reach[new[1:] - 1], reach[-1])
            pieces = [raw[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(raw)])]
            kept = b"".join(pieces)
            rows.append((kept, len(raw), len(raw) - len(kept), len(new)))
        kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
        columns = [pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [()] * 4, kinds)]
        return pa.StructArray.from_arrays(columns, ["bytes", "n_bytes", "n_removed", "n_spans"])

    return (docs.drop("kept").join(spans, "doc_id", "left").withColumn("kept", cut("text", "_runs"))
            .select(*[docs[c] for c in docs.columns if c != "kept"], "kept"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its bytes, how many of them repeat an earlier document, and a digest of the rest."""
    cleaned = remove_repeated_strings(read_table(spark, tables, "documents"))
    return cleaned.select("doc_id", "kept.n_bytes", "kept.n_removed", "kept.n_spans",
                          F.sha2("kept.bytes", 256).alias("kept_sha256"))
