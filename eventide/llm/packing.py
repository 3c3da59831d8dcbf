"""Packing tokenised documents into fixed-length training sequences.

The histogram of piece lengths is all that the plan needs. Patterns of two to
four lengths that fill a sequence exactly get repeat counts by non-negative
least squares against the histogram; counts are rounded down, and what is left
over is packed best-fit, longest first, again on the histogram. Pieces then take
their places by a running number within their length, found without sorting a
length in one task.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.shared import read_table, stored

PIECES = ("doc_id long, piece int, start long, length int, ids_crc32 long, ids binary, "
          "writer int, number long")
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@lru_cache(maxsize=2)
def load_encoder(vocabulary: str):
    """A function from text to token ids for the byte-level BPE vocabulary ``vocabulary``.

    The name stands for two files of one vocabulary: its ``.tiktoken`` ranks,
    which encode several times faster, and its ``.json`` for tokenizers, which
    takes texts that the faster matcher gives up on and those that spell out one of
    the vocabulary's added tokens, which has an id of its own.
    """
    import base64
    import json

    import tiktoken

    with open(f"{vocabulary}.tiktoken", "rb") as file:
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}
    with open(f"{vocabulary}.json", encoding="utf-8") as file:
        added = [token["content"] for token in json.load(file)["added_tokens"]]
    fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @lru_cache(maxsize=1)
    def slower():
        from tokenizers import Tokenizer

        return Tokenizer.from_file(f"{vocabulary}.json")

    def encode(text: str) -> np.ndarray:
        if not any(token in text for token in added):
            try:
                return fast.encode_to_numpy(text, disallowed_special=())
            except (ValueError, RuntimeError):
                pass
        return np.array(slower().encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def token_pieces(docs: DataFrame, vocabulary: str, length: int, end_id: int) -> DataFrame:
    """Documents as token pieces of at most ``length`` ids, each text closed by ``end_id``.

    Only longer documents are cut, from the end, so just their first piece can be
    shorter. A null text is empty and gives one piece, its end token. ``ids`` are
    little-endian 32-bit. ``number`` counts the pieces of a length within the
    task ``writer``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        from pyspark import TaskContext

        encode, writer, seen = load_encoder(vocabulary), TaskContext.get().partitionId(), Counter()
        names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids", "writer", "number"]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary(),
                 pa.int32(), pa.int64()]

        def as_batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        rows, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                stops = np.arange(len(ids) % length or length, len(ids) + 1, length)
                start = 0
                for piece, stop in enumerate(stops.tolist()):
                    raw = ids[start:stop].tobytes()
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(raw), raw,
                                 writer, seen[stop - start]))
                    seen[stop - start] += 1
                    held += len(raw)
                    start = stop
                    if held > 4 << 20:
                        yield as_batch(rows)
                        rows, held = [], 0
        if rows:
            yield as_batch(rows)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def exact_patterns(present: np.ndarray, length: int, most: int = 60_000) -> np.ndarray:
    """Rows of up to four lengths out of ``present`` that sum to ``length``; 0 fills up a row.

    All pairs and triples are listed. Fours join two pairs of equal halves'
    sums, which keeps the list short.
    """
    has = np.zeros(length + 1, bool)
    has[present] = True
    a = present[present <= length // 2]
    pairs = a[has[length - a]]
    rows = [np.stack([length - pairs, pairs, 0 * pairs, 0 * pairs], 1)]
    x, y = np.meshgrid(present, present, indexing="ij")
    z = length - x - y
    keep = (x >= y) & (y >= z) & (z > 0)
    keep[keep] = has[z[keep]]
    triples = np.stack([x[keep], y[keep], z[keep], 0 * z[keep]], 1)
    rows.append(triples[np.linspace(0, len(triples) - 1, min(len(triples), most)).astype(int)])
    half = length // 2
    b = present[(present <= half // 2) & (present > 0)]
    b = b[has[half - b]]
    rows.append(np.stack([half - b, half - b, b, b], 1))
    return np.concatenate(rows)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative least squares: repeats whose summed patterns come closest to the histogram.

    Accelerated projected gradient; each pattern touches at most four lengths,
    so a step costs one pass over the patterns.
    """
    if not len(patterns):
        return np.zeros(0)
    target = histogram.astype(float).copy()
    target[0] = 0
    used = patterns > 0
    degree = np.bincount(patterns.ravel(), minlength=len(target)).astype(float)
    # A step per pattern: the sum of |A^T A| over its row bounds the curvature.
    scale = 1 / np.maximum(np.where(used, degree[patterns], 0).sum(1), 1)
    repeats = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(steps):
        fitted = np.bincount(patterns.ravel(), np.repeat(ahead, 4), len(target))
        gap = target - fitted
        gap[0] = 0
        new = np.maximum(0, ahead + scale * gap[patterns].sum(1))
        momentum, before = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2, momentum
        ahead = new + (before - 1) / momentum * (new - repeats)
        repeats = new
    return repeats


def plan_sequences(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, and how often: ``(lengths, repeats)`` for all pieces.

    ``histogram[n]`` counts the pieces of n ids; its last index is the sequence
    length.
    """
    length = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    plan: list[tuple[tuple[int, ...], int]] = []

    def take(lengths: tuple[int, ...], repeats: int) -> None:
        if repeats > 0:
            plan.append((lengths, repeats))
            for n in lengths:
                left[n] -= repeats

    take((length,), int(left[length]))
    patterns = exact_patterns(np.flatnonzero(left), length)
    repeats = fit_repeats(patterns, left)
    for row in np.argsort(-repeats, kind="stable"):
        lengths = tuple(int(n) for n in patterns[row] if n)
        most = min(int(left[n]) // k for n, k in Counter(lengths).items())
        take(lengths, min(int(repeats[row]), most))
    # Residual: open sequences are counted by their free space and filled best-fit.
    open_by_space: dict[int, Counter] = {}
    for n in range(length - 1, 0, -1):
        count = int(left[n])
        while count:
            space = next((s for s in range(n, length) if open_by_space.get(s)), None)
            if space is None:
                space, lengths, placed = length, (), count
            else:
                lengths, available = next(iter(open_by_space[space].items()))
                placed = min(count, available)
                open_by_space[space][lengths] -= placed
                if placed == available:
                    del open_by_space[space][lengths]
            open_by_space.setdefault(space - n, Counter())[(*lengths, n)] += placed
            count -= placed
    for group in open_by_space.values():
        plan += [(lengths, repeats) for lengths, repeats in group.items() if repeats]
    return plan


def slots(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """Per length, runs of piece numbers and where they go: (length, first, repeats, sequence, offset).

    Piece ``first + i`` of that length goes to sequence ``sequence + i``.
    """
    out, taken, sequence = [], Counter(), 0
    for lengths, repeats in plan:
        offset = 0
        for n in lengths:
            out.append((n, taken[n], repeats, sequence, offset))
            taken[n] += repeats
            offset += n
        sequence += repeats
    return out


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 1024,
                   end_id: int = 2) -> DataFrame:
    """Every document's pieces with their ids and their place in a training sequence.

    Returns ``doc_id, piece, start, length, ids_crc32, ids, sequence_id, offset``. Every
    row of ``docs`` is packed, repeated and null ids too; no table, no rows.
    """
    pieces = stored(token_pieces(docs, vocabulary, length, end_id))
    # At most `length` rows for each writing task; the running totals below see one length each.
    counts = pieces.groupBy("length", "writer").agg(F.count("*").alias("pieces"))
    before = Window.partitionBy("length").orderBy("writer").rowsBetween(
        Window.unboundedPreceding, -1)
    bases = stored(counts.withColumn("base", F.coalesce(F.sum("pieces").over(before), F.lit(0))))
    histogram = np.zeros(length + 1, np.int64)
    for n, count in bases.groupBy("length").agg(F.sum("pieces")).collect():
        histogram[n] = count
    runs = docs.sparkSession.createDataFrame(
        slots(plan_sequences(histogram)),
        "length int, first long, repeats long, sequence long, offset int")
    # Runs that a task's pieces of a length can fall into, as one list for each (length, writer).
    joined = bases.join(F.broadcast(runs), "length").where(
        (F.col("first") < F.col("base") + F.col("pieces"))
        & (F.col("first") + F.col("repeats") > F.col("base")))
    places = joined.groupBy("length", "writer").agg(
        F.first("base").alias("base"),
        F.sort_array(F.collect_list(F.struct("first", "repeats", "sequence", "offset"))).alias("runs"))
    number = F.col("base") + F.col("number")
    run = F.filter("runs", lambda r: (r.first <= number) & (number < r.first + r.repeats))[0]
    return (pieces.join(places, ["length", "writer"]).withColumn("run", run)
            .select("doc_id", "piece", "start", "length", "ids_crc32", "ids",
                    (F.col("run.sequence") + number - F.col("run.first")).alias("sequence_id"),
                    F.col("run.offset").cast("long").alias("offset")))


def default_vocabulary() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens, one row per piece."""
    packed = pack_documents(read_table(spark, tables, "documents"), default_vocabulary())
    return packed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
                         "ids_crc32", "sequence_id", "offset")
