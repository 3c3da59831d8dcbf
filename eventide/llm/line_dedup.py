"""Line deduplication that can be extended and taken back document by document.

A `LineIndex` holds three tables: which document holds which line (references),
how many documents hold a line and which of them keeps it (counts), and one
cuckoo filter for each shard of the frequent lines. Documents can be inserted
and deleted; only the counts and filter entries of the touched lines change. To
clean documents, their lines are first tested against the filters, and only
those that pass are joined with the exact counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.cuckoo import CuckooFilter
from eventide.llm.shared import read_table, stored
from eventide.llm.textblocks import WHITE_SPACE

KEYS_PER_FILTER = 50_000
SPREAD = 32


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """128-bit key of a line without outer white space and with A-Z lower-cased; None if short."""
    line = line.strip(WHITE_SPACE).lower()
    if len(line) < min_chars or (not line.isascii() and len(line.decode()) < min_chars):
        return None
    return hashlib.blake2b(line, digest_size=16).digest()


def line_references(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row ``(line_key, doc_id)`` for every long enough line of every document."""
    def references(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                lines = (text.as_py() or "").encode().split(b"\n")
                own = {line_key(line, min_chars) for line in lines} - {None}
                keys += own
                ids += [doc_id] * len(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), pa.array(ids, pa.int64())], ["line_key", "doc_id"])

    found = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    return found.mapInArrow(references, "line_key binary, doc_id long")


def count_references(references: DataFrame) -> DataFrame:
    """Exact table ``(line_key, n_docs, keeper)``; the largest document keeps the line."""
    return references.groupBy("line_key").agg(F.count("*").alias("n_docs"),
                                              F.max("doc_id").alias("keeper"))


def _short_key(key: str = "line_key") -> Column:
    """The first 64 bits of a line's key, as the filters take them."""
    return F.conv(F.substring(F.hex(key), 1, 15), 16, 10).cast("long")


def _changed_filters(filters: DataFrame, changes: DataFrame) -> DataFrame:
    """Filters ``(shard, filter)`` after ``changes`` ``(shard, short_key, added, held)``.

    ``held`` rows are the shard's other frequent lines, needed only when a filter
    has to be rebuilt larger.
    """
    def change(old: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        shard = int((rows if len(rows) else old).shard.iloc[0])
        after = rows[rows.added | rows.held].short_key.to_numpy()
        full = not len(old)
        if not full:
            made = CuckooFilter.from_bytes(old["filter"].iloc[0])
            for key in rows[~rows.added & ~rows.held].short_key:
                made.remove(key)
            full = not all(made.add(key) for key in rows[rows.added].short_key)
        if full:
            made = CuckooFilter.for_keys(after)
        return pd.DataFrame({"shard": [shard], "filter": [made.to_bytes()]})

    return (filters.groupBy("shard").cogroup(changes.groupBy("shard"))
            .applyInPandas(change, "shard long, filter binary"))


@dataclass(frozen=True)
class LineIndex:
    """Lines of a growing corpus, each change giving a new index over stored tables."""

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int
    min_docs: int
    min_chars: int

    @classmethod
    def build(cls, docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> LineIndex:
        references = stored(line_references(docs, min_chars).distinct())
        counts = stored(count_references(references))
        frequent = counts.where(F.col("n_docs") >= min_docs)
        shards = -(-frequent.count() // KEYS_PER_FILTER) or 1
        empty = docs.sparkSession.createDataFrame([], "shard long, filter binary")
        keys = frequent.select(F.pmod(_short_key(), F.lit(shards)).alias("shard"),
                               _short_key().alias("short_key"),
                               F.lit(True).alias("added"), F.lit(False).alias("held"))
        return cls(references, counts, stored(_changed_filters(empty, keys)), shards, min_docs,
                   min_chars)

    def insert(self, docs: DataFrame) -> LineIndex:
        """The index with more documents; lines that it already holds for an id stay single."""
        new = line_references(docs, self.min_chars).distinct().join(
            self.references, ["line_key", "doc_id"], "left_anti")
        new = stored(new)
        return self._changed(self.references.unionByName(new), new)

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """The index as if the documents of ``doc_ids.doc_id`` had never been inserted."""
        gone = stored(self.references.join(doc_ids.select("doc_id").distinct(), "doc_id",
                                           "left_semi").select("line_key", "doc_id"))
        return self._changed(self.references.join(gone, ["line_key", "doc_id"], "left_anti"), gone)

    def _changed(self, references: DataFrame, touched: DataFrame) -> LineIndex:
        references = stored(references)
        keys = touched.select("line_key").distinct()
        fresh = count_references(references.join(keys, "line_key", "left_semi"))
        counts = stored(self.counts.join(keys, "line_key", "left_anti").unionByName(fresh))
        before, after = (table.select("line_key", (F.col("n_docs") >= self.min_docs).alias(name))
                         .where(name) for table, name in ((self.counts, "was"), (counts, "is")))
        both = before.join(after, "line_key", "full").select(
            F.pmod(_short_key(), F.lit(self.shards)).alias("shard"), _short_key().alias("short_key"),
            F.expr("`is` IS NOT NULL AND was IS NULL").alias("added"),
            F.expr("`is` IS NOT NULL AND was IS NOT NULL").alias("held"))
        return replace(self, references=references, counts=counts,
                       filters=stored(_changed_filters(self.filters, both)))

    def repeated_lines(self, references: DataFrame) -> DataFrame:
        """The references whose line is frequent and kept by another document."""
        frequent = self.counts.where(F.col("n_docs") >= self.min_docs)
        return (self._possible(references).join(frequent, "line_key")
                .where("doc_id <> keeper").select("line_key", "doc_id"))

    def _possible(self, references: DataFrame) -> DataFrame:
        """The references that pass their shard's filter.

        A filter travels to its shard's references as a row sorted before them.
        A very common line is spread over several copies of its shard.
        """
        def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            members = None
            for batch in batches:
                raw = batch.column("filter")
                is_filter = np.flatnonzero(raw.is_valid().to_numpy(zero_copy_only=False))
                keys = batch.column("short_key").fill_null(0).to_numpy()
                keep = np.zeros(len(keys), bool)
                for start, end in zip([-1, *is_filter], [*is_filter, len(keys)]):
                    if start >= 0:
                        members = CuckooFilter.from_bytes(raw[int(start)].as_py())
                    if members is not None and end > start + 1:
                        keep[start + 1:end] = members.contains(keys[start + 1:end])
                yield batch.select(["line_key", "doc_id"]).filter(pa.array(keep))

        filters = self.filters.select(
            "shard", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"), "filter",
            F.lit(None).cast("long").alias("short_key"), F.lit(None).cast("binary").alias("line_key"),
            F.lit(None).cast("long").alias("doc_id"))
        lines = references.select(
            F.pmod(_short_key(), F.lit(self.shards)).alias("shard"),
            F.pmod(F.hash("doc_id"), F.lit(SPREAD)).alias("part"),
            F.lit(None).cast("binary").alias("filter"), _short_key().alias("short_key"), "line_key",
            "doc_id")
        # One ordering column: the filter of a (shard, part) sorts before its lines.
        order = F.struct("shard", "part", F.col("filter").isNull())
        return (filters.unionByName(lines).repartition("shard", "part")
                .sortWithinPartitions(order)
                .mapInArrow(test, "line_key binary, doc_id long"))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents everywhere but in the last of them.

    Adds the column ``cleaned`` (``text, n_lines, n_dropped``). Lines end at ``\\n``; a
    null or empty text is one empty line. Rows that share an id count as one
    document; rows without an id keep all their lines and count for none.
    """
    index = LineIndex.build(docs, min_docs, min_chars)
    repeated = index.repeated_lines(index.references)
    dropped = repeated.groupBy("doc_id").agg(F.collect_list("line_key").alias("_dropped"))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def clean(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
        rows = []
        for text, keys in zip(texts, dropped):
            lines = (text or "").split("\n")
            kept = lines
            if keys is not None:
                keys = set(keys)
                kept = [x for x in lines if line_key(x.encode(), min_chars) not in keys]
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    # No bound on the dropped lines is known, so they are never broadcast.
    return (docs.drop("cleaned").join(dropped.hint("merge"), "doc_id", "left")
            .withColumn("cleaned", clean("text", "_dropped"))
            .select(*[docs[c] for c in docs.columns if c != "cleaned"], "cleaned"))


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its lines, how many of them repeat elsewhere, and a digest of the rest."""
    cleaned = drop_repeated_lines(read_table(spark, tables, "documents"))
    return cleaned.select("doc_id", "cleaned.n_lines", "cleaned.n_dropped",
                          F.sha2("cleaned.text", 256).alias("kept_sha256"))
