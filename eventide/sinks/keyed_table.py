"""A keyed Parquet table updated in batches: upserts, deletes and expiry without MERGE.

A batch adds one small part with the newest row of each key it changes, through
:class:`~eventide.sinks.batch_table.BatchTable`; nothing stored is rewritten for it. Readers
take the newest row per key over all parts, and merging parts drops what is superseded, so
writing a key costs a few rewrites in all, however many batches there are.

Deletes are kept as tombstones carrying their sequence number, so a stale or
replayed change (lower sequence) can never revive a deleted key. Replaying a
version that is already committed changes nothing, which makes the table safe
as the target of ``foreachBatch`` with the batch id as version.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sinks.batch_table import BatchTable

DELETED = "_deleted"
BUCKET = "_bucket"
BATCH = "_batch"


class KeyedTable:
    """A table of rows keyed by ``key`` columns, ordered by a sequence column ``seq``.

    Rows whose column ``expires`` is at or before the latest clock given to :meth:`apply` are
    gone. Rows lie sorted by one of ``buckets`` hash values of their key, so that reading a few
    keys skips most of a large table.
    """

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], seq: str,
                 buckets: int = 64, expires: str | None = None):
        self.root = root.rstrip("/")
        self.key = list(key)
        self.seq = seq
        self.buckets = buckets
        self.expires = expires
        self.table = BatchTable(spark, self.root, self._merged)

    def last_version(self) -> int | None:
        head = self.table.head()
        return head.version if head else None

    # -- reading -----------------------------------------------------------
    def _live(self, rows: DataFrame, info: dict) -> DataFrame:
        if not self.expires or not info.get("clock"):
            return rows
        clock = F.timestamp_micros(F.lit(info["clock"]))
        return rows.where(F.col(self.expires).isNull() | (F.col(self.expires) > clock))

    def _newest(self, rows: DataFrame) -> DataFrame:
        rest = F.struct(*[c for c in rows.columns if c not in self.key])
        newest = F.max_by(rest, F.struct(self.seq, BATCH)).alias("_newest")
        return rows.groupBy(*self.key).agg(newest).select(*self.key, "_newest.*")

    def _merged(self, rows: DataFrame, info: dict) -> DataFrame:
        return self._live(self._newest(rows), info).repartitionByRange(BUCKET).sortWithinPartitions(
            BUCKET)

    def read_all(self, before: int | None = None, keys: DataFrame | None = None) -> DataFrame | None:
        """Every key's newest row, tombstones included; None while empty.

        With ``before``, the table as it was ahead of that version; with ``keys``, only the rows
        of these keys.
        """
        rows = self.table.read(before)
        if rows is None:
            return None
        if keys is not None:
            wanted = keys.select(*self.key).distinct()
            touched = [r[0] for r in wanted.select(self._bucket_of()).distinct().collect()]
            if len(touched) < self.buckets:
                rows = rows.where(F.col(BUCKET).isin(touched))
            rows = rows.join(wanted, self.key, "left_semi")
        found = self._live(self._newest(rows), self.table.head(before).info)
        return found.drop(BUCKET, BATCH)

    def read(self, before: int | None = None, keys: DataFrame | None = None) -> DataFrame | None:
        """Current rows (tombstones removed), without the bookkeeping columns."""
        rows = self.read_all(before, keys)
        if rows is None:
            return None
        return rows.where(~F.col(DELETED)).drop(DELETED)

    # -- writing -----------------------------------------------------------
    def _bucket_of(self) -> F.Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.key]), F.lit(self.buckets)).cast("int")

    def apply(self, changes: DataFrame, version: int, deleted: F.Column | None = None,
              clock: datetime | None = None) -> bool:
        """Merge a batch of changes as ``version``; returns False for a replayed version.

        ``changes`` holds the key, ``seq`` and the value columns; ``deleted``
        marks delete rows (default: a ``_deleted`` column if present, else
        none). Within the batch and against the stored rows, the highest
        ``seq`` per key wins, and of equal ones the later batch. ``clock`` is the
        time by which rows expire; it never goes back.
        """
        head = self.table.head()
        if head and version <= head.version:
            return False
        if deleted is None:
            deleted = F.col(DELETED) if DELETED in changes.columns else F.lit(False)
        rows = changes.withColumns({DELETED: F.coalesce(deleted, F.lit(False)),
                                    BUCKET: self._bucket_of(), BATCH: F.lit(version).cast("long")})
        clocks = [head.info.get("clock") if head else None, clock and int(clock.timestamp() * 1_000_000)]
        info = {"clock": max((c for c in clocks if c), default=None)}
        return self.table.append(self._newest(rows), version, info)
