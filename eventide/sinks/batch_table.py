"""A Parquet table that grows by one committed part per micro-batch.

``foreachBatch`` may run a batch again after a stop. Here a batch writes its rows into a new
folder and then publishes it in one small commit file named by the batch, so rows appear all at
once or not at all, and a batch that is already committed writes nothing. A commit also keeps a
few values that belong to the rows, such as the offsets read so far.

Small parts are merged eight at a time as batches arrive, so the number of files grows with
the logarithm of the number of batches. Only files that this process wrote are removed, a few
batches after the last commit that names them; what a stopped process leaves behind stays.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

FANOUT = 8
KEPT_COMMITS = 4


@dataclass(frozen=True)
class Commit:
    """A committed batch: the parts of the table after it, each with its merge level."""

    version: int
    parts: list[tuple[str, int]] = field(default_factory=list)
    info: dict = field(default_factory=dict)


class Folder:
    """Names and small texts in a folder of any store that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.jvm = spark.sparkContext._jvm
        self.root = self.jvm.org.apache.hadoop.fs.Path(root)
        self.store = self.root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(self.root, name)

    def names(self) -> list[str]:
        if not self.store.exists(self.root):
            return []
        return [f.getPath().getName() for f in self.store.listStatus(self.root)]

    def text(self, name: str) -> str:
        stream = self.store.open(self._path(name))
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Write ``text`` beside its place, then move it there whole."""
        draft = self._path(f".{name}-{uuid.uuid4().hex}")
        stream = self.store.create(draft, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        if not self.store.rename(draft, self._path(name)):
            raise OSError(f"cannot publish {self._path(name)}")

    def remove(self, name: str) -> None:
        self.store.delete(self._path(name), True)


class BatchTable:
    """The table in the folder ``root``; ``merge`` reduces the rows of merged parts."""

    def __init__(self, spark: SparkSession, root: str,
                 merge: Callable[[DataFrame, dict], DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.merge = merge or (lambda rows, info: rows)
        self.log = Folder(spark, f"{self.root}/_commits")
        self.data = Folder(spark, self.root)
        self._made: dict[str, set[str]] = {}  # commit file written here -> parts it names
        self._parts: set[str] = set()         # parts written here

    def head(self, before: int | None = None) -> Commit | None:
        """The last commit, or the last one ahead of the batch ``before``."""
        names = [n for n in self.log.names() if n.endswith(".json") and not n.startswith(".")
                 and (before is None or int(n[:-5]) < before)]
        if not names:
            return None
        found = json.loads(self.log.text(max(names)))
        return Commit(int(max(names)[:-5]), [tuple(p) for p in found["parts"]], found["info"])

    def read(self, before: int | None = None) -> DataFrame | None:
        """All rows, or those ahead of the batch ``before``; None while nothing was written."""
        head = self.head(before)
        return self._rows(head.parts) if head and head.parts else None

    def _rows(self, parts: list[tuple[str, int]]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/{name}" for name, _ in parts])

    def _write(self, rows: DataFrame) -> str:
        name = f"part-{uuid.uuid4().hex}"
        self._parts.add(name)
        rows.write.parquet(f"{self.root}/{name}")
        return name

    def append(self, rows: DataFrame | None, version: int, info: dict | None = None,
               replace: bool = False) -> bool:
        """Commit ``rows`` as batch ``version``; False, with nothing written, if it already was.

        With ``replace`` they become the whole table.
        """
        head = self.head()
        if head and version <= head.version:
            return False
        info = info or {}
        parts = list(head.parts) if head and not replace else []
        while len(parts) >= FANOUT and len({level for _, level in parts[-FANOUT:]}) == 1:
            level = parts[-1][1]
            merged = self.merge(self._rows(parts[-FANOUT:]), info).hint("rebalance")
            parts[-FANOUT:] = [(self._write(merged), level + 1)]
        if rows is not None:
            parts.append((self._write(rows), 0))
        name = f"{version:020d}.json"
        self.log.publish(name, json.dumps({"parts": parts, "info": info}))
        self._made[name] = {part for part, _ in parts}
        self._clean()
        return True

    def _clean(self) -> None:
        for name in sorted(self._made)[:-KEPT_COMMITS]:
            self.log.remove(name)
            del self._made[name]
        for part in self._parts - set().union(*self._made.values()):
            self.data.remove(part)
            self._parts.discard(part)
