"""Indexing documents in bulk, with another try for those that the index rejects."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.state import materialize
from eventide.sinks.batch_table import BatchTable

# Takes the (id, document) pairs of one request and returns the ids that were rejected.
Send = Callable[[list[tuple[str, str]]], list[str]]
QUEUE = "doc_id string, document string, tries int, due bigint"


class DocumentIndex:
    """Sends documents through ``send``, which runs in the executors, ``per_request`` at a time.

    Rejected documents wait in the table ``waiting`` for 1, 2, 4, ... batches. After ``most_tries``
    they go to ``refused``. A batch that runs again sends its documents again; under the same ids
    they replace each other.
    """

    def __init__(self, spark: SparkSession, folder: str, send: Send, per_request: int = 500,
                 most_tries: int = 8):
        self.spark = spark
        self.send, self.per_request, self.most_tries = send, per_request, most_tries
        self.waiting = BatchTable(spark, f"{folder}/waiting")
        self.refused = BatchTable(spark, f"{folder}/refused")

    def _rejected(self, queue: DataFrame) -> DataFrame:
        send, size = self.send, self.per_request

        def requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first in range(0, len(batch), size):
                    request = batch.slice(first, size)
                    ids = request.column("doc_id")
                    rejected = set(send(list(zip(ids.to_pylist(), request.column("document").to_pylist()))))
                    yield request.filter(pa.array([i in rejected for i in ids.to_pylist()], pa.bool_()))

        return queue.mapInArrow(requests, QUEUE)

    def append(self, rows: DataFrame, version: int) -> bool:
        """Index ``rows`` ``(doc_id, document)`` and what is due again, as batch ``version``."""
        head = self.waiting.head()
        if head and version <= head.version:
            return False
        queue = rows.select("doc_id", "document", F.lit(0).alias("tries"), F.lit(version).cast("long").alias("due"))
        later = self.waiting.read(before=version)
        if later is not None:
            queue = queue.unionByName(later.where(F.col("due") <= version))
            later = later.where(F.col("due") > version)
        # Stored, so that no document is sent again to find out where it goes.
        rejected = materialize(self._rejected(queue).withColumn("tries", F.col("tries") + 1))
        self.refused.append(rejected.where(F.col("tries") >= self.most_tries), version)
        wait = F.pow(F.lit(2), F.col("tries") - 1).cast("long")
        again = rejected.where(F.col("tries") < self.most_tries).withColumn("due", F.lit(version) + wait)
        return self.waiting.append(again if later is None else later.unionByName(again), version, replace=True)
