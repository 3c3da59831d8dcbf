"""What the ordered streaming jobs share: each record once, and replays of stored topics.

A job is a function of a micro-batch and its number. It reads its state as it was ahead of the
batch and writes every table through :class:`~eventide.sinks.batch_table.BatchTable`, so a batch
that runs again after a stop finds the same state and changes nothing twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.session import checkpoint_dir
from eventide.sources.topics import read_dump_stream

Process = Callable[[DataFrame, int], None]


def _place() -> F.Column:
    return F.concat_ws("/", "topic", "src_partition")


def unseen(batch: DataFrame, offsets: dict[str, int]) -> DataFrame:
    """Records beyond the last offset read of their partition.

    A record that was delivered twice may lie in two batches; its copy is dropped here.
    """
    if not offsets:
        return batch
    known = F.create_map(*[F.lit(x) for pair in offsets.items() for x in pair])
    last = F.try_element_at(known, _place())
    return batch.where(last.isNull() | (F.col("src_offset") > last))


def offsets_after(batch: DataFrame, offsets: dict[str, int]) -> dict[str, int]:
    """The last offset read of every partition, this batch included."""
    found = batch.groupBy(_place().alias("place")).agg(F.max("src_offset").alias("last")).collect()
    return offsets | {r.place: max(r.last, offsets.get(r.place, r.last)) for r in found}


def start(records: DataFrame, process: Process, checkpoint: str, available_now: bool = False,
          every: str = "5 seconds") -> StreamingQuery:
    """Run ``process`` on every micro-batch of ``records`` that has rows."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            process(batch, batch_id)

    trigger = {"availableNow": True} if available_now else {"processingTime": every}
    return (records.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def job_folder(spark: SparkSession, name: str, work_dir: str | None) -> str:
    """``work_dir``, or a fresh folder for one run in the session's shared folder."""
    if work_dir:
        return work_dir.rstrip("/")
    base = checkpoint_dir(spark)
    if not base:
        raise ValueError("set spark.checkpoint.dir to a shared folder, or pass work_dir")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def replay(spark: SparkSession, tables_dir: str, table: str, process: Process, folder: str,
           files_per_batch: int | None = None) -> None:
    """Stream what the stored topic ``table`` has beyond the last run's end through ``process``.

    All new files make one batch, which keeps their records in order whatever file holds them;
    only a topic stored file by file in order may be cut by ``files_per_batch``.
    """
    stream = read_dump_stream(spark, tables_dir, table, files_per_batch)
    start(stream, process, f"{folder}/_checkpoint", available_now=True).awaitTermination()
