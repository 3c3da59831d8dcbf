"""Live daily activity counters of on-duty workers, fed by the change log.

A batch's deltas of one counter are first reduced to two numbers, so a counter is read and
written once per batch and its floor at zero still acts on every single delta.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import localtime as lt
from eventide.operators.state import after_run, materialize
from eventide.plans.counters import COUNTER, activity_runs
from eventide.sinks.batch_table import BatchTable
from eventide.sinks.keyed_table import KeyedTable
from eventide.sources.topics import read_table
from eventide.streaming.batches import job_folder, offsets_after, replay, unseen

COUNTS = "counter string, worker_key string, day date, value bigint"


class ActivityCounters:
    """State and results of the job in ``folder``.

    ``daily`` keeps each day's last values. ``live``, which a dashboard reads, has the same
    counters until their local midnight. ``roster`` is called for every batch.
    """

    def __init__(self, spark: SparkSession, folder: str, roster: Callable[[], DataFrame]):
        self.spark = spark
        self.roster = roster
        self.daily = KeyedTable(spark, f"{folder}/daily", COUNTER, "batch")
        self.live = KeyedTable(spark, f"{folder}/live", COUNTER, "batch", expires="until")
        self.progress = BatchTable(spark, f"{folder}/progress")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        before = self.progress.head(before=batch_id)
        offsets = before.info["offsets"] if before else {}
        runs = materialize(activity_runs(unseen(batch, offsets), self.roster()))
        stored = self.daily.read(before=batch_id, keys=runs)
        if stored is None:
            stored = self.spark.createDataFrame([], COUNTS)
        value = after_run(F.coalesce("value", F.lit(0))).cast("bigint")
        counts = materialize(runs.join(stored.select(*COUNTER, "value"), list(COUNTER), "left").select(
            *COUNTER, value.alias("value"), F.lit(batch_id).alias("batch")))
        gone = F.col("value") == 0
        self.daily.apply(counts, batch_id, gone)
        self.live.apply(counts.withColumn("until", lt.local_day_start(F.date_add("day", 1))), batch_id,
                        gone, clock=batch.agg(F.max("src_ts")).first()[0])
        self.progress.append(None, batch_id, {"offsets": offsets_after(batch, offsets)})

    def result(self) -> DataFrame:
        """Each counter's value at the end of its day, or so far."""
        found = self.daily.read()
        return self.spark.createDataFrame([], COUNTS) if found is None else found.select(
            *COUNTER, "value")


def activity_counters_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Daily activity counters of on-duty workers, kept current as changes arrive.

    A run with the same ``work_dir`` goes on where the last one ended.
    """
    folder = job_folder(spark, "activity_counters_stream", work_dir)
    job = ActivityCounters(spark, folder,
                           lambda: read_table(spark, tables_dir, "duty_roster", spread=False))
    replay(spark, tables_dir, "binlog", job.process, folder, files_per_batch)
    return job.result()
