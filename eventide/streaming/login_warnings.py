"""Live warnings for repeated login failures, in event time across micro-batches.

The watermark moves with every record in arrival order, as in the batch job. Once it has passed
a record, no earlier one can follow, so a run of failures is final when its last record is
behind the watermark. Only records that can still be part of a run are kept between batches:
those of the last few seconds before the watermark and those it has not reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.patterns import consecutive_matches
from eventide.operators.sequence import arrival_watermark
from eventide.plans.logins import EVENT_ORDER, FAIL_MESSAGE, good_logins, login_quarantine
from eventide.sinks.batch_table import BatchTable
from eventide.sources.topics import ARRIVAL_ORDER
from eventide.streaming.batches import job_folder, offsets_after, replay, unseen

WARNING = "user_id bigint, first_offset bigint, first_ts timestamp, last_ts timestamp, message string"


class LoginWarnings:
    """State and results of the job in ``folder``: tables ``warnings``, ``recent``, ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str, times: int = 3, within_seconds: float = 10,
                 delay_seconds: float = 2):
        self.spark = spark
        self.times, self.within_seconds = times, within_seconds
        self.delay = int(delay_seconds * 1_000_000)
        self.warnings = BatchTable(spark, f"{folder}/warnings")
        self.recent = BatchTable(spark, f"{folder}/recent")
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")

    def _runs(self, rows: DataFrame) -> DataFrame:
        found = consecutive_matches(rows, ["user_id"], "ts", EVENT_ORDER, F.col("state") == "fail",
                                    self.times, self.within_seconds, carry=["src_offset"])
        return found.select("user_id", F.col("first_src_offset").alias("first_offset"), "first_ts",
                            "last_ts", F.lit(FAIL_MESSAGE).alias("message"))

    def _behind(self, ts: str, latest: int | None, seconds: float = 0) -> Column:
        """Whether an event time is at least ``seconds`` behind the watermark after ``latest``."""
        if latest is None:
            return F.lit(False)
        return F.unix_micros(ts) <= latest - self.delay - int(seconds * 1_000_000)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        before = self.recent.head(before=batch_id)
        info = before.info if before else {"offsets": {}, "latest": None}
        new = unseen(batch, info["offsets"])
        logins = good_logins(new).select("user_id", "state", "ts", *ARRIVAL_ORDER).persist()
        top = logins.agg(F.max(F.unix_micros("ts"))).first()[0]
        latest = max((t for t in (info["latest"], top) if t is not None), default=None)

        marked = arrival_watermark(logins, "ts", ARRIVAL_ORDER, "src_ts", self.delay / 1_000_000)
        late = F.coalesce(F.col("ts") <= F.col("watermark"), F.lit(False)) | self._behind(
            "ts", info["latest"])
        rows = marked.where(~late).select("user_id", "state", *EVENT_ORDER)
        kept = self.recent.read(before=batch_id)
        if kept is not None:
            rows = rows.unionByName(kept)
        rows = rows.persist()
        final = self._behind("last_ts", latest) & ~self._behind("last_ts", info["latest"])
        self.warnings.append(self._runs(rows).where(final), batch_id)
        self.quarantine.append(login_quarantine(new), batch_id)
        self.recent.append(rows.where(~self._behind("ts", latest, self.within_seconds)), batch_id,
                           {"offsets": offsets_after(batch, info["offsets"]), "latest": latest},
                           replace=True)
        rows.unpersist()
        logins.unpersist()

    def result(self) -> DataFrame:
        """All warnings, those still waiting for the watermark included."""
        found, head = self.warnings.read(), self.recent.head()
        if found is None:
            return self.spark.createDataFrame([], WARNING)
        waiting = self._runs(self.recent.read()).where(~self._behind("last_ts", head.info["latest"]))
        return found.unionByName(waiting)


def login_fail_warnings_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                               files_per_batch: int | None = None) -> DataFrame:
    """Warnings for three failures in a row within ten seconds, kept current as records arrive.

    A run with the same ``work_dir`` goes on where the last one ended.
    """
    folder = job_folder(spark, "login_fail_warnings_stream", work_dir)
    job = LoginWarnings(spark, folder)
    replay(spark, tables_dir, "login_log", job.process, folder, files_per_batch)
    return job.result()
