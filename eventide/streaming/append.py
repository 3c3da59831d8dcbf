"""Jobs that turn each record of a topic into rows of a table, once across restarts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from eventide.plans.clickstream import report_visits, web_hit_quarantine
from eventide.plans.logins import login_quarantine, login_rows, relayed_lines
from eventide.plans.quarantine import MALFORMED
from eventide.sinks.batch_table import BatchTable
from eventide.streaming.batches import job_folder, offsets_after, replay, unseen


class Sink(Protocol):
    """A table that takes a numbered batch once, such as ``BatchTable`` or ``DatabaseTable``."""

    def append(self, rows: DataFrame, version: int) -> bool: ...


@dataclass(frozen=True)
class AppendJob:
    """``rows`` go to the job's table and ``rejected``, if given, to its quarantine."""

    topic_table: str
    rows: Callable[[DataFrame], DataFrame]
    rejected: Callable[[DataFrame], DataFrame] | None = None


APPEND_JOBS = {
    "login_rows": AppendJob("login_log", login_rows, login_quarantine),
    "report_visits": AppendJob("access_log", report_visits, web_hit_quarantine),
    "line_relay": AppendJob("login_log", relayed_lines),
    **{f"malformed_{name}": AppendJob(name, rows) for name, rows in MALFORMED.items()},
}


class Appender:
    """One job with its tables in ``folder``: ``rows`` unless a sink is given, and ``quarantine``."""

    def __init__(self, spark: SparkSession, job: AppendJob, folder: str, sink: Sink | None = None):
        self.job = job
        self.sink = sink or BatchTable(spark, f"{folder}/rows")
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")
        self.progress = BatchTable(spark, f"{folder}/progress")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        before = self.progress.head(before=batch_id)
        offsets = before.info["offsets"] if before else {}
        new = unseen(batch, offsets)
        self.sink.append(self.job.rows(new), batch_id)
        if self.job.rejected:
            self.quarantine.append(self.job.rejected(new), batch_id)
        self.progress.append(None, batch_id, {"offsets": offsets_after(batch, offsets)})


def append_topic(spark: SparkSession, tables_dir: str, name: str, work_dir: str | None = None,
                 sink: Sink | None = None, files_per_batch: int | None = None) -> Appender:
    """Append what the job's topic has beyond the last run with the same ``work_dir``."""
    job = APPEND_JOBS[name]
    folder = job_folder(spark, name, work_dir)
    appender = Appender(spark, job, folder, sink)
    replay(spark, tables_dir, job.topic_table, appender.process, folder, files_per_batch)
    return appender
