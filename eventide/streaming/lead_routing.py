"""Live routing of listing views: each phone's first view per 24 hours becomes a lead.

A phone's last passed view is kept by its arrival time and leaves the state once a later record
shows that its 24 hours are over, however long the job stood still. Dirty values go unchanged
to a side table, and passed views to one topic for private and one for public leads.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import localtime as lt
from eventide.functions.jsontext import string_field
from eventide.operators.state import first_seen_ttl, materialize
from eventide.plans.leads import (POSITION, VIEW_TOPIC, first_of_day, parse_shipped_views, parse_views,
                                  route_shipped_views, route_views)
from eventide.plans.views import ENVELOPE_TOPIC
from eventide.sinks.batch_table import BatchTable
from eventide.sinks.documents import DocumentIndex
from eventide.sinks.keyed_table import KeyedTable
from eventide.streaming.batches import job_folder, offsets_after, replay, unseen

ROUTE = "src_partition int, src_offset bigint, phone string, route string"


class LeadRouting:
    """State and results of the job in ``folder``.

    Tables: ``routes``, ``passes`` (per phone), ``dirty``, and the topics ``leads-private`` and
    ``leads-public`` with one JSON ``value`` per lead. ``publish`` is also called with each
    batch's leads and their topic, for a message broker; after a stop it may see a batch again.
    """

    def __init__(self, spark: SparkSession, folder: str, ttl_seconds: int = 86400,
                 publish: Callable[[DataFrame, str], None] | None = None):
        self.spark = spark
        self.ttl_seconds = ttl_seconds
        self.publish = publish
        self.routes = BatchTable(spark, f"{folder}/routes")
        self.passes = KeyedTable(spark, f"{folder}/passes", ["phone"], "src_ts", expires="until")
        self.dirty = BatchTable(spark, f"{folder}/dirty")
        self.topics = {route: BatchTable(spark, f"{folder}/leads-{route}")
                       for route in ("private", "public")}

    def process(self, batch: DataFrame, batch_id: int) -> None:
        before = self.routes.head(before=batch_id)
        offsets = before.info["offsets"] if before else {}
        new = unseen(batch.where(F.col("topic") == VIEW_TOPIC), offsets)
        views = materialize(parse_views(new))
        callers = views.where("phone IS NOT NULL")
        last = self.passes.read(before=batch_id, keys=callers)
        passed = materialize(first_seen_ttl(callers, "phone", "src_ts", list(POSITION),
                                            self.ttl_seconds, last))
        routed = materialize(route_views(views, passed))

        until = F.col("src_ts") + F.expr(f"INTERVAL {self.ttl_seconds} SECONDS")
        self.passes.apply(passed.select("phone", "src_ts", until.alias("until")), batch_id,
                          clock=views.agg(F.max("src_ts")).first()[0])
        values = new.select(*POSITION, "value").join(
            routed.where("route <> 'repeat'").select(*POSITION, "route"), list(POSITION)).distinct()
        self.dirty.append(values.where("route = 'dirty'").drop("route"), batch_id)
        for route, topic in self.topics.items():
            leads = values.where(F.col("route") == route).drop("route")
            topic.append(leads, batch_id)
            if self.publish:
                self.publish(leads.select("value"), f"leads-{route}")
        self.routes.append(routed.select(*POSITION, "phone", "route"), batch_id,
                           {"offsets": offsets_after(batch, offsets)})

    def result(self) -> DataFrame:
        """The route of every record so far."""
        found = self.routes.read()
        return self.spark.createDataFrame([], ROUTE) if found is None else found


def lead_first_visit_routing_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                                    files_per_batch: int | None = None) -> DataFrame:
    """Listing views routed as they arrive: dirty, repeat within 24 hours, private or public.

    A run with the same ``work_dir`` goes on where the last one ended.
    """
    folder = job_folder(spark, "lead_first_visit_routing_stream", work_dir)
    job = LeadRouting(spark, folder)
    replay(spark, tables_dir, "view_log", job.process, folder, files_per_batch)
    return job.result()


class DailyLeads:
    """Indexes each phone's first shipped view of a local day, if it is public, as a document.

    ``seen`` keeps a phone until the day is over; ``routes`` has the route of every record.
    """

    def __init__(self, spark: SparkSession, folder: str, index: DocumentIndex):
        self.index = index
        self.seen = KeyedTable(spark, f"{folder}/seen", ["phone", "day"], "batch", expires="until")
        self.routes = BatchTable(spark, f"{folder}/routes")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        before = self.routes.head(before=batch_id)
        offsets = before.info["offsets"] if before else {}
        new = unseen(batch.where(F.col("topic") == ENVELOPE_TOPIC), offsets)
        views = materialize(parse_shipped_views(new))
        passed = first_of_day(views)
        seen = self.seen.read(before=batch_id, keys=passed)
        if seen is not None:
            passed = passed.join(seen, ["phone", "day"], "left_anti")
        passed = materialize(passed)
        routed = materialize(route_shipped_views(views, passed))
        self.seen.apply(passed.select("phone", "day", lt.local_day_start(F.date_add("day", 1)).alias("until"),
                                      F.lit(batch_id).alias("batch")), batch_id,
                        clock=views.agg(F.max("src_ts")).first()[0])
        messages = new.select(*POSITION, string_field(F.col("value"), "message").alias("document"))
        self.index.append(messages.join(routed.where("route = 'public'"), list(POSITION)).select(
            "doc_id", "document").distinct(), batch_id)
        self.routes.append(routed, batch_id, {"offsets": offsets_after(batch, offsets)})
