"""Lead routing: quarantine bad view JSON, keep first visits, split by owner.

A listing view with a non-blank ``workerId`` belongs to an agent (private
lead); one without (absent, null, empty or only white space, tabs included)
is a public lead. Only a phone's first view of a period is passed on; later
ones are repeats. Every input record gets exactly one route:
``dirty``, ``repeat``, ``private`` or ``public``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import localtime as lt
from eventide.functions.jsontext import is_json_object, string_field
from eventide.functions.text import has_non_space
from eventide.operators.state import first_per_group, first_seen_ttl, materialize
from eventide.plans.views import ENVELOPE_TOPIC
from eventide.sources.topics import ARRIVAL_ORDER, read_table

VIEW_TOPIC = "house-view"
POSITION = ("src_partition", "src_offset")


def owner_route(worker_id) -> F.Column:
    return F.when(has_non_space(worker_id), F.lit("private")).otherwise(F.lit("public"))


def parse_views(view_log: DataFrame) -> DataFrame:
    """``phone`` and ``worker_id`` of every ``house-view`` record, once each; no phone means dirty."""
    value = F.col("value")
    clean = is_json_object(value)
    parsed = view_log.where(F.col("topic") == VIEW_TOPIC).select(
        *ARRIVAL_ORDER, F.when(clean, F.get_json_object(value, "$.phone")).alias("phone"),
        F.when(clean, F.get_json_object(value, "$.workerId")).alias("worker_id"))
    return parsed.distinct()


def route_views(views: DataFrame, passed: DataFrame) -> DataFrame:
    """``route`` of every parsed view, given the positions of those that passed."""
    marks = passed.select(*POSITION, F.lit(True).alias("_passed"))
    route = (F.when(F.col("phone").isNull(), F.lit("dirty"))
             .when(F.col("_passed").isNull(), F.lit("repeat"))
             .otherwise(owner_route(F.col("worker_id"))))
    return views.join(marks, list(POSITION), "left").select(
        *POSITION, "phone", route.alias("route"), "worker_id", "src_ts")


def route_first_visits(view_log: DataFrame, ttl_seconds: int = 86400) -> DataFrame:
    """Route every ``house-view`` record; a phone passes at most once per ``ttl_seconds``.

    The TTL runs from the last *passed* view, in processing order; suppressed
    views do not extend it.
    """
    # Stored once: finding first visits reads the views again and again.
    views = materialize(parse_views(view_log))
    passed = first_seen_ttl(views.where("phone IS NOT NULL"), "phone", "src_ts", list(POSITION),
                            ttl_seconds)
    return route_views(views, passed)


def lead_first_visit_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route listing views: dirty, repeat within 24 hours, private or public."""
    routed = route_first_visits(read_table(spark, tables_dir, "view_log"))
    return routed.select(*POSITION, "phone", "route")


def parse_shipped_views(view_log: DataFrame) -> DataFrame:
    """``phone``, ``worker_id`` and local ``day`` of every shipped view record, once each."""
    message = string_field(F.col("value"), "message")
    views = view_log.where(F.col("topic") == ENVELOPE_TOPIC).select(
        *ARRIVAL_ORDER, F.when(is_json_object(message), message).alias("message"))
    return views.select(
        *ARRIVAL_ORDER, F.get_json_object("message", "$.phone").alias("phone"),
        F.get_json_object("message", "$.workerId").alias("worker_id"),
        lt.local_date("src_ts").alias("day")).distinct()


def first_of_day(views: DataFrame) -> DataFrame:
    """The first view of every phone and local day of processing time.

    A partial aggregate, so a hot phone never gathers in one task.
    """
    return first_per_group(views.where("phone IS NOT NULL"), ["phone", "day"], list(ARRIVAL_ORDER),
                           list(POSITION))


def route_shipped_views(views: DataFrame, passed: DataFrame, doc_prefix: str = f"{ENVELOPE_TOPIC}-"
                        ) -> DataFrame:
    """``route`` of every shipped view, given the positions of those that passed.

    Public rows get a document id built from the source position, so re-indexing a replay
    overwrites.
    """
    doc_id = F.when(F.col("route") == "public",
                    F.concat(F.lit(doc_prefix), F.col("src_partition").cast("string"),
                             F.lit("-"), F.col("src_offset").cast("string")))
    routed = route_views(views, passed)
    return routed.select(*POSITION, "phone", lt.local_date("src_ts").alias("day"), "route",
                         doc_id.alias("doc_id"))


def lead_daily_public_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route shipped listing views by first visit of the day and owner; public ones get doc ids."""
    views = parse_shipped_views(read_table(spark, tables_dir, "view_log"))
    return route_shipped_views(views, first_of_day(views))
