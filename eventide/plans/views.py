"""Listing-view jobs: price totals over time windows and count windows per phone.

Views arrive on two topics: ``house-view`` carries the view JSON itself and
``house-view-beat`` carries a log shipper's envelope whose ``message`` string
holds the view JSON. :func:`parse_views` unwraps both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import localtime as lt
from eventide.functions.jsontext import is_json_object, string_field
from eventide.functions.text import integer_or_null, jvm_trim
from eventide.operators.rows import keep_rows
from eventide.operators.sequence import time_bucket
from eventide.operators.windows import (count_window_sums, early_results, max_window_sum,
                                        running_totals)
from eventide.sources.topics import ARRIVAL_ORDER, once_per_record, read_table

ENVELOPE_TOPIC = "house-view-beat"
VIEW_FIELDS = ("phone", "workerId", "actionType", "areaCode", "cityName", "comName",
               "dynamicType", "fhId", "placeCode", "price", "rentSellType", "rooms", "rtime",
               "terminal", "viewTime")
VIEW_SCHEMA = ", ".join(f"`{name}` STRING" for name in VIEW_FIELDS)


def view_json(topic: Column, value: Column) -> Column:
    """The view JSON text of a record: the value, or its envelope's message."""
    return F.when(topic == ENVELOPE_TOPIC, string_field(value, "message")).otherwise(value)


def parse_views(view_log: DataFrame) -> DataFrame:
    """Views of both topics, one row per delivered record, fields as text.

    Records whose view is not a single JSON object drop. Adds ``price_value``
    (decimal(18,2) or null) and ``action`` (integer or null).
    """
    text = view_json(F.col("topic"), F.col("value"))
    texts = view_log.select("topic", "src_partition", "src_offset", "src_ts", text.alias("_view"))
    views = (keep_rows(texts, is_json_object(F.col("_view")))
             .select("topic", "src_partition", "src_offset", "src_ts",
                     F.from_json("_view", VIEW_SCHEMA).alias("v"))
             .select("topic", "src_partition", "src_offset", "src_ts", "v.*"))
    views = once_per_record(views)
    return (views
            .withColumn("price_value", jvm_trim("price").try_cast("decimal(18,2)"))
            .withColumn("action", integer_or_null("actionType")))


def city_views(view_log: DataFrame) -> DataFrame:
    views = keep_rows(parse_views(view_log), F.col("cityName").isNotNull())
    return views.withColumn("city_name", F.col("cityName"))


def daily_window_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views and total price per city code and local day of processing time."""
    views = city_views(read_table(spark, tables_dir, "view_log"))
    return (views.withColumn("day", lt.local_date("src_ts"))
            .groupBy("city_name", "day")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.sum("price_value").alias("total_price")))


def daily_window_sum_early(spark: SparkSession, tables_dir: str, tick_seconds: int = 5
                           ) -> DataFrame:
    """Each open day's running views and price total per city code, every 5 s of arrival time."""
    views = city_views(read_table(spark, tables_dir, "view_log")).withColumn(
        "day", lt.local_date("src_ts"))
    early = early_results(views, ["city_name", "day"], "src_ts", tick_seconds,
                          {"views": F.lit(1).cast("bigint"), "total_price": F.col("price_value")})
    return early.withColumn("total_price", F.col("total_price").cast("decimal(28,2)"))


def sliding_window_sum(spark: SparkSession, tables_dir: str, size: str = "1 hour",
                       slide: str = "10 minutes") -> DataFrame:
    """Views and price totals per city code over sliding event-time windows."""
    views = keep_rows(city_views(read_table(spark, tables_dir, "view_log"))
                      .withColumn("event_ts", lt.parse_local(F.col("viewTime"))),
                      F.col("event_ts").isNotNull())
    return (views.groupBy("city_name", F.window("event_ts", size, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("views"), F.sum("price_value").alias("total_price"))
            .select("city_name", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "views", "total_price"))


# ---------------------------------------------------------------------------
# Count windows per phone, in arrival order
# ---------------------------------------------------------------------------

def phone_views(view_log: DataFrame) -> DataFrame:
    """Views with a phone and an integer action type."""
    views = keep_rows(parse_views(view_log),
                      F.col("phone").isNotNull() & F.col("action").isNotNull())
    return views.select("phone", *ARRIVAL_ORDER, "action")


def _arrival_bucket() -> Column:
    return time_bucket("src_ts", 3600)


def sliding_count_window(spark: SparkSession, tables_dir: str, size: int = 5,
                         slide: int = 2) -> DataFrame:
    """Per phone, on every second view, the action-type sum of its last five views."""
    views = phone_views(read_table(spark, tables_dir, "view_log"))
    return count_window_sums(views, ["phone"], ARRIVAL_ORDER, "action", _arrival_bucket(),
                             size, slide, partial=True)


def tumbling_count_window(spark: SparkSession, tables_dir: str, size: int = 2) -> DataFrame:
    """Per phone, action-type sums over disjoint pairs of consecutive views."""
    views = phone_views(read_table(spark, tables_dir, "view_log"))
    return count_window_sums(views, ["phone"], ARRIVAL_ORDER, "action", _arrival_bucket(),
                             size, size, partial=False)


def max_window_sum_per_phone(spark: SparkSession, tables_dir: str, size: int = 3) -> DataFrame:
    """Per phone, the largest action-type sum of three consecutive views."""
    views = phone_views(read_table(spark, tables_dir, "view_log"))
    return max_window_sum(views, ["phone"], ARRIVAL_ORDER, "action", _arrival_bucket(), size)


def running_count_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per phone, running count and running action-type sum after each view."""
    views = phone_views(read_table(spark, tables_dir, "view_log"))
    totals = running_totals(views, ["phone"], ARRIVAL_ORDER, "action", _arrival_bucket())
    return totals.select("src_partition", "src_offset", "phone",
                         F.col("row_no").alias("running_count"), "running_sum")


def pair_mean_reset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per phone, the integer mean (toward zero) of each disjoint pair of action types."""
    views = phone_views(read_table(spark, tables_dir, "view_log"))
    pairs = count_window_sums(views, ["phone"], ARRIVAL_ORDER, "action", _arrival_bucket(),
                              2, 2, partial=False)
    return pairs.select("phone", "row_no", F.expr("window_sum div 2").alias("mean"))
