"""How late the records of every topic arrive after their events."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import localtime as lt
from eventide.functions.jsontext import is_json_object
from eventide.functions.text import integer_or_null, jvm_trim
from eventide.operators.quantiles import exact_quantiles
from eventide.plans.clickstream import time_text
from eventide.plans.logins import parse_logins
from eventide.plans.views import view_json
from eventide.sources.topics import once_per_record, read_table

RECORD = ("topic", "src_partition", "src_offset", "src_ts")


def _hit_time(records: DataFrame) -> DataFrame:
    return records.select(*RECORD, lt.parse_local_any(time_text(F.col("value"))).alias("event_ts"))


def _json_time(records: DataFrame, text: Column, field: str, read) -> DataFrame:
    """Event time from one field of the records that are a JSON object."""
    values = records.select(*RECORD, text.alias("_text"))
    found = F.from_json("_text", f"`{field}` STRING")[field]
    return values.select(*RECORD, F.when(is_json_object("_text"), read(found)).alias("event_ts"))


def _login_time(records: DataFrame) -> DataFrame:
    return parse_logins(records).select(
        *RECORD, F.when(F.col("problem").isNull(), F.col("ts")).alias("event_ts"))


# How each topic table dates its events; the time is null where a record tells none.
EVENT_TIMES = {
    "access_log": _hit_time,
    "track_log": _hit_time,
    "binlog": lambda records: _json_time(
        records, F.col("value"), "es", lambda es: lt.epoch_millis(integer_or_null(jvm_trim(es)))),
    "view_log": lambda records: _json_time(
        records, view_json(F.col("topic"), F.col("value")), "viewTime", lt.parse_local),
    "login_log": _login_time,
}


def daily_delays(dated: DataFrame) -> DataFrame:
    """Records, dated records and median, 99th percentile and largest delay per topic and day.

    ``dated`` has the record columns and ``event_ts``. Days are local days of arrival; delays are
    whole milliseconds, rounded down, and negative for a record that came before its event.
    """
    delay = F.unix_millis("src_ts") - F.unix_millis("event_ts")
    counts = (once_per_record(dated)
              .groupBy("topic", lt.local_date("src_ts").alias("day"), delay.alias("delay_ms"))
              .agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("topic", "day").agg(
        F.sum("n").alias("records"),
        F.sum(F.when(F.col("delay_ms").isNotNull(), F.col("n")).otherwise(0)).alias("dated"),
        F.max("delay_ms").alias("max_ms"))
    quantiles = exact_quantiles(counts, ["topic", "day"], "delay_ms", "n",
                                {"median_ms": 50, "p99_ms": 99})
    return totals.join(quantiles, ["topic", "day"], "left").select(
        "topic", "day", "records", "dated", "median_ms", "p99_ms", "max_ms")


def topic_delay_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival delay of every topic per day, to choose watermark delays and notice stalled sources."""
    return daily_delays(reduce(DataFrame.unionByName, [
        dated(read_table(spark, tables_dir, name)) for name, dated in EVENT_TIMES.items()]))
