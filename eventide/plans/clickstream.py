"""Clickstream jobs: report visits, page views (PV) and unique visitors (UV).

Two raw logs feed these jobs:

* ``access_log`` - mixed web hits (20 fields split by U+0001) and app hits
  (fields split by ``||``);
* ``track_log`` - report-page beacons ``time␁ip␁/collect.gif?...&wid=W&mac=M&loc=URL``.

Every job parses with built-in column expressions (one pass, whole-stage
code generation), drops delivered copies after projecting down to the parsed
columns, and aggregates with partial (map-side) aggregation. Exact distinct
counts are planned by Spark as a two-level aggregate on ``(group, visitor)``,
so a hot report is spread over its visitors instead of landing in one task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import localtime as lt
from eventide.functions.reports import is_report_url, report_id, report_type
from eventide.functions.text import (DOUBLE_PIPE, SOH, between_markers,
                                     split_fields)
from eventide.operators.rows import keep_rows
from eventide.sources.topics import POSITION_KEY, once_per_record, read_table

GROUP = ("report_type", "day", "report_id")


# ---------------------------------------------------------------------------
# Web hits -> report visits
# ---------------------------------------------------------------------------

def parse_web_hits(access_log: DataFrame) -> DataFrame:
    """Split every access record into web-hit fields and flag what is wrong with it.

    ``problem`` is null for a usable web hit, ``not_web_hit`` when the value
    does not have exactly 20 fields and ``bad_time`` when field 0 is not a
    local ``yyyy-MM-dd HH:mm:ss`` time.
    """
    fields = split_fields("value", SOH)
    ts = lt.parse_local(F.get(F.col("_f"), 0))
    return (access_log
            .select("topic", "src_partition", "src_offset", "src_ts", "value",
                    fields.alias("_f"))
            .withColumn("ts", ts)
            .withColumn("problem",
                        F.when(F.coalesce(F.size("_f"), F.lit(0)) != 20, F.lit("not_web_hit"))
                        .when(F.col("ts").isNull(), F.lit("bad_time"))))


def web_hit_quarantine(access_log: DataFrame) -> DataFrame:
    """Records that are not web hits or whose time fails to parse, unchanged, with the reason."""
    return once_per_record(keep_rows(parse_web_hits(access_log), F.col("problem").isNotNull())
                           .select("topic", "src_partition", "src_offset", "src_ts",
                                   "value", "problem"))


def report_visits(access_log: DataFrame, decode_before_classify: bool = False) -> DataFrame:
    """Web hits on report detail pages, one row per delivered record.

    The filter reads the percent-decoded URL, the classifier the URL as
    received, so a fully encoded URL passes the filter and is then dropped
    unless ``decode_before_classify`` is set.
    """
    hits = parse_web_hits(access_log).select(
        "topic", "src_partition", "src_offset", "problem", "ts",
        F.get(F.col("_f"), 3).alias("visitor"), F.get(F.col("_f"), 10).alias("url"))
    decoded = F.try_url_decode(F.col("url"))
    classified = F.when(F.lit(decode_before_classify), decoded).otherwise(F.col("url"))
    typed = hits.select("topic", "src_partition", "src_offset", "visitor", "url", "ts",
                        "problem", is_report_url(decoded).alias("_report_page"),
                        report_id(classified).alias("report_id"),
                        report_type(classified).alias("report_type"))
    visits = keep_rows(typed, F.col("problem").isNull() & F.col("_report_page")
                       & F.col("report_type").isNotNull()).drop("problem", "_report_page")
    return (once_per_record(visits)
            .select("src_partition", "src_offset", "visitor", "report_id", "report_type",
                    "url", "ts", lt.local_date("ts").alias("day")))


def report_visit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report visits from the access log, ready to append to a visits table."""
    return report_visits(read_table(spark, tables_dir, "access_log"))


def web_report_daily_pv_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily PV, exact UV and first visit time per report, from web hits."""
    visits = report_visits(read_table(spark, tables_dir, "access_log"))
    return (visits.groupBy(*GROUP)
            .agg(F.count(F.lit(1)).alias("pv"),
                 F.count_distinct("visitor").alias("uv"),
                 F.min("ts").alias("first_ts")))


# ---------------------------------------------------------------------------
# Beacons
# ---------------------------------------------------------------------------

def parse_beacons(track_log: DataFrame) -> DataFrame:
    """Decode and dissect every beacon; ``problem`` is null for a usable one.

    The whole line is percent-decoded first (UTF-8, ``+`` is a space). In
    field 2 the URL runs from ``&loc=`` to the next ``&loc=`` or the end, so
    later parameters stay in it; the visitor lies between ``&wid=`` and
    ``&mac=``.
    """
    f2 = F.get(F.col("_f"), 2)
    df = (track_log
          .select("topic", "src_partition", "src_offset", "src_ts", "value",
                  F.try_url_decode(F.col("value")).alias("_decoded"))
          .withColumn("_f", split_fields("_decoded", SOH))
          .drop("_decoded")
          .withColumn("url", between_markers(f2, "&loc=", "&loc="))
          .withColumn("visitor", between_markers(f2, "&wid=", "&mac="))
          .withColumn("report_type", report_type(F.col("url")))
          .withColumn("report_id", report_id(F.col("url")))
          .withColumn("ts", lt.parse_local(F.get(F.col("_f"), 0))))
    problem = (F.when(F.col("_f").isNull(), F.lit("undecodable"))
               .when(F.size("_f") < 3, F.lit("too_few_fields"))
               .when(F.col("url").isNull() | F.col("visitor").isNull(), F.lit("no_loc_or_wid"))
               .when(F.col("report_type").isNull(), F.lit("not_a_report"))
               .when(F.col("ts").isNull(), F.lit("bad_time")))
    return df.withColumn("problem", problem)


def beacon_quarantine(track_log: DataFrame) -> DataFrame:
    """Beacons that fail to decode or split, unchanged, with the reason."""
    return once_per_record(
        keep_rows(parse_beacons(track_log), F.col("problem").isin("undecodable", "too_few_fields"))
        .select("topic", "src_partition", "src_offset", "src_ts", "value", "problem"))


def report_beacons(track_log: DataFrame) -> DataFrame:
    """Usable beacons, one row per delivered record, with local day."""
    beacons = (keep_rows(parse_beacons(track_log), F.col("problem").isNull())
               .select("topic", "src_partition", "src_offset", "src_ts", "url",
                       "visitor", "report_type", "report_id", "ts"))
    return once_per_record(beacons).withColumn("day", lt.local_date("ts"))


def daily_pv_uv(beacons: DataFrame) -> DataFrame:
    """PV, exact UV and the earliest beacon's URL per report type, day and report."""
    first = F.struct("ts", "src_partition", "src_offset")
    return (beacons.groupBy(*GROUP)
            .agg(F.min_by("url", first).alias("loc"),
                 F.count(F.lit(1)).alias("pv"),
                 F.count_distinct("visitor").alias("uv"))
            .select(*GROUP, "loc", "pv", "uv"))


def daily_report_pv_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily PV and exact UV per report from beacons (batch form of the stream job)."""
    return daily_pv_uv(report_beacons(read_table(spark, tables_dir, "track_log")))


def early_pv_uv(beacons: DataFrame, tick_seconds: int = 100) -> DataFrame:
    """Cumulative PV and UV of each open day, as of the end of every arrival tick.

    Ticks are ``tick_seconds`` intervals of arrival time aligned to the epoch.
    A group emits a row only for ticks in which it received a beacon. A
    visitor is counted at the first tick its group saw it, so UV is a running
    sum of first sightings; both sums run over the pre-aggregated per-tick
    table, never over raw rows.
    """
    tick = F.floor(F.unix_micros("src_ts") / F.lit(tick_seconds * 1_000_000)).cast("bigint")
    b = beacons.select(*GROUP, "visitor", tick.alias("tick"))
    per_tick = b.groupBy(*GROUP, "tick").agg(F.count(F.lit(1)).alias("n"))
    first_seen = (b.groupBy(*GROUP, "visitor").agg(F.min("tick").alias("tick"))
                  .groupBy(*GROUP, "tick").agg(F.count(F.lit(1)).alias("new_visitors")))
    w = (Window.partitionBy(*GROUP).orderBy("tick")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (per_tick.join(first_seen, [*GROUP, "tick"], "left")
            .select(*GROUP,
                    F.timestamp_seconds((F.col("tick") + 1) * tick_seconds).alias("tick_end"),
                    F.sum("n").over(w).alias("pv"),
                    F.sum(F.coalesce("new_visitors", F.lit(0))).over(w).alias("uv")))


def daily_report_pv_uv_early(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Early (every 100 s of arrival time) cumulative daily PV and UV per report."""
    return early_pv_uv(report_beacons(read_table(spark, tables_dir, "track_log")), 100)


def daily_report_uv_approx(spark: SparkSession, tables_dir: str,
                           relative_sd: float = 0.01) -> DataFrame:
    """Daily exact PV and HyperLogLog++ UV per report, with fixed-size state per group."""
    beacons = report_beacons(read_table(spark, tables_dir, "track_log"))
    return (beacons.groupBy(*GROUP)
            .agg(F.count(F.lit(1)).alias("pv"),
                 F.approx_count_distinct("visitor", relative_sd).alias("_uv"))
            .select(*GROUP, "pv", F.least("_uv", "pv").cast("bigint").alias("uv_approx")))


def hourly_report_pv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly PV and UV per report, labelled ``yyyy-MM-dd HH`` in local time."""
    beacons = report_beacons(read_table(spark, tables_dir, "track_log"))
    return (beacons.withColumn("hour", lt.local_hour_label("ts"))
            .groupBy("report_type", "report_id", "hour")
            .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("visitor").alias("uv")))


# ---------------------------------------------------------------------------
# Reporting periods
# ---------------------------------------------------------------------------

def reporting_periods(as_of: dt.date) -> list[tuple[str, dt.date, dt.date]]:
    """Standard periods counted back from ``as_of``, both ends inclusive, none after it.

    Trailing 7 days, 1, 3 and 12 months, each month of the year so far and
    each quarter of the year so far. The list has at most 20 entries.
    """
    def add_months(d: dt.date, months: int) -> dt.date:
        y, m = divmod(d.month - 1 + months, 12)
        year, month = d.year + y, m + 1
        last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
        return dt.date(year, month, min(d.day, last))

    periods = [("last_7_days", as_of - dt.timedelta(days=7), as_of),
               ("last_1_month", add_months(as_of, -1), as_of),
               ("last_3_months", add_months(as_of, -3), as_of),
               ("last_1_year", add_months(as_of, -12), as_of)]
    for month in range(1, as_of.month + 1):
        lo = dt.date(as_of.year, month, 1)
        hi = add_months(lo, 1) - dt.timedelta(days=1)
        periods.append((f"month_{month:02d}", lo, min(hi, as_of)))
    for quarter in range(1, (as_of.month - 1) // 3 + 2):
        lo = dt.date(as_of.year, 3 * quarter - 2, 1)
        hi = add_months(lo, 3) - dt.timedelta(days=1)
        periods.append((f"quarter_{quarter}", lo, min(hi, as_of)))
    return periods


def assign_periods(df: DataFrame, day_col: str, as_of: dt.date) -> DataFrame:
    """One row per (input row, period containing its day), with a ``period`` column.

    The periods are a small literal array derived from ``as_of``, so this is a
    per-row ``filter`` and ``explode``: no join and no shuffle.
    """
    periods = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(lo).alias("lo"),
                                 F.lit(hi).alias("hi"))
                        for name, lo, hi in reporting_periods(as_of)])
    day = F.col(day_col)
    hits = F.filter(periods, lambda p: (day >= p["lo"]) & (day <= p["hi"]))
    return df.withColumn("period", F.explode(F.transform(hits, lambda p: p["name"])))


def report_period_pv_uv(spark: SparkSession, tables_dir: str,
                        as_of: dt.date = dt.date(2026, 5, 28)) -> DataFrame:
    """PV and UV per report over standard reporting periods ending at ``as_of``."""
    beacons = report_beacons(read_table(spark, tables_dir, "track_log"))
    return (assign_periods(beacons, "day", as_of)
            .groupBy("period", "report_type", "report_id")
            .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("visitor").alias("uv")))


# ---------------------------------------------------------------------------
# Calendar enrichment
# ---------------------------------------------------------------------------

def time_text(value: Column) -> Column:
    """The value up to its first U+0001 or ``||``, whichever comes first."""
    return F.substring_index(F.substring_index(value, "\u0001", 1), "||", 1)


def enrich_calendar(df: DataFrame, text_col: str) -> DataFrame:
    """Read mixed local time text and add the calendar fields reports group by."""
    ts = lt.parse_local_any(F.col(text_col))
    return (df.withColumn("ts", ts)
            .withColumn("day", lt.local_date("ts"))
            .withColumn("hour_label", F.when(F.col("ts").isNotNull(), lt.local_hour_label("ts")))
            .withColumn("prev_hour_label",
                        F.when(F.col("ts").isNotNull(), lt.local_hour_label("ts", hours_back=1)))
            .withColumn("weekday", (F.dayofweek("day") - 1).cast("int"))
            .withColumn("seconds_to_midnight", lt.seconds_to_local_midnight("ts"))
            .withColumn("epoch_ms", F.unix_millis("ts")))


def access_calendar_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Access records with normalized time and calendar fields."""
    records = (read_table(spark, tables_dir, "access_log")
               .where(F.col("value").isNotNull())
               .select("src_partition", "src_offset", time_text(F.col("value")).alias("_t")))
    records = once_per_record(records, POSITION_KEY)
    return enrich_calendar(records, "_t").select(
        "src_partition", "src_offset", "ts", "day", "hour_label", "prev_hour_label",
        "weekday", "seconds_to_midnight", "epoch_ms")


# ---------------------------------------------------------------------------
# Visitor keys across web and app traffic
# ---------------------------------------------------------------------------

@dataclass(frozen=True)
class VisitorKeyRules:
    """Site-specific literals of the visitor-key rules."""
    excluded_url_parts: tuple[str, ...] = ("test", "spider", "ops.homes.example")
    staff_hosts: tuple[str, ...] = ("bi.homes.example", "im.homes.example")
    wap_marker: str = "wap"
    wap_prefix: str = "WAP_HOMES_"
    pc_prefix: str = "PC_HOMES_"
    id_length: int = 36


def derive_visitor_keys(access_log: DataFrame, rules: VisitorKeyRules = VisitorKeyRules(),
                        **web_fields: int) -> DataFrame:
    """Channel, visitor id and visitor key of every access record that yields one.

    Web hits (exactly 20 U+0001 fields) key on the user id of field 2; app hits
    (split on ``||``) key on the app id, terminal and device id. Test, crawler,
    back-office and staff traffic give no key and drop. ``time_field`` is field
    0 of whichever layout applied. ``web_fields`` names further fields of a web hit to keep.
    """
    web = split_fields("value", SOH)
    app = split_fields("value", DOUBLE_PIPE)
    df = access_log.select("topic", "src_partition", "src_offset", "src_ts",
                           web.alias("_w"), app.alias("_a"))
    is_web = F.coalesce(F.size("_w") == 20, F.lit(False))
    url, uid, sid = (F.get(F.col("_w"), i) for i in (10, 2, 19))
    excluded = F.lit(False)
    for part in rules.excluded_url_parts:
        excluded = excluded | url.contains(part)
    excluded = (excluded | (F.length(uid) != rules.id_length)
                | (F.length(sid) != rules.id_length))
    staff = F.lit(False)
    for host in rules.staff_hosts:
        staff = staff | url.contains(host)
    web_channel = (F.when(excluded, F.lit(None))
                   .when(url.contains(rules.wap_marker), F.lit("wap"))
                   .when(staff, F.lit(None))
                   .otherwise(F.lit("pc")))
    n = F.size("_a")
    app_id, terminal = F.get(F.col("_a"), 4), F.get(F.col("_a"), 7)
    is_mini = app_id.contains("MINI")
    is_app = ~is_mini & app_id.contains("APP")
    mini_id = (F.when(n == 22, F.get(F.col("_a"), 18))
               .when(n == 16, F.get(F.col("_a"), 12)))
    app_dev = (F.when(n == 23, F.get(F.col("_a"), 20))
               .when(n == 22, F.get(F.col("_a"), 19)))
    app_channel = (F.when(n < 8, F.lit(None))
                   .when(is_mini & mini_id.isNotNull(), F.lit("mini"))
                   .when(is_app & app_dev.isNotNull(), F.lit("app")))
    channel = F.when(is_web, web_channel).otherwise(app_channel)
    visitor_id = (F.when(channel.isin("wap", "pc"), uid)
                  .when(channel == "mini", mini_id)
                  .when(channel == "app", app_dev))
    key = (F.when(channel == "wap", F.concat(F.lit(rules.wap_prefix), uid))
           .when(channel == "pc", F.concat(F.lit(rules.pc_prefix), uid))
           .when(channel == "mini", F.concat_ws("_", app_id, mini_id))
           .when(channel == "app", F.concat_ws("_", app_id, terminal, app_dev)))
    time_field = F.when(is_web, F.get(F.col("_w"), 0)).otherwise(F.get(F.col("_a"), 0))
    keyed = keep_rows(df.select("topic", "src_partition", "src_offset", "src_ts",
                                channel.alias("channel"), visitor_id.alias("visitor_id"),
                                key.alias("visitor_key"), time_field.alias("time_field"),
                                *[F.get(F.col("_w"), at).alias(name)
                                  for name, at in web_fields.items()]),
                      F.col("visitor_key").isNotNull())
    return once_per_record(keyed)


def visitor_key_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per visitor key with its channel, id (last write wins) and hit count."""
    keys = derive_visitor_keys(read_table(spark, tables_dir, "access_log"))
    last = F.struct("src_ts", "src_partition", "src_offset")
    return (keys.groupBy("visitor_key")
            .agg(F.max_by("channel", last).alias("channel"),
                 F.max_by("visitor_id", last).alias("visitor_id"),
                 F.count(F.lit(1)).alias("hits")))


def dated_visits(access_log: DataFrame) -> DataFrame:
    """Hits with a visitor key and a readable time, with their local day."""
    dated = derive_visitor_keys(access_log).withColumn(
        "day", lt.local_date(lt.parse_local(F.col("time_field"))))
    return keep_rows(dated, F.col("day").isNotNull())


def channel_daily_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits and distinct visitor keys per local day and channel."""
    return (dated_visits(read_table(spark, tables_dir, "access_log"))
            .groupBy("day", "channel")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.count_distinct("visitor_key").alias("visitors")))


def retention(visits: DataFrame) -> DataFrame:
    """Of the visitors whose first day was ``cohort_day``, how many came again ``days_later``.

    A visitor's days are reduced in each task before the shuffle, and a visitor has at most
    one for each day of the log.
    """
    days = visits.groupBy("channel", "visitor_key").agg(F.collect_set("day").alias("days"))
    active = days.select("channel", F.array_min("days").alias("cohort_day"),
                         F.explode("days").alias("day"))
    later = (active.groupBy("channel", "cohort_day",
                            F.date_diff("day", "cohort_day").alias("days_later"))
             .agg(F.count(F.lit(1)).alias("visitors")))
    # Every visitor of a cohort is active on its first day.
    size = F.max("visitors").over(Window.partitionBy("channel", "cohort_day"))
    return (later.withColumn("cohort_size", size)
            .select("channel", "cohort_day", "days_later", "cohort_size", "visitors",
                    (F.col("visitors") / F.col("cohort_size")).alias("retention")))


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each channel's new visitors of a day who return on each later day."""
    return retention(dated_visits(read_table(spark, tables_dir, "access_log")))


def web_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits to the web pages: hits of one user and session id, with entry and exit page."""
    keys = derive_visitor_keys(read_table(spark, tables_dir, "access_log"),
                               url=10, session_id=19)
    hits = keep_rows(keys.withColumn("ts", lt.parse_local(F.col("time_field"))),
                     F.col("channel").isin("pc", "wap") & F.col("ts").isNotNull())
    place = F.struct("ts", "src_partition", "src_offset")
    return (hits.groupBy(F.col("visitor_id").alias("user_id"), "session_id")
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                 F.count(F.lit(1)).alias("hits"), F.count_distinct("url").alias("pages"),
                 F.min_by("url", place).alias("entry_url"),
                 F.max_by("url", place).alias("exit_url")))
