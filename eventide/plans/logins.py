"""Login-event jobs: failure patterns, event-time windows, sessions, relays and counts.

Input lines are ``userId,ip,state,epochMillis``. Records arrive out of event
order; jobs that work in event time first drop records that arrived behind
the watermark (largest event time seen so far minus a delay), exactly as a
streaming job with that watermark would, and then order each user's records
by event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import localtime as lt
from eventide.functions.text import COMMA, integer_or_null, split_fields
from eventide.operators.patterns import consecutive_matches
from eventide.operators.rows import keep_rows
from eventide.operators.sequence import arrival_watermark
from eventide.operators.windows import session_numbers
from eventide.sources.topics import ARRIVAL_ORDER, POSITION_KEY, once_per_record, read_table

FAIL_MESSAGE = "login fail 3 times"
EVENT_ORDER = ("ts", "src_partition", "src_offset")


def parse_logins(login_log: DataFrame) -> DataFrame:
    """Split login lines; ``problem`` is null for a good record.

    A line needs at least 4 comma-separated fields (later ones are ignored);
    user id (field 0) and epoch milliseconds (field 3) must be integers.
    """
    f = split_fields("value", COMMA)
    df = (login_log.select("topic", "src_partition", "src_offset", "src_ts", "value",
                           f.alias("_f"))
          .withColumn("user_id", integer_or_null(F.get(F.col("_f"), 0)))
          .withColumn("ip", F.get(F.col("_f"), 1))
          .withColumn("state", F.get(F.col("_f"), 2))
          .withColumn("ts", lt.epoch_millis(integer_or_null(F.get(F.col("_f"), 3)))))
    problem = (F.when(F.coalesce(F.size("_f"), F.lit(0)) < 4, F.lit("too_few_fields"))
               .when(F.col("user_id").isNull(), F.lit("bad_user"))
               .when(F.col("ts").isNull(), F.lit("bad_time")))
    return df.withColumn("problem", problem).drop("_f")


def login_quarantine(login_log: DataFrame) -> DataFrame:
    """Lines that fail to parse, with their text and the reason."""
    return once_per_record(keep_rows(parse_logins(login_log), F.col("problem").isNotNull())
                           .select("topic", "src_partition", "src_offset", "src_ts",
                                   "value", "problem"))


def good_logins(login_log: DataFrame) -> DataFrame:
    """Parsed records, one row per delivered record."""
    return once_per_record(
        keep_rows(parse_logins(login_log), F.col("problem").isNull())
        .select("topic", "src_partition", "src_offset", "src_ts", "user_id", "ip", "state", "ts"))


def on_time_logins(login_log: DataFrame, delay_seconds: float) -> DataFrame:
    """Good records that were not behind the watermark when they arrived."""
    marked = arrival_watermark(good_logins(login_log), "ts", ARRIVAL_ORDER, "src_ts",
                               delay_seconds)
    return marked.where(F.col("watermark").isNull() | (F.col("ts") > F.col("watermark")))


def failure_runs(login_log: DataFrame, times: int, within_seconds: float,
                 delay_seconds: float = 2.0) -> DataFrame:
    """Runs of ``times`` adjacent failures of one user within the limit, in event time."""
    logins = on_time_logins(login_log, delay_seconds)
    return consecutive_matches(logins, ["user_id"], "ts", EVENT_ORDER,
                               F.col("state") == "fail", times, within_seconds,
                               carry=["src_offset"])


def login_fail_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warnings for three failures in a row within ten seconds."""
    runs = failure_runs(read_table(spark, tables_dir, "login_log"), 3, 10)
    return runs.select("user_id", F.col("first_src_offset").alias("first_offset"),
                       "first_ts", "last_ts", F.lit(FAIL_MESSAGE).alias("message"))


def login_double_fail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with two failures in a row within five seconds."""
    runs = failure_runs(read_table(spark, tables_dir, "login_log"), 2, 5)
    return runs.select("user_id", F.col("first_src_offset").alias("first_offset"),
                       "first_ts", "last_ts")


def login_fail_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-step sequence: a failure (begin) directly followed by a failure (next) within ten seconds."""
    runs = failure_runs(read_table(spark, tables_dir, "login_log"), 2, 10)
    return runs.select("user_id", F.col("first_src_offset").alias("begin_offset"),
                       F.col("last_src_offset").alias("next_offset"),
                       F.col("first_ts").alias("begin_ts"), F.col("last_ts").alias("next_ts"))


def failure_bursts(logins: DataFrame, size: str = "10 seconds", slide: str = "1 second",
                   at_least: int = 3) -> DataFrame:
    """Every sliding processing-time window holding ``at_least`` failures of all users.

    Failures are filtered before the window expansion, which multiplies rows
    by size / slide; grouping by the window start spreads the work evenly.
    """
    fails = logins.where(F.col("state") == "fail")
    return (fails.groupBy(F.window("src_ts", size, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("failures"))
            .where(F.col("failures") >= at_least)
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "failures"))


def login_failure_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-second windows sliding by one second with three or more failures."""
    return failure_bursts(good_logins(read_table(spark, tables_dir, "login_log")))


def login_rows(login_log: DataFrame) -> DataFrame:
    """Typed rows of the good lines, named by their source position."""
    return good_logins(login_log).select("src_partition", "src_offset", "user_id", "ip", "state", "ts")


def login_rows_to_jdbc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed login rows, as :mod:`eventide.streaming.append` adds them to a database table."""
    return login_rows(read_table(spark, tables_dir, "login_log"))


def window_stats(logins: DataFrame, size_seconds: int = 4, delay_seconds: float = 3.0
                 ) -> DataFrame:
    """Count, earliest and latest event time per user and tumbling event-time window.

    A record is dropped when its window's last millisecond is at or behind
    the watermark at its arrival, as an event-time window operator would.
    """
    marked = arrival_watermark(logins, "ts", ARRIVAL_ORDER, "src_ts", delay_seconds)
    win = F.window("ts", f"{size_seconds} seconds")
    kept = (marked.withColumn("w", win)
            .where(F.col("watermark").isNull()
                   | (F.col("w.end") - F.expr("INTERVAL 1 MILLISECOND") > F.col("watermark"))))
    return (kept.groupBy("user_id", "w")
            .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"))
            .select("user_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "n", "first_ts", "last_ts"))


def watermark_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, 4-second event-time window statistics with a 3-second watermark."""
    return window_stats(good_logins(read_table(spark, tables_dir, "login_log")))


def session_stats(logins: DataFrame, gap_seconds: float = 10) -> DataFrame:
    """Processing-time sessions per user: a session ends one gap after its last record.

    Sessions are numbered with :func:`session_numbers` (skew-split), then each
    session is one partial aggregate. The streaming form of this job would use
    ``session_window``, which Structured Streaming keeps as state.
    """
    numbered = session_numbers(logins, ["user_id"], "src_ts", list(ARRIVAL_ORDER), gap_seconds)
    gap = F.expr(f"INTERVAL {int(gap_seconds * 1_000_000)} MICROSECONDS")
    return (numbered.groupBy("user_id", "session_no")
            .agg(F.min("src_ts").alias("session_start"),
                 (F.max("src_ts") + gap).alias("session_end"),
                 F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(F.col("state") == "fail", 1)).alias("failures"))
            .select("user_id", "session_start", "session_end", "attempts", "failures"))


def session_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, attempt and failure counts of sessions split by over ten seconds of silence."""
    return session_stats(good_logins(read_table(spark, tables_dir, "login_log")))


def relayed_lines(records: DataFrame) -> DataFrame:
    """Each source line once, unchanged, with its source position."""
    lines = records.where(F.col("value").isNotNull())
    return once_per_record(lines.select("src_partition", "src_offset", "value"), POSITION_KEY)


def line_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the login topic, ready to republish."""
    return relayed_lines(read_table(spark, tables_dir, "login_log"))


def message_counts(records: DataFrame) -> DataFrame:
    """Total count per exact message text: the last running count written per key."""
    return (records.where(F.col("value").isNotNull())
            .groupBy(F.col("value").alias("message"))
            .agg(F.count(F.lit(1)).alias("stored_count")))


def message_counts_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count identical messages on the login topic."""
    records = once_per_record(read_table(spark, tables_dir, "login_log").select(
        "src_partition", "src_offset", "value"), POSITION_KEY)
    return message_counts(records)
