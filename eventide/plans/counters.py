"""Live counters: daily per-worker activity counters and roster message counters.

Counters follow the key-value store rule of the live dashboard: a counter
that exists becomes ``value + delta`` and is deleted at zero or below; an
absent counter ignores a non-positive delta and starts at a positive one; all
counters expire at local midnight. That is ``c = max(0, c + delta)`` per
``(counter, key, local day)``, computed by :func:`counter_runs` from the sum of the
deltas and its lowest point, without a per-row state machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import localtime as lt
from eventide.operators.rows import keep_rows
from eventide.operators.sequence import keyed_positions
from eventide.operators.state import after_run, counter_runs
from eventide.plans.warehouse import ALL_COUNTER, TAG_COUNTERS, envelopes, memo_deltas
from eventide.sources.topics import POSITION_KEY, once_per_record, read_table

COUNTER = ("counter", "worker_key", "day")
DELTA_ORDER = ("src_partition", "src_offset", "delta_pos")


def _offset_bucket() -> F.Column:
    """A coarse value that rises with (src_partition, src_offset)."""
    return F.struct("src_partition", F.floor(F.col("src_offset") / 4096).alias("b"))


def on_roster(df: DataFrame, roster: DataFrame, key: str = "worker_key") -> DataFrame:
    """Rows whose key is on the duty roster (exact match).

    A left semi join against the roster, which is a fixed-size dimension: the
    planner broadcasts it when its measured size is under the broadcast
    threshold, and falls back to a shuffle join otherwise.
    """
    return df.join(roster.select(F.col("worker_key").alias(key)), key, "left_semi")


def counter_feeds(deltas: DataFrame) -> DataFrame:
    """Every delta feeds the overall counter, and tags 13, 17 and 21 their own one too."""
    own = F.create_map(*[x for tag, name in TAG_COUNTERS for x in (F.lit(tag), F.lit(name))])
    names = F.filter(F.array(F.lit(ALL_COUNTER), F.try_element_at(own, F.col("tag"))),
                     lambda c: c.isNotNull())
    return deltas.withColumn("counter", F.explode(names))


def activity_runs(binlog: DataFrame, roster: DataFrame) -> DataFrame:
    """``total`` and ``low`` of the deltas of every ``COUNTER`` of on-duty workers."""
    deltas = on_roster(memo_deltas(binlog), roster).withColumn("day", lt.local_date("src_ts"))
    return counter_runs(counter_feeds(deltas), COUNTER, DELTA_ORDER, "delta", _offset_bucket())


def activity_counters_of(binlog: DataFrame, roster: DataFrame) -> DataFrame:
    """Value of every counter at the end of its day; counters at zero are absent."""
    value = after_run(F.lit(0)).cast("bigint")
    return activity_runs(binlog, roster).select(*COUNTER, value.alias("value")).where("value > 0")


def activity_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily activity counters of on-duty workers, fed by memo tag deltas."""
    return activity_counters_of(read_table(spark, tables_dir, "binlog"),
                                read_table(spark, tables_dir, "duty_roster", spread=False))


def memo_messages(binlog: DataFrame) -> DataFrame:
    """Worker-memo change messages keyed by ``id_path-worker_id`` of their first row."""
    env = envelopes(binlog)
    kept = keep_rows(env, F.col("is_envelope") & (F.col("env.database") == "crm")
                     & (F.col("env.table") == "worker_memo"))
    first = F.try_element_at(F.col("env.data"), F.lit(1))
    key = F.concat_ws("-", F.coalesce(F.try_element_at(first, F.lit("id_path")), F.lit("")),
                      F.coalesce(F.try_element_at(first, F.lit("worker_id")), F.lit("")))
    return once_per_record(kept.select("topic", "src_partition", "src_offset", "src_ts",
                                       key.alias("worker_key"))).drop("topic")


def roster_counters(messages: DataFrame, roster: DataFrame) -> DataFrame:
    """Sum per key and day of the running message counts of keys on the roster.

    The running count (1, 2, 3, ... per key by partition and offset) goes on over midnight. It
    is computed with :func:`keyed_positions`, so a chatty key is split into ranges of offsets.
    """
    counted = keyed_positions(messages.withColumn("_bucket", _offset_bucket()), ["worker_key"],
                              POSITION_KEY, "_bucket", row_no="running_count")
    return (on_roster(counted, roster).groupBy("worker_key", lt.local_date("src_ts").alias("day"))
            .agg(F.sum("running_count").cast("bigint").alias("value")))


def roster_message_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counters of on-duty workers' message running totals, from worker-memo messages."""
    return roster_counters(memo_messages(read_table(spark, tables_dir, "binlog")),
                           read_table(spark, tables_dir, "duty_roster", spread=False))
