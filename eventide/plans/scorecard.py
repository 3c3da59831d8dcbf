"""Daily results of on-duty workers: leads, memos and listing scores, and time busy with memos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import localtime as lt
from eventide.functions.text import integer_or_null, jvm_trim
from eventide.operators import cdc
from eventide.operators.rows import keep_rows
from eventide.plans.counters import on_roster
from eventide.plans.leads import route_first_visits
from eventide.plans.warehouse import CHANGE_ORDER, envelopes
from eventide.sources.topics import once_per_record, read_table


def worker_inserts(binlog: DataFrame) -> DataFrame:
    """``worker_id, src_ts, memos, score`` of every inserted worker memo and listing score."""
    source = F.lower(F.concat_ws(".", "env.database", "env.table"))
    is_memo = F.col("source") == "crm.worker_memo"
    inserts = keep_rows(envelopes(binlog).withColumn("source", source),
                        (F.upper("env.type") == "INSERT")
                        & F.col("source").isin("crm.worker_memo", "qa.listing_score"))
    rows = inserts.select("topic", "src_partition", "src_offset", "src_ts", "source",
                          F.posexplode("env.data").alias("pos", "row"))
    worker = F.when(is_memo, cdc.field("row", "worker_id")).otherwise(cdc.field("row", "WORKER_ID"))
    score = F.when(~is_memo, integer_or_null(jvm_trim(cdc.field("row", "SCORE"))))
    return once_per_record(rows.select(
        "topic", "src_partition", "src_offset", "src_ts", "pos", worker.alias("worker_id"),
        is_memo.cast("long").alias("memos"), score.alias("score")))


def worker_daily_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per on-duty worker and local day: private leads, new memos and listing scores."""
    leads = route_first_visits(read_table(spark, tables_dir, "view_log")).where("route = 'private'")
    events = worker_inserts(read_table(spark, tables_dir, "binlog")).select(
        "worker_id", "src_ts", F.lit(0).cast("long").alias("leads"), "memos", "score").unionByName(
        leads.select("worker_id", "src_ts",
                     F.lit(1).cast("long").alias("leads"), F.lit(0).cast("long").alias("memos"),
                     F.lit(None).cast("long").alias("score")))
    workers = read_table(spark, tables_dir, "duty_roster", spread=False).select("worker_id")
    return (events.join(workers, "worker_id", "left_semi")
            .groupBy("worker_id", lt.local_date("src_ts").alias("day"))
            .agg(F.sum("leads").alias("leads"), F.sum("memos").alias("memos"),
                 F.count("score").alias("scores"), F.avg("score").alias("mean_score"))
            .where("leads > 0 OR memos > 0 OR scores > 0"))


def current_memos(binlog: DataFrame) -> DataFrame:
    """``worker_key, start, end`` of every worker memo that is not deleted; times are null if unreadable."""
    columns = ["id_path", "worker_id", "start_time", "end_time"]
    changes = cdc.change_rows(envelopes(binlog), "crm", "worker_memo").select(
        "topic", "src_partition", "src_offset", "pos", "op",
        *[cdc.field("row", name).alias(name) for name in ("id", *columns)])
    memos = cdc.apply_changes(once_per_record(changes.where("id IS NOT NULL")), "id", CHANGE_ORDER,
                              columns)
    return memos.select(F.concat("id_path", F.lit("-"), "worker_id").alias("worker_key"),
                        lt.parse_local("start_time").alias("start"),
                        lt.parse_local("end_time").alias("end"))


def busy_time(periods: DataFrame) -> DataFrame:
    """Periods per worker and local day, and the seconds of the day that any of them covers.

    ``periods`` has ``worker_key, start, end``, the end not included; those that do not end
    after their start drop. Periods that begin in the same second are merged before they are
    put in order, so a worker's day has at most 86,400 rows however many periods it has.
    """
    start, end = lt.local_seconds("start"), lt.local_seconds("end")
    whole = keep_rows(periods.select("worker_key", start.alias("start"), end.alias("end")),
                      F.col("end") > F.col("start"))
    daily = whole.select("worker_key", "start", "end", F.explode(F.sequence(
        F.floor(F.col("start") / lt.SECONDS_PER_DAY),
        F.floor((F.col("end") - 1) / lt.SECONDS_PER_DAY))).alias("_day"))
    midnight = F.col("_day") * lt.SECONDS_PER_DAY
    merged = (daily.groupBy("worker_key", "_day",
                            F.greatest(F.col("start") - midnight, F.lit(0)).alias("lo"))
              .agg(F.max(F.least(F.col("end") - midnight, F.lit(lt.SECONDS_PER_DAY))).alias("hi"),
                   F.count(F.lit(1)).alias("memos")))
    earlier = (Window.partitionBy("worker_key", "_day").orderBy("lo")
               .rowsBetween(Window.unboundedPreceding, -1))
    added = F.col("hi") - F.greatest("lo", F.max("hi").over(earlier))
    return (merged.withColumn("added", F.greatest(added, F.lit(0)))
            .groupBy("worker_key", "_day")
            .agg(F.sum("memos").alias("memos"), F.sum("added").alias("busy_seconds"))
            .select("worker_key", F.date_from_unix_date(F.col("_day").cast("int")).alias("day"),
                    "memos", "busy_seconds"))


def worker_busy_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each on-duty worker was busy with memos per day, overlapping ones counted once."""
    memos = current_memos(read_table(spark, tables_dir, "binlog"))
    return busy_time(on_roster(memos, read_table(spark, tables_dir, "duty_roster", spread=False)))
