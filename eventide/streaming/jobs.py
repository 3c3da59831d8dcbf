"""Daily page views and visitors per report as a stream, with Spark's own state.

Each function takes a streaming DataFrame with the topic-record columns
(``topic, src_partition, src_offset, src_ts, value``) - from Kafka via
:func:`eventide.sources.topics.read_kafka_stream` or from replayed dumps via
:func:`eventide.sources.topics.read_dump_stream` - and starts a query that
writes to a :class:`~eventide.sinks.keyed_table.KeyedTable` in
``foreachBatch``. Writes are keyed by the micro-batch id, so a batch replayed
after a restart from the checkpoint changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions import localtime as lt
from eventide.operators.rows import keep_rows
from eventide.plans.clickstream import GROUP, parse_beacons
from eventide.sinks.keyed_table import KeyedTable
from eventide.sources.topics import RECORD_KEY

# The log day starts at local midnight, 16:00 UTC for UTC+8.
LOCAL_DAY_START = "16 hours"


def _start(df: DataFrame, process, checkpoint: str, available_now: bool,
           processing_time: str | None, output_mode: str = "append") -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def daily_report_stream(records: DataFrame, late_delay: str = "12 hours") -> DataFrame:
    """Streaming daily PV, exact UV and first URL per report (``update`` output mode).

    Records are deduplicated within the watermark; the watermark trails the
    largest event time by ``late_delay``, so beacons up to that late still
    count and a day's state is dropped once the day is complete.
    """
    beacons = (keep_rows(parse_beacons(records), F.col("problem").isNull())
               .select(*RECORD_KEY, "url", "visitor", "report_type", "report_id", "ts")
               .withWatermark("ts", late_delay)
               .dropDuplicatesWithinWatermark(list(RECORD_KEY)))
    first = F.struct("ts", "src_partition", "src_offset")
    return (beacons.groupBy("report_type", "report_id",
                            F.window("ts", "1 day", "1 day", LOCAL_DAY_START).alias("w"))
            .agg(F.min_by("url", first).alias("loc"), F.count(F.lit(1)).alias("pv"),
                 F.size(F.collect_set("visitor")).cast("bigint").alias("uv"))
            .select("report_type", lt.local_date(F.col("w.start")).alias("day"),
                    "report_id", "loc", "pv", "uv"))


def start_daily_report(records: DataFrame, table_root: str, checkpoint: str,
                       available_now: bool = False, every: str = "100 seconds"
                       ) -> StreamingQuery:
    """Keep the daily report table current: upsert changed groups every ``every``."""
    spark = records.sparkSession
    table = KeyedTable(spark, table_root, list(GROUP), "_version")

    def process(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch.withColumn("_version", F.lit(batch_id)), batch_id)

    return _start(daily_report_stream(records), process, checkpoint, available_now, every,
                  output_mode="update")
