"""The daily report stream equals the batch job."""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import spark_rows
from eventide.plans import clickstream
from eventide.sinks.keyed_table import KeyedTable
from eventide.sources.topics import read_dump_stream
from eventide.streaming import jobs


def _split_dump(spark, tables_dir, name, parts, folder):
    """Write a table as several files in arrival order, one write after the other, so a
    replay with one file per micro-batch delivers them the way a live topic would."""
    df = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    target = os.path.join(folder, f"{name}.parquet")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy("src_ts", "src_partition",
                                                                       "src_offset")))
    ranked = ranked.cache()
    for part in range(1, parts + 1):
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1) \
            .write.mode("append").parquet(target)
        time.sleep(1.1)
    return target


def test_daily_report_stream_equals_batch(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="report-stream-")
    inputs = os.path.join(work, "inputs")
    _split_dump(spark, tables, "track_log", 3, inputs)
    query = jobs.start_daily_report(read_dump_stream(spark, inputs, "track_log", 1),
                                    os.path.join(work, "table"), os.path.join(work, "ck"),
                                    available_now=True)
    query.awaitTermination()
    got = KeyedTable(spark, os.path.join(work, "table"), list(clickstream.GROUP), "_version").read()
    expected = clickstream.daily_report_pv_uv(spark, inputs)
    assert spark_rows(got.select(*expected.columns))[1] == spark_rows(expected)[1]
