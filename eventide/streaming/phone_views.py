"""Live results over each phone's last listing views: count windows and recently viewed listings.

Both keep a short list per phone between batches, so a batch reads and writes only the phones
that it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators.sequence import rows_back, time_bucket
from eventide.operators.state import materialize
from eventide.operators.windows import running_totals
from eventide.plans.views import parse_views, phone_views
from eventide.sinks.batch_table import BatchTable
from eventide.sinks.keyed_table import KeyedTable
from eventide.sources.topics import ARRIVAL_ORDER
from eventide.streaming.batches import job_folder, offsets_after, replay, unseen

WINDOWS = "phone string, row_no bigint, window_sum bigint"
LISTINGS = "phone string, position int, listing_id string, last_view_ts timestamp"


class CountWindows:
    """On every ``slide``-th view of a phone, the sum of the action types of its last ``size`` views.

    Table ``last`` has per phone the number of its views and the action types of the last
    ``size - 1``; ``windows`` has the results.
    """

    def __init__(self, spark: SparkSession, folder: str, size: int = 5, slide: int = 2):
        self.spark = spark
        self.size, self.slide = size, slide
        self.last = KeyedTable(spark, f"{folder}/last", ["phone"], "batch")
        self.windows = BatchTable(spark, f"{folder}/windows")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        before = self.windows.head(before=batch_id)
        offsets = before.info["offsets"] if before else {}
        views = materialize(phone_views(unseen(batch, offsets)))
        stored = self.last.read(before=batch_id, keys=views)
        if stored is None:
            stored = self.spark.createDataFrame([], "phone string, seen bigint, actions array<bigint>")
        # Earlier views go first, as rows of no partition.
        earlier = stored.select("phone", F.posexplode("actions").alias("place", "action")).select(
            "phone", F.timestamp_micros(F.lit(0)).alias("src_ts"), F.lit(-1).alias("src_partition"),
            F.col("place").cast("long").alias("src_offset"), "action")
        rows = running_totals(views.unionByName(earlier), ["phone"], ARRIVAL_ORDER, "action",
                              time_bucket("src_ts", 3600))
        skipped = stored.select("phone", (F.col("seen") - F.size("actions")).alias("skipped"))
        rows = materialize(rows.join(skipped, "phone", "left").withColumn(
            "place", F.col("row_no") + F.coalesce("skipped", F.lit(0))))

        fires = rows.where((F.col("src_partition") >= 0) & (F.col("place") % self.slide == 0))
        sums = rows_back(fires, ["phone"], self.size, ["running_sum"], "_back_", right=rows)
        window = F.col("running_sum") - F.coalesce("_back_running_sum", F.lit(0))
        ends = rows.groupBy("phone").agg(F.max("place").alias("seen"))
        kept = rows.join(ends, "phone").where(F.col("place") > F.col("seen") - self.size + 1)
        last = F.transform(F.sort_array(F.collect_list(F.struct("place", "action"))), lambda r: r["action"])
        lists = ends.join(kept.groupBy("phone").agg(last.alias("actions")), "phone", "left")
        none = F.array().cast("array<bigint>")
        self.last.apply(lists.select("phone", "seen", F.coalesce("actions", none).alias("actions"),
                                     F.lit(batch_id).alias("batch")), batch_id)
        self.windows.append(sums.select("phone", F.col("place").alias("row_no"), window.alias("window_sum")),
                            batch_id, {"offsets": offsets_after(batch, offsets)})

    def result(self) -> DataFrame:
        """All windows so far."""
        found = self.windows.read()
        return self.spark.createDataFrame([], WINDOWS) if found is None else found


class RecentListings:
    """Each phone's ``size`` most recently viewed listings, as one row per phone in ``lists``."""

    def __init__(self, spark: SparkSession, folder: str, size: int = 5):
        self.spark = spark
        self.size = size
        self.lists = KeyedTable(spark, f"{folder}/lists", ["phone"], "batch")
        self.progress = BatchTable(spark, f"{folder}/progress")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        before = self.progress.head(before=batch_id)
        offsets = before.info["offsets"] if before else {}
        views = parse_views(unseen(batch, offsets)).where("phone IS NOT NULL AND fhId IS NOT NULL")
        newest = F.max(F.struct(*ARRIVAL_ORDER, "topic")).alias("viewed")
        latest = materialize(views.groupBy("phone", F.col("fhId").alias("listing_id")).agg(newest))
        stored = self.lists.read(before=batch_id, keys=latest)
        if stored is not None:
            latest = latest.unionByName(stored.select("phone", F.inline("listings"))).groupBy(
                "phone", "listing_id").agg(F.max("viewed").alias("viewed"))
        # Spark keeps the first few rows per phone in every task before it shuffles them.
        place = F.row_number().over(Window.partitionBy("phone").orderBy(F.desc("viewed")))
        first = latest.withColumn("place", place).where(F.col("place") <= self.size)
        rows = F.sort_array(F.collect_list(F.struct("viewed", "listing_id")), asc=False)
        self.lists.apply(first.groupBy("phone").agg(rows.alias("listings")).withColumn(
            "batch", F.lit(batch_id)), batch_id)
        self.progress.append(None, batch_id, {"offsets": offsets_after(batch, offsets)})

    def result(self) -> DataFrame:
        """One row per phone and place in its list, the last viewed listing first."""
        found = self.lists.read()
        if found is None:
            return self.spark.createDataFrame([], LISTINGS)
        return found.select("phone", F.posexplode("listings").alias("place", "row")).select(
            "phone", (F.col("place") + 1).alias("position"), F.col("row.listing_id").alias("listing_id"),
            F.col("row.viewed.src_ts").alias("last_view_ts"))


def sliding_count_window_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """Sums over each phone's last five views, emitted as every second view arrives."""
    folder = job_folder(spark, "sliding_count_window_stream", work_dir)
    job = CountWindows(spark, folder)
    replay(spark, tables_dir, "view_log", job.process, folder, files_per_batch)
    return job.result()


def recently_viewed_listings(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Each phone's five most recently viewed listings, kept current as views arrive."""
    folder = job_folder(spark, "recently_viewed_listings", work_dir)
    job = RecentListings(spark, folder)
    replay(spark, tables_dir, "view_log", job.process, folder, files_per_batch)
    return job.result()
