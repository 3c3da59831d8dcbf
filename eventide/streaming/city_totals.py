"""Order totals per city, kept current while orders and areas change.

A batch takes the contributions of the orders it changes out of their areas' totals and adds
the new ones, so it reads these orders only. Cities are added up from the areas' totals, of
which there are as many as areas. When an area gets a new parent or name, its orders' money
moves with it, without any order being read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.state import materialize
from eventide.plans.warehouse import (CHANGE_ORDER, ORDER_FIELDS, area_changes, area_dimension_from,
                                      order_changes, order_facts)
from eventide.sinks.batch_table import BatchTable
from eventide.sinks.keyed_table import KeyedTable
from eventide.sources.topics import read_table
from eventide.streaming.batches import job_folder, offsets_after, replay, unseen

TOTALS = ("money", "priced", "orders")
CITY_TOTALS = "city string, province string, order_money decimal(28,2), order_count bigint"


class CityTotals:
    """State and results of the job in ``folder``; ``area_cells`` are the areas before all changes.

    Tables: ``orders``, ``areas`` (totals per area), ``area_changes`` and ``cities``.
    """

    def __init__(self, spark: SparkSession, folder: str, area_cells: DataFrame):
        self.spark = spark
        self.area_cells = area_cells
        self.orders = KeyedTable(spark, f"{folder}/orders", ["order_id"], "seq", buckets=1024)
        self.areas = KeyedTable(spark, f"{folder}/areas", ["area_id"], "batch")
        self.area_changes = BatchTable(spark, f"{folder}/area_changes")
        self.cities = KeyedTable(spark, f"{folder}/cities", ["city", "province"], "batch")
        self.progress = BatchTable(spark, f"{folder}/progress")

    def _contributions(self, orders: DataFrame | None, sign: int) -> list[DataFrame]:
        if orders is None:
            return []
        facts = order_facts(orders).where("area_id IS NOT NULL")
        return [facts.select("area_id", (F.coalesce("money", F.lit(0)) * sign).cast("decimal(28,2)").alias("money"),
                             F.when(F.col("money").isNotNull(), sign).otherwise(0).cast("long").alias("priced"),
                             F.lit(sign).cast("long").alias("orders"))]

    def _add(self, parts: list[DataFrame]) -> DataFrame:
        sums = [F.sum(c).cast("decimal(28,2)" if c == "money" else "long").alias(c) for c in TOTALS]
        return reduce(DataFrame.unionByName, parts).groupBy("area_id").agg(*sums)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        before = self.progress.head(before=batch_id)
        offsets = before.info["offsets"] if before else {}
        new = unseen(batch, offsets)
        changes = materialize(order_changes(new).select(
            "order_id", F.struct(*CHANGE_ORDER).alias("seq"), (F.col("op") == "DELETE").alias("_deleted"),
            *[name for _, name in ORDER_FIELDS if name != "order_id"]))
        self.orders.apply(changes, batch_id)
        moved = materialize(self._add(
            self._contributions(self.orders.read(before=batch_id + 1, keys=changes), 1)
            + self._contributions(self.orders.read(before=batch_id, keys=changes), -1)))
        stored = self.areas.read(before=batch_id, keys=moved)
        totals = moved if stored is None else self._add([moved, stored.drop("batch")])
        self.areas.apply(totals.withColumn("batch", F.lit(batch_id)), batch_id, F.col("orders") == 0)
        self.area_changes.append(area_changes(new), batch_id)
        self._renew_cities(batch_id)
        self.progress.append(None, batch_id, {"offsets": offsets_after(batch, offsets)})

    def _renew_cities(self, batch_id: int) -> None:
        """Write the cities that differ from the table, and delete those without orders."""
        dimension = area_dimension_from(self.area_cells, self.area_changes.read(before=batch_id + 1))
        totals = self.areas.read(before=batch_id + 1).join(dimension, "area_id")
        priced = F.sum("priced")
        fresh = totals.groupBy("city", "province").agg(
            F.when(priced > 0, F.sum("money")).cast("decimal(28,2)").alias("order_money"),
            priced.alias("order_count"))
        stored = self.cities.read(before=batch_id)
        if stored is None:
            stored = self.spark.createDataFrame([], CITY_TOTALS)
        stored = stored.select(*fresh.columns)
        changed = fresh.exceptAll(stored).withColumn("_deleted", F.lit(False))
        key = fresh["city"].eqNullSafe(stored["city"]) & fresh["province"].eqNullSafe(stored["province"])
        gone = stored.join(fresh, key, "left_anti").withColumn("_deleted", F.lit(True))
        self.cities.apply(changed.unionByName(gone).withColumn("batch", F.lit(batch_id)), batch_id)

    def result(self) -> DataFrame:
        """Money and number of priced orders of every city that has orders."""
        found = self.cities.read()
        if found is None:
            return self.spark.createDataFrame([], CITY_TOTALS)
        return found.select("city", "province", "order_money", "order_count")


def city_order_totals_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """City order totals, kept current as order and area changes arrive.

    A run with the same ``work_dir`` goes on where the last one ended.
    """
    folder = job_folder(spark, "city_order_totals_stream", work_dir)
    job = CityTotals(spark, folder, read_table(spark, tables_dir, "area_cells", spread=False))
    replay(spark, tables_dir, "binlog", job.process, folder, files_per_batch)
    return job.result()
