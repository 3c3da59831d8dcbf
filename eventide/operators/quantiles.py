"""Exact quantiles of integers per group, for groups of any size.

A percentile aggregate keeps every distinct value of a group in one task. Here
values are counted first and their counts summed over coarse ranges. The running
total of the ranges tells which range holds a quantile, and only that range's
values are put in order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.rows import keep_rows


def exact_quantiles(counts: DataFrame, keys: Sequence[str], value: str, count: str,
                    percents: Mapping[str, int], range_bits: int = 16) -> DataFrame:
    """One row per group of ``keys`` with a column for each name in ``percents``.

    ``counts`` has each integer ``value`` of a group with its number of rows ``count``. A
    quantile is the smallest value that at least that percentage (1 to 100) of the rows do
    not exceed. Null values are left out; groups of nulls alone have no row.
    """
    # A plain filter would sink below the counting, which could then not be shared by both readers.
    ranged = keep_rows(counts.select(
        *keys, value, F.col(count).alias("_n"), F.shiftright(value, range_bits).alias("_range")),
        F.col(value).isNotNull())
    group = Window.partitionBy(*keys)
    totals = (ranged.groupBy(*keys, "_range").agg(F.sum("_n").alias("_n"))
              .withColumn("_before", F.sum("_n").over(group.orderBy("_range")) - F.col("_n"))
              .withColumn("_all", F.sum("_n").over(group)))
    ranks = F.array(*[F.struct(F.lit(name).alias("name"),
                               F.expr(f"({percent} * _all + 99) div 100").alias("rank"))
                      for name, percent in percents.items()])
    wanted = (totals.select(*keys, "_range", "_before", F.col("_n").alias("_held"),
                            F.explode(ranks).alias("_q"))
              .where("_q.rank > _before AND _q.rank <= _before + _held")
              .groupBy(*keys, "_range", "_before").agg(F.map_from_entries(F.collect_list("_q")).alias("_ranks")))
    in_range = Window.partitionBy(*keys, "_range").orderBy(value)
    reached = ranged.join(wanted, [*keys, "_range"]).withColumn(
        "_upto", F.col("_before") + F.sum("_n").over(in_range))
    return reached.groupBy(*keys).agg(*[
        F.min(F.when(F.try_element_at("_ranks", F.lit(name)) <= F.col("_upto"), F.col(value)))
        .alias(name) for name in percents])
