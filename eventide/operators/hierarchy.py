"""Parent-pointer hierarchies ``(id, name, pid)``: fixed-depth flattening and full ancestry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.state import materialize


def flatten_three_levels(nodes: DataFrame) -> DataFrame:
    """Each node with its parent and grandparent: two inner self-joins.

    Levels are not checked: every node that has a grandparent yields a row.
    The node table is a fixed-size dimension, so the planner broadcasts it.
    """
    a = nodes.select(F.col("id").alias("area_id"), F.col("name").alias("area"),
                     F.col("pid").alias("_pid"))
    b = nodes.select(F.col("id").alias("city_id"), F.col("name").alias("city"),
                     F.col("pid").alias("_gpid"))
    c = nodes.select(F.col("id").alias("province_id"), F.col("name").alias("province"))
    return (a.join(b, a["_pid"] == b["city_id"])
            .join(c, F.col("_gpid") == c["province_id"])
            .select("area_id", "area", "city_id", "city", "province_id", "province"))


def ancestry(nodes: DataFrame) -> DataFrame:
    """Follow parent links from every node to the top, at any depth.

    Stops when the parent does not exist or is already on the path (a
    cycle). Returns ``area_id``, ``root_id`` (last id on the path), ``depth``
    (steps taken) and ``path`` (ids from the node upwards). Every round
    extends all unfinished paths by one step with a join against the node
    table; rounds are bounded by the depth of the hierarchy.
    """
    parents = nodes.select(F.col("id").alias("_next"), F.col("pid").alias("_next_pid"))
    paths = nodes.select(F.col("id").alias("area_id"), F.array("id").alias("path"),
                         F.col("pid").alias("_cur"), F.lit(False).alias("_done"))
    while True:
        active = paths.where(~F.col("_done"))
        stepped = (active.join(parents, active["_cur"] == parents["_next"], "left")
                   .select("area_id", "path", "_cur", "_next", "_next_pid"))
        grows = F.col("_next").isNotNull() & ~F.array_contains("path", F.col("_next"))
        advanced = stepped.select(
            "area_id",
            F.when(grows, F.concat("path", F.array("_next"))).otherwise(F.col("path")).alias("path"),
            F.when(grows, F.col("_next_pid")).otherwise(F.col("_cur")).alias("_cur"),
            (~grows).alias("_done"))
        paths = materialize(paths.where(F.col("_done")).unionByName(advanced))
        if paths.where(~F.col("_done")).isEmpty():
            break
    return paths.select("area_id", F.element_at("path", -1).alias("root_id"),
                        (F.size("path") - 1).cast("int").alias("depth"),
                        F.col("path").cast("array<bigint>").alias("path"))
