"""Changes of the change log that do not follow from the state their row was in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.operators import cdc
from eventide.operators.rows import keep_rows
from eventide.sources.topics import read_table

ROW = ("database", "table", "row_id")
CHANGE = ("src_partition", "src_offset", "change_pos")


def keyed_changes(binlog: DataFrame) -> DataFrame:
    """Every changed row of any table with its key, its new values and the old ones it names.

    ``row_id`` holds the values of the table's key fields. Changes without a whole key drop.
    """
    records = binlog.select("topic", "src_partition", "src_offset", "value")
    env = cdc.parse_envelopes(records, "pkNames ARRAY<STRING>")
    op = F.lower("env.type")
    kept = keep_rows(env, F.col("is_envelope") & cdc.is_data_change())
    rows = kept.select(
        "topic", "src_partition", "src_offset", F.lower("env.database").alias("database"),
        F.lower("env.table").alias("table"), op.alias("op"), F.col("env.old").alias("_olds"),
        F.col("env.pkNames").alias("_names"), F.posexplode("env.data").alias("change_pos", "data"))
    keyed = rows.select(
        "topic", "src_partition", "src_offset", "change_pos", "database", "table", "op", "data",
        F.get("_olds", F.col("change_pos")).alias("old"),
        F.transform("_names", lambda name: F.try_element_at("data", name)).alias("row_id"))
    return keep_rows(keyed, (F.size("row_id") > 0) & ~F.exists("row_id", lambda v: v.isNull()))


def broken_changes(changes: DataFrame) -> DataFrame:
    """Changes that contradict the one before of the same row, with what is wrong.

    ``row_exists``: an insert of a row that was there. ``row_deleted``: an update or delete of a
    row that was gone. ``old_differs``: an update whose old values are not what the row held;
    ``fields`` names them. A row's first change has no problem.
    """
    # Dealt by row once: dropping copies and looking back both use that partitioning and order.
    once = changes.repartition(*ROW).groupBy(*ROW, *CHANGE).agg(
        *[F.any_value(name).alias(name) for name in ("op", "data", "old")])
    history = Window.partitionBy(*ROW).orderBy(*CHANGE)
    seen = once.select("*", F.lag("op").over(history).alias("_op"),
                       F.lag("data").over(history).alias("_data"))
    differing = F.array_sort(F.filter(F.map_keys("old"), lambda name: ~F.try_element_at(
        "old", name).eqNullSafe(F.try_element_at("_data", name))))
    is_update = (F.col("op") == "update") & (F.col("_op") != "delete")
    fields = F.coalesce(F.when(is_update, differing), F.array().cast("array<string>"))
    problem = (F.when((F.col("op") == "insert") & (F.col("_op") != "delete"), "row_exists")
               .when((F.col("op") != "insert") & (F.col("_op") == "delete"), "row_deleted")
               .when(F.size("fields") > 0, "old_differs"))
    return (keep_rows(seen.withColumn("fields", fields).withColumn("problem", problem)
                      .select(*CHANGE, "database", "table", "op", "row_id", "problem", "fields"),
                      F.col("problem").isNotNull()))


def change_log_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lost or reordered changes of any table, before they spoil the stores built from them."""
    return broken_changes(keyed_changes(read_table(spark, tables_dir, "binlog")))
