"""Change-data-capture envelopes: parse, route by source table, and apply to a keyed table.

An envelope is a JSON object with ``data`` (the changed rows), ``old`` (prior
values of the changed fields), ``database``, ``table``, ``type`` and ``isDdl``.
Rows are parsed as ``map<string,string>`` rather than structs so that a field
that is absent stays distinguishable from one that is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.jsontext import is_json_object
from eventide.operators.rows import keep_rows

ENVELOPE_SCHEMA = ("data ARRAY<MAP<STRING, STRING>>, old ARRAY<MAP<STRING, STRING>>, "
                   "database STRING, `table` STRING, type STRING, es STRING, ts STRING, "
                   "isDdl STRING")
CHANGE_OPS = ("INSERT", "UPDATE", "DELETE")


def parse_envelopes(records: DataFrame, *fields: str) -> DataFrame:
    """Parse topic records into envelope columns; ``is_envelope`` marks JSON objects.

    Adds ``env`` (the parsed struct, null when the value is not a JSON object). ``fields``
    declares further fields to read, such as ``pkNames ARRAY<STRING>``.
    """
    schema = ", ".join([ENVELOPE_SCHEMA, *fields])
    return (records.withColumn("is_envelope", is_json_object(F.col("value")))
            .withColumn("env", F.when(F.col("is_envelope"), F.from_json("value", schema))))


def envelope_quarantine(records: DataFrame) -> DataFrame:
    """Records whose value is not a JSON object, unchanged."""
    return keep_rows(records, ~is_json_object(F.col("value")))


def is_data_change() -> Column:
    """Predicate: the envelope inserts, updates or deletes rows (case ignored) and is not DDL."""
    not_ddl = F.coalesce(F.lower(F.col("env.isDdl")) != "true", F.lit(True))
    return not_ddl & F.upper(F.col("env.type")).isin(*CHANGE_OPS)


def for_table(envelopes: DataFrame, database: str, table: str, ignore_case: bool = True
              ) -> Column:
    """Predicate: the envelope comes from ``database.table`` and is not DDL."""
    db, tb = F.col("env.database"), F.col("env.table")
    if ignore_case:
        db, tb, database, table = F.lower(db), F.lower(tb), database.lower(), table.lower()
    not_ddl = F.coalesce(F.lower(F.col("env.isDdl")) != "true", F.lit(True))
    return (db == database) & (tb == table) & not_ddl


def change_rows(envelopes: DataFrame, database: str, table: str) -> DataFrame:
    """One row per element of ``data`` of insert, update and delete envelopes of a table.

    Returns the record columns, ``op`` (upper-case type), ``pos`` (0-based
    position in ``data``), ``row`` (the element as a map) and ``es``.
    """
    ops = keep_rows(envelopes, F.col("is_envelope") & for_table(envelopes, database, table)
                    & F.upper(F.col("env.type")).isin(*CHANGE_OPS))
    return ops.select("topic", "src_partition", "src_offset", "src_ts",
                      F.upper(F.col("env.type")).alias("op"),
                      F.col("env.es").alias("es"),
                      F.posexplode("env.data").alias("pos", "row"))


def field(row: Column | str, name: str) -> Column:
    """Value of one field of a change row (a map); null when absent."""
    row = F.col(row) if isinstance(row, str) else row
    return F.try_element_at(row, F.lit(name))


def apply_changes(changes: DataFrame, key: str, order: Sequence[str], columns: Sequence[str],
                  base: DataFrame | None = None) -> DataFrame:
    """Current rows after applying ordered changes on top of an optional base table.

    ``changes`` has ``key``, ``op``, the ``order`` columns and ``columns``;
    insert and update replace the whole row, delete removes it, and the last
    change per key wins. ``base`` rows (``key`` and ``columns``) come before
    every change. One partial aggregate per key: no window, no self-join, and
    a key's many changes are reduced inside each task before the shuffle.
    Returns ``key``, ``columns`` and the winning change's ``order`` columns
    (null for untouched base rows).
    """
    payload = F.struct(F.col("op"), *[F.col(c) for c in columns])
    rank = F.struct(F.lit(1).alias("_src"), *[F.col(c) for c in order])
    versions = changes.select(key, rank.alias("_rank"), payload.alias("_p"),
                              F.struct(*[F.col(c) for c in order]).alias("_o"))
    if base is not None:
        base_rank = F.struct(F.lit(0).alias("_src"),
                             *[F.lit(None).cast(t).alias(c) for c, t in
                               [(c, changes.schema[c].dataType.simpleString()) for c in order]])
        base_payload = F.struct(F.lit("BASE").alias("op"), *[F.col(c) for c in columns])
        base_order = F.struct(*[F.lit(None).cast(changes.schema[c].dataType).alias(c)
                                for c in order])
        versions = versions.unionByName(base.select(key, base_rank.alias("_rank"),
                                                    base_payload.alias("_p"),
                                                    base_order.alias("_o")))
    latest = versions.groupBy(key).agg(F.max_by(F.struct("_p", "_o"), "_rank").alias("_w"))
    return (latest.where(F.col("_w._p.op") != "DELETE")
            .select(key, *[F.col(f"_w._p.{c}").alias(c) for c in columns],
                    *[F.col(f"_w._o.{c}").alias(c) for c in order]))
