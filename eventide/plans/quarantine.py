"""Malformed records of every topic, unchanged, for repair and replay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.jsontext import is_json_object
from eventide.functions.text import DOUBLE_PIPE, SOH, split_fields
from eventide.operators.rows import keep_rows
from eventide.plans.logins import login_quarantine
from eventide.plans.views import view_json
from eventide.sources.topics import once_per_record, read_table

RECORD = ("topic", "src_partition", "src_offset", "value")


def malformed(records: DataFrame, well_formed: Column) -> DataFrame:
    """Each delivered record that is not ``well_formed`` (null counts as not), once."""
    return once_per_record(keep_rows(records.select(*RECORD),
                                     ~F.coalesce(well_formed, F.lit(False))))


def _hit() -> Column:
    return ((F.size(split_fields("value", SOH)) == 20)
            | (F.size(split_fields("value", DOUBLE_PIPE)) >= 8))


def _beacon() -> Column:
    return F.size(split_fields(F.try_url_decode(F.col("value")), SOH)) >= 3


# Malformed records of each topic table. What the fields say makes no record malformed.
MALFORMED = {
    # Web hits have 20 fields and app hits at least 8, beacons decode to at least 3.
    "access_log": lambda records: malformed(records, _hit()),
    "track_log": lambda records: malformed(records, _beacon()),
    # Change and view records are one JSON object; a shipped view holds another as its message.
    "binlog": lambda records: malformed(records, is_json_object("value")),
    "view_log": lambda records: malformed(
        records, is_json_object(view_json(F.col("topic"), F.col("value")))),
    "login_log": lambda records: login_quarantine(records).select(*RECORD),
}


def topic_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of all five topics whose layout cannot be read."""
    return reduce(DataFrame.unionByName,
                  [rows(read_table(spark, tables_dir, name)) for name, rows in MALFORMED.items()])
