"""Odd values that must neither stop a job nor change their meaning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.functions.jsontext import is_json_object
from eventide.operators.routing import unwrap_envelope
from eventide.plans.logins import login_quarantine
from eventide.sinks.keyed_table import KeyedTable
from eventide.sinks.writers import write_delimited
from eventide.sources.jsontable import read_json_table


def values(spark, *texts):
    return spark.createDataFrame([(t,) for t in texts], "value string")


def test_only_whole_json_objects_pass(spark):
    texts = ['{"a":1}', ' {"a":"it\'s"} ', '{"a":1},0] junk', "{'a':1}", '{"a":1} x', "[1]", "", None]
    got = values(spark, *texts).select(is_json_object("value")).collect()
    assert [r[0] for r in got] == [True, True] + [False] * 6


def test_an_envelope_message_must_be_a_string(spark):
    clean, dirty = unwrap_envelope(values(spark, '{"message":"{\\"a\\":1}"}', '{"message":{"a":1}}'))
    assert [r.message for r in clean.collect()] == ['{"a":1}']
    assert dirty.count() == 1


def test_nested_fields_take_their_declared_type(spark):
    schema = StructType.fromDDL("a struct<id:bigint,n:int>")
    table = read_json_table(values(spark, '{"a":{"id":"7","n":"x"}}'), schema)
    assert table.schema["a"].dataType.simpleString() == "struct<id:bigint,n:int>"
    assert table.first().a.asDict() == {"id": 7, "n": None}


def test_a_time_beyond_all_calendars_is_quarantined(spark):
    rows = [("t", 0, i, dt.datetime(2026, 5, 1), f"7,1.2.3.4,fail,{ms}")
            for i, ms in enumerate(("99999999999999999", "1777600000000"))]
    log = spark.createDataFrame(
        rows, "topic string, src_partition int, src_offset long, src_ts timestamp, value string")
    assert [(r.src_offset, r.problem) for r in login_quarantine(log).collect()] == [(0, "bad_time")]


def test_delimited_files_keep_white_space(spark, tmp_path):
    write_delimited(values(spark, "\tx ").withColumn("n", F.lit(1)), f"{tmp_path}/out", sep="|")
    assert [r.value for r in spark.read.text(f"{tmp_path}/out").collect()] == ["\tx |1"]


def test_a_keyed_table_reads_as_before_a_version(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/table", ["k"], "seq", buckets=2)
    for version, value in enumerate("ab"):
        table.apply(spark.createDataFrame([(1, version, value)], "k int, seq int, v string"), version)
    assert [(r.v) for r in table.read(before=1).collect()] == ["a"]
    assert table.read(before=0) is None and table.read().first().v == "b"
