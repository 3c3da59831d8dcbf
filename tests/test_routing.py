"""Routing helpers, delimited parsing, changelogs and named step sequences."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.operators.changelog import aggregate_changelog
from eventide.operators.patterns import match_sequence
from eventide.operators.routing import (parse_delimited, quarantine_json, route_by_owner,
                                        unwrap_envelope)

EPOCH = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def test_quarantine_json_splits_clean_and_dirty(spark):
    df = spark.createDataFrame([(v,) for v in ["{}", "{bad", "[1]", ""]], "value string")
    clean, dirty = quarantine_json(df)
    assert [r[0] for r in clean.collect()] == ["{}"]
    assert sorted(r[0] for r in dirty.collect()) == ["", "[1]", "{bad"]


def test_unwrap_envelope_needs_both_levels(spark):
    rows = ['{"message": "{\\"a\\": 1}"}', '{"message": "{cut"}', '{"other": 1}', "nope"]
    clean, dirty = unwrap_envelope(spark.createDataFrame([(v,) for v in rows], "value string"))
    assert [r["message"] for r in clean.collect()] == ['{"a": 1}']
    assert dirty.count() == 3


def test_route_by_owner_treats_blank_as_public(spark):
    df = spark.createDataFrame([("w1",), (None,), ("",), ("\t",), (" x ",)], "owner string")
    private, public = route_by_owner(df, "owner")
    assert sorted(r[0] for r in private.collect()) == [" x ", "w1"]
    assert public.count() == 3


def test_parse_delimited_modes(spark):
    lines = ["1,ip,fail,1000", "x,ip,fail,1000", "1,ip,fail", "2,ip,ok,2000,extra", "", "+3,a,b,-4"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    cols = [("user_id", "bigint"), ("ip", "string"), ("state", "string"), ("ms", "bigint")]
    quarantined = {r["value"]: r["problem"] for r in parse_delimited(df, cols).collect()}
    assert quarantined["1,ip,fail,1000"] is None
    assert quarantined["x,ip,fail,1000"] == "bad_user_id"
    assert quarantined["1,ip,fail"] == "too_few_fields"
    assert quarantined["2,ip,ok,2000,extra"] is None
    assert quarantined[""] == "too_few_fields"
    assert quarantined["+3,a,b,-4"] is None
    assert parse_delimited(df, cols, on_error="drop").count() == 3
    with pytest.raises(Exception):
        parse_delimited(df, cols, on_error="fail").collect()


def test_changelog_retracts_then_adds(spark):
    df = spark.createDataFrame([("k", 0, 5), ("k", 1, 7)], "k string, i int, v int")
    out = aggregate_changelog(df, ["k"], ["i"], "v", F.lit(0))
    got = [(r["is_add"], r["total"]) for r in out.orderBy("i", "step").collect()]
    assert got == [(True, 5), (False, 5), (True, 12)]
    adds = aggregate_changelog(df, ["k"], ["i"], "v", F.lit(0), adds_only=True)
    assert sorted(r["total"] for r in adds.collect()) == [5, 12]


def test_match_sequence_on_adjacent_rows(spark):
    events = [(1, 0, "fail"), (1, 3, "fail"), (1, 4, "success"), (1, 5, "fail"), (1, 20, "fail"),
              (2, 0, "fail"), (2, 9, "fail"), (2, 10, "fail")]
    rows = [(u, EPOCH + dt.timedelta(seconds=s), i, st) for i, (u, s, st) in enumerate(events)]
    df = spark.createDataFrame(rows, "user_id long, ts timestamp, src_offset long, state string")
    fail = F.col("state") == "fail"
    out = match_sequence(df, ["user_id"], "ts", ["ts", "src_offset"],
                         [("begin", fail), ("next", fail)], 10, carry=["src_offset"])
    got = sorted((r["user_id"], r["begin_src_offset"], r["next_src_offset"]) for r in out.collect())
    assert got == [(1, 0, 1), (2, 5, 6), (2, 6, 7)]


def test_read_json_table_types_and_tolerates_junk(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from eventide.sources.jsontable import read_json_table

    rows = ['{"id": "7", "name": "a"}', '{"id": 8}', '{"name": "b"}', '{"id": "x"}', "junk"]
    schema = StructType([StructField("id", LongType()), StructField("name", StringType())])
    out = read_json_table(spark.createDataFrame([(v,) for v in rows], "value string"), schema,
                          view_name="messages")
    assert sorted((tuple(r) for r in out.collect()), key=str) == sorted(
        [(7, "a"), (8, None), (None, "b"), (None, None)], key=str)
    assert spark.sql("SELECT count(*) FROM messages").first()[0] == 4
