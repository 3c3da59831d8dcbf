"""Column helpers: JVM split rules, JSON checks, report rules and local time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventide.functions import localtime as lt
from eventide.functions.jsontext import is_json_object
from eventide.functions.reports import report_id, report_type
from eventide.functions.text import (DOUBLE_PIPE, SPACE, between_markers,
                                     split_fields)
from eventide.plans.clickstream import reporting_periods


def _one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_split_follows_jvm_rules(spark):
    df = _one_col(spark, ["a  b ", "", " ", "a,b,,", ",,", None])
    got = [r[0] for r in df.select(split_fields("v", SPACE)).collect()]
    assert got[0] == ["a", "", "b"]
    assert got[1] == [""]
    assert got[2] == []
    commas = [r[0] for r in df.select(split_fields("v", ",")).collect()]
    assert commas[3] == ["a", "b"]
    assert commas[4] == []
    assert got[5] is None


def test_split_on_two_pipes_scans_left_to_right(spark):
    df = _one_col(spark, ["a|||", "a||||", "||b"])
    got = [r[0] for r in df.select(split_fields("v", DOUBLE_PIPE)).collect()]
    assert got == [["a", "|"], ["a"], ["", "b"]]


def test_json_object_check(spark):
    values = ["{}", "{bad", "[1]", "", '{"a":1} x', '{"a":1}{"b":2}', ' {"a": "x"} ', None]
    got = [r[0] for r in _one_col(spark, values).select(is_json_object("v")).collect()]
    assert got == [True, False, False, False, False, False, True, False]


def test_report_rules(spark):
    urls = ["https://example.com/analysis/funnel/detail?id=42#&x=1",
            "https://h/analysis/report/toDetail?id=9&uid=7",
            "https://h/analysis/newreport/detail?id=183#/chart",
            "https://h/analysis/retained/detail?id=5&t=1",
            "https://h/analysis/other?id=5"]
    df = _one_col(spark, urls).select(report_type(F.col("v")).alias("t"),
                                      report_id(F.col("v")).alias("i"))
    assert [tuple(r) for r in df.collect()] == [
        ("funnel", "42"), ("event_tracking", "9"), ("self_service", "183/chart"),
        ("retention", "5"), (None, "5")]


def test_between_markers(spark):
    df = _one_col(spark, ["/c?ev=pv&wid=W1&mac=M&loc=u?a=1&loc=x", "/c?ev=pv&loc=only"])
    got = df.select(between_markers("v", "&loc=", "&loc=").alias("u"),
                    between_markers("v", "&wid=", "&mac=").alias("w")).collect()
    assert tuple(got[0]) == ("u?a=1", "W1")
    assert tuple(got[1]) == ("only", None)


def test_local_time_fields(spark):
    df = _one_col(spark, ["2026-05-01 00:00:01", "2026-05-01 09:05:00", "2026-02-30 00:00:00",
                          "2026/05/01 23:59:59"])
    ts = lt.parse_local_any(F.col("v"))
    rows = df.select(lt.local_date(ts).alias("d"), lt.local_hour_label(ts).alias("h"),
                     lt.local_hour_label(ts, hours_back=1).alias("p"),
                     lt.seconds_to_local_midnight(ts).alias("s")).collect()
    assert tuple(rows[0]) == (dt.date(2026, 5, 1), "2026-05-01 00", "2026-04-30 23", 86399)
    assert tuple(rows[1])[1] == "2026-05-01 09"
    assert tuple(rows[2]) == (None, None, None, None)
    assert tuple(rows[3])[3] == 1


def test_reporting_periods_never_pass_as_of():
    periods = dict((n, (lo, hi)) for n, lo, hi in reporting_periods(dt.date(2026, 5, 28)))
    assert periods["last_7_days"] == (dt.date(2026, 5, 21), dt.date(2026, 5, 28))
    assert periods["last_3_months"][0] == dt.date(2026, 2, 28)
    assert periods["month_05"] == (dt.date(2026, 5, 1), dt.date(2026, 5, 28))
    assert periods["quarter_2"] == (dt.date(2026, 4, 1), dt.date(2026, 5, 28))
    assert "month_06" not in periods and "quarter_3" not in periods
    march_end = dict((n, (lo, hi)) for n, lo, hi in reporting_periods(dt.date(2026, 3, 31)))
    assert march_end["last_1_month"][0] == dt.date(2026, 2, 28)
