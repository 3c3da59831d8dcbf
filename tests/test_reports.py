"""Small hand-made cases for the weekly, daily and audit reports, with the expected rows written out."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from eventide.operators.quantiles import exact_quantiles
from eventide.plans import communities
from eventide.plans.audit import broken_changes, keyed_changes
from eventide.plans.clickstream import retention
from eventide.plans.scorecard import busy_time


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_quantiles_equal_a_sorted_list(spark):
    rng = random.Random(5)
    values = {"a": [rng.randrange(-200_000, 200_000) for _ in range(1001)],
              "b": [7] * 50 + [1_000_000_000_000], "c": [-1]}
    rows = [(k, v) for k, vs in values.items() for v in vs] + [("a", None), ("nulls", None)]
    counts = (spark.createDataFrame(rows, "k string, v long").groupBy("k", "v")
              .agg(F.count(F.lit(1)).alias("n")))
    percents = {"low": 1, "half": 50, "high": 99, "all": 100}
    found = exact_quantiles(counts, ["k"], "v", "n", percents)
    assert _rows(found) == [(k, *[sorted(vs)[-(-p * len(vs) // 100) - 1] for p in percents.values()])
                            for k, vs in sorted(values.items())]


def _changes(spark, *envelopes):
    """Made-up change records of one table, in order."""
    rows = [("ods", 0, at, json.dumps({"database": "Shop", "table": "t", "pkNames": ["id"], **e}))
            for at, e in enumerate(envelopes)]
    return spark.createDataFrame(
        rows + rows[:2], "topic string, src_partition int, src_offset long, value string")


def test_audit_names_what_is_wrong(spark):
    log = _changes(
        spark,
        {"type": "UPDATE", "data": [{"id": "1", "a": "x"}], "old": [{"a": "w"}]},
        {"type": "update", "data": [{"id": "1", "a": "y", "b": "2"}], "old": [{"a": "x", "b": None}]},
        {"type": "UPDATE", "data": [{"id": "1", "a": "z", "b": "3"}], "old": [{"b": "1", "a": "q"}]},
        {"type": "INSERT", "data": [{"id": "1"}, {"id": "2"}]},
        {"type": "DELETE", "data": [{"id": "1"}]},
        {"type": "UPDATE", "data": [{"id": "1"}], "old": [{"a": "none"}]},
        {"type": "INSERT", "data": [{"id": None}], "pkNames": ["id"]},
        {"type": "INSERT", "data": [{"id": "2"}], "pkNames": None},
        {"type": "INSERT", "data": [{"id": "2"}], "isDdl": True})
    found = [(r.src_offset, r.change_pos, r.op, r.row_id, r.problem, r.fields)
             for r in broken_changes(keyed_changes(log)).orderBy("src_offset").collect()]
    assert found == [(2, 0, "update", ["1"], "old_differs", ["a", "b"]),
                     (3, 0, "insert", ["1"], "row_exists", []),
                     (5, 0, "update", ["1"], "row_deleted", [])]


def test_busy_time_counts_overlaps_once(spark):
    def at(day, hour, second=0):
        return dt.datetime(2026, 5, day, hour, 0, second, tzinfo=dt.timezone(dt.timedelta(hours=8)))

    periods = [("w", at(1, 9), at(1, 11)), ("w", at(1, 10), at(1, 12)), ("w", at(1, 9), at(1, 10)),
               ("w", at(1, 23), at(3, 1)), ("w", at(4, 1), at(4, 1)), ("w", at(4, 2), at(4, 1)),
               ("w", at(4, 1), None), ("v", at(1, 0), at(2, 0))]
    found = busy_time(spark.createDataFrame(periods, "worker_key string, start timestamp, end timestamp"))
    day = [None, *[dt.date(2026, 5, d) for d in (1, 2, 3)]]
    assert _rows(found) == [("v", day[1], 1, 86400), ("w", day[1], 4, 4 * 3600),
                            ("w", day[2], 1, 86400), ("w", day[3], 1, 3600)]


def test_retention_goes_by_day_not_arrival(spark):
    visits = [("pc", "a", dt.date(2026, 5, 3)), ("pc", "a", dt.date(2026, 5, 1)),
              ("pc", "a", dt.date(2026, 5, 1)), ("pc", "b", dt.date(2026, 5, 1)),
              ("wap", "a", dt.date(2026, 5, 3))]
    found = retention(spark.createDataFrame(visits, "channel string, visitor_key string, day date"))
    assert _rows(found) == [("pc", dt.date(2026, 5, 1), 0, 2, 2, 1.0),
                            ("pc", dt.date(2026, 5, 1), 2, 2, 1, 0.5),
                            ("wap", dt.date(2026, 5, 3), 0, 1, 1, 1.0)]


def test_busy_phones_are_paired_in_blocks(spark, monkeypatch):
    viewers = [("p", f"c{i}") for i in range(9)] + [("q", "c1"), ("q", "c2"), ("r", "c3")]
    df = spark.createDataFrame(viewers, "phone string, community string")
    whole = _rows(communities.shared_viewers(df))
    monkeypatch.setattr(communities, "PAIR_BLOCK", 2)
    assert _rows(communities.shared_viewers(df)) == whole
    assert len(whole) == 36 and ("c1", "c2", 2) in whole
