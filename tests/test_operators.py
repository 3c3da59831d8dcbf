"""Operators against small hand-built rows and plain-Python models."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.operators.cdc import apply_changes
from eventide.operators.hierarchy import ancestry, flatten_three_levels
from eventide.operators.patterns import consecutive_matches
from eventide.operators.sequence import arrival_watermark, keyed_positions
from eventide.operators.state import first_seen_ttl, floored_counter
from eventide.operators.windows import count_window_sums, max_window_sum
from eventide.plans.logins import failure_bursts, session_stats, window_stats
from eventide.plans.warehouse import memo_deltas

EPOCH = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
SLOW = settings(max_examples=8, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])


def ts(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


# -- keyed positions ---------------------------------------------------------

@SLOW
@given(st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b"]),
                          st.integers(0, 50), st.integers(-3, 3)), min_size=1, max_size=40),
       st.integers(1, 20), st.booleans())
def test_keyed_positions_match_a_sorted_scan(spark, rows, width, read_twice):
    data = [(k, t, i, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k string, t int, i int, v int").withColumn(
        "b", F.floor(F.col("t") / width))
    got = {r["i"]: (r["row_no"], r["v_upto"], r["v_before"])
           for r in keyed_positions(df, ["k"], ["t", "i"], "b", sums=["v"], maxes=["v"],
                                    read_twice=read_twice).collect()}
    for key in {k for k, *_ in data}:
        mine = sorted((t, i, v) for k, t, i, v in data if k == key)
        total, best = 0, None
        for n, (_, i, v) in enumerate(mine, 1):
            total += v
            assert got[i] == (n, total, best)
            best = v if best is None else max(best, v)


# -- count windows -------------------------------------------------------------

def _series(spark, values):
    rows = [("p", i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "k string, i int, v int")


def test_sliding_count_window_fires_every_second_row(spark):
    df = _series(spark, list(range(1, 8)))
    out = count_window_sums(df, ["k"], ["i"], "v", F.floor(F.col("i") / 3), 5, 2)
    assert [r["window_sum"] for r in out.orderBy("row_no").collect()] == [3, 10, 20]


def test_tumbling_count_window_skips_incomplete_last_group(spark):
    df = _series(spark, [1, 2, 3, 4, 5])
    out = count_window_sums(df, ["k"], ["i"], "v", F.lit(0), 2, 2, partial=False)
    assert [r["window_sum"] for r in out.orderBy("row_no").collect()] == [3, 7]


@pytest.mark.parametrize("values,expected", [([10, 20, 30, 15, 23, 12], 68),
                                             ([-5, -1, -2, -3], -6)])
def test_max_window_sum(spark, values, expected):
    out = max_window_sum(_series(spark, values), ["k"], ["i"], "v", F.floor(F.col("i") / 2), 3)
    assert out.first()["max_sum"] == expected


# -- floored counter -------------------------------------------------------------

def _counter_model(deltas):
    value, out = 0, []
    for d in deltas:
        value = (d if d > 0 else 0) if value == 0 else max(0, value + d)
        out.append(value)
    return out


def test_floored_counter_golden(spark):
    deltas = [-1, 1, 1, -1, -1, -1, 1]
    df = spark.createDataFrame([("k", i, d) for i, d in enumerate(deltas)], "k string, i int, d int")
    out = floored_counter(df, ["k"], ["i"], "d", F.floor(F.col("i") / 2))
    assert [r["value"] for r in out.orderBy("i").collect()] == [0, 1, 2, 1, 0, 0, 1]


@SLOW
@given(st.lists(st.integers(-4, 4), min_size=1, max_size=30), st.integers(1, 6))
def test_floored_counter_matches_store_rule(spark, deltas, width):
    df = spark.createDataFrame([("k", i, d) for i, d in enumerate(deltas)], "k string, i int, d int")
    out = floored_counter(df, ["k"], ["i"], "d", F.floor(F.col("i") / width))
    assert [r["value"] for r in out.orderBy("i").collect()] == _counter_model(deltas)


# -- first seen with a time to live ---------------------------------------------

def _ttl_model(times, ttl):
    passed, last = [], None
    for t in sorted(times):
        if last is None or t - last >= ttl:
            passed.append(t)
            last = t
    return passed


@pytest.mark.parametrize("rows_at_once", [5, 6])
def test_first_seen_ttl_golden(spark, rows_at_once):
    hours = [0, 20, 24, 30, 47, 48]
    df = spark.createDataFrame([("p", ts(h * 3600), i) for i, h in enumerate(hours)],
                               "k string, t timestamp, i int")
    out = first_seen_ttl(df, "k", "t", ["i"], 86400, rows_at_once=rows_at_once)
    assert sorted(r["i"] for r in out.collect()) == [0, 2, 5]
    last = spark.createDataFrame([("p", ts(6 * 3600)), ("q", ts(0))], "k string, t timestamp")
    out = first_seen_ttl(df, "k", "t", ["i"], 86400, last, rows_at_once)
    assert sorted(r["i"] for r in out.collect()) == [3]


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 100)), min_size=1,
                max_size=25))
def test_first_seen_ttl_matches_chain(spark, rows):
    df = spark.createDataFrame([(k, ts(h * 3600), i) for i, (k, h) in enumerate(rows)],
                               "k string, t timestamp, i int")
    got = {(r["k"], r["t"]) for r in first_seen_ttl(df, "k", "t", ["i"], 86400,
                                                        rows_at_once=6).collect()}
    expected = set()
    for key in {k for k, _ in rows}:
        for h in _ttl_model({h for k, h in rows if k == key}, 24):
            expected.add((key, ts(h * 3600)))
    assert {(k, t.astimezone(dt.timezone.utc)) for k, t in got} == expected


# -- patterns ----------------------------------------------------------------------

def _logins(spark, events):
    rows = [(u, ts(s), i, state) for i, (u, s, state) in enumerate(events)]
    return spark.createDataFrame(rows, "user_id long, ts timestamp, src_offset long, state string")


def _runs(spark, events, times, within):
    df = _logins(spark, events)
    out = consecutive_matches(df, ["user_id"], "ts", ["ts", "src_offset"],
                              F.col("state") == "fail", times, within, carry=["src_offset"])
    return sorted((r["user_id"], r["first_src_offset"], r["last_src_offset"]) for r in out.collect())


def test_overlapping_failure_runs(spark):
    assert _runs(spark, [(1, s, "fail") for s in (0, 1, 2, 3)], 3, 10) == [(1, 0, 2), (1, 1, 3)]
    assert _runs(spark, [(1, s, "fail") for s in (0, 5, 10)], 3, 10) == []


def test_two_within_five_seconds_golden(spark):
    base = 1597905200
    events = [(1, base + 34, "fail"), (1, base + 35, "success"), (2, base + 36, "fail"),
              (2, base + 37, "fail"), (2, base + 38, "fail"), (3, base + 39, "fail"),
              (3, base + 40, "success")]
    events = [(u, s - base, st_) for u, s, st_ in events]
    assert _runs(spark, events, 2, 5) == [(2, 2, 3), (2, 3, 4)]


@SLOW
@given(st.lists(st.tuples(st.integers(1, 2), st.integers(0, 60), st.booleans()),
                min_size=1, max_size=30))
def test_failure_runs_match_a_scan(spark, rows):
    events = [(u, s + i / 1000, "fail" if f else "success") for i, (u, s, f) in enumerate(rows)]
    expected = []
    for user in {u for u, *_ in events}:
        mine = sorted((s, i, state) for i, (u, s, state) in enumerate(events) if u == user)
        for j in range(2, len(mine)):
            window = mine[j - 2:j + 1]
            if all(x[2] == "fail" for x in window) and window[2][0] - window[0][0] < 10:
                expected.append((user, window[0][1], window[2][1]))
    assert _runs(spark, events, 3, 10) == sorted(expected)


# -- watermarks, time windows and sessions --------------------------------------

def test_window_stats_drop_rows_of_closed_windows(spark):
    # Arrival batches of event seconds [1] [9] [9] [1,5] [40] [41].
    seconds = [1, 9, 9, 1, 5, 40, 41]
    rows = [(1, ts(s), ts(100 + i), 0, i) for i, s in enumerate(seconds)]
    df = spark.createDataFrame(rows, "user_id long, ts timestamp, src_ts timestamp, "
                                     "src_partition int, src_offset long")
    got = {(r["window_start"].astimezone(dt.timezone.utc), r["n"])
           for r in window_stats(df, 4, 3).collect()}
    assert got == {(ts(0), 1), (ts(4), 1), (ts(8), 2), (ts(40), 2)}


def test_arrival_watermark_uses_only_earlier_rows(spark):
    rows = [(ts(s), ts(i), 0, i) for i, s in enumerate([5, 1, 9, 2])]
    df = spark.createDataFrame(rows, "ts timestamp, src_ts timestamp, src_partition int, "
                                     "src_offset long")
    out = arrival_watermark(df, "ts", ["src_ts", "src_partition", "src_offset"], "src_ts", 2,
                            bucket_seconds=2)
    marks = [r["watermark"] for r in out.orderBy("src_offset").collect()]
    assert marks[0] is None
    assert [m.astimezone(dt.timezone.utc) for m in marks[1:]] == [ts(3), ts(3), ts(7)]


def test_failure_bursts_report_every_window(spark):
    rows = [(ts(s), "fail") for s in (100, 101, 102)]
    df = spark.createDataFrame(rows, "src_ts timestamp, state string")
    starts = sorted(r["window_start"].astimezone(dt.timezone.utc)
                    for r in failure_bursts(df).collect())
    assert starts == [ts(s) for s in range(93, 101)]


def test_sessions_merge_rows_one_gap_apart(spark):
    rows = [(1, ts(s), 0, i, "fail") for i, s in enumerate((0, 10, 20.001))]
    df = spark.createDataFrame(rows, "user_id long, src_ts timestamp, src_partition int, "
                                     "src_offset long, state string")
    assert sorted(r["attempts"] for r in session_stats(df).collect()) == [1, 2]


def test_sessions_go_on_across_hours_and_shuffle_rows_once(spark, capsys):
    times = [(7, 3590, "fail"), (7, 3598, "ok"), (7, 3598, "ok"), (7, 3605, "ok"), (7, 3616, "fail"),
             (7, 7190, "ok"), (7, 7200, "ok"), (7, 99_000, "ok"), (8, 3600, None), (8, 3600, "fail"),
             (7, None, "fail"), (9, None, "ok"), (None, 3600, "ok")]
    rows = [(None if t is None else ts(t), 0, i, user, state)
            for i, (user, t, state) in enumerate(times)]
    sums = session_stats(spark.createDataFrame(
        rows, "src_ts timestamp, src_partition int, src_offset int, user_id long, state string"))

    assert sorted((r.user_id, r.session_start.timestamp(), r.session_end.timestamp(), r.attempts,
                   r.failures) for r in sums.collect()) == [
        (user, ts(first).timestamp(), ts(last + 10).timestamp(), attempts, failures)
        for user, first, last, attempts, failures in [
            (7, 3590, 3605, 4, 1), (7, 3616, 3616, 1, 1), (7, 7190, 7200, 2, 0),
            (7, 99_000, 99_000, 1, 0), (8, 3600, 3600, 2, 1)]]

    capsys.readouterr()
    sums.explain()
    way_of_rows = capsys.readouterr().out.split("Scan")[0]  # joined tables are listed below it
    shuffles = re.findall(r"hashpartitioning\((.*?), \d+\)", way_of_rows)
    assert [re.sub(r"#\d+L?", "", keys) for keys in shuffles] == [
        "user_id, session_no", "user_id, _bucket"]


# -- change data -------------------------------------------------------------------

def test_apply_changes_last_change_wins(spark):
    rows = [("1", 0, "INSERT", "a"), ("1", 1, "UPDATE", "b"), ("2", 2, "INSERT", "x"),
            ("2", 3, "DELETE", "x"), ("3", 4, "UPDATE", "c")]
    df = spark.createDataFrame(rows, "k string, seq int, op string, v string")
    out = apply_changes(df, "k", ["seq"], ["v"])
    assert sorted((r["k"], r["v"]) for r in out.collect()) == [("1", "b"), ("3", "c")]


def test_base_rows_come_before_changes(spark):
    base = spark.createDataFrame([("1", "old"), ("9", "kept")], "k string, v string")
    changes = spark.createDataFrame([("1", 0, "UPDATE", "new")], "k string, seq int, op string, v string")
    out = apply_changes(changes, "k", ["seq"], ["v"], base=base)
    assert sorted((r["k"], r["v"]) for r in out.collect()) == [("1", "new"), ("9", "kept")]


def _memo_record(offset, op, data, old=None, database="crm", table="worker_memo"):
    value = json.dumps({"data": [data], "old": old, "database": database, "table": table,
                        "type": op, "isDdl": False})
    return ("ods-binlog", 0, offset, ts(offset), value)


def test_memo_tag_deltas_golden(spark):
    memo = {"id_path": "1.2", "worker_id": "W1", "start_time": "2026-05-01 10:00:00",
            "end_time": ""}
    records = [
        _memo_record(0, "INSERT", {**memo, "other2": "1,13,22"}),
        _memo_record(1, "UPDATE", {**memo, "other2": "17,22"}, old=[{"other2": "13"}]),
        _memo_record(2, "UPDATE", {**memo, "other2": "22"}, old=[{"start_time": None}]),
        _memo_record(3, "UPDATE", {**memo, "other2": "13", "end_time": "2024-01-01"}),
        _memo_record(4, "DELETE", {**memo, "other2": "13"}),
    ]
    df = spark.createDataFrame(records, "topic string, src_partition int, src_offset long, "
                                        "src_ts timestamp, value string")
    got = [(r["src_offset"], r["tag"], r["delta"])
           for r in memo_deltas(df).orderBy("src_offset", "delta_pos").collect()]
    assert got == [(0, "13", 1), (0, "22", 1), (1, "17", 1), (1, "17,22", 1), (1, "13", -1),
                   (2, "22", 1), (3, "13", -1)]


# -- hierarchies -----------------------------------------------------------------------

def test_flatten_needs_a_grandparent(spark):
    nodes = spark.createDataFrame([(1, "P", 0), (2, "C", 1), (3, "D", 2), (4, "X", 99)],
                                  "id long, name string, pid long")
    rows = [tuple(r) for r in flatten_three_levels(nodes).collect()]
    assert rows == [(3, "D", 2, "C", 1, "P")]


def test_ancestry_stops_at_missing_parent_and_cycles(spark):
    nodes = spark.createDataFrame([(1, "P", 0), (2, "C", 1), (3, "D", 2), (7, "A", 8), (8, "B", 7)],
                                  "id long, name string, pid long")
    got = {r["area_id"]: (r["root_id"], r["depth"], list(r["path"])) for r in ancestry(nodes).collect()}
    assert got[1] == (1, 0, [1])
    assert got[3] == (1, 2, [3, 2, 1])
    assert got[7] == (8, 1, [7, 8])


def test_random_hierarchy_depths(spark):
    rnd = random.Random(7)
    rows = [(1, "root", 0)] + [(i, f"n{i}", rnd.randint(1, i - 1)) for i in range(2, 40)]
    nodes = spark.createDataFrame(rows, "id long, name string, pid long")
    parent = {i: p for i, _, p in rows}
    got = {r["area_id"]: r["depth"] for r in ancestry(nodes).collect()}
    for i in parent:
        depth, cur = 0, i
        while parent[cur] in parent:
            cur, depth = parent[cur], depth + 1
        assert got[i] == depth
