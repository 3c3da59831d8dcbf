"""Ordered streaming jobs: batches cut anywhere, and stops between any two writes, change no row."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import spark_rows
from eventide.plans.counters import activity_counters
from eventide.plans.leads import lead_first_visit_routing
from eventide.plans.logins import login_fail_warnings
from eventide.plans.views import sliding_count_window
from eventide.plans.warehouse import city_order_totals
from eventide.sinks.batch_table import BatchTable
from eventide.sources.topics import ARRIVAL_ORDER, POSITION_KEY
from eventide.streaming.activity_counters import ActivityCounters
from eventide.streaming.city_totals import CityTotals
from eventide.streaming.lead_routing import LeadRouting
from eventide.streaming.login_warnings import LoginWarnings, login_fail_warnings_stream
from eventide.streaming.phone_views import CountWindows, RecentListings, recently_viewed_listings

RECORD = "topic string, src_partition int, src_offset long, src_ts timestamp, value string"
START = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


class Stopped(Exception):
    """Raised by the tests in place of a lost process."""


def run_in_batches(job, records, order, cuts, monkeypatch):
    """Process ``records`` in ``order``, cut at shares ``cuts``; every batch stops once on the way.

    The first try ends before the first, second or third write, in turn; a new process repeats it.
    """
    rows = records.withColumn("_row", F.row_number().over(Window.orderBy(*order))).cache()
    ends = [int(rows.count() * share) for share in (0, *cuts, 1)]
    append = BatchTable.append
    for number, (first, last) in enumerate(zip(ends, ends[1:])):
        batch = rows.where((F.col("_row") > first) & (F.col("_row") <= last)).drop("_row")
        writes = iter(range(100))

        def stop(table, *args, **named):
            if next(writes) == number % 3:
                raise Stopped
            return append(table, *args, **named)

        with monkeypatch.context() as stopped, pytest.raises(Stopped):
            stopped.setattr(BatchTable, "append", stop)
            job().process(batch, number)
        job().process(batch, number)
        job().process(batch, number)  # a batch that is already committed
    return job().result()


@pytest.mark.parametrize("make, table, batch_job, order, cuts", [
    (LoginWarnings, "login_log", login_fail_warnings, ARRIVAL_ORDER, (0.2, 0.201, 0.7)),
    (LeadRouting, "view_log", lead_first_visit_routing, ARRIVAL_ORDER, (0.3, 0.31)),
    (ActivityCounters, "binlog", activity_counters, POSITION_KEY, (0.4, 0.75)),
    (CountWindows, "view_log", sliding_count_window, ARRIVAL_ORDER, (0.3,)),
    (RecentListings, "view_log", recently_viewed_listings, ARRIVAL_ORDER, (0.3,)),
    (CityTotals, "binlog", city_order_totals, ARRIVAL_ORDER, (0.3, 0.6)),
])
def test_live_results_equal_the_batch_job(spark, data_root, tmp_path, monkeypatch, make, table, batch_job,
                                          order, cuts):
    tables = os.path.join(data_root, "sf0.001")
    read = lambda name: spark.read.parquet(os.path.join(tables, f"{name}.parquet"))
    given = {ActivityCounters: {"roster": lambda: read("duty_roster")},
             CityTotals: {"area_cells": read("area_cells")}}.get(make, {})
    records = spark.read.parquet(os.path.join(tables, f"{table}.parquet"))
    got = run_in_batches(lambda: make(spark, str(tmp_path), **given), records, order, cuts, monkeypatch)
    expected = batch_job(spark, tables)
    assert spark_rows(expected)[1]
    assert spark_rows(got.select(*expected.columns))[1] == spark_rows(expected)[1]


def test_a_run_of_failures_spans_batches_and_waits_for_the_watermark(spark, tmp_path):
    # Made up: one user's failures at seconds 0, 3 and 1 of event time, then a later record.
    def logins(*rows):
        return spark.createDataFrame([("t", 0, i, START + dt.timedelta(seconds=i), f"7,1.1.1.1,fail,{1000 * s}")
                                      for i, s in rows], RECORD)

    job = LoginWarnings(spark, str(tmp_path))
    job.process(logins((0, 10), (1, 13)), 0)
    job.process(logins((1, 13), (2, 12)), 1)
    assert job.warnings.read().count() == 0
    assert [r.first_offset for r in job.result().collect()] == [0]
    job.process(logins((3, 40)), 2)
    assert [r.first_offset for r in job.warnings.read().collect()] == [0]
    assert job.recent.read().count() == 1


def test_phones_leave_the_state_and_leads_reach_their_topics(spark, tmp_path):
    # Made up phones and views; the third view comes exactly 24 hours after the first.
    def view(offset, hours, value):
        return spark.createDataFrame([("house-view", 0, offset, START + dt.timedelta(hours=hours), value)], RECORD)

    sent = []
    job = LeadRouting(spark, str(tmp_path), publish=lambda leads, topic: sent.extend(
        (topic, r.value) for r in leads.collect()))
    first, owned = '{"phone":"1"}', '{"phone":"1","workerId":"w"}'
    for batch_id, (hours, value) in enumerate([(0, first), (23, first), (24, owned), (60, '{"phone":"2"}'), (61, "[")]):
        job.process(view(batch_id, hours, value), batch_id)
    assert [r.route for r in job.result().orderBy("src_offset").collect()] == [
        "public", "repeat", "private", "public", "dirty"]
    assert sent == [("leads-public", first), ("leads-private", owned), ("leads-public", '{"phone":"2"}')]
    assert [r.phone for r in job.passes.read().collect()] == ["2"]
    assert [r.value for r in job.dirty.read().collect()] == ["["]


def test_the_floor_acts_on_every_delta_of_a_batch(spark, tmp_path):
    # Made up memos of one worker: one that starts, two that end, one that starts again.
    def memo(offset, hours, end):
        row = f'{{"id_path":"a","worker_id":"b","other2":"13","start_time":"x","end_time":"{end}"}}'
        value = f'{{"database":"crm","table":"worker_memo","type":"INSERT","data":[{row}],"old":null}}'
        return ("t", 0, offset, START + dt.timedelta(hours=hours), value)

    roster = spark.createDataFrame([("a-b",)], "worker_key string")
    job = ActivityCounters(spark, str(tmp_path), lambda: roster)
    job.process(spark.createDataFrame([memo(0, 0, "")], RECORD), 0)
    job.process(spark.createDataFrame([memo(1, 1, "2026"), memo(2, 2, "2026"), memo(3, 3, "")], RECORD), 1)
    assert {(r.counter, r.value) for r in job.result().collect()} == {("all", 1), ("bt", 1)}
    assert job.live.read().count() == 2
    job.process(spark.createDataFrame([memo(4, 17, "2026")], RECORD), 2)
    assert job.live.read().count() == 0 and job.result().count() == 2


def test_an_area_that_moves_takes_its_orders_along(spark, tmp_path):
    # Made up: provinces P and Q, city C below P, district 3 below C; then C moves below Q.
    areas = [(1, 0, "P"), (4, 0, "Q"), (2, 1, "C"), (3, 2, "D")]
    cells = spark.createDataFrame([(str(i), "info", name, str(value), START) for i, pid, text in areas
                                   for name, value in (("id", i), ("pid", pid), ("name", text))],
                                  "row_key string, family string, qualifier string, value string, cell_ts timestamp")

    def change(offset, table, kind, row):
        value = {"database": "shop", "table": table, "type": kind, "data": [row], "old": None}
        return spark.createDataFrame([("t", 0, offset, START, json.dumps(value))], RECORD)

    job = CityTotals(spark, str(tmp_path), cells)
    job.process(change(0, "trade_orders", "INSERT", {"orderId": "7", "totalMoney": "5.50", "areaId": "3"}), 0)
    assert [tuple(r)[:2] for r in job.result().collect()] == [("C", "P")]
    job.process(change(1, "area", "UPDATE", {"id": "2", "pid": "4", "name": "C"}), 1)
    assert [(r.city, r.province, float(r.order_money), r.order_count) for r in job.result().collect()] == [
        ("C", "Q", 5.5, 1)]
    job.process(change(2, "trade_orders", "DELETE", {"orderId": "7", "totalMoney": "5.50", "areaId": "3"}), 2)
    assert job.result().count() == 0


def test_a_stream_goes_on_in_its_folder(spark, data_root, tmp_path):
    tables, inputs = os.path.join(data_root, "sf0.001"), f"{tmp_path}/in"
    records = spark.read.parquet(os.path.join(tables, "login_log.parquet"))
    middle = records.agg(F.percentile_approx("src_ts", 0.5)).first()[0]
    for part in (F.col("src_ts") <= middle, F.col("src_ts") > middle):
        records.where(part).coalesce(1).write.mode("append").parquet(f"{inputs}/login_log.parquet")
        got = login_fail_warnings_stream(spark, inputs, f"{tmp_path}/job")
    expected = login_fail_warnings(spark, tables)
    assert spark_rows(got)[1] == spark_rows(expected)[1]
