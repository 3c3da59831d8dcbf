"""Sinks: keyed table upserts, replays and tombstones; JDBC once; text formats."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from eventide.plans.logins import login_quarantine, login_rows
from eventide.sinks.batch_table import BatchTable, Folder
from eventide.sinks.database import DatabaseTable
from eventide.sinks.keyed_table import KeyedTable
from eventide.sinks.writers import document_actions, write_delimited, write_latest_values
from eventide.streaming.append import append_topic


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_keyed_table_upserts_deletes_and_ignores_replays(spark):
    root = tempfile.mkdtemp(prefix="keyed-")
    table = KeyedTable(spark, root, ["k"], "seq", buckets=4)
    first = spark.createDataFrame([("a", 1, "x", False), ("b", 2, "y", False)],
                                  "k string, seq int, v string, _deleted boolean")
    assert table.apply(first, 0)
    second = spark.createDataFrame([("a", 3, "x2", False), ("b", 4, None, True)],
                                   "k string, seq int, v string, _deleted boolean")
    assert table.apply(second, 1)
    assert _rows(table.read()) == [("a", 3, "x2")]
    # A replayed batch id changes nothing.
    assert not table.apply(first, 1)
    # A stale change (lower sequence) never revives the deleted key.
    stale = spark.createDataFrame([("b", 2, "y", False)], "k string, seq int, v string, _deleted boolean")
    assert table.apply(stale, 2)
    assert _rows(table.read()) == [("a", 3, "x2")]


def test_latest_values_last_write_wins(spark):
    root = tempfile.mkdtemp(prefix="kv-")
    table = KeyedTable(spark, root, ["key"], "_version")
    df = spark.createDataFrame([("m", 1, 0), ("m", 2, 1), ("n", 1, 2)], "key string, n int, pos int")
    write_latest_values(df, table, ["key"], "n", ["pos"], 0)
    assert sorted((r["key"], r["value"]) for r in table.read().collect()) == [("m", "2"), ("n", "1")]


@pytest.fixture
def database(spark):
    url = f"jdbc:derby:{os.path.join(tempfile.mkdtemp(prefix='derby-'), 'db')};create=true"
    return lambda: DatabaseTable(spark, url, "logins", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})


def test_database_rows_are_added_once_whenever_the_job_stops(spark, database, monkeypatch):
    rows = spark.createDataFrame([(0, i, f"u{i}") for i in range(120)],
                                 "src_partition int, src_offset long, user_name string")
    run = DatabaseTable._run
    for stop in ("CREATE", "INSERT", "DROP"):
        def stopping(table, *statements, stop=stop):
            if statements[0].startswith(stop):
                raise RuntimeError("stopped")
            return run(table, *statements)

        with monkeypatch.context() as stopped, pytest.raises(RuntimeError):
            stopped.setattr(DatabaseTable, "_run", stopping)
            database().append(rows, 0)
    assert not database().append(rows, 0)
    # A task that is repeated leaves its rows twice; the batch is then inserted anew.
    insert, tries = DatabaseTable._insert, []

    def repeated(table, rows, name):
        tries.append(name)
        if len(tries) == 1:
            insert(table, rows, name)
        return insert(table, rows, name)

    monkeypatch.setattr(DatabaseTable, "_insert", repeated)
    assert database().append(spark.createDataFrame([(1, 5, None)], rows.schema), 1)
    assert database().read().count() == 121 and len(tries) == 3


def test_login_rows_reach_the_database_across_runs(spark, data_root, tmp_path, database):
    records = spark.read.parquet(os.path.join(data_root, "sf0.001", "login_log.parquet"))
    first, rest = records.where("src_offset < 40"), records.where("src_offset >= 40")
    for part in (first, rest.unionByName(first)):
        part.coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/login_log.parquet")
        job = append_topic(spark, f"{tmp_path}/in", "login_rows", f"{tmp_path}/job", database())
    expected = login_rows(records)
    assert _rows(database().read()) == _rows(expected)
    assert job.quarantine.read().count() == login_quarantine(records).count() > 0


def test_delimited_and_tuple_text(spark):
    out = tempfile.mkdtemp(prefix="words-")
    df = spark.createDataFrame([("a", 2), ("b,c", 1)], "word string, n long")
    write_delimited(df, os.path.join(out, "tuples"), style="tuple")
    lines = sorted(r[0] for r in spark.read.text(os.path.join(out, "tuples")).collect())
    assert lines == ["(a,2)", "(b,c,1)"]
    write_delimited(df, os.path.join(out, "csv"), sep=" ")
    back = spark.read.option("sep", " ").csv(os.path.join(out, "csv"), schema="word string, n long")
    assert _rows(back) == [("a", 2), ("b,c", 1)]


def test_document_actions_carry_ids(spark):
    df = spark.createDataFrame([("house-view-beat-0-5", '{"phone":"1"}')], "doc_id string, doc string")
    line = document_actions(df, "doc_id", "doc").first()[0]
    assert line == '{"index":{"_id":"house-view-beat-0-5"}}\n{"phone":"1"}'


def test_many_small_batches_leave_few_files_and_expire(spark):
    root = tempfile.mkdtemp(prefix="small-")
    start = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    table = KeyedTable(spark, root, ["k"], "seq", expires="until")
    for batch in range(75):
        row = [(f"k{batch % 10}", batch, start + dt.timedelta(hours=batch + 5))]
        table.apply(spark.createDataFrame(row, "k string, seq int, until timestamp"), batch,
                    clock=start + dt.timedelta(hours=batch))
    # Keys of the last five batches are still valid, the others expired.
    assert sorted(r["seq"] for r in table.read().collect()) == [70, 71, 72, 73, 74]
    assert len(os.listdir(root)) < 40 and len(os.listdir(os.path.join(root, "_commits"))) < 12
    some = spark.createDataFrame([("k1",), ("k3",), ("none",)], "k string")
    assert sorted(r["seq"] for r in table.read(keys=some).collect()) == [71, 73]


def test_a_batch_shows_whole_or_not_at_all(spark, monkeypatch):
    table = BatchTable(spark, tempfile.mkdtemp(prefix="parts-"))
    rows = spark.range(3)
    assert table.read() is None and table.append(rows, 0, {"upto": 3})
    with monkeypatch.context() as stopped:
        stopped.setattr(Folder, "publish", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            table.append(spark.range(3, 5), 1)
    assert table.read().count() == 3
    again = BatchTable(spark, table.root)
    assert again.append(spark.range(3, 5), 1) and not again.append(spark.range(9), 1)
    assert again.read().count() == 5 and again.read(before=1).count() == 3
    assert again.head(before=1).info == {"upto": 3}


def test_documents_with_line_breaks_stay_on_one_line(spark):
    df = spark.createDataFrame([("1", '{\n"phone":\r\n"a\\nb"}')], "doc_id string, doc string")
    assert document_actions(df, "doc_id", "doc").first()[0].split("\n")[1:] == ['{ "phone":  "a\\nb"}']
