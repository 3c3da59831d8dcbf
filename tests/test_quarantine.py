"""Malformed records of all topics end up in quarantine once, with their exact text."""

from __future__ import annotations

import datetime as dt

from eventide.plans.quarantine import topic_quarantine

HIT = "\u0001".join(["2026-05-01 10:00:00", *["x"] * 19])
BEACON = "2026-05-01 10:00:00\u00011.1.1.1\u0001/collect.gif?ev=pv"

# Records made up for the test: (table, topic, good values, malformed values).
RECORDS = [
    ("access_log", "web-access", [HIT, "||".join("abcdefgh")], [None, "", "a||b||||||||||||||", HIT + "\u0001x"]),
    ("track_log", "report-track", [BEACON, BEACON.replace("\u0001", "%01")], [None, "a\u0001b", BEACON + "%zz"]),
    ("binlog", "ods-binlog", ['{"a":1}', ' {} '], [None, "", "[1]", '{"a":1} x', '{"a":']),
    ("view_log", "house-view", ['{"phone":null}'], ["[1]", '{"a":1}{"b":2}']),
    ("view_log", "house-view-beat", ['{"message":"{}"}'], ['{"message":{}}', '{"message":"{"}', "{}"]),
    ("login_log", "login-events", ["1,ip,fail,1777600000000", "1,ip,fail,1777600000000,x"],
     [None, "1,ip,fail", "x,ip,fail,1777600000000", "1 ip fail 1"]),
]


def test_only_malformed_records_are_kept_once(spark, tmp_path):
    schema = "topic string, src_partition int, src_offset long, src_ts timestamp, value string"
    arrived = dt.datetime(2026, 5, 1)
    tables, expected = {}, set()
    for table, topic, good, bad in RECORDS:
        for offset, value in enumerate([*good, *bad]):
            tables.setdefault(table, []).extend([(topic, 0, offset, arrived, value)] * 2)
            if offset >= len(good):
                expected.add((topic, 0, offset, value))
    for table, rows in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{table}.parquet"))
    found = [tuple(row) for row in topic_quarantine(spark, str(tmp_path)).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected
