"""Each job against its DuckDB statement over the same tables.

Runs on the smallest scale and on the small tables with nulls, copies and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from compare import compare
from eventide.catalog import JOBS
from eventide.plans.oracles import oracle_queries

ORACLES = oracle_queries()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_oracle(spark, data_root, name, scale):
    tables = os.path.join(data_root, scale)
    result = JOBS[name](spark, tables)
    problems = compare(result, ORACLES[name], tables)
    assert not problems, "\n".join(problems)


def test_every_oracle_names_a_job():
    assert set(ORACLES) <= set(JOBS)


def test_approximate_uv_is_within_bounds(spark, sf001):
    exact = JOBS["daily_report_pv_uv"](spark, sf001)
    approx = JOBS["daily_report_uv_approx"](spark, sf001)
    joined = exact.join(approx, ["report_type", "day", "report_id"], "full_outer")
    rows = joined.collect()
    assert rows
    pv_of = {(r["report_type"], r["day"], r["report_id"]): r["pv"] for r in approx.collect()}
    for r in rows:
        assert r["uv"] is not None and r["uv_approx"] is not None
        assert r["uv_approx"] <= pv_of[(r["report_type"], r["day"], r["report_id"])]
        assert abs(r["uv_approx"] - r["uv"]) <= max(2, 0.05 * r["uv"])
        assert 0 <= r["uv_approx"]
