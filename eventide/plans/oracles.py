"""Reference SQL (DuckDB dialect) stating what each job returns.

The SQL files beside this module are an independent statement of each job's
result over the raw tables, registered as views under their table names. The
test suite runs them with DuckDB and compares with the Spark jobs. A few files
are shared building blocks (for example ``report_beacons``); they are put in
front of the queries that use them as common table expressions.
"""

from __future__ import annotations

from importlib import resources

# Relations each SQL file reads besides the raw tables. A building block (a
# file that is not a query of its own, or a query reused by another) is put
# in front of its readers as a common table expression, after its own inputs.
USES = {
    "daily_report_pv_uv": ["report_beacons"],
    "daily_report_pv_uv_early": ["report_beacons"],
    "hourly_report_pv": ["report_beacons"],
    "report_period_pv_uv": ["report_beacons"],
    "visitor_key_store": ["visitor_keys"],
    "channel_daily_visitors": ["visitor_keys"],
    "web_sessions": ["visitor_keys"],
    "visitor_retention": ["visitor_keys"],
    "topic_delay_daily": ["envelopes", "parsed_views", "good_logins"],
    "community_price_index": ["parsed_views"],
    "similar_communities": ["parsed_views"],
    "change_log_audit": ["envelopes"],
    "worker_busy_time": ["envelopes"],
    "on_time_logins": ["good_logins"],
    "login_fail_warnings": ["on_time_logins"],
    "login_double_fail": ["on_time_logins"],
    "login_fail_sequence": ["on_time_logins"],
    "login_failure_bursts": ["good_logins"],
    "login_rows_to_jdbc": ["good_logins"],
    "watermark_window_stats": ["good_logins"],
    "session_sums": ["good_logins"],
    "phone_views": ["parsed_views"],
    "daily_window_sum": ["parsed_views"],
    "daily_window_sum_early": ["parsed_views"],
    "sliding_window_sum": ["parsed_views"],
    "sliding_count_window": ["phone_views"],
    "tumbling_count_window": ["phone_views"],
    "pair_mean_reset": ["phone_views"],
    "max_window_sum": ["phone_views"],
    "running_count_sum": ["phone_views"],
    "order_changes": ["envelopes"],
    "order_store_from_binlog": ["order_changes"],
    "order_change_rows": ["order_changes"],
    "order_history_daily": ["envelopes", "order_changes"],
    "worker_daily_scorecard": ["envelopes", "lead_first_visit_routing"],
    "area_store": ["envelopes"],
    "area_store_from_binlog": ["area_store"],
    "area_nodes": ["area_store"],
    "area_dimension": ["area_nodes"],
    "area_ancestry": ["area_nodes"],
    "city_order_totals": ["order_store_from_binlog", "area_dimension"],
    "city_order_changelog": ["order_changes", "area_dimension"],
    "city_order_totals_stream": ["city_order_totals"],
    "login_fail_warnings_stream": ["login_fail_warnings"],
    "lead_first_visit_routing_stream": ["lead_first_visit_routing"],
    "sliding_count_window_stream": ["sliding_count_window"],
    "recently_viewed_listings": ["parsed_views"],
    "activity_counters_stream": ["activity_counters"],
    "score_change_table": ["envelopes"],
    "memo_deltas": ["envelopes"],
    "memo_tag_deltas": ["memo_deltas"],
    "activity_counters": ["memo_deltas"],
    "roster_message_counters": ["envelopes"],
    "word_count": ["doc_tokens"],
    "word_running_count": ["doc_tokens"],
    "line_token_totals": ["doc_tokens"],
}
# Files that only serve as building blocks.
BLOCKS = {"report_beacons", "visitor_keys", "good_logins", "on_time_logins", "parsed_views",
          "phone_views", "envelopes", "order_changes", "area_store", "area_nodes",
          "memo_deltas", "doc_tokens"}


def _read(name: str) -> str:
    return resources.files("eventide.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("eventide.plans").joinpath("sql").iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] not in BLOCKS)


def _inputs(name: str, seen: list[str]) -> list[str]:
    for dep in USES.get(name, []):
        if dep not in seen:
            _inputs(dep, seen)
            seen.append(dep)
    return seen


def sql_for(name: str) -> str:
    """Self-contained DuckDB SQL of one query."""
    body = _read(name)
    deps = _inputs(name, [])
    if not deps:
        return body
    recursive = any("WITH RECURSIVE" in _read(d) for d in deps) or "WITH RECURSIVE" in body
    ctes = [f"{dep} AS (\n{_read(dep)}\n)" for dep in deps]
    head = "WITH RECURSIVE " if recursive else "WITH "
    return head + ",\n".join(ctes) + "\nSELECT * FROM (\n" + body + "\n)"


def oracle_queries() -> dict[str, str]:
    return {name: sql_for(name) for name in available()}
