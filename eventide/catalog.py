"""Every job of the library by name; each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventide.plans import (audit, clickstream, communities, counters, delays, leads, logins,
                            quarantine, scorecard, views, warehouse, words)
from eventide.streaming import (activity_counters, city_totals, lead_routing, login_warnings,
                                phone_views)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # clickstream
    "report_visit_log": clickstream.report_visit_log,
    "web_report_daily_pv_uv": clickstream.web_report_daily_pv_uv,
    "daily_report_pv_uv": clickstream.daily_report_pv_uv,
    "daily_report_pv_uv_early": clickstream.daily_report_pv_uv_early,
    "daily_report_uv_approx": clickstream.daily_report_uv_approx,
    "hourly_report_pv": clickstream.hourly_report_pv,
    "report_period_pv_uv": clickstream.report_period_pv_uv,
    "access_calendar_enrichment": clickstream.access_calendar_enrichment,
    "visitor_key_store": clickstream.visitor_key_store,
    "channel_daily_visitors": clickstream.channel_daily_visitors,
    "web_sessions": clickstream.web_sessions,
    "visitor_retention": clickstream.visitor_retention,
    # logins
    "login_fail_warnings": logins.login_fail_warnings,
    "login_double_fail": logins.login_double_fail,
    "login_fail_sequence": logins.login_fail_sequence,
    "login_failure_bursts": logins.login_failure_bursts,
    "login_rows_to_jdbc": logins.login_rows_to_jdbc,
    "watermark_window_stats": logins.watermark_window_stats,
    "session_sums": logins.session_sums,
    "line_relay": logins.line_relay,
    "message_counts_store": logins.message_counts_store,
    # listing views and leads
    "daily_window_sum": views.daily_window_sum,
    "daily_window_sum_early": views.daily_window_sum_early,
    "sliding_window_sum": views.sliding_window_sum,
    "sliding_count_window": views.sliding_count_window,
    "tumbling_count_window": views.tumbling_count_window,
    "max_window_sum": views.max_window_sum_per_phone,
    "running_count_sum": views.running_count_sum,
    "pair_mean_reset": views.pair_mean_reset,
    "lead_first_visit_routing": leads.lead_first_visit_routing,
    "lead_daily_public_index": leads.lead_daily_public_index,
    # change-data warehouse
    "order_store_from_binlog": warehouse.order_store_from_binlog,
    "order_change_rows": warehouse.order_change_rows,
    "order_history_daily": warehouse.order_history_daily,
    "area_store_from_binlog": warehouse.area_store_from_binlog,
    "area_dimension": warehouse.area_dimension,
    "area_ancestry": warehouse.area_ancestry,
    "city_order_totals": warehouse.city_order_totals,
    "city_order_changelog": warehouse.city_order_changelog,
    "city_order_totals_stream": city_totals.city_order_totals_stream,
    "login_fail_warnings_stream": login_warnings.login_fail_warnings_stream,
    "lead_first_visit_routing_stream": lead_routing.lead_first_visit_routing_stream,
    "activity_counters_stream": activity_counters.activity_counters_stream,
    "sliding_count_window_stream": phone_views.sliding_count_window_stream,
    "recently_viewed_listings": phone_views.recently_viewed_listings,
    "score_change_table": warehouse.score_change_table,
    "memo_tag_deltas": warehouse.memo_tag_deltas,
    # counters
    "activity_counters": counters.activity_counters,
    "roster_message_counters": counters.roster_message_counters,
    # words
    "word_count": words.word_count,
    "word_running_count": words.word_running_count,
    "line_token_totals": words.line_token_totals,
    "topic_quarantine": quarantine.topic_quarantine,
    "worker_daily_scorecard": scorecard.worker_daily_scorecard,
    "worker_busy_time": scorecard.worker_busy_time,
    "community_price_index": communities.community_price_index,
    "similar_communities": communities.similar_communities,
    "topic_delay_daily": delays.topic_delay_daily,
    "change_log_audit": audit.change_log_audit,
}
