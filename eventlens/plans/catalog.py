"""The batch jobs by name, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from eventlens.plans import ads, ingest, items, logins, marketing, orders, reports, traffic, visits

BATCH_JOBS = {
    "hot_items": items.run_hot_items,
    "hot_items_sql": items.run_hot_items_sql,
    "item_view_counts_sliding": items.run_item_view_counts,
    "hot_items_by_category": items.run_hot_items_by_category,
    "hot_categories": items.run_hot_categories,
    "behavior_counts_sliding": items.run_behavior_counts,
    "category_views_hourly": items.run_category_views_hourly,
    "hot_items_changelog": items.run_hot_items_changelog,
    "hot_items_leaderboard_text": items.run_hot_items_leaderboard,
    "hot_items_late_rows": items.run_hot_items_late_rows,
    "behavior_funnel_daily": items.run_behavior_funnel_daily,
    "hot_items_from_lines": ingest.run_hot_items_from_lines,
    "user_sessions": visits.run_user_sessions,
    "ad_conversions": visits.run_ad_conversions,
    "purchase_value_hourly": visits.run_purchase_value,
    "shop_daily_report": reports.run_shop_daily_report,
    "next_items": reports.run_next_items,
    "channel_acquisition": reports.run_channel_acquisition,
    "user_retention_daily": reports.run_user_retention_daily,
    "page_views": traffic.run_page_views,
    "unique_visitors": traffic.run_unique_visitors,
    "unique_visitors_approx": traffic.run_unique_visitors_approx,
    "visitor_bloom_offsets": traffic.run_visitor_bloom_offsets,
    "unique_visitors_bloom": traffic.run_unique_visitors_bloom,
    "unique_visitors_running": traffic.run_unique_visitors_running,
    "unique_visitors_bloom_running": traffic.run_unique_visitors_bloom_running,
    "parse_access_log": ingest.run_parse_access_log,
    "url_hits_hourly": traffic.run_url_hits_hourly,
    "unique_ips_hourly": traffic.run_unique_ips_hourly,
    "unique_ips_approx": traffic.run_unique_ips_approx,
    "hot_pages": traffic.run_hot_pages,
    "page_request_counts_sliding": traffic.run_page_request_counts,
    "hot_pages_late_rows": traffic.run_hot_pages_late_rows,
    "marketing_by_channel": marketing.run_marketing_by_channel,
    "marketing_total": marketing.run_marketing_total,
    "ad_click_cap_tags": ads.run_ad_click_cap_tags,
    "ad_blacklist": ads.run_ad_blacklist,
    "ad_clicks_by_province": ads.run_ad_clicks_by_province,
    "ad_clicks_by_city": ads.run_ad_clicks_by_city,
    "hot_ads_by_province": ads.run_hot_ads_by_province,
    "login_fail_pairs": logins.run_login_fail_pairs,
    "login_fail_pairs_arrival": logins.run_login_fail_pairs_arrival,
    "login_fail_bursts": logins.run_login_fail_bursts,
    "login_fail_runs": logins.run_login_fail_runs,
    "login_fail_three_stage": logins.run_login_fail_three_stage,
    "login_fail_runs_by_ip": logins.run_login_fail_runs_by_ip,
    "login_takeovers": logins.run_login_takeovers,
    "order_pay_status": orders.run_order_pay_status,
    "order_pay_status_as_of": orders.run_order_pay_status_as_of,
    "order_pay_status_hourly": orders.run_order_pay_status_hourly,
    "order_orphan_pays": orders.run_order_orphan_pays,
    "parse_behavior_lines": ingest.run_parse_behavior_lines,
    "parse_ad_click_lines": ingest.run_parse_ad_click_lines,
    "parse_login_lines": ingest.run_parse_login_lines,
    "parse_order_lines": ingest.run_parse_order_lines,
    "feed_lines_quality": ingest.run_feed_lines_quality,
    "feed_lines_quarantine": ingest.run_feed_lines_quarantine,
    "publish_feed_topic": ingest.run_publish_feed_topic,
}
