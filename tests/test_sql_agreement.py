"""Each job against its plain-SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from clickfold.plans import companies, dimensions, fact, raw_quality, related, reports, revenue, sessions, summaries
from sql_compare import compare

CASES = {
    "flatten_events": (fact.flatten_all_shards, fact.FLATTEN_EVENTS_SQL),
    "pivot_params": (fact.pivot_params_job, fact.PIVOT_PARAMS_SQL),
    "session_attribution": (fact.session_attribution, fact.SESSION_ATTRIBUTION_SQL),
    "identity_stitch": (fact.identity_stitch, fact.IDENTITY_STITCH_SQL),
    "url_parts": (fact.url_parts, fact.URL_PARTS_SQL),
    "event_time_fields": (fact.event_time_fields, fact.EVENT_TIME_FIELDS_SQL),
    "user_day_attributes": (summaries.user_day_attributes_job, summaries.USER_DAY_ATTRIBUTES_SQL),
    "company_dimension": (summaries.company_dimension, summaries.COMPANY_DIMENSION_SQL),
    "daily_traffic_summary": (reports.daily_traffic_summary, reports.DAILY_TRAFFIC_SUMMARY_SQL),
    "top_pages_daily": (reports.top_pages_daily, reports.TOP_PAGES_DAILY_SQL),
    "top_companies": (reports.top_companies, reports.TOP_COMPANIES_SQL),
    "daily_active_visitors": (reports.daily_active_visitors, reports.DAILY_ACTIVE_VISITORS_SQL),
    "hostname_traffic": (reports.hostname_traffic, reports.HOSTNAME_TRAFFIC_SQL),
    "purchase_revenue_daily": (reports.purchase_revenue_daily, reports.PURCHASE_REVENUE_DAILY_SQL),
    "campaign_performance": (reports.campaign_performance, reports.CAMPAIGN_PERFORMANCE_SQL),
    "new_vs_returning_visitors": (reports.new_vs_returning_visitors, reports.NEW_VS_RETURNING_VISITORS_SQL),
    "rolling_active_visitors": (reports.rolling_active_visitors, reports.ROLLING_ACTIVE_VISITORS_SQL),
    "visitor_retention_cohorts": (reports.visitor_retention_cohorts, reports.VISITOR_RETENTION_COHORTS_SQL),
    "revenue_attribution": (revenue.revenue_attribution, revenue.REVENUE_ATTRIBUTION_SQL),
    "related_pages": (related.related_pages, related.RELATED_PAGES_SQL),
    "session_summary": (sessions.session_summary, sessions.SESSION_SUMMARY_SQL),
    "landing_page_performance": (sessions.landing_page_performance, sessions.LANDING_PAGE_PERFORMANCE_SQL),
    "event_funnel": (sessions.event_funnel, sessions.EVENT_FUNNEL_SQL),
    "page_transitions": (sessions.page_transitions, sessions.PAGE_TRANSITIONS_SQL),
    "visitor_profiles": (sessions.visitor_profiles, sessions.VISITOR_PROFILES_SQL),
    "attribution_coverage": (sessions.attribution_coverage, sessions.ATTRIBUTION_COVERAGE_SQL),
    "visitor_login_links": (sessions.visitor_login_links, sessions.VISITOR_LOGIN_LINKS_SQL),
    "company_plan_history": (sessions.company_plan_history, sessions.COMPANY_PLAN_HISTORY_SQL),
    "high_volume_visitors": (sessions.high_volume_visitors, sessions.HIGH_VOLUME_VISITORS_SQL),
    "consent_breakdown": (raw_quality.consent_breakdown, raw_quality.CONSENT_BREAKDOWN_SQL),
    "device_mix_daily": (raw_quality.device_mix_daily, raw_quality.DEVICE_MIX_DAILY_SQL),
    "late_row_report": (raw_quality.late_row_report, raw_quality.LATE_ROW_REPORT_SQL),
    "param_key_inventory": (raw_quality.param_key_inventory, raw_quality.PARAM_KEY_INVENTORY_SQL),
    "param_pivot_custom": (raw_quality.param_pivot_custom, raw_quality.PARAM_PIVOT_CUSTOM_SQL),
    "duplicate_event_report": (raw_quality.duplicate_event_report, raw_quality.DUPLICATE_EVENT_REPORT_SQL),
    "company_name_variants": (companies.company_name_variants, companies.COMPANY_NAME_VARIANTS_SQL),
    "date_dimension": (dimensions.date_dimension, dimensions.DATE_DIMENSION_SQL),
    "daily_volume_anomalies": (dimensions.daily_volume_anomalies, dimensions.DAILY_VOLUME_ANOMALIES_SQL),
}


@pytest.mark.parametrize("which", ["sample", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sample_dir, odd_dir, which, name):
    job, sql = CASES[name]
    root = sample_dir if which == "sample" else odd_dir
    compare(job(spark, root), root, sql)
