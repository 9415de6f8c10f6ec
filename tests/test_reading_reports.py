"""Page engagement, search terms and client reports on small tables and against plain SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Row

from clickfold.plans import client_usage, engagement
from sql_compare import compare


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (engagement.page_engagement, engagement.PAGE_ENGAGEMENT_SQL),
        (engagement.site_search_terms, engagement.SITE_SEARCH_TERMS_SQL),
        (client_usage.client_usage_report, client_usage.CLIENT_USAGE_SQL),
    ],
)
def test_same_rows_as_sql(spark, job, sql, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.exists(root):
        pytest.skip(f"no {folder} sample")
    compare(job(spark, root), root, sql)


def test_pages_without_views_and_empty_urls(spark):
    events = spark.createDataFrame(
        [("a", "page_view", "/x?q=1", 500), ("a", "scroll", "/x", None), (None, "page_view", "/x", 1000),
         ("b", "scroll", "", 250), ("b", "page_view", None, 9000)],
        "user_pseudo_id string, event_name string, page_location string, engagement_ms long",
    )
    got = {tuple(r) for r in engagement.build_page_engagement(events).collect()}
    assert got == {("/x", 2, 1, 1.5, 0.75, 1), ("", 0, 0, 0.25, None, 1)}


def test_only_later_views_of_the_same_session_follow_a_search(spark):
    events = spark.createDataFrame(
        [("a", 1, 10, "search", "tea"), ("a", 1, 20, "page_view", None), ("a", 1, 20, "search", "tea"),
         ("a", 2, 5, "search", "tea"), (None, 1, 10, "search", "tea"), ("b", None, 1, "search", "jam"),
         ("b", None, 2, "page_view", None), ("b", 3, 1, "search", "")],
        "user_pseudo_id string, session_id long, event_timestamp long, event_name string, term string",
    )
    got = {tuple(r) for r in engagement.build_site_search_terms(events).collect()}
    assert got == {("tea", 4, 1, 1), ("jam", 1, 1, 0)}


def test_quiet_weeks_and_reports_without_a_manager(spark, out_dir):
    view = lambda day, who, company: (day, "page_view", who, company)
    events = spark.createDataFrame(
        [view("20260302", "a", "Acme"), view("20260303", "a", None), view("20260302", "a", None),
         view("20260302", "b", "ACME "), view("20260302", "c", "Acme"), view("20260316", None, "Birch"),
         view("20260316", None, None), view("20260317", "d", "N/A")],
        "event_date string, event_name string, user_pseudo_id string, user_company string",
    )
    profiles = spark.createDataFrame(
        [Row(row_id=1, company_name="acme", customer_tier="SMB", market_segment="Food", account_manager="AM-001",
             updated_at=dt.datetime(2026, 1, 1))]
    )
    usage = client_usage.build_client_usage(events, profiles)
    monday = [dt.date(2026, 3, d) for d in (2, 9, 16)]
    want = {("Acme", monday[0], "AM-001", 4, 3, None), ("Acme", monday[1], "AM-001", 0, 0, 3),
            ("Acme", monday[2], "AM-001", 0, 0, 0), ("Birch", monday[2], None, 1, 0, None)}
    assert {tuple(r) for r in usage.collect()} == want
    client_usage.write_client_reports(usage, f"{out_dir}/reports")
    stored = spark.read.parquet(f"{out_dir}/reports")
    assert {(r.report, r.company) for r in stored.collect()} == {("AM-001", "Acme"), ("none", "Birch")}
