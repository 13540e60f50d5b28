"""Streamer reports against their DuckDB statements on generated and odd tables."""

from __future__ import annotations

import pytest

from castlytics.operators import streamers_sql as q
from castlytics.plans import jobs, reports
from support import COMPARED_FOLDERS, assert_same, folder

CASES = [
    ("top_streamers", q.TOP_STREAMERS_SQL, True),
    ("monthly_category_rank", q.MONTHLY_CATEGORY_RANK_SQL, False),
    ("streamer_performance", q.STREAMER_PERFORMANCE_SQL, True),
    ("streamer_cumulative_revenue", q.STREAMER_CUMULATIVE_REVENUE_SQL, False),
    ("superchat_ranking", q.SUPERCHAT_RANKING_SQL, True),
    ("superchat_daily_revenue", q.SUPERCHAT_DAILY_REVENUE_SQL, True),
    ("streamer_scorecard", q.STREAMER_SCORECARD_SQL, False),
    ("streamer_categories", q.STREAMER_CATEGORIES_SQL, True),
    ("streamer_leaderboard", q.STREAMER_LEADERBOARD_SQL, True),
    ("leaderboard_kpis", q.LEADERBOARD_KPIS_SQL, False),
    ("category_revenue_share", q.CATEGORY_REVENUE_SHARE_SQL, False),
]


@pytest.mark.parametrize("where", COMPARED_FOLDERS)
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, where, name, sql, ordered):
    tables = folder(where)
    assert_same(getattr(reports, name)(spark, tables), tables, sql, ordered=ordered)


@pytest.mark.parametrize("where", COMPARED_FOLDERS)
def test_stored_monthly_statement(spark, where):
    tables = folder(where)
    for _ in range(2):
        assert_same(jobs.streamer_monthly_statement(spark, tables), tables,
                    q.STREAMER_MONTHLY_STATEMENT_SQL)
