"""Revenue reports against their DuckDB statements on generated and odd tables."""

from __future__ import annotations

import pytest

from castlytics.operators import revenue_sql as q
from castlytics.plans import reports
from support import COMPARED_FOLDERS, assert_same, folder

CASES = [
    ("daily_revenue_rolling", q.DAILY_REVENUE_ROLLING_SQL, True),
    ("daily_revenue_rolling_strict", q.DAILY_REVENUE_ROLLING_STRICT_SQL, True),
    ("daily_revenue_summary", q.DAILY_REVENUE_SUMMARY_SQL, True),
    ("revenue_kpis", q.REVENUE_KPIS_SQL, False),
    ("gift_pareto", q.GIFT_PARETO_SQL, True),
    ("gift_type_revenue", q.GIFT_TYPE_REVENUE_SQL, False),
    ("revenue_by_country", q.REVENUE_BY_COUNTRY_SQL, True),
    ("whales", q.WHALES_SQL, True),
    ("top_gifters", q.TOP_GIFTERS_SQL, True),
    ("country_breakdown", q.COUNTRY_BREAKDOWN_SQL, False),
    ("country_breakdown_as_written", q.COUNTRY_BREAKDOWN_AS_WRITTEN_SQL, False),
    ("country_metrics", q.COUNTRY_METRICS_SQL, False),
    ("churn_by_plan", q.CHURN_BY_PLAN_SQL, True),
    ("churn_by_plan_month", q.CHURN_BY_PLAN_MONTH_SQL, True),
    ("subscription_survival", q.SUBSCRIPTION_SURVIVAL_SQL, False),
    ("revenue_cube", q.REVENUE_CUBE_SQL, False),
]


@pytest.mark.parametrize("where", COMPARED_FOLDERS)
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, where, name, sql, ordered):
    tables = folder(where)
    assert_same(getattr(reports, name)(spark, tables), tables, sql, ordered=ordered)
