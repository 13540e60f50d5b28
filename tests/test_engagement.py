"""Engagement reports against their DuckDB statements on generated and odd tables."""

from __future__ import annotations

import math

import pytest

from castlytics.operators import engagement_sql as q
from castlytics.plans import reports
from support import COMPARED_FOLDERS, assert_same, duck_rows, folder

CASES = [
    ("cohort_retention", q.COHORT_RETENTION_SQL, False),
    ("cohort_activity", q.COHORT_ACTIVITY_SQL, True),
    ("active_users", q.ACTIVE_USERS_SQL, True),
    ("mau_series", q.MAU_SERIES_SQL, True),
    ("dau_series", q.DAU_SERIES_SQL, True),
    ("engagement_kpis", q.ENGAGEMENT_KPIS_SQL, False),
    ("engagement_heatmap", q.ENGAGEMENT_HEATMAP_SQL, True),
    ("heatmap_pivot", q.HEATMAP_PIVOT_SQL, True),
    ("funnel_counts", q.FUNNEL_COUNTS_SQL, True),
    ("funnel_conversion", q.FUNNEL_CONVERSION_SQL, True),
    ("session_duration_histogram", q.SESSION_DURATION_HISTOGRAM_SQL, True),
    ("platform_engagement", q.PLATFORM_ENGAGEMENT_SQL, False),
    ("ordered_funnel", q.ORDERED_FUNNEL_SQL, True),
]


@pytest.mark.parametrize("where", COMPARED_FOLDERS)
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, where, name, sql, ordered):
    tables = folder(where)
    assert_same(getattr(reports, name)(spark, tables), tables, sql, ordered=ordered)


def test_approx_dau_within_error(spark):
    sf001 = folder("sf0.01")
    exact = dict(duck_rows(sf001, q.DAU_SERIES_SQL)[1])
    est = {r["date"]: r["dau_estimate"] for r in reports.approx_dau_series(spark, sf001).collect()}
    assert set(est) == set(exact)
    close = 0
    for day, n in exact.items():
        if n < 100:
            assert est[day] == n
        close += abs(est[day] - n) <= 0.05 * n
    assert close >= 0.95 * len(exact)


def test_approx_quantiles_rank_error(spark):
    sf001 = folder("sf0.01")
    import duckdb

    from castlytics.functions.duckdb_sql import SESSIONS, norm
    from castlytics.sources.schema import TABLES

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    durations = {}
    for platform, d in con.execute(
            f"SELECT {norm('platform')}, duration_seconds FROM {SESSIONS} "
            "WHERE duration_seconds IS NOT NULL").fetchall():
        durations.setdefault(platform, []).append(d)
    got = reports.approx_session_quantiles(spark, sf001).collect()
    assert {r["platform"] for r in got} == set(durations)
    for r in got:
        values = sorted(durations[r["platform"]])
        n = len(values)
        assert r["sessions"] == n
        for name, q_ in (("p25", .25), ("p50", .5), ("p75", .75), ("p90", .9), ("p99", .99)):
            v = r[name]
            target = math.ceil(q_ * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (name, v)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (name, v)
