"""Tiny hand-built tables for the definitions that are easy to get wrong.

Each case states its input and the figures worked out by hand, for the
default definition and, where offered, the figures a row-by-row join of
two fact tables gives (``as_written``).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from castlytics.operators import engagement as eng
from castlytics.operators import enrich, quality
from castlytics.operators import revenue as rev
from frames import frame

D = dt.date
T = dt.datetime


def tx_rows(*items):
    """Gift transactions from (transaction_id, sender, receiver, stream, usd, sent_at) tuples."""
    return [{"transaction_id": i, "sender_id": s, "receiver_id": r, "stream_id": k, "gift_id": 1,
             "quantity": 1, "total_coins": int(usd * 100), "usd_value": Decimal(str(usd)),
             "sent_at": at} for i, s, r, k, usd, at in items]


def user(uid, country="US", reg=D(2025, 1, 1), streamer=0, age=30):
    return {"user_id": uid, "username": f"user{uid}", "country": country, "age": age,
            "registration_date": reg, "is_streamer": streamer, "coin_balance": 0,
            "account_status": "active"}


def session(sid, uid, start, secs=None, streams_watched=None):
    end = None if secs is None else start + dt.timedelta(seconds=secs)
    return {"session_id": sid, "user_id": uid, "session_start": start, "session_end": end,
            "duration_seconds": secs, "streams_watched": streams_watched}


def test_country_figures_do_not_multiply(spark):
    users = frame(spark, "users", [user(1), user(2)])
    tx = frame(spark, "gift_transactions", tx_rows(
        (1, 1, 9, 9, 10.0, T(2025, 1, 2)), (2, 1, 9, 9, 20.0, T(2025, 1, 3))))
    sessions = frame(spark, "user_sessions", [
        session(1, 1, T(2025, 1, 2), 60), session(2, 1, T(2025, 1, 3), 60),
        session(3, 1, T(2025, 1, 4), 60), session(4, 2, T(2025, 1, 4), 300)])
    r = rev.country_breakdown(users, tx, sessions).first()
    assert (r.gift_revenue_usd, r.avg_session_minutes, r.arpu_gifters) == (30.0, 2.0, 30.0)
    w = rev.country_breakdown(users, tx, sessions, as_written=True).first()
    assert (w.gift_revenue_usd, w.avg_session_minutes) == (90.0, 1.6)
    m = rev.country_metrics(users, tx, sessions, as_written=True).first()
    assert (m.gift_revenue_usd, m.avg_session_min) == (90.0, 1.6)


@pytest.fixture(scope="module")
def one_streamer(spark):
    streamers = frame(spark, "streamers", [
        {"streamer_id": 1, "user_id": 1, "display_name": "s", "category": "music", "tier": "gold",
         "country": "US", "follower_count": 5, "is_verified": 1}])
    streams = frame(spark, "streams", [
        {"stream_id": 1, "streamer_id": 1, "avg_viewers": 10, "peak_viewers": 20,
         "duration_minutes": 30},
        {"stream_id": 2, "streamer_id": 1, "avg_viewers": 20, "peak_viewers": 40,
         "duration_minutes": 60}])
    tx = frame(spark, "gift_transactions", tx_rows(
        *[(i, 1, 1, 1, 10.0, T(2025, 1, 2)) for i in (1, 2, 3)]))
    subs = frame(spark, "subscriptions", [
        {"subscription_id": i, "user_id": i, "streamer_id": 1, "plan": "basic",
         "price_usd": Decimal("4.99"), "start_date": D(2025, 1, 1), "is_active": 1,
         "auto_renew": 1} for i in (1, 2)])
    return streamers, streams, tx, subs


def test_cohort_size_counts_inactive_users(spark):
    users = frame(spark, "users", [user(1), user(2), user(3)])
    sessions = frame(spark, "user_sessions", [session(1, 1, T(2025, 1, 5), 60)])
    r = eng.cohort_activity(users, sessions).first()
    assert (r.cohort_size, r.active_users) == (3, 1)
    assert eng.cohort_activity(users, sessions, as_written=True).first().cohort_size == 1


def test_month_offset_divides_days_by_thirty(spark):
    users = frame(spark, "users", [user(1, reg=D(2025, 2, 10))])
    sessions = frame(spark, "user_sessions", [
        session(1, 1, T(2025, 2, 11), 60), session(2, 1, T(2025, 3, 3), 60)])
    rows = eng.cohort_retention(users, sessions).collect()
    got = [(r.months_since_reg, r.active_users) for r in rows]
    assert got == [(0, 1)]
    cal = eng.cohort_retention(users, sessions, calendar_months=True).collect()
    assert [(r.months_since_reg, r.active_users) for r in cal] == [(0, 1), (1, 1)]


def test_rolling_mean_counts_rows_not_days(spark):
    tx = frame(spark, "gift_transactions", tx_rows(
        (1, 1, 1, 1, 10.0, T(2025, 1, 1, 9)), (2, 1, 1, 1, 20.0, T(2025, 1, 20, 9))))
    assert [r.rolling_7d_avg for r in rev.daily_revenue_rolling(tx).collect()] == [10.0, 15.0]
    assert [r.rolling_7d for r in rev.daily_revenue_rolling_strict(tx).collect()] == [None, None]


def test_weeks_are_cut_at_month_ends(spark):
    sessions = frame(spark, "user_sessions", [
        session(1, 1, T(2024, 1, 31, 10), 60), session(2, 2, T(2024, 1, 31, 11), 60),
        session(3, 1, T(2024, 2, 1, 10), 60)])
    got = {r.month: r.avg_wau for r in eng.active_users(sessions).collect()}
    assert got == {"2024-01": 2.0, "2024-02": 1.0}


def test_funnel_steps_are_independent(spark):
    users = frame(spark, "users", [user(1), user(2), user(3)])
    sessions = frame(spark, "user_sessions", [session(1, 1, T(2025, 1, 5), 60, 1)])
    tx = frame(spark, "gift_transactions", tx_rows((1, 1, 9, 9, 1.0, T(2025, 1, 5))))
    subs = frame(spark, "subscriptions", [
        {"subscription_id": i, "user_id": i, "streamer_id": 9, "plan": "basic",
         "price_usd": Decimal("3.99"), "start_date": D(2025, 1, 1), "is_active": 1,
         "auto_renew": 0} for i in (2, 3)])
    rows = eng.funnel_conversion(users, sessions, tx, subs).collect()
    assert [r.step for r in rows] == ["Registered", "Had Session", "Watched Stream", "Sent Gift",
                                      "Subscribed"]
    assert rows[-1].pct_of_previous == 200.0
    assert rows[0].pct_of_registered == 100.0


def test_tiers_from_followers(spark):
    streamers = frame(spark, "streamers", [
        {"streamer_id": i, "follower_count": f, "is_verified": 0}
        for i, f in enumerate([2000, 2001, 10001, 50001, 50000], start=1)])
    got = [(r.tier, r.is_verified) for r in enrich.streamer_tiers(streamers).orderBy("streamer_id")
           .collect()]
    assert got == [("bronze", 0), ("silver", 0), ("gold", 1), ("diamond", 1), ("gold", 1)]


def test_age_rule_lets_null_pass(spark):
    users = frame(spark, "users", [user(i, age=a) for i, a in enumerate([12, 13, 99, 100, None])])
    tables = {"users": users}
    for t in ("streamers", "streams", "gifts", "gift_transactions", "subscriptions",
              "user_sessions", "ab_experiments", "ab_assignments"):
        tables[t] = frame(spark, t, [])
    got = {(r.table_name, r.column_name): r.violations
           for r in quality.check_row_constraints(tables).collect()}
    assert got[("users", "age")] == 2
    assert got[("users", "gender")] == 0
