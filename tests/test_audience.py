"""Audience reports against their DuckDB statements on generated and odd tables, and by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from castlytics.functions import asof
from castlytics.operators import audience
from castlytics.operators import audience_sql as q
from castlytics.plans import reports
from frames import frame
from support import COMPARED_FOLDERS, assert_same, folder

CASES = [
    ("broadcast_audience", q.BROADCAST_AUDIENCE_SQL),
    ("broadcast_retention", q.BROADCAST_RETENTION_SQL),
    ("streamer_watch_time", q.STREAMER_WATCH_TIME_SQL),
    ("gifts_while_watching", q.GIFTS_WHILE_WATCHING_SQL),
    ("gift_triggers", q.GIFT_TRIGGERS_SQL),
]


@pytest.mark.parametrize("where", COMPARED_FOLDERS)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, where, name, sql):
    tables = folder(where)
    assert_same(getattr(reports, name)(spark, tables), tables, sql)


def _at(minute: float) -> dt.datetime:
    return dt.datetime(2025, 1, 31, 23, 0) + dt.timedelta(minutes=minute)


def test_two_devices_count_once(spark):
    streams = frame(spark, "streams", [
        {"stream_id": 1, "streamer_id": 7, "start_time": _at(0), "end_time": _at(120)},
        {"stream_id": 2, "streamer_id": 7, "start_time": _at(0)}])
    views = frame(spark, "stream_views", [
        {"view_id": i, "stream_id": 1, "user_id": user, "joined_at": _at(a), "left_at": b and _at(b)}
        for i, user, a, b in [(1, 1, -10, 30), (2, 1, 20, 40), (2, 1, 20, 40), (3, 1, 40, 70),
                              (4, 2, 70, 500), (5, 3, 10, None), (6, 4, 50, 45), (7, 5, 69, 70)]])
    got = {r["stream_id"]: r for r in audience.broadcast_audience(streams, views).collect()}
    assert tuple(got[1]) == (1, 3, 121.0, 2, _at(69), 121 / 120)
    assert tuple(got[2]) == (2, 0, 0.0, 0, None, None)
    stayed = {r["minutes"]: r["stayed"] for r in audience.broadcast_retention(
        streams, views, (1, 50, 60, 120, 121)).collect()}
    assert stayed == {1: 3, 50: 2, 60: 1, 120: 0}
    months = audience.streamer_watch_time(streams, views).orderBy("month").collect()
    assert [tuple(r) for r in months] == [(7, "2025-01", 1, 1, 0, 60.0), (7, "2025-02", 1, 3, 1, 61.0)]


def test_gifts_at_the_edges_of_watching(spark):
    streams = frame(spark, "streams", [{"stream_id": 1, "streamer_id": 7, "start_time": _at(0), "end_time": _at(300)}])
    views = frame(spark, "stream_views", [
        {"view_id": i, "stream_id": 1, "user_id": user, "joined_at": _at(a), "left_at": _at(b)}
        for i, user, a, b in [(1, 1, -10, 30), (2, 1, 30, 150), (3, 2, 20, 60), (4, 2, 40, 50), (5, 1, 160, 170),
                              (6, 3, 60, 400)]])
    sent = [(1, 0), (1, 30), (1, 60), (1, 149.5), (1, 150), (2, 59), (2, 60), (9, 30), (3, 300), (1, 165)]
    tx = frame(spark, "gift_transactions", [
        {"transaction_id": i, "stream_id": 1, "sender_id": user, "sent_at": _at(m)} for i, (user, m) in enumerate(sent)]
        + [{"transaction_id": 99, "stream_id": 5, "sender_id": 1, "sent_at": _at(5)}])
    got = {r[0]: tuple(r)[1:] for r in audience.gifts_while_watching(tx, streams, views).collect()}
    assert [got[i] for i in range(10)] == [
        (True, 0.0, 0), (True, 30.0, 1), (True, 60.0, 1), (True, 149.5, 1), (False, None, 1), (True, 39.0, 1),
        (False, None, 2), (False, None, 2), (False, None, 0), (True, 5.0, 1)]
    assert got[99] == (False, None, 0)


def test_last_event_is_carried_over_hours_and_ties(spark):
    at = "k int, at timestamp_ntz, "
    events = spark.createDataFrame([(1, _at(0), 5, "a"), (1, _at(0), 9, "b"), (1, _at(0), 9, "b"),
                                    (1, _at(600), 1, None), (2, _at(900), 2, "d")], at + "id int, what string")
    rows = spark.createDataFrame([(1, _at(m), m) for m in (-1, 0, 59, 130, 599, 600, 5_000)]
                                 + [(2, _at(0), -2), (3, _at(0), -3), (1, _at(0), 0)], at + "m int")
    got = sorted((r.m, r.event and r.event.id) for r in asof.last_before(rows, events, "k", "at", "id").collect())
    assert got == [(-3, None), (-2, None), (-1, None), (0, 9), (0, 9), (59, 9), (130, 9), (599, 9), (600, 1), (5_000, 1)]
