"""Reach from daily summaries against exact counts, and phrases against their statement and by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from castlytics.operators import chat, chat_sql
from castlytics.operators.reach import calendar_periods
from castlytics.plans import reports, warehouse
from castlytics.sources.tables import Tables
from frames import frame
from support import COMPARED_FOLDERS, assert_same, duck_rows, folder

EXACT = """
WITH v AS (SELECT streamer_id, user_id, CAST(joined_at AS DATE) AS day FROM stream_views JOIN streams USING (stream_id))
SELECT streamer_id, count(DISTINCT user_id) FROM v WHERE day BETWEEN '{}' AND '{}' GROUP BY ROLLUP (streamer_id)
"""


def test_periods_cover_the_calendar():
    periods = calendar_periods(2024, 2025)
    assert len(periods) == 27 and periods[1] == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    assert periods[-1] == (dt.date(2024, 1, 1), dt.date(2025, 12, 31))


@pytest.mark.parametrize("where", COMPARED_FOLDERS)
def test_reach_is_close_to_the_exact_count(spark, tmp_path, where):
    periods = calendar_periods(2024, 2025)[::5] + [(dt.date(2024, 3, 9), dt.date(2024, 3, 9))]
    t = Tables(spark, folder(where))
    # Half of the views first; then all of them, so that half come again.
    warehouse.update_reach(spark, t.streams, t.stream_views.where("view_id % 2 = 0"), str(tmp_path))
    got = {(r.first_day, r.streamer_id): r.viewers for r in warehouse.reach_over_any_period(
        spark, folder(where), str(tmp_path), periods).collect()}
    true = {(a, s): n for a, b in periods for s, n in duck_rows(folder(where), EXACT.format(a, b))[1] if n}
    assert set(got) == set(true)
    errors = sorted(abs(got[k] - n) / max(n, 20) for k, n in true.items())
    assert errors[int(0.95 * len(errors))] <= 0.05 and errors[-1] <= 0.15


@pytest.mark.parametrize("where", COMPARED_FOLDERS)
def test_phrases_match_statement(spark, where):
    assert_same(reports.chat_phrases(spark, folder(where)), folder(where), chat_sql.CHAT_PHRASES_SQL)


def test_phrases_of_odd_messages(spark):
    texts = ["Go  team GO\tTeam", "go\nteam!", "", " one ", "go team", "so good"]
    rows = [{"message_id": i, "stream_id": 1, "sent_at": dt.datetime(2025, 1, 1), "message_text": t}
            for i, t in enumerate(texts)]
    got = chat.chat_phrases(frame(spark, "chat_messages", rows + rows[:1]), k=3).collect()
    assert [(r.phrase, r.messages) for r in got] == [("go team", 2), ("go team!", 1), ("so good", 1)]
