"""Recommendations and lapse risk: their rules by hand, and their quality on later data."""

from __future__ import annotations

import datetime as dt

import pytest

from castlytics.operators import lapse, recommend
from castlytics.plans import warehouse as wh
from frames import frame
from support import COMPARED_FOLDERS, folder


def tables(where: str, *names: str):
    import duckdb

    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder(where)}/{name}.parquet')")
    return con


@pytest.mark.parametrize("where", COMPARED_FOLDERS + ("sf0.1",))
def test_recommendations_beat_the_most_watched(spark, tmp_path, where):
    con = tables(where, "streams", "stream_views")
    con.register("rec", wh.recommend_streamers(spark, folder(where), str(tmp_path)).toPandas())
    con.execute(f"""
        CREATE TABLE pairs AS SELECT user_id, streamer_id, MIN(joined_at) AS since
        FROM stream_views JOIN streams USING (stream_id) GROUP BY ALL;
        CREATE TABLE past AS SELECT * FROM pairs WHERE since < TIMESTAMP '{recommend.AS_OF}';
        CREATE TABLE known AS SELECT streamer_id, COUNT(*) AS viewers FROM past GROUP BY ALL;
        CREATE TABLE next AS SELECT * FROM pairs WHERE since >= TIMESTAMP '{recommend.AS_OF}'
            AND user_id IN (SELECT user_id FROM past) AND streamer_id IN (SELECT streamer_id FROM known);
        CREATE TABLE popular AS
        SELECT user_id, streamer_id FROM (SELECT DISTINCT user_id FROM past) CROSS JOIN known
        ANTI JOIN past USING (user_id, streamer_id)
        QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY viewers DESC, streamer_id) <= 10""")

    def one(sql: str):
        return con.execute(sql).fetchone()[0]

    assert one("SELECT COUNT(*) FROM rec SEMI JOIN past USING (user_id, streamer_id)") == 0
    assert one("SELECT COUNT(*) - COUNT(DISTINCT (user_id, streamer_id)) FROM rec") == 0
    # As many rows for each user as there are streamers they do not know, up to ten, ranked from 1.
    assert one("""SELECT COUNT(*) FROM (SELECT user_id, COUNT(*) AS n FROM popular GROUP BY ALL) p
        FULL JOIN (SELECT user_id, COUNT(*) AS n, MAX(rank) AS last FROM rec GROUP BY ALL) r USING (user_id)
        WHERE p.n IS DISTINCT FROM r.n OR r.last <> r.n""") == 0
    assert one("""SELECT COUNT(*) FROM rec a JOIN rec b ON a.user_id = b.user_id AND a.rank = b.rank + 1
        WHERE a.score > b.score""") == 0
    hits, base = (one(f"SELECT COUNT(*) FROM {t} SEMI JOIN next USING (user_id, streamer_id)")
                  for t in ("rec", "popular"))
    assert hits >= base * (1.2 if one("SELECT COUNT(*) FROM known") >= 100 else 1)


def test_lists_longer_than_the_broadcast_part(spark, monkeypatch):
    monkeypatch.setattr(recommend, "TOP_PLACES", 3)
    at = dt.datetime(2025, 1, 1)
    streams = frame(spark, "streams", [{"stream_id": i, "streamer_id": i, "category": "Art" if i % 2 else " art"}
                                       for i in range(12)])
    # User 1 has watched all streamers but two, user 2 only one.
    seen = [(1, i) for i in range(10)] + [(2, 0), (3, 10), (3, 11), (4, 11), (5, 99)]
    views = frame(spark, "stream_views", [{"view_id": n, "stream_id": s, "user_id": u, "joined_at": at}
                                          for n, (u, s) in enumerate(seen)] * 2)
    history = recommend.watch_history(streams, views)
    rows = recommend.recommend_streamers(history, recommend.watched_streamers(history), k=4).collect()
    got = {u: [r.streamer_id for r in sorted(rows, key=lambda r: r["rank"]) if r.user_id == u] for u in range(1, 6)}
    assert got[1] == [11, 10]
    assert got[2][0] == 11 and [len(got[u]) for u in range(1, 6)] == [2, 4, 4, 4, 0]


@pytest.mark.parametrize("where", COMPARED_FOLDERS)
def test_lapse_risk_ranks_and_is_calibrated(spark, tmp_path, where):
    con = tables(where, "users", "user_sessions")
    con.register("risk", wh.user_lapse_risk(spark, folder(where), str(tmp_path)).toPandas())
    rows = con.execute(f"""
        SELECT lapse_probability, COUNT(DISTINCT session_id) FILTER (session_start < t) AS n,
            COUNT(*) FILTER (session_start >= t AND session_start < t + INTERVAL 30 DAY) = 0 AS lapsed
        FROM user_sessions SEMI JOIN users USING (user_id) LEFT JOIN risk USING (user_id),
            (SELECT TIMESTAMP '{lapse.AS_OF}' AS t)
        GROUP BY user_id, lapse_probability HAVING n > 0""").df()
    assert rows["lapse_probability"].between(0, 1).all()
    assert len(rows) == con.execute("SELECT COUNT(*) FROM risk").fetchone()[0]

    def chance_to_rank_right(score):
        lapsed, rank = rows["lapsed"], score.rank()
        n = lapsed.sum()
        return (rank[lapsed].sum() - n * (n + 1) / 2) / (n * (len(rows) - n))

    assert chance_to_rank_right(rows["lapse_probability"]) >= chance_to_rank_right(-rows["n"])
    assert abs(rows["lapse_probability"].mean() - rows["lapsed"].mean()) < 0.05


def test_lapse_risk_ignores_later_rows_and_empty_history(spark):
    def risk(sessions):
        empty = [frame(spark, t, []) for t in ("gift_transactions", "chat_messages", "stream_views")]
        users = frame(spark, "users", [{"user_id": u} for u in range(1, 6)] * 2)
        rows = [{"session_id": i, "user_id": u, "session_start": lapse.AS_OF + dt.timedelta(days=d)}
                for i, (u, d) in enumerate(sessions)]
        return {r.user_id: r.lapse_probability for r in lapse.user_lapse_risk(
            lapse.activity(users, frame(spark, "user_sessions", rows * 2), *empty)).collect()}

    past = [(1, d) for d in range(-200, 0, 9)] + [(2, -150), (3, -80), (4, -1), (9, -5)]
    got = risk(past)
    assert set(got) == {1, 2, 3, 4} and got[1] < got[2]
    assert risk(past + [(2, 0), (2, 3), (5, 1)]) == pytest.approx(got)
    assert risk([(1, -2)]) == {1: 0.5} and risk([]) == {}
