"""Live totals: fed in arrival batches with restarts, they end equal to the batch figures."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

import pytest
from pyspark.sql import functions as F
from castlytics.operators import revenue
from castlytics.sources.tables import Tables
from castlytics.streaming import alerts, live_sql, trending, visits
from frames import frame
from support import assert_same, folder


def split_into_files(df, dest: str, parts: int, seed: int) -> list[str]:
    """Write ``df`` as ``parts`` Parquet files of random rows, so late rows and repeated
    deliveries land in different arrival batches."""
    paths = []
    tagged = df.withColumn("_part", F.floor(F.rand(seed) * parts).cast("int")).cache()
    for i in range(parts):
        path = os.path.join(dest, f"batch-{i}")
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    tagged.unpersist()
    return paths


def arrive(path: str, source: str, i: int) -> None:
    """Move one written batch file into the watched folder."""
    part = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
    os.rename(os.path.join(path, part), os.path.join(source, f"part-{i:03d}.parquet"))


def same_rows(a, b):
    assert a.columns == b.columns

    def key(r):
        return tuple((x is None, str(x)) for x in r)
    assert sorted(map(tuple, a.collect()), key=key) == sorted(map(tuple, b.collect()), key=key)


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, folder("odd"))


def feed(spark, tmp_path, df, run, parts=3):
    """Deliver ``df`` in ``parts`` batches; ``run(source, state)`` after the first two and again
    after the last (a restart), then once more with nothing new."""
    staged, source, state = (str(tmp_path / d) for d in ("staged", "source", "state"))
    os.makedirs(source)
    batches = split_into_files(df, staged, parts, seed=17)
    for i in range(parts - 1):
        arrive(batches[i], source, i)
    run(source, state)
    arrive(batches[-1], source, parts - 1)
    run(source, state)
    return run(source, state)


def test_job_reads_a_table_stored_as_part_files(spark, tmp_path, tables):
    from castlytics.plans import jobs

    tx = tables.gift_transactions
    tx.repartition(3).write.parquet(str(tmp_path / "gift_transactions.parquet"))
    got = jobs.live_daily_revenue(spark, str(tmp_path))
    summary = revenue.daily_revenue_summary(tx).select("date", "num_transactions")
    same_rows(got.select("date", "num_transactions"), summary)


@pytest.mark.parametrize("report,sql", [(alerts.live_gift_alerts, live_sql.LIVE_GIFT_ALERTS_SQL),
                                        (trending.live_trending_streams, live_sql.LIVE_TRENDING_STREAMS_SQL)],
                         ids=["alerts", "trending"])
def test_late_gifts_correct_what_was_stored(spark, tmp_path, tables, report, sql):
    got = feed(spark, tmp_path, tables.gift_transactions, lambda source, state: report(spark, source, state))
    assert_same(got, folder("odd"), sql)


def test_late_views_and_messages_correct_visits(spark, tmp_path, tables):
    staged, seen, said, state = (str(tmp_path / d) for d in ("staged", "views", "messages", "state"))
    batches = {}
    for source, df in ((seen, tables.stream_views), (said, tables.chat_messages)):
        os.makedirs(source)
        batches[source] = split_into_files(df, os.path.join(staged, os.path.basename(source)), 2, seed=5)
    for i in range(2):
        for source, paths in batches.items():
            arrive(paths[i], source, i)
            got = visits.live_visits(spark, seen, said, state)
    assert_same(got, folder("odd"), live_sql.LIVE_VISITS_SQL)


def test_visits_are_the_same_however_activity_arrives(spark):
    rng, start = random.Random(3), dt.datetime(2025, 1, 1)
    rows = []
    for _ in range(600):
        since = start + dt.timedelta(minutes=10 * rng.randint(0, 600))
        until = since + dt.timedelta(minutes=rng.choice((0, 0, 10)))
        rows.append((rng.randint(1, 6), rng.randint(1, 4), since, until, 1, 0))
    stored = spark.createDataFrame([], visits.ACTIVITY)
    for k in range(3):
        some = spark.createDataFrame(rows[k::3], visits.ACTIVITY)
        stored = visits.join_visits(stored.unionByName(some)).drop("visit_start").localCheckpoint()
    expected = []
    for user in range(1, 7):
        end = None
        for _, stream, since, until, _, _ in sorted((r for r in rows if r[0] == user), key=lambda r: r[2]):
            if end is None or since - end > dt.timedelta(minutes=30):
                expected.append([user, since, until, 0, set()])
                end = until
            end = max(end, until)
            expected[-1][2] = end
            expected[-1][3] += 1
            expected[-1][4].add(stream)
    got = [(r.user_id, r.visit_start, r.visit_end, r.views, r.streams)
           for r in visits.whole_visits(visits.join_visits(stored)).collect()]
    assert got == [(u, a, b, n, len(s)) for u, a, b, n, s in expected]


def test_alerts_are_withdrawn(spark, tmp_path):
    source, state = str(tmp_path / "in"), str(tmp_path / "state")

    def send(*days_and_coins):
        rows = [{"transaction_id": 100 * day + coins, "receiver_id": 1, "total_coins": coins,
                 "sent_at": dt.datetime(2025, 1, 1) + dt.timedelta(days=day)} for day, coins in days_and_coins]
        frame(spark, "gift_transactions", rows).write.mode("append").parquet(source)
        return [(r.date.day, r.coins) for r in alerts.live_gift_alerts(spark, source, state).collect()]

    assert send(*[(day, 10) for day in range(6)], (7, 50)) == []
    assert send((6, 10)) == [(8, 50)]
    assert send((5, 90)) == []
    assert send((7, 60)) == [(8, 110)]
