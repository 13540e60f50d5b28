"""Sampling and assignment: sizes, distinctness, reproducibility and draw frequencies."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from castlytics.operators import sampling
from castlytics.sources.tables import Tables
from support import folder


def rows_set(df):
    return {tuple(r) for r in df.collect()}


def test_exact_sample_size_distinct_and_rows_as_stored(spark):
    users = Tables(spark, folder("sf0.01")).users
    s = sampling.sample_users_exact(users, n=250, seed=7)
    got = rows_set(s)
    assert s.count() == 250 and len(got) == 250
    assert got <= rows_set(users)
    assert rows_set(sampling.sample_users_exact(users, n=250, seed=7)) == got
    assert rows_set(sampling.sample_users_exact(users, n=250, seed=8)) != got


def test_exact_sample_larger_than_table_returns_every_row(spark):
    users = Tables(spark, folder("sf0.001")).users
    assert rows_set(sampling.sample_users_exact(users, n=10_000, seed=1)) == rows_set(users)


def test_exact_sample_does_not_depend_on_partitioning(spark):
    users = Tables(spark, folder("sf0.01")).users
    a = sampling.sample_users_exact(users, n=100, seed=3)
    b = sampling.sample_users_exact(users.repartition(13), n=100, seed=3)
    assert rows_set(a) == rows_set(b)


def test_weighted_draw_frequencies_within_five_standard_errors(spark):
    streamers = Tables(spark, folder("sf0.01")).streamers
    n = 100_000
    draws = sampling.sample_streamers_weighted(streamers, n=n, seed=11)
    assert draws.count() == n
    assert draws.select("draw_index").distinct().count() == n
    assert draws.agg(F.min("draw_index"), F.max("draw_index")).first() == (0, n - 1)
    weights = {r.streamer_id: r.follower_count for r in streamers.collect()}
    total = sum(w for w in weights.values() if w > 0)
    counts = {r.streamer_id: r["count"] for r in draws.groupBy("streamer_id").count().collect()}
    for sid, w in weights.items():
        q = max(w, 0) / total
        share = counts.get(sid, 0) / n
        if q == 0:
            assert share == 0
        else:
            assert abs(share - q) <= 5 * math.sqrt(q * (1 - q) / n) + 1e-12, (sid, share, q)


def test_assignment_sizes_and_values(spark):
    t = Tables(spark, folder("sf0.01"))
    out = sampling.assign_variants(t.users, t.ab_experiments, seed=5)
    rows = out.collect()
    active = t.users.where(F.lower(F.trim("account_status")) == "active").count()
    exps = {r.experiment_id: r for r in t.ab_experiments.collect()}
    per_exp = {}
    for r in rows:
        per_exp.setdefault(r.experiment_id, []).append(r)
    for eid, e in exps.items():
        expected = 0 if e.status.strip().lower() == "draft" else math.floor(
            active * e.traffic_pct / 100)
        assert len(per_exp.get(eid, [])) == expected, (eid, e.status)
    assert len({(r.experiment_id, r.user_id) for r in rows}) == len(rows)
    assert len({r.assignment_id for r in rows}) == len(rows)
    import datetime as dt

    for r in rows:
        start = dt.datetime.combine(exps[r.experiment_id].start_date, dt.time())
        assert start <= r.assigned_at < start + dt.timedelta(days=7)
        assert r.variant in ("control", "treatment")
    treated = sum(r.variant == "treatment" for r in rows)
    assert abs(treated - len(rows) / 2) <= 5 * math.sqrt(len(rows) / 4)
    again = sampling.assign_variants(t.users, t.ab_experiments, seed=5)
    assert rows_set(again) == {tuple(r) for r in rows}


def test_samples_are_the_first_in_hash_order(spark):
    users = Tables(spark, folder("sf0.01")).users
    drawn = {r.user_id for r in sampling.sample_users_exact(users, n=300, seed=9).collect()}
    order = users.select("user_id").orderBy(sampling._hash(9, "rank", "user_id"), "user_id").limit(300)
    assert drawn == {r.user_id for r in order.collect()}
