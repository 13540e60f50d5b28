"""Periodic runs, conversation repair and nearest neighbours against brute force, on made-up rows."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F

from castlytics.llm import conversation_repair, nearest_neighbours, periodic_runs


def slow_runs(words):
    """Every stretch that no neighbour extends, by trying all lags and starts."""
    found, n = {}, len(words)
    for lag in range(1, n):
        start = lag
        while start < n:
            end = start
            while end < n and words[end] == words[end - lag]:
                end += 1
            if end > start and end - start + lag >= max(12, 2 * lag):
                found.setdefault((start - lag, end - start + lag), lag)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_agree_with_brute_force():
    rng = random.Random(1)
    texts = [[], ["a"], ["a"] * 11, ["a"] * 12, ["a"] * 300, list("ab") * 40, (["a"] * 30 + ["b"]) * 5]
    for k in range(400):
        words = rng.choices("abcdefgh"[:rng.randint(1, 8)], k=rng.randint(1, 60))
        if k % 2:
            part = rng.choices("abc", k=rng.randint(1, 25))
            words[rng.randint(0, len(words)):0] = (part * 5)[:rng.randint(1, 5 * len(part))]
        texts.append(words)
    for text, runs in zip(texts, periodic_runs.find_runs(texts)):
        assert runs == slow_runs(text), text


def test_texts_without_what_only_repeats(spark):
    texts = ["x " * 50_000, "say  it\n" + "one two three four " * 4 + "end", None, " \n", "no repeats",
             " ".join(map(str, range(30_000)))]
    docs = spark.createDataFrame(enumerate(texts), "runs int, text string")
    got = {r.runs: r.repeats for r in periodic_runs.find_periodic_runs(docs).collect()}
    assert [got[k].collapsed for k in range(6)] == [
        "x", "say it one two three four end", "", "", "no repeats", texts[5]]
    assert [list(map(tuple, got[k].runs)) for k in range(6)] == [[(0, 50_000, 1)], [(2, 16, 4)], [], [], [], []]
    assert periodic_runs.find_periodic_runs(docs.limit(0)).count() == 0


def slow_repair(kinds):
    """All ways to edit up to ``len(kinds)`` messages with at most three insertions before each."""
    ways = []
    roles = [[("D", "", 2)] if k == "x" else
             [("D", "", 2), ("K", k.lower(), 5 * k.isupper()), *[("R", r, 1 + 5 * k.isupper()) for r in "ua"]]
             for k in kinds]
    gaps = [("I" * n, "".join(r), 5 * n) for n in range(3) for r in itertools.product("ua", repeat=n)]
    for edits in itertools.product(*[x for r in roles for x in (gaps, r)], gaps):
        if re.fullmatch("(s?(ua)+)?", "".join(e[1] for e in edits)):
            ways.append((sum(e[2] for e in edits), "".join(e[0] for e in edits)))
    return min(ways)


def test_repairs_agree_with_brute_force():
    for n in range(3):
        for kinds in map("".join, itertools.product("suaSUAx", repeat=n)):
            assert conversation_repair.repair(kinds) == slow_repair(kinds), kinds
    assert conversation_repair.repair("sua") == (0, "KKK")
    assert conversation_repair.repair("suuaa") == (2, "KKRRK")
    assert conversation_repair.repair("ua" * 3_000 + "x") == (2, "K" * 6_000 + "D")


def test_conversations_are_repaired(spark):
    # Invented chat turns, some of them damaged on purpose.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 4, "assistant", "Hi!"),
            (2, 0, "user", "One."), (2, 1, "user", "Two."), (3, 0, "assistant", "cut of"), (4, None, None, None),
            (5, 2, "assistant", "Late."), (5, None, "user", "First.")]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, plan string")
    got = {r.conv_id: r for r in conversation_repair.repair_conversations(frame).collect()}
    assert (got[1].gaps, got[1].duplicate, got[1].illegal, got[1].cost, got[1].audit) == (2, 1, 1, 2, "KKDK")
    assert [tuple(m) for m in got[1].messages] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi!")]
    assert (got[2].illegal, got[2].audit, got[2].messages[1].role) == (1, "KR", "assistant")
    assert (got[3].truncated, got[3].cost, got[3].audit, got[3].messages) == (1, 2, "D", [])
    assert (got[4].blank, got[4].gaps, got[4].audit) == (1, 0, "D")
    assert (got[5].gaps, got[5].audit) == (0, "KK")
    assert conversation_repair.repair_conversations(frame.limit(0)).count() == 0


def neighbours(spark, rows, k=10, every=5):
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, rank int")
    got = {}
    for r in nearest_neighbours.nearest_neighbours(frame, F.col("vec_id") % every == 0, k).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.score, r.vec_id)
    assert all(sorted(found) == list(range(1, len(found) + 1)) for found in got.values())
    return {q: [found[n] for n in sorted(found)] for q, found in got.items()}


def slow_neighbours(rows, k=10, every=5):
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], dtype=np.float32).astype(float)
    return {i: sorted((float(np.sqrt(((v - vectors[at]) ** 2).sum())), int(ids[at]))
                      for at in range(len(ids)) if ids[at] != i)[:k]
            for i, v in zip(ids.tolist(), vectors) if i % every == 0}


def test_most_neighbours_are_found(spark):
    rng = np.random.default_rng(2)
    rows = list(enumerate(rng.standard_normal((3_000, 24)).tolist()))
    got, true = neighbours(spark, rows, every=20), slow_neighbours(rows, every=20)
    assert set(got) == set(true) and all(len(found) == 10 for found in got.values())
    hits = sum(len({i for _, i in got[q]} & {i for _, i in true[q]}) for q in true)
    assert hits >= 0.95 * 10 * len(true)


def test_copies_odd_vectors_and_few_rows(spark):
    rows = [(i, [1.0, 2.0]) for i in range(40)] + [(i, [float(i), 1.0]) for i in range(40, 45)]
    odd = [(50, None), (55, [0.0, 0.0]), (60, [1.0, None]), (65, [float("nan"), 1.0]), (70, [1.0]),
           (None, [1.0, 1.0]), (5, [1.0, 2.0]), (75, [float("inf"), 1.0]), (80, [])]
    assert neighbours(spark, rows + odd) == slow_neighbours(rows)
    assert neighbours(spark, rows[:3], k=10) == slow_neighbours(rows[:3])
    assert neighbours(spark, odd[:2]) == {} == neighbours(spark, [])
