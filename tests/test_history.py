"""The history of loads: what changed, every past load, and loads that come again."""

from __future__ import annotations

import datetime as dt

import pytest

from castlytics.plans import history
from frames import frame

DAYS = [dt.date(2025, 1, d) for d in range(1, 6)]


def gifts(spark, *rows):
    return {"gifts": frame(spark, "gifts", [dict(zip(("gift_id", "gift_name", "coin_cost"), r)) for r in rows])}


def changes(df):
    return sorted((r.row_id, r.change, tuple(r.changed_columns)) for r in df.collect())


def test_loads_are_compared_and_kept(spark, tmp_path):
    folder = str(tmp_path)
    loads = [gifts(spark, (1, "Rose", 5), (2, "Star", 9), (3, None, 1), (4, "a", 1), (4, "b", 1), (5, "x", 2), (5, "x", 2)),
             gifts(spark, (1, "Rose", 6), (3, None, 1), (4, "a", 1), (4, "c", 1), (5, "x", 2), (6, "New", 3)),
             gifts(spark, (1, "Rose", 5), (3, "Sun", None), (4, "a", 1), (5, "x", 2), (5, "y", 2))]
    found = [changes(history.apply_load(spark, load, folder, day)) for load, day in zip(loads, DAYS)]
    assert {c for _, c, _ in found[0]} == {"added", "ambiguous"}
    assert found[1] == [(1, "changed", ("coin_cost",)), (2, "removed", ()), (4, "ambiguous", ()), (6, "added", ())]
    assert found[2] == [(1, "changed", ("coin_cost",)), (3, "changed", ("gift_name", "coin_cost")),
                        (4, "ambiguous", ()), (5, "ambiguous", ()), (6, "removed", ())]
    for load, day in zip(loads, DAYS):
        assert (sorted(map(str, history.read_load(spark, folder, "gifts", day).collect()))
                == sorted({str(r) for r in load["gifts"].collect()}))
    versions = [(r.gift_id, r.coin_cost, r.valid_from, r.valid_until) for r in
                history.row_versions(spark, folder, "gifts").where("gift_id = 1").orderBy("valid_from").collect()]
    assert versions == [(1, 5, DAYS[0], DAYS[1]), (1, 6, DAYS[1], DAYS[2]), (1, 5, DAYS[2], None)]


def test_the_same_load_changes_nothing(spark, tmp_path):
    folder, load = str(tmp_path), gifts(spark, (1, "Rose", 5), (1, "Rose", 5), (2, None, None))
    history.apply_load(spark, load, folder, DAYS[1])
    before = history.row_versions(spark, folder, "gifts").collect()
    for day in (DAYS[1], DAYS[3], DAYS[0]):
        history.apply_load(spark, load, folder, day)
        assert sorted(history.row_versions(spark, folder, "gifts").collect()) == sorted(before)
    with pytest.raises(ValueError):
        history.apply_load(spark, gifts(spark, (3, "Star", 1)), folder, DAYS[0])
