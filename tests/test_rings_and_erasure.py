"""Gift rings, erasure and experiment health: against their statements, and what is stored."""

from __future__ import annotations

import random

import pytest

from castlytics.functions.graph import connected_groups
from castlytics.operators import erasure_sql, experiments_sql, rings_sql
from castlytics.plans import jobs, reports, warehouse
from castlytics.sources.tables import Tables
from support import COMPARED_FOLDERS, assert_same, folder


@pytest.mark.parametrize("where", COMPARED_FOLDERS)
@pytest.mark.parametrize("report,sql", [(jobs.gift_rings, rings_sql.GIFT_RINGS_SQL),
                                        (jobs.erase_deleted_users, erasure_sql.ERASE_DELETED_USERS_SQL),
                                        (reports.experiment_health, experiments_sql.EXPERIMENT_HEALTH_SQL)],
                         ids=["rings", "erasure", "health"])
def test_matches_statement(spark, where, report, sql):
    assert_same(report(spark, folder(where)), folder(where), sql)


def test_groups_of_chains_and_clusters(spark, tmp_path):
    rng = random.Random(3)
    nodes = rng.sample(range(1_000), 200)
    links = list(zip(nodes[:60], nodes[1:61])) + [(rng.choice(nodes[70:]), rng.choice(nodes[70:])) for _ in range(80)]
    root = {n: n for link in links for n in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    got = connected_groups(spark.createDataFrame(links, "a long, b long"), "a", "b", str(tmp_path)).collect()
    assert {r.node: r.root for r in got} == root and len(got) == len(root)


def test_erasure_takes_only_personal_data_of_deleted_users(spark, tmp_path):
    first, again = str(tmp_path / "first"), str(tmp_path / "again")
    report = warehouse.erase_deleted_users(spark, folder("odd"), first).collect()
    gone = {r.user_id for r in report}
    before, after = Tables(spark, folder("odd")), Tables(spark, first)
    for table, key in (("users", "user_id"), ("chat_messages", "user_id")):
        old = sorted(map(str, before[table].where(~before[table][key].isin(list(gone))).collect()))
        assert old == sorted(map(str, after[table].where(~after[table][key].isin(list(gone))).collect()))
        assert before[table].count() == after[table].count()
    for r in after.users.where(after.users.user_id.isin(list(gone))).collect():
        assert (r.username, r.email, r.gender, r.age) == (f"erased-{r.user_id}", f"erased-{r.user_id}", None, None)
    assert {r.message_text for r in after.chat_messages.where(after.chat_messages.user_id.isin(list(gone))).collect()} == {""}
    assert warehouse.erase_deleted_users(spark, first, again).collect() == report
    for table in ("users", "streamers", "streams", "chat_messages"):
        assert sorted(map(str, Tables(spark, again)[table].collect())) == sorted(map(str, after[table].collect()))
