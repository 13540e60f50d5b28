"""The command line stores a report and runs a job."""

from __future__ import annotations

from castlytics import cli
from support import folder


def test_report_is_stored(spark, tmp_path):
    out = str(tmp_path / "rank")
    cli.main(["report", "monthly_category_rank", folder("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == cli.REPORTS["monthly_category_rank"](
        spark, folder("sf0.001")).count()


def test_every_report_is_offered():
    choices = cli.parser()._subparsers._group_actions[0].choices["report"]
    names = [a for a in choices._actions if a.dest == "name"][0].choices
    assert {"daily_revenue_rolling", "ab_welch_t", "streamer_tiers"} <= set(names)


def test_report_takes_parameters(spark, tmp_path):
    out = str(tmp_path / "top")
    cli.main(["report", "top_streamers", folder("sf0.001"), "--set", "k=2", "--out", out])
    assert spark.read.parquet(out).count() == 2


def test_sql_runs_over_the_tables(spark, tmp_path):
    out = str(tmp_path / "sql")
    cli.main(["sql", "SELECT count(*) AS n FROM gifts WHERE coin_cost > 0", folder("sf0.001"),
              "--out", out])
    assert spark.read.parquet(out).first().n == 16
