"""Stored-output jobs: round trips, counts, reruns and resuming after a failed stage."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from castlytics.operators import enrich
from castlytics.operators import revenue as rev
from castlytics.plans import store
from castlytics.plans import warehouse as wh
from castlytics.sources import files
from castlytics.sources.schema import TABLES
from castlytics.sources.tables import Tables
from support import approx_rows, folder


def multiset(df):
    return approx_rows(df.collect())


def counts(df, name="table_name", value="rows_written"):
    return {r[name]: r[value] for r in df.collect()}


@pytest.fixture(scope="module")
def odd(spark):
    return Tables(spark, folder("odd"))


def test_load_keeps_every_row(spark, tmp_path, odd):
    out = str(tmp_path / "wh")
    written = counts(wh.load_warehouse(spark, folder("odd"), out))
    assert set(written) == set(TABLES)
    stored = Tables(spark, out)
    for t in ("users", "gift_transactions", "user_sessions", "ab_events"):
        assert written[t] == odd[t].count()
        got, want = stored[t], odd[t]
        if t == "users":
            # A missing creation time is filled with the load time.
            assert got.where(F.col("created_at").isNull()).count() == 0
            got, want = got.drop("created_at"), want.drop("created_at")
        assert multiset(got) == multiset(want)
    created = multiset(stored.users.select("user_id", "created_at"))
    # A rerun replaces the stored tables rather than appending to them, and
    # fills missing creation times with the same load time as before.
    assert counts(wh.load_warehouse(spark, folder("odd"), out)) == written
    again = Tables(spark, out)
    assert again.gift_transactions.count() == written["gift_transactions"]
    assert multiset(again.users.select("user_id", "created_at")) == created


def test_export_json_reads_back_unchanged(spark, tmp_path, odd):
    out = str(tmp_path / "json")
    written = counts(wh.export_json(spark, folder("odd"), out))
    for t in TABLES:
        back = files.load_json_table(spark, os.path.join(out, t), t)
        assert written[t] == odd[t].count()
        assert multiset(back) == multiset(odd[t]), t


def test_bi_extracts_hold_report_rows_in_order(spark, tmp_path):
    out = str(tmp_path / "csv")
    written = counts(wh.export_bi_extracts(spark, folder("sf0.001"), out), "extract_name")
    t = Tables(spark, folder("sf0.001"))
    for name, build in wh.BI_EXTRACTS.items():
        report = build(t)
        back = files.read_csv(spark, os.path.join(out, name))
        assert back.columns == report.columns
        assert written[name] == report.count() == back.count()
        as_text = [tuple(None if v is None else str(v) for v in r) for r in report.collect()]
        assert [tuple(r) for r in back.collect()] == as_text, name


def test_clean_accounts_for_every_row(spark, tmp_path):
    out = str(tmp_path / "clean")
    res = {r.table_name: r for r in wh.clean_warehouse(spark, folder("odd"), out).collect()}
    clean = Tables(spark, out)
    for t in TABLES:
        r = res[t]
        df = clean[t]
        key = df.columns[0]
        distinct_keys = Tables(spark, folder("odd"))[t].select(key).distinct().count()
        assert r.rows_out + r.rows_quarantined <= distinct_keys <= r.rows_in
        assert df.count() == r.rows_out
        assert df.select(key).distinct().count() == r.rows_out
        bad = spark.read.parquet(os.path.join(out, "_quarantine", f"{t}.parquet"))
        assert bad.where(F.col("broken_rule").isNull()).count() == 0
    asg = clean.ab_assignments
    assert asg.select("experiment_id", "user_id").distinct().count() == asg.count()
    assert clean.users.where(F.col("platform") != F.lower(F.trim("platform"))).count() == 0


def test_refresh_totals_match_recomputed_values(spark, tmp_path):
    out = str(tmp_path / "refreshed")
    src = Tables(spark, folder("odd"))
    refreshed = wh.refresh_dimension_totals(spark, folder("odd"), out)
    res = {r.table_name: r for r in refreshed.collect()}
    new = Tables(spark, out)
    assert res["streams"].rows_written == src.streams.count() == new.streams.count()
    totals = enrich.stream_gift_totals(src.streams, src.gift_transactions)
    assert multiset(new.streams.select("stream_id", "total_gifts_value")) == multiset(totals)
    changed = (src.streams.alias("o").join(new.streams.alias("n"), "stream_id")
               .where(~F.col("o.total_gifts_value").eqNullSafe(F.col("n.total_gifts_value")))
               .count())
    assert res["streams"].rows_changed == changed
    assert new.users.columns == src.users.columns


def test_dashboard_figures_equal_reports(spark, tmp_path):
    out = str(tmp_path / "dash")
    written = counts(wh.dashboard_refresh(spark, folder("sf0.001"), out), "figure")
    assert set(written) == set(wh.DASHBOARD_FIGURES)
    t = Tables(spark, folder("sf0.001"))
    for name in ("revenue_kpis", "top_gifters", "heatmap_pivot", "ab_mean_ci"):
        stored = wh.read_figure(spark, out, name)
        assert multiset(stored) == multiset(wh.DASHBOARD_FIGURES[name](t))
        assert written[name] == stored.count()


def test_distinct_tables_are_not_reduced_again(spark, tmp_path):
    out = str(tmp_path)
    raw = Tables(spark, folder("odd"))
    for table, rows in wh.DISTINCT_ROWS.items():
        store.write_table(rows(raw), out, table)
    tables = wh.figure_tables(spark, folder("odd"), out)
    t = tables("revenue_kpis")
    for table, rows in wh.DISTINCT_ROWS.items():
        assert "Exchange" not in rows(t)._jdf.queryExecution().executedPlan().toString(), table
        assert multiset(rows(t)) == multiset(rows(raw)), table
    for name, figure in wh.DASHBOARD_FIGURES.items():
        assert multiset(figure(tables(name))) == multiset(figure(raw)), name


def test_nightly_resumes_at_failed_stage(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "nightly")
    real = wh.export_bi_extracts

    def broken(*args, **kwargs):
        raise RuntimeError("stage stopped for the test")

    monkeypatch.setattr(wh, "export_bi_extracts", broken)
    with pytest.raises(RuntimeError):
        wh.nightly_refresh(spark, folder("sf0.001"), out)
    # Completed stages are skipped on the rerun: loading again would fail here.
    monkeypatch.setattr(wh, "export_bi_extracts", real)
    monkeypatch.setattr(wh, "load_warehouse", broken)
    res = wh.nightly_refresh(spark, folder("sf0.001"), out).collect()
    assert [r.stage for r in res] == list(wh.NIGHTLY_STAGES)
    assert [r.stage_order for r in res] == list(range(1, 9))
    rows = {r.stage: r.rows_out for r in res}
    assert rows["load_warehouse"] == 11 and rows["export_bi_extracts"] == 6
    revenue = files.read_csv(spark, os.path.join(out, "extracts", "daily_revenue_summary"))
    clean = Tables(spark, os.path.join(out, "clean"))
    assert revenue.count() == rev.daily_revenue_summary(clean.gift_transactions).count()


def test_large_extract_part_files_keep_row_order(spark, tmp_path):
    import csv
    import glob

    df = (spark.range(1000).withColumnRenamed("id", "n")
          .repartitionByRange(4, F.desc("n")).sortWithinPartitions(F.desc("n")))
    out = str(tmp_path / "big")
    files.write_csv(df, out, single_file=False)
    parts = sorted(glob.glob(os.path.join(out, "part-*.csv")))
    assert len(parts) > 1
    rows = []
    for p in parts:
        with open(p, newline="", encoding="utf-8") as fh:
            rows += [int(r[0]) for r in list(csv.reader(fh))[1:]]
    assert rows == list(range(999, -1, -1))
