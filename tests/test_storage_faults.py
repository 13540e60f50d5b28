"""Stored output keeps its declared form: extracts, tables, quarantines and live totals."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import json
import os

import pytest

from castlytics.operators import revenue as rev
from castlytics.plans import jobs, warehouse
from castlytics.sources import files
from castlytics.sources.schema import SCHEMAS, TABLES
from castlytics.sources.tables import table_path
from frames import frame
from support import folder

T0 = dt.datetime(2025, 1, 2, 12, 0)


def test_senders_without_dollars_count_as_gifters(spark):
    users = frame(spark, "users", [{"user_id": 1, "country": "FR"}, {"user_id": 2, "country": "FR"}])
    tx = frame(spark, "gift_transactions", [
        {"transaction_id": 1, "sender_id": 1, "quantity": 1, "sent_at": T0}])
    got = rev.country_breakdown(users, tx, frame(spark, "user_sessions", [])).first()
    assert (got.gift_senders, got.gift_revenue_usd, got.arpu_gifters) == (1, 0.0, 0.0)


def test_csv_reads_back_unchanged(spark, tmp_path):
    # Made-up text with everything a CSV writer can trip over.
    rows = [(' us ', 12345678.9), ('line one\nline two', 0.5), ('say "hi", twice', 144.0), (None, None)]
    files.write_csv(spark.createDataFrame(rows, "text string, amount double"), str(tmp_path / "x"))
    [part] = glob.glob(str(tmp_path / "x" / "part-*.csv"))
    with open(part, newline="", encoding="utf-8") as f:
        assert list(csv.reader(f)) == [["text", "amount"], [" us ", "12345678.9"],
                                       ["line one\nline two", "0.5"], ['say "hi", twice', "144.0"],
                                       ["", ""]]


def test_json_keeps_fractions_only_where_there_are_some(spark, tmp_path):
    rows = [{"view": 1}, {"view": 2}]
    times = [T0, T0.replace(microsecond=250_000)]
    df = spark.createDataFrame([(r["view"], t) for r, t in zip(rows, times)], "id long, at timestamp_ntz")
    files.write_json(df, str(tmp_path / "x"))
    seen = {r["id"]: r["at"] for p in glob.glob(str(tmp_path / "x" / "part-*"))
            for r in map(json.loads, open(p))}
    assert seen == {1: "2025-01-02 12:00:00", 2: "2025-01-02 12:00:00.25"}


def test_json_arrays_load(spark, tmp_path):
    path = tmp_path / "gifts.json"
    path.write_text(json.dumps([{"gift_id": 1, "gift_name": "Rose", "coin_cost": 5},
                                {"gift_id": 2, "gift_name": "Star", "coin_cost": 9}]))
    got = files.read_raw(spark, str(path), "gifts", "json_array").collect()
    assert [(r.gift_id, r.gift_name, r.coin_cost) for r in got] == [(1, "Rose", 5), (2, "Star", 9)]


def test_loaded_tables_have_exactly_their_declared_columns(spark, tmp_path):
    warehouse.load_warehouse(spark, folder("sf0.001"), str(tmp_path))
    for table in TABLES:
        assert spark.read.parquet(table_path(str(tmp_path), table)).columns == SCHEMAS[table].names


def test_cleaning_normalises_only_its_columns(spark, tmp_path):
    raw = str(tmp_path / "raw")
    rows = {"gifts": [{"gift_id": 1, "gift_name": "Rose", "coin_cost": 5, "category": "basic",
                       "animation_type": " Standard", "is_active": 1}],
            "streams": [{"stream_id": 1, "streamer_id": 1, "category": " Music", "status": "ended"}]}
    for table in TABLES:
        frame(spark, table, rows.get(table, [])).write.parquet(table_path(raw, table))
    clean = str(tmp_path / "clean")
    got = {r.table_name: r for r in warehouse.clean_warehouse(spark, raw, clean).collect()}
    assert (got["gifts"].rows_out, got["gifts"].rows_quarantined) == (0, 1)
    assert spark.read.parquet(table_path(clean, "streams")).first().category == "music"


def test_job_folder_of_a_uri_does_not_depend_on_the_working_directory(spark, tmp_path, monkeypatch):
    here = jobs.job_dir(spark, "x", "s3a://b/t")
    monkeypatch.chdir(tmp_path)
    assert jobs.job_dir(spark, "x", "s3a://b/t") == here


def test_readout_stores_the_kinds_of_analysis(spark, tmp_path):
    warehouse.ab_readout(spark, folder("sf0.001"), str(tmp_path))
    kinds = spark.read.parquet(table_path(str(tmp_path), "analysis_kinds"))
    assert kinds.columns == ["experiment_id", "experiment_name", "metric_kind"] and kinds.count() == 5


def _chat(i: int, paid: int) -> dict:
    return {"message_id": i, "stream_id": 1 + i % 2, "user_id": i, "message_text": "hello",
            "is_superchat": paid, "superchat_amount": 40 * paid, "sent_at": T0}
