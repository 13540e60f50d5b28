"""Load checks and recomputed attributes against their DuckDB statements."""

from __future__ import annotations

import pytest

from castlytics.operators import enrich_sql, quality_sql
from castlytics.plans import jobs, reports
from support import COMPARED_FOLDERS, assert_same, folder

CASES = [
    ("check_row_constraints", jobs.check_row_constraints, quality_sql.CHECK_ROW_CONSTRAINTS_SQL,
     True),
    ("check_required_values", jobs.check_required_values, quality_sql.CHECK_REQUIRED_VALUES_SQL,
     True),
    ("check_unique_keys", jobs.check_unique_keys, quality_sql.CHECK_UNIQUE_KEYS_SQL, True),
    ("check_foreign_keys", jobs.check_foreign_keys, quality_sql.CHECK_FOREIGN_KEYS_SQL, True),
    ("table_row_counts", jobs.table_row_counts, quality_sql.TABLE_ROW_COUNTS_SQL, True),
    ("streamer_tiers", reports.streamer_tiers, enrich_sql.STREAMER_TIERS_SQL, False),
    ("flag_streamers", reports.flag_streamers, enrich_sql.FLAG_STREAMERS_SQL, False),
    ("enrich_streamers", reports.enrich_streamers, enrich_sql.ENRICH_STREAMERS_SQL, False),
    ("price_transactions", reports.price_transactions, enrich_sql.PRICE_TRANSACTIONS_SQL, False),
    ("transaction_audit", reports.transaction_audit, enrich_sql.TRANSACTION_AUDIT_SQL, True),
    ("stream_gift_totals", reports.stream_gift_totals, enrich_sql.STREAM_GIFT_TOTALS_SQL, False),
    ("streamer_earnings", reports.streamer_earnings, enrich_sql.STREAMER_EARNINGS_SQL, False),
]


@pytest.mark.parametrize("where", COMPARED_FOLDERS)
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, where, name, job, sql, ordered):
    tables = folder(where)
    assert_same(job(spark, tables), tables, sql, ordered=ordered)
