"""Experiment analyses against their DuckDB statements on generated and odd tables."""

from __future__ import annotations

import pytest

from castlytics.operators import experiments_sql as q
from castlytics.plans import reports
from support import COMPARED_FOLDERS, assert_same, folder

CASES = [
    ("experiment_catalog", q.EXPERIMENT_CATALOG_SQL, True),
    ("ab_user_metric", q.AB_USER_METRIC_SQL, False),
    ("ab_continuous_summary", q.AB_CONTINUOUS_SUMMARY_SQL, True),
    ("ab_conversion_summary", q.AB_CONVERSION_SUMMARY_SQL, True),
    ("ab_descriptives", q.AB_DESCRIPTIVES_SQL, True),
    ("ab_welch_t", q.AB_WELCH_T_SQL, True),
    ("ab_student_t", q.AB_STUDENT_T_SQL, True),
    ("ab_mann_whitney", q.AB_MANN_WHITNEY_SQL, True),
    ("ab_cohens_d", q.AB_COHENS_D_SQL, True),
    ("ab_lift", q.AB_LIFT_SQL, False),
    ("ab_proportion_z", q.AB_PROPORTION_Z_SQL, True),
    ("ab_contingency", q.AB_CONTINGENCY_SQL, True),
    ("ab_chi_squared", q.AB_CHI_SQUARED_SQL, True),
    ("ab_wilson_ci", q.AB_WILSON_CI_SQL, True),
    ("ab_wald_ci", q.AB_WALD_CI_SQL, True),
    ("ab_cohens_h", q.AB_COHENS_H_SQL, True),
    ("ab_power", q.AB_POWER_SQL, True),
    ("ab_histogram", q.AB_HISTOGRAM_SQL, True),
    ("ab_box_stats", q.AB_BOX_STATS_SQL, True),
]


@pytest.mark.parametrize("where", COMPARED_FOLDERS)
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_statement(spark, where, name, sql, ordered):
    tables = folder(where)
    assert_same(getattr(reports, name)(spark, tables), tables, sql, ordered=ordered)
