"""Experiment statistics on small samples whose answers were worked out by hand.

Continuous sample: control 1, 2, 2, 3, 4 and treatment 2, 3, 5, 6, 8, 9.
Binary sample: control 50 conversions of 1,000 users, treatment 70 of 1,000.
"""

from __future__ import annotations

import pytest

from castlytics.operators import experiments as ab
from frames import one_experiment

CONTROL = [1, 2, 2, 3, 4]
TREATMENT = [2, 3, 5, 6, 8, 9]


@pytest.fixture(scope="module")
def continuous(spark):
    return one_experiment(spark, "gifts_per_session", CONTROL, TREATMENT)


@pytest.fixture(scope="module")
def binary(spark):
    return one_experiment(spark, "subscription_conversion_rate",
                          [1.0] * 50 + [0.0] * 950, [1.0] * 70 + [0.0] * 930)


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def by_variant(df):
    return {r["variant"]: r for r in df.collect()}


def test_welch(continuous):
    r = one(ab.ab_welch_t(*continuous))
    assert (r.n_control, r.n_treatment) == (5, 6)
    assert r.t_stat == pytest.approx(-2.522744, abs=1e-6)
    assert r.df == pytest.approx(6.921979, abs=1e-6)
    assert r.p_value == pytest.approx(0.040016, abs=1e-6)


def test_student(continuous):
    r = one(ab.ab_student_t(*continuous))
    assert r.t_stat == pytest.approx(-2.350354, abs=1e-6)
    assert r.df == 9
    assert r.p_value == pytest.approx(0.043280, abs=1e-6)


def test_mann_whitney(continuous):
    r = one(ab.ab_mann_whitney(*continuous))
    assert r.u_stat == pytest.approx(4.5)
    assert r.p_value == pytest.approx(0.064769, abs=1e-6)


def test_mean_interval(continuous):
    r = by_variant(ab.ab_mean_ci(*continuous))["control"]
    assert r.mean == pytest.approx(2.4)
    assert (r.ci_low, r.ci_high) == (pytest.approx(0.984285, abs=1e-6),
                                     pytest.approx(3.815715, abs=1e-6))


def test_cohens_d_and_lift_and_power(continuous):
    r = one(ab.ab_cohens_d(*continuous))
    assert r.cohens_d == pytest.approx(1.423210, abs=1e-6)
    assert r.cohens_d_unweighted == pytest.approx(1.477867, abs=1e-6)
    assert r.label == "large"
    lift = one(ab.ab_lift(*continuous))
    assert lift.lift_pct == pytest.approx(129.166667, abs=1e-6)
    power = one(ab.ab_power(*continuous))
    assert power.required_n == 8
    assert power.powered is False


def test_descriptives(continuous):
    d = by_variant(ab.ab_descriptives(*continuous))
    assert (d["control"].n, d["control"].median) == (5, 2.0)
    assert d["treatment"].median == pytest.approx(5.5)
    assert d["treatment"].sd ** 2 == pytest.approx(7.5)


def test_box_stats(continuous):
    b = by_variant(ab.ab_box_stats(*continuous))["treatment"]
    # Quartiles of 2, 3, 5, 6, 8, 9 at positions 1.25, 2.5 and 3.75.
    assert (b.q1, b.median, b.q3) == (pytest.approx(3.5), pytest.approx(5.5), pytest.approx(7.5))
    assert (b.whisker_low, b.whisker_high, b.outliers) == (2.0, 9.0, 0)


def test_proportion_z(binary):
    r = one(ab.ab_proportion_z(*binary))
    assert (r.conversions_control, r.conversions_treatment) == (50, 70)
    assert r.z_stat == pytest.approx(1.883109, abs=1e-6)
    assert r.p_value == pytest.approx(0.059686, abs=1e-6)


def test_chi_squared_with_yates(binary):
    r = one(ab.ab_chi_squared(*binary))
    assert r.chi2 == pytest.approx(3.200355, abs=1e-6)
    assert r.p_value == pytest.approx(0.073622, abs=1e-6)


def test_intervals(binary):
    w = by_variant(ab.ab_wilson_ci(*binary))["control"]
    assert (w.ci_low, w.ci_high) == (pytest.approx(0.038130, abs=1e-6),
                                     pytest.approx(0.065314, abs=1e-6))
    d = by_variant(ab.ab_wald_ci(*binary))["control"]
    assert (d.ci_low, d.ci_high) == (pytest.approx(0.036492, abs=1e-6),
                                     pytest.approx(0.063508, abs=1e-6))


def test_cohens_h_lift_power(binary):
    assert one(ab.ab_cohens_h(*binary)).cohens_h == pytest.approx(0.084500, abs=1e-6)
    assert one(ab.ab_lift(*binary)).lift_pct == pytest.approx(40.0)
    assert one(ab.ab_power(*binary)).required_n == 2199


def test_contingency_margins(binary):
    cells = {(r.variant, r.converted): r for r in ab.ab_contingency(*binary).collect()}
    assert cells[("control", 1)].observed == 50
    assert cells[("treatment", 0)].observed == 930
    assert cells[("control", 1)].expected == pytest.approx(60.0)
    assert sum(r.observed for r in cells.values()) == 2000


def test_swapped_variants_flip_signs(spark):
    a = one_experiment(spark, "gifts_per_session", CONTROL, TREATMENT)
    b = one_experiment(spark, "gifts_per_session", TREATMENT, CONTROL)
    wa, wb = one(ab.ab_welch_t(*a)), one(ab.ab_welch_t(*b))
    assert wa.t_stat == pytest.approx(-wb.t_stat)
    assert wa.p_value == pytest.approx(wb.p_value)
    ma, mb = one(ab.ab_mann_whitney(*a)), one(ab.ab_mann_whitney(*b))
    # U of control plus U of treatment is the number of pairs.
    assert ma.u_stat + mb.u_stat == pytest.approx(30)
    assert ma.p_value == pytest.approx(mb.p_value)


def test_readout_significant_negative_lift_keeps_control(spark):
    # Treatment values are the control sample, so the treatment is significantly worse.
    r = one(ab.ab_readout(*one_experiment(spark, "gifts_per_session", TREATMENT, CONTROL)))
    assert r.significant is True
    assert r.lift_pct < 0
    assert r.recommendation == "keep control"
    r = one(ab.ab_readout(*one_experiment(spark, "gifts_per_session", CONTROL, TREATMENT)))
    assert r.recommendation == "roll out"


def test_no_conversions(spark):
    data = one_experiment(spark, "subscription_conversion_rate", [0.0] * 10, [0.0] * 12)
    z = one(ab.ab_proportion_z(*data))
    assert (z.z_stat, z.p_value) == (0.0, 1.0)
    assert one(ab.ab_chi_squared(*data)).chi2 is None


def test_conversions_truncate_but_rates_use_raw_values(spark):
    # One user with event values 1.0 and 0.5: two matched events, one conversion, rate 75%.
    exp, asg, _ = one_experiment(spark, "subscription_conversion_rate", [1.0], [0.0])
    from frames import frame
    import datetime as dt

    t0 = dt.datetime(2025, 1, 2)
    ev = frame(spark, "ab_events", [
        {"event_id": 1, "experiment_id": 1, "user_id": 1, "event_type": "subscription_conversion",
         "event_value": 1.0, "event_timestamp": t0},
        {"event_id": 2, "experiment_id": 1, "user_id": 1, "event_type": "subscription_conversion",
         "event_value": 0.5, "event_timestamp": t0},
        {"event_id": 3, "experiment_id": 1, "user_id": 2, "event_type": "subscription_conversion",
         "event_value": 0.0, "event_timestamp": t0}])
    c = by_variant(ab.ab_conversion_summary(exp, asg, ev))["control"]
    assert (c.num_users, c.conversions, c.conversion_rate_pct) == (2, 1, 75.0)
