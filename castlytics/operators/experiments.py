"""A/B experiment analysis for all experiments at once.

The unit of analysis is the assigned user.  Events are reduced per
(experiment, user) before they meet the assignments; per-variant moments are
reduced from those rows; every test statistic is column arithmetic on one
row per experiment that carries both variants' moments.  No sample is ever
collected to the driver or held by one task.

Sign conventions: t statistics are control minus treatment, while z, effect
sizes and lifts are treatment minus control.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlytics.functions import dedup, ranks, stats
from castlytics.functions.exprs import size_label, trim_lower

CONTINUOUS, BINARY = "continuous", "binary"
METRIC_KINDS = {"gifts_per_session": CONTINUOUS, "subscription_conversion_rate": BINARY}
CONTROL, TREATMENT = "control", "treatment"


def metric_kind(primary_metric: Column) -> Column:
    m = trim_lower(primary_metric)
    out = F.lit(None).cast("string")
    for name, kind in METRIC_KINDS.items():
        out = F.when(m == name, F.lit(kind)).otherwise(out)
    return out


def experiment_catalog(experiments: DataFrame, experiment_id: int | None = None) -> DataFrame:
    """Experiment metadata with a display name and the kind of analysis its metric gets."""
    e = experiments if experiment_id is None else experiments.where(
        F.col("experiment_id") == experiment_id)
    return e.select(
        "experiment_id", "experiment_name",
        F.initcap(F.replace("experiment_name", F.lit("_"), F.lit(" "))).alias("display_name"),
        "primary_metric", metric_kind(F.col("primary_metric")).alias("metric_kind"),
        trim_lower("status").alias("status"), "start_date", "end_date", "traffic_pct",
    ).orderBy("experiment_id")


def _of_kind(experiments: DataFrame, kind: str) -> DataFrame:
    return experiments.where(metric_kind(F.col("primary_metric")) == kind).select("experiment_id")


def ab_user_metric(assignments: DataFrame, events: DataFrame) -> DataFrame:
    """Per (experiment, assigned user with events): variant, mean event value and event count."""
    per_user = (dedup.events(events, "experiment_id", "user_id", "event_value")
                .groupBy("experiment_id", "user_id")
                .agg(F.avg("event_value").alias("metric"), F.count("*").alias("events")))
    a = dedup.assignments(assignments).select("experiment_id", "user_id", "variant")
    return per_user.join(a, ["experiment_id", "user_id"]).select(
        "experiment_id", "variant", "user_id", "metric", "events")


def continuous_metric(experiments: DataFrame, assignments: DataFrame,
                      events: DataFrame) -> DataFrame:
    """Per-user metric rows of continuous experiments (NULL metrics kept)."""
    return ab_user_metric(assignments, events).join(
        _of_kind(experiments, CONTINUOUS), "experiment_id", "left_semi")


def ab_continuous_summary(experiments: DataFrame, assignments: DataFrame,
                          events: DataFrame) -> DataFrame:
    m = continuous_metric(experiments, assignments, events)
    return (m.groupBy("experiment_id", "variant").agg(
        F.count("*").alias("num_users"),
        F.round(F.avg("metric"), 4).alias("mean_gifts_per_session"),
        F.round(F.var_pop("metric"), 4).alias("variance"),
        F.round(F.min("metric"), 2).alias("min_val"),
        F.round(F.max("metric"), 2).alias("max_val"),
        F.sum("events").alias("total_sessions"))
        .orderBy("experiment_id", "variant"))


def conversion_counts(experiments: DataFrame, assignments: DataFrame,
                      events: DataFrame) -> DataFrame:
    """Per binary experiment and variant: matched events, truncated and raw value sums."""
    per_user = (dedup.events(events, "experiment_id", "user_id", "event_value")
                .join(_of_kind(experiments, BINARY), "experiment_id", "left_semi")
                .groupBy("experiment_id", "user_id")
                .agg(F.count("*").alias("n"),
                     F.sum(F.col("event_value").cast("long")).alias("x"),
                     F.sum("event_value").alias("raw")))
    a = dedup.assignments(assignments).select("experiment_id", "user_id", "variant")
    return (per_user.join(a, ["experiment_id", "user_id"])
            .groupBy("experiment_id", "variant")
            .agg(F.sum("n").alias("num_users"),
                 F.coalesce(F.sum("x"), F.lit(0)).cast("long").alias("conversions"),
                 F.sum("raw").alias("raw")))


def ab_conversion_summary(experiments: DataFrame, assignments: DataFrame,
                          events: DataFrame) -> DataFrame:
    c = conversion_counts(experiments, assignments, events)
    return c.select(
        "experiment_id", "variant", "num_users", "conversions",
        F.round(F.try_divide(F.col("raw") * 100.0, F.col("num_users")), 2)
        .alias("conversion_rate_pct"),
        F.round(F.try_divide(F.col("raw"), F.col("num_users")), 6).alias("conversion_proportion"),
    ).orderBy("experiment_id", "variant")


def variant_moments(metric: DataFrame) -> DataFrame:
    """Per (experiment, variant) of the per-user rows: n non-null metrics, mean, variance, sd.

    A variant whose users all have NULL metrics keeps a row with ``n = 0``.
    """
    return metric.groupBy("experiment_id", "variant").agg(
        F.count("metric").alias("n"), F.avg("metric").alias("mean"),
        F.var_samp("metric").alias("var"), F.stddev_samp("metric").alias("sd"))


def _pair(per_variant: DataFrame, cols: list[str]) -> DataFrame:
    """One row per experiment with ``<col>_c`` and ``<col>_t`` for control and treatment.

    Only experiments that have both variants are kept.
    """
    aggs = []
    for c in cols:
        aggs.append(F.max(F.when(F.col("variant") == CONTROL, F.col(c))).alias(f"{c}_c"))
        aggs.append(F.max(F.when(F.col("variant") == TREATMENT, F.col(c))).alias(f"{c}_t"))
    has = [F.max((F.col("variant") == v).cast("int")).alias(f"_has_{v}")
           for v in (CONTROL, TREATMENT)]
    return (per_variant.where(F.col("variant").isin(CONTROL, TREATMENT))
            .groupBy("experiment_id").agg(*aggs, *has)
            .where((F.col(f"_has_{CONTROL}") == 1) & (F.col(f"_has_{TREATMENT}") == 1))
            .drop(f"_has_{CONTROL}", f"_has_{TREATMENT}"))


def moment_pairs(experiments: DataFrame, assignments: DataFrame, events: DataFrame) -> DataFrame:
    m = variant_moments(continuous_metric(experiments, assignments, events))
    return _pair(m, ["n", "mean", "var", "sd"])


def ab_descriptives(experiments: DataFrame, assignments: DataFrame,
                    events: DataFrame) -> DataFrame:
    metric = continuous_metric(experiments, assignments, events)
    mom = variant_moments(metric)
    med = ranks.interpolated_quantiles(metric, ["experiment_id", "variant"], "metric",
                                       {"median": 0.5})
    return (mom.where(F.col("n") > 0).join(med, ["experiment_id", "variant"], "left")
            .select("experiment_id", "variant", "n", "mean", "sd", "median")
            .orderBy("experiment_id", "variant"))


def _welch_cols() -> tuple[Column, Column, Column]:
    a = F.col("var_c") / F.col("n_c")
    b = F.col("var_t") / F.col("n_t")
    ok = (F.col("n_c") >= 2) & (F.col("n_t") >= 2) & ((a + b) > 0)
    t = (F.col("mean_c") - F.col("mean_t")) / F.sqrt(a + b)
    df = (a + b) * (a + b) / (a * a / (F.col("n_c") - 1) + b * b / (F.col("n_t") - 1))
    t, df = F.when(ok, t), F.when(ok, df)
    return t, df, stats.t_two_sided_p(t, df)


def ab_welch_t(experiments: DataFrame, assignments: DataFrame, events: DataFrame) -> DataFrame:
    p = moment_pairs(experiments, assignments, events)
    t, df, pv = _welch_cols()
    return p.select("experiment_id", F.col("n_c").alias("n_control"),
                    F.col("n_t").alias("n_treatment"), t.alias("t_stat"), df.alias("df"),
                    pv.alias("p_value")).orderBy("experiment_id")


def _pooled_sd() -> Column:
    n = F.col("n_c") + F.col("n_t")
    return F.sqrt(((F.col("n_c") - 1) * F.col("var_c") + (F.col("n_t") - 1) * F.col("var_t"))
                  / (n - 2))


def ab_student_t(experiments: DataFrame, assignments: DataFrame, events: DataFrame) -> DataFrame:
    p = moment_pairs(experiments, assignments, events)
    sp = _pooled_sd()
    ok = (F.col("n_c") >= 2) & (F.col("n_t") >= 2) & (sp > 0)
    t = F.when(ok, (F.col("mean_c") - F.col("mean_t"))
               / (sp * F.sqrt(1.0 / F.col("n_c") + 1.0 / F.col("n_t"))))
    df = F.when(ok, (F.col("n_c") + F.col("n_t") - 2).cast("double"))
    return p.select("experiment_id", F.col("n_c").alias("n_control"),
                    F.col("n_t").alias("n_treatment"), t.alias("t_stat"), df.alias("df"),
                    stats.t_two_sided_p(t, df).alias("p_value")).orderBy("experiment_id")


def ab_mann_whitney(experiments: DataFrame, assignments: DataFrame,
                    events: DataFrame) -> DataFrame:
    """Rank-sum test with mid-ranks for ties and a continuity correction (normal form)."""
    metric = continuous_metric(experiments, assignments, events).where(
        F.col("variant").isin(CONTROL, TREATMENT))
    vc = ranks.distinct_value_counts(metric, ["experiment_id"], "metric",
                                     {"kc": F.col("variant") == CONTROL})
    ranked = ranks.with_rank_offsets(vc, ["experiment_id"], "metric")
    k = F.col("k").cast("double")
    g = ranked.groupBy("experiment_id").agg(
        F.sum(F.col("kc") * (F.col("below") + (k + 1.0) / 2.0)).alias("rc"),
        F.sum(k * k * k - k).alias("ties"))
    pairs = moment_pairs(experiments, assignments, events).select(
        "experiment_id", F.col("n_c").alias("n_control"), F.col("n_t").alias("n_treatment"))
    nc, nt = F.col("n_control").cast("double"), F.col("n_treatment").cast("double")
    n = nc + nt
    u = F.col("rc") - nc * (nc + 1.0) / 2.0
    sigma = F.sqrt(nc * nt / 12.0 * (n + 1.0 - F.col("ties") / (n * (n - 1.0))))
    z = (F.abs(u - nc * nt / 2.0) - 0.5) / sigma
    both = (F.col("n_control") > 0) & (F.col("n_treatment") > 0)
    return pairs.join(g, "experiment_id", "left").select(
        "experiment_id", "n_control", "n_treatment",
        F.when(both, u).alias("u_stat"),
        F.when(both & (sigma > 0), F.least(F.lit(1.0), 2.0 * stats.normal_upper_tail(z)))
        .alias("p_value"),
    ).orderBy("experiment_id")


def ab_mean_ci(experiments: DataFrame, assignments: DataFrame, events: DataFrame,
               confidence: float = 0.95) -> DataFrame:
    m = variant_moments(continuous_metric(experiments, assignments, events)).where(F.col("n") > 0)
    q = stats.t_quantile(F.lit((1.0 + confidence) / 2.0), (F.col("n") - 1).cast("double"))
    half = F.when(F.col("n") >= 2, q * F.col("sd") / F.sqrt(F.col("n")))
    return m.select("experiment_id", "variant", "n", "mean",
                    (F.col("mean") - half).alias("ci_low"),
                    (F.col("mean") + half).alias("ci_high")).orderBy("experiment_id", "variant")


def _d_cols() -> tuple[Column, Column]:
    sp = _pooled_sd()
    diff = F.col("mean_t") - F.col("mean_c")
    d = F.when(sp == 0, F.lit(0.0)).otherwise(diff / sp)
    root = F.sqrt((F.col("var_c") + F.col("var_t")) / 2.0)
    return d, F.when(root != 0, diff / root)


def ab_cohens_d(experiments: DataFrame, assignments: DataFrame, events: DataFrame) -> DataFrame:
    p = moment_pairs(experiments, assignments, events).where(
        (F.col("n_c") >= 2) & (F.col("n_t") >= 2))
    d, du = _d_cols()
    return p.select("experiment_id", d.alias("cohens_d"), du.alias("cohens_d_unweighted"),
                    size_label(d).alias("label")).orderBy("experiment_id")


def rate_pairs(experiments: DataFrame, assignments: DataFrame, events: DataFrame) -> DataFrame:
    c = conversion_counts(experiments, assignments, events).withColumn(
        "rate", F.try_divide(F.col("conversions").cast("double"), F.col("num_users")))
    return _pair(c, ["num_users", "conversions", "rate"])


def ab_lift(experiments: DataFrame, assignments: DataFrame, events: DataFrame) -> DataFrame:
    cont = moment_pairs(experiments, assignments, events).select(
        "experiment_id", F.lit(CONTINUOUS).alias("metric_kind"),
        F.col("mean_c").alias("control_value"), F.col("mean_t").alias("treatment_value"),
        F.when(F.col("mean_c") != 0, 100.0 * (F.col("mean_t") - F.col("mean_c"))
               / F.col("mean_c")).alias("lift_pct"))
    binary = rate_pairs(experiments, assignments, events).select(
        "experiment_id", F.lit(BINARY).alias("metric_kind"),
        F.col("rate_c").alias("control_value"), F.col("rate_t").alias("treatment_value"),
        F.when(F.col("rate_c") == 0, F.lit(0.0))
        .otherwise(100.0 * (F.col("rate_t") - F.col("rate_c")) / F.col("rate_c"))
        .alias("lift_pct"))
    return cont.unionByName(binary).orderBy("experiment_id")


def _z_cols() -> tuple[Column, Column]:
    nc, nt = F.col("num_users_c"), F.col("num_users_t")
    pooled = (F.col("conversions_c") + F.col("conversions_t")) / (nc + nt)
    se = F.sqrt(pooled * (1.0 - pooled) * (1.0 / nc + 1.0 / nt))
    z = F.when(se == 0, F.lit(0.0)).otherwise((F.col("rate_t") - F.col("rate_c")) / se)
    return z, stats.normal_two_sided_p(z)


def ab_proportion_z(experiments: DataFrame, assignments: DataFrame,
                    events: DataFrame) -> DataFrame:
    p = rate_pairs(experiments, assignments, events)
    z, pv = _z_cols()
    return p.select("experiment_id", F.col("num_users_c").alias("n_control"),
                    F.col("conversions_c").alias("conversions_control"),
                    F.col("num_users_t").alias("n_treatment"),
                    F.col("conversions_t").alias("conversions_treatment"),
                    z.alias("z_stat"), pv.alias("p_value")).orderBy("experiment_id")


def ab_contingency(experiments: DataFrame, assignments: DataFrame,
                   events: DataFrame) -> DataFrame:
    p = rate_pairs(experiments, assignments, events)
    nc, nt = F.col("num_users_c"), F.col("num_users_t")
    xc, xt = F.col("conversions_c"), F.col("conversions_t")
    total = (nc + nt).cast("double")
    conv, non = (xc + xt).cast("double"), (nc + nt - xc - xt).cast("double")

    def cell(variant: str, converted: int, observed: Column, row: Column, column: Column) -> Column:
        return F.struct(F.lit(variant).alias("variant"), F.lit(converted).alias("converted"),
                        observed.cast("long").alias("observed"),
                        F.try_divide(row.cast("double") * column, total).alias("expected"))

    cells = F.array(cell(CONTROL, 0, nc - xc, nc, non), cell(CONTROL, 1, xc, nc, conv),
                    cell(TREATMENT, 0, nt - xt, nt, non), cell(TREATMENT, 1, xt, nt, conv))
    return (p.select("experiment_id", F.explode(cells).alias("c"))
            .select("experiment_id", "c.variant", "c.converted", "c.observed", "c.expected")
            .orderBy("experiment_id", "variant", "converted"))


def ab_chi_squared(experiments: DataFrame, assignments: DataFrame,
                   events: DataFrame) -> DataFrame:
    """Chi-squared test of the 2x2 table with Yates' continuity correction."""
    c = ab_contingency(experiments, assignments, events)
    dev = F.greatest(F.abs(F.col("observed") - F.col("expected")) - 0.5, F.lit(0.0))
    g = c.groupBy("experiment_id").agg(
        F.sum(F.try_divide(dev * dev, F.col("expected"))).alias("chi2"),
        F.min("expected").alias("_emin"))
    chi2 = F.when(F.col("_emin") > 0, F.col("chi2"))
    return g.select("experiment_id", chi2.alias("chi2"), F.lit(1).alias("dof"),
                    stats.chi2_1_upper_tail(chi2).alias("p_value")).orderBy("experiment_id")


def _rates(experiments: DataFrame, assignments: DataFrame, events: DataFrame) -> DataFrame:
    c = conversion_counts(experiments, assignments, events)
    return c.select("experiment_id", "variant", F.col("num_users").alias("n"),
                    F.try_divide(F.col("conversions").cast("double"), F.col("num_users"))
                    .alias("rate"))


def ab_wilson_ci(experiments: DataFrame, assignments: DataFrame, events: DataFrame,
                 confidence: float = 0.95, z: float | None = None) -> DataFrame:
    zz = z if z is not None else stats.normal_quantile_value(1.0 - (1.0 - confidence) / 2.0)
    r = _rates(experiments, assignments, events)
    n, p = F.col("n").cast("double"), F.col("rate")
    denom = 1.0 + zz * zz / n
    centre = (p + zz * zz / (2.0 * n)) / denom
    margin = zz * F.sqrt((p * (1.0 - p) + zz * zz / (4.0 * n)) / n) / denom
    return r.select("experiment_id", "variant", "n", "rate", (centre - margin).alias("ci_low"),
                    (centre + margin).alias("ci_high")).orderBy("experiment_id", "variant")


def ab_wald_ci(experiments: DataFrame, assignments: DataFrame, events: DataFrame,
               z: float = 1.96) -> DataFrame:
    r = _rates(experiments, assignments, events)
    half = z * F.sqrt(F.col("rate") * (1.0 - F.col("rate")) / F.col("n"))
    return r.select("experiment_id", "variant", "n", "rate", (F.col("rate") - half).alias("ci_low"),
                    (F.col("rate") + half).alias("ci_high")).orderBy("experiment_id", "variant")


def _h_col() -> Column:
    return 2.0 * (F.asin(F.sqrt("rate_t")) - F.asin(F.sqrt("rate_c")))


def ab_cohens_h(experiments: DataFrame, assignments: DataFrame, events: DataFrame) -> DataFrame:
    p = rate_pairs(experiments, assignments, events)
    return p.select("experiment_id", _h_col().alias("cohens_h"),
                    size_label(_h_col()).alias("label")).orderBy("experiment_id")


def ab_power(experiments: DataFrame, assignments: DataFrame, events: DataFrame,
             alpha: float = 0.05, power: float = 0.8) -> DataFrame:
    """Users per group needed to detect the observed effect; 'powered' compares the control size."""
    z = stats.normal_quantile_value(1.0 - alpha / 2.0) + stats.normal_quantile_value(power)
    d, _ = _d_cols()
    cont = moment_pairs(experiments, assignments, events).where(
        (F.col("n_c") >= 2) & (F.col("n_t") >= 2)).select(
        "experiment_id", F.abs(d).alias("effect_size"), F.col("n_c").alias("n_control"))
    binary = rate_pairs(experiments, assignments, events).select(
        "experiment_id", F.abs(_h_col()).alias("effect_size"),
        F.col("num_users_c").alias("n_control"))
    e = cont.unionByName(binary)
    req = F.when(F.col("effect_size") > 0,
                 F.ceil(2.0 * F.pow(z / F.col("effect_size"), 2.0))).cast("long")
    return e.where(F.col("effect_size").isNotNull()).select(
        "experiment_id", "effect_size", req.alias("required_n"), "n_control",
        F.coalesce(F.col("n_control") >= req, F.lit(False)).alias("powered"),
    ).orderBy("experiment_id")


def ab_histogram(experiments: DataFrame, assignments: DataFrame, events: DataFrame,
                 bins: int = 30) -> DataFrame:
    """Equal-width histogram over each variant's own range; the last bin includes the maximum."""
    m = continuous_metric(experiments, assignments, events).where(F.col("metric").isNotNull())
    keys = ["experiment_id", "variant"]
    rng = m.groupBy(*keys).agg(F.min("metric").alias("mn"), F.max("metric").alias("mx"),
                               F.count("*").alias("n"))
    same = F.col("mn") == F.col("mx")
    rng = rng.select(*keys, "n", F.when(same, F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
                     F.when(same, F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    v = F.col("metric")

    def edge(k: Column) -> Column:
        return F.col("lo") + k * F.col("w")

    raw = F.floor((v - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))).cast("int")
    fixed = (F.when(v < edge(raw), raw - 1)
             .when((v >= edge(raw + 1)) & (raw < bins - 1), raw + 1).otherwise(raw))
    counted = (m.join(F.broadcast(rng), keys).select(*keys, F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1))
                                        .alias("bin"))
               .groupBy(*keys, "bin").agg(F.count("*").alias("count")))
    grid = rng.select(*keys, "n", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
                      .alias("bin"))
    return (grid.join(counted, keys + ["bin"], "left").select(
        *keys, "bin", (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_start"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("bin_end"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        (F.coalesce("count", F.lit(0)) / (F.col("n") * F.col("w"))).alias("density"))
        .orderBy(*keys, "bin"))


def ab_box_stats(experiments: DataFrame, assignments: DataFrame,
                 events: DataFrame) -> DataFrame:
    """Quartiles, whiskers at the farthest values within 1.5 IQR of the box, and outliers."""
    m = continuous_metric(experiments, assignments, events).where(F.col("metric").isNotNull())
    keys = ["experiment_id", "variant"]
    vc = ranks.distinct_value_counts(m, keys, "metric")
    qs = ranks.quantiles_of_counts(vc, keys, "metric", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    # The low whisker is the smallest value at or above the low fence, so the
    # values below the whisker are exactly those below the fence (and likewise
    # above): whiskers and outliers come from one pass over the distinct values.
    metric, k = F.col("metric"), F.col("k")
    w = vc.join(F.broadcast(qs), keys).groupBy(*keys, "q1", "median", "q3").agg(
        F.min(F.when(metric >= lo_fence, metric)).alias("whisker_low"),
        F.max(F.when(metric <= hi_fence, metric)).alias("whisker_high"),
        F.sum(F.when((metric < lo_fence) | (metric > hi_fence), k).otherwise(F.lit(0)))
        .cast("long").alias("outliers"))
    return w.select(*keys, "q1", "median", "q3", "whisker_low", "whisker_high",
                    "outliers").orderBy(*keys)


def ab_readout(experiments: DataFrame, assignments: DataFrame, events: DataFrame,
               alpha: float = 0.05, confidence: float = 0.95) -> DataFrame:
    """One report row per analysed experiment with both variants."""
    cat = experiment_catalog(experiments).select("experiment_id", "display_name", "metric_kind")
    mp = moment_pairs(experiments, assignments, events)
    t, _, pv = _welch_cols()
    d, _ = _d_cols()
    ci = ab_mean_ci(experiments, assignments, events, confidence)
    ci_pair = _pair(ci, ["ci_low", "ci_high"])
    cont = mp.join(ci_pair, "experiment_id", "left").select(
        "experiment_id", F.col("n_c").alias("n_control"), F.col("n_t").alias("n_treatment"),
        F.col("mean_c").alias("estimate_control"), F.col("mean_t").alias("estimate_treatment"),
        F.col("ci_low_c").alias("ci_low_control"), F.col("ci_high_c").alias("ci_high_control"),
        F.col("ci_low_t").alias("ci_low_treatment"), F.col("ci_high_t").alias("ci_high_treatment"),
        t.alias("statistic"), pv.alias("p_value"), d.alias("effect_size"),
        F.when(F.col("mean_c") != 0, 100.0 * (F.col("mean_t") - F.col("mean_c"))
               / F.col("mean_c")).alias("lift_pct"))
    rp = rate_pairs(experiments, assignments, events)
    wil = _pair(ab_wilson_ci(experiments, assignments, events, confidence), ["ci_low", "ci_high"])
    z, zp = _z_cols()
    binary = rp.join(wil, "experiment_id", "left").select(
        "experiment_id", F.col("num_users_c").alias("n_control"),
        F.col("num_users_t").alias("n_treatment"),
        F.col("rate_c").alias("estimate_control"), F.col("rate_t").alias("estimate_treatment"),
        F.col("ci_low_c").alias("ci_low_control"), F.col("ci_high_c").alias("ci_high_control"),
        F.col("ci_low_t").alias("ci_low_treatment"), F.col("ci_high_t").alias("ci_high_treatment"),
        z.alias("statistic"), zp.alias("p_value"), _h_col().alias("effect_size"),
        F.when(F.col("rate_c") == 0, F.lit(0.0))
        .otherwise(100.0 * (F.col("rate_t") - F.col("rate_c")) / F.col("rate_c"))
        .alias("lift_pct"))
    both = cont.unionByName(binary).join(cat, "experiment_id")
    sig = F.coalesce(F.col("p_value") < alpha, F.lit(False))
    rec = (F.when(~sig, F.lit("extend experiment"))
           .when(F.col("lift_pct") < 0, F.lit("keep control"))
           .when(F.col("metric_kind") == CONTINUOUS, F.lit("roll out"))
           .otherwise(F.lit("evaluate revenue impact")))
    return both.select(
        "experiment_id", "display_name", "metric_kind", "n_control", "n_treatment",
        "estimate_control", "estimate_treatment", "ci_low_control", "ci_high_control",
        "ci_low_treatment", "ci_high_treatment", "statistic", "p_value", "effect_size",
        "lift_pct", sig.alias("significant"), rec.alias("recommendation"),
    ).orderBy("experiment_id")



def experiment_health(experiments: DataFrame, assignments: DataFrame, events: DataFrame) -> DataFrame:
    """Per experiment: what would make its readout wrong, to be checked before it is trusted.

    An uneven split (``split_p`` is the chance of one at least as uneven from a fair coin), users who
    were in both variants, users without events, and events of unassigned users or from before
    the assignment.  A user's first assignment counts.
    """
    key = ["experiment_id", "user_id"]
    first = assignments.groupBy(*key).agg(
        F.min(F.struct("assigned_at", "assignment_id", trim_lower("variant").alias("variant"))).alias("first"),
        (F.min(trim_lower("variant")) != F.max(trim_lower("variant"))).alias("switched"))
    seen = dedup.events(events, *key, "event_timestamp").withColumn("happened", F.lit(1))
    users = (first.join(seen, key, "full").groupBy(*key)
             .agg(F.any_value("first").alias("first"), F.any_value("switched").alias("switched"),
                  F.count("happened").alias("events"),
                  F.count_if(F.col("event_timestamp") < F.col("first.assigned_at")).alias("early")))
    assigned, variant = F.col("first").isNotNull(), F.col("first.variant")
    counts = {"control_users": F.count_if(variant == CONTROL), "treatment_users": F.count_if(variant == TREATMENT),
              "switched_users": F.count_if("switched"), "silent_users": F.count_if(assigned & (F.col("events") == 0)),
              "unassigned_events": F.sum(F.when(~assigned, F.col("events"))), "early_events": F.sum("early")}
    found = users.groupBy("experiment_id").agg(*[value.alias(name) for name, value in counts.items()])
    rows = experiments.select("experiment_id").join(found, "experiment_id", "left").select(
        "experiment_id", *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts])
    c, t = F.col("control_users"), F.col("treatment_users")
    uneven = stats.chi2_1_upper_tail((c - t) * (c - t) / (c + t).cast("double"))
    return rows.select("experiment_id", "control_users", "treatment_users", F.when(c + t > 0, uneven).alias("split_p"),
                       "switched_users", "silent_users", "unassigned_events", "early_events").orderBy("experiment_id")
