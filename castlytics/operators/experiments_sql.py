"""DuckDB statements stating what each experiment analysis returns, over the raw tables.

Tail probabilities are integrals of the normal or Student's t density by
Simpson's rule (``castlytics.functions.duckdb_sql``), accurate far beyond
the six decimals compared.
"""

from __future__ import annotations

from castlytics.functions.duckdb_sql import (ASSIGNMENTS, EVENTS, METRIC_KIND, normal_upper_tail,
                                             t_two_sided_p)

# Standard normal quantiles at 0.975 and 0.8.
Z_975 = 1.959963984540054
Z_80 = 0.8416212335729143

EXPERIMENT_CATALOG_SQL = f"""
SELECT experiment_id, experiment_name,
       array_to_string(list_transform(string_split(lower(replace(experiment_name, '_', ' ')), ' '),
                                      lambda w: upper(w[1]) || w[2:]), ' ') AS display_name,
       primary_metric, {METRIC_KIND} AS metric_kind, lower(trim(status)) AS status,
       start_date, end_date, traffic_pct
FROM ab_experiments ORDER BY experiment_id
"""

AB_USER_METRIC_SQL = f"""
SELECT e.experiment_id, a.variant, e.user_id, avg(e.event_value) AS metric, count(*) AS events
FROM {EVENTS} e JOIN {ASSIGNMENTS} a USING (experiment_id, user_id)
GROUP BY e.experiment_id, a.variant, e.user_id
"""

_KIND = f"kinds AS (SELECT experiment_id, {METRIC_KIND} AS kind FROM ab_experiments)"
_METRIC = f"""{_KIND},
um AS (SELECT m.* FROM ({AB_USER_METRIC_SQL}) m JOIN kinds k USING (experiment_id)
       WHERE k.kind = 'continuous')"""

AB_CONTINUOUS_SUMMARY_SQL = f"""
WITH {_METRIC}
SELECT experiment_id, variant, count(*) AS num_users, round(avg(metric), 4) AS mean_gifts_per_session,
       round(var_pop(metric), 4) AS variance, round(min(metric), 2) AS min_val,
       round(max(metric), 2) AS max_val, CAST(sum(events) AS BIGINT) AS total_sessions
FROM um GROUP BY experiment_id, variant ORDER BY experiment_id, variant
"""

_RATES = f"""cc AS (SELECT e.experiment_id, a.variant, count(*) AS num_users,
              CAST(coalesce(sum(CAST(trunc(e.event_value) AS BIGINT)), 0) AS BIGINT) AS conversions,
              sum(e.event_value) AS raw
       FROM {EVENTS} e JOIN {ASSIGNMENTS} a USING (experiment_id, user_id)
       JOIN kinds k USING (experiment_id) WHERE k.kind = 'binary'
       GROUP BY e.experiment_id, a.variant),
rates AS (SELECT *, CAST(conversions AS DOUBLE) / NULLIF(num_users, 0) AS rate FROM cc),
rp AS (SELECT c.experiment_id, c.num_users AS nc, c.conversions AS xc, c.rate AS pc,
              t.num_users AS nt, t.conversions AS xt, t.rate AS pt
       FROM rates c JOIN rates t USING (experiment_id)
       WHERE c.variant = 'control' AND t.variant = 'treatment')"""
_COUNTS = f"{_KIND},\n{_RATES}"

AB_CONVERSION_SUMMARY_SQL = f"""
WITH {_COUNTS}
SELECT experiment_id, variant, num_users, conversions,
       round(raw * 100.0 / NULLIF(num_users, 0), 2) AS conversion_rate_pct,
       round(raw / NULLIF(num_users, 0), 6) AS conversion_proportion
FROM cc ORDER BY experiment_id, variant
"""

_MOMENTS = f"""{_METRIC},
mom AS (SELECT experiment_id, variant, count(metric) AS n, avg(metric) AS mean,
               var_samp(metric) AS var, stddev_samp(metric) AS sd,
               quantile_cont(metric, 0.5) AS median
        FROM um GROUP BY experiment_id, variant),
mp AS (SELECT c.experiment_id, c.n AS n_c, c.mean AS mean_c, c.var AS var_c,
              t.n AS n_t, t.mean AS mean_t, t.var AS var_t
       FROM mom c JOIN mom t USING (experiment_id)
       WHERE c.variant = 'control' AND t.variant = 'treatment')"""

AB_DESCRIPTIVES_SQL = f"""
WITH {_MOMENTS}
SELECT experiment_id, variant, n, mean, sd, median FROM mom WHERE n > 0
ORDER BY experiment_id, variant
"""

AB_WELCH_T_SQL = f"""
WITH {_MOMENTS},
w AS (SELECT *, var_c / n_c AS a, var_t / n_t AS b FROM mp),
s AS (SELECT experiment_id, n_c, n_t,
             CASE WHEN n_c >= 2 AND n_t >= 2 AND a + b > 0 THEN (mean_c - mean_t) / sqrt(a + b) END AS t,
             CASE WHEN n_c >= 2 AND n_t >= 2 AND a + b > 0
                  THEN (a + b) * (a + b) / (a * a / (n_c - 1) + b * b / (n_t - 1)) END AS df
      FROM w)
SELECT experiment_id, n_c AS n_control, n_t AS n_treatment, t AS t_stat, df,
       {t_two_sided_p('t', 'df')} AS p_value
FROM s ORDER BY experiment_id
"""

_SP = "sqrt(((n_c - 1) * var_c + (n_t - 1) * var_t) / (n_c + n_t - 2))"

AB_STUDENT_T_SQL = f"""
WITH {_MOMENTS},
s AS (SELECT experiment_id, n_c, n_t,
             CASE WHEN n_c >= 2 AND n_t >= 2 AND {_SP} > 0
                  THEN (mean_c - mean_t) / ({_SP} * sqrt(1.0 / n_c + 1.0 / n_t)) END AS t,
             CASE WHEN n_c >= 2 AND n_t >= 2 AND {_SP} > 0
                  THEN CAST(n_c + n_t - 2 AS DOUBLE) END AS df
      FROM mp)
SELECT experiment_id, n_c AS n_control, n_t AS n_treatment, t AS t_stat, df,
       {t_two_sided_p('t', 'df')} AS p_value
FROM s ORDER BY experiment_id
"""

AB_MANN_WHITNEY_SQL = f"""
WITH {_MOMENTS},
v AS (SELECT experiment_id, variant, metric FROM um
      WHERE metric IS NOT NULL AND variant IN ('control', 'treatment')),
r AS (SELECT *, rank() OVER (PARTITION BY experiment_id ORDER BY metric) AS rk,
             count(*) OVER (PARTITION BY experiment_id, metric) AS k FROM v),
g AS (SELECT experiment_id,
             sum(CASE WHEN variant = 'control' THEN rk + (k - 1) / 2.0 ELSE 0 END) AS rc
      FROM r GROUP BY experiment_id),
ties AS (SELECT experiment_id, sum(CAST(k AS DOUBLE) * k * k - k) AS ties FROM (
           SELECT experiment_id, metric, count(*) AS k FROM v GROUP BY 1, 2) GROUP BY 1),
s AS (SELECT mp.experiment_id, mp.n_c, mp.n_t, CAST(mp.n_c AS DOUBLE) AS nc, CAST(mp.n_t AS DOUBLE) AS nt,
             g.rc, ties.ties
      FROM mp LEFT JOIN g USING (experiment_id) LEFT JOIN ties USING (experiment_id)),
z AS (SELECT *, rc - nc * (nc + 1) / 2 AS u,
             sqrt(nc * nt / 12.0 * (nc + nt + 1 - ties / ((nc + nt) * (nc + nt - 1)))) AS sigma FROM s)
SELECT experiment_id, n_c AS n_control, n_t AS n_treatment,
       CASE WHEN n_c > 0 AND n_t > 0 THEN u END AS u_stat,
       CASE WHEN n_c > 0 AND n_t > 0 AND sigma > 0 THEN least(1.0, 2 * (CASE
         WHEN (abs(u - nc * nt / 2) - 0.5) / sigma >= 0
         THEN {normal_upper_tail('(abs(u - nc * nt / 2) - 0.5) / sigma')}
         ELSE 1 - {normal_upper_tail('-(abs(u - nc * nt / 2) - 0.5) / sigma')} END)) END AS p_value
FROM z ORDER BY experiment_id
"""

AB_COHENS_D_SQL = f"""
WITH {_MOMENTS},
d AS (SELECT experiment_id, CASE WHEN {_SP} = 0 THEN 0.0 ELSE (mean_t - mean_c) / {_SP} END AS d,
             CASE WHEN sqrt((var_c + var_t) / 2) <> 0
                  THEN (mean_t - mean_c) / sqrt((var_c + var_t) / 2) END AS du
      FROM mp WHERE n_c >= 2 AND n_t >= 2)
SELECT experiment_id, d AS cohens_d, du AS cohens_d_unweighted,
       CASE WHEN abs(d) < 0.2 THEN 'negligible' WHEN abs(d) < 0.5 THEN 'small'
            WHEN abs(d) < 0.8 THEN 'medium' WHEN d IS NOT NULL THEN 'large' END AS label
FROM d ORDER BY experiment_id
"""

AB_LIFT_SQL = f"""
WITH {_MOMENTS}, {_RATES}
SELECT experiment_id, 'continuous' AS metric_kind, mean_c AS control_value, mean_t AS treatment_value,
       CASE WHEN mean_c <> 0 THEN 100.0 * (mean_t - mean_c) / mean_c END AS lift_pct FROM mp
UNION ALL
SELECT experiment_id, 'binary', pc, pt, CASE WHEN pc = 0 THEN 0.0 ELSE 100.0 * (pt - pc) / pc END
FROM rp
"""

_Z = """CASE WHEN sqrt(((xc + xt) / CAST(nc + nt AS DOUBLE)) * (1 - (xc + xt) / CAST(nc + nt AS DOUBLE))
                    * (1.0 / nc + 1.0 / nt)) = 0 THEN 0.0
     ELSE (pt - pc) / sqrt(((xc + xt) / CAST(nc + nt AS DOUBLE)) * (1 - (xc + xt) / CAST(nc + nt AS DOUBLE))
                           * (1.0 / nc + 1.0 / nt)) END"""

AB_PROPORTION_Z_SQL = f"""
WITH {_COUNTS},
z AS (SELECT *, {_Z} AS z FROM rp)
SELECT experiment_id, nc AS n_control, xc AS conversions_control, nt AS n_treatment,
       xt AS conversions_treatment, z AS z_stat, 2 * {normal_upper_tail('abs(z)')} AS p_value
FROM z ORDER BY experiment_id
"""

_CELLS = f"""{_COUNTS},
cells AS (
  SELECT experiment_id, 'control' AS variant, 0 AS converted, nc - xc AS observed,
         CAST(nc AS DOUBLE) * (nc + nt - xc - xt) / (nc + nt) AS expected FROM rp
  UNION ALL SELECT experiment_id, 'control', 1, xc, CAST(nc AS DOUBLE) * (xc + xt) / (nc + nt) FROM rp
  UNION ALL SELECT experiment_id, 'treatment', 0, nt - xt,
                   CAST(nt AS DOUBLE) * (nc + nt - xc - xt) / (nc + nt) FROM rp
  UNION ALL SELECT experiment_id, 'treatment', 1, xt, CAST(nt AS DOUBLE) * (xc + xt) / (nc + nt) FROM rp)"""

AB_CONTINGENCY_SQL = f"""
WITH {_CELLS}
SELECT experiment_id, variant, CAST(converted AS INTEGER) AS converted, CAST(observed AS BIGINT) AS observed,
       expected FROM cells ORDER BY experiment_id, variant, converted
"""

AB_CHI_SQUARED_SQL = f"""
WITH {_CELLS},
g AS (SELECT experiment_id,
             CASE WHEN min(expected) > 0
                  THEN sum(pow(greatest(abs(observed - expected) - 0.5, 0), 2) / expected) END AS chi2
      FROM cells GROUP BY experiment_id)
SELECT experiment_id, chi2, CAST(1 AS INTEGER) AS dof, 2 * {normal_upper_tail('sqrt(chi2)')} AS p_value
FROM g ORDER BY experiment_id
"""

AB_WILSON_CI_SQL = f"""
WITH {_COUNTS},
w AS (SELECT experiment_id, variant, num_users AS n, rate,
             (rate + {Z_975}^2 / (2.0 * num_users)) / (1 + {Z_975}^2 / num_users) AS centre,
             {Z_975} * sqrt((rate * (1 - rate) + {Z_975}^2 / (4.0 * num_users)) / num_users)
               / (1 + {Z_975}^2 / num_users) AS margin
      FROM rates)
SELECT experiment_id, variant, n, rate, centre - margin AS ci_low, centre + margin AS ci_high
FROM w ORDER BY experiment_id, variant
"""

AB_WALD_CI_SQL = f"""
WITH {_COUNTS}
SELECT experiment_id, variant, num_users AS n, rate,
       rate - 1.96 * sqrt(rate * (1 - rate) / num_users) AS ci_low,
       rate + 1.96 * sqrt(rate * (1 - rate) / num_users) AS ci_high
FROM rates ORDER BY experiment_id, variant
"""

_H = "2 * (asin(sqrt(pt)) - asin(sqrt(pc)))"

AB_COHENS_H_SQL = f"""
WITH {_COUNTS}
SELECT experiment_id, {_H} AS cohens_h,
       CASE WHEN abs({_H}) < 0.2 THEN 'negligible' WHEN abs({_H}) < 0.5 THEN 'small'
            WHEN abs({_H}) < 0.8 THEN 'medium' WHEN {_H} IS NOT NULL THEN 'large' END AS label
FROM rp ORDER BY experiment_id
"""

AB_POWER_SQL = f"""
WITH {_MOMENTS}, {_RATES},
e AS (SELECT experiment_id, abs(CASE WHEN {_SP} = 0 THEN 0.0 ELSE (mean_t - mean_c) / {_SP} END)
               AS effect_size, n_c AS n_control FROM mp WHERE n_c >= 2 AND n_t >= 2
      UNION ALL SELECT experiment_id, abs({_H}), nc FROM rp),
r AS (SELECT *, CASE WHEN effect_size > 0
                     THEN CAST(ceil(2 * pow(({Z_975} + {Z_80}) / effect_size, 2)) AS BIGINT) END AS required_n
      FROM e WHERE effect_size IS NOT NULL)
SELECT experiment_id, effect_size, required_n, n_control,
       coalesce(n_control >= required_n, false) AS powered
FROM r ORDER BY experiment_id
"""

AB_HISTOGRAM_SQL = f"""
WITH {_METRIC},
v AS (SELECT experiment_id, variant, metric FROM um WHERE metric IS NOT NULL),
rng AS (SELECT experiment_id, variant, count(*) AS n,
               CASE WHEN min(metric) = max(metric) THEN min(metric) - 0.5 ELSE min(metric) END AS lo,
               CASE WHEN min(metric) = max(metric) THEN max(metric) + 0.5 ELSE max(metric) END AS hi
        FROM v GROUP BY 1, 2),
b AS (SELECT v.experiment_id, v.variant, v.metric, r.lo, (r.hi - r.lo) / 30 AS w,
             CAST(floor((v.metric - r.lo) * 30 / (r.hi - r.lo)) AS INTEGER) AS raw
      FROM v JOIN rng r USING (experiment_id, variant)),
f AS (SELECT experiment_id, variant,
             least(greatest(CASE WHEN metric < lo + raw * w THEN raw - 1
                                 WHEN metric >= lo + (raw + 1) * w AND raw < 29 THEN raw + 1
                                 ELSE raw END, 0), 29) AS bin
      FROM b),
c AS (SELECT experiment_id, variant, bin, count(*) AS cnt FROM f GROUP BY 1, 2, 3),
grid AS (SELECT r.*, (r.hi - r.lo) / 30 AS w, CAST(g.bin AS INTEGER) AS bin
         FROM rng r, range(0, 30) AS g(bin))
SELECT g.experiment_id, g.variant, g.bin, g.lo + g.bin * g.w AS bin_start,
       g.lo + (g.bin + 1) * g.w AS bin_end, coalesce(c.cnt, 0) AS count,
       coalesce(c.cnt, 0) / (g.n * g.w) AS density
FROM grid g LEFT JOIN c USING (experiment_id, variant, bin)
ORDER BY g.experiment_id, g.variant, g.bin
"""

AB_BOX_STATS_SQL = f"""
WITH {_METRIC},
v AS (SELECT experiment_id, variant, metric FROM um WHERE metric IS NOT NULL),
q AS (SELECT experiment_id, variant, quantile_cont(metric, 0.25) AS q1,
             quantile_cont(metric, 0.5) AS median, quantile_cont(metric, 0.75) AS q3
      FROM v GROUP BY 1, 2),
w AS (SELECT q.*, min(v.metric) FILTER (WHERE v.metric >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
             max(v.metric) FILTER (WHERE v.metric <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high
      FROM q JOIN v USING (experiment_id, variant) GROUP BY ALL)
SELECT w.experiment_id, w.variant, w.q1, w.median, w.q3, w.whisker_low, w.whisker_high,
       count(*) FILTER (WHERE v.metric < w.whisker_low OR v.metric > w.whisker_high) AS outliers
FROM w JOIN v USING (experiment_id, variant) GROUP BY ALL ORDER BY w.experiment_id, w.variant
"""

EXPERIMENT_HEALTH_SQL = f"""
WITH v AS (SELECT experiment_id, user_id, lower(trim(variant)) AS variant, assigned_at, assignment_id FROM ab_assignments),
a AS (SELECT experiment_id, user_id, arg_min(variant, (assigned_at, assignment_id)) AS variant,
             min(assigned_at) AS assigned_at, count(DISTINCT variant) > 1 AS switched FROM v GROUP BY ALL),
e AS (SELECT e.*, a.assigned_at FROM {EVENTS} e LEFT JOIN a USING (experiment_id, user_id)),
n AS (SELECT experiment_id, (SELECT count(*) FROM a WHERE experiment_id = x.experiment_id AND variant = 'control') AS c,
             (SELECT count(*) FROM a WHERE experiment_id = x.experiment_id AND variant = 'treatment') AS t
      FROM ab_experiments x)
SELECT experiment_id, c AS control_users, t AS treatment_users,
       CASE WHEN c + t > 0 THEN 2 * {normal_upper_tail("abs(c - t) / sqrt(c + t)")} END AS split_p,
       (SELECT count(*) FROM a WHERE experiment_id = n.experiment_id AND switched) AS switched_users,
       (SELECT count(*) FROM a WHERE experiment_id = n.experiment_id AND user_id NOT IN
          (SELECT user_id FROM e WHERE experiment_id = n.experiment_id)) AS silent_users,
       (SELECT count(*) FROM e WHERE experiment_id = n.experiment_id AND assigned_at IS NULL) AS unassigned_events,
       (SELECT count(*) FROM e WHERE experiment_id = n.experiment_id AND event_timestamp < assigned_at) AS early_events
FROM n
"""
