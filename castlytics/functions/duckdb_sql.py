"""Expression fragments shared by the DuckDB reference statements.

The reference statements (``*_sql.py`` beside each operator module) restate
what a report returns in plain SQL over the raw tables, for comparison in
tests.  DuckDB divides decimals in double precision, so exact half-away
rounding of a ratio is written in integer arithmetic here.
"""

from __future__ import annotations


def half_up(num: str, den: str, digits: int) -> str:
    """round(num / den, digits), half away from zero, for integer expressions; NULL if den = 0."""
    s = 10 ** digits
    n, d = f"CAST(({num}) AS HUGEINT)", f"CAST(NULLIF({den}, 0) AS HUGEINT)"
    return (f"(CAST(sign({n}) * ((2 * abs({n}) * {s} + {d}) // (2 * {d})) AS DOUBLE) / {s})")


def cents(money: str) -> str:
    """A dollar amount with two decimals as whole cents."""
    return f"CAST(({money}) * 100 AS HUGEINT)"


def dollars(money: str) -> str:
    """A dollar decimal sum rounded to cents, as a double."""
    return f"CAST(round({money}, 2) AS DOUBLE)"


TRANSACTIONS = "(SELECT DISTINCT * FROM gift_transactions)"
MESSAGES = "(SELECT DISTINCT * FROM chat_messages)"
EVENTS = "(SELECT DISTINCT * FROM ab_events)"

# Sessions once per session_id: the closed row wins, then the latest end and
# longest duration, then the larger values of the remaining columns.
SESSIONS = """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY session_id
  ORDER BY (session_end IS NOT NULL) DESC, session_end DESC NULLS LAST,
  duration_seconds DESC NULLS LAST, user_id DESC, session_start DESC, platform DESC NULLS LAST,
  pages_viewed DESC NULLS LAST, streams_watched DESC NULLS LAST, gifts_sent DESC NULLS LAST) AS rn
  FROM user_sessions) WHERE rn = 1)"""


def norm(col: str) -> str:
    """Trimmed, lower-cased enumeration value; empty becomes NULL."""
    return f"NULLIF(lower(trim({col})), '')"


def _simpson(upper: str, density: str, steps: int = 2000) -> str:
    """Simpson's rule for the integral of ``density`` (of x) from 0 to ``upper``."""
    x = f"(i * ({upper}) / {steps}.0)"
    w = f"CASE WHEN i = 0 OR i = {steps} THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END"
    return (f"(SELECT (({upper}) / {3 * steps}.0) * sum({w} * ({density.replace('$x', x)})) "
            f"FROM range(0, {steps + 1}) AS r(i))")


def normal_upper_tail(z: str) -> str:
    """1 - Phi(z) for z >= 0, by integrating the standard normal density."""
    return f"(0.5 - {_simpson(z, 'exp(-0.5 * $x * $x) / sqrt(2 * pi())')})"


def t_two_sided_p(t: str, df: str) -> str:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom, by integrating its density."""
    dens = (f"exp(lgamma(({df} + 1) / 2.0) - lgamma(({df}) / 2.0)) / sqrt(({df}) * pi()) "
            f"* pow(1 + $x * $x / ({df}), -(({df}) + 1) / 2.0)")
    return f"(1 - 2 * {_simpson(f'abs({t})', dens)})"


ASSIGNMENTS = """(SELECT experiment_id, user_id, variant FROM (
  SELECT experiment_id, user_id, NULLIF(lower(trim(variant)), '') AS variant,
         row_number() OVER (PARTITION BY experiment_id, user_id
                            ORDER BY assigned_at, assignment_id) AS rn
  FROM ab_assignments) WHERE rn = 1)"""

METRIC_KIND = """CASE lower(trim(primary_metric)) WHEN 'gifts_per_session' THEN 'continuous'
  WHEN 'subscription_conversion_rate' THEN 'binary' END"""
