"""Distribution functions as Spark SQL column expressions.

Tail probabilities and quantiles call the special functions of Apache
Commons Math, which ships with Spark, through ``try_reflect``; they run in
the JVM and return NULL for NULL input.  The Student-t quantile has no
closed form and is found by bisection on the regularised incomplete beta
function inside a single ``aggregate`` expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_ERF = "org.apache.commons.math3.special.Erf"
_BETA = "org.apache.commons.math3.special.Beta"


def _num(x: Column | float) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def _call(cls: str, method: str, *args: Column | float) -> Column:
    return F.try_reflect(F.lit(cls), F.lit(method),
                         *[_num(a).cast("double") for a in args]).cast("double")


def erfc(x: Column | float) -> Column:
    return _call(_ERF, "erfc", x)


def normal_two_sided_p(z: Column) -> Column:
    """P(|Z| >= |z|) for a standard normal Z."""
    return erfc(F.abs(z) / math.sqrt(2.0))


def normal_upper_tail(z: Column) -> Column:
    """P(Z >= z) = 1 - Phi(z)."""
    return erfc(z / math.sqrt(2.0)) / 2.0


def normal_quantile_value(p: float) -> float:
    """Phi^-1(p) as a Python float, for parameters fixed before a job runs."""
    from statistics import NormalDist

    return NormalDist().inv_cdf(p)


def regularized_beta(x: Column, a: Column, b: Column | float) -> Column:
    return _call(_BETA, "regularizedBeta", x, a, b)


def t_two_sided_p(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    return regularized_beta(df / (df + t * t), df / 2.0, 0.5)


def chi2_1_upper_tail(x: Column) -> Column:
    """P(X >= x) for the chi-squared distribution with one degree of freedom."""
    return erfc(F.sqrt(x / 2.0))


def t_quantile(p: Column | float, df: Column, iterations: int = 200,
               upper: float = 1.0e7) -> Column:
    """The ``p`` quantile of Student's t with ``df`` degrees of freedom, by bisection."""
    p = _num(p)
    upper_p = F.greatest(p, 1.0 - p)
    tail = 1.0 - upper_p

    def step(acc: Column, _i: Column) -> Column:
        mid = (acc["lo"] + acc["hi"]) / 2.0
        beyond = t_two_sided_p(mid, df) / 2.0
        return F.when(beyond > tail, F.struct(mid.alias("lo"), acc["hi"].alias("hi"))) \
            .otherwise(F.struct(acc["lo"].alias("lo"), mid.alias("hi")))

    start = F.struct(F.lit(0.0).alias("lo"), F.lit(upper).alias("hi"))
    q = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), start, step,
                    lambda acc: (acc["lo"] + acc["hi"]) / 2.0)
    return F.when(df > 0, F.when(p >= 0.5, q).otherwise(-q))
