"""Money, ratio, text and calendar column expressions.

Money is summed as ``decimal(18,2)`` and ratios of counts or money are taken
in decimal arithmetic, so rounding is exact and half away from zero, and
does not depend on the order in which partial sums were combined.  Results
are cast to double last.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE = T.DecimalType(20, 0)
MONEY_SUM = T.DecimalType(24, 2)


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole(c: Column | str) -> Column:
    """A count or other whole number as an exact decimal operand of ``ratio``."""
    return col_(c).cast(WHOLE)


def money(c: Column | str) -> Column:
    """A money amount or money sum as an exact decimal operand of ``ratio``."""
    return col_(c).cast(MONEY_SUM)


def round_money(c: Column | str, digits: int = 2) -> Column:
    """Round an exact decimal half away from zero and return a double."""
    return F.round(col_(c), digits).cast("double")


def ratio(num: Column, den: Column, digits: int | None = None, scale: int = 1) -> Column:
    """``scale * num / den`` in decimal arithmetic, as a double.

    Operands are ``whole(...)`` or ``money(...)`` decimals, which keeps the
    quotient exact to at least 12 decimal places, so rounding with
    ``digits`` is half away from zero on the true value.  NULL when ``den``
    is 0 or NULL.
    """
    n = num if scale == 1 else num * F.lit(scale).cast(T.DecimalType(len(str(scale)), 0))
    q = F.try_divide(n, F.nullif(den, F.lit(0)))
    if digits is not None:
        q = F.round(q, digits)
    return q.cast("double")


def trim_lower(c: Column | str) -> Column:
    """Trim surrounding white space and lower-case."""
    return F.lower(F.trim(col_(c)))


def norm_enum(c: Column | str) -> Column:
    """Trim and lower-case an enumeration value; empty becomes NULL."""
    v = F.lower(F.trim(col_(c)))
    return F.when(v == "", F.lit(None).cast("string")).otherwise(v)


def microseconds(since: Column | str, until: Column | str) -> Column:
    """Microseconds between two timestamps without zone, whatever the session's time zone."""
    gap = col_(until) - col_(since)
    day, hour, minute, second = (F.extract(F.lit(part), gap) for part in ("DAY", "HOUR", "MINUTE", "SECOND"))
    minutes = (day.cast("long") * 24 + hour) * 60 + minute
    return minutes * 60_000_000 + (second * 1_000_000).cast("long")


def month_str(c: Column | str) -> Column:
    return F.date_format(col_(c), "yyyy-MM")


def month_offset(from_month_start: Column, to_month_start: Column) -> Column:
    """Days between two month starts divided by 30, truncated toward zero."""
    days = F.datediff(to_month_start, from_month_start)
    return (F.when(days >= 0, F.floor(days / 30)).otherwise(-F.floor(-days / 30))).cast("int")


def monday_week_of_year(c: Column | str) -> Column:
    """Monday-based week number of the year, 00 to 53; days before the first Monday are 00."""
    d = F.to_date(col_(c))
    # weekday(): Monday = 0 ... Sunday = 6
    return F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")


def size_label(effect: Column) -> Column:
    """Conventional label of a standardised effect size by its absolute value."""
    a = F.abs(effect)
    return (F.when(a < 0.2, "negligible").when(a < 0.5, "small")
            .when(a < 0.8, "medium").when(a.isNotNull(), "large"))
