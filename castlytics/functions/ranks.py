"""Exact ranks and order statistics of large groups, without one task per group.

A window partitioned only by a group key sends every value of that group
to one task.  Here values are first reduced to distinct values with counts;
each group's distinct values are then cut into ordered buckets at
approximate quantiles.  Bucket totals are small, so their running offsets
come from a window over buckets; the running count inside a bucket comes
from a window partitioned by (group, bucket).  The result is exact: the
approximate quantiles only decide where buckets are cut.
"""

from __future__ import annotations

import math

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_value_counts(df: DataFrame, groups: Sequence[str], value: str,
                          extra_counts: dict[str, Column] | None = None) -> DataFrame:
    """One row per (groups, value) with ``k`` rows holding it and optional conditional counts."""
    aggs = [F.count("*").alias("k")]
    aggs += [F.count_if(cond).alias(name) for name, cond in (extra_counts or {}).items()]
    return df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(*aggs)


def cuts_below(cuts: Column, v: Column, n_cuts: int) -> Column:
    """How many of the ascending ``cuts`` (an array of ``n_cuts`` values) are below ``v``.

    A binary search of ceil(log2(n_cuts + 1)) fixed steps inside one
    ``aggregate`` expression, so each row costs a handful of comparisons
    however many buckets there are.
    """
    steps = max(1, math.ceil(math.log2(n_cuts + 1)))

    def step(acc: Column, _i: Column) -> Column:
        lo, hi = acc["lo"], acc["hi"]
        mid = F.floor((lo + hi) / 2).cast("int")
        below = F.element_at(cuts, mid + 1) < v
        open_ = lo < hi
        return F.struct(F.when(open_ & below, mid + 1).otherwise(lo).alias("lo"),
                        F.when(open_ & ~below, mid).otherwise(hi).alias("hi"))

    start = F.struct(F.lit(0).alias("lo"), F.size(cuts).alias("hi"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step, lambda acc: acc["lo"])


def with_rank_offsets(vc: DataFrame, groups: Sequence[str], value: str,
                      buckets: int | None = None, accuracy: int = 10000) -> DataFrame:
    """Add ``below``: rows of the group with a strictly smaller value.

    ``vc`` has one row per (groups, value) and a count column ``k``.  With no
    group columns the whole frame is one group; its bucket cuts are then a
    scalar subquery, so no join against a one-row table is needed.

    ``groups`` must name few groups, such as experiments and their variants:
    their cuts, and a row per group and bucket, are broadcast, so that no group
    is gathered in one task.  By default there are as many buckets as shuffle partitions.
    """
    groups = list(groups)
    buckets = max(2, buckets or int(vc.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    probs = [i / buckets for i in range(1, buckets)]
    cut_points = F.percentile_approx(value, probs, accuracy)

    def bucket(cuts: Column) -> Column:
        return cuts_below(cuts, F.col(value), buckets - 1)

    if groups:
        cuts = vc.groupBy(*groups).agg(cut_points.alias("_cuts"))
        vb = vc.join(F.broadcast(cuts), groups).withColumn("_b", bucket(F.col("_cuts"))).drop("_cuts")
    else:
        vb = (vc.withColumn("_cuts", vc.agg(cut_points).scalar())
              .withColumn("_b", bucket(F.col("_cuts"))).drop("_cuts"))
    totals = vb.groupBy(*groups, "_b").agg(F.sum("k").alias("_bk"))
    # At most ``buckets`` rows per group: the running total over buckets is small.
    before = Window.partitionBy(*groups).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_b",
                            F.coalesce(F.sum("_bk").over(before), F.lit(0)).alias("_off"))
    inside = (Window.partitionBy(*groups, "_b").orderBy(value)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (vb.join(F.broadcast(offsets), groups + ["_b"])
            .withColumn("below", F.col("_off") + F.coalesce(F.sum("k").over(inside), F.lit(0)))
            .drop("_b", "_off"))


def quantiles_of_counts(vc: DataFrame, groups: Sequence[str], value: str,
                        probs: dict[str, float]) -> DataFrame:
    """Exact quantiles, interpolated linearly at positions ``p (n - 1)``, one row per group.

    ``vc`` has one row per (groups, value) with its count ``k``.  Each
    distinct value covers the positions ``below .. below + k - 1`` of its
    group's sorted values, so the values at the two positions around each
    quantile come from one conditional aggregation over the ranked values.
    """
    groups = list(groups)
    sizes = vc.groupBy(*groups).agg(F.sum("k").alias("_n"))
    ranked = with_rank_offsets(vc, groups, value).join(F.broadcast(sizes), groups)

    def at(position: Column) -> Column:
        covers = (F.col("below") <= position) & (position < F.col("below") + F.col("k"))
        return F.max(F.when(covers, F.col(value)))

    aggs = [F.max("_n").alias("_n")]
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        aggs += [at(F.floor(pos)).alias(f"_lo_{name}"), at(F.ceil(pos)).alias(f"_hi_{name}")]
    ends = ranked.groupBy(*groups).agg(*aggs)
    out = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.col(f"_lo_{name}"), F.col(f"_hi_{name}")
        out.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(name))
    return ends.select(*groups, *out)


def interpolated_quantiles(values: DataFrame, groups: Sequence[str], value: str,
                           probs: dict[str, float]) -> DataFrame:
    """Exact quantiles by linear interpolation at positions ``p (n - 1)``, one row per group."""
    return quantiles_of_counts(distinct_value_counts(values, groups, value), groups, value, probs)
