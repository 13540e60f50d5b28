"""Reproducible sampling and experiment assignment, distributed end to end.

Randomness comes from 64-bit hashes of (seed, key), so results depend only
on the seed and the data, never on partitioning or row order.  Exact sample
sizes come from exact ranks of the hash values (``castlytics.functions.ranks``),
not from a top-k collected into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castlytics.functions import ranks
from castlytics.functions.exprs import trim_lower

TWO_53 = float(2 ** 53)

# Two numbers each, so some 16 MB.
BROADCAST_HASHES = 1_000_000


def unit_uniform(*cols: Column) -> Column:
    """A uniform value in [0, 1) from a hash of ``cols``."""
    return F.pmod(F.xxhash64(*cols), F.lit(2 ** 53)).cast("double") / TWO_53


def _hash(seed: int, salt: str, key: str) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(salt), F.col(key))


def hash_ranks(df: DataFrame, key: str, seed: int, groups: list[str] | None = None,
               salt: str = "rank", first: int | None = None) -> DataFrame:
    """``df`` with ``_rank``: 0-based position in a seeded random order of ``key`` per group.

    The order is by hash of (seed, salt, key), ties by ``key``; positions
    are exact and computed without gathering a group into one task.  With
    ``first``, rows that come after so many others of their group are left out before the
    join, and up to ``BROADCAST_HASHES`` places are brought to the rows instead of the
    rows to them.
    """
    groups = list(groups or [])
    h = df.withColumn("_h", _hash(seed, salt, key))
    vc = ranks.distinct_value_counts(h, groups, "_h")
    ranked = ranks.with_rank_offsets(vc, groups, "_h").select(*groups, "_h", "below")
    if first is not None:
        ranked = ranked.where(F.col("below") < first)
        if not groups and first <= BROADCAST_HASHES:
            ranked = F.broadcast(ranked)
    within = Window.partitionBy(*groups, "_h").orderBy(key)
    return (h.join(ranked, groups + ["_h"])
            .withColumn("_rank", F.col("below") + F.row_number().over(within) - 1)
            .drop("below", "_h"))


def sample_exact(df: DataFrame, key: str, n: int, seed: int = 0) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, a seeded simple random sample without replacement.

    The rows are those first in the order of (hash of seed and key, key).
    """
    return hash_ranks(df, key, seed, first=n).where(F.col("_rank") < n).drop("_rank")


def sample_users_exact(users: DataFrame, n: int = 1000, seed: int = 0) -> DataFrame:
    return sample_exact(users, "user_id", n, seed).select(*users.columns)


def sample_weighted(df: DataFrame, key: str, weight: str, n: int, seed: int = 0,
                    buckets: int | None = None) -> DataFrame:
    """``n`` independent draws of ``key`` with probability proportional to ``weight``.

    Each row owns the interval [cum, cum + weight) of the integer weight
    axis (exact running sums).  Draw ``i`` picks the point
    ``floor(u_i * total)``.  The axis is cut into ``buckets`` (by default a few
    for each shuffle partition); inside a bucket, interval starts and
    points are read in order and each point takes the last start before it.
    """
    spark = df.sparkSession
    buckets = buckets or 16 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    w = df.select(key, F.col(weight).cast("long").alias("_w")).where(F.col("_w") > 0)
    vc = w.select(F.col(key).alias("_v"), F.col("_w").alias("k"))
    cum = ranks.with_rank_offsets(vc, [], "_v").select(
        F.col("_v").alias(key), F.col("k").alias("_w"), F.col("below").alias("_lo"))
    total = w.agg(F.sum("_w")).scalar()
    width = F.greatest(F.ceil(total / F.lit(buckets)), F.lit(1)).cast("long")
    spans = cum.select(key, "_lo", "_w", F.explode(F.sequence(
        F.floor(F.col("_lo") / width), F.floor((F.col("_lo") + F.col("_w") - 1) / width))
        .cast("array<long>")).alias("_b"))
    draws = spark.range(n).select(F.col("id").alias("draw_index"))
    point = F.floor(unit_uniform(F.lit(seed), F.lit("draw"), F.col("draw_index")) * total) \
        .cast("long")
    draws = draws.select("draw_index", point.alias("_p")).withColumn(
        "_b", F.floor(F.col("_p") / width).cast("long"))
    starts = spans.select("_b", F.greatest(F.col("_lo"), F.col("_b") * width).alias("_p"), key,
                          F.lit(None).cast("long").alias("draw_index"))
    marks = starts.unionByName(draws, allowMissingColumns=True)
    # Starts (without a draw index) come before points at the same place.
    in_order = (Window.partitionBy("_b").orderBy("_p", F.col("draw_index").asc_nulls_first())
                .rowsBetween(Window.unboundedPreceding, 0))
    return (marks.withColumn(key, F.last(key, ignorenulls=True).over(in_order))
            .where(F.col("draw_index").isNotNull()).select("draw_index", key).orderBy("draw_index"))


def sample_streamers_weighted(streamers: DataFrame, n: int = 100_000, seed: int = 0) -> DataFrame:
    return sample_weighted(streamers, "streamer_id", "follower_count", n, seed)


def assign_variants(users: DataFrame, experiments: DataFrame, seed: int = 0) -> DataFrame:
    """Assign active users to every non-draft experiment at its traffic share.

    Active users are put in one seeded random order.  Experiment ``e`` takes
    the ``floor(A * traffic_pct / 100)`` users of a cyclic window of that
    order starting at a seeded offset, so each user row expands only into
    the experiments that chose it.  The variant is a seeded fair coin and
    ``assigned_at`` a seeded uniform time in the first seven days.
    """
    active = users.where(trim_lower("account_status") == "active").select("user_id")
    ranked = hash_ranks(active, "user_id", seed)
    a = F.nullif(active.agg(F.count("*")).scalar(), F.lit(0))
    exps = (experiments.where(F.coalesce(trim_lower("status"), F.lit("")) != "draft")
            .select("experiment_id", "start_date", "traffic_pct"))
    idx = Window.orderBy("experiment_id")
    # The experiment catalogue is a handful of rows; each becomes one array element.
    plan = exps.select(F.struct(
        "experiment_id", "start_date",
        (F.row_number().over(idx) - 1).cast("long").alias("slot"),
        F.floor(a * F.col("traffic_pct") / 100.0).cast("long").alias("take"),
        F.pmod(F.xxhash64(F.lit(seed), F.lit("start"), F.col("experiment_id")), a)
        .cast("long").alias("start")).alias("e"))
    slots = experiments.select(F.count("*")).scalar()
    plan_arr = plan.agg(F.collect_list("e")).scalar()
    with_plan = ranked.select("user_id", "_rank", plan_arr.alias("_plan"), a.alias("_a"))
    chosen = with_plan.select("user_id", "_rank", F.explode(F.filter(
        "_plan", lambda e: F.pmod(F.col("_rank") - e["start"], F.col("_a")) < e["take"]))
        .alias("e"))
    uid, eid = F.col("user_id"), F.col("e.experiment_id")
    coin = F.xxhash64(F.lit(seed), F.lit("variant"), eid, uid)
    week_us = 7 * 86400 * 1_000_000
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("time"), eid, uid), F.lit(week_us))
    at = (F.col("e.start_date").cast("timestamp_ntz")
          + F.make_dt_interval(secs=(offset / F.lit(1_000_000)).cast("decimal(18,6)")))
    return chosen.select(
        (F.col("_rank") * slots + F.col("e.slot") + 1).cast("long").alias("assignment_id"),
        eid.alias("experiment_id"), "user_id",
        F.when(F.pmod(coin, F.lit(2)) == 0, F.lit("control")).otherwise(F.lit("treatment"))
        .alias("variant"),
        at.alias("assigned_at"))
