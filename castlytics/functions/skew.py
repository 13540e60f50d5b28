"""Joining fact rows to a dimension when a few keys carry a large share of the facts.

A sort-merge join sends every fact row of a key to one task, so a key that
holds a third of the rows (the always-live lobby stream) makes one task do a
third of the work.  ``join_split_hot`` finds the hot keys first and joins
their facts by broadcasting just the dimension rows of those keys; the
remaining facts take the ordinary shuffled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(facts: DataFrame, key: str, max_hot: int = 1000) -> DataFrame:
    """Keys holding more than 1 / ``max_hot`` of the fact rows.

    Counts are combined map-side before the shuffle.  Fewer than ``max_hot``
    keys can each hold more than that share, so the result is bounded by
    ``max_hot`` rows whatever the data, which makes it safe to broadcast.
    """
    total = facts.agg(F.count("*")).scalar()
    return (facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
            .where(F.col("_n") * F.lit(max_hot) > total).select(key))


def join_split_hot(facts: DataFrame, dim: DataFrame, key: str, how: str = "inner",
                   max_hot: int = 1000, counted: DataFrame | None = None) -> DataFrame:
    """``facts.join(dim, key, how)`` for a dimension with one row per key, hot keys split off.

    Hot keys are found in ``counted`` if given: a table with about the same share of rows
    for each key that is cheaper to read than ``facts``.

    Facts of hot keys join a broadcast of at most ``max_hot`` dimension rows;
    the other facts join the dimension with a shuffle in which no key holds
    more than 1 / ``max_hot`` of the rows.
    """
    hot = hot_keys(facts if counted is None else counted, key, max_hot)
    hot_dim = dim.join(F.broadcast(hot), key)
    hot_facts = facts.join(F.broadcast(hot), key).join(F.broadcast(hot_dim), key, how)
    cold_facts = facts.join(F.broadcast(hot), key, "left_anti").join(dim, key, how)
    return hot_facts.unionByName(cold_facts)
