"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castlytics.llm.storage import stored

# A node with very many edges is spread over this many join partitions.
SALTS = 16


def _point_to_smallest(edges: DataFrame, smaller_side: bool) -> DataFrame:
    """One star step: link the neighbours ``b`` of every node ``a`` to the smallest node around it.

    With ``smaller_side`` only neighbours below ``a`` take part (and ``a``
    itself moves along); otherwise only those above it are moved.
    """
    if not smaller_side:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = (edges.groupBy("a").agg(F.min("b").alias("m"))
             .withColumn("m", F.least("a", "m"))
             .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    salted = edges.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(SALTS)).cast("int"))
    moved = salted.join(least, ["a", "salt"])
    if smaller_side:
        moved = (moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))))
    else:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every node that has an edge; ``root`` is the component's smallest node.

    Alternates steps that hang larger neighbours, then smaller ones, on the
    smallest node around them until only stars are left, which takes a number
    of steps logarithmic in the longest chain.  Each step is stored.  Edges
    with a null end and loops are ignored.
    """
    now = stored(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                 .where("a > b").distinct(), "edges")
    while True:
        after = stored(_point_to_smallest(_point_to_smallest(now, False), True), "edges")
        # Stars: every node hangs on one root, and no root hangs on another node.
        roots = after.groupBy("a").agg(F.count("*").alias("n")).where("n > 1")
        chains = after.join(after.select(F.col("a").alias("b")), "b", "left_semi")
        if roots.isEmpty() and chains.isEmpty():
            break
        now = after
    return (after.select(F.col("a").alias("node"), F.col("b").alias("root"))
            .unionByName(after.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()))
