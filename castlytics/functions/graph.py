"""Connected groups in a graph given as a table of links."""

from __future__ import annotations

import itertools
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_groups(links: DataFrame, a: str, b: str, scratch: str) -> DataFrame:
    """(node, root) for every node with a link; ``root`` is the smallest node that it is connected to.

    Each round a node takes the smallest root around it, and then that root's own root, so
    long chains shorten quickly.  Rounds are stored in turn in two folders under ``scratch``,
    which all executors must share; a later call with the same folder replaces them.
    """
    def stored(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(scratch, name)
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    ends = links.select(F.col(a).alias("node"), F.col(b).alias("near"))
    ends = stored(ends.unionByName(links.select(F.col(b).alias("node"), F.col(a).alias("near"))).distinct(), "ends")
    roots = stored(ends.groupBy("node").agg(F.least("node", F.min("near")).alias("root")), "start")
    for name in itertools.cycle(("odd", "even")):
        around = (ends.join(roots.select(F.col("node").alias("near"), "root"), "near")
                  .groupBy("node").agg(F.min("root").alias("around")))
        closer = roots.join(around, "node").select("node", F.col("root").alias("old"),
                                                   F.least("root", "around").alias("root"))
        after = stored(closer.join(roots.select(F.col("node").alias("root"), F.col("root").alias("further")), "root")
                       .select("node", F.col("further").alias("root"),
                               (F.col("further") != F.col("old")).alias("moved")), name)
        roots = after.drop("moved")
        if after.where("moved").isEmpty():
            break
    return roots
