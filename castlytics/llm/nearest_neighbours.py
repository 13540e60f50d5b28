"""Nearest neighbours by Euclidean distance, for many query vectors against all rows.

Vectors are kept in lists around centroids, and a query looks into the lists nearest
to it.  Inside a list, vectors are rotated and read a block of columns at a time: the
distance over the first d of D columns of a randomly rotated vector tells the whole one
within a known error, so a test after each block drops the candidates that are too far
with near certainty, and few are read to the end.

How many lists a query looks into is measured when the index is made: as many as hold
``RECALL`` of the true neighbours within a sample.  Vectors without any clusters need
about half of the lists, clustered ones few.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castlytics.llm.storage import stored

# Centroids, rotation and number of lists to look into are learned from at most this many rows.
SAMPLE_ROWS = 20_000
SAMPLE_QUERIES = 500
MAX_LISTS = 4_096
RECALL = 0.97

# A list with more vectors than this is searched in parts, each by its own task.
PART_ROWS = 20_000

# Columns read before each test, vectors read together, and how sure the test is: a
# candidate goes if its distance so far is (1 + CERTAINTY / sqrt(columns read)) times too long.
COLUMNS = 8
TILE = 1_024
CERTAINTY = 2.1

FOUND = "query long, other long, id long, distance double"


@dataclass(frozen=True)
class Index:
    """What assigns vectors to lists: ``size`` is the vectors' dimension, ``probes`` the lists to search."""

    centroids: np.ndarray
    rotation: np.ndarray
    probes: int

    @property
    def size(self) -> int:
        return len(self.rotation)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T


def nearest_lists(vectors: np.ndarray, centroids: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` nearest centroids of each vector, in no order."""
    far = squared_distances(vectors, centroids)
    return np.argpartition(far, n - 1, axis=1)[:, :n] if n < len(centroids) else np.argsort(far, axis=1)


def fit_index(sample: np.ndarray, rows: int, k: int, seed: int = 0, rounds: int = 10) -> Index:
    """Lists for ``rows`` vectors, learned from a sample of them by k-means."""
    rng = np.random.default_rng(seed)
    lists = int(min(MAX_LISTS, max(1, rows ** 0.5 / 2), max(1, len(sample) / 4)))
    centroids = sample[rng.choice(len(sample), lists, replace=False)].copy()
    for _ in range(rounds):
        mine = nearest_lists(sample, centroids, 1)[:, 0]
        order = np.argsort(mine, kind="stable")
        filled, first = np.unique(mine[order], return_index=True)
        centroids[filled] = np.add.reduceat(sample[order], first) / np.diff(np.r_[first, len(sample)])[:, None]
    mine = nearest_lists(sample, centroids, 1)[:, 0]
    some = rng.choice(len(sample), min(SAMPLE_QUERIES, len(sample)), replace=False)
    far = squared_distances(sample[some], sample)
    far[np.arange(len(some)), some] = np.inf
    true = mine[np.argsort(far, axis=1)[:, :max(1, min(k, len(sample) - 1))]]
    place = np.argsort(np.argsort(squared_distances(sample[some], centroids), axis=1), axis=1)
    probes = int(np.quantile(np.take_along_axis(place, true, axis=1), RECALL, method="higher")) + 1
    rotation = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2))[0]
    return Index(centroids, rotation, probes)


def scan(columns: np.ndarray, query: np.ndarray, k: int) -> np.ndarray:
    """Places of the candidates that may be among the ``k`` nearest to ``query``.

    ``columns`` holds the rotated vectors, one row per dimension.
    """
    size, n = columns.shape
    kept, reach = [], np.inf
    distances = np.empty(0)
    for begin in range(0, n, TILE):
        alive = np.arange(begin, min(begin + TILE, n))
        so_far = np.zeros(len(alive))
        for d in range(0, size, COLUMNS):
            gap = columns[d:d + COLUMNS, alive] - query[d:d + COLUMNS, None]
            so_far += (gap * gap).sum(axis=0)
            read = min(d + COLUMNS, size)
            # All columns give the distance itself, but for rounding.
            slack = 1e-9 if read == size else CERTAINTY / read ** 0.5
            stays = so_far * (size / read) <= reach * (1 + slack) ** 2
            alive, so_far = alive[stays], so_far[stays]
        kept.append(alive)
        distances = np.r_[distances, so_far]
        if len(distances) >= k:
            reach = np.partition(distances, k - 1)[k - 1]
    kept = np.concatenate(kept) if kept else np.empty(0, dtype=int)
    return kept[distances <= reach * (1 + 1e-9)]


def as_matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def search_part(rotation: np.ndarray, k: int):
    """A function that finds, for each query, the ``k`` nearest vectors of one part of a list."""
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            vectors, wanted = as_matrix(rows["vector"]), as_matrix(queries["vector"])
            columns = np.ascontiguousarray((vectors @ rotation).T)
            ids = rows["id"].to_numpy()
            for a, b, exact, turned in zip(queries["key"], queries["other"], wanted, wanted @ rotation):
                near = scan(columns, turned, k)
                distance = np.sqrt(((vectors[near] - exact) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], distance))[:k]
                out.append(pd.DataFrame({"query": a, "other": b, "id": ids[near][best],
                                         "distance": distance[best]}))
        return pd.concat(out) if out else pd.DataFrame(columns=["query", "other", "id", "distance"])
    return search


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(rows: DataFrame, queries: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` nearest other rows of every row where ``queries`` holds.

    ``score`` is the distance between the vectors as given, in double precision; equal
    distances are ranked by id.  A row never finds rows of its own id; repeated rows count
    once.  With fewer than ``k`` candidates all are found.  Rows with a null id, with an
    unusable vector, or with another dimension than most rows have take no part.

    Equal vectors are searched once, and of each vector only the k + 1 smallest ids are
    candidates, since no further copy can be among the nearest; a vector that a third of all
    rows share costs no more than others.
    """
    spark = rows.sparkSession
    clean = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                        F.coalesce(queries, F.lit(False)).alias("wanted")).where(
        F.col("id").isNotNull() & usable(F.col("vector")))
    sizes = clean.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").head(1)
    result = f"query_id {dict(rows.dtypes)[id_col]}, rank int, {id_col} {dict(rows.dtypes)[id_col]}, score double"
    if not sizes:
        return spark.createDataFrame([], result)
    size, count = sizes[0]
    # Two hashes together name a vector.
    clean = clean.where(F.size("vector") == size).select(
        "*", F.xxhash64("vector").alias("key"), F.xxhash64(F.lit(1), "vector").alias("other"))
    sample = clean.select("vector", F.xxhash64("id").alias("order")).orderBy("order").limit(SAMPLE_ROWS)
    index = fit_index(as_matrix(sample.toPandas()["vector"]), count, k)

    copies = Window.partitionBy("key", "other").orderBy("id")
    kept = (clean.withColumn("nth", F.dense_rank().over(copies)).where(F.col("nth") <= k + 1)
            .withColumn("before", F.lag("id").over(copies)).where("before IS NULL OR before < id"))

    def in_lists(n: int):
        @F.pandas_udf("array<int>")
        def lists(vectors: pd.Series) -> pd.Series:
            return pd.Series(list(nearest_lists(as_matrix(vectors), index.centroids, n)))
        return lists

    placed = stored(kept.select("id", "vector", in_lists(1)(F.col("vector"))[0].alias("list")), "vectors")
    # One row for each list, of which there are at most MAX_LISTS.
    parts = placed.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).cast("long").alias("parts"))
    placed = placed.join(F.broadcast(parts), "list").select("id", "vector", "list",
                                                            F.pmod(F.xxhash64("id"), "parts").alias("part"))
    asked = clean.where("wanted").select("key", "other", "vector").dropDuplicates(["key", "other"])
    probed = (asked.withColumn("list", F.explode(in_lists(index.probes)(F.col("vector"))))
              .join(F.broadcast(parts), "list")
              .select("key", "other", F.col("vector").alias("vector"), "list",
                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")))
    found = (probed.groupBy("list", "part").cogroup(placed.groupBy("list", "part"))
             .applyInPandas(search_part(index.rotation, k + 1), FOUND))

    best = Window.partitionBy("query", "other").orderBy("distance", "id")
    near = (found.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1)
            .groupBy(F.col("query").alias("key"), "other")
            .agg(F.sort_array(F.collect_list(F.struct("distance", "id"))).alias("near")))
    answers = clean.where("wanted").select("id", "key", "other").join(near, ["key", "other"])
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("id")), 1, k)
    return (answers.select(F.col("id").alias("query_id"), F.posexplode(others).alias("place", "near"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("near.id").alias(id_col),
                    F.col("near.distance").alias("score")))
