"""Near-duplicate texts by SimHash fingerprints, searched through vantage-point trees.

A vantage-point tree splits fingerprints by their Hamming distance to one of
them: the *near* half and the *far* half.  By the triangle inequality a pair
within ``radius`` bits can only have its ends in different halves if the far
one lies within ``radius`` bits of the border, so adding those border points
to the near half loses no pair, and the halves can be searched apart.

The top of the tree is grown on a bounded sample and deals all fingerprints
into shards; every shard's task grows the rest of the tree on its own points.
Sampling only decides how even the shards are, never which pairs are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castlytics.llm.components import connected_components
from castlytics.llm.storage import row_key, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Fingerprints that the top of the tree is grown on, and those aimed at for each shard.
SAMPLE_ROWS = 50_000
SHARD_ROWS = 20_000
LEAF_POINTS = 256
# Vantage points tried for each split, and the largest share of points that one half may keep.
VANTAGES = 8
MOST_KEPT = 0.9


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate(([0], ends[:n - 1] + 1)).tolist()
    stops = ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[i:j], HASH_SEED) for i, j in zip(starts, stops)),
                         dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, n, 4096):
        bits = np.unpackbits(hashes[k:k + 4096].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit column."""
    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            values = np.fromiter((fingerprint(t, shingle_words) for t in batch),
                                 dtype=np.uint64, count=len(batch))
            yield pd.Series(values.view(np.int64))
    return simhash(text)


def _halves(points: np.ndarray, vantage: np.uint64, border: int,
            radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the points to search in the near half and in the far half."""
    distance = np.bitwise_count(points ^ vantage)
    return distance <= border + radius, distance > border


def best_vantage(points: np.ndarray, radius: int) -> tuple[np.uint64, int] | None:
    """(vantage, border) of the split whose larger half is smallest, or None if none splits well.

    Tries some of the points, and the opposites of their bits, each with a border at the
    median distance and just below.
    """
    some = points[np.linspace(0, len(points) - 1, VANTAGES).astype(int)]
    best, chosen = MOST_KEPT * len(points), None
    for vantage in np.unique(np.concatenate([some, ~some])):
        middle = int(np.median(np.bitwise_count(points ^ vantage)))
        for border in (middle - radius, middle - radius // 2, middle):
            near, far = _halves(points, vantage, border, radius)
            larger = max(int(near.sum()), int(far.sum()))
            if larger < best:
                best, chosen = larger, (vantage, border)
    return chosen


def grow_top(sample: np.ndarray, radius: int, leaf: int) -> list[tuple[int, int, int, int]]:
    """The top of a tree over ``sample`` as (vantage, border, near, far) nodes.

    ``near`` and ``far`` are the places of the next nodes, or -1 - shard.  Only points
    that no vantage point splits stay together in a shard of more than ``leaf``.
    """
    nodes: list[tuple[int, int, int, int]] = []
    shards = 0
    todo = [(sample, -1, 0)]
    while todo:
        points, parent, side = todo.pop()
        split = best_vantage(points, radius) if len(points) > leaf else None
        if split:
            at = len(nodes)
            near, far = _halves(points, *split, radius)
            nodes.append((int(split[0]), split[1], 0, 0))
            todo += [(points[near], at, 2), (points[far], at, 3)]
        else:
            at = -1 - shards
            shards += 1
        if parent >= 0:
            node = list(nodes[parent])
            node[side] = at
            nodes[parent] = tuple(node)
    return nodes


def route(points: np.ndarray, nodes: list[tuple[int, int, int, int]],
          radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, points) for every shard that some of ``points`` belong to."""
    todo = [(0 if nodes else -1, points)]
    while todo:
        at, some = todo.pop()
        if at < 0:
            yield -1 - at, some
            continue
        vantage, border, near_at, far_at = nodes[at]
        near, far = _halves(some, np.uint64(vantage), border, radius)
        todo += [(to, some[mask]) for to, mask in ((near_at, near), (far_at, far)) if mask.any()]


def _link_flat(points: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join all points within ``radius`` of each other, found by spreading from each."""
    left = np.arange(len(points))
    while len(left):
        frontier = [left[0]]
        left = left[1:]
        while frontier and len(left):
            at = frontier.pop()
            close = np.bitwise_count(points[left] ^ points[at]) <= radius
            if close.any():
                found = left[close]
                left = left[~close]
                frontier.extend(found)
                yield from ((at, x) for x in found)


def link_points(points: np.ndarray, radius: int = MAX_BITS) -> np.ndarray:
    """For distinct ``points``: the place of each one's representative among those it links to.

    Points within ``radius`` bits, directly or through others, share one
    representative.  Pairs are never listed: a found point leaves the search.
    """
    parent = np.arange(len(points))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    todo = [parent.copy()]
    while todo:
        some = todo.pop()
        values = points[some]
        if len(some) > LEAF_POINTS:
            vantage = values[len(some) // 2]
            border = int(np.median(np.bitwise_count(values ^ vantage)))
            near, far = _halves(values, vantage, border, radius)
            if near.sum() < 0.9 * len(some) and far.sum() < 0.9 * len(some):
                todo += [some[near], some[far]]
                continue
        elif (np.bitwise_count(values[:, None] ^ values[None, :]) <= radius).sum() == len(some):
            continue
        for i, j in _link_flat(values, radius):
            a, b = root(some[i]), root(some[j])
            parent[max(a, b)] = min(a, b)
    return np.fromiter((root(i) for i in range(len(points))), dtype=np.int64, count=len(points))


def link_fingerprints(distinct: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """(node, root) for the fingerprints of the column ``fp`` with others within ``radius`` bits."""
    total = distinct.count()
    sample = np.array([r["fp"] for r in distinct.orderBy(F.xxhash64("fp"), "fp")
                       .limit(SAMPLE_ROWS).collect()], dtype=np.int64).view(np.uint64)
    nodes = grow_top(sample, radius, max(64, SHARD_ROWS * len(sample) // max(1, total)))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, some in route(batch["fp"].to_numpy().view(np.uint64), nodes, radius):
                yield pd.DataFrame({"shard": shard, "fp": some.view(np.int64)})

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        points = shard["fp"].to_numpy()
        root = points[link_points(points.view(np.uint64), radius)]
        linked = root != points
        return pd.DataFrame({"a": points[linked], "b": root[linked]})

    edges = (distinct.select("fp").mapInPandas(deal, "shard int, fp long")
             .groupBy("shard").applyInPandas(link, "a long, b long"))
    return connected_components(edges, "a", "b")


def find_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    A fingerprint bit is set if it is set in over half of the hashes of the
    text's shingles.  Texts whose fingerprints differ in ``max_bits`` bits or
    less are linked; ``component_id`` is the smallest id reachable over links.
    Null and blank texts have fingerprint zero and are linked like any other.
    Null ids are never the smallest unless a component has no other.
    """
    marked = stored(docs.select(F.col(id_col).alias("id"),
                                fingerprint_column(F.col(text_col), shingle_words).alias("fp")),
                    "fingerprints")
    distinct = stored(marked.groupBy("fp").agg(F.min("id").alias("first")), "fingerprints-distinct")
    roots = link_fingerprints(distinct, max_bits)
    member = (distinct.join(roots, F.col("fp") == F.col("node"), "left")
              .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    smallest = member.groupBy("root").agg(F.min("first").alias("component_id"))
    # Stored first, so that both sides of the last join come straight from a shuffle and a
    # fingerprint with very many rows can be split between tasks.
    named = stored(member.join(smallest, "root").select("fp", "component_id"), "fingerprints-named")
    return marked.join(named, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the smallest id.

    Null ids come last, and the texts' hashes decide between equal ids.  Of rows
    that repeat both id and text one stays.
    """
    # The row's key goes through as its id; in this form null ids come last.
    key = row_key(id_col, text_col)
    ordered = F.struct(F.col(id_col).isNull().alias("no_id"), key.alias("key"))
    groups = stored(find_near_copies(docs.select(ordered.alias("row"), F.col(text_col).alias("text")),
                                     "row", "text", shingle_words, max_bits), "near-copies")
    stays = F.col("row") == F.col("component_id")
    gone = groups.where(~stays).select(F.col("row.key").alias("_gone")).distinct()
    repeated = stored(groups.where(stays).groupBy(F.col("row.key").alias("_again")).count()
                      .where("count > 1").select("_again"), "near-copies-repeated")
    once = docs.join(gone.union(repeated), key == F.col("_gone"), "left_anti")
    again = (docs.withColumn("_row", key).join(repeated, F.col("_row") == F.col("_again"), "left_semi")
             .dropDuplicates(["_row"]).drop("_row"))
    return once.union(again)
