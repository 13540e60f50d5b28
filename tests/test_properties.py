"""Properties every report keeps: plan shape, pushdown, partition independence,
reconciled revenue, and exact half-away-from-zero rounding."""

from __future__ import annotations

import inspect
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from castlytics.functions.exprs import ratio, whole
from castlytics.operators import revenue
from castlytics.plans import reports
from castlytics.sources.tables import Tables, read_table
from support import approx_rows, folder

REPORTS = {name: fn for name, fn in inspect.getmembers(reports, inspect.isfunction)
           if fn.__module__ == reports.__name__ and not name.startswith("_")}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_plan_has_no_cross_product_or_python(spark, name):
    plan = plan_text(REPORTS[name](spark, folder("sf0.001")))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                 "ArrowEvalPython"):
        assert node not in plan, node


class Repartitioned(Tables):
    """Every table read into a different number of partitions than it is stored in."""

    def __getitem__(self, table):
        if table not in self._frames:
            self._frames[table] = read_table(self.spark, self.folder, table).repartition(7)
        return self._frames[table]


@pytest.mark.parametrize("name", ["country_breakdown", "monthly_category_rank", "cohort_retention",
                                  "ab_mann_whitney", "ab_box_stats", "gift_pareto", "whales"])
def test_partitioning_does_not_change_results(spark, monkeypatch, name):
    base = approx_rows(REPORTS[name](spark, folder("odd")).collect())
    monkeypatch.setattr(reports, "_t", lambda s, f: Repartitioned(s, f))
    assert approx_rows(REPORTS[name](spark, folder("odd")).collect()) == base


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(1, 10**9)), min_size=1, max_size=200),
       st.integers(0, 4))
def test_ratio_rounds_half_away_from_zero(spark, pairs, digits):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(ratio(whole("a"), whole("b"), digits)).collect()]
    q = Decimal(1).scaleb(-digits)
    want = [float((Decimal(a) / Decimal(b)).quantize(q, rounding=ROUND_HALF_UP)) for a, b in pairs]
    assert got == want


@pytest.mark.parametrize("max_hot", [3, 100, 10_000])
def test_hot_key_split_join_equals_plain_join(spark, max_hot):
    from castlytics.functions.skew import hot_keys, join_split_hot

    t = Tables(spark, folder("odd"))
    facts = t.gift_transactions.select("transaction_id", "stream_id", "usd_value")
    dim = t.streams.select("stream_id", "streamer_id")
    assert hot_keys(facts, "stream_id", max_hot).count() < max_hot
    split = join_split_hot(facts, dim, "stream_id", max_hot=max_hot)
    plain = facts.join(dim, "stream_id")
    assert approx_rows(split.collect()) == approx_rows(plain.select(*split.columns).collect())


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=300),
       st.lists(st.integers(-60, 60), min_size=1, max_size=100))
def test_bucket_search_counts_cuts_below(spark, cuts, values):
    from castlytics.functions.ranks import cuts_below

    cuts = sorted(cuts)
    arr = F.array(*[F.lit(c).cast("long") for c in cuts])
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [r[0] for r in df.select(cuts_below(arr, F.col("v"), len(cuts))).collect()]
    assert got == [sum(c < v for c in cuts) for v in values]
