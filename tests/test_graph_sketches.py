"""Components against union-find; sketches against exact counts."""

import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir
from txnrisk.operators import graph
from txnrisk.operators.graph import connected_components
from txnrisk.operators.reports import approx_amount_quantiles
from txnrisk.plans import cards, layers, reports, wallet


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {x: min((y for y in parent if find(y) == find(x))) for x in parent}


@pytest.mark.parametrize("seed,task_edges", [(0, 1_000_000), (1, 1_000_000), (0, 25)])
def test_components_equal_union_find(spark, monkeypatch, seed, task_edges):
    monkeypatch.setattr(graph, "TASK_EDGES", task_edges)
    rnd = random.Random(seed)
    nodes = [f"C{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(110)]
    # A long chain needs many rounds of plain label propagation.
    edges += [(f"Z{i:03d}", f"Z{i + 1:03d}") for i in range(60)]
    edges += [("alone", "alone"), ("é", "z")]
    df = spark.createDataFrame(edges, "u string, v string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == union_find(edges)


def test_named_groups_are_merged_as_numbers(spark, monkeypatch):
    monkeypatch.setattr(graph, "TASK_EDGES", 5)
    merged, merge = [], graph._merge_groups
    monkeypatch.setattr(graph, "_merge_groups", lambda edges, *rest: merged.append(edges.dtypes) or merge(edges, *rest))
    edges = [(f"C{i}", f"C{i + 1}") for i in range(12)]
    found = connected_components(spark.createDataFrame(edges, "u string, v string")).collect()
    assert {r.component for r in found} == {"C0"} and len(found) == 13
    assert merged == [[("u", "bigint"), ("v", "bigint")]]


def test_heavy_hitters_bounds(spark):
    folder = data_dir("sf0.01")
    w = spark.read.parquet(f"{folder}/wallet_txns.parquet")
    n = w.count()
    exact = {r.nameDest: r["count"] for r in w.groupBy("nameDest").count().collect()}
    got = {r.nameDest: r.rows_estimate for r in wallet.heavy_hitter_destinations(spark, folder).collect()}
    for name, c in exact.items():
        if c >= 0.01 * n:
            assert name in got
        if c < 0.005 * n:
            assert name not in got
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.001 * n


def test_distinct_cards_estimate_bounds(spark):
    folder = data_dir("odd")
    c = spark.read.parquet(f"{folder}/card_swipes.parquet")
    exact = {r.merchant: r.n for r in c.groupBy("merchant").agg(
        F.count_distinct("cc_num").alias("n")).collect()}
    got = {r.merchant: r.cards_estimate
           for r in cards.approx_distinct_cards_per_merchant(spark, folder).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        if n <= 50:
            assert got[m] == n
        assert abs(got[m] - n) <= 0.1 * n


def test_quantiles_rank_error(spark):
    silver = layers.silver_frame(spark, data_dir("sf0.001"))
    q = {(r.source_tag, r.transaction_type): r for r in approx_amount_quantiles(silver).collect()}
    amounts = {}
    for r in silver.select("source_tag", "transaction_type", "amount").collect():
        amounts.setdefault((r.source_tag, r.transaction_type), []).append(r.amount)
    for key, vals in amounts.items():
        n = len(vals)
        for p, v in ((0.5, q[key].p50), (0.9, q[key].p90), (0.99, q[key].p99)):
            assert sum(x < v for x in vals) <= p * n + 0.01 * n
            assert sum(x <= v for x in vals) >= p * n - 0.01 * n


def test_sampled_fraud_rate_interval_contains_rate_mostly(spark):
    folder = data_dir("sf0.01")
    silver = layers.silver_frame(spark, folder).filter("fraud_label IN (0, 1)")
    exact = {r.source_tag: r.rate for r in silver.groupBy("source_tag").agg(
        F.avg("fraud_label").alias("rate")).collect()}
    misses = {t: 0 for t in exact}
    for seed in range(20):
        for r in reports.sampled_fraud_rate(spark, folder, seed=seed).collect():
            if r.sampled_rows and not (r.ci_low <= exact[r.source_tag] <= r.ci_high):
                misses[r.source_tag] += 1
    assert all(m <= 1 for m in misses.values()), misses
