"""Graph queries against direct computations in Python."""

import collections

import numpy as np

from tallyline.operators import graph
from tallyline.operators.graph import connected_components
from tallyline.plans import analytics as A
from tallyline.session import materialise
from tallyline.sources.tables import read_invoices
from tests.oracle import duck


def _edges(data_dir):
    return duck(data_dir, "SELECT issuer_id, receiver_id, amount_usd FROM invoices")


def test_clusters_match_union_find(spark, small_dir):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in _edges(small_dir):
        for b in (r["issuer_id"], r["receiver_id"]):
            if b is not None:
                parent.setdefault(b, b)
        if r["issuer_id"] is not None and r["receiver_id"] is not None:
            a, b = find(r["issuer_id"]), find(r["receiver_id"])
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    want = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r.business_id: (r.cluster_id, r.cluster_size) for r in A.business_clusters(spark, small_dir).collect()}
    assert got == want


def test_money_flow_rank_matches_power_iteration(spark, small_dir):
    rows = _edges(small_dir)
    nodes = sorted({b for r in rows for b in (r["issuer_id"], r["receiver_id"]) if b is not None})
    idx = {b: i for i, b in enumerate(nodes)}
    n = len(nodes)
    w = collections.defaultdict(float)
    for r in rows:
        s, d = r["receiver_id"], r["issuer_id"]
        if s is not None and d is not None and s != d and r["amount_usd"] > 0:
            w[(idx[s], idx[d])] += float(r["amount_usd"])
    out = collections.defaultdict(float)
    for (s, _), v in w.items():
        out[s] += v
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, 0.15 / n)
        dangling = sum(rank[i] for i in range(n) if out[i] == 0)
        new += 0.85 * dangling / n
        for (s, d), v in w.items():
            new[d] += 0.85 * rank[s] * v / out[s]
        if np.abs(new - rank).sum() < 1e-14:
            rank = new
            break
        rank = new
    got = {r.business_id: r.rank for r in A.money_flow_rank(spark, small_dir).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for b in nodes:
        assert abs(got[b] - rank[idx[b]]) < 1e-9


def test_rounds_of_the_ranking_broadcast_no_scores(spark, small_dir, monkeypatch, capsys):
    """A broadcast passes through the driver, and there are many rounds."""
    def explained(df):
        written = materialise(df)
        if df.columns == ["node", "x"]:
            df.explain()
        return written

    monkeypatch.setattr(graph, "materialise", explained)
    graph.money_flow_rank(read_invoices(spark, small_dir), tol=0.1)
    plans = capsys.readouterr().out
    assert "isFinalPlan=true" in plans and "Join" in plans and "Broadcast" not in plans


def test_long_chains_form_one_component(spark):
    chain = [(i, i + 1) for i in range(1, 600)]
    # The second chain is numbered from both ends towards the middle.
    order = [1000 + (i if i % 2 == 0 else 700 - i) for i in range(400)]
    chain += list(zip(order, order[1:]))
    edges = spark.createDataFrame(chain + [(5000, 5000)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    want = {n: 1 for n in range(1, 601)} | {n: min(order) for n in order}
    assert got == want
