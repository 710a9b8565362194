"""Graph analytics on the invoicing graph: connected clusters and a damped
random-walk (PageRank-style) score of money flow.

Both are iterative. Each round is a handful of joins and aggregates over the
edge list; the state is cut from its lineage with a reliable ``checkpoint()``
(into the cluster's checkpoint folder) so that a lost executor never forces
a replay of earlier rounds and the plan stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.pairs import both_parties
from tallyline.session import materialise

# Out-edges that a task of the money-flow ranking holds.
EDGES_PER_TASK = 500_000


def business_nodes(invoices: DataFrame) -> DataFrame:
    """Every non-NULL issuer or receiver id, once."""
    return (invoices.select(F.explode(F.array_compact(F.array("issuer_id", "receiver_id"))).alias("node"))
            .distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected graph with edge columns ``src``, ``dst``.

    Returns (node, component) for every node that has an edge; the component
    is its smallest node. Each round a node takes the smallest label around
    it, hands that label on to the node its old label names, and then takes
    the label of its label. Whole subtrees move at once, so the rounds grow
    with the logarithm of the longest path; they go on until nothing changes.
    """
    both = edges.select("src", "dst").where("src <> dst")
    both = materialise(both.unionByName(both.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    labels = both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("near")).select(
        "node", F.least("node", "near").alias("label"), F.lit(True).alias("moved"))
    labels = materialise(labels)
    while not labels.where("moved").isEmpty():
        near = (both.join(labels.select(F.col("node").alias("dst"), "label"), "dst")
                .groupBy(F.col("src").alias("node")).agg(F.min("label").alias("near")))
        seen = labels.select("node", "label").join(near, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        handed = seen.groupBy(F.col("old").alias("node")).agg(F.min("label").alias("handed"))
        hooked = seen.join(handed, "node", "left").select(
            "node", "old", F.least("label", F.coalesce("handed", "label")).alias("label"))
        above = hooked.select(F.col("node").alias("label"), F.col("label").alias("top"))
        labels = materialise(hooked.join(above, "label").select(
            "node", F.least("label", "top").alias("label"),
            (F.least("label", "top") < F.col("old")).alias("moved")))
    return labels.select("node", F.col("label").alias("component"))


def business_clusters(invoices: DataFrame) -> DataFrame:
    """Connected components of the undirected invoicing graph, named by their
    smallest business id; a business without a counterparty is its own."""
    pairs = both_parties(invoices).where(F.col("issuer_id") != F.col("receiver_id"))
    found = connected_components(pairs.select(F.col("issuer_id").alias("src"), F.col("receiver_id").alias("dst")))
    labels = materialise(business_nodes(invoices).join(found, "node", "left").select(
        "node", F.coalesce("component", "node").alias("label")))
    size = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(size, "label").select(
        F.col("node").alias("business_id"), F.col("label").alias("cluster_id"), "cluster_size")


def money_flow_rank(invoices: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                    rounds_per_check: int = 3) -> DataFrame:
    """Damped random-walk score on the payer -> payee graph.

    Edge receiver -> issuer weighted by the sum of positive amounts; nodes
    without out-edges spread their score evenly, like the teleport. With the
    dangling mass spread by the teleport vector, the scores are the
    normalised solution of x = (1 - d)/N + d * P x, where P moves score along
    out-edges only; so each round needs no global sum. A round reads the
    previous scores once (joined to the normalised out-edges, where they are
    the small side, then summed per node with a zero row for every node), so
    ``rounds_per_check`` rounds chain into one job;
    after each batch of rounds the scores are checkpointed and the change is
    measured; rounds go on until the scores move by less than ``tol`` in
    total. The result is divided by its total, so ranks sum to 1.

    The out-edges are kept partitioned by their source, and each round deals the
    scores out in the same way. Edges thus never move again, and scores move between
    tasks only: broadcasting them would gather them on the driver in every round.
    """
    nodes = materialise(business_nodes(invoices))
    pos = both_parties(invoices).where(
        (F.col("issuer_id") != F.col("receiver_id")) & (F.col("amount_usd") > 0))
    w = (pos.groupBy(F.col("receiver_id").alias("src"), F.col("issuer_id").alias("dst"))
         .agg(F.sum("amount_usd").cast("double").alias("w")))
    out_w = w.groupBy("src").agg(F.sum("w").alias("out_w"))
    edges = materialise(w.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")))
    parts = max(invoices.sparkSession.sparkContext.defaultParallelism, -(-edges.count() // EDGES_PER_TASK))
    edges = edges.repartition(parts, "src").persist()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("business_id"), F.lit(0.0).alias("rank"))
    base = (1.0 - damping) / n
    every_node = nodes.select("node", F.lit(0.0).alias("c"))
    x = nodes.select("node", F.lit(1.0 / n).alias("x"))
    change = tol
    while change >= tol:
        prev = x
        for _ in range(rounds_per_check):
            moved = edges.join(x.repartition(parts, "node").hint("shuffle_hash"), edges["src"] == x["node"]).select(
                F.col("dst").alias("node"), (F.col("p") * F.col("x")).alias("c"))
            x = (moved.unionByName(every_node).groupBy("node")
                 .agg((F.lit(base) + F.lit(damping) * F.sum("c")).alias("x")))
        x = materialise(x)
        moves = x.unionByName(prev.select("node", (-F.col("x")).alias("x"))).groupBy("node").agg(F.sum("x").alias("by"))
        change = moves.agg(F.sum(F.abs("by"))).first()[0]
    edges.unpersist()
    total = x.agg(F.sum("x")).first()[0]
    return x.select(F.col("node").alias("business_id"), (F.col("x") / F.lit(total)).alias("rank"))
