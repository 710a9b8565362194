"""Counterparty relations: pairs, reciprocity, concentration and cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.changes import ntz_to_micros
from tallyline.functions.dates import month_start
from tallyline.session import materialise


def both_parties(invoices: DataFrame) -> DataFrame:
    return invoices.where(F.col("issuer_id").isNotNull() & F.col("receiver_id").isNotNull())


def counterparty_pair_totals(invoices: DataFrame) -> DataFrame:
    """Count, exact total and date range per directed (issuer, receiver) pair."""
    return (both_parties(invoices).groupBy("issuer_id", "receiver_id")
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("amount_usd").alias("total_amount"),
                 F.min("issue_date").alias("first_issue_date"), F.max("issue_date").alias("last_issue_date")))


def reciprocal_pairs(invoices: DataFrame) -> DataFrame:
    """Unordered pairs that invoice each other in both directions.

    Each invoice is keyed by its unordered pair (smaller id first) with its
    direction, so one aggregate finds both directions without a self-join.
    """
    inv = both_parties(invoices).where(F.col("issuer_id") != F.col("receiver_id"))
    a = F.least("issuer_id", "receiver_id")
    b = F.greatest("issuer_id", "receiver_id")
    fwd = F.col("issuer_id") == F.col("business_a")
    zero = F.lit(0).cast("decimal(12,2)")
    g = (inv.select(a.alias("business_a"), b.alias("business_b"), "issuer_id", "amount_usd")
         .groupBy("business_a", "business_b")
         .agg(F.count(F.when(fwd, 1)).alias("a_to_b_invoices"),
              F.sum(F.when(fwd, F.col("amount_usd")).otherwise(zero)).alias("a_to_b_total"),
              F.count(F.when(~fwd, 1)).alias("b_to_a_invoices"),
              F.sum(F.when(~fwd, F.col("amount_usd")).otherwise(zero)).alias("b_to_a_total")))
    return g.where((F.col("a_to_b_invoices") > 0) & (F.col("b_to_a_invoices") > 0))


def top_counterparty_share(invoices: DataFrame) -> DataFrame:
    """Per issuer: largest receiver by total (ties to the smaller id), its
    share of the issuer's billing and the number of receivers."""
    pair = (both_parties(invoices).groupBy("issuer_id", "receiver_id")
            .agg(F.sum("amount_usd").alias("pair_total")))
    top = F.max_by(F.struct("receiver_id", "pair_total"),
                   F.struct(F.col("pair_total"), -F.col("receiver_id")))
    g = pair.groupBy("issuer_id").agg(
        top.alias("t"), F.sum("pair_total").alias("issuer_total"), F.count(F.lit(1)).alias("receivers"))
    share = F.when(F.col("issuer_total") > 0,
                   F.col("t.pair_total").cast("double") / F.col("issuer_total").cast("double"))
    return g.select("issuer_id", F.col("t.receiver_id").alias("top_receiver_id"),
                    F.col("t.pair_total").alias("top_total"),
                    F.col("issuer_total").cast("decimal(22,2)").alias("issuer_total"),
                    share.alias("share"), "receivers")


def duplicate_invoice_suspects(invoices: DataFrame, window_hours: int = 24) -> DataFrame:
    """Pairs of invoices with equal parties and amount at most a day apart.

    A band join: invoices are keyed by (issuer, receiver, amount, day
    bucket) and each is matched with its own bucket and the one before, so
    only candidates within one bucket of each other meet; the exact 24-hour
    test then filters them. Equal keys never meet across the whole history.
    """
    inv = both_parties(invoices).select(
        "invoice_id", "issuer_id", "receiver_id", "amount_usd", "issue_date",
        ntz_to_micros(F.col("issue_date")).alias("us"))
    span = window_hours * 3_600_000_000
    keyed = inv.withColumn("bucket", F.floor(F.col("us") / F.lit(span)))
    left = keyed.alias("l")
    right = keyed.select("*", F.explode(F.array(F.col("bucket"), F.col("bucket") + 1)).alias("probe")).alias("r")
    # Same bucket: keep the ordering with the smaller id on the left; adjacent
    # buckets meet only once (left = later bucket), so every pair is emitted once.
    cond = ((F.col("l.issuer_id") == F.col("r.issuer_id")) & (F.col("l.receiver_id") == F.col("r.receiver_id"))
            & (F.col("l.amount_usd") == F.col("r.amount_usd")) & (F.col("l.bucket") == F.col("r.probe"))
            & ((F.col("l.bucket") != F.col("r.bucket")) | (F.col("l.invoice_id") < F.col("r.invoice_id"))))
    j = left.join(right, cond)
    gap = F.abs(F.col("l.us") - F.col("r.us"))
    out = j.where(gap <= F.lit(span)).select(
        F.least("l.invoice_id", "r.invoice_id").alias("invoice_id_a"),
        F.greatest("l.invoice_id", "r.invoice_id").alias("invoice_id_b"),
        F.col("l.issuer_id").alias("issuer_id"), F.col("l.receiver_id").alias("receiver_id"),
        F.col("l.amount_usd").alias("amount_usd"), gap.alias("gap_us"))
    return out


def three_party_cycles(invoices: DataFrame) -> DataFrame:
    """Directed cycles a→b→c→a of three distinct businesses, a the smallest id.

    Edges are aggregated first (one row per directed pair with its total).
    Nodes are ordered by (degree, id) and every cycle is enumerated once at
    its lowest-ordered node u, from its out-edge u→v and in-edge w→u, both
    to higher-ordered nodes, then closed by v→w. Wedges are thus never
    expanded at a hub, which bounds the work to O(edges^1.5) even when a few
    businesses trade with everyone. The cycle is then rotated to start at its
    smallest id. The edge list is materialised once, as four steps read it.
    """
    edges = materialise((both_parties(invoices).where(F.col("issuer_id") != F.col("receiver_id"))
             .groupBy(F.col("issuer_id").alias("src"), F.col("receiver_id").alias("dst"))
             .agg(F.sum("amount_usd").alias("total"))))
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("node"), F.col("dst").alias("other")),
        F.struct(F.col("dst").alias("node"), F.col("src").alias("other")))).alias("e")).select("e.*")
    degree = ends.distinct().groupBy("node").agg(F.count(F.lit(1)).alias("deg"))
    order = degree.select("node", F.struct("deg", "node").alias("ord"))
    ranked = (edges.join(order.withColumnRenamed("node", "src").withColumnRenamed("ord", "src_ord"), "src")
              .join(order.withColumnRenamed("node", "dst").withColumnRenamed("ord", "dst_ord"), "dst"))
    up = ranked.where(F.col("src_ord") < F.col("dst_ord"))
    down = ranked.where(F.col("dst_ord") < F.col("src_ord"))
    out_u = up.select(F.col("src").alias("u"), F.col("dst").alias("v"), F.col("total").alias("t1"))
    in_u = down.select(F.col("dst").alias("u"), F.col("src").alias("w"), F.col("total").alias("t3"))
    wedges = out_u.join(in_u, "u").where(F.col("v") != F.col("w"))
    close = edges.select(F.col("src").alias("v"), F.col("dst").alias("w"), F.col("total").alias("t2"))
    cyc = wedges.join(close, ["v", "w"])
    a = F.least("u", "v", "w")
    b = F.when(a == F.col("u"), F.col("v")).when(a == F.col("v"), F.col("w")).otherwise(F.col("u"))
    c = F.when(a == F.col("u"), F.col("w")).when(a == F.col("v"), F.col("u")).otherwise(F.col("v"))
    return cyc.select(a.alias("business_a"), b.alias("business_b"), c.alias("business_c"),
                      (F.col("t1") + F.col("t2") + F.col("t3")).cast("decimal(38,2)").alias("cycle_total"))


def issuer_totals_by_month(invoices: DataFrame) -> DataFrame:
    """Exact total per non-NULL issuer and month."""
    return (invoices.where(F.col("issuer_id").isNotNull())
            .groupBy(month_start("issue_date").alias("issue_date_yearmonth"), "issuer_id")
            .agg(F.sum("amount_usd").alias("total")))


def issuer_concentration(invoices: DataFrame, top_fraction: float = 0.01, accuracy: int = 10_000) -> DataFrame:
    """Per month, the share of billing held by the top 1% of issuers (at least one).

    Exact, without sorting a whole month: a ``percentile_approx`` cut at
    twice the top fraction (rank error at most n/accuracy) keeps every issuer
    that can be in the top k, so only those candidates are ranked.
    """
    tot = materialise(issuer_totals_by_month(invoices))
    cut_q = 1.0 - 2 * top_fraction
    stats = tot.groupBy("issue_date_yearmonth").agg(
        F.count(F.lit(1)).alias("issuers"),
        F.sum("total").cast("decimal(38,2)").alias("month_total"),
        F.percentile_approx(F.col("total").cast("double"), cut_q, accuracy).alias("cut"))
    cand = (tot.join(stats.select("issue_date_yearmonth", "issuers", "cut"), "issue_date_yearmonth")
            .where(F.col("total").cast("double") >= F.col("cut")))
    w = Window.partitionBy("issue_date_yearmonth").orderBy(F.col("total").desc())
    k = F.greatest(F.lit(1), F.ceil(F.col("issuers") * F.lit(top_fraction)))
    top = (cand.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
           .groupBy("issue_date_yearmonth").agg(F.sum("total").cast("decimal(38,2)").alias("top_total")))
    g = stats.join(top, "issue_date_yearmonth")
    share = F.when(F.col("month_total") > 0,
                   F.col("top_total").cast("double") / F.col("month_total").cast("double"))
    return g.select("issue_date_yearmonth", "issuers", "top_total", "month_total", share.alias("top_share"))
