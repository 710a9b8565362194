"""Features of invoices as of the moment when each was issued, without looking ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.profiles import credit_limit, is_object, parse_doc
from tallyline.operators.balances import running_totals


def total_before(invoices: DataFrame, events: DataFrame, keys: list[str], name: str) -> DataFrame:
    """(invoice_id, ``name``): the sum of ``x`` over the ``events`` (keys, at, x) with an invoice's ``keys`` and an
    earlier time than its issue. Invoices with a NULL among the keys are left out."""
    known = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    asked = invoices.select(*keys, F.col("issue_date").alias("at"), F.lit(0).alias("x"), F.lit(False).alias("counts"), "invoice_id")
    both = asked.unionByName(events.select(*keys, "at", "x", F.lit(True).alias("counts")), allowMissingColumns=True).where(known)
    # At equal times, questions come before what counts.
    return running_totals(both, keys, "at", ["counts"], "x").where("NOT counts").select("invoice_id", F.col("total").alias(name))


def limit_before(invoices: DataFrame, profiles: DataFrame) -> DataFrame:
    """(invoice_id, receiver_credit_limit_usd) from the receiver's last valid profile before the invoice was issued.

    The last profile is a running maximum, taken within each day and over the days before.
    """
    doc = parse_doc("doc")
    given = profiles.where(is_object(doc)).select(
        F.col("customer_id").alias("receiver_id"), F.col("received_at").alias("at"), F.lit(True).alias("counts"),
        F.struct("received_at", "record_id", credit_limit(doc).alias("usd")).alias("profile"))
    asked = invoices.select("receiver_id", F.col("issue_date").alias("at"), F.lit(False).alias("counts"), "invoice_id")
    both = asked.unionByName(given, allowMissingColumns=True).where("receiver_id IS NOT NULL").withColumn("day", F.to_date("at"))
    so_far = Window.partitionBy("receiver_id", "day").orderBy("at", "counts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("receiver_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("receiver_id", "day").agg(F.max("profile").alias("last")).select(
        "receiver_id", "day", F.max("last").over(earlier).alias("earlier"))
    return both.withColumn("today", F.max("profile").over(so_far)).where("NOT counts").join(days, ["receiver_id", "day"]).select(
        "invoice_id", F.coalesce("today", "earlier")["usd"].alias("receiver_credit_limit_usd"))


def risk_features(invoices: DataFrame, payments: DataFrame, reviews: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per invoice with what was known about its parties just before it was issued.

    A payment or review counts from when both it and its invoice had happened.
    """
    def since(at: str) -> Column:
        return F.greatest(at, "issue_date").alias("at")

    parties = invoices.select("invoice_id", "issuer_id", "receiver_id", "issue_date")
    issued = invoices.select("issuer_id", "receiver_id", F.col("issue_date").alias("at"), F.lit(1).alias("x"))
    frauds = parties.join(reviews.where("verdict = 'fraud'").select("invoice_id", "reviewed_at"), "invoice_id").select(
        "issuer_id", since("reviewed_at"), F.lit(1).alias("x"))
    owed = invoices.select("receiver_id", F.col("issue_date").alias("at"), F.col("amount_usd").alias("x")).unionByName(
        parties.join(payments.select("invoice_id", "paid_at", "amount_usd"), "invoice_id").select(
            "receiver_id", since("paid_at"), (-F.col("amount_usd")).alias("x")))
    rows = invoices.select("invoice_id")
    for found in (total_before(parties, issued, ["issuer_id"], "issuer_invoices"),
                  total_before(parties, issued, ["issuer_id", "receiver_id"], "pair_invoices"),
                  total_before(parties, frauds, ["issuer_id"], "issuer_fraud_reviews"),
                  total_before(parties, owed, ["receiver_id"], "receiver_balance"),
                  limit_before(parties, profiles)):
        rows = rows.join(found, "invoice_id", "left")
    zero = F.lit(0)
    return rows.select(
        "invoice_id", *[F.coalesce(name, zero).cast("long").alias(name) for name in ("issuer_invoices", "pair_invoices", "issuer_fraud_reviews")],
        F.coalesce("receiver_balance", zero).cast("decimal(38,2)").alias("receiver_balance"), "receiver_credit_limit_usd")
