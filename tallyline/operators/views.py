"""Tables made for serving: one row or document holds what several tables know."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.dates import month_start
from tallyline.operators.enrich import citations, enrich_parties
from tallyline.operators.risk import review_label_resolution

MEASURES = {"total_issued": "decimal(22,2)", "total_received": "decimal(22,2)", "total_collected": "decimal(22,2)",
            "messages": "bigint", "fraud_invoices": "bigint"}

DOCUMENT_LISTS = {
    "payments": "array<struct<payment_id:bigint,paid_at:timestamp_ntz,amount_usd:decimal(12,2)>>",
    "reviews": "array<struct<review_id:bigint,reviewed_at:timestamp_ntz,verdict:string>>",
    "messages": "array<struct<message_id:bigint,received_at:timestamp_ntz>>"}


def monthly_scorecard(invoices: DataFrame, payments: DataFrame, messages: DataFrame, reviews: DataFrame, customers: DataFrame) -> DataFrame:
    """Per business and month: what it issued, received and collected, its messages, and its invoices found to be fraud.

    Every source becomes rows of single measures, which are added up together. So no
    join can count a row twice, and busy businesses are combined before the shuffle.
    """
    def measure(rows: DataFrame, business: str, at: str, name: str, value: Column) -> DataFrame:
        return rows.select(F.col(business).alias("business_id"), month_start(at).alias("month"), value.alias(name))

    amount, one = F.col("amount_usd"), F.lit(1)
    frauds = review_label_resolution(reviews).where("verdict = 'fraud'").select("invoice_id")
    collected = payments.join(invoices.select("invoice_id", "issuer_id"), "invoice_id")
    rows = measure(invoices, "issuer_id", "issue_date", "total_issued", amount)
    for more in (measure(invoices, "receiver_id", "issue_date", "total_received", amount),
                 measure(collected, "issuer_id", "paid_at", "total_collected", amount),
                 measure(messages, "customer_id", "received_at", "messages", one),
                 measure(invoices.join(frauds, "invoice_id", "left_semi"), "issuer_id", "issue_date", "fraud_invoices", one)):
        rows = rows.unionByName(more, allowMissingColumns=True)
    sums = rows.where("business_id IS NOT NULL").groupBy("business_id", "month").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in MEASURES.items()])
    names = customers.select(F.col("customer_id").alias("business_id"), "customer_name")
    return sums.join(names, "business_id", "left").select("business_id", "month", "customer_name", *MEASURES)


def invoice_documents(invoices: DataFrame, customers: DataFrame, payments: DataFrame, reviews: DataFrame, messages: DataFrame) -> DataFrame:
    """One nested document per invoice: its parties with their names, and its payments, reviews and messages by time."""
    def listed(rows: DataFrame, name: str, key: str, at: str, *more: str) -> DataFrame:
        entries = F.sort_array(F.collect_list(F.struct(at, key, *more)))
        return rows.groupBy("invoice_id").agg(F.transform(entries, lambda e: F.struct(*[e[c].alias(c) for c in (key, at, *more)])).alias(name))

    def party(role: str) -> Column:
        return F.when(F.col(f"{role}_id").isNotNull(), F.struct(
            F.col(f"{role}_id").alias("customer_id"), F.col(f"{role}_customer_name").alias("customer_name"))).alias(role)

    rows = enrich_parties(invoices, customers, "customer_id", ["customer_name"])
    for entries in (listed(payments, "payments", "payment_id", "paid_at", "amount_usd"),
                    listed(reviews, "reviews", "review_id", "reviewed_at", "verdict"),
                    listed(citations(messages), "messages", "message_id", "received_at")):
        rows = rows.join(entries, "invoice_id", "left")
    return rows.select("invoice_id", "issue_date", "amount_usd", party("issuer"), party("receiver"),
                       *[F.coalesce(name, F.array().cast(kind)).alias(name) for name, kind in DOCUMENT_LISTS.items()])
