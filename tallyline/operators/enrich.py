"""Joins of invoices with structured, semi-structured and free-text sources.

Dimension-like inputs (customers, latest profiles, citations) are reduced to
one row per key *before* they meet the invoices, so no join can fan out.
Joins are left as plain equi-joins: adaptive execution broadcasts a side
whose measured size is under the broadcast threshold and otherwise keeps a
sort-merge join, splitting skewed keys (one issuer holding a large share of
invoices) across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.dates import month_start
from tallyline.functions.text import cited_ids, normalize_name

WATCHLIST_FLAG = "sanctions_watchlist"


def _prefixed(dim: DataFrame, key: str, prefix: str, cols: list[str]) -> DataFrame:
    return dim.select(F.col(key).alias(f"{prefix}_id"), *[F.col(c).alias(f"{prefix}_{c}") for c in cols])


def enrich_parties(invoices: DataFrame, dimension: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Attach ``cols`` of a one-row-per-key dimension to both parties of every
    invoice, as ``issuer_<col>`` and ``receiver_<col>``; no invoice is dropped."""
    out = invoices.join(_prefixed(dimension, key, "issuer", cols), "issuer_id", "left")
    return out.join(_prefixed(dimension, key, "receiver", cols), "receiver_id", "left")


def invoice_party_enrichment(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Issuer and receiver names from the customer table, names as stored."""
    names = customers.select("customer_id", F.col("customer_name").alias("name"))
    e = enrich_parties(invoices, names, "customer_id", ["name"])
    return e.select("invoice_id", "issuer_id", "issuer_name", "receiver_id", "receiver_name",
                    "amount_usd", "issue_date")


def invoice_profile_join(invoices: DataFrame, latest: DataFrame) -> DataFrame:
    """Country and industry of both parties from their latest profiles."""
    e = enrich_parties(invoices, latest, "customer_id", ["country", "industry_code"])
    return e.select("invoice_id", "issuer_id", "issuer_country", "issuer_industry_code",
                    "receiver_id", "receiver_country", "receiver_industry_code")


def profile_risk_flags(latest: DataFrame) -> DataFrame:
    """One row per business and distinct flag of its latest profile."""
    return (latest.select("customer_id", F.explode(F.array_distinct("risk_flags")).alias("flag"))
            .where(F.col("flag").isNotNull()))


def flagged_party_invoices(invoices: DataFrame, latest: DataFrame, flag: str = WATCHLIST_FLAG) -> DataFrame:
    """Invoices with a party whose latest profile carries ``flag``, per role."""
    flagged = latest.where(F.array_contains("risk_flags", flag)).select(
        F.col("customer_id").alias("business_id"))
    roles = F.array(
        F.struct(F.lit("issuer").alias("role"), F.col("issuer_id").alias("business_id")),
        F.struct(F.lit("receiver").alias("role"), F.col("receiver_id").alias("business_id")))
    rows = invoices.select("invoice_id", "issue_date", "amount_usd", F.inline(roles))
    return rows.join(flagged, "business_id", "left_semi").select(
        "invoice_id", "role", F.col("business_id").alias("customer_id"), "issue_date", "amount_usd")


def industry_flows(invoices: DataFrame, latest: DataFrame) -> DataFrame:
    """Counts and totals between issuer and receiver industries (NULL = unknown)."""
    e = enrich_parties(invoices, latest, "customer_id", ["industry_code"])
    return (e.groupBy("issuer_industry_code", "receiver_industry_code")
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("amount_usd").alias("total_amount")))


def country_exposure(invoices: DataFrame, latest: DataFrame) -> DataFrame:
    """Monthly totals by the receiver's country (NULL = unknown)."""
    dim = latest.select(F.col("customer_id").alias("receiver_id"), F.col("country").alias("receiver_country"))
    e = invoices.join(dim, "receiver_id", "left")
    return (e.groupBy(month_start("issue_date").alias("issue_date_yearmonth"), "receiver_country")
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("amount_usd").alias("total_amount")))


def credit_limit_breach(invoices: DataFrame, latest: DataFrame) -> DataFrame:
    """Business-months whose received total exceeds the latest credit limit.

    Received totals are aggregated before the join, so the join sees one row
    per business and month.
    """
    recv = (invoices.where(F.col("receiver_id").isNotNull())
            .groupBy(F.col("receiver_id").alias("business_id"),
                     month_start("issue_date").alias("issue_date_yearmonth"))
            .agg(F.sum("amount_usd").alias("total_amount_received")))
    lim = latest.where(F.col("credit_limit_usd").isNotNull()).select(
        F.col("customer_id").alias("business_id"), "credit_limit_usd")
    return (recv.join(lim, "business_id")
            .where(F.col("total_amount_received") > F.col("credit_limit_usd"))
            .select("business_id", "issue_date_yearmonth", "total_amount_received", "credit_limit_usd"))


def profile_name_mismatch(customers: DataFrame, latest: DataFrame) -> DataFrame:
    """Customers whose latest profile's legal name normalises differently."""
    j = customers.join(latest.where(F.col("legal_name").isNotNull())
                       .select("customer_id", "legal_name"), "customer_id")
    return j.where(normalize_name("customer_name") != normalize_name("legal_name")).select(
        "customer_id", "customer_name", "legal_name")


def citations(messages: DataFrame, *more: str) -> DataFrame:
    """One row per (message, cited invoice id) from subject and body, with ``more`` of the message's columns."""
    text = F.concat_ws("\n", F.coalesce("subject", F.lit("")), "body")
    return messages.select("message_id", "customer_id", "received_at", *more,
                           F.explode(cited_ids(text)).alias("invoice_id"))


def invoice_mentions(messages: DataFrame, invoices: DataFrame) -> DataFrame:
    """Messages joined to the existing invoices they cite."""
    inv = invoices.select("invoice_id", "issuer_id", "receiver_id", "amount_usd")
    return citations(messages).join(inv, "invoice_id").select(
        "message_id", "invoice_id", "customer_id", "received_at", "issuer_id", "receiver_id", "amount_usd")


def invoice_mention_counts(messages: DataFrame, invoices: DataFrame) -> DataFrame:
    """Per cited invoice: citing messages, first/last arrival, and how many
    came from a party to the invoice."""
    m = invoice_mentions(messages, invoices)
    party = (F.col("customer_id") == F.col("issuer_id")) | (F.col("customer_id") == F.col("receiver_id"))
    return m.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"),
        F.count(F.when(party, 1)).alias("from_party"))


def join_json_source(invoices: DataFrame, records: DataFrame, key: str, aggs: list) -> DataFrame:
    """Join invoices to a JSON record source summarised per business first.

    ``records`` carries ``key`` (a business id) and the parsed columns used by
    ``aggs``; it is aggregated to one row per business so the join with the
    invoices (on the issuer) cannot fan out.
    """
    summary = records.groupBy(F.col(key).alias("issuer_id")).agg(*aggs)
    return invoices.join(summary, "issuer_id", "left")
