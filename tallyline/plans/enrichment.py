"""Invoices joined with customers, JSON business profiles and correspondence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.profiles import latest_profiles
from tallyline.operators import enrich as E
from tallyline.session import materialise
from tallyline.sources.tables import read_correspondence, read_customers, read_invoices, read_profiles


def _latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest profile per business, materialised once: one row per business,
    and joins for both parties read it twice."""
    return materialise(latest_profiles(read_profiles(spark, data_dir)))


def invoice_party_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.invoice_party_enrichment(read_invoices(spark, data_dir), read_customers(spark, data_dir))


def latest_business_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest(spark, data_dir)


def invoice_profile_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.invoice_profile_join(read_invoices(spark, data_dir), _latest(spark, data_dir))


def profile_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.profile_risk_flags(_latest(spark, data_dir))


def flagged_party_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.flagged_party_invoices(read_invoices(spark, data_dir), _latest(spark, data_dir))


def industry_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.industry_flows(read_invoices(spark, data_dir), _latest(spark, data_dir))


def country_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.country_exposure(read_invoices(spark, data_dir), _latest(spark, data_dir))


def credit_limit_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.credit_limit_breach(read_invoices(spark, data_dir), _latest(spark, data_dir))


def profile_name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.profile_name_mismatch(read_customers(spark, data_dir), _latest(spark, data_dir))


def invoice_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.invoice_mentions(read_correspondence(spark, data_dir), read_invoices(spark, data_dir))


def invoice_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.invoice_mention_counts(read_correspondence(spark, data_dir), read_invoices(spark, data_dir))


# The same results stated in SQL ---------------------------------------------

LATEST_PROFILE_CTE = r"""
  lp AS (
    SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY received_at DESC, record_id DESC) AS rn
      FROM business_profiles
      WHERE customer_id IS NOT NULL AND json_valid(doc) AND json_type(doc) = 'OBJECT') WHERE rn = 1),
  prof AS (
    SELECT customer_id, record_id, received_at,
      CASE WHEN json_type(doc, '$.legal_name') NOT IN ('NULL', 'OBJECT', 'ARRAY')
           THEN json_extract_string(doc, '$.legal_name') END AS legal_name,
      CASE WHEN json_type(doc, '$.country') NOT IN ('NULL', 'OBJECT', 'ARRAY')
           THEN json_extract_string(doc, '$.country') END AS country,
      CASE WHEN json_type(doc, '$.industry') = 'OBJECT' AND json_type(doc, '$.industry.code') NOT IN ('NULL', 'OBJECT', 'ARRAY')
             THEN json_extract_string(doc, '$.industry.code')
           WHEN json_type(doc, '$.industry') = 'VARCHAR' THEN json_extract_string(doc, '$.industry') END AS industry_code,
      CASE WHEN json_type(doc, '$.employees') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract_string(doc, '$.employees') AS BIGINT)
           WHEN json_type(doc, '$.employees') = 'VARCHAR'
                AND regexp_full_match(json_extract_string(doc, '$.employees'), '[0-9]+')
             THEN TRY_CAST(json_extract_string(doc, '$.employees') AS BIGINT) END AS employees,
      CASE WHEN json_type(doc, '$.credit_limit_usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN TRY_CAST(CAST(json_extract_string(doc, '$.credit_limit_usd') AS DECIMAL(38,10)) AS DECIMAL(18,2))
           WHEN json_type(doc, '$.credit_limit_usd') = 'VARCHAR'
                AND regexp_full_match(trim(json_extract_string(doc, '$.credit_limit_usd')),
                                      '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN TRY_CAST(CAST(trim(json_extract_string(doc, '$.credit_limit_usd')) AS DECIMAL(38,10)) AS DECIMAL(18,2))
           END AS credit_limit_usd,
      CASE WHEN json_type(doc, '$.risk_flags') = 'ARRAY'
           THEN CAST(json_extract(doc, '$.risk_flags') AS VARCHAR[]) END AS risk_flags
    FROM lp)"""

# All valid versions, not only the latest.
PROFILE_VERSIONS_CTE = LATEST_PROFILE_CTE.replace("WHERE rn = 1", "")

LATEST_PROFILE_SQL = f"WITH {LATEST_PROFILE_CTE} SELECT * FROM prof"

PARTY_ENRICHMENT_SQL = """
SELECT i.invoice_id, i.issuer_id, a.customer_name AS issuer_name, i.receiver_id, b.customer_name AS receiver_name,
       i.amount_usd, i.issue_date
FROM invoices i LEFT JOIN customers a ON a.customer_id = i.issuer_id
LEFT JOIN customers b ON b.customer_id = i.receiver_id
"""

PROFILE_JOIN_SQL = f"""
WITH {LATEST_PROFILE_CTE}
SELECT i.invoice_id, i.issuer_id, a.country AS issuer_country, a.industry_code AS issuer_industry_code,
       i.receiver_id, b.country AS receiver_country, b.industry_code AS receiver_industry_code
FROM invoices i LEFT JOIN prof a ON a.customer_id = i.issuer_id LEFT JOIN prof b ON b.customer_id = i.receiver_id
"""

PROFILE_RISK_FLAGS_SQL = f"""
WITH {LATEST_PROFILE_CTE}
SELECT DISTINCT customer_id, flag FROM (SELECT customer_id, unnest(risk_flags) AS flag FROM prof)
WHERE flag IS NOT NULL
"""

FLAGGED_PARTY_SQL = f"""
WITH {LATEST_PROFILE_CTE},
f AS (SELECT customer_id FROM prof WHERE list_contains(risk_flags, 'sanctions_watchlist'))
SELECT invoice_id, 'issuer' AS role, issuer_id AS customer_id, issue_date, amount_usd FROM invoices
WHERE issuer_id IN (SELECT customer_id FROM f)
UNION ALL
SELECT invoice_id, 'receiver', receiver_id, issue_date, amount_usd FROM invoices
WHERE receiver_id IN (SELECT customer_id FROM f)
"""

INDUSTRY_FLOWS_SQL = f"""
WITH {LATEST_PROFILE_CTE}
SELECT a.industry_code AS issuer_industry_code, b.industry_code AS receiver_industry_code,
       COUNT(*) AS invoices, SUM(i.amount_usd) AS total_amount
FROM invoices i LEFT JOIN prof a ON a.customer_id = i.issuer_id LEFT JOIN prof b ON b.customer_id = i.receiver_id
GROUP BY 1, 2
"""

COUNTRY_EXPOSURE_SQL = f"""
WITH {LATEST_PROFILE_CTE}
SELECT CAST(date_trunc('month', i.issue_date) AS DATE) AS issue_date_yearmonth, b.country AS receiver_country,
       COUNT(*) AS invoices, SUM(i.amount_usd) AS total_amount
FROM invoices i LEFT JOIN prof b ON b.customer_id = i.receiver_id GROUP BY 1, 2
"""

CREDIT_LIMIT_BREACH_SQL = f"""
WITH {LATEST_PROFILE_CTE},
r AS (SELECT receiver_id AS business_id, CAST(date_trunc('month', issue_date) AS DATE) AS m, SUM(amount_usd) AS t
      FROM invoices WHERE receiver_id IS NOT NULL GROUP BY 1, 2)
SELECT r.business_id, r.m AS issue_date_yearmonth, r.t AS total_amount_received, p.credit_limit_usd
FROM r JOIN prof p ON p.customer_id = r.business_id
WHERE p.credit_limit_usd IS NOT NULL AND r.t > p.credit_limit_usd
"""

MENTIONS_CTE = """
  c AS (
    SELECT DISTINCT message_id, customer_id, received_at, TRY_CAST(t AS BIGINT) AS invoice_id
    FROM (SELECT message_id, customer_id, received_at,
                 unnest(regexp_extract_all(coalesce(subject, '') || chr(10) || body, 'INV-([0-9]+)', 1)) AS t
          FROM correspondence)),
  mentions AS (
    SELECT c.message_id, c.invoice_id, c.customer_id, c.received_at, i.issuer_id, i.receiver_id, i.amount_usd
    FROM c JOIN invoices i ON i.invoice_id = c.invoice_id)"""

INVOICE_MENTIONS_SQL = f"WITH {MENTIONS_CTE} SELECT * FROM mentions"

MENTION_COUNTS_SQL = f"""
WITH {MENTIONS_CTE}
SELECT invoice_id, COUNT(*) AS messages, MIN(received_at) AS first_received_at, MAX(received_at) AS last_received_at,
       COUNT(CASE WHEN customer_id = issuer_id OR customer_id = receiver_id THEN 1 END) AS from_party
FROM mentions GROUP BY 1
"""
