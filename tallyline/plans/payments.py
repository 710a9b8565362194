"""Jobs over the payments booked against invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import balances, clearing
from tallyline.plans.enrichment import MENTIONS_CTE
from tallyline.sources.tables import read_correspondence, read_invoices, read_payments

AGING_DATE = "2024-12-01"
QUARTER = "2024-07-01", "2024-10-01"


def open_invoices(invoices: DataFrame, payments: DataFrame, as_of: str) -> DataFrame:
    """``invoices`` that weren't fully paid at the start of ``as_of``, with what is ``open``. Payments are
    summed per invoice before the join; overpaid invoices and credit notes don't lower other invoices."""
    day = F.lit(as_of).cast("timestamp_ntz")
    paid = payments.where(F.col("paid_at") < day).groupBy("invoice_id").agg(F.sum("amount_usd").alias("paid"))
    left = F.col("amount_usd") - F.coalesce("paid", F.lit(0).cast("decimal(22,2)"))
    return invoices.where(F.col("issue_date") < day).join(paid, "invoice_id", "left").withColumn("open", left).drop("paid").where("open > 0")


def open_receivables(invoices: DataFrame, payments: DataFrame, as_of: str) -> DataFrame:
    """Number and open amount of unpaid invoices per issuer and age in days at the start of ``as_of``."""
    age = F.datediff(F.lit(as_of).cast("timestamp_ntz"), "issue_date")
    bucket = F.when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90").otherwise("over_90")
    return open_invoices(invoices, payments, as_of).groupBy(F.col("issuer_id").alias("business_id"), bucket.alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("open").cast("decimal(38,2)").alias("open_amount"))


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_receivables(read_invoices(spark, data_dir), read_payments(spark, data_dir), AGING_DATE)


def payer_settlement_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.payer_settlement_days(read_invoices(spark, data_dir), read_payments(spark, data_dir))


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements of account for the third quarter of 2024."""
    return balances.account_statements(read_invoices(spark, data_dir), read_payments(spark, data_dir), *QUARTER)


def claimed_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return balances.claimed_amounts(read_correspondence(spark, data_dir), read_invoices(spark, data_dir), read_payments(spark, data_dir))


def payment_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return clearing.payment_exceptions(read_payments(spark, data_dir), read_invoices(spark, data_dir))


def payment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    return clearing.match_payments(read_payments(spark, data_dir), read_invoices(spark, data_dir))


def netting_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments that settle everything that is open at the ageing date."""
    return clearing.netting_plan(open_invoices(read_invoices(spark, data_dir), read_payments(spark, data_dir), AGING_DATE))


# The same results stated in SQL ---------------------------------------------


RECEIVABLES_AGING_SQL = f"""
WITH paid AS (SELECT invoice_id, SUM(amount_usd) AS paid FROM invoice_payments
              WHERE paid_at < TIMESTAMP '{AGING_DATE}' GROUP BY invoice_id),
due AS (SELECT issuer_id, date_diff('day', CAST(issue_date AS DATE), DATE '{AGING_DATE}') AS age,
               amount_usd - COALESCE(paid, 0) AS left_open
        FROM invoices LEFT JOIN paid USING (invoice_id) WHERE issue_date < TIMESTAMP '{AGING_DATE}')
SELECT issuer_id AS business_id,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE 'over_90' END AS age_bucket,
       COUNT(*) AS invoices, SUM(left_open) AS open_amount
FROM due WHERE left_open > 0 GROUP BY ALL
"""

SETTLEMENT_DAYS_SQL = """
WITH times AS (SELECT invoice_id, paid_at, SUM(SUM(amount_usd)) OVER (PARTITION BY invoice_id ORDER BY paid_at) AS paid
               FROM invoice_payments GROUP BY invoice_id, paid_at),
settled AS (SELECT invoice_id, MIN(paid_at) AS settled_at FROM times JOIN invoices USING (invoice_id) WHERE paid >= amount_usd GROUP BY invoice_id),
dated AS (SELECT receiver_id, date_diff('day', CAST(issue_date AS DATE), CAST(settled_at AS DATE)) AS days
          FROM invoices LEFT JOIN settled USING (invoice_id) WHERE receiver_id IS NOT NULL AND amount_usd > 0)
SELECT receiver_id AS business_id, COUNT(*) AS invoices, COUNT(days) AS settled_invoices, AVG(days) AS avg_days,
       list_sort(list(days) FILTER (WHERE days IS NOT NULL))[(COUNT(days) + 1) // 2] AS median_days
FROM dated GROUP BY receiver_id
"""

ACCOUNT_STATEMENTS_SQL = f"""
WITH entries AS (
  SELECT issuer_id, receiver_id, 'invoice' AS entry, invoice_id AS document_id, issue_date AS entry_time, amount_usd AS amount FROM invoices
  UNION ALL
  SELECT issuer_id, receiver_id, 'payment', payment_id, paid_at, -p.amount_usd FROM invoice_payments p JOIN invoices USING (invoice_id)),
accounts AS (
  SELECT issuer_id, receiver_id, COALESCE(SUM(amount) FILTER (WHERE entry_time < TIMESTAMP '{QUARTER[0]}'), 0) AS opening,
         COUNT(*) FILTER (WHERE entry_time >= TIMESTAMP '{QUARTER[0]}') AS moves
  FROM entries WHERE issuer_id IS NOT NULL AND receiver_id IS NOT NULL AND entry_time < TIMESTAMP '{QUARTER[1]}' GROUP BY issuer_id, receiver_id)
SELECT issuer_id, receiver_id, 0 AS line_no, 'opening' AS entry, NULL AS document_id, NULL AS entry_time, NULL AS amount, opening AS balance
FROM accounts WHERE moves > 0 OR opening <> 0
UNION ALL
SELECT issuer_id, receiver_id, row_number() OVER w, entry, document_id, entry_time, amount, opening + SUM(amount) OVER w
FROM entries JOIN accounts USING (issuer_id, receiver_id)
WHERE entry_time >= TIMESTAMP '{QUARTER[0]}' AND entry_time < TIMESTAMP '{QUARTER[1]}'
WINDOW w AS (PARTITION BY issuer_id, receiver_id ORDER BY entry_time, entry, document_id ROWS UNBOUNDED PRECEDING)
"""

CLAIMED_AMOUNTS_SQL = f"""
WITH {MENTIONS_CTE},
quotes AS (SELECT message_id, TRY_CAST(regexp_extract(body, 'USD ([0-9]+[.][0-9][0-9])', 1) AS DECIMAL(12,2)) AS quoted_amount FROM correspondence)
SELECT m.message_id, m.invoice_id, quoted_amount, m.amount_usd AS billed_amount, COALESCE(SUM(p.amount_usd), 0) AS paid_amount
FROM mentions m JOIN quotes USING (message_id) LEFT JOIN invoice_payments p ON p.invoice_id = m.invoice_id AND p.paid_at <= m.received_at
WHERE quoted_amount IS NOT NULL GROUP BY ALL
"""

PAYMENT_EXCEPTIONS_SQL = """
WITH running AS (
  SELECT p.*, i.invoice_id IS NOT NULL AS known, i.amount_usd AS asked,
         SUM(p.amount_usd) OVER (PARTITION BY p.invoice_id ORDER BY p.paid_at, p.payment_id ROWS UNBOUNDED PRECEDING) AS paid
  FROM invoice_payments p LEFT JOIN invoices i ON i.invoice_id = p.invoice_id),
judged AS (SELECT *, CASE WHEN invoice_id IS NULL THEN 'no_invoice_id' WHEN NOT known THEN 'unknown_invoice'
                          WHEN amount_usd > 0 AND paid > asked THEN 'overpayment' END AS problem FROM running)
SELECT payment_id, invoice_id, paid_at, amount_usd, problem,
       CASE WHEN problem = 'overpayment' THEN LEAST(amount_usd, paid - asked) END AS excess_amount
FROM judged WHERE problem IS NOT NULL
"""

PAYMENT_MATCHING_SQL = """
WITH stray AS (SELECT payment_id, paid_at, amount_usd FROM invoice_payments p
               WHERE amount_usd > 0 AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.invoice_id = p.invoice_id)),
unpaid AS (SELECT invoice_id, issue_date, amount_usd FROM invoices i
           WHERE amount_usd > 0 AND NOT EXISTS (SELECT 1 FROM invoice_payments p WHERE p.invoice_id = i.invoice_id)),
fits AS (SELECT payment_id, invoice_id, COUNT(*) OVER (PARTITION BY payment_id) AS invoices, COUNT(*) OVER (PARTITION BY invoice_id) AS payments
         FROM stray s JOIN unpaid u ON u.amount_usd = s.amount_usd AND issue_date <= paid_at)
SELECT payment_id, paid_at, amount_usd, COUNT(invoice_id) AS candidates,
       MAX(invoice_id) FILTER (WHERE invoices = 1 AND payments = 1) AS matched_invoice_id
FROM stray LEFT JOIN fits USING (payment_id) GROUP BY ALL
"""
