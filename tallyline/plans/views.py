"""Jobs that write tables for dashboards and for lookups by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import views
from tallyline.plans.enrichment import MENTIONS_CTE
from tallyline.session import work_dir
from tallyline.sources.tables import read_correspondence, read_customers, read_invoices, read_payments, read_reviews

# JSON keeps microseconds only if told so.
JSON_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def write_scorecard(scorecard: DataFrame, root: str) -> DataFrame:
    """Write (replace) the scorecard, partitioned by month, and read it back."""
    scorecard.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(root)
    return scorecard.sparkSession.read.schema(scorecard.schema).parquet(root).select(*scorecard.columns)


def write_documents(documents: DataFrame, root: str) -> DataFrame:
    """Write (replace) invoice documents as JSON, one object a line, and read them back."""
    documents.write.mode("overwrite").options(**JSON_TIMES).json(root)
    return documents.sparkSession.read.schema(documents.schema).options(**JSON_TIMES).json(root)


def business_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    scorecard = views.monthly_scorecard(
        read_invoices(spark, data_dir), read_payments(spark, data_dir), read_correspondence(spark, data_dir),
        read_reviews(spark, data_dir), read_customers(spark, data_dir))
    return write_scorecard(scorecard, work_dir(spark, "scorecard"))


def invoice_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = views.invoice_documents(
        read_invoices(spark, data_dir), read_customers(spark, data_dir), read_payments(spark, data_dir),
        read_reviews(spark, data_dir), read_correspondence(spark, data_dir))
    return write_documents(documents, work_dir(spark, "invoice-documents"))


# The same results stated in SQL ---------------------------------------------

SCORECARD_SQL = """
WITH verdicts AS (SELECT invoice_id, arg_max(verdict, (reviewed_at, review_id)) AS verdict FROM risk_reviews GROUP BY invoice_id),
measures AS (
  SELECT issuer_id AS business_id, issue_date AS t, 'issued' AS kind, amount_usd AS x FROM invoices
  UNION ALL SELECT receiver_id, issue_date, 'received', amount_usd FROM invoices
  UNION ALL SELECT issuer_id, paid_at, 'collected', p.amount_usd FROM invoice_payments p JOIN invoices USING (invoice_id)
  UNION ALL SELECT customer_id, received_at, 'message', 1 FROM correspondence
  UNION ALL SELECT issuer_id, issue_date, 'fraud', 1 FROM invoices JOIN verdicts USING (invoice_id) WHERE verdict = 'fraud')
SELECT business_id, CAST(date_trunc('month', t) AS DATE) AS month, ANY_VALUE(customer_name) AS customer_name,
       COALESCE(SUM(x) FILTER (WHERE kind = 'issued'), 0) AS total_issued, COALESCE(SUM(x) FILTER (WHERE kind = 'received'), 0) AS total_received,
       COALESCE(SUM(x) FILTER (WHERE kind = 'collected'), 0) AS total_collected,
       COUNT(*) FILTER (WHERE kind = 'message') AS messages, COUNT(*) FILTER (WHERE kind = 'fraud') AS fraud_invoices
FROM measures LEFT JOIN customers ON customer_id = business_id WHERE business_id IS NOT NULL GROUP BY 1, 2
"""

INVOICE_DOCUMENTS_SQL = f"""
WITH {MENTIONS_CTE},
p AS (SELECT invoice_id, list({{'payment_id': payment_id, 'paid_at': paid_at, 'amount_usd': amount_usd}} ORDER BY paid_at, payment_id) AS payments
      FROM invoice_payments GROUP BY invoice_id),
r AS (SELECT invoice_id, list({{'review_id': review_id, 'reviewed_at': reviewed_at, 'verdict': verdict}} ORDER BY reviewed_at, review_id) AS reviews
      FROM risk_reviews GROUP BY invoice_id),
m AS (SELECT invoice_id, list({{'message_id': message_id, 'received_at': received_at}} ORDER BY received_at, message_id) AS messages
      FROM mentions GROUP BY invoice_id)
SELECT i.invoice_id, issue_date, amount_usd,
       CASE WHEN issuer_id IS NOT NULL THEN {{'customer_id': issuer_id, 'customer_name': a.customer_name}} END AS issuer,
       CASE WHEN receiver_id IS NOT NULL THEN {{'customer_id': receiver_id, 'customer_name': b.customer_name}} END AS receiver,
       COALESCE(payments, []) AS payments, COALESCE(reviews, []) AS reviews, COALESCE(messages, []) AS messages
FROM invoices i LEFT JOIN customers a ON a.customer_id = issuer_id LEFT JOIN customers b ON b.customer_id = receiver_id
LEFT JOIN p ON p.invoice_id = i.invoice_id LEFT JOIN r ON r.invoice_id = i.invoice_id LEFT JOIN m ON m.invoice_id = i.invoice_id
"""
