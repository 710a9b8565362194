"""Load and data-quality jobs: uploads into the invoice table, key and
reference checks, name audits, extraction and generated load-test tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import quality as Q
from tallyline.operators.synthetic import generate_invoices, generate_tables
from tallyline.session import materialise, work_dir
from tallyline.sources.extract import append_rows, land_invoices, read_parquet_ranges
from tallyline.sources.tables import INVOICES, read_customers, read_invoices, read_uploads, table_path

EXTRACT_PARTITIONS = 8
SYNTHETIC_SEED = 42
INVOICES_PER_CUSTOMER = 50


def load_uploads(uploads: DataFrame, invoices: DataFrame, customers: DataFrame,
                 invoices_root: str, quarantine_root: str) -> DataFrame:
    """The load job: validate every line first, write rejected (line, rule)
    rows to the quarantine table, append accepted rows with new ids to the
    invoice table. Write errors propagate. Returns the accepted rows."""
    accepted, rejected = Q.accepted_lines(uploads, invoices, customers)
    accepted = materialise(accepted)
    append_rows(rejected, quarantine_root)
    append_rows(accepted.select(*INVOICES.names), invoices_root)
    return accepted


def invoice_load(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "invoice-load")
    return load_uploads(read_uploads(spark, data_dir), read_invoices(spark, data_dir),
                        read_customers(spark, data_dir), f"{root}/invoices", f"{root}/quarantine")


def upload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.upload_quarantine(read_uploads(spark, data_dir), read_customers(spark, data_dir))


def conform_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.conform_uploads(read_uploads(spark, data_dir))


def assign_invoice_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.assign_invoice_ids(read_uploads(spark, data_dir), read_invoices(spark, data_dir))


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.primary_key_audit(read_invoices(spark, data_dir), read_uploads(spark, data_dir))


def invoice_party_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.invoice_party_audit(read_invoices(spark, data_dir), read_customers(spark, data_dir))


def customer_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.customer_name_audit(read_customers(spark, data_dir))


def customer_duplicate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.customer_duplicate_names(read_customers(spark, data_dir))


def invoice_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the invoice table to a landing folder via parallel id-range reads."""
    path = table_path(data_dir, "invoices")
    lo, hi = spark.read.schema(INVOICES).parquet(path).agg(F.min("invoice_id"), F.max("invoice_id")).first()
    if lo is None:
        return spark.createDataFrame([], INVOICES)
    ranges = read_parquet_ranges(spark, path, lo, hi, EXTRACT_PARTITIONS)
    return land_invoices(ranges, work_dir(spark, "invoice-extract"))


def synthetic_invoice_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """A generated invoice table as large as the given one, over as many
    customers, ending at the given table's latest issue date."""
    invoices = read_invoices(spark, data_dir)
    n_inv, end = invoices.agg(F.count(F.lit(1)), F.max("issue_date")).first()
    n_cust = read_customers(spark, data_dir).count()
    end = end or dt.datetime(2025, 1, 1)
    return generate_invoices(spark, n_inv, max(n_cust, 2), SYNTHETIC_SEED, end)


def synthetic_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generated customers, ten for each given one, written together with
    invoices between them; returns the written customers."""
    n = 10 * read_customers(spark, data_dir).count()
    customers, invoices = generate_tables(spark, n, n * INVOICES_PER_CUSTOMER, 0, dt.datetime(2025, 1, 1))
    root = work_dir(spark, "synthetic-tables")
    invoices.write.parquet(table_path(root, "invoices"))
    customers.write.parquet(table_path(root, "customers"))
    return read_customers(spark, root)


# The same results stated in SQL ---------------------------------------------

_LINES_CTE = """
  lines AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, line_no ORDER BY submitted_at DESC) AS rn
                   FROM invoice_uploads) WHERE rn = 1),
  flags AS (
    SELECT l.*,
      l.issue_date IS NULL AS missing_issue_date,
      l.amount_usd IS NULL AS missing_amount,
      l.amount_usd IS NOT NULL AND (isnan(l.amount_usd) OR isinf(l.amount_usd)) AS invalid_amount,
      l.amount_usd IS NOT NULL AND NOT isnan(l.amount_usd) AND NOT isinf(l.amount_usd)
        AND abs(round(l.amount_usd, 2)) >= 10000000000 AS amount_out_of_range,
      l.issuer_id IS NOT NULL AND l.issuer_id NOT IN (SELECT customer_id FROM customers) AS unknown_issuer,
      l.receiver_id IS NOT NULL AND l.receiver_id NOT IN (SELECT customer_id FROM customers) AS unknown_receiver
    FROM lines l)"""

UPLOAD_QUARANTINE_SQL = f"""
WITH {_LINES_CTE}
SELECT batch_id, line_no, rule FROM (
  SELECT batch_id, line_no, 'missing_issue_date' AS rule FROM flags WHERE missing_issue_date
  UNION ALL SELECT batch_id, line_no, 'missing_amount' FROM flags WHERE missing_amount
  UNION ALL SELECT batch_id, line_no, 'invalid_amount' FROM flags WHERE invalid_amount
  UNION ALL SELECT batch_id, line_no, 'amount_out_of_range' FROM flags WHERE amount_out_of_range
  UNION ALL SELECT batch_id, line_no, 'unknown_issuer' FROM flags WHERE unknown_issuer
  UNION ALL SELECT batch_id, line_no, 'unknown_receiver' FROM flags WHERE unknown_receiver)
"""

INVOICE_LOAD_SQL = f"""
WITH {_LINES_CTE}
SELECT (SELECT MAX(invoice_id) FROM invoices) + row_number() OVER (ORDER BY batch_id, line_no) AS invoice_id,
       issue_date, issuer_id, receiver_id, CAST(round(amount_usd, 2) AS DECIMAL(12,2)) AS amount_usd, batch_id, line_no
FROM flags
WHERE NOT (missing_issue_date OR missing_amount OR invalid_amount OR amount_out_of_range
           OR unknown_issuer OR unknown_receiver)
"""

ASSIGN_IDS_SQL = """
SELECT batch_id, line_no,
       (SELECT MAX(invoice_id) FROM invoices) + row_number() OVER (ORDER BY batch_id, line_no) AS invoice_id
FROM (SELECT DISTINCT batch_id, line_no FROM invoice_uploads)
"""

PRIMARY_KEY_AUDIT_SQL = """
SELECT 'invoices' AS table_name, COALESCE(CAST(invoice_id AS VARCHAR), 'NULL') AS key_text, COUNT(*) AS occurrences
FROM invoices GROUP BY invoice_id HAVING invoice_id IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'invoice_uploads', COALESCE(CAST(batch_id AS VARCHAR), 'NULL') || '/' || COALESCE(CAST(line_no AS VARCHAR), 'NULL'),
       COUNT(*)
FROM invoice_uploads GROUP BY batch_id, line_no HAVING batch_id IS NULL OR line_no IS NULL OR COUNT(*) > 1
"""

PARTY_AUDIT_SQL = """
SELECT invoice_id, 'issuer' AS role, issuer_id AS customer_id FROM invoices
WHERE issuer_id IS NOT NULL AND issuer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL
SELECT invoice_id, 'receiver', receiver_id FROM invoices
WHERE receiver_id IS NOT NULL AND receiver_id NOT IN (SELECT customer_id FROM customers)
"""

INVOICE_EXTRACT_SQL = "SELECT * FROM invoices"
