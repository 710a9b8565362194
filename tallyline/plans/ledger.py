"""Ledger jobs over a folder of invoice tables.

Each function takes a session and the folder holding ``invoices.parquet``
(and the other tables) and returns the job's result as a DataFrame. Jobs
that export write under a new work folder in the cluster's checkpoint
folder and return what they read back. The ``*_SQL`` constants state the
same results in plain SQL over the tables, for checking the Spark plans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.dates import first_of_month, parse_run_date
from tallyline.operators import ledger as L
from tallyline.session import work_dir
from tallyline.sources import ledger_store as store
from tallyline.sources.tables import read_invoices

RUN_DATE = "2024-06-15"
BACKFILL_FIRST, BACKFILL_LAST = dt.date(2024, 10, 1), dt.date(2025, 6, 1)
BUCKETS = 16
READ_MONTHS = [dt.date(2024, 3, 1), dt.date(2024, 4, 1), dt.date(2024, 5, 1)]
READ_BUSINESS = 3
AS_OF, LAST_N = dt.date(2024, 11, 15), 6


def export_month(invoices: DataFrame, root: str, run_date: str) -> DataFrame:
    """The daily batch job: ledger of the run date's whole month, replacing
    only that month's partition under ``root``; returns the month read back."""
    month = first_of_month(parse_run_date(run_date))
    ledger = L.monthly_ledger(invoices, month, month)
    store.overwrite_month(ledger, root, month)
    return store.read_ledger(invoices.sparkSession, root, [month])


def backfill(invoices: DataFrame, root: str, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Refresh months ``first_month .. last_month`` from one read of the
    invoices; returns the refreshed months read back."""
    ledger = L.monthly_ledger(invoices, first_month, last_month)
    store.refresh_months(ledger, root, first_month, last_month)
    months = [m for m in _months(first_month, last_month)]
    return store.read_ledger(invoices.sparkSession, root, months)


def _months(first: dt.date, last: dt.date) -> list[dt.date]:
    from tallyline.functions.dates import months_between
    return months_between(first, last)


def monthly_ledger_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issued and received totals per business and month over all invoices."""
    return L.monthly_ledger(read_invoices(spark, data_dir))


def monthly_ledger_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run date's month exported to month-partitioned Parquet and read back."""
    return export_month(read_invoices(spark, data_dir), work_dir(spark, "ledger-export"), RUN_DATE)


def ledger_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill of an inclusive month range into the export root."""
    return backfill(read_invoices(spark, data_dir), work_dir(spark, "ledger-backfill"),
                    BACKFILL_FIRST, BACKFILL_LAST)


def ledger_by_business_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger written by month and business bucket, read back."""
    root = work_dir(spark, "ledger-by-business")
    store.write_ledger_by_business(L.monthly_ledger(read_invoices(spark, data_dir)), root, BUCKETS)
    return store.read_ledger_by_business(spark, root).select(
        "business_id", "issue_date_yearmonth", "business_bucket", "total_amount_issued", "total_amount_received")


def ledger_partition_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full ledger, then read three months of one business."""
    root = work_dir(spark, "ledger-read")
    store.write_ledger(L.monthly_ledger(read_invoices(spark, data_dir)), root)
    return store.read_ledger(spark, root, READ_MONTHS, READ_BUSINESS, view="ledger_slice")


def business_totals_last_n_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and counts per business over the six months ending November 2024."""
    return L.last_n_months(read_invoices(spark, data_dir), AS_OF, LAST_N)


def ledger_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.ledger_rollup(read_invoices(spark, data_dir))


def ledger_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.ledger_balance_check(read_invoices(spark, data_dir))


def business_net_position_running(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.net_position_running(read_invoices(spark, data_dir))


def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.month_over_month(read_invoices(spark, data_dir))


def top_issuers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.top_issuers_per_month(read_invoices(spark, data_dir))


def ledger_by_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-months ledger as issued and received aggregates joined with a
    full outer join (NULL businesses never match, as in the one-pass form)."""
    return L.ledger_by_join(read_invoices(spark, data_dir))


def issued_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact issued totals per issuer and month (NULL issuer as one group)."""
    return L.issued_totals(read_invoices(spark, data_dir))


def received_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact received totals per receiver and month (NULL receiver as one group)."""
    return L.received_totals(read_invoices(spark, data_dir))


# The same results stated in SQL ---------------------------------------------

_ROLES_SQL = """
  roles AS (
    SELECT issuer_id AS business_id, 'issuer' AS role, CAST(date_trunc('month', issue_date) AS DATE) AS m,
           amount_usd, invoice_id FROM invoices
    UNION ALL
    SELECT receiver_id, 'receiver', CAST(date_trunc('month', issue_date) AS DATE), amount_usd, invoice_id
    FROM invoices)"""

MONTHLY_LEDGER_SQL = f"""
WITH {_ROLES_SQL}
SELECT business_id, m AS issue_date_yearmonth,
       SUM(CASE WHEN role = 'issuer' THEN amount_usd ELSE 0 END) AS total_amount_issued,
       SUM(CASE WHEN role = 'receiver' THEN amount_usd ELSE 0 END) AS total_amount_received
FROM roles
GROUP BY business_id, CASE WHEN business_id IS NULL THEN role END, m
"""

MONTHLY_LEDGER_JUNE_2024_SQL = f"""
WITH {_ROLES_SQL}
SELECT business_id, m AS issue_date_yearmonth,
       SUM(CASE WHEN role = 'issuer' THEN amount_usd ELSE 0 END) AS total_amount_issued,
       SUM(CASE WHEN role = 'receiver' THEN amount_usd ELSE 0 END) AS total_amount_received
FROM roles WHERE m = DATE '2024-06-01'
GROUP BY business_id, CASE WHEN business_id IS NULL THEN role END, m
"""

LEDGER_BACKFILL_RANGE_SQL = f"""
WITH {_ROLES_SQL}
SELECT business_id, m AS issue_date_yearmonth,
       SUM(CASE WHEN role = 'issuer' THEN amount_usd ELSE 0 END) AS total_amount_issued,
       SUM(CASE WHEN role = 'receiver' THEN amount_usd ELSE 0 END) AS total_amount_received
FROM roles WHERE m BETWEEN DATE '2024-10-01' AND DATE '2025-06-01'
GROUP BY business_id, CASE WHEN business_id IS NULL THEN role END, m
"""

LEDGER_BY_BUSINESS_BUCKET_SQL = f"""
WITH {_ROLES_SQL}
SELECT business_id, m AS issue_date_yearmonth,
       CAST(CASE WHEN business_id IS NULL THEN NULL ELSE ((business_id % 16) + 16) % 16 END AS INTEGER)
         AS business_bucket,
       SUM(CASE WHEN role = 'issuer' THEN amount_usd ELSE 0 END) AS total_amount_issued,
       SUM(CASE WHEN role = 'receiver' THEN amount_usd ELSE 0 END) AS total_amount_received
FROM roles
GROUP BY business_id, CASE WHEN business_id IS NULL THEN role END, m
"""

LEDGER_SPRING_2024_BUSINESS_3_SQL = f"""
WITH {_ROLES_SQL}
SELECT business_id, m AS issue_date_yearmonth,
       SUM(CASE WHEN role = 'issuer' THEN amount_usd ELSE 0 END) AS total_amount_issued,
       SUM(CASE WHEN role = 'receiver' THEN amount_usd ELSE 0 END) AS total_amount_received
FROM roles WHERE business_id = 3 AND m BETWEEN DATE '2024-03-01' AND DATE '2024-05-01'
GROUP BY business_id, m
"""

BUSINESS_TOTALS_JUNE_NOV_2024_SQL = f"""
WITH {_ROLES_SQL}
SELECT business_id,
       COUNT(CASE WHEN role = 'issuer' THEN 1 END) AS invoices_issued,
       SUM(CASE WHEN role = 'issuer' THEN amount_usd ELSE 0 END) AS total_amount_issued,
       COUNT(CASE WHEN role = 'receiver' THEN 1 END) AS invoices_received,
       SUM(CASE WHEN role = 'receiver' THEN amount_usd ELSE 0 END) AS total_amount_received
FROM roles WHERE m BETWEEN DATE '2024-06-01' AND DATE '2024-11-01'
GROUP BY business_id, CASE WHEN business_id IS NULL THEN role END
"""

LEDGER_ROLLUP_SQL = f"""
WITH {_ROLES_SQL}
SELECT 'business_month' AS level, business_id, m AS issue_date_yearmonth,
       SUM(CASE WHEN role = 'issuer' THEN amount_usd ELSE 0 END) AS total_amount_issued,
       SUM(CASE WHEN role = 'receiver' THEN amount_usd ELSE 0 END) AS total_amount_received
FROM roles GROUP BY business_id, m
UNION ALL
SELECT 'month', NULL, CAST(date_trunc('month', issue_date) AS DATE), SUM(amount_usd), SUM(amount_usd)
FROM invoices GROUP BY 3
UNION ALL
SELECT 'all', NULL, NULL, SUM(amount_usd), SUM(amount_usd) FROM invoices
"""

LEDGER_BALANCE_SQL = """
SELECT CAST(date_trunc('month', issue_date) AS DATE) AS issue_date_yearmonth,
       COUNT(*) AS invoices, SUM(amount_usd) AS amount_total,
       SUM(CASE WHEN issuer_id IS NOT NULL THEN amount_usd ELSE 0 END) AS issued_total,
       SUM(CASE WHEN issuer_id IS NULL THEN amount_usd ELSE 0 END) AS null_issuer_total,
       SUM(CASE WHEN receiver_id IS NOT NULL THEN amount_usd ELSE 0 END) AS received_total,
       SUM(CASE WHEN receiver_id IS NULL THEN amount_usd ELSE 0 END) AS null_receiver_total
FROM invoices GROUP BY 1
"""

_BUSINESS_LEDGER_SQL = f"""
  {_ROLES_SQL},
  led AS (
    SELECT business_id, m,
           SUM(CASE WHEN role = 'issuer' THEN amount_usd ELSE 0 END) AS iss,
           SUM(CASE WHEN role = 'receiver' THEN amount_usd ELSE 0 END) AS rec
    FROM roles WHERE business_id IS NOT NULL GROUP BY business_id, m)"""

NET_POSITION_RUNNING_SQL = f"""
WITH {_BUSINESS_LEDGER_SQL}
SELECT business_id, m AS issue_date_yearmonth, iss - rec AS net_amount,
       SUM(iss - rec) OVER (PARTITION BY business_id ORDER BY m ROWS UNBOUNDED PRECEDING) AS cumulative_net
FROM led
"""

MONTH_OVER_MONTH_SQL = f"""
WITH {_BUSINESS_LEDGER_SQL}
SELECT a.business_id, a.m AS issue_date_yearmonth, a.iss AS total_amount_issued,
       COALESCE(b.iss, 0) AS prev_amount_issued, a.iss - COALESCE(b.iss, 0) AS change_amount
FROM led a LEFT JOIN led b ON a.business_id = b.business_id AND b.m = a.m - INTERVAL 1 MONTH
"""

ISSUED_TOTALS_SQL = """
SELECT issuer_id AS business_id, CAST(date_trunc('month', issue_date) AS DATE) AS issue_date_yearmonth,
       SUM(amount_usd) AS total_amount_issued
FROM invoices GROUP BY 1, 2
"""

RECEIVED_TOTALS_SQL = """
SELECT receiver_id AS business_id, CAST(date_trunc('month', issue_date) AS DATE) AS issue_date_yearmonth,
       SUM(amount_usd) AS total_amount_received
FROM invoices GROUP BY 1, 2
"""

TOP_ISSUERS_SQL = """
WITH t AS (
  SELECT CAST(date_trunc('month', issue_date) AS DATE) AS m, issuer_id, SUM(amount_usd) AS total
  FROM invoices WHERE issuer_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT m, issuer_id, total, RANK() OVER (PARTITION BY m ORDER BY total DESC) AS rk FROM t)
SELECT m AS issue_date_yearmonth, issuer_id AS business_id, CAST(rk AS INTEGER) AS rank,
       total AS total_amount_issued
FROM r WHERE rk <= 10
"""
