"""Reports and screens over the invoice table (activity, counterparties,
amount distributions, graph structure)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import activity as A
from tallyline.operators import distribution as D
from tallyline.operators import graph as G
from tallyline.operators import pairs as P
from tallyline.sources.tables import read_customers, read_invoices

DORMANT_FROM, DORMANT_TO = dt.datetime(2024, 6, 1), dt.datetime(2024, 12, 1)
LOOKUP_EXTRA_ID = 99


def customer_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.customer_activity_summary(read_customers(spark, data_dir), read_invoices(spark, data_dir))


def dormant_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.dormant_businesses(read_invoices(spark, data_dir), DORMANT_FROM, DORMANT_TO)


def new_counterparty_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.new_counterparty_invoices(read_invoices(spark, data_dir))


def monthly_active_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.monthly_active_businesses(read_invoices(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.cohort_retention(read_invoices(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.hourly_profile(read_invoices(spark, data_dir))


def daily_invoice_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.daily_invoice_volume(read_invoices(spark, data_dir))


def rolling_30_day_issued(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rolling_30_day_issued(read_invoices(spark, data_dir))


def issuer_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.issuer_volume_anomalies(read_invoices(spark, data_dir))


def self_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.self_invoices(read_invoices(spark, data_dir))


def invoice_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup of the smallest id, the largest, 99 and the smallest again.

    The bounds come from one aggregate over the id column; the lookup itself
    is an ``IN`` filter pushed into the Parquet scan.
    """
    invoices = read_invoices(spark, data_dir)
    lo, hi = invoices.agg(F.min("invoice_id"), F.max("invoice_id")).first()
    ids = [i for i in (lo, hi, LOOKUP_EXTRA_ID, lo) if i is not None]
    return A.lookup_ids(invoices, ids)


def counterparty_pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.counterparty_pair_totals(read_invoices(spark, data_dir))


def reciprocal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.reciprocal_pairs(read_invoices(spark, data_dir))


def top_counterparty_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.top_counterparty_share(read_invoices(spark, data_dir))


def duplicate_invoice_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.duplicate_invoice_suspects(read_invoices(spark, data_dir))


def three_party_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.three_party_cycles(read_invoices(spark, data_dir))


def issuer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.issuer_concentration(read_invoices(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.amount_histogram(read_invoices(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.amount_outliers(read_invoices(spark, data_dir))


def benford_first_digit(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.benford_first_digit(read_invoices(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.approx_amount_quantiles(read_invoices(spark, data_dir))


def approx_distinct_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.approx_distinct_receivers(read_invoices(spark, data_dir))


def frequent_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.frequent_receivers(read_invoices(spark, data_dir))


def business_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.business_clusters(read_invoices(spark, data_dir))


def money_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.money_flow_rank(read_invoices(spark, data_dir))


# The same results stated in SQL ---------------------------------------------

CUSTOMER_ACTIVITY_SQL = """
WITH r AS (
  SELECT issuer_id AS b, 1 AS iss, amount_usd, issue_date FROM invoices
  UNION ALL SELECT receiver_id, 0, amount_usd, issue_date FROM invoices),
a AS (
  SELECT b, COUNT(CASE WHEN iss = 1 THEN 1 END) AS ni, SUM(CASE WHEN iss = 1 THEN amount_usd ELSE 0 END) AS ti,
         COUNT(CASE WHEN iss = 0 THEN 1 END) AS nr, SUM(CASE WHEN iss = 0 THEN amount_usd ELSE 0 END) AS tr,
         MIN(issue_date) AS f, MAX(issue_date) AS l
  FROM r WHERE b IS NOT NULL GROUP BY b)
SELECT c.customer_id, COALESCE(ni, 0) AS invoices_issued, COALESCE(ti, 0) AS total_issued,
       COALESCE(nr, 0) AS invoices_received, COALESCE(tr, 0) AS total_received,
       f AS first_activity, l AS last_activity
FROM customers c LEFT JOIN a ON c.customer_id = a.b
"""

DORMANT_SQL = """
WITH p AS (
  SELECT DISTINCT invoice_id, b, issue_date FROM (
    SELECT invoice_id, issuer_id AS b, issue_date FROM invoices
    UNION ALL SELECT invoice_id, receiver_id, issue_date FROM invoices) WHERE b IS NOT NULL)
SELECT b AS business_id, MAX(CASE WHEN issue_date < TIMESTAMP '2024-06-01' THEN issue_date END) AS last_activity,
       COUNT(CASE WHEN issue_date < TIMESTAMP '2024-06-01' THEN 1 END) AS invoices_before
FROM p GROUP BY b
HAVING COUNT(CASE WHEN issue_date < TIMESTAMP '2024-06-01' THEN 1 END) > 0
   AND COUNT(CASE WHEN issue_date >= TIMESTAMP '2024-06-01' AND issue_date < TIMESTAMP '2024-12-01' THEN 1 END) = 0
"""

NEW_COUNTERPARTY_SQL = """
SELECT issuer_id, receiver_id, invoice_id, issue_date, amount_usd FROM (
  SELECT *, row_number() OVER (PARTITION BY issuer_id, receiver_id ORDER BY issue_date, invoice_id) AS rn
  FROM invoices WHERE issuer_id IS NOT NULL AND receiver_id IS NOT NULL) WHERE rn = 1
"""

MONTHLY_ACTIVE_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', issue_date) AS DATE) AS m, issuer_id, receiver_id FROM invoices)
SELECT m AS issue_date_yearmonth, COUNT(DISTINCT issuer_id) AS issuers, COUNT(DISTINCT receiver_id) AS receivers,
       (SELECT COUNT(DISTINCT b) FROM (SELECT issuer_id AS b FROM m m2 WHERE m2.m = m.m
                                       UNION ALL SELECT receiver_id FROM m m3 WHERE m3.m = m.m)) AS businesses
FROM m GROUP BY m
"""

COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT issuer_id, CAST(date_trunc('month', issue_date) AS DATE) AS m
           FROM invoices WHERE issuer_id IS NOT NULL),
f AS (SELECT issuer_id, MIN(m) AS c FROM a GROUP BY 1),
s AS (SELECT c, COUNT(*) AS n FROM f GROUP BY 1)
SELECT f.c AS cohort_month,
       CAST(date_diff('month', f.c, a.m) AS INTEGER) AS months_since, COUNT(*) AS active_issuers, s.n AS cohort_size
FROM a JOIN f USING (issuer_id) JOIN s ON s.c = f.c GROUP BY 1, 2, s.n
"""

HOURLY_PROFILE_SQL = """
SELECT CAST(isodow(issue_date) AS INTEGER) AS day_of_week, CAST(hour(issue_date) AS INTEGER) AS hour,
       COUNT(*) AS invoices, SUM(amount_usd) AS total_amount
FROM invoices GROUP BY 1, 2
"""

DAILY_VOLUME_SQL = """
SELECT CAST(issue_date AS DATE) AS day, COUNT(*) AS invoices, SUM(amount_usd) AS total_amount,
       COUNT(DISTINCT issuer_id) AS issuers
FROM invoices GROUP BY 1
"""

ROLLING_30_DAY_SQL = """
WITH d AS (SELECT issuer_id, CAST(issue_date AS DATE) AS day, COUNT(*) AS n, SUM(amount_usd) AS s
           FROM invoices WHERE issuer_id IS NOT NULL GROUP BY 1, 2)
SELECT a.issuer_id, a.day, SUM(b.n) AS invoices_30d, SUM(b.s) AS total_30d
FROM d a JOIN d b ON a.issuer_id = b.issuer_id AND b.day BETWEEN a.day - 29 AND a.day
GROUP BY 1, 2
"""

SELF_INVOICES_SQL = """
SELECT invoice_id, issuer_id AS business_id, issue_date, amount_usd FROM invoices WHERE issuer_id = receiver_id
"""

INVOICE_LOOKUP_SQL = """
SELECT * FROM invoices WHERE invoice_id IN (
  (SELECT MIN(invoice_id) FROM invoices), (SELECT MAX(invoice_id) FROM invoices), 99)
"""

PAIR_TOTALS_SQL = """
SELECT issuer_id, receiver_id, COUNT(*) AS invoices, SUM(amount_usd) AS total_amount,
       MIN(issue_date) AS first_issue_date, MAX(issue_date) AS last_issue_date
FROM invoices WHERE issuer_id IS NOT NULL AND receiver_id IS NOT NULL GROUP BY 1, 2
"""

RECIPROCAL_PAIRS_SQL = """
WITH p AS (SELECT issuer_id, receiver_id, COUNT(*) AS n, SUM(amount_usd) AS s FROM invoices
           WHERE issuer_id IS NOT NULL AND receiver_id IS NOT NULL AND issuer_id <> receiver_id GROUP BY 1, 2)
SELECT a.issuer_id AS business_a, a.receiver_id AS business_b, a.n AS a_to_b_invoices, a.s AS a_to_b_total,
       b.n AS b_to_a_invoices, b.s AS b_to_a_total
FROM p a JOIN p b ON a.issuer_id = b.receiver_id AND a.receiver_id = b.issuer_id
WHERE a.issuer_id < a.receiver_id
"""

TOP_COUNTERPARTY_SQL = """
WITH p AS (SELECT issuer_id, receiver_id, SUM(amount_usd) AS t FROM invoices
           WHERE issuer_id IS NOT NULL AND receiver_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY issuer_id ORDER BY t DESC, receiver_id) AS rn,
             SUM(t) OVER (PARTITION BY issuer_id) AS it, COUNT(*) OVER (PARTITION BY issuer_id) AS k FROM p)
SELECT issuer_id, receiver_id AS top_receiver_id, t AS top_total, it AS issuer_total,
       CASE WHEN it > 0 THEN CAST(t AS DOUBLE) / CAST(it AS DOUBLE) END AS share, k AS receivers
FROM r WHERE rn = 1
"""

DUPLICATE_SUSPECTS_SQL = """
SELECT a.invoice_id AS invoice_id_a, b.invoice_id AS invoice_id_b, a.issuer_id, a.receiver_id, a.amount_usd,
       abs(epoch_us(a.issue_date) - epoch_us(b.issue_date)) AS gap_us
FROM invoices a JOIN invoices b
  ON a.issuer_id = b.issuer_id AND a.receiver_id = b.receiver_id AND a.amount_usd = b.amount_usd
 AND a.invoice_id < b.invoice_id
WHERE abs(epoch_us(a.issue_date) - epoch_us(b.issue_date)) <= 86400000000
"""

THREE_PARTY_CYCLES_SQL = """
WITH e AS (SELECT issuer_id AS s, receiver_id AS d, SUM(amount_usd) AS t FROM invoices
           WHERE issuer_id IS NOT NULL AND receiver_id IS NOT NULL AND issuer_id <> receiver_id GROUP BY 1, 2)
SELECT e1.s AS business_a, e1.d AS business_b, e2.d AS business_c, e1.t + e2.t + e3.t AS cycle_total
FROM e e1 JOIN e e2 ON e2.s = e1.d JOIN e e3 ON e3.s = e2.d AND e3.d = e1.s
WHERE e1.s < e1.d AND e1.s < e2.d AND e2.d <> e1.d
"""

ISSUER_CONCENTRATION_SQL = """
WITH t AS (SELECT CAST(date_trunc('month', issue_date) AS DATE) AS m, issuer_id, SUM(amount_usd) AS s
           FROM invoices WHERE issuer_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY m ORDER BY s DESC) AS rn, COUNT(*) OVER (PARTITION BY m) AS n FROM t)
SELECT m AS issue_date_yearmonth, MAX(n) AS issuers,
       SUM(CASE WHEN rn <= greatest(1, ceil(n / 100.0)) THEN s END) AS top_total, SUM(s) AS month_total,
       CASE WHEN SUM(s) > 0 THEN CAST(SUM(CASE WHEN rn <= greatest(1, ceil(n / 100.0)) THEN s END) AS DOUBLE)
                                 / CAST(SUM(s) AS DOUBLE) END AS top_share
FROM r GROUP BY m
"""

AMOUNT_HISTOGRAM_SQL = """
SELECT CAST(date_trunc('month', issue_date) AS DATE) AS issue_date_yearmonth,
       CAST(CASE WHEN abs(amount_usd) >= 1 THEN length(CAST(CAST(floor(abs(amount_usd)) AS BIGINT) AS VARCHAR)) - 1
                 WHEN abs(amount_usd) >= 0.1 THEN -1 ELSE -2 END AS INTEGER) AS magnitude,
       amount_usd < 0 AS is_credit, COUNT(*) AS invoices, SUM(amount_usd) AS total_amount
FROM invoices WHERE amount_usd <> 0 GROUP BY 1, 2, 3
"""

AMOUNT_OUTLIERS_SQL = """
WITH h AS (SELECT issuer_id, abs(amount_usd) AS a,
                  row_number() OVER (PARTITION BY issuer_id ORDER BY abs(amount_usd)) AS rn,
                  COUNT(*) OVER (PARTITION BY issuer_id) AS n
           FROM invoices WHERE issuer_id IS NOT NULL),
m AS (SELECT issuer_id, a AS med, n FROM h WHERE n >= 20 AND rn = CAST(ceil(n / 2.0) AS BIGINT))
SELECT i.invoice_id, i.issuer_id, i.amount_usd, CAST(m.med AS DECIMAL(12,2)) AS issuer_median, m.n AS issuer_invoices
FROM invoices i JOIN m USING (issuer_id) WHERE abs(i.amount_usd) > 10 * m.med
"""

BENFORD_SQL = """
WITH x AS (SELECT issuer_id, CAST(regexp_extract(CAST(abs(amount_usd) AS VARCHAR), '[1-9]') AS INTEGER) AS d
           FROM invoices WHERE issuer_id IS NOT NULL AND amount_usd <> 0),
n AS (SELECT issuer_id, COUNT(*) AS n FROM x GROUP BY 1 HAVING COUNT(*) >= 100),
g AS (SELECT n.issuer_id, n.n, d.digit FROM n, (SELECT CAST(range AS INTEGER) AS digit FROM range(1, 10)) d)
SELECT g.issuer_id, g.digit, COUNT(x.d) AS invoices, COUNT(x.d) / g.n AS share, log10(1 + 1 / g.digit) AS expected
FROM g LEFT JOIN x ON x.issuer_id = g.issuer_id AND x.d = g.digit GROUP BY g.issuer_id, g.digit, g.n
"""

FREQUENT_RECEIVERS_SQL = """
WITH c AS (SELECT CAST(date_trunc('month', issue_date) AS DATE) AS m, receiver_id, COUNT(*) AS c
           FROM invoices GROUP BY 1, 2),
n AS (SELECT m, SUM(c) AS n FROM c GROUP BY 1)
SELECT c.m AS issue_date_yearmonth, receiver_id, c AS invoices_estimate
FROM c JOIN n USING (m) WHERE receiver_id IS NOT NULL AND c >= 0.01 * n
"""

ISSUER_VOLUME_ANOMALIES_SQL = """
WITH d AS (SELECT issuer_id, CAST(issue_date AS DATE) AS day, COUNT(*) AS n FROM invoices
           WHERE issuer_id IS NOT NULL GROUP BY 1, 2),
f AS (SELECT issuer_id, MIN(day) AS first_day FROM d GROUP BY 1),
t AS (
  SELECT a.issuer_id, a.day, a.n,
         COALESCE(SUM(CAST(b.n AS DOUBLE)), 0) / 28 AS mean,
         COALESCE(SUM(CAST(b.n AS DOUBLE) * b.n), 0) / 28 AS m2
  FROM d a LEFT JOIN d b ON a.issuer_id = b.issuer_id AND b.day BETWEEN a.day - 28 AND a.day - 1
  GROUP BY 1, 2, 3)
SELECT t.issuer_id, t.day, t.n AS invoices, t.mean AS trailing_mean, sqrt(greatest(t.m2 - t.mean * t.mean, 0))
       AS trailing_stddev
FROM t JOIN f USING (issuer_id)
WHERE f.first_day <= t.day - 28 AND t.n > t.mean + 3 * sqrt(greatest(t.m2 - t.mean * t.mean, 0))
"""
