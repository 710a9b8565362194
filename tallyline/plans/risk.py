"""Risk jobs: the issuer-history rule, review labels and the learned model."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import features
from tallyline.operators import model as M
from tallyline.operators import risk as R
from tallyline.plans.enrichment import PROFILE_VERSIONS_CTE
from tallyline.session import materialise, work_dir
from tallyline.sources.tables import read_customers, read_invoices, read_payments, read_profiles, read_reviews

TRAINING_CUTOFF = dt.datetime(2024, 7, 1)


def rule_risk_score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rule_risk_score_batch(read_invoices(spark, data_dir))


def review_label_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.review_label_resolution(read_reviews(spark, data_dir))


def risk_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.risk_rule_backtest(read_invoices(spark, data_dir), read_reviews(spark, data_dir))


def risk_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.risk_features(read_invoices(spark, data_dir), read_payments(spark, data_dir),
                                  read_reviews(spark, data_dir), read_profiles(spark, data_dir))


def train_and_score(invoices: DataFrame, customers: DataFrame, reviews: DataFrame, cutoff: dt.datetime,
                    model_path: str) -> DataFrame:
    """Fit on labels reviewed before ``cutoff``, save the model, load it back
    and score the invoices whose latest review is on or after ``cutoff``."""
    labels = R.labelled_invoices(reviews)
    train, held_out = R.split_at(labels, cutoff)
    features = materialise(M.invoice_features(invoices, customers, targets=labels))
    M.fit_fraud_model(features.join(train, "invoice_id")).write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    return M.score(model, features.join(held_out.select("invoice_id"), "invoice_id"))


def save_fraud_model(invoices: DataFrame, customers: DataFrame, reviews: DataFrame, cutoff: dt.datetime,
                     model_path: str) -> None:
    """Fit the model on labels reviewed before ``cutoff`` and save it."""
    train, _ = R.split_at(R.labelled_invoices(reviews), cutoff)
    features = M.invoice_features(invoices, customers, targets=train)
    M.fit_fraud_model(materialise(features.join(train, "invoice_id"))).write().save(model_path)


def train_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_and_score(read_invoices(spark, data_dir), read_customers(spark, data_dir),
                           read_reviews(spark, data_dir), TRAINING_CUTOFF, work_dir(spark, "fraud-model"))


# The same results stated in SQL ---------------------------------------------

_EARLIER_CTE = """
  h AS (
    SELECT invoice_id, issuer_id, amount_usd,
      CASE WHEN issuer_id IS NULL THEN 0 ELSE COUNT(*) OVER w END AS history_count,
      CASE WHEN issuer_id IS NULL THEN 0 ELSE COALESCE(SUM(amount_usd) OVER w, 0) END AS history_total
    FROM invoices
    WINDOW w AS (PARTITION BY issuer_id ORDER BY issue_date
                 RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)),
  scored AS (
    SELECT *, CASE WHEN issuer_id IS NULL OR history_count = 0 THEN 'no_history'
                   WHEN amount_usd * history_count > 2 * history_total THEN 'large' ELSE 'ok' END AS risk
    FROM h)"""

RULE_RISK_SCORE_SQL = f"""
WITH {_EARLIER_CTE}
SELECT invoice_id, issuer_id, history_count, history_total, risk FROM scored
"""

_LATEST_REVIEW_CTE = """
  lr AS (
    SELECT invoice_id, verdict, reviewed_at, n AS reviews FROM (
      SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY reviewed_at DESC, review_id DESC) AS rn,
             COUNT(*) OVER (PARTITION BY invoice_id) AS n
      FROM risk_reviews) WHERE rn = 1)"""

REVIEW_RESOLUTION_SQL = f"WITH {_LATEST_REVIEW_CTE} SELECT * FROM lr"

RISK_BACKTEST_SQL = f"""
WITH {_EARLIER_CTE}, {_LATEST_REVIEW_CTE}
SELECT risk, COUNT(*) AS invoices, COUNT(CASE WHEN verdict = 'fraud' THEN 1 END) AS fraud,
       COUNT(CASE WHEN verdict = 'legitimate' THEN 1 END) AS legitimate,
       COUNT(CASE WHEN verdict = 'fraud' THEN 1 END) / COUNT(*) AS fraud_rate
FROM scored JOIN lr USING (invoice_id) WHERE verdict IN ('fraud', 'legitimate') GROUP BY risk
"""

RISK_FEATURES_SQL = f"""
WITH {PROFILE_VERSIONS_CTE},
frauds AS (SELECT issuer_id, issue_date, reviewed_at FROM risk_reviews JOIN invoices USING (invoice_id) WHERE verdict = 'fraud'),
paid AS (SELECT receiver_id, issue_date, paid_at, p.amount_usd FROM invoice_payments p JOIN invoices USING (invoice_id))
SELECT invoice_id,
  (SELECT COUNT(*) FROM invoices p WHERE p.issuer_id = i.issuer_id AND p.issue_date < i.issue_date) AS issuer_invoices,
  (SELECT COUNT(*) FROM invoices p WHERE p.issuer_id = i.issuer_id AND p.receiver_id = i.receiver_id AND p.issue_date < i.issue_date) AS pair_invoices,
  (SELECT COUNT(*) FROM frauds f WHERE f.issuer_id = i.issuer_id AND f.issue_date < i.issue_date AND f.reviewed_at < i.issue_date) AS issuer_fraud_reviews,
  COALESCE((SELECT SUM(amount_usd) FROM invoices p WHERE p.receiver_id = i.receiver_id AND p.issue_date < i.issue_date), 0)
  - COALESCE((SELECT SUM(amount_usd) FROM paid p WHERE p.receiver_id = i.receiver_id AND p.issue_date < i.issue_date AND p.paid_at < i.issue_date), 0)
    AS receiver_balance,
  (SELECT arg_max(struct_pack(usd := credit_limit_usd), (p.received_at, p.record_id)) FROM prof p
   WHERE p.customer_id = i.receiver_id AND p.received_at < i.issue_date).usd AS receiver_credit_limit_usd
FROM invoices i
"""
