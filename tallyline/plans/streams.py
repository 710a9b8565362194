"""Streaming jobs run over the landed change records.

Each function starts its Structured Streaming job on the ``invoice_changes``
table of a folder (read as a file stream; Kafka in production), lets it
consume everything available (``availableNow``) with a checkpoint under a
new work folder, and returns the sink table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.operators.risk import issuer_history
from tallyline.plans.changes import LATEST_CTE, TYPED_LOG_CTE
from tallyline.plans.risk import TRAINING_CUTOFF, save_fraud_model
from tallyline.session import work_dir
from tallyline.sources.tables import INVOICE_PAYMENTS, read_changes, read_customers, read_invoices, read_reviews, stream_path
from tallyline.streaming import jobs as S
from tallyline.streaming.payments import payment_status_stream, read_payment_status

AVAILABLE_NOW = {"availableNow": True}

DECODED = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("invoice_id", T.LongType()),
    T.StructField("issue_date_unixts", T.LongType()),
    T.StructField("issue_date_converted", T.StringType()),
    T.StructField("issuer_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("amount_usd", T.StringType()),
])
HOURLY = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("new_invoices", T.LongType()),
    T.StructField("records", T.LongType()),
])

# Delete markers older than this many days at this time (UTC) leave the compacted replica.
COMPACTED_AS_OF = dt.datetime(2025, 1, 1)
MARKER_RETENTION = dt.timedelta(days=7)


def change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed change table of ``data_dir`` as a file stream."""
    return S.read_change_stream(spark, fmt="parquet", path=stream_path(data_dir, "invoice_changes"))


def change_stream_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "decode-stream")
    S.run_to_end(S.decode_stream(change_records(spark, data_dir), f"{root}/decoded", f"{root}/checkpoint",
                                 AVAILABLE_NOW))
    return spark.read.schema(DECODED).parquet(f"{root}/decoded")


def invoice_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "replica-stream")
    S.run_to_end(S.replica_stream(change_records(spark, data_dir), read_invoices(spark, data_dir),
                                  f"{root}/replica", f"{root}/checkpoint", trigger=AVAILABLE_NOW))
    return S.read_replica(spark, f"{root}/replica")


def replica_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the replica from the stream, fold its changes and drop expired delete markers; all rows that are left."""
    root = work_dir(spark, "replica-compaction")
    S.run_to_end(S.replica_stream(change_records(spark, data_dir), read_invoices(spark, data_dir),
                                  f"{root}/replica", f"{root}/checkpoint", trigger=AVAILABLE_NOW))
    S.compact_replica(spark, f"{root}/replica", COMPACTED_AS_OF, MARKER_RETENTION)
    return S.replica_table(f"{root}/replica").read(spark).select(
        "invoice_id", F.col("deleted_at").isNotNull().alias("is_deleted"), "deleted_at",
        "issue_date", "issuer_id", "receiver_id", "amount_usd")


def live_ledger_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live ledger from the stream, fold its deltas into a new base, and read only that."""
    root = work_dir(spark, "ledger-compaction")
    S.run_to_end(S.live_ledger_stream(change_records(spark, data_dir), read_invoices(spark, data_dir),
                                      f"{root}/tables", f"{root}/checkpoint", trigger=AVAILABLE_NOW))
    S.compact_live_ledger(spark, f"{root}/tables")
    return S.read_ledger_base(spark, f"{root}/tables")


def live_payment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment status of every invoice after all payments of the landed table have arrived."""
    root = work_dir(spark, "payment-status")
    payments = spark.readStream.schema(INVOICE_PAYMENTS).parquet(stream_path(data_dir, "invoice_payments"))
    S.run_to_end(payment_status_stream(payments, read_invoices(spark, data_dir), root, f"{root}/checkpoint", trigger=AVAILABLE_NOW))
    return read_payment_status(spark, root)


def live_monthly_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "live-ledger")
    S.run_to_end(S.live_ledger_stream(change_records(spark, data_dir), read_invoices(spark, data_dir),
                                      f"{root}/tables", f"{root}/checkpoint", trigger=AVAILABLE_NOW))
    return S.read_live_ledger(spark, f"{root}/tables")


def hourly_new_invoice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly new-invoice counts; once the topic is drained, a heartbeat a day
    past the last record closes the remaining windows."""
    root = work_dir(spark, "hourly-stream")
    beats = f"{root}/heartbeats"
    spark.createDataFrame([], S.HEARTBEAT).write.parquet(beats)

    def run() -> None:
        hb = spark.readStream.schema(S.HEARTBEAT).parquet(beats)
        S.run_to_end(S.hourly_new_invoices_stream(change_records(spark, data_dir), f"{root}/hourly",
                                                  f"{root}/checkpoint", hb, AVAILABLE_NOW))

    run()
    last = read_changes(spark, data_dir).agg(F.max("timestamp")).first()[0]
    if last is not None:
        # A heartbeat a day past the last record moves the watermark beyond
        # every window; the no-data batch that follows emits them.
        beat = spark.range(1).select((F.lit(last) + F.expr("INTERVAL 1 DAY")).cast("timestamp").alias("timestamp"))
        beat.write.mode("append").parquet(beats)
        run()
    return spark.read.schema(HOURLY).parquet(f"{root}/hourly")


def streaming_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "kpi-stream")
    S.run_to_end(S.kpi_stream(change_records(spark, data_dir), f"{root}/kpis", f"{root}/checkpoint", AVAILABLE_NOW))
    return S.read_kpis(spark, f"{root}/kpis")


def change_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "notice-stream")
    S.run_to_end(S.notices_stream(change_records(spark, data_dir), f"{root}/notices", f"{root}/checkpoint",
                                  AVAILABLE_NOW))
    return S.read_notices(spark, f"{root}/notices")


def risk_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of created invoices against the issuer history of the invoice
    table, which is materialised once so micro-batches join a small table."""
    root = work_dir(spark, "risk-stream")
    issuer_history(read_invoices(spark, data_dir)).write.parquet(f"{root}/history")
    history = spark.read.parquet(f"{root}/history")
    S.run_to_end(S.risk_scoring_stream(change_records(spark, data_dir), history, f"{root}/scores",
                                       f"{root}/checkpoint", AVAILABLE_NOW))
    return S.read_scores(spark, f"{root}/scores")


def model_scoring_stream(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fraud probabilities of created invoices by the model saved at
    ``model_path``; without one, a model is fitted on past reviews and saved first."""
    root = work_dir(spark, "model-stream")
    invoices, customers = read_invoices(spark, data_dir), read_customers(spark, data_dir)
    if model_path is None:
        model_path = f"{root}/model"
        save_fraud_model(invoices, customers, read_reviews(spark, data_dir), TRAINING_CUTOFF, model_path)
    S.run_to_end(S.model_scoring_stream(change_records(spark, data_dir), invoices, customers,
                                        PipelineModel.load(model_path), f"{root}/scores", f"{root}/checkpoint", AVAILABLE_NOW))
    return S.read_scores(spark, f"{root}/scores", S.MODEL_SCORES)


# The same results stated in SQL ---------------------------------------------

DECODE_SQL = r"""
WITH rec AS (
  SELECT partition, "offset", value
  FROM (SELECT *, row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY timestamp) AS k
        FROM invoice_changes) WHERE k = 1),
t AS (SELECT partition, "offset",
             CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value) END AS s FROM rec),
x AS (
  SELECT partition, "offset",
    CASE WHEN json_type(s, '$.payload.after.invoice_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(s, '$.payload.after.invoice_id') AS BIGINT) END AS invoice_id,
    CASE WHEN json_type(s, '$.payload.after.issue_date') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(s, '$.payload.after.issue_date') AS BIGINT) END AS issue_date_unixts,
    CASE WHEN json_type(s, '$.payload.after.issuer_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(s, '$.payload.after.issuer_id') AS BIGINT) END AS issuer_id,
    CASE WHEN json_type(s, '$.payload.after.receiver_id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(s, '$.payload.after.receiver_id') AS BIGINT) END AS receiver_id,
    CASE WHEN json_type(s, '$.payload.after.amount_usd') NOT IN ('NULL', 'OBJECT', 'ARRAY')
         THEN json_extract_string(s, '$.payload.after.amount_usd') END AS amount_usd
  FROM t)
SELECT partition, "offset", invoice_id, issue_date_unixts,
       strftime(make_timestamp(issue_date_unixts), '%Y-%m-%d %H:%M:%S') AS issue_date_converted,
       issuer_id, receiver_id, amount_usd
FROM x
"""

HOURLY_NEW_INVOICES_SQL = f"""
WITH {TYPED_LOG_CTE}
SELECT date_trunc('hour', arrival_ts) AS window_start, date_trunc('hour', arrival_ts) + INTERVAL 1 HOUR AS window_end,
       COUNT(DISTINCT invoice_id) AS new_invoices, COUNT(*) AS records
FROM typed WHERE kind = 'create' GROUP BY 1, 2
"""

_FIRST_CREATES_CTE = """
  cr AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY partition, "offset") AS rn
                   FROM typed WHERE kind = 'create') WHERE rn = 1)"""

STREAMING_KPIS_SQL = f"""
WITH {TYPED_LOG_CTE}, {_FIRST_CREATES_CTE},
r AS (SELECT issuer_id AS b, 1 AS iss, amount_usd, issue_date FROM cr
      UNION ALL SELECT receiver_id, 0, amount_usd, issue_date FROM cr)
SELECT b AS business_id, CAST(date_trunc('month', issue_date) AS DATE) AS issue_date_yearmonth,
       COUNT(CASE WHEN iss = 1 THEN 1 END) AS invoices_issued, SUM(CASE WHEN iss = 1 THEN amount_usd ELSE 0 END) AS total_issued,
       COUNT(CASE WHEN iss = 0 THEN 1 END) AS invoices_received, SUM(CASE WHEN iss = 0 THEN amount_usd ELSE 0 END) AS total_received
FROM r WHERE b IS NOT NULL GROUP BY 1, 2
"""

CHANGE_NOTICES_SQL = f"""
WITH {TYPED_LOG_CTE},
ch AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id, lsn ORDER BY partition, "offset") AS rn
                 FROM typed WHERE kind IN ('create', 'update')) WHERE rn = 1)
SELECT invoice_id, lsn, 'issuer' AS role, issuer_id AS business_id, kind AS status, issue_date, amount_usd,
       arrival_ts AS notice_ts FROM ch WHERE issuer_id IS NOT NULL
UNION ALL
SELECT invoice_id, lsn, 'receiver', receiver_id, kind, issue_date, amount_usd, arrival_ts FROM ch
WHERE receiver_id IS NOT NULL
"""

RISK_SCORING_STREAM_SQL = f"""
WITH {TYPED_LOG_CTE}, {_FIRST_CREATES_CTE},
h AS (SELECT issuer_id, COUNT(*) AS n, SUM(amount_usd) AS t FROM invoices WHERE issuer_id IS NOT NULL GROUP BY 1)
SELECT cr.invoice_id, cr.issuer_id, cr.amount_usd, COALESCE(h.n, 0) AS history_count, COALESCE(h.t, 0) AS history_total,
       CASE WHEN cr.issuer_id IS NULL OR COALESCE(h.n, 0) = 0 THEN 'no_history'
            WHEN cr.amount_usd * h.n > 2 * h.t THEN 'large' ELSE 'ok' END AS risk
FROM cr LEFT JOIN h ON h.issuer_id = cr.issuer_id
"""

LIVE_LEDGER_SQL = f"""
WITH {TYPED_LOG_CTE}, {LATEST_CTE.format(cond='')},
roles AS (
  SELECT issuer_id AS business_id, 'issuer' AS role, CAST(date_trunc('month', issue_date) AS DATE) AS m, amount_usd
  FROM replica
  UNION ALL SELECT receiver_id, 'receiver', CAST(date_trunc('month', issue_date) AS DATE), amount_usd FROM replica)
SELECT business_id, m AS issue_date_yearmonth,
       SUM(CASE WHEN role = 'issuer' THEN amount_usd ELSE 0 END) AS total_amount_issued,
       SUM(CASE WHEN role = 'receiver' THEN amount_usd ELSE 0 END) AS total_amount_received
FROM roles GROUP BY business_id, CASE WHEN business_id IS NULL THEN role END, m
"""

REPLICA_COMPACTION_SQL = f"""
WITH {TYPED_LOG_CTE},
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY partition DESC, "offset" DESC) AS rn
                          FROM typed WHERE kind IN ('create', 'update', 'snapshot', 'delete')) WHERE rn = 1)
SELECT invoice_id, kind = 'delete' AS is_deleted, CASE WHEN kind = 'delete' THEN arrival_ts END AS deleted_at,
       issue_date, issuer_id, receiver_id, amount_usd
FROM latest WHERE kind <> 'delete' OR arrival_ts >= TIMESTAMPTZ '{COMPACTED_AS_OF - MARKER_RETENTION}+00'
UNION ALL
SELECT invoice_id, FALSE, NULL, issue_date, issuer_id, receiver_id, amount_usd
FROM invoices WHERE invoice_id NOT IN (SELECT invoice_id FROM latest)
"""

PAYMENT_STATUS_SQL = """
WITH paid AS (SELECT invoice_id, COUNT(DISTINCT payment_id) AS n, SUM(amount_usd) AS total, MAX(paid_at) AS last_paid_at
              FROM invoice_payments GROUP BY invoice_id)
SELECT invoice_id, COALESCE(n, 0) AS payments, COALESCE(total, 0) AS paid_amount, last_paid_at,
       CASE WHEN COALESCE(total, 0) >= amount_usd THEN 'settled' WHEN total > 0 THEN 'partly_paid' ELSE 'open' END AS status
FROM invoices LEFT JOIN paid USING (invoice_id)
"""
