"""Batch jobs over the landed change records of the invoice table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.changes import encode_changes
from tallyline.operators import changes as C
from tallyline.sources.tables import read_changes, read_invoices

REPLICA_AS_OF = dt.datetime(2024, 12, 15)


def typed_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record labelled with its kind and typed as an invoice row."""
    return C.typed_log(read_changes(spark, data_dir))


def replica_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invoice replica as of 2024-12-15 00:00 UTC arrival time."""
    return C.replica(read_invoices(spark, data_dir), read_changes(spark, data_dir), REPLICA_AS_OF)


def invoice_replica_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replica after the whole change log, computed in one batch."""
    return C.replica(read_invoices(spark, data_dir), read_changes(spark, data_dir))


def invoice_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.version_history(read_invoices(spark, data_dir), C.typed_log(read_changes(spark, data_dir)))


def change_envelope_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed change rows encoded back into keyed JSON messages."""
    return encode_changes(C.typed_log(read_changes(spark, data_dir)))


def backdated_creates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices created in the topic with an issue month before their arrival month."""
    return C.backdated_creates(read_changes(spark, data_dir))


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.redelivered_messages(read_changes(spark, data_dir))


def change_kind_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.change_kind_daily_counts(read_changes(spark, data_dir))


def change_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.change_arrival_lag(read_changes(spark, data_dir))


def months_needing_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.months_needing_backfill(read_invoices(spark, data_dir), read_changes(spark, data_dir))


def ledger_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.ledger_corrections(read_invoices(spark, data_dir), read_changes(spark, data_dir))


# The same results stated in SQL ---------------------------------------------

# The typed change log in SQL: one row per (topic, partition, offset), kind and typed columns.
TYPED_LOG_CTE = r"""
  rec AS (
    SELECT partition, "offset", timestamp, value
    FROM (SELECT *, row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY timestamp) AS k
          FROM invoice_changes) WHERE k = 1),
  txt AS (
    SELECT partition, "offset", timestamp AS arrival_ts, value IS NULL AS is_null,
           CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value) END AS s
    FROM rec),
  f AS (
    SELECT *,
      s IS NOT NULL AND json_type(s) = 'OBJECT' AS is_obj,
      json_type(s, '$.payload') = 'OBJECT' AS has_payload,
      json_extract_string(s, '$.payload.op') AS op,
      CASE WHEN json_type(s, '$.payload.after.invoice_id') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract_string(s, '$.payload.after.invoice_id') AS BIGINT) END AS a_id,
      CASE WHEN json_type(s, '$.payload.after.issue_date') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract_string(s, '$.payload.after.issue_date') AS BIGINT) END AS a_date,
      json_type(s, '$.payload.after.issuer_id') AS t_iss,
      CASE WHEN json_type(s, '$.payload.after.issuer_id') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract_string(s, '$.payload.after.issuer_id') AS BIGINT) END AS a_iss,
      json_type(s, '$.payload.after.receiver_id') AS t_rec,
      CASE WHEN json_type(s, '$.payload.after.receiver_id') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract_string(s, '$.payload.after.receiver_id') AS BIGINT) END AS a_rec,
      CASE WHEN regexp_full_match(json_extract_string(s, '$.payload.after.amount_usd'),
                                  '-?[0-9]{1,10}(\.[0-9]{1,2})?')
           THEN TRY_CAST(json_extract_string(s, '$.payload.after.amount_usd') AS DECIMAL(12,2)) END AS a_amt,
      CASE WHEN json_type(s, '$.payload.before.invoice_id') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract_string(s, '$.payload.before.invoice_id') AS BIGINT) END AS b_id,
      CASE WHEN json_type(s, '$.payload.source.lsn') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract_string(s, '$.payload.source.lsn') AS BIGINT) END AS lsn
    FROM txt),
  k AS (
    SELECT *,
      CASE WHEN is_null THEN 'tombstone'
           WHEN NOT coalesce(is_obj, false) OR NOT coalesce(has_payload, false) THEN 'malformed'
           WHEN op IN ('c', 'u', 'r') AND a_id IS NOT NULL AND a_date IS NOT NULL AND a_amt IS NOT NULL
                AND (t_iss IS NULL OR t_iss = 'NULL' OR a_iss IS NOT NULL)
                AND (t_rec IS NULL OR t_rec = 'NULL' OR a_rec IS NOT NULL)
             THEN CASE op WHEN 'c' THEN 'create' WHEN 'u' THEN 'update' ELSE 'snapshot' END
           WHEN op = 'd' AND b_id IS NOT NULL THEN 'delete'
           ELSE 'malformed' END AS kind
    FROM f),
  typed AS (
    SELECT partition, "offset", kind,
      CASE WHEN kind IN ('create', 'update', 'snapshot') THEN a_id WHEN kind = 'delete' THEN b_id END AS invoice_id,
      CASE WHEN kind IN ('create', 'update', 'snapshot') THEN make_timestamp(a_date) END AS issue_date,
      CASE WHEN kind IN ('create', 'update', 'snapshot') THEN a_iss END AS issuer_id,
      CASE WHEN kind IN ('create', 'update', 'snapshot') THEN a_rec END AS receiver_id,
      CASE WHEN kind IN ('create', 'update', 'snapshot') THEN a_amt END AS amount_usd,
      lsn, arrival_ts
    FROM k)"""

TYPED_CHANGE_LOG_SQL = f"WITH {TYPED_LOG_CTE} SELECT * FROM typed"

LATEST_CTE = """
  ev AS (SELECT * FROM typed WHERE kind IN ('create', 'update', 'snapshot', 'delete') {cond}),
  latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY partition DESC, "offset" DESC) AS rn
                   FROM ev) WHERE rn = 1),
  replica AS (
    SELECT invoice_id, issue_date, issuer_id, receiver_id, amount_usd FROM invoices
    WHERE invoice_id NOT IN (SELECT invoice_id FROM latest)
    UNION ALL
    SELECT invoice_id, issue_date, issuer_id, receiver_id, amount_usd FROM latest WHERE kind <> 'delete')"""

REPLICA_SQL = f"WITH {TYPED_LOG_CTE}, {LATEST_CTE.format(cond='')} SELECT * FROM replica"

REPLICA_AS_OF_DEC_15_SQL = (
    f"WITH {TYPED_LOG_CTE}, "
    f"{LATEST_CTE.format(cond=chr(10) + '    AND arrival_ts < TIMESTAMPTZ ' + repr('2024-12-15 00:00:00+00'))} "
    "SELECT * FROM replica")

REDELIVERED_SQL = """
WITH rec AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY timestamp) AS k
                 FROM invoice_changes) WHERE k = 1 AND value IS NOT NULL)
SELECT partition, MIN("offset") AS first_offset, MAX("offset") AS last_offset,
       COUNT(DISTINCT "offset") AS copies, decode(key) AS key_text
FROM rec GROUP BY partition, key, value HAVING COUNT(DISTINCT "offset") >= 2
"""

BACKDATED_CREATES_SQL = f"""
WITH {TYPED_LOG_CTE},
first_create AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY partition, "offset") AS rn
                 FROM typed WHERE kind = 'create') WHERE rn = 1)
SELECT invoice_id, issue_date, arrival_ts,
       CAST(date_diff('month', CAST(date_trunc('month', issue_date) AS DATE),
                      CAST(date_trunc('month', timezone('UTC', arrival_ts)) AS DATE)) AS INTEGER) AS months_back
FROM first_create
WHERE date_diff('month', CAST(date_trunc('month', issue_date) AS DATE),
                CAST(date_trunc('month', timezone('UTC', arrival_ts)) AS DATE)) > 0
"""

CHANGE_KIND_DAILY_SQL = f"""
WITH {TYPED_LOG_CTE}
SELECT CAST(timezone('UTC', arrival_ts) AS DATE) AS day, kind, COUNT(*) AS records FROM typed GROUP BY 1, 2
"""

CHANGE_ARRIVAL_LAG_SQL = """
WITH rec AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, partition, "offset" ORDER BY timestamp) AS k
                 FROM invoice_changes) WHERE k = 1 AND value IS NOT NULL),
s AS (SELECT timestamp, decode(value) AS v FROM rec),
t AS (
  SELECT timestamp,
         CAST(floor(epoch_us(timestamp) / 1000) AS BIGINT)
           - TRY_CAST(json_extract_string(v, '$.payload.source.ts_ms') AS BIGINT) AS lag_ms
  FROM s WHERE json_valid(v) AND json_type(v) = 'OBJECT'
    AND json_type(v, '$.payload.source.ts_ms') IN ('BIGINT', 'UBIGINT'))
SELECT date_trunc('hour', timestamp) AS hour_start, COUNT(*) AS records, MAX(lag_ms) AS max_lag_ms,
       AVG(CAST(lag_ms AS DOUBLE)) AS avg_lag_ms
FROM t GROUP BY 1
"""

MONTHS_NEEDING_BACKFILL_SQL = f"""
WITH {TYPED_LOG_CTE}, {LATEST_CTE.format(cond='')},
touched AS (
  SELECT coalesce(o.invoice_id, n.invoice_id) AS invoice_id, o.issue_date AS od, n.issue_date AS nd
  FROM invoices o FULL JOIN replica n ON o.invoice_id = n.invoice_id
  WHERE o.invoice_id IS NULL OR n.invoice_id IS NULL
     OR o.issue_date IS DISTINCT FROM n.issue_date OR o.issuer_id IS DISTINCT FROM n.issuer_id
     OR o.receiver_id IS DISTINCT FROM n.receiver_id OR o.amount_usd IS DISTINCT FROM n.amount_usd),
m AS (
  SELECT invoice_id, CAST(date_trunc('month', od) AS DATE) AS mth FROM touched WHERE od IS NOT NULL
  UNION SELECT invoice_id, CAST(date_trunc('month', nd) AS DATE) FROM touched WHERE nd IS NOT NULL)
SELECT mth AS issue_date_yearmonth, COUNT(DISTINCT invoice_id) AS invoices_touched FROM m GROUP BY 1
"""

LEDGER_CORRECTIONS_SQL = f"""
WITH {TYPED_LOG_CTE}, {LATEST_CTE.format(cond='')},
o AS (
  SELECT business_id, m, SUM(i) AS iss, SUM(r) AS rec FROM (
    SELECT issuer_id AS business_id, CAST(date_trunc('month', issue_date) AS DATE) AS m, amount_usd AS i, 0 AS r
    FROM invoices
    UNION ALL SELECT receiver_id, CAST(date_trunc('month', issue_date) AS DATE), 0, amount_usd FROM invoices)
  WHERE business_id IS NOT NULL GROUP BY 1, 2),
n AS (
  SELECT business_id, m, SUM(i) AS iss, SUM(r) AS rec FROM (
    SELECT issuer_id AS business_id, CAST(date_trunc('month', issue_date) AS DATE) AS m, amount_usd AS i, 0 AS r
    FROM replica
    UNION ALL SELECT receiver_id, CAST(date_trunc('month', issue_date) AS DATE), 0, amount_usd FROM replica)
  WHERE business_id IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(o.business_id, n.business_id) AS business_id, coalesce(o.m, n.m) AS issue_date_yearmonth,
       coalesce(o.iss, 0) AS old_issued, coalesce(o.rec, 0) AS old_received,
       coalesce(n.iss, 0) AS new_issued, coalesce(n.rec, 0) AS new_received
FROM o FULL JOIN n ON o.business_id = n.business_id AND o.m = n.m
WHERE coalesce(o.iss, 0) <> coalesce(n.iss, 0) OR coalesce(o.rec, 0) <> coalesce(n.rec, 0)
"""
