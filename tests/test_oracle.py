"""Every query with a SQL statement of its result, compared with DuckDB."""

import os

import pytest

from tallyline.plans import analytics as A
from tallyline.plans import changes as C
from tallyline.plans import enrichment as E
from tallyline.plans import ledger as L
from tallyline.plans import loading as Q
from tallyline.plans import payments as P
from tallyline.plans import risk as R
from tallyline.plans import streams as S
from tallyline.plans import views as V
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (L.monthly_ledger_all_months, L.MONTHLY_LEDGER_SQL),
    (L.monthly_ledger_export, L.MONTHLY_LEDGER_JUNE_2024_SQL),
    (L.ledger_backfill, L.LEDGER_BACKFILL_RANGE_SQL),
    (L.ledger_by_business_layout, L.LEDGER_BY_BUSINESS_BUCKET_SQL),
    (L.ledger_partition_read, L.LEDGER_SPRING_2024_BUSINESS_3_SQL),
    (L.business_totals_last_n_months, L.BUSINESS_TOTALS_JUNE_NOV_2024_SQL),
    (L.ledger_rollup, L.LEDGER_ROLLUP_SQL),
    (L.ledger_balance_check, L.LEDGER_BALANCE_SQL),
    (L.business_net_position_running, L.NET_POSITION_RUNNING_SQL),
    (L.month_over_month_change, L.MONTH_OVER_MONTH_SQL),
    (L.top_issuers_per_month, L.TOP_ISSUERS_SQL),
    (L.ledger_by_join, L.MONTHLY_LEDGER_SQL),
    (L.issued_totals, L.ISSUED_TOTALS_SQL),
    (L.received_totals, L.RECEIVED_TOTALS_SQL),
    (C.typed_change_log, C.TYPED_CHANGE_LOG_SQL),
    (C.replica_as_of, C.REPLICA_AS_OF_DEC_15_SQL),
    (C.invoice_replica_batch, C.REPLICA_SQL),
    (C.redelivered_messages, C.REDELIVERED_SQL),
    (C.backdated_creates, C.BACKDATED_CREATES_SQL),
    (C.change_kind_daily_counts, C.CHANGE_KIND_DAILY_SQL),
    (C.change_arrival_lag, C.CHANGE_ARRIVAL_LAG_SQL),
    (C.months_needing_backfill, C.MONTHS_NEEDING_BACKFILL_SQL),
    (C.ledger_corrections, C.LEDGER_CORRECTIONS_SQL),
    (S.change_stream_decode, S.DECODE_SQL),
    (S.invoice_replica, C.REPLICA_SQL),
    (S.live_monthly_ledger, S.LIVE_LEDGER_SQL),
    (S.hourly_new_invoice_counts, S.HOURLY_NEW_INVOICES_SQL),
    (S.streaming_kpis, S.STREAMING_KPIS_SQL),
    (S.change_notices, S.CHANGE_NOTICES_SQL),
    (S.risk_scoring_stream, S.RISK_SCORING_STREAM_SQL),
    (S.replica_compaction, S.REPLICA_COMPACTION_SQL),
    (S.live_ledger_compaction, S.LIVE_LEDGER_SQL),
    (S.live_payment_status, S.PAYMENT_STATUS_SQL),
    (A.customer_activity_summary, A.CUSTOMER_ACTIVITY_SQL),
    (A.dormant_businesses, A.DORMANT_SQL),
    (A.new_counterparty_invoices, A.NEW_COUNTERPARTY_SQL),
    (A.monthly_active_businesses, A.MONTHLY_ACTIVE_SQL),
    (A.cohort_retention, A.COHORT_RETENTION_SQL),
    (A.hourly_profile, A.HOURLY_PROFILE_SQL),
    (A.daily_invoice_volume, A.DAILY_VOLUME_SQL),
    (A.rolling_30_day_issued, A.ROLLING_30_DAY_SQL),
    (A.issuer_volume_anomalies, A.ISSUER_VOLUME_ANOMALIES_SQL),
    (A.self_invoices, A.SELF_INVOICES_SQL),
    (A.invoice_lookup, A.INVOICE_LOOKUP_SQL),
    (A.counterparty_pair_totals, A.PAIR_TOTALS_SQL),
    (A.reciprocal_pairs, A.RECIPROCAL_PAIRS_SQL),
    (A.top_counterparty_share, A.TOP_COUNTERPARTY_SQL),
    (A.duplicate_invoice_suspects, A.DUPLICATE_SUSPECTS_SQL),
    (A.three_party_cycles, A.THREE_PARTY_CYCLES_SQL),
    (A.issuer_concentration, A.ISSUER_CONCENTRATION_SQL),
    (A.amount_histogram, A.AMOUNT_HISTOGRAM_SQL),
    (A.amount_outliers, A.AMOUNT_OUTLIERS_SQL),
    (A.benford_first_digit, A.BENFORD_SQL),
    (A.frequent_receivers, A.FREQUENT_RECEIVERS_SQL),
    (E.invoice_party_enrichment, E.PARTY_ENRICHMENT_SQL),
    (E.latest_business_profile, E.LATEST_PROFILE_SQL),
    (E.invoice_profile_join, E.PROFILE_JOIN_SQL),
    (E.profile_risk_flags, E.PROFILE_RISK_FLAGS_SQL),
    (E.flagged_party_invoices, E.FLAGGED_PARTY_SQL),
    (E.industry_flows, E.INDUSTRY_FLOWS_SQL),
    (E.country_exposure, E.COUNTRY_EXPOSURE_SQL),
    (E.credit_limit_breach, E.CREDIT_LIMIT_BREACH_SQL),
    (E.invoice_mentions, E.INVOICE_MENTIONS_SQL),
    (E.invoice_mention_counts, E.MENTION_COUNTS_SQL),
    (Q.invoice_load, Q.INVOICE_LOAD_SQL),
    (Q.upload_quarantine, Q.UPLOAD_QUARANTINE_SQL),
    (Q.assign_invoice_ids, Q.ASSIGN_IDS_SQL),
    (Q.primary_key_audit, Q.PRIMARY_KEY_AUDIT_SQL),
    (Q.invoice_party_audit, Q.PARTY_AUDIT_SQL),
    (Q.invoice_extract, Q.INVOICE_EXTRACT_SQL),
    (P.receivables_aging, P.RECEIVABLES_AGING_SQL),
    (P.payer_settlement_days, P.SETTLEMENT_DAYS_SQL),
    (P.account_statements, P.ACCOUNT_STATEMENTS_SQL),
    (P.claimed_amount_check, P.CLAIMED_AMOUNTS_SQL),
    (P.payment_exceptions, P.PAYMENT_EXCEPTIONS_SQL),
    (P.payment_matching, P.PAYMENT_MATCHING_SQL),
    (V.business_monthly_scorecard, V.SCORECARD_SQL),
    (V.invoice_documents, V.INVOICE_DOCUMENTS_SQL),
    (R.risk_feature_table, R.RISK_FEATURES_SQL),
    (R.rule_risk_score_batch, R.RULE_RISK_SCORE_SQL),
    (R.review_label_resolution, R.REVIEW_RESOLUTION_SQL),
    (R.risk_rule_backtest, R.RISK_BACKTEST_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql_small(spark, small_dir, fn, sql):
    assert_same(fn(spark, small_dir), small_dir, sql)


ODD = [(f, s) for f, s in CASES if f.__module__.endswith(("ledger", "changes", "streams", "loading", "payments", "risk", "views"))]


@pytest.mark.parametrize("fn,sql", ODD, ids=[f.__name__ for f, _ in ODD])
def test_matches_sql_on_odd_rows(spark, fn, sql):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no table copy with odd rows next to the test data")
    assert_same(fn(spark, odd), odd, sql)
