"""Physical plans: filters reach the Parquet scan, one scan per ledger,
partition pruning on the export."""

import datetime as dt

from pyspark.sql import functions as F

from tallyline.functions.changes import typed_changes
from tallyline.operators import activity as A
from tallyline.operators import ledger as L
from tallyline.sources import ledger_store as store
from tallyline.sources.tables import read_changes, read_invoices


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_is_pushed(spark, small_dir):
    p = plan(L.filter_month(read_invoices(spark, small_dir), dt.date(2024, 6, 15)))
    assert "PushedFilters: [IsNotNull(issue_date), GreaterThanOrEqual(issue_date" in p
    assert "LessThan(issue_date" in p


def test_ledger_scans_once_and_shuffles_once(spark, small_dir):
    p = plan(L.monthly_ledger(read_invoices(spark, small_dir)))
    assert p.count("FileScan parquet") == 1
    assert p.count("Exchange hashpartitioning") == 1
    assert "SortMergeJoin" not in p and "BroadcastHashJoin" not in p


def test_lookup_pushes_in_filter(spark, small_dir):
    p = plan(A.lookup_ids(read_invoices(spark, small_dir), [5, 99, 5]))
    assert "PushedFilters: [In(invoice_id" in p


def test_ledger_read_prunes_months(spark, small_dir, tmp_path):
    root = str(tmp_path / "export")
    store.write_ledger(L.monthly_ledger(read_invoices(spark, small_dir)), root)
    df = store.read_ledger(spark, root, [dt.date(2024, 3, 1)], 3)
    p = plan(df)
    partition_filters = p.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "issue_date_yearmonth" in partition_filters and "2024-03-01" in partition_filters
    assert "PushedFilters: [IsNotNull(business_id), EqualTo(business_id,3)]" in p


def test_projection_prunes_columns(spark, small_dir):
    p = plan(L.monthly_ledger(read_invoices(spark, small_dir)))
    assert "ReadSchema: struct<issue_date:timestamp_ntz,issuer_id:bigint,receiver_id:bigint,amount_usd:decimal(12,2)>" in p


def test_top_k_limits_before_the_shuffle(spark, small_dir):
    p = plan(L.top_issuers_per_month(read_invoices(spark, small_dir)))
    limits = [line for line in p.splitlines() if "WindowGroupLimit" in line]
    assert any(line.rstrip().endswith("Partial") for line in limits)
    assert any(line.rstrip().endswith("Final") for line in limits)


def test_change_records_are_parsed_once(spark, small_dir):
    """A filter on the kind must not repeat the parse in front of it."""
    typed = typed_changes(read_changes(spark, small_dir))
    parses = plan(typed).count("from_json")
    assert plan(typed.where(F.col("kind").isin("create", "delete"))).count("from_json") == parses <= 2
