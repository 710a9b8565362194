"""The monthly ledger on hand-made edge invoices (made up for the test):
month boundaries, NULL parties, self-invoices, negative and very large amounts."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tallyline.functions.dates import parse_run_date
from tallyline.operators import ledger as L
from tallyline.sources import ledger_store as store
from tallyline.sources.tables import INVOICES

T = dt.datetime
EDGE = [
    (1, T(2024, 1, 1), 1, 2, D("100.00")),
    (2, T(2024, 1, 15, 12), 1, 3, D("50.25")),
    (3, T(2024, 1, 31, 23, 59, 59, 999999), 2, 1, D("10.10")),
    (4, T(2024, 2, 1), 1, 2, D("999.90")),
    (5, T(2024, 1, 10, 8), None, 2, D("7.00")),
    (6, T(2024, 1, 11, 8), 4, None, D("3.00")),
    (7, T(2024, 1, 12, 8), 5, 5, D("20.00")),
    (8, T(2024, 1, 13, 8), 1, 2, D("-0.25")),
    (9, T(2023, 12, 31, 23, 59, 59), 3, 1, D("9999999999.99")),
    (10, T(2023, 12, 1), 3, 1, D("9999999999.99")),
]
M = dt.date
EXPECTED = {
    (1, M(2023, 12, 1), D("0.00"), D("19999999999.98")),
    (3, M(2023, 12, 1), D("19999999999.98"), D("0.00")),
    (1, M(2024, 1, 1), D("150.00"), D("10.10")),
    (2, M(2024, 1, 1), D("10.10"), D("106.75")),
    (3, M(2024, 1, 1), D("0.00"), D("50.25")),
    (4, M(2024, 1, 1), D("3.00"), D("0.00")),
    (5, M(2024, 1, 1), D("20.00"), D("20.00")),
    (None, M(2024, 1, 1), D("7.00"), D("0.00")),
    (None, M(2024, 1, 1), D("0.00"), D("3.00")),
    (1, M(2024, 2, 1), D("999.90"), D("0.00")),
    (2, M(2024, 2, 1), D("0.00"), D("999.90")),
}


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE, INVOICES)


def as_set(df):
    return {tuple(r) for r in df.select("business_id", "issue_date_yearmonth", "total_amount_issued",
                                        "total_amount_received").collect()}


def test_all_months(edge):
    rows = L.monthly_ledger(edge).collect()
    assert len(rows) == len(EXPECTED)
    assert as_set(L.monthly_ledger(edge)) == EXPECTED


def test_join_form_agrees(edge):
    assert sorted(map(repr, L.ledger_by_join(edge).collect())) == sorted(map(repr, L.monthly_ledger(edge).collect()))


def test_run_date_selects_whole_month(edge):
    jan = M(2024, 1, 1)
    got = as_set(L.monthly_ledger(edge, jan, jan))
    assert got == {r for r in EXPECTED if r[1] == jan}
    assert L.monthly_ledger(edge, M(2024, 3, 1), M(2024, 3, 1)).count() == 0


def test_sum_type_is_wide(edge):
    assert dict(L.monthly_ledger(edge).dtypes)["total_amount_issued"] == "decimal(22,2)"


def test_totals_law(edge):
    led = L.monthly_ledger(edge).agg(F.sum("total_amount_issued"), F.sum("total_amount_received")).first()
    total = edge.agg(F.sum("amount_usd")).first()[0]
    assert led[0] == total and led[1] == total


@pytest.mark.parametrize("bad", [None, "2024-1-5", "15/06/2024", "", "2024-13-01"])
def test_bad_run_date_rejected(bad):
    with pytest.raises(ValueError):
        parse_run_date(bad)


def test_month_overwrite_is_repeatable_and_clears(spark, edge, tmp_path):
    root = str(tmp_path / "ledger")
    led = L.monthly_ledger(edge)
    store.write_ledger(led, root)
    jan = M(2024, 1, 1)
    store.overwrite_month(led, root, jan)
    store.overwrite_month(led, root, jan)
    assert as_set(store.read_ledger(spark, root)) == EXPECTED
    empty = L.monthly_ledger(edge.where("invoice_id = 4"))
    store.overwrite_month(empty, root, jan)
    back = as_set(store.read_ledger(spark, root))
    assert back == {r for r in EXPECTED if r[1] != jan}


def test_refresh_months_keeps_others_and_clears_empty(spark, edge, tmp_path):
    root = str(tmp_path / "ledger")
    store.write_ledger(L.monthly_ledger(edge), root)
    only_feb = edge.where("invoice_id = 4")
    store.refresh_months(L.monthly_ledger(only_feb), root, M(2024, 1, 1), M(2024, 2, 1))
    back = as_set(store.read_ledger(spark, root))
    assert back == {r for r in EXPECTED if r[1] != M(2024, 1, 1)}


def test_business_layout_rewrite_replaces_all_buckets(spark, edge, tmp_path):
    root = str(tmp_path / "by_business")
    store.write_ledger_by_business(L.monthly_ledger(edge), root, 4)
    jan = M(2024, 1, 1)
    store.write_ledger_by_business(L.monthly_ledger(edge.where("invoice_id = 1")), root, 4, [jan])
    rows = store.read_ledger_by_business(spark, root).where(F.col("issue_date_yearmonth") == jan).collect()
    assert {(r.business_id, r.business_bucket) for r in rows} == {(1, 1), (2, 2)}


def test_last_n_months_counts(edge):
    got = {tuple(r) for r in L.last_n_months(edge, M(2024, 2, 20), 2).collect()}
    assert (1, 4, D("1149.90"), 1, D("10.10")) in got
    assert (5, 1, D("20.00"), 1, D("20.00")) in got
    with pytest.raises(ValueError):
        L.last_n_months(edge, M(2024, 2, 20), 0)


def test_project_role(edge):
    rows = {(r.business_id, r.amount_usd) for r in L.project_role(edge, "receiver").collect()}
    assert (None, D("3.00")) in rows and (5, D("20.00")) in rows
    with pytest.raises(ValueError):
        L.project_role(edge, "payer")


def test_read_back_keeps_column_order(spark, edge, tmp_path):
    root = str(tmp_path / "ledger")
    store.write_ledger(L.monthly_ledger(edge), root)
    assert store.read_ledger(spark, root).columns == L.monthly_ledger(edge).columns
