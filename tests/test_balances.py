"""Running balances and mixed feeds on small rows made up here."""

import datetime as dt
import random
from decimal import Decimal

from tallyline.operators import balances as B
from tallyline.operators.quality import conform_feeds
from tallyline.sources.tables import CORRESPONDENCE, INVOICE_PAYMENTS, INVOICES

D = Decimal


def at(month, day, hour=0):
    return dt.datetime(2024, month, day, hour)


def tables(spark, invoices, payments):
    return (spark.createDataFrame([(i, t, a, b, D(x)) for i, t, a, b, x in invoices], INVOICES),
            spark.createDataFrame([(p, i, t, D(x)) for p, i, t, x in payments], INVOICE_PAYMENTS))


def test_running_totals_against_a_loop(spark):
    rng = random.Random(5)
    rows = [(rng.choice("aab"), at(1, rng.randint(1, 4), rng.randint(0, 2)), k, D(rng.randint(-5, 5))) for k in range(300)]
    rng.shuffle(rows)
    want, sums, counts = set(), {}, {}
    for key, time, k, x in sorted(rows):
        sums[key], counts[key] = sums.get(key, 0) + x, counts.get(key, 0) + 1
        want.add((key, k, counts[key], sums[key]))
    frame = spark.createDataFrame(rows, "key string, at timestamp_ntz, id int, x decimal(12,2)")
    got = B.running_totals(frame, ["key"], "at", ["id"], "x").collect()
    assert {(r.key, r.id, r.line, r.total) for r in got} == want and len(got) == len(rows)


def test_settlement(spark):
    invoices, payments = tables(
        spark,
        [(1, at(3, 1, 23), 7, 8, 100), (2, at(3, 1), 7, 8, 50), (3, at(3, 1), 7, 8, 10), (4, at(3, 10), 7, 8, 5),
         (5, at(3, 1), 7, 8, -5), (6, at(3, 1), 7, None, 5), (7, at(3, 1), None, 9, 5)],
        [(1, 1, at(3, 2), 60), (2, 1, at(3, 3), -20), (3, 1, at(3, 4, 1), 60), (4, 1, at(3, 4, 2), -60),  # Reaches 100 for an hour.
         (5, 2, at(3, 5), 50), (6, 2, at(3, 5), -50),  # Never reaches 50, as both count at once.
         (7, 4, at(3, 9), 5), (8, None, at(3, 1), 500), (9, 99, at(3, 1), 500)])
    assert {(r.invoice_id, r.settled_on.day) for r in B.settlement_dates(invoices, payments).collect() if r.invoice_id in (1, 2, 3, 4)} == {(1, 4), (4, 9)}
    got = {r.business_id: tuple(r)[1:] for r in B.payer_settlement_days(invoices, payments).collect()}
    assert got == {8: (4, 2, 1.0, -1), 9: (1, 0, None, None)}


def test_statement_lines(spark):
    invoices, payments = tables(
        spark,
        [(1, at(6, 30, 23), 7, 8, 100), (2, at(7, 1), 7, 8, 50), (3, at(8, 1), 7, 8, 1), (4, at(10, 1), 7, 8, 9),
         (5, at(6, 1), 7, 9, 20), (6, at(6, 1), 7, 10, 20), (7, at(7, 1), None, 8, 20), (8, at(11, 1), 7, 7, 30)],
        [(1, 1, at(8, 1), 100), (2, 6, at(6, 2), 20), (3, 8, at(9, 30), 30), (4, None, at(8, 1), 3), (5, 2, at(10, 1), 50)])
    got = {}
    for r in B.account_statements(invoices, payments, "2024-07-01", "2024-10-01").orderBy("line_no").collect():
        got.setdefault((r.issuer_id, r.receiver_id), []).append((r.line_no, r.entry, r.document_id, r.amount, r.balance))
        assert (r.entry_time is None) == (r.line_no == 0)
    assert got == {
        (7, 8): [(0, "opening", None, None, 100), (1, "invoice", 2, 50, 150), (2, "invoice", 3, 1, 151), (3, "payment", 1, -100, 51)],
        (7, 9): [(0, "opening", None, None, 20)],
        (7, 7): [(0, "opening", None, None, 0), (1, "payment", 3, -30, -30)]}


def test_claimed_amounts(spark):
    invoices, payments = tables(spark, [(1, at(1, 1), 7, 8, 100), (2, at(1, 1), 7, 8, 50)],
                                [(1, 1, at(2, 1), 30), (2, 1, at(2, 2), 30), (3, 1, at(2, 3), 30), (4, None, at(2, 1), 1)])
    bodies = [(1, at(2, 2), "INV-1 INV-2: we owe USD 40.00, not USD 50.00"), (2, at(1, 31), "INV-1 usd 1.00 USD  2.00 USD 3.0 xUSD 007.255"),
              (3, at(2, 2), "INV-1 USD 12345678901.00, or USD 1.00"), (4, at(2, 2), "INV-1 and nothing else"), (5, at(2, 2), "INV-3 USD 1.00")]
    messages = spark.createDataFrame([(k, None, t, "mail", None, body) for k, t, body in bodies], CORRESPONDENCE)
    got = {tuple(r) for r in B.claimed_amounts(messages, invoices, payments).collect()}
    assert got == {(1, 1, 40, 100, 60), (1, 2, 40, 50, 0), (2, 1, D("7.25"), 100, 0)}


def test_absent_column_is_not_null(spark):
    times = "batch_id long, line_no int, submitted_at timestamp_ntz"
    dated = spark.createDataFrame([(1, 1, at(1, 1), None, 2.005), (1, 1, at(1, 1), at(1, 2), float("nan"))], f"{times}, issue_date timestamp_ntz, amount_usd double")
    undated = spark.createDataFrame([(2, 1, at(1, 1), 5, "x")] * 2, f"{times}, issuer_id int, remark string")
    got = sorted((r.batch_id, str(r.issue_date), r.issuer_id, r.amount_usd) for r in conform_feeds([dated, undated], at(5, 5)).collect())
    assert got == [(1, "2024-01-02 00:00:00", None, None), (1, "None", None, D("2.01")),
                   (2, "2024-05-05 00:00:00", 5, None), (2, "2024-05-05 00:00:00", 5, None)]


def test_empty_tables(spark):
    invoices, payments = tables(spark, [], [])
    messages = spark.createDataFrame([], CORRESPONDENCE)
    assert B.payer_settlement_days(invoices, payments).isEmpty()
    assert B.account_statements(invoices, payments, "2024-07-01", "2024-10-01").isEmpty()
    assert B.claimed_amounts(messages, invoices, payments).isEmpty()
