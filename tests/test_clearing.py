"""Clearing of payments and debts, on the given tables and on small rows made up here."""

import random
from collections import Counter
from decimal import Decimal

from tallyline.operators import clearing
from tallyline.plans import payments as P
from tallyline.sources.tables import read_invoices, read_payments
from tests.test_balances import at, tables

D = Decimal


def check_plan(debts, plan):
    """Every business pays or receives exactly its position, in fewer payments than there are businesses."""
    position = Counter()
    for issuer, receiver, amount in debts:
        if None not in (issuer, receiver):
            position[issuer] += amount
            position[receiver] -= amount
    paid, got = Counter(), Counter()
    for payer, payee, amount in plan:
        assert amount > 0
        paid[payer] += amount
        got[payee] += amount
    assert paid == {k: -x for k, x in position.items() if x < 0} and got == {k: x for k, x in position.items() if x > 0}
    assert len({p[:2] for p in plan}) == len(plan) and (not plan or len(plan) < len(paid) + len(got))


def test_netting_in_one_and_many_cells(spark, monkeypatch):
    rng = random.Random(2)
    debts = [(rng.choice([None, *range(40)]), rng.randint(0, 60), D(rng.randint(1, 10 ** rng.randint(1, 9))) / 100) for _ in range(300)]
    frame = spark.createDataFrame(debts, "issuer_id long, receiver_id long, open decimal(22,2)")
    for per_cell in (10_000, 3):
        monkeypatch.setattr(clearing, "BUSINESSES_PER_CELL", per_cell)
        check_plan(debts, [tuple(r) for r in clearing.netting_plan(frame).collect()])
    circle = spark.createDataFrame([(1, 2, D(5)), (2, 3, D(5)), (3, 1, D(5)), (4, 4, D(9))], frame.schema)
    assert clearing.netting_plan(circle).isEmpty() and clearing.netting_plan(frame.limit(0)).isEmpty()


def test_netting_of_open_invoices(spark, small_dir):
    opened = P.open_invoices(read_invoices(spark, small_dir), read_payments(spark, small_dir), P.AGING_DATE)
    debts = [tuple(r) for r in opened.select("issuer_id", "receiver_id", "open").collect()]
    assert debts
    check_plan(debts, [tuple(r) for r in P.netting_plan(spark, small_dir).collect()])


def test_overpayments(spark):
    invoices, payments = tables(
        spark, [(1, at(1, 1), 7, 8, 100), (2, at(1, 1), 7, 8, -5), (3, at(1, 1), 7, 8, 50)],
        [(1, 1, at(2, 1), 90), (2, 1, at(2, 2), 30), (3, 1, at(2, 3), -40), (4, 1, at(2, 4), 15), (5, 1, at(2, 4), 10),
         (6, 2, at(2, 1), -10), (7, 2, at(2, 2), 3), (8, 3, at(2, 1), 50), (9, None, at(2, 1), 5), (10, 99, at(2, 1), -5)])
    got = {r.payment_id: (r.problem, r.excess_amount) for r in clearing.payment_exceptions(payments, invoices).collect()}
    assert got == {2: ("overpayment", 20), 5: ("overpayment", 5), 9: ("no_invoice_id", None), 10: ("unknown_invoice", None)}


def test_matching(spark):
    invoices, payments = tables(
        spark, [(1, at(1, 5), 7, 8, 10), (2, at(1, 9), 7, 8, 10), (3, at(1, 1), 7, 8, 20), (4, at(1, 1), 7, 8, 30), (5, at(1, 1), 7, 8, 40)],
        [(1, None, at(1, 4), 10), (2, 99, at(1, 5), 10), (3, None, at(2, 1), 20), (4, None, at(2, 2), 20), (5, None, at(2, 2), 30),
         (6, 5, at(2, 2), 1), (7, None, at(2, 2), 40), (8, None, at(2, 2), -30)])
    got = {r.payment_id: (r.candidates, r.matched_invoice_id) for r in clearing.match_payments(payments, invoices).collect()}
    assert got == {1: (0, None), 2: (1, 1), 3: (1, None), 4: (1, None), 5: (1, 4), 7: (0, None)}
