"""Approximate and sketch-backed queries against their stated error bounds."""

import collections
import math

from pyspark.sql import functions as F

from tallyline.plans import analytics as A
from tests.oracle import duck


def test_quantile_ranks_within_one_percent(spark, mid_dir):
    got = {r.issue_date_yearmonth: r for r in A.approx_amount_quantiles(spark, mid_dir).collect()}
    amounts = collections.defaultdict(list)
    for r in duck(mid_dir, "SELECT CAST(date_trunc('month', issue_date) AS DATE) AS m, "
                           "CAST(amount_usd AS DOUBLE) AS a FROM invoices"):
        amounts[r["m"]].append(r["a"])
    assert set(got) == set(amounts)
    for month, values in amounts.items():
        n = len(values)
        row = got[month]
        assert row.invoices == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            below = sum(1 for x in values if x <= v)
            above = sum(1 for x in values if x >= v)
            assert below >= (q - 0.01) * n and above >= (1 - q - 0.01) * n, (month, q)


def test_distinct_receivers_within_bound(spark, mid_dir):
    got = {r.issuer_id: r.distinct_receivers_estimate for r in A.approx_distinct_receivers(spark, mid_dir).collect()}
    exact = {r["issuer_id"]: r["n"] for r in duck(
        mid_dir, "SELECT issuer_id, COUNT(DISTINCT receiver_id) AS n FROM invoices "
                 "WHERE issuer_id IS NOT NULL AND receiver_id IS NOT NULL GROUP BY 1")}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 1)


def test_frequent_receivers_bounds(spark, mid_dir):
    got = {(r.issue_date_yearmonth, r.receiver_id): r.invoices_estimate
           for r in A.frequent_receivers(spark, mid_dir).collect()}
    counts = duck(mid_dir, "SELECT CAST(date_trunc('month', issue_date) AS DATE) AS m, receiver_id, COUNT(*) AS c "
                           "FROM invoices GROUP BY 1, 2")
    n = collections.Counter()
    for r in counts:
        n[r["m"]] += r["c"]
    for r in counts:
        if r["receiver_id"] is None:
            continue
        key = (r["m"], r["receiver_id"])
        if r["c"] >= 0.01 * n[r["m"]]:
            assert key in got
        if r["c"] < 0.009 * n[r["m"]]:
            assert key not in got
        if key in got:
            assert abs(got[key] - r["c"]) <= 0.001 * n[r["m"]]


def test_benford_expected_sums_to_one(spark, small_dir):
    rows = A.benford_first_digit(spark, small_dir).where(F.col("digit") > 0).collect()
    per = collections.defaultdict(float)
    for r in rows:
        per[r.issuer_id] += r.expected
    assert all(math.isclose(v, 1.0) for v in per.values())
