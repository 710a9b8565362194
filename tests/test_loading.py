"""Loading steps: rounding, id assignment, quarantine and append."""

import decimal
import math

import pytest
from pyspark.sql import functions as F

from tallyline.operators.quality import assign_ids, round_to_cents
from tallyline.plans import loading as Q
from tallyline.sources.tables import read_customers, read_invoices, read_uploads


def py_round(x):
    if x is None or math.isnan(x) or math.isinf(x):
        return None
    d = decimal.Decimal(repr(x)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return d if abs(d) < decimal.Decimal("10000000000") else None


def test_conform_rounds_half_away_from_zero(spark, mid_dir):
    rows = Q.conform_uploads(spark, mid_dir).collect()
    raw = read_uploads(spark, mid_dir).collect()
    assert len(rows) == len(raw)
    assert sorted(map(str, (py_round(r.amount_usd) for r in raw))) == sorted(map(str, (r.amount_usd for r in rows)))


@pytest.mark.parametrize("value,want", [(0.125, "0.13"), (-0.125, "-0.13"), (2.675, "2.68"), (1e11, None),
                                        (float("nan"), None), (float("inf"), None), (None, None)])
def test_round_to_cents_cases(spark, value, want):
    got = spark.createDataFrame([(value,)], "a double").select(round_to_cents(F.col("a")).alias("r")).first().r
    assert (None if got is None else str(got)) == want


def test_ids_do_not_depend_on_partitioning(spark, mid_dir):
    lines = read_uploads(spark, mid_dir).select("batch_id", "line_no").distinct()
    one = {tuple(r) for r in assign_ids(lines.coalesce(1), ["batch_id", "line_no"], 100, partitions=1).collect()}
    many = {tuple(r) for r in assign_ids(lines.repartition(7), ["batch_id", "line_no"], 100, partitions=5).collect()}
    assert one == many
    ids = sorted(r[2] for r in one)
    assert ids == list(range(101, 101 + len(ids)))


def test_load_writes_quarantine_and_appends(spark, mid_dir, tmp_path):
    inv_root, q_root = str(tmp_path / "invoices"), str(tmp_path / "quarantine")
    accepted = Q.load_uploads(read_uploads(spark, mid_dir), read_invoices(spark, mid_dir),
                              read_customers(spark, mid_dir), inv_root, q_root)
    n = accepted.count()
    assert spark.read.parquet(inv_root).count() == n > 0
    rejected = spark.read.parquet(q_root)
    assert rejected.count() > 0
    assert set(r.rule for r in rejected.select("rule").distinct().collect()) <= {
        "missing_issue_date", "missing_amount", "invalid_amount", "amount_out_of_range", "unknown_issuer",
        "unknown_receiver"}
    assert accepted.join(rejected, ["batch_id", "line_no"]).count() == 0


def test_failed_write_raises(spark, mid_dir, tmp_path):
    blocker = tmp_path / "not_a_folder"
    blocker.write_text("x")
    with pytest.raises(Exception):
        Q.load_uploads(read_uploads(spark, mid_dir), read_invoices(spark, mid_dir), read_customers(spark, mid_dir),
                       str(blocker / "invoices"), str(tmp_path / "quarantine"))


def test_round_to_cents_matches_decimal_rounding(spark):
    """Random doubles, including halves, huge and tiny values, against Python's Decimal."""
    import random
    rng = random.Random(3)
    values = [rng.uniform(-1e11, 1e11) for _ in range(300)] + [rng.uniform(-5, 5) for _ in range(300)]
    values += [round(rng.uniform(-1000, 1000), 2) + 0.005 for _ in range(300)]
    values += [9999999999.994, 9999999999.995, -9999999999.995, 5e-324, -0.005, 0.015, 1.005, 2.675]
    df = spark.createDataFrame([(v,) for v in values], "a double")
    got = [r.r for r in df.select(round_to_cents(F.col("a")).alias("r")).collect()]
    assert [None if g is None else str(g) for g in got] == [None if (w := py_round(v)) is None else str(w)
                                                            for v in values]


def test_loaded_ids_are_unique_and_gapless(spark, large_dir):
    """With all columns kept and enough rows for the ranges to be sampled."""
    ids = sorted(r.invoice_id for r in Q.invoice_load(spark, large_dir).collect())
    first = read_invoices(spark, large_dir).agg(F.max("invoice_id")).first()[0] + 1
    assert ids == list(range(first, first + len(ids)))
