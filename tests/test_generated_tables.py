"""Generated tables are reproducible and keep the table rules."""

import datetime as dt

from pyspark.sql import functions as F

from tallyline.operators.synthetic import generate_tables

END = dt.datetime(2025, 1, 1)


def test_same_rows_for_any_partitioning(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    c1, i1 = generate_tables(spark, 50, 2000, 7, END)
    a = sorted(map(tuple, i1.repartition(5).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    c2, i2 = generate_tables(spark, 50, 2000, 7, END)
    b = sorted(map(tuple, i2.coalesce(1).collect()))
    assert a == b
    assert sorted(map(tuple, c1.collect())) == sorted(map(tuple, c2.collect()))


def test_ten_customers_for_each_given_one(spark, small_dir):
    from tallyline.plans.loading import synthetic_customers
    from tallyline.sources.tables import read_customers
    ids = sorted(r.customer_id for r in synthetic_customers(spark, small_dir).collect())
    assert ids == list(range(1, 10 * read_customers(spark, small_dir).count() + 1))


def test_rules(spark):
    customers, invoices = generate_tables(spark, 50, 5000, 11, END)
    s = invoices.agg(
        F.count(F.when(F.col("issuer_id") == F.col("receiver_id"), 1)).alias("self"),
        F.min("issuer_id"), F.max("issuer_id"), F.min("receiver_id"), F.max("receiver_id"),
        F.min("amount_usd"), F.max("amount_usd"), F.min("issue_date"), F.max("issue_date"),
        F.count_distinct("invoice_id")).first()
    assert s[0] == 0
    assert 1 <= s[1] and s[2] <= 50 and 1 <= s[3] and s[4] <= 50
    assert s[5] >= 0.01 and s[6] <= 10_000_000
    assert s[7] >= END - dt.timedelta(days=730) and s[8] < END
    assert s[9] == 5000
    assert customers.count() == 50


def test_issuer_concentration_on_many_issuers(spark, tmp_path):
    """Months with thousands of issuers take the sketch-filtered path."""
    from tallyline.operators.pairs import issuer_concentration
    from tallyline.plans.analytics import ISSUER_CONCENTRATION_SQL
    from tallyline.sources.tables import read_invoices
    from tests.oracle import assert_same

    _, invoices = generate_tables(spark, 20000, 120000, 5, END)
    invoices.write.parquet(str(tmp_path / "invoices.parquet"))
    inv = read_invoices(spark, str(tmp_path))
    busiest = inv.groupBy(F.trunc("issue_date", "month")).agg(F.count_distinct("issuer_id").alias("n")) \
        .agg(F.max("n")).first()[0]
    assert busiest > 1000
    assert_same(issuer_concentration(inv), str(tmp_path), ISSUER_CONCENTRATION_SQL)
