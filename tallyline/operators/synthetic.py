"""Seeded generation of customer and invoice tables of any size, for load tests.

Every value is drawn from ``xxhash64`` of (seed, field, row id), so the
tables are identical however many partitions generate them, and generation
is a single distributed ``spark.range`` scan with no driver-side data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words for made-up company names: a first part, a second part and a legal suffix.
NAME_FIRST = ["Acme", "Blue", "Cedar", "Delta", "Evergreen", "Falcon", "Granite", "Harbor", "Iron", "Juniper",
              "Keystone", "Lumen", "Maple", "Northwind", "Orion", "Pioneer", "Quarry", "Redwood", "Summit", "Tidal"]
NAME_SECOND = ["Analytics", "Builders", "Capital", "Dynamics", "Energy", "Foods", "Goods", "Holdings", "Industries",
               "Logistics", "Media", "Partners", "Supply", "Systems", "Textiles", "Ventures"]
NAME_SUFFIX = ["Inc", "LLC", "Ltd", "GmbH", "SA", "Co"]

WINDOW_DAYS = 730
MAX_CENTS = 1_000_000_000


def draw(seed: int, field: str, row: Column) -> Column:
    """A non-negative pseudo-random long from (seed, field, row)."""
    return F.abs(F.xxhash64(F.lit(seed), F.lit(field), row)) % F.lit(2 ** 62)


def _pick(words: list[str], r: Column) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), (r % len(words) + 1).cast("int"))


def generate_customers(spark: SparkSession, n_customers: int, seed: int) -> DataFrame:
    """Customers 1..n with made-up company names."""
    ids = spark.range(1, n_customers + 1).select(F.col("id").alias("customer_id"))
    cid = F.col("customer_id")
    name = F.concat_ws(" ", _pick(NAME_FIRST, draw(seed, "n1", cid)), _pick(NAME_SECOND, draw(seed, "n2", cid)),
                       _pick(NAME_SUFFIX, draw(seed, "n3", cid)))
    return ids.select("customer_id", name.alias("customer_name"))


def generate_invoices(spark: SparkSession, n_invoices: int, n_customers: int, seed: int,
                      end: dt.datetime) -> DataFrame:
    """Invoices 1..n: dates in the 730 days before ``end`` (whole seconds),
    issuer uniform on 1..N, receiver a different customer, amounts from 0.01
    to 10,000,000.00."""
    rows = spark.range(1, n_invoices + 1).select(F.col("id").alias("invoice_id"))
    iid = F.col("invoice_id")
    seconds = draw(seed, "date", iid) % F.lit(WINDOW_DAYS * 86_400)
    end_lit = F.lit(end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    issue = F.timestamp_add("SECOND", -seconds - F.lit(1), end_lit)
    issuer = draw(seed, "issuer", iid) % F.lit(n_customers) + 1
    offset = draw(seed, "receiver", iid) % F.lit(max(1, n_customers - 1)) + 1
    receiver = (issuer - 1 + offset) % F.lit(n_customers) + 1
    cents = draw(seed, "amount", iid) % F.lit(MAX_CENTS) + 1
    return rows.select("invoice_id", issue.alias("issue_date"), issuer.alias("issuer_id"),
                       receiver.alias("receiver_id"), (cents / 100).cast("decimal(12,2)").alias("amount_usd"))


def generate_tables(spark: SparkSession, n_customers: int, n_invoices: int, seed: int,
                    end: dt.datetime) -> tuple[DataFrame, DataFrame]:
    return (generate_customers(spark, n_customers, seed),
            generate_invoices(spark, n_invoices, n_customers, seed, end))
