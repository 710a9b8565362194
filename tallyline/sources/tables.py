"""Declared schemas and scans of the invoice tables.

Tables are read with a declared schema, never inferred, so a job fails fast on
a changed source and Catalyst can prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
])

INVOICES = T.StructType([
    T.StructField("invoice_id", T.LongType()),
    T.StructField("issue_date", T.TimestampNTZType()),
    T.StructField("issuer_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("amount_usd", T.DecimalType(12, 2)),
])

INVOICE_CHANGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

INVOICE_UPLOADS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("issue_date", T.TimestampNTZType()),
    T.StructField("issuer_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("amount_usd", T.DoubleType()),
])

BUSINESS_PROFILES = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("doc", T.StringType()),
])

CORRESPONDENCE = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("body", T.StringType()),
])

RISK_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("invoice_id", T.LongType()),
    T.StructField("reviewed_at", T.TimestampNTZType()),
    T.StructField("verdict", T.StringType()),
    T.StructField("reviewer", T.StringType()),
    T.StructField("notes", T.StringType()),
])

INVOICE_PAYMENTS = T.StructType([
    T.StructField("payment_id", T.LongType()),
    T.StructField("invoice_id", T.LongType()),
    T.StructField("paid_at", T.TimestampNTZType()),
    T.StructField("amount_usd", T.DecimalType(12, 2)),
])

LEDGER = T.StructType([
    T.StructField("business_id", T.LongType()),
    T.StructField("issue_date_yearmonth", T.DateType()),
    T.StructField("total_amount_issued", T.DecimalType(22, 2)),
    T.StructField("total_amount_received", T.DecimalType(22, 2)),
])

SCHEMAS = {
    "customers": CUSTOMERS,
    "invoices": INVOICES,
    "invoice_changes": INVOICE_CHANGES,
    "invoice_uploads": INVOICE_UPLOADS,
    "business_profiles": BUSINESS_PROFILES,
    "correspondence": CORRESPONDENCE,
    "risk_reviews": RISK_REVIEWS,
    "invoice_payments": INVOICE_PAYMENTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` for a file stream, whether the table is one file or a folder of part
    files: a file stream takes a single file only from a pattern, here one that matches the table alone."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoices")


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customers")


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_changes")


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_uploads")


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "business_profiles")


def read_correspondence(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "correspondence")


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "risk_reviews")


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_payments")
