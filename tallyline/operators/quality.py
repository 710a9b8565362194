"""Checks and conforming steps for loading invoice data.

The database behind the invoice table enforces types, NOT NULL, key and
foreign-key rules; Spark does not. These operators turn each rule into a
distributed check that reports offending rows instead of failing a load.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.text import WHITE, nfc, normalize_name, strip_white
from tallyline.session import stored
from tallyline.sources.tables import INVOICE_UPLOADS


def rule_flags(checks: list[tuple[str, Column]]) -> Column:
    """The names of the rules whose condition holds, as an array."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def check_columns(df: DataFrame, keys: list[str], checks: list[tuple[str, Column]]) -> DataFrame:
    """One row per (key, rule) broken: ``checks`` pairs a rule name with the
    condition that marks a row as breaking it (NOT NULL, length, precision,
    reference rules...). Evaluated in a single projection."""
    return df.select(*keys, F.explode(rule_flags(checks)).alias("rule"))


UPLOAD_RULES = ["missing_issue_date", "missing_amount", "invalid_amount", "amount_out_of_range",
                "unknown_issuer", "unknown_receiver"]


def round_to_cents(amount: Column) -> Column:
    """A double amount rounded half away from zero to decimal(12,2);
    NULL for NULL, NaN, infinity or a value that does not fit."""
    bad = F.isnan(amount) | (F.abs(amount) == F.lit(float("inf")))
    return F.when(amount.isNotNull() & ~bad, amount.try_cast("decimal(12,2)"))


def conform_uploads(uploads: DataFrame) -> DataFrame:
    """Raw upload lines with the invoice table's types; every row kept."""
    return uploads.select("batch_id", "line_no", "submitted_at", "issue_date", "issuer_id", "receiver_id",
                          round_to_cents(F.col("amount_usd")).alias("amount_usd"))


def conform_feeds(feeds: list[DataFrame], load_time: dt.datetime) -> DataFrame:
    """Upload lines of feeds that don't all send the same columns, with the invoice table's types; every row kept.

    A feed without an ``issue_date`` column gets the load time, the default of the invoice table. Where the column
    exists, a NULL in it was sent as such and stays. Other absent columns are NULL, and unknown ones are left out.
    """
    defaults = {"issue_date": F.lit(load_time).cast("timestamp_ntz")}

    def complete(feed: DataFrame) -> DataFrame:
        return feed.select(*[(F.col(f.name) if f.name in feed.columns else defaults.get(f.name, F.lit(None))).cast(f.dataType).alias(f.name)
                             for f in INVOICE_UPLOADS.fields])

    return conform_uploads(reduce(DataFrame.unionByName, map(complete, feeds)))


def latest_lines(uploads: DataFrame) -> DataFrame:
    """One row per (batch_id, line_no): the copy with the latest ``submitted_at``."""
    latest = F.max_by(F.struct("submitted_at", "issue_date", "issuer_id", "receiver_id", "amount_usd"),
                      "submitted_at")
    return uploads.groupBy("batch_id", "line_no").agg(latest.alias("l")).select("batch_id", "line_no", "l.*")


def _known(customers: DataFrame, role: str) -> DataFrame:
    return customers.select(F.col("customer_id").alias(f"{role}_id"), F.lit(True).alias(f"{role}_known"))


def upload_rule_flags(uploads: DataFrame, customers: DataFrame) -> DataFrame:
    """Deduplicated lines with the list of rules each breaks (``rules``) and
    the rounded amount. Customers are reduced to distinct ids first."""
    lines = latest_lines(uploads)
    ids = customers.select("customer_id").distinct()
    j = lines.join(_known(ids, "issuer"), "issuer_id", "left").join(_known(ids, "receiver"), "receiver_id", "left")
    amt = F.col("amount_usd")
    invalid = F.isnan(amt) | (F.abs(amt) == F.lit(float("inf")))
    rounded = round_to_cents(amt)
    checks = [
        ("missing_issue_date", F.col("issue_date").isNull()),
        ("missing_amount", amt.isNull()),
        ("invalid_amount", amt.isNotNull() & invalid),
        ("amount_out_of_range", amt.isNotNull() & ~invalid & rounded.isNull()),
        ("unknown_issuer", F.col("issuer_id").isNotNull() & F.col("issuer_known").isNull()),
        ("unknown_receiver", F.col("receiver_id").isNotNull() & F.col("receiver_known").isNull()),
    ]
    return j.select("batch_id", "line_no", "submitted_at", "issue_date", "issuer_id", "receiver_id",
                    rounded.alias("amount_usd"), rule_flags(checks).alias("rules"))


def upload_quarantine(uploads: DataFrame, customers: DataFrame) -> DataFrame:
    """Every (line, rule) broken by a deduplicated upload line."""
    return upload_rule_flags(uploads, customers).select(
        "batch_id", "line_no", F.explode("rules").alias("rule"))


def assign_ids(rows: DataFrame, order_by: list[str], start_after: Column | int, id_col: str = "invoice_id",
               partitions: int | None = None) -> DataFrame:
    """Consecutive ids ``start_after + 1, + 2, ...`` in the order of ``order_by``.

    No global window: rows are range-partitioned on the order keys, numbered
    inside each partition, and shifted by the running count of the
    partitions before them (a table of one row per partition, so its size is
    bounded by the partition count and safe to broadcast). The result does
    not depend on how the input was split, as long as the order keys are
    unique.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored, because ranges are sampled anew whenever they are computed: numbers and counts need the same ones.
    parted = stored(rows.repartitionByRange(n, *order_by).withColumn("_part", F.spark_partition_id()), "numbered")
    w = Window.partitionBy("_part").orderBy(*order_by)
    local = parted.withColumn("_local", F.row_number().over(w))
    counts = parted.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    prior = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    base = start_after if isinstance(start_after, Column) else F.lit(start_after).cast("bigint")
    out = local.join(F.broadcast(prior), "_part").withColumn(
        id_col, (base + F.col("_before") + F.col("_local")).cast("bigint"))
    return out.drop("_part", "_local", "_before")


def max_invoice_id(invoices: DataFrame) -> int:
    """The current largest invoice id (0 for an empty table): one scalar
    aggregate, answered from the id column alone."""
    return invoices.agg(F.max("invoice_id")).first()[0] or 0


def assign_invoice_ids(uploads: DataFrame, invoices: DataFrame) -> DataFrame:
    """Distinct (batch_id, line_no) pairs numbered above the current maximum id."""
    pairs = uploads.select("batch_id", "line_no").distinct()
    numbered = assign_ids(pairs, ["batch_id", "line_no"], max_invoice_id(invoices))
    return numbered.select("batch_id", "line_no", "invoice_id")


def accepted_lines(uploads: DataFrame, invoices: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deduplicated upload lines into accepted rows (with new ids) and
    rejected (line, rule) rows."""
    flagged = stored(upload_rule_flags(uploads, customers), "flagged-lines")
    rejected = flagged.where(F.size("rules") > 0).select("batch_id", "line_no", F.explode("rules").alias("rule"))
    good = flagged.where(F.size("rules") == 0).drop("rules", "submitted_at")
    numbered = assign_ids(good, ["batch_id", "line_no"], max_invoice_id(invoices))
    accepted = numbered.select("invoice_id", "issue_date", "issuer_id", "receiver_id", "amount_usd",
                               "batch_id", "line_no")
    return accepted, rejected


def primary_key_audit(invoices: DataFrame, uploads: DataFrame) -> DataFrame:
    """NULL or repeated keys of both tables, with their row counts."""
    inv = (invoices.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("occurrences"))
           .where(F.col("invoice_id").isNull() | (F.col("occurrences") > 1))
           .select(F.lit("invoices").alias("table_name"),
                   F.coalesce(F.col("invoice_id").cast("string"), F.lit("NULL")).alias("key_text"),
                   "occurrences"))
    up = (uploads.groupBy("batch_id", "line_no").agg(F.count(F.lit(1)).alias("occurrences"))
          .where(F.col("batch_id").isNull() | F.col("line_no").isNull() | (F.col("occurrences") > 1))
          .select(F.lit("invoice_uploads").alias("table_name"),
                  F.concat(F.coalesce(F.col("batch_id").cast("string"), F.lit("NULL")), F.lit("/"),
                           F.coalesce(F.col("line_no").cast("string"), F.lit("NULL"))).alias("key_text"),
                  "occurrences"))
    return inv.unionByName(up)


def invoice_party_audit(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """(invoice, role) rows whose non-NULL party is not a known customer."""
    roles = F.array(
        F.struct(F.lit("issuer").alias("role"), F.col("issuer_id").alias("customer_id")),
        F.struct(F.lit("receiver").alias("role"), F.col("receiver_id").alias("customer_id")))
    rows = invoices.select("invoice_id", F.inline(roles)).where(F.col("customer_id").isNotNull())
    return rows.join(customers.select("customer_id"), "customer_id", "left_anti").select(
        "invoice_id", "role", "customer_id")


def customer_name_audit(customers: DataFrame, max_length: int = 255) -> DataFrame:
    """(customer, rule) rows for names that are missing, too long, untrimmed
    or not in Unicode NFC."""
    name = F.col("customer_name")
    stripped = strip_white(name)
    checks = [
        ("name_missing", name.isNull() | (stripped == "")),
        ("name_too_long", name.isNotNull() & (F.char_length(name) > max_length)),
        ("name_untrimmed", name.isNotNull() & name.rlike(f"^{WHITE}|{WHITE}$")),
        ("name_not_nfc", name.isNotNull() & (nfc(name) != name)),
    ]
    return check_columns(customers, ["customer_id"], checks)


def customer_duplicate_names(customers: DataFrame) -> DataFrame:
    """Customers sharing a normalised name with another customer."""
    norm = customers.select("customer_id", normalize_name("customer_name").alias("normalized_name"))
    groups = (norm.groupBy("normalized_name")
              .agg(F.count(F.lit(1)).alias("group_size"), F.min("customer_id").alias("group_first_id"))
              .where(F.col("group_size") > 1))
    return norm.join(groups, "normalized_name").select(
        "customer_id", "normalized_name", "group_size", "group_first_id")
