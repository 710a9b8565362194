"""Running balances: what was owed or paid at each point in time.

All of them rest on ``running_totals``, which sums each day of a group by itself
and starts it from the group's earlier days. A group with a large share of all
rows is so spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.text import quoted_amount
from tallyline.operators.enrich import citations
from tallyline.session import stored


def running_totals(rows: DataFrame, keys: list[str], at: str, ties: list[str], amount: str) -> DataFrame:
    """Add each row's number in its group (``line``, from 1) and the exact sum of ``amount`` up to it
    (``total``), in the order of the time ``at`` and then of ``ties``.

    ``keys`` and ``at`` must not be NULL. Rows that agree in the whole order count in any order.
    """
    day = [*keys, "_day"]
    # Read for the days' sums and again for the lines.
    rows = stored(rows.withColumn("_day", F.to_date(at)), "running-totals")
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*day).agg(F.count(F.lit(1)).alias("n"), F.sum(amount).alias("s")).select(
        *day, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_lines"),
        F.coalesce(F.sum("s").over(earlier), F.lit(0)).alias("_total"))
    so_far = Window.partitionBy(*day).orderBy(at, *ties).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = rows.withColumns({"line": F.count(F.lit(1)).over(so_far), "total": F.sum(amount).over(so_far)})
    return lines.join(days, day).withColumns({
        "line": F.col("line") + F.col("_lines"), "total": F.col("total") + F.col("_total")}).drop("_day", "_lines", "_total")


def settlement_dates(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """The first day on which an invoice's payments reached its amount (``settled_on``), for settled invoices.

    Payments of the same time count together. Money that is sent back lowers what is paid,
    but an invoice that was settled once stays settled.
    """
    at_once = payments.where(F.col("invoice_id").isNotNull()).groupBy("invoice_id", "paid_at").agg(F.sum("amount_usd").alias("paid"))
    peaks = running_totals(at_once, ["invoice_id"], "paid_at", [], "paid").groupBy(
        "invoice_id", F.to_date("paid_at").alias("day")).agg(F.max("total").alias("peak"))
    return invoices.select("invoice_id", "amount_usd").join(peaks, "invoice_id").where(
        F.col("peak") >= F.col("amount_usd")).groupBy("invoice_id").agg(F.min("day").alias("settled_on"))


def payer_settlement_days(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """How many of the invoices that a business received are settled, and after how many days on average and
    in the middle (the lower of two middle values). Credit notes are left out."""
    received = invoices.where(F.col("receiver_id").isNotNull() & (F.col("amount_usd") > 0))
    dated = received.join(settlement_dates(received, payments), "invoice_id", "left").select(
        F.col("receiver_id").alias("business_id"), F.datediff("settled_on", "issue_date").alias("days"))
    return dated.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("invoices"), F.count("days").alias("settled_invoices"), F.avg("days").alias("avg_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("int").alias("median_days"))


def _entry(kind: str, rank: int, document: str, at: str, amount: Column) -> list[Column]:
    return ["issuer_id", "receiver_id", F.lit(kind).alias("entry"), F.lit(rank).alias("rank"), F.col(document).alias("document_id"),
            F.col(at).alias("entry_time"), amount.cast("decimal(38,2)").alias("amount")]


def account_statements(invoices: DataFrame, payments: DataFrame, start: str, end: str) -> DataFrame:
    """Statements of account from ``start`` (inclusive) to ``end`` (exclusive).

    An account is what a receiver owes an issuer. Line 0 has the balance at the start, and each invoice and payment of
    the period follows with the balance after it; at equal times invoices come first, then smaller ids. Accounts
    that were settled before and had no entry get no statement. Payments that name no invoice of an account are left out.
    """
    start, end = (F.lit(t).cast("timestamp_ntz") for t in (start, end))
    account = ["issuer_id", "receiver_id"]
    billed = invoices.where(F.col("issuer_id").isNotNull() & F.col("receiver_id").isNotNull())
    paid = payments.where(F.col("paid_at") < end).select("payment_id", "invoice_id", "paid_at", F.col("amount_usd").alias("paid"))
    paid = billed.select("invoice_id", *account).join(paid, "invoice_id")
    # Read for the opening balances and again for the lines.
    entries = stored(billed.where(F.col("issue_date") < end).select(*_entry("invoice", 1, "invoice_id", "issue_date", F.col("amount_usd"))).unionByName(
        paid.select(*_entry("payment", 2, "payment_id", "paid_at", -F.col("paid")))), "account-entries")
    in_period = F.col("entry_time") >= start
    openings = entries.groupBy(*account).agg(
        F.coalesce(F.sum(F.when(~in_period, F.col("amount"))), F.lit(0)).cast("decimal(38,2)").alias("amount"), F.max(in_period).alias("moved"),
    ).where(F.col("moved") | (F.col("amount") != 0)).select(
        *account, F.lit("opening").alias("entry"), F.lit(0).alias("rank"), F.lit(None).cast("long").alias("document_id"),
        start.alias("entry_time"), "amount")
    lines = running_totals(openings.unionByName(entries.where(in_period)), account, "entry_time", ["rank", "document_id"], "amount")
    is_entry = F.col("rank") > 0
    return lines.select(
        *account, (F.col("line") - 1).cast("int").alias("line_no"), "entry", "document_id", F.when(is_entry, F.col("entry_time")).alias("entry_time"),
        F.when(is_entry, F.col("amount")).cast("decimal(12,2)").alias("amount"), F.col("total").cast("decimal(38,2)").alias("balance"))


def claimed_amounts(messages: DataFrame, invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """The amount that a message quotes, beside what each invoice that it cites was billed at and what had been paid on it
    when the message arrived. Messages without a valid amount are left out.

    Payments and messages of an invoice are put in one order of time and summed once, so
    their pairs are never formed.
    """
    claims = citations(messages.withColumn("quoted_amount", quoted_amount(F.col("body"))).where("quoted_amount IS NOT NULL"), "quoted_amount")
    claims = stored(claims.join(invoices.select("invoice_id", F.col("amount_usd").alias("billed_amount")), "invoice_id"), "claims")
    events = claims.select("invoice_id", F.col("received_at").alias("at"), F.lit(0).cast("decimal(12,2)").alias("paid"),
                           "message_id", "quoted_amount", "billed_amount")
    paid = payments.join(claims, "invoice_id", "left_semi").select("invoice_id", F.col("paid_at").alias("at"), F.col("amount_usd").alias("paid"))
    # Payments have no message and so come before the messages of the same time.
    both = running_totals(events.unionByName(paid, allowMissingColumns=True), ["invoice_id"], "at", ["message_id"], "paid")
    return both.where(F.col("message_id").isNotNull()).select(
        "message_id", "invoice_id", "quoted_amount", "billed_amount", F.col("total").cast("decimal(22,2)").alias("paid_amount"))
