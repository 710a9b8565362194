"""Clearing payments: which ones need attention, which invoices stray ones mean, and how open debts can be set off."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.operators.balances import running_totals
from tallyline.session import stored

# Businesses whose debts are set off in one task, on average.
BUSINESSES_PER_CELL = 10_000


def payment_exceptions(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Payments without a known invoice, and positive ones after which more is paid than the invoice asks for.

    ``excess_amount`` is the part of an overpayment that the invoice didn't need. Money sent back lowers what is paid.
    """
    row = ["payment_id", "invoice_id", "paid_at", "amount_usd"]
    unknown = payments.join(invoices.select("invoice_id"), "invoice_id", "left_anti").select(
        *row, F.when(F.col("invoice_id").isNull(), "no_invoice_id").otherwise("unknown_invoice").alias("problem"),
        F.lit(None).cast("decimal(12,2)").alias("excess_amount"))
    # Most invoices can't be overpaid, as all their positive payments together stay within the amount.
    received = payments.where("amount_usd > 0").groupBy("invoice_id").agg(F.sum("amount_usd").alias("received"))
    asked = invoices.select("invoice_id", F.col("amount_usd").alias("asked")).join(received, "invoice_id").where("received > asked")
    paid = running_totals(payments.join(asked.select("invoice_id", "asked"), "invoice_id"), ["invoice_id"], "paid_at", ["payment_id"], "amount_usd")
    over = paid.where("amount_usd > 0 AND total > asked").select(
        *row, F.lit("overpayment").alias("problem"),
        F.least(F.col("amount_usd"), F.col("total") - F.col("asked")).cast("decimal(12,2)").alias("excess_amount"))
    return unknown.unionByName(over)


def match_payments(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """For each payment that names no known invoice, how many unpaid invoices of the same amount were issued by then,
    and the invoice that it means where neither side leaves another choice.

    Pairs are never formed: candidates are a running count over the invoices of an amount. A payment with a single
    candidate means the first invoice of its amount, which also fits every other payment that has candidates.
    """
    stray = payments.where("amount_usd > 0").join(invoices.select("invoice_id"), "invoice_id", "left_anti").select(
        "payment_id", "paid_at", "amount_usd")
    stray = stored(stray, "stray-payments")
    unpaid = invoices.where("amount_usd > 0").join(stray, "amount_usd", "left_semi").join(
        payments.select("invoice_id"), "invoice_id", "left_anti").select("invoice_id", "issue_date", "amount_usd")
    unpaid = stored(unpaid, "unpaid-invoices")
    first = unpaid.groupBy("amount_usd").agg(F.min(F.struct("issue_date", "invoice_id")).alias("first"))
    only = stray.join(first, "amount_usd").where(F.col("paid_at") >= F.col("first.issue_date")).groupBy("amount_usd").agg(
        F.count(F.lit(1)).alias("fitting"), F.first("first.invoice_id").alias("only_invoice")).where("fitting = 1")
    events = unpaid.select("amount_usd", F.col("issue_date").alias("at"), F.lit(1).alias("issued")).unionByName(
        stray.select("amount_usd", F.col("paid_at").alias("at"), F.lit(0).alias("issued"), "payment_id"), allowMissingColumns=True)
    # Invoices have no payment id and so come before the payments of the same time.
    counted = running_totals(events, ["amount_usd"], "at", ["payment_id"], "issued").where(F.col("payment_id").isNotNull())
    return counted.join(only, "amount_usd", "left").select(
        "payment_id", F.col("at").alias("paid_at"), "amount_usd", F.col("total").alias("candidates"),
        F.when(F.col("total") == 1, F.col("only_invoice")).alias("matched_invoice_id"))


def netting_plan(debts: DataFrame) -> DataFrame:
    """Few payments that settle all ``debts`` (issuer_id, receiver_id, open): the receiver owes the issuer.

    Businesses that owe more than they are owed are laid end to end on a line, each as long as its net debt, and those
    that are owed more on a second line of the same length. Where a debtor lies over a creditor, it pays that much. So
    there are fewer payments than businesses. The lines are cut into cells, which are worked out side by side.
    """
    owed = debts.where(F.col("issuer_id") != F.col("receiver_id")).select(F.inline(F.array(
        F.struct(F.col("issuer_id").alias("business_id"), F.col("open").alias("x")),
        F.struct(F.col("receiver_id").alias("business_id"), (-F.col("open")).alias("x")))))
    net = owed.groupBy("business_id").agg(F.sum("x").cast("decimal(38,2)").alias("x")).where("x <> 0")
    net = stored(net.select("business_id", (F.col("x") < 0).alias("owes"), F.abs("x").alias("x")), "positions")
    size = net.agg(F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("owes"), F.col("x"))).alias("length")).first()
    cells = size.n // BUSINESSES_PER_CELL + 1

    # Ends on the line: sums within blocks of businesses, started from the sum of the blocks before.
    block = F.pmod(F.xxhash64("business_id"), F.lit(cells))
    lines = net.withColumn("block", block)
    before = Window.partitionBy("owes").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.groupBy("owes", "block").agg(F.sum("x").alias("x")).select(
        "owes", "block", F.coalesce(F.sum("x").over(before), F.lit(0)).alias("start"))
    so_far = Window.partitionBy("owes", "block").orderBy("business_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = (F.col("start") + F.sum("x").over(so_far)).cast("decimal(38,2)")
    placed = lines.join(starts, ["owes", "block"]).select("owes", "business_id", "x", end.alias("end")).select(
        "owes", "business_id", (F.col("end") - F.col("x")).cast("decimal(38,2)").alias("start"), "end")

    # Whole units of money, so that the borders of cells are exact.
    width = int(size.length or 0) // cells + 1
    cell = F.explode(F.expr(f"sequence(start div {width}, end div {width})"))
    low, high = (((F.col("cell") + k).cast("decimal(20,0)") * F.lit(width).cast("decimal(18,0)")).cast("decimal(38,2)") for k in (0, 1))
    parts = placed.select("*", cell.alias("cell")).select(
        "cell", F.when(F.col("owes"), F.col("business_id")).alias("payer"), F.when(~F.col("owes"), F.col("business_id")).alias("payee"),
        F.greatest("start", low).alias("start"), F.least("end", high).alias("end")).where("start < end")
    order = Window.partitionBy("cell").orderBy("start")
    pieces = parts.select(
        F.last("payer", ignorenulls=True).over(order).alias("payer_id"), F.last("payee", ignorenulls=True).over(order).alias("payee_id"),
        (F.coalesce(F.lead("start").over(order), F.col("end")) - F.col("start")).alias("amount_usd")).where("amount_usd > 0")
    return pieces.groupBy("payer_id", "payee_id").agg(F.sum("amount_usd").cast("decimal(38,2)").alias("amount_usd"))
