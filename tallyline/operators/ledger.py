"""Monthly issued/received ledger and the reports built on it.

The ledger has one row per business and calendar month with the exact sums
of amounts the business issued and received. It is computed in one pass:
each invoice is expanded into an issuer row and a receiver row and grouped
once, so the table is scanned once and shuffled once (after map-side partial
aggregation, which also absorbs very active businesses). The two-aggregate
form with a full outer join is kept as ``ledger_by_join`` for comparison.

A NULL issuer and a NULL receiver form two separate groups, so a month can
hold two rows with a NULL ``business_id``: a hidden ``null_role`` key, set only
when the business is NULL, keeps them apart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.dates import add_months, first_of_month, in_range, month_bounds, month_start



def zero_amount() -> Column:
    """A zero of the amount type, so conditional sums keep decimal(22,2)."""
    return F.lit(0).cast("decimal(12,2)")


def filter_months(invoices: DataFrame, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Invoices whose issue month lies in ``first_month .. last_month``, whole months.

    Written as a half-open range on ``issue_date`` so that it reaches the
    Parquet scan as pushed filters.
    """
    start, end = month_bounds(first_month, last_month)
    return invoices.where(in_range("issue_date", start, end))


def filter_month(invoices: DataFrame, run_date: dt.date) -> DataFrame:
    """Invoices of the run date's whole calendar month, days after it included."""
    month = first_of_month(run_date)
    return filter_months(invoices, month, month)


def role_rows(invoices: DataFrame, *extra: str) -> DataFrame:
    """One row per invoice and role: ``business_id``, ``role`` ('issuer' or
    'receiver'), ``issue_date_yearmonth`` and ``amount_usd`` plus ``extra`` columns.
    A self-invoice gives two rows, one per role."""
    keep = [F.col(c) for c in extra]
    roles = F.array(
        F.struct(F.col("issuer_id").alias("business_id"), F.lit("issuer").alias("role")),
        F.struct(F.col("receiver_id").alias("business_id"), F.lit("receiver").alias("role")),
    )
    return invoices.select(
        month_start("issue_date").alias("issue_date_yearmonth"),
        "amount_usd",
        *keep,
        F.inline(roles),
    )


def project_role(invoices: DataFrame, role: str) -> DataFrame:
    """One role of each invoice as ``business_id`` with its month and amount
    (``role`` is 'issuer' or 'receiver')."""
    if role not in ("issuer", "receiver"):
        raise ValueError("role must be 'issuer' or 'receiver'")
    return invoices.select(F.col(f"{role}_id").alias("business_id"),
                           month_start("issue_date").alias("issue_date_yearmonth"), "amount_usd")


def _role_sum(role: str) -> Column:
    return F.sum(F.when(F.col("role") == role, F.col("amount_usd")).otherwise(zero_amount()))


def _role_count(role: str) -> Column:
    return F.count(F.when(F.col("role") == role, F.lit(1)))


def monthly_ledger(invoices: DataFrame, first_month: dt.date | None = None,
                   last_month: dt.date | None = None, with_counts: bool = False,
                   by_month: bool = True) -> DataFrame:
    """Issued and received totals per business (and month).

    ``None`` for the month range means all months. Totals are exact
    ``decimal(22,2)`` sums, 0 for a role without invoices. With ``with_counts``
    the numbers of invoices per role are added as ``invoices_issued`` and
    ``invoices_received``. With ``by_month=False`` the months of the range are
    summed into one row per business.
    """
    if first_month is not None:
        invoices = filter_months(invoices, first_month, last_month or first_month)
    rows = role_rows(invoices).withColumn(
        "null_role", F.when(F.col("business_id").isNull(), F.col("role")))
    keys = ["business_id", "null_role"] + (["issue_date_yearmonth"] if by_month else [])
    aggs = [_role_sum("issuer").alias("total_amount_issued"),
            _role_sum("receiver").alias("total_amount_received")]
    if with_counts:
        aggs += [_role_count("issuer").alias("invoices_issued"),
                 _role_count("receiver").alias("invoices_received")]
    out = rows.groupBy(*keys).agg(*aggs)
    cols = ["business_id"] + (["issue_date_yearmonth"] if by_month else [])
    if with_counts:
        cols += ["invoices_issued", "total_amount_issued", "invoices_received", "total_amount_received"]
    else:
        cols += ["total_amount_issued", "total_amount_received"]
    return out.select(*cols)


def issued_totals(invoices: DataFrame) -> DataFrame:
    """Exact sum of amounts per issuer and month."""
    return (invoices.groupBy(F.col("issuer_id").alias("business_id"),
                             month_start("issue_date").alias("issue_date_yearmonth"))
            .agg(F.sum("amount_usd").alias("total_amount_issued")))


def received_totals(invoices: DataFrame) -> DataFrame:
    """Exact sum of amounts per receiver and month."""
    return (invoices.groupBy(F.col("receiver_id").alias("business_id"),
                             month_start("issue_date").alias("issue_date_yearmonth"))
            .agg(F.sum("amount_usd").alias("total_amount_received")))


def ledger_by_join(invoices: DataFrame) -> DataFrame:
    """The ledger as two aggregates and a full outer join, NULL keys unmatched.

    Same rows as ``monthly_ledger``; it scans and shuffles twice, so it is kept
    only to check the one-pass form.
    """
    i = issued_totals(invoices).alias("i")
    r = received_totals(invoices).alias("r")
    cond = (F.col("i.business_id") == F.col("r.business_id")) & (
        F.col("i.issue_date_yearmonth") == F.col("r.issue_date_yearmonth"))
    return i.join(r, cond, "full").select(
        F.coalesce("i.business_id", "r.business_id").alias("business_id"),
        F.coalesce("i.issue_date_yearmonth", "r.issue_date_yearmonth").alias("issue_date_yearmonth"),
        F.coalesce("i.total_amount_issued", F.lit(0)).cast("decimal(22,2)").alias("total_amount_issued"),
        F.coalesce("r.total_amount_received", F.lit(0)).cast("decimal(22,2)").alias("total_amount_received"),
    )


def last_n_months(invoices: DataFrame, as_of: dt.date, n: int, by_month: bool = False) -> DataFrame:
    """Totals and counts per business over the ``n`` calendar months ending
    with ``as_of``'s month, whole months."""
    if n < 1:
        raise ValueError("n must be at least 1")
    last = first_of_month(as_of)
    return monthly_ledger(invoices, add_months(last, -(n - 1)), last, with_counts=True, by_month=by_month)


def ledger_rollup(invoices: DataFrame) -> DataFrame:
    """Totals per business and month, per month and overall.

    Invoices are summed to business and month first, so only those few rows
    are expanded to the three levels. At the business level the NULL issuer and NULL receiver rows of a month share one
    NULL business row.
    """
    totals = role_rows(invoices).groupBy("issue_date_yearmonth", "business_id").agg(
        _role_sum("issuer").alias("issued"), _role_sum("receiver").alias("received"))
    g = (totals.rollup("issue_date_yearmonth", "business_id")
         .agg(F.sum("issued").cast("decimal(22,2)").alias("total_amount_issued"),
              F.sum("received").cast("decimal(22,2)").alias("total_amount_received"),
              F.grouping_id().alias("gid")))
    level = (F.when(F.col("gid") == 0, "business_month")
             .when(F.col("gid") == 1, "month").otherwise("all"))
    return g.select(level.alias("level"), "business_id", "issue_date_yearmonth",
                    "total_amount_issued", "total_amount_received")


def ledger_balance_check(invoices: DataFrame) -> DataFrame:
    """Per month: invoice totals against sums attributed to parties and the
    amounts with no issuer or no receiver."""
    amt = F.col("amount_usd")

    def part(cond: Column) -> Column:
        return F.sum(F.when(cond, amt).otherwise(zero_amount()))

    return (invoices.groupBy(month_start("issue_date").alias("issue_date_yearmonth"))
            .agg(F.count(F.lit(1)).alias("invoices"),
                 F.sum(amt).alias("amount_total"),
                 part(F.col("issuer_id").isNotNull()).alias("issued_total"),
                 part(F.col("issuer_id").isNull()).alias("null_issuer_total"),
                 part(F.col("receiver_id").isNotNull()).alias("received_total"),
                 part(F.col("receiver_id").isNull()).alias("null_receiver_total")))


def business_ledger(invoices: DataFrame) -> DataFrame:
    """The all-months ledger restricted to non-NULL businesses."""
    return monthly_ledger(invoices.where(
        F.col("issuer_id").isNotNull() | F.col("receiver_id").isNotNull())).where(
        F.col("business_id").isNotNull())


def net_position_running(invoices: DataFrame) -> DataFrame:
    """Monthly net (issued minus received) per business and its running total."""
    led = business_ledger(invoices)
    net = (F.col("total_amount_issued") - F.col("total_amount_received")).cast("decimal(38,2)")
    w = Window.partitionBy("business_id").orderBy("issue_date_yearmonth").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (led.select("business_id", "issue_date_yearmonth", net.alias("net_amount"))
            .withColumn("cumulative_net", F.sum("net_amount").over(w).cast("decimal(38,2)")))


def month_over_month(invoices: DataFrame) -> DataFrame:
    """Issued total per business and month against the calendar month before.

    ``lag`` over the business's months gives the previous ledger row; it
    counts only when it is exactly one calendar month earlier.
    """
    led = business_ledger(invoices)
    w = Window.partitionBy("business_id").orderBy("issue_date_yearmonth")
    prev_month = F.lag("issue_date_yearmonth").over(w)
    prev_issued = F.lag("total_amount_issued").over(w)
    prev = F.when(prev_month == F.add_months("issue_date_yearmonth", -1), prev_issued).otherwise(
        F.lit(0).cast("decimal(22,2)"))
    return (led.select("business_id", "issue_date_yearmonth", "total_amount_issued",
                       prev.alias("prev_amount_issued"))
            .withColumn("change_amount", (F.col("total_amount_issued") - F.col("prev_amount_issued"))
                        .cast("decimal(38,2)")))


def top_issuers_per_month(invoices: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest issuers per month, all ties at the cutoff kept.

    ``rank() <= k`` lets Spark insert a partial per-partition limit before the
    shuffle, so each month's window only sees candidate rows.
    """
    totals = (invoices.where(F.col("issuer_id").isNotNull())
              .groupBy(month_start("issue_date").alias("issue_date_yearmonth"),
                       F.col("issuer_id").alias("business_id"))
              .agg(F.sum("amount_usd").alias("total_amount_issued")))
    w = Window.partitionBy("issue_date_yearmonth").orderBy(F.col("total_amount_issued").desc())
    return (totals.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)
            .select("issue_date_yearmonth", "business_id", "rank", "total_amount_issued"))
