"""Activity reports per business and per period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.dates import month_start, ntz_literal
from tallyline.operators.ledger import zero_amount


def _parties(invoices: DataFrame, *extra: str) -> DataFrame:
    """One row per invoice and distinct non-NULL party (a self-invoice counts once)."""
    ids = F.array_distinct(F.array_compact(F.array("issuer_id", "receiver_id")))
    return invoices.select("invoice_id", *extra, F.explode(ids).alias("business_id"))


def customer_activity_summary(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Lifetime counts and totals per customer in both roles; customers
    without invoices get zeros. Invoices are aggregated per party before the
    join, so the join sees one row per business."""
    roles = F.array(
        F.struct(F.col("issuer_id").alias("business_id"), F.lit(True).alias("issued")),
        F.struct(F.col("receiver_id").alias("business_id"), F.lit(False).alias("issued")))
    per = (invoices.select("issue_date", "amount_usd", F.inline(roles))
           .where(F.col("business_id").isNotNull())
           .groupBy("business_id")
           .agg(F.count(F.when(F.col("issued"), 1)).alias("invoices_issued"),
                F.sum(F.when(F.col("issued"), F.col("amount_usd")).otherwise(zero_amount())).alias("total_issued"),
                F.count(F.when(~F.col("issued"), 1)).alias("invoices_received"),
                F.sum(F.when(~F.col("issued"), F.col("amount_usd")).otherwise(zero_amount())).alias("total_received"),
                F.min("issue_date").alias("first_activity"), F.max("issue_date").alias("last_activity")))
    j = customers.select("customer_id").join(
        per, customers["customer_id"] == per["business_id"], "left")
    zero22 = F.lit(0).cast("decimal(22,2)")
    return j.select(
        "customer_id",
        F.coalesce("invoices_issued", F.lit(0).cast("bigint")).alias("invoices_issued"),
        F.coalesce("total_issued", zero22).alias("total_issued"),
        F.coalesce("invoices_received", F.lit(0).cast("bigint")).alias("invoices_received"),
        F.coalesce("total_received", zero22).alias("total_received"),
        "first_activity", "last_activity")


def dormant_businesses(invoices: DataFrame, window_start: dt.datetime, window_end: dt.datetime) -> DataFrame:
    """Businesses with invoices before the window and none inside it.

    Invoices after the window are filtered out at the scan; each invoice
    counts once per distinct party, so a self-invoice counts once.
    """
    rows = _parties(invoices.where(F.col("issue_date") < ntz_literal(window_end)), "issue_date")
    before = F.col("issue_date") < ntz_literal(window_start)
    agg = rows.groupBy("business_id").agg(
        F.max(F.when(before, F.col("issue_date"))).alias("last_activity"),
        F.count(F.when(before, 1)).alias("invoices_before"),
        F.count(F.when(~before, 1)).alias("inside"))
    return agg.where((F.col("invoices_before") > 0) & (F.col("inside") == 0)).select(
        "business_id", "last_activity", "invoices_before")


def new_counterparty_invoices(invoices: DataFrame) -> DataFrame:
    """The first invoice of every (issuer, receiver) pair: earliest issue
    date, ties to the smaller id. ``min_by`` aggregates map-side, so a pair
    with many invoices is combined before the shuffle."""
    pairs = invoices.where(F.col("issuer_id").isNotNull() & F.col("receiver_id").isNotNull())
    first = F.min_by(F.struct("invoice_id", "issue_date", "amount_usd"), F.struct("issue_date", "invoice_id"))
    return (pairs.groupBy("issuer_id", "receiver_id").agg(first.alias("f"))
            .select("issuer_id", "receiver_id", "f.invoice_id", "f.issue_date", "f.amount_usd"))


def monthly_active_businesses(invoices: DataFrame) -> DataFrame:
    """Distinct issuers, receivers and businesses in either role per month.

    Deduplicated per (month, business) first, so the three distinct counts
    become plain counts in a second aggregate. NULL parties stay in the first
    step so that a month whose invoices all lack parties still gets a row.
    """
    roles = F.array(
        F.struct(F.col("issuer_id").alias("business_id"), F.lit(1).alias("i"), F.lit(0).alias("r")),
        F.struct(F.col("receiver_id").alias("business_id"), F.lit(0).alias("i"), F.lit(1).alias("r")))
    known = F.col("business_id").isNotNull()
    zero = F.lit(0).cast("bigint")
    return (invoices.select(month_start("issue_date").alias("issue_date_yearmonth"), F.inline(roles))
            .groupBy("issue_date_yearmonth", "business_id").agg(F.max("i").alias("i"), F.max("r").alias("r"))
            .groupBy("issue_date_yearmonth")
            .agg(F.coalesce(F.sum(F.when(known, F.col("i"))).cast("bigint"), zero).alias("issuers"),
                 F.coalesce(F.sum(F.when(known, F.col("r"))).cast("bigint"), zero).alias("receivers"),
                 F.count("business_id").alias("businesses")))


def cohort_retention(invoices: DataFrame) -> DataFrame:
    """Issuers still active n months after their first month, by first month.

    One scan: distinct (issuer, month) pairs, the first month per issuer as a
    window over that issuer's months, counts per (cohort, months since), and
    the cohort size read off month 0 (every issuer is active in its first
    month) by a window over the cohort's few rows.
    """
    act = (invoices.where(F.col("issuer_id").isNotNull())
           .select("issuer_id", month_start("issue_date").alias("m")).distinct())
    first = act.withColumn("cohort_month", F.min("m").over(Window.partitionBy("issuer_id")))
    since = F.months_between("m", "cohort_month").cast("int")
    active = first.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_issuers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_issuers"))).over(
        Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "months_since", "active_issuers", size.alias("cohort_size"))


def hourly_profile(invoices: DataFrame) -> DataFrame:
    """Counts and totals by weekday (1 = Monday) and hour of the stored time."""
    dow = ((F.dayofweek("issue_date") + 5) % 7 + 1).alias("day_of_week")
    return (invoices.groupBy(dow, F.hour("issue_date").alias("hour"))
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("amount_usd").alias("total_amount")))


def daily_invoice_volume(invoices: DataFrame) -> DataFrame:
    """Per day: invoices, exact total and distinct non-NULL issuers."""
    return (invoices.groupBy(F.to_date("issue_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("amount_usd").alias("total_amount"),
                 F.count_distinct("issuer_id").alias("issuers")))


def _issuer_days(invoices: DataFrame) -> DataFrame:
    return (invoices.where(F.col("issuer_id").isNotNull())
            .groupBy("issuer_id", F.to_date("issue_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("amount_usd").alias("total")))


def rolling_30_day_issued(invoices: DataFrame) -> DataFrame:
    """Per issuer and issuing day, count and total of the 30 days ending that day.

    Invoices are first reduced to one row per issuer and day; the window is a
    range frame over day numbers, so gaps need no filler rows.
    """
    days = _issuer_days(invoices).withColumn("dn", F.unix_date("day"))
    w = Window.partitionBy("issuer_id").orderBy("dn").rangeBetween(-29, 0)
    return days.select("issuer_id", "day",
                       F.sum("invoices").over(w).alias("invoices_30d"),
                       F.sum("total").over(w).cast("decimal(22,2)").alias("total_30d"))


def issuer_volume_anomalies(invoices: DataFrame, lookback: int = 28, sigmas: float = 3.0) -> DataFrame:
    """Issuer-days with more invoices than the trailing mean + 3 standard deviations.

    The trailing 28 days count missing days as 0: sums of counts and of
    squared counts over a range frame give the mean and population variance
    without materialising empty days.
    """
    days = _issuer_days(invoices).withColumn("dn", F.unix_date("day"))
    w = Window.partitionBy("issuer_id").orderBy("dn").rangeBetween(-lookback, -1)
    wfirst = Window.partitionBy("issuer_id")
    n = F.lit(float(lookback))
    s1 = F.coalesce(F.sum(F.col("invoices").cast("double")).over(w), F.lit(0.0))
    s2 = F.coalesce(F.sum((F.col("invoices") * F.col("invoices")).cast("double")).over(w), F.lit(0.0))
    stats = days.select("issuer_id", "day", "invoices", "dn",
                        F.min("dn").over(wfirst).alias("first_dn"),
                        (s1 / n).alias("trailing_mean"), s2.alias("s2"))
    var = F.greatest(F.col("s2") / n - F.col("trailing_mean") * F.col("trailing_mean"), F.lit(0.0))
    out = stats.withColumn("trailing_stddev", F.sqrt(var))
    return out.where((F.col("first_dn") <= F.col("dn") - lookback)
                     & (F.col("invoices") > F.col("trailing_mean") + F.lit(sigmas) * F.col("trailing_stddev"))
                     ).select("issuer_id", "day", "invoices", "trailing_mean", "trailing_stddev")


def self_invoices(invoices: DataFrame) -> DataFrame:
    """Invoices whose issuer is also the receiver."""
    return invoices.where(F.col("issuer_id") == F.col("receiver_id")).select(
        "invoice_id", F.col("issuer_id").alias("business_id"), "issue_date", "amount_usd")


def lookup_invoices(invoices: DataFrame, ids: DataFrame) -> DataFrame:
    """Invoices whose id is in the ``ids`` frame (column ``invoice_id``).

    A left-semi join: repeated ids count once, unknown ids give nothing. A
    short literal list is better served by ``lookup_ids``, which pushes an
    ``IN`` filter into the scan.
    """
    return invoices.join(ids.select("invoice_id"), "invoice_id", "left_semi")


def lookup_ids(invoices: DataFrame, ids: list[int]) -> DataFrame:
    """Invoices with the listed ids, as a filter pushed into the Parquet scan."""
    return invoices.where(F.col("invoice_id").isin(sorted(set(ids))))
