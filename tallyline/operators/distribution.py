"""Distribution screens over invoice amounts: histograms, outliers, digit
tests, quantiles, distinct counts and heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.dates import month_start


def magnitude(amount) -> F.Column:
    """The integer k with 10^k <= |amount| < 10^(k+1), exact for decimal(12,2).

    Counted from the digits of the integer part, so no floating-point
    logarithm can misplace a power of ten.
    """
    x = F.abs(amount)
    whole = F.floor(x).cast("decimal(12,0)").cast("string")
    return (F.when(x >= 1, F.length(whole) - 1)
            .when(x >= F.lit(0.1).cast("decimal(3,2)"), F.lit(-1))
            .otherwise(F.lit(-2))).cast("int")


def first_digit(amount) -> F.Column:
    """First significant decimal digit of |amount| (0.05 -> 5)."""
    return F.regexp_extract(F.abs(amount).cast("string"), "[1-9]", 0).cast("int")


def amount_histogram(invoices: DataFrame) -> DataFrame:
    """Counts and totals per month, power of ten and sign (zero amounts left out)."""
    inv = invoices.where(F.col("amount_usd") != 0)
    return (inv.groupBy(month_start("issue_date").alias("issue_date_yearmonth"),
                        magnitude(F.col("amount_usd")).alias("magnitude"),
                        (F.col("amount_usd") < 0).alias("is_credit"))
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("amount_usd").alias("total_amount")))


def _cents_bucket(cents: F.Column) -> F.Column:
    """A code increasing with ``cents`` (>= 0): digit count, then the leading
    three digits. A bucket spans at most 10^(digits-3) cent values."""
    digits = F.length(cents.cast("string"))
    lead = F.floor(cents / F.pow(F.lit(10), F.greatest(digits - 3, F.lit(0)))).cast("bigint")
    return (digits.cast("bigint") * 1000 + lead).cast("bigint")


def issuer_medians(invoices: DataFrame, min_invoices: int = 20) -> DataFrame:
    """Per issuer with at least ``min_invoices`` invoices: n and the lower
    median (the ceil(n/2)-th smallest absolute amount), exactly.

    Selection in two levels so that no task ever holds a whole issuer:
    counts per (issuer, amount) are combined map-side; their per-issuer
    running total runs over coarse buckets (at most a few thousand per
    issuer) to find the bucket holding the median, and only the amounts of
    that one bucket are ranked.
    """
    inv = invoices.where(F.col("issuer_id").isNotNull()).select(
        "issuer_id", F.abs("amount_usd").alias("a"))
    hist = (inv.groupBy("issuer_id", "a").agg(F.count(F.lit(1)).alias("c"))
            .withColumn("b", _cents_bucket((F.col("a") * 100).cast("bigint"))))
    buckets = hist.groupBy("issuer_id", "b").agg(F.sum("c").alias("bc"))
    w = Window.partitionBy("issuer_id").orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = buckets.select("issuer_id", "b", "bc", F.sum("bc").over(w).alias("upto"),
                         F.sum("bc").over(Window.partitionBy("issuer_id")).alias("n"))
    target = F.ceil(F.col("n") / F.lit(2))
    hit = (run.where((F.col("n") >= min_invoices) & (F.col("upto") >= target) & (F.col("upto") - F.col("bc") < target))
           .select("issuer_id", "b", "n", (target - (F.col("upto") - F.col("bc"))).alias("rank_in_bucket")))
    inside = hist.join(hit, ["issuer_id", "b"])
    wb = Window.partitionBy("issuer_id").orderBy("a").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.select("issuer_id", "a", "n", "rank_in_bucket", F.sum("c").over(wb).alias("upto"))
    return (ranked.where(F.col("upto") >= F.col("rank_in_bucket"))
            .groupBy("issuer_id").agg(F.min("a").alias("issuer_median"), F.first("n").alias("issuer_invoices")))


def amount_outliers(invoices: DataFrame, min_invoices: int = 20, factor: int = 10) -> DataFrame:
    """Invoices over ``factor`` times their issuer's median absolute amount."""
    med = issuer_medians(invoices, min_invoices)
    j = invoices.join(med, "issuer_id")
    return j.where(F.abs("amount_usd") > F.col("issuer_median") * F.lit(factor)).select(
        "invoice_id", "issuer_id", "amount_usd",
        F.col("issuer_median").cast("decimal(12,2)").alias("issuer_median"),
        F.col("issuer_invoices").cast("bigint").alias("issuer_invoices"))


def benford_first_digit(invoices: DataFrame, min_invoices: int = 100) -> DataFrame:
    """First-digit shares per large issuer against Benford's expected shares.

    Nine conditional counts per issuer in one aggregate, unpivoted to nine
    rows, so digits without invoices still appear with 0.
    """
    inv = invoices.where(F.col("issuer_id").isNotNull() & (F.col("amount_usd") != 0)).select(
        "issuer_id", first_digit(F.col("amount_usd")).alias("d"))
    counts = [F.count(F.when(F.col("d") == d, 1)).alias(f"d{d}") for d in range(1, 10)]
    g = inv.groupBy("issuer_id").agg(F.count(F.lit(1)).alias("n"), *counts).where(F.col("n") >= min_invoices)
    rows = F.array(*[F.struct(F.lit(d).alias("digit"), F.col(f"d{d}").alias("invoices"),
                              F.lit(math.log10(1 + 1 / d)).alias("expected")) for d in range(1, 10)])
    return g.select("issuer_id", "n", F.inline(rows)).select(
        "issuer_id", "digit", "invoices",
        (F.col("invoices") / F.col("n")).alias("share"), "expected")


def approx_amount_quantiles(invoices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month the exact count and approximate 50/90/99th percentiles.

    ``percentile_approx`` keeps a mergeable sketch per month with rank error
    at most 1/accuracy of the count.
    """
    q = F.percentile_approx(F.col("amount_usd").cast("double"), [0.5, 0.9, 0.99], accuracy)
    g = invoices.groupBy(month_start("issue_date").alias("issue_date_yearmonth")).agg(
        F.count(F.lit(1)).alias("invoices"), q.alias("q"))
    return g.select("issue_date_yearmonth", "invoices",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_distinct_receivers(invoices: DataFrame) -> DataFrame:
    """Distinct receivers per issuer, without error.

    Most issuers have few receivers, so distinct pairs take less room than a
    sketch per issuer and task, and a large issuer's pairs spread over all tasks.
    """
    inv = invoices.where(F.col("issuer_id").isNotNull() & F.col("receiver_id").isNotNull())
    return inv.select("issuer_id", "receiver_id").distinct().groupBy("issuer_id").agg(
        F.count(F.lit(1)).cast("double").alias("distinct_receivers_estimate"))


def frequent_receivers(invoices: DataFrame, share: float = 0.01) -> DataFrame:
    """Receivers with at least ``share`` of a month's invoices.

    Counts per (month, receiver) are exact, aggregated map-side before the
    shuffle, which is as cheap as a sketch here and needs no error margin.
    Month totals have one row per month and are sent to the counts, so no
    task holds a whole month.
    """
    c = (invoices.groupBy(month_start("issue_date").alias("issue_date_yearmonth"), "receiver_id")
         .agg(F.count(F.lit(1)).alias("c")))
    totals = c.groupBy(F.col("issue_date_yearmonth").alias("m")).agg(F.sum("c").alias("n"))
    return (c.join(F.broadcast(totals), F.col("issue_date_yearmonth").eqNullSafe(F.col("m")))
            .where(F.col("receiver_id").isNotNull() & (F.col("c") >= F.col("n") * F.lit(share)))
            .select("issue_date_yearmonth", "receiver_id", F.col("c").alias("invoices_estimate")))
