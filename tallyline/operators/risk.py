"""Risk scoring of invoices: the issuer-history rule, review labels and a
learned model.

The rule: an invoice is ``no_history`` when its issuer has no history (or is
unknown), ``large`` when ``amount * history_count > 2 * history_total`` (more
than twice the issuer's average, compared exactly in decimals), else ``ok``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.changes import ntz_to_micros

from tallyline.functions.dates import ntz_literal


def risk_label(issuer: Column, amount: Column, count: Column, total: Column) -> Column:
    return (F.when(issuer.isNull() | (count == 0), F.lit("no_history"))
            .when(amount * count.cast("decimal(20,0)") > total * F.lit(2), F.lit("large"))
            .otherwise(F.lit("ok")))


def issuer_history(invoices: DataFrame) -> DataFrame:
    """Per issuer: number of invoices and their exact total."""
    return (invoices.where(F.col("issuer_id").isNotNull()).groupBy("issuer_id")
            .agg(F.count(F.lit(1)).alias("history_count"), F.sum("amount_usd").alias("history_total")))


def score_against_history(new: DataFrame, history: DataFrame) -> DataFrame:
    """Score invoices against a per-issuer history table (count and total)."""
    j = new.join(history, "issuer_id", "left")
    cnt = F.coalesce("history_count", F.lit(0).cast("bigint"))
    tot = F.coalesce("history_total", F.lit(0).cast("decimal(22,2)"))
    return j.select("invoice_id", "issuer_id", "amount_usd", cnt.alias("history_count"),
                    tot.alias("history_total"),
                    risk_label(F.col("issuer_id"), F.col("amount_usd"), cnt, tot).alias("risk"))


def earlier_history(invoices: DataFrame, party: str = "issuer_id") -> DataFrame:
    """Each invoice with the count and total of its issuer's strictly earlier invoices.

    Two levels, so no window ever holds a whole issuer: per (issuer, day) the
    running totals of earlier days come from a window over that issuer's
    day aggregates (one row per day), and earlier invoices of the same day
    from a window over the (issuer, day) group alone. A very active issuer
    is thus spread over as many tasks as it has days.
    """
    inv = invoices.select("invoice_id", F.col(party).alias("issuer_id"), "issue_date", "amount_usd",
                          F.to_date("issue_date").alias("day"),
                          ntz_to_micros(F.col("issue_date")).alias("us"))
    known = inv.where(F.col("issuer_id").isNotNull())
    wd = Window.partitionBy("issuer_id", "day").orderBy("us").rangeBetween(Window.unboundedPreceding, -1)
    same_day = known.select("*", F.count(F.lit(1)).over(wd).alias("c_day"),
                            F.sum("amount_usd").over(wd).alias("s_day"))
    days = known.groupBy("issuer_id", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("amount_usd").alias("s"))
    wp = Window.partitionBy("issuer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    prior = days.select("issuer_id", "day", F.sum("n").over(wp).alias("c_prior"),
                        F.sum("s").over(wp).alias("s_prior"))
    j = same_day.join(prior, ["issuer_id", "day"])
    zero = F.lit(0).cast("decimal(22,2)")
    cnt = (F.coalesce("c_prior", F.lit(0)) + F.coalesce("c_day", F.lit(0))).cast("bigint")
    tot = (F.coalesce("s_prior", zero) + F.coalesce("s_day", zero)).cast("decimal(22,2)")
    scored = j.select("invoice_id", "issuer_id", "issue_date", "amount_usd",
                      cnt.alias("history_count"), tot.alias("history_total"))
    unknown = inv.where(F.col("issuer_id").isNull()).select(
        "invoice_id", "issuer_id", "issue_date", "amount_usd",
        F.lit(0).cast("bigint").alias("history_count"), zero.alias("history_total"))
    return scored.unionByName(unknown)


def earlier_history_for(invoices: DataFrame, targets: DataFrame, party: str = "issuer_id") -> DataFrame:
    """Count and total of each target invoice's strictly earlier invoices
    with the same ``party``. Targets need not be among ``invoices``.

    Earlier days come from per-(party, day) aggregates and a running sum over
    each party's days; the same day from a window over only those (party, day)
    groups that hold a target. Parties without a target are left out.
    ``targets`` carries ``invoice_id``, ``party``, ``issue_date``.
    """
    def dated(rows: DataFrame, invoice_id, amount, counted: int) -> DataFrame:
        return rows.select(F.col(party).alias("k"), F.to_date("issue_date").alias("day"),
                           ntz_to_micros(F.col("issue_date")).alias("us"), invoice_id.alias("invoice_id"),
                           amount.cast("decimal(12,2)").alias("amount_usd"), F.lit(counted).alias("n"))

    t = dated(targets, F.col("invoice_id"), F.lit(0), 0)
    inv = dated(invoices, F.lit(None).cast("bigint"), F.col("amount_usd"), 1).join(
        t.select("k").distinct(), "k", "left_semi")
    both = inv.unionByName(t)
    days = both.where(F.col("k").isNotNull()).groupBy("k", "day").agg(F.sum("n").alias("n"), F.sum("amount_usd").alias("s"))
    wp = Window.partitionBy("k").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    prior = days.select("k", "day", F.sum("n").over(wp).alias("c_prior"), F.sum("s").over(wp).alias("s_prior"))
    wd = Window.partitionBy("k", "day").orderBy("us").rangeBetween(Window.unboundedPreceding, -1)
    same = (inv.join(t.select("k", "day").distinct(), ["k", "day"], "left_semi").unionByName(t)
            .select("k", "day", "invoice_id", F.col("n").alias("counted"), F.sum("n").over(wd).alias("c_day"),
                    F.sum("amount_usd").over(wd).alias("s_day")).where("counted = 0"))
    zero = F.lit(0).cast("decimal(22,2)")
    return same.join(prior, ["k", "day"], "left").select(
        "invoice_id",
        (F.coalesce("c_prior", F.lit(0)) + F.coalesce("c_day", F.lit(0))).cast("bigint").alias("history_count"),
        (F.coalesce("s_prior", zero) + F.coalesce("s_day", zero)).cast("decimal(22,2)").alias("history_total"))


def rule_risk_score_batch(invoices: DataFrame) -> DataFrame:
    """Every invoice scored against its issuer's strictly earlier invoices."""
    h = earlier_history(invoices)
    return h.select("invoice_id", "issuer_id", "history_count", "history_total",
                    risk_label(F.col("issuer_id"), F.col("amount_usd"), F.col("history_count"),
                               F.col("history_total")).alias("risk"))


def review_label_resolution(reviews: DataFrame) -> DataFrame:
    """The latest verdict per reviewed invoice (ties to the larger review id)."""
    latest = F.max_by(F.struct("verdict", "reviewed_at"), F.struct("reviewed_at", "review_id"))
    return (reviews.groupBy("invoice_id").agg(latest.alias("l"), F.count(F.lit(1)).alias("reviews"))
            .select("invoice_id", "l.verdict", "l.reviewed_at", "reviews"))


def risk_rule_backtest(invoices: DataFrame, reviews: DataFrame) -> DataFrame:
    """Agreement of the rule's label with the latest fraud/legitimate verdicts."""
    labels = review_label_resolution(reviews).where(F.col("verdict").isin("fraud", "legitimate"))
    scored = rule_risk_score_batch(invoices)
    j = scored.join(labels, "invoice_id")
    return (j.groupBy("risk").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count(F.when(F.col("verdict") == "fraud", 1)).alias("fraud"),
        F.count(F.when(F.col("verdict") == "legitimate", 1)).alias("legitimate"))
        .withColumn("fraud_rate", F.col("fraud") / F.col("invoices")))


def labelled_invoices(reviews: DataFrame) -> DataFrame:
    """Invoices with a fraud (1) or legitimate (0) latest verdict and its time."""
    labels = review_label_resolution(reviews).where(F.col("verdict").isin("fraud", "legitimate"))
    return labels.select("invoice_id", (F.col("verdict") == "fraud").cast("double").alias("label"),
                         "reviewed_at")


def split_at(labels: DataFrame, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Labels reviewed before ``cutoff`` (training) and on or after it (held out)."""
    c = ntz_literal(cutoff)
    return labels.where(F.col("reviewed_at") < c), labels.where(F.col("reviewed_at") >= c)
