"""A learned fraud model over invoice features, trained with Spark ML.

Features use only the invoice, the customer table and the parties' history
*before* the invoice (strictly earlier issue dates), never review outcomes,
so scoring later invoices cannot see their own verdicts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.changes import ntz_to_micros
from tallyline.operators.risk import earlier_history, earlier_history_for

FEATURES = ["log_amount", "is_credit", "round_100", "round_1000", "no_issuer", "no_receiver", "self_invoice",
            "unknown_issuer", "unknown_receiver", "hour", "day_of_week", "whole_second",
            "issuer_history", "issuer_ratio", "receiver_history", "pair_history"]


def invoice_features(invoices: DataFrame, customers: DataFrame, targets: DataFrame | None = None,
                     new: DataFrame | None = None) -> DataFrame:
    """One row per invoice (or per invoice id in ``targets``, or per row of
    ``new``, invoices that ``invoices`` may not hold yet) with the numeric
    features in ``FEATURES``. Histories of a subset are computed from
    per-day aggregates, without ranking the whole table."""
    pair_key = F.when(F.col("issuer_id").isNotNull() & F.col("receiver_id").isNotNull(),
                      F.xxhash64("issuer_id", "receiver_id"))
    keyed = invoices.withColumn("pair_key", pair_key)
    if new is not None:
        subset = new.select(*invoices.columns).withColumn("pair_key", pair_key)
    else:
        subset = keyed if targets is None else keyed.join(targets.select("invoice_id"), "invoice_id", "left_semi")

    def history(party: str):
        if targets is None and new is None:
            return earlier_history(keyed, party)
        return earlier_history_for(keyed, subset, party)

    iss = history("issuer_id").select(
        "invoice_id", F.col("history_count").alias("ic"), F.col("history_total").alias("it"))
    rec = history("receiver_id").select("invoice_id", F.col("history_count").alias("rc"))
    pair = history("pair_key").select("invoice_id", F.col("history_count").alias("pc"))
    invoices = subset.drop("pair_key")
    ids = customers.select("customer_id").distinct()
    known_i = ids.select(F.col("customer_id").alias("issuer_id"), F.lit(1.0).alias("ki"))
    known_r = ids.select(F.col("customer_id").alias("receiver_id"), F.lit(1.0).alias("kr"))
    j = (invoices.join(iss, "invoice_id").join(rec, "invoice_id").join(pair, "invoice_id")
         .join(known_i, "issuer_id", "left").join(known_r, "receiver_id", "left"))
    amt = F.col("amount_usd").cast("double")
    avg = F.when(F.col("ic") > 0, F.col("it").cast("double") / F.col("ic"))
    return j.select(
        "invoice_id",
        F.log10(F.abs(amt) + F.lit(0.01)).alias("log_amount"),
        (amt < 0).cast("double").alias("is_credit"),
        ((F.col("amount_usd") % 100) == 0).cast("double").alias("round_100"),
        ((F.col("amount_usd") % 1000) == 0).cast("double").alias("round_1000"),
        F.col("issuer_id").isNull().cast("double").alias("no_issuer"),
        F.col("receiver_id").isNull().cast("double").alias("no_receiver"),
        F.coalesce((F.col("issuer_id") == F.col("receiver_id")).cast("double"), F.lit(0.0)).alias("self_invoice"),
        (F.col("issuer_id").isNotNull() & F.col("ki").isNull()).cast("double").alias("unknown_issuer"),
        (F.col("receiver_id").isNotNull() & F.col("kr").isNull()).cast("double").alias("unknown_receiver"),
        F.hour("issue_date").cast("double").alias("hour"),
        F.dayofweek("issue_date").cast("double").alias("day_of_week"),
        (ntz_to_micros(F.col("issue_date")) % 1_000_000 == 0).cast("double").alias("whole_second"),
        F.log1p(F.col("ic").cast("double")).alias("issuer_history"),
        F.coalesce(F.log10((F.abs(amt) + F.lit(0.01)) / (F.abs(avg) + F.lit(0.01))), F.lit(0.0)).alias("issuer_ratio"),
        F.log1p(F.col("rc").cast("double")).alias("receiver_history"),
        F.log1p(F.col("pc").cast("double")).alias("pair_history"),
    )


def fit_fraud_model(training: DataFrame, seed: int = 7) -> PipelineModel:
    """Gradient-boosted trees on ``FEATURES``; ``training`` has a ``label`` column."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=60, maxDepth=3, stepSize=0.1,
                        subsamplingRate=0.8, seed=seed)
    return Pipeline(stages=[assembler, gbt]).fit(training)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``invoice_id`` and the model's fraud probability."""
    out = model.transform(features)
    return out.select("invoice_id", vector_to_array("probability")[1].alias("fraud_probability"))
