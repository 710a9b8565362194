"""Scoring created invoices on the stream with a fitted model."""

from pyspark.sql import functions as F

from tallyline.plans import streams
from tallyline.plans.changes import typed_change_log


def test_each_created_invoice_gets_one_probability(spark, small_dir):
    scored = streams.model_scoring_stream(spark, small_dir).collect()
    created = typed_change_log(spark, small_dir).where(F.col("kind") == "create").select("invoice_id").distinct()
    assert sorted(r.invoice_id for r in scored) == sorted(r.invoice_id for r in created.collect())
    assert scored and all(0 <= r.fraud_probability <= 1 for r in scored)
