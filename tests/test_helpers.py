"""Library helpers without a job of their own."""

from pyspark.sql import functions as F

from tallyline.functions.profiles import parse_doc
from tallyline.operators.activity import lookup_ids, lookup_invoices
from tallyline.operators.enrich import join_json_source
from tallyline.sources.tables import read_invoices, read_profiles
from tallyline.streaming.jobs import run_to_end, write_stream


def test_lookup_by_frame_matches_list(spark, small_dir):
    inv = read_invoices(spark, small_dir)
    ids = [r.invoice_id for r in inv.orderBy("invoice_id").limit(3).collect()] + [99, -1]
    wanted = spark.createDataFrame([(i,) for i in ids + ids[:1]], "invoice_id bigint")
    by_frame = sorted(map(tuple, lookup_invoices(inv, wanted).collect()))
    by_list = sorted(map(tuple, lookup_ids(inv, ids).collect()))
    assert by_frame == by_list and len(by_frame) == 3


def test_json_source_joined_without_fan_out(spark, small_dir):
    inv = read_invoices(spark, small_dir)
    records = read_profiles(spark, small_dir).where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.try_variant_get(parse_doc("doc"), "$.employees", "bigint").alias("employees"))
    out = join_json_source(inv, records, "customer_id",
                           [F.count(F.lit(1)).alias("profiles"), F.max("employees").alias("max_employees")])
    assert out.count() == inv.count()
    assert out.where(F.col("profiles").isNotNull()).count() > 0


def test_write_stream_to_memory(spark, small_dir, tmp_path):
    rec = spark.readStream.schema(read_invoices(spark, small_dir).schema).option(
        "pathGlobFilter", "invoices.parquet").parquet(small_dir)
    run_to_end(write_stream(rec.select("invoice_id"), "memory", path="invoice_ids", trigger={"availableNow": True}))
    assert spark.table("invoice_ids").count() == read_invoices(spark, small_dir).count()
