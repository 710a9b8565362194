"""Payment status of invoices, kept current as payments arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyline.session import materialise
from tallyline.streaming.keyed import KeyedTable
from tallyline.streaming.tables import write_batch

STATUS = T.StructType([
    T.StructField("invoice_id", T.LongType()),
    T.StructField("issuer_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("amount_usd", T.DecimalType(12, 2)),
    T.StructField("payments", T.LongType()),
    T.StructField("paid_amount", T.DecimalType(22, 2)),
    T.StructField("last_paid_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
])
NOTICES = T.StructType([
    T.StructField("invoice_id", T.LongType()),
    T.StructField("role", T.StringType()),
    T.StructField("business_id", T.LongType()),
    T.StructField("old_status", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("paid_amount", T.DecimalType(22, 2)),
])


def payment_status(paid: Column, amount: Column) -> Column:
    """Credit notes are settled without a payment."""
    return F.when(paid >= amount, "settled").when(paid > 0, "partly_paid").otherwise("open")


def status_table(root: str, range_size: int = 1 << 20) -> KeyedTable:
    """Rows by invoice; a batch's number is the position of its rows, so the latest batch counts."""
    return KeyedTable(f"{root}/status", STATUS, ("invoice_id",), range_size=range_size)


def payment_status_stream(payments: DataFrame, invoices: DataFrame, root: str, checkpoint: str,
                          range_size: int = 1 << 20, trigger: dict | None = None) -> StreamingQuery:
    """Keep each invoice's payment status and notify its parties when it changes.

    The stream's state has the ids of the payments that were counted and each invoice's
    totals; its checkpoint restores both, so a restart counts no payment twice. A micro-batch
    gets the new totals of the invoices that it pays, compares their status with the one that
    earlier batches left, and appends the new rows (``status``) and a notice for each party of an invoice
    whose status is another one (``notices``). Totals don't depend on the order of payments. Which changes
    are noticed depends on the batches: what happens within one counts as one change.
    """
    table = status_table(root, range_size)
    nothing = F.lit(0).cast("decimal(22,2)")
    table.start(invoices.select(
        "invoice_id", "issuer_id", "receiver_id", "amount_usd", F.lit(0).cast("long").alias("payments"), nothing.alias("paid_amount"),
        F.lit(None).cast("timestamp_ntz").alias("last_paid_at"), payment_status(nothing, F.col("amount_usd")).alias("status")))
    totals = payments.where(F.col("invoice_id").isNotNull()).dropDuplicates(["payment_id"]).groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount_usd").alias("paid_amount"), F.max("paid_at").alias("last_paid_at"))

    def each(batch: DataFrame, batch_id: int) -> None:
        paid = materialise(batch)
        before = table.lookup(paid, batch_id).select("invoice_id", "issuer_id", "receiver_id", "amount_usd", F.col("status").alias("old_status"))
        # Invoices that don't exist have no row before and get none.
        after = materialise(before.join(paid, "invoice_id").withColumns({
            "status": payment_status(F.col("paid_amount"), F.col("amount_usd")),
            "pos_partition": F.lit(0), "pos_offset": F.lit(batch_id).cast("long")}))
        roles = F.array(*[F.struct(F.lit(role).alias("role"), F.col(c).alias("business_id"))
                          for role, c in (("issuer", "issuer_id"), ("receiver", "receiver_id"))])
        changed = after.where(F.col("status") != F.col("old_status")).select("*", F.inline(roles))
        write_batch(changed.where(F.col("business_id").isNotNull()).select(*NOTICES.names), f"{root}/notices", batch_id)
        table.append(after, batch_id)

    writer = totals.writeStream.foreachBatch(each).outputMode("update").option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_payment_status(spark: SparkSession, root: str) -> DataFrame:
    return status_table(root).read(spark).select("invoice_id", "payments", "paid_amount", "last_paid_at", "status")


def read_status_notices(spark: SparkSession, root: str) -> DataFrame:
    """All notices with the number of their micro-batch."""
    return spark.read.schema(T.StructType([*NOTICES.fields, T.StructField("batch_id", T.LongType())])).parquet(f"{root}/notices")
