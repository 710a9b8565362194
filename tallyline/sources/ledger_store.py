"""The exported ledger: month-partitioned Parquet under one root.

Layout: ``<root>/issue_date_yearmonth=YYYY-MM-01/part-*.parquet``, one level
of month folders, so the whole root reads back as one table with partition
pruning on the month. The optional business layout adds a second level,
``business_bucket=B``, so that a read for one business opens one bucket per
month.

Overwrites target whole month folders: re-running a month replaces it,
other months are untouched, and a month that has become empty is cleared.
Plain Parquet overwrites are not atomic, so one writer per root is assumed
and a failed run is simply re-run. Writes use the ``rebalance`` hint, so
adaptive execution sizes the files and splits a skewed month over several
tasks instead of funnelling it into one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tallyline.functions.dates import date_literal, months_between
from tallyline.session import materialise
from tallyline.sources.tables import LEDGER

MONTH = "issue_date_yearmonth"
BUCKET = "business_bucket"

LEDGER_BY_BUSINESS = T.StructType([
    T.StructField("business_id", T.LongType()),
    T.StructField("total_amount_issued", T.DecimalType(22, 2)),
    T.StructField("total_amount_received", T.DecimalType(22, 2)),
    T.StructField(MONTH, T.DateType()),
    T.StructField(BUCKET, T.IntegerType()),
])


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists; a file listing, no job."""
    try:
        spark.read.format("text").load(path).schema
        return True
    except AnalysisException:
        return False


def month_path(root: str, month: dt.date) -> str:
    return f"{root.rstrip('/')}/{MONTH}={month.isoformat()}"


def write_ledger(ledger: DataFrame, root: str) -> None:
    """Write (replace) the whole export root, partitioned by month."""
    ledger.hint("rebalance", MONTH).write.mode("overwrite").partitionBy(MONTH).parquet(root)


def overwrite_month(ledger: DataFrame, root: str, month: dt.date) -> None:
    """Replace one month's folder with the ledger rows of that month.

    Writing to the month's own path replaces exactly that month, even when
    the month has no rows any more; the other months stay as they are.
    """
    rows = ledger.where(F.col(MONTH) == date_literal(month)).drop(MONTH)
    rows.hint("rebalance").write.mode("overwrite").parquet(month_path(root, month))


def clear_month(spark: SparkSession, root: str, month: dt.date, schema: T.StructType,
                partition_cols: tuple[str, ...] = ()) -> None:
    """Empty one month's folder, keeping the root readable.

    An empty frame written over the month's path replaces its contents; with
    ``partition_cols`` nothing but the commit marker is left, so the folder
    depth stays consistent for partition discovery. A month that has no
    folder is already clear and costs only a listing.
    """
    if not folder_exists(spark, month_path(root, month)):
        return
    body = T.StructType([f for f in schema.fields if f.name != MONTH])
    writer = spark.createDataFrame([], body).write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(month_path(root, month))


def refresh_months(ledger: DataFrame, root: str, first_month: dt.date, last_month: dt.date) -> None:
    """Refresh or backfill the months ``first_month .. last_month`` from one ledger pass.

    The ledger is checkpointed once, written with dynamic partition
    overwrite (so only its months are replaced), and every requested month
    without rows is then cleared. Months outside the range are untouched and
    a rerun writes the same data.
    """
    spark = ledger.sparkSession
    in_range = (F.col(MONTH) >= date_literal(first_month)) & (F.col(MONTH) <= date_literal(last_month))
    ledger = materialise(ledger.where(in_range))
    present = {r[0] for r in ledger.select(MONTH).distinct().collect()}
    (ledger.hint("rebalance", MONTH).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(root))
    for month in months_between(first_month, last_month):
        if month not in present:
            clear_month(spark, root, month, LEDGER)


def read_ledger(spark: SparkSession, root: str, months: list[dt.date] | None = None,
                business_id: int | None = None, view: str | None = None) -> DataFrame:
    """Read the export with a declared schema, pruned to ``months`` and one business.

    The month filter prunes partition folders; the business filter is pushed
    into the Parquet scan. With ``view`` the result is registered as a
    temporary view for ad hoc SQL.
    """
    df = spark.read.schema(LEDGER).parquet(root).select(*LEDGER.names)
    if months is not None:
        df = df.where(F.col(MONTH).isin([date_literal(m) for m in months]))
    if business_id is not None:
        df = df.where(F.col("business_id") == F.lit(business_id).cast("bigint"))
    if view:
        df.createOrReplaceTempView(view)
    return df


def with_bucket(ledger: DataFrame, buckets: int) -> DataFrame:
    """Add ``business_bucket`` = non-negative remainder of the id by ``buckets``."""
    return ledger.withColumn(BUCKET, F.pmod(F.col("business_id"), F.lit(buckets)).cast("int"))


def write_ledger_by_business(ledger: DataFrame, root: str, buckets: int,
                             months: list[dt.date] | None = None) -> None:
    """Write the ledger partitioned by month and business bucket.

    One task writes each (month, bucket) folder, rows sorted by business id,
    so a file's min/max statistics skip most of it for a single business.
    Without ``months`` the whole root is replaced; with ``months`` those
    months are first cleared, so no stale bucket survives, then appended.
    """
    spark = ledger.sparkSession
    out = (with_bucket(ledger, buckets)
           .repartition(MONTH, BUCKET)
           .sortWithinPartitions(MONTH, BUCKET, "business_id"))
    if months is None:
        out.write.mode("overwrite").partitionBy(MONTH, BUCKET).parquet(root)
        return
    out = out.where(F.col(MONTH).isin([date_literal(m) for m in months]))
    for month in months:
        clear_month(spark, root, month, LEDGER_BY_BUSINESS, (BUCKET,))
    out.write.mode("append").partitionBy(MONTH, BUCKET).parquet(root)


def read_ledger_by_business(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LEDGER_BY_BUSINESS).parquet(root)
