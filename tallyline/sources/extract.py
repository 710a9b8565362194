"""Parallel extraction of the invoice table into a Parquet landing folder.

The source is read as ``partitions`` invoice-id ranges, each its own task:
JDBC sources use Spark's partitioned read (one bounded query per range),
Parquet sources one range-filtered scan per range, which skips row groups by
their min/max statistics. The landing folder is then read back with the
declared schema, so downstream jobs never depend on source type mapping.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.sources.tables import INVOICES


def id_ranges(lo: int, hi: int, partitions: int) -> list[tuple[int, int]]:
    """Half-open ranges covering ``lo .. hi`` inclusive, ``partitions`` of them at most."""
    span = hi - lo + 1
    step = max(1, -(-span // max(1, partitions)))
    return [(start, min(start + step, hi + 1)) for start in range(lo, hi + 1, step)]


def read_jdbc_query(spark: SparkSession, url: str, query: str, props: dict | None = None) -> DataFrame:
    """Run ``query`` inside the database and load its result (one partition)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for k, v in (props or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, lo: int, hi: int, partitions: int,
                     props: dict | None = None) -> DataFrame:
    """Read a database table as ``partitions`` parallel invoice-id range queries."""
    return spark.read.jdbc(url, table, column="invoice_id", lowerBound=lo, upperBound=hi + 1,
                           numPartitions=partitions, properties=props or {})


def read_parquet_ranges(spark: SparkSession, path: str, lo: int, hi: int, partitions: int) -> DataFrame:
    """Read a Parquet invoice table as ``partitions`` range-filtered scans."""
    base = spark.read.schema(INVOICES).parquet(path)
    parts = [base.where((F.col("invoice_id") >= a) & (F.col("invoice_id") < b)) for a, b in id_ranges(lo, hi, partitions)]
    return reduce(DataFrame.unionByName, parts)


def land_invoices(ranges: DataFrame, landing: str) -> DataFrame:
    """Write the extracted rows to ``landing`` and read them back typed."""
    (ranges.select(*[F.col(f.name).cast(f.dataType) for f in INVOICES.fields])
     .write.mode("overwrite").parquet(landing))
    return ranges.sparkSession.read.schema(INVOICES).parquet(landing)


def append_rows(df: DataFrame, target: str, batch_size: int = 10_000, jdbc_table: str | None = None,
                props: dict | None = None) -> None:
    """Append rows to a Parquet folder, or to a database table over JDBC in
    insert batches of ``batch_size``. Errors propagate to the caller."""
    if jdbc_table:
        opts = dict(props or {})
        opts["batchsize"] = str(batch_size)
        df.write.mode("append").jdbc(target, jdbc_table, properties=opts)
    else:
        df.write.mode("append").parquet(target)
