"""Keyed tables that micro-batches append to and readers merge.

Each row comes from a record of a topic and keeps that record's position. Of all
rows of a key, the one with the last position counts (a replica of a table), or
the one with the first (what was created, whatever is sent again later). As
positions decide, neither the order in which records are read nor the cut into
micro-batches changes the merged table, and a repeated batch changes nothing.

Layout under the table's root:

* ``base/version=V``: one row per key, partitioned by ranges of the id, so that
  looking up a few keys reads few files;
* ``versions``: a row for each base that is complete, with the last batch folded in;
* ``changes/batch_id=N``: what a micro-batch added. A batch writes nothing else.

A base is written beside the old one and counts from when its version is added,
so a fold that is stopped midway leaves the table as it was, and the stream goes on
meanwhile. A table belongs to one stream and its checkpoint, as batches count up.
Bases and changes that are no longer read stay until the storage's own retention
policy removes them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.session import materialise
from tallyline.streaming.tables import is_complete, table_exists, write_batch

ID_RANGE = "id_range"
VERSIONS = T.StructType([T.StructField("version", T.LongType()), T.StructField("upto_batch", T.LongType())])
POSITION = [T.StructField("pos_partition", T.IntegerType()), T.StructField("pos_offset", T.LongType())]
POSITION_COLUMNS = [f.name for f in POSITION]


@dataclass(frozen=True)
class KeyedTable:
    """``columns`` are the keys, an integer id first, and the values; POSITION is added to them."""

    root: str
    columns: T.StructType
    keys: tuple[str, ...]
    last_counts: bool = True
    range_size: int = 1 << 20

    @property
    def schema(self) -> T.StructType:
        return T.StructType([*self.columns.fields, *POSITION])

    def with_range(self, rows: DataFrame) -> DataFrame:
        """Ids grow with time, so a batch's keys lie in few ranges."""
        return rows.withColumn(ID_RANGE, F.floor(F.col(self.keys[0]) / F.lit(self.range_size)).cast("bigint"))

    def winners(self, rows: DataFrame) -> DataFrame:
        """The row of each key whose position counts."""
        pick = F.max_by if self.last_counts else F.min_by
        return rows.groupBy(*self.keys).agg(pick(F.struct(*self.schema.names), F.struct(*POSITION_COLUMNS)).alias("w")).select("w.*")

    def _same_key(self, a: DataFrame, b: DataFrame) -> list[Column]:
        return [a[k].eqNullSafe(b[k]) for k in self.keys]

    def version(self, spark: SparkSession) -> tuple[int, int] | None:
        """Number of the newest base and the last batch that it includes (-1: none yet); None without a base."""
        path = f"{self.root}/versions"
        if not table_exists(spark, path):
            return None
        newest = spark.read.schema(VERSIONS).parquet(path).agg(F.max(F.struct(*VERSIONS.names)).alias("v")).first().v
        return newest and (newest.version, newest.upto_batch)

    def start(self, rows: DataFrame) -> None:
        """Make ``rows`` the first base, before any record of the topic, unless there is one."""
        if self.version(rows.sparkSession) is None:
            first = {"pos_partition": F.lit(-1), "pos_offset": F.lit(-1).cast("bigint")}
            self._write_base(rows.withColumns(first), 0, -1)

    def _write_base(self, rows: DataFrame, version: int, upto: int) -> None:
        spark = rows.sparkSession
        (self.with_range(rows.select(*self.schema.names)).hint("rebalance", ID_RANGE).sortWithinPartitions(ID_RANGE, *self.keys)
         .write.mode("overwrite").partitionBy(ID_RANGE).parquet(f"{self.root}/base/version={version}"))
        spark.createDataFrame([(version, upto)], VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.root}/versions")

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's rows; a repeated batch replaces what it added before."""
        write_batch(rows.select(*self.schema.names), f"{self.root}/changes", batch_id)

    def _changes(self, spark: SparkSession, version: tuple[int, int] | None, before: int | None = None) -> DataFrame:
        """Changes that are not in the base of ``version``."""
        path, schema = f"{self.root}/changes", T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        rows = spark.read.schema(schema).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], schema)
        rows = rows if version is None else rows.where(F.col("batch_id") > version[1])
        return rows if before is None else rows.where(F.col("batch_id") < before)

    def _base(self, spark: SparkSession, version: tuple[int, int]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField(ID_RANGE, T.LongType())])
        return spark.read.schema(schema).parquet(f"{self.root}/base/version={version[0]}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The merged table. Only changes are grouped by key; the base's other rows stay where they are."""
        version = self.version(spark)
        changed = self.winners(self._changes(spark, version))
        if version is None:
            return changed
        # Read by both joins and for the result, and small next to the base.
        changed, base = materialise(changed), self._base(spark, version).drop(ID_RANGE)
        touched = base.join(changed, self._same_key(base, changed), "left_semi")
        return base.join(changed, self._same_key(base, changed), "left_anti").unionByName(
            self.winners(touched.unionByName(changed)))

    def lookup(self, rows: DataFrame, before: int) -> DataFrame:
        """The table's rows with the keys of ``rows``, as batches before ``before`` left them. Of
        the base, only the id ranges that hold such keys are read."""
        spark, version = rows.sparkSession, self.version(rows.sparkSession)
        found = self._changes(spark, version, before).drop("batch_id")
        found = found.join(rows, self._same_key(found, rows), "left_semi")
        if version is not None:
            base, wanted = self._base(spark, version), self.with_range(rows.select(*self.keys))
            held = base.join(wanted, [base[ID_RANGE] == wanted[ID_RANGE], *self._same_key(base, wanted)], "left_semi")
            found = found.unionByName(held.drop(ID_RANGE))
        return self.winners(found)

    def fold(self, spark: SparkSession, keep: Column | None = None) -> int:
        """Write a new base with all finished batches and without the rows that ``keep`` rejects. Later reads and
        batches only use it and newer changes. Without anything to fold, nothing is written. Returns the last folded batch."""
        version = self.version(spark)
        number, upto = version or (-1, -1)
        last = self._changes(spark, version).agg(F.max("batch_id")).first()[0]
        if last is not None and not is_complete(spark, f"{self.root}/changes/batch_id={last}"):
            last -= 1  # It is still being written; those before it are finished.
        last = upto if last is None else max(last, upto)
        if last == upto and (keep is None or version is None or self._base(spark, version).where(~keep).isEmpty()):
            return upto
        rows = self._changes(spark, version, last + 1).drop("batch_id")
        if version is not None:
            rows = self._base(spark, version).drop(ID_RANGE).unionByName(rows)
        folded = self.winners(rows)
        self._write_base(folded if keep is None else folded.where(keep), number + 1, last)
        return last
