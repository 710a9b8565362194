"""Streaming jobs over the invoice change topic.

Each job takes a streaming frame of raw records (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``) -- from Kafka in
production, from landed files offline -- and returns a started
``StreamingQuery``. Every job keeps a checkpoint, so a stopped query resumes
where it left off:

* append-only outputs go to the Parquet file sink, whose commit log makes
  them exactly-once;
* other outputs go through ``foreachBatch``: a batch only adds a folder of its own,
  which a replay replaces, and readers merge the batches (see ``keyed``).

A write counts only with its success marker, so a job that was stopped at any
point starts the interrupted step again. Re-landed copies of a record share
(partition, offset).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.changes import decode_changes, typed_changes
from tallyline.functions.dates import month_start
from tallyline.operators.changes import VALUE_FIELDS, latest_events, ledger_counts, ledger_delta, utc_instant
from tallyline.operators.model import invoice_features, score
from tallyline.operators.risk import score_against_history
from tallyline.session import materialise
from tallyline.sources.tables import INVOICE_CHANGES, INVOICES
from tallyline.streaming.keyed import POSITION_COLUMNS, KeyedTable
from tallyline.streaming.tables import is_complete, table_exists


def read_change_stream(spark: SparkSession, fmt: str = "kafka", options: dict | None = None,
                       path: str | None = None, glob: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the change topic.

    ``fmt="kafka"`` needs the Kafka connector matching the cluster's Spark
    version and options such as ``kafka.bootstrap.servers``, ``subscribe``
    and ``startingOffsets``. Any file format reads landed records with the
    same columns from ``path`` (optionally filtered by ``glob``).
    """
    reader = spark.readStream.format(fmt)
    if fmt != "kafka":
        reader = reader.schema(INVOICE_CHANGES)
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if options:
        reader = reader.options(**options)
    return reader.load(path) if path else reader.load()


def _start(writer, path: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(path) if path else writer.start()


def write_stream(df: DataFrame, fmt: str = "console", checkpoint: str | None = None, trigger: dict | None = None,
                 path: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Start any streaming frame on a sink. A durable sink (files, tables)
    requires a checkpoint, or every restart would replay the topic from the
    start; console and memory sinks may run without one."""
    durable = fmt not in ("console", "memory")
    if durable and not checkpoint:
        raise ValueError(f"a {fmt} sink needs a checkpoint location")
    w = df.writeStream.format(fmt).outputMode(output_mode)
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    if fmt == "memory":
        w = w.queryName(path or "stream_rows")
        path = None
    return _start(w, path if durable else None, trigger)


def decode_stream(records: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None,
                  fmt: str = "parquet") -> StreamingQuery:
    """Decode every record into flat invoice columns and append them to a sink,
    each (partition, offset) once. Only the decoded columns are shuffled."""
    rows = decode_changes(records).dropDuplicates(["partition", "offset"])
    w = rows.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    return _start(w, sink if fmt not in ("console", "memory") else None, trigger)


# Replica -------------------------------------------------------------------

REPLICA = T.StructType([*INVOICES.fields, T.StructField("deleted_at", T.TimestampType())])


def replica_table(root: str, range_size: int = 1 << 20) -> KeyedTable:
    """The replica's rows by invoice. A deleted invoice keeps a marker, a row with ``deleted_at``, so that
    older records of it that are read later don't bring it back."""
    return KeyedTable(root, REPLICA, ("invoice_id",), range_size=range_size)


def _start_replica(table: KeyedTable, snapshot: DataFrame) -> None:
    table.start(snapshot.select("invoice_id", *VALUE_FIELDS).withColumn("deleted_at", F.lit(None).cast("timestamp")))


def _replica_rows(latest: DataFrame) -> DataFrame:
    return latest.select("invoice_id", *VALUE_FIELDS, F.when(F.col("kind") == "delete", F.col("arrival_ts")).alias("deleted_at"),
                         F.col("partition").alias("pos_partition"), F.col("offset").alias("pos_offset"))


def read_replica(spark: SparkSession, root: str) -> DataFrame:
    """The live rows of the replica."""
    return replica_table(root).read(spark).where(F.col("deleted_at").isNull()).select("invoice_id", *VALUE_FIELDS)


def replica_stream(records: DataFrame, snapshot: DataFrame, root: str, checkpoint: str,
                   range_size: int = 1 << 20, trigger: dict | None = None) -> StreamingQuery:
    """Keep a replica of the invoice table by applying the change stream.

    The snapshot is written once. Each micro-batch is typed, reduced to the latest event per
    invoice and appended, so it writes as many rows as it touches invoices. Tombstones and
    malformed records are skipped.
    """
    table = replica_table(root, range_size)
    _start_replica(table, snapshot)

    def each(batch: DataFrame, batch_id: int) -> None:
        table.append(_replica_rows(latest_events(typed_changes(batch))), batch_id)

    w = records.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _start(w, None, trigger)


def compact_replica(spark: SparkSession, root: str, as_of: dt.datetime, retention: dt.timedelta,
                    range_size: int = 1 << 20) -> int:
    """Fold the replica's changes into a new base and drop markers of invoices deleted before ``as_of - retention`` (UTC).

    Choose a retention longer than records can be late: a record of a dropped invoice that is
    older than its delete would bring it back.
    """
    expired = F.col("deleted_at") < utc_instant(as_of - retention)
    return replica_table(root, range_size).fold(spark, ~F.coalesce(expired, F.lit(False)))


# Live ledger ---------------------------------------------------------------

LEDGER_STATE = T.StructType([
    T.StructField("business_id", T.LongType()),
    T.StructField("null_role", T.StringType()),
    T.StructField("issue_date_yearmonth", T.DateType()),
    T.StructField("d_issued", T.DecimalType(23, 2)),
    T.StructField("d_received", T.DecimalType(23, 2)),
    T.StructField("dn_issued", T.LongType()),
    T.StructField("dn_received", T.LongType()),
])
LEDGER_DELTAS = T.StructType(list(LEDGER_STATE.fields) + [T.StructField("batch_id", T.LongType())])
LEDGER_BASE = T.StructType(list(LEDGER_STATE.fields) + [T.StructField("upto_batch", T.LongType())])


def _current_base(spark: SparkSession, base_root: str) -> tuple[int, DataFrame]:
    """The newest base version and the last batch it includes."""
    versions = spark.read.schema(LEDGER_BASE).parquet(base_root)
    found = sorted((r[0] for r in versions.select("upto_batch").distinct().collect()), reverse=True)
    upto = next((v for v in found if is_complete(spark, f"{base_root}/upto_batch={v}")), -1)
    return upto, versions.where(F.col("upto_batch") == upto).select(*LEDGER_STATE.names)


def _ledger_parts(spark: SparkSession, root: str) -> DataFrame:
    """The newest base version plus the deltas of later batches, in delta form."""
    upto, rows = _current_base(spark, f"{root}/base")
    if not table_exists(spark, f"{root}/deltas"):
        return rows
    deltas = spark.read.schema(LEDGER_DELTAS).parquet(f"{root}/deltas")
    return rows.unionByName(deltas.where(F.col("batch_id") > upto).select(*LEDGER_STATE.names))


def compact_live_ledger(spark: SparkSession, root: str) -> int:
    """Fold the deltas written so far into a new base version.

    The new base is written under ``base/upto_batch=K`` (K = the last batch it
    includes); readers take the newest version and only the deltas after it,
    so a running stream keeps working, and a failed compaction leaves the old
    version in use. Older versions and folded deltas are left for the
    table's retention policy. Returns K.
    """
    if not table_exists(spark, f"{root}/deltas"):
        return _current_base(spark, f"{root}/base")[0]  # No batch has run yet.
    deltas = spark.read.schema(LEDGER_DELTAS).parquet(f"{root}/deltas")
    last = deltas.agg(F.max("batch_id")).first()[0]
    upto, base = _current_base(spark, f"{root}/base")
    if last is None or last <= upto:
        return upto
    parts = base.unionByName(deltas.where((F.col("batch_id") > upto) & (F.col("batch_id") <= last))
                             .select(*LEDGER_STATE.names))
    folded = (parts.groupBy("business_id", "null_role", "issue_date_yearmonth")
              .agg(*[F.sum(c).cast(t).alias(c) for c, t in (("d_issued", "decimal(23,2)"),
                                                             ("d_received", "decimal(23,2)"),
                                                             ("dn_issued", "bigint"), ("dn_received", "bigint"))])
              .where((F.col("dn_issued") != 0) | (F.col("dn_received") != 0)
                     | (F.col("d_issued") != 0) | (F.col("d_received") != 0)))
    (folded.hint("rebalance", "issue_date_yearmonth").write.mode("overwrite")
     .partitionBy("issue_date_yearmonth").parquet(f"{root}/base/upto_batch={last}"))
    return last


def _fold(parts: DataFrame) -> DataFrame:
    """Sum base rows and deltas into ledger rows; keys with no invoices left vanish."""
    g = (parts.groupBy("business_id", "null_role", "issue_date_yearmonth")
         .agg(F.sum("d_issued").alias("i"), F.sum("d_received").alias("r"),
              F.sum("dn_issued").alias("ni"), F.sum("dn_received").alias("nr")))
    return g.where(F.col("ni") + F.col("nr") > 0).select(
        "business_id", "null_role",
        F.col("i").cast("decimal(22,2)").alias("total_amount_issued"),
        F.col("r").cast("decimal(22,2)").alias("total_amount_received"),
        F.col("ni").alias("invoices_issued"), F.col("nr").alias("invoices_received"),
        "issue_date_yearmonth")


def live_ledger_stream(records: DataFrame, snapshot: DataFrame, root: str, checkpoint: str,
                       range_size: int = 1 << 20, trigger: dict | None = None) -> StreamingQuery:
    """Keep the monthly ledger current from the change stream.

    Layout under ``root``: ``replica`` (as in ``replica_stream``),
    ``base/upto_batch=K`` (the ledger in delta form including every batch up
    to K; the snapshot's is K = -1, ``compact_live_ledger`` adds newer ones) and
    ``deltas/batch_id=N``: the business-months that a micro-batch changes, the previous
    version of each touched invoice retracted and the new one added. Both are partitioned by
    month. A batch looks up the touched invoices in the replica as earlier batches left
    it, writes its delta and then appends to the replica, so every step is safe to repeat.
    """
    spark = records.sparkSession
    table, base_root = replica_table(f"{root}/replica", range_size), f"{root}/base"
    _start_replica(table, snapshot)
    state_cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_STATE.fields]
    if not is_complete(spark, f"{base_root}/upto_batch=-1"):
        (ledger_counts(snapshot).select(*state_cols).hint("rebalance", "issue_date_yearmonth")
         .write.mode("overwrite").partitionBy("issue_date_yearmonth").parquet(f"{base_root}/upto_batch=-1"))

    def each(batch: DataFrame, batch_id: int) -> None:
        delta_path = f"{root}/deltas/batch_id={batch_id}"
        events = materialise(_replica_rows(latest_events(typed_changes(batch))))
        if not is_complete(spark, delta_path):
            previous = materialise(table.lookup(events, batch_id))
            new = table.winners(previous.unionByName(events)).select(
                "invoice_id", F.when(F.col("deleted_at").isNotNull(), "delete").otherwise("update").alias("kind"), *VALUE_FIELDS)
            old = previous.where(F.col("deleted_at").isNull()).select("invoice_id", *VALUE_FIELDS)
            (ledger_delta(old, new).select(*state_cols).write.mode("overwrite")
             .partitionBy("issue_date_yearmonth").parquet(delta_path))
        table.append(events, batch_id)

    w = records.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return _start(w, None, trigger)


LIVE_LEDGER_COLUMNS = ["business_id", "issue_date_yearmonth", "total_amount_issued", "total_amount_received"]


def read_live_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The live ledger in the monthly ledger's columns: the newest base and later deltas, added up."""
    return _fold(_ledger_parts(spark, root)).select(*LIVE_LEDGER_COLUMNS)


def read_ledger_base(spark: SparkSession, root: str) -> DataFrame:
    """What the newest base of the live ledger holds, without later deltas."""
    return _fold(_current_base(spark, f"{root}/base")[1]).select(*LIVE_LEDGER_COLUMNS)


# Windowed counts -----------------------------------------------------------

HEARTBEAT = T.StructType([T.StructField("timestamp", T.TimestampType())])


def hourly_new_invoices_stream(records: DataFrame, sink: str, checkpoint: str,
                               heartbeats: DataFrame | None = None, trigger: dict | None = None,
                               lateness: str = "10 minutes") -> StreamingQuery:
    """Newly created invoices per hour of arrival, each window appended once final.

    Records are deduplicated on (partition, offset) within the watermark,
    counted per (hour, invoice), then per hour: distinct invoices and
    records. ``heartbeats`` (frames with only ``timestamp``) advance the
    watermark when the topic is idle, so the last windows are emitted too.
    """
    typed = typed_changes(records).select("partition", "offset", "kind", "invoice_id",
                                          F.col("arrival_ts").alias("ts"))
    if heartbeats is not None:
        beat = heartbeats.select(F.lit(None).cast("int").alias("partition"),
                                 F.lit(None).cast("bigint").alias("offset"),
                                 F.lit("heartbeat").alias("kind"), F.lit(None).cast("bigint").alias("invoice_id"),
                                 F.col("timestamp").alias("ts"))
        typed = typed.unionByName(beat)
    # Deduplicate before filtering on the kind: a filter placed directly on
    # the watermarked frame would be pushed below the watermark and hide the
    # heartbeats from it.
    creates = (typed.withWatermark("ts", lateness)
               .dropDuplicatesWithinWatermark(["partition", "offset"])
               .where(F.col("kind") == "create"))
    per_invoice = (creates.groupBy(F.window("ts", "1 hour").alias("w"), "invoice_id")
                   .agg(F.count(F.lit(1)).alias("n")))
    per_hour = (per_invoice.groupBy(F.window(F.window_time("w"), "1 hour").alias("h"))
                .agg(F.count(F.lit(1)).alias("new_invoices"), F.sum("n").alias("records")))
    out = per_hour.select(F.col("h.start").alias("window_start"), F.col("h.end").alias("window_end"),
                          "new_invoices", "records")
    w = out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _start(w, sink, trigger)


# First records -------------------------------------------------------------

def first_changes(batch: DataFrame, kinds: tuple[str, ...], keys: list[str]) -> DataFrame:
    """Typed records of the given kinds in one micro-batch, the one with the
    smallest (partition, offset) for each of the ``keys``."""
    typed = typed_changes(batch).where(F.col("kind").isin(*kinds))
    first = typed.groupBy(*keys).agg(
        F.min_by(F.struct(*typed.columns), F.struct("partition", "offset")).alias("r")).select("r.*")
    return first.withColumnsRenamed({"partition": "pos_partition", "offset": "pos_offset"})


def _append_first(records: DataFrame, table: KeyedTable, kinds: tuple[str, ...], derive: Callable[[DataFrame], DataFrame],
                  checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Append what ``derive`` makes of the first record of each key in a micro-batch. A record that is sent again
    is a candidate too; readers take the first one by position, whichever was read first."""
    def each(batch: DataFrame, batch_id: int) -> None:
        table.append(derive(first_changes(batch, kinds, list(table.keys))), batch_id)

    return _start(records.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint), None, trigger)


def created_table(root: str) -> KeyedTable:
    """Created invoices as their first create record has them."""
    return KeyedTable(root, INVOICES, ("invoice_id",), last_counts=False)


def kpi_stream(records: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the created invoices from which ``read_kpis`` counts: an amount that turns out to belong to
    an earlier record than the one read first is corrected in every total."""
    return _append_first(records, created_table(root), ("create",), lambda created: created, checkpoint, trigger)


def read_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Running count and issued/received totals per business and month over created invoices."""
    roles = F.array(
        F.struct(F.col("issuer_id").alias("business_id"), F.lit(True).alias("issued")),
        F.struct(F.col("receiver_id").alias("business_id"), F.lit(False).alias("issued")))
    rows = created_table(root).read(spark).select(
        month_start("issue_date").alias("issue_date_yearmonth"), "amount_usd", F.inline(roles)).where(F.col("business_id").isNotNull())
    zero = F.lit(0).cast("decimal(12,2)")
    return rows.groupBy("business_id", "issue_date_yearmonth").agg(
        F.count_if("issued").alias("invoices_issued"),
        F.sum(F.when(F.col("issued"), F.col("amount_usd")).otherwise(zero)).alias("total_issued"),
        F.count_if(~F.col("issued")).alias("invoices_received"),
        F.sum(F.when(~F.col("issued"), F.col("amount_usd")).otherwise(zero)).alias("total_received"))


# Notices -------------------------------------------------------------------

CHANGE_NOTICES = T.StructType([
    T.StructField("invoice_id", T.LongType()),
    T.StructField("lsn", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("issue_date", T.TimestampNTZType()),
    T.StructField("amount_usd", T.DecimalType(12, 2)),
    T.StructField("notice_ts", T.TimestampType()),
    T.StructField("parties", T.ArrayType(T.StructType([
        T.StructField("role", T.StringType()), T.StructField("business_id", T.LongType())]))),
])


def _parties() -> Column:
    """The non-NULL parties of an invoice with their roles; a self-invoice has two."""
    roles = [F.when(F.col(c).isNotNull(), F.struct(F.lit(role).alias("role"), F.col(c).alias("business_id")))
             for role, c in (("issuer", "issuer_id"), ("receiver", "receiver_id"))]
    return F.array_compact(F.array(*roles))


def notices_table(root: str) -> KeyedTable:
    return KeyedTable(root, CHANGE_NOTICES, ("invoice_id", "lsn"), last_counts=False)


def notices_stream(records: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Notices to the parties of each created or updated invoice, appended to a table.

    A change is identified by (invoice_id, lsn); re-sent copies repeat both, and
    only its first record notifies.
    """
    def noticed(changes: DataFrame) -> DataFrame:
        return changes.withColumns({"status": F.col("kind"), "notice_ts": F.col("arrival_ts"), "parties": _parties()})

    return _append_first(records, notices_table(root), ("create", "update"), noticed, checkpoint, trigger)


def read_notices(spark: SparkSession, root: str) -> DataFrame:
    """One notice per change and party."""
    return notices_table(root).read(spark).select("*", F.inline("parties")).select(
        "invoice_id", "lsn", "role", "business_id", "status", "issue_date", "amount_usd", "notice_ts")


# Risk scoring --------------------------------------------------------------

RULE_SCORES = T.StructType([
    T.StructField("invoice_id", T.LongType()),
    T.StructField("issuer_id", T.LongType()),
    T.StructField("amount_usd", T.DecimalType(12, 2)),
    T.StructField("history_count", T.LongType()),
    T.StructField("history_total", T.DecimalType(22, 2)),
    T.StructField("risk", T.StringType()),
])
MODEL_SCORES = T.StructType([*RULE_SCORES.fields[:3], T.StructField("fraud_probability", T.DoubleType())])


def _score_table(root: str, columns: T.StructType) -> KeyedTable:
    return KeyedTable(root, columns, ("invoice_id",), last_counts=False)


def _with_scores(created: DataFrame, scores: DataFrame) -> DataFrame:
    return created.select("invoice_id", *POSITION_COLUMNS).join(scores, "invoice_id")


def risk_scoring_stream(records: DataFrame, history: DataFrame, root: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Score each newly created invoice against a static per-issuer history.

    ``history`` (issuer_id, history_count, history_total) should be a
    materialised table: every micro-batch reads it again.
    """
    def scored(created: DataFrame) -> DataFrame:
        created = materialise(created)
        return _with_scores(created, score_against_history(created.select("invoice_id", "issuer_id", "amount_usd"), history))

    return _append_first(records, _score_table(root, RULE_SCORES), ("create",), scored, checkpoint, trigger)


def model_scoring_stream(records: DataFrame, invoices: DataFrame, customers: DataFrame, model: PipelineModel,
                         root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Fraud probability of each newly created invoice by a fitted ``model``.

    Its features come from the create record and, as history, from the given
    ``invoices`` and ``customers``, so the cut into micro-batches changes no score.
    """
    def scored(created: DataFrame) -> DataFrame:
        created = materialise(created)
        probabilities = score(model, invoice_features(invoices, customers, new=created))
        return created.join(probabilities, "invoice_id")

    return _append_first(records, _score_table(root, MODEL_SCORES), ("create",), scored, checkpoint, trigger)


def read_scores(spark: SparkSession, root: str, columns: T.StructType = RULE_SCORES) -> DataFrame:
    """The score of each created invoice by its first create record."""
    return _score_table(root, columns).read(spark).select(*columns.names)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` and surface its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
