"""Batch operators over the typed change log of the invoice table.

Every operator here works from the *latest event per invoice* rather than
from a full comparison of table versions: the change log is small next to the
table, so the big snapshot is only anti/semi-joined on the touched keys
(which adaptive execution broadcasts when they are small) and never
re-shuffled as a whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.changes import TYPED_ENVELOPE, message_text, typed_changes
from tallyline.functions.dates import month_start
from tallyline.operators.ledger import monthly_ledger, role_rows
from tallyline.functions.text import is_json_object
from tallyline.session import materialise

APPLIED_KINDS = ("create", "update", "snapshot", "delete")
VALUE_FIELDS = ["issue_date", "issuer_id", "receiver_id", "amount_usd"]


def typed_log(records: DataFrame) -> DataFrame:
    """Typed change records, each once. Copies of a record are equal, so they
    are removed after typing, when the rows are small."""
    return typed_changes(records).distinct()


def latest_events(changes: DataFrame, before: dt.datetime | None = None) -> DataFrame:
    """Per invoice the applicable event with the largest (partition, offset).

    ``before`` (a UTC wall-clock time) keeps only records that arrived
    strictly before that instant. Returns ``invoice_id``, ``kind``, the typed columns and the
    deciding record's ``partition``, ``offset`` and ``arrival_ts``.
    """
    ev = changes.where(F.col("kind").isin(*APPLIED_KINDS))
    if before is not None:
        ev = ev.where(F.col("arrival_ts") < utc_instant(before))
    latest = ev.groupBy("invoice_id").agg(F.max_by(
        F.struct("kind", *VALUE_FIELDS, "partition", "offset", "arrival_ts"), F.struct("partition", "offset")).alias("e"))
    return latest.select("invoice_id", "e.*")


def apply_changes(snapshot: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply latest events to a snapshot: deletes remove, others replace or add."""
    untouched = snapshot.join(latest.select("invoice_id"), "invoice_id", "left_anti")
    upserts = latest.where(F.col("kind") != "delete").select("invoice_id", *VALUE_FIELDS)
    return untouched.select("invoice_id", *VALUE_FIELDS).unionByName(upserts)


def materialised_latest(records: DataFrame, before: dt.datetime | None = None) -> DataFrame:
    """The latest event per invoice, written once: it is small next to the
    records, and the jobs below read it more than once."""
    return materialise(latest_events(typed_log(records), before))


def replica(snapshot: DataFrame, records: DataFrame, before: dt.datetime | None = None) -> DataFrame:
    """The invoice table after applying the change records (up to ``before``)."""
    return apply_changes(snapshot, materialised_latest(records, before))


def _same_row(a: str, b: str) -> Column:
    return F.struct(*[F.col(f"{a}.{c}") for c in VALUE_FIELDS]).eqNullSafe(
        F.struct(*[F.col(f"{b}.{c}") for c in VALUE_FIELDS]))


def capture_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Create, update and delete rows that turn snapshot ``old`` into ``new``.

    A full outer join on the key; rows equal in every column (NULL equal to
    NULL) give nothing. Deletes carry only the id.
    """
    o, n = old.alias("o"), new.alias("n")
    j = o.join(n, F.col("o.invoice_id") == F.col("n.invoice_id"), "full")
    kind = (F.when(F.col("o.invoice_id").isNull(), "create")
            .when(F.col("n.invoice_id").isNull(), "delete")
            .when(~_same_row("o", "n"), "update"))
    out = j.select(kind.alias("kind"),
                   F.coalesce("n.invoice_id", "o.invoice_id").alias("invoice_id"),
                   *[F.col(f"n.{c}").alias(c) for c in VALUE_FIELDS])
    return out.where(F.col("kind").isNotNull())


def version_history(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Validity intervals of each invoice's versions.

    Events per invoice: its snapshot row first (time NULL), then its applied
    change records in (partition, offset) order. A non-delete event opens a
    version unless its columns equal the open version's; a delete closes the
    open version. Only invoices with events go through the window; the rest
    have one open version straight from the snapshot. The applied events
    are materialised once, as three branches read them.
    """
    ev = materialise(changes.where(F.col("kind").isin(*APPLIED_KINDS)).select(
        "invoice_id", "kind", *VALUE_FIELDS, "arrival_ts", "partition", "offset"))
    keys = ev.select("invoice_id").distinct()
    snap = snapshot.select("invoice_id", *VALUE_FIELDS)
    quiet = snap.join(keys, "invoice_id", "left_anti").select(
        "invoice_id", F.lit(1).alias("version"),
        F.lit(None).cast("timestamp").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
        *VALUE_FIELDS)
    seeded = snap.join(keys, "invoice_id", "left_semi").select(
        "invoice_id", F.lit("snapshot").alias("kind"), *VALUE_FIELDS,
        F.lit(None).cast("timestamp").alias("arrival_ts"),
        F.lit(-1).alias("partition"), F.lit(-1).cast("bigint").alias("offset"))
    allev = seeded.unionByName(ev)
    w = Window.partitionBy("invoice_id").orderBy("partition", "offset")
    is_del = F.col("kind") == "delete"
    prev_kind = F.lag("kind").over(w)
    prev_row = F.lag(F.struct(*VALUE_FIELDS)).over(w)
    row = F.struct(*VALUE_FIELDS)
    prev_open = prev_kind.isNotNull() & (prev_kind != "delete")
    flagged = allev.select(
        "invoice_id", "partition", "offset", "arrival_ts", *VALUE_FIELDS,
        is_del.alias("is_del"),
        (~is_del & (~prev_open | ~row.eqNullSafe(prev_row))).alias("opens"),
        (is_del & prev_open).alias("closes"))
    eff = flagged.where(F.col("opens") | F.col("closes"))
    we = Window.partitionBy("invoice_id").orderBy("partition", "offset")
    versions = (eff.withColumn("valid_to", F.lead("arrival_ts").over(we))
                .where(F.col("opens"))
                .withColumn("version", F.row_number().over(we))
                .select("invoice_id", "version", F.col("arrival_ts").alias("valid_from"), "valid_to",
                        *VALUE_FIELDS))
    return versions.unionByName(quiet)


def redelivered_messages(records: DataFrame) -> DataFrame:
    """Records sent again at later offsets with identical key and value bytes."""
    rec = records.where(F.col("value").isNotNull()).select(
        "partition", "offset", "key", F.sha2("value", 256).alias("digest"))
    return (rec.groupBy("partition", "key", "digest")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.count_distinct("offset").alias("copies"))
            .where(F.col("copies") >= 2)
            .select("partition", "first_offset", "last_offset", "copies",
                    message_text("key").alias("key_text")))


def utc_instant(value: dt.datetime) -> Column:
    """A naive datetime read as UTC, as a timestamp literal, whatever the session zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f") + "+00:00").cast("timestamp")


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour of an instant, as a timestamp."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)


def backdated_creates(records: DataFrame) -> DataFrame:
    """Created invoices dated in a calendar month before the (UTC) month they
    arrived in: each one changes a ledger month that may already be exported.
    The first create record of an invoice (smallest partition and offset)
    counts; ``months_back`` is the number of calendar months between them."""
    creates = typed_log(records).where(F.col("kind") == "create")
    first = (creates.groupBy("invoice_id")
             .agg(F.min_by(F.struct("issue_date", "arrival_ts"), F.struct("partition", "offset")).alias("c"))
             .select("invoice_id", "c.issue_date", "c.arrival_ts"))
    issue_month = month_start("issue_date")
    arrival_month = F.trunc(utc_day(F.col("arrival_ts")), "month")
    back = F.months_between(arrival_month, issue_month).cast("int")
    return first.select("invoice_id", "issue_date", "arrival_ts", back.alias("months_back")).where(
        F.col("months_back") > 0)


def change_kind_daily_counts(records: DataFrame) -> DataFrame:
    """Records per UTC day of arrival and kind."""
    return (typed_log(records).groupBy(utc_day(F.col("arrival_ts")).alias("day"), "kind")
            .agg(F.count(F.lit(1)).alias("records")))


def change_arrival_lag(records: DataFrame) -> DataFrame:
    """Hourly delay between commit in the database and arrival on the topic."""
    text = message_text("value")
    ts_ms = F.from_json(text, TYPED_ENVELOPE)["payload"]["source"]["ts_ms"]
    lag = (F.floor(F.unix_micros("timestamp") / F.lit(1000)) - F.col("ts_ms")).cast("bigint")
    return (records.select("partition", "offset", "timestamp", ts_ms.alias("ts_ms"), is_json_object(text).alias("ok"))
            .distinct().where(F.col("ok") & F.col("ts_ms").isNotNull())
            .withColumn("lag_ms", lag)
            .groupBy(utc_hour_start(F.col("timestamp")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("records"), F.max("lag_ms").alias("max_lag_ms"),
                 F.avg(F.col("lag_ms").cast("double")).alias("avg_lag_ms")))


def _touched(snapshot: DataFrame, latest: DataFrame) -> DataFrame:
    """Invoices whose row the latest events change: old and new rows side by side."""
    old = snapshot.join(latest.select("invoice_id"), "invoice_id", "left_semi").alias("o")
    new = latest.alias("n")
    j = new.join(old, "invoice_id", "left")
    is_new = F.col("n.kind") != "delete"
    has_old = F.col("o.issue_date").isNotNull()
    same = has_old & is_new & _same_row("o", "n")
    gone_both = ~has_old & ~is_new
    return j.where(~same & ~gone_both).select(
        "invoice_id",
        F.when(has_old, F.struct(*[F.col(f"o.{c}").alias(c) for c in VALUE_FIELDS])).alias("old"),
        F.when(is_new, F.struct(*[F.col(f"n.{c}").alias(c) for c in VALUE_FIELDS])).alias("new"))


def months_needing_backfill(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """Months whose ledger is stale after the change stream, with the number
    of distinct touched invoices in each."""
    t = _touched(snapshot, materialised_latest(records))
    months = F.array_compact(F.array(month_start(F.col("old.issue_date")),
                                     month_start(F.col("new.issue_date"))))
    return (t.select("invoice_id", F.explode(F.array_distinct(months)).alias("issue_date_yearmonth"))
            .groupBy("issue_date_yearmonth").agg(F.count_distinct("invoice_id").alias("invoices_touched")))


def _signed(rows: DataFrame, side: str, sign: int) -> DataFrame:
    return rows.where(F.col(side).isNotNull()).select(
        "invoice_id", *[F.col(f"{side}.{c}").alias(c) for c in VALUE_FIELDS]).withColumn(
        "amount_usd", F.col("amount_usd") * F.lit(sign))


def ledger_parts(rows: DataFrame) -> DataFrame:
    """Signed ledger contributions grouped by business, NULL-role group and
    month: ``rows`` carry invoice columns plus ``n`` (+1 to add an invoice,
    -1 to retract it, with the amount already signed)."""
    r = role_rows(rows, "n").withColumn(
        "null_role", F.when(F.col("business_id").isNull(), F.col("role")))
    zero = F.lit(0).cast("decimal(13,2)")
    return (r.groupBy("business_id", "null_role", "issue_date_yearmonth")
            .agg(F.sum(F.when(F.col("role") == "issuer", F.col("amount_usd")).otherwise(zero)).alias("d_issued"),
                 F.sum(F.when(F.col("role") == "receiver", F.col("amount_usd")).otherwise(zero)).alias("d_received"),
                 F.sum(F.when(F.col("role") == "issuer", F.col("n")).otherwise(0)).alias("dn_issued"),
                 F.sum(F.when(F.col("role") == "receiver", F.col("n")).otherwise(0)).alias("dn_received")))


def ledger_counts(invoices: DataFrame) -> DataFrame:
    """The ledger of a table in delta form (every invoice added once)."""
    return ledger_parts(invoices.select("invoice_id", *VALUE_FIELDS).withColumn("n", F.lit(1)))


def ledger_delta(snapshot: DataFrame, latest: DataFrame) -> DataFrame:
    """Change in the ledger caused by the latest events: per business, NULL
    role group and month the issued/received sums and invoice counts to add
    (previous versions retracted, new versions added)."""
    t = _touched(snapshot, latest)
    minus = _signed(t, "old", -1).withColumn("n", F.lit(-1))
    plus = _signed(t, "new", 1).withColumn("n", F.lit(1))
    return ledger_parts(minus.unionByName(plus))


def ledger_corrections(snapshot: DataFrame, records: DataFrame) -> DataFrame:
    """Business-months whose ledger totals the change stream alters: old and new totals.

    The new totals are the old ledger plus the delta of the touched invoices,
    so only the changed keys are joined back to the full ledger.
    """
    delta = ledger_delta(snapshot, materialised_latest(records)).where(
        F.col("business_id").isNotNull()
        & ((F.col("d_issued") != 0) | (F.col("d_received") != 0)))
    old = monthly_ledger(snapshot).where(F.col("business_id").isNotNull())
    j = delta.join(old, ["business_id", "issue_date_yearmonth"], "left")
    oi = F.coalesce("total_amount_issued", F.lit(0).cast("decimal(22,2)"))
    orc = F.coalesce("total_amount_received", F.lit(0).cast("decimal(22,2)"))
    return j.select(
        "business_id", "issue_date_yearmonth",
        oi.alias("old_issued"), orc.alias("old_received"),
        (oi + F.col("d_issued")).cast("decimal(22,2)").alias("new_issued"),
        (orc + F.col("d_received")).cast("decimal(22,2)").alias("new_received"))

