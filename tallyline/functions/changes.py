"""Change-data-capture records of the invoice table: decode, type and encode.

Records arrive from a message topic as ``key``/``value`` bytes holding JSON
envelopes ``{"schema": .., "payload": {"before", "after", "source", "op", "ts_ms"}}``.
Amounts travel as decimal strings and times as epoch microseconds of the
wall-clock time, so decoding needs no time zone.

The value is parsed twice with ``from_json``: once with the table's types and
once with every leaf as text. Spark keeps partial results, so a field that is
present (text not NULL) but did not convert (typed NULL) is exactly a field of
the wrong type. Both parses are plain JVM expressions, batch or streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.functions.text import is_json_object

ROW_FIELDS = ["invoice_id", "issue_date", "issuer_id", "receiver_id", "amount_usd"]

_TYPED_ROW = T.StructType([
    T.StructField("invoice_id", T.LongType()),
    T.StructField("issue_date", T.LongType()),
    T.StructField("issuer_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("amount_usd", T.StringType()),
])
_TEXT_ROW = T.StructType([T.StructField(f, T.StringType()) for f in ROW_FIELDS])


def _envelope(row: T.StructType, leaf: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("payload", T.StructType([
        T.StructField("op", T.StringType()),
        T.StructField("before", row),
        T.StructField("after", row),
        T.StructField("source", T.StructType([
            T.StructField("lsn", leaf),
            T.StructField("ts_ms", leaf),
        ])),
        T.StructField("ts_ms", leaf),
    ]))])


TYPED_ENVELOPE = _envelope(_TYPED_ROW, T.LongType())
TEXT_ENVELOPE = _envelope(_TEXT_ROW, T.StringType())

KEY_SCHEMA = T.StructType([T.StructField("payload", T.StructType([
    T.StructField("invoice_id", T.LongType())]))])

KINDS = {"c": "create", "u": "update", "d": "delete", "r": "snapshot"}

# Amount text that fits decimal(12,2) exactly: at most ten integer digits and two fraction digits.
_AMOUNT_TEXT = r"^-?[0-9]{1,10}(\.[0-9]{1,2})?$"

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def message_text(col: Column | str) -> Column:
    """Message bytes decoded as UTF-8 text."""
    return (F.col(col) if isinstance(col, str) else col).cast("string")


def micros_to_ntz(col: Column) -> Column:
    """Epoch microseconds of a wall-clock time as ``timestamp_ntz``, zone-free."""
    return F.timestamp_add("MICROSECOND", col, F.expr(EPOCH_NTZ))


def ntz_to_micros(col: Column) -> Column:
    """Inverse of ``micros_to_ntz``."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), col)


def format_epoch_micros(col: Column) -> Column:
    """Epoch microseconds truncated to whole seconds, as 'yyyy-MM-dd HH:mm:ss' in UTC."""
    return F.date_format(micros_to_ntz(col), "yyyy-MM-dd HH:mm:ss")


def parse_envelope(value: Column) -> tuple[Column, Column]:
    """Typed and all-text parses of a change envelope, NULL unless it is one JSON object."""
    text = message_text(value)
    text = F.when(is_json_object(text), text)
    return F.from_json(text, TYPED_ENVELOPE), F.from_json(text, TEXT_ENVELOPE)


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per record.

    A record landed twice is an exact copy (same topic, partition and offset,
    hence same bytes), so a whole-row ``distinct`` removes it. It runs as a
    hash aggregate with map-side combining, where keeping one row per key
    with ``dropDuplicates`` would need a sort-based aggregate over the
    variable-length payloads.
    """
    return records.distinct()


def decode_changes(records: DataFrame) -> DataFrame:
    """Flatten each record's after-image into six columns, one row per record.

    Ids are 64-bit; ``amount_usd`` stays the text given. A NULL value,
    unparseable JSON, a missing payload or a NULL after-image give NULLs.
    Works on a batch or a streaming frame.
    """
    typed, text = parse_envelope(F.col("value"))
    after = typed["payload"]["after"]
    micros = after["issue_date"]
    return records.select(
        "partition", "offset",
        after["invoice_id"].alias("invoice_id"),
        micros.alias("issue_date_unixts"),
        format_epoch_micros(micros).alias("issue_date_converted"),
        after["issuer_id"].alias("issuer_id"),
        after["receiver_id"].alias("receiver_id"),
        text["payload"]["after"]["amount_usd"].alias("amount_usd"),
    )


def _bad_optional_int(typed: Column, text: Column) -> Column:
    """Present in the JSON (text not NULL) but not a 64-bit integer."""
    return text.isNotNull() & typed.isNull()


def typed_changes(records: DataFrame) -> DataFrame:
    """Label each record and restore the invoice table's types.

    ``kind`` is tombstone (NULL value), create, update, delete, snapshot, or
    malformed (not a JSON object, no payload, unknown op, or a required field
    missing or of the wrong type). Creates, updates and snapshots carry the
    after-image; a delete carries only the id from the before-image; other
    kinds carry NULLs. ``lsn`` is the source log position and ``arrival_ts``
    the record timestamp.
    """
    typed, text = parse_envelope(F.col("value"))
    staged = records.select(
        "partition", "offset", F.col("timestamp").alias("arrival_ts"),
        F.col("value").isNull().alias("is_null"),
        is_json_object(message_text("value")).alias("is_object"),
        typed.alias("t"), text.alias("x"),
    )
    p, pt = F.col("t")["payload"], F.col("x")["payload"]
    op = p["op"]
    a, at = p["after"], pt["after"]
    amount = F.when(at["amount_usd"].rlike(_AMOUNT_TEXT), at["amount_usd"].try_cast("decimal(12,2)"))
    row_ok = (a["invoice_id"].isNotNull() & a["issue_date"].isNotNull() & amount.isNotNull()
              & ~_bad_optional_int(a["issuer_id"], at["issuer_id"])
              & ~_bad_optional_int(a["receiver_id"], at["receiver_id"]))
    delete_ok = p["before"]["invoice_id"].isNotNull()
    kind = (F.when(F.col("is_null"), "tombstone")
            .when(~F.col("is_object") | p.isNull(), "malformed")
            .when(op.isin("c", "u", "r") & row_ok,
                  F.when(op == "c", "create").when(op == "u", "update").otherwise("snapshot"))
            .when((op == "d") & delete_ok, "delete")
            .otherwise("malformed"))
    k = F.col("kind")
    is_row = k.isin("create", "update", "snapshot")
    typed_row = staged.withColumn("kind", kind).select(F.struct(
        "partition", "offset", "kind",
        F.when(is_row, a["invoice_id"]).when(k == "delete", p["before"]["invoice_id"]).alias("invoice_id"),
        F.when(is_row, micros_to_ntz(a["issue_date"])).alias("issue_date"),
        F.when(is_row, a["issuer_id"]).alias("issuer_id"),
        F.when(is_row, a["receiver_id"]).alias("receiver_id"),
        F.when(is_row, amount).alias("amount_usd"),
        p["source"]["lsn"].alias("lsn"),
        "arrival_ts",
    ).alias("row"))
    # A filter on the result can't move below the generator, where it would parse the JSON again for each condition.
    return typed_row.select(F.inline(F.array("row")))


def encode_changes(changes: DataFrame) -> DataFrame:
    """Encode typed change rows as keyed JSON messages in the topic's wire format.

    Creates, updates and snapshots carry the after-image with the amount as a
    two-digit decimal string and the issue date as epoch microseconds; a
    delete carries only the id in the before-image. NULLs are written as JSON
    null. Rows of other kinds are not encoded.
    """
    k = F.col("kind")
    op = (F.when(k == "create", "c").when(k == "update", "u")
          .when(k == "snapshot", "r").when(k == "delete", "d"))
    opts = {"ignoreNullFields": "false"}
    image = F.to_json(F.struct(
        F.col("invoice_id"),
        ntz_to_micros(F.col("issue_date")).alias("issue_date"),
        F.col("issuer_id"),
        F.col("receiver_id"),
        F.col("amount_usd").cast("string").alias("amount_usd"),
    ), opts)
    id_only = F.to_json(F.struct(F.col("invoice_id")), opts)
    null = F.lit("null")
    value = F.concat(
        F.lit('{"payload":{"op":"'), op,
        F.lit('","before":'), F.when(k == "delete", id_only).otherwise(null),
        F.lit(',"after":'), F.when(k == "delete", null).otherwise(image),
        F.lit("}}"))
    key = F.to_json(F.struct(F.struct(F.col("invoice_id")).alias("payload")), opts)
    return changes.where(k.isin("create", "update", "snapshot", "delete")).select(
        "partition", "offset", key.alias("key"), value.alias("value"))
