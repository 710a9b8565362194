"""Change messages written by hand in the topic's public envelope format
(made up for the test, not captured from a connector)."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tallyline.functions.changes import decode_changes, encode_changes, typed_changes
from tallyline.operators.changes import apply_changes, latest_events, capture_changes, version_history
from tallyline.sources.tables import INVOICE_CHANGES, INVOICES

MESSAGES = [
    '{"schema":{},"payload":{"op":"c","before":null,"after":{"invoice_id":1,"issue_date":1704067200999999,'
    '"issuer_id":1,"receiver_id":2,"amount_usd":"999.90"},"source":{"lsn":10}}}',
    '{"payload":{"op":"r","before":null,"after":{"invoice_id":2,"issue_date":1704153600000000,"issuer_id":2,'
    '"receiver_id":null,"amount_usd":"5.00"}}}',
    '{"payload":{"op":"u","before":null,"after":{"invoice_id":1,"issue_date":1704067200999999,"issuer_id":1,'
    '"receiver_id":2,"amount_usd":"900.00"},"source":{"lsn":12}}}',
    '{"payload":{"op":"d","before":{"invoice_id":2},"after":null}}',
    None,
    '{oops',
    '{"payload":{"op":"c","before":null,"after":{"invoice_id":3000000000,"issue_date":1706745600000000,'
    '"issuer_id":2,"receiver_id":1,"amount_usd":"1.00"}}}',
    '{"payload":{"op":"c","before":null,"after":{"invoice_id":4,"issue_date":1706745600000000,"issuer_id":1,'
    '"receiver_id":2,"amount_usd":"x"}}}',
    '{"payload":{"op":"c","before":null,"after":{"invoice_id":5,"issue_date":1706745600000000,"issuer_id":"7",'
    '"receiver_id":2,"amount_usd":"1.00"}}}',
    '{"payload":{"op":"c","before":null,"after":{"invoice_id":6,"issue_date":1706745600000000,"issuer_id":1,'
    '"receiver_id":2,"amount_usd":"12345678901.00"}}}',
    '{"payload":{"op":"z","before":null,"after":null}}',
    '{"payl0ad":{"op":"c"}}',
    '[1, 2]',
    '{"payload":{"op":"d","before":{"invoice_id":2},"after":null}} junk',
    '{"payload":{"op":"d","before":{"invoice_id":2},"after":null}}}',
]
KINDS = ["create", "snapshot", "update", "delete", "tombstone", "malformed", "create", "malformed",
         "malformed", "malformed", "malformed", "malformed", "malformed", "malformed", "malformed"]


@pytest.fixture(scope="module")
def records(spark):
    start = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
    rows = [(None, None if m is None else bytearray(m.encode()), "t", 0, i, start + dt.timedelta(minutes=i), 0)
            for i, m in enumerate(MESSAGES)]
    return spark.createDataFrame(rows, INVOICE_CHANGES)


def test_kinds(records):
    got = [r.kind for r in typed_changes(records).orderBy("offset").collect()]
    assert got == KINDS


def test_typed_columns(records):
    rows = {r.offset: r for r in typed_changes(records).collect()}
    assert rows[0].issue_date == dt.datetime(2024, 1, 1, 0, 0, 0, 999999)
    assert rows[0].amount_usd == D("999.90") and rows[0].lsn == 10
    assert rows[3].invoice_id == 2 and rows[3].amount_usd is None
    assert rows[6].invoice_id == 3000000000


def test_decode_keeps_every_record(records):
    rows = {r.offset: r for r in decode_changes(records).collect()}
    assert len(rows) == len(MESSAGES)
    assert rows[0].issue_date_converted == "2024-01-01 00:00:00"
    assert rows[0].amount_usd == "999.90"
    assert rows[6].invoice_id == 3000000000
    assert rows[7].amount_usd == "x"
    for off in (3, 4, 5):
        assert all(rows[off][c] is None for c in ("invoice_id", "issue_date_unixts", "issuer_id", "amount_usd"))


def test_apply_to_empty_snapshot(spark, records):
    empty = spark.createDataFrame([], INVOICES)
    out = {r.invoice_id: r.amount_usd for r in apply_changes(empty, latest_events(typed_changes(records))).collect()}
    assert out == {1: D("900.00"), 3000000000: D("1.00")}


def test_encode_round_trip(spark, records):
    typed = typed_changes(records)
    enc = encode_changes(typed)
    back = typed_changes(enc.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("t").alias("topic"), "partition", "offset", F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType")))
    cols = ["partition", "offset", "kind", "invoice_id", "issue_date", "issuer_id", "receiver_id", "amount_usd"]
    want = typed.where(F.col("kind").isin("create", "update", "snapshot", "delete")).select(cols)
    assert want.exceptAll(back.select(cols)).count() == 0
    assert back.select(cols).exceptAll(want).count() == 0


def test_capture_changes_and_apply_rebuild_new(spark):
    t = dt.datetime(2024, 1, 1)
    old = spark.createDataFrame([(1, t, 1, 2, D("1.00")), (2, t, 1, None, D("2.00")), (3, t, 2, 1, D("3.00"))],
                                INVOICES)
    new = spark.createDataFrame([(1, t, 1, 2, D("1.00")), (2, t, 1, None, D("2.50")), (4, t, 3, 1, D("4.00"))],
                                INVOICES)
    ch = capture_changes(old, new)
    assert {(r.kind, r.invoice_id) for r in ch.collect()} == {("update", 2), ("delete", 3), ("create", 4)}
    rebuilt = apply_changes(old, ch.select("invoice_id", "kind", "issue_date", "issuer_id", "receiver_id",
                                           "amount_usd"))
    assert sorted(map(tuple, rebuilt.collect())) == sorted(map(tuple, new.collect()))


def test_version_history(spark, records):
    t = dt.datetime(2024, 1, 1)
    snap = spark.createDataFrame([(2, dt.datetime(2024, 1, 2), 2, None, D("5.00")), (9, t, 1, 1, D("1.00"))],
                                 INVOICES)
    h = {(r.invoice_id, r.version): r for r in version_history(snap, typed_changes(records)).collect()}
    # invoice 2: snapshot version equal to the snapshot record (no new version), then deleted
    assert (2, 1) in h and (2, 2) not in h
    assert h[(2, 1)].valid_from is None
    assert h[(2, 1)].valid_to == dt.datetime(2024, 12, 1, 0, 3)
    # invoice 1: create then update, two versions, the second open
    assert h[(1, 1)].amount_usd == D("999.90") and h[(1, 2)].amount_usd == D("900.00")
    assert h[(1, 1)].valid_to == h[(1, 2)].valid_from and h[(1, 2)].valid_to is None
    # invoice 9 has no events: one open version
    assert h[(9, 1)].valid_from is None and h[(9, 1)].valid_to is None


def test_write_stream_needs_checkpoint_for_files(spark, tmp_path):
    from tallyline.streaming.jobs import write_stream
    stream = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    with pytest.raises(ValueError):
        write_stream(stream, "parquet", path=str(tmp_path / "out"))


def test_as_of_ignores_session_zone(spark, small_dir):
    from tallyline.plans.changes import replica_as_of
    before = {tuple(r) for r in replica_as_of(spark, small_dir).collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        after = {tuple(r) for r in replica_as_of(spark, small_dir).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after
