"""Streaming jobs stopped and restarted from their checkpoints must give the
batch answer, with nothing repeated or lost."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tallyline.functions.changes import decode_changes, dedupe_records
from tallyline.operators.changes import replica
from tallyline.operators.risk import issuer_history
from tallyline.plans import streams as P
from tallyline.plans.ledger import MONTHLY_LEDGER_SQL
from tallyline.session import materialise
from tallyline.sources.tables import INVOICE_CHANGES, INVOICE_PAYMENTS, read_changes, read_customers, read_invoices
from tallyline.streaming import jobs as S
from tallyline.streaming.payments import payment_status_stream, read_payment_status, read_status_notices
from tests.oracle import assert_same, rows, spark_rows

PARTS = 3


@pytest.fixture(scope="module")
def staged_files(small_dir, tmp_path_factory):
    """The change table cut into time-ordered files, staged for landing."""
    table = pq.read_table(os.path.join(small_dir, "invoice_changes.parquet")).sort_by("timestamp")
    staged = tmp_path_factory.mktemp("staged")
    size = -(-table.num_rows // PARTS)
    files = []
    for i in range(PARTS):
        path = staged / f"part-{i}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        files.append(path)
    return files


@pytest.fixture
def landed(staged_files, tmp_path):
    """A fresh source folder for one test, and the files that will land in it."""
    folder = tmp_path / "source"
    folder.mkdir()
    return folder, staged_files


def _new_folder(path):
    path.mkdir()
    return path


def _land(files, folder, upto):
    """Copy files into the source folder with increasing modification times,
    the order in which a file stream picks them up, as records arrive on a topic."""
    for i, path in enumerate(files[:upto]):
        target = folder / path.name
        if not target.exists():
            target.write_bytes(path.read_bytes())
            os.utime(target, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))


def _run_in_two_steps(spark, landed, start):
    """Run, stop, let the rest of the records land, run again from the checkpoint."""
    folder, files = landed
    _land(files, folder, PARTS - 1)
    assert len(os.listdir(folder)) == PARTS - 1
    start(S.read_change_stream(spark, fmt="parquet", path=str(folder), max_files_per_trigger=1))
    _land(files, folder, PARTS)
    start(S.read_change_stream(spark, fmt="parquet", path=str(folder), max_files_per_trigger=1))


def test_decode_restart(spark, small_dir, landed, tmp_path):
    sink, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    _run_in_two_steps(spark, landed, lambda rec: S.run_to_end(
        S.decode_stream(rec, sink, ck, P.AVAILABLE_NOW)))
    got = spark.read.schema(P.DECODED).parquet(sink)
    assert got.groupBy("partition", "offset").count().where("count > 1").count() == 0
    want = decode_changes(dedupe_records(read_changes(spark, small_dir)))
    assert rows(spark_rows(got), got.columns) == rows(spark_rows(want), got.columns)


def test_replica_restart(spark, small_dir, landed, tmp_path):
    root, ck = str(tmp_path / "replica"), str(tmp_path / "ck")
    snap = read_invoices(spark, small_dir)
    _run_in_two_steps(spark, landed, lambda rec: S.run_to_end(
        S.replica_stream(rec, snap, root, ck, range_size=1 << 12, trigger=P.AVAILABLE_NOW)))
    got = S.read_replica(spark, root)
    want = replica(snap, read_changes(spark, small_dir))
    assert rows(spark_rows(got), want.columns) == rows(spark_rows(want), want.columns)


def test_live_ledger_restart(spark, small_dir, landed, tmp_path):
    root, ck = str(tmp_path / "live"), str(tmp_path / "ck")
    snap = read_invoices(spark, small_dir)
    _run_in_two_steps(spark, landed, lambda rec: S.run_to_end(
        S.live_ledger_stream(rec, snap, root, ck, range_size=1 << 12, trigger=P.AVAILABLE_NOW)))
    assert_same(S.read_live_ledger(spark, root), small_dir, P.LIVE_LEDGER_SQL)


def test_kpis_restart(spark, small_dir, landed, tmp_path):
    root, ck = str(tmp_path / "kpis"), str(tmp_path / "ck")
    _run_in_two_steps(spark, landed, lambda rec: S.run_to_end(S.kpi_stream(rec, root, ck, P.AVAILABLE_NOW)))
    assert_same(S.read_kpis(spark, root), small_dir, P.STREAMING_KPIS_SQL)


def test_notices_restart(spark, small_dir, landed, tmp_path):
    sink, ck = str(tmp_path / "notices"), str(tmp_path / "ck")
    _run_in_two_steps(spark, landed, lambda rec: S.run_to_end(S.notices_stream(rec, sink, ck, P.AVAILABLE_NOW)))
    assert_same(S.read_notices(spark, sink), small_dir, P.CHANGE_NOTICES_SQL)


def test_risk_scoring_restart(spark, small_dir, landed, tmp_path):
    sink, ck = str(tmp_path / "scores"), str(tmp_path / "ck")
    issuer_history(read_invoices(spark, small_dir)).write.parquet(str(tmp_path / "history"))
    history = spark.read.parquet(str(tmp_path / "history"))
    _run_in_two_steps(spark, landed, lambda rec: S.run_to_end(
        S.risk_scoring_stream(rec, history, sink, ck, P.AVAILABLE_NOW)))
    assert_same(S.read_scores(spark, sink), small_dir, P.RISK_SCORING_STREAM_SQL)


def test_hourly_counts_restart(spark, small_dir, landed, tmp_path):
    sink, ck, beats = str(tmp_path / "hourly"), str(tmp_path / "ck"), str(tmp_path / "beats")
    spark.createDataFrame([], S.HEARTBEAT).write.parquet(beats)

    def start(rec):
        hb = spark.readStream.schema(S.HEARTBEAT).parquet(beats)
        S.run_to_end(S.hourly_new_invoices_stream(rec, sink, ck, hb, P.AVAILABLE_NOW))

    _run_in_two_steps(spark, landed, start)
    last = read_changes(spark, small_dir).agg(F.max("timestamp")).first()[0]
    spark.range(1).select((F.lit(last) + F.expr("INTERVAL 1 DAY")).cast("timestamp").alias("timestamp")) \
        .write.mode("append").parquet(beats)
    folder, _ = landed
    start(S.read_change_stream(spark, fmt="parquet", path=str(folder)))
    assert_same(spark.read.schema(P.HOURLY).parquet(sink), small_dir, P.HOURLY_NEW_INVOICES_SQL)


def test_replica_ignores_file_order(spark, small_dir, landed, tmp_path):
    """Files picked up newest first still give the batch replica: a row is
    only replaced by a record from a later position."""
    _, files = landed
    folder = tmp_path / "reversed"
    folder.mkdir()
    for i, path in enumerate(reversed(files)):
        target = folder / path.name
        target.write_bytes(path.read_bytes())
        os.utime(target, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    root, ck = str(tmp_path / "replica"), str(tmp_path / "ck")
    snap = read_invoices(spark, small_dir)
    rec = S.read_change_stream(spark, fmt="parquet", path=str(folder), max_files_per_trigger=1)
    S.run_to_end(S.replica_stream(rec, snap, root, ck, range_size=1 << 12, trigger=P.AVAILABLE_NOW))
    got = S.read_replica(spark, root)
    want = replica(snap, read_changes(spark, small_dir))
    assert rows(spark_rows(got), want.columns) == rows(spark_rows(want), want.columns)


def test_live_ledger_compaction_between_runs(spark, small_dir, landed, tmp_path):
    """Deltas folded into a new base between two runs change nothing in the ledger."""
    root, ck = str(tmp_path / "live"), str(tmp_path / "ck")
    snap = read_invoices(spark, small_dir)
    runs = []

    def start(rec):
        S.run_to_end(S.live_ledger_stream(rec, snap, root, ck, range_size=1 << 12, trigger=P.AVAILABLE_NOW))
        runs.append(S.compact_live_ledger(spark, root))

    _run_in_two_steps(spark, landed, start)
    assert runs[0] >= 0 and runs[1] > runs[0]
    assert_same(S.read_live_ledger(spark, root), small_dir, P.LIVE_LEDGER_SQL)


def test_tables_stored_as_folders_are_streamed(spark, small_dir, staged_files, tmp_path):
    """A table may be one file or a folder of part files; both hold the same records."""
    for name in os.listdir(small_dir):
        if name not in ("invoice_changes.parquet", "invoice_payments.parquet"):
            os.symlink(os.path.join(small_dir, name), tmp_path / name)
    _land(staged_files, _new_folder(tmp_path / "invoice_changes.parquet"), PARTS)
    payments = pq.read_table(os.path.join(small_dir, "invoice_payments.parquet"))
    folder, half = _new_folder(tmp_path / "invoice_payments.parquet"), payments.num_rows // 2
    pq.write_table(payments.slice(0, half), folder / "part-0.parquet")
    pq.write_table(payments.slice(half), folder / "part-1.parquet")
    assert_same(P.live_ledger_compaction(spark, str(tmp_path)), small_dir, P.LIVE_LEDGER_SQL)
    assert_same(P.live_payment_status(spark, str(tmp_path)), small_dir, P.PAYMENT_STATUS_SQL)


def test_compaction_before_the_first_batch(spark, small_dir, tmp_path):
    """An idle topic leaves no deltas; the snapshot's ledger stays the base."""
    root, snap = str(tmp_path / "live"), read_invoices(spark, small_dir)
    rec = S.read_change_stream(spark, fmt="parquet", path=str(_new_folder(tmp_path / "source")))
    S.run_to_end(S.live_ledger_stream(rec, snap, root, str(tmp_path / "ck"), trigger=P.AVAILABLE_NOW))
    assert S.compact_live_ledger(spark, root) == -1
    assert_same(S.read_ledger_base(spark, root), small_dir, MONTHLY_LEDGER_SQL)


def test_leftovers_of_interrupted_writes(spark, small_dir, landed, tmp_path):
    """Half-written tables, without their success marker, are written again."""
    folder, files = landed
    _land(files, folder, PARTS)
    root, ck = str(tmp_path / "live"), str(tmp_path / "ck")
    snap = read_invoices(spark, small_dir)
    for path in ("replica/base/version=0/id_range=0", "replica/changes/batch_id=0", "base/upto_batch=-1/issue_date_yearmonth=2024-01-01",
                 "deltas/batch_id=0/issue_date_yearmonth=2024-01-01"):
        part = os.path.join(root, path)
        os.makedirs(part)
        pq.write_table(pa.table({"invoice_id": pa.array([1], pa.int64())}), os.path.join(part, "part-0.parquet"))
    rec = S.read_change_stream(spark, fmt="parquet", path=str(folder), max_files_per_trigger=1)
    S.run_to_end(S.live_ledger_stream(rec, snap, root, ck, range_size=1 << 12, trigger=P.AVAILABLE_NOW))
    assert_same(S.read_live_ledger(spark, root), small_dir, P.LIVE_LEDGER_SQL)
    want = replica(snap, read_changes(spark, small_dir))
    assert rows(spark_rows(S.read_replica(spark, f"{root}/replica")), want.columns) == rows(spark_rows(want), want.columns)


def record(offset, amount, op="c", invoice_id=1, day=2):
    """A change record, made up for the tests below."""
    row = (f'{{"invoice_id":{invoice_id},"issue_date":1733000000000000,"issuer_id":7,"receiver_id":8,"amount_usd":"{amount}"}}')
    images = f'"before":{row},"after":null' if op == "d" else f'"before":null,"after":{row}'
    value = f'{{"payload":{{"op":"{op}",{images},"source":{{"lsn":5}}}}}}'
    return (None, value.encode(), "invoices", 0, offset, dt.datetime(2024, 12, day), 0)


def _amounts(frame, column="amount_usd"):
    return sorted(float(r[column]) for r in frame.collect())


@pytest.mark.parametrize("batches", [[[50, 10]], [[50], [10]], [[10], [50]], [[50], [10], [50]]])
def test_first_of_several_creates_counts(spark, small_dir, tmp_path, batches):
    """Two different create records of one invoice, in any order and cut into any batches."""
    source, amounts = str(tmp_path / "records"), {50: "900.00", 10: "5.00"}
    invoices, customers = read_invoices(spark, small_dir), read_customers(spark, small_dir)
    history = materialise(issuer_history(invoices))
    features = VectorAssembler(inputCols=["log_amount"], outputCol="features")
    labelled = spark.createDataFrame([(0.0, 0.0), (3.0, 1.0), (1.0, 1.0), (2.0, 0.0)], "log_amount double, label double")
    model = Pipeline(stages=[features, LogisticRegression()]).fit(labelled)
    starts = {
        "kpis": lambda rec, *at: S.kpi_stream(rec, *at, P.AVAILABLE_NOW),
        "notices": lambda rec, *at: S.notices_stream(rec, *at, P.AVAILABLE_NOW),
        "risk": lambda rec, *at: S.risk_scoring_stream(rec, history, *at, P.AVAILABLE_NOW),
        "model": lambda rec, *at: S.model_scoring_stream(rec, invoices, customers, model, *at, P.AVAILABLE_NOW)}
    for batch in batches:
        spark.createDataFrame([record(k, amounts[k]) for k in batch], INVOICE_CHANGES).coalesce(1).write.mode("append").parquet(source)
        for name, start in starts.items():
            S.run_to_end(start(S.read_change_stream(spark, fmt="parquet", path=source), str(tmp_path / name), str(tmp_path / f"{name}-checkpoint")))
    assert _amounts(S.read_kpis(spark, str(tmp_path / "kpis")), "total_issued") == [0.0, 5.0]
    assert _amounts(S.read_notices(spark, str(tmp_path / "notices"))) == [5.0, 5.0]
    assert _amounts(S.read_scores(spark, str(tmp_path / "risk"))) == [5.0]
    assert _amounts(S.read_scores(spark, str(tmp_path / "model"), S.MODEL_SCORES)) == [5.0]
    # Folding changes nothing, and a batch adds no more rows than it has keys.
    assert S.notices_table(str(tmp_path / "notices")).fold(spark) == len(batches) - 1
    assert _amounts(S.read_notices(spark, str(tmp_path / "notices"))) == [5.0, 5.0]
    assert spark.read.parquet(str(tmp_path / "notices" / "changes")).count() == len(batches)


def test_replica_goes_on_after_compaction(spark, tmp_path):
    """Expired markers go, newer ones stay and keep late records out; the stream continues from the new base."""
    source, root, checkpoint = (str(tmp_path / name) for name in ("records", "replica", "checkpoint"))
    snapshot = spark.createDataFrame([(k, dt.datetime(2024, 1, 1), 1, 2, 3) for k in (1, 2, 3)],
                                     "invoice_id long, issue_date timestamp_ntz, issuer_id long, receiver_id long, amount_usd int")

    def land(*records):
        spark.createDataFrame(records, INVOICE_CHANGES).coalesce(1).write.mode("append").parquet(source)
        S.run_to_end(S.replica_stream(S.read_change_stream(spark, fmt="parquet", path=source), snapshot, root, checkpoint,
                                      trigger=P.AVAILABLE_NOW))

    def state():
        return {r.invoice_id: None if r.deleted_at else float(r.amount_usd) for r in S.replica_table(root).read(spark).collect()}

    land(record(10, 0, "d", 1, day=2), record(11, 0, "d", 2, day=20), record(12, 0, "d", 9, day=21))
    assert state() == {1: None, 2: None, 3: 3.0, 9: None}
    compact = [S.compact_replica(spark, root, dt.datetime(2024, 12, 25), dt.timedelta(days=7)) for _ in range(2)]
    assert compact == [0, 0] and state() == {2: None, 3: 3.0, 9: None}
    assert S.replica_table(root).version(spark) == (1, 0)
    land(record(5, 70, "u", 2), record(13, 80, "u", 3), record(14, 90, "c", 4))
    assert state() == {2: None, 3: 80.0, 4: 90.0, 9: None}
    # A base that was never finished is not read, and the next fold replaces it.
    os.makedirs(f"{root}/base/version=2/id_range=0")
    pq.write_table(pa.table({"invoice_id": pa.array([77], pa.int64())}), f"{root}/base/version=2/id_range=0/part-0.parquet")
    assert state() == {2: None, 3: 80.0, 4: 90.0, 9: None}
    assert S.compact_replica(spark, root, dt.datetime(2024, 12, 29), dt.timedelta(days=7)) == 1
    assert state() == {3: 80.0, 4: 90.0}


def test_batches_write_only_what_they_touch(spark, small_dir, tmp_path):
    source, root = str(tmp_path / "records"), str(tmp_path / "replica")
    spark.createDataFrame([record(1, 5), record(2, 6)], INVOICE_CHANGES).write.parquet(source)
    S.run_to_end(S.replica_stream(S.read_change_stream(spark, fmt="parquet", path=source), read_invoices(spark, small_dir),
                                  root, str(tmp_path / "checkpoint"), trigger=P.AVAILABLE_NOW))
    assert spark.read.parquet(f"{root}/changes").count() == 1


def test_payment_status_over_restarts(spark, tmp_path):
    """Payments in any order, one of them sent again, one sent back and one for an unknown invoice (made up for the test)."""
    source, root, checkpoint = (str(tmp_path / name) for name in ("payments", "status", "checkpoint"))
    invoices = spark.createDataFrame([(1, 7, 8, 100), (2, 7, None, 50), (3, None, 8, -20), (4, 7, 7, 10)],
                                     "invoice_id long, issuer_id long, receiver_id long, amount_usd int")
    first = [(11, 1, 3, 40), (12, 2, 1, 50), (13, 99, 1, 5), (14, None, 1, 5), (15, 4, 1, 10)]
    second = [(11, 1, 3, 40), (16, 1, 1, 60), (17, 2, 5, -50), (18, 3, 2, 0)]
    for payments in (first, second, []):
        rows = [(k, i, dt.datetime(2024, 1, day), Decimal(amount)) for k, i, day, amount in payments]
        spark.createDataFrame(rows, INVOICE_PAYMENTS).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(INVOICE_PAYMENTS).parquet(source)
        S.run_to_end(payment_status_stream(stream, invoices, root, checkpoint, trigger=P.AVAILABLE_NOW))
    got = {r.invoice_id: (r.payments, float(r.paid_amount), r.last_paid_at and r.last_paid_at.day, r.status)
           for r in read_payment_status(spark, root).collect()}
    assert got == {1: (2, 100.0, 3, "settled"), 2: (2, 0.0, 5, "open"), 3: (1, 0.0, 2, "settled"), 4: (1, 10.0, 1, "settled")}
    notices = sorted((r.batch_id, r.invoice_id, r.role, r.old_status, r.status) for r in read_status_notices(spark, root).collect())
    assert notices == [(0, 1, "issuer", "open", "partly_paid"), (0, 1, "receiver", "open", "partly_paid"), (0, 2, "issuer", "open", "settled"),
                       (0, 4, "issuer", "open", "settled"), (0, 4, "receiver", "open", "settled"), (1, 1, "issuer", "partly_paid", "settled"),
                       (1, 1, "receiver", "partly_paid", "settled"), (1, 2, "issuer", "settled", "open")]
