"""Version history against a direct replay, the envelope round trip on the
landed table, and the fraud model's held-out quality."""

import collections
import os

from pyspark.sql import functions as F

from tallyline.functions.changes import encode_changes, typed_changes
from tallyline.operators.changes import typed_log, version_history
from tallyline.plans import risk as R
from tallyline.operators.risk import labelled_invoices
from tallyline.sources.tables import read_changes, read_invoices, read_reviews
from tests.conftest import data_root

FIELDS = ["issue_date", "issuer_id", "receiver_id", "amount_usd"]


def test_version_history_replay(spark, small_dir):
    snap = {r.invoice_id: tuple(r[f] for f in FIELDS) for r in read_invoices(spark, small_dir).collect()}
    events = collections.defaultdict(list)
    for r in typed_log(read_changes(spark, small_dir)).where(
            F.col("kind").isin("create", "update", "snapshot", "delete")).collect():
        events[r.invoice_id].append(r)
    want = set()
    for inv in set(snap) | set(events):
        seq = ([(None, "snapshot", snap[inv])] if inv in snap else []) + [
            (e.arrival_ts, e.kind, tuple(e[f] for f in FIELDS))
            for e in sorted(events[inv], key=lambda e: (e.partition, e.offset))]
        versions, open_row = [], None
        for ts, kind, row in seq:
            if kind == "delete":
                if open_row is not None:
                    versions[-1][1] = ts
                    open_row = None
            elif open_row is None or row != open_row:
                if open_row is not None:
                    versions[-1][1] = ts
                versions.append([ts, None, row])
                open_row = row
        for i, (start, end, row) in enumerate(versions, 1):
            want.add((inv, i, start, end) + row)
    got = {(r.invoice_id, r.version, r.valid_from, r.valid_to) + tuple(r[f] for f in FIELDS)
           for r in version_history(read_invoices(spark, small_dir), typed_log(read_changes(spark, small_dir))).collect()}
    assert got == want


def test_envelope_round_trip_on_table(spark, small_dir):
    typed = typed_log(read_changes(spark, small_dir))
    enc = encode_changes(typed)
    back = typed_changes(enc.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("t").alias("topic"), "partition", "offset", F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType")))
    cols = ["partition", "offset", "kind", "invoice_id", "issue_date", "issuer_id", "receiver_id", "amount_usd"]
    want = typed.where(F.col("kind").isin("create", "update", "snapshot", "delete")).select(cols)
    assert enc.count() == want.count()
    assert want.exceptAll(back.select(cols)).count() == 0


def test_fraud_model_held_out_auc(spark):
    big = os.path.join(data_root(), "sf0.1")
    scores = {r.invoice_id: r.fraud_probability for r in R.train_risk_model(spark, big).collect()}
    labels = {r.invoice_id: r.label for r in labelled_invoices(read_reviews(spark, big)).where(
        F.col("reviewed_at") >= F.lit("2024-07-01").cast("timestamp_ntz")).collect()}
    assert set(scores) == set(labels)
    assert all(0.0 <= p <= 1.0 for p in scores.values())
    pos = [scores[i] for i, y in labels.items() if y == 1.0]
    neg = [scores[i] for i, y in labels.items() if y == 0.0]
    if len(pos) >= 20 and len(neg) >= 20:
        wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
        assert wins / (len(pos) * len(neg)) >= 0.70


def test_targeted_history_matches_full(spark, small_dir):
    from tallyline.operators.risk import earlier_history, earlier_history_for
    inv = read_invoices(spark, small_dir)
    cols = ["invoice_id", "history_count", "history_total"]
    for party in ("issuer_id", "receiver_id"):
        full = {tuple(r) for r in earlier_history(inv, party).select(*cols).collect()}
        some = inv.where(F.col("invoice_id") % 3 == 0)
        part = {tuple(r) for r in earlier_history_for(inv, some, party).select(*cols).collect()}
        ids = {r.invoice_id for r in some.select("invoice_id").collect()}
        assert part == {r for r in full if r[0] in ids}
