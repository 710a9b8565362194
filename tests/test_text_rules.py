"""Name rules and citations against Python's own Unicode handling."""

import collections
import unicodedata

import pytest

from tallyline.functions.text import cited_ids
from tallyline.plans import enrichment as E
from tallyline.plans import loading as Q
from tests.oracle import duck

# Unicode White_Space code points.
WHITE_SPACE = set(map(chr, [9, 10, 11, 12, 13, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287,
                            12288]))


def norm(s):
    return " ".join(unicodedata.normalize("NFKC", s).casefold().split())


def test_duplicate_names(spark, mid_dir):
    names = duck(mid_dir, "SELECT customer_id, customer_name FROM customers")
    groups = collections.defaultdict(list)
    for r in names:
        groups[norm(r["customer_name"])].append(r["customer_id"])
    want = {cid: (k, len(ids), min(ids)) for k, ids in groups.items() if len(ids) > 1 for cid in ids}
    got = {r.customer_id: (r.normalized_name, r.group_size, r.group_first_id)
           for r in Q.customer_duplicate_names(spark, mid_dir).collect()}
    assert got == want and got


def test_name_audit(spark, mid_dir):
    want = set()
    for r in duck(mid_dir, "SELECT customer_id, customer_name FROM customers"):
        s, cid = r["customer_name"], r["customer_id"]
        if s is None or s.strip("".join(WHITE_SPACE)) == "":
            want.add((cid, "name_missing"))
        if s is None:
            continue
        if len(s) > 255:
            want.add((cid, "name_too_long"))
        if s and (s[0] in WHITE_SPACE or s[-1] in WHITE_SPACE):
            want.add((cid, "name_untrimmed"))
        if unicodedata.normalize("NFC", s) != s:
            want.add((cid, "name_not_nfc"))
    got = {(r.customer_id, r.rule) for r in Q.customer_name_audit(spark, mid_dir).collect()}
    assert got == want and got


def test_profile_name_mismatch(spark, mid_dir):
    got = {r.customer_id for r in E.profile_name_mismatch(spark, mid_dir).collect()}
    latest = {r["customer_id"]: r["legal_name"] for r in duck(
        mid_dir, f"WITH {E.LATEST_PROFILE_CTE} SELECT customer_id, legal_name FROM prof")}
    want = {r["customer_id"] for r in duck(mid_dir, "SELECT customer_id, customer_name FROM customers")
            if latest.get(r["customer_id"]) is not None
            and norm(latest[r["customer_id"]]) != norm(r["customer_name"])}
    assert got == want


@pytest.mark.parametrize("text,ids", [
    # Made-up message texts for the test.
    ("Re: INV-12 and INV-12 again, also inv-13, INV 14 and #15", [12]),
    ("INV-99999999999999999999999 too long; INV-7x", [7]),
    ("see INV-001\r\nthanks", [1]),
    ("no citation here", []),
])
def test_citations(spark, text, ids):
    got = spark.createDataFrame([(text,)], "t string").select(cited_ids("t").alias("ids")).first().ids
    assert sorted(got) == ids


def test_name_audit_edge_names(spark):
    from tallyline.operators.quality import customer_name_audit
    # Made-up customer names for the test.
    names = [(1, "Acme Inc"), (2, "Café Ltd"), (3, "Acme Inc\t"), (4, " Acme"), (5, "   "),
             (6, "x" * 256), (7, "\U0001F600" * 255), (8, None)]
    df = spark.createDataFrame(names, "customer_id bigint, customer_name string")
    got = {tuple(r) for r in customer_name_audit(df).collect()}
    assert got == {(2, "name_not_nfc"), (3, "name_untrimmed"), (4, "name_untrimmed"), (5, "name_missing"),
                   (5, "name_untrimmed"), (6, "name_too_long"), (8, "name_missing")}
