"""Phrases, host rules and ranked search on small rows made up here, against direct computations."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyline.llm import collocations, host_rules, lexical_search, words

LOWER = {c: c + 32 for c in range(65, 91)}
ODD_TEXTS = [None, "", " \t\n", ".,;", "One", "one ONE one", "É é 漢字 😀 ok", "a\x0bb\x0cc\rd\x85e f", "*** | 100%\n\n***"]


@pytest.fixture
def texts():
    rng = np.random.default_rng(1)
    common = ["the", "of", "New", "York", "city", "é", "it's", "a.b", "x,", "end;\n", "漢"]
    made = [" ".join(rng.choice(common, rng.integers(1, 60))) for _ in range(120)]
    return ODD_TEXTS + made + ["New York city hall " * 300] + made[:5]


@pytest.fixture
def docs(spark, texts):
    """Rows with repeated texts, missing and rare languages, few hosts and a clashing column."""
    rows = [(i, text, [None, "en", "fr", "und"][i % 4], [None, "a.org", "b.org"][min(i % 7, 2)], "kept") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n string").repartition(5)


def phrases_by_brute_force(rows, least, most):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            found = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(found)
            counts[lang or "und"].update(tuple(found[i:i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    want = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                   if 100 * a >= 80 * f[p[i:i + k]]}
        scored = []
        for p in frequent.keys() - covered:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        want += [(lang, rank, p.decode(), -a, left, right, sizes[lang], -score)
                 for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(want)


@pytest.mark.parametrize("slice_bytes, bits", [(200, 1 << 27), (8 << 20, 64)])
def test_phrases_match_brute_force(docs, monkeypatch, slice_bytes, bits):
    """Also when texts are cut into many slices, and when the bitmap is full and rules nothing out."""
    find = collocations.frequent_bits
    if bits == 64:
        monkeypatch.setattr(collocations, "frequent_bits", lambda phrases: find(phrases) | ~np.uint64(0))
    monkeypatch.setattr(words, "SLICE_BYTES", slice_bytes)
    got = sorted(map(tuple, collocations.find_collocations(docs, least=5, most=40).collect()))
    want = phrases_by_brute_force([(r.lang, r.text) for r in docs.collect()], 5, 40)
    assert got == want and len(want) > 60


def test_large_counts_are_exact(spark):
    """Twice the count by the parts' sum, where products pass 64 bits."""
    n = 9 * 10**15
    stripes = [("en", "new", 0, n + 7, [("york", n)]), ("en", "york", 0, n + 1, [])]
    rows = spark.createDataFrame(stripes, "lang string, prefix string, part int, total long, following array<struct<word:string,n:long>>")
    assert [r.score for r in collocations.score_phrases(rows).collect()] == [2_000_000 * n // (2 * n + 8)]


def measures_by_hand(text):
    found = re.findall("[^ \t-\r]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search("[^ \t-\r]", x)]
    windows = Counter(zip(found, found[1:], found[2:]))
    repeated = {i + k for i in range(len(found) - 2) if windows[tuple(found[i:i + 3])] > 1 for k in range(3)}
    return (len(found), sum(map(len, found)), len(re.findall("[#*$%&|<>]", text or "")), len(lines),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_match_a_direct_computation(docs, texts):
    rows = host_rules.measure_texts(docs).collect()
    assert len(rows) == len(texts) and {r.n for r in rows} == {"kept"}
    for r in rows:
        assert tuple(r[m] for m in host_rules.MEASURES) == measures_by_hand(texts[r.doc_id])


def test_hosts_with_mostly_bad_documents_are_rejected(spark):
    """One bad document doesn't condemn a small host; many do condemn a large one."""
    good = " ".join(f"word{i}" for i in range(60))
    rows = [("bad.org", good + " # # # # # # #" * (i % 10 > 0)) for i in range(200)]
    rows += [(f"host{i % 20}", good) for i in range(2000)] + [("tiny.org", good + " # # # # # # #"), (None, good), (None, None)]
    docs = spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)], "doc_id long, host string, text string, kept string")
    measured = host_rules.measure_texts(docs).drop("text")
    rates = {r.host: r for r in host_rules.host_failure_rates(measured, "host").collect()}
    assert rates["bad.org"].symbols > 0.8 and 0 < rates["tiny.org"].symbols < 1 and rates["host3"].symbols < 0.05
    judged = host_rules.judge_documents(measured, "host").collect()
    assert {r.host for r in judged if r.host_rejected} == {"bad.org"} and len(judged) == len(rows)
    assert all(r.kept == (r.host != "bad.org" and r.n_words >= 50) for r in judged)


def search_by_brute_force(rows, items, most):
    terms = re.compile(r"[^\x00-/:-@\[-`{-\x7F]+")
    held = {k: Counter(terms.findall((text or "").translate(LOWER))) for k, text in rows}
    n, total = sum(map(bool, held.values())), sum(c.total() for c in held.values())
    having = Counter(t for c in held.values() for t in c)
    want = []
    for item, text in items:
        scores = []
        for k, c in held.items():
            size = 25 + 75 * c.total() * n // total
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * having[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * size))
                        for t, times in Counter(terms.findall((text or "").translate(LOWER))).items() if c[t])
            if score:
                scores.append((-score, k))
        want += [(item, rank, k, -score) for rank, (score, k) in enumerate(sorted(scores)[:most], 1)]
    return sorted(want)


@pytest.mark.parametrize("step, terms_per_pass", [(4, 10**6), (2048, 5)])
def test_search_matches_brute_force(spark, docs, texts, monkeypatch, step, terms_per_pass):
    monkeypatch.setattr(lexical_search, "STEP", step)
    monkeypatch.setattr(lexical_search, "TERMS_PER_PASS", terms_per_pass)
    items = [(k, text) for k, text in enumerate([*ODD_TEXTS, "New York, new york", "the of it's city a b hall", "unknown", *texts[20:30]])]
    found = lexical_search.search(docs, spark.createDataFrame(items, "item_id long, text string"), most=7)
    assert sorted(map(tuple, found.collect())) == search_by_brute_force([*enumerate(texts)], items, 7)


def test_empty_tables(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([(1, "new york")], "item_id long, text string")
    assert collocations.find_collocations(none).count() == 0
    assert host_rules.judge_documents(host_rules.measure_texts(none), "source").count() == 0
    assert lexical_search.search(none, items).count() == lexical_search.search(docs, items.limit(0)).count() == 0
