"""Operators on whole tables: near copies, embeddings, shards, mixes and the
pipeline, on small rows made up here, against brute force."""

from collections import Counter

import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyline.llm import embeddings, linking, mixing, near_copies, sharding


def components(nodes, links):
    found = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


@pytest.fixture
def small_blocks(monkeypatch):
    """Blocks and buckets so small that a few rows fill several."""
    monkeypatch.setattr(linking, "BLOCK", 8)
    monkeypatch.setattr(near_copies, "SMALL_BUCKET", 8)


def test_near_copies_match_brute_force(spark, small_blocks):
    rng = np.random.default_rng(1)
    texts = [None, "", "two words", "two words", "x" * 3000]
    for size in (30, 60, 120):
        base = [f"w{x}" for x in rng.integers(0, 10**6, size)]
        for _ in range(25):
            copy = list(base)
            for at in rng.integers(0, size, rng.integers(0, 4)):
                copy[at] = f"n{rng.integers(10**6)}"
            texts.append(" ".join(copy))
    texts += [" ".join(f"w{x}" for x in rng.integers(0, 10**6, 50)) for _ in range(40)] + texts[10:14]
    got = near_copies.near_copies(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), recall=0.999999)
    sets = [set(near_copies.shingles(t).tolist()) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i)
             if (texts[i] or "") == (texts[j] or "") or len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) > 0]
    counts, classes = Counter(x for pair in links for x in pair), components(range(len(texts)), links)
    assert {r.doc_id: (r.class_id, r.n_links) for r in got.collect()} == {i: (classes[i], counts[i]) for i in classes}


def test_one_copy_stays(spark):
    text = "one two three four five six"
    rows = [(3, text, "a"), (1, text, "b"), (None, "other", "c"), (None, "other", "c"), (1, text, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id string")
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == {(1, text, "b"): 1, (None, "other", "c"): 1}


def test_one_near_copy_stays_when_ids_repeat(spark):
    base = [f"w{x}" for x in range(100)]
    texts = [" ".join([*base[:99], end]) for end in ("a", "b", "c")]
    docs = spark.createDataFrame([(7, texts[0]), (7, texts[1]), (None, texts[2]), (9, "another text")], "doc_id long, text string")
    assert sorted(r.doc_id for r in near_copies.drop_near_copies(docs).collect()) == [7, 9]


def test_vectors_match_brute_force(spark, small_blocks):
    rng = np.random.default_rng(2)
    vectors = [rng.normal(size=16) for _ in range(60)]
    vectors += [vectors[0] + rng.normal(size=16) * 0.08 for _ in range(40)] + [vectors[1] * 3, vectors[2]]
    odd = [None, [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0, 2.0], [0.0] * 16]
    rows = [*enumerate([*([*map(float, v)] for v in vectors), *odd])]
    got = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), recall=0.99999)
    unit = np.stack(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    links = [(i, j) for i in range(len(unit)) for j in range(i) if unit[i] @ unit[j] >= 0.95]
    counts, heads = Counter(x for pair in links for x in pair), components([i for i, _ in rows], links)
    assert {r.vec_id: (r.n_links, r.component_id) for r in got.collect()} == {i: (counts[i], heads[i]) for i in heads}


@pytest.mark.parametrize("power", [0, 0.5, 1])
def test_neighbours_are_found_however_vectors_spread(power):
    rng = np.random.default_rng(8)
    spread = np.arange(1, 129) ** -float(power)

    def unit(rows):
        return rows / np.linalg.norm(rows, axis=1)[:, None]

    points = unit(rng.normal(size=(4000, 128)) * spread)
    sample, tested = points[:3000], points[3000:]
    books = embeddings.fit_codebook(sample[:, :64], 12), embeddings.fit_codebook(sample[:, 64:], 12)
    reach = embeddings.fit_reach(sample, books, 0.95, embeddings.RECALL)
    way = rng.normal(size=tested.shape) * spread
    near = 0.95 * tested + np.sqrt(1 - 0.95**2) * unit(way - (way * tested).sum(axis=1)[:, None] * tested)
    far = [embeddings.border_distances(tested[:, part], book) for part, book in zip((slice(64), slice(64, None)), books)]
    homes = [embeddings.squared_distances(near[:, part], book).argmin(axis=1) for part, book in zip((slice(64), slice(64, None)), books)]
    found = [a * len(books[1]) + b in embeddings.visited_cells((left, right), reach) for left, right, a, b in zip(*far, *homes)]
    assert np.mean(found) >= 0.95


def test_sets_that_are_split_often_get_more_runs(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "SMALL_BUCKET", 2)
    rng = np.random.default_rng(3)
    # All sets share half of their values, so that they part slowly; the pairs agree in four fifths.
    common = rng.integers(0, 9, near_copies.SKETCH)
    rows = []
    for k in range(200):
        own = np.where(rng.random(near_copies.SKETCH) < 0.5, common, rng.integers(10, 1 << 30, near_copies.SKETCH))
        rows += [(f"{k}a", own.tolist()), (f"{k}b", np.where(rng.random(near_copies.SKETCH) < 0.8, own, -k - 1).tolist())]
    buckets = near_copies.path_buckets(spark.createDataFrame(rows, "node string, sketch array<int>"), 0.8, 0.99)
    together = {}
    for r in buckets.collect():
        together.setdefault(r.bucket, set()).add(r.node)
    met = {k for nodes in together.values() for k in range(200) if {f"{k}a", f"{k}b"} <= nodes}
    assert len(met) >= 190


def test_common_counts():
    sets = [np.array(sorted(s), np.int64) for s in ([1, 2, 3], [2, 3], [], [9])]
    assert linking.common_counts(sets).tolist() == [[2, 2, 0, 0], [2, 2, 0, 0], [0, 0, 0, 0], [0, 0, 0, 0]]


def test_communication_matrix_is_exact_and_fair():
    parts = [50, 0, 7, 93]
    draws = np.array([sharding.communication_matrix(parts, 4, seed) for seed in range(400)])
    assert (draws.sum(axis=2) == parts).all() and (draws.sum(axis=1) == [38, 38, 37, 37]).all()
    assert np.allclose(draws.mean(axis=0), np.outer(parts, [38, 38, 37, 37]) / 150, atol=0.5)


def test_shards_have_exact_sizes_and_gapless_slots(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_TO_ORDER", 10)
    rows = spark.range(1003, numPartitions=7).select(F.when(F.col("id") > 400, F.col("id")).alias("doc_id"), F.lit("x").alias("shard"))
    got = [(r.shard, r.slot) for r in sharding.shuffle_into_shards(rows, 24).collect()]
    sizes = Counter(shard for shard, _ in got)
    assert sorted(got) == [(s, k) for s in range(24) for k in range(sizes[s])]
    assert set(sizes.values()) == {41, 42} and len(got) == 1003
    assert sharding.shuffle_into_shards(rows.limit(0), 3).count() == 0


def test_targets_stop_at_three_passes(spark):
    rows = spark.createDataFrame([("a", 100), ("b", 10), (None, 20), ("c", 0)], "source string, source_size long")
    got = {r.source: round(r.target, 6) for r in mixing.source_targets(rows).collect()}
    # Weights: a 1, b 2, c 3, none 1. c has nothing and b stops at 30, so a and none share 100.
    assert got == {"a": 50, "b": 30, "c": 0, None: 50}


def test_mix_comes_near_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_TO_ORDER", 50)
    rng = np.random.default_rng(3)
    rows = [(i, f"s{i % 3}" if i % 7 else None, int(rng.integers(0, 200)), float(rng.random()), "x") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double, target string")
    got = mixing.mix_sources(docs).toPandas()
    assert len(got) == 900 and got["times"].between(0, 3).all()
    taken = (got["size"] * got["times"]).groupby(got["source"].fillna("-")).sum()
    assert np.allclose(taken, got.groupby(got["source"].fillna("-"))["target"].first(), rtol=0.002)
    part = got[got["times"] % 1 == 0].groupby("times")["quality"].mean()
    assert part.iloc[-1] > part.iloc[0]


def test_a_long_document_does_not_end_the_sample(spark):
    """It is longer than its source's target, which the others can reach."""
    rows = [(i, "a", 600 + i % 7, 1.0) for i in range(2000)] + [(-1, "a", 1_500_000, 1.0), (-2, "b", 800_000, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double")
    got = mixing.mix_sources(docs).where("source = 'a'").toPandas()
    assert abs((got["size"] * got["times"]).sum() - got["target"][0]) <= 303


def test_order_of_rows_does_not_change_the_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_TO_ORDER", 20)
    rng = np.random.default_rng(6)
    rows = [(i // 3 if i % 5 else None, f"s{i % 2}", int(rng.integers(1, 9)), float(rng.choice([0.1, 0.5])), f"t{i}") for i in range(400)]
    mixes = []
    for parts in (1, 3):
        docs = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double, text string").repartition(parts)
        mixes.append(sorted((r.text, r.times) for r in mixing.mix_sources(docs).collect()))
        rng.shuffle(rows)
        rows = [(None if a is None else int(a), str(b), int(c), float(d), str(e)) for a, b, c, d, e in rows]
    assert mixes[0] == mixes[1] and len({n for _, n in mixes[0]}) > 1


def test_documents_without_words_stay_in_the_mix(spark):
    rows = [(1, "a", 0, 0.1), (2, "a", 100, 1.0), (3, "b", 90, 1.0), (4, "c", 0, 0.1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double")
    assert {r.doc_id: r.times for r in mixing.mix_sources(docs).where("size = 0").collect()} == {1: 1, 4: 1}


def test_pipeline_keeps_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns = docs.columns
    extra = docs.withColumn("size", F.lit("kept")).unionByName(
        spark.createDataFrame([(None, None, None, None, None, None)], docs.schema.add("size", "string")))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, extra, small_dir)
        assert kept.columns == [*columns, "size"] and kept.count() > 0.7 * extra.count(), name
    assert corpus_pipeline.run(spark, small_dir).where("not round_trip").count() == 0
