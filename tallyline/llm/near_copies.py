"""Near copies by a set-similarity join along chosen paths.

Documents are sets of shingles (runs of five words); two are near copies if the
Jaccard similarity of their sets is 0.8 or more. A set is sketched by the least
hash of its shingles under each of 64 hash functions; two sets agree in such a
value with a probability equal to their similarity. Starting from all sets, a
run splits them again and again by the values at a few chosen positions, the
same ones for all sets of a bucket, until buckets are small. Near copies tend to
stay together and others part. Buckets that don't get smaller by splitting hold
sets that are all alike and are left whole. Then all pairs within each bucket
are compared by their full sets. Independent runs are added until a pair at the
threshold is found with the wanted probability, however deep its buckets were split.

Equal texts are joined as one, however many there are.

Defined results: a NULL text counts as empty; texts without words are alike to
nothing, though equal ones among them count as copies; a text of fewer than five
words is one shingle; rows with NULL or repeated ids are handled by their text;
added columns replace columns of the same names.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.linking import common_counts, count_links, name_classes
from tallyline.llm.tables import read_text_table
from tallyline.session import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCH = 64
RECALL = 0.999
# Splits that the first runs allow for. Sets that are split more often get further runs.
DEPTH = 3
# Buckets above this size are split further if that pays.
SMALL_BUCKET = 256
# A split pays if it leaves at most this part of the comparisons.
PAYS = 0.7

_SEEDS = np.random.default_rng(5).integers(1, 1 << 63, (SKETCH, 1), dtype=np.uint64) | np.uint64(1)


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct 64-bit hashes of all runs of ``words`` words of a text."""
    found = (text or "").split()
    if not found:
        return np.empty(0, np.uint64)
    hashed = hash_array(np.array(found, dtype=object), categorize=False)
    words = min(words, len(hashed))
    runs = np.zeros(len(hashed) - words + 1, np.uint64)
    for k in range(words):
        runs = (runs ^ hashed[k:k + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(32)
    return np.unique(runs)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The least value of the hashes under each of SKETCH functions."""
    least = np.full(SKETCH, 0xFFFFFFFF, np.uint64)
    for low in range(0, len(hashes), 4096):
        least = np.minimum(least, ((hashes[None, low:low + 4096] * _SEEDS) >> np.uint64(32)).min(axis=1))
    return least.astype(np.uint32).view(np.int32)


def runs_needed(similarity: float, recall: float, depth: int = DEPTH) -> int:
    """Runs after which a pair at ``similarity`` has met with probability
    ``recall``, if each run splits it ``depth`` times."""
    together = 1.0
    for _ in range(depth):
        one = similarity * together
        extra = 1 / similarity - 1
        together = (1 - extra) * one + extra * (1 - (1 - one) ** 2)
    return math.ceil(math.log(1 - recall) / math.log(1 - together))


def _children(path: Column, similarity: float) -> Column:
    """The buckets into which a set with ``sketch`` goes from the bucket
    ``path``: one for each chosen position, 1 / ``similarity`` on average."""
    def child(salt: int) -> Column:
        at = F.pmod(F.xxhash64(path, F.lit(salt)), F.lit(SKETCH)).cast("int")
        return F.xxhash64(path, at, F.get("sketch", at))

    extra = F.pmod(F.xxhash64(path, F.lit(0)), F.lit(1000)) < F.lit(round(1000 * (1 / similarity - 1)))
    return F.array_distinct(F.when(extra, F.array(child(1), child(2))).otherwise(F.array(child(1))))


def path_buckets(sketches: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Final buckets of all runs as distinct (bucket, node), from ``sketches``
    (node, sketch)."""
    found, done, depth = [], 0, DEPTH
    while sketches is not None and done < (wanted := runs_needed(similarity, recall, depth)):
        buckets, reached, sketches = _split(sketches, range(done, wanted), similarity)
        found += buckets
        done, depth = wanted, max(depth, reached)
    buckets = found[0]
    for more in found[1:]:
        buckets = buckets.unionByName(more)
    return buckets.distinct()


def _split(sketches: DataFrame, runs: range, similarity: float) -> tuple[list[DataFrame], int, DataFrame | None]:
    """Final buckets of some runs, the most splits made, and the sketches of the sets that were
    split more than DEPTH times, if any."""
    opened = sketches.select("node", F.explode(F.array(*[F.lit(run).cast("long") for run in runs])).alias("parent"))
    done, depth, deep = [], 0, None
    while True:
        split = opened.join(sketches, "node").select(
            "node", "parent", F.explode(_children(F.col("parent"), similarity)).alias("bucket"))
        sizes = split.groupBy("parent", "bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        sizes = stored(sizes, "sizes")
        if depth:
            # A parent whose members stay together is compared as it is.
            pairs = sizes.groupBy("parent").agg(F.sum(F.col("size") * F.col("size")).alias("pairs"))
            parents = opened.groupBy("parent").agg(F.count(F.lit(1)).alias("members")).join(pairs, "parent", "left")
            whole = F.coalesce("pairs", F.lit(0)) > F.lit(PAYS) * F.col("members") * F.col("members")
            parents = stored(parents.select("parent", whole.alias("whole")), "parents")
            done.append(opened.join(parents.where("whole"), "parent").select(F.col("parent").alias("bucket"), "node"))
            sizes = sizes.join(parents.where("not whole"), "parent").drop("whole")
        split = stored(split.join(sizes, ["parent", "bucket"]).select("bucket", "node", "size"), "split")
        if depth >= DEPTH and not split.isEmpty():
            deep = deep or sketches
        depth += 1
        done.append(split.where(F.col("size") <= SMALL_BUCKET).select("bucket", "node"))
        opened = split.where(F.col("size") > SMALL_BUCKET).select("node", F.col("bucket").alias("parent"))
        if opened.isEmpty():
            return done, depth, deep
        # Few sets are left in large buckets; only their sketches are read again.
        sketches = stored(sketches.join(opened.select("node").distinct(), "node", "left_semi"), "open-sketches")


def with_text_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text_key``, equal for equal texts."""
    return docs.withColumn("text_key", F.md5(F.coalesce("text", F.lit(""))))


def text_classes(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """(node, class_id, n_links, head) for every distinct text of ``docs``
    (text_key, doc_id, text); ``node`` is its key. One text of each class is its head."""
    texts = stored(docs.groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies")), "texts")

    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(key, sketch(hashes)) for key, text in zip(batch["text_key"], batch["text"]) if len(hashes := shingles(text))]
            yield pd.DataFrame(found, columns=["node", "sketch"])

    sketches = stored(docs.select("text_key", "text").mapInPandas(sketched, "node string, sketch array<int>")
                      .dropDuplicates(["node"]), "sketches")
    members = path_buckets(sketches, similarity, recall)

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # 32 bits of each hash tell the shingles of two texts apart.
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"], "copies": batch["copies"], "payload": [
                np.unique(shingles(text).astype(np.uint32)).tobytes() for text in batch["text"]]})

    def alike(payloads: list[bytes]) -> np.ndarray:
        sets = [np.frombuffer(p, np.uint32).astype(np.int64) for p in payloads]
        sizes, common = np.array([len(s) for s in sets]), common_counts(sets)
        return common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6

    candidates = texts.join(members.select(F.col("node").alias("text_key")).distinct(), "text_key")
    rows = docs.select("text_key", "doc_id", "text").alias("d").join(
        candidates.alias("c"), F.expr("d.text_key = c.text_key and d.doc_id <=> c.doc_id"))
    payloads = rows.select(F.col("d.text_key").alias("node"), "copies", "text").mapInPandas(
        full_sets, "node string, copies long, payload binary")
    links = count_links(members.withColumn("home", F.lit(True)), payloads, alike)

    nodes = texts.select(F.col("text_key").alias("node"), F.col("doc_id").alias("id"), "copies")
    return name_classes(nodes, links)


def near_copies(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``docs`` with ``class_id``, the least ``doc_id`` among the documents that
    are connected by near copies, ``n_links``, the number of other documents
    that are near copies of this one, and ``text_key``, equal for equal texts."""
    docs = with_text_key(docs.drop("class_id", "n_links", "head"))
    classes = text_classes(docs, similarity, recall).drop("head")
    return docs.join(classes.withColumnRenamed("node", "text_key"), "text_key")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class only, that with the least ``doc_id``."""
    keyed = with_text_key(docs.select("doc_id", "text", F.struct("*").alias("row")))
    heads = text_classes(keyed).where("head").select(F.col("node").alias("text_key"))
    # One row of each text is chosen before the join, which then finds the rows in place: they move once.
    first = F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id"))
    return keyed.groupBy("text_key").agg(first.alias("row")).join(heads, "text_key", "left_semi").select("row.*")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of near copies of every document."""
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_copies(docs).select("doc_id", "class_id", "n_links")
