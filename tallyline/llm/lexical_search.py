"""Ranked search by words: the best documents for each of many queries.

Documents stay where they are. A task splits a batch of them into posting lists
of the queries' terms and ranks each query on these lists. Short lists are
added up term by term. Their sums then act as one more list in a pass over
the documents that skips what can't reach the best scores found so far: long
lists with little weight are only looked up for documents that can still get there.
A task keeps its best documents of each query, and the best of all tasks win.

A term's weight falls with the number of documents that hold it, and its
occurrences count less and less, the less the longer the document is. All scores
are integers.

Defined results: a NULL or empty text matches nothing; repeated rows are ranked
each; equal scores go by ascending id, NULL first; rows of ``items`` with
the same id are one query with all their terms; a query without matches has no rows; other columns are not used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.tables import read_text_table
from tallyline.llm.words import byte_table, joined_bytes, word_slices

BEST = 10
# Everything in ASCII but digits and letters.
BETWEEN = ~(byte_table(b"0123456789abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 128))
# Terms of all queries that are ranked in one pass over the documents.
TERMS_PER_PASS = 1_000_000
# A list is short if it holds at most this part of a batch's documents.
SHORT_PART = 16
# Documents that are ranked at once between updates of the score to reach.
STEP = 2048

# Share of a document's length in how much an occurrence counts, in percent.
LENGTH_SHARE = 75
NO_ID = np.iinfo(np.int64).min


@dataclass
class Best:
    """The best documents of one query so far."""

    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def to_reach(self, most: int) -> int:
        return int(self.scores[-1]) if len(self.scores) == most else 1

    def add(self, ids: np.ndarray, scores: np.ndarray, most: int) -> None:
        ids, scores = np.append(self.ids, ids), np.append(self.scores, scores)
        order = np.lexsort((ids, -scores))[:most]
        self.ids, self.scores = ids[order], scores[order]


def count_terms(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, and the posting lists of ``terms`` one after another: (term, text, occurrences), sorted."""
    data, starts = joined_bytes(texts)
    lengths, found = np.zeros(len(texts), np.int64), [np.empty(0, np.int64)]
    for begins, codes, known in word_slices(data, BETWEEN, BETWEEN):
        text = np.searchsorted(starts, begins, side="right") - 1
        lengths += np.bincount(text, minlength=len(texts))
        term = pc.index_in(known, value_set=terms).fill_null(-1).to_numpy().astype(np.int64)[codes]
        found.append((term * len(texts) + text)[term >= 0])
    keys, n = np.unique(np.concatenate(found), return_counts=True)
    return lengths, *np.divmod(keys, max(len(texts), 1)), n


def rank_batch(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, best: Best, most: int) -> None:
    """Put the batch's documents that belong there among the ``best`` of one query.
    ``lists`` has the documents (ascending) and the gains of each of its terms."""
    short = [x for x in lists if len(x[0]) * SHORT_PART <= len(ids)]
    summed = np.zeros(len(ids), np.int64)
    for docs, gains in short:
        summed[docs] += gains
    long = sorted((x for x in lists if len(x[0]) * SHORT_PART > len(ids)), key=lambda x: x[1].max())
    # What the weakest k long lists can add together.
    reach = np.cumsum([0, *(gains.max() for _, gains in long)])
    started = np.flatnonzero(summed)
    for begin in range(0, len(ids), STEP):
        wanted = best.to_reach(most)
        # Documents that only the weakest lists hold can't get there; all others are in a stronger list or have a sum.
        weak = int(np.searchsorted(reach, wanted)) - 1
        ranges = [np.searchsorted(docs, [begin, begin + STEP]) for docs in (started, *(docs for docs, _ in long[weak:]))]
        docs = np.unique(np.concatenate([x[a:b] for x, (a, b) in zip([started, *(d for d, _ in long[weak:])], ranges)]))
        scores = summed[docs]
        for k in range(len(long), 0, -1):
            able = scores + reach[k] >= wanted
            docs, scores = docs[able], scores[able]
            if not len(docs):
                break
            held, gains = long[k - 1]
            at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
            scores = scores + np.where(held[at] == docs, gains[at], 0)
        good = scores >= wanted
        if good.any():
            best.add(ids[docs[good]], scores[good], most)


def query_terms(items: DataFrame) -> DataFrame:
    """(item_id, term, times) of the queries' texts."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    words = F.regexp_extract_all(F.translate("text", upper, lower), F.lit(r"[^\x00-/:-@\[-`{-\x7F]+"), F.lit(0))
    return items.select("item_id", F.explode(words).alias("term")).groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("times"))


def _rank_pass(docs: DataFrame, queries: pa.Table, most: int) -> DataFrame:
    """(item, doc_id, score) of each task's best documents; ``item`` is a position in the queries' distinct ids."""
    context = docs.sparkSession.sparkContext
    terms = queries["term"].combine_chunks().unique()
    asked = context.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # After the terms' numbers of documents: documents with words, and all their words.
        n = np.zeros(len(asked.value) + 2, np.int64)
        for batch in batches:
            lengths, term, _, _ = count_terms(batch.column("text"), asked.value)
            n += np.append(np.bincount(term, minlength=len(asked.value)), [np.count_nonzero(lengths), lengths.sum()])
        held = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(n[held])], ["term", "n"])

    counts = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    n = np.zeros(len(terms) + 2, np.int64)
    n[counts["term"].to_numpy()] = counts["n"].to_numpy()
    *held, texts, words = map(int, n)
    weights = [floor(1000 * log((2 * texts + 2) / (2 * k + 1))) for k in held]
    items = queries["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    order = np.argsort(items.indices.to_numpy(), kind="stable")
    places = pc.index_in(queries["term"].combine_chunks(), value_set=terms).to_numpy()[order]
    borders = np.flatnonzero(np.diff(items.indices.to_numpy()[order])) + 1
    plans = context.broadcast([*zip(np.split(places, borders), np.split(queries["times"].to_numpy()[order], borders))])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best() for _ in plans.value]
        for batch in batches:
            lengths, term, text, times = count_terms(batch.column("text"), asked.value)
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            size = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * texts // max(words, 1)
            gains = 1_000_000_000 * times // (1000 * times + 8 * size[text])
            begins = np.searchsorted(term, np.arange(len(weights) + 1))
            for found, (own, repeats) in zip(best, plans.value):
                lists = [(text[begins[t]:begins[t + 1]], gains[begins[t]:begins[t + 1]] * (weights[t] * k))
                         for t, k in zip(own.tolist(), repeats.tolist()) if begins[t] < begins[t + 1] and weights[t]]
                if lists:
                    rank_batch(lists, ids, found, most)
        for k, found in enumerate(best):
            if len(found.ids):
                yield pa.RecordBatch.from_arrays([pa.array([k] * len(found.ids), pa.int64()), pa.array(found.ids, mask=found.ids == NO_ID),
                                                  pa.array(found.scores)], ["item", "doc_id", "score"])

    ranked = docs.select("doc_id", "text").mapInArrow(rank, "item long, doc_id long, score long")
    names = pa.table({"item": pa.array(range(len(items.dictionary)), pa.int64()), "item_id": items.dictionary})
    return ranked.join(docs.sparkSession.createDataFrame(names), "item")


def search(docs: DataFrame, items: DataFrame, most: int = BEST) -> DataFrame:
    """The ``most`` best of ``docs`` (doc_id, text) for each of ``items`` (item_id, text): (item_id, rank, doc_id, score).

    Documents are read twice, to weigh the terms and to rank. More than TERMS_PER_PASS
    query terms are dealt out to several passes, so what tasks get of the queries is bounded.
    """
    terms = query_terms(items)
    size = terms.count()
    passes = -(-size // TERMS_PER_PASS)
    parts = [_rank_pass(docs, part, most) for k in range(passes)
             if len(part := terms.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).toArrow())]
    if not parts:
        return docs.limit(0).select(F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id"), F.lit(0).alias("rank"),
                                    F.col("doc_id").cast("long"), F.lit(0).cast("long").alias("score"))
    ranked = parts[0]
    for part in parts[1:]:
        ranked = ranked.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    return search(read_text_table(spark, data_dir, "documents"), read_text_table(spark, data_dir, "benchmark"))
