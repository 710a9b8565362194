"""Language-model scores of documents by stupid backoff.

The model counts all words, pairs and triples of words over all documents. A
word scores the share of the two words before it that it follows; a triple that
no other document has backs off to the pair, and such a pair to the word's own
share, each time at a constant cost. A document's score is the mean logarithm
over its words.

The model is as large as the texts, so it is never gathered. Documents are read
in large blocks. Each block sends its n-grams, every one once with its count, to
the tasks that add up a range of keys, and gets back what other blocks have. A
frequent n-gram is thus one entry per block, and no task has more of it than of
any other. The larger a block, the fewer n-grams and the fewer bytes for each.

Defined results: a NULL or empty text has no words and a NULL score; rows with
NULL or repeated ids are scored one by one; ``text`` is left out, other columns
pass through, and ``n_words`` and ``fluency`` replace columns of those names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyline.llm.tables import read_text_table
from tallyline.session import stored

BACKOFF = 0.4
# Words after which a block ends, and words of all texts for each range of keys. Words, pairs and triples have ranges of their own.
BLOCK_WORDS = 2_200_000
RANGE_WORDS = 3_000_000
LEAST_RANGES = 12
# Words that are text at a time; of the others in a block only hashes are kept.
TEXT_WORDS = 200_000
# Stands before the first word of a text.
START = np.uint64(0x5851F42D4C957F2D)


def pack(numbers: np.ndarray) -> bytes:
    """Compressed, with bytes of equal weight side by side, as the leading ones are mostly zero."""
    planes = numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def followed(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of n-grams from the keys of what comes before and of the last word."""
    key = before * np.uint64(0x9E3779B97F4A7C15) + word
    key = (key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return key ^ (key >> np.uint64(32))


def ngrams(lengths: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where texts start, the text of each position, and the keys of the word, pair
    and triple that end there, in three rows. Each text with words has a start before them."""
    texts = np.flatnonzero(lengths)
    owner = np.repeat(texts, lengths[texts] + 1)
    starts = np.cumsum(lengths[texts] + 1) - lengths[texts] - 1
    one = np.full(len(owner), START)
    inside = np.ones(len(owner), bool)
    inside[starts] = False
    one[inside] = words
    before = np.roll(one, 1)
    before[starts] = START
    two = followed(before, one)
    before = np.roll(two, 1)
    before[starts] = two[starts]
    return starts, owner, np.stack([one, two, followed(before, one)])


def _hashed(words: list[str]) -> np.ndarray:
    codes, known = pd.factorize(np.array(words, dtype=object))
    return hash_array(known, categorize=False)[codes]


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block of texts: their other columns, lengths and words."""
    def block(rows: pa.RecordBatch, lengths: list[int], words: np.ndarray) -> pa.RecordBatch:
        codes, known = pd.factorize(words)
        kept = pa.StructArray.from_arrays(rows.columns, fields=list(rows.schema))
        data = [pack(np.array(lengths, np.int64)), pack(known), pack(codes.astype(np.int32))]
        return pa.RecordBatch.from_arrays(
            [rows.column("_row")[:1], pa.array([len(words)], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(kept)], pa.int32()), kept),
             *(pa.array([x], pa.binary()) for x in data)], ["block", "words", "kept", "lengths", "known", "codes"])

    for batch in batches:
        rows, first, lengths, hashes, words, size = batch.drop_columns(["_text"]), 0, [], [], [], 0
        for k, text in enumerate(batch.column("_text")):
            found = (text.as_py() or "").split()
            lengths.append(len(found))
            words += found
            size += len(found)
            ends = size >= BLOCK_WORDS or k == len(rows) - 1
            if ends or len(words) >= TEXT_WORDS:
                hashes.append(_hashed(words))
                words = []
            if ends:
                yield block(rows.slice(first, len(lengths)), lengths, np.concatenate(hashes))
                first, lengths, hashes, size = k + 1, [], [], 0


def _block_ngrams(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``ngrams`` finds in a block."""
    return ngrams(unpack(row["lengths"], np.int64), unpack(row["known"], np.uint64)[unpack(row["codes"], np.int32)])


def _sum_range(asked: pa.Table) -> pa.Table:
    """For each block, in the order of its keys, how often all other blocks have them."""
    keys = [np.cumsum(unpack(x.as_py(), np.uint64), dtype=np.uint64) for x in asked["keys"]]
    own = np.concatenate([unpack(x.as_py(), np.int64) for x in asked["n"]])
    at, distinct = pd.factorize(np.concatenate(keys))
    others = np.bincount(at, own, len(distinct)).astype(np.int64)[at] - own
    parts = np.split(others, np.cumsum([len(k) for k in keys])[:-1])
    return pa.table({"block": asked["block"], "range": asked["range"], "others": pa.array([pack(x) for x in parts], pa.binary())})


def _in_other_texts(owner: np.ndarray, at: np.ndarray, total: np.ndarray) -> np.ndarray:
    """How often texts other than its own have the n-gram of each position; one that occurs once is in no other."""
    others, several = np.zeros(len(at), np.int64), np.flatnonzero(total > 1)
    pairs, _ = pd.factorize(owner[several] * (at.max(initial=0) + 1) + at[several])
    others[several] = total[several] - np.bincount(pairs)[pairs]
    return others


def score_fluency(docs: DataFrame, reread: bool = False) -> DataFrame:
    """``docs`` without ``text`` and with ``n_words`` and ``fluency``, the mean natural logarithm of
    the words' scores under a model of all ``docs``.

    ``reread`` says that ``docs`` has the same rows in the same order each time it is read, as the scan
    of a table has. Otherwise a copy of its words is stored, which takes about as much disk as the texts.
    """
    docs = docs.drop("n_words", "fluency")
    read = docs.withColumn("_row", F.monotonically_increasing_id()).withColumnRenamed("text", "_text")
    kept = T.StructType([f for f in read.schema if f.name != "_text"])
    blocks = read.mapInArrow(_read_blocks, T.StructType([
        T.StructField("block", T.LongType()), T.StructField("words", T.LongType()), T.StructField("kept", T.ArrayType(kept)),
        *(T.StructField(name, T.BinaryType()) for name in ("lengths", "known", "codes"))]))
    if not reread:
        blocks = stored(blocks, "blocks")
    everything = blocks.agg(F.sum("words")).first()[0] or 0
    ranges = max(LEAST_RANGES, -(-everything // RANGE_WORDS))
    borders = np.array([k * 2**64 // ranges for k in range(1, ranges)], np.uint64)
    # Moved once, for the questions and for the scores.
    blocks = blocks.repartition("block")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                for order, keys in enumerate(_block_ngrams(row)[2]):
                    distinct, n = np.unique(keys, return_counts=True)
                    cuts = np.searchsorted(distinct, borders)
                    yield pa.RecordBatch.from_pydict({
                        "block": pa.array([row["block"]] * ranges, pa.int64()), "range": pa.array(range(order * ranges, (order + 1) * ranges), pa.int32()),
                        "keys": pa.array([pack(np.diff(x, prepend=np.uint64(0))) for x in np.split(distinct, cuts)], pa.binary()),
                        "n": pa.array([pack(x) for x in np.split(n, cuts)], pa.binary())})

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        row = block.select(["lengths", "known", "codes"]).to_pylist()[0]
        starts, owner, keys = _block_ngrams(row)
        counts = answers.sort_by("range")["others"]

        def totals(order: int) -> tuple[np.ndarray, np.ndarray]:
            """For each position, which of the distinct n-grams ends there, and how often all texts have it."""
            _, at, n = np.unique(keys[order], return_inverse=True, return_counts=True)
            return at, (n + np.concatenate([unpack(x.as_py(), np.int64) for x in counts[order * ranges:(order + 1) * ranges]]))[at]

        one, (at, two) = totals(0)[1], totals(1)
        two_others = _in_other_texts(owner, at, two)
        three_others = _in_other_texts(owner, *totals(2))
        scores = np.where(
            three_others > 0, np.log(np.maximum(three_others, 1) / np.roll(two, 1)), np.where(
                two_others > 0, np.log(BACKOFF * np.maximum(two_others, 1) / np.roll(one, 1)),
                np.log(BACKOFF**2 * one / max(everything, 1))))
        scores[starts] = 0
        lengths = unpack(row["lengths"], np.int64)
        mean = np.bincount(owner, scores, len(lengths)) / np.maximum(lengths, 1)
        rows = block["kept"].combine_chunks().flatten()
        return pa.Table.from_arrays([rows, pa.array(lengths), pa.array(mean, mask=lengths == 0)], ["kept", "n_words", "fluency"])

    sums = blocks.mapInArrow(
        ask, "block long, range int, keys binary, n binary").groupBy("range").applyInArrow(
        _sum_range, "block long, range int, others binary")
    scored = blocks.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(score, T.StructType([
        T.StructField("kept", blocks.schema["kept"].dataType.elementType), T.StructField("n_words", T.LongType()), T.StructField("fluency", T.DoubleType())]))
    return scored.select(*[F.col("kept")[f.name].alias(f.name) for f in kept if f.name != "_row"], "n_words", "fluency")


def document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and language-model score of every document."""
    return score_fluency(read_text_table(spark, data_dir, "documents").select("doc_id", "text"), reread=True)
