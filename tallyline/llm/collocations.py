"""Phrases whose words keep together, found with stripes.

A stripe belongs to a word or phrase and counts the words that follow it. Tasks
build the stripes of their texts, and stripes of the same phrase are added up word
by word. The sums hold all that is needed: a phrase's extensions, its own total,
and how much of it a longer phrase covers. For its word's total, a single word's
stripe also counts, under an empty word, rare followers and ends of pieces of text.

A phrase can only be frequent if its parts are. Texts are therefore read three
times: for words, for pairs of frequent words, and for longer phrases made of
frequent pairs. What is frequent is sent to the tasks as a bitmap of fixed size.
A wrong bit only makes tasks count a phrase that is dropped later, so
the counts are exact however full the bitmap gets.

Defined results: a NULL or empty text has no words; repeated rows each count;
a NULL language is ``und``; an empty table gives no phrases; other columns are
not used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.tables import read_text_table
from tallyline.llm.words import byte_table, joined_bytes, word_slices
from tallyline.session import stored

LEAST_COUNT = 30
LONGEST = 4
MOST_PHRASES = 2000
# A phrase is part of a longer one that covers this share of its occurrences.
COVERED_PERCENT = 80
SCORE_UNIT = 2_000_000

BITS = 1 << 27
# Stripes of phrases that begin with a word of this share of all words, or more, are
# cut into parts by the following word, so that no stripe is one task's work.
HOT_SHARE = 0.001
PARTS = 32

# Ends a piece of text; phrases don't reach across.
BORDER = byte_table(b".,;:!?\n\x0b\x0c\r")
BETWEEN = BORDER | byte_table(b" \t")


def mixed(before: np.ndarray, then: np.ndarray) -> np.ndarray:
    """64-bit keys of sequences, from the key of what comes before and the hash of what follows."""
    key = (before ^ (before >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + then
    return key ^ (key >> np.uint64(29))


def hashed(words: pa.Array) -> np.ndarray:
    return hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, pa.Array, np.ndarray]]:
    """Words slice by slice: their language, numbers, vocabulary, and whether the next word stands in the same piece."""
    for batch in batches:
        langs = batch.column("lang")
        for lang in langs.unique():
            data, _ = joined_bytes(batch.column("text").filter(pc.equal(langs, lang)))
            borders = np.flatnonzero(BORDER[data])
            for begins, codes, known in word_slices(data, BETWEEN, BORDER):
                piece = np.searchsorted(borders, begins)
                yield lang.as_py(), codes, known, np.append(piece[1:] == piece[:-1], False)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, n), with all words together under the empty word."""
    for lang, codes, known, _ in _by_language(batches):
        n = np.append(np.bincount(codes, minlength=len(known)), len(codes))
        words = pa.concat_arrays([known, pa.array([""])])
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n)), words, pa.array(n)], ["lang", "word", "n"])


def stripes_of(codes: np.ndarray, known: pa.Array, parts: np.ndarray, hot: np.ndarray, follows: np.ndarray,
               starts: np.ndarray, size: int) -> pa.RecordBatch:
    """Stripes (prefix, part, words, n) of the phrases of ``size`` words that begin at ``starts``; ``words`` are
    joined by blanks. ``follows`` tells whether the word after a position counts as such, ``parts`` and ``hot``
    have each known word's part in stripes that are cut, and whether it cuts the stripes of phrases that it begins."""
    keys = codes[starts]
    for k in range(1, size):
        # Numbered anew each time, so that keys stay small.
        keys = np.unique(keys, return_inverse=True)[1] * len(known) + codes[starts + k]
    last = starts + size - 1
    after = np.where(follows[last], codes[np.minimum(last + 1, len(codes) - 1)] + 1, 0)
    part = np.append(0, parts)[after] * hot[codes[starts]]
    groups = np.unique(keys, return_inverse=True)[1] * PARTS + part
    _, first, n = np.unique(groups * (len(known) + 1) + after, return_index=True, return_counts=True)
    begins = np.flatnonzero(np.diff(groups[first], prepend=-1))
    prefix = [known.take(pa.array(codes[starts[first[begins]] + k])) for k in range(size)]
    borders = pa.array(np.append(begins, len(first)).astype(np.int32))
    words = pa.ListArray.from_arrays(borders, pa.concat_arrays([pa.array([""]), known]).take(pa.array(after[first])))
    return pa.RecordBatch.from_arrays([
        pc.binary_join_element_wise(*prefix, " "), pa.array(part[first[begins]].astype(np.int32)), pc.binary_join(words, " "),
        pa.ListArray.from_arrays(borders, pa.array(n.astype(np.int32)))], ["prefix", "part", "words", "n"])


def _build_stripes(sizes: range, bits, hot_words: np.ndarray) -> Callable:
    """Stripes of phrases of the given sizes. ``bits`` has the frequent words for one-word phrases, else the
    frequent pairs; ``hot_words`` has the keys of words that cut stripes."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = bits.value

        def is_frequent(keys: np.ndarray) -> np.ndarray:
            at = keys % np.uint64(BITS)
            return (frequent[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1

        for lang, codes, known, follows in _by_language(batches):
            hashes = hashed(known)
            words = mixed(hashed(pa.array([lang])), hashes)
            parts, hot = (hashes % PARTS).astype(np.int64), np.isin(words, hot_words)
            if sizes[0] == 1:
                good = is_frequent(words)[codes]
                starts, follows = np.flatnonzero(good), follows & np.append(good[1:], False)
            else:
                pairs = np.flatnonzero(follows)
                starts = pairs[is_frequent(mixed(words[codes[pairs]], hashes[codes[pairs + 1]]))]
                follows = np.zeros(len(codes), bool)
                follows[starts] = True
            for size in sizes:
                if size > 1:
                    starts = starts[follows[starts + size - 1]]
                if len(starts):
                    made = stripes_of(codes, known, parts, hot, follows, starts, size)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(made)), *made.columns], ["lang", *made.schema.names])

    return build


def merge_stripes(stripes: DataFrame, least: int) -> DataFrame:
    """Stripes of the same phrase added up word by word: (lang, prefix, part, total, following), where ``following``
    keeps the words that are frequent after the phrase. Stripes move once; all sums are made where they arrive."""
    phrase = ["lang", "prefix", "part"]
    following = F.arrays_zip(F.split("words", " ").alias("word"), F.col("n").alias("n"))
    added = stripes.repartition(*phrase).select(*phrase, F.inline(following)).groupBy(*phrase, "word").agg(F.sum("n").alias("n"))
    frequent = F.when((F.col("word") != "") & (F.col("n") >= least), F.struct("word", "n"))
    return added.groupBy(*phrase).agg(F.sum("n").alias("total"), F.collect_list(frequent).alias("following"))


def frequent_bits(phrases: DataFrame) -> np.ndarray:
    """A bitmap of BITS bits with those of all ``phrases`` (lang and words) set."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = hashed(batch.column(0))
            for column in batch.columns[1:]:
                keys = mixed(keys, hashed(column))
            yield pa.RecordBatch.from_arrays([pa.array((keys % np.uint64(BITS)).astype(np.int64))], ["at"])

    words = phrases.mapInArrow(place, "at long").groupBy(F.expr("at div 64").alias("block")).agg(
        F.expr("bit_or(shiftleft(1L, CAST(at % 64 AS INT)))").alias("bits")).toArrow()
    bits = np.zeros(BITS // 64, np.uint64)
    bits[words["block"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bits


def _floor_ratio(a: Column, b: Column, unit: int) -> Column:
    """floor(unit * a / b), exact beyond 64 bits."""
    return F.call_function("div", F.lit(unit).cast("decimal(10,0)") * a.cast("decimal(20,0)"), b.cast("decimal(20,0)"))


def score_phrases(stripes: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Frequent phrases of merged ``stripes`` that no longer phrase covers: (lang, phrase, a, l, r, score).

    Each phrase is cut where its two parts keep together least: twice its count by the sum of theirs.
    """
    words = F.split(F.concat_ws(" ", "prefix", "word"), " ")
    found = stripes.select("lang", "prefix", F.inline("following")).select(
        "lang", F.concat_ws(" ", "prefix", "word").alias("phrase"), "prefix", words.alias("words"), F.col("n").alias("a"))
    single = stripes.where(~F.contains("prefix", F.lit(" "))).groupBy("lang", F.col("prefix").alias("phrase")).agg(F.sum("total").alias("f"))
    totals = single.unionByName(found.select("lang", "phrase", F.col("a").alias("f")))
    # The phrase without its last word and without its first are the longest ones that it may cover.
    shorter = F.array("prefix", F.array_join(F.slice("words", F.lit(2), F.size("words")), " "))
    covers = found.select("lang", F.explode(shorter).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = found.join(covers, ["lang", "phrase"], "left").where(
        F.expr(f"longer IS NULL OR CAST(longer AS DECIMAL(20,0)) * 100 < CAST(a AS DECIMAL(20,0)) * {COVERED_PERCENT}"))
    cuts = kept.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest"))
    parts = (cuts.join(totals.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
             .join(totals.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]))
    scored = parts.withColumn("score", _floor_ratio(F.col("a"), F.col("l") + F.col("r"), SCORE_UNIT))
    return scored.groupBy("lang", "phrase", "a").agg(
        F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("cut")).select("lang", "phrase", "a", "cut.*")


def find_collocations(docs: DataFrame, least: int = LEAST_COUNT, most: int = MOST_PHRASES) -> DataFrame:
    """The ``most`` best phrases of each language with at least ``least`` occurrences:
    (lang, rank, phrase, a, l, r, n, score); ``n`` counts all words of the language."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = stored(texts.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(
        F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("word") == "")), "words")
    frequent, merged = counts.where("word != ''").select("lang", "word"), []
    everything = counts.where("word = ''").agg(F.sum("n")).first()[0] or 0
    # There are 1 / HOT_SHARE such words at most.
    hot = counts.where((F.col("word") != "") & (F.col("n") >= HOT_SHARE * everything)).select("lang", "word").toArrow()
    hot_words = mixed(hashed(hot["lang"].combine_chunks()), hashed(hot["word"].combine_chunks()))
    for sizes in (range(1, 2), range(2, LONGEST)):
        build = _build_stripes(sizes, spark.sparkContext.broadcast(frequent_bits(frequent)), hot_words)
        stripes = texts.mapInArrow(build, "lang string, prefix string, part int, words string, n array<int>")
        merged.append(stored(merge_stripes(stripes, least), "stripes"))
        frequent = merged[0].select("lang", "prefix", F.inline("following")).select("lang", "prefix", "word")
    order = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = score_phrases(merged[0].unionByName(merged[1]), least).withColumn("rank", order).where(F.col("rank") <= most)
    sizes_of_languages = counts.where("word = ''").select("lang", "n")
    return best.join(sizes_of_languages, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of each language over all documents."""
    return find_collocations(read_text_table(spark, data_dir, "documents"))
