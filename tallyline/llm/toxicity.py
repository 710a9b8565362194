"""Toxic passages by maximum-scoring segments.

A word scores the log-odds of toxic against clean text, estimated from labelled
documents with a Dirichlet prior. In a document, words
that favour toxic text raise a running sum and every other word lowers it a
little; a linear scan finds all segments whose score can't be raised by growing
or shrinking them (Ruzzo and Tompa). Scores of such segments in clean text
follow an extreme-value law, so a segment's score, less the logarithm of the
text's length, tells how surprising the segment is. The surprises of a
document's segments are added up and turned into a probability.

Defined results: a NULL or empty text has no segments and gets the lowest
score; rows with NULL or repeated ids are scored one by one; added columns
replace columns of the same names; without any usable labels every score is 0.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.tables import read_text_table
from tallyline.session import stored

WORDS = re.compile(r"\w+")
WORD_PATTERN = r"(?U)\w+"

# Size of the model: words kept for their evidence. The strongest come first.
MOST_TERMS = 50_000
# Labels that the model is fitted to.
MOST_LABELS = 50_000
# Standard errors by which a word's log-odds must exceed zero to count.
LEAST_EVIDENCE = 3.0
# Occurrences that the Dirichlet prior adds to each word on either side: rarely seen words score less.
PRIOR_COUNT = 0.5
# Log-odds from which a word can start or extend a passage; weaker ones are other words.
LEAST_SCORE = 3.0
THRESHOLD = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """Scores of telling words; ``other`` is the cost of any other word,
    ``decay`` the rate at which chance segments get rarer with their score, and
    ``middle`` the surprise at which a document is as likely toxic as not."""

    scores: dict[str, float] = field(default_factory=dict)
    other: float = -0.02
    decay: float = 1.0
    middle: float = 3.0


def top_segments(gains: list[tuple[int, float]], other: float) -> list[tuple[int, int, float]]:
    """All maximal segments (first word, last word, score) of a text in which
    the words at the given positions gain and every other word costs ``other``.

    Each found segment is kept with the sums before and after it; a new one
    merges backwards over those that it dominates, so the scan is linear.
    """
    found: list[tuple[int, int, float, float]] = []
    total, last = 0.0, -1
    for at, gain in gains:
        total += other * (at - last - 1)
        first, left, right = at, total, total + gain
        total, last = right, at
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= left:
                k -= 1
            if k < 0 or found[k][3] >= right:
                break
            first, left = found[k][0], found[k][2]
            del found[k:]
        found.append((first, at, left, right))
    return [(first, end, right - left) for first, end, left, right in found]


def passages(gains: list[tuple[int, float, str]], other: float) -> list[tuple[int, int, float]]:
    """Maximal segments of a text with words that gain (position, score, word),
    scored anew so that repeats within a segment tell ever less.

    Where that leaves a segment weaker than one side of its widest gap, the two
    sides are passages of their own, and neither lowers the other.
    """
    def rescored(part: list[tuple[int, float, str]]) -> float:
        seen, total = Counter(), other * (part[-1][0] - part[0][0] + 1 - len(part))
        for _, gain, word in part:
            seen[word] += 1
            total += gain / seen[word]
        return total

    found, places = [], [at for at, _, _ in gains]
    for first, last, _ in top_segments([(at, gain) for at, gain, _ in gains], other):
        part = gains[bisect_left(places, first):bisect_left(places, last) + 1]
        open_parts = [(part, rescored(part))]
        while open_parts:
            part, score = open_parts.pop()
            if len(part) > 1:
                # Of equal gaps the middle one, which keeps the number of splits over each word low.
                cut = max(range(1, len(part)), key=lambda k: (part[k][0] - part[k - 1][0], -abs(2 * k - len(part))))
                sides = [(side, rescored(side)) for side in (part[cut:], part[:cut])]
                if max(sides[0][1], sides[1][1]) > score:
                    open_parts += sides
                    continue
            found.append((part[0][0], part[-1][0], score))
    return found


def surprise(text: str | None, model: ToxicityModel) -> tuple[float, list[tuple[int, int]]]:
    """Summed surprise of a text's significant segments, and their spans in code points."""
    words = [(m.start(), m.end(), m[0].lower()) for m in WORDS.finditer(text)] if text and model.scores else []
    gains = [(i, model.scores[word], word) for i, (_, _, word) in enumerate(words) if word in model.scores]
    by_chance, total, spans = math.log(len(words) + 1), 0.0, []
    for first, last, score in passages(gains, model.other):
        excess = model.decay * score - by_chance
        if excess > 0:
            total += excess
            spans.append((words[first][0], words[last][1]))
    return total, spans


def training_texts(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELS) -> DataFrame:
    """(text, toxic) of the documents named by ``most`` labels, a sample by a
    hash of their ids; all of them if there are fewer."""
    usable = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most)
    # Its size is bounded by the sample, so the texts stay where they are.
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")


def train(labelled: DataFrame) -> ToxicityModel:
    """Fit a model to ``labelled`` (text, toxic 0/1); other labels are ignored.

    All counts are made in Spark. Only words with significant evidence for
    toxic text come to the driver, ``MOST_TERMS`` at most.
    """
    # Copies of a text are one piece of evidence, and so are repeats of a word within it.
    rows = stored(labelled.where("toxic in (0, 1) and text is not null").groupBy(F.md5("text")).agg(
        F.first("text").alias("text"), F.max(F.col("toxic").cast("int")).alias("toxic")), "labelled")
    held = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), F.lit(0)))
    counts = rows.select("toxic", F.explode(held).alias("word")).groupBy("word").agg(
        F.sum("toxic").cast("double").alias("bad"), F.sum(1 - F.col("toxic")).cast("double").alias("good"))
    totals = rows.agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).first()
    if not totals.bad or not totals.good:
        return ToxicityModel()

    bad, good = F.col("bad") + PRIOR_COUNT, F.col("good") + PRIOR_COUNT
    odds = F.log(bad / F.lit(totals.bad)) - F.log(good / F.lit(totals.good))
    error = F.sqrt(1 / bad + 1 / good)
    telling = (counts.select("word", odds.alias("score"), (odds / error).alias("evidence"))
               .where((F.col("evidence") >= LEAST_EVIDENCE) & (F.col("score") >= LEAST_SCORE))
               .orderBy(F.desc("evidence"), "word").limit(MOST_TERMS))
    return ToxicityModel({r.word: r.score for r in telling.collect()})


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_spans``, the significant
    passages as array<struct<start, end>> in code points."""
    docs = docs.drop("toxicity", "toxic_spans")
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("toxicity double, toxic_spans array<struct<start:int,end:int>>")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = held.value
        for batch in texts:
            found = [surprise(text, known) for text in batch]
            yield pd.DataFrame({
                "toxicity": [1 / (1 + math.exp(min(known.middle - x, 700))) if x else 0.0 for x, _ in found],
                "toxic_spans": [[{"start": a, "end": b} for a, b in spans] for _, spans in found]})

    return docs.withColumn("_scored", scored("text")).select(*docs.columns, "_scored.toxicity", "_scored.toxic_spans")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents from a model of the labelled ones. A third of
    the documents, chosen by a checksum of their ids, is held out of training."""
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out")
    model = train(training_texts(docs, read_text_table(spark, data_dir, "labels").where(~held_out)))
    return score_toxicity(docs, model).select(
        "doc_id", held_out, F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"), "toxic_spans")
