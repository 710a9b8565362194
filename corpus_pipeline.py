"""From raw documents to token ids for training a language model.

Each stage takes what the one before it kept, as a Parquet table with the
columns of ``documents``: toxic documents go, one document of each group of near
copies stays, secrets are masked, sources are mixed to their target weights, and
the texts are encoded. The other tables are read from ``sf_dir``.

Missing texts count as empty and pass through; repeated rows are copies of one
another, so one of them stays; empty tables stay empty; further columns are kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm import encoding, mixing, near_copies, secrets, toxicity
from tallyline.llm.tables import read_text_table
from tallyline.session import stored


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones finds toxic."""
    model = toxicity.train(toxicity.training_texts(docs, read_text_table(spark, sf_dir, "labels")))
    scored = toxicity.score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.where(F.col("toxicity") < toxicity.THRESHOLD).select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts by a mask and count the characters anew."""
    masked = secrets.redact_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source to its share of the mix; a document that is taken
    several times appears as often."""
    sized = mixing.sized_documents(docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")).drop("text")
    mixed = mixing.mix_sources(sized).where("times > 0")
    return mixed.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times").cast("long")))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, and whether they decode to the text again."""
    vocabulary = encoding.read_vocabulary(os.environ["TOKENIZER_DIR"])
    encoded = encoding.encode_texts(docs.select("doc_id", "source", "text"), vocabulary)
    return encoding.decode_ids(encoded, vocabulary).select(
        "doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("toxicity", reject_toxic),
    ("near copies", keep_one_copy),
    ("secrets", mask_secrets),
    ("mixing", mix_by_source),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one reads it."""
    docs = read_text_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
