"""Uniform shuffling into shards of exact sizes.

The shuffle is planned before any row moves. Rows lie in source partitions;
how many rows each partition sends to each shard in a uniformly random
permutation follows a multivariate hypergeometric law, and that communication
matrix is drawn exactly. Each partition permutes its rows and deals them out
by its line of the matrix; each shard permutes what it receives. Shard sizes
differ by one row at most, whatever the contents.

The matrix has one number for each partition and shard and is drawn on the
driver; rows are handled by DataFrame expressions alone.

Defined results: NULL values, repeated rows and ties are rows like any other
and are spread at random; an empty table gives an empty result; the columns
``shard`` and ``slot`` are added, replacing columns of those names.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.tables import read_text_table
from tallyline.session import stored

# Rows that one task orders at a time while a shard is permuted, on average.
ROWS_TO_ORDER = 50_000


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard. Lines sum to the
    partitions' sizes, columns to shard sizes that differ by one at most."""
    total, rng = sum(partition_rows), np.random.default_rng(seed)
    room = np.array([total // shards + (shard < total % shards) for shard in range(shards)], dtype=np.int64)
    matrix = np.zeros((len(partition_rows), shards), dtype=np.int64)
    for line, rows in zip(matrix, partition_rows):
        left = room.sum()
        # Shard by shard, the rows it gets are a hypergeometric draw from the places left.
        for shard, places in enumerate(room):
            left -= places
            line[shard] = places if left == 0 and rows >= places else _draw(rng, places, left, rows)
            rows -= line[shard]
        room -= line
    return matrix


def _draw(rng: np.random.Generator, places: int, others: int, rows: int) -> int:
    """Rows out of ``rows`` that fall on ``places`` rather than on ``others``."""
    if rows == 0 or places == 0:
        return 0
    if places + others < 1_000_000_000:
        return int(rng.hypergeometric(places, others, rows))
    # The library's sampler ends at a billion places: halve the rows, which leaves the law unchanged.
    if rows == 1:
        return int(rng.random() * (places + others) < places)
    first = _draw(rng, places, others, rows // 2)
    return first + _draw(rng, places - first, others - (rows // 2 - first), rows - rows // 2)


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in
    each shard), a uniformly random arrangement with exact shard sizes.

    The rows are stored once, so that partitions and random keys stay the same
    between counting and dealing; pass only the columns that are needed.
    """
    rows = rows.drop("shard", "slot")
    keyed = stored(rows.select("*", F.spark_partition_id().alias("_part"), F.rand(seed).alias("_deal"),
                               F.rand(seed + 1).alias("_place")), "shards")
    parts = keyed.groupBy("_part").count().orderBy("_part").collect()
    matrix = communication_matrix([p["count"] for p in parts], shards, seed)
    lines = [(p["_part"], [int(x) for x in np.cumsum(line)]) for p, line in zip(parts, matrix)]
    ends = rows.sparkSession.createDataFrame(lines, "_part int, _ends array<long>")

    dealt = Window.partitionBy("_part").orderBy("_deal")
    sent = (keyed.withColumn("_turn", F.row_number().over(dealt)).join(ends, "_part")
            .withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_turn")))))

    # A shard's random order is cut into even ranges; their counts give each range its first slot.
    ranges = max(1, sum(p["count"] for p in parts) // shards // ROWS_TO_ORDER)
    sent = sent.withColumn("_range", F.floor(F.col("_place") * ranges).cast("int"))
    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    first = (sent.groupBy("shard", "_range").count()
             .select("shard", "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first")))
    placed = Window.partitionBy("shard", "_range").orderBy("_place")
    return (sent.withColumn("_turn", F.row_number().over(placed)).join(first, ["shard", "_range"])
            .select(*rows.columns, "shard", (F.col("_first") + F.col("_turn") - 1).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards with equal row counts. ``size`` is the text's
    UTF-8 bytes plus 8 for its id."""
    docs = read_text_table(spark, data_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return shuffle_into_shards(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
