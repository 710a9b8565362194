"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a share of the mix by its weight, but no more than a fixed
number of passes over its texts; what it can't use goes to the others. A source
is then taken in whole passes (epochs) first. The rest of its budget is a
sample: every document draws an exponential key that runs slower the better its
quality, and documents are taken in the order of their keys until the budget is
used up (Efraimidis and Spirakis). One that is longer than what is left is passed over.

Everything runs as DataFrame expressions. The keys come from hashes, and a hash of
the whole row breaks ties, so neither a rerun nor another order of rows changes the mix.

Defined results: a NULL source is a source of its own, the last one; a NULL or
empty text has no words, costs no budget and is taken at least once; rows that are repeated are taken
one by one; an empty table gives an empty mix; added columns replace columns of
the same names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.llm.tables import read_text_table
from tallyline.session import stored

WORD = r"[^\x20\x09-\x0D]+"
# Documents of a source that are put in order together.
ROWS_TO_ORDER = 20_000


def text_quality(text: Column) -> Column:
    """Weight from 0.1 to 1: the share of letters in the text without spaces."""
    letters = F.length(F.regexp_replace(text, r"[^\p{L}]+", ""))
    signs = F.length(F.regexp_replace(text, r"\s+", ""))
    return F.lit(0.1) + F.lit(0.9) * F.coalesce(letters / F.nullif(signs, F.lit(0)), F.lit(0.0))


def source_targets(sizes: DataFrame, cycle: tuple[int, ...] = (1, 2, 3), passes: int = 3) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size; one row per source).

    Sources in code-point order, NULL last, weigh ``cycle`` in turn and share
    the total size. A target stops at ``passes`` times its source's size and
    the excess is shared again, so each target is min(limit, weight x level):
    sources reach their limits in the order of limit / weight, which gives the
    level directly.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.select("*", F.element_at(F.array(*map(F.lit, cycle)),
                                             (F.row_number().over(order) - 1) % len(cycle) + 1).alias("_weight"),
                           (F.lit(float(passes)) * F.col("source_size")).alias("_limit"))
    full = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    rest = full.rowsBetween(0, Window.unboundedFollowing)
    levels = weighed.withColumn("_level", (F.sum("source_size").over(everything)
                                           - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
                                / F.sum("_weight").over(rest))
    # The first source that doesn't reach its limit has the common level; later ones would give a lower one.
    level = F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"), F.col("_level"))).over(everything)
    return levels.withColumn("_common", level).select(
        *sizes.columns, F.least(F.col("_limit"), F.coalesce(F.col("_common") * F.col("_weight"), F.col("_limit")))
        .alias("target"))


def mix_sources(docs: DataFrame, cycle: tuple[int, ...] = (1, 2, 3), passes: int = 3, seed: int = 23) -> DataFrame:
    """``docs`` (doc_id, source, size, quality and others) with ``source_size``,
    ``target`` and ``times``: how often the mix takes the document.

    Documents are taken whole, in rounds: each takes documents up to the first
    that exceeds what is left of its source's budget, and the next one goes on
    without those that are too long by then. When none fits any more, the
    shortest untaken one is added if that brings the source nearer to its target.
    """
    docs = docs.drop("source_size", "target", "times")
    # Maps can't be hashed.
    row = F.xxhash64(*[f.name for f in docs.schema if "map<" not in f.dataType.simpleString()])
    drawn = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.col("_tie").cast("string")), F.lit(seed))
    key = -F.log((F.shiftrightunsigned(drawn, 11) + 0.5) / F.lit(float(1 << 53))) / F.greatest("quality", F.lit(1e-3))
    whole = stored(docs.withColumn("_tie", row).select("*", key.alias("_key"), F.monotonically_increasing_id().alias("_row")), "mix")
    # Documents are chosen by five numbers each; their other columns are joined to the result.
    keyed = whole.select("source", "size", "_key", "_tie", "_row")

    per_source = keyed.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / ROWS_TO_ORDER)).alias("_ranges"))
    targets = source_targets(per_source, cycle, passes).withColumn(
        "_passes", F.floor(F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))))
    targets = stored(targets.withColumn("_left", F.col("target") - F.col("_passes") * F.col("source_size")), "targets")

    def with_source(rows: DataFrame, more: DataFrame, *keys: str) -> DataFrame:
        named = more.select(*[F.col(c).alias(f"_{c}_of") if c in ("source", *keys) else F.col(c) for c in more.columns])
        return rows.join(named, [F.col(c).eqNullSafe(F.col(f"_{c}_of")) for c in ("source", *keys)], "left").drop(
            *[f"_{c}_of" for c in ("source", *keys)])

    before = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    in_order = Window.partitionBy("source", "_range").orderBy("_key", "_tie", "_row").rowsBetween(
        Window.unboundedPreceding, 0)
    left, rest, rounds = targets.select("source", "_left", "_ranges"), keyed.where("size > 0"), []
    while True:
        # One of twice the size of what is left, or more, never brings a source nearer to its target.
        near = with_source(rest, left).where(F.col("size") < 2 * F.col("_left"))
        # Whatever the qualities, no more than 0.37 of a source's documents have keys within a factor e.
        ranged = near.withColumn("_range", F.floor(F.log(F.greatest("_key", F.lit(1e-18))) * F.col("_ranges"))).withColumn(
            "_cost", F.when(F.col("size") <= F.col("_left"), F.col("size")).otherwise(0))
        ranges = ranged.groupBy("source", "_range").agg(F.sum("_cost").alias("_size")).select(
            "source", "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
        reached = F.col("_before") + F.sum("_cost").over(in_order)
        tried = stored(with_source(ranged, ranges, "_range").select(
            *keyed.columns, ((F.col("_cost") > 0) & (reached <= F.col("_left"))).alias("_taken")), "round")
        taken = tried.where("_taken")
        if taken.isEmpty():
            break
        rounds.append(taken.select("_row"))
        left = stored(with_source(left, taken.groupBy("source").agg(F.sum("size").alias("_used"))).select(
            "source", (F.col("_left") - F.coalesce("_used", F.lit(0))).alias("_left"), "_ranges"), "left")
        rest = tried.where(~F.col("_taken"))

    rounds.append(tried.groupBy("source").agg(F.min_by("_row", F.struct("size", "_key", "_tie", "_row")).alias("_row")).select("_row"))
    sampled = reduce(DataFrame.unionAll, rounds).withColumn("_sampled", F.lit(1))
    chosen = with_source(keyed, targets).join(sampled, "_row", "left").select(
        "_row", "source_size", "target", F.greatest(
            F.col("_passes") + F.coalesce("_sampled", F.lit(0)), F.when(F.col("size") == 0, 1)).alias("times"))
    return whole.join(chosen, "_row").select(*docs.columns, "source_size", "target", "times")


def sized_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size`` (words) and ``quality``."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("size", F.regexp_count(text, F.lit(WORD)).cast("long")).withColumn(
        "quality", text_quality(text))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents; ``taken`` counts the words of every copy."""
    docs = sized_documents(read_text_table(spark, data_dir, "documents").select("doc_id", "source", "text")).drop("text")
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).cast("long").alias("taken"))
