"""Quality rules for documents, and for the hosts that publish them.

Each document is measured and checked against simple rules. One host's pages
tend to share their faults, so the rules' failures are also counted by host. A
host with few documents says little about itself: its failure rates are drawn
towards those of all hosts by a beta prior, whose strength follows from how much
the hosts differ (method of moments). A host on which most documents
break a rule is rejected, and its verdict goes back to each of its documents.

Defined results: a NULL or empty text has no words and fails; repeated rows each
count; documents without a host are judged on their own; ``host_rejected``,
``kept`` and the measures replace columns of those names, other columns stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.tables import read_text_table
from tallyline.session import stored

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
BLANKS = r"[ \t-\r]+"
SYMBOLS = "[#*$%&|<>]"
# Consecutive words that count as repeated when they are found again.
WINDOW = 3
# Share of a host's documents that may break a rule.
MOST_FAILURES = 0.5
# Documents that the prior counts for at least, so that a few bad ones don't condemn a small host.
LEAST_PRIOR = 10.0

RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
}
# A document that breaks one of these goes, whatever its host.
BASE_RULES = ("short", "repetitive")


def _repeated_words(starts: Column) -> Column:
    """Number of words in the windows that begin at ``starts`` (ascending)."""
    first = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(starts, first, lambda done, at: F.struct(
        (done["n"] + at + WINDOW - F.greatest(done["end"], at)).alias("n"), (at + WINDOW).alias("end")))["n"]


def measure_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with MEASURES: words, their characters, symbols, lines with a word, those equal to an earlier
    one, and words in windows of three words that a text has twice or more.

    Windows are told apart by 64-bit hashes within their text and brought together by
    sorting, so the time grows almost in proportion to the text.
    """
    # Each step names what the next one reads more than once.
    read = docs.drop(*MEASURES).withColumn("_text", F.coalesce("text", F.lit("")))
    split = (read.withColumn("_words", F.array_remove(F.split("_text", BLANKS), ""))
             .withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^ \t-\r]"))))
    words = F.col("_words")
    windows = F.transform(words, lambda w, i: F.struct(
        F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)]).alias("window"), i.alias("at")))
    whole = F.slice(windows, F.lit(1), F.greatest(F.size(words) - WINDOW + 1, F.lit(0)))
    found = split.withColumn("_windows", F.sort_array(whole))

    def again(w: Column, i: Column) -> Column:
        near = [F.get("_windows", i + 1)["window"], F.when(i > 0, F.get("_windows", i - 1)["window"])]
        return F.coalesce(w["window"] == near[0], F.lit(False)) | F.coalesce(w["window"] == near[1], F.lit(False))

    starts = F.sort_array(F.transform(F.filter("_windows", again), lambda w: w["at"]))
    values = {
        "n_words": F.size(words), "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count("_text", F.lit(SYMBOLS)), "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")), "n_repeat_words": _repeated_words(starts)}
    kept = [c for c in docs.columns if c not in MEASURES]
    return found.select(*kept, *[value.cast("long").alias(name) for name, value in values.items()])


def host_failure_rates(measured: DataFrame, host: str, rules: dict[str, str] = RULES) -> DataFrame:
    """Per ``host`` its number of documents and, for each rule, the share that breaks it, drawn towards the
    share over all hosts the more, the fewer documents it has and the less hosts differ."""
    hosts = measured.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count(F.lit(1)).alias("documents"), *[F.count_if(F.expr(rule)).alias(name) for name, rule in rules.items()])
    n = F.col("documents")
    hosts = stored(hosts, "hosts")
    total = hosts.agg(F.count(F.lit(1)).alias("hosts"), F.sum(n).alias("n"), F.sum(n.cast("double") * n).alias("squares"), *[
        F.struct(F.sum(name).alias("k"), F.sum(F.col(name).cast("double") * F.col(name) / n).alias("kk")).alias(name)
        for name in rules]).first()
    rates = []
    for name in rules:
        share = total[name].k / total.n if total.n else 0.0
        chance = share * (1 - share)
        # Squared deviations of the hosts' shares, beyond those that chance alone gives to equal hosts.
        excess = total[name].kk - total.n * share**2 - (total.hosts - 1) * chance if total.n else 0.0
        room = total.n - total.squares / total.n - (total.hosts - 1) if total.n else 0.0
        spread = excess / room if room > 0 else 0.0
        if spread > 0:
            strength = max(chance / spread - 1, LEAST_PRIOR)
            rates.append(((F.col(name) + share * strength) / (n + strength)).alias(name))
        else:
            rates.append(F.lit(share).alias(name))
    return hosts.select(host, "documents", *rates)


def judge_documents(measured: DataFrame, host: str, rules: dict[str, str] = RULES,
                    most_failures: float = MOST_FAILURES) -> DataFrame:
    """``measured`` with ``host_rejected`` and ``kept``. It is read twice: store it first."""
    rates = host_failure_rates(measured, host, rules)
    bad = rates.where(F.greatest(*rules, F.lit(0.0)) > most_failures).select(
        F.col(host).alias("_host"), F.lit(True).alias("host_rejected"))
    judged = measured.drop("host_rejected", "kept").join(bad, F.col(host) == F.col("_host"), "left").drop("_host")
    passed = ~F.expr(" OR ".join(f"({rules[name]})" for name in BASE_RULES if name in rules) or "false")
    return (judged.withColumn("host_rejected", F.coalesce("host_rejected", F.lit(False)))
            .withColumn("kept", passed & ~F.col("host_rejected")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document; ``source`` is its host."""
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    measured = stored(measure_texts(docs).drop("text"), "measured")
    failed = F.expr(" OR ".join(f"({RULES[name]})" for name in BASE_RULES))
    return judge_documents(measured, "source").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        "kept", "host_rejected")
