"""Secret scanning with a trigram inverted index.

Each rule is a regular expression. Its Boolean trigram query is derived from
the expression: every way to match it needs the three-letter pieces of its
literal parts. The index posts the trigrams that the rules ask for; a document
is a candidate of a rule when it has all trigrams of one of the rule's ways to
match, and only candidates are searched with the expression. A rule that can
match without any trigram searches every document.

Everything runs as DataFrame expressions. Defined results: a NULL text counts
as empty and has no spans; repeated rows are each reported; rows that share a
``doc_id`` (or have none) share postings, which can only add candidates, never
spans; other columns of the input pass through untouched.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.tables import read_text_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``least`` is the shortest accepted length of ``group``
    (0: the whole match); shorter matches are dropped after the search."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


ASSIGN = Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
              group=2, least=12)
# A run's first AKIA starts its longest match, so the least length can stand in the pattern; the same holds for hex runs.
ACCESS = Rule("access", r"AKIA[A-Z0-9]{14,}")
HEX = Rule("hex", r"[0-9a-f]{16,}")
BASE_RULES = (ASSIGN, ACCESS, HEX)
# A key up to its end line or, where that is missing, over the lines of base64 that follow its first line.
PRIVATE_KEY = (r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
               r"(?:(?:[A-Za-z0-9+/=\s\\:,]|-(?!-))*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
               r"|(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{16,}+)++(?:[\r\n]+[A-Za-z0-9+/]{1,15}={0,2}(?=[\r\n]|$))?|)")
RULES = BASE_RULES + (
    Rule("private_key", PRIVATE_KEY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_login", r"[a-z]{2,10}://[A-Za-z0-9_.-]{1,64}:[^\s:@/]{6,128}@"),
)

# Ways to match that a query lists before a part of the expression is left out of it.
MOST_WAYS = 64
GAP = None
# Matches that are walked at once: appending to an array copies it, so a walk over many takes short steps.
STEP = 256


def _ways(parsed) -> list[tuple]:
    """The ways to match ``parsed``, each a sequence of characters and gaps
    (``GAP``: anything); a part with too many ways becomes a gap."""
    ways: list[tuple] = [()]
    for code, value in parsed:
        if code is op.LITERAL:
            found = [(chr(value),)]
        elif code is op.IN and all(c is op.LITERAL for c, _ in value):
            found = [(chr(v),) for _, v in value]
        elif code is op.SUBPATTERN:
            found = _ways(value[3])
        elif code is op.BRANCH:
            found = [way for part in value[1] for way in _ways(part)]
        elif code is op.MAX_REPEAT and value[:2] == (0, 1):
            found = [(), *_ways(value[2])]
        elif code is op.MAX_REPEAT and value[0] == value[1] <= 8:
            found = [sum(x, ()) for x in product(_ways(value[2]), repeat=value[0])]
        elif code is op.MAX_REPEAT and value[0] >= 1:
            found = [(*way, GAP) for way in _ways(value[2])]
        else:
            found = [(GAP,)]
        if len(ways) * len(found) > MOST_WAYS:
            found = [(GAP,)]
        ways = [a + b for a in ways for b in found]
    return ways


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """The lower-case trigrams that each way to match ``pattern`` needs; empty
    when some way needs none, so that every text must be searched."""
    needs = set()
    for way in _ways(_parser.parse(pattern)):
        pieces = "".join("\0" if c is GAP else c for c in way).lower().split("\0")
        needs.add(frozenset(p[i:i + 3] for p in pieces for i in range(len(p) - 2)))
    return [] if frozenset() in needs else sorted((n for n in needs if not any(m < n for m in needs)), key=sorted)


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index, one row (trigram, doc_id) for each of ``trigrams``
    that a text contains in any case."""
    wanted = F.array(*map(F.lit, trigrams))
    # The outer transform lowers each text once, not once for each trigram.
    held = F.transform(F.array(F.lower("text")), lambda low: F.filter(wanted, lambda t: F.contains(low, t)))
    return docs.select(F.explode(F.flatten(held)).alias("trigram"), "doc_id")


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(doc_id, kinds): the rules whose trigram query the postings satisfy."""
    needed = [(rule.kind, way, gram, len(grams)) for rule in rules
              for way, grams in enumerate(trigram_query(rule.pattern)) for gram in sorted(grams)]
    queries = docs.sparkSession.createDataFrame(needed, "kind string, way int, trigram string, needs int")
    postings = trigram_postings(docs, sorted({gram for _, _, gram, _ in needed}))
    # The query table has a few rows for each rule, whatever the corpus.
    met = (postings.join(F.broadcast(queries), "trigram").groupBy("doc_id", "kind", "way", "needs")
           .agg(F.count_distinct("trigram").alias("found")).where("found = needs"))
    return met.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def in_steps(items: Column) -> Column:
    """``items`` in order as arrays of up to STEP."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / STEP).cast("int")), lambda k: F.slice(items, k * STEP + 1, STEP))


def matches(text: Column, rule: Rule) -> Column:
    """Accepted matches of ``rule`` in order, as array<struct<start, end>> in
    code points. The gaps between matches give the positions."""
    pattern, no_spans = F.lit(rule.pattern), F.array().cast("array<struct<start:int,end:int>>")
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), hits.alias("hit"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    def follow(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        accepted = part["hit"].isNotNull() & (F.length(part["value"]) >= rule.least)
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(accepted, F.array_append(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    def step(done: Column, some: Column) -> Column:
        walked = F.aggregate(some, F.struct(done["at"].alias("at"), no_spans.alias("spans")), follow)
        return F.transform(F.array(walked), lambda w: F.struct(w["at"].alias("at"), F.array_append(done["spans"], w["spans"]).alias("spans")))[0]

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,end:int>>>").alias("spans"))
    walk = F.transform(F.array(parts), lambda p: F.flatten(F.aggregate(in_steps(p), start, step)["spans"]))[0]
    # Most texts have no match: they are searched once and build no arrays.
    return F.when(F.regexp_like(text, pattern), walk).otherwise(no_spans)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secret_spans``: array<struct<start, rank, end, kind>>,
    ordered by start and then by the rules' order (``rank``)."""
    indexed = tuple(rule for rule in rules if trigram_query(rule.pattern))
    found = candidates(docs, indexed).select(F.col("doc_id").alias("_doc"), F.col("kinds").alias("_kinds"))

    def spans_of(rank: int, rule: Rule) -> Column:
        spans = matches(F.coalesce("text", F.lit("")), rule)
        if rule in indexed:
            spans = F.when(F.array_contains("_kinds", rule.kind), spans)
        return F.transform(F.coalesce(spans, F.array()), lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(rule.kind).alias("kind")))

    spans = [spans_of(rank, rule) for rank, rule in enumerate(rules)]
    return (docs.join(found, docs["doc_id"].eqNullSafe(F.col("_doc")), "left")
            .withColumn("secret_spans", F.array_sort(F.concat(*spans))).drop("_doc", "_kinds"))


def redact_secrets(docs: DataFrame, mask: str = "[SECRET]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping
    secrets become one. Texts without secrets stay as they are."""
    text, no_parts = F.col("text"), F.array().cast("array<string>")

    def step(done: Column, some: Column) -> Column:
        """Finding a place in a text takes time up to there, so the spans of a step are cut from their own section."""
        first, last = done["at"], F.array_max(F.transform(some, lambda s: s["end"]))
        section = F.struct(first.alias("from"), F.substring(text, first + 1, F.greatest(last - first, F.lit(0))).alias("text"))

        def cut(section: Column) -> Column:
            def follow(done: Column, span: Column) -> Column:
                kept = F.substring(section["text"], done["at"] - section["from"] + 1, span["start"] - done["at"])
                return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                                F.when(span["start"] >= done["at"], F.concat(done["parts"], F.array(kept, F.lit(mask))))
                                .otherwise(done["parts"]).alias("parts"))
            return F.aggregate(some, F.struct(section["from"].alias("at"), no_parts.alias("parts")), follow)

        return F.transform(F.transform(F.array(section), cut), lambda w: F.struct(
            w["at"].alias("at"), F.array_append(done["parts"], F.array_join(w["parts"], "")).alias("parts")))[0]

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))

    clean = F.aggregate(in_steps(F.col("secret_spans")), F.struct(F.lit(0).alias("at"), no_parts.alias("parts")), step, finish)
    return (find_secrets(docs, rules).withColumn("text", F.when(F.size("secret_spans") > 0, clean).otherwise(text))
            .drop("secret_spans"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the three basic kinds,
    and the spans of all kinds."""
    spans = F.col("secret_spans")
    basic = F.filter(spans, lambda s: s["rank"] < len(BASE_RULES))
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [(F.size(spans) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}")
              for rule in BASE_RULES]
    found = find_secrets(read_text_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *counts, F.sha2(span_list(basic), 256).alias("base_sha256"),
                        span_list(spans).alias("spans"))
