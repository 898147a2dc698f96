"""Secrets in whole texts: known patterns, and random strings told from identifiers by Markov models.

Three patterns find assigned values (``password = ...``), access keys and hexadecimal
keys. Beyond them, long tokens are scored by two first-order Markov models of their
characters, one trained on random strings and one on ordinary identifiers: the sum of
log-likelihood ratios over a token's character pairs says how much likelier it is to be
random. Everything runs as Spark SQL expressions; the models are one array of weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# kind: pattern, group that holds the secret, its least length
PATTERNS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM = "random"
TOKEN = r"[A-Za-z0-9+/_=-]{16,}"
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789+/_=-"
LEAST_EVIDENCE = 12.0
ORDINARY_DOCUMENTS = 5_000
SPANS = "array<struct<start:bigint,stop:bigint,value:string>>"


def find_spans(text: Column, pattern: str, group: int) -> Column:
    """All matches from left to right as code-point spans, each with its ``group``.

    What lies between the matches gives their places: a match starts where the text and
    matches before it end.
    """
    matches = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                           F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
                           F.split(text, pattern, -1).alias("before"))

    def add(found: Column, m: Column) -> Column:
        start = found["at"] + F.length(m["before"])
        stop = start + F.length(m["match"])
        span = F.struct(start.alias("start"), stop.alias("stop"), m["value"].alias("value"))
        return F.struct(stop.alias("at"), F.concat(found["spans"], F.array(span)).alias("spans"))

    nothing = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("spans"))
    found = F.aggregate(F.filter(matches, lambda m: m["match"].isNotNull()), nothing, add)["spans"]
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


def known_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with an array column for each kind of pattern: the spans long enough to be secrets."""
    def long_enough(pattern: str, group: int, least: int) -> Column:
        return F.filter(find_spans(F.coalesce("text", F.lit("")), pattern, group), lambda s: F.length(s["value"]) >= least)

    return docs.withColumns({kind: long_enough(*rule) for kind, rule in PATTERNS.items()})


def labelled_tokens(docs: DataFrame, ordinary_documents: int = ORDINARY_DOCUMENTS) -> DataFrame:
    """Training samples from a corpus: ``token`` and ``secret``.

    Values that the patterns find are secrets; long words of about ``ordinary_documents``
    other documents, drawn by a hash of their text, are ordinary.
    """
    text = docs.select("text").where("text IS NOT NULL")
    any_known = F.lit(False)
    for pattern, _, _ in PATTERNS.values():
        any_known = any_known | F.col("text").rlike(pattern)
    found = known_secrets(text.where(any_known))
    values = found.select(F.explode(F.concat(*PATTERNS)).alias("s")).select(F.col("s.value").alias("token"))
    share = F.lit(ordinary_documents / max(1, docs.count()))
    others = text.where((F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003) & ~any_known)
    words = others.select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z0-9+/_=-]{6,}"), F.lit(0))).alias("token"))
    return values.withColumn("secret", F.lit(True)).unionByName(words.withColumn("secret", F.lit(False)))


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of characters, secret against ordinary, from labelled tokens.

    Pairs are counted by Spark; at most the alphabet's square of counts for each label
    reaches the driver. A label without samples counts as uniformly random.
    """
    token = F.lower("token")
    pairs = F.transform(F.sequence(F.lit(1), F.length(token) - 1), lambda i: F.substring(token, i, F.lit(2)))
    counts = (samples.where("length(token) > 1").select("secret", F.explode(pairs).alias("pair"))
              .groupBy("secret", "pair").count())
    seen = {(r["secret"], r["pair"]): r["count"] for r in counts.collect()}

    def chance(secret: bool, a: str, b: str) -> float:
        leaving = sum(seen.get((secret, a + x), 0) for x in ALPHABET)
        return (seen.get((secret, a + b), 0) + 1) / (leaving + len(ALPHABET))

    return [math.log(chance(True, a, b) / chance(False, a, b)) for a in ALPHABET for b in ALPHABET]


def evidence(token: Column, weights: list[float]) -> Column:
    """How much likelier a token is as a random string than as an identifier, in nats."""
    table = F.split(F.lit(",".join(f"{w:.6f}" for w in weights)), ",").cast("array<double>")

    def place(at: Column) -> Column:
        return F.instr(F.lit(ALPHABET), F.substring(F.lower(token), at, F.lit(1))) - 1

    return F.aggregate(F.sequence(F.lit(1), F.length(token) - 1), F.lit(0.0),
                       lambda total, i: total + F.get(table, place(i) * len(ALPHABET) + place(i + 1)))


def scan_secrets(docs: DataFrame, weights: list[float], least_evidence: float = LEAST_EVIDENCE) -> DataFrame:
    """``docs`` with the secrets of each text in array columns ``assign``, ``access``, ``hex`` and ``random``.

    ``docs`` needs ``text``; columns of these names are replaced. Spans are in code
    points, end exclusive, with the secret itself as ``value``. ``random`` holds tokens of
    16 characters or more that the models take for random (evidence of
    ``least_evidence`` nats or more) and that no span of a pattern covers. A null or
    empty text has no spans.
    """
    found = known_secrets(docs.drop(*PATTERNS, RANDOM))
    known = F.concat(*PATTERNS)
    tokens = find_spans(F.coalesce("text", F.lit("")), TOKEN, 0)
    return found.withColumn(RANDOM, F.filter(tokens, lambda s: (evidence(s["value"], weights) >= least_evidence) & ~F.exists(
        known, lambda k: (k["start"] <= s["start"]) & (s["stop"] <= k["stop"]))))


def span_list(*kinds: str) -> Column:
    """The spans of these columns as ``kind:start:end``, by start and then kind as listed, joined by commas."""
    def named(rank: int, kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"),
            F.concat_ws(":", F.lit(kind), s["start"], s["stop"]).alias("span")))

    spans = F.concat(*[named(rank, kind) for rank, kind in enumerate(kinds)])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: s["span"]), ",")
