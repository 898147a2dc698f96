"""Quality rules as weak supervision: rules vote or abstain, and their accuracies are estimated.

Each rule looks at one property of a text's form and votes 1 (good), -1 (bad) or 0 (no
opinion). No rule has to be right: expectation-maximisation over all documents finds how
often each rule votes which way on good and on bad texts, from how they agree, and a
document's posterior probability of being good takes the place of passing every rule.

Documents are counted by their combination of votes, of which there are at most three to
the power of the number of rules, so the estimate costs the same at any corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Expected shares of votes on bad (0) and good (1) texts before any are seen: few good texts are voted down.
EXPECTED = {0: {-1: 0.25, 0: 0.30, 1: 0.45}, 1: {-1: 0.005, 0: 0.395, 1: 0.60}}
TRUST = 500


def _vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(value.isNull(), 0).when(bad, -1).when(good, 1).otherwise(0)


def _share(part: str, whole: str) -> Column:
    return F.try_divide(F.col(part), F.col(whole))


def rules() -> dict[str, Column]:
    """The voting rules, on the columns of ``with_text_counts``."""
    length, symbols, capitals = _share("word_chars", "n_words"), _share("n_symbols", "word_chars"), _share(
        "n_capitals", "n_letters")
    lines, repeats, marks = _share("n_dup_lines", "n_lines"), _share("n_repeat_words", "n_words"), _share("n_marks", "n_words")
    variety, letters = _share("n_distinct_words", "n_words"), _share("n_letters", "word_chars")
    return {
        "word_length": _vote(length, length.between(3, 9), (length < 2.5) | (length > 12)),
        "symbols": _vote(symbols, symbols < 0.01, symbols > 0.05),
        "symbol_words": _vote(_share("n_symbols", "n_words"), F.col("n_symbols") == 0, F.col("n_symbols") > 0.3 * F.col("n_words")),
        "letters": _vote(letters, letters > 0.8, letters < 0.6),
        "capitals": _vote(capitals, capitals < 0.15, capitals > 0.4),
        "repeated_lines": _vote(lines, F.lit(False), lines > 0.4),
        "repeated_words": _vote(repeats, repeats < 0.1, repeats > 0.3),
        "punctuation": _vote(marks, marks.between(0.02, 0.5), marks > 0.9),
        "variety": _vote(variety, variety > 0.5, variety < 0.3),
    }


def estimate(patterns: Mapping[tuple[int, ...], int], turns: int = 100) -> dict[tuple[int, ...], float]:
    """The probability of being good for each combination of votes, by expectation-maximisation.

    ``patterns`` counts documents by votes. The estimate starts by believing votes
    against a document, since rules are written to catch faults, and then weighs every
    rule by how well it fits the others; it assumes that rules err independently.
    What rules are expected to do counts like ``TRUST`` documents more, so in a larger corpus the documents decide.
    """
    if not patterns:
        return {}
    n_rules, trust = len(next(iter(patterns))), TRUST
    good = {p: 0.01 if -1 in p else 0.99 for p in patterns}
    for _ in range(turns):
        total = {y: 1.0 for y in (0, 1)}
        votes = {(y, k, v): 1 + trust * EXPECTED[y][v] for y in (0, 1) for k in range(n_rules) for v in (-1, 0, 1)}
        for pattern, n in patterns.items():
            for y, weight in ((1, n * good[pattern]), (0, n * (1 - good[pattern]))):
                total[y] += weight
                for k, v in enumerate(pattern):
                    votes[y, k, v] += weight
        odds = {p: math.log(total[1] / total[0]) + sum(
            math.log(votes[1, k, v] / (total[1] + trust + 2)) - math.log(votes[0, k, v] / (total[0] + trust + 2))
            for k, v in enumerate(p)) for p in patterns}
        good = {p: 1 / (1 + math.exp(-max(-500.0, min(500.0, x)))) for p, x in odds.items()}
    return good


def judge_quality(counted: DataFrame) -> DataFrame:
    """``counted`` with ``votes`` (one per rule) and ``p_good`` added, in one row for each row.

    ``counted`` is the output of ``with_text_counts``, written or checkpointed, as it is read
    twice. A text without words gets no votes where a share can't be taken, and so the
    probability that such texts share. An empty table gives an empty result.
    """
    voted = counted.drop("votes", "p_good").withColumn("votes", F.array(*[v.cast("int") for v in rules().values()]))
    patterns = {tuple(r["votes"]): r["count"] for r in voted.groupBy("votes").count().collect()}
    chances = estimate(patterns)
    # The number of a combination of votes, in base three, is its place in the table of probabilities.
    number = F.aggregate("votes", F.lit(0), lambda n, v: n * 3 + v + 1)
    table = [0.0] * 3 ** len(rules())
    for pattern, chance in chances.items():
        place = 0
        for vote in pattern:
            place = place * 3 + vote + 1
        table[place] = chance
    chance = F.get(F.split(F.lit(",".join(f"{x:.9f}" for x in table)), ",").cast("array<double>"), number)
    return voted.withColumn("p_good", chance)
