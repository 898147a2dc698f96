"""Counts that describe a whole text's form, as Spark SQL expressions.

A word is a run of characters other than ASCII white space; a null text has none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldkpi.llm.columns import set_aside

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_digits",
          "n_letters", "n_marks", "n_distinct_words")


def with_text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``COUNTS`` added (replaced, if there), all bigint.

    ``n_dup_lines`` counts lines with a word that equal an earlier line, ``n_repeat_words``
    the words in three-word windows that the text holds twice or more, first ones
    included, ``n_marks`` characters of ``.,;:!?``, and ``n_letters`` and
    ``n_capitals`` letters of any alphabet. The work grows with the text's
    length times its logarithm, so very long texts are no special case.
    """
    names = [c for c in docs.columns if c not in COUNTS]
    docs = set_aside(docs.drop(*COUNTS), "text")
    kept = docs.columns
    text = F.coalesce("text", F.lit(""))

    def count(characters: str) -> Column:
        return F.length(text) - F.length(F.translate(text, characters, ""))

    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.translate(line, SPACE, "")) > 0)
    def all_of(kind: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, rf"\p{{{kind}}}+", ""))

    split = docs.select(*kept, F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("_words"),
                        lines.alias("_lines"),
                        F.length(F.translate(text, SPACE, "")).alias("word_chars"),
                        count(SYMBOLS).alias("n_symbols"),
                        all_of("Lu").alias("n_capitals"), count("0123456789").alias("n_digits"),
                        all_of("L").alias("n_letters"), count(".,;:!?").alias("n_marks"))
    starts = F.sequence(F.lit(0), F.size("_words") - 3)
    windows = F.transform(starts, lambda i: F.xxhash64(
        F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)))
    hashed = split.withColumn("_windows", F.when(F.size("_words") > 2, windows).otherwise(F.array().cast("array<bigint>")))
    # Sorted by hash, equal windows stand side by side; only texts with such windows are sorted.
    ranked = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ranked = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), ranked)
    sided = hashed.withColumn("_ranked", ranked)

    def same(k: Column, i: Column) -> Column:
        return F.coalesce(F.get("_ranked", k)["h"] == F.get("_ranked", i)["h"], F.lit(False))

    # get() takes no negative place, so the first window looks at itself and at the next one.
    repeats = F.filter("_ranked", lambda w, i: same(i + 1, i) | ((i > 0) & same(F.greatest(i - 1, F.lit(0)), i)))
    placed = sided.withColumn("_places", F.array_sort(F.transform(repeats, lambda w: w["i"])))
    # A repeated window covers three words, or those up to the next one.
    covered = F.aggregate("_places", F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-3).alias("last")), lambda a, i: F.struct(
        (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n"), i.alias("last")))["n"]
    return placed.select(
        *kept, F.size("_words").cast("bigint").alias("n_words"), F.col("word_chars").cast("bigint").alias("word_chars"),
        F.col("n_symbols").cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"),
        F.size("_lines").cast("bigint").alias("n_lines"), F.col("n_capitals").cast("bigint").alias("n_capitals"),
        F.col("n_digits").cast("bigint").alias("n_digits"),
        F.col("n_letters").cast("bigint").alias("n_letters"),
        F.col("n_marks").cast("bigint").alias("n_marks"),
        F.size(F.array_distinct("_words")).cast("bigint").alias("n_distinct_words")).toDF(*names, *COUNTS)
