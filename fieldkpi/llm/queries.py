"""Corpus operators over a folder of tables, with their production parameters.

Each function takes the session and a folder holding ``documents.parquet`` and, where
it says so, ``labels.parquet``, ``benchmark.parquet`` or ``pages.parquet``, and runs its
operator over the whole table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkpi.llm.decontamination import find_benchmark_items
from fieldkpi.llm.fill_in_middle import fill_in_middle, restored_text
from fieldkpi.llm.language import fit_languages, identify_languages
from fieldkpi.llm.language_model import score_texts
from fieldkpi.llm.license_scan import find_licenses
from fieldkpi.llm.mixing import Mix, plan_mix, repeating_weights
from fieldkpi.llm.near_duplicates import near_duplicate_classes
from fieldkpi.llm.packed_tokens import read_token_index, write_token_blocks
from fieldkpi.llm.phrases import find_phrases
from fieldkpi.llm.quality_model import fit_quality, score_quality
from fieldkpi.llm.quality_rules import judge_quality
from fieldkpi.llm.secret_scan import PATTERNS, RANDOM, labelled_tokens, scan_secrets, span_list, train
from fieldkpi.llm.text_features import with_text_counts
from fieldkpi.sources.tables import durable, ensure_checkpoint_dir, table_path

SOURCE_MIX = Mix(repeating_weights(3, 1, 2), share=1.5, most_repeats=2)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    send_few_texts_at_once(spark)
    return spark.read.parquet(table_path(folder, table))


def send_few_texts_at_once(spark: SparkSession) -> None:
    """Let Spark hand 1,000 rows or 4 MB at a time to Python: its default of 10,000 whole texts takes much memory on both sides."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1000)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder not used before, in the storage that all executors share."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def fold(parts: int) -> Column:
    """A document's fold of ``parts``, by its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's near-duplicate class: ``class_id`` is the smallest doc_id in it."""
    return near_duplicate_classes(read(spark, folder, "documents")).drop("text_key", "class_key")


def token_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and bit-pack all documents, then report each one's place, length and checksum from the files."""
    path = new_folder(spark, "tokens")
    write_token_blocks(read(spark, folder, "documents"), path, tokenizer_file())
    return read_token_index(spark, path)


def tokenizer_file() -> str:
    """The byte-level BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language; a quarter of the documents is held out of the fit."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold(4) == 2
    found = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
                        F.col("lang_rejected").alias("rejected"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the ``benchmark`` table: one row for each document and item."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_items(docs, read(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("benchmark_matches"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "source")
    return plan_mix(docs, SOURCE_MIX).select("doc_id", "size", "source_size", "target", "taken", "source")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in each document: counts by pattern, a digest of the patterns' spans, and all spans."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = scan_secrets(docs, train(labelled_tokens(docs)))
    return found.select(
        "doc_id", *[F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(span_list(*PATTERNS), 256).alias("base_sha256"), span_list(*PATTERNS, RANDOM).alias("spans"),
        F.size(RANDOM).cast("bigint").alias("n_random"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep or drop each document: two fixed limits first, then the posterior of all quality rules."""
    counted = durable(with_text_counts(read(spark, folder, "documents").select("doc_id", "text")).drop("text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judge_quality(counted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("p_good") >= 0.5)).alias("kept"), "p_good", "votes")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being marked as good; a fifth of the documents is held out of the fit."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").select("doc_id", "quality")
    held_out = fold(5) == 0
    counted = durable(with_text_counts(docs).drop("text"))
    model = fit_quality(counted.where(~held_out).join(labels, "doc_id"))
    return score_quality(counted, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that name a licence, with its name and the sentences that show it."""
    found = find_licenses(read(spark, folder, "documents").select("doc_id", "text"))
    return found.where("size(licenses) > 0").select("doc_id", "licenses", "license_sentences")


def middles_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fill-in-the-middle form and cuts, with digests of the new text and of the original rebuilt from it."""
    made = fill_in_middle(read(spark, folder, "documents").select("doc_id", "text"))
    return made.select(
        "doc_id", F.col("fim_chars").alias("n"), F.col("fim_form").alias("form"), "prefix_chars", "middle_chars",
        F.sha2("fim_text", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log10 probability by a language model; a seventh of the documents is held out of it."""
    scored = score_texts(read(spark, folder, "documents").select("doc_id", "text"), fold(7) != 2)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language, among phrases of two to five words that occur 100 times or more."""
    return find_phrases(read(spark, folder, "documents").select("text", "lang"))
