"""A training corpus from raw documents: five stages, each written and read again by the next.

Language identification drops what is in no known language, near duplicates are reduced
to one document each, documents holding benchmark passages go, sources are mixed to
their target weights, and the result is encoded to packed token ids. ``run`` writes
each stage as Parquet into the session's shared checkpoint folder, so a lost executor
costs tasks and never a finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldkpi.llm.decontamination import find_benchmark_items
from fieldkpi.llm.language import fit_languages, identify_languages
from fieldkpi.llm.mixing import mix_documents
from fieldkpi.llm.near_duplicates import keep_one_per_class
from fieldkpi.llm.packed_tokens import read_token_index, write_token_blocks
from fieldkpi.llm.queries import SOURCE_MIX, new_folder, read, send_few_texts_at_once, tokenizer_file


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language, judged by the labelled ones; fill in missing languages.

    Without a labelled document no language is known, and all documents stay.
    """
    send_few_texts_at_once(spark)
    model = fit_languages(docs)
    if model is None:
        return docs
    found = identify_languages(docs, model).where("NOT lang_rejected")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    send_few_texts_at_once(spark)
    return keep_one_per_class(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    found = find_benchmark_items(docs, read(spark, folder, "benchmark"))
    return found.where("size(benchmark_matches) = 0").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat, keep, cut or leave out documents so that sources reach their target weights."""
    return mix_documents(docs, SOURCE_MIX).withColumn("n_chars", F.length("text").cast("bigint"))


def packed_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the corpus as packed token ids and list what each document became."""
    send_few_texts_at_once(spark)
    path = new_folder(spark, "tokens")
    write_token_blocks(docs, path, tokenizer_file())
    return read_token_index(spark, path)


STAGES = [
    ("language", known_languages),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("source mix", mixed_sources),
    ("tokens", packed_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` of the folder and return the last one's result."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        path = new_folder(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
