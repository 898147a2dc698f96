"""Phrase collocations of each language: runs of words that occur together more often than by chance.

Candidates are phrases of two to five words with enough occurrences in their language. They are
found in two steps by partitioning:

1. The corpus is dealt into a few shards. A phrase with enough occurrences in all has, in at least one
   shard, its share of them: as many of the required number as the shard has of the language's
   words. Each shard is mined completely at that lower number, single words and pairs first, then longer
   phrases made of frequent pairs.
2. All phrases that are frequent in some shard are counted exactly over the whole corpus.

A bit filter of fixed size tells the streams which phrases to count. It may let other phrases through,
which are counted for nothing, but never holds one back, so results don't depend on its size.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldkpi.llm.ngrams import (BREAK, STREAM_WORDS, buckets_for, count_sorted, deal, expand, expand_ascending, gram_hashes,
                                 merge_counts, rows, since_break, squeeze, squeeze_ascending, total)
from fieldkpi.llm.words import hash_words, split_words, text_slices
from fieldkpi.sources.tables import durable, ensure_checkpoint_dir

SHARDS = 8
FILTER_BITS = 1 << 27
PIECE_ENDS = r"[.,;:!?\n\x0B\f\r]"
STREAM_SCHEMA = "stream bigint, lang string, n_words bigint, spelled string, codes binary"
DEALT = pa.schema([("bucket", pa.int32()), ("shard", pa.int32()), ("least", pa.int64()), ("grams", pa.binary()), ("counts", pa.binary())])
COUNTED = pa.schema([("bucket", pa.int32()), ("lang", pa.string()), ("grams", pa.binary()), ("counts", pa.binary()), ("spells", pa.binary()),
                     ("phrases", pa.list_(pa.string()))])


def _streams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word streams of one language each; a full stop, which no word holds, stands behind every piece."""
    held: dict[str, list[pa.Array]] = {}
    sizes: dict[str, int] = {}
    made = 0

    def close(lang: str) -> pa.RecordBatch:
        nonlocal made
        coded = pa.concat_arrays(held.pop(lang)).dictionary_encode()
        codes, ends = coded.indices.to_numpy(), pc.equal(coded.dictionary, ".").to_numpy(zero_copy_only=False)
        made += 1
        return pa.RecordBatch.from_arrays([
            pa.array([(TaskContext.get().partitionId() << 32) + made]), pa.array([lang]),
            pa.array([sizes.pop(lang) - int(ends[codes].sum())]), pa.array([" ".join(coded.dictionary.to_pylist())]),
            pa.array([squeeze(codes.astype("<u4"))])], ["stream", "lang", "n_words", "spelled", "codes"])

    for batch in text_slices(batches):
        for lang in pc.unique(batch.column("lang")).to_pylist():
            texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
            pieces = pc.replace_substring_regex(pc.ascii_lower(texts), PIECE_ENDS, " . ")
            words = split_words(pc.binary_join_element_wise(pieces, " .", ""))[1]
            held.setdefault(lang, []).append(words)
            sizes[lang] = sizes.get(lang, 0) + len(words)
            if sizes[lang] >= STREAM_WORDS:
                yield close(lang)
        while sum(sizes.values()) >= 2 * STREAM_WORDS:  # many languages at once
            yield close(max(sizes, key=sizes.get))
    for lang in list(held):
        yield close(lang)


def _hashes(row: dict) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """A stream's distinct words, each word's place among them, and its hash, which is another one in every language."""
    spelled = pa.array(row["spelled"].split(" "), pa.string())
    own = hash_words(spelled) ^ hash_words(pa.array([row["lang"] + " "]))
    own[pc.equal(spelled, ".").to_numpy(zero_copy_only=False)] = BREAK
    codes = expand(row["codes"], "<u4")
    return spelled, codes, own[codes]


@dataclass(frozen=True)
class PhraseFilter:
    """A bit for each range of n-gram hashes; a set bit means that some n-gram of the range may be frequent."""

    bits: np.ndarray

    @staticmethod
    def places(grams: np.ndarray) -> np.ndarray:
        return (grams >> np.uint64(64 - FILTER_BITS.bit_length() + 1)).astype(np.int64)

    def holds(self, grams: np.ndarray) -> np.ndarray:
        places = self.places(grams)
        return (self.bits[places >> 3] >> (places & 7)) & 1 > 0


def _wanted(stream: np.ndarray, lengths: range, known: PhraseFilter | None) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, the n-grams inside a piece whose pairs may all be frequent, and where they end."""
    since, word = since_break(stream), stream != BREAK
    grams = gram_hashes(stream, lengths[-1])
    if known is not None and lengths[-1] > 1:
        pairs = known.holds(grams[1]) & word & (since >= 2)
        places = np.arange(len(stream))
        frequent_pairs = places - np.maximum.accumulate(np.where(pairs, -1, places))
    found = []
    for length in lengths:
        inside = word & (since >= length)
        if known is not None and length > 2:
            inside &= frequent_pairs >= length - 1
        at = np.flatnonzero(inside)
        found.append((length, grams[length - 1][at], at))
    return found


def _local_counts(lengths: range, buckets: int, shared) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = _wanted(_hashes(row)[2], lengths, shared and shared.value)
                grams, n, _ = count_sorted(np.concatenate([g for _, g, _ in found]))
                for bucket, part in deal(grams, buckets):
                    yield rows({"bucket": [bucket], "shard": [row["shard"]], "least": [row["least"]],
                                "grams": [squeeze_ascending(grams[part])], "counts": [squeeze(n[part].astype("<u4"))]}, DEALT)

    return counts


def _frequent_somewhere(buckets: int) -> Callable[[pa.Table], pa.Table]:
    """The part of the filter that belongs to a bucket: n-grams with the required count in at least one shard."""
    def frequent(bucket: pa.Table) -> pa.Table:
        number = bucket.column("bucket")[0].as_py()
        bits = np.zeros(FILTER_BITS // buckets, np.uint8)
        for key in {(r["shard"], r["least"]) for r in bucket.select(["shard", "least"]).to_pylist()}:
            own = bucket.filter(pc.and_(pc.equal(bucket.column("shard"), key[0]), pc.equal(bucket.column("least"), key[1])))
            grams, n = merge_counts([(expand_ascending(g), expand(c, "<u4").astype(np.int64))
                                     for g, c in zip(own.column("grams").to_pylist(), own.column("counts").to_pylist())])
            bits[PhraseFilter.places(grams[n >= key[1]]) - number * len(bits)] = 1
        return pa.table({"bucket": pa.array([number], pa.int32()), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})

    return frequent


def _mine(streams: DataFrame, lengths: range, known: PhraseFilter | None, words: int) -> PhraseFilter:
    """Mine every shard for n-grams of these lengths and add those frequent in one of them to the filter.

    The driver receives the filter's bits, whose number is fixed.
    """
    buckets = min(FILTER_BITS // 8, max(16, 1 << (buckets_for(len(lengths) * words) - 1).bit_length()))
    shared = known and streams.sparkSession.sparkContext.broadcast(known)
    found = (streams.select("lang", "spelled", "codes", "shard", "least")
             .mapInArrow(_local_counts(lengths, buckets, shared), "bucket int, shard int, least bigint, grams binary, counts binary")
             .groupBy("bucket").applyInArrow(_frequent_somewhere(buckets), "bucket int, bits binary"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8) if known is None else known.bits.copy()
    size = len(bits) // buckets
    for row in found.toLocalIterator():
        bits[row["bucket"] * size:(row["bucket"] + 1) * size] |= np.frombuffer(row["bits"], np.uint8)
    return PhraseFilter(bits)


def _exact_counts(longest: int, buckets: int, shared) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often a stream holds each phrase of the filter, and the phrase itself where it is frequent for the stream's size.

    A phrase frequent in the whole corpus is so in at least one stream, which spells it.
    """
    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for row in batch.to_pylist():
                spelled, codes, stream = _hashes(row)
                found, phrases = [], []
                for length, grams, at in _wanted(stream, range(1, longest + 1), known):
                    held = known.holds(grams)
                    grams, at = grams[held], at[held]
                    order = np.argsort(grams)
                    grams, at = grams[order], at[order]
                    first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1]))) if len(grams) else at
                    n = np.diff(first, append=len(grams))
                    spells = n >= row["stream_least"]
                    ends = at[first[spells]]
                    words = [spelled.take(pa.array(codes[ends - k])) for k in range(length - 1, -1, -1)]
                    place = np.where(spells, np.cumsum(spells) - 1 + sum(map(len, phrases)), -1)
                    phrases.append(pc.binary_join_element_wise(*words, " "))
                    found.append((grams[first], n, place))
                grams, n, place = (np.concatenate(x) for x in zip(*found))
                order, phrases = np.argsort(grams), pa.concat_arrays(phrases)
                grams, n, place = grams[order], n[order], place[order]
                for bucket, part in deal(grams, buckets):
                    own = place[part]
                    yield rows({"bucket": [bucket], "lang": [row["lang"]], "grams": [squeeze_ascending(grams[part])],
                                "counts": [squeeze(n[part].astype("<u4"))], "spells": [squeeze((own >= 0).astype(np.uint8))],
                                "phrases": [phrases.take(pa.array(own[own >= 0])).to_pylist()]}, COUNTED)

    return counts


def _frequent_phrases(support: int) -> Callable[[pa.Table], pa.Table]:
    """Add up a bucket's counts and keep the phrases that reach ``support``."""
    def frequent(bucket: pa.Table) -> pa.Table:
        grams = np.concatenate([expand_ascending(x) for x in bucket.column("grams").to_pylist()])
        counts = np.concatenate([expand(x, "<u4") for x in bucket.column("counts").to_pylist()]).astype(np.int64)
        spells = np.concatenate([expand(x, np.uint8) for x in bucket.column("spells").to_pylist()]) > 0
        lists = bucket.column("phrases").combine_chunks()
        phrases, langs = pc.list_flatten(lists), bucket.column("lang").combine_chunks().take(pc.list_parent_indices(lists))
        place = np.where(spells, np.cumsum(spells) - 1, -1)
        order = np.argsort(grams)
        grams = grams[order]
        first = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
        total, spelled = np.add.reduceat(counts[order], first), np.maximum.reduceat(place[order], first)
        kept = total >= support
        at = pa.array(spelled[kept])
        return pa.table({"lang": langs.take(at), "phrase": phrases.take(at), "a": total[kept]})

    return frequent


def count_phrases(docs: DataFrame, support: int = 100, longest: int = 5) -> DataFrame:
    """All phrases of up to ``longest`` words, single words included, with ``support`` or more occurrences in their language.

    Returns ``lang``, ``phrase`` (words joined by blanks), ``size`` in words, the exact count ``a`` and the language's
    number of words ``n``. See ``find_phrases`` for what a word is.
    """
    spark = docs.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/phrases-{uuid.uuid4().hex}"
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    texts.mapInArrow(_streams, STREAM_SCHEMA).write.option("compression", "zstd").parquet(path)
    streams = spark.read.schema(STREAM_SCHEMA).parquet(path).withColumn("shard", F.pmod(F.xxhash64("stream"), F.lit(SHARDS)).cast("int"))

    shards = streams.groupBy("lang", "shard").agg(F.sum("n_words").alias("n_shard"))
    shards = durable(shards.withColumn("n", F.sum("n_shard").over(Window.partitionBy("lang"))).where("n_shard > 0"))
    few = F.broadcast(shards) if shards.count() <= 100_000 else shards

    def share(part: str) -> Column:
        return F.ceil(F.lit(support).cast("decimal(18,0)") * F.col(part) / F.col("n")).cast("bigint")

    sized = streams.where("n_words > 0").join(few, ["lang", "shard"]).select(
        "lang", "spelled", "codes", "shard", share("n_shard").alias("least"), share("n_words").alias("stream_least"))
    words = total(streams, "n_words")
    known = _mine(sized, range(1, min(longest, 2) + 1), None, words)
    if longest > 2:
        known = _mine(sized, range(3, longest + 1), known, words)
    shared = spark.sparkContext.broadcast(known)
    counted = sized.select("lang", "spelled", "codes", "stream_least").mapInArrow(
        _exact_counts(longest, buckets_for(words), shared),
        "bucket int, lang string, grams binary, counts binary, spells binary, phrases array<string>")
    frequent = counted.groupBy("bucket").applyInArrow(_frequent_phrases(support), "lang string, phrase string, a bigint")
    return frequent.join(shards.select("lang", "n").distinct(), "lang").select(
        "lang", "phrase", F.size(F.split("phrase", " ")).alias("size"), "a", "n")


def find_phrases(docs: DataFrame, *, support: int = 100, longest: int = 5, absorbed_percent: int = 100,
                 most: int = 2000) -> DataFrame:
    """The phrases of each language whose words attract each other most, ``most`` of them, best first.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored. A-Z count as a-z. Texts are cut into
    pieces at ``.,;:!?`` and line ends and pieces into words at blanks and tabs; a phrase lies within a piece. Null texts
    count as empty, and a null language as ``und``.

    A phrase that occurs ``a`` times among ``n`` words and is cut in two parts occurring ``l`` and ``r`` times scores
    1000 * a * n / (l * r), rounded down; its weakest cut counts, the first one of equals. A phrase is left out if a
    longer one around it has ``absorbed_percent`` of its occurrences or more. ``rank`` goes by score, then by ``a``
    (both descending), then by the phrase's bytes.
    """
    counted = durable(count_phrases(docs, support, longest))
    words = F.split("phrase", " ")
    cuts = counted.where("size > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "n", "k", F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("left"),
                       F.array_join(F.slice(words, F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("right"))
    part = counted.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l"))
    cuts = cuts.join(part, ["lang", "left"]).join(part.withColumnsRenamed({"left": "right", "l": "r"}), ["lang", "right"])
    score = F.expr("(1000BD * CAST(a AS DECIMAL(17,0)) * CAST(n AS DECIMAL(17,0))) DIV (CAST(l AS DECIMAL(19,0)) * CAST(r AS DECIMAL(19,0)))")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # A longer phrase with more words in between has no more occurrences than the one that is longer by a word.
    longer = counted.where("size > 2").select("lang", F.col("a").alias("around"), F.explode(F.array(
        F.array_join(F.slice(words, F.lit(1), F.col("size") - 1), " "), F.array_join(F.slice(words, F.lit(2), F.col("size") - 1), " "))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    kept = weakest.join(longer, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < absorbed_percent * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
