"""Scores texts by an n-gram language model with deleted interpolation.

The probability of a word after the words before it mixes the maximum-likelihood
estimates of all n-gram lengths. From the single word (with one added to each count) upwards,

    P_k(w | context) = weight * count(context w) / count(context) + (1 - weight) * P_(k-1)(w | shorter context)

where the weight depends on how frequent the context is, in buckets of doubling
frequency. Weights are learned by expectation-maximisation on counts held out of the
estimates: a tenth of the learning texts. The estimates then use all learning texts.

Counts never pass through one machine: streams of about two million words send their
distinct n-grams to buckets, each bucket adds up its own and answers every stream, and
the stream's texts are scored from the answers.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldkpi.llm.ngrams import (BREAK, STREAM_WORDS, buckets_for, count_sorted, deal, expand, expand_ascending, gram_hashes,
                                 pack_stream, rows, since_break, squeeze, squeeze_ascending, total, unpack_stream)
from fieldkpi.llm.words import hash_words, split_words, text_slices
from fieldkpi.sources.tables import ensure_checkpoint_dir

ORDER = 2
HELD_OUT = 10
RATIO_STEPS = 8
NEVER = -10_000  # the step of a word that the longer n-grams never saw
STREAM_SCHEMA = """stream bigint, held_out boolean, n_learned bigint, n_words bigint,
                   doc_ids array<bigint>, learned array<boolean>, ends array<int>, words binary, codes binary"""
REQUESTS = pa.schema([("bucket", pa.int32()), ("stream", pa.int64()), ("grams", pa.binary()), ("counts", pa.binary()),
                      ("held_out", pa.bool_())])
ANSWERS = pa.schema([("stream", pa.int64()), ("bucket", pa.int32()), ("tunes", pa.bool_()), ("counts", pa.binary()), ("held_out", pa.binary()),
                     ("vocabulary", pa.int64())])
SCORE_SCHEMA = "doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def _streams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word streams of many texts each; texts held out for the weights have streams of their own."""
    held: dict[bool, list[tuple]] = {False: [], True: []}
    made = 0

    def close(tuning: bool) -> pa.RecordBatch:
        nonlocal made
        parts, held[tuning] = held[tuning], []
        hashes = np.concatenate([p[0] for p in parts])
        lengths = np.concatenate([p[1] for p in parts])
        learned = np.concatenate([p[3] for p in parts])
        row = {"stream": (TaskContext.get().partitionId() << 32) + made, "held_out": tuning,
               "n_learned": int(lengths[learned].sum()), "n_words": len(hashes),
               "doc_ids": pa.concat_arrays([p[2] for p in parts]).to_pylist(), "learned": learned.tolist(),
               "ends": np.cumsum(lengths).tolist(), **pack_stream(hashes)}
        types = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()),
                 pa.list_(pa.int32()), pa.binary(), pa.binary()]
        made += 1
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

    for batch in text_slices(batches):
        row, words = split_words(pc.ascii_lower(batch.column("text")))
        lengths = np.bincount(row, minlength=batch.num_rows) + 1
        hashes = np.full(lengths.sum(), BREAK, np.uint64)
        hashes[np.arange(len(row)) + row] = hash_words(words)
        learned, tunes = (batch.column(c).to_numpy(zero_copy_only=False).astype(bool) for c in ("learned", "held_out"))
        for tuning in (False, True):
            own = tunes == tuning
            if own.any():
                ids = batch.column("doc_id").filter(pa.array(own))
                held[tuning].append((hashes[np.repeat(own, lengths)], lengths[own], ids, learned[own]))
                if sum(len(p[0]) for p in held[tuning]) >= STREAM_WORDS:
                    yield close(tuning)
    for tuning in (False, True):
        if held[tuning]:
            yield close(tuning)


def _valid(stream: np.ndarray, length: int) -> np.ndarray:
    """Where an n-gram of that length ends inside one text, which counts as led by one break."""
    return since_break(stream) >= length - 1


def _requests(order: int, buckets: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                stream = unpack_stream(row["words"], row["codes"])
                learned = np.repeat(np.array(row["learned"], np.uint64), np.diff(row["ends"], prepend=0))
                grams = [(g | learned)[_valid(stream, k + 1)] for k, g in enumerate(gram_hashes(stream, order))]
                grams, _, counts = count_sorted(np.concatenate(grams))
                for bucket, part in deal(grams, buckets):
                    yield rows({"bucket": [bucket], "stream": [row["stream"]], "grams": [squeeze_ascending(grams[part])],
                                "counts": [squeeze(counts[part].astype("<u4"))], "held_out": [row["held_out"]]}, REQUESTS)

    return requests


def _answers(bucket: pa.Table) -> pa.Table:
    """Tell every stream how often its n-grams occur in all learning texts, and the held-out streams also how often in these."""
    grams = [expand_ascending(x) for x in bucket.column("grams").to_pylist()]
    counts = np.concatenate([expand(x, "<u4") for x in bucket.column("counts").to_pylist()]).astype(np.int64)
    sizes = [len(x) for x in grams]
    order = np.argsort(np.concatenate(grams))
    ordered = np.concatenate(grams)[order]
    first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    place = np.empty(len(order), np.int32)
    place[order] = np.repeat(np.arange(len(first), dtype=np.int32), np.diff(first, append=len(order)))
    counts = counts[order]
    learned = np.add.reduceat(counts, first)
    tuning = np.repeat(bucket.column("held_out").to_numpy(), sizes)[order]
    held_out = np.add.reduceat(np.where(tuning, counts, 0), first)
    vocabulary = int(((learned > 0) & (ordered[first] & np.uint64(4) > 0)).sum())
    cuts = np.cumsum([0, *sizes])
    own = [place[start:stop] for start, stop in zip(cuts, cuts[1:])]
    return pa.Table.from_batches([rows({
        "stream": bucket.column("stream").to_pylist(), "bucket": bucket.column("bucket").to_pylist(),
        "tunes": bucket.column("held_out").to_pylist(), "counts": [squeeze(learned[x]) for x in own],
        "held_out": [squeeze(held_out[x]) if t else None for x, t in zip(own, bucket.column("held_out").to_pylist())],
        "vocabulary": [vocabulary] * len(own)}, ANSWERS)])


class Interpolation:
    """Mixes the estimates of all n-gram lengths; ``weights[k]`` holds a weight for each doubling of a context's count."""

    def __init__(self, words: int, vocabulary: int, weights: dict[int, np.ndarray]):
        self.words, self.vocabulary, self.weights = words, vocabulary, weights

    def single(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / (self.words + self.vocabulary + 1)

    def estimates(self, counts: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
        """Each word's maximum-likelihood estimate by n-grams of this length, and the bucket of its context's count."""
        context = np.roll(counts[length - 2], 1)  # the break before the first text is the one behind the last
        likely = np.divide(counts[length - 1], context, out=np.zeros(len(context)), where=context > 0)
        return likely, np.frexp(context.astype(np.float64))[1]

    def probabilities(self, counts: list[np.ndarray], valid: list[np.ndarray]) -> np.ndarray:
        """The mixed probability of every word of a stream, by the lengths that have weights."""
        mixed = self.single(counts[0])
        for length in sorted(self.weights):
            likely, bucket = self.estimates(counts, length)
            weight = np.where(valid[length - 1] & (bucket > 0), self.weights[length][bucket], 0.0)
            mixed = weight * likely + (1 - weight) * mixed
        return mixed


def _looked_up(order: int, row: dict, answers: pa.Table, *columns: str) -> tuple[list[np.ndarray], ...]:
    """Where a stream's n-grams of each length are valid, and what the given columns of the answers count for them."""
    stream = unpack_stream(row["words"], row["codes"])
    grams = gram_hashes(stream, order)
    valid = [_valid(stream, k + 1) for k in range(order)]
    every = np.concatenate([g[v] for g, v in zip(grams, valid)])
    place = np.argsort(every)
    ordered = every[place]
    rank = np.cumsum(np.concatenate(([False], ordered[1:] != ordered[:-1])))
    by_bucket = np.argsort(answers.column("bucket").to_numpy())
    found = []
    for column in columns:
        parts = answers.column(column).to_pylist()
        known = np.concatenate([expand(parts[i], "<i8") for i in by_bucket])
        flat = np.empty(len(every), np.int64)
        flat[place] = known[rank]
        each, start = [], 0
        for v in valid:
            counts = np.zeros(len(stream), np.int64)
            counts[v] = flat[start:start + v.sum()]
            start += v.sum()
            each.append(counts)
        found.append(each)
    return valid, *found


def _ratios(model: Interpolation, order: int, length: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Counts a stream's words by context bucket and by how the estimate of this length compares with the shorter ones'."""
    def ratios(left: pa.Table, right: pa.Table) -> pa.Table:
        valid, counts, tuned = _looked_up(order, left.to_pylist()[0], right, "counts", "held_out")
        kept = [a - b for a, b in zip(counts, tuned)]
        likely, bucket = model.estimates(kept, length)
        ratio = likely / model.probabilities(kept, valid)
        step = np.where(ratio > 0, np.round(RATIO_STEPS * np.log2(np.maximum(ratio, 1e-300))), NEVER).astype(np.int64)
        cell, n = np.unique(np.column_stack([bucket, step])[valid[length - 1] & (bucket > 0)], axis=0, return_counts=True)
        return pa.table({"bucket": pa.array(cell[:, 0], pa.int64()), "step": pa.array(cell[:, 1], pa.int64()), "n": n})

    return ratios


def _learn_weights(streams: DataFrame, answers: DataFrame, order: int, words: int, held_out: int,
                   vocabulary: int) -> dict[int, np.ndarray]:
    """The weights of each n-gram length, shortest first, as a longer one mixes with the result of the shorter ones.

    Only the ratio of the two estimates matters to a weight, so Spark counts held-out words by context
    bucket and by ratio, in steps of an eighth of a doubling. What the driver receives has a fixed bound.
    """
    weights: dict[int, np.ndarray] = {}
    for length in range(2, order + 1):
        model = Interpolation(words - held_out, vocabulary, dict(weights))

        seen = (streams.groupBy("stream").cogroup(answers.groupBy("stream"))
                .applyInArrow(_ratios(model, order, length), "bucket bigint, step bigint, n bigint")
                .groupBy("bucket", "step").agg(F.sum("n").alias("n")).toPandas())
        own = np.full(65, 0.5)
        for bucket, cells in seen.groupby("bucket"):
            ratio = np.where(cells["step"] > NEVER, 2.0 ** (cells["step"].clip(-4000) / RATIO_STEPS), 0.0)
            n = cells["n"].to_numpy(float)
            for _ in range(200):
                share = own[bucket] * ratio / (own[bucket] * ratio + 1 - own[bucket])
                own[bucket] = np.clip((n * share).sum() / n.sum(), 1e-6, 1 - 1e-6)
        weights[length] = own
    return weights


def score_texts(docs: DataFrame, learned: Column, *, order: int = ORDER) -> DataFrame:
    """The log10 probability of every text, by a model learned from the texts where ``learned`` is true.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are ignored. A-Z count as
    a-z; tokens are runs without ASCII white space, then one end of text, so a null or empty text has one
    token. Returns a row for each input row: ``doc_id``, ``learned``, ``n_tokens``, ``n_known`` (tokens found in learning
    texts), ``base_score`` (by single words alone), ``score`` and ``train_tokens``. Without learning
    texts every token has the same probability. Of the learning texts every tenth, by a hash of its words, sets the weights;
    a context frequency that none of them shows has weight one half.
    """
    spark = docs.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/language-model-{uuid.uuid4().hex}"
    text, learns = F.coalesce("text", F.lit("")), F.coalesce(learned, F.lit(False))
    tunes = learns & (F.pmod(F.xxhash64(text), F.lit(HELD_OUT)) == 0)
    flagged = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"), learns.alias("learned"), tunes.alias("held_out"))
    flagged.mapInArrow(_streams, STREAM_SCHEMA).write.option("compression", "zstd").parquet(f"{folder}/streams")
    streams = spark.read.schema(STREAM_SCHEMA).parquet(f"{folder}/streams")

    buckets = buckets_for(order * total(streams, "n_words"))
    requests = streams.drop("doc_ids", "n_learned", "n_words").mapInArrow(
        _requests(order, buckets), "bucket int, stream bigint, grams binary, counts binary, held_out boolean")
    answered = requests.groupBy("bucket").applyInArrow(
        _answers, "stream bigint, bucket int, tunes boolean, counts binary, held_out binary, vocabulary bigint")
    answered.write.option("compression", "zstd").parquet(f"{folder}/answers")
    answers = spark.read.schema(answered.schema).parquet(f"{folder}/answers")

    words, held_out = total(streams, "n_learned"), total(streams.where("held_out"), "n_learned")
    vocabulary = total(answers.groupBy("bucket").agg(F.max("vocabulary").alias("vocabulary")), "vocabulary")
    weights = _learn_weights(streams.where("held_out"), answers.where("tunes").select("stream", "bucket", "counts", "held_out"),
                             order, words, held_out, vocabulary)
    model = Interpolation(words, vocabulary, weights)

    def scores(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        valid, counts = _looked_up(order, row, right, "counts")
        starts = np.concatenate(([0], row["ends"][:-1])).astype(np.int64)
        return pa.table({
            "doc_id": pa.array(row["doc_ids"], pa.int64()), "learned": pa.array(row["learned"], pa.bool_()),
            "n_tokens": np.diff(row["ends"], prepend=0).astype(np.int64),
            "n_known": np.add.reduceat((counts[0] > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(np.log10(model.single(counts[0])), starts),
            "score": np.add.reduceat(np.log10(model.probabilities(counts, valid)), starts)})

    scored = (streams.drop("held_out", "n_learned", "n_words").groupBy("stream")
              .cogroup(answers.select("stream", "bucket", "counts").groupBy("stream")).applyInArrow(scores, SCORE_SCHEMA))
    return scored.withColumn("train_tokens", F.lit(words).cast("bigint"))
