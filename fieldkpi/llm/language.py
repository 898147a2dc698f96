"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of its character n-grams (one to three lower-case
letters, words marked off by blanks), hashed into a fixed number of features and
scaled to length one. Each language's labelled texts are clustered into a few
centroids, so that one language may hold several styles. A text gets the language of
the centroid with the highest cosine; if even that one is farther away than 99 in 100
labelled texts of its language and of about this length are, when they are held out of
the fit, the text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldkpi.llm.columns import set_aside
from fieldkpi.llm.words import mix, release_memory, text_slices

FEATURES = 4096
NGRAMS = (1, 2, 3)
CENTROIDS = 4
SAMPLE_PER_LANGUAGE = 600
UNDETERMINED = "und"
# Held-out texts are also cut to these numbers of characters, as short texts lie farther from their centroid.
CUTS = (16, 32, 64, 128, 256, 512, 1024, 2048, 4096, 16384)
FOLDS = 4


def ngram_counts(texts: pa.Array) -> np.ndarray:
    """Hashed counts of letter n-grams, one row per text; a row of zeros means no letter."""
    words = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"\P{L}+", " ")
    words = pc.binary_join_element_wise(" ", pc.utf8_trim(words, " "), " ", "")
    points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(np.arange(len(texts)), lengths)
    counts = np.zeros(len(texts) * FEATURES, np.float32)
    code = np.zeros(len(points), np.uint64)
    for n in range(1, max(NGRAMS) + 1):
        code = code[:len(points) - n + 1] * np.uint64(0x110000) + points[n - 1:]
        if n in NGRAMS and len(code):
            inside = (rows[:len(code)] == rows[n - 1:]) & (code != 32) if n == 1 else rows[:len(code)] == rows[n - 1:]
            slot = (mix(code[inside]) % np.uint64(FEATURES)).astype(np.int64) + rows[:len(code)][inside] * FEATURES
            counts += np.bincount(slot, minlength=len(counts)).astype(np.float32)
    counts = counts.reshape(len(texts), FEATURES)
    counts[lengths <= 2] = 0
    return counts


def _counts_of(texts: pa.Array, at_once: int = 50) -> np.ndarray:
    """``ngram_counts`` of all texts; only a few are taken apart at once, as that takes many times the memory of their counts."""
    counts, done = np.empty((len(texts), FEATURES), np.float32), 0
    for part in text_slices(pa.RecordBatch.from_arrays([texts[i:i + at_once]], ["text"]) for i in range(0, len(texts), at_once)):
        counts[done:done + part.num_rows] = ngram_counts(part.column("text"))
        done += part.num_rows
    return counts


def _weigh(counts: np.ndarray, weights: np.ndarray, at_once: int = 500) -> np.ndarray:
    """Turn counts into vectors of length one, in place."""
    for start in range(0, len(counts), at_once):
        part = counts[start:start + at_once]
        part[:] = _unit(np.sqrt(part) * weights)
    return counts


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids with their languages, feature weights, and each language's lowest accepted cosines by n-grams in a text."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    least: dict[str, tuple[np.ndarray, np.ndarray]]

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest centroid of each text, its cosine, and the n-grams in the text."""
        counts = ngram_counts(texts)
        cosines = _unit(np.sqrt(counts) * self.weights) @ self.centroids.T
        best = cosines.argmax(axis=1)
        return best, np.clip(cosines[np.arange(len(best)), best], 0, 1), counts.sum(axis=1)

    def too_far(self, best: np.ndarray, cosines: np.ndarray, ngrams: np.ndarray) -> np.ndarray:
        """Whether each text is farther from its nearest centroid than its language's texts of that length are."""
        least = [np.interp(np.log1p(n), *self.least[self.languages[c]]) for c, n in zip(best, ngrams)]
        return cosines < np.array(least)


def _cluster(vectors: np.ndarray, k: int, turns: int = 15) -> np.ndarray:
    """Spherical k-means; starts from texts that lie far from each other."""
    centres = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(turns):
        own = (vectors @ centres.T).argmax(axis=1)
        centres = np.vstack([_unit(vectors[own == c].mean(axis=0, keepdims=True)) for c in np.unique(own)])
    return centres


def _centroids(vectors: np.ndarray, langs: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, list[str]]:
    """The centroids of all languages and the language of each, by the vectors that are ``used``."""
    found = {lang: _cluster(vectors[used & (langs == lang)], CENTROIDS) for lang in sorted(set(langs[used]))}
    return np.vstack(list(found.values())).astype(np.float32), [lang for lang, own in found.items() for _ in own]


def _lowest_usual(cosines: np.ndarray) -> float:
    """What 99 in 100 texts reach; for few texts, whose lowest says little, also three deviations below the mean."""
    low = np.quantile(cosines, 0.01)
    return float(low if len(cosines) >= 200 else min(low, cosines.mean() - 3 * cosines.std()))


def _limits(texts: np.ndarray, langs: np.ndarray, vectors: np.ndarray, weights: np.ndarray) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """For each language, logarithms of n-gram numbers and the lowest usual cosine of held-out texts with so many."""
    folds = np.zeros(len(langs), int)
    for lang in set(langs):
        folds[langs == lang] = np.arange((langs == lang).sum()) % FOLDS
    fitted = []
    for k in range(FOLDS):
        # A language with a single text has nothing to hold out.
        rest = (folds != k) | np.array([(langs == lang).sum() == 1 for lang in langs])
        fitted.append(_centroids(vectors, langs, rest))
    seen: dict[str, list[tuple[float, float]]] = {lang: [] for lang in set(langs)}
    for cut in CUTS:
        long = np.flatnonzero([len(text) >= cut for text in texts]) if cut > CUTS[0] else np.arange(len(texts))
        sizes, cosines = np.zeros(len(long)), np.zeros(len(long))
        for start in range(0, len(long), 500):
            part = long[start:start + 500]
            counts = _counts_of(pa.array([texts[i][:cut] for i in part], pa.string()))
            sizes[start:start + 500] = counts.sum(axis=1)
            cut_vectors = _weigh(counts, weights)
            for k, (centroids, languages) in enumerate(fitted):
                for lang in set(langs[part]):
                    at = np.flatnonzero((folds[part] == k) & (langs[part] == lang))
                    own = centroids[[x == lang for x in languages]]
                    if len(at):
                        cosines[start + at] = (cut_vectors[at] @ own.T).max(axis=1)
        for lang in seen:
            own = (langs[long] == lang) & (sizes > 0)
            # A few long texts say less than the many shorter ones before them.
            if own.sum() >= 20 or own.any() and not seen[lang]:
                seen[lang].append((float(np.log1p(np.median(sizes[own]))), _lowest_usual(cosines[own])))
    return {lang: tuple(np.array(sorted(points or [(0.0, 0.0)])).T) for lang, points in seen.items()}


def fit_languages(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit centroids to ``labelled`` (``text``, ``lang``), or return None if it has no labelled text with a letter.

    The fit reads about ``sample_per_language`` different texts of each language, drawn by a hash
    of the text, so the driver receives a bounded number of rows for each language.
    """
    labelled = labelled.where("lang IS NOT NULL AND text RLIKE '\\\\p{L}'").select("text", "lang", F.xxhash64("text").alias("key"))
    distinct = labelled.select("lang", "key").distinct().groupBy("lang").agg(F.count("*").alias("n")).collect()
    if not distinct:
        return None
    # A language with few texts gives them all; half as many again are drawn, so that none comes out short.
    wanted = F.coalesce(*[F.when(F.col("lang") == r["lang"], F.lit(min(1.0, (1.5 * sample_per_language + 20) / r["n"]))) for r in distinct])
    drawn = labelled.where(F.pmod("key", F.lit(1_000_003)) < wanted * 1_000_003).dropDuplicates(["lang", "key"])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    sample = drawn.withColumn("place", place).where(F.col("place") <= sample_per_language).orderBy("lang", "key").toPandas()
    texts, langs = sample["text"].to_numpy(), sample["lang"].to_numpy()
    counts = _counts_of(pa.array(texts, pa.string()))
    weights = (np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))) + 1).astype(np.float32)
    vectors = _weigh(counts, weights)
    centroids, languages = _centroids(vectors, langs, np.full(len(langs), True))
    model = LanguageModel(languages, centroids, weights, _limits(texts, langs, vectors, weights))
    del sample, texts, counts, vectors
    release_memory()
    return model


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (cosine, 0 to 1) and ``lang_rejected`` added.

    Only ``text`` is read; columns of these three names are replaced. A null text or one
    without a letter is undetermined (``und``, score 0) and rejected; so is every text
    if there is no model. ``lang_pred`` of other rejected texts is their nearest language.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_rejected")
    if model is None:
        return docs.select("*", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("lang_score"),
                           F.lit(True).alias("lang_rejected"))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few centroids for each language

    @F.arrow_udf("lang_pred string, lang_score double, lang_rejected boolean")
    def predict(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fitted = shared.value
        names = np.array(fitted.languages, dtype=object)
        for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]) for texts in arrays):
            best, score, ngrams = fitted.nearest(part.column("text"))
            lettered = ngrams > 0
            yield pa.StructArray.from_arrays([
                pa.array(np.where(lettered, names[best], UNDETERMINED), pa.string()),
                pa.array(np.where(lettered, score, 0.0), pa.float64()),
                pa.array(~lettered | fitted.too_far(best, score, ngrams)),
            ], ["lang_pred", "lang_score", "lang_rejected"])

    # Spark would copy a deterministic function into a filter on its result, and run it twice, in twice as many Python workers.
    once = predict.asNondeterministic()
    own = set_aside(docs, "text")
    found = own.withColumn("found", once("text")).select(*own.columns, "found.*")
    return found.toDF(*docs.columns, "lang_pred", "lang_score", "lang_rejected")
