"""A generalised additive model with pairwise interactions for document quality.

The score is a sum of lookup tables: one for each feature's bins and one for the bin pairs
of a few interacting features. Tables are learnt by cyclic boosting: in every turn each
feature in order gets a shallow tree on its own bins, fitted to what the model still gets
wrong, and adds a small part of it to its table. Then the pairs of features that explain
most of the rest are boosted alike. Scoring is one addition per table for whole columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS, PAIR_BINS = 32, 8
TURNS, PAIRS = 150, 5
RATE, DAMPING = 0.1, 5.0
SAMPLE_ROWS = 50_000


def quality_features() -> dict[str, Column]:
    """The model's features, from the columns of ``with_text_counts``; a share of nothing is missing."""
    def share(part: str, whole: str) -> Column:
        return F.try_divide(F.col(part), F.col(whole)).cast("double")

    return {
        "words": F.log1p("n_words"), "word_length": share("word_chars", "n_words"),
        "symbols": share("n_symbols", "word_chars"), "capitals": share("n_capitals", "n_letters"),
        "letters": share("n_letters", "word_chars"), "digits": share("n_digits", "word_chars"),
        "marks": share("n_marks", "n_words"), "variety": share("n_distinct_words", "n_words"),
        "repeated_words": share("n_repeat_words", "n_words"), "repeated_lines": share("n_dup_lines", "n_lines"),
    }


def _bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """1 to len(edges) + 1 by value; 0 if missing."""
    return np.where(np.isnan(values), 0, np.searchsorted(edges, values, side="right") + 1)


def _gain(slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
    return slope ** 2 / (curve + DAMPING)


def _tree(slope: np.ndarray, curve: np.ndarray, depth: int = 2) -> np.ndarray:
    """The step of each bin from a tree that splits the bins ``depth`` times where it helps most."""
    if depth and len(slope) > 1:
        left, left_curve = np.cumsum(slope)[:-1], np.cumsum(curve)[:-1]
        gain = _gain(left, left_curve) + _gain(slope.sum() - left, curve.sum() - left_curve)
        cut = int(gain.argmax()) + 1
        return np.concatenate([_tree(slope[:cut], curve[:cut], depth - 1), _tree(slope[cut:], curve[cut:], depth - 1)])
    return np.full(len(slope), slope.sum() / (curve.sum() + DAMPING))


def _quarters(slope: np.ndarray, curve: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a grid of two features' bins into four quarters: its gain and each cell's step."""
    def corners(x: np.ndarray) -> np.ndarray:
        low = x.cumsum(0).cumsum(1)
        left, top = low[:-1, -1:], low[-1:, :-1]
        low = low[:-1, :-1]
        return np.stack([low, left - low, top - low, x.sum() - left - top + low])

    s, c = corners(slope), corners(curve)
    gain = _gain(s, c).sum(axis=0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    steps, value = np.empty(slope.shape), s[:, i, j] / (c[:, i, j] + DAMPING)
    steps[:i + 1, :j + 1], steps[:i + 1, j + 1:], steps[i + 1:, :j + 1], steps[i + 1:, j + 1:] = value
    return float(gain.max()), steps


@dataclass
class AdditiveModel:
    """Edges and lookup table of each feature, coarser edges and tables for pairs, and the base log-odds."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``features`` (one column per feature, NaN if missing)."""
        odds = np.full(len(features), self.base)
        for k, table in enumerate(self.tables):
            odds += table[_bins(features[:, k], self.edges[k])]
        for (a, b), table in self.pairs.items():
            odds += table[_bins(features[:, a], self.pair_edges[a]), _bins(features[:, b], self.pair_edges[b])]
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the tables to labelled rows. Without both labels, the score is their share, drawn towards a half."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(base=float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return model

    def cuts(column: np.ndarray, n: int) -> np.ndarray:
        known = column[~np.isnan(column)]
        return np.unique(np.quantile(known, np.linspace(0, 1, n + 1)[1:-1])) if len(known) else np.zeros(0)

    columns = features.T
    model.edges, model.pair_edges = [cuts(c, BINS) for c in columns], [cuts(c, PAIR_BINS) for c in columns]
    model.tables = [np.zeros(len(e) + 2) for e in model.edges]
    bins = [_bins(c, e) for c, e in zip(columns, model.edges)]
    odds = np.full(len(labels), model.base)

    def errors() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-odds))
        return labels - chance, chance * (1 - chance)

    for _ in range(TURNS):
        for own, table in zip(bins, model.tables):
            slope, curve = (np.bincount(own, x, len(table)) for x in errors())
            step = RATE * _tree(slope, curve)
            table += step
            odds += step[own]

    coarse = [_bins(c, e) for c, e in zip(columns, model.pair_edges)]
    shapes = [len(e) + 2 for e in model.pair_edges]

    def grid(a: int, b: int) -> tuple[float, np.ndarray]:
        cell = coarse[a] * shapes[b] + coarse[b]
        return _quarters(*(np.bincount(cell, x, shapes[a] * shapes[b]).reshape(shapes[a], shapes[b]) for x in errors()))

    chosen = sorted(combinations(range(len(columns)), 2), key=lambda p: -grid(*p)[0])[:PAIRS]
    model.pairs = {(a, b): np.zeros((shapes[a], shapes[b])) for a, b in chosen}
    for _ in range(TURNS):
        for (a, b), table in model.pairs.items():
            step = RATE * grid(a, b)[1]
            table += step
            odds += step[coarse[a], coarse[b]]
    return model


def fit_quality(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit to ``labelled``: columns of ``with_text_counts`` and ``quality`` (0 or 1; other rows are ignored).

    The driver receives about ``sample_rows`` labelled rows of ten numbers each, drawn by a
    hash of the counts.
    """
    rows = labelled.where("quality IN (0, 1)").select(
        *[c.alias(name) for name, c in quality_features().items()], F.col("quality").cast("int").alias("quality"))
    share = min(1.0, sample_rows / max(1, rows.count()))
    drawn = rows.where(F.pmod(F.xxhash64(*quality_features()), F.lit(1_000_003)) < F.lit(share) * 1_000_003)
    sample = drawn.orderBy(*drawn.columns).limit(2 * sample_rows).toPandas()
    return fit(sample[list(quality_features())].to_numpy(float), sample["quality"].to_numpy(float))


def score_quality(counted: DataFrame, model: AdditiveModel) -> DataFrame:
    """``counted`` (from ``with_text_counts``) with ``quality_score`` added: the probability of label 1.

    Empty and null texts are scored too, from features that are missing. A column of that
    name is replaced; no other column is read but the counts.
    """
    shared = counted.sparkSession.sparkContext.broadcast(model)  # a few thousand numbers

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series(shared.value.score(np.column_stack([c.to_numpy(float, na_value=np.nan) for c in columns])))

    return counted.withColumn("quality_score", score(*quality_features().values()))
