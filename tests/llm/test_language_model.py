"""Language-model scores equal a plain-Python model of the same counts, and interpolation beats single words on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldkpi.llm import language_model as lm


def test_break_distance_and_counts():
    from fieldkpi.llm.ngrams import BREAK, count_sorted, deal, since_break
    stream = np.array([5, 6, BREAK, BREAK, 7, BREAK], np.uint64)
    assert since_break(stream).tolist() == [1, 2, 3, 1, 1, 2]
    grams, n, flagged = count_sorted(np.array([9, 8, 8, 16, 8, 17], np.uint64))
    assert (grams.tolist(), n.tolist(), flagged.tolist()) == ([8, 16], [4, 2], [1, 1])
    top = np.array([1, 2 ** 63, 2 ** 64 - 8], np.uint64)
    assert [(b, top[s].tolist()) for b, s in deal(top, 3)] == [(0, [1]), (1, [2 ** 63]), (2, [2 ** 64 - 8])]


def texts(n):
    """Made-up texts in which each word mostly decides the next one."""
    draw = random.Random(5)
    made = []
    for _ in range(n):
        word, words = draw.randrange(40), []
        for _ in range(draw.randrange(60)):
            words.append(f"W{word}")
            word = (word * 7 + 3) % 40 if draw.random() < 0.8 else draw.randrange(40)
        made.append(" \n".join(words))
    return made + ["", None, "never seen", "same text", "same text", "É é  İ", "long " * 5000]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_a_plain_model(spark, monkeypatch, order):
    monkeypatch.setattr(lm, "STREAM_WORDS", 700)
    kept = []
    learn = lm._learn_weights
    monkeypatch.setattr(lm, "_learn_weights", lambda *a: kept.append(learn(*a)) or kept[-1])
    rows = [(None if k == 3 else k // 2, t, "x") for k, t in enumerate(texts(300))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, learned string").repartition(4)
    found = lm.score_texts(docs, F.coalesce(F.col("doc_id") % 7 != 2, F.lit(True)), order=order).collect()

    def tokens(text):
        return "".join(c.lower() if c < "\x80" else c for c in text or "").split() + [None]

    counts = Counter()
    for doc_id, text, _ in rows:
        if doc_id is None or doc_id % 7 != 2:
            led = [None, *tokens(text)]
            counts.update((led[i],) for i in range(1, len(led)))
            counts.update(tuple(led[i - k:i + 1]) for i in range(1, len(led)) for k in range(1, order) if i >= k)
    n = sum(c for g, c in counts.items() if len(g) == 1)
    v = sum(len(g) == 1 for g in counts)

    def score(text):
        led, base, mixed = [None, *tokens(text)], 0.0, 0.0
        for i in range(1, len(led)):
            p = (counts[led[i],] + 1) / (n + v + 1)
            base += math.log10(p)
            for length in range(2, order + 1):
                context = counts[tuple(led[i - length + 1:i])] if i >= length - 1 else 0
                if context:
                    weight = kept[0][length][context.bit_length()]
                    p = weight * counts[tuple(led[i - length + 1:i + 1])] / context + (1 - weight) * p
            mixed += math.log10(p)
        return len(led) - 1, sum(counts[w,] > 0 for w in led[1:]), round(base, 6), round(mixed, 6)

    expected = sorted((d if d is not None else -1, *score(t)) for d, t, _ in rows)
    got = sorted((r["doc_id"] if r["doc_id"] is not None else -1, r["n_tokens"], r["n_known"], round(r["base_score"], 6), round(r["score"], 6))
                 for r in found)
    assert got == [pytest.approx(e, abs=2e-6) for e in expected]
    assert {r["train_tokens"] for r in found} == {n}
    if order > 1:
        unseen = [r for r in found if not r["learned"] and r["n_tokens"] > 5]
        assert sum(r["score"] for r in unseen) > 0.75 * sum(r["base_score"] for r in unseen)


def test_without_rows_or_learning_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    assert lm.score_texts(docs.limit(0), F.lit(True)).count() == 0
    found = sorted(tuple(r) for r in lm.score_texts(docs, F.lit(False)).collect())
    assert found == [(1, False, 3, 0, 0.0, 0.0, 0), (2, False, 1, 0, 0.0, 0.0, 0)]
