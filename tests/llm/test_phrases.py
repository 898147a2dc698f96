"""Collocations equal those counted in plain Python, however the corpus is cut into streams and shards."""

import random
import re
from collections import Counter

import pytest

from fieldkpi.llm import phrases as ph


def by_hand(rows, support, longest, absorbed, most):
    counts, words = {}, Counter()
    for lang, text in rows:
        lang, text = lang or "und", "".join(c.lower() if c < "\x80" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", text):
            own = [w for w in re.split(r"[ \t]+", piece) if w]
            words[lang] += len(own)
            counts.setdefault(lang, Counter()).update(
                tuple(own[i:i + k]) for k in range(1, longest + 1) for i in range(len(own) - k + 1))
    found = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if a >= support}
        scored = []
        for p, a in frequent.items():
            around = [b for q, b in frequent.items() if len(q) > len(p) > 1 and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if len(p) > 1 and not any(100 * b >= absorbed * a for b in around):
                score, k = min((1000 * a * words[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:most])]
    return sorted(found)


@pytest.mark.parametrize("longest, absorbed, stream", [(5, 100, 300), (5, 60, 10 ** 6), (2, 100, 300)])
def test_phrases_equal_plain_counts(spark, monkeypatch, longest, absorbed, stream):
    monkeypatch.setattr(ph, "STREAM_WORDS", stream)
    draw = random.Random(3)
    parts = ["new york city", "Ångström unit", "of the", "as soon as possible thanks", "a", "b", "c", "the", "x.y", "é\tü", "\n", "  ", "!", " "]
    rows = [(draw.choice(["en", "en", "en", "de", None]), " ".join(draw.choice(parts) for _ in range(draw.randrange(40)))) for _ in range(300)]
    rows += [("en", None), ("xx", ""), ("yy", "..."), ("zz", "one word"), ("de", "same words " * 2000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string").repartition(5)
    found = ph.find_phrases(docs, support=12, longest=longest, absorbed_percent=absorbed, most=25)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == by_hand(rows, 12, longest, absorbed, 25)


def test_an_empty_table_has_no_phrases(spark):
    assert ph.find_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
