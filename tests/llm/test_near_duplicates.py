"""Near duplicates against a comparison of all pairs, on made-up texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fieldkpi.llm import near_duplicates as nd
from fieldkpi.llm.components import connected_components
from fieldkpi.llm.words import text_shingles


def shingles(text):
    words = text.split()
    return Counter(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else Counter()


def alike(a, b):
    a, b = shingles(a), shingles(b)
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def edited(words, rng, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(120)]
        texts += [" ".join(edited(base, rng, rng.randrange(6))) for _ in range(8)]
    # a chain: each text is close to the next, the ends are not
    chain = [f"c{k}" for k in range(200)]
    texts += [" ".join(chain[k * 10:k * 10 + 150]) for k in range(5)]
    texts += ["short text", "short text", "short texts", "", "", " ", "word " * 400, "word " * 390, None, None]
    return list(enumerate(texts))


def test_classes_match_a_comparison_of_all_pairs(spark, corpus):
    parent = {i: i for i, _ in corpus}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in corpus:
        for j, b in corpus[:i]:
            if a is not None and b is not None and (a == b or alike(a, b) >= 0.8):
                parent[max(top(i), top(j))] = min(top(i), top(j))
    docs = spark.createDataFrame([(i, t, "x") for i, t in corpus], "doc_id bigint, text string, class_id string")
    found = {r["doc_id"]: r for r in nd.near_duplicate_classes(docs).collect()}
    assert {i: r["class_id"] for i, r in found.items()} == {i: top(i) for i, _ in corpus}
    sizes = Counter(top(i) for i, _ in corpus)
    assert all(r["class_size"] == sizes[top(i)] for i, r in found.items())

    kept = nd.keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(sizes)


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    text = " ".join(f"w{k}" for k in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (1, "another text with five words"), (None, text), (None, "alone")],
                                 "doc_id bigint, text string")
    found = nd.near_duplicate_classes(docs).collect()
    assert sorted((r["doc_id"] or 0, r["class_size"]) for r in found) == [(0, 1), (0, 3), (1, 1), (1, 3), (1, 3)]
    assert sorted(r["text"] for r in nd.keep_one_per_class(docs).collect()) == sorted([text, "another text with five words", "alone"])
    assert nd.near_duplicate_classes(docs.limit(0)).count() == 0


def test_near_copies_without_ids_or_with_repeated_ones_are_one_class(spark):
    near = [" ".join(["x"] * k + [f"w{i}" for i in range(200)]) for k in range(3)]
    for ids in ((None, None, None), (1, 1, 2), (None, 1, 1), (5, None, 4)):
        docs = spark.createDataFrame([*zip(ids, near, "abc"), (9, "another text", "d"), (None, None, "e")], "doc_id bigint, text string, _id string")
        found = nd.near_duplicate_classes(docs).collect()
        known = [i for i in ids if i is not None]
        assert sorted((r["class_size"], r["class_id"] or 0) for r in found) == [(1, 0), (1, 9)] + 3 * [(3, min(known, default=0))]
        kept = nd.keep_one_per_class(docs)
        assert kept.columns == docs.columns
        kept = kept.collect()
        assert len(kept) == 3 and min(known, default=None) in {r["doc_id"] for r in kept if r["text"] in near}


def test_signatures_estimate_weighted_similarity():
    a = " ".join(["x y z u v"] * 40 + [f"a{k}" for k in range(100)])
    b = " ".join(["x y z u v"] * 30 + [f"a{k}" for k in range(100)] + [f"b{k}" for k in range(40)])
    rows, hashes = text_shingles(pa.array([a, b]))
    signatures = nd.bag_signatures(rows, hashes, 2, size=20_000)
    assert abs(np.mean(signatures[0] == signatures[1]) - alike(a, b)) < 0.015


def test_members_of_a_large_group_all_meet(spark):
    df = spark.range(50).selectExpr("id AS member", "CASE WHEN id = 49 THEN 1 ELSE 0 END AS g")
    cells = {}
    for r in nd.meet_in_blocks(df, "g", "member", block_rows=8).collect():
        cells.setdefault(r["cell"], set()).add(r["member"])
    met = {(a, b) for members in cells.values() for a in members for b in members if a < b}
    assert met == {(a, b) for a in range(49) for b in range(a + 1, 49)}


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 110)] + [(200, 200), (301, 300), (300, 301)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {k: 0 for k in range(21)} | {k: 100 for k in range(100, 110)} | {300: 300, 301: 300}
