"""Source mixing by hand-computed quotas, and secrets against plain regular expressions; all values are made up."""

import random
import re

import pytest

from fieldkpi.llm import mixing
from fieldkpi.llm.license_scan import find_licenses
from fieldkpi.llm.secret_scan import PATTERNS, RANDOM, labelled_tokens, scan_secrets, span_list, train


def test_highest_quotients_win_the_seats():
    assert mixing.apportion([53.0, 24.0, 23.0], 7, [99] * 3) == [3, 2, 2]
    assert mixing.apportion([53.0, 24.0, 23.0], 7, [2, 99, 99]) == [2, 3, 2]
    assert mixing.apportion([1.0, 0.0], 3, [5, 5]) == [3, 0] and mixing.apportion([0.0], 3, [5]) == [0]


def test_what_a_full_source_cannot_take_is_shared():
    sizes = {"a": 10, "b": 100, "c": 100}
    assert mixing.source_targets(sizes, {"a": 3, "b": 1, "c": 2}, 315.0, 2) == {"a": 20.0, "b": pytest.approx(295 / 3), "c": pytest.approx(590 / 3)}
    assert sum(mixing.source_targets(sizes, {"a": 1, "b": 1, "c": 1}, 9999.0, 2).values()) == 420


def test_sources_reach_their_targets_and_documents_are_cut_only_at_run_ends(spark):
    rng = random.Random(4)
    rows = [(k, " ".join(f"d{k}_{i}" for i in range(rng.randrange(1, 200))), [None, "b", "a"][k % 3], -1) for k in range(900)]
    rows += [(1000, None, "a", 0), (1001, " \n", None, 0), (1002, "x " * 30_000, "b", 0), (1003, "y", "b", 0), (1003, "y", "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size int")
    mix = mixing.Mix(mixing.repeating_weights(3, 1, 2))
    found = mixing.plan_mix(docs, mix).toPandas()
    assert len(found) == len(rows) and (found.taken <= 2 * found["size"]).all()
    by_source = found.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by_source.taken - by_source.target) <= 2 * mix.block_words).all()
    assert abs(by_source.target.sum() - 1.5 * by_source["size"].sum()) < 1
    again = mixing.plan_mix(docs.repartition(7), mix).toPandas()
    key = ["doc_id", "taken"]
    assert sorted(map(tuple, found[key].values)) == sorted(map(tuple, again[key].values))

    mixed = mixing.mix_documents(docs, mix).toPandas()
    assert list(mixed.columns) == docs.columns and mixed.text.str.split().str.len().sum() == found.taken.sum()
    whole = {(r[0], r[1]) for r in rows}
    assert sum((r.doc_id, r.text) not in whole for r in mixed.itertuples()) <= 12
    assert mixing.plan_mix(docs.limit(0), mix).count() == 0


def test_the_plan_reaches_spark_without_python_workers(spark, monkeypatch):
    docs = spark.createDataFrame([(k, "w " * 50, "ab"[k % 2]) for k in range(40)], "doc_id bigint, text string, source string")
    docs = docs.localCheckpoint()
    # No worker can start with this program, which does not exist.
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "/no/such/python")
    found = mixing.plan_mix(docs, mixing.Mix(mixing.repeating_weights(1))).agg({"taken": "sum"}).collect()
    assert abs(found[0][0] - 3000) <= 2 * mixing.BLOCK_WORDS


def test_small_sources_are_taken_and_columns_keep_their_names(spark):
    rows = [(1, "w " * 30, "tiny", "own"), (2, "v " * 4, "least", "own")] + [(k, "u " * 100, "large", "own") for k in range(3, 40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, _source string")
    mix = mixing.Mix(mixing.repeating_weights(1))
    found = mixing.plan_mix(docs, mix).toPandas()
    by_source = found.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by_source.taken - by_source.target) <= 2).all() and (found.taken <= 2 * found["size"]).all()
    assert set(found._source) == {"own"}
    mixed = mixing.mix_documents(docs, mix)
    assert mixed.columns == docs.columns and {r[0] for r in mixed.select("_source").distinct().collect()} == {"own"}


def test_secrets_have_exact_places_and_random_strings_are_told_from_words(spark):
    rng = random.Random(6)
    digits = "0123456789abcdef"
    key = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=40))
    texts = [
        None, "", "é𝄞 password = 'hunter2hunter2' and Api_Key: abcdefgh1 secret=short", "token: secret: abcdefghij",
        "AKIA" + "Q7" * 8 + " AKIAshort " + "".join(rng.choices(digits, k=40)), "PASSWORD=" + "".join(rng.choices(digits, k=64)),
        f"the key {key} lies here", "an internationalisation_of_everything misunderstanding-notwithstanding",
        "word " * 5000 + "".join(rng.choices(digits, k=32))]
    plain = ["some perfectly ordinary sentences about internationalisation and misunderstanding of everything"] * 300
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts + plain)], "doc_id bigint, text string, hex string")
    found = {r["doc_id"]: r for r in scan_secrets(docs, train(labelled_tokens(docs))).select(
        "doc_id", span_list(*PATTERNS).alias("base"), RANDOM).collect()}
    for doc_id, text in enumerate(texts):
        spans = []
        for rank, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
            spans += [(m.start(), rank, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "", re.A)
                      if len(m.group(group)) >= least]
        assert found[doc_id]["base"] == ",".join(s for *_, s in sorted(spans))
    assert [s["value"] for s in found[6][RANDOM]] == [key]
    assert all(not r[RANDOM] for k, r in found.items() if k != 6)
    assert scan_secrets(docs.limit(0), train(labelled_tokens(docs.limit(0)))).count() == 0


def test_licences_need_their_sentences_in_order(spark):
    grant = ("Redistribution and use in source and binary forms, with or without modification, "
             "are permitted provided that the following conditions are met:")
    source = ("* Redistributions of source code must retain the above copyright notice, this list of conditions and "
              "the following disclaimer.")
    cases = {
        "Text.\nReleased under the MIT License.\nMore.": ["MIT"], "Licensed under the Apache License, Version 2.0. Bye": ["Apache-2.0"],
        f"{grant}\n\n{source}": ["BSD-2-Clause"], f"{source}\n{grant}": [], "No licence is given here.": [], "": [], None: [],
        "MIT License\nLicensed under CC BY-NC 4.0.\nMIT License": ["MIT", "CC-BY-NC-4.0"], "licensed " * 20_000: []}
    docs = spark.createDataFrame([(t, 1) for t in cases], "text string, licenses int")
    assert {r["text"]: r["licenses"] for r in find_licenses(docs).collect()} == cases
