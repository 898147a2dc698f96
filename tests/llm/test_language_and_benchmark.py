"""Language identification on held-out texts, and benchmark passages planted in made-up documents."""

import random
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from fieldkpi.llm.decontamination import BenchmarkIndex, find_benchmark_items
from fieldkpi.llm.language import FEATURES, fit_languages, identify_languages

WORDS = {"aa": "ka ro mi tu sel bon dar".split(), "bb": "xe zy quo vix jaw zup wex".split()}


def invented(lang, rng, n=40):
    return " ".join("".join(rng.choices(WORDS[lang], k=3)) for _ in range(n))


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(2)
    rows = [(k, invented(lang, rng), lang) for k, lang in enumerate(["aa", "bb"] * 60)]
    labelled = spark.createDataFrame(rows[:80], "doc_id bigint, text string, lang string")
    model = fit_languages(labelled)
    odd = [(200, None, None), (201, "", None), (202, "12 %& 3", None), (203, "漢字 仮名 交じり文", None), (204, invented("aa", rng, 9000), "aa")]
    docs = spark.createDataFrame(rows[80:] + odd, "doc_id bigint, text string, lang string").withColumnRenamed("lang", "lang_score")
    found = {r["doc_id"]: r for r in identify_languages(docs, model).collect()}
    assert all(found[k]["lang_pred"] == lang and not found[k]["lang_rejected"] for k, _, lang in rows[80:])
    assert [found[k]["lang_pred"] for k in (200, 201, 202)] == ["und"] * 3
    assert all(found[k]["lang_rejected"] for k in (200, 201, 202, 203)) and found[204]["lang_pred"] == "aa"
    assert fit_languages(labelled.limit(0)) is None
    assert identify_languages(docs, None).where("lang_pred = 'und' AND lang_rejected").count() == docs.count()


def test_planted_passages_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(3)

    def words(n):
        return [f"w{rng.randrange(3000)}" for _ in range(n)]

    items = [(k, " ".join(words(5 + 4 * k))) for k in range(20)] + [(90, "two words"), (91, None), (92, "")]
    docs, expected = [], {}
    for k in range(120):
        body = words(rng.randrange(300))
        if k % 3 == 0:
            item, text = items[k % 20]
            passage = text.upper().split() if k % 2 else text.split()
            if k % 9 == 0 and item >= 12:
                passage[-2] = "changed"
            at = rng.randrange(len(body) + 1)
            body[at:at] = passage
            expected[k] = (item, at)
        docs.append((k, "\n".join(body), 1))
    docs += [(500, None, 1), (501, "", 1), (502, "two words", 1), (503, " ".join(words(30_000)) + " " + items[7][1], 1)]
    expected[502], expected[503] = (90, 0), (7, 30_000)
    table = spark.createDataFrame(docs, "doc_id bigint, text string, benchmark_matches int")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for per_pass in (1000, 9):
        found = {r["doc_id"]: [(m["item_id"], m["start_word"]) for m in r["benchmark_matches"]]
                 for r in find_benchmark_items(table, benchmark, per_pass).collect()}
        assert {k: [item for item, _ in v] for k, v in found.items() if v} == {k: [item] for k, (item, _) in expected.items()}
        # Around a changed word, neighbouring places can be equally similar.
        assert all(abs(found[k][0][1] - at) <= 2 for k, (_, at) in expected.items())
    assert find_benchmark_items(table, benchmark.limit(0)).where("size(benchmark_matches) > 0").count() == 0


def test_passages_changed_in_the_middle_or_at_both_ends_are_found():
    rng = random.Random(4)
    # Words of an item, and the places of those replaced; the similarity stays at 0.8 or more.
    changes = [(22, [0, 21]), (59, [0, 1, 2, 56, 57, 58]), (100, range(47, 53)), (200, range(90, 107)), (60, [31, 32]), (104, [0, 51, 52, 103]),
               (204, [0, 47, 48, 95, 96, 143, 144, 203]), (9, []), (5, [])]
    for words, places in changes:
        items = [[f"w{rng.randrange(10**6)}" for _ in range(words)] for _ in range(40)]
        passages = [" ".join(["before"] * 9 + ["new" if k in places else w for k, w in enumerate(item)] + ["after"] * 9) for item in items]
        found = BenchmarkIndex(list(range(40)), [" ".join(item) for item in items]).search(pa.array(passages))
        assert [[item for item, _, _ in x] for x in found] == [[k] for k in range(40)], (words, places)


def test_passages_with_missing_or_added_words_and_very_short_items_are_found():
    rng = random.Random(8)
    # Words of an item, where it is edited, and how many words are missing (below zero) or added there.
    for words, at, change in ((200, 90, -20), (200, 90, 20), (100, 45, -9), (60, 30, -3), (300, 140, -30), (48, 24, 1), (1, 0, 0), (4, 0, 0)):
        items = [[f"w{rng.randrange(10**6)}" for _ in range(words)] for _ in range(40)]
        edited = [item[:at] + ["new"] * max(change, 0) + item[at + max(-change, 0):] for item in items]
        passages = [" ".join(["before"] * 9 + item + ["after"] * 9) for item in edited]
        found = BenchmarkIndex(list(range(40)), [" ".join(item) for item in items]).search(pa.array(passages))
        assert [[item for item, _, _ in x] for x in found] == [[k] for k in range(40)], (words, at, change)
        assert all(abs(x[0][1] - 9) <= 2 for x in found)


def test_an_unlearnt_language_in_the_same_letters_is_rejected(spark):
    rng = random.Random(5)
    # Made-up languages: the same letters, other syllables.
    syllables = {"aa": "ka ro mi tu sel bon dar", "bb": "lo ne sta vi rum ged pa", "cc": "ak or im ut les nob rad"}

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang].split(), k=3)) for _ in range(rng.choice([5, 20, 80, 400])))

    known = [(text(lang), lang) for lang in ["aa", "bb"] * 600]
    model = fit_languages(spark.createDataFrame(known[:800], "text string, lang string"))
    rest = spark.createDataFrame(known[800:] + [(text("cc"), "cc") for _ in range(400)], "text string, lang string")
    found = identify_languages(rest, model).groupBy("lang").agg(F.avg(F.col("lang_rejected").cast("int")).alias("share"))
    share = {r["lang"]: r["share"] for r in found.collect()}
    assert share["aa"] <= 0.04 and share["bb"] <= 0.04 and share["cc"] >= 0.95


def test_copies_of_a_text_neither_hide_a_language_nor_push_others_out(spark):
    rng = random.Random(6)
    copied = [(invented("aa", rng), "aa") for _ in range(3)] * 700
    labelled = spark.createDataFrame(copied + [(invented("bb", rng), "bb") for _ in range(50)], "text string, lang string")
    assert set(fit_languages(labelled, 20).languages) == {"aa", "bb"}
    assert set(fit_languages(labelled.where("lang = 'aa'"), 20).languages) == {"aa"}


def test_the_fit_holds_little_more_than_one_vector_for_each_text(spark):
    # Made-up words, so that all texts differ.
    rows = [(f"{'abcdef'[n % 6]}{'ghijkl'[n // 6 % 6]} {'mnopqr'[n // 36 % 6]}{'stuvwx'[n // 216 % 6]} {lang}", lang)
            for n in range(600) for lang in ("aa", "bb", "cc", "dd")]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    tracemalloc.start()
    try:
        model = fit_languages(labelled)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert set(model.languages) == {"aa", "bb", "cc", "dd"}
    assert peak < 3 * len(rows) * FEATURES * 4


def test_a_filter_on_the_language_does_not_identify_it_twice(spark, capsys):
    rng = random.Random(7)
    docs = spark.createDataFrame([(invented(lang, rng), lang) for lang in ["aa", "bb"] * 30], "text string, lang string")
    known = identify_languages(docs, fit_languages(docs)).where("NOT lang_rejected")
    known.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert known.where("lang_pred = lang").count() >= 50
