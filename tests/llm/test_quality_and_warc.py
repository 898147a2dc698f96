"""Text counts against plain Python, quality models on made-up good and bad texts, and WARC derivatives."""

import gzip
import math
import random
import re
from collections import Counter

import numpy as np

from fieldkpi.llm.license_scan import find_licenses
from fieldkpi.llm.quality_model import fit, fit_quality, score_quality
from fieldkpi.llm.quality_rules import estimate, judge_quality
from fieldkpi.llm.text_features import with_text_counts
from fieldkpi.llm.warc import derive_records, plain_text, read_warc, write_warc


def text_of(kind, rng):
    words = ["".join(rng.choices("aeioulnrst", k=rng.randrange(2, 9))) for _ in range(80)]
    if kind == "symbols":
        words = [w + "###" for w in words]
    if kind == "repeats":
        words = words[:4] * 20
    if kind == "capitals":
        words = [w.upper() + "!!" for w in words]
    return " ".join(words) + "."


def corpus(rng, n=300):
    return [(k, text_of(kind, rng), int(kind == "good")) for k, kind in enumerate(
        rng.choices(["good", "symbols", "repeats", "capitals"], [7, 1, 1, 1], k=n))]


def test_counts_equal_plain_python(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a", "a b", "a b c a b c", "a a a a", "x\nx\n\nx \n y\ny", "É# $b c\x1cd\x0be",
             " ".join(rng.choices("abcd", k=400)), "p q r s " * 5000]
    rows = with_text_counts(spark.createDataFrame([(k, t, 7) for k, t in enumerate(texts)], "doc_id int, text string, n_words int")).collect()
    for r in rows:
        text = texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {i + d for i, w in enumerate(windows) if often[w] > 1 for d in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_rules_agree_on_bad_texts_without_labels(spark):
    rows = corpus(random.Random(2)) + [(900, None, None), (901, "", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, good int")
    found = judge_quality(with_text_counts(docs)).collect()
    assert len(found) == len(rows) and all(0 <= r["p_good"] <= 1 for r in found)
    assert all((r["p_good"] >= 0.5) == bool(r["good"]) for r in found if r["good"] is not None)
    assert judge_quality(with_text_counts(docs.limit(0))).count() == 0 and estimate({}) == {}


def test_additive_model_scores_held_out_texts(spark):
    rows = corpus(random.Random(3), 400)
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", 5)], "doc_id int, text string, quality int")
    counted = with_text_counts(docs)
    found = score_quality(counted, fit_quality(counted.where("doc_id < 250"))).collect()
    held_out = [(r["quality_score"] >= 0.5) == bool(r["quality"]) for r in found if 250 <= r["doc_id"] < 900]
    assert np.mean(held_out) > 0.97 and all(0 <= r["quality_score"] <= 1 for r in found)
    assert score_quality(counted, fit_quality(counted.limit(0))).where("quality_score = 0.5").count() == len(rows) + 2


def test_pair_tables_learn_an_interaction():
    values = np.random.default_rng(4).random((4000, 3))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = fit(values[:3000], labels[:3000])
    assert (0, 1) in model.pairs and np.mean((model.score(values[3000:]) > 0.5) == labels[3000:]) > 0.93


def response(record_id, page, kind="text/html", warc_type="response"):
    """A made-up WARC record."""
    return (f"WARC/1.1\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: {record_id}\r\nWARC-Target-URI: http://a.example/\r\n"
            f"WARC-Date: 2024-05-06T07:08:09Z\r\nWARC-Payload-Digest: sha1:ABC\r\n\r\nHTTP/1.1 200 OK\r\nContent-Type: {kind}\r\n"
            f"Set-Cookie: a=1\r\nSet-Cookie: b=2\r\n\r\n{page}")


def test_derivatives_refer_to_their_response_and_survive_a_file(spark, scratch_dir):
    page = "<html><head><title>t</title></head><script>var a='</p>'</script><p>One &amp; two<p>three\r\n\r\nfour</html>"
    records = [response("<urn:1>", page), response("<urn:2>", ""), response("<urn:3>", "x", "image/png"),
               response("<urn:4>", page, warc_type="request"), None, "junk", ""]
    derived = derive_records(spark.createDataFrame([(r, 1) for r in records], "record string, date int"))
    found = {(r["refers_to"], r["record_type"]): r for r in derived.collect()}
    assert set(found) == {("<urn:1>", "metadata"), ("<urn:1>", "conversion"), ("<urn:2>", "metadata"), ("<urn:2>", "conversion"),
                          ("<urn:3>", "metadata")}
    assert found["<urn:1>", "conversion"]["block"] == "One & two\nthree four" and found["<urn:2>", "conversion"]["block"] == ""
    about = found["<urn:1>", "metadata"]
    assert about["block"].split("\r\n") == ["source-payload-digest: sha1:ABC", "source-status: HTTP/1.1 200 OK",
                                            "Content-Type: text/html", "Set-Cookie: a=1", "Set-Cookie: b=2"]
    assert (about["target_uri"], about["date"]) == ("http://a.example/", "2024-05-06T07:08:09Z")
    write_warc(derived, f"{scratch_dir}/warc")
    assert sorted(r["record"] for r in read_warc(spark, f"{scratch_dir}/warc").collect()) == sorted(r["record"] for r in found.values())
    assert plain_text("<!-- x --> a<br>b <b>c</b> &lt;d&gt; 1 < 2") == "a\nb c <d> 1 < 2"


def test_attributes_may_hold_the_end_of_a_tag():
    cases = {'<a title="x > y" href="u">link</a>': "link", "<p class = 'a>b'>one</p><p>two": "one\ntwo", '<img alt="a > b"/>x': "x",
             "<b data-x=>bold</b>": "bold", "<a href=x=y>link</a>": "link", '<p title="left open>text</p>': "text", "it's <i>don't</i>": "it's don't"}
    assert {page: plain_text(page) for page in cases} == cases
    # A long made-up page of half-open tags takes no longer than its length.
    assert plain_text('<a b="c' * 50_000) == ""


def test_compressed_files_are_read_record_by_record(spark, scratch_dir):
    records = [f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:{k}>\r\n\r\nHTTP/1.1 200 OK\r\n\r\npage {k}" for k in range(50)]
    with open(f"{scratch_dir}/crawl.warc.gz", "wb") as file:
        for record in records:
            file.write(gzip.compress(f"{record}\r\n\r\n".encode()))
    assert sorted(r["record"] for r in read_warc(spark, scratch_dir).collect()) == sorted(records)


def test_a_head_left_open_ends_where_the_body_begins():
    for page in ("<html><head><title>T</title><body><p>Hello world", "<head><title>T</title><meta name=a><p>Hello world</p>",
                 "<head><script>'<body>'</script><title>a <b> c</title></head>Hello world", "<head><title>T<body>Hello world",
                 "<title>T</title>Hello world<script>x"):
        assert plain_text(page) == "Hello world"


def test_licenses_are_matched_once_for_each_text_and_filters_stay_above(spark):
    docs = spark.createDataFrame([(1, "Intro.\nReleased under the MIT License.\nMIT License"), (2, ""), (3, None),
                                  (4, "No terms here.")], "doc_id long, text string")
    found = find_licenses(docs)
    rows = {r.doc_id: (r.licenses, r.license_sentences) for r in found.collect()}
    assert rows == {1: (["MIT"], ["mit-reference", "mit-title"]), 2: ([], []), 3: ([], []), 4: ([], [])}
    plan = found.where("size(licenses) > 0")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_rule_accuracies_are_learned_from_votes_alone():
    draw = random.Random(2)
    # Made-up rules: how often each votes bad and good on bad and on good texts; the last one is of no use.
    rates = {0: [(0.6, 0.2), (0.5, 0.3), (0.7, 0.1), (0.4, 0.2), (0.3, 0.3)], 1: [(0.02, 0.8), (0.05, 0.6), (0.01, 0.7), (0.03, 0.5), (0.3, 0.3)]}
    seen = Counter()
    for _ in range(30_000):
        good = int(draw.random() < 0.8)
        seen[tuple(-1 if (x := draw.random()) < bad else 1 if x < bad + fine else 0 for bad, fine in rates[good])] += 10

    def true_chance(votes):
        weight = {y: (0.8 if y else 0.2) * math.prod({-1: b, 1: g, 0: 1 - b - g}[v] for v, (b, g) in zip(votes, rates[y])) for y in (0, 1)}
        return weight[1] / (weight[0] + weight[1])

    found = estimate(seen)
    assert sum(n * abs(found[v] - true_chance(v)) for v, n in seen.items()) / 300_000 < 0.02


def test_texts_in_other_alphabets_are_judged_like_latin_ones(spark):
    draw = random.Random(3)

    def text(letters, junk):
        words = ["".join(draw.choices(letters, k=draw.randrange(3, 9))) for _ in range(120)]
        return " ".join("#$% " * 3 + w if junk else w + draw.choice(["", "", "", ","]) for w in words)

    rows = [(k, text("абвгдежзиклмно" if k % 2 else "abcdefghiklmno", k % 10 < 2)) for k in range(400)]
    judged = judge_quality(with_text_counts(spark.createDataFrame(rows, "doc_id bigint, text string"))).collect()
    assert all((r["p_good"] >= 0.5) == (r["doc_id"] % 10 >= 2) for r in judged)
