"""Fill-in-the-middle texts equal a plain-Python version, and turn back exactly."""

import hashlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldkpi.llm.fill_in_middle import PLAIN, PSM, SPM, fill_in_middle, move_back, move_middles, restored_text

PIECES = st.text(st.sampled_from("aé日😀 \n<>PSM"), max_size=12)


def by_hand(text, form, a, b):
    prefix, middle, suffix = text[:a], text[a:a + b], text[a + b:]
    return {PLAIN: text, PSM: f"<P>{prefix}<S>{suffix}<M>{middle}", SPM: f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(PIECES, PIECES, PIECES, st.sampled_from([PLAIN, PSM, SPM])), min_size=1, max_size=8), st.integers(0, 3))
def test_any_texts_move_and_turn_back(rows, skipped):
    rows = [(p, m, s, PLAIN if any(x in p + m + s for x in ("<P>", "<S>", "<M>")) else form) for p, m, s, form in rows]
    texts = ["".join(r[:3]) for r in rows]
    forms = np.array([r[3] for r in rows], object)
    array = pa.array(["é"] * skipped + texts)[skipped:]  # a slice that doesn't begin with the buffer
    moved = move_middles(array, forms, np.array([len(r[0]) for r in rows]), np.array([len(r[1]) for r in rows]))
    assert moved.to_pylist() == [by_hand(t, f, len(r[0]), len(r[1])) for t, f, r in zip(texts, forms, rows)]
    assert move_back(moved, forms).to_pylist() == texts


def test_documents_get_their_forms_and_cuts(spark):
    odd = ["", None, "x", "a <P> marker", "zwölf Wörter 😀 " * 3000, "a\n\nb", "<S", ">", "same", "same"]
    rows = [(None if k == 7 else k % 95, odd[k % len(odd)], "kept", "replaced") for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, `a.b` string, fim_form string").repartition(3)
    found = fill_in_middle(docs).withColumn("restored", restored_text())
    assert found.columns == ["doc_id", "text", "a.b", "fim_text", "fim_form", "fim_chars", "prefix_chars", "middle_chars", "restored"]
    found = found.collect()
    assert len(found) == 200 and {r["fim_form"] for r in found} == {PLAIN, PSM, SPM}
    for r in found:
        text = r["text"] or ""
        digest = hashlib.sha256(f"1:{'' if r['doc_id'] is None else r['doc_id']}".encode()).hexdigest()
        h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
        a, b = sorted(x % (len(text) + 1) for x in h[:2])
        plain = not text or "<P>" in text or h[2] % 100 >= 90
        form = PLAIN if plain else SPM if h[3] % 100 < 20 else PSM
        expected = (form, len(text), None if plain else a, None if plain else b - a, by_hand(text, form, a, b - a), text)
        assert (r["fim_form"], r["fim_chars"], r["prefix_chars"], r["middle_chars"], r["fim_text"], r["restored"]) == expected
    assert fill_in_middle(docs.limit(0)).count() == 0
