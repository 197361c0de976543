"""Operators that judge or cut single texts, on small rows and against brute force."""

import hashlib
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.conftest import ODD, prose
from tidemark.llm import language, licenses, quality, repeats


def test_language_is_learned_and_nulls_are_unknown(documents):
    rows = [(i, ("the then that " if i % 2 else "der ung schön ") * 12, "en" if i % 2 else "de", "s") for i in range(80)]
    docs = documents([*rows, *[(*r, None, None) for r in ODD], (900, "12 34 !", None, None)])
    model = language.fit(docs, size=6, steps=60, lanes=32)
    out = language.predict(docs, model).collect()
    assert len(out) == docs.count() and all(0 <= r.score <= 1 for r in out)
    known = {i: lang for i, _, lang, _ in rows}
    assert sum(r.lang_pred == known[r.doc_id] for r in out if r.doc_id in range(7, 80)) >= 70
    assert [r.lang_pred for r in out if r.doc_id in (2, 900)][-1] == "und"


def test_language_without_labels_is_unknown(documents):
    docs = documents([(1, "some words")])
    assert [r.lang_pred for r in language.predict(docs, language.fit(docs)).collect()] == ["und"]
    assert language.predict(documents([]), language.fit(docs)).count() == 0


def _statistics(text):
    text = text or ""
    words = [w for w in "".join(" " if c in " \t\n\x0b\f\r" else c for c in text).split(" ") if w]
    five = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if five[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_statistics_match_brute_force(documents):
    texts = [t for _, t in ODD] + ["a b c d e f a b c d e", "x\nx\n \n \nx y\nx", "a a a a a a a a", "#1 $% & <b>|", "a b c d e " * 3 + prose(20, 1)]
    out = quality.with_statistics(documents(list(enumerate(texts)))).collect()
    got = {r.doc_id: (r.stats.n_words, r.stats.word_chars, r.stats.n_symbols, r.stats.n_dup_lines, r.stats.n_repeat_words) for r in out}
    assert got == {i: _statistics(t) for i, t in enumerate(texts)}


def test_rules_separate_labelled_texts_and_can_be_filtered_on(spark, documents):
    rows = [(i, prose(40, i).replace("x", "x%$#" if i % 4 == 0 else "x")) for i in range(100, 500)]
    docs = documents([*rows, *ODD])
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(100, 500)] + [(None, 0)], "doc_id long, quality int")
    rules = quality.fit_rules(docs, labels)
    kept = {r.doc_id for r in quality.judge(docs, rules).where("kept").select("doc_id").collect()}
    assert kept == {6} | {i for i in range(100, 500) if i % 4}
    assert quality.fit_rules(docs, labels.limit(0)) == []


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(0, 2), min_size=0, max_size=3), st.integers(0, 1000))
def test_scanned_phrases(documents, picks, seed):
    pieces = ["Under the MIT License,", "Apache License Version 2", "CC-BY-NC cc by nc"]
    text = " ".join(f"{prose(seed % 7, i)} {pieces[p]}" for i, p in enumerate(picks))
    row = licenses.scan(documents([(1, text)])).first()
    assert row.n_base == sum(2 if p == 2 else 1 for p in picks)
    assert row.base_labels == ",".join(sorted({licenses.PHRASES[p].label for p in picks}))


def test_scan_finds_a_changed_passage_and_keeps_every_row(documents):
    mit = next(t.text for t in licenses.PASSAGES if t.label == "mit").replace("free of charge", "wholly free of charge")
    out = licenses.scan(documents([*ODD, (70, prose(9, 1) + " " + mit)])).collect()
    assert len(out) == len(ODD) + 1
    assert {r.doc_id: r.labels for r in out if r.labels} == {70: "mit"}


def test_words_that_tell_licenses_apart_must_stand_there(documents):
    gpl = "This work is licensed under the GNU General Public License"
    apache = next(t.text for t in licenses.PASSAGES if t.label == "apache-2")
    texts = {
        f"{gpl}, version 3.": "gpl-3", f"{gpl} (GPL) version 3 or later": "gpl-3", f"{gpl} v3": "gpl-3", f"{gpl} as published by the Free Software Foundation, either version 3 of it": "gpl-3",
        f"{gpl}, version 2": "", gpl: "", f"{gpl}, version 2, see section 3": "", gpl.replace("GNU", "GNU Lesser") + ", version 3": "",
        "Creative Commons Attribution-NonCommercial 4.0": "cc-by-nc", "Creative Commons Attribution-NonCommercial-ShareAlike": "cc-by-nc-sa",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": "cc-by-nc-nd", "Creative Commons Attribution-ShareAlike": "cc-by-sa",
        apache: "apache-2", apache.replace("apache.org/licenses/LICENSE-2.0", "mozilla.org/MPL/"): "",
    }
    out = licenses.scan(documents(list(enumerate(texts)))).collect()
    assert {r.doc_id: r.labels for r in out} == dict(enumerate(texts.values()))


def _without_repeats(texts, k=repeats.WINDOW):
    words = [(t or "").split() for t in texts]
    seen = Counter(tuple(w[i : i + k]) for w in words for i in range(len(w) - k + 1))
    out = []
    for w in words:
        gone = {i + j for i in range(len(w) - k + 1) if seen[tuple(w[i : i + k])] > 1 for j in range(k)}
        out.append((len(w), len(gone), hashlib.sha256(" ".join(x for i, x in enumerate(w) if i not in gone).encode()).hexdigest()))
    return out


def test_repeats_match_brute_force(documents):
    shared, longer = prose(35, 7), prose(90, 8)
    texts = [t for _, t in ODD] + [
        f"{prose(3, 1)} {shared} {prose(9, 2)}", f"{prose(20, 3)} {shared}", f"{longer} {prose(4, 4)} {longer}", longer.rsplit(" ", 40)[0],
        prose(34, 7), "la " * 80, prose(60, 9), prose(60, 9), " ".join(prose(60, 9).split()[::-1]),
    ]
    out = repeats.remove_repeats(documents([(i, t) for i, t in enumerate(texts)])).collect()
    got = [(r.n_words, r.n_removed, hashlib.sha256(r.kept.encode()).hexdigest()) for r in sorted(out, key=lambda r: r.doc_id)]
    assert got == _without_repeats(texts)
    assert repeats.remove_repeats(documents([])).count() == 0


def test_packed_hashes_come_back():
    import numpy as np

    values = np.sort(np.random.default_rng(0).integers(0, 2**32, 500, np.uint32))
    assert (repeats._unpack(repeats._pack(values), np.uint32) == values).all()


def test_texts_of_an_arrow_slice(documents):
    model = language.train([b"aaaa", b"bbbb"] * 20, ["a", "b"] * 20, size=4, steps=30, lanes=16)
    whole = pa.array(["bbbb", "aaaa" * 40, None, "bbbb" * 50])
    mean, _ = language.label_texts(model, whole.slice(1))
    assert mean.argmax(1)[[0, 2]].tolist() == [0, 1]
