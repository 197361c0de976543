"""Phrase mining, dataset manifests and page text, against plain Python."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import ODD
from tidemark.llm import manifest
from tidemark.llm.collocations import _spell, collocations, frequent_phrases
from tidemark.llm.pages import extract_text, main_text

# --- Phrases ----------------------------------------------------------------


def _phrases(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, c in counts.items():
        frequent = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inner = {q[i : i + k] for q, b in frequent.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if frequent[q[i : i + k]] == b}
        rows = []
        for p in frequent.keys() - inner:
            score, cut = min((1000 * c[p] * totals[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            rows.append((" ".join(p), c[p], c[p[:cut]], c[p[cut:]], totals[lang], score))
        rows.sort(key=lambda r: (-r[5], -r[1], r[0].encode()))
        out += [(lang, i, *r) for i, r in enumerate(rows[:top], 1)]
    return sorted(out)


def test_phrases_match_a_plain_count(documents):
    texts = ["New York city, new york City\tin new York.", "in New York city é漢 é漢 é漢!é漢 é漢", "a a a a a a a a", "x y; x y\nx  y x\ty z", "of the of the of the of the end"]
    rows = [*ODD, *[(i, texts[i % 5] + f" w{i}", (None, "en", "fr")[i % 3]) for i in range(60)], (99, "rare " * 3, "es")]
    table = documents(rows).repartition(3)
    for least, top in ((2, 2000), (8, 5)):
        assert sorted(map(tuple, collocations(table, least, top).collect())) == _phrases([(r.text, r.lang) for r in table.collect()], least, top)


def test_no_documents_have_no_phrases(documents):
    assert collocations(documents([])).count() == 0


def test_rare_phrases_are_not_sent_as_text(documents, monkeypatch):
    spelled = []
    monkeypatch.setattr("tidemark.llm.collocations._spell", lambda *given: spelled.append(_spell(*given)) or spelled[0])
    pairs = [(i, f"w{i // 40} w{i % 40}. new york") for i in range(1600)]
    phrases, _ = frequent_phrases(documents(pairs), least=50)
    assert phrases.where("size = 1").count() == 42
    assert [(r.phrase, r.f) for r in spelled[0].collect()] == [("new york", 1600)]


def test_phrases_of_common_words_are_counted_only_if_they_may_be_among_the_best(documents, monkeypatch):
    spelled = []
    monkeypatch.setattr("tidemark.llm.collocations._spell", lambda *given: spelled.append(_spell(*given)) or spelled[-1])
    draw = random.Random(5)
    # Made-up text: word w0 is the most common one, and some rare words always stand together.
    text = lambda: " ".join(draw.choice(["new york city", "x y"]) if draw.random() < 0.004 else f"w{int(draw.paretovariate(0.7)) % 300}" for _ in range(60))
    rows = [(i, text(), ("en", "fr")[i % 5 == 0]) for i in range(300)]
    common = {w for w, f in Counter(" ".join(r[1] for r in rows if r[2] == "en").split()).items() if f > 16 * 4}
    for top, passes in ((2, 1), (40, 2), (2000, 2)):
        spelled.clear()
        assert sorted(map(tuple, collocations(documents(rows), 4, top).collect())) == _phrases([r[1:] for r in rows], 4, top)
        assert len(spelled) == passes
        ends = [{r.phrase.split(" ")[0], r.phrase.split(" ")[-1]} for r in spelled[0].where("lang = 'en'").collect()]
        assert ends and not any(e <= common for e in ends)


# --- Manifest ----------------------------------------------------------------


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


@pytest.mark.parametrize("sizes", [[1], [2], [1, 1], [3, 1, 4, 30], [10, 9]])
def test_every_row_is_checked_against_the_root(spark, sizes):
    rows = [(100 * s + i, None if s == 0 else f"é{s}", f"text {i}", i % 3 == 0) for s, n in enumerate(sizes) for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string, changed boolean").repartition(4)
    changed = F.when(F.col("changed"), F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    fields = ["doc_id", "source"]
    got = {r.doc_id: r for r in manifest.verify_rows(table, manifest.row_hash([*fields, "text"]), manifest.row_hash([*fields, changed])).collect()}
    leaf = lambda *values: _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))
    trees = [_levels([leaf(*r[:3]) for r in rows if r[0] // 100 == s]) for s in range(len(sizes))]
    top = _levels([t[-1][0] for t in trees])
    assert len(got) == len(rows)
    for doc_id, source, text, is_changed in rows:
        at, folded, others = doc_id % 100, leaf(doc_id, source, text + "!" if is_changed else text), []
        for levels, place in ((trees[doc_id // 100], at), (top, doc_id // 100)):
            for level in levels[:-1]:
                run = level[place // 3 * 3 : place // 3 * 3 + 3]
                others += run[: place % 3] + run[place % 3 + 1 :]
                run[place % 3] = folded
                folded, place = _hash(*run), place // 3
        r = got[doc_id]
        assert (r.leaf, r.subroot, r.root) == (leaf(doc_id, source, text), trees[doc_id // 100][-1][0], top[-1][0])
        assert (r.proof_sha256, r.folded_root, r.verified) == (_hash(*others), folded, not is_changed)


def test_odd_rows_have_leaves_of_their_own(documents):
    whole = manifest.row_hash(["doc_id", "text"])
    got = manifest.verify_rows(documents(ODD), whole, whole).collect()
    assert len(got) == len(ODD) and all(r.verified for r in got)
    assert manifest.verify_rows(documents([]), whole, whole).count() == 0


def test_leaves_do_not_move_again_for_every_level(spark):
    whole = manifest.row_hash(["doc_id"])
    checked = manifest.verify_rows(spark.range(300).select(F.col("id").alias("doc_id"), F.lit("web").alias("source")), whole, whole)
    assert "UnionLoop" not in checked._jdf.queryExecution().optimizedPlan().toString()
    assert checked.where("verified").count() == 300


# --- Pages --------------------------------------------------------------------

# Pages made up for the tests.
_STORY = "It rained on the coast &amp; inland, and the wind was strong. People stayed at home."


@pytest.mark.parametrize("html,want", [
    (None, ""),
    ("", ""),
    ("<nav><a href=/>Home</a></nav>", ""),
    (f"<title>T</title><script>'<p>x</p>'</script><article><h1>Rain</h1><p>{_STORY}<p>Wet.</article><footer>All rights reserved</footer>",
     "Rain\nIt rained on the coast & inland, and the wind was strong. People stayed at home.\nWet."),
    (f"<body class=has-sidebar><form><div id=siteHeader><a>News</a></div><div id=main><p>{_STORY}<div class=share-buttons>Share this</div><ul><li>One<li> T<b>w</b>o\n </ul></div>"
     "<div class=sidebar><p>A long teaser about something else, which has sentences. It goes on for a while.</p></div>"
     "<div id=comments><p>I agree with every word of this, and I like it a lot. Thanks.</p></div></form>",
     "It rained on the coast & inland, and the wind was strong. People stayed at home.\nOne\nTwo"),
])
def test_main_text_of_pages(html, want):
    assert main_text(html) == want


def test_very_long_and_deep_pages():
    paragraph = "This sentence is long enough to be read as one, and it has a comma. It ends here."
    assert main_text(f"<p>{paragraph}" * 20_000).count("\n") == 19_999
    assert main_text("<div>" * 5_000 + paragraph + f"<div>{paragraph}" * 5_000).count("\n") == 5_000


def test_extraction_keeps_every_page(spark):
    table = spark.createDataFrame([(1, "u", f"<p>{_STORY}", 5), (1, "u", f"<p>{_STORY}", 5), (None, None, None, 6)], "page_id long, url string, html string, text long")
    got = extract_text(table).collect()
    assert len(got) == 3 and sorted(bool(r.text) for r in got) == [False, True, True]
    assert extract_text(table.limit(0)).count() == 0
