"""Operators that compare, mix or write whole tables."""

import io
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.conftest import ODD, prose
from tidemark.llm import chat, decontaminate, mixing, neardup, tokens, urls


def _edited(text, places):
    words = text.split()
    for p in places:
        words[p] = f"new{p}"
    return " ".join(words)


def test_near_duplicates_form_classes(documents):
    base = prose(200, 1)
    copies = [(100 + i, _edited(base, [5 * i + 3])) for i in range(30)]
    rows = [*ODD, (99, base), *copies, (200, prose(200, 2)), (201, prose(200, 2)), (202, _edited(base, range(0, 200, 9)))]
    out = neardup.find_duplicates(documents(rows)).collect()
    assert len(out) == len(rows)
    classes = defaultdict(set)
    for r in out:
        classes[r.group].add(r.doc_id)
    assert classes[99] == {99, *range(100, 130)} and classes[200] == {200, 201} and classes[202] == {202}
    left = neardup.drop_duplicates(documents(rows))
    assert left.columns == documents([]).columns
    ids = Counter(r.doc_id for r in left.collect())
    assert ids[99] == ids[200] == ids[202] == ids[6] == ids[1] == ids[2] == 1 and not ids[100] and not ids[201]
    assert neardup.find_duplicates(documents([])).count() == 0


def test_copies_among_pages_of_one_template_are_found(documents, monkeypatch):
    # All pages share one bucket and most of their text, but only the two of a pair are similar enough.
    one = lambda docs: docs.select("id", "content", F.array(F.lit(1).cast("long")).alias("bands"))
    monkeypatch.setattr(neardup, "_band_hashes", one)
    monkeypatch.setattr(neardup, "BLOCK", 20_000)
    page = prose(170, 1)
    rows = [(2 * i + k, f"{page} {prose(32, 10 + i)} {prose(6, 1000 + 2 * i + k)}") for i in range(60) for k in (0, 1)]
    groups = {r.doc_id: r.group for r in neardup.find_duplicates(documents(rows), least=0.85).collect()}
    assert groups == {i: i - i % 2 for i in range(120)}


def test_registers_estimate_the_exact_similarity():
    rng = np.random.default_rng(3)
    hashes = rng.integers(0, 2**63, 120).astype(np.uint64)
    hashes.sort()
    x, y = rng.integers(1, 4, 100), rng.integers(1, 4, 100)
    a, b = hashes[:100], hashes[20:]
    signed = neardup.signatures(np.repeat([0, 1], 100), np.concatenate([a, b]), np.concatenate([x, y]), 2, 4000)
    weights = lambda h, w: dict(zip(h.tolist(), w.tolist()))
    p, q = weights(a, x), weights(b, y)
    exact = sum(1 / sum(max(p.get(j, 0) / p[i], q.get(j, 0) / q[i]) for j in {*p, *q}) for i in p if i in q)
    assert neardup.probability_jaccard(a, x, b, y) == pytest.approx(exact)
    assert (signed[0] == signed[1]).mean() == pytest.approx(exact, abs=0.04)


def test_components_of_a_long_chain(spark):
    pairs = spark.createDataFrame([(f"{i:03}", f"{i + 1:03}") for i in range(40)] + [("900", "901")], "a string, b string")
    roots = {r.node: r.root for r in neardup.connected(pairs).collect()}
    assert roots == {**{f"{i:03}": "000" for i in range(41)}, "900": "900", "901": "900"}


def test_leaks_are_found_with_other_values_but_only_consistently(spark, documents):
    # Made-up benchmark questions.
    ask = "if the farmer Maria sells 12 apples for 3 dollars and later sells 12 pears then how much does she have"
    items = spark.createDataFrame([(1, ask), (2, "too short"), (3, None), (4, prose(20, 5))], "item_id long, text string")
    again = ask.replace("12", "70").replace("Maria", "Elena").replace("dollars", "euros")
    rows = [*ODD, (50, f"{prose(17, 1)} {ask} {prose(5, 2)}"), (51, f"{prose(8, 3)} {again}"), (52, again.replace("70 pears", "71 pears")), (53, prose(60, 4)), (54, prose(20, 5)), (55, prose(11, 5))]
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(documents(rows), items).collect()}
    assert found == {(50, 1), (51, 1), (54, 4)}
    left = decontaminate.drop_leaks(documents(rows), items)
    assert left.count() == len(rows) - 3 and left.columns == documents([]).columns
    assert decontaminate.find_leaks(documents(rows), items.limit(0)).count() == 0


def test_short_items_are_found_at_every_place(spark, documents):
    # Made-up benchmark questions of 2, 5, 8, 10, 12 and 13 words, and one of numbers.
    words = "Which of these old ships carried salt and 12 goats over Lake Mirra".split()
    asks = {n: " ".join(words[:n]) for n in (2, 5, 8, 10, 12, 13)} | {20: "7 12"}
    items = spark.createDataFrame(list(asks.items()), "item_id long, text string")
    rows = [(100 * n + i, f"{prose(i, 1)} {lead} {ask}. {prose(9, 2)}") for n, ask in asks.items() for i, lead in enumerate(["Question:", "then", "End."] * 2)]
    rows += [(1, "8 13 and 9 14"), (2, "Whose of these old ships carried salt and 12 goats")]
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(documents(rows), items).collect()}
    assert found == {(100 * n + i, m) for n in asks for m in asks for i in range(6) if m == n or m < n < 20}


def test_items_are_found_in_any_layout(spark, documents):
    # Made-up benchmark questions of 10 and 21 words, with a name in the middle.
    asks = ["Which old ship carried salt for Mirra over the lake", "Which of these two old ships carried the salt that Mirra had bought in the harbour over the lake at night"]
    items = spark.createDataFrame(list(enumerate(asks)), "item_id long, text string")
    layouts = [lambda q: q.replace(" ", "\n"), lambda q: q.replace(" ", "  "), lambda q: f'"{q}?"', lambda q: f"({q})", lambda q: f"«{q}», he said", lambda q: f"Question:\n{q}", lambda q: q.replace("Mirra", '"Mirra"')]
    rows = [(10 * i + n, f"{prose(4 + i, 1)} {layout(q)} {prose(9, 2)}") for i, layout in enumerate(layouts) for n, q in enumerate(asks)]
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(documents(rows), items).collect()}
    assert found == {(r[0], r[0] % 10) for r in rows}


def test_runs_with_few_plain_words_are_found_at_every_place(spark, documents):
    # A made-up benchmark question that is mostly numbers.
    ask = "sort 12 7 3 9 4 16 5 and then 8 1 2 6"
    items = spark.createDataFrame([(1, f"{prose(3, 8)} {ask} {prose(3, 9)}")], "item_id long, text string")
    rows = [(i, f"{prose(i, 1)} {ask} {prose(9, 2)}") for i in range(12)] + [(20, "1 2 3 4 5 6 7 8 9 " * 9)]
    assert {r.doc_id for r in decontaminate.find_leaks(documents(rows), items).collect()} == set(range(12))


def test_columns_of_any_name_stay(spark):
    schema = "doc_id long, text string, source string, lang string, _key string, key string, row string, _copy string, _n string, kept string, rule string"
    docs = spark.createDataFrame([(i, prose(30, i), "s", "en", *"abcdefg") for i in range(4)], schema)
    items = spark.createDataFrame([(1, prose(20, 99))], "item_id long, text string")
    for out in (neardup.drop_duplicates(docs), decontaminate.drop_leaks(docs, items), mixing.apply_mix(docs)):
        assert out.columns == docs.columns and {tuple(r) for r in out.collect()} <= {tuple(r) for r in docs.collect()}


def test_owners_under_a_shared_suffix_are_not_linked(spark):
    hosts = [("shop.co.uk",), ("bad.co.uk",), ("www.bad.co.uk",), ("a.example.org",)]
    links = urls.host_links(spark.createDataFrame([(h, None) for (h,) in hosts], "host string, html string")).collect()
    assert {(r.src, r.dst) for r in links if r.src < r.dst} == {("bad.co.uk", "www.bad.co.uk"), ("a.example.org", "example.org")}


def test_mix_meets_its_targets(documents):
    rows = [(i, prose(5 + i * 7 % 50, i), "en", "abc"[i % 3 if i % 5 else 0]) for i in range(300)] + [(400, prose(9, 1), "en", None)]
    docs = documents([*rows, *ODD])
    out = mixing.mix(docs, F.struct("doc_id", "text")).collect()
    taken = defaultdict(int)
    for r in out:
        taken[r.source] += r.size * r.n * r.copies
        assert r.copies <= 3
    targets = {r.source: (r.source_size, r.target) for r in out}
    assert sum(t for _, t in targets.values()) == pytest.approx(sum(s for s, _ in targets.values()))
    assert all(t <= 3 * s + 1e-6 and abs(taken[k] - t) <= 6 for k, (s, t) in targets.items())
    mixed = mixing.apply_mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect())[17] == next(r.copies for r in out if r.key.doc_id == 17)
    assert mixing.apply_mix(documents([])).count() == 0


def test_base_rates_tilt_the_mix(spark):
    sized = spark.createDataFrame([("a", 10, 1.0), ("a", 10, 4.0), ("b", 30, 1.0)], "source string, size long, base double")
    targets = spark.createDataFrame([("a", 20, 40.0), ("b", 30, 15.0)], "source string, source_size long, target double")
    tilt = {r.source: np.exp(r.tilt) for r in mixing.balance(sized, targets).collect()}
    # The second document of a is at its limit of 3, so the first one takes the rest.
    assert tilt["a"] == pytest.approx(1.0) and tilt["b"] == pytest.approx(0.5)


def test_targets_are_met_whatever_the_base_rates(spark):
    rng = np.random.default_rng(3)
    sized, targets = [], []
    for s in range(60):
        sizes, bases = rng.integers(1, 10_000, 4), 10.0 ** rng.uniform(-4, 1, 4)
        sized += [(str(s), int(n), float(b)) for n, b in zip(sizes, bases)]
        targets.append((str(s), int(sizes.sum()), float(sizes.sum() * rng.choice([0.01, 0.4, 1, 2.9, 3]))))
    tilts = mixing.balance(spark.createDataFrame(sized, "source string, size long, base double"), spark.createDataFrame(targets, "source string, source_size long, target double"))
    tilt = {r.source: r.tilt for r in tilts.collect()}
    for s, _, target in targets:
        assert sum(n * min(3, b * np.exp(tilt[s])) for source, n, b in sized if source == s) == pytest.approx(target, rel=1e-6)


def test_short_texts_are_taken_less_often(documents):
    rows = [(i, prose(10 if i % 2 else 60, i), "en", "a" if i < 400 else "b") for i in range(600)]
    out = mixing.mix(documents(rows), F.col("doc_id")).collect()
    for source, before in (("a", 14_000), ("b", 7_000)):
        own = [r for r in out if r.source == source]
        assert own[0].source_size == before and abs(sum(r.size * r.copies for r in own) - own[0].target) <= 10
        short, whole = (sum(r.copies for r in own if r.size == n) for n in (10, 60))
        assert 0 < short < whole


@given(st.text(alphabet="\\#</turn> \nab", max_size=40), st.text(alphabet="\\#</turn> \nab", max_size=60))
def test_turns_are_read_back(role, text):
    turn, begin, end = chat.format_turn(role, text)
    assert chat.read_turn(turn) == (role, text)
    assert chat.unescape(turn[begin:end]) == text


def test_events_fold_into_final_messages(spark):
    # A made-up log: streamed text, a regenerated answer and an edited question.
    log = [
        (1, 0, 0, "message", "user", "Hi"), (1, 0, 5, "edit", None, "Hello"), (1, 1, 1, "message", "assistant", "Wh"), (1, 1, 2, "delta", None, "at?"),
        (1, 1, 3, "regenerate", None, None), (1, 1, 4, "delta", None, "Yes"), (1, 1, 6, "delta", None, "?"), (2, None, None, "message", None, None), (None, 0, 0, "message", "user", "x"),
    ]
    events = spark.createDataFrame(log, "conv_id long, message long, seq long, op string, role string, text string")
    turns = chat.format_events(events)
    assert [chat.read_turn(r.turn) for r in turns.where("conv_id = 1").orderBy("message").collect()] == [("user", "Hello"), ("assistant", "Yes?")]
    digests = {r.conv_id: r for r in chat.digest(turns).collect()}
    assert set(digests) == {1, 2, None} and digests[1].loss_chars == 4 and digests[2].n_turns == 1


def test_urls_by_rule_and_by_links(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">' for h in hosts)
    rows = [(1, "https://Good.ORG/ok/1", link("near.io")), (2, "http://bad.com/x?y", ""), (3, "https://near.io/a", ""), (4, "https://fan.io/a", link("bad.com")), (5, None, None), (6, "bad.com/", None), (7, "https://bad.com.io#/", None)]
    rules = [("allow", "good.org", "/ok/"), ("block", "com", "/")]
    out = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert out == {
        1: ("good.org", "/ok/1", "good.org/ok/", "allow"), 2: ("bad.com", "/x", "com/", "block"), 3: ("near.io", "/a", None, "allow"), 4: ("fan.io", "/a", None, "block"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("bad.com.io", "", None, "allow"),
    }


def test_ranks_match_a_plain_pagerank(spark):
    """Also with a host that links nowhere and one that no seed reaches."""
    links = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("c", "d"), ("e", "a")]
    seeds = {"a": 0.25, "b": 0.75}
    rank = dict(seeds)
    for _ in range(200):
        flow = dict.fromkeys("abcde", 0.0)
        for src, dst in links:
            flow[dst] += 0.85 * rank.get(src, 0.0) / sum(s == src for s, _ in links)
        rank = {h: flow[h] + 0.15 * seeds.get(h, 0.0) for h in flow}
    edges = spark.createDataFrame([("trust", *link) for link in links], "kind string, src string, dst string")
    start = spark.createDataFrame([("trust", *seed) for seed in seeds.items()], "kind string, host string, weight double")
    got = {r["host"]: r["rank"] for r in urls.propagate(edges, start).collect()}
    assert set(got) == set("abcd") and all(abs(got[h] - rank[h]) < 1e-5 for h in got)


def test_distrust_reaches_hosts_many_links_away(spark):
    rows = [(i, f"https://h{i}.io/", f'<a href="https://h{i - 1}.io/">') for i in range(1, 19)] + [(0, "https://h0.io/", "")]
    out = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), [("block", "h0.io", "/")]).collect()
    assert {r.verdict for r in out} == {"block"} and all(r.distrust > 0 for r in out)


def test_token_files_hold_every_document(spark, documents, tmp_path):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        source = file.read()
    rows = [*ODD, (30, "it's  a\n b \u00a0 c  \u3000 d"), (31, " lead and trail "), (32, "x\u2003 y don't 'll 12 3a")]
    tokens.write_tokens(documents(rows), str(tmp_path / "files"), source)
    tool, start = Tokenizer.from_str(source), 0
    out = tokens.read_digests(spark, str(tmp_path / "files")).orderBy("start").collect()
    assert len(out) == len(rows)
    size = Counter((i, len(tool.encode(t or "", add_special_tokens=False).ids) + 1) for i, t in rows)
    assert Counter((r.doc_id, r.n_tokens) for r in out) == size
    for r in out:
        assert r.start == start
        start += r.n_tokens


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(st.sampled_from(" aBé.,;'s\n\t1中\u3000"), max_size=30) | st.none(), max_size=8))
def test_words_encoded_once_give_the_ids_of_whole_texts(texts):
    from tokenizers import Tokenizer

    tool = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids, ends = tokens.encode_texts(tool, pa.array(texts, pa.string()), 0, tokens.token_bytes(tool))
    want = [[*tool.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    assert [ids[a:b].tolist() for a, b in zip([0, *ends], ends)] == want


def test_a_worker_reads_a_tokenizer_only_once():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        source = file.read()
    tool, sizes = tokens.load_tokenizer(source)
    again = tokens.load_tokenizer("".join(list(source)))  # each task gets a copy of the text
    assert again[0] is tool and again[1] is sizes
    assert sizes[tool.encode("two words", add_special_tokens=False).ids].sum() == len("two words")


def test_a_reader_fetches_only_the_frames_it_needs():
    import zstandard

    docs = [(i, np.arange(40_000, dtype=np.uint32) + i) for i in range(6)]
    data = tokens.pack(iter(docs))
    file = tokens.TokenFile(io.BytesIO(data))
    assert len(file.frame_ends) == 3
    read = []
    frame = file.frame
    file.frame = lambda k: read.append(k) or frame(k)
    assert [(i, x.tolist()) for i, x in file.documents({3})] == [(3, docs[3][1].tolist())] and read == [1]
    plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
    assert plain == b"".join(x.astype("<u4").tobytes() for _, x in docs)
    with pytest.raises(ValueError):
        list(tokens.TokenFile(io.BytesIO(data[:5] + bytes([data[5] ^ 1]) + data[6:])).documents())
