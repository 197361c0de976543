import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tidemark.llm.words import LOWER_ALNUM, slices, split_words, window_hashes, window_starts

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet=" \t\n\x0bAb7é漢-", max_size=60)), max_size=8)


@given(TEXTS)
def test_words_match_a_pattern(texts):
    for pattern, options in ((r"[^\x20\x09-\x0D]+", {}), (r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", {"word_byte": LOWER_ALNUM, "lower": True})):
        words = split_words(pa.array(texts, pa.string()), **options)
        found = [bytes(words.data[a:b]).decode() for a, b in zip(words.start, words.end)]
        want = [re.findall(pattern, (t or "").lower() if options else t or "") for t in texts]
        assert found == [w for row in want for w in row]
        assert words.counts().tolist() == [len(row) for row in want]


@given(st.lists(st.integers(0, 3), max_size=60), st.integers(1, 9))
def test_equal_windows_and_only_those_have_equal_hashes(values, k):
    hashes = window_hashes(np.array(values, np.uint64), k)
    by_hash = {}
    for i, h in enumerate(hashes):
        assert by_hash.setdefault(int(h), values[i : i + k]) == values[i : i + k]
    assert len(by_hash) == len({tuple(values[i : i + k]) for i in range(len(values) - k + 1)})


def test_windows_stay_inside_their_text():
    start, text = window_starts(np.array([0, 3, 3, 8]), 3)
    assert start.tolist() == [0, 3, 4, 5] and text.tolist() == [0, 2, 2, 2]


def test_slices_hold_every_row_once():
    batch = pa.record_batch([pa.array(["a" * 50, None, "b", "c" * 500, "d"])], ["text"])
    parts = list(slices(iter([batch]), most_bytes=60))
    assert [x for p in parts for x in p.column(0).to_pylist()] == batch.column(0).to_pylist()
    assert len(parts) > 1
