import pytest

from tidemark.functions import clamp_start, clamp_status, parse_topics, printed_line, reset_policy, topic_set, utf8_text

# (earliest, latest, stored, start): the clamp's edge cases.
CLAMP_CASES = [
    (0, 0, None, 0),
    (0, 0, 25, 0),
    (40, 40, 25, 40),
    (40, 40, None, 40),
    (0, 50, None, 0),
    (10, 50, None, 10),
    (10, 50, 51, 50),
    (10, 50, -1, 10),
    (10, 50, 10, 10),
    (10, 50, 50, 50),
    (0, 5_000_000_000, 4_000_000_000, 4_000_000_000),
]


def test_clamp_edge_cases(spark):
    df = spark.createDataFrame(CLAMP_CASES, "e long, l long, s long, want long")
    got = df.select(clamp_start("s", "e", "l").alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_clamp_status_branches(spark):
    df = spark.createDataFrame([(10, 50, None), (10, 50, 9), (10, 50, 51), (10, 50, 10), (10, 50, 50)], "e long, l long, s long")
    got = [r[0] for r in df.select(clamp_status("s", "e", "l")).collect()]
    assert got == ["missing", "expired", "ahead", "valid", "valid"]


def test_clamp_grid_stays_in_bounds(spark):
    rows = [(e, l, s) for e in range(0, 6) for l in range(e, 8) for s in [None, *range(-1, 9)]]
    df = spark.createDataFrame(rows, "e long, l long, s long")
    for e, l, s, start in df.select("e", "l", "s", clamp_start("s", "e", "l")).collect():
        assert e <= start <= l
        if s is not None and e <= s <= l:
            assert start == s
        if s is None:
            assert start == e


# Byte strings made up for the test, including malformed UTF-8.
DECODE_CASES = [
    b"a,b",
    "你好".encode(),
    b"a\xffb",
    b"",
    None,
    b"\xed\xa0\x80",
    b"\xe4\xbd",
    b"\xf0\x9f\x98",
    b"\xc0\xaf",
    b"line\nbreak\ttab (x)",
]


def test_utf8_text_replaces_maximal_subparts(spark):
    df = spark.createDataFrame([(b,) for b in DECODE_CASES], "b binary")
    got = [r[0] for r in df.select(utf8_text("b")).collect()]
    want = [None if b is None else b.decode("utf-8", "replace") for b in DECODE_CASES]
    assert got == want


def test_printed_line_format(spark):
    df = spark.createDataFrame([("t", "a,b"), ("t", None), ("t", ""), ("t", "x\ny")], "topic string, m string")
    got = [r[0] for r in df.select(printed_line("topic", "m")).collect()]
    assert got == ["(t,a,b)", "(t,null)", "(t,)", "(t,x\ny)"]


def test_topic_set_parsing(spark):
    df = spark.createDataFrame([("a, b,a,",), ("",), (None,), (" , x ,  ",), ("P,p,P",)], "t string")
    got = [r[0] for r in df.select(topic_set("t")).collect()]
    assert got == [["a", "b"], [], None, ["x"], ["P", "p"]]


def test_parse_topics_rejects_empty():
    assert parse_topics(" clickstream,Payments, clickstream,,orders.v1 ") == ["clickstream", "Payments", "orders.v1"]
    with pytest.raises(ValueError):
        parse_topics("")
    with pytest.raises(ValueError):
        parse_topics(" , ")


def test_reset_policy(spark):
    df = spark.createDataFrame([("smallest",), ("LARGEST",), ("earliest",), (None,), (" smallest",), ("Smallest",)], "p string")
    assert [r[0] for r in df.select(reset_policy("p")).collect()] == ["smallest", "largest", None, None, None, "smallest"]
