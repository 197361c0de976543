"""Properties of the start rule on random inputs, against a plain Python model."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.positions import offset_report, resolve_starts

BOUNDS_SCHEMA = "topic string, partition_id int, earliest_offset long, latest_offset long"
STORED_SCHEMA = "topic string, partition_id int, next_offset long"

bounds_rows = st.dictionaries(
    st.tuples(st.sampled_from(["a", "b", "A"]), st.integers(0, 3)),
    st.tuples(st.integers(0, 50), st.integers(0, 20)),
    max_size=6,
)
stored_rows = st.dictionaries(
    st.tuples(st.sampled_from(["a", "b", "A", "c"]), st.integers(0, 4)),
    st.integers(-2, 80),
    max_size=8,
)


def model(bounds, stored):
    out = {}
    for key, (e, width) in bounds.items():
        l = e + width
        s = stored.get(key)
        if s is None:
            out[key] = (e, "missing")
        elif s < e:
            out[key] = (e, "expired")
        elif s > l:
            out[key] = (l, "ahead")
        else:
            out[key] = (s, "valid")
    for key, s in stored.items():
        if key not in bounds:
            out[key] = (None, "orphan")
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(bounds=bounds_rows, stored=stored_rows)
def test_start_rule_matches_model(spark, bounds, stored):
    b = spark.createDataFrame([(t, p, e, e + w) for (t, p), (e, w) in bounds.items()], BOUNDS_SCHEMA)
    s = spark.createDataFrame([(t, p, v) for (t, p), v in stored.items()], STORED_SCHEMA)
    want = model(bounds, stored)
    report = {(r.topic, r.partition_id): (r.start_offset, r.status) for r in offset_report(b, s).collect()}
    assert report == want
    starts = {(r.topic, r.partition_id): r.start_offset for r in resolve_starts(b, s).collect()}
    assert starts == {k: v[0] for k, v in want.items() if v[1] != "orphan"}
    for (t, p), (e, w) in bounds.items():
        assert e <= starts[(t, p)] <= e + w
