"""Audits on small logs built by the tests, with gaps, copies and overlaps."""

import os

from tests.helpers import log_df
from tidemark.operators.audits import duplicate_coordinates, offset_gaps, segment_overlaps
from tidemark.schemas import COORD
from tidemark.sources.tables import Tables


def test_segment_overlaps(spark):
    # (topic, partition, offset, value, key, segment_base); segment 20 re-exports 20..24 of segment 10.
    rows = [("t", 0, o, None, None, 10) for o in range(10, 25)]
    rows += [("t", 0, o, None, None, 20) for o in range(20, 30)]
    rows += [("t", 0, o, None, None, 30) for o in range(30, 40)]
    rows += [("t", 1, o, None, None, 0) for o in range(0, 5)]
    rows += [("t", 1, 3, None, None, 0)] * 2  # the same record three times in one segment
    got = {tuple(r) for r in segment_overlaps(log_df(spark, rows)).collect()}
    assert got == {("t", 0, 20, 20, 25, 5, 5), ("t", 1, 0, 3, 4, 1, 2)}


def test_segment_overlaps_finds_the_copies_of_a_log(spark, data_dir):
    log = Tables(spark, os.path.join(data_dir, "sf0.01")).log
    surplus = log.count() - log.select(*COORD).distinct().count()
    assert surplus > 0
    assert sum(r.surplus_rows for r in segment_overlaps(log).collect()) == surplus


def test_gaps_and_copies(spark):
    rows = [("t", 0, o) for o in (5, 6, 9, 9, 10, 20)] + [("u", 0, 1), ("u", 0, 2)]
    log = log_df(spark, rows)
    gaps = sorted((r.topic, r.gap_from, r.gap_until, r.missing) for r in offset_gaps(log, block_size=4).collect())
    assert gaps == [("t", 7, 9, 2), ("t", 11, 20, 9)]
    dups = [(r.log_offset, r.copies) for r in duplicate_coordinates(log).collect()]
    assert dups == [(9, 2)]
