"""Every job with a reference SQL returns exactly the rows the SQL states."""

import os

import pytest

from tests.compare import assert_same, duck
from tidemark.plans import jobs
from tidemark.plans import sql as reference

# Jobs whose result also depends on a streaming run; covered in test_streaming.
STREAMING = {"consumed_positions_after_run", "resume_after_stop", "stream_from_offsets", "keep_topic_state", "hourly_topic_traffic", "land_exactly_once"}
# Covered in test_topic_jobs.
TOPIC_JOBS = {"reprocess_since", "silent_devices"}
NAMES = [n for n in reference.names() if n not in STREAMING | TOPIC_JOBS]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, folder, con, name):
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, con, reference.load(name))
