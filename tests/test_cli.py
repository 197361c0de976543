import os

import pytest

from tidemark.__main__ import available_jobs, main
from tidemark.session import work_path


def test_cli_writes_a_job_result(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    result = work_path(spark, "cli-result")
    assert main(["offset_report", folder, "--namespace", "stream-core", "--root-path", "/kc/offsets",
                 "--group-id", "click-etl", "--topics", "clickstream,orders.v1", "--result", result]) == 0
    rows = spark.read.parquet(result).collect()
    assert {r.status for r in rows} == {"valid", "expired", "ahead", "missing", "orphan"}


def test_cli_lists_every_job():
    names = set(available_jobs())
    assert {"offset_report", "consume_catch_up", "resume_consume", "late_records", "repartition_topic"} <= names


@pytest.mark.parametrize("job, missing", [("consume_catch_up", "--config-id"), ("commit_offsets", "--group-id"), ("reprocess_since", "--config-id")])
def test_cli_moves_no_group_that_was_not_named(capsys, job, missing):
    with pytest.raises(SystemExit):
        main([job, "tables", "--out", "out"])
    assert missing in capsys.readouterr().err
