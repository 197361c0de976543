"""Command line: run one job over a folder of tables.

    python -m tidemark offset_report /data/export --namespace stream-core \\
        --root-path /kc/offsets --group-id click-etl --topics clickstream,orders.v1
    python -m tidemark resume_consume /data/export --config-id 102 --out /data/click-etl
    python -m tidemark consumer_lag /data/export --result /data/reports/lag

Without ``--result`` the job's rows are printed; with it they are written as
Parquet.  Jobs that consume need ``--out``: the next run with the same folder goes on
where this one ended, and those that move a group's positions need the group or its config id.  ``spark.checkpoint.dir`` must name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import datetime

from tidemark.functions.topics import parse_topics
from tidemark.plans import jobs, streaming_jobs, topic_jobs
from tidemark.schemas import Scope
from tidemark.session import build_session


# Jobs that commit what they consumed; without a lasting folder a restart would repeat it.
CONSUMING = {"consume_catch_up", "batch_count", "commit_offsets", "commit_start_positions", "reprocess_since", "redrive_dead_letters"}


def available_jobs() -> dict:
    out = {}
    for module in (jobs, streaming_jobs, topic_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    p = argparse.ArgumentParser(prog="tidemark", description="Run a tidemark job over a folder of tables.")
    p.add_argument("job", choices=sorted(registry))
    p.add_argument("tables_dir", help="folder holding log_records.parquet, offset_commits.parquet, ...")
    p.add_argument("--namespace")
    p.add_argument("--root-path")
    p.add_argument("--group-id")
    p.add_argument("--topics", help="comma-separated subscription")
    p.add_argument("--config-id", type=int)
    p.add_argument("--since", type=datetime.fromisoformat, help="moment to go back to, such as 2026-11-06T00:00:00+00:00 (reprocess_since)")
    p.add_argument("--source", help="segment files read as a stream (streaming jobs)")
    p.add_argument("--out", help="folder for what the job writes (commits, lines, ...)")
    p.add_argument("--max-files-per-trigger", type=int, help="most segment files in a micro-batch (streaming jobs; no limit by default)")
    p.add_argument("--until-stopped", action="store_true", default=None, help="keep consuming until SIGTERM or SIGINT (resume_consume)")
    p.add_argument("--source-option", action="append", default=[], help="extra Kafka source setting key=value (consume_from_brokers)")
    p.add_argument("--result", help="write the job's result here as Parquet instead of printing it")
    p.add_argument("--rows", type=int, default=100, help="rows to print")
    p.add_argument("--master")
    p.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    a = p.parse_args(argv)

    fn = registry[a.job]
    accepted = inspect.signature(fn).parameters
    kwargs = {}
    if a.namespace or a.root_path or a.group_id:
        if not (a.namespace and a.root_path and a.group_id):
            p.error("--namespace, --root-path and --group-id go together")
        kwargs["scope"] = Scope(a.namespace, a.root_path, a.group_id)
    if a.topics is not None:
        kwargs["topics"] = parse_topics(a.topics)
    for name in ("config_id", "since", "source", "out", "max_files_per_trigger", "until_stopped"):
        if getattr(a, name) is not None:
            kwargs[name] = getattr(a, name)
    if a.source_option:
        kwargs["source_options"] = dict(item.split("=", 1) for item in a.source_option)
    if "out" not in kwargs and (a.job in CONSUMING or "out" in accepted and accepted["out"].default is inspect.Parameter.empty):
        p.error(f"{a.job} needs --out, the folder that holds the group's progress")
    group = [n for n in ("config_id", "scope") if n in accepted]
    if "out" in accepted and group and not any(n in kwargs for n in group):
        p.error(f"{a.job} moves a group's positions: name it by {'--config-id' if group[0] == 'config_id' else '--namespace, --root-path and --group-id'}")
    if "since" in accepted and a.since is None:
        p.error(f"{a.job} needs --since")
    unknown = [k for k in kwargs if k not in accepted]
    if unknown:
        p.error(f"{a.job} takes no {', '.join(unknown)}")

    conf = dict(item.split("=", 1) for item in a.conf)
    spark = build_session(f"tidemark-{a.job}", master=a.master, **conf)
    df = fn(spark, a.tables_dir, **kwargs)
    if a.result:
        df.write.mode("errorifexists").parquet(a.result)
    else:
        df.show(a.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
