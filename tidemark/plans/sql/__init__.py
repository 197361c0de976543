"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<job>.sql`` reads the tables as views named ``log_records``,
``offset_commits``, ``partition_meta`` and ``consumer_configs`` and computes the
job's documented result for the example deployment's parameters by a
different route than the Spark plan (windows instead of aggregates, an
explicit CASE for the clamp), so the two can check each other.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
