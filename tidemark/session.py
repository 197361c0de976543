"""Session settings and the shared work folder.

Jobs that must cut lineage or write intermediate tables do so under the
shared folder the cluster names in ``spark.checkpoint.dir``; nothing is
written to a machine-local temporary folder.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a deployment should carry; AQE re-plans joins and splits skewed
# partitions at run time, and UTC keeps instants stable across hosts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tidemark", master: str | None = None, **conf: str) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session with neither gets a new private folder, since
    its driver and executors share one machine; a cluster session raises.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return posixpath.dirname(current.rstrip("/"))
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="tidemark-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor shares"
    )


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one run of a job."""
    return posixpath.join(shared_dir(spark), "tidemark-work", f"{name}-{uuid.uuid4().hex[:12]}")
