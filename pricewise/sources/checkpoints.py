"""The session's reliable checkpoint folder.

Jobs cut lineage and keep their stages under ``spark.checkpoint.dir``, a
folder the cluster names and every executor can reach. Only on a local
master, and only when nothing is configured, is a fresh temporary folder set
for the session.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The configured checkpoint folder (set on the context if needed)."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="pricewise-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each job in the block as soon as the job ends.

    Otherwise they stay until Java collects garbage, which may be never, so a chain of
    checkpointed steps needs disk for all of its shuffles at once.
    """
    before = spark.conf.get(RELEASE, "false")
    spark.conf.set(RELEASE, "true")
    try:
        yield
    finally:
        spark.conf.set(RELEASE, before)
