"""Session helpers: where jobs may write shared intermediate tables."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set by whoever starts the session, because
    every executor has to reach it. Only a local-mode session without one
    gets a fresh private folder, so that tests and single-machine runs work.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="salesmart-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def output_dir(spark: SparkSession, name: str, source: str) -> str:
    """Where a job publishes the tables that it makes from the folder ``source``.

    Each source has a folder of its own, so a rerun replaces its tables and
    leaves those of other sources alone.
    """
    return shared_dir(spark, name, hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16])


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return "/".join([checkpoint_dir(spark), "salesmart", *parts])
