"""Folders of complete table versions: a new version never touches files that someone reads.

A table's folder holds one subfolder for each version, named by the time of its
writing.  The newest with Spark's success marker is the current one, so unfinished
or failed writes are never read, and several sessions can write at once.  Old
versions stay until someone who knows that no reader is left removes them.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import SparkSession


def new_version(folder: str) -> str:
    """Path for the next version of the table in ``folder``."""
    return os.path.join(folder, f"version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def current_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest complete version, or None."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(path) if s.getPath().getName().startswith("version-")), reverse=True)
    return next((os.path.join(folder, n) for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(os.path.join(folder, n, "_SUCCESS")))), None)
