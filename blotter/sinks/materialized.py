"""Versioned materialisation of derived tables, keyed by the state of their input files.

The featured incident table is needed by most analyses.  Instead of re-cleaning
the raw reports (a full-width deduplication shuffle) for every query, it is
written once as Parquet, partitioned by year-month, and reused while the input
files are unchanged.  A change in the input (file names, sizes or modification
times) leads to a new version folder; earlier versions are left in place.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import warehouse_dir
from blotter.sinks.versions import current_version, new_version


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Digest of every file under ``path``: name, length and modification time."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(hpath, True)
    parts = []
    while files.hasNext():
        st = files.next()
        parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:24]


def materialized(spark: SparkSession, name: str, inputs: list[str], build: Callable[[], DataFrame],
                 partition_by: str | None = None, date_col: str | None = None, keep_folders: bool = False) -> DataFrame:
    """Read table ``name`` derived from ``inputs``, writing it first if this input version has none.

    With ``keep_folders`` the result has the column of its month folders, so that a
    condition on it skips files.  Sessions that build the same table at once each write a folder of their own.
    """
    digest = hashlib.sha256("\n".join(inputs).encode()).hexdigest()[:12]
    state = hashlib.sha256("\n".join(input_fingerprint(spark, p) for p in inputs).encode()).hexdigest()[:16]
    folder = os.path.join(warehouse_dir(spark), "derived", name, digest, state)
    data = current_version(spark, folder)
    if data is None:
        rows, data = build(), new_version(folder)
        if partition_by and date_col:
            # Rebalance by day: a busy month spreads over many writer tasks, AQE splits
            # a day holding a large share of rows and merges small ones.
            rows = rows.withColumn(partition_by, F.date_format(date_col, "yyyy-MM")).hint("rebalance", date_col)
            rows.write.partitionBy(partition_by).parquet(data)
        else:
            rows.write.parquet(data)
    out = spark.read.parquet(data)
    return out.drop(partition_by) if partition_by and date_col and not keep_folders else out
