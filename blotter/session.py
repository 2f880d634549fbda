"""Spark session settings and the shared folders the jobs write to.

Stored tables (incident table, logs, exports) live under the session's
warehouse directory; iterative jobs cut lineage with ``checkpoint()`` into the
cluster's ``spark.checkpoint.dir``.  Both are read from the session, so on a
cluster they point at shared storage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects: AQE for runtime re-planning (partition coalescing,
# skew-join splitting), UTC session time and Arrow for the grouped-map steps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

WAREHOUSE_KEY = "spark.blotter.warehouse"


def build_session(master: str | None = None, app: str = "blotter", conf: dict | None = None) -> SparkSession:
    """Session with the default settings; ``conf`` overrides them."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of the stored tables: ``spark.blotter.warehouse`` or ``<warehouse>/blotter``."""
    explicit = spark.conf.get(WAREHOUSE_KEY, None)
    if explicit:
        return explicit
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "blotter")


def table_location(spark: SparkSession, name: str) -> str:
    return os.path.join(warehouse_dir(spark), name)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to ``<warehouse>/_checkpoints`` only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or os.path.join(warehouse_dir(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, surviving executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the warehouse for one run's scratch output."""
    return os.path.join(warehouse_dir(spark), "_runs", f"{kind}-{uuid.uuid4().hex[:12]}")
